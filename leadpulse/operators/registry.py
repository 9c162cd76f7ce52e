"""Reads of the model registry, run log and monitoring captures for the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def model_version_listing(registry: DataFrame) -> DataFrame:
    return registry.select(
        "version",
        "algorithm",
        "is_active",
        "trained_at",
        "train_rows",
        "valid_rows",
        "test_rows",
        "base_rate_train",
        "base_rate_valid",
        "base_rate_test",
        F.col("metrics.pr_auc").alias("pr_auc"),
        F.col("metrics.roc_auc").alias("roc_auc"),
        F.col("selection_metrics.pr_auc").alias("selection_pr_auc"),
    ).orderBy(F.col("trained_at").desc())


def active_version(registry: DataFrame) -> DataFrame:
    """The active registry row(s) -- exactly one in a healthy registry."""
    return registry.filter(F.col("is_active") == F.lit(True))


def active_model_detail(registry: DataFrame) -> DataFrame:
    """The active model's permutation importance, one row per feature, with its position.

    The registry has a handful of rows; the window orders one model's feature list.
    """
    items = active_version(registry).select(
        "version", F.explode("feature_importance").alias("fi")
    ).select("version", "fi.feature", "fi.importance", "fi.std", "fi.direction")
    w = Window.partitionBy("version").orderBy(F.col("importance").desc_nulls_last(), F.col("feature").asc())
    return items.withColumn("position", F.row_number().over(w).cast("int")).orderBy("position")


def job_history(run_log: DataFrame, limit: int = 25) -> DataFrame:
    if not isinstance(limit, int) or not 1 <= limit <= 200:
        raise ValueError("limit must be an integer between 1 and 200")
    return run_log.orderBy(F.col("started_at").desc(), F.col("run_id").desc()).limit(limit).select(
        "run_id",
        "job_name",
        "status",
        "trigger",
        "started_at",
        "finished_at",
        "duration_ms",
        "rows_processed",
        "detail",
        "error",
    )


def drift_verdict(snaps: DataFrame, limit: int = 50) -> DataFrame:
    """Spread of mean queue probability over the latest ``limit`` captures (top-k, bounded)."""
    if not isinstance(limit, int) or not 1 <= limit <= 500:
        raise ValueError("limit must be an integer between 1 and 500")
    recent = snaps.orderBy(F.col("captured_at").desc(), F.col("snapshot_id").desc()).limit(limit)
    stats = recent.agg(
        F.count("mean_probability").alias("runs"),
        F.max("mean_probability").alias("_mx"),
        F.min("mean_probability").alias("_mn"),
        F.avg("mean_probability").alias("_avg"),
    )
    spread = F.when(
        F.col("runs") >= 2, F.when(F.col("_avg") != 0, (F.col("_mx") - F.col("_mn")) / F.col("_avg"))
    )
    return stats.withColumn("relative_spread", spread).select(
        F.col("runs").cast("long"),
        "relative_spread",
        F.when(F.col("runs") < 2, F.lit(True))
        .otherwise(F.coalesce(F.col("relative_spread") < F.lit(0.05), F.lit(False)))
        .alias("ok"),
        F.when(F.col("runs") < 2, F.lit("not enough runs"))
        .when(
            F.col("relative_spread") < F.lit(0.05),
            F.format_string("stable across %d runs", F.col("runs")),
        )
        .otherwise(
            F.format_string(
                "moved %d%% across runs", F.round(F.col("relative_spread") * 100).cast("long")
            )
        )
        .alias("label"),
    )


def health_counts(
    lead_rows: DataFrame,
    score_history: DataFrame,
    registry: DataFrame,
    clock_mode: str,
    clock_at,
    horizon_hours: float = 24,
    support_minutes: float = 360,
) -> DataFrame:
    from leadpulse.config import instant_lit

    leads = lead_rows.agg(F.count(F.lit(1)).alias("leads"))
    preds = score_history.agg(F.count(F.lit(1)).alias("predictions"))
    active = active_version(registry).agg(F.max("version").alias("active_model"))
    return (
        leads.crossJoin(preds)
        .crossJoin(active)
        .select(
            "leads",
            "predictions",
            "active_model",
            F.lit(clock_mode).alias("clock_mode"),
            instant_lit(clock_at).alias("clock_at"),
            F.lit(clock_mode != "wall").alias("pinned"),
            F.lit(int(horizon_hours)).cast("int").alias("horizon_hours"),
            F.lit(int(support_minutes)).cast("int").alias("support_minutes"),
        )
    )
