"""Newest-write-wins curation of raw lead rows and of the score history.

Both reductions are ``row_number() = 1`` over a per-key window. Catalyst plans them
with a partial WindowGroupLimit before the shuffle, so every map task keeps only its
own newest row per key: a hot key (the placeholder lead id holds a large share of all
rows) is reduced map-side and never reaches one reducer whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadpulse.functions.quantiles import exact_median
from leadpulse.schema import LEAD_COLUMNS, LEAD_VALUE_COLUMNS


def newest_per_key(df: DataFrame, key: str | list[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``key``: the first row under ``order`` (a total order within the key)."""
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_lp_rn", F.row_number().over(w)).filter("_lp_rn = 1").drop("_lp_rn")


def curated_leads(lead_rows: DataFrame) -> DataFrame:
    """Current state of every lead: its row with the latest created_at, then largest row_id.

    Exact copies share (created_at, row_id) and hold equal values, so whichever copy wins
    the result is the same; older rows never fill the winner's nulls.
    """
    return newest_per_key(
        lead_rows.select(*LEAD_COLUMNS),
        "lead_id",
        [F.col("created_at").desc(), F.col("row_id").desc()],
    )


def newest_scores(score_history: DataFrame, model_version: str | None = None) -> DataFrame:
    """Newest score per lead (latest predicted_at, then largest score_id).

    With ``model_version`` only that version's scores are considered.
    """
    scores = score_history
    if model_version is not None:
        scores = scores.filter(F.col("model_version") == F.lit(model_version))
    return newest_per_key(
        scores, "lead_id", [F.col("predicted_at").desc(), F.col("score_id").desc()]
    )


LATEST_PREDICTION_COLUMNS = [
    "lead_id",
    "model_version",
    "probability",
    "score",
    "scored_at_age_minutes",
    "predicted_at",
    "batch_id",
    "lead_created_at",
    "product_type",
    "channel",
    "expected_margin",
    "minutes_since_abandonment",
    "completed_purchase",
]


def latest_prediction(curated: DataFrame, score_history: DataFrame) -> DataFrame:
    """Each curated lead joined to its newest score of any model version (inner join).

    lead_created_at is the curated row's created_at, not the stamp stored with the score.
    Both sides come out hash-partitioned on lead_id, so the join adds no shuffle.
    """
    scores = newest_scores(score_history).select(
        "lead_id",
        "model_version",
        "probability",
        "score",
        "scored_at_age_minutes",
        "predicted_at",
        "batch_id",
    )
    leads = curated.select(
        "lead_id",
        F.col("created_at").alias("lead_created_at"),
        "product_type",
        "channel",
        F.col("expected_margin").cast("double").alias("expected_margin"),
        "minutes_since_abandonment",
        "completed_purchase",
    )
    return scores.join(leads, "lead_id", "inner").select(*LATEST_PREDICTION_COLUMNS)


def load_report(lead_rows: DataFrame) -> DataFrame:
    """Rows loaded and how many repeat a lead id (exact copies counted each time)."""
    return lead_rows.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("lead_id").alias("distinct_leads"),
    ).select(
        "total_rows",
        "distinct_leads",
        (F.col("total_rows") - F.col("distinct_leads")).alias("duplicate_ids"),
    )


def duplicate_audit(lead_rows: DataFrame) -> DataFrame:
    """For leads written more than once: which columns vary and how far apart the writes are.

    Rows equal in row_id are exact copies, so a lead has two or more distinct rows exactly
    when its smallest and largest row_id differ. A column holds more than one distinct
    non-null value exactly when its min and max differ (both ignore nulls). Everything is
    one hash aggregate per lead (fixed-width buffers, map-side combined) instead of a
    distinct count per column; the per-column results are then unpivoted into rows.
    """
    per_lead = lead_rows.groupBy("lead_id").agg(
        (F.min("row_id") != F.max("row_id")).alias("_repeated"),
        ((F.unix_micros(F.max("created_at")) - F.unix_micros(F.min("created_at"))) / 60e6).alias(
            "_gap"
        ),
        F.coalesce(
            F.min("minutes_since_abandonment") == F.max("minutes_since_abandonment"), F.lit(True)
        ).alias("_same_age"),
        *[
            F.coalesce(F.min(c) != F.max(c), F.lit(False)).alias(f"_v_{c}")
            for c in LEAD_VALUE_COLUMNS
        ],
    )
    repeated = per_lead.filter("_repeated")
    summary = repeated.agg(
        F.count(F.lit(1)).alias("repeated_leads"),
        F.min("_gap").alias("gap_min"),
        F.max("_gap").alias("gap_max"),
        F.count_if(F.col("_same_age")).alias("same_age_leads"),
        *[F.count_if(F.col(f"_v_{c}")).alias(c) for c in LEAD_VALUE_COLUMNS],
    )
    # One row even if no lead repeats.
    median = exact_median(repeated, "_gap", out_col="gap_median").agg(F.max("gap_median").alias("gap_median"))
    stacked = summary.crossJoin(median).unpivot(
        ["repeated_leads", "gap_min", "gap_median", "gap_max", "same_age_leads"],
        LEAD_VALUE_COLUMNS,
        "column_name",
        "leads_varying",
    )
    return stacked.select(
        "column_name",
        F.col("repeated_leads").cast("long"),
        F.col("leads_varying").cast("long"),
        F.col("gap_min").cast("double"),
        F.col("gap_median").cast("double"),
        F.col("gap_max").cast("double"),
        F.col("same_age_leads").cast("long"),
    )
