"""Monthly training: candidates on the train window, selection on validation, calibrated refit,
one holdout evaluation, and registration as the single active version.

Model store layout (a folder on shared storage)::

    models/<version>/model        PipelineModel: encoding, base model, isotonic ensemble
    models/<version>/reference    fitted population reference (Parquet, one row per product)
    registry/                     one Parquet row per trained version (appended)
    run_log/                      one Parquet row per job run (appended)

The active version is the newest registered one, and versions only rise. A run writes its
registry row last: if it fails, the old model stays active.
"""

from __future__ import annotations

import json
import os
import traceback
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadpulse.config import as_utc
from leadpulse.functions.exprs import rule_score
from leadpulse.operators import interpret, metrics
from leadpulse.operators import model as M
from leadpulse.operators.features import feature_reference, lead_features
from leadpulse.session import reliable_checkpoint, side_by_side, spread
from leadpulse.sources.tables import stored_table

KEEP = ["completed_purchase", "created_at", "split", "expected_margin"]

SPLIT_STATS = [
    ("train", "train"),
    ("validation", "valid"),
    ("holdout", "test"),
]

TRAIN_ROW_COLUMNS = [
    "version",
    "algorithm",
    "is_active",
    "train_rows",
    "valid_rows",
    "test_rows",
    "train_period_start",
    "train_period_end",
    "valid_period_start",
    "valid_period_end",
    "test_period_start",
    "test_period_end",
    "base_rate_train",
    "base_rate_valid",
    "base_rate_test",
    "pr_auc",
    "roc_auc",
    "brier",
]


@dataclass
class TrainedModel:
    version: str
    algorithm: str
    model: PipelineModel
    reference: DataFrame
    path: str


VERSION = "%Y%m%dT%H%M%SZ"


def next_version(newest: str | None, at: datetime) -> str:
    """The training time as a version; a second after the newest one if that isn't earlier."""
    version = at.astimezone(timezone.utc).strftime(VERSION)
    if newest and version <= newest:
        version = (datetime.strptime(newest, VERSION) + timedelta(seconds=1)).strftime(VERSION)
    return version


def featurize(split_rows: DataFrame, splits: tuple[str, ...], reference: DataFrame) -> DataFrame:
    rows = split_rows.filter(F.col("split").isin(*splits))
    return lead_features(rows, reference, KEEP)


def candidate_results(split_rows: DataFrame, candidates=("logistic_regression",), seed: int = 42) -> DataFrame:
    """Candidates fitted on train and scored on validation; rule and random order on
    validation and holdout. ``selected`` marks the best validation average precision."""
    for name in candidates:
        M.check_algorithm(name)
    # Iterative fits re-plan their input many times: cut the lineage first.
    reference = reliable_checkpoint(feature_reference(split_rows.filter(F.col("split") == "train")))
    feats = reliable_checkpoint(featurize(split_rows, ("train", "validation", "holdout"), reference)).cache()
    scored = []
    for name in candidates:
        fitted = M.fit_base(M.with_balanced_weights(feats.filter(F.col("split") == "train")), name, "", seed)
        out = fitted.transform(feats.filter(F.col("split") == "validation"))
        scored.append(
            out.select(
                F.lit(name).alias("algorithm"),
                F.lit("validation").alias("scored_on"),
                F.col("completed_purchase").cast("int").alias("y"),
                M.probability_of().alias("s"),
            )
        )
    evals = feats.filter(F.col("split").isin("validation", "holdout"))
    scored.append(
        evals.select(
            F.lit("rule").alias("algorithm"),
            F.col("split").alias("scored_on"),
            F.col("completed_purchase").cast("int").alias("y"),
            rule_score().cast("double").alias("s"),
        )
    )
    scored.append(
        evals.select(
            F.lit("random").alias("algorithm"),
            F.col("split").alias("scored_on"),
            F.col("completed_purchase").cast("int").alias("y"),
            M.random_order_score(seed).alias("s"),
        )
    )
    union = scored[0]
    for s in scored[1:]:
        union = union.unionByName(s)
    results = M.grouped_metrics(union, ["algorithm", "scored_on"]).cache()
    is_candidate = F.col("algorithm").isin(*candidates) & (F.col("scored_on") == "validation")
    best = (
        results.filter(is_candidate)
        .orderBy(F.col("pr_auc").desc_nulls_last(), F.col("algorithm"))
        .select("algorithm")
        .first()["algorithm"]
    )
    return results.select(
        "algorithm",
        "scored_on",
        F.col("rows").cast("long"),
        "pr_auc",
        "roc_auc",
        "brier",
        (is_candidate & (F.col("algorithm") == F.lit(best))).alias("selected"),
    )


def split_stats(split_rows: DataFrame) -> dict:
    stats = {}
    rows = split_rows.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("created_at").alias("start"),
        F.max("created_at").alias("end"),
        F.avg(F.col("completed_purchase").cast("double")).alias("rate"),
    )
    found = {r["split"]: r for r in rows.collect()}
    for split, short in SPLIT_STATS:
        r = found.get(split)
        stats[f"{short}_rows"] = int(r["n"]) if r else 0
        stats[f"{short}_period_start"] = r["start"] if r else None
        stats[f"{short}_period_end"] = r["end"] if r else None
        stats[f"base_rate_{short}"] = float(r["rate"]) if r else None
    return stats


def refit_features(split_rows: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Reference fitted on train + validation, and by it the features of those leads and of the
    holdout."""
    reference = reliable_checkpoint(feature_reference(split_rows.filter(F.col("split").isin("train", "validation"))))
    feats, hold = side_by_side(
        lambda: reliable_checkpoint(featurize(split_rows, ("train", "validation"), reference)),
        lambda: reliable_checkpoint(featurize(split_rows, ("holdout",), reference)),
    )
    return reference, feats, hold


def calibrated_holdout(split_rows: DataFrame, algorithm: str, seed: int = 42):
    """Refit on train + validation with a fresh reference and calibrate.

    Returns (model, reference, holdout features).
    """
    reference, feats, hold = refit_features(split_rows)
    return M.fit_calibrated(feats, algorithm, seed), reference, hold


def holdout_report(model: PipelineModel, algorithm: str, hold: DataFrame, seed: int = 42) -> dict:
    """What the registry keeps about the model's one evaluation: metrics, gains, calibration,
    importance and, for linear models, the equation. All are short lists."""

    def scores() -> dict:
        found = M.score(model, hold, ["completed_purchase", "expected_margin"]).select(
            "lead_id",
            F.col("completed_purchase").cast("int").alias("y"),
            F.col("calibrated_probability").alias("s"),
            F.coalesce(F.col("expected_margin").cast("double"), F.lit(0.0)).alias("m"),
        )
        found = reliable_checkpoint(found)
        held, gains, calibration = side_by_side(
            lambda: M.grouped_metrics(found.withColumn("k", F.lit(1)), ["k"]).first(),
            lambda: metrics.gains_curve(found).collect(),
            lambda: metrics.calibration_curve(found).orderBy("bucket").collect(),
        )
        return {
            "metrics": (held["pr_auc"], held["roc_auc"], held["brier"]),
            "gains": [tuple(r) for r in gains],
            "calibration": [tuple(r) for r in calibration],
        }

    def importance() -> dict:
        found = interpret.permutation_importance(model, hold, interpret.feature_direction(hold), seed=seed)
        return {"feature_importance": [tuple(r) for r in found.collect()]}

    def equation() -> dict:
        terms = interpret.linear_terms(model, hold, algorithm).orderBy("rank").collect()
        return {"equation": [(r["term"], r["weight"]) for r in terms] or None}

    parts = side_by_side(scores, importance, equation)
    return {name: value for part in parts for name, value in part.items()}


RUN_LOG = (
    "job_name string, status string, trigger string, started_at timestamp, finished_at timestamp, "
    "duration_ms int, rows_processed int, detail string, error string"
)


def record_run(spark: SparkSession, store: str, job: str, fn):
    """Run ``fn``, which returns (result, rows, details), and append the outcome to the run log:
    start, finish, status, rows, details as JSON, error."""
    started = datetime.now(timezone.utc)

    def log(status: str, rows: int | None, detail: dict, error: str | None) -> None:
        finished = datetime.now(timezone.utc)
        took = int((finished - started).total_seconds() * 1000)
        row = (job, status, "manual", started, finished, took, rows, json.dumps(detail), error)
        spark.createDataFrame([row], RUN_LOG).write.mode("append").parquet(os.path.join(store, "run_log"))

    try:
        result, rows, detail = fn()
    except Exception:
        log("failed", None, {}, traceback.format_exc())
        raise
    log("success", rows, detail, None)
    return result


_SCORES = "pr_auc: double, roc_auc: double, brier: double"

REGISTRY = (
    "version string, algorithm string, trained_at timestamp, train_rows int, valid_rows int, test_rows int, "
    + "".join(f"{part}_period_start timestamp, {part}_period_end timestamp, base_rate_{part} double, " for part in ("train", "valid", "test"))
    + "hyperparams string, "
    + f"metrics struct<{_SCORES}>, selection_metrics struct<{_SCORES}>, "
    + f"candidate_results array<struct<algorithm: string, scored_on: string, {_SCORES}>>, "
    + "feature_importance array<struct<feature: string, importance: double, std: double, direction: string>>, "
    + "equation array<struct<term: string, weight: double>>, "
    + "gains array<struct<depth: double, captured: double>>, "
    + "calibration array<struct<bucket: int, leads: long, predicted: double, observed: double>>, "
    + "artifact_path string"
)


def read_registry(spark: SparkSession, store: str) -> DataFrame:
    """Registered versions; ``is_active`` marks the newest, so exactly one row is active."""
    reg = stored_table(spark, store, "registry", T.StructType.fromDDL(REGISTRY))
    newest = reg.agg(F.max("version").alias("_newest"))
    return reg.crossJoin(newest).withColumn("is_active", F.col("version") == F.col("_newest")).drop("_newest")


def load_model(spark: SparkSession, store: str, version: str, algorithm: str) -> TrainedModel:
    path = os.path.join(store, "models", version)
    model = PipelineModel.load(os.path.join(path, "model"))
    reference = spark.read.parquet(os.path.join(path, "reference"))
    return TrainedModel(version, algorithm, model, reference, path)


def train(split_rows: DataFrame, store: str, candidates=("logistic_regression",), seed: int = 42, at: datetime | None = None):
    """Select, refit, calibrate, evaluate and register. Returns (TrainedModel, one-row DataFrame).

    Nothing is registered unless every step before registration succeeds.
    """
    spark = split_rows.sparkSession
    at = at or datetime.now(timezone.utc)

    def work():
        newest = read_registry(spark, store).agg(F.max("version")).first()[0]
        version = next_version(newest, at)
        rows = spread(split_rows)
        stats = split_stats(rows)
        if not stats["valid_rows"] or not stats["test_rows"]:
            raise ValueError("empty validation or holdout window")

        def compare() -> tuple:
            found = candidate_results(rows, candidates, seed).collect()
            return found, next(r for r in found if r["selected"])

        if len(candidates) == 1:  # nothing to wait for
            algorithm = candidates[0]
            (found, chosen), (model, reference, hold) = side_by_side(compare, lambda: calibrated_holdout(rows, algorithm, seed))
        else:
            (found, chosen), (reference, feats, hold) = side_by_side(compare, lambda: refit_features(rows))
            algorithm = chosen["algorithm"]
            model = M.fit_calibrated(feats, algorithm, seed)
        path = os.path.join(store, "models", version)
        report, *_ = side_by_side(
            lambda: holdout_report(model, algorithm, hold, seed),
            lambda: model.write().overwrite().save(os.path.join(path, "model")),
            lambda: reference.write.mode("overwrite").parquet(os.path.join(path, "reference")),
        )
        row = {
            "version": version,
            "algorithm": algorithm,
            "trained_at": at,
            "hyperparams": json.dumps(M.hyperparameters(algorithm) | {"calibration": "isotonic", "folds": M.FOLDS, "seed": seed}),
            "selection_metrics": (chosen["pr_auc"], chosen["roc_auc"], chosen["brier"]),
            "candidate_results": [(r["algorithm"], r["scored_on"], r["pr_auc"], r["roc_auc"], r["brier"]) for r in found],
            "artifact_path": path,
            **stats,
            **report,
        }
        columns = T.StructType.fromDDL(REGISTRY)
        values = (as_utc(v) if isinstance(v, datetime) else v for v in (row[name] for name in columns.names))
        spark.createDataFrame([tuple(values)], columns).write.mode("append").parquet(os.path.join(store, "registry"))
        trained = TrainedModel(version, algorithm, model, spark.read.parquet(os.path.join(path, "reference")), path)
        return trained, stats["train_rows"] + stats["valid_rows"] + stats["test_rows"], {"version": version}

    trained = record_run(spark, store, "train", work)
    out = read_registry(spark, store).filter(F.col("version") == trained.version).select(
        "version",
        "algorithm",
        "is_active",
        *[c for c in TRAIN_ROW_COLUMNS if c.endswith("_rows") or "_period_" in c or c.startswith("base_rate")],
        F.col("metrics.pr_auc").alias("pr_auc"),
        F.col("metrics.roc_auc").alias("roc_auc"),
        F.col("metrics.brier").alias("brier"),
    )
    return trained, out.select(*TRAIN_ROW_COLUMNS)
