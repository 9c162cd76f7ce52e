"""Training windows and ranking-metric jobs over stored scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadpulse.functions.isotonic import isotonic_fit
from leadpulse.operators import metrics, registry, split
from leadpulse.operators.curate import latest_prediction, newest_scores
from leadpulse.plans.context import LeadData


def training_rows(d: LeadData, maturity_days: int = 7) -> DataFrame:
    return split.training_data(d.lead_rows, d.curated, maturity_days)


def split_rows(d: LeadData, holdout_days: int = 28, validation_days: int = 28) -> DataFrame:
    return split.temporal_split(training_rows(d), holdout_days, validation_days)


def training_data(spark: SparkSession, data_dir: str, maturity_days: int = 7) -> DataFrame:
    """Curated leads whose outcome is known and old enough to be final."""
    return training_rows(LeadData(spark, data_dir), maturity_days).select(
        "lead_id",
        "created_at",
        "product_type",
        "channel",
        "price",
        "minutes_since_abandonment",
        "expected_margin",
        "completed_purchase",
    )


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_rows(LeadData(spark, data_dir)).select(
        "lead_id", "created_at", "completed_purchase", "split"
    )


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return split.split_summary(split_rows(LeadData(spark, data_dir)))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return split.class_weights(split_rows(LeadData(spark, data_dir)))


def regime_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return split.regime_ratio(split_rows(LeadData(spark, data_dir)))


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    d = LeadData(spark, data_dir)
    return metrics.scored_set(latest_prediction(d.curated, d.score_history))


def at_k_metrics(spark: SparkSession, data_dir: str, ks=metrics.DEFAULT_KS) -> DataFrame:
    return metrics.at_k(_scored(spark, data_dir), ks)


def gains_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.gains_curve(_scored(spark, data_dir))


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.calibration_curve(_scored(spark, data_dir))


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.average_precision(_scored(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_auc(_scored(spark, data_dir))


def brier_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.brier(_scored(spark, data_dir))


def evaluation_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metric record for stored scores of the holdout window's leads."""
    d = LeadData(spark, data_dir)
    holdout = split_rows(d).filter(F.col("split") == "holdout").select("lead_id")
    scored = metrics.scored_set(latest_prediction(d.curated, d.score_history)).join(
        holdout, "lead_id", "left_semi"
    )
    return metrics.evaluation_bundle(scored)


def recalibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each probability that the active model has stored, the purchase rate it now stands for.

    The newest scores of leads with a final outcome are refitted by a never-falling step
    function, so the ranking stays as it is. Without an active version there are no rows.
    """
    d = LeadData(spark, data_dir)
    active = registry.active_version(d.table("model_registry")).select(F.col("version").alias("model_version"))
    scores = newest_scores(d.score_history.join(F.broadcast(active), "model_version", "left_semi"))
    known = scores.join(training_rows(d).select("lead_id", "completed_purchase"), "lead_id")
    return isotonic_fit(known, "probability", "completed_purchase").select(
        "probability", F.col("n").alias("leads"), "observed", F.col("fitted").alias("recalibrated")
    )
