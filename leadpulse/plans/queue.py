"""Queue jobs: each takes a session and the folder holding the tables, returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadpulse.config import QueueConfig, instant_lit
from leadpulse.operators import analytics, backtest, curate, queue_reports, registry, trial
from leadpulse.operators.curate import latest_prediction as _latest
from leadpulse.plans.context import LeadData


def curated_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per lead (newest write wins)."""
    return LeadData(spark, data_dir).curated


def lead_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return curate.load_report(LeadData(spark, data_dir).lead_rows)


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return curate.duplicate_audit(LeadData(spark, data_dir).lead_rows)


def latest_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    d = LeadData(spark, data_dir)
    return _latest(d.curated, d.score_history)


def current_priority(
    spark: SparkSession,
    data_dir: str,
    clock_mode: str = "dataset",
    clock_at: str | None = None,
    cfg: QueueConfig = QueueConfig(),
) -> DataFrame:
    """The ranked, tiered call queue at the resolved clock."""
    return LeadData(spark, data_dir, clock_mode, clock_at, cfg).queue()


def queue_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    return queue_reports.queue_by_tier(LeadData(spark, data_dir).queue())


def queue_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    return queue_reports.queue_composition(LeadData(spark, data_dir).queue())


def decay_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return queue_reports.decay_impact(LeadData(spark, data_dir).queue())


def queue_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The queue at the start of each past day, and how many later buyers its top tiers held."""
    d = LeadData(spark, data_dir)
    return backtest.queue_backtest(d.lead_rows, d.score_history, d.queue_cfg)


def call_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """A randomised call trial rehearsed on past leads: by chance, by the hand rule, by the model."""
    d = LeadData(spark, data_dir)
    return trial.call_trial(d.curated, d.score_history)


def queue_page(
    spark: SparkSession,
    data_dir: str,
    tier: str | None = None,
    channel: str | None = None,
    product_type: str | None = None,
    limit: int = 50,
    offset: int = 0,
) -> DataFrame:
    q = LeadData(spark, data_dir).queue()
    return queue_reports.queue_page(q, tier, channel, product_type, limit, offset)


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    d = LeadData(spark, data_dir)
    return queue_reports.score_distribution(_latest(d.curated, d.score_history))


def monitoring_snapshot(spark: SparkSession, data_dir: str, newly_scored: int = 0) -> DataFrame:
    d = LeadData(spark, data_dir)
    active = registry.active_version(d.table("model_registry")).select(
        F.col("version").alias("model_version")
    )
    return queue_reports.monitoring_snapshot(d.queue(), active, newly_scored)


def horizon_table(spark: SparkSession, data_dir: str) -> DataFrame:
    d = LeadData(spark, data_dir)
    return queue_reports.horizon_table(_latest(d.curated, d.score_history))


def scatter_sample(spark: SparkSession, data_dir: str, limit: int = 2500) -> DataFrame:
    """Queued leads plus an md5-ordered background; segments = the four-point rule score."""
    d = LeadData(spark, data_dir)
    segments = analytics.rule_baseline(d.curated).withColumnRenamed("rule_score", "segment")
    return queue_reports.scatter_sample(d.curated, d.queue(), segments, limit)


def lead_lookup(spark: SparkSession, data_dir: str, ids: DataFrame | list | None = None) -> DataFrame:
    """Current record and newest score for a set of ids.

    Without ``ids`` the set is every lead id named in the score history, which includes
    ids that never reached the lead table (they give no row).
    """
    d = LeadData(spark, data_dir)
    if ids is None:
        ids = d.score_history.select("lead_id")
    elif isinstance(ids, list):
        ids = spark.createDataFrame([(i,) for i in ids], "lead_id string")
    return queue_reports.lead_lookup(d.curated, curate.newest_scores(d.score_history), ids)


def regime_census(spark: SparkSession, data_dir: str) -> DataFrame:
    d = LeadData(spark, data_dir)
    cfg = d.queue_cfg
    return analytics.regime_census(
        d.curated, instant_lit(d.now), cfg.support_minutes, cfg.horizon_minutes
    )


def health_counts(
    spark: SparkSession, data_dir: str, clock_mode: str = "dataset", clock_at: str | None = None
) -> DataFrame:
    d = LeadData(spark, data_dir, clock_mode, clock_at)
    cfg = d.queue_cfg
    return registry.health_counts(
        d.lead_rows,
        d.score_history,
        d.table("model_registry"),
        clock_mode,
        d.now,
        cfg.horizon_hours,
        cfg.support_minutes,
    )


def model_version_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.model_version_listing(LeadData(spark, data_dir).table("model_registry"))


def active_model_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.active_model_detail(LeadData(spark, data_dir).table("model_registry"))


def job_history(spark: SparkSession, data_dir: str, limit: int = 25) -> DataFrame:
    return registry.job_history(LeadData(spark, data_dir).table("run_log"), limit)


def drift_verdict(spark: SparkSession, data_dir: str, limit: int = 50) -> DataFrame:
    return registry.drift_verdict(LeadData(spark, data_dir).table("monitor_snaps"), limit)
