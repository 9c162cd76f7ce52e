"""The live call queue: decay past the model's age support, expected value, rank, tiers.

Plan: curated leads (pruned to the horizon on the raw scan) joined to their newest score;
per-row decay expressions; then a distributed global rank (range partitioning) instead of
a single-partition window.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadpulse.config import QueueConfig, instant_lit
from leadpulse.functions.exprs import decayed_probability, total_age_minutes
from leadpulse.functions.ranking import global_row_number, tie_span
from leadpulse.operators.curate import curated_leads, latest_prediction

QUEUE_COLUMNS = [
    "lead_id",
    "model_version",
    "probability",
    "expected_margin",
    "product_type",
    "channel",
    "completed_purchase",
    "current_age_minutes",
    "excess_minutes",
    "is_stale",
    "decayed_probability",
    "expected_value",
    "priority_rank",
    "priority_tier",
]


def horizon_lower_bound(now: datetime, min_minutes: int | None, cfg: QueueConfig) -> datetime:
    """Earliest created_at a lead can have and still be inside the horizon.

    age = minutes + max(now - created, 0) <= horizon implies
    created >= now - (horizon - min(minutes)). The bound is exact for any data: it uses the
    smallest capture age actually present.
    """
    slack = 0 if min_minutes is None else max(-int(min_minutes), 0)
    return now - timedelta(minutes=cfg.horizon_minutes + slack)


def recent_lead_rows(lead_rows: DataFrame, lower: datetime) -> DataFrame:
    """Raw rows written at or after ``lower``.

    Safe before newest-write curation: a lead whose newest row is older than ``lower``
    has no row at or after it, and a lead whose newest row is kept keeps it as newest.
    The predicate reaches the Parquet scan as a pushed filter.
    """
    return lead_rows.filter(F.col("created_at") >= instant_lit(lower))


def decorate(latest: DataFrame, now: datetime | Column, cfg: QueueConfig) -> DataFrame:
    """Per-row queue expressions on latest_prediction rows; horizon filter applied.

    ``now`` may be a column, for rows of many moments."""
    now_c = now if isinstance(now, Column) else instant_lit(now)
    age = total_age_minutes(F.col("minutes_since_abandonment"), F.col("lead_created_at"), now_c)
    out = latest.withColumn("current_age_minutes", age).filter(
        F.col("current_age_minutes") <= F.lit(cfg.horizon_minutes)
    )
    excess = F.least(
        F.greatest(F.col("current_age_minutes") - F.lit(cfg.support_minutes), F.lit(0.0)),
        F.lit(cfg.cap_minutes),
    )
    out = (
        out.withColumn("excess_minutes", excess)
        .withColumn("is_stale", F.col("current_age_minutes") > F.lit(cfg.support_minutes))
        .withColumn(
            "decayed_probability",
            decayed_probability(F.col("probability"), F.col("excess_minutes"), cfg.decay_per_hour),
        )
        .withColumn(
            "expected_value",
            F.col("decayed_probability") * F.coalesce(F.col("expected_margin"), F.lit(0.0)),
        )
    )
    return out


def tier_of(percent_rank: Column, cfg: QueueConfig) -> Column:
    tier = F.lit(cfg.bottom_tier)
    for name, cut in reversed(cfg.tiers):
        tier = F.when(percent_rank >= F.lit(cut), F.lit(name)).otherwise(tier)
    return tier


def rank_queue(decorated: DataFrame, cfg: QueueConfig, num_partitions: int | None = None) -> DataFrame:
    """priority_rank (EV desc, nulls first, lead_id asc) and tier by percent rank of EV.

    percent rank = rows with a smaller EV / (n - 1), a null EV counting as the largest;
    equal EVs share it. n comes from the same distributed ranking (max row number).
    """
    order = [F.col("expected_value").desc_nulls_first(), F.col("lead_id").asc()]
    ranked = global_row_number(decorated, order, "priority_rank", num_partitions)
    spans = tie_span(ranked, ["expected_value"], "priority_rank")
    total = ranked.agg(F.count(F.lit(1)).alias("_n"))
    with_n = spans.crossJoin(F.broadcast(total))
    pr = F.when(F.col("_n") <= 1, F.lit(0.0)).otherwise(
        (F.col("_n") - F.col("_tie_last")) / (F.col("_n") - F.lit(1))
    )
    return with_n.withColumn("priority_tier", tier_of(pr, cfg)).select(*QUEUE_COLUMNS)


def current_priority(
    lead_rows: DataFrame,
    score_history: DataFrame,
    now: datetime,
    cfg: QueueConfig = QueueConfig(),
    prune_before: datetime | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """The call queue at ``now``.

    ``prune_before`` (from ``horizon_lower_bound``) drops raw rows that cannot reach the
    queue before curation, so the dedup touches only the horizon's rows.
    Scores are semi-joined to the surviving leads before their own newest-row reduction.
    """
    rows = lead_rows
    if prune_before is not None:
        rows = recent_lead_rows(lead_rows, prune_before)
    curated = curated_leads(rows)
    scores = score_history.join(curated.select("lead_id"), "lead_id", "left_semi")
    latest = latest_prediction(curated, scores)
    return rank_queue(decorate(latest, now, cfg), cfg, num_partitions)
