"""Replay the call queue at many past moments in one pass.

A moment sees only what had been written by then. Each lead row is listed for the moments at
which it can still be in the queue, and each score for the first moment that sees it; per
moment and lead the newest of each is kept. Running down a lead's moments then carries its last
score forward, so no moment reads the history again and a lead never has more rows than there
are moments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadpulse.config import QueueConfig
from leadpulse.functions.exprs import rule_score
from leadpulse.functions.ranking import global_row_number, tie_span
from leadpulse.operators.curate import curated_leads, newest_per_key
from leadpulse.operators.priority import decorate, tier_of

DAY_MICROS = 86_400_000_000


def _instant(moment: Column) -> Column:
    return F.timestamp_micros(moment * F.lit(DAY_MICROS))


def leads_at(lead_rows: DataFrame, first: int, last: int, horizon_minutes: float) -> DataFrame:
    """The newest row of each lead at each day start (numbered from the epoch) from ``first`` to
    ``last``, for leads that can be within the horizon."""
    earliest_age = lead_rows.agg(F.min("minutes_since_abandonment")).first()[0]
    reach = int((horizon_minutes + max(-(earliest_age or 0), 0)) * 60_000_000)
    written = F.unix_micros("created_at")
    start = F.greatest(F.ceil(written / DAY_MICROS), F.lit(first))
    end = F.least(F.floor((written + reach) / DAY_MICROS), F.lit(last))
    seen = lead_rows.filter(start <= end).withColumn("moment", F.explode(F.sequence(start, end)))
    return newest_per_key(seen, ["moment", "lead_id"], [F.col("created_at").desc(), F.col("row_id").desc()])


def scores_at(leads: DataFrame, score_history: DataFrame, first: int, last: int) -> DataFrame:
    """``leads`` (one row per moment and lead) with ``probability`` of the lead's newest score
    by then; leads without one drop out."""
    order = [F.col("predicted_at").desc(), F.col("score_id").desc()]
    seen_from = F.greatest(F.ceil(F.unix_micros("predicted_at") / DAY_MICROS), F.lit(first))
    scores = newest_per_key(score_history.withColumn("moment", seen_from).filter(F.col("moment") <= last), ["moment", "lead_id"], order)
    both = leads.select("moment", "lead_id", F.struct(*[c for c in leads.columns if c not in ("moment", "lead_id")]).alias("lead"))
    both = both.unionByName(scores.select("moment", "lead_id", F.col("probability").alias("known")), allowMissingColumns=True)
    so_far = Window.partitionBy("lead_id").orderBy("moment").rangeBetween(Window.unboundedPreceding, 0)
    carried = both.withColumn("probability", F.last("known", ignorenulls=True).over(so_far))
    return carried.filter("lead is not null and probability is not null").select("moment", "lead_id", "probability", "lead.*")


def queue_backtest(lead_rows: DataFrame, score_history: DataFrame, cfg: QueueConfig = QueueConfig()) -> DataFrame:
    """One row per day start within the score history: the queue then, and who bought later.

    Outcomes come from each lead's newest row of all; everything else was known at the moment.
    """
    low, high = score_history.agg(F.min(F.unix_micros("predicted_at")), F.max(F.unix_micros("predicted_at"))).first()
    first, last = (low // DAY_MICROS + 1, high // DAY_MICROS) if low is not None else (1, 0)
    leads = leads_at(lead_rows, first, last, cfg.horizon_minutes).select(
        "moment",
        "lead_id",
        "minutes_since_abandonment",
        F.col("created_at").alias("lead_created_at"),
        F.col("expected_margin").cast("double").alias("expected_margin"),
        rule_score().alias("rule"),
    )
    queue = decorate(scores_at(leads, score_history, first, last), _instant(F.col("moment")), cfg)
    bought = curated_leads(lead_rows).select("lead_id", F.col("completed_purchase").alias("outcome"))
    queue = queue.join(bought, "lead_id").select("moment", "lead_id", "expected_value", "expected_margin", "rule", "outcome")

    by_value = [F.col("moment"), F.col("expected_value").desc_nulls_first(), F.col("lead_id")]
    ranked = tie_span(global_row_number(queue, by_value, "place"), ["moment", "expected_value"], "place")
    # One row per moment.
    sizes = ranked.groupBy("moment").agg(F.min("place").alias("start"), F.count("*").alias("n"))
    below = F.col("start") + F.col("n") - 1 - F.col("_tie_last")
    share = F.when(F.col("n") > 1, below / (F.col("n") - 1)).otherwise(0.0)
    called = ranked.join(F.broadcast(sizes), "moment").withColumn("called", tier_of(share, cfg).isin("P1", "P2"))

    by_rule = [F.col("moment"), F.col("rule").desc(), F.col("lead_id")]
    picked = global_row_number(called.drop("place", "_tie_first", "_tie_last"), by_rule, "place")
    calls = picked.groupBy("moment").agg(F.count_if("called").alias("calls"))
    picked = picked.join(F.broadcast(calls), "moment")
    by_rule_called = F.col("place") - F.col("start") < F.col("calls")
    buyer = F.coalesce(F.col("outcome") == 1, F.lit(False))
    margin = F.coalesce("expected_margin", F.lit(0.0))
    found = picked.groupBy("moment").agg(
        F.count("*").alias("queued"),
        F.count_if("called").alias("called"),
        F.count("outcome").alias("judged"),
        F.count_if(buyer).alias("buyers"),
        F.count_if(buyer & F.col("called")).alias("called_buyers"),
        F.count_if(buyer & by_rule_called).alias("rule_buyers"),
        F.sum(F.when(buyer, margin)).alias("margin"),
        F.sum(F.when(buyer & F.col("called"), margin)).alias("called_margin"),
    )
    moments = lead_rows.sparkSession.range(first, last + 1).withColumnRenamed("id", "moment")
    names = [c for c in found.columns if c != "moment"]
    return moments.join(found, "moment", "left").fillna(0, names).select(_instant(F.col("moment")).alias("replayed_at"), *names)
