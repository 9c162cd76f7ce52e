"""Rehearsal of a randomised call trial on past leads: who would each arm have called, and would
the difference in purchases have been large enough to trust?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadpulse.functions.exprs import rule_score, safe_div
from leadpulse.functions.ranking import global_row_number
from leadpulse.operators.analytics import kpi_summary, known_outcome
from leadpulse.operators.curate import newest_scores

ARMS = ("control", "heuristic", "model")
#: One lead in this many is called.
CALL_EVERY = 5
#: Smallest relative rise in purchases that the trial should find, with 80 % power at the 5 %
#: level: (1.96 + 0.84) squared.
RISE = 1.2
POWER = 7.84
Z = 1.96


def arm_calls(curated: DataFrame, score_history: DataFrame) -> DataFrame:
    """Scored leads with a known outcome: ``arm`` number by a hash of the id, and whether the arm's
    own order (hash, hand rule or model) would have ``called`` the lead."""
    leads = known_outcome(curated).select("lead_id", F.col("completed_purchase").alias("bought"), rule_score().alias("rule"))
    leads = leads.join(newest_scores(score_history).select("lead_id", "probability"), "lead_id")
    leads = leads.withColumn("draw", F.sha2("lead_id", 256))
    arm = F.conv(F.substring("draw", 1, 8), 16, 10).cast("long") % len(ARMS)
    leads = leads.withColumn("arm", arm.cast("int"))
    urgency = F.when(F.col("arm") == 1, F.col("rule")).when(F.col("arm") == 2, F.col("probability")).otherwise(0.0)
    order = [F.col("arm"), F.col("urgency").desc(), F.col("draw")]
    ranked = global_row_number(leads.select("arm", "bought", "draw", urgency.alias("urgency")), order, "place")
    sizes = ranked.groupBy("arm").agg(F.min("place").alias("start"), F.floor(F.count("*") / CALL_EVERY).alias("calls"))
    return ranked.join(F.broadcast(sizes), "arm").select("arm", "bought", (F.col("place") - F.col("start") < F.col("calls")).alias("called"))


def call_trial(curated: DataFrame, score_history: DataFrame) -> DataFrame:
    """One row per arm: conversion among its calls, the difference from the control arm with a 95 %
    interval, and the calls that a trial needs to find a rise of a fifth.

    An arm without leads has zeros; what would divide by zero is null.
    """
    found = arm_calls(curated, score_history).groupBy("arm").agg(
        F.count("*").alias("leads"),
        F.count_if("called").alias("called"),
        F.count_if(F.col("called") & (F.col("bought") == 1)).alias("buyers"),
    )
    arms = curated.sparkSession.range(len(ARMS)).select(F.col("id").cast("int").alias("arm"))
    share = safe_div(F.col("buyers"), F.col("called"))
    arms = arms.join(found, "arm", "left").fillna(0).withColumn("conversion", share)
    arms = arms.withColumn("variance", safe_div(F.col("conversion") * (1 - F.col("conversion")), F.col("called")))
    control = arms.filter("arm = 0").select(*[F.col(c).alias(f"control_{c}") for c in ("called", "conversion", "variance")])

    base, risen = F.col("base"), F.least(F.col("base") * RISE, F.lit(1.0))
    spread = base * (1 - base) + risen * (1 - risen)
    needed = kpi_summary(curated).select(F.col("conversion").alias("base")).select(
        F.ceil(safe_div(POWER * spread, (risen - base) * (risen - base))).alias("needed_calls")
    )
    treated = F.col("arm") > 0
    difference = F.col("conversion") - F.col("control_conversion")
    margin = Z * F.sqrt(F.col("variance") + F.col("control_variance"))
    enough = F.least("called", "control_called") >= F.col("needed_calls")
    apart = (F.col("ci_low") > 0) | (F.col("ci_high") < 0)
    return (
        arms.crossJoin(control)
        .crossJoin(needed)
        .withColumn("difference", F.when(treated, difference))
        .withColumn("ci_low", F.col("difference") - margin)
        .withColumn("ci_high", F.col("difference") + margin)
        .select(
            F.element_at(F.array(*map(F.lit, ARMS)), F.col("arm") + 1).alias("arm"),
            "leads",
            "called",
            "buyers",
            "conversion",
            "difference",
            "ci_low",
            "ci_high",
            "needed_calls",
            F.when(treated, F.coalesce(enough & apart, F.lit(False))).alias("conclusive"),
        )
    )
