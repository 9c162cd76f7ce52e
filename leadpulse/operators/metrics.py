"""Ranking and calibration metrics, exact and distributed.

Input everywhere: a scored frame with ``lead_id``, ``y`` (0/1), ``s`` (score) and ``m``
(margin, null as 0). Metrics that depend only on score groups (average precision, ROC
AUC) first collapse to one row per distinct score -- a map-side combined aggregate --
and run prefix sums over that; metrics that cut the ranked list at a row count
(precision at k, gains) use the distributed row number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadpulse.functions.quantiles import exact_quantiles
from leadpulse.functions.ranking import global_prefix_sums, global_row_number

DEFAULT_KS = (250, 500, 1000, 2500)


def scored_set(latest: DataFrame) -> DataFrame:
    """Newest scores of leads with a known outcome, in the metric input shape."""
    return latest.filter(F.col("completed_purchase").isNotNull()).select(
        "lead_id",
        F.col("completed_purchase").cast("int").alias("y"),
        F.col("probability").cast("double").alias("s"),
        F.coalesce(F.col("expected_margin").cast("double"), F.lit(0.0)).alias("m"),
    )


def _ranked(scored: DataFrame) -> DataFrame:
    return global_row_number(scored, [F.col("s").desc_nulls_last(), F.col("lead_id").asc()], "rn")


def at_k(scored: DataFrame, ks: Sequence[int] = DEFAULT_KS, ranked: DataFrame | None = None) -> DataFrame:
    """Precision, recall, lift and margin capture of the top k rows, for each k <= n."""
    ranked = ranked if ranked is not None else _ranked(scored)
    conv_m = F.when(F.col("y") == 1, F.col("m")).otherwise(F.lit(0.0))
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.sum("y").alias("total"),
        F.sum(conv_m).alias("total_m"),
    ]
    for k in ks:
        aggs += [
            F.sum(F.when(F.col("rn") <= k, F.col("y")).otherwise(0)).alias(f"c_{k}"),
            F.sum(F.when(F.col("rn") <= k, conv_m).otherwise(0.0)).alias(f"m_{k}"),
        ]
    wide = ranked.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(int(k)).alias("k"),
                    F.col(f"c_{k}").alias("caught"),
                    F.col(f"m_{k}").alias("caught_m"),
                )
                for k in ks
            ]
        )
    )
    long = wide.select("n", "total", "total_m", rows.alias("r")).select("n", "total", "total_m", "r.*")
    precision = F.col("caught") / F.col("k")
    base = F.col("total") / F.col("n")
    return (
        long.filter(F.col("k") <= F.col("n"))
        .select(
            F.col("k").cast("int"),
            precision.alias("precision"),
            F.when(F.col("total") > 0, F.col("caught") / F.col("total")).otherwise(0.0).alias("recall"),
            F.when(F.col("total") > 0, precision / base).otherwise(0.0).alias("lift"),
            F.when(F.col("total_m") != 0, F.col("caught_m") / F.col("total_m"))
            .otherwise(0.0)
            .alias("margin_capture"),
        )
        .orderBy("k")
    )


def gains_curve(scored: DataFrame, steps: int = 50, ranked: DataFrame | None = None) -> DataFrame:
    """Share of converters captured at each of ``steps`` depths (inclusive index).

    Step i reads cum(j_i), j_i = min(floor(n (i+1)/steps), n - 1) (0-based). Row rn (1-based)
    counts in every step with j_i + 1 >= rn, i.e. from step max(ceil(steps (rn-1)/n) - 1, 0);
    one aggregate by that first step plus a 50-row running sum replaces 50 passes.
    """
    ranked = ranked if ranked is not None else _ranked(scored)
    n_tot = ranked.agg(F.count(F.lit(1)).alias("_n"), F.sum("y").alias("_tot"))
    first_step = F.greatest(
        F.expr(f"CAST(({steps} * (rn - 1) + _n - 1) DIV _n AS BIGINT)") - 1, F.lit(0)
    )
    per_step = (
        ranked.crossJoin(F.broadcast(n_tot))
        .groupBy(first_step.alias("step"))
        .agg(F.sum("y").alias("_y"))
    )
    spark = scored.sparkSession
    grid = spark.range(steps).select(F.col("id").cast("int").alias("step"))
    from pyspark.sql import Window

    running = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    out = (
        grid.join(per_step, "step", "left")
        .crossJoin(n_tot)
        .withColumn("_cum", F.sum(F.coalesce(F.col("_y"), F.lit(0))).over(running))
    )
    total = F.when(F.coalesce(F.col("_tot"), F.lit(0)) == 0, F.lit(1)).otherwise(F.col("_tot"))
    return out.select(
        F.round((F.col("step") + 1) / F.lit(float(steps)), 4).alias("depth"),
        F.round(F.col("_cum") / total, 4).alias("captured"),
    ).orderBy("depth")


def calibration_curve(scored: DataFrame, n_edges: int = 12, min_rows: int = 20) -> DataFrame:
    """Mean predicted vs observed in score-quantile buckets (edges: quantiles at j/12)."""
    qs = exact_quantiles(scored, "s", [j / n_edges for j in range(n_edges + 1)])
    edges = qs.agg(F.array_sort(F.collect_set("value")).alias("edges"))
    with_edges = scored.crossJoin(F.broadcast(edges))
    e = F.col("edges")
    raw = F.size(F.filter(e, lambda x: x <= F.col("s"))) - 1
    bucket = F.least(F.greatest(raw, F.lit(0)), F.size(e) - 2)
    return (
        with_edges.filter(F.col("s").isNotNull())
        .groupBy(bucket.cast("int").alias("bucket"))
        .agg(
            F.count(F.lit(1)).alias("leads"),
            F.round(F.avg("s"), 5).alias("predicted"),
            F.round(F.avg(F.col("y").cast("double")), 5).alias("observed"),
        )
        .filter(F.col("leads") >= min_rows)
        .orderBy("bucket")
    )


def score_groups(scored: DataFrame) -> DataFrame:
    """One row per distinct score, descending cumulative positives / negatives."""
    groups = scored.groupBy("s").agg(
        F.sum("y").cast("long").alias("pos"),
        (F.count(F.lit(1)) - F.sum("y")).cast("long").alias("neg"),
    )
    return global_prefix_sums(groups, [F.col("s").desc_nulls_last()], ["pos", "neg"])


def average_precision(scored: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """Step-wise average precision with tied scores entering together; null without positives."""
    g = groups if groups is not None else score_groups(scored)
    totals = g.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    term = F.col("pos") * (F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg")))
    ap = g.agg(F.sum(term).alias("_num"))
    return ap.crossJoin(totals).select(
        F.when(F.col("P") > 0, F.col("_num") / F.col("P")).alias("pr_auc"),
        (F.coalesce(F.col("P"), F.lit(0)) + F.coalesce(F.col("N"), F.lit(0))).cast("long").alias("n"),
    )


def roc_auc(scored: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """Probability a positive outscores a negative, ties counting one half."""
    g = groups if groups is not None else score_groups(scored)
    totals = g.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    joined = g.crossJoin(F.broadcast(totals))
    below = F.col("N") - F.col("cum_neg")
    wins = joined.agg(
        F.sum(F.col("pos") * below + F.lit(0.5) * F.col("pos") * F.col("neg")).alias("_w")
    )
    return wins.crossJoin(totals).select(
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_w") / (F.col("P") * F.col("N"))).alias(
            "roc_auc"
        ),
        F.coalesce(F.col("P"), F.lit(0)).cast("long").alias("positives"),
        F.coalesce(F.col("N"), F.lit(0)).cast("long").alias("negatives"),
    )


def brier(scored: DataFrame) -> DataFrame:
    clipped = F.least(F.greatest(F.col("s"), F.lit(0.0)), F.lit(1.0))
    return scored.agg(
        F.avg(F.pow(clipped - F.col("y"), 2)).alias("brier"),
        F.avg(F.col("y").cast("double")).alias("base_rate"),
        F.count(F.lit(1)).alias("n"),
    )


def evaluation_bundle(scored: DataFrame, ks: Sequence[int] = DEFAULT_KS) -> DataFrame:
    """One row: AP, ROC AUC, Brier, base rate, n, and the at-k, gains and calibration lists."""
    ranked = _ranked(scored)
    groups = score_groups(scored)
    ap = average_precision(scored, groups).select("pr_auc")
    roc = roc_auc(scored, groups).select("roc_auc")
    br = brier(scored)
    atk = at_k(scored, ks, ranked).agg(
        F.array_sort(F.collect_list(F.struct("k", "precision", "recall", "lift", "margin_capture"))).alias(
            "at_k"
        )
    )
    gains = gains_curve(scored, ranked=ranked).agg(
        F.array_sort(F.collect_list(F.struct("depth", "captured"))).alias("gains")
    )
    cal = calibration_curve(scored).agg(
        F.array_sort(F.collect_list(F.struct("bucket", "leads", "predicted", "observed"))).alias(
            "calibration"
        )
    )
    return (
        ap.crossJoin(roc)
        .crossJoin(br)
        .crossJoin(atk)
        .crossJoin(gains)
        .crossJoin(cal)
        .select("pr_auc", "roc_auc", "brier", "base_rate", "n", "at_k", "gains", "calibration")
    )
