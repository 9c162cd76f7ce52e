"""Population drift between periods: shared bins, PSI, moved share, mix/rate split, lift stability.

Plan. Reference-period deciles of every ordered column come from one distributed exact
quantile job (all columns stacked long); the result is at most 11 edges per column, a
bounded table that is turned into literal bin expressions. Every lead row is then binned
for all 19 profile columns at once (one explode) and counted per (column, bin, period)
with a map-side combined aggregate, so the shuffle carries bin counts, not rows.
The sampling-noise floor redraws only those bin counts (tens of rows per column) inside
``applyInPandas``, one group per (column[, month]); no lead rows go through Python.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadpulse.functions.exprs import safe_div
from leadpulse.functions.quantiles import exact_quantiles
from leadpulse.schema import CATEGORICAL, ORDERED

MISSING = "(missing)"
DECILES = [i / 10 for i in range(11)]
PSI_FLOOR = 1e-6
BIN_COUNT_COLUMNS = ["column_name", "bin_key", "n_ref", "n_cur", "p_ref", "p_cur", "rate_ref", "rate_cur"]


def value_text(c: str) -> Column:
    """The value as its shortest text: integers as is, decimals without trailing zeros."""
    s = F.col(c).cast("string")
    return F.regexp_replace(F.regexp_replace(s, r"(\.\d*?)0+$", "$1"), r"\.$", "")


def decile_edges(ref: DataFrame, cols: Sequence[str] = ORDERED) -> dict[str, list[float]]:
    """Distinct deciles (linear interpolation) of each column's non-null reference values.

    Computed by one distributed sort over the stacked columns; the collected result is
    at most 11 numbers per column whatever the data size.
    """
    long = ref.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in cols])
        ).alias("s")
    ).select("s.*")
    q = exact_quantiles(long, "v", DECILES, ["column_name"])
    edges: dict[str, list[float]] = {c: [] for c in cols}
    for r in q.orderBy("column_name", "q_index").collect():
        if not edges[r["column_name"]] or edges[r["column_name"]][-1] != r["value"]:
            edges[r["column_name"]].append(r["value"])
    return edges


def bin_key(c: str, edges: list[float] | None) -> Column:
    """Bin label of column ``c``.

    Ordered columns with 3+ distinct edges: 'q<i>' over right-closed bins whose outer
    edges are open (-inf, +inf); i = count of inner edges below the value. Otherwise
    the value itself as text. Null is its own bin.
    """
    if edges is not None and len(edges) >= 3:
        v = F.col(c).cast("double")
        idx = sum((F.when(v > F.lit(e), F.lit(1)).otherwise(F.lit(0)) for e in edges[1:-1]), F.lit(0))
        key = F.concat(F.lit("q"), idx.cast("string"))
    elif c in CATEGORICAL:
        key = F.col(c)
    else:
        key = value_text(c)
    return F.when(F.col(c).isNull(), F.lit(MISSING)).otherwise(key)


def stacked_bins(df: DataFrame, edges: dict[str, list[float]], keep: Sequence[str]) -> DataFrame:
    """One row per (input row, profile column): ``keep`` columns + column_name, bin_key."""
    items = [
        F.struct(F.lit(c).alias("column_name"), bin_key(c, edges.get(c)).alias("bin_key"))
        for c in CATEGORICAL + ORDERED
    ]
    return df.select(*keep, F.explode(F.array(*items)).alias("_b")).select(*keep, "_b.column_name", "_b.bin_key")


def _with_periods(curated: DataFrame, holdout_days: int) -> DataFrame:
    cutoff = curated.agg(F.max("created_at").alias("_mx")).select(
        (F.col("_mx") - F.make_dt_interval(F.lit(holdout_days))).alias("_cutoff")
    )
    return curated.crossJoin(F.broadcast(cutoff)).withColumn(
        "is_ref", F.col("created_at") < F.col("_cutoff")
    )


def shift_bins(curated: DataFrame, holdout_days: int = 28) -> DataFrame:
    """Shared bins of the reference period (before the newest ``holdout_days``) and the rest."""
    periods = _with_periods(curated, holdout_days).cache()
    edges = decile_edges(periods.filter("is_ref"))
    long = stacked_bins(periods, edges, ["is_ref", "completed_purchase"])
    totals = periods.agg(
        F.count_if(F.col("is_ref")).alias("_N_ref"), F.count_if(~F.col("is_ref")).alias("_N_cur")
    )
    counts = long.groupBy("column_name", "bin_key").agg(
        F.count_if(F.col("is_ref")).alias("n_ref"),
        F.count_if(~F.col("is_ref")).alias("n_cur"),
        F.avg(F.when(F.col("is_ref"), F.col("completed_purchase"))).alias("rate_ref"),
        F.avg(F.when(~F.col("is_ref"), F.col("completed_purchase"))).alias("rate_cur"),
    )
    return (
        counts.crossJoin(F.broadcast(totals))
        .withColumn("p_ref", F.col("n_ref") / F.col("_N_ref"))
        .withColumn("p_cur", F.col("n_cur") / F.col("_N_cur"))
        .select(*BIN_COUNT_COLUMNS)
    )


def period_base_rates(curated: DataFrame, holdout_days: int = 28) -> DataFrame:
    """One row: base_ref, base_cur = conversion of each period."""
    return _with_periods(curated, holdout_days).agg(
        F.avg(F.when(F.col("is_ref"), F.col("completed_purchase"))).alias("base_ref"),
        F.avg(F.when(~F.col("is_ref"), F.col("completed_purchase"))).alias("base_cur"),
    )


def psi_terms(p_ref: Column, p_cur: Column) -> Column:
    a = F.greatest(p_ref, F.lit(PSI_FLOOR))
    b = F.greatest(p_cur, F.lit(PSI_FLOOR))
    return (b - a) * F.log(b / a)


def psi_band(psi: Column) -> Column:
    return (
        F.when(psi < 0.10, F.lit("stable")).when(psi < 0.25, F.lit("moderate")).otherwise(F.lit("significant"))
    )


def shift_table(bins: DataFrame, base: DataFrame, min_n: int = 200) -> DataFrame:
    """Per column: PSI and its band, moved share, mix/rate decomposition, lift agreement."""
    b = bins.crossJoin(F.broadcast(base))
    r_ref = F.coalesce(F.col("rate_ref"), F.col("base_ref"))
    r_cur = F.coalesce(F.col("rate_cur"), F.col("base_ref"))
    solid = (F.col("n_ref") >= min_n) & (F.col("n_cur") >= min_n)
    lift_ref = F.when(solid, F.col("rate_ref") / F.col("base_ref"))
    lift_cur = F.when(solid, F.col("rate_cur") / F.col("base_cur"))
    agg = b.groupBy("column_name").agg(
        F.count(F.lit(1)).cast("int").alias("bins"),
        F.sum(psi_terms(F.col("p_ref"), F.col("p_cur"))).alias("psi"),
        (F.lit(50.0) * F.sum(F.abs(F.col("p_cur") - F.col("p_ref")))).alias("moved_pct"),
        (F.lit(100.0) * F.sum((F.col("p_cur") - F.col("p_ref")) * r_ref)).alias("mix_pp"),
        (F.lit(100.0) * F.sum(F.col("p_cur") * (r_cur - r_ref))).alias("rate_pp"),
        F.corr(lift_ref, lift_cur).alias("_corr"),
        F.count(lift_ref * lift_cur).alias("_solid"),
        F.max(F.abs(lift_cur - lift_ref)).alias("lift_gap"),
    )
    return agg.select(
        "column_name",
        "bins",
        "psi",
        psi_band(F.col("psi")).alias("band"),
        "moved_pct",
        "mix_pp",
        "rate_pp",
        F.when(F.col("_solid") >= 3, F.col("_corr")).alias("lift_corr"),
        "lift_gap",
    )


def lift_stability(bins: DataFrame, base: DataFrame, min_n: int = 200) -> DataFrame:
    """z-score of each solid bin's change in lift, with the SE of both binomial rates."""
    b = bins.filter((F.col("n_ref") >= min_n) & (F.col("n_cur") >= min_n)).crossJoin(F.broadcast(base))
    lift_ref = F.col("rate_ref") / F.col("base_ref")
    lift_cur = F.col("rate_cur") / F.col("base_cur")
    se_cur = F.sqrt(F.col("rate_cur") * (1 - F.col("rate_cur")) / F.col("n_cur")) / F.col("base_cur")
    se_ref = F.sqrt(F.col("rate_ref") * (1 - F.col("rate_ref")) / F.col("n_ref")) / F.col("base_ref")
    se = F.sqrt(se_cur * se_cur + se_ref * se_ref)
    return b.select(
        "column_name",
        "bin_key",
        "n_ref",
        "n_cur",
        lift_ref.alias("lift_ref"),
        lift_cur.alias("lift_cur"),
        F.when(se != 0, (lift_cur - lift_ref) / se).alias("z"),
    )


NULL_FLOOR_SCHEMA = T.StructType(
    [
        T.StructField("null_p50", T.DoubleType()),
        T.StructField("null_p95", T.DoubleType()),
        T.StructField("null_moved_p95", T.DoubleType()),
    ]
)


def null_floor(counts: DataFrame, group_cols: Sequence[str], draws: int, seed: int) -> DataFrame:
    """Sampling-noise percentiles of PSI and moved share per group.

    ``counts``: group columns + bin_key, n_ref, n_cur. Under the null both periods are
    multinomial draws of their own sizes from the pooled bin shares. Each group's
    generator is seeded from ``seed`` and the group key, so output is repeatable and
    independent of partitioning.
    """
    group_cols = list(group_cols)
    schema = T.StructType([counts.schema[c] for c in group_cols] + NULL_FLOOR_SCHEMA.fields)

    def redraw(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("bin_key", kind="mergesort")
        a = pdf["n_ref"].to_numpy(dtype=np.float64)
        b = pdf["n_cur"].to_numpy(dtype=np.float64)
        n_ref, n_cur = int(a.sum()), int(b.sum())
        key = "|".join(str(pdf[c].iloc[0]) for c in group_cols)
        rng = np.random.default_rng([seed, zlib.crc32(key.encode("utf-8"))])
        pooled = (a + b) / (a.sum() + b.sum())
        ref = rng.multinomial(n_ref, pooled, size=draws) / max(n_ref, 1)
        cur = rng.multinomial(n_cur, pooled, size=draws) / max(n_cur, 1)
        lo, hi = np.maximum(ref, PSI_FLOOR), np.maximum(cur, PSI_FLOOR)
        psi = ((hi - lo) * np.log(hi / lo)).sum(axis=1)
        moved = 50.0 * np.abs(cur - ref).sum(axis=1)
        out = {c: [pdf[c].iloc[0]] for c in group_cols}
        out.update(
            null_p50=[float(np.percentile(psi, 50))],
            null_p95=[float(np.percentile(psi, 95))],
            null_moved_p95=[float(np.percentile(moved, 95))],
        )
        return pd.DataFrame(out)

    cols = group_cols + ["bin_key", "n_ref", "n_cur"]
    return counts.select(*cols).groupBy(*group_cols).applyInPandas(redraw, schema)


def psi_noise_floor(bins: DataFrame, table: DataFrame, draws: int = 400, seed: int = 7) -> DataFrame:
    """Observed PSI per column against its sampling-noise percentiles."""
    floor = null_floor(bins, ["column_name"], draws, seed)
    return table.select("column_name", "psi").join(floor, "column_name").select(
        "column_name",
        "psi",
        "null_p50",
        "null_p95",
        "null_moved_p95",
        safe_div(F.col("psi"), F.col("null_p95")).alias("vs_noise"),
    )


def shift_over_time(curated: DataFrame, min_n: int = 500, draws: int = 300, seed: int = 11) -> DataFrame:
    """Moved share of every later month against the first month, with a noise floor.

    Months are UTC calendar months holding at least ``min_n`` leads; the first is the
    reference whose deciles define the bins.
    """
    monthly = curated.withColumn("month", F.date_format("created_at", "yyyy-MM"))
    sizes = monthly.groupBy("month").agg(F.count(F.lit(1)).alias("n_month")).filter(F.col("n_month") >= min_n)
    first = sizes.agg(F.min("month").alias("_ref_month")).first()["_ref_month"]
    if first is None:
        schema = "column_name string, month string, n_month bigint, moved_pct double, floor double, over_floor boolean"
        return curated.sparkSession.createDataFrame([], schema)
    blocks = monthly.join(F.broadcast(sizes.select("month")), "month", "left_semi")
    edges = decile_edges(blocks.filter(F.col("month") == first))
    counts = (
        stacked_bins(blocks, edges, ["month"])
        .groupBy("column_name", "month", "bin_key")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    ref = counts.filter(F.col("month") == first).select("column_name", "bin_key", F.col("n").alias("n_ref"))
    later = sizes.filter(F.col("month") != first).select("month")
    ref_grid = ref.crossJoin(F.broadcast(later))
    cur = counts.filter(F.col("month") != first).select(
        "column_name", "month", "bin_key", F.col("n").alias("n_cur")
    )
    pair = (
        ref_grid.join(cur, ["column_name", "month", "bin_key"], "full_outer")
        .fillna(0, ["n_ref", "n_cur"])
        .cache()
    )
    moved = (
        pair.groupBy("column_name", "month")
        .agg(F.sum("n_ref").alias("_N_ref"), F.sum("n_cur").alias("n_month"))
        .join(pair, ["column_name", "month"])
        .groupBy("column_name", "month", "n_month")
        .agg(
            (F.lit(50.0) * F.sum(F.abs(F.col("n_cur") / F.col("n_month") - F.col("n_ref") / F.col("_N_ref")))).alias(
                "moved_pct"
            )
        )
    )
    floor = null_floor(pair, ["column_name", "month"], draws, seed).select(
        "column_name", "month", F.col("null_moved_p95").alias("floor")
    )
    return moved.join(floor, ["column_name", "month"]).select(
        "column_name",
        "month",
        F.col("n_month").cast("long"),
        "moved_pct",
        "floor",
        (F.col("moved_pct") > F.col("floor")).alias("over_floor"),
    )
