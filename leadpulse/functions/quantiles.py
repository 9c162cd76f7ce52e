"""Exact quantiles with linear interpolation, computed without collecting a group.

``percentile`` keeps every value of a group in one aggregation buffer; with two product
types each group is half of all leads. Here rows are first counted per distinct value, so a
value that most rows share costs one row from there on. Distributed running sums of the
counts say which positions each value covers, and the one or two values around position
q x (n - 1) are picked from them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadpulse.functions.ranking import global_prefix_sums


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    probs: Sequence[float],
    group_cols: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Long frame: group columns, ``q_index`` (position in ``probs``), ``q``, ``value``.

    Nulls are ignored; a group without non-null values yields no rows. Interpolation is
    ``v[lo] + (pos - lo) x (v[hi] - v[lo])`` with pos = q x (n - 1), like numpy's default.
    """
    group_cols = list(group_cols)
    counts = (
        df.select(*group_cols, F.col(value_col).cast("double").alias("_v"))
        .filter(F.col("_v").isNotNull())
        .groupBy(*group_cols, "_v")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    order = [F.col(c).asc_nulls_first() for c in group_cols] + [F.col("_v").asc()]
    sums = global_prefix_sums(counts, order, ["_c"], num_partitions)
    sizes = sums.groupBy(*[F.col(c).alias(f"_of_{c}") for c in group_cols]).agg(
        F.min(F.col("cum__c") - F.col("_c")).alias("_start"), F.sum("_c").alias("_n")
    )
    same_group = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in group_cols]
    values = sums.join(sizes, same_group) if group_cols else sums.crossJoin(F.broadcast(sizes))

    def position(q):
        return q * (F.col("_n") - 1)

    # The value covers positions _from to _to - 1 of its group.
    qs = F.array(*[F.struct(F.lit(i).alias("q_index"), F.lit(float(q)).alias("q")) for i, q in enumerate(probs)])
    values = values.withColumn("_to", F.col("cum__c") - F.col("_start")).withColumn("_from", F.col("_to") - F.col("_c"))
    around = F.filter(
        qs, lambda t: (F.ceil(position(t["q"])) >= F.col("_from")) & (F.floor(position(t["q"])) < F.col("_to"))
    )
    picked = values.select(*group_cols, "_v", "_n", F.explode(around).alias("_t"))
    picked = picked.select(*group_cols, "_v", "_n", "_t.q_index", "_t.q")
    ends = picked.groupBy(*group_cols, "q_index", "q", "_n").agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    share = position(F.col("q")) - F.floor(position(F.col("q")))
    return ends.select(*group_cols, "q_index", "q", (F.col("_lo") + share * (F.col("_hi") - F.col("_lo"))).alias("value"))


def exact_median(df: DataFrame, value_col: str, group_cols: Sequence[str] = (), out_col: str = "median") -> DataFrame:
    """Median (linear interpolation) of non-null values per group."""
    long = exact_quantiles(df, value_col, [0.5], group_cols)
    return long.select(*group_cols, F.col("value").alias(out_col))
