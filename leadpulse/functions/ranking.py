"""Global order without a single-task window.

``Window.orderBy`` with no ``partitionBy`` moves every row to one task. Ranking the
queue or a scored population instead uses range partitioning:

1. ``repartitionByRange`` on the full sort key (ending in a unique tie-break), then
   ``sortWithinPartitions`` -- partition i holds an ordered, contiguous slice.
2. ``monotonically_increasing_id`` then encodes (partition index, position within the
   partition) for every row, computed inside the JVM in the sorted order.
3. The frame is checkpointed to reliable storage so that partition indexes and
   positions cannot change if a stage is recomputed after a lost executor.
4. Per-partition row counts (one row per partition) become start offsets, broadcast
   back; the broadcast is bounded by the partition count, not by the data.

Ties on a value column (equal expected values, equal scores) are resolved by an
aggregate over that value (map-side combined) joined back per block of row numbers, so
the rows of one hot value spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadpulse.session import reliable_checkpoint

_POSITION_BITS = 33
#: Rows of one value that are joined to its span under one key.
TIE_BLOCK = 1 << 16


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def global_row_number(
    df: DataFrame,
    order: Sequence[Column],
    rn_col: str = "row_number",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``rn_col`` = 1..n following ``order`` (which must be a total order).

    Returns a frame that is already materialised in the checkpoint folder.
    """
    parts = _partitions(df, num_partitions)
    ordered = (
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_lp_mid", F.monotonically_increasing_id())
    )
    ordered = reliable_checkpoint(ordered)
    ordered = ordered.withColumn("_lp_pid", F.shiftright("_lp_mid", _POSITION_BITS)).withColumn(
        "_lp_pos", F.col("_lp_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    )
    counts = ordered.groupBy("_lp_pid").agg(F.count(F.lit(1)).alias("_lp_cnt"))
    # One row per partition: a plain window here is bounded by the partition count.
    offsets = counts.select(
        "_lp_pid",
        F.coalesce(
            F.sum("_lp_cnt").over(
                Window.orderBy("_lp_pid").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_lp_offset"),
    )
    return (
        ordered.join(F.broadcast(offsets), "_lp_pid")
        .withColumn(rn_col, (F.col("_lp_offset") + F.col("_lp_pos") + 1).cast("long"))
        .drop("_lp_mid", "_lp_pid", "_lp_pos", "_lp_offset")
    )


def tie_span(
    df: DataFrame, value_cols: Sequence[str], rn_col: str = "row_number", block: int = TIE_BLOCK
) -> DataFrame:
    """Add ``_tie_first`` / ``_tie_last``: the first and last row number sharing the value.

    Rows must be numbered in an order that keeps equal values together. A span is listed once
    for each block of row numbers that it reaches, so at most ``block`` rows share a join key.
    NULL values form one group (null-safe join), as SQL ranking treats them.
    """
    spans = df.groupBy(*[F.col(c).alias(f"_of_{c}") for c in value_cols]).agg(
        F.min(rn_col).alias("_tie_first"), F.max(rn_col).alias("_tie_last")
    )
    reached = F.sequence(F.floor(F.col("_tie_first") / block), F.floor(F.col("_tie_last") / block))
    spans = spans.withColumn("_of_block", F.explode(reached))
    same = F.floor(F.col(rn_col) / block) == F.col("_of_block")
    for c in value_cols:
        same = same & F.col(c).eqNullSafe(F.col(f"_of_{c}"))
    return df.join(spans, same).select(*df.columns, "_tie_first", "_tie_last")


def global_prefix_sums(
    df: DataFrame,
    order: Sequence[Column],
    sum_cols: Sequence[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Inclusive running sums of ``sum_cols`` down a total order, distributed.

    Each ``c`` gets ``cum_c``. Works on a frame that is already one row per distinct key
    (e.g. one row per distinct score), so the per-partition windows run over local
    slices and only per-partition totals are broadcast.
    """
    parts = _partitions(df, num_partitions)
    ordered = (
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_lp_mid", F.monotonically_increasing_id())
    )
    ordered = reliable_checkpoint(ordered)
    ordered = ordered.withColumn("_lp_pid", F.shiftright("_lp_mid", _POSITION_BITS))
    totals = ordered.groupBy("_lp_pid").agg(*[F.sum(c).alias(f"_lp_t_{c}") for c in sum_cols])
    prior = Window.orderBy("_lp_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_lp_pid",
        *[F.coalesce(F.sum(f"_lp_t_{c}").over(prior), F.lit(0)).alias(f"_lp_o_{c}") for c in sum_cols],
    )
    # Local running sums: rows of one partition are contiguous and ordered by _lp_mid.
    local = Window.partitionBy("_lp_pid").orderBy("_lp_mid").rowsBetween(
        Window.unboundedPreceding, 0
    )
    out = ordered.join(F.broadcast(offsets), "_lp_pid")
    for c in sum_cols:
        out = out.withColumn(f"cum_{c}", F.sum(c).over(local) + F.col(f"_lp_o_{c}"))
    return out.drop("_lp_mid", "_lp_pid", *[f"_lp_o_{c}" for c in sum_cols])


def grouped_prefix_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    sum_cols: Sequence[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Inclusive running sums of ``sum_cols`` within each group, ordered by ``order_col``.

    Groups of any size: one distributed prefix over (group, order) and a per-group
    offset (the global running sum before the group starts) from a combined aggregate.
    ``df`` must hold one row per (group, order value).
    """
    order = [F.col(c).asc_nulls_first() for c in group_cols] + [F.col(order_col).asc()]
    cum = global_prefix_sums(df, order, sum_cols, num_partitions)
    starts = cum.groupBy(*group_cols).agg(
        *[F.min(F.col(f"cum_{c}") - F.col(c)).alias(f"_start_{c}") for c in sum_cols]
    )
    cond = [cum[c].eqNullSafe(starts[c]) for c in group_cols]
    out = cum.join(starts, cond).select(
        cum["*"], *[starts[f"_start_{c}"] for c in sum_cols]
    )
    for c in sum_cols:
        out = out.withColumn(f"cum_{c}", F.col(f"cum_{c}") - F.col(f"_start_{c}")).drop(f"_start_{c}")
    return out
