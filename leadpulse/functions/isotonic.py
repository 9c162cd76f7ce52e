"""Isotonic regression of 0/1 outcomes by distributed pooling of adjacent violators.

Pooling may start anywhere: neighbouring blocks whose means fall are merged until none do, and
the result is the same in any order. So values are cut into ranges, each range pools its own,
and then neighbouring ranges pool across their borders, ``MERGED`` at a time. What is left of a
range rises strictly. Means of 0/1 outcomes are fractions with the block's size below the line,
and only about n^(2/3) different ones fit n outcomes, so the last merge stays small: a few
million blocks for ten billion rows.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadpulse.session import reliable_checkpoint

#: Neighbouring ranges that one task merges.
MERGED = 16

BLOCKS = "part long, low double, high double, n long, ones long"


def pool(blocks: Iterable[tuple[float, float, int, int]]) -> list[tuple[float, float, int, int]]:
    """Merge neighbours (lowest value, highest value, rows, ones) until their means rise."""
    done: list[tuple[float, float, int, int]] = []
    for low, high, n, ones in blocks:
        while done and done[-1][3] * n >= ones * done[-1][2]:  # exact: no division
            low, _, more, more_ones = done.pop()
            n, ones = n + more, ones + more_ones
        done.append((low, high, n, ones))
    return done


def _pooled(part: int, found: pd.DataFrame) -> pd.DataFrame:
    found = found.sort_values("low")
    columns = [found[c].tolist() for c in ("low", "high", "n", "ones")]
    out = pd.DataFrame(pool(zip(*columns, strict=True)), columns=["low", "high", "n", "ones"])
    out.insert(0, "part", part)
    return out


def isotonic_fit(rows: DataFrame, x: str, y: str, ranges: int | None = None) -> DataFrame:
    """One row per distinct ``x``: its value, ``n`` rows, ``observed`` mean of ``y`` and
    ``fitted``, the never-falling function of ``x`` with the least squared error over all rows.

    ``y`` is 0 or 1. Rows with a null ``x`` or ``y`` take no part. A value that many rows share
    is counted before anything is sorted.
    """
    spark = rows.sparkSession
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = rows.filter(F.col(x).isNotNull() & F.col(y).isNotNull()).groupBy(F.col(x).cast("double").alias("low"))
    counts = counts.agg(F.count("*").alias("n"), F.sum(y).cast("long").alias("ones"))
    # Checkpointed, as a repeated task could cut the ranges elsewhere.
    points = reliable_checkpoint(counts.repartitionByRange(ranges, "low").withColumn("part", F.spark_partition_id().cast("long")))

    def merge(key: tuple, found: pd.DataFrame) -> pd.DataFrame:
        return _pooled(int(key[0]), found)

    blocks = points.withColumn("high", F.col("low")).groupBy("part").applyInPandas(merge, BLOCKS)
    left = ranges
    while left > 1:
        blocks = blocks.groupBy(F.floor(F.col("part") / MERGED).alias("part")).applyInPandas(merge, BLOCKS)
        left = -(-left // MERGED)
    borders = points.groupBy(F.col("part").alias("range")).agg(F.min("low").alias("first"), F.max("low").alias("last"))

    def look_up(_: tuple, found: pd.DataFrame, fitted: pd.DataFrame) -> pd.DataFrame:
        fitted = fitted.sort_values("low")
        at = np.searchsorted(fitted["low"].to_numpy(), found["low"].to_numpy(), "right") - 1
        mean = (fitted["ones"] / fitted["n"]).to_numpy()[at]
        return pd.DataFrame({x: found["low"], "n": found["n"], "observed": found["ones"] / found["n"], "fitted": mean})

    # One row per range; a block goes to every range that it reaches into.
    reached = blocks.drop("part").join(F.broadcast(borders), (F.col("low") <= F.col("last")) & (F.col("high") >= F.col("first")))
    return points.groupBy("part").cogroup(reached.groupBy("range")).applyInPandas(look_up, f"`{x}` double, n long, observed double, fitted double")
