"""Average precision over many redraws of the scored rows, to tell a gain from sampling noise.

A redraw with replacement takes each row about once: Poisson counts with mean 1, which every task
can draw by itself from a hash of the row's id. So all groups see the same redraws, and a row that is
computed again gets the same counts. Rows are sorted once by group and score. One pass adds up what
each partition holds of a group, a second one goes on from what came before.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadpulse.session import reliable_checkpoint

#: Chance of at most 0, 1, 2, ... when 1 is expected. A count above 17 is rarer than 1e-16.
_AT_MOST = np.exp(-1.0) * np.cumsum(1.0 / np.cumprod([1.0, *range(1, 18)]))

#: Rows whose numbers fit the processor's cache.
AT_ONCE = 128


def _chance(x: np.ndarray) -> np.ndarray:
    return (x >> np.uint64(11)) * 2.0**-53


def _by_start() -> np.ndarray:
    """Count by the first 12 bits of a random number; -1 if later bits matter."""
    first = np.arange(4096, dtype=np.uint64) << np.uint64(52)
    low, high = (np.searchsorted(_AT_MOST, _chance(x), "right") for x in (first, first | np.uint64(2**52 - 1)))
    return np.where(low == high, low, -1).astype(np.float64)


_BY_START = _by_start()

SUMS = "part int, name string, leads array<double>, buyers array<double>"


def redraw_counts(ids: np.ndarray, redraws: int) -> np.ndarray:
    """How often each redraw takes each row, from 64-bit hashes of their ids: rows by redraws."""
    steps = np.arange(1, redraws + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    out, ids = np.empty((len(ids), redraws)), ids.astype(np.uint64)
    for begin in range(0, len(ids), AT_ONCE):
        x = ids[begin : begin + AT_ONCE, None] + steps
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, None)):  # SplitMix64
            x ^= x >> np.uint64(shift)
            if factor:
                x *= np.uint64(factor)
        counts = _BY_START[x >> np.uint64(52)]
        unclear = counts < 0
        counts[unclear] = np.searchsorted(_AT_MOST, _chance(x[unclear]), "right")
        out[begin : begin + AT_ONCE] = counts
    return out


def _ties(batches: Iterable[pd.DataFrame], redraws: int) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """Name, leads and buyers of runs of equal scores, one row per run. A run may cross batches, so
    the last one of a batch waits for the next."""
    last = None
    for batch in batches:
        if batch.empty:
            continue
        names, scores = batch["name"].to_numpy(), batch["s"].to_numpy()
        starts = np.flatnonzero(np.r_[True, (names[1:] != names[:-1]) | (scores[1:] != scores[:-1])])
        counts = redraw_counts(batch["id"].to_numpy(), redraws)
        taken = np.add.reduceat(counts, starts)
        bought = np.add.reduceat(counts * batch["y"].to_numpy()[:, None], starts)
        if last is not None:
            tie, leads, buyers = last
            if tie == (names[0], scores[0]):
                taken[0] += leads
                bought[0] += buyers
            else:
                yield tie[0], leads[None], buyers[None]
        last = (names[starts[-1]], scores[starts[-1]]), taken[-1], bought[-1]
        whole = names[starts[:-1]]
        borders = [0, *(np.flatnonzero(whole[1:] != whole[:-1]) + 1), len(whole)]
        for begin, end in pairwise(borders):
            if end > begin:
                yield whole[begin], taken[begin:end], bought[begin:end]
    if last is not None:
        yield last[0][0], last[1][None], last[2][None]


def redrawn_precision(scored: DataFrame, redraws: int = 200) -> dict[str, np.ndarray]:
    """Average precision of each ``name`` in each redraw, equal scores taken together; NaN in a
    redraw without buyers.

    ``scored``: ``name`` (few different ones), ``lead_id``, ``y`` (0 or 1) and ``s``. What comes back
    to the driver is one row for each partition and name in it.
    """
    rows = scored.select("name", F.xxhash64("lead_id").alias("id"), F.col("y").cast("double").alias("y"), (-F.col("s")).alias("s"))
    parts = int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartitionByRange(parts, "name", "s").sortWithinPartitions("name", "s")
    rows = reliable_checkpoint(rows.withColumn("part", F.spark_partition_id()))  # keeps parts and order

    def totals(batches: Iterator[pd.DataFrame], before: dict | None = None) -> Iterator[pd.DataFrame]:
        """Leads and buyers of each name in this partition; with those ``before`` it, the sum of
        precision over its buyers instead of the buyers."""
        part, found = None, {}

        def watched() -> Iterator[pd.DataFrame]:
            nonlocal part
            for batch in batches:
                if len(batch):
                    part = int(batch["part"].iloc[0])
                yield batch

        for name, leads, buyers in _ties(watched(), redraws):
            if name not in found:
                found[name] = [np.zeros(redraws), np.zeros(redraws), np.zeros(redraws)]
            seen, bought, precision = found[name]
            if before is not None:
                earlier, earlier_bought = before[part, name]
                above = np.maximum(np.cumsum(leads, axis=0) + (seen + earlier), 1.0)
                precision += (buyers * (np.cumsum(buyers, axis=0) + (bought + earlier_bought)) / above).sum(axis=0)
            seen += leads.sum(axis=0)
            bought += buyers.sum(axis=0)
        if found:
            second = 1 if before is None else 2
            yield pd.DataFrame([(part, name, sums[0], sums[second]) for name, sums in found.items()], columns=["part", "name", "leads", "buyers"])

    before, so_far = {}, {}
    for r in sorted(rows.mapInPandas(totals, SUMS).collect(), key=lambda r: r["part"]):
        earlier = so_far.get(r["name"], (np.zeros(redraws), np.zeros(redraws)))
        before[r["part"], r["name"]] = earlier
        so_far[r["name"]] = earlier[0] + r["leads"], earlier[1] + r["buyers"]
    precision = {name: np.zeros(redraws) for name in so_far}
    for r in rows.mapInPandas(lambda batches: totals(batches, before), SUMS).collect():
        precision[r["name"]] += r["buyers"]
    with np.errstate(invalid="ignore"):
        return {name: total / np.where(so_far[name][1] > 0, so_far[name][1], np.nan) for name, total in precision.items()}
