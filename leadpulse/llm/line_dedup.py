"""Delete later copies of repeated runs of lines, across all documents.

Every line starts a suffix of its document, a sequence of line ids. Suffixes that share their
first lines stand together in the suffix array; such an interval is named by prefix doubling:
the name of 2n lines follows from the names of two n-line halves, so any run gets a name from
two overlapping powers of two. Equal names are the members of one interval, and a combining
aggregate finds the first of them. No interval is ever read by one task in order, so a line
that stands in a third of all documents costs no more than others.

A maximal repeated run is covered by the shortest runs in it that have enough words, so the
lines inside later copies of those are exactly the lines to delete.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadpulse.llm.scratch import free_name, stored
from leadpulse.llm.textarrays import hash_ranges, mix, slices, words
from leadpulse.sources.tables import read_table

#: Words of the shortest run that counts: a single word on a line recurs by chance.
MIN_WORDS = 2
#: Bytes after which a word counts once more. Scripts without spaces make whole sentences one word.
WORD_BYTES = 24

_BREAK = 10


def split_lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each line of a slice (end excludes the break), and each text's first
    line. A text has one line more than breaks."""
    breaks = np.flatnonzero(data == _BREAK)
    start = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    end = np.sort(np.concatenate([offsets[1:], breaks]), kind="stable")
    first = np.arange(len(offsets)) + np.searchsorted(breaks, offsets)
    return start, end, first


def line_words(data: np.ndarray, offsets: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Words of each line of a slice."""
    w = words(data, offsets)
    total = np.concatenate([[0], np.cumsum(1 + (w.end - w.start - 1) // WORD_BYTES)])
    return total[np.searchsorted(w.start, end)] - total[np.searchsorted(w.start, start)]


def run_names(ids: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Name of each run of ids [first, end), by prefix doubling."""
    size, names, out = end - first, ids, np.zeros(len(first), np.uint64)
    length = 1
    while length <= size.max(initial=0):
        now = (size >= length) & (size < 2 * length)
        out[now] = mix(names[first[now]] * np.uint64(3) + names[end[now] - length] + size[now].astype(np.uint64))
        names = mix(names[: max(0, len(names) - length)] * np.uint64(5) + names[length:])
        length *= 2
    return out


def shortest_runs(n_words: np.ndarray, first: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of lines within one text that have ``least`` words, but not without their last line
    or not without their first."""
    total = np.concatenate([[0], np.cumsum(n_words)])
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    begin = np.arange(len(n_words))
    end = np.searchsorted(total, total[begin] + least)
    good = end <= first[text + 1]
    last = begin + 1
    start = np.searchsorted(total, total[last] - least, "right") - 1
    fits = (total[last] >= least) & (start >= first[text])
    runs = np.unique(np.stack([np.concatenate([begin[good], start[fits]]), np.concatenate([end[good], last[fits]])]), axis=1)
    return runs[0], runs[1]


def repeated_runs(docs: DataFrame, least: int = MIN_WORDS) -> DataFrame:
    """``doc_id, text_key, first, end``: runs of lines that occur earlier, in the order of
    doc_id and line. ``docs`` has doc_id, text and text_key."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, data, offsets in slices(batch.column("text")):
                start, end, lines = split_lines(data, offsets)
                a, b = shortest_runs(line_words(data, offsets, start, end), lines, least)
                ids = hash_ranges(data, start, end)
                text = np.searchsorted(lines, a, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch.column(c).slice(i, j - i).take(pa.array(text)) for c in ("doc_id", "text_key")),
                        pa.array((a - lines[text]).astype(np.int32)),
                        pa.array((b - lines[text]).astype(np.int32)),
                        pa.array(run_names(ids, a, b).view(np.int64)),
                        pa.array(run_names(mix(ids + np.uint64(1)), a, b).view(np.int64)),
                    ],
                    names=["doc_id", "text_key", "first", "end", "name", "check"],
                )

    runs = docs.select("doc_id", "text_key", "text").mapInArrow(cut, "doc_id long, text_key long, first int, end int, name long, check long")
    runs = stored(runs, "runs")
    place = F.struct("doc_id", "text_key", "first")
    intervals = runs.groupBy("name", "check").agg(F.min(place).alias("earliest"), F.max(place).alias("latest")).filter("earliest != latest")
    return runs.join(intervals, ["name", "check"]).filter(place > F.col("earliest")).select("doc_id", "text_key", "first", "end")


def without_repeated_lines(docs: DataFrame, least: int = MIN_WORDS) -> DataFrame:
    """``docs`` (all columns) with new texts, ``n_lines`` before and ``n_deleted``.

    The first copy of a run stays, in the order of doc_id. A null text stays null and has no
    lines. Rows that share doc_id and text count as one and lose the same lines; rows without a
    doc_id stay as they are, and so do columns with other names than the new ones.
    """
    columns = [c for c in docs.columns if c not in ("n_lines", "n_deleted")]
    key, found = free_name(columns, "text_key"), free_name(columns, "runs")
    text_key = F.xxhash64("text")
    known = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text", text_key.alias("text_key"))
    runs = repeated_runs(known, least).groupBy("doc_id", F.col("text_key").alias(key)).agg(F.collect_set(F.struct("first", "end")).alias(found))
    # The table of runs grows with the documents, so it is never broadcast.
    keyed = docs.select(*columns, text_key.alias(key))
    joined = keyed.join(stored(runs, "repeated").hint("merge"), ["doc_id", key], "left").select(*columns, found)

    def delete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, before, gone = [], [], []
            for text, runs in zip(batch.column("text").to_pylist(), batch.column(found).to_pylist(), strict=True):
                lines = [] if text is None else text.split("\n")
                dead = np.zeros(len(lines) + 1, int)
                for r in runs or ():
                    dead[r["first"]] += 1
                    dead[r["end"]] -= 1
                dead = np.cumsum(dead[:-1]) > 0
                texts.append("\n".join(x for x, d in zip(lines, dead, strict=True) if not d) if dead.any() else text)
                before.append(len(lines))
                gone.append(int(dead.sum()))
            kept = [pa.array(texts, pa.string()) if c == "text" else batch.column(c) for c in columns]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(before, pa.int64()), pa.array(gone, pa.int64())], names=[*columns, "n_lines", "n_deleted"])

    return joined.mapInArrow(delete, docs.select(columns).schema.add("n_lines", "long").add("n_deleted", "long"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without later copies of repeated lines: ``doc_id, n_lines, n_deleted, text``."""
    return without_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "n_lines", "n_deleted", "text")
