"""Passages that repeat across documents, found with a sparse suffix array over words.

Only suffixes at minimisers are kept: in every ``SPREAD`` consecutive word groups the one of
least hash, so two copies of a passage keep the same positions. Every window of ``PASSAGE_WORDS``
words lies around such a position, and suffixes that start alike show where windows can repeat.

1. Suffixes whose whole surroundings repeat in another document share all windows there.
2. Around the others each window gets a key, and equal keys name a document to compare with.

Both take the least or greatest place of each key from an aggregate, so a passage that stands in
very many documents is never read in order by one task. A match is then extended word by word to
the left and to the right.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadpulse.llm.scratch import stored
from leadpulse.llm.textarrays import hash_ranges, slices, windows, words
from leadpulse.sources.tables import read_table

PASSAGE_WORDS = 50
GROUP_WORDS = 6
SPREAD = 24

_PLACE = ["doc_id", "text_key", "at"]

_FOUND = "doc_id long, first_word long, n_words long, other_doc_id long, other_first_word long"


def minimisers(groups: np.ndarray, spread: int) -> np.ndarray:
    """Positions that hold the least value (the last of equal ones) of any ``spread`` in a row."""
    if len(groups) < spread:
        return np.zeros(0, np.int64)
    rank = (groups >> np.uint64(24)) << np.uint64(24) | (np.uint64((1 << 24) - 1) - (np.arange(len(groups), dtype=np.uint64) & np.uint64((1 << 24) - 1)))
    least, size = rank, 1
    while 2 * size <= spread:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if size < spread:
        least = np.minimum(least[: len(rank) - spread + 1], least[spread - size :])
    changes = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    # The least value of a window stands within the next ``spread`` places.
    near = np.minimum(changes[:, None] + np.arange(spread), len(rank) - 1)
    return np.unique(changes + (rank[near] == least[changes][:, None]).argmax(1))


def sparse_suffixes(docs: DataFrame, size: int = PASSAGE_WORDS) -> DataFrame:
    """``doc_id, text_key, at, start, around``: kept suffixes, by word position, with hashes of
    their first words and of all words that a window around them can hold."""
    begin = size - SPREAD

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, data, offsets in slices(batch.column("text")):
                w = words(data, offsets)
                if len(w.hash) < size:
                    continue
                text = w.text_of()
                at = minimisers(windows(w.hash, GROUP_WORDS), SPREAD)
                at = at[at + begin <= w.first[text[at] + 1]]  # the first words lie in one text
                first, last = np.maximum(at - SPREAD + 1, w.first[text[at]]), np.minimum(at + size, w.first[text[at] + 1])
                # Where a text ends sooner, its copies must have as many words before the suffix.
                around = hash_ranges(w.hash, first, last) ^ (at - first).astype(np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch.column(c).slice(i, j - i).take(pa.array(text[at])) for c in ("doc_id", "text_key")),
                        pa.array((at - w.first[text[at]]).astype(np.int32)),
                        *(pa.array(c.view(np.int64)) for c in (windows(w.hash, begin)[at], around)),
                    ],
                    names=["doc_id", "text_key", "at", "start", "around"],
                )

    return docs.select("doc_id", "text_key", "text").mapInArrow(keep, "doc_id long, text_key long, at int, start long, around long")


def windows_around(texts: DataFrame, size: int) -> DataFrame:
    """``doc_id, text_key, at, window``: place and hash of each window of ``size`` words that
    holds one of the text's ``places`` among its first ``SPREAD`` words."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, data, offsets in slices(batch.column("text")):
                w = words(data, offsets)
                places = batch.column("places").slice(i, j - i)
                text = np.repeat(np.arange(j - i), places.value_lengths().to_numpy())
                near = (places.flatten().to_numpy()[:, None] - np.arange(SPREAD)).ravel()
                text = np.repeat(text, SPREAD)
                inside = (near >= 0) & (near + size <= w.counts()[text])
                at = np.unique(near[inside] + w.first[text[inside]])
                text = w.text_of()[at]
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch.column(c).slice(i, j - i).take(pa.array(text)) for c in ("doc_id", "text_key")),
                        pa.array((at - w.first[text]).astype(np.int32)),
                        pa.array((windows(w.hash, size)[at] if len(at) else np.zeros(0, np.uint64)).view(np.int64)),
                    ],
                    names=["doc_id", "text_key", "at", "window"],
                )

    return texts.select("doc_id", "text_key", "text", "places").mapInArrow(cut, "doc_id long, text_key long, at int, window long")


def ends(places: DataFrame, key: str) -> DataFrame:
    """First places, ``x`` and ``y``, in the least and the greatest document of each key that
    several documents have."""
    last = F.max(F.struct("doc_id", "text_key", (-F.col("at")).alias("at")))
    found = places.groupBy(key).agg(F.min(F.struct(*_PLACE)).alias("x"), last.alias("y")).filter("x.doc_id != y.doc_id")
    return found.withColumn("y", F.struct("y.doc_id", "y.text_key", (-F.col("y.at")).alias("at")))


def with_other(places: DataFrame, before: int) -> DataFrame:
    """Places with the one of their key's ``ends`` that is in another document. Each stands for
    the windows that start there or up to ``before`` words sooner."""
    other = F.when(F.col("doc_id") == F.col("x.doc_id"), F.col("y")).otherwise(F.col("x"))
    return places.select(*_PLACE, other.alias("_o")).select(*_PLACE, F.col("_o.doc_id").alias("other_doc_id"), F.col("_o.text_key").alias("other_key"), F.col("_o.at").alias("other"), F.lit(before).alias("before"))


def extend(a: np.ndarray, b: np.ndarray, seeds: list[tuple[int, int, int]], size: int) -> list[tuple[int, int, int]]:
    """(start in a, start in b, words) of the maximal matches around the seeds, if long enough.

    A seed (place in a, place in b, words before) is passed over if one match holds all windows
    that it stands for, as in texts that repeat a few words over and over.
    """
    found, done, begin, end = [], {}, 0, 0
    for p, q, before in sorted(seeds):
        if p < done.get(p - q, -1) or begin <= max(0, p - before) and min(len(a), p + size) <= end:
            continue
        n, m = min(len(a) - p, len(b) - q), min(p, q)
        right = _run(a[p : p + n] == b[q : q + n])
        left = _run((a[p - m : p] == b[q - m : q])[::-1])
        done[p - q] = p + right
        if left + right >= size:
            found.append((p - left, q - left, left + right))
            if p + right > end:
                begin, end = p - left, p + right
    kept, end = [], 0
    for p, q, n in sorted(found, key=lambda m: (m[0], -m[2])):  # without those inside another
        if p + n > end:
            kept.append((p, q, n))
            end = p + n
    return kept


def _run(equal: np.ndarray) -> int:
    """Length of the leading run of true values."""
    return len(equal) if equal.all() else int(equal.argmin())


def repeated_passages(docs: DataFrame, size: int = PASSAGE_WORDS) -> DataFrame:
    """``doc_id, first_word, n_words, other_doc_id, other_first_word``: passages of at least
    ``size`` words that also stand in another document, with one place of that copy.

    Every document names another one for each passage, so a passage in n documents takes about n
    rows. Words are compared without case and punctuation. Null and
    short texts have none; rows without a doc_id are left out. Of rows that share one every
    different text is read, and a place counts the words of its own text.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text").filter("doc_id is not null and text is not null")
    suffixes = stored(sparse_suffixes(texts, size), "suffixes")
    often = suffixes.groupBy("start").agg(
        F.min("doc_id").alias("x"), F.max("doc_id").alias("y"), (F.min("around") != F.max("around")).alias("differ")
    )
    repeated = suffixes.join(often.filter("x != y").select("start", "differ"), "start")
    repeated = stored(repeated.select(*_PLACE, "around", "differ"), "repeated")
    repeated = stored(repeated.join(ends(repeated, "around"), "around", "left"), "surroundings")
    # Of equal surroundings two documents stand for all.
    place = F.struct(*_PLACE)
    open_ = repeated.filter("differ").filter(F.col("x").isNull() | (place == F.col("x")) | (place == F.col("y")))
    places = open_.groupBy("doc_id", "text_key").agg(F.collect_set("at").alias("places"))
    once = texts.dropDuplicates(["doc_id", "text_key"])
    keyed = stored(windows_around(once.join(places.hint("merge"), ["doc_id", "text_key"]), size), "windows")
    found = with_other(repeated.filter("x is not null"), SPREAD - 1).union(with_other(keyed.join(ends(keyed, "window"), "window"), 0))
    seeds = found.groupBy("doc_id", "text_key", "other_doc_id", "other_key").agg(F.collect_set(F.struct("at", "other", "before")).alias("seeds"))
    seeds = stored(seeds, "seeds")
    needed = seeds.select("doc_id", "text_key").union(seeds.select("other_doc_id", "other_key")).distinct()
    # The ids grow with the documents, so they are never broadcast.
    read = stored(texts.join(needed.hint("merge"), ["doc_id", "text_key"], "left_semi").groupBy("doc_id", "text_key").agg(F.min("text").alias("text")), "texts")
    others = read.toDF("other_doc_id", "other_key", "other_text")
    both = seeds.hint("merge").join(read, ["doc_id", "text_key"]).join(others, ["other_doc_id", "other_key"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for k in range(batch.num_rows):
                one, two = (_hashes(batch.column(c).slice(k, 1)) for c in ("text", "other_text"))
                pairs = [(s["at"], s["other"], s["before"]) for s in batch.column("seeds")[k].as_py()]
                ids = batch.column("doc_id")[k].as_py(), batch.column("other_doc_id")[k].as_py()
                rows += [(ids[0], p, n, ids[1], q) for p, q, n in extend(one, two, pairs, size)]
            columns = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=[f.split()[0] for f in _FOUND.split(", ")])

    return both.select("doc_id", "other_doc_id", "seeds", "text", "other_text").mapInArrow(compare, _FOUND)


def _hashes(text: pa.Array) -> np.ndarray:
    return np.concatenate([words(data, offsets).hash for _, _, data, offsets in slices(text)])


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that repeat across the documents."""
    return repeated_passages(read_table(spark, data_dir, "documents"))
