"""Find and remove passages of benchmark items in training documents.

Items and documents are compared as words (A-Z folded, digits and non-ASCII characters kept).
Each run of ten item words, or a whole shorter item, is a window. The windows go to every task
as a hash set in blocks of bounded size; tasks look up the document's own windows, compare the
words of each hit and mark them.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadpulse.llm.scratch import free_name, stored
from leadpulse.llm.textarrays import slices, windows, words
from leadpulse.sources.tables import read_table

WINDOW_WORDS = 10
#: Windows that are sent to all tasks at once (about 30 MB). Further ones take further scans.
BLOCK_WINDOWS = 200_000

_BITS = 24
_SPANS = "array<struct<first:long,end:long>>"


def item_windows(benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """``n, hash, words, items``: each distinct window of the items (item_id, text), its word
    count and the ids of the items that hold it. Items without words have none; those without
    an id count, but can't be named."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("item_id").to_pylist()
            for i, j, data, offsets in slices(batch.column("text")):
                w, out = words(data, offsets), []
                for k in range(j - i):
                    a, b = w.first[k], w.first[k + 1]
                    if n := int(min(size, b - a)):
                        h = windows(w.hash[a:b], n).view(np.int64)
                        out += [(n, int(x), w.joined(a + p, a + p + n), ids[i + k]) for p, x in enumerate(h)]
                columns = zip(*out, strict=True) if out else ([], [], [], [])
                kinds = (pa.int32(), pa.int64(), pa.binary(), pa.string())
                yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, kinds, strict=True)], names=["n", "hash", "words", "item"])

    found = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").mapInArrow(cut, "n int, hash long, words binary, item string")
    return found.groupBy("n", "hash", "words").agg(F.collect_set("item").alias("items"))


class WindowSet:
    """Windows of one block, for lookup by hash."""

    def __init__(self, rows: list):
        self.by_hash: dict[int, dict[int, list]] = defaultdict(lambda: defaultdict(list))
        for r in rows:
            self.by_hash[r["n"]][r["hash"]].append((bytes(r["words"]), r["items"]))
        self.by_hash = {n: dict(found) for n, found in self.by_hash.items()}

    def hits(self, w) -> Iterator[tuple[int, int, list[str]]]:
        """(first word, end, items) of each occurrence in a slice."""
        text = w.text_of()
        for n, known in self.by_hash.items():
            h = windows(w.hash, n)
            if not len(h):
                continue
            hashes = np.sort(np.fromiter(known, np.int64, len(known)).view(np.uint64))
            maybe = np.zeros(1 << _BITS, bool)
            maybe[hashes >> np.uint64(64 - _BITS)] = True
            at = np.flatnonzero(maybe[h >> np.uint64(64 - _BITS)])
            at = at[text[at] == text[at + n - 1]]
            place = np.minimum(np.searchsorted(hashes, h[at]), len(hashes) - 1)
            for i in at[hashes[place] == h[at]].tolist():
                for wanted, items in known[int(h[i : i + 1].view(np.int64)[0])]:
                    if w.joined(i, i + n) == wanted:
                        yield i, i + n, items


def mark_passages(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id, text`` with ``n_words``, the ranges ``spans`` of words inside any occurrence of
    a benchmark window, and the ``items`` found. Null and empty texts have no words; repeated
    rows are marked alike; an empty benchmark marks nothing."""
    found = stored(item_windows(benchmark, size), "windows")
    blocks = max(1, math.ceil(found.count() / BLOCK_WINDOWS))
    marked = docs.select("doc_id", "text", F.lit(0).cast("long").alias("n_words"), F.array().cast(_SPANS).alias("spans"), F.array().cast("array<string>").alias("items"))
    schema = marked.schema
    for k in range(blocks):
        block = found.filter(F.pmod(F.xxhash64("words"), F.lit(blocks)) == k)
        sent = docs.sparkSession.sparkContext.broadcast([r.asDict() for r in block.collect()])

        def scan(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            known = WindowSet(sent.value)
            for batch in batches:
                before = zip(batch.column("spans").to_pylist(), batch.column("items").to_pylist(), strict=True)
                counts, spans, items = [], [], []
                for _, _, data, offsets in slices(batch.column("text")):
                    w = words(data, offsets)
                    counts.append(w.counts())
                    by_text, text = defaultdict(list), w.text_of()
                    for hit in known.hits(w):
                        by_text[int(text[hit[0]])].append(hit)
                    for i in range(len(offsets) - 1):
                        old_spans, old_items = next(before)
                        first = int(w.first[i])
                        spans.append(merged([(s["first"], s["end"]) for s in old_spans] + [(a - first, b - first) for a, b, _ in by_text[i]]))
                        items.append(sorted({*old_items, *(x for *_, named in by_text[i] for x in named)}))
                counted = pa.array(np.concatenate(counts) if counts else [], pa.int64())
                ranges = pa.array(spans, pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())])))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text"), counted, ranges, pa.array(items, pa.list_(pa.string()))], names=schema.names)

        marked = marked.mapInArrow(scan, schema)
        if blocks > 1:
            marked = stored(marked, "marked")
    return marked


def merged(ranges: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Union of word ranges, in order."""
    out: list[dict[str, int]] = []
    for a, b in sorted(ranges):
        if out and a <= out[-1]["end"]:
            out[-1]["end"] = max(b, out[-1]["end"])
        else:
            out.append({"first": a, "end": b})
    return out


def contamination_report(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: words, words hit, items found, a digest of their ids, verdict."""
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])
    return mark_passages(docs, benchmark, size).select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("items")), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def without_passages(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` (all columns) with benchmark passages cut out of their texts.

    Only the marked words go, and what lies between them; the rest of a text stays as it is.
    Joined by doc_id and text, so rows without an id keep their text only if it is clean.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, texts = batch.column("spans").to_pylist(), []
            for i, j, data, offsets in slices(batch.column("text")):
                w = words(data, offsets)
                for k in range(j - i):
                    at, parts = offsets[k], []
                    for s in spans[i + k]:
                        parts.append(data[at : w.start[w.first[k] + s["first"]]].tobytes())
                        at = w.end[w.first[k] + s["end"] - 1]
                    texts.append(b"".join([*parts, data[at : offsets[k + 1]].tobytes()]).decode())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string()), batch.column("text")], names=["doc_id", "clean", "text"])

    hit = mark_passages(docs, benchmark, size).filter(F.size("spans") > 0).select("doc_id", "text", "spans")
    clean = hit.mapInArrow(cut, "doc_id long, clean string, text string").select("doc_id", "clean", F.xxhash64("text").alias("_text")).distinct()
    key = free_name(docs.columns, "key")
    keyed = docs.withColumn(key, F.xxhash64("text"))
    joined = keyed.join(clean, keyed["doc_id"].eqNullSafe(clean["doc_id"]) & (keyed[key] == clean["_text"]), "left")
    return joined.select(*[F.coalesce(clean["clean"], docs["text"]).alias(c) if c == "text" else docs[c] for c in docs.columns])


def clean_documents(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` (all columns) without those that hold a benchmark passage.

    Rows that share a doc_id go together. Rows without an id can't be told apart: they stay.
    """
    hit = stored(mark_passages(docs, benchmark, size).filter(F.size("spans") > 0).select("doc_id").distinct(), "contaminated")
    return docs.join(hit, "doc_id", "left_anti").select(docs.columns)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contamination report of all documents against all benchmark items."""
    return contamination_report(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
