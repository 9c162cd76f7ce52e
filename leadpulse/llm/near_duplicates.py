"""Near-duplicate documents by n-gram Jaccard similarity.

1. Texts with the same words form one class, so copies cost one row from here on.
2. Each class gets MinHash values; bands of them are hashed, and classes that share a band
   are candidates. Bands and rows follow from the recall wanted at the threshold.
3. In each band group all members are compared with one of them, on full n-gram sets. That
   links a group of near copies with few pairs, however large it is.
4. Where a band group still spans several components, members of different components are
   compared too, in blocks: MinHash values reject pairs far below the threshold, full sets
   decide the others, and only links leave the task. So every candidate pair is compared or in
   one component.
5. Links are counted within each component, on the full sets of all its pairs. Blocks of pairs
   return a count for each member, so the table grows with the members and not with the links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadpulse.llm.components import components
from leadpulse.llm.scratch import stored
from leadpulse.llm.textarrays import Words, hash_ranges, mix, slices, windows, words
from leadpulse.sources.tables import read_table

SHINGLE_WORDS = 5
THRESHOLD = 0.8
RECALL = 0.999
MAX_HASHES = 144
#: About so many members of a band group or component are listed in one row.
CHUNK = 200
#: A pair is compared on full sets unless the share of equal MinHash values is so many standard
#: errors below the threshold: one link in 4,000 would be missed if all were just at it.
SLACK = 3.5


def banding(threshold: float = THRESHOLD, recall: float = RECALL, max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """(bands, rows): the most rows a band, hence fewest false candidates, for which
    ``max_hashes`` values find a pair at the threshold with probability ``recall``."""
    for rows in range(max_hashes, 0, -1):
        missed = 1 - threshold**rows
        if missed < 1 and (bands := math.ceil(math.log(1 - recall) / math.log(missed))) * rows <= max_hashes:
            return bands, rows
    raise ValueError("max_hashes is too small for this recall")


def shingles(w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """32-bit hashes of the n-grams of a slice and where each text's begin. A text of fewer
    words has one n-gram, all its words; one without words has none."""
    n = w.counts()
    many = np.maximum(n - size + 1, (n > 0).astype(int))
    first = np.concatenate([[0], np.cumsum(many)])
    place = np.repeat(w.first[:-1] - first[:-1], many) + np.arange(first[-1])
    out = np.zeros(len(place), np.uint64)
    long = np.repeat(n >= size, many)
    out[long] = windows(w.hash, size)[place[long]]
    short = np.flatnonzero((n > 0) & (n < size))
    out[first[short]] = hash_ranges(w.hash, w.first[short], w.first[short + 1])
    return (out >> np.uint64(32)).astype(np.uint32), first


def text_keys(w: Words) -> list[bytes]:
    """128-bit key of each text's word sequence."""
    pair = [hash_ranges(h, w.first[:-1], w.first[1:]) for h in (w.hash, mix(w.hash + np.uint64(1)))]
    return [k.tobytes() for k in np.stack(pair, 1)]


def signatures(docs: DataFrame, bands: int, rows: int, size: int) -> DataFrame:
    """``doc_id, node, bands, sketch`` of texts with words: key of the word sequence, band hashes
    and a byte of each MinHash value."""
    chance = np.random.default_rng(7)
    factors = (chance.integers(0, 1 << 31, bands * rows, np.uint32) << 1) | np.uint32(1)
    offsets_ = chance.integers(0, 1 << 32, bands * rows, np.uint32)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, data, offsets in slices(batch.column("text")):
                w = words(data, offsets)
                some = np.flatnonzero(w.counts())
                if not len(some):
                    continue
                grams, first = shingles(w, size)
                starts, own, band = first[some], np.empty_like(grams), np.zeros((len(some), bands), np.uint64)
                sketch = np.empty((len(some), bands * rows), np.uint8)
                for k in range(bands * rows):
                    np.multiply(grams, factors[k], out=own)
                    np.add(own, offsets_[k], out=own)
                    at, least = k // rows, np.minimum.reduceat(own, starts)
                    band[:, at] = mix(band[:, at] * np.uint64(3) + least + np.uint64(at))
                    sketch[:, k] = mix(least.astype(np.uint64)) & np.uint64(255)
                keys = text_keys(w)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(i, j - i).take(pa.array(some)),
                        pa.array([keys[k] for k in some], pa.binary()),
                        pa.ListArray.from_arrays(pa.array(np.arange(len(some) + 1) * bands, pa.int32()), pa.array(band.ravel().view(np.int64))),
                        pa.array([row.tobytes() for row in sketch], pa.binary()),
                    ],
                    names=["doc_id", "node", "bands", "sketch"],
                )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id is not null").mapInArrow(sign, "doc_id long, node binary, bands array<long>, sketch binary")


def shingle_sets(docs: DataFrame, size: int) -> DataFrame:
    """``node, grams``: the distinct n-grams of each text with words."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in slices(batch.column("text")):
                w = words(data, offsets)
                grams, first = shingles(w, size)
                some = np.flatnonzero(w.counts())
                keys = text_keys(w)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([keys[k] for k in some], pa.binary()),
                        pa.array([np.unique(grams[first[k] : first[k + 1]]).view(np.int32) for k in some], pa.list_(pa.int32())),
                    ],
                    names=["node", "grams"],
                )

    return docs.select("text").mapInArrow(collect, "node binary, grams array<int>")


def verified(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The rows of ``pairs`` (a, b) whose n-gram sets have at least the given similarity."""
    one, two = (sets.select(F.col("node").alias(c), F.col("grams").alias(f"_{c}")) for c in "ab")
    common = F.size(F.array_intersect("_a", "_b"))
    both = pairs.join(two, "b").join(one, "a").filter(
        F.least(F.size("_a"), F.size("_b")) >= threshold * F.greatest(F.size("_a"), F.size("_b"))
    )
    return both.filter(common >= threshold * (F.size("_a") + F.size("_b") - common)).select("a", "b")


class Members:
    """One list of a row of ``links_across`` as arrays."""

    def __init__(self, structs: pa.StructArray):
        fields = dict(zip((f.name for f in structs.type), structs.flatten(), strict=True))
        n = len(structs)
        self.node = fields["node"].to_pylist()
        self.component = np.array(fields["component"].to_pylist(), object)
        self.bands = fields["bands"].flatten().to_numpy().reshape(n, -1)
        self.sketch = np.frombuffer(b"".join(fields["sketch"].to_pylist()), np.uint8).reshape(n, -1)
        self.size = fields["grams"].value_lengths().to_numpy()
        self.grams = np.split(fields["grams"].flatten().to_numpy(), np.cumsum(self.size)[:-1])


def links_across(blocks: DataFrame, threshold: float) -> DataFrame:
    """``a, b``: linked pairs of the members x and y of each row's two lists (structs of node,
    component, bands, sketch and grams) in different components. A pair is given for the first
    band that its members share, so once."""

    def links(band: int, x: Members, y: Members, same: bool) -> Iterator[list[bytes]]:
        hashes = x.sketch.shape[1]
        least = hashes * (threshold - SLACK * math.sqrt(threshold * (1 - threshold) / hashes))
        for i, node in enumerate(x.node):
            large = np.minimum(y.size, x.size[i]) >= threshold * np.maximum(y.size, x.size[i])
            near = np.flatnonzero(large & (y.component != x.component[i]))
            near = near[(y.sketch[near] == x.sketch[i]).sum(1) >= least]
            near = near[x.bands[i][(y.bands[near] == x.bands[i]).argmax(1)] == band]
            for j in near.tolist():
                if same and node > y.node[j]:
                    continue
                common = len(np.intersect1d(x.grams[i], y.grams[j], assume_unique=True))
                if common >= threshold * (x.size[i] + y.size[j] - common):
                    yield sorted((node, y.node[j]))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in range(batch.num_rows):
                band, one, two = (batch.column(c)[row].as_py() for c in ("band", "one", "two"))
                x, y = (Members(batch.column(c)[row].values) for c in "xy")
                found += links(band, x, y, one == two)
            yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in found], pa.binary()) for k in (0, 1)], names=["a", "b"])

    return blocks.mapInArrow(compare, "a binary, b binary")


def linked_places(grams: list[np.ndarray], others: list[np.ndarray], threshold: float) -> Iterator[np.ndarray]:
    """For each set of ``grams`` the places of the ``others`` with at least the given similarity."""
    order = np.argsort([len(g) for g in others], kind="stable")
    size = np.array([len(others[k]) for k in order])
    first = np.concatenate([[0], np.cumsum(size)])
    known, codes = np.unique(np.concatenate([others[k] for k in order]), return_inverse=True)
    held = np.zeros(len(known), bool)
    for own in grams:
        # Sets of a size that allows the similarity stand together.
        fit = np.flatnonzero(np.minimum(size, len(own)) >= threshold * np.maximum(size, len(own)))
        if not len(fit):
            yield fit
            continue
        a, b = fit[0], fit[-1] + 1
        at = np.minimum(np.searchsorted(known, own), len(known) - 1)
        at = at[known[at] == own]
        held[at] = True
        common = np.add.reduceat(held[codes[first[a] : first[b]]], first[a:b] - first[a], dtype=np.int64)
        held[at] = False
        yield order[a:b][common >= threshold * (len(own) + size[a:b] - common)]


def count_links(described: DataFrame, threshold: float) -> DataFrame:
    """``node, n_links``: documents with other words that are linked to each node, from the
    ``node, component, n_copies, grams`` of all members of components."""
    sizes = described.groupBy("component").agg(F.ceil(F.count("*") / CHUNK).cast("int").alias("chunks"))
    chunk = F.pmod(F.hash("node"), "chunks").alias("chunk")
    lists = described.join(sizes, "component").groupBy("component", "chunks", chunk).agg(F.collect_list(F.struct("node", "n_copies", "grams")).alias("members"))
    other = lists.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    blocks = other.groupBy("component", F.least("chunk", "other").alias("one"), F.greatest("chunk", "other").alias("two")).agg(F.collect_list("members").alias("lists"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(pa.array([], pa.binary()), np.zeros(0, np.int64))]
            for row in range(batch.num_rows):
                sides = []
                same = batch.column("one")[row].as_py() == batch.column("two")[row].as_py()
                for members in batch.column("lists")[row].values:
                    node, copies, grams = members.values.flatten()
                    sides.append((node, copies.to_numpy(), np.split(grams.flatten().to_numpy(), np.cumsum(grams.value_lengths().to_numpy())[:-1])))
                x, y = sides[0], sides[-1]
                if not same and len(sides) == 1:  # the other part of the component is empty
                    continue
                mine, theirs = np.zeros(len(x[0]), np.int64), np.zeros(len(y[0]), np.int64)
                for i, near in enumerate(linked_places(x[2], y[2], threshold)):
                    mine[i] = y[1][near].sum()
                    theirs[near] += x[1][i]
                found += [(x[0], mine - x[1])] if same else [(x[0], mine), (y[0], theirs)]
            nodes, links = zip(*found, strict=True)
            yield pa.RecordBatch.from_arrays([pa.concat_arrays(nodes), pa.array(np.concatenate(links))], names=["node", "n_links"])

    return blocks.select("one", "two", "lists").mapInArrow(count, "node binary, n_links long").groupBy("node").agg(F.sum("n_links").alias("n_links"))


def near_duplicate_classes(
    docs: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL, size: int = SHINGLE_WORDS
) -> DataFrame:
    """``doc_id, class_id, n_links, n_copies`` for each distinct doc_id of ``docs``.

    ``class_id`` is the least doc_id of the documents that links join, directly or through
    others. ``n_copies`` is the number of documents with exactly these words, and ``n_links``
    the number of documents with other words that are linked to this one. Documents without
    words are classes of their own, and rows without a doc_id are left out. Rows that share a
    doc_id are one document, and link whatever any of them links; ``n_links`` then counts each
    pair of different texts.
    """
    bands, rows = banding(threshold, recall)
    signed = stored(signatures(docs, bands, rows, size), "signatures")
    members = signed.select("doc_id", "node").distinct()
    classes = signed.groupBy("node").agg(F.min("doc_id").alias("first_doc"), F.min(F.struct("bands", "sketch")).alias("signed"))
    classes = classes.select("node", "first_doc", "signed.*")
    keys = stored(classes.select("node", "first_doc", F.explode("bands").alias("band")), "bands")
    leaders = keys.groupBy("band").agg(F.min("node").alias("a"), F.count("*").alias("n")).filter("n > 1").drop("n")
    shared = stored(keys.join(leaders, "band").select("band", "a", F.col("node").alias("b"), "first_doc"), "shared")

    wanted = shared.select(F.col("first_doc").alias("doc_id")).distinct()
    # The wanted ids grow with the documents, so they are never broadcast.
    sets = shingle_sets(docs.select("doc_id", "text").join(wanted.hint("merge"), "doc_id", "left_semi"), size).dropDuplicates(["node"])
    sets = stored(sets, "shingles")
    pairs = stored(shared.filter("a != b").select("a", "b").distinct(), "pairs")
    links = stored(verified(pairs, sets, threshold), "links")
    joined = stored(components(links), "components")

    # Members of different components in one band group.
    labelled = shared.select("band", F.col("b").alias("node")).join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = labelled.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y")).filter("x != y").select("band")
    groups = labelled.join(mixed, "band", "left_semi")
    chunk = F.pmod(F.hash("node"), F.greatest(F.lit(1), F.ceil(F.col("n") / CHUNK)).cast("int"))
    sizes = groups.groupBy("band").agg(F.count("*").alias("n"))
    described = groups.join(sizes, "band").join(classes, "node").join(sets, "node")
    lists = described.groupBy("band", chunk.alias("chunk")).agg(F.collect_list(F.struct("node", "component", "bands", "sketch", "grams")).alias("members"))
    lists = stored(lists, "groups")
    left = lists.select("band", F.col("chunk").alias("one"), F.col("members").alias("x"))
    right = lists.select("band", F.col("chunk").alias("two"), F.col("members").alias("y"))
    more = links_across(left.join(right, "band").filter("one <= two").select("band", "one", "two", "x", "y"), threshold)
    more = stored(more, "links")

    copies = stored(members.groupBy("node").agg(F.count("*").alias("n_copies")), "copies")
    joined = stored(components(links.union(more)), "components")
    linked = count_links(joined.join(copies, "node").join(sets, "node"), threshold)

    # Documents with several texts (repeated ids) tie these texts' nodes together.
    tied = members.join(members.groupBy("doc_id").agg(F.min("node").alias("a"), F.count("*").alias("n")).filter("n > 1"), "doc_id")
    tied = stored(tied.select("a", F.col("node").alias("b")), "tied")
    if not tied.isEmpty():
        joined = stored(components(joined.select(F.col("component").alias("a"), F.col("node").alias("b")).union(tied)), "components")

    nodes = stored(
        classes.select("node", "first_doc").join(copies, "node").join(linked, "node", "left").join(joined, "node", "left").withColumn("component", F.coalesce("component", "node")),
        "nodes",
    )
    named = nodes.join(nodes.groupBy("component").agg(F.min("first_doc").alias("class_id")), "component")
    rows_ = members.join(named.select("node", "class_id", "n_links", "n_copies"), "node")
    everyone = docs.select(F.col("doc_id").cast("long").alias("doc_id")).filter("doc_id is not null").withColumn("class_id", F.lit(None).cast("long"))
    return (
        rows_.select("doc_id", "class_id", "n_links", "n_copies")
        .unionByName(everyone, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            F.coalesce(F.min("class_id"), "doc_id").alias("class_id"),
            F.coalesce(F.sum("n_links"), F.lit(0)).cast("long").alias("n_links"),
            F.coalesce(F.max("n_copies"), F.lit(1)).cast("long").alias("n_copies"),
        )
    )


def one_of_each(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` (all columns) with one document of each near-duplicate class, that of the least
    doc_id. Rows without a doc_id stay; of rows that share one, one stays."""
    classes = near_duplicate_classes(docs, threshold)
    kept = stored(classes.filter("doc_id = class_id").select("doc_id"), "kept")
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"]).unionByName(docs.filter("doc_id is null"))


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))
