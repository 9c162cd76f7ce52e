"""Pack documents into training sequences of a fixed token capacity.

A document's tokens end with a separator. Only documents longer than a sequence are cut; full
pieces fill sequences of their own, and the other pieces are packed by a grouping genetic
algorithm. Pieces are dealt to islands of bounded size. As pieces of one length are
interchangeable, an island evolves on its histogram of lengths: a packing is a list of bins,
each a tuple of lengths. After a first epoch each island sends its best-filled bins to the
next island, which evolves on with them and places its pieces.
"""

from __future__ import annotations

import math
import random
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadpulse.llm.scratch import free_name, stored
from leadpulse.llm.textarrays import slices
from leadpulse.llm.tokens import encoder, vocabulary_path
from leadpulse.sources.tables import read_table

CAPACITY = 2048
SEPARATOR = 0
ISLAND_PIECES = 20_000
GENERATIONS = 12
POPULATION = 4
MIGRANTS = 64

Bins = list[tuple[int, ...]]

PIECES = "doc_id long, piece int, start long, length long, ids binary"


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Token pieces of ``docs`` (doc_id, text): ``doc_id, piece, start, length, ids``.

    ``ids`` holds little-endian unsigned 32-bit ids. A null or empty text is the separator
    alone. Repeated rows give repeated pieces; a null doc_id stays null.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(tokenizer_file)
        encode = known.encode
        for batch in batches:
            doc_ids = batch.column("doc_id")
            for i, j, data, offsets in slices(batch.column("text")):
                ids, at = encode(data, offsets)
                ids = np.insert(ids, at[1:], SEPARATOR)
                at = at + np.arange(len(at))
                n = -(-np.diff(at) // capacity)
                piece = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                start = piece * capacity
                begin = np.repeat(at[:-1], n) + start
                end = np.minimum(begin + capacity, np.repeat(at[1:], n))
                cuts = pa.py_buffer(np.append(begin, len(ids)).astype(np.int64) * 4)
                yield pa.RecordBatch.from_arrays(
                    [
                        doc_ids.slice(i, j - i).take(pa.array(np.repeat(np.arange(j - i), n))),
                        pa.array(piece.astype(np.int32)),
                        pa.array(start.astype(np.int64)),
                        pa.array((end - begin).astype(np.int64)),
                        pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(begin), [None, cuts, pa.py_buffer(ids.astype("<u4"))]).cast(pa.binary()),
                    ],
                    names=["doc_id", "piece", "start", "length", "ids"],
                )
        known.forget()  # the worker lives on and may do other work

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, PIECES)


class Packer:
    """Open bins by free space. Bit r of ``free`` is set if some bin has r tokens left."""

    def __init__(self, capacity: int, bins: Bins = ()):
        self.capacity, self.full, self.free = capacity, [], 0
        self.by_space: dict[int, Bins] = {}
        for b in bins:
            self.put(b)

    def put(self, b: tuple[int, ...]) -> None:
        if space := self.capacity - sum(b):
            self.by_space.setdefault(space, []).append(b)
            self.free |= 1 << space
        else:
            self.full.append(b)

    def best_fit(self, length: int) -> None:
        """Add a piece to the bin that it fills most, or to a new one."""
        if not (fits := self.free >> length):
            self.put((length,))
            return
        space = length + (fits & -fits).bit_length() - 1
        b = self.by_space[space].pop()
        if not self.by_space[space]:
            self.free &= ~(1 << space)
        self.put((*b, length))

    def bins(self) -> Bins:
        return self.full + [b for space in sorted(self.by_space) for b in self.by_space[space]]


def fitness(bins: Bins, capacity: int) -> tuple[int, float]:
    """Fewer bins are better; then squared fill, which favours full bins beside an emptier one."""
    return -len(bins), sum((sum(b) / capacity) ** 2 for b in bins)


def crossover(base: Bins, injected: Bins, lengths: Counter, capacity: int) -> Bins:
    """Inject whole bins into ``base``.

    Bins come first, injected ones before the base's own, as long as their pieces are still
    there: a bin that would use a piece twice is dissolved. Pieces left over go where they fit
    best, longest first.
    """
    left, kept = lengths.copy(), []
    for b in [*injected, *base]:
        if all(left[x] >= n for x, n in Counter(b).items()):
            left.subtract(b)
            kept.append(b)
    packer = Packer(capacity, kept)
    for length in sorted((+left).elements(), reverse=True):
        packer.best_fit(length)
    return packer.bins()


def evolve(lengths: Counter, capacity: int, seed: int, settled: Bins = (), migrants: Bins = ()) -> Bins:
    """Pack pieces (a count for each length) into few bins; stops early at the lower bound."""
    chance = random.Random(seed)
    least = math.ceil(sum(x * n for x, n in lengths.items()) / capacity)
    rank = lambda bins: fitness(bins, capacity)
    population = []
    for k in range(POPULATION):
        if k == 0 and settled:
            population.append(list(settled))
        else:
            packer = Packer(capacity)
            spread = 0 if k == 0 else capacity >> (6 - k)
            for length in sorted(lengths.elements(), key=lambda x: -x - chance.randint(0, spread)):
                packer.best_fit(length)
            population.append(packer.bins())
        if len(population[-1]) <= least:
            return population[-1]
    if migrants:
        population.append(crossover(max(population, key=rank), list(migrants), lengths, capacity))
    for _ in range(GENERATIONS):
        population.sort(key=rank, reverse=True)
        del population[POPULATION:]
        if len(population[0]) <= least:
            break
        mother, father = chance.sample(population, 2)
        filled = sorted(father, key=sum, reverse=True)[: max(1, len(father) // 2)]
        population.append(crossover(mother, chance.sample(filled, max(1, len(filled) // 2)), lengths, capacity))
    return max(population, key=rank)


def pack(pieces: DataFrame, capacity: int = CAPACITY, island_pieces: int = ISLAND_PIECES) -> DataFrame:
    """Place pieces in sequences: all columns of ``pieces`` and ``sequence_id, offset``.

    ``pieces`` needs ``length`` (1 to ``capacity``); columns named like the two new ones are
    replaced. No rows give no rows. Within a sequence offsets have no gaps.
    """
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    row, island = free_name(columns, "row"), free_name(columns, "island")
    # Row numbers of a written table don't change if a task runs again.
    rows = stored(pieces.select(columns), "pieces").withColumn(row, F.monotonically_increasing_id())
    whole = rows.filter(F.col("length") == capacity)
    partial = rows.filter(F.col("length") < capacity)
    islands = max(1, math.ceil(partial.count() / island_pieces))
    partial = partial.withColumn(island, F.pmod(F.xxhash64(row), F.lit(islands)).cast("int"))

    def first_epoch(key: tuple, found: pd.DataFrame) -> pd.DataFrame:
        lengths = Counter(dict(zip(found["length"].tolist(), found["count"].tolist(), strict=True)))
        bins = sorted(evolve(lengths, capacity, int(key[0])), key=sum, reverse=True)
        return pd.DataFrame({island: int(key[0]), "lengths": [list(b) for b in bins], "elite": np.arange(len(bins)) < MIGRANTS})

    plans = stored(
        partial.groupBy(island, "length").count().groupBy(island).applyInPandas(first_epoch, f"{island} int, lengths array<long>, elite boolean"),
        "packings",
    )
    sent = plans.filter("elite").withColumn(island, F.pmod(F.col(island) + 1, F.lit(islands)))
    plans = plans.withColumn("elite", F.lit(False)).unionByName(sent)

    def second_epoch(key: tuple, items: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        own, migrants = ([tuple(map(int, b)) for b in found.loc[found["elite"] == elite, "lengths"]] for elite in (False, True))
        lengths = Counter(items["length"].tolist())
        bins = evolve(lengths, capacity, int(key[0]) + 1, sorted(own), sorted(migrants))
        placed = pd.DataFrame(
            [(x, n, at) for n, b in enumerate(bins) for x, at in zip(b, np.cumsum((0, *b[:-1])).tolist(), strict=True)],
            columns=["length", "sequence_id", "offset"],
        ).sort_values("length", kind="stable")
        items = items.sort_values(["length", row]).reset_index(drop=True)
        items["sequence_id"] = placed["sequence_id"].to_numpy() + (int(key[0]) << 32)
        items["offset"] = placed["offset"].to_numpy()
        return items[[*columns, "sequence_id", "offset"]]

    schema = partial.select(columns).schema.add("sequence_id", "long").add("offset", "long")
    packed = partial.groupBy(island).cogroup(plans.groupBy(island)).applyInPandas(second_epoch, schema)
    alone = whole.select(*columns, (-1 - F.col(row)).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return packed.unionByName(alone)


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of all documents with their place: ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset``. The checksum stands for the ids, which ``token_pieces`` returns."""
    pieces = token_pieces(docs, tokenizer_file or vocabulary_path(), capacity)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), capacity)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))
