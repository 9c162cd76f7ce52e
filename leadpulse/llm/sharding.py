"""Deal documents to numbered shards by jump consistent hashing (Lamping and Veach, 2014).

A row's shard follows from its key and the number of shards alone: there is no table of ranges
to keep, any task computes it, and rows never move between old shards when new ones are
appended. A dataset therefore grows by writing only the rows that move; readers skip their
old copies, since those now hash elsewhere.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadpulse.functions.ranking import global_row_number, tie_span
from leadpulse.llm.scratch import stored
from leadpulse.sources.tables import read_table

SHARDS = 16


def jump(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard (0 to ``shards`` - 1) of each unsigned 64-bit key.

    A key's pseudorandom sequence names the shard counts at which it would move; its shard is
    the last one below ``shards``. All keys jump at once, about ln(shards) times.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    state, at = keys.astype(np.uint64), np.zeros(len(keys), np.int64)
    left = np.arange(len(keys))
    while len(left):
        state[left] = state[left] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[left] >> np.uint64(33)).astype(np.float64) + 1.0
        to = np.floor((at[left] + 1) * ((1 << 31) / draw))
        left, to = left[to < shards], to[to < shards]
        at[left] = to.astype(np.int64)
    return at


def shard_of(key: Column, shards: int) -> Column:
    """Shard of a key column of any type; equal decimal or text forms give equal shards.

    Null keys share one shard, as repeated keys do.
    """

    @F.pandas_udf("int")
    def place(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump(hashes.to_numpy(np.int64).view(np.uint64), shards).astype(np.int32))

    return place(F.xxhash64(key.cast("string")))


def with_shard(docs: DataFrame, shards: int = SHARDS, key: str = "doc_id", name: str = "shard") -> DataFrame:
    """``docs`` with column ``name``, replaced if there is one. Texts of any length and null
    texts pass unchanged; no rows give no rows."""
    return docs.withColumn(name, shard_of(F.col(key), shards))


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, key: str = "doc_id", files: int = 8) -> None:
    """Write ``docs`` to a new folder, one subfolder for each shard with about ``files`` files.

    Many tasks share a shard, so few shards don't make large tasks.
    """
    dealt = with_shard(docs, shards, key)
    plain = [name for name, kind in docs.dtypes if kind in ("string", "bigint", "int") and name != "shard"]
    spread = F.pmod(F.xxhash64(key, *plain), F.lit(files))
    dealt.repartition(shards * files, "shard", spread).write.partitionBy("shard").parquet(path)


def read_shards(spark: SparkSession, paths: Sequence[str], shards: int, key: str = "doc_id") -> DataFrame:
    """Rows of a dataset that grew to ``shards`` in the folders ``paths``, each row once.

    A copy counts only where its key hashes to the shard that holds it.
    """
    parts = [spark.read.parquet(path) for path in paths]
    rows = reduce(lambda a, b: a.unionByName(b), parts)
    return rows.filter(F.col("shard") == shard_of(F.col(key), shards))


def append_shards(spark: SparkSession, paths: Sequence[str], path: str, before: int, after: int, key: str = "doc_id", files: int = 8) -> None:
    """Grow a dataset from ``before`` to ``after`` shards: write the rows that move to the new
    folder ``path``. Until that has succeeded, readers go on with the old folders and count."""
    if after <= before:
        raise ValueError("shards can only be appended")
    moving = read_shards(spark, paths, before, key).drop("shard").filter(shard_of(F.col(key), after) >= before)
    write_shards(moving, path, after, key, files)


def with_slot(rows: DataFrame, order: Sequence[str], name: str = "slot") -> DataFrame:
    """Number the rows of each ``shard`` from 0 by ``order``, without one task for a shard.

    Rows equal in ``order`` are numbered in any order.
    """
    numbered = global_row_number(rows, [F.col("shard"), *map(F.col, order)], "_row")
    return tie_span(numbered, ["shard"], "_row").select(*rows.columns, (F.col("_row") - F.col("_tie_first")).alias(name))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and place of each document, and its shard once there is one more.

    ``size`` counts the text's UTF-8 bytes and one more; a null text has no bytes.
    """
    docs = read_table(spark, data_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    sizes = with_shard(docs, SHARDS).select(
        "doc_id",
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
    )
    grown = with_shard(sizes, SHARDS + 1, name="grown_shard")
    return with_slot(stored(grown, "shards"), ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )
