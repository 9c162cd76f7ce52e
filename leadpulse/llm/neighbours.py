"""Nearest vectors by cosine, with an adaptive scan over dimensions.

Vectors are scaled to length one, rotated at random and filed under their nearest centroid. A
query visits the lists of its nearest centroids. There, distances grow block of columns by block
of columns: after a random rotation the part seen so far estimates the whole, and a test drops
candidates that are too far to matter. What is left is scored exactly on the original vectors.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadpulse.llm.scratch import stored
from leadpulse.sources.tables import read_table

NEAREST = 5
#: Vectors that the centroids are fitted on, and the most lists.
SAMPLE, MOST_LISTS = 20_000, 1024
#: Share of the lists that a query visits. Vectors without clusters need this many for a recall
#: above 0.9.
PROBED = 0.6
#: Vectors of one list that are searched in one task.
PART = 4096
COLUMNS = 16
#: Standard errors by which a partial distance must exceed the limit for a vector to be dropped.
CONFIDENCE = 3.0


def usable(vector: str) -> Column:
    """Whether a vector has only finite components, one of them not zero."""
    fine = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False)))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def fit_centroids(x: np.ndarray, lists: int, seed: int = 3) -> np.ndarray:
    """k-means on unit vectors by largest dot product."""
    chance = np.random.default_rng(seed)
    centres = x[chance.choice(len(x), lists, replace=False)]
    for _ in range(8):
        nearest = (x @ centres.T).argmax(1)
        total = np.zeros_like(centres)
        np.add.at(total, nearest, x)
        norm = np.linalg.norm(total, axis=1, keepdims=True)
        centres = np.where(norm > 0, total / np.maximum(norm, 1e-9), centres)
    return centres


def adaptive_scan(query: np.ndarray, columns: list[np.ndarray], k: int) -> np.ndarray:
    """Rows of the (about) k nearest vectors, which are stored as blocks of columns."""
    n, d = len(columns[0]), sum(c.shape[1] for c in columns)
    alive, partial, seen = np.arange(n), np.zeros(n, np.float32), 0
    if n > 4 * k:  # the distances of a few vectors give the first limit
        first = np.concatenate([c[: 4 * k] for c in columns], 1) - query
        limit = np.partition((first * first).sum(1), k - 1)[k - 1]
    else:
        limit = np.inf
    for c in columns:
        part = c[alive] - query[seen : seen + c.shape[1]]
        partial = partial + (part * part).sum(1)
        seen += c.shape[1]
        slack = (1 + CONFIDENCE / math.sqrt(seen)) ** 2 if seen < d else 1 + 1e-5
        keep = partial * (d / seen) <= limit * slack + 1e-6
        alive, partial = alive[keep], partial[keep]
    return alive[np.argsort(partial, kind="stable")[:k]]


def nearest_vectors(vectors: DataFrame, queries: Column, k: int = NEAREST, probed: float = PROBED) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k nearest other rows of each row that ``queries``
    selects, by cosine; ties go to the smaller vec_id.

    ``vectors`` has vec_id and embedding. Rows that aren't usable, lack an id or have another
    number of components than most take no part; of rows that share an id one does. Equal
    vectors are searched once, so a vector that stands in many rows costs no more than others.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    rows = rows.filter(F.col("vec_id").isNotNull() & usable("vector")).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    usual = rows.groupBy(F.size("vector").alias("d")).count().orderBy(F.desc("count"), "d").first()
    result = "query_id long, rank int, vec_id long, score double"
    if usual is None:
        return spark.createDataFrame([], result)
    d = usual["d"]
    rows = stored(rows.filter(F.size("vector") == d).withColumn("same", F.sha2(F.concat_ws(",", F.col("vector").cast("array<string>")), 256)), "vectors")
    first = Window.partitionBy("same").orderBy("vec_id")
    # k + 1 ids of equal vectors are enough for any query, its own row included.
    copies = rows.select("same", "vec_id", F.row_number().over(first).alias("_n")).filter(F.col("_n") <= k + 1).drop("_n")
    distinct = stored(rows.groupBy("same").agg(F.min("vector").alias("vector")), "distinct")

    chance = np.random.default_rng(4)
    turn = np.linalg.qr(chance.standard_normal((d, d)))[0].astype(np.float32)
    unit = lambda v: (v / np.abs(v).max(1, keepdims=True) / np.linalg.norm(v / np.abs(v).max(1, keepdims=True), axis=1, keepdims=True)).astype(np.float32) @ turn
    n = distinct.count()
    sample = np.array([r["vector"] for r in distinct.orderBy("same").limit(SAMPLE).select("vector").collect()])
    centres = fit_centroids(unit(sample), max(1, min(MOST_LISTS, int(math.sqrt(n)), len(sample))))
    visits = max(1, math.ceil(len(centres) * probed))

    def file(frames):
        for f in frames:
            x = unit(np.stack(f["vector"]))
            yield pd.DataFrame({"same": f["same"], "list": (x @ centres.T).argmax(1), "x": list(x)})

    def visit(frames):
        for f in frames:
            x = unit(np.stack(f["vector"]))
            near = np.argsort(-(x @ centres.T), axis=1, kind="stable")[:, :visits]
            yield pd.DataFrame({"same": f["same"], "lists": list(near), "x": list(x)})

    filed = stored(distinct.mapInPandas(file, "same string, list int, x array<float>"), "lists")
    parts = filed.groupBy("list").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts"))
    asked = rows.filter(queries).select("same").distinct()
    seeking = distinct.join(asked, "same").mapInPandas(visit, "same string, lists array<int>, x array<float>")
    seeking = seeking.select("same", "x", F.explode("lists").alias("list")).join(parts, "list")
    seeking = seeking.select("same", "x", "list", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    filed = filed.join(parts, "list").select("same", "x", "list", F.pmod(F.hash("same"), F.col("parts")).alias("part"))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"asked": [], "same": []}, dtype=str)
        x, names, out = np.stack(right["x"]), right["same"].to_numpy(), []
        columns = [np.ascontiguousarray(x[:, c : c + COLUMNS]) for c in range(0, d, COLUMNS)]
        for name, q in zip(left["same"], left["x"], strict=True):
            out += [(name, names[i]) for i in adaptive_scan(np.asarray(q), columns, k + 1)]
        return pd.DataFrame(out, columns=["asked", "same"])

    found = seeking.groupBy("list", "part").cogroup(filed.groupBy("list", "part")).applyInPandas(search, "asked string, same string")
    # Its own vector is filed in the list that a query visits first; it may have copies.
    found = stored(found, "found")
    one = distinct.select(F.col("same").alias("asked"), F.col("vector").alias("_q"))
    add = lambda total, x: total + x
    dot = lambda a, b: F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), add)
    scored = found.join(one, "asked").join(distinct, "same").select(
        "asked", "same", (dot("_q", "vector") / (F.sqrt(dot("_q", "_q")) * F.sqrt(dot("vector", "vector")))).alias("score")
    )
    best = Window.partitionBy("asked").orderBy(F.desc("score"), "vec_id")
    listed = scored.join(copies, "same").withColumn("_n", F.row_number().over(best)).filter(F.col("_n") <= k + 1).drop("_n", "same")
    wanted = rows.filter(queries).select(F.col("vec_id").alias("query_id"), F.col("same").alias("asked"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    answers = wanted.join(listed, "asked").filter("vec_id != query_id").withColumn("rank", F.row_number().over(order))
    return answers.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest vectors of every 50th embedding, among all."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
