"""Quality of documents from their own text and from the site that they come from.

A logistic model on surface features gives each document a probability of being good. Sites
have two levels, host and path. Each level's share of good documents is estimated from its own
documents and shrunk toward the level above, the more the fewer documents it has (beta prior
whose strength comes from how much sites differ). The path's share then replaces the overall
share as the prior of its documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadpulse.llm.scratch import stored
from leadpulse.llm.textarrays import slices, words
from leadpulse.sources.tables import read_table

#: Labelled documents that the text model is fitted on; more don't change its few weights.
TRAINING_DOCUMENTS = 20_000
#: Documents with a lower probability of being good are rejected.
KEEP = 0.5

FEATURES = ["upper", "exclamations", "symbols", "bars", "digits", "repeats", "word_length", "few_words"]


def surface_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``FEATURES`` for each text of a slice; zeros, but the last, without words."""
    w = words(data, offsets)
    n = np.maximum(w.counts(), 1)
    size = np.maximum(np.diff(offsets), 1)

    def count(wanted: bytes) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(np.isin(np.arange(256), list(wanted))[data])])
        return total[offsets[1:]] - total[offsets[:-1]]

    text = w.text_of()
    same = np.zeros(len(text) + 1, np.int64)
    if len(text):
        same[2:] = np.cumsum((w.hash[1:] == w.hash[:-1]) & (text[1:] == text[:-1]))
    repeats = same[w.first[1:]] - same[w.first[:-1]]
    letters = np.add.reduceat(np.append(w.end - w.start, 0), w.first[:-1]) * (w.counts() > 0) if len(w.first) > 1 else size
    return np.stack(
        [
            count(bytes(range(65, 91))) / size,
            count(b"!") / n,
            count(b"#$%&*~^<>{}[]\\@=+_") / n,
            count(b"|") / n,
            count(b"0123456789") / size,
            repeats / n,
            letters / n / 10,
            1 / (1 + w.counts()),
        ],
        1,
    )


def document_features(docs: DataFrame) -> DataFrame:
    """``doc_id, host, path, features`` of docs with doc_id, host, path and text."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, data, offsets in slices(batch.column("text")):
                x = surface_features(data, offsets)
                at = pa.array(np.arange(j - i + 1) * len(FEATURES), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(i, j - i) for c in ("doc_id", "host", "path")), pa.ListArray.from_arrays(at, pa.array(x.ravel()))],
                    names=["doc_id", "host", "path", "features"],
                )

    return docs.select("doc_id", "host", "path", "text").mapInArrow(measure, "doc_id long, host string, path string, features array<double>")


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 25) -> np.ndarray:
    """Weights (intercept last) of a ridge logistic regression by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    weights = np.zeros(x.shape[1])
    penalty = ridge * np.eye(len(weights))
    penalty[-1, -1] = 1e-6
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ weights)
        weights += np.clip(step, -5, 5)
    return weights


def train(features: DataFrame, labels: DataFrame) -> np.ndarray:
    """Fit the text model on at most ``TRAINING_DOCUMENTS`` labelled documents, those with the
    least hash of doc_id. Without labels every document is as likely good as not."""
    known = labels.select("doc_id", "quality").filter("quality is not null").dropDuplicates(["doc_id"])
    rows = features.join(known, "doc_id").orderBy(F.xxhash64("doc_id")).select("features", "quality").limit(TRAINING_DOCUMENTS).collect()
    if len({r["quality"] for r in rows}) < 2:
        return np.zeros(len(FEATURES) + 1)
    return fit_logistic(np.array([r["features"] for r in rows]), np.array([float(r["quality"]) for r in rows]))


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def _strength(groups: DataFrame, good: Column, n: Column) -> float:
    """Documents that the prior counts for: few if groups differ more than chance explains."""
    mean = F.sum(good) / F.sum(n)
    m, groups_, spread, chance = groups.agg(
        mean, F.count("*"), F.sum(n * F.pow(good / n, 2)) / F.sum(n) - F.pow(mean, 2), F.count("*") / F.sum(n)
    ).first()
    if m is None or groups_ < 2 or not 0 < m < 1:
        return 100.0
    between = spread - m * (1 - m) * chance
    return float(np.clip(m * (1 - m) / between - 1, 1, 1000)) if between > 0 else 1000.0


def score_quality(docs: DataFrame, labels: DataFrame, host: Column | None = None, path: Column | None = None) -> DataFrame:
    """``doc_id, host, path, text_quality, host_quality, path_quality, quality, keep`` per row.

    ``host`` and ``path`` default to the source and to the source's part in one language; nulls
    form one site. A null or empty text has only its length and site as evidence. Repeated rows
    count as often as they stand there.
    """
    host = F.coalesce(host if host is not None else F.col("source"), F.lit(""))
    path = F.coalesce(path if path is not None else F.concat_ws("/", "source", "lang"), F.lit(""))
    rows = stored(document_features(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", host.alias("host"), path.alias("path"))), "features")
    *weights, bias = map(float, train(rows, labels))
    log_odds = sum((F.col("features")[i] * w for i, w in enumerate(weights)), F.lit(bias))
    rows = rows.select("doc_id", "host", "path", (1 / (1 + F.exp(-F.least(F.greatest(log_odds, F.lit(-12.0)), F.lit(12.0))))).alias("text_quality"))

    paths = stored(rows.groupBy("host", "path").agg(F.sum("text_quality").alias("good"), F.count("*").alias("n")), "sites")
    hosts = paths.groupBy("host").agg(F.sum("good").alias("host_good"), F.sum("n").alias("host_n"))
    overall = F.lit(float(paths.agg(F.coalesce(F.sum("good") / F.sum("n"), F.lit(0.5))).first()[0]))
    host_weight = _strength(hosts, F.col("host_good"), F.col("host_n"))
    path_weight = _strength(paths, F.col("good"), F.col("n"))
    sites = (
        paths.join(hosts, "host")
        .withColumn("host_quality", (F.col("host_good") + overall * host_weight) / (F.col("host_n") + host_weight))
        .withColumn("path_quality", (F.col("good") + F.col("host_quality") * path_weight) / (F.col("n") + path_weight))
        .select("host", "path", "host_quality", "path_quality")
    )
    quality = 1 / (1 + F.exp(-(_logit(F.col("text_quality")) + _logit(F.col("path_quality")) - _logit(overall))))
    return rows.join(sites, ["host", "path"]).select(
        "doc_id", "host", "path", "text_quality", "host_quality", "path_quality", quality.alias("quality"), (quality >= KEEP).alias("keep")
    )


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` (all columns) without rejected documents. Rows without a doc_id stay."""
    rejected = stored(score_quality(docs, labels).filter("not keep").select("doc_id").distinct(), "rejected")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents, learned from the labelled ones."""
    return score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
