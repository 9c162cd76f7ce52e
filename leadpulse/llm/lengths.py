"""Token totals for every context limit from one exact histogram of document lengths."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadpulse.functions.ranking import global_prefix_sums
from leadpulse.llm.scratch import stored
from leadpulse.llm.textarrays import slices
from leadpulse.llm.tokens import encoder, vocabulary_path
from leadpulse.sources.tables import read_table


def length_histogram(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``length, documents``: how many texts have exactly so many tokens. Null texts have none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file).encode
        for batch in batches:
            for _, _, data, offsets in slices(batch.column("text")):
                length, n = np.unique(np.diff(encode(data, offsets, count_only=True)[1]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(length.astype(np.int64)), pa.array(n.astype(np.int64))], names=["length", "n"])

    return docs.select("text").mapInArrow(count, "length long, n long").groupBy("length").agg(F.sum("n").alias("documents"))


def limit_table(histogram: DataFrame) -> DataFrame:
    """What each context limit keeps, one row for every length that occurs.

    ``context_limit``; ``documents`` of just that length; ``longer`` documents, which the
    limit cuts; ``share_whole``, the share that it leaves whole, so that the least limit with
    share_whole >= q is the q quantile of lengths; ``tokens_total`` of all documents;
    ``tokens_kept`` when each document is cut at the limit; ``tokens_lost``. Between two rows
    ``tokens_kept`` grows by ``longer`` a token. An empty histogram gives no rows.
    """
    sums = global_prefix_sums(
        histogram.withColumn("tokens", F.col("length") * F.col("documents")), [F.col("length")], ["documents", "tokens"]
    )
    totals = histogram.agg(F.sum("documents").alias("_n"), F.sum(F.col("length") * F.col("documents")).alias("tokens_total"))
    longer = F.col("_n") - F.col("cum_documents")
    kept = F.col("cum_tokens") + longer * F.col("length")
    return sums.crossJoin(F.broadcast(totals)).select(
        F.col("length").alias("context_limit"),
        "documents",
        longer.alias("longer"),
        (F.col("cum_documents") / F.col("_n")).alias("share_whole"),
        "tokens_total",
        kept.alias("tokens_kept"),
        (F.col("tokens_total") - kept).alias("tokens_lost"),
    )


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Context-limit table of all documents."""
    return limit_table(stored(length_histogram(read_table(spark, data_dir, "documents"), vocabulary_path()), "lengths"))
