"""How long new leads wait for their first score, watched over two streams.

Lead rows and scores are read as one stream. Each batch adds to the store what it tells of a lead:
its earliest row and the distinct times at which it was scored. Such facts hold in any order and may
be repeated, so a batch that runs again after a stop neither loses nor counts anything twice, and a
lead that fills much of a batch is reduced before the shuffle.

    facts/   lead_id, created_at (earliest in the batch) or predicted_at
    missed/  leads that the scoring job missed, each written once
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadpulse.functions.exprs import minutes_between
from leadpulse.schema import LEAD_ROWS_SCHEMA, SCORE_HISTORY_SCHEMA
from leadpulse.session import stream_parquet
from leadpulse.sources.tables import stored_table

#: A first score within this many minutes is on time; one later than a day counts as missed.
PROMPT_MINUTES = 5
LIMIT_MINUTES = 1440

FACTS = "lead_id string, created_at timestamp, predicted_at timestamp"
MISSED = "lead_id string, arrived_at timestamp, first_score_at timestamp"


def wait_stream(spark: SparkSession, leads_path: str, history_path: str, store: str, checkpoint: str, max_files_per_trigger: int = 1000):
    """Start reading both tables (available-now trigger) into ``store``."""

    def source(path: str, schema: T.StructType) -> DataFrame:
        return stream_parquet(spark, spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger), path)

    leads = source(leads_path, LEAD_ROWS_SCHEMA).select("lead_id", "created_at")
    scores = source(history_path, SCORE_HISTORY_SCHEMA).select("lead_id", "predicted_at")

    def add(batch: DataFrame, _: int) -> None:
        facts = batch.groupBy("lead_id", "predicted_at").agg(F.min("created_at").alias("created_at"))
        facts.write.mode("append").parquet(os.path.join(store, "facts"))

    both = leads.unionByName(scores, allowMissingColumns=True)
    return both.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def lead_waits(spark: SparkSession, store: str) -> DataFrame:
    """Every lead that arrived since scoring began: ``arrived_at``, ``first_score_at``, ``wait``
    in minutes and its ``state`` (scored, pending or missed)."""
    facts = stored_table(spark, store, "facts", T.StructType.fromDDL(FACTS))
    at = F.unix_micros("predicted_at")
    began, latest = facts.agg(F.min(at), F.max(at)).first()
    arrivals = facts.filter("created_at is not null").groupBy("lead_id").agg(F.min("created_at").alias("arrived_at"))
    arrivals = arrivals.filter(F.col("arrived_at") >= F.timestamp_micros(F.lit(began)))
    scores = facts.filter("predicted_at is not null").select(F.col("lead_id").alias("scored"), "predicted_at")
    later = (F.col("lead_id") == F.col("scored")) & (F.col("predicted_at") >= F.col("arrived_at"))
    waits = arrivals.join(scores, later, "left").groupBy("lead_id", "arrived_at").agg(F.min("predicted_at").alias("first_score_at"))
    waits = waits.withColumn("wait", minutes_between(F.col("arrived_at"), F.col("first_score_at")))
    age = minutes_between(F.col("arrived_at"), F.timestamp_micros(F.lit(latest)))
    pending = F.col("wait").isNull() & (age < LIMIT_MINUTES)
    return waits.withColumn("state", F.when(F.col("wait") <= LIMIT_MINUTES, "scored").when(pending, "pending").otherwise("missed"))


def report_missed(spark: SparkSession, store: str) -> None:
    """Write leads that are missed by now and not yet reported. One call at a time for a store; a
    call that was stopped is made good by the next. A reported lead stays in the table, even if an
    earlier score of it turns up later."""
    known = stored_table(spark, store, "missed", T.StructType.fromDDL(MISSED))
    missed = lead_waits(spark, store).filter("state = 'missed'").select("lead_id", "arrived_at", "first_score_at")
    missed.join(known.select("lead_id"), "lead_id", "left_anti").write.mode("append").parquet(os.path.join(store, "missed"))


def hourly_waits(waits: DataFrame) -> DataFrame:
    """One row per hour of arrival."""
    scored = F.when(F.col("state") == "scored", F.col("wait"))
    return waits.groupBy(F.date_trunc("hour", "arrived_at").alias("arrival_hour")).agg(
        F.count("*").alias("leads"),
        F.count_if(scored <= PROMPT_MINUTES).alias("on_time"),
        *[F.count_if(F.col("state") == state).alias(state) for state in ("scored", "pending", "missed")],
        F.avg(scored).alias("mean_wait_minutes"),
        F.max(scored).alias("max_wait_minutes"),
    )
