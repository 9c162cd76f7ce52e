"""Streaming score monitor: tumbling five-minute windows of prediction time.

Two chained aggregates with a ten-minute lateness allowance: the first keeps one row for each
window and lead, the second adds these up, so a window's distinct leads are never held in one
set. In append mode a window appears once, when the watermark has passed it, and the file sink's
own log keeps a restart from writing it twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadpulse.schema import SCORE_HISTORY_SCHEMA
from leadpulse.session import path_exists, stream_parquet

MONITOR_COLUMNS = ["window_start", "window_end", "scores", "leads", "mean_probability", "max_probability", "versions"]
WIDTH = "5 minutes"


def score_windows(scores: DataFrame) -> DataFrame:
    """One row per window, of a stream or a table of scores.

    A lead's versions in one window are few, and so are their combinations.
    """
    leads = scores.groupBy(F.window("predicted_at", WIDTH), "lead_id").agg(
        F.count("*").alias("n"),
        F.sum("probability").alias("total"),
        F.max("probability").alias("top"),
        F.sort_array(F.collect_set("model_version")).alias("seen"),
    )
    windows = leads.groupBy(F.window(F.window_time("window"), WIDTH)).agg(
        F.sum("n").alias("scores"),
        F.count("*").alias("leads"),
        (F.sum("total") / F.sum("n")).alias("mean_probability"),
        F.max("top").alias("max_probability"),
        F.size(F.array_distinct(F.flatten(F.collect_set("seen")))).cast("long").alias("versions"),
    )
    return windows.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), *MONITOR_COLUMNS[2:])


def score_monitor_stream(
    spark: SparkSession, history_path: str, sink: str, checkpoint: str, lateness: str = "10 minutes", max_files_per_trigger: int = 1000
):
    """Start the monitor (available-now trigger), which appends closed windows to ``sink``."""
    reader = spark.readStream.schema(SCORE_HISTORY_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
    scores = stream_parquet(spark, reader, history_path).withWatermark("predicted_at", lateness)
    return (
        score_windows(scores)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def monitor_windows(spark: SparkSession, sink: str, score_history: DataFrame) -> DataFrame:
    """Closed windows, and those still open as they stand in ``score_history``.

    Windows close in order, so only scores after the last closed one are read for the rest.
    """
    if not path_exists(spark, sink):
        return score_windows(score_history)
    closed = spark.read.schema(score_windows(score_history).schema).parquet(sink)
    end = closed.agg(F.max(F.unix_micros("window_end"))).first()[0] or 0
    recent = score_history.filter(F.col("predicted_at") >= F.timestamp_micros(F.lit(end)))
    return closed.unionByName(score_windows(recent))
