"""Label maturity and the three-way temporal split.

Both boundaries are scalars (latest ingest time, newest training lead), used as literals so
Catalyst can push the resulting range predicates into scans. Training leads are curated once for
theirs: what comes back to the driver is the first and last lead of each day.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadpulse.config import from_micros, instant_lit

#: Microseconds of a day.
DAY = 86_400_000_000


def training_data(lead_rows: DataFrame, curated: DataFrame, maturity_days: int = 7) -> DataFrame:
    """Curated leads with a known outcome created before (latest ingest - maturity)."""
    latest = lead_rows.agg(F.max(F.unix_micros("ingested_at"))).first()[0]
    if latest is None:
        return curated.limit(0)
    cutoff = from_micros(latest) - timedelta(days=maturity_days)
    return curated.filter(
        F.col("completed_purchase").isNotNull() & (F.col("created_at") < instant_lit(cutoff))
    )


def temporal_split(train_rows: DataFrame, holdout_days: int = 28, validation_days: int = 28) -> DataFrame:
    """Adds ``split``: holdout (newest window), validation (the window before), train.

    Raises when the validation or holdout window is empty.
    """
    at = F.unix_micros("created_at")
    days = train_rows.groupBy(F.floor(at / DAY).alias("day")).agg(F.min(at).alias("first"), F.max(at).alias("last"))
    days = [d for d in days.collect() if d["last"] is not None]
    if not days:
        raise ValueError("no training rows")
    newest = max(d["last"] for d in days)
    hold_start = newest - holdout_days * DAY
    valid_start = hold_start - validation_days * DAY
    # A day holds one of the two boundaries at most, so its first and last lead tell.
    if not any(valid_start <= d["last"] and d["first"] < hold_start for d in days) or valid_start >= hold_start or newest < hold_start:
        raise ValueError(f"empty validation or holdout window before {from_micros(newest)}")
    split = (
        F.when(F.col("created_at") >= instant_lit(from_micros(hold_start)), F.lit("holdout"))
        .when(F.col("created_at") >= instant_lit(from_micros(valid_start)), F.lit("validation"))
        .otherwise(F.lit("train"))
    )
    return train_rows.withColumn("split", split)


def split_summary(split: DataFrame) -> DataFrame:
    order = F.when(F.col("split") == "train", 0).when(F.col("split") == "validation", 1).otherwise(2)
    return (
        split.groupBy("split")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("created_at").alias("period_start"),
            F.max("created_at").alias("period_end"),
            F.avg(F.col("completed_purchase").cast("double")).alias("base_rate"),
        )
        .orderBy(order)
    )


def class_weights(split: DataFrame) -> DataFrame:
    train = split.filter(F.col("split") == "train")
    counts = train.groupBy("completed_purchase").agg(F.count(F.lit(1)).alias("rows"))
    total = train.agg(F.count(F.lit(1)).alias("_total"))
    return (
        counts.crossJoin(total)
        .select(
            "completed_purchase",
            "rows",
            (F.col("_total") / (F.lit(2.0) * F.col("rows"))).alias("weight"),
        )
        .orderBy("completed_purchase")
    )


def regime_ratio(split: DataFrame) -> DataFrame:
    y = F.col("completed_purchase").cast("double")
    out = split.agg(
        F.avg(F.when(F.col("split") != "holdout", y)).alias("before_rate"),
        F.avg(F.when(F.col("split") == "holdout", y)).alias("holdout_rate"),
    )
    return out.withColumn(
        "relative_change",
        F.when(F.col("before_rate") != 0, F.col("holdout_rate") / F.col("before_rate") - 1),
    )
