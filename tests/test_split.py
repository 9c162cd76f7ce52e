"""Boundaries of the three training windows."""

import pytest
from pyspark.sql import functions as F

from leadpulse.operators.split import temporal_split


def leads(spark, *days):
    """One lead at noon of each day before 1 July."""
    return spark.createDataFrame([(d,) for d in days], "ago int").withColumn("created_at", F.expr("timestamp'2026-07-01 12:00:00' - make_dt_interval(ago)"))


def test_windows_begin_whole_days_before_the_newest_lead(spark):
    found = {r.ago: r.split for r in temporal_split(leads(spark, 0, 28, 29, 56, 57)).collect()}
    assert found == {0: "holdout", 28: "holdout", 29: "validation", 56: "validation", 57: "train"}


@pytest.mark.parametrize("days", [(), (0, 28), (0, 57)])
def test_windows_without_leads_raise(spark, days):
    with pytest.raises(ValueError):
        temporal_split(leads(spark, *days))


def test_leads_are_read_once_for_both_boundaries(spark):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    temporal_split(leads(spark, 0, 29, 57).mapInArrow(count, "ago int, created_at timestamp"))
    assert read.value == 3
