"""Distributed row numbers and prefix sums equal the plain single-partition window."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from leadpulse.functions.quantiles import exact_quantiles
from leadpulse.functions.ranking import global_prefix_sums, global_row_number, grouped_prefix_sums, tie_span


@pytest.fixture(scope="module")
def frame(spark):
    # Made-up rows: many ties, null values and a hot value holding a third of the rows.
    rows = []
    for i in range(3000):
        v = None if i % 97 == 0 else (7.0 if i % 3 == 0 else float(i % 41))
        rows.append((f"k{i:05d}", v, i % 5, i % 2))
    return spark.createDataFrame(rows, "id string, v double, g int, y int")


def test_row_number_matches_window(frame):
    order = [F.col("v").desc_nulls_first(), F.col("id").asc()]
    got = global_row_number(frame, order, "rn", num_partitions=7)
    want = frame.withColumn("rn", F.row_number().over(Window.orderBy(*order)).cast("long"))
    assert got.select("id", "rn").exceptAll(want.select("id", "rn")).count() == 0
    assert got.count() == frame.count()


def test_prefix_sums_match_window(frame):
    groups = frame.groupBy("v").agg(F.sum("y").alias("pos"), F.count(F.lit(1)).alias("n"))
    order = [F.col("v").desc_nulls_last()]
    got = global_prefix_sums(groups, order, ["pos", "n"], num_partitions=5)
    w = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    want = groups.withColumn("cum_pos", F.sum("pos").over(w)).withColumn("cum_n", F.sum("n").over(w))
    cols = ["v", "cum_pos", "cum_n"]
    assert got.select(*cols).exceptAll(want.select(*cols)).count() == 0


def test_grouped_prefix_sums_match_window(frame):
    counts = frame.filter(F.col("v").isNotNull()).groupBy("g", "v").agg(F.count(F.lit(1)).alias("c"))
    got = grouped_prefix_sums(counts, ["g"], "v", ["c"], num_partitions=4)
    w = Window.partitionBy("g").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    want = counts.withColumn("cum_c", F.sum("c").over(w))
    cols = ["g", "v", "cum_c"]
    assert got.select(*cols).exceptAll(want.select(*cols)).count() == 0


def test_tied_rows_spread_over_tasks(spark):
    # Nine of ten rows share a value; joins shuffle, as they do for large tables.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    df = spark.range(20_000).select("id", F.when(F.col("id") % 10 > 0, F.lit(0.0)).when(F.col("id") % 20 > 0, F.col("id") * 1.0).alias("v"))
    ranked = global_row_number(df, [F.col("v").asc_nulls_first(), F.col("id").asc()], "rn")
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        got = tie_span(ranked, ["v"], "rn", block=200).withColumn("task", F.spark_partition_id()).toPandas()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(got) == 20_000
    assert got["task"].value_counts().max() < 2 * 20_000 / 4
    spans = got.groupby("v", dropna=False)["rn"].transform
    assert (got["_tie_first"] == spans("min")).all() and (got["_tie_last"] == spans("max")).all()


def test_quantiles_match_numpy(spark):
    chance = np.random.default_rng(5)
    groups = {"hot": np.where(chance.random(500) < 0.9, 0.0, chance.normal(size=500)), None: chance.normal(size=7), "one": np.array([3.0])}
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [("hot", None), ("empty", None)]
    probs = [0.0, 0.05, 0.5, 0.5, 0.93, 1.0]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {(r.g, r.q_index): r.value for r in exact_quantiles(df, "v", probs, ["g"], num_partitions=3).collect()}
    want = {(g, i): np.quantile(values, q) for g, values in groups.items() for i, q in enumerate(probs)}
    assert got == pytest.approx(want)
    total = [r.value for r in exact_quantiles(df, "v", probs).orderBy("q_index").collect()]
    assert total == pytest.approx(np.quantile(np.concatenate(list(groups.values())), probs))
    assert exact_quantiles(df.limit(0), "v", probs).count() == 0
