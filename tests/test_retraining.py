"""Replayed trainings: inputs on trial, redraws of scored leads, and models that age."""

import os
import threading

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadpulse.functions.redraws import redraw_counts, redrawn_precision
from leadpulse.operators import feature_trials as FT
from leadpulse.operators import model as M
from leadpulse.plans.context import LeadData
from leadpulse.plans.evaluation import split_rows
from leadpulse.schema import FEATURES


def plain_precision(scores, buyers, counts):
    """Average precision of rows that count several times each."""
    total = 0.0
    for s in np.unique(scores):
        above = scores >= s
        total += (counts * buyers)[scores == s].sum() * (counts * buyers)[above].sum() / max(counts[above].sum(), 1)
    return total / (counts * buyers).sum()


def test_redrawn_precision_equals_counting_rows_several_times(spark):
    rows = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, "a").otherwise("b").alias("name"),
        F.concat(F.lit("lead"), F.col("id")).alias("lead_id"),
        (F.pmod(F.hash("id"), F.lit(7)) == 0).cast("int").alias("y"),
        # A third of the scores are equal, so their run crosses Arrow batches.
        F.when(F.col("id") % 5 < 2, 0.5).otherwise(F.pmod(F.hash("id", F.lit(1)), F.lit(50)) / 50).alias("s"),
    )
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "64")
    try:
        found = redrawn_precision(rows, 5)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    local = rows.withColumn("id", F.xxhash64("lead_id")).toPandas()
    for name, part in local.groupby("name"):
        counts = redraw_counts(part["id"].to_numpy(), 5)
        expected = [plain_precision(part["s"].to_numpy(), part["y"].to_numpy(), counts[:, r]) for r in range(5)]
        assert found[name] == pytest.approx(expected)


def test_redraws_take_each_row_about_once():
    counts = redraw_counts(np.arange(-20_000, 20_000), 6)
    shares = [(counts == k).mean() for k in range(4)]
    assert shares == pytest.approx([0.3679, 0.3679, 0.1839, 0.0613], abs=0.005)
    assert np.abs(np.corrcoef(counts.T) - np.eye(6)).max() < 0.03


def test_a_trial_equals_its_own_fit(spark, data_root):
    split = split_rows(LeadData(spark, os.path.join(data_root, "sf0.01")))
    every = FT.trial_inputs()
    assert [len(c) for c in every.values()] == [20] + [19] * 20 + [21] * 4
    chosen = {name: every[name] for name in ("baseline", "without has_previous_purchase", "with city")}
    found = {r["trial"]: r for r in FT.feature_trials(split, chosen).collect()}
    base, without = found["baseline"], found["without has_previous_purchase"]
    assert (base["gain"], base["noise"], base["inputs"]) == (0, 0, len(FEATURES))
    assert without["gain"] < -2 * without["noise"] < 0  # returning customers buy more
    assert found["with city"]["noise"] > 0

    reference = FT.feature_reference(split.filter("split = 'train'"))
    rows = FT.lead_features(split, reference, ["split", "completed_purchase"])
    fitted = M.fit_base(M.with_balanced_weights(rows.filter("split = 'train'")), "logistic_regression")
    alone = fitted.transform(rows.filter("split = 'validation'")).select(
        F.lit(1).alias("k"), F.col("completed_purchase").alias("y"), M.probability_of().alias("s")
    )
    assert M.grouped_metrics(alone, ["k"]).first()["pr_auc"] == pytest.approx(base["pr_auc"], abs=1e-4)
