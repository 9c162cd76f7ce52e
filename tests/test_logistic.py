"""Logistic regressions on parts of the same inputs."""

import numpy as np
from pyspark.sql import functions as F

from leadpulse.functions.logistic import Layout, fit_parts, packed


def test_fits_on_parts_share_their_passes_and_end_where_no_slope_is_left(spark):
    random, n = np.random.default_rng(1), 3000
    codes, numbers = random.integers(0, 3, (n, 1)), random.normal(size=(n, 2))
    y = random.random(n) < 1 / (1 + np.exp(-(codes[:, 0] - 1.5 * numbers[:, 0] - 1)))
    weight = np.where(y, 1.5, 0.75)
    rows = [([int(c[0])], v.tolist(), float(b), float(w)) for c, v, b, w in zip(codes, numbers, y, weight, strict=True)]
    leads = spark.createDataFrame(rows, "codes array<int>, numbers array<double>, label double, weight double").repartition(3)
    # The fourth level never occurs, so it gets no weight.
    layout = Layout([4], 2)
    parts = [np.ones(6, bool), np.array([True] * 4 + [False, True])]
    jobs = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("shared passes", "")
    found = fit_parts(packed(leads, *map(F.col, leads.columns)).localCheckpoint(), layout, parts)
    passes = len(jobs.getJobIdsForGroup("shared passes"))
    spark.sparkContext.setJobGroup("", "")

    x = layout.vectors(codes, numbers)
    for used, weights in zip(parts, found.T, strict=True):
        slope = x.T @ (weight * (1 / (1 + np.exp(-x @ weights)) - y)) + np.r_[weights[:-1], 0]
        assert np.abs(slope[np.r_[used, True]]).max() < 1e-4
        assert not weights[:-1][~used].any() and abs(weights[3]) < 1e-9
    assert passes < 60  # a fit alone takes about 50 passes with first-order steps
