"""Distributed isotonic regression against the min-max formula, whatever the ranges."""

import numpy as np
import pytest

from leadpulse.functions.isotonic import isotonic_fit, pool


def by_formula(n, ones):
    """Largest, over starts up to a value, of the smallest mean from there to any later end."""
    cn, co = np.cumsum([0, *n]), np.cumsum([0, *ones])
    k = len(n)
    return [max(min((co[b + 1] - co[a]) / (cn[b + 1] - cn[a]) for b in range(i, k)) for a in range(i + 1)) for i in range(k)]


@pytest.mark.parametrize("shape", ["rising", "falling", "late drop", "noise"])
@pytest.mark.parametrize("ranges", [1, 5, 40])
def test_fit_matches_formula(spark, shape, ranges):
    draw = np.random.default_rng(5)
    xs = np.arange(60)
    chance = {"rising": xs / 60, "falling": 1 - xs / 60, "late drop": np.where(xs < 55, xs / 60, 0), "noise": 0 * xs + 0.3}[shape]
    n = draw.integers(1, 30, 60)
    ones = draw.binomial(n, chance)
    rows = [(float(x), int(i < o)) for x, m, o in zip(xs, n, ones, strict=True) for i in range(m)] + [(None, 1), (3.0, None)]
    got = isotonic_fit(spark.createDataFrame(rows, "p double, y int"), "p", "y", ranges).orderBy("p").collect()
    assert [r.n for r in got] == n.tolist()
    assert [r.observed for r in got] == (ones / n).tolist()
    assert [r.fitted for r in got] == pytest.approx(by_formula(n, ones), abs=1e-12)


def test_pool_keeps_rising_means_apart():
    assert pool([(1, 1, 3, 1), (2, 2, 3, 2)]) == [(1, 1, 3, 1), (2, 2, 3, 2)]
    assert pool([(1, 1, 2, 1), (2, 2, 4, 2), (3, 3, 1, 0)]) == [(1, 3, 7, 3)]


def test_no_rows(spark):
    assert isotonic_fit(spark.createDataFrame([], "p double, y int"), "p", "y").count() == 0
