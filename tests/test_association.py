"""Association and profiling operators against a brute-force pandas computation.

The input is the curated leads of the small folder with nulls, repeated rows and repeated
keys; pandas recomputes every statistic from its definition on the same rows.
"""

import math
import os
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from leadpulse.operators import association as AS
from leadpulse.operators import profile as PR
from leadpulse.operators.curate import curated_leads
from leadpulse.schema import CATEGORICAL, ORDERED
from leadpulse.sources import tables


@pytest.fixture(scope="module")
def curated(spark, data_root):
    cur = curated_leads(tables.lead_rows(spark, os.path.join(data_root, "odd"))).cache()
    yield cur
    cur.unpersist()


@pytest.fixture(scope="module")
def pdf(curated):
    out = curated.select(*CATEGORICAL, *ORDERED, "completed_purchase").toPandas()
    for c in ORDERED + ["completed_purchase"]:
        out[c] = pd.to_numeric(out[c]).astype("float64")
    return out


def _close(a, b, tol=1e-9):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return b is not None and math.isclose(a, b, rel_tol=1e-7, abs_tol=tol)


def test_spearman_pairs(curated, pdf):
    got = {(r.col_a, r.col_b): r for r in AS.spearman_pairs(curated).collect()}
    assert len(got) == 66
    for a, b in combinations(ORDERED, 2):
        sub = pdf[[a, b]].dropna()
        ra, rb = sub[a].rank(method="average"), sub[b].rank(method="average")
        rho = None if len(sub) < 2 or ra.std() == 0 or rb.std() == 0 else float(np.corrcoef(ra, rb)[0, 1])
        assert got[(a, b)].n == len(sub)
        assert _close(got[(a, b)].rho, rho), (a, b, got[(a, b)].rho, rho)


def _chi2(table: np.ndarray) -> float:
    n = table.sum()
    expected = np.outer(table.sum(1), table.sum(0)) / n
    diff = np.abs(table - expected)
    if table.shape == (2, 2):
        diff = diff - np.minimum(0.5, diff)
    return float((diff**2 / expected).sum())


def test_cramers_v(curated, pdf):
    got = {(r.col_a, r.col_b): r for r in AS.cramers_v(curated).collect()}
    assert len(got) == 21
    for a, b in combinations(CATEGORICAL, 2):
        t = pd.crosstab(pdf[a].fillna("?"), pdf[b].fillna("?")).to_numpy().astype(float)
        k = min(t.shape[0] - 1, t.shape[1] - 1)
        v = 0.0 if k == 0 else math.sqrt(_chi2(t) / (t.sum() * k))
        assert (got[(a, b)].levels_a, got[(a, b)].levels_b) == t.shape
        assert _close(got[(a, b)].v, v), (a, b)


def test_correlation_ratio(curated, pdf):
    got = {(r.numeric_col, r.category_col): r.eta for r in AS.correlation_ratio(curated).collect()}
    assert len(got) == 84
    for x in ORDERED:
        for c in CATEGORICAL:
            sub = pdf[[x, c]].dropna(subset=[x]).fillna({c: "?"})
            mean = sub[x].mean()
            total = ((sub[x] - mean) ** 2).sum()
            g = sub.groupby(c)[x].agg(["count", "mean"])
            between = (g["count"] * (g["mean"] - mean) ** 2).sum()
            eta = 0.0 if total == 0 else math.sqrt(between / total)
            assert _close(got[(x, c)], eta, 1e-7), (x, c)


def test_ks_by_outcome(curated, pdf):
    got = {r.column_name: r for r in AS.ks_by_outcome(curated).collect()}
    known = pdf[pdf.completed_purchase.notna()]
    for x in ORDERED:
        a = np.sort(known.loc[known.completed_purchase == 1, x].dropna().to_numpy())
        b = np.sort(known.loc[known.completed_purchase == 0, x].dropna().to_numpy())
        grid = np.union1d(a, b)
        ks = float(np.max(np.abs(np.searchsorted(a, grid, "right") / len(a) - np.searchsorted(b, grid, "right") / len(b))))
        assert (got[x].n_buyers, got[x].n_nonbuyers) == (len(a), len(b))
        assert _close(got[x].ks, ks), x


def test_association_matrix_measures(curated):
    rows = AS.association_matrix(curated).collect()
    assert len(rows) == 171
    assert len({(r.col_a, r.col_b) for r in rows}) == 171
    kinds = {r.measure for r in rows}
    assert kinds == {"spearman", "cramers_v", "eta"}
    for r in rows:
        assert r.signed == (r.measure == "spearman")
        if r.value is not None:
            assert -1.0 - 1e-9 <= r.value <= 1.0 + 1e-9


def test_age_corr(curated, pdf):
    got = {r.column_name: r.corr for r in PR.age_corr(curated).collect()}
    sub = pdf[pdf.minutes_since_abandonment.notna()]
    for x in [c for c in ORDERED if c != "minutes_since_abandonment"]:
        filled = sub[x].fillna(sub[x].mean())
        want = None if filled.std() == 0 else float(np.corrcoef(filled, sub.minutes_since_abandonment)[0, 1])
        assert _close(got[x], want), x


def test_rate_table_by_value(curated, pdf):
    rows = PR.rate_table(curated, "sessions_last_7d", None, 10).collect()
    base = pdf.completed_purchase.mean()
    known = pdf[pdf.completed_purchase.notna() & pdf.sessions_last_7d.notna()]
    g = known.groupby("sessions_last_7d").completed_purchase.agg(["count", "mean"])
    g = g[g["count"] >= 10]
    assert len(rows) == len(g)
    for r, (value, want) in zip(rows, g.iterrows()):
        assert float(r.label) == value
        assert r.n == want["count"]
        assert _close(r.rate, want["mean"]) and _close(r.lift, want["mean"] / base)
