"""Drift operators against a pandas recomputation of bins, PSI, moved share and lift z."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from leadpulse.operators import drift as DR
from leadpulse.operators.curate import curated_leads
from leadpulse.schema import CATEGORICAL, ORDERED
from leadpulse.sources import tables


@pytest.fixture(scope="module")
def curated(spark, data_root):
    cur = curated_leads(tables.lead_rows(spark, os.path.join(data_root, "odd"))).cache()
    yield cur
    cur.unpersist()


@pytest.fixture(scope="module")
def frame(curated):
    pdf = curated.select("created_at", *CATEGORICAL, *ORDERED, "completed_purchase").toPandas()
    cutoff = pdf.created_at.max() - pd.Timedelta(days=28)
    pdf["is_ref"] = pdf.created_at < cutoff
    return pdf


def _text(v):
    f = float(v)
    return str(int(f)) if f.is_integer() else repr(f)


def _brute_bins(pdf):
    ref = pdf[pdf.is_ref]
    out = {}
    for c in CATEGORICAL + ORDERED:
        if c in ORDERED:
            vals = pd.to_numeric(ref[c]).dropna().astype(float).to_numpy()
            edges = np.unique(np.quantile(vals, np.linspace(0, 1, 11))) if len(vals) else np.array([])
            x = pd.to_numeric(pdf[c]).astype(float)
            if len(edges) >= 3:
                inner = edges[1:-1]
                keys = x.map(lambda v: None if pd.isna(v) else "q" + str(int((inner < v).sum())))
            else:
                keys = x.map(lambda v: None if pd.isna(v) else _text(v))
        else:
            keys = pdf[c]
        keys = keys.where(keys.notna(), DR.MISSING)
        g = pd.DataFrame({"k": keys, "ref": pdf.is_ref, "y": pd.to_numeric(pdf.completed_purchase)})
        for k, grp in g.groupby("k"):
            r, cu = grp[grp.ref], grp[~grp.ref]
            out[(c, k)] = (len(r), len(cu), r.y.mean(), cu.y.mean())
    return out


def _eq(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


def test_shift_bins_match_pandas(curated, frame):
    got = {(r.column_name, r.bin_key): r for r in DR.shift_bins(curated).collect()}
    want = _brute_bins(frame)
    assert set(got) == set(want)
    n_ref, n_cur = int(frame.is_ref.sum()), int((~frame.is_ref).sum())
    for key, (a, b, ra, rb) in want.items():
        r = got[key]
        assert (r.n_ref, r.n_cur) == (a, b), key
        assert _eq(r.p_ref, a / n_ref) and _eq(r.p_cur, b / n_cur)
        assert _eq(r.rate_ref, ra) and _eq(r.rate_cur, rb), key


def test_shift_table_and_lift_match_pandas(curated, frame):
    bins = DR.shift_bins(curated).toPandas()
    base = DR.period_base_rates(curated)
    y = pd.to_numeric(frame.completed_purchase)
    base_ref, base_cur = y[frame.is_ref].mean(), y[~frame.is_ref].mean()
    table = {r.column_name: r for r in DR.shift_table(DR.shift_bins(curated), base).collect()}
    lifts = {(r.column_name, r.bin_key): r for r in DR.lift_stability(DR.shift_bins(curated), base).collect()}
    n_solid = 0
    for c, g in bins.groupby("column_name"):
        a, b = np.maximum(g.p_ref, 1e-6), np.maximum(g.p_cur, 1e-6)
        psi = float(((b - a) * np.log(b / a)).sum())
        rr, rc = g.rate_ref.fillna(base_ref), g.rate_cur.fillna(base_ref)
        t = table[c]
        assert t.bins == len(g)
        assert _eq(t.psi, psi)
        assert t.band == ("stable" if psi < 0.1 else "moderate" if psi < 0.25 else "significant")
        assert _eq(t.moved_pct, 50 * float((g.p_cur - g.p_ref).abs().sum()))
        assert math.isclose(t.mix_pp, 100 * float(((g.p_cur - g.p_ref) * rr).sum()), abs_tol=1e-9)
        assert math.isclose(t.rate_pp, 100 * float((g.p_cur * (rc - rr)).sum()), abs_tol=1e-9)
        solid = g[(g.n_ref >= 200) & (g.n_cur >= 200)]
        for _, s in solid.iterrows():
            n_solid += 1
            lr, lc = s.rate_ref / base_ref, s.rate_cur / base_cur
            se = math.hypot(
                math.sqrt(s.rate_cur * (1 - s.rate_cur) / s.n_cur) / base_cur,
                math.sqrt(s.rate_ref * (1 - s.rate_ref) / s.n_ref) / base_ref,
            )
            z = lifts[(c, s.bin_key)].z
            assert _eq(z, None if se == 0 else (lc - lr) / se)
    assert n_solid == len(lifts)


def test_noise_floor_repeatable_and_near_unlimited(spark):
    counts = spark.createDataFrame(
        [("a", "x", 400, 380), ("a", "y", 350, 390), ("a", "z", 250, 230), ("b", "x", 10, 900), ("b", "y", 990, 100)],
        "column_name string, bin_key string, n_ref bigint, n_cur bigint",
    )
    one = sorted(DR.null_floor(counts, ["column_name"], 400, 3).collect())
    two = sorted(DR.null_floor(counts.repartition(3), ["column_name"], 400, 3).collect())
    assert one == two
    rng = np.random.default_rng(0)
    pooled = np.array([780, 740, 480]) / 2000
    big = 50 * np.abs(rng.multinomial(1000, pooled, 20000) / 1000 - rng.multinomial(1000, pooled, 20000) / 1000).sum(1)
    row = [r for r in one if r.column_name == "a"][0]
    assert abs(row.null_moved_p95 / np.percentile(big, 95) - 1) < 0.2
