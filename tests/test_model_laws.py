"""Laws of the trained model and its interpretation (learned values have no exact oracle)."""

import math
import os
import threading
from datetime import datetime, timezone

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import Imputer, StandardScaler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from leadpulse.operators import interpret as IN
from leadpulse.operators import model as M
from leadpulse.operators.training import candidate_results, next_version, read_registry, train
from leadpulse.plans.context import LeadData
from leadpulse.plans.evaluation import split_rows
from leadpulse.operators.features import lead_features
from leadpulse.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES


@pytest.fixture(scope="module")
def store(tmp_path_factory):
    return str(tmp_path_factory.mktemp("store"))


@pytest.fixture(scope="module")
def trained(spark, data_root, store):
    d = LeadData(spark, os.path.join(data_root, "sf0.01"))
    split = split_rows(d).cache()
    t, row = train(split, store)
    return t, row.first(), split


def test_registry_row_and_quality(trained):
    t, row, split = trained
    assert row.is_active and row.algorithm == "logistic_regression"
    assert row.train_rows > 0 and row.valid_rows > 0 and row.test_rows > 0
    assert 0.0 <= row.brier <= 1.0 and 0.5 < row.roc_auc <= 1.0
    rule = split.filter(F.col("split") == "holdout")
    assert row.pr_auc > rule.agg(F.avg("completed_purchase")).first()[0]


def test_calibrated_bounds_and_base_rate(trained):
    t, _, split = trained
    fit = split.filter(F.col("split").isin("train", "validation"))
    out = M.score(t.model, lead_features(fit, t.reference, ["completed_purchase"]), ["completed_purchase"])
    stats = out.agg(
        F.min("calibrated_probability").alias("lo"),
        F.max("calibrated_probability").alias("hi"),
        F.avg("calibrated_probability").alias("mean"),
        F.avg("completed_purchase").alias("rate"),
    ).first()
    assert 0.0 <= stats.lo and stats.hi <= 1.0
    assert abs(stats.mean - stats.rate) < 0.01


def test_batch_independence(trained):
    t, _, split = trained
    hold = lead_features(split.filter(F.col("split") == "holdout"), t.reference)
    alone = M.score(t.model, hold.limit(7)).collect()
    ids = [r.lead_id for r in alone]
    together = {r.lead_id: r for r in M.score(t.model, hold).filter(F.col("lead_id").isin(ids)).collect()}
    for r in alone:
        assert r.calibrated_probability == pytest.approx(together[r.lead_id].calibrated_probability, abs=1e-12)


def test_linear_terms_reproduce_logit(trained):
    t, _, split = trained
    hold = lead_features(split.filter(F.col("split") == "holdout"), t.reference).limit(20)
    terms = {r.term: r.weight for r in IN.linear_terms(t.model, hold, t.algorithm).collect()}
    levels = [f"{c}__lvl" for c in CATEGORICAL_FEATURES]
    out = PipelineModel(stages=t.model.stages[:8]).transform(hold)
    for r in out.select(*levels, vector_to_array("scaled").alias("x"), vector_to_array("prob").alias("p")).collect():
        z = terms["intercept"] + sum(terms[c] * x for c, x in zip(NUMERIC_FEATURES, r.x, strict=True))
        z += sum(terms.get(f"{c}={r[level]}", 0.0) for c, level in zip(CATEGORICAL_FEATURES, levels, strict=True))
        assert math.log(r.p[1] / (1 - r.p[1])) == pytest.approx(z, rel=1e-6, abs=1e-9)


def test_registry_keeps_the_holdout_report(trained, spark, store):
    t, row, split = trained
    stored = read_registry(spark, store).filter("is_active").first()
    hold = split.filter(F.col("split") == "holdout")
    assert stored.version == t.version and stored.metrics.pr_auc == row.pr_auc
    assert len(stored.feature_importance) == 20 and all(f.std >= 0 for f in stored.feature_importance)
    drops = [f.importance for f in stored.feature_importance]
    assert drops == sorted(drops, reverse=True) and drops[0] > 0
    captured = [g.captured for g in stored.gains]
    assert captured == sorted(captured) and captured[-1] == 1 and len(captured) == 50
    assert sum(b.leads for b in stored.calibration) == hold.count() == stored.test_rows
    terms = {r.term: r.weight for r in IN.linear_terms(t.model, lead_features(hold, t.reference), t.algorithm).collect()}
    assert {e.term: e.weight for e in stored.equation} == terms


def test_fits_of_the_ensemble_run_side_by_side(trained, monkeypatch):
    t, _, split = trained
    rows = lead_features(split.filter("split = 'validation'"), t.reference, ["completed_purchase", "created_at"])
    all_fits, fit = threading.Barrier(M.FOLDS + 1), M.fit_base

    def fit_together(*args):
        all_fits.wait(timeout=60)  # breaks if a fit begins only after another
        return fit(*args)

    monkeypatch.setattr(M, "fit_base", fit_together)
    model = M.fit_calibrated(rows, "logistic_regression")
    assert len(model.stages) == 8 + 9 * M.FOLDS + 1
    assert M.score(model, rows).filter("calibrated_probability between 0 and 1").count() == rows.count()


def test_encoding_from_sums_equals_stages_fitted_on_all_rows(spark):
    rows = spark.range(400).select(
        F.when(F.col("id") < 5, "rare").when(F.col("id") % 3 == 0, "a").otherwise("b").alias("channel"),
        F.when(F.col("id") % 4 != 0, (F.col("id") % 90) * 1.5).alias("x"),
        F.lit(2.0).alias("same"),
    )
    encoder = M.fit_encoding(rows, categorical=["channel"], numeric=["x", "same"])
    sql, indexer, _, imputer, assembler, scaler, _ = encoder.stages
    assert indexer.labelsArray == [["a", "b", "infrequent"]]
    whole = Imputer(inputCols=["x__num", "same__num"], outputCols=["x__imp", "same__imp"], strategy="median").fit(sql.transform(rows))
    assert imputer.surrogateDF.collect() == whole.surrogateDF.collect()
    alone = StandardScaler(inputCol="numeric", outputCol="o").fit(assembler.transform(whole.transform(sql.transform(rows))))
    assert scaler.mean.toArray() == pytest.approx(alone.mean.toArray()) and scaler.std.toArray() == pytest.approx(alone.std.toArray())


def test_grouped_metrics_of_a_known_ranking(spark):
    rows = [("a", 1, 0.9), ("a", 0, 0.5), ("a", 1, 0.5), ("a", 0, 0.1), ("b", 0, 1.5)]
    found = {r.k: r for r in M.grouped_metrics(spark.createDataFrame(rows, "k string, y int, s double"), ["k"]).collect()}
    assert found["a"].rows == 4 and found["a"].pr_auc == pytest.approx((1 + 2 / 3) / 2) and found["a"].roc_auc == 0.875
    assert found["a"].brier == pytest.approx((0.01 + 0.25 + 0.25 + 0.01) / 4)
    assert found["b"].rows == 1 and found["b"].pr_auc is None and found["b"].brier == 1


def test_versions_only_rise():
    at = datetime(2026, 8, 1, 3, tzinfo=timezone.utc)
    assert next_version(None, at) == next_version("20260731T235959Z", at) == "20260801T030000Z"
    assert next_version("20260801T030000Z", at) == "20260801T030001Z"
    assert next_version("20260801T235959Z", at) == "20260802T000000Z"


def test_explanation_identity_and_waterfall(trained, spark):
    t, _, split = trained
    fit = split.filter(F.col("split").isin("train", "validation"))
    avg = IN.reference_row(lead_features(fit, t.reference))
    assert avg.count() == 20
    leads = lead_features(split.filter(F.col("split") == "holdout"), t.reference).limit(15)
    ex = IN.explain(t.model, leads, avg, top_n=5).cache()
    per = ex.groupBy("lead_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("contribution").alias("total"),
        F.first("base_logit").alias("b"),
        F.first("final_logit").alias("f"),
        F.first("residual").alias("r"),
        F.count_if("in_top").alias("top"),
    ).collect()
    for r in per:
        assert r.n == 20 and r.top == 5
        assert r.f == pytest.approx(r.b + r.total + r.r, abs=1e-9)
    final = IN.waterfall(ex).filter(F.col("label") == "final").join(
        ex.select("lead_id", "final_logit").distinct(), "lead_id"
    ).collect()
    for r in final:
        assert r.running_total == pytest.approx(r.final_logit, rel=1e-9, abs=1e-9)


@pytest.mark.parametrize("top_n", [0, 2, 3])
def test_waterfall_lays_out_explanations_in_one_reading(spark, top_n):
    parts = [("price", 2.0), ("channel", -1.5), ("city", 0.25)]
    rest = float(sum(amount for _, amount in parts[top_n:]))
    rows = [("a", f, c, i, i <= top_n, -3.0, rest, 0.125) for i, (f, c) in enumerate(parts, 1)]
    columns = "lead_id string, feature string, contribution double, rank int, in_top boolean, base_logit double, other_contributions double, residual double"
    steps = IN.waterfall(spark.createDataFrame(rows, columns))
    expected, total = [], 0.0
    for i, (label, amount) in enumerate([("base", -3.0), *parts[:top_n], ("other", rest + 0.125), ("final", 0.0)]):
        total += amount
        expected.append(("a", i, label, amount, total))
    assert [tuple(r) for r in steps.orderBy("step").collect()] == expected
    assert steps._jdf.queryExecution().executedPlan().toString().count("Scan ExistingRDD") == 1


def test_exchanged_terms_score_like_the_whole_model(trained):
    t, _, split = trained
    hold = lead_features(split.filter(F.col("split") == "holdout"), t.reference).limit(40).localCheckpoint()
    avg = IN.reference_row(hold).localCheckpoint()
    fast, whole = ({r.lead_id: r for r in f(t.model, hold, avg).collect()} for f in (IN.reset_terms, IN.reset_scores))
    assert len(fast) == len(whole) == 40
    for lead, r in whole.items():
        assert (fast[lead].probability, fast[lead].base) == pytest.approx((r.probability, r.base), abs=1e-9)
        assert {x.feature: x.p for x in fast[lead].resets} == pytest.approx({x.feature: x.p for x in r.resets}, abs=1e-9)


def test_shuffling_in_blocks_keeps_every_lead(trained):
    t, row, split = trained
    hold = lead_features(split.filter(F.col("split") == "holdout"), t.reference, ["completed_purchase"])
    counts = IN.shuffled_terms(IN.folds_of(t.model, hold), hold, repeats=2, seed=1, block=300)
    sizes = counts.groupBy("feature", "rep").agg(F.sum("pos").alias("pos"), F.sum(F.col("pos") + F.col("neg")).alias("n")).collect()
    buyers = hold.agg(F.sum("completed_purchase")).first()[0]
    assert len(sizes) == 41 and {(r.pos, r.n) for r in sizes} == {(buyers, row.test_rows)}


def test_features_are_not_gathered_by_product(trained):
    t, _, split = trained
    leads, reference = split.repartition(6).localCheckpoint(), t.reference.localCheckpoint()
    used = lead_features(leads, reference).groupBy(F.spark_partition_id()).count().count()
    assert leads.select("product_type").distinct().count() < used == 6


def test_unknown_algorithm_raises(trained):
    _, _, split = trained
    with pytest.raises(ValueError):
        candidate_results(split, ("gradient_magic",))


def test_scoring_run_is_whole_and_rerun_scores_nothing(trained, spark, data_root, store):
    from leadpulse.plans.model import score_run

    data_dir = os.path.join(data_root, "sf0.01")
    first = score_run(spark, data_dir, store)
    assert first > 0
    history = spark.read.parquet(os.path.join(store, "score_history"))
    assert history.count() == first
    assert history.select("batch_id").distinct().count() == 1
    assert history.groupBy("lead_id", "batch_id").count().filter("count > 1").count() == 0
    before = LeadData(spark, data_dir)
    ids = history.agg(F.min("score_id"), F.count_distinct("score_id")).first()
    assert ids[0] > before.score_history.agg(F.max("score_id")).first()[0] and ids[1] == first
    capture = spark.read.parquet(os.path.join(store, "monitor_snaps")).first()
    assert capture.newly_scored == first and capture.scored_leads > before.queue().count()
    bounds = history.agg(F.min("probability"), F.max("probability")).first()
    assert 0.0 <= bounds[0] and bounds[1] <= 1.0
    assert score_run(spark, data_dir, store) == 0
    assert spark.read.parquet(os.path.join(store, "score_history")).count() == first
    assert spark.read.parquet(os.path.join(store, "monitor_snaps")).count() == 2
    runs = spark.read.parquet(os.path.join(store, "run_log"))
    assert runs.filter((F.col("job_name") == "predict") & (F.col("status") == "success")).count() == 2
