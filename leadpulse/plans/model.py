"""Model jobs: candidate selection, calibrated training, scoring runs and the decay evidence.

Trained models live in a model store folder. Jobs take it as an argument; when none is
given the store is a folder under the session's checkpoint directory (shared storage on a
cluster), keyed by the data folder, so one trained model serves every job of a session.
"""

from __future__ import annotations

import hashlib
import logging
import os
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadpulse.config import instant_lit
from leadpulse.functions.ranking import global_row_number
from leadpulse.operators import aging, decay, metrics, training
from leadpulse.operators.association import spearman
from leadpulse.operators import feature_trials as trials
from leadpulse.operators import model as M
from leadpulse.operators import queue_reports, segments, worklist
from leadpulse.operators.features import lead_features, segment_features
from leadpulse.plans.context import LeadData
from leadpulse.plans.evaluation import split_rows, training_rows
from leadpulse.plans.features import active_model_version, worklist_rows
from leadpulse.session import checkpoint_dir, reliable_checkpoint, spread
from leadpulse.sources.tables import stored_table

LOG = logging.getLogger(__name__)

#: Loaded models by application and store.
_TRAINED: dict[tuple[str, str], training.TrainedModel] = {}

SCORE_COLUMNS = [
    "lead_id",
    "model_version",
    "probability",
    "score",
    "scored_at_age_minutes",
    "lead_created_at",
    "predicted_at",
    "batch_id",
]


def default_store(spark: SparkSession, data_dir: str) -> str:
    folder = data_dir if "://" in data_dir else os.path.abspath(data_dir)
    key = hashlib.sha1(folder.encode("utf-8")).hexdigest()[:16]
    return os.path.join(checkpoint_dir(spark), "leadpulse-store", key)


def trained_model(spark: SparkSession, data_dir: str, store: str | None = None) -> training.TrainedModel:
    """The active model of the store, training one from the folder's leads if there is none."""
    store = store or default_store(spark, data_dir)
    key = (spark.sparkContext.applicationId, store)
    active = training.read_registry(spark, store).filter("is_active").select("version", "algorithm").first()
    if active is None:
        _TRAINED[key], _ = training.train(split_rows(LeadData(spark, data_dir)), store)
    elif key not in _TRAINED or _TRAINED[key].version != active["version"]:
        _TRAINED[key] = training.load_model(spark, store, active["version"], active["algorithm"])
    return _TRAINED[key]


def candidate_selection(spark: SparkSession, data_dir: str, candidates=("logistic_regression",), seed: int = 42) -> DataFrame:
    """Candidates on validation plus rule and random baselines on validation and holdout."""
    return training.candidate_results(spread(split_rows(LeadData(spark, data_dir))), candidates, seed)


def feature_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the linear model gains or loses on validation without each input, and with others."""
    return trials.feature_trials(spread(split_rows(LeadData(spark, data_dir))))


def model_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each month's model would have ranked the leads of that and every later month."""
    return aging.model_aging(training_rows(LeadData(spark, data_dir)))


def train_model(spark: SparkSession, data_dir: str, store: str | None = None, candidates=("logistic_regression",)) -> DataFrame:
    """Train, calibrate, evaluate and register a new active version, then segment all leads under
    it; returns its registry row. If segmentation fails, the run log has the error and the new
    model stays."""
    store = store or default_store(spark, data_dir)
    trained, row = training.train(split_rows(LeadData(spark, data_dir)), store, candidates)
    _TRAINED[spark.sparkContext.applicationId, store] = trained
    try:
        segment_version(spark, data_dir, store, trained.version)
    except Exception:
        LOG.exception("segments of model %s", trained.version)
    return row


def segment_version(spark: SparkSession, data_dir: str, store: str, version: str, writes: int = 1) -> None:
    """Segment all curated leads and store the result under ``version``."""

    def work():
        # Both are read several times: by the fits and descriptions, and by each write.
        feats = reliable_checkpoint(segment_features(LeadData(spark, data_dir).curated))
        assignment, k = segments.segment_leads(feats)
        assignment = reliable_checkpoint(assignment)
        details = reliable_checkpoint(segments.segment_details(feats.join(assignment.select("lead_id", "segment"), "lead_id").cache()))
        for _ in range(writes):
            segments.write_segments(assignment, details, store, version)
        return None, assignment.count(), {"segments": k, "model_version": version}

    training.record_run(spark, store, "segments", work)


def write_segments(spark: SparkSession, data_dir: str, version: str | None = None) -> DataFrame:
    """Segment all leads under a model version (default: the active one) and write the result
    twice, which leaves one set; returns what is stored for the version."""
    store = os.path.join(checkpoint_dir(spark), "leadpulse-stores", uuid.uuid4().hex)
    version = version or active_model_version(LeadData(spark, data_dir))
    segment_version(spark, data_dir, store, version, writes=2)
    leads = segments.stored_assignment(spark, store).groupBy("model_version", "segment").agg(F.count("*").alias("stored_leads"))
    return (
        segments.stored_segments(spark, store)
        .filter(F.col("model_version") == version)
        .join(leads, ["model_version", "segment"], "left")
        .select("model_version", "segment", "label", "size", F.coalesce("stored_leads", F.lit(0)).alias("stored_leads"), "centroid", "traits")
        .orderBy("segment")
    )


def model_rollout(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Monthly rollover into ``store`` (by default a new one): a new active model, all leads
    segmented under it and the live horizon scored with it. One row per known version."""
    store = store or os.path.join(checkpoint_dir(spark), "leadpulse-stores", uuid.uuid4().hex)
    d = LeadData(spark, data_dir)
    train_model(spark, data_dir, store)
    score_run(spark, data_dir, store)
    size = F.coalesce(F.size("feature_importance"), F.lit(0)).alias("importance_features")
    columns = ["version", "algorithm", "is_active", "train_rows", "valid_rows", "test_rows", size]
    known = d.table("model_registry").withColumn("is_active", F.lit(False)).select(*columns)
    known = known.unionByName(training.read_registry(spark, store).select(*columns))
    scores = d.score_history.select("model_version").unionByName(stored_scores(spark, store, d.score_history.schema).select("model_version"))
    scores = scores.groupBy(F.col("model_version").alias("version")).agg(F.count("*").alias("scores"))
    leads = segments.stored_assignment(spark, store).groupBy(F.col("model_version").alias("version")).agg(F.count("*").alias("segmented_leads"))
    return known.join(scores, "version", "left").join(leads, "version", "left").fillna(0, ["scores", "segmented_leads"])


def model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What training stored about the active model: equation, importance, gains and calibration
    on the holdout. No lead is scored for it."""
    trained_model(spark, data_dir)
    terms = F.col("equation")
    return training.read_registry(spark, default_store(spark, data_dir)).filter("is_active").select(
        "version",
        "algorithm",
        F.col("test_rows").cast("long").alias("leads"),
        F.col("base_rate_test").alias("base_rate"),
        "gains",
        "calibration",
        F.col("feature_importance").alias("importance"),
        F.filter(terms, lambda t: t["term"] == "intercept")[0]["weight"].alias("intercept"),
        F.filter(terms, lambda t: t["term"] != "intercept").alias("equation"),
    )


def holdout_features(spark: SparkSession, data_dir: str, reference: DataFrame, keep=()) -> DataFrame:
    rows = split_rows(LeadData(spark, data_dir)).filter(F.col("split") == "holdout")
    return lead_features(rows, reference, keep)


def calibrate_isotonic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and calibrated probability of every holdout lead under the trained model."""
    t = trained_model(spark, data_dir)
    return M.score(t.model, holdout_features(spark, data_dir, t.reference)).select(
        "lead_id", "raw_probability", "calibrated_probability"
    )


def batch_name(now: datetime) -> str:
    return now.strftime("%Y%m%dT%H%M%S%fZ")


def score_batch(work: DataFrame, t: training.TrainedModel, version: str, now: datetime) -> DataFrame:
    """Score work-list rows at their target age; one batch stamped with ``now``."""
    advanced = worklist.advance_clock(work)
    feats = lead_features(advanced, t.reference, ["target_age_minutes", "created_at"])
    scored = t.model.transform(feats)
    p = F.col("calibrated_probability")
    return scored.select(
        "lead_id",
        F.lit(version).alias("model_version"),
        p.alias("probability"),
        F.bround(p * 1000).cast("int").alias("score"),
        F.col("target_age_minutes").cast("double").alias("scored_at_age_minutes"),
        F.col("created_at").alias("lead_created_at"),
        instant_lit(now).alias("predicted_at"),
        F.lit(batch_name(now)).alias("batch_id"),
    )


def stored_scores(spark: SparkSession, store: str, schema: T.StructType) -> DataFrame:
    """Scores that runs have appended to the store; none before the first batch."""
    return stored_table(spark, store, "score_history", schema)


def score_leads(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """A scoring run at the dataset clock under the active version; returns the batch it stored.

    The store's trained model gives the scores (trained from these leads if the store is
    empty). Another call at the same clock finds the batch complete, so it returns it as it is.
    """
    d = LeadData(spark, data_dir)
    store = store or default_store(spark, data_dir)
    version = active_model_version(d)
    score_run(spark, data_dir, store, version=version)
    batch = (F.col("batch_id") == batch_name(d.now)) & (F.col("model_version") == version)
    return stored_scores(spark, store, d.score_history.schema).filter(batch).select(SCORE_COLUMNS)


def score_run(
    spark: SparkSession,
    data_dir: str,
    store: str,
    version: str | None = None,
    trained: training.TrainedModel | None = None,
    leads: LeadData | None = None,
    only: DataFrame | None = None,
) -> int:
    """A scoring run: append one batch to the store's score history (one write job, so the
    batch lands whole or not at all), append a monitoring capture of the queue with the new
    scores (also when there are none) and record the run.

    Scores come from ``trained``, by default the store's model, and carry ``version``, by
    default the model's own. They count as newer than all stored ones, and their ids continue
    those of the history. A lead is scored once in a batch, also if runs share a clock.
    ``leads`` may stand for the folder's own tables, and ``only`` restricts the run to some
    ``lead_id``. Returns the number of leads scored.
    """
    d = leads or LeadData(spark, data_dir)
    now = d.now

    def work():
        t = trained or trained_model(spark, data_dir, store)
        name = version or t.version
        last, latest = d.score_history.agg(F.max("score_id"), F.max(F.unix_micros("predicted_at"))).first()

        def all_scores() -> DataFrame:
            new = stored_scores(spark, store, d.score_history.schema)
            at = F.greatest("predicted_at", F.timestamp_micros(F.lit(latest)))
            return d.score_history.unionByName(new.withColumn("predicted_at", at))

        history = all_scores()
        cfg = d.queue_cfg
        rows = worklist.score_worklist(d.lead_rows, history, now, name, cfg.horizon_hours, cfg.support_minutes)
        rows = rows.join(history.filter(F.col("batch_id") == batch_name(now)).select("lead_id"), "lead_id", "left_anti")
        if only is not None:
            rows = rows.join(only, "lead_id", "left_semi")
        batch = global_row_number(score_batch(rows, t, name, now), [F.col("lead_id").asc()], "score_id")
        inside = F.count_if(F.col("scored_at_age_minutes") < cfg.support_minutes - 0.5)
        n, in_support = batch.agg(F.count("*"), inside).first()
        if n:
            top = stored_scores(spark, store, d.score_history.schema).agg(F.max("score_id")).first()[0]
            batch = batch.withColumn("score_id", F.col("score_id") + max(last or 0, top or 0))
            batch.write.mode("append").parquet(os.path.join(store, "score_history"))
        queue = d.queue(score_history=all_scores())
        active = spark.createDataFrame([(name,)], "model_version string")
        snap = queue_reports.monitoring_snapshot(queue, active, n).withColumn("captured_at", instant_lit(now))
        snap.write.mode("append").parquet(os.path.join(store, "monitor_snaps"))
        return n, n, {"scored": n, "still_inside_window": in_support, "model_version": name}

    return training.record_run(spark, store, "predict", work)


def run_scoring(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Two scoring runs at the same moment into ``store`` (by default a new one), the second of
    which finds nothing to score. One row per run, read from the stores after it."""
    store = store or os.path.join(checkpoint_dir(spark), "leadpulse-stores", uuid.uuid4().hex)
    d = LeadData(spark, data_dir)
    version, trained = active_model_version(d), trained_model(spark, data_dir)
    known = [d.table(name).count() for name in ("score_history", "monitor_snaps", "run_log")]
    reports = []
    for run in (1, 2):
        score_run(spark, data_dir, store, version, trained, d)
        captures, log = (spark.read.parquet(os.path.join(store, name)) for name in ("monitor_snaps", "run_log"))
        scores = stored_scores(spark, store, d.score_history.schema)
        sizes = [F.lit(before + rows.count()).alias(name) for before, rows, name in zip(known, (scores, captures, log), ("score_rows", "capture_rows", "log_rows"), strict=True)]
        detail = F.from_json("detail", "scored long, still_inside_window long, model_version string")
        entry = log.orderBy(F.desc("started_at")).limit(1).select("status", detail.alias("done"))
        capture = captures.filter(F.col("newly_scored") == entry.select("done.scored").first()[0]).limit(1)
        report = entry.crossJoin(capture).select(
            F.lit(run).alias("run"),
            "done.model_version",
            "status",
            "done.scored",
            F.col("done.still_inside_window").alias("in_support"),
            *sizes,
            F.col("scored_leads").alias("queue_leads"),
            "stale_leads",
            "mean_probability",
        )
        reports.append(reliable_checkpoint(report))  # before the next run adds to the stores
    return reports[0].unionByName(reports[1])


def decay_odds_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return decay.decay_odds_fit(LeadData(spark, data_dir).curated)


def decay_rate_fit(spark: SparkSession, data_dir: str, min_n: int = 200) -> DataFrame:
    return decay.decay_rate_fit(LeadData(spark, data_dir).curated, min_n)


def _anchor_scores(t: training.TrainedModel, leads: DataFrame, age: F.Column) -> DataFrame:
    """Calibrated probability of each lead advanced to ``age`` (capped at the model's support)."""
    work = leads.withColumn("target_age_minutes", F.least(age, F.lit(360.0)))
    feats = lead_features(worklist.advance_clock(work), t.reference)
    return M.score(t.model, feats).select("lead_id", F.col("calibrated_probability").alias("p"))


def decay_vs_model(spark: SparkSession, data_dir: str, hours: int = 12, decay_per_hour: float = 0.778) -> DataFrame:
    """Per hour past the support boundary: the model's mean (pinned at the boundary, so flat),
    the decayed mean probability, and the mean of odds-decayed probabilities, over the holdout."""
    t = trained_model(spark, data_dir)
    cohort = split_rows(LeadData(spark, data_dir)).filter(F.col("split") == "holdout")
    minutes = F.col("minutes_since_abandonment").cast("double")
    anchors = _anchor_scores(t, cohort, minutes + F.lit(360.0)).cache()
    grid = spark.range(0, hours + 1).select(F.col("id").cast("int").alias("hours_past"))
    rate = F.pow(F.lit(decay_per_hour), F.col("hours_past").cast("double"))
    odds = F.when(F.col("p") != 1, F.col("p") / (F.lit(1.0) - F.col("p"))) * rate
    per_hour = anchors.crossJoin(F.broadcast(grid)).groupBy("hours_past").agg(
        F.avg("p").alias("model_mean"), F.avg(odds / (F.lit(1.0) + odds)).alias("decayed_odds_mean")
    )
    base = anchors.agg(F.avg("p").alias("_m0"))
    return (
        per_hour.crossJoin(base)
        .select(
            "hours_past",
            "model_mean",
            (F.col("_m0") * F.pow(F.lit(decay_per_hour), F.col("hours_past").cast("double"))).alias("decayed_mean"),
            "decayed_odds_mean",
        )
        .orderBy("hours_past")
    )


def decay_agreement(spark: SparkSession, data_dir: str, top_share: float = 0.05) -> DataFrame:
    """Read-time decay against re-inference over the live queue: mean absolute gap in points,
    Spearman rank correlation, and the overlap of the two top ``top_share`` lists."""
    d = LeadData(spark, data_dir)
    t = trained_model(spark, data_dir)
    queue = d.queue().select("lead_id", "decayed_probability", "current_age_minutes")
    leads = d.curated.join(queue, "lead_id")
    fresh = _anchor_scores(t, leads, F.col("current_age_minutes"))
    pair = queue.join(fresh, "lead_id").filter(F.col("decayed_probability").isNotNull()).cache()
    n = pair.count()
    k = max(1, int(-(-n * top_share // 1))) if n else 0
    top_a = global_row_number(pair, [F.col("decayed_probability").desc(), F.col("lead_id")], "_ra").filter(F.col("_ra") <= k)
    top_b = global_row_number(pair, [F.col("p").desc(), F.col("lead_id")], "_rb").filter(F.col("_rb") <= k)
    overlap = top_a.join(top_b.select("lead_id"), "lead_id").agg(F.count(F.lit(1)).alias("_both"))
    rho = spearman(pair, [("decayed", F.col("decayed_probability"), "model", F.col("p"))]).select("rho")
    gap = pair.agg(
        F.count(F.lit(1)).alias("leads"), (F.lit(100.0) * F.avg(F.abs(F.col("decayed_probability") - F.col("p")))).alias("mean_gap_pp")
    )
    return gap.crossJoin(rho).crossJoin(overlap).select(
        "leads",
        "mean_gap_pp",
        F.col("rho").alias("spearman"),
        F.when(F.lit(k) > 0, F.col("_both") / F.lit(float(max(k, 1)))).alias("top_overlap"),
    )


def calibration_compare(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Raw against calibrated scores on the holdout, one row per stage: mean score, Brier,
    average precision, calibration curve and a ``bins``-bin score histogram."""
    t = trained_model(spark, data_dir)
    scored = M.score(t.model, holdout_features(spark, data_dir, t.reference, ["completed_purchase"]), ["completed_purchase"]).cache()
    stages = scored.select(
        "lead_id",
        F.col("completed_purchase").cast("int").alias("y"),
        F.explode(
            F.array(
                F.struct(F.lit("raw").alias("stage"), F.col("raw_probability").alias("s")),
                F.struct(F.lit("calibrated").alias("stage"), F.col("calibrated_probability").alias("s")),
            )
        ).alias("x"),
    ).select("lead_id", "y", "x.stage", "x.s").cache()
    summary = M.grouped_metrics(stages, ["stage"]).join(stages.groupBy("stage").agg(F.avg("s").alias("mean_score")), "stage")
    hist = (
        stages.groupBy("stage", F.least(F.floor(F.col("s") * bins), F.lit(bins - 1)).cast("int").alias("bin"))
        .agg(F.count(F.lit(1)).alias("leads"))
        .groupBy("stage")
        .agg(F.sort_array(F.collect_list(F.struct("bin", "leads"))).alias("histogram"))
    )
    curves = None
    for stage in ("raw", "calibrated"):
        one = stages.filter(F.col("stage") == stage).select("lead_id", "y", "s", F.lit(0.0).alias("m"))
        curve = metrics.calibration_curve(one).agg(
            F.sort_array(F.collect_list(F.struct("bucket", "leads", "predicted", "observed"))).alias("calibration")
        ).withColumn("stage", F.lit(stage))
        curves = curve if curves is None else curves.unionByName(curve)
    return summary.join(curves, "stage").join(hist, "stage").select(
        "stage", "rows", "mean_score", "brier", "pr_auc", "roc_auc", "calibration", "histogram"
    )
