"""Model interpretation as batch jobs over sets of leads.

Every probe of the model is a row: explanations explode each lead into its actual,
average-lead and one-feature-reset variants; permutation importance stacks every
(feature, repeat) permutation; sweeps cross leads with a small grid of values. Each job
then runs a single ``transform`` over the stacked rows, and the per-lead or per-feature
answers come back through grouped aggregates and windows partitioned by lead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadpulse.functions.quantiles import exact_quantiles
from leadpulse.functions.ranking import global_row_number
from leadpulse.operators import model as M
from leadpulse.operators.additive import Fold, calibrated, folds_of, inputs, is_linear, terms
from leadpulse.schema import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES

EPS = 1e-9
#: Stands for a lead with all its own values.
ACTUAL = "__actual__"
#: Leads among which a feature's values are shuffled.
SHUFFLE_BLOCK = 20_000

# Fixed sweep ranges of numeric features; others run from 0 to twice the lead's value + 1.
SWEEP_RANGES = {
    "minutes_since_abandonment": (1.0, 360.0),
    "days_to_policy_expiry": (-20.0, 60.0),
    "discount_percent": (0.0, 18.0),
    "sessions_last_7d": (1.0, 14.0),
    "offer_views_last_7d": (0.0, 12.0),
}


def logit(p: Column) -> Column:
    q = F.least(F.greatest(p, F.lit(EPS)), F.lit(1 - EPS))
    return F.log(q / (F.lit(1.0) - q))


def _numeric_long(feats: DataFrame, keep=()) -> DataFrame:
    return feats.select(
        *keep,
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("v")) for c in NUMERIC_FEATURES])
        ).alias("s"),
    ).select(*keep, "s.*")


def reference_row(feats: DataFrame) -> DataFrame:
    """Mode of each categorical feature (ties to the smallest), median of each numeric one."""
    spark = feats.sparkSession
    modes = feats.agg(*[F.mode(c, deterministic=True).alias(c) for c in CATEGORICAL_FEATURES])
    cat = modes.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("feature"), F.col(c).alias("value_text"), F.lit(None).cast("double").alias("value_num"))
                    for c in CATEGORICAL_FEATURES
                ]
            )
        ).alias("s")
    ).select("s.*")
    med = exact_quantiles(_numeric_long(feats), "v", [0.5], ["feature"])
    names = spark.createDataFrame([(c,) for c in NUMERIC_FEATURES], "feature string")
    num = names.join(med, "feature", "left").select(
        "feature", F.lit(None).cast("string").alias("value_text"), F.col("value").alias("value_num")
    )
    return cat.unionByName(num)


def feature_direction(feats: DataFrame, threshold: float = 0.005) -> DataFrame:
    """'categorical', or up / down / flat from the correlation (median-filled) with purchase."""
    spark = feats.sparkSession
    long = _numeric_long(feats.withColumn("y", F.col("completed_purchase").cast("double")), ["y"])
    med = exact_quantiles(long, "v", [0.5], ["feature"]).select("feature", F.col("value").alias("_med"))
    filled = long.join(F.broadcast(med), "feature", "left").withColumn("_x", F.coalesce("v", "_med"))
    stats = filled.groupBy("feature").agg(
        F.min("v").alias("_lo"), F.max("v").alias("_hi"), F.corr("_x", "y").alias("_corr")
    )
    varied = F.col("_lo").isNotNull() & (F.col("_lo") != F.col("_hi"))
    num = stats.select(
        "feature",
        F.when(~varied, F.lit("flat"))
        .when(F.col("_corr") > threshold, F.lit("up"))
        .when(F.col("_corr") < -threshold, F.lit("down"))
        .otherwise(F.lit("flat"))
        .alias("direction"),
        F.when(varied, F.col("_corr")).alias("corr"),
    )
    cat = spark.createDataFrame([(c, "categorical", None) for c in CATEGORICAL_FEATURES], "feature string, direction string, corr double")
    return cat.unionByName(num)


def linear_terms(model: PipelineModel, sample: DataFrame, algorithm: str) -> DataFrame:
    """Intercept and one weight per encoded input of the base logistic regression.

    Names come from the assembled vector's attributes; the never-active slots for unseen
    or invalid levels are not inputs and are left out. Empty for tree models.
    """
    spark = sample.sparkSession
    schema = "term string, weight double, rank int"
    if algorithm != "logistic_regression":
        return spark.createDataFrame([], schema)
    base = PipelineModel(stages=model.stages[:8])
    lr = model.stages[7]
    attrs = base.transform(sample.limit(0)).schema["features"].metadata["ml_attr"]["attrs"]
    names = {}
    for kind in attrs.values():
        for a in kind:
            names[a["idx"]] = a["name"]
    coef = lr.coefficients.toArray()
    rows = []
    for i, w in enumerate(coef):
        name = names.get(i, "")
        if name.startswith("scaled_"):
            rows.append((NUMERIC_FEATURES[int(name.split("_")[1])], float(w)))
            continue
        col, _, level = name.partition("__oh_")
        if level in ("__unknown", "invalidValues"):
            continue
        rows.append((f"{col}={level}", float(w)))
    terms = spark.createDataFrame(rows, "term string, weight double")
    ranked = terms.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.abs("weight").desc(), F.col("term"))).cast("int")
    )
    intercept = spark.createDataFrame([("intercept", float(lr.intercept), 0)], schema)
    return intercept.unionByName(ranked)


def _ref_values(reference: DataFrame) -> dict:
    """The 20 reference values as Python scalars (a fixed 20-row table)."""
    out = {}
    for r in reference.collect():
        out[r["feature"]] = r["value_text"] if r["feature"] in CATEGORICAL_FEATURES else r["value_num"]
    return out


def _variant_features(ref: dict) -> list[Column]:
    cols = []
    for c in FEATURES:
        reset = F.col("_variant").isin(c, "__base__")
        lit = F.lit(ref.get(c))
        current = F.col(c) if c in CATEGORICAL_FEATURES else F.col(c).cast("double")
        cols.append(F.when(reset, lit.cast("string" if c in CATEGORICAL_FEATURES else "double")).otherwise(current).alias(c))
    return cols


def explain(model: PipelineModel, feats: DataFrame, reference: DataFrame, top_n: int = 10) -> DataFrame:
    """Per (lead, feature): contribution in log-odds against the average lead."""
    probes = (reset_terms if is_linear(model) else reset_scores)(model, feats, reference)
    final, base = logit(F.col("probability")), logit(F.col("base"))
    probes = probes.select("lead_id", "probability", final.alias("final_logit"), base.alias("base_logit"), "resets")
    each = F.transform("resets", lambda r: _contribution(r["feature"], F.col("final_logit") - logit(r["p"])))
    # Twenty entries a lead: sorted and summed in place, without a shuffle.
    probes = probes.withColumn("_each", F.array_sort(each))

    def total(entries: Column) -> Column:
        return F.aggregate(entries, F.lit(0.0), lambda s, e: s + e["contribution"])

    rest = F.slice("_each", top_n + 1, len(FEATURES))
    probes = probes.withColumn("other_contributions", total(rest)).withColumn(
        "residual", F.col("final_logit") - F.col("base_logit") - total(F.col("_each"))
    )
    return probes.select("*", F.posexplode("_each").alias("_at", "_one")).select(
        "lead_id",
        "_one.feature",
        "_one.contribution",
        (F.col("_at") + 1).alias("rank"),
        (F.col("_at") < top_n).alias("in_top"),
        "probability",
        "base_logit",
        "final_logit",
        "other_contributions",
        "residual",
    )


def _contribution(feature: Column, amount: Column) -> Column:
    """Sorts by size, largest first, then by name."""
    return F.struct((-F.abs(amount)).alias("by"), feature.alias("feature"), amount.alias("contribution"))


def reset_terms(model: PipelineModel, feats: DataFrame, reference: DataFrame) -> DataFrame:
    """Each lead's ``probability``, that of the average lead (``base``) and, in ``resets``, the
    lead's own with one feature at a time as the average lead has it."""
    ref = _ref_values(reference)
    folds = folds_of(model, feats, {c: [ref[c]] for c in CATEGORICAL_FEATURES if ref.get(c) is not None})
    average = terms(folds, pa.table({c: pa.array([ref.get(c)], pa.string() if c in CATEGORICAL_FEATURES else pa.float64()) for c in FEATURES}))
    base = float(calibrated(folds, average.sum(axis=1))[0])

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = terms(folds, batch)
            sums = own.sum(axis=1)
            found = [pa.array(calibrated(folds, sums + (average[:, i] - own[:, i]))) for i in range(len(FEATURES))]
            yield pa.RecordBatch.from_arrays([batch.column("lead_id"), pa.array(calibrated(folds, sums)), *found], ["lead_id", "probability", *FEATURES])

    scored = inputs(feats, ["lead_id"]).mapInArrow(probe, "lead_id string, probability double, " + ", ".join(f"{c} double" for c in FEATURES))
    resets = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("p")) for c in FEATURES])
    return scored.select("lead_id", "probability", F.lit(base).alias("base"), resets.alias("resets"))


def reset_scores(model: PipelineModel, feats: DataFrame, reference: DataFrame) -> DataFrame:
    """What ``reset_terms`` returns, for any model: each variant of a lead goes through it."""
    ref = _ref_values(reference)
    variants = F.array(*[F.lit(v) for v in [ACTUAL, "__base__", *FEATURES]])
    stacked = feats.select("lead_id", *FEATURES, F.explode(variants).alias("_variant")).select(
        "lead_id", "_variant", *_variant_features(ref)
    )
    scored = model.transform(stacked).select("lead_id", "_variant", F.col("calibrated_probability").alias("p"))
    reset = F.when(~F.col("_variant").isin(ACTUAL, "__base__"), F.struct(F.col("_variant").alias("feature"), "p"))
    return scored.groupBy("lead_id").agg(
        F.max(F.when(F.col("_variant") == ACTUAL, F.col("p"))).alias("probability"),
        F.max(F.when(F.col("_variant") == "__base__", F.col("p"))).alias("base"),
        F.collect_list(reset).alias("resets"),
    )


def waterfall(explained: DataFrame) -> DataFrame:
    """Steps base -> top contributions in rank order -> other + residual -> final, with running totals.

    Explanations are costly, so they are read once: the first row of a lead also gives its base,
    the last one its other and final steps.
    """
    w = Window.partitionBy("lead_id").orderBy("rank")
    first, amount = F.col("rank") == 1, F.when(F.col("in_top"), F.col("contribution")).otherwise(0.0)
    moved = F.when(first, F.col("base_logit") + amount).otherwise(amount)
    rows = explained.filter(F.col("in_top") | first).select(
        "*",
        F.sum(moved).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_total"),
        F.lead("rank").over(w).isNull().alias("_last"),
    )
    top, other = F.when(F.col("in_top"), F.col("rank")).otherwise(0), F.col("other_contributions") + F.col("residual")

    def step(given: Column, at: Column, label: Column, amount: Column, total: Column) -> Column:
        entry = F.struct(at.cast("int").alias("step"), label.alias("label"), amount.alias("amount"), total.alias("running_total"))
        return F.when(given, entry)

    steps = F.array(
        step(first, F.lit(0), F.lit("base"), F.col("base_logit"), F.col("base_logit")),
        step(F.col("in_top"), F.col("rank"), F.col("feature"), F.col("contribution"), F.col("_total")),
        step(F.col("_last"), top + 1, F.lit("other"), other, F.col("_total") + other),
        step(F.col("_last"), top + 2, F.lit("final"), F.lit(0.0), F.col("_total") + other),
    )
    return rows.select("lead_id", F.inline(F.array_compact(steps)))


def permutation_importance(
    model: PipelineModel, feats: DataFrame, directions: DataFrame, repeats: int = 5, seed: int = 42
) -> DataFrame:
    """Mean and population std of the average-precision drop when one feature is shuffled."""
    if is_linear(model):
        ap = M.ranking_metrics(shuffled_terms(folds_of(model, feats), feats, repeats, seed), ["feature", "rep"])
    else:
        ap = M.grouped_metrics(shuffled_scores(model, feats, repeats, seed), ["feature", "rep"])
    ap = ap.select("feature", "rep", "pr_auc").cache()
    baseline = ap.filter(F.col("feature") == ACTUAL).select(F.col("pr_auc").alias("_base"))
    drops = ap.filter(F.col("feature") != ACTUAL).crossJoin(baseline).withColumn(
        "drop", F.col("_base") - F.col("pr_auc")
    )
    agg = drops.groupBy("feature").agg(F.avg("drop").alias("importance"), F.stddev_pop("drop").alias("std"))
    return (
        agg.join(directions.select("feature", "direction"), "feature", "left")
        .select("feature", "importance", "std", "direction")
        .orderBy(F.col("importance").desc(), F.col("feature"))
    )


def shuffled_terms(folds: list[Fold], feats: DataFrame, repeats: int, seed: int, block: int = SHUFFLE_BLOCK) -> DataFrame:
    """For the leads as they are and for each shuffled feature and repeat: how many buyers ``pos``
    and others ``neg`` have each (negated) score.

    Leads are dealt at random into blocks of about ``block``, and values change places within a
    block, so no task needs all leads. Equal scores of a block leave it as one row.
    """
    blocks = -(-feats.count() // block) or 1
    rows = inputs(feats, ["lead_id", F.col("completed_purchase").cast("long").alias("y")])
    rows = rows.withColumn("block", F.pmod(F.xxhash64(F.lit(seed), "lead_id"), F.lit(blocks)))

    def count(found: pa.Table) -> pa.Table:
        found = found.sort_by("lead_id")
        own, y = terms(folds, found), found.column("y").to_numpy()
        sums = own.sum(axis=1)
        random = np.random.default_rng([seed, found.column("block")[0].as_py()])
        parts = []

        def add(feature: str, rep: int, moved: np.ndarray) -> None:
            scores, at = np.unique(-calibrated(folds, moved), return_inverse=True)
            pos = np.bincount(at, y, len(scores)).astype("int64")
            n = len(scores)
            columns = [pa.array([feature] * n), pa.array(np.full(n, rep, "int32")), pa.array(scores), pa.array(pos), pa.array(np.bincount(at, minlength=n) - pos)]
            parts.append(pa.table(columns, ["feature", "rep", "_neg_s", "pos", "neg"]))

        add(ACTUAL, -1, sums)
        for i, feature in enumerate(FEATURES):
            for rep in range(repeats):
                add(feature, rep, sums + (own[:, i, random.permutation(len(y))] - own[:, i]))
        return pa.concat_tables(parts)

    counts = rows.repartition(blocks, "block").groupBy("block").applyInArrow(count, "feature string, rep int, _neg_s double, pos long, neg long")
    return counts.groupBy("feature", "rep", "_neg_s").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))


def shuffled_scores(model: PipelineModel, feats: DataFrame, repeats: int, seed: int) -> DataFrame:
    """Outcome ``y`` and score ``s`` of every lead, as it is and with each feature shuffled.

    Each permutation is a seeded hash order of the rows within its (feature, repeat); the
    permuted value is fetched by position with an equi-join, so no group is gathered.
    """
    spark = feats.sparkSession
    base = feats.select("lead_id", "completed_purchase", *FEATURES)
    pos = global_row_number(base, [F.col("lead_id").asc()], "_pos")
    grid = spark.createDataFrame([(f, r) for f in FEATURES for r in range(repeats)], "feature string, rep int")
    keyed = pos.select("lead_id", "_pos").crossJoin(F.broadcast(grid)).withColumn(
        "_key", F.xxhash64(F.lit(seed), F.col("feature"), F.col("rep"), F.col("lead_id"))
    )
    ranked = global_row_number(keyed, [F.col("feature"), F.col("rep"), F.col("_key"), F.col("lead_id")], "_rn")
    starts = ranked.groupBy("feature", "rep").agg(F.min("_rn").alias("_start"))
    perm = ranked.join(F.broadcast(starts), ["feature", "rep"]).select(
        "lead_id", "feature", "rep", (F.col("_rn") - F.col("_start") + 1).alias("_src")
    )
    values = pos.select(
        F.col("_pos").alias("_src"),
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("feature"),
                        F.col(c).cast("string").alias("_t") if c in CATEGORICAL_FEATURES else F.lit(None).cast("string").alias("_t"),
                        F.lit(None).cast("double").alias("_n") if c in CATEGORICAL_FEATURES else F.col(c).cast("double").alias("_n"),
                    )
                    for c in FEATURES
                ]
            )
        ).alias("s"),
    ).select("_src", "s.*")
    swapped = perm.join(values, ["feature", "_src"]).join(pos, "lead_id")
    cols = []
    for c in FEATURES:
        new = F.col("_t") if c in CATEGORICAL_FEATURES else F.col("_n")
        cur = F.col(c) if c in CATEGORICAL_FEATURES else F.col(c).cast("double")
        cols.append(F.when(F.col("feature") == c, new).otherwise(cur).alias(c))
    permuted = swapped.select("lead_id", "feature", "rep", "completed_purchase", *cols)
    actual = base.select(
        "lead_id", F.lit(ACTUAL).alias("feature"), F.lit(-1).alias("rep"), "completed_purchase",
        *[F.col(c) if c in CATEGORICAL_FEATURES else F.col(c).cast("double") for c in FEATURES],
    )
    return model.transform(actual.unionByName(permuted)).select(
        "feature", "rep", F.col("completed_purchase").cast("int").alias("y"), F.col("calibrated_probability").alias("s")
    )


def sweep_values(feature: str, levels: list[str] | None, points: int) -> list[tuple]:
    """(point, value_text, fixed lo, fixed hi) rows; per-lead ranges are filled in later."""
    if feature in CATEGORICAL_FEATURES:
        return [(i, v, None, None) for i, v in enumerate(sorted(levels or []))]
    lo, hi = SWEEP_RANGES.get(feature, (None, None))
    return [(i, None, lo, hi) for i in range(points)]


def response_sweep(
    model: PipelineModel, feats: DataFrame, feature: str, levels: list[str] | None = None, points: int = 24
) -> DataFrame:
    """Probability of each lead as ``feature`` moves over its range, the rest held fixed."""
    if feature not in FEATURES:
        raise ValueError(f"unknown feature {feature!r}")
    spark = feats.sparkSession
    grid = spark.createDataFrame(sweep_values(feature, levels, points), "point int, value_text string, lo double, hi double")
    categorical = feature in CATEGORICAL_FEATURES
    own = F.col(feature).cast("double")
    lo = F.coalesce(F.col("lo"), F.lit(0.0))
    hi = F.coalesce(F.col("hi"), F.lit(2.0) * F.coalesce(own, F.lit(0.0)) + F.lit(1.0))
    step = (hi - lo) / F.lit(max(points - 1, 1))
    value_num = F.lit(None).cast("double") if categorical else lo + F.col("point") * step
    rows = feats.select("lead_id", *FEATURES).crossJoin(F.broadcast(grid)).withColumn("value_num", value_num)
    if categorical:
        current = F.col(feature) == F.col("value_text")
    else:
        nearest = F.least(F.greatest(F.round((own - lo) / step), F.lit(0.0)), F.lit(float(points - 1)))
        current = F.coalesce(F.col("point") == nearest, F.lit(False))
    rows = rows.withColumn("is_current", current)
    cols = []
    for c in FEATURES:
        cur = F.col(c) if c in CATEGORICAL_FEATURES else F.col(c).cast("double")
        if c == feature:
            cur = F.col("value_text") if categorical else F.col("value_num")
        cols.append(cur.alias(c))
    keep = ["lead_id", "point", "value_text", "value_num", "is_current"]
    swept = rows.select(*keep, *cols)
    if is_linear(model):
        out = summed_scores(folds_of(model, feats, {feature: levels or []}), swept, keep)
    else:
        out = model.transform(swept)
    return out.select(
        "lead_id",
        F.lit(feature).alias("feature"),
        F.col("point").cast("int"),
        "value_text",
        "value_num",
        F.round("calibrated_probability", 5).alias("probability"),
        "is_current",
    )


def summed_scores(folds: list[Fold], rows: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` and the ``calibrated_probability`` of each row from its terms."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p = pa.array(calibrated(folds, terms(folds, batch).sum(axis=1)))
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in keep], p], [*keep, "calibrated_probability"])

    columns = rows.select(*keep).schema.add("calibrated_probability", "double")
    return inputs(rows, keep).mapInArrow(score, columns)


def model_levels(model: PipelineModel, feature: str) -> list[str]:
    """Levels of a categorical feature the model encodes (its frequent levels)."""
    indexer = model.stages[1]
    i = CATEGORICAL_FEATURES.index(feature)
    return [v for v in indexer.labelsArray[i] if v != M.INFREQUENT]
