"""Purchase-propensity models on MLlib, their calibration and their exact evaluation.

Encoding: categorical levels seen fewer than ``min_frequency`` times in the fitting rows
share one 'infrequent' level (a SQL stage holding the lists of fitted levels), then
StringIndexer + one-hot; unseen levels fall into an extra slot that never occurs in
fitting and so carries no weight. Numeric features are median-imputed and standardised.
Every fitted piece lives in one ``PipelineModel``, so a lead's score depends only on its
own row and the model -- never on the other leads of a batch.

Calibration: three folds stratified by outcome, contiguous in creation order; each fold
refits the base pipeline on the other two and fits an isotonic map from its raw decision
value on the held-out fold. Base model, the three fold pipelines, the three isotonic
maps and an averaging step are composed into a single ``PipelineModel``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial
from itertools import chain, zip_longest

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import Imputer, OneHotEncoder, SQLTransformer, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadpulse.functions.ranking import global_row_number, grouped_prefix_sums
from leadpulse.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from leadpulse.session import even_tasks, side_by_side

ALGORITHMS = ("logistic_regression", "boosted_trees", "random_forest")
INFREQUENT = "infrequent"
MIN_FREQUENCY = 20
FOLDS = 3
#: Up to so many leads, fits of an ensemble run side by side. Larger ones keep all cores busy alone,
#: and their encoded leads would crowd each other out of the cache.
FIT_TOGETHER = 20_000_000
#: Marks the 15 % of fitting rows on which boosting watches its progress.
HELD_BACK = "held_back"


def check_algorithm(name: str) -> str:
    if name not in ALGORITHMS:
        raise ValueError(f"unknown algorithm {name!r}; expected one of {ALGORITHMS}")
    return name


def fitted_levels(rows: DataFrame, categorical: Sequence[str] = CATEGORICAL_FEATURES) -> dict[str, dict[str, int]]:
    """How often each level of each categorical feature occurs.

    One stacked, map-side combined count; the result has one entry per distinct level of
    a few low-cardinality columns.
    """
    long = rows.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("f"), F.col(c).alias("level")) for c in categorical])
        ).alias("s")
    ).select("s.*")
    out: dict[str, dict[str, int]] = {c: {} for c in categorical}
    for r in long.filter("level is not null").groupBy("f", "level").agg(F.count(F.lit(1)).alias("n")).collect():
        out[r["f"]][r["level"]] = r["n"]
    return out


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def encode_statement(
    levels: dict[str, dict[str, int]], sfx: str, min_frequency: int = MIN_FREQUENCY, numeric: Sequence[str] = NUMERIC_FEATURES
) -> str:
    """SQL that keeps frequent levels, merges rare ones and gives null for levels not in ``levels``."""
    parts = ["*"]
    for c in levels:
        frequent = sorted(v for v, n in levels[c].items() if n >= min_frequency)
        rare = sorted(v for v, n in levels[c].items() if n < min_frequency)
        cases = [
            f"WHEN `{c}` IN ({', '.join(map(_quote, known))}) THEN {result}"
            for known, result in ((frequent, f"`{c}`"), (rare, f"'{INFREQUENT}'"))
            if known
        ]
        level = f"CASE {' '.join(cases)} END" if cases else "CAST(NULL AS STRING)"
        parts.append(f"{level} AS `{c}__lvl{sfx}`")
    for c in numeric:
        parts.append(f"CAST(`{c}` AS DOUBLE) AS `{c}__num{sfx}`")
    return "SELECT " + ", ".join(parts) + " FROM __THIS__"


def make_estimator(algorithm: str, fit_rows: int, sfx: str = "", seed: int = 42):
    """Classifier writing ``raw{sfx}`` / ``prob{sfx}`` / ``pred{sfx}``.

    Logistic regression: L2 with C = 1 on standardised inputs and balanced weights. MLlib
    scales the data term by 1 / sum of weights, which equals the row count under balanced
    weights, so regParam = 1 / rows gives the same optimum as C = 1.
    """
    common = dict(
        featuresCol=f"features{sfx}",
        labelCol="label",
        weightCol="weight",
        rawPredictionCol=f"raw{sfx}",
        probabilityCol=f"prob{sfx}",
        predictionCol=f"pred{sfx}",
    )
    settings = hyperparameters(algorithm)
    if algorithm == "logistic_regression":
        settings["regParam"] = 1.0 / (settings.pop("C") * max(fit_rows, 1))
        return LogisticRegression(**settings, **common)
    if algorithm == "boosted_trees":
        raw, probability = common.pop("rawPredictionCol"), common.pop("probabilityCol")
        trees = GBTClassifier(seed=seed, validationIndicatorCol=HELD_BACK, **settings, **common)
        return trees.setRawPredictionCol(raw).setProbabilityCol(probability)
    return RandomForestClassifier(seed=seed, **settings, **common)


def hyperparameters(algorithm: str) -> dict:
    """Settings of a candidate. MLlib trees are at most 30 levels deep. Boosted trees stop
    early, once the rows that ``fit_base`` holds back gain nothing more."""
    check_algorithm(algorithm)
    if algorithm == "logistic_regression":
        return {"C": 1.0, "elasticNetParam": 0.0, "standardization": False, "maxIter": 3000, "tol": 1e-6}
    if algorithm == "boosted_trees":
        return {"maxIter": 300, "stepSize": 0.06, "maxDepth": 5, "minInstancesPerNode": 40, "validationTol": 1e-4}
    return {"numTrees": 400, "maxDepth": 30, "minInstancesPerNode": 50, "featureSubsetStrategy": "sqrt"}


def decision_slot(algorithm: str, sfx: str = "") -> tuple[str, int]:
    """(vector column, index) of the raw decision value used for calibration."""
    if algorithm == "random_forest":
        return f"prob{sfx}", 1
    return f"raw{sfx}", 1


def with_balanced_weights(rows: DataFrame) -> DataFrame:
    """``label`` (double) and ``weight`` = n / (2 x class count), from one tiny aggregate."""
    counts = {r["y"]: r["n"] for r in rows.groupBy(F.col("completed_purchase").alias("y")).count().withColumnRenamed("count", "n").collect()}
    n = sum(counts.values())
    w = F.lit(None).cast("double")
    for y, c in counts.items():
        w = F.when(F.col("completed_purchase") == y, F.lit(n / (2.0 * c))).otherwise(w)
    return rows.withColumn("label", F.col("completed_purchase").cast("double")).withColumn("weight", w)


def fit_base(rows: DataFrame, algorithm: str, sfx: str = "", seed: int = 42, min_frequency: int = MIN_FREQUENCY) -> PipelineModel:
    """Fit encoding + classifier on feature rows carrying ``label`` and ``weight``.

    ``rows`` are read twice for the encoding. The classifier reads them encoded, from the cache.
    """
    encoder = fit_encoding(rows, sfx, min_frequency)
    held_back = (F.pmod(F.xxhash64("lead_id"), F.lit(100)) < 15).alias(HELD_BACK)
    encoded = encoder.transform(rows).select(f"features{sfx}", "label", "weight", held_back).cache()
    classifier = make_estimator(algorithm, encoded.count(), sfx, seed).fit(encoded)
    encoded.unpersist()
    return PipelineModel(stages=[*encoder.stages, classifier])


def number_summary(rows: DataFrame, numeric: Sequence[str]) -> dict[str, tuple[float | None, float, float]]:
    """Median of each column, then mean and sample deviation with the median in place of missing
    values, from one pass over ``rows``."""
    found = [F.count("*").alias("n")]
    for i, c in enumerate(numeric):
        v = F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double"))
        # The accuracy with which MLlib's Imputer finds medians.
        found += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"mean{i}"), F.var_pop(v).alias(f"var{i}"), F.percentile_approx(v, 0.5, 1000).alias(f"median{i}")]
    r, out = rows.agg(*found).first(), {}
    for i, c in enumerate(numeric):
        n, known, median = r["n"], r[f"n{i}"], r[f"median{i}"]
        if not known:
            out[c] = None, 0.0, 0.0
            continue
        mean = median + (r[f"mean{i}"] - median) * known / n
        off = known * (r[f"var{i}"] + (r[f"mean{i}"] - mean) ** 2) + (n - known) * (median - mean) ** 2
        out[c] = median, mean, math.sqrt(off / max(n - 1, 1))
    return out


def fit_encoding(
    rows: DataFrame,
    sfx: str = "",
    min_frequency: int = MIN_FREQUENCY,
    categorical: Sequence[str] = CATEGORICAL_FEATURES,
    numeric: Sequence[str] = NUMERIC_FEATURES,
) -> PipelineModel:
    """Stages that turn feature columns into the vector ``features{sfx}``: one-hot levels of each
    categorical column in turn (``<column>__oh{sfx}``), then the scaled numeric ones.

    ``rows`` are summed up in two passes. The stages are fitted on a few rows that have the same
    levels and medians, and on two with the same means and deviations.
    """
    levels, numbers = fitted_levels(rows, categorical), number_summary(rows, numeric)
    columns = ", ".join([*[f"`{c}` string" for c in categorical], *[f"`{c}` double" for c in numeric]])
    known = [*zip_longest(*[sorted(levels[c]) for c in categorical])] or [(None,) * len(categorical)]
    few = [(*row, *[numbers[c][0] for c in numeric]) for row in known]
    two = [(*known[0], *[mean + side * off for _, mean, off in numbers.values()]) for side in (-math.sqrt(0.5), math.sqrt(0.5))]
    few, two = (rows.sparkSession.createDataFrame(found, columns).coalesce(1) for found in (few, two))
    lvl = [f"{c}__lvl{sfx}" for c in categorical]
    idx = [f"{c}__idx{sfx}" for c in categorical]
    oh = [f"{c}__oh{sfx}" for c in categorical]
    num = [f"{c}__num{sfx}" for c in numeric]
    imp = [f"{c}__imp{sfx}" for c in numeric]
    stages = [
        SQLTransformer(statement=encode_statement(levels, sfx, min_frequency, numeric)),
        StringIndexer(inputCols=lvl, outputCols=idx, handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=idx, outputCols=oh, dropLast=False, handleInvalid="keep"),
        Imputer(inputCols=num, outputCols=imp, strategy="median"),
        VectorAssembler(inputCols=imp, outputCol=f"numeric{sfx}"),
    ]
    encoder = Pipeline(stages=stages).fit(few)
    scaler = StandardScaler(inputCol=f"numeric{sfx}", outputCol=f"scaled{sfx}", withMean=True, withStd=True)
    scaler = scaler.fit(encoder.transform(two))
    return PipelineModel(stages=[*encoder.stages, scaler, VectorAssembler(inputCols=oh + [f"scaled{sfx}"], outputCol=f"features{sfx}")])


def probability_of(sfx: str = "") -> Column:
    """Purchase probability from a fitted pipeline's probability vector."""
    return vector_to_array(F.col(f"prob{sfx}"))[1]


def assign_folds(rows: DataFrame, folds: int = FOLDS) -> DataFrame:
    """``fold`` 0..folds-1: per outcome class, rows in (created_at, lead_id) order cut into
    contiguous near-equal blocks. Uses the distributed row number, not a global window."""
    ranked = global_row_number(
        rows, [F.col("completed_purchase").asc(), F.col("created_at").asc(), F.col("lead_id").asc()], "_rn"
    )
    sizes = ranked.groupBy("completed_purchase").agg(F.min("_rn").alias("_start"), F.count(F.lit(1)).alias("_n"))
    return (
        ranked.join(F.broadcast(sizes), "completed_purchase")
        .withColumn("fold", F.floor((F.col("_rn") - F.col("_start")) * folds / F.col("_n")).cast("int"))
        .drop("_rn", "_start", "_n")
    )


def fit_calibrated(rows: DataFrame, algorithm: str, seed: int = 42, folds: int = FOLDS) -> PipelineModel:
    """Base model on all ``rows`` plus a ``folds``-fold isotonic ensemble, as one PipelineModel.

    Output columns of ``transform``: ``prob`` (raw model) and ``calibrated_probability``.
    """
    leads = rows.count()
    rows = assign_folds(rows, folds).repartition(even_tasks(rows.sparkSession, leads), "lead_id").cache()

    def fold_stages(k: int) -> list:
        sfx = f"_f{k}"
        fold_model = fit_base(with_balanced_weights(rows.filter(F.col("fold") != k)), algorithm, sfx, seed + k + 1)
        vec, index = decision_slot(algorithm, sfx)
        held = fold_model.transform(rows.filter(F.col("fold") == k)).select(vec, F.col("completed_purchase").cast("double").alias("label"))
        iso = IsotonicRegression(featuresCol=vec, featureIndex=index, labelCol="label", predictionCol=f"cal{sfx}", isotonic=True).fit(held)
        return [*fold_model.stages, iso]

    base = partial(fit_base, with_balanced_weights(rows), algorithm, "", seed)
    at_once = folds + 1 if leads <= FIT_TOGETHER else 1
    rows.count()  # cached before the fits begin
    whole, *parts = side_by_side(base, *[partial(fold_stages, k) for k in range(folds)], at_once=at_once)
    rows.unpersist()
    stages = [*whole.stages, *chain(*parts)]
    mean = " + ".join(f"LEAST(GREATEST(cal_f{k}, 0.0), 1.0)" for k in range(folds))
    stages.append(SQLTransformer(statement=f"SELECT *, ({mean}) / {folds}.0 AS calibrated_probability FROM __THIS__"))
    return PipelineModel(stages=stages)


def score(model: PipelineModel, features: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """lead_id, raw_probability, calibrated_probability (+ ``keep``) for feature rows."""
    out = model.transform(features)
    return out.select(
        "lead_id",
        *keep,
        vector_to_array(F.col("prob"))[1].alias("raw_probability"),
        F.col("calibrated_probability"),
    )


def random_order_score(seed: int) -> Column:
    """A repeatable uniform score in [0, 1) from a hash of the lead id (partitioning-independent)."""
    h = F.xxhash64(F.lit(seed), F.col("lead_id"))
    return F.pmod(h, F.lit(1_000_000_007)).cast("double") / F.lit(1_000_000_007.0)


def ranking_metrics(groups: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows, average precision, ROC AUC and Brier score per group, from one row per (group,
    ``_neg_s``): the negated score with its number of buyers ``pos`` and of others ``neg``."""
    keys = list(keys)
    cum = grouped_prefix_sums(groups, keys, "_neg_s", ["pos", "neg"])
    totals = cum.groupBy(*keys).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    clipped = F.least(F.greatest(-F.col("_neg_s"), F.lit(0.0)), F.lit(1.0))
    rank = cum.join(F.broadcast(totals), keys).groupBy(*keys).agg(
        F.sum(F.col("pos") * F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))).alias("_ap"),
        F.sum(F.col("pos") * (F.col("N") - F.col("cum_neg")) + 0.5 * F.col("pos") * F.col("neg")).alias("_w"),
        F.sum(F.col("pos") * F.pow(clipped - 1, 2) + F.col("neg") * F.pow(clipped, 2)).alias("_off"),
        F.first("P").alias("P"),
        F.first("N").alias("N"),
    )
    return rank.select(
        *keys,
        (F.col("P") + F.col("N")).alias("rows"),
        F.when(F.col("P") > 0, F.col("_ap") / F.col("P")).alias("pr_auc"),
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_w") / (F.col("P") * F.col("N"))).alias("roc_auc"),
        (F.col("_off") / (F.col("P") + F.col("N"))).alias("brier"),
    )


def grouped_metrics(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per group: rows, average precision (ties together), ROC AUC (ties half), Brier.

    ``scored``: keys + y (0/1) + s. It is read once: rows collapse to one per (group, score)
    before the distributed prefix sums, so ties and hot scores cost one row each.
    """
    groups = scored.groupBy(*keys, (-F.col("s")).alias("_neg_s")).agg(
        F.sum("y").cast("long").alias("pos"), (F.count(F.lit(1)) - F.sum("y")).cast("long").alias("neg")
    )
    return ranking_metrics(groups, keys)
