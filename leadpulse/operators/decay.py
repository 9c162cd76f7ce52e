"""How fast purchase propensity falls with lead age: the evidence behind the queue's decay rate."""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadpulse.session import reliable_checkpoint

CONTROLS = [
    "visited_offer_page",
    "has_previous_purchase",
    "incoming_call_last_24h",
    "sessions_last_7d",
    "offer_views_last_7d",
]


def _known(curated: DataFrame) -> DataFrame:
    return curated.filter(F.col("completed_purchase").isNotNull() & F.col("minutes_since_abandonment").isNotNull())


def decay_rate_fit(curated: DataFrame, min_n: int = 200, width: int = 15, support: int = 360) -> DataFrame:
    """Weighted least squares of ln(rate) on bin centre over ``width``-minute bins.

    Closed form from five sums over the kept bins: slope = (S·Sxy − Sx·Sy) / (S·Sxx − Sx²)
    with weights n. One aggregate per bin, one over the bins.
    """
    m = F.col("minutes_since_abandonment")
    bins = (
        _known(curated)
        .filter((m >= 0) & (m < support))
        .groupBy((F.floor(m / width) * width).alias("bin"))
        .agg(F.count(F.lit(1)).alias("n"), F.avg(F.col("completed_purchase").cast("double")).alias("rate"))
        .filter((F.col("n") > min_n) & (F.col("rate") > 0))
    )
    x = F.col("bin") + F.lit(width / 2.0)
    y = F.log("rate")
    w = F.col("n").cast("double")
    sums = bins.agg(
        F.count(F.lit(1)).alias("bins_used"),
        F.sum(w).alias("s"),
        F.sum(w * x).alias("sx"),
        F.sum(w * y).alias("sy"),
        F.sum(w * x * x).alias("sxx"),
        F.sum(w * x * y).alias("sxy"),
    )
    den = F.col("s") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when((F.col("bins_used") >= 2) & (den != 0), (F.col("s") * F.col("sxy") - F.col("sx") * F.col("sy")) / den)
    return sums.select(
        F.col("bins_used").cast("long"), slope.alias("slope"), F.exp(slope * F.lit(60.0)).alias("rate_per_hour")
    )


def _odds_fit(rows: DataFrame, numeric: list[str], categorical: list[str]) -> tuple[int, float]:
    stages = []
    vec_inputs = list(numeric)
    if categorical:
        idx = [f"{c}__idx" for c in categorical]
        oh = [f"{c}__oh" for c in categorical]
        stages += [
            StringIndexer(inputCols=categorical, outputCols=idx, stringOrderType="alphabetAsc"),
            OneHotEncoder(inputCols=idx, outputCols=oh, dropLast=True),
        ]
        vec_inputs += oh
    stages += [
        VectorAssembler(inputCols=vec_inputs, outputCol="features"),
        LogisticRegression(
            featuresCol="features", labelCol="label", regParam=0.0, maxIter=1000, tol=1e-12, family="binomial"
        ),
    ]
    rows = reliable_checkpoint(rows)
    n = rows.count()
    fitted = Pipeline(stages=stages).fit(rows)
    coef = float(fitted.stages[-1].coefficients[0])
    return n, math.exp(60.0 * coef)


def decay_odds_fit(curated: DataFrame) -> DataFrame:
    """Odds multiplier per hour of age from unpenalised logistic regressions: age alone, and
    age with behaviour, expiry, product and channel held fixed (rows with a null control drop)."""
    base = _known(curated).select(
        F.col("completed_purchase").cast("double").alias("label"),
        F.col("minutes_since_abandonment").cast("double").alias("minutes"),
        *[F.col(c).cast("double").alias(c) for c in CONTROLS],
        (F.col("days_to_policy_expiry") < 0).cast("double").alias("is_expired"),
        F.coalesce(F.col("product_type"), F.lit("?")).alias("product_type"),
        F.coalesce(F.col("channel"), F.lit("?")).alias("channel"),
    )
    n_age, age_only = _odds_fit(base, ["minutes"], [])
    controlled = base.dropna(subset=CONTROLS + ["is_expired"])
    n_ctl, with_controls = _odds_fit(controlled, ["minutes", *CONTROLS, "is_expired"], ["product_type", "channel"])
    return curated.sparkSession.createDataFrame(
        [("age_only", n_age, age_only), ("age_plus_controls", n_ctl, with_controls)],
        "model string, rows_used bigint, odds_per_hour double",
    )
