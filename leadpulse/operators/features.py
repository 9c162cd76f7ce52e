"""Model features: a fitted population reference and one code path for train and serve.

The reference is fitted once (per product: a 101-point price quantile grid and medians)
and joined to leads by product type, so a lead's features depend only on its own row
and the reference -- never on the other leads of a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadpulse.functions.quantiles import exact_quantiles
from leadpulse.functions.ranking import global_row_number, tie_span
from leadpulse.schema import CATEGORICAL_FEATURES

GRID = [i / 100 for i in range(101)]
#: Grid points that a price is compared with at once.
TEN = 10

# Numeric inputs that pass through as double (nulls kept), in model order.
PASS_THROUGH = [
    "minutes_since_abandonment",
    "days_to_policy_expiry",
    "sessions_last_7d",
    "offer_views_last_7d",
    "days_since_last_visit",
    "has_previous_purchase",
    "visited_offer_page",
    "incoming_call_last_24h",
]

FEATURE_COLUMNS = [
    "lead_id",
    "product_type",
    "channel",
    "device",
    "partner",
    "insurance_company",
    "payment_type",
    "minutes_since_abandonment",
    "days_to_policy_expiry",
    "discount_percent",
    "sessions_last_7d",
    "offer_views_last_7d",
    "days_since_last_visit",
    "has_previous_purchase",
    "visited_offer_page",
    "incoming_call_last_24h",
    "price_pct_in_product",
    "is_expired",
    "expiry_x_abandonment",
    "price_missing",
    "discount_missing",
]

REFERENCE_COLUMNS = [
    "product_type",
    "price_grid",
    "price_median",
    "discount_median",
    "price_median_all",
    "discount_median_all",
]


def _stacked_quantiles(rows: DataFrame, probs) -> DataFrame:
    """Quantiles of price and discount, per product and overall, from one distributed sort.

    Rows are stacked long (measure, scope, product) so all four families share a single
    range-partitioned ordering. Returns measure, scope, product_type, q_index, value.
    """
    def part(measure: str, col: str, per_product: bool) -> DataFrame:
        src = rows.filter(F.col("product_type").isNotNull()) if per_product else rows
        return src.select(
            F.lit(measure).alias("measure"),
            F.lit("product" if per_product else "all").alias("scope"),
            (F.col("product_type") if per_product else F.lit(None).cast("string")).alias("product_type"),
            F.col(col).cast("double").alias("v"),
        )

    long = (
        part("price", "price", True)
        .unionByName(part("discount", "discount_percent", True))
        .unionByName(part("price", "price", False))
        .unionByName(part("discount", "discount_percent", False))
    )
    return exact_quantiles(long, "v", probs, ["measure", "scope", "product_type"])


def _overall_medians(q: DataFrame) -> DataFrame:
    """One row: overall price and discount medians (null when no values)."""
    mid = q.filter((F.col("scope") == "all") & (F.col("q") == 0.5))
    return mid.groupBy().agg(
        F.max(F.when(F.col("measure") == "price", F.col("value"))).alias("price_median_all"),
        F.max(F.when(F.col("measure") == "discount", F.col("value"))).alias("discount_median_all"),
    )


def _product_medians(q: DataFrame) -> DataFrame:
    mid = q.filter((F.col("scope") == "product") & (F.col("q") == 0.5))
    return mid.groupBy("product_type").agg(
        F.max(F.when(F.col("measure") == "price", F.col("value"))).alias("price_median"),
        F.max(F.when(F.col("measure") == "discount", F.col("value"))).alias("discount_median"),
    )


def feature_reference(rows: DataFrame) -> DataFrame:
    """Exact reference: per product grid (linear interpolation) and medians, plus overall medians."""
    q = _stacked_quantiles(rows, GRID).cache()
    grid = (
        q.filter((F.col("scope") == "product") & (F.col("measure") == "price"))
        .groupBy("product_type")
        .agg(
            F.transform(
                F.array_sort(F.collect_list(F.struct("q_index", "value"))), lambda x: x["value"]
            ).alias("price_grid")
        )
    )
    return (
        grid.withColumn("price_median", F.col("price_grid")[50])
        .join(_product_medians(q).select("product_type", "discount_median"), "product_type", "left")
        .crossJoin(_overall_medians(q))
        .select(*REFERENCE_COLUMNS)
    )


def approx_feature_reference(rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Mergeable-sketch reference for very large lead sets (rank error about n / accuracy).

    ``percentile_approx`` is a partial aggregate: each task summarises its rows and only
    the sketches are shuffled, so no group is gathered in one place.
    """
    products = rows.filter(F.col("product_type").isNotNull())
    per = products.groupBy("product_type").agg(
        F.percentile_approx(F.col("price").cast("double"), GRID, accuracy).alias("price_grid"),
        F.percentile_approx(F.col("discount_percent").cast("double"), 0.5, accuracy).alias(
            "discount_median"
        ),
    ).filter(F.col("price_grid").isNotNull())
    overall = rows.agg(
        F.percentile_approx(F.col("price").cast("double"), 0.5, accuracy).alias("price_median_all"),
        F.percentile_approx(F.col("discount_percent").cast("double"), 0.5, accuracy).alias(
            "discount_median_all"
        ),
    )
    return (
        per.withColumn("price_grid", F.array_sort("price_grid"))
        .withColumn("price_median", F.col("price_grid")[50])
        .crossJoin(overall)
        .select(*REFERENCE_COLUMNS)
    )


def _finish(df: DataFrame, pct: F.Column, keep=()) -> DataFrame:
    days = F.col("days_to_policy_expiry")
    minutes = F.col("minutes_since_abandonment")
    out = df.select(
        "lead_id",
        *[F.coalesce(F.col(c), F.lit("Unknown")).alias(c) for c in CATEGORICAL_FEATURES],
        *[F.col(c).cast("double").alias(c) for c in ("minutes_since_abandonment", "days_to_policy_expiry")],
        F.col("_discount_filled").cast("double").alias("discount_percent"),
        *[F.col(c).cast("double").alias(c) for c in PASS_THROUGH[2:]],
        pct.alias("price_pct_in_product"),
        F.coalesce(days < 0, F.lit(False)).cast("int").alias("is_expired"),
        (F.when(days < 0, F.lit(0)).otherwise(days).cast("double") * minutes.cast("double") / F.lit(1000.0)).alias(
            "expiry_x_abandonment"
        ),
        F.col("price").isNull().cast("int").alias("price_missing"),
        F.col("discount_percent").isNull().cast("int").alias("discount_missing"),
        *keep,
    )
    return out.select(*FEATURE_COLUMNS, *keep)


def lead_features(leads: DataFrame, reference: DataFrame, keep=()) -> DataFrame:
    """The 20 model inputs of each lead against a fitted reference.

    ``keep`` names extra columns of ``leads`` (label, split, timestamps) to carry along.

    The reference has one row per product type, so it is broadcast. A shuffle by product type
    would leave all leads to as many tasks as there are products. The price percentile is the count of grid points strictly below the filled price
    over 100 -- an array expression, no UDF.
    """
    overall = reference.select("price_median_all", "discount_median_all").limit(1)
    tens = F.filter("price_grid", lambda _, i: i % TEN == 0).alias("price_tens")
    per_product = reference.select("product_type", "price_grid", tens, "price_median", "discount_median")
    joined = leads.join(F.broadcast(per_product), "product_type", "left").crossJoin(
        F.broadcast(overall)
    )
    joined = joined.withColumn(
        "_price_filled",
        F.coalesce(F.col("price").cast("double"), F.col("price_median"), F.col("price_median_all")),
    ).withColumn(
        "_discount_filled",
        F.coalesce(
            F.col("discount_percent").cast("double"),
            F.col("discount_median"),
            F.col("discount_median_all"),
        ),
    )
    pct = F.when(F.col("price_grid").isNotNull(), _points_below(F.col("_price_filled")) / F.lit(100.0))
    return _finish(joined, pct, keep)


def _points_below(price: F.Column) -> F.Column:
    """Grid points strictly below ``price``: whole tens first, then the ten points among which it
    lies, as a grid never falls."""
    tens = F.size(F.filter("price_tens", lambda g: g < price))
    last_ten = F.slice("price_grid", F.greatest(tens - 1, F.lit(0)) * TEN + 1, F.lit(TEN))
    return F.when(tens == 0, 0).otherwise((tens - 1) * TEN + F.size(F.filter(last_ten, lambda g: g < price)))


def segment_features(curated: DataFrame) -> DataFrame:
    """Features measured against the population itself (no fitted reference).

    Imputation uses in-frame medians; the price percentile is the average rank of the
    filled price within its product type (ties share the mean rank) over the product's
    lead count. Ranks come from the distributed row number over (product, price), with
    tie spans and product sizes from map-side combined aggregates.
    """
    q = _stacked_quantiles(curated, [0.5]).cache()
    overall = _overall_medians(q)
    meds = _product_medians(q)
    joined = curated.join(meds, "product_type", "left").crossJoin(F.broadcast(overall))
    joined = joined.withColumn(
        "_price_filled",
        F.coalesce(F.col("price").cast("double"), F.col("price_median"), F.col("price_median_all")),
    ).withColumn(
        "_discount_filled",
        F.coalesce(
            F.col("discount_percent").cast("double"),
            F.col("discount_median"),
            F.col("discount_median_all"),
        ),
    )
    known = joined.filter(F.col("product_type").isNotNull())
    ranked = global_row_number(
        known.select("lead_id", "product_type", "_price_filled"),
        [F.col("product_type").asc(), F.col("_price_filled").asc_nulls_first(), F.col("lead_id").asc()],
        "_rn",
    )
    spans = tie_span(ranked, ["product_type", "_price_filled"], "_rn")
    sizes = ranked.groupBy("product_type").agg(
        F.min("_rn").alias("_start"), F.count(F.lit(1)).alias("_n")
    )
    pct = spans.join(sizes, "product_type").select(
        "lead_id",
        (((F.col("_tie_first") + F.col("_tie_last")) / F.lit(2.0) - F.col("_start") + F.lit(1.0)) / F.col("_n")).alias(
            "_pct"
        ),
    )
    with_pct = joined.join(pct, "lead_id", "left")
    return _finish(with_pct, F.col("_pct")).select(
        "lead_id",
        "product_type",
        "channel",
        "minutes_since_abandonment",
        "days_to_policy_expiry",
        "discount_percent",
        "sessions_last_7d",
        "offer_views_last_7d",
        "visited_offer_page",
        "has_previous_purchase",
        "incoming_call_last_24h",
        "price_pct_in_product",
        "price_missing",
        "discount_missing",
    )
