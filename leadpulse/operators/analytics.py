"""Dashboard and notebook analytics over curated leads.

Every report is one grouped aggregate (map-side combined) over the curated frame; the
few that need a quantile use the exact distributed quantile helper.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadpulse.functions.exprs import minutes_between
from leadpulse.functions.quantiles import exact_quantiles
from leadpulse.schema import LEAD_COLUMNS

DIMENSIONS = (
    "channel",
    "payment_type",
    "insurance_company",
    "product_type",
    "device",
    "partner",
    "city",
)


def known_outcome(curated: DataFrame) -> DataFrame:
    return curated.filter(F.col("completed_purchase").isNotNull())


def _conv() -> list:
    return [
        F.count(F.lit(1)).alias("leads"),
        F.avg(F.col("completed_purchase").cast("double")).alias("conversion"),
    ]


def kpi_summary(curated: DataFrame) -> DataFrame:
    known = known_outcome(curated)
    return known.agg(
        F.count(F.lit(1)).alias("leads"),
        F.avg(F.col("completed_purchase").cast("double")).alias("conversion"),
        F.sum("completed_purchase").cast("long").alias("converters"),
        F.sum(F.when(F.col("completed_purchase") == 1, F.col("expected_margin")))
        .cast("decimal(24,2)")
        .alias("margin_won"),
    )


def conversion_by_dimension(curated: DataFrame, dimension: str, min_leads: int = 40) -> DataFrame:
    if dimension not in DIMENSIONS:
        raise ValueError(f"unknown dimension {dimension!r}; expected one of {DIMENSIONS}")
    return (
        known_outcome(curated)
        .groupBy(F.col(dimension).alias("label"))
        .agg(*_conv())
        .filter(F.col("leads") >= F.lit(min_leads))
        .select(F.lit(dimension).alias("dimension"), "label", "leads", "conversion")
        .orderBy(F.col("conversion").desc(), F.col("label").asc_nulls_first())
    )


def urgency_abandonment(curated: DataFrame) -> DataFrame:
    m = F.col("minutes_since_abandonment")
    bucket = (
        F.when(m < 0, F.lit(-40))
        .when(m >= 360, F.lit(360))
        .otherwise((F.floor(m / F.lit(40)) * 40).cast("int"))
    )
    return (
        known_outcome(curated)
        .groupBy(bucket.cast("int").alias("bucket"))
        .agg(*_conv())
        .orderBy(F.col("bucket").asc_nulls_last())
    )


def urgency_expiry(curated: DataFrame) -> DataFrame:
    d = F.col("days_to_policy_expiry")
    bucket = (
        F.when(d < 0, "expired")
        .when(d < 4, "0-3")
        .when(d < 8, "4-7")
        .when(d < 14, "8-13")
        .when(d < 20, "14-19")
        .when(d < 28, "20-27")
        .otherwise("28+")
    )
    return (
        known_outcome(curated)
        .groupBy(bucket.alias("bucket"))
        .agg(F.min(d).alias("sort_key"), *_conv())
        .orderBy(F.col("sort_key").asc_nulls_last())
    )


def engagement_buckets(curated: DataFrame, min_leads: int = 100) -> DataFrame:
    known = known_outcome(curated)
    long = known.select(
        "completed_purchase",
        F.explode(
            F.array(
                F.struct(
                    F.lit("offer_views_last_7d").alias("column_name"),
                    F.least(F.col("offer_views_last_7d"), F.lit(6)).alias("bucket"),
                ),
                F.struct(
                    F.lit("sessions_last_7d").alias("column_name"),
                    F.least(F.col("sessions_last_7d"), F.lit(6)).alias("bucket"),
                ),
            )
        ).alias("e"),
    ).select("e.column_name", F.col("e.bucket").cast("int").alias("bucket"), "completed_purchase")
    return (
        long.groupBy("column_name", "bucket")
        .agg(*_conv())
        .filter(F.col("leads") >= F.lit(min_leads))
        .orderBy("column_name", "bucket")
    )


def weekly_conversion(curated: DataFrame, min_leads: int = 300) -> DataFrame:
    week = F.to_date(F.date_trunc("week", F.col("created_at")))
    return (
        known_outcome(curated)
        .groupBy(week.alias("week"))
        .agg(*_conv())
        .filter(F.col("leads") > F.lit(min_leads))
        .orderBy("week")
    )


def weekly_trend(curated: DataFrame, min_leads: int = 300) -> DataFrame:
    d = F.to_date(F.col("created_at"))
    week_end = F.next_day(F.date_sub(d, 1), "Sun")
    return (
        known_outcome(curated)
        .groupBy(week_end.alias("week_end"))
        .agg(*_conv())
        .filter(F.col("leads") >= F.lit(min_leads))
        .orderBy("week_end")
    )


def monthly_conversion(curated: DataFrame) -> DataFrame:
    return (
        known_outcome(curated)
        .groupBy(F.date_format("created_at", "yyyy-MM").alias("month"))
        .agg(*_conv())
        .orderBy("month")
    )


def target_balance(curated: DataFrame) -> DataFrame:
    return (
        known_outcome(curated)
        .groupBy(F.col("completed_purchase").alias("outcome"))
        .agg(F.count(F.lit(1)).alias("leads"))
        .orderBy("outcome")
    )


def margin_ratio(curated: DataFrame) -> DataFrame:
    rows = curated.filter(F.col("product_type").isNotNull())
    ratio = F.when(
        F.col("expected_margin").isNotNull() & F.col("price").isNotNull() & (F.col("price") != 0),
        F.col("expected_margin").cast("double") / F.col("price").cast("double") * F.lit(100.0),
    )
    stats = rows.groupBy("product_type").agg(
        F.avg(ratio).alias("ratio_mean"), F.stddev_samp(ratio).alias("ratio_std")
    )
    med = exact_quantiles(rows, "price", [0.5], ["product_type"]).select(
        "product_type", F.col("value").alias("price_median")
    )
    return stats.join(med, "product_type", "left").orderBy("product_type")


def funnel_paths(curated: DataFrame) -> DataFrame:
    flags = ["visited_offer_page", "has_previous_purchase", "incoming_call_last_24h"]
    rows = curated.filter(" AND ".join(f"{c} IS NOT NULL" for c in flags))
    cubed = rows.cube(*flags).agg(
        F.grouping("visited_offer_page").alias("_gv"),
        F.grouping("has_previous_purchase").alias("_gp"),
        F.grouping("incoming_call_last_24h").alias("_gc"),
        F.count(F.lit(1)).alias("leads"),
        F.sum("completed_purchase").cast("long").alias("buyers"),
        F.avg(F.col("completed_purchase").cast("double")).alias("conversion"),
    )
    return cubed.select(
        "visited_offer_page",
        "has_previous_purchase",
        "incoming_call_last_24h",
        (F.col("_gv") == 1).alias("visited_all"),
        (F.col("_gp") == 1).alias("previous_all"),
        (F.col("_gc") == 1).alias("call_all"),
        "leads",
        "buyers",
        "conversion",
    )


def month_product_mix(curated: DataFrame) -> DataFrame:
    rows = curated.filter(F.col("product_type").isNotNull()).withColumn(
        "month", F.date_format("created_at", "yyyy-MM")
    )
    counts = rows.groupBy("month", "product_type").agg(F.count(F.lit(1)).alias("leads"))
    totals = rows.groupBy("month").agg(F.count(F.lit(1)).alias("_month_leads"))
    return (
        counts.join(totals, "month")
        .select(
            "month",
            "product_type",
            "leads",
            (F.lit(100.0) * F.col("leads") / F.col("_month_leads")).alias("share_pct"),
        )
        .orderBy("month", "product_type")
    )


def missingness(curated: DataFrame) -> DataFrame:
    cols = [c for c in LEAD_COLUMNS if c != "lead_id"]
    y = F.col("completed_purchase")
    aggs = []
    for c in cols:
        miss = F.col(c).isNull().cast("double")
        aggs += [
            F.avg(miss).alias(f"a__{c}"),
            F.avg(F.when(y == 1, miss)).alias(f"b__{c}"),
            F.avg(F.when(y == 0, miss)).alias(f"n__{c}"),
        ]
    wide = curated.agg(*aggs)
    stack = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"a__{c}").alias("missing_share"),
                    F.col(f"b__{c}").alias("missing_share_buyers"),
                    F.col(f"n__{c}").alias("missing_share_nonbuyers"),
                )
                for c in cols
            ]
        )
    )
    return wide.select(stack.alias("s")).select("s.*")


def missing_by_channel(curated: DataFrame) -> DataFrame:
    return (
        curated.groupBy("channel")
        .agg(
            F.count(F.lit(1)).alias("leads"),
            (F.lit(100.0) * F.avg(F.col("price").isNull().cast("double"))).alias("price_missing_pct"),
        )
        .orderBy(F.col("price_missing_pct").desc(), F.col("channel").asc_nulls_first())
    )


CLOCK_COLUMNS = ("minutes_since_abandonment", "days_to_policy_expiry", "days_since_last_visit")


def censoring_spike(curated: DataFrame) -> DataFrame:
    """Count at the maximum vs the density of the 30 units below it, per clock column.

    Two passes of one aggregate each: extremes first (tiny result), then conditional counts.
    """
    ext = curated.agg(
        *[F.min(F.col(c).cast("double")).alias(f"mn__{c}") for c in CLOCK_COLUMNS],
        *[F.max(F.col(c).cast("double")).alias(f"mx__{c}") for c in CLOCK_COLUMNS],
    )
    joined = curated.crossJoin(F.broadcast(ext))
    aggs = []
    for c in CLOCK_COLUMNS:
        v = F.col(c).cast("double")
        mx = F.col(f"mx__{c}")
        aggs += [
            F.first(F.col(f"mn__{c}")).alias(f"min__{c}"),
            F.first(mx).alias(f"max__{c}"),
            F.count_if(v.isNull()).alias(f"nulls__{c}"),
            F.count_if(v == mx).alias(f"atmax__{c}"),
            F.count_if((v >= mx - 30) & (v <= mx - 1)).alias(f"local__{c}"),
        ]
    wide = joined.agg(*aggs)
    stack = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"min__{c}").alias("min_value"),
                    F.col(f"max__{c}").alias("max_value"),
                    F.col(f"nulls__{c}").cast("long").alias("nulls"),
                    F.col(f"atmax__{c}").cast("long").alias("at_max"),
                    (F.col(f"local__{c}") / F.lit(30.0)).alias("local_per_unit"),
                )
                for c in CLOCK_COLUMNS
            ]
        )
    )
    out = wide.select(stack.alias("s")).select("s.*")
    return out.withColumn(
        "spike_ratio",
        F.when(F.col("local_per_unit") != 0, F.col("at_max") / F.col("local_per_unit")),
    )


def _cv(counts: DataFrame) -> DataFrame:
    return counts.agg(
        (F.lit(100.0) * F.stddev_samp("n") / F.avg("n")).alias("cv"), F.count(F.lit(1)).alias("groups")
    )


def clock_uniformity(curated: DataFrame) -> DataFrame:
    """Zero-second share, minute use, hour/weekday/day spread, age-vs-time correlation."""
    ts = F.col("created_at")
    implied = F.timestamp_micros(
        F.unix_micros(ts) - F.col("minutes_since_abandonment").cast("long") * F.lit(60_000_000)
    )
    base = curated.agg(
        F.avg((F.second(ts) == 0).cast("double")).alias("zero_seconds_share"),
        F.count_distinct(F.minute(ts)).alias("minutes_used"),
        F.corr(F.col("minutes_since_abandonment").cast("double"), F.unix_micros(ts).cast("double")).alias(
            "age_time_corr"
        ),
    )
    hour = _cv(curated.groupBy(F.hour(ts)).agg(F.count(F.lit(1)).alias("n"))).select(
        F.col("cv").alias("hour_cv")
    )
    weekday = _cv(curated.groupBy(F.dayofweek(ts)).agg(F.count(F.lit(1)).alias("n"))).select(
        F.col("cv").alias("weekday_cv")
    )
    day = _cv(curated.groupBy(F.to_date(ts)).agg(F.count(F.lit(1)).alias("n"))).select(
        F.col("cv").alias("day_cv"), F.col("groups").alias("days")
    )
    ihour = _cv(
        curated.filter(F.col("minutes_since_abandonment").isNotNull())
        .groupBy(F.hour(implied))
        .agg(F.count(F.lit(1)).alias("n"))
    ).select(F.col("cv").alias("implied_hour_cv"))
    return (
        base.crossJoin(hour)
        .crossJoin(weekday)
        .crossJoin(day)
        .crossJoin(ihour)
        .select(
            "zero_seconds_share",
            F.col("minutes_used").cast("long"),
            "hour_cv",
            "weekday_cv",
            "day_cv",
            F.col("days").cast("long"),
            "age_time_corr",
            "implied_hour_cv",
        )
    )


def age_bands(curated: DataFrame) -> DataFrame:
    m = F.col("minutes_since_abandonment")
    band = (
        F.when((m > 0) & (m <= 60), 60)
        .when((m > 60) & (m <= 120), 120)
        .when((m > 120) & (m <= 180), 180)
        .when((m > 180) & (m <= 240), 240)
        .when((m > 240) & (m <= 300), 300)
        .when((m > 300) & (m <= 359), 359)
        .when((m > 359) & (m <= 360), 360)
    )
    return (
        curated.withColumn("band_upper", band.cast("int"))
        .filter(F.col("band_upper").isNotNull())
        .groupBy("band_upper")
        .agg(
            F.count(F.col("completed_purchase")).alias("n"),
            F.avg(F.col("completed_purchase").cast("double")).alias("rate"),
        )
        .orderBy("band_upper")
    )


def regime_census(curated: DataFrame, now_col, support: float = 360.0, horizon: float = 1440.0) -> DataFrame:
    age = F.col("minutes_since_abandonment").cast("double") + minutes_between(F.col("created_at"), now_col)
    counts = curated.select(age.alias("age")).agg(
        F.count(F.lit(1)).alias("_all"),
        F.count_if(F.col("age") <= support).alias("inside"),
        F.count_if((F.col("age") > support) & (F.col("age") <= horizon)).alias("past_support"),
        F.count_if(F.col("age") > horizon).alias("past_horizon"),
    )
    stack = F.explode(
        F.array(
            F.struct(F.lit("inside support").alias("regime"), F.col("inside").alias("leads")),
            F.struct(F.lit("past support").alias("regime"), F.col("past_support").alias("leads")),
            F.struct(F.lit("past horizon").alias("regime"), F.col("past_horizon").alias("leads")),
        )
    )
    return counts.select("_all", stack.alias("s")).select(
        "s.regime",
        F.col("s.leads").cast("long").alias("leads"),
        F.when(F.col("_all") > 0, F.col("s.leads") / F.col("_all")).alias("share"),
    )


def visit_consistency(curated: DataFrame, min_leads: int = 300) -> DataFrame:
    return (
        curated.filter(F.col("sessions_last_7d").isNotNull())
        .groupBy("sessions_last_7d")
        .agg(
            F.count(F.lit(1)).alias("leads"),
            F.avg(F.coalesce(F.col("days_since_last_visit") > 7, F.lit(False)).cast("double")).alias(
                "stale_share"
            ),
        )
        .filter(F.col("leads") >= F.lit(min_leads))
        .orderBy("sessions_last_7d")
    )


def rule_baseline(curated: DataFrame) -> DataFrame:
    from leadpulse.functions.exprs import rule_score

    return curated.select("lead_id", rule_score().cast("int").alias("rule_score"))
