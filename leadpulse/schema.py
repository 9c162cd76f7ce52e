"""Table schemas and the lead column taxonomy shared by every profiling job."""

from __future__ import annotations

from pyspark.sql import types as T

LEAD_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("lead_id", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("product_type", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("device", T.StringType()),
        T.StructField("partner", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("insurance_company", T.StringType()),
        T.StructField("payment_type", T.StringType()),
        T.StructField("price", T.DecimalType(14, 2)),
        T.StructField("discount_percent", T.DecimalType(6, 2)),
        T.StructField("expected_margin", T.DecimalType(14, 2)),
        T.StructField("days_to_policy_expiry", T.IntegerType()),
        T.StructField("minutes_since_abandonment", T.IntegerType()),
        T.StructField("sessions_last_7d", T.IntegerType()),
        T.StructField("offer_views_last_7d", T.IntegerType()),
        T.StructField("price_comparisons_last_7d", T.IntegerType()),
        T.StructField("days_since_last_visit", T.DecimalType(8, 2)),
        T.StructField("has_previous_purchase", T.IntegerType()),
        T.StructField("visited_offer_page", T.IntegerType()),
        T.StructField("incoming_call_last_24h", T.IntegerType()),
        T.StructField("completed_purchase", T.IntegerType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

SCORE_HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("score_id", T.LongType()),
        T.StructField("lead_id", T.StringType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("probability", T.DoubleType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("scored_at_age_minutes", T.DoubleType()),
        T.StructField("lead_created_at", T.TimestampType()),
        T.StructField("predicted_at", T.TimestampType()),
        T.StructField("batch_id", T.StringType()),
    ]
)

EXPORT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("job_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("trigger", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("duration_ms", T.IntegerType()),
        T.StructField("rows_processed", T.IntegerType()),
        T.StructField("detail", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

MONITOR_SNAPS_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("captured_at", T.TimestampType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("scored_leads", T.IntegerType()),
        T.StructField("mean_probability", T.DoubleType()),
        T.StructField("p10_probability", T.DoubleType()),
        T.StructField("p90_probability", T.DoubleType()),
        T.StructField("observed_base_rate", T.DoubleType()),
        T.StructField("expected_base_rate", T.DoubleType()),
        T.StructField("detail", T.StringType()),
    ]
)

LEAD_COLUMNS = [f.name for f in LEAD_ROWS_SCHEMA.fields]

# Columns of a lead record that carry lead content (not bookkeeping).
LEAD_VALUE_COLUMNS = [
    c for c in LEAD_COLUMNS if c not in ("row_id", "lead_id", "created_at", "ingested_at")
]

# Categorical profile columns, in report order.
CATEGORICAL = [
    "product_type",
    "channel",
    "device",
    "payment_type",
    "insurance_company",
    "partner",
    "city",
]

# Ordered profile columns (numeric, discrete and 0/1 flags), in report order.
ORDERED = [
    "price",
    "discount_percent",
    "expected_margin",
    "days_to_policy_expiry",
    "minutes_since_abandonment",
    "days_since_last_visit",
    "sessions_last_7d",
    "offer_views_last_7d",
    "price_comparisons_last_7d",
    "visited_offer_page",
    "has_previous_purchase",
    "incoming_call_last_24h",
]

PROFILE_COLUMNS = CATEGORICAL + ORDERED

# Column families used to group profile columns in reports.
FAMILY = {
    **{c: "context" for c in CATEGORICAL},
    "price": "offer",
    "discount_percent": "offer",
    "expected_margin": "offer",
    "days_to_policy_expiry": "clock",
    "minutes_since_abandonment": "clock",
    "days_since_last_visit": "clock",
    "sessions_last_7d": "behaviour",
    "offer_views_last_7d": "behaviour",
    "price_comparisons_last_7d": "behaviour",
    "visited_offer_page": "behaviour",
    "has_previous_purchase": "behaviour",
    "incoming_call_last_24h": "behaviour",
}

# Model input features: 6 categorical then 14 numeric, in model order.
CATEGORICAL_FEATURES = [
    "product_type",
    "channel",
    "device",
    "partner",
    "insurance_company",
    "payment_type",
]
NUMERIC_FEATURES = [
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
FEATURES = CATEGORICAL_FEATURES + NUMERIC_FEATURES
