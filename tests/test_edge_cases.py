"""Empty classes, constant columns and long fields, on made-up rows."""

from pyspark.sql import functions as F

from leadpulse import schema
from leadpulse.operators import association, curate, model, profile


def test_ks_without_buyers_is_null(spark):
    df = spark.createDataFrame([(1.0, 0), (2.0, 0), (None, 1)], "price double, completed_purchase int")
    r = association.ks_two_sample(df, ["price"]).first()
    assert (r.n_buyers, r.n_nonbuyers, r.ks) == (0, 2, None)


def test_duplicate_audit_without_repeats_keeps_its_rows(spark):
    rows = spark.createDataFrame([(1, "LD-1"), (2, "LD-2")], "row_id long, lead_id string")
    rows = rows.select(*[rows[f.name] if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.LEAD_ROWS_SCHEMA])
    got = curate.duplicate_audit(rows).collect()
    assert len(got) == len(curate.LEAD_VALUE_COLUMNS)
    assert all((r.repeated_leads, r.leads_varying, r.gap_median) == (0, 0, None) for r in got)


def test_rate_of_a_constant_column_is_one_bin(spark):
    df = spark.createDataFrame([(5.0, i % 2) for i in range(10)], "price double, completed_purchase int")
    r = profile.rate_table(df, "price", bins=4, min_n=1).collect()
    assert [(x.bin_low, x.bin_high, x.n, x.rate) for x in r] == [(5.0, 5.0, 10, 0.5)]


def test_levels_not_seen_in_fitting_are_no_level(spark):
    levels = {c: {} for c in schema.CATEGORICAL_FEATURES} | {"channel": {"web": 40, "d'or": 3}}
    df = spark.createDataFrame([("web",), ("d'or",), ("new",)], "channel string")
    df = df.select("channel", *[F.lit("x").alias(c) for c in schema.CATEGORICAL_FEATURES if c != "channel"], *[F.lit(1).alias(c) for c in schema.NUMERIC_FEATURES])
    got = spark.sql(model.encode_statement(levels, "").replace("__THIS__", "{df}"), df=df).collect()
    assert [r.channel__lvl for r in got] == ["web", model.INFREQUENT, None]
    assert {r.device__lvl for r in got} == {None}
