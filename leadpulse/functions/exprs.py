"""Column expressions shared by the queue, scoring and analytics jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def minutes_between(start: Column, end: Column) -> Column:
    """Minutes from ``start`` to ``end`` as double (negative when end is earlier)."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(60_000_000.0)


def total_age_minutes(minutes_col: Column, created_col: Column, now: Column) -> Column:
    """Lead age now: age at capture plus time since the write (never negative growth).

    A null capture age gives a null total age.
    """
    return minutes_col.cast("double") + F.greatest(minutes_between(created_col, now), F.lit(0.0))


def odds(p: Column) -> Column:
    """p / (1 - p); null when p = 1 (no finite odds)."""
    return F.when(p != F.lit(1.0), p / (F.lit(1.0) - p))


def decayed_probability(p: Column, excess_minutes: Column, decay_per_hour: float) -> Column:
    """Probability after multiplying its odds by decay_per_hour per hour past support."""
    o = odds(p) * F.pow(F.lit(decay_per_hour), excess_minutes / F.lit(60.0))
    return o / (F.lit(1.0) + o)


def safe_div(num: Column, den: Column) -> Column:
    """num / den, null when den is 0 or null (ANSI-safe)."""
    return F.when(den != F.lit(0), num / den)


def signed_md5_key(text: Column) -> Column:
    """First 8 hex digits of md5(text) as a signed 32-bit number (bigint)."""
    unsigned = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")
    return F.when(unsigned >= F.lit(2**31), unsigned - F.lit(2**32)).otherwise(unsigned)


def rule_score(df_cols=None) -> Column:
    """Four-point hand rule: visited offer page, returning customer, expiry within 7 days,
    abandoned within the hour. A null input makes its condition false."""
    conds = [
        F.col("visited_offer_page") == 1,
        F.col("has_previous_purchase") == 1,
        F.col("days_to_policy_expiry") <= 7,
        F.col("minutes_since_abandonment") <= 60,
    ]
    return sum((F.coalesce(c, F.lit(False)).cast("int") for c in conds), F.lit(0))
