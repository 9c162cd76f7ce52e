"""Curated-lead analytics jobs: (session, data folder, parameters) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadpulse.operators import analytics as A
from leadpulse.plans.context import LeadData


def _curated(spark: SparkSession, data_dir: str) -> DataFrame:
    return LeadData(spark, data_dir).curated


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.kpi_summary(_curated(spark, data_dir))


def conversion_by_dimension(
    spark: SparkSession, data_dir: str, dimension: str = "channel", min_leads: int = 40
) -> DataFrame:
    return A.conversion_by_dimension(_curated(spark, data_dir), dimension, min_leads)


def urgency_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.urgency_abandonment(_curated(spark, data_dir))


def urgency_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.urgency_expiry(_curated(spark, data_dir))


def engagement_buckets(spark: SparkSession, data_dir: str, min_leads: int = 100) -> DataFrame:
    return A.engagement_buckets(_curated(spark, data_dir), min_leads)


def weekly_conversion(spark: SparkSession, data_dir: str, min_leads: int = 300) -> DataFrame:
    return A.weekly_conversion(_curated(spark, data_dir), min_leads)


def weekly_trend(spark: SparkSession, data_dir: str, min_leads: int = 300) -> DataFrame:
    return A.weekly_trend(_curated(spark, data_dir), min_leads)


def monthly_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.monthly_conversion(_curated(spark, data_dir))


def target_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.target_balance(_curated(spark, data_dir))


def margin_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.margin_ratio(_curated(spark, data_dir))


def funnel_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.funnel_paths(_curated(spark, data_dir))


def month_product_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.month_product_mix(_curated(spark, data_dir))


def missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.missingness(_curated(spark, data_dir))


def missing_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.missing_by_channel(_curated(spark, data_dir))


def censoring_spike(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.censoring_spike(_curated(spark, data_dir))


def clock_uniformity(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.clock_uniformity(_curated(spark, data_dir))


def age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.age_bands(_curated(spark, data_dir))


def visit_consistency(spark: SparkSession, data_dir: str, min_leads: int = 300) -> DataFrame:
    return A.visit_consistency(_curated(spark, data_dir), min_leads)


def rule_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.rule_baseline(_curated(spark, data_dir))
