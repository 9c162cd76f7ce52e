"""Drift jobs: how the lead population moved between the reference period and the newest weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadpulse.operators import drift as DR
from leadpulse.plans.context import LeadData


def _curated(spark: SparkSession, data_dir: str) -> DataFrame:
    return LeadData(spark, data_dir).curated.cache()


def shift_bins(spark: SparkSession, data_dir: str, holdout_days: int = 28) -> DataFrame:
    return DR.shift_bins(_curated(spark, data_dir), holdout_days)


def shift_table(spark: SparkSession, data_dir: str, holdout_days: int = 28) -> DataFrame:
    cur = _curated(spark, data_dir)
    bins = DR.shift_bins(cur, holdout_days).cache()
    return DR.shift_table(bins, DR.period_base_rates(cur, holdout_days))


def lift_stability(spark: SparkSession, data_dir: str, holdout_days: int = 28, min_n: int = 200) -> DataFrame:
    cur = _curated(spark, data_dir)
    bins = DR.shift_bins(cur, holdout_days)
    return DR.lift_stability(bins, DR.period_base_rates(cur, holdout_days), min_n)


def psi_noise_floor(
    spark: SparkSession, data_dir: str, holdout_days: int = 28, draws: int = 400, seed: int = 7
) -> DataFrame:
    cur = _curated(spark, data_dir)
    bins = DR.shift_bins(cur, holdout_days).cache()
    table = DR.shift_table(bins, DR.period_base_rates(cur, holdout_days))
    return DR.psi_noise_floor(bins, table, draws, seed)


def shift_over_time(
    spark: SparkSession, data_dir: str, min_n: int = 500, draws: int = 300, seed: int = 11
) -> DataFrame:
    return DR.shift_over_time(_curated(spark, data_dir), min_n, draws, seed)
