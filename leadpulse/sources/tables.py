"""Parquet table access with explicit schemas.

Every job takes the folder that holds the tables as an argument; nothing here names a
particular location.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from leadpulse import schema
from leadpulse.session import ensure_utc, path_exists

_SCHEMAS = {
    "lead_rows": schema.LEAD_ROWS_SCHEMA,
    "score_history": schema.SCORE_HISTORY_SCHEMA,
    "export_lines": schema.EXPORT_LINES_SCHEMA,
    "run_log": schema.RUN_LOG_SCHEMA,
    "monitor_snaps": schema.MONITOR_SNAPS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; known tables get their declared schema rather than inference."""
    ensure_utc(spark)
    reader = spark.read
    if name in _SCHEMAS:
        reader = reader.schema(_SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def lead_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lead_rows")


def score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_history")


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_lines")


def model_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_registry")


def run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_log")


def monitor_snaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "monitor_snaps")


def stored_table(spark: SparkSession, store: str, table: str, columns: T.StructType) -> DataFrame:
    """A table that jobs append to in their store; no rows before its first write."""
    path = os.path.join(store, table)
    return spark.read.schema(columns).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], columns)
