"""Intermediate tables on shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from leadpulse.session import checkpoint_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the session's checkpoint folder and read it back.

    Later steps then start from files that every executor reaches, so a lost executor costs
    no earlier work, and row order and ids within a file stay as written.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(columns: list[str], name: str) -> str:
    """``name``, made longer until no column has it, for a helper column beside any others."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name += "_"
    return name
