"""Statistical profiling jobs over curated leads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadpulse.operators import association as AS
from leadpulse.operators import profile as PR
from leadpulse.plans.context import LeadData
from leadpulse.schema import FAMILY


def _curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated leads, cached: every measure of a job reads them, curation runs once."""
    return LeadData(spark, data_dir).curated.cache()


def spearman_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return AS.spearman_pairs(_curated(spark, data_dir))


def cramers_v(spark: SparkSession, data_dir: str) -> DataFrame:
    return AS.cramers_v(_curated(spark, data_dir))


def correlation_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return AS.correlation_ratio(_curated(spark, data_dir))


def ks_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    return AS.ks_by_outcome(_curated(spark, data_dir))


def association_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return AS.association_matrix(_curated(spark, data_dir))


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.target_correlation(_curated(spark, data_dir))


def association_summary(spark: SparkSession, data_dir: str, threshold: float = 0.25) -> DataFrame:
    """Median strength, pairs above thresholds and strongest separation from purchase.

    The matrix has a fixed 171 rows, so its median and ordered list are computed over a
    bounded table.
    """
    cur = _curated(spark, data_dir)
    m = AS.association_matrix(cur).withColumn("_abs", F.abs("value"))
    tc = PR.target_correlation(cur).agg(F.max("strength").alias("max_separation"))
    above = m.filter(F.col("_abs") > threshold).select(
        F.struct(
            (-F.col("_abs")).alias("k"), F.concat_ws("|", "col_a", "col_b").alias("name")
        ).alias("s")
    )
    lst = above.agg(F.transform(F.array_sort(F.collect_list("s")), lambda x: x["name"]).alias("above_threshold"))
    stats = m.agg(
        F.count(F.lit(1)).alias("pairs"),
        F.percentile("_abs", 0.5).alias("median_abs"),
        F.count_if(F.col("_abs") > 0.25).alias("above_025"),
        F.count_if(F.col("_abs") > 0.5).alias("above_050"),
    )
    return stats.crossJoin(lst).crossJoin(tc).select(
        F.col("pairs").cast("long"),
        "median_abs",
        F.col("above_025").cast("long"),
        F.col("above_050").cast("long"),
        F.coalesce(F.col("above_threshold"), F.array().cast("array<string>")).alias("above_threshold"),
        "max_separation",
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.column_profile(_curated(spark, data_dir))


def distribution_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.distribution_split(_curated(spark, data_dir))


def age_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.age_corr(_curated(spark, data_dir))


def rate_table(
    spark: SparkSession,
    data_dir: str,
    column: str = "minutes_since_abandonment",
    bins: int | None = 10,
    min_n: int = 100,
) -> DataFrame:
    return PR.rate_table(_curated(spark, data_dir), column, bins, min_n)


def family_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile columns in report order: by family (context, offer, clock, behaviour), then by
    separation from purchase (target-correlation strength) descending, then by name."""
    families = ["context", "offer", "clock", "behaviour"]
    fam = F.create_map(*[x for k, v in FAMILY.items() for x in (F.lit(k), F.lit(v))])
    rank = F.array_position(F.array(*[F.lit(f) for f in families]), fam[F.col("column_name")])
    tc = PR.target_correlation(_curated(spark, data_dir))
    return (
        tc.select("column_name", fam[F.col("column_name")].alias("family"), F.col("strength").alias("separation"), rank.alias("_f"))
        .orderBy("_f", F.col("separation").desc_nulls_last(), "column_name")
        .drop("_f")
    )
