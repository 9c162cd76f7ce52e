"""Per-column profiles of the lead population and of its relation to purchase."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadpulse.functions.quantiles import exact_quantiles
from leadpulse.functions.ranking import global_row_number
from leadpulse.operators.association import _level, _stack, chi_square, ks_two_sample, spearman
from leadpulse.schema import CATEGORICAL, ORDERED

Y = "completed_purchase"


def _names(spark, cols: list[str]) -> DataFrame:
    return spark.createDataFrame([(i, c) for i, c in enumerate(cols)], "_i int, column_name string")


def target_correlation(curated: DataFrame, min_level_rows: int = 200) -> DataFrame:
    """Strength and direction of each profile column's association with purchase."""
    spark = curated.sparkSession
    known = curated.filter(F.col(Y).isNotNull())
    y = F.col(Y).cast("double")
    # Ordered columns: KS strength, Spearman with the outcome, conversion at both ends.
    ks = ks_two_sample(known, ORDERED).select("column_name", F.col("ks").alias("strength"))
    rho = spearman(known, [(c, F.col(c), Y, F.col(Y)) for c in ORDERED]).select(
        F.col("col_a").alias("column_name"), "rho"
    )
    q = exact_quantiles(
        _stack(known.select(Y, *ORDERED), [(c, F.col(c).cast("double")) for c in ORDERED], "column_name", "v"),
        "v",
        [0.2, 0.8],
        ["column_name"],
    )
    ends = q.groupBy("column_name").agg(
        F.max(F.when(F.col("q_index") == 0, F.col("value"))).alias("lo"),
        F.max(F.when(F.col("q_index") == 1, F.col("value"))).alias("hi"),
    )
    long = _stack(known.select(Y, *ORDERED), [(c, F.col(c).cast("double")) for c in ORDERED], "column_name", "v")
    rates = long.join(F.broadcast(ends), "column_name").groupBy("column_name").agg(
        F.avg(F.when(F.col("v") <= F.col("lo"), y)).alias("rate_low"),
        F.avg(F.when(F.col("v") >= F.col("hi"), y)).alias("rate_high"),
    )
    ordered = (
        ks.join(rho, "column_name", "left")
        .join(rates, "column_name", "left")
        .select("column_name", F.lit("KS").alias("measure"), "strength", "rho", "rate_low", "rate_high")
    )
    # Categorical columns: sqrt(chi2 / n) against the outcome, best and worst solid level.
    chi = chi_square(known, [(c, _level(c), Y, F.col(Y).cast("string")) for c in CATEGORICAL])
    cat_names = spark.createDataFrame([(i, c) for i, c in enumerate(CATEGORICAL)], "pid int, column_name string")
    strength = chi.join(cat_names, "pid").select(
        "column_name", F.when(F.col("n") > 0, F.sqrt(F.col("chi2") / F.col("n"))).alias("strength")
    )
    lv = _stack(known.select(Y, *CATEGORICAL), [(c, _level(c)) for c in CATEGORICAL], "column_name", "level")
    per_level = lv.groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("n"), F.avg(y).alias("rate"))
    solid = per_level.filter(F.col("n") >= min_level_rows).groupBy("column_name").agg(
        F.min("rate").alias("rate_low"), F.max("rate").alias("rate_high")
    )
    categorical = strength.join(solid, "column_name", "left").select(
        "column_name",
        F.lit("V").alias("measure"),
        "strength",
        F.lit(None).cast("double").alias("rho"),
        "rate_low",
        "rate_high",
    )
    names = _names(spark, ORDERED + CATEGORICAL)
    return names.join(ordered.unionByName(categorical), "column_name", "left").orderBy("_i").drop("_i")


def age_corr(curated: DataFrame, cols: list[str] = ORDERED) -> DataFrame:
    """Pearson correlation of each column (nulls filled with its mean) with lead age."""
    others = [c for c in cols if c != "minutes_since_abandonment"]
    rows = curated.filter(F.col("minutes_since_abandonment").isNotNull())
    means = rows.agg(*[F.avg(F.col(c).cast("double")).alias(f"m__{c}") for c in others])
    filled = rows.crossJoin(F.broadcast(means)).select(
        F.col("minutes_since_abandonment").cast("double").alias("age"),
        *[F.coalesce(F.col(c).cast("double"), F.col(f"m__{c}")).alias(c) for c in others],
    )
    stats = filled.agg(
        *[F.corr(F.col(c), F.col("age")).alias(f"r__{c}") for c in others],
        *[F.stddev_pop(F.col(c)).alias(f"s__{c}") for c in others],
        F.stddev_pop("age").alias("s_age"),
    )
    long = stats.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.when(
                            (F.col(f"s__{c}") > 0) & (F.col("s_age") > 0), F.col(f"r__{c}")
                        ).alias("corr"),
                    )
                    for c in others
                ]
            )
        ).alias("x")
    ).select("x.*")
    return long


def _equal_width(v: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Bin index of v in ``bins`` equal-width bins over [lo, hi]; each [low, high), last closed."""
    width = (hi - lo) / F.lit(float(bins))
    interior = F.array(*[lo + width * F.lit(float(i)) for i in range(1, bins)])
    return F.size(F.filter(interior, lambda e: e <= v))


def column_profile(curated: DataFrame, bins: int = 18, max_levels: int = 6, min_n: int = 50) -> DataFrame:
    """Distribution and conversion per value bin (ordered) or top level (categorical)."""
    spark = curated.sparkSession
    y = F.col(Y).cast("double")
    long = _stack(curated.select(Y, *ORDERED), [(c, F.col(c).cast("double")) for c in ORDERED], "column_name", "v")
    long = long.filter(F.col("v").isNotNull())
    shape = long.groupBy("column_name").agg(
        F.min("v").alias("lo"),
        F.max("v").alias("hi"),
        F.bool_and(F.col("v") == F.floor("v")).alias("whole"),
        F.count_distinct("v").alias("distinct"),
    )
    shape = shape.withColumn("by_value", F.col("whole") & (F.col("distinct") <= bins))
    with_shape = long.join(F.broadcast(shape), "column_name")
    # Whole-valued columns with few values: one bin per distinct value.
    by_value = (
        with_shape.filter("by_value")
        .groupBy("column_name", "v")
        .agg(F.count(F.lit(1)).alias("n"), F.avg(y).alias("_rate"), F.count(F.col(Y)).alias("_known"))
    )
    w = Window.partitionBy("column_name").orderBy("v")
    by_value = by_value.select(
        "column_name",
        (F.row_number().over(w) - 1).cast("int").alias("bin_index"),
        F.lit(None).cast("string").alias("label"),
        F.col("v").alias("low"),
        F.col("v").alias("high"),
        "n",
        "_rate",
        "_known",
    )
    # Others: equal-width bins; every bin reported, empty ones with n = 0.
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    binned = (
        with_shape.filter(~F.col("by_value"))
        .withColumn("bin_index", _equal_width(F.col("v"), F.col("lo"), F.col("hi"), bins))
        .groupBy("column_name", "bin_index")
        .agg(F.count(F.lit(1)).alias("n"), F.avg(y).alias("_rate"), F.count(F.col(Y)).alias("_known"))
    )
    grid = shape.filter(~F.col("by_value")).select(
        "column_name", "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin_index")
    )
    ranged = grid.join(binned, ["column_name", "bin_index"], "left").select(
        "column_name",
        F.col("bin_index").cast("int"),
        F.lit(None).cast("string").alias("label"),
        (F.col("lo") + width * F.col("bin_index")).alias("low"),
        F.when(F.col("bin_index") == bins - 1, F.col("hi"))
        .otherwise(F.col("lo") + width * (F.col("bin_index") + 1))
        .alias("high"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        "_rate",
        F.coalesce(F.col("_known"), F.lit(0)).alias("_known"),
    )
    # Categorical: the most frequent non-null levels.
    lv = _stack(curated.select(Y, *CATEGORICAL), [(c, F.col(c)) for c in CATEGORICAL], "column_name", "label")
    per_level = (
        lv.filter(F.col("label").isNotNull())
        .groupBy("column_name", "label")
        .agg(F.count(F.lit(1)).alias("n"), F.avg(y).alias("_rate"), F.count(F.col(Y)).alias("_known"))
    )
    wl = Window.partitionBy("column_name").orderBy(F.col("n").desc(), F.col("label").asc())
    levels = (
        per_level.withColumn("bin_index", (F.row_number().over(wl) - 1).cast("int"))
        .filter(F.col("bin_index") < max_levels)
        .select(
            "column_name",
            "bin_index",
            "label",
            F.lit(None).cast("double").alias("low"),
            F.lit(None).cast("double").alias("high"),
            "n",
            "_rate",
            "_known",
        )
    )
    out = by_value.unionByName(ranged).unionByName(levels)
    conv = F.when((F.col("n") >= min_n) & (F.col("_known") > 0), F.col("_rate"))
    names = _names(spark, ORDERED + CATEGORICAL)
    return (
        out.select(
            "column_name", "bin_index", "label", "low", "high", F.col("n").cast("long"), conv.alias("conversion")
        )
        .join(names, "column_name")
        .orderBy("_i", "bin_index")
        .drop("_i")
    )


def distribution_split(curated: DataFrame, bins: int = 26, max_levels: int = 6) -> DataFrame:
    """Share of buyers' and non-buyers' rows per value bin (ordered) or top level."""
    spark = curated.sparkSession
    known = curated.filter(F.col(Y).isNotNull())
    outcomes = known.select(F.col(Y).alias("outcome")).distinct()
    long = _stack(known.select(Y, *ORDERED), [(c, F.col(c).cast("double")) for c in ORDERED], "column_name", "v")
    long = long.filter(F.col("v").isNotNull())
    shape = long.groupBy("column_name").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    counts = (
        long.join(F.broadcast(shape), "column_name")
        .withColumn("bin_index", _equal_width(F.col("v"), F.col("lo"), F.col("hi"), bins))
        .groupBy("column_name", "bin_index", F.col(Y).alias("outcome"))
        .agg(F.count(F.lit(1)).alias("c"))
    )
    totals = long.groupBy("column_name", F.col(Y).alias("outcome")).agg(F.count(F.lit(1)).alias("t"))
    grid = (
        shape.select("column_name", "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin_index"))
        .crossJoin(outcomes)
    )
    ordered = (
        grid.join(counts, ["column_name", "bin_index", "outcome"], "left")
        .join(totals, ["column_name", "outcome"], "left")
        .select(
            "column_name",
            F.col("bin_index").cast("int"),
            F.lit(None).cast("string").alias("label"),
            (F.col("lo") + width * F.col("bin_index")).alias("low"),
            F.when(F.col("bin_index") == bins - 1, F.col("hi"))
            .otherwise(F.col("lo") + width * (F.col("bin_index") + 1))
            .alias("high"),
            F.col("outcome").cast("int"),
            F.when(F.col("t") > 0, F.coalesce(F.col("c"), F.lit(0)) / F.col("t"))
            .otherwise(F.lit(0.0))
            .alias("share"),
        )
    )
    lv = _stack(known.select(Y, *CATEGORICAL), [(c, F.col(c)) for c in CATEGORICAL], "column_name", "label")
    lv = lv.filter(F.col("label").isNotNull())
    freq = lv.groupBy("column_name", "label").agg(F.count(F.lit(1)).alias("n"))
    wl = Window.partitionBy("column_name").orderBy(F.col("n").desc(), F.col("label").asc())
    top = freq.withColumn("bin_index", (F.row_number().over(wl) - 1).cast("int")).filter(
        F.col("bin_index") < max_levels
    )
    lcounts = lv.groupBy("column_name", "label", F.col(Y).alias("outcome")).agg(F.count(F.lit(1)).alias("c"))
    ltotals = lv.groupBy("column_name", F.col(Y).alias("outcome")).agg(F.count(F.lit(1)).alias("t"))
    cats = (
        top.crossJoin(outcomes)
        .join(lcounts, ["column_name", "label", "outcome"], "left")
        .join(ltotals, ["column_name", "outcome"], "left")
        .select(
            "column_name",
            "bin_index",
            "label",
            F.lit(None).cast("double").alias("low"),
            F.lit(None).cast("double").alias("high"),
            F.col("outcome").cast("int"),
            F.when(F.col("t") > 0, F.coalesce(F.col("c"), F.lit(0)) / F.col("t"))
            .otherwise(F.lit(0.0))
            .alias("share"),
        )
    )
    names = _names(spark, ORDERED + CATEGORICAL)
    return (
        ordered.unionByName(cats)
        .join(names, "column_name")
        .orderBy("_i", "bin_index", "outcome")
        .drop("_i")
    )


def rate_table(curated: DataFrame, column: str, bins: int | None = None, min_n: int = 100) -> DataFrame:
    """Conversion, count and lift by value, or by quantile bin of one column."""
    if column not in curated.columns:
        raise ValueError(f"unknown lead column {column!r}")
    y = F.col(Y).cast("double")
    base = curated.agg(F.avg(y).alias("_base"))
    rows = curated.filter(F.col(column).isNotNull())
    if bins is None:
        grouped = rows.groupBy(F.col(column).cast("string").alias("label"), F.col(column).alias("_key")).agg(
            F.count(F.col(Y)).alias("n"), F.avg(y).alias("rate")
        )
        out = grouped.select(
            F.lit(column).alias("column_name"),
            "label",
            F.lit(None).cast("double").alias("bin_low"),
            F.lit(None).cast("double").alias("bin_high"),
            "n",
            "rate",
            "_key",
        )
        # Position by ascending value: distributed row number over the distinct values.
        out = (
            global_row_number(out, [F.col("_key").asc()], "_rn")
            .withColumn("bin_index", (F.col("_rn") - 1).cast("int"))
            .drop("_key", "_rn")
        )
    else:
        q = exact_quantiles(rows, column, [i / bins for i in range(bins + 1)])
        edges = q.agg(F.array_sort(F.collect_set("value")).alias("edges"))
        v = F.col(column).cast("double")
        e = F.col("edges")
        # Right-closed bins with the lowest edge included: index = edges strictly below v, minus 1.
        idx = F.greatest(F.size(F.filter(e, lambda x: x < v)) - 1, F.lit(0))
        binned = rows.crossJoin(F.broadcast(edges)).withColumn("bin_index", idx.cast("int"))
        out = binned.groupBy("bin_index").agg(
            F.first(e).alias("_edges"), F.count(F.col(Y)).alias("n"), F.avg(y).alias("rate")
        ).select(
            F.lit(column).alias("column_name"),
            "bin_index",
            F.lit(None).cast("string").alias("label"),
            F.col("_edges")[F.col("bin_index")].alias("bin_low"),
            # A constant column has one edge and one bin.
            F.coalesce(F.get("_edges", F.col("bin_index") + 1), F.get("_edges", F.col("bin_index"))).alias("bin_high"),
            "n",
            "rate",
        )
    return (
        out.crossJoin(base)
        .filter(F.col("n") >= min_n)
        .select(
            "column_name",
            "bin_index",
            "label",
            "bin_low",
            "bin_high",
            F.col("n").cast("long"),
            "rate",
            (F.col("rate") / F.col("_base")).alias("lift"),
        )
        .orderBy("bin_index")
    )
