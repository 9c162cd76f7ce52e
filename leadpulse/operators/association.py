"""Association between lead columns: Spearman, Cramér's V, correlation ratio, two-sample KS.

All pairs of one measure run as one grouped job in long form, never one job per pair.
Rows are first collapsed to counts per distinct value (or value pair) -- a map-side
combined aggregate -- so the rank and cumulative-share work runs over distinct values,
with distributed prefix sums instead of a single-partition window.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadpulse.functions.exprs import safe_div
from leadpulse.functions.ranking import grouped_prefix_sums
from leadpulse.schema import CATEGORICAL, FAMILY, ORDERED
from leadpulse.session import reliable_checkpoint


def _stack(df: DataFrame, items: list[tuple[str, Column]], name: str, value: str) -> DataFrame:
    """Long form: one row per input row and item, (name, value) plus the other columns kept."""
    return df.select(
        "*",
        F.explode(F.array(*[F.struct(F.lit(n).alias(name), c.alias(value)) for n, c in items])).alias(
            "_st"
        ),
    ).select("*", f"_st.{name}", f"_st.{value}").drop("_st")


def average_ranks(counts: DataFrame, group_cols: list[str], value_col: str, count_col: str) -> DataFrame:
    """Average (mid) rank of each distinct value within its group, 1-based.

    ``counts``: one row per (group, value) with its row count.
    """
    cum = grouped_prefix_sums(counts, group_cols, value_col, [count_col])
    return cum.withColumn(
        "rank",
        F.col(f"cum_{count_col}") - F.col(count_col) + (F.col(count_col) + F.lit(1.0)) / F.lit(2.0),
    ).drop(f"cum_{count_col}")


def spearman(df: DataFrame, pairs: list[tuple[str, Column, str, Column]]) -> DataFrame:
    """Spearman rho per pair on pairwise-complete rows (average ranks for ties).

    pairs: (name_a, expr_a, name_b, expr_b). Output: col_a, col_b, n, rho.
    """
    structs = [
        F.struct(
            F.lit(i).alias("pid"), a.cast("double").alias("va"), b.cast("double").alias("vb")
        )
        for i, (_, a, _, b) in enumerate(pairs)
    ]
    long = (
        df.select(F.explode(F.array(*structs)).alias("p"))
        .select("p.*")
        .filter(F.col("va").isNotNull() & F.col("vb").isNotNull())
    )
    joint = long.groupBy("pid", "va", "vb").agg(F.count(F.lit(1)).alias("c")).cache()
    marg = (
        joint.groupBy("pid", F.col("va").alias("v"))
        .agg(F.sum("c").alias("c"))
        .withColumn("side", F.lit("a"))
        .unionByName(
            joint.groupBy("pid", F.col("vb").alias("v"))
            .agg(F.sum("c").alias("c"))
            .withColumn("side", F.lit("b"))
        )
    )
    ranks = average_ranks(marg, ["pid", "side"], "v", "c")
    ra = ranks.filter(F.col("side") == "a").select("pid", F.col("v").alias("va"), F.col("rank").alias("ra"))
    rb = ranks.filter(F.col("side") == "b").select("pid", F.col("v").alias("vb"), F.col("rank").alias("rb"))
    sizes = joint.groupBy("pid").agg(F.sum("c").alias("n"))
    j = joint.join(ra, ["pid", "va"]).join(rb, ["pid", "vb"]).join(sizes, "pid")
    mid = (F.col("n") + F.lit(1.0)) / F.lit(2.0)
    dra, drb = F.col("ra") - mid, F.col("rb") - mid
    agg = j.groupBy("pid").agg(
        F.first("n").alias("n"),
        F.sum(F.col("c") * dra * drb).alias("sab"),
        F.sum(F.col("c") * dra * dra).alias("saa"),
        F.sum(F.col("c") * drb * drb).alias("sbb"),
    )
    spark = df.sparkSession
    names = spark.createDataFrame(
        [(i, a, b) for i, (a, _, b, _) in enumerate(pairs)], "pid int, col_a string, col_b string"
    )
    rho = F.when(
        (F.col("n") >= 2) & (F.col("saa") > 0) & (F.col("sbb") > 0),
        F.col("sab") / F.sqrt(F.col("saa") * F.col("sbb")),
    )
    return (
        names.join(agg, "pid", "left")
        .select(
            "pid",
            "col_a",
            "col_b",
            F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
            F.least(F.greatest(rho, F.lit(-1.0)), F.lit(1.0)).alias("rho"),
        )
        .orderBy("pid")
        .drop("pid")
    )


#: Most distinct values of a column (about 100 bytes each) whose ranks are broadcast.
BROADCAST_VALUES = 100_000


def spearman_pairs(curated: DataFrame, cols: list[str] = ORDERED) -> DataFrame:
    """Spearman rho of every pair of columns on pairwise complete rows, from one sort.

    A value's rank among the rows where a partner column is present follows from running
    counts of just these rows. So each value of each column gets its ranks for all partners at
    once, and each lead is then read once for the products of all pairs.
    """
    spark, every = curated.sparkSession, range(len(cols))
    rows = curated.select(*[F.col(c).cast("double").alias(f"v{i}") for i, c in enumerate(cols)])
    present = sum((F.when(F.col(f"v{i}").isNotNull(), 1 << i).otherwise(0) for i in every), F.lit(0))
    values = F.array(*[F.struct(F.lit(i).alias("i"), F.col(f"v{i}").alias("v")) for i in every])
    long = rows.select(present.alias("present"), F.explode(values).alias("x")).select("present", "x.*").filter("v is not null")
    counts = long.groupBy("i", "v").agg(*[F.count_if(F.col("present").bitwiseAND(1 << j) != 0).alias(f"n{j}") for j in every])
    sums = grouped_prefix_sums(counts, ["i"], "v", [f"n{j}" for j in every])
    rank = [F.col(f"cum_n{j}") - F.col(f"n{j}") + (F.col(f"n{j}") + 1) / 2 for j in every]
    ranks = reliable_checkpoint(sums.select("i", "v", *[f"n{j}" for j in every], F.array(*rank).alias("r")))

    # One row per column.
    sizes = {r["i"]: r for r in ranks.groupBy("i").agg(F.count("*").alias("values"), *[F.sum(f"n{j}").alias(f"n{j}") for j in every]).collect()}
    n = {(i, j): (sizes[i][f"n{j}"] if i in sizes else 0) for i in every for j in every}

    def off(i: int, j: int) -> Column:
        return F.col(f"r{i}")[j] - (n[i, j] + 1) / 2

    spread = [F.sum(F.col(f"n{j}") * F.pow(F.col("r")[j] - (F.element_at(F.col("_n"), j + 1) + 1) / 2, 2)).alias(f"s{j}") for j in every]
    totals = F.array(*[F.array(*[F.lit(float(n[i, j])) for j in every]) for i in every])
    squares = {r["i"]: r for r in ranks.withColumn("_n", F.get(totals, F.col("i"))).groupBy("i").agg(*spread).collect()}
    for i in every:
        own = ranks.filter(F.col("i") == i).select(F.col("v").alias(f"v{i}"), F.col("r").alias(f"r{i}"))
        few = i not in sizes or sizes[i]["values"] <= BROADCAST_VALUES
        rows = rows.join(F.broadcast(own) if few else own, f"v{i}", "left")
    pairs = list(combinations(every, 2))
    products = rows.agg(*[F.sum(off(a, b) * off(b, a)).alias(f"p{a}_{b}") for a, b in pairs]).first()
    found = []
    for a, b in pairs:
        both = n[a, b] and squares[a][f"s{b}"] * squares[b][f"s{a}"]
        rho = max(-1.0, min(1.0, products[f"p{a}_{b}"] / both**0.5)) if both else None
        found.append((cols[a], cols[b], n[a, b], rho))
    return spark.createDataFrame(found, "col_a string, col_b string, n long, rho double").coalesce(1)


def _level(c: str) -> Column:
    return F.coalesce(F.col(c).cast("string"), F.lit("?"))


def chi_square(df: DataFrame, pairs: list[tuple[str, Column, str, Column]]) -> DataFrame:
    """Pearson chi-square per pair of nominal expressions (Yates correction on 2 x 2).

    Output: pid, n, levels_a, levels_b, chi2. Zero cells enter through the identity
    sum(E) = n, so only observed cells are materialised except for 2 x 2 tables.
    """
    structs = [
        F.struct(F.lit(i).alias("pid"), a.alias("la"), b.alias("lb")) for i, (_, a, _, b) in enumerate(pairs)
    ]
    long = df.select(F.explode(F.array(*structs)).alias("p")).select("p.*")
    obs = long.groupBy("pid", "la", "lb").agg(F.count(F.lit(1)).alias("o")).cache()
    rows = obs.groupBy("pid", "la").agg(F.sum("o").alias("rt"))
    cols = obs.groupBy("pid", "lb").agg(F.sum("o").alias("ct"))
    shape = obs.groupBy("pid").agg(
        F.sum("o").alias("n"),
        F.count_distinct("la").alias("levels_a"),
        F.count_distinct("lb").alias("levels_b"),
    )
    # General tables: sum over observed cells of (O - E)^2 / E plus the unobserved E mass.
    cells = obs.join(rows, ["pid", "la"]).join(cols, ["pid", "lb"]).join(shape, "pid")
    cells = cells.withColumn("e", F.col("rt") * F.col("ct") / F.col("n"))
    general = cells.groupBy("pid").agg(
        F.sum(F.pow(F.col("o") - F.col("e"), 2) / F.col("e")).alias("_obs_part"),
        F.sum("e").alias("_e_obs"),
    )
    # 2 x 2 tables: all four cells, zeros included, with the continuity correction.
    small = shape.filter((F.col("levels_a") == 2) & (F.col("levels_b") == 2)).select("pid", "n")
    grid = rows.join(small, "pid").join(cols, "pid")
    grid = grid.join(obs, ["pid", "la", "lb"], "left").withColumn("o", F.coalesce("o", F.lit(0)))
    grid = grid.withColumn("e", F.col("rt") * F.col("ct") / F.col("n")).withColumn(
        "d", F.abs(F.col("o") - F.col("e"))
    )
    yates = grid.groupBy("pid").agg(
        F.sum(F.pow(F.col("d") - F.least(F.lit(0.5), F.col("d")), 2) / F.col("e")).alias("_yates")
    )
    out = shape.join(general, "pid").join(yates, "pid", "left")
    chi2 = F.when(
        F.col("_yates").isNotNull(), F.col("_yates")
    ).otherwise(F.col("_obs_part") + (F.col("n") - F.col("_e_obs")))
    return out.select("pid", "n", "levels_a", "levels_b", F.greatest(chi2, F.lit(0.0)).alias("chi2"))


def cramers_v(curated: DataFrame, cols: list[str] = CATEGORICAL) -> DataFrame:
    pairs = [(a, _level(a), b, _level(b)) for a, b in combinations(cols, 2)]
    chi = chi_square(curated, pairs)
    spark = curated.sparkSession
    names = spark.createDataFrame(
        [(i, a, b) for i, (a, _, b, _) in enumerate(pairs)], "pid int, col_a string, col_b string"
    )
    dof = F.least(F.col("levels_a"), F.col("levels_b")) - 1
    v = F.when(dof > 0, F.sqrt(F.col("chi2") / (F.col("n") * dof))).otherwise(F.lit(0.0))
    return (
        names.join(chi, "pid", "left")
        .select(
            "pid",
            "col_a",
            "col_b",
            F.col("levels_a").cast("int"),
            F.col("levels_b").cast("int"),
            v.alias("v"),
        )
        .orderBy("pid")
        .drop("pid")
    )


def correlation_ratio(
    curated: DataFrame, numeric: list[str] = ORDERED, categories: list[str] = CATEGORICAL
) -> DataFrame:
    """eta for every (numeric, categorical) pair, from centred group sums (two passes)."""
    means = curated.agg(*[F.avg(F.col(c).cast("double")).alias(f"m__{c}") for c in numeric])
    centred = curated.crossJoin(F.broadcast(means)).select(
        *[_level(c).alias(f"l__{c}") for c in categories],
        *[(F.col(c).cast("double") - F.col(f"m__{c}")).alias(f"d__{c}") for c in numeric],
    )
    total = centred.agg(*[F.sum(F.pow(F.col(f"d__{c}"), 2)).alias(f"ss__{c}") for c in numeric])
    stacked = _stack(centred, [(c, F.col(f"l__{c}")) for c in categories], "category_col", "level")
    per_level = stacked.groupBy("category_col", "level").agg(
        *[F.count(F.col(f"d__{c}")).alias(f"n__{c}") for c in numeric],
        *[F.sum(F.col(f"d__{c}")).alias(f"s__{c}") for c in numeric],
    )
    between = per_level.groupBy("category_col").agg(
        *[
            F.sum(
                F.when(F.col(f"n__{c}") > 0, F.pow(F.col(f"s__{c}"), 2) / F.col(f"n__{c}")).otherwise(0.0)
            ).alias(f"sb__{c}")
            for c in numeric
        ]
    )
    wide = between.crossJoin(total)
    long = wide.select(
        "category_col",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("numeric_col"),
                        F.lit(i).alias("_ni"),
                        F.col(f"sb__{c}").alias("sb"),
                        F.col(f"ss__{c}").alias("ss"),
                    )
                    for i, c in enumerate(numeric)
                ]
            )
        ).alias("x"),
    ).select("category_col", "x.*")
    cat_index = F.array_position(F.array(*[F.lit(c) for c in categories]), F.col("category_col"))
    eta = F.when(F.col("ss") > 0, F.sqrt(F.least(F.col("sb") / F.col("ss"), F.lit(1.0)))).otherwise(
        F.lit(0.0)
    )
    return long.select("numeric_col", "category_col", eta.alias("eta"), "_ni", cat_index.alias("_ci")).orderBy(
        "_ni", "_ci"
    ).drop("_ni", "_ci")


def ks_two_sample(df: DataFrame, cols: list[str], y: str = "completed_purchase") -> DataFrame:
    """Max gap between buyers' and non-buyers' empirical CDFs per column."""
    rows = df.filter(F.col(y).isNotNull())
    long = _stack(rows.select(y, *cols), [(c, F.col(c).cast("double")) for c in cols], "column_name", "v")
    counts = (
        long.filter(F.col("v").isNotNull())
        .groupBy("column_name", "v")
        .agg(
            F.count_if(F.col(y) == 1).alias("a"),
            F.count_if(F.col(y) != 1).alias("b"),
        )
    )
    cum = grouped_prefix_sums(counts, ["column_name"], "v", ["a", "b"])
    totals = counts.groupBy("column_name").agg(F.sum("a").alias("ta"), F.sum("b").alias("tb"))
    gaps = cum.join(totals, "column_name").groupBy("column_name").agg(
        F.max(F.abs(safe_div(F.col("cum_a"), F.col("ta")) - safe_div(F.col("cum_b"), F.col("tb")))).alias("_ks"),
        F.first("ta").alias("ta"),
        F.first("tb").alias("tb"),
    )
    spark = df.sparkSession
    names = spark.createDataFrame([(i, c) for i, c in enumerate(cols)], "_i int, column_name string")
    return (
        names.join(gaps, "column_name", "left")
        .select(
            "_i",
            "column_name",
            F.coalesce(F.col("ta"), F.lit(0)).cast("long").alias("n_buyers"),
            F.coalesce(F.col("tb"), F.lit(0)).cast("long").alias("n_nonbuyers"),
            F.when((F.col("ta") > 0) & (F.col("tb") > 0), F.col("_ks")).alias("ks"),
        )
        .orderBy("_i")
        .drop("_i")
    )


def ks_by_outcome(curated: DataFrame, cols: list[str] = ORDERED) -> DataFrame:
    return ks_two_sample(curated, cols)


def association_matrix(curated: DataFrame) -> DataFrame:
    """Every pair of the 19 profile columns with the measure its kinds call for."""
    sp = spearman_pairs(curated).select(
        "col_a", "col_b", F.lit("spearman").alias("measure"), F.col("rho").alias("value"), F.lit(True).alias("signed")
    )
    cv = cramers_v(curated).select(
        "col_a", "col_b", F.lit("cramers_v").alias("measure"), F.col("v").alias("value"), F.lit(False).alias("signed")
    )
    et = correlation_ratio(curated).select(
        F.col("category_col").alias("col_a"),
        F.col("numeric_col").alias("col_b"),
        F.lit("eta").alias("measure"),
        F.col("eta").alias("value"),
        F.lit(False).alias("signed"),
    )
    fam = F.create_map(*[x for k, v in FAMILY.items() for x in (F.lit(k), F.lit(v))])
    allc = CATEGORICAL + ORDERED
    pos = F.create_map(*[x for i, c in enumerate(allc) for x in (F.lit(c), F.lit(i))])
    out = cv.unionByName(et).unionByName(sp)
    return out.select(
        "col_a",
        "col_b",
        fam[F.col("col_a")].alias("family_a"),
        fam[F.col("col_b")].alias("family_b"),
        "measure",
        "value",
        "signed",
        pos[F.col("col_a")].alias("_pa"),
        pos[F.col("col_b")].alias("_pb"),
    ).orderBy("_pa", "_pb").drop("_pa", "_pb")
