"""Data profiling and statistics jobs over the modelling and sales tables.

Each ``run_*`` job reads one table of a folder (its default table is named
in the docstring) and returns a long-format result. The ``*_SQL`` constants
state the same results in SQL for the default tables; they are generated from
the declared schemas so they list the same columns the job profiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.functions.stats import chi2_p_value, normal_pdf
from quarry.operators import profiling as prof
from quarry.operators.joins import attach_row
from quarry.operators.ranking import exact_quantiles
from quarry.sources.tables import Tables, schema_of

PROFILE_TABLE = "loan_applications"
TARGET_MEAN_TABLE, TARGET_MEAN_LABEL = "shopper_purchases", "purchase_amount_usd"
QUANTILE_TABLE, QUANTILE_COLUMNS = "bank_contacts", ["age", "balance", "duration"]
QUANTILE_PROBS = [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]
DENSITY_TABLE, DENSITY_COLUMN = "passengers", "age"
WIDTH_TABLE, WIDTH_COLUMN, WIDTH = "bank_contacts", "age", 5.0
CORRELATION_TABLE = "patients"
TARGET_CORR_TABLE, TARGET_CORR_LABEL = "loan_applications", "default_flag"
CROSSTAB_TABLE, CROSSTAB_A = "patients", "death_event"
CROSSTAB_OTHERS = ["anaemia", "diabetes", "high_blood_pressure", "sex", "smoking"]
BINARY_FEATURES = ["anaemia", "diabetes", "high_blood_pressure", "sex", "smoking"]
PAIR_TABLE, PAIR_LABEL, PAIR_BINS = "patients", "death_event", 10


# ------------------------------------------------------------------------------ jobs

def run_table_overview(spark: SparkSession, base_dir: str,
                       table: str = PROFILE_TABLE) -> DataFrame:
    """Column positions, types and non-NULL counts (default: loan_applications)."""
    return prof.table_overview(Tables(spark, base_dir)[table])


def run_null_profile(spark: SparkSession, base_dir: str, table: str = PROFILE_TABLE) -> DataFrame:
    """Missing counts and percents per column plus a total row."""
    return prof.null_profile(Tables(spark, base_dir)[table])


def run_describe_numeric(spark: SparkSession, base_dir: str,
                         table: str = PROFILE_TABLE) -> DataFrame:
    """Count, mean, deviation, min, exact quartiles and max per numeric column."""
    df = Tables(spark, base_dir)[table]
    return prof.describe_numeric(df, prof.numeric_columns(df))


def run_duplicate_rows(spark: SparkSession, base_dir: str,
                       table: str = PROFILE_TABLE) -> DataFrame:
    """Rows repeating an earlier row in every column."""
    return prof.duplicate_rows(Tables(spark, base_dir)[table], table)


def run_distinct_counts(spark: SparkSession, base_dir: str,
                        table: str = PROFILE_TABLE) -> DataFrame:
    """Exact distinct values per column and whether NULL occurs."""
    return prof.distinct_counts(Tables(spark, base_dir)[table])


def run_value_counts(spark: SparkSession, base_dir: str, table: str = PROFILE_TABLE) -> DataFrame:
    """Frequency and share of every level of every text column."""
    df = Tables(spark, base_dir)[table]
    return prof.value_counts(df, prof.string_columns(df))


def run_target_mean_by_category(spark: SparkSession, base_dir: str,
                                table: str = TARGET_MEAN_TABLE,
                                label: str = TARGET_MEAN_LABEL) -> DataFrame:
    """Mean label per level of each text column (default: mean purchase amount)."""
    df = Tables(spark, base_dir)[table]
    return prof.target_mean_by_level(df, prof.string_columns(df, skip_first=True), label)


def run_iqr_outliers(spark: SparkSession, base_dir: str, table: str = PROFILE_TABLE) -> DataFrame:
    """Tukey fences and outlier counts per numeric column."""
    df = Tables(spark, base_dir)[table]
    return prof.iqr_outliers(df, prof.numeric_columns(df))


def run_box_stats(spark: SparkSession, base_dir: str, table: str = PROFILE_TABLE) -> DataFrame:
    """Quartiles, whisker ends and outliers per numeric column."""
    df = Tables(spark, base_dir)[table]
    return prof.box_stats(df, prof.numeric_columns(df))


def run_histogram_bins(spark: SparkSession, base_dir: str, table: str = PROFILE_TABLE,
                       bins: int = 20) -> DataFrame:
    """Equal-width histogram per numeric column (20 bins)."""
    df = Tables(spark, base_dir)[table]
    return prof.histogram(df, prof.numeric_columns(df), bins)


def run_quantiles(spark: SparkSession, base_dir: str, table: str = QUANTILE_TABLE,
                  columns: list[str] | None = None, probs: list[float] | None = None
                  ) -> DataFrame:
    """Linearly interpolated quantiles (default: bank age, balance and duration)."""
    df = Tables(spark, base_dir)[table]
    long = prof.melt(df, columns or QUANTILE_COLUMNS)
    return exact_quantiles(long, "column_name", "value", probs or QUANTILE_PROBS)


def density_curve(df: DataFrame, column: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on an equally spaced grid.

    Bandwidth h = s * n^(-1/5) with s the sample deviation. Values are first
    counted per distinct value; each distinct value then contributes to every
    grid point through ``explode`` (no join), and the partial sums per grid
    point are combined map-side, so only ``points`` rows per task are shuffled.
    """
    x = F.col(column).cast("double")
    clean = df.select(x.alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    stats = clean.agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s"),
                      F.min("v").alias("lo"), F.max("v").alias("hi"))
    stats = (stats.where((F.col("s") > 0))
             .withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), -0.2))
             .withColumn("start", F.col("lo") - 3 * F.col("h"))
             .withColumn("step", (F.col("hi") - F.col("lo") + 6 * F.col("h")) / (points - 1)))
    by_value = clean.groupBy("v").agg(F.count(F.lit(1)).alias("w"))
    grid_x = F.col("start") + (F.col("point") - 1) * F.col("step")
    spread = (attach_row(by_value, stats)
              .withColumn("point", F.explode(F.sequence(F.lit(1), F.lit(points))))
              .withColumn("x", grid_x)
              .withColumn("k", F.col("w") * normal_pdf(F.col("x"), F.col("v"), F.col("h"))))
    return (spread.groupBy("point", "x", "n").agg(F.sum("k").alias("mass"))
            .select(F.col("point").cast("int"), "x", (F.col("mass") / F.col("n")).alias("density")))


def run_density_curve(spark: SparkSession, base_dir: str, table: str = DENSITY_TABLE,
                      column: str = DENSITY_COLUMN) -> DataFrame:
    """Kernel density of passenger age on 200 points."""
    return density_curve(Tables(spark, base_dir)[table], column)


def density_by_class(df: DataFrame, column: str, label: str, points: int = 200) -> DataFrame:
    """Class densities of a feature on one shared grid, each scaled by its class
    share, and stacked in class order (cumulative sum over classes).

    Columns: ``label`` value, point, x, density (scaled), stacked (running total).
    """
    x = F.col(column).cast("double")
    clean = (df.select(x.alias("v"), F.col(label).alias("cls"))
             .where(F.col("v").isNotNull() & ~F.isnan("v") & F.col("cls").isNotNull()))
    overall = clean.agg(F.count(F.lit(1)).alias("n_all"), F.min("v").alias("lo"),
                        F.max("v").alias("hi"), F.stddev_samp("v").alias("s_all"))
    per_class = clean.groupBy("cls").agg(F.count(F.lit(1)).alias("n"),
                                         F.stddev_samp("v").alias("s"))
    per_class = (attach_row(per_class, overall)
                 .where(F.col("s") > 0)
                 .withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), -0.2))
                 .withColumn("h_all", F.col("s_all") * F.pow(F.col("n_all").cast("double"), -0.2))
                 .withColumn("start", F.col("lo") - 3 * F.col("h_all"))
                 .withColumn("step", (F.col("hi") - F.col("lo") + 6 * F.col("h_all"))
                             / (points - 1)))
    by_value = clean.groupBy("cls", "v").agg(F.count(F.lit(1)).alias("w"))
    spread = (by_value.join(F.broadcast(per_class), "cls")
              .withColumn("point", F.explode(F.sequence(F.lit(1), F.lit(points))))
              .withColumn("x", F.col("start") + (F.col("point") - 1) * F.col("step"))
              .withColumn("k", F.col("w") * normal_pdf(F.col("x"), F.col("v"), F.col("h"))))
    dens = (spread.groupBy("cls", "point", "x", "n_all")
            .agg(F.sum("k").alias("mass"))
            .withColumn("density", F.col("mass") / F.col("n_all")))
    stack = Window.partitionBy("point").orderBy("cls").rowsBetween(Window.unboundedPreceding, 0)
    return dens.select(F.col("cls").alias(label), F.col("point").cast("int"), "x", "density",
                       F.sum("density").over(stack).alias("stacked"))


def run_density_by_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passenger age densities by survival, scaled by class share and stacked."""
    df = Tables(spark, base_dir).passengers
    return density_by_class(df, "age", "survived")


def histogram_width(df: DataFrame, column: str, width: float) -> DataFrame:
    """Counts in right-closed bins of fixed width centred on multiples of the width."""
    x = F.col(column).cast("double")
    center = (F.ceil(x / width - 0.5) * width).cast("double")
    return (df.where(x.isNotNull()).groupBy(center.alias("center"))
            .agg(F.count(F.lit(1)).alias("count")))


def run_histogram_width(spark: SparkSession, base_dir: str, table: str = WIDTH_TABLE,
                        column: str = WIDTH_COLUMN, width: float = WIDTH) -> DataFrame:
    """Bank contact ages in 5-year bins centred on multiples of 5."""
    return histogram_width(Tables(spark, base_dir)[table], column, width)


def run_correlation_matrix(spark: SparkSession, base_dir: str, table: str = CORRELATION_TABLE,
                           decimals: int | None = None) -> DataFrame:
    """Pearson correlation of every numeric column pair (default: patients)."""
    df = Tables(spark, base_dir)[table]
    return prof.correlation_pairs(df, prof.numeric_columns(df), decimals)


def target_correlation(df: DataFrame, label: str, features: list[str]) -> DataFrame:
    """Features ranked by signed correlation with the label (NULLs last)."""
    pairs = prof.correlation_pairs(df.select(label, *features), [label, *features])
    ranked = pairs.where((F.col("col_a") == label) & (F.col("col_b") != label))
    order = Window.orderBy(F.col("correlation").desc_nulls_last(), F.col("col_b"))
    return ranked.select(F.col("col_b").alias("feature"), "correlation",
                         F.row_number().over(order).alias("rank"))


def run_target_correlation(spark: SparkSession, base_dir: str, table: str = TARGET_CORR_TABLE,
                           label: str = TARGET_CORR_LABEL) -> DataFrame:
    """Loan features ranked by correlation with default."""
    df = Tables(spark, base_dir)[table]
    return target_correlation(df, label, prof.numeric_columns(df, exclude=(label,)))


def crosstab(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """Two-way counts for each pair of columns over all their seen levels (NULL a level), zero-filled.

    One pass over the table counts all pairs. The grid of levels is built from these counts, whose
    number follows from the columns' levels and not from the rows.
    """
    cells = F.array(*[F.struct(F.lit(a).alias("a_column"), F.lit(b).alias("b_column"), F.col(a).cast("string").alias("a_value"),
                               F.col(b).cast("string").alias("b_value")) for a, b in pairs])
    counts = df.select(F.explode(cells).alias("c")).groupBy("c.a_column", "c.b_column", "c.a_value", "c.b_value").agg(
        F.count("*").alias("count"))
    levels = counts.groupBy("a_column", "b_column").agg(
        F.collect_set(F.struct("a_value")).alias("a_levels"), F.collect_set(F.struct("b_value")).alias("b_levels"))
    grid = (levels.withColumn("a", F.explode("a_levels")).withColumn("b", F.explode("b_levels"))
            .select("a_column", "b_column", "a.a_value", "b.b_value"))
    keys = ["a_column", "b_column", "a_value", "b_value"]
    empty = grid.withColumn("count", F.lit(0).cast("bigint"))
    return counts.unionByName(empty).groupBy(*keys).agg(F.sum("count").alias("count"))


def run_crosstab(spark: SparkSession, base_dir: str, table: str = CROSSTAB_TABLE, a: str = CROSSTAB_A,
                 others: list[str] = CROSSTAB_OTHERS) -> DataFrame:
    """Death events against every other 0/1 column, zero-filled."""
    return crosstab(Tables(spark, base_dir)[table], [(a, b) for b in others])


def run_pair_grid(spark: SparkSession, base_dir: str, table: str = PAIR_TABLE,
                  label: str = PAIR_LABEL, bins: int = PAIR_BINS) -> DataFrame:
    """Binned counts per pair of clinical features and death event (patients)."""
    return prof.pair_grid(Tables(spark, base_dir)[table], _numeric(table, exclude=(label,)),
                          label, bins)


def rate_with_interval(df: DataFrame, label: str, columns: list[str]) -> DataFrame:
    """Mean label with a normal 95% interval per level of each grouping column."""
    long = prof.melt(df.where(F.col(label).isNotNull()), columns, value_col="level",
                     value_type="string", keep=(label,))
    y = F.col(label).cast("double")
    g = long.groupBy("column_name", "level").agg(
        F.count(F.lit(1)).alias("n"), F.avg(y).alias("rate"), F.stddev_samp(y).alias("sd"))
    half = F.when(F.col("n") >= 2, 1.96 * F.col("sd") / F.sqrt(F.col("n").cast("double")))
    return g.select("column_name", "level", "n", "rate",
                    (F.col("rate") - half).alias("ci_low"), (F.col("rate") + half).alias("ci_high"))


def run_survival_rate_by_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """Survival rate with a 95% interval by sex and by class."""
    return rate_with_interval(Tables(spark, base_dir).passengers, "survived", ["sex", "pclass"])


def chi_square_binary(df: DataFrame, label: str, features: list[str]) -> DataFrame:
    """2x2 independence tests of the label against each feature, Yates-corrected.

    Each cell contributes (|o - e| - min(0.5, |o - e|))^2 / e; empty cells are
    filled from the level grid so they contribute their expected count.
    """
    long = prof.melt(df.withColumn("__y", F.col(label).cast("string")), features,
                     value_col="f", value_type="string", keep=("__y",))
    cells = long.groupBy("column_name", "__y", "f").agg(F.count(F.lit(1)).alias("o"))
    ys = cells.groupBy("column_name").agg(F.collect_set("__y").alias("ys"),
                                          F.collect_set("f").alias("fs"))
    grid = (ys.select("column_name", F.explode("ys").alias("__y"), "fs")
            .select("column_name", "__y", F.explode("fs").alias("f")))
    full = grid.join(cells, ["column_name", "__y", "f"], "left").fillna(0, subset=["o"])
    w_row = Window.partitionBy("column_name", "__y")
    w_col = Window.partitionBy("column_name", "f")
    w_all = Window.partitionBy("column_name")
    e = (F.sum("o").over(w_row) * F.sum("o").over(w_col)) / F.sum("o").over(w_all)
    full = full.withColumn("e", e.cast("double"))
    diff = F.abs(F.col("o") - F.col("e"))
    term = F.pow(diff - F.least(F.lit(0.5), diff), 2) / F.col("e")
    stat = full.groupBy("column_name").agg(
        F.sum(term).alias("statistic"), F.count_distinct("__y").alias("ky"),
        F.count_distinct("f").alias("kf"))
    dof = ((F.col("ky") - 1) * (F.col("kf") - 1)).cast("int")
    return stat.select(F.col("column_name").alias("feature"), "statistic",
                       chi2_p_value("statistic", dof).alias("p_value"), dof.alias("dof"))


def run_chi_square_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Death events against each binary clinical feature."""
    return chi_square_binary(Tables(spark, base_dir).patients, "death_event", BINARY_FEATURES)


def chi_square_levels(df: DataFrame, label: str, features: list[str]) -> DataFrame:
    """Uncorrected chi-square of each categorical feature against label values.

    Uses sum (o - e)^2 / e = sum o^2 / e - n, so only observed cells are needed
    and no level grid is built, however many levels there are.
    """
    long = prof.melt(df.withColumn("__y", F.col(label).cast("string")), features,
                     value_col="f", value_type="string", keep=("__y",))
    cells = long.groupBy("column_name", "__y", "f").agg(F.count(F.lit(1)).alias("o"))
    rows = cells.groupBy("column_name", "f").agg(F.sum("o").alias("rf"))
    cols = cells.groupBy("column_name", "__y").agg(F.sum("o").alias("cy"))
    totals = rows.groupBy("column_name").agg(F.sum("rf").alias("n"),
                                             F.count(F.lit(1)).alias("kf"))
    ky = cols.groupBy("column_name").agg(F.count(F.lit(1)).alias("ky"))
    parts = (cells.join(rows, ["column_name", "f"]).join(cols, ["column_name", "__y"])
             .join(F.broadcast(totals), "column_name"))
    ratio = (F.col("o").cast("double") * F.col("o") * F.col("n")) / (F.col("rf") * F.col("cy"))
    stat = (parts.groupBy("column_name", "n").agg(F.sum(ratio).alias("s"))
            .join(F.broadcast(totals.drop("n")), "column_name").join(F.broadcast(ky), "column_name")
            .withColumn("statistic", F.col("s") - F.col("n")))
    dof = ((F.col("kf") - 1) * (F.col("ky") - 1)).cast("int")
    return stat.select(F.col("column_name").alias("feature"), "statistic",
                       chi2_p_value("statistic", dof).alias("p_value"), dof.alias("dof"))


def run_chi_square_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shopper categories against purchase amount values."""
    df = Tables(spark, base_dir).shopper_purchases
    return chi_square_levels(df, "purchase_amount_usd", prof.string_columns(df))


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values occurring in more than one row, written as text (NULL kept)."""
    value = (F.col(keys[0]).cast("string") if len(keys) == 1
             else F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("NULL"))
                                     for k in keys]))
    return (df.groupBy(value.alias("key_value")).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def run_duplicate_keys(spark: SparkSession, base_dir: str, table: str = "products",
                       keys: tuple = ("product_id",)) -> DataFrame:
    """Repeated product ids and their counts."""
    return duplicate_keys(Tables(spark, base_dir)[table], list(keys))


def plausible_patients(patients: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Patients within clinical limits, and a side table of counts before and after."""
    keep = ((F.col("creatinine_phosphokinase") <= 3500) & (F.col("platelets") <= 600000)
            & (F.col("serum_sodium") >= 120))
    kept = patients.where(F.coalesce(keep, F.lit(False)))
    counts = patients.agg(F.count(F.lit(1)).alias("rows_before"),
                          F.count_if(F.coalesce(keep, F.lit(False))).alias("rows_after"))
    return kept, counts


def run_patient_plausibility_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Patients within clinical limits (the row counts are a side table)."""
    return plausible_patients(Tables(spark, base_dir).patients)[0]


def data_quality_checks(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Counts of rule breaks in the raw wholesale tables, one row per check."""
    late = F.col("loaded_at") > (F.to_timestamp(F.col("order_date")) + F.expr("INTERVAL 2 DAYS"))
    epoch = F.lit("1970-01-01").cast("date")
    o = orders.agg(
        F.count_if(F.col("customer_id").isNull()).alias("orders_missing_customer"),
        F.count_if(late).alias("orders_late"),
        F.datediff(F.min("order_date"), epoch).cast("long").alias("first_order_date"),
        F.datediff(F.max("order_date"), epoch).cast("long").alias("last_order_date"))
    rep_orders = (orders.groupBy("order_id").count().where("count > 1")
                  .agg(F.count(F.lit(1)).alias("orders_repeated_id")))
    rep_products = (products.groupBy("product_id").count().where("count > 1")
                    .agg(F.count(F.lit(1)).alias("products_repeated_id")))
    neg = lines.agg(F.count_if((F.col("quantity") < 0) | (F.col("unit_price") < 0))
                    .alias("lines_negative"))
    order_ids = orders.select("order_id").distinct()
    orphan = (lines.join(order_ids, "order_id", "left_anti")
              .agg(F.count(F.lit(1)).alias("lines_orphan")))
    repeated = (lines.groupBy(*lines.columns).count()
                .agg(F.sum(F.col("count") - 1).alias("lines_repeated_row")))
    out = None
    for row in (o, rep_orders, rep_products, neg, orphan, repeated):
        names = row.columns
        body = ", ".join(f"'{n}', CAST(COALESCE({n}, 0) AS BIGINT)" for n in names)
        part = row.selectExpr(f"stack({len(names)}, {body}) AS (check_name, value)")
        out = part if out is None else out.unionByName(part)
    return out


def run_data_quality_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule-break counts over shop_orders, order_lines and products."""
    t = Tables(spark, base_dir)
    return data_quality_checks(t.shop_orders, t.order_lines, t.products)


# ------------------------------------------------------------------------------ SQL statements

def _cols(table: str) -> StructType:
    return schema_of(table)


def _numeric(table: str, exclude=()) -> list[str]:
    return [f.name for f in _cols(table).fields[1:]
            if f.dataType.typeName() in ("integer", "long", "double", "float", "short", "byte")
            and f.name not in exclude]


def _strings(table: str, skip_first=False) -> list[str]:
    fields = _cols(table).fields[1:] if skip_first else _cols(table).fields
    return [f.name for f in fields if f.dataType.typeName() == "string"]


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


def _overview_sql(table: str) -> str:
    return _union([
        f"SELECT '{f.name}' AS column_name, {i + 1} AS position, "
        f"'{f.dataType.simpleString()}' AS data_type, COUNT(*) AS row_count, "
        f"COUNT({f.name}) AS non_null FROM {table}"
        for i, f in enumerate(_cols(table).fields)])


def _null_sql(table: str) -> str:
    fields = _cols(table).fields

    def missing(f):
        if f.dataType.typeName() in ("double", "float"):
            return f"COUNT(*) FILTER (WHERE {f.name} IS NULL OR isnan({f.name}))"
        return f"COUNT(*) FILTER (WHERE {f.name} IS NULL)"
    per = [f"SELECT '{f.name}' AS column_name, {missing(f)} AS null_count, "
           f"100.0 * {missing(f)} / COUNT(*) AS null_percent FROM {table}" for f in fields]
    total = " + ".join(missing(f) for f in fields)
    per.append(f"SELECT '__total__', {total}, 100.0 * ({total}) / (COUNT(*) * {len(fields)}) "
               f"FROM {table}")
    return _union(per)


def _describe_sql(table: str) -> str:
    return _union([
        f"SELECT '{c}' AS column_name, COUNT({c}) AS count, AVG({c}) AS mean, "
        f"STDDEV_SAMP({c}) AS stddev, CAST(MIN({c}) AS DOUBLE) AS min, "
        f"QUANTILE_CONT({c}, 0.25) AS q25, QUANTILE_CONT({c}, 0.5) AS q50, "
        f"QUANTILE_CONT({c}, 0.75) AS q75, CAST(MAX({c}) AS DOUBLE) AS max FROM {table}"
        for c in _numeric(table)])


def _distinct_sql(table: str) -> str:
    return _union([
        f"SELECT '{f.name}' AS column_name, COUNT(DISTINCT {f.name}) AS distinct_values, "
        f"COUNT(*) FILTER (WHERE {f.name} IS NULL) > 0 AS has_null FROM {table}"
        for f in _cols(table).fields])


def _value_counts_sql(table: str) -> str:
    return _union([
        f"SELECT '{c}' AS column_name, {c} AS value, COUNT(*) AS count, "
        f"COUNT(*) / SUM(COUNT(*)) OVER () AS share FROM {table} GROUP BY {c}"
        for c in _strings(table)])


def _target_mean_sql(table: str, label: str) -> str:
    return _union([
        f"SELECT '{c}' AS column_name, {c} AS level, COUNT(*) AS rows, "
        f"AVG(CAST({label} AS DOUBLE)) AS target_mean FROM {table} GROUP BY {c}"
        for c in _strings(table, skip_first=True)])


def _fence_cte(table: str) -> str:
    return _union([
        f"SELECT '{c}' AS column_name, QUANTILE_CONT({c}, 0.25) AS q1, "
        f"QUANTILE_CONT({c}, 0.5) AS median, QUANTILE_CONT({c}, 0.75) AS q3 FROM {table}"
        for c in _numeric(table)])


def _long_sql(table: str) -> str:
    return _union([f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS value FROM {table} "
                   f"WHERE {c} IS NOT NULL" for c in _numeric(table)])


def _iqr_sql(table: str) -> str:
    return f"""
WITH q AS ({_fence_cte(table)}),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q),
v AS ({_long_sql(table)})
SELECT f.column_name, q1, q3, lower_fence, upper_fence,
       COUNT(*) FILTER (WHERE v.value < lower_fence OR v.value > upper_fence) AS outliers
FROM f JOIN v ON v.column_name = f.column_name
GROUP BY f.column_name, q1, q3, lower_fence, upper_fence
"""


def _box_sql(table: str) -> str:
    return f"""
WITH q AS ({_fence_cte(table)}),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q),
v AS ({_long_sql(table)})
SELECT f.column_name, q1, median, q3,
       MIN(v.value) FILTER (WHERE v.value >= lo AND v.value <= hi) AS whisker_low,
       MAX(v.value) FILTER (WHERE v.value >= lo AND v.value <= hi) AS whisker_high,
       COUNT(*) FILTER (WHERE v.value < lo OR v.value > hi) AS outliers
FROM f JOIN v ON v.column_name = f.column_name
GROUP BY f.column_name, q1, median, q3
"""


def _bin_sql(value: str, low: str, high: str, bins: int) -> str:
    """One more than the number of inner bin edges that a value reaches."""
    reached = " + ".join(f"CAST({value} >= {low} + {i} * (({high} - {low}) / {bins}) AS INTEGER)" for i in range(1, bins))
    return f"CASE WHEN {high} = {low} THEN 1 ELSE 1 + {reached} END"


def _histogram_sql(table: str, bins: int = 20) -> str:
    return f"""
WITH v AS ({_long_sql(table)}),
r AS (SELECT column_name, MIN(value) AS lo0, MAX(value) AS hi0 FROM v GROUP BY 1),
b AS (SELECT v.column_name,
        {_bin_sql("value", "lo0", "hi0", bins)} AS bin
      FROM v JOIN r ON r.column_name = v.column_name),
c AS (SELECT column_name, bin, COUNT(*) AS count FROM b GROUP BY 1, 2),
g AS (SELECT column_name, lo0, hi0, UNNEST(RANGE(1, {bins + 1})) AS bin FROM r)
SELECT g.column_name, CAST(g.bin AS INTEGER) AS bin,
       lo0 + (g.bin - 1) * ((hi0 - lo0) / {bins}) AS lo, lo0 + g.bin * ((hi0 - lo0) / {bins}) AS hi,
       COALESCE(c.count, 0) AS count
FROM g LEFT JOIN c ON c.column_name = g.column_name AND c.bin = g.bin
"""


def _pair_grid_sql(table: str, label: str, bins: int) -> str:
    cols = _numeric(table, exclude=(label,))
    ranges = ", ".join(f"MIN(CAST({c} AS DOUBLE)) AS lo_{c}, MAX(CAST({c} AS DOUBLE)) AS hi_{c}"
                       for c in cols)

    def bin_of(c):
        return _bin_sql(f"CAST(t.{c} AS DOUBLE)", f"lo_{c}", f"hi_{c}", bins)

    def edge(c, b, offset):
        return f"lo_{c} + ({b} - 1 + {offset}) * (hi_{c} - lo_{c}) / {bins}"

    parts = []
    for i, x in enumerate(cols):
        for y in cols[i + 1:]:
            parts.append(
                f"SELECT '{x}' AS feature_x, '{y}' AS feature_y, {label}, bin_x, bin_y, "
                f"{edge(x, 'bin_x', 0)} AS x_low, {edge(x, 'bin_x', 1)} AS x_high, "
                f"{edge(y, 'bin_y', 0)} AS y_low, {edge(y, 'bin_y', 1)} AS y_high, COUNT(*) AS count "
                f"FROM (SELECT t.{label}, {bin_of(x)} AS bin_x, {bin_of(y)} AS bin_y, r.* "
                f"FROM {table} t, r WHERE t.{x} IS NOT NULL AND t.{y} IS NOT NULL) "
                f"GROUP BY ALL")
    return f"WITH r AS (SELECT {ranges} FROM {table})\n" + "\nUNION ALL\n".join(
        f"SELECT feature_x, feature_y, {label}, bin_x, bin_y, x_low, x_high, y_low, y_high, count "
        f"FROM ({q})" for q in parts)


def _quantiles_sql(table: str, columns: list[str], probs: list[float]) -> str:
    return _union([f"SELECT '{c}' AS column_name, {p} AS p, QUANTILE_CONT({c}, {p}) AS value "
                   f"FROM {table}" for c in columns for p in probs])


def _corr_sql(table: str) -> str:
    cols = _numeric(table)
    return _union([
        f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN REGR_COUNT({a}, {b}) >= 2 THEN "
        f"REGR_SXY({a}, {b}) / NULLIF(SQRT(REGR_SXX({a}, {b}) * REGR_SYY({a}, {b})), 0) END "
        f"AS correlation FROM {table}" for a in cols for b in cols])


def _target_corr_sql(table: str, label: str) -> str:
    feats = _numeric(table, exclude=(label,))
    body = _union([
        f"SELECT '{c}' AS feature, REGR_SXY({label}, {c}) / NULLIF(SQRT(REGR_SXX({label}, {c}) "
        f"* REGR_SYY({label}, {c})), 0) AS correlation FROM {table}" for c in feats])
    return (f"SELECT feature, correlation, CAST(ROW_NUMBER() OVER (ORDER BY correlation DESC "
            f"NULLS LAST, feature) AS INTEGER) AS rank FROM ({body})")


TABLE_OVERVIEW_SQL = _overview_sql(PROFILE_TABLE)
NULL_PROFILE_SQL = _null_sql(PROFILE_TABLE)
DESCRIBE_NUMERIC_SQL = _describe_sql(PROFILE_TABLE)
DUPLICATE_ROWS_SQL = (f"SELECT '{PROFILE_TABLE}' AS table_name, COUNT(*) AS row_count, "
                      f"COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {PROFILE_TABLE}))"
                      f" AS duplicate_rows FROM {PROFILE_TABLE}")
DISTINCT_COUNTS_SQL = _distinct_sql(PROFILE_TABLE)
VALUE_COUNTS_SQL = _value_counts_sql(PROFILE_TABLE)
TARGET_MEAN_BY_CATEGORY_SQL = _target_mean_sql(TARGET_MEAN_TABLE, TARGET_MEAN_LABEL)
IQR_OUTLIERS_SQL = _iqr_sql(PROFILE_TABLE)
BOX_STATS_SQL = _box_sql(PROFILE_TABLE)
HISTOGRAM_BINS_SQL = _histogram_sql(PROFILE_TABLE)
QUANTILES_SQL = _quantiles_sql(QUANTILE_TABLE, QUANTILE_COLUMNS, QUANTILE_PROBS)
HISTOGRAM_WIDTH_SQL = (f"SELECT CAST(CEIL({WIDTH_COLUMN} / {WIDTH} - 0.5) * {WIDTH} AS DOUBLE) "
                       f"AS center, COUNT(*) AS count FROM {WIDTH_TABLE} WHERE {WIDTH_COLUMN} "
                       f"IS NOT NULL GROUP BY 1")
CORRELATION_MATRIX_SQL = _corr_sql(CORRELATION_TABLE)
PAIR_GRID_SQL = _pair_grid_sql(PAIR_TABLE, PAIR_LABEL, PAIR_BINS)
TARGET_CORRELATION_SQL = _target_corr_sql(TARGET_CORR_TABLE, TARGET_CORR_LABEL)
CROSSTAB_SQL = _union([f"""
SELECT '{CROSSTAB_A}' AS a_column, '{b}' AS b_column, CAST(x.v AS VARCHAR) AS a_value, CAST(y.v AS VARCHAR) AS b_value,
       (SELECT count(*) FROM {CROSSTAB_TABLE} WHERE {CROSSTAB_A} IS NOT DISTINCT FROM x.v AND {b} IS NOT DISTINCT FROM y.v) AS count
FROM (SELECT DISTINCT {CROSSTAB_A} AS v FROM {CROSSTAB_TABLE}) x, (SELECT DISTINCT {b} AS v FROM {CROSSTAB_TABLE}) y
""" for b in CROSSTAB_OTHERS])
SURVIVAL_RATE_BY_GROUP_SQL = _union([
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS level, COUNT(*) AS n, "
    f"AVG(survived) AS rate, "
    f"CASE WHEN COUNT(*) >= 2 THEN AVG(survived) - 1.96 * STDDEV_SAMP(survived) / SQRT(COUNT(*)) "
    f"END AS ci_low, "
    f"CASE WHEN COUNT(*) >= 2 THEN AVG(survived) + 1.96 * STDDEV_SAMP(survived) / SQRT(COUNT(*)) "
    f"END AS ci_high FROM passengers WHERE survived IS NOT NULL GROUP BY {c}"
    for c in ["sex", "pclass"]])
DUPLICATE_KEYS_SQL = ("SELECT CAST(product_id AS VARCHAR) AS key_value, COUNT(*) AS occurrences "
                      "FROM products GROUP BY product_id HAVING COUNT(*) > 1")
PATIENT_PLAUSIBILITY_FILTER_SQL = ("SELECT * FROM patients WHERE creatinine_phosphokinase <= 3500 "
                                   "AND platelets <= 600000 AND serum_sodium >= 120")
DATA_QUALITY_CHECKS_SQL = """
SELECT 'orders_missing_customer' AS check_name, COUNT(*) FILTER (WHERE customer_id IS NULL) AS value
FROM shop_orders
UNION ALL SELECT 'orders_repeated_id', COUNT(*) FROM (SELECT order_id FROM shop_orders
  GROUP BY order_id HAVING COUNT(*) > 1)
UNION ALL SELECT 'products_repeated_id', COUNT(*) FROM (SELECT product_id FROM products
  GROUP BY product_id HAVING COUNT(*) > 1)
UNION ALL SELECT 'lines_negative', COUNT(*) FILTER (WHERE quantity < 0 OR unit_price < 0)
  FROM order_lines
UNION ALL SELECT 'lines_orphan', COUNT(*) FROM order_lines l
  WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = l.order_id)
UNION ALL SELECT 'lines_repeated_row', (SELECT COUNT(*) FROM order_lines)
  - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_lines))
UNION ALL SELECT 'orders_late', COUNT(*) FILTER (WHERE loaded_at >
  CAST(order_date AS TIMESTAMPTZ) + INTERVAL 2 DAY) FROM shop_orders
UNION ALL SELECT 'first_order_date', CAST(MIN(order_date) - DATE '1970-01-01' AS BIGINT)
  FROM shop_orders
UNION ALL SELECT 'last_order_date', CAST(MAX(order_date) - DATE '1970-01-01' AS BIGINT)
  FROM shop_orders
"""
