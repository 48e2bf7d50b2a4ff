"""Profiles and statistics against SQL, NumPy and hand-worked cases."""

import math

import numpy as np
import pytest

from quarry.plans import profiling as pf
from quarry.operators import profiling as prof
from quarry.operators.ranking import exact_quantiles
from tests.oracle import check_against_sql

CASES = [
    (pf.run_table_overview, pf.TABLE_OVERVIEW_SQL),
    (pf.run_null_profile, pf.NULL_PROFILE_SQL),
    (pf.run_describe_numeric, pf.DESCRIBE_NUMERIC_SQL),
    (pf.run_duplicate_rows, pf.DUPLICATE_ROWS_SQL),
    (pf.run_distinct_counts, pf.DISTINCT_COUNTS_SQL),
    (pf.run_value_counts, pf.VALUE_COUNTS_SQL),
    (pf.run_target_mean_by_category, pf.TARGET_MEAN_BY_CATEGORY_SQL),
    (pf.run_iqr_outliers, pf.IQR_OUTLIERS_SQL),
    (pf.run_box_stats, pf.BOX_STATS_SQL),
    (pf.run_histogram_bins, pf.HISTOGRAM_BINS_SQL),
    (pf.run_quantiles, pf.QUANTILES_SQL),
    (pf.run_histogram_width, pf.HISTOGRAM_WIDTH_SQL),
    (pf.run_correlation_matrix, pf.CORRELATION_MATRIX_SQL),
    (pf.run_target_correlation, pf.TARGET_CORRELATION_SQL),
    (pf.run_crosstab, pf.CROSSTAB_SQL),
    (pf.run_pair_grid, pf.PAIR_GRID_SQL),
    (pf.run_survival_rate_by_group, pf.SURVIVAL_RATE_BY_GROUP_SQL),
    (pf.run_duplicate_keys, pf.DUPLICATE_KEYS_SQL),
    (pf.run_patient_plausibility_filter, pf.PATIENT_PLAUSIBILITY_FILTER_SQL),
    (pf.run_data_quality_checks, pf.DATA_QUALITY_CHECKS_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_profile_matches_sql(spark, sf_small, odd_dir, run, sql):
    check_against_sql(run(spark, sf_small), sql, sf_small)
    check_against_sql(run(spark, odd_dir), sql, odd_dir)


def test_quantiles_interpolate(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 3.0), ("a", 4.0), ("a", None)],
                               "k string, v double")
    got = {r.p: r.v for r in exact_quantiles(df, "k", "v", [0.25, 0.5, 0.75]).collect()}
    assert got == {0.25: 1.75, 0.5: 2.5, 0.75: 3.25}


def test_quantiles_survive_repartition(spark):
    rng = np.random.default_rng(1)
    vals = rng.normal(size=3000)
    df = spark.createDataFrame([("x", float(v)) for v in vals], "k string, v double")
    for parts in (1, 7):
        got = {r.p: r.v for r in exact_quantiles(df.repartition(parts), "k", "v",
                                                 [0.1, 0.5, 0.99]).collect()}
        for p, v in got.items():
            assert math.isclose(v, float(np.quantile(vals, p)), rel_tol=1e-12, abs_tol=1e-12)


def test_iqr_fences_and_outlier(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate([1, 2, 3, 4, 100])],
                               "id int, x double")
    row = prof.iqr_outliers(df, ["x"]).collect()[0]
    assert (row.lower_fence, row.upper_fence, row.outliers) == (-1.0, 7.0, 1)


def test_histogram_counts_ignore_null(spark):
    df = spark.createDataFrame([(1, 0.0), (2, 5.0), (3, 10.0), (4, None)], "id int, x double")
    got = {r.bin: r["count"] for r in prof.histogram(df, ["x"], 2).collect()}
    assert got == {1: 1, 2: 2}


def test_constant_column_correlation_is_null(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    got = {(r.col_a, r.col_b): r.correlation for r in prof.correlation_pairs(df, ["a", "b"]).collect()}
    assert got[("a", "b")] is None and got[("b", "b")] is None and got[("a", "a")] == 1.0


def test_yates_statistic_on_known_table(spark):
    # made-up 2x2 table [[20, 10], [10, 20]] as rows
    rows = ([(1, 1)] * 20 + [(1, 0)] * 10 + [(0, 1)] * 10 + [(0, 0)] * 20)
    df = spark.createDataFrame(rows, "y int, f int")
    row = pf.chi_square_binary(df, "y", ["f"]).collect()[0]
    assert math.isclose(row.statistic, 5.4, rel_tol=1e-9)
    assert math.isclose(row.p_value, math.erfc(math.sqrt(5.4 / 2)), rel_tol=1e-9)
    plain = pf.chi_square_levels(df, "y", ["f"]).collect()[0]
    assert math.isclose(plain.statistic, 20 / 3, rel_tol=1e-9) and plain.dof == 1


def test_density_matches_numpy(spark):
    vals = [1.0, 2.0, 2.0, 3.5, 7.0, None]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = sorted(pf.density_curve(df, "x").collect(), key=lambda r: r.point)
    v = np.array([x for x in vals if x is not None])
    h = v.std(ddof=1) * len(v) ** -0.2
    grid = np.linspace(v.min() - 3 * h, v.max() + 3 * h, 200)
    dens = np.exp(-0.5 * ((grid[:, None] - v[None, :]) / h) ** 2).sum(1) / (len(v) * h * np.sqrt(2 * np.pi))
    assert len(got) == 200
    assert np.allclose([r.density for r in got], dens, rtol=1e-9)
    assert np.allclose([r.x for r in got], grid, rtol=1e-9)


def test_density_by_class_stacks_to_total(spark, sf_small):
    out = pf.run_density_by_class(spark, sf_small).toPandas()
    top = out.groupby("point")["stacked"].max()
    total = out.groupby("point")["density"].sum()
    assert np.allclose(top.sort_index(), total.sort_index())


def test_pair_grid_cells_sum_to_rows_with_both_values(spark):
    rows = [(1, 0.0, 5.0, 0), (2, 10.0, 5.0, 0), (3, 5.0, None, 1), (4, 10.0, 5.0, 1),
            (5, 2.4, 5.0, 1)]
    df = spark.createDataFrame(rows, "id int, x double, y double, k int")
    got = {(r.bin_x, r.bin_y, r.k): (r["count"], r.x_low, r.x_high)
           for r in prof.pair_grid(df, ["x", "y"], "k", bins=4).collect()}
    # y is constant, so every y value is in bin 1; x = 10 is the maximum, in the last bin
    assert got == {(1, 1, 0): (1, 0.0, 2.5), (4, 1, 0): (1, 7.5, 10.0),
                   (4, 1, 1): (1, 7.5, 10.0), (1, 1, 1): (1, 0.0, 2.5)}
