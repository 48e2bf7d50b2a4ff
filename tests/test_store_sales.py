"""Store sales series jobs against SQL, NumPy, and a forecast backtest."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from quarry.plans import store_forecast as sf
from quarry.plans import store_sales as ss
from quarry.sources.tables import Tables
from tests.oracle import check_against_sql

CASES = [
    (ss.run_daily_total_sales, ss.DAILY_TOTAL_SALES_SQL),
    (ss.run_series_gap_fill, ss.SERIES_GAP_FILL_SQL),
    (ss.run_linear_trend, ss.LINEAR_TREND_SQL),
    (ss.run_lag_regression, ss.LAG_REGRESSION_SQL),
    (ss.run_moving_average_trend, ss.MOVING_AVERAGE_TREND_SQL),
    (ss.run_weekly_profile, ss.WEEKLY_PROFILE_SQL),
    (ss.run_holiday_features, ss.HOLIDAY_FEATURES_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_series_job_matches_sql(spark, sf_small, odd_dir, run, sql):
    check_against_sql(run(spark, sf_small), sql, sf_small)
    check_against_sql(run(spark, odd_dir), sql, odd_dir)


def _family_frame(spark, sf_small):
    return ss.family_series(Tables(spark, sf_small).store_daily).toPandas()


def _seasonal_x(t, dates):
    dates = pd.to_datetime(pd.Series(dates))
    cols = [np.ones(len(t)), t]
    cols += [((t - 1) % 7 == j).astype(float) for j in range(1, 7)]
    for k in range(1, 5):
        a = 2 * np.pi * k * (dates.dt.day.to_numpy() - 1) / dates.dt.days_in_month.to_numpy()
        cols += [np.sin(a), np.cos(a)]
    return np.column_stack(cols)


def test_seasonal_and_cubic_fits_match_numpy(spark, sf_small):
    fam = _family_frame(spark, sf_small)
    seasonal = ss.run_seasonal_forecast(spark, sf_small).toPandas()
    cubic = ss.run_polynomial_forecast(spark, sf_small).toPandas()
    for name, g in list(fam.groupby("family"))[:3]:
        g = g.sort_values("t")
        t = g["t"].to_numpy(float)
        y = g["sales"].to_numpy(float)
        x = _seasonal_x(t, g["sale_date"])
        want = x @ np.linalg.lstsq(x, y, rcond=None)[0]
        got = seasonal[(seasonal.family == name) & ~seasonal.is_forecast].sort_values("sale_date")
        assert np.allclose(got["value"].to_numpy(), want, rtol=1e-6, atol=1e-6 * np.abs(y).max())
        assert (seasonal[(seasonal.family == name)].is_forecast.sum()) == 90
        xc = np.column_stack([t ** 0, t, t ** 2, t ** 3])
        want_c = xc @ np.linalg.lstsq(xc, y, rcond=None)[0]
        got_c = cubic[(cubic.family == name) & ~cubic.is_forecast].sort_values("sale_date")
        assert np.allclose(got_c["value"].to_numpy(), want_c, rtol=1e-6, atol=1e-5 * np.abs(y).max())
        future = cubic[(cubic.family == name) & cubic.is_forecast].sort_values("sale_date")
        assert future["sale_date"].iloc[0] == g["sale_date"].iloc[-1] + dt.timedelta(days=1)


def test_residuals_orthogonal_to_design(spark, sf_small):
    res = ss.run_deseasonalize(spark, sf_small).toPandas()
    name, g = next(iter(res.groupby("family")))
    g = g.sort_values("sale_date")
    t = np.arange(1, len(g) + 1, dtype=float)
    x = _seasonal_x(t, g["sale_date"])
    assert np.allclose(x.T @ g["residual"].to_numpy(), 0, atol=1e-6 * np.abs(g["sales"]).sum())


def test_periodogram_matches_direct_sums(spark):
    days = [dt.date(2020, 1, 1) + dt.timedelta(days=i) for i in range(71)]
    ys = [3 * math.cos(2 * math.pi * i / 7) + 0.05 * i + (i % 3) for i in range(71)]
    rows = [("F", d, i + 1, ys[i]) for i, d in enumerate(days)]
    df = spark.createDataFrame(rows, "family string, sale_date date, t int, sales double")
    got = {round(r.frequency, 9): r.power for r in ss.periodogram(df).collect()}
    n = len(ys)
    t = np.arange(1, n + 1, dtype=float)
    y = np.array(ys)
    x = y - np.polyval(np.polyfit(t, y, 1), t)
    assert len(got) == n // 2 + 1
    for k in range(n // 2 + 1):
        c = np.sum(x * np.cos(2 * np.pi * k * (t - 1) / n))
        s_ = np.sum(x * np.sin(2 * np.pi * k * (t - 1) / n))
        scale = 1.0 if k == 0 else 2.0
        assert math.isclose(got[round(k / n, 9)], scale * (c * c + s_ * s_) / n ** 2,
                            rel_tol=1e-6, abs_tol=1e-9)


def test_periodogram_pure_tone_without_trend(spark):
    days = [dt.date(2020, 1, 1) + dt.timedelta(days=i) for i in range(70)]
    rows = [("F", d, i + 1, 3 * math.cos(2 * math.pi * i / 7)) for i, d in enumerate(days)]
    df = spark.createDataFrame(rows, "family string, sale_date date, t int, sales double")
    got = {round(r.frequency, 6): r.power for r in ss.periodogram(df).collect()}
    assert math.isclose(got[round(1 / 7, 6)], 4.5, rel_tol=1e-2)


def test_gap_fill_carries_neighbours(spark):
    d = lambda i: dt.date(2020, 1, i)
    df = spark.createDataFrame([(1, "A", d(2), 2.0), (1, "A", d(4), 5.0), (1, "B", d(1), 1.0)],
                               "store_nbr int, family string, sale_date date, sales double")
    got = {(r.family, r.sale_date.day): (r.sales, r.filled)
           for r in ss.series_gap_fill(df).collect()}
    assert got == {("A", 2): (2.0, False), ("A", 3): (2.0, True), ("A", 4): (5.0, False),
                   ("B", 1): (1.0, False)}


def test_holiday_regression_runs_per_family(spark, sf_small):
    out = ss.run_holiday_regression(spark, sf_small)
    fam = _family_frame(spark, sf_small)
    assert out.count() == len(fam)


def test_forecast_backtest_beats_recent_mean(spark, sf_small):
    t = Tables(spark, sf_small)
    kept, asks, truth = sf.backtest_split(t.store_daily)
    pred = sf.forecast_requests(kept, asks, t.holidays).toPandas()
    truth = truth.toPandas()
    assert len(pred) == len(truth) and pred["sales"].ge(0).all()
    both = truth.merge(pred, on="id", suffixes=("", "_pred"))
    kept_pd = kept.toPandas()
    last = kept_pd["sale_date"].max()
    recent = kept_pd[kept_pd["sale_date"] > last - dt.timedelta(days=14)]
    base = recent.groupby(["store_nbr", "family"])["sales"].mean().rename("base").reset_index()
    both = both.merge(base, on=["store_nbr", "family"])

    def rmsle(a, b):
        return float(np.sqrt(np.mean((np.log1p(a) - np.log1p(b)) ** 2)))
    assert rmsle(both["sales_pred"], both["sales"]) < rmsle(both["base"], both["sales"])


def test_forecast_covers_every_request(spark, sf_small):
    out = sf.run_store_sales_forecast(spark, sf_small).toPandas()
    asks = Tables(spark, sf_small).store_requests.toPandas()
    assert sorted(out["id"]) == sorted(asks["id"])
    assert np.isfinite(out["sales"]).all() and (out["sales"] >= 0).all()


def test_a_series_that_ended_early_gets_a_forecast(spark):
    day = lambda i: dt.date(2020, 1, 1) + dt.timedelta(days=i)
    schema = "id bigint, sale_date date, store_nbr int, family string, sales double, onpromotion bigint"
    history = [(i, day(i), 1, "A", 40.0 + i % 7, 0) for i in range(200)] + [(1000 + i, day(i), 2, "A", 5.0, 0) for i in range(400)]
    history += [(2000 + i, day(i), 3, "A", 0.0 if i > 360 else 9.0, 0) for i in range(400)]
    asks = [(i, day(400 + i), store, "A", 0) for i, store in enumerate([1, 2, 3])]
    holidays = spark.createDataFrame([], "holiday_date date, holiday_type string, locale string, transferred boolean")
    got = {r["id"]: r["sales"] for r in sf.forecast_requests(
        spark.createDataFrame(history, schema),
        spark.createDataFrame(asks, "id bigint, sale_date date, store_nbr int, family string, onpromotion bigint"), holidays).collect()}
    assert 35 < got[0] < 52 and 4.5 < got[1] < 5.5 and got[2] == 0
