"""The backtest gives what the forecast job would have given at each cutoff."""

import math

import pytest
from pyspark.sql import functions as F

from quarry.plans import forecast_backtest as b
from quarry.plans.store_forecast import forecast_requests
from quarry.sources.tables import Tables


def test_forecasts_equal_a_fit_at_each_cutoff(spark, sf_tiny):
    t = Tables(spark, sf_tiny)
    history = t.store_daily.where("family in ('GROCERY I', 'BREAD/BAKERY', 'BABY CARE', 'PRODUCE')")
    history = history if not history.isEmpty() else t.store_daily.where("id % 7 < 9")
    found = b.backtest_forecasts(history, t.holidays).cache()
    last = history.agg(F.max("sale_date")).first()[0]
    for number in (1, 2, 3, 4):
        cutoff = F.date_sub(F.lit(last), 16 * number)
        after = history.where((F.col("sale_date") > cutoff) & (F.col("sale_date") <= F.date_add(cutoff, 16)))
        fitted = forecast_requests(history.where(F.col("sale_date") <= cutoff), after.drop("sales"), t.holidays)
        expected = dict(fitted.collect())
        got = dict(found.where(F.col("cutoff_date") == cutoff).select("id", "forecast").collect())
        assert got.keys() == expected.keys() and expected
        assert all(math.isclose(got[i], expected[i], rel_tol=1e-5, abs_tol=1e-6) for i in got)


def test_the_model_beats_the_naive_forecast(spark, sf_small):
    rows = b.run_store_forecast_backtest(spark, sf_small).collect()
    assert len({r.cutoff_date for r in rows}) == 4
    total = sum(r.forecasts for r in rows)
    model, naive = (math.sqrt(sum(r[c] ** 2 * r.forecasts for r in rows) / total) for c in ("model_error", "naive_error"))
    assert model < naive


def test_short_negative_and_late_series(spark):
    day = lambda i: f"date_add(date'2023-01-01', {i})"
    rows = [(i, 1, "a", -5.0 if i % 2 else 4.0) for i in range(100)] + [(200 + i, 2, "a", 3.0) for i in range(90, 100)] + [(400, 3, "b", 2.0)]
    days = {i: i if i < 100 else i - 200 for i, *_ in rows} | {400: 10}
    history = spark.createDataFrame(rows, "id bigint, store_nbr int, family string, sales double")
    dates = spark.createDataFrame(list(days.items()), "id bigint, day int")
    history = history.join(dates, "id").selectExpr("*", "date_add(date'2023-01-01', day) as sale_date", "cast(null as bigint) as onpromotion").drop("day")
    holidays = spark.createDataFrame([], "holiday_date date, holiday_type string, locale string, locale_name string, description string, transferred boolean")
    found = b.backtest_forecasts(history, holidays).collect()
    assert len(found) == 64 + 10 and all(r.forecast >= 0 and r.sales >= 0 for r in found)
    late = [r for r in found if r.id >= 200]
    assert all(r.forecast == 0 and r.naive == 0 for r in late)
    first = next(r for r in found if r.id == 84)
    assert first.naive == pytest.approx(2.0)
    assert b.backtest_forecasts(history.limit(0), holidays).count() == 0
