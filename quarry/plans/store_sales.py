"""Grocery store sales: daily totals, gap filling, trend and seasonal models,
spectra, holiday features and the 16-day store forecast.

Family series are daily totals over all stores: one row per (family, date),
so their length is set by the calendar, not by the number of stores. Fits run
per series in ``applyInPandas`` (NumPy least squares), in parallel over
families or over (store, family) pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.joins import attach_row, broadcast_if_small
from quarry.operators.timeseries import (calendar_parts, cubic_design, fill_calendar_gaps,
                                         future_dates, least_squares_fit, number_dates,
                                         seasonal_design)
from quarry.sources.tables import Tables

HORIZON = 90
HOLIDAY_ROWS_BOUND = 100_000


# ------------------------------------------------------------------------------ series

def daily_total_sales(daily: DataFrame) -> DataFrame:
    """Total sales and number of rows per day."""
    return daily.groupBy("sale_date").agg(F.sum("sales").alias("total_sales"),
                                          F.count(F.lit(1)).alias("series"))


def family_series(daily: DataFrame) -> DataFrame:
    """Daily total sales per family, dates numbered from 1 within each family."""
    totals = daily.groupBy("family", "sale_date").agg(F.sum("sales").alias("sales"))
    return number_dates(totals, ["family"], "sale_date")


def series_gap_fill(daily: DataFrame) -> DataFrame:
    """Every store and family series on a full daily calendar, gaps carried over."""
    return fill_calendar_gaps(daily.select("store_nbr", "family", "sale_date", "sales"),
                              ["store_nbr", "family"], "sale_date", "sales")


def linear_trend(series: DataFrame) -> DataFrame:
    """Per-family least-squares line on t, with fitted values on every date."""
    coef = series.groupBy("family").agg(F.regr_slope("sales", "t").alias("slope"),
                                        F.regr_intercept("sales", "t").alias("intercept"))
    return (series.join(coef, "family")
            .select("family", "sale_date", "t", "sales",
                    (F.col("intercept") + F.col("slope") * F.col("t")).alias("trend")))


def lag_regression(series: DataFrame) -> DataFrame:
    """One-step autoregression per family on the previous row's value."""
    lagged = series.withColumn("lag_1", F.lag("sales").over(
        Window.partitionBy("family").orderBy("t"))).where(F.col("lag_1").isNotNull())
    varying = F.var_pop("lag_1") > 0
    return lagged.groupBy("family").agg(
        F.when(varying, F.regr_slope("sales", "lag_1")).alias("slope"),
        F.when(varying, F.regr_intercept("sales", "lag_1")).alias("intercept"),
        F.count(F.lit(1)).alias("n"))


def moving_average(series: DataFrame, width: int = 365, min_rows: int = 183) -> DataFrame:
    """Centred moving average over ``width`` rows, NULL with fewer than ``min_rows``."""
    half = width // 2
    w = Window.partitionBy("family").orderBy("t").rowsBetween(-half, half)
    return series.select("family", "sale_date",
                         F.when(F.count("sales").over(w) >= min_rows, F.avg("sales").over(w))
                         .alias("moving_average"))


def weekly_profile(daily: DataFrame) -> DataFrame:
    """Mean sales of each date keyed by ISO year, ISO week and weekday."""
    means = daily.groupBy("sale_date").agg(F.avg("sales").alias("mean_sales"))
    return means.select(*calendar_parts("sale_date"), "mean_sales")


# ------------------------------------------------------------------------------ per-family fits

_FIT_SCHEMA = "family string, sale_date date, is_forecast boolean, value double"


def _fit_and_extend(kind: str, horizon: int):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("t")
        t = pdf["t"].to_numpy(dtype=float)
        y = pdf["sales"].to_numpy(dtype=float)
        n = len(t)
        future = future_dates(pdf["sale_date"].iloc[-1], horizon)
        t_future = t[-1] + np.arange(1, horizon + 1, dtype=float)
        if kind == "cubic":
            x_hist, x_future = cubic_design(t, n), cubic_design(t_future, n)
        else:
            x_hist = seasonal_design(t, pdf["sale_date"])
            x_future = seasonal_design(t_future, future)
        coef = least_squares_fit(x_hist, y)
        family = pdf["family"].iloc[0]
        hist = pd.DataFrame({"family": family, "sale_date": pd.to_datetime(pdf["sale_date"]).dt.date,
                             "is_forecast": False, "value": x_hist @ coef})
        ahead = pd.DataFrame({"family": family, "sale_date": future.dt.date,
                              "is_forecast": True, "value": x_future @ coef})
        return pd.concat([hist, ahead], ignore_index=True)
    return fit


def polynomial_forecast(series: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Cubic time trend per family, fitted in sample and extended ``horizon`` days."""
    return (series.select("family", "sale_date", "t", "sales").groupBy("family")
            .applyInPandas(_fit_and_extend("cubic", horizon), _FIT_SCHEMA))


def seasonal_forecast(series: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Trend, weekday and monthly Fourier model per family, plus ``horizon`` days ahead."""
    return (series.select("family", "sale_date", "t", "sales").groupBy("family")
            .applyInPandas(_fit_and_extend("seasonal", horizon), _FIT_SCHEMA))


def deseasonalize(series: DataFrame) -> DataFrame:
    """Sales, seasonal-model fit and residual per family and history date."""
    fitted = seasonal_forecast(series, horizon=1).where(~F.col("is_forecast"))
    return (series.join(fitted.select("family", "sale_date", F.col("value").alias("fitted")),
                        ["family", "sale_date"])
            .select("family", "sale_date", "sales", "fitted",
                    (F.col("sales") - F.col("fitted")).alias("residual")))


def _power_spectrum(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("t")
    t = pdf["t"].to_numpy(dtype=float)
    y = pdf["sales"].to_numpy(dtype=float)
    n = len(y)
    x_design = np.column_stack([np.ones(n), t])
    x = y - x_design @ least_squares_fit(x_design, y)
    spec = np.fft.rfft(x)
    k = np.arange(len(spec))
    power = 2.0 * (spec.real ** 2 + spec.imag ** 2) / n ** 2
    power[0] /= 2.0
    if n % 2 == 0:
        power[-1] /= 2.0
    return pd.DataFrame({"family": pdf["family"].iloc[0], "frequency": k / n, "power": power})


def periodogram(series: DataFrame) -> DataFrame:
    """Power at frequencies k/N of each family's linearly detrended totals (via FFT)."""
    return (series.select("family", "t", "sales").groupBy("family")
            .applyInPandas(_power_spectrum, "family string, frequency double, power double"))


# ------------------------------------------------------------------------------ holidays

def holiday_features(holidays: DataFrame, daily: DataFrame) -> DataFrame:
    """National and regional, not transferred, holidays inside the sales history."""
    span = daily.agg(F.min("sale_date").alias("first"), F.max("sale_date").alias("last"))
    kept = (holidays.where(F.col("locale").isin("National", "Regional") & ~F.col("transferred"))
            .select("holiday_date", F.trim("description").alias("description")))
    return (attach_row(kept, span)
            .where(F.col("holiday_date").between(F.col("first"), F.col("last")))
            .select("holiday_date", "description").distinct()
            .withColumn("flag", F.lit(1)))


def _holiday_fit(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("t")
    t = pdf["t"].to_numpy(dtype=float)
    base = seasonal_design(t, pdf["sale_date"])
    names = sorted({d for ds in pdf["holidays"] for d in (ds if ds is not None else [])})
    flags = [np.array([1.0 if (ds is not None and name in ds) else 0.0
                       for ds in pdf["holidays"]]) for name in names]
    x = np.column_stack([base, *flags]) if flags else base
    y = pdf["sales"].to_numpy(dtype=float)
    fitted = x @ least_squares_fit(x, y)
    return pd.DataFrame({"family": pdf["family"], "sale_date": pdf["sale_date"], "fitted": fitted})


def holiday_regression(series: DataFrame, features: DataFrame) -> DataFrame:
    """Seasonal model plus one indicator per holiday description, fitted in sample.

    Holiday descriptions per date come from a fixed-size calendar, broadcast
    after a size check; each family's fit builds its indicator columns.
    """
    per_date = features.groupBy(F.col("holiday_date").alias("sale_date")).agg(
        F.collect_set("description").alias("holidays"))
    per_date = broadcast_if_small(per_date, HOLIDAY_ROWS_BOUND)
    joined = series.select("family", "sale_date", "t", "sales").join(per_date, "sale_date", "left")
    return joined.groupBy("family").applyInPandas(
        _holiday_fit, "family string, sale_date date, fitted double")


# ------------------------------------------------------------------------------ runners

def _series(spark: SparkSession, base_dir: str) -> DataFrame:
    return family_series(Tables(spark, base_dir).store_daily)


def run_daily_total_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_total_sales(Tables(spark, base_dir).store_daily)


def run_series_gap_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    return series_gap_fill(Tables(spark, base_dir).store_daily)


def run_linear_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return linear_trend(_series(spark, base_dir))


def run_lag_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    return lag_regression(_series(spark, base_dir))


def run_moving_average_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return moving_average(_series(spark, base_dir))


def run_weekly_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return weekly_profile(Tables(spark, base_dir).store_daily)


def run_polynomial_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return polynomial_forecast(_series(spark, base_dir))


def run_seasonal_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return seasonal_forecast(_series(spark, base_dir))


def run_deseasonalize(spark: SparkSession, base_dir: str) -> DataFrame:
    return deseasonalize(_series(spark, base_dir))


def run_periodogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return periodogram(_series(spark, base_dir))


def run_holiday_features(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return holiday_features(t.holidays, t.store_daily)


def run_holiday_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return holiday_regression(family_series(t.store_daily), holiday_features(t.holidays,
                                                                            t.store_daily))


# ------------------------------------------------------------------------------ SQL statements

_SERIES_SQL = """
WITH s AS (SELECT family, sale_date, SUM(sales) AS sales FROM store_daily GROUP BY 1, 2),
fs AS (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY family ORDER BY sale_date) AS INTEGER) AS t
       FROM s)
"""

DAILY_TOTAL_SALES_SQL = ("SELECT sale_date, SUM(sales) AS total_sales, COUNT(*) AS series "
                         "FROM store_daily GROUP BY sale_date")

SERIES_GAP_FILL_SQL = """
WITH b AS (SELECT store_nbr, family, MIN(sale_date) AS f, MAX(sale_date) AS l FROM store_daily
           GROUP BY 1, 2),
g AS (SELECT store_nbr, family, CAST(UNNEST(GENERATE_SERIES(f, l, INTERVAL 1 DAY)) AS DATE)
      AS sale_date FROM b),
j AS (SELECT g.*, d.sales FROM g LEFT JOIN store_daily d USING (store_nbr, family, sale_date))
SELECT store_nbr, family, sale_date,
  COALESCE(sales,
    LAST_VALUE(sales IGNORE NULLS) OVER (PARTITION BY store_nbr, family ORDER BY sale_date
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
    FIRST_VALUE(sales IGNORE NULLS) OVER (PARTITION BY store_nbr, family ORDER BY sale_date
      ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS sales,
  sales IS NULL AS filled
FROM j
"""

LINEAR_TREND_SQL = _SERIES_SQL + """
, c AS (SELECT family, REGR_SLOPE(sales, t) AS b, REGR_INTERCEPT(sales, t) AS a FROM fs GROUP BY 1)
SELECT fs.family, sale_date, t, sales, a + b * t AS trend FROM fs JOIN c USING (family)
"""

LAG_REGRESSION_SQL = _SERIES_SQL + """
, l AS (SELECT *, LAG(sales) OVER (PARTITION BY family ORDER BY t) AS lag_1 FROM fs)
SELECT family,
  CASE WHEN VAR_POP(lag_1) > 0 THEN REGR_SLOPE(sales, lag_1) END AS slope,
  CASE WHEN VAR_POP(lag_1) > 0 THEN REGR_INTERCEPT(sales, lag_1) END AS intercept,
  COUNT(*) AS n
FROM l WHERE lag_1 IS NOT NULL GROUP BY family
"""

MOVING_AVERAGE_TREND_SQL = _SERIES_SQL + """
SELECT family, sale_date,
  CASE WHEN COUNT(sales) OVER w >= 183 THEN AVG(sales) OVER w END AS moving_average
FROM fs WINDOW w AS (PARTITION BY family ORDER BY t ROWS BETWEEN 182 PRECEDING AND 182 FOLLOWING)
"""

WEEKLY_PROFILE_SQL = """
SELECT CAST(ISOYEAR(sale_date) AS INTEGER) AS iso_year, CAST(WEEK(sale_date) AS INTEGER) AS iso_week,
       CAST(ISODOW(sale_date) - 1 AS INTEGER) AS weekday, AVG(sales) AS mean_sales
FROM store_daily GROUP BY sale_date
"""

HOLIDAY_FEATURES_SQL = """
SELECT DISTINCT holiday_date, TRIM(description) AS description, 1 AS flag
FROM holidays
WHERE locale IN ('National', 'Regional') AND NOT transferred
  AND holiday_date BETWEEN (SELECT MIN(sale_date) FROM store_daily)
                       AND (SELECT MAX(sale_date) FROM store_daily)
"""
