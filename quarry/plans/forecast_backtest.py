"""The store sales forecast tested at past dates, against a naive forecast.

At each cutoff the forecast knows the sales up to that day and predicts the 16 days after it. The
sums that a least-squares fit needs only grow from one cutoff to the next, so one pass over a
series serves all of them: the days between two cutoffs are added once. Weights that halve with
age keep their ratios when the last day moves, which leaves the fit as if made at the cutoff.
"""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.joins import attach_row, broadcast_if_small
from quarry.plans.store_forecast import HALF_LIFE_DAYS, RIDGE, TREND_DAYS, ZERO_RUN_DAYS, national_holiday_dates
from quarry.session import scratch_path
from quarry.sources.tables import Tables

CUTOFFS = 4
HORIZON_DAYS = 16
NAIVE_DAYS = 14
FORECASTS = "cutoff_date date, id bigint, family string, forecast double, naive double, sales double"


def design(days: np.ndarray, weekdays: np.ndarray, promotions: np.ndarray, holidays: np.ndarray) -> np.ndarray:
    """One row per day: constant, trend in weeks, six weekdays, promoted items (log scale) and holiday."""
    columns = [np.ones(len(days)), days / 7.0, *[(weekdays == j).astype(float) for j in range(1, 7)],
               np.log1p(promotions), holidays]
    return np.column_stack(columns)


def backtest_series(series: pd.DataFrame) -> pd.DataFrame:
    """All forecasts of one store and family, with the naive ones."""
    dates = pd.to_datetime(series["sale_date"])
    series = series.assign(date=dates, age=(pd.to_datetime(series["last_date"]) - dates).dt.days).sort_values("age", ascending=False)
    age, sales = series["age"].to_numpy(), series["sales"].fillna(0).clip(lower=0).to_numpy(float)
    x = design(-age.astype(float), series["date"].dt.weekday.to_numpy(),
               series["onpromotion"].fillna(0).clip(lower=0).to_numpy(float), series["holiday"].fillna(0.0).to_numpy(float))
    weight = 0.5 ** (age / HALF_LIFE_DAYS)
    squares, products, done, found = np.zeros((x.shape[1],) * 2), np.zeros(x.shape[1]), 0, []
    for number in range(CUTOFFS, 0, -1):
        cutoff = number * HORIZON_DAYS  # days before the last date
        known = int(np.searchsorted(-age, -cutoff, side="right"))
        added = slice(done, known)
        squares += (x[added] * weight[added, None]).T @ x[added]
        products += (x[added] * weight[added, None]).T @ np.log1p(sales[added])
        done = known
        asked = slice(known, int(np.searchsorted(-age, -(cutoff - HORIZON_DAYS), side="right")))
        if asked.start == asked.stop:
            continue
        recent = sales[:known][age[:known] < cutoff + NAIVE_DAYS]
        forecast = np.zeros(asked.stop - asked.start)
        last = age[known - 1] if known else 0
        if known and sales[:known][age[:known] < last + ZERO_RUN_DAYS].any():
            penalty = RIDGE * squares[0, 0] * np.eye(len(products))
            penalty[0, 0] = 0.0
            rows = x[asked].copy()
            rows[:, 1] = np.minimum(rows[:, 1], (TREND_DAYS - last) / 7.0)
            forecast = np.expm1(rows @ np.linalg.solve(squares + penalty, products))
            forecast = np.where(np.isfinite(forecast), np.clip(forecast, 0.0, None), 0.0)
        part = series.iloc[asked]
        found.append(pd.DataFrame({
            "cutoff_date": (pd.to_datetime(part["last_date"]) - pd.Timedelta(days=cutoff)).dt.date, "id": part["id"], "family": part["family"],
            "forecast": forecast, "naive": recent.mean() if len(recent) else 0.0, "sales": sales[asked]}))
    names = [c.split()[0] for c in FORECASTS.split(", ")]
    return pd.concat(found)[names] if found else pd.DataFrame(columns=names)


def backtest_forecasts(history: DataFrame, holidays: DataFrame) -> DataFrame:
    """Forecasts of every row after each of the four cutoffs, which lie 16 days apart."""
    flags = broadcast_if_small(national_holiday_dates(holidays), 100_000)
    rows = attach_row(history.join(flags, "sale_date", "left"), history.agg(F.max("sale_date").alias("last_date")))
    return rows.groupBy("store_nbr", "family").applyInPandas(backtest_series, FORECASTS)


def backtest_errors(forecasts: DataFrame) -> DataFrame:
    """Root mean squared difference of log(1 + forecast) and log(1 + sales), per cutoff and family."""
    error = lambda c: F.sqrt(F.avg(F.pow(F.log1p(c) - F.log1p("sales"), 2)))
    return forecasts.groupBy("cutoff_date", "family").agg(
        F.count("*").alias("forecasts"), error("forecast").alias("model_error"), error("naive").alias("naive_error"))


def run_store_forecast_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all forecasts of the backtest under the shared folder; return the errors per cutoff and family."""
    t = Tables(spark, base_dir)
    path = scratch_path(spark, f"store-backtest-{uuid.uuid4().hex}")
    backtest_forecasts(t.store_daily, t.holidays).write.parquet(path)
    return backtest_errors(spark.read.parquet(path))
