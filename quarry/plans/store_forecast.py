"""Sixteen-day sales forecast for every store and product family.

One model per (store, family): least squares on log(1 + sales) over the whole
history, with a constant, a linear trend, weekday indicators, the promotion
count (log scale) and a national holiday flag. A day's weight halves every
``HALF_LIFE_DAYS`` before the series' last day. Forecasts are transformed
back, floored at 0 and set to 0 for series with no sales over their last 28
days. A Python group holds one series, whose length the calendar bounds.
"""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.joins import attach_row, broadcast_if_small
from quarry.session import scratch_path
from quarry.sources.tables import Tables

HALF_LIFE_DAYS = 112
#: Days past the end of a series for which its trend is carried on.
TREND_DAYS = 16
ZERO_RUN_DAYS = 28
RIDGE = 1e-3


def national_holiday_dates(holidays: DataFrame) -> DataFrame:
    """Dates with a national holiday actually observed (not transferred away)."""
    return (holidays.where((F.col("locale") == "National")
                           & ~(F.col("transferred"))
                           & (F.col("holiday_type") != "Work Day"))
            .select(F.col("holiday_date").alias("sale_date")).distinct()
            .withColumn("holiday", F.lit(1.0)))


def _design(pdf: pd.DataFrame, origin: pd.Timestamp) -> np.ndarray:
    dates = pd.to_datetime(pdf["sale_date"])
    t = np.minimum((dates - origin).dt.days.to_numpy(dtype=float), TREND_DAYS) / 7.0
    dow = dates.dt.weekday.to_numpy()
    cols = [np.ones(len(pdf)), t]
    cols += [(dow == j).astype(float) for j in range(1, 7)]
    cols.append(np.log1p(pdf["onpromotion"].fillna(0).clip(lower=0).to_numpy(dtype=float)))
    cols.append(pdf["holiday"].fillna(0.0).to_numpy(dtype=float))
    return np.column_stack(cols)


def _forecast_series(pdf: pd.DataFrame) -> pd.DataFrame:
    asked = pdf["is_request"].astype(bool)
    hist = pdf[~asked].sort_values("sale_date")
    ask = pdf[asked]
    if ask.empty:
        return pd.DataFrame({"id": pd.Series(dtype="int64"), "sales": pd.Series(dtype="float64")})
    zero = np.zeros(len(ask))
    if hist.empty:
        return pd.DataFrame({"id": ask["id"].astype("int64"), "sales": zero})
    last = pd.to_datetime(hist["sale_date"]).max()
    recent = hist[pd.to_datetime(hist["sale_date"]) > last - pd.Timedelta(days=ZERO_RUN_DAYS)]
    if (recent["sales"].fillna(0) <= 0).all():
        return pd.DataFrame({"id": ask["id"].astype("int64"), "sales": zero})
    y = np.log1p(hist["sales"].fillna(0).clip(lower=0).to_numpy(dtype=float))
    x = _design(hist, last)
    age = (last - pd.to_datetime(hist["sale_date"])).dt.days.to_numpy(dtype=float)
    weighted = x * (0.5 ** (age / HALF_LIFE_DAYS))[:, None]
    penalty = RIDGE * weighted[:, 0].sum() * np.eye(x.shape[1])
    penalty[0, 0] = 0.0
    coef = np.linalg.solve(weighted.T @ x + penalty, weighted.T @ y)
    pred = np.expm1(_design(ask, last) @ coef)
    pred = np.where(np.isfinite(pred), np.clip(pred, 0.0, None), 0.0)
    return pd.DataFrame({"id": ask["id"].astype("int64"), "sales": pred})


def forecast_requests(history: DataFrame, requests: DataFrame, holidays: DataFrame) -> DataFrame:
    """Forecast sales for each request row ``(id, sale_date, store_nbr, family, onpromotion)``."""
    past = history.select("store_nbr", "family", "sale_date", "sales", "onpromotion",
                          F.lit(None).cast("bigint").alias("id"), F.lit(False).alias("is_request"))
    asks = requests.select("store_nbr", "family", "sale_date", F.lit(None).cast("double")
                           .alias("sales"), "onpromotion", "id", F.lit(True).alias("is_request"))
    flags = broadcast_if_small(national_holiday_dates(holidays), 100_000)
    rows = past.unionByName(asks).join(flags, "sale_date", "left")
    return rows.groupBy("store_nbr", "family").applyInPandas(
        _forecast_series, "id bigint, sales double")


def run_store_sales_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the forecast of all requests as a CSV under the shared folder; return what it holds."""
    t = Tables(spark, base_dir)
    path = scratch_path(spark, f"store-forecast-{uuid.uuid4().hex}")
    write_forecast_csv(forecast_requests(t.store_daily, t.store_requests, t.holidays), path)
    return spark.read.schema("id bigint, sales double").option("header", True).csv(path)


def write_forecast_csv(forecast: DataFrame, path: str) -> None:
    """Write ``id, sales`` as CSV with a header (a new folder of part files)."""
    forecast.select("id", "sales").write.option("header", True).csv(path)


def backtest_split(history: DataFrame, days: int = 16) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Withhold the last ``days`` of history: (kept history, requests, held-out truth)."""
    span = history.agg(F.max("sale_date").alias("_last"))
    marked = attach_row(history, span).withColumn(
        "_held", F.col("sale_date") > F.date_sub(F.col("_last"), days))
    kept = marked.where(~F.col("_held")).drop("_last", "_held")
    held = marked.where(F.col("_held")).drop("_last", "_held")
    asks = held.select("id", "sale_date", "store_nbr", "family", "onpromotion")
    return kept, asks, held.select("id", "store_nbr", "family", "sales")
