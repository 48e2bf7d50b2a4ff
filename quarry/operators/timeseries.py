"""Daily series: calendar terms, gap filling and per-series least squares.

A panel stays long: ``(keys..., date, value)``. Window functions partition by
the series keys, so each window task holds one series, whose length is
bounded by the calendar rather than by the data volume. Model fits run per
series in ``applyInPandas`` with NumPy ``lstsq``; many series fit in parallel.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FOURIER_ORDER = 4


def number_dates(df: DataFrame, keys: list[str], date: str, name: str = "t") -> DataFrame:
    """Number each series' dates in order from 1."""
    w = Window.partitionBy(*keys).orderBy(date)
    return df.withColumn(name, F.row_number().over(w).cast("int"))


def iso_year(date) -> Column:
    """ISO 8601 week-numbering year: the year of the Thursday of the date's week."""
    d = F.col(date) if isinstance(date, str) else date
    return F.year(F.date_add(d, 3 - F.weekday(d))).cast("int")


def calendar_parts(date: str) -> list[Column]:
    """ISO year, ISO week and weekday (0 = Monday) of a date column."""
    return [iso_year(date).alias("iso_year"), F.weekofyear(date).cast("int").alias("iso_week"),
            F.weekday(date).cast("int").alias("weekday")]


def fill_calendar_gaps(df: DataFrame, keys: list[str], date: str, value: str) -> DataFrame:
    """Complete each series to every day between its first and last date.

    Missing days get ``filled = true`` and the value of the nearest earlier
    day, or of the nearest later day when there is none.
    """
    order = Window.partitionBy(*keys).orderBy(date)
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    carried = F.coalesce(F.last(value, ignorenulls=True).over(so_far),
                         F.first(value, ignorenulls=True).over(whole))
    last_day = F.coalesce(F.greatest(date, F.date_sub(F.lead(date).over(order), 1)), F.col(date))
    runs = df.select(*keys, F.col(date).alias("_seen"), carried.alias(value),
                     F.sequence(F.col(date), last_day).alias("_days"))
    return (runs.select(*keys, "_seen", value, F.explode("_days").alias(date))
            .select(*keys, date, value, (F.col(date) != F.col("_seen")).alias("filled")))


# ------------------------------------------------------------------------------ designs (NumPy)

def cubic_design(t: np.ndarray, n: int) -> np.ndarray:
    """Constant, t, t^2, t^3 with t scaled by the series length (same column space)."""
    s = t / max(n, 1)
    return np.column_stack([np.ones_like(s), s, s ** 2, s ** 3])


def seasonal_design(t: np.ndarray, dates: pd.Series) -> np.ndarray:
    """Constant, t, six weekday indicators by row position and monthly Fourier pairs."""
    dates = pd.to_datetime(dates)
    cols = [np.ones(len(t)), t.astype(float)]
    phase = (t.astype(int) - 1) % 7
    cols += [(phase == j).astype(float) for j in range(1, 7)]
    day = dates.dt.day.to_numpy(dtype=float)
    month_days = dates.dt.days_in_month.to_numpy(dtype=float)
    for k in range(1, FOURIER_ORDER + 1):
        angle = 2 * np.pi * k * (day - 1) / month_days
        cols += [np.sin(angle), np.cos(angle)]
    return np.column_stack(cols)


def least_squares_fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Minimum-norm least-squares coefficients; the fitted projection is unique."""
    coef, *_ = np.linalg.lstsq(x, y, rcond=None)
    return coef


def future_dates(last: pd.Timestamp, horizon: int) -> pd.Series:
    return pd.Series(pd.date_range(pd.Timestamp(last) + pd.Timedelta(days=1), periods=horizon,
                                   freq="D"))
