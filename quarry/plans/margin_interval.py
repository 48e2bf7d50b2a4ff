"""Bootstrap intervals for the profit margin of each shipping country.

Drawing orders with replacement needs all orders of a country in one place. Instead every order
draws for itself how often it is in each repetition: once on average, by a Poisson number that
follows from a hash of its id. Each task then only adds up its orders' sales and profits per
country and repetition, and these sums are added over all tasks. They are whole numbers, so
neither the order of rows nor their partitions can change a bound.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.money import cost_units, net_units
from quarry.operators.joins import broadcast_if_small
from quarry.operators.wholesale import PRODUCT_BROADCAST_ROWS, country_key, latest_orders
from quarry.sources.tables import Tables

REPETITIONS = 600
#: Orders whose draws are held at once.
CHUNK = 2_000
POISSON = np.cumsum([math.exp(-1) / math.factorial(i) for i in range(12)])


def scramble(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def draws(ids: np.ndarray, repetitions: int) -> np.ndarray:
    """How often each order is drawn in each repetition."""
    steps = np.arange(1, repetitions + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    chance = (scramble(scramble(ids.astype(np.uint64))[:, None] + steps) >> np.uint64(11)) / float(1 << 53)
    return np.searchsorted(POISSON, chance, side="right")


def order_margins(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Country, sales and profit of every order with lines; lines without a unit cost add no profit."""
    best = F.min(F.struct("unit_price", F.col("unit_cost").isNull().alias("open"), "unit_cost")).alias("best")
    costs = products.groupBy("product_id").agg(best).select("product_id", "best.unit_cost")
    priced = lines.join(broadcast_if_small(costs, PRODUCT_BROADCAST_ROWS), "product_id", "left")
    profit = F.coalesce(net_units() - cost_units(), F.lit(0))
    sums = priced.groupBy("order_id").agg(F.sum(net_units()).alias("sales"), F.sum(profit).alias("profit"))
    heads = latest_orders(orders, "ship_country").select("order_id", country_key().alias("country"))
    return heads.join(sums, "order_id")


def margin_intervals(margins: DataFrame, repetitions: int = REPETITIONS) -> DataFrame:
    """Orders, margin and its 95% interval per country, from one row per order."""

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict = {}
        for batch in batches:
            for start in range(0, len(batch), CHUNK):
                part = batch.iloc[start:start + CHUNK]
                times = draws(part["order_id"].to_numpy(), repetitions)
                for country, rows in part.groupby("country", dropna=False).indices.items():
                    name = None if pd.isna(country) else country
                    total = sums.setdefault(name, np.zeros((2, repetitions), np.int64))
                    total += part[["sales", "profit"]].to_numpy(np.int64)[rows].T @ times[rows]
        for name, (sales, profit) in sums.items():
            yield pd.DataFrame({"country": pd.Series([name] * repetitions, dtype=object), "repetition": np.arange(repetitions), "sales": sales, "profit": profit})

    margin = F.try_divide(F.sum("profit").cast("double"), F.sum("sales").cast("double")).alias("margin")
    drawn = (margins.select("order_id", "country", "sales", "profit")
             .mapInPandas(add_up, "country string, repetition int, sales bigint, profit bigint")
             .groupBy("country", "repetition").agg(margin))
    bounds = drawn.groupBy(F.col("country").alias("name")).agg(F.percentile("margin", F.array(F.lit(0.025), F.lit(0.975))).alias("bounds"))
    found = margins.groupBy("country").agg(F.count("*").alias("orders"), margin)
    return (found.join(bounds, F.col("country").eqNullSafe(F.col("name")))
            .select("country", "orders", "margin", F.col("bounds")[0].alias("margin_low"), F.col("bounds")[1].alias("margin_high")))


def run_regional_margin_interval(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return margin_intervals(order_margins(t.order_lines, t.shop_orders, t.products))
