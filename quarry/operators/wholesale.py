"""Building blocks shared by the wholesale sales reports.

The order extract repeats some loads as exact copies, and the product master
repeats a few product ids; these helpers reduce both to one row per key and
join order lines to their order and product in the cheapest shape:

* order lines are the big side and are shuffled once, on ``order_id``; the
  de-duplicated orders come out of their own aggregation already partitioned
  on ``order_id``, so the join reuses that partitioning;
* products are a fixed-size master table, broadcast only after its row count
  has been checked (see :func:`quarry.operators.joins.broadcast_if_small`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.money import cost_units, discount_units, net_units
from quarry.operators.joins import broadcast_if_small

PRODUCT_BROADCAST_ROWS = 1_000_000
#: Orders that one task handles at most, together with their lines.
PART_ORDERS = 100_000


def unique_orders(orders: DataFrame) -> DataFrame:
    """One row per ``order_id``; repeated loads of an order are exact copies.

    Large tables are dealt by ``order_id`` into parts of a bounded size. What is joined on
    ``order_id`` follows them, so the memory of a task doesn't grow with the table.
    """
    parts = orders.count() // PART_ORDERS
    if parts > 1:  # a given number keeps Spark from joining small compressed parts into large ones
        usual = int(orders.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        orders = orders.repartition(max(parts, usual), "order_id")
    return orders.dropDuplicates(["order_id"])


def latest_orders(orders: DataFrame, *columns: str) -> DataFrame:
    """``order_id`` and the given columns as of each order's latest load."""
    best = orders.groupBy("order_id").agg(F.max(F.struct("loaded_at", *columns)).alias("_last"))
    return best.select("order_id", *[F.col("_last")[c].alias(c) for c in columns])


def cheapest_product_rows(products: DataFrame) -> DataFrame:
    """One row per ``product_id``: the row with the lowest ``unit_price``.

    The remaining columns break ties so the choice is deterministic.
    """
    others = [c for c in products.columns if c not in ("product_id", "unit_price")]
    best = F.min(F.struct("unit_price", *others)).alias("best")
    return (products.groupBy("product_id").agg(best)
            .select("product_id", "best.unit_price", *[f"best.{c}" for c in others]))


def country_key(c="ship_country") -> Column:
    """Shipping country with case and surrounding spaces ignored."""
    return F.upper(F.trim(F.col(c) if isinstance(c, str) else c))


def line_revenue(lines: DataFrame) -> DataFrame:
    """Exact net revenue per (order_id, product_id) in 1/10000 units, unrounded.

    A map-side partial aggregate shrinks the data before the shuffle, so a
    product on a tenth of all lines does not load one task.
    """
    return (lines.groupBy("order_id", "product_id")
            .agg(F.sum(net_units()).alias("revenue")))


def sales_lines(lines: DataFrame, orders: DataFrame, products: DataFrame,
                order_columns=("order_date", "customer_id", "ship_country",
                               "order_priority", "employee_id", "ship_via")) -> DataFrame:
    """Every order line joined to its order and its product, with money columns.

    Lines without an order drop out; a repeated line counts each time. Columns:
    the order columns asked for, ``order_id``, ``product_id``, ``product_name``,
    ``category``, ``discount``, and exact amounts in 1/10000 units (see
    :mod:`quarry.functions.money`) ``sales``, ``discounts``, ``cost`` and
    ``profit`` (the last two NULL when the unit cost is unknown).
    """
    prods = cheapest_product_rows(products).select(
        "product_id", "product_name", "category", F.col("unit_cost"))
    prods = broadcast_if_small(prods, PRODUCT_BROADCAST_ROWS)
    priced = (lines.join(prods, "product_id")
              .select("order_id", "product_id", "product_name", "category", "discount",
                      net_units().alias("sales"),
                      discount_units().alias("discounts"),
                      cost_units().alias("cost")))
    heads = unique_orders(orders).select("order_id", *order_columns)
    return (priced.join(heads, "order_id")
            .withColumn("profit", F.col("sales") - F.col("cost")))


def margin(sales="sales", profit="profit") -> Column:
    """sum(profit) / sum(sales) as a double, NULL when sales sum to 0."""
    return F.try_divide(F.sum(profit).cast("double"), F.sum(sales).cast("double"))


def discount_band(discount="discount") -> Column:
    """None (0 or NULL), Low (to 0.03), Medium (to 0.07) or High."""
    d = F.coalesce(F.col(discount), F.lit(0.0))
    return (F.when(d <= 0, "None").when(d <= 0.03, "Low")
            .when(d <= 0.07, "Medium").otherwise("High"))
