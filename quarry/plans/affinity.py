"""Products bought together: how often each pair shares an order, and how far beyond chance.

A basket's pairs grow with the square of its size, so a large basket is dealt into blocks of
products. Every two of its blocks form a group of their own, and each pair of products is counted
in exactly one group. No task holds more than two blocks of one basket, however large it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.joins import attach_row, broadcast_if_small
from quarry.operators.wholesale import PRODUCT_BROADCAST_ROWS
from quarry.sources.tables import Tables

#: Products of a basket that one block holds, on average.
BLOCK_PRODUCTS = 200

PRODUCT_AFFINITY_SQL = """
WITH items AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE quantity > 0),
held AS (SELECT product_id, count(*) AS baskets FROM items GROUP BY 1),
total AS (SELECT count(DISTINCT order_id) AS baskets FROM items),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
          FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_a, product_b, orders, orders / ha.baskets AS share_of_a, orders / hb.baskets AS share_of_b,
       orders * total.baskets::DOUBLE / (ha.baskets::DOUBLE * hb.baskets) AS lift
FROM pairs JOIN held ha ON ha.product_id = product_a JOIN held hb ON hb.product_id = product_b, total
"""


def basket_pairs() -> Column:
    """All pairs of products in ``items`` (product_id, block, sorted), of different blocks if there are two."""
    one_block = F.col("low") == F.col("high")
    follow = lambda x, i: F.filter(F.slice("items", i + 2, F.size("items")),
                                   lambda y: one_block | (x["block"] != y["block"]))
    return F.flatten(F.transform("items", lambda x, i: F.transform(
        follow(x, i), lambda y: F.struct(x["product_id"].alias("product_a"), y["product_id"].alias("product_b")))))


def count_pairs(items: DataFrame, block_products: int = BLOCK_PRODUCTS) -> DataFrame:
    """Baskets that hold both products of each pair, from distinct (order_id, product_id) rows."""
    sizes = items.groupBy("order_id").agg(F.count("*").alias("size"))
    blocks = F.ceil(F.col("size") / block_products).cast("int")
    block = F.pmod(F.xxhash64("product_id"), F.col("blocks")).cast("int")
    dealt = (items.join(sizes.where("size > 1").select("order_id", blocks.alias("blocks")), "order_id")
             .withColumn("block", block).withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))))
    groups = (dealt.groupBy("order_id", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
              .agg(F.array_sort(F.collect_list(F.struct("product_id", "block"))).alias("items")))
    return (groups.select(F.explode(basket_pairs()).alias("pair")).groupBy("pair.product_a", "pair.product_b")
            .agg(F.count("*").alias("orders")))


def product_affinity(lines: DataFrame, block_products: int = BLOCK_PRODUCTS) -> DataFrame:
    """One row per pair of products that share a basket, with shares and lift.

    A basket is the set of products on an order's lines with a positive quantity. ``share_of_a`` is
    the share of the baskets with ``product_a`` that also hold ``product_b``; ``lift`` compares the
    shared baskets with the number expected if both products were bought independently.
    """
    items = (lines.where("quantity > 0 and order_id is not null and product_id is not null")
             .select("order_id", "product_id").distinct())
    held = broadcast_if_small(items.groupBy("product_id").agg(F.count("*").alias("baskets")), PRODUCT_BROADCAST_ROWS)
    total = items.agg(F.count_distinct("order_id").alias("total"))
    pairs = count_pairs(items, block_products)
    for side in "ab":
        pairs = pairs.join(held.select(F.col("product_id").alias(f"product_{side}"), F.col("baskets").alias(f"with_{side}")), f"product_{side}")
    lift = F.col("orders").cast("double") * F.col("total") / (F.col("with_a").cast("double") * F.col("with_b"))
    return attach_row(pairs, total).select(
        "product_a", "product_b", "orders", (F.col("orders") / F.col("with_a")).alias("share_of_a"),
        (F.col("orders") / F.col("with_b")).alias("share_of_b"), lift.alias("lift"))


def run_product_affinity(spark: SparkSession, base_dir: str) -> DataFrame:
    return product_affinity(Tables(spark, base_dir).order_lines)
