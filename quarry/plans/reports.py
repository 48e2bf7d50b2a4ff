"""Wholesale sales reports: customers, countries, products, months and cohorts.

Each report is a function of DataFrames, plus a ``run_*`` function that reads
the tables of one folder. Money is summed exactly (see
:mod:`quarry.functions.money`), rounded half away from zero to cents, and
returned as double.

The ``*_SQL`` constants state the same reports in plain SQL over tables of the
same names; the test suite runs them in DuckDB and compares results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.money import (cents, cents_units, net_units, safe_ratio, to_double,
                                    to_money, units_double)
from quarry.operators.joins import attach_row, join_null_safe
from quarry.operators.wholesale import (cheapest_product_rows, country_key, line_revenue,
                                        unique_orders)
from quarry.sources.tables import Tables
from quarry.streaming.orders import keep_latest

# Shared SQL fragments for the oracle statements.
_ORDERS_SQL = "(SELECT DISTINCT ON (order_id) * FROM shop_orders)"
_NET_SQL = ("CAST(l.unit_price AS DECIMAL(12,2)) * CAST(l.quantity AS DECIMAL(10,0)) "
            "* (1 - CAST(COALESCE(l.discount, 0) AS DECIMAL(6,4)))")


# --------------------------------------------------------------------------- top customer

def top_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """The known customer with the most distinct orders; ties to the smallest id."""
    counts = (unique_orders(orders).where(F.col("customer_id").isNotNull())
              .groupBy("customer_id").agg(F.count("*").alias("order_count")))
    known = counts.join(customers.select("customer_id"), "customer_id", "left_semi")
    return known.orderBy(F.col("order_count").desc(), F.col("customer_id")).limit(1)


def run_top_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return top_customer(t.shop_orders, t.shop_customers)


TOP_CUSTOMER_SQL = f"""
SELECT o.customer_id, COUNT(*) AS order_count
FROM {_ORDERS_SQL} o JOIN shop_customers c ON c.customer_id = o.customer_id
GROUP BY o.customer_id
ORDER BY order_count DESC, o.customer_id
LIMIT 1
"""


# --------------------------------------------------------------------------- order history

def customer_order_history(orders: DataFrame, lines: DataFrame, customers: DataFrame,
                           customer_id: str | None = None) -> DataFrame:
    """Net spend per order date for one customer (default: the top customer)."""
    if customer_id is None:
        chosen = top_customer(orders, customers).select("customer_id")
    else:
        chosen = orders.sparkSession.createDataFrame([(customer_id,)], "customer_id string")
    mine = unique_orders(orders).join(F.broadcast(chosen), "customer_id")
    spend = (lines.join(mine.select("order_id", "order_date", "customer_id"), "order_id")
             .groupBy("customer_id", "order_date")
             .agg(F.sum(net_units()).alias("amount")))
    names = customers.select("customer_id", "contact_name", "company_name")
    return (spend.join(names, "customer_id", "left")
            .select("contact_name", "company_name", "order_date",
                    cents("amount").alias("total_order_amount")))


def run_customer_order_history(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return customer_order_history(t.shop_orders, t.order_lines, t.shop_customers)


CUSTOMER_ORDER_HISTORY_SQL = f"""
WITH top AS ({TOP_CUSTOMER_SQL}),
o AS (SELECT * FROM {_ORDERS_SQL} WHERE customer_id IN (SELECT customer_id FROM top))
SELECT c.contact_name, c.company_name, o.order_date,
       CAST(ROUND(SUM({_NET_SQL}), 2) AS DOUBLE) AS total_order_amount
FROM o JOIN order_lines l ON l.order_id = o.order_id
LEFT JOIN shop_customers c ON c.customer_id = o.customer_id
GROUP BY c.contact_name, c.company_name, o.order_date
"""


# --------------------------------------------------------------------------- line revenue

def line_revenue_report(lines: DataFrame) -> DataFrame:
    """Net revenue per (order_id, product_id), rounded to cents; every line row counts."""
    return line_revenue(lines).select("order_id", "product_id",
                                      cents("revenue").alias("total_revenue"))


def run_line_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return line_revenue_report(Tables(spark, base_dir).order_lines)


LINE_REVENUE_SQL = f"""
SELECT l.order_id, l.product_id, CAST(ROUND(SUM({_NET_SQL}), 2) AS DOUBLE) AS total_revenue
FROM order_lines l GROUP BY l.order_id, l.product_id
"""


# --------------------------------------------------------------------------- country sales

def country_sales(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct orders and summed rounded pair revenue per shipping country.

    Lines are first reduced to one row per (order, product), so the join with
    orders moves pre-aggregated rows only.
    """
    pairs = line_revenue(lines).withColumn("revenue", cents_units("revenue"))
    heads = unique_orders(orders).select("order_id", country_key().alias("ship_country"))
    return (pairs.join(heads, "order_id")
            .groupBy("ship_country")
            .agg(F.count_distinct("order_id").alias("total_orders"),
                 units_double(F.sum("revenue")).alias("total_revenue")))


def run_country_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return country_sales(t.shop_orders, t.order_lines)


COUNTRY_SALES_SQL = f"""
WITH pairs AS (
  SELECT l.order_id, l.product_id, ROUND(SUM({_NET_SQL}), 2) AS revenue
  FROM order_lines l GROUP BY l.order_id, l.product_id)
SELECT UPPER(TRIM(o.ship_country)) AS ship_country, COUNT(DISTINCT p.order_id) AS total_orders,
       CAST(SUM(p.revenue) AS DOUBLE) AS total_revenue
FROM pairs p JOIN {_ORDERS_SQL} o ON o.order_id = p.order_id
GROUP BY 1
"""


# --------------------------------------------------------------------------- top products

def top_products_reorder(lines: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """The k best-selling known products with stock data and a reorder flag.

    Revenue per product is a partial aggregate, so the hot product never
    lands whole in one task; the top-k is a bounded ``TakeOrderedAndProject``.
    """
    revenue = lines.groupBy("product_id").agg(F.sum(net_units()).alias("revenue"))
    prods = cheapest_product_rows(products)
    ranked = (revenue.join(prods, "product_id")
              .orderBy(F.col("revenue").desc(), F.col("product_id")).limit(k))
    reorder = F.when(F.col("units_in_stock") <= F.col("reorder_level"), "Yes").otherwise("No")
    return ranked.select("product_id", "product_name", "quantity_per_unit", "units_in_stock",
                         "reorder_level", cents("revenue").alias("total_revenue"),
                         reorder.alias("needs_reorder"))


def run_top_products_reorder(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return top_products_reorder(t.order_lines, t.products)


TOP_PRODUCTS_REORDER_SQL = f"""
WITH rev AS (SELECT l.product_id, SUM({_NET_SQL}) AS revenue FROM order_lines l GROUP BY 1),
p AS (SELECT * FROM products QUALIFY ROW_NUMBER() OVER (PARTITION BY product_id
      ORDER BY unit_price, product_name) = 1)
SELECT p.product_id, p.product_name, p.quantity_per_unit, p.units_in_stock, p.reorder_level,
       CAST(ROUND(rev.revenue, 2) AS DOUBLE) AS total_revenue,
       CASE WHEN p.units_in_stock <= p.reorder_level THEN 'Yes' ELSE 'No' END AS needs_reorder
FROM rev JOIN p ON p.product_id = rev.product_id
ORDER BY rev.revenue DESC, p.product_id
LIMIT 5
"""


# --------------------------------------------------------------------------- monthly growth

def monthly_growth(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Monthly net revenue, the previous month's value and the percent change.

    The window runs over one row per month, a bounded series, so its single
    partition is small however large the order history grows.
    """
    monthly = (lines.join(unique_orders(orders).select("order_id", "order_date"), "order_id")
               .groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"))
               .agg(F.round(to_money(F.sum(net_units())), 2).alias("total")))
    prev = F.lag("total").over(Window.orderBy("year", "month"))
    growth = F.round(safe_ratio(F.col("total") - F.col("prev"), F.col("prev")) * 100, 2)
    return (monthly.withColumn("prev", prev)
            .select("year", "month", to_double("total").alias("total_revenue"),
                    to_double("prev").alias("previous_month_sales"),
                    growth.alias("mom_growth_percentage")))


def run_monthly_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return monthly_growth(t.shop_orders, t.order_lines)


MONTHLY_GROWTH_SQL = f"""
WITH m AS (
  SELECT CAST(YEAR(o.order_date) AS INTEGER) AS year, CAST(MONTH(o.order_date) AS INTEGER) AS month,
         ROUND(SUM({_NET_SQL}), 2) AS total
  FROM order_lines l JOIN {_ORDERS_SQL} o ON o.order_id = l.order_id
  GROUP BY 1, 2),
g AS (SELECT *, LAG(total) OVER (ORDER BY year, month) AS prev FROM m)
SELECT year, month, CAST(total AS DOUBLE) AS total_revenue,
       CAST(prev AS DOUBLE) AS previous_month_sales,
       ROUND(CAST(total - prev AS DOUBLE) / NULLIF(CAST(prev AS DOUBLE), 0) * 100, 2)
         AS mom_growth_percentage
FROM g
"""


# --------------------------------------------------------------------------- running total

def customer_running_total(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Each customer's cumulative spend over order dates, per (order, product).

    Rows sharing a date share one total. The cumulative sum runs over one row
    per (customer, date) and is joined back, so a customer holding a large
    share of all orders only adds a short daily series to one window task.
    """
    pairs = (line_revenue(lines).withColumn("revenue", cents_units("revenue"))
             .join(unique_orders(orders).select("order_id", "customer_id", "order_date"),
                   "order_id"))
    daily = pairs.groupBy("customer_id", "order_date").agg(F.sum("revenue").alias("day_total"))
    w = (Window.partitionBy("customer_id").orderBy("order_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cumulative = daily.select("customer_id", "order_date",
                              F.sum("day_total").over(w).alias("running"))
    joined = join_null_safe(pairs, cumulative, ["customer_id", "order_date"])
    return joined.select("order_id", "product_id", "customer_id", "order_date",
                         units_double("revenue").alias("total_revenue"),
                         units_double("running").alias("running_total"))


def run_customer_running_total(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return customer_running_total(t.shop_orders, t.order_lines)


CUSTOMER_RUNNING_TOTAL_SQL = f"""
WITH pairs AS (
  SELECT l.order_id, l.product_id, ROUND(SUM({_NET_SQL}), 2) AS revenue
  FROM order_lines l GROUP BY l.order_id, l.product_id)
SELECT p.order_id, p.product_id, o.customer_id, o.order_date,
       CAST(p.revenue AS DOUBLE) AS total_revenue,
       CAST(SUM(p.revenue) OVER (PARTITION BY o.customer_id ORDER BY o.order_date
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS running_total
FROM pairs p JOIN {_ORDERS_SQL} o ON o.order_id = p.order_id
"""


# --------------------------------------------------------------------------- cohorts

def cohort_orders(orders: DataFrame) -> DataFrame:
    """Distinct orders by first-purchase month (cohort) and order month.

    Orders are counted per (customer, month) first; the cohort of a customer
    is the smallest of those months, so no window spans a customer's orders.
    """
    per_month = (unique_orders(orders).where(F.col("customer_id").isNotNull())
                 .groupBy("customer_id", F.trunc("order_date", "month").alias("order_month"))
                 .agg(F.count("*").alias("n")))
    cohorts = per_month.groupBy("customer_id").agg(F.min("order_month").alias("cohort"))
    return (per_month.join(cohorts, "customer_id")
            .groupBy("cohort", "order_month").agg(F.sum("n").alias("total_orders")))


def run_cohort_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohort_orders(Tables(spark, base_dir).shop_orders)


RETENTION_OFFSETS = [1, 3, 6, 12]


def customer_retention(orders: DataFrame, offsets: list[int] = RETENTION_OFFSETS) -> DataFrame:
    """Share of each cohort that orders again 1, 3, 6 and 12 months after its first month.

    A customer's cohort is the month of their earliest order (NULL customers
    are ignored). For each offset k, ``active_customers`` counts cohort
    customers with an order in month cohort + k, and ``retention`` divides
    it by the cohort size. Offsets past the last month with orders are left
    out, since they are not observed yet.

    One shuffle by customer gathers each customer's distinct order months (at
    most one entry per calendar month, reduced per task before the shuffle,
    so a customer with very many orders stays small); offsets then come from
    arithmetic on that set.
    """
    months = (orders.where(F.col("customer_id").isNotNull())
              .groupBy("customer_id")
              .agg(F.collect_set(F.trunc("order_date", "month")).alias("months")))
    per_customer = months.select(F.array_min("months").alias("cohort"), "months")
    last = per_customer.agg(F.max(F.array_max("months")).alias("last_month"))
    wanted = F.array(*[F.lit(k) for k in offsets])
    active = (per_customer
              .select("cohort", F.explode(F.array_intersect(
                  F.transform("months", lambda m: F.months_between(m, F.col("cohort")).cast("int")),
                  wanted)).alias("months_after"))
              .groupBy("cohort", "months_after").agg(F.count(F.lit(1)).alias("active_customers")))
    sizes = per_customer.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_customers"))
    grid = (attach_row(sizes, last)
            .select("cohort", "cohort_customers", "last_month",
                    F.explode(wanted).alias("months_after"))
            .where(F.add_months("cohort", F.col("months_after")) <= F.col("last_month")))
    counted = F.coalesce(F.col("active_customers"), F.lit(0)).cast("long")
    return (grid.join(active, ["cohort", "months_after"], "left")
            .select("cohort", F.col("months_after").cast("int").alias("months_after"),
                    "cohort_customers", counted.alias("active_customers"),
                    (counted / F.col("cohort_customers")).alias("retention")))


def run_customer_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_retention(Tables(spark, base_dir).shop_orders)


CUSTOMER_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT customer_id, CAST(DATE_TRUNC('month', order_date) AS DATE) AS month
           FROM shop_orders WHERE customer_id IS NOT NULL),
c AS (SELECT customer_id, MIN(month) AS cohort FROM m GROUP BY 1),
s AS (SELECT cohort, COUNT(*) AS cohort_customers FROM c GROUP BY 1),
k AS (SELECT UNNEST([1, 3, 6, 12]) AS months_after),
l AS (SELECT MAX(month) AS last_month FROM m),
a AS (SELECT c.cohort, k.months_after, COUNT(DISTINCT m.customer_id) AS active_customers
      FROM c JOIN m ON m.customer_id = c.customer_id
      JOIN k ON m.month = CAST(c.cohort + TO_MONTHS(k.months_after) AS DATE)
      GROUP BY 1, 2)
SELECT s.cohort, CAST(k.months_after AS INTEGER) AS months_after, s.cohort_customers,
       COALESCE(a.active_customers, 0) AS active_customers,
       COALESCE(a.active_customers, 0) / CAST(s.cohort_customers AS DOUBLE) AS retention
FROM s CROSS JOIN k CROSS JOIN l
LEFT JOIN a ON a.cohort = s.cohort AND a.months_after = k.months_after
WHERE CAST(s.cohort + TO_MONTHS(k.months_after) AS DATE) <= l.last_month
"""


def repeat_purchase_interval(orders: DataFrame) -> DataFrame:
    """Quartiles, per first-order month, of the typical days between a customer's orders.

    Only the latest load of an order counts, and orders without a customer are left out. The
    typical interval of a customer is the median of the days from each order to the next;
    customers with one order have none. Orders are counted per customer and day first, so a
    window holds at most a row per calendar day.
    """
    days = (keep_latest(orders).where(F.col("customer_id").isNotNull())
            .groupBy("customer_id", "order_date").agg(F.count("*").alias("orders")))
    following = F.lead("order_date").over(Window.partitionBy("customer_id").orderBy("order_date"))
    days = days.withColumn("gap", F.datediff(following, "order_date"))
    # Orders of one day are 0 days apart.
    gaps = days.select("customer_id", "order_date", F.inline(F.array(
        F.struct("gap", F.lit(1).alias("times")),
        F.struct(F.lit(0).alias("gap"), (F.col("orders") - 1).cast("int").alias("times")))))
    customers = gaps.groupBy("customer_id").agg(
        F.trunc(F.min("order_date"), "month").alias("cohort"),
        F.percentile(F.when(F.col("times") > 0, F.col("gap")), 0.5,
                     F.greatest("times", F.lit(0))).alias("typical"))
    quartile = [F.percentile("typical", p).alias(name) for p, name in
                ((0.25, "lower_quartile"), (0.5, "median_days"), (0.75, "upper_quartile"))]
    return customers.groupBy("cohort").agg(F.count("*").alias("customers"),
                                           F.count("typical").alias("repeat_customers"), *quartile)


def run_repeat_purchase_interval(spark: SparkSession, base_dir: str) -> DataFrame:
    return repeat_purchase_interval(Tables(spark, base_dir).shop_orders)


REPEAT_PURCHASE_INTERVAL_SQL = """
WITH o AS (SELECT * FROM shop_orders QUALIFY ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1),
g AS (SELECT customer_id, order_date, DATE_DIFF('day', order_date, LEAD(order_date)
        OVER (PARTITION BY customer_id ORDER BY order_date)) AS gap
      FROM o WHERE customer_id IS NOT NULL),
c AS (SELECT customer_id, CAST(DATE_TRUNC('month', MIN(order_date)) AS DATE) AS cohort,
        QUANTILE_CONT(CAST(gap AS DOUBLE), 0.5) AS typical FROM g GROUP BY 1)
SELECT cohort, COUNT(*) AS customers, COUNT(typical) AS repeat_customers,
  QUANTILE_CONT(typical, 0.25) AS lower_quartile, QUANTILE_CONT(typical, 0.5) AS median_days,
  QUANTILE_CONT(typical, 0.75) AS upper_quartile
FROM c GROUP BY 1
"""


COHORT_ORDERS_SQL = """
WITH o AS (SELECT DISTINCT order_id, customer_id, order_date FROM shop_orders
           WHERE customer_id IS NOT NULL),
c AS (SELECT customer_id, DATE_TRUNC('month', MIN(order_date)) AS cohort FROM o GROUP BY 1)
SELECT CAST(c.cohort AS DATE) AS cohort, CAST(DATE_TRUNC('month', o.order_date) AS DATE) AS order_month,
       COUNT(DISTINCT o.order_id) AS total_orders
FROM o JOIN c ON c.customer_id = o.customer_id
GROUP BY 1, 2
"""
