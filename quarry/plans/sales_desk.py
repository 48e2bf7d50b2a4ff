"""Jobs for the sales desk: orders waiting to ship, why sales changed, dashboard totals, likely reorders."""

from __future__ import annotations

from decimal import Decimal

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.money import cents, cost_units, net_units, units_double
from quarry.operators.joins import attach_row, broadcast_if_small
from quarry.operators.wholesale import PRODUCT_BROADCAST_ROWS, country_key, latest_orders
from quarry.sources.tables import Tables

#: Length of the period in which a customer orders again or not, and past periods to learn from.
REORDER_DAYS = 30
PAST_PERIODS = 6

OPEN_ORDER_BACKLOG_SQL = """
WITH latest AS (SELECT order_id, unnest(arg_max(struct_pack(order_date, required_date, shipped_date, ship_via), loaded_at))
                FROM shop_orders GROUP BY 1),
paid AS (SELECT order_id, sum(unit_price::DECIMAL(18,2) * quantity * (1 - coalesce(discount, 0)::DECIMAL(4,2))) AS paid
         FROM order_lines GROUP BY 1),
days AS (SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS d FROM latest),
grid AS (SELECT d, ship_via FROM days, (SELECT DISTINCT ship_via FROM latest))
SELECT d AS backlog_date, g.ship_via, count(order_id) AS open_orders, count(order_id) FILTER (required_date < d) AS overdue_orders,
       coalesce(round(sum(paid), 2), 0)::DOUBLE AS open_value
FROM grid g LEFT JOIN (FROM latest LEFT JOIN paid USING (order_id)) o
     ON o.ship_via = g.ship_via AND order_date <= d AND (shipped_date > d OR shipped_date IS NULL)
GROUP BY 1, 2
"""

SALES_CHANGE_DRIVERS_SQL = """
WITH latest AS (SELECT order_id, arg_max(order_date, loaded_at) AS order_date FROM shop_orders GROUP BY 1),
kinds AS (SELECT product_id, category FROM products
          QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY unit_price, category) = 1),
sold AS (SELECT date_trunc('month', order_date)::DATE AS m, product_id, sum(quantity)::DOUBLE AS q,
                sum(round(unit_price * 100)::BIGINT * quantity * (100 - round(coalesce(discount, 0) * 100)::BIGINT))::DOUBLE AS s
         FROM order_lines JOIN latest USING (order_id) WHERE quantity > 0 AND unit_price >= 0 GROUP BY 1, 2),
later AS (SELECT (m + INTERVAL 1 MONTH)::DATE AS m, product_id, q AS q0, s AS s0 FROM sold),
pairs AS (SELECT * FROM sold FULL JOIN later USING (m, product_id)
          WHERE m > (SELECT min(m) FROM sold) AND m <= (SELECT max(m) FROM sold)),
sums AS (SELECT m, category, coalesce(sum(s), 0) AS a, coalesce(sum(s0), 0) AS b,
                coalesce(sum((q - q0) * s0 / q0), 0) AS c, coalesce(sum(s - q * s0 / q0), 0) AS d,
                coalesce(sum(s) FILTER (q0 IS NULL), 0) AS e, coalesce(-sum(s0) FILTER (q IS NULL), 0) AS f
         FROM pairs LEFT JOIN kinds USING (product_id) GROUP BY 1, 2)
SELECT m, category, round(round(a, 3)::DECIMAL(30, 3) * 0.0001, 2)::DOUBLE, round(round(b, 3)::DECIMAL(30, 3) * 0.0001, 2)::DOUBLE,
       round(round(c, 3)::DECIMAL(30, 3) * 0.0001, 2)::DOUBLE, round(round(d, 3)::DECIMAL(30, 3) * 0.0001, 2)::DOUBLE,
       round(round(e, 3)::DECIMAL(30, 3) * 0.0001, 2)::DOUBLE, round(round(f, 3)::DECIMAL(30, 3) * 0.0001, 2)::DOUBLE
FROM sums
"""

DASHBOARD_EXTRACT_SQL = """
WITH latest AS (SELECT order_id, unnest(arg_max(struct_pack(order_date, customer_id, ship_country), loaded_at))
                FROM shop_orders GROUP BY 1),
kinds AS (SELECT product_id, category, unit_cost FROM products
          QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY unit_price, category, unit_cost NULLS LAST) = 1),
sold AS (SELECT order_id, customer_id, year(order_date) AS year, segment, category, upper(trim(ship_country)) AS country,
                l.unit_price::DECIMAL(18,2) * quantity * (1 - coalesce(discount, 0)::DECIMAL(4,2)) AS sales,
                sales - unit_cost::DECIMAL(18,2) * quantity AS profit
         FROM order_lines l JOIN latest USING (order_id) LEFT JOIN kinds USING (product_id)
              LEFT JOIN shop_customers USING (customer_id))
SELECT concat_ws(',', CASE WHEN grouping(year) = 0 THEN 'year' END, CASE WHEN grouping(segment) = 0 THEN 'segment' END,
                 CASE WHEN grouping(category) = 0 THEN 'category' END, CASE WHEN grouping(country) = 0 THEN 'country' END) AS detail,
       year, segment, category, country, sum(sales)::DOUBLE, sum(profit)::DOUBLE, count(DISTINCT order_id), count(DISTINCT customer_id)
FROM sold GROUP BY CUBE (year, segment, category, country)
"""


def open_order_backlog(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Open and overdue orders and their value per day and shipper.

    An order changes the backlog on at most three days: when it comes in, when it becomes overdue
    and when it ships. The changes are summed per day and shipper before they are added up over
    the calendar, so no order is repeated for each day that it waits.
    """
    heads = latest_orders(orders, "order_date", "required_date", "shipped_date", "ship_via")
    value = lines.groupBy("order_id").agg(F.sum(net_units()).alias("value"))
    waited = (heads.where("shipped_date is null or shipped_date > order_date").join(value, "order_id", "left")
              .withColumn("value", F.coalesce("value", F.lit(0)))
              .withColumn("late", F.when(F.col("required_date").isNotNull(), F.greatest("order_date", F.date_add("required_date", 1)))))
    was_late = F.coalesce(F.col("late") < F.coalesce("shipped_date", F.date_add("late", 1)), F.lit(False)).cast("long")
    none = F.lit(0).cast("long")
    changes = F.stack(F.lit(3), F.col("order_date"), F.lit(1), none, F.col("value"), F.col("late"), F.lit(0), was_late, none,
                      F.col("shipped_date"), F.lit(-1), -was_late, -F.col("value"))
    daily = (waited.select("ship_via", changes.alias("day", "open", "overdue", "value"))
             .groupBy("ship_via", "day").agg(*[F.sum(c).alias(c) for c in ("open", "overdue", "value")]))
    span = heads.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last"))
    calendar = attach_row(heads.select("ship_via").distinct(), span).select("ship_via", F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.partitionBy("ship_via").orderBy("day")
    total = {c: F.coalesce(F.sum(c).over(so_far), F.lit(0)) for c in ("open", "overdue", "value")}
    return calendar.join(daily, ["ship_via", "day"], "left").select(
        F.col("day").alias("backlog_date"), "ship_via", total["open"].alias("open_orders"),
        total["overdue"].alias("overdue_orders"), cents(total["value"]).alias("open_value"))


def run_open_order_backlog(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return open_order_backlog(t.shop_orders, t.order_lines)


def product_kinds(products: DataFrame) -> DataFrame:
    """Category and unit cost of each product, from its cheapest row; a known cost goes before none."""
    best = F.min(F.struct("unit_price", "category", F.col("unit_cost").isNull(), "unit_cost")).alias("best")
    return broadcast_if_small(products.groupBy("product_id").agg(best).select("product_id", "best.category", "best.unit_cost"),
                              PRODUCT_BROADCAST_ROWS)


def sales_change_drivers(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly change in sales of each category, split into quantity, price, new and lost products.

    Lines shrink to one row per month and product, which counts once as its own month and once as
    the month before the next. A quantity effect is a fraction: whole units are summed
    exactly, the rests to 12 places, so that ties are rounded as for exact numbers.
    """
    valid = lines.where("quantity > 0 and unit_price >= 0")
    month = F.trunc("order_date", "month").cast("date").alias("month")
    sold = (valid.join(latest_orders(orders, "order_date"), "order_id").groupBy(month, "product_id")
            .agg(F.sum("quantity").alias("q"), F.sum(net_units()).alias("s")))
    no = F.lit(None).cast("long")
    sides = F.stack(F.lit(2), F.col("month"), F.col("q"), F.col("s"), no, no, F.add_months("month", 1), no, no, F.col("q"), F.col("s"))
    pairs = (sold.select("product_id", sides.alias("month", "q", "s", "q0", "s0"))
             .groupBy("month", "product_id").agg(*[F.max(c).alias(c) for c in ("q", "s", "q0", "s0")]))
    span = sold.agg(F.min("month").alias("first"), F.max("month").alias("last"))
    pairs = attach_row(pairs, span).where("month > first and month <= last").join(product_kinds(products), "product_id", "left")
    amount = (F.col("q") - F.col("q0")).cast("decimal(18,0)") * F.col("s0").cast("decimal(19,0)")
    rest = (amount % F.col("q0")).cast("double") / F.col("q0")
    pairs = (pairs.withColumn("rest", F.round(rest, 12).cast("decimal(20,12)"))
             .withColumn("whole", ((amount - amount % F.col("q0")) / F.col("q0")).cast("long")))

    def total(value: Column, where: str = "true") -> Column:
        return F.coalesce(F.sum(F.when(F.expr(where), value)), F.lit(0))

    both = "q is not null and q0 is not null"
    sums = pairs.groupBy("month", "category").agg(
        total(F.col("s")).alias("now"), total(F.col("s0")).alias("before"), total(F.col("s") - F.col("s0"), both).alias("change"),
        (total(F.col("whole")).cast("decimal(20,0)") + F.round(total(F.col("rest")), 8).cast("decimal(20,8)")).alias("volume"),
        total(F.col("s"), "q0 is null").alias("new"), total(-F.col("s0"), "q is null").alias("lost"))

    def rounded(units: Column) -> Column:
        return F.round(units.cast("decimal(30,8)") * F.lit(Decimal("0.0001")), 2).cast("double")

    return sums.select(F.col("month").alias("sales_month"), "category", cents("now").alias("sales"), cents("before").alias("previous_sales"),
                       rounded(F.col("volume")).alias("volume_effect"), rounded(F.col("change") - F.col("volume")).alias("price_effect"),
                       cents("new").alias("new_effect"), cents("lost").alias("lost_effect"))


def run_sales_change_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return sales_change_drivers(t.order_lines, t.shop_orders, t.products)


def dashboard_extract(lines: DataFrame, orders: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales, profit, orders and customers for every combination of year, segment, category and country.

    An order has one year, customer and country but may hold several categories. It is therefore
    counted on each of its categories' rows where categories are told apart, and on one of them
    where they are not. Lines shrink to customers' totals before the combinations multiply them.
    """
    heads = (latest_orders(orders, "order_date", "customer_id", "ship_country")
             .select("order_id", "customer_id", F.year("order_date").alias("year"), country_key().alias("country")))
    priced = (lines.join(product_kinds(products).withColumnRenamed("unit_cost", "cost"), "product_id", "left")
              .select("order_id", "category", net_units().alias("sales"), cost_units("quantity", "cost").alias("cost")))
    baskets = priced.join(heads, "order_id").groupBy("order_id", "category").agg(
        *[F.first(c).alias(c) for c in ("year", "customer_id", "country")], F.sum("sales").alias("sales"),
        F.sum(F.col("sales") - F.col("cost")).alias("profit"))
    once = F.row_number().over(Window.partitionBy("order_id").orderBy("category")) == 1
    totals = (baskets.withColumn("once", once).groupBy("customer_id", "year", "category", "country")
              .agg(F.sum("sales").alias("sales"), F.sum("profit").alias("profit"), F.count("*").alias("baskets"), F.count_if("once").alias("once")))
    dimensions = ["year", "segment", "category", "country"]
    found = totals.join(customers.select("customer_id", "segment"), "customer_id", "left").cube(*dimensions).agg(
        F.concat_ws(",", *[F.when(F.grouping(d) == 0, d) for d in dimensions]).alias("detail"),
        F.sum("sales").alias("sales"), F.sum("profit").alias("profit"),
        F.when(F.grouping("category") == 0, F.sum("baskets")).otherwise(F.sum("once")).alias("orders"),
        F.count_distinct("customer_id").alias("customers"))
    return found.select("detail", *dimensions, units_double("sales").alias("sales"), units_double("profit").alias("profit"), "orders", "customers")


def run_dashboard_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return dashboard_extract(t.order_lines, t.shop_orders, t.products, t.shop_customers)


def customer_periods(orders: DataFrame) -> DataFrame:
    """What was known of each customer at the end of each of the last periods, and whether they ordered in the next.

    ``back`` counts periods from the latest order of all; 0 is the present, whose ``label`` is not
    known yet. Orders are first counted per customer and period.
    """
    dated = latest_orders(orders, "customer_id", "order_date")
    dated = attach_row(dated, dated.agg(F.max("order_date").alias("latest"))).where("customer_id is not null")
    dated = dated.withColumn("age", F.date_diff("latest", "order_date"))
    counted = dated.groupBy("customer_id", F.floor(F.col("age") / REORDER_DAYS).cast("int").alias("period")).agg(
        F.count("*").alias("orders"), F.min("age").alias("newest"), F.max("age").alias("oldest"), F.max("order_date").alias("last"))
    seen = counted.withColumn("back", F.explode(F.sequence(F.lit(0), F.least(F.col("period") + 1, F.lit(PAST_PERIODS)))))
    known, gap = F.col("period") >= F.col("back"), F.col("back") * REORDER_DAYS
    within = [F.sum(F.when(known & (F.col("period") - F.col("back") < n), F.col("orders")).otherwise(0)).alias(f"orders_{n}")
              for n in (1, 3, 6, 12)]
    return (seen.groupBy("customer_id", "back")
            .agg(*within, F.sum(F.when(known, F.col("orders"))).alias("orders_all"), F.min(F.when(known, F.col("newest") - gap)).alias("silent"),
                 F.max(F.when(known, F.col("oldest") - gap)).alias("tenure"), F.max("last").alias("last_order_date"),
                 F.max((~known).cast("double")).alias("label"))
            .where("orders_all is not null"))


def reorder_prediction(orders: DataFrame) -> DataFrame:
    """Chance of every customer to order within the 30 days after the latest order of all.

    The model learns from the same customers at earlier dates, when the next 30 days are known.
    Without earlier dates every chance is one half.
    """
    names = ["orders_1", "orders_3", "orders_6", "orders_12", "orders_all", "silent", "tenure"]
    rate = F.log((F.col("orders_all") + 1) / (F.col("tenure") + 2 * REORDER_DAYS))
    rows = customer_periods(orders).select("customer_id", "back", "label", "last_order_date", rate.alias("rate"),
                                           *[F.log1p(n).alias(n) for n in names])
    rows = VectorAssembler(inputCols=[*names, "rate"], outputCol="features").transform(rows).persist()
    past, present = rows.where("back > 0"), rows.where("back = 0")
    if past.isEmpty():
        scored = present.withColumn("score", F.lit(0.5))
    else:
        model = LogisticRegression(regParam=0.001).fit(past)
        scored = model.transform(present).withColumn("score", vector_to_array("probability")[1])
    found = scored.select("customer_id", "last_order_date", "score").checkpoint()
    rows.unpersist()
    return found


def run_reorder_prediction(spark: SparkSession, base_dir: str) -> DataFrame:
    return reorder_prediction(Tables(spark, base_dir).shop_orders)
