"""Backlog, change in sales, dashboard totals and reorder chances against SQL and held-back orders."""

import pytest
from pyspark.sql import functions as F

from quarry.operators.wholesale import latest_orders
from quarry.plans import sales_desk as s
from quarry.sources.tables import Tables
from tests.oracle import check_against_sql

CASES = [(s.run_open_order_backlog, s.OPEN_ORDER_BACKLOG_SQL), (s.run_sales_change_drivers, s.SALES_CHANGE_DRIVERS_SQL),
         (s.run_dashboard_extract, s.DASHBOARD_EXTRACT_SQL)]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_jobs_match_sql(spark, sf_small, odd_dir, run, sql):
    check_against_sql(run(spark, sf_small), sql, sf_small)
    check_against_sql(run(spark, odd_dir), sql, odd_dir)


def test_reorder_chances_hold_on_the_next_month(spark, sf_mid):
    orders = latest_orders(Tables(spark, sf_mid).shop_orders, "customer_id", "order_date").withColumn("loaded_at", F.lit(0))
    cut = F.date_sub(F.lit(orders.agg(F.max("order_date")).first()[0]), s.REORDER_DAYS)
    found = s.reorder_prediction(orders.where(F.col("order_date") <= cut))
    again = orders.where(F.col("order_date") > cut).select("customer_id", F.lit(1).alias("again")).distinct()
    rows = found.join(again, "customer_id", "left").fillna(0, ["again"]).toPandas()
    ranks, share = rows.score.rank(), rows.again.mean()
    positive = rows.again.sum()
    area = (ranks[rows.again == 1].sum() - positive * (positive + 1) / 2) / (positive * (len(rows) - positive))
    assert len(rows) >= 1000 and area >= 0.8
    assert ((rows.score - rows.again) ** 2).mean() <= 0.75 * share * (1 - share)


def test_reorder_chances_of_few_orders(spark):
    schema = "order_id bigint, customer_id string, order_date date, loaded_at int"
    rows = spark.createDataFrame([(1, "a", None, 1), (2, None, None, 1)], schema).withColumn("order_date", F.lit("2023-01-05").cast("date"))
    assert [tuple(r)[0::2] for r in s.reorder_prediction(rows).collect()] == [("a", 0.5)]
    assert s.reorder_prediction(rows.limit(0)).count() == 0
