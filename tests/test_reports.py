"""Wholesale reports against their SQL statements, on generated and on odd tables."""

import pytest

from quarry.plans import reports as r
from tests.oracle import check_against_sql

CASES = [
    (r.run_top_customer, r.TOP_CUSTOMER_SQL),
    (r.run_customer_order_history, r.CUSTOMER_ORDER_HISTORY_SQL),
    (r.run_line_revenue, r.LINE_REVENUE_SQL),
    (r.run_country_sales, r.COUNTRY_SALES_SQL),
    (r.run_top_products_reorder, r.TOP_PRODUCTS_REORDER_SQL),
    (r.run_monthly_growth, r.MONTHLY_GROWTH_SQL),
    (r.run_customer_running_total, r.CUSTOMER_RUNNING_TOTAL_SQL),
    (r.run_cohort_orders, r.COHORT_ORDERS_SQL),
    (r.run_customer_retention, r.CUSTOMER_RETENTION_SQL),
    (r.run_repeat_purchase_interval, r.REPEAT_PURCHASE_INTERVAL_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, sf_small, run, sql):
    check_against_sql(run(spark, sf_small), sql, sf_small)


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql_on_odd_rows(spark, odd_dir, run, sql):
    check_against_sql(run(spark, odd_dir), sql, odd_dir)


def test_reorder_flag_on_equal_and_missing_stock(spark):
    lines = spark.createDataFrame(
        [(1, 1, 10.0, 1, None), (1, 2, 5.0, 1, 0.1), (2, 3, 1.0, 1, None)],
        "order_id bigint, product_id int, unit_price double, quantity int, discount double")
    products = spark.createDataFrame(
        [(1, "a", "x", 5, 5, 10.0), (2, "b", "y", None, 3, 5.0), (3, "c", "z", 9, 1, 1.0),
         (3, "C", "z", 9, 1, 1.1)],
        "product_id int, product_name string, quantity_per_unit string, units_in_stock int, "
        "reorder_level int, unit_price double")
    out = {row.product_id: row for row in r.top_products_reorder(lines, products).collect()}
    assert out[1].needs_reorder == "Yes" and out[2].needs_reorder == "No"
    assert out[3].product_name == "c"
    assert out[2].total_revenue == 4.5


def test_running_total_shares_value_on_tied_dates(spark):
    import datetime as dt
    d1, d2 = dt.date(2020, 1, 1), dt.date(2020, 1, 2)
    orders = spark.createDataFrame(
        [(1, "A", d1), (2, "A", d1), (3, "A", d2), (3, "A", d2), (4, None, d1)],
        "order_id bigint, customer_id string, order_date date")
    lines = spark.createDataFrame(
        [(1, 1, 1.0, 1, None), (2, 1, 2.0, 1, None), (3, 1, 3.0, 1, None), (4, 1, 7.0, 1, None)],
        "order_id bigint, product_id int, unit_price double, quantity int, discount double")
    got = {row.order_id: row.running_total
           for row in r.customer_running_total(orders, lines).collect()}
    assert got == {1: 3.0, 2: 3.0, 3: 6.0, 4: 7.0}


def test_retention_counts_customers_once_and_stops_at_last_month(spark):
    import datetime as dt
    from quarry.sources.tables import schema_of
    d = dt.date

    def order(oid, cust, day):
        return (oid, cust, 1, day, day, None, 1, 1.0, "Bern", "Swiss", "Low",
                dt.datetime(2024, 1, 1))

    rows = [order(1, "A", d(2023, 1, 5)), order(2, "A", d(2023, 2, 9)), order(3, "A", d(2023, 2, 20)),
            order(4, "B", d(2023, 1, 31)), order(5, "B", d(2023, 4, 1)),
            order(6, None, d(2023, 2, 1)), order(7, "C", d(2023, 3, 3)), order(7, "C", d(2023, 3, 3)),
            order(8, "C", d(2023, 4, 30))]
    got = {(x.cohort, x.months_after): (x.cohort_customers, x.active_customers, x.retention)
           for x in r.customer_retention(spark.createDataFrame(rows, schema_of("shop_orders"))).collect()}
    # the last month with orders is April 2023, so only offsets up to it are observed
    assert got == {(d(2023, 1, 1), 1): (2, 1, 0.5), (d(2023, 1, 1), 3): (2, 1, 0.5),
                   (d(2023, 3, 1), 1): (1, 1, 1.0)}
