"""Building blocks of the wholesale reports."""

from quarry.operators import wholesale


def test_large_order_tables_are_dealt_into_bounded_parts(spark, monkeypatch):
    monkeypatch.setattr(wholesale, "PART_ORDERS", 50)
    orders = spark.range(1000).selectExpr("id % 900 AS order_id", "CAST(id % 900 AS string) AS customer_id")
    found = wholesale.unique_orders(orders)
    assert found.rdd.getNumPartitions() == 20
    lines = spark.range(5000).selectExpr("id % 950 AS order_id")
    assert found.count() == 900 and lines.join(found, "order_id").count() == lines.where("order_id < 900").count()


def test_parts_stay_small_where_fewer_than_usual_would_do(spark, monkeypatch):
    monkeypatch.setattr(wholesale, "PART_ORDERS", 400)
    orders = spark.range(1000).selectExpr("id AS order_id", "CAST(id AS string) AS customer_id")
    found = wholesale.unique_orders(orders)
    assert found.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert found.count() == 1000
