"""Wide panels, declared levels, printed summaries and bootstrap intervals."""

import math
from decimal import ROUND_HALF_UP, Decimal, localcontext

import numpy as np
import pytest

from quarry.plans import exchange as x
from quarry.plans import margin_interval as mi
from quarry.sources.tables import Tables


def test_panel_comes_back_without_loss(spark, sf_tiny):
    sales = Tables(spark, sf_tiny).store_daily
    back = x.run_store_panel_exchange(spark, sf_tiny)
    pairs, families = sales.select("store_nbr", "sale_date").distinct().count(), sales.select("family").distinct().count()
    assert back.count() == pairs * families
    assert back.where("sales is not null").exceptAll(sales.select(back.columns)).isEmpty()
    assert sales.select(back.columns).exceptAll(back).isEmpty()


def test_names_and_doubled_cells(spark, scratch_dir):
    names = ["BREAD/BAKERY", "bread/bakery", " bread/bakery", "a.b`c", "x, (y); {z}=1", "é 日本", "Store_Nbr", "new\nline"]
    rows = [(1, name, float(i) / 3) for i, name in enumerate(names)] + [(2, names[0], 5.0), (2, names[0], 5.0), (2, names[3], -0.0)]
    frame = spark.createDataFrame(rows, "store_nbr int, family string, sales double").selectExpr("*", "date'2023-01-01' as sale_date")
    back = {(r.store_nbr, r.family): r.sales for r in x.exchange_panel(frame, f"{scratch_dir}/panel").collect()}
    assert len(back) == 2 * len(names)
    assert all(back[1, name] == float(i) / 3 for i, name in enumerate(names))
    assert back[2, names[0]] is None and back[2, names[3]] == 0.0 and back[2, names[1]] is None
    assert spark.read.parquet(f"{scratch_dir}/panel/conflicts").count() == 2


def test_declared_levels(spark):
    rows = [(1, "primary", "feb", "yes"), (2, "unknown", "Feb", "no"), (3, " primary", "dec", "no")]
    frame = spark.createDataFrame(rows, "contact_id bigint, education string, month string, y string")
    assert [tuple(r) for r in x.level_positions(frame, "contact_id", x.CATEGORY_LEVELS).orderBy("contact_id").collect()] == \
        [(1, 1, 2, 1), (2, None, None, 2), (3, None, 12, 2)]
    assert {tuple(r) for r in x.undeclared_values(frame, x.CATEGORY_LEVELS).collect()} == {("education", "unknown", 1), ("month", "Feb", 1), ("education", " primary", 1)}


@pytest.mark.parametrize("values", [[], [1234567.5], [1.005, 1.005, 1.005], [-0.5, 2000.25, 3.1, 4.7], [4.1] * 7 + [3.3]])
def test_summary_rounds_exact_values(spark, values):
    frame = spark.createDataFrame([(v,) for v in values], "v double")
    found = {r.summary: r.v for r in x.summary_text(frame, ["v"]).collect()}
    exact, n = [Decimal(str(v)) for v in values], len(values)
    with localcontext() as context:
        context.prec = 60
        text = lambda d: f"{d.quantize(Decimal('0.01'), ROUND_HALF_UP):,}"
        assert found["count"] == f"{n}.00"
        assert found["mean"] == (text(sum(exact) / n) if n else None)
        deviation = (sum((v - sum(exact) / n) ** 2 for v in exact) / (n - 1)).sqrt() if n > 1 else None
        assert found["stddev"] == (text(deviation) if n > 1 else None)
        assert (found["min"], found["max"]) == ((text(min(exact)), text(max(exact))) if n else (None, None))


def test_margin_interval_is_near_a_plain_bootstrap(spark):
    rng = np.random.default_rng(4)
    sales = rng.integers(1, 9000, 900) * 100
    profit = (sales * rng.normal(0.2, 0.3, 900)).astype(int)
    rows = [(i, ["A", "B", None][i % 3], int(s), int(p)) for i, (s, p) in enumerate(zip(sales, profit))] + [(5000, "C", 0, 0)]
    frame = spark.createDataFrame(rows, "order_id bigint, country string, sales bigint, profit bigint")
    found = {r.country: r for r in mi.margin_intervals(frame).collect()}
    again = {r.country: r for r in mi.margin_intervals(frame.orderBy("sales").repartition(5)).collect()}
    assert found == again and found["C"].margin is None and found["C"].margin_low is None
    for number, country in enumerate(["A", "B", None]):
        own_sales, own_profit = sales[number::3], profit[number::3]
        picks = rng.integers(0, 300, (20_000, 300))
        low, high = np.quantile(own_profit[picks].sum(1) / own_sales[picks].sum(1), [0.025, 0.975])
        row = found[country]
        assert row.orders == 300 and math.isclose(row.margin, own_profit.sum() / own_sales.sum())
        assert abs(row.margin_low - low) < 0.15 * (high - low) and abs(row.margin_high - high) < 0.15 * (high - low)


def test_margins_follow_the_tables(spark, sf_small):
    found = mi.run_regional_margin_interval(spark, sf_small).collect()
    assert found and all(r.margin_low <= r.margin <= r.margin_high for r in found if r.orders >= 100)
