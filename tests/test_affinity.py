"""Product pairs against SQL, with baskets of one block and of many."""

import pytest

from quarry.plans import affinity
from quarry.sources.tables import Tables
from tests.oracle import check_against_sql


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
@pytest.mark.parametrize("block", [200, 3])
def test_pairs_match_sql(spark, request, folder, block):
    base = request.getfixturevalue(folder)
    check_against_sql(affinity.product_affinity(Tables(spark, base).order_lines, block), affinity.PRODUCT_AFFINITY_SQL, base)


def test_a_huge_basket_is_dealt_over_groups(spark):
    lines = [(1, p, 1.0, 1, None) for p in range(500)] + [(2, 3, 1.0, 2, None), (2, 4, 1.0, 1, None), (2, 4, 1.0, 1, None),
                                                          (3, 9, 1.0, 1, None), (4, 8, 1.0, 0, None), (4, 7, 1.0, 1, None)]
    frame = spark.createDataFrame(lines, "order_id bigint, product_id int, unit_price double, quantity int, discount double")
    out = {(r.product_a, r.product_b): r for r in affinity.product_affinity(frame, 50).collect()}
    assert len(out) == 500 * 499 // 2 and all(a < b for a, b in out)
    assert out[3, 4].orders == 2 and out[3, 4].share_of_a == 1.0 and out[3, 4].lift == 2 * 4 / (2 * 2)
    assert out[7, 9].orders == 1 and out[7, 9].share_of_b == 0.5
