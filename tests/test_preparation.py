"""Feature preparation, splits, folds, oversampling and metrics."""

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarry.operators import features as fe
from quarry.operators import ranking
from quarry.operators import sampling as sm
from quarry.plans import preparation as pp
from quarry.sources.tables import Tables
from tests.oracle import check_against_sql

CASES = [
    (pp.run_passenger_title_features, pp.PASSENGER_TITLE_FEATURES_SQL),
    (pp.run_family_size_features, pp.FAMILY_SIZE_FEATURES_SQL),
    (pp.run_bank_contact_cleaning, pp.BANK_CONTACT_CLEANING_SQL),
    (pp.run_age_quintiles, pp.AGE_QUINTILES_SQL),
    (pp.run_shopper_string_index, pp.SHOPPER_STRING_INDEX_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_preparation_matches_sql(spark, sf_small, odd_dir, run, sql):
    check_against_sql(run(spark, sf_small), sql, sf_small)
    check_against_sql(run(spark, odd_dir), sql, odd_dir)


def test_titles_and_bands(spark):
    # made-up passenger names for the test
    df = spark.createDataFrame([(1, "A, Mlle. B"), (2, "A, Dr. B"), (3, "A, Sir. B"), (4, "A B")],
                               "passenger_id long, name string")
    got = {r.passenger_id: r.title for r in pp.passenger_titles(df).collect()}
    assert got == {1: "Miss", 2: "Other", 3: "Sir", 4: None}
    sizes = spark.createDataFrame([(x,) for x in [0, 1, 4, 5, 20, 21]], "s int")
    bands = [r.b for r in sizes.select(fe.right_closed_band(sizes.s).alias("b")).collect()]
    assert bands == [None, "Alone", "Small", "Medium", "Large", None]


def test_stratified_split_keeps_shares(spark, sf_small):
    df = Tables(spark, sf_small).bank_contacts
    out = sm.split_stratified(df, "contact_id", "y", 0.85, 42).toPandas()
    share = out.groupby("y")["split"].apply(lambda s: (s == "train").mean())
    counts = out.groupby("y").size()
    for cls, v in share.items():
        assert abs(v - 0.85) <= max(0.01, 1.0 / counts[cls])
    again = sm.split_stratified(df.repartition(5), "contact_id", "y", 0.85, 42).toPandas()
    assert out.sort_values("contact_id")["split"].tolist() == \
        again.sort_values("contact_id")["split"].tolist()


def test_folds_are_balanced(spark, sf_small):
    folds = pp.run_assign_folds(spark, sf_small).toPandas()
    labels = Tables(spark, sf_small).bank_contacts.select("contact_id", "y").toPandas()
    labels["id"] = labels["contact_id"].astype(str)
    both = folds.merge(labels, on="id")
    assert len(folds) == 3 * len(labels)
    sizes = both.groupby(["repeat", "y", "fold"]).size()
    for (rep, y), g in sizes.groupby(level=[0, 1]):
        n = g.sum()
        assert g.max() - g.min() <= 0.01 * n + 1


def test_oversample_balances_classes(spark, sf_small):
    out = pp.run_oversample_random(spark, sf_small).toPandas()
    no = (out["y"] == "no").sum()
    assert len(out) == 2 * no
    per = out[out["y"] == "yes"].groupby("contact_id").size()
    assert per.max() - per.min() <= 1
    assert out.groupby(["contact_id", "copy"]).size().max() == 1


def test_loan_one_hot_drops_first_level(spark, sf_small):
    out = pp.run_loan_one_hot(spark, sf_small)
    loans = Tables(spark, sf_small).loan_applications.toPandas()
    cols = out.columns
    for c in pp.LOAN_CATEGORIES:
        levels = sorted(loans[c].dropna().unique())
        assert f"{c}_{levels[0]}" not in cols
        assert all(f"{c}_{lv}" in cols for lv in levels[1:])
    pdf = out.toPandas().set_index("loan_id")
    src = loans.set_index("loan_id")
    yes = src["has_mortgage"].map({"Yes": 1, "No": 0})
    assert (pdf["has_mortgage"].fillna(-1) == yes.reindex(pdf.index).fillna(-1)).all()


def test_colliding_hashes_keep_one_row_per_key(spark, monkeypatch):
    monkeypatch.setattr(sm, "row_hash", lambda *_: F.lit(0.5))
    rows = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(40)], "id int, y int")
    folds = sm.assign_folds(rows, "id", "y", 5).toPandas()
    assert sorted(folds.id.astype(int)) == list(range(40))
    assert folds.groupby("fold").size().tolist() == [8] * 5
    more = sm.oversample_minority(rows, "id", "y", 1).toPandas()
    assert (more.y == 1).sum() == (more.y == 0).sum() == 30 and (more["copy"] == 0).sum() == 40


def test_a_common_value_is_ranked_as_one_row(spark):
    rows = spark.range(1000).select(F.lit("c").alias("k"), F.when(F.col("id") < 900, 5.0).otherwise(F.col("id")).alias("v"))
    ranked = ranking.ranked_values(rows, "k", "v").orderBy("v").collect()
    assert len(ranked) == 101 and (ranked[0]["rank"], ranked[0]["count"]) == (0, 900) and ranked[1]["rank"] == 900
    found = {r["p"]: r["v"] for r in ranking.exact_quantiles(rows, "k", "v", [0.5, 0.9, 1.0]).collect()}
    assert found[0.5] == 5.0 and found[1.0] == 999.0 and abs(found[0.9] - (5.0 + 0.1 * 895)) < 1e-6


def test_contact_rules_count_failures(spark):
    rows = [(17, -1, 5, 1, 0, "admin", "primary"), (15, 3, -2, 1, 0, "admin", "primary"), (10, -9, -9, -9, -9, "unknown", "primary"),
            (10, -9, -9, -9, -9, "admin", "unknown"), (40, 1, 1, 1, 0, "Unknown", "primary")]
    frame = spark.createDataFrame(rows, "age int, day int, duration int, campaign int, previous int, job string, education string")
    found = {r.rule: (r.broken, r.failures) for r in pp.contact_rule_checks(frame).collect()}
    assert found == {"age_under_18": (True, 2), "day_negative": (True, 1), "duration_negative": (True, 1),
                     "campaign_negative": (False, 0), "previous_negative": (False, 0)}
    assert {r.failures for r in pp.contact_rule_checks(frame.limit(0)).collect()} == {0}
