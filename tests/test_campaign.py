"""The ranked contact list: every contact once, unseen by its model, in ten even groups."""

import os

import pytest
from pyspark.ml import PipelineModel

from quarry.plans import campaign
from quarry.sources.tables import Tables


def test_deciles_capture_enough_subscriptions(spark, sf_small, scratch_dir):
    contacts = Tables(spark, sf_small).bank_contacts
    folder = os.path.join(scratch_dir, "campaign")
    report = campaign.target_contacts(contacts, folder).orderBy("decile").collect()
    assert [r.decile for r in report] == list(range(1, 11))
    assert sum(r.contacts for r in report) == contacts.count()
    assert sum(r.subscriptions for r in report) == contacts.where("y = 'yes'").count()
    assert report[2].captured >= 0.34 and report[-1].captured == pytest.approx(1.0)
    scores = spark.read.parquet(f"{folder}/scores")
    best = scores.orderBy("score", ascending=False).first()
    assert best.decile == 1 and scores.count() == scores.select("contact_id").distinct().count() == contacts.count()
    model = PipelineModel.load(f"{folder}/model")
    assert campaign.scored(model, campaign.contact_rows(contacts)).count() == contacts.count()


@pytest.mark.parametrize("count", [0, 1, 7, 10, 23])
def test_group_sizes_and_ties(spark, count):
    scores = spark.createDataFrame([(i, float(i % 2), 0.1 * (i // 5)) for i in range(count)], "contact_id bigint, label double, score double")
    rows = {r.contact_id: r.decile for r in campaign.with_deciles(scores).collect()}
    order = sorted(range(count), key=lambda i: (-0.1 * (i // 5), i))
    expected = [decile + 1 for decile in range(10) for _ in range(count // 10 + (decile < count % 10))]
    assert [rows[i] for i in order] == expected


def test_a_fold_is_scored_by_the_other_folds(spark, sf_tiny):
    """Turning round the labels of one fold leaves its own scores as they are."""
    rows = campaign.contact_rows(Tables(spark, sf_tiny).bank_contacts)
    turned = rows.withColumn("label", (1 - rows["label"]) * (rows["fold"] == 0).cast("int") + rows["label"] * (rows["fold"] != 0).cast("int"))
    before = dict(campaign.cross_scores(rows).join(rows.where("fold = 0").select("contact_id"), "contact_id").select("contact_id", "score").collect())
    after = dict(campaign.cross_scores(turned).select("contact_id", "score").collect())
    assert before and all(after[i] == pytest.approx(score, abs=1e-6) for i, score in before.items())
