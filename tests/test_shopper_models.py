"""Purchase-amount regressions on shopper rows built here with a known signal."""

import os

import numpy as np
from pyspark.ml import Pipeline, PipelineModel

from quarry.plans.shopper_models import purchase_amount_models


def _shoppers(spark, n=400, seed=3):
    rng = np.random.default_rng(seed)
    size = rng.choice(["S", "M", "L"], n)
    season = rng.choice(["Winter", "Summer"], n)
    age = rng.integers(18, 70, n)
    rating = rng.uniform(2.5, 5.0, n).round(1)
    amount = 20 + age * 0.8 + np.where(size == "L", 25, 0) + rng.normal(0, 2, n)
    rows = []
    for i in range(n):
        rows.append((i + 1, int(age[i]), str(size[i]), str(season[i]), int(round(amount[i])),
                     float(rating[i])))
    # odd rows: a missing size, a missing rating, a missing amount
    rows.append((n + 1, 40, None, "Winter", 52, 3.0))
    rows.append((n + 2, 41, "M", "Summer", 53, None))
    rows.append((n + 3, 42, "S", "Summer", None, 4.0))
    schema = ("customer_id bigint, age int, size string, season string, "
              "purchase_amount_usd int, review_rating double")
    return spark.createDataFrame(rows, schema)


def test_models_fit_signal_and_report_each_split(spark, scratch_dir):
    shoppers = _shoppers(spark)
    metrics, profile = purchase_amount_models(shoppers, os.path.join(scratch_dir, "models"))
    got = {(r.model, r.split): r for r in metrics.collect()}
    assert set(got) == {(m, s) for m in ("linear", "forest") for s in ("train", "validation", "test")}
    assert sum(got[("linear", s)].rows for s in ("train", "validation", "test")) == 402
    assert got[("linear", "test")].r2 > 0.9
    assert got[("forest", "test")].r2 > 0.5
    for r in got.values():
        assert abs(r.rmse ** 2 - r.mse) < 1e-6 * max(1.0, r.mse)
        # one indicator per level plus one for NULL or unseen: size 3 + 1,
        # season 2 + 1; then the two numbers
        p = 4 + 3 + 2
        assert abs(r.adj_r2 - (1 - (1 - r.r2) * (r.rows - 1) / (r.rows - p - 1))) < 1e-9
    missing = {r.column_name: r.null_count for r in profile.collect()}
    assert missing["size"] == 1 and missing["purchase_amount_usd"] == 1
    reloaded = PipelineModel.load(os.path.join(scratch_dir, "models", "linear"))
    assert reloaded.transform(shoppers).where("prediction IS NULL").count() == 0


def test_encoders_are_fitted_once_for_both_models(spark, scratch_dir, monkeypatch):
    fits, plain = [], Pipeline.fit
    monkeypatch.setattr(Pipeline, "fit", lambda self, *rows: fits.append(self) or plain(self, *rows))
    metrics, _ = purchase_amount_models(_shoppers(spark), scratch_dir)
    assert metrics.count() == 6 and len(fits) == 1
