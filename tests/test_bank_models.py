"""Bank subscription models against their quality bars."""

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from quarry.operators.logistic import fit_folds, score_folds
from quarry.plans import bank_models as bm
from quarry.sources.tables import Tables


def test_repeated_cv(spark, sf_small):
    out = bm.run_repeated_cv(spark, sf_small).toPandas()
    assert len(out) == 31
    mean = out[(out["repeat"] == 0) & (out["fold"] == -1)].iloc[0]
    assert mean["accuracy"] >= 0.85


def test_recursive_elimination(spark, sf_small):
    out = bm.recursive_elimination(Tables(spark, sf_small).bank_contacts, trees=10).toPandas()
    assert out["best"].sum() == 1 and len(out) == len(bm.CATEGORIES) + len(bm.NUMBERS)


def test_folds_fitted_together_match_single_fits(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(600, 3))
    label = (rng.random(600) < 1 / (1 + np.exp(0.5 - x @ [1.0, -2.0, 0.5]))).astype(float)
    rows = [(1 + i % 2, i // 2 % 3, float(y), Vectors.dense(v)) for i, (v, y) in enumerate(zip(x, label))]
    data = spark.createDataFrame(rows, ["repeat", "fold", "label", "features"])
    weights = fit_folds(data, k=3, repeats=2)
    for repeat, fold in ((1, 0), (2, 2)):
        model = LogisticRegression(regParam=0.0, tol=1e-10).fit(data.where(f"repeat = {repeat} AND fold != {fold}"))
        assert np.allclose(weights[repeat - 1, fold], [model.intercept, *model.coefficients], atol=1e-3)
    assert score_folds(data, weights).where("label = predicted").count() > 400
