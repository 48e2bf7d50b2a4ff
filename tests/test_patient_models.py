"""Clinical models: closed forms against NumPy, learned models against quality bars."""

import math

import numpy as np
import pandas as pd
import pytest
from quarry.plans import patient_models as pm
from quarry.sources.tables import Tables


def _auc(df_pd, label, score):
    pos = df_pd[df_pd[label] == 1][score].to_numpy()
    neg = df_pd[df_pd[label] == 0][score].to_numpy()
    return ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) \
        / (len(pos) * len(neg))


@pytest.fixture(scope="module")
def split(spark, sf_small):
    train, test, feats = pm.prepared_split(Tables(spark, sf_small).patients, pm.CLASS_LABEL)
    return train.toPandas(), test.toPandas(), feats


def test_naive_bayes_closed_form(spark, sf_small, split):
    train, test, feats = split
    got = pm.run_naive_bayes(spark, sf_small).toPandas().set_index("patient_id")
    ll = {}
    for c, g in train.groupby("label"):
        prior = np.log(len(g) / len(train))
        m, v = g[feats].mean().to_numpy(), g[feats].var(ddof=0).to_numpy()
        x = test[feats].to_numpy()
        ll[c] = prior - 0.5 * np.log(2 * np.pi * v).sum() - ((x - m) ** 2 / (2 * v)).sum(1)
    p1 = 1 / (1 + np.exp(ll[0] - ll[1]))
    want = pd.Series(p1, index=test["patient_id"])
    assert np.allclose(got.loc[want.index, "probability"], want, atol=1e-6)


def test_knn_matches_brute_force(spark, sf_small, split):
    train, test, feats = split
    got = pm.run_knn_classifier(spark, sf_small).toPandas().set_index("patient_id")
    tx, rx = test[feats].to_numpy(), train[feats].to_numpy()
    d = ((tx[:, None, :] - rx[None, :, :]) ** 2).sum(-1)
    ids = train["patient_id"].to_numpy()
    for i, pid in enumerate(test["patient_id"]):
        order = np.lexsort((ids, d[i]))[:5]
        share = train["label"].to_numpy()[order].mean()
        assert math.isclose(got.loc[pid, "probability"], share)


def test_forest_and_mlp_quality(spark, sf_small, split):
    _, test, _ = split
    truth = test.set_index("patient_id")["label"]
    for run, bar in [(pm.run_forest_classifier, 0.75), (pm.run_mlp_classifier, 0.7)]:
        out = run(spark, sf_small).toPandas()
        out["label"] = truth.loc[out["patient_id"]].to_numpy()
        assert _auc(out, "label", "probability") >= bar


def test_ols_matches_numpy(spark, sf_small):
    patients = Tables(spark, sf_small).patients
    feats = pm.feature_names(patients, pm.REG_LABEL)
    got = pm.ols_summary(patients, feats, pm.REG_LABEL).toPandas().set_index("term")
    pdf = patients.toPandas()
    x = np.column_stack([np.ones(len(pdf)), pdf[feats].to_numpy(float)])
    y = pdf[pm.REG_LABEL].to_numpy(float)
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ beta
    sigma2 = resid @ resid / (len(y) - x.shape[1])
    se = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * sigma2)
    assert np.allclose(got.loc[["intercept", *feats], "estimate"], beta, rtol=1e-6, atol=1e-8)
    assert np.allclose(got.loc[["intercept", *feats], "std_error"], se, rtol=1e-5)
    assert ((got["p_value"] >= 0) & (got["p_value"] <= 1)).all()


def test_t_p_value_known():
    from quarry.functions.stats import chi2_upper, t_two_sided
    assert math.isclose(t_two_sided(2.0, 10), 0.0733880347, rel_tol=1e-6)
    assert math.isclose(chi2_upper(3.84145882, 1), 0.05, rel_tol=1e-6)
    assert math.isclose(chi2_upper(18.3070381, 10), 0.05, rel_tol=1e-6)


def test_ridge_grid_matches_numpy(spark, sf_small):
    out = pm.run_ridge_grid_search(spark, sf_small).toPandas().set_index("alpha")
    assert out["best"].sum() == 1
    train, _, feats = pm.prepared_split(Tables(spark, sf_small).patients, pm.REG_LABEL)
    from quarry.operators.sampling import assign_folds
    folds = assign_folds(train.select("patient_id", "label"), "patient_id", "label", 5).toPandas()
    tp = train.toPandas()
    tp["id"] = tp["patient_id"].astype(str)
    tp = tp.merge(folds[["id", "fold"]], on="id")
    alpha = 10.0
    r2s = []
    for f in range(5):
        a, b = tp[tp.fold != f], tp[tp.fold == f]
        xa = a[feats].to_numpy(); ya = a["label"].to_numpy(float)
        mx, my = xa.mean(0), ya.mean()
        beta = np.linalg.solve((xa - mx).T @ (xa - mx) + alpha * np.eye(len(feats)),
                               (xa - mx).T @ (ya - my))
        pred = my + (b[feats].to_numpy() - mx) @ beta
        yb = b["label"].to_numpy(float)
        r2s.append(1 - ((yb - pred) ** 2).sum() / ((yb - yb.mean()) ** 2).sum())
    assert math.isclose(out.loc[alpha, "mean_r2"], np.mean(r2s), rel_tol=1e-8)


def test_regressions_quality(spark, sf_small):
    patients = Tables(spark, sf_small).patients
    train, test, _ = pm.prepared_split(patients, pm.REG_LABEL)
    tp, te = train.toPandas(), test.toPandas().set_index("patient_id")
    forest = pm.run_forest_regression(spark, sf_small).toPandas().set_index("patient_id")
    y = te.loc[forest.index, "label"].to_numpy(float)
    r2 = 1 - ((y - forest["prediction"]) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    r2_mean = 1 - ((y - tp["label"].mean()) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    assert r2 >= r2_mean - 0.05
    lasso = pm.run_lasso_regression(spark, sf_small).toPandas()
    assert (lasso["coefficient"] == 0).sum() >= 1
    imp = pm.run_feature_importance(spark, sf_small).toPandas()
    for _, g in imp.groupby("label"):
        assert math.isclose(g["importance"].sum(), 1.0, rel_tol=1e-9) and g["rank"].min() == 1


def test_tree_fits_training_rows(spark, sf_small):
    from pyspark.ml.regression import DecisionTreeRegressor
    train, _, _ = pm.prepared_split(Tables(spark, sf_small).patients, pm.REG_LABEL)
    model = DecisionTreeRegressor(maxDepth=30, maxBins=1024, seed=42).fit(train)
    pred = model.transform(train).toPandas()
    mse = ((pred["label"] - pred["prediction"]) ** 2).mean()
    assert mse <= 0.1 * pred["label"].var(ddof=0)


def test_clusters_and_axes(spark, sf_small):
    clusters = pm.run_kmeans_clusters(spark, sf_small).toPandas()
    assert sorted(clusters["cluster"].unique()) == [0, 1, 2, 3]
    elbow = pm.run_kmeans_elbow(spark, sf_small).toPandas().sort_values("k")
    vals = elbow["inertia"].to_numpy()
    assert all(vals[i + 1] <= vals[i] * 1.02 for i in range(len(vals) - 1))
    data, feats = pm.standardized_all(Tables(spark, sf_small).patients)
    x = data.select(*feats).toPandas().to_numpy()
    assert math.isclose(vals[0], ((x - x.mean(0)) ** 2).sum(), rel_tol=1e-9)
    scores, shares = pm.principal_axes(Tables(spark, sf_small).patients)
    s = scores.toPandas()
    w, v = np.linalg.eigh(np.cov(x.T, ddof=0))
    top = v[:, np.argmax(w)]
    top = top if top[np.argmax(np.abs(top))] > 0 else -top
    assert np.allclose(s.sort_values("patient_id")["pc1"].to_numpy(),
                       (data.select("patient_id", *feats).toPandas().sort_values("patient_id")[feats].to_numpy()) @ top,
                       atol=1e-8)
    profile = pm.run_cluster_profile(spark, sf_small).toPandas()
    assert profile.groupby("cluster")["size"].first().sum() == len(x)


def test_mlp_regression_quality(spark, sf_small):
    out = pm.run_mlp_regression(spark, sf_small).toPandas().set_index("patient_id")
    _, test, _ = pm.prepared_split(Tables(spark, sf_small).patients, pm.REG_LABEL)
    y = test.toPandas().set_index("patient_id").loc[out.index, "label"].to_numpy(float)
    assert np.isfinite(out["prediction"]).all()
    assert ((y - out["prediction"]) ** 2).mean() <= 1.1 * y.var(ddof=0)


def test_network_gradient_matches_finite_difference():
    from quarry.operators import neural
    rng = np.random.default_rng(0)
    params = neural.init_weights([3, 4, 1], 1)
    params[-2] = rng.normal(size=params[-2].shape)
    x, y = rng.normal(size=(5, 3)), rng.normal(size=5)
    g = neural.gradients(params, x, y)

    def loss(ps):
        return ((neural.forward(ps, x)[0] - y) ** 2).sum()
    eps = 1e-6
    bumped = [p.copy() for p in params]
    bumped[0][1, 2] += eps
    assert math.isclose((loss(bumped) - loss(params)) / eps, g[0][1, 2], rel_tol=1e-4, abs_tol=1e-6)
