"""Evaluation jobs and SMOTE / neural loan model."""

import math

import numpy as np
import pandas as pd

from quarry.plans import evaluation as ev
from quarry.plans import loan_models as lm
from quarry.sources.tables import Tables


def test_metric_jobs_agree_with_pandas(spark, sf_small):
    from quarry.plans.patient_models import scored_patients
    scored = scored_patients(spark, sf_small).toPandas()
    cm = ev.run_confusion_matrix(spark, sf_small).toPandas()
    assert len(cm) == 4 and cm["count"].sum() == len(scored)
    bm = ev.run_binary_metrics(spark, sf_small).collect()[0]
    acc = (scored["label"] == scored["predicted"]).mean()
    assert math.isclose(bm.accuracy, acc)
    th = ev.run_threshold_predictions(spark, sf_small).toPandas().set_index("threshold")
    assert th.loc[0.3, "positives"] == (scored["score"] > 0.3).sum()
    rep = ev.run_classification_report(spark, sf_small).toPandas()
    assert set(rep["class"]) >= {"macro avg", "weighted avg"}


def test_roc_jobs(spark, sf_small):
    curve = ev.run_roc_curve(spark, sf_small).toPandas()
    auc = ev.run_roc_auc(spark, sf_small).collect()[0]
    pts = curve.sort_values(["fpr", "tpr"])
    area = np.trapezoid(pts["tpr"], pts["fpr"])
    assert math.isclose(area, auc.auc, rel_tol=1e-9)
    assert curve["threshold"].isna().sum() == 1


def test_regression_metrics(spark, sf_small):
    out = ev.run_regression_metrics(spark, sf_small).toPandas()
    assert len(out) == 4
    assert (out["rmse"] ** 2 - out["mse"]).abs().max() < 1e-9


def test_smote_balances_and_interpolates(spark, sf_small):
    train, _, feats = lm.encoded_split(Tables(spark, sf_small).loan_applications)
    out = lm.smote(train, feats).toPandas()
    counts = out.groupby("default_flag").size()
    assert counts[0] == counts[1]
    orig = out[~out["synthetic"]]
    syn = out[out["synthetic"]]
    minority = np.stack(orig[orig["default_flag"] == 1]["features"].to_numpy())
    lo, hi = minority.min(0), minority.max(0)
    s = np.stack(syn["features"].to_numpy())
    assert (s >= lo - 1e-9).all() and (s <= hi + 1e-9).all()


def test_loan_default_model(spark, sf_small, scratch_dir):
    import os
    out = lm.loan_default_model(spark, sf_small, os.path.join(scratch_dir, "mlp")).toPandas()
    _, test, _ = lm.encoded_split(Tables(spark, sf_small).loan_applications)
    truth = test.select("loan_id", "label").toPandas().set_index("loan_id")["label"]
    out["label"] = truth.loc[out["loan_id"]].to_numpy()
    pos, neg = out[out.label == 1]["probability"].to_numpy(), out[out.label == 0]["probability"].to_numpy()
    auc = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
    assert auc >= 0.65
    rec = lambda col: out[(out.label == 1)][col].mean()
    assert rec("pred_03") >= rec("pred_05")
