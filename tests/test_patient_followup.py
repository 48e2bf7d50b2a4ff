"""Survival curves against SQL, and hazard ratios against a direct evaluation of the likelihood."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.plans import patient_followup as p
from quarry.sources.tables import Tables
from tests.oracle import check_against_sql


def test_survival_curve_matches_sql(spark, sf_small, odd_dir):
    for folder in (sf_small, odd_dir):
        check_against_sql(p.run_patient_survival_curve(spark, folder), p.PATIENT_SURVIVAL_CURVE_SQL, folder)


def test_hazard_model_is_at_the_maximum(spark, sf_small):
    rows = p.run_patient_hazard_model(spark, sf_small).collect()
    data = Tables(spark, sf_small).patients.toPandas()
    x, names = data[[r.feature for r in rows]].to_numpy(float), [r.feature for r in rows]
    b, error = np.array([r.coefficient for r in rows]), np.array([r.std_error for r in rows])
    gradient, curvature = np.zeros(len(names)), np.zeros((len(names), len(names)))
    for i in np.flatnonzero(data.death_event):
        risk = x[data.time >= data.time[i]]
        weight = np.exp((risk - x.mean(0)) @ b)
        weight /= weight.sum()
        mean = weight @ risk
        gradient += x[i] - mean
        curvature += (risk - mean).T @ ((risk - mean) * weight[:, None])
    inverse = np.linalg.inv(curvature)
    assert np.abs(inverse @ gradient / error).max() < 1e-6
    assert error == pytest.approx(np.sqrt(np.diag(inverse)), rel=1e-6)
    assert all(r.ratio_low < r.hazard_ratio < r.ratio_high for r in rows)


def test_hazard_model_without_information(spark, sf_small):
    patients = Tables(spark, sf_small).patients
    found = {r.feature: r.coefficient for r in p.hazard_model(patients.withColumn("sex", F.lit(1)), ["age", "sex"]).collect()}
    assert found["sex"] is None and found["age"] is not None
    assert all(r.coefficient is None for r in p.hazard_model(patients.where("death_event = 0"), ["age", "sex"]).collect())
    assert all(r.coefficient is None for r in p.hazard_model(patients.limit(0), ["age", "sex"]).collect())
