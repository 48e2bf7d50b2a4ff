"""Evaluation jobs over scored rows from fitted models.

Classification metrics use test patients scored by the Gaussian naive Bayes
model (a closed form, so reruns agree exactly); curves use test loans scored
by logistic regression. Regression metrics compare the linear and forest
models of ejection fraction on their train and test rows.
"""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import metrics as mt
from quarry.plans.loan_models import scored_loans
from quarry.plans.patient_models import (REG_LABEL, forest_regressor, prepared_split,
                                         scored_patients)
from quarry.sources.tables import Tables


def run_threshold_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positives at thresholds 0.5 and 0.3 of patient death probabilities."""
    return mt.threshold_counts(scored_patients(spark, base_dir), (0.5, 0.3))


def run_confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return mt.confusion_counts(scored_patients(spark, base_dir))


def run_binary_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return mt.binary_metrics(scored_patients(spark, base_dir))


def run_classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return mt.classification_report(scored_patients(spark, base_dir))


def run_roc_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    return mt.roc_points(scored_loans(spark, base_dir))


def run_roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    return mt.roc_auc(scored_loans(spark, base_dir))


def regression_metrics(scored: DataFrame, features: int) -> DataFrame:
    """MSE, RMSE, R^2 and adjusted R^2 per (model, split) of scored rows."""
    rows = scored.where(F.col("label").isNotNull() & F.col("prediction").isNotNull())
    err = (F.col("label") - F.col("prediction")) ** 2
    g = rows.groupBy("model", "split").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(err).alias("mse"),
        F.sum(err).alias("_sse"), F.var_pop("label").alias("_var"))
    r2 = 1 - F.col("_sse") / (F.col("_var") * F.col("rows"))
    n = F.col("rows")
    adj = F.when(n > features + 1, 1 - (1 - F.col("r2")) * (n - 1) / (n - features - 1))
    return (g.withColumn("r2", r2)
            .select("model", "split", "rows", "mse", F.sqrt("mse").alias("rmse"), "r2",
                    adj.alias("adj_r2")))


def run_regression_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    train, test, feats = prepared_split(Tables(spark, base_dir).patients, REG_LABEL)
    linear = LinearRegression(maxIter=100).fit(train)
    forest = forest_regressor(train)
    parts = []
    for name, model in (("linear", linear), ("forest", forest)):
        for split, frame in (("train", train), ("test", test)):
            parts.append(model.transform(frame).select(
                F.lit(name).alias("model"), F.lit(split).alias("split"),
                F.col("label").cast("double").alias("label"), "prediction"))
    scored = parts[0]
    for p in parts[1:]:
        scored = scored.unionByName(p)
    return regression_metrics(scored, len(feats))
