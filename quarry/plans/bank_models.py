"""Bank campaign subscription models.

Rows are cleaned contacts with an age group; the label is ``y`` ('yes' is
positive). Training rows are the stratified 85% split. Categories become
indicator vectors and numbers are standardized, both fitted on training rows
only, in one Spark ML pipeline.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import metrics as mt
from quarry.operators.forests import Forests, bin_edges, forest_chance, grow_forests, held_out_accuracy, pack
from quarry.operators.logistic import fit_folds, score_folds
from quarry.operators.sampling import assign_folds, oversample_minority
from quarry.plans.preparation import bank_training_rows
from quarry.sources.tables import Tables

SEED = 42
ID = "contact_id"
CATEGORIES = ["job", "marital", "education", "credit_default", "housing", "loan", "month",
              "age_group"]
NUMBERS = ["age", "balance", "day", "duration", "campaign", "pdays", "previous"]


def encoder(categories=CATEGORIES, numbers=NUMBERS) -> Pipeline:
    """Indexers and indicator vectors for categories, scaled numbers, one vector."""
    stages, parts = [], []
    if categories:
        stages.append(StringIndexer(inputCols=list(categories), handleInvalid="keep",
                                    outputCols=[f"{c}_ix" for c in categories]))
        stages.append(OneHotEncoder(inputCols=[f"{c}_ix" for c in categories],
                                    outputCols=[f"{c}_oh" for c in categories],
                                    handleInvalid="keep"))
        parts += [f"{c}_oh" for c in categories]
    if numbers:
        stages.append(VectorAssembler(inputCols=list(numbers), outputCol="_nums"))
        stages.append(StandardScaler(inputCol="_nums", outputCol="_nums_scaled", withMean=True))
        parts.append("_nums_scaled")
    stages.append(VectorAssembler(inputCols=parts, outputCol="features"))
    return Pipeline(stages=stages)


def labelled_split(contacts: DataFrame) -> tuple[DataFrame, DataFrame]:
    rows = bank_training_rows(contacts).withColumn(
        "label", (F.col("y") == "yes").cast("double"))
    return rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")


def _scored(model, frame: DataFrame) -> DataFrame:
    out = model.transform(frame)
    return out.select(F.col(ID).alias("id"), F.col("label").cast("int").alias("label"),
                      vector_to_array("probability")[1].alias("score"),
                      F.col("prediction").cast("int").alias("predicted"))


def subscription_model(contacts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Balanced unpenalized logistic regression; (test predictions, scored test rows)."""
    train, test = labelled_split(contacts)
    balanced = oversample_minority(train, ID, "y", "yes", SEED)
    pipe = Pipeline(stages=[encoder(), LogisticRegression(regParam=0.0, maxIter=200)])
    model = pipe.fit(balanced)
    scored = _scored(model, test)
    out = scored.select(F.col("id").alias(ID), F.col("score").alias("probability"),
                        F.when(F.col("score") > 0.5, "yes").otherwise("no").alias("predicted"))
    return out, scored


def run_bank_subscription_model(spark: SparkSession, base_dir: str) -> DataFrame:
    return subscription_model(Tables(spark, base_dir).bank_contacts)[0]


def weighted_forest(contacts: DataFrame, yes_weight: float = 3.0) -> tuple[DataFrame, DataFrame]:
    """Forest of 100 trees, sqrt(p) features per split, 'yes' rows weighted 3."""
    train, test = labelled_split(contacts)
    train = train.persist()
    coder = encoder().fit(train)
    rows = coder.transform(train).select(F.col(ID).alias("id"), F.lit(0).alias("fold"), "label",
                                         vector_to_array("features").alias("x"))
    edges = bin_edges(rows)
    blocks = pack(rows, edges).persist()
    forest = grow_forests(blocks, Forests(edges, [np.arange(len(edges))], [-1], trees=100, seed=SEED), depth=10,
                          weights=(1.0, yes_weight))
    blocks.unpersist()
    train.unpersist()
    scored = coder.transform(test).select(F.col(ID).alias("id"), F.col("label").cast("int").alias("label"),
                                          forest_chance("features", forest).alias("score"))
    scored = scored.withColumn("predicted", (F.col("score") > 0.5).cast("int"))
    out = scored.select(F.col("id").alias(ID),
                        F.when(F.col("predicted") == 1, "yes").otherwise("no").alias("predicted"))
    return out, scored


def run_forest_weighted(spark: SparkSession, base_dir: str) -> DataFrame:
    return weighted_forest(Tables(spark, base_dir).bank_contacts)[0]


def repeated_cv(contacts: DataFrame, k: int = 10, repeats: int = 3) -> DataFrame:
    """Accuracy and kappa of logistic regression on each held-out fold, plus means.

    Folds are stratified and balanced (see ``assign_folds``), and all models are fitted together.
    Without a penalty a model predicts the same however its columns are scaled or numbered, so one
    encoding serves all folds.
    """
    train = labelled_split(contacts)[0].persist()
    folds = assign_folds(train, ID, "y", k=k, repeats=repeats, seed=SEED)
    coded = encoder().fit(train).transform(train).select(F.col(ID).cast("string").alias("id"), "label", "features")
    data = coded.join(folds, "id").select("repeat", "fold", "label", "features").persist()
    scored = score_folds(data, fit_folds(data, k, repeats))
    found = {(m["repeat"], m["fold"]): m for m in mt.binary_metrics(scored, groups=("repeat", "fold")).collect()}
    data.unpersist()
    train.unpersist()
    rows = [(r, f, *((found[r, f]["accuracy"], found[r, f]["kappa"]) if (r, f) in found else (0.0, 0.0)))
            for r in range(1, repeats + 1) for f in range(k)]
    out = contacts.sparkSession.createDataFrame(rows, "repeat int, fold int, accuracy double, kappa double")
    means = out.agg(F.lit(0).alias("repeat"), F.lit(-1).alias("fold"),
                    F.avg("accuracy").alias("accuracy"), F.avg("kappa").alias("kappa"))
    return out.unionByName(means)


def run_repeated_cv(spark: SparkSession, base_dir: str) -> DataFrame:
    return repeated_cv(Tables(spark, base_dir).bank_contacts)


def recursive_elimination(contacts: DataFrame, k: int = 5, trees: int = 30) -> DataFrame:
    """Feature-subset size chosen by cross-validated forest accuracy.

    In each fold a forest on all source columns ranks them by summed
    importance (indicator columns add up to their source column); forests on
    the top 1..p columns are scored on the held-out fold. The forests of all
    folds and sizes are grown together. Rows: size, mean
    accuracy over folds, the columns most often in the top ``size``, and
    ``best`` for the smallest size with the highest accuracy.
    """
    columns = CATEGORIES + NUMBERS
    train = labelled_split(contacts)[0].persist()
    folds = assign_folds(train, ID, "y", k=k, repeats=1, seed=SEED)
    coder = encoder().fit(train)
    coded = coder.transform(train).select(F.col(ID).cast("string").alias("id"), "label",
                                          vector_to_array("features").alias("x"))
    rows = coded.join(folds, "id").select("id", "fold", "label", "x")
    edges = bin_edges(coded)
    blocks = pack(rows, edges).persist()
    widths = [*coder.stages[1].categorySizes, *[1] * len(NUMBERS)]
    places = dict(zip(columns, np.split(np.arange(len(edges)), np.cumsum(widths)[:-1])))

    whole = grow_forests(blocks, Forests(edges, [np.arange(len(edges))] * k, list(range(k)), trees, SEED), depth=8)
    rankings = [sorted(columns, key=lambda c: (-gains[places[c]].sum(), c)) for gains in whole.gains]
    jobs = [(fold, size) for fold in range(k) for size in range(1, len(columns))]
    kept = [np.sort(np.concatenate([places[c] for c in rankings[fold][:size]])) for fold, size in jobs]
    forests = grow_forests(blocks, Forests(edges, kept, [fold for fold, _ in jobs], trees, SEED), depth=8)
    accuracy = dict(zip(jobs, held_out_accuracy(blocks, forests)))
    accuracy |= {(fold, len(columns)): share for fold, share in enumerate(held_out_accuracy(blocks, whole))}
    blocks.unpersist()
    train.unpersist()
    found = []
    for size in range(1, len(columns) + 1):
        votes = Counter(c for ranking in rankings for c in ranking[:size])
        chosen = sorted(votes, key=lambda c: (-votes[c], c))[:size]
        found.append((size, sum(accuracy[fold, size] for fold in range(k)) / k, ",".join(chosen)))
    best = max(found, key=lambda r: (r[1], -r[0]))[0]
    out = contacts.sparkSession.createDataFrame(found, "size int, accuracy double, features string")
    return out.withColumn("best", F.col("size") == F.lit(best))


def run_recursive_elimination(spark: SparkSession, base_dir: str) -> DataFrame:
    return recursive_elimination(Tables(spark, base_dir).bank_contacts)
