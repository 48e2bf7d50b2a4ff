"""Whom to call first: bank contacts ranked by their predicted chance of subscribing.

Contacts are dealt into folds by a hash of their id. Each fold is scored by a model fitted on the
other folds, so no contact is judged by a model that has seen its own answer. The ranked list is
cut into ten groups, and the report shows what calling each further tenth would bring.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, QuantileDiscretizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.joins import attach_row
from quarry.operators.ranking import ranked_rows
from quarry.operators.sampling import row_hash
from quarry.session import scratch_path
from quarry.sources.tables import Tables

ID = "contact_id"
FOLDS = 5
GROUPS = 10
SEED = 42
MISSING = "unknown"
CATEGORIES = ["job", "marital", "education", "credit_default", "housing", "loan", "contact", "month", "poutcome"]
#: The call's duration is known only after the call and takes no part.
NUMBERS = ["age", "balance", "day", "campaign", "pdays", "previous"]


def contact_rows(contacts: DataFrame) -> DataFrame:
    """Features and label of each contact. A missing category is a level of its own."""
    levels = [F.coalesce(F.col(c), F.lit(MISSING)).alias(c) for c in CATEGORIES]
    numbers = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in NUMBERS]
    fold = F.floor(row_hash(SEED, F.col(ID)) * FOLDS).cast("int")
    return contacts.select(ID, *levels, *numbers, (F.col("y") == "yes").cast("double").alias("label"), fold.alias("fold"))


def chance_model() -> Pipeline:
    """Logistic regression over levels and over bands of the numbers, whose effect needn't be straight."""
    bands, codes = [f"{c}_band" for c in NUMBERS], [f"{c}_code" for c in CATEGORIES]
    return Pipeline(stages=[
        StringIndexer(inputCols=CATEGORIES, outputCols=codes, handleInvalid="keep"),
        QuantileDiscretizer(inputCols=NUMBERS, outputCols=bands, numBuckets=10, handleInvalid="keep"),
        OneHotEncoder(inputCols=codes + bands, outputCols=[f"{c}_set" for c in codes + bands], handleInvalid="keep", dropLast=False),
        VectorAssembler(inputCols=[f"{c}_set" for c in codes + bands], outputCol="features"),
        LogisticRegression(regParam=0.002, maxIter=60)])


def scored(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return model.transform(rows).select(ID, "label", vector_to_array("probability")[1].alias("score"))


def cross_scores(rows: DataFrame) -> DataFrame:
    """Every contact with its score from a model fitted on the other folds.

    Where the other folds hold nobody, as with a single contact, the score is 0.
    """
    folds = [row["fold"] for row in rows.select("fold").distinct().orderBy("fold").collect()]  # at most FOLDS
    if len(folds) < 2:
        return rows.select(ID, "label", F.lit(0.0).alias("score"))
    score = lambda fold: scored(chance_model().fit(rows.where(F.col("fold") != fold)), rows.where(F.col("fold") == fold))
    with ThreadPoolExecutor(max_workers=len(folds)) as pool:
        return reduce(DataFrame.unionByName, pool.map(score, folds))


def with_deciles(scores: DataFrame) -> DataFrame:
    """Add ``decile``: ten groups by falling score, ties by id; sizes differ by one at most, larger ones first."""
    falling = scores.select(ID, "label", "score", (-F.col("score")).alias("fall"), F.lit(0).alias("all"))
    ranked = attach_row(ranked_rows(falling, "all", ["fall", ID]), scores.agg(F.count("*").alias("total")))
    size, larger = F.floor(F.col("total") / GROUPS), F.col("total") % GROUPS
    in_larger = F.floor(F.col("rank") / (size + 1))
    beyond = larger + F.floor(F.try_divide(F.col("rank") - larger * (size + 1), size))
    decile = F.when(F.col("rank") < larger * (size + 1), in_larger).otherwise(beyond) + 1
    return ranked.select(ID, "label", "score", decile.cast("int").alias("decile"))


def decile_report(ranked: DataFrame) -> DataFrame:
    """Contacts and subscriptions per decile, and the share of all subscriptions reached so far."""
    groups = ranked.groupBy("decile").agg(F.count("*").alias("contacts"), F.sum("label").cast("bigint").alias("subscriptions"))
    up_to = groups.select(F.col("decile").alias("earlier"), F.col("subscriptions").alias("gained"))
    reached = (groups.join(F.broadcast(up_to), F.col("earlier") <= F.col("decile"))  # ten rows each
               .groupBy("decile").agg(F.sum("gained").alias("reached")))
    total = groups.agg(F.sum("subscriptions").alias("total"))
    return attach_row(groups.join(reached, "decile"), total).select(
        "decile", "contacts", "subscriptions", (F.col("subscriptions") / F.col("contacts")).alias("rate"),
        F.try_divide(F.col("reached"), F.col("total")).alias("captured"))


def target_contacts(contacts: DataFrame, folder: str) -> DataFrame:
    """Write the ranked contacts to ``folder``/scores and a model of all contacts to ``folder``/model; returns the report."""
    rows = contact_rows(contacts).persist()
    with_deciles(cross_scores(rows)).write.parquet(f"{folder}/ranked")
    ranked = contacts.sparkSession.read.parquet(f"{folder}/ranked")
    ranked.select(ID, "score", "decile").write.parquet(f"{folder}/scores")
    if not rows.isEmpty():
        chance_model().fit(rows).write().save(f"{folder}/model")
    rows.unpersist()
    return decile_report(ranked)


def run_campaign_targeting(spark: SparkSession, base_dir: str) -> DataFrame:
    return target_contacts(Tables(spark, base_dir).bank_contacts, scratch_path(spark, f"campaign-{uuid.uuid4().hex}"))
