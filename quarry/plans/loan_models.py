"""Loan default models: encoded features, stratified split, synthetic minority
oversampling, a small neural classifier, and save/reload of fitted models.
"""

from __future__ import annotations

import hashlib

from pyspark.ml.classification import (LogisticRegression,
                                       MultilayerPerceptronClassificationModel,
                                       MultilayerPerceptronClassifier)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import features as fe
from quarry.operators.neighbours import nearest_rows
from quarry.operators.ranking import ranked_rows
from quarry.operators.sampling import row_hash, split_stratified
from quarry.plans.preparation import LOAN_NUMERIC, loan_one_hot
from quarry.session import checkpoint_dir, scratch_path
from quarry.sources.tables import Tables

SEED = 42
ID, LABEL = "loan_id", "default_flag"


def encoded_split(loans: DataFrame) -> tuple[DataFrame, DataFrame, list[str]]:
    """Stratified 80/20 split; numeric columns imputed (train mean) and min-max
    scaled on train rows; categories as indicator columns. Adds ``features``."""
    encoded = loan_one_hot(loans)
    feats = [c for c in encoded.columns if c not in (ID, LABEL)]
    split = split_stratified(encoded, ID, LABEL, 0.8, SEED)
    typed = split.select(ID, F.col(LABEL).alias("label"), "split",
                         *[F.col(c).cast("double").alias(c) for c in feats])
    train = typed.where(F.col("split") == "train")
    test = typed.where(F.col("split") == "test")
    means = train.agg(*[F.avg(c).alias(c) for c in feats]).collect()[0].asDict()
    fills = {c: float(means[c] or 0.0) for c in feats}
    train, test = train.na.fill(fills), test.na.fill(fills)
    train, test = fe.min_max_scale(train, [train, test], LOAN_NUMERIC)
    assembler = VectorAssembler(inputCols=feats, outputCol="features")
    return assembler.transform(train), assembler.transform(test), feats


def scored_loans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test loans scored by logistic regression: (id, label, score, predicted)."""
    train, test, _ = encoded_split(Tables(spark, base_dir).loan_applications)
    model = LogisticRegression(maxIter=200, regParam=0.0).fit(train)
    out = model.transform(test)
    return out.select(F.col(ID).alias("id"), F.col("label").cast("int"),
                      vector_to_array("probability")[1].alias("score"),
                      F.col("prediction").cast("int").alias("predicted"))


# ------------------------------------------------------------------------------ SMOTE

def smote(train: DataFrame, feats: list[str], k: int = 5, seed: int = SEED) -> DataFrame:
    """Synthetic minority rows x + u (z - x), z among x's k nearest minority rows.

    The wanted count is majority minus minority. Row j of the synthetic set
    takes base row (j mod m) in hash order, neighbour number h(j) mod k and
    u = h'(j), all from hashes of the seed and j. Neighbours are exact,
    found by the same search as the k-nearest-neighbour classifier.
    Output: ``row_id, synthetic, default_flag, features`` (array of doubles).
    """
    vec = F.array(*[F.col(c) for c in feats])
    rows = train.select(F.col(ID).alias("row_id"), F.col("label").cast("int").alias("y"),
                        vec.alias("x"))
    originals = rows.select("row_id", F.lit(False).alias("synthetic"),
                            F.col("y").alias(LABEL), F.col("x").alias("features"))
    checkpoint_dir(train.sparkSession)
    minority = rows.where(F.col("y") == 1).checkpoint()  # read by every step of the search
    counts = rows.agg(F.count_if(F.col("y") == 1).alias("m"),
                      F.count_if(F.col("y") == 0).alias("big")).collect()[0]
    m, wanted = counts["m"], counts["big"] - counts["m"]
    if m < 2 or wanted <= 0:
        return originals
    nbrs = _minority_neighbours(minority, min(k, m - 1))
    hashed = minority.withColumn("_u", row_hash(seed, F.col("row_id")))
    base = (ranked_rows(hashed.withColumn("_g", F.lit("m")), "_g", ["_u", "row_id"])
            .withColumnRenamed("rank", "_pos").drop("_u", "_g"))
    steps = F.sequence(F.col("_pos").cast("long"), F.lit(wanted - 1).cast("long"),
                       F.lit(m).cast("long"))
    jobs = (base.select("row_id", "x", "_pos")
            .withColumn("_j", F.explode(F.when(F.col("_pos") < wanted, steps)
                                        .otherwise(F.array().cast("array<bigint>")))))
    kk = min(k, m - 1)
    jobs = jobs.withColumn("_rank", F.pmod(F.xxhash64(F.lit(seed), F.col("_j")), F.lit(kk)))
    jobs = jobs.withColumn("_gap", row_hash(seed + 1, F.col("_j")))
    picked = jobs.join(nbrs, (jobs.row_id == nbrs.qid) & (jobs._rank == nbrs.rank))
    synth = F.zip_with("x", "zx", lambda a, b: a + F.col("_gap") * (b - a))
    return originals.unionByName(picked.select(
        F.concat(F.lit("synthetic-"), F.col("_j").cast("string")).alias("row_id"),
        F.lit(True).alias("synthetic"), F.lit(1).alias(LABEL), synth.alias("features")))


def _minority_neighbours(minority: DataFrame, k: int) -> DataFrame:
    """Each minority row's k nearest other minority rows: (qid, rank from 0, zx)."""
    rows = minority.select(F.col("row_id").alias("rid"), "x")
    near = nearest_rows(rows.withColumnRenamed("rid", "qid"), rows, k, with_self=False)
    return (near.join(rows.withColumnRenamed("x", "zx"), "rid")
            .select("qid", (F.col("rank") - 1).cast("long").alias("rank"), "zx"))


def run_oversample_smote(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loan train rows plus synthetic defaults that balance the classes."""
    train, _, feats = encoded_split(Tables(spark, base_dir).loan_applications)
    return smote(train, feats)


# ------------------------------------------------------------------------------ neural model

def loan_default_model(spark: SparkSession, base_dir: str, model_path: str | None = None
                       ) -> DataFrame:
    """SMOTE-balanced training rows, a 16-8-8 network, test probabilities and
    0/1 predictions at 0.5 and 0.3. The fitted model is saved, reloaded and
    the reloaded copy scores the test rows."""
    train, test, feats = encoded_split(Tables(spark, base_dir).loan_applications)
    balanced = smote(train, feats).select(array_to_vector("features").alias("features"),
                                          F.col(LABEL).cast("double").alias("label"))
    model = MultilayerPerceptronClassifier(layers=[len(feats), 16, 8, 8, 2], maxIter=100,
                                           seed=SEED).fit(balanced)
    tag = hashlib.md5(base_dir.encode()).hexdigest()[:12]
    path = model_path or scratch_path(spark, f"loan-mlp-{tag}")
    model.write().overwrite().save(path)
    reloaded = MultilayerPerceptronClassificationModel.load(path)
    prob = vector_to_array("probability")[1]
    return reloaded.transform(test).select(
        F.col(ID), prob.alias("probability"),
        (prob > 0.5).cast("int").alias("pred_05"), (prob > 0.3).cast("int").alias("pred_03"))


def run_loan_default_model(spark: SparkSession, base_dir: str) -> DataFrame:
    return loan_default_model(spark, base_dir)
