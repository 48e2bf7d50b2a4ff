"""Shopper purchase-amount regressions.

The shopper table is read with the schema stored in its files. A missing
value profile is taken first; rows without a purchase amount cannot be
scored and are left out. Rows split 70/20/10 (train, validation, test) by a
hash of seed and customer id, so a customer's rows stay in one split. Every
string column is indexed by frequency and expanded into indicator columns;
the numeric columns (customer id aside) are filled with their training mean
where missing and min-max scaled. All of it is fitted on training rows only,
once for both models, and the fitted pipelines are saved
and reloaded before they score the three splits.
"""

from __future__ import annotations

import hashlib

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (Imputer, MinMaxScaler, OneHotEncoder, StringIndexer,
                                VectorAssembler)
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from quarry.operators.profiling import null_profile
from quarry.operators.sampling import split_by_hash
from quarry.plans.evaluation import regression_metrics
from quarry.session import scratch_path
from quarry.sources.tables import table_path

SEED = 42
ID, LABEL = "customer_id", "purchase_amount_usd"
SPLITS, FRACTIONS = ["train", "validation", "test"], [0.7, 0.2, 0.1]


def purchase_encoder(df: DataFrame) -> tuple[list, list[str], list[str]]:
    """Pipeline stages that turn shopper rows into ``features``; (stages, strings, numbers)."""
    strings = [f.name for f in df.schema.fields
               if isinstance(f.dataType, StringType) and f.name not in (ID, LABEL)]
    numbers = [f.name for f in df.schema.fields
               if isinstance(f.dataType, NumericType) and f.name not in (ID, LABEL, "split")]
    stages = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", stringOrderType="frequencyDesc",
                            handleInvalid="keep") for c in strings]
    stages.append(OneHotEncoder(inputCols=[f"{c}_ix" for c in strings],
                                outputCols=[f"{c}_oh" for c in strings], handleInvalid="keep"))
    stages.append(Imputer(inputCols=numbers, outputCols=[f"{c}_filled" for c in numbers],
                          strategy="mean"))
    stages.append(VectorAssembler(inputCols=[f"{c}_filled" for c in numbers], outputCol="_nums"))
    stages.append(MinMaxScaler(inputCol="_nums", outputCol="_nums_scaled"))
    stages.append(VectorAssembler(inputCols=[f"{c}_oh" for c in strings] + ["_nums_scaled"],
                                  outputCol="features"))
    return stages, strings, numbers


def read_shoppers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shopper table with the schema its Parquet footers carry."""
    return spark.read.parquet(table_path(base_dir, "shopper_purchases"))


def purchase_amount_models(shoppers: DataFrame, model_dir: str
                           ) -> tuple[DataFrame, DataFrame]:
    """Fit, save, reload and evaluate both models; (metrics, missing-value profile)."""
    profile = null_profile(shoppers)
    rows = (split_by_hash(shoppers.where(F.col(LABEL).isNotNull()), ID, SEED, FRACTIONS, SPLITS)
            .withColumn("label", F.col(LABEL).cast("double")))
    train = rows.where(F.col("split") == "train")
    stages, _, _ = purchase_encoder(shoppers)
    models = {
        "linear": LinearRegression(maxIter=100, regParam=0.0),
        "forest": RandomForestRegressor(numTrees=100, maxDepth=10, seed=SEED),
    }
    encode = Pipeline(stages=stages).fit(train)
    coded = encode.transform(train).select("features", "label").persist()
    scored, width = None, None
    for name, estimator in models.items():
        path = f"{model_dir}/{name}"
        PipelineModel([*encode.stages, estimator.fit(coded)]).write().overwrite().save(path)
        fitted = PipelineModel.load(path)
        out = fitted.transform(rows)
        if width is None:
            width = out.schema["features"].metadata["ml_attr"]["num_attrs"]
        part = out.select(F.lit(name).alias("model"), "split", "label", "prediction")
        scored = part if scored is None else scored.unionByName(part)
    coded.unpersist()
    return regression_metrics(scored, width), profile


def run_purchase_amount_model(spark: SparkSession, base_dir: str) -> DataFrame:
    tag = hashlib.md5(base_dir.encode()).hexdigest()[:12]
    metrics, _ = purchase_amount_models(read_shoppers(spark, base_dir),
                                        scratch_path(spark, f"shopper-models-{tag}"))
    return metrics
