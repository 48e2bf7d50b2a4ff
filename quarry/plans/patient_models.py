"""Clinical-records models: death-event classifiers, ejection-fraction
regressions, clusters and principal axes.

Rows split 80/20 by a hash of seed and patient_id; features are standardized
with population deviation fitted on the training rows (or on all rows for the
unsupervised jobs). Classifiers return ``(patient_id, predicted, probability)``
for the test rows; regressions return ``(patient_id, prediction)``.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import MultilayerPerceptronClassifier, RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (DecisionTreeRegressor, LinearRegression,
                                   RandomForestRegressor)
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.stats import t_p_value
from quarry.operators import features as fe
from quarry.operators import linear, neural
from quarry.operators.joins import attach_row
from quarry.operators.neighbours import nearest_rows
from quarry.operators.sampling import assign_folds, split_by_hash
from quarry.sources.tables import Tables

SEED = 42
ID, CLASS_LABEL, REG_LABEL = "patient_id", "death_event", "ejection_fraction"
RIDGE_GRID = [0.01, 0.1, 1.0, 10.0, 100.0]


def feature_names(df: DataFrame, label: str, exclude=()) -> list[str]:
    return [c for c in df.columns if c not in (ID, label, *exclude)]


def prepared_split(patients: DataFrame, label: str) -> tuple[DataFrame, DataFrame, list[str]]:
    """Train and test rows with standardized features and an assembled vector."""
    feats = feature_names(patients, label)
    split = split_by_hash(patients, ID, SEED, [0.8, 0.2], ["train", "test"])
    typed = split.select(ID, F.col(label).alias("label"), "split",
                         *[F.col(c).cast("double").alias(c) for c in feats])
    train = typed.where(F.col("split") == "train")
    test = typed.where(F.col("split") == "test")
    train, test = fe.standardize(train, [train, test], feats)
    assembler = VectorAssembler(inputCols=feats, outputCol="features")
    return assembler.transform(train), assembler.transform(test), feats


def _class_output(scored: DataFrame) -> DataFrame:
    prob = vector_to_array("probability")[1]
    return scored.select(ID, F.col("prediction").cast("int").alias("predicted"),
                         prob.alias("probability"))


# ------------------------------------------------------------------------------ classifiers

def gaussian_naive_bayes(train: DataFrame, test: DataFrame, feats: list[str]) -> DataFrame:
    """Closed-form Gaussian naive Bayes: class priors and per-class normals.

    Per-class counts, means and population variances are one grouped
    aggregate (classes x features numbers); they score the test rows as
    column expressions, with a log-sum-exp for the probability of class 1.
    """
    stats = train.groupBy("label").agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.avg(c).alias(f"_m_{c}") for c in feats],
        *[F.var_pop(c).alias(f"_v_{c}") for c in feats]).collect()
    total = float(sum(r["_n"] for r in stats))
    logliks = {}
    for r in stats:
        ll = F.lit(float(np.log(r["_n"] / total)))
        for c in feats:
            var = float(r[f"_v_{c}"])
            ll = ll - 0.5 * float(np.log(2 * np.pi * var)) \
                - (F.col(c) - float(r[f"_m_{c}"])) ** 2 / (2 * var)
        logliks[int(r["label"])] = ll
    classes = sorted(logliks)
    top = F.greatest(*[logliks[c] for c in classes]) if len(classes) > 1 else logliks[classes[0]]
    z = sum(F.exp(logliks[c] - F.col("_top")) for c in classes)
    p1 = (F.exp(logliks[1] - F.col("_top")) / z) if 1 in logliks else F.lit(0.0)
    scored = test.withColumn("_top", top).withColumn("probability", p1)
    pred = F.lit(classes[0])
    for c in classes[1:]:
        pred = F.when(logliks[c] == F.col("_top"), F.lit(c)).otherwise(pred)
    return scored.select(ID, pred.cast("int").alias("predicted"), "probability")


def run_naive_bayes(spark: SparkSession, base_dir: str) -> DataFrame:
    train, test, feats = prepared_split(Tables(spark, base_dir).patients, CLASS_LABEL)
    return gaussian_naive_bayes(train, test, feats)


def run_forest_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Random forest of 100 trees for death events; test predictions."""
    train, test, _ = prepared_split(Tables(spark, base_dir).patients, CLASS_LABEL)
    model = RandomForestClassifier(numTrees=100, maxDepth=10, seed=SEED).fit(train)
    return _class_output(model.transform(test))


def run_mlp_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Network with two hidden layers of 64 units, 100 iterations, for death events."""
    train, test, feats = prepared_split(Tables(spark, base_dir).patients, CLASS_LABEL)
    model = MultilayerPerceptronClassifier(layers=[len(feats), 64, 64, 2], maxIter=100,
                                           seed=SEED).fit(train)
    out = _class_output(model.transform(test))
    return out.select(ID, "probability",
                      (F.col("probability") > 0.5).cast("int").alias("predicted"))


def knn_vote(train: DataFrame, test: DataFrame, feats: list[str], k: int = 5, id_col: str = ID) -> DataFrame:
    """Exact k-nearest-neighbour vote (Euclidean; distance ties to the smaller id)."""
    x = F.array(*[F.col(c).cast("double") for c in feats]).alias("x")
    near = nearest_rows(test.select(F.col(id_col).alias("qid"), x), train.select(F.col(id_col).alias("rid"), x), k)
    labels = train.select(F.col(id_col).alias("rid"), F.col("label").cast("int").alias("near_label"))
    votes = near.join(labels, "rid").groupBy(F.col("qid").alias(id_col)).agg(F.avg("near_label").alias("probability"))
    return votes.select(id_col, (F.col("probability") > 0.5).cast("int").alias("predicted"), "probability")


def run_knn_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    train, test, feats = prepared_split(Tables(spark, base_dir).patients, CLASS_LABEL)
    return knn_vote(train, test, feats)


# ------------------------------------------------------------------------------ regressions

def run_tree_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """One regression tree grown as deep as MLlib allows, on fine feature bins."""
    train, test, _ = prepared_split(Tables(spark, base_dir).patients, REG_LABEL)
    model = DecisionTreeRegressor(maxDepth=30, maxBins=1024, minInstancesPerNode=1,
                                  seed=SEED).fit(train)
    return model.transform(test).select(ID, "prediction")


def run_mlp_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two hidden ReLU layers of 64 units, 100 full-batch passes, data-parallel."""
    train, test, feats = prepared_split(Tables(spark, base_dir).patients, REG_LABEL)
    params = neural.train_regressor(train, feats, "label", epochs=100, seed=SEED)
    return neural.predict(test, params, feats, [ID])


def forest_regressor(train: DataFrame):
    return RandomForestRegressor(numTrees=100, maxDepth=10, seed=SEED).fit(train)


def run_forest_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    train, test, _ = prepared_split(Tables(spark, base_dir).patients, REG_LABEL)
    return forest_regressor(train).transform(test).select(ID, "prediction")


def run_lasso_regression(spark: SparkSession, base_dir: str, alpha: float = 1.0) -> DataFrame:
    """L1 regression of ejection fraction: MSE/2 + alpha * |beta|_1, intercept free."""
    train, _, feats = prepared_split(Tables(spark, base_dir).patients, REG_LABEL)
    model = LinearRegression(regParam=alpha, elasticNetParam=1.0, standardization=False,
                             maxIter=1000, tol=1e-10).fit(train)
    coef = [float(x) for x in model.coefficients.toArray()]
    return train.sparkSession.createDataFrame(list(zip(feats, coef)),
                                              "feature string, coefficient double")


def feature_importances(model, feats: list[str], label: str, spark) -> DataFrame:
    """Impurity importances of a fitted forest as rows ranked from 1."""
    imp = model.featureImportances.toArray()
    rows = [(label, f, float(v)) for f, v in zip(feats, imp)]
    df = spark.createDataFrame(rows, "label string, feature string, importance double")
    w = Window.partitionBy("label").orderBy(F.col("importance").desc(), "feature")
    return df.withColumn("rank", F.row_number().over(w))


def run_feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forest importances for ejection fraction and for death events."""
    patients = Tables(spark, base_dir).patients
    train_r, _, feats_r = prepared_split(patients, REG_LABEL)
    train_c, _, feats_c = prepared_split(patients, CLASS_LABEL)
    reg = feature_importances(forest_regressor(train_r), feats_r, REG_LABEL, spark)
    cls_model = RandomForestClassifier(numTrees=100, maxDepth=10, seed=SEED).fit(train_c)
    return reg.unionByName(feature_importances(cls_model, feats_c, CLASS_LABEL, spark))


def ols_summary(df: DataFrame, feats: list[str], label: str) -> DataFrame:
    """Least squares with intercept: estimates, standard errors, t and p values, R^2, F."""
    stat = linear.moments(df, feats, label)[None]
    n = stat[0]
    sxx, sxy, mx, my, syy = linear.centred_system(stat)
    inv = np.linalg.inv(sxx)
    beta = inv @ sxy
    b0 = my - mx @ beta
    rss = float(syy - sxy @ beta)
    p = len(feats)
    dof = n - p - 1
    sigma2 = rss / dof
    se = np.sqrt(np.diag(inv) * sigma2)
    se0 = float(np.sqrt(sigma2 * (1.0 / n + mx @ inv @ mx)))
    r2 = 1.0 - rss / float(syy)
    f_stat = (r2 / p) / ((1.0 - r2) / dof)
    rows = [("intercept", float(b0), se0)] + [(f, float(b), float(s))
                                              for f, b, s in zip(feats, beta, se)]
    out = df.sparkSession.createDataFrame(rows, "term string, estimate double, std_error double")
    out = out.withColumn("t_value", F.col("estimate") / F.col("std_error"))
    return out.select("term", "estimate", "std_error", "t_value",
                      t_p_value("t_value", F.lit(float(dof))).alias("p_value"),
                      F.lit(r2).alias("r2"), F.lit(f_stat).alias("f_statistic"))


def run_ols_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    patients = Tables(spark, base_dir).patients
    return ols_summary(patients, feature_names(patients, REG_LABEL), REG_LABEL)


def ridge_grid_search(train: DataFrame, feats: list[str], folds: DataFrame,
                      grid=RIDGE_GRID) -> DataFrame:
    """Mean held-out R^2 per ridge penalty over cross-validation folds.

    One aggregate grouped by fold yields each fold's sufficient statistics;
    every (penalty, fold) fit and its held-out error follow exactly from them.
    """
    data = train.join(folds, train[ID].cast("string") == folds["id"]).drop("id")
    stats = linear.moments(data, feats, "label", group="fold")
    rows = []
    for alpha in grid:
        r2s = []
        for fold, held in stats.items():
            fit_on = linear.combine([s for f, s in stats.items() if f != fold])
            b0, beta = linear.ridge_fit(fit_on, alpha)
            sse, sst = linear.sse_on(held, b0, beta)
            r2s.append(1.0 - sse / sst)
        rows.append((float(alpha), float(np.mean(r2s))))
    best = max(rows, key=lambda r: (r[1], -r[0]))[0]
    out = train.sparkSession.createDataFrame(rows, "alpha double, mean_r2 double")
    return out.withColumn("best", F.col("alpha") == F.lit(best))


def run_ridge_grid_search(spark: SparkSession, base_dir: str) -> DataFrame:
    train, _, feats = prepared_split(Tables(spark, base_dir).patients, REG_LABEL)
    folds = assign_folds(train.select(ID, "label"), ID, "label", k=5, repeats=1, seed=SEED)
    return ridge_grid_search(train, feats, folds.select("id", "fold"))


# ------------------------------------------------------------------------------ unsupervised

def standardized_all(patients: DataFrame) -> tuple[DataFrame, list[str]]:
    feats = feature_names(patients, CLASS_LABEL)
    typed = patients.select(ID, *[F.col(c).cast("double").alias(c) for c in feats])
    (scaled,) = fe.standardize(typed, [typed], feats)
    return VectorAssembler(inputCols=feats, outputCol="features").transform(scaled), feats


def best_kmeans(data: DataFrame, k: int, seeds=(1, 2, 3, 4, 5)):
    """The lowest-cost k-means model over several seeds (k-means|| start)."""
    best = None
    for s in seeds:
        model = KMeans(k=k, seed=s, maxIter=100, tol=1e-6).fit(data)
        cost = model.summary.trainingCost
        if best is None or cost < best[1]:
            best = (model, cost)
    return best


def kmeans_clusters(patients: DataFrame, k: int = 4) -> DataFrame:
    """Cluster per patient, numbered by ascending first coordinate of the centre."""
    data, _ = standardized_all(patients)
    model, _ = best_kmeans(data, k)
    order = np.argsort([c[0] for c in model.clusterCenters()])
    relabel = {int(old): new for new, old in enumerate(order)}
    mapping = F.create_map(*[F.lit(x) for kv in relabel.items() for x in kv])
    return model.transform(data).select(ID, mapping[F.col("prediction")].cast("int")
                                        .alias("cluster"))


def run_kmeans_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    return kmeans_clusters(Tables(spark, base_dir).patients)


def run_kmeans_elbow(spark: SparkSession, base_dir: str, max_k: int = 10) -> DataFrame:
    """Within-cluster squared error for k = 1..max_k (k = 1 in closed form)."""
    data, feats = standardized_all(Tables(spark, base_dir).patients)
    one = data.agg(*[F.var_pop(c) for c in feats], F.count(F.lit(1))).collect()[0]
    rows = [(1, float(one[-1] * sum(v or 0.0 for v in one[:-1])))]
    for k in range(2, max_k + 1):
        rows.append((k, float(best_kmeans(data, k, seeds=(1, 2, 3))[1])))
    return spark.createDataFrame(rows, "k int, inertia double")


def run_cluster_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size and raw feature means per cluster, death events included."""
    patients = Tables(spark, base_dir).patients
    clusters = kmeans_clusters(patients)
    cols = [c for c in patients.columns if c != ID]
    long = (patients.join(clusters, ID)
            .select("cluster", *[F.col(c).cast("double").alias(c) for c in cols])
            .unpivot(["cluster"], cols, "feature", "value"))
    sizes = clusters.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    means = long.groupBy("cluster", "feature").agg(F.avg("value").alias("mean"))
    return means.join(F.broadcast(sizes), "cluster").select("cluster", "feature", "size", "mean")


def principal_axes(patients: DataFrame, k: int = 2) -> tuple[DataFrame, list[float]]:
    """Scores on the top-k eigenvectors of the standardized covariance, signed so
    the largest-magnitude loading is positive, and the explained variance shares."""
    data, feats = standardized_all(patients)
    p = len(feats)
    row = data.agg(*[F.covar_pop(a, b).alias(f"c{i}_{j}")
                     for i, a in enumerate(feats) for j, b in enumerate(feats) if j >= i]
                   ).collect()[0]
    cov = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            cov[i, j] = cov[j, i] = row[f"c{i}_{j}"]
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1][:k]
    shares = [float(values[i] / values.sum()) for i in order]
    scores = []
    for n, idx in enumerate(order):
        v = vectors[:, idx]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        expr = sum(F.col(f) * float(w) for f, w in zip(feats, v))
        scores.append(expr.alias(f"pc{n + 1}"))
    return data.select(ID, *scores), shares


def run_pca_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    return principal_axes(Tables(spark, base_dir).patients)[0]


# ------------------------------------------------------------------------------ scored rows

def scored_patients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test patients scored by the naive Bayes model: (id, label, score, predicted)."""
    train, test, feats = prepared_split(Tables(spark, base_dir).patients, CLASS_LABEL)
    scored = gaussian_naive_bayes(train, test, feats)
    return (scored.join(test.select(ID, "label"), ID)
            .select(F.col(ID).alias("id"), F.col("label").cast("int"),
                    F.col("probability").alias("score"), "predicted"))
