"""Time until death in the patients table: survival curves per condition and a proportional hazards model."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.tables import Tables

CONDITIONS = ["anaemia", "diabetes", "high_blood_pressure", "sex", "smoking"]
HAZARD_SCHEMA = "feature string, coefficient double, std_error double, hazard_ratio double, ratio_low double, ratio_high double"
#: Newton steps at most; a model with a finite maximum needs fewer than ten.
STEPS = 40

PATIENT_SURVIVAL_CURVE_SQL = """
WITH tall AS (SELECT time, death_event, unnest([{'c': 'anaemia', 'v': anaemia}, {'c': 'diabetes', 'v': diabetes},
                {'c': 'high_blood_pressure', 'v': high_blood_pressure}, {'c': 'sex', 'v': sex}, {'c': 'smoking', 'v': smoking}]) AS g FROM patients),
days AS (SELECT g.c AS c, g.v AS v, time, count(*) AS n, sum(death_event) AS deaths FROM tall GROUP BY ALL),
risk AS (SELECT *, sum(n) OVER (PARTITION BY c, v ORDER BY time DESC) AS at_risk FROM days),
curve AS (SELECT *, product(1 - deaths / at_risk) OVER w AS survival,
                 sum(deaths / nullif(at_risk * (at_risk - deaths), 0)) OVER w AS spread FROM risk WINDOW w AS (PARTITION BY c, v ORDER BY time))
SELECT c, v::VARCHAR, time, at_risk::BIGINT, deaths::BIGINT, survival, CASE WHEN survival > 0 THEN survival * sqrt(spread) END FROM curve
"""


def survival_curve(patients: DataFrame, columns: list[str]) -> DataFrame:
    """Share of patients alive after each day, for every level of each column (product-limit estimate).

    Patients are counted per level and day first; the running products go over days only.
    """
    levels = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("level")) for c in columns]))
    daily = (patients.select(levels.alias("group"), F.col("time").alias("day"), "death_event").groupBy("group.column_name", "group.level", "day")
             .agg(F.count("*").alias("leaving"), F.count_if(F.col("death_event") == 1).alias("deaths")))
    group = Window.partitionBy("column_name", "level")
    so_far = group.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    to_come = group.orderBy("day").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    at_risk = daily.withColumn("at_risk", F.sum("leaving").over(to_come))
    alive = F.col("at_risk") - F.col("deaths")
    # Only the last day of a group can leave nobody alive.
    survival = F.when(alive == 0, 0.0).otherwise(F.exp(F.sum(F.when(alive > 0, F.log1p(-F.col("deaths") / F.col("at_risk")))).over(so_far)))
    spread = F.sum(F.try_divide("deaths", F.col("at_risk").cast("double") * alive)).over(so_far)
    return (at_risk.withColumn("survival", survival)
            .withColumn("std_error", F.when(F.col("survival") > 0, F.col("survival") * F.sqrt(spread)))
            .select("column_name", "level", "day", "at_risk", "deaths", "survival", "std_error"))


def run_patient_survival_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    return survival_curve(Tables(spark, base_dir).patients, CONDITIONS)


def likelihood(rows: DataFrame, size: int, died: np.ndarray, at: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Log partial likelihood at the given coefficients, its gradient and its negated second derivatives.

    ``rows`` hold time, death_event and x0, x1 and so on; ``died`` is the sum of x over all deaths.
    Spark sums weights and moments per day; the days, at most a lifetime of them, are added up here.
    """
    upper = np.triu_indices(size)
    names = [f"x{i}" for i in range(size)]
    weight = F.exp(sum((F.col(n) * float(b) for n, b in zip(names, at)), F.lit(0.0)))
    moments = [F.sum(F.col("w") * F.col(n)) for n in names] + [F.sum(F.col("w") * F.col(names[i]) * F.col(names[j])) for i, j in zip(*upper)]
    days = (rows.withColumn("w", weight).groupBy("time").agg(F.count_if(F.col("death_event") == 1), F.sum("w"), *moments).collect())
    table = np.array(sorted(map(tuple, days), reverse=True), float)
    sums, count = np.cumsum(table[:, 2:], axis=0), table[:, 1]
    mean = sums[:, 1:] / sums[:, :1]
    first, second = mean[:, :size], np.zeros((len(table), size, size))
    second[:, upper[0], upper[1]] = second[:, upper[1], upper[0]] = mean[:, size:]
    curvature = np.einsum("t,tij->ij", count, second - first[:, :, None] * first[:, None, :])
    return float(died @ at - count @ np.log(sums[:, 0])), died - count @ first, curvature


def hazard_model(patients: DataFrame, features: list[str]) -> DataFrame:
    """Proportional hazards regression of the time to death: one row per feature with its hazard ratio.

    Newton steps on standardized features, halved when the likelihood falls. A feature with one
    value is left out and has NULLs, as have all features if nobody died.
    """
    spark = patients.sparkSession
    stats = patients.agg(F.count_if(F.col("death_event") == 1), *[f(c) for c in features for f in (F.min, F.max, F.avg, F.stddev_pop)]).first()
    deaths, found = stats[0], {c: stats[1 + 4 * i:5 + 4 * i] for i, c in enumerate(features)}
    used = [c for c in features if deaths and found[c][0] != found[c][1]]
    result = {c: (c, None, None, None, None, None) for c in features}
    if used:
        scale = np.array([found[c][3] for c in used])
        rows = patients.select("time", "death_event", *[((F.col(c) - found[c][2]) / found[c][3]).alias(f"x{i}") for i, c in enumerate(used)]).persist()
        died = np.array(rows.where("death_event = 1").agg(*[F.sum(f"x{i}") for i in range(len(used))]).first(), float)
        at, best, reached = np.zeros(len(used)), np.zeros(len(used)), -math.inf
        for _ in range(STEPS):
            value, gradient, curvature = likelihood(rows, len(used), died, at)
            if not value >= reached - 1e-9 * abs(value):
                at = (at + best) / 2
                continue
            best, reached = at, value
            step = np.linalg.pinv(curvature, hermitian=True) @ gradient
            at = best + step
            if gradient @ step < 1e-14:  # bounds every coefficient's distance in standard errors, squared
                break
        rows.unpersist()
        errors = np.sqrt(np.diag(np.linalg.pinv(curvature, hermitian=True))) / scale
        for name, b, error in zip(used, (best / scale).tolist(), errors.tolist()):
            result[name] = (name, b, error, *[float(np.exp(b + z * error)) for z in (0, -1.96, 1.96)])
    return spark.createDataFrame(list(result.values()), HAZARD_SCHEMA)


def run_patient_hazard_model(spark: SparkSession, base_dir: str) -> DataFrame:
    patients = Tables(spark, base_dir).patients
    return hazard_model(patients, [c for c in patients.columns if c not in ("patient_id", "time", "death_event")])
