"""Feature preparation jobs: passenger titles and family size, bank contact
cleaning and age groups, loan indicator columns, shopper level indexing,
stratified splits, cross-validation folds and oversampling.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import features as fe
from quarry.operators import sampling as sm
from quarry.operators.profiling import null_profile, string_columns
from quarry.sources.tables import Tables

SEED = 42
BANK_RULES = {"age_under_18": "age < 18", "day_negative": "day < 0",
              "duration_negative": "duration < 0", "campaign_negative": "campaign < 0",
              "previous_negative": "previous < 0"}
LOAN_YES_NO = ["has_mortgage", "has_dependents", "has_cosigner"]
LOAN_CATEGORIES = ["education", "employment_type", "marital_status", "loan_purpose"]
LOAN_NUMERIC = ["age", "income", "loan_amount", "credit_score", "months_employed",
                "num_credit_lines", "interest_rate", "loan_term", "dti_ratio"]


# ------------------------------------------------------------------------------ passengers

def passenger_titles(passengers: DataFrame) -> DataFrame:
    return passengers.select("passenger_id", fe.title_of("name").alias("title"))


def run_passenger_title_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Title per passenger, with synonyms merged and rare titles grouped."""
    return passenger_titles(Tables(spark, base_dir).passengers)


def run_family_size_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Family size, alone flag and size band per passenger."""
    return fe.family_size_features(Tables(spark, base_dir).passengers).select(
        "passenger_id", "family_size", "is_alone", "family_group")


# ------------------------------------------------------------------------------ bank contacts

def clean_bank_contacts(contacts: DataFrame) -> DataFrame:
    """'unknown' to NULL, drop poutcome and contact, drop rows missing job or education."""
    return (fe.sentinel_to_null(contacts).drop("poutcome", "contact")
            .where(F.col("job").isNotNull() & F.col("education").isNotNull()))


def bank_rule_flags(contacts: DataFrame) -> DataFrame:
    """One row per value rule: whether any row breaks it."""
    row = contacts.agg(*[F.coalesce(F.bool_or(F.expr(rule)), F.lit(False)).alias(name)
                         for name, rule in BANK_RULES.items()])
    body = ", ".join(f"'{name}', {name}" for name in BANK_RULES)
    return row.selectExpr(f"stack({len(BANK_RULES)}, {body}) AS (rule, broken)")


def contact_rule_checks(contacts: DataFrame) -> DataFrame:
    """Rows left after cleaning that break each value rule; a rule that nothing breaks has 0 failures."""
    left = contacts.where("coalesce(job, '') != 'unknown' and coalesce(education, '') != 'unknown'")
    row = left.agg(*[F.count_if(F.expr(rule)).alias(name) for name, rule in BANK_RULES.items()])
    rules = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.col(name).alias("failures")) for name in BANK_RULES]))
    return row.select(rules.alias("r")).select("r.rule", (F.col("r.failures") > 0).alias("broken"), "r.failures")


def run_contact_rule_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    return contact_rule_checks(Tables(spark, base_dir).bank_contacts)


def bank_missing_before_after(contacts: DataFrame) -> DataFrame:
    """Missing counts per column after the sentinel becomes NULL, before and after cleaning."""
    before = null_profile(fe.sentinel_to_null(contacts)).select(
        "column_name", F.col("null_count").alias("missing_before"))
    after = null_profile(clean_bank_contacts(contacts)).select(
        "column_name", F.col("null_count").alias("missing_after"))
    return before.join(after, "column_name", "left")


def run_bank_contact_cleaning(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned bank contacts (rule flags and missing counts are side tables)."""
    return clean_bank_contacts(Tables(spark, base_dir).bank_contacts)


def bank_with_age_group(contacts: DataFrame) -> DataFrame:
    return fe.quintile_groups(clean_bank_contacts(contacts), "age", "age_group")


def run_age_quintiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Age group Q1..Q5 of each cleaned contact, cut at exact quintiles."""
    return bank_with_age_group(Tables(spark, base_dir).bank_contacts).select(
        "contact_id", "age", "age_group")


# ------------------------------------------------------------------------------ loans

def loan_one_hot(loans: DataFrame, levels: dict | None = None) -> DataFrame:
    """Yes/No columns to 1/0 and indicator columns for the other categories.

    Indicator columns are named ``<column>_<level>`` for every level except
    the alphabetically first; they follow the numeric columns.
    """
    levels = levels or fe.level_lists(loans, LOAN_CATEGORIES)
    base = loans.select("loan_id", *LOAN_NUMERIC, *[fe.yes_no_to_int(c).alias(c)
                                                     for c in LOAN_YES_NO],
                        "default_flag", *LOAN_CATEGORIES)
    encoded = fe.one_hot_columns(base, levels, drop_first=True)
    return encoded.drop(*LOAN_CATEGORIES)


def run_loan_one_hot(spark: SparkSession, base_dir: str) -> DataFrame:
    return loan_one_hot(Tables(spark, base_dir).loan_applications)


# ------------------------------------------------------------------------------ shoppers

def shopper_index_pipeline(columns: list[str]) -> Pipeline:
    """Frequency-ordered level indexes (ties by byte order) and sparse indicator vectors."""
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_index", handleInvalid="skip",
                              stringOrderType="frequencyDesc") for c in columns]
    encoder = OneHotEncoder(inputCols=[f"{c}_index" for c in columns],
                            outputCols=[f"{c}_vec" for c in columns], dropLast=True)
    return Pipeline(stages=[*indexers, encoder])


def shopper_string_index(shoppers: DataFrame) -> DataFrame:
    columns = string_columns(shoppers)
    complete = shoppers.na.drop(subset=columns)
    model = shopper_index_pipeline(columns).fit(complete)
    return model.transform(complete).select("customer_id", *[f"{c}_index" for c in columns])


def run_shopper_string_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return shopper_string_index(Tables(spark, base_dir).shopper_purchases)


# ------------------------------------------------------------------------------ splits

def run_split_stratified(spark: SparkSession, base_dir: str) -> DataFrame:
    """85/15 stratified split of bank contacts by subscription."""
    df = Tables(spark, base_dir).bank_contacts
    return sm.split_stratified(df, "contact_id", "y", 0.85, SEED).select(
        F.col("contact_id").cast("string").alias("id"), "split")


def run_assign_folds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten folds, three repeats, stratified by subscription, for bank contacts."""
    df = Tables(spark, base_dir).bank_contacts
    return sm.assign_folds(df, "contact_id", "y", k=10, repeats=3, seed=SEED)


def bank_training_rows(contacts: DataFrame) -> DataFrame:
    """Cleaned contacts with age groups, train split (85% per class)."""
    prepared = bank_with_age_group(contacts)
    return sm.split_stratified(prepared, "contact_id", "y", 0.85, SEED)


def run_oversample_random(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train rows of cleaned contacts with 'yes' rows repeated to balance the classes."""
    split = bank_training_rows(Tables(spark, base_dir).bank_contacts)
    train = split.where(F.col("split") == "train")
    return sm.oversample_minority(train, "contact_id", "y", "yes", SEED).select(
        "contact_id", F.col("copy").cast("int"), "y")


# ------------------------------------------------------------------------------ SQL statements

PASSENGER_TITLE_FEATURES_SQL = """
WITH t AS (SELECT passenger_id, NULLIF(REGEXP_EXTRACT(name, ' ([A-Za-z]+)\\.', 1), '') AS raw
           FROM passengers)
SELECT passenger_id,
  CASE WHEN raw IN ('Capt', 'Col', 'Major', 'Dr', 'Rev', 'Dona', 'Jonkheer', 'Don') THEN 'Other'
       WHEN raw IN ('Mlle', 'Ms') THEN 'Miss' WHEN raw = 'Mme' THEN 'Mrs' ELSE raw END AS title
FROM t
"""

FAMILY_SIZE_FEATURES_SQL = """
SELECT passenger_id, CAST(sib_sp + parch + 1 AS INTEGER) AS family_size,
  CASE WHEN sib_sp + parch + 1 = 1 THEN 'Y' ELSE 'N' END AS is_alone,
  CASE WHEN sib_sp + parch + 1 > 0 AND sib_sp + parch + 1 <= 1 THEN 'Alone'
       WHEN sib_sp + parch + 1 > 1 AND sib_sp + parch + 1 <= 4 THEN 'Small'
       WHEN sib_sp + parch + 1 > 4 AND sib_sp + parch + 1 <= 7 THEN 'Medium'
       WHEN sib_sp + parch + 1 > 7 AND sib_sp + parch + 1 <= 20 THEN 'Large' END AS family_group
FROM passengers
"""

_BANK_CLEAN_SQL = """
WITH c AS (
  SELECT contact_id, age, NULLIF(job, 'unknown') AS job, NULLIF(marital, 'unknown') AS marital,
    NULLIF(education, 'unknown') AS education, NULLIF(credit_default, 'unknown') AS credit_default,
    balance, NULLIF(housing, 'unknown') AS housing, NULLIF(loan, 'unknown') AS loan, day,
    NULLIF(month, 'unknown') AS month, duration, campaign, pdays, previous,
    NULLIF(y, 'unknown') AS y
  FROM bank_contacts)
"""

BANK_CONTACT_CLEANING_SQL = _BANK_CLEAN_SQL + """
SELECT * FROM c WHERE job IS NOT NULL AND education IS NOT NULL
"""

AGE_QUINTILES_SQL = _BANK_CLEAN_SQL + """
, k AS (SELECT * FROM c WHERE job IS NOT NULL AND education IS NOT NULL),
e AS (SELECT QUANTILE_CONT(age, 0.0) AS e0, QUANTILE_CONT(age, 0.2) AS e1,
        QUANTILE_CONT(age, 0.4) AS e2, QUANTILE_CONT(age, 0.6) AS e3,
        QUANTILE_CONT(age, 0.8) AS e4, MAX(age) + 0.1 AS e5 FROM k)
SELECT contact_id, age,
  CASE WHEN age >= e0 AND age <= e1 THEN 'Q1' WHEN age > e1 AND age <= e2 THEN 'Q2'
       WHEN age > e2 AND age <= e3 THEN 'Q3' WHEN age > e3 AND age <= e4 THEN 'Q4'
       WHEN age > e4 AND age <= e5 THEN 'Q5' END AS age_group
FROM k, e
"""

SHOPPER_CATEGORIES = ["gender", "item_purchased", "category", "location", "size", "color",
                      "season", "subscription_status", "shipping_type", "discount_applied",
                      "promo_code_used", "payment_method", "frequency_of_purchases"]
_INDEX_CTES = ",\n".join(
    f"i_{c} AS (SELECT {c} AS lv, CAST(ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, {c}) - 1 "
    f"AS DOUBLE) AS ix FROM shopper_purchases GROUP BY {c})" for c in SHOPPER_CATEGORIES)
SHOPPER_STRING_INDEX_SQL = (
    "WITH " + _INDEX_CTES + "\nSELECT s.customer_id, "
    + ", ".join(f"i_{c}.ix AS {c}_index" for c in SHOPPER_CATEGORIES)
    + "\nFROM shopper_purchases s "
    + " ".join(f"JOIN i_{c} ON i_{c}.lv = s.{c}" for c in SHOPPER_CATEGORIES))
