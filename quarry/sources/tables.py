"""Declared schemas of the input tables and a reader that enforces them.

Reading with a declared schema (rather than inferring it) keeps jobs stable
when a file arrives with a widened or reordered column, and lets Spark prune
columns and push filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (BooleanType, DateType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)

SCHEMAS: dict[str, str] = {
    # Wholesale order-entry extract.
    "shop_customers": (
        "customer_id string, company_name string, contact_name string, contact_title string, "
        "city string, country string, customer_since date, segment string"),
    "products": (
        "product_id int, product_name string, supplier_id int, category string, "
        "quantity_per_unit string, unit_price double, unit_cost double, units_in_stock int, "
        "units_on_order int, reorder_level int, discontinued boolean"),
    "shop_orders": (
        "order_id bigint, customer_id string, employee_id int, order_date date, required_date date, "
        "shipped_date date, ship_via int, freight double, ship_city string, ship_country string, "
        "order_priority string, loaded_at timestamp"),
    "order_lines": (
        "order_id bigint, product_id int, unit_price double, quantity int, discount double"),
    # Grocery store history.
    "store_daily": (
        "id bigint, sale_date date, store_nbr int, family string, sales double, onpromotion bigint"),
    "store_requests": (
        "id bigint, sale_date date, store_nbr int, family string, onpromotion bigint"),
    "holidays": (
        "holiday_date date, holiday_type string, locale string, locale_name string, "
        "description string, transferred boolean"),
    # Modelling datasets.
    "loan_applications": (
        "loan_id string, age int, income double, loan_amount double, credit_score int, "
        "months_employed int, num_credit_lines int, interest_rate double, loan_term int, "
        "dti_ratio double, education string, employment_type string, marital_status string, "
        "has_mortgage string, has_dependents string, loan_purpose string, has_cosigner string, "
        "default_flag int"),
    "bank_contacts": (
        "contact_id bigint, age int, job string, marital string, education string, "
        "credit_default string, balance bigint, housing string, loan string, contact string, "
        "day int, month string, duration int, campaign int, pdays int, previous int, "
        "poutcome string, y string"),
    "passengers": (
        "passenger_id bigint, survived int, pclass int, name string, sex string, age double, "
        "sib_sp int, parch int, ticket string, fare double, cabin string, embarked string"),
    "patients": (
        "patient_id bigint, age double, anaemia int, creatinine_phosphokinase int, diabetes int, "
        "ejection_fraction int, high_blood_pressure int, platelets double, "
        "serum_creatinine double, serum_sodium int, sex int, smoking int, time int, "
        "death_event int"),
    "shopper_purchases": (
        "customer_id bigint, age int, gender string, item_purchased string, category string, "
        "purchase_amount_usd int, location string, size string, color string, season string, "
        "review_rating double, subscription_status string, shipping_type string, "
        "discount_applied string, promo_code_used string, previous_purchases int, "
        "payment_method string, frequency_of_purchases string"),
}


_TYPES = {"string": StringType(), "int": IntegerType(), "bigint": LongType(),
          "double": DoubleType(), "date": DateType(), "timestamp": TimestampType(),
          "boolean": BooleanType()}


def schema_of(name: str) -> StructType:
    """The declared schema of a table as a StructType (usable without a session)."""
    fields = []
    for item in SCHEMAS[name].split(","):
        column, type_name = item.split()
        fields.append(StructField(column, _TYPES[type_name], True))
    return StructType(fields)


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``, with its declared schema if it has one."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(schema_of(name))
    return reader.parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, d).shop_orders``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)
