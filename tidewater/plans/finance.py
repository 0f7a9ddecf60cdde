"""The transaction and customer tables: columns, types, bronze and silver definitions.

This is the only module that knows the business schema; the operators it calls take column names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.quality import customer_id_exists, drop_rescued, expect_or_drop
from tidewater.operators.rescue import RESCUED, rescue
from tidewater.sources.landing import bind_by_header, bind_cells

# Bronze column name to the header name used in landing files.
TRANSACTION_HEADER = {
    "customer_id": "customer_id",
    "month": "month",
    "category": "category",
    "payment_type": "payment_type",
    "spend": "spend",
    "transaction_id": "transaction_id",
}
TRANSACTION_TYPES = {"spend": "int", "transaction_id": "bigint"}

CUSTOMER_HEADER = {
    "customer_id": "customer_id",
    "age_group": "age_group",
    "city": "city",
    "occupation": "occupation",
    "gender": "gender",
    "marital_status": "marital status",
    "avg_income": "avg_income",
}
CUSTOMER_TYPES = {"avg_income": "int"}

# Columns that customer extracts carry besides the table's own; they are no reason for quarantine.
KNOWN_CUSTOMER_COLUMNS = ("updated_at",)

FACT_BRONZE = "fact_transactions_bronze"
DIM_BRONZE = "dim_transactions_bronze"
QUARANTINE = "dlt_bronze_rescued_data_log_tbl"
FACT_SILVER_TEMP = "fact_transactions_silver_temp"
DIM_SILVER_TEMP = "dim_transactions_silver_temp"
FACT_SILVER = "fact_transactions_silver"
DIM_SILVER = "dim_transactions_silver"
TOTAL_SPEND = "total_spend_by_occupation_gender"
AVERAGE_SPEND = "average_spend_by_age_group"
DISTRIBUTION = "customer_distribution_by_city_category"

# Lineage columns kept in bronze next to the business columns.
SOURCE_FILE = "_source_file"
SOURCE_LINE = "_source_line"

TRANSACTION_KEYS = ["transaction_id"]
CUSTOMER_KEYS = ["customer_id"]
SEQUENCE = "load_time"

BRONZE_TRANSACTION_COLUMNS = list(TRANSACTION_HEADER) + [RESCUED, "load_time"]
BRONZE_CUSTOMER_COLUMNS = list(CUSTOMER_HEADER) + [RESCUED, "load_time"]
SILVER_TRANSACTION_COLUMNS = ["customer_id", "transaction_month", "category", "payment_type",
                              "spend", "transaction_id", "load_time"]
SILVER_CUSTOMER_COLUMNS = list(CUSTOMER_HEADER) + ["load_time"]


def _bronze(lines: DataFrame, header: dict[str, str], types: dict[str, str], known: Sequence[str]) -> DataFrame:
    if "cells" in lines.columns:
        typed = rescue(bind_cells(lines, header, known), types, more_extras="extras")
    else:
        bound, extras = bind_by_header(lines, header, known=known)
        typed = rescue(bound, types, extras)
    return typed.select(
        *header.keys(),
        RESCUED,
        F.col("file_time").alias("load_time"),
        F.col("file_path").alias(SOURCE_FILE),
        F.col("line_no").alias(SOURCE_LINE),
    )


def bronze_transactions(lines: DataFrame, known: Sequence[str] = ()) -> DataFrame:
    """Typed transaction rows: spend int, transaction_id bigint, misfits rescued; load time is the
    file's arrival, so every line of a file shares one batch time.  Columns outside the table are
    rescued too, unless they are ``known``."""
    return _bronze(lines, TRANSACTION_HEADER, TRANSACTION_TYPES, known)


def bronze_customers(lines: DataFrame, known: Sequence[str] = ()) -> DataFrame:
    """Typed customer rows: ``marital status`` becomes marital_status, avg_income int."""
    return _bronze(lines, CUSTOMER_HEADER, CUSTOMER_TYPES, [*KNOWN_CUSTOMER_COLUMNS, *known])


def silver_transactions(bronze: DataFrame, strict: bool) -> DataFrame:
    """Validated transaction changes; strict drops rescued rows, both drop rows without customer."""
    df = drop_rescued(bronze) if strict else bronze
    df = expect_or_drop(df, customer_id_exists())
    return df.select("customer_id", F.col("month").alias("transaction_month"), "category",
                     "payment_type", "spend", "transaction_id", "load_time")


def silver_customers(bronze: DataFrame, strict: bool) -> DataFrame:
    """Validated customer changes; strict drops rescued rows, both drop rows without customer id."""
    df = drop_rescued(bronze) if strict else bronze
    df = expect_or_drop(df, customer_id_exists())
    return df.select(*SILVER_CUSTOMER_COLUMNS)
