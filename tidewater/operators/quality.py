"""Row-level quality rules: named constraints, rescued-row handling and the quarantine log."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.rescue import RESCUED

QUARANTINE_COLUMNS = ("table_name", "rescued_data", "load_time", "issue_status")


def constraint_holds(constraints: Mapping[str, Column]) -> Column:
    """True where every named constraint is true; a null outcome counts as a violation."""
    checks = [F.coalesce(c, F.lit(False)) for c in constraints.values()]
    return reduce(lambda a, b: a & b, checks, F.lit(True))


def expect_or_drop(df: DataFrame, constraints: Mapping[str, Column]) -> DataFrame:
    """Drop the rows that violate any of the named constraints."""
    return df.filter(constraint_holds(constraints))


def drop_rescued(df: DataFrame, rescued: str = RESCUED) -> DataFrame:
    """Keep only rows whose values all fitted their schema."""
    return df.filter(F.col(rescued).isNull())


def quarantine(df: DataFrame, table_name: str, rescued: str = RESCUED) -> DataFrame:
    """Rows with rescued data as open issues of ``table_name``."""
    return df.filter(F.col(rescued).isNotNull()).select(
        F.lit(table_name).alias("table_name"),
        F.col(rescued).alias("rescued_data"),
        F.col("load_time"),
        F.lit("open").alias("issue_status"),
    )


def quarantine_log(bronze_by_table: Mapping[str, DataFrame]) -> DataFrame:
    """Union of the quarantined rows of several bronze tables; duplicates stay."""
    parts = [quarantine(df, name) for name, df in bronze_by_table.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)


def only_names(rescued: Column, names: Sequence[str]) -> Column:
    """True when a rescued object names none but the given columns."""
    return F.size(F.array_except(F.json_object_keys(rescued), F.lit(list(names)).cast("array<string>"))) == 0


def settled(log: DataFrame, accepted: Mapping[str, Sequence[str]]) -> DataFrame:
    """The quarantine log, with the issues closed that only concern columns accepted since, by table."""
    closed = [(F.col("table_name") == table) & only_names(F.col("rescued_data"), names) for table, names in accepted.items() if names]
    if not closed:
        return log
    return log.withColumn("issue_status", F.when(reduce(lambda a, b: a | b, closed), "accepted").otherwise(F.col("issue_status")))


def customer_id_exists() -> dict[str, Column]:
    """The constraint every validated table carries: a customer id is present."""
    return {"customer_id_exists": F.col("customer_id").isNotNull()}
