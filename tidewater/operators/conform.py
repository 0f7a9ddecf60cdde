"""One spelling for values that differ only in case, outer blanks or the padding of an id."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def folded(text: Column) -> Column:
    """What texts that differ only in case or in spaces at either end have in common."""
    return F.lower(F.trim(text))


def folded_id(text: Column, prefix: str) -> Column:
    """As ``folded``; zeros between a leading ``prefix`` and a further digit do not count either."""
    return F.regexp_replace(folded(text), f"^{prefix}0+(?=[0-9])", prefix)


def value_counts(tables: list[tuple[DataFrame, Mapping[str, str]]]) -> DataFrame:
    """How many rows have each ``value`` of each ``field``; every table comes with its columns' field names.

    Columns with one field name count together.  Every table is read once."""
    parts = [df.select(F.explode(F.array(*[F.struct(F.lit(field).alias("field"), F.col(c).alias("value")) for c, field in fields.items()])).alias("x"))
             for df, fields in tables]
    rows = reduce(DataFrame.unionByName, parts).select("x.*")
    return rows.filter(F.col("value").isNotNull()).groupBy("field", "value").agg(F.count(F.lit(1)).alias("rows"))


def other_spellings(counts: DataFrame, key: Column) -> DataFrame:
    """Values that are not the usual spelling of their ``key``, each with the ``spelling`` to use instead.

    The usual one is in most rows; of equally frequent ones it is the least."""
    usual = Window.partitionBy("field", "_key").orderBy(F.desc("rows"), F.asc("value"))
    return (counts.withColumn("_key", key).withColumn("spelling", F.first("value").over(usual))
            .filter(F.col("value") != F.col("spelling")).select("field", "value", "spelling"))


def conform(df: DataFrame, spellings: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """The table with every value that has another spelling replaced by it."""
    out = df
    for column, field in fields.items():
        known = spellings.filter(F.col("field") == field).select(F.col("value").alias("_value"), F.col("spelling").alias("_spelling"))
        out = out.join(known, F.col(column) == F.col("_value"), "left").withColumn(
            column, F.coalesce("_spelling", column)).drop("_value", "_spelling")
    return out.select(*df.columns)
