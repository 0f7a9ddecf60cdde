"""Uniformly random transactions in the producer's value domains, for load runs.

Every field is a seeded 64-bit hash of the seed, the row number and the field name, reduced to its
range, so the rows depend only on the seed and row count, never on partitioning or retries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The producer's value domains.
MONTHS = ["January", "February", "March", "April", "May", "June", "July", "August", "September",
          "October", "November", "December"]
CATEGORIES = ["Health_Wellness", "Groceries", "Electronics", "Bills", "Entertainment", "Apparel",
              "Food", "Others", "Travel"]
PAYMENT_TYPES = ["Credit Card", "UPI", "Debit Card", "Net Banking"]
CUSTOMER_RANGE = (1, 4000)
SPEND_RANGE = (10, 15000)
TRANSACTION_ID_RANGE = (1000000000, 9999999999)


def _draw(seed: int, row: Column, field: str, low: int, high: int) -> Column:
    """A uniform integer in [low, high] for this row and field."""
    h = F.xxhash64(F.lit(seed), row, F.lit(field))
    return F.lit(low) + F.pmod(h, F.lit(high - low + 1))


def _choice(seed: int, row: Column, field: str, values: list[str]) -> Column:
    index = _draw(seed, row, field, 1, len(values)).cast("int")
    return F.element_at(F.array(*[F.lit(v) for v in values]), index)


def transaction_columns(row: Column, seed: int) -> list[Column]:
    return [
        F.concat(F.lit("CUS"), _draw(seed, row, "customer_id", *CUSTOMER_RANGE).cast("string")).alias("customer_id"),
        _choice(seed, row, "month", MONTHS).alias("month"),
        _choice(seed, row, "category", CATEGORIES).alias("category"),
        _choice(seed, row, "payment_type", PAYMENT_TYPES).alias("payment_type"),
        _draw(seed, row, "spend", *SPEND_RANGE).cast("int").alias("spend"),
        _draw(seed, row, "transaction_id", *TRANSACTION_ID_RANGE).cast("bigint").alias("transaction_id"),
    ]


def generate_transactions(spark: SparkSession, n: int, seed: int = 0,
                          partitions: int | None = None) -> DataFrame:
    """Exactly ``n`` random transactions."""
    rows = spark.range(0, n, 1, partitions) if partitions else spark.range(n)
    return rows.select(*transaction_columns(F.col("id"), seed))


def transaction_stream(spark: SparkSession, rows_per_second: int, seed: int = 0) -> DataFrame:
    """An unbounded stream of random transactions from the ``rate`` source."""
    rate = spark.readStream.format("rate").option("rowsPerSecond", str(rows_per_second)).load()
    return rate.select(*transaction_columns(F.col("value"), seed))
