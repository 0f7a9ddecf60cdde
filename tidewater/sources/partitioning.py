"""Spreading narrow inputs over every task slot.

A source delivered as a few large files (or a single row group) scans in very few tasks, and every
map-side stage after it inherits that.  When the planned scan would use at most half of the cluster's
task slots, rows are spread evenly first; a wider scan (the normal case for large inputs, which
Spark cuts into about as many partitions as there are slots) is left as it is, because moving every row
would cost more than the few slots that stay free.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def task_slots(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def spread_partitions(spark: SparkSession, path: str) -> int | None:
    """The partition count to spread a scan of ``path`` over, or None when it is wide enough."""
    slots = task_slots(spark)
    planned = spark.read.parquet(path).rdd.getNumPartitions()
    return slots if 2 * planned <= slots else None


def spread(df: DataFrame, partitions: int | None) -> DataFrame:
    """Deals rows out by their values: dealing them in turn would sort, and perhaps spill, each task's rows first."""
    return df.repartition(partitions, *(f"`{c}`" for c in df.columns)) if partitions else df


def read_spread(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table, spread over every slot when its scan would be narrow."""
    return spread(spark.read.parquet(path), spread_partitions(spark, path))
