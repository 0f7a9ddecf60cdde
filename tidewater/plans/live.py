"""Spend per hour and category, kept current while records arrive from the topic."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidewater.functions.numbers import integer_or_null
from tidewater.operators.messages import decode_messages
from tidewater.streaming.changes import KeyedTable, follow
from tidewater.streaming.snapshots import SnapshotTable
from tidewater.streaming.tables import start_batches

# ``position`` orders the records of one transaction; the last one holds.
LATEST_SCHEMA = ("transaction_id string, position struct<timestamp: timestamp, partition: int, offset: bigint>, "
                 "category string, spend int")
TOTALS_SCHEMA = "hour timestamp, category string, transactions bigint, spend_sum bigint, spend_n bigint"


def latest_candidates(records: DataFrame) -> DataFrame:
    """Topic records as rows of the table of latest records; those without a transaction id are left out."""
    decoded = decode_messages(records, keep=["timestamp", "partition", "offset"])
    return decoded.filter(F.col("transaction_id").isNotNull()).select(
        "transaction_id", F.struct("timestamp", "partition", "offset").alias("position"), "category",
        integer_or_null("spend").alias("spend"))


def _hour(time: Column) -> Column:
    """The start of the hour, whatever the session's time zone."""
    seconds = F.unix_seconds(time)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))


def hourly_changes(changes: DataFrame) -> DataFrame:
    """What changed latest records add to the totals per hour and category, and take back from them."""
    values = ["position", "category", "spend"]
    added = changes.select(*values, F.lit(1).cast("bigint").alias("sign"))
    taken = changes.filter(F.col("change") == "replace").select(*[F.col(f"before.{v}") for v in values],
                                                                F.lit(-1).cast("bigint").alias("sign"))
    return (added.unionByName(taken).groupBy(_hour(F.col("position.timestamp")).alias("hour"), "category")
            .agg(F.sum("sign").alias("transactions"), F.sum(F.col("spend") * F.col("sign")).alias("spend_sum"),
                 F.sum(F.when(F.col("spend").isNotNull(), F.col("sign")).otherwise(0)).alias("spend_n")))


@dataclass(frozen=True)
class LiveSpend:
    """The stored result below ``root``: the latest record of every transaction, and totals that follow them.

    A batch looks up the transactions that it names and adds its differences to the totals, so no record is
    too late to count, and neither the order of arrival nor the size of batches matters."""

    spark: SparkSession
    root: str

    def latest(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.root}/latest_records", StructType.fromDDL(LATEST_SCHEMA), ["transaction_id"], "position", 1)

    def totals(self) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.root}/hourly_totals", StructType.fromDDL(TOTALS_SCHEMA))

    def start(self, records: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Take up a stream of topic records: what is there now, or every ``interval`` until stopped.

        A batch that is repeated after a stop is recognised; its totals are then completed, not added twice."""
        def take_up(batch: DataFrame, batch_id: int) -> None:
            latest = self.latest()
            latest.apply(latest_candidates(batch), f"batch {batch_id}")
            follow(latest, self.totals(), hourly_changes)

        return start_batches(records, take_up, f"{self.root}/_checkpoints/live_spend", interval=interval)

    def read(self) -> DataFrame:
        """Transactions and total spend for each hour and category that has a transaction."""
        total = F.when(F.sum("spend_n") > 0, F.sum("spend_sum")).alias("total_spend")
        return (self.totals().read().groupBy("hour", "category").agg(F.sum("transactions").alias("transactions"), total)
                .filter(F.col("transactions") > 0))
