"""Transaction history from the topic, every record at its own time, and filling gaps that a consumer left."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.operators.messages import MESSAGE_FIELDS, decode_messages
from tidewater.operators.scd import null_safe_match
from tidewater.plans import finance as fin
from tidewater.plans.refresh import Lake, lake_for
from tidewater.sources.landing import CSV_LINE_SCHEMA, cell, read_csv_files, stream_csv_lines, write_csv_files
from tidewater.streaming.changes import apply_changes
from tidewater.streaming.consumer import start_consumer
from tidewater.streaming.tables import await_all, start_append, stream_table

# What landing files keep of a record besides its fields: its time, and its place in the topic.
PLACE = ["partition", "offset"]
RECORD_COLUMNS = ["timestamp", *PLACE]
LANDED_SCHEMA = ", ".join(f"{f} string" for f in MESSAGE_FIELDS) + ", timestamp timestamp, partition int, offset bigint"


@dataclass(frozen=True)
class TopicHistory:
    """Landing files and transaction versions of one topic, below ``root``."""

    spark: SparkSession
    root: str

    @property
    def landing(self) -> str:
        return f"{self.root}/kafka_consumer_sink"

    @property
    def lake(self) -> Lake:
        return lake_for(self.spark, f"{self.root}/lake", *(StructType.fromDDL(CSV_LINE_SCHEMA),) * 2)

    def consume(self, records: DataFrame, consumer: str = "consumer") -> None:
        """Land what a stream of topic records has to offer.

        A consumer that lost its checkpoint needs a new name: it then has a folder and progress of its own."""
        start_consumer(records, f"{self.landing}/{consumer}", f"{self.root}/_checkpoints/{consumer}", keep=RECORD_COLUMNS).awaitTermination()

    def backfill(self, records: DataFrame, start: dt.datetime, end: dt.datetime) -> None:
        """Land the records of the topic from ``start`` until before ``end`` that have not landed yet.

        ``records`` is the topic as a table.  Its records are told apart by partition and offset."""
        def in_gap(df: DataFrame) -> DataFrame:
            return df.filter((F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(end)))

        landed = in_gap(read_csv_files(self.spark, self.landing, LANDED_SCHEMA)).select(*PLACE)
        gap = in_gap(records)
        missing = gap.join(landed, null_safe_match(gap, landed, PLACE), "left_anti")
        if not missing.isEmpty():
            write_csv_files(decode_messages(missing, keep=RECORD_COLUMNS), f"{self.landing}/backfill")

    def store(self) -> DataFrame:
        """Take up newly landed files into bronze, the validated changes and the versions; returns the versions.

        A version is valid from its record's own time, so late files split intervals and supersede nothing later."""
        lake = self.lake
        lines = stream_csv_lines(self.spark, self.landing).withColumn("file_time", cell("timestamp").cast("timestamp"))
        await_all([start_append(fin.bronze_transactions(lines, known=RECORD_COLUMNS), lake.path(fin.FACT_BRONZE), lake.checkpoint(fin.FACT_BRONZE))])
        bronze = stream_table(self.spark, lake.path(fin.FACT_BRONZE), lake.schemas[fin.FACT_BRONZE])
        await_all([start_append(fin.silver_transactions(bronze, strict=True), lake.path(fin.FACT_SILVER_TEMP), lake.checkpoint(fin.FACT_SILVER_TEMP))])
        validated = stream_table(self.spark, lake.path(fin.FACT_SILVER_TEMP), lake.schemas[fin.FACT_SILVER_TEMP])
        await_all([apply_changes(validated, lake.keyed(fin.FACT_SILVER), lake.checkpoint(fin.FACT_SILVER))])
        return lake.keyed(fin.FACT_SILVER).read()
