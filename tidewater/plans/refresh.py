"""The layered refresh: landing files to bronze, quarantine, silver, type 1 and 2, and gold.

Two variants share every stage.  The strict one logs rows with rescued data to a quarantine table
and keeps them out of silver; the lenient one lets them into silver with their misfit fields null
and counts distinct customers in the distribution report.

Every streaming stage runs as an ``availableNow`` query with its own checkpoint below the lake
root, so a second refresh reads only files that landed since the first and extends the stored
tables.  Queries of one stage that do not depend on each other run concurrently.  Gold tables come
from stored totals per customer and category, to which each refresh adds what its changes brought and
took back, so no refresh reads all transactions again.  They remember the versions that they were made
from and are made anew whenever those are not the stored ones.
"""

from __future__ import annotations

import datetime as dt
import threading
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidewater.operators import reports
from tidewater.operators.quality import quarantine_log, settled
from tidewater.operators.rescue import RESCUED
from tidewater.plans import finance as fin
from tidewater.sources.landing import CSV_LINE_SCHEMA, landing_schema, stream_csv_lines, stream_landing
from tidewater.sources.partitioning import spread, spread_partitions
from tidewater.streaming.changes import KeyedTable, apply_changes, follow, scd_schema
from tidewater.streaming.snapshots import SnapshotTable
from tidewater.streaming.tables import (await_all, read_table, rows_processed, start_append, start_batches,
                                        stream_table)

REPORT_NAMES = (fin.TOTAL_SPEND, fin.AVERAGE_SPEND, fin.DISTRIBUTION)
EXPECTATIONS = "_expectations"
CONSTRAINT_COUNTS = "_constraint_counts"
COUNT_SCHEMA = "table_name string, input_rows long, rescued_rows long, dropped_rows long"
TOTALS = "_customer_totals"
ACCEPTED = "_accepted_columns"
# Validated table of each bronze table.
VALIDATED = {fin.FACT_BRONZE: fin.FACT_SILVER_TEMP, fin.DIM_BRONZE: fin.DIM_SILVER_TEMP}


@dataclass
class Lake:
    """Locations of one flow's tables and checkpoints."""

    root: str
    spark: SparkSession
    schemas: dict[str, StructType] = field(default_factory=dict)
    observed: dict[str, dict[str, int]] = field(default_factory=dict)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"

    def table(self, name: str) -> DataFrame:
        rows = read_table(self.spark, self.path(name), self.schemas[name])
        if name in VALIDATED.values():
            return rows.unionByName(self.replayed(name).read())
        return settled(rows, self.accepted()) if name == fin.QUARANTINE else rows

    def keyed(self, name: str) -> KeyedTable:
        keys, scd_type = (fin.TRANSACTION_KEYS, 2) if name == fin.FACT_SILVER else (fin.CUSTOMER_KEYS, 1)
        return KeyedTable(self.spark, self.path(name), self.schemas[name], keys, fin.SEQUENCE, scd_type)

    def replaced(self, name: str) -> SnapshotTable:
        """A table replaced wholesale on every refresh (gold reports, metrics)."""
        return SnapshotTable(self.spark, self.path(name))

    def replayed(self, name: str) -> SnapshotTable:
        """The rows of a validated table that once were in quarantine."""
        return SnapshotTable(self.spark, self.path(f"_replayed_{name}"), self.schemas[name])

    def logged(self, name: str, schema: str) -> SnapshotTable:
        """A small table that refreshes add rows to."""
        return SnapshotTable(self.spark, self.path(name), StructType.fromDDL(schema))

    def constraint_counts(self) -> SnapshotTable:
        return self.logged(CONSTRAINT_COUNTS, COUNT_SCHEMA)

    def released_counts(self) -> SnapshotTable:
        """By how much rows released from quarantine change the constraint counts."""
        return self.logged(f"{CONSTRAINT_COUNTS}_released", COUNT_SCHEMA)

    def totals(self) -> SnapshotTable:
        return self.logged(TOTALS, "customer_id string, category string, spend_sum long, spend_n long, versions long")

    def accepted_columns(self) -> SnapshotTable:
        return self.logged(ACCEPTED, "table_name string, column_name string")

    def accepted(self) -> dict[str, list[str]]:
        """Columns outside the bronze tables that are no reason for quarantine any more, by table."""
        out: dict[str, list[str]] = {fin.FACT_BRONZE: [], fin.DIM_BRONZE: []}
        for row in self.accepted_columns().read().distinct().collect():
            out[row.table_name].append(row.column_name)
        return {table: sorted(names) for table, names in out.items()}


def _empty(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def lake_for(spark: SparkSession, root: str, txn_schema: StructType, cust_schema: StructType) -> Lake:
    """Derive every table schema from the landing schemas, without reading any data."""
    lake = Lake(root, spark)
    fact_bronze = fin.bronze_transactions(_empty(spark, txn_schema))
    dim_bronze = fin.bronze_customers(_empty(spark, cust_schema))
    lake.schemas[fin.FACT_BRONZE] = fact_bronze.schema
    lake.schemas[fin.DIM_BRONZE] = dim_bronze.schema
    lake.schemas[fin.QUARANTINE] = quarantine_log(
        {fin.FACT_BRONZE: fact_bronze, fin.DIM_BRONZE: dim_bronze}).schema
    fact_temp = fin.silver_transactions(fact_bronze, strict=True).schema
    dim_temp = fin.silver_customers(dim_bronze, strict=True).schema
    lake.schemas[fin.FACT_SILVER_TEMP] = fact_temp
    lake.schemas[fin.DIM_SILVER_TEMP] = dim_temp
    lake.schemas[fin.FACT_SILVER] = scd_schema(fact_temp, 2)
    lake.schemas[fin.DIM_SILVER] = scd_schema(dim_temp, 1)
    return lake


@dataclass
class RefreshResult:
    lake: Lake
    strict: bool
    rows_read: dict[str, int]

    @property
    def constraint_counts(self) -> dict[str, dict[str, int]]:
        """Rows in, rescued and dropped by ``customer_id_exists`` in this refresh, per silver table."""
        return self.lake.observed

    def report(self, name: str) -> DataFrame:
        return self.lake.replaced(name).read()

    def long_table(self) -> DataFrame:
        return reports.long_table(self.report(fin.TOTAL_SPEND), self.report(fin.AVERAGE_SPEND),
                                  self.report(fin.DISTRIBUTION), REPORT_NAMES)

    def fact_versions(self) -> DataFrame:
        return self.lake.keyed(fin.FACT_SILVER).read()

    def customers(self) -> DataFrame:
        return self.lake.keyed(fin.DIM_SILVER).read()


@dataclass(frozen=True)
class CsvLanding:
    """Landing folders of CSV files with headers, which may differ; ``load_time`` defaults to each
    file's modification time."""

    load_time: dt.datetime | None = None


def _landing_stream(spark: SparkSession, path: str, csv: CsvLanding | None, max_files_per_trigger: int | None) -> DataFrame:
    if csv is not None:
        return stream_csv_lines(spark, path, max_files_per_trigger, csv.load_time)
    lines = stream_landing(spark, path, landing_schema(spark, path), max_files_per_trigger)
    return spread(lines, spread_partitions(spark, path))


def _landing_schemas(spark: SparkSession, txn_landing: str, cust_landing: str, csv: CsvLanding | None):
    if csv is not None:
        return (StructType.fromDDL(CSV_LINE_SCHEMA),) * 2
    return landing_schema(spark, txn_landing), landing_schema(spark, cust_landing)


def bronze_queries(lake: Lake, txn_landing: str, cust_landing: str, max_files_per_trigger: int | None = None,
                   csv: CsvLanding | None = None, interval: str | None = None) -> list[StreamingQuery]:
    known = lake.accepted()
    txn, cust = (_landing_stream(lake.spark, path, csv, max_files_per_trigger) for path in (txn_landing, cust_landing))
    return [
        start_append(fin.bronze_transactions(txn, known[fin.FACT_BRONZE]), lake.path(fin.FACT_BRONZE),
                     lake.checkpoint(fin.FACT_BRONZE), interval=interval),
        start_append(fin.bronze_customers(cust, known[fin.DIM_BRONZE]), lake.path(fin.DIM_BRONZE),
                     lake.checkpoint(fin.DIM_BRONZE), interval=interval),
    ]


def run_bronze(lake: Lake, txn_landing: str, cust_landing: str,
               max_files_per_trigger: int | None = None, csv: CsvLanding | None = None) -> dict[str, int]:
    progress = await_all(bronze_queries(lake, txn_landing, cust_landing, max_files_per_trigger, csv))
    return {fin.FACT_BRONZE: rows_processed(progress[0]), fin.DIM_BRONZE: rows_processed(progress[1])}


def observe_constraint(bronze: DataFrame, name: str, strict: bool) -> DataFrame:
    """Attach per-batch counts of rows in, rescued and dropped by ``customer_id_exists``; they
    appear in each micro-batch's progress under ``observedMetrics``."""
    rescued = F.col(RESCUED).isNotNull()
    no_customer = F.col("customer_id").isNull()
    dropped = (~rescued & no_customer) if strict else no_customer
    return bronze.observe(name, F.count(F.lit(1)).alias("input_rows"), F.count_if(rescued).alias("rescued_rows"),
                          F.count_if(dropped).alias("dropped_rows"))


def observed(progress: list[dict], name: str) -> dict[str, int]:
    """Sum an observed metric over the progress reports of one query."""
    totals: dict[str, int] = {}
    for p in progress:
        metrics = (p.get("observedMetrics") or {}).get(name)
        if metrics is None:
            continue
        values = metrics.asDict() if hasattr(metrics, "asDict") else dict(metrics)
        for key, value in values.items():
            totals[key] = totals.get(key, 0) + int(value or 0)
    return totals


def silver_queries(lake: Lake, strict: bool, interval: str | None = None) -> tuple[list[str], list[StreamingQuery]]:
    spark = lake.spark
    fact_bronze = observe_constraint(stream_table(spark, lake.path(fin.FACT_BRONZE), lake.schemas[fin.FACT_BRONZE]),
                                     fin.FACT_SILVER_TEMP, strict)
    dim_bronze = observe_constraint(stream_table(spark, lake.path(fin.DIM_BRONZE), lake.schemas[fin.DIM_BRONZE]),
                                    fin.DIM_SILVER_TEMP, strict)
    names = [fin.FACT_SILVER_TEMP, fin.DIM_SILVER_TEMP]
    queries = [
        start_append(fin.silver_transactions(fact_bronze, strict), lake.path(fin.FACT_SILVER_TEMP),
                     lake.checkpoint(fin.FACT_SILVER_TEMP), interval=interval),
        start_append(fin.silver_customers(dim_bronze, strict), lake.path(fin.DIM_SILVER_TEMP),
                     lake.checkpoint(fin.DIM_SILVER_TEMP), interval=interval),
    ]
    if strict:
        fact_q = stream_table(spark, lake.path(fin.FACT_BRONZE), lake.schemas[fin.FACT_BRONZE])
        dim_q = stream_table(spark, lake.path(fin.DIM_BRONZE), lake.schemas[fin.DIM_BRONZE])
        log = quarantine_log({fin.FACT_BRONZE: fact_q, fin.DIM_BRONZE: dim_q})
        queries.append(start_append(log, lake.path(fin.QUARANTINE), lake.checkpoint(fin.QUARANTINE),
                                    interval=interval))
        names.append(fin.QUARANTINE)
    queries.append(_count_query(lake, strict, interval))
    return names, queries


def constraint_totals(rows: DataFrame, strict: bool) -> DataFrame:
    """Rows in, rescued and dropped by ``customer_id_exists`` per ``table_name``."""
    rescued, no_customer = F.col(RESCUED).isNotNull(), F.col("customer_id").isNull()
    return rows.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("input_rows"), F.count_if(rescued).alias("rescued_rows"),
        F.count_if((~rescued & no_customer) if strict else no_customer).alias("dropped_rows"))


def _count_query(lake: Lake, strict: bool, interval: str | None) -> StreamingQuery:
    """Counts of both constraints, added to the stored ones once for every batch."""
    counts = lake.constraint_counts()

    def add(batch: DataFrame, batch_id: int) -> None:
        found = constraint_totals(batch, strict).collect()  # one row for each bronze table
        if found and batch_id not in {c.version for c in counts.commits()}:
            counts.commit(lake.spark.createDataFrame(found, counts.schema).coalesce(1), batch_id, adds=True)

    parts = [stream_table(lake.spark, lake.path(bronze), lake.schemas[bronze])
             .select(F.lit(silver).alias("table_name"), "customer_id", RESCUED) for bronze, silver in VALIDATED.items()]
    return start_batches(parts[0].unionByName(parts[1]), add, lake.checkpoint(CONSTRAINT_COUNTS), interval=interval)


def run_silver(lake: Lake, strict: bool) -> dict[str, int]:
    names, queries = silver_queries(lake, strict)
    progress = await_all(queries)
    lake.observed = {fin.FACT_SILVER_TEMP: observed(progress[0], fin.FACT_SILVER_TEMP),
                     fin.DIM_SILVER_TEMP: observed(progress[1], fin.DIM_SILVER_TEMP)}
    return {n: rows_processed(p) for n, p in zip(names, progress)}


def change_queries(lake: Lake, interval: str | None = None,
                   after_commit: Callable[[int], None] | None = None) -> list[StreamingQuery]:
    return [apply_changes(stream_table(lake.spark, lake.path(validated), lake.schemas[validated]), lake.keyed(name),
                          lake.checkpoint(name), interval=interval, after_commit=after_commit)
            for validated, name in ((fin.FACT_SILVER_TEMP, fin.FACT_SILVER), (fin.DIM_SILVER_TEMP, fin.DIM_SILVER))]


def run_changes(lake: Lake) -> dict[str, int]:
    """Fold the new validated changes into the keyed tables, one micro-batch per refresh."""
    progress = await_all(change_queries(lake))
    return {fin.FACT_SILVER: rows_processed(progress[0]), fin.DIM_SILVER: rows_processed(progress[1])}


def expectation_metrics(lake: Lake, strict: bool) -> DataFrame:
    """Rows in, rescued, dropped by ``customer_id_exists`` and kept, per validated table, over all refreshes."""
    none = lake.spark.createDataFrame([(name, 0, 0, 0) for name in VALIDATED.values()], lake.constraint_counts().schema)
    counts = lake.constraint_counts().read().unionByName(lake.released_counts().read()).unionByName(none).groupBy("table_name").agg(
        *[F.sum(c).alias(c) for c in ("input_rows", "rescued_rows", "dropped_rows")])
    kept = F.col("input_rows") - F.col("dropped_rows") - (F.col("rescued_rows") if strict else F.lit(0))
    return counts.select(F.lit("strict" if strict else "lenient").alias("variant"), "*", kept.alias("output_rows"))


def update_totals(lake: Lake) -> SnapshotTable:
    """Bring the totals per customer and category up to date with the transaction versions; returns them."""
    return follow(lake.keyed(fin.FACT_SILVER), lake.totals(), reports.total_changes)


def run_gold(lake: Lake, strict: bool) -> None:
    """Make the three reports and the constraint metrics from the stored tables, unless they are up to date.

    The four writes run concurrently, and each names the versions it was made from: after a stop in
    between, the next refresh makes them again."""
    totals, customers = update_totals(lake), lake.keyed(fin.DIM_SILVER)
    versions = {"totals": totals.latest_version(), "customers": customers.latest_version(),
                "counts": lake.constraint_counts().latest_version(), "released": lake.released_counts().latest_version()}
    source = ", ".join(f"{name} {version}" for name, version in versions.items())
    tables = {name: lake.replaced(name) for name in (*REPORT_NAMES, EXPECTATIONS)}
    if all(table.source() == source for table in tables.values()):
        return
    joined = reports.with_customers(reports.standing_totals(totals.read()), customers.read()).persist()
    outputs = {fin.TOTAL_SPEND: reports.total_spend(joined), fin.AVERAGE_SPEND: reports.average_spend(joined),
               fin.DISTRIBUTION: reports.customer_distribution(joined, distinct=not strict),
               EXPECTATIONS: expectation_metrics(lake, strict).coalesce(1)}
    # One number for the version of all four.
    version = max(table.next_version() for table in tables.values())
    try:
        with ThreadPoolExecutor(max_workers=len(outputs)) as pool:
            for f in [pool.submit(tables[name].commit, df, version, False, source) for name, df in outputs.items()]:
                f.result()
    finally:
        joined.unpersist()


def refresh(spark: SparkSession, txn_landing: str, cust_landing: str, lake_root: str,
            strict: bool = True, max_files_per_trigger: int | None = None,
            csv: CsvLanding | None = None) -> RefreshResult:
    """Bring every table of the flow up to date with the landing folders.

    ``txn_landing`` and ``cust_landing`` are landing tables (folders of Parquet files describing
    CSV lines, or a single such file), or with ``csv`` folders of CSV files.
    ``max_files_per_trigger`` caps the landing files per bronze micro-batch.  The type 1 and 2 tables
    take up everything validated since the last refresh in one step, and only what that changes is
    written.  A rerun with no new files changes no table, but makes good what a stopped one left undone.
    """
    lake = lake_for(spark, lake_root, *_landing_schemas(spark, txn_landing, cust_landing, csv))
    rows = run_bronze(lake, txn_landing, cust_landing, max_files_per_trigger, csv)
    rows.update(run_silver(lake, strict))
    rows.update(run_changes(lake))
    run_gold(lake, strict)
    return RefreshResult(lake, strict, rows)


@dataclass
class RunningFlow:
    """The flow's streaming queries, running until stopped."""

    lake: Lake
    queries: list[StreamingQuery]

    def process_available(self) -> None:
        """Drive every query, upstream first, until all input available now has reached gold."""
        for q in self.queries:
            q.processAllAvailable()

    def stop(self) -> None:
        for q in self.queries:
            q.stop()


def start_flow(spark: SparkSession, txn_landing: str, cust_landing: str, lake_root: str, strict: bool = True,
               interval: str = "1 minute", max_files_per_trigger: int | None = None,
               csv: CsvLanding | None = None) -> RunningFlow:
    """Run the flow continuously: every stage is a streaming query with a processing-time trigger,
    and the gold reports are recomputed whenever a fold commits a new version of a keyed table.

    It shares tables and checkpoints with ``refresh`` for the same ``lake_root``, so the two can be
    alternated.
    """
    lake = lake_for(spark, lake_root, *_landing_schemas(spark, txn_landing, cust_landing, csv))
    queries = bronze_queries(lake, txn_landing, cust_landing, max_files_per_trigger, csv, interval)
    _, silver = silver_queries(lake, strict, interval)
    queries += silver
    gold_lock = threading.Lock()

    def refresh_gold(_batch_id: int) -> None:
        # Both folds trigger gold; each versioned table has a single writer at a time.
        with gold_lock:
            run_gold(lake, strict)

    queries += change_queries(lake, interval, after_commit=refresh_gold)
    return RunningFlow(lake, queries)
