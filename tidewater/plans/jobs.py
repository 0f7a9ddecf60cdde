"""Jobs over a folder of source tables, one per report or stored table of the flow.

Each job takes a session and the folder holding the source tables (``txn_landing``, ``cust_landing``,
``txn_messages``, ``cust_source``, ``source_params``, ``run_events`` as Parquet) and returns a
DataFrame.  Jobs that belong to the layered flow run (or reuse, within one application) a refresh
of that variant whose tables live below the shared checkpoint folder, and return a stored table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import audit, history, reports
from tidewater.operators.alerts import copy_failure_messages, status_messages
from tidewater.operators.control import (LOG_COLUMNS, LOG_SCHEMA, append_run_log as append_log, create_control_tables,
                                         first_parameters_per_job as first_rows, put_parameters)
from tidewater.operators.generate import generate_transactions as generate
from tidewater.operators.inference import infer_column_types
from tidewater.operators.messages import (MESSAGE_FIELDS, decode_messages, encode_messages,
                                          records_from_table, undecodable_messages as undecodable)
from tidewater.operators.runs import latest_run_status as latest_runs, run_durations as durations
from tidewater.operators.scd import scd2
from tidewater.plans import finance as fin
from tidewater.plans.refresh import EXPECTATIONS, RefreshResult, refresh
from tidewater.plans.conformed import conform_reports
from tidewater.plans.erasure import erase_customers
from tidewater.plans.live import LiveSpend
from tidewater.plans.replay import accept_columns
from tidewater.plans.sources import CUSTOMER_HEADERS
from tidewater.session import new_lake_root
from tidewater.sources import database
from tidewater.sources.partitioning import read_spread
from tidewater.sources.landing import bind_by_header, landing_schema, read_csv_files, stream_landing
from tidewater.sources.topic import append_topic_table, stream_topic_table
from tidewater.streaming.consumer import read_landing_messages, start_consumer
from tidewater.streaming.tables import await_all, start_append

# Where the flow of an application and source folder keeps its tables, by variant.
_ROOTS: dict[tuple[str, str, bool], str] = {}
_FLOWS: dict[str, RefreshResult] = {}


def source_table(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(source_table(source_dir, name))


def read_source_spread(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A source table for per-row work, spread over every task slot when its scan is narrow."""
    return read_spread(spark, source_table(source_dir, name))


def refreshed_flow(spark: SparkSession, source_dir: str, strict: bool, root: str | None = None) -> RefreshResult:
    """Bring the stored tables of one variant up to date with ``source_dir``."""
    root = root or new_lake_root(spark, "strict" if strict else "lenient")
    return refresh(spark, source_table(source_dir, "txn_landing"), source_table(source_dir, "cust_landing"), root, strict=strict)


def flow(spark: SparkSession, source_dir: str, strict: bool, again: bool = False) -> RefreshResult:
    """The stored tables of one variant over ``source_dir``, refreshed when the application has none
    yet or with ``again``."""
    key = (spark.sparkContext.applicationId, source_dir.rstrip("/"), strict)
    root = _ROOTS.setdefault(key, new_lake_root(spark, "strict" if strict else "lenient"))
    if again or root not in _FLOWS:
        _FLOWS[root] = refreshed_flow(spark, source_dir, strict, root)
    return _FLOWS[root]


def forget_flows() -> None:
    """Leave the stored tables, so the next job starts new ones."""
    _ROOTS.clear()


# Bronze, quarantine and silver -------------------------------------------------------------

def bronze_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed bronze transactions with rescued data and load time."""
    return flow(spark, source_dir, True).lake.table(fin.FACT_BRONZE).select(*fin.BRONZE_TRANSACTION_COLUMNS)


def bronze_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed bronze customers with rescued data and load time."""
    return flow(spark, source_dir, True).lake.table(fin.DIM_BRONZE).select(*fin.BRONZE_CUSTOMER_COLUMNS)


def quarantine_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open issues for every bronze row with rescued data (strict flow)."""
    return flow(spark, source_dir, True).lake.table(fin.QUARANTINE)


def silver_transactions_strict(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validated transaction changes, strict: rows with rescued data or without a customer are dropped; month becomes transaction_month."""
    return flow(spark, source_dir, True).lake.table(fin.FACT_SILVER_TEMP)


def silver_transactions_lenient(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validated transaction changes, lenient: only rows without a customer are dropped; misfit fields stay null."""
    return flow(spark, source_dir, False).lake.table(fin.FACT_SILVER_TEMP)


def silver_customers_strict(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validated customer changes, strict: rows with rescued data or without a customer id are dropped."""
    return flow(spark, source_dir, True).lake.table(fin.DIM_SILVER_TEMP)


def silver_customers_lenient(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validated customer changes, lenient: only rows without a customer id are dropped."""
    return flow(spark, source_dir, False).lake.table(fin.DIM_SILVER_TEMP)


def constraint_drop_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows in, rescued, dropped and kept per variant and validated table."""
    parts = [flow(spark, source_dir, s).lake.replaced(EXPECTATIONS).read() for s in (True, False)]
    return parts[0].unionByName(parts[1])


def expectation_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Constraint metrics of every refresh of the strict and lenient flows, with the version and
    commit time of the refresh, to follow data quality from one refresh to the next."""
    parts = [flow(spark, source_dir, s).lake.replaced(EXPECTATIONS).history() for s in (True, False)]
    return parts[0].unionByName(parts[1])


def quarantine_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine issues per bronze table and rescued column, with first and last load time."""
    return audit.quarantine_summary(quarantine_log(spark, source_dir))


def landing_file_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landing transaction file: lines, rescued lines, lines without customer, distinct ids, load time."""
    bronze = flow(spark, source_dir, True).lake.table(fin.FACT_BRONZE)
    return audit.landing_file_audit(bronze, read_source(spark, source_dir, "txn_landing"))


def late_extract_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer extract files that arrived after a file with a later extract date (their older rows win in type 1)."""
    return audit.late_extract_files(read_source(spark, source_dir, "cust_landing"))


def infer_landing_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """The narrowest type of every landing column, for both landing tables."""
    parts = [infer_column_types(read_source_spread(spark, source_dir, t), t, read_source(spark, source_dir, t))
             for t in ("txn_landing", "cust_landing")]
    return parts[0].unionByName(parts[1])


def ingest_landing_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landing transaction lines bound by header name, read incrementally into a stored table."""
    root = new_lake_root(spark, "ingest")
    path = source_table(source_dir, "txn_landing")
    lines = stream_landing(spark, path, landing_schema(spark, path))
    bound, _ = bind_by_header(lines, fin.TRANSACTION_HEADER)
    out = bound.select("file_path", "line_no", *fin.TRANSACTION_HEADER)
    await_all([start_append(out, f"{root}/landing_lines", f"{root}/_checkpoints/landing_lines")])
    return spark.read.parquet(f"{root}/landing_lines")


# Type 1 and 2 tables ------------------------------------------------------------------------

def scd1_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current customers: the newest row per customer id (type 1), strict flow."""
    return flow(spark, source_dir, True).customers()


def scd2_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every transaction version with its validity interval (type 2), strict flow."""
    return flow(spark, source_dir, True).fact_versions()


def scd2_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full customer history with validity intervals, from the strict validated changes."""
    changes = silver_customers_strict(spark, source_dir)
    return scd2(changes, fin.CUSTOMER_KEYS, fin.SEQUENCE)


def current_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The open version of every transaction id."""
    return history.current_versions(scd2_transactions(spark, source_dir))


def corrected_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transaction ids stored with two or more versions: count, first and current spend, customers named."""
    return history.corrected_transactions(scd2_transactions(spark, source_dir))


def transaction_id_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transaction ids whose versions name different customers: likely unrelated transactions sharing an id."""
    return history.transaction_id_collisions(scd2_transactions(spark, source_dir))


def customer_city_moves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every change of a customer's city between consecutive versions: whose past spend moves to a new city."""
    return history.attribute_changes(scd2_customers(spark, source_dir), "customer_id", "city")


def customer_income_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every change of a customer's yearly income between consecutive versions."""
    return history.attribute_changes(scd2_customers(spark, source_dir), "customer_id", "avg_income", "changed_at")


def reassigned_city_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Past spend that the reports count under a customer's present city although the customer lived elsewhere when it was loaded."""
    return history.reassigned_spend(scd2_transactions(spark, source_dir), scd2_customers(spark, source_dir))


def spend_by_payment_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current transactions per payment type and category: count, total spend, customers."""
    return history.spend_by_payment_type(current_transactions(spark, source_dir))


# Gold --------------------------------------------------------------------------------------

def enrich_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every transaction version joined with its customer's current attributes (the gold reports' input)."""
    f = flow(spark, source_dir, True)
    return reports.enrich(f.fact_versions(), f.customers())


def orphan_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transaction versions the gold join drops: no current customer row has their customer id."""
    f = flow(spark, source_dir, True)
    return reports.orphans(f.fact_versions(), f.customers())


def total_spend_by_occupation_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold report: total spend per customer occupation and gender (every version counts)."""
    return flow(spark, source_dir, True).report(fin.TOTAL_SPEND)


def average_spend_by_age_group(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold report: mean spend per transaction version for each customer age group."""
    return flow(spark, source_dir, True).report(fin.AVERAGE_SPEND)


def customer_distribution_by_city_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold report, strict: joined transaction rows per customer city and category."""
    return flow(spark, source_dir, True).report(fin.DISTRIBUTION)


def customer_distribution_distinct(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold report, lenient: exact distinct customers per customer city and category."""
    return flow(spark, source_dir, False).report(fin.DISTRIBUTION)


def approx_customer_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct customers per city and category from a HyperLogLog++ sketch (about 1% error)."""
    f = flow(spark, source_dir, False)
    return reports.approx_customer_distribution(reports.reduced_join(f.fact_versions(), f.customers()))


def current_spend_by_occupation_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total spend counting only each transaction's open version."""
    f = flow(spark, source_dir, True)
    current = f.fact_versions().filter(F.col("valid_to").isNull())
    return reports.total_spend(reports.reduced_join(current, f.customers()))


def refresh_strict(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the strict flow and return its three gold reports as one long table."""
    return flow(spark, source_dir, True, again=True).long_table()


def refresh_lenient(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the lenient flow and return its three gold reports as one long table."""
    return flow(spark, source_dir, False, again=True).long_table()


def variant_report_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold values of the strict and lenient variants side by side, group by group, with their difference."""
    return reports.compare_variants(refresh_strict(spark, source_dir), refresh_lenient(spark, source_dir))


NEW_COLUMNS = {fin.FACT_BRONZE: ["currency"], fin.DIM_BRONZE: ["loyalty_tier"]}


def replay_quarantine(spark: SparkSession, source_dir: str, accepted: Mapping[str, Sequence[str]] = NEW_COLUMNS) -> DataFrame:
    """Accept columns that landing files brought and replay the rows quarantined only for them; returns the gold reports."""
    result = refreshed_flow(spark, source_dir, True)
    accept_columns(result.lake, accepted)
    return result.long_table()


def erase_customer(spark: SparkSession, source_dir: str, customer_id: str = "CUS7") -> DataFrame:
    """Erase one customer from the landing lines and every stored table; returns the gold reports afterwards."""
    lake = refreshed_flow(spark, source_dir, True).lake
    result, _ = erase_customers(spark, source_table(source_dir, "txn_landing"), source_table(source_dir, "cust_landing"), lake.root, [customer_id])
    return result.long_table()


def conformed_gold_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """The gold reports with one spelling for values that differ only in case, outer blanks or id padding."""
    result = refreshed_flow(spark, source_dir, True)
    conform_reports(result.lake)
    return result.long_table()


# Topic records -------------------------------------------------------------------------------

def decode_transaction_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The six transaction fields of every topic record as text; undecodable values give nulls."""
    return decode_messages(records_from_table(read_source_spread(spark, source_dir, "txn_messages")), "value")


def undecodable_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Topic records whose value is null or not one complete JSON object, with the reason."""
    return undecodable(read_source_spread(spark, source_dir, "txn_messages"))


def _landing_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    bound, _ = bind_by_header(read_source_spread(spark, source_dir, "txn_landing"), fin.TRANSACTION_HEADER)
    return bound.select(*MESSAGE_FIELDS)


def encode_transaction_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landing transactions as keyed topic records: transaction id as key, the row as JSON value."""
    return encode_messages(_landing_transactions(spark, source_dir))


def publish_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode landing transactions and publish them to a stored ``transactions`` topic table."""
    root = new_lake_root(spark, "topic")
    append_topic_table(encode_messages(_landing_transactions(spark, source_dir)), f"{root}/transactions",
                       "transactions")
    return spark.read.parquet(f"{root}/transactions")


def generate_transactions(spark: SparkSession, source_dir: str, n: int | None = None, seed: int = 0) -> DataFrame:
    """Random transactions; by default as many as there are topic records."""
    if n is None:
        n = read_source(spark, source_dir, "txn_messages").count()
    return generate(spark, n, seed)


def consume_topic_to_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the stored topic into landing CSV files and read them back."""
    root = new_lake_root(spark, "consumer")
    records = records_from_table(stream_topic_table(spark, source_table(source_dir, "txn_messages")))
    landing = f"{root}/kafka_consumer_sink"
    start_consumer(records, landing, f"{root}/kafka_consumer_sink_checkpoint").awaitTermination()
    return read_landing_messages(spark, landing)


def live_spend_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions and total spend per hour and category, each transaction by its latest topic record."""
    live = LiveSpend(spark, new_lake_root(spark, "live"))
    live.start(records_from_table(stream_topic_table(spark, source_table(source_dir, "txn_messages")))).awaitTermination()
    return live.read()


# Control tables, run log and messages ----------------------------------------------------------

def setup_control_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create the parameter and prod run-log tables, replace all parameter rows, read them back."""
    root = new_lake_root(spark, "control")
    create_control_tables(spark, "prod", root)
    return put_parameters(spark, read_source(spark, source_dir, "source_params"))


def first_parameters_per_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """One parameter row per job id: the first by source name, database name and the other columns."""
    return first_rows(read_source(spark, source_dir, "source_params"))


def append_run_log(spark: SparkSession, source_dir: str, env: str | None = None) -> DataFrame:
    """Append every run event to its environment's log table, or all to that of ``env``, creating missing
    tables; returns the appended rows as the tables hold them, not those of earlier runs."""
    start = dt.datetime.now(dt.timezone.utc)
    tables = append_log(spark, read_source(spark, source_dir, "run_events"), new_lake_root(spark, "log"), env)
    if not tables:
        return spark.createDataFrame([], LOG_SCHEMA)
    new = F.col("_metadata.file_modification_time") >= F.date_trunc("millisecond", F.lit(start))
    return reduce(DataFrame.unionByName, [spark.table(t).filter(new).select(*LOG_COLUMNS) for t in tables])


def _store(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    path = f"{new_lake_root(spark, label)}/{label}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def render_status_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """In-progress, completed and failed status messages (recipient, subject, HTML body), stored as a table."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    msgs = status_messages(read_source(spark, source_dir, "run_events"),
                           read_source(spark, source_dir, "source_params"), zone)
    return _store(spark, msgs, "status_messages")


def render_copy_failure_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """One message per failed source file copy, naming the file and its error, stored as a table."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    msgs = copy_failure_messages(read_source(spark, source_dir, "run_events"),
                                 read_source(spark, source_dir, "source_params"), zone)
    return _store(spark, msgs, "copy_failure_messages")


def run_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per pipeline run: start, end, outcome, failed files and duration."""
    return durations(read_source(spark, source_dir, "run_events"))


def latest_run_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest run and its outcome per environment and pipeline, with run and failure counts."""
    return latest_runs(run_durations(spark, source_dir))


# Source database copies -----------------------------------------------------------------------

CUSTOMER_SOURCE_SCHEMA = ("customer_id string, age_group string, city string, occupation string, gender string, "
                          "`marital status` string, avg_income int, updated_at timestamp")


def copy_customers(spark: SparkSession, source: DataFrame, params: DataFrame, root: str,
                   initial_mark: dt.datetime | None = None) -> DataFrame:
    """Copy the finance customer table to ``<root>/<container>/mysql/finance/`` and read it back.

    Without ``initial_mark`` the copy is full; with it, only rows changed after the stored
    high-water mark (or ``initial_mark`` on the first run) are copied and the new mark is stored.
    """
    row = database.connection_row(params, "mysql", "finance")
    landing = database.landing_folder(root, row)
    if initial_mark is None:
        database.copy_source(source, landing, CUSTOMER_HEADERS)
    else:
        database.incremental_copy(spark, source, landing, f"{root}/{database.MARKS}", row, "customers",
                                  initial_mark, CUSTOMER_HEADERS)
    back = read_csv_files(spark, landing, CUSTOMER_SOURCE_SCHEMA)
    return back.withColumnRenamed("marital status", "marital_status")


def _copy(spark: SparkSession, source_dir: str, since: dt.datetime | None) -> DataFrame:
    return copy_customers(spark, read_source(spark, source_dir, "cust_source"),
                          read_source(spark, source_dir, "source_params"), new_lake_root(spark, "copy"), since)


def copy_source_full(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy the finance customer table in full to ``landing/mysql/finance/`` and read it back."""
    return _copy(spark, source_dir, None)


INITIAL_MARK = dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc)


def copy_source_incremental(spark: SparkSession, source_dir: str, since: dt.datetime = INITIAL_MARK) -> DataFrame:
    """Copy the customer rows changed after ``since`` and record the new high-water mark."""
    return _copy(spark, source_dir, since)
