"""Copies of source database tables to landing folders, driven by the parameter table.

The parameter row of a source gives the landing folder ``<container>/<source>/<database>/`` and the
connection values.  A copy is a partitioned JDBC read (or any DataFrame standing for the source
table) written as CSV with a header; an incremental copy pushes ``updated_at > mark`` down to the
source and records the new high-water mark.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tidewater.operators.control import PARAMETER_COLUMNS, first_parameters_per_job
from tidewater.sources.landing import read_csv_files, write_csv_files
from tidewater.streaming.tables import is_missing, was_written

MARKS = "_high_water_marks"
MARK_SCHEMA = "source_name string, source_db_name string, table_name string, mark timestamp, copied_rows bigint"


def connection_row(params: DataFrame, source_name: str, source_db_name: str) -> Row:
    """The first parameter row (in first-per-job order) of a source and database."""
    rows = params.filter((F.col("source_name") == source_name) & (F.col("source_db_name") == source_db_name))
    firsts = first_parameters_per_job(rows.withColumn("job_id", F.lit("_")))
    row = firsts.select(*PARAMETER_COLUMNS).first()
    if row is None:
        raise LookupError(f"no parameter row for {source_name}/{source_db_name}")
    return row


def landing_folder(landing_root: str, row: Row) -> str:
    return f"{landing_root.rstrip('/')}/{row['adls_container_name']}/{row['source_name']}/{row['source_db_name']}"


def jdbc_options(row: Row, table: str, password: str, partition_column: str | None = None,
                 bounds: tuple[int, int] | None = None, partitions: int | None = None) -> dict[str, str]:
    """Options for a partitioned JDBC read of ``table`` with the row's connection values."""
    opts = {
        "url": f"jdbc:{row['source_name']}://{row['host_name']}:{row['port']}/{row['source_db_name']}",
        "dbtable": table,
        "user": row["source_user_name"],
        "password": password,
    }
    if partition_column and bounds and partitions:
        opts.update(partitionColumn=partition_column, lowerBound=str(bounds[0]),
                    upperBound=str(bounds[1]), numPartitions=str(partitions))
    return opts


def read_jdbc(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    return spark.read.format("jdbc").options(**options).load()


def copy_source(source: DataFrame, landing: str, header_names: Mapping[str, str] | None = None,
                since: object | None = None, changed_at: str = "updated_at") -> DataFrame:
    """Copy rows of a source table to a landing folder as CSV with a header.

    With ``since``, only rows whose ``changed_at`` is later are copied (rows with null times are
    not).  Returns the copied rows.
    """
    rows = source if since is None else source.filter(F.col(changed_at) > F.lit(since))
    write_csv_files(rows, landing, mode="append", header_names_by_column=header_names)
    return rows


def last_mark(spark: SparkSession, marks_path: str, source_name: str, source_db_name: str, table: str):
    try:
        marks = spark.read.parquet(marks_path)
    except AnalysisException as error:
        if is_missing(error):
            return None
        raise
    row = (marks.filter((F.col("source_name") == source_name) & (F.col("source_db_name") == source_db_name)
                        & (F.col("table_name") == table)).agg(F.max("mark").alias("m")).first())
    return None if row is None else row["m"]


def record_mark(spark: SparkSession, marks_path: str, source_name: str, source_db_name: str, table: str,
                copied: DataFrame, changed_at: str = "updated_at") -> None:
    """Store the greatest copied change time as the next high-water mark (when rows were copied)."""
    stats = copied.agg(F.max(changed_at).alias("mark"), F.count(F.lit(1)).alias("n")).first()
    if not stats["n"]:
        return
    entry = spark.createDataFrame([(source_name, source_db_name, table, stats["mark"], stats["n"])], MARK_SCHEMA)
    entry.write.mode("append").parquet(marks_path)


def incremental_copy(spark: SparkSession, source: DataFrame, landing: str, marks_path: str, row: Row,
                     table: str, initial_mark: object | None = None, header_names: Mapping[str, str] | None = None,
                     changed_at: str = "updated_at") -> None:
    """Copy rows changed after the stored high-water mark and store the new mark.

    The first run copies rows changed after ``initial_mark``, or all rows without one.  Each copy has a
    folder named by the mark it goes on from: a run that was stopped before its mark was stored is not
    copied again, and the mark comes from the written files.  A run without source changes copies nothing.
    """
    mark = last_mark(spark, marks_path, row["source_name"], row["source_db_name"], table)
    since = mark if mark is not None else initial_mark
    part = f"{landing}/after-{'start' if since is None else format(since, '%Y%m%dT%H%M%S.%f')}"
    if not was_written(spark, part):
        rows = source if since is None else source.filter(F.col(changed_at) > F.lit(since))
        if rows.isEmpty():
            return
        copy_source(rows, part, header_names)
    renames = header_names or {}
    names = [renames.get(c, c) for c in source.columns]
    copied = read_csv_files(spark, part, source.toDF(*names).schema)
    record_mark(spark, marks_path, row["source_name"], row["source_db_name"], table, copied, changed_at)
