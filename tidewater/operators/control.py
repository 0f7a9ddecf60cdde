"""Control tables: the connection parameter table and per-environment run logs.

Tables are external Parquet tables in Spark's catalog, each below an explicit folder of a control
root.  Creating a table, or replacing all its rows, writes a fresh version folder and points the
catalog entry at it, so old rows never reappear and no earlier file is deleted.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PARAMETER_SCHEMA = (
    "source_name string, host_name string, port int, source_db_name string, source_user_name string, "
    "secret_name string, adls_storage_account_name string, adls_url string, adls_container_name string, "
    "logic_app_url string, email_id string, job_id string")
PARAMETER_COLUMNS = [f.split()[0] for f in PARAMETER_SCHEMA.split(", ")]
LOG_SCHEMA = ("env string, pipeLineName string, logMessage string, status string, triggerType string, "
              "loadId string, logTimeStamp timestamp")
LOG_COLUMNS = [f.split()[0] for f in LOG_SCHEMA.split(", ")]

METADATA_DATABASE = "metadata_schema"
PARAMETER_TABLE = f"{METADATA_DATABASE}.parameters_tbl"

# Event times accepted in run events: plain text in UTC, or ISO text with microseconds and 'Z'.
PLAIN_LOG_TIME = "yyyy-MM-dd HH:mm:ss"
ISO_LOG_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSX"


def log_database(env: str) -> str:
    """The database of an environment's log; characters that names may not hold become their code."""
    return re.sub(r"\W", lambda m: f"_{ord(m[0]):x}_", env, flags=re.ASCII) + "_log"


def log_table(env: str) -> str:
    return f"{log_database(env)}.log_record_tbl"


def _quote(path: str) -> str:
    return path.replace("'", "\\'")


def _point_table(spark: SparkSession, name: str, schema: str, location: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({schema}) USING parquet LOCATION '{_quote(location)}'")


def _fresh_version(base: str) -> str:
    return f"{base.rstrip('/')}/_v{uuid.uuid4().hex[:12]}"


def create_table_at(spark: SparkSession, database: str, table: str, schema: str, base: str,
                    root: str) -> None:
    """Create ``database`` if absent and (re)create ``table`` empty in a fresh folder of ``base``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{_quote(root)}/{database}.db'")
    location = _fresh_version(base)
    spark.createDataFrame([], schema).write.mode("errorifexists").parquet(location)
    _point_table(spark, f"{database}.{table}", schema, location)


def table_location(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    return next(r["data_type"] for r in rows if r["col_name"] == "Location")


def create_control_tables(spark: SparkSession, env: str, root: str) -> None:
    """The parameter table and the run log of ``env``, both empty, at locations below ``root``."""
    create_table_at(spark, METADATA_DATABASE, "parameters_tbl", PARAMETER_SCHEMA,
                    f"{root}/metadata/parameters_tbl", root)
    create_log_table(spark, env, root)


def create_log_table(spark: SparkSession, env: str, root: str) -> None:
    """The run log of one environment; its location includes the environment."""
    create_table_at(spark, log_database(env), "log_record_tbl", LOG_SCHEMA,
                    f"{root}/log/{env}/log_record_tbl", root)


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def put_parameters(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Replace every parameter row; values are stored as given, job ids as text.

    The rows go to a fresh version folder next to the table's current one, and the table is
    pointed at it."""
    ordered = rows.select(*[F.col(c).cast(t) for c, t in
                            (f.split() for f in PARAMETER_SCHEMA.split(", "))])
    base = table_location(spark, PARAMETER_TABLE).rstrip("/").rsplit("/", 1)[0]
    location = _fresh_version(base)
    ordered.write.mode("errorifexists").parquet(location)
    _point_table(spark, PARAMETER_TABLE, PARAMETER_SCHEMA, location)
    return parameters(spark)


def parameters(spark: SparkSession) -> DataFrame:
    return spark.table(PARAMETER_TABLE)


def first_parameters_per_job(params: DataFrame) -> DataFrame:
    """One parameter row per non-null job id: the first by source name, database name, then the
    remaining columns in table order, each ascending with nulls last."""
    rest = [c for c in PARAMETER_COLUMNS if c not in ("source_name", "source_db_name")]
    order = [F.col(c).asc_nulls_last() for c in ["source_name", "source_db_name", *rest]]
    w = Window.partitionBy("job_id").orderBy(*order)
    ranked = params.filter(F.col("job_id").isNotNull()).withColumn("_rank", F.row_number().over(w))
    return ranked.filter(F.col("_rank") == 1).select(*PARAMETER_COLUMNS)


def parse_log_time(text: F.Column) -> F.Column:
    """The event time as a UTC instant whatever the session time zone; anything else (empty,
    'n/a', other forms) is null.  Plain text gets an explicit UTC offset before parsing."""
    plain = F.try_to_timestamp(F.concat(text, F.lit(" +00:00")), F.lit(PLAIN_LOG_TIME + " XXX"))
    iso = F.try_to_timestamp(text, F.lit(ISO_LOG_TIME))
    return F.coalesce(plain, iso)


def run_log_rows(events: DataFrame) -> DataFrame:
    """Run events in the run log's shape: single quotes in status become double quotes."""
    return events.select(
        F.col("env"), F.col("pipeline_name").alias("pipeLineName"),
        F.col("log_message").alias("logMessage"),
        F.translate(F.col("status"), "'", '"').alias("status"),
        F.col("trigger_type").alias("triggerType"), F.col("load_id").alias("loadId"),
        parse_log_time(F.col("log_time")).alias("logTimeStamp"))


def append_run_log(spark: SparkSession, events: DataFrame, root: str, env: str | None = None,
                   fresh_tables: bool = False) -> list[str]:
    """Append run-log rows to ``<env>_log.log_record_tbl``, creating missing log tables.

    With ``env`` given, every row goes to that environment's table (the job parameter);
    otherwise each row goes to the table of its own ``env``.  With ``fresh_tables`` every log
    table written is first re-created empty at its location below ``root``.  Returns the tables
    written.
    """
    rows = run_log_rows(events)
    if env is not None:
        rows = rows.withColumn("env", F.lit(env))
        envs = [env]
    else:
        envs = [r["env"] for r in rows.select("env").distinct().collect()]
    for e in envs:
        if fresh_tables or not table_exists(spark, log_table(e)):
            create_log_table(spark, e, root)
    written = []
    for e in envs:
        rows.filter(F.col("env") == e).select(*LOG_COLUMNS).write.insertInto(log_table(e))
        written.append(log_table(e))
    return written
