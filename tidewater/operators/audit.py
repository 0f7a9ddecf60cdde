"""Audits of the landing files, the quarantine log and extract arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.rescue import RESCUED


def landing_file_audit(bronze: DataFrame, lines: DataFrame, source_file: str = "_source_file") -> DataFrame:
    """Per landing file: load time, header, lines, rescued lines, lines without customer and
    distinct typed transaction ids.  Files come from the landing table so none is missed."""
    per_file = bronze.groupBy(source_file).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col(RESCUED).isNotNull()).alias("rescued_lines"),
        F.count_if(F.col("customer_id").isNull()).alias("null_customer_lines"),
        F.count_distinct("transaction_id").alias("distinct_transaction_ids"))
    files = lines.groupBy("file_path").agg(F.min("file_time").alias("load_time"),
                                           F.min("header").alias("header"))
    joined = files.join(per_file, files["file_path"] == per_file[source_file], "left")
    return joined.select(
        "file_path", "load_time", "header",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("lines", "rescued_lines", "null_customer_lines", "distinct_transaction_ids")])


def quarantine_summary(log: DataFrame) -> DataFrame:
    """Per bronze table and rescued column: issues, open issues, first and last load time."""
    keyed = log.select("table_name", "issue_status", "load_time",
                       F.explode(F.json_object_keys("rescued_data")).alias("column_name"))
    return keyed.groupBy("table_name", "column_name").agg(
        F.count(F.lit(1)).alias("issues"),
        F.count_if(F.col("issue_status") == "open").alias("open_issues"),
        F.min("load_time").alias("first_load_time"),
        F.max("load_time").alias("last_load_time"))


EXTRACT_DATE_PATTERN = r"customers_([0-9]{8})"


def extract_date(file_path: str = "file_path") -> F.Column:
    """The yyyymmdd date after ``customers_`` in the file name, or null when absent or invalid."""
    name = F.element_at(F.split(F.col(file_path), "/"), -1)
    digits = F.regexp_extract(name, EXTRACT_DATE_PATTERN, 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))


def late_extract_files(lines: DataFrame) -> DataFrame:
    """Files whose extract date is earlier than that of a file that arrived strictly before them.

    The running maximum over arrival is computed in two levels so no single task sees every file:
    files are grouped by arrival day; the running maximum over days needs one row per day, and the
    maximum within a day is computed per day.
    """
    files = (lines.groupBy("file_path", "file_time")
             .agg(F.count_distinct("customer_id").alias("customers"))
             .withColumn("extract_date", extract_date())
             .filter(F.col("extract_date").isNotNull())
             .withColumn("day", F.to_date("file_time")))
    per_time = files.groupBy("day", "file_time").agg(F.max("extract_date").alias("time_max"))
    within_day = Window.partitionBy("day").orderBy("file_time").rowsBetween(Window.unboundedPreceding, -1)
    per_time = per_time.withColumn("earlier_in_day", F.max("time_max").over(within_day))
    per_day = files.groupBy("day").agg(F.max("extract_date").alias("day_max"))
    before_day = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    per_day = per_day.withColumn("earlier_days", F.max("day_max").over(before_day)).select("day", "earlier_days")
    bounds = per_time.join(per_day, "day").select(
        "file_time", F.greatest("earlier_in_day", "earlier_days").alias("later_extract_date"))
    late = files.join(bounds, "file_time").filter(F.col("extract_date") < F.col("later_extract_date"))
    return late.select("file_path", "file_time", "extract_date", "later_extract_date",
                       F.col("customers").cast("bigint"))
