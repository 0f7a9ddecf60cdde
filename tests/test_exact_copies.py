"""Values and columns that must survive the way through landing files."""

import pytest

from tidewater.operators.control import append_run_log, log_table
from tidewater.sources.landing import landing_schema, read_csv_files, write_csv_files


def test_empty_text_and_null_stay_apart(spark, scratch):
    rows = [("a", ""), ("b", None), ("", "x")]
    write_csv_files(spark.createDataFrame(rows, "k string, v string"), f"{scratch}/csv")
    assert sorted(map(tuple, read_csv_files(spark, f"{scratch}/csv", "k string, v string").collect())) == sorted(rows, key=lambda r: r[0])


def test_columns_of_later_landing_files_are_seen(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/landing")
    spark.range(3).selectExpr("id", "'EUR' AS currency").write.mode("append").parquet(f"{scratch}/landing")
    assert set(landing_schema(spark, f"{scratch}/landing").names) == {"id", "currency"}


def test_earlier_log_rows_survive(spark, scratch):
    event = ("pre-prod", "p", "m", "s", "t", "l", None)
    rows = spark.createDataFrame([event], "env string, pipeline_name string, log_message string, status string, "
                                          "trigger_type string, load_id string, log_time string")
    for _ in range(2):
        append_run_log(spark, rows, scratch)
    assert spark.table(log_table("pre-prod")).count() == 2
