import datetime as dt

from pyspark.sql import functions as F

from tidewater.plans import jobs
from tidewater.sources import database
from tidewater.sources.landing import read_csv_files, write_csv_files


def test_incremental_copy_keeps_a_high_water_mark(spark, data_dir, scratch):
    sf = f"{data_dir}/sf0.01"
    source = jobs.read_source(spark, sf, "cust_source")
    params = jobs.read_source(spark, sf, "source_params")
    start = dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc)
    first = jobs.copy_customers(spark, source, params, scratch, start)
    expected = source.filter(F.col("updated_at") > F.lit(start)).count()
    assert first.count() == expected
    second = jobs.copy_customers(spark, source, params, scratch, start)
    assert second.count() == expected  # the folder still holds only the first copy
    row = database.connection_row(params, "mysql", "finance")
    mark = database.last_mark(spark, f"{scratch}/{database.MARKS}", "mysql", "finance", "customers")
    assert mark == source.agg(F.max("updated_at")).first()[0]
    assert database.landing_folder(scratch, row).endswith("/landing/mysql/finance")


def test_csv_round_trip_keeps_text(spark, scratch):
    # Made-up text with blanks, commas, quotes, line breaks and non-ASCII characters.
    rows = [(" a ", 'q"x,y', "line\nbreak", None, "é")]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string")
    write_csv_files(df, f"{scratch}/csv")
    back = read_csv_files(spark, f"{scratch}/csv", df.schema)
    assert [tuple(r) for r in back.collect()] == rows


def test_jdbc_options_from_parameter_row(spark):
    # Made-up connection values for the test; the password stands for one fetched from a secret store.
    from tidewater.operators.control import PARAMETER_SCHEMA
    params = spark.createDataFrame([
        ("mysql", "db.example.invalid", 3307, "finance", "etl", "kv-fin", "acct", None, "landing", None, "NA", "222"),
        ("mysql", "db-b.example.invalid", 3306, "finance", "etl", "kv-fin", "acct", None, "landing", None, "NA", "222"),
    ], PARAMETER_SCHEMA)
    row = database.connection_row(params, "mysql", "finance")
    opts = database.jdbc_options(row, "customers", "made-up", partition_column="id", bounds=(1, 40000), partitions=8)
    assert opts["url"] == "jdbc:mysql://db-b.example.invalid:3306/finance"
    assert (opts["dbtable"], opts["user"], opts["numPartitions"], opts["lowerBound"]) == ("customers", "etl", "8", "1")
