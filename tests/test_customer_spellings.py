"""Conformed spellings, and customers brought in line with their source."""

import datetime as dt

from pyspark.sql import functions as F

from builders import cust_lines, golden_customers, golden_transactions, txn_lines, write_landing
from tidewater.operators.conform import conform, folded_id, other_spellings, value_counts
from tidewater.operators.reports import CUSTOMER_ATTRIBUTES
from tidewater.plans import finance as fin
from tidewater.plans.conformed import conform_reports
from tidewater.plans.refresh import refresh
from tidewater.plans.resync import resync_customers


def test_most_frequent_spelling_wins(spark):
    texts = ["CUS7", "CUS7", "cus007 ", "CUS07", "cus0", "CUS00", "b", "B", None, "", " ", "cusx", "CUS70"]
    df = spark.createDataFrame([(t,) for t in texts], "id string")
    found = other_spellings(value_counts([(df, {"id": "id"})]), folded_id(F.col("value"), "cus"))
    assert {r.value: r.spelling for r in found.collect()} == {"cus007 ": "CUS7", "CUS07": "CUS7", "cus0": "CUS00", "b": "B", " ": ""}
    conformed = [r.id for r in conform(df, found, {"id": "id"}).collect()]
    assert sorted(conformed, key=str) == sorted(["CUS7"] * 4 + ["CUS00"] * 2 + ["B"] * 2 + [None, "", "", "cusx", "CUS70"], key=str)


def test_reports_unite_spellings(spark, scratch):
    txn = txn_lines(spark, [(1, "t.csv", {"customer_id": c, "category": k, "spend": "10", "transaction_id": str(i)})
                            for i, (c, k) in enumerate([("CUS1", "Food"), ("cus01", "food "), ("CUS1 ", "Food"), ("CUS2", None)])])
    cust = cust_lines(spark, [(1, "c.csv", {"customer_id": "CUS1", "city": "Pune", "gender": "Male"}),
                              (2, "d.csv", {"customer_id": "CUS002", "city": "PUNE ", "gender": "M"}),
                              (3, "e.csv", {"customer_id": "CUS1", "city": "Pune", "gender": "Male"})])
    result = refresh(spark, write_landing(txn, f"{scratch}/t"), write_landing(cust, f"{scratch}/c"), f"{scratch}/lake")
    bronze = result.lake.table(fin.FACT_BRONZE).collect()
    assert result.report(fin.DISTRIBUTION).count() == 1
    conform_reports(result.lake)
    assert {tuple(r) for r in result.report(fin.DISTRIBUTION).collect()} == {("Pune", "Food", 3), ("Pune", None, 1)}
    assert {tuple(r) for r in result.report(fin.TOTAL_SPEND).collect()} == {(None, "Male", 30), (None, "M", 10)}
    assert result.lake.table(fin.FACT_BRONZE).collect() == bronze


def test_only_differing_customers_are_copied_again(spark, scratch):
    txn, cust = write_landing(golden_transactions(spark), f"{scratch}/t"), write_landing(golden_customers(spark), f"{scratch}/c")
    # Made-up source rows: CUS1 has a later city with a trailing blank, CUS2 was in quarantine for its income.
    source = spark.createDataFrame([("CUS1", "25-34", "Goa ", "Teacher", "Female", "Single", 50000), ("CUS2", "45+", "Pune", 'Farmer, "old"', "", None, None)],
                                   f"customer_id string, {', '.join(f'{c} string' for c in CUSTOMER_ATTRIBUTES[:-1])}, avg_income int")
    at = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)

    def resync(hours, rows=source):
        return resync_customers(spark, txn, cust, f"{scratch}/lake", rows, f"{scratch}/mysql/finance", at + dt.timedelta(hours=hours))

    result, found = resync(0)
    assert {tuple(r) for r in found.collect()} == {("CUS1", "different"), ("CUS2", "missing")}
    assert sorted(map(tuple, result.customers().drop("load_time").collect())) == sorted(map(tuple, source.collect()))
    lines = spark.read.parquet(cust).count()
    again, found = resync(1)
    assert {r.finding for r in found.collect()} == {"equal"} and not any(again.rows_read.values())
    assert spark.read.parquet(cust).count() == lines
    moved = source.withColumn("city", F.when(F.col("customer_id") == "CUS1", "Agra").otherwise(F.col("city")))
    result, _ = resync(2, moved)
    assert spark.read.parquet(cust).count() == lines + 1
    assert sorted(map(tuple, result.customers().drop("load_time").collect())) == sorted(map(tuple, moved.collect()))
