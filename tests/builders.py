"""Small landing tables built in tests, in the shape of the landing line tables."""

from __future__ import annotations

import datetime as dt

TXN_COLUMNS = ["customer_id", "month", "category", "payment_type", "spend", "transaction_id", "currency"]
CUST_COLUMNS = ["customer_id", "age_group", "city", "occupation", "gender", "marital_status", "avg_income",
                "loyalty_tier"]
TXN_HEADER = "customer_id,month,category,payment_type,spend,transaction_id"
CUST_HEADER = "customer_id,age_group,city,occupation,gender,marital status,avg_income"

TXN_SCHEMA = ("file_path string, file_time timestamp, header string, line_no int, "
              + ", ".join(f"{c} string" for c in TXN_COLUMNS))
CUST_SCHEMA = ("file_path string, file_time timestamp, header string, line_no int, "
               + ", ".join(f"{c} string" for c in CUST_COLUMNS))


def day(n: int) -> dt.datetime:
    """Midnight UTC on day ``n`` of January 2024."""
    return dt.datetime(2024, 1, n, tzinfo=dt.timezone.utc)


def txn_lines(spark, rows, header: str = TXN_HEADER):
    """rows: (batch, file_name, values dict)."""
    out = []
    counters: dict[str, int] = {}
    for batch, name, values in rows:
        counters[name] = counters.get(name, 0) + 1
        out.append((name, day(batch), values.get("_header", header), counters[name],
                    *[values.get(c) for c in TXN_COLUMNS]))
    return spark.createDataFrame(out, TXN_SCHEMA)


def cust_lines(spark, rows, header: str = CUST_HEADER):
    out = []
    counters: dict[str, int] = {}
    for batch, name, values in rows:
        counters[name] = counters.get(name, 0) + 1
        out.append((name, day(batch), values.get("_header", header), counters[name],
                    *[values.get(c) for c in CUST_COLUMNS]))
    return spark.createDataFrame(out, CUST_SCHEMA)


def golden_transactions(spark):
    """The small case of corrections, rescue, missing and unknown customers and a tie."""
    base = {"month": "May", "category": "Food", "payment_type": "UPI"}
    rows = [
        (1, "t1.csv", {**base, "transaction_id": "9000000001", "customer_id": "CUS1", "spend": "100"}),
        (2, "t2.csv", {**base, "transaction_id": "9000000001", "customer_id": "CUS1", "spend": "150"}),
        (1, "t1.csv", {**base, "transaction_id": "9000000002", "customer_id": "CUS2", "spend": "oops"}),
        (1, "t1.csv", {**base, "transaction_id": "9000000003", "customer_id": None, "spend": "40"}),
        (1, "t1.csv", {**base, "transaction_id": "9000000004", "customer_id": "CUS9", "spend": "70"}),
        (1, "t1.csv", {**base, "transaction_id": "9000000005", "customer_id": "CUS2", "spend": "20"}),
        (1, "t1.csv", {**base, "transaction_id": "9000000005", "customer_id": "CUS2", "spend": "30"}),
    ]
    return txn_lines(spark, rows)


def golden_customers(spark):
    """Made-up customers for the test: one moves city, one has an income that is not a number."""
    common = {"age_group": "25-34", "occupation": "Teacher", "gender": "Female", "marital_status": "Single",
              "avg_income": "50000"}
    rows = [
        (1, "customers_20240101.csv", {**common, "customer_id": "CUS1", "city": "Pune"}),
        (2, "customers_20240102.csv", {**common, "customer_id": "CUS1", "city": "Goa"}),
        (1, "customers_20240101.csv", {"customer_id": "CUS2", "age_group": "45+", "city": "Pune",
                                       "occupation": "Farmer", "gender": "Male", "marital_status": "Married",
                                       "avg_income": "unknown"}),
    ]
    return cust_lines(spark, rows)


def write_landing(df, path: str) -> str:
    df.write.mode("append").parquet(path)
    return path
