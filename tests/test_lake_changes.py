"""Stored tables after a stop, a replay, an erasure and runs from the sources, against a fresh refresh."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from builders import CUST_HEADER, TXN_HEADER, cust_lines, day, txn_lines, write_landing
from tidewater.operators.history import reassigned_spend
from tidewater.operators.scd import scd2
from tidewater.plans import finance as fin
from tidewater.plans import refresh as refresh_module
from tidewater.plans.erasure import erase_customers
from tidewater.plans.jobs import read_source
from tidewater.plans.refresh import refresh
from tidewater.plans.replay import accept_columns
from tidewater.session import new_lake_root

TABLES = (fin.FACT_SILVER_TEMP, fin.DIM_SILVER_TEMP)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _tables(result):
    return {**{n: _rows(result.lake.table(n)) for n in TABLES}, "versions": _rows(result.fact_versions()),
            "customers": _rows(result.customers()), "gold": _rows(result.long_table()),
            "metrics": _rows(result.lake.replaced(refresh_module.EXPECTATIONS).read())}


def _invented(spark, scratch, extra=True, without=None):
    """Invented transactions and customers with corrections, shared ids, ties and, with extra, new columns."""
    rng = random.Random(3)
    customers, transactions = [], []
    for i in range(160):
        values = {"customer_id": rng.choice(["CUS7", "CUS7", "CUS1", "CUS2", "cus7", None]), "month": "May", "category": rng.choice(["Food", "Bills"]),
                  "payment_type": "UPI", "spend": rng.choice(["5", "70", "n/a", None]), "transaction_id": str(rng.randrange(40)),
                  "currency": rng.choice(["EUR", None]), "_header": TXN_HEADER + ",currency"}
        transactions.append((1 + i % 4, f"t{i % 4}.csv", values))
    for i in range(24):
        values = {"customer_id": rng.choice(["CUS7", "CUS1", "CUS2", "cus7"]), "city": rng.choice(["Goa", "Pune", None]), "age_group": "45+",
                  "occupation": rng.choice(["Cook", "Smith"]), "gender": "Other", "marital_status": "Single", "avg_income": rng.choice(["1", "x"]),
                  "loyalty_tier": rng.choice(["gold", None]), "_header": CUST_HEADER + ",loyalty_tier"}
        customers.append((1 + i % 4, f"c{i % 4}.csv", values))
    if not extra:
        for _, _, values in transactions + customers:
            values.pop("currency", None)
            values.pop("loyalty_tier", None)
    kept = F.coalesce(F.col("customer_id") != F.lit(without), F.lit(True))
    return (write_landing(txn_lines(spark, transactions).filter(kept), f"{scratch}/t"),
            write_landing(cust_lines(spark, customers).filter(kept), f"{scratch}/c"))


def test_replayed_rows_take_their_own_place(spark, scratch):
    result = refresh(spark, *_invented(spark, f"{scratch}/a"), f"{scratch}/a/lake")
    known = refresh(spark, *_invented(spark, f"{scratch}/b", extra=False), f"{scratch}/b/lake")
    assert _tables(result) != _tables(known)
    columns = {fin.FACT_BRONZE: ["currency"], fin.DIM_BRONZE: ["loyalty_tier"]}
    accept_columns(result.lake, columns)
    assert _tables(result) == _tables(known)
    versions = result.lake.keyed(fin.FACT_SILVER).latest_version()
    open_issues = result.lake.table(fin.QUARANTINE).filter("issue_status = 'open'")
    assert open_issues.count() == known.lake.table(fin.QUARANTINE).count()
    accept_columns(result.lake, columns)
    assert result.lake.keyed(fin.FACT_SILVER).latest_version() == versions and _tables(result) == _tables(known)
    # A file that lands later is not kept in quarantine for an accepted column.
    values = {"customer_id": "CUS1", "spend": "1", "transaction_id": "99", "currency": "EUR", "_header": TXN_HEADER + ",currency"}
    write_landing(txn_lines(spark, [(9, "t9.csv", values)]), f"{scratch}/a/t")
    later = refresh(spark, f"{scratch}/a/t", f"{scratch}/a/c", f"{scratch}/a/lake")
    assert later.fact_versions().filter("transaction_id = 99").count() == 1


def test_erased_customer_was_never_there(spark, scratch):
    root = new_lake_root(spark)
    txn, cust = _invented(spark, f"{scratch}/a")
    refresh(spark, txn, cust, root)
    result, left = erase_customers(spark, txn, cust, root, ["CUS7"])
    assert _tables(result) == _tables(refresh(spark, *_invented(spark, f"{scratch}/b", without="CUS7"), f"{scratch}/b/lake"))
    assert left == [txn, cust]  # the lake was made here and is gone; the landing folders are the caller's
    assert spark.read.parquet(txn).count() == 160
    base = result.lake.root.removesuffix("/lake")
    again = refresh(spark, f"{base}/transactions", f"{base}/customers", result.lake.root)
    assert not any(again.rows_read.values()) and _tables(again) == _tables(result)


def test_stopped_refresh_is_made_good(spark, scratch, monkeypatch):
    txn, cust = _invented(spark, scratch)
    with monkeypatch.context() as patched:
        patched.setattr(refresh_module, "run_gold", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh(spark, txn, cust, f"{scratch}/lake")
    made_good = refresh(spark, txn, cust, f"{scratch}/lake")
    assert not any(made_good.rows_read.values()) and made_good.long_table().count() > 0
    version = made_good.lake.replaced(fin.TOTAL_SPEND).latest_version()
    refresh(spark, txn, cust, f"{scratch}/lake")
    assert made_good.lake.replaced(fin.TOTAL_SPEND).latest_version() == version


def test_reassigned_spend_equals_interval_lookup(spark):
    """Against every pair of intervals, with one customer in most rows."""
    rng = random.Random(8)
    facts = [("hot" if i % 3 else f"c{i % 7}", rng.choice([None, 5, 9]), i, day(rng.randint(1, 25))) for i in range(300)]
    states = [(c, rng.choice(["a", "A", None]), day(rng.randint(3, 25))) for c in ("hot", "c0", "c1", "c2", None) for _ in range(5)]
    versions = scd2(spark.createDataFrame(facts, "customer_id string, spend int, transaction_id long, load_time timestamp"), ["transaction_id"], "load_time")
    customers = scd2(spark.createDataFrame(states, "customer_id string, city string, load_time timestamp"), ["customer_id"], "load_time")
    intervals = [(r.customer_id, r.city, r.valid_from, r.valid_to) for r in customers.collect()]
    want = {}
    for row in versions.collect():
        for customer, city, since, until in intervals:
            if customer == row.customer_id and since <= row.valid_from and (until is None or until > row.valid_from):
                now = next(x[1] for x in intervals if x[0] == customer and x[3] is None)
                if now != city:
                    n, names, spends = want.setdefault((city, now), (0, set(), []))
                    want[city, now] = n + 1, names | {customer}, spends + ([row.spend] if row.spend is not None else [])
    got = {(r.city_then, r.city_now): (r.transactions, r.customers, r.total_spend) for r in reassigned_spend(versions, customers).collect()}
    assert got == {k: (n, len(names), sum(s) if s else None) for k, (n, names, s) in want.items()} and got
