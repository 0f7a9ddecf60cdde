"""A hot key holding a third of all rows: results stay exact and are reduced before shuffling."""

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import functions as F

from tidewater.operators import reports
from tidewater.operators.scd import scd1, scd2

FACT_SCHEMA = ("customer_id string, transaction_month string, category string, payment_type string, spend int, "
               "transaction_id bigint, load_time timestamp")


def _facts(n=3000, seed=5):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        hot = i % 3 == 0
        customer = "CUS7" if hot else f"CUS{rng.randint(1, 50)}"
        tid = 1 if hot else (None if i % 3 == 1 and i % 2 else 1000 + rng.randint(0, 400))
        day = dt.datetime(2024, 1, 1 + rng.randint(0, 9), tzinfo=dt.timezone.utc)
        spend = None if i % 17 == 0 else rng.randint(10, 15000)
        rows.append((customer, "May", rng.choice(["Food", "Bills"]), "UPI", spend, tid, day))
    return rows


def _executed(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_keys_give_exact_versions(spark):
    rows = _facts()
    df = spark.createDataFrame(rows, FACT_SCHEMA)
    got = sorted(((r.transaction_id, r.load_time.day, r.valid_to.day if r.valid_to else None, r.spend)
                  for r in scd2(df, ["transaction_id"], "load_time").collect() if r.transaction_id in (1, None)),
                 key=repr)
    best = {}
    for r in rows:
        if r[5] not in (1, None):
            continue
        key = (r[5], r[6])
        cand = (r[0], r[1], r[2], r[3], r[4])
        if key not in best or _greater(cand, best[key]):  # the greatest row wins a tie
            best[key] = cand
    by_id = defaultdict(list)
    for (tid, day) in best:
        by_id[tid].append(day)
    want = []
    for tid, days in by_id.items():
        days.sort()
        for i, d in enumerate(days):
            want.append((tid, d.day, days[i + 1].day if i + 1 < len(days) else None, best[(tid, d)][4]))
    assert got == sorted(want, key=repr)


def _greater(a, b):
    """Field by field, descending with nulls last."""
    for x, y in zip(a, b):
        if x == y:
            continue
        if x is None:
            return False
        if y is None:
            return True
        return x > y
    return False


def test_reports_reduce_before_shuffle(spark):
    df = spark.createDataFrame(_facts(), FACT_SCHEMA).withColumn("valid_from", F.col("load_time")).withColumn(
        "valid_to", F.lit(None).cast("timestamp"))
    dim = spark.createDataFrame([(f"CUS{i}", "25-34", f"City{i % 3}", "Teacher", "Female", "Single", 1, None)
                                 for i in range(1, 51)],
                                "customer_id string, age_group string, city string, occupation string, "
                                "gender string, marital_status string, avg_income int, load_time timestamp")
    joined = reports.reduced_join(df, dim)
    lines = _executed(reports.total_spend(joined)).splitlines()
    # The fact is shuffled by customer and category only after a partial sum below that shuffle.
    at = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(customer_id" in line and "category" in line)
    assert "partial_sum(cast(spend" in lines[at + 1]
    exact = sum(r[4] or 0 for r in _facts())
    assert reports.total_spend(joined).agg(F.sum("total_spend")).first()[0] == exact
    hot = [r for r in reports.customer_distribution(joined, distinct=False).collect()]
    assert sum(r.customer_count for r in hot) == len(_facts())


def test_type1_and_type2_aggregate_partially(spark):
    df = spark.createDataFrame(_facts(), FACT_SCHEMA)
    for plan in (_executed(scd1(df, ["customer_id"], "load_time")), _executed(scd2(df, ["transaction_id"], "load_time"))):
        first_exchange = plan.index("Exchange")
        assert "partial_max" in plan[first_exchange:]  # the partial aggregate sits below the first shuffle
