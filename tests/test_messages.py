import json

from pyspark.sql import functions as F

from tidewater.operators.generate import CATEGORIES, MONTHS, PAYMENT_TYPES, generate_transactions

# Made-up topic values for the test: clean, dirty and broken JSON.
VALUES = [
    b'{"customer_id": "CUS1", "month": "May", "category": "Food", "payment_type": "UPI", "spend": 2673, "transaction_id": 1000000001}',
    b'{"customer_id": "CUS\\u00e9 ", "spend": "n/a", "transaction_id": "1000000002", "extra": {"deep": [1, 2]}}',
    b'{"customer_id": null, "month": "May"}',
    b'{"customer_id": "CUS1", "month": "Ma',
    b'[{"customer_id": "CUS1"}]',
    b'12',
    b'\xff\xfe{"customer_id": "CUS1"}',
    None,
    b'{}',
]


def _records(spark):
    rows = [(i, v) for i, v in enumerate(VALUES)]
    return spark.createDataFrame(rows, "msg_offset long, msg_value binary").select(
        F.lit(0).alias("partition_no"), "msg_offset", F.current_timestamp().alias("msg_time"), "msg_value")


def test_generated_rows_are_deterministic_and_uniform(spark):
    n = 40000
    a = generate_transactions(spark, n, seed=3, partitions=3)
    b = generate_transactions(spark, n, seed=3, partitions=7)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    stats = a.agg(F.count("*").alias("n"), F.min("spend").alias("lo"), F.max("spend").alias("hi"),
                  F.avg("spend").alias("mean"), F.avg("transaction_id").alias("tmean"),
                  F.min("transaction_id").alias("tlo"), F.max("transaction_id").alias("thi"),
                  F.count_if(F.col("customer_id").isNull()).alias("nulls")).first()
    assert stats.n == n and stats.nulls == 0
    assert 10 <= stats.lo and stats.hi <= 15000 and 1000000000 <= stats.tlo and stats.thi <= 9999999999
    se = ((15000 - 10 + 1) ** 2 / 12 / n) ** 0.5
    assert abs(stats.mean - (10 + 15000) / 2) < 5 * se
    tse = ((9999999999 - 1000000000 + 1) ** 2 / 12 / n) ** 0.5
    assert abs(stats.tmean - (1000000000 + 9999999999) / 2) < 5 * tse
    for column, domain in (("month", MONTHS), ("category", CATEGORIES), ("payment_type", PAYMENT_TYPES)):
        counts = {r[0]: r[1] for r in a.groupBy(column).count().collect()}
        assert set(counts) == set(domain)
        p = 1 / len(domain)
        for c in counts.values():
            assert abs(c / n - p) < 5 * (p * (1 - p) / n) ** 0.5
    ids = a.select(F.regexp_extract("customer_id", r"^CUS([1-9][0-9]*)$", 1).cast("int").alias("i"))
    bounds = ids.agg(F.min("i"), F.max("i"), F.count_if(F.col("i").isNull())).first()
    assert bounds[0] >= 1 and bounds[1] <= 4000 and bounds[2] == 0


def _is_object(value):
    try:
        return isinstance(json.loads(value.decode("utf-8")), dict)
    except (AttributeError, UnicodeDecodeError, ValueError):
        return False
