from builders import TXN_HEADER, cust_lines, txn_lines
from tidewater.plans import finance as fin


def _one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_fields_bind_by_header_name(spark):
    reordered = "transaction_id,customer_id,spend,month,category,payment_type"
    lines = txn_lines(spark, [(1, "a.csv", {"_header": reordered, "customer_id": "CUS1", "month": "May",
                                             "category": "Food", "payment_type": "UPI", "spend": "5",
                                             "transaction_id": "42"})])
    row = _one(fin.bronze_transactions(lines))
    assert (row.customer_id, row.spend, row.transaction_id, row._rescued_data) == ("CUS1", 5, 42, None)


def test_missing_column_is_null_and_extra_column_is_rescued(spark):
    no_payment = "customer_id,month,category,spend,transaction_id"
    with_currency = TXN_HEADER + ",currency"
    lines = txn_lines(spark, [
        (1, "a.csv", {"_header": no_payment, "customer_id": "CUS1", "payment_type": "stale", "spend": "5",
                      "transaction_id": "1"}),
        (1, "b.csv", {"_header": with_currency, "customer_id": "CUS1", "spend": "7", "transaction_id": "2",
                      "currency": "INR"}),
        (1, "c.csv", {"customer_id": "CUS1", "spend": "8", "transaction_id": "3", "currency": "ignored"}),
    ])
    rows = {r.transaction_id: r for r in fin.bronze_transactions(lines).collect()}
    assert rows[1].payment_type is None and rows[1]._rescued_data is None
    assert rows[2]._rescued_data == '{"currency":"INR"}'
    assert rows[3]._rescued_data is None


def test_misfits_rescued_in_schema_order(spark):
    # Made-up dirty values for the test.
    lines = txn_lines(spark, [
        (1, "a.csv", {"customer_id": "CUS1", "spend": "12.5", "transaction_id": "TX-1"}),
        (1, "a.csv", {"customer_id": "CUS1", "spend": "9999999999", "transaction_id": "99999999999999999999"}),
        (1, "a.csv", {"customer_id": "CUS1", "spend": "9,999", "transaction_id": "5"}),
        (1, "a.csv", {"customer_id": "CUS1", "spend": "-15", "transaction_id": "0006"}),
        (1, "a.csv", {"customer_id": None, "spend": None, "transaction_id": None}),
    ])
    rows = [(r.spend, r.transaction_id, r._rescued_data) for r in fin.bronze_transactions(lines).collect()]
    assert rows == [
        (None, None, '{"spend":"12.5","transaction_id":"TX-1"}'),
        (None, None, '{"spend":"9999999999","transaction_id":"99999999999999999999"}'),
        (None, 5, '{"spend":"9,999"}'),
        (-15, 6, None),
        (None, None, None),
    ]


def test_customer_bronze_renames_and_rescues(spark):
    lines = cust_lines(spark, [
        (1, "customers_20240101.csv", {"customer_id": "CUS1", "marital_status": "Single", "avg_income": "45,000"}),
        (1, "customers_20240101.csv", {"_header": "customer_id,age_group,city,occupation,gender,marital status,avg_income,loyalty_tier",
                                       "customer_id": "CUS2", "marital_status": "Married", "avg_income": "51000",
                                       "loyalty_tier": "gold"}),
        (1, "customers_20240101.csv", {"customer_id": "CUS3", "city": "Sūryagaḍh", "avg_income": "unknown"}),
    ])
    rows = {r.customer_id: r for r in fin.bronze_customers(lines).collect()}
    assert rows["CUS1"].marital_status == "Single" and rows["CUS1"].avg_income is None
    assert rows["CUS1"]._rescued_data == '{"avg_income":"45,000"}'
    assert rows["CUS2"].avg_income == 51000 and rows["CUS2"]._rescued_data == '{"loyalty_tier":"gold"}'
    assert rows["CUS3"].city == "Sūryagaḍh" and rows["CUS3"]._rescued_data == '{"avg_income":"unknown"}'


def test_silver_variants(spark):
    lines = txn_lines(spark, [
        (1, "a.csv", {"customer_id": "CUS1", "month": "May", "spend": "oops", "transaction_id": "1"}),
        (1, "a.csv", {"customer_id": None, "month": "May", "spend": "5", "transaction_id": "2"}),
        (1, "a.csv", {"customer_id": " cus1", "month": "may", "spend": "5", "transaction_id": None}),
    ])
    bronze = fin.bronze_transactions(lines)
    strict = fin.silver_transactions(bronze, strict=True).collect()
    lenient = fin.silver_transactions(bronze, strict=False).collect()
    assert [(r.customer_id, r.transaction_month, r.transaction_id) for r in strict] == [(" cus1", "may", None)]
    assert sorted((r.customer_id, r.spend) for r in lenient) == [(" cus1", 5), ("CUS1", None)]
    assert fin.silver_transactions(bronze, True).columns == fin.SILVER_TRANSACTION_COLUMNS


def test_inferred_schema_drives_rescue(spark):
    from tidewater.operators.inference import infer_column_types, inferred_schema, rescue_types
    from tidewater.operators.rescue import rescue

    lines = txn_lines(spark, [
        (1, "a.csv", {"customer_id": "CUS1", "spend": "5", "transaction_id": "9999999999"}),
        (1, "a.csv", {"customer_id": "CUS2", "spend": "n/a", "transaction_id": "1"}),
    ])
    schema = inferred_schema(infer_column_types(lines, "txn_landing"))
    types = rescue_types(schema)
    # One bad spend makes spend text, so nothing in it is rescued; the ids fit bigint.
    assert types == {"transaction_id": "bigint"}
    typed = rescue(lines.select("customer_id", "spend", "transaction_id"), types)
    assert sorted((r.spend, r.transaction_id, r._rescued_data) for r in typed.collect()) == [
        ("5", 9999999999, None), ("n/a", 1, None)]
