from pyspark.sql import functions as F

from builders import golden_customers, golden_transactions, write_landing
from tidewater.plans import finance as fin
from tidewater.plans.refresh import refresh


def _landing(spark, scratch, txn=None, cust=None):
    txn_dir, cust_dir = f"{scratch}/landing/txn", f"{scratch}/landing/cust"
    write_landing(txn if txn is not None else golden_transactions(spark), txn_dir)
    write_landing(cust if cust is not None else golden_customers(spark), cust_dir)
    return txn_dir, cust_dir


def _rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_strict_golden_case(spark, scratch):
    txn_dir, cust_dir = _landing(spark, scratch)
    r = refresh(spark, txn_dir, cust_dir, f"{scratch}/lake", strict=True)
    log = r.lake.table(fin.QUARANTINE)
    assert sorted(x.rescued_data for x in log.collect()) == ['{"avg_income":"unknown"}', '{"spend":"oops"}']
    assert {x.issue_status for x in log.collect()} == {"open"}
    assert r.fact_versions().count() == 4
    assert r.customers().count() == 1
    assert _rows(r.report(fin.TOTAL_SPEND), "occupation", "gender", "total_spend") == [("Teacher", "Female", 250)]
    assert _rows(r.report(fin.AVERAGE_SPEND), "age_group", "average_spend") == [("25-34", 125.0)]
    assert _rows(r.report(fin.DISTRIBUTION), "city", "category", "customer_count") == [("Goa", "Food", 2)]
    tie = r.fact_versions().filter(F.col("transaction_id") == 9000000005).collect()
    assert [x.spend for x in tie] == [30]


def test_lenient_golden_case(spark, scratch):
    txn_dir, cust_dir = _landing(spark, scratch)
    r = refresh(spark, txn_dir, cust_dir, f"{scratch}/lake", strict=False)
    assert r.fact_versions().count() == 5
    assert r.customers().count() == 2
    assert _rows(r.report(fin.TOTAL_SPEND), "occupation", "gender", "total_spend") == [
        ("Farmer", "Male", 30), ("Teacher", "Female", 250)]
    assert _rows(r.report(fin.AVERAGE_SPEND), "age_group", "average_spend") == [("25-34", 125.0), ("45+", 30.0)]
    assert _rows(r.report(fin.DISTRIBUTION), "city", "category", "customer_count") == [
        ("Goa", "Food", 1), ("Pune", "Food", 1)]
    rescued = r.lake.table(fin.FACT_SILVER_TEMP).filter(F.col("transaction_id") == 9000000002).collect()
    assert [x.spend for x in rescued] == [None]


def test_rerun_without_new_files_changes_nothing(spark, scratch):
    txn_dir, cust_dir = _landing(spark, scratch)
    first = refresh(spark, txn_dir, cust_dir, f"{scratch}/lake", strict=True)
    before = {n: _rows(first.lake.table(n), "*") for n in (fin.FACT_BRONZE, fin.QUARANTINE, fin.FACT_SILVER_TEMP)}
    versions = _rows(first.fact_versions(), "*")
    second = refresh(spark, txn_dir, cust_dir, f"{scratch}/lake", strict=True)
    assert not any(second.rows_read.values())
    assert {n: _rows(second.lake.table(n), "*") for n in before} == before
    assert _rows(second.fact_versions(), "*") == versions


def test_two_refreshes_equal_one(spark, scratch):
    txn, cust = golden_transactions(spark), golden_customers(spark)
    early_t, late_t = txn.filter(F.col("file_time") < F.lit("2024-01-02")), txn.filter(F.col("file_time") >= F.lit("2024-01-02"))
    early_c, late_c = cust.filter(F.col("file_time") < F.lit("2024-01-02")), cust.filter(F.col("file_time") >= F.lit("2024-01-02"))
    txn_dir, cust_dir = _landing(spark, f"{scratch}/split", early_t, early_c)
    refresh(spark, txn_dir, cust_dir, f"{scratch}/split/lake", strict=True)
    write_landing(late_t, txn_dir)
    write_landing(late_c, cust_dir)
    split = refresh(spark, txn_dir, cust_dir, f"{scratch}/split/lake", strict=True)
    t2, c2 = _landing(spark, f"{scratch}/whole")
    whole = refresh(spark, t2, c2, f"{scratch}/whole/lake", strict=True)
    for name in (fin.FACT_BRONZE, fin.DIM_BRONZE, fin.QUARANTINE, fin.FACT_SILVER_TEMP):
        assert _rows(split.lake.table(name).drop("_source_file"), "*") == _rows(whole.lake.table(name).drop("_source_file"), "*")
    assert _rows(split.fact_versions(), "*") == _rows(whole.fact_versions(), "*")
    assert _rows(split.customers(), "*") == _rows(whole.customers(), "*")
    assert _rows(split.long_table(), "*") == _rows(whole.long_table(), "*")


def test_strict_bronze_splits_into_rescued_dropped_and_kept(spark, scratch):
    txn_dir, cust_dir = _landing(spark, scratch)
    r = refresh(spark, txn_dir, cust_dir, f"{scratch}/lake", strict=True)
    m = {x.table_name: x for x in r.lake.replaced("_expectations").read().collect()}
    fact = m[fin.FACT_SILVER_TEMP]
    assert (fact.input_rows, fact.rescued_rows, fact.dropped_rows, fact.output_rows) == (7, 1, 1, 5)
    assert fact.input_rows == fact.rescued_rows + fact.dropped_rows + fact.output_rows
    observed = r.constraint_counts[fin.FACT_SILVER_TEMP]
    assert (observed["input_rows"], observed["rescued_rows"], observed["dropped_rows"]) == (7, 1, 1)


def test_continuous_flow_matches_refresh(spark, scratch):
    from tidewater.plans.refresh import start_flow

    txn, cust = golden_transactions(spark), golden_customers(spark)
    early = F.col("file_time") < F.lit("2024-01-02")
    txn_dir, cust_dir = _landing(spark, f"{scratch}/run", txn.filter(early), cust.filter(early))
    running = start_flow(spark, txn_dir, cust_dir, f"{scratch}/run/lake", strict=True, interval="1 second")
    try:
        running.process_available()
        write_landing(txn.filter(~early), txn_dir)
        write_landing(cust.filter(~early), cust_dir)
        running.process_available()
    finally:
        running.stop()
    t2, c2 = _landing(spark, f"{scratch}/whole")
    whole = refresh(spark, t2, c2, f"{scratch}/whole/lake", strict=True)
    lake = running.lake
    assert _rows(lake.keyed(fin.FACT_SILVER).read(), "*") == _rows(whole.fact_versions(), "*")
    assert _rows(lake.replaced(fin.TOTAL_SPEND).read(), "*") == _rows(whole.report(fin.TOTAL_SPEND), "*")


def test_expectation_history_keeps_every_refresh(spark, scratch):
    txn, cust = golden_transactions(spark), golden_customers(spark)
    early = F.col("file_time") < F.lit("2024-01-02")
    txn_dir, cust_dir = _landing(spark, scratch, txn.filter(early), cust.filter(early))
    refresh(spark, txn_dir, cust_dir, f"{scratch}/lake", strict=True)
    write_landing(txn.filter(~early), txn_dir)
    write_landing(cust.filter(~early), cust_dir)
    second = refresh(spark, txn_dir, cust_dir, f"{scratch}/lake", strict=True)
    history = second.lake.replaced("_expectations").history().filter(F.col("table_name") == fin.FACT_SILVER_TEMP)
    assert _rows(history, "version", "input_rows", "output_rows") == [(0, 6, 4), (1, 7, 5)]
