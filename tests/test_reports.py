from pyspark.sql import functions as F

from tidewater.plans import jobs


def test_approximate_distribution_is_close(spark, data_dir):
    sf = f"{data_dir}/sf0.01"
    exact = {(r.city, r.category): r.customer_count for r in jobs.customer_distribution_distinct(spark, sf).collect()}
    approx = {(r.city, r.category): r.customer_count for r in jobs.approx_customer_distribution(spark, sf).collect()}
    assert set(exact) == set(approx)
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.05 * n
        if n == 1:
            assert approx[key] == 1


def test_orphans_and_enriched_account_for_every_version(spark, data_dir):
    sf = f"{data_dir}/sf0.01"
    versions = jobs.scd2_transactions(spark, sf).count()
    assert jobs.orphan_transactions(spark, sf).count() + jobs.enrich_transactions(spark, sf).count() == versions


def test_current_versions_one_per_key(spark, data_dir):
    sf = f"{data_dir}/sf0.01"
    current = jobs.current_transactions(spark, sf)
    keys = current.groupBy("transaction_id").count()
    assert keys.filter(F.col("count") > 1).count() == 0
    assert current.count() == jobs.scd2_transactions(spark, sf).select("transaction_id").distinct().count()


def test_landing_audit_laws(spark, data_dir):
    sf = f"{data_dir}/sf0.01"
    audit = jobs.landing_file_audit(spark, sf).agg(F.sum("lines"), F.sum("rescued_lines")).first()
    assert audit[0] == jobs.bronze_transactions(spark, sf).count()
    fact_log = jobs.quarantine_log(spark, sf).filter(F.col("table_name") == "fact_transactions_bronze").count()
    assert audit[1] == fact_log
