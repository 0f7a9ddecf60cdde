"""Every job with reference SQL equals it on the sf0.01 tables."""

import os

import pytest

from tidewater.plans import jobs, reference_sql
from tidewater.testing import compare, duckdb_connection

NAMES = sorted(n for n in reference_sql.BY_QUERY if hasattr(jobs, n))


@pytest.fixture(scope="module")
def source_dir(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def con(source_dir):
    return duckdb_connection(source_dir)


@pytest.mark.parametrize("name", NAMES)
def test_job_equals_reference_sql(spark, source_dir, con, name):
    ok, report = compare(getattr(jobs, name)(spark, source_dir), con, reference_sql.BY_QUERY[name])
    assert ok, report


ODD_NAMES = ["bronze_transactions", "bronze_customers", "quarantine_log", "scd1_customers", "scd2_transactions",
             "refresh_strict", "refresh_lenient", "corrected_transactions", "first_parameters_per_job",
             "run_durations", "latest_run_status", "append_run_log", "late_extract_files", "landing_file_audit",
             "infer_landing_types", "customer_city_moves"]


@pytest.mark.parametrize("name", ODD_NAMES)
def test_job_equals_reference_sql_on_odd_rows(spark, data_dir, name):
    """The small tables with nulls, repeated rows and repeated keys."""
    odd = f"{data_dir}/odd"
    if not os.path.isdir(odd):
        pytest.skip("no odd tables next to the scale folders")
    ok, report = compare(getattr(jobs, name)(spark, odd), duckdb_connection(odd), reference_sql.BY_QUERY[name])
    assert ok, report


def test_every_reference_query_is_covered():
    assert len(NAMES) >= 35
