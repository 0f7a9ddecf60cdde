"""Plans stay JVM-side, avoid Cartesian products and read only the columns they use."""

import pytest

from tidewater.plans import jobs

PLAN_JOBS = ["enrich_transactions", "total_spend_by_occupation_gender", "current_spend_by_occupation_gender",
             "orphan_transactions", "corrected_transactions", "transaction_id_collisions", "scd2_customers",
             "customer_city_moves", "decode_transaction_messages", "undecodable_messages",
             "encode_transaction_messages", "infer_landing_types", "late_extract_files", "landing_file_audit",
             "run_durations", "latest_run_status", "render_status_messages", "quarantine_summary",
             "approx_customer_distribution", "variant_report_diff"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_no_python_udf_or_cartesian_product(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.01"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} uses {bad}"


def test_current_spend_reads_few_columns(spark, data_dir):
    df = jobs.current_spend_by_occupation_gender(spark, f"{data_dir}/sf0.01")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<customer_id:string,category:string,spend:int,valid_to:timestamp>" in plan or \
        "struct<customer_id:string,category:string,spend:int,valid_to:timestamp>" in plan
