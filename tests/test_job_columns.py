"""Every job returns its documented columns, in order (checked on the smallest tables)."""

import pytest

from tidewater.plans import jobs

TXN = ["customer_id", "month", "category", "payment_type", "spend", "transaction_id"]
FACT = ["customer_id", "transaction_month", "category", "payment_type", "spend", "transaction_id", "load_time"]
CUST = ["customer_id", "age_group", "city", "occupation", "gender", "marital_status", "avg_income"]
PARAMS = ["source_name", "host_name", "port", "source_db_name", "source_user_name", "secret_name",
          "adls_storage_account_name", "adls_url", "adls_container_name", "logic_app_url", "email_id", "job_id"]
LONG = ["report", "group_1", "group_2", "value"]
MESSAGE = ["event_id", "to", "subject", "email_body"]

COLUMNS = {
    "bronze_transactions": TXN + ["_rescued_data", "load_time"],
    "bronze_customers": CUST + ["_rescued_data", "load_time"],
    "quarantine_log": ["table_name", "rescued_data", "load_time", "issue_status"],
    "silver_transactions_strict": FACT,
    "silver_transactions_lenient": FACT,
    "silver_customers_strict": CUST + ["load_time"],
    "silver_customers_lenient": CUST + ["load_time"],
    "scd1_customers": CUST + ["load_time"],
    "scd2_transactions": FACT + ["valid_from", "valid_to"],
    "scd2_customers": CUST + ["load_time", "valid_from", "valid_to"],
    "current_transactions": FACT,
    "enrich_transactions": FACT[:-1] + ["valid_from", "valid_to", "age_group", "city", "occupation", "gender",
                                        "marital_status", "avg_income"],
    "orphan_transactions": FACT + ["valid_from", "valid_to"],
    "total_spend_by_occupation_gender": ["occupation", "gender", "total_spend"],
    "current_spend_by_occupation_gender": ["occupation", "gender", "total_spend"],
    "average_spend_by_age_group": ["age_group", "average_spend"],
    "customer_distribution_by_city_category": ["city", "category", "customer_count"],
    "customer_distribution_distinct": ["city", "category", "customer_count"],
    "approx_customer_distribution": ["city", "category", "customer_count"],
    "corrected_transactions": ["transaction_id", "versions", "first_spend", "current_spend", "customers"],
    "transaction_id_collisions": ["transaction_id", "customer_ids", "customer_count", "versions"],
    "customer_city_moves": ["customer_id", "moved_at", "from_city", "to_city"],
    "customer_income_changes": ["customer_id", "changed_at", "from_avg_income", "to_avg_income"],
    "reassigned_city_spend": ["city_then", "city_now", "transactions", "customers", "total_spend"],
    "replay_quarantine": LONG,
    "erase_customer": LONG,
    "spend_by_payment_type": ["payment_type", "category", "transactions", "total_spend", "customers"],
    "refresh_strict": LONG,
    "refresh_lenient": LONG,
    "variant_report_diff": ["report", "group_1", "group_2", "strict_value", "lenient_value", "difference"],
    "constraint_drop_metrics": ["variant", "table_name", "input_rows", "rescued_rows", "dropped_rows", "output_rows"],
    "quarantine_summary": ["table_name", "column_name", "issues", "open_issues", "first_load_time", "last_load_time"],
    "landing_file_audit": ["file_path", "load_time", "header", "lines", "rescued_lines", "null_customer_lines",
                           "distinct_transaction_ids"],
    "late_extract_files": ["file_path", "file_time", "extract_date", "later_extract_date", "customers"],
    "infer_landing_types": ["table_name", "column_name", "data_type"],
    "ingest_landing_files": ["file_path", "line_no"] + TXN,
    "decode_transaction_messages": TXN,
    "undecodable_messages": ["partition_no", "msg_offset", "msg_time", "reason"],
    "encode_transaction_messages": ["key", "value"],
    "publish_transactions": ["topic", "key", "value"],
    "consume_topic_to_landing": TXN,
    "generate_transactions": TXN,
    "setup_control_tables": PARAMS,
    "first_parameters_per_job": PARAMS,
    "append_run_log": ["env", "pipeLineName", "logMessage", "status", "triggerType", "loadId", "logTimeStamp"],
    "render_status_messages": MESSAGE,
    "render_copy_failure_messages": MESSAGE,
    "run_durations": ["load_id", "env", "pipeline_name", "job_id", "start_time", "end_time", "outcome", "failed_files",
                      "duration_seconds"],
    "latest_run_status": ["env", "pipeline_name", "load_id", "start_time", "outcome", "runs", "failed_runs",
                          "running_runs"],
    "copy_source_full": CUST + ["updated_at"],
    "copy_source_incremental": CUST + ["updated_at"],
}


@pytest.mark.parametrize("name", sorted(COLUMNS))
def test_job_columns(spark, data_dir, name):
    assert getattr(jobs, name)(spark, f"{data_dir}/sf0.001").columns == COLUMNS[name]


TYPES = {
    "bronze_transactions": {"spend": "int", "transaction_id": "bigint", "load_time": "timestamp"},
    "bronze_customers": {"avg_income": "int"},
    "total_spend_by_occupation_gender": {"total_spend": "bigint"},
    "average_spend_by_age_group": {"average_spend": "double"},
    "customer_distribution_by_city_category": {"customer_count": "bigint"},
    "customer_distribution_distinct": {"customer_count": "bigint"},
    "approx_customer_distribution": {"customer_count": "double"},
    "refresh_strict": {"value": "double"},
    "transaction_id_collisions": {"customer_ids": "array<string>", "customer_count": "bigint"},
    "encode_transaction_messages": {"key": "binary", "value": "binary"},
    "setup_control_tables": {"port": "int", "job_id": "string"},
    "append_run_log": {"logTimeStamp": "timestamp"},
    "run_durations": {"duration_seconds": "double", "failed_files": "bigint"},
    "late_extract_files": {"extract_date": "date", "customers": "bigint"},
    "copy_source_full": {"avg_income": "int", "updated_at": "timestamp"},
    "generate_transactions": {"spend": "int", "transaction_id": "bigint"},
}


@pytest.mark.parametrize("name", sorted(TYPES))
def test_job_types(spark, data_dir, name):
    types = dict(getattr(jobs, name)(spark, f"{data_dir}/sf0.001").dtypes)
    assert {c: types[c] for c in TYPES[name]} == TYPES[name]
