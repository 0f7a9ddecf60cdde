"""Reference SQL (DuckDB dialect) stating what the flow's queries return.

Each constant is one query over the source tables registered as views under their names
(``txn_landing``, ``cust_landing``, ``txn_messages``, ``cust_source``, ``source_params``,
``run_events``).  The tests run them in DuckDB and compare with the Spark jobs.  They restate the
semantics independently: header binding, exact integer text, rescued JSON, tie-breaking, intervals.
"""

from __future__ import annotations


def _bind(column: str, header_name: str | None = None) -> str:
    name = header_name or column
    return f"CASE WHEN list_contains(string_split(header, ','), '{name}') THEN {column} END"


def _int(text: str, sql_type: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '-?[0-9]+') THEN TRY_CAST({text} AS {sql_type}) END"


def _entry(name: str, condition: str, text: str) -> str:
    return f"""CASE WHEN {condition} THEN '"{name}":' || to_json({text}) END"""


BRONZE_TRANSACTIONS_CTE = f"""
bronze_txn AS (
  SELECT customer_id, month, category, payment_type, spend, transaction_id,
         NULLIF('{{' || concat_ws(',',
           {_entry('spend', 'spend_text IS NOT NULL AND spend IS NULL', 'spend_text')},
           {_entry('transaction_id', 'transaction_id_text IS NOT NULL AND transaction_id IS NULL', 'transaction_id_text')},
           {_entry('currency', 'currency IS NOT NULL', 'currency')}) || '}}', '{{}}') AS _rescued_data,
         load_time, file_path
  FROM (
    SELECT *, {_int('spend_text', 'INTEGER')} AS spend, {_int('transaction_id_text', 'BIGINT')} AS transaction_id
    FROM (
      SELECT file_path, file_time AS load_time,
             {_bind('customer_id')} AS customer_id, {_bind('month')} AS month,
             {_bind('category')} AS category, {_bind('payment_type')} AS payment_type,
             {_bind('spend')} AS spend_text, {_bind('transaction_id')} AS transaction_id_text,
             {_bind('currency')} AS currency
      FROM txn_landing)))"""

BRONZE_CUSTOMERS_CTE = f"""
bronze_cust AS (
  SELECT customer_id, age_group, city, occupation, gender, marital_status, avg_income,
         NULLIF('{{' || concat_ws(',',
           {_entry('avg_income', 'avg_income_text IS NOT NULL AND avg_income IS NULL', 'avg_income_text')},
           {_entry('loyalty_tier', 'loyalty_tier IS NOT NULL', 'loyalty_tier')}) || '}}', '{{}}') AS _rescued_data,
         load_time
  FROM (
    SELECT *, {_int('avg_income_text', 'INTEGER')} AS avg_income
    FROM (
      SELECT file_time AS load_time,
             {_bind('customer_id')} AS customer_id, {_bind('age_group')} AS age_group,
             {_bind('city')} AS city, {_bind('occupation')} AS occupation, {_bind('gender')} AS gender,
             {_bind('marital_status', 'marital status')} AS marital_status,
             {_bind('avg_income')} AS avg_income_text, {_bind('loyalty_tier')} AS loyalty_tier
      FROM cust_landing)))"""


def _silver_ctes(strict: bool) -> str:
    rescued = "_rescued_data IS NULL AND " if strict else ""
    return f"""
silver_txn AS (
  SELECT customer_id, month AS transaction_month, category, payment_type, spend, transaction_id, load_time
  FROM bronze_txn WHERE {rescued}customer_id IS NOT NULL),
silver_cust AS (
  SELECT customer_id, age_group, city, occupation, gender, marital_status, avg_income, load_time
  FROM bronze_cust WHERE {rescued}customer_id IS NOT NULL)"""


SCD_CTES = """
scd2_txn AS (
  SELECT customer_id, transaction_month, category, payment_type, spend, transaction_id, load_time,
         load_time AS valid_from,
         lead(load_time) OVER (PARTITION BY transaction_id ORDER BY load_time) AS valid_to
  FROM (SELECT * FROM silver_txn
        QUALIFY row_number() OVER (PARTITION BY transaction_id, load_time
          ORDER BY customer_id DESC NULLS LAST, transaction_month DESC NULLS LAST, category DESC NULLS LAST,
                   payment_type DESC NULLS LAST, spend DESC NULLS LAST) = 1)),
scd1_cust AS (
  SELECT * FROM silver_cust
  QUALIFY row_number() OVER (PARTITION BY customer_id
    ORDER BY load_time DESC, age_group DESC NULLS LAST, city DESC NULLS LAST, occupation DESC NULLS LAST,
             gender DESC NULLS LAST, marital_status DESC NULLS LAST, avg_income DESC NULLS LAST) = 1),
enriched AS (
  SELECT f.customer_id, f.transaction_month, f.category, f.payment_type, f.spend, f.transaction_id,
         f.valid_from, f.valid_to, d.age_group, d.city, d.occupation, d.gender, d.marital_status, d.avg_income
  FROM scd2_txn f JOIN scd1_cust d ON f.customer_id = d.customer_id)"""


def _flow(strict: bool) -> str:
    return "WITH" + BRONZE_TRANSACTIONS_CTE + "," + BRONZE_CUSTOMERS_CTE + "," + _silver_ctes(strict) + "," + SCD_CTES


STRICT_FLOW = _flow(True)
LENIENT_FLOW = _flow(False)

TOTAL_SPEND_SELECT = """
SELECT occupation, gender, CAST(SUM(spend) AS BIGINT) AS total_spend FROM enriched
GROUP BY occupation, gender ORDER BY occupation NULLS FIRST, gender NULLS FIRST"""
AVERAGE_SPEND_SELECT = """
SELECT age_group, AVG(spend)::DOUBLE AS average_spend FROM enriched GROUP BY age_group ORDER BY age_group NULLS FIRST"""
COUNT_DISTRIBUTION_SELECT = """
SELECT city, category, CAST(COUNT(customer_id) AS BIGINT) AS customer_count FROM enriched
GROUP BY city, category ORDER BY city NULLS FIRST, category NULLS FIRST"""
DISTINCT_DISTRIBUTION_SELECT = """
SELECT city, category, CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS customer_count FROM enriched
GROUP BY city, category ORDER BY city NULLS FIRST, category NULLS FIRST"""


def _long(distribution_select: str) -> str:
    return f"""
SELECT 'total_spend_by_occupation_gender' AS report, occupation AS group_1, gender AS group_2,
       CAST(total_spend AS DOUBLE) AS value FROM ({TOTAL_SPEND_SELECT})
UNION ALL
SELECT 'average_spend_by_age_group', age_group, NULL, average_spend FROM ({AVERAGE_SPEND_SELECT})
UNION ALL
SELECT 'customer_distribution_by_city_category', city, category, CAST(customer_count AS DOUBLE)
FROM ({distribution_select})"""


BRONZE_TRANSACTIONS_SQL = STRICT_FLOW + """
SELECT customer_id, month, category, payment_type, spend, transaction_id, _rescued_data, load_time FROM bronze_txn"""
BRONZE_CUSTOMERS_SQL = STRICT_FLOW + "\nSELECT * FROM bronze_cust"
QUARANTINE_LOG_SQL = STRICT_FLOW + """
SELECT 'fact_transactions_bronze' AS table_name, _rescued_data AS rescued_data, load_time, 'open' AS issue_status
FROM bronze_txn WHERE _rescued_data IS NOT NULL
UNION ALL
SELECT 'dim_transactions_bronze', _rescued_data, load_time, 'open' FROM bronze_cust WHERE _rescued_data IS NOT NULL"""
SILVER_TRANSACTIONS_STRICT_SQL = STRICT_FLOW + "\nSELECT * FROM silver_txn"
SILVER_TRANSACTIONS_LENIENT_SQL = LENIENT_FLOW + "\nSELECT * FROM silver_txn"
SILVER_CUSTOMERS_STRICT_SQL = STRICT_FLOW + "\nSELECT * FROM silver_cust"
SILVER_CUSTOMERS_LENIENT_SQL = LENIENT_FLOW + "\nSELECT * FROM silver_cust"
SCD1_CUSTOMERS_SQL = STRICT_FLOW + "\nSELECT * FROM scd1_cust"
SCD2_TRANSACTIONS_SQL = STRICT_FLOW + "\nSELECT * FROM scd2_txn"
CURRENT_TRANSACTIONS_SQL = STRICT_FLOW + """
SELECT customer_id, transaction_month, category, payment_type, spend, transaction_id, load_time
FROM scd2_txn WHERE valid_to IS NULL"""
SCD2_CUSTOMERS_SQL = STRICT_FLOW + """,
scd2_cust AS (
  SELECT *, load_time AS valid_from, lead(load_time) OVER (PARTITION BY customer_id ORDER BY load_time) AS valid_to
  FROM (SELECT * FROM silver_cust
        QUALIFY row_number() OVER (PARTITION BY customer_id, load_time
          ORDER BY age_group DESC NULLS LAST, city DESC NULLS LAST, occupation DESC NULLS LAST,
                   gender DESC NULLS LAST, marital_status DESC NULLS LAST, avg_income DESC NULLS LAST) = 1))
SELECT * FROM scd2_cust"""
CUSTOMER_CITY_MOVES_SQL = SCD2_CUSTOMERS_SQL.replace("\nSELECT * FROM scd2_cust", """,
ordered AS (
  SELECT customer_id, valid_from, city,
         lag(city) OVER (PARTITION BY customer_id ORDER BY valid_from) AS prev_city,
         lag(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS prev_from
  FROM scd2_cust)
SELECT customer_id, valid_from AS moved_at, prev_city AS from_city, city AS to_city
FROM ordered WHERE prev_from IS NOT NULL AND city IS DISTINCT FROM prev_city""")
CUSTOMER_INCOME_CHANGES_SQL = SCD2_CUSTOMERS_SQL.replace("\nSELECT * FROM scd2_cust", """,
ordered AS (
  SELECT customer_id, valid_from, avg_income,
         lag(avg_income) OVER (PARTITION BY customer_id ORDER BY valid_from) AS prev_income,
         lag(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS prev_from
  FROM scd2_cust)
SELECT customer_id, valid_from AS changed_at, prev_income AS from_avg_income, avg_income AS to_avg_income
FROM ordered WHERE prev_from IS NOT NULL AND avg_income IS DISTINCT FROM prev_income""")
SPEND_BY_PAYMENT_TYPE_SQL = STRICT_FLOW + """
SELECT payment_type, category, CAST(COUNT(*) AS BIGINT) AS transactions, CAST(SUM(spend) AS BIGINT) AS total_spend,
       CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS customers
FROM scd2_txn WHERE valid_to IS NULL GROUP BY payment_type, category
ORDER BY payment_type NULLS FIRST, category NULLS FIRST"""
ENRICH_TRANSACTIONS_SQL = STRICT_FLOW + "\nSELECT * FROM enriched"
ORPHAN_TRANSACTIONS_SQL = STRICT_FLOW + """
SELECT * FROM scd2_txn f WHERE NOT EXISTS (SELECT 1 FROM scd1_cust d WHERE d.customer_id = f.customer_id)"""
TOTAL_SPEND_BY_OCCUPATION_GENDER_SQL = STRICT_FLOW + TOTAL_SPEND_SELECT
AVERAGE_SPEND_BY_AGE_GROUP_SQL = STRICT_FLOW + AVERAGE_SPEND_SELECT
CUSTOMER_DISTRIBUTION_BY_CITY_CATEGORY_SQL = STRICT_FLOW + COUNT_DISTRIBUTION_SELECT
CUSTOMER_DISTRIBUTION_DISTINCT_SQL = LENIENT_FLOW + DISTINCT_DISTRIBUTION_SELECT
CURRENT_SPEND_BY_OCCUPATION_GENDER_SQL = STRICT_FLOW + """
SELECT occupation, gender, CAST(SUM(spend) AS BIGINT) AS total_spend FROM enriched WHERE valid_to IS NULL
GROUP BY occupation, gender"""
CORRECTED_TRANSACTIONS_SQL = STRICT_FLOW + """
SELECT transaction_id, CAST(COUNT(*) AS BIGINT) AS versions, arg_min_null(spend, valid_from) AS first_spend,
       max(spend) FILTER (WHERE valid_to IS NULL) AS current_spend,
       CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS customers
FROM scd2_txn WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING COUNT(*) >= 2"""
TRANSACTION_ID_COLLISIONS_SQL = STRICT_FLOW + """
SELECT transaction_id, list_sort(list_distinct(list(customer_id))) AS customer_ids,
       CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS customer_count, CAST(COUNT(*) AS BIGINT) AS versions
FROM scd2_txn WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING COUNT(DISTINCT customer_id) >= 2"""
REFRESH_STRICT_SQL = STRICT_FLOW + _long(COUNT_DISTRIBUTION_SELECT)
REFRESH_LENIENT_SQL = LENIENT_FLOW + _long(DISTINCT_DISTRIBUTION_SELECT)
VARIANT_REPORT_DIFF_SQL = f"""
WITH s AS ({REFRESH_STRICT_SQL}), l AS ({REFRESH_LENIENT_SQL})
SELECT coalesce(s.report, l.report) AS report, coalesce(s.group_1, l.group_1) AS group_1,
       coalesce(s.group_2, l.group_2) AS group_2, s.value AS strict_value, l.value AS lenient_value,
       l.value - s.value AS difference
FROM s FULL OUTER JOIN l ON s.report = l.report AND s.group_1 IS NOT DISTINCT FROM l.group_1
                        AND s.group_2 IS NOT DISTINCT FROM l.group_2"""


def _spelling(column: str, field: str) -> str:
    return f"coalesce((SELECT any_value(spelling) FROM spellings s WHERE s.field = '{field}' AND s.value = r.{column}), {column}) AS {column}"


def _conformed() -> str:
    """The strict flow with its validated rows conformed before they are versioned."""
    texts = {"txn": ["transaction_month", "category", "payment_type"],
             "cust": ["age_group", "city", "occupation", "gender", "marital_status"]}
    values = " UNION ALL ".join(f"SELECT '{t if c != 'customer_id' else 'id'}.{c}' AS field, {c} AS value FROM raw_{t}"
                                for t, columns in texts.items() for c in ["customer_id", *columns])
    tables = ",".join(f"""
silver_{t} AS (SELECT {_spelling('customer_id', 'id.customer_id')}, {', '.join(_spelling(c, f'{t}.{c}') for c in columns)},
  {'spend, transaction_id' if t == 'txn' else 'avg_income'}, load_time FROM raw_{t} r)""" for t, columns in texts.items())
    raw = _silver_ctes(True).replace("silver_txn AS", "raw_txn AS").replace("silver_cust AS", "raw_cust AS")
    return f"""WITH {BRONZE_TRANSACTIONS_CTE}, {BRONZE_CUSTOMERS_CTE}, {raw},
counted AS (
  SELECT field, value, COUNT(*) AS n, CASE WHEN field = 'id.customer_id'
           THEN regexp_replace(lower(trim(value, ' ')), '^cus0*([0-9])', 'cus\\1') ELSE lower(trim(value, ' ')) END AS same
  FROM ({values}) WHERE value IS NOT NULL GROUP BY field, value),
spellings AS MATERIALIZED (
  SELECT field, value, first_value(value) OVER (PARTITION BY field, same ORDER BY n DESC, value) AS spelling FROM counted),
{tables}, {SCD_CTES}"""


CONFORMED_GOLD_REPORTS_SQL = _conformed() + _long(COUNT_DISTRIBUTION_SELECT)


def _metrics(strict: bool) -> str:
    flow = STRICT_FLOW if strict else LENIENT_FLOW
    variant = "strict" if strict else "lenient"
    dropped = "_rescued_data IS NULL AND customer_id IS NULL" if strict else "customer_id IS NULL"
    parts = []
    for bronze, silver, name in (("bronze_txn", "silver_txn", "fact_transactions_silver_temp"),
                                 ("bronze_cust", "silver_cust", "dim_transactions_silver_temp")):
        parts.append(f"""
SELECT '{variant}' AS variant, '{name}' AS table_name, CAST(COUNT(*) AS BIGINT) AS input_rows,
       CAST(COUNT(*) FILTER (WHERE _rescued_data IS NOT NULL) AS BIGINT) AS rescued_rows,
       CAST(COUNT(*) FILTER (WHERE {dropped}) AS BIGINT) AS dropped_rows,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM {silver}) AS output_rows
FROM {bronze}""")
    return f"SELECT * FROM ({flow} {' UNION ALL '.join(parts)})"


CONSTRAINT_DROP_METRICS_SQL = _metrics(True) + "\nUNION ALL\n" + _metrics(False)
QUARANTINE_SUMMARY_SQL = f"""
WITH q AS ({QUARANTINE_LOG_SQL}),
k AS (SELECT table_name, issue_status, load_time, unnest(json_keys(rescued_data)) AS column_name FROM q)
SELECT table_name, column_name, CAST(COUNT(*) AS BIGINT) AS issues,
       CAST(COUNT(*) FILTER (WHERE issue_status = 'open') AS BIGINT) AS open_issues,
       min(load_time) AS first_load_time, max(load_time) AS last_load_time
FROM k GROUP BY table_name, column_name"""
LANDING_FILE_AUDIT_SQL = STRICT_FLOW + """,
files AS (SELECT file_path, min(file_time) AS load_time, min(header) AS header FROM txn_landing GROUP BY file_path)
SELECT f.file_path, f.load_time, f.header, CAST(COUNT(b.file_path) AS BIGINT) AS lines,
       CAST(COUNT(b._rescued_data) AS BIGINT) AS rescued_lines,
       CAST(COUNT(b.file_path) FILTER (WHERE b.customer_id IS NULL) AS BIGINT) AS null_customer_lines,
       CAST(COUNT(DISTINCT b.transaction_id) AS BIGINT) AS distinct_transaction_ids
FROM files f LEFT JOIN bronze_txn b ON b.file_path = f.file_path
GROUP BY f.file_path, f.load_time, f.header"""
LATE_EXTRACT_FILES_SQL = """
WITH files AS (
  SELECT file_path, file_time, CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS customers,
         CAST(try_strptime(regexp_extract(string_split(file_path, '/')[-1], 'customers_([0-9]{8})', 1), '%Y%m%d')
              AS DATE) AS extract_date
  FROM cust_landing GROUP BY file_path, file_time),
dated AS (SELECT * FROM files WHERE extract_date IS NOT NULL)
SELECT a.file_path, a.file_time, a.extract_date, max(b.extract_date) AS later_extract_date, a.customers
FROM dated a JOIN dated b ON b.file_time < a.file_time
GROUP BY a.file_path, a.file_time, a.extract_date, a.customers
HAVING a.extract_date < max(b.extract_date)"""
INGEST_LANDING_FILES_SQL = f"""
SELECT file_path, line_no, {_bind('customer_id')} AS customer_id, {_bind('month')} AS month,
       {_bind('category')} AS category, {_bind('payment_type')} AS payment_type, {_bind('spend')} AS spend,
       {_bind('transaction_id')} AS transaction_id
FROM txn_landing"""


def _inference(table: str, columns: list[str]) -> str:
    cases = " ".join(f"WHEN '{c.replace('_', ' ') if c == 'marital_status' else c}' THEN {c}" for c in columns)
    int_fit = "(v IS NULL OR {})".format(_int("v", "INTEGER").replace("CASE", "(CASE") + ") IS NOT NULL")
    big_fit = "(v IS NULL OR {})".format(_int("v", "BIGINT").replace("CASE", "(CASE") + ") IS NOT NULL")
    dec_fit = "(v IS NULL OR regexp_full_match(v, '-?([0-9]+([.][0-9]*)?|[.][0-9]+)'))"
    return f"""
SELECT '{table}' AS table_name, column_name,
       CASE WHEN COUNT(v) = 0 THEN 'string' WHEN bool_and({int_fit}) THEN 'int'
            WHEN bool_and({big_fit}) THEN 'bigint' WHEN bool_and({dec_fit}) THEN 'double' ELSE 'string' END AS data_type
FROM (SELECT column_name, CASE column_name {cases} END AS v
      FROM (SELECT *, unnest(list_distinct(string_split(header, ','))) AS column_name FROM {table}))
GROUP BY column_name"""


INFER_LANDING_TYPES_SQL = (
    _inference("txn_landing", ["customer_id", "month", "category", "payment_type", "spend", "transaction_id", "currency"])
    + "\nUNION ALL\n"
    + _inference("cust_landing", ["customer_id", "age_group", "city", "occupation", "gender", "marital_status",
                                  "avg_income", "loyalty_tier"]))

PARAMETER_ORDER = ("source_name, source_db_name, host_name, port, source_user_name, secret_name, "
                   "adls_storage_account_name, adls_url, adls_container_name, logic_app_url, email_id, job_id")
FIRST_PARAMETERS_PER_JOB_SQL = f"""
SELECT source_name, host_name, port, source_db_name, source_user_name, secret_name, adls_storage_account_name,
       adls_url, adls_container_name, logic_app_url, email_id, job_id
FROM source_params WHERE job_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY
  {', '.join(c.strip() + ' ASC NULLS LAST' for c in PARAMETER_ORDER.split(','))}) = 1"""
SETUP_CONTROL_TABLES_SQL = "SELECT * FROM source_params"
APPEND_RUN_LOG_SQL = """
SELECT env, pipeline_name AS pipeLineName, log_message AS logMessage, replace(status, '''', '"') AS status,
       trigger_type AS triggerType, load_id AS loadId,
       timezone('UTC', coalesce(try_strptime(log_time, '%Y-%m-%d %H:%M:%S'),
                                try_strptime(log_time, '%Y-%m-%dT%H:%M:%S.%fZ'))) AS logTimeStamp
FROM run_events"""
RUN_DURATIONS_SQL = """
WITH firsts AS (
  SELECT load_id, env, pipeline_name, job_id FROM run_events
  QUALIFY row_number() OVER (PARTITION BY load_id ORDER BY event_id) = 1),
ends AS (
  SELECT load_id, end_time, event_kind AS outcome FROM run_events WHERE event_kind IN ('completed', 'failed')
  QUALIFY row_number() OVER (PARTITION BY load_id
    ORDER BY end_time DESC NULLS LAST, (event_kind = 'completed') DESC) = 1),
agg AS (
  SELECT load_id, min(start_time) AS start_time,
         CAST(COUNT(DISTINCT source_file_name) FILTER (WHERE event_kind = 'copy_failed') AS BIGINT) AS failed_files
  FROM run_events GROUP BY load_id)
SELECT a.load_id, f.env, f.pipeline_name, f.job_id, a.start_time, e.end_time,
       coalesce(e.outcome, 'running') AS outcome, a.failed_files,
       CASE WHEN e.load_id IS NOT NULL THEN (epoch_us(e.end_time) - epoch_us(a.start_time)) / 1000000.0 END
         ::DOUBLE AS duration_seconds
FROM agg a JOIN firsts f USING (load_id) LEFT JOIN ends e USING (load_id)"""
LATEST_RUN_STATUS_SQL = f"""
WITH runs AS ({RUN_DURATIONS_SQL})
SELECT env, pipeline_name, arg_max(load_id, (start_time, load_id)) AS load_id, max(start_time) AS start_time,
       arg_max(outcome, (start_time, load_id)) AS outcome, CAST(COUNT(*) AS BIGINT) AS runs,
       CAST(COUNT(*) FILTER (WHERE outcome = 'failed') AS BIGINT) AS failed_runs,
       CAST(COUNT(*) FILTER (WHERE outcome = 'running') AS BIGINT) AS running_runs
FROM runs GROUP BY env, pipeline_name"""
COPY_SOURCE_FULL_SQL = "SELECT * FROM cust_source"
COPY_SOURCE_INCREMENTAL_SQL = "SELECT * FROM cust_source WHERE updated_at > TIMESTAMPTZ '2024-10-01 00:00:00+00'"

BY_QUERY = {
    "conformed_gold_reports": CONFORMED_GOLD_REPORTS_SQL,
    "bronze_transactions": BRONZE_TRANSACTIONS_SQL,
    "bronze_customers": BRONZE_CUSTOMERS_SQL,
    "quarantine_log": QUARANTINE_LOG_SQL,
    "silver_transactions_strict": SILVER_TRANSACTIONS_STRICT_SQL,
    "silver_transactions_lenient": SILVER_TRANSACTIONS_LENIENT_SQL,
    "silver_customers_strict": SILVER_CUSTOMERS_STRICT_SQL,
    "silver_customers_lenient": SILVER_CUSTOMERS_LENIENT_SQL,
    "scd1_customers": SCD1_CUSTOMERS_SQL,
    "scd2_transactions": SCD2_TRANSACTIONS_SQL,
    "scd1_customers_stream": SCD1_CUSTOMERS_SQL,
    "scd2_transactions_stream": SCD2_TRANSACTIONS_SQL,
    "scd2_customers": SCD2_CUSTOMERS_SQL,
    "current_transactions": CURRENT_TRANSACTIONS_SQL,
    "customer_city_moves": CUSTOMER_CITY_MOVES_SQL,
    "customer_income_changes": CUSTOMER_INCOME_CHANGES_SQL,
    "spend_by_payment_type": SPEND_BY_PAYMENT_TYPE_SQL,
    "enrich_transactions": ENRICH_TRANSACTIONS_SQL,
    "orphan_transactions": ORPHAN_TRANSACTIONS_SQL,
    "total_spend_by_occupation_gender": TOTAL_SPEND_BY_OCCUPATION_GENDER_SQL,
    "average_spend_by_age_group": AVERAGE_SPEND_BY_AGE_GROUP_SQL,
    "customer_distribution_by_city_category": CUSTOMER_DISTRIBUTION_BY_CITY_CATEGORY_SQL,
    "customer_distribution_distinct": CUSTOMER_DISTRIBUTION_DISTINCT_SQL,
    "current_spend_by_occupation_gender": CURRENT_SPEND_BY_OCCUPATION_GENDER_SQL,
    "corrected_transactions": CORRECTED_TRANSACTIONS_SQL,
    "transaction_id_collisions": TRANSACTION_ID_COLLISIONS_SQL,
    "refresh_strict": REFRESH_STRICT_SQL,
    "refresh_lenient": REFRESH_LENIENT_SQL,
    "refresh_strict_incremental": REFRESH_STRICT_SQL,
    "refresh_lenient_incremental": REFRESH_LENIENT_SQL,
    "variant_report_diff": VARIANT_REPORT_DIFF_SQL,
    "constraint_drop_metrics": CONSTRAINT_DROP_METRICS_SQL,
    "quarantine_summary": QUARANTINE_SUMMARY_SQL,
    "landing_file_audit": LANDING_FILE_AUDIT_SQL,
    "late_extract_files": LATE_EXTRACT_FILES_SQL,
    "ingest_landing_files": INGEST_LANDING_FILES_SQL,
    "infer_landing_types": INFER_LANDING_TYPES_SQL,
    "first_parameters_per_job": FIRST_PARAMETERS_PER_JOB_SQL,
    "setup_control_tables": SETUP_CONTROL_TABLES_SQL,
    "append_run_log": APPEND_RUN_LOG_SQL,
    "run_durations": RUN_DURATIONS_SQL,
    "latest_run_status": LATEST_RUN_STATUS_SQL,
    "copy_source_full": COPY_SOURCE_FULL_SQL,
    "copy_source_incremental": COPY_SOURCE_INCREMENTAL_SQL,
}
