import datetime as dt

from pyspark.sql import functions as F

from tidewater.operators.alerts import copy_failure_messages, status_messages
from tidewater.operators.control import (PARAMETER_SCHEMA, append_run_log, create_control_tables,
                                         first_parameters_per_job, log_table, parameters, put_parameters)
from tidewater.operators.runs import latest_run_status, run_durations

# Made-up connection rows for the test (invented hosts, secret names rather than secrets).
PARAMS = [
    ("mysql", "db-b.example.invalid", 3306, "finance", "etl", "kv-fin", "acct", "https://acct.example.invalid/",
     "landing", "https://hooks.example.invalid/1", "fin@example.invalid", "222"),
    ("mysql", "db-a.example.invalid", 3306, "finance", "etl", "kv-fin", "acct", "https://acct.example.invalid/",
     "landing", "https://hooks.example.invalid/1", "NA", "222"),
    ("mysql", "db-a.example.invalid", 3306, "fmcg", "etl", "kv-fmcg", "acct", "https://acct.example.invalid/",
     "landing", None, "NA", "111"),
    ("mysql", "db-a.example.invalid", 3306, "fmcg", "etl", "kv-fmcg", "acct", "https://acct.example.invalid/",
     "landing", None, "NA", "111"),
    ("mysql", "db-c.example.invalid", None, "fmcg ", "etl", "kv-fmcg", "acct", None, "landing", None,
     "ops@example.invalid", " 111"),
    ("sftp", "drop.example.invalid", None, "inbound", "bot", "kv-sftp", "acct", None, "landing", None, None, None),
]
EVENT_SCHEMA = ("event_id bigint, env string, pipeline_name string, job_id string, event_kind string, status string, "
                "log_message string, trigger_type string, load_id string, log_time string, start_time timestamp, "
                "end_time timestamp, source_file_name string, error_text string")


def ts(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def _events(spark):
    # Made-up orchestrator events for the test.
    start = ts("2024-01-01 19:00:00")
    rows = [
        (1, "prod", "pl_a", "222", "started", "In Progress", "run's start", "Manual", "r1", "2024-01-01 19:00:00", start, None, None, None),
        (2, "prod", "pl_a", "222", "copy_failed", "Failed", "copy", "Manual", "r1", "", start, ts("2024-01-01 19:10:00"), "a.csv", "<timeout> & 'x'"),
        (3, "prod", "pl_a", "222", "copy_failed", "Failed", "copy", "Manual", "r1", "n/a", start, ts("2024-01-01 19:11:00"), "a.csv", "again"),
        (4, "prod", "pl_a", "222", "completed", "it's done", "finished 'ok'", "Manual", "r1", "2024-01-01T20:00:00.000000Z", start, ts("2024-01-01 20:00:00"), None, None),
        (5, "prod", "pl_a", "222", "completed", "it's done", "finished 'ok'", "Manual", "r1", "2024-01-01T20:00:00.000000Z", start, ts("2024-01-01 20:00:00"), None, None),
        (6, "qa", "pl_b", None, "started", "In Progress", "start", "ScheduleTrigger", "r2", None, ts("2024-01-02 00:00:00"), None, None, None),
        (7, "qa", "pl_b", "999", "started", "In Progress", "start", "ScheduleTrigger", "r3", "2024-01-03 00:00:00", ts("2024-01-03 00:00:00"), None, None, None),
        (8, "qa", "pl_b", "999", "failed", "Failed", "boom", "ScheduleTrigger", "r3", "2024-01-03 00:05:00", ts("2024-01-03 00:00:00"), ts("2024-01-03 00:05:00"), None, None),
    ]
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def test_control_tables_replace_rows(spark, scratch):
    create_control_tables(spark, "prod", scratch)
    params = spark.createDataFrame(PARAMS, PARAMETER_SCHEMA)
    put_parameters(spark, params)
    put_parameters(spark, params)
    assert sorted(map(tuple, parameters(spark).collect()), key=repr) == sorted(PARAMS, key=repr)
    create_control_tables(spark, "prod", scratch)
    assert parameters(spark).count() == 0
    assert spark.table(log_table("prod")).count() == 0


def test_first_parameters_per_job(spark):
    firsts = {r.job_id: r for r in first_parameters_per_job(spark.createDataFrame(PARAMS, PARAMETER_SCHEMA)).collect()}
    assert set(firsts) == {"222", "111", " 111"}
    assert firsts["222"].host_name == "db-a.example.invalid" and firsts["222"].email_id == "NA"
    assert firsts[" 111"].email_id == "ops@example.invalid"


def test_run_log_escapes_status_and_reads_times(spark, scratch):
    written = append_run_log(spark, _events(spark), scratch)
    assert sorted(written) == [log_table("prod"), log_table("qa")]
    prod = {r.loadId: r for r in spark.table(log_table("prod")).filter(F.col("status") == 'it"s done').collect()}
    row = prod["r1"]
    assert row.logMessage == "finished 'ok'" and row.logTimeStamp == dt.datetime(2024, 1, 1, 20, 0)
    times = [r.logTimeStamp for r in spark.table(log_table("prod")).filter(F.col("logMessage") == "copy").collect()]
    assert times == [None, None]
    assert spark.table(log_table("qa")).count() == 3


def test_status_messages(spark):
    params = spark.createDataFrame(PARAMS, PARAMETER_SCHEMA)
    msgs = {r.event_id: r for r in status_messages(_events(spark), params).collect()}
    assert set(msgs) == {1, 4, 5, 6, 7, 8}
    assert msgs[4].to == "NA" and msgs[6].to is None and msgs[7].to is None
    assert msgs[1].subject == " [prod]pl_a:[InProgress]" and msgs[8].subject == " [qa]pl_b:[Failed]"
    assert "<td>JobEnd</td><td>2024-01-02 01:30:00</td>" in msgs[4].email_body
    assert "JobEnd" not in msgs[1].email_body
    assert "color:Green" in msgs[4].email_body and "color:Red" in msgs[1].email_body
    assert "<td>JobID</td><td></td>" in msgs[6].email_body


def test_copy_failure_messages_escape(spark):
    params = spark.createDataFrame(PARAMS, PARAMETER_SCHEMA)
    msgs = {r.event_id: r for r in copy_failure_messages(_events(spark), params).collect()}
    assert set(msgs) == {2, 3}
    assert msgs[2].subject == " [prod]pl_a:[Source File Copy Failed]"
    assert "&lt;timeout&gt; &amp; &#39;x&#39;" in msgs[2].email_body
    assert "<td>FileName</td><td>a.csv</td>" in msgs[2].email_body


def test_run_durations_and_latest_status(spark):
    runs = {r.load_id: r for r in run_durations(_events(spark)).collect()}
    assert runs["r1"].outcome == "completed" and runs["r1"].failed_files == 1
    assert runs["r1"].duration_seconds == 3600.0 and runs["r1"].job_id == "222"
    assert runs["r2"].outcome == "running" and runs["r2"].end_time is None and runs["r2"].duration_seconds is None
    assert runs["r3"].outcome == "failed" and runs["r3"].duration_seconds == 300.0
    latest = {(r.env, r.pipeline_name): r for r in latest_run_status(run_durations(_events(spark))).collect()}
    qa = latest[("qa", "pl_b")]
    assert (qa.load_id, qa.outcome, qa.runs, qa.failed_runs, qa.running_runs) == ("r3", "failed", 2, 1, 1)


def test_log_times_are_utc_in_any_session_zone(spark):
    from tidewater.operators.control import parse_log_time

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        df = spark.createDataFrame([("2024-01-01 20:00:00",), ("2024-01-01T20:00:00.000000Z",), ("2024-01-01 20:00",)],
                                   "t string")
        micros = [r[0] for r in df.select(F.unix_micros(parse_log_time(F.col("t")))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    expected = int(dt.datetime(2024, 1, 1, 20, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    assert micros == [expected, expected, None]
