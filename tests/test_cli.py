from tidewater.__main__ import job_names, main


def test_job_list_names_every_job(capsys):
    assert main(["jobs"]) == 0
    printed = capsys.readouterr().out.split()
    assert printed == job_names()
    assert {"refresh_strict", "run_durations", "expectation_history"} <= set(printed)


def test_job_command_stores_its_result(spark, data_dir, scratch):
    out = f"{scratch}/run_durations"
    assert main(["job", "run_durations", "--source-dir", f"{data_dir}/sf0.001", "--output", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{data_dir}/sf0.001/run_events.parquet") \
        .select("load_id").distinct().count()
