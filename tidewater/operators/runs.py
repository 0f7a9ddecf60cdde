"""Run summaries from orchestrator events: one row per run, and the latest run per pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def run_durations(events: DataFrame) -> DataFrame:
    """Per load id: identity from the first event, start, end, outcome, failed files, duration.

    Every measure is insensitive to an event being sent twice (least, greatest and distinct
    counts), so duplicates need no separate pass.
    """
    ev = events
    ending = F.when(F.col("event_kind").isin("completed", "failed"),
                    F.struct(F.col("end_time"), (F.col("event_kind") == "completed").alias("won"),
                             F.col("event_kind").alias("kind")))
    per_run = ev.groupBy("load_id").agg(
        F.min_by(F.struct("env", "pipeline_name", "job_id"), "event_id").alias("_first"),
        F.min("start_time").alias("start_time"),
        F.max(ending).alias("_end"),
        F.count_distinct(F.when(F.col("event_kind") == "copy_failed", F.col("source_file_name"))).alias("failed_files"))
    end_time = F.col("_end.end_time")
    duration = (F.unix_micros(end_time) - F.unix_micros(F.col("start_time"))) / F.lit(1_000_000.0)
    return per_run.select(
        "load_id", "_first.env", "_first.pipeline_name", "_first.job_id", "start_time",
        end_time.alias("end_time"),
        F.coalesce(F.col("_end.kind"), F.lit("running")).alias("outcome"),
        F.col("failed_files").cast("bigint"),
        F.when(F.col("_end").isNotNull(), duration).alias("duration_seconds"))


def latest_run_status(runs: DataFrame) -> DataFrame:
    """Per environment and pipeline: the latest run (greatest start, then load id) and counts."""
    latest = F.max_by(F.struct("load_id", "start_time", "outcome"), F.struct("start_time", "load_id"))
    out = runs.groupBy("env", "pipeline_name").agg(
        latest.alias("_latest"),
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("outcome") == "failed").alias("failed_runs"),
        F.count_if(F.col("outcome") == "running").alias("running_runs"))
    return out.select("env", "pipeline_name", "_latest.load_id", "_latest.start_time", "_latest.outcome",
                      F.col("runs").cast("bigint"), F.col("failed_runs").cast("bigint"),
                      F.col("running_runs").cast("bigint"))
