"""Status messages for pipeline runs, rendered as a table of recipient, subject and HTML body.

Each run event gets the recipient of its job's first parameter row.  Bodies are HTML documents with
a greeting and a parameter table; every value is HTML-escaped and nulls show as empty text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.html import html_escape, wall_clock
from tidewater.operators.control import first_parameters_per_job

# Event kind to subject tag, status text and status colour.
STATUS_STYLES = {
    "started": ("InProgress", "In Progress", "Red"),
    "completed": ("Completed", "Completed", "Green"),
    "failed": ("Failed", "Failed", "Red"),
}
COPY_FAILED = ("Source File Copy Failed", "Failed", "Red")
REPORT_ZONE = "Asia/Kolkata"
TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"


def attach_recipients(events: DataFrame, params: DataFrame) -> DataFrame:
    """Each event with ``to``: the email id of its job's first parameter row, or null."""
    firsts = first_parameters_per_job(params).select(F.col("job_id").alias("_job"),
                                                     F.col("email_id").alias("to"))
    return events.join(firsts, events["job_id"] == firsts["_job"], "left").drop("_job")


def subject(tag: Column) -> Column:
    return F.concat(F.lit(" ["), F.col("env"), F.lit("]"), F.col("pipeline_name"), F.lit(":["), tag, F.lit("]"))


def _row(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"<tr><td>{name}</td><td>"), value, F.lit("</td></tr>\n"))


def _status_cell(text: Column, colour: Column) -> Column:
    return F.concat(F.lit("<span style='color:"), colour, F.lit(";'>"), text, F.lit("</span>"))


def body(rows: list[Column]) -> Column:
    head = F.concat(
        F.lit("<!DOCTYPE html>\n<html>\n<body>\nHello,<br/>\nThe status of pipeline "),
        html_escape(F.col("pipeline_name")),
        F.lit(" is below.<br/><br/>\n<table>\n"
              "<tr><th>Parameter</th><th>Value</th></tr>\n"))
    tail = F.lit("</table><br/>\n<p>This message was sent automatically by the data platform.</p>\n</body>\n</html>\n")
    return F.concat(head, *rows, tail)


def _common_rows(status: Column) -> list[Column]:
    return [
        _row("JobID", html_escape("job_id")),
        _row("Status", status),
        _row("Scheduled", html_escape("trigger_type")),
        _row("LoadID", html_escape("load_id")),
        _row("JobStart", html_escape(F.date_format("_start_utc", TIME_PATTERN))),
    ]


def _with_utc(events: DataFrame, session_zone: str) -> DataFrame:
    return events.withColumn("_start_utc", F.to_utc_timestamp("start_time", session_zone))


def status_messages(events: DataFrame, params: DataFrame, session_zone: str = "UTC") -> DataFrame:
    """One message per started, completed or failed event; completed and failed add JobEnd in
    India time."""
    kinds = list(STATUS_STYLES)
    picked = attach_recipients(events.filter(F.col("event_kind").isin(kinds)), params)
    picked = _with_utc(picked, session_zone)

    def style(i: int) -> Column:
        out = None
        for kind, values in STATUS_STYLES.items():
            cond = F.col("event_kind") == kind
            out = F.when(cond, F.lit(values[i])) if out is None else out.when(cond, F.lit(values[i]))
        return out

    status = _status_cell(style(1), style(2))
    end_row = F.when(F.col("event_kind").isin("completed", "failed"),
                     _row("JobEnd", html_escape(wall_clock("end_time", REPORT_ZONE, session_zone))))
    rows = _common_rows(status) + [F.coalesce(end_row, F.lit(""))]
    return picked.select("event_id", "to", subject(style(0)).alias("subject"), body(rows).alias("email_body"))


def copy_failure_messages(events: DataFrame, params: DataFrame, session_zone: str = "UTC") -> DataFrame:
    """One message per failed source file copy, naming the file and its error."""
    tag, text, colour = COPY_FAILED
    picked = _with_utc(attach_recipients(events.filter(F.col("event_kind") == "copy_failed"), params),
                       session_zone)
    rows = _common_rows(_status_cell(F.lit(text), F.lit(colour))) + [
        _row("FileName", html_escape("source_file_name")),
        _row("Error", html_escape("error_text")),
    ]
    return picked.select("event_id", "to", subject(F.lit(tag)).alias("subject"), body(rows).alias("email_body"))
