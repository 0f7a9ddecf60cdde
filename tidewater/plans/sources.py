"""One run of the whole flow from its sources: database copy, topic, all layers, run log and messages."""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators.alerts import status_messages
from tidewater.operators.control import append_run_log, parameters, put_parameters, create_control_tables, table_exists, PARAMETER_TABLE
from tidewater.plans.refresh import CsvLanding, RefreshResult, refresh
from tidewater.sources import database
from tidewater.streaming.consumer import start_consumer

PIPELINE = "sources_to_gold"
CUSTOMER_HEADERS = {"marital_status": "marital status"}
EVENT_SCHEMA = ("event_id long, env string, pipeline_name string, job_id string, event_kind string, status string, log_message string, "
                "trigger_type string, load_id string, log_time string, start_time timestamp, end_time timestamp")


@dataclass(frozen=True)
class SourceRun:
    """The folders and names that all runs of one flow share."""

    spark: SparkSession
    root: str
    env: str = "prod"
    trigger_type: str = "ScheduleTrigger"

    @property
    def messages(self) -> str:
        return f"{self.root}/status_messages"

    def set_up(self, params: DataFrame) -> None:
        """Create the control tables and store the connection parameters, unless they are there."""
        if not table_exists(self.spark, PARAMETER_TABLE):
            create_control_tables(self.spark, self.env, self.root)
        put_parameters(self.spark, params)

    def _announce(self, kind: str, status: str, message: str, load_id: str, job_id: str, start: dt.datetime,
                  end: dt.datetime | None) -> None:
        """Log an event of a run and store its status message."""
        number = uuid.uuid5(uuid.NAMESPACE_OID, f"{load_id} {kind}").int >> 65
        logged = (end or start).astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
        event = self.spark.createDataFrame([(number, self.env, PIPELINE, job_id, kind, status, message, self.trigger_type, load_id,
                                             logged, start, end)], EVENT_SCHEMA)
        append_run_log(self.spark, event, self.root, env=self.env)
        zone = self.spark.conf.get("spark.sql.session.timeZone")
        status_messages(event, parameters(self.spark), zone).coalesce(1).write.mode("append").parquet(self.messages)

    def run(self, customers: DataFrame, records: DataFrame, at: dt.datetime) -> RefreshResult:
        """Land what is new in the customer table and the topic, and refresh the strict flow.

        ``customers`` stands for the source table and ``records`` is a stream of topic records.  ``at`` is the
        time of the run and the load time of all that it lands.  Copy, topic and tables each go on from
        their stored progress, so a run after a failed one takes up its rest.
        """
        row = database.connection_row(parameters(self.spark), "mysql", "finance")
        landing = database.landing_folder(self.root, row)
        topic = f"{self.root}/{row['adls_container_name']}/kafka_consumer_sink"
        load_id = str(uuid.uuid5(uuid.NAMESPACE_OID, f"{self.root} {at.isoformat()}"))
        about = load_id, row["job_id"], at
        self._announce("started", "In Progress", "Pipeline run started", *about, None)
        try:
            database.incremental_copy(self.spark, customers, landing, f"{self.root}/{database.MARKS}", row, "customers",
                                      header_names=CUSTOMER_HEADERS)
            start_consumer(records, topic, f"{self.root}/_checkpoints/kafka_consumer_sink").awaitTermination()
            result = refresh(self.spark, topic, landing, f"{self.root}/lake", strict=True, csv=CsvLanding(load_time=at))
        except Exception as error:
            self._announce("failed", "Failed", str(error)[:1000], *about, at)
            raise
        self._announce("completed", "Succeeded", "Pipeline run finished", *about, at)
        return result
