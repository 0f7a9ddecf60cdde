"""Streaming tables: append-only Parquet folders fed by ``availableNow`` queries.

Each table has its own checkpoint, so a restart reads only input that arrived since the last
committed batch, and the file sink's commit log makes every row land exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException


def is_missing(error: AnalysisException) -> bool:
    """True when a read failed because nothing is stored at its path yet."""
    return error.getCondition() == "PATH_NOT_FOUND"


def was_written(spark: SparkSession, path: str) -> bool:
    """True when a batch write to ``path`` has finished."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)


def _trigger(writer, interval: str | None):
    """``availableNow`` (process what is there, then stop) or a processing-time interval."""
    return writer.trigger(availableNow=True) if interval is None else writer.trigger(processingTime=interval)


LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _list_in_few_tasks(spark: SparkSession) -> None:
    """Lets a session look up the files of a batch in a few tasks, unless it already has a number of its own.

    By default Spark starts a task for each of up to 10,000 files, which takes longer than reading small ones.
    The setting stays, as a query looks it up whenever it finds new files."""
    if spark.conf.get(LISTING_TASKS, None) is None:
        spark.conf.set(LISTING_TASKS, str(4 * spark.sparkContext.defaultParallelism))


def start_append(df: DataFrame, path: str, checkpoint: str, name: str | None = None,
                 interval: str | None = None) -> StreamingQuery:
    """Start appending a streaming DataFrame to a Parquet table: what is available, or every
    ``interval`` until stopped."""
    writer = _trigger(df.writeStream.format("parquet").outputMode("append")
                      .option("checkpointLocation", checkpoint), interval)
    if name:
        writer = writer.queryName(name)
    _list_in_few_tasks(df.sparkSession)
    return writer.start(path)


def start_batches(df: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                  name: str | None = None, interval: str | None = None) -> StreamingQuery:
    """Start a query that hands every micro-batch to ``handler(batch, batch_id)``."""
    writer = _trigger(df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint), interval)
    if name:
        writer = writer.queryName(name)
    _list_in_few_tasks(df.sparkSession)
    return writer.start()


def await_all(queries: list[StreamingQuery]) -> list[dict]:
    """Wait for queries started together; returns each one's progress reports."""
    progress = []
    for q in queries:
        q.awaitTermination()
        progress.append(list(q.recentProgress))
    return progress


def rows_processed(progress: list[dict]) -> int:
    return sum(int(p.get("numInputRows", 0) or 0) for p in progress)


def stream_table(spark: SparkSession, path: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """New rows of a streaming table; each reader keeps its own progress in its own checkpoint."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The committed rows of a streaming table, or an empty table when it has none yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if is_missing(error):
            return spark.createDataFrame([], schema)
        raise
