"""Session construction and the shared work folder used for stored tables and checkpoints."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "tidewater", master: str | None = None,
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """A session with the settings the flow relies on: UTC times, AQE with skew-join handling."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # Shuffle partitions of about this size; set spark.sql.shuffle.partitions high on a large
        # cluster and let adaptive execution coalesce small ones.
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The folder the cluster shares for checkpoints (``spark.checkpoint.dir``).

    Stored tables and streaming checkpoints live below it, so they survive the loss of any
    executor.  When the setting is missing the session must be local; a local temporary folder
    is then set as the checkpoint folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        folder = tempfile.mkdtemp(prefix="tidewater-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


# Folders that this process made for its own runs.
_own_folders: set[str] = set()


def new_lake_root(spark: SparkSession, label: str = "lake") -> str:
    """A fresh, uniquely named folder below the shared folder for one run's tables."""
    folder = f"{shared_folder(spark)}/tidewater/{label}-{uuid.uuid4().hex[:12]}"
    _own_folders.add(folder)
    return folder


def remove_own_folder(spark: SparkSession, folder: str) -> bool:
    """Remove a folder that ``new_lake_root`` named in this process; any other stays, with False."""
    own = next((x for x in _own_folders if x == folder.rstrip("/")), None)
    if own is None:
        return False
    path = spark._jvm.org.apache.hadoop.fs.Path(own)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    _own_folders.discard(own)
    return True
