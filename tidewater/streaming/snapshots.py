"""Tables stored as numbered versions in folders of their own, never changed in place.

Parquet has no in-place upsert, and a job must not overwrite the folder it reads.  Each version is
written to a fresh folder ``_v<version>-<attempt>`` and then recorded in a commit log, so a version that
is written again after a failure is harmless.  A version holds the whole table, or only what it adds to
the versions before it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from tidewater.streaming.tables import is_missing

COMMITS = "_commits"
COMMIT_SCHEMA = "version long, location string, committed_at timestamp, adds boolean, source string"

# Folders that this process wrote; only these may be removed again.
_written: set[str] = set()


class SnapshotTable:
    """A table at ``path``.  An object reads the commit log once, and again after commits of its own."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self._log: list[Row] | None = None

    def _entries(self) -> list[Row]:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.path}/{COMMITS}").collect()
        except AnalysisException as error:
            if is_missing(error):
                return []
            raise

    def commits(self, before: int | None = None) -> list[Row]:
        """The last commit of every version before ``before``, oldest version first."""
        if self._log is None:
            last = {r.version: r for r in sorted(self._entries(), key=lambda r: r.committed_at)}
            self._log = [last[v] for v in sorted(last)]
        return [c for c in self._log if before is None or c.version < before]

    def standing(self, before: int | None = None) -> list[Row]:
        """The commits that make up the table: its last whole version and what was added since."""
        commits = self.commits(before)
        whole = [i for i, c in enumerate(commits) if not c.adds]
        return commits[whole[-1]:] if whole else commits

    def latest_version(self, before: int | None = None) -> int | None:
        commits = self.commits(before)
        return commits[-1].version if commits else None

    def next_version(self) -> int:
        latest = self.latest_version()
        return 0 if latest is None else latest + 1

    def source(self) -> str | None:
        """What the newest version was made from, as its writer named it."""
        commits = self.commits()
        return commits[-1].source if commits else None

    def read_commits(self, commits: list[Row]) -> DataFrame:
        if not commits:
            if self.schema is None:
                raise LookupError(f"no committed version of {self.path}")
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read.schema(self.schema) if self.schema is not None else self.spark.read
        return reader.parquet(*[c.location for c in commits])

    def read(self, before: int | None = None) -> DataFrame:
        return self.read_commits(self.standing(before))

    def commit(self, df: DataFrame, version: int, adds: bool = False, source: str | None = None) -> str:
        """Write ``df`` as ``version`` in a fresh folder and record it; returns the folder."""
        location = f"{self.path}/_v{version:012d}-{uuid.uuid4().hex[:8]}"
        out = df.select(*self.schema.fieldNames()) if self.schema is not None else df
        out.write.mode("errorifexists").parquet(location)
        _written.add(location)
        entry = self.spark.range(1).select(
            F.lit(version).cast("bigint").alias("version"), F.lit(location).alias("location"),
            F.current_timestamp().alias("committed_at"), F.lit(adds).alias("adds"),
            F.lit(source).cast("string").alias("source"))
        entry.coalesce(1).write.mode("append").parquet(f"{self.path}/{COMMITS}")
        self._log = None
        return location

    def replace(self, df: DataFrame) -> str:
        """Commit ``df`` as the next version (for tables replaced wholesale)."""
        return self.commit(df, self.next_version())

    def history(self) -> DataFrame:
        """Every version's rows with its ``version`` and ``committed_at`` (for tables replaced wholesale)."""
        parts = [self.read_commits([c]).select("*", F.lit(c.version).cast("bigint").alias("version"),
                                               F.lit(c.committed_at).alias("committed_at")) for c in self.commits()]
        if not parts:
            raise LookupError(f"no committed version of {self.path}")
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    def remove_superseded(self) -> list[str]:
        """Remove the folders that the table no longer needs, as far as this process wrote them.

        Returns the removed folders.  Folders of other runs stay for their owner to remove."""
        prefix = f"{self.path}/_v"
        needed = {c.location for c in self.standing()}
        removed = sorted(x for x in _written if x.startswith(prefix) and x not in needed)
        for location in removed:
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(location)
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
            _written.discard(location)
        return removed
