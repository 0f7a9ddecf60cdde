"""Applying change streams to keyed tables (type 1 and type 2) batch by batch.

A keyed table is stored as the changes that each micro-batch made to it: rows that are new, and rows
that it altered.  A batch therefore writes in proportion to its own rows, however large the table is.
The rules are order-independent (the greatest row per key and sequence value stays), so late changes,
replayed batches and any grouping of input files give the same table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructType, TimestampType

from tidewater.operators.marks import MARKED, with_marks
from tidewater.operators.scd import VALID_FROM, VALID_TO, first_versions, frequent_keys, null_safe_match, version_changes, without_repeats
from tidewater.streaming.snapshots import SnapshotTable
from tidewater.streaming.tables import start_batches

# A key with more rows than this, and than a thousandth of a batch, is reduced before it is sent to one task.
FREQUENT = 10_000


def scd_schema(change_schema: StructType, scd_type: int) -> StructType:
    if scd_type == 1:
        return change_schema
    out = StructType(list(change_schema.fields))
    return out.add(VALID_FROM, TimestampType()).add(VALID_TO, TimestampType())


class KeyedTable:
    """A type 1 or type 2 table, stored as a log of its changes."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str], sequence_by: str,
                 scd_type: int):
        if scd_type not in (1, 2):
            raise ValueError("scd_type must be 1 or 2")
        self.schema, self.keys, self.sequence_by, self.scd_type = schema, list(keys), sequence_by, scd_type
        logged = StructType(list(schema.fields)).add("before", StructType(list(schema.fields)))
        self.log = SnapshotTable(spark, path, logged.add("change", StringType()).add("version", LongType()))

    @property
    def change_columns(self) -> list[str]:
        return [f.name for f in self.schema.fields if f.name not in (VALID_FROM, VALID_TO)]

    def latest_version(self) -> int | None:
        return self.log.latest_version()

    def changes(self, after: int | None = None, commits: list[Row] | None = None) -> DataFrame:
        """The changes of the versions behind ``after``, with ``version``, ``change`` and ``before``."""
        commits = self.log.standing() if commits is None else commits
        return self.log.read_commits([c for c in commits if after is None or c.version > after])

    def read(self, touched: DataFrame | None = None) -> DataFrame:
        """The table as it stands: rows that were never altered, and the last form of the others.

        With ``touched``, all rows whose keys are in it, and perhaps a few more.  Most rows stay where they are read:
        only those that were altered, and few others, are shuffled as a whole."""
        commits = self.log.standing()
        rows, names = self.changes(commits=commits), self.schema.fieldNames()
        if touched is not None:
            stored, touched = rows.select(*self.keys), touched.select(*self.keys)
            known = stored.join(touched, null_safe_match(stored, touched, self.keys), "left_semi")
            rows = with_marks(rows, known, self.keys).filter(MARKED)
        if len(commits) < 2:
            return rows.select(*names)
        identity = self.keys + ([self.sequence_by] if self.scd_type == 2 else [])
        last = F.max_by(F.struct(*names), "version").alias("_last")
        if touched is not None:
            return rows.groupBy(*identity).agg(last).select("_last.*")
        rows = with_marks(rows, rows.filter(F.col("change") != "insert"), identity)
        altered = rows.filter(MARKED).groupBy(*identity).agg(last).select("_last.*")
        return rows.filter(~F.col(MARKED)).select(*names).unionByName(altered)

    def apply(self, changes: DataFrame, source: str) -> bool:
        """Commit what ``changes`` do to the table.

        ``source`` names the changes: those that were committed before under the same name are not
        applied again.  False when there was nothing to do."""
        commits = self.log.commits()
        if any(c.source == source for c in commits):
            return False
        changes = changes.select(*self.change_columns)
        rows = changes.agg(F.count(F.lit(1)).alias("all"), F.count_if(F.col(self.sequence_by).isNull()).alias("unsequenced"),
                           frequent_keys(self.keys).alias("frequent")).first()
        if rows["unsequenced"]:
            raise ValueError(f"change rows with a null {self.sequence_by} cannot be sequenced")
        if not rows["all"]:
            return False
        version = commits[-1].version + 1 if commits else 0
        if self.scd_type == 2:
            frequent = [key["item"] for key in rows["frequent"] if key["count"] > max(FREQUENT, rows["all"] // 1000)]
            changes = without_repeats(changes, self.keys, self.sequence_by, frequent)
        if commits:
            altered = version_changes(self.read(changes), changes, self.keys, self.sequence_by, self.scd_type)
        else:
            # Rows that are at their keys need no further shuffle for their versions and intervals.
            placed = changes.repartition(*self.keys) if self.scd_type == 2 else changes
            altered = first_versions(placed, self.keys, self.sequence_by, self.scd_type)
        self.log.commit(altered.withColumn("version", F.lit(version).cast("bigint")), version, adds=True, source=source)
        return True

    def states(self) -> DataFrame:
        """The committed states: version, the row_count of the table then, and whether a newer one is committed.

        Every altered row was inserted before, so the rows of a state are all inserts up to it."""
        commits = self.log.standing()
        spark, newest = self.log.spark, commits[-1].version if commits else -1
        inserted = self.changes(commits=commits).filter(F.col("change") == "insert").groupBy("version").count()
        versions = spark.createDataFrame([(c.version,) for c in commits], "state long")
        return (versions.join(inserted, F.col("version") <= F.col("state"), "left").groupBy("state")
                .agg(F.coalesce(F.sum("count"), F.lit(0)).alias("row_count"))
                .select(F.col("state").alias("version"), "row_count", (F.col("state") < newest).alias("removable")))

    def keep_newest_state(self) -> list[str]:
        """Write the newest state as a whole, then remove what only older states needed.

        The table reads the same before and after.  An interrupted removal is taken up by the next call.
        Returns the removed folders."""
        commits = self.log.standing()
        if len(commits) > 1:
            last = commits[-1]
            whole = self.read().select("*", F.lit(None).cast(self.log.schema["before"].dataType).alias("before"),
                                       F.lit("insert").alias("change"), F.lit(last.version).cast("bigint").alias("version"))
            self.log.commit(whole, last.version, source=last.source)
        return self.log.remove_superseded()


def follow(table: KeyedTable, totals: SnapshotTable, summarise: Callable[[DataFrame], DataFrame]) -> SnapshotTable:
    """Bring stored totals up to date with a keyed table; returns them.

    ``summarise`` turns changes of the table into rows that are added to the totals.  Only changes since the
    totals' own version are read, unless these are no longer stored apart."""
    commits, done = table.log.standing(), totals.latest_version()
    if not commits or done == commits[-1].version:
        return totals
    anew = not commits[0].adds and (done is None or done < commits[0].version)
    changes = table.changes(after=None if anew else done, commits=commits)
    totals.commit(summarise(changes), commits[-1].version, adds=not anew)
    return totals


def apply_changes(stream: DataFrame, target: KeyedTable, checkpoint: str, name: str | None = None,
                  interval: str | None = None, after_commit: Callable[[int], None] | None = None) -> StreamingQuery:
    """Apply a stream of change rows to ``target`` after every micro-batch; ``after_commit`` runs
    with the batch id once a non-empty batch is committed."""
    source = checkpoint.rstrip("/").rsplit("/", 1)[-1]

    def fold(batch: DataFrame, batch_id: int) -> None:
        if target.apply(batch, f"{source}/{batch_id}") and after_commit is not None:
            after_commit(batch_id)

    return start_batches(stream, fold, checkpoint, name, interval)
