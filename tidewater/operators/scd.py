"""Slowly changing dimensions from append-only change rows.

Type 1 keeps the newest row per key; type 2 keeps one row per key and sequence value with a
half-open validity interval ``[valid_from, valid_to)``.  Ties on the sequence are broken by the
remaining columns in schema order, each descending with nulls last; strings compare by code point.
Both are aggregations with map-side partial results (``max`` of a struct), so a hot key is reduced
before it is shuffled.  Null keys form one group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VALID_FROM = "valid_from"
VALID_TO = "valid_to"


def _value_columns(df: DataFrame, keys: Sequence[str], sequence_by: str) -> list[str]:
    return [c for c in df.columns if c not in keys and c != sequence_by]


def scd1(changes: DataFrame, keys: Sequence[str], sequence_by: str) -> DataFrame:
    """One row per key: the greatest sequence value, ties to the greatest remaining columns."""
    values = _value_columns(changes, keys, sequence_by)
    newest = F.max(F.struct(sequence_by, *values)).alias("_newest")
    out = changes.groupBy(*keys).agg(newest)
    return out.select(*[F.col(k) for k in keys], "_newest.*").select(*changes.columns)


def latest_per_sequence(changes: DataFrame, keys: Sequence[str], sequence_by: str) -> DataFrame:
    """One row per key and sequence value, the greatest by the remaining columns."""
    values = _value_columns(changes, keys, sequence_by)
    best = F.max(F.struct(*values)).alias("_best")
    out = changes.groupBy(*keys, sequence_by).agg(best)
    return out.select(*keys, sequence_by, "_best.*").select(*changes.columns)


def scd2(changes: DataFrame, keys: Sequence[str], sequence_by: str,
         valid_from: str = VALID_FROM, valid_to: str = VALID_TO) -> DataFrame:
    """Every version per key; ``valid_to`` is the key's next sequence value, null for the latest."""
    versions = latest_per_sequence(changes, keys, sequence_by)
    following = Window.partitionBy(*keys).orderBy(sequence_by)
    return versions.select(
        *changes.columns,
        F.col(sequence_by).alias(valid_from),
        F.lead(sequence_by).over(following).alias(valid_to),
    )


def null_safe_match(left: DataFrame, right: DataFrame, keys: Sequence[str]):
    conds = [left[k].eqNullSafe(right[k]) for k in keys]
    cond = conds[0]
    for c in conds[1:]:
        cond = cond & c
    return cond


def frequent_keys(keys: Sequence[str]) -> Column:
    """An aggregate for the hashes of the keys with the most rows, each with about how many rows it has."""
    return F.expr(f"approx_top_k(xxhash64({', '.join(f'`{k}`' for k in keys)}), 100, 10000)")


def without_repeats(changes: DataFrame, keys: Sequence[str], sequence_by: str, frequent: Sequence[int]) -> DataFrame:
    """The changes, with one row per sequence value for ``frequent`` keys, which are given by their hashes.

    They can then be sent to their keys without one key filling a task.  Reducing all keys would sort every
    row before it is sent, and hardly make them fewer."""
    if not frequent:
        return changes
    often = F.xxhash64(*keys).isin(*frequent)
    return changes.filter(~often).unionByName(latest_per_sequence(changes.filter(often), keys, sequence_by))


def first_versions(changes: DataFrame, keys: Sequence[str], sequence_by: str, scd_type: int) -> DataFrame:
    """What ``changes`` do to an empty type 1 or 2 table, as ``version_changes`` gives it: every row is an insert."""
    rows = scd1(changes, keys, sequence_by) if scd_type == 1 else scd2(changes, keys, sequence_by)
    return rows.select("*", F.lit(None).cast(rows.schema).alias("before"), F.lit("insert").alias("change"))


def version_changes(stored: DataFrame, changes: DataFrame, keys: Sequence[str], sequence_by: str,
                    scd_type: int) -> DataFrame:
    """What ``changes`` do to the stored type 1 or 2 table: its new and altered rows.

    Each row has the columns of the table as they are afterwards, ``change`` and ``before``.  The
    change is ``insert`` for a new row, ``close`` for a version whose interval alone is different
    (``before`` then holds its earlier values too) and ``replace`` for one with other values.  Of
    ``stored`` only the rows of touched keys matter; others may be left out.
    """
    columns = changes.columns
    values = _value_columns(changes, keys, sequence_by)
    before = F.struct(*stored.columns)
    new = scd1(changes, keys, sequence_by) if scd_type == 1 else changes
    rows = stored.select(*columns, before.alias("before")).unionByName(new.withColumn("before", F.lit(None)))
    if scd_type == 1:
        merged = rows.groupBy(*keys).agg(F.max(F.struct(sequence_by, *values)).alias("_best"), F.max("before").alias("before"))
        after = merged.select(*keys, "_best.*", "before").select(*columns, "before")
    else:
        # Sent to their keys once, rows are in place for their versions and for the intervals.
        merged = rows.repartition(*keys).groupBy(*keys, sequence_by).agg(F.max(F.struct(*values)).alias("_best"), F.max("before").alias("before"))
        following = Window.partitionBy(*keys).orderBy(sequence_by)
        after = merged.select(*keys, sequence_by, "_best.*", "before").select(
            *columns, F.col(sequence_by).alias(VALID_FROM), F.lead(sequence_by).over(following).alias(VALID_TO), "before")
    old = F.col("before")
    same_values = F.struct(*[old[c] for c in columns]).eqNullSafe(F.struct(*columns))
    change = F.when(old.isNull(), "insert").when(same_values, "close").otherwise("replace")
    return after.filter(~old.eqNullSafe(F.struct(*stored.columns))).withColumn("change", change)
