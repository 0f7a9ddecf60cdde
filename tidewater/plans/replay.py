"""Accepting columns that new landing files brought, and replaying the rows they kept in quarantine."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import functions as F

from tidewater.operators.quality import only_names
from tidewater.operators.rescue import RESCUED
from tidewater.plans import finance as fin
from tidewater.plans.refresh import VALIDATED, Lake, constraint_totals, run_gold

_TARGETS = {fin.FACT_BRONZE: (fin.silver_transactions, fin.FACT_SILVER), fin.DIM_BRONZE: (fin.silver_customers, fin.DIM_SILVER)}


def accept_columns(lake: Lake, columns: Mapping[str, Sequence[str]]) -> None:
    """Take columns outside the bronze tables as known, by table, and bring the strict flow in line.

    Quarantined rows whose rescued data names nothing else pass on to the validated tables with their own
    load time and take their place among the stored versions.  Their issues read as ``accepted`` from then on,
    and later refreshes rescue none of these columns.  Accepting them again changes nothing.  After a stop,
    the same call goes on where it was: every table knows which acceptance it has taken up.
    """
    before = lake.accepted()
    for bronze, names in columns.items():
        known = sorted({*before[bronze], *names})
        if known == before[bronze]:
            continue
        make, keyed = _TARGETS[bronze]
        validated, source = VALIDATED[bronze], f"accepted {known}"
        released = lake.table(bronze).filter(F.col(RESCUED).isNotNull() & only_names(F.col(RESCUED), known)
                                             & ~only_names(F.col(RESCUED), before[bronze]))
        rows = lake.replayed(validated)
        if source not in {c.source for c in rows.commits()}:
            rows.commit(make(released.withColumn(RESCUED, F.lit(None).cast("string")), strict=True), rows.next_version(), True, source)
        lake.keyed(keyed).apply(rows.read_commits([c for c in rows.commits() if c.source == source]), source)
        _count_released(lake, released, validated, source)
        accepted = lake.accepted_columns()
        new = lake.spark.createDataFrame([(bronze, name) for name in names], accepted.schema)
        accepted.commit(new.coalesce(1), accepted.next_version(), True, source)
    run_gold(lake, strict=True)


def _count_released(lake: Lake, released, validated: str, source: str) -> None:
    """Released rows no longer count as rescued; those without a customer now count as dropped."""
    counts = lake.released_counts()
    if source not in {c.source for c in counts.commits()}:
        totals = constraint_totals(released.select(F.lit(validated).alias("table_name"), "customer_id",
                                                   F.lit(None).cast("string").alias(RESCUED)), strict=True)
        change = totals.select("table_name", F.lit(0).cast("bigint").alias("input_rows"), (-F.col("input_rows")).alias("rescued_rows"), "dropped_rows")
        counts.commit(change.coalesce(1), counts.next_version(), True, source)
