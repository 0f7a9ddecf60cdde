"""Bounded training samples of labelled rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PARTS = 1 << 30


def rows_per_label(rows: DataFrame, label: str, key: str, target: int) -> DataFrame:
    """About target rows of each label, or all where there are fewer; the same ones on every run.

    Rows are taken by a hash of their key, in proportion to their label's count.  Rows without a
    label are left out.
    """
    counts = {r[0]: r[1] for r in rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    part = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(_PARTS))
    taken = F.lit(False)
    for value, count in sorted(counts.items()):
        taken = taken | ((F.col(label) == F.lit(value)) & (part < min(_PARTS, _PARTS * target // count)))
    return rows.where(taken)
