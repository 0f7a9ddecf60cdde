"""Telling most rows without a match apart before a join, so that they need not be shuffled.

The keys of the smaller side are marked in a bit table of bounded size, which is broadcast.  A row whose bit
is not set has no match for sure; one whose bit is set has a match, or shares its bit with another key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKED = "_marked"

# Words of 64 bits.  About 40 MB at most; five million keys set 7% of the bits.
WORDS = 1 << 20


def with_marks(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``rows`` with ``_marked``: true for all whose keys are in ``others``, nulls matching nulls, and for few more."""
    place = f"pmod(xxhash64({', '.join(f'`{k}`' for k in keys)}), {64 * WORDS}L)"
    word, bit = F.expr(f"{place} div 64").alias("_word"), F.expr(f"shiftleft(1L, cast({place} % 64 as int))")
    marks = others.select(word, bit.alias("_bit")).groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    found = rows.select("*", word, bit.alias("_bit")).join(F.broadcast(marks), "_word", "left")
    marked = F.coalesce(F.col("_bits").bitwiseAND(F.col("_bit")) != 0, F.lit(False))
    return found.select(*[F.col(f"`{c}`") for c in rows.columns], marked.alias(MARKED))
