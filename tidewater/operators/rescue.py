"""Typing with rescued data: values that do not fit their type are set aside as JSON text."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.jsontext import text_object
from tidewater.functions.numbers import typed_or_null

RESCUED = "_rescued_data"


def rescue(df: DataFrame, types: Mapping[str, str], extras: Sequence[str] = (),
           extra_prefix: str = "_extra_", rescued: str = RESCUED, more_extras: str | None = None) -> DataFrame:
    """Type the text columns named in ``types``; misfits become null and go to ``rescued``.

    The rescued object lists the raw text of every misfit in column order, then the non-null
    values of the ``extras`` columns under their names without ``extra_prefix``.  A null field is
    never rescued.  Other columns pass through, and the extras are removed.  ``more_extras`` names a
    column with further extras, as an array of name and value.
    """
    typed = {c: typed_or_null(F.col(c), t) for c, t in types.items()}
    entries = [(c, F.when(F.col(c).isNotNull() & typed[c].isNull(), F.col(c))) for c in types]
    entries += [(e[len(extra_prefix):] if e.startswith(extra_prefix) else e, F.col(e)) for e in extras]
    out = [typed[c].alias(c) if c in typed else F.col(c) for c in df.columns if c not in extras and c != more_extras]
    more = F.col(more_extras) if more_extras else None
    return df.select(*out, text_object(entries, more).alias(rescued))
