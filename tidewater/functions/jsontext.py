"""JSON text helpers: compact objects of raw text, single values and object validity."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.functions.numbers import as_column, integer_or_null


def text_object(entries: Sequence[tuple[str, Column]], more: Column | None = None) -> Column:
    """A compact JSON object of name to text for the non-null entries, in the given order.

    ``more`` is an array of structs of name and non-null value whose entries follow.

    Null when every entry is null, so a clean row gives SQL null rather than ``{}``.
    Non-ASCII characters are written as they are; quotes and control characters are escaped.
    The text is only built for rows with at least one entry, so clean rows cost one null test
    per entry.
    """
    if not entries and more is None:
        return F.lit(None).cast("string")
    fragments = [F.when(value.isNotNull(), F.concat(F.lit(f'"{name}":'), json_string(value)))
                 for name, value in entries]
    present = reduce(lambda a, b: a | b, [value.isNotNull() for _, value in entries], F.lit(False))
    if more is not None:
        found = F.size(more) > 0
        fragments.append(F.when(found, F.array_join(
            F.transform(more, lambda x: F.concat(json_string(x["name"]), F.lit(":"), json_string(x["value"]))), ",")))
        present = present | found
    return F.when(present, F.concat(F.lit("{"), F.concat_ws(",", *fragments), F.lit("}")))


def json_string(value: Column | str) -> Column:
    """The JSON literal of a text value (a quoted, escaped string), or ``null``."""
    value = as_column(value).cast("string")
    wrapped = F.to_json(F.struct(value.alias("v")))  # {"v":"..."}
    # The literal sits between '{"v":' and the closing brace.
    literal = F.substring(wrapped, F.lit(6), F.length(wrapped) - F.lit(6))
    return F.when(value.isNull(), F.lit("null")).otherwise(literal)


def json_integer_or_string(value: Column | str) -> Column:
    """A JSON number when the text is an integer within 64-bit range, else a JSON string."""
    value = as_column(value).cast("string")
    number = integer_or_null(value, "bigint")
    return F.when(number.isNotNull(), number.cast("string")).otherwise(json_string(value))


def is_single_object(text: Column | str) -> Column:
    """True when the text is exactly one complete JSON object (surrounding blanks allowed)."""
    text = as_column(text)
    as_list = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>")
    return (F.coalesce(F.ltrim(text).startswith("{"), F.lit(False))
            & F.coalesce(F.size(as_list) == 1, F.lit(False)))
