"""HTML text helpers for rendered messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.functions.numbers import as_column

# Characters replaced when text is placed in HTML, ampersand first so entities are not re-escaped.
HTML_ENTITIES = [("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;")]


def html_escape(value: Column | str) -> Column:
    """Escape text for an HTML body; null renders as empty text."""
    out = as_column(value).cast("string")
    for raw, entity in HTML_ENTITIES:
        out = F.replace(out, F.lit(raw), F.lit(entity))
    return F.coalesce(out, F.lit(""))


def wall_clock(ts: Column | str, zone: str, session_zone: str, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Format an instant as the wall-clock time of ``zone``, whatever the session time zone."""
    ts = as_column(ts)
    utc_wall = F.to_utc_timestamp(ts, session_zone)
    return F.date_format(F.from_utc_timestamp(utc_wall, zone), pattern)
