"""Landing folders: CSV files described line by line, bound to columns by header name.

A landing table holds one row per data line of a landing CSV file: ``file_path``, ``file_time``
(arrival), ``header`` (the file's header line), ``line_no`` and the line's fields under their column
names.  Files may order their columns differently, lack some or carry extra ones, so every field is
bound through the file's own header: a column the header does not name is null, and columns outside
the expected set are kept aside so the rescue step can record them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

LINE_COLUMNS = ("file_path", "file_time", "header", "line_no")


def landing_column(header_name: str) -> str:
    """The table column holding a header's field: blanks in the name become underscores."""
    return header_name.replace(" ", "_")


def header_names(header: Column | str = "header") -> Column:
    header = F.col(header) if isinstance(header, str) else header
    return F.split(header, ",")


def named_in_header(header_name: str, names: Column) -> Column:
    return F.coalesce(F.array_contains(names, F.lit(header_name)), F.lit(False))


def bind_by_header(lines: DataFrame, columns: Mapping[str, str], extra_prefix: str = "_extra_",
                   known: Sequence[str] = ()) -> tuple[DataFrame, list[str]]:
    """Bind the fields of each line to ``columns`` (output name to header name) through its header.

    Returns the bound lines, keeping the line columns, and the names of the extra columns found in
    the table (renamed with ``extra_prefix``), each null unless the line's header names it.  Extra
    columns that are ``known`` are left out.
    """
    names = F.col("_header_names")
    bound_sources = {landing_column(h) for h in columns.values()}
    present = set(lines.columns)
    select: list[Column] = [F.col(c) for c in LINE_COLUMNS if c in present]
    for out_name, header_name in columns.items():
        source = landing_column(header_name)
        value = F.col(source) if source in present else F.lit(None).cast("string")
        select.append(F.when(named_in_header(header_name, names), value).alias(out_name))
    extras = sorted(c for c in lines.columns if c not in LINE_COLUMNS and c not in bound_sources
                    and c not in known)
    for extra in extras:
        in_header = named_in_header(extra, names) | named_in_header(extra.replace("_", " "), names)
        select.append(F.when(in_header, F.col(extra)).alias(extra_prefix + extra))
    # The header is split once per line; the split is kept in its own projection so it is not
    # repeated for every bound column.
    with_names = lines.select("*", header_names().alias("_header_names"))
    return with_names.select(*select), [extra_prefix + e for e in extras]


def stream_path(path: str) -> str:
    """A path a file stream source accepts: folders as they are, a single file as a one-name glob."""
    path = path.rstrip("/")
    tail = path.rsplit("/", 1)[-1]
    if tail.endswith(".parquet") and "{" not in tail and "*" not in tail:
        head = path[: len(path) - len(tail)]
        return f"{head}{{{tail}}}"
    return path


def landing_schema(spark: SparkSession, path: str) -> StructType:
    """The columns of all landing files together, read from the Parquet footers only."""
    return spark.read.option("mergeSchema", "true").parquet(path).schema


def stream_landing(spark: SparkSession, path: str, schema: StructType | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """New landing files as a stream; each file is read once across restarts of one checkpoint."""
    schema = schema or landing_schema(spark, path)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(path))


# CSV options that keep text exactly as written: no trimming, RFC 4180 quoting, microsecond times.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
}


# Readers only: no field holds this, so quoted empty text stays apart from a missing value.
NEVER_WRITTEN = {"nullValue": "\u0001"}


def csv_writer_options() -> dict[str, str]:
    return {k: v for k, v in CSV_OPTIONS.items() if k != "multiLine"}


def read_csv_files(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files with a header written by this library, every value as written, below ``path``."""
    return spark.read.options(**CSV_OPTIONS, **NEVER_WRITTEN, recursiveFileLookup="true").schema(schema).csv(path)


def write_csv_files(df: DataFrame, path: str, mode: str = "append",
                    header_names_by_column: Mapping[str, str] | None = None) -> None:
    """Write CSV files with a header; ``header_names_by_column`` renames header fields."""
    renames = header_names_by_column or {}
    out = df.select(*[F.col(c).alias(renames.get(c, c)) for c in df.columns])
    out.write.mode(mode).options(**csv_writer_options()).csv(path)


# Landing lines of CSV files: the names in the file's header and the line's cells, in one order.  Either may be longer.
CSV_LINE_SCHEMA = "file_path string, file_time timestamp, line_no int, names array<string>, cells array<string>"


def _with_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gives every line the header of its file.

    Takes file_path, file_time and cells of whole files in order, each with its header as first line.
    A cell without a name is called by its place, as ``_8``."""
    path, header, line = None, [], 0
    for batch in batches:
        paths = batch.column(0)
        changed = pc.not_equal(paths[1:], paths[:-1]).to_numpy(zero_copy_only=False) if len(paths) > 1 else np.zeros(0, bool)
        edges = [0, *(np.flatnonzero(changed) + 1).tolist(), len(paths)]
        for start, stop in zip(edges[:-1], edges[1:]):
            if start == stop:
                continue
            if paths[start].as_py() != path:
                path, line = paths[start].as_py(), 0
                header = [n if n is not None else f"_{i + 1}" for i, n in enumerate(batch.column(2)[start].as_py())]
                start += 1
            lines = batch.slice(start, stop - start)
            longest = pc.max(pc.list_value_length(lines.column(2))).as_py() or 0
            names = pa.array([header + [f"_{i + 1}" for i in range(len(header), longest)]], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays(
                [lines.column(0), lines.column(1), pa.array(np.arange(line + 1, line + 1 + len(lines), dtype=np.int32)),
                 names.take(pa.array(np.zeros(len(lines), np.int64))), lines.column(2)],
                names=["file_path", "file_time", "line_no", "names", "cells"])
            line += len(lines)


def stream_csv_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                     load_time: dt.datetime | None = None, most_columns: int = 32) -> DataFrame:
    """New CSV files of a landing folder as landing lines; each file is read once per checkpoint.

    Files may differ in their headers.  Spark reads a file from its start in one task, so the header,
    which is the first line, is carried along to the lines behind it.  ``file_time`` is the file's
    modification time, or ``load_time``.  A file with more than ``most_columns`` columns is an error.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _csv_lines(reader, path, load_time, most_columns)


def read_csv_lines(spark: SparkSession, path: str, load_time: dt.datetime | None = None, most_columns: int = 32) -> DataFrame:
    """The CSV files now in a landing folder as landing lines, as ``stream_csv_lines`` gives them."""
    return _csv_lines(spark.read, path, load_time, most_columns)


def _csv_lines(reader: DataFrameReader | DataStreamReader, path: str, load_time: dt.datetime | None, most_columns: int) -> DataFrame:
    columns = [f"_c{i}" for i in range(most_columns)]
    options = {**CSV_OPTIONS, **NEVER_WRITTEN, "header": "false", "maxColumns": str(most_columns), "recursiveFileLookup": "true",
               "columnPruning": "true"}
    # One column more than is read: when Spark picks columns, it fills up short lines, but when it reads all,
    # each cell that a line lacks costs it an exception.
    reader = reader.options(**options).schema(", ".join(f"{c} string" for c in [*columns, "_unread"]))
    file_time = F.col("_metadata.file_modification_time") if load_time is None else F.lit(load_time)
    # Lines go to Python and back without the cells behind their last one, which are most of the columns.
    filled = F.coalesce(*[F.when(F.col(c).isNotNull(), i + 1) for i, c in reversed([*enumerate(columns)])], F.lit(0))
    rows = reader.csv(path).select(F.col("_metadata.file_path").alias("file_path"), file_time.cast("timestamp").alias("file_time"),
                                   F.slice(F.array(*columns), F.lit(1), filled).alias("cells"))
    return rows.mapInArrow(_with_headers, CSV_LINE_SCHEMA)


def cell(header_name: str) -> Column:
    """The text of a CSV landing line under a name of its header."""
    return F.get("cells", (F.array_position("names", F.lit(header_name)) - 1).cast("int"))


def bind_cells(lines: DataFrame, columns: Mapping[str, str], known: Sequence[str] = ()) -> DataFrame:
    """Bind the cells of CSV landing lines to ``columns`` (output name to header name).

    ``extras`` gets the non-null cells of all other columns but the ``known`` ones, by name.
    """
    bound = [cell(h).alias(c) for c, h in columns.items()]
    expected = [*columns.values(), *known]
    others = F.filter(F.arrays_zip(F.col("names").alias("name"), F.col("cells").alias("value")),
                      lambda x: x["value"].isNotNull() & ~x["name"].isin(expected))
    # Most files have no other columns, which is cheaper to see from the names alone.
    has_others = F.size(F.array_except("names", F.array(*map(F.lit, expected)))) > 0
    extras = F.when(has_others, F.array_sort(others)).otherwise(F.array().cast("array<struct<name:string,value:string>>"))
    return lines.select("file_path", "file_time", "line_no", *bound, extras.alias("extras"))
