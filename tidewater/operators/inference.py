"""Column type inference over landing CSV files: the narrowest type that fits every value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from tidewater.functions.numbers import typed_or_null
from tidewater.sources.landing import LINE_COLUMNS, header_names, landing_column, named_in_header

TYPE_ORDER = ["int", "bigint", "double"]
_SPARK_TYPES = {"int": IntegerType(), "bigint": LongType(), "double": DoubleType(), "string": StringType()}


def _header_name(column: str, names: list[str]) -> str:
    spaced = column.replace("_", " ")
    return spaced if spaced in names and column not in names else column


def infer_column_types(lines: DataFrame, table_name: str, headers: DataFrame | None = None) -> DataFrame:
    """One row per column named in any header: 'int', 'bigint', 'double' or 'string'.

    Two passes: the distinct header names (``headers`` may be a cheaper read of the same lines;
    only its header column is used, so the scan is pruned to it), then one aggregation over the
    lines with, per table column, the widest type rank of its values.  Columns named in headers but
    absent from the table have no values.
    """
    header_rows = (headers if headers is not None else lines).select("header").distinct()
    names = [r[0] for r in header_rows.select(F.explode(F.array_distinct(header_names())).alias("n"))
             .distinct().collect()]
    value_columns = [c for c in lines.columns if c not in LINE_COLUMNS]
    split = lines.select("*", header_names().alias("_names"))
    aggs = []
    for c in value_columns:
        value = F.when(named_in_header(_header_name(c, names), F.col("_names")), F.col(c))
        # Rank of the narrowest type each value fits; a column's type is its widest value's.
        rank = F.when(value.isNull(), F.lit(None))
        for i, t in enumerate(TYPE_ORDER):
            rank = rank.when(typed_or_null(value, t).isNotNull(), F.lit(i))
        aggs.append(F.max(rank.otherwise(F.lit(len(TYPE_ORDER)))).alias(c))
    stats = split.agg(*aggs).first() if aggs else None
    rows = []
    for name in sorted(names):
        column = landing_column(name)
        rank = stats[column] if stats is not None and column in value_columns else None
        data_type = TYPE_ORDER[rank] if rank is not None and rank < len(TYPE_ORDER) else "string"
        rows.append((table_name, name, data_type))
    return lines.sparkSession.createDataFrame(rows, "table_name string, column_name string, data_type string")


def inferred_schema(types: DataFrame) -> StructType:
    """The inferred types of one table as a schema (one field per header column, in name order),
    to save once and pass to typing with rescue instead of inferring on every batch."""
    rows = types.select("column_name", "data_type").orderBy("column_name").collect()
    return StructType([StructField(landing_column(r.column_name), _SPARK_TYPES[r.data_type], True) for r in rows])


def rescue_types(schema: StructType) -> dict[str, str]:
    """The non-text fields of a saved schema, in the form ``rescue`` takes."""
    return {f.name: f.dataType.simpleString() for f in schema.fields if f.dataType != StringType()}
