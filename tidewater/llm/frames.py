"""Helpers shared by the text operators: tables kept between steps, and columns computed from a text."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.session import new_lake_root


def stored(df: DataFrame, label: str) -> DataFrame:
    """The rows written to a new folder below the cluster's shared one and read back.

    Later steps then start from files that outlive any executor, instead of computing the rows again.
    """
    path = new_lake_root(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def other_columns(df: DataFrame, replaced: list[str]) -> list[str]:
    """Names of the columns of df without those replaced; like Spark, whatever the case of their letters."""
    gone = {n.lower() for n in replaced}
    return [c for c in df.columns if c.lower() not in gone]


def with_text_results(df: DataFrame, text: str, added: T.StructType,
                      compute: Callable[[], Callable[[pa.Array], list[pa.Array]]]) -> DataFrame:
    """All columns of df and those of added, which compute makes from the text column batch by batch.

    compute runs once in each task and returns the function for the batches, so it may prepare
    lookup tables there.  An existing column with the name of an added one is replaced, whatever its case.
    """
    kept = other_columns(df, added.names)
    read = df.select(*(f"`{n}`" for n in kept), F.col(text).cast("string").alias("_text"))
    schema = T.StructType([*(df.schema[n] for n in kept), *added])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = compute()
        for batch in batches:
            columns = [*batch.columns[:-1], *results(batch.columns[-1])]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return read.mapInArrow(run, schema)


def lists(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow column of lists: values in order, counts of them in each row."""
    ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values, kind))


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """Rows sorted by key, one batch for each value of it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(key).to_numpy()
        edges = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for start, stop in zip(edges[:-1], edges[1:]):
            if stop > start:
                if held and held[0].column(key)[0].as_py() != keys[start]:
                    yield pa.concat_batches(held)
                    held = []
                held.append(batch.slice(start, stop - start))
    if held:
        yield pa.concat_batches(held)
