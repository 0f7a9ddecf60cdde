"""Removal of passages that occur more than once anywhere in a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.frames import stored
from tidewater.llm.recompression import anchors
from tidewater.llm.words import SPACED, column_bytes, mix, slices, span_keys, window_keys, words

_STRETCHES = "doc_id long, text_hash int, anchor long, content long, first int, windows int, place long, state int"
_WINDOWS = "doc_id long, text_hash int, anchor long, content long, first int, place long, state int"
#: What a task knows of a row from its own rows: nothing, that it repeats, or that its single windows must tell.
_OPEN, _REPEATED, _UNSETTLED = range(3)
#: Rows that a task compares among themselves before the shuffle.
_AT_ONCE = 1 << 20
_CLEANED = "doc_id long, n_words long, n_removed long, kept_text string"


def remove_repeated_passages(docs: DataFrame, width: int = 35) -> DataFrame:
    """Every document without the words of windows that start more than once in the corpus.

    A window is width consecutive words, split at ASCII white space and compared as written.  Returns
    doc_id, n_words, n_removed and kept_text (kept words joined by one space), one row per row of docs.
    Null and empty texts have no words; texts shorter than a window stay whole; the copies of a
    repeated row count as documents of their own, so long ones lose their words.  Other columns
    are ignored.

    Recompression gives each window an anchor symbol that all its copies share.  Windows next to each
    other with one anchor form a stretch, and only stretches travel: those whose anchor occurs once
    are unique, those with equal content repeat as a whole.  Where stretches share an anchor but
    differ, as at the edges of a copy, their single windows are compared.  Of an anchor or window that is
    very common, every task sends a few rows to be compared with those of other tasks; it settles the rest
    by itself, and these are spread evenly.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("text_hash"),
                        F.col("text").cast("string").alias("text"))
    same_anchor = Window.partitionBy("place")
    same_content = Window.partitionBy("place", "content")
    is_open = F.col("state") == _OPEN
    shared = stored(
        texts.mapInArrow(lambda batches: _settled_early(_stretches(batches, width)), _STRETCHES)
        .repartition("place")
        .withColumn("copies", F.count("*").over(same_content))
        .withColumn("nth", F.row_number().over(same_content.orderBy("content")))
        .withColumn("anchored", F.count("*").over(same_anchor))
        .where(~is_open | (F.col("anchored") > 1))
        .select("doc_id", "text_hash", "first", "windows",
                F.when(is_open, F.col("copies") > 1).otherwise(F.col("state") == _REPEATED).alias("repeated"),
                F.when(is_open, (F.col("copies") < F.col("anchored")) & (F.col("nth") == 1))
                .otherwise(F.col("state") == _UNSETTLED).alias("unsettled")),
        "stretches")

    unsettled = shared.where("unsettled").groupBy("doc_id", "text_hash").agg(
        F.collect_list(F.struct("first", "windows")).alias("stretches"))
    single = (
        _with_lists(texts, unsettled, "inner")
        .mapInArrow(lambda batches: _settled_early(_single_windows(batches, width)), _WINDOWS)
        .withColumn("copies", F.count("*").over(same_content))
        .where((F.col("state") == _REPEATED) | (F.col("copies") > 1))
        .select("doc_id", "text_hash", "first", F.lit(1).alias("windows")))
    repeated = (
        shared.where("repeated").select("doc_id", "text_hash", "first", "windows").unionByName(single)
        .groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("first", "windows")).alias("stretches")))
    return _with_lists(texts, repeated, "left").mapInArrow(lambda batches: _cleaned(batches, width), _CLEANED)


def _with_lists(texts: DataFrame, lists: DataFrame, how: str) -> DataFrame:
    t, s = texts.alias("t"), lists.alias("s")
    same = F.col("t.doc_id").eqNullSafe(F.col("s.doc_id")) & (F.col("t.text_hash") == F.col("s.text_hash"))
    return t.join(s, same, how).select("t.doc_id", "t.text_hash", "t.text", "s.stretches.first", "s.stretches.windows")


def _stretches(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Windows next to each other with one anchor, as one row with a key of all their words."""
    for batch in batches:
        ids, hashes = batch.column("doc_id"), batch.column("text_hash")
        for row, part in slices(batch.column("text")):
            found = words(part, SPACED)
            keys, bounds = found.keys, found.bounds
            names, places = anchors(keys, bounds, width)
            first = _window_starts(bounds, width)
            if not len(first):
                continue
            owner = np.searchsorted(bounds, first, "right") - 1
            # Windows inside a run of one word have no anchor; their own key serves, and joins the run's.
            alone = first[names[first] == 0]
            names[alone] = window_keys(keys, width)[alone]
            places[alone] = -1
            new = np.ones(len(first), bool)
            new[1:] = (places[first[1:]] != places[first[:-1]]) | (names[first[1:]] != names[first[:-1]]) \
                | (owner[1:] != owner[:-1])
            heads = np.flatnonzero(new)
            counts = np.diff(np.append(heads, len(first)))
            at, owner = first[heads], owner[heads]
            content = span_keys(keys, at, at + counts + width - 1) + (places[at] - at).astype(np.uint64)
            content = np.where(places[at] < 0, names[at], content)
            # Several equal windows in a run repeat each other: a second row says so.
            again = np.flatnonzero((places[at] < 0) & (counts > 1))
            at, owner, counts, content = (np.append(x, x[again]) for x in (at, owner, counts, content))
            anchor = np.append(names[first[heads]], content[len(heads):])
            rows = pa.array(owner + row)
            yield pa.RecordBatch.from_arrays(
                [ids.take(rows), hashes.take(rows), pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)),
                 pa.array((at - bounds[owner]).astype(np.int32)), pa.array(counts.astype(np.int32))],
                names=["doc_id", "text_hash", "anchor", "content", "first", "windows"])


def _settled_early(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows with what is known of them already (state), and the key by which they are dealt out (place)."""
    held: list[pa.RecordBatch] = []
    for part in parts:
        held.append(part)
        if sum(x.num_rows for x in held) >= _AT_ONCE:
            yield _with_states(pa.concat_batches(held))
            held = []
    if held:
        yield _with_states(pa.concat_batches(held))


def _with_states(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Two rows of each of two contents stay open for every anchor, which shows other tasks all they need.

    Further copies of a content repeat for certain.  Further contents differ from others with their anchor,
    so two copies of each go on to the comparison of single windows.
    """
    anchor, content = (rows.column(c).to_numpy() for c in ("anchor", "content"))
    order = np.lexsort((content, anchor))
    at = np.arange(len(order))
    new_anchor, new_content = np.ones(len(order), bool), np.ones(len(order), bool)
    new_anchor[1:] = np.diff(anchor[order]) != 0
    new_content[1:] = new_anchor[1:] | (np.diff(content[order]) != 0)
    nth_copy = at - np.maximum.accumulate(np.where(new_content, at, 0))
    contents = np.cumsum(new_content)
    nth_content = contents - np.maximum.accumulate(np.where(new_anchor, contents, 0))
    state = np.empty(len(order), np.int32)
    state[order] = np.where(nth_copy >= 2, _REPEATED, np.where(nth_content >= 2, _UNSETTLED, _OPEN))
    of_text = pc.fill_null(rows.column("doc_id"), 0).to_numpy().view(np.uint64) + mix(rows.column("first").to_numpy())
    place = np.where(state == _OPEN, anchor, mix(mix(of_text) + content.view(np.uint64)).view(np.int64))
    return pa.RecordBatch.from_arrays([*rows.columns, pa.array(place), pa.array(state)], names=[*rows.schema.names, "place", "state"])


def _window_starts(bounds: np.ndarray, width: int) -> np.ndarray:
    """Positions of the words from which a whole window lies in one text."""
    counts = np.maximum(np.diff(bounds) - width + 1, 0)
    return _ranges(bounds[:-1], counts)


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, as many as its count."""
    return np.arange(int(counts.sum())) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(starts, counts)


def _listed(column: pa.Array, row: int) -> np.ndarray:
    return column[row].values.to_numpy(zero_copy_only=False) if column[row].is_valid else np.zeros(0, np.int32)


def _single_windows(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Two independent keys for each window of the listed stretches."""
    for batch in batches:
        ids, hashes = batch.column("doc_id"), batch.column("text_hash")
        for row in range(batch.num_rows):
            keys = words(batch.column("text").slice(row, 1), SPACED).keys
            at = np.unique(_ranges(_listed(batch.column("first"), row), _listed(batch.column("windows"), row)))
            one = window_keys(keys, width)[at]
            other = window_keys(keys ^ np.uint64(0x5851F42D4C957F2D), width)[at]
            rows = pa.array(np.full(len(at), row))
            yield pa.RecordBatch.from_arrays(
                [ids.take(rows), hashes.take(rows), pa.array(one.view(np.int64)), pa.array(other.view(np.int64)),
                 pa.array(at.astype(np.int32))],
                names=["doc_id", "text_hash", "anchor", "content", "first"])


def _cleaned(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """The texts without the words of the listed windows."""
    for batch in batches:
        data, ends = column_bytes(batch.column("text"))
        totals, removed, kept = [], [], []
        for row in range(batch.num_rows):
            tokens = data[ends[row]:ends[row + 1]].tobytes().split()
            starts, counts = _listed(batch.column("first"), row), _listed(batch.column("windows"), row)
            edges = np.zeros(len(tokens) + 1, np.int64)
            np.add.at(edges, starts, 1)
            np.add.at(edges, starts + counts + width - 1, -1)
            gone = np.cumsum(edges[:-1]) > 0
            totals.append(len(tokens))
            removed.append(int(gone.sum()))
            if len(starts):
                tokens = [tokens[i] for i in np.flatnonzero(~gone)]
            kept.append(b" ".join(tokens).decode())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
            names=["doc_id", "n_words", "n_removed", "kept_text"])
