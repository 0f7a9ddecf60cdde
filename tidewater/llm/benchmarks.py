"""Benchmark passages in training documents, found with a suffix automaton of all benchmark items."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.frames import lists, other_columns, stored, with_text_results
from tidewater.llm.words import ALPHANUMERIC, slices, words

#: Item words in one automaton; it is sent to every task and takes about 1 KB for each of them.
WORDS_AT_ONCE = 200_000
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_OVERLAPS = T.StructType([
    T.StructField("n_words", T.LongType()), T.StructField("hit_from", T.ArrayType(T.IntegerType())),
    T.StructField("hit_to", T.ArrayType(T.IntegerType())), T.StructField("item_ids", T.ArrayType(T.StringType()))])


class ItemAutomaton:
    """A generalised suffix automaton of word keys that knows which items hold each window.

    A window is width consecutive words of an item, or a whole item that has fewer.
    """

    def __init__(self, width: int) -> None:
        self.width = width
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.holders: list[dict[int, set[str]]] = [{}]  # by window length
        self.texts: list[tuple[str | None, list[int]]] = []
        self.shortest = width
        self._found: dict[tuple[int, int], tuple[int, frozenset[str]]] = {}

    def add(self, item_id: str | None, keys: list[int]) -> None:
        last = 0
        for key in keys:
            last = self._extended(last, key)
        self.texts.append((item_id, keys))
        self.shortest = min(self.shortest, len(keys))

    def _state(self, transitions: dict[int, int], link: int, length: int) -> int:
        self.next.append(transitions)
        self.link.append(link)
        self.length.append(length)
        self.holders.append({})
        return len(self.next) - 1

    def _split(self, p: int, key: int) -> int:
        """The state for p's words and key alone; cut off from a state of longer words if need be."""
        q = self.next[p][key]
        if self.length[q] == self.length[p] + 1:
            return q
        clone = self._state(dict(self.next[q]), self.link[q], self.length[p] + 1)
        self.link[q] = clone
        while p >= 0 and self.next[p].get(key) == q:
            self.next[p][key] = clone
            p = self.link[p]
        return clone

    def _extended(self, last: int, key: int) -> int:
        if key in self.next[last]:
            return self._split(last, key)
        new = self._state({}, 0, self.length[last] + 1)
        p = last
        while p >= 0 and key not in self.next[p]:
            self.next[p][key] = new
            p = self.link[p]
        if p >= 0:
            self.link[new] = self._split(p, key)
        return new

    def close(self) -> None:
        """Note the items of each window, once all items are there."""
        for item_id, keys in self.texts:
            size = min(self.width, len(keys))
            for _, state, length in self._matches(keys):
                if length >= size:
                    while self.length[self.link[state]] >= size:
                        state = self.link[state]
                    self.holders[state].setdefault(size, set()).update([] if item_id is None else [item_id])
        self.texts = []

    def _matches(self, keys: list[int]) -> Iterator[tuple[int, int, int]]:
        """For each word: its place, and the state and length of the longest match that ends there."""
        state = length = 0
        following, link, lengths = self.next, self.link, self.length
        for i, key in enumerate(keys):
            while state and key not in following[state]:
                state = link[state]
                length = lengths[state]
            if key in following[state]:
                state = following[state][key]
                length += 1
            yield i, state, length

    def _windows(self, state: int, length: int) -> tuple[int, frozenset[str]]:
        """Length of the longest window that ends a match, and the items of all that do."""
        found = self._found.get((state, length))
        if found is None:
            longest, items, at = 0, set(), state
            while at > 0:
                for size, holders in self.holders[at].items():
                    if size <= length:
                        longest = max(longest, size)
                        items |= holders
                at = self.link[at]
            found = self._found[state, length] = longest, frozenset(items)
        return found

    def hits(self, keys: list[int]) -> tuple[list[tuple[int, int]], set[str]]:
        """Disjoint spans of words inside windows, and the items these come from."""
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        for i, state, length in self._matches(keys):
            if length >= self.shortest:
                size, found = self._windows(state, min(length, self.width))
                if size:
                    items |= found
                    start = i + 1 - size
                    while spans and spans[-1][1] >= start:
                        start = min(start, spans.pop()[0])
                    spans.append((start, i + 1))
        return spans, items


def _automata(items: DataFrame, width: int, words_at_once: int) -> Iterator[ItemAutomaton]:
    """Automata of at most words_at_once words each (one item at least), for all items in turn."""
    automaton, held = ItemAutomaton(width), 0
    for item_id, text in items.select(F.col("item_id").cast("string"), F.col("text").cast("string")).toLocalIterator():
        keys = words(pa.array([text or ""]), ALPHANUMERIC).keys.tolist()
        if held and held + len(keys) > words_at_once:
            automaton.close()
            yield automaton
            automaton, held = ItemAutomaton(width), 0
        if keys:
            automaton.add(item_id, keys)
            held += len(keys)
    automaton.close()
    yield automaton


def benchmark_overlaps(docs: DataFrame, items: DataFrame, width: int = 10,
                       words_at_once: int = WORDS_AT_ONCE) -> DataFrame:
    """Which words of each document's text lie in a window of a benchmark item, and which items.

    Words are runs of ASCII letters and digits and of characters beyond ASCII, A-Z in lower case.  A
    window is width consecutive words of an item, or the whole of a shorter item.  Adds to docs:
    n_words, hit_from and hit_to (disjoint word spans, ends exclusive) and item_ids (text, distinct
    and sorted; an item without an id still hits).  Null and empty texts have no words and hit
    nothing; repeated rows are judged alike; columns with these names are replaced.

    A benchmark of more than words_at_once words is taken in parts, one pass over docs for each.
    """
    parts = _automata(items, width, words_at_once)
    found = _marked(docs, next(parts))
    for automaton in parts:
        before = stored(found, "overlaps").withColumnsRenamed(
            {"hit_from": "_from", "hit_to": "_to", "item_ids": "_ids"})
        more = _marked(before, automaton)
        spans = F.array_sort(F.concat(F.arrays_zip(F.col("_from").alias("a"), F.col("_to").alias("b")),
                                      F.arrays_zip(F.col("hit_from").alias("a"), F.col("hit_to").alias("b"))))
        found = more.withColumn("_spans", _united(spans)).select(
            *(f"`{c}`" for c in other_columns(docs, _OVERLAPS.names)), "n_words",
            F.col("_spans.a").alias("hit_from"), F.col("_spans.b").alias("hit_to"),
            F.array_sort(F.array_union("_ids", "item_ids")).alias("item_ids"))
    return found


def _united(spans: F.Column) -> F.Column:
    """Sorted spans with those that touch or overlap made one."""
    def add(done: F.Column, x: F.Column) -> F.Column:
        last = F.element_at(done, -1)
        return F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["b"] >= x["a"]), F.concat(
            F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))),
            F.array(F.struct(F.try_element_at(done, F.lit(-1))["a"].alias("a"),
                             F.greatest(F.try_element_at(done, F.lit(-1))["b"], x["b"]).alias("b"))))
        ).otherwise(F.concat(done, F.array(x)))
    return F.aggregate(spans, F.array().cast("array<struct<a:int,b:int>>"), add)


def _marked(docs: DataFrame, automaton: ItemAutomaton) -> DataFrame:
    def compute() -> Callable[[pa.Array], list[pa.Array]]:
        # Words of the items by part of their keys: others end every match, so only long enough
        # stretches of these go through the automaton.
        known = np.zeros(1 << 20, bool)
        known[[key >> 44 for key in automaton.next[0]]] = True

        def results(texts: pa.Array) -> list[pa.Array]:
            n_words, spans, counts, items = [], [], [], []
            for _, part in slices(texts):
                found = words(part, ALPHANUMERIC)
                n_words.append(np.diff(found.bounds))
                hits = _part_hits(automaton, known, found.keys, found.bounds)
                for row in range(len(part)):
                    own, ids = hits.get(row, ([], ()))
                    spans += own
                    counts.append(len(own))
                    items.append(sorted(ids))
            edges = np.array(spans, np.int32).reshape(-1, 2)
            return [pa.array(np.concatenate([*n_words, np.zeros(0, np.int64)])), lists(edges[:, 0], counts, pa.int32()),
                    lists(edges[:, 1], counts, pa.int32()), pa.array(items, pa.list_(pa.string()))]

        return results

    return with_text_results(docs, "text", _OVERLAPS, compute)


def _part_hits(automaton: ItemAutomaton, known: np.ndarray, keys: np.ndarray,
               bounds: np.ndarray) -> dict[int, tuple[list[tuple[int, int]], set[str]]]:
    """Spans and items of the texts that have any, by their place in the part."""
    out: dict[int, tuple[list[tuple[int, int]], set[str]]] = {}
    if not len(keys):
        return out
    inside = known[keys >> np.uint64(44)]
    edge = np.zeros(len(keys) + 1, bool)
    edge[bounds] = True
    starts = np.flatnonzero(inside & (edge[:-1] | ~np.append(False, inside[:-1])))
    stops = np.flatnonzero(inside & (edge[1:] | ~np.append(inside[1:], False))) + 1
    long = stops - starts >= automaton.shortest
    for start, stop in zip(starts[long].tolist(), stops[long].tolist()):
        spans, items = automaton.hits(keys[start:stop].tolist())
        if spans:
            row = int(np.searchsorted(bounds, start, "right")) - 1
            own, ids = out.setdefault(row, ([], set()))
            shift = start - int(bounds[row])
            own += [(a + shift, b + shift) for a, b in spans]
            ids |= items
    return out


def hit_words(overlaps: DataFrame) -> F.Column:
    """Number of words in the spans of benchmark_overlaps."""
    return F.aggregate(F.zip_with("hit_from", "hit_to", lambda a, b: b - a), F.lit(0), lambda n, x: n + x).cast("long")


def without_benchmark_passages(docs: DataFrame, items: DataFrame, width: int = 10, max_coverage: float = 0.0) -> DataFrame:
    """The documents of which at most the share max_coverage of the words lies in benchmark windows.

    By default any window is enough for a document to go.  Columns are those of docs.
    """
    found = benchmark_overlaps(docs.withColumn("_row", F.struct(*(f"`{c}`" for c in docs.columns))), items, width)
    return found.where(hit_words(found) <= max_coverage * F.col("n_words")).select("_row.*")


def cut_benchmark_passages(docs: DataFrame, items: DataFrame, width: int = 10, least: int = 5,
                           max_coverage: float = 0.5) -> DataFrame:
    """The documents without the words that lie in benchmark windows, and what stands between these.

    Documents of which more than the share max_coverage lies in such windows are left out as a whole.  Items of
    fewer than least words are too common to tell a copy and are not searched.  The words before and behind a
    cut are not searched again as if they were neighbours.  Columns are those of docs; other texts stay as they are.
    """
    long = items.where(F.size(F.regexp_extract_all("text", F.lit(f"({_WORD})"), F.lit(1))) >= least)
    found = benchmark_overlaps(docs.withColumn("_row", F.struct(*(f"`{c}`" for c in docs.columns))), long, width)
    spans = F.arrays_zip(F.col("hit_from").alias("a"), F.col("hit_to").alias("b"))

    def kept(part: F.Column, i: F.Column) -> F.Column:
        between = F.when(F.exists(spans, lambda s: (s["a"] < i) & (i < s["b"])), "").otherwise(part["between"])
        word = F.when(F.exists(spans, lambda s: (s["a"] <= i) & (i < s["b"])), "").otherwise(F.coalesce(part["word"], F.lit("")))
        return F.concat(between, word)

    parts = F.arrays_zip(F.split("text", _WORD).alias("between"),
                         F.regexp_extract_all("text", F.lit(f"({_WORD})"), F.lit(1)).alias("word"))
    text = F.when(F.size("hit_from") > 0, F.array_join(F.transform(parts, kept), "")).otherwise(F.col("text"))
    return found.where(hit_words(found) <= max_coverage * F.col("n_words")).withColumn("_text", text).select(
        *(F.col("_text").alias("text") if c == "text" else F.col(f"_row.`{c}`") for c in docs.columns))
