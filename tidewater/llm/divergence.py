"""How differently the sources of a language word their texts, and which terms set each source apart.

An index of terms is built in one pass: every task gathers postings in memory and, whenever they fill
it, gives them away as a run sorted by term.  Spark deals the runs into shards by term and merges their
rows in order, which gives each term's frequencies.  Two sources differ alike in all terms that neither
has, so only terms with occurrences correct that common value.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.frames import lists, stored

_TERM = re.compile(rb"[a-z\x80-\xff]+")
_PART = 1 << 20
_SCALE = 10**9
_RUN = "lang string, term string, source string, occurrences long, documents long"
_POSTINGS = "lang string, term string, documents long, sources array<string>, counts array<long>"


def _terms(data: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, a part of it at a time; no part ends within a term."""
    start = 0
    while start < len(data):
        stop = start + _PART
        if stop < len(data):
            border = re.compile(rb"[^a-z\x80-\xff]").search(data, stop)
            stop = border.start() if border else len(data)
        yield _TERM.findall(data, start, stop)
        start = stop


def _sorted_runs(batches: Iterator[pa.RecordBatch], postings_at_once: int) -> Iterator[pa.RecordBatch]:
    """Postings of lang, source and text columns: occurrences and documents of each term, sorted by term.

    The empty term stands for the documents of a source themselves.
    """
    block: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def run() -> pa.RecordBatch:
        rows = sorted((lang, term, source, occurrences[term], n) for (lang, source), (occurrences, documents) in block.items()
                      for term, n in documents.items())
        langs, terms, sources, occurrences, documents = zip(*rows)
        return pa.RecordBatch.from_arrays(
            [pa.array(langs, pa.string()), pa.array(terms, pa.binary()).cast(pa.string()), pa.array(sources, pa.string()),
             pa.array(occurrences, pa.int64()), pa.array(documents, pa.int64())], names=[x.split()[0] for x in _RUN.split(", ")])

    held = 0
    for batch in batches:
        for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
            occurrences, documents = block.setdefault((lang, source), (Counter(), Counter()))
            held -= len(documents)
            own = {b""}
            for terms in _terms(text.lower()):
                occurrences.update(terms)
                own.update(terms)
            documents.update(own)
            held += len(documents)
            if held >= postings_at_once:
                yield run()
                block, held = {}, 0
    if block:
        yield run()


def _merged(batches: Iterator[pa.RecordBatch], least_documents: int) -> Iterator[pa.RecordBatch]:
    """One row for each language and term of sorted runs, with its sources; rare terms are left out."""
    def starts(rows: pa.RecordBatch, *names: str) -> np.ndarray:
        new = np.zeros(len(rows), bool)
        new[:1] = True
        for name in names:
            column = rows.column(name)
            new[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
        return np.flatnonzero(new)

    def postings(rows: pa.RecordBatch) -> pa.RecordBatch:
        terms, sources = starts(rows, "lang", "term"), starts(rows, "lang", "term", "source")
        documents = np.add.reduceat(rows.column("documents").to_numpy(), terms)
        counts = np.add.reduceat(rows.column("occurrences").to_numpy(), sources)
        sizes = np.diff(np.searchsorted(sources, terms), append=len(sources))
        names = rows.column("source").take(pa.array(sources))
        ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
        firsts = pa.array(terms)
        out = pa.RecordBatch.from_arrays(
            [rows.column("lang").take(firsts), rows.column("term").take(firsts), pa.array(documents),
             pa.ListArray.from_arrays(ends, names), lists(counts, sizes, pa.int64())], names=[x.split()[0] for x in _POSTINGS.split(", ")])
        return out.filter(pa.array((documents >= least_documents) | (pc.equal(out.column("term"), "").to_numpy(zero_copy_only=False))))

    held: pa.RecordBatch | None = None
    for batch in batches:
        if len(batch):
            rows = batch if held is None else pa.concat_batches([held, batch])
            cut = int(starts(rows, "lang", "term")[-1])
            held = rows.slice(cut)
            if cut:
                yield postings(rows.slice(0, cut))
    if held is not None:
        yield postings(held)


def term_index(docs: DataFrame, least_documents: int = 10, postings_at_once: int = 1_000_000) -> DataFrame:
    """For each language the terms in at least least_documents of its texts: documents, sources and counts.

    Terms are runs of ASCII letters, taken in lower case, and of all characters beyond ASCII.  Null texts,
    languages and sources count as empty.  The row of the empty term lists all sources of a language, those
    without terms too.
    """
    rows = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"))
    runs = rows.mapInArrow(lambda batches: _sorted_runs(batches, postings_at_once), _RUN)
    return runs.repartition("lang", "term").sortWithinPartitions("lang", "term", "source") \
        .mapInArrow(lambda batches: _merged(batches, least_documents), _POSTINGS)


def _share(count: str, size: str, terms: str) -> str:
    """The smoothed share of a term in parts of a billion, from 1 on, as SQL; decimals keep it exact."""
    return f"cast(cast({count} + 2 as decimal(27, 0)) * {_SCALE}BD div cast({size} + 2 * {terms} as decimal(27, 0)) as bigint) + 1"


def _difference(p: str, q: str) -> str:
    return f"({p} - {q}) * ({p} - {q}) div ({p} + {q})"


def _shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """What _share gives, by long division in steps that fit 64 bits."""
    quotient, rest = np.zeros_like(totals), counts + 2
    for _ in range(3):
        rest = rest * 1000
        quotient, rest = quotient * 1000 + rest // totals, rest % totals
    return quotient + 1


def _differences(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _corrections(batches: Iterator[pa.RecordBatch], languages: dict[str, tuple[list[str], np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """By how much the terms with occurrences change the differences of sources, added up within a task."""
    places = {lang: {s: i for i, s in enumerate(sources)} for lang, (sources, _) in languages.items()}
    unseen = {lang: _shares(np.zeros_like(totals), totals) for lang, (_, totals) in languages.items()}
    # For a language and source: changes towards every other source, and those that only this one causes.
    held: dict[tuple[str, int], np.ndarray] = {}

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, i), changes in held.items():
            names = pa.array(languages[lang][0], pa.string())
            own, langs = (pa.repeat(pa.scalar(x, pa.string()), len(names)) for x in (languages[lang][0][i], lang))
            for one, other, values in ((own, names, changes[0]), (names, own, changes[1])):
                yield pa.RecordBatch.from_arrays([langs, one, other, pa.array(values)], names=["lang", "source", "item", "change"])

    for batch in batches:
        for lang, sources, counts in zip(*(batch.column(c).to_pylist() for c in ("lang", "sources", "counts"))):
            base, totals = unseen[lang], languages[lang][1]
            at = np.array([places[lang][s] for s in sources])
            shares, absent = base.copy(), np.ones(len(base), bool)
            shares[at], absent[at] = _shares(np.array(counts), totals[at]), False
            changes = _differences(shares[at][:, None], shares) - _differences(base[at][:, None], base)
            for i, change in zip(at.tolist(), changes):
                sums = held.get((lang, i))
                if sums is None:
                    sums = held[lang, i] = np.zeros((2, len(base)), np.int64)
                sums[0] += change
                sums[1] += change * absent
        if sum(x.size for x in held.values()) > 1 << 23:
            yield from rows()
            held.clear()
    yield from rows()


def source_divergence(docs: DataFrame, least_documents: int = 10, top: int = 10) -> DataFrame:
    """How far apart the sources of each language are, and the terms that mark each source.

    A term's share p in a source is 1 + floor(10**9 * (count + 2) / (N + 2 * V)), with V terms of the language
    in least_documents texts or more, and N occurrences of these in the source.  Two shares p and q differ by
    floor((p - q)**2 / (p + q)).  Returns lang, source, part, item, value and rank.  Part ``pair`` has all other
    sources of the language as items, with the sum of the differences of all V terms, the greatest first.  Part
    ``term`` has up to top terms that are more frequent in the source than in the whole language, by their difference.
    Equal values are ranked by item.  A source without terms is compared like any other, and without any
    term all differences are 0.  The report has a row for each two sources of a language, so one row for each
    source is little next to it and is sent to all tasks.
    """
    index = stored(term_index(docs, least_documents), "terms")
    kept = index.where("term <> ''")
    entries = kept.select("lang", "term", F.expr("aggregate(counts, 0L, (a, x) -> a + x)").alias("everywhere"),
                          F.inline(F.arrays_zip("sources", "counts"))).withColumnsRenamed({"sources": "source", "counts": "n"})
    languages = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum(F.expr("aggregate(counts, 0L, (a, x) -> a + x)")).alias("lang_size"))
    groups = stored(
        index.where("term = ''").select("lang", F.explode("sources").alias("source"))
        .join(entries.groupBy("lang", "source").agg(F.sum("n").alias("size")), ["lang", "source"], "left")
        .join(languages, "lang", "left").na.fill(0, ["size", "terms", "lang_size"]), "sources")

    marked = entries.join(groups, ["lang", "source"]) \
        .selectExpr("lang", "source", "term as item", f"{_share('n', 'size', 'terms')} as p", f"{_share('everywhere', 'lang_size', 'terms')} as q") \
        .where("p > q").selectExpr("lang", "source", "'term' as part", "item", f"{_difference('p', 'q')} as value")

    sources: dict[str, tuple[list[str], list[int]]] = {}
    for row in groups.where("terms > 0").collect():
        names, totals = sources.setdefault(row.lang, ([], []))
        names.append(row.source)
        totals.append(row.size + 2 * row.terms)
    known = {lang: (names, np.array(totals, np.int64)) for lang, (names, totals) in sources.items()}
    changes = kept.select("lang", "sources", "counts") \
        .mapInArrow(lambda batches: _corrections(batches, known), "lang string, source string, item string, change long") \
        .groupBy("lang", "source", "item").agg(F.sum("change").alias("change"))
    unseen = groups.selectExpr("lang", "source", "terms", f"case when terms > 0 then {_share('0', 'size', 'terms')} else 1 end as p")
    pairs = unseen.join(unseen.selectExpr("lang", "source as item", "p as q"), "lang").where("source <> item") \
        .join(changes, ["lang", "source", "item"], "left") \
        .selectExpr("lang", "source", "'pair' as part", "item", f"terms * ({_difference('p', 'q')}) + coalesce(change, 0) as value")

    def ranked(rows: DataFrame) -> DataFrame:
        return rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")))

    return ranked(pairs).unionByName(ranked(marked).where(F.col("rank") <= top))
