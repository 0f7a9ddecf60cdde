"""Differences between sources against a brute-force version, on small invented texts."""

import random
import re
from collections import Counter, defaultdict

from tidewater.llm.divergence import source_divergence, term_index

DOCS = "doc_id long, text string, lang string, source string, term string"  # the last name clashes with one used inside
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def brute_force(rows, least, top):
    counts, documents, groups, out = defaultdict(Counter), defaultdict(Counter), set(), set()
    for _, text, lang, source, _ in rows:
        group = lang or "", source or ""
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in TERM.findall(text or "")]
        groups.add(group)
        counts[group].update(words)
        documents[group[0]].update(set(words))

    def share(n, size, terms):
        return 1 + 10**9 * (n + 2) // (size + 2 * terms)

    for lang, source in groups:
        kept = [w for w, n in documents[lang].items() if n >= least]
        sources = [s for x, s in groups if x == lang]
        size = {s: sum(counts[lang, s][w] for w in kept) for s in sources}
        whole = {w: share(sum(counts[lang, s][w] for s in sources), sum(size.values()), len(kept)) for w in kept}
        p, *others = ({w: share(counts[lang, s][w], size[s], len(kept)) for w in kept} for s in [source, *(s for s in sources if s != source)])
        pairs = [(-sum((p[w] - q[w]) ** 2 // (p[w] + q[w]) for w in kept), s) for q, s in zip(others, (s for s in sources if s != source))]
        terms = [(-((p[w] - whole[w]) ** 2 // (p[w] + whole[w])), w) for w in kept if counts[lang, source][w] and p[w] > whole[w]]
        for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
            out |= {(lang, source, part, item, -value, i + 1) for i, (value, item) in enumerate(items)}
    return out


def invented(n):
    rng = random.Random(5)
    rows = [(i, " ".join(f"{rng.choice('aAbBcdé')}{rng.choice('xyzüß')}{'-' * rng.randrange(2)}" for _ in range(rng.randrange(40))),
             rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "s3", None, ""]), "x") for i in range(n)]
    return rows + [(n, None, "en", "silent", None), (n + 1, "never seen before", "fr", "one", None), (n + 2, "", "fr", "two", None)]


def test_divergence_equals_brute_force(spark):
    rows = invented(300)
    docs = spark.createDataFrame(rows, DOCS).repartition(4)
    assert {tuple(r) for r in source_divergence(docs, 10, 4).collect()} == brute_force(rows, 10, 4)


def test_runs_written_early_give_the_same_index(spark):
    docs = spark.createDataFrame(invented(80), DOCS).repartition(2)

    def index(**limits):
        return {(r.lang, r.term, r.documents, tuple(r.sources), tuple(r.counts)) for r in term_index(docs, 3, **limits).collect()}

    assert index(postings_at_once=7) == index()


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], DOCS)).count() == 0
