"""Alignment of two tokenizers against a brute-force version, on small invented texts."""

from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest

from tidewater.llm.alignment import _link_parts, align_tokens, count_links, rate_links, read_byte_vocabulary, read_piece_vocabulary

TEXTS = ["The quick brown fox, again and again.", None, "", "x", "naïve café — 東京 😀", " \n\t two  spaces ", "<|endoftext|> and <s>",
         "The quick brown fox, again and again.", "1234567890 " * 40, "é   ▁ \x00 ﻿"]


def brute_force(texts, a, b):
    encode_a, encode_b, written_a, written_b = a.encoder(), b.encoder(), a.written(), b.written()

    def ends(ids, written):
        out, at = {}, 0
        for i, token in enumerate(ids):
            at += len(written[token])
            out[at] = i
        return out

    rows, links = [], Counter()
    for text in texts:
        ids_a, ids_b = (encode_a(text), encode_b(text)) if text else ([], [])
        spelled = {b"".join(w[i] for i in ids) for ids, w in ((ids_a, written_a), (ids_b, written_b))}
        if not text or spelled != {f" {text}".encode()}:
            rows.append((0, 0, [], []))
            continue
        ends_a, ends_b = ends(ids_a, written_a), ends(ids_b, written_b)
        groups, pairs, i, j = [], [], 0, 0
        for cut in sorted(ends_a.keys() & ends_b.keys()):
            to_a, to_b = ends_a[cut] + 1, ends_b[cut] + 1
            groups.append(",".join(map(str, ids_a[i:to_a])) + "|" + ",".join(map(str, ids_b[j:to_b])))
            pairs.append((ids_a[to_a - 1], ids_b[to_b - 1]))
            i, j = to_a, to_b
        links.update(pairs)
        rows.append((len(ids_a), len(ids_b), groups, pairs))
    best = Counter()
    for (_, id_b), n in links.items():
        best[id_b] = max(best[id_b], n)
    return [(n_a, n_b, len(groups), len(pairs), sum(links[p] == best[p[1]] for p in pairs), sum(links[p] for p in pairs),
             sha256(";".join(groups).encode()).hexdigest() if groups else "") for n_a, n_b, groups, pairs in rows]


@pytest.fixture(scope="module")
def vocabularies():
    return read_byte_vocabulary(), read_piece_vocabulary()


def aligned(docs, vocabularies):
    found = align_tokens(docs, *vocabularies)
    return rate_links(found, count_links(found, *vocabularies), *vocabularies)


def test_alignment_equals_brute_force(spark, vocabularies):
    rows = [(i, t, "kept", 5) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, note string, N_A int").repartition(3)
    found = aligned(docs, vocabularies)
    assert [c.lower() for c in found.columns].count("n_a") == 1 and "note" in found.columns
    got = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in found.collect()}
    assert got == dict(enumerate(brute_force(TEXTS, *vocabularies)))


def test_tables_without_tokens(spark, vocabularies):
    docs = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert {(r.doc_id, r.n_a, r.n_links, r.groups_sha256) for r in aligned(docs, vocabularies).collect()} == {(1, 0, 0, ""), (2, 0, 0, "")}
    assert aligned(docs.limit(0), vocabularies).count() == 0


def test_links_are_rated_in_parts_of_bounded_size():
    ids = pa.array([[1] * n for n in (3, 0, 9, 1, 1, 1)])
    batch = pa.RecordBatch.from_arrays([pa.array(range(6)), ids, ids], names=["doc_id", "same_ids", "other_pairs"])
    parts = list(_link_parts([batch, batch.slice(3)], 6))
    assert [p.column(0).to_pylist() for p in parts] == [[0, 1], [2], [3, 4, 5], [3, 4, 5]]
