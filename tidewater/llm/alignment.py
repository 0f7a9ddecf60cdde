"""How two tokenizers cut the same texts, and which of their ids take each other's place.

Cuts that both tokenizers make divide a text into groups of tokens.  In most groups one token stands
against one with the same bytes.  An array from the ids of the first vocabulary to those of the second
knows these pairs, so they are counted in one vector of the vocabulary's length in each task.  Only the
pairs of other groups are counted as pairs.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.frames import lists
from tidewater.llm.words import slices

#: How texts are split before byte sequences are merged.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_ADDED = T.StructType([*(T.StructField(n, T.LongType()) for n in ("n_a", "n_b", "n_groups")), T.StructField("groups_sha256", T.StringType()),
                       T.StructField("same_ids", T.ArrayType(T.IntegerType())), T.StructField("other_pairs", T.ArrayType(T.LongType()))])
_RATED = T.StructType([T.StructField(n, T.LongType()) for n in ("n_links", "n_best", "count_sum")])


@dataclass(frozen=True)
class ByteVocabulary:
    """Byte sequences with their ids, which are also the order in which they are merged."""

    ranks: dict[bytes, int]

    def written(self) -> list[bytes]:
        """The bytes of each id; ids without a sequence have none."""
        out = [b""] * (max(self.ranks.values()) + 1)
        for sequence, number in self.ranks.items():
            out[number] = sequence
        return out

    def encoder(self) -> Callable[[str], list[int]]:
        """A function from a text to the ids of a space and the text."""
        encode = tiktoken.Encoding("bytes", pat_str=_PATTERN, mergeable_ranks=self.ranks, special_tokens={}).encode_ordinary
        return lambda text: encode(f" {text}")


@dataclass(frozen=True)
class PieceVocabulary:
    """The contents of a SentencePiece file."""

    model: bytes

    def _processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    def written(self) -> list[bytes]:
        """The bytes of each id; control ids have none."""
        model = self._processor()

        def text(i: int) -> bytes:
            if model.is_control(i) or model.is_unknown(i):
                return b""
            piece = model.id_to_piece(i)
            return bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()

        return [text(i) for i in range(model.get_piece_size())]

    def encoder(self) -> Callable[[str], list[int]]:
        """A function from a text to its ids; the vocabulary itself puts a space before the text."""
        model = self._processor()
        return lambda text: model.encode(text)


Vocabulary = ByteVocabulary | PieceVocabulary


def read_byte_vocabulary(path: str | None = None) -> ByteVocabulary:
    """A byte-level vocabulary; by default byte_bpe_50k.json in the folder TOKENIZER_DIR.

    Such files write each byte as a letter: visible Latin-1 characters as themselves, the other bytes in
    order as the characters from 256 on.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        contents = json.load(file)
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(visible))
    letters = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {x["content"] for x in contents["added_tokens"]}
    ids = contents["model"]["vocab"]
    merged = [ids["".join(x.split(" ") if isinstance(x, str) else x)] for x in contents["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("the ids of the vocabulary are not in the order of its merges")
    return ByteVocabulary({bytes(letters[c] for c in x): i for x, i in ids.items() if x not in special})


def read_piece_vocabulary(path: str | None = None) -> PieceVocabulary:
    """A SentencePiece vocabulary; by default piece_bpe_32k.model in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return PieceVocabulary(file.read())


def same_bytes(a: Sequence[bytes], b: Sequence[bytes]) -> np.ndarray:
    """For each id of a the id of b with the same bytes, or -1; of several the smallest."""
    ids = {x: i for i, x in reversed(list(enumerate(b))) if x}
    return np.array([ids.get(x, -1) for x in a], np.int64)


@dataclass(frozen=True)
class _Cutter:
    """Groups of the tokens of several texts at once."""

    a: list[bytes]
    b: list[bytes]

    def prepare(self) -> Callable[[list[list[int]], list[list[int]]], tuple[list, ...]]:
        sizes_a, sizes_b = (np.array(list(map(len, x)), np.int64) for x in (self.a, self.b))
        same = same_bytes(self.a, self.b)
        many_a, many_b = len(self.a), len(self.b)
        # How an id is written: in a group of a, as its last, in a group of b, as its last.
        written = [b"%d%s" % (i, end) for n, end in ((many_a, b","), (many_a, b"|"), (many_b, b","), (many_b, b";")) for i in range(n)]

        def flat(ids: list[list[int]]) -> np.ndarray:
            return np.fromiter(chain.from_iterable(ids), np.int64)

        def groups(ids_a: list[list[int]], ids_b: list[list[int]]) -> tuple[list, ...]:
            a, b = flat(ids_a), flat(ids_b)
            ends_a, ends_b = np.cumsum(sizes_a[a]), np.cumsum(sizes_b[b])
            against = np.searchsorted(ends_b, ends_a)
            closes_a = ends_b[against] == ends_a
            last_a, last_b = np.flatnonzero(closes_a), against[closes_a]
            closes_b = np.zeros(len(b), bool)
            closes_b[last_b] = True
            alone = (np.diff(last_a, prepend=-1) == 1) & (np.diff(last_b, prepend=-1) == 1)
            pair_a, pair_b = a[last_a], b[last_b]
            plain = alone & (same[pair_a] == pair_b)
            # Both sides of a group follow each other.
            order = np.zeros(len(a) + len(b), np.int64)
            before = np.concatenate([[0], last_b + 1])
            order[np.arange(len(a)) + before[np.cumsum(closes_a) - closes_a]] = a + many_a * closes_a
            order[np.arange(len(b)) + (last_a + 1)[np.cumsum(closes_b) - closes_b]] = 2 * many_a + b + many_b * closes_b
            n_a, n_b = (np.fromiter(map(len, x), np.int64, len(x)) for x in (ids_a, ids_b))
            upto = np.searchsorted(last_a, np.cumsum(n_a) - 1, "right")
            tokens, out, start, first = order.tolist(), [], 0, 0
            for stop, last in zip(np.cumsum(n_a + n_b).tolist(), upto.tolist()):
                text = b"".join([written[i] for i in tokens[start:stop]])[:-1]
                own = plain[first:last]
                out.append((last - first, sha256(text).hexdigest(), pair_a[first:last][own],
                            (pair_a * many_b + pair_b)[first:last][~own] if not own.all() else pair_a[:0]))
                start, first = stop, last
            return n_a.tolist(), n_b.tolist(), out

        return groups


def align_tokens(docs: DataFrame, a: Vocabulary, b: Vocabulary, text: str = "text") -> DataFrame:
    """The columns of docs but for its text, and how the tokens of a and b divide it.

    Added are n_a and n_b (tokens), n_groups, groups_sha256 (digest of the groups as ``a1,a2|b1;a3|b2``), and
    the pairs of tokens that end together: same_ids holds the a of those that are alone in their group
    and have equal bytes, other_pairs a times the size of b's vocabulary plus b for all others.  Each group
    has one such pair, its last tokens.  A text that is null or empty, or that one of the vocabularies does
    not give back byte by byte after a space, has no tokens and an empty digest.  A text is always aligned
    as a whole.  Columns with the added names are replaced.
    """
    kept = [n for n in docs.columns if n.lower() not in {*_ADDED.names, text.lower()}]
    schema = T.StructType([*(docs.schema[n] for n in kept), *_ADDED])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written_a, written_b = a.written(), b.written()
        encode_a, encode_b = a.encoder(), b.encoder()
        groups = _Cutter(written_a, written_b).prepare()
        for batch in batches:
            # A token takes some hundred bytes while its text is cut, so only a few texts are cut at once.
            for row, part in slices(batch.columns[-1], 1 << 18):
                found_a, found_b = [], []
                for value in part.to_pylist():
                    ids_a, ids_b = (encode_a(value), encode_b(value)) if value else ([], [])
                    spaced = f" {value}".encode() if value else b""
                    if b"".join([written_a[i] for i in ids_a]) != spaced or b"".join([written_b[i] for i in ids_b]) != spaced:
                        ids_a, ids_b = [], []
                    found_a.append(ids_a)
                    found_b.append(ids_b)
                if any(found_a):
                    n_a, n_b, rows = groups(found_a, found_b)
                else:
                    n_a = n_b = [0] * len(part)
                    rows = [(0, "", np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(part)
                numbers, digests, same, other = zip(*rows)
                yield pa.RecordBatch.from_arrays([
                    *(c.slice(row, len(part)) for c in batch.columns[:-1]), pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()),
                    pa.array(numbers, pa.int64()), pa.array([d if n else "" for n, d in zip(numbers, digests)], pa.string()),
                    lists(np.concatenate(same), np.array(list(map(len, same))), pa.int32()),
                    lists(np.concatenate(other), np.array(list(map(len, other))), pa.int64())], names=schema.names)

    return docs.select(*(f"`{n}`" for n in kept), F.col(text).cast("string").alias("_text")).mapInArrow(run, schema)


def _link_parts(batches: Iterator[pa.RecordBatch], size: int = 1 << 18) -> Iterator[pa.RecordBatch]:
    """The rows in parts with about size links each (one row at least); the last two columns hold the links."""
    for batch in batches:
        ends = sum(c.offsets.to_numpy().astype(np.int64) for c in batch.columns[-2:])
        row = 0
        while row < len(batch):
            stop = max(row + 1, int(np.searchsorted(ends, ends[row] + size, "right")) - 1)
            yield batch.slice(row, stop - row)
            row = stop


def count_links(aligned: DataFrame, a: Vocabulary, b: Vocabulary) -> DataFrame:
    """How often each id of a ends together with each id of b, over all texts: a_id, b_id, links.

    Of two tokens that end together one is the end of the other.  So there are at most as many pairs as
    the tokens of both vocabularies have bytes, however many texts there are.
    """
    same, many_b = same_bytes(a.written(), b.written()), len(b.written())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(ids_a: np.ndarray, ids_b: np.ndarray, links: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (ids_a, ids_b, links)], names=["a_id", "b_id", "links"])

        seen = np.zeros(len(same), np.int64)
        for batch in _link_parts(batches):
            seen += np.bincount(batch.column(0).flatten().to_numpy(), minlength=len(same))
            pairs, links = np.unique(batch.column(1).flatten().to_numpy(), return_counts=True)
            yield rows(pairs // many_b, pairs % many_b, links)
        ids = np.flatnonzero(seen)
        yield rows(ids, same[ids], seen[ids])

    counted = aligned.select("same_ids", "other_pairs").mapInArrow(run, "a_id long, b_id long, links long")
    return counted.groupBy("a_id", "b_id").agg(F.sum("links").alias("links"))


def rate_links(aligned: DataFrame, links: DataFrame, a: Vocabulary, b: Vocabulary) -> DataFrame:
    """Adds to aligned texts how common their links are among all texts, instead of the links themselves.

    n_links is their number, n_best how many are their b id's most frequent ones (ties included), and
    count_sum the sum of their counts.  The table of links is bounded by the vocabularies, so it is sent to
    all tasks.
    """
    table = links.toArrow()
    same, many_b = same_bytes(a.written(), b.written()), len(b.written())
    ids_a, ids_b, counts = (table.column(c).to_numpy() for c in ("a_id", "b_id", "links"))
    best = np.zeros(many_b, np.int64)
    np.maximum.at(best, ids_b, counts)
    order = np.argsort(ids_a * many_b + ids_b)
    shared = aligned.sparkSession.sparkContext.broadcast(
        ((ids_a * many_b + ids_b)[order], counts[order], (counts == best[ids_b])[order]))
    kept = [n for n in aligned.columns if n.lower() not in {"same_ids", "other_pairs", *_RATED.names}]
    schema = T.StructType([*(aligned.schema[n] for n in kept), *_RATED])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, links, top = shared.value

        def sums(column: pa.ListArray, codes: np.ndarray) -> np.ndarray:
            ends = column.offsets.to_numpy().astype(np.int64)
            at = np.searchsorted(pairs, codes)
            totals = np.zeros((2, len(codes) + 1), np.int64)
            if len(codes):
                np.cumsum(np.stack([top[at], links[at]]), axis=1, out=totals[:, 1:])
            return np.stack([np.diff(ends), *np.diff(totals[:, ends - ends[0]], axis=1)])

        for batch in _link_parts(batches):
            plain, others = batch.columns[-2:]
            ids = plain.flatten().to_numpy()
            found = sums(plain, ids * many_b + same[ids]) + sums(others, others.flatten().to_numpy())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], *map(pa.array, found)], names=schema.names)

    return aligned.select(*(f"`{n}`" for n in kept), "same_ids", "other_pairs").mapInArrow(run, schema)
