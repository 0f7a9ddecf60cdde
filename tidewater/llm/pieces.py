"""Encoding of texts into the pieces of a vocabulary file, and back.

The pieces of a text are those with the greatest sum of scores.  Texts are cut into chunks.  What a
chunk adds is a matrix: the best score for each place where the last piece before it ends and each
place where its own last piece ends.  Such matrices combine in any grouping, by sums and maxima, which
gives the places at all cuts; every chunk is then encoded by itself.

Scores are multiples of a power of two, so that their sums are exact in any grouping.  Ways to cut a text
that score alike are told apart by a small fixed amount for each place in a word.  The ids are therefore
the same for every chunk size.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import reduce
from itertools import chain, cycle
from math import log

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.frames import lists, other_columns, stored, with_text_results

CHUNK = 1 << 16
#: No piece has a space behind another character or any line break, so no piece crosses these places.
_UNIT = re.compile(r" +[^ \n]*|[^ \n]+|\n")
_NEVER = -1e18
#: The unit of scores; sums of 2**16 characters stay exact.
_STEP = 2.0 ** -31
#: What it costs to end a piece at a place in a word, by far less than pieces differ; used again from the start behind the last.
_TIES = (np.random.default_rng(11).integers(0, 1 << 19, 65_537) * -_STEP).tolist()
#: Neighbouring matrices combined in one task.
_FAN = 16
_CHUNKS = "key string, n int, unit int, last boolean, text string"
_CHUNK_ROW = pa.schema([("key", pa.string()), ("n", pa.int32()), ("unit", pa.int32()), ("last", pa.bool_()), ("text", pa.string())])
_MATRICES = "key string, n int, matrix array<double>"
_CROSSINGS = "key string, n int, first int, after int, rest array<double>"
_IDS = T.StructType([T.StructField("token_ids", T.ArrayType(T.IntegerType()))])


@dataclass(frozen=True)
class Vocabulary:
    """Pieces as written in texts with their ids and scores, and the ids of single bytes."""

    ids: dict[str, int]
    scores: dict[str, float]
    bytes_ids: list[int]
    longest: int = field(init=False)
    #: Scores of pieces and of everything a piece begins with; the latter are never reached by themselves.
    begun: dict[str, float] = field(init=False)
    #: The score of a character written as bytes, below that of any piece.
    as_bytes: float = field(init=False)

    def __post_init__(self) -> None:
        object.__setattr__(self, "longest", max(map(len, self.scores)))
        begun = {x[:n]: _NEVER for x in self.scores for n in range(1, len(x))}
        object.__setattr__(self, "begun", begun | self.scores)
        object.__setattr__(self, "as_bytes", _exact(-2 * log(len(self.scores) + 2) - 10))

    def ahead(self, text: str, start: int, last: int, unit: int = 0) -> tuple[list[float], list[int]]:
        """Best scores from start to every place, and where the last piece starts; pieces start before last.

        The word that start lies in begins at unit, which is negative if it does so before the text.
        """
        best, back = [_NEVER] * (len(text) + 1), [0] * (len(text) + 1)
        best[start] = 0.0
        begun, end = self.begun.get, len(text) + 1
        place = (start - unit) % len(_TIES)
        for i, tie in zip(range(start, last), chain(_TIES[place:place + last - start], cycle(_TIES))):
            before = best[i]
            if before > _NEVER:
                before += tie
                for stop in range(i + 1, end):
                    score = begun(text[i:stop])
                    if score is None:
                        break
                    if before + score > best[stop]:
                        best[stop], back[stop] = before + score, i
                if text[i] not in self.scores and before + self.as_bytes > best[i + 1]:
                    best[i + 1], back[i + 1] = before + self.as_bytes, i
        return best, back

    def _whole(self, text: str) -> list[int]:
        """Where the last piece starts for every place of a whole word, as ``ahead`` gives it.

        From the start of a word every place can be reached, so less is to be tested."""
        end = len(text) + 1
        best, back = [_NEVER] * end, [0] * end
        best[0] = 0.0
        begun, as_bytes = self.begun.get, self.as_bytes
        for i, tie in enumerate(_TIES[:end - 1]):
            before = best[i] + tie
            score = begun(text[i])
            following = i + 1
            if score is None or score == _NEVER:
                if before + as_bytes > best[following]:
                    best[following], back[following] = before + as_bytes, i
                if score is None:
                    continue
            elif before + score > best[following]:
                best[following], back[following] = before + score, i
            for stop in range(i + 2, end):
                score = begun(text[i:stop])
                if score is None:
                    break
                score += before
                if score > best[stop]:
                    best[stop], back[stop] = score, i
        return back

    def encode(self, text: str, start: int = 0, stop: int | None = None, unit: int = 0) -> list[int]:
        """Ids of the best pieces from start to stop, within a word that begins at unit."""
        stop = len(text) if stop is None else stop
        whole = start == unit == 0 and stop == len(text) <= len(_TIES)
        back = self._whole(text) if whole else self.ahead(text[:stop], start, stop, unit)[1]
        out: list[int] = []
        while stop > start:
            piece = text[back[stop]:stop]
            number = self.ids.get(piece)
            out += [number] if number is not None else [self.bytes_ids[b] for b in reversed(piece.encode())]
            stop = back[stop]
        return out[::-1]


def _exact(score: float) -> float:
    return round(score / _STEP) * _STEP


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """The vocabulary of a SentencePiece file; by default piece_bpe_32k.model in the folder TOKENIZER_DIR.

    Such a file ranks its pieces; the score of a piece is the logarithm of its share when frequencies
    fall with the rank.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    size = model.get_piece_size()
    plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    texts = {model.id_to_piece(i).replace("▁", " "): i for i in plain}
    crossing = [x for x in texts if re.search(r"[^ ] |\n.|.\n", x)]
    if crossing:
        raise ValueError(f"pieces may not go on after a word's end: {crossing[:3]}")
    return Vocabulary(texts, {x: _exact(-log(2 - model.get_score(i))) for x, i in texts.items()},
                      [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])


def _unit_encoder(vocabulary: Vocabulary) -> Callable[[str], bytes]:
    """Ids of the units of a text, as 32-bit numbers in a row; those of frequent units are remembered."""
    known: dict[str, bytes] = {}

    def encoded(unit: str) -> bytes:
        found = known.get(unit)
        if found is None:
            if len(known) >= 400_000:
                known.clear()
            found = known[unit] = array("i", vocabulary.encode(unit)).tobytes()
        return found

    return lambda text: b"".join(map(encoded, _UNIT.findall(text)))


def unit_start(text: str, at: int) -> int:
    """Where the unit begins that the character at a place belongs to."""
    if text[at] == "\n":
        return at
    if text[at] != " ":
        at = max(text.rfind(" ", 0, at), text.rfind("\n", 0, at)) + 1
    while at and text[at - 1] == " ":
        at -= 1
    return at


def transfer(vocabulary: Vocabulary, text: str, size: int, last: bool, unit: int = 0) -> np.ndarray:
    """Best scores from each place where an earlier piece may end to each place where the chunk's may.

    The chunk is the first size characters of text; what follows them is what its last piece may cover.
    Its first word begins at unit, which is negative if it does so in an earlier chunk.
    """
    wide = vocabulary.longest
    out = np.full((wide, wide), _NEVER)
    cuts = [m.start() for m in _UNIT.finditer(text[:size])][1:]
    first, final = (cuts[0], cuts[-1]) if cuts else (size, 0)
    ends = np.array(vocabulary.ahead(text, final, size, final)[0][size:size + wide] if cuts else [])
    middle = sum(vocabulary.ahead(m[0], 0, len(m[0]))[0][-1] for m in _UNIT.finditer(text[first:final])) if cuts else 0
    for start in range(min(wide, first + 1, size + 1)):
        if cuts:
            row = vocabulary.ahead(text[:first], start, first, unit)[0][first] + middle + ends
        else:
            row = np.array(vocabulary.ahead(text, start, size, unit)[0][size:size + wide])
        out[start, :len(row)] = np.maximum(row, _NEVER)
    if last:
        out[:, 1:] = _NEVER
    return out


def combine(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The matrix of two chunks in a row."""
    return np.maximum((one[:, :, None] + other[None]).max(axis=1), _NEVER)


def places(matrices: list[np.ndarray], first: int = 0, rest: np.ndarray | None = None) -> tuple[list[int], list[np.ndarray]]:
    """Where the best pieces cross the start of each chunk and the end of the last, and the best scores behind each chunk.

    Pieces cross the first start at first; rest holds the best scores of what follows the last chunk, by the
    place where its end is crossed.  By default nothing follows.
    """
    after = [np.where(np.arange(len(matrices[0])) == 0, 0.0, _NEVER) if rest is None else rest]
    for matrix in reversed(matrices):
        best = (matrix + after[-1][None]).max(axis=1)
        after.append(np.maximum(best - best.max(), _NEVER))
    after.reverse()
    out = [first]
    for matrix, behind in zip(matrices, after[1:]):
        out.append(int((matrix[out[-1]] + behind).argmax()))
    return out, after[1:]


def encode_pieces(docs: DataFrame, vocabulary: Vocabulary, chunk: int = CHUNK) -> DataFrame:
    """Adds token_ids to docs: the pieces with the greatest sum of scores for the whole text.

    A space is put before the text, as the vocabulary expects.  Characters without a piece become their
    bytes.  Null texts have null ids and empty ones a single space's.  Texts longer than chunk are encoded
    in chunks by several tasks, with the same ids.  A column named token_ids is replaced.
    """
    chunk = max(chunk, vocabulary.longest)  # so that a piece crosses one cut at most
    docs = docs.drop("token_ids")
    long = F.coalesce(F.length(F.col("text").cast("string")) > chunk, F.lit(False))

    def compute() -> Callable[[pa.Array], list[pa.Array]]:
        encoder = _unit_encoder(vocabulary)

        def results(texts: pa.Array) -> list[pa.Array]:
            found = [b"" if t is None else encoder(f" {t}") for t in texts.to_pylist()]
            ids = lists(np.frombuffer(b"".join(found), np.int32), np.array([len(x) // 4 for x in found]), pa.int32())
            valid = texts.is_valid()
            return [ids if not texts.null_count else pa.array([x if ok else None for x, ok in zip(ids.to_pylist(), valid.to_pylist())], pa.list_(pa.int32()))]

        return results

    return with_text_results(docs.where(~long), "text", _IDS, compute).unionByName(
        _encoded_in_chunks(docs.where(long), vocabulary, chunk))


def _encoded_in_chunks(docs: DataFrame, vocabulary: Vocabulary, chunk: int) -> DataFrame:
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    texts = docs.select(row, F.col("text").cast("string").alias("text")).withColumn("key", F.sha2("text", 256))
    parts = stored(texts.select("key", "text").dropDuplicates(["key"]).mapInArrow(
        lambda batches: _chunks(batches, chunk, vocabulary.longest), _CHUNKS).repartition("key", "n"), "chunks")

    def matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [transfer(vocabulary, t, min(chunk, len(t)), last, unit).ravel()
                    for t, last, unit in zip(*(batch.column(c).to_pylist() for c in ("text", "last", "unit")))]
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("n"), pa.array(rows, pa.list_(pa.float64()))],
                                             names=["key", "n", "matrix"])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _unit_encoder(vocabulary)
        for batch in batches:
            ids = []
            for text, unit, first, after in zip(*(batch.column(c).to_pylist() for c in ("text", "unit", "first", "after"))):
                text = text[:min(chunk, len(text)) + after]
                # What is left of a word from the chunk before; the words behind it are whole.
                begun = max(first, _UNIT.match(text).end() if unit < 0 else 0)
                ids.append(np.array(vocabulary.encode(text, first, begun, unit) + np.frombuffer(encoder(text[begun:]), np.int32).tolist(), np.int32))
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("n"), pa.array(ids, pa.list_(pa.int32()))],
                                             names=["key", "n", "ids"])

    most = parts.agg(F.max("n")).first()[0] or 0
    crossed = _crossings(stored(parts.mapInArrow(matrices, _MATRICES), "matrices"), most + 1)
    ids = parts.join(crossed, ["key", "n"]).select("key", "n", "text", "unit", "first", "after") \
        .mapInArrow(encoded, "key string, n int, ids array<int>") \
        .groupBy("key").agg(F.array_sort(F.collect_list(F.struct("n", "ids"))).alias("rows")) \
        .select("key", F.flatten("rows.ids").alias("token_ids"))
    return texts.join(ids, "key").select("row.*", "token_ids")


def _chunks(batches: Iterator[pa.RecordBatch], chunk: int, longest: int) -> Iterator[pa.RecordBatch]:
    """Each text with a space before it, in chunks that go on as far as a piece may that starts in them."""
    for batch in batches:
        for key, text in zip(batch.column("key").to_pylist(), batch.column("text").to_pylist()):
            text = f" {text}"
            for n, start in enumerate(range(0, len(text), chunk)):
                yield pa.RecordBatch.from_pylist([{
                    "key": key, "n": n, "unit": unit_start(text, start) - start, "last": start + chunk >= len(text),
                    "text": text[start:start + chunk + longest - 1]}], _CHUNK_ROW)


def _crossings(matrices: DataFrame, most: int) -> DataFrame:
    """Where the best pieces cross the start (first) and the end (after) of each chunk of texts with up to most chunks.

    Neighbouring matrices are combined in rounds until one group is left of each text.  The rounds are then
    taken back: what crosses a group, and the best scores behind it, give the same for its members.
    """
    def grouped(level: DataFrame) -> DataFrame:
        return level.groupBy("key", F.floor(F.col("n") / _FAN).cast("int").alias("group")).agg(
            F.array_sort(F.collect_list(F.struct("n", "matrix"))).alias("rows"))

    def square(rows: list[dict]) -> list[np.ndarray]:
        return [np.reshape(r["matrix"], (int(len(r["matrix"]) ** 0.5), -1)) for r in rows]

    def combined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [reduce(combine, square(rows)) for rows in batch.column("rows").to_pylist()]
            found = [np.maximum(m - m.max(), _NEVER).ravel() for m in found]
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("group"), pa.array(found, pa.list_(pa.float64()))],
                                             names=["key", "n", "matrix"])

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                at, rests = places(square(r["rows"]), r["first"] or 0, None if r["rest"] is None else np.array(r["rest"]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r["key"]] * len(rests)), pa.array([x["n"] for x in r["rows"]], pa.int32()), pa.array(at[:-1], pa.int32()),
                     pa.array(at[1:], pa.int32()), pa.array(rests, pa.list_(pa.float64()))], names=["key", "n", "first", "after", "rest"])

    levels = [grouped(matrices)]
    while most > _FAN:
        levels.append(grouped(levels[-1].mapInArrow(combined, _MATRICES)))
        most = -(-most // _FAN)
    found = levels.pop().withColumn("first", F.lit(0)).withColumn("rest", F.lit(None).cast("array<double>"))
    crossed = found.mapInArrow(members, _CROSSINGS)
    for level in reversed(levels):
        crossed = level.join(crossed.select("key", F.col("n").alias("group"), "first", "rest"), ["key", "group"]).mapInArrow(members, _CROSSINGS)
    return crossed.drop("rest")


def decode_pieces(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Adds decoded_text: the text that token_ids stand for; null where they are.

    Ids that are no piece or byte of the vocabulary add nothing, and bytes that form no character become
    replacement characters.  A column named decoded_text is replaced.
    """
    kept = other_columns(encoded, ["decoded_text"])
    schema = T.StructType([*(encoded.schema[c] for c in kept), T.StructField("decoded_text", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = max(*vocabulary.ids.values(), *vocabulary.bytes_ids) + 1
        written = [b""] * size
        for text, number in vocabulary.ids.items():
            written[number] = text.encode()
        for value, number in enumerate(vocabulary.bytes_ids):
            written[number] = bytes([value])
        for batch in batches:
            column = batch.column("token_ids")
            values, ends = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
            texts = [b"".join([written[i] for i in values[a:b].tolist() if 0 <= i < size])[1:].decode(errors="replace") if ok else None
                     for a, b, ok in zip(ends[:-1], ends[1:], column.is_valid().to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=schema.names)

    return encoded.select(*(f"`{c}`" for c in kept)).mapInArrow(run, schema)
