"""Language identification by prediction by partial matching.

For each language a tree of byte contexts, up to three bytes deep, holds how often each byte followed.
A byte costs the bits that its probability in the longest known context calls for; where it never
followed there, an escape is paid and the next shorter context is asked.  The language whose frozen
counts need the fewest bits for a text is its language.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.frames import with_text_results
from tidewater.llm.sampling import rows_per_label
from tidewater.llm.words import column_bytes, slices

#: Bytes fall into 64 symbols: ASCII letters without case, all other ASCII bytes as one, and the low
#: five bits of the rest, which mostly joins the two cases of a letter.
_BITS = 6
_SYMBOLS = np.array([27 + (b & 31) if b >= 0x80 else ord(chr(b).lower()) - 96 if chr(b).isalpha() else 0
                     for b in range(256)], np.uint32)
UNDETERMINED = "und"
_PREDICTION = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
                            T.StructField("bits_per_byte", T.DoubleType())])


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each byte's symbol behind its three predecessors' in its text, as 24-bit numbers; the texts' bounds."""
    data, ends = column_bytes(texts)
    symbol = _SYMBOLS[data]
    starts = ends[:-1][np.diff(ends) > 0]
    grams, before = symbol.copy(), symbol
    for place in (1, 2, 3):
        shifted = np.zeros_like(before)
        shifted[1:] = before[:-1]
        shifted[starts] = 0
        grams |= shifted << np.uint32(place * _BITS)
        before = shifted
    return grams, ends


@dataclass(frozen=True)
class LanguageModels:
    """Counts of every sequence of four symbols seen in training, one column for each language."""

    languages: list[str]
    grams: np.ndarray
    counts: np.ndarray

    def costs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Rows of known sequences by number, their bits, bits to escape a context, bits after an escape."""
        after = np.full((1, len(self.languages)), float(_BITS), np.float32)  # every symbol alike
        for depth in range(4):
            size = 1 << (_BITS * (depth + 1))
            if depth < 3:
                counts = np.zeros((size, len(self.languages)))
                np.add.at(counts, self.grams & (size - 1), self.counts)
                contexts = np.arange(size) >> _BITS
                shorter = after[np.arange(size) & ((size >> _BITS) - 1)]
            else:
                counts, contexts = self.counts, self.grams >> _BITS
                shorter = after[self.grams & ((size >> _BITS) - 1)]
            total, kinds = (np.zeros((size >> _BITS, len(self.languages))) for _ in range(2))
            np.add.at(total, contexts, counts)
            np.add.at(kinds, contexts, counts > 0)
            with np.errstate(divide="ignore", invalid="ignore"):
                escape = np.where(total > 0, np.log2(total + kinds) - np.log2(kinds), 0).astype(np.float32)
                seen = np.log2(total + kinds)[contexts] - np.log2(counts)
            bits = np.where(counts > 0, seen, escape[contexts] + shorter).astype(np.float32)
            if depth < 3:
                after = bits
        known = np.zeros(1 << (4 * _BITS), np.int32)
        known[self.grams] = np.arange(1, len(self.grams) + 1)
        return known, np.concatenate([np.zeros((1, len(self.languages)), np.float32), bits]), escape, after


def fit_languages(docs: DataFrame, docs_per_language: int = 2000) -> LanguageModels:
    """Models for the values of lang, from the whole texts of about docs_per_language rows of each.

    Rows without text or lang are left out; repeated rows count again.  Where none is left there are no
    languages, and every text is undetermined.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column(1).to_pylist(), object)
            for lang in sorted(set(langs)):
                for _, part in slices(batch.column(0).filter(pa.array(langs == lang))):
                    grams, counts = np.unique(_grams(part)[0], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(grams), pa.string()), pa.array(grams.astype(np.int32)), pa.array(counts)],
                        names=["lang", "gram", "n"])

    rows = docs.select(F.col("text").cast("string"), F.col("lang").cast("string"), "doc_id").where("text is not null")
    sample = rows_per_label(rows, "lang", "doc_id", docs_per_language).select("text", "lang")
    found = sample.mapInArrow(counted, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    table = found.toPandas()
    if table.empty:
        return LanguageModels([], np.zeros(0, np.int32), np.zeros((0, 0)))
    languages, column = np.unique(table["lang"].to_numpy(str), return_inverse=True)
    grams, row = np.unique(table["gram"].to_numpy(), return_inverse=True)
    counts = np.zeros((len(grams), len(languages)))
    counts[row, column] = table["n"].to_numpy()
    return LanguageModels(languages.tolist(), grams, counts)


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Adds lang_pred, score (probability among the models' languages) and bits_per_byte to docs.

    Only text is read, and all of it.  Null texts, texts without any letter and, where the models know no
    language, all texts get the language "und", score 0 and no bits_per_byte.  Of languages that need the same bits the first by name
    wins.  Columns with the added names are replaced.
    """
    def compute() -> Callable[[pa.Array], list[pa.Array]]:
        if not models.languages:
            return lambda texts: [pa.array([UNDETERMINED] * len(texts), pa.string()), pa.array(np.zeros(len(texts))),
                                  pa.nulls(len(texts), pa.float64())]
        known, bits, escape, after = models.costs()
        names = [*models.languages, UNDETERMINED]

        def results(texts: pa.Array) -> list[pa.Array]:
            chosen, scores, densities = [], [], []
            for _, part in slices(texts, 1 << 20):
                grams, ends = _grams(part)
                at = known[grams]
                cost = bits[at]
                new = np.flatnonzero(at == 0)
                cost[new] = escape[grams[new] >> _BITS] + after[grams[new] & ((1 << (3 * _BITS)) - 1)]
                total = np.zeros((len(part), len(models.languages)))
                filled = np.diff(ends) > 0
                if filled.any():
                    total[filled] = np.add.reduceat(cost, ends[:-1][filled], axis=0, dtype=np.float64)
                letters = np.zeros(len(grams) + 1, np.int64)
                np.cumsum((grams & 63 > 0) & (grams & 63 < 27), out=letters[1:])
                spoken = letters[ends[1:]] > letters[ends[:-1]]
                for row in np.flatnonzero(filled & ~spoken):
                    spoken[row] = any(c.isalpha() for c in part[row].as_py())
                best = total.min(axis=1)
                chosen.append(np.where(spoken, total.argmin(axis=1), len(models.languages)))
                scores.append(np.where(spoken, 1 / np.exp2(np.maximum(best[:, None] - total, -1000)).sum(axis=1), 0))
                densities.append(np.where(spoken, best / np.maximum(np.diff(ends), 1), np.nan))
            if not chosen:
                return [pa.array([], f) for f in (pa.string(), pa.float64(), pa.float64())]
            density = np.concatenate(densities)
            return [pa.array([names[i] for i in np.concatenate(chosen)], pa.string()), pa.array(np.concatenate(scores)),
                    pa.array(density, mask=np.isnan(density))]

        return results

    return with_text_results(docs, "text", _PREDICTION, compute)
