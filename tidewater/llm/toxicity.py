"""Toxic texts, told by which of two compression dictionaries suits them better.

One zstandard dictionary holds wording typical of toxic texts and the other wording typical of ordinary
ones.  A stretch of toxic text compresses to fewer bytes with the first.  How the differences of a
text's windows become a probability is calibrated on labelled texts that the dictionaries did not use.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.frames import with_text_results
from tidewater.llm.sampling import rows_per_label

WINDOW = 256
_DICTIONARY_BYTES = 16_384
#: Standard errors by which a word must be more frequent in one class to enter its dictionary.
_TYPICAL = 6.0
_WORD = re.compile(r"[^\W\d_]+")
_RESULT = T.StructType([T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())])


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionary contents for ordinary and toxic text, and the weights of a text's differences."""

    dictionaries: tuple[bytes, bytes]
    weights: np.ndarray = field(default_factory=lambda: np.zeros(5))

    def measure(self) -> Callable[[str], list[float]]:
        """A function from a text to the mean, largest and three largest savings of its windows."""
        # The fast strategy with a target length leaves unmatched bytes as they are, so that only matches
        # with a dictionary make one result shorter than the other.
        settings = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_FAST, target_length=1, min_match=5, hash_log=14, window_log=17,
            write_content_size=False, write_checksum=False, write_dict_id=False)
        ordinary, toxic = (zstandard.ZstdCompressor(
            compression_params=settings,
            dict_data=zstandard.ZstdCompressionDict(x, dict_type=zstandard.DICT_TYPE_RAWCONTENT)).compress
            for x in self.dictionaries)

        def savings(text: str) -> list[float]:
            data = text.lower().encode()
            parts = [data[i:i + WINDOW] for i in range(0, len(data), WINDOW)] or [b""]
            saved = sorted([len(ordinary(x)) - len(toxic(x)) for x in parts], reverse=True)
            return [1.0, sum(saved) / len(saved), saved[0], sum(saved[:3]) / min(3, len(saved)),
                    sum(x > 2 for x in saved) / len(saved)]

        return savings


def _pieces(text: str) -> set[str]:
    """The words of a text and what they begin with, from four letters on."""
    found = set(_WORD.findall(text.lower()))
    return {f"{w} " for w in found} | {w[:n] for w in found for n in range(4, min(len(w), 9) + 1)}


def _dictionaries(texts: list[str], toxic: np.ndarray) -> tuple[bytes, bytes]:
    """Words and beginnings typical of each class, most typical last, where a match costs least."""
    seen = Counter(), Counter()
    for text, label in zip(texts, toxic):
        seen[int(label)].update(_pieces(text))
    sizes = int((~toxic).sum()), int(toxic.sum())
    out = []
    for own in (0, 1):
        typical = []
        for piece, count in seen[own].items():
            if count >= 5:
                other = seen[1 - own][piece]
                share = (count + other) / len(texts)
                error = np.sqrt(max(share * (1 - share), 1e-9) * (1 / sizes[0] + 1 / sizes[1]))
                if (z := (count / sizes[own] - other / sizes[1 - own]) / error) >= _TYPICAL:
                    typical.append((-z, -len(piece), piece))
        chosen: list[str] = []
        for *_, piece in sorted(typical):
            if not any(piece in x or x.strip() in piece for x in chosen):
                chosen.append(piece)
        out.append("".join(f" {x}" for x in chosen[::-1]).encode()[-_DICTIONARY_BYTES:].rjust(16, b"\0"))
    return out[0], out[1]


def fit_toxicity(docs: DataFrame, labels: DataFrame, texts_per_label: int = 2000) -> ToxicityModel:
    """A model from the whole texts of about texts_per_label documents of each value of labels.toxic.

    Null texts and labels are left out.  Where one of the labels has no text at all, every text gets
    the other one.  The chosen labels are few by texts_per_label, so they go to the texts, which stay where
    they are.
    """
    known = rows_per_label(labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)"),
                           "toxic", "doc_id", texts_per_label)
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text")).where("text is not null") \
        .join(F.broadcast(known), "doc_id").select("text", "toxic", F.expr("pmod(xxhash64(text), 2)").alias("half")).collect()
    rows.sort(key=lambda r: (r.toxic, r.text))
    texts, toxic, half = [r.text for r in rows], np.array([r.toxic == 1 for r in rows]), np.array([r.half for r in rows])
    if not toxic.any() or toxic.all():
        return ToxicityModel((bytes(16), bytes(16)), np.array([20.0 if toxic.any() else -20.0, 0, 0, 0, 0]))
    first = half == 0 if min(np.bincount(toxic[half == 0], minlength=2)) > 0 else np.ones(len(rows), bool)
    model = ToxicityModel(_dictionaries([t for t, x in zip(texts, first) if x], toxic[first]))
    rest = ~first if min(np.bincount(toxic[~first], minlength=2)) > 0 else np.ones(len(rows), bool)
    savings = model.measure()
    return ToxicityModel(model.dictionaries, _logistic(np.array([savings(t) for t, x in zip(texts, rest) if x]), toxic[rest]))


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression with a small penalty, by Newton's method."""
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curvature = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(x.shape[1])
        weights += np.linalg.solve(curvature, x.T @ (y - p) - 0.1 * weights)
    return weights


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Adds score (0 to 1) and predicted (1 from a score of 0.5 on) to docs, from the whole of each text.

    Null texts count as empty; equal texts get equal scores; columns with the added names are replaced.
    """
    def compute() -> Callable[[pa.Array], list[pa.Array]]:
        savings = model.measure()

        def results(texts: pa.Array) -> list[pa.Array]:
            x = np.array([savings(t.as_py() or "") for t in texts]).reshape(-1, len(model.weights))
            scores = 1 / (1 + np.exp(-np.clip(x @ model.weights, -30, 30)))
            return [pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))]

        return results

    return with_text_results(docs, "text", _RESULT, compute)
