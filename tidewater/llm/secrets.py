"""Passwords, tokens and keys in texts: fixed patterns, and a linear-chain conditional random field."""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.frames import with_text_results
from tidewater.llm.sampling import rows_per_label

KINDS = ("assign", "access", "hex", "tagged")
_KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_TOKEN = re.compile(r"[\w+/-]+|[^\s\w]")
#: Words that announce a secret in made-up examples.
_CUES = ("password", "passwd", "pwd", "pass", "passphrase", "passcode", "pin", "secret", "token", "key", "apikey", "credential",
         "credentials", "login", "auth")
_AROUND = 8  # tokens decoded on either side of a likely secret
_WINDOW = 24  # tokens of a training window
_REMEMBERED = 500_000  # distinct tokens whose scores a task keeps
_SPAN = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                      T.StructField("stop", T.IntegerType())])
_RESULT = T.StructType([T.StructField("secrets", T.ArrayType(_SPAN))])
_TAGS = 3  # outside, begin, inside


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans that the fixed patterns find, by kind."""
    folded = text.lower() if text.isascii() else text.casefold()
    found = []
    if any(k in folded for k in _KEYWORDS):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    return found + [("hex", *m.span()) for m in _HEX.finditer(text)]


def _shape(token: str) -> str:
    """Character classes in order, repeated ones once, with the length in steps."""
    kinds = re.sub(r"(.)\1+", r"\1", "".join(
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else c if len(token) == 1 else "-" for c in token[:40]))
    return f"{kinds if len(kinds) < 6 else 'mixed'}{min(len(token) // 6, 4)}"


def _names(token: str) -> list[str]:
    """Features that a token gives to itself, then to the first, second and third token behind it and to the one before it."""
    word = token.lower() if len(token) < 16 else "#"
    return [f"s{_shape(token)}", *(f"{place}{word}" for place in "123n")]


class _Scores(dict):
    """Numbers of the tokens met so far; row n of ``parts`` has what token n adds to its own and its neighbours' scores."""

    def __init__(self, tagger: SecretTagger):
        super().__init__()
        self.tagger, self.parts, self.digits = tagger, np.zeros((1 << 12, 5, 2), np.float32), np.zeros(1 << 12, bool)

    def __missing__(self, token: str) -> int:
        number = len(self)
        if number == len(self.parts):
            self.parts, self.digits = (np.concatenate([x, np.zeros_like(x)]) for x in (self.parts, self.digits))
        self.parts[number] = [self.tagger.weights.get(name, (0.0, 0.0)) for name in _names(token)]
        self.digits[number] = any(c.isdigit() for c in token)
        self[token] = number
        return number

    def of(self, tokens: list[str]) -> np.ndarray:
        """How much better begin and inside fit each token than outside does."""
        if len(self) > _REMEMBERED:
            self.clear()
        numbers = np.fromiter(map(self.__getitem__, tokens), np.int64, len(tokens))
        parts = self.parts.take(numbers, axis=0)
        scores = parts[:, 0] + np.float32(self.tagger.weights[_file_feature(self.digits.take(numbers))])
        for back in (1, 2, 3):
            scores[back:] += parts[:-back, back]
        scores[:-1] += parts[1:, 4]
        return scores


def _file_feature(digits: np.ndarray) -> str:
    """Whether more than a tenth of a text's tokens have digits."""
    return f"f{int(digits.mean() > 0.1)}"


@dataclass(frozen=True)
class SecretTagger:
    """A linear-chain conditional random field: weights of begin and inside by feature, and of each tag behind another.

    Outside has weight 0 everywhere."""

    weights: dict[str, tuple[float, float]]
    transition: np.ndarray

    def tags(self, scores: np.ndarray) -> list[int]:
        """The most probable tags of tokens between outside ones, by Viterbi's algorithm."""
        step = self.transition.tolist()
        best, back = [0.0, -1e9, -1e9], []
        for begin, inside in scores.tolist():
            froms = [max(range(_TAGS), key=lambda a, b=b: best[a] + step[a][b]) for b in range(_TAGS)]
            best = [best[a] + step[a][b] + s for b, (a, s) in enumerate(zip(froms, (0.0, begin, inside)))]
            back.append(froms)
        tag = max(range(_TAGS), key=lambda b: best[b] + step[b][0])
        path = []
        for froms in reversed(back):
            path.append(tag)
            tag = froms[tag]
        return path[::-1]

    def spans(self, text: str, known: _Scores) -> list[tuple[str, int, int]]:
        """Stretches tagged as secrets.

        Every token is scored.  Tags are then decoded in windows around those that could gain by not being
        outside; windows that overlap are one."""
        tokens = _TOKEN.findall(text)
        if not tokens or not self.weights:
            return []
        scores = known.of(tokens)
        gain = 2 * max(0.0, float((self.transition - self.transition[0, 0]).max()))
        hopeful = np.flatnonzero(scores.max(axis=1) + gain > 0)
        if not len(hopeful):
            return []
        places = [m.span() for m in _TOKEN.finditer(text)]
        found, breaks = [], np.flatnonzero(np.diff(hopeful) > 2 * _AROUND) + 1
        for group in np.split(hopeful, breaks):
            start = max(0, int(group[0]) - _AROUND)
            for i, tag in enumerate(self.tags(scores[start:int(group[-1]) + _AROUND + 1]), start):
                if tag == 1:
                    found.append(("tagged", *places[i]))
                elif tag == 2:
                    found[-1] = ("tagged", found[-1][1], places[i][1])
        return found


def _made_up_value(rng: random.Random, words: list[str]) -> str:
    """An invented secret: a word with digits, words joined by hyphens, or random characters."""
    word = rng.choice(words)
    kind = rng.randrange(4)
    if kind == 0:
        return f"{rng.choice([word, word.capitalize()])}{rng.randrange(10 ** rng.randint(1, 4))}"
    if kind == 1:
        return "-".join(rng.choice(words) for _ in range(rng.randint(3, 5)))
    letters = string.ascii_letters + string.digits if kind == 2 else string.ascii_lowercase + string.digits
    return "".join(rng.choice(letters) for _ in range(rng.randint(8, 40)))


def _insertion(rng: random.Random, words: list[str]) -> list[tuple[str, bool]]:
    """Parts of a phrase to put into ordinary text, each with whether it is secret; half of the phrases hold none."""
    cue, link = rng.choice(_CUES), rng.choice([[":"], ["="], ["is"], [":", '"'], ["=", '"'], ["=", "'"], []])
    kind = rng.randrange(8)
    if kind < 3:
        value = (_made_up_value(rng, words), True)
    elif kind == 3:  # no keyword: only long random values are secret by themselves
        return [("".join(rng.choice(string.ascii_letters + string.digits) for _ in range(rng.randint(24, 44))), True)]
    elif kind < 6:  # a keyword in ordinary use
        value = (rng.choice(words), False)
    else:  # the look of a short secret in ordinary use
        return [(rng.choice([f"{rng.choice(words)}{rng.randrange(100)}", "-".join(rng.choice(words) for _ in range(rng.randint(2, 4)))]), False)]
    return [(cue, False), *((x, False) for x in link), value, *((x, False) for x in link if x in "\"'")]


def _windows(text: str, rng: random.Random) -> list[tuple[list[str], list[int], str]]:
    """Training windows of a text: tokens, their tags and the text's own feature."""
    known = [m.span(2) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6] + [(a, b) for k, a, b in pattern_spans(text) if k != "assign"]
    marked = [(m[0], any(a <= m.start() < b for a, b in known)) for m in _TOKEN.finditer(text)]
    words = [t for t, _ in marked if t.isalpha() and 3 <= len(t) <= 9] or ["word"]
    digits = np.array([any(c.isdigit() for c in t) for t, _ in marked] or [False])
    out = []
    for start in range(0, len(marked), _WINDOW):
        part = marked[start:start + _WINDOW]
        # Tokens that look secret but match no pattern are no counterexamples.
        part = [x for x in part if x[1] or not (len(x[0]) >= 16 and re.search("[0-9]", x[0]) and re.search("[A-Za-z]", x[0]))]
        if rng.random() < 0.8:
            at = rng.randrange(len(part) + 1)
            part[at:at] = [(t, secret) for piece, secret in _insertion(rng, words) for t in _TOKEN.findall(piece)]
        part = (part + [("", False)] * _WINDOW)[:_WINDOW]
        tags = [0 if not s else 2 if i and part[i - 1][1] else 1 for i, (_, s) in enumerate(part)]
        out.append(([t for t, _ in part], tags, _file_feature(digits)))
    return out


def _learn(features: np.ndarray, tags: np.ndarray, size: int, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights that make the tags of all windows most probable, by forward and backward sums and adaptive steps."""
    weights, step = np.zeros((size, _TAGS)), np.zeros((_TAGS, _TAGS))
    squares = [np.full_like(weights, 1e-2), np.full_like(step, 1e-2)]
    never = np.zeros_like(step)
    never[0, 2] = -30  # no inside without a begin
    gold, n, length = np.eye(_TAGS)[tags], *tags.shape
    seen = np.einsum("nia,nib->ab", gold[:, :-1], gold[:, 1:])
    for _ in range(rounds):
        scores, transition = weights[features].sum(axis=2), step + never
        ahead, behind = np.zeros((length, n, _TAGS)), np.zeros((length, n, _TAGS))
        ahead[0] = scores[:, 0] + transition[0]
        for i in range(1, length):
            ahead[i] = np.logaddexp.reduce(ahead[i - 1][:, :, None] + transition, axis=1) + scores[:, i]
        for i in range(length - 2, -1, -1):
            behind[i] = np.logaddexp.reduce(transition + (scores[:, i + 1] + behind[i + 1])[:, None, :], axis=2)
        total = np.logaddexp.reduce(ahead[-1], axis=1)
        gap = gold - np.exp(ahead + behind - total[:, None]).transpose(1, 0, 2)
        pairs = sum(np.exp(ahead[i][:, :, None] + transition + (scores[:, i + 1] + behind[i + 1])[:, None, :] - total[:, None, None]).sum(axis=0)
                    for i in range(length - 1))
        flat = features.reshape(-1)
        slopes = [np.stack([np.bincount(flat, np.repeat(gap[:, :, t].reshape(-1), features.shape[2]), size) for t in range(_TAGS)], axis=1)
                  - 0.02 * weights, seen - pairs - 0.02 * step]
        for value, slope, square in zip((weights, step), slopes, squares):
            slope[..., 0] *= value is step  # outside keeps weight 0
            square += slope ** 2
            value += 0.5 * slope / np.sqrt(square)
        weights[0] = 0
    return weights, step + never


def fit_tagger(docs: DataFrame, texts: int = 800, characters: int = 1000, rounds: int = 40) -> SecretTagger:
    """A tagger learnt from pieces of about ``texts`` documents, each of at most ``characters``.

    What the fixed patterns find there serves as examples.  More are made by putting invented secrets into the
    texts, with other keywords or none, and as many harmless phrases that look alike; so the tagger knows secrets
    by shape and surroundings where no pattern fits.  Without any text nothing is tagged.
    """
    size = F.greatest(F.length("text") - characters, F.lit(0)) + 1
    piece = F.substr(F.col("text"), (F.pmod(F.xxhash64("doc_id"), size) + 1).cast("int"), F.lit(characters))
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text")).where("text is not null").withColumn("any", F.lit(1))
    rng = random.Random(0)
    pieces = sorted(r.piece for r in rows_per_label(rows, "any", "doc_id", texts).select(piece.alias("piece")).collect())
    windows = [w for text in pieces for w in _windows(text, rng)]
    if not windows:
        return SecretTagger({}, np.zeros((_TAGS, _TAGS)))
    per_token = {t: _names(t) for tokens, _, _ in windows for t in tokens if t}
    common = Counter(name for tokens, _, _ in windows for t in tokens if t for name in per_token[t])
    number = {name: i for i, name in enumerate(sorted(n for n, seen in common.items() if seen >= 5), 1)}
    number |= {"f0": len(number) + 1, "f1": len(number) + 2}
    features = np.zeros((len(windows), _WINDOW, 6), np.int64)
    for w, (tokens, _, file) in enumerate(windows):
        for i, token in enumerate(tokens):
            features[w, i, 5] = number[file]
            for k, (name, at) in enumerate(zip(per_token.get(token, []), (i, i + 1, i + 2, i + 3, i - 1))):
                if 0 <= at < _WINDOW:
                    features[w, at, k] = number.get(name, 0)
    weights, transition = _learn(features, np.array([t for _, t, _ in windows]), len(number) + 1, rounds)
    return SecretTagger({name: (float(weights[i, 1]), float(weights[i, 2])) for name, i in number.items()}, transition)


def find_secrets(docs: DataFrame, tagger: SecretTagger) -> DataFrame:
    """Adds secrets to docs: kind, start and stop (code points, end exclusive) of each span, in order.

    Kinds are assign (a value given to a password, token or key), access (access key ids), hex (long
    hexadecimal numbers) and tagged (found by the tagger, where no other span overlaps).  Null texts
    count as empty.  A column named secrets is replaced.
    """
    def compute() -> Callable[[pa.Array], list[pa.Array]]:
        known = _Scores(tagger)

        def spans(text: str) -> list[dict[str, object]]:
            found = pattern_spans(text)
            found += [x for x in tagger.spans(text, known) if not any(x[1] < b and a < x[2] for _, a, b in found)]
            found.sort(key=lambda x: (x[1], KINDS.index(x[0])))
            return [{"kind": k, "start": a, "stop": b} for k, a, b in found]

        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())]))
        return lambda texts: [pa.array([spans(t.as_py() or "") for t in texts], kind)]

    return with_text_results(docs, "text", _RESULT, compute)


def without_secrets(docs: DataFrame, tagger: SecretTagger, mark: str = "[secret]") -> DataFrame:
    """The documents with every secret replaced by a mark; all else, and other texts, stay as they are."""
    found = find_secrets(docs.withColumn("_row", F.struct(*(f"`{c}`" for c in docs.columns))), tagger)

    cut = F.aggregate("secrets", F.struct(F.lit("").alias("text"), F.lit(0).alias("upto")), lambda done, x: F.struct(
        F.when(x["start"] >= done["upto"], F.concat(done["text"], F.substr(
            F.col("text"), done["upto"] + 1, x["start"] - done["upto"]), F.lit(mark))).otherwise(done["text"]).alias("text"),
        F.greatest(done["upto"], x["stop"]).alias("upto")))
    masked = F.when(F.size("secrets") > 0, F.concat(cut["text"], F.substr(F.col("text"), cut["upto"] + 1))).otherwise(F.col("text"))
    return found.withColumn("_text", masked).select(
        *(F.col("_text").alias("text") if c == "text" else F.col(f"_row.`{c}`") for c in docs.columns))
