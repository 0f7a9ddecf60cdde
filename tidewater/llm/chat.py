"""Conversations as token sequences for training a chat model, and back.

A turn reads "### role: text</turn>" and a line break.  The three control strings are reserved ids; role
and text are encoded by themselves, so no token spans a border.  Where role or text contain a control
string, a backslash goes before it, and every backslash is doubled.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.frames import lists

OPEN, AFTER_ROLE, CLOSE = "### ", ": ", "</turn>\n"
_CONTROL = re.compile(r"###|</turn>|: ")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
#: How the vocabulary's texts are split before encoding.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_TURNS = "conv_id long, turn long, nth int, token_ids array<int>, loss_mask array<boolean>"
_DIGEST = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
           "formatted_chars long, n_tokens long, loss_tokens long")


def escape(text: str) -> str:
    return _CONTROL.sub(lambda m: "\\" + m[0], text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """A vocabulary of byte sequences; by default byte_bpe_50k.tiktoken in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}


def _encoding(ranks: dict[bytes, int]) -> tuple[tiktoken.Encoding, dict[str, int]]:
    """The encoding with ids after all others for the control strings."""
    reserved = {x: max(ranks.values()) + 1 + i for i, x in enumerate((OPEN, AFTER_ROLE, CLOSE))}
    return tiktoken.Encoding("chat", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens=reserved), reserved


def format_conversations(turns: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """The token ids of each turn, and which of them a model should learn to write.

    Returns conv_id, turn, nth (place in the conversation, from 1), token_ids and loss_mask; a conversation
    is its turns by nth, joined.  The mask covers the texts of the role assistant.  Null roles and texts
    count as empty.  Turns with one number follow each other by role and text, those without one come
    first, and repeated rows are turns of their own; rows without a conv_id form one conversation.
    Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, reserved = _encoding(ranks)
        for batch in batches:
            ids, sizes, changes = [], [], []
            for role, text in zip(batch.column("role").to_pylist(), batch.column("text").to_pylist()):
                head = [reserved[OPEN], *encoding.encode_ordinary(escape(role)), reserved[AFTER_ROLE]]
                body = encoding.encode_ordinary(escape(text))
                if role == "assistant":
                    changes += [(len(ids) + len(head), 1), (len(ids) + len(head) + len(body), -1)]
                ids += [*head, *body, reserved[CLOSE]]
                sizes.append(len(head) + len(body) + 1)
            steps = np.zeros(len(ids) + 1, np.int64)
            for place, change in changes:
                steps[place] += change
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("conv_id", "turn", "nth")), lists(np.array(ids, np.int32), np.array(sizes), pa.int32()),
                 lists(np.cumsum(steps[:-1]) > 0, np.array(sizes), pa.bool_())],
                names=["conv_id", "turn", "nth", "token_ids", "loss_mask"])

    text = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), *text)
    nth = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    return rows.withColumn("nth", nth).mapInArrow(run, _TURNS)


class _Reading:
    """What has been read back of one conversation; its text is digested, not kept."""

    def __init__(self, conv_id: int | None) -> None:
        self.conv_id, self.turns, self.chars, self.loss_chars, self.tokens, self.loss_tokens = conv_id, 0, 0, 0, 0, 0
        self.all, self.loss = sha256(), sha256()

    def add(self, ids: np.ndarray, mask: np.ndarray, decode: Callable[[list[int]], str], reserved: dict[str, int]) -> None:
        after_role = int(np.flatnonzero(ids == reserved[AFTER_ROLE])[0])
        role, text = (unescape(decode(x.tolist())) for x in (ids[1:after_role], ids[after_role + 1:-1]))
        learnt = unescape(decode(ids[mask].tolist()))
        self.turns += 1
        self.tokens += len(ids)
        self.loss_tokens += int(mask.sum())
        self.chars += len(decode(ids.tolist()))
        self.loss_chars += len(learnt)
        self.all.update(f"{role}\n{text}\n".encode())
        self.loss.update(learnt.encode())

    def row(self) -> tuple[object, ...]:
        return (self.conv_id, self.turns, self.all.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars,
                self.tokens, self.loss_tokens)


def digest_conversations(formatted: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """One row for each formatted conversation, read back from its tokens turn by turn.

    turns_sha256 covers role, line break, text and line break of every turn; loss_sha256 and loss_chars the
    text under the mask; formatted_chars counts the characters of the formatted conversation.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, reserved = _encoding(ranks)
        now, done = None, []
        for batch in batches:
            for conv_id, ids, mask in zip(batch.column("conv_id").to_pylist(), batch.column("token_ids"), batch.column("loss_mask")):
                if now is None or now.conv_id != conv_id:
                    done += [now.row()] if now else []
                    now = _Reading(conv_id)
                now.add(ids.values.to_numpy(), mask.values.to_numpy(zero_copy_only=False), encoding.decode, reserved)
            yield _rows(done)
            done = []
        if now:
            yield _rows([now.row()])

    def _rows(rows: list[tuple[object, ...]]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
        names = [x.split()[0] for x in _DIGEST.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names=names)

    return formatted.repartition("conv_id").sortWithinPartitions("conv_id", "nth").mapInArrow(run, _DIGEST)
