"""Conversations as token sequences for training, with a mask of what to learn.

Each turn is a reserved id for its role, the ids of its text and a reserved id for its
end. Texts are encoded by themselves, so no text can contain a reserved id. In the
rendered string a reserved id is a control string; where a text contains one, it is escaped
by a backslash, and backslashes before it are doubled, which can be undone exactly.

Only the texts of the assistant are to be learned. The mask follows from the lengths of
the segments by prefix sums.

Turns are encoded where they are read. Then each conversation streams through one task in
order, turn by turn, and no conversation has to fit into memory. Turns are ordered by
number, role and text; a null text or role is empty. A role other than system, user and
assistant is written out between two reserved ids.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webtables.llm.byte_bpe import Vocabulary, encode

ROLES = {"system": "### System:", "user": "### User:", "assistant": "### Assistant:"}
NAMED, NAME_END, END = "### Role:", "</role>", "</turn>"
#: The control strings in the order of their ids, which follow those of the vocabulary.
CONTROLS = [*ROLES.values(), NAMED, NAME_END, END]

_ANY = "|".join(map(re.escape, CONTROLS))
_ESCAPED = re.compile(rf"(\\+)({_ANY})")

_TURNS = "conv_id long, turn_no long, start long, input_ids array<int>, loss_mask array<boolean>"
_SUMMARY = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
)


def unescape(text: str) -> str:
    """Undo the escaping of control strings."""
    return _ESCAPED.sub(lambda m: m[1][: (len(m[1]) - 1) // 2] + m[2], text)


def _escaped(column: str) -> Column:
    return F.regexp_replace(F.coalesce(column, F.lit("")), rf"(\\*)({_ANY})", r"$1$1\\$2")


def _in_order(turns: DataFrame, *order: str) -> DataFrame:
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def format_conversations(turns: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """One row per turn of `turns` (conv_id, turn, role, text): its part of the conversation's tokens.

    turn_no counts from 0; start is the place of the turn's first token in the
    conversation; loss_mask is true for the tokens to learn.
    """
    first = len(vocabulary.tokens)
    control = {text: first + i for i, text in enumerate(CONTROLS)}
    roles = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), _escaped("text").alias("text"))
    texts = encode(roles, vocabulary)
    named = texts.select(F.struct("row.conv_id", "row.turn", "row.role", F.col("row.text").alias("own"), "ids").alias("turn"), _escaped("row.role").alias("text"))
    both = encode(named, vocabulary).select(
        F.col("row.turn.conv_id").cast("long").alias("conv_id"),
        F.col("row.turn.turn").alias("turn"),
        F.col("row.turn.role").alias("role"),
        F.col("row.turn.own").alias("text"),
        F.col("row.turn.ids").alias("ids"),
        F.col("ids").alias("name_ids"),
    )

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, number, start = object(), 0, 0
        for batch in batches:
            rows = []
            for conv, role, ids, name in zip(*(batch[c] for c in ("conv_id", "role", "ids", "name_ids")), strict=True):
                conv, role = conv.as_py(), role.as_py()
                if conv != now:
                    now, number, start = conv, 0, 0
                header = [control[ROLES[role]]] if role in ROLES else [control[NAMED], *name.as_py(), control[NAME_END]]
                segments = [np.array(header), ids.values.to_numpy(), np.array([control[END]])]
                edges = np.cumsum([len(s) for s in segments])
                mask = np.zeros(edges[-1], bool)
                mask[edges[0] : edges[1]] = role == "assistant"
                rows.append((conv, number, start, np.concatenate(segments).astype(np.int32), mask))
                number, start = number + 1, start + int(edges[-1])
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.bool_())]
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays(columns, names=["conv_id", "turn_no", "start", "input_ids", "loss_mask"])

    return _in_order(both, "turn", "role", "text").drop("text", "turn").mapInArrow(assemble, _TURNS)


def _reader(tokens: list[bytes]) -> Callable[[np.ndarray], str]:
    table = [*tokens, *(c.encode() for c in CONTROLS)]
    return lambda ids: b"".join(map(table.__getitem__, ids.tolist())).decode()


def summarize_conversations(formatted: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Read formatted conversations back: sizes and digests of their turns and of what is learned.

    turns_sha256 covers role, newline, text and newline of every turn; loss_sha256 and
    loss_chars cover the text under the mask; formatted_chars is the length of the rendered string.
    """
    shared = formatted.sparkSession.sparkContext.broadcast(vocabulary.tokens)
    names = [field.split()[0] for field in _SUMMARY.split(", ")]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_of, first = _reader(shared.value), len(shared.value)
        by_id = {first + CONTROLS.index(text): role for role, text in ROLES.items()}
        name_end = first + CONTROLS.index(NAME_END)
        now, state, done = None, None, []

        def finish() -> None:
            if state:
                done.append((now[0], state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]))

        def pack() -> pa.RecordBatch:
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            batch = pa.RecordBatch.from_arrays([pa.array([r[i] for r in done], k) for i, k in enumerate(kinds)], names=names)
            done.clear()
            return batch

        for batch in batches:
            for conv, ids, mask in zip(batch["conv_id"], batch["input_ids"], batch["loss_mask"], strict=True):
                if now != (conv.as_py(),):
                    finish()
                    now, state = (conv.as_py(),), [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                ids, mask = ids.values.to_numpy(), mask.values.to_numpy(zero_copy_only=False)
                body = 1
                role = by_id.get(int(ids[0]))
                if role is None:
                    body = int(np.flatnonzero(ids == name_end)[0]) + 1
                    role = unescape(text_of(ids[1 : body - 1]))
                text, learned = unescape(text_of(ids[body:-1])), unescape(text_of(ids[mask]))
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                state[2] += len(learned)
                state[3].update(learned.encode())
                state[4] += len(text_of(ids))
            yield pack()
        finish()
        yield pack()

    return _in_order(formatted, "turn_no").select("conv_id", "input_ids", "loss_mask").mapInArrow(digest, _SUMMARY)
