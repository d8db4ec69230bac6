"""Byte-level BPE: texts to token ids and back, with the ranks of a public tokenizer.

A text is split by a pattern, and each piece is merged on its own. The distinct
pieces of a block of documents are encoded together: an inverted index leads from
the rank of a merge to all places where it applies, ranks are taken in order, and
each merge looks again only at the neighbours it touched. Every document then reads
its ids from the finished pieces. Pieces stay known for the blocks that follow.

The result is that of merging every piece by itself, lowest rank first and leftmost
first. Blocks never exchange rows, so there is no shuffle. A null text counts as
empty and has no ids. Special tokens are not recognised: their strings are ordinary text.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webtables.llm.inputs import read

#: How the text is split before merging; part of the tokenizer's definition.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters of text encoded together, and pieces remembered from block to block.
BLOCK_CHARS = 4_000_000
KNOWN_PIECES = 500_000


def _gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places `start .. start + length` of all given runs, one after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def _offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths)])


@dataclass
class Vocabulary:
    """Tokens by id, and for every pair of ids the id it merges into."""

    tokens: list[bytes]
    single: np.ndarray = field(init=False)
    pairs: np.ndarray = field(init=False)
    merged: np.ndarray = field(init=False)
    late: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        ids = {token: i for i, token in enumerate(self.tokens)}
        self.single = np.array([ids[bytes([b])] for b in range(256)])
        self.late = np.zeros(len(ids), bool)  # tokens that can open the way to a merge of lower rank
        found = {}
        for token, rank in ids.items():
            for i in range(1, len(token)):
                left, right = ids.get(token[:i]), ids.get(token[i:])
                if left is not None and right is not None:
                    found[left << 32 | right] = rank
                    for part in (left, right):
                        self.late[part] |= part > rank
        self.pairs = np.array(sorted(found), np.int64)
        self.merged = np.array([found[p] for p in self.pairs.tolist()], np.int64)

    def merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ids that the pairs merge into, -1 where they don't."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.merged[at], -1)


def load_vocabulary(path: str) -> Vocabulary:
    """Read a file of lines `<base64 token> <rank>`, the ranks running from 0 without gaps."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in (line.split() for line in lines if line.strip())}
    return Vocabulary([ranks[i] for i in range(len(ranks))])


def replay_merges(pieces: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all pieces one after another, and the number of ids of each piece."""
    lengths = np.array([len(p) for p in pieces], np.int64)
    ids = vocabulary.single[np.frombuffer(b"".join(pieces), np.uint8)]
    owner = np.repeat(np.arange(len(pieces)), lengths)
    after = np.arange(1, len(ids) + 1)
    before = after - 2
    ends = np.cumsum(lengths)[lengths > 0]
    after[ends - 1] = -1
    before[ends - lengths[lengths > 0]] = -1
    pair = np.full(len(ids), -1)  # the merge that applies to a token and the next one

    places: dict[int, list[np.ndarray]] = {}
    ranks: list[int] = []

    def look_at(at: np.ndarray) -> None:
        """Enter the merges that start at these places into the index."""
        pair[at] = -1
        at = at[after[at] >= 0]
        pair[at] = merges = vocabulary.merge_of(ids[at], ids[after[at]])
        at, merges = at[merges >= 0], merges[merges >= 0]
        order = np.argsort(merges, kind="stable")
        at, merges = at[order], merges[order]
        edges = np.flatnonzero(np.diff(merges, prepend=-1, append=-1)) if len(merges) else []
        for first, last in zip(edges[:-1], edges[1:], strict=True):
            rank = int(merges[first])
            if rank not in places:
                places[rank] = []
                heapq.heappush(ranks, rank)
            places[rank].append(at[first:last])

    look_at(np.arange(len(ids)))
    while ranks:
        rank = heapq.heappop(ranks)
        at = places.pop(rank)
        at = np.unique(np.concatenate(at)) if len(at) > 1 else at[0]
        at = at[pair[at] == rank]
        if not len(at):
            continue
        if vocabulary.late[rank]:
            # What this merge makes may have to merge first: one place in each piece, then look again.
            first = np.diff(owner[at], prepend=-1) != 0
            if not first.all():
                places[rank] = [at[~first]]
                heapq.heappush(ranks, rank)
            at = at[first]
        else:
            # Of places that overlap in a run, every other one merges, from the left.
            goes_on = np.concatenate([[False], after[at[:-1]] == at[1:]])
            if goes_on.any():
                number = np.arange(len(at))
                at = at[(number - np.maximum.accumulate(np.where(goes_on, 0, number))) % 2 == 0]
        gone = after[at]
        then = after[gone]
        ids[at], ids[gone], pair[gone] = rank, -1, -1
        after[at] = then
        before[then[then >= 0]] = at[then >= 0]
        left = before[at]
        look_at(np.union1d(at, left[left >= 0]))
    left = ids >= 0
    return ids[left], np.bincount(owner[left], minlength=len(pieces))


class _Numbers(dict):
    """Gives every new key the next number."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


class Encoder:
    """Encodes blocks of texts and remembers the pieces it has met."""

    def __init__(self, vocabulary: Vocabulary, pattern: str = PATTERN) -> None:
        self.vocabulary = vocabulary
        self.pattern = regex.compile(pattern)
        self._forget()

    def _forget(self) -> None:
        self.numbers = _Numbers()
        self.ids = np.empty(0, np.int32)
        self.lengths = np.empty(0, np.int64)

    def _pieces(self, text: str) -> Iterator[list[str]]:
        if len(text) <= BLOCK_CHARS:
            yield self.pattern.findall(text)
        else:
            matches = (m[0] for m in self.pattern.finditer(text))
            while part := list(islice(matches, BLOCK_CHARS // 4)):
                yield part

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and the number of ids of each text."""
        if len(self.numbers) > KNOWN_PIECES:
            self._forget()
        number = self.numbers.__getitem__
        parts = [[np.array(list(map(number, p)), np.int32) for p in self._pieces(text)] for text in texts]
        new = [piece.encode() for piece in islice(self.numbers, len(self.lengths), None)]
        if new:
            ids, lengths = replay_merges(new, self.vocabulary)
            self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
            self.lengths = np.concatenate([self.lengths, lengths])
        sizes = np.array([sum(int(self.lengths[p].sum()) for p in text) for text in parts], np.int64)
        used = np.concatenate([np.empty(0, np.int32), *(p for text in parts for p in text)])
        return self.ids[_gather(_offsets(self.lengths)[used], self.lengths[used])], sizes


def _text_blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in slices of at most BLOCK_CHARS bytes of text, or one row."""
    sizes = np.array([0 if not t.is_valid else t.as_buffer().size for t in batch["text"]], np.int64)
    first, total = 0, _offsets(sizes)
    while first < len(sizes):
        last = max(first + 1, int(np.searchsorted(total, total[first] + BLOCK_CHARS, "right")) - 1)
        yield batch.slice(first, last - first)
        first = last


def encode(docs: DataFrame, vocabulary: Vocabulary, pattern: str = PATTERN) -> DataFrame:
    """Each row of `docs` as the struct `row`, with the token `ids` of its `text`."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value, pattern)
        for batch in batches:
            for block in _text_blocks(batch):
                ids, sizes = encoder.encode([t or "" for t in block["text"].to_pylist()])
                lists = pa.ListArray.from_arrays(pa.array(_offsets(sizes).astype(np.int32)), pa.array(ids))
                yield pa.RecordBatch.from_arrays([block["row"], lists], names=["row", "ids"])

    rows = docs.select(F.struct("*").alias("row"), "text")
    return rows.mapInArrow(run, rows.select("row", F.array().cast("array<int>").alias("ids")).schema)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """`encoded` (row, ids) with the column `bytes`: the tokens of `ids` joined."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary.tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = shared.value.__getitem__
        for batch in batches:
            texts = [b"".join(map(token, ids.values.to_pylist())) if ids.is_valid else None for ids in batch["ids"]]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], names=[*batch.schema.names, "bytes"])

    return encoded.mapInArrow(run, encoded.withColumn("bytes", F.lit(b"")).schema)


def public_vocabulary(folder: str | None = None) -> Vocabulary:
    """The 50k byte-level vocabulary in `folder`, or in the folder that TOKENIZER_DIR names."""
    return load_vocabulary(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def tokenize_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """`docs` with the columns n_tokens and token_ids, which replace columns of these names."""
    others = [F.col(f"row.`{c}`") for c in docs.columns if c not in ("n_tokens", "token_ids")]
    size = F.size("ids").cast("long").alias("n_tokens")
    return encode(docs, vocabulary).select(*others, size, F.col("ids").alias("token_ids"))


def token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and digest of the token ids of every stored document, and the digest of what they decode to."""
    vocabulary = public_vocabulary()
    texts = read(spark, base_dir, "documents").select("doc_id", "text")
    ids = encode(texts, vocabulary).select(F.struct("row.doc_id").alias("row"), "ids")
    return decode(ids, vocabulary).select(
        "row.doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )
