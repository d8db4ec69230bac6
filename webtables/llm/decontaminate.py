"""Benchmark passages inside training documents, found by one scan per text.

Texts are compared word by word after the same normalisation: A-Z as a-z, words of ASCII
letters, digits and all characters beyond ASCII. A document repeats a test item where it has
`n` consecutive words of it, a window. Every window holds a whole aligned block of half its length.
These blocks go into one Aho-Corasick automaton, which so is no larger than the
test items themselves, and each document is read through it once. Where a block is found, the windows
around it are compared with those of the test items. Hits are merged into passages and mapped back
to character offsets in the original text.

One automaton holds test items of up to `block_chars` characters, which take about a
gigabyte of each Python worker. Only beyond that is the benchmark dealt into blocks by a hash, and the
documents are stored between one scan and the next.

A null text has no words. An item of fewer than `n` words, but not none, is one
window. Items that share an id count as one item; an item without an id is searched
for, but not listed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from uuid import uuid4

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webtables.llm.inputs import read, stored
from webtables.llm.words import ALPHANUMERIC, each_text, ngrams

#: Characters of test items in one automaton.
BLOCK_CHARS = 50_000_000

_SPANS = "array<struct<first_word: bigint, last_word: bigint, start: bigint, end: bigint>>"

#: The automaton of the scan that this Python worker works on.
_automata: dict[str, ahocorasick.Automaton] = {}


def _letters(words: np.ndarray) -> str:
    """Two letters for each word hash. Different words may share them; windows are compared in full later."""
    return words.astype(np.uint16).tobytes().decode("latin-1")


@dataclass
class Windows:
    """All windows of one length: sorted distinct hashes, and the items that have each of them."""

    size: int
    hashes: np.ndarray
    bounds: np.ndarray
    owners: np.ndarray

    @property
    def block(self) -> int:
        """Words in the aligned blocks of which each window holds one."""
        return (self.size + 1) // 2

    def starting(self, words: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where windows start that hold a block starting at one of `blocks`, and their numbers."""
        starts = np.unique(blocks[:, None] - np.arange(self.size - self.block + 1))
        starts = starts[(starts >= 0) & (starts <= len(words) - self.size)]
        hashes = ngrams(words, self.size)[starts]
        numbers = np.searchsorted(self.hashes, hashes).clip(max=len(self.hashes) - 1)
        same = self.hashes[numbers] == hashes
        return starts[same], numbers[same]


class Benchmark:
    """The windows of test items (id, text) and the letters of their aligned blocks."""

    def __init__(self, items: list[tuple[str | None, str | None]], n: int, least: int = 1):
        self.key = uuid4().hex
        self.ids = [item for item, _ in items]
        self.blocks: dict[str, int] = {}
        found: dict[int, list[tuple[np.ndarray, int]]] = {}
        for owner, words in enumerate(each_text(pa.array([t for _, t in items], pa.large_string()), ALPHANUMERIC)):
            if len(words) < max(least, 1):
                continue
            size = min(n, len(words))
            found.setdefault(size, []).append((ngrams(words, size), owner))
            block = (size + 1) // 2
            for i in range(0, len(words) - block + 1, block):
                self.blocks[_letters(words[i : i + block])] = block
        self.windows = [self._table(size, parts) for size, parts in found.items()]

    @staticmethod
    def _table(size: int, parts: list[tuple[np.ndarray, int]]) -> Windows:
        hashes = np.concatenate([h for h, _ in parts])
        owners = np.repeat(np.array([o for _, o in parts], np.int32), [len(h) for h, _ in parts])
        order = np.argsort(hashes, kind="stable")
        distinct, first = np.unique(hashes[order], return_index=True)
        return Windows(size, distinct, np.append(first, len(hashes)), owners[order])

    def automaton(self) -> ahocorasick.Automaton:
        """Built once for each Python worker."""
        if self.key not in _automata:
            _automata.clear()
            automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
            for letters, block in self.blocks.items():
                automaton.add_word(letters, block)
            automaton.make_automaton()
            _automata[self.key] = automaton
        return _automata[self.key]

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[str]]:
        """First and last words of the passages that `words` repeats, and the ids of the items they are from."""
        # A word has two letters, so whole words end at odd places.
        found = [(end // 2, block) for end, block in self.automaton().iter(_letters(words)) if end % 2] if self.blocks else []
        starts, ends, owners = [], [], []
        for windows in self.windows if found else []:
            blocks = np.array([end - block + 1 for end, block in found if block == windows.block], np.int64)
            first, numbers = windows.starting(words, blocks)
            starts.append(first)
            ends.append(first + windows.size)
            owners += [windows.owners[windows.bounds[i] : windows.bounds[i + 1]] for i in np.unique(numbers)]
        if not owners:
            return np.empty(0, np.int64), np.empty(0, np.int64), []
        first, end = np.concatenate(starts), np.concatenate(ends)
        order = np.argsort(first, kind="stable")
        first, reach = first[order], np.maximum.accumulate(end[order])
        new = np.append(True, first[1:] > reach[:-1])
        items = {self.ids[i] for i in np.unique(np.concatenate(owners))}
        return first[new], reach[np.append(np.flatnonzero(new)[1:] - 1, len(reach) - 1)] - 1, sorted(items - {None})


def _original_offsets(text: str, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end, in characters of `text`, of passages from word `first` to word `last`."""
    data = np.frombuffer(text.encode(), np.uint8)
    inside = ALPHANUMERIC[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    edges = np.concatenate([[0] * bool(inside[0]), edges, [len(data)] * bool(inside[-1])]).astype(np.int64)
    characters = np.cumsum((data & 0xC0) != 0x80, dtype=np.int32)
    before = lambda places: np.where(places > 0, characters[places - 1], 0)
    return before(edges[::2][first]), before(edges[1::2][last])


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, n: int = 10, block_chars: int = BLOCK_CHARS, least: int = 1
) -> DataFrame:
    """Each row of `docs` as the struct `row`, with its number of words and what it repeats.

    `benchmark` has item_id and text; items of fewer than `least` words are not searched for.
    `spans` lists the passages made of windows: first and last word (from 0), start and end in
    characters (end exclusive). `items` are the distinct ids of the items with such windows, sorted.
    With several blocks, passages of different blocks may overlap.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text IS NOT NULL")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-chars // block_chars) or 1
    found = docs.select(
        F.struct("*").alias("row"),
        F.lit(0).cast("long").alias("n_words"),
        F.expr(f"CAST(array() AS {_SPANS})").alias("spans"),
        F.expr("CAST(array() AS array<string>)").alias("items"),
    )
    schema = found.schema
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        searched = docs.sparkSession.sparkContext.broadcast(Benchmark([tuple(r) for r in part.collect()], n, least))

        def scan(batches: Iterator[pa.RecordBatch], searched=searched) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = batch["row"].field("text")
                sizes, spans, ids = [], [], []
                rows = zip(each_text(texts, ALPHANUMERIC), texts, batch["spans"], batch["items"], strict=True)
                for words, text, spans_before, ids_before in rows:
                    first, last, new = searched.value.find(words)
                    sizes.append(len(words))
                    spans.append(spans_before.as_py())
                    ids.append(sorted({*ids_before.as_py(), *new}) if new else ids_before.as_py())
                    if len(first):
                        places = first, last, *_original_offsets(text.as_py(), first, last)
                        names = "first_word", "last_word", "start", "end"
                        spans[-1] += [dict(zip(names, span, strict=True)) for span in zip(*(p.tolist() for p in places), strict=True)]
                new_columns = pa.array(spans, batch["spans"].type), pa.array(ids, batch["items"].type)
                columns = [batch["row"], pa.array(sizes, pa.int64()), *new_columns]
                yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

        found = (stored(found, "benchmark_scan") if block else found).mapInArrow(scan, schema)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, n: int = 10, least: int = 1) -> DataFrame:
    """`docs` without the documents that contain a window of a test item of at least `least` words."""
    return find_benchmark_passages(docs, benchmark, n, least=least).where(F.size("spans") == 0).select("row.*")


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every stored document repeats benchmark items, and which ones."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    found = find_benchmark_passages(docs, read(spark, base_dir, "benchmark"))
    words = F.flatten(F.transform("spans", lambda s: F.sequence(s["first_word"], s["last_word"])))
    return found.select(
        "row.doc_id",
        "n_words",
        F.size(F.array_distinct(words)).cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )
