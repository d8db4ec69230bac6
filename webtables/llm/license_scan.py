"""License notices in texts, found by diagonal voting over word trigrams and read word by word.

All trigrams of all texts are joined to the places that they have in the templates.
Trigrams of one copied notice nearly agree on the difference between their place in the
text and in the template, their diagonal, so votes are counted for bands of neighbouring
diagonals. Where enough of them agree, the words themselves are compared: a notice counts
if it can be made from the template by few enough added, missing or changed words. A
license that has a name in its notice must be named there word for word. Many notices
share most of their words; where found notices overlap, only the one that fits best is
kept. A short phrase must be there word for word.

Words are ASCII letters and digits and all characters beyond ASCII, with A-Z read as
a-z. Each row is read by itself, so repeated rows change nothing. A null text is empty
and has no notices.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from webtables.llm.inputs import read, stored
from webtables.llm.license_texts import NOTICES
from webtables.llm.words import ALPHANUMERIC, each_text, each_text_ngrams

K = 3
GRAMS_PER_ROW = 1 << 14
#: Places less than this many words apart may be handed on as one range.
MERGED_WORDS = 256

#: Phrases that name a license by themselves.
PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]


class Span(NamedTuple):
    label: str
    first_word: int
    last_word: int
    covered: float


#: Columns of the report besides doc_id.
REPORT = {
    "n_words": pa.int64(),
    "n_base": pa.int64(),
    "first_word": pa.int64(),
    "last_word": pa.int64(),
    "base_labels": pa.string(),
    "labels": pa.string(),
    "score": pa.float64(),
    "notices": pa.list_(pa.struct({"label": pa.string(), "first_word": pa.int64(), "last_word": pa.int64(), "covered": pa.float64()})),
}


def _hashes(texts: list[str]) -> list[np.ndarray]:
    return list(each_text(pa.array(texts, pa.string()), ALPHANUMERIC))


def _places(words: list[int]) -> dict[int, int]:
    """For each word a number with a bit for every place it has."""
    places: dict[int, int] = {}
    for i, word in enumerate(words):
        places[word] = places.get(word, 0) | 1 << i
    return places


def _distances(places: dict[int, int], size: int, words: list[int]) -> Iterator[int]:
    """For each word, the fewest edits that turn some run of words ending there into the template.

    This is the bit-parallel edit distance of Myers, over words instead of characters.
    """
    full = (1 << size) - 1
    more, less, distance = full, 0, size
    for word in words:
        same = places.get(word, 0)
        across = (((same & more) + more) ^ more) | same
        up, down = less | (full & ~(across | more)), more & across
        distance += (up >> (size - 1) & 1) - (down >> (size - 1) & 1)
        up, down, same = up << 1, down << 1, same | less
        more, less = full & (down | ~(same | up)), full & up & same
        yield distance


def _find_phrase(words: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """First words of all places where `phrase` is in `words`."""
    at = np.flatnonzero(words[: max(len(words) - len(phrase) + 1, 0)] == phrase[0])
    for i in range(1, len(phrase)):
        at = at[words[at + i] == phrase[i]]
    return at


class Template:
    """A phrase or notice of at least K words, and the edits it may have."""

    def __init__(self, label: str, text: str, names: list[str] = (), coverage: float = 1.0):
        self.label = label
        self.names = {tuple(name.tolist()) for name in _hashes(names)}
        self.name_sizes = {len(name) for name in self.names}
        ((self.words, self.grams),) = each_text_ngrams(pa.array([text]), ALPHANUMERIC, K)
        self.size = len(self.words)
        self.exact = coverage == 1
        self.edits = int((1 - coverage) * self.size + 1e-9)
        #: An edit changes K trigrams at most, so this many are left in any copy that counts.
        self.votes = max(1, self.size - K + 1 - K * self.edits)
        words = self.words.tolist()
        self.forward, self.backward = _places(words), _places(words[::-1])

    def regions(self, diagonals: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
        """The parts of a text that copies on these ranges of diagonals can reach, merged where they overlap."""
        start = end = 0
        for low, high in sorted(diagonals):
            if low - self.edits > end:
                if end:
                    yield start, end
                start = low - self.edits
            end = max(end, high + self.size + self.edits)
        if end:
            yield start, end

    def find_exact(self, words: np.ndarray, diagonals: list[tuple[int, int]]) -> np.ndarray:
        """First words of all unchanged copies."""
        parts = [start + _find_phrase(words[start:end], self.words) for start, end in self.regions(diagonals)]
        return np.concatenate([*parts, np.empty(0, np.int64)])

    def find(self, words: np.ndarray, diagonals: list[tuple[int, int]]) -> Iterator[Span]:
        """Copies with few enough edits in `words`, the words of the text."""
        for start, end in self.regions(diagonals):
            part = words[start:end].tolist()
            best: tuple[int, int] | None = None
            for i, distance in enumerate([*_distances(self.forward, self.size, part), self.size]):
                if distance <= self.edits:
                    best = min(best or (distance, i), (distance, i))
                elif best:
                    yield from self._named(start, part, *best)
                    best = None

    def _named(self, start: int, part: list[int], distance: int, last: int) -> Iterator[Span]:
        back = part[max(0, last + 1 - self.size - distance) : last + 1][::-1]
        length = 1 + next(i for i, d in enumerate(_distances(self.backward, self.size, back)) if d <= distance)
        span = part[last + 1 - length : last + 1]
        if not self.names or any(tuple(span[i : i + n]) in self.names for n in self.name_sizes for i in range(length)):
            yield Span(self.label, start + last + 1 - length, start + last, 1 - distance / self.size)


def license_templates(phrases=PHRASES, notices=NOTICES, coverage: float = 0.7) -> list[Template]:
    """Templates of short `phrases` (label, text), which allow no edits, then of `notices` (label, text, names).

    The first line of a notice is its opening, which also counts by itself, as texts often
    quote no more. Licenses with the same opening share it; it gets the first one's label.
    """
    texts: dict[str, tuple[str, list[str]]] = {}
    for label, text, names in notices:
        texts.setdefault(text.split("\n")[0], (label, names))
        texts.setdefault(text, (label, names))
    return [Template(*phrase) for phrase in phrases] + [Template(label, t, names, coverage) for t, (label, names) in texts.items()]


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The trigrams of each text, in runs that keep rows and batches small."""
    for batch in batches:
        for key, (_, grams) in zip(batch["key"], each_text_ngrams(batch["text"], ALPHANUMERIC, K), strict=True):
            for start in range(0, len(grams), GRAMS_PER_ROW):
                run = pa.array(grams[start : start + GRAMS_PER_ROW].view(np.int64))
                runs = pa.ListArray.from_arrays(pa.array([0, len(run)], pa.int32()), run)
                yield pa.record_batch({"key": pa.array([key.as_py()]), "start": pa.array([start]), "grams": runs})


def vote(docs: DataFrame, templates: list[Template]) -> DataFrame:
    """For each `key` of `docs` (key, text), the templates that it may hold copies of and the diagonals of those copies.

    Texts that share a key are counted together, which can only add places to look at.
    """
    places = docs.sparkSession.createDataFrame(
        pa.table(
            {
                "gram": pa.array(np.concatenate([t.grams for t in templates]).view(np.int64)),
                "template": pa.array(np.repeat(np.arange(len(templates), dtype=np.int32), [len(t.grams) for t in templates])),
                "place": pa.array(np.concatenate([np.arange(len(t.grams)) for t in templates])),
                "width": pa.array(np.repeat([t.edits + 1 for t in templates], [len(t.grams) for t in templates])),
                "votes": pa.array(np.repeat([t.votes for t in templates], [len(t.grams) for t in templates])),
            }
        )
    )
    grams = docs.mapInArrow(_grams, "key long, start long, grams array<long>").select("key", "start", F.posexplode("grams").alias("i", "gram"))
    # The templates are part of the library, so they fit every executor.
    hits = grams.join(F.broadcast(places), "gram").withColumn("diagonal", F.col("start") + F.col("i") - F.col("place"))
    band = F.floor(F.col("diagonal") / F.col("width"))
    # A copy's diagonals are at most `width` apart, so they lie in two neighbouring bands.
    bands = (
        hits.select("key", "template", "votes", "diagonal", F.explode(F.array(band - 1, band)).alias("band"))
        .groupBy("key", "template", "votes", "band")
        .agg(F.count(F.lit(1)).alias("n"), F.min("diagonal").alias("low"), F.max("diagonal").alias("high"))
        .where("n >= votes")
    )
    merged = bands.groupBy("key", "template", F.floor(F.col("low") / MERGED_WORDS)).agg(F.min("low").alias("low"), F.max("high").alias("high"))
    return merged.groupBy("key").agg(F.collect_list(F.struct("template", "low", "high")).alias("candidates"))


def _best_fits(found: list[tuple[float, Span]], n_words: int) -> list[Span]:
    """The best-fitting notices of a text, in order; none overlap."""
    kept: list[Span] = []
    taken = np.zeros(n_words if found else 0, bool)
    for _, span in sorted(found, key=lambda f: -f[0]):
        if not taken[span.first_word : span.last_word + 1].any():
            taken[span.first_word : span.last_word + 1] = True
            kept.append(span)
    return sorted(kept, key=lambda span: span.first_word)


def _read_words(words: np.ndarray, candidates: list[dict] | None, templates: list[Template]) -> tuple:
    """The values of REPORT for a text, from its words at the places that got enough votes."""
    diagonals: dict[int, list[tuple[int, int]]] = {}
    for c in candidates or ():
        diagonals.setdefault(c["template"], []).append((c["low"], c["high"]))
    places: list[np.ndarray] = []
    base: set[str] = set()
    found: list[tuple[float, Span]] = []
    for i, ranges in sorted(diagonals.items()):
        template = templates[i]
        if template.exact:
            at = template.find_exact(words, ranges)
            if len(at):
                places.append(at)
                base.add(template.label)
        else:
            # Words that agree less words that don't.
            found += [(template.size * (2 * span.covered - 1), span) for span in template.find(words, ranges)]
    notices = _best_fits(found, len(words))
    first = min((int(at.min()) for at in places), default=None)
    last = max((int(at.max()) for at in places), default=None)
    labels = base | {span.label for span in notices}
    score = 1.0 if base else max((span.covered for span in notices), default=0.0)
    counts = (len(words), sum(map(len, places)), first, last)
    return *counts, ",".join(sorted(base)), ",".join(sorted(labels)), score, [span._asdict() for span in notices]


def license_report(docs: DataFrame, templates: list[Template] | None = None) -> DataFrame:
    """One row per row of `docs` (doc_id, text) with its license phrases and notices.

    n_base, first_word, last_word and base_labels tell of the phrases, and notices has the
    span of each longer notice; labels has the labels of both, and score is the best
    coverage, 0 without any.
    """
    templates = license_templates() if templates is None else templates
    # Rows that share a key only share their candidates; each is then read by itself.
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    # Few texts have candidates. Stored, their size is known, and Spark broadcasts them only if they are small.
    candidates = stored(vote(docs.select("key", "text"), templates), "license_candidates")
    shared = docs.sparkSession.sparkContext.broadcast(templates)

    def read_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = each_text(batch["text"], ALPHANUMERIC)
            rows = [_read_words(words, c.as_py(), shared.value) for words, c in zip(texts, batch["candidates"], strict=True)]
            columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(REPORT.values())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], names=["doc_id", *REPORT])

    schema = StructType([docs.schema["doc_id"], *from_arrow_schema(pa.schema(REPORT)).fields])
    return docs.join(candidates, "key", "left").select("doc_id", "text", "candidates").mapInArrow(read_texts, schema)


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """License phrases and notices in every stored document."""
    return license_report(read(spark, base_dir, "documents"))
