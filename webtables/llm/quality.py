"""Quality scores: kernel ridge regression on statistics of the whole text.

The statistics are what sets prose apart from junk in any language: how long words and lines are,
how often words and lines repeat, and the shares of capitals, digits, marks and spaces.
A Gaussian kernel compares documents by them. Random Fourier features turn the kernel into a
linear model, whose normal equations Spark adds up over all labelled documents; they are of
fixed size, so solving them on the driver is cheap. The raw scores are then calibrated by isotonic
regression on labelled documents kept from the fit, so that a score is the share of good documents
among those scored alike.

A null text counts as empty and is scored like any other. Null labels are ignored, and a document
labelled twice counts twice. Without labels of both classes every score is the share of good
labels, 0 if there are none.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webtables.llm.inputs import read, stored
from webtables.llm.sums import column_sums
from webtables.llm.words import SPACED, hash_words, text_buffers

STATISTICS = [
    "words",
    "word_length",
    "repeated_words",
    "distinct_words",
    "line_length",
    "repeated_lines",
    "capitals",
    "digits",
    "stops",
    "exclamations",
    "symbols",
]
#: Bytes of a text measured at a time.
SLICE_BYTES = 1 << 20

_BYTE = np.arange(256)
_LINE = _BYTE != 10
_KINDS = {
    "capitals": range(65, 91),
    "digits": range(48, 58),
    "stops": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
}


def _slices(data: np.ndarray) -> Iterator[np.ndarray]:
    """A text in slices that end at a line break, else after a word, so a longer line counts as several."""
    start = 0
    while start < len(data):
        end = start + SLICE_BYTES
        if end < len(data):
            for breaks in (~_LINE, ~SPACED):
                found = np.flatnonzero(breaks[data[start:end]])
                if len(found):
                    end = start + int(found[-1]) + 1
                    break
            else:
                rest = np.flatnonzero(~SPACED[data[end:]])
                end = end + int(rest[0]) + 1 if len(rest) else len(data)
        yield data[start:end]
        start = end


def text_statistics(data: np.ndarray) -> list[float]:
    """The values of STATISTICS for the UTF-8 bytes of one text."""
    bytes_of, words, lines = np.zeros(256, np.int64), [], []
    n_words, repeats, last = 0, 0, None
    for part in _slices(data):
        bytes_of += np.bincount(part, minlength=256)
        ends = np.array([0, len(part)])
        lines.append(hash_words(part, ends, _LINE)[0])
        hashes, _ = hash_words(part, ends, SPACED)
        if len(hashes):
            n_words += len(hashes)
            repeats += int((hashes[1:] == hashes[:-1]).sum()) + int(hashes[0] == last)
            last = hashes[-1]
            words.append(np.unique(hashes))
    if not n_words:
        return [0.0] * len(STATISTICS)
    size, seen = len(data), np.concatenate(lines)
    spaces = int(bytes_of[~SPACED].sum())
    return [
        float(np.log1p(n_words)),
        (size - spaces) / n_words,
        repeats / n_words,
        len(np.unique(np.concatenate(words))) / n_words,
        float(np.log1p(n_words / len(seen))),
        1 - len(np.unique(seen)) / len(seen),
        *(int(bytes_of[list(kind)].sum()) / (size - spaces) for kind in _KINDS.values()),
    ]


def add_statistics(docs: DataFrame) -> DataFrame:
    """`docs` (doc_id, text) as doc_id and `statistics`, an array of the values of STATISTICS."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffers(batch["text"])
            rows = [text_statistics(data[offsets[i] : offsets[i + 1]]) for i in range(batch.num_rows)]
            yield pa.record_batch({"doc_id": batch["doc_id"], "statistics": pa.array(rows, pa.list_(pa.float64()))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(measure, f"doc_id {kind}, statistics array<double>")


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["statistics"].flatten().to_numpy().reshape(-1, len(STATISTICS))


@dataclass
class KernelFeatures:
    """Random features whose inner products approximate a Gaussian kernel of standardised statistics."""

    means: np.ndarray
    deviations: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def over(cls, statistics: DataFrame, features: int = 200, width: float = 2.0, seed: int = 7) -> KernelFeatures:
        """Standardise by all rows of `statistics`; `width` is that of the kernel, in standard deviations."""
        n, *sums = column_sums(statistics, lambda b: np.append(b.num_rows, _matrix(b).sum(axis=0)))
        means = np.array(sums) / n
        squares = column_sums(statistics, lambda b: ((_matrix(b) - means) ** 2).sum(axis=0))
        rng = np.random.default_rng(seed)
        frequencies = rng.normal(size=(len(STATISTICS), features)) / width
        return cls(means, np.sqrt(squares / n) + 1e-9, frequencies, rng.uniform(0, 2 * np.pi, features))

    def of(self, statistics: np.ndarray) -> np.ndarray:
        """One row of features for each row of statistics, and a constant."""
        # Very odd texts are as far off as eight deviations.
        standard = ((statistics - self.means) / self.deviations).clip(-8, 8)
        waves = np.cos(standard @ self.frequencies + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, np.ones((len(waves), 1))])


def fit_ridge(labelled: DataFrame, kernel: KernelFeatures, penalty: float = 1e-4) -> np.ndarray:
    """Weights of the kernel features that predict `label` (0 or 1) from `statistics`.

    `penalty` is relative to the number of rows.
    """
    size = len(kernel.phases) + 1
    upper = np.triu_indices(size)

    def equations(batch: pa.RecordBatch) -> np.ndarray:
        z = kernel.of(_matrix(batch))
        return np.concatenate([(z.T @ z)[upper], z.T @ batch["label"].to_numpy()])

    sums = column_sums(labelled.select("statistics", "label"), equations)
    products = np.zeros((size, size))
    products[upper] = sums[: len(upper[0])]
    products += np.triu(products, 1).T
    return np.linalg.solve(products + np.eye(size) * penalty * products[-1, -1], sums[len(upper[0]) :])


@dataclass
class IsotonicSteps:
    """A rising step function: `values[i]` holds from `starts[i]` on."""

    starts: np.ndarray
    values: np.ndarray

    @classmethod
    def over(cls, scored: DataFrame, score: Column, label: str) -> IsotonicSteps:
        """Isotonic regression of `label` on `score`, which is rounded to thousandths to bound the driver's work."""
        bins = scored.groupBy(F.round(score, 3).alias("at")).agg(F.avg(label).alias("share"), F.count(F.lit(1)).alias("n"))
        steps: list[tuple[float, float, int]] = []
        for at, share, n in sorted(tuple(r) for r in bins.collect()):
            while steps and steps[-1][1] >= share:
                at, before, m = steps.pop()
                share, n = (before * m + share * n) / (m + n), m + n
            steps.append((at, share, n))
        return cls(np.array([s[0] for s in steps]), np.array([s[1] for s in steps]))

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        places = np.searchsorted(self.starts, scores.round(3), "right") - 1
        return self.values[places.clip(min=0)]


def _scored(statistics: DataFrame, kernel: KernelFeatures, weights: np.ndarray, steps: IsotonicSteps | None = None) -> DataFrame:
    """doc_id and `score`, raw (within -1 and 2) or calibrated by `steps`; a column `label` stays."""
    others = [f for f in statistics.schema.fields if f.name != "statistics"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = (kernel.of(_matrix(batch)) @ weights).clip(-1, 2)
            scores = steps(raw) if steps else raw
            yield pa.record_batch({f.name: batch[f.name] for f in others} | {"score": pa.array(scores, pa.float64())})

    return statistics.mapInArrow(score, ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in others), "score double"]))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id and the calibrated `score` of every row of `docs` (doc_id, text).

    `labels` (doc_id, quality: 0 or 1) names the documents to learn from. One in five of them,
    chosen by a hash of the id, is kept from the fit for calibration.
    """
    known = labels.select("doc_id", F.col("quality").cast("double").alias("label")).where("label IN (0, 1)")
    statistics = stored(add_statistics(docs), "quality_statistics")
    labelled = stored(statistics.join(known, "doc_id"), "quality_labelled")
    part = F.pmod(F.xxhash64("doc_id"), F.lit(5))
    fit_on, calibrate_on = labelled.where(part != 0), labelled.where(part == 0)
    classes = {r["label"]: r["count"] for r in fit_on.groupBy("label").count().collect()}
    if len(classes) < 2 or calibrate_on.isEmpty():
        share = classes.get(1.0, 0) / max(sum(classes.values()), 1)
        return statistics.select("doc_id", F.lit(float(share)).alias("score"))
    kernel = KernelFeatures.over(statistics)
    weights = fit_ridge(fit_on, kernel)
    steps = IsotonicSteps.over(_scored(calibrate_on, kernel, weights), F.col("score"), "label")
    return _scored(statistics, kernel, weights, steps)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every stored document; a fifth of the labels is held out to measure accuracy.

    Documents are predicted to be good from a score of 0.3, as junk is rare and losing prose costs more.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = read(spark, base_dir, "labels").where(F.crc32(F.col("doc_id").cast("string")) % 5 != 0)
    scores = score_quality(read(spark, base_dir, "documents"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
