"""Language identification by the nearest of several centroids per language.

A text becomes a vector of hashed three-byte character n-grams, weighted by TF-IDF
and scaled to length 1. Document frequencies come from all training texts. The
centroids of a language are clusters of a bounded sample of its distinct texts, so that
short, long and mixed kinds of text each have one close by. A text gets the
language of the centroid with the highest cosine.

A text whose best cosine is far below anything that centroid was trained on is
rejected: it is in none of the languages. So is a text without any letter, or
null, whose language is `und`.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webtables.llm.fold import fold
from webtables.llm.inputs import read
from webtables.llm.words import SLICE_BYTES, text_buffers

#: Length of a vector, a power of two.
FEATURES = 4096
#: N-grams that fall into slots by chance have a cosine of about 1 / sqrt(FEATURES) with any centroid;
#: up to three times that says nothing about the language.
CHANCE = 3 / FEATURES**0.5
UNKNOWN = "und"

_BYTE = np.arange(256)
_PLAIN = np.where(((_BYTE >= 97) & (_BYTE <= 122)) | (_BYTE >= 128), _BYTE, 32).astype(np.uint32)
_LETTER = regex.compile(r"\p{L}")


@dataclass
class LanguageModel:
    languages: list[str]
    centroids: np.ndarray
    cuts: np.ndarray
    idf: np.ndarray


def ngram_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """The n-gram counts of each text, by hash slot. A text also counts the space around it."""
    data, offsets = text_buffers(pc.utf8_lower(texts.cast(pa.large_string())))
    for first, last in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        total = np.zeros(FEATURES, np.int64)
        for start in range(first, last, SLICE_BYTES):
            part = np.full(min(last, start + SLICE_BYTES) - start + 3, 32, np.uint32)
            before = max(first, start - 1)
            part[1 - (start - before) : -2] = _PLAIN[data[before : start + len(part) - 3]]
            grams = (part[:-2] << 16) | (part[1:-1] << 8) | part[2:]
            grams = grams[grams != 0x202020]
            total += np.bincount((grams * np.uint32(2654435761)) >> np.uint32(20), minlength=FEATURES)
        yield total


def _unit(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    vectors = np.log1p(counts).astype(np.float32) * idf
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-9)


def cluster(vectors: np.ndarray, k: int, rounds: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means: unit centroids, and for each the lowest cosine of its members."""
    centroids = vectors[np.linspace(0, len(vectors) - 1, min(k, len(vectors))).astype(int)]
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(1)
        sums = np.array([vectors[nearest == i].sum(0) if (nearest == i).any() else c for i, c in enumerate(centroids)])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    cosines = vectors @ centroids.T
    nearest = cosines.argmax(1)
    lowest = [cosines[nearest == i, i].min() if (nearest == i).any() else 1.0 for i in range(len(centroids))]
    return centroids, np.array(lowest)


def learn_languages(labelled: DataFrame, sample: int = 1000, k: int = 4, slack: float = 0.25) -> LanguageModel:
    """A model of the languages in `labelled` (text, lang); rows without either are left out.

    Frequencies use every row. About `sample` distinct texts of each language, picked by a
    hash, are clustered into `k` centroids; copies of a text count once there. A text is
    rejected below `slack` times the lowest cosine seen in training, and below CHANCE, however
    odd the texts in the sample are. No rows give a model that rejects everything.
    """
    labelled = labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")

    def count(total: np.ndarray, batch: pa.RecordBatch) -> None:
        for counts in ngram_counts(batch["text"]):
            total += (counts > 0).astype(np.uint32)

    sizes = labelled.groupBy("lang").agg(F.count("text").alias("rows"), F.countDistinct(F.xxhash64("text")).alias("texts")).collect()
    seen = fold(labelled.select("text"), FEATURES, count)
    idf = (np.log((1 + sum(r["rows"] for r in sizes)) / (1.0 + seen)) + 1).astype(np.float32)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_unit(c, idf).astype(np.float16).tobytes() for c in ngram_counts(batch["text"])]
            yield pa.record_batch({"lang": batch["lang"], "vector": pa.array(rows, pa.binary())})

    def centroids(table: pa.Table) -> pa.Table:
        rows = table.sort_by([("vector", "ascending")])["vector"].to_pylist()
        found, lowest = cluster(np.frombuffer(b"".join(rows), np.float16).reshape(-1, FEATURES).astype(np.float32), k)
        return pa.table(
            {
                "lang": pa.array([table["lang"][0].as_py()] * len(found), pa.string()),
                "centroid": pa.array([c.astype(np.float32).tobytes() for c in found], pa.binary()),
                "cut": pa.array(np.maximum(slack * lowest, CHANCE), pa.float64()),
            }
        )

    shares = F.create_map(*[F.lit(x) for r in sizes for x in (r["lang"], min(1.0, sample / r["texts"]))])
    picked = labelled.where(F.pmod(F.xxhash64("text", F.lit(1)), F.lit(1 << 20)) < shares[F.col("lang")] * (1 << 20)) if sizes else labelled
    learned = picked.distinct().mapInArrow(vectors, "lang string, vector binary").groupBy("lang")
    learned = learned.applyInArrow(centroids, "lang string, centroid binary, cut double").collect()
    learned.sort(key=lambda r: (r.lang, r.centroid))
    return LanguageModel(
        [r.lang for r in learned],
        np.array([np.frombuffer(r.centroid, np.float32) for r in learned]).reshape(-1, FEATURES),
        np.array([r.cut for r in learned]),
        idf,
    )


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Each row of `docs` as the struct `row`, with lang_pred, score (the cosine) and rejected."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            languages, scores, rejected = [], [], []
            for text, counts in zip(batch["text"], ngram_counts(batch["text"]), strict=True):
                if not model.languages or not _LETTER.search(text.as_py() or ""):
                    languages.append(UNKNOWN)
                    scores.append(0.0)
                    rejected.append(True)
                    continue
                cosines = model.centroids @ _unit(counts, model.idf)
                best = int(cosines.argmax())
                languages.append(model.languages[best])
                scores.append(float(min(max(cosines[best], 0.0), 1.0)))
                rejected.append(bool(cosines[best] < model.cuts[best]))
            new = [pa.array(languages, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())]
            yield pa.RecordBatch.from_arrays([batch["row"], *new], names=["row", "lang_pred", "score", "rejected"])

    rows = docs.select(F.struct("*").alias("row"), "text")
    schema = rows.drop("text").withColumns(
        {"lang_pred": F.lit(""), "score": F.lit(0.0), "rejected": F.lit(False)}
    ).schema
    return rows.mapInArrow(predict, schema)


def _bucket(docs: DataFrame):
    return F.crc32(docs["doc_id"].cast("string")) % 4


def learn_from_documents(docs: DataFrame) -> LanguageModel:
    """A model from the three quarters of the documents that are not held out."""
    return learn_languages(docs.where(_bucket(docs) != 2))


def drop_unknown_languages(docs: DataFrame) -> DataFrame:
    """`docs` without the documents that the model of their own labels rejects."""
    return identify(docs, learn_from_documents(docs)).where("NOT rejected").select("row.*")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every stored document; a quarter of them is held out to measure accuracy."""
    docs = read(spark, base_dir, "documents")
    held_out = F.coalesce(_bucket(docs) == 2, F.lit(False)).alias("held_out")
    found = identify(docs.select("doc_id", held_out, "text"), learn_from_documents(docs))
    return found.select("row.doc_id", "row.held_out", "lang_pred", "score", "rejected")
