"""Toxicity scores: gradient-boosted trees over a few dense features of the whole text.

The lexicon of abuse is learned: words that are far more frequent in toxic documents than in
others, joined to a short list of common insults. It so covers languages and slang that no
list has. The features are densities and counts of these words, such words close to a word that addresses
the reader, words written in disguise (`1d10t`, `l.o.s.e.r`), capitals, exclamation
marks, other symbols and words that mix letters with digits. Trees are fitted on the
labelled documents; their scores are then calibrated on labelled documents they have not
seen, so that a score is the share of toxic documents among those scored alike.

A null text counts as empty and is scored like any other. Without labels of both
classes every score is the share of toxic labels, 0 if there are none.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webtables.llm.inputs import read, stored

#: Insults and abuse in the languages of the corpus, lower case.
INSULTS = """
    idiot idiots idiotic moron morons moronic imbecile stupid dumb dumbass fool foolish loser losers pathetic
    worthless useless disgusting scum trash garbage filth filthy vermin clown clowns freak creep jerk bastard
    bitch asshole crap shit shitty fuck fucking fucker retard retarded pig ugly liar coward degenerate parasite
    subhuman despicable repulsive vile
    dumm dummkopf trottel arschloch abschaum versager wertlos widerlich
    connard imbécile débile ordure minable abruti dégoûtant
    estúpido imbécil basura asqueroso inútil escoria payaso perdedor
""".split()
#: A word enters the lexicon if its share of toxic documents is this many times its share of the others.
ODDS = 10
#: Words that address the reader.
ADDRESS = "you your yours yourself u ur du dich dein sie tu toi vous votre tú ti usted te".split()

FEATURES = [
    "insults",
    "insult_share",
    "address_share",
    "near_address",
    "disguised",
    "disguised_share",
    "capitals",
    "exclamations",
    "symbols",
    "mixed_words",
    "words",
]
NEAR = 3

_WORD = re.compile(r"\w+")
_PLAIN = str.maketrans("013457@$!", "oieastasi")
_SPELLED = re.compile(r"\b\w(?:[.*_-]\w){2,}\b")
_DISGUISE = re.compile(r"[a-z]*[0-9@$!*][a-z0-9@$!*]*[a-z]")
_ADDRESS = frozenset(ADDRESS)
_CAPITALS = bytes(range(65, 91))
_SYMBOLS = b"#$%&*+/<=>@^_|~"


def learn_lexicon(docs: DataFrame, labels: DataFrame, per_class: int = 10_000) -> frozenset[str]:
    """Words that mark toxic texts, from about `per_class` documents of each class in `labels` (doc_id, toxic).

    A word has to be in 1 of 200 toxic texts, and in 4 at least. Copies of a text count
    once. Common insults are left out where they are ordinary words.
    """
    sizes = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, per_class / sizes.get(1.0, 1)).otherwise(per_class / sizes.get(0.0, 1))
    picked = labels.where(F.pmod(F.xxhash64("doc_id", F.lit(2)), F.lit(1 << 20)) < share * (1 << 20)).distinct()
    texts = docs.join(F.broadcast(picked), "doc_id").select("text", "toxic").distinct()
    toxic, other = texts.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    words = texts.select("toxic", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}_]+"))).alias("word"))
    shares = words.groupBy("word").agg(
        F.sum("toxic").alias("hits"), ((F.sum(1 - F.col("toxic")) + 0.5) / ((other or 0) + 1)).alias("elsewhere")
    )
    often = F.col("hits") / ((toxic or 0) + 1) / F.col("elsewhere")
    marks = shares.where((F.col("hits") >= max(4, (toxic or 0) / 200)) & (often >= ODDS))
    ordinary = shares.where(F.col("word").isin(INSULTS) & (often < 2))
    found = {r["word"] for r in marks.select("word").collect()}
    return frozenset(found | set(INSULTS) - {r["word"] for r in ordinary.collect()})


def text_features(text: str, lexicon: frozenset[str]) -> list[float]:
    """The values of FEATURES for one text."""
    lowered, data = text.lower(), text.encode()
    words = _WORD.findall(lowered)
    n, size = max(len(words), 1), max(len(data), 1)
    insults = [i for i, word in enumerate(words) if word in lexicon]
    address = [i for i, word in enumerate(words) if word in _ADDRESS]
    near = 0
    if insults and address:
        at = np.searchsorted(address, insults)
        sides = np.concatenate([[-1e9], address, [1e9]])
        near = int((np.minimum(insults - sides[at], sides[at + 1] - insults) <= NEAR).sum())
    mixed = _DISGUISE.findall(lowered)
    spelled = [re.sub(r"[.*_-]", "", word) for word in _SPELLED.findall(lowered)]
    disguised = sum(word.translate(_PLAIN).replace("*", "") in lexicon for word in [*mixed, *spelled])
    return [
        float(len(insults)),
        len(insults) / n,
        len(address) / n,
        float(near),
        float(disguised),
        disguised / n,
        (size - len(data.translate(None, _CAPITALS))) / size,
        data.count(b"!") / n,
        (size - len(data.translate(None, _SYMBOLS))) / size,
        len(mixed) / n,
        float(np.log1p(len(words))),
    ]


def add_features(docs: DataFrame, lexicon: frozenset[str]) -> DataFrame:
    """`docs` (doc_id, text) as doc_id and one column for each of FEATURES."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([text_features(t.as_py() or "", lexicon) for t in batch["text"]]).reshape(-1, len(FEATURES))
            columns = [batch["doc_id"], *(pa.array(rows[:, i]) for i in range(len(FEATURES)))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", *FEATURES])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(measure, ", ".join([f"doc_id {kind}", *(f"{f} double" for f in FEATURES)]))


def _calibrated(scored: DataFrame, raw: Column) -> Column:
    """Isotonic regression of `toxic` on `raw`, as a step function of `raw`.

    Scores are first gathered into 1,000 bins, so the steps fit on the driver.
    """
    bins = scored.groupBy(F.round(raw, 3).alias("at")).agg(F.avg("toxic").alias("share"), F.count(F.lit(1)).alias("n"))
    steps: list[list[float]] = []  # [first score, share, rows]
    for at, share, n in sorted(tuple(r) for r in bins.collect()):
        steps.append([at, share, n])
        while len(steps) > 1 and steps[-2][1] >= steps[-1][1]:
            _, share, n = steps.pop()
            first, before, m = steps.pop()
            steps.append([first, (before * m + share * n) / (m + n), m + n])
    if not steps:
        return raw
    starts, shares = F.lit([float(s[0]) for s in steps]), F.lit([float(s[1]) for s in steps])
    passed = F.size(F.filter(starts, lambda first: first <= F.round(raw, 3)))
    return F.element_at(shares, F.greatest(passed, F.lit(1)))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id and the calibrated `score` of every row of `docs` (doc_id, text).

    `labels` (doc_id, toxic: 0 or 1) names the documents to learn from. One in five of them,
    chosen by a hash of the id, is kept from the lexicon and the trees for calibration.
    """
    known = labels.select("doc_id", F.col("toxic").cast("double").alias("toxic")).where("toxic IN (0, 1)")
    part = F.pmod(F.xxhash64("doc_id"), F.lit(5))
    lexicon = learn_lexicon(docs, known.where(part != 0))
    features = stored(add_features(docs, lexicon), "toxicity_features")
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(features)
    learned = vectors.join(known, "doc_id").select("doc_id", "features", "toxic")
    classes = {r["toxic"]: r["count"] for r in learned.where(part != 0).groupBy("toxic").count().collect()}
    if len(classes) < 2:
        return features.select("doc_id", F.lit(1.0 if classes.get(1.0) else 0.0).alias("score"))
    trees = GBTClassifier(labelCol="toxic", maxIter=15, maxDepth=3, stepSize=0.3, seed=1).fit(learned.where(part != 0))
    raw = vector_to_array("probability")[1]
    calibrated = _calibrated(trees.transform(learned.where(part == 0)), raw)
    return trees.transform(vectors).select("doc_id", calibrated.alias("score"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every stored document; a fifth of the labels is held out to measure accuracy."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = read(spark, base_dir, "labels").where(F.crc32(F.col("doc_id").cast("string")) % 5 != 0)
    scores = score_toxicity(read(spark, base_dir, "documents"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
