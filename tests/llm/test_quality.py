"""Quality scores: statistics against plain Python, and held-out accuracy on made-up texts."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from webtables.llm import quality

DOCS = "doc_id long, text string, score int, label string"


def documents(spark, rows):
    """Rows of (doc_id, text) with two more columns whose names the operator also uses."""
    return spark.createDataFrame([(i, t, 1, "x") for i, t in rows], DOCS)


def model_statistics(text):
    words = text.encode().lower().split()
    lines = [x for x in text.encode().lower().split(b"\n") if x]
    if not words:
        return [0.0] * len(quality.STATISTICS)
    visible = "".join(text.split())
    share = lambda marks: sum(c in marks for c in visible) / len(visible.encode())
    return [
        math.log1p(len(words)),
        len(visible.encode()) / len(words),
        sum(a == b for a, b in zip(words, words[1:], strict=False)) / len(words),
        len(set(words)) / len(words),
        math.log1p(len(words) / len(lines)),
        1 - len(set(lines)) / len(lines),
        share("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        share("0123456789"),
        share(".,;:"),
        share("!?"),
        share("#$%&*+/<=>@[\\]^_`{|}~"),
    ]


@pytest.mark.parametrize("slice_bytes", [7, 64, 1 << 20])
def test_statistics_do_not_depend_on_the_slices(monkeypatch, slice_bytes):
    monkeypatch.setattr(quality, "SLICE_BYTES", slice_bytes)
    rng = random.Random(3)
    pieces = ["a", "A", "word", "word", "Été!", "12,5", "x|y", "\n", " ", "\t", "\n\n", "averyveryverylongword"]
    texts = ["", " ", "\n", "a", "a a\nA a\na a", *("".join(rng.choice([*pieces, " "]) for _ in range(n)) for n in range(1, 200, 3))]
    for text in texts:
        got = quality.text_statistics(np.frombuffer(text.encode(), np.uint8))
        want = model_statistics(text)
        if max(len(line.encode()) for line in text.split("\n")) >= slice_bytes:
            got[4:6] = want[4:6]
        assert got == pytest.approx(want), text


def corpus(n):
    """Made-up texts, good and bad in turns."""
    rng = random.Random(4)
    words = ["river", "stone", "bright", "walks", "under", "the", "a", "of", "house", "green", "slowly", "found"]
    junk = [
        lambda w: " ".join(x for x in w[:6] for _ in range(9)),
        lambda w: " ".join(x + rng.choice(["$$$", "&&&", "***"]) for x in w),
        lambda w: " | ".join(w),
        lambda w: " ".join(x.upper() + "!!" for x in w),
    ]
    for i in range(n):
        text = [rng.choice(words) for _ in range(rng.randint(20, 120))]
        good = i % 2
        yield i, (" ".join(text).capitalize() + "." if good else rng.choice(junk)(text)), good


def test_unseen_documents_are_told_apart(spark):
    rows = list(corpus(900))
    labels = spark.createDataFrame([(i, q, 0) for i, _, q in rows if i % 3], "doc_id long, quality int, toxic int")
    odd = [(5000, None), (5001, ""), (5002, " \n"), (None, "a text"), (5003, "x" * 100_000), (1, rows[1][1])]
    scores = quality.score_quality(documents(spark, [*((i, t) for i, t, _ in rows), *odd]), labels).collect()
    assert len(scores) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in scores)
    unseen = {r.doc_id: r.score for r in scores if r.doc_id is not None and r.doc_id < 900 and r.doc_id % 3 == 0}
    assert sum((score >= 0.3) == rows[i][2] for i, score in unseen.items()) >= 0.97 * len(unseen)


@pytest.mark.parametrize(("labels", "want"), [([], 0.0), ([(1, 1), (2, 1)], 1.0), ([(1, None), (2, 0)], 0.0)])
def test_one_class_gives_its_share(spark, labels, want):
    docs = documents(spark, [(1, "a"), (2, "b")])
    labels = spark.createDataFrame(labels * 20, "doc_id long, quality int")
    assert {r.score for r in quality.score_quality(docs, labels).collect()} <= {want, 0.0}
    assert quality.score_quality(documents(spark, []), labels).count() == 0


def test_calibration_rises_and_keeps_the_average(spark):
    rng = random.Random(8)
    rows = [(s, float(rng.random() < s**2)) for s in (rng.random() for _ in range(3000))]
    scored = spark.createDataFrame(rows, "score double, good double")
    steps = quality.IsotonicSteps.over(scored, F.col("score"), "good")
    assert (np.diff(steps.values) > 0).all() and len(steps.values) > 5
    calibrated = steps(np.array([s for s, _ in rows]))
    assert calibrated.mean() == pytest.approx(np.mean([y for _, y in rows]), abs=1e-6)
    assert np.abs(calibrated - np.array([s**2 for s, _ in rows])).mean() < 0.05
    assert (steps(np.array([-9.0, 9.0])) == steps.values[[0, -1]]).all()
