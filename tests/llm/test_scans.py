"""License notices, secrets and benchmark passages in small made-up texts."""

import hashlib
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import keep_uncontaminated
from tests.conftest import split_plans
from webtables.llm import words
from webtables.llm.decontaminate import benchmark_overlap, drop_contaminated, find_benchmark_passages
from webtables.llm.license_scan import NOTICES, PHRASES, license_report
from webtables.llm.secret_scan import RULES_VERSION, document_secrets, find_secrets, scan_versions

DOCS = "doc_id long, text string, hits string"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], DOCS)


def split_words(text):
    return re.findall("[^\\x00-\\x2f\\x3a-\\x60\\x7b-\\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_license_phrases_and_notices(spark):
    notice = NOTICES[0][1]
    changed = notice.replace("any person", "any other person").replace("free of charge", "freely")
    texts = [
        "x Under the MIT-License, under the mit license",
        "CC BY-NC and Apache License, Version 2.0",
        f"first {changed} last",
        "under the new mit license",
        "mit license " * 50,
        None,
        "",
        "CC BY-NC and Apache License, Version 2.0",
    ]
    got = {r.doc_id: r for r in license_report(documents(spark, texts)).collect()}
    assert [got[i].n_base for i in range(8)] == [2, 2, 0, 0, 0, 0, 0, 2]
    assert (got[0].first_word, got[0].last_word, got[0].base_labels) == (1, 5, "mit")
    assert got[1].base_labels == got[7].labels == "apache-2,cc-by-nc"
    assert (got[2].base_labels, got[2].labels, got[2].first_word) == ("", "mit", None)
    assert got[3].labels == got[4].labels == got[5].labels == ""
    assert got[5].n_words == got[6].n_words == 0
    assert all(0 <= r.score <= 1 for r in got.values())
    assert license_report(documents(spark, [])).count() == 0


MIT_OPENING = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files (the Software), to deal in the Software without restriction"
)
CREATIVE_COMMONS = "This work is licensed under a Creative Commons {} License"
FREE_SOFTWARE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {} "
    "as published by the Free Software Foundation"
)


LICENSED = [
    (CREATIVE_COMMONS.format("Attribution 4.0 International"), "cc-by"),
    (CREATIVE_COMMONS.format("Attribution-NonCommercial 4.0 International"), "cc-by-nc"),
    (CREATIVE_COMMONS.format("Attribution-ShareAlike 4.0 International"), "cc-by-sa"),
    (CREATIVE_COMMONS.format("Attribution-NoDerivs 3.0 Unported"), "cc-by-nd"),
    (CREATIVE_COMMONS.format("Attribution-Noncommercial-No Derivative Works 3.0 United States"), "cc-by-nc-nd"),
    (CREATIVE_COMMONS.format("Attribution-Other 4.0 International"), ""),
    (FREE_SOFTWARE.format("GNU General Public License"), "gpl"),
    (FREE_SOFTWARE.format("GNU Affero General Public License"), "agpl"),
    (FREE_SOFTWARE.format("GNU Lesser General Public License"), "lgpl"),
    (MIT_OPENING, "mit"),
    (MIT_OPENING.replace("any person", "any other person").replace("free of charge", "freely"), "mit"),
    (MIT_OPENING.replace("deal in", "deal with"), "ncsa"),
    ("SPDX-License-Identifier: MIT", "mit"),
    ("SPDX-License-Identifier: MIT-0", "mit-0"),
    ("SPDX-License-Identifier: CC-BY-NC-4.0", "cc-by-nc"),
    ("SPDX-License-Identifier: Other-1.0", ""),
    ("This is free and unencumbered software released into the public domain", "unlicense"),
    ("Distributed under the Boost Software License, Version 1.0", "boost"),
]


def test_similar_notices_are_told_apart(spark):
    texts = [f"Note: {text}. {text}, and more." for text, _ in LICENSED]
    got = {r.doc_id: r for r in license_report(documents(spark, texts)).collect()}
    for i, (text, want) in enumerate(LICENSED):
        size = (got[i].n_words - 3) // 2
        found = [(s.label, s.first_word, s.last_word) for s in got[i].notices]
        assert found == ([(want, 1, size), (want, size + 1, 2 * size)] if want else []), text


def test_whole_notices_get_their_own_label(spark):
    got = {r.doc_id: r.notices for r in license_report(documents(spark, [text for _, text, _ in NOTICES])).collect()}
    assert [[(s.label, s.covered) for s in got[i]] for i in range(len(NOTICES))] == [[(label, 1.0)] for label, _, _ in NOTICES]


def test_phrases_equal_those_at_every_place(spark):
    rng = random.Random(5)
    vocabulary = "under the mit license apache version 2 cc by nc CC-BY é".split()
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(60))) for _ in range(150)]
    texts += [" ".join(rng.choices([phrase for _, phrase in PHRASES] + vocabulary, k=rng.randrange(40))) for _ in range(150)]
    texts += ["cc by nc " * 30_000, "under the mit license " + "the mit " * 20_000 + "license under the mit license"]
    # Repeated ids, some with other texts, must not mix.
    docs = spark.createDataFrame([(i % 290 or None, t) for i, t in enumerate(texts + texts[:20])], "doc_id long, text string")
    want = []
    for i, text in enumerate(texts + texts[:20]):
        words = split_words(text)
        places = [(j, label) for label, p in PHRASES for j in range(len(words)) if words[j : j + len(p.split())] == p.split()]
        starts = [j for j, _ in places]
        labels = ",".join(sorted({label for _, label in places}))
        want.append((i % 290 or None, len(words), len(places), min(starts, default=None), max(starts, default=None), labels))
    got = license_report(docs).select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))


# The credentials below are made up for the tests.
@pytest.mark.parametrize(
    ("text", "want"),
    [
        ("password = hunter22", ["assign:0:19"]),
        ("é API_KEY:'abc.def'", ["assign:2:18"]),
        ("token=token:abcdefgh", []),
        ("token=ab secret", []),
        ("AKIA" + "A" * 16 + " AKIAB", ["access:0:20"]),
        ("x" + "0a" * 12 + "g", ["hex:1:25"]),
        ("secret=" + "0a" * 12, ["assign:0:31", "hex:7:31"]),
        ("paſſword=hunter22", []),
        ("", []),
    ],
)
def test_secret_spans(text, want):
    assert [f"{s['kind']}:{s['start']}:{s['end']}" for s in find_secrets(text)] == want


def test_ledger_scans_each_content_once(spark, tmp_path):
    ledger = str(tmp_path / "ledger")
    first = documents(spark, ["token=abcdefg", "token=abcdefg", None, "plain"])
    assert sorted(len(r.spans) for r in scan_versions(first, ledger).collect()) == [0, 0, 1, 1]
    assert spark.read.parquet(ledger).count() == 3
    second = documents(spark, ["plain", "", "secret: 1234567"])
    found = scan_versions(second, ledger)
    assert {r.row.doc_id: len(r.spans) for r in found.collect()} == {0: 0, 1: 0, 2: 1}
    scanned = spark.read.parquet(ledger)
    assert scanned.count() == scanned.select("blob").distinct().count() == 4
    assert {r.rules for r in scanned.collect()} == {RULES_VERSION}


def test_a_content_at_very_many_paths_is_split(spark, tmp_path):
    # Made-up credentials, one of them at most paths.
    texts = [f"token=abcdef{i if i % 4 == 0 else 0:06d}" for i in range(40_000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(16)
    for found in split_plans(spark, [lambda: scan_versions(docs, str(tmp_path / "ledger"))]):
        assert {(r.row.doc_id, len(r.spans)) for r in found.collect()} == {(i, 1) for i in range(40_000)}


def test_a_lasting_ledger_gives_the_same_digests(spark, tmp_path):
    # Made-up credentials.
    texts = ["token=abcdefg é", None, "x" + "0a" * 12 + " password: hunter22", "plain", "AKIA" + "B" * 16]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    ledger = str(tmp_path / "ledger")
    runs = [sorted(map(tuple, document_secrets(spark, str(tmp_path), ledger).collect())) for _ in range(2)]
    listed = ["assign:0:13", "", "hex:1:25,assign:26:44", "", "access:0:20"]
    counts = [(1, 0, 0), (0, 0, 0), (1, 0, 1), (0, 0, 0), (0, 1, 0)]
    want = [(i, *counts[i], hashlib.sha256(spans.encode()).hexdigest(), spans) for i, spans in enumerate(listed)]
    assert runs == [want, want]
    assert spark.read.parquet(ledger).count() == len(texts)


def model_passages(text, items, n):
    """Word numbers of all windows of the items in `text`, and the items that have them, by comparing all places."""
    words, hit, found = split_words(text), set(), set()
    for item, question in items:
        asked = split_words(question)
        size = min(n, len(asked))
        for i in range(len(asked) - size + 1 if asked else 0):
            for j in range(len(words) - size + 1):
                if words[j : j + size] == asked[i : i + size]:
                    hit |= set(range(j, j + size))
                    found.add(item)
    return len(words), hit, sorted(found - {None})


@pytest.mark.parametrize("n", [1, 2, 3, 10])
def test_benchmark_passages_equal_the_comparison_of_all_places(spark, n):
    rng = random.Random(n)
    word = lambda: rng.choice(["a", "B", "b", "é", "É", "x1", "the", "\U0001f600", "ſ"])
    items = [(f"q{i % 17}", " ".join(word() for _ in range(rng.randint(1, 24)))) for i in range(20)]
    items += [("none", None), ("marks", "?!"), (None, items[0][1]), ("same", items[1][1])]
    texts = [None, "", "?", "a"]
    for _ in range(60):
        parts = [rng.choice(items)[1] or "" if rng.random() < 0.6 else " ".join(word() for _ in range(rng.randint(0, 9))) for _ in range(5)]
        texts.append(rng.choice([" ", ", ", "\n"]).join(p[rng.randint(0, 3) :].replace(" ", rng.choice([" ", "--"])) for p in parts))
    docs = documents(spark, texts)
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for blocks in (10_000, 60):
        for row in find_benchmark_passages(docs, benchmark, n, block_chars=blocks).collect():
            text = texts[row.row.doc_id]
            hit = {i for s in row.spans for i in range(s.first_word, s.last_word + 1)}
            assert (row.n_words, hit, row["items"]) == model_passages(text, items, n)
            for s in row.spans:
                words = model_passages(text[s.start : s.end], [], n)[0]
                assert words == s.last_word - s.first_word + 1 and text[s.start : s.end].strip(" ,-\n?") == text[s.start : s.end]


def test_columns_of_the_benchmark_report(spark, tmp_path):
    asked = [f"w{i}" for i in range(40)]
    items = [("b", " ".join(asked[:15])), ("a", " ".join(asked[5:18])), ("c", "other")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    documents(spark, [" ".join(asked[2:20]), None]).write.parquet(str(tmp_path / "documents.parquet"))
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    got = sorted(map(tuple, benchmark_overlap(spark, str(tmp_path)).collect()))
    assert got == [(0, 18, 16, 2, digest("a,b"), True), (1, 0, 0, 0, digest(""), False)]


def test_documents_with_benchmark_passages_go(spark):
    words = [f"w{i}" for i in range(40)]
    benchmark = spark.createDataFrame([("a", " ".join(words[:15])), ("c", "Short one")], "item_id string, text string")
    docs = documents(spark, [" ".join(words[2:20]), "a short ONE", " ".join(words[:9]), "shortone", None, ""])
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 5]
    assert drop_contaminated(docs, benchmark.where(F.lit(False))).count() == 6
    assert drop_contaminated(docs.where(F.lit(False)), benchmark).count() == 0


def test_a_sentence_shared_by_many_items_does_not_multiply_hits(spark):
    shared = "choose the one answer below that fits the question best of all"
    benchmark = spark.createDataFrame([(f"q{i}", f"{shared} number {i}") for i in range(5000)], "item_id string, text string")
    row = find_benchmark_passages(documents(spark, [f"{shared}. " * 200]), benchmark).first()
    assert len(row.spans) <= 200 and len(row["items"]) == 5000


def test_long_texts_are_hashed_in_slices(monkeypatch):
    rng = random.Random(3)
    texts = pa.array(["".join(rng.choice("ab é ") for _ in range(n)) for n in (0, 5, 70, 900)] + [None, "x" * 99, " "])
    whole = [w.tolist() for w in words.each_text(texts, words.ALPHANUMERIC)]
    monkeypatch.setattr(words, "SLICE_BYTES", 16)
    assert [w.tolist() for w in words.each_text(texts, words.ALPHANUMERIC)] == whole


def test_short_benchmark_answers_drop_no_documents(spark, tmp_path):
    question = "which of these eight rivers is the longest"
    items = [("a", "Yes"), ("b", question), ("c", "the longest river of them all is")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = documents(spark, ["yes, it is", f"Asked {question}?", "the longest river of them all is here", None])
    assert sorted(r.doc_id for r in keep_uncontaminated(spark, docs, str(tmp_path)).collect()) == [0, 2, 3]
