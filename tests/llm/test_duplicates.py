"""Exact and near duplicates against plain-Python models, on small made-up texts."""

import hashlib
import random

import pytest

from webtables.llm.exact_dedup import copy_report, drop_copies
from webtables.llm.ngram_jaccard import drop_near_duplicates, near_duplicates
from webtables.operators.components import components

DOCS = "doc_id long, text string, kept string, size int"


def documents(spark, rows):
    """Rows of (doc_id, text) with two more columns whose names the operators also use."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], DOCS)


ODD = [(1, "a b"), (2, "a b"), (3, "A b"), (4, None), (5, ""), (6, " "), (2, "a b"), (None, "a b"), (None, None)]


def test_copy_report_keeps_the_largest_id(spark):
    got = copy_report(documents(spark, ODD)).collect()
    groups = {}
    for i, text in ODD:
        groups.setdefault(text or "", []).append(i)
    want = []
    for i, text in ODD:
        ids = groups[text or ""]
        keep = max((x for x in ids if x is not None), default=None)
        want.append((i, keep, len(ids), i == keep, hashlib.sha256((text or "").encode()).hexdigest()))
    assert sorted(map(repr, want)) == sorted(repr(tuple(r)) for r in got)


def test_drop_copies_leaves_one_whole_row_for_each_text(spark):
    docs = documents(spark, ODD)
    kept = drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(2, "a b"), (3, "A b"), (5, ""), (6, " ")]


def test_empty_tables_have_no_duplicates(spark):
    none = documents(spark, [])
    assert copy_report(none).count() == drop_copies(none).count() == 0
    assert near_duplicates(none).count() == drop_near_duplicates(none).count() == 0


def test_components_follow_long_paths_and_ignore_repeats(spark):
    path = [(i, i + 1) for i in range(20, 60)]
    edges = [*path, *path, (5, 5), (7, 3), (9, 7), *((100, x) for x in range(101, 160))]
    got = {r.node: r.root for r in components(spark.createDataFrame(edges, "src long, dst long")).collect()}
    want = {i: 20 for i in range(21, 61)} | {7: 3, 9: 3} | {x: 100 for x in range(101, 160)}
    assert got == want


def model_groups(rows, n, percent):
    """Every pair of texts compared in full."""
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
    lowest = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in group}
    return sorted((rows[i][0], len(sets[i]), lowest[group[i]]) for i in range(len(rows)))


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80)])
def test_near_duplicates_equal_the_comparison_of_all_pairs(spark, n, percent):
    rng = random.Random(n)
    vocabulary = [f"w{i}" for i in range(300)]
    line = rng.choices(vocabulary, k=25)
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "one"), (4, "ONE"), (5, "one two"), (6, "é é é é é é"), (7, "é é é é é é é")]
    for base in range(8):
        words = line + rng.choices(vocabulary, k=rng.randint(20, 260))
        for copy in range(12):
            edited = list(words)
            for _ in range(copy // 2):
                edited[rng.randrange(len(edited))] = rng.choice(vocabulary)
            rows.append((100 + base * 20 + copy, " ".join(edited)))
    rng.shuffle(rows)
    rows.append(rows[-1])
    got = near_duplicates(documents(spark, rows), n, percent)
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got.collect()) == model_groups(rows, n, percent)


def test_drop_near_duplicates_keeps_the_smallest_id_and_all_columns(spark):
    text = " ".join(f"w{i}" for i in range(200))
    rows = [(9, text), (4, text + " more"), (5, text + " else"), (6, "something quite different"), (7, None), (8, None)]
    kept = drop_near_duplicates(documents(spark, rows))
    assert sorted(r.doc_id for r in kept.collect()) == [4, 6, 7, 8]
    assert kept.columns == ["doc_id", "text", "kept", "size"]
