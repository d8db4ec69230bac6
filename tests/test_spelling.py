"""Similar names against the comparison of all pairs."""

import random

from tests.conftest import pairs_df
from webtables.operators.spelling import LONG, similar_entity_names, similar_names


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def changed(rng, name, times):
    for _ in range(times):
        at, kind = rng.randrange(len(name) + 1), rng.randrange(3)
        name = name[:at] + (rng.choice("abé\U0001f600") if kind else "") + name[at + (kind != 1) :]
    return name


def test_similar_names_equal_the_comparison_of_all_pairs(spark):
    rng = random.Random(7)
    names = {"ab", "cd", "é", "a", "xyz"}
    for size in [*range(1, 12), *range(LONG - 4, LONG + 6), 90, 400]:
        base = "".join(rng.choice("abcdefgé") for _ in range(size))
        names |= {base, *(changed(rng, base, rng.randint(1, 3)) for _ in range(12))}
    names = sorted(names - {""}, key=lambda n: n.encode())
    got = {tuple(r) for r in similar_names(spark.createDataFrame([(n,) for n in names], "name string")).collect()}
    want = {
        (a, b, d)
        for i, a in enumerate(names)
        for b in names[i + 1 :]
        if abs(len(a) - len(b)) <= 2 and (d := edits(a, b)) <= 2
    }
    assert got == want and len(want) > 300


def test_counts_and_shared_values(spark):
    pairs = [("Lion", "leonine"), ("lion", "Regal"), ("LION", "leonine [1]"), ("Lyon", "regal"), ("Lyon", "french"), ("Ox", "bovine"), ("Lin", "N/A")]
    got = similar_entity_names(pairs_df(spark, pairs)).collect()
    assert [tuple(r) for r in got] == [("lion", "lyon", 1, 3, 2, 1)]
