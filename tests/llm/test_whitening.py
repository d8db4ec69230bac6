"""Whitening against covariances computed directly with exact fractions, on small random vectors."""

import math
import random
from fractions import Fraction

import numpy as np
import pytest

from webtables.llm import whitening

VECTORS = "vec_id long, embedding array<float>, x int, component string"


def vectors(spark, rows):
    """Rows of (vec_id, embedding) with two more columns whose names the operator also uses."""
    return spark.createDataFrame([(i, v, 1, "x") for i, v in rows], VECTORS)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    made = []
    for i in range(400):
        a, b, c = (rng.gauss(0, s) for s in (0.9, 0.5, 0.2))
        made.append((i, [a + b, a - b + 3, c, a + c, rng.gauss(-2, 0.05), 0.25]))
    odd = [(900, None), (901, []), (902, [math.nan] * 6), (903, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (904, [math.inf] * 6), (905, [1.0])]
    return [*made, *made[:50], *((1000 + i, made[7][1]) for i in range(300)), *odd]


def test_whitening_equals_the_direct_covariance(spark, rows, tmp_path):
    vectors(spark, rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = whitening.whitened_embeddings(spark, str(tmp_path)).collect()

    usable = [(i, [math.floor(256 * float(np.float32(c))) for c in v]) for i, v in rows if i < 900 or i >= 1000]
    fit = sorted({tuple(x) for _, x in usable})
    n, sums = len(fit), [sum(column) for column in zip(*fit, strict=True)]
    centred = [[Fraction(n * v - s, n) for v, s in zip(x, sums, strict=True)] for x in fit]
    v = np.array([[float(sum(x[i] * x[j] for x in centred) / n) for j in range(6)] for i in range(6)])
    values, components = np.linalg.eigh(v)
    assert len(got) == 4 * len(usable)
    assert sorted((r.vec_id, r.deviation) for r in got if r.component == 1) == sorted(
        (i, sum((n * a - s) ** 2 for a, s in zip(x, sums, strict=True))) for i, x in usable
    )
    want = {i: (np.array(x) - np.array(sums) / n) @ components[:, ::-1] / np.sqrt(np.maximum(values[::-1], 1e-9)) for i, x in usable}
    for component in (1, 2, 3, 4):
        mine = [r for r in got if r.component == component]
        signs = {round(r.whitened / want[r.vec_id][component - 1], 9) for r in mine}
        assert signs in ({1.0}, {-1.0})
        assert {round(r.explained, 12) for r in mine} == {round(values[-component] / np.trace(v), 12)}
    assert {r.n for r in got} == {n}
    assert got[0].identity_error < 1e-9


def test_large_entries_stay_exact(spark):
    rng = random.Random(6)
    rows = [(i, [rng.uniform(-1, 1) * 2.0**e for e in (0, 20, 39)]) for i in range(50)]
    x = whitening.whole_vectors(vectors(spark, rows))
    model = whitening.fit_whitening(x)
    exact = [[math.floor(256 * float(np.float32(c))) for c in v] for _, v in rows]
    assert model.sums == [sum(column) for column in zip(*exact, strict=True)]
    deviations = [sum((50 * a - s) ** 2 for a, s in zip(x, model.sums, strict=True)) for x in exact]
    got = whitening.whiten(x, model).where("component = 1").collect()
    assert {r.vec_id: r.deviation for r in got} == {i: d if d < 2**63 else None for i, d in enumerate(deviations)}


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [0.5, 0.5]), (2, [0.5, 0.5])]])
def test_vectors_without_variance_give_no_components(spark, rows, tmp_path):
    vectors(spark, rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert whitening.whitened_embeddings(spark, str(tmp_path)).count() == 0
