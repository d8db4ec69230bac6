"""Dataset manifests against a plain-Python tree, on small made-up documents."""

import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from webtables.llm import merkle

DOCS = "doc_id long, source string, lang string, n_chars long, text string, leaf int, tree string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(nodes):
    """The root over `nodes` and, for each, the digests beside its path."""
    proofs, groups = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i, members in enumerate(groups):
            run = i - i % 3
            beside = [nodes[j] for j in range(run, min(run + 3, len(nodes))) if j != i]
            for member in members:
                proofs[member] += beside
        nodes = [digest(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
        groups = [sum(groups[i : i + 3], []) for i in range(0, len(groups), 3)]
    return nodes[0], proofs


def model(rows):
    trees = {}
    for row in rows:
        trees.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf(row), row[0]))
    names = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    climbed = {name: climb([x[2] for x in sorted(trees[name], key=lambda x: x[:3])]) for name in names}
    root, above = climb([climbed[name][0] for name in names])
    return Counter(
        (x[3], name, x[2], climbed[name][0], root, digest(*proof, *up))
        for name, up in zip(names, above, strict=True)
        for x, proof in zip(sorted(trees[name], key=lambda x: x[:3]), climbed[name][1], strict=True)
    )


def documents(spark, rows):
    """`rows` with two more columns whose names the manifest also uses."""
    return spark.createDataFrame([(*r, 1, "x") for r in rows], DOCS)


@pytest.fixture(scope="module")
def rows():
    sizes = {None: 5, "": 1, "b": 2, "a": 3, "é": 4, "z": 28, "\U0001f600": 10, "￮": 9, "hot": 2200}
    texts = ["one\ntwo", "", None, "é\n" * 50, "x" * 5000]
    made = [
        (n * 7 % 2203 + place * 10_000, source, [None, "en", ""][n % 3], [None, n][n % 2], texts[n % 5])
        for place, (source, size) in enumerate(sizes.items())
        for n in range(size)
    ]
    return [*made, made[20], made[20], (None, "b", None, None, None), (made[9][0], *made[9][1:4], "other text")]


def test_manifest_equals_a_tree_built_in_order(spark, rows):
    manifest = merkle.build_manifest(documents(spark, rows).repartition(5))
    got = manifest.select("doc_id", "source", "leaf", "subroot", "root", merkle.proof_digest())
    assert Counter(map(tuple, got.collect())) == model(rows)


def test_proofs_tell_changed_documents(spark, rows):
    shorter = F.replace("text", F.lit("\n"), F.lit(""))
    docs = documents(spark, rows).withColumn("received", merkle.leaf_digest(text=shorter))
    checked = merkle.build_manifest(docs, keep=["received", "text"]).withColumn("folded", merkle.fold_proof("received"))
    for row in checked.select("text", (F.col("folded") == F.col("root")).alias("same")).collect():
        assert row.same == ("\n" not in (row.text or ""))


def test_small_and_empty_tables(spark):
    assert merkle.build_manifest(documents(spark, [])).count() == 0
    one = [(3, "a", "en", 1, "x")]
    row = merkle.build_manifest(documents(spark, one)).first()
    assert row.leaf == row.subroot == row.root == leaf(one[0]) and row.proof == []
