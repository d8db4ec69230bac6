"""A manifest that proves what a dataset holds: Merkle trees over its documents.

Every document is a leaf. The leaves of a source, in order of `doc_id`, form a tree in which
up to three neighbours become one node, and the roots of the sources, in order of the
source, form a last tree whose root names the whole dataset. A document's proof holds the
digests beside its path, so one document can be checked against the root alone.

Nodes are numbered within their tree. Those of six levels (729 leaves at most) share a
window, in which lag and lead at fixed offsets bring a node its neighbours: on level k they
stand 3**k rows away. The first row of a run hashes the parent. The nodes that are left form
the next table. A source of any size so spreads over many small windows, and no task or
driver ever holds a tree.

Null in a column has a digest of its own, apart from the empty text. A null source is a source
like any other and comes first. Rows that repeat an id are leaves of their own, in order
of their digests. An empty table has an empty manifest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webtables.llm.inputs import stored

#: The columns a leaf covers, in this order.
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
#: Nodes under one parent.
FANOUT = 3
#: Levels climbed in one window.
LEVELS = 6
BLOCK = FANOUT**LEVELS

_PROOF = "array<struct<left:binary,right:binary>>"


def leaf_digest(**replaced: Column) -> Column:
    """The digest (hex) of a document: each field as its byte count and value, or `-` for null.

    A field is read from the column of its name unless `replaced` gives another.
    """
    fields = [replaced.get(name, F.col(name)).cast("string") for name in FIELDS]
    parts = [F.coalesce(F.concat(F.octet_length(f).cast("string"), F.lit(":"), f), F.lit("-")) for f in fields]
    return F.sha2(F.concat(*parts), 256)


def _hex(digest: str | Column) -> Column:
    return F.lower(F.hex(digest))


def _numbered(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """`rows` with `idx`, their place within their `tree` from 0, and `n`, the size of the tree.

    Rows are sorted over all tasks and counted per task, so a large tree is never in one task.
    """
    placed = rows.orderBy("tree", *order).select(
        "*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")
    )
    placed = stored(placed, name)
    parts = placed.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("rows"), F.min("row").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("part")) - F.col("rows") - F.col("first")
    parts = parts.select("tree", "part", before.alias("shift"), F.sum("rows").over(tree).alias("n"))
    return placed.join(parts, ["tree", "part"]).withColumn("idx", F.col("row") + F.col("shift")).drop("part", "row", "shift")


def _climb_blocks(nodes: DataFrame) -> DataFrame:
    """`nodes` (tree, idx, n, node: hex, ...) with `proof`, their way up through LEVELS levels.

    The first row of each block gets the digest of the block as `top`.
    """
    window = "OVER (PARTITION BY tree, block ORDER BY idx)"
    rows = nodes.selectExpr("*", f"idx DIV {BLOCK} AS block", "node AS top").drop("node")
    for level in range(LEVELS):
        # Only rows that stand for a node of this level have a `top`. A tree down to one node grows no further.
        gap = FANOUT**level
        near = {f"{side}{i}": f"{side}(top, {i * gap}) {window} AS {side}{i}" for side in ("lag", "lead") for i in (1, 2)}
        rows = rows.selectExpr("*", f"idx DIV {gap} % {FANOUT} AS slot", *near.values())
        left = "CASE slot WHEN 0 THEN '' WHEN 1 THEN lag1 ELSE lag2 || lag1 END"
        right = "CASE slot WHEN 0 THEN concat_ws('', lead1, lead2) WHEN 1 THEN coalesce(lead1, '') ELSE '' END"
        rows = rows.selectExpr(
            "* EXCEPT (top)",
            f"IF(n > {gap} AND top IS NOT NULL, struct(unhex({left}) AS left, unhex({right}) AS right), NULL) AS step{level}",
            f"CASE WHEN n <= {gap} OR top IS NULL THEN top WHEN slot = 0 THEN sha2(concat_ws('', top, lead1, lead2), 256) END AS top",
        ).drop("slot", *near)
    rows = rows.selectExpr("*", f"CAST(array() AS {_PROOF}) AS proof")
    for level in reversed(range(LEVELS)):
        # The way up from the parent is in the first row of the run.
        gap = FANOUT**level
        first = f"CASE idx DIV {gap} % {FANOUT} WHEN 0 THEN proof WHEN 1 THEN lag(proof, {gap}) {window} ELSE lag(proof, {2 * gap}) {window} END"
        rows = rows.selectExpr("* EXCEPT (proof)", f"{first} AS above").selectExpr(
            f"* EXCEPT (above, step{level})",
            f"CASE WHEN idx % {gap} > 0 THEN NULL WHEN step{level} IS NULL THEN above ELSE array(step{level}) || above END AS proof",
        )
    return rows


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """The stored blocks of `nodes`, those of the nodes above them, and so on up to the roots."""
    levels = []
    while True:
        levels.append(stored(_climb_blocks(nodes), "manifest_nodes"))
        if levels[-1].where(F.col("n") > BLOCK).isEmpty():
            return levels
        nodes = levels[-1].where(F.expr(f"idx % {BLOCK} = 0")).select(
            "tree", F.col("block").alias("idx"), F.expr(f"(n + {BLOCK - 1}) DIV {BLOCK}").alias("n"), F.col("top").alias("node")
        )


def _descend(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The nodes of the lowest level with whole proofs.

    `above` (tree, block, above, ...) has the proof of each tree's root; its other columns
    go to all nodes of the tree. Blocks are small, so no join has a hot key.
    """
    for level in reversed(levels):
        nodes = level.join(above, ["tree", "block"]).withColumn("proof", F.concat("proof", "above")).drop("above", "block")
        others = [c for c in above.columns if c not in ("tree", "block", "above")]
        above = nodes.select("tree", F.col("idx").alias("block"), F.col("proof").alias("above"), *others)
    return nodes


def build_manifest(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The leaf, proof and roots of every row of `docs` (the columns of FIELDS; others are ignored).

    Returns doc_id, source, leaf, subroot (of its source), root (of all) and `proof`, the
    digests left and right of the path from the leaf up; then the columns of `keep`. Digests are
    hex texts, but binary within `proof`.
    """
    keep = keep or []
    # A mark before the name tells an empty source from none and keeps the order.
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    kept = [F.col(f"`{c}`").alias(f"kept{i}") for i, c in enumerate(keep)]
    leaves = stored(docs.select("doc_id", tree.alias("tree"), F.unhex(leaf_digest()).alias("leaf"), *kept), "manifest_leaves")
    documents = _climb(_numbered(leaves, ["doc_id", "leaf"], "manifest_order").withColumn("node", _hex("leaf")))

    sources = documents[-1].where("idx = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("top").alias("node"))
    forest = _climb(_numbered(sources, ["name"], "manifest_sources").withColumn("subroot", F.col("node")))
    top = forest[-1].where("idx = 0").select("top").first()
    start = forest[-1].where("idx = 0").select("tree", "block", F.array().cast(_PROOF).alias("above"))
    roots = _descend(forest, start).select(
        F.col("name").alias("tree"), F.lit(0).cast("long").alias("block"), F.col("proof").alias("above"), "subroot"
    )
    return _descend(documents, roots).select(
        "doc_id",
        F.when(F.col("tree") != "", F.substring("tree", 2, 2**31 - 1)).alias("source"),
        _hex("leaf").alias("leaf"),
        "subroot",
        F.lit(top.top if top else None).cast("string").alias("root"),
        "proof",
        *[F.col(f"kept{i}").alias(c) for i, c in enumerate(keep)],
    )


def fold_proof(leaf: str | Column, proof: str | Column = "proof") -> Column:
    """The root that `leaf` (hex) leads to: it equals the dataset's root if the document is unchanged."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, leaf, lambda node, s: F.sha2(F.concat(_hex(s["left"]), node, _hex(s["right"])), 256))


def proof_digest(proof: str | Column = "proof") -> Column:
    """The digest of all digests of a proof, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(_hex(s["left"]), _hex(s["right"]))), ""), 256)
