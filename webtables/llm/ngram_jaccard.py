"""Near duplicates: documents whose sets of word n-grams have a high Jaccard similarity.

The join is exact. All n-grams are ordered from rare to frequent; two sets that
are similar enough must share one of the first few, the prefix. The steps:

1. Count all n-grams of all documents in a fixed-size sketch. It only orders the
   n-grams, so its rounding costs time and never a link.
2. Keep one row per distinct set, with its size, its prefix and a 256-bit parity
   sketch. Copies collapse here, however many there are.
3. Within each prefix n-gram, pair every set with one hub, the set that has the
   fewest rarer n-grams. This is linear even if a third of all sets share it.
4. Verify those pairs, first on their prefixes and then on the full sets, and label
   connected components.
5. Pair what is left: sets that share a prefix n-gram and lie in different
   components. Lengths, positions in the prefix and the parity sketches (a bound on
   how much the rest of the sets differ) rule out most pairs before verification.

A link inside a component found before is not looked for again, because it cannot
change the groups. N-grams and sets are compared by 64-bit hashes.

Words are split at ASCII white space, with A-Z read as a-z. A text of fewer words
than n is one n-gram; a null, empty or blank text has none and links with nothing.
Rows repeated under one id belong to the same group if their texts are similar.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webtables.llm.fold import fold
from webtables.llm.inputs import read, stored
from webtables.llm.words import SPACED, each_text_ngrams, mix, ngrams
from webtables.operators.components import components

#: Powers of two: counters of the frequency sketch, and marks of the filter of wanted sets.
SKETCH_BITS = 22
FILTER_BITS = 24

_SETS = (
    "doc_id long, text_key binary, set_id long, size int, p0 long, p1 long, p2 long, p3 long, prefix array<long>"
)


def _gram_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text."""
    for words, grams in each_text_ngrams(texts, SPACED, n):
        if len(grams) == 0 and len(words):
            grams = ngrams(words, len(words))
        yield np.unique(grams)


def _set_id(grams: np.ndarray) -> int:
    """A hash of the whole set."""
    return int((mix(grams).sum(dtype=np.uint64) + np.uint64(len(grams))).view(np.int64))


def _parity(grams: np.ndarray) -> np.ndarray:
    """256 bits, each telling whether an odd number of n-grams falls on it.

    Two such sketches differ in at most as many bits as the sets differ in n-grams.
    """
    odd = np.bincount((grams & np.uint64(255)).astype(np.int64), minlength=256) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    values = np.concatenate(arrays) if arrays else np.empty(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.unhex(F.md5("text")).alias("text_key"), "text")


def _describe_sets(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """One row per document: its set's hash, size, parity sketch and rare-first prefix."""

    def count(total: np.ndarray, batch: pa.RecordBatch) -> None:
        for _, grams in each_text_ngrams(batch["text"], SPACED, n):
            if len(grams):
                np.add.at(total, (grams >> np.uint64(64 - SKETCH_BITS)).astype(np.int64), 1)

    counts = docs.sparkSession.sparkContext.broadcast(fold(docs.select("text"), 1 << SKETCH_BITS, count, sent=np.uint8))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, parities, prefixes = [], [], [], []
            for grams in _gram_sets(batch["text"], n):
                size = len(grams)
                # Two similar sets share at least this many n-grams, so one lies in the rest.
                needed = -(-percent * size // 100)
                often = counts.value[(grams >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)]
                prefixes.append(grams[np.argsort(often, kind="stable")[: size - needed + 1]] if size else grams)
                ids.append(_set_id(grams) if size else 0)
                sizes.append(size)
                parities.append(_parity(grams))
            parity = np.array(parities, np.int64).reshape(-1, 4)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text_key": batch["text_key"],
                    "set_id": pa.array(ids, pa.int64()),
                    "size": pa.array(sizes, pa.int32()),
                    **{f"p{i}": pa.array(parity[:, i]) for i in range(4)},
                    "prefix": _lists(prefixes),
                }
            )

    return _keyed(docs).mapInArrow(describe, _SETS)


def _name_sets(docs: DataFrame, n: int) -> DataFrame:
    """The set of each document: doc_id, text_key, set_id, size."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(_set_id(grams), len(grams)) if len(grams) else (0, 0) for grams in _gram_sets(batch["text"], n)]
            ids, sizes = np.array(found, np.int64).reshape(-1, 2).T
            columns = [batch["doc_id"], batch["text_key"], pa.array(ids), pa.array(sizes)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text_key", "set_id", "size"])

    return _keyed(docs).mapInArrow(name, "doc_id long, text_key binary, set_id long, size long")


def _filter_slots(set_ids: np.ndarray) -> np.ndarray:
    return (mix(set_ids.view(np.uint64)) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def _full_sets(docs: DataFrame, pairs: DataFrame, n: int) -> DataFrame:
    """The n-grams of every set named in `pairs`, once each: (set_id, grams).

    A filter of fixed size travels to the tasks, so that most texts which are in
    no pair are dropped where they are read. The rest of them fall out in the join.
    """

    def mark(total: np.ndarray, batch: pa.RecordBatch) -> None:
        for side in ("src", "dst"):
            total[_filter_slots(batch[side].to_numpy())] = 1

    wanted = docs.sparkSession.sparkContext.broadcast(fold(pairs, 1 << FILTER_BITS, mark, np.uint8))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            ids, sets = [], []
            for grams in _gram_sets(batch["text"], n):
                set_id = _set_id(grams)
                if set_id not in seen and wanted.value[_filter_slots(np.array([set_id]))[0]]:
                    seen.add(set_id)
                    ids.append(set_id)
                    sets.append(grams)
            yield pa.record_batch({"set_id": pa.array(ids, pa.int64()), "grams": _lists(sets)})

    found = docs.select("text").mapInArrow(pick, "set_id long, grams array<long>")
    return stored(found.groupBy("set_id").agg(F.first("grams").alias("grams")), "ngram_sets")


def _share_prefixes(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose prefixes have as many n-grams in common as those of similar sets must have.

    Similar sets share `needed` n-grams, and no more than what lies behind the prefix can be missing in it.
    """
    a = sets.selectExpr("set_id AS src", "size", "prefix")
    b = sets.selectExpr("set_id AS dst", "size AS size2", "prefix AS prefix2")
    needed = F.ceil((F.col("size") + F.col("size2")) * percent / (100 + percent))
    behind = F.greatest(F.col("size") - F.size("prefix"), F.col("size2") - F.size("prefix2"))
    enough = F.size(F.array_intersect("prefix", "prefix2")) >= needed - behind
    return stored(pairs.join(a, "src").join(b, "dst").where(enough).select("src", "dst"), "ngram_pairs")


def _verified(docs: DataFrame, pairs: DataFrame, sets: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough: (src, dst)."""
    pairs = _share_prefixes(pairs, sets, percent)
    sets = _full_sets(docs, pairs, n)
    both = pairs.join(sets.toDF("src", "a"), "src").join(sets.toDF("dst", "b"), "dst")
    shared = F.size(F.array_intersect("a", "b"))
    return both.where(shared * (100 + percent) >= (F.size("a") + F.size("b")) * percent).select("src", "dst")


def _may_link(percent: int) -> str:
    """Whether sizes and positions of the first shared n-gram leave enough room for overlap."""
    return f"least(size - pos, size2 - pos2) * {100 + percent}L >= (size + size2) * {percent}L"


def _own_row() -> Column:
    """A document as it competes to name its group: smallest id first, missing ids last."""
    return F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "text_key")


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least `percent` / 100.

    Returns one row per row of `docs` (doc_id, text): doc_id, text_key (128-bit
    digest of the text), n_shingles, component_id (the smallest doc_id reachable by
    links) and keep_key (the text_key of that document). An empty table gives an empty one.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sets = stored(
        _describe_sets(docs, n, percent)
        .where("size > 0")
        .groupBy("set_id")
        .agg(
            *[F.first(c).alias(c) for c in ("size", "p0", "p1", "p2", "p3", "prefix")],
            F.min(_own_row()).alias("low"),
        ),
        "ngram_classes",
    )

    postings = sets.select("set_id", "size", F.posexplode("prefix").alias("pos", "gram"))
    place = F.col("pos").cast("long") * (1 << 32) + F.col("size")
    hubs = (
        postings.groupBy("gram")
        .agg(F.count(F.lit(1)).alias("sets"), F.min_by("set_id", place).alias("hub"), F.min(place).alias("place"))
        .where("sets > 1")
        .selectExpr("gram", "hub", "int(place >> 32) AS pos2", "int(place & 4294967295) AS size2")
    )
    shared = stored(postings.join(hubs, "gram"), "ngram_postings")

    ordered = [F.least("set_id", "other").alias("src"), F.greatest("set_id", "other").alias("dst")]
    near_hub = shared.withColumnRenamed("hub", "other").where("set_id <> other").where(_may_link(percent))
    first = stored(near_hub.select(*ordered).distinct(), "ngram_pairs")
    links = stored(_verified(docs, first, sets, n, percent), "ngram_links")
    roots = components(links)

    sketches = sets.select("set_id", "p0", "p1", "p2", "p3").join(
        roots.withColumnRenamed("node", "set_id"), "set_id", "left"
    )
    placed = shared.join(sketches.withColumn("root", F.coalesce("root", "set_id")), "set_id")
    mixed = placed.groupBy("gram").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    placed = stored(
        placed.join(mixed.select("gram"), "gram").select(
            "gram", "set_id", "size", "pos", "hub", "root", "p0", "p1", "p2", "p3"
        ),
        "ngram_left",
    )
    # Sets outside their hub's component meet all others; within it nothing is left to find.
    hub_roots = roots.toDF("hub", "hub_root")
    outside = placed.join(hub_roots, "hub", "left").where("root <> coalesce(hub_root, hub)").drop("hub_root", "hub")
    others = placed.drop("hub").toDF("gram", "other", "size2", "pos2", "root2", "q0", "q1", "q2", "q3")
    differ = " + ".join(f"bit_count(p{i} ^ q{i})" for i in range(4))
    rest = outside.join(others, "gram").where(
        f"root <> root2 AND {_may_link(percent)} AND ({differ}) * {100 + percent}L <= (size + size2) * {100 - percent}L"
    )
    rest = stored(rest.select(*ordered).distinct().join(first, ["src", "dst"], "left_anti"), "ngram_pairs")
    if not rest.isEmpty():
        links = stored(_verified(docs, rest, sets, n, percent), "ngram_links")
        roots = components(roots.toDF("src", "dst").unionByName(links))

    labelled = sets.select("set_id", "low").join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
    labelled = labelled.withColumn("root", F.coalesce("root", "set_id"))
    lowest = labelled.groupBy("root").agg(F.min("low").alias("keep"))
    groups = labelled.join(lowest, "root").select("set_id", "keep")
    own = _own_row()
    return _name_sets(docs, n).join(groups, "set_id", "left").select(
        "doc_id",
        "text_key",
        F.col("size").alias("n_shingles"),
        F.coalesce("keep", own)["doc_id"].alias("component_id"),
        F.coalesce("keep", own)["text_key"].alias("keep_key"),
    )


def drop_near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """`docs` with one document of each group of near duplicates: the one with the smallest id.

    Documents without words all stay. All columns are kept.
    """
    groups = near_duplicates(docs, n, percent)
    dropped = groups.where("NOT (doc_id <=> component_id AND text_key = keep_key)")
    gone = dropped.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct()
    key = F.unhex(F.md5(F.coalesce(docs["text"], F.lit(""))))
    return docs.join(gone, docs["doc_id"].eqNullSafe(gone["_id"]) & (key == gone["_key"]), "left_anti")


def shingle_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of stored documents that share at least 90% of their three-word shingles."""
    groups = near_duplicates(read(spark, base_dir, "documents"), n=3, percent=90)
    return groups.select("doc_id", "n_shingles", "component_id")
