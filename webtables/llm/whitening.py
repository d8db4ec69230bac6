"""Whitening of embeddings: principal components scaled to unit variance, fitted exactly.

Entries become whole numbers (256ths, rounded down), so that all sums are exact and don't
depend on how Spark splits the table. The fit counts every distinct vector once. Covariances
come from variances alone, by polarisation: the variance of the sum of two dimensions exceeds
the sum of their variances by twice their covariance. One pass thus adds up squares only,
those of each centred dimension and of each sum of two.

Rows without a vector are left out, as are those with null, undefined or infinite entries and
those shorter than the longest vector. Repeated rows are all returned. An empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webtables.llm.inputs import read, stored
from webtables.llm.sums import column_sums

#: Whole numbers per unit of an entry.
SCALE = 256
#: Entries of this size or more count as infinite.
LARGEST = 2.0**40
#: Eigenvalues below this share of the largest are rounding errors of directions without variance.
LEAST_VARIANCE = 1e-13


@dataclass
class Whitening:
    """A fitted whitening: `n` distinct vectors, their sums, and the components by falling variance."""

    n: int
    sums: list[int]
    components: np.ndarray  # one unit vector a column
    variances: np.ndarray
    explained: np.ndarray

    def project(self, x: np.ndarray) -> np.ndarray:
        """Whole-number vectors, one a row, on all components."""
        means = np.array([s // self.n for s in self.sums])
        rest = np.array([s % self.n / self.n for s in self.sums])
        return ((x - means) - rest) @ self.components / np.sqrt(self.variances)

    def deviations(self, x: np.ndarray) -> pa.Array:
        """For each row the sum of (n*x - sum)**2, exact; null where it exceeds 64 bits."""
        rough = ((self.n * (x - np.array([s / self.n for s in self.sums]))) ** 2).sum(axis=1)
        # Whole numbers wrap around, so a result that fits is right whatever the steps before exceed.
        wrapped = [(s + 2**63) % 2**64 - 2**63 for s in self.sums]
        return pa.array(((self.n * x - np.array(wrapped)) ** 2).sum(axis=1), mask=rough > 2.0**63 * (1 - 2.0**-40))


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and `x`, the vector in whole numbers, of the usable rows of `vectors` (vec_id, embedding)."""
    usable = F.forall("embedding", lambda c: F.coalesce(F.abs(c.cast("double")) < LARGEST, F.lit(False)))
    kept = vectors.select("vec_id", "embedding").where(usable & (F.size("embedding") > 0))
    longest = F.lit(kept.agg(F.max(F.size("embedding"))).first()[0])
    x = F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE))
    return kept.where(F.size("embedding") == longest).select("vec_id", x.alias("x"))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    values = batch["x"].flatten().to_numpy(zero_copy_only=False)
    return values.reshape(batch.num_rows, -1)


def _squares(x: np.ndarray, means: np.ndarray) -> np.ndarray:
    """Exact sums of squares of each centred dimension and then of each sum of two, as Python integers."""
    u = x - means
    if u.size and float(np.abs(u).max()) ** 2 * 4 * len(u) >= 2.0**63:
        u = u.astype(object)
    pairs = [((u[:, i : i + 1] + u[:, i + 1 :]) ** 2).sum(axis=0) for i in range(u.shape[1] - 1)]
    return np.concatenate([(u**2).sum(axis=0), *pairs]).astype(object)


def fit_whitening(x: DataFrame, components: int | None = None) -> Whitening | None:
    """Fit on the distinct vectors `x` (a column of whole numbers), or None if there are none.

    Keeps at most `components` components, and none without variance.
    """
    counted = column_sums(x, lambda b: np.append(_matrix(b).sum(axis=0), b.num_rows).astype(object), exact=True)
    if not len(counted):
        return None
    *sums, n = counted.tolist()
    means = np.array([s // n for s in sums], np.int64)
    squares = column_sums(x, lambda b: _squares(_matrix(b), means), exact=True).tolist()
    # Dimensions are centred at whole numbers; what the true mean has beyond those is taken off here.
    d, rest = len(sums), [s % n for s in sums]
    variance = [n * q - r * r for q, r in zip(squares, rest, strict=False)]
    covariance = np.zeros((d, d))
    sums_of_two = iter(squares[d:])
    for i in range(d):
        covariance[i, i] = variance[i] / n**2
        for j in range(i + 1, d):
            both = n * next(sums_of_two) - (rest[i] + rest[j]) ** 2
            covariance[i, j] = covariance[j, i] = (both - variance[i] - variance[j]) / (2 * n**2)
    values, vectors = np.linalg.eigh(covariance)
    order = [i for i in np.argsort(-values) if values[i] > max(values.max() * LEAST_VARIANCE, 0)][:components]
    trace = sum(variance) / n**2
    return Whitening(n, sums, vectors[:, order], values[order], values[order] / trace if trace else values[order])


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """vec_id, component (from 1), deviation, whitened and explained of every row of `vectors` (vec_id, x)."""
    kept = len(model.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch)
            each = pa.array(np.repeat(np.arange(len(x)), kept))
            yield pa.record_batch(
                {
                    "vec_id": batch["vec_id"].take(each),
                    "component": pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(x))),
                    "deviation": model.deviations(x).take(each),
                    "whitened": pa.array(model.project(x).ravel()),
                    "explained": pa.array(np.tile(model.explained, len(x))),
                }
            )

    kind = vectors.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {kind}, component int, deviation long, whitened double, explained double"
    return vectors.select("vec_id", "x").mapInArrow(project, schema)


def identity_error(x: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened distinct vectors `x` is from the identity: the largest entry."""
    kept = len(model.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({f"y{i}": pa.array(y) for i, y in enumerate(model.project(_matrix(batch)).T)})

    whitened = x.mapInArrow(project, ", ".join(f"y{i} double" for i in range(kept)))
    pairs = [(i, j) for i in range(kept) for j in range(i, kept)]
    covariances = whitened.agg(*[F.covar_pop(f"y{i}", f"y{j}").alias(f"c{i}_{j}") for i, j in pairs]).first()
    return max(abs(c - (i == j)) for c, (i, j) in zip(covariances, pairs, strict=True))


def whitened_embeddings(spark: SparkSession, base_dir: str, components: int = 4) -> DataFrame:
    """Every stored embedding on the first `components` whitened components."""
    rows = whole_vectors(read(spark, base_dir, "embeddings"))
    distinct = stored(rows.select("x").distinct(), "distinct_vectors")
    model = fit_whitening(distinct, components)
    if model is None or not len(model.variances):
        columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        return spark.createDataFrame([], columns)
    return whiten(rows, model).select(
        "vec_id",
        "component",
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        "explained",
        F.lit(identity_error(distinct, model)).alias("identity_error"),
    )
