"""Whitening of embeddings: uncorrelated components of variance 1.

An entry c counts as the whole number floor(64 * c) + 1000000, so that all sums are exact.
The covariance comes from squares alone: with the variances of every dimension and of every
sum of two dimensions,

    cov(i, j) = (var(i + j) - var(i) - var(j)) / 2

Entries are centred at the whole number next to their mean before they are squared, and the
remainder is taken out of the totals, which are whole numbers of any size.  Tasks hand over
one row for each pair of dimensions; only the matrix reaches Spark's driver.

Vectors that are null or empty, or that hold a null, non-finite entries or entries beyond
2**40, are left out, and so are those of another length than most (of equally frequent
lengths the largest counts).  Repeated rows count as often as they occur.  Components whose
variance is 0 up to rounding cannot be scaled and are left out; without any other component,
as for equal vectors or an empty table, there are no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farspark.operators.common import stored

STEPS = 64
SHIFT = 1_000_000
LARGEST = 2.0**40
COMPONENTS = 32
_WIDE = pa.decimal128(38, 0)


@dataclass
class Whitening:
    n: int
    sums: list[int]          # of each dimension
    components: np.ndarray   # one unit vector in each column
    variances: np.ndarray    # of the components, falling
    explained: np.ndarray    # share of each component in the whole variance


def whole_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(key, x): usable vectors as whole numbers, written once and read again."""
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) <= LARGEST, F.lit(False)))
    good = rows.filter(F.size(vector) > 0).filter(usable)
    most = good.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    x = F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS).cast("long") + SHIFT)
    fit = good.filter(F.size(vector) == (most[0] if most else 0))
    return stored(fit.select(F.col(key).alias("key"), x.alias("x")), "whole-vectors")


def _matrix(batch: pa.RecordBatch, column: str = "x") -> np.ndarray:
    return batch[column].flatten().to_numpy().reshape(len(batch), -1)


def _totals(vectors: DataFrame, values, names: list[str]) -> DataFrame:
    """Sums over all rows of what ``values`` makes of a batch: arrays with one entry for each of ``names``."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if len(batch):
                total = total + values(_matrix(batch)).astype(object)
        if not isinstance(total, int):
            places = np.indices(total.shape).reshape(total.ndim, -1)
            yield pa.RecordBatch.from_arrays([*(pa.array(p.astype(np.int32)) for p in places),
                                              pa.array([Decimal(int(v)) for v in total.flat], _WIDE)], [*names, "total"])

    kinds = ", ".join(f"{name} int" for name in names)
    return vectors.select("x").mapInArrow(add, f"{kinds}, total decimal(38,0)").groupBy(*names).agg(F.sum("total").alias("total"))


def _exact(y: np.ndarray) -> np.ndarray:
    """``y`` in 64 bits where squares of sums of two entries, added up over all rows, fit; in whole numbers of any size else."""
    return y if 4 * int(np.abs(y).max()) ** 2 * len(y) < 2**63 else y.astype(object)


def fit(vectors: DataFrame) -> Whitening | None:
    """The whitening of ``vectors`` (x); None where they don't vary."""
    n = vectors.count()
    sums = [int(r[1]) for r in sorted(_totals(vectors, lambda x: x.sum(axis=0), ["i"]).collect())]
    if not n:
        return None
    size = len(sums)
    near = np.array([round(s / n) for s in sums], np.int64)

    def squares(x: np.ndarray) -> np.ndarray:
        y = _exact(x - near)
        pairs = np.zeros((size, size), y.dtype)
        for i in range(size):
            pairs[i, i] = (y[:, i] ** 2).sum()
            pairs[i, i + 1:] = ((y[:, i + 1:] + y[:, i:i + 1]) ** 2).sum(axis=0)
        return pairs

    rest = np.array([s - n * int(a) for s, a in zip(sums, near, strict=True)], object)
    total = np.zeros((size, size), object)
    for i, j, value in _totals(vectors, squares, ["i", "j"]).filter("i <= j").collect():
        # n squared times the variance of a dimension or of a sum of two.
        total[i, j] = total[j, i] = n * int(value) - (rest[i] + (rest[j] if i != j else 0)) ** 2
    single = total.diagonal()
    covariance = (total - single[:, None] - single[None, :]) / (2 * n * n)
    np.fill_diagonal(covariance, single / (n * n))
    variances, components = np.linalg.eigh(covariance.astype(np.float64))
    order = [i for i in np.argsort(-variances) if variances[i] > size * np.finfo(float).eps * variances.max()]
    whole = float(sum(single) / (n * n))
    return Whitening(n, sums, components[:, order], variances[order], variances[order] / whole) if whole else None


def whiten(vectors: DataFrame, model: Whitening, most: int = COMPONENTS) -> DataFrame:
    """(key, deviation, whitened) for each of ``vectors`` (key, x).

    ``deviation`` is the exact sum over all dimensions of (n * x - sum)**2; ``whitened`` has
    the first ``most`` components.
    """
    n, near = model.n, np.array([round(s / model.n) for s in model.sums], np.int64)
    rest = np.array([s - n * int(a) for s, a in zip(model.sums, near, strict=True)], object)
    scaled = model.components[:, :most] / np.sqrt(model.variances[:most])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                y = _matrix(batch) - near
                wide = _exact(y)
                deviation = n * n * (wide**2).sum(axis=1).astype(object) - 2 * n * (y.astype(object) @ rest) + (rest**2).sum()
                values = (y - (rest / n).astype(np.float64)) @ scaled
                lists = pa.ListArray.from_arrays(np.arange(len(batch) + 1, dtype=np.int32) * values.shape[1], values.ravel())
                yield pa.RecordBatch.from_arrays([batch["key"], pa.array([Decimal(v) for v in deviation], _WIDE), lists],
                                                 ["key", "deviation", "whitened"])

    kind = vectors.schema["key"].dataType.simpleString()
    return vectors.mapInArrow(project, f"key {kind}, deviation decimal(38,0), whitened array<double>")


def identity_error(whitened: DataFrame) -> float:
    """The largest difference between the covariance of ``whitened`` vectors and the identity."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                values = _matrix(batch, "whitened")
                total = np.vstack([values.T @ values, values.sum(axis=0)])
                i, j = np.indices(total.shape).reshape(2, -1).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total.ravel())], ["i", "j", "total"])

    n = whitened.count()
    rows = (whitened.select("whitened").mapInArrow(products, "i int, j int, total double")
            .groupBy("i", "j").agg(F.sum("total")).collect())
    size = max(r[1] for r in rows) + 1
    total = np.zeros((size + 1, size))
    for i, j, value in rows:
        total[i, j] = value / n
    return float(np.abs(total[:size] - np.outer(total[size], total[size]) - np.eye(size)).max())


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding in up to 32 whitened components, one row for each."""
    vectors = whole_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    model = fit(vectors)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    rows = stored(whiten(vectors, model), "whitened")
    explained = F.array(*[F.lit(float(e)) for e in model.explained[:COMPONENTS]])
    return rows.select(F.col("key").alias("vec_id"), F.col("deviation").cast("long").alias("deviation"),
                       F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(identity_error(rows)).alias("identity_error"))
