"""Whitening of embeddings: projection on leading principal components, each scaled to unit variance.

Vectors are first rounded to whole steps, so that sums over them are exact, and
each distinct vector counts once: a vector that stands a million times does not
tilt the components. Every task centres its vectors on their own mean before it
multiplies them, and such parts are merged exactly as if the common mean had been
known from the start. Only the covariance, whose size is set by the number of
dimensions, comes to the driver; the components go to all tasks, and rows are
projected where they are read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.eigen import EPSILON, leading_eigenpairs
from ordermart.llm.storage import Stored

STEPS_PER_UNIT = 64
ZERO_STEP = 1_000_000
COMPONENTS = 16
# Entries beyond it, in steps, count as it; sums over a batch then fit 64 bits.
LARGEST_STEP = 1 << 40

_PART = "n long, sums array<long>, scatter array<double>"


@dataclass
class Moments:
    """Number, sums and centred scatter (sum of outer products) of some vectors of whole numbers."""

    n: int
    sums: list[int]
    scatter: np.ndarray

    @classmethod
    def of(cls, x: np.ndarray) -> Moments:
        centred = minus_mean(x, len(x), x.sum(axis=0).tolist())
        return cls(len(x), x.sum(axis=0).tolist(), centred.T @ centred)

    def __add__(self, other: Moments) -> Moments:
        apart = np.array([(b * self.n - a * other.n) / (self.n * other.n) for a, b in zip(self.sums, other.sums)])
        n = self.n + other.n
        scatter = self.scatter + other.scatter + np.outer(apart, apart) * (self.n * other.n / n)
        return Moments(n, [a + b for a, b in zip(self.sums, other.sums)], scatter)

    @property
    def covariance(self) -> np.ndarray:
        return self.scatter / self.n


def minus_mean(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """x - sums / n, without the rounding that a large mean would bring: its whole part is taken off as integers."""
    whole = [s // n for s in sums]
    return (x - np.array(whole, dtype=np.int64)) - np.array([(s - w * n) / n for s, w in zip(sums, whole)])


def whole_steps(embedding: Column) -> Column:
    """The vector in whole steps; null unless all entries are there and finite."""
    entry = lambda c: c.cast("double")
    sound = F.forall(embedding, lambda c: F.coalesce(F.abs(entry(c)) < float("inf"), F.lit(False)))
    limit = float(LARGEST_STEP)
    step = lambda c: F.floor(F.greatest(F.lit(-limit), F.least(F.lit(limit), entry(c) * STEPS_PER_UNIT)))
    return F.when(sound, F.transform(embedding, lambda c: step(c) + F.lit(ZERO_STEP).cast("long")))


def _matrix(column: pa.Array, kind: type = np.int64) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def _merged(parts: Iterable[Moments]) -> Iterator[pa.RecordBatch]:
    total = None
    for part in parts:
        total = part if total is None else total + part
    if total:
        row = (total.n, total.sums, total.scatter.ravel())
        types = (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([pa.array([v], type=t) for v, t in zip(row, types)], ["n", "sums", "scatter"])


def _parts(batch: pa.RecordBatch) -> Iterator[Moments]:
    for n, sums, scatter in zip(*(batch.column(c).to_pylist() for c in ("n", "sums", "scatter"))):
        yield Moments(n, sums, np.array(scatter).reshape(len(sums), -1))


def moments(vectors: DataFrame, column: str) -> Moments | None:
    """Moments of a column of whole-number vectors of one length; None without rows.

    A task gives one covariance. Those are merged in as many tasks as the square
    root of their number, so the driver receives few, however many there were.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _merged(Moments.of(_matrix(b.column(0))) for b in batches if b.num_rows)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _merged(part for batch in batches for part in _parts(batch))

    parts = vectors.select(column).mapInArrow(measure, _PART)
    few = max(1, round(vectors.rdd.getNumPartitions() ** 0.5))
    found = parts.repartition(few).mapInArrow(merge, _PART).toArrow()
    return next((Moments(p.n, p.sums, p.scatter) for b in _merged(p for b in found.to_batches() for p in _parts(b)) for p in _parts(b)), None)


@dataclass
class Whitening:
    """Fitted components: `projection` maps a centred vector to its whitened values."""

    n: int
    sums: list[int]
    projection: np.ndarray  # a row for each component
    explained: list[float]  # each component's share of the whole variance
    identity_error: float = 0.0

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return minus_mean(x, self.n, self.sums) @ self.projection.T

    def deviations(self, x: np.ndarray) -> pa.Array:
        """Sum over dimensions of (n * x - sums)^2, exact."""
        kind = pa.decimal128(38, 0)
        largest = self.n * int(np.abs(x).max(initial=0)) + max(map(abs, self.sums))
        if largest**2 * len(self.sums) < 1 << 63:
            return pa.array(((x * self.n - np.array(self.sums)) ** 2).sum(axis=1)).cast(kind)
        apart = x - np.array([s // self.n for s in self.sums])
        rest = [s % self.n for s in self.sums]
        found = [sum((self.n * a - r) ** 2 for a, r in zip(row, rest)) for row in apart.tolist()]
        return pa.array([f if f < 10**38 else None for f in found], type=kind)


def fit_whitening(vectors: DataFrame, column: str, components: int = COMPONENTS) -> Whitening | None:
    """Components of the distinct vectors in `column`; None without any.

    Directions in which the vectors don't vary have no unit variance to be
    scaled to, so there are fewer components than asked for if too few others exist.
    The error is measured on the whitened vectors themselves.
    """
    distinct = Stored(vectors.select(column).distinct(), "distinct-vectors")
    found = moments(distinct.df, column)
    if not found:
        distinct.discard()
        return None
    covariance = found.covariance
    values, vectors_ = leading_eigenpairs(covariance, components)
    trace = float(np.trace(covariance))
    varied = values > len(covariance) * EPSILON * max(trace, np.finfo(float).tiny)
    values, vectors_ = values[varied], vectors_[varied]
    fitted = Whitening(found.n, found.sums, vectors_ / np.sqrt(values)[:, None], [float(v) / trace for v in values])

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((w.T @ w for w in (fitted.whiten(_matrix(b.column(0))) for b in batches if b.num_rows)), np.zeros((len(values),) * 2))
        at = np.indices(total.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(at[0]), pa.array(at[1]), pa.array(total.ravel())], ["a", "b", "total"])

    if len(values):
        # The mean of whitened vectors is zero, so their covariance is the mean product.
        sums = distinct.df.mapInArrow(products, "a long, b long, total double").groupBy("a", "b").agg(F.sum("total").alias("total"))
        error = F.abs(F.col("total") / found.n - F.when(F.col("a") == F.col("b"), 1.0).otherwise(0.0))
        fitted.identity_error = sums.agg(F.max(error)).first()[0]
    distinct.discard()
    return fitted


def whiten_embeddings(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """A row for each row of `embeddings` (vec_id, embedding) and component.

    Gives (vec_id, component, n, deviation, whitened, explained, identity_error): the
    number of distinct vectors, the row's exact squared distance from their mean times
    n * n, its value on the component, the component's share of the variance, and how
    far the whitened vectors' covariance is from the identity.

    Rows are left out if the vector is null or has an entry that is null or not
    finite, or if its length is not the most common one. Rows with a null ID and
    repeated rows stay. A deviation beyond 38 digits is null. Without usable vectors,
    or when all are equal, there are no rows.
    """
    schema = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    rows = embeddings.select(F.col("vec_id").cast("long"), whole_steps(F.col("embedding")).alias("x")).where("size(x) > 0")
    length = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if not length:
        return embeddings.sparkSession.createDataFrame([], schema)
    rows = rows.where(F.size("x") == length[0])
    fitted = fit_whitening(rows, "x", components)
    sent = embeddings.sparkSession.sparkContext.broadcast(fitted)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        k = len(model.explained)
        for batch in batches:
            x = _matrix(batch.column("x"))
            row = np.repeat(np.arange(len(x)), k)
            columns = [
                batch.column("vec_id").take(pa.array(row)),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(row), model.n)),
                model.deviations(x).take(pa.array(row)),
                pa.array(model.whiten(x).ravel()),
                pa.array(np.tile(np.array(model.explained), len(x))),
                pa.array(np.full(len(row), model.identity_error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names)

    names = [c.split()[0] for c in schema.split(", ")]
    return rows.mapInArrow(work, schema)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The embeddings table on its 16 leading components; deviations beyond 64 bits are null."""
    found = whiten_embeddings(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
