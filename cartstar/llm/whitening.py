"""Whitening of embeddings, with every distinct vector handled once.

Copies of a vector say nothing new about how vectors are spread. Equal vectors
are therefore grouped first; the covariance weighs each group by its count or by
one, every distinct vector is whitened once, and the results are joined back to all rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartstar.llm.corpus import stored

#: Vectors that make up more than this share of all rows are broadcast when results are joined back.
HOT_SHARE = 0.001
#: Partial sums are merged in this many tasks before the last one.
MERGE_TASKS = 16


@dataclass
class Moments:
    """Count, sums and scatter matrix (around their own mean) of weighted vectors."""

    count: int
    sums: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray, weights: np.ndarray) -> Moments:
        """Sums keep the vectors' type, so those of integers are exact."""
        count, sums = int(weights.sum()), weights @ vectors
        centred = vectors - sums / max(1, count)
        return cls(count, sums, centred.T @ (centred * weights[:, None]))

    def __add__(self, other: Moments) -> Moments:
        if not self.count or not other.count:
            return self if self.count else other
        a, b = self.widened(len(other.sums)), other.widened(len(self.sums))
        apart = a.sums / a.count - b.sums / b.count
        return Moments(a.count + b.count, a.sums + b.sums,
                       a.scatter + b.scatter + np.outer(apart, apart) * (a.count * b.count / (a.count + b.count)))

    def widened(self, size: int) -> Moments:
        """The same moments with zeros for further dimensions."""
        more = max(0, size - len(self.sums))
        return Moments(self.count, np.pad(self.sums, (0, more)), np.pad(self.scatter, (0, more)))

    @property
    def covariance(self) -> np.ndarray:
        """The divisor is the count."""
        return self.scatter / max(1, self.count)


def matrix(vectors: pa.Array, size: int = 0) -> np.ndarray:
    """A column of vectors as rows of a matrix, at least ``size`` wide; shorter vectors end in zeros."""
    lengths = vectors.value_lengths().to_numpy()
    size = max(size, int(lengths.max(initial=0)))
    values = vectors.flatten().to_numpy()
    if (lengths == size).all():
        return values.reshape(len(lengths), size)
    rows = np.zeros((len(lengths), size), values.dtype)
    rows[np.arange(size) < lengths[:, None]] = values
    return rows


def moments(vectors: DataFrame) -> Moments:
    """Moments of a table with the columns x (an array of numbers) and weight.

    Every partition is multiplied out by itself, around its own mean. The partial results have the
    size of the covariance matrix and are merged by a few tasks, so the driver receives one.
    """
    kind = vectors.schema["x"].dataType.simpleString()
    schema = f"count bigint, sums {kind}, scatter binary"

    def record(found: Moments) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([found.count], pa.int64()), pa.array([found.sums]), pa.array([found.scatter.astype("f8").tobytes()],
                                                                                  pa.binary())],
            ["count", "sums", "scatter"])

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = None
        for batch in batches:
            if len(batch):
                part = Moments.of(matrix(batch.column(0)), batch.column(1).to_numpy())
                found = part if found is None else found + part
        if found is not None:
            yield record(found)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = None
        for batch in batches:
            for row in range(len(batch)):
                part = _read(*(column[row] for column in batch.columns))
                found = part if found is None else found + part
        if found is not None:
            yield record(found)

    parts = vectors.select("x", "weight").mapInArrow(multiply, schema)
    for tasks in (MERGE_TASKS, 1):
        parts = parts.repartition(tasks).mapInArrow(merge, schema)
    rows = parts.toArrow().combine_chunks()
    if not rows.num_rows:
        return Moments(0, np.zeros(0), np.zeros((0, 0)))
    return _read(*(rows.column(name)[0] for name in ("count", "sums", "scatter")))


def _read(count: pa.Scalar, sums: pa.Scalar, scatter: pa.Scalar) -> Moments:
    totals = sums.values.to_numpy()
    return Moments(count.as_py(), totals, np.frombuffer(scatter.as_py(), "f8").reshape(len(totals), len(totals)))


def squared_deviation(vectors: np.ndarray, count: int, sums: np.ndarray) -> pa.Array:
    """Sum over dimensions of (count * x - sum)^2, exact; NULL where it exceeds a 64-bit integer."""
    rough = ((vectors.astype("f8") * count - sums.astype("f8")) ** 2).sum(1)
    exact = ((vectors * count - sums) ** 2).sum(1)
    found = exact.tolist()
    for row in np.flatnonzero(rough > 2.0 ** 62):  # 64-bit integers may have overflowed on the way
        value = sum((int(x) * count - int(total)) ** 2 for x, total in zip(vectors[row], sums, strict=True))
        found[row] = value if value < 1 << 63 else None
    return pa.array(found, pa.int64())


def whiten(rows: DataFrame, components: int = 4, weigh_copies: bool = False) -> DataFrame:
    """Project vectors on their principal components, scaled to variance one.

    Takes vec_id and x, an array of integers (fixed-point numbers) without NULLs; other columns are ignored.
    Returns vec_id of every row with n (weight of the fit), deviation, ``whitened`` (one value for each component, by falling eigenvalue),
    ``explained`` (each one's share of the variance) and identity_error (how far the covariance of the whitened
    vectors is from the identity).

    A distinct vector weighs one in the fit, or with ``weigh_copies`` the number of its rows. Vectors of
    different lengths are distinct; shorter ones count as ending in zeros. Directions without variance can't be
    scaled and are left out, so fewer components than asked for may remain. An empty table gives an empty result.
    """
    rows = rows.select("vec_id", "x")
    weight = F.count(F.lit(1)) if weigh_copies else F.lit(1).cast("long")
    distinct = stored(rows.groupBy("x").agg(F.count(F.lit(1)).alias("copies"), weight.alias("weight")), "distinct-vectors")
    fit = moments(distinct)
    values, directions = np.linalg.eigh(fit.covariance) if len(fit.sums) else (np.zeros(0), np.zeros((0, 0)))
    order = np.argsort(-values)[:components]
    order = order[values[order] > 1e-12 * max(1e-300, values.sum())]
    scaled = directions[:, order] / np.sqrt(values[order])
    explained = (values[order] / values.sum()).tolist() if len(order) else []
    mean, count, sums = fit.sums / max(1, fit.count), fit.count, fit.sums

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch.column(0), len(mean))
            whitened = (vectors - mean) @ scaled
            ends = np.arange(0, whitened.size + 1, max(1, len(order)), dtype="i4") if len(order) \
                else np.zeros(len(vectors) + 1, "i4")
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, squared_deviation(vectors, count, sums),
                 pa.ListArray.from_arrays(ends, whitened.ravel())], ["key", "copies", "weight", "deviation", "whitened"])

    kind = rows.schema["x"].dataType.simpleString()
    done = stored(distinct.select("x", "copies", "weight").mapInArrow(
        project, f"key {kind}, copies bigint, weight bigint, deviation bigint, whitened array<double>"), "whitened-vectors")
    spread = moments(done.select(F.col("whitened").alias("x"), "weight")).covariance
    error = float(np.abs(spread - np.eye(len(spread))).max(initial=0.0))
    return _join_back(rows, done).select(
        "vec_id", F.lit(count).cast("long").alias("n"), "deviation", "whitened",
        F.lit(explained).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"))


def _join_back(rows: DataFrame, done: DataFrame) -> DataFrame:
    """Give every row the result of its vector.

    Rows of a very frequent vector would meet in one task. There are at most 1 / ``HOT_SHARE`` such vectors, so
    they are broadcast, and only the rows of others are shuffled.
    """
    total = done.agg(F.sum("copies")).first()[0] or 0
    hot = F.col("copies") > HOT_SHARE * total
    frequent = F.broadcast(done.where(hot))
    same = F.col("x") == F.col("key")
    return rows.join(frequent, same).unionByName(
        rows.join(F.broadcast(done.where(hot).select("key")), same, "left_anti").join(done.where(~hot), same))
