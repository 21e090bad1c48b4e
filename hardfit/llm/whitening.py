"""Whiten vectors: turn and scale them so that their components have variance 1 and no correlation.

The covariance matrix comes from variances alone (polarisation): twice the covariance of two
dimensions is the variance of their sum less their own variances. So every task only adds up
squares, one for each dimension and one for each sum of two dimensions. Vectors hold whole numbers,
which makes all these sums exact, whatever the order in which tasks finish. What reaches the Spark
driver is one number for each pair of dimensions, however many vectors there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMPONENTS = 8
SCALE, SHIFT = 1024, 100_000
"""An embedding's entry c becomes the whole number floor(SCALE * c) + SHIFT."""
LARGEST = 2.0**40
"""Embeddings with an entry of this size or more count as not finite."""

EXACT, FLOAT = pa.decimal128(38, 0), pa.float64()
WHITENED = (
    "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
)


def _points(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _whole(points: np.ndarray, power: int) -> np.ndarray:
    """The same numbers, as Python integers if sums of their powers could pass 64 bits."""
    largest = 2 * max(int(points.max(initial=0)), -int(points.min(initial=0)))
    return points.astype(object) if largest**power * len(points) >= 2**63 else points


def pair_squares(points: np.ndarray) -> np.ndarray:
    """Sums of squares over all rows: for each dimension alone, followed by its sums with each later one."""
    points, sums = _whole(points, 2), []
    for first in range(points.shape[1]):
        pairs = points[:, first:] + points[:, first:first + 1]
        pairs[:, 0] = points[:, first]
        sums.append((pairs * pairs).sum(0))
    return np.concatenate(sums)


def covariance(squares: list[int], sums: list[int], n: int) -> np.ndarray:
    """Covariances (divisor ``n``) from ``pair_squares`` and the plain sums of the same points."""
    width = len(sums)
    first, second = np.triu_indices(width)
    total = [sums[i] if i == j else sums[i] + sums[j] for i, j in zip(first, second)]
    spread = [n * square - t * t for square, t in zip(squares, total, strict=True)]  # n * n times a variance
    alone = [spread[k] for k in np.flatnonzero(first == second)]
    out = np.empty((width, width))
    for i, j, both in zip(first, second, spread):
        out[i, j] = out[j, i] = (both if i == j else (both - alone[i] - alone[j]) // 2) / (n * n)
    return out


def _totals(vectors: DataFrame, width: int, measure: Callable[[np.ndarray], np.ndarray], kind: pa.DataType) -> list:
    """The sum of ``measure``, an array for each batch of vectors, over all batches."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = measure(_points(batch, width)).astype(object)
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total), kind)], ["place", "part"])

    parts = vectors.select("vector").mapInArrow(add_up, f"place int, part {'double' if kind == FLOAT else 'decimal(38,0)'}")
    found = parts.groupBy("place").agg(F.sum("part").alias("total")).orderBy("place").collect()
    return [r.total if kind == FLOAT else int(r.total) for r in found]


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """The vectors along the directions in which they vary most, each scaled to variance 1.

    ``vectors`` holds ``vec_id`` and ``vector``, an array of whole numbers; other columns are
    ignored. Returns for each vector and component (from 1, most variance first): vec_id, component,
    n (vectors fitted), deviation (n * n times the vector's squared distance from the mean, exact),
    whitened, explained (the component's share of all variance) and identity_error (how far the
    covariance of all whitened vectors is from the identity, at most).

    All vectors are fitted. Null or empty vectors and those that hold a null take no part; if lengths
    differ, only those of the commonest one do (the shorter one of a tie). Repeated rows and null ids
    are rows like all others. A direction without variance has a null in ``whitened``. An empty table
    gives an empty result. Sums of squares must fit 38 digits.
    """
    spark = vectors.sparkSession
    vectors = vectors.filter("size(vector) > 0 and not exists(vector, x -> x is null)").select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    sizes = vectors.groupBy(F.size("vector").alias("width")).count().collect()
    if not sizes:
        return spark.createDataFrame([], WHITENED)
    width, n = min(sizes, key=lambda r: (-r[1], r[0]))
    vectors = vectors.filter(F.size("vector") == width)
    sums = _totals(vectors, width, lambda points: _whole(points, 1).sum(0), EXACT)
    # Centring on whole numbers keeps the squares small; ``rest`` is what the rounding left over.
    middle = [(2 * s + n) // (2 * n) for s in sums]
    rest = [s - n * m for s, m in zip(sums, middle)]
    centre = np.array(middle, np.int64)
    squares = _totals(vectors, width, lambda points: pair_squares(points - centre), EXACT)
    matrix = covariance(squares, rest, n)
    values, axes = np.linalg.eigh(matrix)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    varies = values > max(values[0], 0) * width * np.finfo(float).eps
    axes = axes * np.sign(axes[np.abs(axes).argmax(0), np.arange(len(values))])
    scaled = np.where(varies, axes / np.sqrt(np.where(varies, values, 1)), 0)
    offset = np.array([r / n for r in rest])

    def project(points: np.ndarray) -> np.ndarray:
        return (points - centre - offset) @ scaled

    def moments(points: np.ndarray) -> np.ndarray:
        found = project(points)
        return np.concatenate([found.sum(0), (found.T @ found).ravel()])

    mean, products = np.split(np.array(_totals(vectors, width, moments, FLOAT)) / n, [len(values)])
    off = products.reshape(len(values), -1) - np.outer(mean, mean) - np.diag(varies)
    error, explained = float(np.abs(off).max()), values / np.trace(matrix) if varies.any() else 0 * values
    across, fixed = np.array(rest, object), sum(r * r for r in rest)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points, k = _points(batch, width), len(values)
            apart = _whole(points - centre, 2)
            far = (apart * apart).sum(1).astype(object) * n**2 - (apart.astype(object) @ across) * (2 * n) + fixed
            each, every = np.repeat(np.arange(len(points)), k), len(points) * k
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(each)),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(points))),
                pa.array(np.full(every, n)),
                pa.array(list(far), EXACT).take(pa.array(each)),
                pa.array(project(points).ravel(), mask=np.tile(~varies, len(points))),
                pa.array(np.tile(explained, len(points))),
                pa.array(np.full(every, error)),
            ], ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(rows, WHITENED)


def whiten_embeddings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first eight whitened components of every embedding.

    ``deviation`` is null where it passes 64 bits; ``deviation_exact`` always holds it.
    """
    table = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    known = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) >= LARGEST))
    vector = F.transform("embedding", lambda x: F.floor(F.lit(SCALE) * x.cast("double")) + SHIFT)
    found = whiten(table.filter(known).select("vec_id", vector.alias("vector")))
    return found.withColumn("deviation_exact", F.col("deviation")).withColumn("deviation", F.col("deviation").try_cast("long"))
