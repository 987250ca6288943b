"""Whitening of embeddings along their principal components.

The components are the right singular vectors of the centred table of vectors. They come from
Golub-Kahan-Lanczos bidiagonalisation: products of the table with a vector, and of the table's rows
with the result, run alternately on the executors; both bases are kept orthogonal to all their earlier
vectors. A left vector has one entry per row, so it is never stored: it is a combination of the table's
columns, and only the factors are kept. What is left for the driver is a bidiagonal matrix with at most
as many rows as a vector has entries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.session import default_parallelism

#: Entries become whole numbers, ``floor(SCALE * c) + SHIFT``, so that sums over all rows are exact.
SCALE, SHIFT = 1024, 100_000
LARGEST = 2.0**52
#: Rows of one stored block, and the least bytes worth a task of their own in each pass.
BLOCK_ROWS = 4096
TASK_BYTES = 4 << 20
#: Against the largest singular value: a smaller one counts as zero.
NO_VARIANCE = 1e-12

_LOW = (1 << 26) - 1
ROWS = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double"


def usable(vector: Column) -> Column:
    """True for a vector that is not NULL and has only finite entries."""
    finite = F.forall(vector, lambda c: F.coalesce((c > -math.inf) & (c < math.inf), F.lit(False)))
    return vector.isNotNull() & finite


def whole_numbers(vectors: pa.Array, dims: int) -> np.ndarray:
    """One row of ``dims`` whole numbers per vector; missing last entries count as 0."""
    entries = vectors.flatten().to_numpy(zero_copy_only=False)
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    scaled = np.clip(np.floor(SCALE * entries), -LARGEST, LARGEST).astype(np.int64) + SHIFT
    if (sizes == dims).all():
        return scaled.reshape(-1, dims)
    rows = np.full((len(sizes), dims), SHIFT, np.int64)
    rows[np.arange(dims) < sizes[:, None]] = scaled
    return rows


def _sum_of_parts(frame: DataFrame, part: Callable[[pa.RecordBatch], np.ndarray]) -> list[np.ndarray]:
    """``part`` of every batch, summed up within each partition: one small array per partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = part(batch)
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["part"])

    return [r["part"] for r in frame.mapInArrow(run, "part binary").collect()]


def column_sums(rows: DataFrame, dims: int) -> tuple[int, list[int]]:
    """The number of vectors and the exact sum of each column of whole numbers."""

    def part(batch: pa.RecordBatch) -> np.ndarray:
        x = whole_numbers(batch["vector"], dims)
        return np.concatenate(([len(x)], (x >> 26).sum(0), (x & _LOW).sum(0)))

    total = [0] * (2 * dims + 1)
    for own in _sum_of_parts(rows, part):
        total = [a + int(b) for a, b in zip(total, np.frombuffer(own, np.int64))]
    n, high, low = total[0], total[1 : dims + 1], total[dims + 1 :]
    return n, [(a << 26) + b for a, b in zip(high, low)]


def centred_blocks(rows: DataFrame, dims: int, means: np.ndarray) -> DataFrame:
    """The centred table as binary blocks of doubles, a bounded number of rows in each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                x = whole_numbers(batch["vector"].slice(at, BLOCK_ROWS), dims) - means
                yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary())], ["block"])

    return rows.mapInArrow(run, "block binary")


def _over_blocks(blocks: DataFrame, dims: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    def of_batch(batch: pa.RecordBatch) -> np.ndarray:
        return sum(part(np.frombuffer(b.as_buffer()).reshape(-1, dims)) for b in batch["block"])

    return np.sum([np.frombuffer(own) for own in _sum_of_parts(blocks, of_batch)], axis=0)


def _orthogonal(v: np.ndarray, basis: list[np.ndarray]) -> np.ndarray:
    for _ in range(2 if basis else 0):
        known = np.array(basis)
        v = v - known.T @ (known @ v)
    return v


def principal_components(blocks: DataFrame, dims: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest singular values of the table in ``blocks``, falling, and their right vectors as rows.

    Stops when these have settled and the variance that no vector has covered yet is too small to hold
    another one as large; at the latest after ``dims`` steps. When a step leaves nothing new, the next
    one starts from a random direction, so equal singular values are all found.
    """
    random = np.random.default_rng(1)
    variance = float(_over_blocks(blocks, dims, lambda x: np.array([np.vdot(x, x)]))[0])
    rights: list[np.ndarray] = []
    # Left vector i is table @ factors[i]; images[i] is the product of the table's columns with it.
    factors, images = np.zeros((0, dims)), np.zeros((0, dims))
    bidiagonal = np.zeros((dims, dims + 1))
    v, beta = random.standard_normal(dims), 0.0
    nothing = NO_VARIANCE * math.sqrt(variance)
    while True:
        k = len(rights)
        v = _orthogonal(v / np.linalg.norm(v), rights)
        v /= np.linalg.norm(v)
        rights.append(v)
        factor = v - beta * factors[-1] if k else v

        def products(x: np.ndarray, factor=factor, factors=factors) -> np.ndarray:
            left = x @ factor
            return np.concatenate((x.T @ left, factors @ (x.T @ left), [left @ left]))

        found = _over_blocks(blocks, dims, products)
        image, overlap, square = found[:dims], found[dims:-1], found[-1]
        factor, image = factor - overlap @ factors, image - overlap @ images
        alpha = math.sqrt(max(0.0, square - overlap @ overlap))
        if alpha <= nothing:
            alpha, factor, image = 0.0, np.zeros(dims), np.zeros(dims)
        else:
            factor, image = factor / alpha, image / alpha
        factors, images = np.vstack((factors, factor)), np.vstack((images, image))
        bidiagonal[k, k] = alpha
        rest = _orthogonal(image, rights)
        beta = float(np.linalg.norm(rest))
        lefts, values, small = np.linalg.svd(bidiagonal[: k + 1, : k + 1])
        if k + 1 == dims:
            break
        settled = beta * np.abs(lefts[k, :count]).max() <= 1e-15 * values[0]
        if k + 1 >= count and settled and variance - (values**2).sum() < values[count - 1] ** 2:
            break
        if beta <= nothing:
            v, beta = random.standard_normal(dims), 0.0
        else:
            v = rest
        bidiagonal[k, k + 1] = beta
    kept = values[:count] > nothing
    return values[:count][kept], (small @ np.array(rights))[:count][kept]


def exact_squares(x: np.ndarray, n: int, sums: list[int]) -> pa.Array:
    """For each row, the sum of ``(n * x - sums)`` squared, in whole numbers of any size."""
    width = 2 * n * float(max(np.abs(x).max(initial=0), 1))
    if width * width * x.shape[1] < 2.0**62:
        gaps = n * x - np.array(sums, np.int64)
        return pa.array((gaps * gaps).sum(1)).cast(pa.decimal128(38, 0))
    gaps = n * x.astype(object) - np.array(sums, object)
    return pa.array([Decimal(int(v)) for v in (gaps * gaps).sum(1)], pa.decimal128(38, 0))


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Each vector (columns ``vec_id``, ``embedding``) along the table's main components, all of variance 1.

    One row per vector and component, numbered from 1 by falling variance: ``n`` vectors in all; the
    vector's ``deviation`` from the mean, as ``n`` squared times its squared distance in whole numbers;
    its ``whitened`` coordinate; the share of the variance ``explained`` by the component; and
    ``identity_error``, the largest difference between the whitened coordinates' covariance and the identity.

    Vectors that are NULL or hold a NULL or non-finite entry are left out. Shorter vectors count as
    filled up with zeros, entries beyond 2^42 as 2^42. Components without variance are left out, so equal
    vectors, a single vector or an empty table give no rows. Repeated rows and ids count as often as they occur.
    """
    if components < 1:
        raise ValueError("components must be at least 1")
    spark = vectors.sparkSession
    vector = F.col("embedding").cast("array<double>")
    rows = vectors.select(F.col("vec_id").cast("long"), vector.alias("vector")).where(usable(F.col("vector")))
    empty = spark.createDataFrame([], ROWS + ", identity_error double")
    dims = rows.agg(F.max(F.size("vector"))).first()[0]
    if not dims:
        return empty
    n, sums = column_sums(rows, dims)
    means = np.array([s / n for s in sums])
    tasks = min(math.ceil(8 * n * dims / TASK_BYTES), default_parallelism(spark))
    blocks = centred_blocks(rows, dims, means).coalesce(tasks).persist()
    try:
        values, directions = principal_components(blocks, dims, min(components, dims))
        if not len(values):
            return empty
        onto = (directions / (values / math.sqrt(n))[:, None]).T
        moments = _over_blocks(blocks, dims, lambda x: np.vstack(((x @ onto).T @ (x @ onto), (x @ onto).sum(0))).ravel())
        variance = float(_over_blocks(blocks, dims, lambda x: np.array([np.vdot(x, x)]))[0])
    finally:
        blocks.unpersist()
    moments = moments.reshape(-1, len(values)) / n
    covariance = moments[:-1] - np.outer(moments[-1], moments[-1])
    explained = values**2 / variance

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = whole_numbers(batch["vector"], dims)
            each = np.repeat(np.arange(len(x)), len(values))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["vec_id"].take(pa.array(each)),
                    pa.array(np.tile(np.arange(1, len(values) + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(each), n, np.int64)),
                    exact_squares(x, n, sums).take(pa.array(each)),
                    pa.array(((x - means) @ onto).ravel()),
                    pa.array(np.tile(explained, len(x))),
                ],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained"],
            )

    error = float(np.abs(covariance - np.eye(len(values))).max())
    return rows.mapInArrow(run, ROWS).withColumn("identity_error", F.lit(error))
