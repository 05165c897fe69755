"""Whitened embeddings by Chebyshev-filtered subspace iteration.

The covariance matrix is never formed.  It is only applied to a thin block of
vectors Q, as the distributed product XᵀXQ over centred vectors.  A Chebyshev
polynomial of that product damps the directions of small variance; QR and
Rayleigh-Ritz then give eigenvectors, until their residuals certify them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regilake.sources.storage import written

#: Vectors carried beyond the wanted ones: more of them need fewer passes over the data.
EXTRA_VECTORS = 28
MOST_STEPS = 8
TOLERANCE = 1e-14
#: Below this share of the largest eigenvalue a direction has no variance.
NO_VARIANCE = 1e-12


class SmallestEigenvalue:
    """A lower bound of a matrix's eigenvalues by Lanczos steps.

    Each step needs one product with ``vector``, which shares a pass with the block.
    """

    def __init__(self, dimension: int, rng: np.random.Generator):
        start = rng.standard_normal(dimension)
        self.basis = [start / np.linalg.norm(start)]
        self.diagonal: list[float] = []
        self.beside: list[float] = []
        self.complete = False

    @property
    def vector(self) -> np.ndarray:
        return self.basis[-1]

    def add(self, product: np.ndarray) -> None:
        self.diagonal.append(float(self.vector @ product))
        basis = np.array(self.basis).T
        for _ in range(2):
            product = product - basis @ (basis.T @ product)
        size = float(np.linalg.norm(product))
        self.beside.append(size)
        self.complete = len(self.basis) == len(product) or size <= NO_VARIANCE * max(self.diagonal)
        if not self.complete:
            self.basis.append(product / size)

    def bound(self) -> float:
        inner = self.beside[:-1]
        values, vectors = np.linalg.eigh(np.diag(self.diagonal) + np.diag(inner, 1) + np.diag(inner, -1))
        return max(0.0, float(values[0] - self.beside[-1] * abs(vectors[-1, 0])))


@dataclass
class Eigenpairs:
    """Largest eigenvalues, falling, with unit eigenvectors as columns.

    ``products`` are the matrix's products with the vectors, from the certifying pass.
    """

    values: np.ndarray
    vectors: np.ndarray
    products: np.ndarray
    residual: float


def largest_eigenpairs(
    multiply: Callable[[np.ndarray], np.ndarray], dimension: int, wanted: int,
    extra: int = EXTRA_VECTORS, tolerance: float = TOLERANCE,
) -> Eigenpairs:
    """Eigenpairs of a symmetric matrix without negative eigenvalues.

    ``multiply`` gives the matrix's product with a block of vectors.  The result is
    certified when no residual exceeds ``tolerance`` times the largest eigenvalue,
    or when rounding lets it fall no further.
    """
    rng = np.random.default_rng(7)
    lanczos = SmallestEigenvalue(dimension, rng)

    def product(block: np.ndarray) -> np.ndarray:
        if lanczos.complete:
            return multiply(block)
        result = multiply(np.column_stack([block, lanczos.vector]))
        lanczos.add(result[:, -1])
        return result[:, :-1]

    size = min(dimension, wanted + extra)
    block = np.linalg.qr(rng.standard_normal((dimension, size)))[0]
    before = np.inf
    while True:
        image = product(block)
        small = block.T @ image
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        top = values[0]
        if top <= 0:
            return Eigenpairs(values[:0], block[:, :0], image[:, :0], 0.0)
        residual = float(np.linalg.norm(image - block * values, axis=0)[:wanted].max() / top)
        if residual <= tolerance or (residual <= 100 * tolerance and residual > before / 2):
            held = values[:wanted] > NO_VARIANCE * top
            return Eigenpairs(
                values[:wanted][held], block[:, :wanted][:, held], image[:, :wanted][:, held], residual
            )
        before = residual
        low, high = lanczos.bound(), values[-1]
        half = (high - low) / 2
        if half <= NO_VARIANCE * top:
            block = np.linalg.qr(image)[0]
            continue
        centre = (high + low) / 2
        block = _filtered(product, block, centre, half, top, _steps(values[wanted - 1], centre, half, residual, tolerance))


def _steps(value: float, centre: float, half: float, residual: float, tolerance: float) -> int:
    """Products needed to bring a residual down to the tolerance."""
    place = max((value - centre) / half, 1.0)
    gain = np.log(max(place + np.sqrt(place * place - 1), 1.01))
    return int(np.clip(np.ceil(np.log(4 * residual / tolerance) / gain), 2, MOST_STEPS))


def _filtered(product, block, centre, half, top, steps) -> np.ndarray:
    """An orthonormal basis of the block after a Chebyshev polynomial that is small
    within ``half`` of ``centre`` and one at ``top``."""
    scale = first = half / (top - centre)
    last, now = block, (product(block) - centre * block) * scale / half
    for _ in range(steps - 1):
        following = 1 / (2 / first - scale)
        last, now = now, 2 * following / half * (product(now) - centre * now) - scale * following * last
        scale = following
    lengths = np.linalg.norm(now, axis=0)
    return np.linalg.qr(now / np.where(lengths > 0, lengths, 1))[0]


# --------------------------------------------------------------- on Spark


def _scaled(column: pa.Array, dimension: int, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """Which rows hold a usable vector, and floor(scale * vector) of those."""
    fits = pc.fill_null(pc.equal(pc.list_value_length(column), dimension), False)
    kept = column.filter(fits)
    flat = kept.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    values = np.floor(flat.reshape(len(kept), dimension) * scale)
    usable = (np.abs(values) < 2.0**63).all(axis=1) & (dimension > 0)  # false for NaN and infinity
    keep = fits.to_numpy(zero_copy_only=False).copy()
    keep[keep] = usable
    return keep, values[usable].astype(np.int64)


def _blocks(vectors: DataFrame, dimension: int, scale: float) -> DataFrame:
    """The distinct scaled vectors, packed into blocks of the smallest integers that hold them."""

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, x = _scaled(batch.column(0), dimension, scale)
            yield pa.RecordBatch.from_pydict({"x": pa.array([row.tobytes() for row in x], pa.binary())})

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int64)
            kind = next(k for k in ("int16", "int32", "int64") if x.min() >= np.iinfo(k).min and x.max() <= np.iinfo(k).max)
            yield pa.RecordBatch.from_pydict({"kind": [kind], "x": pa.array([x.astype(kind).tobytes()], pa.binary())})

    distinct = vectors.mapInArrow(scaled, "x binary").distinct()
    return written(distinct.mapInArrow(packed, "kind string, x binary"), "whitening")


def _summed(blocks: DataFrame, dimension: int, summand: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``summand(block)``, an array of fixed size, over all blocks."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for name, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                part = summand(np.frombuffer(data, name).reshape(-1, dimension)).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"cell": np.arange(len(total), dtype=np.int32), "value": total})

    cells = blocks.mapInArrow(partial, f"cell int, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    table = cells.toArrow().sort_by("cell")
    return table.column("value").to_numpy()


@dataclass
class Whitening:
    """What whitening learnt from the distinct vectors.

    ``count`` and ``sums`` are their number and sums per dimension; ``components``
    holds unit eigenvectors as columns; ``identity_error`` is the largest entry by
    which the covariance of the whitened vectors differs from the identity.
    """

    dimension: int
    scale: float
    count: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    total_variance: float
    identity_error: float


def fit_whitening(vectors: DataFrame, vector_col: str = "embedding", components: int = 4, scale: float = 256.0) -> Whitening:
    """Learn up to ``components`` principal directions of floor(scale * vector).

    Copies of a vector count once.  Vectors of another length than most, and those
    that are null or hold null, non-finite or unrepresentably large entries, are left
    out.  There are fewer components where fewer directions have any variance, and
    none for an empty table.  Only sums of the size of the block come to the driver.
    """
    column = vectors.select(F.col(vector_col).alias("vector"))
    size = F.size("vector").alias("size")
    common = column.filter("size(vector) > 0").groupBy(size).count().orderBy(F.desc("count"), F.desc("size")).first()
    dimension = common["size"] if common else 0
    nothing = Whitening(dimension, scale, 0, np.zeros(dimension, np.int64), np.zeros(0), np.zeros((dimension, 0)), 0.0, 0.0)
    if not dimension:
        return nothing
    blocks = _blocks(column, dimension, scale)
    moments = _summed(blocks, dimension, lambda x: np.append(x.sum(axis=0, dtype=np.int64), len(x)), "bigint")
    if not len(moments):
        return nothing
    count, sums = int(moments[-1]), moments[:-1]
    mean = sums / count

    def covariance_times(block: np.ndarray) -> np.ndarray:
        def summand(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ block)

        return _summed(blocks, dimension, summand, "double").reshape(block.shape) / count

    total = float(_summed(blocks, dimension, lambda x: np.array([((x - mean) ** 2).sum()]), "double")[0]) / count
    found = largest_eigenpairs(covariance_times, dimension, min(components, dimension))
    spread = np.sqrt(found.values)
    whitened = found.vectors.T @ found.products / np.outer(spread, spread)
    error = float(np.abs(whitened - np.eye(len(spread))).max()) if len(spread) else 0.0
    return Whitening(dimension, scale, count, sums, found.values, found.vectors, total, error)


def whitened_vectors(vectors: DataFrame, fit: Whitening, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Per usable row of ``vectors``: its id, ``whitened`` (one number a component) and ``deviation``.

    ``deviation`` is the sum over dimensions of (count * x - sum)², exact, or null
    where 64 bits cannot hold it.  Repeated rows and null ids stay; other columns
    are ignored, so their names cannot clash.
    """
    mean = fit.sums / max(fit.count, 1)
    turn = fit.components / np.sqrt(fit.variances)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep, x = _scaled(batch.column(1), fit.dimension, fit.scale)
            values = (x - mean) @ turn
            ends = np.arange(len(x) + 1, dtype=np.int32) * values.shape[1]
            # Whole numbers wrap around at 64 bits, so a sum that fits is exact.
            apart = x * np.int64(fit.count) - fit.sums
            fits = (((x - mean) * fit.count) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).filter(pa.array(keep)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel())),
                    pa.array((apart * apart).sum(axis=1), mask=~fits),
                ],
                names=[id_col, "whitened", "deviation"],
            )

    columns = vectors.select(F.col(id_col), F.col(vector_col))
    schema = T.StructType([columns.schema[0]]).add("whitened", T.ArrayType(T.DoubleType())).add("deviation", T.LongType())
    return columns.mapInArrow(rows, schema)


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every usable embedding on the four directions of largest variance, a row for each."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    fit = fit_whitening(vectors)
    shares = F.array(*[F.lit(float(v / fit.total_variance)) for v in fit.variances]).cast("array<double>")
    rows = whitened_vectors(vectors, fit).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("place") + 1).cast("int").alias("component"),
        F.lit(fit.count).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(fit.identity_error).alias("identity_error"),
    )
