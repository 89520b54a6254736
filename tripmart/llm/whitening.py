"""Whitening of embeddings: their leading principal components, scaled to unit variance.

The covariance matrix V is never formed. A block of trial vectors is multiplied by
it in passes over the centred rows (each task adds up XᵀXQ of its own), and several
passes make a Chebyshev polynomial of V that damps the unwanted part of the spectrum.
After each such filter, QR and Rayleigh-Ritz take the best components out of the block.
It ends when V maps every component to its own multiple up to rounding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.storage import written

STEPS = 1024  # entries are counted in steps of 1/1024
SHIFT = 100_000  # and from here, so that nearly all counts are positive
DEGREE = 8  # passes between two looks at the components
SPARE = 4  # trial vectors for each wanted component
PRECISION = 1e-13  # of the largest eigenvalue: how far V may map a component away from its multiple
_BLOCK = 1 << 15  # vectors stored together at most
_PARTS = 256  # partial sums that the driver adds up itself


def vector_blocks(vectors: DataFrame) -> DataFrame:
    """The usable vectors of ``vectors`` (vec_id, embedding) as counts of steps, many to a row.

    Vectors that are null or hold null or non-finite entries are left out. Returns size
    (entries of a vector), n, ids, sums (per dimension) and counts (64-bit integers).
    """
    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, _BLOCK):
                own = batch.slice(low, _BLOCK)
                ids, rows = own.column(0), own.column(1)
                lengths = rows.value_lengths().fill_null(0).to_numpy()
                entries = rows.flatten().fill_null(np.nan).to_numpy()
                ends = np.cumsum(lengths)
                unusable = np.append(0, np.cumsum(~np.isfinite(entries)))
                usable = (lengths > 0) & (unusable[ends] == unusable[ends - lengths])
                for size in np.unique(lengths[usable]):
                    chosen = np.flatnonzero(usable & (lengths == size))
                    x = entries[(ends - lengths)[chosen, None] + np.arange(size)]
                    x = np.floor(STEPS * x).astype(np.int64) + SHIFT
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([size], pa.int64()), pa.array([len(x)], pa.int64()), pa.array([ids.take(pa.array(chosen)).to_pylist()], pa.list_(pa.int64())),
                         pa.array([x.sum(axis=0)], pa.list_(pa.int64())), pa.array([x.tobytes()], pa.binary())],
                        ["size", "n", "ids", "sums", "counts"])

    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    return rows.mapInArrow(store, "size long, n long, ids array<long>, sums array<long>, counts binary")


def _centred(counts: pa.Scalar, n: int, sums: np.ndarray) -> np.ndarray:
    """n times the stored vectors less the sums of all n: exact integers, which add up to 0."""
    return n * np.frombuffer(counts.as_buffer(), np.int64).reshape(-1, len(sums)) - sums


class CentredVectors:
    """Sums over all stored vectors of one size, in units of steps, less their mean."""

    def __init__(self, blocks: DataFrame, size: int):
        self.blocks = blocks.where(F.col("size") == size)
        sums = self.blocks.select("n", F.posexplode("sums").alias("at", "sum")).groupBy("at").agg(F.sum("n").alias("n"), F.sum("sum").alias("sum"))
        rows = sorted(sums.collect())  # one for each dimension
        self.n, self.sums = rows[0]["n"], np.array([r["sum"] for r in rows], np.int64)
        self._tasks = self.blocks.rdd.getNumPartitions()

    def mean(self, value, *shape: int) -> np.ndarray:
        """``value`` (an array of ``shape``) of all centred vectors as a matrix, divided by n; value adds up over rows."""
        n, sums, tasks = self.n, self.sums, self._tasks

        def packed(total: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["part"])

        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield packed(sum((value(_centred(c, n, sums) / n) for b in batches for c in b.column(0)), np.zeros(shape)))

        def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield packed(sum((np.frombuffer(p.as_buffer()).reshape(shape) for b in batches for p in b.column(0)), np.zeros(shape)))

        parts = self.blocks.select("counts").mapInArrow(partial, "part binary")
        while tasks > _PARTS:
            tasks = -(-tasks // _PARTS)
            parts = parts.repartition(tasks).mapInArrow(added, "part binary")
        return sum(np.frombuffer(r.part).reshape(shape) for r in parts.collect()) / n

    def covariance_times(self, block: np.ndarray) -> np.ndarray:
        return self.mean(lambda x: x.T @ (x @ block), *block.shape)


def principal_components(vectors: CentredVectors, count: int) -> tuple[np.ndarray, np.ndarray]:
    """(eigenvalues, unit eigenvectors as columns) of the covariance, up to ``count``, largest first.

    Directions in which the vectors don't vary are left out. The lower end of the damped
    interval is a bound by a Lanczos run, whose vector rides along in the first filter.
    """
    size, rng = len(vectors.sums), np.random.default_rng(0)
    count = min(count, size)
    block = np.linalg.qr(rng.standard_normal((size, min(size, SPARE * count))))[0]
    image, low, last = vectors.covariance_times(block), None, np.inf
    while True:
        values, turn = np.linalg.eigh(block.T @ image)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn  # Rayleigh-Ritz
        off = np.linalg.norm(image - block * values, axis=0)[:count].max()
        if off <= PRECISION * values[0] or block.shape[1] == size:
            kept = values[:count] > 1e-12 * max(values[0], 0)
            return values[:count][kept], block[:, :count][:, kept]
        if off > last / 10:  # the wanted components hardly stand out: look at more directions
            more = rng.standard_normal((size, min(size - block.shape[1], block.shape[1])))
            block = np.linalg.qr(np.concatenate([block, more], axis=1))[0]
            image, last = vectors.covariance_times(block), np.inf
            continue
        last = off
        block, low = _filtered(vectors, block, image, values, low, rng)
        block = np.linalg.qr(block)[0]
        image = vectors.covariance_times(block)


def _filtered(vectors: CentredVectors, block: np.ndarray, image: np.ndarray, values: np.ndarray, low: float | None,
              rng: np.random.Generator) -> tuple[np.ndarray, float]:
    """A Chebyshev polynomial of the covariance, small from ``low`` to the least of ``values``, times ``block``.

    Without ``low`` the interval starts at 0, and a bound for later filters is found on the way.
    """
    middle, half = (values[-1] + (low or 0)) / 2, (values[-1] - (low or 0)) / 2
    first = scale = half / (values[0] - middle)  # keeps the largest component at its size
    before, now = block, (image - middle * block) * scale / half
    probe = rng.standard_normal((len(block), 1))
    probe, held, diagonal, beside = probe / np.linalg.norm(probe), np.zeros_like(probe), [], [0.0]
    for _ in range(DEGREE - 1):
        product = vectors.covariance_times(now if low is not None else np.concatenate([now, probe], axis=1))
        if low is None:
            diagonal.append(float(probe[:, 0] @ product[:, -1]))
            rest = product[:, -1:] - diagonal[-1] * probe - beside[-1] * held
            beside.append(float(np.linalg.norm(rest)))
            held, probe = probe, rest / max(beside[-1], 1e-300)
            product = product[:, :-1]
        following = 1 / (2 / first - scale)
        before, now = now, 2 * following / half * (product - middle * now) - scale * following * before
        scale = following
    if low is None:
        inner = np.diag(diagonal) + np.diag(beside[1:-1], 1) + np.diag(beside[1:-1], -1)
        low = max(0.0, float(np.linalg.eigvalsh(inner)[0]) - beside[-1])
    return now, low


def whitened(vectors: DataFrame, components: int = 8) -> DataFrame:
    """The leading ``components`` of every vector, each with unit variance over all vectors.

    ``vectors`` has vec_id and embedding (an array of numbers); other columns are ignored.
    Entries are rounded down to whole steps of 1/1024. Vectors that are null, empty or hold
    null or non-finite entries are left out, as are those of another size than most have
    (the larger size if two are as common). Rows repeated under one vec_id all count.

    Returns a row for each vector and component: vec_id, component (from 1), n (vectors),
    deviation (squared distance of n times the vector from the sum of all, in steps; null
    beyond 64 bits), whitened, explained (share of the variance) and identity_error (the
    largest departure of the results' covariance from the identity). Components without
    variance are left out; so a table without two different vectors gives no rows.
    """
    blocks = written(vector_blocks(vectors), "vector-blocks")
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    sizes = blocks.groupBy("size").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), F.desc("size")).first()
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], schema)
    centred = CentredVectors(blocks, sizes["size"])
    n, sums = centred.n, centred.sums
    values, directions = principal_components(centred, components)
    scaled, count = directions / np.sqrt(values), len(values)
    explained = values / centred.mean(lambda x: np.square(x).sum())
    error = centred.mean(lambda x: (x @ scaled).T @ (x @ scaled), count, count) - np.eye(count)
    error = float(np.abs(error).max(initial=0))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, counts in (row for b in batches for row in zip(b.column(0), b.column(1), strict=True)):
            x = _centred(counts, n, sums)
            rows = len(x)
            exact = np.square(x.astype(float)).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            deviation = pa.array(np.repeat(np.square(x).sum(axis=1), count), mask=np.repeat(~exact, count))
            yield pa.RecordBatch.from_arrays(
                [ids.values.take(pa.array(np.repeat(np.arange(rows), count))), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), rows)),
                 pa.array(np.full(rows * count, n)), deviation, pa.array((x / n @ scaled).ravel()),
                 pa.array(np.tile(explained, rows)), pa.array(np.full(rows * count, error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return centred.blocks.select("ids", "counts").mapInArrow(project, schema)
