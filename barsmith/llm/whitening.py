"""Whitening of embedding vectors by their leading principal components.

The components are the eigenvectors of the vectors' covariance with the largest
eigenvalues, found by the Jacobi-Davidson method. The covariance itself is never built:
every step asks Spark for its product with a few directions, a sum over all vectors, each
centred before it is multiplied. Only sums of one number per dimension and direction reach
the driver.

A round takes the best approximations from the subspace found so far (Rayleigh-Ritz), locks
those whose residual is down to double precision, and solves a correction equation for each
of the others by a few steps of MINRES, kept orthogonal to what is locked and to the
approximations. All equations advance together, so one pass over the vectors serves them all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.runtime import ship_package, stored

Product = Callable[[np.ndarray], np.ndarray]

#: Residuals count as double precision below this share of the largest eigenvalue.
PRECISION = 64 * np.finfo(float).eps
#: Entries become whole numbers: floor(SCALE * entry) + SHIFT.
SCALE, SHIFT = 1024, 100_000
_EXACT = 2.0**53
_LARGEST = np.iinfo(np.int64).max


# --- eigenvectors ----------------------------------------------------------------------------


def _orthonormal(columns: np.ndarray, against: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what the columns add to an orthonormal set; nothing for what they don't."""
    basis = against
    for column in columns.T:
        size = np.linalg.norm(column)
        for _ in range(3):
            column = column - basis @ (basis.T @ column)
        left = np.linalg.norm(column)
        if left > 1e-10 * size > 0:
            basis = np.column_stack([basis, column / left])
    return basis[:, against.shape[1] :]


def _minres(apply: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of one symmetric equation per column, all advanced together.

    Each column has its own Lanczos recurrence, whose tridiagonal matrix gives the
    combination of its directions with the smallest residual.
    """
    size = np.linalg.norm(right, axis=0)
    size[size == 0] = 1
    directions, previous = [right / size], np.zeros_like(right)
    alphas, betas = [], [np.zeros(right.shape[1])]
    for _ in range(steps):
        new = apply(directions[-1]) - betas[-1] * previous
        alphas.append((new * directions[-1]).sum(axis=0))
        new -= alphas[-1] * directions[-1]
        for old in directions:
            new -= (new * old).sum(axis=0) * old
        betas.append(np.linalg.norm(new, axis=0))
        previous = directions[-1]
        directions.append(new / np.where(betas[-1] > 0, betas[-1], 1))
    solved = np.zeros_like(right)
    for k in range(right.shape[1]):
        lanczos = np.zeros((steps + 1, steps))
        for j in range(steps):
            lanczos[j, j], lanczos[j + 1, j] = alphas[j][k], betas[j + 1][k]
            if j + 1 < steps:
                lanczos[j, j + 1] = betas[j + 1][k]
        target = np.zeros(steps + 1)
        target[0] = size[k]
        weights = np.linalg.lstsq(lanczos, target, rcond=1e-14)[0]
        solved[:, k] = np.column_stack([d[:, k] for d in directions[:steps]]) @ weights
    return solved


def leading_eigenpairs(
    multiply: Product, dimensions: int, count: int, inner_steps: int = 2, largest_subspace: int = 128, rounds: int = 400, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and unit eigenvectors of a symmetric positive semidefinite matrix.

    multiply gives the matrix's product with a block of columns; it is all that is known of the matrix.
    """
    count = min(count, dimensions)
    width = min(dimensions, count + 2)
    room = max(min(dimensions, largest_subspace), min(dimensions, 3 * width))
    locked, values = np.zeros((dimensions, 0)), []
    basis = _orthonormal(np.random.default_rng(seed).standard_normal((dimensions, width)), locked)
    products = multiply(basis)
    largest = 0.0
    for _ in range(rounds):
        small = basis.T @ products
        ritz, weights = np.linalg.eigh((small + small.T) / 2)
        ritz, weights = ritz[::-1], weights[:, ::-1]
        largest = max([largest, *np.abs(ritz)])
        wanted = min(count - len(values), len(ritz))
        vectors, images = basis @ weights, products @ weights
        residuals = images[:, :wanted] - vectors[:, :wanted] * ritz[:wanted]
        residuals -= locked @ (locked.T @ residuals)
        sizes = np.linalg.norm(residuals, axis=0)
        whole = basis.shape[1] + locked.shape[1] == dimensions
        done = 0
        while done < wanted and (whole or sizes[done] <= PRECISION * largest):
            done += 1
        locked = np.column_stack([locked, vectors[:, :done]])
        values += list(ritz[:done])
        if len(values) == count:
            return _polished(multiply, locked)
        basis, products = vectors[:, done:], images[:, done:]
        if room < dimensions and basis.shape[1] + width > room:
            basis, products = basis[:, :width], products[:, :width]
        ritz, residuals = ritz[done:wanted], residuals[:, done:]
        near = np.column_stack([locked, basis[:, : len(ritz)]])

        def corrected(block: np.ndarray, near: np.ndarray = near, ritz: np.ndarray = ritz) -> np.ndarray:
            block = block - near @ (near.T @ block)
            image = multiply(block) - block * ritz
            return image - near @ (near.T @ image)

        steps = min(inner_steps, dimensions - near.shape[1])
        new = _minres(corrected, -residuals, steps) if steps else residuals
        new = _orthonormal(new, np.column_stack([locked, basis]))
        if not new.shape[1]:
            # The corrections lie within the subspace: look in a new direction.
            new = _orthonormal(np.random.default_rng(seed + basis.shape[1]).standard_normal((dimensions, 1)), np.column_stack([locked, basis]))
        basis, products = np.column_stack([basis, new]), np.column_stack([products, multiply(new)])
    raise ArithmeticError(f"eigenvectors did not reach double precision in {rounds} rounds")


def _polished(multiply: Product, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One last Rayleigh-Ritz step over the locked vectors alone, which also puts them in order."""
    vectors = np.linalg.qr(vectors)[0]
    small = vectors.T @ multiply(vectors)
    values, weights = np.linalg.eigh((small + small.T) / 2)
    return values[::-1], vectors @ weights[:, ::-1]


# --- sums over all vectors -------------------------------------------------------------------------


def _rows(batch: pa.RecordBatch, dimensions: int) -> np.ndarray:
    return batch.column("x").flatten().to_numpy().reshape(-1, dimensions)


def _summed(vectors: DataFrame, shape: tuple[int, ...], kind: str, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all batches of an array computed from a batch's vectors.

    Tasks give one partial sum each; Spark adds these up place by place, so the driver gets a single array.
    """
    dimensions = vectors.dimensions

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = of(_rows(batch, dimensions))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])

    rows = vectors.table.select("x").mapInArrow(partial, f"place bigint, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    out = np.zeros(int(np.prod(shape)), object if kind == "bigint" else float)
    for place, value in rows.collect():
        out[place] = value
    return out.reshape(shape)


@dataclass
class Vectors:
    """Stored whole-number vectors of one length."""

    table: DataFrame
    dimensions: int


def whole_vectors(embeddings: DataFrame, column: str) -> DataFrame:
    """Usable vectors with x, their entries as whole numbers; all of the length that most vectors have.

    Vectors that are null or empty, or hold null, non-finite or unrepresentably large entries, are left out.
    """
    entries = F.col(f"`{column}`").cast("array<double>")
    usable = F.forall(entries, lambda c: c.isNotNull() & (F.abs(c * SCALE) < _EXACT))
    kept = embeddings.where(entries.isNotNull() & (F.size(entries) > 0) & usable)
    return kept.withColumn("x", F.transform(entries, lambda c: F.floor(c * SCALE).cast("bigint") + SHIFT))


def whiten(
    embeddings: DataFrame, vec_id: str = "vec_id", column: str = "embedding", components: int = 8, inner_steps: int = 2
) -> DataFrame:
    """Each usable vector's coordinates on the leading components, scaled to unit variance.

    One row per vector and component: the vector's id, component (1 has the largest
    variance), n (vectors used), deviation (the squared distance from the mean times n
    squared, exact, null beyond 64 bits), whitened, explained (the component's share of the
    variance) and identity_error (how far the covariance of the whitened coordinates is from
    the identity). Repeated rows all count. Components without variance are left out, so equal
    vectors, or a single one, give no rows; so does a table without usable vectors.
    """
    spark = embeddings.sparkSession
    ship_package(spark)
    kinds = {f.name: f.dataType.simpleString() for f in embeddings.schema.fields}
    schema = (
        f"vec_id {kinds[vec_id]}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    )
    table = stored(whole_vectors(embeddings, column).select(F.col(f"`{vec_id}`").alias("vec_id"), "x"), "whole-vectors")
    lengths = table.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if lengths is None:
        return spark.createDataFrame([], schema)
    dimensions, n = lengths["length"], lengths["count"]
    vectors = Vectors(table.where(F.size("x") == dimensions), dimensions)
    sums = _summed(vectors, (dimensions,), "bigint", lambda x: x.sum(axis=0))
    mean = np.array([int(s) / n for s in sums])

    def product(block: np.ndarray) -> np.ndarray:
        def of(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ block)

        return _summed(vectors, block.shape, "double", of) / n

    trace = _summed(vectors, (dimensions,), "double", lambda x: ((x - mean) ** 2).sum(axis=0)).sum() / n
    if not trace:
        return spark.createDataFrame([], schema)
    values, axes = leading_eigenpairs(product, dimensions, components, inner_steps)
    kept = values > PRECISION * dimensions * values[0]
    values, axes = values[kept], axes[:, kept]
    scaled = axes / np.sqrt(values)

    def moments(x: np.ndarray) -> np.ndarray:
        y = (x - mean) @ scaled
        return np.vstack([y.T @ y, y.sum(axis=0)])

    k = len(values)
    second = _summed(vectors, (k + 1, k), "double", moments) / n
    error = float(np.abs(second[:k] - np.outer(second[k], second[k]) - np.eye(k)).max())
    whole_sums = np.array([int(s) for s in sums], object)

    def deviations(x: np.ndarray) -> pa.Array:
        most = int(np.abs(x).max()) * n + max(abs(s) for s in whole_sums)
        if most * most * dimensions <= _LARGEST:
            return pa.array((((x * n) - whole_sums.astype(np.int64)) ** 2).sum(axis=1))
        exact = (((x.astype(object) * n) - whole_sums) ** 2).sum(axis=1)
        return pa.array([int(d) if d <= _LARGEST else None for d in exact], pa.int64())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _rows(batch, dimensions)
            y = (x - mean) @ scaled
            size = len(x) * k
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id").take(pa.array(np.repeat(np.arange(len(x)), k))),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(size, n, np.int64)),
                    deviations(x).take(pa.array(np.repeat(np.arange(len(x)), k))),
                    pa.array(y.ravel()),
                    pa.array(np.tile(values / trace, len(x))),
                    pa.array(np.full(size, error)),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return vectors.table.mapInArrow(project, schema).withColumnRenamed("vec_id", vec_id)
