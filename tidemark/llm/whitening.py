"""Whitening of vectors along the leading eigenvectors of their covariance, found by Jacobi-Davidson steps."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.lineage import stored

#: Residual at which an eigenpair counts as exact in double precision, relative to the largest eigenvalue.
PRECISION = 1e-13
#: Entries from this size on leave no room for exact sums.
LARGEST = 2.0**40

Product = Callable[[np.ndarray], np.ndarray]


def fixed_point(vector: str, steps: int, origin: int) -> Column:
    """A vector's entries as whole numbers of ``1 / steps``, rounded down and counted from ``-origin``.

    Null where the vector is null or holds an entry that is null, not finite
    or too large.
    """
    sound = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < LARGEST / steps, F.lit(False)))
    return F.when(sound, F.transform(vector, lambda c: F.floor(c.cast("double") * steps) + origin))


def _apart(block: np.ndarray, *bases: np.ndarray) -> np.ndarray:
    """Unit columns that span what a block holds besides the orthonormal bases; fewer than its own if it holds less."""
    length = np.linalg.norm(block, axis=0)
    block = block[:, length > 0] / length[length > 0]
    for _ in range(2):
        for basis in bases:
            block = block - basis @ (basis.T @ block)
        if not block.shape[1]:
            break
        left, size, _ = np.linalg.svd(block, full_matrices=False)
        block = left[:, size > 1e-10]
    return block


def corrections(product: Product, known: np.ndarray, shifts: np.ndarray, right: np.ndarray, steps: int) -> np.ndarray:
    """Columns t with (A - shift) t close to those of ``right``, all within the space that ``known`` leaves free.

    Every column is a MINRES run of its own, and each step multiplies all of
    them at once.
    """
    def free(x: np.ndarray) -> np.ndarray:
        return x - known @ (known.T @ x)

    def unit(x: np.ndarray, length: np.ndarray) -> np.ndarray:
        return np.divide(x, length, out=np.zeros_like(x), where=length > 0)

    found = np.zeros_like(right)
    right = free(right)
    rest = start = np.linalg.norm(right, axis=0)
    v, v_old, w, w_old = unit(right, start), found, found, found
    beta, bar, beyond, cos, sin = np.zeros_like(start), np.zeros_like(start), np.zeros_like(start), -np.ones_like(start), np.zeros_like(start)
    for _ in range(steps):
        y = free(product(v) - v * shifts) - v_old * beta
        alpha = (v * y).sum(0)
        y -= v * alpha
        beta = np.linalg.norm(y, axis=0)
        skip, delta, turned = beyond, cos * bar + sin * alpha, sin * bar - cos * alpha
        beyond, bar = sin * beta, -cos * beta
        gamma = np.maximum(np.hypot(turned, beta), np.finfo(float).tiny)
        cos, sin = turned / gamma, beta / gamma
        w, w_old = (v - w_old * skip - w * delta) / gamma, w
        found = found + w * (cos * rest)
        rest = sin * rest
        v, v_old = unit(y, beta), v
        if (rest <= 0.05 * start).all():
            break
    return found


def leading_eigenpairs(product: Product, size: int, wanted: int, inner_steps: int = 6) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and unit eigenvectors of a symmetric matrix of which only products are known.

    Each round takes the best pairs that the search space holds, locks the
    leading ones whose residual has reached double precision, and widens the
    space by a correction for every other.  It ends when all are locked, or
    when the space holds everything that is left.
    """
    wanted = min(size, wanted)
    locked, values = np.zeros((size, 0)), np.zeros(0)
    space = _apart(np.random.default_rng(7).normal(size=(size, min(size, wanted + 8))))
    image = product(space)
    best, idle = np.inf, 0
    while len(values) < wanted:
        inner = space.T @ image
        theta, turn = np.linalg.eigh((inner + inner.T) / 2)
        theta, turn = theta[::-1], turn[:, ::-1]
        space, image = space @ turn, image @ turn
        left = min(wanted - len(values), len(theta))
        residual = image[:, :left] - space[:, :left] * theta[:left]
        error = np.linalg.norm(residual, axis=0)
        worst, scale = error.max(), max(np.abs(theta).max(), np.abs(values).max(initial=0))
        best, idle = (worst, 0) if worst < best / 2 else (best, idle + 1)
        whole = len(values) + space.shape[1] >= size
        exact = error <= PRECISION * scale
        # Sums over many rows may round a little above the bound; then no step gets nearer.
        n = left if whole or idle > 8 else int(np.argmin(np.append(exact, False)))
        if n:
            locked, values = np.hstack([locked, space[:, :n]]), np.append(values, theta[:n])
            space, image, theta, residual = space[:, n:], image[:, n:], theta[n:], residual[:, n:]
            best, idle, left = np.inf, 0, left - n
        if not left:
            break
        if space.shape[1] > 3 * wanted:
            space, image = space[:, : left + wanted], image[:, : left + wanted]
        step = corrections(product, np.hstack([locked, space[:, :left]]), theta[:left], -residual, inner_steps)
        more = _apart(step, locked, space)
        if not more.shape[1]:
            more = _apart(np.random.default_rng(len(values)).normal(size=(size, left)), locked, space)
        space, image = np.hstack([space, more]), np.hstack([image, product(more)])
    order = np.argsort(-values, kind="stable")
    return values[order], locked[:, order]


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(len(column), -1)


def _total(rows: DataFrame, work: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...], kind: str = "double") -> np.ndarray:
    """The sum of ``work`` over blocks of vectors; every task adds up its own before anything travels."""
    places = np.arange(np.prod(shape, dtype=int), dtype=np.int32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = work(_matrix(batch.column(0))).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(total)], names=["place", "part"])

    parts = rows.select("x").mapInArrow(run, f"place int, part {kind}").groupBy("place").agg(F.sum("part").alias("total")).toPandas()
    return parts.sort_values("place")["total"].to_numpy().reshape(shape)


def whiten(vectors: DataFrame, components: int = 32, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Every vector's coordinates along the covariance's leading eigenvectors, each with variance one.

    Vectors are whole numbers (see ``fixed_point``), so their count n and sums
    S are exact.  The covariance is never formed: eigenvectors come from its
    products with a few columns at a time, each one pass over the rows, which
    are centred before they are multiplied.  Only sums of as many numbers as
    a vector has entries, times the columns, reach the driver.

    Returns a row per vector and component: the id, ``component`` (from 1,
    eigenvalues falling), ``n``, ``deviation`` (sum of (n x - S)^2, exact; null
    where 64 bits can't hold it), ``whitened``, ``explained`` (the component's
    share of all variance) and ``identity_error`` (how far the covariance of
    ``whitened`` is from the identity, at most).

    Null vectors, those that hold nulls and those whose length isn't the
    commonest take no part.  Directions without variance give no component, so
    equal vectors, a single one or an empty table give no rows.  Repeated rows
    and null ids are kept; other columns are not read.
    """
    spark = vectors.sparkSession
    usable = F.col("x").isNotNull() & F.forall("x", lambda c: c.isNotNull())
    rows = stored(vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<long>").alias("x")).where(usable), "whitening-input")
    schema = f"{id_col} long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    common = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if not common or not common["size"]:
        return spark.createDataFrame([], schema)
    size, n = common["size"], common["count"]
    rows = rows.where(F.size("x") == size)
    sums = _total(rows, lambda x: x.sum(0), (size,), "long")

    def centred(x: np.ndarray) -> np.ndarray:
        return (n * x - sums) / n

    def product(columns: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            z = centred(x)
            return z.T @ (z @ columns)

        return _total(rows, part, columns.shape) / n

    variance = float(_total(rows, lambda x: np.array([(centred(x) ** 2).sum()]), (1,))[0]) / n
    if not variance:
        return spark.createDataFrame([], schema)
    values, axes = leading_eigenpairs(product, size, components)
    real = values > 1e-12 * values[0]
    values, axes = values[real], axes[:, real] / np.sqrt(values[real])
    k = len(values)
    mean = _total(rows, lambda x: (centred(x) @ axes).sum(0), (k,)) / n

    def spread(x: np.ndarray) -> np.ndarray:
        w = centred(x) @ axes - mean
        return w.T @ w

    error = float(np.abs(_total(rows, spread, (k, k)) / n - np.eye(k)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1_000):
                part = batch.slice(at, 1_000)
                x, rows_here = _matrix(part.column(1)), part.num_rows
                apart = n * x - sums
                fits = (apart.astype(float) ** 2).sum(1) < 2.0**62
                deviation = pa.array((apart**2).sum(1), mask=~fits)
                of_row = pa.array(np.repeat(np.arange(rows_here), k))
                yield pa.RecordBatch.from_arrays([
                    part.column(0).take(of_row), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), rows_here)),
                    pa.array(np.full(rows_here * k, n)), deviation.take(of_row), pa.array((apart / n @ axes).ravel()),
                    pa.array(np.tile(values / variance, rows_here)), pa.array(np.full(rows_here * k, error)),
                ], names=[field.split()[0] for field in schema.split(", ")])

    return rows.mapInArrow(project, schema)
