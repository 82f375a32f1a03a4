"""Whitening of embeddings: coordinates along the leading components, each with unit variance.

The covariance matrix is small, so its eigenvectors are found on the driver.
How many eigenvalues lie above a number is read off the signs in an LDL'
factorisation of the matrix shifted by that number.  Such counts isolate each
leading eigenvalue, Rayleigh quotient iteration then finds it with its vector
in a few steps, and counts on both sides of it prove its place in the order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.text import read_table, stored

#: A 2 x 2 pivot is taken where no diagonal entry reaches this share of the largest one beside the diagonal.
_PIVOT_SHARE = (1 + 17 ** 0.5) / 8


class Component(NamedTuple):
    vector: np.ndarray
    eigenvalue: float


class Whitening(NamedTuple):
    """``sums`` by dimension over ``n`` distinct vectors, the ``trace`` of their covariance and its leading components."""

    n: int
    sums: np.ndarray
    trace: float
    components: list[Component]


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """Number of eigenvalues of the symmetric ``matrix`` above ``shift``: the positive part of its inertia.

    The shifted matrix is eliminated symmetrically, always by the largest entry
    that is left, so the signs of the pivots can be trusted.
    """
    rest = matrix - shift * np.eye(len(matrix))
    positive = 0
    while len(rest):
        diagonal = np.abs(np.diag(rest))
        beside = np.abs(rest - np.diag(np.diag(rest)))
        i, (j, k) = int(diagonal.argmax()), np.unravel_index(beside.argmax(), beside.shape)
        if diagonal[i] >= _PIVOT_SHARE * beside[j, k]:
            if not diagonal[i]:
                return positive
            pivot, positive = [i], positive + int(rest[i, i] > 0)
        else:  # one eigenvalue of such a block is positive and one negative
            pivot, positive = [j, k], positive + 1
        others = np.delete(np.arange(len(rest)), pivot)
        border = rest[np.ix_(others, pivot)]
        rest = rest[np.ix_(others, others)] - border @ np.linalg.solve(rest[np.ix_(pivot, pivot)], border.T)
    return positive


def leading_components(matrix: np.ndarray, most: int) -> list[Component]:
    """Up to ``most`` unit eigenvectors of the covariance ``matrix`` by falling eigenvalue.

    Eigenvalues that can't be told from 0 have no component.  Of equal ones, any
    vectors at right angles to each other are taken.
    """
    size, trace = len(matrix), float(np.trace(matrix))
    least = size * np.finfo(float).eps * trace
    start = np.random.default_rng(5)
    found: list[Component] = []
    while len(found) < min(most, size) and eigenvalues_above(matrix, 8 * least) > len(found):
        place = len(found)
        low, high = 0.0, found[-1].eigenvalue + least if found else trace + least
        basis = np.array([c.vector for c in found]).reshape(-1, size)
        while True:
            # Halve the interval until it holds this eigenvalue alone, or a group too close to be told apart.
            while high - low > least and (eigenvalues_above(matrix, low) > place + 1 or not low):
                middle = (low + high) / 2
                low, high = (middle, high) if eigenvalues_above(matrix, middle) > place else (low, middle)
            vector, value = start.standard_normal(size), (low + high) / 2
            for step in range(50):
                try:
                    vector = np.linalg.solve(matrix - value * np.eye(size), vector)
                except np.linalg.LinAlgError:  # the shift is the eigenvalue itself
                    vector = np.linalg.solve(matrix - (value + least) * np.eye(size), vector)
                for _ in range(2):
                    vector = vector - basis.T @ (basis @ vector)
                    vector /= np.linalg.norm(vector)
                image = matrix @ vector
                quotient = float(vector @ image)
                if np.linalg.norm(image - quotient * vector) <= least:
                    break
                # The first steps hold on to the interval; from there the quotient is a better shift each time.
                value = quotient if step > 1 and low <= quotient <= high else value
            margin = 4 * least
            if eigenvalues_above(matrix, quotient - margin) > place >= eigenvalues_above(matrix, quotient + margin):
                found.append(Component(vector, quotient))
                break
            if high - low <= least:
                raise ArithmeticError("no eigenvector found in an interval that holds one")
            middle = (low + high) / 2
            low, high = (middle, high) if eigenvalues_above(matrix, middle) > place else (low, middle)
    return found


def _matrix(column: pa.Array) -> np.ndarray:
    """A list column without nulls as rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def scaled(vectors: DataFrame, column: str, steps: int = 256) -> DataFrame:
    """Rows of ``vectors`` with ``x``, the entries of ``column`` in whole steps of 1 / ``steps``.

    Rows whose vector is null, empty or holds null, infinite or NaN entries are
    dropped, and so are vectors of another length than most have.
    """
    entry = F.col(column)
    usable = vectors.where((F.size(entry) > 0) & F.forall(entry, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False))))
    lengths = usable.groupBy(F.size(entry).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).limit(1)
    length = (lengths.first() or [0])[0]
    return usable.where(F.size(entry) == length).withColumn("x", F.transform(entry, lambda c: F.floor(c.cast("double") * steps).cast("long")))


def _summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all ``x`` of ``vectors`` of the table that ``part`` makes of a batch of them."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in filter(lambda b: b.num_rows, batches):
            sums = part(_matrix(batch["x"]))
            total = sums if total is None else total + sums
        if total is not None:
            yield pa.RecordBatch.from_pydict({"i": pa.array(range(len(total)), pa.int32()), "row": pa.array(list(total.astype(float)), pa.list_(pa.float64()))})

    entries = vectors.select("x").mapInArrow(add_up, "i int, row array<double>").select("i", F.posexplode("row").alias("j", "value"))
    rows = entries.groupBy("i", "j").agg(F.sum("value").alias("value")).orderBy("i", "j").collect()
    return np.array([r.value for r in rows]).reshape(1 + rows[-1].i, -1)


def fit(vectors: DataFrame, most: int) -> Whitening | None:
    """Whitening learned from ``x`` of ``vectors``, each vector once; None without any.

    Entries are centred on the whole number next to their mean before they are
    multiplied.  The products are then small whole numbers.  Sums of these, and of
    the entries, are exact in double precision up to 2**53, in whatever order
    they are added.
    """
    n = vectors.count()
    if not n:
        return None
    sums = _summed(vectors, lambda x: x.astype(float).sum(axis=0, keepdims=True))[0]
    near = np.round(sums / n)

    def products(x: np.ndarray) -> np.ndarray:
        centred = x - near
        return np.vstack([centred.sum(axis=0), centred.T @ centred])

    left, *square = _summed(vectors, products) / n
    covariance = np.array(square) - np.outer(left, left)
    return Whitening(n, sums, float(np.trace(covariance)), leading_components(covariance, most))


def project(x: np.ndarray, fitted: Whitening) -> np.ndarray:
    """Whitened coordinates of the rows of ``x``, one column per component."""
    centred = x - fitted.sums / fitted.n
    return centred @ np.array([c.vector / c.eigenvalue ** 0.5 for c in fitted.components]).T


def deviations(x: np.ndarray, fitted: Whitening) -> np.ndarray:
    """``(n * x - sums)**2`` summed over each row, exactly; masked where it exceeds a long."""
    rough = (((x - fitted.sums / fitted.n) * fitted.n) ** 2).sum(axis=1)
    # Overflow on the way cancels out as long as the result itself fits.
    exact = ((x * fitted.n - fitted.sums.astype(np.int64)) ** 2).sum(axis=1)
    return np.ma.array(exact, mask=rough > 2.0 ** 63 * (1 - 1e-9))


def whiten(vectors: DataFrame, column: str = "embedding", most: int = 4) -> DataFrame:
    """Each usable row of ``vectors`` once per component, from the largest variance to the smallest.

    Adds ``component, n, deviation, whitened, explained, identity_error`` and
    replaces columns of these names; ``column`` itself is left out.  There are
    fewer than ``most`` components where the vectors span fewer directions, and
    no rows where all vectors are equal.  ``identity_error`` is measured on the
    distinct vectors: the largest entry of the whitened covariance less the identity.
    """
    rows = scaled(vectors, column)
    distinct = stored(rows.select("x").distinct(), "distinct-vectors")
    fitted = fit(distinct, most)
    names = ["component", "n", "deviation", "whitened", "explained", "identity_error"]
    kept = [F.col(c) for c in vectors.columns if c not in (column, *names)]
    if not fitted or not fitted.components:
        return rows.limit(0).select(*kept, *(F.lit(None).cast(t).alias(c) for c, t in zip(names, ["int", "long", "long", *["double"] * 3])))

    def moments(x: np.ndarray) -> np.ndarray:
        whitened = project(x, fitted)
        return np.vstack([whitened.sum(axis=0), whitened.T @ whitened])

    mean, *square = _summed(distinct, moments) / fitted.n
    error = float(np.abs(np.array(square) - np.outer(mean, mean) - np.eye(len(mean))).max())

    @F.arrow_udf("struct<deviation:long,whitened:array<double>>")
    def placed(x: pa.Array) -> pa.Array:
        entries = _matrix(x)
        deviation = deviations(entries, fitted)
        return pa.StructArray.from_arrays([pa.array(deviation.data, pa.int64(), mask=np.ma.getmaskarray(deviation)),
                                           pa.array(list(project(entries, fitted)), pa.list_(pa.float64()))], ["deviation", "whitened"])

    explained = F.array(*(F.lit(c.eigenvalue / fitted.trace) for c in fitted.components))
    return (rows.select(F.struct(*kept).alias("row"), placed("x").alias("placed"))
            .select("row", "placed.deviation", F.posexplode("placed.whitened").alias("i", "whitened"))
            .select("row.*", (F.col("i") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("i")).alias("explained"), F.lit(error).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, path: str) -> DataFrame:
    """All embeddings on the four leading components of their covariance."""
    return whiten(read_table(spark, path, "embeddings").select("vec_id", "embedding"))
