"""Whitening of embeddings: project them on the principal axes of their covariance, each scaled to unit variance.

Spark sums the centred scatter matrix, whose size depends on the dimension of the
embeddings alone. Pivoted Cholesky turns it into a triangular factor, and
one-sided Jacobi rotates the columns of that factor until they stand at right angles.
Their squared lengths are then the eigenvalues and their directions the components, without
forming or iterating on the scatter matrix again.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame, SparkSession, functions as F

from tripyard.llm.tables import written

SCALE, OFFSET = 64, 1_000_000


def pivoted_cholesky(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(factor, order) with ``matrix[order][:, order] = factor @ factor.T``; as many columns as the matrix has rank."""
    rest, size = matrix.astype(float).copy(), len(matrix)
    factor, order = np.zeros((size, size)), np.arange(size)
    least = size * np.finfo(float).eps * max(np.diag(rest).max(initial=0.0), 0.0)
    for k in range(size):
        best = k + int(np.argmax(np.diag(rest)[k:]))
        if rest[best, best] <= least:
            return factor[:, :k], order
        for table in (rest, factor, order):
            table[[k, best]] = table[[best, k]]
        rest[:, [k, best]] = rest[:, [best, k]]
        factor[k, k] = np.sqrt(rest[k, k])
        factor[k + 1:, k] = rest[k + 1:, k] / factor[k, k]
        rest[k + 1:, k + 1:] -= np.outer(factor[k + 1:, k], factor[k + 1:, k])
    return factor, order


def one_sided_jacobi(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """The columns of ``factor`` rotated pairwise until they are orthogonal to machine precision.

    Every step rotates disjoint pairs at once; a round of steps meets all pairs.
    """
    columns = factor.T.copy()
    count = len(columns) + len(columns) % 2
    if count > len(columns):
        columns = np.vstack([columns, np.zeros(columns.shape[1])])
    ring = np.arange(count)
    for _ in range(sweeps if count else 0):
        worst = 0.0
        for _ in range(count - 1):
            a, b = ring[:count // 2], ring[count // 2:][::-1]
            left, right = columns[a], columns[b]
            alpha, beta = np.einsum("ij,ij->i", left, left), np.einsum("ij,ij->i", right, right)
            gamma = np.einsum("ij,ij->i", left, right)
            size = np.sqrt(alpha * beta)
            turn = np.abs(gamma) > 1e-15 * size
            worst = max(worst, float((np.abs(gamma[turn]) / size[turn]).max(initial=0.0)))
            zeta = (beta - alpha)[turn] / (2 * gamma[turn])
            t = np.where(zeta >= 0, 1.0, -1.0) / (np.abs(zeta) + np.hypot(1, zeta))
            c = 1 / np.hypot(1, t)
            c, s = c[:, None], (c * t)[:, None]
            columns[a[turn]], columns[b[turn]] = c * left[turn] - s * right[turn], s * left[turn] + c * right[turn]
            ring[1:] = np.roll(ring[1:], 1)
        if worst < 1e-14:
            break
    return columns[:factor.shape[1]].T


def principal_axes(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, largest first, and unit eigenvectors as columns; directions without variance are left out."""
    factor, order = pivoted_cholesky(covariance)
    rotated = one_sided_jacobi(factor)
    lengths = np.sqrt(np.square(rotated).sum(axis=0))
    falling = np.argsort(-lengths, kind="stable")
    axes = np.empty_like(rotated)
    axes[order] = rotated / lengths
    return np.square(lengths)[falling], axes[:, falling]


@dataclass
class Whitening:
    """What a table of embeddings is whitened with; its size depends on their dimension only."""

    count: int
    sums: np.ndarray  # exact sums of the integer entries
    values: np.ndarray  # eigenvalues, largest first
    axes: np.ndarray
    total: float  # trace of the covariance


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def usable_vectors(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(vec_id, x): entries as integers floor(64 c) + 1,000,000, without vectors that lack one.

    A null vector, and one with a null, infinite or NaN entry, is left out. So are
    empty vectors and those whose length is not the most frequent one (of equally frequent
    ones, the greater).
    """
    entries = F.transform(vector_col, lambda c: c.cast("double"))
    bad = F.exists(vector_col, lambda c: c.isNull() | F.isnan(c) | (F.abs(c.cast("double")) == float("inf")))
    whole = embeddings.select(F.col(id_col).alias("vec_id"), entries.alias("c")).where(
        F.col(vector_col).isNotNull() & (F.size(vector_col) > 0) & ~bad)
    common = (whole.groupBy(F.size("c").alias("size")).agg(F.count("*").alias("rows"))
              .orderBy(F.desc("rows"), F.desc("size")).first())
    return whole.where(F.size("c") == (common.size if common else 0)).select(
        "vec_id", F.transform("c", lambda c: F.floor(c * SCALE) + OFFSET).alias("x"))


def _summed(vectors: DataFrame, column: str, size: int, table_of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all vectors of a table that ``table_of`` makes of a block of them.

    Each task sends one table, and the tables' lines are summed in tasks of their own.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                total = total + table_of(_matrix(batch.column(0).slice(at, 4096), size))
        if not np.isscalar(total):
            yield pa.RecordBatch.from_pydict({"line": np.arange(len(total)), "entries": list(total)})

    def add(lines: pa.Table) -> pa.Table:
        entries = _matrix(lines.column("entries").combine_chunks(), size)
        return pa.table({"line": lines.column("line")[:1], "entries": [entries.sum(axis=0)]})

    schema = "line long, entries array<double>"
    lines = vectors.select(column).mapInArrow(run, schema).groupBy("line").applyInArrow(add, schema)
    found = {r["line"]: r["entries"] for r in lines.toArrow().to_pylist()}  # size x size numbers
    return np.array([found[k] for k in sorted(found)])


def fit_whitening(vectors: DataFrame) -> Whitening:
    """Fit on all vectors (vec_id, x)."""
    parts = vectors.select(F.posexplode("x").alias("at", "x")).groupBy("at").agg(
        F.sum("x").alias("total"), F.count("*").alias("n")).orderBy("at").collect()  # one row per dimension
    if not parts:
        return Whitening(0, np.empty(0, np.int64), np.empty(0), np.empty((0, 0)), 0.0)
    count, sums = parts[0].n, np.array([r.total for r in parts], np.int64)
    whole = sums // count
    rest = (sums - whole * count) / count

    def scatter(x: np.ndarray) -> np.ndarray:
        centred = (x - whole) - rest
        return centred.T @ centred

    covariance = _summed(vectors, "x", len(sums), scatter) / count
    values, axes = principal_axes(covariance)
    return Whitening(count, sums, values, axes, float(np.trace(covariance)))


def whitened(vectors: DataFrame, model: Whitening, components: int = 32) -> DataFrame:
    """(vec_id, deviation, whitened): exact sum of (n * x - sums)^2, and one whitened value per component.

    ``deviation`` is a decimal of 38 digits.
    """
    kind = vectors.schema["vec_id"].dataType.simpleString()
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        axes = m.axes[:, :components] / np.sqrt(m.values[:components])
        whole = m.sums // max(m.count, 1)
        rest = m.sums - whole * m.count
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                part = batch.slice(at, 4096)
                near = _matrix(part.column("x"), len(m.sums)) - whole
                if len(near) and float(np.abs(near).max() + 1) ** 2 * m.count ** 2 * len(m.sums) >= 2 ** 62:
                    near = near.astype(object)  # Python integers, which cannot overflow
                squares = np.square(near * m.count - rest).sum(axis=1)
                values = (near.astype(float) - rest / max(m.count, 1)) @ axes
                yield pa.RecordBatch.from_arrays(
                    [part.column("vec_id"), pa.array(map(str, squares.tolist()), pa.string()),
                     pa.array(list(values), pa.list_(pa.float64()))], ["vec_id", "deviation", "whitened"])

    return (vectors.mapInArrow(run, f"vec_id {kind}, deviation string, whitened array<double>")
            .withColumn("deviation", F.col("deviation").cast("decimal(38,0)")))


def identity_error(values: DataFrame, count: int, size: int) -> float:
    """How far the covariance of the whitened values is from the identity: its largest absolute difference."""
    if not count or not size:
        return 0.0
    mean = _summed(values, "whitened", size, lambda w: w.sum(axis=0, keepdims=True))[0] / count
    covariance = _summed(values, "whitened", size, lambda w: (w - mean).T @ (w - mean)) / count
    return float(np.abs(covariance - np.eye(size)).max())


def whiten_embeddings(embeddings: DataFrame, components: int = 32, id_col: str = "vec_id",
                      vector_col: str = "embedding") -> DataFrame:
    """One row per usable vector and component: its whitened value and how well the whitening holds.

    Columns: vec_id, component (from 1), n (vectors fitted), deviation, whitened,
    explained (share of the total variance), identity_error. Rows that repeat an ID are vectors of
    their own. Directions without variance have no component, so equal vectors, a single one
    and an empty table give no rows.
    """
    vectors = written(usable_vectors(embeddings, id_col, vector_col), "integer-vectors")
    model = fit_whitening(vectors)
    values = written(whitened(vectors, model, components), "whitened-vectors")
    size = min(components, len(model.values))
    explained = F.array(*(F.lit(float(v / model.total)) for v in model.values[:size])).cast("array<double>")
    return (values.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation",
                    "whitened", F.get(explained, F.col("at")).alias("explained"),
                    F.lit(identity_error(values, model.count, size)).alias("identity_error")))


def embedding_whitening(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings of a folder, whitened; a deviation beyond the range of a long integer reads null."""
    found = whiten_embeddings(spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
