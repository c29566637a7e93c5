"""Whitening of embeddings.

Vectors are put on a grid of whole numbers, so that equal ones can be
grouped exactly. From there on each distinct vector is handled once, with
its number of copies as its weight: the covariance is a sum of weighted
matrix products, one for each task, of vectors from which the mean was taken
before. Its eigenvectors turn a vector into components without correlation
and with variance one. The results go back to all rows by a join on the
vector.

Only sums by dimension and the covariance matrix reach the driver. Their
size depends on the length of the vectors, not on their number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.session import new_output_dir

#: Steps of the grid in a unit, and what is added so that its numbers are positive.
GRID_STEPS = 1024
GRID_OFFSET = 100_000


def on_grid(vector: Column) -> Column:
    """Each entry as floor(GRID_STEPS * entry) + GRID_OFFSET."""
    return F.transform(vector, lambda entry: F.floor(entry.cast("double") * GRID_STEPS) + GRID_OFFSET)


def is_finite(vector: Column) -> Column:
    """Whether a vector exists, has entries and all of them are finite numbers."""
    bad = F.exists(vector, lambda entry: entry.isNull() | F.isnan(entry) | (F.abs(entry.cast("double")) == np.inf))
    return F.coalesce((F.size(vector) > 0) & ~bad, F.lit(False))


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _summed(rows: DataFrame, column: str, add: Callable[[np.ndarray, np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all batches of ``add(vectors, weights)``, an array of fixed size."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if len(batch):
                total = total + add(_matrix(batch.column(0)), batch.column(1).to_numpy())
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_pydict({"sums": pa.array([total.ravel()])})

    found = rows.select(column, "weight").mapInArrow(sums, f"sums array<{kind}>")
    total = found.select(F.posexplode("sums").alias("at", "value")).groupBy("at").agg(F.sum("value").alias("value"))
    return total.toPandas().sort_values("at")["value"].to_numpy()


def covariance(rows: DataFrame, column: str, n: int, centred: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Covariance (divisor ``n``) of the vectors in ``column``, each counted ``weight`` times."""
    def product(vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
        moved = centred(vectors)
        return (moved * weights[:, None]).T @ moved

    total = _summed(rows, column, product, "double") / n
    size = round(len(total) ** 0.5)
    return total.reshape(size, size)


def squared_distance(scaled: np.ndarray) -> list[int]:
    """Sum of squares of each row of whole numbers, exactly."""
    if len(scaled) and float(np.abs(scaled).max()) ** 2 * scaled.shape[1] >= 2 ** 63:
        scaled = scaled.astype(object)
    return (scaled * scaled).sum(1).tolist()


def whiten(embeddings: DataFrame, components: int, id_col: str = "vec_id", vector_col: str = "embedding",
           count_copies: bool = True) -> DataFrame:
    """The first ``components`` whitened components of every vector, one row each.

    Id, ``component`` (from 1, by falling variance), ``n`` (vectors the fit
    counts), ``deviation`` (sum over the dimensions of (n * x - sum of x)^2,
    a decimal), ``whitened``, ``explained`` (share of the component in the
    total variance) and ``identity_error`` (largest difference between the
    covariance of all whitened vectors and the identity matrix).

    Rows whose vector is null, empty or holds an entry that is null or not
    finite are left out. Repeated rows and ids stay. The fit counts equal
    vectors as often as they occur, or once without ``count_copies``. There
    are no more components than dimensions; one without variance (all
    vectors equal, say) is null in ``whitened``, and ``identity_error``
    leaves it out. All vectors must have the same length, or a ValueError is
    raised. Without any vector there are no rows.
    """
    spark, folder = embeddings.sparkSession, new_output_dir(embeddings.sparkSession, "whitening")
    rows = embeddings.where(is_finite(embeddings[vector_col])).select(
        embeddings[id_col].alias("id"), on_grid(embeddings[vector_col]).alias("x"))
    copies = F.count(F.lit(1)) if count_copies else F.lit(1).cast("long")
    rows.groupBy("x").agg(copies.alias("weight")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    n, shortest, longest = distinct.agg(F.sum("weight"), F.min(F.size("x")), F.max(F.size("x"))).first()
    if shortest != longest:
        raise ValueError(f"vectors have between {shortest} and {longest} entries")
    n = n or 1

    sums = _summed(distinct, "x", lambda x, weights: (x * weights[:, None]).sum(0), "long")
    spread = covariance(distinct, "x", n, lambda x: (n * x - sums) / n)
    variances, axes = np.linalg.eigh(spread) if len(sums) else (np.zeros(0), np.zeros((0, 0)))
    variances, axes = variances[::-1][:components], axes[:, ::-1][:, :components]
    varied = variances > 1e-12 * max(1.0, spread.trace())
    scale = np.where(varied, variances, np.nan) ** -0.5

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scaled = n * _matrix(batch.column(0)) - sums if len(batch) else np.zeros((0, len(sums)), np.int64)
            whitened = (scaled / n) @ axes * scale
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(map(str, squared_distance(scaled)), pa.string()),
                 pa.array(list(whitened), pa.list_(pa.float64()))], ["x", "weight", "deviation", "whitened"])

    distinct.mapInArrow(project, "x array<long>, weight long, deviation string, whitened array<double>").withColumn(
        "deviation", F.col("deviation").cast("decimal(38,0)")).write.parquet(f"{folder}/whitened")
    whitened = spark.read.parquet(f"{folder}/whitened")
    middle = _summed(whitened, "whitened", lambda w, weights: (w * weights[:, None]).sum(0), "double") / n
    error = np.abs(covariance(whitened, "whitened", n, lambda w: w - middle) - np.eye(len(middle)))[varied][:, varied]

    explained = F.lit((variances / max(spread.trace(), 1e-300)).tolist()).cast("array<double>")
    return rows.join(whitened.drop("weight"), "x").select(
        "id", "deviation", F.posexplode("whitened").alias("at", "value")).select(
        F.col("id").alias(id_col), (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
        F.nanvl("value", F.lit(None)).alias("whitened"), F.get(explained, F.col("at")).alias("explained"),
        F.lit(float(error.max()) if error.size else None).cast("double").alias("identity_error"))
