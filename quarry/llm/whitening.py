"""Whitening of embedding vectors by shifted Cholesky QR.

The centred distinct vectors are the rows of a tall matrix. Each pass sums its small Gram matrix
over the cluster, factors it, and divides the rows by the factor, which makes their columns more
nearly orthogonal; the first pass adds a small shift to the diagonal so that it succeeds even on
nearly dependent columns. The product of the factors is the R of the whole matrix, and its
singular values and vectors are the components. Squaring the matrix only once would lose half of
the digits of small components; the repeated passes keep them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quarry.llm.batches import set_aside, stored

SCALE = 64
OFFSET = 1_000_000
LARGEST = float(1 << 40)
COMPONENTS = 16
PASSES = 3  # the first is shifted; two more make the columns fully orthogonal
BATCH_ROWS = 4096
EPS = float(np.finfo(float).eps)


def fixed_point(column: str) -> Column:
    """``floor(64 * entry) + 1000000`` of each entry, so that sums over all rows are exact. Null for
    vectors that are null or empty or hold entries that are null, not finite, or 2 ** 40 or larger."""
    vector = F.col(f"`{column}`").cast("array<double>")
    usable = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < LARGEST)) & (F.size(vector) > 0)
    return F.when(usable, F.transform(vector, lambda c: F.floor(c * SCALE) + OFFSET))


def matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Parts of a column of equally long lists, as matrices of a bounded number of rows."""
    for batch in batches:
        for at in range(0, batch.num_rows, BATCH_ROWS):
            part = batch.column(0).slice(at, BATCH_ROWS)
            yield part.flatten().to_numpy(zero_copy_only=False).reshape(len(part), -1)


def summed(vectors: DataFrame, shape: tuple[int, int], part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all rows of the matrix that ``part`` makes from some of them. Each task sends
    one such matrix, and Spark adds them up entry by entry."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((part(x) for x in matrices(batches)), np.zeros(shape))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())],
                                         ["entry", "value"])

    found = np.zeros(shape[0] * shape[1])
    for entry, value in vectors.mapInArrow(run, "entry long, value double").groupBy("entry").agg(F.sum("value")).collect():
        found[entry] = value
    return found.reshape(shape)


def exact_sums(vectors: DataFrame) -> list[int]:
    """The sum of each dimension, in whole numbers of any size."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x in matrices(batches):
            total = x.sum(axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["entry", "value"])

    sums = vectors.mapInArrow(run, "entry long, value long").groupBy("entry").agg(F.sum(F.col("value").cast("decimal(38,0)")))
    return [int(value) for _, value in sorted(sums.collect())]


@dataclass
class Whitening:
    """The mean of ``n`` distinct vectors as exact ``sums``, and their components: unit ``vectors``
    in columns by falling ``variances``, with the share of the total variance that each explains.
    ``identity_error`` is the largest difference between the whitened vectors' covariance and the
    identity."""

    n: int
    sums: list[int]
    vectors: np.ndarray | None = None
    variances: np.ndarray | None = None
    explained: np.ndarray | None = None
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``x - mean``. The whole part of the mean goes first, so that no digits are lost."""
        return (x - np.array([s // self.n for s in self.sums])) - np.array([s % self.n / self.n for s in self.sums])

    def whitened(self, x: np.ndarray) -> np.ndarray:
        """The components of each row; not a number where there is no variance."""
        scale = np.sqrt(np.where(self.variances > 0, self.variances, np.nan))
        return self.centred(x) @ self.vectors / scale

    def deviation(self, x: np.ndarray) -> list[int | None]:
        """The sum of ``(n * x - sums) ** 2`` of each row; null beyond 64 bits."""
        whole = x - np.array([s // self.n for s in self.sums])
        rest = np.array([s % self.n for s in self.sums])
        if (float(np.abs(whole).max(initial=0)) + 1) ** 2 * self.n ** 2 * len(rest) < 2 ** 62:
            return ((self.n * whole - rest) ** 2).sum(axis=1).tolist()
        exact = ((self.n * whole.astype(object) - rest.astype(object)) ** 2).sum(axis=1)
        return [value if value < 1 << 63 else None for value in exact]


def upper_factor(products: np.ndarray, shift: float) -> np.ndarray:
    """The Cholesky factor; dependent columns need the shift."""
    try:
        return np.linalg.cholesky(products).T
    except np.linalg.LinAlgError:
        return np.linalg.cholesky(products + shift * np.eye(len(products))).T


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on the distinct vectors of a table with one column of whole-number lists of one length.
    None for an empty table. Components without variance beyond rounding have variance 0."""
    distinct = stored(vectors.distinct(), "distinct-vectors")
    n = distinct.count()
    if not n:
        return None
    model = Whitening(n, exact_sums(distinct))
    width = len(model.sums)
    factor, lengths = np.eye(width), np.zeros(width)
    directions = factor
    for turn in range(PASSES):
        def gram(x: np.ndarray, factor: np.ndarray = factor) -> np.ndarray:
            rows = np.linalg.solve(factor.T, model.centred(x).T)  # the factor is triangular
            return rows @ rows.T

        products = summed(distinct, (width, width), gram)
        size = float(np.trace(products))
        if not size:
            break
        if turn == 0:
            products += 11 * width * (BATCH_ROWS + width) * EPS * size * np.eye(width)
        factor = upper_factor(products, width * EPS * size) @ factor
    else:
        _, lengths, directions = np.linalg.svd(factor)
    variances = np.where(lengths > lengths[0] * width * EPS, lengths ** 2 / n, 0.0)
    model.vectors, model.variances = directions[:components].T, variances[:components]
    model.explained = model.variances / (variances.sum() or 1.0)

    real = model.variances > 0
    k = int(real.sum())

    def moments(x: np.ndarray) -> np.ndarray:
        rows = np.column_stack([model.whitened(x)[:, real], np.ones(len(x))])
        return rows.T @ rows

    if k:
        means = summed(distinct, (k + 1, k + 1), moments) / n
        covariance = means[:k, :k] - np.outer(means[k, :k], means[k, :k])
        model.identity_error = float(np.abs(covariance - np.eye(k)).max())
    return model


def whiten(rows: DataFrame, column: str = "embedding", components: int = COMPONENTS,
           drop: tuple[str, ...] = ()) -> tuple[DataFrame, Whitening | None]:
    """Add ``whitened``, the vector's leading components scaled to unit variance, and ``deviation``,
    its exact squared distance from the mean times ``n`` squared; also return the fitted model.

    Both are null for vectors that ``fixed_point`` can't take and for those of another length than
    most distinct vectors have (ties: the longer). Repeated vectors count once in the fit and get
    equal values. Components without variance are null. Existing columns named like the added ones
    are replaced; columns in ``drop`` are left out.
    """
    row, kept = set_aside(rows, {name.lower() for name in (*drop, "whitened", "deviation")})
    fixed = rows.select(row, fixed_point(column).alias("x"))
    sizes = fixed.where("x is not null").groupBy(F.size("x").alias("size")).agg(F.countDistinct("x").alias("n"))
    usual = sizes.orderBy(F.desc("n"), F.desc("size")).first()
    width = usual["size"] if usual else 0
    fits = F.coalesce(F.size("x") == width, F.lit(False))
    model = fit_whitening(fixed.where(fits).select("x"), components)
    fixed = fixed.withColumn("x", F.when(fits, F.col("x")))
    schema = StructType([fixed.schema["row"], *StructType.fromDDL("whitened array<double>, deviation long").fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("x")
            there = np.flatnonzero(x.is_valid())
            whitened, deviation = [None] * len(x), [None] * len(x)
            for part in np.array_split(there, len(there) // BATCH_ROWS + 1) if len(there) else ():
                values = x.take(pa.array(part)).flatten().to_numpy().reshape(len(part), -1)
                for i, one, far in zip(part.tolist(), model.whitened(values), model.deviation(values)):
                    whitened[i], deviation[i] = one, far
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(whitened, arrow.field(1).type, from_pandas=True),
                 pa.array(deviation, pa.int64())], schema=arrow)

    return fixed.mapInArrow(run, schema).select(*kept, "whitened", "deviation"), model


def whitened_embeddings(spark, data_dir: str) -> DataFrame:
    """The 16 leading whitened components of every usable embedding, one row each."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding")
    found, model = whiten(rows, drop=("embedding",))
    explained = F.array(*[F.lit(float(share)) for share in model.explained]) if model else F.array().cast("array<double>")
    return (found.where("whitened is not null").select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n if model else 0).cast("long").alias("n"),
                    "deviation", "whitened", F.get(explained, F.col("at")).alias("explained"),
                    F.lit(model.identity_error if model else 0.0).alias("identity_error")))
