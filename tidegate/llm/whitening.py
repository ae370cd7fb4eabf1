"""PCA whitening of embeddings: centre, project onto principal components, scale to unit variance.

Executors aggregate the mean and then the centred outer products. Only the covariance matrix, whose
size is bounded by ``MAX_DIMENSIONS``, is collected, and :mod:`contour` computes its eigenvectors.

A vector is *usable* unless it is null or contains a null, NaN or infinite entry. Unusable vectors
are excluded from fitting and whitened to null. Vectors shorter than the longest, including empty
ones, are zero-padded. Rows are not deduplicated, except in :func:`whitening_report`. Zero-variance
directions are dropped, so an empty table, or one whose vectors are all equal, has no components.
Other columns pass through, unless their names collide with an output column.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tidegate.functions.literals import literal_array
from tidegate.llm.batches import map_column
from tidegate.llm.contour import leading_eigenpairs
from tidegate.session import run_concurrently
from tidegate.storage import materialize

# At this limit, the covariance matrix and the largest model sent to tasks each take 128 MB.
MAX_DIMENSIONS = 4096


@dataclass(frozen=True)
class Moments:
    """The ``count``, ``mean`` and population ``covariance`` of a set of vectors."""

    count: int
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, column: str) -> Moments:
        """Compute the moments of the usable vectors in ``column``, scanning it three times."""
        vectors_df = df.select(F.col(column).cast("array<double>").alias("vector"))
        usable_df = vectors_df.filter(is_usable(F.col("vector")))
        count, dim = usable_df.agg(F.count("*"), F.max(F.size("vector"))).first()
        if not dim:
            return cls(count, np.zeros(0), np.zeros((0, 0)))
        if dim > MAX_DIMENSIONS:
            raise ValueError(
                f"A vector has {dim} entries; at most {MAX_DIMENSIONS} can be used"
            )

        def compute_scatter(matrix: np.ndarray) -> np.ndarray:
            centred = matrix - mean
            return (centred.T @ centred).ravel()

        mean = (
            _sum_over_batches(vectors_df, dim, lambda matrix: matrix.sum(axis=0))
            / count
        )
        return cls(
            count,
            mean,
            _sum_over_batches(vectors_df, dim, compute_scatter).reshape(dim, -1)
            / count,
        )


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted PCA whitening transform.

    Attributes:
        count: The number of training vectors.
        mean: The mean of the training vectors.
        components: Unit eigenvectors of the covariance matrix as rows, by descending variance.
        variances: The eigenvalue of each component.
        total_variance: The trace of the covariance matrix.
    """

    count: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance


def is_usable(vector: Column) -> Column:
    """Check that ``vector`` is non-null and all of its entries are finite. Never returns null."""
    return F.ifnull(
        F.forall(vector, lambda entry: F.abs(entry) < float("inf")), F.lit(False)
    )


def fit_whitening(
    df: DataFrame, column: str = "embedding", num_components: int | None = None
) -> WhiteningModel:
    """Fit the top ``num_components`` components (all by default) on the usable vectors in ``df``."""
    moments = Moments.of(df, column)
    k = len(moments.mean) if num_components is None else num_components
    variances, eigenvectors = leading_eigenpairs(df.sparkSession, moments.covariance, k)
    return WhiteningModel(
        moments.count, moments.mean, eigenvectors, variances, moments.covariance.trace()
    )


def whiten(
    df: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Replace ``column`` with ``whitened``, which has one entry per component. Does not shuffle.

    Entries beyond the model's dimensions had no variance during fitting, so they are ignored.
    """
    weights = model.components.T / np.sqrt(model.variances)

    def project(vectors: pa.Array) -> list[pa.Array]:
        matrix, usable_mask = _as_matrix(vectors, len(model.mean))
        offsets = pa.array(np.cumsum([0, *usable_mask]) * weights.shape[1], pa.int32())
        values = ((matrix - model.mean) @ weights).ravel()
        return [pa.ListArray.from_arrays(offsets, values, mask=pa.array(~usable_mask))]

    doubles_df = df.withColumn(column, F.col(column).cast("array<double>"))
    return map_column(doubles_df, column, project, "whitened array<double>")


def whitening_report(
    df: DataFrame, num_components: int = 4, scale: int = 256
) -> DataFrame:
    """Whiten quantised embeddings, returning one row per usable ``vec_id`` and ``component``.

    Entries are rounded down to multiples of ``1 / scale``, and the resulting vectors are
    deduplicated before fitting so that duplicates do not bias the components. ``n`` is the number
    of distinct vectors. ``deviation`` is the row's exact squared distance from their mean times
    ``n`` squared, or null on 64-bit overflow. ``identity_error`` is the largest absolute difference
    between the recomputed covariance of the whitened vectors and the identity matrix.
    """
    vector = F.col("embedding").cast("array<double>")
    quantised_vector = F.transform(vector, lambda entry: F.floor(entry * scale)).alias(
        "cells"
    )
    quantised_df = df.filter(is_usable(vector)).select("vec_id", quantised_vector)
    distinct_df = _deduplicate_vectors(quantised_df.select("cells"))
    model, sums = run_concurrently(
        distinct_df.sparkSession,
        lambda: fit_whitening(distinct_df, "cells", num_components),
        lambda: _exact_sums(distinct_df),
    )
    moments = Moments.of(
        materialize(whiten(distinct_df, model, "cells"), "whitened"), "whitened"
    )
    error = np.abs(moments.covariance - np.eye(len(moments.mean))).max(initial=0)
    deviation_df = quantised_df.withColumn(
        "deviation", _sum_squared_deviations(model.count, sums)
    )
    explained = F.lit(model.explained.tolist()).cast("array<double>")
    return (
        whiten(deviation_df, model, "cells")
        .select(
            "vec_id", "deviation", F.posexplode("whitened").alias("index", "whitened")
        )
        .select(
            "vec_id",
            (F.col("index") + 1).alias("component"),
            F.lit(model.count).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.get(explained, "index").alias("explained"),
            F.lit(float(error)).alias("identity_error"),
        )
    )


def _deduplicate_vectors(df: DataFrame) -> DataFrame:
    """Deduplicate and materialize ``cells``. Vectors that differ only in zero padding are equal."""
    distinct_df = materialize(df.distinct(), "distinct-vectors")
    min_dim, max_dim = distinct_df.agg(
        F.min(F.size("cells")), F.max(F.size("cells"))
    ).first()
    if min_dim == max_dim:
        return distinct_df
    padding = F.array_repeat(F.lit(0).cast("long"), max_dim - F.size("cells"))
    return _deduplicate_vectors(
        distinct_df.select(F.concat("cells", padding).alias("cells"))
    )


def _exact_sums(df: DataFrame) -> list[int]:
    entries_df = df.select(F.posexplode("cells").alias("dimension", "cell"))
    sums_df = entries_df.groupBy("dimension").agg(
        F.sum(F.col("cell").cast("decimal(38,0)"))
    )
    return [int(total) for _, total in sorted(sums_df.collect())]


def _sum_squared_deviations(count: int, sums: list[int]) -> Column:
    """Sum ``(count * cell - sum) ** 2``. Intermediate values overflow only if the result does."""
    parts = [divmod(total, count) for total in sums]
    quotients, remainders = (
        literal_array((part[i] for part in parts), LongType()) for i in (0, 1)
    )
    centred = F.zip_with(
        "cells", quotients, lambda x, y: F.try_subtract(F.ifnull(x, F.lit(0)), y)
    )
    deviations = F.zip_with(
        centred,
        remainders,
        lambda x, rem: F.try_subtract(F.try_multiply(x, F.lit(count)), rem),
    )
    zero = F.lit(0).cast("long")
    return F.aggregate(
        deviations, zero, lambda acc, x: F.try_add(acc, F.try_multiply(x, x))
    )


def _sum_over_batches(
    df: DataFrame, dim: int, batch_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum ``batch_fn`` over all batches of usable vectors. Each task shuffles one partial sum."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = batch_fn(np.zeros((0, dim)))
        for batch in batches:
            total += batch_fn(_as_matrix(batch["vector"], dim)[0])
        yield pa.record_batch({"cell": np.arange(len(total)), "part": total})

    # A partial sum can be as large as a task's input, so use only a few partitions per core.
    num_partitions = 2 * df.sparkSession.sparkContext.defaultParallelism
    partials_df = df.coalesce(num_partitions).mapInArrow(
        sum_partition, "cell long, part double"
    )
    totals = partials_df.groupBy("cell").agg(F.sum("part").alias("total")).toArrow()
    return totals.sort_by("cell")["total"].to_numpy()


def _as_matrix(vectors: pa.Array, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the usable ``vectors`` as a matrix of ``dim`` columns, and the mask selecting them."""
    lengths = pc.list_value_length(vectors).fill_null(0).to_numpy()
    entries = vectors.flatten().to_numpy(zero_copy_only=False)
    row_indices = np.repeat(np.arange(len(lengths)), lengths)
    col_indices = np.arange(len(entries)) - (np.cumsum(lengths) - lengths)[row_indices]
    usable_mask = np.array(vectors.is_valid())
    usable_mask[row_indices[~np.isfinite(entries)]] = False
    matrix = np.zeros((len(lengths), dim))
    matrix[np.arange(dim) < lengths[:, None]] = entries[col_indices < dim]
    return matrix[usable_mask], usable_mask
