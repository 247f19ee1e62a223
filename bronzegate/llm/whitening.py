"""PCA whitening: rotate and scale embeddings so that their covariance is the identity matrix.

Spark aggregates the centred scatter matrix, whose size depends only on the dimension. A Cholesky factorisation that
pivots on the largest remaining variance reveals its rank. One-sided Jacobi rotations then orthogonalize the factor's
columns, following Veselić and Hari (1989): their squared norms are the eigenvalues, and their directions the principal
components. Small eigenvalues are computed as accurately as large ones, which matters because whitening divides by them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, arrow_udf, col, spark_partition_id, struct

from bronzegate.functions.columns import quoted
from bronzegate.llm.workers import to_list_array

# A square matrix of this dimension takes 128 MB. The driver collects only one, and at most one is sent to executors.
MAX_DIMENSIONS = 4_096

# Number of partial sums that each task merges during tree aggregation.
_FAN_IN = 64
# A dimension with less than this fraction of its variance remaining is treated as linearly dependent on earlier pivots.
_TOLERANCE = 1e-12
_MAX_SWEEPS = 60


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """Return a factor L with ``L @ L.T == scatter``. It has ``rank`` columns and is triangular in pivot order."""
    variances = np.diag(scatter)
    factor = np.zeros_like(scatter)
    remaining = variances.copy()
    rank = 0
    is_unpivoted = np.ones(len(scatter), bool)
    while (candidates := is_unpivoted & (remaining > _TOLERANCE * variances)).any():
        pivot = np.argmax(np.where(candidates, remaining, 0))
        column = (
            scatter[:, pivot] - factor[:, :rank] @ factor[pivot, :rank]
        ) / np.sqrt(remaining[pivot])
        factor[is_unpivoted, rank] = column[is_unpivoted]
        remaining -= factor[:, rank] ** 2
        is_unpivoted[pivot], rank = False, rank + 1
    return factor[:, :rank]


def _round_robin_pairs(count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield rounds of disjoint index pairs that together cover each pair in ``range(count)`` exactly once."""
    indices = np.arange(count + count % 2)
    for _ in range(len(indices) - 1):
        left_idx = indices[: len(indices) // 2]
        right_idx = indices[::-1][: len(indices) // 2]
        in_range = np.maximum(left_idx, right_idx) < count
        yield left_idx[in_range], right_idx[in_range]
        indices[1:] = np.roll(indices[1:], 1)


def orthogonalize(factor: np.ndarray) -> np.ndarray:
    """Apply Jacobi rotations to column pairs until all are orthogonal, preserving ``factor @ factor.T``."""
    columns = factor.T.copy()
    tolerance = max(len(factor), 4) * np.finfo(float).eps
    for _ in range(_MAX_SWEEPS):
        converged = True
        for left_idx, right_idx in _round_robin_pairs(len(columns)):
            left = columns[left_idx]
            right = columns[right_idx]
            left_sq = (left * left).sum(1)
            right_sq = (right * right).sum(1)
            dot = (left * right).sum(1)
            converged &= (
                np.abs(dot) <= tolerance * np.sqrt(left_sq) * np.sqrt(right_sq)
            ).all()
            # Compare with the smaller norm: even a tiny residual of a large column dominates a small one after scaling.
            to_rotate = np.abs(dot) > tolerance * np.minimum(left_sq, right_sq)
            cotangent = ((right_sq - left_sq)[to_rotate] / (2 * dot[to_rotate]))[
                :, None
            ]
            tangent = np.copysign(1, cotangent) / (
                np.abs(cotangent) + np.hypot(1, cotangent)
            )
            columns[left_idx[to_rotate]] = (
                left[to_rotate] - tangent * right[to_rotate]
            ) / np.hypot(1, tangent)
            columns[right_idx[to_rotate]] = (
                right[to_rotate] + tangent * left[to_rotate]
            ) / np.hypot(1, tangent)
        if converged:
            return columns.T
    raise ArithmeticError(f"the columns aren't orthogonal after {_MAX_SWEEPS} sweeps")


def _filter_valid_vectors(
    vectors: pa.Array, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the vectors with the expected length and only finite entries, and those vectors as a matrix."""
    is_valid = pc.list_value_length(vectors).fill_null(-1).to_numpy() == dimensions
    entries = vectors.filter(is_valid).flatten().fill_null(np.nan).to_numpy()
    matrix = entries.reshape(is_valid.sum(), dimensions)
    is_finite = np.isfinite(matrix).all(axis=1)
    is_valid[is_valid] = is_finite
    return is_valid, matrix[is_finite]


def _tree_sum(
    vectors: DataFrame, dimensions: int, term: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum ``term`` over batches of valid vectors, first within each partition and then by tree aggregation."""
    shape = term(np.zeros((0, dimensions))).shape

    def sum_to_batch(arrays: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = sum(arrays, np.zeros(shape))
        yield pa.record_batch({"total": to_list_array(total.ravel(), [total.size])})

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return sum_to_batch(
            term(_filter_valid_vectors(batch["vector"], dimensions)[1])
            for batch in batches
        )

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return sum_to_batch(
            total.values.to_numpy().reshape(shape)
            for batch in batches
            for total in batch["total"]
        )

    partials = vectors.mapInArrow(sum_partition, "total array<double>")
    num_partitions = vectors.rdd.getNumPartitions()
    while num_partitions > 1:
        num_partitions = -(-num_partitions // _FAN_IN)
        # Sum in a fixed order so that floating-point rounding is reproducible across runs.
        repartitioned = partials.withColumn("task", spark_partition_id()).repartition(
            num_partitions, "task"
        )
        partials = repartitioned.sortWithinPartitions("task").mapInArrow(
            merge_partials, "total array<double>"
        )
    return (
        next(merge_partials(partials.toArrow().to_batches()))["total"]
        .values.to_numpy()
        .reshape(shape)
    )


def _compute_mean_and_scatter(
    vectors: DataFrame, dimensions: int, transform: Callable[[np.ndarray], np.ndarray]
) -> tuple[np.ndarray, ...]:
    """Return the mean, scatter matrix and count of ``transform(vectors)``, which must already be nearly centred."""

    def compute_gram_matrix(matrix: np.ndarray) -> np.ndarray:
        augmented = np.column_stack([np.ones(len(matrix)), transform(matrix)])
        return augmented.T @ augmented

    sums = _tree_sum(vectors, dimensions, compute_gram_matrix)
    if not np.isfinite(sums).all():
        raise OverflowError("the squares of the vectors don't fit a double")
    mean = sums[0, 1:] / max(sums[0, 0], 1)
    return mean, sums[1:, 1:] - np.outer(sums[0, 1:], mean), sums[0, 0]


def _as_double_vector(column: str) -> Column:
    return col(quoted(column)).cast("array<double>").alias("vector")


@dataclass(frozen=True)
class WhiteningModel:
    """A whitening model fitted to ``count`` vectors. ``components`` holds unit columns, by descending ``variances``.

    The mean is ``origin + offset``. Storing it in two parts preserves precision for vectors that lie far from zero.
    """

    count: int
    origin: np.ndarray
    offset: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def fit(
        cls, rows: DataFrame, column: str = "embedding", components: int | None = None
    ) -> WhiteningModel:
        """Fit the model in three passes, using the population covariance of all valid vectors, including duplicates.

        A vector is valid if it has only finite entries and the most frequent length (the larger one on a tie). The
        number of components is capped at the rank of the centred data, so an empty table or identical vectors give
        none. Each component's largest-magnitude entry is positive, and components of equal variance keep pivot order.
        """
        vectors = rows.select(_as_double_vector(column))
        length_counts = (
            vectors.groupBy(array_size("vector").alias("length"))
            .count()
            .filter(col("length") > 0)
        )
        dimensions = (
            length_counts.agg(F.max(struct("count", "length"))["length"]).first()[0]
            or 0
        )
        if dimensions > MAX_DIMENSIONS:
            raise ValueError(
                f"the vectors have {dimensions} dimensions; at most {MAX_DIMENSIONS} can be whitened"
            )
        sums = _tree_sum(
            vectors,
            dimensions,
            lambda matrix: np.append(len(matrix), matrix.sum(axis=0)),
        )
        origin = sums[1:] / max(sums[0], 1)
        offset, scatter, count = _compute_mean_and_scatter(
            vectors, dimensions, lambda matrix: matrix - origin
        )
        # Zero out the spurious variance that rounding error in the origin adds to constant dimensions.
        is_constant = np.diag(scatter) <= _TOLERANCE * count * offset**2
        scatter[is_constant], scatter[:, is_constant] = 0, 0

        rotated = orthogonalize(pivoted_cholesky(scatter))
        norms = np.linalg.norm(rotated, axis=0)
        order = np.argsort(-norms, kind="stable")[:components]
        axes = rotated[:, order] / norms[order]
        axes *= np.where(
            axes.max(axis=0, initial=0) >= -axes.min(axis=0, initial=0), 1, -1
        )
        return cls(
            int(count),
            origin,
            offset,
            axes,
            norms[order] ** 2 / count,
            np.trace(scatter) / max(count, 1),
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model to a new Parquet folder, so that later jobs can whiten other vectors into the same space."""
        fields = {
            name: np.ravel(value).astype(float) for name, value in vars(self).items()
        }
        table = pa.table(
            {
                name: to_list_array(values, [len(values)])
                for name, values in fields.items()
            }
        )
        spark.createDataFrame(table).write.parquet(folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> WhiteningModel:
        """Load a saved model. The round trip is bit-exact."""
        table = spark.read.parquet(folder).toArrow()
        fields = {name: table[name][0].values.to_numpy() for name in table.column_names}
        components = fields.pop("components").reshape(
            len(fields["origin"]), len(fields["variances"])
        )
        count, total_variance = (
            fields.pop(name).item() for name in ("count", "total_variance")
        )
        return cls(
            count=int(count),
            components=components,
            total_variance=total_variance,
            **fields,
        )

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def projection(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that whitens matrix rows. It captures only arrays, so it can be shipped to any executor."""
        origin = self.origin
        offset = self.offset
        weights = self.components / np.sqrt(self.variances)
        return lambda matrix: (matrix - origin - offset) @ weights

    def apply(
        self,
        rows: DataFrame,
        column: str = "embedding",
        output_column: str = "whitened",
    ) -> DataFrame:
        """Add the whitened vector as ``output_column``, or null if the input vector is invalid. Requires no shuffle."""
        project, (dimensions, num_components) = self.projection(), self.components.shape

        @arrow_udf("array<double>")
        def whiten(vectors: pa.Array) -> pa.Array:
            is_valid, matrix = _filter_valid_vectors(vectors, dimensions)
            offsets = (np.cumsum([0, *is_valid]) * num_components).astype(np.int32)
            return pa.ListArray.from_arrays(
                offsets, project(matrix).ravel(), mask=pa.array(~is_valid)
            )

        # Mark the UDF as nondeterministic so that Spark doesn't evaluate it again for a filter on its output.
        return rows.withColumn(
            output_column, whiten.asNondeterministic()(_as_double_vector(column))
        )

    def identity_error(self, rows: DataFrame, column: str = "embedding") -> float:
        """Return the maximum absolute difference between the covariance of the whitened rows and the identity matrix.

        On the training data this is only rounding error. On new data it measures embedding drift.
        """
        _, scatter, count = _compute_mean_and_scatter(
            rows.select(_as_double_vector(column)), len(self.origin), self.projection()
        )
        return float(
            np.abs(scatter / max(count, 1) - np.eye(len(scatter))).max(initial=0)
        )
