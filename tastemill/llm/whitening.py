"""PCA whitening of embeddings without materializing the covariance matrix.

The vectors are materialized once as dense blocks. The eigensolver only needs products of the
covariance matrix with a few direction vectors, and each product takes one pass over the blocks. The
driver collects `dims` times the number of directions values, regardless of the number of vectors.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.llm import texts
from tastemill.llm.eigensolver import leading_eigenpairs, residual_precision_limit
from tastemill.plans.stages import materialize


@dataclass(frozen=True)
class VectorBlocks:
    """Materialized blocks of valid vectors, with their count and per-dimension `sums`."""

    blocks: DataFrame
    n_vectors: int
    sums: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, vector_col: Column | str) -> Self:
        """Materialize the finite vectors of the most common length; ties go to the shortest."""

        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                lengths = (
                    batch["vector"].value_lengths().drop_null().unique().to_pylist()
                )
                for dims in filter(None, lengths):
                    _, block = _extract_valid_vectors(batch["vector"], dims)
                    row = {
                        "dims": dims,
                        "n_vectors": len(block),
                        "block": block.tobytes(),
                    }
                    yield pa.RecordBatch.from_pylist(
                        [{**row, "sums": block.sum(axis=0)}]
                    )

        vectors = df.select(vector_col).toDF("vector")
        schema = "dims bigint, n_vectors bigint, block binary, sums array<double>"
        blocks = materialize(
            vectors.mapInArrow(pack_blocks, schema).filter("n_vectors > 0"), bulky=True
        )
        counts_by_dims = blocks.groupBy("dims").agg(
            F.sum("n_vectors").alias("n_vectors")
        )
        dims, n_vectors = counts_by_dims.orderBy(
            F.desc("n_vectors"), "dims"
        ).first() or (0, 0)
        blocks = blocks.filter(F.col("dims") == dims)
        return cls(
            blocks.select("block"), n_vectors, _sum_elementwise(blocks.select("sums"))
        )

    @property
    def mean(self) -> np.ndarray:
        """The mean vector."""
        return self.sums / max(self.n_vectors, 1)

    def average(self, block_fn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Return the flattened sum of `block_fn` over mean-centred blocks, divided by `n_vectors`."""
        mean = self.mean

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks = (texts.unpack(batch["block"], np.float64)[0] for batch in batches)
            total = sum(
                block_fn(block.reshape(-1, len(mean)) - mean) for block in blocks
            )
            yield pa.record_batch({"sums": [np.ravel(total).astype(float)]})

        return (
            _sum_elementwise(
                self.blocks.mapInArrow(sum_partition, "sums array<double>")
            )
            / self.n_vectors
        )

    def covariance_times(self, directions: np.ndarray) -> np.ndarray:
        """Multiply the population covariance matrix by a matrix with a few columns."""
        return self.average(lambda block: block.T @ (block @ directions)).reshape(
            directions.shape
        )


@dataclass(frozen=True)
class WhiteningModel:
    """PCA whitening model with unit-length `components` as columns, by descending `variances`."""

    n_vectors: int
    sums: np.ndarray
    total_variance: float
    variances: np.ndarray
    components: np.ndarray

    @classmethod
    def fit(
        cls, df: DataFrame, vector_col: Column | str, n_components: int = 8
    ) -> Self:
        """Fit up to `n_components` principal components on all valid vectors, to double precision.

        A vector is valid if all its values are finite and it has the table's most common length.
        Rows are not deduplicated. Zero-variance directions cannot be whitened and are dropped, so
        an empty table, a single vector or all-identical vectors yield no components. For tied
        variances, any basis of the eigenspace may be returned. Signs are normalized so that each
        component's largest-magnitude entry is positive.
        """
        if n_components < 1:
            raise ValueError(f"at least one component is needed, not {n_components}")
        vectors = VectorBlocks.of(df, vector_col)
        dims = len(vectors.sums)
        if not dims:
            return cls(0, vectors.sums, 0.0, np.empty(0), np.empty((0, 0)))
        [total_variance] = vectors.average(lambda block: np.vdot(block, block))
        variances, components = leading_eigenpairs(
            vectors.covariance_times, dims, n_components
        )
        tolerance = residual_precision_limit(dims)
        has_variance = (
            variances
            > tolerance * total_variance + tolerance**2 * np.square(vectors.mean).mean()
        )
        components = components * np.sign(
            components[np.abs(components).argmax(axis=0), np.arange(len(variances))]
        )
        return cls(
            vectors.n_vectors,
            vectors.sums,
            total_variance,
            variances[has_variance],
            components[:, has_variance],
        )

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def whiten(self, vector_col: Column | str) -> Column:
        """Project vectors onto the components and scale to unit variance; null if invalid."""
        mean = self.sums / max(self.n_vectors, 1)
        whitening_matrix = self.components / np.sqrt(self.variances)

        @F.arrow_udf("array<double>")
        def project(vectors: pa.Array) -> pa.Array:
            is_valid, block = _extract_valid_vectors(vectors, len(mean))
            offsets = pa.array(
                texts.offsets_from_sizes(is_valid * whitening_matrix.shape[1]),
                pa.int32(),
            )
            values = ((block - mean) @ whitening_matrix).ravel()
            return pa.ListArray.from_arrays(offsets, values, mask=pa.array(~is_valid))

        return project.asNondeterministic()(vector_col)


def identity_error(df: DataFrame, whitened_col: str, n_components: int) -> float:
    """Return the maximum absolute deviation of a whitened column's covariance from the identity."""
    coordinates = [F.col(whitened_col)[axis] for axis in range(n_components)]
    index_pairs = zip(*np.triu_indices(n_components))
    errors = [
        F.abs(F.covar_pop(coordinates[i], coordinates[j]) - float(i == j))
        for i, j in index_pairs
    ]
    return max(df.agg(*errors).first()) if errors else 0.0


def _extract_valid_vectors(
    vectors: pa.Array, dims: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the finite vectors of length `dims`, and those vectors as a matrix."""
    is_valid = np.asarray(vectors.value_lengths().fill_null(-1)) == dims
    values = vectors.filter(is_valid).flatten().to_numpy(zero_copy_only=False)
    block = values.astype(float).reshape(is_valid.sum(), dims)
    is_finite = np.isfinite(block).all(axis=1)
    is_valid[is_valid] = is_finite
    return is_valid, block[is_finite]


def _sum_elementwise(partial_sums: DataFrame) -> np.ndarray:
    """Sum the `sums` array column element-wise on the executors and collect the result."""
    totals = (
        partial_sums.select(F.posexplode("sums"))
        .groupBy("pos")
        .agg(F.sum("col").alias("sum"))
    )
    return np.asarray(totals.toArrow().sort_by("pos")["sum"])
