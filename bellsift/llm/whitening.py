"""Embedding whitening via incremental eigendecomposition, without building the full covariance matrix.

Each partition maintains the eigendecomposition of its centered scatter matrix and adds vectors through
rank-one updates. The partial spectra are merged with a tree reduce, applying the eigenpairs of one to the
other as further rank-one updates. A final pass projects all vectors onto the leading eigenvectors, and a
Rayleigh-Ritz step in that subspace removes the rounding error accumulated by the updates.

An update costs O(d^3) for dimension d. A block with more than d vectors is therefore first reduced to d rows
by QR decomposition, which preserves its scatter matrix, and those rows are applied as the updates. The block
size grows with d^2, so the amortized cost per vector is O(d^2). Blocks are reduced chunk by chunk and are
never held in memory in full.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_size,
    arrow_udf,
    col,
    floor,
    lit,
    posexplode,
    transform,
    try_add,
    try_element_at,
    try_multiply,
    try_subtract,
    try_sum,
    when,
    zeroifnull,
    zip_with,
)

from bellsift.functions import ColumnOrName, any_of, as_column, let
from bellsift.llm.arrays import expand_ranges
from bellsift.llm.secular import add_outer_product
from bellsift.llm.trees import tree_reduce

CHUNK_ROWS = 1024
# Extra eigenvectors included in the refinement step to separate close eigenvalues at the cutoff.
GUARD_VECTORS = 4
_FLAT_SHARE = 1e-13

# (vector count, mean, ascending eigenvalues of the scatter matrix, corresponding eigenvectors)
Spectrum = tuple[int, np.ndarray, np.ndarray, np.ndarray]
# (vector count, mean, rows whose outer products sum to the scatter matrix)
_Block = tuple[int, np.ndarray, np.ndarray]


def is_finite(vector: ColumnOrName) -> Column:
    """Check that a vector is non-null and all of its elements are finite. Never returns null."""
    elements = as_column(vector).cast("array<double>")
    # Unlike a lambda, array_contains supports codegen. It returns null if nothing matches and an element is null.
    return any_of(
        [array_contains(elements, value) for value in (np.inf, -np.inf, np.nan)]
    ).eqNullSafe(False)


def quantize(vector: ColumnOrName, scale: int) -> Column:
    """Quantize each element to `floor(x * scale)`, so that near-duplicates become equal and sums are exact.

    Trailing zeros are trimmed, so a short vector equals its zero-padded form.
    """

    def trim_trailing_zeros(elements: Column) -> Column:
        last_nonzero = array_max(
            transform(elements, lambda x, index: when(x != 0, index + 1))
        )
        ends_in_zero = try_element_at(elements, lit(-1)) == 0
        return when(
            ends_in_zero, F.slice(elements, 1, zeroifnull(last_nonzero))
        ).otherwise(elements)

    return let(
        transform(vector, lambda x: floor(x.cast("double") * scale)),
        trim_trailing_zeros,
    )


@dataclass(frozen=True)
class Whitening:
    """PCA whitening fitted to `count` vectors. The columns of `axes` are the leading unit eigenvectors."""

    count: int
    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        column: str,
        components: int,
        block_rows: int | None = None,
    ) -> "Whitening":
        """Fit the transform to the population covariance of a vector column. Other columns are ignored.

        Vectors that fail `is_finite` are dropped, short vectors are zero-padded, and duplicates are kept.
        Zero-variance directions are excluded, so there may be fewer components than requested, and none for
        an empty table. Tied variances get arbitrary orthogonal axes. The largest-magnitude element of each axis
        is positive. `block_rows` only affects rounding; a value of 1 applies each vector as a separate update.
        """
        vectors_df = _select_finite_vectors(rows, column)
        count, dimension = vectors_df.agg(
            F.count("*"), zeroifnull(F.max(array_size("vector")))
        ).first()
        if not dimension:
            return cls(count, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
        block_rows = block_rows or max(CHUNK_ROWS, dimension**2)
        _, mean, eigvals, eigvecs = tree_reduce(
            vectors_df,
            partial(_compute_spectrum, dimension, block_rows),
            combine_spectra,
        )
        subspace = eigvecs[:, -(components + GUARD_VECTORS) :]
        variances, rotation = _compute_ritz_pairs(
            _compute_projected_covariance(vectors_df, mean, subspace)
        )
        top_indices = np.flatnonzero(variances > _FLAT_SHARE * eigvals.sum() / count)[
            : components * eigvals.any()
        ]
        axes = subspace @ rotation[:, top_indices]
        signs = np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(top_indices))])
        return cls(
            count,
            mean,
            axes * signs,
            variances[top_indices],
            float(eigvals.sum() / count),
        )

    @property
    def explained(self) -> np.ndarray:
        """Explained variance ratio of each component."""
        return self.variances / self.total_variance

    @property
    def _projection(self) -> np.ndarray:
        return self.axes / np.sqrt(self.variances)

    def apply(self, vector: ColumnOrName) -> Column:
        """Whiten a vector, or return null if it fails `is_finite`. Elements past the fitted dimension are ignored."""
        mean, projection = self.mean, self._projection

        @arrow_udf("array<double>")
        def whiten(vectors: pa.Array) -> pa.Array:
            whitened = (_to_matrix(vectors, len(mean)) - mean) @ projection
            offsets = np.arange(len(vectors) + 1, dtype=np.int32) * whitened.shape[1]
            return pa.ListArray.from_arrays(
                offsets, whitened.ravel(), mask=vectors.is_null()
            )

        return whiten(when(is_finite(vector), F.slice(vector, 1, len(mean))))

    def identity_error(self, rows: DataFrame, column: str) -> float:
        """Return the maximum absolute difference between the whitened covariance of all rows and the identity."""
        covariance = _compute_projected_covariance(
            _select_finite_vectors(rows, column), self.mean, self._projection
        )
        return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def exact_squared_deviation(reference_df: DataFrame, column: str) -> Column:
    """Return the sum of `(n * x - S)^2` as an outlier score for each integer vector x in `column`.

    n and S are the count and sum of the vectors in `reference_df`. Zero-pads short vectors; null on int64 overflow.
    """
    dimension_sums_df = (
        reference_df.select(posexplode(column)).groupBy("pos").agg(try_sum("col"))
    )
    sums = lit([total for _, total in sorted(dimension_sums_df.collect())]).cast(
        "array<bigint>"
    )
    count = lit(reference_df.count()).cast("bigint")
    deviations = zip_with(
        column,
        sums,
        lambda x, total: try_subtract(try_multiply(count, zeroifnull(x)), total),
    )
    return aggregate(
        deviations,
        lit(0).cast("bigint"),
        lambda acc, x: try_add(acc, try_multiply(x, x)),
    )


def combine_spectra(one: Spectrum, other: Spectrum) -> Spectrum:
    """Merge the spectra of two sets of vectors."""
    count, mean, eigvals, eigvecs = other
    return _update_spectrum(
        one, (count, mean, (eigvecs * np.sqrt(eigvals)).T[eigvals > 0])
    )


def _recenter_block(count: int, mean: np.ndarray, block: _Block) -> _Block:
    """Merge a block into a running count and mean, and return both with the scatter matrix update rows."""
    block_count, block_mean, rows = block
    delta = block_mean - mean
    total = count + block_count
    return (
        total,
        mean + delta * (block_count / total),
        np.vstack([rows, delta * np.sqrt(count * block_count / total)]),
    )


def _update_spectrum(spectrum: Spectrum, block: _Block) -> Spectrum:
    count, mean, eigvals, eigvecs = spectrum
    count, mean, updates = _recenter_block(count, mean, block)
    for update in updates:
        eigvals, eigvecs = add_outer_product(eigvals, eigvecs, update)
    return count, mean, eigvals, eigvecs


def _extend_block(block: _Block, chunk: np.ndarray) -> _Block:
    """Add a chunk of vectors to a block, using QR decomposition to keep at most one row per dimension."""
    count, mean, rows = block
    chunk_mean = chunk[0] + (chunk - chunk[0]).mean(axis=0)
    count, mean, new_rows = _recenter_block(
        count, mean, (len(chunk), chunk_mean, chunk - chunk_mean)
    )
    rows = np.vstack([rows, new_rows])
    return count, mean, np.linalg.qr(rows, mode="r") if len(rows) > len(mean) else rows


def _compute_spectrum(
    dimension: int, block_rows: int, batches: Iterator[pa.RecordBatch]
) -> Spectrum:
    spectrum = 0, np.zeros(dimension), np.zeros(dimension), np.eye(dimension)
    block = empty_block = 0, np.zeros(dimension), np.zeros((0, dimension))
    for chunk in _iter_matrix_chunks(
        batches, dimension, min(block_rows, max(CHUNK_ROWS, dimension))
    ):
        block = _extend_block(block, chunk)
        if block[0] >= block_rows:
            spectrum = _update_spectrum(spectrum, block)
            block = empty_block
    return _update_spectrum(spectrum, block) if block[0] else spectrum


def _compute_projected_covariance(
    vectors_df: DataFrame, origin: np.ndarray, projection: np.ndarray
) -> np.ndarray:
    """Compute the covariance of the projected vectors, first centering them on an `origin` near their mean."""

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        projected = (
            (chunk - origin) @ projection
            for chunk in _iter_matrix_chunks(batches, len(origin), CHUNK_ROWS)
        )
        return sum(
            rows.T @ rows
            for rows in (np.insert(chunk, 0, 1, axis=1) for chunk in projected)
        )

    sums = tree_reduce(vectors_df, compute_moments, np.add)
    moments = (
        np.zeros((projection.shape[1] + 1,) * 2) if sums is None else sums / sums[0, 0]
    )
    return moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])


def _compute_ritz_pairs(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the descending eigenvalues and the eigenvectors of a nearly diagonal covariance matrix.

    Uses the SVD of a scaled matrix square root, so small variances keep their precision next to a very large one.
    """
    scales = np.sqrt(
        np.maximum(
            np.diagonal(covariance), _FLAT_SHARE * np.abs(covariance).max() or 1.0
        )
    )
    eigvals, eigvecs = np.linalg.eigh(covariance / np.outer(scales, scales))
    _, singular_values, axes = np.linalg.svd(
        (eigvecs * np.sqrt(eigvals.clip(0))).T * scales
    )
    return singular_values**2, axes.T


def _select_finite_vectors(rows: DataFrame, column: str) -> DataFrame:
    return rows.where(is_finite(column)).select(col(column).alias("vector"))


def _iter_matrix_chunks(
    batches: Iterator[pa.RecordBatch], dimension: int, chunk_rows: int
) -> Iterator[np.ndarray]:
    for batch in batches:
        for start in range(0, len(batch), chunk_rows):
            yield _to_matrix(batch["vector"][start : start + chunk_rows], dimension)


def _to_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    """Convert vectors to matrix rows, truncated or zero-padded to `dimension`."""
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    if (lengths == dimension).all():
        return (
            vectors.flatten().to_numpy().reshape(len(vectors), dimension).astype(float)
        )
    row_indices, col_indices = expand_ranges(0, lengths)
    matrix = np.zeros((len(vectors), dimension))
    in_bounds = col_indices < dimension
    matrix[row_indices[in_bounds], col_indices[in_bounds]] = (
        vectors.flatten().to_numpy()[in_bounds]
    )
    return matrix
