"""Compute eigenvalues and eigenvectors of a distributed symmetric matrix.

The matrix is never collected. Spark multiplies it by a few vectors at a time, and only those vectors
are held on a single node.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickerloom.operators.arrow import iter_slices
from tickerloom.operators.totals import tree_sum_vectors

_NUMBERS_PER_PASS = 2**20
_PASSES_PER_RESTART = 8
_MAX_PASSES = 2_000
_RESIDUAL_TOLERANCE = 1e-10


class LanczosState(NamedTuple):
    """Restarted block Lanczos state: the next block to multiply, the current basis, and its matrix products."""

    block: np.ndarray
    basis: np.ndarray
    images: np.ndarray
    passes: int


class Eigenpairs(NamedTuple):
    """Eigenvalues, with the corresponding eigenvectors as columns."""

    values: np.ndarray
    vectors: np.ndarray


def distributed_matmul(
    rows: DataFrame,
    accumulate: Callable[[pa.Table, np.ndarray, np.ndarray], None],
    vectors: np.ndarray,
) -> np.ndarray:
    """Multiply the matrix by ``vectors``. ``accumulate(chunk, vectors, total)`` adds a partial product in place."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(vectors.shape)
        for chunk in iter_slices(batches, 512):
            accumulate(chunk, vectors, total)
        return total

    return tree_sum_vectors(rows, sum_partition, vectors.size).reshape(vectors.shape)


def compute_eigenpairs(
    matmul: Callable[[np.ndarray], np.ndarray],
    size: int,
    target_indices: Sequence[int],
    width: int | None = None,
) -> Eigenpairs:
    """Compute the eigenpairs at ``target_indices`` of the sorted spectrum (0 is the smallest, -1 the largest)."""
    search = init_lanczos(size, len(target_indices), width)
    while isinstance(search, LanczosState):
        search = advance_lanczos(search, matmul(search.block), target_indices)
    return search


def init_lanczos(
    size: int, n_eigenpairs: int, width: int | None = None
) -> LanczosState:
    """Initialize Lanczos with ``width`` vectors per block. By default, one pass suffices up to a size of about 1,000."""
    width = min(size, width or max(4 * n_eigenpairs, _NUMBERS_PER_PASS // size))
    block = np.linalg.qr(np.random.default_rng(0).normal(size=(size, width))).Q
    return LanczosState(block, block[:, :0], block[:, :0], 0)


def advance_lanczos(
    search: LanczosState, product: np.ndarray, target_indices: Sequence[int]
) -> LanczosState | Eigenpairs:
    """Run one iteration given ``product = matrix @ search.block``. Return the converged eigenpairs or the next state."""
    if search.passes == _MAX_PASSES:
        raise ArithmeticError(
            f"Eigenvalues of a matrix of size {len(product)} did not converge"
        )
    basis = np.hstack([search.basis, search.block])
    images = np.hstack([search.images, product])
    (size, width), (ritz_values, ritz_coeffs) = product.shape, np.linalg.eigh(
        basis.T @ images
    )
    indices = np.arange(len(ritz_values))
    nearest = np.argsort(
        np.abs(indices[:, None] - indices[list(target_indices)]).min(axis=1),
        kind="stable",
    )
    residuals = (
        images @ ritz_coeffs[:, nearest[:width]]
        - basis @ (ritz_coeffs * ritz_values)[:, nearest[:width]]
    )
    max_residual = np.linalg.norm(residuals[:, : len(target_indices)], axis=0).max()
    if (
        len(ritz_values) == size
        or max_residual <= _RESIDUAL_TOLERANCE * np.abs(ritz_values).max()
    ):
        return Eigenpairs(
            ritz_values[list(target_indices)],
            basis @ ritz_coeffs[:, list(target_indices)],
        )

    if len(ritz_values) >= _PASSES_PER_RESTART * width:
        restart_coeffs = ritz_coeffs[:, nearest[: len(ritz_values) // 2]]
        basis = basis @ restart_coeffs
        images = images @ restart_coeffs
    return LanczosState(
        np.linalg.qr(np.hstack([basis, residuals])).Q[:, basis.shape[1] :],
        basis,
        images,
        search.passes + 1,
    )
