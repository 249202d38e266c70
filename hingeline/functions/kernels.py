"""Built-in linear, polynomial and RBF kernels, and wrappers for user-defined kernels."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp

from hingeline.functions.matrices import (
    symmetric_dot_products,
    exact_sq_distances,
    deterministic_matmul,
    slices,
)
from hingeline.functions.vectors import dot, sq_distance

KERNEL_NAMES = ("linear", "polynomial", "RBF")

# Kernel values are computed in chunks of this size so that they fit in the CPU cache.
CACHED_VALUES = 65_536
PROTOTYPES_PER_CHUNK = 512

# |a|^2 - 2ab + |b|^2 loses precision far from the origin. Within this many sigmas of the origin,
# RBF values are still accurate to about 12 digits.
SAFE_RBF_WIDTHS = 100.0

MatrixFunction = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Kernel:
    """A built-in kernel, selected by its case-sensitive name.

    * ``linear``: ``dot(a, b)``
    * ``polynomial``: ``(offset + dot(a, b)) ** degree``, applied element-wise
    * ``RBF``: ``exp(-|a - b|^2 / (2 * sigma^2))``
    """

    name: str = "RBF"
    sigma: float = 1.0
    degree: int = 2
    offset: float = 1.0

    def __post_init__(self) -> None:
        if self.name not in KERNEL_NAMES:
            raise ValueError(
                f"unknown kernel {self.name!r}; choose one of {KERNEL_NAMES}"
            )
        if not self.sigma > 0:
            raise ValueError(f"sigma must be positive, got {self.sigma}")
        if self.degree < 1:
            raise ValueError(f"degree must be positive, got {self.degree}")

    def column(self, a: str, b: str, dim: int | None = None) -> Column:
        """Evaluate the kernel on two array columns; ``dim`` is their length, if known."""
        if self.name == "RBF":
            return exp(-sq_distance(a, b, dim) / (2 * self.sigma**2))
        dot_product = dot(a, b, dim)
        return (
            dot_product
            if self.name == "linear"
            else F.pow(self.offset + dot_product, self.degree)
        )

    def matrix(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Compute the pairwise kernel matrix of the rows, exactly symmetric in ``a`` and ``b``."""
        if self.name == "RBF":
            return np.exp(exact_sq_distances(a, b) / (-2 * self.sigma**2))
        return self._from_dots(symmetric_dot_products(a, b))

    def against(self, prototypes: np.ndarray) -> MatrixFunction:
        """Return a fast ``x -> matrix(x, prototypes)`` based on a single matrix product."""
        if self.name == "RBF":
            return self._rbf_against(prototypes)
        return lambda x: self._from_dots(deterministic_matmul(x, prototypes.T))

    def _from_dots(self, dot_products: np.ndarray) -> np.ndarray:
        if self.name == "linear":
            return dot_products
        base = power = self.offset + dot_products
        for _ in range(self.degree - 1):
            power = power * base
        return power

    def _rbf_against(self, prototypes: np.ndarray) -> MatrixFunction:
        origin = np.median(prototypes, axis=0)

        def centre_and_scale(
            points: np.ndarray,
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            scaled = (points - origin) / self.sigma
            sq_norms = np.einsum("ij,ij->i", scaled, scaled)
            outliers = np.flatnonzero(sq_norms > SAFE_RBF_WIDTHS**2)
            scaled[outliers], sq_norms[outliers] = 0.0, 0.0
            return scaled, -sq_norms / 2, outliers

        scaled, norm_terms, prototype_outliers = centre_and_scale(prototypes)
        rhs = np.vstack([scaled.T, np.ones(len(scaled)), norm_terms])

        def evaluate_kernel(x: np.ndarray) -> np.ndarray:
            scaled, norm_terms, outliers = centre_and_scale(x)
            result = deterministic_matmul(
                np.column_stack([scaled, norm_terms, np.ones(len(x))]), rhs
            )
            np.exp(result, out=result)
            if len(outliers):
                result[outliers] = self.matrix(x[outliers], prototypes)
            if len(prototype_outliers):
                result[:, prototype_outliers] = self.matrix(
                    x, prototypes[prototype_outliers]
                )
            return result

        return evaluate_kernel


@dataclass(frozen=True)
class CustomKernel:
    """A kernel defined by an arbitrary function of two vectors.

    Set ``vectorized`` if the function also accepts batches of vectors, broadcasting over the
    leading axes and reducing the last one, as in ``np.abs(a - b).sum(axis=-1)``. A single call
    then evaluates thousands of pairs.

    ``name`` must uniquely identify the kernel and its parameters, because saved training state
    is matched by name.
    """

    name: str
    function: Callable[[np.ndarray, np.ndarray], np.ndarray | float] = field(repr=False)
    vectorized: bool = False

    def matrix(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Compute the pairwise kernel matrix between the rows of ``a`` and ``b``."""
        kernel_fn = self.function
        if not self.vectorized:
            kernel_fn = np.vectorize(kernel_fn, otypes=[float], signature="(d),(d)->()")
        # Column-major order makes NumPy's inner loops run along the long axis.
        a, b = np.asfortranarray(a), np.asfortranarray(b)
        result = np.empty((len(a), len(b)))
        for rows in slices(len(a), CACHED_VALUES // max(b.size, 1)):
            result[rows] = kernel_fn(a[rows, None, :], b[None, :, :])
        return result

    def against(self, prototypes: np.ndarray) -> MatrixFunction:
        """Return the function ``x -> matrix(x, prototypes)``."""
        prototypes = np.asfortranarray(prototypes)
        return lambda x: self.matrix(x, prototypes)


@dataclass(frozen=True)
class ColumnKernel:
    """A kernel defined as an expression on two array columns, which Spark evaluates natively.

    Supports scoring and kernel matrices. For training, use a :class:`CustomKernel`.
    """

    function: Callable[[Column, Column], Column]

    def column(self, a: str, b: str) -> Column:
        """Evaluate the kernel on two array columns."""
        return self.function(col(a), col(b))


AnyKernel = Kernel | CustomKernel


def laplacian_kernel(sigma: float) -> CustomKernel:
    """Return the kernel ``exp(-sum|a_i - b_i| / sigma)``, which decays more slowly than RBF."""
    return CustomKernel(
        f"laplacian {sigma!r}",
        lambda a, b: np.exp(np.abs(a - b).sum(axis=-1) / -sigma),
        vectorized=True,
    )


def regularized_gram_matrix(kernel: AnyKernel, points: np.ndarray) -> np.ndarray:
    """Compute the Gram matrix with diagonal jitter, so duplicate points do not make it singular."""
    gram = kernel.against(points)(points)
    gram[np.diag_indices(len(points))] += 1e-8 * (gram.diagonal().mean() or 1.0)
    return gram


def weighted_kernel_sums(
    kernel: AnyKernel, x: np.ndarray, prototypes: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute ``sum_j weights[j] * kernel(row, prototypes[j])`` for each row of ``x``.

    ``weights`` may be a matrix with one row per model sharing the same prototypes; the result
    then also has one row per model.
    """
    sums = np.zeros((*weights.shape[:-1], len(x)))
    for chunk in slices(len(prototypes), PROTOTYPES_PER_CHUNK):
        kernel_fn = kernel.against(prototypes[chunk])
        for rows in slices(len(x), CACHED_VALUES // len(prototypes[chunk])):
            # Use one dot product per row: with a matrix product, rounding depends on a row's
            # position in the batch, so identical rows would no longer tie.
            sums[..., rows] += np.vecdot(kernel_fn(x[rows]), weights[..., None, chunk])
    return sums
