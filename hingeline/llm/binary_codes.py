"""Binary quantisation of unit vectors, giving unbiased inner product estimates with error bounds.

Each vector is zero-padded, randomly rotated and quantised to its sign bits. The code is stored with
a *correction factor*: the cosine between the rotated vector and the hypercube vertex given by its
signs. Applying the inverse rotation to that vertex and dividing by the factor yields the original
vector plus an orthogonal error with uniformly distributed direction (Gao and Long, 2024).

The two sides of a comparison use independent rotations, so their errors are independent too. The
inner product of two decoded vectors is therefore an unbiased estimate that needs neither original.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

MIN_BITS = 128
LEFT, RIGHT = 0, 1


class Codes(NamedTuple):
    """Quantised vectors: one row of packed sign bits and one correction factor per vector."""

    signs: np.ndarray
    factors: np.ndarray


class Quantizer:
    """Quantises vectors using one rotation per side, determined by ``dimension`` and ``seed``."""

    def __init__(self, dimension: int, seed: int = 0) -> None:
        self.dimension = dimension
        self.bits = max(MIN_BITS, dimension + -dimension % 8)
        rng = np.random.default_rng([seed, dimension])
        q, r = np.linalg.qr(rng.standard_normal((2, self.bits, dimension)))
        # Multiply by the signs of R's diagonal so the rotations are uniformly distributed.
        self._rotations = q * np.sign(np.diagonal(r, axis1=1, axis2=2))[:, None, :]

    def encode(self, unit_vectors: np.ndarray, side: int) -> Codes:
        """Quantise the rows of ``unit_vectors`` using the rotation for ``side``."""
        rotated = unit_vectors @ self._rotations[side].T
        factors = np.abs(rotated).sum(axis=1) / np.sqrt(self.bits)
        return Codes(np.packbits(rotated > 0, axis=1), factors.astype(np.float32))

    def estimates(self, left: Codes, right: Codes) -> np.ndarray:
        """Estimate the pairwise inner products between the left and right vectors."""
        return self._decode(left, LEFT) @ self._decode(right, RIGHT).T

    def deviations(self, left: Codes, right: Codes, cosine: float) -> np.ndarray:
        """Return each estimate's standard deviation, given a true inner product of ``cosine``."""
        left_var, right_var = (
            (codes.factors**-2 - 1).clip(0) / (self.bits - 1) for codes in (left, right)
        )
        cross_term_var = np.add.outer(left_var, right_var) * (1 - cosine**2)
        return np.sqrt(cross_term_var + np.outer(left_var, right_var) * self.dimension)

    def _decode(self, codes: Codes, side: int) -> np.ndarray:
        vertices = (2.0 * np.unpackbits(codes.signs, axis=1) - 1) / np.sqrt(self.bits)
        return (vertices @ self._rotations[side] / codes.factors[:, None]).astype(
            np.float32
        )
