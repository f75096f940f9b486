"""Randomised-rotation binary codes for unit vectors (RaBitQ; Gao and Long, 2024).

A vector x is randomly rotated and stored as its signs s, one bit per dimension, with the
correction factor f = <s, x>, where s is scaled to unit length. For any unit y, <s, y> / f is then
an unbiased estimate of <x, y>.
"""

import math

import numpy as np


def l2_normalize_rows(matrix: np.ndarray) -> np.ndarray:
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


class Quantizer:
    """Binary quantizer for a fixed dimension. A given seed yields the same rotation in all tasks."""

    def __init__(self, dimension: int, seed: int):
        self.bits = -(-dimension // 64) * 64
        gaussian = np.random.default_rng([seed, dimension]).normal(
            size=(self.bits, dimension)
        )
        q, r = np.linalg.qr(gaussian)
        self._rotation = (q * np.sign(np.diag(r))).T

    def rotate(self, unit_vectors: np.ndarray) -> np.ndarray:
        return (unit_vectors @ self._rotation).astype(np.float32)

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the packed sign bits and the correction factor of each row."""
        rotated = self.rotate(unit_vectors)
        return np.packbits(rotated > 0, axis=1), np.abs(rotated).sum(
            axis=1
        ) / math.sqrt(self.bits)

    def estimators(self, codes: np.ndarray, factors: np.ndarray) -> np.ndarray:
        """Return rows whose dot product with a rotated unit vector estimates cosine similarity."""
        signs = np.unpackbits(codes, axis=1).astype(np.float32) * 2 - 1
        return signs / (factors[:, None] * math.sqrt(self.bits))

    def margins(self, factors: np.ndarray, cosine: float, risk: float) -> np.ndarray:
        """Bound how far an estimate may fall below a true `cosine`, with confidence 1 - `risk`.

        The error is one coordinate of a random unit vector in the remaining dimensions, scaled by
        the sines of both angles and divided by the correction factor.
        """
        coordinate_bound = math.sqrt(2 * math.log(1 / risk) / (self.bits - 1))
        return (
            np.sqrt(np.maximum(1 - factors**2, 0) * (1 - cosine**2))
            / factors
            * coordinate_bound
        )
