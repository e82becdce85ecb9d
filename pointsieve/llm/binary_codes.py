"""Binary quantization of randomly rotated vectors with error bounds (RaBitQ; Gao & Long, 2024)."""

import math
from typing import ClassVar, NamedTuple

import numpy as np

# Shorter vectors are padded to this length before rotation, which tightens the error bounds.
_MIN_BITS = 256


class BinaryCodes(NamedTuple):
    """Packed sign bits and correction factors (the cosine between each vector and its codeword)."""

    codes: np.ndarray
    factors: np.ndarray


class Codebook:
    """Quantizes unit vectors to the vertices (codewords) of two randomly rotated hypercubes.

    A codeword divided by its correction factor is an unbiased estimate of the vector. ``side``
    (0 or 1) selects the rotation. The two sides have independent errors, so the inner product of
    one estimate from each is also unbiased.
    """

    _built: ClassVar[dict[tuple[int, int], "Codebook"]] = {}

    def __init__(self, dimensions: int, seed: int) -> None:
        self.bits = max(_MIN_BITS, 8 * math.ceil(dimensions / 8))
        rng = np.random.default_rng([seed, dimensions])
        q, r = np.linalg.qr(rng.standard_normal((2, self.bits, dimensions)))
        self._rotations = q * np.sign(np.diagonal(r, axis1=1, axis2=2))[:, None]

    @classmethod
    def shared(cls, dimensions: int, seed: int) -> "Codebook":
        """Return the cached codebook for ``dimensions`` and ``seed``, building it on first use."""
        if (dimensions, seed) not in cls._built:
            cls._built[dimensions, seed] = cls(dimensions, seed)
        return cls._built[dimensions, seed]

    def encode(self, unit_vectors: np.ndarray, side: int) -> BinaryCodes:
        """Quantize each unit vector to its nearest codeword under the rotation for ``side``."""
        rotated = unit_vectors @ self._rotations[side].T
        factors = np.abs(rotated).sum(axis=1) / math.sqrt(self.bits)
        return BinaryCodes(np.packbits(rotated > 0, axis=1), factors.astype(np.float32))

    def compare(
        self, left: BinaryCodes, right: BinaryCodes, threshold: float, risk: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return estimated pairwise cosine similarities and their error margins.

        Rows correspond to ``left`` (side 0) and columns to ``right`` (side 1). If the true
        similarity is at least ``threshold``, the probability that estimate plus margin falls below
        ``threshold`` is less than ``risk``. Each side's quantization error is orthogonal to its
        vector, has a random direction, and has a norm equal to the tangent of the angle between
        the vector and its codeword.
        """
        left_vectors = self._decode(left, 0)
        right_vectors = self._decode(right, 1)
        error_scale = min(1.0, math.sqrt(-2 * math.log(risk / 2) / (self.bits - 1)))
        left_error, right_error = (
            error_scale * np.sqrt(np.maximum(encoded.factors**-2 - 1, 0))
            for encoded in (left, right)
        )
        left_margin = (
            left_error * math.sqrt(1 - threshold**2)
            + self.bits * np.finfo(np.float32).eps
        )
        orthogonal_sq = (
            np.square(left_vectors).sum(axis=1)
            - np.maximum(threshold - left_margin, 0) ** 2
        )
        return left_vectors @ right_vectors.T, left_margin[:, None] + np.outer(
            np.sqrt(orthogonal_sq.clip(0)), right_error
        )

    def _decode(self, encoded: BinaryCodes, side: int) -> np.ndarray:
        codewords = np.unpackbits(encoded.codes, axis=1).astype(np.float32) * 2 - 1
        codewords /= encoded.factors[:, None] * math.sqrt(self.bits)
        return codewords @ self._rotations[side].astype(np.float32)


def rescale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors rescaled in float64, along with their L2 norms after rescaling.

    Each vector is scaled by a power of two, which is exact and prevents overflow when squaring.
    """
    vectors = vectors.astype(np.float64)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.linalg.norm(vectors, axis=1)


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector to unit L2 norm."""
    vectors, norms = rescale_vectors(vectors)
    return vectors / norms[:, None]
