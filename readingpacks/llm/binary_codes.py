"""Quantisation of unit vectors for unbiased inner product estimation with error bounds.

Implements Gao and Long, "RaBitQ" (2024). Each vector is randomly rotated and stored as one sign bit per coordinate,
plus a correction *factor*: the inner product of the vector and the hypercube vertex given by its signs. For use as the
query side of an inner product, it is also quantised to four bits per coordinate with stochastic rounding.
"""

from math import ceil, log, sqrt
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from readingpacks.llm.arrays import from_binary, mix64, to_binary

CODE_FIELDS = "signs binary, factor float, levels binary, step float"

_BITS_PER_WORD = 64
_MAX_QUANTIZATION_LEVEL = 7


def random_rotation(n_dimensions: int, rng: np.random.Generator) -> np.ndarray:
    """Sample a uniformly random isometry that maps row vectors into a space with a multiple of 64 dimensions."""
    n_bits = ceil(n_dimensions / _BITS_PER_WORD) * _BITS_PER_WORD
    q, r = np.linalg.qr(rng.standard_normal((n_bits, n_dimensions)))
    return (q * np.sign(np.diag(r))).T


class QuantizedVectors(NamedTuple):
    """One row per vector: ``signs`` (+1 or -1) with a correction ``factor``, and integer ``levels`` of ``step``."""

    signs: np.ndarray
    factor: np.ndarray
    levels: np.ndarray
    step: np.ndarray

    @classmethod
    def of(cls, rotated: np.ndarray, ids: np.ndarray) -> Self:
        """Quantise rotated unit vectors. Rounding is seeded by ``ids``, so task retries are deterministic."""
        n_bits = rotated.shape[1]
        dither = (
            mix64(
                mix64(ids.view(np.uint64))[:, None] + np.arange(n_bits, dtype=np.uint64)
            )
            / 2.0**64
        )
        step = np.abs(rotated).max(axis=1) / _MAX_QUANTIZATION_LEVEL
        levels = np.floor(rotated / step[:, None] + dither).clip(
            -_MAX_QUANTIZATION_LEVEL, _MAX_QUANTIZATION_LEVEL
        )
        return cls(
            np.where(rotated > 0, 1.0, -1.0),
            np.abs(rotated).sum(axis=1) / sqrt(n_bits),
            levels,
            step,
        )

    @classmethod
    def unpack(cls, table: pa.Table) -> Self:
        """Deserialise the columns written by :meth:`pack`. The table must not be empty."""
        bits, nibbles = (
            from_binary(table[name])[0].reshape(len(table), -1)
            for name in ("signs", "levels")
        )
        signs = np.unpackbits(bits, axis=1) * np.float32(2) - 1
        levels = np.hstack([nibbles >> 4, nibbles & 15]) - np.float32(
            _MAX_QUANTIZATION_LEVEL
        )
        return cls(signs, table["factor"].to_numpy(), levels, table["step"].to_numpy())

    def pack(self) -> dict[str, pa.Array]:
        """Serialise to columns matching the ``CODE_FIELDS`` schema, using five bits per coordinate."""
        high, low = np.hsplit(
            (self.levels + _MAX_QUANTIZATION_LEVEL).astype(np.uint8), 2
        )
        bits = np.packbits(self.signs > 0, axis=1)
        nibbles = high << 4 | low
        row_offsets = np.arange(len(high) + 1)
        return {
            "signs": to_binary(bits, row_offsets * bits.shape[1]),
            "factor": pa.array(self.factor.astype(np.float32)),
            "levels": to_binary(nibbles, row_offsets * nibbles.shape[1]),
            "step": pa.array(self.step.astype(np.float32)),
        }

    def take(self, indices: np.ndarray | slice) -> Self:
        """Select the vectors at ``indices``."""
        return self._make(field[indices] for field in self)

    def estimates(self, queries: Self) -> np.ndarray:
        """Return unbiased estimates of the inner products between these vectors (rows) and ``queries`` (columns)."""
        products = self.signs @ queries.levels.T
        products *= queries.step
        products /= self.factor[:, None] * sqrt(self.signs.shape[1])
        return products

    def margins(
        self, queries: Self, min_cosine: float, miss_probability: float
    ) -> np.ndarray:
        """Bound the underestimation of inner products of at least ``min_cosine``, except with ``miss_probability``.

        The sign quantisation error and the rounding error are both sub-Gaussian, so their variance bounds add up.
        """
        sign_variance = (
            (1 - min_cosine**2)
            * (1 - self.factor**2).clip(0)
            / (self.signs.shape[1] - 1)
        )
        bounds = np.sqrt(sign_variance[:, None] + queries.step**2 / 4)
        bounds *= sqrt(-2 * log(miss_probability)) / self.factor[:, None]
        return bounds
