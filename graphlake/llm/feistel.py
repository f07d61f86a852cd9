"""A keyed permutation of an integer range of any size, without a lookup table or a sort."""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_ROUNDS = 8
# The multipliers of SplitMix64's output function.
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


@dataclass(frozen=True)
class FeistelPermutation:
    """A Feistel network over the smallest even number of bits that can represent ``size`` values.

    Out-of-range results are re-encrypted until they fall in range. This cycle-walking keeps the
    mapping bijective and takes fewer than four passes on average.
    """

    size: int
    key: str

    def forward(self, indexes: np.ndarray) -> np.ndarray:
        """Return the permuted position of each index."""
        return self._walk(indexes, self._encrypt)

    def inverse(self, positions: np.ndarray) -> np.ndarray:
        """Return the original index of each permuted position."""
        return self._walk(positions, self._decrypt)

    def _walk(
        self, values: np.ndarray, cipher: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.asarray(values).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"Only numbers from 0 to {self.size - 1} can be permuted")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = cipher(values[pending])
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)

    @property
    def _half_bits(self) -> int:
        return max(1, ((self.size - 1).bit_length() + 1) // 2)

    @property
    def _round_keys(self) -> np.ndarray:
        return np.frombuffer(
            hashlib.shake_128(self.key.encode()).digest(8 * _ROUNDS), "<u8"
        )

    def _noise(self, half: np.ndarray, round_key: np.uint64) -> np.ndarray:
        value = half + round_key
        for multiplier in _MIX_MULTIPLIERS:
            value = (value ^ (value >> 30)) * multiplier
        return value >> (64 - self._half_bits)

    def _encrypt(self, values: np.ndarray) -> np.ndarray:
        left, right = np.divmod(values, 1 << self._half_bits)
        for round_key in self._round_keys:
            left, right = right, left ^ self._noise(right, round_key)
        return left << self._half_bits | right

    def _decrypt(self, values: np.ndarray) -> np.ndarray:
        left, right = np.divmod(values, 1 << self._half_bits)
        for round_key in self._round_keys[::-1]:
            left, right = right ^ self._noise(left, round_key), left
        return left << self._half_bits | right
