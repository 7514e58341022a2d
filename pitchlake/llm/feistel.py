"""A keyed pseudorandom permutation of ``range(size)`` that any task can evaluate without a lookup table."""

from dataclasses import dataclass

import numpy as np

from pitchlake.llm.arrays import mix64

_ROUNDS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A Feistel network over the next power of four, restricted to ``size`` by cycle-walking (Black and Rogaway, 2002).

    An out-of-range output is fed through the network again, taking fewer than four passes on average.
    """

    size: int
    key: int

    def apply(self, indices: np.ndarray) -> np.ndarray:
        """Return the permuted position of each index."""
        return self._walk(indices, self._layer_keys())

    def invert(self, positions: np.ndarray) -> np.ndarray:
        """Return the original index at each permuted position."""
        return self._walk(positions, self._layer_keys()[::-1])

    def _layer_keys(self) -> np.ndarray:
        return mix64(mix64(np.arange(_ROUNDS)), self.key)

    def _walk(self, indices: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = indices.astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only the numbers from 0 to {self.size - 1} are permuted")
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        mask = np.uint64(2**half_bits - 1)
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for round_key in round_keys:
                left, right = right, left ^ mix64(right ^ round_key) & mask
            # Swap the halves at the end so that running the rounds in reverse order inverts the permutation.
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.view(np.int64)
