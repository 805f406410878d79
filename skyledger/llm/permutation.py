"""A keyed, invertible permutation of an integer range that any task can evaluate without a lookup table."""

from dataclasses import dataclass
from hashlib import shake_128

import numpy as np

from skyledger.llm.arrays import mix64

_STEPS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A Feistel network with cycle-walking (Black and Rogaway, 2002) over the integers in ``[0, size)``.

    The network's domain is the smallest power of four that covers the range. Out-of-range results are fed through
    the network again, which takes fewer than four iterations on average.
    """

    size: int
    key: int

    def forward(self, indices: np.ndarray) -> np.ndarray:
        """Apply the permutation to each index."""
        return self._walk(indices, self._step_keys())

    def backward(self, indices: np.ndarray) -> np.ndarray:
        """Apply the inverse permutation to each index."""
        return self._walk(indices, self._step_keys()[::-1])

    def _step_keys(self) -> np.ndarray:
        return np.frombuffer(
            shake_128(str(self.key).encode()).digest(8 * _STEPS), "<u8"
        )

    def _walk(self, indices: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = indices.astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(
                f"Only the numbers from 0 to {self.size - 1} are permuted."
            )
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = self._network(values[pending], round_keys)
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)

    def _network(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        mask = (1 << half_bits) - 1
        left, right = values >> half_bits, values & mask
        for round_key in round_keys:
            left, right = right, left ^ (mix64(right + round_key) & mask)
        return (right << half_bits) | left
