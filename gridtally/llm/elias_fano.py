"""Elias-Fano encoding of non-decreasing integers, with vectorized lookups on the encoded data.

The low bits of each value are bit-packed. The high bits are unary-coded: value i sets the bit at
its high part plus i. This takes about 2 + log2(max value / count) bits per value.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# Lookup table: index 8 * byte + k holds the position of the byte's k-th set bit.
_SELECT_IN_BYTE = np.argsort(
    1 - (np.arange(256)[:, None] >> np.arange(8) & 1), stable=True
).ravel()


class EliasFano:
    """Zero-copy view over the `ARRAYS` arrays returned by `encode`, wherever they are stored."""

    ARRAYS = 4

    def __init__(self, arrays: Sequence[np.ndarray]) -> None:
        header, lows, self._highs, self._ones_before = arrays
        self.size, self._width, self._last = header.tolist()
        self._lows = np.ndarray(len(lows) - 7, "<i8", lows, strides=1)

    @staticmethod
    def encode(values: np.ndarray) -> list[np.ndarray]:
        """Encode sorted integers in the range [0, 2**56)."""
        values = np.ascontiguousarray(values, "<i8")
        size = len(values)
        max_value = int(values.max(initial=0))
        width = max(1, (max_value // max(size, 1)).bit_length() - 1)
        low_bits = np.unpackbits(
            values.view(np.uint8).reshape(size, 8), 1, width, "little"
        )
        lows = np.append(
            np.packbits(low_bits, bitorder="little"), np.zeros(8, np.uint8)
        )
        high_bits = np.zeros(((max_value >> width) + size) // 64 * 64 + 64, bool)
        high_bits[(values >> width) + np.arange(size)] = True
        highs = np.packbits(high_bits, bitorder="little").view("<u8")
        ones_before = np.cumulative_sum(
            np.bitwise_count(highs), dtype=np.uint32, include_initial=True
        )
        return [np.array([size, width, max_value]), lows, highs, ones_before]

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at the given positions."""
        return (
            self._select(positions, ones=True) - positions
        ) << self._width | self._low(positions)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first position with a value >= each target, and an exact-match mask."""
        out_of_range = targets > self._last
        high, low = np.divmod(np.minimum(targets, self._last), 1 << self._width)
        # Values with high part h lie between the h-th zero bit and the previous one.
        end = self._select(high, ones=False) - high
        prev_high = np.maximum(high - 1, 0)
        start = np.where(high > 0, self._select(prev_high, ones=False) - prev_high, 0)

        is_match = np.zeros(len(targets), bool)
        active = np.flatnonzero(start < end)
        while len(active):
            left = start[active]
            right = end[active]
            target_low = low[active]
            mid = (left + right) >> 1
            mid_low = self._low(mid)
            is_match[active[mid_low == target_low]] = True
            start[active] = left = np.where(mid_low < target_low, mid + 1, left)
            end[active] = right = np.where(mid_low < target_low, right, mid)
            active = active[left < right]
        return np.where(out_of_range, self.size, start), is_match & ~out_of_range

    def _low(self, positions: np.ndarray) -> np.ndarray:
        bit_offset = positions * self._width
        return self._lows[bit_offset >> 3] >> (bit_offset & 7) & (1 << self._width) - 1

    def _select(self, ranks: np.ndarray, ones: bool) -> np.ndarray:
        """Return the position of the one bit (zero bit if not `ones`) at each 0-based rank."""
        prefix_counts = self._ones_before.astype(np.int64)
        if not ones:
            prefix_counts = 64 * np.arange(len(prefix_counts)) - prefix_counts
        index = prefix_counts.searchsorted(ranks, "right") - 1
        word = self._highs[index] if ones else ~self._highs[index]
        rank = (ranks - prefix_counts[index]).astype(np.uint8)
        bit_offset = np.zeros(len(ranks), np.uint8)
        for half_width in np.array([32, 16, 8], np.uint8):
            lower_count = np.bitwise_count(word & (1 << int(half_width)) - 1)
            in_upper_half = rank >= lower_count
            rank -= in_upper_half * lower_count
            bit_offset += in_upper_half * half_width
            word >>= in_upper_half * half_width
        return (
            64 * index
            + bit_offset
            + _SELECT_IN_BYTE[8 * (word & 255).view(np.int64) + rank]
        )
