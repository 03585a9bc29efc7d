"""Bitmap index over sets of short codes, for testing a row of codes for membership in hundreds of sets at once."""

from collections import defaultdict
from collections.abc import Iterable

import numpy as np

from thermospell.llm.batches import find_run_bounds

CODE_BITS = 13
# Number of sets per tile. Their bits are stored contiguously, and each tile's table fits in the CPU cache.
TILE_SETS = 256

_TILE_BYTES = TILE_SETS // 8


class CodeSets:
    """A bitmap index with one set per row of ``codes``. Code 0 is never a member of any set."""

    def __init__(self, codes: np.ndarray):
        table = np.zeros(
            (len(codes) // TILE_SETS + 1, 1 << CODE_BITS, _TILE_BYTES), np.uint8
        )
        self._size = len(codes)
        self._bytes = table.ravel()
        self._words = table.reshape(-1, _TILE_BYTES).view(np.uint64)
        for start in range(0, len(codes), 2 * TILE_SETS):
            for bit in range(8):
                set_ids = np.arange(
                    start + bit, min(start + 2 * TILE_SETS, len(codes)), 8
                )
                indices = self._cells(codes[set_ids], set_ids[:, None, None])
                self._bytes[indices] = self._bytes.take(indices) | 1 << bit
        table[:, 0] = 0

    def hold(
        self, codes: np.ndarray, row_ids: np.ndarray, set_ids: np.ndarray
    ) -> np.ndarray:
        """Return a 0/1 membership mask of the codes for each (row, set) pair, transposed relative to ``codes``."""
        # Consecutive pairs with the same row share lookups when their sets fall in the same 64-bit word.
        bounds = find_run_bounds(row_ids, set_ids // 64)
        run_starts = bounds[:-1]
        run_ids = np.arange(len(bounds) - 1).repeat(np.diff(bounds))
        words = self._words.take(
            self._cells(codes[row_ids[run_starts]].T.copy(), set_ids[run_starts], 8)
        )
        bitmap_bytes = words.view(np.uint8).take(
            8 * run_ids + set_ids % 64 // 8, axis=-1
        )
        return (bitmap_bytes & (1 << set_ids % 8).astype(np.uint8) != 0).view(np.uint8)

    def holding(
        self, min_count: int, codes: Iterable[np.ndarray], tiles: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (column, set) pairs where a set in the column's tile contains at least ``min_count`` of its codes."""
        offsets = tiles << CODE_BITS
        words = _bits_set_in_at_least(
            min_count,
            (self._words.take(offsets + row, axis=0, mode="clip") for row in codes),
        )
        nonzero_idx = np.flatnonzero(words != 0)
        bit_idx = np.flatnonzero(
            np.unpackbits(
                words.take(nonzero_idx).view(np.uint8), bitorder="little"
            ).view(bool)
        )
        columns, set_offsets = np.divmod(
            nonzero_idx[bit_idx // 64] * 64 + bit_idx % 64, TILE_SETS
        )
        set_ids = tiles[columns] * TILE_SETS + set_offsets
        return columns[set_ids < self._size], set_ids[set_ids < self._size]

    @staticmethod
    def _cells(codes: np.ndarray, set_ids: np.ndarray, itemsize: int = 1) -> np.ndarray:
        """Return the table index of each (code, set) membership bit, in units of ``itemsize`` bytes."""
        (tiles, set_offsets), stride = (
            np.divmod(set_ids, TILE_SETS),
            _TILE_BYTES // itemsize,
        )
        indices = codes.astype(np.uint32)
        indices *= stride
        indices += (
            (tiles << CODE_BITS) * stride + set_offsets // (8 * itemsize)
        ).astype(np.uint32)
        return indices.astype(np.intp)


def _bits_set_in_at_least(min_count: int, arrays: Iterable[np.ndarray]) -> np.ndarray:
    """Return the bits set in at least ``min_count`` arrays, using carry-save addition. Overwrites the input arrays."""
    # Maps each exponent to the one or two arrays whose bits have weight 2**exponent.
    partial_sums: dict[int, list[np.ndarray]] = defaultdict(list)
    for bits in arrays:
        exponent = 0
        while len(pending := partial_sums[exponent]) == 2:
            # In-place full adder: reduce three arrays to their sum in ``total`` and their carry in ``bits``.
            total, scratch = pending[0], pending.pop()
            scratch ^= bits
            bits ^= total
            total ^= scratch
            bits |= scratch
            bits ^= total
            exponent += 1
        pending.append(bits)

    zeros = carry = np.zeros_like(partial_sums[0][0])
    meets_threshold = ~zeros
    for exponent in range(max(len(partial_sums) + 1, min_count.bit_length())):
        first, second, *_ = *partial_sums[exponent], zeros, zeros
        half_sum = first ^ second
        digit = half_sum ^ carry
        carry = first & second | half_sum & carry
        meets_threshold = (
            meets_threshold & digit
            if min_count >> exponent & 1
            else meets_threshold | digit
        )
    return meets_threshold
