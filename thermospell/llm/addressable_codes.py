"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013): variable-length encoding with random access.

Smaller ids get shorter codes. Level 0 stores the low-order bits of every id. A continuation bitmap flags the
ids that have more bits, and the next level stores the next chunk of only those ids. An id's index in the next
level is its rank (the number of set bits before its own), which a rank directory provides in constant time.
Looking up a single id therefore takes three small reads per level.

A shard file is a sequence of little-endian 64-bit words::

    magic, number of documents, number of levels
    for each level: chunk width, number of chunks
    document ids; their null bitmap; the offset of each document's first token, plus the end offset
    for each level: packed chunks (never spanning words); bitmap and rank directory (omitted for the last level)
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from thermospell.llm.batches import lengths_to_offsets

MAGIC = int.from_bytes(b"TOKDAC01", "little")
WORD = np.dtype("<u8")
WORDS_PER_RANK = 8


def find_optimal_widths(token_ids: np.ndarray) -> list[int]:
    """Return the per-level chunk widths that minimize the encoded size of ``token_ids``."""
    max_bits = max(int(token_ids.max()).bit_length(), 1)
    counts_by_bit = [
        len(token_ids),
        *(np.count_nonzero(token_ids >= 1 << low) for low in range(1, max_bits)),
    ]
    overhead_bits = 1 + 1 / WORDS_PER_RANK
    # Dynamic programming table: start bit -> (cost, widths) of the optimal levels from that bit up.
    best = {max_bits: (0.0, [])}
    for low in reversed(range(max_bits)):
        best[low] = min(
            (
                counts_by_bit[low]
                * (64 / (64 // (high - low)) + overhead_bits * (high < max_bits))
                + cost,
                [high - low, *widths],
            )
            for high, (cost, widths) in best.items()
        )
    return best[0][1]


def write_shard(
    sink: pa.NativeFile, doc_ids: pa.Array, offsets: np.ndarray, token_ids: np.ndarray
) -> None:
    """Write documents to ``sink`` as a shard. Consecutive ``offsets`` delimit each document in ``token_ids``."""
    widths = find_optimal_widths(token_ids)
    header = [MAGIC, len(doc_ids), len(widths)]
    level_sections = []
    for level, width in enumerate(widths, 1):
        header += [width, len(token_ids)]
        level_sections.append(_pack(token_ids & ((1 << width) - 1), width))
        if level < len(widths):
            high_bits = token_ids >> width
            bitmap = _pack_bits(continuation_mask := high_bits > 0)
            level_sections += [
                bitmap,
                lengths_to_offsets(np.bitwise_count(bitmap))[:-1:WORDS_PER_RANK],
            ]
            token_ids = high_bits.compress(continuation_mask)
    is_null = doc_ids.is_null().to_numpy(zero_copy_only=False)
    for section in (
        np.array(header, WORD),
        doc_ids.fill_null(0).to_numpy(),
        _pack_bits(is_null),
        offsets,
        *level_sections,
    ):
        sink.write(section.astype(WORD).tobytes())


@dataclass(frozen=True)
class _Level:
    """A level's chunk width and count, and the word offsets of its sections."""

    width: int
    count: int
    chunks: int
    bitmap: int
    directory: int


class ShardReader:
    """Reader for an open shard file, supporting full decoding and random access to individual tokens."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        magic, self.n_docs, n_levels = self._words(0, 3).tolist()
        if magic != MAGIC:
            raise ValueError("not a token shard")
        self._doc_ids = 3 + 2 * n_levels
        self._null_ids = self._doc_ids + self.n_docs
        self._offsets = self._null_ids + _packed_word_count(self.n_docs, 1)
        self._levels = []
        chunks_offset = self._offsets + self.n_docs + 1
        for width, count in self._words(3, 2 * n_levels).reshape(-1, 2).tolist():
            bitmap_offset = chunks_offset + _packed_word_count(count, width)
            directory_offset = bitmap_offset + _packed_word_count(count, 1)
            self._levels.append(
                _Level(width, count, chunks_offset, bitmap_offset, directory_offset)
            )
            chunks_offset = directory_offset + -(
                -_packed_word_count(count, 1) // WORDS_PER_RANK
            )

    def doc_ids(self) -> pa.Array:
        """Return the document ids in stored order."""
        ids = self._words(self._doc_ids, self.n_docs).astype(np.int64)
        return pa.array(ids, mask=self._bits(self._null_ids, self.n_docs))

    def offsets(self) -> np.ndarray:
        """Return each document's starting token offset, followed by the end offset of the last document."""
        return self._words(self._offsets, self.n_docs + 1).astype(np.int64)

    def tokens(self) -> np.ndarray:
        """Decode all token ids."""
        high_bits = None
        for level in reversed(self._levels):
            token_ids = _unpack(
                self._words(level.chunks, level.bitmap - level.chunks), level.width
            )[: level.count]
            if high_bits is not None:
                token_ids[np.flatnonzero(self._bits(level.bitmap, level.count))] |= (
                    high_bits << level.width
                )
            high_bits = token_ids
        return high_bits

    def token_at(self, index: int) -> int:
        """Return the token id at ``index`` without decoding other tokens."""
        if not 0 <= index < self._levels[0].count:
            raise IndexError(f"the shard has no token {index}")
        token, shift = 0, 0
        for level in self._levels:
            word_index, slot = divmod(index, 64 // level.width)
            chunk = self._words(level.chunks + word_index, 1).item() >> (
                slot * level.width
            )
            token |= (chunk & ((1 << level.width) - 1)) << shift
            shift += level.width
            if (
                level is self._levels[-1]
                or (index := self._next_index(level, index)) is None
            ):
                break
        return token

    def _next_index(self, level: _Level, index: int) -> int | None:
        """Return the token's index in the next level, or None if its continuation bit is not set."""
        block, bit = divmod(index, 64 * WORDS_PER_RANK)
        bitmap = int.from_bytes(
            self._words(level.bitmap + block * WORDS_PER_RANK, bit // 64 + 1).tobytes(),
            "little",
        )
        if not bitmap >> bit & 1:
            return None
        return (
            self._words(level.directory + block, 1).item()
            + (bitmap & ((1 << bit) - 1)).bit_count()
        )

    def _words(self, start: int, count: int) -> np.ndarray:
        return np.frombuffer(self._file.read_at(8 * count, 8 * start), WORD, count)

    def _bits(self, start: int, count: int) -> np.ndarray:
        packed = self._words(start, _packed_word_count(count, 1)).view(np.uint8)
        return np.unpackbits(packed, count=count, bitorder="little").view(bool)


def _packed_word_count(count: int, width: int) -> int:
    return -(-count // (64 // width))


def _pack(chunks: np.ndarray, width: int) -> np.ndarray:
    words = np.zeros(_packed_word_count(len(chunks), width), WORD)
    for slot in range(64 // width):
        slot_chunks = chunks[slot :: 64 // width]
        words[: len(slot_chunks)] |= slot_chunks.astype(WORD) << (slot * width)
    return words


def _unpack(words: np.ndarray, width: int) -> np.ndarray:
    chunks = np.empty((len(words), 64 // width), np.int32)
    for slot in range(64 // width):
        chunks[:, slot] = (words >> (slot * width)) & ((1 << width) - 1)
    return chunks.ravel()


def _pack_bits(mask: np.ndarray) -> np.ndarray:
    packed = np.packbits(mask, bitorder="little")
    return np.pad(packed, (0, -len(packed) % 8)).view(WORD)
