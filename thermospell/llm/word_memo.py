"""Token id cache that encodes each distinct word only once. Nearly all words in a text are cache hits."""

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from thermospell.llm.batches import flatten_bytes, flatten_lists, make_list_array

# Cached ``words`` and their token ``ids``, initially empty. A Python worker reuses a broadcast value for all its
# tasks, so a cache stored inside one persists across tasks.
Memo = dict[str, pa.Array]

# Standard byte-level BPE pre-tokenization pattern: contractions, words, numbers, punctuation and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The cache is cleared once it exceeds this size, which bounds memory without affecting results.
MEMO_BYTES = 32 * 1024 * 1024

# Bit flags for byte classes. The last marks every byte that can start a whitespace character in UTF-8.
_ALPHANUMERIC = 1
_PUNCTUATION = 2
_SPACE = 4
_LINE_FEED = 8
_MAY_BE_BLANK = 16
_BYTES_OF_KIND = {
    _ALPHANUMERIC: (string.ascii_letters + string.digits).encode(),
    _PUNCTUATION: string.punctuation.encode(),
    _SPACE: b" ",
    _LINE_FEED: b"\n",
    _MAY_BE_BLANK: b"\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3",
}
_KINDS = bytes(
    sum(flag for flag, members in _BYTES_OF_KIND.items() if byte in members)
    for byte in range(256)
)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts without breaking any ``SPLIT_PATTERN`` match. Return the words and each text's word offset.

    Splits occur before a space or line feed that precedes a word, after such a line feed, and before punctuation
    that follows a letter or digit.
    """
    data, offsets = flatten_bytes(texts)
    flags = np.frombuffer(data.tobytes().translate(_KINDS), np.uint8)
    current, following = flags[:-1], flags[1:]
    before_word = following & _MAY_BE_BLANK == 0
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = before_word & (current & (_SPACE | _LINE_FEED) > 0)
    is_boundary[1:-1] |= before_word & (current & _LINE_FEED > 0) | (
        current == _ALPHANUMERIC
    ) & (following == _PUNCTUATION)
    # Trailing whitespace in one text is not a prefix of the next text's first word.
    is_boundary[offsets[1:] - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.Array.from_buffers(
        pa.binary(),
        len(boundaries) - 1,
        [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
    )
    return words, np.searchsorted(boundaries, offsets)


def encode_with_cache(
    words: pa.Array,
    word_offsets: np.ndarray,
    cache: Memo,
    encode: Callable[[pa.Array], pa.ListArray],
) -> pa.ListArray:
    """Return each text's token ids from the output of ``split_words``. Only cache misses are passed to ``encode``."""
    if not cache or cache["words"].nbytes + cache["ids"].nbytes > MEMO_BYTES:
        cache.update(
            words=pa.array([], pa.binary()), ids=pa.array([], pa.list_(pa.int32()))
        )
    words = words.dictionary_encode()
    # Build the hash table from the batch's distinct words (the small side) and probe it with the cached words.
    matches = pc.index_in(cache["words"], words.dictionary)
    cache_indices = np.full(len(words.dictionary), -1)
    cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
        matches.is_valid()
    ).to_numpy()

    misses = words.dictionary.filter(cache_indices < 0)
    cache_indices[cache_indices < 0] = len(cache["words"]) + np.arange(len(misses))
    cache.update(
        words=pa.concat_arrays([cache["words"], misses]),
        ids=pa.concat_arrays([cache["ids"], encode(misses)]),
    )
    token_ids, token_offsets = flatten_lists(
        cache["ids"].take(cache_indices).take(words.indices)
    )
    return make_list_array(token_offsets[word_offsets], token_ids)
