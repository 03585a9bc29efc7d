"""Batch tokenization with the ``tokenizers`` library, cached so that each distinct word is encoded only once."""

from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from thermospell.llm.batches import (
    flatten_bytes,
    make_list_array,
    lengths_to_offsets,
    decode_strings,
)
from thermospell.llm.word_memo import Memo, encode_with_cache, split_words

WORDS_PER_CALL = 512


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer from a local file, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def get_token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return token byte lengths indexed by id, or None if this is not a plain byte-level BPE tokenizer.

    Such a tokenizer always splits where ``split_words`` does, and its tokens reproduce the text losslessly.
    """
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    vocabulary = tokenizer.get_vocab()
    is_plain_bpe = (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
        and all(byte in vocabulary for byte in pre_tokenizer.alphabet())
    )
    if not is_plain_bpe:
        return None
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
    lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    return lengths


class BatchTokenizer:
    """Produces the same ids as tokenizing each full text, without adding or recognizing special tokens.

    With ``token_lengths``, texts are pre-split at the tokenizer's own boundaries and only uncached words are
    encoded, which is several times faster. Otherwise, full texts are passed to the tokenizer.
    """

    def __init__(
        self, tokenizer: Tokenizer, token_lengths: np.ndarray | None, cache: Memo
    ):
        tokenizer.encode_special_tokens = True
        self._tokenizer = tokenizer
        self._token_lengths = token_lengths
        self._memo = cache

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text. Texts must be valid UTF-8."""
        if self._token_lengths is None:
            encodings = self._tokenizer.encode_batch_fast(
                texts.cast(pa.string()).to_pylist(), add_special_tokens=False
            )
            return pa.array(
                [encoding.ids for encoding in encodings], pa.list_(pa.int32())
            )
        return encode_with_cache(*split_words(texts), self._memo, self._encode_words)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        strings = decode_strings(words)
        batches = (
            [strings[start : start + WORDS_PER_CALL]]
            for start in range(0, len(strings), WORDS_PER_CALL)
        )
        encode = self._tokenizer.encode_batch_fast
        encoded = (
            encode(batch, is_pretokenized=True, add_special_tokens=False)[0].ids
            for batch in batches
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        return make_list_array(
            np.searchsorted(
                lengths_to_offsets(self._token_lengths[ids]), flatten_bytes(words)[1]
            ),
            ids,
        )
