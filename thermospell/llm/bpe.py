"""Byte-level BPE tokenization using backtracking instead of iterative merging.

BPE produces the only segmentation in which every pair of adjacent tokens is *compatible*: running the merges on
their concatenated bytes reproduces the same two tokens. An Aho-Corasick automaton finds the longest token at each
byte offset. The encoder tries shorter tokens until one is compatible with the previous token, and backtracks if
none is. Failed candidates are never retried, so the runtime is linear in the length of the pre-token.

Bytes are represented as Latin-1 strings (one character per byte) because the automaton operates on strings.
"""

import base64
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import lru_cache
from itertools import pairwise
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from thermospell.llm.batches import (
    make_list_array,
    lengths_to_offsets,
    configure_arrow_batch_size,
    slice_batches,
    decode_strings,
    to_utf8_bytes,
)
from thermospell.llm.word_memo import (
    SPLIT_PATTERN,
    Memo,
    encode_with_cache,
    split_words,
)

Ranks = Mapping[bytes, int]

# The token pair cache is cleared when it reaches this size. This bounds memory without affecting results.
MEMO_PAIRS = 400_000

UNKNOWN_TOKEN = "\N{REPLACEMENT CHARACTER}".encode()
# Separator for token pair keys. It is outside Latin-1, so it cannot occur in a token.
_PARTING = "\N{DIVIDES}"
_LETTER_OR_DIGIT = regex.compile(r"[\p{L}\p{N}]")


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a local tiktoken rank file. Each line has a Base64-encoded token and its rank, which is also its id."""
    with open(path, "rb") as lines:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in filter(None, map(bytes.split, lines))
        }


def encode(
    docs: DataFrame,
    ranks: Ranks,
    pattern: str = SPLIT_PATTERN,
    round_trip: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize the full text of each row and return ``doc_id`` and ``token_ids``, without special tokens.

    Null and empty texts produce no tokens. Ids are passed through, including nulls and duplicates. Ties between
    pairs are merged leftmost first. Empty input returns no rows. No shuffle is required.

    If ``round_trip`` is set, the ``decoded`` column is added in the same pass, which saves one Python worker per
    task compared with calling ``decode``.
    """
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    if regex.compile(pattern).groups:
        raise ValueError("the split pattern must have no capturing groups")
    # The word and pair caches start empty and grow in each worker, leaving less memory for batches.
    configure_arrow_batch_size(docs.sparkSession)
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        (*build_latin1_vocabulary(ranks), {}, {})
    )
    decoder = _make_decoder(docs.sparkSession, ranks) if round_trip else None

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BacktrackingEncoder(*broadcast_vocab.value, pattern)
        for batch in slice_batches(batches, "text"):
            encoded = pa.record_batch(
                {"doc_id": batch["doc_id"], "token_ids": encoder.encode(batch["text"])}
            )
            yield (
                encoded.append_column("decoded", decoder(encoded["token_ids"]))
                if decoder
                else encoded
            )

    text = to_utf8_bytes(make_valid_utf8(text_column))
    texts = docs.select(
        col(id_column).cast("bigint").alias("doc_id"), text.alias("text")
    )
    return texts.mapInArrow(
        encode_batches,
        "doc_id bigint, token_ids array<int>" + ", decoded binary" * round_trip,
    )


def decode(df: DataFrame, ranks: Ranks, ids_column: str = "token_ids") -> DataFrame:
    """Decode token ids to bytes, adding or replacing the ``decoded`` column.

    A null list is treated as empty. Null and out-of-vocabulary ids decode to U+FFFD.
    """
    return df.withColumn(
        "decoded",
        arrow_udf(_make_decoder(df.sparkSession, ranks), "binary")(ids_column),
    )


def _make_decoder(spark: SparkSession, ranks: Ranks) -> Callable[[pa.Array], pa.Array]:
    id_to_token = {rank: token for token, rank in ranks.items()}
    unknown_id = max(id_to_token) + 1
    table = pa.array(
        [
            id_to_token.get(token_id, UNKNOWN_TOKEN)
            for token_id in range(unknown_id + 1)
        ],
        pa.binary(),
    )
    broadcast_table = spark.sparkContext.broadcast(table)

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        tokens = broadcast_table.value.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        return pc.binary_join(
            make_list_array(
                lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy()),
                tokens,
            ),
            b"",
        )

    return decode_batch


def build_latin1_vocabulary(
    ranks: Ranks,
) -> tuple[dict[str, int], dict[str, int], ahocorasick.Automaton]:
    """Return ranks and prefix lengths keyed by Latin-1 token, and an Aho-Corasick automaton over the tokens.

    A token's prefix length is the length of its longest proper prefix that is also a token. The automaton reports
    matches by end offset, so tokens are stored reversed: scanning reversed input then gives their start offsets.
    """
    token_ranks = {
        token.decode("latin-1"): rank for token, rank in ranks.items() if token
    }
    prefix_lengths = {
        token: max(
            (length for length in range(len(token)) if token[:length] in token_ranks),
            default=0,
        )
        for token in token_ranks
    }
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for token in token_ranks:
        automaton.add_word(token[::-1])
    automaton.make_automaton()
    return token_ranks, prefix_lengths, automaton


@lru_cache(maxsize=2**16)
def _is_newer_unicode_char(character: str) -> bool:
    """Return whether only ``regex`` recognizes this character as a letter or digit.

    Its Unicode tables are newer than those of Arrow and tiktoken.
    """
    return (
        bool(_LETTER_OR_DIGIT.match(character))
        and not pc.utf8_is_alnum(character).as_py()
    )


class BacktrackingEncoder:
    """Batch BPE encoder that caches encoded words in ``words`` and token pair compatibility in ``pair_cache``."""

    def __init__(
        self,
        ranks: dict[str, int],
        prefix_lengths: dict[str, int],
        automaton: ahocorasick.Automaton,
        words: Memo,
        pair_cache: dict[str, bool],
        pattern: str = SPLIT_PATTERN,
    ):
        self._ranks = ranks
        self._shorter = prefix_lengths
        self._automaton = automaton
        self._words = words
        self._pairs = pair_cache
        self._pattern = regex.compile(pattern)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Texts must be valid UTF-8."""
        if self._pattern.pattern == SPLIT_PATTERN:
            # The regex is slow, so run it only on uncached words.
            return encode_with_cache(
                *split_words(texts),
                self._words,
                lambda uncached: self._encode_words(uncached, self._pieces),
            )
        pretokens = pa.array(
            map(self._pieces, decode_strings(texts)), pa.list_(pa.binary())
        )
        offsets = pretokens.offsets.to_numpy()
        return encode_with_cache(
            pretokens.values,
            offsets,
            self._words,
            lambda uncached: self._encode_words(uncached, lambda word: [word]),
        )

    def _pieces(self, text: str) -> list[str]:
        """Pre-tokenize with the split pattern, treating characters flagged by ``_is_newer_unicode_char`` as symbols."""
        if text.isascii() or not any(map(_is_newer_unicode_char, text)):
            return self._pattern.findall(text)
        masked = "".join(
            (
                "\N{REPLACEMENT CHARACTER}"
                if _is_newer_unicode_char(character)
                else character
            )
            for character in text
        )
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked)
        ]

    def _encode_words(
        self, words: pa.Array, pretokenize: Callable[[str], list[str]]
    ) -> pa.ListArray:
        tokens, offsets = [], [0]
        for word in decode_strings(words):
            for pretoken in pretokenize(word):
                data = pretoken.encode().decode("latin-1")
                tokens += [data] if data in self._ranks else self._cut(data)
            offsets.append(len(tokens))
        return make_list_array(
            np.array(offsets),
            np.fromiter(map(self._ranks.__getitem__, tokens), np.int32),
        )

    def _cut(self, data: str) -> list[str]:
        size = len(data)
        lookup_pair = self._pairs.get
        prefix_lengths = self._shorter
        # Length of the longest untried token at each offset. Only one sequence of compatible tokens
        # reaches any offset, so a token that fails there never needs to be retried.
        candidate_lengths = [0] * size
        for reversed_end, length in self._automaton.iter(data[::-1]):
            if length > candidate_lengths[~reversed_end]:
                candidate_lengths[~reversed_end] = length

        # Start with an empty sentinel, so the first token is accepted only if its own bytes merge into it.
        tokens, start = [""], 0
        while start < size:
            if not candidate_lengths[start]:
                start -= len(tokens.pop())
                continue
            end = start + candidate_lengths[start]
            token = data[start:end]
            candidate_lengths[start] = prefix_lengths[token]
            is_compatible = lookup_pair(pair := f"{tokens[-1]}{_PARTING}{token}")
            if is_compatible or (is_compatible is None and self._check_pair(pair)):
                tokens.append(token)
                start = end
        return tokens[1:]

    def _check_pair(self, pair: str) -> bool:
        """Check whether running BPE merges on the pair's bytes reproduces the same tokens, and cache the result."""
        tokens = pair.removeprefix(_PARTING).split(_PARTING)
        get_rank = self._ranks.get
        parts = list("".join(tokens))
        ranks = [get_rank(left + right, inf) for left, right in pairwise(parts)]
        while (min_rank := min(ranks, default=inf)) < inf:
            merge_idx = ranks.index(min_rank)
            parts[merge_idx] += parts.pop(merge_idx + 1)
            del ranks[merge_idx]
            for i in range(max(merge_idx - 1, 0), min(merge_idx + 1, len(ranks))):
                ranks[i] = get_rank(parts[i] + parts[i + 1], inf)
        if len(self._pairs) >= MEMO_PAIRS:
            self._pairs.clear()
        return self._pairs.setdefault(pair, parts == tokens)
