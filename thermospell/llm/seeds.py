"""Extract hashed word n-grams (k-mers) as seeds and join each one to its first occurrence in the corpus.

Input DataFrames have one row per document: ``doc_id``, ``doc`` (a hash of id and text) and ``text`` as bytes.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, zeroifnull

from thermospell.llm.batches import (
    flatten_bytes,
    flatten_lists,
    find_run_bounds,
    slice_batches,
)
from thermospell.llm.buckets import (
    BUCKET_ROWS,
    estimate_bucket_count,
    pack_bucket_rows,
    map_buckets,
    unpack_bucket_rows,
)
from thermospell.llm.rows import find_hot_keys, with_salts
from thermospell.sources.storage import materialize

# Fraction of documents sampled to detect hot seeds. Affects only partitioning, not the results.
HOT_SEED_SAMPLE_FRACTION = 0.02
# An occurrence of a seed of ``length`` words, paired with that seed's first occurrence.
MATCH_DTYPE = np.dtype(
    [
        ("doc", "i8"),
        ("source", "i8"),
        ("start", "i4"),
        ("source_start", "i4"),
        ("length", "i4"),
        ("same_context", "?"),
    ]
)

_OCCURRENCE_DTYPE = np.dtype(
    [
        ("seed", "i8"),
        ("doc_id", "i8"),
        ("doc", "i8"),
        ("start", "i4"),
        ("context", "i4"),
        ("unnamed", "?"),
    ]
)
_OCCURRENCE_SCHEMA = (
    "seed bigint, doc_id bigint, doc bigint, start int, context int, unnamed boolean"
)
_OCCURRENCE_SORT_KEYS = ("unnamed", "doc_id", "doc", "start")

# Small enough for a slice's arrays to fit in the CPU cache.
_SLICE_BYTES = 256 * 1024
# Bytes of text whose seeds are bucketed in one batch.
_BUCKETED_BYTES = 8 * 1024 * 1024
# An odd multiplier and its inverse modulo 2**64.
_BASES = (0x9E37_79B9_7F4A_7C15, pow(0x9E37_79B9_7F4A_7C15, -1, 2**64))
# Byte translation table: whitespace maps to 0, NUL to the now unused space value, and A-Z to a-z.
_BYTE_VALUES = bytes(
    0 if bytes([byte]).isspace() else byte or ord(" ") for byte in range(256)
).lower()


def split_lowercase_words(text: bytes) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return text.lower().split()


class SpanHasher:
    """Computes the polynomial hash of any span of a numeric sequence in constant time."""

    def __init__(self) -> None:
        self._powers = self._inverses = np.ones(0, np.uint64)

    def over(
        self, values: np.ndarray
    ) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Return a function that hashes spans of ``values`` given their start and end offsets."""
        if len(values) > len(self._powers):
            self._powers, self._inverses = (
                np.full(len(values), base, np.uint64).cumprod() for base in _BASES
            )
        prefix_sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self._powers[: len(values)], out=prefix_sums[1:])

        def hash_spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            raw_hashes = (
                (prefix_sums[ends] - prefix_sums[starts])
                * self._inverses[starts]
                * np.uint64(_BASES[0])
            )
            # Without this mixing, a hash of hashes would be just another polynomial of the bytes.
            return (raw_hashes ^ raw_hashes >> 32) * np.uint64(_BASES[0])

        return hash_spans


class WordBatch:
    """The flattened words of a batch of documents, split as in ``split_lowercase_words``.

    The words of document n start at index ``firsts[n]``.
    """

    def __init__(self, rows: pa.RecordBatch, hasher: SpanHasher):
        data, offsets = flatten_bytes(rows["text"])
        data = np.frombuffer(
            np.insert(data, offsets, ord(" ")).tobytes().translate(_BYTE_VALUES),
            np.uint8,
        )
        starts, ends = np.flatnonzero(np.diff(data > 0)).reshape(-1, 2).T + 1
        self.rows = rows
        self.firsts = np.searchsorted(starts, offsets + np.arange(len(offsets)))
        self.text_of = np.repeat(np.arange(len(rows)), np.diff(self.firsts))
        self._hashes = hasher.over(hasher.over(data)(starts, ends))

    def left_from(self, starts: np.ndarray) -> np.ndarray:
        """Return the number of words from each start index to the end of its document."""
        return self.firsts[self.text_of[starts] + 1] - starts

    def hashes(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return self._hashes(starts, starts + lengths).view(np.int64)


# Selects seeds and returns their start indices, hashes and context checksums.
Seeder = Callable[[WordBatch], tuple[np.ndarray, np.ndarray, np.ndarray]]


def make_minimizer_seeder(seed_words: int, window: int) -> Seeder:
    """Build a seeder that selects the minimum-hash seeds of each sliding ``window``, so equal spans share seeds.

    A seed's context is the ``window`` words from its start, which extend at least to the next seed.
    """

    def select_seeds(words: WordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        positions = np.arange(words.firsts[-1])
        remaining = words.left_from(positions)
        seeds = words.hashes(positions, np.minimum(remaining, seed_words))
        minima = np.where(
            remaining >= window + seed_words - 1,
            _sliding_extreme(np.minimum, seeds, window),
            np.iinfo(np.int64).min,
        )
        starts = np.flatnonzero(
            seeds == _sliding_extreme(np.maximum, minima[::-1], window)[::-1]
        )
        return (
            starts,
            seeds[starts],
            words.hashes(starts, np.minimum(remaining[starts], window)),
        )

    return select_seeds


def make_dense_seeder(seed_words: int, block_words: int) -> Seeder:
    """Build a seeder that selects a seed at every position in a row's ``blocks``. Each seed is its own context."""

    def select_seeds(words: WordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        blocks, offsets = flatten_lists(words.rows["blocks"])
        row_indices = np.repeat(np.arange(len(words.rows)), np.diff(offsets))
        starts = np.add.outer(
            words.firsts[row_indices] + blocks * block_words, np.arange(block_words)
        )
        starts = starts[starts + seed_words <= words.firsts[row_indices + 1, None]]
        return starts, words.hashes(starts, seed_words), np.zeros_like(starts)

    return select_seeds


def find_repeated_seeds(
    texts: DataFrame,
    seeder: Seeder,
    seed_words: int,
    num_doc_buckets: int | None = None,
) -> tuple[DataFrame, int]:
    """Find all but the first occurrence of each seed of ``seed_words`` words shared by multiple documents.

    Returns ``MATCH_DTYPE`` records bucketed by document, and ``num_doc_buckets``, which is estimated from the input
    if not given. Each record holds ``doc`` and ``start``, the first occurrence's ``source`` and ``source_start``,
    and a ``same_context`` flag. The first occurrence is the one with the smallest id, nulls last. A seed with n
    occurrences therefore produces n - 1 records rather than all pairs.

    Seeds are shuffled once. Hot seeds are salted to avoid skew, and their partial first occurrences merged afterwards.
    """
    estimated_count, hot_seeds = _sample_seed_stats(texts, seeder)
    num_seed_buckets = estimate_bucket_count(texts.sparkSession, estimated_count)
    num_doc_buckets = num_doc_buckets or num_seed_buckets

    def bucket_by_seed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for occurrences in _iter_seed_occurrences(batches, seeder):
            yield pack_bucket_rows(
                occurrences,
                occurrences["seed"]
                ^ occurrences["doc"] * isin_sorted(occurrences["seed"], hot_seeds),
                num_seed_buckets,
            )

    def bucket_matches_by_doc(
        occurrences: np.ndarray, first_occurrences: np.ndarray
    ) -> pa.RecordBatch:
        matches = _matches(occurrences, first_occurrences, seed_words)
        return pack_bucket_rows(matches, matches["doc"], num_doc_buckets)

    def match_unsalted_seeds(occurrences: np.ndarray) -> Iterator[pa.RecordBatch]:
        is_salted = isin_sorted(occurrences["seed"], hot_seeds)
        salted = occurrences.compress(is_salted)
        matches = bucket_matches_by_doc(
            *_find_shared_occurrences(occurrences.compress(~is_salted))
        )
        for flag, batch in (
            (False, matches),
            (True, pack_bucket_rows(salted, salted["doc"], 1)),
        ):
            yield batch.append_column("is_split", pa.repeat(flag, len(batch)))

    bucket_rows = map_buckets(
        texts.mapInArrow(bucket_by_seed, BUCKET_ROWS),
        _OCCURRENCE_DTYPE,
        match_unsalted_seeds,
        f"{BUCKET_ROWS}, is_split boolean",
    )
    bucket_rows = materialize(bucket_rows, "shared-seeds")
    matched_rows = bucket_rows.filter(~col("is_split")).drop("is_split")
    salted_rows = bucket_rows.filter("is_split")
    if not len(hot_seeds):
        return matched_rows, num_doc_buckets
    global_firsts = _find_global_first_occurrences(salted_rows)

    def match_salted_seeds(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for occurrences in (
            unpack_bucket_rows(batch, _OCCURRENCE_DTYPE) for batch in batches
        ):
            yield bucket_matches_by_doc(
                occurrences,
                global_firsts.take(
                    np.searchsorted(global_firsts["seed"], occurrences["seed"])
                ),
            )

    return (
        matched_rows.unionByName(
            salted_rows.mapInArrow(match_salted_seeds, BUCKET_ROWS)
        ),
        num_doc_buckets,
    )


def isin_sorted(keys: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    """Return a mask of the ``keys`` found in ``sorted_keys``. A low-bit prefilter avoids most binary searches."""
    mask = (16 << len(sorted_keys).bit_length()) - 1
    prefilter = np.zeros(mask + 1, bool)
    prefilter[sorted_keys & mask] = True
    found = prefilter.take(keys & mask)
    candidates = np.flatnonzero(found)
    found[candidates] = (
        sorted_keys.take(np.searchsorted(sorted_keys, keys[candidates]), mode="clip")
        == keys[candidates]
    )
    return found


def _sample_seed_stats(texts: DataFrame, seeder: Seeder) -> tuple[float, np.ndarray]:
    """Return the estimated occurrence count and the sorted seeds to salt, whose number ``find_hot_keys`` bounds."""

    def extract_seeds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"seed": occurrences["seed"].copy()})
            for occurrences in _iter_seed_occurrences(batches, seeder)
        )

    sampled = texts.sample(HOT_SEED_SAMPLE_FRACTION, 0).mapInArrow(
        extract_seeds, "seed bigint"
    )
    counts = materialize(
        sampled.groupBy("seed").agg(
            (count("*") / HOT_SEED_SAMPLE_FRACTION).alias("n_rows")
        ),
        "seed-sample",
    )
    hot_seeds = with_salts(counts, find_hot_keys(counts, "seed"), "seed").filter(
        col("salts") > 1
    )
    (estimated_count,) = counts.agg(zeroifnull(F.sum("n_rows"))).first()
    return estimated_count, np.array(
        sorted(seed for (seed,) in hot_seeds.select("seed").collect()), np.int64
    )


def _find_global_first_occurrences(bucket_rows: DataFrame) -> np.ndarray:
    """Reduce the bucketed occurrences of hot seeds to the first occurrence of each, sorted by seed."""

    def find_first_per_batch(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for occurrences in (
            unpack_bucket_rows(batch, _OCCURRENCE_DTYPE) for batch in batches
        ):
            occurrences = occurrences.take(np.argsort(occurrences["seed"]))
            first_occurrences = _first_occurrence_per_run(
                occurrences, find_run_bounds(occurrences["seed"])
            )
            yield pa.record_batch(
                {
                    name: first_occurrences[name].copy()
                    for name in _OCCURRENCE_DTYPE.names
                }
            )

    first_occurrence = F.min(struct(*_OCCURRENCE_SORT_KEYS, "context")).alias("first")
    global_firsts = (
        bucket_rows.mapInArrow(find_first_per_batch, _OCCURRENCE_SCHEMA)
        .groupBy("seed")
        .agg(first_occurrence)
        .select("seed", "first.*")
    )
    return np.array(
        sorted(map(tuple, global_firsts.select(*_OCCURRENCE_DTYPE.names).collect())),
        _OCCURRENCE_DTYPE,
    )


def _first_occurrence_per_run(
    occurrences: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return the first occurrence, by ``_OCCURRENCE_SORT_KEYS``, in each run delimited by ``bounds``."""
    candidates = np.arange(len(occurrences))
    run_ids = np.arange(len(bounds) - 1).repeat(np.diff(bounds))
    for sort_key in _OCCURRENCE_SORT_KEYS:
        values = occurrences[sort_key][candidates]
        candidates = candidates[
            values == np.minimum.reduceat(values, bounds[:-1]).repeat(np.diff(bounds))
        ]
        bounds = find_run_bounds(run_ids[candidates])
    return occurrences.take(candidates[bounds[:-1]])


def _find_shared_occurrences(occurrences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the occurrences of seeds found in multiple documents, and an aligned array of their first occurrences."""
    order = np.argsort(occurrences["seed"])
    bounds = find_run_bounds(occurrences["seed"][order])
    docs = occurrences["doc"][order]
    is_shared = np.minimum.reduceat(docs, bounds[:-1]) != np.maximum.reduceat(
        docs, bounds[:-1]
    )
    occurrences = occurrences.take(order[is_shared.repeat(np.diff(bounds))])
    bounds = find_run_bounds(occurrences["seed"])
    return occurrences, _first_occurrence_per_run(occurrences, bounds).repeat(
        np.diff(bounds)
    )


def _matches(
    occurrences: np.ndarray, first_occurrences: np.ndarray, seed_words: int
) -> np.ndarray:
    matches = np.empty(len(occurrences), MATCH_DTYPE)
    matches["doc"], matches["start"], matches["length"] = (
        occurrences["doc"],
        occurrences["start"],
        seed_words,
    )
    matches["source"], matches["source_start"] = (
        first_occurrences["doc"],
        first_occurrences["start"],
    )
    matches["same_context"] = occurrences["context"] == first_occurrences["context"]
    return matches.compress(
        (occurrences["doc"] != first_occurrences["doc"])
        | (occurrences["start"] != first_occurrences["start"])
    )


def _sliding_extreme(reducer: np.ufunc, values: np.ndarray, window: int) -> np.ndarray:
    """Compute the min or max over a forward sliding ``window``, doubling the covered width on each pass."""
    values, width = values.copy(), 1
    while (step := min(width, window - width)) > 0:
        values[:-step] = reducer(values[:-step], values[step:])
        width += step
    return values


def _iter_seed_occurrences(
    batches: Iterable[pa.RecordBatch], seeder: Seeder
) -> Iterator[np.ndarray]:
    """Yield the seed occurrences for each batch of documents."""

    def extract_occurrences(words: WordBatch) -> np.ndarray:
        starts, seeds, contexts = seeder(words)
        occurrences = np.empty(len(starts), _OCCURRENCE_DTYPE)
        row_indices = words.text_of[starts]
        doc_ids = words.rows["doc_id"]
        occurrences["seed"], occurrences["context"], occurrences["start"] = (
            seeds,
            contexts >> 32,
            starts - words.firsts[row_indices],
        )
        for name, column in (
            ("unnamed", doc_ids.is_null()),
            ("doc_id", doc_ids.fill_null(0)),
            ("doc", words.rows["doc"]),
        ):
            occurrences[name] = column.to_numpy(zero_copy_only=False)[row_indices]
        return occurrences

    hasher = SpanHasher()
    for batch in slice_batches(batches, "text", _BUCKETED_BYTES):
        yield np.concatenate(
            [
                extract_occurrences(WordBatch(rows, hasher))
                for rows in slice_batches([batch], "text", _SLICE_BYTES)
            ]
        )
