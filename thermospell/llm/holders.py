"""Search all occurrences of a seed for passages that aligning with its first occurrence misses.

A seed is *uncovered* (``is_open``) if any of its words lies outside every known passage. Its context is then compared
with the contexts of its earlier occurrences, in order, until one yields a passage. Only occurrences that cannot be the
earliest match are pruned: those after the seed's last uncovered occurrence, and those with the same context as an
earlier one. Exact duplicates therefore add no cost, but a phrase that is uncovered in n distinct contexts costs up to
n * n / 2 comparisons. A bigram overlap filter resolves most of them.

The contexts of all shared seeds are many times the size of the corpus, and the ratio grows with it. Each text is
therefore stored once, and contexts are extracted and compared in *passes*, each over a subset of seeds that fits on disk.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    inline,
    isnull,
    least,
    length,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from thermospell.llm.batches import (
    flatten_bytes,
    flatten_lists,
    make_list_array,
    lengths_to_offsets,
    find_run_bounds,
    slice_batches,
    rebatch_by_key,
)
from thermospell.llm.code_sets import CODE_BITS, TILE_SETS, CodeSets
from thermospell.llm.flanks import TOLERANCE, FlankAligner
from thermospell.llm.seeds import SpanHasher, WordBatch, isin_sorted
from thermospell.operators.joins import lookup_join, checkpoint_with_join_hint
from thermospell.sources.storage import (
    materialize,
    new_scratch_path,
    temporary_folder,
    write_table,
)

# A seed's occurrences, and separately its uncovered ones, are split into parts of about this size; a group pairs one of each.
PART_HOLDERS = 10_000
# Approximate uncompressed shuffle bytes per pass for each byte of text; a small corpus needs only one pass.
PASS_BYTES_PER_BYTE = 1.5
MIN_PASS_BYTES = 128 * 1024 * 1024

# A seed entry is a bit-packed integer: the key (leading bits of the seed hash), the previous word's hash, and two flags.
_KEY_SHIFT = 26
_FLAG_BITS = 2
_IS_OPEN = 1
_OPENS_RUN = 2
_BUCKETS_PER_PARTITION = 16
_TASK_BYTES = 128 * 1024 * 1024
_SLICE_BYTES = 512 * 1024
_BLOCK_ROWS = 1024
_COUNTED_ROWS = 4096
_SIFTED_PAIRS = 2048
_ALIGNED_PAIRS = 32_768
_MIXER = np.uint16(40_503)
_ENTRIES = "bucket bigint, pack bigint, entries array<bigint>"
_PLACE = "struct<seed bigint, start int, is_open boolean, context bigint>"
_HOLDERS = f"doc_id bigint, doc bigint, codes binary, places array<{_PLACE}>"
_SURROUNDINGS = "group bigint, start int, asks boolean, offers boolean, doc_id bigint, doc bigint, words binary"
# Size of a context row, excluding its words.
_ROW_BYTES = 64
_MATCHES = "doc bigint, start int, source_id bigint, source bigint, source_start int"


def match_uncovered_seeds(texts: DataFrame, aligner: FlankAligner) -> DataFrame:
    """Match uncovered seeds (``doc``, ``start``) to an earlier occurrence (``source``, ``source_start``) sharing a passage.

    ``texts`` has ``doc_id``, ``doc``, ``text`` and the known ``passages``. Uncovered seeds that are consecutive in
    every text containing them are represented by the first one.
    """
    spark = texts.sparkSession
    scratch_dir = new_scratch_path(spark, "seed-holders")
    with temporary_folder(spark, "places") as occurrences_dir:
        with temporary_folder(spark, "packs"):
            packed_texts = materialize(_assign_packs(texts), "texts")
            (text_bytes,) = packed_texts.agg(zeroifnull(F.sum("size"))).first()
            candidate_keys = materialize(
                _find_candidate_keys(packed_texts, aligner, text_bytes), "wanted-keys"
            )
            by_pack = packed_texts.groupBy("pack").cogroup(
                candidate_keys.groupBy("pack")
            )
            candidate_docs = by_pack.applyInArrow(
                lambda pack, keys: _find_texts_with_keys(pack, keys, aligner), _HOLDERS
            )
            candidate_docs = write_table(candidate_docs, occurrences_dir, "holders")
        assignments = _assign_comparison_groups(
            materialize(_select_candidate_occurrences(candidate_docs), "needed")
        )
        assignments = assignments.groupBy("doc").agg(
            collect_list(struct("group", "start", "asks", "offers")).alias("seats")
        )
        assigned_docs = write_table(
            candidate_docs.drop("places").join(assignments.hint("merge"), "doc"),
            scratch_dir,
            "rows",
        )

    (n_rows,) = assigned_docs.agg(zeroifnull(F.sum(F.size("seats.asks")))).first()
    context_bytes = n_rows * (_ROW_BYTES + 2 * (aligner.seed_words + 2 * aligner.reach))
    passes = max(
        ceil(context_bytes / max(PASS_BYTES_PER_BYTE * text_bytes, MIN_PASS_BYTES)), 1
    )
    matches = []
    for pass_idx in range(passes):
        groups = assigned_docs.mapInArrow(
            partial(
                _extract_seed_contexts, aligner=aligner, number=pass_idx, passes=passes
            ),
            _SURROUNDINGS,
        )
        matches.append(
            materialize(_matches(groups, aligner, context_bytes / passes), "matches")
        )
    matches = reduce(DataFrame.unionByName, matches).groupBy("doc", "start")
    earliest = F.min(
        struct(isnull("source_id"), "source_id", "source", "source_start")
    ).alias("first")
    return matches.agg(earliest).select(
        "doc", "start", "first.source", "first.source_start"
    )


def _select_candidate_occurrences(candidate_docs: DataFrame) -> DataFrame:
    """Select uncovered occurrences of seeds shared across texts, and covered ones that could be their earliest match."""
    rank = coalesce("doc_id", lit(2**63 - 1))
    occurrences = candidate_docs.select("doc_id", "doc", inline("places"))
    last_uncovered = F.max(when(col("is_open"), rank))
    is_shared = F.min("doc") != F.max("doc")
    query_seeds = (
        occurrences.groupBy("seed")
        .agg(when(is_shared, last_uncovered).alias("last_open"))
        .dropna()
    )
    occurrences = lookup_join(occurrences, query_seeds, ["seed"], ["doc"]).filter(
        rank <= col("last_open")
    )
    earliest = F.min(struct(isnull("doc_id"), "doc_id", "doc", "start")).alias("first")
    dedup_key = when(col("is_open"), xxhash64("doc", "start")).otherwise(col("context"))
    return (
        occurrences.groupBy("seed", "is_open", dedup_key)
        .agg(earliest)
        .select("seed", "is_open", "first.doc", "first.start")
    )


def _assign_comparison_groups(places: DataFrame) -> DataFrame:
    """Return a row per occurrence and ``group``, flagged as a source (``offers``), a query (``asks``) or both."""
    counts = {"source_parts": F.count("*"), "open_parts": count_if("is_open")}
    part_counts = places.groupBy("seed").agg(
        *(F.ceil(count / PART_HOLDERS).alias(name) for name, count in counts.items())
    )
    source_parts, query_parts, is_uncovered, step = map(
        col, (*counts, "is_open", "turn")
    )
    places = places.join(
        checkpoint_with_join_hint(part_counts.filter(source_parts > 1)), "seed", "left"
    ).fillna(1, list(counts))
    # Replicate each occurrence to all query parts as a source and, if uncovered, to the other source parts as a query.
    steps = sequence(1 - query_parts, when(is_uncovered, source_parts - 1).otherwise(0))
    query_part = pmod(F.hash("doc", "start") + least(step, lit(0)), query_parts)
    source_part = pmod(F.hash("start", "doc") + greatest(step, lit(0)), source_parts)
    group_columns = {
        "group": xxhash64("seed", query_part, source_part),
        "asks": is_uncovered & (step >= 0),
        "offers": step <= 0,
    }
    return (
        places.withColumn("turn", explode(steps))
        .withColumns(group_columns)
        .select("doc", "start", *group_columns)
    )


def _matches(groups: DataFrame, aligner: FlankAligner, size: float) -> DataFrame:
    groups = _repartition_by_size(groups, "group", size).sortWithinPartitions(
        "group", asc_nulls_last("doc_id"), "doc", "start"
    )
    return groups.mapInArrow(partial(_find_earliest_matches, aligner=aligner), _MATCHES)


def _repartition_by_size(df: DataFrame, key: str, size: float) -> DataFrame:
    """Repartition about ``size`` bytes of rows by ``key``, into enough partitions to sort without spilling to disk."""
    n_partitions = ceil(size / _TASK_BYTES)
    default_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.repartition(n_partitions, key)
        if n_partitions > default_partitions
        else df.repartition(key)
    )


def _assign_packs(texts: DataFrame) -> DataFrame:
    """Add each text's ``size`` and a ``pack`` id shared by a few megabytes of adjacent texts."""

    def add_pack_id(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            yield batch.append_column("pack", pa.repeat(batch["doc"][0], len(batch)))

    return texts.mapInArrow(
        add_pack_id, texts.withColumn("pack", col("doc")).schema
    ).withColumn("size", length("text"))


def _iter_word_batches(
    batches: Iterable[pa.RecordBatch], hasher: SpanHasher
) -> Iterator[WordBatch]:
    return (
        WordBatch(batch, hasher)
        for batch in slice_batches(batches, "text", _SLICE_BYTES)
    )


def _find_seed_starts(words: WordBatch, seed_words: int) -> np.ndarray:
    return np.flatnonzero(words.left_from(np.arange(words.firsts[-1])) >= seed_words)


def _uncovered_seed_mask(
    words: WordBatch, starts: np.ndarray, seed_words: int
) -> np.ndarray:
    passages = words.rows["passages"]
    is_uncovered = np.ones(words.firsts[-1], bool)
    text_offsets = np.repeat(
        words.firsts[:-1], passages.value_lengths().fill_null(0).to_numpy()
    )
    for start, end in zip(
        *(
            text_offsets + passages.flatten().field(name).to_numpy()
            for name in ("start", "end")
        )
    ):
        is_uncovered[start:end] = False
    uncovered_prefix_sum = np.insert(np.cumsum(is_uncovered), 0, 0)
    return uncovered_prefix_sum[starts + seed_words] > uncovered_prefix_sum[starts]


def _find_candidate_keys(
    packed_texts: DataFrame, aligner: FlankAligner, text_bytes: int
) -> DataFrame:
    """Find the ``keys`` of shared uncovered seeds that start an uncovered run or whose preceding word varies.

    There is an entry for nearly every word of the corpus, so entries are shuffled as arrays, by bucket. Keys are
    returned per originating ``pack``, which avoids ever creating a row per word.
    """
    n_buckets = _BUCKETS_PER_PARTITION * int(
        packed_texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )

    def bucket_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        for batch in filter(len, batches):
            for start, end in pairwise(find_run_bounds(batch["pack"].to_numpy())):
                word_batches = _iter_word_batches(
                    [batch.slice(start, end - start)], hasher
                )
                entries = np.sort(
                    np.concatenate(
                        [_encode_seed_entries(words, aligner) for words in word_batches]
                    )
                )
                # Two copies of an entry are enough to detect a repeat; drop the rest so frequent seeds do not skew buckets.
                entries = np.concatenate(
                    [entries[:2], entries[2:][entries[2:] != entries[:-2]]]
                )
                bucket = ((entries >> _KEY_SHIFT) % n_buckets).astype(
                    np.min_scalar_type(n_buckets)
                )
                order = np.argsort(bucket, kind="stable")
                bounds = find_run_bounds(bucket[order])
                yield pa.record_batch(
                    {
                        "bucket": bucket[order[bounds[:-1]]].astype(np.int64),
                        "pack": pa.repeat(batch["pack"][start], len(bounds) - 1),
                        "entries": make_list_array(bounds, entries[order]),
                    }
                )

    def select_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "bucket"):
            input_entries, offsets = flatten_lists(batch["entries"])
            entries = np.sort(input_entries)
            bounds = find_run_bounds(entries >> _KEY_SHIFT)
            first_idx, last_idx = bounds[:-1], bounds[1:] - 1
            flags = np.bitwise_or.reduceat(entries, first_idx)
            prev_word_differs = (
                entries[first_idx] >> _FLAG_BITS != entries[last_idx] >> _FLAG_BITS
            )
            is_candidate = (last_idx > first_idx) & (
                flags & np.where(prev_word_differs, _IS_OPEN, _OPENS_RUN) > 0
            )
            selected = np.flatnonzero(
                isin_sorted(
                    input_entries >> _KEY_SHIFT,
                    entries[first_idx[is_candidate]] >> _KEY_SHIFT,
                )
            )
            offsets = np.searchsorted(selected, offsets)
            keys_by_pack = {
                "pack": batch["pack"],
                "keys": make_list_array(offsets, input_entries[selected] >> _KEY_SHIFT),
            }
            yield pa.record_batch(keys_by_pack).filter(np.diff(offsets) > 0)

    texts = packed_texts.select("pack", "text", "passages")
    bucketed_entries = _repartition_by_size(
        texts.mapInArrow(bucket_entries, _ENTRIES), "bucket", 2 * text_bytes
    )
    return bucketed_entries.sortWithinPartitions("bucket").mapInArrow(
        select_keys, "pack bigint, keys array<bigint>"
    )


def _encode_seed_entries(words: WordBatch, aligner: FlankAligner) -> np.ndarray:
    starts = _find_seed_starts(words, aligner.seed_words)
    is_uncovered = _uncovered_seed_mask(words, starts, aligner.seed_words)
    has_prev_word = starts > words.firsts[words.text_of[starts]]
    follows_uncovered = (
        has_prev_word & np.roll(is_uncovered, 1) & (np.roll(starts, 1) == starts - 1)
    )
    prev_word_bits = (
        np.where(has_prev_word, words.hashes(starts - has_prev_word, 1) >> 32, 0)
        << _FLAG_BITS
        & (1 << _KEY_SHIFT) - 1
    )
    flags = is_uncovered * _IS_OPEN | (is_uncovered & ~follows_uncovered) * _OPENS_RUN
    return (
        words.hashes(starts, aligner.seed_words) >> _KEY_SHIFT << _KEY_SHIFT
        | prev_word_bits
        | flags
    )


def _find_texts_with_keys(
    texts: pa.Table, candidate_keys: pa.Table, aligner: FlankAligner
) -> pa.Table:
    """Return a pack's texts that contain candidate keys, with two-byte word ``codes`` and the matching seed occurrences."""
    keys = np.sort(candidate_keys["keys"].combine_chunks().flatten().to_numpy())
    word_batches = _iter_word_batches(texts.to_batches(), SpanHasher())
    return pa.Table.from_batches(
        [_extract_matching_seeds(words, keys, aligner) for words in word_batches]
    )


def _extract_matching_seeds(
    words: WordBatch, keys: np.ndarray, aligner: FlankAligner
) -> pa.RecordBatch:
    hashes = words.hashes(np.arange(words.firsts[-1]), 1)
    codes = np.maximum((hashes >> 48).astype(np.uint16), 1)
    starts = _find_seed_starts(words, aligner.seed_words)
    starts = starts[
        isin_sorted(words.hashes(starts, aligner.seed_words) >> _KEY_SHIFT, keys)
    ]
    lengths = np.diff(words.firsts)
    starts = starts[
        lengths[words.text_of[starts]]
        >= aligner.min_words * aligner.min_similarity - TOLERANCE
    ]
    # A passage overlapping a short run of one repeated word includes an end of the run, so interior seeds need no query.
    run_bounds = find_run_bounds(hashes, words.text_of)
    run_idx = np.searchsorted(run_bounds, starts, "right")
    is_inside_run = (run_bounds[run_idx - 1] < starts) & (
        starts + aligner.seed_words < run_bounds[run_idx]
    )
    run_ends = np.where(
        is_inside_run,
        [run_bounds[run_idx - 1], run_bounds[run_idx] - aligner.seed_words],
        starts,
    )
    ends_are_queries = _uncovered_seed_mask(words, run_ends, aligner.seed_words).all(
        axis=0
    ) & (np.diff(run_bounds)[run_idx - 1] < aligner.min_words)
    is_uncovered = _uncovered_seed_mask(words, starts, aligner.seed_words) & ~(
        is_inside_run & ends_are_queries
    )
    is_uncovered &= lengths[words.text_of[starts]] >= aligner.min_words
    starts_in_text = starts - words.firsts[words.text_of[starts]]
    left_width = np.minimum(starts_in_text, aligner.reach)
    width = left_width + np.minimum(
        words.left_from(starts), aligner.seed_words + aligner.reach
    )
    occurrences = {
        "seed": words.hashes(starts, aligner.seed_words),
        "start": starts_in_text.astype(np.int32),
        "is_open": is_uncovered,
        "context": np.where(
            is_uncovered, 0, words.hashes(starts - left_width, width) ^ left_width
        ),
    }
    offsets = np.searchsorted(starts, words.firsts)
    buffers = [
        None,
        pa.py_buffer((codes.itemsize * words.firsts).astype(np.int32)),
        pa.py_buffer(codes),
    ]
    columns = {
        "doc_id": words.rows["doc_id"],
        "doc": words.rows["doc"],
        "codes": pa.Array.from_buffers(pa.binary(), len(words.rows), buffers),
        "places": make_list_array(
            offsets, pa.record_batch(occurrences).to_struct_array()
        ),
    }
    return pa.record_batch(columns).filter(np.diff(offsets) > 0)


def _extract_seed_contexts(
    batches: Iterable[pa.RecordBatch], aligner: FlankAligner, number: int, passes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the group assignments of pass ``number``, with seed and flanks as two-byte codes, zero-padded past the text."""
    width = aligner.seed_words + 2 * aligner.reach
    for batch in slice_batches(batches, "codes"):
        data, byte_offsets = flatten_bytes(batch["codes"])
        word_offsets = byte_offsets // 2
        padded = np.insert(data.view(np.uint16), word_offsets.repeat(aligner.reach), 0)
        windows = np.lib.stride_tricks.sliding_window_view(padded, width)
        assignments, text_idx = pa.RecordBatch.from_struct_array(
            batch["seats"].flatten()
        ), np.arange(len(batch))
        text_idx = text_idx.repeat(batch["seats"].value_lengths().to_numpy())
        starts = assignments["start"].to_numpy()
        selected = np.flatnonzero(assignments["group"].to_numpy() % passes == number)
        for block in _iter_block_slices(len(selected)):
            assignment_idx = selected[block]
            rows = text_idx[assignment_idx]
            contexts = windows[
                word_offsets[rows] + rows * aligner.reach + starts[assignment_idx]
            ]
            packed = pa.Array.from_buffers(
                pa.binary(contexts[0].nbytes), len(rows), [None, pa.py_buffer(contexts)]
            )
            yield pa.record_batch(
                {
                    **{
                        name: assignments[name].take(assignment_idx)
                        for name in assignments.column_names
                    },
                    "doc_id": batch["doc_id"].take(rows),
                    "doc": batch["doc"].take(rows),
                    "words": packed.cast(pa.binary()),
                }
            )


def _iter_block_slices(count: int, size: int = _BLOCK_ROWS) -> Iterator[slice]:
    return (slice(start, min(start + size, count)) for start in range(0, count, size))


def _find_earliest_matches(
    batches: Iterable[pa.RecordBatch], aligner: FlankAligner
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "group"):
        groups, docs, starts = (
            batch[name].to_numpy() for name in ("group", "doc", "start")
        )
        words = flatten_bytes(batch["words"])[0].view(np.uint16).reshape(len(batch), -1)
        is_query, is_source = (
            batch[name].to_numpy(zero_copy_only=False) for name in ("asks", "offers")
        )
        # A row's earlier occurrences are the sources between the start of its group and the first row of its own text.
        run_bounds = find_run_bounds(groups), find_run_bounds(groups, docs)
        lows, highs = (
            lengths_to_offsets(is_source)[bounds[:-1]].repeat(np.diff(bounds))
            for bounds in run_bounds
        )
        is_pending = is_query & (lows < highs)
        candidate_pairs = _iter_candidate_pairs(
            words, is_source, lows, highs, is_pending, aligner
        )
        for pairs in _coalesce_arrays(candidate_pairs, _ALIGNED_PAIRS):
            for query_idx, source_idx in _select_earliest_aligned_pairs(
                words, *_filter_by_word_overlap(words, *pairs, aligner), aligner
            ):
                is_pending[query_idx] = False
                source_columns = {
                    "source_id": batch["doc_id"].take(source_idx),
                    "source": docs[source_idx],
                }
                yield pa.record_batch(
                    {
                        "doc": docs[query_idx],
                        "start": starts[query_idx],
                        **source_columns,
                        "source_start": starts[source_idx],
                    }
                )


def _coalesce_arrays(chunks: Iterable[tuple], size: int) -> Iterator[list[np.ndarray]]:
    """Concatenate tuples of arrays along the last axis, flushing at ``size`` or more entries and at the end of input."""
    buffer, count = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        count += len(chunk[0])
        if count >= size:
            yield [np.concatenate(arrays, axis=-1) for arrays in zip(*buffer)]
            buffer, count = [], 0
    if count:
        yield [np.concatenate(arrays, axis=-1) for arrays in zip(*buffer)]


def _encode_flanks(
    words: np.ndarray, reach: int, of_pairs: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return short codes for flank words or bigrams by row, side and distance, and a mask of repeats of the seed's end word.

    Codes include the side and each repeat's ordinal, so a short run of one word does not appear to contain a longer one.
    """
    outward_words = np.stack([words[:, reach::-1], words[:, -reach - 1 :]], axis=1)
    is_end_word = outward_words == outward_words[..., :1]
    codes = outward_words[..., 1:].copy()
    is_repeat = is_end_word[..., 1:]
    if of_pairs:
        codes += outward_words[..., :-1] * _MIXER
        is_repeat = is_repeat & is_end_word[..., :-1]
    repeat_idx = np.flatnonzero(is_repeat)
    flank_bounds = find_run_bounds(repeat_idx // reach)
    ordinals = np.arange(1, len(repeat_idx) + 1) - flank_bounds[:-1].repeat(
        np.diff(flank_bounds)
    )
    codes.ravel()[repeat_idx] += ordinals.astype(np.uint16) * _MIXER
    codes[:, 1] *= _MIXER
    codes >>= 16 - CODE_BITS
    codes |= codes == 0
    codes *= outward_words[..., 1:] > 0
    return codes, is_repeat


def _iter_candidate_pairs(
    words: np.ndarray,
    offers: np.ndarray,
    lows: np.ndarray,
    highs: np.ndarray,
    is_pending: np.ndarray,
    aligner: FlankAligner,
) -> Iterator[tuple]:
    """Run ``_find_pairs_by_bigram_overlap`` on a few whole groups at a time, so their tables stay in the CPU cache."""
    for start, end in pairwise(find_run_bounds(lows // _BLOCK_ROWS)):
        rows = slice(start, end)
        source_args = (
            np.flatnonzero(offers[rows]),
            lows[rows] - lows[start],
            highs[rows] - lows[start],
        )
        for query_idx, source_idx in _find_pairs_by_bigram_overlap(
            words[rows], *source_args, is_pending[rows], aligner
        ):
            yield start + query_idx, start + source_idx


def _find_pairs_by_bigram_overlap(
    words: np.ndarray,
    source_rows: np.ndarray,
    lows: np.ndarray,
    highs: np.ndarray,
    is_pending: np.ndarray,
    aligner: FlankAligner,
) -> Iterator[tuple]:
    """Pair each pending query row with the ``source_rows`` in its range ``[low, high)`` that share enough bigrams.

    Sources are scanned tile by tile, so each query sees its sources in order.
    """
    # An edit breaks at most two bigrams, so a passage retains at least this many in addition to the seed's.
    min_shared_bigrams = max(
        ceil(
            aligner.min_words * (2 * aligner.min_similarity - 1)
            - aligner.seed_words
            - TOLERANCE
        ),
        0,
    )
    bigrams, _ = _encode_flanks(words, aligner.reach, of_pairs=True)
    source_sets = CodeSets(bigrams[source_rows])
    pending_rows = np.flatnonzero(is_pending)
    codes_by_position = bigrams.reshape(len(bigrams), -1).T.copy()
    first_tiles = lows[pending_rows] // TILE_SETS
    n_tiles = (highs[pending_rows] - 1) // TILE_SETS + 1 - first_tiles
    rows = pending_rows.repeat(n_tiles)
    tiles = np.arange(len(rows)) + (
        first_tiles - lengths_to_offsets(n_tiles)[:-1]
    ).repeat(n_tiles)
    order = np.argsort(tiles, kind="stable")
    for block in _iter_block_slices(len(order), _COUNTED_ROWS):
        selected = order[block][is_pending[rows[order[block]]]]
        query_idx = rows[selected]
        hit_idx, source_idx = source_sets.holding(
            min_shared_bigrams,
            (codes.take(query_idx) for codes in codes_by_position),
            tiles[selected],
        )
        is_earlier = (lows[query_idx[hit_idx]] <= source_idx) & (
            source_idx < highs[query_idx[hit_idx]]
        )
        yield query_idx[hit_idx[is_earlier]], source_rows[source_idx[is_earlier]]


def _filter_by_word_overlap(
    words: np.ndarray,
    query_idx: np.ndarray,
    source_idx: np.ndarray,
    aligner: FlankAligner,
) -> tuple:
    """Keep the row pairs of ``words`` whose source contains enough of the query's words to form a passage."""
    (query_rows, query_inverse), (source_rows, source_inverse) = (
        np.unique(side, return_inverse=True) for side in (query_idx, source_idx)
    )
    unigrams, is_repeat = _encode_flanks(
        words[query_rows], aligner.reach, of_pairs=False
    )
    source_sets = CodeSets(
        _encode_flanks(words[source_rows], aligner.reach, of_pairs=False)[0]
    )
    is_candidate = np.empty(len(query_idx), bool)
    is_repeat = is_repeat.T.copy().view(np.uint8)
    for block in _iter_block_slices(len(query_idx), _SIFTED_PAIRS):
        in_source = source_sets.hold(
            unigrams, query_inverse[block], source_inverse[block]
        )
        is_candidate[block] = aligner.have_enough_words(
            in_source, in_source | is_repeat.take(query_inverse[block], axis=2)
        )
    return query_idx[is_candidate], source_idx[is_candidate]


def _select_earliest_aligned_pairs(
    words: np.ndarray,
    query_idx: np.ndarray,
    source_idx: np.ndarray,
    aligner: FlankAligner,
) -> Iterator[tuple]:
    """Given row pairs of ``words``, yield each query with the earliest source that shares a passage with it."""
    order = np.lexsort((source_idx, query_idx))
    bounds = find_run_bounds(query_idx[order])
    # Try every query's first source before any second source, since a query stops at its first match.
    pending = order[
        np.argsort(
            np.arange(len(query_idx)) - bounds[:-1].repeat(np.diff(bounds)),
            kind="stable",
        )
    ]
    while len(pending):
        block = pending[:_BLOCK_ROWS]
        pending = pending[_BLOCK_ROWS:]
        matches = block[
            aligner.share_passages(words[query_idx[block]], words[source_idx[block]])
        ]
        matched_queries, first_idx = np.unique(query_idx[matches], return_index=True)
        pending = pending[~np.isin(query_idx[pending], matched_queries)]
        if len(matches):
            yield matched_queries, source_idx[matches[first_idx]]
