"""Substring deduplication: detect passages that are exact or near duplicates of text in an earlier document.

1. *Seed.* Sample short seeds (minimizers) from each text and join each shared seed to its first occurrence.
2. *Fill gaps.* The first occurrence may be an incidental match that masks the passage's true source. When every seed
   in a passage-length window is repeated but no single source is known to contain the whole window, use the window
   itself as a seed, both in this text and at the matched source positions. This ensures no exact duplicate is missed.
3. *Chain.* Link the matches between two texts into collinear chains, with a gap penalty.
4. *Align.* Join each chain to the surrounding source excerpt and align it with the text at word level.
5. *Search uncovered seeds.* Check each seed not yet in a passage against all earlier occurrences; see ``holders``.

Steps 1-4 are linear in corpus size: each match belongs to one chain, and matches are shuffled in buckets.
Step 5 uses all seeds without sampling, so one intact seed is enough to find an edited passage.
"""

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise, takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode_outer,
    inline,
    isnull,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from thermospell.llm.batches import (
    make_rowwise_arrow_udf,
    configure_arrow_batch_size,
    find_run_bounds,
    to_utf8_bytes,
)
from thermospell.llm.buckets import map_buckets
from thermospell.llm.chaining import (
    Alignment,
    Anchor,
    align_chain,
    find_collinear_chains,
)
from thermospell.llm.flanks import FlankAligner
from thermospell.llm.holders import match_uncovered_seeds
from thermospell.llm.rows import find_hot_keys, salted_join
from thermospell.llm.seeds import (
    MATCH_DTYPE,
    make_dense_seeder,
    make_minimizer_seeder,
    find_repeated_seeds,
    split_lowercase_words,
)
from thermospell.operators.joins import checkpoint_with_join_hint
from thermospell.sources.storage import (
    checkpoint,
    materialize,
    new_scratch_path,
    sparing_disk,
    temporary_folder,
    write_table,
)

PASSAGES_TYPE = "array<struct<source_id bigint, start int, end int, source_start int, source_end int, similarity double>>"

# Window start positions are requested in blocks, so the requests per text are bounded by its length.
_BLOCK_WORDS = 4


@dataclass(frozen=True)
class PassageRules:
    """Match thresholds and seed density for repeated passage detection.

    Similarity is 1 minus the word edits per word. A passage must share ``seed_words`` consecutive words with its
    source; longer seeds reduce work when the corpus is large enough to contain most 5-grams. The fast first pass
    samples one seed per ``window``. A chain can bridge up to ``max_gap`` words without a seed.
    """

    min_words: int = 50
    min_similarity: float = 0.8
    seed_words: int = 5
    window: int = 12
    max_gap: int = 64

    def __post_init__(self) -> None:
        if (
            min(self.seed_words, self.window) < 1
            or self.seed_words + self.window - 1 > self.min_words
        ):
            raise ValueError("a passage of min_words must hold a whole window of seeds")
        if not 0.5 < self.min_similarity <= 1 or self.max_gap < self.window:
            raise ValueError(
                "min_similarity must be above 0.5 and at most 1, and max_gap at least the window"
            )

    def min_span(self) -> int:
        """Return the minimum number of words a chain must span to qualify for alignment."""
        return min(self.min_words // 3, self.min_words - 2 * self.window)


class _MatchSegment(NamedTuple):
    """Closely spaced matches from ``start`` to ``last`` (inclusive) with the same source and relative offset."""

    start: int
    last: int
    source: int
    source_start: int
    same_context: bool


class _Passage(NamedTuple):
    source_id: int | None
    start: int
    end: int
    source_start: int
    source_end: int
    similarity: float


def find_repeated_passages(
    docs: DataFrame,
    rules: PassageRules = PassageRules(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per passage repeated from an earlier document (one with a smaller id).

    The output has ``doc_id``, ``source_id``, the zero-based word spans ``start`` to ``end`` and ``source_start`` to
    ``source_end``, and their ``similarity``. Passages from different sources may overlap. Words are split on ASCII
    whitespace, and ASCII letters are compared case-insensitively. Repeats within a single text are ignored.

    Null and empty texts have no passages, and long texts are not truncated. Null ids sort last; different texts
    with the same id are ordered by hash. Rows with the same id and text count as one document. Empty input
    produces empty output.
    """
    return _find_passages_by_doc(
        _prepare_texts(docs, id_column, text_column), rules
    ).select("doc_id", inline("passages"))


def remove_repeated_passages(
    docs: DataFrame,
    rules: PassageRules = PassageRules(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove the passages detected by ``find_repeated_passages``, keeping only the first occurrence of each.

    Returns ``doc_id``, the remaining ``text``, ``n_words``, ``removed_words`` and ``passages`` for every input row.
    The text is otherwise unchanged, except that null becomes an empty string. Duplicate rows get identical results.
    """
    texts = _prepare_texts(docs, id_column, text_column)
    doc_passages = checkpoint_with_join_hint(
        _find_passages_by_doc(texts, rules).drop("doc_id")
    )
    passages = coalesce("passages", array().cast(PASSAGES_TYPE))
    joined = texts.join(doc_passages, "doc", "left").withColumn("passages", passages)
    remove_udf = make_rowwise_arrow_udf(
        _remove_passages, "struct<text string, n_words bigint, removed_words bigint>"
    )
    return joined.withColumn("left", remove_udf("text", "passages")).select(
        "doc_id", "left.*", "passages"
    )


def _prepare_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    texts = docs.select(
        col(id_column).cast("bigint").alias("doc_id"),
        to_utf8_bytes(text_column).alias("text"),
    )
    return texts.withColumn("doc", xxhash64("doc_id", "text"))


def _deduplicate_texts(texts: DataFrame) -> DataFrame:
    """Deduplicate by id and text. Only rows that share an id can be duplicates, so only those are shuffled."""
    dup_ids = checkpoint(
        texts.groupBy(col("doc_id").alias("repeated")).count().where(col("count") > 1)
    )
    if dup_ids.isEmpty():
        return texts
    dup_ids = checkpoint_with_join_hint(dup_ids)
    same_id = col("doc_id").eqNullSafe(col("repeated"))
    deduplicated = materialize(
        texts.join(dup_ids, same_id, "semi").distinct(), "repeated-ids"
    )
    return texts.join(dup_ids, same_id, "anti").unionByName(deduplicated)


def _find_passages_by_doc(texts: DataFrame, rules: PassageRules) -> DataFrame:
    """Find and materialize passages per document, deleting each step's intermediate data before the next starts."""
    spark = texts.sparkSession
    configure_arrow_batch_size(spark)
    output_path = new_scratch_path(spark, "passages")
    with sparing_disk(spark), temporary_folder(spark, "passage-search") as temp_dir:
        texts = _deduplicate_texts(texts)
        with temporary_folder(spark, "first-holders"):
            first_pass = write_table(
                _find_passages_from_first_occurrences(texts, rules),
                temp_dir,
                "first-passages",
            )
        return write_table(
            _add_passages_from_all_occurrences(
                texts, first_pass.where(size("passages") > 0), rules
            ),
            output_path,
            "rows",
        )


def _add_passages_from_all_occurrences(
    texts: DataFrame, known_passages: DataFrame, rules: PassageRules
) -> DataFrame:
    annotated = texts.join(
        checkpoint_with_join_hint(known_passages.drop("doc_id")), "doc", "left"
    )
    aligner = FlankAligner(rules.min_words, rules.min_similarity, rules.seed_words)
    seeds = sort_array(collect_set(struct("start", "source_start"))).alias("seeds")
    path = new_scratch_path(texts.sparkSession, "open-pairs")
    with temporary_folder(texts.sparkSession, "all-holders"):
        pairs = write_table(
            match_uncovered_seeds(annotated, aligner)
            .groupBy("doc", "source")
            .agg(seeds),
            path,
            "rows",
        )

    candidate = struct(
        isnull("source_id").alias("unnamed"), "source_id", "source", "text", "seeds"
    )
    candidates = (
        _join_sources(pairs, texts)
        .groupBy("doc")
        .agg(sort_array(collect_list(candidate)).alias("jobs"))
    )
    affected_docs = checkpoint_with_join_hint(pairs.select("doc").distinct())
    complete_udf = make_rowwise_arrow_udf(
        lambda *row: _complete_passages(*row, rules, aligner), PASSAGES_TYPE
    )
    targets = annotated.join(affected_docs, "doc", "semi").join(
        candidates.hint("merge"), "doc"
    )
    updated = targets.select(
        "doc", "doc_id", complete_udf("text", "passages", "jobs").alias("passages")
    )
    return known_passages.join(affected_docs, "doc", "anti").unionByName(updated)


def _find_passages_from_first_occurrences(
    texts: DataFrame, rules: PassageRules
) -> DataFrame:
    seed_matches, buckets = find_repeated_seeds(
        texts, make_minimizer_seeder(rules.seed_words, rules.window), rules.seed_words
    )
    requests = _map_matches_by_text(
        seed_matches,
        partial(_find_required_texts, rules=rules),
        "doc bigint, blocks array<int>",
    )
    blocks = requests.select("doc", explode_outer("blocks").alias("block"))
    blocks = blocks.groupBy("doc").agg(collect_set("block").alias("blocks"))
    # The remaining steps only read texts with shared content.
    matched_texts = materialize(
        texts.join(checkpoint_with_join_hint(blocks), "doc"), "involved-texts"
    )

    dense_seeder = make_dense_seeder(rules.min_words, _BLOCK_WORDS)
    window_matches, _ = find_repeated_seeds(
        matched_texts.where(size("blocks") > 0), dense_seeder, rules.min_words, buckets
    )
    chains = _map_matches_by_text(
        seed_matches.unionByName(window_matches),
        partial(_build_chains, rules=rules),
        "doc bigint, source bigint, source_start int, source_words int, anchors array<int>",
    )
    candidates = _join_source_excerpts(materialize(chains, "chains"), matched_texts)
    candidate = struct("source_id", "source_start", "excerpt", "anchors")
    candidates = candidates.groupBy("doc").agg(collect_list(candidate).alias("jobs"))
    align_udf = make_rowwise_arrow_udf(
        lambda text, doc_chains: _align_passages(text, doc_chains, rules), PASSAGES_TYPE
    )
    targets = matched_texts.drop("blocks").join(candidates.hint("merge"), "doc")
    return targets.select("doc", "doc_id", align_udf("text", "jobs").alias("passages"))


def _map_matches_by_text(
    matches: DataFrame, func: Callable[[np.ndarray], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to batches that each contain all matches of several texts, ordered by text and start."""
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def process_batch(batch: np.ndarray) -> Iterator[pa.RecordBatch]:
        doc_indices = (
            pa.array(batch["doc"].copy())
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )
        batch = batch.take(np.argsort(doc_indices << 32 | batch["start"]))
        yield pa.RecordBatch.from_struct_array(pa.array(list(func(batch)), row_type))

    return map_buckets(matches, MATCH_DTYPE, process_batch, schema)


def _group_segments_into_runs(
    segments: Iterable[_MatchSegment],
    continues_run: Callable[[_MatchSegment, _MatchSegment], bool],
) -> list[list[_MatchSegment]]:
    runs: list[list[_MatchSegment]] = []
    for segment in segments:
        if runs and continues_run(runs[-1][-1], segment):
            runs[-1].append(segment)
        else:
            runs.append([segment])
    return runs


def _find_match_run_bounds(
    matches: np.ndarray, max_gap: int, *keys: np.ndarray
) -> np.ndarray:
    """Return the bounds of runs of matches that share a text and ``keys`` and are at most ``max_gap`` words apart."""
    return find_run_bounds(
        matches["doc"], np.cumsum(np.diff(matches["start"], prepend=0) > max_gap), *keys
    )


def _filter_chainable_matches(
    matches: np.ndarray, rules: PassageRules
) -> tuple[np.ndarray, np.ndarray]:
    """Return matches grouped by (text, source) and the group bounds, dropping pairs whose chains are all too short."""
    matches = matches.take(np.argsort(matches["source"], kind="stable"))
    pair_bounds = find_run_bounds(matches["doc"], matches["source"])
    run_bounds = _find_match_run_bounds(matches, rules.max_gap, matches["source"])
    spans = (
        matches["start"]
        + matches["length"]
        - matches["start"][run_bounds[:-1]].repeat(np.diff(run_bounds))
    )
    matches = matches.compress(
        (np.maximum.reduceat(spans, pair_bounds[:-1]) >= rules.min_span()).repeat(
            np.diff(pair_bounds)
        )
    )
    return matches, find_run_bounds(matches["doc"], matches["source"])


def _find_required_texts(
    matches: np.ndarray, rules: PassageRules
) -> Iterator[tuple[int, list[int]]]:
    """Return the key of each text needed downstream, with the blocks that require full-window seeding."""
    # Maximum distance from the start of a window to a seed it contains.
    lookback = rules.min_words - rules.seed_words

    def is_continuation(first: _MatchSegment, second: _MatchSegment) -> bool:
        same_offset = (
            second.start - first.start == second.source_start - first.source_start
        )
        return (
            first.source == second.source
            and same_offset
            and second.start - first.last <= rules.window
        )

    def request_blocks(text: int, start: int, end: int) -> None:
        if start < end:
            blocks[text].update(
                range(start // _BLOCK_WORDS, (end - 1) // _BLOCK_WORDS + 1)
            )

    blocks: dict[int, set[int]] = defaultdict(set)
    for doc, window_starts, segments in _find_repeated_windows(
        matches, rules.window, lookback
    ):
        cross_doc = [segment for segment in segments if segment.source != doc]
        exact_runs = _group_segments_into_runs(
            (segment for segment in cross_doc if segment.same_context), is_continuation
        )
        covered = (
            range(run[0].start, run[-1].last + rules.window - rules.min_words + 1)
            for run in exact_runs
        )
        starts, ends = _find_gaps(window_starts, covered)
        for source_run in _group_segments_into_runs(
            cross_doc if starts else (), is_continuation
        ):
            offset = source_run[0].source_start - source_run[0].start
            start, end = (
                max(source_run[0].start - lookback, -offset),
                source_run[-1].last + 1,
            )
            for gap in range(bisect_right(ends, start), bisect_left(starts, end)):
                request_blocks(
                    source_run[0].source,
                    max(start, starts[gap]) + offset,
                    min(end, ends[gap]) + offset,
                )
        for start, end in zip(starts, ends):
            request_blocks(doc, start, end)

    chainable, pair_bounds = _filter_chainable_matches(
        matches.compress(matches["doc"] != matches["source"]), rules
    )
    for doc_key in np.union1d(
        chainable["doc"][pair_bounds[:-1]], chainable["source"][pair_bounds[:-1]]
    ).tolist():
        blocks.setdefault(doc_key, set())
    return ((doc_key, list(doc_blocks)) for doc_key, doc_blocks in blocks.items())


def _find_repeated_windows(
    matches: np.ndarray, window: int, lookback: int
) -> Iterator[tuple[int, range, list[_MatchSegment]]]:
    """Yield (text key, window starts, segments) for each run of nearby matches that covers all seeds of a window."""
    offsets = matches["source_start"] - matches["start"]
    bounds = _find_match_run_bounds(
        matches, window, matches["source"], offsets, matches["same_context"]
    )
    first_matches = matches.take(bounds[:-1])
    last_starts = matches["start"][bounds[1:] - 1]
    columns = [
        (last_starts if name == "last" else first_matches[name])
        for name in _MatchSegment._fields
    ]
    runs = np.searchsorted(bounds, _find_match_run_bounds(matches, window))
    starts = np.maximum(first_matches["start"][runs[:-1]] - window + 1, 0)
    ends = last_starts[runs[1:] - 1] + window - lookback
    candidates = np.column_stack(
        [first_matches["doc"][runs[:-1]], starts, ends, runs[:-1], runs[1:]]
    )
    for doc, start, end, low, high in candidates[starts < ends].tolist():
        yield doc, range(start, end), list(
            map(_MatchSegment, *(column[low:high].tolist() for column in columns))
        )


def _find_gaps(
    full_range: range, covered: Iterable[range]
) -> tuple[list[int], list[int]]:
    """Return the starts and ends of the gaps in ``full_range`` outside the ``covered`` ranges, which must be sorted."""
    starts, ends, start = [], [], full_range.start
    for span in [*filter(None, covered), range(full_range.stop, full_range.stop)]:
        if start < (end := min(span.start, full_range.stop)):
            starts.append(start)
            ends.append(end)
        start = max(start, span.stop)
    return starts, ends


def _build_chains(matches: np.ndarray, rules: PassageRules) -> Iterator[tuple]:
    """Yield chains of matches, each with the source span to align and a flattened list of anchors."""
    is_cross_doc = matches["doc"] != matches["source"]
    is_short = matches["length"] < rules.min_words
    is_anchor = is_cross_doc & is_short
    window_indices = np.flatnonzero(is_cross_doc & ~is_short)
    is_anchor[
        window_indices[_select_covering_windows(matches.take(window_indices))]
    ] = True
    matches, _ = _filter_chainable_matches(matches.compress(is_anchor), rules)

    # A run of one repeated word matches the same source position many times; full windows already cover that case.
    is_anchor = matches["length"] == rules.min_words
    seed_indices = np.flatnonzero(~is_anchor)
    is_anchor[
        seed_indices[
            find_run_bounds(
                *(
                    matches[name][seed_indices]
                    for name in ("doc", "source", "source_start")
                )
            )[:-1]
        ]
    ] = True
    matches = matches.compress(is_anchor)

    anchors = np.column_stack([matches[name] for name in Anchor._fields])
    deltas = np.diff(anchors[:, :2], axis=0, prepend=0)
    breaks = np.cumsum(np.logical_or(*((deltas <= 0) | (deltas > rules.max_gap)).T))
    for low, high in pairwise(
        find_run_bounds(matches["doc"], matches["source"]).tolist()
    ):
        chains = [anchors[low:high]]
        if breaks[low] != breaks[high - 1]:
            chains = find_collinear_chains(
                map(Anchor._make, chains[0].tolist()), rules.max_gap
            )
        for chain in map(np.asarray, chains):
            end, source_end = (chain[:, :2] + chain[:, 2:]).max(axis=0).tolist()
            start, source_start, _ = chain[0].tolist()
            if end - start >= rules.min_span():
                offset = max(source_start - rules.max_gap, 0)
                doc_pair = int(matches["doc"][low]), int(matches["source"][low])
                yield *doc_pair, offset, source_end + rules.max_gap - offset, (
                    chain - (0, offset, 0)
                ).ravel().tolist()


def _select_covering_windows(windows: np.ndarray) -> list[int]:
    """Return the indices of the smallest subset of overlapping full windows that covers the same words."""
    bounds = find_run_bounds(windows["doc"])
    positions = (bounds[:-1] << 32).repeat(np.diff(bounds)) + windows["start"]
    last_adjacent = (
        np.searchsorted(positions, positions + windows["length"], "right") - 1
    )
    selected, index = [], 0
    while index < len(windows):
        selected.append(index)
        index = max(index + 1, int(last_adjacent[index]))
    return selected


def _join_sources(
    df: DataFrame, texts: DataFrame, content: Column | str = "text"
) -> DataFrame:
    """Add the ``source_id`` and ``content`` of each row's source, salting frequent sources to mitigate skew."""
    source_counts = materialize(
        df.groupBy("source").agg(count("*").alias("n_rows")), "source-uses"
    )
    sources = texts.select(
        col("doc").alias("source"), col("doc_id").alias("source_id"), "text"
    )
    sources = sources.join(
        checkpoint_with_join_hint(source_counts.select("source")), "source", "semi"
    )
    sources = sources.select("source", "source_id", content)
    return salted_join(
        df, sources, find_hot_keys(source_counts, "source"), "source", spread_by="doc"
    )


def _join_source_excerpts(chains: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the ``source_id`` and ``excerpt`` of each chain's source."""
    words = regexp_extract_all(col("text").cast("string"), lit(r"\S+"), 0)
    excerpt = array_join(F.slice("words", col("source_start") + 1, "source_words"), " ")
    return _join_sources(chains, texts, words.alias("words")).withColumn(
        "excerpt", excerpt.cast("binary")
    )


def _align_passages(
    text: bytes, candidates: list[dict], rules: PassageRules
) -> list[_Passage]:
    """Align each candidate chain against its source excerpt and return the resulting passages."""
    words, passages = split_lowercase_words(text), []
    for candidate in candidates:
        flat_anchors = candidate["anchors"]
        chain = map(Anchor, flat_anchors[::3], flat_anchors[1::3], flat_anchors[2::3])
        spans = _align_long_spans(
            words, split_lowercase_words(candidate["excerpt"]), chain, rules
        )
        passages += [
            _make_passage(candidate["source_id"], span, candidate["source_start"])
            for span in spans
        ]
    return _drop_nested_passages(passages)


def _complete_passages(
    text: bytes,
    known_passages: list[dict] | None,
    candidates: list[dict],
    rules: PassageRules,
    aligner: FlankAligner,
) -> list[_Passage]:
    """Merge ``known_passages`` with passages found by aligning uncovered seeds, first in chains, then individually."""
    words = split_lowercase_words(text)
    passages = [_Passage(**passage) for passage in known_passages or ()]
    is_covered = np.zeros(len(words), bool)

    def add_passages(source_id: int | None, spans: Iterable[Alignment | None]) -> None:
        for span in filter(None, spans):
            passages.append(_make_passage(source_id, span))
            is_covered[span.start : span.end] = True

    def extends_coverage(source: list[bytes], seed: Anchor) -> bool:
        start, source_start, length = seed
        if (
            words[start : start + length]
            != source[source_start : source_start + length]
        ):
            return False
        positions = zip(range(start, len(words)), range(source_start, len(source)))
        return not all(
            is_covered[i]
            for i, _ in takewhile(
                lambda pair: words[pair[0]] == source[pair[1]], positions
            )
        )

    for candidate in candidates:
        source = split_lowercase_words(candidate["text"])
        seeds = [Anchor(**seed, length=rules.seed_words) for seed in candidate["seeds"]]
        for chain in find_collinear_chains(
            filter(partial(extends_coverage, source), seeds), rules.max_gap
        ):
            add_passages(
                candidate["source_id"], _align_long_spans(words, source, chain, rules)
            )
        for seed in filter(partial(extends_coverage, source), seeds):
            extended = _align_long_spans(words, source, [seed], rules)
            add_passages(
                candidate["source_id"],
                extended or [aligner.passage_around(words, source, seed)],
            )
    return _drop_nested_passages(passages)


def _align_long_spans(
    words: list, source: list, chain: Iterable[Anchor], rules: PassageRules
) -> list[Alignment]:
    spans = align_chain(words, source, chain, rules.min_similarity)
    return [span for span in spans if span.end - span.start >= rules.min_words]


def _make_passage(source_id: int | None, span: Alignment, offset: int = 0) -> _Passage:
    source_span = (offset + span.source_start, offset + span.source_end)
    return _Passage(source_id, span.start, span.end, *source_span, span.similarity())


def _drop_nested_passages(candidates: list[_Passage]) -> list[_Passage]:
    """Sort passages by start position and drop any that are contained in another."""
    passages: list[_Passage] = []
    for passage in sorted(
        candidates,
        key=lambda p: (p.start, -p.end, -p.similarity, p.source_id is None, p),
    ):
        if not passages or passage.end > passages[-1].end:
            passages.append(passage)
    return passages


def _remove_passages(text: bytes, passages: list[dict]) -> tuple[str, int, int]:
    """Remove each word in ``passages`` along with its trailing whitespace. The passages must be sorted."""
    if not passages:
        return text.decode(errors="replace"), len(text.split()), 0
    words = re.findall(rb"\S+\s*", text)
    remaining, cursor = [], 0
    for passage in passages:
        remaining += words[cursor : passage["start"]]
        cursor = passage["end"]
    remaining += words[cursor:]
    indent = text[: len(text) - len(text.lstrip())]
    return (
        b"".join([indent, *remaining]).decode(errors="replace"),
        len(words),
        len(words) - len(remaining),
    )
