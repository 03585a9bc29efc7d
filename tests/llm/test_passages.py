import random
from collections import defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import assert_rows, rows_of, get_file_mtimes
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    run_corpus_sql,
    make_docs_df,
    make_edge_case_docs_df,
    make_random_text,
)
from thermospell.llm import buckets, holders, queries
from thermospell.llm.chaining import (
    Anchor,
    align_chain,
    compute_chain_scores,
    find_collinear_chains,
)
from thermospell.llm.code_sets import TILE_SETS, CodeSets
from thermospell.llm.flanks import FlankAligner
from thermospell.llm.passages import (
    PassageRules,
    find_repeated_passages,
    remove_repeated_passages,
)
from thermospell.llm.seeds import (
    MATCH_DTYPE,
    make_minimizer_seeder,
    find_repeated_seeds,
)


def edit_distance(first, second):
    row = list(range(len(second) + 1))
    for i, word in enumerate(first, 1):
        prev_row, row = row, [i]
        for j, other in enumerate(second):
            row.append(
                min(prev_row[j] + (word != other), prev_row[j + 1] + 1, row[-1] + 1)
            )
    return row[-1]


def find_verbatim_repeats(rows, length=50):
    """Return each document's word positions covered by an n-gram that also occurs in an earlier document."""
    seen, covered = set(), defaultdict(set)
    for doc_id, text in sorted(rows):
        words = text.encode().lower().split()
        ngram_hashes = [
            hash(tuple(words[start : start + length]))
            for start in range(len(words) - length + 1)
        ]
        for start in (
            start for start, ngram_hash in enumerate(ngram_hashes) if ngram_hash in seen
        ):
            covered[doc_id].update(range(start, start + length))
        seen.update(ngram_hashes)
    return covered


def assert_no_verbatim_repeat_is_missed(rows, spans, length=50):
    missed = find_verbatim_repeats(rows, length)
    assert missed
    for doc_id, start, end in spans:
        missed[doc_id].difference_update(range(start, end))
    assert {
        doc_id: positions for doc_id, positions in missed.items() if positions
    } == {}


@pytest.mark.parametrize("seed", range(5))
def test_chain_scores_match_brute_force(seed):
    rng = random.Random(seed)
    anchors = {Anchor(rng.randrange(90), rng.randrange(90), 5) for _ in range(150)}
    anchors, expected = (
        sorted(anchors, key=lambda anchor: (anchor.start, -anchor.source_start)),
        [],
    )
    for x, y, _ in anchors:
        candidate_scores = [
            score - (x - a) - (y - b)
            for (a, b, _), score in zip(anchors, expected)
            if a < x and b < y
        ]
        expected.append(20 + max([0, *candidate_scores]))
    assert compute_chain_scores(anchors, 20)[0] == expected


def test_chains_exclude_crossing_anchors_and_split_at_long_gaps():
    first, second = (
        [Anchor(start + offset, 100 + start + offset, 5) for offset in (0, 9, 20, 30)]
        for start in (0, 95)
    )
    crossing_anchor = Anchor(15, 20, 5)
    assert sorted(
        find_collinear_chains([*first, crossing_anchor, *second], max_gap=64)
    ) == [first, [crossing_anchor], second]


@pytest.mark.parametrize("seed", range(20))
def test_alignment_edit_count_is_at_least_edit_distance(seed):
    rng = random.Random(seed)
    source = rng.choices(range(12), k=200)
    words = [
        new_word
        for word in source
        for new_word in rng.choices([[word], [], [-1], [word, -2]], [25, 1, 1, 1])[0]
    ]
    position_pairs = product(range(len(words) - 4), range(196))
    anchors = [
        Anchor(x, y, 5)
        for x, y in position_pairs
        if words[x : x + 5] == source[y : y + 5]
    ]
    spans = [
        span
        for chain in find_collinear_chains(anchors, 64)
        for span in align_chain(words, source, chain, 0.8)
    ]
    assert max(span.end - span.start for span in spans) > 90
    for span in spans:
        assert (
            edit_distance(
                words[span.start : span.end],
                source[span.source_start : span.source_end],
            )
            <= span.edits
        )
        assert span.similarity() >= 0.8


def test_finds_verbatim_and_edited_passages_of_at_least_min_length(spark):
    passage = make_random_text("passage", 120).split()
    edited = [
        *passage[:25],
        "changed",
        *passage[26:55],
        *passage[57:90],
        "two",
        "more",
        *passage[90:],
    ]
    variants = [
        passage,
        [word.upper() for word in passage],
        edited,
        passage[10:60],
        passage[10:59],
        [],
    ]
    rows = [
        (
            n,
            " ".join(
                [
                    make_random_text(f"a{n}", 30 + n),
                    *words,
                    make_random_text(f"b{n}", 40),
                ]
            ),
        )
        for n, words in enumerate(variants)
    ]
    assert_rows(
        find_repeated_passages(make_docs_df(spark, rows)),
        [
            (1, 0, 31, 151, 30, 150, 1.0),
            (2, 0, 32, 152, 30, 150, 1 - 5 / 120),
            (3, 0, 33, 83, 40, 90, 1.0),
        ],
    )


def test_finds_passage_when_all_seeds_occur_in_earlier_documents(spark):
    passage = make_random_text("passage", 60).split()
    excerpts = [" ".join(passage[start : start + 22]) for start in range(0, 40, 3)]
    texts = [*excerpts, " ".join(passage), " ".join(passage)]
    rows = [
        (n, f"{make_random_text(f'a{n}', 20)} {text} {make_random_text(f'b{n}', 20)}")
        for n, text in enumerate(texts)
    ]
    assert_rows(
        find_repeated_passages(make_docs_df(spark, rows)),
        [(15, 14, 20, 80, 20, 80, 1.0)],
    )


def make_quotes_and_near_copies(n_copies):
    """Build synthetic documents: excerpts covering a passage, the full passage, and copies with one word replaced."""
    passage = make_random_text("passage", 60).split()
    excerpts = [passage[start : start + 22] for start in range(0, 40, 3)]
    edited = [[*passage[:30], f"changed{i}", *passage[31:]] for i in range(n_copies)]
    texts = [*excerpts, passage, *edited]
    return [
        (
            n,
            " ".join(
                [make_random_text(f"a{n}", 20), *words, make_random_text(f"b{n}", 20)]
            ),
        )
        for n, words in enumerate(texts)
    ]


def test_finds_edited_passage_when_all_seeds_occur_in_earlier_documents(spark):
    passages_df = find_repeated_passages(
        make_docs_df(spark, make_quotes_and_near_copies(1))
    )
    assert_rows(passages_df, [(15, 14, 20, 80, 20, 80, 1 - 1 / 60)])


def test_partitioned_seed_occurrences_still_match_earliest_source(spark, monkeypatch):
    monkeypatch.setattr("thermospell.llm.holders.PART_HOLDERS", 4)
    passages_df = find_repeated_passages(
        make_docs_df(spark, make_quotes_and_near_copies(12))
    )
    assert_rows(
        passages_df,
        [(doc_id, 14, 20, 80, 20, 80, 1 - 1 / 60) for doc_id in range(15, 27)],
    )


@pytest.mark.parametrize("part_holders", [8, holders.PART_HOLDERS])
def test_contexts_larger_than_corpus_are_compared_in_multiple_passes(
    spark, monkeypatch, part_holders
):
    pass_sizes = []
    original_matches = holders._matches
    monkeypatch.setattr(
        holders,
        "_matches",
        lambda *args: pass_sizes.append(args[-1]) or original_matches(*args),
    )
    monkeypatch.setattr(holders, "MIN_PASS_BYTES", 150_000)
    monkeypatch.setattr(holders, "PART_HOLDERS", part_holders)
    passages_df = find_repeated_passages(
        make_docs_df(spark, make_quotes_and_near_copies(20))
    )
    assert_rows(
        passages_df,
        [(doc_id, 14, 20, 80, 20, 80, 1 - 1 / 60) for doc_id in range(15, 35)],
    )
    assert len(pass_sizes) > 1 and max(pass_sizes) <= 150_000


def test_compared_context_count_does_not_grow_with_phrase_copies(spark, monkeypatch):
    counts, original_matches = [], holders._matches
    monkeypatch.setattr(
        holders,
        "_matches",
        lambda df, *args: counts.append(df.count()) or original_matches(df, *args),
    )
    for n_copies in (2, 30):
        # Synthetic data: copies of a periodic text, a short excerpt of it, and the same text with unique prefixes.
        periodic_text, excerpt = (
            "la di " * 40,
            f"{make_random_text('a', 30)} la di la di la di {make_random_text('b', 30)}",
        )
        texts = [
            *[periodic_text] * n_copies,
            excerpt,
            *(f"#{i} {periodic_text}" for i in range(n_copies)),
        ]
        passages_df = find_repeated_passages(
            make_docs_df(spark, list(enumerate(texts)))
        )
        exact_copy_spans = [(i, 0, 0, 80, 0, 80, 1.0) for i in range(1, n_copies)]
        assert_rows(
            passages_df,
            exact_copy_spans
            + [(n_copies + 1 + i, 0, 1, 81, 0, 80, 1.0) for i in range(n_copies)],
        )
    assert counts == [counts[0]] * 2


def reference_flank_alignments(flank, other):
    """Return both lengths and the edit distance for each pair of prefixes that are empty or end in the same word."""
    lengths = product(range(1, len(flank) + 1), range(1, len(other) + 1))
    ends = [(0, 0), *((a, b) for a, b in lengths if flank[a - 1] == other[b - 1])]
    return [(a, b, edit_distance(flank[:a], other[:b])) for a, b in ends]


@pytest.mark.parametrize("similarity", [0.7, 0.8, 1.0])
def test_seed_occurrence_matches_agree_with_reference_edit_distance(similarity):
    rng = random.Random(7)
    aligner = FlankAligner(10, similarity, 3)
    rows, expected = [], []
    for group in range(150):
        # Synthetic data: flanks that start by repeating the seed word, followed by words from a small vocabulary.
        flanks = [
            [1] * rng.randrange(6) + rng.choices(range(1, 6), k=rng.randrange(13))
            for _ in range(4)
        ]
        for doc, sides in enumerate((flanks[:2], flanks[2:]), 2 * group):
            left, right = (side + [0] * (aligner.reach - len(side)) for side in sides)
            words = np.array([*left[::-1], 1, 1, 1, *right], np.uint16) * 9973
            occurrence = {
                "doc_id": doc,
                "doc": doc,
                "start": 0,
                "words": words.tobytes(),
            }
            rows.append({"group": group, "asks": True, "offers": True, **occurrence})
        sides = (
            [
                end
                for end in reference_flank_alignments(flanks[2 + n], flanks[n])
                if end[2] <= aligner.most_edits
            ]
            for n in (0, 1)
        )
        spans = (
            (a + x + 3, b + y + 3, c + z) for (a, b, c), (x, y, z) in product(*sides)
        )
        if any(
            length >= 10
            and edits <= (1 - similarity) * max(length, source_length) + 1e-9
            for length, source_length, edits in spans
        ):
            expected.append(2 * group + 1)
    matches = holders._find_earliest_matches(
        [pa.RecordBatch.from_pylist(rows)], aligner
    )
    assert (
        sorted(doc for batch in matches for doc in batch["doc"].to_pylist()) == expected
    )
    assert 0 < len(expected) < 150


@pytest.mark.parametrize("count", [0, 1, 9, 16, 30, 200])
def test_bitset_membership_counts_match_python_sets(count):
    rng = np.random.default_rng(count)
    members = rng.integers(0, 70, (600, 2, 15), np.uint16)
    codes = rng.integers(0, 70, (30, 40), np.uint16)
    sets = [set(row.ravel().tolist()) - {0} for row in members]
    tiles = np.arange(40) % 3
    expected = [
        (column, set_index)
        for (column, query_codes), (set_index, code_set) in product(
            enumerate(codes.T.tolist()), enumerate(sets)
        )
        if set_index // TILE_SETS == tiles[column]
        and sum(code in code_set for code in query_codes) >= count
    ]
    assert list(zip(*CodeSets(members).holding(count, codes, tiles))) == expected


def test_finds_earliest_source_among_thousands_of_seed_occurrences():
    # Synthetic data: random words around one seed, plus a few rows that are edited copies of an earlier row.
    aligner = FlankAligner(50, 0.8, 5)
    source_by_copy = {256: 255, 700: 0, 1500: 512, 2999: 512}
    words = np.random.default_rng(1).integers(1, 2**16, (3000, 195), np.uint16)
    for copy, source in source_by_copy.items():
        words[copy] = np.where(np.arange(195) % 10, words[source], 7)
    words[:, 95:100] = range(1, 6)
    common_fields = {"group": 0, "asks": True, "offers": True, "start": 0}
    rows = [
        {**common_fields, "doc_id": doc, "doc": doc, "words": row.tobytes()}
        for doc, row in enumerate(words)
    ]
    matches = pa.Table.from_batches(
        holders._find_earliest_matches([pa.RecordBatch.from_pylist(rows)], aligner)
    )
    assert sorted(
        zip(matches["doc"].to_pylist(), matches["source"].to_pylist())
    ) == list(source_by_copy.items())


def test_seeds_match_first_occurrence_using_packed_rows(spark, monkeypatch):
    monkeypatch.setattr(buckets, "BUCKET_RECORDS", 2000)
    # Synthetic data: texts of rare words and one frequent word, with negative, duplicate and null ids.
    rng = random.Random(2)
    rows = []
    occurrences_by_word = defaultdict(list)
    for i in range(500):
        doc_id = i // 2 - 100 if i % 7 else None
        doc = rng.getrandbits(64) - 2**63
        words = [
            f"w{rng.randrange(20_000)}" if start % 20 else "often"
            for start in range(100)
        ]
        rows.append((doc_id, doc, " ".join(words).encode()))
        for start, word in enumerate(words):
            occurrences_by_word[word].append((doc_id is None, doc_id or 0, doc, start))
    shared = [
        sorted(group)
        for group in occurrences_by_word.values()
        if len({occurrence[2] for occurrence in group}) > 1
    ]
    expected = sorted(
        (*occurrence[2:], *first[2:])
        for first, *later in shared
        for occurrence in later
    )

    texts_df = spark.createDataFrame(rows, "doc_id bigint, doc bigint, text binary")
    matches_df, n_buckets = find_repeated_seeds(
        texts_df, make_minimizer_seeder(1, 1), 1
    )
    (packed,) = matches_df.toArrow().combine_chunks().to_batches()
    assert (
        sorted(
            buckets.unpack_bucket_rows(packed, MATCH_DTYPE)[
                ["doc", "start", "source", "source_start"]
            ].tolist()
        )
        == expected
    )
    # Each task emits at most two rows per bucket: one for rare seeds and one for frequent seeds.
    n_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert (
        n_tasks < n_buckets
        and len(packed) <= 2 * n_tasks * n_buckets < len(expected) / 20
    )


def test_only_result_files_remain_on_disk(spark, shared_dir):
    passages_df = find_repeated_passages(
        make_docs_df(spark, make_quotes_and_near_copies(1))
    )
    assert {path.as_uri() for path in get_file_mtimes(shared_dir)} == set(
        passages_df.inputFiles()
    )


def test_finds_all_short_edited_passages_within_edit_distance_threshold(spark):
    # Synthetic data: passages with random substitutions, deletions or insertions, plus one with a single seed.
    rng, pairs = random.Random(5), []
    for i, (length, edit_percent, n_edit_types, _) in enumerate(
        product((50, 60, 80, 100), (10, 15, 18, 20), (1, 3), range(10))
    ):
        passage = make_random_text(f"p{i}", length).split()
        copy = [[word] for word in passage]
        for position in rng.sample(range(1, length - 1), length * edit_percent // 100):
            copy[position] = rng.choice(
                [["changed"], [], ["added", passage[position]]][:n_edit_types]
            )
        pairs.append((passage, [word for words in copy for word in words]))
    passage = make_random_text("single", 50).split()
    pairs.append(
        (
            passage,
            [
                "changed" if position in range(5, 50, 5) else word
                for position, word in enumerate(passage)
            ],
        )
    )

    texts = [words for pair in pairs for words in pair]
    texts = [
        [
            *make_random_text(f"a{n}", 20).split(),
            *words,
            *make_random_text(f"b{n}", 20).split(),
        ]
        for n, words in enumerate(texts)
    ]
    expected = {
        (2 * i + 1, 2 * i)
        for i, (passage, copy) in enumerate(pairs)
        if len(copy) >= 50
        and 5 * edit_distance(copy, passage) <= max(len(copy), len(passage))
    }
    spans = find_repeated_passages(
        make_docs_df(spark, list(enumerate(map(" ".join, texts))))
    ).collect()
    assert (
        len(expected & {(span.doc_id, span.source_id) for span in spans})
        == len(expected)
        > 250
    )
    for doc_id, source_id, start, end, source_start, source_end, _ in spans:
        copy, source = (
            texts[doc_id][start:end],
            texts[source_id][source_start:source_end],
        )
        assert len(copy) >= 50 and 5 * edit_distance(copy, source) <= max(
            len(copy), len(source)
        )


def test_finds_all_verbatim_repeats_in_overlapping_and_periodic_copies(spark, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    rng = random.Random(3)
    texts = [make_random_text(0, 300).split()]
    for i in range(250):
        words = []
        for _ in range(5):
            source = rng.choice(texts)
            start = rng.randrange(len(source))
            words += source[start : start + rng.randint(5, 45)]
            words += make_random_text(rng.random(), rng.choice([0, 0, 1, 9])).split()
        texts.append(
            words + ["la", "di", "da"][: 1 + i % 3] * rng.choice([0, 0, 0, 9, 50])
        )
    rng.shuffle(texts)
    rows = [(i, " ".join(words)) for i, words in enumerate(texts)]
    passages_df = find_repeated_passages(
        make_docs_df(spark, rows), PassageRules(min_words=30, window=8)
    )
    assert_no_verbatim_repeat_is_missed(
        rows, rows_of(passages_df.select("doc_id", "start", "end")), 30
    )


def test_frequent_passage_is_attributed_to_first_document(spark):
    rows = [
        (
            doc_id,
            f"{make_random_text(doc_id, 9)} #{doc_id} {make_random_text('hot', 55)}",
        )
        for doc_id in range(1200)
    ]
    assert_rows(
        find_repeated_passages(make_docs_df(spark, rows)),
        [(n, 0, 10, 65, 10, 65, 1.0) for n in range(1, 1200)],
    )


def test_removing_long_passage_preserves_surrounding_whitespace(spark):
    rows = [(1, LONG_TEXT), (2, f"  First line.\n\n{LONG_TEXT}\nLast  line.\n")]
    deduplicated_df = remove_repeated_passages(make_docs_df(spark, rows)).drop(
        "passages"
    )
    assert rows_of(deduplicated_df) == [
        (1, LONG_TEXT, 60_000, 0),
        (2, "  First line.\n\nLast  line.\n", 60_004, 60_000),
    ]


def test_edge_case_rows(spark, either_join):
    expected = []
    for doc_id, text, *_ in EDGE_CASE_DOCS:
        n_words = len((text or "").encode().split())
        is_duplicate = doc_id == 9 or (doc_id, text) == (None, make_random_text(10, 70))
        expected.append(
            (doc_id, "", n_words, n_words)
            if is_duplicate
            else (doc_id, text or "", n_words, 0)
        )
    assert_rows(
        remove_repeated_passages(make_edge_case_docs_df(spark)).drop("passages"),
        expected,
    )


def test_empty_input(spark):
    assert rows_of(remove_repeated_passages(make_docs_df(spark, []))) == []


def test_query_removes_all_verbatim_repeats_and_only_similar_passages(
    spark, sample_dir
):
    rows = run_corpus_sql("SELECT doc_id, text FROM documents", sample_dir)
    result = queries.documents_without_repeats(spark, sample_dir).collect()
    spans = [(row.doc_id, passage) for row in result for passage in row.passages]
    assert_no_verbatim_repeat_is_missed(
        rows, [(doc_id, span.start, span.end) for doc_id, span in spans]
    )

    words_by_doc = {doc_id: text.encode().lower().split() for doc_id, text in rows}
    assert {
        row.doc_id: len(row.text.encode().split()) + row.removed_words for row in result
    } == {doc_id: len(doc_words) for doc_id, doc_words in words_by_doc.items()}
    for doc_id, span in spans:
        copy = words_by_doc[doc_id][span.start : span.end]
        source = words_by_doc[span.source_id][span.source_start : span.source_end]
        assert span.source_id < doc_id
        assert copy == source or edit_distance(copy, source) <= 0.2 * max(
            len(copy), len(source)
        )
