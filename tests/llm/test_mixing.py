import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.helpers import rows_of
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    run_corpus_sql,
    make_docs_df,
    make_edge_case_docs_df,
)
from thermospell.llm import mixing, queries
from thermospell.operators.joins import BROADCAST_LIMIT_SETTING


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted_sources)
    }, {}
    while True:
        scale = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = {
            source: 2 * sizes[source]
            for source, weight in weights.items()
            if weight * scale > 2 * sizes[source]
        }
        if not capped:
            return targets | {
                source: weight * scale for source, weight in weights.items()
            }
        targets |= capped
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def assert_meets_targets(plan, docs):
    sizes = Counter()
    rows_by_source = defaultdict(list)
    word_counts = [
        (doc_id, len((text or "").encode().split()), source)
        for doc_id, text, _, source in docs
    ]
    assert Counter((row.doc_id, row.size, row.source) for row in plan) == Counter(
        word_counts
    )
    for row in plan:
        sizes[row.source] += row.size
        rows_by_source[row.source].append(row)
    for source, target in reference_targets(sizes).items():
        rows = rows_by_source[source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in rows
        )
        assert all(abs(row.copies - target / max(sizes[source], 1)) < 1 for row in rows)
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2 + 1e-6
        )


@pytest.mark.parametrize(
    "first, second",
    [((0.3, 1), (0.4, 1)), ((0.9, 7), (0.6, 3)), ((0.2, 100), (0.5, 1))],
)
def test_pivotal_rounding_preserves_word_count_and_expected_values(first, second):
    outcomes = np.array(
        [
            mixing.pivotal_round_pair(*first, *second, (i + 0.5) / 2000)
            for i in range(2000)
        ]
    )
    assert outcomes.mean(axis=0) == pytest.approx([first[0], second[0]], abs=1e-3)
    assert outcomes @ [first[1], second[1]] == pytest.approx(
        np.prod(first) + np.prod(second)
    )
    assert np.isin(outcomes, [0, 1]).any(axis=1).all()


def test_deep_sampling_tree_meets_targets_regardless_of_partitioning(
    spark, setting, monkeypatch
):
    monkeypatch.setattr(mixing, "FAN_IN", 8)
    rng = random.Random(0)
    sources = ["hot"] * 6 + ["a", "B", "￿", "\U00010000", None]
    docs = [
        (doc_id, "w " * rng.choice([1, 30]), "en", rng.choice(sources))
        for doc_id in range(3000)
    ]
    plan = mixing.plan_mix(make_docs_df(spark, docs), **queries.MIX_OPTIONS).collect()
    assert_meets_targets(plan, docs)
    for size in (1, 30):
        rows = [row for row in plan if (row.source, row.size) == ("hot", size)]
        assert np.mean([row.copies for row in rows]) == pytest.approx(
            rows[0].target / rows[0].source_size, abs=0.05
        )

    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    setting(BROADCAST_LIMIT_SETTING, "-1")
    assert set(
        mixing.plan_mix(
            make_docs_df(spark, docs[::-1], 7), **queries.MIX_OPTIONS
        ).collect()
    ) == set(plan)


def test_edge_case_rows_are_replicated_unmodified_according_to_plan(spark):
    docs = make_edge_case_docs_df(spark)
    plan = mixing.plan_mix(docs, **queries.MIX_OPTIONS).collect()
    mixed_rows = rows_of(mixing.mix_sources(docs, **queries.MIX_OPTIONS))
    assert_meets_targets(plan, EDGE_CASE_DOCS)
    assert set(mixed_rows) <= set(rows_of(docs))
    assert Counter(row[0] for row in mixed_rows) == Counter(
        row.doc_id for row in plan for _ in range(row.copies)
    )


def test_duplicate_and_near_identical_rows_are_each_replicated(spark, either_join):
    rows = [(1, "a b", "en", "x")] * 3 + [
        (1, "a b", "de", "x"),
        (2, None, "en", "x"),
        (2, "null", "en", "x"),
    ]
    docs = make_docs_df(spark, rows).selectExpr("*", "map('lang', lang) AS tags")
    assert Counter(
        rows_of(mixing.mix_sources(docs, [1], budget=2).drop("tags"))
    ) == Counter(rows * 2)


def test_weights_by_source_name_with_unreachable_budget(spark):
    docs = make_docs_df(
        spark,
        [(1, "a b", "en", "x"), (2, "a b c", "en", None), (3, "a", "en", "unnamed")],
    )
    plan = mixing.plan_mix(
        docs, {"x": 1, None: 3, "absent": 9}, budget=10, max_copies=3
    )
    assert rows_of(plan.select("doc_id", "target", "taken")) == [
        (1, 6.0, 6),
        (2, 9.0, 9),
        (3, 0.0, 0),
    ]


def test_empty_input(spark):
    assert (
        rows_of(mixing.plan_mix(make_docs_df(spark, []), **queries.MIX_OPTIONS)) == []
    )


def test_query_meets_source_targets(spark, sample_dir):
    docs = run_corpus_sql(
        "SELECT doc_id, text, lang, source FROM documents", sample_dir
    )
    assert_meets_targets(queries.source_mix(spark, sample_dir).collect(), docs)
