import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from tests.helpers import assert_rows, rows_of
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    run_corpus_sql,
    make_docs_df,
    make_edge_case_docs_df,
    make_random_text,
)
from thermospell.llm import queries
from thermospell.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_duplicate_groups,
    fold_case_and_space,
)


def reference_duplicate_groups(rows, choose=min):
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        canonical_id = choose(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        digest = hashlib.sha256(text.encode()).hexdigest()
        yield from (
            (doc_id, canonical_id, len(ids), i == ids.index(canonical_id), digest)
            for i, doc_id in enumerate(ids)
        )


@pytest.mark.parametrize("keep, choose", [("smallest", min), ("largest", max)])
def test_edge_case_rows(spark, keep, choose):
    assert_rows(
        exact_duplicate_groups(make_edge_case_docs_df(spark), keep=keep),
        reference_duplicate_groups(EDGE_CASE_DOCS, choose),
    )


def test_duplicate_group_spanning_range_partitions_and_batches(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    rows = [
        (doc_id, "copy" if doc_id % 3 else make_random_text(doc_id % 50, 9))
        for doc_id in range(1500)
    ]
    assert_rows(
        exact_duplicate_groups(make_docs_df(spark, rows)),
        reference_duplicate_groups(rows),
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark, setting, monkeypatch):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    original_xxhash64 = xxhash64
    monkeypatch.setattr(
        F, "xxhash64", lambda *columns: original_xxhash64(*columns).bitwiseAND(0)
    )
    rows = [(doc_id, LONG_TEXT[:500] + "abc"[doc_id % 3]) for doc_id in range(90)]
    assert_rows(
        exact_duplicate_groups(make_docs_df(spark, rows)),
        reference_duplicate_groups(rows),
    )


def test_deduplicates_on_normalized_text_and_preserves_original_text(spark):
    docs = make_docs_df(
        spark, [(1, " Été  CHAUD\n"), (2, "été chaud"), (3, "étéchaud")]
    )
    deduplicated_df = drop_exact_duplicates(docs, fold_case_and_space)
    assert rows_of(deduplicated_df.select("doc_id", "text")) == [
        (1, " Été  CHAUD\n"),
        (3, "étéchaud"),
    ]


def test_keeps_one_unmodified_row_per_text(spark, either_join):
    docs = make_edge_case_docs_df(spark)
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert set(rows_of(deduplicated_df)) <= set(rows_of(docs))
    assert_rows(
        deduplicated_df.select("doc_id"),
        [row[:1] for row in reference_duplicate_groups(EDGE_CASE_DOCS) if row[3]],
    )


def test_empty_input(spark):
    assert rows_of(exact_duplicate_groups(make_docs_df(spark, []))) == []


def test_query_matches_reference_sql(spark, sample_dir):
    assert_rows(
        queries.exact_duplicates(spark, sample_dir),
        run_corpus_sql(queries.EXACT_DUPLICATES_SQL, sample_dir),
    )
