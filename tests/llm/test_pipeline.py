import hashlib
import shutil
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.helpers import make_arrow_table, assert_rows, rows_of
from tests.llm.corpus import (
    DOC_SCHEMA,
    EDGE_CASE_DOCS,
    run_corpus_sql,
    make_edge_case_docs_df,
)
from thermospell.llm.simhash import fingerprint


def read_stage_results(spark, data_dir, shared_dir):
    corpus_pipeline.run(spark, str(data_dir))
    return [
        pq.read_table(next(shared_dir.glob(f"*/corpus-*/{name}")))
        for name, _ in corpus_pipeline.STAGES
    ]


def assert_tokens_match_docs(tokens, docs):
    digests = [
        (row[0], hashlib.sha256((row[1] or "").encode()).hexdigest()) for row in docs
    ]
    assert Counter(rows_of(tokens.select(["doc_id", "decoded_sha256"]))) == Counter(
        digests
    )


def write_empty_labels(data_dir):
    pq.write_table(
        make_arrow_table([], "doc_id bigint, quality int"), data_dir / "labels.parquet"
    )


def test_each_stage_consumes_previous_stage_output(
    spark, sample_dir, tmp_path, shared_dir
):
    docs = run_corpus_sql(
        "SELECT doc_id, text, lang, source FROM documents", sample_dir
    )
    longest_good_sql = "SELECT arg_max(text, n_chars) FROM documents JOIN labels USING (doc_id) WHERE quality"
    longest = run_corpus_sql(longest_good_sql, sample_dir)
    docs.append((-1, f"{longest[0][0]} indeed", "en", "near copies"))
    pq.write_table(make_arrow_table(docs, DOC_SCHEMA), tmp_path / "documents.parquet")
    shutil.copy(f"{sample_dir}/labels.parquet", tmp_path)

    *stages, tokens = read_stage_results(spark, tmp_path, shared_dir)
    filtered, exact_deduped, near_deduped, mixed = map(rows_of, stages)
    assert (
        set(docs) > set(filtered) > set(exact_deduped) > set(near_deduped) >= set(mixed)
    )

    retained_ids = {row[0] for row in filtered}
    labels = run_corpus_sql("SELECT doc_id, quality FROM labels", sample_dir)
    assert sum(
        (doc_id in retained_ids) == label for doc_id, label in labels
    ) > 0.98 * len(labels)
    assert sorted(row[1] for row in exact_deduped) == sorted(
        {row[1] for row in filtered}
    )
    fingerprints = [fingerprint(row[1].encode()) % 2**64 for row in near_deduped]
    assert sum(
        (a ^ b).bit_count() <= 2 for a in fingerprints for b in fingerprints
    ) == len(fingerprints)
    words_before, words_after = (
        sum(len(row[1].split()) for row in rows) for rows in (near_deduped, mixed)
    )
    assert (
        abs(words_after / words_before - 1.5) < 0.03
        and max(Counter(mixed).values()) == 2
    )
    assert_tokens_match_docs(tokens, mixed)


def test_edge_case_rows(spark, tmp_path, shared_dir):
    docs_df = make_edge_case_docs_df(spark)
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    write_empty_labels(tmp_path)
    *stages, tokens = read_stage_results(spark, tmp_path, shared_dir)
    assert all(stage.column_names == docs_df.columns for stage in stages)
    assert [len(stage) for stage in stages[:3]] == [len(EDGE_CASE_DOCS), 11, 9]
    assert_tokens_match_docs(tokens, rows_of(stages[-1]))


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    pq.write_table(
        make_arrow_table(EDGE_CASE_DOCS, DOC_SCHEMA), tmp_path / "documents.parquet"
    )
    output_dir, calls = tmp_path / "output", []
    partial_output = output_dir / "named" / "0" / "part-0.parquet"

    def filter_english(spark, docs, sf_dir):
        calls.append("english")
        return docs.filter("lang = 'en'")

    def drop_null_ids(spark, docs, sf_dir):
        calls.append("named")
        if not partial_output.exists():
            partial_output.parent.mkdir(parents=True)
            pq.write_table(
                make_arrow_table(EDGE_CASE_DOCS[:1], DOC_SCHEMA), partial_output
            )
            raise InterruptedError
        return docs.dropna(subset="doc_id")

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("english", filter_english), ("named", drop_null_ids)],
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, str(tmp_path), str(output_dir))
    expected = [row for row in EDGE_CASE_DOCS if row[2] == "en" and row[0] is not None]
    for _ in range(2):
        assert_rows(
            corpus_pipeline.run(spark, str(tmp_path), str(output_dir)), expected
        )
    assert calls == ["english", "named", "named"] and partial_output.exists()


def test_empty_input(spark, tmp_path):
    pq.write_table(make_arrow_table([], DOC_SCHEMA), tmp_path / "documents.parquet")
    write_empty_labels(tmp_path)
    assert rows_of(corpus_pipeline.run(spark, str(tmp_path))) == []
