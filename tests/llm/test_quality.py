import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from tests.helpers import make_df, rows_of
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    make_docs_df,
    make_edge_case_docs_df,
    make_random_text,
    with_clashing_columns,
)
from thermospell.llm import quality, queries
from thermospell.llm.tables import read_corpus_table
from thermospell.llm.text_classifier import TextClassifier
from thermospell.operators.joins import BROADCAST_LIMIT_SETTING

LABEL_SCHEMA = "doc_id bigint, quality int"
TEXT_SCORE_SCHEMA = "key string, site struct<host string, path string>, text_score double, evidence double"


def test_held_out_accuracy(spark, sample_dir):
    docs_df, labels_df = (
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 2 == 0
    scores_df = quality.score_quality(
        docs_df, labels_df.filter(~is_held_out), **queries.SITE_COLUMNS
    )
    keep_rates_df = (
        scores_df.join(labels_df.filter(is_held_out), "doc_id")
        .groupBy("quality")
        .agg(avg(col("keep").cast("int")))
    )
    (_, false_positive_rate), (_, true_positive_rate) = rows_of(keep_rates_df)
    assert false_positive_rate < 0.05 and true_positive_rate > 0.98


def test_query_scores_every_document(spark, sample_dir):
    scores_df = queries.document_quality(spark, sample_dir).filter(
        col("score").between(0, 1)
    )
    docs_df = read_corpus_table(spark, sample_dir, "documents")
    assert rows_of(scores_df.select("doc_id")) == rows_of(docs_df.select("doc_id"))


def test_estimate_priors_recovers_true_parameters(spark):
    rng, rows = np.random.default_rng(0), []
    for host, host_rate in enumerate(rng.beta(0.7 * 10, 0.3 * 10, 600)):
        for path_rate in rng.beta(
            host_rate * 30, (1 - host_rate) * 30, rng.integers(1, 12)
        ):
            n_docs = rng.integers(1, 80)
            n_good = float(rng.binomial(n_docs, path_rate))
            rows.append((str(host), float(n_docs), n_good, n_good))
    priors = quality.estimate_priors(
        make_df(spark, rows, "host string, n double, good double, squares double")
    )
    assert priors == pytest.approx((0.7, 10, 30), rel=0.15)


def test_site_priors_score_ambiguous_documents_with_shrinkage_for_sparse_sites(spark):
    site_counts = {
        "good/a": (200, 0),
        "good/b": (200, 4),
        "good/spam": (20, 80),
        "good/new": (0, 0),
        "bad/a": (2, 200),
    }
    site_counts |= {
        "bad/b": (0, 200),
        "bad/new": (0, 0),
        "tiny/a": (0, 1),
        "unknown/a": (0, 0),
    }
    rows = []
    for name, (n_good, n_bad) in site_counts.items():
        site = tuple(name.split("/"))
        rows += (
            [("", site, 1.0, 30.0)] * n_good
            + [("", site, 0.0, -30.0)] * n_bad
            + [(name, site, 0.5, 0.0)]
        )
    scored = quality.with_site_posteriors(
        make_df(spark, rows, TEXT_SCORE_SCHEMA)
    ).collect()
    ambiguous_scores = {row.key: row.score for row in scored if row.key}
    expected_order = ["bad/b", "bad/new", "tiny/a", "unknown/a", "good/new", "good/a"]
    assert sorted(expected_order, key=ambiguous_scores.get) == expected_order
    assert ambiguous_scores["good/spam"] == pytest.approx(0.2, abs=0.02)
    assert ambiguous_scores["unknown/a"] == pytest.approx(
        np.mean([row[2] for row in rows]), abs=0.001
    )
    assert all(
        row.score == pytest.approx(row.text_score, abs=1e-6)
        for row in scored
        if not row.key
    )


def test_edge_case_rows_and_labels_with_broadcast_disabled(spark, setting, monkeypatch):
    setting(BROADCAST_LIMIT_SETTING, "-1")
    original_fit = TextClassifier.fit
    training_sizes = []
    monkeypatch.setattr(
        TextClassifier,
        "fit",
        lambda x, y: training_sizes.append(len(y)) or original_fit(x, y),
    )
    # Synthetic spam documents.
    spam_docs = [
        (doc_id, "BUY!! NOW$$$ " * 40) for doc_id in (*range(100, 130), None, 8)
    ]
    good_docs = [
        (doc_id, make_random_text(doc_id, doc_id - 160)) for doc_id in range(200, 260)
    ]
    docs_df = with_clashing_columns(
        make_docs_df(spark, EDGE_CASE_DOCS + spam_docs + good_docs)
    )
    labels = [(doc_id, int(doc_id >= 200)) for doc_id in range(100, 300)] + [
        (None, 1),
        (1, None),
        (2, 7),
        (200, 1),
    ]
    filtered_df = quality.drop_low_quality(
        docs_df, make_df(spark, labels, LABEL_SCHEMA), "source", "lang", max_examples=50
    )
    texts = {row[1] for row in rows_of(filtered_df)}
    assert training_sizes == [50] and filtered_df.dtypes == docs_df.dtypes
    assert spam_docs[0][1] not in texts and texts >= {
        make_random_text(8, 80),
        make_random_text(12, 60),
        *(text for _, text in good_docs),
    }


def test_keeps_all_edge_case_rows_without_labels(spark):
    scores_df = quality.score_quality(
        make_edge_case_docs_df(spark),
        make_df(spark, [], LABEL_SCHEMA),
        "source",
        "lang",
    )
    assert rows_of(scores_df.select("score", "keep")) == [(0.5, True)] * len(
        EDGE_CASE_DOCS
    )


def test_empty_input(spark):
    assert (
        rows_of(
            quality.score_quality(
                make_docs_df(spark, []),
                make_df(spark, [(1, 1)], LABEL_SCHEMA),
                "source",
                "lang",
            )
        )
        == []
    )
