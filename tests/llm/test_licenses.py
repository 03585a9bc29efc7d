import re

import pytest

from tests.helpers import assert_rows, get_physical_plan, rows_of
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    run_corpus_sql,
    make_docs_df,
    make_edge_case_docs_df,
)
from thermospell.llm import queries
from thermospell.llm.license_templates import NOTICE_TEMPLATES, LicenseTemplate
from thermospell.llm.licenses import scan_licenses


def test_license_names_require_exact_token_match(spark):
    texts = [
        "MIT license; (cc-BY) and the GNU\nGeneral_Public  License, mit LICENSE",
        "cc cc by by cc",
        "gnu general license, apache licenses, ccby, mit license, MİT license",
        "license",
        f"{LONG_TEXT} apache license",
        "mit license " * 5000,
    ]
    assert rows_of(scan_licenses(make_docs_df(spark, list(enumerate(texts))))) == [
        (0, 12, 4, 0, 10, "cc-by,gpl,mit", "cc-by,gpl,mit", 1.0),
        (1, 5, 1, 1, 1, "cc-by", "cc-by", 1.0),
        (2, 9, 0, None, None, "", "", 0.0),
        (3, 1, 0, None, None, "", "", 0.0),
        (4, 60_002, 1, 60_000, 60_000, "apache", "apache", 1.0),
        (5, 10_000, 5000, 0, 9998, "mit", "mit", 1.0),
    ]


def test_detects_every_notice_without_false_positives(spark):
    docs = make_docs_df(
        spark,
        [
            (doc_id, f"Some words. {notice.text}. More.")
            for doc_id, notice in enumerate(NOTICE_TEMPLATES)
        ],
    )
    for row in scan_licenses(docs).collect():
        assert set(row.labels.split(",")) == {
            NOTICE_TEMPLATES[row.doc_id].label,
            *filter(None, row.base_labels.split(",")),
        }
        assert row.score == 1.0


def test_notice_match_requires_aligned_rare_words_and_key_phrases(spark):
    # Synthetic license template. Every text contains the stop words, so the animal names make up its rarer half.
    template = LicenseTemplate(
        "zoo",
        "the okapi and the tapir of the quokka or the ibis gnu yak lynx emu a",
        ("the okapi",),
    )
    texts = [
        template.text,
        template.text.replace("quokka", "very quiet quokka"),
        template.text.replace("tapir", "horse"),
        template.text.replace("the okapi", "an okapi"),
        template.text.replace("quokka", "quokka" + " so" * 30),
        *["the and of or a"] * 20,
    ]
    docs = make_docs_df(spark, list(enumerate(texts)))
    actual = rows_of(
        scan_licenses(docs, [template]).select("doc_id", "labels", "score")
    )
    assert actual[:2] == [(0, "zoo", 1.0), (1, "zoo", 1.0)]
    assert actual[2] == (2, "zoo", pytest.approx(7 / 8, abs=0.02))
    assert {row[1:] for row in actual[3:]} == {("", 0.0)}


def test_edge_case_rows(spark):
    licensed_rows = [(None, "MIT License", None, None)] * 2 + [(8, "cc by", "en", "a")]
    docs = make_edge_case_docs_df(spark).unionByName(
        make_docs_df(spark, licensed_rows), allowMissingColumns=True
    )
    token_counts = [
        (doc_id, len(re.findall("[0-9A-Za-z\x80-\U0010ffff]+", text or "")))
        for doc_id, text, *_ in EDGE_CASE_DOCS
    ]
    expected = [(None, 2, 1, 0, 0, "mit", "mit", 1.0)] * 2 + [
        (8, 2, 1, 0, 0, "cc-by", "cc-by", 1.0)
    ]
    assert_rows(
        scan_licenses(docs),
        expected + [(*row, 0, None, None, "", "", 0.0) for row in token_counts],
    )


def test_empty_input(spark):
    assert rows_of(scan_licenses(make_docs_df(spark, []))) == []


def test_query_matches_reference_sql_without_python_udfs(spark, sample_dir):
    result_df = queries.document_licenses(spark, sample_dir)
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD", get_physical_plan(result_df)
    )
    assert_rows(
        result_df.drop("labels", "score"),
        run_corpus_sql(queries.LICENSE_NAMES_SQL, sample_dir),
    )
