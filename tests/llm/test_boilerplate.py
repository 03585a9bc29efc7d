from collections import Counter
from urllib.parse import urlsplit

from tests.helpers import assert_rows, make_df, rows_of
from tests.llm.corpus import LONG_TEXT, with_clashing_columns
from thermospell.llm import queries
from thermospell.llm.boilerplate import drop_site_boilerplate
from thermospell.llm.tables import read_corpus_table
from thermospell.llm.web import url_host, url_section, extract_visible_text
from thermospell.operators.joins import BROADCAST_LIMIT_SETTING

PAGE_SCHEMA = "page_id bigint, url string, text string"


def test_detects_boilerplate_per_host(spark):
    pages = [
        (1, "http://a.example/1", "menu\nhalf\n\none\none"),
        (2, "https://A.example:8080/2", " menu\r\nhalf\ntwo"),
        (3, "http://a.example/3", "three\nmenu\nmenu"),
        (4, "http://a.example/4", "Menu"),
        (5, "http://b.example/", "menu\nfive"),
        (6, "http://b.example/", "six"),
        (7, "http://alone.example/", "menu"),
    ]
    assert rows_of(
        drop_site_boilerplate(
            make_df(spark, pages, PAGE_SCHEMA), max_ratio=0.5, min_pages=2
        )
    ) == [
        (1, "a.example", "half\n\none\none", 4, 1),
        (2, "a.example", "half\ntwo", 3, 1),
        (3, "a.example", "three", 3, 2),
        (4, "a.example", "Menu", 1, 0),
        (5, "b.example", "menu\nfive", 2, 0),
        (6, "b.example", "six", 1, 0),
        (7, "alone.example", "menu", 1, 0),
    ]


def test_edge_case_rows_with_broadcast_disabled(spark, setting):
    setting(BROADCAST_LIMIT_SETTING, "-1")
    url = "http://a.example/"
    pages = [
        (1, url, "menu\nx"),
        (1, url, "menu\nx"),
        (None, url, f"{LONG_TEXT}\nmenu"),
        (2, url, None),
    ]
    pages += [
        (3, url, ""),
        (4, None, "menu"),
        (5, None, "menu"),
        (6, "no url", "menu"),
        (None, None, None),
    ]
    assert_rows(
        drop_site_boilerplate(
            with_clashing_columns(make_df(spark, pages, PAGE_SCHEMA))
        ),
        [(1, "a.example", "x", 2, 1)] * 2
        + [
            (None, "a.example", LONG_TEXT, 2, 1),
            (2, "a.example", "", 0, 0),
            (3, "a.example", "", 0, 0),
        ]
        + [
            (4, None, "menu", 1, 0),
            (5, None, "menu", 1, 0),
            (6, None, "menu", 1, 0),
            (None, None, "", 0, 0),
        ],
    )


def test_empty_input(spark):
    assert rows_of(drop_site_boilerplate(make_df(spark, [], PAGE_SCHEMA))) == []


def test_extracts_url_host_and_section(spark):
    urls = [
        "HTTP://me@Www.A.example:80/en/1?x=/y/",
        "//[::1]:80/page",
        "https://b.example?q=/a/",
        "mailto:x",
        None,
    ]
    parts = make_df(spark, list(enumerate(urls)), "n int, url string").select(
        "n", url_host("url"), url_section("url")
    )
    expected = [
        ("www.a.example", "en"),
        ("[::1]", ""),
        ("b.example", ""),
        (None, ""),
        (None, None),
    ]
    assert [row[1:] for row in rows_of(parts)] == expected


def test_extracts_visible_text(spark):
    expected_by_html = {
        '<!DOCTYPE html><title>T</title><script>a="</p>"</script><P>x <b>y</b>\n z<br>&lt;p&gt;': "T\nx y z\n<p>",
        "1 < 2 <!-- <p> --> &amp; 3<style>never closed<p>": "1 < 2 & 3",
        "<a" * 100_000: "<a" * 100_000,
        None: "",
    }
    pages = make_df(spark, [(html,) for html in expected_by_html], "html string")
    assert (
        dict(rows_of(pages.select("html", extract_visible_text("html"))))
        == expected_by_html
    )


def test_query_matches_python_reference(spark, sample_dir):
    pages = read_corpus_table(spark, sample_dir, "pages").select(
        "page_id", "url", extract_visible_text("html")
    )
    pages = [
        (page_id, urlsplit(url).hostname, text.split("\n"))
        for page_id, url, text in rows_of(pages)
    ]
    pages_per_host = Counter(host for _, host, _ in pages)
    pages_per_line = Counter(
        (host, line) for _, host, lines in pages for line in set(lines)
    )
    expected = []
    for page_id, host, lines in pages:
        content_lines = [
            line
            for line in lines
            if pages_per_line[host, line] <= max(2, pages_per_host[host] / 10)
        ]
        expected.append(
            (
                page_id,
                host,
                "\n".join(content_lines),
                len(lines),
                len(lines) - len(content_lines),
            )
        )
    assert any(row[4] for row in expected)
    assert_rows(queries.pages_without_boilerplate(spark, sample_dir), expected)
