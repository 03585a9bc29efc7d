"""Small test corpora. All texts here are synthetic."""

import random

import duckdb

from tests.helpers import make_df

DOC_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "key row salt salts count score keep kept size copies group node lot doc seed start words content digest "
    "fingerprint host site label token_ids decoded norm bucket rank part first passages target"
).split()


def make_random_text(seed, num_words):
    """Generate a text of random words. Texts from different seeds have almost no overlap."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


LONG_TEXT = make_random_text("long", 60_000)

# Covers nulls in every column; empty, blank and very long texts; and duplicate texts, ids and rows.
EDGE_CASE_DOCS = [
    (1, None, "en", "a"),
    (2, "", None, "a"),
    (3, " \t\n\x0b\x0c\r ", "en", None),
    (4, "One", None, None),
    (5, "one", "en", "b"),
    (6, "Ünï ÇØDÉ K 漢字 🙂\x00 it's <|endoftext|>  end \n", "de", "é"),
    (7, LONG_TEXT, "en", "b"),
    (8, make_random_text(8, 80), "en", "b"),
    (8, make_random_text(8, 80), "en", "b"),
    (9, make_random_text(8, 80), "fr", "a"),
    (10, make_random_text(10, 70), "en", "a"),
    (10, make_random_text(11, 70), "en", "a"),
    (None, make_random_text(10, 70), "en", "b"),
    (None, make_random_text(12, 60), "en", "b"),
    (None, None, None, None),
    (-(2**63), make_random_text(13, 5), "en", "B"),
    (2**63 - 1, make_random_text(13, 5), "en", ""),
]


def make_docs_df(spark, rows, num_partitions=3):
    """Build a repartitioned DataFrame from ``DOC_SCHEMA`` rows or (id, text) pairs."""
    return make_df(
        spark, [(*row, "en", "web")[:4] for row in rows], DOC_SCHEMA
    ).repartition(num_partitions)


def with_clashing_columns(df):
    return df.selectExpr(
        "*", *[f"'{name}' AS `{name}`" for name in [*CLASHING_COLUMNS, "a.b"]]
    )


def make_edge_case_docs_df(spark):
    return with_clashing_columns(make_docs_df(spark, EDGE_CASE_DOCS))


def run_corpus_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "labels", "pages"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).fetchall()
