"""Queries that run each operator on its full table with production settings. Each takes ``(spark, data_dir)``.

Queries that can be expressed in SQL are followed by a constant with the DuckDB reference query used in tests.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, sha2, size

from thermospell.llm import bpe
from thermospell.llm.boilerplate import drop_site_boilerplate
from thermospell.llm.exact_dedup import exact_duplicate_groups
from thermospell.llm.licenses import scan_licenses
from thermospell.llm.mixing import plan_mix
from thermospell.llm.passages import remove_repeated_passages
from thermospell.llm.quality import score_quality
from thermospell.llm.simhash import near_duplicate_groups
from thermospell.llm.tables import read_corpus_table, read_repartitioned
from thermospell.llm.token_files import read_token_files, write_token_files
from thermospell.llm.top_k import top_inner_products
from thermospell.llm.web import extract_visible_text
from thermospell.sources.storage import new_scratch_path

# Documents have no URL, so use source as a proxy for the host and language as a proxy for the path.
SITE_COLUMNS = {"host": "source", "path": "lang"}
EXACT_DEDUP_OPTIONS = {"keep": "largest"}
SIMHASH_OPTIONS = {"shingle_words": 3, "max_distance": 2}
MIX_OPTIONS = {"weights": (5, 2, 1), "budget": 1.5, "max_copies": 2}

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2


def get_vocabulary_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return near_duplicate_groups(
        read_repartitioned(spark, data_dir, "documents"), **SIMHASH_OPTIONS
    )


def pages_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's visible text and remove lines that appear on more than 10% of its host's pages."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return drop_site_boilerplate(
        pages.select("page_id", "url", extract_visible_text("html").alias("text"))
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that are repeated from an earlier document."""
    return remove_repeated_passages(read_corpus_table(spark, data_dir, "documents"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses that each document names or quotes."""
    return scan_licenses(read_repartitioned(spark, data_dir, "documents"))


# Covers the ``document_licenses`` columns that are determined by license name matches.
LICENSE_NAMES_SQL = r"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, row_number() OVER () AS row_id
    FROM documents
), numbered AS (
    SELECT row_id, unnest(words) AS word, unnest(range(len(words))) AS start FROM worded
), places AS (
    SELECT row_id, start, CASE
        WHEN [word, lead(word) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w]
            = ['gnu', 'general', 'public', 'license'] THEN 'gpl'
        WHEN word IN ('apache', 'mit') AND lead(word) OVER w = 'license' THEN word
        WHEN word = 'cc' AND lead(word) OVER w = 'by' THEN 'cc-by' END AS label
    FROM numbered WINDOW w AS (PARTITION BY row_id ORDER BY start) QUALIFY label IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(start) AS n_base, min(start) AS first_word, max(start) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM worded LEFT JOIN places USING (row_id) GROUP BY row_id, doc_id, n_words
"""


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning the token count and digests of the token ids and decoded text."""
    ranks = bpe.read_ranks(get_vocabulary_path(RANKS_FILE, tokenizer_dir))
    return bpe.encode(
        read_repartitioned(spark, data_dir, "documents"), ranks, round_trip=True
    ).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five vectors by inner product for each vector whose id is divisible by 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return top_inner_products(
        vectors.filter(col("vec_id") % 50 == 0), vectors, k=5, scale=256.0
    )


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM (SELECT DISTINCT * FROM vectors WHERE vec_id % 50 = 0) q JOIN vectors c ON c.vec_id <> q.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each document is good from its text and source, and flag whether to keep it."""
    docs = read_repartitioned(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels")
    return score_quality(docs, labels, **SITE_COLUMNS)


def stored_token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, token count and checksum."""
    output_dir = new_scratch_path(spark, "token-files")
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_files(
        docs, output_dir, get_vocabulary_path(TOKENIZER_FILE, tokenizer_dir), END_ID
    )
    return read_token_files(spark, output_dir, as_bytes=True).selectExpr(
        "doc_id",
        "start",
        "length(token_ids) div 4 AS n_tokens",
        "crc32(token_ids) AS ids_crc32",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the document with the largest id as the one to keep."""
    return exact_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), **EXACT_DEDUP_OPTIONS
    )


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    row_number() OVER (same ORDER BY doc_id DESC NULLS LAST) = 1 AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words to take from each document for a data mix 1.5 times the corpus size."""
    return plan_mix(read_corpus_table(spark, data_dir, "documents"), **MIX_OPTIONS)
