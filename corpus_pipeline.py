"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Every stage except the
last returns unmodified rows of ``docs``, preserving extra columns regardless of their names. All stages treat null
text as empty, never truncate text, accept null or duplicate ids, and return an empty result for empty input.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size

from thermospell.llm import bpe
from thermospell.llm.exact_dedup import drop_exact_duplicates
from thermospell.llm.mixing import mix_sources
from thermospell.llm.quality import drop_low_quality
from thermospell.llm.queries import (
    EXACT_DEDUP_OPTIONS,
    MIX_OPTIONS,
    RANKS_FILE,
    SIMHASH_OPTIONS,
    SITE_COLUMNS,
    get_vocabulary_path,
)
from thermospell.llm.simhash import drop_near_duplicates
from thermospell.llm.tables import read_corpus_table, read_repartitioned
from thermospell.sources.storage import (
    Location,
    is_complete,
    new_scratch_path,
    temporary_folder,
    write_table,
)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the ``labels`` table.

    Documents scoring exactly 0.5 are kept, so nothing is dropped when there are no labels. A null source or language
    is treated as a regular site value, and duplicate rows are kept or dropped together.
    """
    return drop_low_quality(
        docs, read_corpus_table(spark, sf_dir, "labels"), **SITE_COLUMNS
    )


def dedup_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping one row with the largest id (nulls last), even among identical rows."""
    return drop_exact_duplicates(docs, **EXACT_DEDUP_OPTIONS)


def dedup_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each cluster of SimHash near-duplicates.

    Duplicate rows share a cluster, as do all texts with no words.
    """
    return drop_near_duplicates(docs, **SIMHASH_OPTIONS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice so that the sources reach their target weights.

    The null source sorts last. Duplicate rows are sampled separately, and rows with no words at their source's rate.
    """
    return mix_sources(docs, **MIX_OPTIONS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and the SHA-256 of the decoded text for each row.

    Empty text produces no tokens, and duplicate rows are encoded separately.
    """
    ranks = bpe.read_ranks(get_vocabulary_path(RANKS_FILE))
    return bpe.encode(docs, ranks, round_trip=True).select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", dedup_exact),
    ("simhash_near_dedup", dedup_near),
    ("source_mixing", mix),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result under ``output`` and reading it back.

    ``output`` defaults to a new scratch path in the shared directory. Pass the output path of an interrupted run on
    the same tables to resume after its last completed stage. Each attempt writes to its own directory, so nothing
    is overwritten.
    """
    docs = read_repartitioned(spark, sf_dir, "documents")
    output = output or new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage_dir = f"{output}/{name}"
        if completed_path := _find_completed_attempt(spark, stage_dir):
            docs = spark.read.parquet(completed_path)
        else:
            with temporary_folder(spark, name):
                docs = write_table(
                    stage(spark, docs, sf_dir), stage_dir, uuid.uuid4().hex
                )
    return docs


def _find_completed_attempt(spark: SparkSession, folder: str) -> str | None:
    attempt_paths = (f"{folder}/{name}" for name in Location(spark, folder).names())
    return next((path for path in attempt_paths if is_complete(spark, path)), None)
