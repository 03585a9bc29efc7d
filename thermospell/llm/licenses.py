"""Licence detection with a positional index of rare words, using only built-in Spark functions.

1. The first pass computes the document frequency of each template word. Each template is indexed by the half of
   its words with the highest inverse document frequency (IDF), along with their offsets.
2. The second pass looks up every document's words in that index. Each hit implies a start position for its template.
3. Hits that agree on the start position are combined, and scored by their share of the template's indexed IDF.
4. A match requires the template's key phrases at that position. This filter runs before the hits are shuffled,
   since it eliminates almost all of them; texts are never shuffled.

The index is broadcast: it has at most one row per template word, regardless of corpus size.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_prepend,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    contains,
    count,
    count_if,
    desc,
    explode,
    forall,
    from_json,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    log,
    posexplode,
    regexp_extract_all,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    translate,
    try_element_at,
    when,
    zeroifnull,
)

from thermospell.llm.license_templates import TEMPLATES, LicenseTemplate
from thermospell.llm.rows import repeat_rows, row_key

# Matches runs of digits, lowercase letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Sentinel prepended to every document's words, so counts and results include documents without any template words.
_MATCH_ALL_KEY = ""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_score: float = 0.6,
    slack: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Detect the licences named or quoted in each row's text. Matching is case-insensitive for ASCII letters only.

    A notice must score ``min_score`` on its rare words, each within ``slack`` words of its expected position. Columns:

    - ``doc_id``, and the text's word count ``n_words``;
    - ``n_base``: the number of licence name matches; ``first_word``, ``last_word``: their minimum and maximum
      zero-based start position, or null;
    - ``base_labels`` for names, and ``labels`` for names and notices: distinct, sorted and comma-separated;
    - ``score``: the best match's score, 1 for a name, and 0 if nothing matches.

    Null text is treated as empty, and long texts are never truncated. Each input row produces one output row, even
    with a null or duplicate id. IDF ties are broken by word offset. Empty input gives an empty result.
    """
    texts = docs.select(
        row_key(id_column, text_column).alias("key"),
        _words(col(text_column)).alias("words"),
    )
    index = _build_rare_word_index(
        _explode_template_words(docs.sparkSession, templates, slack), texts
    )
    hits = _find_verified_hits(texts, index)

    # Deduplicate rows before the shuffle, keeping a count to restore the duplicates at the end.
    hits = hits.groupBy(hits.columns).agg(count("*").alias("copies")).repartition("key")
    proximity_window = (
        Window.partitionBy("key", "template")
        .orderBy("start")
        .rangeBetween(-slack, slack)
    )
    hits = hits.withColumn(
        "agreeing", collect_set(struct("offset", "weight")).over(proximity_window)
    )
    score = F.round(
        aggregate(
            sort_array("agreeing"), lit(0.0), lambda total, hit: total + hit.weight
        ),
        9,
    )
    hits = hits.withColumn("score", score)

    is_match = col("score") >= min_score
    name_start = when(col("is_name"), col("start"))
    results = hits.groupBy("key", "n_words").agg(
        count_if(col("is_name") & (col("rarity") == 1)).alias("n_base"),
        F.min(name_start).alias("first_word"),
        F.max(name_start).alias("last_word"),
        _collect_labels_where(col("is_name")).alias("base_labels"),
        _collect_labels_where(col("is_name") | is_match).alias("labels"),
        F.max(when(is_match, col("score")).otherwise(0.0)).alias("score"),
        F.max("copies").alias("copies"),
    )
    return repeat_rows(results, col("copies")).select(
        "key.doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        "base_labels",
        "labels",
        "score",
    )


def _words(text: Column) -> Column:
    lowered = translate(coalesce(text, lit("")), ascii_uppercase, ascii_lowercase)
    return regexp_extract_all(lowered, lit(WORD_PATTERN), 0)


def _join_padded_words(words: Column) -> Column:
    """Join words with spaces and pad both ends, so substring checks match whole words only."""
    return concat(lit(" "), array_join(words, " "), lit(" "))


def _explode_template_words(
    spark: SparkSession, templates: Sequence[LicenseTemplate], slack: int
) -> DataFrame:
    """Return one row per word of each template."""
    template_array = from_json(
        lit(
            json.dumps(
                [
                    {"template": template_id, **asdict(template)}
                    for template_id, template in enumerate(templates)
                ]
            )
        ),
        "array<struct<template int, label string, text string, key_phrases array<string>>>",
    )
    is_name = size("key_phrases") == 0
    words = _words(col("text"))
    phrases = when(is_name, array("text")).otherwise(col("key_phrases"))
    return (
        spark.range(1, numPartitions=1)
        .select(inline(template_array))
        .select(
            "template",
            "label",
            is_name.alias("is_name"),
            when(is_name, 0).otherwise(slack).alias("slack"),
            size(words).alias("length"),
            transform(phrases, lambda phrase: _join_padded_words(_words(phrase))).alias(
                "phrases"
            ),
            posexplode(words).alias("offset", "word"),
        )
    )


def _build_rare_word_index(template_words: DataFrame, texts: DataFrame) -> DataFrame:
    """Index the rarer half of each template's words, with a 1-based ``rarity`` rank and normalised IDF ``weight``."""
    vocabulary = [
        word for (word,) in template_words.select("word").distinct().collect()
    ]
    in_vocab_words = array_distinct(
        F.filter("words", lambda word: word.isin(vocabulary))
    )
    doc_words = texts.select(
        explode(array_prepend(in_vocab_words, _MATCH_ALL_KEY)).alias("word")
    )
    doc_counts = dict(doc_words.groupBy("word").count().collect())

    doc_freq = zeroifnull(
        try_element_at(
            from_json(lit(json.dumps(doc_counts)), "map<string, bigint>"), "word"
        )
    )
    idf = log((doc_counts.get(_MATCH_ALL_KEY, 0) + 1) / (doc_freq + 1)) + 1
    template_window = Window.partitionBy("template")
    return (
        template_words.withColumn("idf", idf)
        .withColumn(
            "rarity", row_number().over(template_window.orderBy(desc("idf"), "offset"))
        )
        .filter(2 * col("rarity") <= col("length") + 1)
        .withColumn("weight", col("idf") / F.sum("idf").over(template_window))
    )


def _find_verified_hits(texts: DataFrame, index: DataFrame) -> DataFrame:
    """Return the index hits that pass the key phrase check, plus one row per document with null template columns."""
    exploded_words = posexplode(concat(array(lit(_MATCH_ALL_KEY)), "words")).alias(
        "number", "word"
    )
    hits = texts.select("*", exploded_words).join(broadcast(index), "word", "left")
    hits = hits.filter((col("number") == 0) | isnotnull("template"))

    start = col("number") - 1 - col("offset")
    span_start = greatest(start - col("slack"), lit(0))
    span_end = start + col("length") + col("slack")
    # The explode stops Spark from merging the filter below into this step, which would copy all words to each hit.
    span_text = explode(
        array(
            _join_padded_words(F.slice("words", span_start + 1, span_end - span_start))
        )
    ).alias("place")
    columns = [
        "key",
        "n_words",
        "template",
        "label",
        "is_name",
        "start",
        "offset",
        "rarity",
        "weight",
    ]
    hits = hits.withColumns(
        {"n_words": size("words").cast("bigint"), "start": start.cast("bigint")}
    )
    has_phrases = forall("phrases", lambda phrase: contains("place", phrase))
    return (
        hits.select(*columns, "phrases", span_text)
        .filter(isnull("template") | has_phrases)
        .select(columns)
    )


def _collect_labels_where(condition: Column) -> Column:
    return array_join(sort_array(collect_set(when(condition, col("label")))), ",")
