"""Document quality scoring with hierarchical empirical Bayes, combining text evidence with site-level priors.

A classifier computes the evidence for each document, and its scores are summed by path and host. Each path's rate
of good documents is shrunk toward its host's rate, and each host's toward the corpus rate, with more shrinkage for
smaller groups. Prior strengths are estimated from the corpus, using the variance between hosts and between paths
in excess of sampling noise. The resulting leave-one-out rate is the prior that the document's evidence updates.
The site therefore decides borderline documents, while clear cases are decided by their text regardless of site.

Texts are read once and never shuffled. All site statistics are sums, partially aggregated before the shuffle.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    min_by,
    struct,
    xxhash64,
    zeroifnull,
)

from thermospell.llm.batches import (
    make_rowwise_arrow_udf,
    configure_arrow_batch_size,
    to_utf8_bytes,
)
from thermospell.llm.rows import row_key, drop_by_key
from thermospell.llm.text_classifier import FEATURE_COUNT, TextClassifier, text_measures
from thermospell.operators.joins import lookup_join
from thermospell.sources.storage import materialize

MAX_EXAMPLES = 20_000
# Lower and upper bounds on prior strength, as document pseudo-counts.
WEAKEST_PRIOR, STRONGEST_PRIOR = 2.0, 1e9


class Priors(NamedTuple):
    """Corpus-wide rate of good documents, and the host and path prior strengths as document pseudo-counts."""

    rate: float
    host_strength: float
    path_strength: float


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column | str,
    path: Column | str,
    threshold: float = 0.5,
    max_examples: int = MAX_EXAMPLES,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> DataFrame:
    """Estimate the probability that each document is good; see ``web`` to derive ``host`` and ``path`` from a URL.

    ``labels`` contains ids and labels (1 for good, 0 for bad). The classifier is trained on at most ``max_examples``
    labelled rows, sampled by hash; all other steps use every row. Returns ``doc_id``, the classifier's
    ``text_score``, ``host_rate``, ``path_rate``, the final ``score``, and ``keep``, which is true when the score is
    at least ``threshold``.

    Null texts are treated as empty, and long texts are not truncated. A null host or path forms its own group.
    Labels other than 0 or 1, including nulls, are ignored, and multiple labels for an id are averaged. Without
    labels every score is 0.5. Rows with null or duplicate ids are scored normally. Empty input produces empty output.
    """
    scored = _compute_scores(
        docs, labels, host, path, max_examples, id_column, text_column, label_column
    )
    keep = (col("score") >= threshold).alias("keep")
    return scored.select(
        "key.doc_id", "text_score", "host_rate", "path_rate", "score", keep
    )


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column | str,
    path: Column | str,
    threshold: float = 0.5,
    max_examples: int = MAX_EXAMPLES,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> DataFrame:
    """Drop rows that ``score_quality`` scores below ``threshold``, preserving all input columns."""
    scored = _compute_scores(
        docs, labels, host, path, max_examples, id_column, text_column, label_column
    )
    return drop_by_key(
        docs,
        row_key(id_column, text_column, host, path),
        scored.filter(col("score") < threshold),
    )


def with_site_posteriors(df: DataFrame) -> DataFrame:
    """Add ``host_rate``, ``path_rate`` and ``score`` to rows with ``key``, ``site``, ``text_score`` and ``evidence``.

    ``site`` is a struct of ``host`` and ``path``.
    """
    text_score = col("text_score")
    n = col("n")
    good = col("good")
    paths = df.groupBy("site").agg(
        F.count("*").cast("double").alias("n"),
        F.sum(text_score).alias("good"),
        F.sum(text_score * text_score).alias("squares"),
    )
    # Wrap the host in a struct to make the join null-safe.
    paths = materialize(paths.withColumn("host", struct("site.host")), "path-counts")
    rate, host_strength, path_strength = estimate_priors(paths)

    def weight(count: Column) -> Column:
        """Return a document's weight in its host's rate, discounted so that one large path cannot dominate."""
        return path_strength / (count + path_strength)

    hosts = paths.groupBy("host").agg(
        F.sum(weight(n) * n).alias("host_n"), F.sum(weight(n) * good).alias("host_good")
    )
    df = lookup_join(
        df,
        lookup_join(paths, hosts, ["host"], ["site"]).drop("host", "squares"),
        ["site"],
        ["key"],
    )

    host_n = col("host_n") - weight(n) * n + weight(n - 1) * (n - 1)
    host_good = (
        col("host_good") - weight(n) * good + weight(n - 1) * (good - text_score)
    )
    df = df.withColumn(
        "host_rate", (host_good + host_strength * rate) / (host_n + host_strength)
    )
    df = df.withColumn(
        "path_rate",
        (good - text_score + path_strength * col("host_rate"))
        / (n - 1 + path_strength),
    )
    prior = least(greatest("path_rate", lit(1e-12)), lit(1 - 1e-12))
    return df.withColumn("score", _sigmoid(col("evidence") + log(prior / (1 - prior))))


def estimate_priors(paths: DataFrame) -> Priors:
    """Estimate priors from within-path, between-path and between-host score variance, using the method of moments."""
    n, good = col("n"), col("good")
    hosts = paths.groupBy("host").agg(
        *(F.sum(name).alias(name) for name in ("n", "good", "squares")),
        F.count("*").alias("paths"),
        F.sum(good * good / n).alias("by_path"),
        F.sum(n * n).alias("path_pairs"),
    )
    total = hosts.agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in hosts.columns[1:]),
        F.count("*").alias("hosts"),
        F.sum(good * good / n).alias("by_host"),
        F.sum(col("path_pairs") / n).alias("path_sizes"),
        F.sum(n * n).alias("host_pairs"),
    ).first()
    rate = (total.good + 1) / (total.n + 2)
    if not total.n:
        return Priors(rate, STRONGEST_PRIOR, STRONGEST_PRIOR)

    def estimate_variance(excess: float, degrees_of_freedom: float) -> float:
        return max(excess, 0) / degrees_of_freedom if degrees_of_freedom > 0.5 else 0.0

    # One maximum-variance pseudo-observation keeps the estimate positive when paths are tiny or uniform.
    within_var = (total.squares - total.by_path + rate * (1 - rate)) / (
        total.n - total.paths + 1
    )
    noise = (total.paths - total.hosts) * within_var
    path_var = estimate_variance(
        total.by_path - total.by_host - noise, total.n - total.path_sizes
    )
    noise = (total.hosts - 1) * within_var + (
        total.path_sizes - total.path_pairs / total.n
    ) * path_var
    host_var = estimate_variance(
        total.by_host - total.good**2 / total.n - noise,
        total.n - total.host_pairs / total.n,
    )
    strengths = (
        within_var / max(between_var, within_var / STRONGEST_PRIOR)
        for between_var in (host_var, path_var)
    )
    return Priors(rate, *(max(strength, WEAKEST_PRIOR) for strength in strengths))


def _compute_scores(
    docs: DataFrame,
    labels: DataFrame,
    host: Column | str,
    path: Column | str,
    max_examples: int,
    id_column: str,
    text_column: str,
    label_column: str,
) -> DataFrame:
    configure_arrow_batch_size(docs.sparkSession)
    df = docs.select(
        row_key(id_column, text_column, host, path).alias("key"),
        struct(host, path).cast("struct<host string, path string>").alias("site"),
        make_rowwise_arrow_udf(text_measures, "array<float>")(
            to_utf8_bytes(text_column)
        ).alias("measures"),
    )
    df = materialize(df, "text-measures")
    labels = labels.select(
        col(id_column).cast("bigint"), col(label_column).cast("double")
    ).toDF("doc_id", "label")
    examples = _sample_training_examples(df, labels, max_examples)
    classifier = TextClassifier.fit(
        _to_feature_matrix(examples["measures"].combine_chunks()),
        examples["label"].to_numpy(),
    )

    def compute_evidence(features: pa.Array) -> pa.Array:
        return pa.array(classifier.evidence(_to_feature_matrix(features)))

    df = df.select(
        "key",
        "site",
        arrow_udf(compute_evidence, "double")("measures").alias("evidence"),
    )
    return with_site_posteriors(
        df.withColumn("text_score", _sigmoid(col("evidence") + classifier.prior))
    )


def _sample_training_examples(
    df: DataFrame, labels: DataFrame, max_examples: int
) -> pa.Table:
    """Sample the features and labels of at most ``max_examples`` documents, one per id."""
    labels = (
        labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    features = df.groupBy("key.doc_id").agg(
        min_by("measures", "key.digest").alias("measures")
    )
    examples = materialize(features.join(labels, "doc_id"), "labelled-measures")
    # Downsample first so the rows sent to the final sort stay close to the limit, regardless of the number of tasks.
    sample_key = xxhash64("doc_id") / 2.0**64 + 0.5
    fraction = 2 * max_examples / max(examples.count(), 1)
    return (
        examples.filter(sample_key <= fraction)
        .orderBy(sample_key, "doc_id")
        .limit(max_examples)
        .toArrow()
    )


def _to_feature_matrix(features: pa.ListArray) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, FEATURE_COUNT).astype(float)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
