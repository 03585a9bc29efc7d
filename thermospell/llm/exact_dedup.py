"""Sort-based exact deduplication. Full texts are compared, so hash collisions cannot cause false matches.

1. Range-partition the normalised bytes. Sampled keys are collected on the driver, so the partition key is short:
   a prefix, a hash and the id. Including the id lets a large duplicate group span multiple partitions.
2. Spark's external sort makes equal texts adjacent, and each text is compared in full with its neighbour.
3. Only runs at batch boundaries can continue in another batch. These open runs keep their text and are merged on it.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bitwise_not,
    coalesce,
    col,
    count,
    desc_nulls_last,
    isnotnull,
    isnull,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    sha2,
    size,
    struct,
    substring,
    trim,
    xxhash64,
)

from thermospell.llm.batches import (
    make_list_array,
    configure_arrow_batch_size,
    to_utf8_bytes,
)
from thermospell.llm.rows import find_hot_keys, deduplicate_groups, salted_join
from thermospell.sources.storage import materialize

Normaliser = Callable[[Column], Column]
KeepStrategy = Literal["smallest", "largest"]

SPLITTER_BYTES = 32


def unchanged(text: Column) -> Column:
    """Return the text as is, so that only identical texts match."""
    return text


def fold_case_and_space(text: Column) -> Column:
    """Lowercase the text, then collapse and trim whitespace."""
    return trim(regexp_replace(lower(text), r"(?U)\s+", " "))


def exact_duplicate_groups(
    docs: DataFrame,
    normalise: Normaliser = unchanged,
    keep: KeepStrategy = "smallest",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of its normalised text.

    Null text is treated as empty, and texts are compared in full regardless of length. Exactly one row per group
    is marked ``kept``, even if entire rows are duplicated. A null id is kept only if its group has no non-null id.
    Empty input returns no rows.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    configure_arrow_batch_size(docs.sparkSession)
    content = _normalise_content(text_column, normalise)
    keyed_docs = docs.select(
        substring(content, 1, SPLITTER_BYTES).alias("lead"),
        xxhash64(content).alias("digest"),
        content.alias("content"),
        col(id_column).cast("bigint").alias("doc_id"),
    )
    id_order = (
        asc_nulls_last("doc_id") if keep == "smallest" else desc_nulls_last("doc_id")
    )
    partitioned = keyed_docs.repartitionByRange("lead", "digest", id_order)
    sorted_docs = partitioned.sortWithinPartitions(
        "lead", "digest", "content", id_order
    ).drop("lead")
    runs = sorted_docs.mapInArrow(
        _find_duplicate_runs,
        "ids array<bigint>, text_sha256 string, open_content binary",
    )
    runs = materialize(
        runs.withColumn("run", monotonically_increasing_id()), "equal-runs"
    )

    runs = runs.withColumns(
        {"keep_id": col("ids")[0], "group_size": size("ids").cast("bigint")}
    )
    closed_runs = runs.filter(isnull("open_content")).withColumn("keep_run", col("run"))
    all_runs = closed_runs.unionByName(
        _merge_duplicate_runs(runs.filter(isnotnull("open_content")), keep)
    )
    is_kept = (col("run") == col("keep_run")) & (col("place") == 0)
    return all_runs.select("*", posexplode("ids").alias("place", "doc_id")).select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame,
    normalise: Normaliser = unchanged,
    keep: KeepStrategy = "smallest",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that ``exact_duplicate_groups`` marks as kept, with all columns unchanged."""
    duplicates = exact_duplicate_groups(
        docs, normalise, keep, id_column, text_column
    ).filter(col("group_size") > 1)
    has_keep_id = col("doc_id").eqNullSafe(col("keep_id"))
    members = duplicates.select(
        struct("doc_id", "text_sha256").alias("key"), has_keep_id.alias("stays")
    )
    digest = sha2(_normalise_content(text_column, normalise), 256)
    join_key = struct(
        col(id_column).cast("bigint").alias("doc_id"), digest.alias("text_sha256")
    )
    return deduplicate_groups(docs, join_key, members)


def _normalise_content(text_column: str, normalise: Normaliser) -> Column:
    return to_utf8_bytes(normalise(coalesce(text_column, lit(""))))


def _find_duplicate_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        content, digests = batch["content"], batch["digest"].to_numpy()
        is_boundary = pc.not_equal(content[1:], content[:-1]).to_numpy(
            zero_copy_only=False
        )
        bounds = np.flatnonzero(np.concatenate([[True], is_boundary, [True]]))
        starts = bounds[:-1]
        # One partition boundary can split the runs of several texts with colliding hashes, so detect open runs by hash.
        is_open = np.isin(digests[starts], digests[[0, -1]])
        yield pa.record_batch(
            {
                "ids": make_list_array(bounds, batch["doc_id"]),
                "text_sha256": [
                    hashlib.sha256(content[start].as_buffer()).hexdigest()
                    for start in starts
                ],
                "open_content": content.take(pa.array(starts, mask=~is_open)),
            }
        )


def _merge_duplicate_runs(runs: DataFrame, keep: KeepStrategy) -> DataFrame:
    """Set each run's ``keep_id``, ``keep_run`` and ``group_size`` by aggregating all runs with the same text."""
    sort_key = col("keep_id") if keep == "smallest" else bitwise_not("keep_id")
    groups = runs.groupBy("open_content").agg(
        F.min(
            struct(isnull("keep_id"), sort_key.alias("rank"), "keep_id", "run")
        ).alias("best"),
        F.sum("group_size").alias("group_size"),
        count("*").alias("n_rows"),
    )
    groups = materialize(groups, "open-runs")
    totals = groups.select(
        "open_content", "best.keep_id", col("best.run").alias("keep_run"), "group_size"
    )
    hot_keys = find_hot_keys(groups, "open_content")
    return salted_join(
        runs.drop("keep_id", "group_size"),
        totals,
        hot_keys,
        "open_content",
        spread_by="run",
    )
