"""Mix sources to target weights using pivotal dependent rounding (Deville and Tille, 1998).

A source's sampling rate is its target divided by its size, e.g. 1.4 copies per document. The integer part is
always taken. Fractional parts are rounded in pairs: expected words are transferred from one document to the
other, randomly and without bias, until one fraction reaches 0 or 1. The other document carries over to the next
pair. Each step preserves the total word count, so a source ends within half a document of its target, whereas
independent sampling would have high variance.

Rounding runs as a tree reduction. Each node rounds all but one of its few rows and passes the residual to its
parent, so a large source is spread over as many tasks as it needs. Node assignments and random draws come from
row hashes, so the result does not depend on partitioning, row order or retries. Only keys and sizes go through
the tree, never texts.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    ceil,
    col,
    count,
    expr,
    floor,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from thermospell.llm.batches import (
    make_rowwise_arrow_udf,
    configure_arrow_batch_size,
    to_utf8_bytes,
)
from thermospell.llm.rows import repeat_by_key, row_key, with_partition_offsets
from thermospell.operators.joins import lookup_join
from thermospell.sources.storage import materialize

Weights = Mapping[str | None, float] | Sequence[float]

FAN_IN = 128


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Compute how many copies of each row to include in the mix.

    ``weights`` is either a mapping by source, where missing sources default to 0, or a sequence assigned
    round-robin to the sources in code point order, nulls last. ``budget`` times the total word count is allocated
    by weight. Each target is capped at ``max_copies`` times its source's size, and the excess is redistributed.

    Returns ``doc_id``, ``size`` in words, its source's ``source_size`` and ``target``, ``taken`` (words across all
    copies), ``copies`` and ``source``. Null is treated as a regular source. Null text has no words; rows without
    words are sampled at their source's rate, and a source without words is not sampled. Long texts are never
    split. Rows with null or duplicate ids are rounded individually. Empty input gives an empty result.
    """
    doc_sizes = _compute_doc_sizes(
        docs, col(id_column).cast("bigint"), seed, id_column, text_column, source_column
    )
    plan = _round_copy_counts(doc_sizes, weights, budget, max_copies)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        col("key").alias("doc_id"),
        "size",
        "source_size",
        "target",
        sampled_words,
        "copies",
        "group.source",
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Return the mixed dataset: each row, with all its columns, repeated as many times as ``plan_mix`` specifies."""
    key = row_key(
        id_column,
        struct("*").cast("string"),
        isnull(text_column),
        isnull(source_column),
    )
    doc_sizes = _compute_doc_sizes(
        docs, key, seed, id_column, text_column, source_column
    )
    return repeat_by_key(
        docs, key, _round_copy_counts(doc_sizes, weights, budget, max_copies)
    )


def _compute_doc_sizes(
    docs: DataFrame,
    key: Column,
    seed: int,
    id_column: str,
    text_column: str,
    source_column: str,
) -> DataFrame:
    configure_arrow_batch_size(docs.sparkSession)
    sizes = docs.select(
        key.alias("key"),
        # Wrap the source in a struct to make the join key null-safe.
        struct(col(source_column).cast("string").alias("source")).alias("group"),
        make_rowwise_arrow_udf(_word_count, "bigint")(to_utf8_bytes(text_column)).alias(
            "size"
        ),
        xxhash64(lit(seed), col(id_column).cast("bigint"), text_column).alias("lot"),
    )
    return materialize(sizes, "mix-sizes")


def _word_count(text: bytes) -> int:
    return len(text.split())


def _assign_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("weights must be given, and none may be negative")
    if isinstance(weights, Mapping):
        weight_lookup = pa.table(
            {
                "named": pa.array(list(weights), pa.string()),
                "weight": pa.array(values, pa.float64()),
            }
        )
        weight_lookup = broadcast(sources.sparkSession.createDataFrame(weight_lookup))
        sources = sources.join(
            weight_lookup, col("group.source").eqNullSafe(col("named")), "left"
        )
        return materialize(sources.fillna(0.0, "weight"), "mix-sources")

    order = asc_nulls_last("group.source")
    sorted_sources = sources.repartitionByRange(order).sortWithinPartitions(order)
    # The low 33 bits of this id are the row index within the partition.
    position_columns = {
        "part": spark_partition_id(),
        "place": monotonically_increasing_id() % 2**33,
    }
    ranked = with_partition_offsets(
        materialize(sorted_sources.withColumns(position_columns), "mix-sources"), lit(1)
    )
    weight_idx = ((col("part_offset") + col("place")) % len(values)).cast("int")
    return materialize(
        ranked.withColumn("weight", lit(list(map(float, values)))[weight_idx]),
        "mix-weights",
    )


def _with_targets(sources: DataFrame, words: float, max_copies: int) -> DataFrame:
    """Allocate ``words`` by weight using water-filling: each pass caps saturated sources and redistributes the excess."""
    capacity = (col("source_size") * max_copies).cast("double")
    weight = col("weight")
    level = 0.0
    while True:
        is_capped = weight * level >= capacity
        # Sum as decimals so the result does not depend on row order.
        capped_size, uncapped_weight = sources.agg(
            F.sum(when(is_capped, col("source_size"))),
            F.sum(when(~is_capped, weight.cast("decimal(38, 18)"))),
        ).first()
        next_level = (
            (words - max_copies * (capped_size or 0)) / float(uncapped_weight)
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn("target", least(weight * level, capacity))
        level = next_level


def _round_copy_counts(
    doc_sizes: DataFrame, weights: Weights, budget: float, max_copies: int
) -> DataFrame:
    """Add ``source_size``, ``target`` and the rounded number of ``copies`` to each row."""
    if budget < 0 or max_copies < 1:
        raise ValueError("budget must be at least 0, and max_copies at least 1")
    n_leaves = ceil(count("*") / FAN_IN).alias("nodes")
    sources = _assign_source_weights(
        doc_sizes.groupBy("group").agg(F.sum("size").alias("source_size"), n_leaves),
        weights,
    )
    total_words, max_nodes = sources.agg(
        zeroifnull(F.sum("source_size")), zeroifnull(F.max("nodes"))
    ).first()
    sources = _with_targets(sources, budget * total_words, max_copies).select(
        "group", "source_size", "target", "nodes"
    )

    rate = zeroifnull(try_divide("target", "source_size"))
    pending_df = lookup_join(doc_sizes, sources, ["group"], ["lot"]).withColumns(
        {"fraction": rate - floor(rate), "node": pmod("lot", "nodes")}
    )
    is_fractional = (col("fraction") > 0) & (col("fraction") < 1)
    rounded_dfs = []
    while max_nodes > 1:
        level_df = materialize(
            _round_within_nodes(pending_df, len(rounded_dfs)), "mix-level"
        )
        rounded_dfs.append(level_df.filter(~is_fractional))
        parent_columns = {
            "node": expr(f"node div {FAN_IN}"),
            "nodes": ceil(col("nodes") / FAN_IN),
        }
        pending_df = level_df.filter(is_fractional).withColumns(parent_columns)
        max_nodes = -(-max_nodes // FAN_IN)
    # The last residual at each source's root has no row to pair with, so it is rounded to the nearest integer.
    combined_df = reduce(
        DataFrame.unionByName,
        rounded_dfs,
        _round_within_nodes(pending_df, len(rounded_dfs)),
    )
    return combined_df.withColumn(
        "copies", (floor(rate) + F.round("fraction")).cast("int")
    )


def _round_within_nodes(df: DataFrame, level: int) -> DataFrame:
    draw = shiftrightunsigned(xxhash64("lot", lit(level)), 11) / 2**53
    sorted_df = df.repartition("group", "node").sortWithinPartitions(
        "group", "node", "lot", "fraction"
    )
    sorted_df = sorted_df.withColumn("draw", draw)
    return sorted_df.mapInArrow(_round_sorted_batches, sorted_df.schema).drop("draw")


def _round_sorted_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Apply pivotal rounding to sorted rows, carrying only the unrounded pivot row over to the next batch."""
    carryover = []
    for batch in batches:
        batch = pa.concat_batches([*carryover, batch])
        nodes = list(zip(batch["group"].to_pylist(), batch["node"].to_pylist()))
        sizes, fractions, draws = (
            batch[name].to_pylist() for name in ("size", "fraction", "draw")
        )
        pivot = None
        for row, (size, fraction, draw) in enumerate(zip(sizes, fractions, draws)):
            if not 0 < fraction < 1:
                continue
            if size == 0:
                fractions[row] = float(draw < fraction)
            elif pivot is None or nodes[pivot] != nodes[row]:
                pivot = row
            else:
                fractions[pivot], fractions[row] = pivotal_round_pair(
                    fractions[pivot], sizes[pivot], fraction, size, draw
                )
                pivot = next(
                    (idx for idx in (pivot, row) if 0 < fractions[idx] < 1), None
                )
        column_idx = batch.schema.get_field_index("fraction")
        batch = batch.set_column(
            column_idx, batch.field(column_idx), pa.array(np.array(fractions, float))
        )
        carryover = [] if pivot is None else [batch.take([pivot])]
        yield from (
            [batch]
            if pivot is None
            else [batch.slice(0, pivot), batch.slice(pivot + 1)]
        )
    yield from carryover


def pivotal_round_pair(
    first: float, first_size: int, second: float, second_size: int, draw: float
) -> tuple[float, float]:
    """Round one of two fractions to 0 or 1, preserving total words and, for a uniform ``draw``, both expected values."""
    total_words = first * first_size + second * second_size
    first_increased = (
        (1.0, (total_words - first_size) / second_size)
        if total_words >= first_size
        else (total_words / first_size, 0.0)
    )
    second_increased = (
        ((total_words - second_size) / first_size, 1.0)
        if total_words >= second_size
        else (0.0, total_words / second_size)
    )
    return (
        first_increased
        if draw * (first_increased[0] - second_increased[0])
        < first - second_increased[0]
        else second_increased
    )
