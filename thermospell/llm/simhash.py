"""Near-duplicate detection with SimHash fingerprints and a grid join on their segment bit counts.

A fingerprint is embedded as the bit counts of its 32 two-bit segments. Flipping a bit changes one count by one, so
the Manhattan distance between two embeddings is a lower bound on the fingerprints' Hamming distance. Wider segments
would not scale: their counts concentrate around the mean, so grid cells would grow with the corpus.

The range join uses several grids. Axes are assigned to bands round-robin, and each grid has unit resolution on all
axes except those in ``max_distance`` bands, which it ignores. Two points in range differ in at most that many bands,
so they share a cell in some grid. Candidate pairs in a cell are filtered by Manhattan and then Hamming distance.

Fingerprints are deduplicated before the join. Points in oversized cells are re-embedded with one-bit segments, in
finer grids whose cell size is bounded. As a result, no task compares an unbounded group and no edge is missed.
"""

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    lower,
    lpad,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from thermospell.llm.batches import (
    make_rowwise_arrow_udf,
    configure_arrow_batch_size,
    to_utf8_bytes,
    rebatch_by_key,
)
from thermospell.llm.rows import deduplicate_groups, row_key
from thermospell.operators.components import connected_components, contract_to_stars
from thermospell.operators.joins import lookup_join
from thermospell.sources.storage import materialize

SEED = 42
CELL_BITS = 12

_LOW_BITS = 0x5555_5555_5555_5555
# Probability that a two-bit segment has the same bit count in two unrelated fingerprints.
_SAME_COUNT = 3 / 8
_COMPARISONS_PER_SHUFFLED_ROW = 50


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Return the signed 64-bit SimHash of a text: a bit is set if over half of the shingles' XXH64 hashes set it.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text shorter than one shingle is treated
    as a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, hexadecimal ``fingerprint``, ``component_id`` and ``group_size`` for every input row.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``, and ``component_id`` is the
    smallest id in the connected component. Null and empty texts have fingerprint 0 and are linked like any other;
    long texts are not truncated. Duplicate rows are preserved. ``component_id`` is null only if every id in the
    group is null. Empty input produces empty output.
    """
    return _assign_components(
        docs, shingle_words, max_distance, id_column, text_column
    ).select(
        "key.doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        col("first.doc_id").alias("component_id"),
        "group_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row with the smallest id per ``near_duplicate_groups`` group, preserving all columns."""
    members = _assign_components(
        docs, shingle_words, max_distance, id_column, text_column
    ).filter(col("group_size") > 1)
    members = members.withColumn("stays", col("key") == col("first.key"))
    return deduplicate_groups(docs, row_key(id_column, text_column), members)


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, cell_bits: int = CELL_BITS
) -> DataFrame:
    """Return ``src``, ``dst`` edges that give the same connected components as all pairs within ``max_distance``.

    ``fingerprints`` must be distinct and materialized. A cell is oversized if it has more than 2 ** ``cell_bits``
    points. The number of grids grows steeply with the distance.
    """
    if not 0 <= max_distance <= cell_bits:
        raise ValueError(f"max_distance must be between 0 and {cell_bits}")
    bits = col("fingerprint")
    low = bits.bitwiseAND(_LOW_BITS)
    high = shiftrightunsigned(bits, 1).bitwiseAND(_LOW_BITS)
    # Encode counts in unary (00, 01, 11), so that the Manhattan distance is the number of differing bits.
    points = fingerprints.select(
        bits,
        low.bitwiseOR(high)
        .bitwiseOR(shiftleft(low.bitwiseAND(high), 1))
        .alias("counts"),
    )
    cell_points = _assign_grid_cells(
        points,
        col("counts"),
        _build_grid_masks(
            2, _band_count(fingerprints.count(), max_distance), max_distance
        ),
    )

    oversized_cells = materialize(
        cell_points.groupBy("cell").count().filter(col("count") > 2**cell_bits),
        "crowded-cells",
    )
    if not oversized_cells.isEmpty():
        skewed_points = (
            lookup_join(cell_points, oversized_cells, ["cell"], ["fingerprint"], "semi")
            .drop("cell")
            .distinct()
        )
        # These grids ignore at most ``cell_bits`` bits, and points in the same cell can differ only in those bits.
        fine_masks = _build_grid_masks(
            1, ceil(64 / (cell_bits // max(max_distance, 1))), max_distance
        )
        unskewed_points = lookup_join(
            cell_points, oversized_cells, ["cell"], ["fingerprint"], "anti"
        )
        cell_points = unskewed_points.unionByName(
            _assign_grid_cells(skewed_points, bits, fine_masks)
        )
    sorted_points = cell_points.repartition("cell").sortWithinPartitions(
        "cell", bit_count(bits), bits
    )
    return sorted_points.mapInArrow(
        lambda batches: _find_edges_within_cells(batches, max_distance),
        "src bigint, dst bigint",
    )


def _assign_components(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, with the ``first`` row and ``group_size`` of its component."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    configure_arrow_batch_size(docs.sparkSession)
    fingerprint_udf = make_rowwise_arrow_udf(
        lambda text: fingerprint(text, shingle_words), "bigint"
    )
    fingerprinted = docs.select(
        row_key(id_column, text_column), fingerprint_udf(to_utf8_bytes(text_column))
    ).toDF("key", "fingerprint")
    fingerprinted = materialize(fingerprinted, "fingerprints")

    sort_key = struct(isnull("key.doc_id").alias("unnamed"), "key.doc_id", "key")
    distinct_fingerprints = fingerprinted.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first"), count("*").alias("group_size")
    )
    distinct_fingerprints = materialize(distinct_fingerprints, "equal-fingerprints")
    components = connected_components(
        link_fingerprints(distinct_fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")

    # Most documents are singletons, so filter them out before aggregating by component.
    grouped = distinct_fingerprints.join(
        components.hint("merge"), "fingerprint", "left"
    )
    grouped = grouped.filter(isnotnull("component") | (col("group_size") > 1))
    grouped = materialize(
        grouped.withColumn("component", coalesce("component", "fingerprint")),
        "near-groups",
    )
    component_stats = grouped.groupBy("component").agg(
        F.min("first").alias("first"), F.sum("group_size").alias("group_size")
    )
    labels = lookup_join(
        grouped.select("fingerprint", "component"),
        component_stats,
        ["component"],
        ["fingerprint"],
    )
    members = lookup_join(
        fingerprinted, labels.drop("component"), ["fingerprint"], ["key"], "left"
    )
    return members.withColumn("first", coalesce("first", sort_key)).fillna(
        1, "group_size"
    )


def _band_count(num_fingerprints: int, max_distance: int) -> int:
    """Return the lowest-cost band count. More bands mean more grids but smaller cells; results are unaffected."""

    def estimate_cost(num_bands: int) -> float:
        expected_cell_size = num_fingerprints * _SAME_COUNT ** (
            32 * (1 - max_distance / num_bands)
        )
        return comb(num_bands, max_distance) * (
            _COMPARISONS_PER_SHUFFLED_ROW + expected_cell_size
        )

    return min(range(max_distance + 1, 33), key=estimate_cost)


def _build_grid_masks(
    segment_bits: int, num_bands: int, max_distance: int
) -> list[int]:
    """Return one signed bitmask per grid, selecting the axes that grid partitions on."""
    band_masks = [
        sum(1 << bit for bit in range(64) if bit // segment_bits % num_bands == band)
        for band in range(num_bands)
    ]
    masks = [
        2**64 - 1 - sum(ignored_bands)
        for ignored_bands in combinations(band_masks, max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _assign_grid_cells(
    points: DataFrame, embedding: Column, grid_masks: list[int]
) -> DataFrame:
    """Explode each point into one row per grid with its cell hash. Hash collisions only add comparisons."""
    exploded = points.withColumn("grid", explode(lit(grid_masks).cast("array<bigint>")))
    return exploded.select(
        xxhash64("grid", embedding.bitwiseAND(col("grid"))).alias("cell"),
        "fingerprint",
        "counts",
    )


def _find_edges_within_cells(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each point with later points in its cell until their popcounts differ by more than ``max_distance``."""
    for batch in rebatch_by_key(batches, "cell"):
        cells, bits, counts = (
            column.to_numpy().view(np.uint64) for column in batch.columns
        )
        popcounts = np.bitwise_count(bits)
        active, edges = np.arange(len(batch)), []
        for offset in range(1, len(batch)):
            active = active[active + offset < len(batch)]
            active = active[
                (cells[active + offset] == cells[active])
                & (popcounts[active + offset] <= popcounts[active] + max_distance)
            ]
            if not len(active):
                break
            candidates = active[
                np.bitwise_count(counts[active] ^ counts[active + offset])
                <= max_distance
            ]
            matches = candidates[
                np.bitwise_count(bits[candidates] ^ bits[candidates + offset])
                <= max_distance
            ]
            if len(matches):
                edges.append(
                    np.stack([bits[matches], bits[matches + offset]]).view(np.int64)
                )
        if edges:
            yield contract_to_stars(
                pa.table(list(np.hstack(edges)), ["src", "dst"])
            ).rename_columns(["src", "dst"])
