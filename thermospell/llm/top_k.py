"""Exact top-k inner product search over vectors bucketed by norm (Teflioudi et al., 2015).

1. Score each query against a few of the largest-norm vectors. Its k-th best score is a lower bound for its results.
2. Divide that bound by the query norm and by a bucket's maximum norm to get the *local threshold*: the minimum
   cosine similarity a vector in that bucket needs. If it exceeds 1, the query is not routed to the bucket.
3. Prune within each bucket. A high threshold restricts each coordinate of a normalized vector to an interval, while
   a low one only rules out vectors with small norms. The cheaper pruning strategy is used.
4. Compute exact inner products for the remaining candidates.

Buckets and the queries routed to them are both split into blocks, and a task holds one block of each.
"""

from collections.abc import Iterator
from itertools import accumulate
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    greatest,
    isnotnull,
    lit,
    log,
    map_from_arrays,
    pmod,
    row_number,
    sequence,
    size,
    sqrt,
    transform,
    try_element_at,
    xxhash64,
)

from thermospell.llm.batches import flatten_lists
from thermospell.sources.storage import materialize

# Maximum ratio between the largest and smallest norm in a bucket. With 64-bit components this gives at most about
# 500 buckets, whose statistics are collected to the driver.
BUCKET_RATIO = 1.1
BLOCK_COMPONENTS = 2_000_000
MIN_BLOCK_ROWS = 256
FOCUS_COORDINATES = 3

_QUERIES_PER_PRODUCT = 64
# Scoring one individually indexed vector costs about as much as scoring this many in one matrix product.
_PICK_COST = 8
# Tolerance added to the bounds so that rounding errors never prune a tie.
_MARGIN = 1e-6
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    scale: float = 256.0,
    skip_own_id: bool = True,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Each component x is quantized to floor(``scale`` * x), so scores are exact; they saturate at the int64 limits.
    Ties go to the smaller id. Rows with a null id or vector, or a null or non-finite component, are dropped. Vectors
    with fewer dimensions are zero-padded. Duplicate candidates can be returned twice. Queries are deduplicated, and
    different queries that share an id are ranked separately. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    candidates = materialize(
        _quantize_vectors(candidates, scale, id_column, vector_column), "vectors"
    )
    queries = (
        _quantize_vectors(queries, scale, id_column, vector_column)
        .drop("bucket")
        .distinct()
    )
    queries = materialize(queries.withColumn("floor", lit(_LOWEST)), "query-vectors")
    stats_df = candidates.groupBy("bucket").agg(
        F.count("*"), F.max("norm"), F.max(size("vector"))
    )
    buckets = sorted(stats_df.collect(), reverse=True)

    block_rows = max(BLOCK_COMPONENTS // max([64, *(dim for *_, dim in buckets)]), 1)
    shuffle_partitions = int(
        candidates.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    part_counts = {
        bucket: max(
            ceil(row_count / block_rows),
            min(shuffle_partitions, row_count // max(MIN_BLOCK_ROWS, 4 * k)),
        )
        for bucket, row_count, *_ in buckets
    }
    candidates = candidates.withColumn(
        "part", pmod("lot", _lookup_by_bucket(part_counts, "bigint"))
    )

    def rank_candidates(
        query_df: DataFrame, candidate_df: DataFrame, num_parts: Column
    ) -> DataFrame:
        """Search every pair of query and candidate blocks in each bucket, and keep the top ``k`` per query."""
        block_counts = {
            bucket: ceil(n / block_rows)
            for bucket, n in query_df.groupBy("bucket").count().collect()
        }
        num_blocks = _lookup_by_bucket(block_counts, "bigint")
        keys = ["bucket", "part", "block"]
        query_df = query_df.withColumn("block", pmod("lot", num_blocks)).withColumn(
            "part", _explode_range(num_parts)
        )
        cogrouped = query_df.groupBy(keys).cogroup(
            candidate_df.withColumn("block", _explode_range(num_blocks)).groupBy(keys)
        )
        matches = cogrouped.applyInArrow(
            lambda left, right: search_block(left, right, k, skip_own_id),
            "query_id bigint, lot bigint, vec_id bigint, score bigint",
        )
        rank_window = Window.partitionBy("query_id", "lot").orderBy(
            desc("score"), "vec_id"
        )
        return matches.withColumn("rank", row_number().over(rank_window)).filter(
            col("rank") <= k
        )

    offsets = accumulate((row_count for _, row_count, *_ in buckets), initial=0)
    probe_buckets = [
        bucket
        for (bucket, *_), offset in zip(buckets, offsets)
        if offset < max(MIN_BLOCK_ROWS, 4 * k)
    ]
    probes = candidates.filter(col("bucket").isin(probe_buckets) & (col("part") == 0))
    single_bucket = lit(0).cast("bigint")
    lower_bounds = rank_candidates(
        queries.withColumn("bucket", single_bucket),
        probes.withColumn("bucket", single_bucket),
        single_bucket + 1,
    )
    lower_bounds = lower_bounds.filter(col("rank") == k).select(
        col("query_id").alias("id"), "lot", "score"
    )
    queries = queries.join(lower_bounds, ["id", "lot"], "left").withColumn(
        "floor", coalesce("score", "floor")
    )

    all_buckets = explode(lit(list(part_counts)).cast("array<bigint>"))
    query_buckets = materialize(queries.drop("score"), "query-floors").withColumn(
        "bucket", all_buckets
    )
    upper_bound = (
        col("norm")
        * _lookup_by_bucket({bucket: norm for bucket, _, norm, _ in buckets}, "double")
        * (1 + _MARGIN)
    )
    top_k = rank_candidates(
        query_buckets.filter(upper_bound >= col("floor")),
        candidates,
        _lookup_by_bucket(part_counts, "bigint"),
    )
    return top_k.select("query_id", "rank", "vec_id", "score")


def _quantize_vectors(
    df: DataFrame, scale: float, id_column: str, vector_column: str
) -> DataFrame:
    df = df.select(
        col(id_column).cast("bigint"), col(vector_column).cast("array<double>")
    ).toDF("id", "given")
    is_finite = forall("given", lambda x: coalesce(F.abs(x) < float("inf"), lit(False)))
    vector = transform("given", lambda x: floor(x * scale)).alias("vector")
    df = df.filter(isnotnull("id") & is_finite).select("id", vector)
    norm = sqrt(
        aggregate("vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    df = df.withColumns({"norm": norm, "lot": xxhash64("id", "vector")})
    return df.withColumn("bucket", floor(log(BUCKET_RATIO, greatest("norm", lit(0.5)))))


def _lookup_by_bucket(values: dict[int, float], value_type: str) -> Column:
    buckets = lit(list(values)).cast("array<bigint>")
    lookup_map = map_from_arrays(
        buckets, lit(list(values.values())).cast(f"array<{value_type}>")
    )
    return try_element_at(lookup_map, "bucket")


def _explode_range(count: Column) -> Column:
    return explode(sequence(lit(0), count - 1))


def search_block(
    queries: pa.Table, candidates: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    """Return each query's top ``k`` candidates in one block of a bucket, excluding scores below its ``floor``."""
    results = [np.empty((4, 0), np.int64)]
    if len(queries) and len(candidates):
        candidates = candidates.sort_by([("norm", "descending")])
        ids = candidates["id"].to_numpy()
        query_ids, hashes, lower_bounds = (
            queries[name].to_numpy() for name in ("id", "lot", "floor")
        )
        for query, rows, scores in _BlockPair(queries, candidates).scored():
            is_eligible = scores >= lower_bounds[query]
            if skip_own_id:
                is_eligible &= ids[rows] != query_ids[query]
            eligible_ids = ids[rows][is_eligible]
            scores = scores[is_eligible]
            top_k = np.lexsort((eligible_ids, ~scores))[:k]
            results.append(
                np.stack(
                    np.broadcast_arrays(
                        query_ids[query],
                        hashes[query],
                        eligible_ids[top_k],
                        scores[top_k],
                    )
                )
            )
    return pa.table(list(np.hstack(results)), ["query_id", "lot", "vec_id", "score"])


class _BlockPair:
    """A block of queries paired with a block of one bucket's candidates, sorted by descending norm."""

    def __init__(self, queries: pa.Table, candidates: pa.Table):
        values, offsets = flatten_lists(
            pa.concat_arrays([*queries["vector"].chunks, *candidates["vector"].chunks])
        )
        lengths = np.diff(offsets)
        matrix = np.zeros((len(lengths), max(lengths.max(), 1)))
        matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
        self._queries = matrix[: len(queries)]
        self._vectors = matrix[len(queries) :]
        # The norm of an integer vector is 0 or at least 1, and replacing 0 with 1 only loosens a bound.
        self._query_norms, self._norms = (
            np.maximum(table["norm"].to_numpy(), 1) for table in (queries, candidates)
        )
        self._min_norms = (
            queries["floor"].to_numpy() / self._query_norms / (1 + _MARGIN)
        )
        self._by_coordinate: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def scored(self) -> Iterator[tuple[int, np.ndarray | slice, np.ndarray]]:
        """Yield each query's index, the candidate rows that remain after pruning, and their scores."""
        norm_cutoffs = np.searchsorted(-self._norms, -self._min_norms, side="right")
        norm_pruned_queries = []
        for query in np.argsort(norm_cutoffs)[np.sort(norm_cutoffs) > 0]:
            rows = self._in_direction(query, norm_cutoffs[query] / _PICK_COST)
            if rows is None:
                norm_pruned_queries.append(query)
            else:
                yield query, rows, self._products([query], rows)[0]
        for start in range(0, len(norm_pruned_queries), _QUERIES_PER_PRODUCT):
            batch = norm_pruned_queries[start : start + _QUERIES_PER_PRODUCT]
            rows = slice(norm_cutoffs[batch[-1]])
            yield from (
                (query, rows, scores)
                for query, scores in zip(batch, self._products(batch, rows))
            )

    def _in_direction(self, query: int, max_rows: float) -> np.ndarray | None:
        """Return the rows that pass coordinate pruning, or None if it would scan more than ``max_rows``."""
        threshold = self._min_norms[query] / self._norms[0]
        if threshold <= 0:
            return None
        direction = self._queries[query] / self._query_norms[query]
        focus_dims = np.argsort(-np.abs(direction))[:FOCUS_COORDINATES]
        # If a vector is within max_angle of the query, their angles to any axis differ by at most max_angle.
        axis_angles = np.arccos(direction[focus_dims].clip(-1, 1))
        max_angle = np.arccos(min(threshold, 1))
        lower_bounds = np.cos(np.minimum(axis_angles + max_angle, np.pi)) - _MARGIN
        upper_bounds = np.cos(np.maximum(axis_angles - max_angle, 0)) + _MARGIN
        order, values = self._sorted_by(focus_dims[0])
        rows = order[
            slice(*np.searchsorted(values, [lower_bounds[0], upper_bounds[0]]))
        ]
        if len(rows) > max_rows:
            return None
        coordinates = self._vectors[np.ix_(rows, focus_dims)] / self._norms[rows, None]
        return rows[
            ((coordinates >= lower_bounds) & (coordinates <= upper_bounds)).all(axis=1)
        ]

    def _sorted_by(self, coordinate: int) -> tuple[np.ndarray, np.ndarray]:
        if coordinate not in self._by_coordinate:
            values = self._vectors[:, coordinate] / self._norms
            order = np.argsort(values)
            self._by_coordinate[coordinate] = order, values[order]
        return self._by_coordinate[coordinate]

    def _products(
        self, query_indices: list[int], rows: np.ndarray | slice
    ) -> np.ndarray:
        left = self._queries[query_indices]
        right = self._vectors[rows].T
        # Below this bound, every partial sum is an integer that a double represents exactly.
        if self._query_norms[query_indices].max() * self._norms[0] < 2**52:
            return (left @ right).astype(np.int64)
        to_python_int = np.frompyfunc(int, 1, 1)
        return (
            (to_python_int(left) @ to_python_int(right))
            .clip(_LOWEST, _HIGHEST)
            .astype(np.int64)
        )
