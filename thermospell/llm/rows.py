"""Shared operator helpers: salted joins, row filtering, deduplication and replication by key, and global offsets."""

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_repeat,
    broadcast,
    ceil,
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from thermospell.operators.joins import checkpoint_with_join_hint
from thermospell.sources.storage import checkpoint, materialize

MAX_HOT_KEYS = 50_000
ROWS_PER_SALT = 200
REPEAT_BLOCK_SIZE = 100_000


def find_hot_keys(counts: DataFrame, key: str) -> DataFrame:
    """Return each hot key's hash and number of ``salts``, given materialized ``counts`` with ``n_rows`` per key.

    A hot key must account for more than ``1 / MAX_HOT_KEYS`` of all rows, so fewer than ``MAX_HOT_KEYS`` are broadcast.
    """
    max_salts = 4 * int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (total_rows,) = counts.agg(zeroifnull(F.sum("n_rows"))).first()
    hot_keys = counts.filter(
        col("n_rows") > max(ROWS_PER_SALT, total_rows / MAX_HOT_KEYS)
    )
    n_salts = least(ceil(F.max("n_rows") / ROWS_PER_SALT), lit(max_salts))
    return broadcast(
        hot_keys.groupBy(xxhash64(key).alias("hot_key")).agg(n_salts.alias("salts"))
    )


def with_salts(df: DataFrame, hot_keys: DataFrame, key: str) -> DataFrame:
    """Add the ``salts`` column from ``find_hot_keys``, defaulting to 1 for keys that are not hot."""
    return (
        df.join(hot_keys, xxhash64(key) == col("hot_key"), "left")
        .drop("hot_key")
        .fillna(1, "salts")
    )


def salted_join(
    df: DataFrame, lookup: DataFrame, hot_keys: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Sort-merge join to a ``lookup`` with one row per key, salting ``hot_keys`` with a hash of ``spread_by``."""
    salted = with_salts(df, hot_keys, key).withColumn(
        "salt", pmod(xxhash64(spread_by), "salts")
    )
    replicated = with_salts(lookup, hot_keys, key).withColumn(
        "salt", explode(sequence(lit(0), col("salts") - 1))
    )
    return salted.join(replicated.hint("merge"), [key, "salt"]).drop("salt", "salts")


def row_key(id_column: str, *content: Column | str) -> Column:
    """Build a key from the id and a hash of ``content``, distinguishing rows even when ids are null or duplicated."""
    # xxhash64 skips nulls, so also hash a null flag for each column.
    digest = xxhash64(*content, *map(isnull, content))
    return struct(col(id_column).cast("bigint").alias("doc_id"), digest.alias("digest"))


def drop_by_key(docs: DataFrame, key: Column, keys_to_drop: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose key appears in the ``key`` column of ``keys_to_drop``."""
    return _join_keys(
        _pack_rows(docs, key), keys_to_drop.select("key").distinct(), "anti"
    ).select("row.*")


def deduplicate_groups(docs: DataFrame, key: Column, members: DataFrame) -> DataFrame:
    """Keep one row per duplicate group.

    ``members`` has one row per group member, with its ``key`` and a ``stays`` flag marking the keys to retain.
    If several rows share a retained key, the one with the smallest hash over all columns is returned.
    """
    key_counts = members.groupBy("key", "stays").count()
    affected_keys = checkpoint(key_counts.filter(~col("stays") | (col("count") > 1)))
    keyed = _pack_rows(docs, key)
    dup_keys = affected_keys.filter("stays")
    deduplicated = _join_keys(keyed, affected_keys, "anti")
    if not dup_keys.isEmpty():
        canonical_row = min_by("row", xxhash64(col("row").cast("string"))).alias("row")
        deduplicated = deduplicated.unionByName(
            _join_keys(keyed, dup_keys, "semi").groupBy("key").agg(canonical_row)
        )
    return deduplicated.select("row.*")


def repeat_by_key(docs: DataFrame, key: Column, plan: DataFrame) -> DataFrame:
    """Replicate rows according to ``plan``, which has a ``key`` and a number of ``copies`` for each row of ``docs``.

    Only identical rows may share a key. They are deduplicated before the join and their copy counts are summed.
    """
    totals = plan.groupBy("key").agg(
        F.sum("copies").alias("copies"), count("*").alias("count")
    )
    totals = materialize(
        totals.filter((col("copies") != 1) | (col("count") > 1)), "copies"
    )
    keyed = _pack_rows(docs, key)
    dup_keys = totals.filter(col("count") > 1)
    if not dup_keys.isEmpty():
        deduplicated = (
            _join_keys(keyed, dup_keys, "semi")
            .groupBy("key")
            .agg(any_value("row").alias("row"))
        )
        keyed = _join_keys(keyed, dup_keys, "anti").unionByName(deduplicated)
    keyed = keyed.join(
        checkpoint_with_join_hint(totals.drop("count")), "key", "left"
    ).fillna(1, "copies")
    return repeat_rows(keyed, col("copies")).select("row.*")


def repeat_rows(df: DataFrame, copies: Column) -> DataFrame:
    """Repeat each row ``copies`` times, exploding in two steps to avoid large arrays even for billions of copies."""
    block_starts = explode(sequence(lit(0), copies - 1, lit(REPEAT_BLOCK_SIZE))).alias(
        "repeated_from"
    )
    block = array_repeat(
        lit(True),
        least(copies - col("repeated_from"), lit(REPEAT_BLOCK_SIZE)).cast("int"),
    )
    return (
        df.filter(copies > 0)
        .select("*", block_starts)
        .withColumn("repeated", explode(block))
        .select(df.columns)
    )


def with_partition_offsets(df: DataFrame, amount: Column) -> DataFrame:
    """Add ``part_offset``: the sum of ``amount`` over all rows with a smaller ``part``.

    ``df`` must be materialized, with ``part`` holding the id of the partition that produced each row. One sum per
    partition is collected and broadcast.
    """
    totals = sorted(df.groupBy("part").agg(F.sum(amount)).collect())
    offsets = list(accumulate((total for _, total in totals), initial=0))[:-1]
    table = {
        "part": pa.array([part for part, _ in totals], pa.int32()),
        "part_offset": pa.array(offsets, pa.int64()),
    }
    return df.join(broadcast(df.sparkSession.createDataFrame(pa.table(table))), "part")


def _pack_rows(docs: DataFrame, key: Column) -> DataFrame:
    return docs.select(key.alias("key"), struct("*").alias("row"))


def _join_keys(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    return df.join(checkpoint_with_join_hint(keys.select("key")), "key", how)
