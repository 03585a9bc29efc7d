"""Join helpers that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from thermospell.sources.storage import checkpoint

BROADCAST_LIMIT_SETTING = "spark.thermospell.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
NUM_SALTS = 1024


def fits_broadcast(rows: DataFrame, *conditions: Column) -> bool:
    """Return whether the estimated size of ``rows`` is within the broadcast limit and all aggregate ``conditions`` hold.

    This triggers a Spark job, so checkpoint ``rows`` first.
    """
    row_bytes = octet_length(struct(*rows.columns).cast("string")) + 16 * len(
        rows.columns
    )
    limit = int(
        rows.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
    )
    return all(rows.agg(zeroifnull(F.sum(row_bytes)) <= limit, *conditions).first())


def checkpoint_with_join_hint(rows: DataFrame) -> DataFrame:
    """Checkpoint the smaller side of a join and hint a broadcast join if it fits, otherwise a shuffle hash join."""
    rows = checkpoint(rows)
    return rows.hint("broadcast" if fits_broadcast(rows) else "shuffle_hash")


def prefilter_by_keys(
    rows: DataFrame, filter_keys: DataFrame, *fallback_keys: DataFrame
) -> DataFrame:
    """Filter ``rows`` with a broadcast semi join on the checkpointed ``filter_keys``, if possible.

    This is a best-effort optimization that avoids shuffling ``rows``. If ``filter_keys`` is too large to broadcast,
    the coarser ``fallback_keys`` are tried in order. If none fits, ``rows`` is returned unfiltered.
    """
    keys = next(filter(fits_broadcast, (filter_keys, *fallback_keys)), None)
    return rows if keys is None else rows.join(broadcast(keys), keys.columns, "semi")


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` that has few rows per key (``how``: inner, left, semi or anti).

    A small lookup is broadcast to avoid shuffling ``rows``. Otherwise the join keys are salted with a hash
    of the ``spread_by`` columns. Lookup rows are replicated only for the salts that occur with their key,
    so a rare key is not replicated ``NUM_SALTS`` times.
    """
    lookup = checkpoint(lookup)
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), list(join_keys), how)
    salted_rows = rows.withColumn("salt", pmod(xxhash64(*spread_by), lit(NUM_SALTS)))
    salted_lookup = lookup.hint("merge").join(
        salted_rows.select(*join_keys, "salt").distinct(), list(join_keys)
    )
    return salted_rows.join(
        salted_lookup.hint("merge"), [*join_keys, "salt"], how
    ).drop("salt")
