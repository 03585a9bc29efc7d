"""Shuffle large numbers of small records by packing them into one row per batch and bucket.

Spark's per-row overhead far exceeds the cost of processing a record of only a few bytes.
"""

from collections.abc import Callable, Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from thermospell.llm.batches import flatten_bytes, find_run_bounds, rebatch_by_key

BUCKET_ROWS = "bucket bigint, records binary"
# Target number of records per bucket, regardless of input size.
BUCKET_RECORDS = 250_000


def estimate_bucket_count(spark: SparkSession, records: float) -> int:
    """Return the number of buckets for an estimated record count, with at least one per shuffle partition."""
    return max(
        ceil(records / BUCKET_RECORDS),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def pack_bucket_rows(
    records: np.ndarray, keys: np.ndarray, buckets: int
) -> pa.RecordBatch:
    """Pack records into a ``BUCKET_ROWS`` batch. ``keys`` must be hashes; equal keys map to the same bucket."""
    bucket_ids = ((keys >> 16) % buckets).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket_ids, kind="stable")
    bounds = find_run_bounds(bucket_ids[order])
    offsets = (bounds * records.itemsize).astype(np.int32)
    data = records.take(order).view(np.uint8)
    packed = pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
    return pa.record_batch(
        {"bucket": bucket_ids[order[bounds[:-1]]].astype(np.int64), "records": packed}
    )


def unpack_bucket_rows(batch: pa.RecordBatch, kind: np.dtype) -> np.ndarray:
    """Return a zero-copy view of the records in a ``BUCKET_ROWS`` batch."""
    return flatten_bytes(batch["records"])[0].view(kind)


def map_buckets(
    df: DataFrame,
    kind: np.dtype,
    step: Callable[[np.ndarray], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Repartition ``BUCKET_ROWS`` by bucket and apply ``step`` to the records of a few complete buckets at a time."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "bucket"):
            yield from step(unpack_bucket_rows(batch, kind))

    return (
        df.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(process_partition, schema)
    )
