"""Store a tokenized corpus as binary shards that give training jobs random access to any token.

The folder holds ``shards/*.dac`` in the ``addressable_codes`` format, and a Parquet ``manifest`` table that records
each shard's offset in the global token stream. Every task attempt writes to unique file names, and only files from
attempts that Spark commits are listed in the manifest, which is written last. A lost executor or an aborted job
therefore leaves, at worst, orphan files that are never read.

Tasks open the shards through PyArrow, so the folder must be on a file system it supports, such as a shared
mount, HDFS or S3.
"""

import uuid
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    get,
    make_valid_utf8,
    spark_partition_id,
    struct,
    xxhash64,
)

from thermospell.llm.addressable_codes import ShardReader, write_shard
from thermospell.llm.batches import (
    flatten_lists,
    make_list_array,
    find_run_bounds,
    slice_batches,
    to_utf8_bytes,
)
from thermospell.llm.rows import with_partition_offsets
from thermospell.llm.tokenizing import (
    BatchTokenizer,
    load_tokenizer,
    get_token_byte_lengths,
)
from thermospell.operators.joins import lookup_join
from thermospell.sources.listings import resolve_file_system
from thermospell.sources.storage import Location, materialize

MANIFEST_SCHEMA = "shard string, first_token bigint, n_tokens bigint, n_docs bigint"
SHARD_TOKENS = 4_000_000


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Write each row's tokens followed by ``end_id``, in ascending id order, and return the manifest.

    ``folder`` must not already contain a corpus. A null or empty text produces only ``end_id``. A shard is closed
    after the document that fills it, so documents never span shards. Null ids sort first; rows with duplicate ids
    are all written, ordered by text hash. Empty input produces an empty manifest. Special token strings are
    encoded as ordinary text.
    """
    spark = docs.sparkSession
    if not 0 <= end_id < 2**31:
        raise ValueError("end_id must be a token id")
    if Location(spark, f"{folder}/manifest").names():
        raise FileExistsError(f"{folder} already holds a corpus")
    shards_dir = Location(spark, f"{folder}/shards")
    shards_dir.make_folder()
    shards_uri = shards_dir.uri()
    tokenizer = load_tokenizer(tokenizer_path)
    # The word cache starts empty and is populated independently in each worker.
    tokenizer_broadcast = spark.sparkContext.broadcast(
        (tokenizer, get_token_byte_lengths(tokenizer), {})
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = resolve_file_system(shards_uri)
        tokens_written = 0
        for shard in _rebatch_into_shards(
            _tokenize_batches(
                batches, BatchTokenizer(*tokenizer_broadcast.value), end_id
            ),
            shard_tokens,
        ):
            name, (ids, offsets) = f"{uuid.uuid4().hex}.dac", flatten_lists(
                shard["token_ids"]
            )
            with fs.open_output_stream(f"{path}/{name}") as sink:
                write_shard(sink, shard["doc_id"], offsets, ids)
            entry = {
                "shard": name,
                "before": tokens_written,
                "n_tokens": len(ids),
                "n_docs": len(shard),
            }
            yield pa.RecordBatch.from_pylist([entry])
            tokens_written += len(ids)

    text = to_utf8_bytes(make_valid_utf8(text_column))
    texts = docs.select(
        col(id_column).cast("bigint").alias("doc_id"), text.alias("text")
    )
    texts = texts.withColumn("digest", xxhash64("text"))
    sorted_texts = texts.repartitionByRange("doc_id", "digest").sortWithinPartitions(
        "doc_id", "digest"
    )
    entries = sorted_texts.mapInArrow(
        write_partition, "shard string, before bigint, n_tokens bigint, n_docs bigint"
    )
    entries = materialize(
        entries.withColumn("part", spark_partition_id()), "token-shards"
    )
    first_token = (col("part_offset") + col("before")).alias("first_token")
    manifest = with_partition_offsets(entries, col("n_tokens")).select(
        "shard", first_token, "n_tokens", "n_docs"
    )
    manifest.write.mode("append").parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the corpus manifest: one row per shard, with the columns of ``MANIFEST_SCHEMA``."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Read each stored document's ``doc_id``, ``start`` (its global token offset) and ``token_ids``.

    With ``as_bytes``, token ids are packed as little-endian unsigned 32-bit integers, ready to view as a tensor.
    """
    shards_uri = Location(spark, f"{folder}/shards").uri()

    def read_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = resolve_file_system(shards_uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with fs.open_input_file(f"{path}/{entry['shard']}") as file:
                reader = ShardReader(file)
                doc_ids, offsets, ids = (
                    reader.doc_ids(),
                    reader.offsets(),
                    reader.tokens(),
                )
            token_ids = make_list_array(offsets, ids)
            if as_bytes:
                token_ids = pa.array(
                    [
                        ids[start:end].astype("<u4").tobytes()
                        for start, end in pairwise(offsets)
                    ]
                )
            starts = entry["first_token"] + offsets[:-1]
            yield pa.record_batch(
                {"doc_id": doc_ids, "start": starts, "token_ids": token_ids}
            )

    # Each manifest row expands to megabytes, so set the partition count explicitly rather than rely on row size.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    manifest = read_manifest(spark, folder).repartitionByRange(
        num_partitions, "first_token"
    )
    ids_type = "binary" if as_bytes else "array<int>"
    return manifest.mapInArrow(
        read_shards, f"doc_id bigint, start bigint, token_ids {ids_type}"
    )


def read_tokens_at(
    positions: DataFrame, folder: str, position_column: str = "position"
) -> DataFrame:
    """Return each row's ``position`` in the global token stream and the ``token_id`` at that position.

    Each lookup reads only a few machine words from a shard. Null or out-of-range positions give a null ``token_id``.
    """
    spark = positions.sparkSession
    shards_uri = Location(spark, f"{folder}/shards").uri()

    def fetch_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = resolve_file_system(shards_uri)
        for batch in batches:
            for start, end in pairwise(
                find_run_bounds(batch["first_token"].fill_null(-1).to_numpy())
            ):
                name = batch["shard"][start].as_py()
                requested_positions = batch["position"][start:end]
                ids = [None] * len(requested_positions)
                if name is not None:
                    with fs.open_input_file(f"{path}/{name}") as file:
                        local_offsets = (
                            requested_positions.to_numpy()
                            - batch["first_token"][start].as_py()
                        )
                        ids = list(
                            map(ShardReader(file).token_at, local_offsets.tolist())
                        )
                yield pa.record_batch(
                    {
                        "position": requested_positions,
                        "token_id": pa.array(ids, pa.int32()),
                    }
                )

    # Split the token stream into fixed-size bins to turn the position-to-shard range join into an equi-join.
    overlapping_bins = expr(
        f"sequence(first_token div {SHARD_TOKENS}, (first_token + n_tokens - 1) div {SHARD_TOKENS})"
    )
    manifest = read_manifest(spark, folder)
    shards_by_bin = manifest.select(
        explode(overlapping_bins).alias("stretch"), struct("*").alias("entry")
    )
    shards_by_bin = shards_by_bin.groupBy("stretch").agg(
        collect_list("entry").alias("entries")
    )
    lookups = positions.select(col(position_column).cast("bigint").alias("position"))
    lookups = lookups.withColumn("stretch", expr(f"position div {SHARD_TOKENS}"))
    matching_shards = expr(
        "filter(entries, e -> position >= e.first_token AND position < e.first_token + e.n_tokens)"
    )
    resolved = lookup_join(
        lookups, shards_by_bin, ["stretch"], ["position"], "left"
    ).withColumn("entry", get(matching_shards, 0))
    resolved = resolved.select(
        "position", "entry.shard", "entry.first_token"
    ).sortWithinPartitions("position")
    return resolved.mapInArrow(fetch_tokens, "position bigint, token_id int")


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch], tokenizer: BatchTokenizer, end_id: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        ids, offsets = flatten_lists(tokenizer.encode(batch["text"]))
        terminated_ids = make_list_array(
            offsets + np.arange(len(offsets)), np.insert(ids, offsets[1:], end_id)
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "token_ids": terminated_ids})


def _rebatch_into_shards(
    batches: Iterable[pa.RecordBatch], shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Regroup documents into batches, flushing each as soon as it holds at least ``shard_tokens`` tokens."""
    buffer, remaining_capacity = [], shard_tokens
    for batch in batches:
        while len(batch):
            end_offsets = np.cumsum(batch["token_ids"].value_lengths().to_numpy())
            num_rows = min(
                np.searchsorted(end_offsets, remaining_capacity) + 1, len(batch)
            )
            buffer.append(batch.slice(0, num_rows))
            batch = batch.slice(num_rows)
            remaining_capacity = remaining_capacity - end_offsets[num_rows - 1]
            if remaining_capacity <= 0:
                yield pa.concat_batches(buffer)
                buffer, remaining_capacity = [], shard_tokens
    if buffer:
        yield pa.concat_batches(buffer)
