"""Extract bundles (gzip-compressed tar archives of monthly files) on the executors.

A bundles DataFrame has a ``bundle`` name column and either a binary ``payload`` column or the file location
columns returned by ``read_bundle_folder``.
"""

import gzip
import io
import re
import tarfile
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, posexplode, split, url_decode
from pyspark.sql.pandas.types import from_arrow_schema

from thermospell.functions.file_names import MONTH_FILE_MARKER, MONTH_FILE_PATTERN
from thermospell.functions.months import MonthRange
from thermospell.operators.joins import lookup_join
from thermospell.sources.listings import resolve_file_system, list_files
from thermospell.sources.storage import materialize

# Small enough that a Parquet scan batch, which holds thousands of chunks, fits in memory.
_CHUNK_CHARACTERS = 16 * 1024
_CHUNKS_PER_BATCH = 256
_UNPACKED_SCHEMA = pa.schema(
    {
        "name": pa.string(),
        "member": pa.int32(),
        "first_no": pa.int64(),
        "text": pa.string(),
        "problem": pa.string(),
    }
)
# Other errors, such as file system errors, fail the task so that Spark retries it.
_CORRUPT_BUNDLE_ERRORS = (
    tarfile.TarError,
    gzip.BadGzipFile,
    zlib.error,
    EOFError,
    ValueError,
)


class UnpackResult(NamedTuple):
    """Extracted ``lines`` (file_name, line_no, line) and ``unreadable`` bundles (bundle, problem)."""

    lines: DataFrame
    unreadable: DataFrame


def read_bundle_folder(spark: SparkSession, input_dir: str) -> DataFrame:
    """List files under ``input_dir``, including empty ones, as bundles named by relative path, without opening them."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        list_files(spark, input_dir)
        .selectExpr("file_name AS bundle", "folder", "path")
        .repartition(num_partitions, "bundle")
    )


def unpack_bundles(
    bundles: DataFrame, months: MonthRange | None = None
) -> UnpackResult:
    """Extract the monthly files for ``months`` (default: all), excluding each bundle's optional ``skipped_months``.

    Members are named ``<bundle>/kis_tot_YYYYMM``, so each bundle is a separate network; see ``extract_bundle_name``.
    If a bundle has multiple members for a month, only the last is kept. A bundle with any corruption yields no lines.

    Gzip is not splittable, so a single task streams each bundle in one pass with bounded memory. It emits text
    chunks, followed by tombstones for the members to discard. The chunks are materialized so that line splitting
    and all downstream steps can process a large bundle in parallel.
    """
    typed_bundles = bundles.withColumn("bundle", col("bundle").cast("string"))
    chunks = materialize(
        typed_bundles.mapInArrow(
            partial(_unpack, months=months), from_arrow_schema(_UNPACKED_SCHEMA)
        ),
        "unpacked",
    )
    control_rows = chunks.where(isnull("first_no"))
    tombstones = control_rows.where(isnotnull("member")).select("name", "member")
    valid_chunks = lookup_join(
        chunks, tombstones, ["name", "member"], spread_by=["first_no"], how="anti"
    )
    lines = valid_chunks.select(
        "name", "first_no", posexplode(split("text", "\n")).alias("index", "line")
    )
    line_no = col("first_no") + col("index")
    return UnpackResult(
        lines=lines.select(
            col("name").alias("file_name"), line_no.alias("line_no"), "line"
        ),
        unreadable=control_rows.where(isnotnull("problem")).select(
            col("name").alias("bundle"), "problem"
        ),
    )


def extract_bundle_name(network: Column | str) -> Column:
    """Return the bundle name by URL-decoding an extracted file's network name."""
    return url_decode(network)


def _unpack(
    batches: Iterable[pa.RecordBatch], months: MonthRange | None
) -> Iterator[pa.RecordBatch]:
    chunks = (
        chunk
        for batch in batches
        for bundle in batch.to_struct_array()
        for chunk in _iter_chunks(bundle, months)
    )
    while chunk_batch := list(islice(chunks, _CHUNKS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk_batch, _UNPACKED_SCHEMA)


def _iter_chunks(bundle: pa.StructScalar, months: MonthRange | None) -> Iterator[dict]:
    """Yield line-aligned chunks with their first line number, then any error and tombstones for discarded members."""
    bundle_name = bundle["bundle"].as_py()
    skipped_months = bundle.get("skipped_months", pa.NA).as_py() or ()
    names: list[str] = []
    with _open_bundle(bundle) as archive_file:
        try:
            for month, member in _month_members(archive_file):
                if (months and month not in months) or month in skipped_months:
                    continue
                names.append(
                    f"{quote(bundle_name, safe='')}/{MONTH_FILE_MARKER}{month:06d}"
                )
                stream, line_no = (
                    io.TextIOWrapper(member, "utf-8", errors="replace", newline="\n"),
                    1,
                )
                while text := stream.read(_CHUNK_CHARACTERS) + stream.readline():
                    yield dict(
                        name=names[-1],
                        member=len(names),
                        first_no=line_no,
                        text=text.removesuffix("\n"),
                    )
                    line_no += text.count("\n")
            last_member_by_name = {
                name: member_no for member_no, name in enumerate(names, 1)
            }
        except _CORRUPT_BUNDLE_ERRORS as error:
            last_member_by_name = {}
            yield {"name": bundle_name, "problem": f"{type(error).__name__}: {error}"}
    for member_no, name in enumerate(names, 1):
        if last_member_by_name.get(name) != member_no:
            yield {"name": name, "member": member_no}


def _open_bundle(bundle: pa.StructScalar) -> pa.NativeFile:
    if "payload" in bundle.keys():
        return pa.BufferReader(bundle["payload"].as_buffer() or b"")
    file_system, _ = resolve_file_system(bundle["folder"].as_py())
    return file_system.open_input_file(bundle["path"].as_py())


def _month_members(archive_file: pa.NativeFile) -> Iterator[tuple[int, BinaryIO]]:
    """Yield (month, file) for each regular monthly file in archive order. Reads to EOF so that any corruption raises."""
    with gzip.GzipFile(fileobj=archive_file, mode="rb") as stream, tarfile.open(
        fileobj=stream, mode="r:"
    ) as tar:
        for member in tar:
            if member.isreg() and (match := re.search(MONTH_FILE_PATTERN, member.name)):
                yield int(match[1]), tar.extractfile(member)
        if stream.seek(0, io.SEEK_END) < tar.offset + tarfile.BLOCKSIZE:
            raise tarfile.ReadError("the end-of-archive marker is missing")
