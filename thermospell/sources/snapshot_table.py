"""A Parquet table, partitioned by period, that supports atomic merges through snapshots."""

import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    concat_ws,
    day,
    floor,
    from_json,
    lit,
    month,
    pmod,
    try_element_at,
    xxhash64,
    year,
)
from pyspark.sql.types import StructType

from thermospell.functions.months import to_month_code
from thermospell.sources.storage import Location, checkpoint, empty_table

MAX_FOLDERS_PER_PERIOD = 32
BUCKET_BYTES_SETTING = "spark.thermospell.bucketBytes"
DEFAULT_BUCKET_BYTES = 512 * 1024 * 1024


def hash_fraction(key: str) -> Column:
    """Hash the ``key`` column to a deterministic fraction in [0, 1)."""
    return pmod(xxhash64(key), lit(2**32)) / 2**32


def monthly_bucket_keys(date_col: Column, key: str) -> tuple[Column, Column]:
    """Return ``period`` and ``place`` expressions that partition by month and bucket by day, then key hash."""
    return to_month_code(date_col), (day(date_col) - 1 + hash_fraction(key)) / 31


def yearly_bucket_keys(date_col: Column, key: str) -> tuple[Column, Column]:
    """Return ``period`` and ``place`` expressions that partition by year and bucket by month, then key hash."""
    return year(date_col), (month(date_col) - 1 + hash_fraction(key)) / 12


class SnapshotTable:
    """A Parquet table partitioned by calendar ``period`` (such as YYYYMM), with a manifest of current directories.

    Overwriting a partition in place can lose data if the job is interrupted. Instead, each commit writes
    new directories and then atomically publishes a new manifest. Until then readers see the previous snapshot,
    and a DataFrame from ``read`` stays pinned to its snapshot. A write with a streaming
    ``batch_id`` is applied at most once. Concurrent writers are not supported.

    A period starts as one *bucket*. Whenever its buckets exceed ``spark.thermospell.bucketBytes``, it is split into
    more, by ranges of ``place``, a per-row value in [0, 1). A write reads and rewrites only the affected buckets, so
    its cost scales with the size of the change rather than the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        period: Column | None = None,
        place: Column | None = None,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._columns = StructType.fromDDL(schema).names
        self._is_divided = period is not None or place is not None
        self._period = lit(0) if period is None else period
        self._place = place
        self._last_seen: dict | None = None

    def read(self, periods: Collection[int] | None = None) -> DataFrame:
        """Read the current rows of ``periods`` (default: all)."""
        return self._read(self._folders_in(periods))

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read the current contents of the buckets that the rows of ``df`` map to."""
        return self._read(self._folders_around(df))

    def has_batch(self, batch_id: int | None) -> bool:
        """Return whether this micro-batch has already been committed."""
        return batch_id is not None and batch_id <= self._snapshot()["batch_id"]

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append rows, compacting each bucket fragmented by many appends into one directory."""
        counts = Counter(map(_parse_bucket, self._folders_in(None)))
        fragmented = [
            name
            for name in self._folders_in(None)
            if counts[_parse_bucket(name)] >= MAX_FOLDERS_PER_PERIOD
        ]
        self._change(self._read(fragmented).unionByName(df), fragmented, batch_id)

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> None:
        """Replace the buckets affected by ``changes`` with ``merge_fn(existing_rows, changes)``.

        The changes are checkpointed first if they are also needed to identify those buckets.
        """
        if not self.has_batch(batch_id):
            changes = checkpoint(changes) if self._folders_in(None) else changes
            affected_folders = self._folders_around(changes)
            self._change(
                merge_fn(self._read(affected_folders), changes),
                affected_folders,
                batch_id,
            )

    def replace(
        self,
        df: DataFrame,
        periods: Collection[int] | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Replace the existing rows of ``periods`` (default: all) with ``df``."""
        self._change(df, self._folders_in(periods), batch_id)

    def obsolete_folders(self) -> list[str]:
        """List directories left by earlier snapshots and interrupted writes, for a retention job to expire."""
        stored = {
            folder
            for write_id in self._location("data").names()
            for folder in self._folders_of(write_id)
        }
        return [
            f"{self._path}/data/{folder}"
            for folder in sorted(stored - set(self._snapshot()["folders"]))
        ]

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return empty_table(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(
            *[f"{self._path}/data/{folder}" for folder in folders]
        )

    def _folders_in(self, periods: Collection[int] | None) -> list[str]:
        return [
            folder
            for folder in self._snapshot()["folders"]
            if periods is None or _parse_period(folder) in periods
        ]

    def _folders_around(self, df: DataFrame) -> list[str]:
        folders = self._folders_in(None)
        buckets = folders and {
            bucket
            for (bucket,) in df.select(self._bucket(self._cuts())).distinct().collect()
        }
        return [folder for folder in folders if _parse_bucket(folder) in buckets]

    def _cuts(self) -> dict[str, int]:
        """Return the bucket count of each period that has more than one bucket."""
        return self._snapshot().get("buckets", {})

    def _bucket(self, bucket_counts: dict[str, int]) -> Column:
        """Build a row's bucket ID: ``<period>``, or ``<period>.<index>`` if the period has multiple buckets."""
        period = self._period.cast("string")
        if not bucket_counts:
            return period
        num_buckets = try_element_at(
            from_json(lit(json.dumps(bucket_counts)), "map<string, int>"), period
        )
        return concat_ws(".", period, floor(self._place * num_buckets))

    def _change(self, df: DataFrame, replaced: list[str], batch_id: int | None) -> None:
        if self.has_batch(batch_id):
            return
        write_id = self._publish(df, replaced, self._cuts(), batch_id)
        if self._place is not None and (new_bucket_counts := self._outgrown(write_id)):
            folders_to_split = self._folders_in(set(map(int, new_bucket_counts)))
            self._publish(
                self._read(folders_to_split),
                folders_to_split,
                self._cuts() | new_bucket_counts,
                None,
            )

    def _outgrown(self, write_id: str) -> dict[str, int]:
        """Return new bucket counts for periods in this write whose average bucket size exceeds the limit.

        The new counts target a quarter of the limit per bucket.
        """
        limit = int(
            self._spark.conf.get(BUCKET_BYTES_SETTING, str(DEFAULT_BUCKET_BYTES))
        )
        written_folders = (
            self._folders_of(write_id) if self._size(write_id) > limit else []
        )
        candidate_periods = {
            _parse_period(folder)
            for folder in written_folders
            if self._size(folder) > limit
        }
        sizes = {
            str(period): sum(map(self._size, self._folders_in([period])))
            for period in candidate_periods
        }
        bucket_counts = self._cuts()
        return {
            period: 4 * size // limit
            for period, size in sizes.items()
            if size > limit * bucket_counts.get(period, 1)
        }

    def _publish(
        self,
        df: DataFrame,
        replaced: list[str],
        bucket_counts: dict[str, int],
        batch_id: int | None,
    ) -> str:
        old_snapshot = self._snapshot()
        version = old_snapshot["version"] + 1
        write_id = f"{version:08d}-{uuid.uuid4().hex[:12]}"
        bucketed_df = df.select(
            *self._columns, self._bucket(bucket_counts).alias("period")
        )
        if self._is_divided:
            bucketed_df = bucketed_df.hint("rebalance", "period")
        bucketed_df.write.partitionBy("period").parquet(f"{self._path}/data/{write_id}")
        new_snapshot = {
            "version": version,
            "batch_id": old_snapshot["batch_id"] if batch_id is None else batch_id,
            "folders": sorted(set(old_snapshot["folders"]).difference(replaced))
            + self._folders_of(write_id),
            "buckets": bucket_counts,
        }
        self._snapshot_file(version).publish_text(json.dumps(new_snapshot))
        return write_id

    def _size(self, folder: str) -> int:
        return self._location(f"data/{folder}").size()

    def _snapshot(self) -> dict:
        """Return the latest snapshot. The directory is listed once; later calls only check for newer versions."""
        if self._last_seen is None:
            versions = [
                int(name.removesuffix(".json"))
                for name in self._location("snapshots").names()
            ]
            self._last_seen = {
                "version": max(versions, default=1) - 1,
                "batch_id": -1,
                "folders": [],
            }
        while (
            next_file := self._snapshot_file(self._last_seen["version"] + 1)
        ).exists():
            self._last_seen = json.loads(next_file.read_text())
        return self._last_seen

    def _snapshot_file(self, version: int) -> Location:
        return self._location(f"snapshots/{version:08d}.json")

    def _folders_of(self, write_id: str) -> list[str]:
        return [
            f"{write_id}/{name}" for name in self._location(f"data/{write_id}").names()
        ]

    def _location(self, name: str) -> Location:
        return Location(self._spark, f"{self._path}/{name}")


def _parse_bucket(folder: str) -> str:
    return folder.rpartition("=")[2]


def _parse_period(folder: str) -> int:
    return int(_parse_bucket(folder).partition(".")[0])
