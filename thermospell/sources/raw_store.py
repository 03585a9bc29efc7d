"""The raw table: all fields of the delivered monthly files as strings, partitioned by year and month."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    map_concat,
    map_from_arrays,
    md5,
    struct,
    when,
)

from thermospell.functions.months import MonthRange
from thermospell.operators.fixed_width import READING_FIELDS, Archive
from thermospell.operators.joins import lookup_join
from thermospell.sources.month_tables import (
    month_partition_path,
    create_monthly_writer,
    read_months,
)
from thermospell.sources.storage import (
    Location,
    checkpoint,
    empty_table,
    with_static_overwrite,
    with_dynamic_overwrite,
)

MONTH_KEY = ["network", "file_month"]
# The four standard fields are stored as columns under their source names. Any others go in a map column.
STANDARD_FIELDS = {field: field for field in READING_FIELDS}
FIELDS_SCHEMA = (
    "".join(f"{field} string, " for field in STANDARD_FIELDS)
    + "other_fields map<string, string>"
)

# A partition's overhead is comparable to a few thousand rows. If a load has more than a few small files for a month,
# they are packed into shared partitions of about ``SHARED_FOLDER_LINES`` lines.
FEW_FILES_THRESHOLD = 4
SMALL_FILE_LINES = 10_000
SHARED_FOLDER_LINES = 50_000

_SHARED_PREFIX = "shared-"
_PARTITION_KEY = ["file_month", "network_hash"]
_KEY_SCHEMA = "network string, file_month int"
_STARTED_SCHEMA = f"{_KEY_SCHEMA}, network_hash string"
_FILES_SCHEMA = (
    f"{_STARTED_SCHEMA}, file_name string, has_rows boolean, stored_by string"
)
_ROWS_SCHEMA = f"{_KEY_SCHEMA}, file_name string, line_no bigint, {FIELDS_SCHEMA}, network_hash string"


class RawStore:
    """Stores one delivered file per network and month, in ``rows/year=/month=/network_hash=``.

    A load overwrites only the partitions of its own files, so the cost of a redelivery scales with its size, and any
    Parquet reader sees the same data in ``rows`` as after a full reload. A small ledger tracks the files in each
    partition. A load records its pending partitions in the ledger, writes them, and then commits a new file list.
    Uncommitted partitions are treated as missing, and the next load rewrites them. The ledger alternates between two
    slots, so one is always complete and it does not grow with the number of loads. Concurrent writers are not supported.

    Small files share partitions, so the partition count scales with rows rather than networks. A shared partition is
    backed up next to the ledger before a redelivery overwrites it, so an interruption loses no rows of other networks.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._rows_path = f"{path}/rows"
        self._ledger_path = f"{path}/ledger"

    def files(self) -> DataFrame:
        """Return the current file for each network and month, with ``has_rows`` and ``stored_by``."""
        return self._in_force(self._listed()).drop("network_hash")

    def rows(self, months: MonthRange | None = None) -> DataFrame:
        """Return the current rows, with the fields of ``FIELDS_SCHEMA``."""
        return self._filed_rows(months).drop("network_hash")

    def readings(self, months: MonthRange | None = None) -> DataFrame:
        """Return the current rows, with the column names that the cleaning step expects."""
        return self.rows(months).drop("other_fields").withColumnsRenamed(READING_FIELDS)

    def missing(self, candidates: DataFrame) -> DataFrame:
        """Return candidate files whose network and month have no rows yet, excluding files already stored as empty."""
        stored = col("stored")
        return self._unless(
            candidates, stored["has_rows"] | (stored["file_name"] == col("file_name"))
        )

    def newer(self, candidates: DataFrame) -> DataFrame:
        """Return candidate files for which neither the same nor a later delivery is stored."""
        return self._unless(candidates, col("stored.file_name") >= col("file_name"))

    def add_missing(
        self, archive: Archive, candidates: DataFrame, stored_by: str
    ) -> None:
        """Load the candidate files selected by ``missing`` from ``archive``."""
        self.load(archive, self.missing(candidates), stored_by)

    def add_newer(
        self, archive: Archive, candidates: DataFrame, stored_by: str
    ) -> None:
        """Load the candidate files selected by ``newer`` from ``archive``."""
        self.load(archive, self.newer(candidates), stored_by)

    def load(self, archive: Archive, files: DataFrame, stored_by: str) -> None:
        """Load ``files`` from ``archive``. Each file overwrites its network and month, even if it has no rows."""
        number = self._finished_loads() + 1
        files = checkpoint(
            self._with_folders(files, number).withColumn("stored_by", lit(stored_by))
        )
        pending = files.select(*MONTH_KEY, "network_hash")
        if self._was_stopped():
            has_backup = self._save_shared(
                pending.unionByName(self._ledger("started", number))
            )
            pending.write.mode("append").parquet(self._ledger_folder("started", number))
        elif files.isEmpty():
            return
        else:
            has_backup = self._save_shared(pending)
            self._note("started", number, pending)

        pending = self._ledger("started", number)
        rows = archive.rows(
            files,
            STANDARD_FIELDS,
            keep_other_fields=True,
            file_columns=[*MONTH_KEY, "network_hash"],
        )
        if has_backup:
            rows = rows.unionByName(
                lookup_join(self._saved(), pending, MONTH_KEY, ["line_no"], "anti")
            )
        with_dynamic_overwrite(create_monthly_writer(rows, "network_hash")).parquet(
            self._rows_path
        )
        current_files = self._in_force(self._listed()).unionByName(files)
        # Dynamic overwrite skips partitions that receive no rows, so clear those explicitly.
        empty_partitions = pending.join(
            current_files.filter("has_rows"), _PARTITION_KEY, "anti"
        )
        for month, network_hash in (
            empty_partitions.select(*_PARTITION_KEY).distinct().toLocalIterator()
        ):
            self._empty(
                f"{month_partition_path(self._rows_path, month)}/network_hash={network_hash}"
            )
        self._commit(current_files, number)
        for slot in range(2):
            if Location(
                self.spark, f"{self._ledger_folder('saved', slot)}/_load"
            ).exists():
                self._empty(self._ledger_folder("saved", slot))

    def _with_folders(self, files: DataFrame, number: int) -> DataFrame:
        """Assign each file a partition: the one whose rows it replaces, a new shared one, or its network's own."""
        existing = self._listed().filter("has_rows").select(*MONTH_KEY, "network_hash")
        is_small = isnull("network_hash") & (col("text_lines") < SMALL_FILE_LINES)
        line_count = when(is_small, col("text_lines"))
        by_month = Window.partitionBy("file_month")
        shared_index = floor(
            F.sum(line_count).over(by_month.orderBy("network")) / SHARED_FOLDER_LINES
        ).cast("string")
        is_shared = is_small & (count(line_count).over(by_month) > FEW_FILES_THRESHOLD)
        shared_partition = when(
            is_shared, concat(lit(f"{_SHARED_PREFIX}{number}-"), shared_index)
        )
        partition = coalesce("network_hash", shared_partition, md5("network")).alias(
            "network_hash"
        )
        return files.join(existing, MONTH_KEY, "left").select(
            *MONTH_KEY, partition, "file_name", "has_rows"
        )

    def _save_shared(self, pending: DataFrame) -> bool:
        """Back up the current rows of the shared partitions in ``pending``, and return whether there were any."""
        shared_files = self._listed().filter(
            col("has_rows") & col("network_hash").startswith(_SHARED_PREFIX)
        )
        partitions = (
            shared_files.join(pending, _PARTITION_KEY, "semi")
            .select(*_PARTITION_KEY)
            .distinct()
        )
        if not (partition_keys := partitions.collect()):
            return False
        months, network_hashes = map(set, zip(*partition_keys))
        rows = self._filed_rows(MonthRange(min(months), max(months)))
        rows = rows.filter(
            col("file_month").isin(months) & col("network_hash").isin(network_hashes)
        )
        self._note(
            "saved",
            self._last_noted("saved") + 1,
            lookup_join(rows, partitions, _PARTITION_KEY, ["line_no"], "semi"),
        )
        return True

    def _saved(self) -> DataFrame:
        return self._ledger("saved", self._last_noted("saved"), _ROWS_SCHEMA)

    def _filed_rows(self, months: MonthRange | None) -> DataFrame:
        last_load = self._finished_loads()
        rows = (
            read_months(self.spark, self._rows_path, _ROWS_SCHEMA, months)
            if last_load
            else empty_table(self.spark, _ROWS_SCHEMA)
        )
        if not self._was_stopped():
            return rows
        pending = self._ledger("started", last_load + 1)
        pending_partitions = pending.select(*_PARTITION_KEY).distinct()
        committed = lookup_join(
            rows, pending_partitions, _PARTITION_KEY, ["line_no"], "anti"
        )
        if self._last_noted("saved"):
            backup = self._saved().filter(
                months.contains(col("file_month")) if months else lit(True)
            )
            backup = lookup_join(
                backup, pending_partitions, _PARTITION_KEY, ["line_no"], "semi"
            )
            committed = committed.unionByName(
                lookup_join(backup, pending, MONTH_KEY, ["line_no"], "anti")
            )
        return committed.select(rows.columns)

    def _listed(self) -> DataFrame:
        last_load = self._finished_loads()
        return (
            self._ledger("files", last_load, _FILES_SCHEMA)
            if last_load
            else empty_table(self.spark, _FILES_SCHEMA)
        )

    def _in_force(self, files: DataFrame) -> DataFrame:
        if not self._was_stopped():
            return files
        return files.join(
            self._ledger("started", self._finished_loads() + 1), MONTH_KEY, "anti"
        )

    def _empty(self, folder: str) -> None:
        if Location(self.spark, folder).exists():
            with_static_overwrite(
                empty_table(self.spark, _ROWS_SCHEMA).drop("network_hash").write
            ).parquet(folder)

    def _unless(self, candidates: DataFrame, skip_condition: Column) -> DataFrame:
        stored = self.files().select(
            *MONTH_KEY, struct("file_name", "has_rows").alias("stored")
        )
        return (
            candidates.join(stored, MONTH_KEY, "left")
            .filter(~skip_condition.eqNullSafe(True))
            .drop("stored")
        )

    def _commit(self, files: DataFrame, number: int) -> None:
        self._note("files", number, files)

    def _note(self, table: str, number: int, entries: DataFrame) -> None:
        folder = self._ledger_folder(table, number)
        with_static_overwrite(entries.hint("rebalance").write).parquet(folder)
        Location(self.spark, f"{folder}/_load").publish_text(str(number))

    def _last_noted(self, table: str) -> int:
        markers = (
            Location(self.spark, f"{self._ledger_folder(table, slot)}/_load")
            for slot in range(2)
        )
        return max(
            (int(marker.read_text()) for marker in markers if marker.exists()),
            default=0,
        )

    def _finished_loads(self) -> int:
        return self._last_noted("files")

    def _was_stopped(self) -> bool:
        return self._last_noted("started") > self._finished_loads()

    def _ledger(
        self, table: str, number: int, schema: str = _STARTED_SCHEMA
    ) -> DataFrame:
        """Read a ledger table, defaulting a null ``network_hash`` to the network's own partition."""
        entries = self.spark.read.schema(schema).parquet(
            self._ledger_folder(table, number)
        )
        return entries.withColumn(
            "network_hash", coalesce("network_hash", md5("network"))
        )

    def _ledger_folder(self, table: str, number: int) -> str:
        return f"{self._ledger_path}/{table}-{number % 2}"


def explode_populated_fields(df: DataFrame, *id_cols: Column | str) -> DataFrame:
    """Unpivot the non-null ``FIELDS_SCHEMA`` fields into ``field_name`` and ``field_value``, keeping ``id_cols``."""
    standard_fields = map_from_arrays(
        lit(list(STANDARD_FIELDS)), array(*STANDARD_FIELDS)
    )
    fields = explode(map_concat(standard_fields, "other_fields")).alias(
        "field_name", "field_value"
    )
    return df.select(*id_cols, fields).filter(isnotnull("field_value"))
