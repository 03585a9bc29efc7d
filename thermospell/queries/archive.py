"""Queries over the raw monthly files in ``archive_lines`` and ``archive_bundles``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, zeroifnull

from thermospell.functions.months import MonthRange
from thermospell.operators import archive_audit
from thermospell.operators.deliveries import list_delivered_files
from thermospell.plans.bundles import extract_months
from thermospell.plans.ingest import ingest_lines
from thermospell.plans.medallion import MedallionRefresh
from thermospell.plans.merges import compare_waves
from thermospell.plans.restatement import RestatedLayers
from thermospell.queries.inputs import read_archive, read_bundles
from thermospell.queries.shared_sql import PARSED_ARCHIVE, WAVES_FROM_LANDED
from thermospell.sources.raw_store import MONTH_KEY, RawStore
from thermospell.sources.storage import checkpoint, new_scratch_path
from thermospell.sources.tables import read_table

SELECTED_MONTHS = MonthRange(199911, 200207)
EXTRACTED_MONTHS = MonthRange(199912, 200208)
LAST_MIGRATED_MONTH = 200112


def _count_rows_by_month(store: RawStore, name: str) -> DataFrame:
    return store.rows().groupBy(*MONTH_KEY).agg(count("*").alias(name))


def _read_lines_and_files(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    lines = read_table(spark, data_dir, "archive_lines")
    return lines, checkpoint(list_delivered_files(lines))


def month_file_selection(
    spark: SparkSession, data_dir: str, months: MonthRange = SELECTED_MONTHS
) -> DataFrame:
    """List each file's network and month, whether it is the current delivery, and whether a run would read it."""
    files = list_delivered_files(read_table(spark, data_dir, "archive_lines"))
    is_selected = col("is_current") & months.contains(col("file_month"))
    return files.drop("is_first").withColumn("selected", is_selected)


MONTH_FILE_SELECTION_SQL = f"""WITH {PARSED_ARCHIVE}
SELECT * EXCLUDE (is_first), is_current AND file_month BETWEEN 199911 AND 200207 AS selected FROM files"""


def header_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the schema that each header line declares: field names, order and positions."""
    return archive_audit.extract_header_fields(
        read_table(spark, data_dir, "archive_lines")
    )


HEADER_LAYOUTS_SQL = (
    f"WITH {PARSED_ARCHIVE} SELECT * RENAME (header_no AS line_no) FROM fields"
)


def fixed_width_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the timestamp, station and temperatures of every data line as strings, regardless of file layout."""
    return read_archive(spark, data_dir).rows()


FIXED_WIDTH_PARSE_SQL = f"WITH {PARSED_ARCHIVE} FROM parsed"


def archive_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's lines by type and report whether the file is usable as is."""
    return archive_audit.audit_lines(read_archive(spark, data_dir))


ARCHIVE_LINE_AUDIT_SQL = rf"""WITH {PARSED_ARCHIVE},
kinds AS (
    SELECT file_name, CASE WHEN starts_with(line, '# DTG') THEN 'header'
        WHEN starts_with(line, '#') THEN 'comment' WHEN trim(line, e' \t\r') = '' THEN 'blank'
        WHEN header_no IS NULL THEN 'orphan' ELSE 'data' END AS kind
    FROM archive_lines LEFT JOIN data_lines USING (file_name, line_no, line)),
checks AS (
    SELECT file_name, bool_and('LOCATION' IN names) AS located,
        bool_and(list_has_all(names, ['TX_DRYB_10', 'TN_DRYB_10'])) AS measured
    FROM (SELECT file_name, list(field_name) AS names FROM fields GROUP BY file_name, header_no) GROUP BY ALL)
SELECT file_name, count(*) FILTER (kind = 'header') AS header_lines,
    count(*) FILTER (kind = 'comment') AS comment_lines, count(*) FILTER (kind = 'blank') AS blank_lines,
    count(*) FILTER (kind = 'orphan') AS orphan_lines, count(*) FILTER (kind = 'data') AS data_lines,
    CASE WHEN located IS NULL THEN 'no_header' WHEN NOT located THEN 'no_location'
        WHEN NOT measured THEN 'missing_measure' ELSE 'ok' END AS verdict
FROM kinds LEFT JOIN checks USING (file_name) GROUP BY file_name, located, measured"""


def layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the months in which a network's file layout changed, with the fields added, removed and moved."""
    return archive_audit.find_layout_changes(
        read_table(spark, data_dir, "archive_lines")
    )


LAYOUT_DRIFT_SQL = f"""WITH {PARSED_ARCHIVE},
layouts AS (
    SELECT network, file_month, list(field_name ORDER BY field_no) AS names,
        list(start_pos ORDER BY field_no) AS starts
    FROM fields JOIN files USING (file_name) WHERE is_current GROUP BY network, file_month, header_no
    QUALIFY header_no = min(header_no) OVER (PARTITION BY network, file_month)),
steps AS (
    SELECT *, lag(file_month) OVER months AS previous_month, lag(names) OVER months AS old_names,
        lag(starts) OVER months AS old_starts
    FROM layouts WINDOW months AS (PARTITION BY network ORDER BY file_month))
SELECT network, file_month, previous_month,
    coalesce(array_to_string(list_sort([n FOR n IN list_distinct(names) IF n NOT IN old_names]), ','), '')
        AS added,
    coalesce(array_to_string(list_sort([n FOR n IN list_distinct(old_names) IF n NOT IN names]), ','), '')
        AS removed,
    len([n FOR n IN list_distinct(names)
        IF starts[list_position(names, n)] <> old_starts[list_position(old_names, n)]])::INT AS moved
FROM steps WHERE names <> old_names OR starts <> old_starts"""


def missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the months that each network needs to redeliver, with the reason."""
    return archive_audit.find_delivery_gaps(read_archive(spark, data_dir))


MISSING_MONTHS_SQL = f"""WITH {PARSED_ARCHIVE},
calendar AS (
    SELECT network, unnest(generate_series(min(file_month), max(file_month)))::INT AS file_month
    FROM files WHERE is_current GROUP BY network)
SELECT network, file_month,
    CASE WHEN row_count IS NULL THEN 'no_file' WHEN row_count = 0 THEN 'no_rows' ELSE 'no_station' END AS reason
FROM calendar LEFT JOIN (FROM counted_files WHERE is_current) USING (network, file_month)
WHERE file_month % 100 BETWEEN 1 AND 12 AND coalesce(station_count, 0) = 0"""


def bronze_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the raw table from all current files and profile its fields."""
    archive = read_archive(spark, data_dir)
    store = RawStore(spark, new_scratch_path(spark, "raw"))
    store.add_newer(archive, archive.current_files(), "backfill")
    return archive_audit.profile_fields(store.rows())


BRONZE_BACKFILL_SQL = f"""WITH {PARSED_ARCHIVE}
SELECT network, file_month, field_name, row_count, count(*) AS filled, max(length(cell))::INT AS longest
FROM cells JOIN counted_files USING (file_name) WHERE is_current AND cell IS NOT NULL GROUP BY ALL"""


def bronze_monthly_ingest(
    spark: SparkSession, data_dir: str, last_migrated: int = LAST_MIGRATED_MONTH
) -> DataFrame:
    """Report what a scheduled run adds to a raw table seeded with the first deliveries up to ``last_migrated``."""
    (lines, files), store = _read_lines_and_files(spark, data_dir), RawStore(
        spark, new_scratch_path(spark, "raw")
    )
    ingest_lines(
        store,
        lines,
        files.filter(col("is_first") & (col("file_month") <= last_migrated)),
        "setup",
    )
    ingest_lines(store, lines, files.filter("is_current"), "scheduled")
    stored_files = store.files().join(
        _count_rows_by_month(store, "row_count"), MONTH_KEY
    )
    return stored_files.select(*MONTH_KEY, "file_name", "row_count", "stored_by")


BRONZE_MONTHLY_INGEST_SQL = f"""WITH {PARSED_ARCHIVE},
setup AS (FROM counted_files WHERE is_first AND file_month <= 200112 AND row_count > 0)
SELECT network, file_month, file_name, row_count, 'setup' AS stored_by FROM setup
UNION ALL
SELECT network, file_month, file_name, row_count, 'scheduled'
FROM counted_files ANTI JOIN setup USING (network, file_month) WHERE is_current AND row_count > 0"""


def bronze_month_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how redeliveries change a raw table seeded with each month's first delivery."""
    (lines, files), store = _read_lines_and_files(spark, data_dir), RawStore(
        spark, new_scratch_path(spark, "raw")
    )
    ingest_lines(store, lines, files.filter("is_first"), "setup")
    counts_before = checkpoint(_count_rows_by_month(store, "rows_before"))
    ingest_lines(
        store, lines, files.filter("is_current"), "redelivery", redeliveries=True
    )
    return (
        store.files()
        .join(_count_rows_by_month(store, "rows_after"), MONTH_KEY)
        .join(counts_before, MONTH_KEY, "left")
        .select(
            *MONTH_KEY,
            "file_name",
            zeroifnull("rows_before").alias("rows_before"),
            "rows_after",
            (col("stored_by") == "redelivery").alias("replaced"),
        )
    )


BRONZE_MONTH_REPLACE_SQL = f"""WITH {PARSED_ARCHIVE}
SELECT network, file_month, latest.file_name, earliest.row_count AS rows_before, latest.row_count AS rows_after,
    NOT latest.is_first AS replaced
FROM counted_files latest JOIN counted_files earliest USING (network, file_month)
WHERE latest.is_current AND earliest.is_first AND latest.row_count > 0"""


def medallion_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the raw, clean, daily and wave tables of all stations from the archive; return the waves."""
    folder = new_scratch_path(spark, "medallion")
    return MedallionRefresh(
        spark, folder, lambda: read_table(spark, data_dir, "archive_lines")
    ).run()


MEDALLION_REFRESH_SQL = f"""WITH {PARSED_ARCHIVE},
landed AS (FROM parsed JOIN files USING (file_name) WHERE is_current), {WAVES_FROM_LANDED}
FROM waves"""


def redelivery_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all layers from each month's first delivery, apply the redeliveries, and report each wave's outcome."""
    (lines, files), layers = _read_lines_and_files(spark, data_dir), RestatedLayers(
        spark, new_scratch_path(spark, "layers")
    )
    layers.apply(lines, files.filter("is_first"), "setup")
    waves_before = layers.waves.read()
    layers.apply(lines, files.filter("is_current"), "redelivery")
    return compare_waves(
        waves_before, layers.waves.read(), ("new", "withdrawn", "revised", "kept")
    )


REDELIVERY_RESTATEMENT_SQL = f"""WITH {PARSED_ARCHIVE},
old_waves AS (WITH landed AS (FROM parsed JOIN files USING (file_name) WHERE is_first), {WAVES_FROM_LANDED} FROM waves),
new_waves AS ({MEDALLION_REFRESH_SQL})
SELECT *, 'new' AS outcome FROM new_waves ANTI JOIN old_waves USING (station, wave_type, from_date)
UNION ALL
SELECT *, 'withdrawn' FROM old_waves ANTI JOIN new_waves USING (station, wave_type, from_date)
UNION ALL
SELECT *, 'revised'
FROM (FROM new_waves EXCEPT FROM old_waves) SEMI JOIN old_waves USING (station, wave_type, from_date)
UNION ALL
SELECT *, 'kept' FROM (FROM new_waves INTERSECT FROM old_waves)"""


def bundle_extract(
    spark: SparkSession, data_dir: str, months: MonthRange = EXTRACTED_MONTHS
) -> DataFrame:
    """Extract ``months`` from all uploaded bundles, write them as CSV, and read the output back."""
    bundles = read_bundles(spark, data_dir)
    output_path = new_scratch_path(spark, "extract")
    return extract_months(
        bundles, months, output_path, keep_other_fields=False
    ).withColumnRenamed("bundle", "bundle_id")
