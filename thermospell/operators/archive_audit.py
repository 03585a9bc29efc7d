"""Data quality checks on delivered files: content, layout changes and missing months."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_join,
    col,
    count,
    explode,
    inline,
    lag,
    lead,
    length,
    lit,
    min_by,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from thermospell.functions.months import month_code_to_date, to_month_code, months_until
from thermospell.operators.deliveries import classify_files
from thermospell.operators.fixed_width import (
    READING_FIELDS,
    Archive,
    deduplicate_fields,
    parse_headers,
)


def extract_header_fields(lines: DataFrame) -> DataFrame:
    """Return one row per header line and field, with the field's ordinal, name, position and width."""
    # A plain explode makes Catalyst infer a filter that would parse a layout for every line of the archive.
    fields = parse_headers(lines).select(
        "*", posexplode_outer("layout").alias("index", "field")
    )
    return fields.select(
        "file_name",
        "line_no",
        (col("index") + 1).alias("field_no"),
        col("field.name").alias("field_name"),
        col("field.start").alias("start_pos"),
        col("field.width").alias("field_width"),
    )


def validate_files(archive: Archive) -> DataFrame:
    """Return the archive's files with a ``verdict``: 'ok', or the first validation failure."""
    verdict = (
        when(col("header_lines") == 0, "no_header")
        .when(~col("has_station"), "no_location")
        .when(~(col("has_tx_dryb_10") & col("has_tn_dryb_10")), "missing_measure")
        .otherwise("ok")
    )
    return archive.files().withColumn("verdict", verdict)


def audit_lines(archive: Archive) -> DataFrame:
    """Count each file's lines by type. ``orphan_lines`` are text lines before the file's first header."""
    row_counts = archive.rows().groupBy("file_name").count()
    data_lines = zeroifnull("count")
    return (
        validate_files(archive)
        .join(row_counts, "file_name", "left")
        .select(
            "file_name",
            "header_lines",
            "comment_lines",
            "blank_lines",
            (col("text_lines") - data_lines).alias("orphan_lines"),
            data_lines.alias("data_lines"),
            "verdict",
        )
    )


def find_layout_changes(lines: DataFrame) -> DataFrame:
    """Find months whose first header differs from that of the network's previous available month."""
    current_files = classify_files(lines.select("file_name").distinct()).filter(
        "is_current"
    )
    first_headers = (
        parse_headers(lines)
        .groupBy("file_name")
        .agg(min_by("layout", "line_no").alias("layout"))
    )
    network_window = Window.partitionBy("network").orderBy("file_month")
    new_layout = col("layout")
    old_layout = col("previous_layout")
    common_names = array_intersect(new_layout["name"], old_layout["name"])
    unmoved_fields = array_intersect(
        _field_positions(new_layout), _field_positions(old_layout)
    )
    return (
        first_headers.join(current_files, "file_name")
        .withColumns(
            {
                "previous_month": lag("file_month").over(network_window),
                "previous_layout": lag("layout").over(network_window),
            }
        )
        .filter(new_layout != old_layout)
        .select(
            "network",
            "file_month",
            "previous_month",
            _diff_field_names(new_layout, old_layout).alias("added"),
            _diff_field_names(old_layout, new_layout).alias("removed"),
            (size(common_names) - size(unmoved_fields)).alias("moved"),
        )
    )


def _field_positions(layout: Column) -> Column:
    return transform(
        deduplicate_fields(layout), lambda field: field.dropFields("width")
    )


def _diff_field_names(layout: Column, other_layout: Column) -> Column:
    return array_join(
        sort_array(array_except(layout["name"], other_layout["name"])), ","
    )


def find_delivery_gaps(archive: Archive) -> DataFrame:
    """Find months with no usable data between a network's first and last delivery, with a ``reason`` for each."""
    current_files = archive.current_files()
    row_counts = (
        archive.rows(current_files)
        .groupBy("file_name")
        .agg(count("station").alias("station_rows"))
    )
    month = month_code_to_date(col("file_month"))
    next_month = lead(month).over(Window.partitionBy("network").orderBy("file_month"))
    calendar = (
        current_files.join(row_counts, "file_name", "left")
        .withColumn("next_month", next_month)
        .withColumn("calendar_month", explode(months_until(month, col("next_month"))))
    )
    reason = (
        when(col("calendar_month") != month, "no_file")
        .when(col("station_rows").isNull(), "no_rows")
        .when(col("station_rows") == 0, "no_station")
    )
    return calendar.filter(reason.isNotNull()).select(
        "network",
        to_month_code(col("calendar_month")).alias("file_month"),
        reason.alias("reason"),
    )


def profile_fields(raw_rows: DataFrame) -> DataFrame:
    """Compute the non-null count and maximum length of each raw field, per network and month."""
    group_keys = ["network", "file_month"]

    def build_aggs(column: str) -> list[Column]:
        return [count(column).alias("filled"), F.max(length(column)).alias("longest")]

    reading_aggs = [
        struct(lit(field).alias("field_name"), *build_aggs(field))
        for field in READING_FIELDS
    ]
    stats = raw_rows.groupBy(*group_keys).agg(
        count("*").alias("row_count"), array(*reading_aggs).alias("fields")
    )
    other_values = raw_rows.select(
        *group_keys, explode("other_fields").alias("field_name", "value")
    )
    other_stats = other_values.groupBy(*group_keys, "field_name").agg(
        *build_aggs("value")
    )
    return (
        stats.select(*group_keys, "row_count", inline("fields"))
        .unionByName(other_stats, allowMissingColumns=True)
        .withColumn(
            "row_count", F.max("row_count").over(Window.partitionBy(*group_keys))
        )
        .filter(col("filled") > 0)
        .select(*group_keys, "field_name", "row_count", "filled", "longest")
    )
