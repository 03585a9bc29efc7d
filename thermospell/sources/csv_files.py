"""Write CSV files partitioned by month, and read files with differing layouts by column name."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_position,
    col,
    concat,
    get,
    left,
    length,
    lit,
    map_filter,
    map_from_arrays,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

from thermospell.functions.months import MonthRange
from thermospell.functions.values import null_if_empty
from thermospell.operators.joins import lookup_join
from thermospell.sources.month_tables import (
    month_partition_path,
    create_monthly_writer,
    list_stored_months,
)
from thermospell.sources.storage import with_static_overwrite, with_dynamic_overwrite
from thermospell.sources.text_files import first_lines, scan_text

# Quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
DIALECT = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
LANDING_COLUMNS = {
    "DTG": "dtg",
    "LOCATION": "station",
    "SITE_NAME": "site_name",
    "TX_DRYB_10": "tx_dryb_10",
    "TN_DRYB_10": "tn_dryb_10",
    "REMARK": "remark",
}

# Matches the content of a quoted field. If the closing quote is missing, the field extends to the end of the line.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'


def write_monthly_csv(df: DataFrame, path: str, months: MonthRange) -> DataFrame:
    """Overwrite all ``file_month`` partitions in ``months`` with ``df``, keep the others, and read the table back."""
    stale_months = {
        month for month in list_stored_months(df.sparkSession, path) if month in months
    }
    with_dynamic_overwrite(create_monthly_writer(df)).options(**DIALECT).csv(
        path, header=True
    )
    if stale_months:
        stale_months -= {
            month for (month,) in df.select("file_month").distinct().collect()
        }
    for month in stale_months:
        with_static_overwrite(df.limit(0).write).options(**DIALECT).csv(
            month_partition_path(path, month), header=True
        )
    reader = df.sparkSession.read.schema(df.schema).options(**DIALECT)
    return reader.csv(path, header=True).select(*df.columns)


def load_csv_folder(
    spark: SparkSession,
    input_dir: str,
    columns: Mapping[str, str] = LANDING_COLUMNS,
    keep_other_fields: bool = False,
) -> DataFrame:
    """Load all CSV files under ``input_dir`` as strings, using ``columns`` to map header names to output names.

    Spark's CSV reader applies one file's header to all files by position, which silently swaps columns
    when layouts differ. This reader resolves column positions from each file's own header, and the cost of parsing
    a line depends only on its length, not on other files. Empty lines and repeated headers are skipped. Short lines
    are padded with nulls and extra fields are ignored. Multiline fields are not supported. With
    ``keep_other_fields``, non-empty values from all other named columns are kept in the ``other_fields`` map.
    """
    line = col("line")
    lines = scan_text(spark.read, input_dir).withColumn(
        "line", when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
    )
    headers = first_lines(lines, input_dir).withColumn(
        "names", transform(_cells(line), _unquote_field)
    )
    layout_cols = {
        "places": array(
            *[array_position("names", name).cast("int") - 1 for name in columns]
        )
    }
    output_cols = {
        alias: _unquote_field(get("cells", col("places")[index]))
        for index, alias in enumerate(columns.values())
    }
    if keep_other_fields:
        other_names = array_except(array_compact("names"), lit(list(columns)))
        layout_cols["others"] = other_names
        layout_cols["other_places"] = transform(
            other_names, lambda name: array_position("names", name).cast("int") - 1
        )
        fields = map_from_arrays(
            "others",
            transform("other_places", lambda pos: _unquote_field(get("cells", pos))),
        )
        output_cols["other_fields"] = map_filter(
            fields, lambda _, value: value.isNotNull()
        )

    layouts = (
        headers.withColumns(layout_cols)
        .withColumnRenamed("line", "header")
        .drop("names")
    )
    data_lines = lookup_join(
        lines.filter(line != ""), layouts, ["uri"], spread_by=["line"]
    ).filter(line != col("header"))
    return (
        data_lines.withColumn("cells", _cells(line))
        .select("file_name", *output_cols.values())
        .toDF("file_name", *output_cols)
    )


def _cells(line: Column) -> Column:
    """Split a CSV line into raw fields, preserving quotes."""
    quote_aware_split = regexp_extract_all(
        concat(lit(","), line), lit(f',((?:"{_QUOTED_CONTENT_PATTERN})?+[^,]*+)'), 1
    )
    return when(line.contains('"'), quote_aware_split).otherwise(split(line, ","))


def _unquote_field(cell: Column) -> Column:
    """Unquote a CSV field, returning null if it is empty."""
    content, suffix = (
        regexp_extract(cell, f'(?s)"({_QUOTED_CONTENT_PATTERN})"?(.*)', group)
        for group in (1, 2)
    )
    unquoted = concat(replace(content, lit('""'), lit('"')), suffix)
    return null_if_empty(when(cell.startswith('"'), unquoted).otherwise(cell))
