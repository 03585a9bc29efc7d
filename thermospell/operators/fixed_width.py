"""Parse fixed-width files whose layout is defined by their header lines.

A header starts with ``# DTG`` and lists the field names. Each field extends from the position of its name to
that of the next; the first starts at the beginning of the line and the last runs to the end. A header applies
to the lines below it, up to the next header. Other lines that start with ``#`` are comments.
"""

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_position,
    asc_nulls_first,
    bool_and,
    btrim,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    floor,
    get,
    last,
    length,
    lit,
    ltrim,
    map_filter,
    map_from_arrays,
    regexp_extract_all,
    rtrim,
    struct,
    substr,
    substring_index,
    transform,
    trim,
    try_element_at,
    when,
    zeroifnull,
)

from thermospell.functions.values import null_if_empty
from thermospell.operators.deliveries import classify_files
from thermospell.operators.joins import fits_broadcast
from thermospell.sources.storage import checkpoint

# File format markers, and the fields for timestamp, station, and maximum and minimum temperature.
HEADER_PREFIX = "# DTG"
COMMENT_PREFIX = "#"
WHITE_SPACE = " \t\r"
READING_FIELDS = {
    "DTG": "dtg",
    "LOCATION": "station",
    "TX_DRYB_10": "tx_dryb_10",
    "TN_DRYB_10": "tn_dryb_10",
}

BLOCK_LINES = 65_536
_LINE_COUNTS = ("comment_lines", "blank_lines", "text_lines")
_TO_END_OF_LINE = 2**30
# Limits join fan-out: when headers are broadcast, each line is compared with every header in its file.
_MAX_BROADCAST_HEADERS_PER_FILE = 32


def parse_header_layout(header: Column) -> Column:
    """Parse a header into an array of ``name``, ``start`` (zero-based) and ``width`` (null for the last field)."""
    tokens = regexp_extract_all(
        rtrim(header, lit(WHITE_SPACE)), lit(r"(?:\A# )?[^ ]+ *"), 0
    )

    def add_field(fields: Column, token: Column) -> Column:
        previous = try_element_at(fields, lit(-1))
        field = struct(
            substring_index(rtrim(token), " ", -1).alias("name"),
            zeroifnull(previous["start"] + previous["width"]).alias("start"),
            when(token.endswith(" "), length(token)).alias("width"),
        )
        return concat(fields, array(field))

    return aggregate(
        tokens,
        array().cast("array<struct<name: string, start: int, width: int>>"),
        add_field,
    )


def parse_headers(lines: DataFrame) -> DataFrame:
    """Return ``file_name``, ``line_no`` and ``layout`` for every header line."""
    line = col("line")
    return lines.filter(line.startswith(HEADER_PREFIX)).select(
        "file_name", "line_no", parse_header_layout(line).alias("layout")
    )


class Archive:
    """An indexed collection of lines (``file_name``, ``line_no``, ``line``) from many files.

    The index is built in a single pass and has one row per header and per block of ``block_lines`` lines.
    If the headers are small enough they are broadcast, which avoids shuffling the lines. Otherwise, lines
    are joined to the index on file and block, which distributes even the largest file across many tasks.
    """

    def __init__(self, lines: DataFrame, block_lines: int = BLOCK_LINES):
        self._lines = lines.select(
            "file_name",
            "line_no",
            "line",
            floor(col("line_no") / block_lines).alias("block"),
        )

    def files(self) -> DataFrame:
        """Return one row per file, with the ``classify_files`` columns and content statistics from the index.

        ``text_lines`` counts lines that are neither comments nor blank. ``has_rows`` is true if any of them
        follows a header. ``has_<column>`` is true if every header contains that reading field.
        """
        field_names = col("layout.name")
        file_stats = self._index.groupBy("file_name").agg(
            count("header_no").alias("header_lines"),
            *[F.sum(count_col).alias(count_col) for count_col in _LINE_COUNTS],
            coalesce(F.max("last_text_no") > F.min("header_no"), lit(False)).alias(
                "has_rows"
            ),
            *[
                bool_and(array_contains(field_names, field)).alias(f"has_{column}")
                for field, column in READING_FIELDS.items()
            ],
        )
        return classify_files(file_stats)

    def current_files(self) -> DataFrame:
        """Return the ``files`` that are the latest delivery for their network and month."""
        return self.files().filter("is_current")

    def rows(
        self,
        files: DataFrame | None = None,
        fields: Mapping[str, str] = READING_FIELDS,
        keep_other_fields: bool = False,
        file_columns: Sequence[str] = ("network", "file_month"),
    ) -> DataFrame:
        """Parse each data line into a row, extracting ``fields`` (a mapping of header name to column name).

        Values are trimmed strings, or null if empty or missing. If ``files`` is given, only those files are
        parsed, and their ``file_columns`` are added to each row. With ``keep_other_fields``, the remaining
        non-empty fields are kept in the ``other_fields`` map.
        """
        spans, join_keys, join_strategy = self._header_lookup
        metadata_columns = []
        if files is not None:
            metadata_columns = list(file_columns)
            spans = spans.join(
                files.select("file_name", *metadata_columns), "file_name"
            )
        spans = spans.select(
            *join_keys,
            "after_no",
            "before_no",
            *metadata_columns,
            *[
                _find_field(col("layout"), field).alias(f"{column}_at")
                for field, column in fields.items()
            ],
            _exclude_fields(col("layout"), list(fields)).alias("others_at"),
        )
        line_no = col("line_no")
        lines_with_layout = (
            self._lines.filter(_is_text(col("line")))
            .join(spans.hint(join_strategy), join_keys)
            .filter(
                (line_no > col("after_no"))
                & coalesce(line_no < col("before_no"), lit(True))
            )
        )
        values = [
            null_if_empty(_cut(col(f"{column}_at"))).alias(column)
            for column in fields.values()
        ]
        if keep_other_fields:
            other_fields = map_from_arrays(
                "others_at.name", transform("others_at", _cut)
            )
            values.append(
                map_filter(other_fields, lambda _, value: value != "").alias(
                    "other_fields"
                )
            )
        return lines_with_layout.select(
            *metadata_columns, "file_name", "line_no", *values
        )

    @cached_property
    def _index(self) -> DataFrame:
        """Line counts, and the ``layout`` that applies between lines ``after_no`` and ``before_no``."""
        line = col("line")
        is_header = line.startswith(HEADER_PREFIX)
        entries = self._lines.groupBy(
            "file_name",
            "block",
            when(is_header, col("line_no")).alias("header_no"),
            when(is_header, line).alias("header"),
        ).agg(
            count_if(line.startswith(COMMENT_PREFIX) & ~is_header).alias(
                "comment_lines"
            ),
            count_if(_is_blank(line)).alias("blank_lines"),
            count_if(_is_text(line)).alias("text_lines"),
            F.max(when(_is_text(line), col("line_no"))).alias("last_text_no"),
        )
        # A block's own entry has a null header and sorts first, so it is forward-filled from the previous block.
        file_window = Window.partitionBy("file_name").orderBy(
            "block", asc_nulls_first("header_no")
        )
        spans = entries.withColumns(
            {
                "header": last("header", ignorenulls=True).over(file_window),
                "after_no": last("header_no", ignorenulls=True).over(file_window),
                "before_no": expr("lead(header_no) IGNORE NULLS").over(file_window),
                "headers_so_far": count("header_no").over(file_window),
            }
        )
        return checkpoint(
            spans.withColumn("layout", parse_header_layout(col("header"))).drop(
                "header"
            )
        )

    @cached_property
    def _header_lookup(self) -> tuple[DataFrame, list[str], str]:
        """The index rows to join lines to, with the join keys and join strategy."""
        spans = self._index.drop(*_LINE_COUNTS, "last_text_no")
        header_spans = spans.filter(col("header_no").isNotNull())
        if fits_broadcast(
            header_spans,
            count_if(col("headers_so_far") > _MAX_BROADCAST_HEADERS_PER_FILE) == 0,
        ):
            return header_spans, ["file_name"], "broadcast"
        return (
            spans.filter(col("layout").isNotNull()),
            ["file_name", "block"],
            "shuffle_hash",
        )


def _is_blank(line: Column) -> Column:
    return ltrim(line, lit(WHITE_SPACE)) == ""


def _is_text(line: Column) -> Column:
    return ~line.startswith(COMMENT_PREFIX) & ~_is_blank(line)


def _find_field(layout: Column, name: str) -> Column:
    return get(F.filter(layout, lambda field: field["name"] == name), 0)


def _exclude_fields(layout: Column, names: list[str]) -> Column:
    return F.filter(
        deduplicate_fields(layout), lambda field: ~field["name"].isin(names)
    )


def deduplicate_fields(layout: Column) -> Column:
    """Deduplicate a layout's fields by name, keeping the first occurrence."""
    return F.filter(
        layout,
        lambda field, index: array_position(layout["name"], field["name"]) == index + 1,
    )


def _cut(field: Column) -> Column:
    raw_value = substr(
        "line", field["start"] + 1, coalesce(field["width"], lit(_TO_END_OF_LINE))
    )
    # Trim spaces first: it is much cheaper than trimming a set of characters and removes most of the padding.
    return btrim(trim(raw_value), lit(WHITE_SPACE))
