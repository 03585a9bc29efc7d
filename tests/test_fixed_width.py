import pytest

from tests.helpers import (
    HEADER,
    assert_matches_sql,
    assert_rows,
    make_data_line,
    make_lines_df,
    get_physical_plan,
)
from thermospell.operators.archive_audit import audit_lines, extract_header_fields
from thermospell.operators.fixed_width import Archive
from thermospell.operators.joins import BROADCAST_LIMIT_SETTING
from thermospell.queries.archive import ARCHIVE_LINE_AUDIT_SQL, FIXED_WIDTH_PARSE_SQL
from thermospell.sources.tables import read_table

TIMESTAMP = "2003-07-01 00:10:00"
SWAPPED_HEADER = "# DTG                 LOCATION   TN_DRYB_10  TX_DRYB_10  NEW"


def test_layouts_are_merged_by_column_name(spark):
    files = {
        "old": ["# a comment", HEADER, make_data_line(TIMESTAMP, "A", "30.1", "10.0")],
        "new": [SWAPPED_HEADER, make_data_line(TIMESTAMP, "A", "11.0", "") + "  q"],
    }
    assert_rows(
        Archive(make_lines_df(spark, files)).rows(keep_other_fields=True),
        [
            ("old", 3, TIMESTAMP, "A", "30.1", "10.0", []),
            ("new", 2, TIMESTAMP, "A", None, "11.0", [("NEW", "q")]),
        ],
    )


def test_lines_are_parsed_with_nearest_preceding_header(spark):
    line = make_data_line(TIMESTAMP, "Zürich😀", "1", "2")
    archive = Archive(
        make_lines_df(
            spark,
            {
                "f": [
                    line,
                    HEADER,
                    line + "\t\r",
                    " \t",
                    "#",
                    SWAPPED_HEADER,
                    line,
                    TIMESTAMP,
                ]
            },
        )
    )
    assert_rows(
        archive.rows().drop("file_name", "dtg"),
        [(3, "Zürich😀", "1", "2"), (7, "Zürich😀", "2", "1"), (8, None, None, None)],
    )
    assert_rows(audit_lines(archive), [("f", 2, 1, 1, 1, 3, "ok")])


def test_first_field_starts_at_offset_zero_and_last_has_null_width(spark):
    fields_df = extract_header_fields(
        make_lines_df(spark, {"f": ["# DTG  é   LAST \t\r"]})
    )
    assert_rows(
        fields_df.drop("file_name", "line_no"),
        [(1, "DTG", 0, 7), (2, "é", 7, 4), (3, "LAST", 11, None)],
    )


@pytest.mark.parametrize("block_lines", [1, 3])
@pytest.mark.parametrize("broadcast_limit", ["1000000", "-1"])
def test_results_are_independent_of_block_size(
    spark, setting, awkward_dir, block_lines, broadcast_limit
):
    setting(BROADCAST_LIMIT_SETTING, broadcast_limit)
    archive = Archive(read_table(spark, awkward_dir, "archive_lines"), block_lines)
    assert_matches_sql(archive.rows(), FIXED_WIDTH_PARSE_SQL, awkward_dir)
    assert_matches_sql(audit_lines(archive), ARCHIVE_LINE_AUDIT_SQL, awkward_dir)


@pytest.mark.parametrize(
    ("limit", "join"), [("1000000", "BroadcastHashJoin"), ("1000", "ShuffledHashJoin")]
)
def test_index_is_broadcast_only_within_size_limit(
    spark, setting, awkward_dir, limit, join
):
    setting(BROADCAST_LIMIT_SETTING, limit)
    assert join in get_physical_plan(
        Archive(read_table(spark, awkward_dir, "archive_lines")).rows()
    )


def test_file_with_many_headers_uses_shuffled_hash_join(spark):
    line = make_data_line(TIMESTAMP, "A", "1", "2")
    parsed_df = Archive(
        make_lines_df(spark, {"f": [HEADER, line, SWAPPED_HEADER, line] * 50}),
        block_lines=7,
    ).rows()
    assert "ShuffledHashJoin" in get_physical_plan(parsed_df)
    assert_rows(
        parsed_df.select("line_no", "tx_dryb_10"),
        [(n, "1" if n % 4 else "2") for n in range(2, 201, 2)],
    )
