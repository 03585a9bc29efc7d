"""Tests for reading text files, CSV files and tar bundles. All corrupt inputs are synthetic."""

import csv
import gzip
import io
import random
import re
import tarfile

import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    HEADER,
    assert_rows,
    make_tar_archive,
    make_data_line,
    make_df,
    make_month_lines,
    get_physical_plan,
    rows_of,
    get_file_mtimes,
    write_files,
)
from thermospell.functions.months import MonthRange
from thermospell.operators.joins import BROADCAST_LIMIT_SETTING
from thermospell.plans.bundles import EXTRACT_FIELDS, extract_months, store_bundle_waves
from thermospell.queries.archive import EXTRACTED_MONTHS, bundle_extract
from thermospell.sources.bundles import (
    _month_members,
    read_bundle_folder,
    unpack_bundles,
)
from thermospell.sources.csv_files import LANDING_COLUMNS, load_csv_folder
from thermospell.sources.text_files import read_lines

BUNDLE_SCHEMA = "bundle bigint, payload binary"


def reference_csv_fields(file_contents):
    for name, text in file_contents.items():
        header, *lines = [line.removesuffix("\r") for line in text.split("\n")]
        for line in lines:
            if line and line != header:
                yield name, dict(reversed(list(zip(*csv.reader([header, line])))))


def reference_csv_rows(file_contents):
    for name, values in reference_csv_fields(file_contents):
        yield (name, *[values.get(column) or None for column in LANDING_COLUMNS])


def reference_bundle_fields(data_dir):
    for bundle in pq.read_table(f"{data_dir}/archive_bundles.parquet").to_pylist():
        for month, text in _extract_month_texts(bundle["payload"]).items():
            spans = {}
            for line_no, line in enumerate(text.split("\n"), 1):
                if line.startswith("# DTG"):
                    tokens = list(re.finditer("[^ ]+", line.rstrip(" \t\r")))[1:]
                    offsets = [0, *[token.start() for token in tokens[1:]], None]
                    spans = {
                        token[0]: slice(offsets[i], offsets[i + 1])
                        for i, token in reversed(list(enumerate(tokens)))
                    }
                elif spans and line.strip(" \t\r") and line[0] != "#":
                    values = {
                        field: line[span].strip(" \t\r")
                        for field, span in spans.items()
                    }
                    yield bundle["bundle_id"], month, line_no, values


def reference_bundle_rows(data_dir, months):
    for bundle_id, month, line_no, values in reference_bundle_fields(data_dir):
        if months.first <= month <= months.last:
            yield (
                bundle_id,
                month,
                line_no,
                *[values.get(field) or None for field in EXTRACT_FIELDS],
            )


def _extract_month_texts(payload):
    try:
        with tarfile.open(fileobj=io.BytesIO(gzip.decompress(payload or b""))) as tar:
            candidates = [
                (m.name.rpartition("kis_tot_")[2].strip(" "), m)
                for m in tar
                if "kis_tot_" in m.name
            ]
            return {
                int(suffix): tar.extractfile(member).read().decode(errors="replace")
                for suffix, member in candidates
                if member.isreg() and re.fullmatch(r"\d{4}(0[1-9]|1[0-2])", suffix)
            }
    except (OSError, EOFError, tarfile.TarError):
        return {}


@pytest.mark.parametrize("broadcast_limit", ["1000000", "-1"])
def test_line_numbers_are_consecutive_across_file_splits(
    spark, setting, tmp_path, broadcast_limit
):
    setting("spark.sql.files.maxPartitionBytes", "1000")
    setting(BROADCAST_LIMIT_SETTING, broadcast_limit)
    lines = [f"{line_no} {'x' * (line_no % 30)}" for line_no in range(1, 800)]
    input_dir = write_files(tmp_path, {"long": lines, "short": lines[:2]})
    expected = [("long", n, line) for n, line in enumerate(lines, 1)] + [
        ("short", 1, lines[0]),
        ("short", 2, lines[1]),
    ]
    assert_rows(read_lines(spark, input_dir), expected)


def test_read_lines_handles_special_characters_in_names_and_content(spark, tmp_path):
    files = {
        "net é/a+b 50% ": b"one\r\n\ntwo\rstill two\nbad \xff",
        "flat%2Fname": b"x\n",
        "empty": b"",
    }
    name = "net é/a+b 50% "
    assert_rows(
        read_lines(spark, write_files(tmp_path / "the archive", files)),
        [
            (name, 1, "one\r"),
            (name, 2, ""),
            (name, 3, "two\rstill two"),
            (name, 4, "bad �"),
            ("flat/name", 1, "x"),
        ],
    )


def test_csv_columns_are_resolved_by_per_file_header(spark, tmp_path):
    files = {
        "a.csv": b'TX,TN,NOTE\r\n30,10,"say ""hi"", x"\r\n\r\nTX,TN,NOTE\r\n 1 ,"",back\\\r\n',
        "b.csv": b'TN,"TX",note\n10,30,x\n10\n1,2,3,4,5,6\n \n#,"\\"',
        "empty.csv": b"",
    }
    assert_rows(
        load_csv_folder(
            spark,
            write_files(tmp_path, files),
            {"TX": "tx", "TN": "tn", "NOTE": "note"},
        ),
        [
            ("a.csv", "30", "10", 'say "hi", x'),
            ("a.csv", " 1 ", None, "back\\"),
            ("b.csv", "30", "10", None),
            ("b.csv", None, "10", None),
            ("b.csv", "2", "1", None),
            ("b.csv", None, " ", None),
            ("b.csv", "\\", "#", None),
        ],
    )


def test_single_wide_csv_file_does_not_inflate_physical_plan(spark, tmp_path):
    narrow_plan = get_physical_plan(
        load_csv_folder(
            spark, write_files(tmp_path, {"a.csv": ["DTG,X", *["1,2"] * 50_000]})
        )
    )
    loaded_df = load_csv_folder(
        spark,
        write_files(tmp_path, {"stray.csv": ["," * 5000 + "DTG", "," * 5000 + "far"]}),
    )
    assert len(get_physical_plan(loaded_df)) < 1.1 * len(
        narrow_plan
    ) and "from_csv" not in get_physical_plan(loaded_df)
    assert_rows(loaded_df.groupBy("dtg").count(), [("1", 50_000), ("far", 1)])


def test_unmapped_csv_columns_keep_first_occurrence_of_duplicate_names(spark, tmp_path):
    lines = [
        'RH,,DTG,"a,""b",RH,rh,DTG',
        "1,2,3,4,5,6,7,8",
        ',,,"' + 'x"",' * 50_000 + '"',
        '"cut, short',
    ]
    loaded_df = load_csv_folder(
        spark,
        write_files(tmp_path, {"a.csv": lines}),
        {"DTG": "dtg"},
        keep_other_fields=True,
    )
    assert [tuple(row)[1:] for row in loaded_df.collect()] == [
        ("3", {"RH": "1", 'a,"b': "4", "rh": "6"}),
        (None, {'a,"b': 'x",' * 50_000}),
        (None, {"RH": "cut, short"}),
    ]


def test_sample_csv_load_matches_reference(spark, sample_dir, tmp_path):
    file_contents = dict(rows_of(pq.read_table(f"{sample_dir}/landing_files.parquet")))
    input_dir = write_files(
        tmp_path, {name: text.encode() for name, text in file_contents.items()}
    )
    assert_rows(
        load_csv_folder(spark, input_dir), list(reference_csv_rows(file_contents))
    )


def test_bundle_extract_matches_reference(spark, data_dir):
    expected = list(reference_bundle_rows(data_dir, EXTRACTED_MONTHS))
    assert expected
    assert_rows(bundle_extract(spark, data_dir), expected)


def test_corrupt_bundles_yield_no_lines_and_are_reported_as_unreadable(spark):
    members = [("kis_tot_200301", ["first"]), ("kis_tot_200302", ["second"])]
    valid = make_tar_archive(members)
    uncompressed = make_tar_archive(members, "w")
    truncated = [valid[:60], valid[:-1], gzip.compress(uncompressed[:1024])]
    corrupt = [
        None,
        b"",
        b"no archive",
        gzip.compress(b"no tar"),
        uncompressed,
        *truncated,
    ]
    unpacked = unpack_bundles(
        make_df(spark, list(enumerate([valid, *corrupt])), BUNDLE_SCHEMA)
    )
    assert_rows(
        unpacked.lines,
        [("0/kis_tot_200301", 1, "first"), ("0/kis_tot_200302", 1, "second")],
    )
    assert_rows(
        unpacked.unreadable.select("bundle"),
        [(str(i + 1),) for i in range(len(corrupt))],
    )


def test_unpacks_only_last_regular_member_per_requested_month(spark):
    members = [
        ("data/kis_tot_200301", ["replaced"]),
        ("again/kis_tot_200301 ", b"kept\r\nbad \xff"),
        ("folder/kis_tot_200301", None),
        ("data/kis_tot_200301.bak", ["stray"]),
        ("data/kis_tot_200302", ["not requested"]),
    ]
    unpacked = unpack_bundles(
        make_df(spark, [(7, make_tar_archive(members))], BUNDLE_SCHEMA),
        MonthRange(200212, 200301),
    )
    assert_rows(
        unpacked.lines,
        [("7/kis_tot_200301", 1, "kept\r"), ("7/kis_tot_200301", 2, "bad �")],
    )


def test_line_numbers_are_consecutive_across_member_chunks(spark):
    lines = [*["é" * (i % 7) for i in range(30_000)], *[""] * 40_000, "x" * 50_000, ""]
    members = [("kis_tot_200301", lines), ("kis_tot_200302", b"")]
    unpacked = unpack_bundles(
        make_df(spark, [(7, make_tar_archive(members))], BUNDLE_SCHEMA)
    )
    assert_rows(unpacked.lines.drop("file_name"), list(enumerate(lines, 1)))


def test_rerun_overwrites_requested_months_and_round_trips_special_csv_values(
    spark, tmp_path
):
    def make_bundle_df(*stations):
        lines = [HEADER, *[make_data_line("t", station) for station in stations]]
        return make_df(
            spark,
            [
                (
                    1,
                    make_tar_archive(
                        [("kis_tot_200301", lines), ("kis_tot_200302", lines)]
                    ),
                )
            ],
            BUNDLE_SCHEMA,
        )

    special_values = [
        'a,"b"',
        '"',
        '""',
        "back\\",
        '\\"x,',
        "a\rb",
        "\x0bx\x0c",
        "\x00",
        "null",
    ]
    extract_months(make_bundle_df("old"), MonthRange(200301, 200302), str(tmp_path))
    extracted_df = extract_months(
        make_bundle_df(*special_values), MonthRange(200302, 200302), str(tmp_path)
    )
    assert_rows(
        extracted_df.select("file_month", "station"),
        [(200301, "old"), *[(200302, value) for value in special_values]],
    )
    (part_file,) = (tmp_path / "months/year=2003/month=2").glob("*.csv")
    assert part_file.read_text().startswith("bundle,file_month,line_no,dtg,")


def test_rerun_clears_months_without_rows_and_preserves_all_fields(spark, tmp_path):
    def make_bundle_df(*monthly_lines):
        members = [
            (f"kis_tot_20030{month}", ["# DTG RH_10", *lines])
            for month, lines in enumerate(monthly_lines, 1)
        ]
        return make_df(spark, [(1, make_tar_archive(members))], BUNDLE_SCHEMA)

    extract_months(
        make_bundle_df(["old"], ["old"], ["old"], ["kept"]),
        MonthRange(200301, 200304),
        str(tmp_path),
    )
    extracted_df = extract_months(
        make_bundle_df([], ['new   8"0']), MonthRange(200301, 200303), str(tmp_path)
    )
    expected = [(200302, "new", r'{"RH_10":"8\"0"}'), (200304, "kept", "{}")]
    assert_rows(extracted_df.select("file_month", "dtg", "other_fields"), expected)


def test_bundle_is_streamed_in_small_chunks_without_seeking():
    class NonSeekableStream(io.BytesIO):
        seek = None

        def read(self, size):
            assert 0 < size < 200_000
            return super().read(size)

    members = [
        (f"kis_tot_20030{month}", random.Random(month).randbytes(700_001))
        for month in (1, 2, 1)
    ]
    unpacked = [
        (f"kis_tot_{month}", member.read())
        for month, member in _month_members(
            NonSeekableStream(make_tar_archive(members))
        )
    ]
    assert unpacked == members


def test_wave_spans_bundles_and_is_unaffected_by_duplicate_uploads(
    spark, shared_dir, tmp_path
):
    july = make_tar_archive(
        [("kis_tot_200307", make_month_lines("2003-07-30", [31.0, 26.0]))]
    )
    august = make_tar_archive(
        [("kis_tot_200308", make_month_lines("2003-08-01", [33.0, 26.0, 30.0]))]
    )
    uploads = {
        "a.tgz": july,
        "b.tgz": august,
        "x/again.tgz": august,
        "x/cut.tgz": july[:50],
        "empty.tgz": b"",
    }
    waves_df = store_bundle_waves(
        read_bundle_folder(spark, write_files(tmp_path / "in", uploads)),
        str(tmp_path / "out"),
    )
    assert_rows(
        waves_df.select("wave_type", "duration", "special_days", "extreme_temp"),
        [("heatwave", 5, 3, 33.0)],
    )
    unreadable_df = spark.read.parquet(str(tmp_path / "out/unreadable"))
    assert_rows(unreadable_df.select("bundle"), [("empty.tgz",), ("x/cut.tgz",)])
    assert not get_file_mtimes(shared_dir)
