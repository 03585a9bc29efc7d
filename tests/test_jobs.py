"""End-to-end tests for reports, the medallion refresh, exports and the CLI."""

import csv
import json
from datetime import date
from urllib.parse import unquote

import pytest

from tests.helpers import (
    HEADER,
    Stopped,
    assert_rows,
    make_tar_archive,
    make_data_line,
    make_df,
    make_lines_df,
    make_month_lines,
    collect_ordered_rows,
    rows_of,
    stop,
    get_file_mtimes,
    write_files,
)
from thermospell.cli import main
from thermospell.functions.months import MonthRange
from thermospell.operators.deliveries import list_delivered_files
from thermospell.operators.rules import COLDWAVE, HEATWAVE
from thermospell.operators.waves import WAVE_SCHEMA
from thermospell.plans import medallion
from thermospell.plans.reports import (
    build_archive_report,
    build_lake_report,
    store_readings_by_month,
)
from thermospell.plans.restatement import RestatedLayers
from thermospell.sources import text_files
from thermospell.sources.exports import export_waves
from thermospell.sources.raw_store import RawStore, explode_populated_fields
from thermospell.sources.snapshot_table import SnapshotTable
from thermospell.sources.tables import read_table

ARCHIVE = {
    "n/1/kis_tot_200307": make_month_lines("2003-07-30", [40.0, 40.0]),
    "n/2/kis_tot_200307": make_month_lines("2003-07-29", [20.0, 26.0, 26.0]),
    "n/1/kis_tot_200308": [
        *make_month_lines("2003-08-01", [31.0, 35.05, 31.0, 26.0, 26.0]),
        make_data_line("no clock"),
    ],
    "n/1/kis_tot_200308.bak": make_month_lines("2003-08-01", [50.0] * 9),
    "n/1/kis_tot_200312 ": make_month_lines("2003-12-29", [-1.0] * 3, [-11.0] * 3),
    "n/1/kis_tot_200401": make_month_lines("2004-01-01", [-1.0] * 2, [-15.0, -2.0]),
    "m/1/kis_tot_200308": make_month_lines("2003-08-10", [30.0] * 5, station="other"),
    "m/1/kis_tot_200309": ["no header"],
    "m/1/kis_tot_200310": [
        HEADER.replace("LOCATION", "SITE    "),
        make_data_line("2003-10-01 00:00:00"),
    ],
}


@pytest.fixture
def archive_folder(tmp_path):
    return write_files(tmp_path / "archive", ARCHIVE)


@pytest.mark.parametrize(
    ("rule", "arguments", "expected"),
    [
        (HEATWAVE, {}, [("30 Jul 2003", "5 Aug 2003", 7, 3, 35.1)]),
        (HEATWAVE, {"start_month": 8}, [("1 Aug 2003", "5 Aug 2003", 5, 3, 35.1)]),
        (HEATWAVE, {"station": "other"}, [("10 Aug 2003", "14 Aug 2003", 5, 5, 30.0)]),
        (COLDWAVE, {"end_month": 1}, [("29 Dec 2003", "2 Jan 2004", 5, 4, -15.0)]),
    ],
)
def test_builds_report_from_monthly_files(
    spark, archive_folder, tmp_path, rule, arguments, expected
):
    report_df = build_archive_report(
        spark, rule, archive_folder, str(tmp_path / "raw"), 2003, 2004, **arguments
    )
    assert collect_ordered_rows(report_df) == expected


@pytest.mark.parametrize(
    "command", [["ingest"], ["heatwave", "--start-year", "2003", "--end-year", "2004"]]
)
def test_rerun_skips_ingested_and_superseded_files(
    spark, shared_dir, tmp_path, monkeypatch, command
):
    def run_and_list_scanned_files(files):
        scanned_uris.clear()
        main(
            [
                *command,
                "--archive",
                write_files(tmp_path / "archive", files),
                "--tables",
                str(tmp_path / "tables"),
            ]
        )
        assert not get_file_mtimes(shared_dir)
        return {unquote(uri).partition("/archive/")[2] for uri in scanned_uris}

    scanned_uris = []
    original_number_lines = text_files.number_lines
    monkeypatch.setattr(
        text_files,
        "number_lines",
        lambda scan_df, folder: scanned_uris.extend(scan_df.inputFiles())
        or original_number_lines(scan_df, folder),
    )
    assert run_and_list_scanned_files(ARCHIVE) == ARCHIVE.keys() - {
        "n/1/kis_tot_200307",
        "n/1/kis_tot_200308.bak",
    }
    assert run_and_list_scanned_files({}) == set()
    assert run_and_list_scanned_files({"{n,m}*/1/kis_tot_200308": [HEADER, "x"]}) == {
        "{n,m}*/1/kis_tot_200308"
    }


def test_range_without_files_returns_empty_report(spark, archive_folder, tmp_path):
    report_df = build_archive_report(
        spark, COLDWAVE, archive_folder, str(tmp_path / "raw"), 1950, 1960
    )
    assert report_df.columns == [
        "from_date",
        "to_date",
        "duration",
        "high_frost_days",
        "min_temperature",
    ]
    assert report_df.isEmpty()


def test_lake_report_prunes_partitions_outside_month_range(
    spark, awkward_dir, tmp_path
):
    store_readings_by_month(read_table(spark, awkward_dir, "readings"), str(tmp_path))
    expected = collect_ordered_rows(
        build_lake_report(spark, str(tmp_path), MonthRange.of(1999, 2001))
    )
    for path in get_file_mtimes(tmp_path / "readings/year=2002"):
        path.write_bytes(b"damaged for the test: opening this file would fail the job")
    assert (
        collect_ordered_rows(
            build_lake_report(spark, str(tmp_path), MonthRange.of(1999, 2001))
        )
        == expected
        != []
    )
    assert build_lake_report(spark, str(tmp_path), MonthRange.of(1950, 1950)).isEmpty()


@pytest.mark.parametrize(
    "period",
    [(2003, 2003, 0, 12), (2003, 2003, 1, 101), (2004, 2003), (2003, 2003, 8, 7)],
)
def test_rejects_invalid_month_ranges(period):
    with pytest.raises(ValueError):
        MonthRange.of(*period)


def test_interrupted_refresh_reuses_completed_layers_and_rebuilds_the_rest(
    spark, tmp_path, monkeypatch
):
    refresh = medallion.MedallionRefresh(
        spark, str(tmp_path), lambda: make_lines_df(spark, ARCHIVE)
    )
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(medallion, "days_from_readings", stop)
        refresh.run()
    mtimes_before = get_file_mtimes(tmp_path)
    write_files(
        tmp_path / "daily",
        {"part-0.parquet": b"made up: what a killed writer left behind"},
    )

    waves_df = medallion.MedallionRefresh(spark, str(tmp_path), stop).run()
    assert mtimes_before.items() < get_file_mtimes(tmp_path).items()
    assert_rows(
        waves_df.select("station", "wave_type", "duration"),
        [
            ("260_T_a", "heatwave", 7),
            ("260_T_a", "coldwave", 5),
            ("other", "heatwave", 5),
        ],
    )
    assert_rows(
        refresh.read("quarantine").select("reason"), [("bad_stamp",), ("no_station",)]
    )
    expected_unusable = [
        ("m/1/kis_tot_200309", "no_header"),
        ("m/1/kis_tot_200310", "no_location"),
    ]
    assert_rows(refresh.read("unusable_files"), expected_unusable)


def test_redelivery_retracts_superseded_days_and_waves_after_interruptions(
    spark, tmp_path, monkeypatch
):
    def apply_delivery(files):
        lines_df = make_lines_df(spark, files)
        layers = RestatedLayers(spark, str(tmp_path))
        layers.apply(
            lines_df, list_delivered_files(lines_df).filter("is_current"), "test"
        )
        return layers

    layers = apply_delivery(
        ARCHIVE | {"m/1/kis_tot_200307": make_month_lines("2003-07-31", [25.5])}
    )
    unaffected_files = [
        table.read([200308]).inputFiles() for table in (layers.clean, layers.daily)
    ]
    redelivery = {
        "n/3/kis_tot_200307": make_month_lines("2003-07-29", [19.0]),
        "n/2/kis_tot_200401": [HEADER],
    }
    for target_class, method_name in (
        (RestatedLayers, "_restate_waves"),
        (RawStore, "_commit"),
    ):
        with monkeypatch.context() as patch, pytest.raises(Stopped):
            patch.setattr(target_class, method_name, stop)
            apply_delivery(redelivery)
    layers = apply_delivery(redelivery)
    assert_rows(
        layers.daily.read([200307, 200401]).select("daily_max", "readings"),
        [(19.0, 1), (25.5, 1)],
    )
    expected_waves = [
        ("260_T_a", date(2003, 7, 31), 6),
        ("other", date(2003, 8, 10), 5),
    ]
    assert_rows(
        layers.waves.read().select("station", "from_date", "duration"), expected_waves
    )
    assert [
        table.read([200308]).inputFiles() for table in (layers.clean, layers.daily)
    ] == unaffected_files
    mtimes_before = get_file_mtimes(tmp_path)
    apply_delivery(redelivery)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_redelivery_recomputes_entire_spell_without_scanning_unrelated_years(
    spark, tmp_path, monkeypatch
):
    def apply_delivery_and_read_waves(files):
        lines_df = make_lines_df(spark, files)
        layers.apply(
            lines_df, list_delivered_files(lines_df).filter("is_current"), "test"
        )
        return layers.waves.read().select("from_date", "to_date")

    layers = RestatedLayers(spark, str(tmp_path))
    days_per_month = {5: 31, 6: 30, 7: 31, 8: 31, 9: 30}
    warm_spell_files = {
        f"n/1/kis_tot_20030{month}": make_month_lines(f"2003-0{month}-01", [26.0] * n)
        for month, n in days_per_month.items()
    }
    unrelated_wave = (date(1999, 7, 1), date(1999, 7, 5))
    assert_rows(
        apply_delivery_and_read_waves(
            warm_spell_files
            | {"n/1/kis_tot_199907": make_month_lines("1999-07-01", [31.0] * 5)}
        ),
        [unrelated_wave],
    )

    original_read = SnapshotTable._read
    scanned_folders = []
    monkeypatch.setattr(
        layers.daily,
        "_read",
        lambda folders: scanned_folders.extend(folders)
        or original_read(layers.daily, folders),
    )
    hot_redelivery = {"n/2/kis_tot_200307": make_month_lines("2003-07-01", [31.0] * 31)}
    assert_rows(
        apply_delivery_and_read_waves(hot_redelivery),
        [unrelated_wave, (date(2003, 5, 1), date(2003, 9, 30))],
    )
    assert_rows(
        apply_delivery_and_read_waves({"n/3/kis_tot_200307": [HEADER]}),
        [unrelated_wave],
    )
    assert scanned_folders and not [
        folder for folder in scanned_folders if "period=1999" in folder
    ]


def test_initial_delivery_computes_waves_without_listing_adjacent_months(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("thermospell.plans.restatement._months_around", stop)
    lines_df = make_lines_df(
        spark, {"n/1/kis_tot_199907": make_month_lines("1999-07-01", [31.0] * 5)}
    )
    layers = RestatedLayers(spark, str(tmp_path))
    layers.apply(lines_df, list_delivered_files(lines_df), "test")
    assert_rows(
        layers.waves.read().select("from_date", "to_date"),
        [(date(1999, 7, 1), date(1999, 7, 5))],
    )


def test_refresh_does_not_publish_daily_layer_on_row_count_mismatch(
    spark, tmp_path, monkeypatch
):
    original_clean_readings = medallion.clean_readings
    monkeypatch.setattr(
        medallion,
        "clean_readings",
        lambda raw_df: original_clean_readings(raw_df, "other"),
    )
    with pytest.raises(medallion.RowCountMismatchError):
        medallion.MedallionRefresh(
            spark, str(tmp_path), lambda: make_lines_df(spark, ARCHIVE)
        ).run()
    assert not (tmp_path / "daily").exists()


@pytest.mark.parametrize("export_format", ["csv", "json"])
def test_export_sorts_by_station_and_date_and_overwrites_previous_output(
    spark, tmp_path, export_format
):
    wave_starts = [
        ("B", date(2003, 1, 1)),
        ("A", date(2003, 8, 10)),
        ("A", date(2003, 8, 2)),
        ("A", date(2004, 4, 1)),
    ]
    waves_df = make_df(
        spark,
        [(station, "heatwave", day, day, 5, 3, 31.0) for station, day in wave_starts],
        WAVE_SCHEMA,
    )
    for _ in range(2):
        export_waves(waves_df, str(tmp_path), export_format)
    rows = []
    for path in sorted(get_file_mtimes(tmp_path)):
        lines = path.read_text().splitlines()
        rows += (
            csv.DictReader(lines) if export_format == "csv" else map(json.loads, lines)
        )
    assert [row["from_date"] for row in rows] == [
        "2 Aug 2003",
        "10 Aug 2003",
        "1 Apr 2004",
        "1 Jan 2003",
    ]


def test_heatwave_command_prints_and_saves_report(
    spark, archive_folder, tmp_path, capsys
):
    output_args = ["--output", str(tmp_path / "out"), "--format", "json"]
    main(
        [
            "heatwave",
            "--archive",
            archive_folder,
            "--start-year",
            "2003",
            "--end-year",
            "2003",
            *output_args,
        ]
    )
    stdout = capsys.readouterr().out
    assert (
        "Heatwaves found: 1" in stdout
        and "Number of tropical days" in stdout
        and "30 Jul 2003" in stdout
    )
    assert spark.read.json(str(tmp_path / "out")).first().max_temperature == 35.1


def test_coldwave_command_reads_single_bundle(spark, tmp_path, capsys):
    write_files(tmp_path, {"all.tgz": make_tar_archive(ARCHIVE.items())})
    main(
        [
            "coldwave",
            "--bundles",
            str(tmp_path / "all.tgz"),
            "--start-year",
            "2003",
            "--end-year",
            "2004",
        ]
    )
    assert "29 Dec 2003" in capsys.readouterr().out


def test_cli_rejects_end_year_before_start_year(capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "heatwave",
                "--archive",
                "anywhere",
                "--start-year",
                "2004",
                "--end-year",
                "2003",
            ]
        )
    assert "before it starts" in capsys.readouterr().err


@pytest.mark.parametrize(
    "command", [["ingest", "--archive"], ["watch", "archive", "--inbox"]]
)
def test_ingest_and_watch_commands_populate_raw_table(
    spark, archive_folder, tmp_path, command
):
    main([*command, archive_folder, "--tables", str(tmp_path / "tables")])
    ingested_files = rows_of(
        RawStore(spark, str(tmp_path / "tables/raw"))
        .rows()
        .select("file_name")
        .distinct()
    )
    excluded_files = {
        "n/1/kis_tot_200307",
        "n/1/kis_tot_200308.bak",
        "m/1/kis_tot_200309",
    }
    assert {name for (name,) in ingested_files} == ARCHIVE.keys() - excluded_files


def test_ingest_and_refresh_commands_accept_bundles(
    spark, shared_dir, tmp_path, capsys
):
    def run_command(command, uploads):
        main(
            [
                command,
                "--bundles",
                write_files(tmp_path / "in", uploads),
                "--tables",
                str(tmp_path / command),
            ]
        )
        assert not get_file_mtimes(shared_dir)
        return get_file_mtimes(tmp_path / command / "raw")

    january, february = ("kis_tot_200301", ["# DTG RH_10", "t     80"]), (
        "kis_tot_200302",
        ["# DTG", "u"],
    )
    first_mtimes = run_command("ingest", {"a b/é+.tgz": make_tar_archive([january])})
    second_mtimes = run_command(
        "ingest",
        {
            "a b/é+.tgz": make_tar_archive(
                [(january[0], ["# DTG", "ignored"]), february]
            )
        },
    )
    assert (
        first_mtimes.items() < second_mtimes.items()
        and run_command("ingest", {}) == second_mtimes
    )
    stored_df = explode_populated_fields(
        RawStore(spark, str(tmp_path / "ingest/raw")).rows(), "file_month"
    )
    assert_rows(
        stored_df, [(200301, "DTG", "t"), (200301, "RH_10", "80"), (200302, "DTG", "u")]
    )
    run_command("refresh", {"all.tgz": make_tar_archive(ARCHIVE.items())})
    assert "Waves stored: 2" in capsys.readouterr().out


def test_load_command_unions_csv_files_by_column_name(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "csv",
        {"a.csv": ["DTG,LOCATION", "1,A"], "b.csv": ["LOCATION,RH,DTG", "B,80,2"]},
    )
    main(["load", "--csv", input_dir, "--output", str(tmp_path / "out")])
    loaded_df = spark.read.parquet(str(tmp_path / "out")).select(
        "dtg", "station", "other_fields.RH"
    )
    assert_rows(loaded_df, [("1", "A", None), ("2", "B", "80")])


def test_migration_is_idempotent_and_reports_files_without_valid_month(
    spark, shared_dir, tmp_path
):
    files = {
        "1/kis_tot_200301.csv": ["DTG,RH", "1,80", ","],
        "kis_tot_200313.csv": ["DTG", "2"],
        "empty.csv": b"",
    }
    for _ in range(2):
        main(
            [
                "migrate",
                "--csv",
                write_files(tmp_path / "csv", files),
                "--tables",
                str(tmp_path / "lake"),
            ]
        )
    stored_df = spark.read.parquet(str(tmp_path / "lake/rows")).select(
        "year", "month", "DTG", "other_fields.RH"
    )
    assert_rows(stored_df, [(2003, 1, "1", "80"), (2003, 1, None, None)])
    assert_rows(
        spark.read.parquet(str(tmp_path / "lake/without_month")),
        [("empty.csv",), ("kis_tot_200313.csv",)],
    )
    assert not get_file_mtimes(shared_dir)


def test_query_command_saves_full_result(spark, sample_dir, tmp_path):
    main(
        [
            "query",
            "threshold_sweep",
            "--data",
            sample_dir,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 15
