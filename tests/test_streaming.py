"""Tests for streaming jobs across micro-batches and restarts."""

import itertools
from datetime import date, datetime

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import (
    HEADER,
    make_arrow_table,
    assert_matches_sql,
    assert_rows,
    make_data_line,
    make_daily_rows,
    stop,
    write_files,
)
from thermospell.queries import streams
from thermospell.sources.snapshot_table import BUCKET_BYTES_SETTING
from thermospell.sources.storage import Location
from thermospell.sources.tables import SCHEMAS, read_table
from thermospell.streaming.archive import ArchiveIngest
from thermospell.streaming.job import read_inbox_stream
from thermospell.streaming.readings import (
    DailyExtremes,
    DistinctReadings,
    DistrictHeat,
    LateReadings,
)
from thermospell.streaming.replay import ARRIVAL_COLUMNS, DEFAULT_NUM_BATCHES
from thermospell.streaming.spells import OpenSpells, WaveAlerts


@pytest.fixture
def send_reports(spark, tmp_path):
    """Return a function that writes daily reports to a new inbox file and runs a job until it catches up."""
    inbox = write_files(tmp_path / "inbox", {})
    file_ids = itertools.count()

    def send(job, days):
        reports = make_arrow_table(
            [(*day, datetime(2010, 1, 1)) for day in days], SCHEMAS["daily_reports"]
        )
        pq.write_table(reports, f"{inbox}/{next(file_ids)}.parquet")
        job.catch_up(read_inbox_stream(spark, inbox, "daily_reports"))
        return job.result()

    return send


@pytest.mark.parametrize(
    ("job_class", "table", "sql"),
    [
        pytest.param(
            DistinctReadings,
            "readings",
            streams.STREAM_DISTINCT_READINGS_SQL,
            id="distinct",
        ),
        pytest.param(
            DailyExtremes, "readings", streams.STREAM_DAILY_EXTREMES_SQL, id="daily"
        ),
        pytest.param(
            DistrictHeat, "readings", streams.STREAM_DISTRICT_HEAT_SQL, id="districts"
        ),
        pytest.param(
            LateReadings, "readings", streams.STREAM_LATE_READINGS_SQL, id="late"
        ),
        pytest.param(
            WaveAlerts, "daily_reports", streams.STREAM_WAVE_ALERTS_SQL, id="alerts"
        ),
        pytest.param(
            OpenSpells, "daily_reports", streams.STREAM_OPEN_SPELLS_SQL, id="board"
        ),
    ],
)
def test_processing_is_exactly_once_with_a_crash_after_each_commit(
    spark, awkward_dir, tmp_path, monkeypatch, job_class, table, sql
):
    inbox = write_files(tmp_path / "inbox", {})

    def restart():
        first_argument = (
            read_table(spark, awkward_dir, "stations")
            if job_class is DistrictHeat
            else spark
        )
        job = job_class(first_argument, str(tmp_path / "job"))
        job.catch_up(read_inbox_stream(spark, inbox, table))
        return job

    rows = pq.read_table(f"{awkward_dir}/{table}.parquet")
    is_early = pc.field(ARRIVAL_COLUMNS[table]) < datetime(2002, 8, 1)
    pq.write_table(rows.filter(is_early), f"{inbox}/early.parquet")
    restart()

    pq.write_table(rows.filter(~is_early), f"{inbox}/late.parquet")
    publish = Location.publish_text
    monkeypatch.setattr(
        Location, "publish_text", lambda location, text: stop(publish(location, text))
    )
    for _ in list((tmp_path / "job").glob("*/snapshots")):
        with pytest.raises(StreamingQueryException, match="Stopped"):
            restart()
    assert_matches_sql(restart().result(), sql, awkward_dir)


@pytest.mark.parametrize(
    "name", ["stream_distinct_readings", "stream_late_readings", "stream_wave_alerts"]
)
def test_multi_file_history_is_copied_only_for_order_sensitive_jobs(
    spark, shared_dir, awkward_dir, tmp_path, name
):
    for table in ARRIVAL_COLUMNS:
        rows = pq.read_table(f"{awkward_dir}/{table}.parquet")
        folder = write_files(tmp_path / f"data/{table}.parquet", {})
        for part in range(6):
            pq.write_table(rows[part::6], f"{folder}/{part}.parquet")
    result = getattr(streams, name)(spark, str(tmp_path / "data"))
    assert_matches_sql(result, getattr(streams, f"{name.upper()}_SQL"), awkward_dir)
    (job_folder,) = (shared_dir / "thermospell").iterdir()
    assert len(list(job_folder.glob("progress/commits/[0-9]"))) == DEFAULT_NUM_BATCHES
    assert (job_folder / "inbox").exists() == (name == "stream_late_readings")


def test_alert_is_raised_immediately_then_updated_and_retracted(
    spark, tmp_path, send_reports
):
    job = WaveAlerts(spark, str(tmp_path / "job"))
    assert_rows(
        send_reports(
            job, make_daily_rows("2003-01-01", [-1.0] * 4, [-11.0, -12.0, -11.0, -2.0])
        ),
        [],
    )
    initial_alerts = send_reports(job, make_daily_rows("2003-01-05", [-1.0], [-20.0]))
    assert_rows(
        initial_alerts,
        [("A", "coldwave", date(2003, 1, 1), date(2003, 1, 5), 4, -20.0)],
    )
    updated_alerts = send_reports(job, make_daily_rows("2002-12-31", [-1.0], [-3.0]))
    assert_rows(
        updated_alerts,
        [("A", "coldwave", date(2002, 12, 31), date(2003, 1, 4), 3, -12.0)],
    )
    assert_rows(send_reports(job, make_daily_rows("2003-01-03", [4.0])), [])


def test_late_reports_rewrite_only_affected_buckets_and_years(
    spark, setting, tmp_path, send_reports
):
    setting(BUCKET_BYTES_SETTING, "6000")
    job = WaveAlerts(spark, str(tmp_path / "job"))
    stations = [str(7**i)[-60:] for i in range(100, 200)]
    station_years = itertools.product(range(1998, 2002), stations)
    send_reports(
        job,
        [
            day
            for year, code in station_years
            for day in make_daily_rows(f"{year}-07-01", [31.0] * 4, station=code)
        ],
    )
    before = {
        year: set(job.tracker.spells.read([year]).inputFiles())
        for year in range(1998, 2002)
    }
    late_reports = [
        day
        for year in (1998, 2001)
        for day in make_daily_rows(f"{year}-07-05", [26.0], station=stations[0])
    ]
    assert_rows(
        send_reports(job, late_reports).select("confirmed_on"),
        [(date(1998, 7, 5),), (date(2001, 7, 5),)],
    )
    current_files = set(job.tracker.spells.read().inputFiles())
    assert [len(files - current_files) for files in before.values()] == [1, 0, 0, 1]
    assert all(len(files) > 3 for files in before.values())


def test_late_report_splits_a_multi_year_spell(spark, tmp_path, send_reports):
    job = WaveAlerts(spark, str(tmp_path / "job"))
    send_reports(job, make_daily_rows("2000-12-30", [-1.0] * 1100, [-20.0] * 1100))
    alerts = send_reports(job, make_daily_rows("2002-06-01", [1.0]))
    assert_rows(
        alerts.select("from_date"), [(date(2000, 12, 30),), (date(2002, 6, 2),)]
    )
    expected = [
        (518, 2000),
        (518, 2001),
        (518, 2002),
        (581, 2002),
        (581, 2003),
        (581, 2004),
    ]
    assert_rows(job.tracker.spells.read().select("duration", "year"), expected)


def test_open_spells_reflect_the_latest_day_and_late_reports(
    spark, tmp_path, send_reports
):
    job = OpenSpells(spark, str(tmp_path / "job"))
    open_spells = send_reports(
        job, make_daily_rows("2003-08-01", [31.0, ..., 26.0, None])
    )
    assert_rows(open_spells, [("A", date(2003, 8, 3), "hot", 1, 0, 4)])
    assert_rows(
        send_reports(job, make_daily_rows("2003-08-02", [30.0])),
        [("A", date(2003, 8, 3), "hot", 3, 2, 2)],
    )
    assert_rows(
        send_reports(job, [("A", None, 1.0, 1.0)]),
        [("A", date(2003, 8, 3), "hot", 3, 2, 2)],
    )
    assert_rows(
        send_reports(job, make_daily_rows("2003-08-04", [20.0])),
        [("A", date(2003, 8, 4), "none", 0, 0, None)],
    )


def test_open_spells_retain_stations_inactive_for_years(spark, tmp_path, send_reports):
    job = OpenSpells(spark, str(tmp_path / "job"))
    send_reports(
        job,
        make_daily_rows("1995-08-01", [31.0, 26.0])
        + make_daily_rows("1995-12-31", [-1.0], [-11.0], "B"),
    )
    inactive_station_row = ("A", date(1995, 8, 2), "hot", 2, 1, 3)
    spells_1996 = send_reports(job, make_daily_rows("1996-01-01", [-1.0], [-2.0], "B"))
    assert_rows(
        spells_1996, [inactive_station_row, ("B", date(1996, 1, 1), "cold", 2, 1, 3)]
    )
    spells_2003 = send_reports(job, make_daily_rows("2003-08-01", [20.0], station="B"))
    assert_rows(
        spells_2003, [inactive_station_row, ("B", date(2003, 8, 1), "none", 0, 0, None)]
    )


def test_archive_ingest_handles_out_of_order_files_and_batch_retries(
    spark, tmp_path, monkeypatch
):
    def ingest_files(stations_by_file):
        files = {
            name: [HEADER, *[make_data_line("t", code, "1") for code in codes]]
            for name, codes in stations_by_file.items()
        }
        job = ArchiveIngest(
            spark, write_files(tmp_path / "archive", files), str(tmp_path / "job")
        )
        job.catch_up(job.watch())
        return job.result()

    ingest_files(
        {
            "n/2/kis_tot_200301": "aab",
            "n/2/kis_tot_200302": "",
            "n/1/kis_tot_200303": "a",
        }
    )
    process = ArchiveIngest.process
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        patch.setattr(ArchiveIngest, "process", lambda *args: stop(process(*args)))
        ingest_files(
            {
                "n/1/kis_tot_200301": "x",
                "n/1/kis_tot_200302": "x",
                "n/2/kis_tot_200303": "cC",
            }
        )
    assert_rows(
        ingest_files({"n/3/kis_tot_200301.bak": "x"}),
        [
            ("n", 200301, "n/2/kis_tot_200301", 3, 2, 3),
            ("n", 200303, "n/2/kis_tot_200303", 2, 2, 2),
        ],
    )
