"""Tests for the raw store, snapshot tables and the shared checkpoint directory."""

from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, year

from tests.helpers import (
    HEADER,
    Stopped,
    assert_rows,
    make_data_line,
    make_df,
    make_lines_df,
    rows_of,
    stop,
    get_file_mtimes,
)
from thermospell.functions.months import MonthRange
from thermospell.operators.daily import days_from_reports
from thermospell.operators.fixed_width import Archive
from thermospell.operators.waves import find_waves
from thermospell.plans import merges
from thermospell.sources import snapshot_table
from thermospell.sources.raw_store import RawStore
from thermospell.sources.snapshot_table import BUCKET_BYTES_SETTING, SnapshotTable
from thermospell.sources.storage import (
    CHECKPOINT_DIR_KEY,
    Location,
    checkpoint,
    materialize,
    get_checkpoint_dir,
    temporary_folder,
)
from thermospell.sources.tables import read_table

READING_SCHEMA = "station string, observed_at timestamp, obs_date date, tx double, tn double, loaded_at timestamp"


def ingest_station_files(spark, ingest, stations_by_file):
    files = {
        name: [HEADER, *[make_data_line("t", code) for code in codes]]
        for name, codes in stations_by_file.items()
    }
    archive = Archive(make_lines_df(spark, files))
    ingest(archive, archive.current_files(), "test")


def read_stored_stations(store, months=None):
    return "".join(
        station for (station,) in rows_of(store.readings(months).select("station"))
    )


def read_stations_with_pyarrow(folder):
    return "".join(sorted(pq.read_table(folder / "rows")["LOCATION"].to_pylist()))


def make_reading(month, tx, tn=None, loaded_on=1):
    return (
        "A",
        datetime(2003, month, 1),
        date(2003, month, 1),
        tx,
        tn,
        datetime(2004, 1, loaded_on),
    )


def test_add_missing_loads_only_missing_months_without_modifying_existing_files(
    spark, tmp_path
):
    store = RawStore(spark, str(tmp_path))
    ingest_station_files(
        spark, store.add_missing, {"n/1/kis_tot_200301": "aa", "n/1/kis_tot_200302": ""}
    )
    before = get_file_mtimes(tmp_path)
    later_files = {
        "n/2/kis_tot_200301": "x",
        "n/2/kis_tot_200302": "b",
        "m/1/kis_tot_200301": "c",
        "m/1/kis_tot_200302": "",
    }
    ingest_station_files(spark, store.add_missing, later_files)
    after = get_file_mtimes(tmp_path)
    assert read_stored_stations(store) == "aabc"
    assert read_stored_stations(store, MonthRange(200302, 200312)) == "b"
    assert before.items() < after.items()
    ingest_station_files(spark, store.add_missing, later_files)
    assert get_file_mtimes(tmp_path) == after


def test_redelivery_overwrites_only_its_network_and_month_even_if_empty(
    spark, tmp_path
):
    store = RawStore(spark, str(tmp_path))
    first_delivery = {
        "n/1/kis_tot_200301": "a",
        "n/1/kis_tot_200302": "b",
        "m/1/kis_tot_200301": "c",
    }
    redelivery = {"n/2/kis_tot_200301": "x", "n/2/kis_tot_200302": ""}
    ingest_station_files(spark, store.add_newer, first_delivery)
    before = get_file_mtimes(tmp_path / "rows")
    ingest_station_files(spark, store.add_newer, redelivery)
    assert read_stored_stations(store) == read_stations_with_pyarrow(tmp_path) == "cx"
    ((other_network_file, _),) = (
        before.items() & get_file_mtimes(tmp_path / "rows").items()
    )
    assert pq.ParquetFile(other_network_file).read()["network"].to_pylist() == ["m"]
    mtimes = get_file_mtimes(tmp_path)
    ingest_station_files(spark, store.add_newer, redelivery)
    ingest_station_files(spark, store.add_newer, first_delivery)
    assert get_file_mtimes(tmp_path) == mtimes


def test_uncommitted_month_is_treated_as_missing(spark, tmp_path, monkeypatch):
    store = RawStore(spark, str(tmp_path))
    files = {"n/1/kis_tot_200301": "ab"}
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(RawStore, "_commit", stop)
        ingest_station_files(spark, store.add_missing, files)
    assert get_file_mtimes(tmp_path / "rows/year=2003/month=1")
    assert read_stored_stations(store) == ""
    ingest_station_files(spark, store.add_missing, files)
    assert read_stored_stations(store) == "ab"


def test_interrupted_load_is_cleaned_up_and_ledger_file_count_stays_constant(
    spark, tmp_path, monkeypatch
):
    store = RawStore(spark, str(tmp_path))
    ingest_station_files(spark, store.add_newer, {"n/1/kis_tot_200301": "a"})
    ingest_station_files(spark, store.add_newer, {"m/1/kis_tot_200301": "b"})
    ledger_file_count = len(get_file_mtimes(tmp_path / "ledger"))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(RawStore, "_commit", stop)
        ingest_station_files(
            spark,
            store.add_newer,
            {"n/2/kis_tot_200301": "x", "withdrawn/1/kis_tot_200301": "w"},
        )
    assert read_stored_stations(store) == "b"
    ingest_station_files(spark, store.add_missing, {"n/2/kis_tot_200301": "x"})
    assert read_stored_stations(store) == read_stations_with_pyarrow(tmp_path) == "bx"
    for delivery in "34":
        ingest_station_files(
            spark, store.add_newer, {f"n/{delivery}/kis_tot_200301": delivery}
        )
    assert read_stations_with_pyarrow(tmp_path) == "4b"
    assert len(get_file_mtimes(tmp_path / "ledger")) == ledger_file_count


def test_small_files_are_combined_and_not_rewritten_by_later_loads(spark, tmp_path):
    store = RawStore(spark, str(tmp_path))
    ingest_station_files(
        spark,
        store.add_missing,
        {f"n{code}/1/kis_tot_200301": code for code in [*"abcdef", ""]},
    )
    before = get_file_mtimes(tmp_path / "rows")
    assert len(before) == 1
    ingest_station_files(
        spark,
        store.add_missing,
        {f"n{code}/2/kis_tot_200301": code.upper() or "z" for code in [*"aghij", ""]},
    )
    assert (
        read_stored_stations(store)
        == read_stations_with_pyarrow(tmp_path)
        == "GHIJabcdefz"
    )
    assert before.items() < get_file_mtimes(tmp_path / "rows").items()


def test_interrupted_redelivery_preserves_other_networks_in_the_same_partition(
    spark, tmp_path, monkeypatch
):
    store = RawStore(spark, str(tmp_path))
    ingest_station_files(
        spark, store.add_newer, {f"{code}/1/kis_tot_200301": code for code in "abcdef"}
    )
    for redelivery, remaining_stations in (
        ({"a/2/kis_tot_200301": "x"}, "bcdef"),
        ({"b/2/kis_tot_200301": ""}, "cdef"),
    ):
        with monkeypatch.context() as patch, pytest.raises(Stopped):
            patch.setattr(RawStore, "_commit", stop)
            ingest_station_files(spark, store.add_newer, redelivery)
        # Simulate a crash between deleting the partition directory and moving its replacement into place.
        for path in get_file_mtimes(tmp_path / "rows"):
            path.unlink()
        assert read_stored_stations(store) == remaining_stations
    ingest_station_files(spark, store.add_newer, {"a/2/kis_tot_200301": "x"})
    assert (
        read_stored_stations(store) == read_stations_with_pyarrow(tmp_path) == "cdefx"
    )
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in tmp_path.glob("ledger/saved-*/part-*")
        )
        == 0
    )


def test_one_late_reading_rewrites_one_bucket_of_a_large_month(
    spark, setting, tmp_path
):
    setting(BUCKET_BYTES_SETTING, "20000")
    timestamps = [
        datetime(2003, 7, day, hour) for day in range(1, 32) for hour in range(24)
    ]
    rows = [
        (code, ts, ts.date(), hash((code, ts)) / 1e9, None, ts)
        for code in "ABCDEFGH"
        for ts in timestamps
    ]
    table = merges.latest_readings_table(spark, str(tmp_path))
    merges.upsert_readings(table, make_df(spark, rows, READING_SCHEMA))
    before = set(table.read().inputFiles())
    rows[1000] = (*rows[1000][:3], 5.0, 1.0, datetime(2004, 1, 1))
    merges.upsert_readings(table, make_df(spark, [rows[1000]], READING_SCHEMA))
    assert len(before) > 8 and len(before - set(table.read().inputFiles())) == 1
    assert_rows(
        table.read([200307]).drop("first_loaded_at"),
        [(*row[:2], *row[3:]) for row in rows],
    )


def test_interrupted_upsert_loses_no_data(spark, tmp_path, monkeypatch):
    table = merges.latest_readings_table(spark, str(tmp_path))
    merges.upsert_readings(
        table,
        make_df(
            spark, [make_reading(1, 5.0, 1.0), make_reading(2, 6.0)], READING_SCHEMA
        ),
    )
    before = rows_of(table.read())
    updates = make_df(
        spark,
        [
            make_reading(1, None, loaded_on=2),
            make_reading(2, 7.0),
            make_reading(3, 8.0),
        ],
        READING_SCHEMA,
    )
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Location, "publish_text", stop)
        merges.upsert_readings(table, updates)
    assert rows_of(table.read()) == before
    for _ in range(2):
        merges.upsert_readings(table, updates)
        stored = table.read().select(
            "tx", "tn", F.day("loaded_at"), F.day("first_loaded_at")
        )
        assert_rows(stored, [(None, None, 2, 1), (7.0, None, 1, 1), (8.0, None, 1, 1)])


def test_months_without_new_readings_are_not_rewritten(spark, tmp_path):
    table = merges.daily_table(spark, str(tmp_path))
    merges.merge_into_days(
        table,
        make_df(spark, [make_reading(1, 5.0), make_reading(2, 6.0)], READING_SCHEMA),
    )
    before = table.read()
    january_files = table.read([200301]).inputFiles()
    merges.merge_into_days(
        table,
        make_df(
            spark, [make_reading(2, 4.0, 1.0), make_reading(3, None)], READING_SCHEMA
        ),
    )
    assert table.read([200301]).inputFiles() == january_files
    assert [Path(folder).name for folder in table.obsolete_folders()] == [
        "period=200302"
    ]
    assert_rows(
        merges.compare_days(before, table.read()).drop("station", "obs_date"),
        [(5.0, None, "unchanged"), (6.0, 1.0, "updated"), (None, None, "inserted")],
    )


def test_incremental_wave_update_matches_full_recompute(spark, awkward_dir, tmp_path):
    reports = read_table(spark, awkward_dir, "daily_reports")
    is_late = year("received_at") > 2004
    table = merges.wave_table(spark, str(tmp_path))
    table.replace(find_waves(days_from_reports(reports.filter(~is_late))))
    changes = merges.update_waves(table, reports, reports.filter(is_late))
    assert_rows(
        changes.select("outcome").distinct(),
        [("inserted",), ("updated",), ("deleted",)],
    )
    recomputed = rows_of(find_waves(days_from_reports(reports)))
    assert_rows(table.read(), recomputed)
    merges.apply_wave_changes(table, changes)
    assert_rows(table.read(), recomputed)


def test_batch_append_is_idempotent_and_replace_can_empty_a_period(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), "id bigint", col("id") % 2)
    for batch_id in (0, 0, 1):
        table.append(spark.range(2), batch_id)
    table.replace(spark.range(0), periods=[1])
    assert_rows(table.read(), [(0,), (0,)])


def test_fragmented_period_is_compacted_and_other_readers_see_the_new_snapshot(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(snapshot_table, "MAX_FOLDERS_PER_PERIOD", 2)
    writer, reader = (
        SnapshotTable(spark, str(tmp_path), "id bigint", col("id") % 2)
        for _ in range(2)
    )
    assert reader.read().isEmpty()
    for row_id in (1, 0, 2, 4):
        writer.append(spark.range(row_id, row_id + 1))
    assert_rows(reader.read(), [(0,), (1,), (2,), (4,)])
    assert len(reader.read([0]).inputFiles()) == 1


def test_loads_commit_without_success_markers(spark, setting, tmp_path):
    setting("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    store = RawStore(spark, str(tmp_path))
    ingest_station_files(spark, store.add_missing, {"n/1/kis_tot_200301": "ab"})
    assert read_stored_stations(store) == "ab"


def test_published_file_is_never_overwritten(spark, tmp_path):
    location = Location(spark, str(tmp_path / "snapshot"))
    location.publish_text("first")
    with pytest.raises(FileExistsError):
        location.publish_text("second")
    assert location.read_text() == "first"


def test_intermediate_results_use_the_configured_checkpoint_dir(spark, shared_dir):
    assert all(
        str(shared_dir) in path
        for path in materialize(spark.range(3), "numbers").inputFiles()
    )
    before = get_file_mtimes(shared_dir)
    with pytest.raises(Stopped), temporary_folder(spark, "numbers") as folder:
        spark.range(3).write.parquet(f"{folder}/more")
        assert folder in checkpoint(spark.range(3)).inputFiles()[0]
        stop()
    assert before and get_file_mtimes(shared_dir) == before


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_checkpoint_dir_is_required_on_a_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(session)
