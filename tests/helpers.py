"""Helpers for building small test inputs and comparing results. All data built here is synthetic."""

import io
import math
import tarfile
import uuid
from datetime import date, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from thermospell.operators.daily import DAY_SCHEMA
from thermospell.sources.tables import SCHEMAS

HEADER = "# DTG                 LOCATION   TX_DRYB_10  TN_DRYB_10"


def make_arrow_table(rows, schema):
    """Build an Arrow table from tuples. Timestamps are timezone-naive and represent UTC."""
    arrow_schema = _strip_timezones(to_arrow_schema(StructType.fromDDL(schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark, rows, schema):
    tz_aware_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        make_arrow_table(rows, schema).cast(tz_aware_schema), schema
    )


def write_tables(folder, tables):
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def make_daily_rows(start_date, maxima, minima=None, station="A"):
    """Build rows for consecutive days from the ISO date ``start_date``, skipping days whose maximum is ``...``."""
    start = date.fromisoformat(start_date)
    values = zip(maxima, minima or [0.0] * len(maxima), strict=True)
    return [
        (station, start + timedelta(n), high, low)
        for n, (high, low) in enumerate(values)
        if high is not ...
    ]


def make_daily_df(spark, rows):
    return make_df(spark, rows, DAY_SCHEMA)


def make_data_line(timestamp, station="260_T_a", tx="", tn=""):
    """Format a fixed-width data line aligned with ``HEADER``."""
    return f"{timestamp:<22}{station:<11}{tx:>10}  {tn:>10}"


def make_month_lines(start_date, maxima, minima=None, station="260_T_a"):
    """Build the lines of a fixed-width file with one reading per day."""
    daily_rows = make_daily_rows(start_date, maxima, minima, station)
    return [
        HEADER,
        *[
            make_data_line(f"{day} 12:00:00", code, high, low)
            for code, day, high, low in daily_rows
        ],
    ]


def number_lines(files):
    return [
        (name, line_number, line)
        for name, lines in files.items()
        for line_number, line in enumerate(lines, 1)
    ]


def make_lines_df(spark, files):
    return make_df(spark, number_lines(files), SCHEMAS["archive_lines"])


def write_files(folder, files):
    """Write ``files``, a mapping of relative paths to lines or bytes, under ``folder``."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(_to_bytes(content))
    return str(folder)


def make_tar_archive(members, mode="w:gz"):
    """Build a tar archive from (name, content) pairs. A content of None creates a directory entry."""
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode=mode) as tar:
        for name, content in members:
            member, data = tarfile.TarInfo(name), _to_bytes(content or b"")
            member.size, member.type = len(data), (
                tarfile.DIRTYPE if content is None else tarfile.REGTYPE
            )
            tar.addfile(member, io.BytesIO(data))
    return buffer.getvalue()


def get_file_mtimes(folder):
    """Return the modification time of each part file under ``folder``, keyed by path."""
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("part-*")}


def collect_ordered_rows(result):
    """Collect a DataFrame or Arrow table as tuples in row order, with timezone-naive UTC timestamps."""
    table = _to_arrow(result)
    return list(zip(*[column.to_pylist() for column in table.columns]))


def rows_of(result):
    return _sort_rows(collect_ordered_rows(result))


def assert_rows(result, expected, tolerance=1e-9):
    """Assert that the result contains exactly the expected rows, in any order."""
    actual_rows = rows_of(result)
    expected_rows = _sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            _is_close(a, b, tolerance) for a, b in pairs
        ), f"found {actual_row}, wanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"surplus: {actual_rows[len(expected_rows) :]}, missing: {expected_rows[len(actual_rows) :]}"


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result, sql, data_dir):
    """Assert that the result's columns, types and rows match DuckDB's output for ``sql``. Return the row count."""
    actual = _to_arrow(result)
    expected = run_sql(sql, data_dir)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_rows(actual, collect_ordered_rows(expected))
    return actual.num_rows


def get_physical_plan(result):
    return result._jdf.queryExecution().executedPlan().toString()


def get_max_stage_tasks(spark, action):
    """Run ``action`` and return the number of tasks in its largest stage."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return get_max_stage_tasks_for_group(spark, job_group)


def get_max_stage_tasks_for_group(spark, job_group):
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    stage_ids = [
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    ]
    return max(info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info)


class Stopped(Exception):
    """Raised to simulate a killed job."""


def stop(*args, **kwargs):
    raise Stopped


def _to_arrow(result):
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return table.cast(_strip_timezones(table.schema))


def _strip_timezones(schema):
    return pa.schema(
        (f.name, pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type)
        for f in schema
    )


def _to_bytes(content):
    return (
        content
        if isinstance(content, bytes)
        else "".join(f"{line}\n" for line in content).encode()
    )


def _sort_rows(rows):
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def _is_close(a, b, tolerance):
    if isinstance(a, float) and b is not None:
        return math.isclose(a, b, rel_tol=0, abs_tol=tolerance)
    return a == b
