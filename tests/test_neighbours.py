import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.helpers import (
    assert_matches_sql,
    assert_rows,
    make_daily_df,
    make_df,
    rows_of,
    run_sql,
    make_daily_rows,
)
from thermospell.models.homogenization import (
    find_level_shifts,
    remove_level_shifts,
    compare_wave_counts,
)
from thermospell.operators.components import connected_components, range_partition_edges
from thermospell.operators.events import group_into_events
from thermospell.operators.gap_filling import fill_gaps
from thermospell.operators.joins import BROADCAST_LIMIT_SETTING
from thermospell.operators.neighbours import find_spatial_outliers
from thermospell.operators.sites import build_site_map
from thermospell.operators.waves import find_waves
from thermospell.queries.inputs import read_reports, read_sites
from thermospell.queries.regions import (
    NEIGHBOUR_CHECK_SQL,
    NEIGHBOUR_GAP_FILL_SQL,
    series_homogenization,
)
from thermospell.queries.shared_sql import REPORTED_DAYS

LOCATION_SCHEMA = "station string, latitude double, longitude double"


def test_sites_are_linked_across_the_date_line_and_the_pole(spark):
    locations = [
        ("a", 0.0, 179.9),
        ("b", 0.0, -179.9),
        ("c", 89.9, 0.0),
        ("d", 89.9, 180.0),
        ("e", 0.0, 179.6),
    ]
    links = build_site_map(
        make_df(spark, [*locations, ("f", None, 0.0)], LOCATION_SCHEMA)
    ).links.filter("site < near_site")
    assert_rows(
        links,
        [("0.0,-179.9", "0.0,179.9", 22.239), ("89.9,0.0", "89.9,180.0", 22.239)],
        tolerance=1e-3,
    )


def test_colocated_stations_share_one_site_and_outlier_check_stays_exact(spark):
    num_stations = 20_000
    sites = build_site_map(
        make_df(
            spark, [(str(i), 52.0, 5.0) for i in range(num_stations)], LOCATION_SCHEMA
        )
    )
    days = [
        (str(i), date(2003, 8, 1), 20.0 + i % 3 if i else 35.0, None)
        for i in range(num_stations)
    ]
    assert sites.links.count() == 1
    flagged = find_spatial_outliers(make_daily_df(spark, days), sites)
    assert_rows(flagged, [("0", date(2003, 8, 1), 35.0, num_stations - 1, 21.0, 14.0)])


@pytest.mark.parametrize("crowd", [0, 1], ids=["all sites", "one site"])
def test_medians_from_value_counts_match_reference_sql(spark, awkward_dir, crowd):
    flagged = find_spatial_outliers(
        read_reports(spark, awkward_dir), read_sites(spark, awkward_dir), crowd=crowd
    )
    assert_matches_sql(flagged, NEIGHBOUR_CHECK_SQL, awkward_dir)


def test_gap_fill_with_shallow_initial_donor_search_matches_reference_sql(
    spark, awkward_dir
):
    estimates = fill_gaps(
        read_reports(spark, awkward_dir), read_sites(spark, awkward_dir), depth=1
    )
    assert_matches_sql(estimates, NEIGHBOUR_GAP_FILL_SQL, awkward_dir)


def test_events_group_transitively_overlapping_waves_but_not_consecutive_ones(spark):
    locations = [(f"s{i:02d}", 50.0 + 0.2 * i, 5.0) for i in range(21)]
    starts = [date(2003, 6, 1) + timedelta(4 * i + (i == 20)) for i in range(21)]
    days = [
        day
        for (code, *_), start in zip(locations, starts)
        for day in make_daily_rows(str(start), [31.0] * 5, station=code)
    ]
    events = group_into_events(
        find_waves(make_daily_df(spark, days)),
        build_site_map(make_df(spark, locations, LOCATION_SCHEMA)),
    )
    assert_rows(
        events.select("first_station", "waves", "station_days"),
        [("s00", 20, 100), ("s20", 1, 5)],
    )


def test_long_chains_with_random_ids_are_connected_across_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    nodes = random.Random(3).sample(range(10**12), 3000)
    chains = [nodes[:2000], nodes[2000:2998], nodes[2998:]]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])] + [(-1, -1)]
    components = connected_components(make_df(spark, edges, "src bigint, dst bigint"))
    assert_rows(
        components,
        [(-1, -1), *[(node, min(chain)) for chain in chains for node in chain]],
    )


def test_high_degree_node_does_not_skew_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting(BROADCAST_LIMIT_SETTING, "-1")
    edges = make_df(
        spark,
        [(2000, leaf) for leaf in range(4000)] + [(5001, 5000)],
        "src bigint, dst bigint",
    )
    partition_sizes = [
        edge_count
        for _, edge_count in range_partition_edges(edges)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert (
        sum(partition_sizes) == 2 * 4001
        and max(partition_sizes) < sum(partition_sizes) / 4
    )
    assert_rows(
        connected_components(edges),
        [(leaf, 0) for leaf in range(4000)] + [(5000, 5000), (5001, 5000)],
    )


def test_injected_level_shifts_are_detected_and_removed(spark):
    """Stations vary in baseline, seasonality and start date, and have gaps and outliers; two have level shifts."""
    rng = np.random.default_rng(5)
    start = date(1995, 1, 1)
    day_index = np.arange(8 * 365)
    season = -np.cos(2 * np.pi * day_index / 365.25)
    weather = rng.normal(0, 4, len(day_index))
    true_shifts = [("s0", 1000, 2.0), ("s1", 1400, -1.5), ("s1", 2200, 2.5)]
    days = []
    for i in range(7):
        values = (
            14 + i + (9 + i / 3) * season + weather + rng.normal(0, 0.7, len(day_index))
        )
        values += sum(
            size * (day_index >= onset)
            for code, onset, size in true_shifts
            if code == f"s{i}"
        )
        values[rng.random(len(day_index)) < 0.005] *= 10
        is_reported = (rng.random(len(day_index)) > 0.05) & (
            day_index >= (1200 if i > 4 else 0)
        )
        days += [
            (f"s{i}", start + timedelta(int(n)), round(values[n], 1), None)
            for n in day_index[is_reported]
        ]
    sites = build_site_map(
        make_df(spark, [(f"s{i}", 52 + i / 50, 5.0) for i in range(7)], LOCATION_SCHEMA)
    )

    shifts = find_level_shifts(make_daily_df(spark, days), sites)
    for (station, shifted_on, shift, *_), (code, onset, size) in zip(
        rows_of(shifts.dropna()), true_shifts, strict=True
    ):
        assert station == code
        assert abs((shifted_on - start).days - onset) <= 10
        assert shift == pytest.approx(size, abs=0.3)

    adjusted = remove_level_shifts(make_daily_df(spark, days), shifts).select(
        "station", "obs_date", "adjustment"
    )
    errors = [
        adjustment
        - sum(
            size
            for code, onset, size in true_shifts
            if code == station and (obs_date - start).days < onset
        )
        for station, obs_date, adjustment in rows_of(adjusted)
    ]
    assert np.abs(errors).mean() < 0.05


def test_detects_early_and_temporary_shifts_and_flags_unassessed_stations(spark):
    rng = np.random.default_rng(1)
    start = date(1995, 3, 1)
    day_index = np.arange(4 * 365)
    season = -np.cos(2 * np.pi * day_index / 365.25)
    weather = rng.normal(0, 4, len(day_index))
    true_shifts = [
        ("a", 800, 2.0),
        ("b", 200, 3.0),
        ("c", 100, 3.0),
        ("d", 700, 3.0),
        ("d", 850, -3.0),
        ("young", 90, -2.0),
    ]
    lengths = dict.fromkeys([*"abcdefghijk", "remote"], len(day_index)) | {
        "young": 200,
        "brief": 40,
    }
    days = []
    for i, (station, length) in enumerate(lengths.items()):
        values = i + (9 + i / 8) * season + weather + rng.normal(0, 0.7, len(day_index))
        values += sum(
            size * (day_index >= onset)
            for code, onset, size in true_shifts
            if code == station
        )
        days += make_daily_rows(
            str(start), values[:length].round(1).tolist(), station=station
        )
    locations = [
        (code, 60.0 if code == "remote" else 52 + i / 100, 5.0)
        for i, code in enumerate(lengths)
    ]

    shift_rows = rows_of(
        find_level_shifts(
            make_daily_df(spark, days),
            build_site_map(make_df(spark, locations, LOCATION_SCHEMA)),
        )
    )
    assert {row[0]: row[-1] for row in shift_rows} == {
        code: code not in ("remote", "brief") for code in lengths
    }
    assert [
        (station, (shifted_on - start).days, shift)
        for station, shifted_on, shift, *_ in shift_rows
        if shifted_on
    ] == [
        (station, pytest.approx(onset, abs=10), pytest.approx(size, abs=0.3))
        for station, onset, size in true_shifts
    ]


def test_homogenization_keeps_every_day_and_its_reported_values(spark, data_dir):
    rows = rows_of(series_homogenization(spark, data_dir))
    assert [row[:4] for row in rows] == rows_of(
        run_sql(f"WITH {REPORTED_DAYS} FROM days", data_dir)
    )
    for _, _, high, low, adjustment, *adjusted, assessed in rows:
        assert assessed or adjustment == 0
        assert adjusted == [
            None if value is None else value + adjustment for value in (high, low)
        ]


def test_removing_a_shift_gives_equivalent_summers_equal_wave_counts(spark):
    before_shift = make_daily_rows(
        "2001-08-01", [32.3] * 3 + [27.3] * 2 + [25.0]
    ) + make_daily_rows("2002-08-01", [30.0] * 5)
    days = make_daily_df(
        spark,
        before_shift + make_daily_rows("2003-08-01", [30.0] * 3 + [25.0] * 2 + [22.7]),
    )
    schema = "station string, shifted_on date, shift double, assessed boolean"
    shifts = make_df(spark, [("A", date(2003, 1, 1), -2.3, True)], schema)
    assert_rows(
        compare_wave_counts(remove_level_shifts(days, shifts)).drop(
            "station", "wave_type"
        ),
        [(2001, 1, 6, 1, 5, True), (2002, 1, 5, 0, 0, True), (2003, 1, 5, 1, 5, True)],
    )


def test_detects_shift_covered_only_by_two_distant_neighbours_with_short_series(spark):
    rng = np.random.default_rng(2)
    start = date(1994, 12, 26)
    day_index = np.arange(365)
    weather = rng.normal(15, 4, len(day_index))
    spans = {"moved": (0, 365), "far1": (220, 365), "far2": (220, 365)} | {
        f"crowd{n}": (0, 220) for n in range(14)
    }
    days = []
    for station, (first, end) in spans.items():
        values = (
            weather
            + rng.normal(0, 0.3, len(day_index))
            + 3.0 * (day_index >= 290) * (station == "moved")
        )
        days += make_daily_rows(
            str(start + timedelta(first)),
            values[first:end].round(1).tolist(),
            station=station,
        )
    locations = [
        (code, 52.2 if code.startswith("far") else 52.0, 5.0) for code in spans
    ]

    shift_rows = rows_of(
        find_level_shifts(
            make_daily_df(spark, days),
            build_site_map(make_df(spark, locations, LOCATION_SCHEMA)),
        )
    )
    assert [
        (station, (shifted_on - start).days, shift)
        for station, shifted_on, shift, *_ in shift_rows
        if shifted_on
    ] == [("moved", 290, pytest.approx(3.0, abs=0.3))]
    assert all(assessed for *_, assessed in shift_rows)
