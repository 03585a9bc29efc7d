"""Test statistical fits against reference implementations and predictive models on held-out data."""

import itertools
import math
import statistics
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, date_add, when

from tests.helpers import (
    assert_matches_sql,
    assert_rows,
    make_daily_df,
    make_df,
    rows_of,
    run_sql,
    make_daily_rows,
)
from thermospell.models.clipping import compute_clipped_statistics
from thermospell.models.district_series import fit_summer_levels
from thermospell.models.extremes import estimate_gumbel_return_levels
from thermospell.models.forecasts import forecast_next_day, warn_of_heatwaves
from thermospell.models.trend import fit_seasonal_trends
from thermospell.models.zones import assign_zones
from thermospell.queries import climate
from thermospell.queries.inputs import read_days
from thermospell.queries.shared_sql import REPORTED_DAYS, REPORTED_WAVES

PROFILE_SCHEMA = "station string, profile array<double>"


def read_daily_maxima(data_dir):
    sql = f"""WITH {REPORTED_DAYS}
        SELECT station, district, daily_max, year(obs_date) AS year, month(obs_date) AS month,
            (obs_date - DATE '2000-01-01') / 365.25 AS t
        FROM maxima LEFT JOIN stations USING (station)"""
    return run_sql(sql, data_dir).to_pandas()


def test_sigma_clipping_matches_reference(spark, data_dir):
    expected = []
    for key, values in (
        read_daily_maxima(data_dir).groupby(["station", "month"]).daily_max
    ):
        if len(inliers := list(values)) < 25:
            continue
        for passes in itertools.count():
            mean, stddev = statistics.fmean(inliers), statistics.stdev(inliers)
            previous_inliers, inliers = inliers, [
                value for value in inliers if abs(value - mean) <= 3 * stddev + 1e-9
            ]
            if inliers == previous_inliers:
                expected.append(
                    (
                        *key,
                        len(values),
                        passes,
                        len(values) - len(inliers),
                        mean,
                        stddev,
                    )
                )
                break
    assert_rows(climate.outlier_clipping(spark, data_dir), expected)


def test_sigma_clipping_removes_masked_outliers_in_later_passes(spark):
    daily_df = make_daily_df(
        spark, make_daily_rows("2003-07-01", [20.1] * 28 + [30.0, 200.0, 2000.0])
    )
    assert_rows(compute_clipped_statistics(daily_df), [("A", 7, 31, 3, 3, 20.1, 0.0)])


def test_district_levels_match_joint_least_squares_fit(spark, sample_dir):
    daily_pdf = read_daily_maxima(sample_dir).query("6 <= month <= 8")
    summer_pdf = (
        daily_pdf.groupby(["district", "station", "year"])
        .daily_max.agg(["mean", "size"])
        .query("size >= 60")
    )
    expected = []
    for district, district_pdf in summer_pdf.reset_index().groupby("district"):
        year_dummies, station_dummies = (
            pd.get_dummies(district_pdf[column]).to_numpy(float)
            for column in ("year", "station")
        )
        num_stations = station_dummies.shape[1]
        design_matrix = np.block(
            [
                [year_dummies, station_dummies],
                [
                    np.zeros((num_stations, year_dummies.shape[1])),
                    math.sqrt(0.1) * np.eye(num_stations),
                ],
            ]
        )
        levels = np.linalg.lstsq(
            design_matrix,
            np.concatenate([district_pdf["mean"], np.zeros(num_stations)]),
        )[0]
        for (year, values), level in zip(district_pdf.groupby("year")["mean"], levels):
            expected.append((district, year, len(values), values.mean(), level))
    assert_rows(climate.district_series_fit(spark, sample_dir), expected)


def test_district_level_is_robust_to_warm_station_added_mid_series(spark):
    daily_rows = [
        row
        for year in range(1995, 2005)
        for row in make_daily_rows(f"{year}-06-01", [20.0] * 60)
    ]
    daily_rows += [
        row
        for year in range(2000, 2005)
        for row in make_daily_rows(f"{year}-06-01", [26.0] * 60, station="B")
    ]
    daily_rows += make_daily_rows(
        "2004-06-01", [99.0] * 59, station="C"
    ) + make_daily_rows("2004-06-01", [99.0] * 60, station="D")
    stations_df = make_df(
        spark,
        [("A", "X"), ("B", "X"), ("C", "X"), ("D", None)],
        "station string, district string",
    )
    fitted_pdf = fit_summer_levels(
        make_daily_df(spark, daily_rows), stations_df
    ).toPandas()
    assert np.ptp(fitted_pdf.plain_mean) == pytest.approx(3.0)
    assert np.ptp(fitted_pdf.summer_level) < 0.1


def test_gumbel_parameters_maximize_likelihood(spark, sample_dir):
    def log_likelihood(peaks, location, scale):
        standardized = (peaks - location) / scale
        return -(math.log(scale) + standardized + np.exp(-standardized)).sum()

    annual_pdf = (
        read_daily_maxima(sample_dir)
        .groupby(["station", "year"])
        .daily_max.agg(["max", "size"])
        .query("size >= 300")
    )
    samples = {
        station: peaks.to_numpy()
        for station, peaks in annual_pdf.groupby("station")["max"]
        if len(peaks) >= 8
    }
    fits = rows_of(climate.return_levels(spark, sample_dir))
    assert (
        [row[:2] for row in fits]
        == [(station, len(peaks)) for station, peaks in samples.items()]
        != []
    )
    for station, _, location, scale, level_10, level_50 in fits:
        steps = itertools.product([-1e-5, 0, 1e-5], repeat=2)
        peaks = samples[station]
        best_step = max(
            steps,
            key=lambda step: log_likelihood(
                peaks, location + step[0] * scale, scale * (1 + step[1])
            ),
        )
        assert best_step == (0, 0)
        cdf_values = [
            math.exp(-math.exp((location - level) / scale))
            for level in (level_10, level_50)
        ]
        assert cdf_values == pytest.approx([0.9, 0.98])


def test_gumbel_fit_shifts_with_data_and_skips_constant_or_short_series(spark):
    peaks = [30.0] * 7 + [3000.0]
    samples = {
        "A": peaks,
        "B": [peak + 1e4 for peak in peaks],
        "flat": [30.0] * 8,
        "short": peaks[1:],
    }
    daily_rows = [
        row
        for station, values in samples.items()
        for year, peak in enumerate(values, 1990)
        for row in make_daily_rows(f"{year}-01-01", [peak] * 300, station=station)
    ]
    fits_df = estimate_gumbel_return_levels(make_daily_df(spark, daily_rows))
    (_, _, location, scale, *_), (_, _, shifted_location, shifted_scale, *_) = rows_of(
        fits_df
    )
    assert (shifted_location - location, shifted_scale) == pytest.approx((1e4, scale))


def test_trends_match_least_squares_fit(spark, data_dir):
    expected = []
    for station, station_pdf in read_daily_maxima(data_dir).groupby("station"):
        if len(station_pdf) >= 730:
            angle = 2 * np.pi * station_pdf.t
            design_matrix = np.column_stack(
                [np.ones(len(station_pdf)), station_pdf.t, np.cos(angle), np.sin(angle)]
            )
            (intercept, slope, cos_coef, sin_coef), (rss,), *_ = np.linalg.lstsq(
                design_matrix, station_pdf.daily_max
            )
            expected.append(
                (
                    station,
                    len(station_pdf),
                    intercept,
                    10 * slope,
                    math.hypot(cos_coef, sin_coef),
                    math.sqrt(rss / len(station_pdf)),
                )
            )
    assert expected
    assert_rows(climate.seasonal_trend_model(spark, data_dir), expected)


def test_noiseless_series_is_fitted_exactly(spark):
    years = np.arange(730) / 365.25
    noiseless_maxima = [
        12 + 0.03 * t + 3 * math.cos(2 * math.pi * t) - 4 * math.sin(2 * math.pi * t)
        for t in years
    ]
    daily_rows = make_daily_rows("2000-01-01", noiseless_maxima) + make_daily_rows(
        "2000-01-01", noiseless_maxima[1:], station="short"
    )
    assert_rows(
        fit_seasonal_trends(make_daily_df(spark, daily_rows)),
        [("A", 730, 12.0, 0.3, 5.0, 0.0)],
        tolerance=1e-6,
    )


def test_forecasts_beat_persistence_baseline_on_held_out_days(spark, data_dir):
    forecasts_df = climate.next_day_max_forecast(spark, data_dir)
    expected_sql = f"""WITH {REPORTED_DAYS}
        SELECT station, a.obs_date, a.daily_max AS actual_max, b.daily_max AS previous_max
        FROM maxima a JOIN maxima b USING (station) WHERE b.obs_date = a.obs_date - 1 AND year(a.obs_date) >= 2003"""
    assert_matches_sql(forecasts_df.drop("predicted_max"), expected_sql, data_dir)
    forecasts_pdf = forecasts_df.toPandas()
    model_error, baseline_error = (
        np.linalg.norm(forecasts_pdf[column] - forecasts_pdf.actual_max)
        for column in ("predicted_max", "previous_max")
    )
    assert model_error <= 0.98 * baseline_error


def test_every_held_out_spell_has_valid_probability(spark, data_dir):
    warnings_df = climate.heatwave_early_warning(spark, data_dir)
    expected_sql = f"""WITH {REPORTED_WAVES}
        SELECT station, from_date, duration >= 5 AND special_days >= 3 AS became_wave
        FROM spells WHERE wave_type = 'heatwave' AND duration >= 2 AND year(from_date) >= 2002"""
    assert_matches_sql(warnings_df.drop("probability"), expected_sql, data_dir)
    assert warnings_df.toPandas().probability.between(0, 1).all()


def test_heatwave_warnings_meet_minimum_auc_on_held_out_years(spark, sample_dir):
    warnings_pdf = climate.heatwave_early_warning(spark, sample_dir).toPandas()
    num_waves = warnings_pdf.became_wave.sum()
    area_under_roc = (
        warnings_pdf.probability.rank()[warnings_pdf.became_wave].mean()
        - (num_waves + 1) / 2
    ) / (len(warnings_pdf) - num_waves)
    assert area_under_roc >= 0.7


@pytest.mark.parametrize(
    ("model", "day", "outlook", "days_known"),
    [
        (forecast_next_day, "obs_date", "predicted_max", 0),
        (warn_of_heatwaves, "from_date", "probability", 2),
    ],
)
def test_predictions_have_no_future_data_leakage(
    spark, sample_dir, model, day, outlook, days_known
):
    daily_df = read_days(spark, sample_dir)
    perturbation_start = date(2003, 7, 20)
    perturbed_max = col("daily_max") + when(
        col("obs_date") >= perturbation_start, 9
    ).otherwise(0)
    baseline_df, perturbed_df = (
        model(history_df, date(2003, 1, 1))
        .where(date_add(day, days_known) <= perturbation_start)
        .select("station", day, outlook)
        for history_df in (daily_df, daily_df.withColumn("daily_max", perturbed_max))
    )
    assert not baseline_df.isEmpty()
    assert_rows(perturbed_df, rows_of(baseline_df), tolerance=1e-6)


def test_models_fall_back_to_persistence_and_uniform_prior_without_training_data(spark):
    daily_df = make_daily_df(
        spark, make_daily_rows("2003-07-01", [26.0, 31.0, None, 20.0])
    )
    assert_rows(
        forecast_next_day(daily_df, date(2003, 1, 1)),
        [("A", date(2003, 7, 2), 31.0, 26.0, 26.0)],
    )
    assert_rows(
        warn_of_heatwaves(daily_df, date(2003, 1, 1)),
        [("A", date(2003, 7, 1), False, 0.5)],
    )


def test_forecast_after_long_outage_uses_pre_outage_observations(spark, sample_dir):
    daily_df = read_days(spark, sample_dir)
    for station, level in (("was cold", -5.0), ("was warm", 25.0)):
        station_rows = make_daily_rows("2002-09-01", [level] * 30, station=station)
        station_rows += make_daily_rows("2003-01-10", [10.0] * 3, station=station)
        daily_df = daily_df.unionByName(make_daily_df(spark, station_rows))
    forecasts_df = forecast_next_day(daily_df, date(2003, 1, 1)).where(
        "station LIKE 'was %' AND obs_date = '2003-01-12'"
    )
    (_, cold_station_forecast), (_, warm_station_forecast) = rows_of(
        forecasts_df.select("station", "predicted_max")
    )
    assert warm_station_forecast > cold_station_forecast + 1


def test_forecast_and_warning_models_fit_small_training_sets(spark):
    alternating_df = make_daily_df(
        spark, make_daily_rows("2002-12-02", [10.0, 14.0] * 16)
    )
    forecasts_df = forecast_next_day(alternating_df, date(2003, 1, 1)).select(
        "actual_max", "predicted_max"
    )
    # A persistence forecast (repeating the previous day) would be off by four degrees.
    assert_rows(forecasts_df, [(10.0, 10.0), (14.0, 14.0)], tolerance=0.5)
    spell_rows = [
        row
        for year in range(1998, 2004)
        for row in make_daily_rows(f"{year}-07-01", [26.0, 26.0, 9.0, *[33.0] * 5])
    ]
    warnings_df = warn_of_heatwaves(
        make_daily_df(spark, spell_rows), date(2003, 1, 1)
    ).select("became_wave", "probability")
    assert_rows(warnings_df, [(False, 0.0), (True, 1.0)], tolerance=0.1)


def within_cluster_sum_of_squares(profiles, zones):
    return sum(
        ((profiles[zones == zone] - profiles[zones == zone].mean(axis=0)) ** 2).sum()
        for zone in set(zones)
    )


def test_zones_are_ordered_by_temperature_and_assigned_by_nearest_centroid(
    spark, sample_dir
):
    monthly_pdf = (
        read_daily_maxima(sample_dir)
        .groupby(["station", "month"])
        .daily_max.agg(["mean", "size"])
    )
    profiles_pdf = monthly_pdf.query("size >= 20")["mean"].unstack().dropna()
    zones_pdf = (
        climate.climate_zones(spark, sample_dir)
        .toPandas()
        .set_index("station")
        .sort_index()
    )
    assert list(zones_pdf.index) == list(profiles_pdf.index)

    centroids_pdf = profiles_pdf.groupby(zones_pdf.zone).mean()
    distances = np.linalg.norm(
        profiles_pdf.to_numpy()[:, None] - centroids_pdf.to_numpy(), axis=2
    )
    assert list(centroids_pdf.mean(axis=1).sort_values().index) == [1, 2, 3, 4]
    assert list(distances.argmin(axis=1) + 1) == list(zones_pdf.zone)
    np.testing.assert_allclose(zones_pdf.distance, distances.min(axis=1), atol=1e-9)
    np.testing.assert_allclose(zones_pdf.annual_mean, profiles_pdf.mean(axis=1))


@pytest.mark.parametrize("seed", [1, 2])
def test_zone_clustering_is_close_to_brute_force_optimum(spark, seed):
    rng = np.random.default_rng(seed)
    profiles = rng.normal(0, 1, (7, 12)) + rng.exponential(4, (7, 1))
    zones = rows_of(
        assign_zones(
            make_df(
                spark,
                [(str(n), list(row)) for n, row in enumerate(profiles)],
                PROFILE_SCHEMA,
            )
        )
    )
    optimal_cost = min(
        within_cluster_sum_of_squares(profiles, np.array([0, *labels]))
        for labels in itertools.product(range(4), repeat=6)
    )
    assert (
        within_cluster_sum_of_squares(
            profiles, np.array([zone for _, zone, *_ in zones])
        )
        <= 1.5 * optimal_cost
    )


@pytest.mark.parametrize(
    "levels", [[5.0], [5.0, 5.0, 7.0], [0.0, 0.0, 0.01, 1.0, 1000.0]]
)
def test_few_distinct_profiles_are_assigned_separate_zones(spark, levels):
    profiles_df = make_df(
        spark,
        [(str(i), [level] * 12) for i, level in enumerate(levels)],
        PROFILE_SCHEMA,
    )
    expected = [
        (str(i), sorted(set(levels)).index(level) + 1, level, 0.0)
        for i, level in enumerate(levels)
    ]
    assert_rows(assign_zones(profiles_df), expected)
