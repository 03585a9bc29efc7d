"""Forecasting models. Each is a global model shared by all stations, so it also applies to unseen stations."""

import logging
from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    exp,
    lag,
    least,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from thermospell.models.trend import season_terms
from thermospell.operators.rules import HEATWAVE
from thermospell.operators.wave_analysis import station_date_window
from thermospell.operators.waves import find_spells, is_wave
from thermospell.sources.storage import checkpoint

RECENT_DAYS = 20
# A day-over-day change of more than this many degrees is more likely a data entry error than real weather.
MAX_PLAUSIBLE_CHANGE = 8.0
MAX_PLAUSIBLE_DEGREES = 45.0
_RIDGE_PENALTY = 1e-3

_log = logging.getLogger(__name__)


def forecast_next_day(days: DataFrame, train_before: date) -> DataFrame:
    """Train on the days before ``train_before``, then forecast each daily maximum one day ahead from that date on.

    The linear model regresses the previous day's maximum towards the station's moving average and the seasonal
    cycle, and learns how much to discount an implausible day-over-day change.
    """
    lag1_max, lag2_max = (
        _clamp(col(name), MAX_PLAUSIBLE_DEGREES)
        for name in ("previous_max", "earlier_max")
    )
    daily_change = zeroifnull(lag1_max - lag2_max)
    diurnal_range = _clamp(lag1_max - col("previous_min"), MAX_PLAUSIBLE_DEGREES)
    features = {
        "constant": lit(1.0),
        "last": lag1_max,
        "step": _clamp(daily_change, MAX_PLAUSIBLE_CHANGE),
        "step_excess": daily_change - _clamp(daily_change, MAX_PLAUSIBLE_CHANGE),
        "above_recent": lag1_max - col("recent_level"),
        "day_range": zeroifnull(diurnal_range),
        "has_range": diurnal_range.isNotNull().cast("double"),
        **season_terms(col("obs_date")),
    }
    history_df = days.filter(col("obs_date") < train_before)
    train_df = _with_lag_features(history_df).withColumns(features)
    forecast = _fit_least_squares(
        train_df,
        list(features),
        _clamp(col("actual_max"), MAX_PLAUSIBLE_DEGREES),
        lag1_max,
    )

    return (
        _with_lag_features(days)
        .filter(col("obs_date") >= train_before)
        .withColumns(features)
        .select(
            "station",
            "obs_date",
            "actual_max",
            "previous_max",
            forecast.alias("predicted_max"),
        )
    )


def _with_lag_features(days: DataFrame) -> DataFrame:
    """Return daily maxima with lag features, keeping only days whose previous day also has a maximum."""
    lagged_df = days.filter(col("daily_max").isNotNull()).select(
        "station",
        "obs_date",
        col("daily_max").alias("actual_max"),
        _lag("obs_date", 1).alias("previous_date"),
        _lag("daily_max", 1).alias("previous_max"),
        _lag("daily_min", 1).alias("previous_min"),
        _lag("daily_max", 2).alias("earlier_max"),
        _moving_average(until=-1).alias("recent_level"),
    )
    return lagged_df.filter(datediff("obs_date", "previous_date") == 1)


def warn_of_heatwaves(days: DataFrame, train_before: date) -> DataFrame:
    """Predict on day two of each hot spell from ``train_before`` on the ``probability`` that it becomes a heatwave.

    A logistic regression is trained on the spells that ended before that date. Its features are the spell's first
    two days, the station's moving average before them, and the time of year.
    """
    threshold = HEATWAVE.qualify.limit
    today = col("daily_max")
    yesterday = col("previous_max")
    features = {
        "today": _clamp(today - threshold, 2 * MAX_PLAUSIBLE_CHANGE),
        "yesterday": _clamp(yesterday - threshold, 2 * MAX_PLAUSIBLE_CHANGE),
        "cooler_day": _clamp(
            least(today, yesterday) - threshold, 2 * MAX_PLAUSIBLE_CHANGE
        ),
        "recent_level": zeroifnull(col("level_before") - threshold),
    }
    lagged_df = days.filter(today.isNotNull()).withColumns(
        {
            "previous_max": _lag("daily_max", 1),
            "level_before": _moving_average(until=-2),
            "is_second_day": _was_hot(1) & ~_was_hot(2),
        }
    )
    second_day_aggs = [
        F.max(when(col("is_second_day"), feature)).alias(name)
        for name, feature in features.items()
    ]
    spells = find_spells(lagged_df, [HEATWAVE], extras=second_day_aggs)
    seasonal_features = season_terms(col("from_date"))
    examples = checkpoint(
        spells.filter(col("duration") >= 2).withColumns(
            {
                **seasonal_features,
                "became_wave": is_wave(
                    [HEATWAVE], col("duration"), col("special_days")
                ),
            }
        )
    )
    train_df = examples.filter(col("to_date") < train_before)
    train_df = train_df.withColumn("label", col("became_wave").cast("double"))
    log_odds = _fit_log_odds(train_df, [*features, *seasonal_features])
    return examples.filter(col("from_date") >= train_before).select(
        "station",
        "from_date",
        "became_wave",
        (1 / (1 + exp(-log_odds))).alias("probability"),
    )


def _fit_least_squares(
    train_df: DataFrame, features: Sequence[str], label: Column, fallback: Column
) -> Column:
    """Fit a ridge regression of ``label`` and return its prediction, or ``fallback`` if there is no training data.

    The normal equations are aggregated in a single pass, so the training data does not need to be persisted.
    """
    terms = [col(name) for name in features]
    cross_products = array(
        *[array(*[F.sum(a * b) for b in (*terms, label)]) for a in terms]
    )
    row_count, sums = train_df.agg(F.count("*"), cross_products).first()
    if not row_count:
        _log.warning("no days to learn from; forecasts repeat the day before")
        return fallback
    equations = np.array(sums) / row_count
    weights = np.linalg.solve(
        equations[:, :-1] + _RIDGE_PENALTY * np.eye(len(terms)), equations[:, -1]
    )
    return sum(float(weight) * term for weight, term in zip(weights, terms))


def _fit_log_odds(train_df: DataFrame, features: Sequence[str]) -> Column:
    """Fit a logistic regression of ``label`` and return its log-odds, or zero unless both classes are present."""
    (has_both_classes,) = train_df.agg(F.min("label") < F.max("label")).first()
    if not has_both_classes:
        _log.warning(
            "the past spells do not show both outcomes; every probability is one half"
        )
        return lit(0.0)
    assembled_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(train_df)
    model = GeneralizedLinearRegression(
        family="binomial", regParam=_RIDGE_PENALTY, tol=1e-3
    ).fit(assembled_df)
    terms = (
        float(weight) * col(name) for weight, name in zip(model.coefficients, features)
    )
    return sum(terms, lit(model.intercept))


def _lag(column: str, offset: int) -> Column:
    return lag(column, offset).over(station_date_window())


def _was_hot(days_ago: int) -> Column:
    was_reported = datediff("obs_date", _lag("obs_date", days_ago)) == days_ago
    return (
        was_reported & (_lag("daily_max", days_ago) >= HEATWAVE.qualify.limit)
    ).eqNullSafe(True)


def _moving_average(until: int) -> Column:
    """Compute a moving average by subtracting two running totals, as Spark recomputes a sliding frame for each row."""
    up_to_end, before_start = (
        station_date_window().rowsBetween(Window.unboundedPreceding, end)
        for end in (until, until - RECENT_DAYS)
    )
    total = F.sum(_clamp(col("daily_max"), MAX_PLAUSIBLE_DEGREES))
    count = F.count("*")
    return try_divide(
        *[
            agg.over(up_to_end) - zeroifnull(agg.over(before_start))
            for agg in (total, count)
        ]
    )


def _clamp(value: Column, bound: float) -> Column:
    return when(value > bound, bound).when(value < -bound, -bound).otherwise(value)
