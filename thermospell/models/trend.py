"""Per-station seasonal cycle and linear trend model."""

import math
from datetime import date
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    count,
    covar_pop,
    datediff,
    greatest,
    hypot,
    lit,
    sin,
    sqrt,
    try_divide,
)

EPOCH = date(2000, 1, 1)
DAYS_PER_YEAR = 365.25
MIN_DAYS = 730


def years_since_epoch(date_col: Column) -> Column:
    """Return the fractional number of years since 2000-01-01."""
    return datediff(date_col, lit(EPOCH)) / DAYS_PER_YEAR


def season_terms(date_col: Column, harmonic: int = 1) -> dict[str, Column]:
    """Return the annual Fourier terms of a date, keyed ``cos<harmonic>`` and ``sin<harmonic>``."""
    angle = 2 * math.pi * harmonic * years_since_epoch(date_col)
    return {f"cos{harmonic}": cos(angle), f"sin{harmonic}": sin(angle)}


def fit_seasonal_trends(maxima: DataFrame) -> DataFrame:
    """Fit daily_max = a + b t + c cos(2 pi t) + d sin(2 pi t) by least squares, with t in years.

    Each station's rows are partially aggregated to means and covariances before the shuffle, and the three
    normal equations are solved by Cramer's rule in the same stage.
    """
    terms = {"t": years_since_epoch(col("obs_date")), **season_terms(col("obs_date"))}
    variables = sorted([*terms, "daily_max"])
    moments = (
        maxima.withColumns(terms)
        .groupBy("station")
        .agg(
            count("*").alias("day_count"),
            *[avg(name).alias(f"mean_{name}") for name in variables],
            *[
                covar_pop(a, b).alias(f"cov_{a}_{b}")
                for a, b in combinations_with_replacement(variables, 2)
            ],
        )
        .filter(col("day_count") >= MIN_DAYS)
    )

    def covariance(*pair: str) -> Column:
        return col("cov_" + "_".join(sorted(pair)))

    def determinant(replaced_term: str | None = None) -> Column:
        columns = ["daily_max" if term == replaced_term else term for term in terms]
        (a, b, c), (d, e, f), (g, h, i) = (
            [covariance(row, column) for column in columns] for row in terms
        )
        return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)

    fitted = moments.withColumn("determinant", determinant()).withColumns(
        {term: try_divide(determinant(term), "determinant") for term in terms}
    )
    intercept = col("mean_daily_max") - sum(
        col(term) * col(f"mean_{term}") for term in terms
    )
    explained_variance = sum(
        col(term) * covariance(term, "daily_max") for term in terms
    )
    return fitted.select(
        "station",
        "day_count",
        intercept.alias("level_2000"),
        (10 * col("t")).alias("trend_per_decade"),
        hypot("cos1", "sin1").alias("amplitude"),
        sqrt(
            greatest(
                covariance("daily_max", "daily_max") - explained_variance, lit(0.0)
            )
        ).alias("rmse"),
    )
