"""A district's summer temperature by year, free of the jumps caused by stations opening and closing."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    explode,
    inline,
    month,
    struct,
    year,
)

from thermospell.operators.districts import get_district_members

SUMMER_MONTHS = (6, 8)
MIN_SUMMER_DAYS = 60
OFFSET_PENALTY = 0.1

_RESULT_SCHEMA = "district string, obs_year int, station_count bigint, plain_mean double, summer_level double"


def fit_summer_levels(maxima: DataFrame, stations: DataFrame) -> DataFrame:
    """Fit summer value = level of the year + offset of the station, with a small penalty on offsets.

    For given levels, a station's best offset is the sum of its residuals over (its years + penalty). Putting
    that in leaves one linear equation per year. Stations add to its coefficients in an ordinary aggregation,
    so a district of any size arrives at its task as a years-by-years system, which is solved exactly.
    """
    summers = (
        maxima.where(month("obs_date").between(*SUMMER_MONTHS))
        .groupBy("station", year("obs_date").alias("obs_year"))
        .agg(avg("daily_max").alias("value"), count("*").alias("days"))
        .where(col("days") >= MIN_SUMMER_DAYS)
    )
    per_station = summers.groupBy("station").agg(
        collect_list(struct("obs_year", "value")).alias("summers"),
        (1 / (count("*") + OFFSET_PENALTY)).alias("share"),
        F.sum("value").alias("total"),
    )
    coefficients = (
        per_station.join(get_district_members(stations), "station")
        .withColumn("other_year", explode("summers.obs_year"))
        .select("district", "other_year", "share", "total", inline("summers"))
        .groupBy("district", "obs_year", "other_year")
        .agg(
            F.sum("share").alias("coupling"),
            count("*").alias("station_count"),
            avg("value").alias("plain_mean"),
            F.sum(col("value") - col("share") * col("total")).alias("target"),
        )
    )
    return coefficients.groupBy("district").applyInPandas(_solve_levels, _RESULT_SCHEMA)


def _solve_levels(coefficients: pd.DataFrame) -> pd.DataFrame:
    years = coefficients[coefficients.obs_year == coefficients.other_year].sort_values(
        "obs_year"
    )
    rows, columns = (
        years.obs_year.searchsorted(coefficients[name])
        for name in ("obs_year", "other_year")
    )
    matrix = np.diag(years.station_count.to_numpy(float))
    matrix[rows, columns] -= coefficients.coupling.to_numpy()
    levels = np.linalg.solve(matrix, years.target.to_numpy())
    return years[["district", "obs_year", "station_count", "plain_mean"]].assign(
        summer_level=levels
    )
