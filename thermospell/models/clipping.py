"""Sigma clipping: a mean and standard deviation that are robust to data entry errors."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    month,
    pandas_udf,
    sort_array,
)

MIN_VALUES = 25
SIGMA_THRESHOLD = 3.0
# Prevents floating-point error from clipping values when all of them are equal.
_TOLERANCE = 1e-9
_RESULT_FIELDS = {
    "rounds": "int",
    "removed": "bigint",
    "clean_mean": "double",
    "clean_stddev": "double",
}


def compute_clipped_statistics(maxima: DataFrame) -> DataFrame:
    """Compute statistics per station and calendar month, iteratively removing values beyond three standard deviations.

    A group grows by at most 31 values a year, so it is collected into an array and clipped in a UDF. This takes one
    shuffle, whereas iterating over the DataFrame would take one per iteration until the slowest group converges.
    """
    clip_udf = pandas_udf(
        _clip_groups,
        ", ".join(f"{name} {dtype}" for name, dtype in _RESULT_FIELDS.items()),
    )
    return (
        maxima.groupBy("station", month("obs_date").alias("calendar_month"))
        .agg(
            count("*").alias("value_count"),
            sort_array(collect_list("daily_max")).alias("values"),
        )
        .where(col("value_count") >= MIN_VALUES)
        .withColumn("clipped", clip_udf("values"))
        .select("station", "calendar_month", "value_count", "clipped.*")
    )


def _clip_groups(groups: pd.Series) -> pd.DataFrame:
    return pd.DataFrame(
        [_clip(values) for values in groups], columns=list(_RESULT_FIELDS)
    )


def _clip(values: np.ndarray) -> tuple[int, int, float, float]:
    inliers, iterations = values, 0
    while True:
        mean, stddev = inliers.mean(), inliers.std(ddof=1)
        is_outlier = np.abs(inliers - mean) > SIGMA_THRESHOLD * stddev + _TOLERANCE
        if not is_outlier.any():
            return iterations, len(values) - len(inliers), mean, stddev
        inliers = inliers[~is_outlier]
        iterations = iterations + 1
