"""Temperature return levels, estimated by fitting a Gumbel distribution to annual maxima."""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_list,
    count,
    pandas_udf,
    sort_array,
    year,
)

MIN_DAYS_PER_YEAR = 300
MIN_YEARS = 8
RETURN_PERIODS = (10, 50)
_BISECTION_ITERATIONS = 60


def estimate_gumbel_return_levels(
    maxima: DataFrame, periods: Sequence[int] = RETURN_PERIODS
) -> DataFrame:
    """Return each station's maximum-likelihood Gumbel parameters and a ``level_<T>`` per return period of T years.

    Years with too few observations are excluded. A station needs eight valid years whose maxima are not all equal.
    """
    fit_udf = pandas_udf(_fit_gumbel, "gumbel_location double, gumbel_scale double")
    fitted = (
        maxima.groupBy("station", year("obs_date"))
        .agg(count("*").alias("days"), F.max("daily_max").alias("peak"))
        .where(col("days") >= MIN_DAYS_PER_YEAR)
        .groupBy("station")
        .agg(
            count("*").alias("year_count"),
            sort_array(collect_list("peak")).alias("peaks"),
        )
        .where(
            (col("year_count") >= MIN_YEARS) & (array_min("peaks") < array_max("peaks"))
        )
        .withColumn("fit", fit_udf("peaks"))
        .select("station", "year_count", "fit.*")
    )
    location = col("gumbel_location")
    scale = col("gumbel_scale")
    return fitted.withColumns(
        {
            f"level_{period}": location - scale * math.log(-math.log(1 - 1 / period))
            for period in periods
        }
    )


def _fit_gumbel(samples: pd.Series) -> pd.DataFrame:
    """Fit Gumbel parameters, vectorized over a batch of stations.

    The likelihood is maximized where scale = mean(x) - sum(x w) / sum(w), with w = exp(-x / scale). The right-hand
    side decreases with the scale, so there is a unique root between 0 and mean(x) - min(x), found by bisection.
    """
    sizes = samples.map(len).to_numpy()
    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    minima = samples.map(np.min).to_numpy()
    excess = np.concatenate(samples.to_list()) - minima[group_ids]
    mean = np.bincount(group_ids, excess) / sizes

    low, high = np.zeros_like(mean), mean
    for _ in range(_BISECTION_ITERATIONS):
        scale = (low + high) / 2
        weights = np.exp(-excess / scale[group_ids])
        weight_sums = np.bincount(group_ids, weights)
        too_small = (
            scale < mean - np.bincount(group_ids, weights * excess) / weight_sums
        )
        low = np.where(too_small, scale, low)
        high = np.where(too_small, high, scale)
    return pd.DataFrame(
        {
            "gumbel_location": minima - scale * np.log(weight_sums / sizes),
            "gumbel_scale": scale,
        }
    )
