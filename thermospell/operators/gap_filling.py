"""Impute a station's missing daily maxima from neighbouring stations."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_except,
    array_max,
    array_min,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    date_sub,
    explode,
    floor,
    lead,
    lit,
    min_by,
    row_number,
    sequence,
    size,
    try_divide,
    zip_with,
)

from thermospell.operators.daily import DAY_KEY, combine_days, pack_daily_maxima
from thermospell.operators.joins import lookup_join
from thermospell.operators.packing import dates_with, unpack, value_on, year_start
from thermospell.operators.rules import COLDWAVE, HEATWAVE
from thermospell.operators.sites import DENSE_SITE_THRESHOLD, SiteMap, join_sites
from thermospell.operators.waves import find_waves
from thermospell.sources.storage import checkpoint

MAX_DONORS = 3
MIN_SHARED_DATES = 30

_DONOR_RENAMES = {"station": "donor", "site": "near_site"}
_GAP_KEY = [*DAY_KEY, "site"]


def fill_gaps(
    reports: DataFrame, sites: SiteMap, depth: int = DENSE_SITE_THRESHOLD
) -> DataFrame:
    """Estimate missing daily maxima within each station's date range from its three nearest donors.

    A donor must have a value on the missing date and share at least 30 dates with the station. Its value is
    bias-corrected by the mean difference over those dates. The first pass evaluates only ``depth`` stations per
    site. Gaps that an unevaluated station could still affect are retried at four times the depth, so the
    result is exact without a pairwise comparison of all stations at a dense site.
    """
    years = pack_daily_maxima(reports).withColumn("dates", dates_with("value"))
    has_enough_dates = (
        F.sum(size("dates")).over(Window.partitionBy("station")) >= MIN_SHARED_DATES
    )
    years = _with_gaps(
        years.withColumn("can_share", has_enough_dates).filter("can_share")
    ).drop("dates", "can_share")
    years = checkpoint(join_sites(years, sites, crowd=depth))

    gaps = years.select("station", "site", explode("gaps").alias("obs_date"))
    estimates = []
    links = sites.links.join(
        years.select(col("site").alias("near_site")).distinct(), "near_site", "semi"
    )
    while True:
        candidates = checkpoint(
            _find_donor_candidates(
                lookup_join(gaps, links, ["site"], spread_by=["obs_date"]), years, depth
            )
        )
        pass_estimates = checkpoint(_estimate_gap_values(candidates, years))
        estimates.append(pass_estimates.filter("settled"))
        gaps = pass_estimates.filter(~col("settled")).select(*_GAP_KEY)
        if gaps.isEmpty():
            return reduce(DataFrame.unionByName, estimates).drop("site", "settled")
        depth *= 4


def find_gap_filled_waves(days: DataFrame, estimates: DataFrame) -> DataFrame:
    """Fill missing maxima with the ``estimates`` from ``fill_gaps`` and return the waves with ``estimated_days`` > 0.

    Without the estimates, these waves would be missed entirely or appear shorter.
    """
    # Round so that floating-point error in the mean cannot push an estimate across a threshold.
    imputed = estimates.select(
        *DAY_KEY,
        F.round("estimated_max", 6).alias("daily_max"),
        lit(True).alias("estimated")
    )
    all_days = days.unionByName(imputed, allowMissingColumns=True)
    # Keep dates that only report a minimum, since an estimate may supply the maximum.
    may_qualify = coalesce(
        HEATWAVE.qualify.passes() | COLDWAVE.qualify.passes(), lit(True)
    )
    filled_days = combine_days(
        all_days.filter(may_qualify).repartition("station"),
        F.max("estimated").alias("estimated"),
    )
    waves = find_waves(filled_days, extras=[count("estimated").alias("estimated_days")])
    return waves.filter(col("estimated_days") > 0)


def _with_gaps(years: DataFrame) -> DataFrame:
    """Add ``gaps``: the missing dates between a year's first value and that of the next available year."""
    first_date = array_min("dates")
    last_date = array_max("dates")
    next_first_date = lead(first_date).over(
        Window.partitionBy("station").orderBy("first_date")
    )
    spans = years.withColumn("until", coalesce(date_sub(next_first_date, 1), last_date))
    return spans.withColumn(
        "gaps", array_except(sequence(first_date, "until"), "dates")
    ).drop("until")


def _find_donor_candidates(
    gap_links: DataFrame, years: DataFrame, depth: int
) -> DataFrame:
    """Return candidate donor values from neighbouring sites for each gap.

    A dense site contributes its first ``depth`` stations, plus one flagged ``untried`` as a sentinel for the rest.
    """
    donors = years.drop("gaps").withColumnsRenamed(_DONOR_RENAMES)
    is_dense = col("crowd_size").isNotNull()
    candidate_columns = [*_GAP_KEY, "donor", "distance_km"]
    sparse_candidates = (
        gap_links.withColumn("first_date", year_start(col("obs_date")))
        .join(donors.filter(~is_dense).hint("merge"), ["near_site", "first_date"])
        .select(
            *candidate_columns,
            value_on("value", col("obs_date")).alias("value"),
            lit(False).alias("untried")
        )
        .filter(col("value").isNotNull())
    )
    donor_rank = row_number().over(
        Window.partitionBy("near_site", "obs_date").orderBy("donor")
    )
    top_donors = (
        unpack(donors.filter(is_dense), "value")
        .withColumn("place", donor_rank)
        .filter(col("place") <= depth + 1)
    )
    dense_candidates = gap_links.join(
        top_donors.hint("merge"), ["near_site", "obs_date"]
    )
    return sparse_candidates.unionByName(
        dense_candidates.select(
            *candidate_columns, "value", (col("place") > depth).alias("untried")
        )
    )


def _estimate_gap_values(candidates: DataFrame, years: DataFrame) -> DataFrame:
    """Estimate each gap that has candidates, marking it ``settled`` if none of its nearest donors is ``untried``."""
    offsets = _offsets(candidates.select("station", "donor").distinct(), years)
    rounded_distance_m = floor(col("distance_km") * 1000 + 0.5)
    return (
        candidates.join(offsets.hint("shuffle_hash"), ["station", "donor"], "left")
        .filter(col("untried") | col("offset").isNotNull())
        .withColumn(
            "choice",
            row_number().over(
                Window.partitionBy(*DAY_KEY).orderBy(rounded_distance_m, "donor")
            ),
        )
        .filter(col("choice") <= MAX_DONORS)
        .groupBy(*_GAP_KEY)
        .agg(
            count("*").cast("int").alias("donors"),
            min_by("donor", "choice").alias("nearest_donor"),
            avg(col("value") + col("offset")).alias("estimated_max"),
            (~bool_or("untried")).alias("settled"),
        )
    )


def _offsets(pairs: DataFrame, years: DataFrame) -> DataFrame:
    """Compute the mean difference (station minus donor) for pairs with enough shared dates."""
    station_years = years.select("station", "first_date", "value")
    donor_years = station_years.toDF("donor", "first_date", "donor_value")
    differences = array_compact(
        zip_with("value", "donor_value", lambda value, donor_value: value - donor_value)
    )
    total = aggregate("differences", lit(0.0), lambda acc, difference: acc + difference)
    return (
        station_years.join(pairs.hint("shuffle_hash"), "station")
        .join(donor_years.hint("merge"), ["donor", "first_date"])
        .select("station", "donor", differences.alias("differences"))
        .groupBy("station", "donor")
        .agg(F.sum(total).alias("total"), F.sum(size("differences")).alias("shared"))
        .filter(col("shared") >= MIN_SHARED_DATES)
        .select("station", "donor", try_divide("total", "shared").alias("offset"))
    )
