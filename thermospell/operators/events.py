"""Weather events: waves of the same type connected by nearby stations and overlapping dates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    monotonically_increasing_id,
    struct,
)

from thermospell.operators.components import connected_components
from thermospell.operators.rules import STANDARD_RULES
from thermospell.operators.sites import SiteMap
from thermospell.operators.waves import explode_run_dates, per_rule
from thermospell.sources.storage import checkpoint

_ONSET_KEY = ["site", "wave_type", "from_date"]


def group_into_events(waves: DataFrame, sites: SiteMap) -> DataFrame:
    """Return one row per event, with its date range and station coverage. An unlinked wave is its own event.

    Waves that start at the same site on the same date form one graph node, an *onset*. Two waves overlap if and
    only if one starts during the other, so edges come from an equi-join on site and date.
    """
    site_waves = checkpoint(waves.join(sites.members, "station", "left"))
    # Assign node IDs chronologically so that nodes of the same event get close IDs.
    onsets = checkpoint(
        site_waves.filter(col("site").isNotNull())
        .groupBy(*_ONSET_KEY)
        .agg(F.max("to_date").alias("to_date"))
        .orderBy("wave_type", "from_date", "site")
        .withColumn("node", monotonically_increasing_id())
    )
    active_days = onsets.select(
        col("node").alias("src"), "site", "wave_type", explode_run_dates()
    )
    nearby_onsets = onsets.join(sites.links, "site").select(
        col("node").alias("dst"),
        col("near_site").alias("site"),
        "wave_type",
        col("from_date").alias("obs_date"),
    )
    edges = nearby_onsets.join(
        active_days.hint("merge"), ["site", "wave_type", "obs_date"]
    )
    onset_components = onsets.drop("to_date").join(
        connected_components(edges).hint("shuffle_hash"), "node"
    )

    has_site = col("site").isNotNull()
    matched_waves = site_waves.filter(has_site).join(
        onset_components.hint("shuffle_hash"), _ONSET_KEY
    )
    unmatched_waves = site_waves.filter(~has_site).withColumn(
        "lone_wave", struct("station", "from_date")
    )
    sign = per_rule(STANDARD_RULES, lambda rule: rule.sign)
    return (
        matched_waves.unionByName(unmatched_waves, allowMissingColumns=True)
        .groupBy("wave_type", "component", "lone_wave")
        .agg(
            F.min("from_date").alias("from_date"),
            F.min(struct("from_date", "station"))["station"].alias("first_station"),
            F.max("to_date").alias("to_date"),
            count("*").alias("waves"),
            count_distinct("station").alias("station_count"),
            F.sum("duration").alias("station_days"),
            (F.max(col("extreme_temp") * sign) * sign).alias("extreme_temp"),
        )
        .drop("component", "lone_wave")
    )
