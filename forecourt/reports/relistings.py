"""Detect vehicles relisted under new IDs, which inflate the hourly counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.timestamps import HOUR_MICROS
from forecourt.operators.joins import join_per_group
from forecourt.operators.proximity import Axis, with_clusters
from forecourt.schemas import VEHICLE_TYPE
from forecourt.session import materialize
from forecourt.sources.datasets import read_table

MILEAGE_LIMIT_KM = 100
TIME_LIMIT_HOURS = 72


def assign_relisting_groups(
    listings: DataFrame,
    max_gap_km: int = MILEAGE_LIMIT_KM,
    max_gap_hours: int = TIME_LIMIT_HOURS,
) -> DataFrame:
    """Return each listing ID with its group's minimum ID, size and earliest listing time.

    Two listings with the same location and vehicle type are linked if they are within both
    `max_gap_km` in mileage and `max_gap_hours` in time. Each connected component is a group.
    """
    clustered = with_clusters(
        listings,
        ["location", *VEHICLE_TYPE],
        Axis.of_amount("mileage_km", max_gap_km),
        Axis.of_integer("unix_micros(listing_ts)", max_gap_hours * HOUR_MICROS),
    )
    # Most listings are singletons. They skip the aggregation and join, and form their own groups.
    assignments = materialize(
        clustered.selectExpr(
            "listing_id", "listing_ts", "if(is_alone, NULL, cluster) AS cluster"
        ),
        codec="zstd",
    )
    linked = assignments.filter("cluster IS NOT NULL")
    singletons = assignments.filter("cluster IS NULL")
    groups = linked.groupBy("cluster").agg(
        F.expr("min(listing_id) AS group_id"),
        F.expr("count(*) AS group_size"),
        F.expr("min(listing_ts) AS first_listed_ts"),
    )
    return (
        join_per_group(linked, groups, ["cluster"], "listing_id")
        .select("listing_id", "group_id", "group_size", "first_listed_ts")
        .union(singletons.selectExpr("listing_id", "listing_id", "1L", "listing_ts"))
    )


def relisted_vehicle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group listings that are likely the same vehicle relisted under new IDs."""
    return assign_relisting_groups(read_table(spark, data_dir, "vehicle_listings"))
