"""Audit stored tables for implausible listings, unknown locations, weather gaps and stale feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions import vehicles
from forecourt.functions.timestamps import (
    HOUR_MICROS,
    hour_number,
    hour_start,
    is_on_the_hour,
    micros_between,
)
from forecourt.operators.quantiles import OCCURRENCES, exact_quantiles, value_counts
from forecourt.operators.spelling import find_closest_names
from forecourt.sources.datasets import read_table


def find_implausible_listings(
    listings: DataFrame, catalogue: DataFrame, pricing_year: int = vehicles.PRICING_YEAR
) -> DataFrame:
    """Return listings that are inconsistent with the catalogue or the feed's pricing rules."""
    base_price = f"coalesce(base_price_sek, {vehicles.DEFAULT_BASE_PRICE_SEK})"
    price_bounds = [
        f"greatest({base_price} - {yearly} * age + {spread}, {vehicles.MIN_PRICE_SEK})"
        for yearly, spread in zip(
            reversed(vehicles.YEARLY_DEPRECIATION_SEK), vehicles.PRICE_SPREAD_SEK
        )
    ]
    mileage_bounds = [
        f"{yearly} * age + {spread}"
        for yearly, spread in zip(
            vehicles.YEARLY_MILEAGE_KM, vehicles.MILEAGE_SPREAD_KM
        )
    ]
    out_of_range_sql = "{} NOT BETWEEN {} AND {}".format
    flags = {
        "unknown_vehicle": "array_contains(models, model) IS NOT TRUE",
        "odd_year": out_of_range_sql("vehicle_year", *vehicles.VEHICLE_YEARS),
        "odd_price": out_of_range_sql("price_sek", *price_bounds),
        "odd_mileage": out_of_range_sql("mileage_km", *mileage_bounds),
    }
    return (
        listings.join(catalogue, "make", "left")
        .withColumn("age", vehicles.vehicle_age(pricing_year))
        .selectExpr(
            "listing_id",
            *(f"{condition} AS {flag}" for flag, condition in flags.items()),
        )
        .filter(" OR ".join(flags))
    )


def find_locations_without_weather(
    listings: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return listing locations not configured for weather, with suggested spelling corrections."""
    counts = listings.groupBy("location").agg(F.expr("count(*) AS listings_cnt"))
    unmatched = counts.join(locations, "location", "left_anti")
    return unmatched.join(
        find_closest_names(unmatched, locations, "location"), "location", "left"
    )


def find_coverage_gaps(
    weather: DataFrame, locations: DataFrame, listings: DataFrame
) -> DataFrame:
    """Return each configured location's gaps in hourly weather, with their listing counts.

    The range checked runs from the earliest to the latest reading across all locations. Gaps are
    derived from consecutive readings, which avoids generating a row for every missing hour.
    """
    readings = weather.filter(is_on_the_hour("ts_hour")).select(
        "location", hour_number("ts_hour").alias("hour")
    )
    first, last = readings.selectExpr(
        "coalesce(min(hour), 1)", "coalesce(max(hour), 0)"
    ).first()
    listing_counts = (
        listings.groupBy("location", hour_number("listing_ts").alias("hour"))
        .agg(F.expr("false AS is_read"), F.expr("count(*) AS listed"))
        .filter(f"hour BETWEEN {first} AND {last}")
    )
    # Add sentinel readings just outside the range to detect leading and trailing gaps.
    sentinels = locations.selectExpr(
        "location", f"explode(array({first - 1}L, {last + 1}L))"
    )
    events = listing_counts.union(
        readings.union(sentinels).selectExpr("*", "true", "0")
    )
    by_hour = "OVER (PARTITION BY location ORDER BY hour)"
    same_hour = "OVER (PARTITION BY location ORDER BY hour RANGE CURRENT ROW)"
    return (
        events.join(locations, "location", "left_semi")
        .selectExpr(
            "*",
            f"sum(listed) {by_hour} AS so_far",
            f"sum(listed) {same_hour} AS in_hour",
        )
        .filter("is_read")
        .selectExpr(
            "location",
            "hour",
            f"hour - lag(hour) {by_hour} - 1 AS n_hours",
            f"so_far - in_hour - lag(so_far) {by_hour} AS listings_cnt",
        )
        .filter("n_hours > 0")
        .select(
            "location",
            hour_start("hour - n_hours").alias("first_hour"),
            hour_start("hour - 1").alias("last_hour"),
            "n_hours",
            "listings_cnt",
        )
    )


def compute_freshness(listings: DataFrame, weather: DataFrame) -> DataFrame:
    """Return each feed's last load time and the listing ingestion lag, per location."""
    late_threshold = vehicles.LATE_AFTER_HOURS * HOUR_MICROS
    lag_counts = value_counts(
        listings.withColumn("lag", micros_between("listing_ts", "ingested_at")),
        ["location"],
        "lag",
        F.expr("max(ingested_at) AS loaded"),
    )
    listing_stats = exact_quantiles(
        lag_counts,
        ["location"],
        "lag",
        {"median_lag": 0.5},
        F.expr(f"sum({OCCURRENCES}) AS listings_cnt"),
        F.expr(f"sum({OCCURRENCES}) FILTER (WHERE lag > {late_threshold}) AS late_cnt"),
        F.expr(f"sum({OCCURRENCES}) FILTER (WHERE lag < 0) AS early_cnt"),
        F.expr("max(loaded) AS last_listing_load"),
        F.expr("max(lag) AS max_lag"),
    )
    weather_stats = weather.groupBy("location").agg(
        F.expr("max(ingested_at) AS last_weather_load")
    )
    return listing_stats.join(weather_stats, "location", "full").selectExpr(
        "location",
        "coalesce(listings_cnt, 0) AS listings_cnt",
        "last_listing_load",
        "last_weather_load",
        "coalesce(late_cnt, 0) AS late_cnt",
        "coalesce(early_cnt, 0) AS early_cnt",
        "CAST(median_lag AS DOUBLE) / 1e6 AS median_lag_s",
        "max_lag / 1e6 AS max_lag_s",
    )


def listing_plausibility_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag listings whose vehicle, year, price or mileage violates the catalogue rules."""
    listings = read_table(spark, data_dir, "vehicle_listings")
    return find_implausible_listings(
        listings, read_table(spark, data_dir, "vehicle_catalogue")
    )


def unmatched_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listing locations not configured for weather and suggest spelling corrections."""
    listings = read_table(spark, data_dir, "vehicle_listings")
    return find_locations_without_weather(
        listings, read_table(spark, data_dir, "weather_locations")
    )


def weather_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weather gaps and affected listing counts per location, for planning backfills."""
    tables = ["weather_hourly", "weather_locations", "vehicle_listings"]
    return find_coverage_gaps(*(read_table(spark, data_dir, name) for name in tables))


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's last load time and the listing ingestion lag, per location."""
    listings = read_table(spark, data_dir, "vehicle_listings")
    return compute_freshness(listings, read_table(spark, data_dir, "weather_hourly"))
