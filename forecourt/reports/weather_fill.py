"""Fact table variants that impute missing weather from earlier readings or nearby locations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.timestamps import DAY_MICROS, HOUR_MICROS, micros_between
from forecourt.operators.joins import as_of_join
from forecourt.operators.nearest import find_nearest_neighbours
from forecourt.operators.sizing import never_broadcast
from forecourt.plans.models import read_hourly_totals
from forecourt.schemas import HOUR_KEY, MEASURES
from forecourt.session import materialize
from forecourt.sources.datasets import read_table

MAX_AGE_HOURS = 6

_TOTALS_COLUMNS = [*HOUR_KEY, "listings_cnt", "avg_price_sek"]


def with_recent_weather(
    totals: DataFrame, weather: DataFrame, max_age_hours: int = MAX_AGE_HOURS
) -> DataFrame:
    """Join each hour to its location's latest reading that is at most `max_age_hours` old.

    The as-of join is bucketed by week so that no task processes a location's entire history.
    Each bucket also includes the readings from the preceding `max_age_hours`.
    """
    max_age_micros = max_age_hours * HOUR_MICROS
    week_expr, expiry_week_expr = (
        f"(unix_micros(ts_hour) + {offset_micros}) div {7 * DAY_MICROS}"
        for offset_micros in (0, max_age_micros)
    )
    readings = weather.selectExpr(
        "location",
        f"explode(sequence({week_expr}, {expiry_week_expr})) AS week",
        "ts_hour AS weather_ts",
        *MEASURES,
    )
    bucketed_totals = totals.selectExpr(*_TOTALS_COLUMNS, f"{week_expr} AS week")
    joined = as_of_join(
        bucketed_totals, readings, ["location", "week"], "ts_hour", "weather_ts"
    )
    is_recent = micros_between("weather_ts", "ts_hour") <= max_age_micros
    weather_columns = [
        F.when(is_recent, F.col(name)).alias(name) for name in ("weather_ts", *MEASURES)
    ]
    return joined.select(*_TOTALS_COLUMNS, *weather_columns)


def with_neighbour_weather(
    totals: DataFrame, weather: DataFrame, locations: DataFrame
) -> DataFrame:
    """Join each hour to its location's reading, falling back to the nearest configured neighbour.

    `weather_from` holds the reading's source location. Only the nearest neighbour is tried.
    """
    reading_struct = f"struct(location AS weather_from, {', '.join(MEASURES)})"
    readings = weather.selectExpr(
        "location AS source", "ts_hour", f"{reading_struct} AS taken"
    )
    weather_keys = weather.selectExpr(*HOUR_KEY, "location AS own")
    return (
        totals.join(never_broadcast(weather_keys), HOUR_KEY, "left")
        .join(materialize(find_nearest_neighbours(locations)), "location", "left")
        # Fall back to the location itself if it has no neighbour, to avoid skew from null join keys.
        .withColumn("source", F.coalesce("own", "neighbour", "location"))
        .join(never_broadcast(readings), ["source", "ts_hour"], "left")
        .select(*_TOTALS_COLUMNS, "taken.*")
    )


def fact_recent_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table, forward-filling missing weather readings for up to six hours."""
    weather = read_table(spark, data_dir, "weather_hourly")
    return with_recent_weather(read_hourly_totals(spark, data_dir), weather)


def fact_neighbour_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table, imputing missing weather from the nearest configured neighbour."""
    weather = read_table(spark, data_dir, "weather_hourly")
    locations = read_table(spark, data_dir, "weather_locations")
    return with_neighbour_weather(
        read_hourly_totals(spark, data_dir), weather, locations
    )
