"""Time series for charts, built on the hourly totals.

Each location has at most one row per hour regardless of listing volume, which bounds the size of
every window partition in this module.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.functions.numbers import mean_from_total, rounded_mean_from_total
from forecourt.functions.timestamps import (
    hour_number,
    hour_of_week,
    hour_start,
    utc_date,
)
from forecourt.plans.models import read_hourly_totals
from forecourt.schemas import HOUR_KEY
from forecourt.sources.datasets import read_table

_HOURS_PER_DAY = 24
_HOURS_PER_WEEK = 168


def daily_rollup(totals: DataFrame, weather: DataFrame) -> DataFrame:
    """Aggregate listings and weather for each location and UTC day that has listings.

    The mean price is weighted by listing count. Weather aggregates cover the whole day, including
    hours without listings.
    """
    utc_day = utc_date("ts_hour").alias("utc_day")
    daily_listings = totals.groupBy("location", utc_day).agg(
        F.expr("sum(listings_cnt) AS listings_cnt"),
        F.expr("count(*) AS active_hours"),
        mean_from_total("sum(price_sum_sek)", "sum(listings_cnt)").alias(
            "avg_price_sek"
        ),
    )
    daily_weather = weather.groupBy("location", utc_day).agg(
        F.expr("count(*) AS weather_rows"),
        F.expr("min(temperature_2m) AS min_temperature"),
        F.expr("max(temperature_2m) AS max_temperature"),
        F.expr("max(wind_speed_10m) AS max_wind"),
        F.expr("CAST(sum(precipitation) AS DOUBLE) AS total_precipitation"),
    )
    return daily_listings.join(daily_weather, ["location", "utc_day"], "left").fillna(
        0, ["weather_rows"]
    )


def fill_hourly_gaps(totals: DataFrame) -> DataFrame:
    """Return a row for every hour from each location's first hour to its last.

    Hours without listings get a count of 0 and a forward-filled price that is `hours_stale` hours old.
    """
    next_hour = "lead(hour) OVER (PARTITION BY location ORDER BY hour)"
    return (
        totals.withColumn("hour", hour_number("ts_hour"))
        .selectExpr("*", f"coalesce({next_hour} - hour - 1, 0) AS idle_hours")
        .selectExpr("*", "explode(sequence(0L, idle_hours)) AS hours_stale")
        .select(
            "location",
            hour_start("hour + hours_stale").alias("ts_hour"),
            F.expr("if(hours_stale = 0, listings_cnt, 0) AS listings_cnt"),
            "avg_price_sek",
            "hours_stale",
        )
    )


def rolling_24h_stats(totals: DataFrame) -> DataFrame:
    """Compute the count and mean price over a trailing 24-hour window and the same a week earlier."""

    def window_sum(column: str, lag_hours: int) -> str:
        frame = f"RANGE BETWEEN {lag_hours + _HOURS_PER_DAY - 1} PRECEDING AND {lag_hours} PRECEDING"
        return f"sum({column}) OVER (PARTITION BY location ORDER BY hour {frame})"

    def build_metrics(suffix: str, lag_hours: int) -> list:
        count = window_sum("listings_cnt", lag_hours)
        mean = mean_from_total(window_sum("price_sum_sek", lag_hours), count)
        return [
            F.expr(f"coalesce({count}, 0) AS cnt_{suffix}"),
            mean.alias(f"avg_price_{suffix}"),
        ]

    return totals.withColumn("hour", hour_number("ts_hour")).select(
        *HOUR_KEY,
        *build_metrics("24h", 0),
        *build_metrics("week_before", _HOURS_PER_WEEK),
    )


def daily_extremes(totals: DataFrame) -> DataFrame:
    """Return the first, last, lowest and highest price points per location and UTC day.

    Means are compared at six decimal places, and ties are broken by earliest hour.
    """
    day_window = (
        Window.partitionBy("location", "utc_day")
        .orderBy("ts_hour")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    hour_exprs_by_flag = {
        "is_first": "min(ts_hour)",
        "is_last": "max(ts_hour)",
        "is_low": "min(if(level = lowest, ts_hour, NULL))",
        "is_high": "min(if(level = highest, ts_hour, NULL))",
    }
    flag_columns = [
        F.expr(hour_expr).over(day_window).eqNullSafe(F.col("ts_hour")).alias(name)
        for name, hour_expr in hour_exprs_by_flag.items()
    ]
    return (
        totals.withColumn("utc_day", utc_date("ts_hour"))
        .withColumn("level", rounded_mean_from_total("price_sum_sek", "listings_cnt"))
        .withColumns(
            {
                "lowest": F.min("level").over(day_window),
                "highest": F.max("level").over(day_window),
            }
        )
        .select(*HOUR_KEY, "avg_price_sek", *flag_columns)
        .filter(" OR ".join(hour_exprs_by_flag))
    )


def weekly_profile(listings: DataFrame) -> DataFrame:
    """Aggregate each location's listings by UTC weekday (1 is Monday) and hour, with their share."""
    hour_of_week_stats = (
        listings.withColumn("hour", hour_number("listing_ts"))
        .groupBy("location", hour_of_week("hour").alias("slot"))
        .agg(
            F.expr("count(*) AS listings_cnt"),
            mean_from_total("sum(price_sek)", "count(*)").alias("avg_price_sek"),
        )
    )
    return hour_of_week_stats.selectExpr(
        "location",
        f"CAST(slot div {_HOURS_PER_DAY} + 1 AS INT) AS day_of_week",
        f"slot % {_HOURS_PER_DAY} AS hour_of_day",
        "listings_cnt",
        "listings_cnt / sum(listings_cnt) OVER (PARTITION BY location) AS share",
        "avg_price_sek",
    )


def fact_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate listings and weather per location and day, for charts over long periods."""
    weather = read_table(spark, data_dir, "weather_hourly")
    return daily_rollup(read_hourly_totals(spark, data_dir), weather)


def dense_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill each location's hours without listings with a zero count and the last known price."""
    return fill_hourly_gaps(read_hourly_totals(spark, data_dir))


def rolling_price_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rolling 24-hour mean price alongside that of the same window a week earlier."""
    return rolling_24h_stats(read_hourly_totals(spark, data_dir))


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the price chart to each location's daily first, last, lowest and highest points."""
    return daily_extremes(read_hourly_totals(spark, data_dir))


def hour_of_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each location's listings by hour of week, as a baseline for weather effects."""
    return weekly_profile(read_table(spark, data_dir, "vehicle_listings"))
