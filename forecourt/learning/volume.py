"""Forecast each location's hourly listing count.

The expected count is the product of the location's baseline level, an hour-of-week factor and a
weather factor. The factors are pooled across locations, so small locations get the seasonality of
large ones and only their level is estimated separately.

Each past week is weighted by its share of all listings, so sparse early data doesn't bias the level
downwards, and the forecast week's volume is the listing-weighted mean of past weeks. Only hours
with listings or a weather reading have rows; exposure for the others is computed analytically.
"""

from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.timestamps import (
    hour_number,
    hour_of_week,
    hour_start,
    hours_since_epoch,
    is_on_the_hour,
)
from forecourt.learning.holdout import DEFAULT_CUTOFF
from forecourt.operators.joins import join_per_group
from forecourt.operators.sizing import never_broadcast
from forecourt.session import materialize, materialize_with_metrics
from forecourt.sources.datasets import read_table

WEEK_HOURS = 168

# Unknown, dry, dry with frost, light precipitation and heavier precipitation.
_N_WEATHER_CONDITIONS = 5
_WEATHER_CONDITION_SQL = """CASE
    WHEN precipitation IS NULL THEN 0
    WHEN precipitation <= 0 THEN if(temperature_2m < 0, 2, 1)
    ELSE if(precipitation < 1, 3, 4)
END"""
# Pseudocount added to the observed and expected totals to shrink each factor towards 1.
_PRIOR_LISTINGS = 20
_N_ITERATIONS = 5


def _history(listings: DataFrame, locations: DataFrame, start: int) -> DataFrame:
    """Count listings per configured location and hour before `start`, omitting empty hours."""
    counts = listings.groupBy(
        "location", hour_number("listing_ts").alias("hour")
    ).count()
    return counts.filter(f"hour < {start}").join(locations, "location", "left_semi")


def _fit_shared_factors(
    observed_df: DataFrame, exposure_df: DataFrame, n_listings: int
) -> tuple[np.ndarray, ...]:
    """Fit the hour-of-week and weather factors by iterative proportional fitting.

    The contingency table has one cell per hour-of-week slot and weather condition. The baseline
    spreads listings evenly over slots, and assigns any part without a reading to unknown weather.
    """

    def collect_crosstab(hourly_df: DataFrame, value_sql: str) -> np.ndarray:
        table = np.zeros((WEEK_HOURS, _N_WEATHER_CONDITIONS))
        keys = [hour_of_week("hour"), "condition"]
        for slot, condition, total in (
            hourly_df.groupBy(*keys).agg(F.expr(f"sum({value_sql})")).collect()
        ):
            table[slot, condition or 0] += total
        return table

    observed = collect_crosstab(observed_df, "count")
    baseline = collect_crosstab(exposure_df, "place_count * week_share")
    baseline[:, 0] = n_listings / WEEK_HOURS - baseline[:, 1:].sum(axis=1)

    def smoothed_ratio(expected: np.ndarray, axis: int) -> np.ndarray:
        totals = (
            table.sum(axis, keepdims=True) + _PRIOR_LISTINGS
            for table in (observed, expected)
        )
        return np.divide(*totals)

    weather_factors = 1.0
    for _ in range(_N_ITERATIONS):
        hour_factors = smoothed_ratio(baseline * weather_factors, axis=1)
        weather_factors = smoothed_ratio(baseline * hour_factors, axis=0)
    return hour_factors.ravel(), weather_factors.ravel()


def _lookup_factor(factors: np.ndarray, index: Column | str) -> Column:
    return F.get(
        F.expr(f"array({', '.join(f'{factor}D' for factor in factors)})"), index
    )


def forecast_volume(
    listings: DataFrame, weather: DataFrame, locations: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return `forecast_cnt` and `actual_cnt` per location and hour for the week from `cutoff`.

    The forecast is trained on all listings before the hour of `cutoff`, and on no later ones.
    """
    start = hours_since_epoch(cutoff)
    join_keys = ["location", "hour"]
    week = F.expr(f"({start} - 1 - hour) div {WEEK_HOURS}").alias("week")
    readings = weather.filter(is_on_the_hour("ts_hour")).select(
        "location",
        hour_number("ts_hour").alias("hour"),
        F.expr(f"{_WEATHER_CONDITION_SQL} AS condition"),
    )
    history = materialize(_history(listings, locations, start))
    totals = history.groupBy("location").agg(F.sum("count").alias("place_count"))
    weekly_counts, metrics = materialize_with_metrics(
        history.groupBy(week).agg(F.sum("count").alias("n")),
        n_listings="coalesce(sum(n), 0)",
        usual_share=f"coalesce(sum(pow(n, 2)) / pow(sum(n), 2) / {WEEK_HOURS}, 0)",
    )
    shares = weekly_counts.selectExpr(
        "week", f"n / {metrics['n_listings'] * WEEK_HOURS} AS week_share"
    )
    past_readings = readings.filter(f"hour < {start}").select("*", week)
    exposure_df = join_per_group(past_readings, shares, ["week"], "location").join(
        totals, "location"
    )
    observed_df = history.join(never_broadcast(past_readings), join_keys, "left")
    hour_factors, weather_factors = _fit_shared_factors(
        observed_df, exposure_df, metrics["n_listings"]
    )

    hour_factor = _lookup_factor(hour_factors, hour_of_week("hour"))
    weather_adjustment = (
        hour_factor
        * _lookup_factor(weather_factors - weather_factors[0], "condition")
        * F.col("week_share")
    )
    exposure = F.expr("coalesce(surplus, 0)") + float(
        hour_factors.mean() * weather_factors[0]
    )
    levels = totals.join(
        exposure_df.groupBy("location").agg(F.sum(weather_adjustment).alias("surplus")),
        "location",
        "left",
    ).select(
        "location",
        (F.col("place_count") / exposure * metrics["usual_share"]).alias("level"),
    )

    in_horizon = f"hour >= {start} AND hour < {start + WEEK_HOURS}"
    actuals = listings.groupBy(
        "location", hour_number("listing_ts").alias("hour")
    ).count()
    factor = hour_factor * _lookup_factor(
        weather_factors, F.expr("coalesce(condition, 0)")
    )
    return (
        locations.selectExpr(
            "location", f"explode(sequence({start}L, {start + WEEK_HOURS - 1})) hour"
        )
        .join(actuals.filter(in_horizon), join_keys, "left")
        .join(never_broadcast(readings.filter(in_horizon)), join_keys, "left")
        .join(levels, "location", "left")
        .select(
            "location",
            hour_start("hour").alias("ts_hour"),
            F.expr("coalesce(count, 0) AS actual_cnt"),
            (F.expr("coalesce(level, 0)") * factor).alias("forecast_cnt"),
        )
    )


def listing_volume_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Forecast each configured location's hourly listing count for one week."""
    tables = ["vehicle_listings", "weather_hourly", "weather_locations"]
    return forecast_volume(
        *(read_table(spark, data_dir, name) for name in tables), cutoff
    )
