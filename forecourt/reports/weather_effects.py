"""Reports on the relationship between listings and weather, and on forecast accuracy.

Unlike the fact table, these reports left-join listings onto weather, so they include hours
without listings.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.numbers import mean_from_total
from forecourt.functions.timestamps import (
    HOUR_MICROS,
    hour_number,
    hour_start,
    is_on_the_hour,
    micros_between,
)
from forecourt.operators.ranking import latest_per_key
from forecourt.plans.models import read_hourly_totals
from forecourt.schemas import CONTINUOUS_MEASURES, HOUR_KEY
from forecourt.sources.datasets import read_table

LEAD_STEP_HOURS = 6


def _join_weather_with_totals(totals: DataFrame, weather: DataFrame) -> DataFrame:
    """Left-join hourly totals onto on-the-hour readings, defaulting `listings_cnt` to 0."""
    joined = weather.filter(is_on_the_hour("ts_hour")).join(totals, HOUR_KEY, "left")
    return joined.fillna(0, ["listings_cnt"])


def _unpivot_measures(
    df: DataFrame, id_columns: list[str], value_column: str
) -> DataFrame:
    """Unpivot to one row per non-null continuous measure, with its name in `measure`."""
    return df.unpivot(id_columns, CONTINUOUS_MEASURES, "measure", value_column).filter(
        F.isnotnull(value_column)
    )


def aggregate_by_weather_code(totals: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute listing volume and mean price per weather code."""
    joined = _join_weather_with_totals(
        totals, weather.filter("weather_code IS NOT NULL")
    )
    return joined.groupBy("weather_code").agg(
        F.expr("count(*) AS n_hours"),
        F.expr("count_if(listings_cnt = 0) AS quiet_hours"),
        F.expr("sum(listings_cnt) AS listings_cnt"),
        F.expr("sum(listings_cnt) / count(*) AS listings_per_hour"),
        mean_from_total("sum(price_sum_sek)", "sum(listings_cnt)").alias(
            "avg_price_sek"
        ),
    )


def _correlation(x: str, y: str) -> Column:
    """Return the Pearson correlation, or null if either column is constant.

    Both columns must be null in the same rows.
    """
    # Compare min and max, because rounding error can give a constant column a nonzero variance.
    both_vary = " AND ".join(f"min({column}) < max({column})" for column in (x, y))
    corr_expr = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    return F.expr(f"if({both_vary}, {corr_expr}, NULL)")


def weather_correlations(totals: DataFrame, weather: DataFrame) -> DataFrame:
    """Correlate each weather measure with the hourly listing count and mean price, per location."""
    # Divide as decimals before casting, so that equal means produce identical doubles.
    hourly_prices = totals.selectExpr(
        *HOUR_KEY,
        "listings_cnt",
        "CAST(price_sum_sek / listings_cnt AS DOUBLE) AS price",
    )
    hourly_measures = _unpivot_measures(
        _join_weather_with_totals(hourly_prices, weather),
        hourly_prices.columns,
        "amount",
    ).selectExpr(
        "*",
        "CAST(amount AS DOUBLE) AS value",
        "if(listings_cnt > 0, value, NULL) AS listed_value",
    )
    return hourly_measures.groupBy("location", "measure").agg(
        F.expr("count(*) AS n_hours"),
        _correlation("value", "listings_cnt").alias("count_corr"),
        F.expr("count(listed_value) AS n_listed_hours"),
        _correlation("listed_value", "price").alias("price_corr"),
    )


def find_wet_spells(totals: DataFrame, weather: DataFrame) -> DataFrame:
    """Find runs of consecutive wet hours, with listing counts for each run and 24 hours earlier."""
    hour = hour_number("ts_hour").alias("hour")
    wet_hours = weather.filter(is_on_the_hour("ts_hour") & F.expr("precipitation > 0"))
    counts = totals.select("location", hour, "listings_cnt")
    previous_day_counts = counts.selectExpr(
        "location", "hour + 24 AS hour", "listings_cnt AS earlier_cnt"
    )
    # Gaps and islands: hour minus row number is constant within a run of consecutive hours.
    spell_id_expr = (
        "hour - row_number() OVER (PARTITION BY location ORDER BY hour) AS spell"
    )
    return (
        wet_hours.select("location", hour, "precipitation")
        .join(counts, ["location", "hour"], "left")
        .join(previous_day_counts, ["location", "hour"], "left")
        .selectExpr("*", spell_id_expr)
        .groupBy("location", "spell")
        .agg(
            hour_start("min(hour)").alias("start_ts"),
            hour_start("max(hour) + 1").alias("end_ts"),
            F.expr("count(*) AS n_hours"),
            F.expr("CAST(sum(precipitation) AS DOUBLE) AS total_precipitation"),
            F.expr("coalesce(sum(listings_cnt), 0) AS listings_cnt"),
            F.expr("coalesce(sum(earlier_cnt), 0) AS listings_day_before"),
        )
        .drop("spell")
    )


def compute_forecast_errors(weather_updates: DataFrame) -> DataFrame:
    """Aggregate forecast errors (forecast minus actual) by measure and lead time.

    An hour's actual value is its latest reading, provided it was fetched at or after that hour.
    """
    readings = latest_per_key(
        weather_updates.filter("ts_hour IS NOT NULL"),
        [*HOUR_KEY, "run_ts"],
        ["entry_no"],
    )
    latest_first_window = (
        f"OVER (PARTITION BY {', '.join(HOUR_KEY)} ORDER BY run_ts DESC)"
    )
    lead_step_micros = LEAD_STEP_HOURS * HOUR_MICROS
    errors = (
        readings.withColumn("lead", micros_between("run_ts", "ts_hour"))
        .selectExpr(
            f"lead div {lead_step_micros} * {LEAD_STEP_HOURS} AS lead_hours",
            f"lead > 0 AND first(lead) {latest_first_window} <= 0 AS has_outcome",
            *(
                f"{name} - first({name}) {latest_first_window} AS {name}"
                for name in CONTINUOUS_MEASURES
            ),
        )
        .filter("has_outcome")
    )
    return (
        _unpivot_measures(errors, ["lead_hours"], "error")
        .groupBy("measure", "lead_hours")
        .agg(
            F.expr("count(*) AS n_pairs"),
            mean_from_total("sum(error)", "count(*)").alias("bias"),
            mean_from_total("sum(abs(error))", "count(*)").alias("mean_abs_error"),
            F.expr("CAST(max(abs(error)) AS DOUBLE) AS max_abs_error"),
        )
    )


def _read_totals_and_weather(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_hourly_totals(spark, data_dir), read_table(
        spark, data_dir, "weather_hourly"
    )


def listings_by_weather_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare listing volume and price across weather codes, including hours without listings."""
    return aggregate_by_weather_code(*_read_totals_and_weather(spark, data_dir))


def listing_weather_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each location's hourly counts and prices with temperature, precipitation and wind."""
    return weather_correlations(*_read_totals_and_weather(spark, data_dir))


def precipitation_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of continuous precipitation and compare listing counts with the previous day."""
    return find_wet_spells(*_read_totals_and_weather(spark, data_dir))


def forecast_revision_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure forecast error by lead time against the values later reported for the same hour."""
    return compute_forecast_errors(read_table(spark, data_dir, "weather_updates"))
