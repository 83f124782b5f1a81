"""Dashboard queries: the fact feed, location filter options, latest rows and price chart."""

from collections.abc import Sequence
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators.ordering import with_row_number
from forecourt.plans.models import (
    fact_listings_weather_hourly,
    read_hourly_totals,
    rebuild_fact,
)
from forecourt.schemas import DASHBOARD_COLUMNS, DOUBLE, TIMESTAMP, TEXT, build_schema
from forecourt.sources.datasets import read_table
from forecourt.sources.warehouse import Warehouse

LATEST_ROWS_LIMIT = 30
# Default location selections for the dataset reports.
LATEST_ROWS_LOCATIONS = ("Alvermo", "Kelvhamn", "Nowhere")
CHART_LOCATIONS = ("Alvermo", "Brintuna", "Kelvhamn")

# The JSON reader parses an integer timestamp as Unix epoch seconds.
_HOUR_AS_JSON = """concat('{"ts_hour":', unix_seconds(ts_hour), ',',
    substring(to_json(map_from_entries(cells)), 2))"""

# Location names, matched exactly. `None` selects all locations; an empty sequence selects none.
LocationSelection = Sequence[str] | None


def _newest_first() -> list[Column]:
    return [F.desc("ts_hour"), F.asc("location")]


def filter_by_locations(
    fact: DataFrame, locations: LocationSelection = None
) -> DataFrame:
    """Filter to the selected locations. The predicate is pushed down to the source scans."""
    location = F.col("location")
    return fact.filter(
        location.isNotNull() if locations is None else location.isin(list(locations))
    )


def location_choices(fact: DataFrame) -> DataFrame:
    """Return the distinct locations, numbered in code point order."""
    return with_row_number(
        filter_by_locations(fact).select("location").distinct(), ["location"]
    )


def build_fact_feed(fact: DataFrame) -> DataFrame:
    """Return all fact rows, numbered by hour descending, then location ascending."""
    return with_row_number(fact.select(*DASHBOARD_COLUMNS), _newest_first())


def latest_rows(
    fact: DataFrame, locations: LocationSelection = None, count: int = LATEST_ROWS_LIMIT
) -> DataFrame:
    """Return the first `count` rows of `build_fact_feed` for `locations`, without a full sort."""
    latest = filter_by_locations(fact, locations).orderBy(*_newest_first()).limit(count)
    row_no = (
        "CAST(row_number() OVER (ORDER BY ts_hour DESC, location) AS BIGINT) AS row_no"
    )
    return latest.selectExpr(row_no, *DASHBOARD_COLUMNS)


def _chart_points(fact: DataFrame, locations: LocationSelection) -> DataFrame:
    return (
        filter_by_locations(fact, locations)
        .select("ts_hour", "location", "avg_price_sek")
        .dropna()
    )


def _column_names(locations: Sequence[str]) -> list[str]:
    """Map locations to unique column names, adding a numeric suffix on collision.

    Names are compared case-insensitively because Spark resolves columns that way.
    """
    names, used_names = [], {"ts_hour"}
    for location in locations:
        name, suffix = location, 1
        while not name or name.casefold() in used_names:
            suffix += 1
            name = f"{location} ({suffix})"
        used_names.add(name.casefold())
        names.append(name)
    return names


def price_pivot(fact: DataFrame, locations: Sequence[str]) -> DataFrame:
    """Pivot mean prices for a small set of `locations` into one column each, sorted by hour."""
    locations = list(dict.fromkeys(locations))
    grouped_by_hour = _chart_points(fact, locations).groupBy("ts_hour")
    pivoted = grouped_by_hour.pivot("location", locations).agg(F.avg("avg_price_sek"))
    return pivoted.toDF("ts_hour", *_column_names(locations)).orderBy("ts_hour")


def _wide_pivot(points: DataFrame, locations: list[str]) -> DataFrame:
    """Compute `price_pivot` for thousands of locations, where Spark's built-in pivot is very slow.

    Each hour has at most one point per location, so the column count bounds its collected list.
    Each list is serialized to one JSON line, which Spark's reader expands into one wide row.
    """
    column_names = _column_names(locations)
    column_lookup = points.sparkSession.createDataFrame(
        pa.table({"location": locations, "name": column_names}),
        build_schema(location=TEXT, name=TEXT),
    )
    hourly_prices = (
        points.repartitionByRange("ts_hour")
        .join(F.broadcast(column_lookup), "location")
        .groupBy("ts_hour")
        .agg(F.collect_list(F.struct("name", "avg_price_sek")).alias("cells"))
        .sortWithinPartitions("ts_hour")
    )
    return points.sparkSession.read.json(
        hourly_prices.selectExpr(_HOUR_AS_JSON).rdd.map(itemgetter(0)),
        build_schema(ts_hour=TIMESTAMP, **dict.fromkeys(column_names, DOUBLE)),
        mode="FAILFAST",
        # The reader reserves a column name for corrupt records. An empty one matches no location column.
        columnNameOfCorruptRecord="",
    )


def price_chart(fact: DataFrame, locations: LocationSelection = None) -> DataFrame:
    """Return the `price_pivot` of all selected locations that have prices, in code point order.

    Each location becomes a column. Use `price_points` if the schema would be too wide.
    """
    points = _chart_points(fact, locations)
    priced_locations = points.select("location").distinct().toArrow()["location"]
    return _wide_pivot(points, sorted(priced_locations.to_pylist()))


def price_points(fact: DataFrame, locations: LocationSelection = None) -> DataFrame:
    """Return `price_chart` in long format: sorted (`ts_hour`, `location`, `avg_price_sek`) rows."""
    return _chart_points(fact, locations).orderBy("ts_hour", "location")


def dashboard_fact_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the stored fact table and return all its rows, numbered latest hour first."""
    warehouse = Warehouse.starting_from(spark, data_dir)
    rebuild_fact(warehouse)
    return build_fact_feed(warehouse.fact.read())


def dashboard_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered location filter options: every location with listings."""
    return location_choices(read_table(spark, data_dir, "vehicle_listings"))


def filter_locations(
    spark: SparkSession, data_dir: str, locations: LocationSelection = CHART_LOCATIONS
) -> DataFrame:
    """Return the fact rows for the selected locations."""
    return filter_by_locations(fact_listings_weather_hourly(spark, data_dir), locations)


def dashboard_latest_rows(
    spark: SparkSession,
    data_dir: str,
    locations: LocationSelection = LATEST_ROWS_LOCATIONS,
) -> DataFrame:
    """Return the 30 latest fact rows across the selected locations."""
    return latest_rows(fact_listings_weather_hourly(spark, data_dir), locations)


def dashboard_price_pivot(
    spark: SparkSession, data_dir: str, locations: Sequence[str] = CHART_LOCATIONS
) -> DataFrame:
    """Pivot hourly mean prices into one column per selected location, with lowercase names."""
    pivoted = price_pivot(read_hourly_totals(spark, data_dir), locations)
    return pivoted.toDF(*map(str.lower, pivoted.columns))


def dashboard_price_pivot_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default chart data: hourly mean prices with one column for every location."""
    return price_chart(read_hourly_totals(spark, data_dir))
