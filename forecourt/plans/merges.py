"""Merge backlogs of typed, unvalidated records, keeping the latest per key in load order."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.timestamps import as_utc
from forecourt.functions.vehicles import is_complete_listing
from forecourt.operators.joins import upsert_rows
from forecourt.operators.ranking import latest_per_key
from forecourt.plans.models import build_fact, stage_listings, stage_weather
from forecourt.schemas import (
    HOUR_KEY,
    LISTING_KEY,
    LISTING_LOAD_ORDER,
    LISTING_UPDATES,
    WEATHER_LOAD_ORDER,
    WEATHER_UPDATES,
)
from forecourt.session import run_concurrently
from forecourt.sources.datasets import read_table
from forecourt.sources.tables import KeyedTable
from forecourt.sources.warehouse import Warehouse

DEFAULT_AS_OF_TS = datetime(2026, 3, 31, 12, tzinfo=UTC)


def get_latest_listings(updates_df: DataFrame) -> DataFrame:
    """Return the latest complete record for each listing id."""
    return latest_per_key(
        updates_df.filter(is_complete_listing()), LISTING_KEY, LISTING_LOAD_ORDER
    )


def get_latest_readings(updates_df: DataFrame) -> DataFrame:
    """Return the latest reading for each location and timestamp, even if its measures are null."""
    return latest_per_key(
        updates_df.filter("ts_hour IS NOT NULL"), HOUR_KEY, WEATHER_LOAD_ORDER
    )


def rejected_listings(warehouse: Warehouse) -> KeyedTable:
    """Return the quarantine table for listing records that merges rejected for a null column."""
    return warehouse.table(
        "set_aside/listing_updates", LISTING_UPDATES, LISTING_LOAD_ORDER
    )


def rejected_readings(warehouse: Warehouse) -> KeyedTable:
    """Return the quarantine table for readings that merges rejected for a null timestamp."""
    keys = ["location", *WEATHER_LOAD_ORDER]
    return warehouse.table("set_aside/weather_updates", WEATHER_UPDATES, keys)


def _merge(
    table: KeyedTable,
    latest_df: DataFrame,
    quarantine: KeyedTable,
    rejected_df: DataFrame,
) -> None:
    version, _ = run_concurrently(
        table.spark,
        lambda: table.stage(latest_df.withColumnRenamed("run_ts", "ingested_at")),
        lambda: quarantine.upsert(rejected_df.distinct()),
    )
    table.publish(version)


def merge_listing_updates(warehouse: Warehouse, updates_df: DataFrame) -> None:
    """Upsert the latest records into the raw listings table and quarantine incomplete ones.

    The merge is idempotent.
    """
    rejected_df = updates_df.filter(~is_complete_listing())
    _merge(
        warehouse.listings,
        get_latest_listings(updates_df),
        rejected_listings(warehouse),
        rejected_df,
    )


def merge_weather_updates(warehouse: Warehouse, updates_df: DataFrame) -> None:
    """Upsert the latest readings into the raw weather table and quarantine any with no timestamp.

    The merge is idempotent.
    """
    rejected_df = updates_df.filter("ts_hour IS NULL")
    _merge(
        warehouse.weather,
        get_latest_readings(updates_df),
        rejected_readings(warehouse),
        rejected_df,
    )


def fact_as_of(
    listings_df: DataFrame,
    weather_df: DataFrame,
    listing_updates_df: DataFrame,
    weather_updates_df: DataFrame,
    as_of_ts: datetime,
) -> DataFrame:
    """Build the fact table from the base tables and the updates loaded at or before `as_of_ts`."""
    as_of_filter = F.col("run_ts") <= F.lit(as_utc(as_of_ts))
    new_listings_df = stage_listings(
        get_latest_listings(listing_updates_df.filter(as_of_filter))
    )
    new_weather_df = stage_weather(
        get_latest_readings(weather_updates_df.filter(as_of_filter))
    )
    return build_fact(
        upsert_rows(stage_listings(listings_df), new_listings_df, LISTING_KEY),
        upsert_rows(stage_weather(weather_df), new_weather_df, HOUR_KEY),
    ).drop("price_sum_sek")


def upsert_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the listing backlog, keeping the latest record per id, and return the table."""
    warehouse = Warehouse.starting_from(spark, data_dir)
    merge_listing_updates(warehouse, read_table(spark, data_dir, "listing_updates"))
    return warehouse.listings.read()


def upsert_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping fetches, keeping the latest forecasts, and return the table."""
    warehouse = Warehouse.starting_from(spark, data_dir)
    merge_weather_updates(warehouse, read_table(spark, data_dir, "weather_updates"))
    return warehouse.weather.read()


def fact_as_of_run(
    spark: SparkSession, data_dir: str, as_of_ts: datetime = DEFAULT_AS_OF_TS
) -> DataFrame:
    """Return the fact table as of `as_of_ts`, to audit a past report or roll back bad loads."""
    table_names = [
        "vehicle_listings",
        "weather_hourly",
        "listing_updates",
        "weather_updates",
    ]
    return fact_as_of(
        *(read_table(spark, data_dir, name) for name in table_names), as_of_ts
    )
