"""Set up a warehouse from scratch or by importing existing raw tables from a SQL database."""

from pyspark.sql import DataFrame

from forecourt.session import run_concurrently
from forecourt.sources.database import Database
from forecourt.sources.storage import get_table_path
from forecourt.sources.warehouse import Warehouse

DATABASE_LISTINGS = "raw.vehicle_listings"
DATABASE_WEATHER = "raw.weather_hourly"


def initialise(
    warehouse: Warehouse, locations_df: DataFrame, catalogue_df: DataFrame
) -> None:
    """Create the raw tables and the location and vehicle reference tables if they don't exist."""
    warehouse.create_raw_tables()
    for table_name, df in (
        ("weather_locations", locations_df),
        ("vehicle_catalogue", catalogue_df),
    ):
        df.write.parquet(get_table_path(warehouse.root, table_name), mode="ignore")


def import_raw_tables(
    warehouse: Warehouse,
    database: Database,
    listings_table: str = DATABASE_LISTINGS,
    weather_table: str = DATABASE_WEATHER,
) -> None:
    """Upsert a database's raw tables into the warehouse, preserving their audit columns.

    The source tables must be unique by key, which their primary keys guarantee. Each is read over
    parallel connections, partitioned by timestamp range.
    """
    spark = warehouse.spark
    listings_df = database.read_table(spark, listings_table, split_by="listing_ts")
    weather_df = database.read_table(spark, weather_table, split_by="ts_hour")
    run_concurrently(
        spark,
        lambda: warehouse.listings.upsert(listings_df),
        lambda: warehouse.weather.upsert(weather_df),
    )
