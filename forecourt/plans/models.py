"""Two staging views over the raw tables, their data quality checks, and the hourly fact table.

The fact table holds the listing count, average price and weather measures for each location
and hour.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.numbers import mean_from_total
from forecourt.functions.timestamps import utc_hour_sql
from forecourt.operators.checks import Check, run_checks
from forecourt.operators.sizing import never_broadcast
from forecourt.schemas import AMOUNT, HOUR_KEY, READING
from forecourt.session import run_concurrently
from forecourt.sources.datasets import read_table
from forecourt.sources.tables import KeyedTable
from forecourt.sources.warehouse import RawTableVersions, Warehouse

STAGED_LISTINGS = "stg_vehicle_listings"
STAGED_WEATHER = "stg_weather_hourly"

STAGING_CHECKS = [
    Check(STAGED_LISTINGS, "listing_id", "not_null"),
    Check(STAGED_LISTINGS, "listing_id", "unique"),
    Check(STAGED_WEATHER, "location", "not_null"),
    Check(STAGED_WEATHER, "ts_hour", "not_null"),
]

_STAGED_LISTING_COLUMNS = [
    "listing_id",
    f"{utc_hour_sql('listing_ts')} AS ts_hour",
    "location",
    "make",
    "model",
    "vehicle_year",
    f"CAST(price_sek AS {AMOUNT.simpleString()}) AS price_sek",
    f"CAST(mileage_km AS {AMOUNT.simpleString()}) AS mileage_km",
]
_STAGED_WEATHER_COLUMNS = [
    *HOUR_KEY,
    *(
        f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
        for field in READING
    ),
]


def stage_listings(listings_df: DataFrame) -> DataFrame:
    """Truncate listing timestamps to the UTC hour and drop the audit columns."""
    return listings_df.selectExpr(*_STAGED_LISTING_COLUMNS)


def stage_weather(weather_df: DataFrame) -> DataFrame:
    """Select each reading's key and typed measures. Timestamps are not truncated to the hour."""
    return weather_df.selectExpr(*_STAGED_WEATHER_COLUMNS)


def hourly_totals(staged_listings_df: DataFrame) -> DataFrame:
    """Aggregate listings by location and hour into a count, exact price sum and average price."""
    totals_df = staged_listings_df.groupBy(*HOUR_KEY).agg(
        F.expr("count(*) AS listings_cnt"), F.expr("sum(price_sek) AS price_sum_sek")
    )
    return totals_df.withColumn(
        "avg_price_sek", mean_from_total("price_sum_sek", "listings_cnt")
    )


def build_fact(
    staged_listings_df: DataFrame, staged_weather_df: DataFrame
) -> DataFrame:
    """Left join the hourly totals to the weather, leaving measures null for unmatched hours.

    Aggregating first reduces a skewed location to one row per hour before any shuffle, makes
    both sides unique on the join key, and lets the join reuse the aggregation's partitioning.
    """
    return hourly_totals(staged_listings_df).join(
        never_broadcast(staged_weather_df), HOUR_KEY, "left"
    )


def register_tables_and_views(warehouse: Warehouse) -> None:
    """Register the raw tables, staging views and fact table in the catalog for all sessions.

    The views reference the raw tables by name, so they reflect later loads without republishing.
    """
    warehouse.publish_tables()
    for view_name, columns, table in (
        (STAGED_LISTINGS, _STAGED_LISTING_COLUMNS, warehouse.listings),
        (STAGED_WEATHER, _STAGED_WEATHER_COLUMNS, warehouse.weather),
    ):
        warehouse.publish_view(
            view_name, f"SELECT {', '.join(columns)} FROM {table.view}"
        )


def read_staged_at_versions(
    warehouse: Warehouse, versions: RawTableVersions
) -> tuple[DataFrame, DataFrame]:
    """Read both staging models at the given raw table versions, isolated from concurrent loads."""
    return (
        stage_listings(warehouse.listings.read(versions.listings_version)),
        stage_weather(warehouse.weather.read(versions.weather_version)),
    )


def _build_time_sorted_fact(
    staged_listings_df: DataFrame, staged_weather_df: DataFrame
) -> DataFrame:
    """Build the fact table sorted by time within partitions, so date-range scans can skip data."""
    return build_fact(staged_listings_df, staged_weather_df).sortWithinPartitions(
        "ts_hour"
    )


@dataclass(frozen=True)
class ModelBuild:
    """Results of the staging checks. The fact table is published only if all of them pass."""

    checks: DataFrame
    failed_checks: list[dict]

    @property
    def passed(self) -> bool:
        """Whether all checks passed."""
        return not self.failed_checks


def run_staging_checks(
    staged_listings_df: DataFrame, staged_weather_df: DataFrame
) -> ModelBuild:
    """Run the data quality checks on both staging models."""
    models = {STAGED_LISTINGS: staged_listings_df, STAGED_WEATHER: staged_weather_df}
    check_results = run_checks(models, STAGING_CHECKS).toArrow()
    failed_checks = [
        check for check in check_results.to_pylist() if not check["passed"]
    ]
    return ModelBuild(
        staged_listings_df.sparkSession.createDataFrame(check_results), failed_checks
    )


def rebuild_fact_if_valid(
    fact_table: KeyedTable, staged_listings_df: DataFrame, staged_weather_df: DataFrame
) -> ModelBuild:
    """Overwrite the fact table if all staging checks pass; otherwise leave it unchanged."""
    build_result = run_staging_checks(staged_listings_df, staged_weather_df)
    if build_result.passed:
        # These rows aren't tied to raw table versions, so they can't be updated incrementally.
        fact_table.replace(
            _build_time_sorted_fact(staged_listings_df, staged_weather_df),
            RawTableVersions()._asdict(),
        )
    return build_result


def rebuild_models(warehouse: Warehouse) -> ModelBuild:
    """Publish and validate the views and fully rebuild the fact table, without loading new data.

    Checks rarely fail, so the fact table is written concurrently with them. The new version is
    published only after all checks pass.
    """
    raw_versions = warehouse.raw_versions()
    staged_dfs = read_staged_at_versions(warehouse, raw_versions)
    _, build_result, fact_version = run_concurrently(
        warehouse.spark,
        lambda: register_tables_and_views(warehouse),
        lambda: run_staging_checks(*staged_dfs),
        lambda: warehouse.fact.stage_replacement(_build_time_sorted_fact(*staged_dfs)),
    )
    if build_result.passed:
        warehouse.fact.publish(fact_version.noting(raw_versions._asdict()))
    return build_result


def rebuild_fact(warehouse: Warehouse) -> None:
    """Fully rebuild the fact table directly from the raw tables, skipping views and checks."""
    raw_versions = warehouse.raw_versions()
    warehouse.fact.replace(
        _build_time_sorted_fact(*read_staged_at_versions(warehouse, raw_versions)),
        raw_versions._asdict(),
    )


def read_staged_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read a dataset's listings and weather and apply the staging transformations."""
    return (
        stage_listings(read_table(spark, data_dir, "vehicle_listings")),
        stage_weather(read_table(spark, data_dir, "weather_hourly")),
    )


def read_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a dataset's listings and compute their `hourly_totals`."""
    return hourly_totals(
        stage_listings(read_table(spark, data_dir, "vehicle_listings"))
    )


def _published(warehouse: Warehouse, view_name: str) -> DataFrame:
    register_tables_and_views(warehouse)
    return warehouse.spark.table(warehouse.name_of(view_name))


def stg_vehicle_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the listings staging view, with hourly timestamps and no audit columns."""
    return _published(Warehouse.starting_from(spark, data_dir), STAGED_LISTINGS)


def stg_weather_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the weather staging view, with four measures per location and hour."""
    return _published(Warehouse.starting_from(spark, data_dir), STAGED_WEATHER)


def listings_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings and average their prices per location and hour."""
    return read_hourly_totals(spark, data_dir).drop("price_sum_sek")


def fact_listings_weather_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join hourly listing counts and average prices to the weather, without writing the result."""
    return build_fact(*read_staged_tables(spark, data_dir)).drop("price_sum_sek")


def refresh_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw tables, rebuild the fact table and return its published rows."""
    warehouse = Warehouse.starting_from(spark, data_dir)
    build_result = rebuild_models(warehouse)
    if not build_result.passed:
        raise ValueError(
            f"The fact was not built. Failed checks: {build_result.failed_checks}"
        )
    return warehouse.fact.read()
