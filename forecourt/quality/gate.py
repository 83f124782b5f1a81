"""Run the staging checks on pending updates and report the failing records."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators.checks import null_rows, repeated_values
from forecourt.plans.models import (
    STAGED_LISTINGS,
    STAGED_WEATHER,
    STAGING_CHECKS,
    rebuild_fact_if_valid,
    stage_listings,
    stage_weather,
)
from forecourt.schemas import LISTING_ATTRIBUTES, MEASURES, WEATHER_LOAD_ORDER
from forecourt.session import new_scratch_path
from forecourt.sources.datasets import read_table
from forecourt.sources.warehouse import open_fact_table

# The update table for each staging model, and the source names of columns renamed in staging.
_UPDATE_TABLES = {STAGED_LISTINGS: "listing_updates", STAGED_WEATHER: "weather_updates"}
_SOURCE_COLUMNS = {(STAGED_LISTINGS, "ts_hour"): "listing_ts"}


def find_duplicate_ids(updates: DataFrame) -> DataFrame:
    """Return duplicate ids. `n_variants` is 1 for exact duplicates and higher for conflicts."""
    return (
        updates.filter("listing_id IS NOT NULL")
        .groupBy("listing_id")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count(DISTINCT run_ts, source_file) AS n_files"),
            F.expr(
                f"count(DISTINCT struct({', '.join(LISTING_ATTRIBUTES)})) AS n_variants"
            ),
        )
        .filter("n_rows > 1")
    )


def quality_gate(
    spark: SparkSession, data_dir: str, fact_location: str | None = None
) -> DataFrame:
    """Run the four staging checks on pending updates and return each check's failure count.

    The fact table at `fact_location` is rebuilt from the updates only if all four pass.
    """
    return rebuild_fact_if_valid(
        open_fact_table(spark, fact_location or new_scratch_path(spark, "fact")),
        stage_listings(read_table(spark, data_dir, "listing_updates")),
        stage_weather(read_table(spark, data_dir, "weather_updates")),
    ).checks


def check_not_null(
    spark: SparkSession,
    data_dir: str,
    model: str = STAGED_LISTINGS,
    column: str = "listing_id",
) -> DataFrame:
    """Return pending updates whose staged `column` would be null, with their load metadata."""
    updates = read_table(spark, data_dir, _UPDATE_TABLES[model])
    return null_rows(updates, _SOURCE_COLUMNS.get((model, column), column))


def weather_check_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings that fail each weather not-null check, with their row counts."""
    failures = (
        check_not_null(spark, data_dir, model, column).withColumn(
            "column_name", F.lit(column)
        )
        for model, column, rule in STAGING_CHECKS
        if (model, rule) == (STAGED_WEATHER, "not_null")
    )
    reading_columns = ["location", *WEATHER_LOAD_ORDER, "ts_hour", *MEASURES]
    by_reading = reduce(DataFrame.union, failures).groupBy(
        "column_name", *reading_columns
    )
    return by_reading.agg(F.expr("count(*) AS n_rows"))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate listing ids in the pending updates, with their row counts."""
    return repeated_values(read_table(spark, data_dir, "listing_updates"), "listing_id")


def repeated_listing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate ids in pending updates, distinguishing exact duplicates from conflicts."""
    return find_duplicate_ids(read_table(spark, data_dir, "listing_updates"))
