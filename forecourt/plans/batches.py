"""Upsert batches of typed rows, rejecting an entire batch if it violates table constraints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators.joins import join_per_group
from forecourt.operators.ranking import latest_per_key
from forecourt.session import run_concurrently, materialize
from forecourt.sources.datasets import read_table
from forecourt.sources.tables import KeyedTable
from forecourt.sources.warehouse import (
    LOAD_ORDER_COLUMN,
    Warehouse,
    build_latest_run_metadata,
    with_ingestion_metadata,
)

_BATCH_KEY = ["run_ts", "batch_name"]


def upsert_batches(
    table: KeyedTable, df: DataFrame, batch_col: str, position_col: str
) -> DataFrame:
    """Upsert the batches that satisfy the table's constraints and return a report on every batch.

    A batch is identified by `run_ts` and `batch_col`, and `position_col` numbers its rows. Exact
    duplicates count once. Batches are applied in that order and committed together. The report
    has each batch's `KeyedTable.breaches`, whether it was `accepted`, and `rows_current`, the
    number of stored rows last written by that batch.
    """
    df = materialize(df.withColumn("batch_name", F.col(batch_col)).distinct())
    violations = table.breaches(
        with_ingestion_metadata(df, [*_BATCH_KEY, position_col]), _BATCH_KEY
    )
    batch_results = materialize(
        violations.withColumn("accepted", F.expr("null_rows + repeated_keys = 0"))
    )
    accepted = batch_results.filter("accepted").select(*_BATCH_KEY)
    if (
        latest_run_micros := accepted.selectExpr("unix_micros(max(run_ts))").first()[0]
    ) is not None:
        latest_records = latest_per_key(
            join_per_group(df, accepted, _BATCH_KEY, position_col),
            table.keys,
            _BATCH_KEY,
        )
        table.upsert(
            with_ingestion_metadata(latest_records, [*_BATCH_KEY, position_col]),
            build_latest_run_metadata(table, latest_run_micros),
        )
    loaded_rows = table.read(internal=True).filter(f"{LOAD_ORDER_COLUMN} IS NOT NULL")
    by_batch = loaded_rows.groupBy(
        f"{LOAD_ORDER_COLUMN}.run_ts",
        F.col(f"{LOAD_ORDER_COLUMN}.source").alias("batch_name"),
    )
    return batch_results.join(by_batch.count(), _BATCH_KEY, "left").selectExpr(
        *batch_results.columns, "coalesce(count, 0) AS rows_current"
    )


def enforce_table_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the raw tables and upsert each batch that meets their key and not-null constraints."""
    warehouse = Warehouse.starting_from(spark, data_dir, verify=True)

    def upsert_feed(
        table: KeyedTable, table_name: str, feed: str, *batch_columns: str
    ) -> DataFrame:
        report = upsert_batches(
            table, read_table(spark, data_dir, feed), *batch_columns
        )
        return report.select(F.lit(table_name).alias("table_name"), "*")

    listing_args = (
        warehouse.listings,
        "vehicle_listings",
        "listing_updates",
        "source_file",
        "line_no",
    )
    weather_args = (
        warehouse.weather,
        "weather_hourly",
        "weather_updates",
        "location",
        "entry_no",
    )
    listing_report, weather_report = run_concurrently(
        spark, lambda: upsert_feed(*listing_args), lambda: upsert_feed(*weather_args)
    )
    return listing_report.union(weather_report)
