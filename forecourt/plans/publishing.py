"""Show what other sessions read through the catalog while a warehouse is loaded and rebuilt."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from forecourt.plans.merges import merge_listing_updates, merge_weather_updates
from forecourt.plans.models import STAGED_LISTINGS, STAGED_WEATHER, rebuild_models
from forecourt.session import run_concurrently, new_scratch_path
from forecourt.sources.datasets import read_table
from forecourt.sources.warehouse import FACT_TABLE_NAME, RAW_TABLES, Warehouse

# Maps each published relation to the column summed as a control total to detect changes.
_CONTROL_COLUMNS = {
    "vehicle_listings": "price_sek",
    STAGED_LISTINGS: "price_sek",
    "weather_hourly": "temperature_2m",
    STAGED_WEATHER: "temperature_2m",
    FACT_TABLE_NAME: "temperature_2m",
}


def control_totals(spark: SparkSession, namespace: str) -> DataFrame:
    """Return `n_rows` and a control `total` for each warehouse relation, read via the catalog."""

    def get_relation_totals(relation: str) -> DataFrame:
        schema_name = f"{namespace}_raw" if relation in RAW_TABLES else namespace
        return spark.table(f"{schema_name}.{relation}").selectExpr(
            f"'{relation}' AS relation_name",
            "count(*) AS n_rows",
            f"CAST(coalesce(sum({_CONTROL_COLUMNS[relation]}), 0) AS DECIMAL(38, 6)) AS total",
        )

    return reduce(DataFrame.union, map(get_relation_totals, _CONTROL_COLUMNS))


def _log_stage(
    reader_session: SparkSession,
    namespaces: Mapping[str, str],
    stage: str,
    log_path: str,
) -> None:
    totals_dfs = (
        control_totals(reader_session, namespace).selectExpr(
            f"'{label}' AS warehouse", f"'{stage}' AS stage", "*"
        )
        for label, namespace in namespaces.items()
    )
    reduce(DataFrame.union, totals_dfs).write.parquet(log_path, mode="append")


def publish_warehouse_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish two warehouses, update one and return another session's control totals per stage."""
    live, other = (Warehouse.starting_from(spark, data_dir) for _ in range(2))
    run_concurrently(spark, lambda: rebuild_models(live), lambda: rebuild_models(other))
    namespaces = {"live": live.namespace.name, "other": other.namespace.name}
    reader_session = spark.newSession()
    log_path = new_scratch_path(spark, "control_totals")
    _log_stage(reader_session, namespaces, "start", log_path)
    run_concurrently(
        spark,
        lambda: merge_listing_updates(
            live, read_table(spark, data_dir, "listing_updates")
        ),
        lambda: merge_weather_updates(
            live, read_table(spark, data_dir, "weather_updates")
        ),
    )
    _log_stage(reader_session, namespaces, "loaded", log_path)
    rebuild_models(live)
    _log_stage(reader_session, namespaces, "rebuilt", log_path)
    return spark.read.parquet(log_path)
