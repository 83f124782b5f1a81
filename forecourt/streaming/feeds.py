"""Update the raw and fact tables from live feeds, handling out-of-order records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forecourt.operators.joins import lookup
from forecourt.plans.merges import get_latest_listings, get_latest_readings
from forecourt.plans.upkeep import refresh_fact_incrementally
from forecourt.schemas import TIMESTAMP, LISTING_LOAD_ORDER, TEXT, build_schema
from forecourt.session import cached, observe_metrics, run_concurrently
from forecourt.sources.datasets import read_table_stream
from forecourt.sources.responses import (
    RESPONSE_KEY,
    parse_responses,
    get_valid_readings,
)
from forecourt.sources.tables import KeyedTable
from forecourt.sources.warehouse import (
    LOAD_ORDER_COLUMN,
    LATEST_RUN_KEY,
    Warehouse,
    build_latest_run_metadata,
    with_ingestion_metadata,
)
from forecourt.streaming.running import union_feeds, drain, for_each_batch, start


def _upsert_unless_older(
    table: KeyedTable, updates: DataFrame, load_order: Sequence[str]
) -> None:
    """Upsert deduplicated updates, except where the stored row is later in `load_order`.

    Stored rows without load order metadata are always overwritten. The table records its latest
    ingested run as a high-water mark, so a batch containing only newer runs (the common case) is
    committed without reading the stored rows.
    """
    observed_df, observation = observe_metrics(
        with_ingestion_metadata(updates, load_order),
        n_rows="count(*)",
        oldest="unix_micros(min(run_ts))",
        newest="unix_micros(max(run_ts))",
    )
    version = table.stage(observed_df)
    metrics = observation.get
    high_water_mark = version.notes.get(LATEST_RUN_KEY)
    if not metrics["n_rows"]:
        return
    if high_water_mark is None or metrics["oldest"] > high_water_mark:
        table.publish(version.noting({LATEST_RUN_KEY: metrics["newest"]}))
        return
    recent = table.read(internal=True).filter(
        f"ingested_at >= timestamp_micros({metrics['oldest']})"
    )
    stored_order = recent.selectExpr(*table.keys, f"{LOAD_ORDER_COLUMN} AS rival")
    joined = lookup(
        table.staged_rows(version), metrics["n_rows"], stored_order, table.keys
    )
    newer_updates = joined.filter(f"rival IS NULL OR rival < {LOAD_ORDER_COLUMN}")
    table.upsert(newer_updates, build_latest_run_metadata(table, metrics["newest"]))


def merge_listing_batch(warehouse: Warehouse, updates: DataFrame) -> None:
    """Merge a batch of listing records, which may be older than those already merged."""
    _upsert_unless_older(
        warehouse.listings, get_latest_listings(updates), LISTING_LOAD_ORDER
    )


def merge_reading_batch(warehouse: Warehouse, updates: DataFrame) -> None:
    """Merge a batch of readings, which may be older than those already merged."""
    _upsert_unless_older(
        warehouse.weather, get_latest_readings(updates), ["run_ts", "''", "entry_no"]
    )


def open_quarantine_table(warehouse: Warehouse) -> KeyedTable:
    """Open the table of responses quarantined by streams, with the failure reason in `verdict`."""
    schema = build_schema(location=TEXT, run_ts=TIMESTAMP, verdict=TEXT)
    return warehouse.table("set_aside/weather_responses", schema, RESPONSE_KEY)


def merge_response_batch(warehouse: Warehouse, responses: DataFrame) -> None:
    """Merge a batch's valid responses and quarantine the invalid ones individually."""
    with cached(parse_responses(responses)) as parsed:
        invalid = parsed.filter("verdict != 'sound'").groupBy(*RESPONSE_KEY)
        open_quarantine_table(warehouse).upsert(
            invalid.agg(F.expr("min(verdict) AS verdict"))
        )
        merge_reading_batch(
            warehouse, get_valid_readings(parsed).withColumn("entry_no", F.lit(0))
        )


def keep_weather_current(
    responses: DataFrame, warehouse: Warehouse, poll_seconds: float | None = None
) -> StreamingQuery:
    """Upsert a stream of saved responses. An old fetch never overwrites a newer one."""
    writer = for_each_batch(
        responses, lambda batch: merge_response_batch(warehouse, batch), warehouse
    )
    return start(writer, warehouse, "weather_responses", poll_seconds)


def keep_fact_current(
    listing_updates: DataFrame,
    weather_updates: DataFrame,
    warehouse: Warehouse,
    poll_seconds: float | None = None,
) -> StreamingQuery:
    """Merge both typed feeds into the raw tables and refresh the fact table after each batch."""

    def process_batch(batch: DataFrame) -> None:
        run_concurrently(
            warehouse.spark,
            lambda: merge_listing_batch(warehouse, batch.filter("is_listing")),
            lambda: merge_reading_batch(warehouse, batch.filter("NOT is_listing")),
        )
        refresh_fact_incrementally(warehouse)

    writer = for_each_batch(
        union_feeds(listing_updates, weather_updates), process_batch, warehouse
    )
    return start(writer, warehouse, "fact_upkeep", poll_seconds)


def stream_weather_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream responses into the weather table, where an old fetch never overwrites a newer one."""
    warehouse = Warehouse.starting_from(spark, data_dir)
    drain(
        keep_weather_current(
            read_table_stream(spark, data_dir, "weather_payloads"), warehouse
        )
    )
    return warehouse.weather.read()


def stream_fact_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the fact table from the listing and weather update streams."""
    warehouse = Warehouse.starting_from(spark, data_dir)
    feeds = [
        read_table_stream(spark, data_dir, name)
        for name in ("listing_updates", "weather_updates")
    ]
    drain(keep_fact_current(*feeds, warehouse))
    # Feeds with no files never trigger a batch, which would leave the fact table unbuilt.
    refresh_fact_incrementally(warehouse)
    return warehouse.fact.read()
