"""Live views of the listing feed: cleaned records, arrival counts, prices and price cuts."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forecourt.functions.numbers import mean_from_total
from forecourt.functions.text import matching_column_names
from forecourt.functions.timestamps import HOUR_MICROS, micros_between, utc_hour
from forecourt.functions.vehicles import LATE_AFTER_HOURS, is_complete_listing
from forecourt.operators.joins import lookup
from forecourt.schemas import (
    AMOUNT,
    BIGINT,
    DOUBLE,
    HOUR_KEY,
    TIMESTAMP,
    LISTING_COLUMNS,
    LISTING_KEY,
    LISTING_LOAD_ORDER,
    LISTING_UPDATES,
    LOCATION_HOUR,
    TEXT,
    build_schema,
)
from forecourt.session import materialize_with_count
from forecourt.sources.datasets import read_table, read_table_stream
from forecourt.sources.tables import DELETED, KeyedTable
from forecourt.sources.warehouse import Warehouse
from forecourt.streaming.running import drain, for_each_batch, start, deduplicate_stream

PRICE_CUT_THRESHOLD = Decimal("0.05")

_STATUSES = ("accepted", "rejected")
_ROUTED_RECORD_SCHEMA = build_schema(LISTING_UPDATES, missing=TEXT)


def _deduplicate_complete_records(updates: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated complete records with their load order columns and `columns`."""
    complete = updates.filter(is_complete_listing()).select(
        *LISTING_LOAD_ORDER, *columns
    )
    return deduplicate_stream(complete, LISTING_LOAD_ORDER)


def read_routed_records(warehouse: Warehouse, status: str) -> DataFrame:
    """Read the `accepted` or `rejected` table written by `route_records`."""
    return warehouse.spark.read.schema(_ROUTED_RECORD_SCHEMA).parquet(
        f"{warehouse.root}/records/{status}"
    )


def route_records(
    updates: DataFrame, warehouse: Warehouse, poll_seconds: float | None = None
) -> list[StreamingQuery]:
    """Append each record once to the accepted or rejected table, listing any `missing` columns.

    Each table has its own streaming query into Spark's file sink, which writes exactly once.
    """
    missing = F.nullif(matching_column_names(LISTING_COLUMNS, "{0} IS NULL"), F.lit(""))
    queries = []
    for status, condition in zip(
        _STATUSES, (is_complete_listing(), ~is_complete_listing())
    ):
        records = deduplicate_stream(updates.filter(condition), LISTING_LOAD_ORDER)
        writer = records.withColumn("missing", missing).writeStream.format("parquet")
        writer = writer.option("path", f"{warehouse.root}/records/{status}")
        queries.append(start(writer, warehouse, f"{status}_records", poll_seconds))
    return queries


def open_arrivals_table(warehouse: Warehouse) -> KeyedTable:
    """Open the table maintained by `count_arrivals`."""
    schema = build_schema(
        LOCATION_HOUR,
        n_records=BIGINT,
        avg_price_sek=DOUBLE,
        n_late=BIGINT,
        last_run_ts=TIMESTAMP,
    )
    return warehouse.table("monitors/hourly_arrivals", schema, HOUR_KEY)


def count_arrivals(
    updates: DataFrame, warehouse: Warehouse, poll_seconds: float | None = None
) -> StreamingQuery:
    """Count records per location and listing hour. Late records count in their event-time hour."""
    is_late = micros_between("listing_ts", "run_ts") > LATE_AFTER_HOURS * HOUR_MICROS
    hourly_stats = (
        _deduplicate_complete_records(updates, "location", "listing_ts", "price_sek")
        .groupBy("location", utc_hour("listing_ts").alias("ts_hour"))
        .agg(
            F.expr("count(*) AS n_records"),
            mean_from_total("sum(price_sek)", "count(*)").alias("avg_price_sek"),
            F.count_if(is_late).alias("n_late"),
            F.expr("max(run_ts) AS last_run_ts"),
        )
    )
    writer = for_each_batch(
        hourly_stats, open_arrivals_table(warehouse).upsert, warehouse
    )
    return start(writer, warehouse, "hourly_arrivals", poll_seconds)


def open_price_windows_table(warehouse: Warehouse) -> KeyedTable:
    """Open the table maintained by `follow_prices`."""
    schema = build_schema(
        make=TEXT,
        window_start=TIMESTAMP,
        window_end=TIMESTAMP,
        n_records=BIGINT,
        avg_price_sek=DOUBLE,
        min_price_sek=AMOUNT,
        max_price_sek=AMOUNT,
    )
    return warehouse.table("monitors/price_windows", schema, ["make", "window_start"])


def follow_prices(
    updates: DataFrame, warehouse: Warehouse, poll_seconds: float | None = None
) -> StreamingQuery:
    """Aggregate submitted prices per make over six-hour load-time windows that slide hourly."""
    window_stats = (
        _deduplicate_complete_records(updates, "make", "price_sek")
        .groupBy("make", F.window("run_ts", "6 hours", "1 hour"))
        .agg(
            F.expr("count(*) AS n_records"),
            mean_from_total("sum(price_sek)", "count(*)").alias("avg_price_sek"),
            F.expr("min(price_sek) AS min_price_sek"),
            F.expr("max(price_sek) AS max_price_sek"),
        )
        .selectExpr("*", "window.start AS window_start", "window.end AS window_end")
    )
    writer = for_each_batch(
        window_stats, open_price_windows_table(warehouse).upsert, warehouse
    )
    return start(writer, warehouse, "price_windows", poll_seconds)


def open_alerts_table(warehouse: Warehouse) -> KeyedTable:
    """Open the table maintained by `watch_price_cuts`."""
    schema = build_schema(
        listing_id=TEXT,
        location=TEXT,
        price_sek=AMOUNT,
        peak_price_sek=AMOUNT,
        cut_share=DOUBLE,
        n_records=BIGINT,
        run_ts=TIMESTAMP,
    )
    return warehouse.table("monitors/price_cut_alerts", schema, LISTING_KEY)


def watch_price_cuts(
    updates: DataFrame,
    listings: DataFrame,
    warehouse: Warehouse,
    poll_seconds: float | None = None,
    threshold: Decimal = PRICE_CUT_THRESHOLD,
) -> StreamingQuery:
    """Maintain an alert for each listing priced at least `threshold` (a fraction) below its peak.

    The peak is the highest price among its records and its row in `listings`. An alert is deleted
    when a later record raises the price enough that it no longer qualifies.
    """
    alerts = open_alerts_table(warehouse)
    stored_prices = listings.selectExpr(*LISTING_KEY, "price_sek AS stored_price")
    is_price_cut = f"price_sek > 0 AND price_sek <= {1 - threshold:f} * peak_price_sek"

    def update_alerts(batch: DataFrame) -> None:
        changed = batch.select(*LISTING_KEY, "latest.*", "highest", "n_records")
        current = lookup(
            *materialize_with_count(changed), stored_prices, LISTING_KEY
        ).withColumn("peak_price_sek", F.greatest("highest", "stored_price"))
        cut_share = mean_from_total("peak_price_sek - price_sek", "peak_price_sek")
        alerts.upsert(
            current.withColumns(
                {"cut_share": cut_share, DELETED: ~F.expr(is_price_cut)}
            )
        )

    latest = (
        f"max(struct({', '.join(LISTING_LOAD_ORDER)}, location, price_sek)) AS latest"
    )
    listing_stats = (
        _deduplicate_complete_records(updates, *LISTING_KEY, "location", "price_sek")
        .groupBy(*LISTING_KEY)
        .agg(
            F.expr(latest),
            F.expr("max(price_sek) AS highest"),
            F.expr("count(*) AS n_records"),
        )
    )
    writer = for_each_batch(listing_stats, update_alerts, warehouse)
    return start(writer, warehouse, "price_cut_alerts", poll_seconds)


def _create_feed_and_warehouse(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Warehouse]:
    return read_table_stream(spark, data_dir, "listing_updates"), Warehouse.in_scratch(
        spark
    )


def read_record_statuses(warehouse: Warehouse) -> DataFrame:
    """Read all routed records with their `status`, either accepted or rejected."""
    accepted, rejected = (
        read_routed_records(warehouse, status).selectExpr(
            *LISTING_LOAD_ORDER, *LISTING_KEY, f"'{status}' AS status", "missing"
        )
        for status in _STATUSES
    )
    return accepted.union(rejected)


def stream_clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streamed records and route them to the accepted or rejected table."""
    feed, warehouse = _create_feed_and_warehouse(spark, data_dir)
    drain(*route_records(feed, warehouse))
    return read_record_statuses(warehouse)


def stream_hourly_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and late-arriving streamed records per location and hour."""
    feed, warehouse = _create_feed_and_warehouse(spark, data_dir)
    drain(count_arrivals(feed, warehouse))
    return open_arrivals_table(warehouse).read()


def stream_sliding_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price statistics per make over six-hour load-time windows that slide hourly."""
    feed, warehouse = _create_feed_and_warehouse(spark, data_dir)
    drain(follow_prices(feed, warehouse))
    return open_price_windows_table(warehouse).read()


def stream_price_cut_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain alerts for listings priced at least 5% below their peak price."""
    feed, warehouse = _create_feed_and_warehouse(spark, data_dir)
    drain(
        watch_price_cuts(
            feed, read_table(spark, data_dir, "vehicle_listings"), warehouse
        )
    )
    return open_alerts_table(warehouse).read()
