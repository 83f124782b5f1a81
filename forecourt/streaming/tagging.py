"""Tag each listing record with the weather as of its load time.

A reading may arrive after a record even though it was fetched earlier. Spark's stream-stream join
can't retract emitted rows, so readings and tagged records are stored in tables. Each batch tags
its new records and re-tags the stored records affected by its readings.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forecourt.functions.timestamps import (
    distinct_days_sql,
    day_range_filter_sql,
    utc_hour,
)
from forecourt.functions.vehicles import is_complete_listing
from forecourt.operators.joins import as_of_join, join_per_group
from forecourt.operators.ranking import latest_per_key
from forecourt.operators.sizing import prepare_join_side
from forecourt.schemas import (
    HOUR_KEY,
    TIMESTAMP,
    INT,
    LISTING_LOAD_ORDER,
    LOCATION_HOUR,
    READING,
    TEXT,
    WEATHER_LOAD_ORDER,
    WEATHER_UPDATES,
    build_schema,
)
from forecourt.session import materialize_with_metrics
from forecourt.sources.datasets import read_table_stream
from forecourt.sources.tables import KeyedTable
from forecourt.sources.warehouse import Warehouse
from forecourt.streaming.running import union_feeds, drain, for_each_batch, start

_RECORD_SCHEMA = build_schema(
    build_schema(run_ts=TIMESTAMP, source_file=TEXT, line_no=INT, listing_id=TEXT),
    LOCATION_HOUR,
)


def open_tagged_table(warehouse: Warehouse) -> KeyedTable:
    """Open the table maintained by `tag_with_known_weather`."""
    schema = build_schema(
        _RECORD_SCHEMA, build_schema(weather_run_ts=TIMESTAMP), READING
    )
    return warehouse.table("tagging/records", schema, LISTING_LOAD_ORDER)


def join_weather_as_of(records: DataFrame, readings: DataFrame) -> DataFrame:
    """Join each record to its hour's latest reading fetched at or before the record's `run_ts`.

    The lookup runs once per location, hour and load, however many records share that key.
    """
    join_keys = [*HOUR_KEY, "run_ts"]
    as_of_readings = as_of_join(
        records.select(*join_keys).distinct(),
        readings.withColumnRenamed("run_ts", "weather_run_ts"),
        HOUR_KEY,
        "run_ts",
        "weather_run_ts",
        tie_break=["entry_no"],
    )
    return join_per_group(
        records, as_of_readings.drop("entry_no"), join_keys, "line_no"
    )


def find_stale_tagged_records(tagged: DataFrame, readings: DataFrame) -> DataFrame:
    """Find tagged records loaded at or after a fetch in `readings` for their location and hour.

    The scan is limited to the readings' days and to loads since their earliest fetch.
    """
    first_fetches, metrics = materialize_with_metrics(
        readings.groupBy(*HOUR_KEY).agg(F.min("run_ts").alias("first_fetch")),
        days=distinct_days_sql("ts_hour"),
        oldest="coalesce(unix_micros(min(first_fetch)), 0)",
    )
    return (
        tagged.filter(day_range_filter_sql("ts_hour", metrics["days"]))
        .filter(f"run_ts >= timestamp_micros({metrics['oldest']})")
        .join(first_fetches, HOUR_KEY)
        .filter("first_fetch <= run_ts")
    )


def tag_with_known_weather(
    listing_updates: DataFrame,
    weather_updates: DataFrame,
    warehouse: Warehouse,
    poll_seconds: float | None = None,
) -> StreamingQuery:
    """Enrich complete records with `join_weather_as_of` and upsert them into the tagged table."""
    tagged_table = open_tagged_table(warehouse)
    readings_table = warehouse.table(
        "tagging/readings", WEATHER_UPDATES, HOUR_KEY + WEATHER_LOAD_ORDER
    )
    columns = _RECORD_SCHEMA.fieldNames()

    def tag_batch(batch: DataFrame) -> None:
        readings = batch.filter("NOT is_listing").select(*WEATHER_UPDATES.fieldNames())
        version = readings_table.stage(
            latest_per_key(readings, [*HOUR_KEY, "run_ts"], ["entry_no"])
        )
        readings_table.publish(version)
        affected = find_stale_tagged_records(
            tagged_table.read(), readings_table.staged_rows(version)
        )
        records = (
            batch.filter("is_listing").select(*columns).union(affected.select(*columns))
        )
        records_to_tag, metrics = materialize_with_metrics(
            records.distinct(), n_rows="count(*)", days=distinct_days_sql("ts_hour")
        )
        hour_keys = prepare_join_side(
            records_to_tag.select(*HOUR_KEY).distinct(), metrics["n_rows"]
        )
        stored_readings = readings_table.rows_with(
            hour_keys, within=day_range_filter_sql("ts_hour", metrics["days"])
        )
        tagged_table.upsert(join_weather_as_of(records_to_tag, stored_readings))

    complete = listing_updates.filter(is_complete_listing())
    feeds = union_feeds(
        complete.withColumn("ts_hour", utc_hour("listing_ts")).select(*columns),
        weather_updates.filter("ts_hour IS NOT NULL"),
    )
    return start(
        for_each_batch(feeds, tag_batch, warehouse),
        warehouse,
        "weather_tagging",
        poll_seconds,
    )


def stream_listing_weather_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each streamed record with the weather fetched as of its load time."""
    warehouse = Warehouse.in_scratch(spark)
    feeds = [
        read_table_stream(spark, data_dir, name)
        for name in ("listing_updates", "weather_updates")
    ]
    drain(tag_with_known_weather(*feeds, warehouse))
    return open_tagged_table(warehouse).read()
