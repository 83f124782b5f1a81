"""Replay a dataset's recorded inputs through the production jobs, one run at a time.

Use this to backfill a warehouse from a snapshot or to test job changes against historical data.
The recorded files are written back to an inbox and then processed exactly as in a
scheduled run.
"""

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.timestamps import (
    from_micros,
    format_datetime_stamp,
    format_utc_stamp,
)
from forecourt.plans.loads import load_listings, load_weather, stage_listings_load
from forecourt.plans.models import rebuild_models
from forecourt.plans.refresh import DropFolders, load_feeds, refresh_warehouse
from forecourt.schemas import BIGINT, TIMESTAMP, TEXT, build_schema
from forecourt.session import run_concurrently
from forecourt.sources.datasets import read_table
from forecourt.sources.drops import CSV_FILE_KEY, is_csv_file
from forecourt.sources.files import write_files
from forecourt.sources.inbox import list_files
from forecourt.sources.recorded_weather import ReplayTransport, write_recorded_responses
from forecourt.sources.storage import Folder
from forecourt.sources.tables import KeyedTable
from forecourt.sources.warehouse import Warehouse
from forecourt.sources.weather_service import Transport, WeatherService

_LOAD_LOG_SCHEMA = build_schema(
    feed=TEXT,
    run_ts=TIMESTAMP,
    inputs=BIGINT,
    status=TEXT,
    rows_submitted=BIGINT,
    table_rows=BIGINT,
)


def deliver_drops(recorded_df: DataFrame, inbox: str) -> None:
    """Write recorded files (`file_name`, `run_ts`, `content`) to per-run folders in the inbox.

    A file recorded as unreadable is written as invalid UTF-8.
    """
    files_df = recorded_df.select(
        format_utc_stamp("run_ts").alias("subfolder"),
        "file_name",
        F.expr("coalesce(CAST(content AS BINARY), X'FF') AS chunk"),
    )
    write_files(files_df, inbox)


def get_run_timestamps(*feed_dfs: DataFrame) -> list[datetime]:
    """Return the distinct run timestamps across the given feeds, oldest first."""
    runs_df = reduce(
        DataFrame.union, (df.selectExpr("unix_micros(run_ts)") for df in feed_dfs)
    )
    return sorted(from_micros(micros) for (micros,) in runs_df.distinct().collect())


class Replay:
    """A dataset's recorded inputs and a scratch warehouse seeded from its tables."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.warehouse = Warehouse.starting_from(spark, data_dir)
        self.drops = read_table(spark, data_dir, "listing_drops")
        self.responses = read_table(spark, data_dir, "weather_payloads")
        self.inbox = f"{self.warehouse.root}/inbox"
        self.archive = f"{self.warehouse.root}/archive"

    def deliver_drops(self) -> None:
        """Write all recorded files to the inbox, with one subfolder per run."""
        deliver_drops(self.drops, self.inbox)

    def folders_of(self, run_ts: datetime) -> DropFolders:
        """Return the folders for one run, with the inbox scoped to that run's subfolder."""
        return DropFolders(
            f"{self.inbox}/{format_datetime_stamp(run_ts)}", self.archive
        )

    def load_drops(self) -> None:
        """Write the recorded files to the inbox and load them one run at a time."""
        _, run_timestamps = run_concurrently(
            self.warehouse.spark,
            self.deliver_drops,
            lambda: get_run_timestamps(self.drops),
        )
        for run_ts in run_timestamps:
            folders = self.folders_of(run_ts)
            load_listings(
                self.warehouse.listings, folders.inbox, folders.archive, run_ts
            )
            self.warehouse.fold_changes()

    def responses_of(self, run_ts: datetime) -> DataFrame:
        """Return the saved responses for one run."""
        return self.responses.filter(F.col("run_ts") == F.lit(run_ts))

    def reopened_listings(self) -> KeyedTable:
        """Reopen the listings table with no in-memory state, simulating a process restart."""
        return Warehouse(self.warehouse.spark, self.warehouse.root).listings


def reconcile_files(listings_table: KeyedTable, inbox: str, archive: str) -> DataFrame:
    """Return each file in the per-run folders with its `state` and its row count in the table.

    A file is `archived`, `held` in the inbox after a failed load, or `ignored` if it isn't a CSV.
    """
    spark = listings_table.spark
    inbox_state = F.when(is_csv_file(), "held").otherwise("ignored")
    files_df = (
        list_files(spark, inbox)
        .withColumn("state", inbox_state)
        .union(list_files(spark, archive).withColumn("state", F.lit("archived")))
    )
    row_counts_df = (
        listings_table.read()
        .selectExpr(
            "source_file AS file_name", "ingested_at AS run_ts", "'archived' AS state"
        )
        .groupBy(*CSV_FILE_KEY, "state")
        .count()
    )
    return files_df.join(row_counts_df, [*CSV_FILE_KEY, "state"], "left").selectExpr(
        *CSV_FILE_KEY, "state", "coalesce(count, 0) AS rows_current"
    )


def ingest_listing_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each recorded run's CSV files from an inbox and return the final listings table."""
    replay = Replay(spark, data_dir)
    replay.load_drops()
    return replay.warehouse.listings.read()


def ingest_weather_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each recorded run's responses and return the final weather table."""
    replay = Replay(spark, data_dir)
    for run_ts in get_run_timestamps(replay.responses):
        load_weather(replay.warehouse.weather, replay.responses_of(run_ts), run_ts)
        replay.warehouse.fold_changes()
    return replay.warehouse.weather.read()


def fetch_weather_service(
    spark: SparkSession,
    data_dir: str,
    transport_factory: Callable[[datetime], Transport] | None = None,
) -> DataFrame:
    """Fetch and load all configured locations per recorded run and return the saved responses.

    `transport_factory` supplies each run's transport. By default, recorded responses are replayed,
    including errors. `loaded` is false for all of a run's responses if any of them was invalid.
    """
    replay = Replay(spark, data_dir)
    service = WeatherService()
    root = replay.warehouse.root
    locations_df = read_table(spark, data_dir, "weather_locations")
    recordings_uri = Folder(spark, f"{root}/recordings").uri
    if transport_factory is None:
        write_recorded_responses(
            replay.responses, locations_df, service, recordings_uri
        )
    response_dfs = [replay.responses.limit(0).withColumn("loaded", F.lit(False))]
    for run_ts in get_run_timestamps(replay.responses):
        replay_transport = ReplayTransport(
            f"{recordings_uri}/{format_datetime_stamp(run_ts)}"
        )
        run_service = replace(
            service,
            transport=(
                transport_factory(run_ts) if transport_factory else replay_transport
            ),
        )
        fetched_df = run_service.fetch(locations_df, f"{root}/responses", run_ts)
        report = load_weather(replay.warehouse.weather, fetched_df, run_ts)
        response_dfs.append(fetched_df.withColumn("loaded", F.lit(report.succeeded)))
    return reduce(DataFrame.union, response_dfs)


def refresh_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both feeds independently and return each load's status and resulting row count."""
    replay = Replay(spark, data_dir)
    warehouse = replay.warehouse
    warehouse.create_raw_tables()

    def build_load_log(table: KeyedTable, reports) -> list[tuple]:
        entries, versions = [], []
        for (report,) in reports:
            status = "loaded" if report.succeeded else "failed"
            entries.append(
                (
                    report.feed,
                    report.run_ts,
                    report.inputs,
                    status,
                    report.rows_submitted,
                )
            )
            versions.append(table.version().number)
        return [
            (*entry, row_count)
            for entry, row_count in zip(entries, table.sizes(versions))
        ]

    def replay_listings() -> list[tuple]:
        replay.deliver_drops()
        run_timestamps = get_run_timestamps(replay.drops)
        reports = (
            load_feeds(warehouse, replay.folders_of(ts), run_ts=ts)
            for ts in run_timestamps
        )
        return build_load_log(warehouse.listings, reports)

    def replay_weather() -> list[tuple]:
        run_timestamps = get_run_timestamps(replay.responses)
        reports = (
            load_feeds(warehouse, responses=replay.responses_of, run_ts=ts)
            for ts in run_timestamps
        )
        return build_load_log(warehouse.weather, reports)

    listings_log, weather_log = run_concurrently(spark, replay_listings, replay_weather)
    return spark.createDataFrame(listings_log + weather_log, _LOAD_LOG_SCHEMA)


def refresh_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh for each recorded run and return the last published fact table."""
    replay = Replay(spark, data_dir)
    warehouse = replay.warehouse
    run_concurrently(spark, replay.deliver_drops, lambda: rebuild_models(warehouse))
    for run_ts in get_run_timestamps(replay.drops, replay.responses):
        refresh_warehouse(
            warehouse, replay.folders_of(run_ts), replay.responses_of, run_ts
        )
    return warehouse.fact.read()


def resume_interrupted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate crash recovery: replay the files and interrupt the first successful load twice.

    The load is interrupted once after staging and once after publishing, and each restart uses only
    persisted state. Returns the `reconcile_files` result, which the interruptions must not affect.
    """
    replay = Replay(spark, data_dir)
    replay.deliver_drops()
    crash_simulated = False
    for run_ts in get_run_timestamps(replay.drops):
        folders = replay.folders_of(run_ts)
        load_args = (folders.inbox, folders.archive, run_ts)
        if not crash_simulated:
            _, unpublished_version = stage_listings_load(
                replay.reopened_listings(), *load_args
            )
            if unpublished_version is None:
                continue
            table = replay.reopened_listings()
            table.publish(stage_listings_load(table, *load_args)[1])
            crash_simulated = True
        load_listings(replay.reopened_listings(), *load_args)
    return reconcile_files(replay.reopened_listings(), replay.inbox, replay.archive)
