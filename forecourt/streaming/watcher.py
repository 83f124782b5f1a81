"""Watch the inbox and refresh the warehouse as CSV files arrive.

Spark's file source ignores file names it has already seen, but in an inbox a reused name is a new
delivery. A rate source therefore triggers polling instead. Each batch first saves a manifest of the
pending files, using its own timestamp as `run_ts` for files outside delivery folders, and finishes
by moving them out. An interrupted batch is retried with the same files and timestamp.

Unlike a scheduled load, the watcher can't wait for someone to repair a file: invalid files and
responses are quarantined individually, and the rest are processed.
"""

import logging
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from forecourt.functions.timestamps import from_micros
from forecourt.plans.recovery import clear_inbox, invalid_drops
from forecourt.plans.refresh import DropFolders
from forecourt.plans.replay import Replay
from forecourt.plans.upkeep import update_models
from forecourt.session import cached, run_concurrently, materialize
from forecourt.sources.drops import (
    validate_csv_files,
    is_csv_file,
    get_valid_updates,
    typed_records,
)
from forecourt.sources.files import FILE_KEY
from forecourt.sources.inbox import (
    FILE_COLUMNS,
    FILE_METADATA_SCHEMA,
    list_files,
    read_listed_csv_files,
)
from forecourt.sources.tables import KeyedTable
from forecourt.sources.warehouse import Warehouse
from forecourt.streaming.feeds import merge_listing_batch, merge_response_batch
from forecourt.streaming.running import for_each_batch, start

POLL_SECONDS = 15

# Takes a DataFrame of `run_ts` values and returns the responses to load with those runs' files.
ResponseLoader = Callable[[DataFrame], DataFrame]

_DISCOVERED_AT_KEY = "found_at_micros"
_log = logging.getLogger(__name__)


def make_saved_response_loader(responses: DataFrame) -> ResponseLoader:
    """Return a loader that selects the saved responses matching each file's `run_ts`."""
    return lambda runs: responses.join(runs, "run_ts", "left_semi")


def open_inbox_batches_table(warehouse: Warehouse) -> KeyedTable:
    """Open the manifest table, whose nth version lists the files in the watcher's nth batch."""
    return warehouse.table("watcher/batches", FILE_METADATA_SCHEMA, FILE_KEY)


def _get_completion_marker_path(batches: KeyedTable) -> str:
    return f"finished/{batches.version().number}"


def _try_open_batch(batches: KeyedTable, inbox: str) -> bool:
    """Open a batch if none is open and CSV files are pending. Batch timestamps always increase."""
    if batches.exists() and not batches.folder.holds(
        _get_completion_marker_path(batches)
    ):
        return True
    discovered_at = max(
        time.time_ns() // 1000, batches.version().notes.get(_DISCOVERED_AT_KEY, 0) + 1
    )
    with cached(
        list_files(batches.spark, inbox, from_micros(discovered_at)).filter(
            is_csv_file()
        )
    ) as csv_files:
        if has_pending_files := csv_files.count() > 0:
            batches.replace(csv_files, {_DISCOVERED_AT_KEY: discovered_at})
    return has_pending_files


def _process_inbox_batch(
    warehouse: Warehouse,
    folders: DropFolders,
    load_responses: ResponseLoader,
    files: DataFrame,
) -> None:
    with cached(
        typed_records(read_listed_csv_files(files, folders.inbox), FILE_COLUMNS)
    ) as records:
        # Materialize the results, which are still needed after the files have been moved.
        validation_results = materialize(validate_csv_files(records, FILE_COLUMNS))
        run_concurrently(
            warehouse.spark,
            lambda: merge_listing_batch(
                warehouse, get_valid_updates(records, validation_results)
            ),
            lambda: merge_response_batch(
                warehouse, load_responses(files.select("run_ts").distinct())
            ),
            lambda: invalid_drops(warehouse).upsert(
                validation_results.filter("verdict != 'sound'")
            ),
        )
    build = update_models(warehouse)
    if not build.passed:
        _log.error("The previous fact stays. Failed checks: %s", build.failed_checks)
    clear_inbox(warehouse, folders, validation_results)


def watch_inbox(
    warehouse: Warehouse,
    folders: DropFolders,
    load_responses: ResponseLoader,
    poll_seconds: float | None = POLL_SECONDS,
) -> StreamingQuery:
    """Poll the inbox every `poll_seconds` and refresh the warehouse while CSV files are pending.

    Each batch upserts both raw tables, validates the staged rows, refreshes the fact table and
    archives its files. Per id, the later batch wins regardless of file modification time, and
    within a batch the file name that sorts last. Files in a delivery folder use its timestamp.
    """
    warehouse.create_raw_tables()
    batches = open_inbox_batches_table(warehouse)

    def process_pending_files(_: DataFrame) -> None:
        while _try_open_batch(batches, folders.inbox):
            _process_inbox_batch(warehouse, folders, load_responses, batches.read())
            batches.folder.create_text(_get_completion_marker_path(batches), "")
            warehouse.fold_changes()

    ticks = warehouse.spark.readStream.format("rate-micro-batch").load(rowsPerBatch=1)
    writer = for_each_batch(ticks, process_pending_files, warehouse)
    return start(writer, warehouse, "inbox_ticks", poll_seconds)


def drain_inbox(
    warehouse: Warehouse, folders: DropFolders, load_responses: ResponseLoader
) -> None:
    """Run `watch_inbox` until no CSV files remain in the inbox, then stop."""
    watch_inbox(warehouse, folders, load_responses, None).awaitTermination()


def stream_csv_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded CSV files through the inbox watcher and return the fact table."""
    replay = Replay(spark, data_dir)
    replay.deliver_drops()
    folders = DropFolders(replay.inbox, replay.archive)
    drain_inbox(replay.warehouse, folders, make_saved_response_loader(replay.responses))
    return replay.warehouse.fact.read()
