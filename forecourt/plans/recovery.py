"""Reprocess the CSV files that failed loads left in the inbox.

One invalid file fails its entire load. Recovery quarantines the invalid files and loads the rest
with their original run timestamps, so it never overwrites data from a later load.
"""

from pyspark.sql import DataFrame, SparkSession

from forecourt.functions.timestamps import as_utc, format_utc_stamp
from forecourt.operators.joins import lookup
from forecourt.plans.loads import archive_published_drops
from forecourt.plans.merges import get_latest_listings
from forecourt.plans.refresh import DropFolders
from forecourt.plans.replay import Replay
from forecourt.schemas import (
    TIMESTAMP,
    LISTING_COLUMNS,
    LISTING_LOAD_ORDER,
    TEXT,
    build_schema,
)
from forecourt.session import cached, run_concurrently, materialize_with_metrics
from forecourt.sources.drops import (
    CSV_FILE_KEY,
    validate_csv_files,
    get_valid_updates,
    typed_records,
)
from forecourt.sources.files import move_files
from forecourt.sources.inbox import FILE_COLUMNS, list_files, read_listed_csv_files
from forecourt.sources.tables import KeyedTable
from forecourt.sources.warehouse import (
    LOAD_ORDER_COLUMN,
    Warehouse,
    build_latest_run_metadata,
    with_ingestion_metadata,
)


def invalid_drops(warehouse: Warehouse) -> KeyedTable:
    """Return the table of files moved to `invalid_drops_folder` and their validation results."""
    schema = build_schema(file_name=TEXT, run_ts=TIMESTAMP, verdict=TEXT)
    return warehouse.table("set_aside/listing_drops", schema, CSV_FILE_KEY)


def invalid_drops_folder(warehouse: Warehouse) -> str:
    """Return the quarantine path for invalid files, which has one subfolder per run."""
    return f"{warehouse.root}/set_aside/files"


def clear_inbox(
    warehouse: Warehouse, folders: DropFolders, validation_df: DataFrame
) -> None:
    """Archive the files that passed validation and quarantine those that failed."""
    moves_df = validation_df.withColumn("target_subfolder", format_utc_stamp("run_ts"))
    valid_df = moves_df.filter("verdict = 'sound'")
    invalid_df = moves_df.filter("verdict != 'sound'")
    run_concurrently(
        warehouse.spark,
        lambda: move_files(valid_df, folders.inbox, folders.archive),
        lambda: move_files(invalid_df, folders.inbox, invalid_drops_folder(warehouse)),
    )


def recover_inbox(warehouse: Warehouse, folders: DropFolders) -> DataFrame:
    """Load the inbox's valid CSV files, quarantine the invalid ones and return the rows written.

    For each id, the latest record by run and file name is upserted unless a later load has written
    that id. Files outside per-run folders use the current time as their run timestamp. Files are
    moved only after publishing, and a rerun never changes a row twice, even after an interruption.
    """
    table = warehouse.listings
    warehouse.create_raw_tables()
    archive_published_drops(table)
    pending_files_df = read_listed_csv_files(
        list_files(table.spark, folders.inbox, as_utc(None)), folders.inbox
    )
    with cached(typed_records(pending_files_df, FILE_COLUMNS)) as records_df:
        validation_df, validation_metrics = materialize_with_metrics(
            validate_csv_files(records_df, FILE_COLUMNS),
            faulty="count_if(verdict != 'sound')",
        )
        candidates_df, candidate_metrics = materialize_with_metrics(
            with_ingestion_metadata(
                get_latest_listings(get_valid_updates(records_df, validation_df)),
                LISTING_LOAD_ORDER,
            ),
            n_rows="count(*)",
        )
    existing_df = table.read(internal=True).selectExpr(
        *table.keys, f"{LOAD_ORDER_COLUMN} AS rival", "true AS known"
    )
    recovered_df, recovery_metrics = materialize_with_metrics(
        lookup(
            candidates_df, candidate_metrics["n_rows"], existing_df, table.keys
        ).filter(f"rival IS NULL OR rival < {LOAD_ORDER_COLUMN}"),
        newest="unix_micros(max(run_ts))",
    )
    if recovery_metrics["newest"] is not None:
        table.upsert(
            recovered_df, build_latest_run_metadata(table, recovery_metrics["newest"])
        )
    if validation_metrics["faulty"]:
        invalid_drops(warehouse).upsert(validation_df.filter("verdict != 'sound'"))
    clear_inbox(warehouse, folders, validation_df)
    return recovered_df.selectExpr(
        *LISTING_COLUMNS,
        "source_file",
        "run_ts",
        "if(known, 'update', 'insert') AS change_type",
    )


def recover_held_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the loads, recover the files left by failed loads and return the recovered rows."""
    replay = Replay(spark, data_dir)
    replay.load_drops()
    return recover_inbox(replay.warehouse, DropFolders(replay.inbox, replay.archive))
