"""Atomic loads for the two raw tables. Any invalid input leaves the table unchanged."""

import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.timestamps import as_utc, to_micros, format_utc_stamp
from forecourt.operators.ranking import latest_per_key
from forecourt.schemas import LISTING_KEY, LISTING_LOAD_ORDER
from forecourt.session import cached, observe_metrics
from forecourt.sources.drops import (
    to_listing_updates,
    validate_csv_files,
    typed_records,
)
from forecourt.sources.files import move_files
from forecourt.sources.inbox import FILE_COLUMNS, FILE_METADATA_SCHEMA, read_csv_files
from forecourt.sources.responses import (
    RESPONSE_KEY,
    parse_responses,
    get_valid_readings,
)
from forecourt.sources.storage import Folder
from forecourt.sources.tables import KeyedTable, Version
from forecourt.sources.warehouse import (
    build_latest_run_metadata,
    with_ingestion_metadata,
)

_ARCHIVED_MARKER = "_ARCHIVED"


@dataclass(frozen=True)
class LoadReport:
    """Summary of a single load.

    `rows_submitted` counts every record of a successful load, including updates and superseded
    records. `receipt` is the path of a Parquet folder with each input's validation result.
    """

    feed: str
    run_ts: datetime
    inputs: int
    faulty_inputs: int
    rows_submitted: int
    receipt: str

    @property
    def succeeded(self) -> bool:
        """Whether the load succeeded. A load with no inputs counts as successful."""
        return self.faulty_inputs == 0


def _validate(
    feed: str,
    table: KeyedTable,
    run_ts: datetime,
    validation_df: DataFrame,
    row_count_col: str,
) -> LoadReport:
    """Write the validation results as the load receipt and collect metrics in the same pass."""
    receipt_path = (
        f"{table.folder.uri}/receipts/{run_ts:%Y%m%d_%H%M%S}-{uuid.uuid4().hex}"
    )
    validation_df, observation = observe_metrics(
        validation_df,
        inputs="count(*)",
        faulty="count_if(verdict != 'sound')",
        submitted=f"coalesce(sum({row_count_col}), 0)",
    )
    validation_df.write.parquet(receipt_path)
    metrics = observation.get
    rows_submitted = 0 if metrics["faulty"] else metrics["submitted"]
    return LoadReport(
        feed, run_ts, metrics["inputs"], metrics["faulty"], rows_submitted, receipt_path
    )


def stage_listings_load(
    table: KeyedTable, inbox: str, archive: str, run_ts: datetime | None = None
) -> tuple[LoadReport, Version | None]:
    """Validate the inbox and stage an unpublished version (first step of `load_listings`).

    The returned version is None if the inbox is empty or contains an invalid CSV file.
    """
    spark, run_ts = table.spark, as_utc(run_ts)
    table.create_if_absent()
    archive_published_drops(table)
    files_df = read_csv_files(spark, inbox).withColumn("run_ts", F.lit(run_ts))
    with cached(typed_records(files_df, FILE_COLUMNS)) as records_df:
        validation_df = validate_csv_files(records_df, FILE_COLUMNS)
        report = _validate("listings", table, run_ts, validation_df, "n_records")
        if not (report.succeeded and report.inputs):
            return report, None
        latest_df = latest_per_key(
            to_listing_updates(records_df), LISTING_KEY, ["source_file"]
        )
        metadata = {
            "receipt": report.receipt,
            "inbox": Folder(spark, inbox).uri,
            "archive": Folder(spark, archive).uri,
            **build_latest_run_metadata(table, to_micros(run_ts)),
        }
        return report, table.stage(
            with_ingestion_metadata(latest_df, LISTING_LOAD_ORDER)
        ).noting(metadata)


def archive_published_drops(table: KeyedTable) -> None:
    """Archive the source files of the latest published load (last step of `load_listings`).

    This is idempotent and relies only on persisted state, since the published version records
    its files. Every load first runs it for the previous load: if some files of an interrupted
    load were read again, their rows would overwrite the rows that had superseded them.
    """
    metadata = table.version().notes
    if "receipt" not in metadata:
        return
    receipt_folder = Folder(table.spark, metadata["receipt"])
    if receipt_folder.holds(_ARCHIVED_MARKER):
        return
    loaded_files_df = table.spark.read.schema(FILE_METADATA_SCHEMA).parquet(
        receipt_folder.uri
    )
    moves_df = loaded_files_df.withColumn(
        "target_subfolder", format_utc_stamp("run_ts")
    )
    move_files(moves_df, metadata["inbox"], metadata["archive"])
    receipt_folder.create_text(_ARCHIVED_MARKER, "")


def load_listings(
    table: KeyedTable, inbox: str, archive: str, run_ts: datetime | None = None
) -> LoadReport:
    """Upsert the CSV files in `inbox` into the listings table, then move them to `archive`.

    Records are deduplicated by id, keeping the one whose file name sorts last. They overwrite
    existing rows regardless of file name or listing time. Written rows are tagged with their
    source file and `run_ts` (default: now). A failed load leaves its files in the inbox.
    Retrying after an interruption at any point neither loses nor duplicates data.
    """
    report, version = stage_listings_load(table, inbox, archive, run_ts)
    if version:
        table.publish(version)
        archive_published_drops(table)
    return report


def load_weather(
    table: KeyedTable, responses_df: DataFrame, run_ts: datetime | None = None
) -> LoadReport:
    """Upsert a single fetch (one saved response per location) into the weather table.

    All four measures of an existing hour are overwritten, even by nulls, since each fetch revises
    earlier forecasts. Written rows are tagged with `run_ts` (default: now). Duplicate responses
    for a location fail validation as `repeat`.
    """
    run_ts = as_utc(run_ts)
    table.create_if_absent()
    with cached(
        parse_responses(responses_df.withColumn("run_ts", F.lit(run_ts)))
    ) as parsed_df:
        validation_df = parsed_df.groupBy(*RESPONSE_KEY).agg(
            F.expr("if(count(*) > 1, 'repeat', min(verdict)) AS verdict"),
            F.expr("sum(n_hours) FILTER (WHERE verdict = 'sound') AS n_hours"),
        )
        report = _validate("weather", table, run_ts, validation_df, "n_hours")
        if report.rows_submitted:
            table.upsert(
                get_valid_readings(parsed_df).withColumnRenamed("run_ts", "ingested_at")
            )
    return report
