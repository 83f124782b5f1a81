"""Validate incoming CSV files and API responses without loading them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators.joins import join_per_group
from forecourt.operators.ordering import with_running_total
from forecourt.operators.ranking import latest_per_key
from forecourt.schemas import LISTING_COLUMNS, LISTING_KEY
from forecourt.session import materialize
from forecourt.sources.datasets import read_table
from forecourt.sources.drops import (
    CSV_FILE_KEY,
    validate_csv_files,
    is_csv_file,
    get_valid_updates,
    typed_records,
)
from forecourt.sources.responses import (
    RESPONSE_KEY,
    count_missing_values,
    parse_responses,
    get_valid_readings,
)


def _with_load_ok(results: DataFrame) -> DataFrame:
    """Add `load_ok`, which is true if every input in the row's run is valid or ignored."""
    results = materialize(results)
    run_status = results.groupBy("run_ts").agg(
        F.expr("bool_and(verdict IN ('sound', 'ignored')) AS load_ok")
    )
    return results.join(run_status, "run_ts").select(*results.columns, "load_ok")


def validate_files(files: DataFrame) -> DataFrame:
    """Return each file's validation result and record count, and whether its run would load."""
    ignored = files.filter(~is_csv_file()).selectExpr(
        *CSV_FILE_KEY, "'ignored'", "CAST(NULL AS BIGINT)"
    )
    return _with_load_ok(validate_csv_files(typed_records(files)).union(ignored))


def validate_responses(responses: DataFrame) -> DataFrame:
    """Return each response's validation result, hour and null counts, and `load_ok` flag."""
    is_valid = F.expr("verdict = 'sound'")
    return _with_load_ok(
        parse_responses(responses).select(
            *RESPONSE_KEY,
            "verdict",
            F.when(is_valid, F.col("n_hours")).alias("n_hours"),
            F.when(is_valid, count_missing_values()).alias("n_nulls"),
        )
    )


def get_latest_records_per_run(files: DataFrame) -> DataFrame:
    """Deduplicate valid files' records by run and id, preferring the file name that sorts last."""
    records = materialize(typed_records(files))
    valid_updates = get_valid_updates(records, validate_csv_files(records))
    latest = latest_per_key(valid_updates, [*LISTING_KEY, "run_ts"], ["source_file"])
    return latest.selectExpr(*LISTING_COLUMNS, "source_file", "run_ts AS ingested_at")


def find_duplicate_drops(files: DataFrame) -> DataFrame:
    """Return CSV files that duplicate an earlier file, with the original file and `copy_no`.

    Files are compared by SHA-256 digest to avoid shuffling their contents.
    """
    digests = materialize(
        files.filter(is_csv_file() & F.expr("content != ''")).selectExpr(
            *CSV_FILE_KEY, "sha2(content, 256) AS digest"
        )
    )
    originals = (
        digests.groupBy("digest")
        .agg(
            F.expr("min(struct(run_ts, file_name)) AS original"),
            F.expr("count(*) AS sent"),
        )
        .filter("sent > 1")
    )
    duplicates = join_per_group(digests, originals, ["digest"], "file_name")
    return (
        with_running_total(duplicates, ["digest"], ["run_ts", "file_name"], weight="1")
        .filter("weight_before > 0")
        .selectExpr(
            *CSV_FILE_KEY,
            "original.file_name AS first_file_name",
            "original.run_ts AS first_run_ts",
            "weight_before AS copy_no",
        )
    )


def validate_listing_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the recorded listing files to identify those that would fail to load."""
    return validate_files(read_table(spark, data_dir, "listing_drops"))


def validate_weather_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the saved weather responses to identify those that would fail to load."""
    return validate_responses(read_table(spark, data_dir, "weather_payloads"))


def flatten_weather_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid responses into hourly readings, keeping every fetched version of an hour."""
    return get_valid_readings(
        parse_responses(read_table(spark, data_dir, "weather_payloads"))
    )


def last_file_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each run's upserts, taking each id from the valid file whose name sorts last."""
    return get_latest_records_per_run(read_table(spark, data_dir, "listing_drops"))


def resent_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find redelivered files, which would restore stale values if loaded."""
    return find_duplicate_drops(read_table(spark, data_dir, "listing_drops"))
