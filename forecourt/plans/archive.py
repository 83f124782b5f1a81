"""Compact an archive of many small CSV drops into one typed table that retains every record."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType

from forecourt.functions.timestamps import utc_date
from forecourt.plans.replay import deliver_drops
from forecourt.schemas import LISTING_LOAD_ORDER, LISTING_UPDATES, build_schema
from forecourt.session import cached, new_scratch_path
from forecourt.sources.datasets import read_table
from forecourt.sources.drops import validate_csv_files, get_valid_updates, typed_records
from forecourt.sources.inbox import list_files, read_listed_csv_files
from forecourt.sources.storage import Folder

_SUBMITTED_RECORDS_SCHEMA = build_schema(LISTING_UPDATES, run_date=DateType())


def read_submitted_records(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the table written by `compact_drops`. Filters on `run_date` prune partitions."""
    return spark.read.schema(_SUBMITTED_RECORDS_SCHEMA).parquet(table_path)


def compact_drops(spark: SparkSession, archive_path: str, table_path: str) -> None:
    """Append records from the archive's valid CSV drops to a table partitioned by UTC run date.

    Only records missing from the table are added, so reruns are idempotent, even after an
    interrupted write. The source files are left in place.
    """
    csv_files = read_listed_csv_files(list_files(spark, archive_path), archive_path)
    with cached(typed_records(csv_files)) as records:
        new_records = get_valid_updates(records, validate_csv_files(records))
        if Folder(spark, table_path).holds():
            new_records = new_records.join(
                read_submitted_records(spark, table_path),
                LISTING_LOAD_ORDER,
                "left_anti",
            )
        by_day = new_records.withColumn("run_date", utc_date("run_ts")).hint(
            "rebalance", "run_date"
        )
        by_day.write.mode("append").partitionBy("run_date").parquet(table_path)


def compact_drop_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a dataset's recorded CSV drops to an archive, compact it and return the table."""
    root = new_scratch_path(spark, "compaction")
    archive_path = f"{root}/archive"
    table_path = f"{root}/submitted_records"
    deliver_drops(read_table(spark, data_dir, "listing_drops"), archive_path)
    compact_drops(spark, archive_path, table_path)
    return read_submitted_records(spark, table_path).drop("run_date")
