"""Quarantine invalid records and recover valid ones from files that a load would reject."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.schemas import (
    TIMESTAMP,
    INT,
    LISTING_COLUMNS,
    LISTING_DROPS,
    LISTING_LOAD_ORDER,
    LISTING_UPDATES,
    TEXT,
    build_schema,
)
from forecourt.session import cached, run_concurrently, new_scratch_path, materialize
from forecourt.sources.datasets import read_table
from forecourt.sources.drops import (
    CSV_FILE_KEY,
    to_listing_updates,
    field_text,
    parse_csv_files,
)
from forecourt.sources.tables import KeyedTable

_ERROR_SCHEMA = build_schema(
    file_name=TEXT,
    run_ts=TIMESTAMP,
    line_no=INT,
    reason=TEXT,
    column_name=TEXT,
    field_text=TEXT,
)
_QUARANTINE_SCHEMA = build_schema(
    _ERROR_SCHEMA, **{field_text(name): TEXT for name in LISTING_COLUMNS}
)


def _first_error() -> Column:
    """Return an error for the first empty or unparsable column, else a duplicate id, else null."""

    def error_struct_sql(reason: str, name: str) -> str:
        raw_value = f"nullif({field_text(name)}, '')"
        return f"struct({reason} AS reason, '{name}' AS column_name, {raw_value} AS field_text)"

    branches = [
        f"WHEN {name} IS NULL THEN "
        + error_struct_sql(f"if({field_text(name)} = '', 'empty', 'unparsable')", name)
        for name in LISTING_COLUMNS
    ]
    duplicate_error = error_struct_sql("'repeat'", "listing_id")
    return F.expr(
        f"CASE {' '.join(branches)} WHEN is_repeated THEN {duplicate_error} END"
    )


class Quarantine:
    """Three tables under `root` that together store everything processed by `sort_out`.

    `accepted` holds valid records, typed and ready to merge. `quarantined` holds invalid records
    with their error reason and raw fields. `set_aside` holds malformed files in full, since they
    can't be split into records.
    """

    def __init__(self, spark: SparkSession, root: str):
        record_key = [*CSV_FILE_KEY, "line_no"]
        self.accepted = KeyedTable(
            spark, f"{root}/accepted", LISTING_UPDATES, LISTING_LOAD_ORDER
        )
        self.quarantined = KeyedTable(
            spark, f"{root}/quarantined", _QUARANTINE_SCHEMA, record_key
        )
        self.set_aside = KeyedTable(
            spark, f"{root}/set_aside", LISTING_DROPS, CSV_FILE_KEY
        )

    def sort_out(self, files: DataFrame) -> None:
        """Route each CSV record in `files` to the appropriate table. This is idempotent."""
        file_id_key = [*CSV_FILE_KEY, "listing_id"]
        with cached(parse_csv_files(files)) as records:
            id_checks = records.groupBy(*file_id_key).agg(
                F.expr("bool_or(bad_layout) AS is_broken"),
                F.expr("count(*) > 1 AS is_repeated"),
            )
            flagged_ids = materialize(id_checks.filter("is_broken OR is_repeated"))
            malformed = flagged_ids.filter("is_broken").select(*CSV_FILE_KEY).distinct()
            checked = (
                records.filter("line_no IS NOT NULL")
                .join(malformed, CSV_FILE_KEY, "left_anti")
                .join(flagged_ids, file_id_key, "left")
                .withColumn("fault", _first_error())
            )
            valid_records = to_listing_updates(checked.filter("fault IS NULL"))
            invalid_records = checked.filter("fault IS NOT NULL").select("*", "fault.*")
            run_concurrently(
                files.sparkSession,
                lambda: self.accepted.upsert(valid_records),
                lambda: self.quarantined.upsert(invalid_records),
                lambda: self.set_aside.upsert(
                    files.join(malformed, CSV_FILE_KEY, "left_semi")
                ),
            )
        for table in (self.accepted, self.quarantined, self.set_aside):
            table.fold_changes()


def quarantine_listing_records(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Split listing files into accepted and quarantined records, and return the record errors."""
    quarantine = Quarantine(spark, location or new_scratch_path(spark, "quarantine"))
    quarantine.sort_out(read_table(spark, data_dir, "listing_drops"))
    return quarantine.quarantined.read().select(*_ERROR_SCHEMA.fieldNames())
