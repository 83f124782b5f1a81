"""Parse CSV file contents into typed listing records, and format listings as CSV.

Only files whose names end in `.csv` are read. Columns are matched by exact header name, in any
order; extra columns are ignored and no text is trimmed or reinterpreted. A valid file has the
verdict `sound`. Otherwise, its verdict is the first of these validation errors that applies:

- `layout`: the file is unreadable, its quoting is malformed, its header doesn't contain each
  listing column exactly once, or a record's field count differs from the header's;
- `value`: a listing column's field is empty or cannot be parsed;
- `repeat`: the file contains a duplicate `listing_id`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions import csv_text
from forecourt.functions.numbers import amount_text, parse_amount, parse_integer
from forecourt.functions.timestamps import iso_utc, parse_instant
from forecourt.functions.vehicles import is_complete_listing
from forecourt.operators.sizing import ensure_parallelism
from forecourt.schemas import AMOUNT, TIMESTAMP, INT, LISTING, LISTING_COLUMNS, TEXT

CSV_SUFFIX = ".csv"
CSV_FILE_KEY = ["file_name", "run_ts"]
CSV_HEADER = ",".join(LISTING_COLUMNS)

# A file loaded as a single row is parsed in blocks of this many records.
_RECORDS_PER_BLOCK = 2048

_PARSERS = {
    TEXT: lambda col_name: F.expr(f"if({col_name} = '', NULL, {col_name})"),
    TIMESTAMP: parse_instant,
    INT: parse_integer,
    AMOUNT: parse_amount,
}
_FORMATTERS = {
    TEXT: csv_text.quote,
    TIMESTAMP: iso_utc,
    INT: lambda col_name: F.expr(f"CAST({col_name} AS STRING)"),
    AMOUNT: amount_text,
}


def is_csv_file() -> Column:
    """Return whether `file_name` has the `.csv` suffix required by the loader."""
    return F.expr(f"endswith(file_name, '{CSV_SUFFIX}')")


def field_text(column: str) -> str:
    """Return the name of the raw text column that `parse_csv_files` adds for a listing column."""
    return f"{column}_text"


def _split_records(chunks: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    """Explode file chunks into one row per CSV record.

    Each row includes the header's field count (`width`) and the indices of the listing columns
    in the header (`places`).
    """
    required_cols = f"split('{CSV_HEADER}', ',')"
    header_ok = f"forall({required_cols}, name -> size(filter(header, given -> given = name)) = 1)"
    indices = f"transform({required_cols}, name -> CAST(array_position(header, name) - 1 AS INT))"
    return (
        chunks.withColumn("lines", csv_text.split_records("content"))
        .withColumn("header", csv_text.split_fields("get(lines, 0)"))
        .withColumn("header", csv_text.unquote_all("header"))
        .selectExpr(
            "*", "size(header) AS width", f"if({header_ok}, {indices}, NULL) AS places"
        )
        .selectExpr(
            "*", "posexplode_outer(slice(lines, 2, size(lines))) AS (position, record)"
        )
        .selectExpr(
            *passthrough_cols,
            "width",
            "places",
            "record",
            "records_before + position + 1 AS line_no",
        )
    )


def _split_and_repartition_records(
    files: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Split whole files into records and repartition to spread large files across many tasks."""
    chunks = ensure_parallelism(files, *CSV_FILE_KEY).selectExpr(
        "*", "0 AS records_before"
    )
    block_id = F.expr(f"line_no div {_RECORDS_PER_BLOCK}")
    return _split_records(chunks, passthrough_cols).repartition(*CSV_FILE_KEY, block_id)


def parse_csv_files(
    files: DataFrame, passthrough_cols: Sequence[str] = CSV_FILE_KEY
) -> DataFrame:
    """Parse the `content` of each CSV file in `files` into typed records.

    A file may be a single row, or chunks with `records_before` offsets, as read from an inbox.

    Each output row has its file's `passthrough_cols`, a 1-based `line_no`, a `bad_layout` flag,
    the listing columns (null if empty or unparsable) and their raw text (see `field_text`). A file
    with no records yields one row with a null `line_no`, so that every file is validated.
    """
    raw_fields = {
        field_text(name): csv_text.unquote(f"get(fields, places[{index}])")
        for index, name in enumerate(LISTING_COLUMNS)
    }
    malformed = "line_no IS NOT NULL AND (fields IS NULL OR size(fields) != width)"
    split = (
        _split_records
        if "records_before" in files.columns
        else _split_and_repartition_records
    )
    return (
        split(files.filter(is_csv_file()), passthrough_cols)
        .withColumn("fields", csv_text.split_fields("record"))
        .withColumns(
            {"bad_layout": F.expr(f"places IS NULL OR ({malformed})"), **raw_fields}
        )
        .withColumns(
            {f.name: _PARSERS[f.dataType](field_text(f.name)) for f in LISTING}
        )
        .drop("width", "places", "record", "fields")
    )


def typed_records(
    files: DataFrame, passthrough_cols: Sequence[str] = CSV_FILE_KEY
) -> DataFrame:
    """Return the output of `parse_csv_files` without the raw text columns."""
    return parse_csv_files(files, passthrough_cols).drop(
        *map(field_text, LISTING_COLUMNS)
    )


def validate_csv_files(
    records: DataFrame, group_cols: Sequence[str] = CSV_FILE_KEY
) -> DataFrame:
    """Return each parsed file's `verdict` and `n_records` (null if the layout is invalid)."""
    listing_stats = records.groupBy(*group_cols, "listing_id").agg(
        F.expr("bool_or(bad_layout) AS bad_layout"),
        F.bool_or(F.isnotnull("line_no") & ~is_complete_listing()).alias("bad_value"),
        F.expr("count(line_no) AS uses"),
    )
    verdict_sql = """CASE
        WHEN bool_or(bad_layout) THEN 'layout'
        WHEN bool_or(bad_value) THEN 'value'
        WHEN max(uses) > 1 THEN 'repeat'
        ELSE 'sound'
    END AS verdict"""
    return listing_stats.groupBy(*group_cols).agg(
        F.expr(verdict_sql),
        F.expr("if(bool_or(bad_layout), NULL, sum(uses)) AS n_records"),
    )


def to_listing_updates(records: DataFrame) -> DataFrame:
    """Convert parsed records to the typed listing feed schema, tagged with their source file."""
    return records.filter("line_no IS NOT NULL").selectExpr(
        *LISTING_COLUMNS, "file_name AS source_file", "line_no", "run_ts"
    )


def get_valid_updates(records: DataFrame, validation_results: DataFrame) -> DataFrame:
    """Return the records from valid files, converted by `to_listing_updates`."""
    invalid_files = validation_results.filter("verdict != 'sound'")
    return to_listing_updates(records.join(invalid_files, CSV_FILE_KEY, "left_anti"))


def format_csv_record() -> Column:
    """Format a listing as a CSV record in `CSV_HEADER` order, without a line terminator.

    Nulls are written as empty fields.
    """
    fields = [F.coalesce(_FORMATTERS[f.dataType](f.name), F.lit("")) for f in LISTING]
    return F.concat_ws(",", *fields)
