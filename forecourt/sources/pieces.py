"""Group the lines of large CSV files into chunks that can be parsed in parallel.

Quoted fields can contain line breaks, so Spark's CSV reader reads a multiline file in one task.
This module finds record boundaries with a running count of quotes. Each chunk is a self-contained
CSV file: a copy of the header followed by complete records.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.csv_text import BYTE_ORDER_MARK
from forecourt.operators.joins import join_per_group
from forecourt.operators.ordering import with_running_total
from forecourt.operators.sizing import get_shuffle_partitions
from forecourt.session import materialize
from forecourt.sources.files import FILE_KEY

PIECE_RECORDS = 2048

_LINE_ORDER_COLUMNS = ["block", "place"]
_CONCAT_LINES_SQL = (
    "array_join(sort_array(collect_list(struct(block, place, line))).line, '\\n')"
)


def _assign_record_numbers(lines_df: DataFrame) -> DataFrame:
    """Assign each line a `record` number, starting at 0 for the header.

    If a file has unbalanced quotes, its last record is unterminated. Only that record's first
    line is kept, which is enough to detect the error.
    """
    quote_count = """(octet_length(line) - octet_length(replace(line, '"')))"""
    text_df = lines_df.selectExpr(
        *FILE_KEY, *_LINE_ORDER_COLUMNS, "string(line) AS line"
    )
    flagged_df = with_running_total(
        text_df, FILE_KEY, _LINE_ORDER_COLUMNS, quote_count
    ).selectExpr(
        *text_df.columns,
        "int(weight_before % 2 = 0 AND line NOT IN ('', '\\r')) AS starts",
        "group_weight % 2 = 0 AS is_closed",
    )
    return materialize(
        with_running_total(flagged_df, FILE_KEY, _LINE_ORDER_COLUMNS, "starts")
        .filter("is_closed OR weight_before < group_weight")
        .selectExpr(*text_df.columns, "weight_before + starts - 1 AS record")
    )


def group_lines_into_chunks(lines_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Return one row per chunk, with the `files_df` columns, `records_before` and `content`.

    `lines_df` holds each file's lines, without the byte-order mark or line feeds; `block` and
    `place` define their order. A file with no header produces one chunk with null content.
    """
    lines_df = _assign_record_numbers(lines_df)
    file_stats_df = lines_df.groupBy(*FILE_KEY).agg(
        F.expr("max(record) AS last_record"),
        F.expr("sum(octet_length(line) + 1) AS line_bytes"),
    )
    headers_df = (
        lines_df.filter("record = 0")
        .groupBy(*FILE_KEY)
        .agg(F.expr(f"{_CONCAT_LINES_SQL} AS header"))
    )
    metadata_df = files_df.join(file_stats_df, FILE_KEY, "left").join(
        headers_df, FILE_KEY, "left"
    )
    bodies_df = (
        lines_df.filter("record > 0")
        .withColumn(
            "records_before",
            F.expr(f"int(record - 1 - (record - 1) % {PIECE_RECORDS})"),
        )
        .repartition(
            get_shuffle_partitions(lines_df.sparkSession), *FILE_KEY, "records_before"
        )
        .groupBy(*FILE_KEY, "records_before")
        .agg(F.expr(f"{_CONCAT_LINES_SQL} AS body"))
    )
    no_records_df = metadata_df.filter("last_record IS NULL OR last_record < 1")
    chunks_df = join_per_group(
        bodies_df, metadata_df, FILE_KEY, "records_before"
    ).unionByName(
        no_records_df.withColumn("records_before", F.lit(0)), allowMissingColumns=True
    )
    # Only the file size reveals a missing final newline. Modulo 3 ignores an optional 3-byte BOM.
    no_final_newline = f"last_record <= records_before + {PIECE_RECORDS} AND pmod(line_bytes - size, 3) = 1"
    content_sql = f"""'{BYTE_ORDER_MARK}' || header || coalesce('\\n' || body, '')
        || if({no_final_newline}, '', '\\n')"""
    return chunks_df.selectExpr(
        *files_df.columns,
        "records_before",
        f"try_validate_utf8({content_sql}) AS content",
    )
