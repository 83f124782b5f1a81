"""List inbox CSV files on the executors and read them with Spark's built-in file sources.

Those sources skip empty files and names starting with `_` or `.`, and can't open names containing
a colon. Such files must still be loaded or rejected, so the file listing is the source of truth
and tasks read just these few files directly.

Files are either at the inbox root or in delivery folders named `yyyyMMdd_HHmmss` after their UTC
run time. A file's `run_ts` is that timestamp, or otherwise the time of the load that discovers it.
"""

import re
from codecs import BOM_UTF8
from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, datetime
from functools import partial, reduce
from io import BufferedReader

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from forecourt.operators.joins import join_per_group
from forecourt.operators.sizing import row_bytes_sql
from forecourt.schemas import BIGINT, TIMESTAMP, TEXT, build_schema
from forecourt.session import materialize_with_metrics
from forecourt.sources.drops import CSV_SUFFIX, is_csv_file
from forecourt.sources.files import (
    FILE_KEY,
    to_record_batch,
    open_file_system,
    resolve_file_path,
    iter_rows,
)
from forecourt.sources.pieces import group_lines_into_chunks
from forecourt.sources.storage import Folder

FILE_METADATA_SCHEMA = build_schema(
    subfolder=TEXT, file_name=TEXT, run_ts=TIMESTAMP, size=BIGINT, modified_ns=BIGINT
)
FILE_COLUMNS = FILE_METADATA_SCHEMA.fieldNames()
MAX_WHOLE_FILE_BYTES = 16 << 20

_PARSED_BYTES_PER_TASK = 32 << 20
_DELIVERY_FOLDER_PATTERN = re.compile(r"\d{8}_\d{6}(\.\d{1,6})?")
_IS_SKIPPED_BY_SPARK_SQL = "(size = 0 OR file_name RLIKE '^[._]|:')"


def _parse_delivery_time(folder_name: str) -> datetime | None:
    if not _DELIVERY_FOLDER_PATTERN.fullmatch(folder_name):
        return None
    try:
        return datetime.fromisoformat(folder_name).replace(tzinfo=UTC)
    except ValueError:
        return None


def _list_entries(uri: str, subfolder: str = "") -> list[fs.FileInfo]:
    filesystem, root = open_file_system(uri)
    return filesystem.get_file_info(
        fs.FileSelector(f"{root}/{subfolder}", allow_not_found=True)
    )


def _list_subfolder_files(
    subfolders_df: DataFrame, uri: str, default_run_ts: datetime | None
) -> DataFrame:
    def list_file_metadata(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for subfolder in (row["subfolder"] for row in iter_rows(batches)):
            run_ts = _parse_delivery_time(subfolder) or default_run_ts
            files = (entry for entry in _list_entries(uri, subfolder) if entry.is_file)
            rows = [
                (subfolder, f.base_name, run_ts or f.mtime, f.size, f.mtime_ns)
                for f in files
            ]
            yield to_record_batch(rows, FILE_METADATA_SCHEMA)

    return subfolders_df.mapInArrow(list_file_metadata, FILE_METADATA_SCHEMA)


def _create_root_folder_df(spark: SparkSession) -> DataFrame:
    return spark.range(1, numPartitions=1).selectExpr("'' AS subfolder")


def list_files(
    spark: SparkSession, input_dir: str, default_run_ts: datetime | None = None
) -> DataFrame:
    """Return `FILE_COLUMNS` for every file, CSV or not, in `input_dir` and its delivery folders.

    Files outside delivery folders use `default_run_ts`, or their modification time if it is unset.
    """
    uri = Folder(spark, input_dir).uri

    def list_delivery_folders(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for root_row in iter_rows(batches):
            names = (
                entry.base_name for entry in _list_entries(uri) if not entry.is_file
            )
            yield pa.record_batch(
                {
                    "subfolder": [
                        root_row["subfolder"],
                        *filter(_parse_delivery_time, names),
                    ]
                }
            )

    subfolders_df = _create_root_folder_df(spark).mapInArrow(
        list_delivery_folders, "subfolder STRING"
    )
    return _list_subfolder_files(
        subfolders_df.repartition(spark.sparkContext.defaultParallelism),
        uri,
        default_run_ts,
    )


def _scan_csv_files(
    reader: DataFrameReader, uri: str, subfolders: Sequence[str]
) -> DataFrame:
    """Scan the CSV files in `subfolders`, adding the `FILE_KEY` and `_metadata` columns."""
    paths = [uri] if "" in subfolders else [f"{uri}/{name}" for name in subfolders]
    escaped_paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths]
    df = reader.load(
        escaped_paths, pathGlobFilter=f"*{CSV_SUFFIX}", recursiveFileLookup=True
    )
    # Paths are percent-encoded except for plus signs, which would otherwise decode to spaces.
    segments = "split(url_decode(replace(_metadata.file_path, '+', '%2B')), '/+')"
    depth = len(re.split("/+", uri))
    return df.selectExpr(
        "*",
        "_metadata",
        f"array_join(slice({segments}, {depth + 1}, size({segments}) - {depth + 1}), '/') AS subfolder",
        f"element_at({segments}, -1) AS file_name",
    ).filter(F.col("subfolder").isin(subfolders) & ~F.col("file_name").contains(":"))


def _read_whole_files(
    uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = open_file_system(uri)
    for row in iter_rows(batches):
        with filesystem.open_input_file(resolve_file_path(root, row)) as stream:
            yield pa.RecordBatch.from_pylist([{**row, "content": stream.read()}])


def _read_lines(
    uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = open_file_system(uri)
    for row in iter_rows(batches):
        with BufferedReader(
            filesystem.open_input_file(resolve_file_path(root, row))
        ) as stream:
            stream.seek(len(BOM_UTF8) * (stream.read(len(BOM_UTF8)) == BOM_UTF8))
            for block, lines in enumerate(
                iter(partial(stream.readlines, MAX_WHOLE_FILE_BYTES), [])
            ):
                yield pa.RecordBatch.from_pylist(
                    [
                        {
                            **row,
                            "block": block,
                            "place": index,
                            "line": line.removesuffix(b"\n"),
                        }
                        for index, line in enumerate(lines)
                    ]
                )


def read_listed_csv_files(
    files_df: DataFrame, input_dir: str, whole_bytes: int = MAX_WHOLE_FILE_BYTES
) -> DataFrame:
    """Read the CSV files listed in `files_df` from `input_dir`.

    Each row has the file metadata, `records_before` and `content` (null if not valid UTF-8).
    Files up to `whole_bytes` are one row each; larger ones are split by `group_lines_into_chunks`.
    """
    spark = files_df.sparkSession
    is_small = f"size <= {whole_bytes:d}"
    uri = Folder(spark, input_dir).uri
    csv_files_df, metrics = materialize_with_metrics(
        files_df.filter(is_csv_file()),
        n_bytes=f"coalesce(sum({row_bytes_sql(files_df)}), 0)",
        small_bytes=f"sum(if({is_small}, size, 0))",
        small_in=f"collect_set(if({is_small}, subfolder, NULL))",
        large_in=f"collect_set(if({is_small}, NULL, subfolder))",
        passed_over=f"count_if({_IS_SKIPPED_BY_SPARK_SQL})",
    )

    def add_skipped_files_and_metadata(
        scanned_df: DataFrame, size_filter: str, read_fn
    ) -> DataFrame:
        if metrics["passed_over"]:
            skipped_df = csv_files_df.filter(
                f"{size_filter} AND {_IS_SKIPPED_BY_SPARK_SQL}"
            ).select(*FILE_KEY)
            partitioned_df = skipped_df.repartition(
                spark.sparkContext.defaultParallelism
            )
            scanned_df = scanned_df.union(
                partitioned_df.mapInArrow(partial(read_fn, uri), scanned_df.schema)
            )
        metadata_df = csv_files_df.filter(size_filter)
        return join_per_group(
            scanned_df,
            metadata_df,
            FILE_KEY,
            scanned_df.columns[-1],
            n_bytes=metrics["n_bytes"],
        )

    content_dfs = [
        csv_files_df.limit(0).selectExpr("*", "0 AS records_before", "'' AS content")
    ]
    if metrics["small_in"]:
        binary_df = _scan_csv_files(
            spark.read.format("binaryFile"), uri, metrics["small_in"]
        )
        small_df = binary_df.filter(f"length > 0 AND length <= {whole_bytes:d}")
        # Coalesce, since Spark's per-file open cost would otherwise create a task per few files.
        num_cores = spark.sparkContext.defaultParallelism
        num_partitions = num_cores * (
            metrics["small_bytes"] // (num_cores * _PARSED_BYTES_PER_TASK) + 1
        )
        whole_files_df = add_skipped_files_and_metadata(
            small_df.select(*FILE_KEY, "content").coalesce(num_partitions),
            is_small,
            _read_whole_files,
        )
        content_dfs.append(
            whole_files_df.selectExpr(
                *FILE_COLUMNS, "0", "try_validate_utf8(string(content))"
            )
        )
    if metrics["large_in"]:
        lines_df = (
            _scan_csv_files(
                spark.read.format("text").option("lineSep", "\n"),
                uri,
                metrics["large_in"],
            )
            .filter(f"_metadata.file_size > {whole_bytes:d}")
            .selectExpr(
                *FILE_KEY,
                "_metadata.file_block_start AS block",
                "monotonically_increasing_id() AS place",
                "binary(value) AS line",
            )
        )
        is_large = f"NOT {is_small}"
        content_dfs.append(
            group_lines_into_chunks(
                add_skipped_files_and_metadata(lines_df, is_large, _read_lines),
                csv_files_df.filter(is_large),
            )
        )
    return reduce(DataFrame.union, content_dfs)


def read_csv_files(
    spark: SparkSession, input_dir: str, whole_bytes: int = MAX_WHOLE_FILE_BYTES
) -> DataFrame:
    """List `input_dir` non-recursively and read its CSV files with `read_listed_csv_files`."""
    files_df = _list_subfolder_files(
        _create_root_folder_df(spark), Folder(spark, input_dir).uri, None
    )
    return read_listed_csv_files(files_df, input_dir, whole_bytes)
