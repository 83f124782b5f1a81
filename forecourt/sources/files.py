"""Write and move named files in parallel on the executors.

Spark's writers generate their own file names and Spark can't move files, so these tasks
use Arrow file systems: local or mounted directories, HDFS, S3, GCS and Azure.
"""

import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from functools import cache
from posixpath import dirname
from shutil import copyfileobj
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt.operators.sizing import ensure_parallelism
from forecourt.session import new_scratch_path
from forecourt.sources.storage import Folder

FILE_KEY = ["subfolder", "file_name"]

_URI_PATTERN = re.compile(
    r"(?P<scheme>[a-z][a-z0-9]*):(?://(?P<authority>[^/]*))?(?P<path>/.*)", re.S
)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_COPY_BUFFER_BYTES = 1 << 20


def open_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop URI to an Arrow file system and path."""
    scheme, authority, path = _URI_PATTERN.fullmatch(uri).groups("")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    scheme = _ARROW_SCHEMES.get(scheme, scheme)
    return fs.FileSystem.from_uri(f"{scheme}://{authority}{quote(path)}")


def resolve_file_path(root: str, row: Mapping[str, str]) -> str:
    """Build a path under `root` from `subfolder` and `file_name`, rejecting path traversal."""
    segments = [row["subfolder"], row["file_name"]]
    if not segments[-1] or any(
        "/" in segment or segment in (".", "..") for segment in segments
    ):
        raise ValueError(f"Not a plain folder and file name: {segments}")
    return "/".join(filter(None, [root, *segments]))


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Iterate over batch rows as dicts. Each row represents a file or a large chunk of one."""
    return (row for batch in batches for row in batch.to_pylist())


def to_record_batch(rows: Sequence[tuple | dict], schema: StructType) -> pa.RecordBatch:
    """Convert rows to an Arrow record batch (the inverse of `iter_rows`)."""
    return pa.RecordBatch.from_struct_array(
        pa.array(rows, pa.struct(to_arrow_schema(schema)))
    )


def _sum_task_counts(task_counts_df: DataFrame) -> int:
    """Run the tasks and sum their file counts."""
    return sum(row.files for row in task_counts_df.collect())


def _atomic_file_writer(
    filesystem: fs.FileSystem, root: str
) -> Callable[[str], AbstractContextManager]:
    """Return an opener that writes to a temporary file and renames it, hiding partial writes.

    Each task uses its own temporary directory to avoid contention between writers.
    """
    temp_path = f"{root}/_drafts/{uuid.uuid4().hex}/draft"
    ensure_dir = cache(filesystem.create_dir)

    @contextmanager
    def open_atomic(target: str) -> Iterator[pa.NativeFile]:
        ensure_dir(dirname(temp_path))
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            yield stream
        ensure_dir(dirname(target))
        filesystem.move(temp_path, target)

    return open_atomic


def write_files(files_df: DataFrame, output_dir: str) -> int:
    """Write each (`subfolder`, `file_name`, `chunk`) row as a file and return the file count.

    An empty `subfolder` writes directly to `output_dir`. Task retries are idempotent.
    """
    uri = Folder(files_df.sparkSession, output_dir).uri

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (filesystem, root), num_written = open_file_system(uri), 0
        open_atomic = _atomic_file_writer(filesystem, root)
        for row in iter_rows(batches):
            with open_atomic(resolve_file_path(root, row)) as stream:
                stream.write(row["chunk"])
            num_written += 1
        yield pa.record_batch({"files": [num_written]})

    partitioned_df = ensure_parallelism(
        files_df.selectExpr(*FILE_KEY, "binary(chunk) AS chunk"), *FILE_KEY
    )
    return _sum_task_counts(partitioned_df.mapInArrow(write_partition, "files BIGINT"))


def write_lines(lines_df: DataFrame, output_dir: str, header: str) -> int:
    """Write `header` and the unordered lines of each `file_name`, and return the file count.

    Spark first writes part files, using multiple tasks for a large file. A single task then only
    has to concatenate each file's parts. File names must not require path escaping.
    """
    spark = lines_df.sparkSession
    uri, parts_uri = (
        Folder(spark, path).uri
        for path in (output_dir, new_scratch_path(spark, "parts"))
    )
    rebalanced_df = lines_df.select("file_name", "line").hint("rebalance", "file_name")
    rebalanced_df.write.partitionBy("file_name").text(parts_uri, compression="none")

    def list_partition_dirs(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        scratch_fs, parts_root = open_file_system(parts_uri)
        for _ in iter_rows(batches):
            entries = scratch_fs.get_file_info(fs.FileSelector(parts_root))
            paths = [
                entry.path
                for entry in entries
                if entry.base_name.startswith("file_name=")
            ]
            yield pa.record_batch({"parts": pa.array(paths, pa.string())})

    def concat_part_files(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        (output_fs, root), (scratch_fs, _), num_written = (
            open_file_system(uri),
            open_file_system(parts_uri),
            0,
        )
        open_atomic = _atomic_file_writer(output_fs, root)
        for partition_dir in (row["parts"] for row in iter_rows(batches)):
            with open_atomic(f"{root}/{partition_dir.rpartition('=')[2]}") as stream:
                stream.write(f"{header}\n".encode())
                for part in scratch_fs.get_file_info(fs.FileSelector(partition_dir)):
                    if part.base_name.startswith("part-"):
                        with scratch_fs.open_input_file(part.path) as source:
                            copyfileobj(source, stream, _COPY_BUFFER_BYTES)
            num_written += 1
        yield pa.record_batch({"files": [num_written]})

    dirs_df = spark.range(1, numPartitions=1).mapInArrow(
        list_partition_dirs, "parts STRING"
    )
    partitioned_df = dirs_df.repartition(spark.sparkContext.defaultParallelism)
    return _sum_task_counts(
        partitioned_df.mapInArrow(concat_part_files, "files BIGINT")
    )


def move_files(moves_df: DataFrame, source_dir: str, target_dir: str) -> int:
    """Move files between directories on the same file system and return the number moved.

    Each row identifies a file by `subfolder` and `file_name`, and its destination by
    `target_subfolder`. A file is moved only if its `size` and `modified_ns` still match, so
    retries are idempotent and a newer file with the same name is left in place.
    """
    spark = moves_df.sparkSession
    source_uri = Folder(spark, source_dir).uri
    target_uri = Folder(spark, target_dir).uri

    def move_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, source_root = open_file_system(source_uri)
        _, target_root = open_file_system(target_uri)
        ensure_dir = cache(filesystem.create_dir)
        num_moved = 0
        for row in iter_rows(batches):
            source = resolve_file_path(source_root, row)
            file_info = filesystem.get_file_info(source)
            if (file_info.size, file_info.mtime_ns) == (
                row["size"],
                row["modified_ns"],
            ):
                target = resolve_file_path(
                    target_root, {**row, "subfolder": row["target_subfolder"]}
                )
                ensure_dir(dirname(target))
                filesystem.move(source, _find_unused_path(filesystem, target))
                num_moved += 1
        yield pa.record_batch({"files": [num_moved]})

    columns = ["subfolder", "file_name", "size", "modified_ns", "target_subfolder"]
    partitioned_df = moves_df.selectExpr(*columns).repartition(
        spark.sparkContext.defaultParallelism, "file_name"
    )
    return _sum_task_counts(partitioned_df.mapInArrow(move_partition, "files BIGINT"))


def _find_unused_path(filesystem: fs.FileSystem, path: str) -> str:
    """Return `path`, adding a random file name prefix if needed to avoid overwriting a file."""
    if filesystem.get_file_info(path).type == fs.FileType.NotFound:
        return path
    parent_dir, _, name = path.rpartition("/")
    return f"{parent_dir}/{uuid.uuid4().hex[:12]}~{name}"
