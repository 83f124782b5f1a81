"""Choose join strategies, parallelism and batch sizes based on data size."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Size on disk. Leaves headroom for hourly readings, which expand about 30x in a hash table.
_HASHED_BYTES_PER_TASK = 4 << 20
_HASHED_ROWS_PER_TASK = 1_000_000
_BROADCAST_ROWS = 1_000_000
_SCANNED_BYTES_PER_TASK = 128 << 20


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is very large for a source of unknown size."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def row_bytes_sql(df: DataFrame) -> str:
    """Return SQL for an upper bound on the hash table memory used by a row of scalar columns."""
    string_sizes = (
        f"coalesce(octet_length({name}), 0)"
        for name, dtype in df.dtypes
        if dtype == "string"
    )
    return " + ".join([f"{32 * (len(df.columns) + 1)}L", *string_sizes])


def never_broadcast(df: DataFrame) -> DataFrame:
    """Add a shuffle join hint to a stored table that is unique on the join key.

    Spark chooses broadcast joins by file size, and weather data compresses so well that millions
    of rows look small. Use a shuffle hash join while each partition safely fits in memory, and
    otherwise a sort-merge join, which can spill.
    """
    fits_in_memory = (
        estimate_size_bytes(df)
        <= get_shuffle_partitions(df.sparkSession) * _HASHED_BYTES_PER_TASK
    )
    return df.hint("shuffle_hash" if fits_in_memory else "merge")


def hint_shuffle_join(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a shuffle hash join if `max_rows` is small, else sort-merge. Assumes no hot keys."""
    # A join to a bucketed table may run with as few tasks as there are cores.
    n_tasks = min(
        get_shuffle_partitions(df.sparkSession),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    return df.hint(
        "shuffle_hash" if max_rows <= n_tasks * _HASHED_ROWS_PER_TASK else "merge"
    )


def prepare_join_side(df: DataFrame, max_rows: int) -> DataFrame:
    """Prepare `df`, with at most `max_rows` rows and no hot keys, to join a much larger table.

    It is broadcast only if it is within both the row limit and Spark's own size threshold.
    """
    return df if max_rows <= _BROADCAST_ROWS else hint_shuffle_join(df, max_rows)


def ensure_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition for expensive work, unless `df` is streaming or its scan uses every core."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or estimate_size_bytes(df) >= n_cores * _SCANNED_BYTES_PER_TASK:
        return df
    return df.repartition(n_cores, *keys)


def chunk_batches(
    batches: Iterable[pa.RecordBatch],
    size_fn: Callable[[pa.RecordBatch], int],
    target_size: int,
) -> Iterator[list[pa.RecordBatch]]:
    """Group a task's batches into chunks of about `target_size` to bound its memory use."""
    chunk, size = [], 0
    for batch in batches:
        chunk.append(batch)
        size += size_fn(batch)
        if size >= target_size:
            yield chunk
            chunk, size = [], 0
    if size:
        yield chunk
