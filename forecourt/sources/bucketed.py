"""Read and write Parquet directories that are bucketed and sorted by key.

Spark only reads bucketing metadata from the catalog, so each directory is registered as an
external table. The table name is derived from the path, and any session recreates it if missing.
"""

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_BUCKET_BYTES = 128 << 20


def _snapshot_table_name(path: str) -> str:
    return f"forecourt_snapshot_{hashlib.sha256(path.encode()).hexdigest()[:24]}"


def bucketing_clause(keys: Sequence[str], num_buckets: int) -> str:
    """Build the `CLUSTERED BY` DDL clause for a bucketed table."""
    # Composite keys are sorted in reverse column order, which a join on those keys can't use.
    sort_clause = f"SORTED BY ({keys[0]})" if len(keys) == 1 else ""
    return (
        f"CLUSTERED BY ({', '.join(keys)}) {sort_clause} INTO {num_buckets:d} BUCKETS"
    )


def write(df: DataFrame, path: str, keys: Sequence[str], expected_bytes: int) -> int:
    """Write `df` to a new directory with one file per bucket and return the bucket count.

    Files are sorted by the last key first, so a filter on an hour skips most Parquet pages.
    """
    spark = df.sparkSession
    target_buckets = max(
        spark.sparkContext.defaultParallelism, expected_bytes // _BUCKET_BYTES
    )
    num_buckets = min(
        target_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    writer = df.repartition(num_buckets, *keys).write.bucketBy(num_buckets, *keys)
    writer.sortBy(*reversed(keys)).saveAsTable(
        _snapshot_table_name(path), format="parquet", path=path
    )
    return num_buckets


def read(
    spark: SparkSession,
    path: str,
    schema: StructType,
    keys: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    """Read a table saved by `write`. Joining or grouping it by `keys` needs no shuffle."""
    table_name = _snapshot_table_name(path)
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {table_name} ({schema.toDDL()}) USING parquet
        {bucketing_clause(keys, num_buckets)} LOCATION :path""",
        {"path": path},
    )
    return spark.table(table_name)
