"""Helpers for starting and draining streaming queries.

Every query takes `poll_seconds`. A number sets the trigger interval of a long-running query; `None`
processes the available input and stops. A query restarted on the same warehouse resumes from its
checkpoint. An interrupted batch is retried, so every batch handler is idempotent.

No query has a watermark: corrections and redeliveries are handled however late they arrive. State
is therefore never evicted, and is stored in RocksDB so that it isn't limited by the heap.
"""

import threading
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from forecourt.session import is_single_process
from forecourt.sources.warehouse import Warehouse

_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_settings_lock = threading.Lock()


@contextmanager
def _apply_stream_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily set session defaults for a query to copy at startup, keeping user overrides."""
    settings = dict(_STATE_STORE_SETTINGS)
    if is_single_process(spark):
        # Each partition has its own state store, and these are never coalesced.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _settings_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def start(
    writer: DataStreamWriter,
    warehouse: Warehouse,
    name: str,
    poll_seconds: float | None,
) -> StreamingQuery:
    """Start a streaming query with its checkpoint in the warehouse, next to its output tables."""
    if poll_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{poll_seconds} seconds")
    with _apply_stream_settings(warehouse.spark):
        return writer.start(checkpointLocation=f"{warehouse.root}/checkpoints/{name}")


def for_each_batch(
    df: DataFrame, handler: Callable[[DataFrame], None], warehouse: Warehouse
) -> DataStreamWriter:
    """Build a writer that passes each micro-batch's new rows or updated aggregates to `handler`."""

    def process_and_compact(batch: DataFrame, _: int) -> None:
        handler(batch)
        warehouse.fold_changes()

    return df.writeStream.outputMode("update").foreachBatch(process_and_compact)


def drain(*queries: StreamingQuery) -> None:
    """Wait for the queries to process all available input, then stop them."""
    try:
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()


def deduplicate_stream(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by key, however far apart the duplicates arrive.

    On a stream, `dropDuplicates` shuffles every duplicate, so a frequently redelivered row would
    cause skew. Duplicates within each Arrow batch are therefore dropped before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "_place", [np.arange(len(batch))]
            )
            first_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("_place", "min")]
            )
            yield batch.take(first_indices["_place_min"].combine_chunks())

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(list(keys))


def union_feeds(listings: DataFrame, weather: DataFrame) -> DataFrame:
    """Union the two streams with an `is_listing` flag, so that one writer can process both."""
    return listings.selectExpr("*", "true AS is_listing").unionByName(
        weather.selectExpr("*", "false AS is_listing"), allowMissingColumns=True
    )
