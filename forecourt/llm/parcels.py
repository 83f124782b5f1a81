"""Shuffle large numbers of narrow integer rows as compressed blocks (parcels).

Spark's per-row overhead is several times the size of a few small integers. Each task therefore
packs rows for the same bucket into parcels, which Spark partitions and sorts instead. Within a
task, rows are stored as an int64 matrix of shape (n_columns, n_rows).
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.arrays import sizes_to_offsets, split_batches_by_key, chunk_ranges
from forecourt.operators.sizing import chunk_batches

Batches = Iterable[pa.RecordBatch]

PARCEL_SCHEMA = (
    "bucket long, n_rows long, kind long, width long, ordered long, data binary"
)

_ARROW_SCHEMA = pa.schema(
    dict.fromkeys(["bucket", "n_rows", "kind", "width", "ordered"], pa.int64())
    | {"data": pa.binary()}
)
_TABLE_KIND = -1
_PARCEL_ROWS = 1 << 14
_ROWS_PER_CHUNK = 150_000


def _byte_planes(rows: np.ndarray) -> np.ndarray:
    """Return a (column, byte, row) view, so the high bytes of small integers form runs."""
    return rows.view(np.uint8).reshape(*rows.shape, 8).swapaxes(1, 2)


def pack_parcels(
    rows: np.ndarray, buckets: np.ndarray, kind: int = _TABLE_KIND, ordered: int = 0
) -> pa.RecordBatch:
    """Pack rows into parcels by bucket. Omit `kind` to build a lookup table for `join_parcels`.

    Buckets and kinds are numbered from 0. Each parcel is sorted by the column at index `ordered`,
    which is delta-encoded.
    """
    order = np.lexsort(
        (rows[ordered], buckets.astype(np.min_scalar_type(buckets.max(initial=0))))
    )
    rows, buckets = rows.take(order, axis=1), buckets[order]
    is_start = np.diff(buckets, prepend=-1) != 0
    is_start[::_PARCEL_ROWS] = True
    rows[ordered] = np.where(is_start, rows[ordered], np.diff(rows[ordered], prepend=0))
    offsets = np.append(np.flatnonzero(is_start), len(order))
    planes = _byte_planes(rows)
    codec = pa.Codec("zstd")
    data = [
        codec.compress(planes[..., start:end].ravel(), asbytes=True)
        for start, end in pairwise(offsets)
    ]
    metadata = (np.full(len(data), value) for value in (kind, len(rows), ordered))
    return pa.record_batch(
        [buckets[is_start], np.diff(offsets), *metadata, data], schema=_ARROW_SCHEMA
    )


def unpack_parcels(parcels: Batches, width: int) -> np.ndarray:
    """Unpack parcels into one matrix, zero-padding rows with fewer than `width` columns."""
    records = [parcel for batch in parcels for parcel in batch.to_pylist()]
    offsets = sizes_to_offsets([parcel["n_rows"] for parcel in records])
    rows = np.zeros((width, offsets[-1]), np.int64)
    planes = _byte_planes(rows)
    codec = pa.Codec("zstd")
    for parcel, (start, end) in zip(records, pairwise(offsets)):
        parcel_planes = planes[: parcel["width"], :, start:end]
        data = codec.decompress(parcel["data"], parcel_planes.size)
        parcel_planes[:] = np.frombuffer(data, np.uint8).reshape(parcel_planes.shape)
        deltas = rows[parcel["ordered"], start:end]
        deltas.cumsum(out=deltas)
    return rows


def unpack_in_chunks(parcels: Batches, width: int) -> Iterator[np.ndarray]:
    """Apply `unpack_parcels` to a bounded number of rows at a time."""
    slices = (
        batch.slice(start, end - start)
        for batch in parcels
        for start, end in chunk_ranges(batch["n_rows"].to_numpy(), _PARCEL_ROWS)
    )
    for chunk in chunk_batches(
        slices, lambda batch_slice: batch_slice["n_rows"].sum().as_py(), _ROWS_PER_CHUNK
    ):
        yield unpack_parcels(chunk, width)


def summed(rows: np.ndarray, n_keys: int = 1) -> np.ndarray:
    """Group rows by the first `n_keys` columns and sum the remaining columns."""
    group_ids, unique_keys = pd.factorize(rows[0])
    for key in rows[1:n_keys]:
        group_ids, unique_keys = pd.factorize(
            pd.factorize(key)[0] * len(unique_keys) + group_ids
        )
    sums = np.zeros((len(rows), len(unique_keys)), np.int64)
    sums[:n_keys, group_ids] = rows[:n_keys]
    for total, column in zip(sums[n_keys:], rows[n_keys:]):
        np.add.at(total, group_ids, column)
    return sums


def to_parcel_table(rows: DataFrame, n_buckets: int) -> DataFrame:
    """Pack long columns into a lookup table for `join_parcels`.

    Rows are bucketed by the first column modulo `n_buckets`.
    """

    def pack(batches):
        for chunk in chunk_batches(batches, len, _ROWS_PER_CHUNK):
            columns = np.stack(
                [c.to_numpy() for c in pa.Table.from_batches(chunk).columns]
            )
            yield pack_parcels(columns, columns[0] % n_buckets)

    return rows.mapInArrow(pack, PARCEL_SCHEMA)


def parcels_to_rows(
    parcels: DataFrame,
    column_names: Sequence[str],
    reduce_fn: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> DataFrame:
    """Unpack parcels into Spark rows, applying `reduce_fn` to each chunk."""

    def unpack(batches):
        for rows in unpack_in_chunks(batches, len(column_names)):
            yield pa.record_batch(list(reduce_fn(rows)), list(column_names))

    return parcels.mapInArrow(
        unpack, ", ".join(f"{name} long" for name in column_names)
    )


def _partition_by_bucket(parcels: DataFrame) -> DataFrame:
    return parcels.repartition("bucket").sortWithinPartitions("bucket", "kind")


def _group_batches(batches: Batches, key: str) -> Iterator[tuple[int, Batches]]:
    for value, group in groupby(split_batches_by_key(batches, key), itemgetter(0)):
        yield value, map(itemgetter(1), group)


def sum_by_key(parcels: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Group by the first column and sum the others, returning one Spark row per key."""
    partial_sums = parcels_to_rows(_partition_by_bucket(parcels), column_names, summed)
    return partial_sums.groupBy(column_names[0]).agg(
        *(F.sum(name).alias(name) for name in column_names[1:])
    )


def sum_buckets(parcels: DataFrame, width: int, n_keys: int) -> DataFrame:
    """Aggregate each bucket with `summed` into a lookup table for `join_parcels`.

    Each task holds one bucket in memory at a time.
    """

    def aggregate_buckets(batches):
        for bucket, bucket_batches in _group_batches(batches, "bucket"):
            sums = summed(unpack_parcels(bucket_batches, width), n_keys)
            yield pack_parcels(sums, np.full(sums.shape[1], bucket))

    return _partition_by_bucket(parcels).mapInArrow(aggregate_buckets, PARCEL_SCHEMA)


def join_parcels(
    parcels: DataFrame,
    kind: int,
    lookup_table: DataFrame,
    join_fn: Callable[[Batches, Batches], Batches],
) -> DataFrame:
    """Join parcels of one `kind` to the matching bucket of `lookup_table` using `join_fn`.

    Other kinds pass through unchanged. Each task holds one lookup bucket in memory at a time and
    streams any number of parcels against it.
    """

    def join_buckets(batches):
        for _, bucket_batches in _group_batches(batches, "bucket"):
            lookup_batches = []
            for group_kind, group in _group_batches(bucket_batches, "kind"):
                if group_kind == _TABLE_KIND:
                    lookup_batches = list(group)
                elif group_kind == kind:
                    yield from join_fn(group, lookup_batches)
                else:
                    yield from (batch.cast(_ARROW_SCHEMA) for batch in group)

    return _partition_by_bucket(lookup_table.union(parcels)).mapInArrow(
        join_buckets, PARCEL_SCHEMA
    )
