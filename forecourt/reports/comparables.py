"""Value each listing from its nearest same-type neighbours by mileage, without a self-join.

Listings are range-partitioned into bounded *slices* by vehicle type, mileage and id, so a skewed
type or mileage is spread across tasks. Only the few *offers* (listings with a positive price) at
a slice's boundaries can be comparables in another slice, so these are replicated to nearby slices.
Each task then reads its sorted slice in chunks and searches in both directions from every listing.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.functions.numbers import AMOUNT_SCALE_FACTOR, split_amount_sql
from forecourt.functions.text import composite_key_sql
from forecourt.operators.joins import join_per_group
from forecourt.operators.ranking import top_per_key
from forecourt.operators.sizing import chunk_batches
from forecourt.schemas import VEHICLE_TYPE
from forecourt.session import materialize
from forecourt.sources.datasets import read_table

NUM_COMPARABLES = 5
LISTINGS_PER_SLICE = 1_000_000

_LISTINGS_AT_ONCE = 50_000
_POINT_COLUMNS = ["kind", "km", "km_fraction"]
_SORT_COLUMNS = [*_POINT_COLUMNS, "listing_id"]
_BOUNDARY_SORT_ORDERS = [
    [*((name, direction) for name in _POINT_COLUMNS), ("listing_id", "ascending")]
    for direction in ("ascending", "descending")
]
_VALUATION_SCHEMA = """listing_id STRING, price_sek DECIMAL(24, 6), n_comparables INT,
    nearest_id STRING, comparable_price_sek DOUBLE"""


def _get_boundary_offers(
    count: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the `count` offers nearest each slice boundary, within each chunk of this task."""
    for chunk in chunk_batches(batches, len, _LISTINGS_AT_ONCE):
        offers = pa.Table.from_batches(chunk)
        for slice_id in offers["slice"].unique():
            group = offers.filter(pc.field("slice") == slice_id).combine_chunks()
            indices = [
                pc.select_k_unstable(group, count, order)
                for order in _BOUNDARY_SORT_ORDERS
            ]
            yield from group.take(pa.concat_arrays(indices).unique()).to_batches()


def _replicate_boundary_offers(sliced: DataFrame, count: int) -> DataFrame:
    """Replicate boundary offers to every other slice that may need them."""
    # Keep one extra offer, as a listing may itself be among the first at its mileage.
    limit = count + 1
    offers = sliced.filter("price > 0").mapInArrow(
        partial(_get_boundary_offers, limit), sliced.schema
    )
    bounds = sliced.groupBy("kind").agg(
        F.min("slice").alias("first"), F.max("slice").alias("last")
    )
    candidates = top_per_key(
        offers.join(bounds, "kind"), _POINT_COLUMNS, ["listing_id"], limit
    )
    # A listing more than `2 * limit` offers away already has enough strictly closer candidates.
    window = Window.partitionBy("kind").orderBy(*_SORT_COLUMNS[1:])
    target_slices = F.sequence(
        F.coalesce(F.lag("slice", 2 * limit).over(window), "first"),
        F.coalesce(F.lead("slice", 2 * limit).over(window), "last"),
    )
    return (
        candidates.withColumn("reach", target_slices)
        .withColumn("borrower", F.explode("reach"))
        .filter("borrower != slice")
        .withColumn("slice", F.col("borrower"))
        .select(*sliced.columns)
    )


def _find_nearest_offers(
    kind: np.ndarray,
    km: np.ndarray,
    km_fraction: np.ndarray,
    id_rank: np.ndarray,
    offer_indices: np.ndarray,
    count: int,
) -> np.ndarray:
    """Return the indices of each row's `count` nearest offers, padded with -1.

    Rows must be sorted by `_SORT_COLUMNS`.
    """
    row_indices = np.arange(len(kind))
    point_id = np.diff([kind, km, km_fraction], prepend=-1).any(axis=0).cumsum()
    # Both scan directions visit the lowest id at a mileage first and stop at the -1 sentinel.
    up_order = np.append(offer_indices, -1)
    down_order = np.append(
        offer_indices[np.lexsort((-offer_indices, point_id[offer_indices]))], -1
    )
    up_pos = np.searchsorted(point_id[offer_indices], point_id)
    down_pos = up_pos - 1
    nearest = []
    for _ in range(count):
        up_pos += up_order[up_pos] == row_indices
        above, below = up_order[up_pos], down_order[down_pos]
        has_above, has_below = (
            (idx >= 0) & (kind[idx] == kind) for idx in (above, below)
        )
        # Distance above minus distance below. Only the sign matters, and clipping preserves it.
        km_diff, frac_diff = (
            part[above] + part[below] - 2 * part for part in (km, km_fraction)
        )
        diff = km_diff.clip(-3, 3) * AMOUNT_SCALE_FACTOR + frac_diff
        prefer_above = (diff < 0) | ((diff == 0) & (id_rank[above] < id_rank[below]))
        take_above = has_above & (prefer_above | ~has_below)
        take_below = has_below & ~take_above
        nearest.append(np.select([take_above, take_below], [above, below], -1))
        up_pos = up_pos + take_above
        down_pos = down_pos - take_below
    return np.array(nearest)


def _compute_valuations(rows: pa.Table, count: int, n_ready: int) -> pa.Table:
    """Return valuations for the first `n_ready` rows, excluding replicated offers.

    Rows must be sorted by `_SORT_COLUMNS`.
    """
    keys = [rows[name].to_numpy() for name in _POINT_COLUMNS]
    id_rank = pc.rank(rows["listing_id"].combine_chunks()).to_numpy()
    price = rows["price"].to_numpy()
    nearest = _find_nearest_offers(*keys, id_rank, np.flatnonzero(price > 0), count)
    n_comparables = (nearest >= 0).sum(axis=0, dtype=np.int32)
    mean_price = price[nearest].sum(axis=0, where=nearest >= 0) / n_comparables.clip(
        min=1
    )
    valuations = {
        "listing_id": rows["listing_id"],
        "price_sek": rows["price_sek"],
        "n_comparables": n_comparables,
        "nearest_id": rows["listing_id"].take(
            pa.array(nearest[0], mask=n_comparables == 0)
        ),
        "comparable_price_sek": pa.array(mean_price, mask=n_comparables == 0),
    }
    return pa.table(valuations)[:n_ready].filter(rows["is_own"][:n_ready])


def _get_carryover_offers(offers: pa.Table, count: int) -> pa.Table:
    """Return copies of the offers that later listings may need as comparables.

    Offers must be sorted by `_SORT_COLUMNS`.
    """
    point_id = (
        np.diff([offers[name].to_numpy() for name in _POINT_COLUMNS], prepend=-1)
        .any(axis=0)
        .cumsum()
    )
    rank = np.arange(len(point_id)) - np.searchsorted(point_id, point_id)
    nearest = offers.filter(
        (rank < count) & (point_id >= point_id.max(initial=0) - count)
    )
    return nearest.drop_columns("is_own").append_column(
        "is_own", pa.repeat(False, len(nearest))
    )


def _compute_slice_valuations(
    count: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield valuations for a sorted slice, excluding replicated offers.

    Each listing is buffered until `count` offers follow it or the slice ends.
    """
    buffer = []
    for chunk in chunk_batches(batches, len, _LISTINGS_AT_ONCE):
        rows = pa.concat_tables(
            [*buffer, pa.Table.from_batches(chunk)], promote_options="default"
        )
        offer_indices = np.flatnonzero(rows["price"].to_numpy() > 0)
        n_ready = offer_indices[-count] if len(offer_indices) >= count else 0
        yield from _compute_valuations(rows, count, n_ready).to_batches()
        buffer = [
            _get_carryover_offers(rows.take(offer_indices[:-count]), count),
            rows[n_ready:],
        ]
    if buffer:
        rows = pa.concat_tables(buffer, promote_options="default")
        yield from _compute_valuations(rows, count, len(rows)).to_batches()


def _with_vehicle_type_id(listings: DataFrame) -> DataFrame:
    """Add `kind`, a surrogate key for the vehicle type, to avoid a long name on every row."""
    keyed = listings.withColumn("kind_name", F.expr(composite_key_sql(VEHICLE_TYPE)))
    type_ids = (
        keyed.select("kind_name")
        .distinct()
        .withColumn("kind", F.monotonically_increasing_id())
    )
    return join_per_group(keyed.drop("kind"), type_ids, ["kind_name"], "listing_id")


def with_comparables(
    listings: DataFrame,
    count: int = NUM_COMPARABLES,
    listings_per_slice: int = LISTINGS_PER_SLICE,
) -> DataFrame:
    """Value each listing from the `count` priced listings of its type closest in mileage.

    Ties are broken by lowest id, and a listing is never its own comparable.
    """
    km, km_fraction = split_amount_sql("mileage_km")
    rows = _with_vehicle_type_id(listings).selectExpr(
        "kind",
        f"{km} AS km",
        f"{km_fraction} AS km_fraction",
        "listing_id",
        "price_sek",
        "CAST(price_sek AS DOUBLE) AS price",
    )
    parallelism = listings.sparkSession.sparkContext.defaultParallelism
    n_slices = max(parallelism, listings.count() // listings_per_slice + 1)
    sliced = materialize(
        rows.repartitionByRange(n_slices, *_SORT_COLUMNS).withColumn(
            "slice", F.spark_partition_id()
        )
    )
    originals = sliced.withColumn("is_own", F.lit(True))
    return (
        originals.union(
            _replicate_boundary_offers(sliced, count).withColumn("is_own", F.lit(False))
        )
        .repartitionById(n_slices, "slice")
        .sortWithinPartitions(*map(F.asc_nulls_last, _SORT_COLUMNS))
        .mapInArrow(partial(_compute_slice_valuations, count), _VALUATION_SCHEMA)
    )


def comparable_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each stored listing from the five vehicles of the same type closest in mileage."""
    return with_comparables(read_table(spark, data_dir, "vehicle_listings"))
