"""Cluster nearby points into connected components without generating point pairs.

Two points in a group are linked if they are within the distance threshold on both axes. The plane
is divided into grid *cells* the size of those thresholds, so all points in a cell are linked and
other links reach only adjacent cells. A point in the next band is within the threshold if and
only if its offset in that band is no greater.

Points are first aggregated into *summaries*, one per cell and x offset, which is all that linking
requires. Cells are then grouped into *tiles* that overlap by one cell. Each task links the cells
in its tiles, and the shared cells connect components across tiles. This distributes a large group
over many tasks and reduces duplicate points to one summary before the first shuffle.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.numbers import AMOUNT_SCALE_FACTOR, split_amount_sql
from forecourt.functions.text import composite_key_sql
from forecourt.operators.components import merge_partial_components, label_components
from forecourt.operators.sizing import never_broadcast
from forecourt.session import materialize

# A tile is 2^6 cells wide and high.
_TILE_BITS = 6
_TILE_SIDE = 1 << _TILE_BITS
_POINTS_PER_BATCH = 200_000


class Axis(NamedTuple):
    """SQL for a point's `band` (a bin as wide as the threshold) and its integer `offset` in it."""

    band: str
    offset: str

    @classmethod
    def of_integer(cls, value: str, threshold: int) -> "Axis":
        """Create an axis on which integers are close if they differ by at most `threshold`."""
        offset = f"pmod({value}, {threshold:d})"
        return cls(f"({value} - {offset}) div {threshold:d}", offset)

    @classmethod
    def of_amount(cls, value: str, threshold: int) -> "Axis":
        """Create an axis for amounts. Decimal division is slow, so divide only the integer part."""
        integer_part, millionths = split_amount_sql(value)
        band, offset = cls.of_integer(integer_part, threshold)
        return cls(band, f"{offset} * {AMOUNT_SCALE_FACTOR} + {millionths}")


def _running_min_per_cell(values: np.ndarray, cell_idx: np.ndarray) -> np.ndarray:
    """Return the running minimum, reset at the start of each cell."""
    shift = cell_idx * (np.ptp(values) + 1)
    return np.minimum.accumulate(values - shift) + shift


def _link_tiles(summaries: pa.Table) -> pa.RecordBatch:
    """Map each cell of complete tiles to its component's root cell, omitting isolated points."""
    # Encode cells so that neighbours are at fixed offsets. Padding keeps the tiles separate.
    stride = _TILE_SIDE + 3
    tile_idx = (
        pc.dictionary_encode(summaries["tile"].combine_chunks())
        .indices.to_numpy()
        .astype(np.int64)
    )
    cell_key = (
        tile_idx * stride + summaries["column"].to_numpy()
    ) * stride + summaries["row"].to_numpy()
    order = np.lexsort((summaries["x"].to_numpy(), cell_key))
    cell_key = cell_key[order]
    x, y_min, y_max, n_points = (
        summaries[name].to_numpy()[order] for name in ("x", "low", "high", "points")
    )
    _, cell_starts, cell_idx = np.unique(
        cell_key, return_index=True, return_inverse=True
    )
    width = x.max() + 1
    sort_key = cell_idx * width + x
    running_min = _running_min_per_cell(y_min, cell_idx)
    running_max = -_running_min_per_cell(-y_max, cell_idx)

    edges = []
    for dx, dy in ((0, 1), (1, -1), (1, 0), (1, 1)):
        neighbour_key = cell_key + dx * stride + dy
        neighbour_idx = cell_idx[
            np.searchsorted(cell_key, neighbour_key).clip(max=len(cell_key) - 1)
        ]
        # The running min and max at the neighbour's last summary in x range cover all earlier ones.
        upper_bound = neighbour_idx * width + (x if dx else width - 1)
        last_idx = np.searchsorted(sort_key, upper_bound, "right") - 1
        in_y_range = {
            1: running_min[last_idx] <= y_max,
            0: True,
            -1: running_max[last_idx] >= y_min,
        }[dy]
        is_linked = (cell_key[last_idx] == neighbour_key) & (last_idx >= 0) & in_y_range
        edges.append((cell_idx[is_linked], neighbour_idx[is_linked]))

    root = label_components(len(cell_starts), *map(np.concatenate, zip(*edges)))
    is_clustered = np.bincount(root[cell_idx], n_points)[root] > 1
    cell_ids = summaries["cell"].take(order[cell_starts]).combine_chunks()
    return pa.record_batch({"node": cell_ids, "root": cell_ids.take(root)}).filter(
        is_clustered
    )


def _link_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link a partition's cells in chunks of complete tiles. Input must be sorted by `tile_hash`."""
    buffer, n_rows = [], 0
    for batch in batches:
        hashes = batch["tile_hash"].to_numpy()
        last_tile_start = np.searchsorted(hashes, hashes[-1])
        if n_rows >= _POINTS_PER_BATCH and last_tile_start:
            yield _link_tiles(pa.Table.from_batches([*buffer, batch[:last_tile_start]]))
            buffer = []
            n_rows = 0
            batch = batch[last_tile_start:]
        buffer.append(batch)
        n_rows += batch.num_rows
    if buffer:
        yield _link_tiles(pa.Table.from_batches(buffer))


def _cell_id_sql(x_col: str, y_col: str) -> str:
    return f"concat_ws('/', {x_col}, {y_col}, _group)"


def _assign_tiles(summaries: DataFrame) -> DataFrame:
    """Assign each summary to its tile and any preceding tiles its cell borders, sorted by tile.

    String IDs are built last, so that the shuffle and the sort carry the group key only once.
    """
    for tile, band in (("tile_x", "_band_x"), ("tile_y", "_band_y")):
        tiles = f"sequence(({band} - 1) >> {_TILE_BITS}, {band} >> {_TILE_BITS})"
        summaries = summaries.selectExpr("*", f"explode({tiles}) AS {tile}")
    tile_hash = "xxhash64(tile_x, tile_y, _group)"
    by_tile = summaries.repartition(F.expr(tile_hash)).sortWithinPartitions(
        F.expr(tile_hash)
    )
    return by_tile.selectExpr(
        f"{_cell_id_sql('tile_x', 'tile_y')} AS tile",
        f"{tile_hash} AS tile_hash",
        f"_band_x - tile_x * {_TILE_SIDE} AS column",
        f"_band_y - tile_y * {_TILE_SIDE} AS row",
        f"{_cell_id_sql('_band_x', '_band_y')} AS cell",
        "x",
        "low",
        "high",
        "points",
    )


def with_clusters(
    points: DataFrame, group_by: Sequence[str], x: Axis, y: Axis
) -> DataFrame:
    """Add a `cluster` ID shared by linked points and an `is_alone` flag for isolated points.

    `x` should be the axis with fewer distinct values per band. Inputs must not be null.
    """
    binned = points.selectExpr(
        "*",
        f"{composite_key_sql(group_by)} AS _group",
        f"{x.band} AS _band_x",
        f"{y.band} AS _band_y",
    )
    summaries = binned.groupBy(
        "_group", "_band_x", "_band_y", F.expr(f"{x.offset} AS x")
    ).agg(
        F.expr(f"min({y.offset}) AS low"),
        F.expr(f"max({y.offset}) AS high"),
        F.expr("count(*) AS points"),
    )
    roots = _assign_tiles(summaries).mapInArrow(
        _link_partition, "node STRING, root STRING"
    )
    clusters = materialize(merge_partial_components(roots))
    return (
        binned.withColumn("node", F.expr(_cell_id_sql("_band_x", "_band_y")))
        .join(never_broadcast(clusters), "node", "left")
        .selectExpr(
            *points.columns,
            "coalesce(component, node) AS cluster",
            "component IS NULL AS is_alone",
        )
    )
