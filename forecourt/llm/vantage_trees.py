"""Cluster 64-bit fingerprints by Hamming distance using vantage-point trees.

Each node splits its fingerprints at their median distance from a vantage point (Yianilos, 1993).
By the triangle inequality, a fingerprint can have a neighbour across the split only if it is within
the search distance of the boundary. Spark builds the upper levels, whose leaves are *shards*.
Each fingerprint is indexed in one shard and replicated as a query (`visiting` = 1) to shards whose
boundaries it overlaps. A task builds a shard's lower levels and streams the queries through them.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm.arrays import split_batches_by_key
from forecourt.operators.components import merge_partial_components, label_components
from forecourt.operators.joins import join_per_group
from forecourt.operators.sizing import chunk_batches, get_shuffle_partitions
from forecourt.session import materialize, materialize_with_count

SHARD_ROWS = 65_536
TREE_ROWS = 1_000_000

_LEAF_ROWS = 128
_QUERIES_PER_LEAF = 512
_QUERIES_PER_BATCH = 65_536
_EDGES_PER_BATCH = 200_000


class VantagePointTree:
    """A vantage-point tree over distinct unsigned fingerprints, with batched range queries."""

    def __init__(self, points: np.ndarray, members: np.ndarray | None = None):
        self.members = np.arange(len(points)) if members is None else members
        self.points = points[self.members]
        self.sides = None
        if len(self.members) > _LEAF_ROWS:
            distances = np.bitwise_count(self.points ^ self.points[0])
            self.radius = min(int(np.median(distances)), int(distances.max()) - 1)
            is_inside = distances <= self.radius
            # Reverse the members so the inner subtree doesn't reuse the same vantage point.
            self.sides = [
                VantagePointTree(points, self.members[mask][::-1])
                for mask in (is_inside, ~is_inside)
            ]

    def near(
        self, queries: np.ndarray, query_ids: np.ndarray, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query ID, point index) pairs within Hamming distance `max_distance`."""
        if self.sides is None:
            for start in range(0, len(queries), _QUERIES_PER_LEAF):
                differing_bits = (
                    queries[start : start + _QUERIES_PER_LEAF, None] ^ self.points
                )
                match_indices = np.flatnonzero(
                    np.bitwise_count(differing_bits) <= max_distance
                )
                query_indices, point_indices = np.divmod(
                    match_indices, len(self.points)
                )
                yield query_ids[start + query_indices], self.members[point_indices]
        elif len(queries):
            distances = np.bitwise_count(queries ^ self.points[0]).astype(np.int16)
            subtree_masks = (
                distances - max_distance <= self.radius,
                distances + max_distance > self.radius,
            )
            for subtree, mask in zip(self.sides, subtree_masks):
                yield from subtree.near(queries[mask], query_ids[mask], max_distance)


def _find_roots(
    points: np.ndarray, edges: Iterable[tuple[np.ndarray, np.ndarray]]
) -> pa.RecordBatch:
    """Return one (`node`, `root`) row per non-isolated point, regardless of the number of edges."""
    labels = np.arange(len(points))

    def iter_unmerged_edges() -> Iterator[np.ndarray]:
        for left, right in edges:
            is_unmerged = labels[left] != labels[right]
            if is_unmerged.any():
                yield np.column_stack([left[is_unmerged], right[is_unmerged]])

    for chunk in chunk_batches(iter_unmerged_edges(), len, _EDGES_PER_BATCH):
        labels = label_components(len(points), *labels[np.concatenate(chunk)].T)[labels]
    has_neighbour = np.bincount(labels, minlength=len(points))[labels] > 1
    signed_points = points.view(np.int64)
    return pa.record_batch(
        {
            "node": signed_points[has_neighbour],
            "root": signed_points[labels[has_neighbour]],
        }
    )


def _search_shard(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield the component roots in one shard. Indexed rows must precede query rows."""
    tree = None
    for is_query, group in groupby(
        split_batches_by_key(batches, "visiting"), itemgetter(0)
    ):
        arrays = (batch["fingerprint"].to_numpy().view(np.uint64) for _, batch in group)
        if not is_query:
            points = np.concatenate(list(arrays))
            tree = VantagePointTree(points)
            yield _find_roots(
                points, tree.near(points, np.arange(len(points)), max_distance)
            )
        elif tree:
            for queries in map(
                np.concatenate, chunk_batches(arrays, len, _QUERIES_PER_BATCH)
            ):
                edges = tree.near(
                    queries, len(points) + np.arange(len(queries)), max_distance
                )
                yield _find_roots(np.concatenate([points, queries]), edges)


def _tree_roots_sql(n_rows: int, max_distance: int, tree_rows: int) -> str:
    """Return SQL for the root node of each tree that a fingerprint belongs to.

    Query replication grows as a tree's shard count to the power 0.75, so large inputs use multiple
    trees. Any two neighbours match on at least one of `max_distance` + 1 bit bands, and are
    compared in that band's tree.
    """
    if n_rows <= tree_rows:
        return "array(xxhash64(0))"
    band_bounds = [64 * band // (max_distance + 1) for band in range(max_distance + 2)]
    band_exprs = (
        f"shiftrightunsigned(shiftleft(fingerprint, {start}), {64 - end + start})"
        for start, end in pairwise(band_bounds)
    )
    n_trees = n_rows // min(tree_rows, SHARD_ROWS) + 1
    root_exprs = (
        f"xxhash64({i}, pmod(xxhash64({band}), {n_trees}))"
        for i, band in enumerate(band_exprs)
    )
    return f"array({', '.join(root_exprs)})"


def _compute_split_radii(distances_df: DataFrame, shard_rows: int) -> DataFrame:
    """Compute the median distance (`radius`) of each node with over `shard_rows` indexed rows."""
    node_window = Window.partitionBy("node")
    return (
        distances_df.filter("visiting = 0")
        .groupBy("node", "distance")
        .count()
        .withColumn("total", F.sum("count").over(node_window))
        .withColumn("within", F.sum("count").over(node_window.orderBy("distance")))
        .filter(F.col("total") > shard_rows)
        .groupBy("node")
        .agg(
            F.expr(
                "min_by(distance, struct(abs(2 * within - total), distance)) AS radius"
            )
        )
    )


def _assign_shards(df: DataFrame, max_distance: int, shard_rows: int) -> DataFrame:
    """Split tree nodes until each fits in a shard. A node's ID is also its vantage point.

    Each pair of a node's indexed rows only needs one comparison, so inner rows are replicated to
    the outer subtree as queries, but not vice versa.
    """
    children_sql = f"""inline(CASE WHEN radius IS NULL THEN array(struct(node, visiting))
        ELSE array_compact(array(
            if(distance - visiting * {max_distance} <= radius,
               struct(xxhash64(node, 0) AS node, visiting), NULL),
            if(distance + {max_distance} > radius,
               struct(xxhash64(node, 1) AS node, if(distance > radius, visiting, 1) AS visiting),
               NULL)))
        END)"""
    while True:
        distances_df = df.withColumn(
            "distance", F.expr("bit_count(fingerprint ^ node)")
        )
        radii_df, n_splits = materialize_with_count(
            _compute_split_radii(distances_df, shard_rows)
        )
        if not n_splits:
            return df
        joined_df = join_per_group(
            distances_df, radii_df, ["node"], "fingerprint", "left"
        )
        df = materialize(joined_df.selectExpr("fingerprint", children_sql))


def find_hamming_components(
    fingerprints_df: DataFrame,
    max_distance: int,
    shard_rows: int = SHARD_ROWS,
    tree_rows: int = TREE_ROWS,
) -> DataFrame:
    """Return each distinct `fingerprint` that has a neighbour, with its connected `component`.

    The search is exact. `shard_rows` limits the rows held by a task and `tree_rows` limits the
    input size for a single tree; neither affects the result.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("The distance must be from 0 to 63 bits.")

    def search_partition(batches):
        for _, shard in groupby(split_batches_by_key(batches, "node"), itemgetter(0)):
            yield from _search_shard((batch for _, batch in shard), max_distance)

    roots_sql = _tree_roots_sql(fingerprints_df.count(), max_distance, tree_rows)
    root_assignments_df = fingerprints_df.selectExpr(
        "fingerprint", f"explode({roots_sql}) AS node", "0 AS visiting"
    )
    partial_components_df = (
        _assign_shards(root_assignments_df, max_distance, shard_rows)
        .repartition(get_shuffle_partitions(fingerprints_df.sparkSession), "node")
        .sortWithinPartitions("node", "visiting", "fingerprint")
        .mapInArrow(search_partition, "node long, root long")
    )
    return merge_partial_components(partial_components_df).toDF(
        "fingerprint", "component"
    )
