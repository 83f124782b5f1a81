"""Connected components by iterative graph contraction."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.sizing import chunk_batches
from forecourt.session import materialize, materialize_with_metrics

_EDGES_PER_BATCH = 2_000_000


def label_components(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label nodes 0 to `n_nodes` - 1 with the smallest node ID in their connected component."""
    labels = np.arange(n_nodes)
    while len(left):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed_labels := labels[labels], labels):
            labels = compressed_labels
        left, right = labels[left], labels[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
    return labels


def _find_roots(edges: list[pa.RecordBatch]) -> pa.RecordBatch:
    left, right = pa.Table.from_batches(edges).columns
    nodes = pc.unique(pa.chunked_array(left.chunks + right.chunks)).sort()
    endpoint_indices = (
        pc.index_in(endpoints, value_set=nodes).to_numpy()
        for endpoints in (left, right)
    )
    return pa.record_batch(
        {
            "node": nodes,
            "root": nodes.take(label_components(len(nodes), *endpoint_indices)),
        }
    )


def _find_partition_roots(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return map(_find_roots, chunk_batches(batches, len, _EDGES_PER_BATCH))


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each `node` of a two-column edge list with its `component` (smallest reachable node).

    Each task contracts its local components to their smallest nodes, the *roots*. A node assigned
    different roots by different tasks creates edges between them, forming the next, smaller graph.
    From the second pass on, tasks hold whole neighbourhoods, so path lengths shrink geometrically.
    """
    node_type = edges_df.schema[0].dataType.simpleString()
    return merge_partial_components(
        edges_df.mapInArrow(
            _find_partition_roots, f"node {node_type}, root {node_type}"
        )
    )


def merge_partial_components(roots_df: DataFrame) -> DataFrame:
    """Merge (`node`, `root`) rows from overlapping subgraphs into `connected_components` output."""
    roots_df = materialize(roots_df)
    labels_df, metrics = materialize_with_metrics(
        roots_df.groupBy("node").agg(
            F.expr("min(root) AS component"), F.expr("min(root) != max(root) AS split")
        ),
        split_nodes="count_if(split)",
    )
    if not metrics["split_nodes"]:
        return labels_df.drop("split")
    root_edges_df = (
        roots_df.join(labels_df.filter("split"), "node")
        .filter("root != component")
        .selectExpr("stack(2, root, component, component, root) AS (source, target)")
        .distinct()
        .repartition("source")
    )
    merged_df = connected_components(root_edges_df).toDF("component", "merged")
    return labels_df.join(merged_df, "component", "left").selectExpr(
        "node", "coalesce(merged, component) AS component"
    )
