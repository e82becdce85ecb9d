"""Connected components of a graph with 2D coordinates."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pointsieve.functions.vectorized import (
    columns_to_numpy,
    chunks,
    min_component_labels,
)
from pointsieve.limits import TASK_ROWS
from pointsieve.operators.joins import sized_join
from pointsieve.operators.ordering import sort_by_z_order
from pointsieve.scratch import materialize, materialize_sized

_COMPONENT_LABEL_SCHEMA = "node long, component long, x double, y double"


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` that has an edge with the lowest node id in its ``component``.

    Each edge connects ``node`` and ``other`` and is located near ``x``, ``y``. Edges are split into
    spatially compact chunks of equal size, and each chunk is contracted by one task. Nodes shared
    between chunks link the local components into a much smaller graph, which is solved recursively.
    The number of passes therefore depends on the size of the graph, not on its diameter.
    """
    task_rows = TASK_ROWS.of(edges)

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_label_local_components, chunks(batches, task_rows))

    edges, n_edges = materialize_sized(edges.select("node", "other", "x", "y"))
    if n_edges <= task_rows:
        return (
            edges.coalesce(1)
            .mapInArrow(label_partition, _COMPONENT_LABEL_SCHEMA)
            .select("node", "component")
        )

    # A node has one row per chunk it appears in, so the window partitions are small.
    local_components = materialize(
        sort_by_z_order(edges)
        .mapInArrow(label_partition, _COMPONENT_LABEL_SCHEMA)
        .withColumn("lowest", F.min("component").over(Window.partitionBy("node")))
        .dropDuplicates(["node", "component"])
    )
    contracted_edges = (
        local_components.filter("component != lowest")
        .selectExpr("component AS node", "lowest AS other", "x", "y")
        .dropDuplicates(["node", "other"])
    )
    global_labels = materialize_sized(
        connected_components(contracted_edges).withColumnRenamed("node", "lowest")
    )
    nodes = local_components.filter("component = lowest").select("node", "lowest")
    return sized_join(nodes, global_labels, ["lowest"], "left").selectExpr(
        "node", "coalesce(component, lowest) AS component"
    )


def _label_local_components(edges: pa.Table) -> pa.RecordBatch:
    """Label the components in one chunk, giving each node the coordinates of one of its edges."""
    node, other, x, y = columns_to_numpy(edges, "node", "other", "x", "y")
    nodes, first_idx, endpoint_idx = np.unique(
        np.concatenate([node, other]), return_index=True, return_inverse=True
    )
    root_idx = min_component_labels(len(nodes), *endpoint_idx.reshape(2, -1))
    edge_idx = first_idx % len(node)
    return pa.record_batch(
        {
            "node": nodes,
            "component": nodes[root_idx],
            "x": x[edge_idx],
            "y": y[edge_idx],
        }
    )
