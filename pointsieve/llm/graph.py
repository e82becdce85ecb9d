"""Connected components of a similarity graph."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from pointsieve.functions.vectorized import columns_to_numpy, min_component_labels
from pointsieve.limits import TASK_ROWS
from pointsieve.llm.frames import checkpoint_and_count
from pointsieve.llm.hot_keys import skew_aware_join
from pointsieve.scratch import IterationTable, SizedFrame


def connected_components(
    edges: SizedFrame, table: IterationTable | None = None, depth: int = 0
) -> SizedFrame:
    """Label each ``node`` of the edges ``(a, b)`` with its ``component``, the ID of a member node.

    Each iteration contracts every node to the member of its neighbourhood with the lowest hash,
    which shrinks any graph, including long chains, by a constant factor. That member is found by
    a plain aggregation, so a high-degree node costs only one row per task. Once the remaining
    graph fits in a single task, it is solved locally.

    Each iteration, and then the final result, overwrites the contents of ``table``.
    """
    table = table or IterationTable(edges.frame.sparkSession)
    if edges.rows <= TASK_ROWS.of(edges.frame):
        return table.store(
            edges.frame.coalesce(1).mapInArrow(
                _label_local_components, "node long, component long"
            )
        )

    adjacency = edges.frame.selectExpr("stack(2, a, b, b, a) AS (node, other)")
    target_expr = f"min_by(choice, xxhash64({depth}, choice)) AS target"
    node_targets = checkpoint_and_count(
        adjacency.selectExpr("node", "explode(array(node, other)) AS choice")
        .groupBy("node")
        .agg(F.expr(target_expr))
    )
    remapped = edges.frame
    for endpoint in ("a", "b"):
        lookup = SizedFrame(
            node_targets.frame.withColumnRenamed("node", endpoint), node_targets.rows
        )
        remapped = skew_aware_join(remapped, lookup, [endpoint], census=edges.frame)
        remapped = remapped.drop(endpoint).withColumnRenamed("target", endpoint)
    contracted = remapped.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    labels = connected_components(table.store(contracted.distinct()), table, depth + 1)
    lookup = SizedFrame(labels.frame.withColumnRenamed("node", "target"), labels.rows)
    labelled = skew_aware_join(node_targets.frame, lookup, ["target"], "left")
    return table.store(
        labelled.selectExpr("node", "coalesce(component, target) AS component")
    )


def _label_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        endpoints = np.concatenate(
            columns_to_numpy(pa.Table.from_batches(batches), "a", "b")
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        root_indices = min_component_labels(len(nodes), *node_indices.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "component": nodes[root_indices]})
