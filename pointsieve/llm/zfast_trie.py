"""A z-fast trie (Belazzougui, Boldi and Vigna, 2010) stored as a table, built and queried by joins.

The trie is compacted: it has a node only where paths branch or end. A node is stored as its
incoming edge, which has the same schema as a path: its ``top`` depth, and the ``keys`` and ``sizes``
of the prefixes from there to its end. Its *handle* is the key at the edge's *two-fattest* depth, the
one divisible by the highest power of two. Handle lookups find where a path exits the trie in a
number of steps logarithmic in the path length, regardless of the trie's depth.

Paths are inserted in random batches, each a fixed multiple of all previous batches combined. A
prefix shared by many paths is therefore in the trie before most of them are inserted. Paths that
exit on the same new branch must be compacted in a single task, but these groups stay small
regardless of skew: one exceeds ``k`` times that multiple with a probability of about ``exp(-k)``.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import batched, chain, groupby, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pointsieve.functions.draws import uniform_hash
from pointsieve.functions.geometry import operand
from pointsieve.llm.frames import lean, checkpoint_and_count, settle_observed
from pointsieve.llm.hot_keys import skew_aware_join
from pointsieve.operators.joins import union_all
from pointsieve.scratch import IterationTable, SizedFrame

# SQL expressions for the end depth and the last key of a path or an edge.
END = "(top + size(keys) - 1)"
LAST_KEY = "element_at(keys, -1)"

_EDGE = pa.schema(
    {"top": pa.int64(), "keys": pa.list_(pa.binary()), "sizes": pa.list_(pa.int64())}
)
_EDGES_PER_ARROW_BATCH = 1024


def two_fattest(low: str, high: str) -> str:
    """Return SQL for the integer in ``(low, high]`` with the most trailing zero bits."""
    return f"({high} & shiftleft(-1L, length(bin({low} ^ {high})) - 1))"


def build_edges(paths: DataFrame, growth: int) -> SizedFrame:
    """Build the trie of ``paths``, sized by key count. Each batch grows it ``growth``-fold."""
    paths = paths.selectExpr(*_EDGE.names, f"{LAST_KEY} AS key")
    paths, num_paths = checkpoint_and_count(paths.dropDuplicates(["key"]))
    num_batches = max(1, math.ceil(math.log(max(num_paths, 1), growth)))
    batch_bounds = [
        0,
        *(growth**-exponent for exponent in reversed(range(num_batches))),
    ]
    edges = SizedFrame(paths.select(_EDGE.names).limit(0), 0)
    key_hash = uniform_hash(0, "batch", "key")
    table = IterationTable(paths.sparkSession)
    for low, high in pairwise(map(operand, batch_bounds)):
        batch = paths.where(f"{key_hash} >= {low} AND {key_hash} < {high}").drop("key")
        edges = insert_paths(table, edges, batch)
    return edges


def locate_paths(edges: SizedFrame, paths: DataFrame) -> DataFrame:
    """Add ``low``, the depth of each path's last node, and ``exit``, the depth where it exits.

    This is a fat binary search that advances all paths by one step per iteration. The last node's
    depth is between ``low`` and ``high``. If the prefix at the two-fattest depth in that range is
    not a handle, the last node is shallower. If it is a handle, the path either passes through the
    handle's node or exits on that node's incoming edge.
    """
    if not edges.rows:
        return paths.selectExpr("*", "top AS low", "top AS exit")
    nodes = edges.frame.selectExpr(
        f"{_key_at(two_fattest('top', END))} AS handle",
        f"(top, {END} end, {LAST_KEY} key) node",
    )
    reaches_node = f"{_key_at('node.end')} = node.key"
    pending_df = paths.selectExpr("*", "top AS low", f"{END} AS high")
    resolved_dfs = []
    while True:
        probes = pending_df.selectExpr("*", f"{two_fattest('low', 'high')} AS probe")
        probes = probes.selectExpr("*", f"{_key_at('probe')} AS handle")
        step_df, metrics = settle_observed(
            skew_aware_join(
                probes, SizedFrame(nodes, edges.rows), ["handle"], "left"
            ).selectExpr(
                *paths.columns,
                f"if(node IS NULL, low, if({reaches_node}, node.end, node.top)) AS low",
                f"if(node IS NULL, probe - 1, if({reaches_node}, high, node.top)) AS high",
            ),
            searching="count_if(low < high)",
        )
        resolved_dfs.append(step_df.where("low >= high"))
        pending_df = step_df.where("low < high")
        if not metrics["searching"]:
            break

    # The exit node is the child of the last node whose edge starts with the path's next key.
    located_df = union_all(resolved_dfs).selectExpr(
        "*", f"{_key_at('low + 1')} AS name"
    )
    children = SizedFrame(
        edges.frame.selectExpr("keys[1] AS name", "keys AS edge"), edges.rows
    )
    common_keys = (
        f"filter(edge, (key, step) -> step > 0 AND key = {_key_at('low + step')})"
    )
    return skew_aware_join(located_df, children, ["name"], "left").selectExpr(
        *paths.columns,
        "low",
        f"if(edge IS NULL, low, low + size({common_keys})) AS exit",
    )


def insert_paths(
    table: IterationTable, edges: SizedFrame, paths: DataFrame
) -> SizedFrame:
    """Insert a batch of ``paths`` and return the new trie, replacing the previous one in ``table``.

    The segment a path shares with its exit edge is shuffled to that edge and splits it. Segments
    are deduplicated, so only one is sent per edge and exit depth. The rest of the path becomes a
    new edge.
    """
    located_df = checkpoint_and_count(locate_paths(edges, paths)).frame
    segments = union_all(
        [
            edges.frame,
            _stretch(located_df, "low", "exit").distinct(),
            _stretch(located_df, "exit", END),
        ]
    )
    partitioned_df = segments.repartition(F.expr("keys[1]")).sortWithinPartitions(
        F.expr("keys[1]")
    )
    with lean(paths.sparkSession):
        updated_edges = table.store(
            partitioned_df.mapInArrow(_compact_paths, from_arrow_schema(_EDGE))
        ).frame
    return SizedFrame(
        updated_edges,
        updated_edges.selectExpr("coalesce(sum(size(sizes)), 0)").first()[0],
    )


def _key_at(depth: str) -> str:
    return f"get(keys, int({depth} - top))"


def _stretch(paths: DataFrame, start: str, end: str) -> DataFrame:
    """Slice each path between the depths ``start`` and ``end``, dropping zero-length segments."""
    slice_args = f"int({start} - top + 1), int({end} - {start} + 1)"
    return paths.where(f"{start} < {end}").selectExpr(
        f"{start} AS top",
        f"slice(keys, {slice_args}) AS keys",
        f"slice(sizes, {slice_args}) AS sizes",
    )


def _compact_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    groups = groupby(rows, key=lambda path: path["keys"][1])
    edges = chain.from_iterable(_paths_to_edges(list(paths)) for _, paths in groups)
    for edge_batch in batched(edges, _EDGES_PER_ARROW_BATCH):
        yield pa.RecordBatch.from_pylist(edge_batch, _EDGE)


def _paths_to_edges(paths: list[dict]) -> list[dict]:
    """Split paths that start on the same branch into edges wherever one ends or two diverge."""
    if len(paths) == 1:
        return paths
    successors = defaultdict(set)
    for path in paths:
        for key, next_key in pairwise([*path["keys"], None]):
            successors[key].add(next_key)
    edges = {}
    for top, keys, sizes in (path.values() for path in paths):
        split_points = [
            idx for idx in range(1, len(keys) - 1) if len(successors[keys[idx]]) > 1
        ]
        for start, end in pairwise([0, *split_points, len(keys) - 1]):
            segment = slice(start, end + 1)
            edges[keys[end]] = {
                "top": top + start,
                "keys": keys[segment],
                "sizes": sizes[segment],
            }
    return list(edges.values())
