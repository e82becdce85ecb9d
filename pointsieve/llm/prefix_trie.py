"""Find shared conversation prefixes and measure the storage or compute saved by deduplicating them."""

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointsieve.functions.vectorized import columns_to_numpy
from pointsieve.llm.conversations import ROOT_KEY, split_path_segments
from pointsieve.llm.frames import lean, lookup_join, checkpoint_and_count
from pointsieve.llm.hot_keys import skew_aware_join
from pointsieve.llm.zfast_trie import END, LAST_KEY, build_edges, locate_paths
from pointsieve.operators.joins import union_all
from pointsieve.parameters import require_count
from pointsieve.scratch import IterationTable, SizedFrame

# Aggregate function per subtree column. `surplus` is total conversation size minus total edge size.
_SUBTREE_AGGREGATES = {
    "conv_id": "min",
    "n_convs": "sum",
    "n_leaves": "sum",
    "surplus": "sum",
}

_IDS_PER_RUN_BITS = 12
_DIGESTS_PER_ARROW_BATCH = 8192


class PrefixTrie(NamedTuple):
    """A compacted trie: its ``edges``, and ``ends``, mapping each ``conv_id`` to its terminal ``node``.

    Edges never cross a multiple of ``segment`` turns, which bounds row size for long conversations.
    """

    edges: SizedFrame
    ends: DataFrame
    segment: int


def build_trie(turns: DataFrame, segment: int = 256, growth: int = 32) -> PrefixTrie:
    """Build a z-fast trie from ``number_turns`` output, inserting in batches of increasing size.

    Two turns are equal if their role and full text match. A row at depth 0 represents a
    conversation, which may have no turns. Duplicate conversations are inserted once but counted
    individually. Nulls, ties, duplicate rows and extra columns are handled by ``number_turns``.
    Empty input produces a trie with no nodes, not even a root. ``segment`` and ``growth`` do not
    affect results.
    """
    require_count("segment", segment, 1)
    require_count("growth", growth, 2)
    paths = checkpoint_and_count(split_path_segments(turns, segment)).frame
    ends = checkpoint_and_count(
        turns.filter("depth = 0")
        .selectExpr("conv_id", "depth", f"{ROOT_KEY} AS node", "0L AS size")
        .union(paths.selectExpr("conv_id", END, LAST_KEY, "array_max(sizes)"))
        .groupBy("conv_id")
        .agg(F.expr("max((depth, node, size)) AS deepest"))
        .select("conv_id", "deepest.*")
    )
    return PrefixTrie(build_edges(paths, growth), ends.frame, segment)


def expand_trie_nodes(trie: PrefixTrie) -> DataFrame:
    """Expand the edges into one row per distinct prefix, including the empty prefix.

    Columns: ``node``, the prefix key; ``conv_id``, the lowest id among conversations starting with
    the prefix; ``parent_conv_id``, the same for its parent; ``depth``; ``n_convs``, the number of
    conversations starting with it; ``n_children``; ``n_leaves`` in its subtree; and
    ``saved_bytes``, the text saved in its subtree by storing each shared turn only once.
    """
    root = trie.ends.limit(1).selectExpr(
        "-1L AS top", f"array(NULL, {ROOT_KEY}) AS keys", "array(0L, 0L) AS sizes"
    )
    edges = trie.edges.frame.union(root).selectExpr(
        "*", f"{LAST_KEY} AS node", "keys[0] AS parent"
    )
    totals = _subtree_totals(edges, trie.ends)
    parents = totals.frame.filter("n_children > 0").selectExpr(
        "node parent", "conv_id AS parent_id"
    )
    edges = skew_aware_join(edges, checkpoint_and_count(parents), ["parent"], "left")
    exploded_edges = lookup_join(edges, totals, ["node"]).selectExpr(
        "*", "posexplode(slice(keys, 2, size(keys))) AS (step, key)"
    )
    return exploded_edges.selectExpr(
        "key AS node",
        "conv_id",
        "top + step + 1 AS depth",
        "if(step = 0, parent_id, conv_id) AS parent_conv_id",
        "n_convs",
        "if(key = node, n_children, 1) AS n_children",
        "n_leaves",
        "surplus - sizes[0] - (n_convs - 1) * sizes[step] AS saved_bytes",
    )


def find_longest_prefixes(trie: PrefixTrie, turns: DataFrame) -> DataFrame:
    """Return the ``depth`` and ``size`` of each conversation's longest prefix match in ``trie``."""
    matches = locate_paths(
        trie.edges, checkpoint_and_count(split_path_segments(turns, trie.segment)).frame
    )
    return matches.groupBy("conv_id").agg(
        F.expr("max(if(exit > top, exit, 0)) AS depth"),
        F.expr("max(if(exit > top, sizes[int(exit - top)], 0)) AS size"),
    )


def with_end_digests(nodes: DataFrame, trie: PrefixTrie) -> DataFrame:
    """Add ``ends_sha256``, the digest of the ascending, comma-joined ids that end at each ``node``.

    The digest is order-dependent. Ids are sorted and concatenated into runs in parallel, then a
    single task streams each node's runs through the hash without buffering them.
    """
    run = F.shiftright("conv_id", _IDS_PER_RUN_BITS).alias("run")
    ids = F.concat_ws(
        ",", F.sort_array(F.collect_list("conv_id")).cast("array<string>")
    )
    runs = trie.ends.groupBy("node", run).agg(ids.cast("binary").alias("ids"))
    runs = runs.repartition("node").sortWithinPartitions("node", "run")
    digests = checkpoint_and_count(
        runs.mapInArrow(_digest_runs, "node binary, ends_sha256 string")
    )
    return lookup_join(nodes, digests, ["node"], "left").fillna(
        {"ends_sha256": hashlib.sha256().hexdigest()}
    )


def _subtree_totals(edges: DataFrame, ends: DataFrame) -> SizedFrame:
    """Compute ``n_children`` and the ``_SUBTREE_AGGREGATES`` for each ``node`` by pointer doubling.

    After k iterations, each node holds the totals for the first 2**k levels of its subtree and
    points to the ``ancestor`` 2**k levels up. Partial aggregation limits a node with many
    descendants to one incoming row per task.
    """
    subtree_aggs = [
        F.expr(f"{aggregate}({name}) AS {name}")
        for name, aggregate in _SUBTREE_AGGREGATES.items()
    ]

    def aggregate_by_node(*contributions: DataFrame) -> DataFrame:
        node_aggs = F.expr("sum(n_children) AS n_children"), F.expr(
            "max(ancestor) AS ancestor"
        )
        return union_all(contributions).groupBy("node").agg(*node_aggs, *subtree_aggs)

    zero_counts = (f"0L AS {name}" for name in ("n_children", "n_convs", "n_leaves"))
    initial_totals = aggregate_by_node(
        edges.selectExpr(
            "node",
            "parent ancestor",
            "sizes[0] - array_max(sizes) surplus",
            *zero_counts,
        ),
        edges.filter("parent IS NOT NULL").selectExpr(
            "parent AS node", "1L AS n_children"
        ),
        ends.selectExpr("node", "conv_id", "1L AS n_convs", "size AS surplus"),
    )
    table = IterationTable(edges.sparkSession)
    with lean(edges.sparkSession):
        nodes = table.store(
            initial_totals.withColumn("n_leaves", F.expr("bigint(n_children = 0)"))
        )
        while not (
            active_nodes := nodes.frame.filter("ancestor IS NOT NULL")
        ).isEmpty():
            next_ancestors = active_nodes.filter("n_children > 0").selectExpr(
                "node ancestor", "ancestor further"
            )
            updated_nodes = skew_aware_join(
                nodes.frame,
                SizedFrame(next_ancestors, nodes.rows),
                ["ancestor"],
                "left",
            )
            updated_nodes = updated_nodes.drop("ancestor").withColumnRenamed(
                "further", "ancestor"
            )
            nodes = table.store(
                aggregate_by_node(
                    updated_nodes,
                    active_nodes.selectExpr("ancestor AS node", *_SUBTREE_AGGREGATES),
                )
            )
    return nodes


def _digest_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def compute_digest(runs: Iterator[tuple[bytes, bytes]]) -> str:
        hasher = hashlib.sha256(next(runs)[1])
        for _, ids in runs:
            hasher.update(b"," + ids)
        return hasher.hexdigest()

    rows = (
        row for batch in batches for row in zip(*columns_to_numpy(batch, "node", "ids"))
    )
    digests = (
        (node, compute_digest(runs)) for node, runs in groupby(rows, key=itemgetter(0))
    )
    for chunk in batched(digests, _DIGESTS_PER_ARROW_BATCH):
        yield pa.record_batch(
            list(map(pa.array, zip(*chunk))), names=["node", "ends_sha256"]
        )
