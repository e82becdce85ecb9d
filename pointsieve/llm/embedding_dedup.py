"""Semantic deduplication: groups embeddings whose cosine similarity meets a threshold.

Identical vectors are collapsed into one weighted node, and each node is quantized to binary codes
with correction factors. Only this compact form is shuffled to the tiles, each of which compares
two size-bounded blocks of nodes using an unbiased cosine estimate. Full vectors are joined in only
for candidate pairs whose upper confidence bound reaches the threshold, and those pairs are then
verified exactly. A tile outputs link counts and a spanning forest rather than the pairs.

Two optimizations keep the tile count from growing quadratically with the input. Large groups are
bucketed by locality-sensitive hashing (LSH) on random sign bits, with enough independent bands to
meet the target recall; see ``sign_bands`` for how the bands adapt to the data. Dense clusters
(the ``clump`` column) skip internal comparisons: by the triangle inequality, all vectors within
half the threshold angle of the same pivot are linked.

Bands are processed a few at a time, so shuffle disk usage does not grow with the band count.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pointsieve.functions.vectorized import columns_to_numpy, min_component_labels
from pointsieve.llm.binary_codes import (
    Codebook,
    BinaryCodes,
    rescale_vectors,
    normalize_vectors,
)
from pointsieve.llm.buffers import binary_array, flatten_bytes, struct_array
from pointsieve.llm.frames import (
    lookup_join,
    set_aside,
    checkpoint_and_count,
    repartition_by_keys,
)
from pointsieve.llm.graph import connected_components
from pointsieve.llm.hot_keys import skew_aware_join
from pointsieve.llm.sign_bands import (
    SearchConfig,
    explode_bands,
    lists_to_matrix,
    apply_by_dimension,
    plan_bands,
)
from pointsieve.operators.joins import union_all
from pointsieve.scratch import SizedFrame

# False negative probability: the chance that the confidence bound prunes a matching pair.
_DISMISSAL_RISK = 1e-7

# Dense clusters are detected by grouping nodes on a code prefix of this many bytes. Only the
# largest groups get a pivot; the rest are compared in tiles like all other nodes.
_CELL_BYTES = 3
_MOST_PIVOTS = 256

_BUCKET = ["group", "band", "key"]
_TILE = [*_BUCKET, "low", "high"]


def group_similar_vectors(
    embeddings: DataFrame, search: SearchConfig = SearchConfig(), by: Sequence[str] = ()
) -> DataFrame:
    """Group similar embeddings, adding ``n_links``, ``component_id`` and ``kept``.

    ``component_id`` is the minimum ``vec_id`` in the row's connected component. Rows are compared
    by the double-precision cosine similarity of ``embedding`` if their vectors have the same
    dimension and their ``by`` columns are equal and non-null. Vectors that are null, empty, all
    zeros, or contain a null or non-finite value are never linked. Rows with a null ``vec_id`` are
    not linked either; they get a null component and are kept. Duplicate rows link to each other,
    and all rows that share a component's minimum id are marked as kept. Vectors may have any
    dimension, existing columns with the output names are overwritten, and empty input produces
    empty output.
    """
    is_valid = " AND ".join(
        [
            *(f"`{name}` IS NOT NULL" for name in ("vec_id", *by)),
            "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))",
            "exists(embedding, x -> x != 0)",
        ]
    )
    by_exprs = (f"`{name}` AS by{i}" for i, name in enumerate(by))
    group_fields = ", ".join(["size(embedding) AS dimensions", *by_exprs])
    hash_exprs = ", ".join(
        f"xxhash64({salt}, struct({group_fields}), embedding)" for salt in range(2)
    )
    df, passthrough = set_aside(
        embeddings,
        vec_id="CAST(vec_id AS long)",
        vector="embedding",
        group=f"struct({group_fields})",
        digest=f"if({is_valid}, struct({hash_exprs}), NULL)",
    )
    nodes = checkpoint_and_count(
        df.filter("digest IS NOT NULL")
        .groupBy("digest", "group")
        .agg(
            *map(
                F.expr,
                ("first(vector) AS vector", "count(*) AS weight", "min(vec_id) AS id"),
            )
        )
        .select(
            "*",
            F.monotonically_increasing_id().alias("node"),
            _encode_vectors(search).alias("coded"),
        )
        .select("*", "coded.*")
        .drop("coded")
    ).frame
    nodes = checkpoint_and_count(
        nodes.withColumn("clump", _assign_pivots(nodes, search))
    ).frame
    band_plans, n_bands = plan_bands(nodes, search)
    planned_nodes = skew_aware_join(
        nodes.drop("digest", "id", "weight"), band_plans, ["group"]
    )
    band_batches = (
        explode_bands(planned_nodes, search, start)
        for start in range(0, n_bands, search.pass_bands)
    )
    tile_links = [_tile_links(entries, nodes, search) for entries in band_batches]
    components = _summarize_components(
        nodes, union_all([*tile_links, _pivot_cluster_links(nodes)])
    )
    output_cols = {
        "n_links": F.expr("coalesce(n_links, 0L)"),
        "component_id": F.expr("coalesce(lowest, vec_id)"),
        "kept": F.expr("coalesce(lowest = vec_id, true)"),
    }
    joined = skew_aware_join(df, components, ["digest"], "left")
    return passthrough.restore(joined.withColumns(output_cols), *output_cols)


def _encode_vectors(search: SearchConfig) -> Column:
    """Return a struct column with the binary code and correction factor of ``vector`` per side."""

    def encode(unit_vectors: np.ndarray, _) -> pa.Array:
        fields = {}
        for side in range(2):
            codes, factors = Codebook.shared(unit_vectors.shape[1], search.seed).encode(
                unit_vectors, side
            )
            offsets = np.arange(len(codes) + 1) * codes.shape[1]
            fields[f"code{side}"] = binary_array(codes.ravel(), offsets)
            fields[f"factor{side}"] = factors
        return struct_array(**fields)

    @F.arrow_udf("struct<code0: binary, factor0: float, code1: binary, factor1: float>")
    def encode_udf(vectors: pa.Array) -> pa.Array:
        return apply_by_dimension(vectors, encode)

    return encode_udf("vector")


def _assign_pivots(nodes: DataFrame, search: SearchConfig) -> Column:
    """Return the index of the first pivot within half the threshold angle of ``vector``, or -1."""
    cells = nodes.withColumn(
        "cell", F.xxhash64("group", F.substring("code0", 1, _CELL_BYTES))
    )
    dense_cells = (
        cells.groupBy("cell").count().filter(f"count > {search.block_rows // 8}")
    )
    top_cells = SizedFrame(
        dense_cells.orderBy(F.desc("count"), "cell").limit(_MOST_PIVOTS), _MOST_PIVOTS
    )
    centroids = (
        lookup_join(cells, top_cells, ["cell"])
        .selectExpr("*", "greatest(array_max(vector), -array_min(vector)) AS scale")
        .selectExpr("cell", "count", "scale", "posexplode(vector)")
        .groupBy("cell", "count", "pos")
        .agg(F.expr("avg(col / scale) AS mean"))
        .groupBy("cell", "count")
        .agg(F.expr("sort_array(collect_list(struct(pos, mean))).mean AS mean"))
        .collect()
    )
    centroids.sort(key=lambda row: (-row["count"], row.cell))
    pivots = [normalize_vectors(np.array([row.mean]))[0] for row in centroids]
    if not pivots:
        return F.lit(-1).cast("long")
    min_similarity = math.cos(math.acos(search.threshold) / 2) + 1e-9

    def assign(unit_vectors: np.ndarray, _) -> pa.Array:
        cluster_ids = np.full(len(unit_vectors), -1)
        for pivot_id, pivot in enumerate(pivots):
            if len(pivot) == unit_vectors.shape[1]:
                cluster_ids[
                    (cluster_ids < 0) & (unit_vectors @ pivot >= min_similarity)
                ] = pivot_id
        return pa.array(cluster_ids)

    @F.arrow_udf("long")
    def assign_udf(vectors: pa.Array) -> pa.Array:
        return apply_by_dimension(vectors, assign)

    return assign_udf("vector")


def _pivot_cluster_links(nodes: DataFrame) -> DataFrame:
    """Return the links within each pivot cluster, in the same schema as ``_tile_links``."""
    members = nodes.filter("clump >= 0")
    cluster_stats = members.groupBy("group", "clump").agg(
        F.sum("weight").alias("total"), F.min("node").alias("root")
    )
    members = skew_aware_join(
        members, checkpoint_and_count(cluster_stats), ["group", "clump"]
    )
    return checkpoint_and_count(
        members.selectExpr("node", "total - weight AS links", "root")
    ).frame


def _tile_links(
    entries: DataFrame, nodes: DataFrame, search: SearchConfig
) -> DataFrame:
    """Find the links in a batch of bands: prefilter each tile by code, then verify exactly."""

    def apply_per_tile(df: DataFrame, func, schema) -> DataFrame:
        tiles = repartition_by_keys(df, *_TILE).groupBy(*_TILE)
        return checkpoint_and_count(
            tiles.applyInArrow(lambda tile: func(tile, search), schema)
        ).frame

    tile_rows = _tiles(entries, search.block_rows)
    candidates = apply_per_tile(tile_rows, _prefilter_tile, tile_rows.schema)
    candidates = candidates.join(
        nodes.select("node", "weight", "vector").hint("merge"), "node"
    )
    return apply_per_tile(candidates, _compare_tile, "node long, links long, root long")


def _tiles(entries: DataFrame, block_rows: int) -> DataFrame:
    """Hash-partition buckets into blocks and replicate each ``block`` to its tiles.

    A tile is a pair of blocks, keyed by ``low`` and ``high``. Buckets that fit in one tile are not
    split. In larger buckets, each large pivot cluster gets dedicated blocks, which are not paired
    with each other.
    """
    bucket_window = Window.partitionBy(*_BUCKET)
    cluster_counts = (
        entries.groupBy(*_BUCKET, "clump")
        .count()
        .withColumn("total", F.sum("count").over(bucket_window))
        .filter(f"total > {2 * block_rows}")
        .withColumn("part", F.expr(f"if(count >= {block_rows}, clump, -1)"))
    )
    block_layout = (
        cluster_counts.groupBy(*_BUCKET, "part")
        .agg(
            F.expr(f"ceil(sum(count) / {block_rows}) AS own"),
            F.expr("array_agg(clump) clumps"),
        )
        .withColumn(
            "first", F.sum("own").over(bucket_window.orderBy("part")) - F.col("own")
        )
        .withColumn("blocks", F.sum("own").over(bucket_window))
        .selectExpr(
            *_BUCKET, "explode(clumps) AS clump", "part", "first", "own", "blocks"
        )
    )
    partner_expr = """explode(filter(sequence(0L, coalesce(blocks, 1L) - 1),
        other -> coalesce(part, -1) < 0 OR other < first OR other >= first + own)) AS partner"""
    return (
        skew_aware_join(
            entries, checkpoint_and_count(block_layout), [*_BUCKET, "clump"], "left"
        )
        .selectExpr(
            "*",
            "coalesce(first + pmod(xxhash64(node), own), 0L) AS block",
            partner_expr,
        )
        .selectExpr(
            *(f"`{name}`" for name in entries.columns),
            "block",
            "least(block, partner) AS low",
            "greatest(block, partner) AS high",
        )
    )


def _candidate_pairs(
    tile: pa.Table, search: SearchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the pairs in a tile that the binary codes cannot rule out."""
    cluster, block, low, high = columns_to_numpy(tile, "clump", "block", "low", "high")
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)

    def get_codes(side: int, indices: np.ndarray) -> BinaryCodes:
        codes = flatten_bytes(tile[f"code{side}"])[0].reshape(len(tile), -1)
        return BinaryCodes(codes[indices], tile[f"factor{side}"].to_numpy()[indices])

    codebook = Codebook.shared(tile["group"][0]["dimensions"].as_py(), search.seed)
    estimates_and_margins = codebook.compare(
        get_codes(0, left), get_codes(1, right), search.threshold, _DISMISSAL_RISK
    )
    a, b = np.nonzero(np.add(*estimates_and_margins) >= search.threshold)
    a, b = left[a], right[b]
    is_new_pair = ((cluster[a] != cluster[b]) | (cluster[a] < 0)) & (
        (a < b) | (low[0] != high[0])
    )
    return a[is_new_pair], b[is_new_pair]


def _prefilter_tile(tile: pa.Table, search: SearchConfig) -> pa.Table:
    """Return the rows that appear in a candidate pair and therefore need their full vectors."""
    return tile.take(np.unique(np.concatenate(_candidate_pairs(tile, search))))


def _compare_tile(tile: pa.Table, search: SearchConfig) -> pa.Table:
    """Verify a tile's candidate pairs using exact cosine similarity.

    Returns each linked ``node`` with the total weight of its neighbors (``links``) and the
    ``root`` of its connected component within the tile.
    """
    node, weight = columns_to_numpy(tile, "node", "weight")
    band, bits, group_rows = (
        tile[name][0].as_py() for name in ("band", "bits", "group_rows")
    )
    vectors, norms = rescale_vectors(lists_to_matrix(tile["vector"]))
    unit_vectors = vectors / norms[:, None]

    a, b = _candidate_pairs(tile, search)
    (unique_a, inverse_a), (unique_b, inverse_b) = (
        np.unique(indices, return_inverse=True) for indices in (a, b)
    )
    cosines = (vectors[unique_a] @ vectors[unique_b].T)[inverse_a, inverse_b] / (
        norms[a] * norms[b]
    )
    a, b = a[cosines >= search.threshold], b[cosines >= search.threshold]
    # Deduplicate across bands: count a pair only in the first band where it collides.
    for prior_band in range(band):
        if not len(a):
            break
        keys = search.keys(unit_vectors, prior_band, bits, group_rows)
        keys_differ = keys[a] != keys[b]
        a, b = a[keys_differ], b[keys_differ]

    links = np.bincount(a, weight[b], len(tile)) + np.bincount(b, weight[a], len(tile))
    root = node[min_component_labels(len(tile), a, b)]
    return pa.table(
        {"node": node, "links": links.astype(np.int64), "root": root}
    ).filter(links > 0)


def _summarize_components(nodes: DataFrame, links: DataFrame) -> SizedFrame:
    """Return ``digest``, ``n_links`` and minimum component id (``lowest``) per linked node."""
    edges = links.filter("node != root").selectExpr("node AS a", "root AS b").distinct()
    degrees = checkpoint_and_count(
        links.groupBy("node").agg(F.sum("links").alias("links"))
    )
    linked = lookup_join(nodes, degrees, ["node"], "left").filter(
        "links > 0 OR weight > 1"
    )
    linked = lookup_join(
        linked, connected_components(checkpoint_and_count(edges)), ["node"], "left"
    ).selectExpr(
        "digest",
        "id",
        "weight - 1 + coalesce(links, 0) AS n_links",
        "coalesce(component, node) AS component",
    )
    linked = checkpoint_and_count(linked).frame
    min_ids = checkpoint_and_count(
        linked.groupBy("component").agg(F.min("id").alias("lowest"))
    )
    linked = skew_aware_join(linked, min_ids, ["component"])
    return checkpoint_and_count(linked.select("digest", "n_links", "lowest"))
