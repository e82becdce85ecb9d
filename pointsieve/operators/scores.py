"""Outlier scores: the distance from each point to its m-th nearest neighbour.

A point is an outlier at ``d`` if and only if its score exceeds ``d``, so one set of scores
identifies the outliers for every distance. No fixed search radius suits both dense regions and
isolated points, so the kNN search adapts to the data:

1. Locations are sorted in Z-order and packed into *blocks*: quadtree nodes of bounded size.
   Adjacent locations in that order give an upper bound on a location's score, which is used as its
   search radius (``reach``).
2. Locations near the boundary of their own block (``home``) probe the other blocks whose bounding
   box is within that radius and fetch the ``m`` nearest locations from each. These candidates form
   the block's *halo*, which is shared by all of its members.
3. One task scores each block against its own members and its halo.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pointsieve.functions.geometry import (
    BOX_MARGIN,
    MAX_DISTANCE_TO_BOX,
    MIN_DISTANCE_TO_BOX,
    length,
    operand,
)
from pointsieve.functions.vectorized import (
    columns_to_numpy,
    to_list_array,
    chunks,
    distances,
    list_columns_to_numpy,
    iter_neighbor_blocks,
    row_slices,
    sort_by_column,
    squared_distances,
    append_columns,
)
from pointsieve.limits import GROUP_ROWS, TASK_ROWS
from pointsieve.operators.joins import sized_join, union_all
from pointsieve.operators.ordering import (
    fixed_point_sql,
    top_rows_per_group,
    sort_by_z_order,
)
from pointsieve.operators.points import locations, expand_locations_to_points
from pointsieve.parameters import require_count, require_fraction
from pointsieve.scratch import (
    SizedFrame,
    materialize,
    materialize_with_metrics,
    materialize_sized,
)

# A quadtree node contains the positions whose fixed-point coordinates, shifted right by ``level``,
# equal ``node_i`` and ``node_j``.
_NODE = ("level", "node_i", "node_j")
_BOX = ("size", "min_x", "max_x", "min_y", "max_y")
_SPOT = ("point_id", "x", "y", "weight")

_BLOCKS = (
    "block long, level int, node_i long, node_j long, size long,"
    " min_x double, max_x double, min_y double, max_y double,"
    " members array<struct<point_id: long, x: double, y: double, weight: long, reach: double>>"
)
_SPOT_FIELDS = "point_id long, x double, y double, weight long"
_PACKED_FIELDS = (
    "block long, size long, point_id array<long>, x array<double>, y array<double>,"
    " weight array<long>, picks array<int>, reach array<double>"
)
_LEVELS_IN_USE = "coalesce(bit_or(shiftleft(1L, level)), 1L)"

# Approximate maximum number of locations in each Z-ordered run that is split into blocks.
_RUN_ROWS = 1 << 17

# A probe that matches more blocks than this is flagged with ``roams`` and keeps only its ``m``
# nearest candidates across all of those blocks.
_FEW_VISITS = 8

# Approximate number of probes per task, as a multiple of the maximum block size.
_VISITING_BLOCKS = 4


def outlier_scores(points: DataFrame, m: int) -> DataFrame:
    """Return a ``score`` for each ``point_id``: the distance to its m-th nearest neighbour.

    The score is null if there are fewer than ``m`` other points.
    """
    scored = _run_knn_search(
        points, m, _score_block, f"{_SPOT_FIELDS}, score double", weighted=True
    )
    return expand_locations_to_points(scored, points).select("point_id", "score")


def nearest_neighbors(points: DataFrame, m: int, packed: bool = False) -> DataFrame:
    """Return each location with its ``m`` nearest ``neighbors``, as (``neighbor``, ``dist``).

    A location is identified by its lowest ``point_id``, and ties are broken by the lowest ID. The
    array is null if there are fewer than ``m`` other locations.

    If ``packed`` is set, return one row per ``block`` of nearby locations instead. The arrays
    ``point_id``, ``x``, ``y`` and ``weight`` contain the block's ``size`` members, followed by
    their neighbours from other blocks. For each member, ``picks`` has the indices of its ``m``
    neighbours in those arrays (none if there are too few), and ``reach`` has the distance to the
    farthest one.
    """
    if packed:
        return _run_knn_search(
            points, m, _build_block_knn_graph, _PACKED_FIELDS, weighted=False
        )
    schema = f"{_SPOT_FIELDS}, neighbors array<struct<neighbor: long, dist: double>>"
    return _run_knn_search(points, m, _build_neighbor_lists, schema, weighted=False)


def calibrate_distance(points: DataFrame, m: int, share: float) -> DataFrame:
    """Find the distance at which the fraction of outliers is approximately ``share``.

    Returns one row with ``n_points``, ``d`` and the exact ``n_outliers`` at that distance. The
    quantile rank error of ``d`` is at most 0.0001. With ``m`` points or fewer, ``d`` and
    ``n_outliers`` are null.
    """
    require_fraction("share", share)
    scores = outlier_scores(points, m)
    d = scores.selectExpr(
        f"percentile_approx(score, {operand(1 - share)}, 10000)"
    ).scalar()
    return scores.withColumn("d", d).selectExpr(
        "count(*) AS n_points",
        "max(d) AS d",
        "sum(CAST(score > d AS BIGINT)) AS n_outliers",
    )


def _run_knn_search(
    points: DataFrame,
    m: int,
    block_func: Callable[[pa.Table, pa.Table, int], pa.Table],
    schema: str,
    weighted: bool,
) -> DataFrame:
    """Apply ``block_func`` to each block's members and their candidate neighbours.

    The candidates are the members plus the block's halo, deduplicated and sorted by ``point_id``.
    The output must match ``schema``. If ``weighted``, coincident points count as neighbours of
    each other.
    """
    require_count("m", m, at_least=1)
    run_rows = min(TASK_ROWS.of(points), _RUN_ROWS)
    block_rows = max(2, GROUP_ROWS.of(points))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _pack_blocks(run, m, block_rows, weighted)
            for run in chunks(batches, run_rows)
        )

    def process_block(block: pa.Table, halo: pa.Table) -> pa.Table:
        members = _members(block, *_SPOT, "reach")
        candidates = pa.table(
            {
                name: pa.chunked_array(members[name].chunks + halo[name].chunks)
                for name in _SPOT
            }
        )
        unique_idx = np.unique(
            *columns_to_numpy(candidates, "point_id"), return_index=True
        )[1]
        return block_func(members, candidates.take(unique_idx), m)

    blocks, metrics = materialize_with_metrics(
        sort_by_z_order(locations(points)).mapInArrow(pack_partition, _BLOCKS),
        levels=_LEVELS_IN_USE,
    )
    # No location lies inside another block's bounding box, so most members need no remote lookup.
    edge_distance = length("least(x - min_x, max_x - x, y - min_y, max_y - y)", "0D")
    members = blocks.selectExpr("block AS home", "level", *_BOX, "inline(members)")
    boxes = SizedFrame(blocks.drop("members"), metrics["rows"])
    probes = _find_candidate_blocks(
        members.filter(f"{edge_distance} <= reach").drop(*_BOX),
        boxes,
        metrics["levels"],
        m,
    )
    halos = _nearest_guests(materialize(probes), blocks, m)
    block_members = _collect_block_members(blocks, *_SPOT, "reach")
    return (
        block_members.groupBy("block")
        .cogroup(halos.groupBy("home"))
        .applyInArrow(process_block, schema)
    )


def _collect_block_members(blocks: DataFrame, *names: str) -> DataFrame:
    """Return each ``block`` with one array column per member field in ``names``."""
    return blocks.selectExpr("block", *(f"members.{name} AS {name}" for name in names))


def _members(block: pa.Table, *names: str) -> pa.Table:
    """Explode a row from ``_collect_block_members`` into one row per member."""
    return pa.table(list_columns_to_numpy(block, *names), names=names)


def _find_candidate_blocks(
    members: DataFrame, boxes: SizedFrame, block_levels: int, m: int
) -> DataFrame:
    """Pair each location with every other ``block`` whose bounding box is in its search radius."""
    # Up to four nodes cover the search circle. They are at least as large as the location's own
    # block, so members of a block share them and few distinct nodes need to be looked up.
    padded_radius = f"reach * {operand(BOX_MARGIN)}"
    corners = [
        f"{fixed_point_sql(f'{axis} {sign} {padded_radius}')} AS {bound}_{axis}"
        for axis in "xy"
        for bound, sign in (("low", "-"), ("high", "+"))
    ]
    level = (
        "greatest(level, int(ceil(log2(greatest(high_x - low_x, high_y - low_y) + 1))))"
    )
    probes = (
        members.filter("reach > 0")
        .selectExpr("*", *corners)
        .withColumn("level", F.expr(level))
    )
    for axis, index_col in (("x", "node_i"), ("y", "node_j")):
        node_range = (
            f"sequence(shiftright(low_{axis}, level), shiftright(high_{axis}, level))"
        )
        probes = probes.selectExpr("*", f"explode({node_range}) AS {index_col}")
    probes = probes.select("home", "point_id", "x", "y", "reach", *_NODE)

    block_lookup = _find_overlapping_blocks(
        probes.select(*_NODE).distinct(), boxes, block_levels
    )
    # If a block has at least m locations, the distance to its farthest corner bounds the radius.
    bounds = (
        f"{MIN_DISTANCE_TO_BOX} AS gap",
        f"if(size >= {m}, {MAX_DISTANCE_TO_BOX}, NULL) AS enough",
    )
    probe_window = Window.partitionBy("probe")
    return (
        sized_join(probes, block_lookup, _NODE)
        .filter(f"block != home AND {MIN_DISTANCE_TO_BOX} <= reach")
        .selectExpr("block", "home", "point_id AS probe", "x", "y", "reach", *bounds)
        .repartition("probe")
        .dropDuplicates(["block", "probe"])
        .withColumn("reach", F.least("reach", F.min("enough").over(probe_window)))
        .filter("gap <= reach")
        .drop("gap", "enough")
        .withColumn("roams", F.count("*").over(probe_window) > _FEW_VISITS)
    )


def _find_overlapping_blocks(
    nodes: DataFrame, boxes: SizedFrame, block_levels: int
) -> SizedFrame:
    """Pair nodes with the blocks they overlap. Two nodes overlap only if one contains the other."""
    nodes, metrics = materialize_with_metrics(nodes, levels=_LEVELS_IN_USE)
    contained_blocks = sized_join(
        _explode_ancestors(boxes.frame, metrics["levels"], "above >= level"),
        SizedFrame(nodes, metrics["rows"]),
        _NODE,
        "left_semi",
    )
    query_nodes = nodes.withColumn("asked", F.struct(*_NODE))
    enclosing_blocks = sized_join(
        _explode_ancestors(query_nodes, block_levels, "above > level"), boxes, _NODE
    )
    return materialize_sized(
        union_all(
            [contained_blocks, enclosing_blocks.select("asked.*", "block", *_BOX)]
        )
    )


def _explode_ancestors(rows: DataFrame, level_mask: int, condition: str) -> DataFrame:
    """Explode each row to its ancestors at the ``level_mask`` levels that satisfy ``condition``."""
    levels = ", ".join(str(level) for level in range(63) if level_mask >> level & 1)
    return (
        rows.selectExpr("*", f"explode(array({levels})) AS above")
        .filter(condition)
        .selectExpr(
            "above AS level",
            "shiftright(node_i, above - level) AS node_i",
            "shiftright(node_j, above - level) AS node_j",
            *(name for name in rows.columns if name not in _NODE),
        )
    )


def _nearest_guests(visits: DataFrame, blocks: DataFrame, m: int) -> DataFrame:
    """Return each ``home`` block's halo: outside locations possibly in a member's ``m`` nearest."""
    # A block has few members but may have any number of probes, so salt the probes to limit skew.
    rows_per_salt = _VISITING_BLOCKS * GROUP_ROWS.of(visits)
    salt_counts = materialize_sized(
        visits.groupBy("block").agg(
            F.expr(f"ceil(count(*) / {rows_per_salt}) AS n_slices")
        )
    )
    salted_probes = sized_join(
        visits, salt_counts, ["block"], side_is_even=True
    ).selectExpr(*visits.columns, "pmod(xxhash64(home), n_slices) AS slice")
    target_blocks = sized_join(
        _collect_block_members(blocks, *_SPOT),
        salt_counts,
        ["block"],
        side_is_even=True,
    )
    target_blocks = target_blocks.selectExpr(
        "block AS host", *_SPOT, "explode(sequence(0, n_slices - 1)) AS slice"
    )
    candidates = materialize(
        salted_probes.groupBy("block", "slice")
        .cogroup(target_blocks.groupBy("host", "slice"))
        .applyInArrow(
            lambda probes, block: _select_neighbor_candidates(
                probes, _members(block, *_SPOT), m
            ),
            f"{_SPOT_FIELDS}, home long, roamer long, dist double",
        )
    )
    high_fanout_candidates = candidates.filter("roamer IS NOT NULL")
    nearest = top_rows_per_group(
        high_fanout_candidates, ["roamer"], ["dist", "point_id"], m
    )
    return union_all([candidates.filter("roamer IS NULL"), nearest]).select(
        "home", *_SPOT
    )


def _select_neighbor_candidates(
    probes: pa.Table, members: pa.Table, m: int
) -> pa.Table:
    """Select the ``m`` nearest members within each probe's search radius.

    Results are deduplicated per ``home`` block, or per probe (``roamer``) for high-fanout probes.
    """
    members = sort_by_column(members, "point_id")
    home_block, probe_id, x, y, radius, is_high_fanout = columns_to_numpy(
        probes, "home", "probe", "x", "y", "reach", "roams"
    )
    member_x, member_y = columns_to_numpy(members, "x", "y")
    pairs = []
    for rows, candidate_idx in iter_neighbor_blocks(x, y, radius, member_x, member_y):
        dist_matrix = distances(
            x[rows, None],
            y[rows, None],
            member_x[candidate_idx],
            member_y[candidate_idx],
        )
        row, column = np.nonzero(
            _mask_smallest_per_row(dist_matrix, m) & (dist_matrix <= radius[rows, None])
        )
        pairs.append((rows[row], candidate_idx[column]))
    probe_idx, member_idx = np.concatenate(pairs, axis=1)
    dedup_group = np.where(
        is_high_fanout,
        len(x) + np.arange(len(x)),
        np.unique(home_block, return_inverse=True)[1],
    )
    unique_idx = np.unique(
        dedup_group[probe_idx] * len(member_x) + member_idx, return_index=True
    )[1]
    probe_idx = probe_idx[unique_idx]
    member_idx = member_idx[unique_idx]
    dist = distances(
        x[probe_idx], y[probe_idx], member_x[member_idx], member_y[member_idx]
    )
    return append_columns(
        members.take(member_idx),
        home=home_block[probe_idx],
        roamer=np.ma.array(probe_id[probe_idx], mask=~is_high_fanout[probe_idx]),
        dist=np.ma.array(dist, mask=~is_high_fanout[probe_idx]),
    )


def _pack_blocks(
    run: pa.Table, m: int, block_rows: int, weighted: bool
) -> pa.RecordBatch:
    """Pack a run of Z-ordered locations into one row per block."""
    point_id, x, y, weight, fixed_x, fixed_y = columns_to_numpy(
        run, *_SPOT, "fixed_x", "fixed_y"
    )
    radius = np.where(weighted & (weight > m), 0.0, _estimate_knn_radius(x, y, m))
    starts, levels = _split_into_quadtree_nodes(fixed_x, fixed_y, block_rows)
    members = pa.StructArray.from_arrays(
        [point_id, x, y, weight, radius], [*_SPOT, "reach"]
    )
    return pa.record_batch(
        {
            "block": point_id[starts],
            "level": levels,
            "node_i": fixed_x[starts] >> levels,
            "node_j": fixed_y[starts] >> levels,
            "size": np.diff(starts, append=len(x)).astype(np.int64),
            "min_x": np.minimum.reduceat(x, starts),
            "max_x": np.maximum.reduceat(x, starts),
            "min_y": np.minimum.reduceat(y, starts),
            "max_y": np.maximum.reduceat(y, starts),
            "members": pa.ListArray.from_arrays(np.append(starts, len(x)), members),
        }
    )


def _estimate_knn_radius(x: np.ndarray, y: np.ndarray, m: int) -> np.ndarray:
    """Return each location's distance to the m-th nearest of the ``2 * m`` rows on either side."""
    window_x, window_y = (
        sliding_window_view(np.pad(axis, 2 * m, constant_values=np.inf), 4 * m + 1)
        for axis in (x, y)
    )
    return _mth_neighbor_distance(x, y, window_x, window_y, m)


def _split_into_quadtree_nodes(
    fixed_x: np.ndarray, fixed_y: np.ndarray, block_rows: int
) -> np.ndarray:
    """Bisect a run into quadtree blocks and return their start offsets and levels.

    A node at either end of the run may continue in another task, so it is split further. This
    keeps a block's bounding box from enclosing locations of other blocks, which would all have to
    probe it.
    """
    # The highest bit that differs between consecutive rows gives the level at which they diverge.
    diff_bits = np.array([axis[1:] ^ axis[:-1] for axis in (fixed_x, fixed_y)])
    nodes, stack = [], [(0, len(fixed_x))]
    while stack:
        start, stop = stack.pop()
        node_diff_bits = diff_bits[:, start : stop - 1]
        level = int(node_diff_bits.max(initial=0)).bit_length()
        is_complete = level == 0 or 0 < start < stop < len(fixed_x)
        if is_complete and stop - start <= block_rows:
            nodes.append((start, level))
            continue
        # The Z-order curve crosses a node's x midpoint at most once. Split there, or else on y.
        split = (
            start + 1 + np.nonzero(node_diff_bits >> (level - 1))[1][0]
            if level
            else (start + stop) // 2
        )
        stack += [(split, stop), (start, split)]
    return np.array(nodes, dtype=np.int32).T


def _score_block(members: pa.Table, near: pa.Table, m: int) -> pa.Table:
    """Score the members of a block against the candidate neighbours in ``near``."""
    near_x, near_y, weight = columns_to_numpy(near, "x", "y", "weight")
    near_x, near_y = (
        np.repeat(axis, np.minimum(weight, m + 1)) for axis in (near_x, near_y)
    )
    if len(near_x) <= m:
        return members.select(_SPOT).append_column(
            "score", pa.nulls(len(members), pa.float64())
        )
    x, y, radius = columns_to_numpy(members, "x", "y", "reach")
    score = np.empty(len(x))
    for rows, candidate_idx in iter_neighbor_blocks(x, y, radius, near_x, near_y):
        squared_dist = squared_distances(
            x[rows, None], y[rows, None], near_x[candidate_idx], near_y[candidate_idx]
        )
        squared_dist.partition(m, axis=1)
        score[rows] = np.sqrt(squared_dist[:, m])
    return append_columns(members.select(_SPOT), score=score)


def _build_neighbor_lists(members: pa.Table, near: pa.Table, m: int) -> pa.Table:
    """Return one row per block member, with an array of its nearest neighbours."""
    (near_ids,), (neighbor_idx, dist) = columns_to_numpy(
        near, "point_id"
    ), _select_nearest_neighbors(members, near, m)
    entries = pa.StructArray.from_arrays(
        [near_ids[neighbor_idx].ravel(), dist.ravel()], ["neighbor", "dist"]
    )
    offsets = np.arange(len(members) + 1) * neighbor_idx.shape[1]
    null_mask = pa.array(np.full(len(members), not neighbor_idx.size))
    neighbors = pa.ListArray.from_arrays(offsets, entries, mask=null_mask)
    return members.select(_SPOT).append_column("neighbors", neighbors)


def _build_block_knn_graph(members: pa.Table, near: pa.Table, m: int) -> pa.Table:
    """Return one row with a block's members, their halo neighbours and the neighbour indices."""
    neighbor_idx, dist = _select_nearest_neighbors(members, near, m)
    member_idx = np.searchsorted(
        *columns_to_numpy(near, "point_id"), *columns_to_numpy(members, "point_id")
    )
    is_halo_neighbor = np.zeros(len(near), dtype=bool)
    is_halo_neighbor[neighbor_idx], is_halo_neighbor[member_idx] = True, False
    selected_idx = np.concatenate([member_idx, np.flatnonzero(is_halo_neighbor)])
    index_map = np.empty(len(near), dtype=np.int32)
    index_map[selected_idx] = np.arange(len(selected_idx))
    return pa.table(
        {
            "block": members["point_id"][:1],
            "size": [len(members)],
            **{
                name: to_list_array(column[selected_idx])
                for name, column in zip(_SPOT, columns_to_numpy(near, *_SPOT))
            },
            "picks": to_list_array(index_map[neighbor_idx].ravel()),
            "reach": to_list_array(dist.max(axis=1, initial=0.0)),
        }
    )


def _select_nearest_neighbors(
    members: pa.Table, near: pa.Table, m: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices in ``near`` and the distances of each member's ``m`` nearest neighbours.

    Both arrays have zero columns if there are fewer than ``m`` other locations.
    """
    member_ids, x, y, radius = columns_to_numpy(members, "point_id", "x", "y", "reach")
    near_ids, near_x, near_y = columns_to_numpy(near, "point_id", "x", "y")
    neighbor_idx = np.zeros(
        (len(member_ids), m if len(near_ids) > m else 0), dtype=np.intp
    )
    for rows, candidate_idx in (
        iter_neighbor_blocks(x, y, radius, near_x, near_y) if neighbor_idx.size else ()
    ):
        dist_matrix = distances(
            x[rows, None], y[rows, None], near_x[candidate_idx], near_y[candidate_idx]
        )
        dist_matrix[member_ids[rows, None] == near_ids[candidate_idx]] = np.inf
        neighbor_idx[rows] = candidate_idx[
            np.nonzero(_mask_smallest_per_row(dist_matrix, m))[1]
        ].reshape(-1, m)
    return neighbor_idx, distances(
        x[:, None], y[:, None], near_x[neighbor_idx], near_y[neighbor_idx]
    )


def _mask_smallest_per_row(dist_matrix: np.ndarray, m: int) -> np.ndarray:
    """Return a mask of the ``m`` smallest values per row, breaking ties by lowest column index."""
    if dist_matrix.shape[1] <= m:
        return np.ones(dist_matrix.shape, dtype=bool)
    cutoff = np.partition(dist_matrix, m - 1, axis=1)[:, m - 1 : m]
    mask = dist_matrix <= cutoff
    n_excess = mask.sum(axis=1, keepdims=True) - m
    rows = np.flatnonzero(n_excess)
    is_tied = dist_matrix[rows] == cutoff[rows]
    mask[rows] &= ~is_tied | (is_tied[:, ::-1].cumsum(axis=1)[:, ::-1] > n_excess[rows])
    return mask


def _mth_neighbor_distance(
    x: np.ndarray, y: np.ndarray, near_x: np.ndarray, near_y: np.ndarray, m: int
) -> np.ndarray:
    """Return the distance from each position to its m-th nearest neighbour.

    Each row of ``near_x`` and ``near_y`` holds one position's candidates, including itself.
    """
    result = np.empty(len(x))
    for rows in row_slices(*near_x.shape):
        squared_dist = squared_distances(
            x[rows, None], y[rows, None], near_x[rows], near_y[rows]
        )
        squared_dist.partition(m, axis=1)
        result[rows] = squared_dist[:, m]
    return np.sqrt(result)
