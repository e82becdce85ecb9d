"""Exact farthest-first traversal of tables of any size (Gonzalez, 1985).

The traversal starts at the lowest ``point_id`` and repeatedly adds the point farthest from its
nearest center, breaking ties by lowest id. The resulting radius is at most twice the optimum.

Selecting one center per scan would take k scans. Instead, the whole sequence is proposed from a
small candidate pool and then verified in a single scan, which finds the true farthest points at
each step of the proposal. These points are added to the pool and the proposal is recomputed.
Every scan finalizes at least one more center, and usually many more. A proposal that is unchanged
after verification is identical to the result of the sequential algorithm.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pointsieve.functions.vectorized import (
    columns_to_numpy,
    chunks,
    distances,
    sort_by_column,
    append_columns,
)
from pointsieve.limits import TASK_ROWS
from pointsieve.operators.joins import sized_join
from pointsieve.parameters import require_count, require_positive
from pointsieve.scratch import materialize, materialize_sized

# ``gap`` is a point's distance to the nearest center that exists before the traversal starts.
_CANDIDATE = ("point_id", "x", "y", "gap")
_NO_CENTER_YET = "double('inf')"

_CENTER = ("center_rank", "point_id", "x", "y", "radius")
_CHOICE_FIELDS = "center_rank int, radius double"
_OFFER_FIELDS = "step int, lane int, score double"

# Number of buckets (lanes). A scan keeps one candidate per step and lane, bounding the pool size.
_LANES = 64

# Minimum number of centers requested from each input chunk to seed the candidate pool.
_OPENING_STEPS = 64

# Approximate maximum number of rows per scan chunk, small enough to stay in the CPU cache.
_PIECE_ROWS = 1 << 16

# Keep blocks below the task row limit so that hash partitioning distributes them evenly.
_BLOCKS_PER_TASK = 8


def farthest_first(
    points: DataFrame, k: int, gap: str | None = None, max_rows: int | None = None
) -> DataFrame:
    """Select up to ``k`` centers as ``center_rank``, ``point_id``, ``x``, ``y`` and ``radius``.

    ``radius`` is the maximum distance from any point to its nearest center up to that rank; the
    traversal stops early when it reaches 0. To extend existing centers, set ``gap`` to a column
    holding each point's distance to the nearest one. ``max_rows`` is a known upper bound on the
    input row count, such as a coreset size; when it is small, the distributed scans are skipped.
    """
    require_count("k", k, at_least=1)
    return _traverse_table(_prepare_candidates(points, gap=gap), k, None, max_rows)


def farthest_first_until(points: DataFrame, shrink_factor: float) -> DataFrame:
    """Add centers until the radius is at most the initial radius divided by ``shrink_factor``."""
    require_positive("shrink", shrink_factor)
    # Packing bound on k: centers lie within the initial radius and more than the target radius apart.
    return _traverse_table(
        _prepare_candidates(points),
        math.ceil((2 * shrink_factor + 1) ** 2),
        shrink_factor,
        None,
    )


def farthest_first_by_group(
    points: DataFrame, by: Sequence[str], k: int, max_rows: int | None = None
) -> DataFrame:
    """Run ``farthest_first`` within each group, for any number of groups of any size.

    Groups within the task row limit are each processed in a single task. Larger groups are
    processed by repeated scans, without shuffling the input. If there are too many large groups to
    collect their candidate pools to the driver, they are hash-partitioned into blocks instead.
    ``max_rows`` is a known upper bound on the row count of a group.
    """
    require_count("k", k, at_least=1)
    candidates = _prepare_candidates(points, by)
    task_rows = TASK_ROWS.of(points)
    if max_rows is not None and max_rows <= task_rows:
        return _traverse_groups(candidates, by, k)

    large_group_sizes = (
        candidates.groupBy(*by)
        .agg(F.expr("count(*) AS size"))
        .where(f"size > {task_rows}")
    )
    large_groups = materialize_sized(
        large_group_sizes.selectExpr("*", "monotonically_increasing_id() AS part")
    )
    if not large_groups.rows:
        return _traverse_groups(candidates, by, k)

    large_group_points = sized_join(candidates, large_groups, [], by=by)
    if large_groups.rows * k * _LANES <= task_rows:
        centers_table = _traverse_until_converged(
            large_group_points.select("part", *_CANDIDATE), k, None
        )
        large_group_centers = points.sparkSession.createDataFrame(centers_table)
    else:
        n_blocks_expr = f"ceil({_BLOCKS_PER_TASK} * size / {task_rows}) AS n_blocks"
        large_group_centers = _traverse_blocks(
            large_group_points.selectExpr("part", n_blocks_expr, *_CANDIDATE), k
        )
    small_group_centers = _traverse_groups(
        sized_join(candidates, large_groups, [], "left_anti", by), by, k
    )
    return small_group_centers.union(
        sized_join(large_group_centers, large_groups, ["part"]).select(*by, *_CENTER)
    )


def farthest_first_in_memory(
    candidates: pa.Table, k: int, shrink_factor: float | None = None
) -> pa.Table:
    """Select centers from an in-memory table, adding ``center_rank`` and ``radius`` columns."""
    order = np.argsort(*columns_to_numpy(candidates, "point_id"))
    x, y, min_dist = (
        columns_to_numpy(candidates, name)[0][order] for name in ("x", "y", "gap")
    )
    center_indices, radii = [], []
    radius = min_dist.max(initial=0.0)
    target_radius = 0.0
    while len(center_indices) < k and radius > target_radius:
        center_indices.append(min_dist.argmax())
        np.minimum(
            min_dist,
            distances(x, y, x[center_indices[-1]], y[center_indices[-1]]),
            out=min_dist,
        )
        radii.append(radius := min_dist.max())
        target_radius = radii[0] / shrink_factor if shrink_factor else 0.0
    return append_columns(
        candidates.take(order[center_indices]),
        center_rank=np.arange(1, len(center_indices) + 1, dtype=np.int32),
        radius=np.array(radii, dtype=float),
    )


def _prepare_candidates(
    points: DataFrame, by: Sequence[str] = (), gap: str | None = None
) -> DataFrame:
    gap = f"coalesce({gap}, {_NO_CENTER_YET})" if gap else _NO_CENTER_YET
    return points.selectExpr(*by, "point_id", "x", "y", f"{gap} AS gap")


def _extend_schema(schema: StructType, fields_ddl: str) -> StructType:
    return StructType([*schema, *StructType.fromDDL(fields_ddl)])


def _scan(candidates: DataFrame, score_fn: Callable[[pa.Table], pa.Table]) -> DataFrame:
    """Score each ``part`` in small chunks, dropping candidates below the task's running maximum."""
    chunk_size = min(TASK_ROWS.of(candidates), _PIECE_ROWS)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best_scores = {}
        for chunk in chunks(batches, chunk_size):
            scored = _apply_per_part(
                chunk,
                lambda rows: _filter_improving_candidates(score_fn(rows), best_scores),
            )
            yield from scored.combine_chunks().to_batches()

    return candidates.mapInArrow(
        scan_partition, _extend_schema(candidates.schema, _OFFER_FIELDS)
    )


def _filter_improving_candidates(
    scored: pa.Table, best_scores: dict[int | None, np.ndarray]
) -> pa.Table:
    """Keep one part's candidates that match or exceed the best score for their step and lane.

    Updates ``best_scores`` in place.
    """
    if not scored.num_rows:
        return scored
    part = scored["part"][0].as_py() if "part" in scored.column_names else None
    step, lane, score = columns_to_numpy(scored, "step", "lane", "score")
    best = best_scores.get(part, np.zeros((0, _LANES)))
    best = best_scores[part] = np.vstack(
        [best, np.zeros((max(0, step.max() + 1 - len(best)), _LANES))]
    )
    best[step, lane] = np.maximum(best[step, lane], score)
    return scored.filter(score == best[step, lane])


def _traverse_table(
    candidates: DataFrame, k: int, shrink_factor: float | None, max_rows: int | None
) -> DataFrame:
    if max_rows is None:
        centers = _traverse_until_converged(candidates, k, shrink_factor)
    elif max_rows > TASK_ROWS.of(candidates):
        centers = _traverse_until_converged(materialize(candidates), k, shrink_factor)
    else:
        centers = farthest_first_in_memory(candidates.toArrow(), k, shrink_factor)
    return candidates.sparkSession.createDataFrame(centers.select(_CENTER))


def _traverse_until_converged(
    candidates: DataFrame, k: int, shrink_factor: float | None
) -> pa.Table:
    """Traverse a table, or each of a few ``part`` groups, by scanning until the centers converge.

    Each scan adds at most one row per part, step and lane to the candidate pool on the driver.
    """
    by = [name for name in candidates.columns if name == "part"]

    def collect_candidates(score_fn: Callable[[pa.Table], pa.Table]) -> pa.Table:
        return _select_farthest_candidates(_scan(candidates, score_fn), by).toArrow()

    pool = collect_candidates(
        lambda rows: _select_initial_candidates(rows, k, shrink_factor)
    )
    previous_proposal = None
    while True:
        proposal = _apply_per_part(
            pool, lambda rows: farthest_first_in_memory(rows, k, shrink_factor)
        )
        if previous_proposal is not None and proposal["point_id"].equals(
            previous_proposal["point_id"]
        ):
            return proposal
        previous_proposal = proposal
        pool = pa.concat_tables(
            [
                pool,
                collect_candidates(partial(_find_farthest_per_lane, proposal=proposal)),
            ]
        )
        pool = pool.filter(
            ~pool.select([*by, "point_id"]).to_pandas().duplicated().to_numpy(bool)
        )


def _apply_per_part(rows: pa.Table, step: Callable[[pa.Table], pa.Table]) -> pa.Table:
    if "part" not in rows.column_names:
        return step(rows)
    rows = sort_by_column(rows, "part")
    _, starts, counts = np.unique(
        *columns_to_numpy(rows, "part"), return_index=True, return_counts=True
    )
    return pa.concat_tables(
        step(rows.slice(start, count)) for start, count in zip(starts, counts)
    )


def _traverse_groups(candidates: DataFrame, by: Sequence[str], k: int) -> DataFrame:
    """Traverse each group in memory. Every group must fit in a single task."""
    schema = _extend_schema(candidates.schema, _CHOICE_FIELDS)
    centers = candidates.groupBy(*by).applyInArrow(
        lambda group: farthest_first_in_memory(group, k), schema
    )
    return centers.select(*by, *_CENTER)


def _traverse_blocks(candidates: DataFrame, k: int) -> DataFrame:
    """Traverse many large ``part`` groups in parallel, keeping pools and proposals distributed."""
    by = ["part", "n_blocks"]
    block_keys = [*by, "block"]
    # Caching preserves the partitioning, so only the proposals are shuffled from here on.
    blocks = (
        candidates.selectExpr("*", "pmod(xxhash64(point_id), n_blocks) AS block")
        .repartition(*block_keys)
        .sortWithinPartitions(*block_keys)
        .persist()
    )
    schema = _extend_schema(blocks.schema, _OFFER_FIELDS)
    try:
        scored = blocks.groupBy(*block_keys).applyInArrow(
            lambda rows: _select_initial_candidates(rows, k), schema
        )
        pool = materialize_sized(
            _select_farthest_candidates(scored, by).dropDuplicates([*by, "point_id"])
        )
        while True:
            proposals = _traverse_groups(pool.frame, by, k)
            replicated_proposals = proposals.selectExpr(
                "*", "explode(sequence(0, n_blocks - 1)) AS block"
            )
            cogrouped = blocks.groupBy(*block_keys).cogroup(
                replicated_proposals.groupBy(*block_keys)
            )
            next_pool = pool.frame.union(
                _select_farthest_candidates(
                    cogrouped.applyInArrow(_find_farthest_per_lane, schema), by
                )
            )
            next_pool = materialize_sized(next_pool.dropDuplicates([*by, "point_id"]))
            if next_pool.rows == pool.rows:
                return proposals
            pool = next_pool
    finally:
        blocks.unpersist()


def _select_farthest_candidates(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the farthest candidate for each step and lane, breaking ties by lowest id."""
    best = F.expr(f"min(struct(-score, {', '.join(_CANDIDATE)})) AS best")
    return (
        scored.groupBy(*by, "step", "lane")
        .agg(best)
        .select(*by, *(f"best.{name}" for name in _CANDIDATE))
    )


def _select_initial_candidates(
    piece: pa.Table, k: int, shrink_factor: float | None = None
) -> pa.Table:
    """Return a chunk's local centers, each scored by its distance to the nearest earlier center."""
    centers = farthest_first_in_memory(piece, max(k, _OPENING_STEPS), shrink_factor)
    point_id, gap, rank, radius = columns_to_numpy(
        centers, "point_id", "gap", "center_rank", "radius"
    )
    return append_columns(
        centers.drop_columns(["center_rank", "radius"]),
        step=rank - 1,
        lane=(point_id % _LANES).astype(np.int32),
        score=np.concatenate([gap[:1], radius[:-1]]),
    )


def _find_farthest_per_lane(piece: pa.Table, proposal: pa.Table) -> pa.Table:
    """Find a chunk's farthest point per lane, before and after adding each proposed center."""
    if not piece.num_rows:
        return _select_initial_candidates(piece, 0)
    if "part" in piece.column_names:
        proposal = proposal.filter(pc.equal(proposal["part"], piece["part"][0]))
    piece = sort_by_column(piece, "point_id")
    # Assign rows to lanes round-robin in id order, padding any empty slots with the last row.
    rows_per_lane = math.ceil(piece.num_rows / _LANES)
    row_indices = np.minimum(
        np.arange(_LANES)[:, None] + _LANES * np.arange(rows_per_lane),
        piece.num_rows - 1,
    )
    x, y, min_dist = (
        column[row_indices] for column in columns_to_numpy(piece, "x", "y", "gap")
    )
    center_x, center_y = columns_to_numpy(
        sort_by_column(proposal, "center_rank"), "x", "y"
    )

    lanes = np.arange(_LANES, dtype=np.int32)
    steps = np.arange(len(center_x) + 1, dtype=np.int32)
    farthest_indices, scores = [], []
    for step in steps:
        if step:
            np.minimum(
                min_dist,
                distances(x, y, center_x[step - 1], center_y[step - 1]),
                out=min_dist,
            )
        lane_argmax = min_dist.argmax(axis=1)
        farthest_indices.append(row_indices[lanes, lane_argmax])
        scores.append(min_dist[lanes, lane_argmax])
    return append_columns(
        piece.take(np.concatenate(farthest_indices)),
        step=np.repeat(steps, _LANES),
        lane=np.tile(lanes, len(steps)),
        score=np.concatenate(scores),
    )
