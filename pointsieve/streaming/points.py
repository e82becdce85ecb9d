"""Streaming outlier detection and k-center clustering for points.

Rows have ``arrival_id``, ``x`` and ``y``, plus ``seen_at`` for jobs that use event time. They may
arrive out of order or be duplicated. Rows with invalid coordinates are dropped.
"""

import math
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointsieve.functions.clock import micros_since
from pointsieve.functions.geometry import operand
from pointsieve.jobs.upkeep import CELLS_TABLE
from pointsieve.operators.assignment import nearest_center
from pointsieve.operators.cover import (
    CELLS_PER_CENTER,
    COVER_SCHEMA,
    points_to_cover,
    merge_covers,
)
from pointsieve.operators.grid import (
    CELL,
    assign_cells,
    cell_counts,
    cell_neighborhoods,
    classify_grid,
)
from pointsieve.operators.joins import sized_join
from pointsieve.operators.neighbor_index import NeighborIndex
from pointsieve.operators.neighbors import prefilter_targets_by_bucket
from pointsieve.operators.points import locations, filter_valid_points
from pointsieve.operators.recency import (
    add_late_neighbors,
    count_recent_neighbors,
    time_slot_sql,
    find_window_outlier_candidates,
)
from pointsieve.operators.traversal import farthest_first
from pointsieve.parameters import require_count, require_positive
from pointsieve.scratch import SizedFrame, materialize_sized
from pointsieve.sources.state import JobState, TableSpec
from pointsieve.streaming.locality import build_nearby_tiles_filter, with_tile_key
from pointsieve.streaming.replays import SEEN_TABLE, run_deduplicated
from pointsieve.streaming.runner import StreamOptions, run_stream


def stream_grid_outliers(
    stream: DataFrame,
    folder: str,
    d: float,
    m: int,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain point counts per grid cell and return the ``sure`` and ``uncertain`` outlier cells."""
    require_positive("d", d)
    require_count("m", m)
    state = JobState(
        stream.sparkSession, folder, {"cells": CELLS_TABLE, **SEEN_TABLE}, d=d
    )

    def process_batch(batch: SizedFrame) -> None:
        state.append("cells", cell_counts(batch.frame, d))

    _run_deduplicated_arrivals(stream, state, process_batch, options)
    cells_df = classify_grid(state.read("cells"), m)
    return cells_df.filter("status != 'inlier'").select(*CELL, "size", "status")


def stream_score_arrivals(
    stream: DataFrame,
    folder: str,
    points: DataFrame,
    d: float,
    m: int,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Append an alert for each arrival with fewer than ``m`` of the static ``points`` within ``d``.

    The first run stores the locations of ``points`` and the cells too dense to trigger an alert.
    Each batch reads both tables only near its arrivals, and counts neighbours only for candidates
    outside dense cells. Only the stored locations near those candidates are indexed and shuffled.
    """
    require_positive("d", d)
    require_count("m", m)
    tables = {
        "alerts": TableSpec("arrival_id long, x double, y double, n_neighbors long"),
        "locations": TableSpec(
            "x double, y double, weight long, patch long", order="patch"
        ),
        "dense": TableSpec("cell_i long, cell_j long, patch long", order="patch"),
    }
    state = JobState(stream.sparkSession, folder, tables | SEEN_TABLE, d=d, m=m)
    if not state.version:
        cell_width = operand(d / math.sqrt(8))
        dense_cells_df = cell_neighborhoods(cell_counts(points, d), widths=[3]).filter(
            f"n3 >= {m}"
        )
        corners_df = dense_cells_df.selectExpr(
            *CELL, f"cell_i * {cell_width} AS x", f"cell_j * {cell_width} AS y"
        )
        with state.commit():
            state.append("locations", with_tile_key(locations(points), d))
            state.append("dense", with_tile_key(corners_df, d))

    def process_batch(batch: SizedFrame) -> None:
        tile_filter = build_nearby_tiles_filter(batch.frame, d)
        arrivals_df = batch.frame.withColumnRenamed("arrival_id", "point_id")
        candidates = _exclude_points_in_cells(
            arrivals_df, state.read("dense", tile_filter), d
        )
        candidates = materialize_sized(
            locations(candidates).select("point_id", "x", "y")
        )
        if candidates.rows:
            nearby_locations = prefilter_targets_by_bucket(
                state.read("locations", tile_filter), candidates, d
            )
            neighbor_counts_df = NeighborIndex(nearby_locations, d).count_near(
                candidates
            )
            outliers = materialize_sized(neighbor_counts_df.filter(f"n_near < {m}"))
            alerts_df = sized_join(batch.frame, outliers, ["x", "y"])
            state.append("alerts", alerts_df.withColumnRenamed("n_near", "n_neighbors"))

    _run_deduplicated_arrivals(stream, state, process_batch, options)
    return state.read("alerts")


def stream_window_outliers(
    stream: DataFrame,
    folder: str,
    d: float,
    m: int,
    window: timedelta,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Track arrivals with fewer than ``m`` others within ``d`` in their trailing time ``window``.

    Each batch counts neighbours for its own outlier candidates, reading history only from the
    tiles within their range. Late rows can only add neighbours, so stored outliers are updated
    incrementally: nearby late rows in the batch are added to their existing counts.
    """
    require_positive("d", d)
    require_count("m", m)
    window_micros = window // timedelta(microseconds=1)
    require_positive("window", window_micros)
    is_outlier = f"n_neighbors < {m}"
    slot = time_slot_sql(window_micros)
    history_schema = "point_id long, seen_at timestamp_ntz, micros long, x double, y double, patch long"
    tables = {
        "history": TableSpec(history_schema, order="patch"),
        "outliers": TableSpec(
            f"{history_schema}, n_neighbors long", _max_neighbor_counts, order="patch"
        ),
    }
    state = JobState(
        stream.sparkSession,
        folder,
        tables | SEEN_TABLE,
        d=d,
        m=m,
        window_micros=window_micros,
    )

    def process_batch(batch: SizedFrame) -> None:
        arrivals_df = batch.frame.selectExpr(
            "arrival_id AS point_id",
            "seen_at",
            f"{micros_since('seen_at')} AS micros",
            "x",
            "y",
        )
        appended_df = state.append("history", with_tile_key(arrivals_df, d, slot))
        candidates = materialize_sized(
            find_window_outlier_candidates(appended_df, d, m, window_micros)
        )
        history_df = state.read(
            "history",
            build_nearby_tiles_filter(candidates.frame, d, f"{slot} - 1", slot),
        )
        has_many_candidates = 4 * candidates.rows > batch.rows
        neighbor_counts_df = count_recent_neighbors(
            candidates, history_df, d, window_micros, repeat_points=has_many_candidates
        )
        tile_filter = build_nearby_tiles_filter(appended_df, d, slot, f"{slot} + 1")
        affected_df = state.read("outliers", tile_filter).filter(is_outlier)
        # A stored outlier is retracted by appending a row with a count of m or more.
        updated_df = add_late_neighbors(affected_df, appended_df, d, window_micros)
        state.append(
            "outliers", neighbor_counts_df.filter(is_outlier).unionByName(updated_df)
        )

    _run_deduplicated_arrivals(
        stream.filter("seen_at IS NOT NULL"), state, process_batch, options, "seen_at"
    )
    outliers_df = state.read("outliers").filter(is_outlier)
    return outliers_df.selectExpr("point_id AS arrival_id", "seen_at", "n_neighbors")


def stream_center_radius(
    stream: DataFrame,
    folder: str,
    sites: DataFrame,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain the arrivals' ``n_points`` and ``radius`` per ``day`` and nearest ``site_id``."""
    coverage_spec = TableSpec(
        "day date, site_id long, n_points long, radius double", _merge_coverage
    )
    state = JobState(
        stream.sparkSession, folder, {"coverage": coverage_spec, **SEEN_TABLE}
    )

    def process_batch(batch: SizedFrame) -> None:
        assigned_df = nearest_center(batch.frame, sites, "site_id").selectExpr(
            "date(seen_at) AS day", "site_id", "1L AS n_points", "dist AS radius"
        )
        state.append("coverage", _merge_coverage(assigned_df))

    _run_deduplicated_arrivals(
        stream.filter("seen_at IS NOT NULL"), state, process_batch, options, "seen_at"
    )
    return state.read("coverage", "site_id IS NOT NULL")


def stream_kcenter(
    stream: DataFrame, folder: str, k: int, options: StreamOptions = StreamOptions()
) -> DataFrame:
    """Select up to ``k`` arrivals that cover the stream within 3.42 times the optimal radius.

    The only state is a cover of at most ``36 * k`` arrivals. A duplicate falls in a cell that
    already has a representative, so no deduplication is needed.
    """
    require_count("k", k, at_least=1)
    max_cover_size = CELLS_PER_CENTER * k
    state = JobState(
        stream.sparkSession, folder, {"cover": TableSpec(COVER_SCHEMA)}, k=k
    )

    def process_batch(batch_df: DataFrame) -> None:
        state.replace(
            "cover",
            merge_covers(
                state.read("cover").union(points_to_cover(batch_df)), max_cover_size
            ),
        )

    arrivals_df = filter_valid_points(stream).selectExpr(
        "arrival_id AS point_id", "x", "y"
    )
    run_stream(arrivals_df, state, process_batch, options)
    centers_df = farthest_first(state.read("cover"), k, max_rows=max_cover_size)
    return centers_df.selectExpr("point_id AS arrival_id", "x", "y")


def _run_deduplicated_arrivals(
    stream: DataFrame,
    state: JobState,
    process_batch: Callable[[SizedFrame], None],
    options: StreamOptions,
    *columns: str,
) -> None:
    arrivals_df = filter_valid_points(stream).select("arrival_id", "x", "y", *columns)
    run_deduplicated(arrivals_df, "arrival_id", state, process_batch, options)


def _exclude_points_in_cells(
    points: DataFrame, cells: DataFrame, d: float
) -> DataFrame:
    """Drop the points in ``cells``, joining against one 64-bit mask per 8 x 8 block of cells."""
    block_exprs = [f"shiftright({index}, 3) AS {index}" for index in CELL]
    bit_expr = "shiftleft(1L, int((cell_i & 7) * 8 + (cell_j & 7))) AS bit"
    bitmaps_df = (
        cells.selectExpr(*block_exprs, bit_expr)
        .groupBy(*CELL)
        .agg(F.expr("bit_or(bit) AS bits"))
    )
    keyed_df = assign_cells(points, d).selectExpr(
        *points.columns, *block_exprs, bit_expr
    )
    joined_df = sized_join(keyed_df, materialize_sized(bitmaps_df), CELL, "left")
    return joined_df.filter("coalesce(bits & bit, 0) = 0").select(points.columns)


def _merge_coverage(rows: DataFrame) -> DataFrame:
    return rows.groupBy("day", "site_id").agg(
        F.expr("sum(n_points) AS n_points"), F.expr("max(radius) AS radius")
    )


def _max_neighbor_counts(rows: DataFrame) -> DataFrame:
    key_cols = [name for name in rows.columns if name != "n_neighbors"]
    return rows.groupBy(*key_cols).agg(F.expr("max(n_neighbors) AS n_neighbors"))
