"""Incremental jobs that update persisted results with each load instead of recomputing them.

Each job records which inputs it has processed in the same commit as the merge. Merges are
therefore idempotent: loads may overlap, repeat or arrive out of order, and an interrupted job
resumes from its last commit.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointsieve.operators.frequency import deduplicate_arrivals
from pointsieve.operators.grid import (
    CELL,
    CLIQUE_SCALE,
    add_cell_counts,
    cell_counts,
    diff_grids,
    filter_non_clique_points,
)
from pointsieve.operators.joins import sized_join, union_all
from pointsieve.operators.neighbors import (
    count_probe_neighbors,
    find_pairs_within_distance,
)
from pointsieve.operators.outliers import exact_outliers
from pointsieve.operators.points import filter_valid_points
from pointsieve.scratch import (
    SizedFrame,
    materialize,
    materialize_sized,
    observe_metrics,
)
from pointsieve.sources.state import JobState, TableSpec

CELLS_TABLE = TableSpec("cell_i long, cell_j long, size long", add_cell_counts)
_ARRIVALS_TABLE = TableSpec("arrival_id long, x double, y double")


class IncrementalGrid:
    """Maintains per-cell point counts for an append-only point set."""

    _TABLES = {
        "cells": CELLS_TABLE,
        "initial_cells": TableSpec(CELLS_TABLE.schema),
        "arrivals": _ARRIVALS_TABLE,
    }

    def __init__(self, points: DataFrame, d: float, folder: str) -> None:
        """Open the state in ``folder``, initializing it from ``points`` if it does not exist."""
        self._d = d
        self._state = state = JobState(points.sparkSession, folder, self._TABLES, d=d)
        if not state.version:
            with state.commit():
                state.append(
                    "cells", state.append("initial_cells", cell_counts(points, d))
                )

    def merge(self, feed: DataFrame) -> None:
        """Upsert the cell counts of arrivals that have not been processed yet."""
        with self._state.commit():
            arrivals = _append_new_arrivals(self._state, feed)
            self._state.append("cells", cell_counts(arrivals.frame, self._d))

    def cells(self) -> DataFrame:
        """Return ``cell_i``, ``cell_j`` and ``size`` as of the last committed merge."""
        return self._state.read("cells")

    def changes(self, m: int) -> DataFrame:
        """Return the cells whose size or outlier status differs from the initial grid."""
        return diff_grids(self._state.read("initial_cells"), self.cells(), m)


class IncrementalOutliers:
    """Maintains the exact outliers of a static point set combined with all later arrivals.

    New points can only increase neighbor counts, so a refresh only needs to update the counts of
    the stored outliers and evaluate the arrivals themselves. No other point is a candidate.
    Rows are keyed by ``origin`` (``points`` or ``point_feed``) and their ``id`` in that source.
    """

    _TABLES = {
        "outliers": TableSpec(
            "origin string, point_id long, x double, y double, n_neighbors long"
        ),
        "cleared": TableSpec("origin string, point_id long"),
        "cells": CELLS_TABLE,
        "arrivals": _ARRIVALS_TABLE,
    }

    def __init__(self, points: DataFrame, d: float, m: int, folder: str) -> None:
        """Open the state in ``folder``, initializing it from ``points`` if it does not exist."""
        self._points = points.select("point_id", "x", "y")
        self._d = d
        self._m = m
        self._state = state = JobState(
            points.sparkSession, folder, self._TABLES, d=d, m=m
        )
        if not state.version:
            with state.commit():
                outliers = exact_outliers(points, d, m)
                state.replace(
                    "outliers", outliers.withColumn("origin", F.lit("points"))
                )
                state.append("cells", cell_counts(points, CLIQUE_SCALE * d))

    def refresh(self, feed: DataFrame) -> None:
        """Process new arrivals, deleting, updating and inserting outliers as needed."""
        state = self._state
        is_outlier = f"n_neighbors < {self._m}"
        with state.commit():
            arrivals = _append_new_arrivals(state, feed)
            if not arrivals.rows:
                return
            existing = state.read("outliers")
            neighbor_deltas = (
                find_pairs_within_distance(arrivals, existing, self._d)
                .groupBy("origin", "point_id")
                .agg(F.expr("count(*) AS gained"))
            )
            updated = materialize(
                existing.join(
                    neighbor_deltas, ["origin", "point_id"], "left"
                ).withColumn("n_neighbors", F.expr("n_neighbors + coalesce(gained, 0)"))
            )
            inserts = self._new_outliers(arrivals).withColumn(
                "origin", F.lit("point_feed")
            )
            state.append(
                "cleared", updated.filter(f"NOT {is_outlier} AND origin = 'points'")
            )
            state.replace("outliers", union_all([updated.filter(is_outlier), inserts]))

    def outliers(self) -> DataFrame:
        """Return the current outliers: ``origin``, ``id``, ``x``, ``y`` and ``n_neighbors``."""
        return self._state.read("outliers").withColumnRenamed("point_id", "id")

    def changes(self) -> DataFrame:
        """Label outliers as ``kept``, ``cleared`` or ``new`` relative to the initial point set."""
        current = self.outliers().selectExpr(
            "origin",
            "id",
            "if(origin = 'points', 'kept', 'new') AS change",
            "n_neighbors",
        )
        cleared = self._state.read("cleared").selectExpr(
            "origin", "point_id", "'cleared'", "NULL"
        )
        return current.union(cleared)

    def _new_outliers(self, arrivals: SizedFrame) -> DataFrame:
        """Update the cell counts and return the outliers among the arrivals in sparse cells."""
        state, d, m = self._state, self._d, self._m
        cell_deltas = materialize_sized(cell_counts(arrivals.frame, CLIQUE_SCALE * d))
        state.append("cells", cell_deltas.frame)
        cells = sized_join(state.read("cells"), cell_deltas, CELL, "left_semi")
        candidates = filter_non_clique_points(
            _arrivals_to_points(arrivals.frame), cells, d, m
        )
        all_points = self._points.union(_arrivals_to_points(state.read("arrivals")))
        return count_probe_neighbors(candidates, all_points, d).filter(
            f"n_neighbors < {m}"
        )


def _merge_histogram_entries(entries: DataFrame) -> DataFrame:
    return entries.groupBy("item").agg(
        F.expr("sum(cnt) AS cnt"),
        F.expr("min(first_seq) AS first_seq"),
        F.expr("max(last_seq) AS last_seq"),
    )


class IncrementalHistogram:
    """Maintains the exact histogram of an item stream. Loads must contain complete batches."""

    _TABLES = {
        "histogram": TableSpec(
            "item long, cnt long, first_seq long, last_seq long",
            _merge_histogram_entries,
        ),
        "batches": TableSpec("batch_id long"),
    }

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._state = JobState(spark, folder, self._TABLES)

    def merge(self, df: DataFrame) -> None:
        """Upsert the item counts of batches that have not been processed yet.

        A replayed record keeps its original batch id, so tracking batch ids is sufficient.
        """
        state = self._state
        if n_processed := state.facts.get("n_batches", 0):
            processed_batches = SizedFrame(state.read("batches"), n_processed)
            df = sized_join(df, processed_batches, ["batch_id"], "left_anti")
        new_batches, observation = observe_metrics(df.select("batch_id").distinct())
        entries = deduplicate_arrivals(df).selectExpr(
            "item", "1L AS cnt", "seq AS first_seq", "seq AS last_seq"
        )
        with state.commit():
            state.append("batches", new_batches)
            if n_added := observation.get["rows"]:
                state.append("histogram", _merge_histogram_entries(entries))
                state.facts["n_batches"] = n_processed + n_added

    def histogram(self) -> DataFrame:
        """Return ``item``, ``cnt``, ``first_seq`` and ``last_seq`` as of the last commit."""
        return self._state.read("histogram")


def _arrivals_to_points(arrivals: DataFrame) -> DataFrame:
    return arrivals.selectExpr("arrival_id AS point_id", "x", "y")


def _append_new_arrivals(state: JobState, feed: DataFrame) -> SizedFrame:
    """Append and return the valid arrivals in ``feed`` that are not already in the state."""
    arrivals = filter_valid_points(feed).select("arrival_id", "x", "y")
    high_watermark = state.facts.get("highest_arrival_id")
    if high_watermark is not None:
        # Only ids between this load's minimum and the high watermark can already be stored.
        min_id = arrivals.selectExpr("min(arrival_id)").first()[0]
        if min_id is not None and min_id <= high_watermark:
            existing = state.read("arrivals", f"arrival_id >= {min_id}")
            arrivals = arrivals.distinct().join(existing, "arrival_id", "left_anti")
    arrivals, observation = observe_metrics(
        arrivals.distinct(), highest="max(arrival_id)"
    )
    appended = state.append("arrivals", arrivals)
    metrics = observation.get
    if metrics["rows"] and (
        high_watermark is None or metrics["highest"] > high_watermark
    ):
        state.facts["highest_arrival_id"] = metrics["highest"]
    return SizedFrame(appended, metrics["rows"])
