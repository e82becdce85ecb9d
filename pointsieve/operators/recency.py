"""Spatiotemporal outliers: points with too few neighbours in a trailing time window."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointsieve.operators.grid import CELL, CLIQUE_SCALE, assign_cells
from pointsieve.operators.neighbors import (
    find_pairs_within_distance,
    aggregate_per_probe,
)
from pointsieve.operators.ordering import top_rows_per_group
from pointsieve.scratch import SizedFrame, materialize_with_metrics, materialize_sized

# Points also have an event time, ``micros``, which is bucketed into slots one window long.


def find_window_outlier_candidates(
    points: DataFrame, d: float, m: int, window_micros: int
) -> DataFrame:
    """Return the points that may have fewer than ``m`` neighbours in their trailing window.

    Within one time slot and one cell with a diagonal below ``d``, every point is a neighbour of
    all later points, so only the first ``m`` in each such group can be outliers.
    """
    with_slots = points.selectExpr("*", f"{time_slot_sql(window_micros)} AS slot")
    with_cells = assign_cells(with_slots, CLIQUE_SCALE * d)
    earliest = top_rows_per_group(
        with_cells, [*CELL, "slot"], ["micros", "point_id"], m
    )
    return earliest.select(*points.columns)


def count_recent_neighbors(
    probes: SizedFrame,
    points: DataFrame,
    d: float,
    window_micros: int,
    repeat_points: bool = False,
) -> DataFrame:
    """Add ``n_neighbors`` to ``probes``, the ``find_window_outlier_candidates`` of ``points``.

    A neighbour is within distance ``d``, with the probe's event time or up to one window earlier.
    A window spans two slots, so each probe is replicated to the previous slot. ``repeat_points``
    replicates the points to the next slot instead. Since each probe is also replicated to four
    spatial buckets, this is cheaper when more than a quarter of the points are probes.
    """
    slot = time_slot_sql(window_micros)
    if repeat_points:
        probe_copies = 1
        probe_slots = slot
        point_slots = f"explode(array({slot}, {slot} + 1))"
    else:
        probe_copies = 2
        probe_slots = f"explode(array({slot} - 1, {slot}))"
        point_slots = slot
    slotted_probes = probes.frame.selectExpr("*", f"{probe_slots} AS slot")
    targets = points.selectExpr(
        "point_id AS target_id",
        "micros AS target_micros",
        "x",
        "y",
        f"{point_slots} AS slot",
    )
    pairs = find_pairs_within_distance(
        SizedFrame(slotted_probes, probe_copies * probes.rows),
        targets,
        d,
        ["slot"],
        sparse=True,
    )
    pairs_in_window = pairs.filter(_in_window_sql(window_micros))
    return aggregate_per_probe(
        pairs_in_window, probes.frame.columns, "count(*) - 1 AS n_neighbors"
    )


def add_late_neighbors(
    outlier_counts: DataFrame, new_points: DataFrame, d: float, window_micros: int
) -> DataFrame:
    """Return the outliers that gain neighbours from ``new_points``, with ``n_neighbors`` updated.

    Only new points at or before the latest outlier's event time matter. The smaller input is the
    probe side of the join; the cost is linear either way because outliers are sparse.
    """
    outlier_counts, metrics = materialize_with_metrics(
        outlier_counts, latest="max(micros)"
    )
    if not metrics["rows"]:
        return outlier_counts
    slot = time_slot_sql(window_micros)
    outliers = outlier_counts.selectExpr(
        "*", "x AS own_x", "y AS own_y", f"{slot} AS slot"
    )
    late_points = materialize_sized(
        new_points.filter(f"micros <= {metrics['latest']}L").selectExpr(
            "micros AS target_micros",
            "x",
            "y",
            f"explode(array({slot}, {slot} + 1)) AS slot",
        )
    )
    if late_points.rows < metrics["rows"]:
        pairs = find_pairs_within_distance(late_points, outliers, d, ["slot"])
    else:
        pairs = find_pairs_within_distance(
            SizedFrame(outliers, metrics["rows"]),
            late_points.frame,
            d,
            ["slot"],
            sparse=True,
        )
    outlier_coords = {"x": F.col("own_x"), "y": F.col("own_y")}
    pairs_in_window = pairs.filter(_in_window_sql(window_micros)).withColumns(
        outlier_coords
    )
    late_counts = aggregate_per_probe(
        pairs_in_window, outlier_counts.columns, "count(*) AS n_late"
    )
    return late_counts.withColumn("n_neighbors", F.expr("n_neighbors + n_late")).drop(
        "n_late"
    )


def time_slot_sql(window_micros: int) -> str:
    """Return a SQL expression for the index of the time slot containing ``micros``."""
    return (
        f"coalesce((micros - pmod(micros, {window_micros}L)) div {window_micros}L, 0L)"
    )


def _in_window_sql(window_micros: int) -> str:
    return f"target_micros BETWEEN micros - {window_micros}L AND micros"
