"""Nearest-centre assignment and clustering radius computation.

Small sets of centres are embedded in the query plan, so the points are never shuffled.
Larger sets are searched through a tree index with one join per level, and their radius is
computed without assigning most of the points.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from pointsieve.functions.geometry import distance_to
from pointsieve.functions.vectorized import (
    columns_to_numpy,
    find_nearest_centers,
    append_columns,
)
from pointsieve.operators.coverage import farthest_points
from pointsieve.operators.joins import collect_if_small, union_all
from pointsieve.operators.nearest import find_nearest_target

_NEAREST_SCHEMA = "struct<label: bigint, dist: double>"

# Maximum number of centres to inline as SQL. With many more, codegen takes too long to compile.
_MAX_INLINE_CENTERS = 32


def nearest_center(
    points: DataFrame, centers: DataFrame, label: str = "center_rank"
) -> DataFrame:
    """Add the integer ``label`` of each point's nearest centre and ``dist``, the distance to it.

    Ties are broken by lowest label. Both columns are null if there are no centres. ``points`` may
    be a streaming DataFrame as long as the centres are few enough to embed in the query plan.
    """
    center_rows = collect_if_small(centers.select(label, "x", "y"))
    if center_rows is None:
        nearest_df = find_nearest_target(points, centers, label)
        return nearest_df.selectExpr(
            *points.columns, f"nearest.label AS {label}", "nearest.dist"
        )
    assign_fn = (
        _assign_nearest_inline
        if len(center_rows) <= _MAX_INLINE_CENTERS
        else _assign_nearest_numpy
    )
    label_type = centers.schema[label].dataType.simpleString()
    # The generator blocks predicate pushdown, which would otherwise repeat the whole search.
    return (
        assign_fn(points, sorted(center_rows))
        .selectExpr(*points.columns, "inline(array(_nearest)) AS (_label, dist)")
        .selectExpr(*points.columns, f"CAST(_label AS {label_type}) AS {label}", "dist")
    )


def clustering_radius(points: DataFrame, centers: DataFrame) -> DataFrame:
    """Return one row with ``radius``, the maximum distance from a point to its nearest centre."""
    unlabelled_centers = centers.selectExpr("0 AS _center", "x", "y")
    distance_fn = (
        farthest_points
        if collect_if_small(unlabelled_centers) is None
        else nearest_center
    )
    return distance_fn(points, unlabelled_centers, "_center").selectExpr(
        "max(dist) AS radius"
    )


def describe_clusters(
    points: DataFrame, centers: DataFrame, label: str = "center_rank"
) -> DataFrame:
    """Add the assigned point count ``n_points`` and the ``cluster_radius`` to each centre."""
    renamed_centers = centers.selectExpr(f"{label} AS _center", "x", "y")
    assignments = nearest_center(points, renamed_centers, "_center").selectExpr(
        f"_center AS {label}", "dist"
    )
    return summarize_assignment(assignments, centers, label)


def summarize_assignment(
    assignments: DataFrame, centers: DataFrame, label: str = "center_rank"
) -> DataFrame:
    """Like ``describe_clusters``, for points that already have a centre label and ``dist``."""
    cluster_stats = assignments.groupBy(label).agg(
        F.expr("count(*) AS n_points"), F.expr("max(dist) AS cluster_radius")
    )
    return centers.join(cluster_stats, label, "left").fillna(0, ["n_points"])


def radius_by_plan(points: DataFrame, centers: DataFrame, plan: str) -> DataFrame:
    """Compute the clustering radius for each set of centres, grouped by the ``plan`` column.

    Returns one row per plan with ``n_centers``, ``radius`` and ``farthest_point_id``, the lowest id
    at that distance. The last two are null if there are no points. Centres with a null plan are
    ignored.
    """
    points = points.select("point_id", "x", "y")
    centers = centers.filter(f"{plan} IS NOT NULL").select(plan, "x", "y")
    center_rows = collect_if_small(centers)
    if center_rows is None:
        farthest_df = farthest_points(points, centers, plan)
    else:
        farthest_df = _farthest_point_per_batch(
            points, center_rows, centers.schema[plan]
        )
    return (
        union_all([farthest_df.select(plan, "point_id", "dist"), centers.select(plan)])
        .groupBy(plan)
        .agg(
            F.expr("count_if(dist IS NULL) AS n_centers"),
            F.expr("max(dist) AS radius"),
            F.expr("min(if(dist IS NULL, NULL, struct(-dist, point_id))) AS farthest"),
        )
        .selectExpr(
            plan, "n_centers", "radius", "farthest.point_id AS farthest_point_id"
        )
    )


def _assign_nearest_inline(points: DataFrame, centers: list[Row]) -> DataFrame:
    """Add ``_nearest`` using SQL expressions. ``centers`` must be sorted (label, x, y) rows."""
    if not centers:
        return points.withColumn("_nearest", F.lit(None).cast(_NEAREST_SCHEMA))
    dist_cols = {f"_gap_{index}": center for index, center in enumerate(centers)}
    when_clauses = " ".join(
        f"WHEN {col} THEN {label}L" for col, (label, _, _) in dist_cols.items()
    )
    return (
        points.selectExpr(
            "*",
            *(f"{distance_to(x, y)} AS {col}" for col, (_, x, y) in dist_cols.items()),
        )
        .selectExpr("*", f"least(double('inf'), {', '.join(dist_cols)}) AS _least")
        .selectExpr(
            *points.columns,
            f"struct(CASE _least {when_clauses} END, _least) AS _nearest",
        )
    )


def _assign_nearest_numpy(points: DataFrame, centers: list[Row]) -> DataFrame:
    labels, center_x, center_y = (np.array(column) for column in zip(*centers))

    @F.arrow_udf(_NEAREST_SCHEMA)
    def nearest_center_udf(x: pa.Array, y: pa.Array) -> pa.Array:
        index, dist = find_nearest_centers(
            np.asarray(x), np.asarray(y), center_x, center_y
        )
        return pa.StructArray.from_arrays([labels[index], dist], ["label", "dist"])

    return points.withColumn("_nearest", nearest_center_udf("x", "y"))


def _farthest_point_per_batch(
    points: DataFrame, centers: list[Row], plan_field: StructField
) -> DataFrame:
    """Return the point farthest from its nearest centre and its ``dist``, per plan and batch."""
    centers_by_plan: dict[object, list] = {}
    for plan_name, x, y in centers:
        centers_by_plan.setdefault(plan_name, []).append((x, y))
    center_arrays = [np.array(coords).T.copy() for coords in centers_by_plan.values()]

    def find_farthest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            point_id, x, y = columns_to_numpy(batch, "point_id", "x", "y")
            farthest_idx = np.empty(len(center_arrays), dtype=np.intp)
            radii = np.empty(len(center_arrays))
            for index, (center_x, center_y) in enumerate(center_arrays):
                dist = find_nearest_centers(x, y, center_x, center_y)[1]
                tied_idx = np.flatnonzero(dist == dist.max())
                farthest_idx[index], radii[index] = (
                    tied_idx[point_id[tied_idx].argmin()],
                    dist[tied_idx[0]],
                )
            plan_idx = np.arange(len(center_arrays), dtype=np.int32)
            yield append_columns(batch.take(farthest_idx), number=plan_idx, dist=radii)

    extra_fields = [
        StructField("number", IntegerType()),
        StructField("dist", DoubleType()),
    ]
    plan_names = F.lit(list(centers_by_plan)).cast(
        f"array<{plan_field.dataType.simpleString()}>"
    )
    return points.mapInArrow(
        find_farthest, StructType([*points.schema, *extra_fields])
    ).withColumn(plan_field.name, F.get(plan_names, "number"))
