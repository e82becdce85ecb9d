"""Local outlier factor (Breunig et al., 2000), for data with clusters of varying density."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from pointsieve.functions.vectorized import (
    columns_to_numpy,
    to_list_array,
    distances,
    list_columns_to_numpy,
    sort_by_column,
)
from pointsieve.operators.joins import sized_join
from pointsieve.operators.points import expand_locations_to_points
from pointsieve.operators.scores import nearest_neighbors
from pointsieve.scratch import SizedFrame, materialize, materialize_with_metrics

_SPOT = ("point_id", "x", "y", "weight")
_FACTOR_FIELDS = "point_id long, x double, y double, weight long, factor double"


def local_outlier_factor(points: DataFrame, m: int) -> DataFrame:
    """Return ``factor`` for each ``point_id``: about 1 for inliers and higher for outliers.

    Coincident points are treated as one location and share its factor. A location's *k-distance*
    is the distance to the farthest of its ``m`` nearest neighbours. Its *mean reachability
    distance* is the mean distance to those neighbours, using each neighbour's k-distance as a lower
    bound. Its factor is the mean ratio of its mean reachability distance to theirs. The factor is
    null if there are ``m`` locations or fewer, or if a neighbour's mean reachability distance is 0.

    The neighbour graph stays packed in blocks of nearby locations, which only exchange values for
    halo locations (neighbours that belong to another block). In the plane, a location is a
    neighbour of at most about ``6 * m`` others, so there are no hot keys.
    """
    k_distances, metrics = materialize_with_metrics(
        nearest_neighbors(points, m, packed=True).withColumnRenamed("reach", "value"),
        guests="coalesce(sum(cardinality(point_id) - size), 0)",
    )
    halo_ids_sql = "slice(point_id, int(size) + 1, cardinality(point_id))"
    halo_ids = SizedFrame(
        k_distances.selectExpr("block AS home", f"explode({halo_ids_sql}) name"),
        metrics["guests"],
    )

    def apply_with_halo(
        blocks: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        member_values_sql = (
            "inline(arrays_zip(slice(point_id, 1, int(size)), value)) AS (name, theirs)"
        )
        halo_values = sized_join(
            blocks.selectExpr(member_values_sql), halo_ids, ["name"], side_is_even=True
        )
        return (
            blocks.groupBy("block")
            .cogroup(halo_values.groupBy("home"))
            .applyInArrow(func, schema)
        )

    mean_reachability = materialize(
        apply_with_halo(k_distances, _compute_mean_reachability, k_distances.schema)
    )
    factors = apply_with_halo(
        mean_reachability, _compute_outlier_factors, _FACTOR_FIELDS
    )
    return expand_locations_to_points(factors, points).select("point_id", "factor")


def _gather_neighbor_values(
    block: pa.Table, guests: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the neighbour indices and neighbour values for each member of a block.

    ``guests`` holds the values of the block's halo locations.
    """
    point_ids, neighbor_indices, member_values = list_columns_to_numpy(
        block, "point_id", "picks", "value"
    )
    halo_ids, halo_values = columns_to_numpy(
        sort_by_column(guests, "name"), "name", "theirs"
    )
    values = np.concatenate(
        [
            member_values,
            halo_values[np.searchsorted(halo_ids, point_ids[len(member_values) :])],
        ]
    )
    neighbor_indices = neighbor_indices.reshape(len(member_values), -1)
    return neighbor_indices, values[neighbor_indices]


def _compute_mean_reachability(block: pa.Table, guests: pa.Table) -> pa.Table:
    """Replace a block's k-distances with mean reachability distances (0 without neighbours)."""
    (neighbor_indices, k_distances), (x, y) = _gather_neighbor_values(
        block, guests
    ), list_columns_to_numpy(block, "x", "y")
    dist = distances(
        x[: len(neighbor_indices), None],
        y[: len(neighbor_indices), None],
        x[neighbor_indices],
        y[neighbor_indices],
    )
    mean_reachability = np.maximum(dist, k_distances).sum(axis=1) / max(
        1, neighbor_indices.shape[1]
    )
    return block.drop_columns("value").append_column(
        "value", to_list_array(mean_reachability)
    )


def _compute_outlier_factors(block: pa.Table, guests: pa.Table) -> pa.Table:
    """Return one row per block member with its factor, given mean reachability distances."""
    (_, neighbor_reachability), (mean_reachability,) = _gather_neighbor_values(
        block, guests
    ), list_columns_to_numpy(block, "value")
    is_defined = (neighbor_reachability > 0).all(axis=1) & (
        neighbor_reachability.size > 0
    )
    mean_neighbor_density = (
        1 / np.where(neighbor_reachability > 0, neighbor_reachability, 1)
    ).sum(axis=1) / max(1, neighbor_reachability.shape[1])
    members = pa.table(
        [
            column[: len(mean_reachability)]
            for column in list_columns_to_numpy(block, *_SPOT)
        ],
        names=_SPOT,
    )
    return members.append_column(
        "factor", pa.array(mean_reachability * mean_neighbor_density, mask=~is_defined)
    )
