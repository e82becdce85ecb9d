"""Branch-and-bound search for the point farthest from a large set of centres.

The points are indexed in a bounding-box tree, which is traversed once for all sets of centres. Only
one representative point (the witness) is evaluated per box. Its distance to the nearest centre is a
lower bound on the radius, and the distance from that centre to the box's farthest corner is an
upper bound for every point in the box. A box whose upper bound is below the best lower bound cannot
contain the farthest point, and is pruned.

Each representative is the outermost point of its box, so the lower bound is close to the radius
from the start. Child boxes are first checked against their parent's nearest centre, which prunes
most of them without a nearest-neighbour search.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointsieve.functions.geometry import MAX_DISTANCE_TO_BOX, length, operand
from pointsieve.operators.joins import sized_join
from pointsieve.operators.nearest import build_box_tree, find_nearest_in_tree
from pointsieve.scratch import materialize, materialize_sized


def farthest_points(points: DataFrame, centers: DataFrame, plan: str) -> DataFrame:
    """Return the points farthest from their nearest centre, with ``dist``, per non-null ``plan``.

    All tied locations are returned, each identified by its lowest ``point_id``.
    """
    *_, leaf_bounds = iter_box_bounds(points, centers, plan)
    return leaf_bounds.filter("upper >= lower").select(plan, "point_id", "dist")


def iter_box_bounds(
    points: DataFrame, centers: DataFrame, plan: str
) -> Iterator[DataFrame]:
    """Yield the boxes evaluated at each tree level, with the bounds used to prune them."""
    center_tree = build_box_tree(centers.selectExpr("*", "0 AS _site"), "_site", [plan])
    centroid = points.selectExpr(
        "coalesce(avg(x), 0D) AS x", "coalesce(avg(y), 0D) AS y"
    ).first()
    centroid_dist = length(
        *(f"target.{axis} - {operand(centroid[axis])}" for axis in "xy")
    )
    plans = centers.select(plan).distinct()
    frontier = plans.selectExpr(plan, "0L AS node", "0D AS x", "0D AS y", "0D AS lower")
    for level in build_box_tree(points, "point_id", witness=f"-{centroid_dist}"):
        boxes = (
            sized_join(frontier, level, ["node"], side_is_even=True)
            .selectExpr(plan, "x", "y", "lower", "inline(children)")
            .filter(f"{MAX_DISTANCE_TO_BOX} >= lower")
            .drop("x", "y", "lower")
            .select("*", "target.x", "target.y")
        )
        box_bounds = materialize(
            find_nearest_in_tree(materialize(boxes), center_tree, [plan])
            .withColumns({"x": F.col("nearest.x"), "y": F.col("nearest.y")})
            .withColumn("upper", F.expr(MAX_DISTANCE_TO_BOX))
            .selectExpr(
                plan, "node", "target.label point_id", "nearest.dist", "x", "y", "upper"
            )
        )
        lower_bounds = materialize_sized(
            box_bounds.groupBy(plan).agg(F.max("dist").alias("lower"))
        )
        yield (
            box_bounds := sized_join(
                box_bounds, lower_bounds, [plan], side_is_even=True
            )
        )
        frontier = box_bounds.filter("upper >= lower").select(
            plan, "node", "x", "y", "lower"
        )
