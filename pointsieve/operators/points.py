"""Point set validation, counts, bounding boxes and deduplication of coincident points."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointsieve.functions.clock import MICROS_PER_HOUR, micros_since
from pointsieve.functions.geometry import is_valid_position
from pointsieve.operators.joins import sized_join
from pointsieve.scratch import SizedFrame, materialize, materialize_with_metrics


def filter_valid_points(df: DataFrame) -> DataFrame:
    """Keep rows with valid ``x`` and ``y`` coordinates. The filter is pushed down to the scan."""
    return df.filter(is_valid_position())


def with_point_ids(positions: DataFrame) -> DataFrame:
    """Add a unique ``point_id`` to each row and checkpoint the result so the IDs stay stable."""
    return materialize(
        positions.withColumn("point_id", F.monotonically_increasing_id())
    )


def events_to_points(
    events: DataFrame, time_col: str, value_col: str, origin: str
) -> DataFrame:
    """Convert events to points, with hours since ``origin`` as ``x`` and ``value_col`` as ``y``."""
    hours = f"{micros_since(time_col, origin)} / {MICROS_PER_HOUR}D"
    return with_point_ids(
        filter_valid_points(events.selectExpr(f"{hours} AS x", f"{value_col} AS y"))
    )


def point_count(points: DataFrame) -> DataFrame:
    """Return a single row with the point count as ``n_points``."""
    return points.selectExpr("count(*) AS n_points")


def point_set_profile(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's row, valid point and distinct location counts, and its bounding box.

    Accepts unvalidated rows; the bounding box covers only valid points. Use the extent and
    density of a point set to choose D and K.
    """
    location_counts = (
        df.selectExpr(
            *by,
            f"if({is_valid_position()}, x, NULL) AS x",
            f"if({is_valid_position()}, y, NULL) AS y",
        )
        .groupBy(*by, "x", "y")
        .agg(F.expr("count(*) AS weight"))
    )
    return location_counts.groupBy(*by).agg(
        F.expr("sum(weight) AS n_rows"),
        F.expr("sum(if(x IS NULL, 0, weight)) AS n_points"),
        F.expr("count(x) AS n_locations"),
        *(
            F.expr(f"{agg}({axis}) AS {agg}_{axis}")
            for axis in "xy"
            for agg in ("min", "max")
        ),
    )


def locations(points: DataFrame) -> DataFrame:
    """Deduplicate points by ``x`` and ``y``, keeping the lowest ``point_id``.

    ``weight`` is the number of points at the location. Downstream steps process one row per
    location, regardless of how many points share it.
    """
    return points.groupBy("x", "y").agg(
        F.expr("min(point_id) AS point_id"), F.expr("count(*) AS weight")
    )


def expand_locations_to_points(
    location_results: DataFrame, points: DataFrame
) -> DataFrame:
    """Expand results for a subset of the ``locations`` of ``points`` to one row per point.

    A location with a single point already has that point's ID, so only locations with multiple
    points are joined back.
    """
    materialized, metrics = materialize_with_metrics(
        location_results, shared="count_if(weight > 1)"
    )
    shared = SizedFrame(
        materialized.filter("weight > 1").drop("point_id", "weight"), metrics["shared"]
    )
    joined = sized_join(points.select("point_id", "x", "y"), shared, ["x", "y"])
    return materialized.filter("weight = 1").drop("weight").unionByName(joined)
