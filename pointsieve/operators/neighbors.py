"""Distance joins and fixed-radius neighbour search.

The plane is partitioned into square buckets twice as wide as the search radius. Each *target* is
assigned to one bucket, and each *probe* is replicated to the (at most four) buckets that its search
radius can overlap. This turns the distance predicate into an equi-join followed by a filter.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointsieve.functions.geometry import (
    BOX_MARGIN,
    Operand,
    distance_to,
    grid_indices_in_range,
    operand,
)
from pointsieve.limits import BROADCAST_ROWS
from pointsieve.operators.bloom import apply_bloom_filter
from pointsieve.operators.joins import sized_join
from pointsieve.operators.points import locations
from pointsieve.parameters import require_positive
from pointsieve.scratch import (
    SizedFrame,
    materialize,
    materialize_with_metrics,
    materialize_sized,
)

# Buckets are slightly wider than twice the search radius, so a probe overlaps at most four.
_BUCKET_WIDTH = 2.001
_VISITS_PER_PROBE = 4


def find_pairs_within_distance(
    probes: SizedFrame,
    targets: DataFrame,
    d: Operand,
    by: Sequence[str] = (),
    sparse: bool = False,
) -> DataFrame:
    """Return all probe-target pairs within ``d`` (inclusive), with their ``dist``.

    The result's ``x`` and ``y`` come from the probe. Apart from those and ``by``, the two sides must
    not share column names. ``d`` is a number or the name of a ``by`` column. Set ``sparse`` only if
    no bucket contains many probes.
    """
    if not isinstance(d, str):
        require_positive("d", d)
    bucketed_probes = SizedFrame(
        explode_probe_buckets(probes.frame, d), _VISITS_PER_PROBE * probes.rows
    )
    bucketed_targets = targets.selectExpr(
        "*", f"{point_bucket_sql(d)} AS bucket"
    ).withColumnsRenamed({"x": "target_x", "y": "target_y"})
    if sparse and bucketed_probes.rows > BROADCAST_ROWS.of(targets):
        # Sparse probes match few targets, so filter out the rest before the shuffle.
        bucket_count_sql = (
            f"approx_count_distinct(xxhash64({', '.join([*by, 'bucket'])}))"
        )
        materialized_probes, metrics = materialize_with_metrics(
            bucketed_probes.frame, buckets=bucket_count_sql
        )
        bucketed_probes = SizedFrame(materialized_probes, metrics["rows"])
        bucketed_targets = apply_bloom_filter(
            bucketed_targets,
            SizedFrame(materialized_probes, metrics["buckets"]),
            [*by, "bucket"],
        )
    return (
        sized_join(
            bucketed_targets, bucketed_probes, ["bucket"], by=by, side_is_even=sparse
        )
        .selectExpr("*", f"{distance_to('target_x', 'target_y')} AS dist")
        .filter(f"dist <= {operand(d)}")
        .drop("bucket", "target_x", "target_y")
    )


def prefilter_targets_by_bucket(
    targets: DataFrame, probes: SizedFrame, d: float
) -> DataFrame:
    """Keep ``targets`` in buckets within ``d`` of a probe, plus a few Bloom filter false positives."""
    bucketed_probes = SizedFrame(
        explode_probe_buckets(probes.frame, d), _VISITS_PER_PROBE * probes.rows
    )
    bucketed_targets = targets.selectExpr("*", f"{point_bucket_sql(d)} AS bucket")
    return apply_bloom_filter(bucketed_targets, bucketed_probes, ["bucket"]).drop(
        "bucket"
    )


def distance_join(left: DataFrame, right: DataFrame, d: float) -> DataFrame:
    """Return ``left_id``, ``right_id`` and ``dist`` for each left-right pair within ``d``.

    Pass the smaller set as ``left``: if it can be broadcast, ``right`` is not shuffled.
    """
    probes = materialize_sized(left.selectExpr("point_id AS left_id", "x", "y"))
    pairs = find_pairs_within_distance(
        probes, right.selectExpr("point_id AS right_id", "x", "y"), d
    )
    return pairs.select("left_id", "right_id", "dist")


def find_location_pairs(points: DataFrame, d: float) -> DataFrame:
    """Return each unordered pair of distinct locations within ``d``.

    A location is identified by its lowest point id, and ``n_pairs`` is the number of point pairs
    that a row represents. Each location searches only in the positive x direction, using half-width
    buckets, so that no distance is computed twice.
    """
    require_positive("d", d)
    locations_df, n_locations = materialize_sized(locations(points))
    radius, width, height = (
        _multiply_sql(d, factor)
        for factor in (BOX_MARGIN, _BUCKET_WIDTH / 2, _BUCKET_WIDTH)
    )
    x_index_sql = f"floor(x / {width})"
    bucketed_probes = (
        locations_df.selectExpr(
            "*",
            f"explode(sequence({x_index_sql}, floor((x + {radius}) / {width}))) AS i",
        )
        .selectExpr("*", f"explode({grid_indices_in_range('y', radius, height)}) AS j")
        .selectExpr(*locations_df.columns, f"{_bucket_key_sql('i', 'j')} AS bucket")
    )
    bucketed_targets = locations_df.selectExpr(
        *(f"{name} AS other_{name}" for name in locations_df.columns),
        f"{_bucket_key_sql(x_index_sql, f'floor(y / {height})')} AS bucket",
    )
    return (
        sized_join(
            bucketed_probes, SizedFrame(bucketed_targets, n_locations), ["bucket"]
        )
        .filter("x < other_x OR x = other_x AND y < other_y")
        .selectExpr(
            "least(point_id, other_point_id) AS left_id",
            "greatest(point_id, other_point_id) AS right_id",
            f"{distance_to('other_x', 'other_y')} AS dist",
            "weight * other_weight AS n_pairs",
        )
        .filter(f"dist <= {operand(d)}")
    )


def find_nearby_locations(probes: DataFrame, points: DataFrame, d: float) -> DataFrame:
    """Return the locations of ``points`` within ``d`` of each probe, with their point counts."""
    locations_df = locations(points).selectExpr(
        "point_id AS location_id", "weight AS n_points", "x", "y"
    )
    probes = materialize_sized(probes.select("point_id", "x", "y"))
    pairs = find_pairs_within_distance(probes, materialize(locations_df), d)
    return pairs.select("point_id", "location_id", "n_points", "dist")


def count_probe_neighbors(
    probes: SizedFrame, points: DataFrame, d: Operand, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``n_neighbors`` to ``probes``, a spatially sparse subset of ``points``.

    If the number of probes per bucket is bounded, each point is compared with a bounded number of
    probes, so the cost is linear regardless of the density of ``points``. Use ``neighbor_index`` if
    the probes themselves may be dense.
    """
    targets = points.selectExpr(*by, "point_id AS target_id", "x", "y")
    pairs = find_pairs_within_distance(probes, targets, d, by, sparse=True)
    return aggregate_per_probe(
        pairs, probes.frame.columns, "count(*) - 1 AS n_neighbors"
    )


def aggregate_per_probe(
    pairs: DataFrame, probe_columns: Sequence[str], agg_sql: str
) -> DataFrame:
    """Group pairs by probe and apply ``agg_sql``. Probes need a unique key besides ``x`` and ``y``."""
    # Grouping by the coordinates would be slower, and would turn -0.0 into 0.0.
    group_keys = [name for name in probe_columns if name not in ("x", "y")]
    return pairs.groupBy(*group_keys).agg(
        F.expr("first(x) AS x"), F.expr("first(y) AS y"), F.expr(agg_sql)
    )


def point_bucket_sql(d: Operand) -> str:
    """Return SQL for the key of the bucket that contains ``x`` and ``y``."""
    width = _multiply_sql(d, _BUCKET_WIDTH)
    return _bucket_key_sql(f"floor(x / {width})", f"floor(y / {width})")


def explode_probe_buckets(probes: DataFrame, d: Operand) -> DataFrame:
    """Explode each probe into one row per ``bucket`` that its search radius can overlap."""
    radius = _multiply_sql(d, BOX_MARGIN)
    width = _multiply_sql(d, _BUCKET_WIDTH)
    return (
        probes.selectExpr(
            "*", f"explode({grid_indices_in_range('x', radius, width)}) AS _i"
        )
        .selectExpr("*", f"explode({grid_indices_in_range('y', radius, width)}) AS _j")
        .selectExpr(*probes.columns, f"{_bucket_key_sql('_i', '_j')} AS bucket")
    )


def _multiply_sql(d: Operand, factor: float) -> str:
    return f"({operand(d)} * {operand(factor)})"


def _bucket_key_sql(i: str, j: str) -> str:
    """Return SQL that packs both indices into one sortable key. Only distant buckets can collide."""
    return f"shiftleft({i}, 32) ^ {j}"
