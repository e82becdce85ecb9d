"""DuckDB SQL reference queries for ``plans.clustering``."""

from pointsieve.plans import common_sql as sql
from pointsieve.plans import settings
from pointsieve.plans.settings import SHARDS, D, K, M

_POINTS_CTE = f"WITH p AS ({sql.POINTS})"
_CENTER_COLUMNS = "center_rank, point_id, x, y"


def _cluster_summary_sql(points: str) -> str:
    return f"""
    SELECT * FROM (SELECT {_CENTER_COLUMNS} FROM centers) JOIN (
        SELECT center_rank, count(*) AS n_points, max(dist) AS cluster_radius
        FROM ({sql.assigned(points, "centers")}) GROUP BY ALL
    ) USING (center_rank)
    """


def _radius(k: int, shards: int) -> str:
    centers = f"({sql.coreset_centers('p', k, shards)})"
    return f"SELECT max(dist) FROM ({sql.assigned('p', centers)})"


def _outliers_at_radius_sql(k: int) -> str:
    return f"""
    WITH reach AS MATERIALIZED ({_radius(k, SHARDS)})
    SELECT {sql.N_POINTS}, (FROM reach) AS radius, {sql.GRID_COUNTS}
    FROM ({sql.classify_cells("p", "nullif((FROM reach), 0)", M)})
    """


FARTHEST_FIRST = f"{_POINTS_CTE} SELECT {_CENTER_COLUMNS}, radius FROM ({sql.farthest_first('p', K)})"

KCENTER_UNTIL_RADIUS = f"""
{_POINTS_CTE}, goal AS MATERIALIZED (
    SELECT radius / {settings.RADIUS_SHRINK} FROM ({sql.farthest_first("p", 1)})
)
SELECT {_CENTER_COLUMNS}, radius FROM ({sql.farthest_first("p", "center_rank", target="(FROM goal)")})
"""

SHARD_POINTS = (
    f"{_POINTS_CTE} SELECT point_id, x, y, {sql.shard(SHARDS)} AS shard FROM p"
)

KCENTER_CORESET = f"""
{_POINTS_CTE} SELECT part AS shard, {_CENTER_COLUMNS} FROM ({sql.farthest_first("p", K, sql.shard(SHARDS))})
"""

KCENTER_CLUSTERS = f"""
{_POINTS_CTE}, centers AS MATERIALIZED ({sql.coreset_centers("p", K, SHARDS)})
SELECT *, max(cluster_radius) OVER () AS radius FROM ({_cluster_summary_sql("p")})
"""

KCENTER = f"SELECT {_CENTER_COLUMNS}, radius FROM ({KCENTER_CLUSTERS})"

AUTO_RADIUS_OUTLIERS = f"{_POINTS_CTE} FROM ({_outliers_at_radius_sql(K)})"

KCENTER_SHARD_SWEEP = _POINTS_CTE + sql.union_all(f"""SELECT {shards} AS shards,
        (SELECT count(*) FROM ({sql.farthest_first("p", K, sql.shard(shards))})) AS coreset_size, radius
    FROM ({_radius(K, shards)}) reach(radius)""" for shards in settings.SWEEP_SHARDS)

KCENTER_OUTLIER_SWEEP = _POINTS_CTE + sql.union_all(
    f"""SELECT {k} AS k, radius, if(radius > 0, c.n_sure, NULL) AS n_sure,
        if(radius > 0, c.n_uncertain, NULL) AS n_uncertain
    FROM ({_outliers_at_radius_sql(k)}) c WHERE radius IS NOT NULL"""
    for k in settings.SWEEP_KS
)

KCENTER_PER_SOURCE = f"""
{_POINTS_CTE} SELECT part AS source_id, {_CENTER_COLUMNS}, min(radius) OVER (PARTITION BY part) AS radius
FROM ({sql.farthest_first("p", K, "source_id")})
"""

KCENTER_WITHOUT_OUTLIERS = f"""
{_POINTS_CTE}, inliers AS MATERIALIZED (FROM ({sql.neighbors("p", D)}) WHERE n_neighbors >= {M}),
centers AS MATERIALIZED ({sql.farthest_first("inliers", K)})
{_cluster_summary_sql("inliers")}
"""

_SITE_ASSIGNMENTS = f"({sql.assigned('p', f'({sql.SITES})', 'site_id')})"

KCENTER_EXTEND_SITES = f"""
{_POINTS_CTE} SELECT {_CENTER_COLUMNS}, radius FROM ({sql.farthest_first(_SITE_ASSIGNMENTS, K, gap="dist")})
"""

NEAREST_CENTER = (
    f"{_POINTS_CTE} SELECT point_id, site_id, dist FROM {_SITE_ASSIGNMENTS}"
)

CLUSTERING_RADIUS = f"""
{_POINTS_CTE}, served AS (
    SELECT plan_name, count(*) AS n_sites, min({sql.DISTANCE}) AS radius, point_id
    FROM ({sql.SITES}) a LEFT JOIN p b ON true WHERE plan_name IS NOT NULL GROUP BY ALL
)
SELECT plan_name, n_sites, radius, point_id AS farthest_point_id FROM served
QUALIFY row_number() OVER (PARTITION BY plan_name ORDER BY radius DESC, point_id) = 1
"""

SOURCE_COVERAGE = f"""
{_POINTS_CTE}, served AS (
    SELECT a.source_id, count(*) AS n_centers, min({sql.DISTANCE}) AS radius, b.point_id
    FROM p a, p b WHERE a.source_id IS NOT NULL GROUP BY ALL
)
SELECT source_id, n_centers, radius, point_id AS farthest_point_id FROM served
QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY radius DESC, point_id) = 1
"""

DENSITY_CLUSTER_JOB = f"""
{_POINTS_CTE}, pairs AS MATERIALIZED (
    SELECT a.point_id AS node, b.point_id AS other, {sql.DISTANCE} AS dist
    FROM p a JOIN p b ON {sql.within_distance(D)}
), core AS MATERIALIZED (
    SELECT node FROM pairs GROUP BY node HAVING count(*) > {M}
), reached AS MATERIALIZED (
    SELECT *, node IN (FROM core) AS is_core FROM pairs WHERE other IN (FROM core)
), links AS MATERIALIZED (
    SELECT node, other FROM reached WHERE is_core
), members AS (
    SELECT r.node AS point_id, if(is_core, 'core', 'border') AS role, component AS cluster_id
    FROM reached r JOIN ({sql.connected_components("links")}) c ON c.node = r.other
    QUALIFY row_number() OVER (PARTITION BY r.node ORDER BY dist, other) = 1
)
SELECT point_id, coalesce(role, 'noise') AS role, cluster_id,
    nullif(count(cluster_id) OVER (PARTITION BY cluster_id), 0) AS cluster_size
FROM p LEFT JOIN members USING (point_id)
"""


def _lloyd_step_sql(step: int) -> str:
    return f"""
    clusters_{step} AS MATERIALIZED (
        SELECT center_rank, avg(x) AS mean_x, avg(y) AS mean_y, count(*) AS n,
            sum(dist * dist) AS squares
        FROM ({sql.assigned("p", f"means_{step}")}) GROUP BY ALL
    ), means_{step + 1} AS MATERIALIZED (
        SELECT center_rank, coalesce(mean_x, x) AS x, coalesce(mean_y, y) AS y
        FROM means_{step} LEFT JOIN clusters_{step} USING (center_rank)
    )"""


_LAST_ITERATION = settings.KMEANS_ITERATIONS

KMEANS_FROM_KCENTER = f"""
{_POINTS_CTE}, means_0 AS MATERIALIZED ({sql.farthest_first("p", K)}),
{",".join(map(_lloyd_step_sql, range(_LAST_ITERATION + 1)))}
SELECT center_rank, x, y, coalesce(n, 0) AS n_points, coalesce(squares, 0) AS sse
FROM means_{_LAST_ITERATION} LEFT JOIN clusters_{_LAST_ITERATION} USING (center_rank)
"""

# Exact silhouette scores, used to validate the estimates from ``cluster_silhouette``.
EXACT_SILHOUETTES = f"""
{_POINTS_CTE}, centers AS ({sql.farthest_first("p", K)}),
members AS MATERIALIZED ({sql.assigned("p", "centers")}), sums AS (
    SELECT a.point_id, a.center_rank, b.center_rank AS other, sum({sql.DISTANCE}) AS total,
        count(*) AS n
    FROM members a, members b GROUP BY ALL
), means AS (
    SELECT point_id, center_rank, min(total / (n - 1)) FILTER (other = center_rank AND n > 1) AS a,
        min(total / n) FILTER (other != center_rank) AS b
    FROM sums GROUP BY ALL
)
SELECT center_rank, count(*) AS n_points, avg(coalesce((b - a) / greatest(a, b), 0)) AS silhouette
FROM means GROUP BY ALL
"""
