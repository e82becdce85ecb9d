"""DuckDB SQL equivalents of the queries in ``plans.outliers``."""

from pointsieve.plans import common_sql as sql
from pointsieve.plans import settings
from pointsieve.plans.settings import TOP, D, M

_OUTLIERS = f"""
WITH p AS ({sql.POINTS}),
outliers AS MATERIALIZED (FROM ({sql.neighbors("p", D)}) WHERE n_neighbors < {M})
"""


def _outlier_report_sql(points_sql: str, d: float, m: int) -> str:
    return f"""
    WITH p AS MATERIALIZED ({points_sql})
    SELECT {sql.N_POINTS},
        (SELECT count(*) FROM ({sql.neighbors("p", d)}) WHERE n_neighbors < {m}) AS n_outliers,
        count(*) AS n_cells, {sql.GRID_COUNTS}
    FROM ({sql.classify_cells("p", d, m)})
    """


EXACT_OUTLIERS = f"{_OUTLIERS} SELECT point_id, x, y, n_neighbors FROM outliers"

EXACT_OUTLIER_SUMMARY = f"""
{_OUTLIERS} SELECT (SELECT count(*) FROM p) AS n_points, count(*) AS n_outliers FROM outliers
"""

TOP_OUTLIERS = f"""
{_OUTLIERS}, ranked AS (
    SELECT row_number() OVER (ORDER BY n_neighbors, point_id)::INTEGER AS rank,
        point_id, x, y, n_neighbors
    FROM outliers QUALIFY rank <= {TOP}
)
SELECT a.*, sum({sql.DISTANCE}) AS total_dist FROM ranked a, p b GROUP BY ALL
"""

OUTLIER_REPORT = _outlier_report_sql(sql.POINTS, D, M)

OUTLIERS_PER_SOURCE = f"""
WITH p AS ({sql.POINTS}), exact AS (
    SELECT source_id, count(*) FILTER (n_neighbors < {M}) AS n_outliers
    FROM ({sql.neighbors("p", D, "a.source_id IS NOT DISTINCT FROM b.source_id")}) GROUP BY ALL
)
SELECT source_id, {sql.N_POINTS}, n_outliers, {sql.GRID_COUNTS}
FROM exact JOIN ({sql.classify_cells("p", D, M, "source_id")}) ON part IS NOT DISTINCT FROM source_id
GROUP BY source_id, n_outliers
"""

_EVENT_POINTS = f"""(
SELECT row_number() OVER () AS point_id, value AS y,
    (epoch_us(ts) - epoch_us(TIMESTAMP '{settings.EVENT_ORIGIN}'))::DOUBLE / 3.6e9 AS x
FROM events
)"""
EVENT_OUTLIER_REPORT = _outlier_report_sql(
    sql.select_valid_points(_EVENT_POINTS), settings.EVENT_D, settings.EVENT_M
)

GRID_VERSUS_EXACT = f"""
{_OUTLIERS}, found AS (
    SELECT cell_i, cell_j, count(*) AS n FROM ({sql.assign_cells("outliers", D)}) GROUP BY ALL
)
SELECT status, count(size) AS n_cells, {sql.N_POINTS}, coalesce(sum(n), 0)::BIGINT AS n_outliers
FROM (VALUES ('sure'), ('uncertain'), ('inlier')) statuses(status)
LEFT JOIN ({sql.classify_cells("p", D, M)}) USING (status) LEFT JOIN found USING (cell_i, cell_j)
GROUP BY status
"""

EXACT_OUTLIER_SWEEP = f"WITH p AS ({sql.POINTS}) " + sql.union_all(
    f"""SELECT {d}::DOUBLE AS d, m, count(point_id) AS n_points,
        count(*) FILTER (n_neighbors < m) AS n_outliers
    FROM unnest({list(settings.SWEEP_MS)}) thresholds(m)
    LEFT JOIN ({sql.neighbors("p", d)}) ON true GROUP BY m"""
    for d in settings.EXACT_SWEEP_DS
)

OUTLIER_GROUPS = f"""
{_OUTLIERS}, links AS MATERIALIZED (
    SELECT a.point_id AS node, b.point_id AS other
    FROM outliers a JOIN outliers b ON {sql.within_distance(D)}
)
SELECT node AS point_id, component AS group_id, count(*) OVER (PARTITION BY component) AS group_size
FROM ({sql.connected_components("links")})
"""

OUTLIER_PEELING = f"""
WITH RECURSIVE p AS ({sql.POINTS}),
links AS MATERIALIZED (SELECT a.point_id, b.point_id AS other FROM p a JOIN p b ON {sql.within_distance(D)}),
degrees AS MATERIALIZED (SELECT point_id, count(*) - 1 AS n_neighbors FROM links GROUP BY ALL),
removed(id, wave) USING KEY (id) AS (
    SELECT point_id, 0 FROM degrees WHERE n_neighbors < {M}
    UNION ALL
    SELECT point_id, (SELECT max(wave) + 1 FROM removed)
    FROM links JOIN recurring.removed gone ON gone.id = other JOIN degrees USING (point_id)
    WHERE point_id NOT IN (SELECT id FROM recurring.removed)
    GROUP BY point_id, n_neighbors HAVING n_neighbors - count(*) < {M}
)
SELECT point_id, count(*) - 1 AS n_neighbors, count(*) FILTER (b.id IS NULL) AS n_core_neighbors
FROM links JOIN removed a ON a.id = point_id LEFT JOIN removed b ON b.id = other GROUP BY point_id
"""

OUTLIER_REFRESH = f"""
{_OUTLIERS}, everything AS (
    SELECT 'points' AS origin, point_id AS id, x, y,
        point_id IN (SELECT point_id FROM outliers) AS was_outlier FROM p
    UNION ALL SELECT 'point_feed', arrival_id, x, y, false FROM ({sql.FEED})
)
SELECT origin, id,
    CASE WHEN NOT was_outlier THEN 'new' WHEN c.n_neighbors < {M} THEN 'kept' ELSE 'cleared' END
        AS change,
    CASE WHEN c.n_neighbors < {M} THEN c.n_neighbors END AS n_neighbors
FROM ({sql.neighbors("everything", D)}) c WHERE was_outlier OR c.n_neighbors < {M}
"""

OUTLIER_DISTANCE_SCORES = f"""
WITH p AS ({sql.POINTS})
SELECT a.point_id, min({sql.DISTANCE}, {M + 1})[{M + 1}] AS score FROM p a, p b GROUP BY a.point_id
"""

# Exact totals used to validate the estimates from ``outlier_total_distances``.
EXACT_TOTAL_DISTANCES = f"""
{_OUTLIERS}
SELECT a.point_id, a.n_neighbors, sum({sql.DISTANCE}) AS total_dist
FROM outliers a, p b GROUP BY ALL
"""

OUTLIER_NEAREST_INLIER = f"""
{_OUTLIERS}, inliers AS (FROM p ANTI JOIN outliers USING (point_id))
SELECT a.point_id, b.point_id AS inlier_id, b.x AS inlier_x, b.y AS inlier_y, {sql.DISTANCE} AS dist
FROM outliers a LEFT JOIN inliers b ON true
QUALIFY row_number() OVER (PARTITION BY a.point_id ORDER BY dist, b.point_id) = 1
"""

LOCAL_OUTLIER_FACTOR = f"""
WITH p AS ({sql.POINTS}),
spots AS MATERIALIZED (SELECT x, y, min(point_id) AS id FROM p GROUP BY ALL),
links AS MATERIALIZED (
    SELECT a.id, b.id AS neighbor, {sql.DISTANCE} AS dist FROM spots a JOIN spots b ON a.id != b.id
    WHERE (SELECT count(*) FROM spots) > {M}
    QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY dist, b.id) <= {M}
), reaches AS (
    SELECT id AS neighbor, max(dist) AS reach FROM links GROUP BY id
), spreads AS (
    SELECT id, avg(greatest(dist, reach)) AS spread FROM links JOIN reaches USING (neighbor)
    GROUP BY id
), factors AS (
    SELECT l.id, if(min(b.spread) > 0, avg(a.spread / b.spread), NULL) AS factor
    FROM links l JOIN spreads a ON a.id = l.id JOIN spreads b ON b.id = l.neighbor GROUP BY l.id
)
SELECT point_id, factor FROM p JOIN spots USING (x, y) LEFT JOIN factors USING (id)
"""
