"""DuckDB SQL reference queries for ``plans.distances``."""

from pointsieve.plans import common_sql as sql
from pointsieve.plans.settings import JOIN_DISTANCE, D

_LOCATIONS = (
    f"SELECT x, y, min(point_id) AS id, count(*) AS n FROM ({sql.POINTS}) GROUP BY x, y"
)

PAIRWISE_DISTANCES = f"""
SELECT point_id, landmark_id, {sql.DISTANCE} AS dist
FROM ({sql.POINTS}) a, ({sql.select_valid_points("landmarks")}) b
"""

TOTAL_DISTANCE = f"""
SELECT landmark_id, coalesce(sum({sql.DISTANCE}), 0) AS total_dist
FROM ({sql.select_valid_points("landmarks")}) a LEFT JOIN ({sql.POINTS}) b ON true GROUP BY landmark_id
"""

DISTANCE_JOIN = f"""
SELECT site_id, point_id, {sql.DISTANCE} AS dist
FROM ({sql.SITES}) a JOIN ({sql.POINTS}) b ON {sql.within_distance(D)}
"""

DISTANCE_SELF_JOIN = f"""
WITH locations AS ({_LOCATIONS})
SELECT a.id AS left_id, b.id AS right_id, {sql.DISTANCE} AS dist, a.n * b.n AS n_pairs
FROM locations a JOIN locations b ON {sql.within_distance(JOIN_DISTANCE)} WHERE a.id < b.id
"""

DISTANCE_JOIN_FEED = f"""
SELECT arrival_id, b.id AS location_id, b.n AS n_points, {sql.DISTANCE} AS dist
FROM ({sql.FEED}) a JOIN ({_LOCATIONS}) b ON {sql.within_distance(JOIN_DISTANCE)}
"""

NEIGHBOR_COUNTS = f"""
WITH p AS ({sql.POINTS}) SELECT point_id, n_neighbors FROM ({sql.neighbors("p", D)})
"""
