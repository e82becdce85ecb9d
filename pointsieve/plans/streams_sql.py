"""DuckDB SQL equivalents of the final results of the queries in ``plans.streams``."""

from pointsieve.plans import common_sql as sql
from pointsieve.plans.settings import GOAL, RECENT, EVENT_TIME_LAG, D, M

INGEST_ITEM_STREAM = f"""
SELECT *, row_number() OVER (ORDER BY seq) AS position FROM ({sql.LINE_ITEMS})
"""

STREAM_SEQUENCE = f"""
SELECT seq, port, item, row_number() OVER (ORDER BY seq) AS position FROM ({sql.ITEMS})
"""

STREAM_PREFIX = f"""
SELECT seq, port, item FROM ({STREAM_SEQUENCE}) QUALIFY position <= 4 * count(*) OVER () // 5
"""

STREAM_STOP_AT_N = f"""
SELECT port, count(*) AS n_items, count(DISTINCT item) AS n_distinct, max(seq) AS last_seq
FROM ({STREAM_PREFIX}) GROUP BY port
"""

STREAM_REORDER_JOB = f"""
WITH items AS MATERIALIZED ({sql.ITEMS}), marks AS MATERIALIZED (
    SELECT batch_id AS id,
        max(max(sent_at)) OVER (ORDER BY id) - to_seconds({EVENT_TIME_LAG.total_seconds()}) AS mark
    FROM items GROUP BY id
), judged AS (
    SELECT *, CASE WHEN sent_at IS NULL THEN 'untimed' WHEN passed_by < batch_id THEN 'late'
        ELSE 'ordered' END AS status
    FROM (SELECT *, (SELECT min(id) FROM marks WHERE mark > sent_at) AS passed_by FROM items)
)
SELECT seq, item, sent_at, status,
    if(status = 'ordered', row_number() OVER (PARTITION BY status ORDER BY sent_at, seq), NULL)
        AS position,
    if(status = 'ordered', passed_by, NULL) AS released_batch
FROM judged
"""

# Expected snapshot rows for the exact method at each stream length in the ``lengths`` placeholder.
EXACT_SNAPSHOTS = f"""
SELECT n_items, item, count(*) AS true_cnt,
    row_number() OVER (PARTITION BY n_items ORDER BY item)::INTEGER AS rank
FROM unnest({{lengths}}::BIGINT[]) AS taken(n_items) JOIN ({STREAM_SEQUENCE}) ON position <= n_items
GROUP BY n_items, item HAVING true_cnt / n_items >= {GOAL.phi}::DOUBLE
"""

STREAM_ITEM_COUNTS = f"SELECT item, count(*) AS cnt FROM ({sql.ITEMS}) GROUP BY item"

STREAM_WINDOW_FREQUENT_ITEMS = f"""
SELECT date_trunc('hour', sent_at) AS window_start, item, count(*) AS cnt,
    sum(cnt) OVER (PARTITION BY window_start)::BIGINT AS n_items
FROM ({sql.ITEMS}) WHERE sent_at IS NOT NULL GROUP BY window_start, item
QUALIFY cnt / n_items >= {GOAL.phi}::DOUBLE
"""

STREAM_GRID_OUTLIERS = f"""
WITH feed AS ({sql.FEED})
SELECT cell_i, cell_j, size, status FROM ({sql.classify_cells("feed", D, M)}) WHERE status != 'inlier'
"""

STREAM_SCORE_ARRIVALS = f"""
SELECT arrival_id, a.x, a.y, count(b.point_id) AS n_neighbors
FROM ({sql.FEED}) a LEFT JOIN ({sql.POINTS}) b ON {sql.within_distance(D)}
GROUP BY arrival_id, a.x, a.y HAVING n_neighbors < {M}
"""

_IS_RECENT = (
    f"b.seen_at BETWEEN a.seen_at - to_seconds({RECENT.total_seconds()}) AND a.seen_at"
)

STREAM_WINDOW_OUTLIERS = f"""
WITH feed AS ({sql.FEED})
SELECT arrival_id, seen_at, n_neighbors FROM ({sql.neighbors("feed", D, _IS_RECENT)})
WHERE n_neighbors < {M}
"""

STREAM_CENTER_RADIUS = f"""
WITH feed AS ({sql.FEED}), centers AS ({sql.SITES})
SELECT seen_at::DATE AS day, site_id, count(*) AS n_points, max(dist) AS radius
FROM ({sql.assigned("feed", "centers", "site_id")})
WHERE day IS NOT NULL AND site_id IS NOT NULL GROUP BY ALL
"""
