"""DuckDB SQL equivalents of the queries in ``plans.lines``."""

from pointsieve.plans import common_sql as sql
from pointsieve.plans.settings import SHARDS, D, K, M

PARSE_POINTS = f"SELECT point_id, x, y FROM ({sql.LINE_POINTS})"

PARSE_ITEMS = f"SELECT seq, item FROM ({sql.LINE_ITEMS})"

POINT_FILE_AUDIT = f"""
WITH lines AS (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS line_number,
        coalesce(trim(line, ' ' || chr(9)), '') = '' AS is_blank
    FROM ({sql.POINT_LINES})
)
SELECT file_name, count(*) AS n_lines,
    count(*) FILTER (is_blank) AS n_blank,
    count(*) FILTER (NOT is_blank AND NOT contains(line, ',')) AS n_short,
    count(*) FILTER (NOT is_point AND contains(line, ',')) AS n_bad_number,
    count(*) FILTER (is_point) AS n_points,
    min(line_number) FILTER (NOT is_point) AS first_bad_line
FROM lines GROUP BY file_name
"""

INGEST_POINT_FILES = sql.LINE_POINTS

ITEM_LINE_QUARANTINE = f"""
SELECT seq, port, line,
    CASE WHEN coalesce(text, '') = '' THEN 'blank'
        WHEN is_integer THEN 'out_of_range' ELSE 'not_integer' END AS reason
FROM ({sql.ITEM_LINES}) WHERE item IS NULL
"""

EXPORT_INLIER_FILES = f"""
WITH p AS ({sql.POINTS})
SELECT point_id, x, y FROM ({sql.neighbors("p", D)}) WHERE n_neighbors >= {M}
"""

CLUSTER_LINES_FOR_OUTLIERS = f"""
WITH p AS ({sql.LINE_POINTS}),
centers AS ({sql.coreset_centers("p", K, SHARDS)}),
reach AS MATERIALIZED (SELECT max(dist) FROM ({sql.assigned("p", "centers")}))
SELECT {sql.N_POINTS}, (FROM reach) AS radius, {sql.GRID_COUNTS}
FROM ({sql.classify_cells("p", "(FROM reach)", M)})
"""

OUTLIER_LIST_JOB = f"""
WITH p AS MATERIALIZED (
    SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS line_no, x, y
    FROM ({sql.POINT_LINES}) QUALIFY is_point
)
SELECT *, row_number() OVER (ORDER BY n_neighbors, x, y, file_name, line_no) AS rank
FROM ({sql.neighbors("p", D)}) WHERE n_neighbors < {M}
"""
