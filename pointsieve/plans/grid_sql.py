"""DuckDB SQL equivalents of the queries in ``plans.grid``."""

from pointsieve.plans import common_sql as sql
from pointsieve.plans.settings import GRID_SWEEP_DS, HOT_CELL_SHARE, SWEEP_MS, TOP, D, M

_GRID_CTE = f"WITH p AS ({sql.POINTS}), cells AS ({sql.classify_cells('p', D, M)})"

POINT_COUNT = f"SELECT count(*) AS n_points FROM ({sql.POINTS})"

POINT_SET_PROFILE = f"""
SELECT a.source_id, count(*) AS n_rows, count(b.x) AS n_points,
    count(DISTINCT (b.x, b.y)) FILTER (b.x IS NOT NULL) AS n_locations,
    min(b.x) AS min_x, max(b.x) AS max_x, min(b.y) AS min_y, max(b.y) AS max_y
FROM points a LEFT JOIN ({sql.POINTS}) b USING (point_id) GROUP BY a.source_id
"""

ASSIGN_CELLS = f"WITH p AS ({sql.POINTS}) SELECT * EXCLUDE (source_id) FROM ({sql.assign_cells('p', D)})"

CELL_COUNTS = f"{_GRID_CTE} SELECT cell_i, cell_j, size FROM cells"

CELL_NEIGHBORHOODS = f"{_GRID_CTE} SELECT * EXCLUDE (part, status) FROM cells"

CLASSIFY_CELLS = f"{_GRID_CTE} SELECT * EXCLUDE (part) FROM cells"

PUBLISH_CLASSIFIED_CELLS = CLASSIFY_CELLS

APPROX_OUTLIER_SUMMARY = f"""
{_GRID_CTE} SELECT {sql.N_POINTS}, count(*) AS n_cells, {sql.GRID_COUNTS} FROM cells
"""

SMALLEST_CELLS = f"""
{_GRID_CTE}
SELECT row_number() OVER (ORDER BY size, cell_i, cell_j)::INTEGER AS rank, cell_i, cell_j, size
FROM cells QUALIFY rank <= {TOP}
"""

FREQUENT_CELLS = f"""
{_GRID_CTE}
SELECT *, row_number() OVER (ORDER BY size DESC, cell_i, cell_j)::INTEGER AS rank
FROM (SELECT cell_i, cell_j, size, size / (SELECT count(*) FROM p) AS share FROM cells)
WHERE share >= {HOT_CELL_SHARE}::DOUBLE
"""

LABEL_POINTS_BY_GRID = f"""
{_GRID_CTE}
SELECT point_id, cell_i, cell_j, coalesce(status, 'invalid') AS status
FROM points LEFT JOIN ({sql.assign_cells("p", D)}) USING (point_id) LEFT JOIN cells USING (cell_i, cell_j)
"""

GRID_OUTLIER_SWEEP = f"WITH p AS ({sql.POINTS}) " + sql.union_all(
    f"""SELECT {d}::DOUBLE AS d, {m} AS m, count(*) AS n_cells, {sql.GRID_COUNTS}
    FROM ({sql.classify_cells("p", d, m)})""" for d in GRID_SWEEP_DS for m in SWEEP_MS
)

DENSE_REGIONS = f"""
{_GRID_CTE},
dense AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY cell_i, cell_j) AS node FROM cells WHERE n3 > {M}
), touching AS MATERIALIZED (
    SELECT a.node, b.node AS other FROM dense a JOIN dense b ON {sql.cells_within(1)}
)
SELECT arg_min(cell_i, node) AS cell_i, arg_min(cell_j, node) AS cell_j,
    count(*) AS n_cells, {sql.N_POINTS}
FROM dense JOIN ({sql.connected_components("touching")}) USING (node) GROUP BY component
"""

GRID_UPSERT = f"""
{_GRID_CTE}, everything AS (SELECT x, y FROM p UNION ALL SELECT x, y FROM ({sql.FEED}))
SELECT cell_i, cell_j, coalesce(a.size, 0) AS old_size, b.size AS new_size,
    a.status AS old_status, b.status AS new_status
FROM ({sql.classify_cells("everything", D, M)}) b LEFT JOIN cells a USING (cell_i, cell_j)
WHERE old_size != new_size OR old_status != new_status
"""
