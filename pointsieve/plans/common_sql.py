"""Shared DuckDB SQL fragments and builders for the reference queries."""


def select_valid_points(table: str) -> str:
    """Build a query for the distinct rows of ``table`` with valid coordinates."""
    # Parquet statistics exclude NaN, so DuckDB may treat the range check alone as always true.
    valid_condition = "isfinite(x) AND isfinite(y) AND abs(x) <= 1e9 AND abs(y) <= 1e9"
    return f"SELECT DISTINCT * FROM {table} WHERE {valid_condition}"


POINTS = select_valid_points("points")
SITES = select_valid_points("sites")
FEED = f"SELECT *, arrival_id AS point_id FROM ({select_valid_points('point_feed')})"
ITEMS = "SELECT DISTINCT * FROM item_arrivals WHERE item IS NOT NULL"


def _parse_double(field_index: int) -> str:
    text = f"trim(split_part(line, ',', {field_index}), ' ' || chr(9))"
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast({text} AS DOUBLE) END"


POINT_LINES = f"""
SELECT *, coalesce(abs(x) <= 1e9 AND abs(y) <= 1e9, false) AS is_point
FROM (SELECT *, {_parse_double(1)} AS x, {_parse_double(2)} AS y FROM point_lines)
"""
LINE_POINTS = (
    f"SELECT line_id AS point_id, file_name, x, y FROM ({POINT_LINES}) WHERE is_point"
)

ITEM_LINES = """
SELECT *, CASE WHEN is_integer THEN try_cast(text AS BIGINT) END AS item
FROM (
    SELECT DISTINCT *, trim(line, ' ' || chr(9)) AS text,
        regexp_full_match(text, '[+-]?[0-9]+') AS is_integer
    FROM item_lines
)
"""
LINE_ITEMS = f"SELECT seq, batch_id, item FROM ({ITEM_LINES}) WHERE item IS NOT NULL"

DISTANCE = "sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y))"


def within_distance(d: float) -> str:
    """Build a join condition matching rows ``a`` and ``b`` within distance ``d``.

    The loose range predicate on ``x`` only speeds up the join.
    """
    return f"b.x BETWEEN a.x - {2 * d} AND a.x + {2 * d} AND {DISTANCE} <= {d}::DOUBLE"


def neighbors(points: str, d: float, join_condition: str = "true") -> str:
    """Build a query that adds an ``n_neighbors`` column to ``points``."""
    return f"""
    SELECT a.*, count(*) - 1 AS n_neighbors
    FROM {points} a JOIN {points} b ON {within_distance(d)} AND {join_condition}
    GROUP BY ALL
    """


def assign_cells(points: str, d: float | str) -> str:
    """Build a query that adds grid cell indices to ``points``."""
    cell_side = f"({d}::DOUBLE / sqrt(8))"
    return f"""
    SELECT *, floor(x / {cell_side})::BIGINT AS cell_i, floor(y / {cell_side})::BIGINT AS cell_j
    FROM {points}
    """


def cells_within(max_offset: int) -> str:
    """Build a condition that cells ``a`` and ``b`` are at most ``max_offset`` apart on both axes."""
    return f"abs(a.cell_i - b.cell_i) <= {max_offset} AND abs(a.cell_j - b.cell_j) <= {max_offset}"


def classify_cells(
    points: str, d: float | str, m: int | str, group_key: str = "0"
) -> str:
    """Build a query for each cell's size, neighborhood counts and status, per ``group_key``."""
    return f"""
    WITH sizes AS (
        SELECT {group_key} AS part, cell_i, cell_j, count(*) AS size
        FROM ({assign_cells(points, d)}) GROUP BY ALL
    ), blocks AS (
        SELECT a.*, sum(b.size) FILTER ({cells_within(1)})::BIGINT AS n3, sum(b.size)::BIGINT AS n7
        FROM sizes a JOIN sizes b ON a.part IS NOT DISTINCT FROM b.part AND {cells_within(3)}
        GROUP BY ALL
    )
    SELECT *, CASE WHEN n7 <= {m} THEN 'sure' WHEN n3 <= {m} THEN 'uncertain' ELSE 'inlier' END
        AS status
    FROM blocks
    """


N_POINTS = "coalesce(sum(size), 0)::BIGINT AS n_points"
GRID_COUNTS = """
    coalesce(sum(size) FILTER (status = 'sure'), 0)::BIGINT AS n_sure,
    coalesce(sum(size) FILTER (status = 'uncertain'), 0)::BIGINT AS n_uncertain
"""


def farthest_first(
    points: str,
    k: int | str,
    group_key: str = "0",
    target: str = "0",
    gap: str = "NULL",
) -> str:
    """Build a query for sequential farthest-first traversal per ``group_key``.

    Each center is returned with the radius after adding it. The traversal stops at ``k`` centers
    or when the radius reaches ``target``. ``gap`` is the distance to the nearest existing center.
    """
    return f"""
    WITH RECURSIVE walk AS (
        SELECT {group_key} AS part, 1 AS center_rank, point_id, x, y,
            coalesce({gap}, 'inf'::DOUBLE) AS gap
        FROM {points}
        UNION ALL
        SELECT part, center_rank + 1, point_id, x, y, least(gap, sqrt(dx * dx + dy * dy))
        FROM (
            SELECT *, x - first_value(x) OVER w AS dx, y - first_value(y) OVER w AS dy,
                first_value(gap) OVER w AS widest
            FROM walk WINDOW w AS (PARTITION BY part ORDER BY gap DESC, point_id)
        )
        WHERE center_rank <= {k} AND widest > {target}
    ), farthest AS (
        SELECT * FROM walk
        QUALIFY row_number() OVER (PARTITION BY part, center_rank ORDER BY gap DESC, point_id) = 1
    ), reached AS (
        SELECT * EXCLUDE (gap), lead(gap) OVER (PARTITION BY part ORDER BY center_rank) AS radius
        FROM farthest
    )
    SELECT * FROM reached WHERE radius IS NOT NULL
    """


def shard(shards: int | str) -> str:
    """Build an expression for the shard id: the non-negative ``point_id`` modulo ``shards``."""
    return f"((point_id % {shards} + {shards}) % {shards})::INTEGER"


def coreset_centers(points: str, k: int, shards: int) -> str:
    """Build a query that runs farthest-first on each shard, then on the combined shard centers."""
    return farthest_first(f"({farthest_first(points, k, shard(shards))})", k)


def assigned(points: str, centers: str, label_col: str = "center_rank") -> str:
    """Build a query that adds the nearest center's ``label_col`` and ``dist`` to ``points``."""
    return f"""
    SELECT a.*, b.{label_col}, {DISTANCE} AS dist FROM {points} a LEFT JOIN {centers} b ON true
    QUALIFY row_number() OVER (PARTITION BY a.point_id ORDER BY dist, b.{label_col}) = 1
    """


def connected_components(edges: str) -> str:
    """Build a query that labels each ``node`` with its connected ``component``.

    ``edges`` must be a symmetric, reflexive relation ``(node, other)``.
    """
    return f"""
    WITH RECURSIVE lowest(node, component) USING KEY (node) AS (
        SELECT node, min(other) FROM {edges} GROUP BY node
        UNION ALL
        SELECT l.node, min(changed.component)
        FROM lowest changed JOIN {edges} l ON l.other = changed.node
        JOIN recurring.lowest known ON known.node = l.node
        WHERE changed.component < known.component
        GROUP BY l.node
    )
    SELECT * FROM lowest
    """


def union_all(queries) -> str:
    """Combine the queries with ``UNION ALL``."""
    return " UNION ALL ".join(f"({query})" for query in queries)
