"""DuckDB SQL equivalents of the queries in ``plans.items``."""

from pointsieve.plans import common_sql as sql
from pointsieve.plans.settings import GOAL, SWEEP_PHIS

_PHI = f"{GOAL.phi}::DOUBLE"

_ITEM_SHARES_CTE = f"""
WITH items AS ({sql.ITEMS}), shares AS (
    SELECT item, count(*) AS cnt, cnt / (SELECT count(*) FROM items) AS share
    FROM items GROUP BY item
)"""

_DAILY_ITEM_COUNTS = f"""
SELECT sent_at::DATE AS day, item, count(*) AS cnt,
    sum(cnt) OVER (PARTITION BY day)::BIGINT AS n_items
FROM ({sql.ITEMS}) GROUP BY day, item
"""

ITEM_COUNTS = f"{_ITEM_SHARES_CTE} SELECT item, cnt FROM shares"

ITEM_STATS = """
SELECT port, count(*) AS n_rows, count(*) - count(DISTINCT seq) AS n_replays,
    count(DISTINCT seq) FILTER (item IS NULL) AS n_null,
    count(DISTINCT seq) FILTER (item IS NOT NULL) AS n_items, count(DISTINCT item) AS n_distinct
FROM item_arrivals GROUP BY ROLLUP (port)
"""

FREQUENT_ITEMS = f"""
{_ITEM_SHARES_CTE}
SELECT *, row_number() OVER (ORDER BY item)::INTEGER AS rank FROM shares WHERE share >= {_PHI}
"""

FREQUENT_ITEMS_PER_PORT = f"""
{_ITEM_SHARES_CTE}, by_port AS (
    SELECT port, item, count(*) AS cnt, cnt / sum(cnt) OVER (PARTITION BY port) AS share
    FROM items GROUP BY port, item
)
SELECT a.*, if(b.share >= {_PHI}, '+', '-') AS flag,
    row_number() OVER (PARTITION BY port ORDER BY item)::INTEGER AS rank
FROM by_port a JOIN shares b USING (item) WHERE a.share >= {_PHI}
"""

RANKED_DAILY_ITEMS = f"""
SELECT *, row_number() OVER (PARTITION BY day ORDER BY item)::INTEGER AS rank
FROM ({_DAILY_ITEM_COUNTS}) WHERE cnt / n_items >= {_PHI}
"""

FREQUENT_ITEMS_SWEEP = f"""
{_ITEM_SHARES_CTE}
SELECT phi, (SELECT count(*) FROM items) AS n_items, count(item) AS n_frequent,
    coalesce(sum(cnt), 0)::BIGINT AS n_covered
FROM unnest({list(SWEEP_PHIS)}::DOUBLE[]) thresholds(phi) LEFT JOIN shares ON share >= phi
GROUP BY phi
"""

FREQUENT_ITEM_CHANGES = f"""
WITH daily AS ({_DAILY_ITEM_COUNTS}), lengths AS (SELECT DISTINCT day, n_items AS n FROM daily), paired AS (
    SELECT coalesce(a.day, b.day + 1) AS day, coalesce(a.item, b.item) AS item,
        coalesce(a.cnt, 0) AS cnt, coalesce(b.cnt, 0) AS previous_cnt
    FROM daily a FULL JOIN daily b ON a.day = b.day + 1 AND a.item = b.item
)
SELECT p.day, item, if(cnt / today.n >= {_PHI}, 'entered', 'left') AS change, cnt, previous_cnt
FROM paired p JOIN lengths today ON today.day = p.day JOIN lengths eve ON eve.day = p.day - 1
WHERE (cnt / today.n >= {_PHI}) != (previous_cnt / eve.n >= {_PHI})
"""

BATCH_PROGRESS = f"""
SELECT batch_id, count(*) AS batch_size, count(DISTINCT item) FILTER (is_debut) AS n_new,
    sum(batch_size) OVER (ORDER BY batch_id)::BIGINT AS stream_length,
    sum(n_new) OVER (ORDER BY batch_id)::BIGINT AS histogram_size
FROM (SELECT *, batch_id = min(batch_id) OVER (PARTITION BY item) AS is_debut FROM ({sql.ITEMS}))
GROUP BY batch_id
"""
