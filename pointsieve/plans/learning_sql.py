"""DuckDB SQL equivalents of the queries in ``plans.learning``."""

from pointsieve.plans import common_sql as sql
from pointsieve.plans.settings import EXACT_SWEEP_DS, FINE_K, SWEEP_MS

POINT_LABELS = f"""
SELECT point_id, arg_max(is_noise, review_id) AS is_noise
FROM point_reviews SEMI JOIN ({sql.POINTS}) USING (point_id)
WHERE is_noise IS NOT NULL GROUP BY point_id
"""

KCENTER_NOVELTY_MODEL = f"""
WITH p AS ({sql.POINTS}), feed AS ({sql.FEED}),
centers AS MATERIALIZED ({sql.farthest_first("p", FINE_K)}), covered AS (
    SELECT center_rank, dist FROM ({sql.assigned("p", "centers")})
    QUALIFY 100 * count(*) OVER (PARTITION BY center_rank ORDER BY dist)
        >= 99 * count(*) OVER (PARTITION BY center_rank)
)
SELECT arrival_id, center_rank, dist, reach, dist > reach AS is_novel
FROM ({sql.assigned("feed", "centers")})
JOIN (SELECT center_rank, min(dist) AS reach FROM covered GROUP BY ALL) USING (center_rank)
"""

_CONFUSION_MATRICES = sql.union_all(
    f"""SELECT {d}::DOUBLE AS d, m,
        count(*) FILTER (n_neighbors < m AND is_noise) AS tp,
        count(*) FILTER (n_neighbors < m AND NOT is_noise) AS fp,
        count(*) FILTER (n_neighbors >= m AND is_noise) AS fn
    FROM unnest({list(SWEEP_MS)}) thresholds(m)
    LEFT JOIN (({sql.neighbors("p", d)}) JOIN verdicts USING (point_id)) ON true GROUP BY m"""
    for d in EXACT_SWEEP_DS
)

TUNE_OUTLIER_THRESHOLDS = f"""
WITH p AS ({sql.POINTS}), verdicts AS ({POINT_LABELS})
SELECT *, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
    row_number() OVER (ORDER BY f1 DESC, d, m) = 1 AS is_best
FROM ({_CONFUSION_MATRICES})
"""
