"""Exact item frequencies of a stored stream.

All operators start from a grouped count. Map-side aggregation reduces each item to one row per
task, even if that item makes up most of the stream.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointsieve.functions.geometry import operand
from pointsieve.operators.joins import sized_join, union_all
from pointsieve.operators.ordering import top_rows, top_rows_per_group
from pointsieve.parameters import require_fraction
from pointsieve.scratch import SizedFrame, materialize, materialize_sized

# A sketch has 2**_SKETCH_BITS registers, for a standard error of 0.8%.
_SKETCH_BITS = 14


def deduplicate_arrivals(arrivals: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct ``seq``, ``item`` and extra ``columns`` of rows with a non-null item."""
    return (
        arrivals.filter("item IS NOT NULL").select("seq", "item", *columns).distinct()
    )


def is_frequent(count: str, length: str | int, phi: float) -> str:
    """Return the SQL predicate shared by all frequency checks.

    Uses division because of floating-point rounding: 7/100 >= 0.07, but 7 < 0.07 * 100.
    """
    require_fraction("phi", phi)
    return f"try_divide({count}, {length}) >= {operand(phi)}"


def max_frequent_item_count(phi: float) -> int:
    """Return an upper bound on the number of items with a share of at least ``phi``."""
    require_fraction("phi", phi)
    return math.floor(1 / phi) + 1


def item_counts(items: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the histogram of ``cnt`` per ``item``. Also supports streaming DataFrames."""
    return items.groupBy(*by, "item").agg(F.expr("count(*) AS cnt"))


def add_item_counts(counts: DataFrame) -> DataFrame:
    """Merge a union of histograms by summing the counts per item."""
    return counts.groupBy("item").agg(F.expr("sum(cnt) AS cnt"))


def add_item_rank(report: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add ``rank``, the row number within each group of a frequent-item report, ordered by item."""
    return report.selectExpr(
        "*", f"row_number() OVER (PARTITION BY {', '.join(by)} ORDER BY item) AS rank"
    )


def frequent_items(items: DataFrame, phi: float) -> DataFrame:
    """Return ``item``, ``cnt``, ``share`` and ``rank`` for items with a share >= ``phi``."""
    frequent = _with_total_count(item_counts(items)).filter(
        is_frequent("cnt", "n_items", phi)
    )
    return top_rows(frequent, ["item"], max_frequent_item_count(phi)).selectExpr(
        "item", "cnt", "cnt / n_items AS share", "rank"
    )


def filter_frequent_per_group(
    counts: DataFrame, by: Sequence[str], phi: float
) -> DataFrame:
    """Filter grouped histograms to their frequent items and add the group total as ``n_items``."""
    return top_items_per_group(counts, by, max_frequent_item_count(phi)).filter(
        is_frequent("cnt", "n_items", phi)
    )


def top_items_per_group(counts: DataFrame, by: Sequence[str], limit: int) -> DataFrame:
    """Return the top ``limit`` items of each grouped histogram, with its total as ``n_items``.

    Each group is reduced to its top items and one total row before the window combines them.
    """
    top_items = top_rows_per_group(counts, by, [F.desc("cnt"), "item"], limit).drop(
        "rank"
    )
    group_totals = counts.groupBy(*by).agg(F.expr("sum(cnt) AS n_items"))
    return (
        union_all([top_items, group_totals])
        .withColumn(
            "n_items", F.expr(f"max(n_items) OVER (PARTITION BY {', '.join(by)})")
        )
        .filter("cnt IS NOT NULL")
    )


def frequent_items_per_group(
    items: DataFrame, by: Sequence[str], phi: float
) -> DataFrame:
    """Return each group's frequent items; ``flag`` is ``+`` for those also frequent globally."""
    counts = materialize(item_counts(items, by))
    globally_frequent = (
        _with_total_count(add_item_counts(counts))
        .filter(is_frequent("cnt", "n_items", phi))
        .selectExpr("item", "'+' AS flag")
    )
    flagged = sized_join(
        filter_frequent_per_group(counts, by, phi),
        SizedFrame(globally_frequent, max_frequent_item_count(phi)),
        ["item"],
        "left",
    ).selectExpr(
        *by, "item", "cnt", "cnt / n_items AS share", "coalesce(flag, '-') AS flag"
    )
    return add_item_rank(flagged, by)


def frequent_items_sweep(items: DataFrame, phis: Sequence[float]) -> DataFrame:
    """Return ``n_items``, ``n_frequent`` and ``n_covered`` for each ``phi``.

    ``n_covered`` is the total number of occurrences of the frequent items.
    """

    def build_totals_sql(phi: float) -> str:
        predicate = is_frequent("cnt", "n_items", phi)
        return (
            f"struct({operand(phi)} AS phi, coalesce(sum(cnt), 0) AS n_items,"
            f" count_if({predicate}) AS n_frequent,"
            f" coalesce(sum(if({predicate}, cnt, 0)), 0) AS n_covered)"
        )

    counts = _with_total_count(item_counts(items))
    return counts.selectExpr(
        f"array({', '.join(map(build_totals_sql, phis))}) AS totals"
    ).selectExpr("inline(totals)")


def frequent_item_changes(items: DataFrame, phi: float) -> DataFrame:
    """Return the items that ``entered`` or ``left`` the frequent set between consecutive days.

    ``items`` must have a date column ``day``. Days are only compared if both have rows.
    """
    # Each row contributes to its own day's count and to the next day's previous count.
    contributions_sql = "array(struct(day, 1L AS cnt, 0L AS old), struct(day + 1 AS day, 0L AS cnt, 1L AS old))"
    daily_counts = materialize(
        items.filter("day IS NOT NULL")
        .selectExpr("item", f"inline({contributions_sql})")
        .groupBy("day", "item")
        .agg(F.expr("sum(cnt) AS cnt"), F.expr("sum(old) AS previous_cnt"))
    )
    daily_totals = materialize_sized(
        daily_counts.groupBy("day")
        .agg(F.expr("sum(cnt) AS n_now"), F.expr("sum(previous_cnt) AS n_before"))
        .filter("n_now > 0 AND n_before > 0")
    )
    frequent_now = is_frequent("cnt", "n_now", phi)
    frequent_before = is_frequent("previous_cnt", "n_before", phi)
    return (
        sized_join(daily_counts, daily_totals, ["day"])
        .filter(f"({frequent_now}) != ({frequent_before})")
        .selectExpr(
            "day",
            "item",
            f"if({frequent_now}, 'entered', 'left') AS change",
            "cnt",
            "previous_cnt",
        )
    )


def batch_progress(items: DataFrame) -> DataFrame:
    """Return the size and number of new items per ``batch_id``, with running totals of both."""
    counts = item_counts(items, ["batch_id"])
    sizes = counts.selectExpr("batch_id", "cnt", "0 AS is_first")
    first_seen = counts.groupBy("item").agg(F.expr("min(batch_id) AS batch_id"))
    return (
        sizes.union(first_seen.selectExpr("batch_id", "0", "1"))
        .groupBy("batch_id")
        .agg(F.expr("sum(cnt) AS batch_size"), F.expr("sum(is_first) AS n_new"))
        # The unpartitioned windows only process one row per batch.
        .selectExpr(
            "*",
            "sum(batch_size) OVER (ORDER BY batch_id) AS stream_length",
            "sum(n_new) OVER (ORDER BY batch_id) AS histogram_size",
        )
    )


def item_stats(arrivals: DataFrame, group_col: str) -> DataFrame:
    """Break down raw row counts by ``group_col``, plus a grand total row where it is null.

    ``n_rows`` is the sum of ``n_replays``, ``n_null`` and ``n_items``; ``n_distinct`` is exact.
    """
    per_item = (
        arrivals.groupBy("seq", group_col, "item")
        .agg(F.expr("count(*) AS copies"))
        .groupingSets([[group_col, "item"], ["item"]], group_col, "item")
        .agg(F.expr("sum(copies) AS copies"), F.expr("count(*) AS cnt"))
    )
    empty_total = arrivals.sparkSession.range(1).selectExpr("0L AS copies", "0L AS cnt")
    return (
        union_all([per_item, empty_total])
        .groupBy(group_col)
        .agg(
            F.expr("sum(copies) AS n_rows"),
            F.expr("sum(copies - cnt) AS n_replays"),
            F.expr("sum(if(item IS NULL, cnt, 0)) AS n_null"),
            F.expr("sum(if(item IS NULL, 0, cnt)) AS n_items"),
            F.expr("count(item) AS n_distinct"),
        )
    )


def summarize_group_contributions(items: DataFrame, group_col: str) -> DataFrame:
    """Return ``n_items``, ``n_distinct`` and ``last_seq`` per ``group_col``."""
    return items.groupBy(group_col).agg(
        F.expr("count(*) AS n_items"),
        F.expr("count(DISTINCT item) AS n_distinct"),
        F.expr("max(seq) AS last_seq"),
    )


def approx_distinct_items(arrivals: DataFrame, group_col: str) -> DataFrame:
    """Return ``est_distinct`` items per ``group_col``, plus a grand total row where it is null.

    HyperLogLog sketches have a fixed size and ignore duplicates, so replays need no deduplication
    and only sketches are shuffled. The total is computed by merging the per-group sketches.
    """
    sketches = arrivals.groupBy(group_col).agg(
        F.hll_sketch_agg("item", _SKETCH_BITS).alias("sketch")
    )
    total = sketches.selectExpr("hll_union_agg(sketch) AS sketch")
    return union_all([sketches, total]).selectExpr(
        group_col, "hll_sketch_estimate(sketch) AS est_distinct"
    )


def _with_total_count(counts: DataFrame) -> DataFrame:
    return counts.withColumn("n_items", counts.selectExpr("sum(cnt)").scalar())
