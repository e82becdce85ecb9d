"""Equi-joins that handle data skew, where a few keys account for most of the rows.

Throughout this module, ``keys`` are regular join keys and ``by`` are additional null-safe join
keys (null matches null).
"""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from pointsieve.limits import BROADCAST_ROWS, GROUP_ROWS, INLINE_ROWS
from pointsieve.scratch import SizedFrame, materialize, materialize_sized

# Key sizes are estimated by sampling about this many rows per full group. The estimate only
# affects partitioning; every row takes part in the join.
_WITNESSES_PER_GROUP = 32


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def collect_if_small(df: DataFrame) -> list[Row] | None:
    """Collect ``df`` if it is small enough to inline in a query plan, otherwise return None."""
    limit = INLINE_ROWS.of(df)
    rows = df.take(limit + 1)
    return rows if len(rows) <= limit else None


def sized_join(
    rows: DataFrame,
    side: SizedFrame,
    keys: Sequence[str],
    how: str = "inner",
    by: Sequence[str] = (),
    side_is_even: bool = False,
) -> DataFrame:
    """Use a broadcast join if ``side`` is small enough, and a salted shuffle join otherwise.

    Set ``side_is_even`` if ``side`` is known to have no hot keys, to skip skew detection on it.
    """
    if side.rows <= BROADCAST_ROWS.of(rows):
        return _join_with_groups(rows, F.broadcast(side.frame), keys, how, by)
    return salted_join(rows, side.frame, keys, how, by, side_is_even)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    by: Sequence[str] = (),
    right_is_even: bool = False,
) -> DataFrame:
    """Run a shuffle join that salts hot keys to distribute them across tasks.

    The salt is a hash of all columns, so the rows of a hot key must not be exact duplicates. Each
    left salt bucket is joined with each right salt bucket exactly once. Only inner joins salt the
    right side, because left, semi and anti joins need all matches of a row in the same task. Rows
    with other keys are not replicated.
    """
    should_salt_right = how == "inner" and not right_is_even
    hot_keys = _find_hot_keys(
        left, right if should_salt_right else right.limit(0), [*keys, *by]
    )
    if not hot_keys.rows:
        return _join_with_groups(left, right.hint("merge"), keys, how, by)

    add_salt_counts = _build_salt_count_lookup(hot_keys, keys, by)

    def add_salt(side: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        return add_salt_counts(side).select(
            *side.columns,
            F.pmod(
                F.xxhash64(*side.columns), F.expr(f"coalesce({salt_col}_slices, 1L)")
            ).alias(salt_col),
            F.expr(
                f"explode(sequence(0L, coalesce({other_salt_col}_slices, 1L) - 1)) AS {other_salt_col}"
            ),
        )

    left = add_salt(left, "_left", "_right")
    right = add_salt(right, "_right", "_left")
    joined = _join_with_groups(
        left, right.hint("merge"), [*keys, "_left", "_right"], how, by
    )
    return joined.drop("_left", "_right")


def _find_hot_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> SizedFrame:
    """Return the keys with too many rows on either side, with each side's salt bucket count."""
    group_rows = GROUP_ROWS.of(left)
    fraction = min(1.0, _WITNESSES_PER_GROUP / group_rows)
    max_salt_count = 4 * int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def build_salt_count_sql(side_predicate: str) -> str:
        required_count = f"ceil(count_if({side_predicate}) / {fraction * group_rows}D)"
        return f"least(greatest({required_count}, 1L), {max_salt_count}L)"

    tagged_keys = left.selectExpr(*keys, "true AS is_left").union(
        right.selectExpr(*keys, "false")
    )
    return materialize_sized(
        tagged_keys.sample(fraction=fraction, seed=0)
        .groupBy(*keys)
        .agg(
            F.expr("(count_if(is_left) + 1D) * (count_if(NOT is_left) + 1D) AS _pairs"),
            F.expr(f"{build_salt_count_sql('is_left')} AS _left_slices"),
            F.expr(f"{build_salt_count_sql('NOT is_left')} AS _right_slices"),
        )
        .filter("_left_slices > 1 OR _right_slices > 1")
    )


def _build_salt_count_lookup(
    hot_keys: SizedFrame, keys: Sequence[str], by: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that adds salt bucket counts to rows, for any number of ``hot_keys``.

    The keys with the most estimated join pairs are broadcast. Any beyond the broadcast limit are
    looked up with a shuffle join, in which the rows of the broadcast keys are salted to avoid skew.
    """
    limit = BROADCAST_ROWS.of(hot_keys.frame)
    if hot_keys.rows <= limit:
        return lambda rows: _join_with_groups(
            rows, F.broadcast(hot_keys.frame), keys, "left", by
        )
    salt_counts = F.struct("_left_slices", "_right_slices")
    broadcast_lookup = hot_keys.frame.orderBy(F.desc("_pairs")).limit(limit)
    broadcast_lookup = materialize(
        broadcast_lookup.select(*keys, *by, salt_counts.alias("_worst"))
    )
    shuffle_lookup = hot_keys.frame.select(
        *keys, *by, F.lit(0).alias("_scatter"), salt_counts.alias("_rest")
    )

    def add_salt_counts(rows: DataFrame) -> DataFrame:
        salt = F.when(F.isnull("_worst"), 0).otherwise(F.hash(*rows.columns))
        salted = _join_with_groups(
            rows, F.broadcast(broadcast_lookup), keys, "left", by
        ).withColumn("_scatter", salt)
        joined = _join_with_groups(
            salted, shuffle_lookup.hint("merge"), [*keys, "_scatter"], "left", by
        )
        return joined.withColumn("_counts", F.coalesce("_worst", "_rest")).select(
            "*", "_counts.*"
        )

    return add_salt_counts


def _join_with_groups(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, by: Sequence[str]
) -> DataFrame:
    if not any(left.schema[name].nullable for name in by):
        return left.join(right, [*keys, *by], how)
    # Struct equality treats null fields as equal, which makes the join null-safe.
    group_key = F.struct(*by)
    left, right = left.withColumn("_group", group_key), right.withColumn(
        "_group", group_key
    ).drop(*by)
    return left.join(right, [*keys, "_group"], how).drop("_group")
