"""Lookup joins on keys that may be heavily skewed, such as a source, host or duplicate group.

Adaptive query execution does not reliably handle this skew. It skips a join if either side is
already partitioned by the key, as it is after an aggregation, or if a later step reuses the
partitioning.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointsieve.limits import BROADCAST_ROWS, GROUP_ROWS
from pointsieve.llm.frames import lookup_join
from pointsieve.scratch import SizedFrame, store

# Key frequencies are estimated from about this many sampled rows per salt bucket. The estimate only
# affects partitioning; every row takes part in the join.
_SAMPLES_PER_SALT = 32


def skew_aware_join(
    df: DataFrame,
    lookup: SizedFrame,
    keys: Sequence[str],
    how: str = "inner",
    census: DataFrame | None = None,
) -> DataFrame:
    """Join to a ``lookup`` with one row per key, broadcasting it if small and salting otherwise."""
    if lookup.rows <= BROADCAST_ROWS.of(df):
        return lookup_join(df, lookup, keys, how)
    return salted_look_up(df, lookup.frame, keys, how, census)


def salted_look_up(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    census: DataFrame | None = None,
) -> DataFrame:
    """Shuffle join to a ``lookup`` with one row per key, salting the hot keys.

    A row's salt is derived from its input partition ID. This also spreads null keys and exact
    duplicates, and a retried task sends its rows to the same partitions. Hot keys are detected in
    ``df``, or in ``census``, an optional DataFrame that has the same keys and is cheaper to scan.
    """
    dtypes = dict(df.dtypes)
    key_hash = F.xxhash64(*(F.col(name).try_cast(dtypes[name]) for name in keys)).alias(
        "_key"
    )
    hot_keys = _slices((df if census is None else census).select(key_hash))
    if not hot_keys.rows:
        return df.join(lookup.hint("merge"), list(keys), how)

    def add_salt(frame: DataFrame, salt_expr: str) -> DataFrame:
        with_salt_counts = lookup_join(
            frame.select("*", key_hash), hot_keys, ["_key"], "left"
        )
        return with_salt_counts.withColumn("_salt", F.expr(salt_expr)).drop(
            "_key", "_slices"
        )

    df = add_salt(df, "spark_partition_id() % coalesce(_slices, 1)")
    lookup = add_salt(lookup, "explode(sequence(0, coalesce(_slices, 1) - 1))")
    return df.join(lookup.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def null_safe_join(
    df: DataFrame, lookup: SizedFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run ``skew_aware_join`` with null-safe equality on the join keys."""
    struct_key = F.struct(*keys)
    keyed_lookup = SizedFrame(
        lookup.frame.withColumn("_group", struct_key).drop(*keys), lookup.rows
    )
    return skew_aware_join(
        df.withColumn("_group", struct_key), keyed_lookup, ["_group"], how
    ).drop("_group")


def _slices(keys_df: DataFrame) -> SizedFrame:
    """Estimate the number of salt buckets (``_slices``) for each ``_key`` that needs more than one.

    Only the most frequent keys are returned, up to the broadcast limit. With a limit of n, any
    omitted key has at most about 1/n of the rows, which is less than an average task processes.
    """
    rows_per_salt = GROUP_ROWS.of(keys_df)
    fraction = min(1.0, _SAMPLES_PER_SALT / rows_per_salt)
    max_salts = 4 * int(keys_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_keys = store(
        keys_df.sample(fraction=fraction, seed=0)
        .groupBy("_key")
        .agg(F.expr(f"ceil(count(*) / {fraction * rows_per_salt}D) AS needed"))
        .filter("needed > 1")
    )
    if hot_keys.rows > (limit := BROADCAST_ROWS.of(keys_df)):
        hot_keys = store(hot_keys.frame.orderBy(F.desc("needed"), "_key").limit(limit))
    return SizedFrame(
        hot_keys.frame.selectExpr(
            "_key", f"int(least(needed, {max_salts})) AS _slices"
        ),
        hot_keys.rows,
    )
