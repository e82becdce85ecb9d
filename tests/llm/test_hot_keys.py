import pytest
from pyspark.sql import functions as F

from pointsieve import limits
from pointsieve.llm.frames import lookup_join, checkpoint_and_count
from pointsieve.llm.hot_keys import null_safe_join, skew_aware_join, salted_look_up
from tests.support import collect_rows

ROWS = 6000


@pytest.fixture(scope="module")
def wide_spark(spark):
    """A session with many shuffle partitions, low row limits and adaptive execution disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", 24)
    session.conf.set(limits.BROADCAST_ROWS.key, 5)
    session.conf.set(limits.GROUP_ROWS.key, 48)
    return session


def make_skewed_df(spark, other_keys=1000):
    """Create a DataFrame in which a third of the rows have key 7 and a third have a null key."""
    key_expr = f"CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % {other_keys} END AS key"
    return spark.range(ROWS, numPartitions=12).selectExpr(
        "id", key_expr, "map('id', id) AS extra"
    )


def make_odd_key_lookup(spark, key_type="long"):
    return checkpoint_and_count(
        spark.range(1, 1000, 2).selectExpr(
            f"CAST(id AS {key_type}) AS key", "-id AS value"
        )
    )


def max_partition_size(df):
    return max(
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_join_matches_plain_join(wide_spark, how):
    # The number of hot keys exceeds the broadcast limit, and the join key types differ.
    skewed_df = make_skewed_df(wide_spark, other_keys=10)
    lookup = make_odd_key_lookup(wide_spark, "int")
    actual = skew_aware_join(skewed_df, lookup, ["key"], how)
    expected = skewed_df.join(lookup.frame, "key", how)
    assert actual.columns == expected.columns
    columns = expected.drop("extra").columns
    assert collect_rows(actual, *columns) == collect_rows(expected, *columns)


def test_hot_key_is_split_across_partitions_even_with_duplicate_rows(wide_spark):
    skewed_df = make_skewed_df(wide_spark).select("key")
    lookup = make_odd_key_lookup(wide_spark)
    assert (
        max_partition_size(lookup_join(skewed_df, lookup, ["key"], "left")) >= ROWS / 3
    )
    assert (
        max_partition_size(skew_aware_join(skewed_df, lookup, ["key"], "left"))
        < ROWS / 6
    )


def test_salted_join_with_per_key_counts_splits_hot_key(wide_spark):
    skewed_df = make_skewed_df(wide_spark)
    joined_df = salted_look_up(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert (
        joined_df.count() == 2 * ROWS / 3 and max_partition_size(joined_df) < ROWS / 6
    )


def test_null_safe_join_matches_hot_null_key(wide_spark):
    skewed_df = make_skewed_df(wide_spark)
    joined_df = null_safe_join(
        skewed_df,
        checkpoint_and_count(skewed_df.groupBy("key").count()),
        ["key"],
        "inner",
    )
    assert joined_df.count() == ROWS and max_partition_size(joined_df) < ROWS / 6
    assert collect_rows(
        joined_df.filter("key IS NULL").select("count").distinct(), "count"
    ) == [(ROWS / 3,)]


def test_empty_input(wide_spark):
    assert skew_aware_join(
        make_skewed_df(wide_spark).limit(0), make_odd_key_lookup(wide_spark), ["key"]
    ).isEmpty()
