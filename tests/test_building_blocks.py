"""Tests for shared operator primitives: joins, ranking, connected components and checkpoints."""

from types import SimpleNamespace

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from pointsieve import scratch
from pointsieve.operators import ordering
from pointsieve.operators.components import connected_components
from pointsieve.operators.joins import salted_join
from pointsieve.operators.outliers import exact_outliers
from tests.support import collect_column, make_frame, make_points, collect_rows


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(tight_spark, how):
    left = make_frame(
        tight_spark, key=[None] * 150 + [1] * 150 + list(range(100)), a=range(400)
    )
    right = make_frame(
        tight_spark, key=[None] * 110 + list(range(0, 100, 2)), b=range(160)
    )
    expected_df = left.join(
        right.toDF("other", "b"), F.expr("key <=> other"), how
    ).drop("other")
    assert collect_rows(salted_join(left, right, [], how, by=["key"])) == collect_rows(
        expected_df
    )


def test_salted_join_handles_more_hot_keys_than_broadcast_limit(tight_spark):
    left = tight_spark.range(3000).selectExpr("id AS a", "id % 25 AS key")
    right = tight_spark.range(100).selectExpr("id AS b", "id % 50 AS key")
    assert collect_rows(salted_join(left, right, ["key"])) == collect_rows(
        left.join(right, "key")
    )


def test_salted_join_spreads_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 8)
    skewed_df = session.range(200_000).selectExpr("id", "if(id < 190000, 0, id) AS key")
    joined_df = salted_join(skewed_df, session.range(200_000).toDF("key"), ["key"])
    partition_sizes = collect_column(
        joined_df.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert sum(partition_sizes) == 200_000 and max(partition_sizes) < 60_000


def test_global_row_numbers_have_no_gaps(either_spark):
    values = np.random.default_rng(9).permutation(500) * 7
    numbered_df = ordering.add_global_row_number(
        make_frame(either_spark, value=values), ["value"]
    )
    assert collect_column(numbered_df, "position", "value") == list(range(1, 501))


def test_global_row_numbers_continue_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    numbered_df = ordering.add_global_row_number(session.range(500), [F.desc("id")])
    assert collect_column(numbered_df, "position", "id") == list(range(500, 0, -1))


def test_selected_rows_are_ranked_within_interleaved_groups(either_spark):
    keys = [-(2**63), *range(-70, 70), *range(2**20 - 5, 2**20 + 5), 2**63 - 1]
    groups = [(None, "a", "b")[key * key % 7 % 3] for key in keys]
    df = make_frame(either_spark, key=keys, part=groups)
    selected = scratch.SizedFrame(df.filter("key % 5 != 0").select("key"), len(keys))
    expected_ranks = [
        (key, g, groups[: n + 1].count(g))
        for n, (key, g) in enumerate(zip(keys, groups))
    ]
    ranked_df = ordering.rank_selected_rows(df, selected, "part", "key", "rank")
    assert collect_rows(ranked_df) == [row for row in expected_ranks if row[0] % 5]


def test_exact_percentile_uses_nearest_rank(spark):
    sizes = [1, 99, 100, 101, 200]
    values = [value for size in sizes for value in range(1, size + 1)]
    df = make_frame(
        spark, size=np.repeat(sizes, sizes), value=values, id=range(len(values))
    )
    result = ordering.exact_percentile(
        df.toDF("part", "value", "id"), "part", "value", 99, "id"
    )
    assert collect_column(result, "value", "part") == [1, 99, 99, 100, 198]


def test_top_rows_per_group_ranks_large_limits_in_two_stages(spark):
    df = spark.range(5000).selectExpr("id", "id % 2 AS parity")
    top_df = ordering.top_rows_per_group(df, ["parity"], ["id"], 1500)
    assert collect_rows(top_df, "id", "rank") == [
        (row, row // 2 + 1) for row in range(3000)
    ]


def test_connected_components_of_long_chains_across_spatial_partitions(tight_spark):
    # Coordinates are independent of the chains, so nodes appear in several spatial partitions.
    rng = np.random.default_rng(10)
    chains = rng.permutation(1200).reshape(4, 300) - 600
    x, y = rng.normal(size=(2, 4 * 299))
    src = chains[:, 1:].ravel()
    dst = chains[:, :-1].ravel()
    components = connected_components(
        make_frame(tight_spark, node=src, other=dst, x=x, y=y)
    )
    assert collect_rows(components) == sorted(
        (n, chain.min()) for chain in chains for n in chain
    )


def test_scratch_paths_are_unique_and_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(scratch.CHECKPOINT_DIR_KEY)
    assert checkpoint_dir in scratch.new_scratch_path(spark, "trial")
    assert scratch.new_scratch_path(spark, "trial") != scratch.new_scratch_path(
        spark, "trial"
    )


def test_checkpoint_dir_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_task_retries_do_not_change_counts_or_results(spark):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is lost")

    points = make_points(spark, np.random.default_rng(14).normal(size=(200, 2)))
    flaky_df = points.mapInArrow(fail_at_end_of_first_attempt, points.schema)
    assert scratch.materialize_sized(flaky_df).rows == 200
    assert collect_rows(exact_outliers(flaky_df, 0.3, 4)) == collect_rows(
        exact_outliers(points, 0.3, 4)
    )
