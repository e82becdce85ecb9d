"""Test physical plan properties that affect performance at scale."""

import pytest

from pointsieve.operators.frequency import frequent_items
from pointsieve.plans import clustering, distances, grid, outliers
from pointsieve.sources.tables import load_items


@pytest.fixture
def plan_of(capsys, small_tables):
    def explain(query, spark) -> str:
        query(spark, small_tables).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_classify_cells_prunes_columns_and_shuffles_twice(spark, plan_of):
    plan = plan_of(grid.classify_cells, spark)
    assert "ReadSchema: struct<x:double,y:double>" in plan
    assert "LessThanOrEqual(x,1.0E9)" in plan
    assert plan.count(") Exchange") == 2


@pytest.mark.parametrize(
    "query", [outliers.exact_outliers, distances.distance_self_join]
)
def test_distance_joins_are_equi_joins_without_python_udfs(
    either_spark, plan_of, query
):
    plan = plan_of(query, either_spark)
    assert "HashJoin" in plan or "SortMergeJoin" in plan
    assert not any(
        operator in plan for operator in ("Cartesian", "NestedLoop", "Python", "Arrow")
    )


def test_center_assignment_does_not_shuffle(spark, plan_of):
    plan = plan_of(clustering.nearest_center, spark)
    assert "Exchange" not in plan and plan.count(") ArrowEvalPython") == 1


def test_filtering_assigned_points_does_not_reevaluate_udf(spark, plan_of):
    def filter_assignments(session, data_dir):
        return clustering.nearest_center(session, data_dir).filter(
            "dist > 1 AND site_id > 0"
        )

    assert plan_of(filter_assignments, spark).count(") ArrowEvalPython") == 1


def test_top_k_query_avoids_global_sort(spark, plan_of):
    plan = plan_of(grid.smallest_cells, spark)
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_frequent_items_reuses_exchange(spark, plan_of):
    def execute_query(session, data_dir):
        result = frequent_items(load_items(session, data_dir), 0.01)
        result.collect()
        return result

    assert "ReusedExchange" in plan_of(execute_query, spark)
