"""Check the corpus operators' physical plans for properties that matter at scale."""

import pytest

from pointsieve.llm import queries
from pointsieve.llm.frames import lookup_join, checkpoint_and_count


@pytest.fixture
def plans_of(spark, small_tables, monkeypatch, capsys):
    """Return a function that captures a query's final, checkpoint, write and collect plans."""
    df_class = type(spark.range(0))

    def with_explain(action):
        return lambda self: self.explain() or action(self)

    for name in ("checkpoint", "collect"):
        monkeypatch.setattr(df_class, name, with_explain(getattr(df_class, name)))
    monkeypatch.setattr(df_class, "write", property(with_explain(df_class.write.fget)))

    def capture_plans(query) -> str:
        query(spark, small_tables).explain()
        return capsys.readouterr().out

    return capture_plans


@pytest.mark.parametrize(
    "query", [queries.quality_verdicts, queries.source_mix, queries.personal_data_spans]
)
def test_sql_only_operators_use_no_python_udfs(plans_of, query):
    plans = plans_of(query)
    assert not any(keyword in plans for keyword in ("Python", "Pandas", "Arrow"))
    assert "Cartesian" not in plans and "NestedLoop" not in plans


@pytest.mark.parametrize(
    "query",
    [queries.near_duplicates, queries.similar_embeddings, queries.repeated_passages],
)
def test_deduplication_uses_equi_joins(plans_of, query):
    plans = plans_of(query)
    assert "Cartesian" not in plans and "NestedLoop" not in plans


@pytest.mark.parametrize("query", [queries.document_tokens, queries.packed_pieces])
def test_tokenization_runs_once_with_column_pruning(plans_of, query):
    plans = plans_of(query)
    assert plans.count("ArrowEvalPython") == 1
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plans


def test_broadcasts_only_small_tables_and_restores_config(tight_spark, capsys):
    original_max_bytes = tight_spark.conf.get(
        "spark.sql.execution.arrow.maxBytesPerBatch"
    )
    for size, expected_join in ((10, "BroadcastHashJoin"), (11, "SortMergeJoin")):
        lookup_join(
            tight_spark.range(100),
            checkpoint_and_count(tight_spark.range(size)),
            ["id"],
        ).explain()
        assert expected_join in capsys.readouterr().out
    assert (
        tight_spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
        == original_max_bytes
    )
