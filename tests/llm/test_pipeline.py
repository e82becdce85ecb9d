import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

import corpus_pipeline
from pointsieve.llm import queries
from tests.llm.corpora import make_docs
from tests.llm.test_quality_classifier import make_labels
from tests.support import collect_rows


def test_empty_input_produces_no_pieces(spark, tmp_path):
    make_docs(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    make_labels(spark, []).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_failed_run_resumes_unless_input_changed(spark, tmp_path, folder, monkeypatch):
    input_dir = str(tmp_path)
    calls = []
    failing_stages = {"second"}

    def make_stage(name):
        def apply(spark, docs, sf_dir):
            calls.append(name)
            suffix_expr = (
                "raise_error('stage failed')"
                if name in failing_stages
                else f"' {name}'"
            )
            return docs.selectExpr("doc_id", f"text || {suffix_expr} AS text")

        return name, apply

    def run_pipeline():
        calls.clear()
        return collect_rows(corpus_pipeline.run_resumable(spark, input_dir, folder))

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_stage("first"), make_stage("second")]
    )
    make_docs(spark, [(1, "a")]).write.parquet(f"{input_dir}/documents.parquet")
    make_labels(spark, []).write.parquet(f"{input_dir}/labels.parquet")
    with pytest.raises((PySparkException, Py4JJavaError), match="stage failed"):
        run_pipeline()
    failing_stages.clear()
    assert run_pipeline() == [(1, "a first second")] and calls == ["second"]
    assert run_pipeline() == [(1, "a first second")] and calls == []
    make_docs(spark, [(2, "b")]).write.parquet(
        f"{input_dir}/documents.parquet", "append"
    )
    assert run_pipeline() == [(1, "a first second"), (2, "b first second")]
