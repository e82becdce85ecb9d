"""Check the deduplication and collocation queries against brute-force SQL."""

import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pointsieve.llm import queries, queries_sql
from tests.llm.corpora import EDGE_CASE_ROWS, prose
from tests.support import assert_same_table, run_sql


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory):
    """Write a corpus with invalid and very short values, duplicates and transitive matches."""
    data_dir = tmp_path_factory.mktemp("odd-corpus")
    words = prose(1, 140).split()
    texts = [text for _, text in EDGE_CASE_ROWS] + [
        "ONE",
        "é" * 150 + "a",
        "É b",
        "é B",
    ]
    texts += ["New York\tCity; new\x0byork É city. " * 10, "la " * 13]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 40, 8)]
    vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0] * 3,
    ] * 2
    vectors += [
        [math.cos(0.3 * step), math.sin(0.3 * step)] for step in (3, 1, 2, 0, 0, 9)
    ]
    labels = [label for label in (1, 2, None) for _ in vectors]
    tables = {
        "documents": {
            "doc_id": range(len(texts)),
            "text": texts,
            "lang": ["xx"] * len(texts),
        },
        "embeddings": {
            "vec_id": range(len(labels)),
            "embedding": 3 * vectors,
            "label": labels,
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("tables", ["small_tables", "odd_corpus"])
@pytest.mark.parametrize(
    "name",
    ["similar_embeddings", "repeated_passages", "near_duplicates", "collocations"],
)
def test_query_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    result = getattr(queries, name)(spark, data_dir)
    assert_same_table(
        result.toArrow(), run_sql(data_dir, getattr(queries_sql, name.upper()))
    )
