import re
from pathlib import Path
from urllib.parse import urlparse

from pointsieve.scratch import IterationTable, store
from tests.support import collect_rows


def test_size_estimates_do_not_compound_over_materialized_self_joins(spark, capsys):
    table = store(spark.range(10))
    for _ in range(3):
        table = store(table.frame.join(table.frame, "id"))
    table.frame.explain("cost")
    assert set(re.findall(r"sizeInBytes=[\d.]+ (\w+)", capsys.readouterr().out)) & {
        "B",
        "KiB",
    }
    assert table.rows == 10 and collect_rows(table.frame) == [(n,) for n in range(10)]


def test_iteration_table_retains_only_latest_version_and_preserves_other_tables(spark):
    initial = store(spark.range(4))
    unrelated = IterationTable(spark).store(spark.range(2))
    iteration_table = IterationTable(spark)
    table = initial
    for _ in range(3):
        table = iteration_table.store(table.frame.selectExpr("2 * id AS id"))
    version_dir = Path(urlparse(table.frame.inputFiles()[0]).path).parent
    assert list(version_dir.parent.iterdir()) == [version_dir]
    assert collect_rows(table.frame) == [(0,), (8,), (16,), (24,)]
    assert (initial.frame.count(), unrelated.frame.count()) == (4, 2)


def test_empty_table_preserves_schema(spark):
    df = spark.range(0).selectExpr("id", "struct(id, 'a' AS name) AS nested")
    table = store(df)
    assert table.rows == 0 and table.frame.dtypes == df.dtypes
