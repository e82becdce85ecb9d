"""A catalog table exposes only the current version of a result."""

import pytest

from pointsieve.jobs.outliers import export_inliers_job, label_points_job, outlier_job
from pointsieve.sources.catalog import (
    TableLayout,
    register_results,
    register_table,
    write_table,
)
from pointsieve.sources.results import read_result
from tests.support import (
    MIXED_POSITIONS,
    UNIT_CELL_D,
    collect_column,
    make_frame,
    make_points,
    collect_rows,
)


@pytest.mark.parametrize("format", ["parquet", "orc", "json", "csv"])
def test_second_write_replaces_table_contents(spark, tmp_path, format):
    output_dir = str(tmp_path / "it's here")
    table_name = f"twice_{format}"
    first_df = write_table(spark.range(5), output_dir, "result", table_name, format)
    second_df = make_frame(
        spark, text=["a,\n b", "", None], **{"odd name": [1.5, None, -0.0]}
    )
    write_table(second_df, output_dir, "result", table_name, format)
    assert collect_rows(spark.table(table_name)) == collect_rows(second_df)
    assert collect_rows(
        spark.newSession().sql(f"SELECT * FROM {table_name}")
    ) == collect_rows(second_df)
    assert collect_rows(
        register_table(spark, output_dir, "result", f"{table_name}_again")
    ) == collect_rows(second_df)
    assert first_df.count() == 5


def test_failed_write_leaves_table_unchanged(spark, folder):
    write_table(spark.range(2), folder, "result", "steady")
    failing_df = spark.range(2).selectExpr("string(raise_error('broken')) AS id")
    with pytest.raises(Exception, match="broken"):
        write_table(failing_df, folder, "result", "steady")
    assert collect_column(spark.table("steady"), "id") == [0, 1]
    write_table(spark.range(0), folder, "result", "steady")
    assert spark.table("steady").isEmpty()


def test_rejects_unowned_tables_and_invalid_names(spark, folder):
    spark.range(3).write.saveAsTable("someone_elses")
    for name in ("someone_elses", "a; DROP TABLE b", "a..b"):
        with pytest.raises(ValueError):
            write_table(spark.range(1), folder, "result", name)
    assert spark.table("someone_elses").count() == 3


def test_layout_prunes_partitions_and_avoids_shuffle_for_written_and_registered_tables(
    spark, folder, capsys
):
    df = spark.range(90).selectExpr("string(id % 3) AS kind", "id % 10 AS key", "id")
    write_table(
        df,
        folder,
        "result",
        "arranged",
        layout=TableLayout(["kind"], ["key"], buckets=4),
    )
    register_table(spark, folder, "result", "attached")
    assert collect_rows(
        read_result(spark, folder, "result"), *df.columns
    ) == collect_rows(df)
    for table in map(spark.table, ("arranged", "attached")):
        assert collect_rows(table) == collect_rows(df)
        sums_df = table.filter("kind = '1'").groupBy("key").sum("id")
        sums_df.explain("formatted")
        plan = capsys.readouterr().out
        assert "Exchange" not in plan and "PartitionFilters: [isnotnull(kind" in plan
        assert collect_rows(sums_df) == collect_rows(
            df.filter("kind = '1'").groupBy("key").sum("id")
        )


def test_job_rerun_replaces_its_tables(spark, folder):
    for positions in (MIXED_POSITIONS, MIXED_POSITIONS[:4]):
        points = make_points(spark, positions)
        label_points_job(points, UNIT_CELL_D, 2, f"{folder}/labelling", "labelled")
        export_inliers_job(points, UNIT_CELL_D, 2, f"{folder}/run")
        outlier_job(
            spark, f"{folder}/run/inliers", UNIT_CELL_D, 2, 1, 1, f"{folder}/run"
        )
        tables = register_results(spark, f"{folder}/run", "nightly")
    assert tables == ["nightly.inliers", "nightly.outliers", "nightly.report"]
    assert (
        spark.table("labelled").count() == spark.table("nightly.inliers").count() == 4
    )
    assert collect_column(
        spark.table("nightly.report").filter("kind = 'points'"), "n"
    ) == [4]
