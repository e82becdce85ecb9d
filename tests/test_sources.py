from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from pointsieve.operators import lines
from pointsieve.operators.frequency import add_item_counts
from pointsieve.sources import state as state_module
from pointsieve.sources import text
from pointsieve.sources.backfill import Backfill, split_into_ranges
from pointsieve.sources.results import read_result, write_result
from pointsieve.sources.state import JobState, TableSpec
from tests.support import collect_column, make_frame, make_points, collect_rows

COUNTS_TABLE = {"counts": TableSpec("item long, cnt long", add_item_counts)}


def make_lines(spark, texts):
    return make_frame(
        spark, number=range(len(texts)), line=pa.array(texts, pa.string())
    )


def test_point_lines_are_parsed_or_rejected_with_reason(spark):
    # The malformed lines are synthetic test data.
    valid = {
        "1,2,extra": (1, 2),
        " 1e3 ,\t-2": (1000, -2),
        "+.5,3.": (0.5, 3),
        "1e9,007": (1e9, 7),
    }
    invalid = {None: "blank", " \t": "blank", "1": "short", "1;2": "short"}
    invalid |= dict.fromkeys(
        ["x,y", "nan,0", "1f,2", "1,2\n", ".,1", "1000000001,0"], "bad_number"
    )
    raw_df = make_lines(spark, [*valid, *invalid])
    assert [
        row[1:] for row in collect_rows(lines.parse_points(raw_df, "drop"))
    ] == list(valid.values())
    assert (
        dict(collect_rows(lines.find_invalid_point_lines(raw_df), "line", "reason"))
        == invalid
    )


def test_item_lines_are_parsed_or_rejected_with_reason(spark):
    # The malformed lines are synthetic test data.
    valid = {
        " 7\t": 7,
        "-3": -3,
        "+" + "0" * 30 + "5": 5,
        "-9223372036854775808": -(2**63),
    }
    invalid = {None: "blank", "": "blank", "9223372036854775808": "out_of_range"}
    invalid |= dict.fromkeys(["7.0", "1_000", "7\n", "7L", "- 7"], "not_integer")
    raw_df = make_lines(spark, [*valid, *invalid])
    assert collect_column(lines.parse_items(raw_df, "drop"), "item", "number") == list(
        valid.values()
    )
    assert (
        dict(collect_rows(lines.find_invalid_item_lines(raw_df), "line", "reason"))
        == invalid
    )


@pytest.mark.parametrize(
    "parse, good", [(lines.parse_points, "1,2"), (lines.parse_items, "1")]
)
def test_strict_parsing_fails_on_malformed_line_even_for_count(spark, parse, good):
    assert parse(make_lines(spark, [good])).count() == 1
    with pytest.raises(PySparkException, match="line is not .*oops"):
        parse(make_lines(spark, [good, "oops"])).count()


def test_point_ids_follow_file_order_regardless_of_partitioning(spark, tmp_path):
    (tmp_path / "b.csv").write_text(
        "".join(f"{n},0\r\n" for n in range(4, 300)), newline=""
    )
    (tmp_path / "a.csv").write_text("1,0\n2,0\n3,0")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 400)
    points_df = text.read_points(session, str(tmp_path))
    assert collect_rows(points_df) == [(n, n, 0) for n in range(1, 300)]


def test_exported_points_round_trip_without_precision_loss(spark, folder):
    points_df = make_points(spark, [(0.1 + 0.2, -0.0), (5e-324, 1e9), (2e-3, 1 / 3)])
    assert repr(collect_rows(text.export_points(points_df, folder, "copy"))) == repr(
        collect_rows(points_df)
    )


def test_socket_source_has_same_columns_as_file_source(spark):
    # The stream is defined lazily, so no connection is opened.
    stream = text.read_item_stream(spark, "socket", host="sender.invalid", port=9999)
    assert stream.isStreaming and stream.columns == ["split", "item"]


@pytest.mark.parametrize("format", ["parquet", "orc", "json", "csv"])
def test_write_result_replaces_previous_result_and_round_trips(spark, folder, format):
    write_result(spark.range(3), folder, "result", format)
    result_df = make_frame(
        spark,
        id=[1, 2, 3, 4],
        text=[None, "", ' a,"b"\nc ', "\\"],
        x=[0.1, None, 1e-300, -2.0],
    ).selectExpr("*", "TIMESTAMP_NTZ '2025-03-09 02:30:00.000001' AS seen_at")
    write_result(result_df, folder, "result", format)
    stored_rows = collect_rows(read_result(spark, folder, "result"))
    assert stored_rows == collect_rows(result_df) and stored_rows[0][3] == datetime(
        2025, 3, 9, 2, 30, 0, 1
    )


def test_failed_write_preserves_previous_result_and_unrelated_files(spark, folder):
    with pytest.raises(FileNotFoundError):
        read_result(spark, folder, "result")
    write_result(spark.range(2), folder, "result")
    unrelated_file = Path(folder, "result", "notes.txt")
    unrelated_file.write_text("left here by someone else")
    with pytest.raises(Exception, match="broken"):
        write_result(
            spark.range(2).selectExpr("string(raise_error('broken'))"), folder, "result"
        )
    assert collect_rows(read_result(spark, folder, "result")) == [(0,), (1,)]
    assert (
        collect_rows(write_result(spark.range(1), folder, "result")) == [(0,)]
        and unrelated_file.exists()
    )


def test_range_splits_contain_every_row_exactly_once(spark):
    df = make_frame(spark, batch_id=[-5, 0, 0, 0, 0, 3, 8, 9])
    splits = [
        collect_column(split_df, "batch_id")
        for split_df in split_into_ranges(df, "batch_id", 3)
    ]
    assert splits == [[-5, 0, 0, 0, 0], [3], [8, 9]]


@pytest.mark.parametrize("files", [1, 6])
def test_backfill_streams_multiple_batches_and_reads_in_place_when_possible(
    spark, folder, files
):
    spark.range(60, numPartitions=files).write.parquet(folder)
    stream = (
        Backfill(spark, folder, "id long", 3)
        .stream()
        .select("id", "_metadata.file_path")
    )
    batches = []
    writer = stream.writeStream.foreachBatch(
        lambda batch_df, _: batches.append(collect_rows(batch_df))
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    ids, paths = zip(*sorted(sum(batches, [])))
    assert len(batches) == 3 and ids == tuple(range(60))
    assert all((folder in path) == (files > 1) for path in paths)


def test_failed_commit_rolls_back_to_previous_state(spark, folder):
    state = JobState(spark, folder, COUNTS_TABLE)
    single_row_df = make_frame(spark, item=[1], cnt=[1])
    with state.commit():
        state.append("counts", single_row_df)
    with pytest.raises(KeyboardInterrupt), state.commit():
        state.append("counts", single_row_df)
        state.facts["loads"] = 2
        raise KeyboardInterrupt
    for job_state in (state, JobState(spark, folder, COUNTS_TABLE)):
        assert (collect_rows(job_state.read("counts")), job_state.facts) == (
            [(1, 1)],
            {},
        )


def test_mismatched_settings_and_concurrent_writer_are_rejected(spark, folder):
    first = JobState(spark, folder, COUNTS_TABLE, d=1)
    second = JobState(spark, folder, COUNTS_TABLE, d=1)
    with first.commit():
        pass
    with pytest.raises(FileExistsError), second.commit():
        pass
    with pytest.raises(ValueError, match="was built with"):
        JobState(spark, folder, COUNTS_TABLE, d=2)


def test_compaction_merges_parts_and_removes_stale_parts_only_from_current_run(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(state_module, "_PARTS_PER_TIER", 2)
    monkeypatch.setattr(state_module, "_RETAINED_COMMITS", 1)
    single_row_df = make_frame(spark, item=[1], cnt=[1])
    for n_appends in (1, 7):
        state = JobState(spark, folder, COUNTS_TABLE)
        existing_parts = set(Path(folder).glob("counts/*"))
        for _ in range(n_appends):
            with state.commit():
                state.append("counts", single_row_df)
    assert collect_rows(state.read("counts")) == [(1, 8)]
    parts = set(Path(folder).glob("counts/*"))
    assert existing_parts < parts and len(parts) == 2
