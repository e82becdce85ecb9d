"""Test that tailing growing files reads each complete line exactly once."""

import time
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import StreamingQueryException

from pointsieve import cli
from pointsieve.sources.growing import GrowingTextReader
from pointsieve.sources.state import JobState
from pointsieve.sources.text import read_item_stream
from pointsieve.streaming.logs import tail_item_logs, read_tailed_lines
from pointsieve.streaming.runner import StreamOptions
from pointsieve.streaming.sequence import stream_prefix
from tests.support import collect_column, collect_rows


@pytest.fixture
def logs(tmp_path):
    (tmp_path / "live logs").mkdir()
    return tmp_path / "live logs"


def append(path, data: bytes) -> None:
    with path.open("ab") as file:
        file.write(data)


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([b"\n", b"7", b"\xc3\xa9", b"\xff", b"\r"])).map(b"".join),
    st.lists(st.integers(0, 40)),
    st.integers(1, 9),
)
def test_lines_are_independent_of_batch_and_split_boundaries(
    tmp_path_factory, data, batch_ends, split_bytes
):
    log_dir = tmp_path_factory.mktemp("log")
    (log_dir / "a").write_bytes(data)
    reader = GrowingTextReader(str(log_dir), split_bytes)
    batch_offsets = [
        {"a": min(batch_end, len(data))} for batch_end in sorted(batch_ends)
    ]
    offsets = [reader.initialOffset(), *batch_offsets, reader.latestOffset()]
    splits = [
        split
        for start, end in pairwise(offsets)
        for split in reader.partitions(start, end)
    ]
    rows = [
        row
        for split in splits
        for batch in reader.read(split)
        for row in batch.to_pylist()
    ]
    lines = data.split(b"\n")[:-1]
    line_offsets = accumulate((len(line) + 1 for line in lines), initial=0)
    assert [(row["byte_offset"], row["line"]) for row in rows] == list(
        zip(line_offsets, lines)
    )


def test_tails_new_and_growing_files_across_restarts(spark, logs, folder):
    def tail_logs():
        return collect_rows(
            tail_item_logs(spark, str(logs), folder, split_bytes=40_000)
        )

    assert tail_logs() == []
    append(logs / "a", b"7\n12")
    append(logs / "_hidden", b"1\n")
    assert tail_logs() == [("a", 1, 0, 7)]
    append(logs / "a", b"34\n" + b" " * 150_000)
    append(logs / "b", b"")
    assert tail_logs() == [("a", 1, 0, 7), ("a", 2, 2, 1234)]
    append(logs / "a", b"-5\n\n")
    append(logs / "b", b"\xff\n" + b"10\n" * 30_000)
    lines = tail_logs()
    assert lines[2:5] == [("a", 3, 7, -5), ("a", 4, 150_010, None), ("b", 1, 0, None)]
    assert lines[5:] == [("b", 2 + n, 2 + 3 * n, 10) for n in range(30_000)]
    assert tail_logs() == lines == collect_rows(read_tailed_lines(spark, folder))


@pytest.mark.parametrize(
    "step", ["append", "_drop_unused"], ids=["uncommitted", "committed"]
)
def test_failed_job_recovers_without_duplicates(spark, logs, folder, monkeypatch, step):
    original_step = getattr(JobState, step)

    def fail_after_step(*args):
        original_step(*args)
        raise OSError("the job is cut off here")

    append(logs / "a", b"1\n2")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(JobState, step, fail_after_step)
        tail_item_logs(spark, str(logs), folder)
    append(logs / "a", b"0\n3\n")
    assert collect_column(
        tail_item_logs(spark, str(logs), folder), "item", "line_no"
    ) == [1, 20, 3]


def test_truncated_or_recreated_file_fails_job(spark, logs, tmp_path, folder):
    append(logs / "a", b"1\n2\n")
    append(logs / "b", b"3\n")
    tail_item_logs(spark, str(logs), folder)
    (logs / "a").write_bytes(b"9\n")
    with pytest.raises(StreamingQueryException, match="a has shrunk"):
        tail_item_logs(spark, str(logs), folder)

    tail_item_logs(spark, str(logs), f"{folder}2")
    (logs / "a").rename(tmp_path / "finished")
    assert collect_column(tail_item_logs(spark, str(logs), f"{folder}2"), "item") == [
        3,
        9,
    ]
    append(logs / "a", b"4\n5\n")
    with pytest.raises(StreamingQueryException, match="a does not continue"):
        tail_item_logs(spark, str(logs), f"{folder}2")


def test_tailing_works_in_multiple_sessions(spark, logs, folder):
    append(logs / "a", b"1\n")
    for index, session in enumerate([spark, spark.newSession()]):
        assert tail_item_logs(session, str(logs), f"{folder}/{index}").count() == 1


def test_running_job_reads_appended_lines(spark, logs, folder, appended):
    append(logs / "a", b"5\n6")
    stream = read_item_stream(spark, "growing", path=str(logs), split_bytes=3)
    options = StreamOptions(interval="50 milliseconds", timeout=120)
    with ThreadPoolExecutor() as pool:
        future = pool.submit(stream_prefix, stream, folder, 4, options)
        while "items" not in appended and not future.done():
            time.sleep(0.05)
        append(logs / "a", b"0\n7\n8\n9\n")
    assert collect_column(future.result(), "item", "seq") == [5, 60, 7, 8]


def test_cli_tails_files(spark, logs, folder, capsys):
    append(logs / "a", b"4\n4\nnone\n9\n4")
    cli.main(["follow-logs", str(logs), "--state", f"{folder}/lines"])
    assert "|1      |4      |3      |" in capsys.readouterr().out
    cli_args = (
        "-n 3 --phi 0.5 --eps 0.1 --delta 0.1 --on-bad drop --database followed".split()
    )
    cli.main(
        [
            "frequent-items",
            "--follow",
            str(logs),
            "--output",
            f"{folder}/items",
            *cli_args,
        ]
    )
    exact_df = spark.table("followed.report").filter("method = 'exact'")
    assert collect_rows(exact_df, "item", "true_cnt") == [(4, 2)]
