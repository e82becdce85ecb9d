"""Streaming state is updated incrementally per batch and is readable while the job runs."""

from collections import Counter
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from pointsieve.operators.comparison import (
    compare_frequent_item_methods,
    summarize_stream,
)
from pointsieve.operators.sticky import (
    add_sticky_increments,
    compute_sticky_increments,
    sticky_sample,
    aggregate_batch_counts,
)
from pointsieve.parameters import FrequentItemParams
from pointsieve.plans import common_sql, streams, streams_sql
from pointsieve.scratch import materialize_sized
from pointsieve.session import overridden
from pointsieve.sources.state import JobState
from pointsieve.streaming.counts import (
    read_count_changes,
    read_item_counts,
    stream_item_counts,
)
from pointsieve.streaming.frequency import frequent_items_job, stream_frequent_items
from pointsieve.streaming.runner import StreamOptions
from pointsieve.streaming.sampling import stream_sticky
from pointsieve.streaming.snapshots import SnapshotWriter
from tests.support import collect_column, make_items, collect_rows, sql_rows

GOAL = FrequentItemParams(phi=0.1, eps=0.05, delta=0.1)
REPORT_COLUMNS = ("method", "item", "true_cnt", "flag", "rank")


def make_item_log(items) -> pa.Table:
    return pa.table(
        {"seq": np.arange(1, len(items) + 1), "item": pa.array(items, pa.int64())}
    )


def make_hot_item_batches() -> tuple[list[int], list[pa.Table]]:
    """Return the items and their batches, each with ten hot-item rows and ten unique items."""
    items = [item for n in range(300) for item in (-1, n)]
    return items, [
        make_item_log(items)[start : start + 20] for start in range(0, 600, 20)
    ]


def test_change_log_contains_only_updated_counts(spark, inbox, folder):
    items, batches = make_hot_item_batches()
    for delivery in (
        batches[:2],
        [pa.concat_tables(batches[1:29]), batches[29], batches[0]],
    ):
        counts = stream_item_counts(inbox.deliver(*delivery), folder)
    assert dict(collect_rows(counts)) == Counter(items)
    changes_per_batch = Counter(
        collect_column(read_count_changes(spark, folder), "batch_number")
    )
    assert changes_per_batch == {0: 11, 1: 11, 2: 271, 3: 11}

    def count_state_keys(operator_id: int) -> int:
        reader = spark.read.format("statestore").option("operatorId", operator_id)
        return reader.load(f"{folder}/checkpoint").count()

    assert sorted(map(count_state_keys, (0, 1))) == [1, 301]
    assert {path.name for path in Path(folder).iterdir()} == {"checkpoint", "changes"}


def test_counts_recover_from_failure_after_write(spark, inbox, folder, monkeypatch):
    assert read_item_counts(spark, folder).isEmpty()
    log = make_item_log([7, 7, None, 8, 7])
    original_write = DataFrameWriter.parquet
    stream_item_counts(inbox.deliver(log[:2]), folder)

    def write_then_fail(*args, **kwargs):
        original_write(*args, **kwargs)
        raise OSError("the job is cut off here")

    stream = inbox.deliver(log.take([1] * 25_000 + [2, 3, 4]))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(DataFrameWriter, "parquet", write_then_fail)
        stream_item_counts(stream, folder)
    assert collect_rows(stream_item_counts(stream, folder)) == [(7, 3), (8, 1)]
    assert (
        spark.conf.get("spark.sql.streaming.statefulOperator.checkCorrectness.enabled")
        == "true"
    )


@pytest.mark.parametrize(
    "provider", ["RocksDBStateStoreProvider", "HDFSBackedStateStoreProvider"]
)
def test_reads_counts_of_retained_batches_without_change_log(
    spark, inbox, folder, provider
):
    items, batches = make_hot_item_batches()
    provider = f"org.apache.spark.sql.execution.streaming.state.{provider}"
    with overridden(spark, {"spark.sql.streaming.stateStore.providerClass": provider}):
        earlier = stream_item_counts(
            inbox.deliver(*batches[:2]), folder, log_changes=False
        )
        latest = stream_item_counts(
            inbox.deliver(make_item_log(items)), folder, log_changes=False
        )
    assert dict(collect_rows(latest)) == Counter(items)
    assert dict(collect_rows(earlier)) == Counter(items[:40])
    assert dict(collect_rows(read_item_counts(spark, folder, 0))) == Counter(items[:20])
    assert [path.name for path in Path(folder).iterdir()] == ["checkpoint"]
    with pytest.raises(ValueError, match="batch 3"):
        read_item_counts(spark, folder, 3)


def test_reader_sees_only_committed_batches_of_running_job(
    spark, inbox, folder, monkeypatch
):
    (items, batches), original_write, reads = (
        make_hot_item_batches(),
        DataFrameWriter.parquet,
        [],
    )

    def write_then_read(*args, **kwargs):
        original_write(*args, **kwargs)
        reads.append(dict(collect_rows(read_item_counts(spark, folder))))

    monkeypatch.setattr(DataFrameWriter, "parquet", write_then_read)
    counts = stream_item_counts(inbox.deliver(*batches[:3]), folder)
    assert [*reads, dict(collect_rows(counts))] == [
        Counter(items[:n]) for n in (0, 20, 40, 60)
    ]


def test_hot_item_aggregates_to_single_row(spark):
    [(item, admit_seq, count, count_since_admit)] = collect_rows(
        aggregate_batch_counts(make_items(spark, [5] * 900), 0.01, 1)
    )
    assert (item, count, count_since_admit) == (
        5,
        900,
        901 - admit_seq,
    ) and admit_seq > 1


def test_unchanged_sticky_entries_are_not_shuffled(spark, folder, capsys):
    spark.range(99).selectExpr(
        "id AS item", "0L AS admit_seq", "1L AS cnt"
    ).write.parquet(folder)
    batch_counts = materialize_sized(
        aggregate_batch_counts(make_items(spark, [5, 5, 200]), 1.0, 1)
    )
    increments = compute_sticky_increments(
        add_sticky_increments(spark.read.parquet(folder)), batch_counts
    )
    increments.explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan[plan.index("LeftSemi") : plan.index("FileScan")]
    assert collect_rows(increments) == [(5, 0, 2), (200, 3, 1)]


def test_batch_writes_only_updated_sticky_entries(spark, inbox, folder, appended):
    items, batches = make_hot_item_batches()
    for delivery in (batches[:12], batches[12:]):
        table = stream_sticky(inbox.deliver(*delivery), folder, 150, GOAL, seed=1)
    assert collect_rows(table) == collect_rows(
        sticky_sample(make_items(spark, items), 150, GOAL, seed=1)
    )
    assert 100 < table.count() < 250
    for rows, batch in zip(appended["sticky"], batches, strict=True):
        assert len(rows) <= 11 and {row.item for row in rows} <= set(
            batch["item"].to_pylist()
        )


def test_snapshot_is_correct_between_batches_of_running_job(
    spark, inbox, folder, monkeypatch
):
    items = np.random.default_rng(12).zipf(1.5, 600).tolist()
    log = make_item_log(items)
    snapshots = SnapshotWriter(f"{folder}/snapshots")
    original_commit, reads = JobState.commit, []

    def read_then_commit(state):
        reads.append(
            (
                bool(spark.streams.active),
                collect_rows(snapshots.latest(spark), *REPORT_COLUMNS),
            )
        )
        return original_commit(state)

    monkeypatch.setattr(JobState, "commit", read_then_commit)
    stream = inbox.deliver(log[:250], log[200:])
    options = StreamOptions(lag=50, drain=True)
    final = frequent_items_job(
        stream, folder, 600, GOAL, 1, options=options, snapshot_every=1
    )

    prefix_summaries = summarize_stream(make_items(spark, items[:200]), GOAL, seed=1)
    sticky = sticky_sample(make_items(spark, items[:200]), 600, GOAL, seed=1)
    expected = compare_frequent_item_methods(replace(prefix_summaries, sticky=sticky))
    assert reads[:2] == [(True, []), (True, collect_rows(expected))]
    assert collect_rows(snapshots.latest(spark), *REPORT_COLUMNS) == collect_rows(final)
    progress = snapshots.read(spark).drop(*REPORT_COLUMNS).distinct()
    assert collect_rows(progress) == [
        (200, 250, 0, 0, 50),
        (550, 650, 50, 0, 50),
        (600, 650, 50, 0, 0),
    ]


def test_snapshots_find_items_frequent_only_between_snapshots(spark, inbox, folder):
    rare_items = iter(range(100, 1000))
    parts = [[1] * 9, [2] * 8, [3] * 20, [], [2] * 3, [2] * 1]
    items = [
        item
        for part in parts
        for item in part + [next(rare_items) for _ in range(20 - len(part))]
    ]
    stream = inbox.deliver(
        *(make_item_log(items)[start : start + 20] for start in range(0, 120, 20))
    )
    snapshots = SnapshotWriter(f"{folder}/snapshots", every=40)
    stream_frequent_items(stream, f"{folder}/state", 120, GOAL, 1, snapshots=snapshots)
    exact = collect_rows(
        snapshots.read(spark).filter("method = 'exact'"), "n_items", "item", "true_cnt"
    )
    assert exact == [(40, 1, 9), (40, 2, 8), (80, 1, 9), (80, 2, 8), (80, 3, 20)] + [
        (120, 2, 12),
        (120, 3, 20),
    ]


@pytest.mark.parametrize("tables", ["small_tables", "empty_tables"])
def test_snapshots_of_stored_log_match_reference_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    snapshots = streams.frequent_item_snapshots(spark, folder)
    lengths = sorted(set(collect_column(snapshots, "n_items")))
    assert max(lengths, default=0) == len(sql_rows(folder, common_sql.ITEMS))
    exact = collect_rows(
        snapshots.filter("method = 'exact'"), "n_items", "item", "true_cnt", "rank"
    )
    assert exact == sorted(
        sql_rows(folder, streams_sql.EXACT_SNAPSHOTS.format(lengths=lengths))
    )
    assert snapshots.filter(
        "n_received != n_items + n_replays + n_late + n_waiting"
    ).isEmpty()
