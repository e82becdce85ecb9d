"""Check that out-of-order rows are either reordered or explicitly rejected."""

import os
from collections import Counter
from dataclasses import replace
from datetime import datetime, timedelta
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pointsieve import cli
from pointsieve.operators.frequency import summarize_group_contributions
from pointsieve.operators.sticky import sticky_sample_batch_rate
from pointsieve.plans import common_sql, sampling, streams, streams_sql
from pointsieve.plans.settings import UNKNOWN_LENGTH_GOAL, SEED
from pointsieve.sources.backfill import Backfill
from pointsieve.sources.state import JobState
from pointsieve.sources.tables import SCHEMAS, load_items
from pointsieve.streaming.reorder import reorder_by_time
from pointsieve.streaming.runner import StreamOptions
from pointsieve.streaming.sequence import read_late_rows, stream_prefix, stream_sequence
from tests.support import (
    Inbox,
    assert_same_table,
    collect_column,
    collect_rows,
    run_sql,
    sql_rows,
)
from tests.test_plans_keep_bounds import assert_valid_report

HOUR = timedelta(hours=1)
ARRIVALS_SCHEMA = SCHEMAS["item_arrivals"]
QUARANTINE_OPTIONS = StreamOptions(on_late="set_aside")
DRAIN_OPTIONS = StreamOptions(on_late="set_aside", drain=True)


def batch(*seqs: int) -> pa.Table:
    return pa.table({"seq": seqs, "item": seqs})


def make_timestamped_table(*rows: tuple) -> pa.Table:
    """Build a table from (seq, batch_id, microsecond offset) tuples.

    The base timestamp falls in a daylight saving time gap in the session time zone.
    """
    seq, batch_id, micros = zip(*rows)
    start = datetime(2025, 3, 9, 2)
    timestamps = [
        None if offset is None else start + timedelta(microseconds=offset)
        for offset in micros
    ]
    sent_at = pa.array(timestamps, pa.timestamp("us"))
    return pa.table({"seq": seq, "batch_id": batch_id, "sent_at": sent_at, "item": seq})


def reference_reordering(rows: list[dict], lag: timedelta) -> list[tuple]:
    """Reorder rows by event time in plain Python, batch by batch, using an in-memory buffer."""
    rows = {row["seq"]: row for row in rows if row["item"] is not None}.values()
    watermark, buffered, emitted, rejected = datetime.min, [], [], []
    by_batch = sorted(rows, key=lambda row: row["batch_id"])
    for batch_id, batch_rows in groupby(by_batch, key=lambda row: row["batch_id"]):
        for seq, item, sent_at in (
            (row["seq"], row["item"], row["sent_at"]) for row in batch_rows
        ):
            if sent_at is None or sent_at < watermark:
                rejected.append(
                    (seq, item, sent_at, "late" if sent_at else "untimed", None, None)
                )
            else:
                buffered.append((sent_at, seq, item))
        watermark = max([watermark, *(sent_at - lag for sent_at, _, _ in buffered)])
        emitted += [(*row, batch_id) for row in sorted(buffered) if row[0] < watermark]
        buffered = [row for row in buffered if row[0] >= watermark]
    emitted += [(*row, None) for row in sorted(buffered)]
    numbered = enumerate(emitted, 1)
    return sorted(
        rejected
        + [
            (s, i, t, "ordered", n, released_batch)
            for n, (t, s, i, released_batch) in numbered
        ]
    )


def test_positions_are_preserved_across_restart_when_streaming_in_storage_order(
    inbox, folder, small_tables
):
    table = pq.read_table(f"{small_tables}/item_arrivals.parquet")
    seq = table["seq"].to_numpy()
    chunk_size = len(table) // 4 + 1
    lag = int((np.maximum.accumulate(seq) - seq).max()) + 1
    prefix_length = len(run_sql(small_tables, streams_sql.STREAM_PREFIX))
    for first_chunk in (0, 2):
        chunks = (
            table[k * chunk_size : (k + 1) * chunk_size]
            for k in (first_chunk, first_chunk + 1)
        )
        stream = inbox.deliver(*chunks, schema="seq long, port int, item long")
        options = StreamOptions(lag=lag, drain=first_chunk > 0)
        ordered_df = stream_sequence(stream, f"{folder}/log", options)
        prefix_df = stream_prefix(stream, f"{folder}/prefix", prefix_length, options)
    assert_same_table(
        ordered_df.toArrow(), run_sql(small_tables, streams_sql.STREAM_SEQUENCE)
    )
    expected = run_sql(small_tables, streams_sql.STREAM_STOP_AT_N)
    assert_same_table(
        summarize_group_contributions(prefix_df, "port").toArrow(), expected
    )


def test_rows_are_buffered_until_watermark_passes_and_late_rows_fail(
    spark, inbox, folder
):
    def run_job(*seqs, **options):
        stream = inbox.deliver(*map(batch, seqs))
        ordered_df = stream_sequence(stream, folder, StreamOptions(lag=10, **options))
        return collect_column(ordered_df, "seq", "position")

    assert run_job(20, 11) == []
    assert run_job(30) == [11, 20]
    with pytest.raises(
        StreamingQueryException, match="1 new rows cannot be put in order"
    ):
        run_job(20, 21, 19)
    assert run_job(on_late="set_aside", drain=True) == [11, 20, 21, 30]
    assert collect_rows(read_late_rows(spark, folder)) == [(19, 19)]
    with pytest.raises(StreamingQueryException, match="cannot be put in order"):
        run_job(29)


def test_timeout_does_not_drain_buffer(inbox, folder):
    stream = inbox.deliver(batch(1, 2, 3))
    assert stream_sequence(stream, folder, StreamOptions(lag=2)).count() == 1
    timeout_options = StreamOptions(
        interval="50 milliseconds", timeout=0.3, lag=2, drain=True
    )
    assert stream_sequence(stream, folder, timeout_options).count() == 1


def test_buffer_handles_min_and_max_long_keys(inbox, folder):
    keys = [-(2**63), -1, 2**63 - 1]
    stream = inbox.deliver(batch(-1), batch(*keys[::2]))
    ordered_df = stream_sequence(stream, folder, StreamOptions(lag=2**64, drain=True))
    assert collect_column(ordered_df, "seq", "position") == keys


def test_buffered_rows_are_written_only_once(inbox, folder, appended):
    stream = inbox.deliver(
        *(batch(n, n + 100) for n in range(9)), batch(160), batch(90)
    )
    prefix_df = stream_prefix(stream, folder, 100, StreamOptions(lag=155, drain=True))
    assert [len(rows) for rows in appended["waiting_seq"]] == [2] * 9 + [1, 1]
    assert [len(rows) for rows in appended["items"]] == [
        6,
        14,
    ] and prefix_df.distinct().count() == 20


@pytest.mark.parametrize(
    "step", ["append", "_drop_unused"], ids=["uncommitted", "committed"]
)
def test_buffered_rows_are_emitted_exactly_once_after_crash(
    inbox, folder, monkeypatch, step
):
    stream_sequence(inbox.deliver(batch(1, 5, 9)), folder, StreamOptions(lag=6))
    stream = inbox.deliver(batch(4, 9, 12))
    original = getattr(JobState, step)

    def fail_after_step(*args):
        original(*args)
        raise OSError("the job is cut off here")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(JobState, step, fail_after_step)
        stream_sequence(stream, folder, StreamOptions(lag=6))
    ordered_df = stream_sequence(stream, folder, StreamOptions(lag=6, drain=True))
    assert collect_rows(ordered_df, "position", "seq") == list(
        enumerate([1, 4, 5, 9, 12], 1)
    )


@pytest.mark.parametrize(
    ("ages", "lag"), [((1, 2, 3), 6), ((1, 2, 2), 16), ((3, 2, 1), 30)]
)
def test_backfill_lag_covers_every_possible_file_read_order(spark, tmp_path, ages, lag):
    for mtime, seqs in zip(ages, [(1, 10), (15, 20), (15, 30)]):
        pq.write_table(batch(*seqs), path := tmp_path / f"{seqs[1]}.parquet")
        os.utime(path, (mtime, mtime))
    assert Backfill(spark, str(tmp_path), "seq long", 3).lag("seq") == lag


def test_sticky_sample_streamed_in_storage_order_matches_batch(spark, medium_tables):
    expected = collect_rows(sampling.sticky_sample(spark, medium_tables))
    assert collect_rows(streams.stream_sticky(spark, medium_tables)) == expected


@pytest.mark.parametrize("count", [3, 7])
def test_sticky_report_supports_unknown_stream_length(
    spark, medium_tables, monkeypatch, count
):
    monkeypatch.setattr(streams, "DELIVERIES", count)
    items_df = load_items(spark, medium_tables, "batch_id")
    sticky_rows = collect_rows(
        sticky_sample_batch_rate(items_df, UNKNOWN_LENGTH_GOAL, SEED)
    )
    n = items_df.count()
    expected = [(*row, n, row[2] >= (0.04 - 0.03) * n) for row in sticky_rows]
    assert (
        collect_rows(streams.sticky_unknown_length_job(spark, medium_tables))
        == expected
    )


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_stream_report_covers_exactly_the_stream_prefix(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    item_rows = sql_rows(
        tables_dir, f"SELECT item FROM ({common_sql.LINE_ITEMS}) ORDER BY seq"
    )
    counts = Counter(item for (item,) in item_rows[: 4 * len(item_rows) // 5])
    assert_valid_report(streams.frequent_items_stream_job(spark, tables_dir), counts)


@pytest.mark.parametrize(
    ("session", "cuts"),
    [("spark", (0, 1, 14, 30)), ("tight_spark", (0, 30))],
    ids=["3", "1"],
)
def test_event_time_order_matches_reference_regardless_of_micro_batching(
    request, tmp_path, folder, session, cuts
):
    rng = np.random.default_rng(21)
    batch_ids = np.sort(rng.integers(0, 30, 400))
    offsets = (batch_ids - rng.geometric(0.4, 400)) * 1_800_000_000
    micros = [
        None if n % 37 == 0 or batch_ids[n] == 0 else int(offsets[n])
        for n in range(400)
    ]
    table = make_timestamped_table(*zip(rng.permutation(400), batch_ids, micros))
    table = table.set_column(
        3, "item", pa.array(table["item"].to_numpy(), mask=batch_ids == 7)
    )
    inbox = Inbox(request.getfixturevalue(session), tmp_path / "inbox")
    written = []
    for low, high in pairwise(cuts):
        replay_mask = (batch_ids < high) & (rng.random(400) < 0.1)
        rows = np.flatnonzero((batch_ids >= low) & (batch_ids < high)), np.flatnonzero(
            replay_mask
        )
        stream = inbox.deliver(
            table.take(rng.permutation(np.concatenate(rows))), schema=ARRIVALS_SCHEMA
        )
        rows = collect_rows(reorder_by_time(stream, folder, HOUR, QUARANTINE_OPTIONS))
        assert set(written) <= set(rows)
        written = rows
    expected = reference_reordering(table.to_pylist(), HOUR)
    assert written == [
        row for row in expected if row[3] != "ordered" or row[5] is not None
    ]
    assert (
        collect_rows(reorder_by_time(stream, folder, HOUR, DRAIN_OPTIONS)) == expected
    )


@pytest.mark.parametrize(("lag", "status"), [(2, "ordered"), (0, "late")])
def test_delayed_row_is_processed_with_its_batch_if_batch_is_still_buffered(
    inbox, folder, lag, status
):
    stream = inbox.deliver(
        make_timestamped_table((1, 0, 0), (3, 1, 50)),
        make_timestamped_table((2, 0, 1), (4, 0, 50)),
        schema=ARRIVALS_SCHEMA,
    )
    reordered_df = reorder_by_time(
        stream, folder, timedelta(0), replace(DRAIN_OPTIONS, lag=lag)
    )
    assert collect_column(reordered_df, "status", "seq") == [
        "ordered",
        status,
        "ordered",
        "ordered",
    ]


def test_row_exactly_at_watermark_is_neither_late_nor_released(inbox, folder):
    first = make_timestamped_table((1, 0, 10), (2, 0, 4), (3, 0, 5))
    second = make_timestamped_table((4, 0, 5), (5, 0, 4), (6, 0, 11))
    stream = inbox.deliver(
        first, second, schema="seq long, sent_at timestamp_ntz, item long"
    )
    reordered_df = reorder_by_time(
        stream, folder, timedelta(microseconds=5), DRAIN_OPTIONS
    )
    expected = [
        (1, 4, None),
        (2, 1, 0),
        (3, 2, 1),
        (4, 3, 1),
        (5, None, None),
        (6, 5, None),
    ]
    assert collect_rows(reordered_df, "seq", "position", "released_batch") == expected


@pytest.mark.parametrize("micros", [None, -1], ids=["untimed", "late"])
def test_late_or_null_timestamp_rows_fail_job_or_are_quarantined(
    inbox, folder, capsys, micros
):
    stream = inbox.deliver(
        make_timestamped_table((1, 0, 0), (2, 1, micros)), schema=ARRIVALS_SCHEMA
    )
    with pytest.raises(StreamingQueryException, match="cannot be put in order"):
        reorder_by_time(stream, folder, timedelta(0))
    cli_args = ["--lag", "0", "--on-late", "set_aside", "--drain"]
    cli.main(["reorder", str(inbox.folder), "--state", folder, *cli_args])
    stdout = capsys.readouterr().out
    assert "|ordered|1" in stdout and ("late" if micros else "untimed") in stdout


def test_downstream_job_reads_outbox_in_event_time_order(spark, inbox, folder):
    stream = inbox.deliver(
        make_timestamped_table((1, 0, 30), (2, 0, 10)),
        make_timestamped_table((3, 1, 20)),
        schema=ARRIVALS_SCHEMA,
    )
    reorder_by_time(
        stream, f"{folder}/log", HOUR, DRAIN_OPTIONS, outbox=f"{folder}/outbox"
    )
    outbox_stream = spark.readStream.schema("seq long, item long").parquet(
        f"{folder}/outbox"
    )
    assert collect_rows(stream_prefix(outbox_stream, f"{folder}/first", 2)) == [
        (1, 2),
        (2, 3),
    ]


def test_null_key_raises_instead_of_dropping_row(inbox, folder):
    stream = inbox.deliver(
        make_timestamped_table((1, 0, 0), (None, 0, 0), (3, None, 0)),
        schema=ARRIVALS_SCHEMA,
    )
    stream = stream.fillna(0, "item")
    with pytest.raises(StreamingQueryException, match="a row has no seq"):
        stream_sequence(stream, f"{folder}/by_seq")
    with pytest.raises(StreamingQueryException, match="a row has no batch"):
        reorder_by_time(stream, f"{folder}/by_time", HOUR)


def test_negative_lag_is_rejected(inbox, folder):
    with pytest.raises(ValueError, match="lag"):
        StreamOptions(lag=-1)
    with pytest.raises(ValueError, match="lag"):
        reorder_by_time(inbox.deliver(schema=ARRIVALS_SCHEMA), folder, -HOUR)
