"""Test that the reorder buffer is drained when a live source goes idle."""

from dataclasses import replace
from datetime import timedelta

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException

from pointsieve import cli
from pointsieve.sources.results import read_result
from pointsieve.streaming.buffer import ReorderBuffer
from pointsieve.streaming.reorder import reorder_by_time
from pointsieve.streaming.runner import StreamOptions
from pointsieve.streaming.sequence import read_late_rows, stream_prefix
from tests.support import collect_column, collect_rows
from tests.test_reordering import (
    DRAIN_OPTIONS,
    ARRIVALS_SCHEMA,
    batch,
    make_timestamped_table,
)

# The timeout is only reached if a test fails.
LIVE_OPTIONS = StreamOptions(interval="20 milliseconds", timeout=180, lag=100, idle=0.2)


@pytest.fixture
def after_pause(inbox, monkeypatch):
    """Return a queue of batches, delivering one each time an idle timeout drains a buffer."""
    pending_batches = []
    original_drain = ReorderBuffer.drain

    def deliver_and_drain(buffer):
        if pending_batches:
            inbox.deliver(pending_batches.pop(0))
        return original_drain(buffer)

    monkeypatch.setattr(ReorderBuffer, "drain", deliver_and_drain)
    return pending_batches


def test_backlog_does_not_trigger_idle_timeout_and_job_stops_at_item_limit(
    inbox, folder
):
    stream = inbox.deliver(batch(7, 5), batch(3), batch(1))
    assert collect_column(stream_prefix(stream, folder, 3, LIVE_OPTIONS), "seq") == [
        1,
        3,
        5,
    ]


def test_job_continues_after_idle_timeout(spark, inbox, folder, after_pause):
    after_pause.append(batch(4, 3, 9, 6))
    options = replace(LIVE_OPTIONS, on_late="set_aside")
    prefix = stream_prefix(inbox.deliver(batch(2, 4)), folder, 3, options)
    assert collect_column(prefix, "seq") == [2, 4, 6]
    assert collect_rows(read_late_rows(spark, folder)) == [(3, 3)]


def test_late_row_after_idle_timeout_raises_and_job_can_resume(
    inbox, folder, after_pause
):
    after_pause.append(make_timestamped_table((3, 1, 15), (4, 1, 21)))
    stream = inbox.deliver(
        make_timestamped_table((1, 0, 20), (2, 0, 10)), schema=ARRIVALS_SCHEMA
    )
    lag = timedelta(hours=1)
    with pytest.raises(
        StreamingQueryException, match="1 new rows cannot be put in order"
    ):
        reorder_by_time(stream, folder, lag, replace(LIVE_OPTIONS, lag=0))
    log_df = reorder_by_time(stream, folder, lag, DRAIN_OPTIONS)
    expected = [
        (1, "ordered", 2),
        (2, "ordered", 1),
        (3, "late", None),
        (4, "ordered", 3),
    ]
    assert collect_rows(log_df, "seq", "status", "position") == expected


@pytest.mark.parametrize(
    "options", [{"idle": 1.0}, {"idle": 0.0, "interval": "1 second"}]
)
def test_idle_timeout_requires_trigger_interval_and_positive_duration(options):
    with pytest.raises(ValueError, match="idle"):
        StreamOptions(**options)


def test_cli_counts_items_in_out_of_order_log(spark, inbox, folder):
    command = [
        "frequent-items",
        "--log",
        str(inbox.folder),
        "--output",
        folder,
        "--lag",
        "9",
    ]
    command += "-n 4 --phi 0.5 --eps 0.1 --delta 0.1".split()
    inbox.deliver(pa.table({"seq": [5, 6, 2], "item": [8, 8, 7]}))
    cli.main(command)
    inbox.deliver(pa.table({"seq": [1, 2, 3, 4], "item": [7, 7, 8, 7]}))
    cli.main([*command, "--drain"])
    exact_df = read_result(spark, folder, "report").filter("method = 'exact'")
    assert collect_rows(exact_df, "item", "true_cnt") == [(7, 3)]
