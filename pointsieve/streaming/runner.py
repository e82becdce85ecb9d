"""Run streaming queries that apply each micro-batch to a job's state tables exactly once."""

import math
import threading
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pointsieve.parameters import require_choice, require_count, require_positive
from pointsieve.sources.state import JobState

ON_LATE_CHOICES = ("fail", "set_aside")

_POLL_SECONDS = 0.05

# Trigger phases in which Spark polls a source for new offsets.
_OFFSET_POLL_STEPS = {"latestOffset", "getOffset"}


@dataclass(frozen=True)
class StreamOptions:
    """Run options for a streaming job. By default it processes all available data and then stops.

    ``interval``, such as ``"10 seconds"``, sets a processing-time trigger that keeps the job
    running. ``timeout`` stops it after that many seconds.

    The remaining options apply to order-dependent jobs. A row is buffered, waiting for earlier
    rows, until the highest ``seq`` is ``lag`` ahead of it. ``drain`` treats an exhausted source as
    finished and flushes the buffered rows; otherwise they stay buffered for the next run. ``idle``
    also flushes them once a live source has had no new data for that many seconds, which should
    span several intervals. ``on_late`` controls how to handle a new row that arrives too late to
    be ordered: ``"fail"`` the job, or ``"set_aside"`` the row in a table of late rows.
    """

    interval: str | None = None
    timeout: float | None = None
    on_late: str = "fail"
    lag: int = 0
    drain: bool = False
    idle: float | None = None

    def __post_init__(self) -> None:
        require_choice("on_late", self.on_late, *ON_LATE_CHOICES)
        require_count("lag", self.lag)
        if self.idle is not None:
            require_positive("idle", self.idle)
            if not self.interval:
                raise ValueError(
                    "idle needs an interval; use drain for a source that has ended"
                )


class _IdleTimer:
    """Tracks how long a query has had no new data, excluding startup and backlog processing."""

    def __init__(self) -> None:
        self._since = math.inf

    def end(self) -> None:
        """Reset the timer when a batch arrives."""
        self._since = math.inf

    def seconds(self, query: StreamingQuery) -> float:
        """Return the idle time so far, measured from the first call that found the query idle."""
        status, now = query.status, time.monotonic()
        if status["isDataAvailable"] or not status["message"].startswith("Waiting"):
            return 0.0
        self._since = min(self._since, now)
        return now - self._since


def start_query(
    writer: DataStreamWriter, folder: str, options: StreamOptions
) -> StreamingQuery:
    """Start a query checkpointed under ``folder``, resuming from an existing checkpoint if any."""
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    return (
        writer.trigger(**trigger)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .start()
    )


def run_query(
    start: Callable[[], StreamingQuery],
    options: StreamOptions,
    is_complete: Callable[[], bool] = lambda: False,
    on_poll: Callable[[StreamingQuery], None] | None = None,
) -> bool:
    """Run a query until it terminates, times out or ``is_complete`` returns true.

    Calls ``on_poll`` several times a second while it runs. Returns whether the source is exhausted.
    """
    deadline = time.monotonic() + (
        math.inf if options.timeout is None else options.timeout
    )
    query = start()
    try:
        while not is_complete() and time.monotonic() < deadline:
            if not query.awaitTermination(_POLL_SECONDS):
                if on_poll:
                    on_poll(query)
                continue
            if (
                not query.lastProgress
                or _OFFSET_POLL_STEPS & query.lastProgress.durationMs.keys()
            ):
                return not options.interval
            # The query only retried an interrupted batch without polling for new data, so restart.
            query = start()
        return False
    finally:
        query.stop()


def run_stream(
    stream: DataFrame,
    state: JobState,
    process_batch: Callable[[DataFrame], None],
    options: StreamOptions,
    is_complete: Callable[[], bool] = lambda: False,
    flush: Callable[[], None] = lambda: None,
) -> None:
    """Call ``process_batch`` on every micro-batch, each within a single commit of ``state``.

    The batch number is stored in that commit, so retries are idempotent: a committed batch that
    Spark replays after a failure is skipped. Stops early once ``is_complete`` returns true.

    ``flush`` must emit and commit any rows the job has buffered. It is called between batches
    while the source is idle, and after the last batch if the source is drained.
    """
    if is_complete():
        return
    batch_lock = threading.Lock()
    complete_event = threading.Event()
    idle_timer = _IdleTimer()

    def on_batch(batch_df: DataFrame, batch_number: int) -> None:
        with batch_lock:
            idle_timer.end()
            if complete_event.is_set() or batch_number <= state.facts.get(
                "batch_number", -1
            ):
                return
            with state.commit():
                state.facts["batch_number"] = batch_number
                process_batch(batch_df)
            if is_complete():
                complete_event.set()

    def flush_if_idle(query: StreamingQuery) -> None:
        if not batch_lock.acquire(blocking=False):
            return
        try:
            if (
                not complete_event.is_set()
                and idle_timer.seconds(query) >= options.idle
            ):
                flush()
                if is_complete():
                    complete_event.set()
        finally:
            batch_lock.release()

    start = partial(
        start_query, stream.writeStream.foreachBatch(on_batch), state.path, options
    )
    on_poll = flush_if_idle if options.idle else None
    try:
        is_exhausted = run_query(start, options, complete_event.is_set, on_poll)
    finally:
        # Wait for any interrupted batch, which commits or rolls back before releasing the lock.
        batch_lock.acquire()
    if is_exhausted and options.drain and not complete_event.is_set():
        flush()


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps as concurrent Spark jobs and return their results in order."""
    # Each thread inherits a copy of the query's job properties, so stopping it cancels every job.
    targets = [inheritable_thread_target(spark)(step) for step in steps]
    with ThreadPoolExecutor(len(steps)) as pool:
        return [
            future.result() for future in [pool.submit(target) for target in targets]
        ]
