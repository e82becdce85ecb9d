"""Incremental reordering of an item stream by event time.

Source batches are processed once complete, in ascending ``batch_id`` order. A batch's *watermark*
is the maximum ``sent_at`` in it or any earlier batch, minus ``lag``. A row is buffered until a
watermark is strictly later than its event time, and then gets the next ``position`` in an ordered,
append-only log. Watermarks are computed per source batch, so the result does not depend on how
source batches are grouped into micro-batches.
"""

from collections.abc import Iterator, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from pointsieve.functions.clock import micros_since
from pointsieve.limits import INLINE_ROWS
from pointsieve.operators.joins import union_all
from pointsieve.operators.ordering import add_global_row_number
from pointsieve.scratch import SizedFrame, materialize_with_metrics
from pointsieve.sources.state import TableSpec
from pointsieve.streaming.buffer import BufferedState
from pointsieve.streaming.replays import run_deduplicated
from pointsieve.streaming.runner import StreamOptions

_COLUMNS = ("seq", "item", "sent_at")
_ROW_SCHEMA = "seq long, item long, sent_at timestamp_ntz"

# A row is buffered first until its source batch is complete, then until the watermark passes it.
_BUFFER_SCHEMAS = {
    "batch": f"{_ROW_SCHEMA}, batch long",
    "time": f"{_ROW_SCHEMA}, time long",
}
_TABLES = {
    "ordered": TableSpec(f"{_ROW_SCHEMA}, position long, released_batch long"),
    "quarantine": TableSpec(f"{_ROW_SCHEMA}, status string"),
}


def reorder_by_time(
    stream: DataFrame,
    folder: str,
    lag: timedelta,
    options: StreamOptions = StreamOptions(),
    outbox: str | None = None,
) -> DataFrame:
    """Maintain a deduplicated log of the non-null items, ordered by ``sent_at`` and then ``seq``.

    Returns ``seq``, ``item``, ``sent_at`` and ``status`` for every row that is no longer buffered.
    An ``ordered`` row also has a 1-based, gapless ``position`` and the ``released_batch`` whose
    watermark released it. The latter is null for rows flushed by ``options.drain`` or
    ``options.idle``, which advance the watermark past the latest event time. A row is ``late`` if
    it is behind an earlier watermark, and ``untimed`` if it has no event time. Such rows fail the
    job or are quarantined, depending on ``options.on_late``.

    If source batches arrive complete and in order, ``options.lag`` can be 0. Otherwise it is the
    number of batches by which a row may be delayed. A row delayed further is assigned to the latest
    complete batch. Without a ``batch_id`` column, each micro-batch is treated as one source batch.

    ``outbox`` is an optional Parquet folder that also receives each logged ``item``, with its
    position as ``seq``. Other jobs can stream from it to process items in event-time order. Writes
    are at-least-once: a failure may leave duplicate rows, which those jobs deduplicate.
    """
    if lag < timedelta(0):
        raise ValueError(f"lag must not be negative, got {lag}")
    ordered_log = _OrderedLog(stream.sparkSession, folder, lag, options, outbox)
    columns = [name for name in stream.columns if name in (*_COLUMNS, "batch_id")]
    valid_df = stream.select(columns).filter("item IS NOT NULL")
    run_deduplicated(
        valid_df,
        "seq",
        ordered_log.state,
        ordered_log.receive,
        options,
        ordered_log.flush,
    )
    return read_reordered(stream.sparkSession, folder)


def read_reordered(spark: SparkSession, folder: str) -> DataFrame:
    """Read the rows ``reorder_by_time`` has stored in ``folder``. Safe to call while it runs."""
    state = BufferedState(spark, folder, _TABLES, _BUFFER_SCHEMAS)
    ordered_df = state.read("ordered").withColumn("status", F.lit("ordered"))
    return union_all([state.read("quarantine"), ordered_df])


class _OrderedLog:
    """Buffers incoming micro-batches and appends their rows to the log in event-time order."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        lag: timedelta,
        options: StreamOptions,
        outbox: str | None,
    ) -> None:
        self.state = BufferedState(spark, folder, _TABLES, _BUFFER_SCHEMAS)
        self._by_batch, self._by_time = self.state.buffers
        self._options, self._outbox = options, outbox
        # A buffer's watermark is inclusive, so it is set one microsecond before the batch's.
        self._lag = lag // timedelta(microseconds=1) + 1

    def receive(self, micro_batch: SizedFrame) -> None:
        """Process a materialized micro-batch of new rows. Call within a commit of ``state``."""
        has_batch_id = "batch_id" in micro_batch.frame.columns
        batch_expr = "batch_id" if has_batch_id else self.state.facts["batch_number"]
        df = micro_batch.frame.selectExpr(*_COLUMNS, f"bigint({batch_expr}) AS batch")
        max_batch_id = df.selectExpr(self._by_batch.highest).first()[0]
        watermark = max_batch_id - self._options.lag
        self._take_whole(
            self._by_batch.exchange(
                SizedFrame(df, micro_batch.rows), max_batch_id, watermark
            )
        )

    def flush(self) -> None:
        """Append all buffered rows to the log in a separate commit."""
        if self.state.n_waiting:
            with self.state.commit():
                self._take_whole(self._by_batch.drain())
                self._extend(self._by_time.drain(), "bigint(NULL)")

    def _take_whole(self, complete_batches: SizedFrame) -> None:
        last_batch_id = self.state.facts.get("last_batch", "NULL")
        derived_exprs = (
            f"{micros_since('sent_at')} AS time",
            f"greatest(batch, {last_batch_id}) AS batch",
        )
        df = complete_batches.frame.selectExpr(*_COLUMNS, *derived_exprs)
        for page in _paginate_batch_max_times(df) if complete_batches.rows else ():
            start_id, end_id = page[0].batch, page[-1].batch
            self._advance(df.filter(f"batch BETWEEN {start_id} AND {end_id}"), page)
            self.state.facts["last_batch"] = end_id

    def _advance(self, df: DataFrame, batch_max_times: list[Row]) -> None:
        """Advance the watermark, reject late or untimed rows, and log the rows it releases."""
        advancing_batch_ids = []
        watermarks = [self._by_time.mark]
        for batch_id, max_time in batch_max_times:
            if max_time is not None and (
                watermarks[-1] is None or max_time - self._lag > watermarks[-1]
            ):
                advancing_batch_ids.append(batch_id)
                watermarks.append(max_time - self._lag)

        status_expr = f"""CASE WHEN time IS NULL THEN 'untimed'
            WHEN time <= {_step_function_sql("batch", advancing_batch_ids, watermarks)} THEN 'late' END AS status"""
        df, metrics = materialize_with_metrics(
            df.selectExpr("*", status_expr).drop("batch"),
            rejected="count(status)",
            latest="max(time)",
        )
        if metrics["rejected"]:
            self.state.count_late(metrics["rejected"], self._options)
            self.state.append("quarantine", df.filter("status IS NOT NULL"))
        if n_accepted := metrics["rows"] - metrics["rejected"]:
            accepted = SizedFrame(
                df.filter("status IS NULL").drop("status"), n_accepted
            )
            released = self._by_time.exchange(
                accepted, metrics["latest"], watermarks[-1]
            )
            self._extend(
                released,
                _step_function_sql("time", watermarks[1:], advancing_batch_ids),
            )

    def _extend(self, released: SizedFrame, released_batch_expr: str) -> None:
        if not released.rows:
            return
        position_expr = f"place + {self.state.facts.get('length', 0)} AS position"
        numbered_df = add_global_row_number(released.frame, ["time", "seq"], "place")
        appended_df = self.state.append(
            "ordered",
            numbered_df.selectExpr(
                "*", position_expr, f"{released_batch_expr} AS released_batch"
            ),
        )
        self.state.tally(length=released.rows)
        if self._outbox:
            appended_df.selectExpr("position AS seq", "item").write.parquet(
                self._outbox, mode="append"
            )


def _paginate_batch_max_times(df: DataFrame) -> Iterator[list[Row]]:
    """Yield ascending pages of (``batch``, ``latest`` time) rows, small enough to inline in a plan."""
    max_times_df = df.groupBy("batch").agg(F.max("time").alias("latest"))
    page_size = INLINE_ROWS.of(df)
    page_filter = "true"
    while page := max_times_df.filter(page_filter).orderBy("batch").take(page_size):
        yield page
        if len(page) < page_size:
            return
        page_filter = f"batch > {page[-1].batch}"


def _step_function_sql(
    column: str, bounds: Sequence[int], values: Sequence[int | None]
) -> str:
    """Build SQL for ``values[k]``, or null, where ``k`` counts the ``bounds`` below ``column``.

    ``bounds`` must be ascending. The SQL is a binary search with descending power-of-two strides.
    """

    def to_array_sql(numbers: Sequence[int | None]) -> str:
        elements = ", ".join(
            "NULL" if number is None else str(number) for number in numbers
        )
        return f"CAST(array({elements}) AS array<long>)"

    strides = [1 << bit for bit in reversed(range(len(bounds).bit_length()))]
    search_step_expr = f"if(get({to_array_sql(bounds)}, int(k + stride - 1)) < {column}, k + stride, k)"
    index_expr = (
        f"aggregate({to_array_sql(strides)}, 0L, (k, stride) -> {search_step_expr})"
    )
    return f"get({to_array_sql(values)}, int({index_expr}))"
