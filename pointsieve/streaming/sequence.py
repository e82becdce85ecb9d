"""Ordered processing of item streams: assigning positions and stopping after the first n items.

These jobs process items in ascending ``seq`` order. Rows within a batch may be in any order. Across
batches, a row may trail the highest ``seq`` so far by less than ``StreamOptions.lag``; rows in that
window are held in a reorder buffer. Replayed rows are deduplicated whenever they arrive. A new row
that trails further is late: it fails the job, or is stored and counted if the options allow it.
Items without ``seq``, such as those from ``read_item_stream``, are numbered in arrival order and
are never buffered.
"""

from collections.abc import Callable, Mapping
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointsieve.jobs.timing import logger
from pointsieve.operators.ordering import (
    limit_ordered_rows,
    add_global_row_number,
    add_row_number_from_runs,
)
from pointsieve.parameters import require_count
from pointsieve.scratch import SizedFrame, materialize
from pointsieve.sources.state import JobState, TableSpec
from pointsieve.sources.tables import read_log
from pointsieve.streaming.buffer import BufferedState
from pointsieve.streaming.replays import deduplicate_batch, mark_seen
from pointsieve.streaming.runner import StreamOptions, run_stream, run_concurrently


class ItemBatch(NamedTuple):
    """The next ``n_items`` items of the stream, as a checkpointed DataFrame.

    ``n_before`` is the number of items in earlier batches. ``n_offered`` is the size of this batch
    before truncation, which exceeds ``n_items`` only if the job reaches its limit mid-batch.
    """

    items: DataFrame
    n_items: int
    n_before: int
    n_offered: int


def create_ordered_state(
    stream: DataFrame,
    folder: str,
    tables: Mapping[str, TableSpec],
    key: str = "seq",
    **settings: Any,
) -> BufferedState:
    """Create the state, with the given ``tables``, for a job that is run by ``run_in_order``.

    ``key`` may be a coarser column that increases with ``seq``. Rows with the same key are then
    emitted together, and the lag is measured in key values.
    """
    buffer_schemas = {key: _item_schema(stream)}
    return BufferedState(
        stream.sparkSession, folder, tables, buffer_schemas, **settings
    )


def read_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``seq`` and ``item`` of the late rows stored by the job whose state is in ``folder``."""
    # Deduplicate: a batch that fails after writing here appends the same rows again on retry.
    return read_log(spark, f"{folder}/late", "seq long, item long").distinct()


def stream_length(state: JobState) -> int:
    """Return the number of items that ``run_in_order`` has emitted."""
    return state.facts.get("length", 0)


def run_in_order(
    stream: DataFrame,
    state: BufferedState,
    process_batch: Callable[[ItemBatch], None],
    options: StreamOptions,
    n: int | None = None,
) -> None:
    """Pass each non-null item to ``process_batch`` once, stopping after the first ``n`` if given."""
    [buffer], needs_seq = state.buffers, "seq" not in stream.columns

    def emit_batch(ready: SizedFrame) -> None:
        length = stream_length(state)
        if count := ready.rows if n is None else min(ready.rows, n - length):
            items_df = (
                materialize(limit_ordered_rows(ready, ["seq"], count))
                if count < ready.rows
                else ready.frame
            )
            state.facts["length"] = length + count
            process_batch(ItemBatch(items_df, count, length, ready.rows))

    def handle_micro_batch(batch_df: DataFrame) -> None:
        if needs_seq:
            position = F.col("seq") + stream_length(state)
            batch_df = add_row_number_from_runs(batch_df, "split", "seq").withColumn(
                "seq", position
            )
        is_late = buffer.is_behind
        metric_exprs = {"late": f"count_if({is_late})", "highest": buffer.highest}
        deduped_df, metrics = deduplicate_batch(state, batch_df, "seq", **metric_exprs)
        state.tally(
            n_received=metrics["received"],
            n_replays=metrics["received"] - metrics["rows"],
        )
        if not metrics["rows"]:
            return
        if metrics["late"]:
            state.count_late(metrics["late"], options)
            deduped_df.filter(is_late).write.parquet(
                f"{state.path}/late", mode="append"
            )
        on_time = SizedFrame(
            deduped_df.filter(f"NOT {is_late}"), metrics["rows"] - metrics["late"]
        )
        watermark = metrics["highest"] - (0 if needs_seq else options.lag)
        run_concurrently(
            batch_df.sparkSession,
            lambda: emit_batch(buffer.exchange(on_time, metrics["highest"], watermark)),
            lambda: needs_seq or mark_seen(state, deduped_df, "seq"),
        )

    def flush() -> None:
        if state.n_waiting:
            with state.commit():
                emit_batch(buffer.drain())

    valid_df = stream.filter("item IS NOT NULL")
    run_stream(
        valid_df,
        state,
        handle_micro_batch,
        options,
        lambda: stream_length(state) == n,
        flush,
    )
    if n is not None and (length := stream_length(state)) < n:
        logger.warning(
            "only %d of %d items have come; the results cover those", length, n
        )


def stream_sequence(
    stream: DataFrame, folder: str, options: StreamOptions = StreamOptions()
) -> DataFrame:
    """Maintain a log of the items, each with a unique, consecutive ``position`` starting at 1."""
    table_spec = TableSpec(f"{_item_schema(stream)}, position long")
    state = create_ordered_state(stream, folder, {"items": table_spec})

    def process_batch(batch: ItemBatch) -> None:
        numbered_df = add_global_row_number(batch.items, ["seq"], "_in_batch")
        state.append(
            "items",
            numbered_df.selectExpr("*", f"_in_batch + {batch.n_before} AS position"),
        )

    run_in_order(stream, state, process_batch, options)
    return state.read("items")


def stream_prefix(
    stream: DataFrame, folder: str, n: int, options: StreamOptions = StreamOptions()
) -> DataFrame:
    """Store exactly the first ``n`` items and stop, or all of them if the source ends first."""
    require_count("n", n)
    state = create_ordered_state(
        stream, folder, {"items": TableSpec(_item_schema(stream))}, n=n
    )
    run_in_order(
        stream, state, lambda batch: state.append("items", batch.items), options, n
    )
    return state.read("items")


def _item_schema(stream: DataFrame) -> str:
    if "seq" not in stream.columns:
        stream = stream.selectExpr("0L AS seq", "*").drop("split")
    return ", ".join(f"{name} {dtype}" for name, dtype in stream.dtypes)
