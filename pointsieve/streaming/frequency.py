"""Streaming frequent-item jobs."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointsieve.functions.clock import MICROS_PER_HOUR, micros_since, start_of_hour
from pointsieve.operators.comparison import (
    StreamSummaries,
    compare_frequent_item_methods,
    summarize_frequent_item_methods,
)
from pointsieve.operators.frequency import (
    add_item_counts,
    is_frequent,
    item_counts,
    top_items_per_group,
    max_frequent_item_count,
)
from pointsieve.operators.sticky import (
    batch_sampling_rate,
    stream_sampling_rate,
    aggregate_batch_counts,
)
from pointsieve.parameters import (
    FrequentItemParams,
    require_choice,
    require_count,
    require_path,
    require_fraction,
)
from pointsieve.scratch import SizedFrame, materialize_sized
from pointsieve.sources.results import read_result, write_result
from pointsieve.sources.state import JobState, TableSpec
from pointsieve.sources.text import read_item_stream
from pointsieve.streaming.locality import build_range_filter
from pointsieve.streaming.replays import SEEN_TABLE, run_deduplicated
from pointsieve.streaming.runner import StreamOptions, run_concurrently
from pointsieve.streaming.sampling import (
    RESERVOIR_TABLE,
    STICKY_TABLE,
    update_reservoir,
    update_sticky,
)
from pointsieve.streaming.sequence import (
    ItemBatch,
    create_ordered_state,
    run_in_order,
    stream_length,
)
from pointsieve.streaming.snapshots import TOP_ITEMS_TABLE, SnapshotWriter

RATE_CHOICES = ("global", "per_batch")

_SUMMARY_TABLES = {
    "histogram": TableSpec("item long, cnt long", add_item_counts, order="item"),
    **RESERVOIR_TABLE,
    **STICKY_TABLE,
}


def stream_hourly_frequent_items(
    stream: DataFrame, folder: str, phi: float, options: StreamOptions = StreamOptions()
) -> DataFrame:
    """Maintain the frequent items per clock hour of ``sent_at``, with no limit on lateness.

    Columns: ``window_start``, ``item``, ``cnt`` and the hour's ``n_items``. Each batch reads
    and updates only the hours that it has rows for.
    """
    require_fraction("phi", phi)
    hour_cols = ["hour", "window_start"]
    base_schema = "hour long, window_start timestamp_ntz, item long"
    tables = {
        "counts": TableSpec(
            f"{base_schema}, cnt long", _add_hourly_counts, order="hour"
        ),
        "leaders": TableSpec(
            f"{base_schema}, cnt long, n_items long", _latest_hourly_frequent_items
        ),
    }
    state = JobState(stream.sparkSession, folder, tables | SEEN_TABLE, phi=phi)

    def process_batch(batch: SizedFrame) -> None:
        items_df = batch.frame.selectExpr(
            f"{start_of_hour('sent_at')} AS window_start", "item"
        )
        items_df = items_df.selectExpr(
            "*", f"{micros_since('window_start')} div {MICROS_PER_HOUR} hour"
        )
        appended_df = state.append("counts", item_counts(items_df, hour_cols))
        affected_df = state.read("counts", build_range_filter(appended_df, "hour"))
        state.append(
            "leaders",
            top_items_per_group(affected_df, hour_cols, max_frequent_item_count(phi)),
        )

    run_deduplicated(
        _select_non_null(stream, "item", "sent_at"),
        "seq",
        state,
        process_batch,
        options,
    )
    return state.read("leaders").filter(is_frequent("cnt", "n_items", phi)).drop("hour")


def stream_frequent_items(
    stream: DataFrame,
    folder: str,
    n: int,
    params: FrequentItemParams,
    seed: int,
    rate: str = "global",
    options: StreamOptions = StreamOptions(),
    snapshots: SnapshotWriter | None = None,
) -> StreamSummaries:
    """Maintain the histogram, reservoir sample and sticky sample of a stream's first ``n`` items.

    All three are built from a single read of the ordered stream and updated in the same commit.
    The sticky sampling ``rate`` is ``global`` (based on ``n``) or ``per_batch`` (on batch size).
    If a job uses ``snapshots``, they must be enabled from its first run.
    """
    require_count("n", n, at_least=1)
    require_choice("rate", rate, *RATE_CHOICES)
    settings = dict(
        asdict(params), n=n, seed=seed, rate=rate, snapshots=bool(snapshots)
    )
    state = create_ordered_state(
        stream, folder, _SUMMARY_TABLES | TOP_ITEMS_TABLE, **settings
    )

    def read_summaries() -> StreamSummaries:
        tables = {name: state.read(name) for name in _SUMMARY_TABLES}
        return StreamSummaries(params, stream_length(state), **tables)

    def update_counts(batch: ItemBatch) -> DataFrame:
        sampling_rate = (
            stream_sampling_rate(params, n)
            if rate == "global"
            else batch_sampling_rate(params, batch.n_offered)
        )
        batch_counts = materialize_sized(
            aggregate_batch_counts(batch.items, sampling_rate, seed)
        )
        run_concurrently(
            batch.items.sparkSession,
            lambda: state.append("histogram", batch_counts.frame),
            lambda: update_sticky(state, batch_counts),
        )
        return batch_counts.frame

    def process_batch(batch: ItemBatch) -> None:
        counts_df, _ = run_concurrently(
            batch.items.sparkSession,
            lambda: update_counts(batch),
            lambda: update_reservoir(state, batch.items, params.reservoir_size, seed),
        )
        if snapshots:
            snapshots.follow(state, batch, counts_df, read_summaries())

    run_in_order(stream, state, process_batch, options, n)
    return read_summaries()


def frequent_items_job(
    stream: DataFrame,
    output: str,
    n: int,
    params: FrequentItemParams,
    seed: int,
    rate: str = "global",
    options: StreamOptions = StreamOptions(),
    snapshot_every: int | None = None,
) -> DataFrame:
    """Find the frequent items among the first ``n`` items of a stream using all three methods.

    Writes ``<output>/report``, which is returned, and ``<output>/summary`` with the size of each
    method's data structure. Job state is stored in ``<output>/state``. If ``snapshot_every`` is
    set, an interim report is appended to ``<output>/snapshots`` every ``snapshot_every`` items.
    """
    require_path("output", output)
    snapshots = (
        None
        if snapshot_every is None
        else SnapshotWriter(f"{output}/snapshots", snapshot_every)
    )
    state_path = f"{output}/state"
    summaries = stream_frequent_items(
        stream, state_path, n, params, seed, rate, options, snapshots
    )
    run_concurrently(
        stream.sparkSession,
        lambda: write_result(
            summarize_frequent_item_methods(summaries), output, "summary"
        ),
        lambda: write_result(
            compare_frequent_item_methods(summaries), output, "report"
        ),
    )
    return read_result(stream.sparkSession, output, "report")


def frequent_items_from_socket(
    spark: SparkSession,
    host: str,
    port: int,
    output: str,
    n: int,
    params: FrequentItemParams,
    seed: int,
    rate: str = "global",
    on_bad: str = "fail",
    timeout: float | None = None,
    snapshot_every: int | None = None,
) -> DataFrame:
    """Run ``frequent_items_job`` on newline-delimited integers from a TCP server.

    Reads until ``n`` items have arrived or ``timeout`` seconds have elapsed. A socket source is
    not replayable, so use a new ``output`` folder for each connection.
    """
    stream = read_item_stream(spark, "socket", on_bad, host=host, port=port)
    options = StreamOptions(interval="0 seconds", timeout=timeout)
    return frequent_items_job(
        stream, output, n, params, seed, rate, options, snapshot_every
    )


def _add_hourly_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("hour", "window_start", "item").agg(F.expr("sum(cnt) AS cnt"))


def _latest_hourly_frequent_items(leaders: DataFrame) -> DataFrame:
    """Return each hour's latest rows: those with the highest ``n_items``, which only increases."""
    with_latest_df = leaders.selectExpr(
        "*", "max(n_items) OVER (PARTITION BY hour) AS latest"
    )
    return with_latest_df.filter("n_items = latest").drop("latest").distinct()


def _select_non_null(stream: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns``, plus ``seq`` if present, and drop rows with a null in any of ``columns``."""
    selected_cols = [name for name in stream.columns if name in ("seq", *columns)]
    return stream.select(selected_cols).filter(
        " AND ".join(f"{name} IS NOT NULL" for name in columns)
    )
