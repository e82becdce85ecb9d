"""Streaming reservoir and sticky sampling. Results match the batch versions for the same seed."""

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame

from pointsieve.functions.geometry import operand
from pointsieve.operators.reservoir import (
    filter_sample_candidates,
    sample_by_lowest_keys,
    with_random_keys,
)
from pointsieve.operators.sticky import (
    STICKY_SCHEMA,
    add_sticky_increments,
    batch_sampling_rate,
    compute_sticky_increments,
    stream_sampling_rate,
    aggregate_batch_counts,
    with_batch_rates,
)
from pointsieve.parameters import FrequentItemParams, require_count, require_path
from pointsieve.scratch import SizedFrame, materialize_sized, observe_metrics
from pointsieve.sources.results import write_result
from pointsieve.sources.state import JobState, TableSpec
from pointsieve.streaming.runner import StreamOptions, run_stream
from pointsieve.streaming.sequence import (
    ItemBatch,
    create_ordered_state,
    run_in_order,
    stream_length,
)

RESERVOIR_TABLE = {"reservoir": TableSpec("seq long, item long, draw double, slot int")}
STICKY_TABLE = {"sticky": TableSpec(STICKY_SCHEMA, add_sticky_increments)}


def stream_reservoir(
    stream: DataFrame,
    folder: str,
    size: int,
    seed: int,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain a uniform sample of ``size`` rows with columns ``seq``, ``item`` and ``slot``.

    The sample is the only state. Rows with a ``seq`` may arrive out of order or more than once.
    """
    require_count("size", size, at_least=1)
    state = create_ordered_state(stream, folder, RESERVOIR_TABLE, size=size, seed=seed)
    update_sample = partial(update_reservoir, state, size=size, seed=seed)
    if "seq" in stream.columns:
        run_stream(stream.filter("item IS NOT NULL"), state, update_sample, options)
    else:
        run_in_order(stream, state, lambda batch: update_sample(batch.items), options)
    return state.read("reservoir").drop("draw")


def stream_sticky(
    stream: DataFrame,
    folder: str,
    length: int | None,
    params: FrequentItemParams,
    seed: int,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain the sticky sampling table for an ordered stream of an expected ``length``.

    If the length is unknown, the sampling rate is derived from the row count of each ``batch_id``.
    Rows with the same ``batch_id`` are then buffered together, and ``options.lag`` is measured in
    batches. Without that column, the rate is derived from the size of each processed batch. Items
    that were never sampled are not counted, and a batch writes one row for each entry that it
    inserts or increments.
    """
    return _run_sticky(stream, folder, length, params, seed, options).read("sticky")


def sticky_items_job(
    stream: DataFrame,
    output: str,
    params: FrequentItemParams,
    seed: int,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Find the frequent items of an ordered stream of unknown length, without a histogram.

    Writes and returns ``<output>/report``: the sticky table with the length so far as ``n_items``,
    and ``is_frequent``. ``<output>/summary`` has the size of that table, ``<output>/state`` the
    job's state.
    """
    require_path("output", output)
    state = _run_sticky(stream, f"{output}/state", None, params, seed, options)
    length = stream_length(state)
    n_items_expr = f"{length}L AS n_items"
    threshold = operand(params.sticky_threshold(length))
    report_df = state.read("sticky").selectExpr(
        "*", n_items_expr, f"cnt >= {threshold} AS is_frequent"
    )
    count_exprs = "count(*) AS structure_size", "count_if(is_frequent) AS n_reported"
    write_result(report_df.selectExpr(n_items_expr, *count_exprs), output, "summary")
    return write_result(report_df, output, "report")


def _run_sticky(
    stream: DataFrame,
    folder: str,
    length: int | None,
    params: FrequentItemParams,
    seed: int,
    options: StreamOptions,
) -> JobState:
    if length is not None:
        require_count("length", length)
    order_key = "batch_id" if length is None and "batch_id" in stream.columns else "seq"
    settings = dict(asdict(params), length=length, seed=seed)
    state = create_ordered_state(stream, folder, STICKY_TABLE, order_key, **settings)

    def process_batch(batch: ItemBatch) -> None:
        if length is not None:
            items = batch.items
            rate = stream_sampling_rate(params, length)
        elif order_key == "batch_id":
            items = with_batch_rates(batch.items, params)
            rate = "rate"
        else:
            items = batch.items
            rate = batch_sampling_rate(params, batch.n_offered)
        update_sticky(
            state, materialize_sized(aggregate_batch_counts(items, rate, seed))
        )

    run_in_order(stream, state, process_batch, options)
    return state


def update_reservoir(state: JobState, items: DataFrame, size: int, seed: int) -> None:
    """Merge a batch into the stored reservoir. Only the few candidate rows are shuffled."""
    keyed_df = with_random_keys(items.select("seq", "item"), seed)
    if "highest_draw" in state.facts:
        candidates_df = keyed_df.filter(
            f"draw <= {operand(state.facts['highest_draw'])}"
        )
    else:
        candidates_df = filter_sample_candidates(keyed_df, size)
    merged_df = state.read("reservoir").drop("slot").union(candidates_df).distinct()
    sample_df, observation = observe_metrics(
        sample_by_lowest_keys(merged_df, size), highest_draw="max(draw)"
    )
    state.replace("reservoir", sample_df)
    if observation.get["rows"] == size:
        state.facts["highest_draw"] = observation.get["highest_draw"]


def update_sticky(state: JobState, batch_counts: SizedFrame) -> None:
    """Add a batch's counts to the stored sticky table. Unchanged entries are not written."""
    state.append(
        "sticky", compute_sticky_increments(state.read("sticky"), batch_counts)
    )
