"""Exact stream deduplication by integer key, with no limit on lateness.

Seen keys are tracked in a sparse bitmap, with one 64-bit row per non-empty range of 64 keys. The
bitmap is stored alongside the job's other tables and updated in the same commit.
"""

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointsieve.scratch import SizedFrame, materialize_with_metrics, materialize_sized
from pointsieve.sources.state import JobState, TableSpec
from pointsieve.streaming.runner import StreamOptions, run_stream, run_concurrently


def _merge_bitmaps(rows: DataFrame) -> DataFrame:
    return rows.groupBy("key_range").agg(F.bit_or("bits").alias("bits"))


SEEN_TABLE = {"seen": TableSpec("key_range long, bits long", _merge_bitmaps)}


def run_deduplicated(
    stream: DataFrame,
    key: str,
    state: JobState,
    process_batch: Callable[[SizedFrame], None],
    options: StreamOptions,
    flush: Callable[[], None] = lambda: None,
) -> None:
    """Deduplicate a stream by ``key`` and call ``process_batch`` on each materialized batch.

    Rows may arrive in any order. Streams without the key column, such as raw text lines, are not
    deduplicated. See ``run_stream`` for ``flush``.
    """

    def deduplicate_and_process(batch: DataFrame) -> None:
        if key not in batch.columns:
            return process_batch(materialize_sized(batch))
        new_df, metrics = deduplicate_batch(state, batch, key)
        if metrics["rows"]:
            steps = lambda: process_batch(
                SizedFrame(new_df, metrics["rows"])
            ), lambda: mark_seen(state, new_df, key)
            run_concurrently(batch.sparkSession, *steps)

    run_stream(stream, state, deduplicate_and_process, options, flush=flush)


def deduplicate_batch(
    state: JobState, batch: DataFrame, key: str, **metric_exprs: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize one row per unseen ``key``. The caller must pass the result to ``mark_seen``.

    Also returns metrics: the output count ``rows``, the ``low`` and ``high`` key, the SQL
    aggregates in ``metric_exprs``, and the input count ``received``.
    """
    metric_exprs.update(low=f"min({key})", high=f"max({key})")
    value_aggs = (F.first(name).alias(name) for name in batch.columns if name != key)
    distinct_df = batch.groupBy(key).agg(F.count("*").alias("_copies"), *value_aggs)
    deduped_df, metrics = materialize_with_metrics(
        distinct_df, received="coalesce(sum(_copies), 0)", **metric_exprs
    )
    deduped_df = deduped_df.select(batch.columns)
    if not metrics["rows"]:
        return deduped_df, metrics
    min_key = metrics["low"]
    max_key = metrics["high"]
    prev_max_key = state.facts.get("highest_key")
    state.facts["highest_key"] = (
        max_key if prev_max_key is None else max(max_key, prev_max_key)
    )
    if prev_max_key is None or min_key > prev_max_key:
        return deduped_df, metrics
    seen_df = state.read("seen", f"key_range BETWEEN {min_key >> 6} AND {max_key >> 6}")
    is_seen = f"key_range = shiftright({key}, 6) AND getbit(bits, int({key} & 63)) = 1"
    deduped_df, unseen_metrics = materialize_with_metrics(
        deduped_df.join(seen_df, F.expr(is_seen), "left_anti"), **metric_exprs
    )
    return deduped_df, metrics | unseen_metrics


def mark_seen(state: JobState, rows: DataFrame, key: str) -> None:
    """Record the keys of ``rows`` as seen. Call within a commit of ``state``."""
    bit_expr = f"shiftleft(1L, int({key} & 63)) AS bits"
    state.append(
        "seen",
        _merge_bitmaps(rows.selectExpr(f"shiftright({key}, 6) AS key_range", bit_expr)),
    )
