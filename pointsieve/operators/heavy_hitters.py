"""Exact frequent items of a stream without building a full histogram (Misra and Gries, 1982).

Most distinct items in a long stream are rare, yet a histogram shuffles all of them. Instead, each
task keeps a fixed number of counters, which merge across tasks while preserving the error bound
(Agarwal et al., 2012). A second scan computes exact counts for the few remaining candidates.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointsieve.functions.vectorized import chunks
from pointsieve.operators.frequency import is_frequent, max_frequent_item_count
from pointsieve.operators.joins import sized_join
from pointsieve.operators.ordering import top_rows
from pointsieve.parameters import require_count
from pointsieve.scratch import SizedFrame, materialize_with_metrics

_ROWS_PER_STEP = 1 << 16


class MisraGriesSummary(NamedTuple):
    """Estimated ``cnt`` per tracked ``item``. No item is undercounted by more than ``error``."""

    table: SizedFrame
    error: int


def misra_gries(items: DataFrame, size: int) -> MisraGriesSummary:
    """Summarise non-null items in up to ``size`` counters, with error at most rows / (size + 1)."""
    require_count("size", size, at_least=1)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counters, error = [], 0
        for chunk in chunks(batches, max(size, _ROWS_PER_STEP)):
            grouped = pa.concat_tables([*counters, chunk]).group_by(
                "item", use_threads=False
            )
            item, counts = grouped.aggregate([("cnt", "sum")]).select(
                ["item", "cnt_sum"]
            )
            counts = counts.to_numpy()
            decrement = (
                np.partition(counts, -size - 1)[-size - 1] if len(counts) > size else 0
            )
            counters = [
                pa.table([item, counts - decrement], chunk.schema).filter(
                    counts > decrement
                )
            ]
            error += int(decrement)
        for table in counters:
            yield from table.to_batches()
            yield pa.record_batch([[None], [error]], table.schema)

    # Each task emits its error as the count of a null sentinel item.
    unit_counts = items.filter("item IS NOT NULL").selectExpr("item", "1L AS cnt")
    merged, metrics = materialize_with_metrics(
        unit_counts.mapInArrow(summarize_partition, unit_counts.schema.toNullable())
        .groupBy("item")
        .agg(F.sum("cnt").alias("cnt"))
        .orderBy(F.isnotnull("item"), F.desc("cnt"))
        .limit(size + 2),
        error="coalesce(sum(if(item IS NULL, cnt, 0)), 0)",
        cut=f"if(count(item) > {size}, min(if(item IS NULL, NULL, cnt)), 0)",
    )
    decrement = metrics["cut"]
    candidates = merged.filter(f"item IS NOT NULL AND cnt > {decrement}").selectExpr(
        "item", f"cnt - {decrement} cnt"
    )
    return MisraGriesSummary(
        SizedFrame(candidates, min(size, metrics["rows"])), metrics["error"] + decrement
    )


def heavy_hitters(arrivals: DataFrame, phi: float) -> DataFrame:
    """Return ``item``, ``cnt``, ``share`` and ``rank`` for items with a share >= ``phi``.

    Accepts raw rows: null items are ignored and rows are deduplicated by ``seq``. The Misra-Gries
    counters do include replays. If the recount shows that these inflate the error enough to miss a
    frequent item, the search is retried once with enough counters.
    """
    arrivals = arrivals.filter("item IS NOT NULL").select("seq", "item")
    summary = misra_gries(arrivals, 2 * max_frequent_item_count(phi))
    counts, stream_length, raw_row_count = _recount(arrivals, summary.table)
    if stream_length and summary.error / stream_length >= phi:
        summary = misra_gries(
            arrivals, math.ceil(2 * raw_row_count / (phi * stream_length))
        )
        counts, stream_length, raw_row_count = _recount(arrivals, summary.table)
    frequent = counts.filter(
        f"item IS NOT NULL AND {is_frequent('cnt', stream_length, phi)}"
    )
    return top_rows(frequent, ["item"], max_frequent_item_count(phi)).selectExpr(
        "item", "cnt", f"cnt / {stream_length} AS share", "rank"
    )


def _recount(arrivals: DataFrame, candidates: SizedFrame) -> tuple[DataFrame, int, int]:
    """Return each candidate's exact ``cnt``, the deduplicated stream length and the raw row count.

    All non-candidates are grouped under the null item. Deduplication shuffles one 64-bit bitmap
    per range of 64 ``seq`` values in use.
    """
    candidate_lookup = SizedFrame(
        candidates.frame.selectExpr("item", "item AS candidate"), candidates.rows
    )
    counts, metrics = materialize_with_metrics(
        sized_join(arrivals, candidate_lookup, ["item"], "left")
        .groupBy("candidate", F.shiftright("seq", 6))
        .agg(
            F.expr("bit_or(shiftleft(1L, int(seq & 63))) AS seen"),
            F.expr("count(*) AS copies"),
        )
        .groupBy(F.col("candidate").alias("item"))
        .agg(F.expr("sum(bit_count(seen)) AS cnt"), F.expr("sum(copies) AS copies")),
        length="coalesce(sum(cnt), 0)",
        copies="sum(copies)",
    )
    return counts, metrics["length"], metrics["copies"]
