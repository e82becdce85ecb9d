"""Exact running item counts for a stream, maintained in Spark's state store.

The query has two stateful operators. The first deduplicates rows, however late a duplicate arrives:
its key is a range of 65,536 ``seq`` values and its state is a compressed bitmap of those seen, which
shrinks to a few bytes once the range is full. The second is a streaming count per item. It runs in
update mode, so a batch emits only the changed items, which can be appended to a Parquet changelog.

The histogram is read directly from the state store, so a read scans one row per item, regardless
of how many batches have updated it.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pointsieve.operators.frequency import item_counts
from pointsieve.parameters import require_count, require_path
from pointsieve.session import overridden
from pointsieve.sources.files import Folder
from pointsieve.sources.tables import read_log
from pointsieve.streaming.runner import StreamOptions, run_query, start_query

_RANGE_BITS = 16
_CHANGELOG_SCHEMA = "item long, cnt long, batch_number long"

# Spark rejects chained stateful operators because the second might drop rows that the first emits
# behind the watermark. This query has no watermark, so the check is safe to disable.
_CHAINED_STATEFUL_CONF = {
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false"
}


def stream_item_counts(
    stream: DataFrame,
    folder: str,
    options: StreamOptions = StreamOptions(),
    log_changes: bool = True,
) -> DataFrame:
    """Maintain ``cnt`` per ``item`` for a stream that may have out-of-order or duplicate rows.

    Streams without a ``seq`` column, such as raw text lines, are not deduplicated. Null items are
    ignored. The counts can be read with ``read_item_counts`` while the job runs. If ``log_changes``
    is false, ``read_count_changes`` has no data and disk usage does not grow with the batch count.
    """
    require_path("folder", folder)

    def write_changelog(changes_df: DataFrame, batch_number: int) -> None:
        changelog_df = changes_df.selectExpr("*", f"{batch_number}L AS batch_number")
        changelog_df.write.parquet(f"{folder}/changes", mode="append")

    def start() -> StreamingQuery:
        writer = _running_counts(stream).writeStream.outputMode("update")
        writer = (
            writer.foreachBatch(write_changelog)
            if log_changes
            else writer.format("noop")
        )
        with overridden(stream.sparkSession, _CHAINED_STATEFUL_CONF):
            return start_query(writer, folder, options)

    run_query(start, options)
    return read_item_counts(stream.sparkSession, folder)


def read_count_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Read the changelog for downstream jobs: each updated ``item`` and ``cnt`` by ``batch_number``.

    A batch that was retried after a failure may have written duplicate rows.
    """
    return read_log(spark, f"{folder}/changes", _CHANGELOG_SCHEMA)


def read_item_counts(
    spark: SparkSession, folder: str, batch_number: int | None = None
) -> DataFrame:
    """Read the histogram as of a committed batch, by default the latest.

    The result is empty before the first commit and is unaffected by later batches. It stays
    readable while the batch is retained, as set by ``spark.sql.streaming.minBatchesToRetain``.
    """
    committed_batches = [
        int(name) for name in Folder(spark, f"{folder}/checkpoint/commits").names()
    ]
    if batch_number is None:
        if not committed_batches:
            return spark.createDataFrame([], _CHANGELOG_SCHEMA).drop("batch_number")
        batch_number = max(committed_batches)
    require_count("batch_number", batch_number)
    if batch_number not in committed_batches:
        raise ValueError(
            f"batch {batch_number} of {folder} is unfinished or no longer retained"
        )
    # Spark numbers stateful operators from the sink backwards, so the count is operator 0.
    state_reader = spark.read.format("statestore").options(
        operatorId=0, batchId=batch_number
    )
    return state_reader.load(f"{folder}/checkpoint").selectExpr(
        "key.item", "value.count AS cnt"
    )


def _running_counts(stream: DataFrame) -> DataFrame:
    items_df = stream.where("item IS NOT NULL").withColumn(
        "item", F.col("item").cast("long")
    )
    if "seq" not in stream.columns:
        return item_counts(items_df)
    # Deduplicate before the shuffle, so each Arrow batch sends at most one copy of a replayed row.
    sequenced_df = items_df.select(F.col("seq").cast("long"), "item")
    keyed_df = sequenced_df.mapInArrow(
        _deduplicate_within_batch, sequenced_df.schema
    ).withColumn("seq_range", F.shiftright("seq", _RANGE_BITS))
    return item_counts(
        keyed_df.groupBy("seq_range").applyInPandasWithState(
            _deduplicate_seq_range,
            "item long",
            "seen binary",
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )


def _deduplicate_within_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.take(np.unique(batch["seq"], return_index=True)[1])


def _deduplicate_seq_range(
    key: tuple, parts: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    seen = np.zeros(1 << _RANGE_BITS, np.uint8)
    if state.exists:
        seen = np.unpackbits(np.frombuffer(zlib.decompress(*state.get), np.uint8))
    for pdf in parts:
        offsets, first_indices = np.unique(
            pdf["seq"].to_numpy() & (len(seen) - 1), return_index=True
        )
        yield pd.DataFrame(
            {"item": pdf["item"].to_numpy()[first_indices[seen[offsets] == 0]]}
        )
        seen[offsets] = 1
    state.update((zlib.compress(np.packbits(seen), 1),))
