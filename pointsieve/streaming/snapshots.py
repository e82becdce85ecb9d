"""Frequent item snapshots that can be read while the stream is still running.

A snapshot is the report that the job would produce if the stream ended at that point. It is small,
so it is appended to a Parquet table as a single file, which makes the write atomic for readers.

Taking a snapshot does not scan the full histogram. An item that is frequent over two segments of a
stream combined must be frequent in at least one of them. So only the candidates in the ``leaders``
table are looked up: the frequent items of the last snapshot and of each batch since.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointsieve.operators.comparison import (
    StreamSummaries,
    compare_frequent_item_methods,
    sampled_estimates,
)
from pointsieve.operators.frequency import is_frequent
from pointsieve.operators.joins import collect_if_small
from pointsieve.parameters import require_count, require_path
from pointsieve.scratch import materialize
from pointsieve.sources.state import TableSpec
from pointsieve.sources.tables import read_log
from pointsieve.streaming.buffer import BufferedState
from pointsieve.streaming.sequence import ItemBatch

TOP_ITEMS_TABLE = {"leaders": TableSpec("item long")}

_PROGRESS_COLUMNS = ("n_received", "n_replays", "n_late", "n_waiting")
_SCHEMA = (
    "n_items long, method string, item long, true_cnt long, flag string, rank int, "
    + (", ".join(f"{name} long" for name in _PROGRESS_COLUMNS))
)


@dataclass(frozen=True)
class SnapshotWriter:
    """Appends a report to ``path`` whenever a batch reaches the next multiple of ``every`` items."""

    path: str
    every: int = 1

    def __post_init__(self) -> None:
        require_path("path", self.path)
        require_count("every", self.every, at_least=1)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all snapshots, each a ``compare_frequent_item_methods`` report on ``n_items`` items.

        Each row also breaks down the ``n_received`` valid input rows at that point into
        ``n_items``, ``n_replays``, ``n_late`` and ``n_waiting``.
        """
        # Deduplicate: a batch that fails after writing here appends the same rows again on retry.
        return read_log(spark, self.path, _SCHEMA).distinct()

    def latest(self, spark: SparkSession) -> DataFrame:
        """Return the rows of the latest snapshot."""
        snapshots_df = self.read(spark)
        return snapshots_df.filter(
            F.col("n_items") == snapshots_df.agg(F.max("n_items")).scalar()
        )

    def follow(
        self,
        state: BufferedState,
        batch: ItemBatch,
        counts_df: DataFrame,
        summaries: StreamSummaries,
    ) -> None:
        """Record the frequent items of ``batch`` and write a snapshot if one is due.

        ``counts_df`` is the histogram of the batch, which ``summaries`` must already include.
        """
        frequent_df = counts_df.filter(
            is_frequent("cnt", batch.n_items, summaries.goal.phi)
        ).select("item")
        if batch.n_before // self.every == summaries.length // self.every:
            state.append("leaders", frequent_df)
            return
        sampled_df = sampled_estimates(summaries).frame.select("item")
        candidates = collect_if_small(
            state.read("leaders").union(frequent_df).union(sampled_df).distinct()
        )
        predicate = (
            f"item IN ({', '.join(f'{item}L' for (item,) in candidates)})"
            if candidates
            else "true"
        )
        filtered_summaries = replace(
            summaries, histogram=state.read("histogram", predicate)
        )
        report_df = materialize(
            compare_frequent_item_methods(filtered_summaries).coalesce(1)
        )
        state.replace("leaders", report_df.filter("method = 'exact'"))
        totals = dict(state.facts, n_waiting=state.n_waiting)
        progress_exprs = (
            f"{totals.get(name, 0)}L AS {name}" for name in _PROGRESS_COLUMNS
        )
        snapshot_df = report_df.selectExpr(
            f"{summaries.length}L AS n_items", "*", *progress_exprs
        )
        snapshot_df.write.parquet(self.path, mode="append")
