"""Compact, mergeable summaries of stream partitions for querying a stream without rescanning it."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointsieve.functions.geometry import operand
from pointsieve.operators.frequency import item_counts, top_items_per_group
from pointsieve.operators.reservoir import sample_by_lowest_keys, reservoir_sample
from pointsieve.parameters import require_fraction
from pointsieve.sources.results import write_result
from pointsieve.sources.state import JobState, TableSpec


def store_port_reservoirs(
    items: DataFrame, size: int, seed: int, output: str
) -> DataFrame:
    """Write and return a reservoir sample per ``port``, with the random keys needed for merging."""
    return write_result(
        reservoir_sample(items, size, seed, ["port"]), output, "port_reservoirs"
    )


def merge_reservoirs(samples: DataFrame, size: int) -> DataFrame:
    """Merge per-partition reservoirs of capacity at least ``size`` into one uniform sample.

    The globally lowest random keys are among the lowest of each partition, so larger partitions
    naturally contribute more rows and no weighting is needed.
    """
    return sample_by_lowest_keys(samples, size).drop("draw", "slot")


class DailySummaries:
    """Daily counts of the ``1 / eps`` most frequent items, along with each day's total count.

    An item omitted from a day's summary accounts for less than ``eps`` of that day, so counts
    summed over any set of days are underestimated by less than ``eps`` of those days' total.
    """

    def __init__(self, spark: SparkSession, folder: str, eps: float) -> None:
        require_fraction("eps", eps)
        spec = TableSpec(
            "day date, item long, cnt long, n_items long, build long", _latest_builds
        )
        self._state = JobState(spark, folder, {"days": spec}, eps=eps)
        self._eps = eps

    def rebuild(self, items: DataFrame) -> None:
        """Overwrite the summaries of only the days in ``items``, which must hold complete days."""
        summaries = top_items_per_group(
            item_counts(items, ["day"]), ["day"], math.ceil(1 / self._eps)
        )
        with self._state.commit():
            self._state.append(
                "days", summaries.withColumn("build", F.lit(self._state.version))
            )

    def summaries(self) -> DataFrame:
        """Return ``item`` and ``cnt`` per ``day``, with the day's total as ``n_items``."""
        return self._state.read("days").drop("build")

    def frequent_items(self, phi: float) -> DataFrame:
        """Estimate the frequent items across all stored days, using only the summaries.

        Returns ``item``, ``est_cnt`` and ``n_items``. Every item with a relative frequency of at
        least ``phi`` is reported, and none below ``phi - eps``.
        """
        require_fraction("phi - eps", phi - self._eps)
        summaries = self.summaries()
        total_items = (
            summaries.select("day", "n_items").distinct().selectExpr("sum(n_items)")
        )
        return (
            summaries.groupBy("item")
            .agg(F.expr("sum(cnt) AS est_cnt"))
            .withColumn("n_items", total_items.scalar())
            .filter(f"est_cnt >= {operand(phi - self._eps)} * n_items")
        )


def _latest_builds(rows: DataFrame) -> DataFrame:
    with_latest_build = rows.selectExpr(
        "*", "max(build) OVER (PARTITION BY day) AS latest"
    )
    return with_latest_build.filter("build = latest").drop("latest")
