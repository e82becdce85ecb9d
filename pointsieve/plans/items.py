"""Queries on the exact item frequencies of the stored stream."""

from pyspark.sql import DataFrame, SparkSession

from pointsieve.jobs.item_summaries import DailySummaries
from pointsieve.operators import frequency
from pointsieve.operators.heavy_hitters import heavy_hitters
from pointsieve.plans.settings import GOAL, SWEEP_PHIS
from pointsieve.scratch import new_scratch_path
from pointsieve.sources.tables import load_items, read_table


def item_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact count of each item."""
    return frequency.item_counts(load_items(spark, folder))


def item_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows, replayed rows, null items, valid items and distinct items, per port and overall."""
    return frequency.item_stats(read_table(spark, folder, "item_arrivals"), "port")


def approx_distinct_items(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct items per port in bounded memory."""
    return frequency.approx_distinct_items(
        read_table(spark, folder, "item_arrivals"), "port"
    )


def frequent_items(spark: SparkSession, folder: str) -> DataFrame:
    """Find the items that make up at least 1% of the stream, without building a full histogram."""
    return heavy_hitters(read_table(spark, folder, "item_arrivals"), GOAL.phi)


def frequent_items_per_port(spark: SparkSession, folder: str) -> DataFrame:
    """Return each port's frequent items, flagging those that are also globally frequent."""
    return frequency.frequent_items_per_group(
        load_items(spark, folder, "port"), ["port"], GOAL.phi
    )


def ranked_daily_items(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each day's frequent items in ascending item order; null dates form their own group."""
    counts = frequency.item_counts(_load_dated_items(spark, folder), ["day"])
    return frequency.add_item_rank(
        frequency.filter_frequent_per_group(counts, ["day"], GOAL.phi), ["day"]
    )


def frequent_items_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Count the frequent items and their total occurrences at several thresholds."""
    return frequency.frequent_items_sweep(load_items(spark, folder), SWEEP_PHIS)


def frequent_item_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the items that entered or left the frequent set between consecutive days."""
    return frequency.frequent_item_changes(_load_dated_items(spark, folder), GOAL.phi)


def batch_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cumulative stream length and distinct item count after each batch."""
    return frequency.batch_progress(load_items(spark, folder, "batch_id"))


def merge_daily_item_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Store a compact summary per day and merge the summaries to find the overall frequent items."""
    summaries = DailySummaries(spark, new_scratch_path(spark, "daily-items"), GOAL.eps)
    summaries.rebuild(_load_dated_items(spark, folder))
    return summaries.frequent_items(GOAL.phi)


def _load_dated_items(spark: SparkSession, folder: str) -> DataFrame:
    arrivals = read_table(spark, folder, "item_arrivals").selectExpr(
        "*", "date(sent_at) AS day"
    )
    return frequency.deduplicate_arrivals(arrivals, "day")
