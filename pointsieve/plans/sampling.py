"""Queries that sample the stored stream and compare the estimates with the exact results."""

from pyspark.sql import DataFrame, SparkSession

from pointsieve.jobs.item_summaries import merge_reservoirs, store_port_reservoirs
from pointsieve.operators import comparison, reservoir, sticky
from pointsieve.plans import settings
from pointsieve.plans.settings import GOAL, SEED
from pointsieve.scratch import new_scratch_path, materialize_sized
from pointsieve.sources.tables import load_items, read_table


def reservoir_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a uniform sample just large enough that each frequent item is expected to appear."""
    arrivals = read_table(spark, folder, "item_arrivals")
    return reservoir.reservoir_sample_arrivals(
        arrivals, GOAL.reservoir_size, SEED
    ).drop("draw")


def reservoir_frequent_items(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the frequent items from the reservoir sample."""
    return reservoir.reservoir_frequent_items(reservoir_sample(spark, folder))


def reservoir_per_port(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate frequent items from one reservoir per port, flagged as true or false positives."""
    items = load_items(spark, folder, "port")
    sample_size = GOAL.reservoir_size
    return reservoir.reservoir_estimates_per_group(
        items, ["port"], GOAL.phi, sample_size, SEED
    )


def merge_port_reservoirs(spark: SparkSession, folder: str) -> DataFrame:
    """Store one reservoir per port and merge them into a uniform sample of the whole stream."""
    items = load_items(spark, folder, "port")
    sample_size = settings.PORT_SAMPLE_SIZE
    port_reservoirs = store_port_reservoirs(
        items, sample_size, SEED, new_scratch_path(spark, "port-samples")
    )
    return merge_reservoirs(port_reservoirs, sample_size).select("seq", "port", "item")


def sticky_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Build the sticky sampling table: a few thousand items with lower bounds on their counts."""
    items, stream_length = materialize_sized(load_items(spark, folder))
    return sticky.sticky_sample(items, stream_length, GOAL, SEED)


def sticky_sample_batch_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Build the sticky sampling table with a sampling rate derived from each batch's size."""
    items = load_items(spark, folder, "batch_id")
    return sticky.sticky_sample_batch_rate(items, settings.PER_BATCH_GOAL, SEED)


def sticky_frequent_items(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the frequent items and their counts by sticky sampling, without an exact histogram."""
    items, stream_length = materialize_sized(load_items(spark, folder))
    sticky_table = sticky.sticky_sample(items, stream_length, GOAL, SEED)
    estimates = sticky.sticky_frequent_items(sticky_table, stream_length, GOAL)
    return estimates.selectExpr("item", "cnt", f"{stream_length}L AS n_items")


def label_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Label each item reported by either sampler as a true or false positive."""
    summaries = comparison.summarize_stream(load_items(spark, folder), GOAL, SEED)
    return comparison.label_estimates(
        comparison.sampled_estimates(summaries), summaries
    )


def frequent_items_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the frequent items found by exact counting, reservoir sampling and sticky sampling."""
    summaries = comparison.summarize_stream(load_items(spark, folder), GOAL, SEED)
    return comparison.compare_frequent_item_methods(summaries)


def frequent_items_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the data structure size and reported items for each of the three methods."""
    summaries = comparison.summarize_stream(load_items(spark, folder), GOAL, SEED)
    return comparison.summarize_frequent_item_methods(summaries)


def sticky_epsilon_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the trade-off between sticky sampling table size and accuracy across error bounds."""
    items = load_items(spark, folder)
    return comparison.sticky_epsilon_sweep(items, GOAL, settings.SWEEP_EPSILONS, SEED)


def sampler_accuracy_trials(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how often each sampler detects each frequent item over independent trials."""
    items = load_items(spark, folder)
    return comparison.sampler_accuracy_trials(items, GOAL, settings.TRIALS, SEED)
