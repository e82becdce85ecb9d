"""Queries that replay a stored log as a stream, including its duplicate and out-of-order rows.

Order-sensitive jobs use a reorder buffer whose lag is computed from the stored files.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from pointsieve.operators.frequency import summarize_group_contributions
from pointsieve.operators.lines import parse_items
from pointsieve.plans import settings
from pointsieve.plans.settings import DELIVERIES, FINE_K, GOAL, RECENT, SEED, D, M
from pointsieve.scratch import new_scratch_path
from pointsieve.sources.backfill import Backfill
from pointsieve.sources.tables import (
    SCHEMAS,
    load_items,
    load_points,
    load_sites,
    read_table,
)
from pointsieve.streaming import counts, frequency, points, reorder, sampling, sequence
from pointsieve.streaming.runner import StreamOptions
from pointsieve.streaming.snapshots import SnapshotWriter


def ingest_item_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the streamed lines into a stored item log, recording each item's arrival position."""
    lines, options = _read_buffered_stream(
        spark, folder, "item_lines", "batch_id", "line"
    )
    log_path = new_scratch_path(spark, "item-log")
    return sequence.stream_sequence(parse_items(lines, "drop"), log_path, options)


def stream_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the arrivals from all ports into one log with consecutive positions."""
    arrivals, options = _read_buffered_stream(
        spark, folder, "item_arrivals", "port", "item"
    )
    return sequence.stream_sequence(
        arrivals, new_scratch_path(spark, "item-log"), options
    )


def stream_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Return exactly the first 80% of the items, stopping the stream at that limit."""
    arrivals, options = _read_buffered_stream(
        spark, folder, "item_arrivals", "port", "item"
    )
    limit = 4 * load_items(spark, folder).count() // 5
    return sequence.stream_prefix(
        arrivals, new_scratch_path(spark, "first-items"), limit, options
    )


def stream_stop_at_n(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the items received from each port before the stream was stopped."""
    return summarize_group_contributions(stream_prefix(spark, folder), "port")


def stream_sticky(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain a sticky sampling table across micro-batches."""
    arrivals, options = _read_buffered_stream(spark, folder, "item_arrivals", "item")
    stream_length = load_items(spark, folder).count()
    state_path = new_scratch_path(spark, "sticky")
    return sampling.stream_sticky(
        arrivals, state_path, stream_length, GOAL, SEED, options
    )


def sticky_unknown_length_job(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate frequent items by sticky sampling alone, setting the rate from each complete batch."""
    arrivals, options = _read_buffered_stream(
        spark, folder, "item_arrivals", "item", key="batch_id"
    )
    output_path = new_scratch_path(spark, "sticky-report")
    return sampling.sticky_items_job(
        arrivals, output_path, settings.UNKNOWN_LENGTH_GOAL, SEED, options
    )


def stream_reorder_job(spark: SparkSession, folder: str) -> DataFrame:
    """Reorder the arrivals by event time, separating out late rows and rows with no timestamp."""
    arrivals, options = _read_buffered_stream(
        spark, folder, "item_arrivals", "item", "sent_at", key="batch_id"
    )
    log_path = new_scratch_path(spark, "reordered")
    options = replace(options, on_late="set_aside")
    return reorder.reorder_by_time(arrivals, log_path, settings.EVENT_TIME_LAG, options)


def frequent_items_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Find the frequent items in the first 80% of the parsed item lines, using all three methods."""
    lines, options = _read_buffered_stream(spark, folder, "item_lines", "line")
    stored_items = parse_items(read_table(spark, folder, "item_lines"), "drop")
    limit = 4 * stored_items.select("seq").distinct().count() // 5
    output_path = new_scratch_path(spark, "frequent")
    items = parse_items(lines, "drop")
    return frequency.frequent_items_job(
        items, output_path, limit, GOAL, SEED, options=options
    )


def frequent_item_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Return the per-batch snapshots of all three methods' results and the job's progress."""
    arrivals, options = _read_buffered_stream(spark, folder, "item_arrivals", "item")
    limit = max(1, load_items(spark, folder).count())
    state_path = new_scratch_path(spark, "frequent")
    snapshot_writer = SnapshotWriter(new_scratch_path(spark, "snapshots"))
    frequency.stream_frequent_items(
        arrivals, state_path, limit, GOAL, SEED, "global", options, snapshot_writer
    )
    return snapshot_writer.read(spark)


def stream_item_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain an exact running count of each item."""
    arrivals = _read_stream(spark, folder, "item_arrivals")
    return counts.stream_item_counts(arrivals, new_scratch_path(spark, "histogram"))


def stream_window_frequent_items(spark: SparkSession, folder: str) -> DataFrame:
    """Find the frequent items in each hourly window, updating the results as late rows arrive."""
    arrivals = _read_stream(spark, folder, "item_arrivals")
    state_path = new_scratch_path(spark, "hours")
    return frequency.stream_hourly_frequent_items(arrivals, state_path, GOAL.phi)


def stream_reservoir(spark: SparkSession, folder: str) -> DataFrame:
    """A uniform sample of a stream of unknown length."""
    arrivals = _read_stream(spark, folder, "item_arrivals")
    state_path = new_scratch_path(spark, "reservoir")
    return sampling.stream_reservoir(arrivals, state_path, GOAL.reservoir_size, SEED)


def stream_grid_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feed's grid cells that are classified as sure or uncertain."""
    feed = _read_stream(spark, folder, "point_feed")
    state_path = new_scratch_path(spark, "feed-grid")
    return points.stream_grid_outliers(feed, state_path, D, M)


def stream_score_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Emit an alert for each arrival that is an outlier relative to the stored points."""
    stored_points = load_points(spark, folder)
    state_path = new_scratch_path(spark, "alerts")
    return points.stream_score_arrivals(
        _read_stream(spark, folder, "point_feed"), state_path, stored_points, D, M
    )


def stream_window_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the arrivals that are outliers within a trailing 24-hour window."""
    feed = _read_stream(spark, folder, "point_feed")
    state_path = new_scratch_path(spark, "recent-outliers")
    return points.stream_window_outliers(feed, state_path, D, M, RECENT)


def stream_center_radius(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each site's daily point count and coverage radius."""
    feed = _read_stream(spark, folder, "point_feed")
    state_path = new_scratch_path(spark, "coverage")
    return points.stream_center_radius(feed, state_path, load_sites(spark, folder))


def stream_kcenter(spark: SparkSession, folder: str) -> DataFrame:
    """Run single-pass k-center clustering on the feed with bounded state."""
    feed = _read_stream(spark, folder, "point_feed")
    state_path = new_scratch_path(spark, "feed-cover")
    return points.stream_kcenter(feed, state_path, FINE_K)


def _create_backfill(spark: SparkSession, folder: str, table: str) -> Backfill:
    return Backfill(spark, f"{folder}/{table}.parquet", SCHEMAS[table], DELIVERIES)


def _read_stream(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return _create_backfill(spark, folder, table).stream()


def _read_buffered_stream(
    spark: SparkSession, folder: str, table: str, *columns: str, key: str = "seq"
) -> tuple[DataFrame, StreamOptions]:
    backfill = _create_backfill(spark, folder, table)
    stream = backfill.stream().select(*dict.fromkeys(["seq", key, *columns]))
    return stream, StreamOptions(lag=backfill.lag(key), drain=True)
