"""Schemas, readers and standard cleaning for the input tables at ``<folder>/<name>.parquet``."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from pointsieve.operators.frequency import deduplicate_arrivals
from pointsieve.operators.points import filter_valid_points

SCHEMAS = {
    "points": "point_id long, source_id long, x double, y double",
    "point_lines": "line_id long, file_name string, line string",
    "point_feed": "arrival_id long, batch_id long, seen_at timestamp_ntz, x double, y double",
    "point_reviews": "review_id long, point_id long, is_noise boolean",
    "sites": "site_id long, plan_name string, x double, y double",
    "landmarks": "landmark_id long, x double, y double",
    "item_lines": "seq long, batch_id long, port int, line string",
    "item_arrivals": "seq long, batch_id long, port int, sent_at timestamp_ntz, item long",
    "events": "event_id long, ts timestamp_ntz, value double",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a raw input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read an append-only Parquet table, returning an empty DataFrame if it does not exist yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.read.schema(schema).parquet()


def load_points(spark: SparkSession, folder: str, *extra_cols: str) -> DataFrame:
    """Load ``point_id``, ``x``, ``y`` and ``extra_cols`` for points with valid coordinates."""
    return filter_valid_points(read_table(spark, folder, "points")).select(
        "point_id", "x", "y", *extra_cols
    )


def load_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Load the proposed centres that have valid coordinates."""
    return filter_valid_points(read_table(spark, folder, "sites"))


def load_items(spark: SparkSession, folder: str, *extra_cols: str) -> DataFrame:
    """Load ``seq``, ``item`` and ``extra_cols`` for valid, deduplicated item arrivals."""
    return deduplicate_arrivals(read_table(spark, folder, "item_arrivals"), *extra_cols)


def load_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Load valid, deduplicated feed arrivals as points, using ``arrival_id`` as ``point_id``."""
    feed_df = filter_valid_points(read_table(spark, folder, "point_feed"))
    return feed_df.selectExpr("arrival_id AS point_id", "x", "y").dropDuplicates(
        ["point_id"]
    )
