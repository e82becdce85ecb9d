"""Backfill an incremental job from a stored log, either as a file stream or in batch loads."""

import math
from itertools import pairwise
from posixpath import split

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointsieve.parameters import require_count
from pointsieve.scratch import new_scratch_path


class Backfill:
    """Replays a Parquet table as a stream, in storage order, in about ``batches`` micro-batches.

    Files are read in place, oldest first. A table with fewer than ``batches`` files is first
    rewritten as consecutive chunks. Rows are never sorted.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, batches: int
    ) -> None:
        require_count("batches", batches, at_least=1)
        df = spark.read.schema(schema).parquet(path)
        if len(df.inputFiles()) < batches:
            path = new_scratch_path(spark, "divided")
            df.write.option(
                "maxRecordsPerFile", math.ceil(df.count() / batches)
            ).parquet(path)
            df = spark.read.schema(schema).parquet(path)
        self._log, self._path = df, path
        self._files_per_batch = max(1, len(df.inputFiles()) // batches)

    def stream(self) -> DataFrame:
        """Return the table as a streaming DataFrame."""
        reader = self._log.sparkSession.readStream.schema(self._log.schema)
        # Use a glob pattern so that the path can also be a single file.
        parent_dir, name = split(self._path.rstrip("/"))
        return reader.option("maxFilesPerTrigger", self._files_per_batch).parquet(
            f"{parent_dir}/{{{name}}}"
        )

    def lag(self, key: str) -> int:
        """Return a reorder buffer lag on the integer column ``key`` that guarantees no late rows.

        A row can only be overtaken by rows from older files, or from other files with the same
        modification time. Run on a feed's history, this also indicates the lag for the live feed.
        """
        keys_df = self._log.selectExpr(
            "_metadata.file_modification_time AS age",
            "_metadata.file_path AS file",
            key,
        )
        file_ranges_df = keys_df.groupBy("age", "file").agg(
            F.min(key).alias("low"), F.max(key).alias("high")
        )
        mtime_ranges_df = file_ranges_df.groupBy("age").agg(
            F.min("low").alias("low"),
            F.max("high").alias("high"),
            F.count("*").alias("files"),
        )
        # The unpartitioned window is safe here: there is at most one row per file.
        prior_max = "max(high) OVER (ORDER BY age ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        max_seen = (
            f"CAST(greatest({prior_max}, if(files > 1, high, NULL)) AS decimal(20))"
        )
        required_lag = (
            mtime_ranges_df.selectExpr(f"{max_seen} - low + 1 AS lag")
            .agg(F.max("lag"))
            .first()[0]
        )
        return max(int(required_lag or 0), 0)


def split_into_ranges(df: DataFrame, order_col: str, n_loads: int) -> list[DataFrame]:
    """Split ``df`` into up to ``n_loads`` similarly sized ranges of ``order_col``.

    ``order_col`` must be a non-null integer column.
    """
    require_count("loads", n_loads, at_least=2)
    quantiles = [index / n_loads for index in range(1, n_loads)]
    bounds = sorted(
        set(df.agg(F.percentile_approx(order_col, quantiles)).first()[0] or [0])
    )
    predicates = [
        f"{order_col} > {low} AND {order_col} <= {high}"
        for low, high in pairwise(bounds)
    ]
    predicates = [
        f"{order_col} <= {bounds[0]}",
        *predicates,
        f"{order_col} > {bounds[-1]}",
    ]
    return [df.filter(predicate) for predicate in predicates]
