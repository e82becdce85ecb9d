"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointsieve.limits import BROADCAST_ROWS
from pointsieve.scratch import SizedFrame, materialize_with_metrics

# Key columns for joining results back to their input rows; see ``row_key_exprs``.
ROW_KEY = ["row_id", "row_tag"]

_LOW_FOOTPRINT_SETTINGS = {
    # Delete shuffle files as soon as an action finishes instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep Arrow batches small: Python workers and the JVM each hold several copies of a batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


@dataclass(frozen=True)
class PassthroughColumns:
    """Tracks input columns that are carried under positional aliases to avoid name collisions."""

    names: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        """The positional aliases."""
        return [f"_carried{i}" for i in range(len(self.names))]

    def restore(
        self, frame: DataFrame, *output_cols: str, without: Sequence[str] = ()
    ) -> DataFrame:
        """Select the input columns under their original names, followed by ``output_cols``.

        Input columns named in ``output_cols`` or ``without`` are dropped (case-insensitive).
        """
        excluded = {name.lower() for name in (*output_cols, *without)}
        restored_cols = [
            F.col(alias).alias(name)
            for alias, name in zip(self.columns, self.names)
            if name.lower() not in excluded
        ]
        return frame.select(*restored_cols, *output_cols)


def set_aside(frame: DataFrame, **exprs: str) -> tuple[DataFrame, PassthroughColumns]:
    """Add columns from the SQL ``exprs`` and rename the input columns to positional aliases."""
    passthrough = PassthroughColumns(tuple(frame.columns))
    return (
        frame.selectExpr("*", *exprs.values()).toDF(*passthrough.columns, *exprs),
        passthrough,
    )


def row_key_exprs(id_col: str, *content_cols: str) -> dict[str, str]:
    """Return SQL expressions for a non-null ``ROW_KEY``.

    ``row_tag`` is a content hash that distinguishes rows with the same id. It uses 64 bits because
    any number of rows may have a null or duplicate id.
    """
    return {
        "row_id": f"coalesce(CAST({id_col} AS long), 0L)",
        "row_tag": f"xxhash64({id_col} IS NULL, {', '.join(content_cols)})",
    }


@contextmanager
def lean(spark: SparkSession) -> Iterator[None]:
    """Apply session settings that reduce disk and memory usage, restoring the old ones on exit."""
    original_conf = {key: spark.conf.get(key) for key in _LOW_FOOTPRINT_SETTINGS}
    try:
        for key, value in _LOW_FOOTPRINT_SETTINGS.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def settle_observed(
    frame: DataFrame, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``frame``, collect ``metrics`` in the same pass, and clean up shuffle files."""
    with lean(frame.sparkSession):
        return materialize_with_metrics(frame, **metrics)


def checkpoint_and_count(frame: DataFrame, weight: str = "1") -> SizedFrame:
    """Checkpoint and count ``frame``. The SQL ``weight`` lets a wide row count as several rows."""
    frame, metrics = settle_observed(frame, weight=f"coalesce(sum({weight}), 0)")
    return SizedFrame(frame, metrics["weight"])


def lookup_join(
    df: DataFrame, lookup: SizedFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a ``lookup`` table with one row per key, broadcasting it only if it is small.

    Above ``BROADCAST_ROWS``, a sort-merge join shuffles both sides. For skewed join keys, see
    ``hot_keys``.
    """
    strategy = "broadcast" if lookup.rows <= BROADCAST_ROWS.of(df) else "merge"
    return df.join(lookup.frame.hint(strategy), list(keys), how)


def repartition_by_keys(frame: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` across all shuffle partitions, for small but compute-heavy data."""
    n_partitions = int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return frame.repartition(n_partitions, *keys)
