"""Size thresholds for selecting execution strategies.

Each limit is a Spark session setting. Limits affect how a result is computed, never which rows
are included: above a limit, the operator switches to a strategy that distributes the same work
across more tasks.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class RowLimit:
    """A row limit, configured in the Spark session under ``key``."""

    key: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the limit configured in the session of ``df``, or the default if it is unset."""
        return int(df.sparkSession.conf.get(self.key, str(self.default)))


# Maximum row count for the broadcast side of a join.
BROADCAST_ROWS = RowLimit("spark.pointsieve.broadcastRows", 500_000)

# Maximum number of centers or landmarks to inline in the query plan instead of joining.
INLINE_ROWS = RowLimit("spark.pointsieve.inlineRows", 4_096)

# Maximum number of rows per join key or spatial cell before the group is split.
GROUP_ROWS = RowLimit("spark.pointsieve.groupRows", 4_096)

# Approximate number of rows a Python task holds in memory at once.
TASK_ROWS = RowLimit("spark.pointsieve.taskRows", 500_000)
