"""Parameter sweeps: run one computation for several parameter values in a single job."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointsieve.operators.joins import union_all


def explode_param_values(
    frame: DataFrame, col_name: str, values: Sequence
) -> DataFrame:
    """Replicate each row once per distinct parameter value, storing the value in ``col_name``."""
    return frame.withColumn(col_name, F.explode(F.lit(list(dict.fromkeys(values)))))


def union_param_values(frame: DataFrame, col_name: str, values: Sequence) -> DataFrame:
    """Replicate rows like ``explode_param_values``, using a union of one scan per value.

    Additional values then increase the number of tasks rather than the size of each task.
    """
    if len(values) < 2:
        return explode_param_values(frame, col_name, values)
    return union_all(
        frame.withColumn(col_name, F.lit(value)) for value in dict.fromkeys(values)
    )


def create_param_rows(
    spark: SparkSession, col_name: str, values: Sequence
) -> DataFrame:
    """Create one row per distinct value. Union these with an input to preserve empty groups."""
    return explode_param_values(
        spark.range(1, numPartitions=1), col_name, values
    ).select(col_name)


def sums_by_setting(
    frame: DataFrame,
    ds: Sequence[float],
    ms: Sequence[int],
    **terms: Callable[[int], str],
) -> DataFrame:
    """Return one row per distance ``d`` and threshold ``m``, with the sum of each of ``terms``.

    ``frame`` must have a ``d`` column. Each term maps a threshold to the SQL expression to sum, so
    all thresholds are aggregated in a single pass without replicating rows.
    """

    def build_sums_sql(m: int) -> str:
        fields = (
            f"sum(if(present, {term(m)}, 0L)) AS {name}" for name, term in terms.items()
        )
        return f"struct({m} AS m, {', '.join(fields)})"

    frames = [
        frame.selectExpr("*", "true AS present"),
        create_param_rows(frame.sparkSession, "d", ds),
    ]
    return (
        union_all(frames)
        .groupBy("d")
        .agg(F.expr(f"array({', '.join(map(build_sums_sql, ms))}) AS sums"))
        .selectExpr("CAST(d AS DOUBLE) AS d", "inline(sums)")
    )
