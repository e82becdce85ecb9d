"""Test helpers for building small inputs, computing brute-force results and comparing outputs."""

import math
import os
import time
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# With d = sqrt(8), grid cells have side length 1 and these points cover all three cell statuses.
UNIT_CELL_D = math.sqrt(8)
MIXED_POSITIONS = [
    *((0.25, 0.25), (0.5, 0.5), (0.75, 0.25), (1.5, 0.5), (3.0, 0.5)),
    *((-2.75, -2.75), (10, 10), (10, 10), (-20.5, 7.25)),
]


class Inbox:
    """A streaming file source that reads one file per micro-batch, in write order."""

    def __init__(self, spark, folder: Path) -> None:
        self.spark, self.folder = spark, folder
        folder.mkdir()

    def deliver(
        self, *batches: pa.Table, schema: str = "seq long, item long, batch_id long"
    ):
        for batch in batches:
            file_index = len(list(self.folder.iterdir()))
            # Write to a temporary file and rename it, so a running query never reads a partial file.
            pq.write_table(batch, temp_path := self.folder / "_draft")
            os.utime(temp_path, (time.time() + file_index,) * 2)
            temp_path.rename(self.folder / str(file_index))
        reader = self.spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
        return reader.parquet(str(self.folder))


def make_points(spark: SparkSession, positions) -> DataFrame:
    """Create a DataFrame of points with ``point_id`` 1, 2, ... in input order."""
    x, y = np.array(positions, dtype=float).reshape(-1, 2).T
    return spark.createDataFrame(
        pa.table({"point_id": np.arange(1, len(x) + 1), "x": x, "y": y})
    )


def make_items(spark: SparkSession, items, **columns) -> DataFrame:
    """Create a DataFrame of items with ``seq`` 1, 2, ... in input order."""
    seq = np.arange(1, len(items) + 1)
    return make_frame(spark, seq=seq, item=pa.array(items, pa.int64()), **columns)


def make_frame(spark: SparkSession, **columns) -> DataFrame:
    return spark.createDataFrame(pa.table(columns))


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, nulls first."""
    rows = [tuple(row) for row in df.select(*(columns or df.columns)).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_column(df: DataFrame, column: str, order_by: str | None = None) -> list:
    return [row[1] for row in collect_rows(df, order_by or column, column)]


def distance_matrix(positions, other_positions=None) -> np.ndarray:
    a = np.array(positions, dtype=float).reshape(-1, 2)
    b = (
        a
        if other_positions is None
        else np.array(other_positions, dtype=float).reshape(-1, 2)
    )
    dx, dy = a[:, :1] - b[:, 0], a[:, 1:] - b[:, 1]
    return np.sqrt(dx * dx + dy * dy)


def reference_farthest_first(positions, k: int) -> tuple[list[int], float]:
    """Return the center indices and radius from a sequential farthest-first traversal."""
    center_indices = []
    min_dist = np.full(len(positions), np.inf)
    while len(center_indices) < k and min_dist.max() > 0:
        center_indices.append(int(min_dist.argmax()))
        min_dist = np.minimum(
            min_dist, distance_matrix(positions, positions[center_indices[-1]])[:, 0]
        )
    return center_indices, min_dist.max()


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run DuckDB SQL with each Parquet file in ``folder`` registered as a view."""
    with duckdb.connect() as connection:
        for file in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        return connection.sql(sql).to_arrow_table()


def sql_rows(folder: str, sql: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(folder, sql).to_pylist()]


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Floating-point columns are compared with a tolerance because summation order may differ.
    """
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    fields = sorted(actual.schema, key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in fields]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in fields:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-11, atol=1e-13, err_msg=field.name
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), field.name
