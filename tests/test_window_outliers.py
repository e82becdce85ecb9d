"""Time-window outliers are exact, and each batch rewrites only the outliers it changes."""

from datetime import timedelta

import numpy as np
import pyarrow as pa
import pytest

from pointsieve.operators import neighbors, recency
from pointsieve.scratch import SizedFrame
from pointsieve.sources.tables import SCHEMAS
from pointsieve.streaming.points import stream_window_outliers
from tests.support import distance_matrix, make_frame, collect_rows


def arrivals(*rows) -> pa.Table:
    """Build an arrivals table from ``(arrival_id, hour, x)`` tuples, with ``y`` set to zero."""
    ids, hours, x = zip(*rows)
    micros = [None if hour is None else hour * 3_600_000_000 for hour in hours]
    return pa.table(
        {
            "arrival_id": pa.array(ids, pa.int64()),
            "seen_at": pa.array(micros, pa.timestamp("us")),
            "x": pa.array(x, pa.float64()),
            "y": np.zeros(len(rows)),
        }
    )


def run_window_outliers(inbox, folder, *batches) -> list[tuple]:
    stream = inbox.deliver(*batches, schema=SCHEMAS["point_feed"])
    outliers = stream_window_outliers(stream, folder, 0.5, 2, timedelta(hours=24))
    return collect_rows(outliers, "arrival_id", "n_neighbors")


def test_late_row_rewrites_only_neighboring_outliers(inbox, folder, appended):
    first = arrivals(*((index, 10, 4 * index) for index in range(20)))
    second = arrivals(
        *((100 + index, 11, 4 * index) for index in range(20)), (200, 9, 0)
    )
    assert run_window_outliers(inbox, folder, first, second) == [
        (0, 1),
        *((index, 0) for index in range(1, 20)),
        *((100 + index, 1) for index in range(1, 20)),
        (200, 0),
    ]
    assert [row.point_id for row in appended["outliers"][1] if row.point_id < 100] == [
        0
    ]


def test_late_rows_count_at_both_window_bounds_with_nulls_and_duplicates(inbox, folder):
    first = arrivals(
        (1, 30, 0), (1, 30, 0), (2, 30, 8), (3, 30, 16), (None, 30, 24), (4, 30, None)
    )
    second = arrivals(
        (5, 6, 0.5), (6, 30, -0.5), (7, 5, 8), (8, None, 16), (9, 29, 24), (2, 30, 8)
    )
    expected = [(None, 1), (2, 0), (3, 0), (5, 0), (6, 1), (7, 0), (9, 0)]
    assert run_window_outliers(inbox, folder, first, first[:0], second) == expected


@pytest.mark.parametrize("repeat_points, visits", [(False, 8), (True, 4)])
def test_either_join_side_can_be_replicated_across_time_buckets(
    either_spark, monkeypatch, repeat_points, visits
):
    rng = np.random.default_rng(34)
    join_sizes = []
    original_join = neighbors.sized_join
    positions = rng.integers(-8, 8, (300, 2)) / 4
    micros = rng.integers(-25, 25, 300)
    x, y = positions.T
    points = make_frame(either_spark, point_id=np.arange(300), micros=micros, x=x, y=y)

    def spy_join(rows, side, *args, **kwargs):
        join_sizes.append(side.frame.count())
        return original_join(rows, side, *args, **kwargs)

    monkeypatch.setattr(neighbors, "sized_join", spy_join)
    result = recency.count_recent_neighbors(
        SizedFrame(points, 300), points, 0.5, 10, repeat_points
    )
    age = micros[:, None] - micros
    counts = ((distance_matrix(positions) <= 0.5) & (age >= 0) & (age <= 10)).sum(
        axis=1
    ) - 1
    assert collect_rows(result, "point_id", "n_neighbors") == list(enumerate(counts))
    assert sum(join_sizes) <= visits * 300


@pytest.mark.parametrize("n_arrivals", [20, 200])
def test_adds_late_neighbors_whichever_join_side_is_smaller(either_spark, n_arrivals):
    rng = np.random.default_rng(35)
    count = 100 + n_arrivals
    positions = rng.integers(-8, 8, (count, 2)) / 4
    micros = rng.integers(-25, 25, count)
    x, y = positions.T
    points = make_frame(
        either_spark, point_id=np.arange(count), micros=micros, x=x, y=y
    )
    existing = points.filter("point_id < 100").selectExpr("*", "3L AS n_neighbors")
    updated = recency.add_late_neighbors(
        existing, points.filter("point_id >= 100"), 0.5, 10
    )
    age = micros[:, None] - micros
    deltas = ((distance_matrix(positions) <= 0.5) & (age >= 0) & (age <= 10))[
        :100, 100:
    ].sum(axis=1)
    expected = [
        (index, x[index], y[index], 3 + delta)
        for index, delta in enumerate(deltas)
        if delta
    ]
    assert collect_rows(updated, "point_id", "x", "y", "n_neighbors") == expected
