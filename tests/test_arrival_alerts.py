"""The cost of scoring a batch depends on its uncertain arrivals, not the number of stored points."""

import numpy as np
import pyarrow as pa

from pointsieve.streaming import points
from tests.support import distance_matrix, make_points, collect_rows


def test_batch_indexes_only_locations_near_uncertain_arrivals(
    spark, inbox, folder, monkeypatch
):
    rng = np.random.default_rng(23)
    index_sizes = []
    original_index_cls = points.NeighborIndex
    stored = rng.random((6000, 2)) * 6 - 3
    arrivals = np.concatenate(
        [rng.random((200, 2)) * 4 - 2, [(3.4, 0), (-3.3, -3), (-9, 9)] * 2]
    )

    def neighbor_index_spy(locations, d):
        index_sizes.append(locations.count())
        return original_index_cls(locations, d)

    monkeypatch.setattr(points, "NeighborIndex", neighbor_index_spy)
    batch = pa.table(
        [np.arange(len(arrivals)), *arrivals.T], names=["arrival_id", "x", "y"]
    )
    stream = inbox.deliver(batch, schema="arrival_id long, x double, y double")
    alerts = points.stream_score_arrivals(
        stream, folder, make_points(spark, stored), 0.5, 20
    )
    neighbor_counts = (distance_matrix(arrivals, stored) <= 0.5).sum(axis=1)
    expected = [
        (arrival_id, count)
        for arrival_id, count in enumerate(neighbor_counts)
        if count < 20
    ]
    assert (
        len(expected) == 6
        and collect_rows(alerts, "arrival_id", "n_neighbors") == expected
    )
    assert max(index_sizes) < len(stored) / 5
