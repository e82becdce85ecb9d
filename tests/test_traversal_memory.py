"""Farthest-first traversal reads its input in bounded chunks, regardless of partition size."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pointsieve.limits import TASK_ROWS
from pointsieve.models.novelty import NoveltyModel
from pointsieve.operators import kcenter, traversal
from tests.support import distance_matrix, reference_farthest_first, collect_rows

POSITIONS = np.random.default_rng(24).integers(0, 400, (300_000, 2)) / 8


@pytest.fixture
def one_partition(spark, tmp_path, monkeypatch):
    """Return ``POSITIONS`` as one partition whose task fails if a chunk has half the rows or more."""
    original_chunks = traversal.chunks
    row_limit = len(POSITIONS) // 2

    def checked_chunks(batches, rows):
        for chunk in original_chunks(batches, rows):
            if chunk.num_rows >= row_limit:
                raise MemoryError(f"a piece of {chunk.num_rows} rows")
            yield chunk

    monkeypatch.setattr(traversal, "chunks", checked_chunks)
    session = spark.newSession()
    session.conf.set(TASK_ROWS.key, len(POSITIONS) - 1)
    points = pa.table(
        [np.arange(len(POSITIONS)), *POSITIONS.T], names=["point_id", "x", "y"]
    )
    pq.write_table(points, tmp_path / "points")
    return session.read.parquet(str(tmp_path / "points")).coalesce(1)


def test_outlier_sweep_scans_large_shard_in_chunks(one_partition):
    result = kcenter.kcenter_outlier_sweep(one_partition, 20, [3, 7], shards=1)
    expected = [(k, reference_farthest_first(POSITIONS, k)[1]) for k in (3, 7)]
    assert collect_rows(result, "k", "radius") == expected


def test_novelty_model_fits_centers_in_chunks(one_partition):
    centers = NoveltyModel.fit(one_partition, 12).centers
    center_ids, _ = reference_farthest_first(POSITIONS, 12)
    assert collect_rows(centers, "center_rank", "point_id") == list(
        enumerate(center_ids, start=1)
    )


def test_shard_sweep_scans_large_shards_in_chunks(one_partition):
    expected = []
    for shards in (1, 4):
        ids = [np.arange(shard, len(POSITIONS), shards) for shard in range(shards)]
        center_ids = [
            shard[reference_farthest_first(POSITIONS[shard], 5)[0]] for shard in ids
        ]
        coreset = POSITIONS[np.sort(np.concatenate(center_ids))]
        centers = coreset[reference_farthest_first(coreset, 5)[0]]
        expected.append(
            (shards, 5 * shards, distance_matrix(POSITIONS, centers).min(axis=1).max())
        )
    assert (
        collect_rows(kcenter.kcenter_shard_sweep(one_partition, 5, [1, 4])) == expected
    )
