import math

import numpy as np
import pytest

from pointsieve.llm import embedding_dedup, queries
from pointsieve.llm.binary_codes import Codebook, normalize_vectors
from pointsieve.llm.embedding_dedup import SearchConfig, group_similar_vectors
from tests.llm.corpora import (
    assert_columns_preserved,
    in_order,
    min_component_ids,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import collect_rows

COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def make_embeddings(spark, rows):
    return spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, label int"
    )


def reference_dedup(rows, threshold=0.93):
    ids, vectors, labels = zip(*rows)
    unit_vectors = normalize_vectors(np.array(vectors))
    labels = np.array(labels)
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & (
        labels == labels[:, None]
    )
    np.fill_diagonal(adjacency, False)
    min_ids = min_component_ids(ids, zip(*np.nonzero(np.triu(adjacency))))
    return in_order(
        (i, n, min_id, i == min_id)
        for i, n, min_id in zip(ids, adjacency.sum(axis=1), min_ids)
    )


def make_clustered_rows():
    """Generate singletons, loose clusters around the threshold, a dense cluster and duplicates."""
    rng = np.random.default_rng(3)
    centers = rng.normal(size=(41, 24))
    parts = [
        rng.normal(size=(300, 24)),
        np.repeat(centers[:40], 8, axis=0) + 0.27 * rng.normal(size=(320, 24)),
        centers[40] + rng.uniform(0, 0.3, (400, 1)) ** 1.3 * rng.normal(size=(400, 24)),
        centers[40] + 0.35 * rng.normal(size=(40, 24)),
        np.repeat(centers[:2], 50, axis=0),
    ]
    vectors = rng.permutation(np.concatenate(parts)).tolist()
    return [(n, vector, int(n % 7 == 0)) for n, vector in enumerate(vectors)]


def test_similarity_estimates_are_unbiased_and_within_error_bounds():
    pair = np.zeros((2, 48))
    pair[0, 0], pair[1, :2] = 1, (0.93, math.sqrt(1 - 0.93**2))
    errors, margins = [], []
    for seed in range(400):
        codebook = Codebook(48, seed)
        left = codebook.encode(pair[:1], side=0)
        right = codebook.encode(pair[1:], side=1)
        estimate, margin = codebook.compare(left, right, 0.93, risk=0.05)
        errors.append(estimate.item() - 0.93)
        margins.append(margin.item())
    assert abs(np.mean(errors)) < 4 * np.std(errors) / 20
    assert np.mean(-np.array(errors) > margins) <= 0.05
    assert max(margins) < 0.15


@pytest.mark.parametrize("block_rows", [1024, 32])
def test_tiled_search_with_dense_clusters_matches_brute_force(tight_spark, block_rows):
    rows = make_clustered_rows()
    config = SearchConfig(block_rows=block_rows, miss=1e-30)
    assert config.bits(2048) == 0
    result = group_similar_vectors(
        make_embeddings(tight_spark, rows), config, ["label"]
    )
    assert collect_rows(result, *COLUMNS) == reference_dedup(rows)


def test_lsh_counts_each_link_once_and_limits_bands_per_shuffle(spark, monkeypatch):
    rows = make_clustered_rows()
    config = SearchConfig(block_rows=16, miss=1e-7, pass_bands=18)
    assert config.bits(1024) > 0
    shuffle_sizes = []
    original_tiles = embedding_dedup._tiles

    def spy_tiles(entries, block_rows):
        shuffle_sizes.append(entries.count())
        return original_tiles(entries, block_rows)

    monkeypatch.setattr(embedding_dedup, "_tiles", spy_tiles)
    result = group_similar_vectors(make_embeddings(spark, rows), config, ["label"])
    assert collect_rows(result, *COLUMNS) == reference_dedup(rows)
    assert len(shuffle_sizes) > 2 and max(shuffle_sizes) <= config.pass_bands * len(
        rows
    )


def test_cost_per_vector_grows_sublinearly_with_group_size():
    config = SearchConfig()
    assert config.bands(config.bits(10**10)) < 10 * config.bands(config.bits(10**6))
    assert 10**10 / 2 ** config.bits(10**10) < config.block_rows


def test_high_dimensional_vectors_exactly_at_threshold_are_linked(spark):
    prefixes = [[1.0, 0.0], [3.0, 4.0], [3.0, -4.000001]]
    rows = [(n, prefix + [0.0] * 998, 1) for n, prefix in enumerate(prefixes)]
    result = group_similar_vectors(
        make_embeddings(spark, rows), SearchConfig(threshold=0.6)
    )
    assert collect_rows(result, "vec_id", "component_id") == [(0, 0), (1, 0), (2, 2)]


def test_invalid_or_mismatched_vectors_are_not_linked(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    rows += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (None, [1.0, 1.0], 1)]
    rows += [(22, [1.0, 1.0, 0.0], 1), (23, [-1.0, -1.0], 1)]
    expected_singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [(30, [1.0, 1.0], 1)] * 2 + [
        (31, [1e300, 1e300], 1),
        (32, [1e-300, 1e-300], 1),
    ]
    expected_linked = [
        (30, 3, 30, True),
        (30, 3, 30, True),
        (31, 3, 30, False),
        (32, 3, 30, False),
    ]
    embeddings = with_conflicting_columns(
        make_embeddings(spark, rows), "group", "vector", "N_links"
    )
    result = group_similar_vectors(embeddings, by=["label"])
    assert collect_rows(result, *COLUMNS) == in_order(
        expected_singletons + expected_linked
    )
    assert_columns_preserved(result)


def test_empty_table(spark):
    assert group_similar_vectors(make_embeddings(spark, [])).count() == 0


def test_query_on_stored_embeddings(spark, medium_tables):
    rows = read_stored_rows(medium_tables, "embeddings", "vec_id", "embedding", "label")
    assert collect_rows(
        queries.similar_embeddings(spark, medium_tables)
    ) == reference_dedup(rows)
