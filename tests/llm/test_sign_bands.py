import math

import numpy as np
import pytest

from pointsieve.llm import embedding_dedup
from pointsieve.llm.binary_codes import normalize_vectors
from pointsieve.llm.sign_bands import SearchConfig, choose_band_width, plan_bands
from tests.llm.test_embedding_dedup import COLUMNS, reference_dedup, make_embeddings
from tests.support import collect_rows


def make_clustered_vectors(num_rows, cosine=0.75, dimensions=64, seed=0):
    """Generate unit vectors around the first axis with pairwise similarity of about ``cosine``."""
    vectors = np.random.default_rng(seed).normal(size=(num_rows, dimensions))
    vectors *= math.sqrt((1 - cosine) / dimensions)
    vectors[:, 0] += math.sqrt(cosine)
    return normalize_vectors(vectors)


def make_vectors_at_cosine(unit_vectors, cosine):
    """For each unit vector, generate a random one with exactly the given cosine similarity."""
    orthogonal = np.random.default_rng(1).normal(size=unit_vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal
        - (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def fit_band_width(vectors, config):
    sample = vectors[: config.sample_rows]
    return choose_band_width(sample, np.full(len(sample), -1), len(vectors), config)


def compute_band_keys(vectors, bits, num_rows, config):
    return (
        config.keys(vectors, band, bits, num_rows) for band in range(config.bands(bits))
    )


def bucket_pairs(vectors, config):
    keys = compute_band_keys(
        vectors, fit_band_width(vectors, config), len(vectors), config
    )
    return sum((sizes * (sizes - 1) // 2).sum() for sizes in map(np.bincount, keys))


def test_candidate_pairs_grow_subquadratically_for_clustered_vectors():
    # The pair count varies by about 10% with the random hyperplanes, so sum over several seeds.
    sizes = (5_000, 20_000)
    configs = [SearchConfig(block_rows=8, seed=seed) for seed in range(4)]
    pair_counts = [
        [bucket_pairs(make_clustered_vectors(size), config) for config in configs]
        for size in sizes
    ]
    assert all(
        max(counts) < math.comb(size, 2) for counts, size in zip(pair_counts, sizes)
    )
    assert sum(pair_counts[1]) <= 9 * sum(pair_counts[0])


@pytest.mark.parametrize("cosine", [0.0, 0.5, 0.75, 0.9, 0.999])
def test_candidate_pairs_never_exceed_brute_force(cosine):
    assert bucket_pairs(
        make_clustered_vectors(20_000, cosine), SearchConfig()
    ) <= math.comb(20_000, 2)


def test_fitted_band_width_preserves_recall_at_threshold():
    vectors = make_clustered_vectors(5_000)
    config = SearchConfig(block_rows=8, miss=0.01)
    bits = fit_band_width(vectors, config)
    assert bits > config.bits(len(vectors))
    keys_by_side = (
        compute_band_keys(side, bits, len(vectors), config)
        for side in (vectors, make_vectors_at_cosine(vectors, 0.93))
    )
    assert (
        np.any(list(map(np.equal, *keys_by_side)), axis=0).mean() >= 1 - 2 * config.miss
    )


def test_duplicate_cluster_does_not_skew_band_width():
    sample = make_clustered_vectors(1024, 0.0)
    config = SearchConfig()
    cluster_ids = np.where(np.arange(1024) % 3, -1, 0)
    sample[cluster_ids == 0] = sample[0]
    assert (
        abs(choose_band_width(sample, cluster_ids, 10**7, config) - config.bits(10**7))
        <= 2
    )
    assert choose_band_width(
        sample[:1], cluster_ids[:1], 10**7, config
    ) == config.bits(10**7)


def test_per_label_band_widths_find_all_similar_pairs(tight_spark, monkeypatch):
    vector_sets = [
        make_clustered_vectors(800, 0.0, 24),
        make_clustered_vectors(800, 0.75, 24),
        make_clustered_vectors(30, 0.9, 24),
    ]
    vector_sets = [
        np.concatenate(
            [vectors, make_vectors_at_cosine(vectors[:90], 0.95), vectors[:3]]
        )
        for vectors in vector_sets
    ]
    labelled = [
        (vector, label)
        for label, vectors in enumerate(vector_sets)
        for vector in vectors.tolist()
    ]
    rows = [(n, *row) for n, row in enumerate(labelled)]
    band_widths = {}

    def plan_bands_spy(nodes, config):
        plans, bands = plan_bands(nodes, config)
        band_widths.update(collect_rows(plans.frame, "group.by0", "bits"))
        return plans, bands

    monkeypatch.setattr(embedding_dedup, "plan_bands", plan_bands_spy)
    config = SearchConfig(block_rows=24, pass_bands=32, sample_rows=300)
    embeddings = make_embeddings(tight_spark, rows)
    result = embedding_dedup.group_similar_vectors(embeddings, config, ["label"])
    assert collect_rows(result, *COLUMNS) == reference_dedup(rows)
    assert band_widths[0] > 0 and band_widths[1] == band_widths[2] == 0
