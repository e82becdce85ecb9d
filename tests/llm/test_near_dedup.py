import random
import re
from itertools import combinations
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from pointsieve.llm import near_dedup, queries
from pointsieve.llm.frames import checkpoint_and_count
from pointsieve.llm.graph import connected_components
from pointsieve.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from pointsieve.llm.similarity_sketch import (
    min_matching_bins,
    hash_shingles,
    sketch_sets,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    in_order,
    min_component_ids,
    make_docs,
    with_doc_ids,
    prose,
    read_stored_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import make_frame, collect_rows

COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def shingles(text, width):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[i : i + width])
        for i in range(max(1, len(words) - width + 1))
        if words
    }


def reference_dedup(rows, width):
    ids = [row[0] for row in rows]
    sets = [shingles(row[1], width) for row in rows]
    valid_indices = [n for n in range(len(rows)) if sets[n] and ids[n] is not None]
    edges = [
        (a, b)
        for a, b in combinations(valid_indices, 2)
        if 100 * (overlap := len(sets[a] & sets[b]))
        >= 80 * (len(sets[a]) + len(sets[b]) - overlap)
    ]
    component_ids = min_component_ids(ids, edges)
    return in_order(
        (i, len(s), min_id, i == min_id)
        for i, s, min_id in zip(ids, sets, component_ids)
    )


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def test_singleton_set_fills_every_sketch_bin():
    sets = [np.array([element], np.uint64) for element in range(50)]
    assert (sketch_sets(sets, 64, seed=0) != 2**64 - 1).all()


@pytest.mark.parametrize("size", [10, 100, 2000])
def test_matching_bins_estimate_jaccard_similarity(size):
    elements = np.random.default_rng(size).integers(
        2**63, size=(300, size), dtype=np.uint64
    )
    left = sketch_sets(elements[:, size // 10 :], 160, seed=1)
    right = sketch_sets(elements[:, : -size // 10], 160, seed=1)
    match_counts = (left == right).sum(axis=1)
    assert match_counts.mean() == pytest.approx(128, abs=1)
    assert match_counts.std() < 1.1 * (160 * 0.8 * 0.2) ** 0.5
    assert 64 < min_matching_bins(0.8, 160, 1e-9) <= match_counts.min()


def test_hashes_all_shingles_of_multi_megabyte_text():
    text = prose(5, 400_000)
    assert len(hash_shingles(text.encode(), 4)) == len(shingles(text, 4))


def test_threshold_boundary_case_folding_and_short_texts(spark):
    texts = ["a b c d", "a b c d e", "f g h", "f g h i", "Ü x", "ü X", "Ü  X\n"]
    result = group_near_duplicates(
        make_docs(spark, with_doc_ids(texts)), SimilarityConfig(words=1)
    )
    assert [row[1] for row in collect_rows(result, "doc_id", "component_id")] == [
        0,
        0,
        2,
        3,
        4,
        5,
        4,
    ]


@pytest.mark.parametrize("bucket_pairs", [0, 10**9])
def test_clusters_chains_and_shared_passage_match_reference(tight_spark, bucket_pairs):
    base = prose(1, 200)
    passage = prose(2, 60)
    chain = prose(3, 900).split()
    texts = [apply_random_edits(base, seed, seed % 9) for seed in range(150)]
    texts += [f"{passage} {prose(seed, 1 + seed % 25)}" for seed in range(100, 220)]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 800, 8)]
    texts += [prose(4, 30)] * 60
    random.Random(0).shuffle(texts)
    rows = [*with_doc_ids(texts), *EDGE_CASE_ROWS, (None, base)]
    result = group_near_duplicates(
        make_docs(tight_spark, rows), SimilarityConfig(words=4), bucket_pairs
    )
    assert collect_rows(result, *COLUMNS) == reference_dedup(rows, 4)


def test_candidate_pairs_scale_near_linearly_on_templated_texts(spark, monkeypatch):
    def make_templated_text(seed):
        rng = random.Random(seed)
        return " ".join(f"w{n}v{rng.randrange(3) * (n % 15 == 7)}" for n in range(300))

    def spy_cross_pairs(*args, **kwargs):
        pair_counts[-1] += (pairs := cross_pairs(*args, **kwargs)).count()
        return pairs

    pair_counts = []
    cross_pairs = near_dedup._cross_pairs
    monkeypatch.setattr(near_dedup, "_cross_pairs", spy_cross_pairs)
    for count in (1000, 500):
        pair_counts.append(0)
        rows = with_doc_ids(map(make_templated_text, range(count)))
        result = group_near_duplicates(
            make_docs(spark, rows), SimilarityConfig(words=4)
        )
    assert collect_rows(result, *COLUMNS) == reference_dedup(rows, 4)
    assert (
        pair_counts[0] <= 2.5 * pair_counts[1] and pair_counts[0] < 1000 * 999 / 8
    ), pair_counts


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    base = prose(1, 20_000)
    rows = [
        (1, base),
        (1, base),
        (2, apply_random_edits(base, 0, 5)),
        (3, None),
        (4, None),
        (None, base),
    ]
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(make_docs(spark, rows), "kept")
    )
    assert collect_rows(deduplicated, "doc_id", "kept") == [
        (n, "kept") for n in (None, 1, 3, 4)
    ]


def test_handles_conflicting_columns_and_empty_input(spark):
    docs = with_conflicting_columns(
        make_docs(spark, EDGE_CASE_ROWS), "KEPT", "size", "digest"
    )
    assert_columns_preserved(group_near_duplicates(docs))
    assert group_near_duplicates(make_docs(spark, [])).count() == 0


def test_connected_components_on_long_chain_and_star(tight_spark):
    edges = [(n, n + 1) for n in range(600)] + [(1000, n) for n in range(1001, 1400)]
    a, b = zip(*edges)
    components = connected_components(
        checkpoint_and_count(make_frame(tight_spark, a=a, b=b))
    ).frame
    version_dir = Path(urlparse(components.inputFiles()[0]).path).parent
    assert version_dir.name != "0" and list(version_dir.parent.iterdir()) == [
        version_dir
    ]
    labels = dict(collect_rows(components))
    assert len(labels) == 1001 and len(set(labels.values())) == 2
    assert all(labels[a] == labels[b] for a, b in edges)


def test_query_matches_reference_on_stored_documents(spark, medium_tables):
    rows = read_stored_rows(medium_tables, "documents", "doc_id", "text")
    assert collect_rows(
        queries.near_duplicates(spark, medium_tables)
    ) == reference_dedup(rows, 4)
