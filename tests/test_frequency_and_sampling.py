from collections import Counter

import numpy as np
import pytest

from pointsieve.functions.draws import uniform_hash
from pointsieve.operators import comparison, frequency, reservoir, sticky
from pointsieve.operators.sweeps import explode_param_values
from pointsieve.parameters import FrequentItemParams
from tests.support import collect_column, make_items, collect_rows

GOAL = FrequentItemParams(phi=0.1, eps=0.05, delta=0.1)
STREAM = np.random.default_rng(8).zipf(1.6, 1500).tolist()


def test_item_exactly_at_threshold_is_frequent(spark):
    items = make_items(spark, [1] * 7 + [2] * 6 + list(range(10, 97)))
    assert collect_rows(frequency.frequent_items(items, phi=0.07)) == [(1, 7, 0.07, 1)]


def test_supports_string_items(spark):
    string_items = make_items(spark, [1, 1, 2, 3]).selectExpr(
        "seq", "concat('w', item) AS item"
    )
    report = comparison.compare_frequent_item_methods(
        comparison.summarize_stream(
            string_items, FrequentItemParams(0.5, 0.1, 0.1), seed=0
        )
    )
    assert ("sticky", "w1", 2, "+", 1) in collect_rows(report)


def test_empty_stream_returns_zero_totals(spark):
    empty_df = make_items(spark, []).selectExpr("*", "0 AS port")
    assert collect_rows(frequency.item_stats(empty_df, "port")) == [
        (None, 0, 0, 0, 0, 0)
    ]
    assert collect_rows(frequency.approx_distinct_items(empty_df, "port")) == [
        (None, 0)
    ]
    assert collect_rows(frequency.frequent_items_sweep(empty_df, [0.5])) == [
        (0.5, 0, 0, 0)
    ]
    summary = comparison.summarize_frequent_item_methods(
        comparison.summarize_stream(empty_df, GOAL, seed=0)
    )
    assert collect_rows(summary.drop("method")) == [(0, 0, 0)] * 3


def test_sticky_sample_matches_sequential_reference(either_spark):
    items = make_items(either_spark, STREAM).repartition(4)
    items_with_draws = items.selectExpr(
        "seq", "item", f"{uniform_hash(3, 'sticky', 'seq')} AS draw"
    )
    first_sampled_seq, counts = {}, Counter()
    for seq, item, draw in collect_rows(items_with_draws):
        if draw < sticky.stream_sampling_rate(GOAL, len(STREAM)):
            first_sampled_seq.setdefault(item, seq)
        counts[item] += item in first_sampled_seq
    expected = sorted(
        (item, seq, counts[item]) for item, seq in first_sampled_seq.items()
    )
    assert len(expected) < len(set(STREAM))
    assert (
        collect_rows(sticky.sticky_sample(items, len(STREAM), GOAL, seed=3)) == expected
    )


def test_reservoir_samples_positions_uniformly(spark):
    trials = explode_param_values(make_items(spark, [0] * 40), "trial", range(400))
    samples = reservoir.sample_by_lowest_keys(
        reservoir.with_random_keys(trials, 0, "trial"), 10, ["trial"]
    )
    position_counts = np.bincount(collect_column(samples, "seq"))[1:]
    chi_square = ((position_counts - 100) ** 2 / (100 * 0.75)).sum()
    assert position_counts.sum() == 4000 and 15 < chi_square < 75


@pytest.mark.parametrize("copies", [1, 9])
def test_reservoir_sample_is_independent_of_replays_and_partitioning(spark, copies):
    items = make_items(spark, STREAM)
    replayed = explode_param_values(items, "copy", range(copies)).repartition(5)
    sample = collect_rows(reservoir.reservoir_sample(items, 20, seed=1))
    assert (
        collect_rows(reservoir.reservoir_sample_arrivals(replayed, 20, seed=1))
        == sample
    )
    assert collect_rows(reservoir.reservoir_sample(items, 20, seed=2)) != sample


def test_reservoir_size_is_derived_from_phi():
    assert [
        FrequentItemParams(phi, 0.001, 0.1).reservoir_size for phi in (1, 0.4, 0.01)
    ] == [1, 3, 100]


@pytest.mark.parametrize(
    "phi, eps, delta",
    [(1.1, 0.1, 0.1), (0.1, 0.1, 0.1), (0.1, 0, 0.1), (1, 0.1, 0), (1, 0.1, 1)],
)
def test_rejects_invalid_frequent_item_params(phi, eps, delta):
    with pytest.raises(ValueError):
        FrequentItemParams(phi, eps, delta)
