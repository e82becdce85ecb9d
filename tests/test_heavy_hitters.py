from collections import Counter

import numpy as np
import pytest

from pointsieve.operators import heavy_hitters as module
from pointsieve.operators.heavy_hitters import heavy_hitters, misra_gries
from tests.support import make_frame, make_items, collect_rows


def reference_frequent_items(items, phi: float) -> list[tuple]:
    frequencies = [
        (item, n, n / len(items)) for item, n in sorted(Counter(items).items())
    ]
    return [
        (*row, rank)
        for rank, row in enumerate((r for r in frequencies if r[2] >= phi), 1)
    ]


@pytest.mark.parametrize(("size", "partitions"), [(1, 1), (9, 1), (9, 7), (5000, 3)])
def test_misra_gries_error_bound_holds_for_any_partitioning(spark, size, partitions):
    items = np.random.default_rng(3).zipf(1.3, 140_000).clip(max=4000)
    (counters_df, max_rows), error = misra_gries(
        make_items(spark, items).repartition(partitions), size
    )
    counters = dict(collect_rows(counters_df))
    assert len(counters) <= max_rows <= size and error <= len(items) / (size + 1)
    assert all(
        0 <= n - counters.get(item, 0) <= error
        for item, n in Counter(items.tolist()).items()
    )


def test_finds_items_at_threshold_despite_rare_items_and_replays(either_spark):
    items = [2**63 - 1] * 70 + [-(2**63)] * 69 + [0] * 200 + list(range(1, 662))
    log_df = make_items(either_spark, [*items, None]).selectExpr(
        "seq * 5 - 2000 AS seq", "item"
    )
    arrivals = log_df.union(log_df.filter("item < 0")).repartition(4)
    assert collect_rows(heavy_hitters(arrivals, 0.07)) == reference_frequent_items(
        items, 0.07
    )


def test_replayed_rare_items_do_not_mask_frequent_item(spark):
    items = [0] * 30 + list(range(1, 71))
    log_df = make_items(spark, items).selectExpr(
        "*", "explode(sequence(1, if(item = 0, 1, 200)))"
    )
    log_df = log_df.coalesce(1)
    assert 0 not in dict(collect_rows(misra_gries(log_df, 8).table.frame))
    assert collect_rows(heavy_hitters(log_df, 0.3)) == [(0, 30, 0.3, 1)]


def test_recount_stays_small_for_high_cardinality_input(spark, monkeypatch):
    original_recount = module._recount
    recount_sizes = []

    def spy_recount(arrivals, candidates):
        recount_sizes.append(
            (result := original_recount(arrivals, candidates))[0].count()
        )
        return result

    monkeypatch.setattr(module, "_recount", spy_recount)
    log_df = spark.range(300_000).selectExpr(
        "id AS seq", "if(id % 3 = 0, -1, id) AS item"
    )
    assert collect_rows(heavy_hitters(log_df, 0.1)) == [
        (-1, 100_000, 1 / 3, 1)
    ] and recount_sizes == [2]


def test_supports_string_items_and_empty_stream(spark):
    string_items = make_frame(spark, seq=[1, 2, 3, 3], item=["b", "a", "b", "b"])
    assert collect_rows(heavy_hitters(string_items, 0.3)) == reference_frequent_items(
        "bab", 0.3
    )
    assert collect_rows(heavy_hitters(string_items.limit(0), 1)) == []
