from collections import Counter

import pytest

from pointsieve.llm import queries
from pointsieve.llm.mixing import plan_mix, apply_mix
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    in_order,
    make_docs,
    read_stored_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_rows


def corpus(**counts):
    """Return the given number of document rows per source, each with 1 to 19 words."""
    sources = [source for source, count in counts.items() for _ in range(count)]
    return [(n, "w " * (1 + n % 19), "en", source) for n, source in enumerate(sources)]


def reference_targets(sizes, budget=1.5):
    """Allocate the budget by weights 3, 1, 2, iteratively redistributing capped sources' excess."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (3, 1, 2)[index % 3] for index, name in enumerate(names)}
    targets, remaining = {}, budget * sum(sizes.values())
    while True:
        shares = {
            name: remaining * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped = [name for name in shares if shares[name] > 2 * sizes[name]]
        if not capped:
            return targets | shares
        for name in capped:
            targets[name], remaining = 2 * sizes[name], remaining - 2 * sizes[name]
            del weights[name]


def assert_mix_matches_targets(plan, rows):
    sizes = Counter()
    max_doc_sizes = Counter()
    sampled_sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))
        max_doc_sizes[source] = max(max_doc_sizes[source], len(split_words(text)))
    targets = reference_targets(sizes)
    actual = plan.collect()
    expected = in_order((row[0], len(split_words(row[1]))) for row in rows)
    assert in_order((row.doc_id, row.size) for row in actual) == expected
    for row in actual:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken == row.copies * row.size and 0 <= row.copies <= 2
        sampled_sizes[row.source] += row.taken
    assert all(
        abs(sampled_sizes[name] - targets[name]) <= max_doc_sizes[name] / 2 + 1e-6
        for name in sizes
    )


@pytest.mark.parametrize("bucket_bits", [3, 10])
def test_sources_reach_their_targets(either_spark, bucket_bits):
    rows = corpus(**{"B": 40, "a": 3000, "b": 900, "é": 700, "～": 500, "😀": 800})
    plan = plan_mix(
        make_docs(either_spark, rows), **queries.MIX, bucket_bits=bucket_bits
    )
    assert_mix_matches_targets(plan, rows)


def test_sampling_is_deterministic_and_monotonic_in_budget(spark):
    docs = make_docs(spark, corpus(a=500, b=700, c=9))
    weights = {"a": 1, "b": 2.5}
    small, repartitioned, large = (
        collect_rows(plan_mix(df, weights, budget), "doc_id", "copies", "source")
        for df, budget in ((docs, 0.6), (docs.repartition(7), 0.6), (docs, 1.2))
    )
    assert small == repartitioned != large
    assert all(
        small_row[1] <= large_row[1] for small_row, large_row in zip(small, large)
    )
    assert not any(copies for _, copies, source in large if source == "c")


def test_oversized_budget_is_capped_at_max_repeats(spark):
    plan = plan_mix(
        make_docs(spark, corpus(a=5, b=2)), [1], 9, max_repeats=3, size="n_chars"
    )
    expected = [(doc_id, copy) for doc_id in range(7) for copy in range(3)]
    assert collect_rows(apply_mix(plan), "doc_id", "copy") == expected


def test_handles_edge_cases_and_conflicting_columns(spark):
    rows = [*corpus(a=200, b=300), *((*row, None, None) for row in EDGE_CASE_ROWS)]
    rows += [(900, None, None, "empty"), (901, "w " * 300_000, "en", "long")]
    docs = with_conflicting_columns(make_docs(spark, rows), "Size", "draw", "target")
    plan = plan_mix(docs, **queries.MIX)
    assert_mix_matches_targets(plan, rows)
    assert_columns_preserved(apply_mix(plan))


@pytest.mark.parametrize(
    "rows", [[], [(1, None, "en", "a")]], ids=["no rows", "no words"]
)
def test_handles_empty_corpus(spark, rows):
    assert_mix_matches_targets(plan_mix(make_docs(spark, rows), **queries.MIX), rows)


def test_query_matches_targets_on_stored_documents(spark, medium_tables):
    rows = read_stored_rows(
        medium_tables, "documents", "doc_id", "text", "lang", "source"
    )
    assert_mix_matches_targets(queries.source_mix(spark, medium_tables), rows)


def test_sampling_matches_sequential_scan_in_hash_order(spark):
    plan = plan_mix(
        make_docs(spark, corpus(a=300, b=500, c=200)), (3, 1, 2), bucket_bits=3
    )
    hashed_df = plan.selectExpr(
        "*", "shiftrightunsigned(xxhash64(0L, doc_id, text), 2) AS draw"
    )
    cumulative_sizes = Counter()
    for row in sorted(hashed_df.collect(), key=lambda row: row.draw):
        full_repeats, remainder = divmod(row.target, row.source_size)
        assert row.copies == full_repeats + (
            cumulative_sizes[row.source] + row.size / 2 <= remainder
        )
        cumulative_sizes[row.source] += row.size
