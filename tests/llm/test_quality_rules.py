import random
from collections import Counter

import numpy as np
import pytest

from pointsieve.llm import queries
from pointsieve.llm.quality_rules import (
    QualityRule,
    apply_cutoffs,
    fit_cutoffs,
    apply_quality_rules,
    compute_document_metrics,
    merge_sketches,
    build_metric_sketches,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    in_order,
    make_docs,
    with_doc_ids,
    prose,
    read_stored_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_rows

COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def reference_metrics(rows):
    for doc_id, text, *_ in rows:
        words = split_words(text := text or "")
        lines = [line for line in text.split("\n") if split_words(line)]
        ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        ngram_counts = Counter(ngrams)
        repeated = {
            i + j
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for j in range(5)
        }
        counts = sum(map(len, words)), sum(map(text.count, "#*$%&|<>"))
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        yield doc_id, len(words), *counts, len(lines) - len(set(lines)), len(
            repeated
        ), failed


def make_symbol_heavy_text(seed):
    return prose(seed, 80).replace(" ", " | ", 40)


def test_metrics_match_reference(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "b ", "#\n", "\r\n", " "], k=n)) for n in range(90)
    ]
    texts += ["a " * 5, "a " * 6, prose(1, 150_000) + prose(1, 50), "ha " * 100_000]
    rows = [*EDGE_CASE_ROWS, *with_doc_ids(texts)]
    metrics = compute_document_metrics(make_docs(spark, rows))
    assert collect_rows(metrics, *COLUMNS) == in_order(reference_metrics(rows))


def test_exactly_20_percent_repeated_words_passes(spark):
    texts = [
        " ".join(["a b c d e", *map(str, range(n)), "a b c d e"]) for n in (40, 39)
    ]
    metrics = compute_document_metrics(make_docs(spark, with_doc_ids(texts)))
    assert collect_rows(metrics, "doc_id", "base_failed") == [(0, False), (1, True)]


def test_cutoffs_are_source_specific(either_spark):
    rows = [(n, prose(n, 80), "en", "news") for n in range(400)]
    rows += [(n, make_symbol_heavy_text(n), "en", "tables") for n in range(400, 460)]
    rows += [(n, make_symbol_heavy_text(n), None, None) for n in range(460, 520)]
    rows += [
        (600, make_symbol_heavy_text(400), "en", "news"),
        (601, make_symbol_heavy_text(400), "en", "tiny"),
    ]
    rows += [
        (602, prose(0, 80).upper(), "xx", "news"),
        (603, prose(0, 80), "xx", "news"),
    ]
    rejected = apply_quality_rules(make_docs(either_spark, rows)).filter("NOT kept")
    expected = [(600, ["symbols"]), (601, ["symbols"]), (602, ["capitals"])]
    assert collect_rows(rejected, "doc_id", "failed_rules") == expected


def test_sketches_merge_exactly_and_approximate_quartiles(spark):
    sizes = np.random.default_rng(0).integers(10, 400, 500)
    metrics = compute_document_metrics(
        make_docs(spark, with_doc_ids(prose(n, n) for n in sizes.tolist()))
    )
    rules = [QualityRule("size", "n_words", 0, two_sided=True)]
    partial_sketches = [
        build_metric_sketches(metrics.filter(f"doc_id % 2 = {parity}"), rules)
        for parity in (0, 1)
    ]
    merged = merge_sketches(*partial_sketches)
    assert collect_rows(merged) == collect_rows(build_metric_sketches(metrics, rules))
    cutoff = fit_cutoffs(merged, rules, tolerance=1e-9).first().cutoffs["size"]
    quartiles = np.quantile(sizes, [0.25, 0.75], method="inverted_cdf")
    assert [cutoff.low, cutoff.high] == pytest.approx(quartiles, rel=0.01)


def test_filtering_matches_reference_iqr_and_cutoffs_are_inclusive(spark):
    sizes = {
        "short": [*range(20, 80), 150, 210, 400],
        "long": [*range(100, 160), 210, 400],
    }
    rows = [(n, prose(n, n), "en", source) for source in sizes for n in sizes[source]]
    rules = [QualityRule("size", "n_words", 0)]
    expected = []
    for source, counts in sizes.items():
        q1, q3 = np.quantile(counts, [0.25, 0.75], method="inverted_cdf")
        expected += [(source, n, n <= q3 + 4 * (q3 - q1)) for n in counts]
    result = apply_quality_rules(make_docs(spark, rows), rules)
    assert collect_rows(result, "source", "doc_id", "kept") == sorted(expected)

    cutoffs_expr = "map('size', (21D AS low, 22D AS high))"
    cutoffs = spark.sql(
        f"SELECT 'en' AS lang, 'short' AS source, {cutoffs_expr} AS cutoffs"
    )
    filtered = apply_cutoffs(result, cutoffs, rules).filter("kept AND source = 'short'")
    assert collect_rows(filtered, "doc_id") == [(21,), (22,)]


def test_handles_edge_cases_conflicting_columns_and_empty_input(spark):
    result = apply_quality_rules(
        with_conflicting_columns(
            make_docs(spark, EDGE_CASE_ROWS), "Kept", "words", "cutoffs"
        )
    )
    assert collect_rows(result.filter("kept"), "doc_id") == [
        (None,),
        (-5,),
        (-5,),
        (-4,),
        (-4,),
    ]
    assert_columns_preserved(result)
    assert apply_quality_rules(make_docs(spark, [])).collect() == []


def test_query_agrees_with_unseen_labels(spark, medium_tables):
    result = queries.quality_verdicts(spark, medium_tables)
    rows = read_stored_rows(medium_tables, "documents", "doc_id", "text")
    assert collect_rows(result, *COLUMNS) == in_order(reference_metrics(rows))
    rows_by_id = {row.doc_id: row for row in result.collect()}
    labels = read_stored_rows(medium_tables, "labels", "doc_id", "quality")
    good_passed = [
        rows_by_id[n].kept
        for n, quality in labels
        if quality and not rows_by_id[n].base_failed
    ]
    bad_passed = [rows_by_id[n].kept for n, quality in labels if not quality]
    assert np.mean(good_passed) > 0.98 and np.mean(bad_passed) < 0.05
