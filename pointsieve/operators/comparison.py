"""Evaluation of reservoir and sticky sampling against the exact frequent items."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointsieve.functions.geometry import operand
from pointsieve.operators.frequency import (
    is_frequent,
    item_counts,
    max_frequent_item_count,
    add_item_rank,
)
from pointsieve.operators.joins import sized_join, union_all
from pointsieve.operators.reservoir import (
    sample_by_lowest_keys,
    reservoir_frequent_items,
    reservoir_sample,
    with_random_keys,
)
from pointsieve.operators.sticky import (
    sample_admissions,
    count_since_admission,
    sticky_frequent_items,
    sticky_sample,
    stream_sampling_rate,
)
from pointsieve.operators.sweeps import explode_param_values, create_param_rows
from pointsieve.parameters import FrequentItemParams, require_count
from pointsieve.scratch import SizedFrame, materialize_sized


@dataclass(frozen=True)
class StreamSummaries:
    """Exact, reservoir and sticky summaries of the same stream of ``length`` items."""

    goal: FrequentItemParams
    length: int
    histogram: DataFrame
    reservoir: DataFrame
    sticky: DataFrame


def summarize_stream(
    items: DataFrame, params: FrequentItemParams, seed: int
) -> StreamSummaries:
    """Run exact counting, reservoir sampling and sticky sampling on a stored stream."""
    items, length = materialize_sized(items.select("seq", "item"))
    return StreamSummaries(
        params,
        length,
        item_counts(items),
        reservoir_sample(items, params.reservoir_size, seed),
        sticky_sample(items, length, params, seed),
    )


def sampled_estimates(summaries: StreamSummaries) -> SizedFrame:
    """Return ``method`` and ``item`` for every item that either sampler reports as frequent."""
    params = summaries.goal
    reservoir = reservoir_frequent_items(summaries.reservoir)
    sticky = sticky_frequent_items(summaries.sticky, summaries.length, params)
    estimates = reservoir.selectExpr("'reservoir' AS method", "item").union(
        sticky.selectExpr("'sticky'", "item")
    )
    return SizedFrame(
        estimates,
        params.reservoir_size + max_frequent_item_count(params.phi - params.eps),
    )


def label_estimates(estimates: SizedFrame, summaries: StreamSummaries) -> DataFrame:
    """Add ``true_cnt`` and ``flag`` (``+`` for a true positive, else ``-``) to each estimate."""
    frequent_expr = is_frequent("cnt", summaries.length, summaries.goal.phi)
    return sized_join(summaries.histogram, estimates, ["item"]).selectExpr(
        *estimates.frame.columns,
        "cnt AS true_cnt",
        f"if({frequent_expr}, '+', '-') AS flag",
    )


def compare_frequent_item_methods(summaries: StreamSummaries) -> DataFrame:
    """Return every method's results as ``method``, ``item``, ``true_cnt``, ``flag``, ``rank``."""
    exact_df = summaries.histogram.filter(
        is_frequent("cnt", summaries.length, summaries.goal.phi)
    ).selectExpr("'exact' AS method", "item", "cnt AS true_cnt", "'+' AS flag")
    sampled_df = label_estimates(sampled_estimates(summaries), summaries)
    return add_item_rank(exact_df.union(sampled_df), ["method"])


def summarize_frequent_item_methods(summaries: StreamSummaries) -> DataFrame:
    """Return ``n_items``, ``structure_size`` and ``n_reported`` for each ``method``."""
    params, length = summaries.goal, summaries.length
    threshold = operand(params.sticky_threshold(length))
    methods = {
        "exact": (
            summaries.histogram,
            f"count_if({is_frequent('cnt', length, params.phi)})",
        ),
        "reservoir": (summaries.reservoir, "count(DISTINCT item)"),
        "sticky": (summaries.sticky, f"count_if(cnt >= {threshold})"),
    }
    return union_all(
        summary_df.selectExpr(
            f"'{method}' AS method",
            f"{length}L AS n_items",
            "count(*) AS structure_size",
            f"{n_reported_expr} AS n_reported",
        )
        for method, (summary_df, n_reported_expr) in methods.items()
    )


def get_stored_item_counts(summaries: StreamSummaries) -> DataFrame:
    """Return ``method``, ``item`` and the stored ``cnt`` for every item in the three summaries."""
    counts_by_method = {
        "exact": summaries.histogram,
        "reservoir": item_counts(summaries.reservoir),
        "sticky": summaries.sticky,
    }
    return union_all(
        counts.selectExpr(f"'{method}' AS method", "item", "cnt")
        for method, counts in counts_by_method.items()
    )


def sticky_epsilon_sweep(
    items: DataFrame, params: FrequentItemParams, epsilons: Sequence[float], seed: int
) -> DataFrame:
    """Return the sticky ``table_size`` and true and false positive counts for each ``eps``.

    ``n_true`` is at most ``n_frequent``. ``n_false`` is at most ``n_borderline``, the number of
    items that are below the frequency threshold but within ``eps`` of it.
    """
    items, length = materialize_sized(items.select("seq", "item"))
    rate_cases = "".join(
        f" WHEN {operand(eps)} THEN {operand(stream_sampling_rate(replace(params, eps=eps), length))}"
        for eps in epsilons
    )
    admissions = sample_admissions(
        explode_param_values(items, "eps", epsilons),
        f"CASE eps{rate_cases} END",
        seed,
        ["eps"],
    )
    candidates = item_counts(items).selectExpr("item", "cnt AS true_cnt")
    candidates = candidates.filter(
        f"true_cnt >= {operand((params.phi - max(epsilons)) * length)}"
    )
    joined_counts = count_since_admission(items, admissions).join(
        explode_param_values(candidates, "eps", epsilons), ["eps", "item"], "full"
    )

    frequent_expr = is_frequent("true_cnt", length, params.phi)
    threshold = f"({operand(params.phi)} - eps) * {length}"
    return (
        union_all(
            [joined_counts, create_param_rows(items.sparkSession, "eps", epsilons)]
        )
        .groupBy("eps")
        .agg(
            F.expr(f"count_if({frequent_expr}) AS n_frequent"),
            F.expr(
                f"count_if(NOT {frequent_expr} AND true_cnt >= {threshold}) AS n_borderline"
            ),
            F.expr("count(cnt) AS table_size"),
            F.expr(f"count_if({frequent_expr} AND cnt >= {threshold}) AS n_true"),
            F.expr(f"count_if(NOT {frequent_expr} AND cnt >= {threshold}) AS n_false"),
        )
    )


def sampler_accuracy_trials(
    items: DataFrame, params: FrequentItemParams, n_trials: int, seed: int
) -> DataFrame:
    """Return ``n_found``, the number of trials that reported each truly frequent item, per sampler.

    All trials share the same scans; only the few rows sampled by each trial are shuffled.
    """
    require_count("trials", n_trials, at_least=1)
    items, length = materialize_sized(items.select("seq", "item"))
    trial_items = explode_param_values(items, "trial", range(n_trials))
    samples = _sample_reservoir_trials(
        trial_items, length, params.reservoir_size, n_trials, seed
    )
    admissions = sample_admissions(
        trial_items, stream_sampling_rate(params, length), seed, ["trial"]
    )
    estimates = {
        "reservoir": reservoir_frequent_items(samples, ["trial"]),
        "sticky": sticky_frequent_items(
            count_since_admission(items, admissions), length, params
        ),
    }
    ground_truth = item_counts(items).filter(is_frequent("cnt", length, params.phi))
    dfs = [explode_param_values(ground_truth, "method", estimates)]
    dfs += [
        df.selectExpr(f"'{method}' AS method", "item")
        for method, df in estimates.items()
    ]
    return (
        union_all(dfs)
        .groupBy("method", "item")
        .agg(
            F.expr("max(cnt) AS true_cnt"),
            F.expr("int(count_if(cnt IS NULL)) AS n_found"),
        )
        .filter("true_cnt IS NOT NULL")
    )


def _sample_reservoir_trials(
    trial_items: DataFrame, length: int, size: int, n_trials: int, seed: int
) -> DataFrame:
    """Draw one reservoir sample per trial.

    Only rows with a random key below a cutoff are ranked. If any sample is too small, sampling is
    retried with a higher cutoff.
    """
    keyed_items = with_random_keys(trial_items, seed, "trial")
    cutoff = (size + 8 * math.sqrt(size)) / max(length, 1)
    while True:
        candidates = keyed_items.filter(f"draw < {operand(cutoff)}")
        samples, n_sampled = materialize_sized(
            sample_by_lowest_keys(candidates, size, ["trial"])
        )
        if n_sampled == n_trials * min(size, length) or cutoff >= 1:
            return samples
        cutoff *= 4
