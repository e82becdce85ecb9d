"""Weak supervision: train a classifier from noisy labeler votes, without any labelled data.

The label model and the classifier are both fitted on a table of *vote counts*: the ``count`` of
candidates for each combination of ``kind``, ``votes`` and ``features``. It covers the whole corpus,
but its size is bounded by the number of combinations. Every iteration is a DataFrame aggregation
over it; only parameter-sized results are collected to the driver.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from pointsieve.jobs.timing import logger
from pointsieve.llm.text_sql import sql_string_literal
from pointsieve.parameters import require_positive

_TOLERANCE = 5e-3
_MAX_ITERATIONS = 50

# Pseudo-labeler name under which each kind's fraction of true candidates is stored.
_PREVALENCE = "prevalence"


@dataclass(frozen=True)
class LabelModel:
    """Maps ``kind/labeler`` to that labeler's accuracy, and ``kind/prevalence`` to the fraction
    of true candidates. Labeler errors are assumed to be independent (Dawid and Skene, 1979).
    """

    rates: Mapping[str, float]

    def probability(self) -> Column:
        """Return a row's posterior from ``kind`` and ``votes``, an array of (labeler, vote)."""
        weights = _map_literal(
            {key: math.log(rate / (1 - rate)) for key, rate in self.rates.items()}
        )
        log_odds = F.transform(
            _keyed_votes(), lambda v: F.when(v.vote, 1).otherwise(-1) * weights[v.key]
        )
        return _sigmoid(log_odds)


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic regression with one weight for each named feature."""

    weights: Mapping[str, float]

    def probability(self) -> Column:
        """Return a row's predicted probability from ``features``, its active feature names."""
        weights = _map_literal(self.weights)
        return _sigmoid(F.transform("features", lambda feature: weights[feature]))


def fit_label_model(
    vote_counts: DataFrame, priors: Mapping[str, float], prior_weight: float
) -> LabelModel:
    """Estimate labeler accuracies by expectation-maximisation, starting from ``priors``.

    Each iteration computes the candidates' posteriors under the current rates, then re-estimates
    each rate from the labeler's agreement with them. Votes alone cannot tell which of two labelers
    that always disagree is right, so each rate is shrunk towards its prior by ``prior_weight``.
    """
    priors = {**priors, _PREVALENCE: 0.5}
    kinds = [row.kind for row in vote_counts.select("kind").distinct().collect()]
    initial_rates = {
        f"{kind}/{name}": prior for kind in kinds for name, prior in priors.items()
    }
    model = LabelModel(initial_rates)
    for _ in range(_MAX_ITERATIONS):
        agreement_stats = (
            vote_counts.select(
                "count", model.probability().alias("p"), F.inline(_keyed_votes())
            )
            .groupBy("key")
            .agg(F.expr("sum(count * if(vote, p, 1 - p))"), F.sum("count"))
            .collect()
        )
        rates = dict(initial_rates)
        for key, expected_correct, num_votes in agreement_stats:
            data_weight = (1 - prior_weight) * num_votes / (num_votes + 10)
            rates[key] += data_weight * (expected_correct / num_votes - rates[key])
        model, change = LabelModel(rates), _max_abs_change(model.rates, rates)
        if change < _TOLERANCE:
            break
    else:
        logger.warning(
            "reliabilities still moved by %.3f after %d passes", change, _MAX_ITERATIONS
        )
    return model


def fit_span_classifier(
    vote_counts: DataFrame, label_model: LabelModel, tie: float = 0.15
) -> SpanClassifier:
    """Fit logistic regression to the label model's predictions, weighted by their confidence.

    Weights are initialised from the label model. Additional features, which no labeler uses, let
    confident examples influence similar borderline ones. The labels are linearly separable, so an
    L2 penalty of ``tie`` per example regularises each weight towards its initial value. The loss
    then has a unique minimum that is stable as the corpus grows, and Newton's method converges in
    a few iterations.
    """
    require_positive("tie", tie)
    initial_weights = {}
    for key, rate in label_model.rates.items():
        log_odds = math.log(rate / (1 - rate))
        initial_weights |= {f"{key}=true": log_odds, f"{key}=false": -log_odds}
    examples = vote_counts.withColumn("p", label_model.probability()).selectExpr(
        "features", "double(p > 0.5) AS label", "count * abs(2 * p - 1) AS weight"
    )
    weights = initial_weights
    for _ in range(_MAX_ITERATIONS):
        pair_stats = (
            examples.withColumn("p", SpanClassifier(weights).probability())
            .selectExpr("*", "explode(features) AS feature")
            .selectExpr("*", "explode(features) AS other")
            .groupBy("feature", "other")
            .agg(
                F.expr("sum(weight) AS support"),
                F.expr("sum(weight * (label - p)) AS slope"),
                F.expr("sum(weight * p * (1 - p)) AS curvature"),
            )
            .collect()
        )
        previous_weights = weights
        weights = weights | _newton_step(pair_stats, weights, initial_weights, tie)
        if (change := _max_abs_change(previous_weights, weights)) < _TOLERANCE:
            break
    else:
        logger.warning(
            "span weights still moved by %.3f after %d passes", change, _MAX_ITERATIONS
        )
    return SpanClassifier(weights)


def _newton_step(
    pair_stats: list[Row],
    weights: Mapping[str, float],
    initial_weights: Mapping[str, float],
    l2_penalty: float,
) -> dict[str, float]:
    """Return the weights after one Newton step, given the aggregates for each feature pair."""
    feature_index = {
        name: idx
        for idx, name in enumerate(sorted({row.feature for row in pair_stats}))
    }
    gradient = np.zeros(len(feature_index))
    hessian = np.zeros((len(feature_index), len(feature_index)))
    for row in pair_stats:
        idx = feature_index[row.feature]
        hessian[idx, feature_index[row.other]] = row.curvature
        if row.feature == row.other:
            penalty = l2_penalty * (1 + row.support)
            deviation = weights.get(row.feature, 0.0) - initial_weights.get(
                row.feature, 0.0
            )
            gradient[idx] = row.slope - penalty * deviation
            hessian[idx, idx] += penalty
    steps = np.linalg.solve(hessian, gradient).tolist()
    return {
        name: weights.get(name, 0.0) + step for name, step in zip(feature_index, steps)
    }


def vote_features() -> Column:
    """Encode a row's kind and votes as classifier feature names (``kind/labeler=vote``)."""
    return F.transform(
        _keyed_votes(), lambda v: F.concat_ws("=", v.key, v.vote.cast("string"))
    )


def _keyed_votes() -> Column:
    """Return a row's votes, each with its ``key``. Being a candidate counts as a positive vote."""
    votes = f"array_append(votes, struct('{_PREVALENCE}' AS labeler, true AS vote))"
    keyed_vote = "struct(kind || '/' || ballot.labeler AS key, ballot.vote AS vote)"
    return F.expr(f"transform({votes}, ballot -> {keyed_vote})")


def _map_literal(values: Mapping[str, float]) -> Column:
    """Build a map literal, rounded so that results do not depend on summation order."""
    entries = "".join(
        f", {sql_string_literal(key)}, {value:.9f}D"
        for key, value in sorted(values.items())
    )
    return F.expr(f"map('', 0D{entries})")


def _sigmoid(terms: Column) -> Column:
    logit = F.aggregate(
        terms, F.lit(0.0), lambda acc, term: acc + F.coalesce(term, F.lit(0.0))
    )
    return 1 / (1 + F.exp(-logit))


def _max_abs_change(before: Mapping[str, float], after: Mapping[str, float]) -> float:
    return max(
        (abs(value - before.get(key, 0.0)) for key, value in after.items()), default=0.0
    )
