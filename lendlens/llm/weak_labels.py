"""Weak supervision: train a classifier from noisy labeler votes, without ground-truth labels.

Implements data programming (Ratner et al., 2016). Each labeler votes 1, -1 or 0 (abstain) on each
item and is assumed to have its own reliability, the probability that its vote is correct. Spark
counts each combination of votes and traits. Both fitting stages need only these counts, whose size
is bounded by the number of labelers and traits.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Prior reliability of each labeler, and the strength of that prior as a pseudo-count of votes.
_PRIOR_RELIABILITY, _PRIOR_VOTES = 0.8, 20
# Labelers are assumed to be better than chance, which also resolves the label-flipping ambiguity.
_RELIABILITY_RANGE = (0.6, 0.99)
_L2_PENALTY = 10.0
_NUM_ITERATIONS = 300


@dataclass(frozen=True)
class WeakModel:
    """Fitted labeler reliabilities and logistic regression weights."""

    reliabilities: tuple[float, ...]
    weights: tuple[float, ...]

    def probability(self, votes: Column, traits: Column) -> Column:
        """Return the positive-class probability for an item with the given votes and traits."""
        positive_votes = F.transform(votes, lambda vote: vote == 1)
        negative_votes = F.transform(votes, lambda vote: vote == -1)
        no_positives = F.array(F.array_max(votes) < 1)
        features = F.concat(positive_votes, negative_votes, no_positives, traits).cast(
            "array<int>"
        )
        terms = F.zip_with(
            features, F.lit(list(self.weights)), lambda x, weight: x * weight
        )
        return 1 / (1 + F.exp(-F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)))


def fit_weak_model(items: DataFrame, num_labelers: int, num_traits: int) -> WeakModel:
    """Fit on all `items`, given arrays of `num_labelers` `votes` and `num_traits` boolean `traits`.

    Expectation-maximisation estimates the reliabilities, which give each item a soft label. The
    classifier is trained on these labels, treating items with no positive vote as negative. With
    little or no training data, it stays close to a reliability-weighted vote.
    """
    rows = sorted(items.groupBy("votes", "traits").count().collect())
    votes = np.array([row["votes"] for row in rows], float).reshape(
        len(rows), num_labelers
    )
    traits = np.array([row["traits"] for row in rows], float).reshape(
        len(rows), num_traits
    )
    counts = np.array([row["count"] for row in rows], float)

    reliabilities = _estimate_reliabilities(votes, counts)
    log_odds = _logit(reliabilities)
    no_positives = votes.max(axis=1) < 1
    labels = np.where(no_positives, 0, _sigmoid(votes @ log_odds))
    features = np.column_stack([votes == 1, votes == -1, no_positives, traits])
    prior_weights = np.concatenate(
        [log_odds, -log_odds, [-log_odds.max()], np.zeros(num_traits)]
    )
    weights = _fit_logistic(features, labels, counts, prior_weights)
    return WeakModel(tuple(reliabilities.tolist()), tuple(weights.tolist()))


def _estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    total_votes = counts @ (votes != 0) + _PRIOR_VOTES
    for _ in range(_NUM_ITERATIONS):
        p_positive = _sigmoid(votes @ _logit(reliabilities))[:, None]
        correct_votes = counts @ (
            (votes == 1) * p_positive + (votes == -1) * (1 - p_positive)
        )
        correct_votes += _PRIOR_RELIABILITY * _PRIOR_VOTES
        reliabilities = (correct_votes / total_votes).clip(*_RELIABILITY_RANGE)
    return reliabilities


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit logistic weights, L2-penalised towards `prior`. A Hessian bound prevents overshooting."""
    hessian_bound = (features.T * counts) @ features / 4 + _L2_PENALTY * np.eye(
        len(prior)
    )
    inverse_hessian = np.linalg.inv(hessian_bound)
    weights = prior
    for _ in range(_NUM_ITERATIONS):
        errors = counts * (labels - _sigmoid(features @ weights))
        weights = weights + inverse_hessian @ (
            errors @ features - _L2_PENALTY * (weights - prior)
        )
    return weights


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _logit(p: np.ndarray) -> np.ndarray:
    return np.log(p / (1 - p))
