"""Train a classifier from the votes of labeling functions, without ground-truth labels.

The label model follows Dawid and Skene (1979), with one accuracy per labeling function. Both it and
the classifier depend only on how often each combination of votes and features occurs, so Spark
counts the combinations across all candidates and the fit runs on that small table on the driver.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

# Prior accuracy of each labeling function, and the weight of that prior as a pseudo-count of votes.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.8, 20
# Probability that a candidate is positive when all labeling functions abstain.
_NO_VOTE_PROBABILITY = 0.05
# Added to the log odds of the votes so that ties are classified as negative.
_PRIOR_BIAS = -0.5
_TOLERANCE, _MAX_ITERATIONS = 1e-9, 500


class Classifier(NamedTuple):
    """Estimated labeling function accuracies and a logistic regression over ``votes`` and ``traits``."""

    accuracies: list[float]
    weights: list[float]
    bias: float

    def probability(self) -> Column:
        terms = F.zip_with(
            F.concat("votes", "traits"),
            F.lit(self.weights),
            lambda feature, weight: feature * weight,
        )
        return 1 / (
            1
            + F.exp(-F.aggregate(terms, F.lit(self.bias), lambda acc, term: acc + term))
        )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


def estimate_accuracies(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeling function's accuracy by expectation-maximisation.

    The class prior is uniform, so only candidates with overlapping votes are informative.
    """
    accuracies = np.full(votes.shape[1], _PRIOR_ACCURACY)
    for _ in range(_MAX_ITERATIONS):
        posterior = _sigmoid(votes @ _log_odds(accuracies))
        expected_correct = (counts * posterior) @ (votes > 0) + (
            counts * (1 - posterior)
        ) @ (votes < 0)
        estimate = (expected_correct + _PRIOR_ACCURACY * _PRIOR_VOTES) / (
            counts @ (votes != 0) + _PRIOR_VOTES
        )
        previous = accuracies
        accuracies = np.clip(estimate, 0.5, 0.99)
        if np.abs(accuracies - previous).max() < _TOLERANCE:
            break
    return accuracies


def _fit_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit logistic regression weights to soft ``targets``, with L2 regularisation towards ``prior``.

    Updates use Böhning's bound on the Hessian, so they never overshoot.
    """
    inverse_hessian_bound = np.linalg.inv(
        (features.T * counts) @ features / 4 + np.eye(len(prior))
    )
    weights = prior
    for _ in range(_MAX_ITERATIONS):
        update = inverse_hessian_bound @ (
            features.T @ (counts * (targets - _sigmoid(features @ weights)))
            + prior
            - weights
        )
        weights = weights + update
        if np.abs(update).max() < _TOLERANCE:
            break
    return weights


def _fit_classifier(
    combination_counts: list[Row], n_labelers: int, n_traits: int
) -> Classifier:
    features = np.array(
        [[*row.votes, *row.traits, 1] for row in combination_counts], float
    )
    features = features.reshape(len(combination_counts), n_labelers + n_traits + 1)
    counts = np.array([row["count"] for row in combination_counts], float)
    votes = features[:, :n_labelers]

    accuracies = estimate_accuracies(votes, counts)
    prior = np.concatenate([_log_odds(accuracies), np.zeros(n_traits), [_PRIOR_BIAS]])
    targets = np.where(
        votes.any(axis=1), _sigmoid(features @ prior), _NO_VOTE_PROBABILITY
    )
    *weights, bias = _fit_logistic(features, targets, counts, prior).tolist()
    return Classifier(accuracies.tolist(), weights, bias)


def fit_classifiers(
    candidates: DataFrame, kinds: Iterable[str], n_labelers: int, n_traits: int
) -> dict[str, Classifier]:
    """Fit one classifier per ``kind`` on the ``votes`` (-1, 0 or 1) and ``traits`` (0 or 1) of ``candidates``.

    Kinds are fitted separately because a labeling function can be reliable for one and not another.
    At most ``3 ** n_labelers * 2 ** n_traits`` rows per kind are collected to the driver, regardless
    of the number of candidates. A kind with no candidates falls back to a majority vote.
    """
    combination_counts = sorted(
        candidates.groupBy("kind", "votes", "traits").count().collect()
    )
    return {
        kind: _fit_classifier(
            [row for row in combination_counts if row.kind == kind],
            n_labelers,
            n_traits,
        )
        for kind in kinds
    }
