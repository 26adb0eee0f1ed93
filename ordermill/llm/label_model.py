"""Estimate labeler reliability from inter-labeler agreement using expectation-maximisation.

This is the model of Dawid and Skene, "Maximum Likelihood Estimation of Observer Error-Rates Using
the EM Algorithm" (1979). Each labeler has one confusion matrix per group of rows, giving the
probability of a negative vote, an abstention and a positive vote for each true class.
"""

from __future__ import annotations

import numpy as np

from ordermill.llm.logistic import logit, sigmoid

# Priors, weighted as _PRIOR_ROWS pseudo-observations: the probabilities of the three votes for the
# negative and positive class, and the fraction of positive rows.
_PRIOR_CONFUSION = np.array([[0.2, 0.785, 0.015], [0.005, 0.695, 0.3]])
_PRIOR_BALANCE, _PRIOR_ROWS = 0.35, 20
_CLASS_BALANCE_RANGE = (0.05, 0.95)
_MAX_ITERATIONS = 500


def estimate_soft_labels(
    votes: np.ndarray, groups: np.ndarray, known_labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Estimate the probability that each row is positive.

    ``votes`` are -1, 0 or 1 per row and labeler, ``groups`` is one-hot encoded, and ``counts``
    holds each row's frequency. ``known_labels`` holds the ground truth, or NaN if unlabelled.
    """
    one_hot_votes = np.eye(3)[votes.astype(int) + 1]
    class_counts = np.zeros((2, len(votes)))
    labels = np.zeros(len(votes))
    for _ in range(_MAX_ITERATIONS):
        vote_counts = np.einsum(
            "cr,rg,rlv->cglv", class_counts, groups, one_hot_votes, optimize=True
        )
        confusion = vote_counts + _PRIOR_ROWS * _PRIOR_CONFUSION[:, None, None, :]
        confusion /= confusion.sum(axis=3, keepdims=True)
        positives = class_counts[1] @ groups + _PRIOR_ROWS * _PRIOR_BALANCE
        balance = (positives / (class_counts.sum(axis=0) @ groups + _PRIOR_ROWS)).clip(
            *_CLASS_BALANCE_RANGE
        )

        log_ratios = np.log(confusion[1] / confusion[0])
        evidence = np.einsum(
            "rg,rlv,glv->r", groups, one_hot_votes, log_ratios, optimize=True
        )
        previous_labels = labels
        labels = np.where(
            np.isnan(known_labels),
            sigmoid(groups @ logit(balance) + evidence),
            known_labels,
        )
        class_counts = counts * np.stack([1 - labels, labels])
        if np.allclose(labels, previous_labels, atol=1e-6):
            break
    return labels


def estimate_labeler_accuracies(
    votes: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Estimate each labeler's accuracy against the soft labels, ignoring abstentions.

    A labeler that always abstains gets 0.5.
    """
    n_correct = (counts * labels) @ (votes > 0) + (counts * (1 - labels)) @ (votes < 0)
    return (n_correct + 0.5) / (counts @ (votes != 0) + 1)
