"""Learn from labelers that vote on cases without known truth.

Both functions take distinct combinations of votes or features with the number
of cases of each, so that their input stays small however many cases there are.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

YES, ABSTAIN, NO = 1, 0, -1


def estimate_truth(votes: Sequence[Sequence[int]], counts: Sequence[int], rounds: int = 200) -> np.ndarray:
    """Probability of yes for each combination, by expectation-maximisation.

    Each labeler has its own rate of yes, no and abstaining for true and for false
    cases; the rates and the share of true cases are estimated in turn with the truth.
    The majority of votes is the first guess.
    """
    votes, counts = np.asarray(votes, int), np.asarray(counts, float)
    if not len(votes):
        return np.zeros(0)
    cast = np.stack([votes == v for v in (YES, ABSTAIN, NO)], axis=2).astype(float)
    truth = 1 / (1 + np.exp(-votes.sum(axis=1, dtype=float)))
    for _ in range(rounds):
        odds = np.zeros(len(votes))
        for sign, share in ((1, truth), (-1, 1 - truth)):
            weight = share * counts
            rates = (np.einsum("i,ijv->jv", weight, cast) + 1) / (weight.sum() + 3)
            odds += sign * (np.log(weight.sum() + 1) + np.einsum("ijv,jv->i", cast, np.log(rates)))
        new = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        if np.abs(new - truth).max() < 1e-9:
            break
        truth = new
    return truth


def fit_logistic(features: Sequence[Sequence[float]], truth: np.ndarray, counts: Sequence[int],
                 ridge: float = 1.0, steps: int = 50) -> np.ndarray:
    """Weights of a logistic regression on probable truths; the last one is the intercept."""
    rows = np.asarray(features, float)
    if not len(rows):
        return np.zeros(0)
    rows = np.hstack([rows, np.ones((len(rows), 1))])
    counts, weights = np.asarray(counts, float), np.zeros(rows.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        gradient = rows.T @ (counts * (truth - p)) - ridge * weights
        hessian = (rows * (counts * p * (1 - p))[:, None]).T @ rows + ridge * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights += step
        if np.abs(step).max() < 1e-9:
            break
    return weights
