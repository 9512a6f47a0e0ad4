"""Weak supervision: the reliability of overlapping labellers, estimated from how their votes agree."""

from __future__ import annotations

import numpy as np

#: What a labeller can say of an item.
NO, ABSTAIN, YES = -1, 0, 1
#: Share of good items to which a labeller objects at most.
MOST_FALSE_OBJECTIONS = 0.002


class LabelModel:
    """Two classes and conditionally independent labellers, fitted by expectation-maximisation.

    It needs only how often each combination of votes occurs, which a cluster can
    count over any number of items.
    """

    def __init__(self, patterns: np.ndarray, counts: np.ndarray, rounds: int = 50):
        """patterns: a row of votes for each combination; counts: how often it occurs."""
        votes = np.asarray(patterns, dtype=np.int64)
        seen = np.stack([votes == NO, votes == YES], axis=2).astype(float)
        counts = np.asarray(counts, dtype=float)
        # To begin with, one objection outweighs all approval: each labeller knows one kind of fault.
        yes = np.where((votes == NO).any(axis=1), 0.05, np.where((votes == YES).any(axis=1), 0.95, 0.5))
        for _ in range(rounds):
            weight = np.stack([counts * (1 - yes), counts * yes])
            self.prior = (weight.sum(axis=1) + 1) / (counts.sum() + 2)
            # Chance of each vote by class and labeller, with a little smoothing. Who abstains says nothing.
            self.chance = np.einsum("cp,plv->clv", weight, seen) + 0.1
            self.chance /= self.chance.sum(axis=2, keepdims=True)
            # Labellers object to blatant faults only, of which each knows one kind. Without this bound, a fault
            # that just one of them sees would pass for a habit of the good class.
            self.chance[1, :, 0] = np.minimum(self.chance[1, :, 0], MOST_FALSE_OBJECTIONS)
            self.chance[1, :, 1] = 1 - self.chance[1, :, 0]
            yes = self.probability(votes)

    def probability(self, votes: np.ndarray) -> np.ndarray:
        """Chance that the items with these votes belong to the class `YES`."""
        votes = np.asarray(votes, dtype=np.int64)
        logs = [
            np.log(prior) + (votes == NO) @ np.log(chance[:, 0]) + (votes == YES) @ np.log(chance[:, 1])
            for prior, chance in zip(self.prior, self.chance)
        ]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))


def train_linear(
    features: list[np.ndarray], target: np.ndarray, size: int, rounds: int = 300, rate: float = 0.5, decay: float = 1e-2
) -> tuple[np.ndarray, float]:
    """Logistic regression on sets of hashed features and soft targets: weights and the bias."""
    if not len(features):
        return np.zeros(size, dtype=np.float32), 0.0
    columns = np.concatenate(features).astype(np.int64)
    lengths = np.array([len(f) for f in features])
    rows = np.repeat(np.arange(len(features)), lengths)
    # Both classes weigh the same, however rare one is.
    share = float(np.clip(np.mean(target), 1e-3, 1 - 1e-3))
    weight = (target / share + (1 - target) / (1 - share)) / (2 * len(features))
    weights, step = np.zeros(size), np.full(size, 1e-6)
    bias, bias_step = 0.0, 1e-6
    for _ in range(rounds):
        score = bias + np.bincount(rows, weights[columns], len(features))
        error = (1 / (1 + np.exp(-np.clip(score, -50, 50))) - target) * weight
        slope = np.bincount(columns, error[rows], size) + decay * weights
        step += slope**2
        weights -= rate * slope / np.sqrt(step)
        bias_step += error.sum() ** 2
        bias -= rate * error.sum() / np.sqrt(bias_step)
    return weights.astype(np.float32), float(bias)
