"""Estimate labeller accuracy from agreement alone, using expectation-maximisation.

Each labeller votes bad or good on a document, or abstains. Votes are assumed to be conditionally independent given
the true class (Dawid and Skene, 1979). Abstentions are not used as evidence: labellers abstain together on short
texts, which would otherwise be learned as a separate class. The model cannot distinguish documents with the same
votes, so it only needs the count of each vote pattern.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BAD, GOOD, ABSTAIN = 0, 1, 2

# Pseudocounts per true class. They keep every probability above 0 and assume labellers are better than chance.
PRIOR_VOTES = np.array([[0.7, 0.3], [0.01, 0.99]])

MAX_STEPS = 500
TOLERANCE = 1e-9


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene model parameters.

    ``shares[class]`` is the class prior. ``confusion[labeller, class, vote]`` is the probability of a vote, given the
    true class and that the labeller does not abstain.
    """

    shares: np.ndarray
    confusion: np.ndarray

    @classmethod
    def fit(cls, patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Fit to vote patterns weighted by ``counts``, initialising any pattern with a bad vote as probably bad."""
        one_hot_votes = np.eye(3, 2)[patterns]
        p_good = 0.25 ** (patterns == BAD).sum(axis=1)
        for _ in range(MAX_STEPS):
            class_counts = counts[:, None] * np.column_stack([1 - p_good, p_good])
            votes = np.einsum("pc,plv->lcv", class_counts, one_hot_votes) + PRIOR_VOTES
            model = cls(
                (class_counts.sum(axis=0) + 1) / (counts.sum() + 2),
                votes / votes.sum(axis=2, keepdims=True),
            )
            prev_p_good = p_good
            p_good = model.posterior(patterns)
            if np.abs(p_good - prev_p_good).max(initial=0) < TOLERANCE:
                break
        return model

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Return the posterior probability that a document is good, for each vote pattern."""
        log_ratios = np.log(self.confusion[:, GOOD] / self.confusion[:, BAD])
        pattern_log_ratios = np.einsum("plv,lv->p", np.eye(3, 2)[patterns], log_ratios)
        return logistic(
            np.log(self.shares[GOOD] / self.shares[BAD]) + pattern_log_ratios
        )

    @property
    def accuracies(self) -> np.ndarray:
        """Estimated accuracy of each labeller, excluding abstentions."""
        return np.einsum("lcc,c->l", self.confusion, self.shares)


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
