"""The exchange algorithm for clustering words into the classes of a class bigram model.

Up to a constant, the log-likelihood of the training text is the sum of ``n log n`` over class bigram counts,
minus twice that sum over class unigram counts (Kneser and Ney, 1993). Each word is removed from its class and
reassigned to the class that maximizes this objective.
"""

from __future__ import annotations

import numpy as np

# Two classes are reserved: one for the end of a text and one for words with no assigned class.
END, RARE = 0, 1
RESERVED_CLASSES = 2

# Reassign a word only if the gain exceeds rounding error, so that the iterations converge.
MIN_GAIN_PER_TOKEN = 1e-6


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def count_class_bigrams(
    word_bigrams: np.ndarray, classes: np.ndarray, num_classes: int
) -> np.ndarray:
    """Aggregate word bigram counts into class bigram counts."""
    membership = np.eye(num_classes)[classes]
    return membership.T @ word_bigrams @ membership


def log_likelihood(class_bigrams: np.ndarray) -> float:
    """Return the log-likelihood of a text with the given class bigram counts, up to a constant."""
    return _n_log_n(class_bigrams).sum() - 2 * _n_log_n(class_bigrams.sum(axis=1)).sum()


def exchange_classes(
    word_bigrams: np.ndarray, num_classes: int, max_iterations: int
) -> np.ndarray:
    """Assign each word a class. The first ``RESERVED_CLASSES`` rows and columns represent the reserved classes."""
    classes = np.arange(len(word_bigrams))
    classes[RESERVED_CLASSES:] = RESERVED_CLASSES + classes[:-RESERVED_CLASSES] % (
        num_classes - RESERVED_CLASSES
    )
    return refine_classes(
        word_bigrams, classes, RESERVED_CLASSES, num_classes, max_iterations
    )


def refine_classes(
    word_bigrams: np.ndarray,
    classes: np.ndarray,
    num_fixed: int,
    num_classes: int,
    max_iterations: int,
) -> np.ndarray:
    """Refine the initial ``classes`` with the exchange algorithm, leaving the first ``num_fixed`` words unchanged."""
    word_bigrams = word_bigrams.astype(np.float64)
    classes = classes.copy()
    frequencies = word_bigrams.sum(axis=1)
    class_bigrams = count_class_bigrams(word_bigrams, classes, num_classes)

    for _ in range(max_iterations):
        previous_classes = classes.copy()
        for word in range(num_fixed, len(classes)):
            current_class = classes[word]
            self_count = word_bigrams[word, word]
            left_counts = np.bincount(classes, word_bigrams[:, word], num_classes)
            right_counts = np.bincount(classes, word_bigrams[word], num_classes)
            left_counts[current_class] -= self_count
            right_counts[current_class] -= self_count
            _add_word(
                class_bigrams, current_class, -left_counts, -right_counts, -self_count
            )
            gains = _likelihood_gains(
                class_bigrams,
                left_counts,
                right_counts,
                self_count,
                np.bincount(classes, frequencies, num_classes),
                current_class,
            )
            best_class = RESERVED_CLASSES + gains[RESERVED_CLASSES:].argmax()
            if (
                gains[best_class] - gains[current_class]
                > MIN_GAIN_PER_TOKEN * frequencies[word]
            ):
                classes[word] = best_class
            _add_word(
                class_bigrams, classes[word], left_counts, right_counts, self_count
            )
        if (classes == previous_classes).all():
            break
    return classes


def _add_word(
    class_bigrams: np.ndarray,
    target: int,
    left_counts: np.ndarray,
    right_counts: np.ndarray,
    self_count: float,
) -> None:
    class_bigrams[:, target] += left_counts
    class_bigrams[target] += right_counts
    class_bigrams[target, target] += self_count


def _likelihood_gains(
    class_bigrams: np.ndarray,
    left_counts: np.ndarray,
    right_counts: np.ndarray,
    self_count: float,
    class_counts: np.ndarray,
    current_class: int,
) -> np.ndarray:
    """Return the log-likelihood gain from adding a word to each class.

    On entry, ``class_counts`` still includes the word in ``current_class``.
    """
    frequency = right_counts.sum() + self_count
    diagonal = class_bigrams.diagonal()
    class_counts[current_class] -= frequency
    delta = (
        _n_log_n(class_bigrams + right_counts)
        + _n_log_n(class_bigrams.T + left_counts)
        - _n_log_n(class_bigrams)
        - _n_log_n(class_bigrams.T)
    )
    inter_class_gain = delta.sum(axis=1) - delta.diagonal()
    intra_class_gain = _n_log_n(
        diagonal + left_counts + right_counts + self_count
    ) - _n_log_n(diagonal)
    return (
        inter_class_gain
        + intra_class_gain
        - 2 * (_n_log_n(class_counts + frequency) - _n_log_n(class_counts))
    )


def neighbour_gains(class_bigrams: np.ndarray) -> np.ndarray:
    """Return additive per-neighbour gains for classifying a word too rare to affect the class counts.

    Row ``k`` holds, for every candidate class, the gain from one predecessor of class ``k``;
    the rows for successors follow. Empty classes (except ``RARE``) and ``END`` cannot be assigned.
    """
    smoothed = class_bigrams + 0.5
    pmi = np.log(
        smoothed * smoothed.sum() / np.outer(smoothed.sum(axis=1), smoothed.sum(axis=0))
    )
    gains = np.vstack([pmi, pmi.T])
    is_excluded = class_bigrams.sum(axis=1) == 0
    is_excluded[END], is_excluded[RARE] = True, False
    gains[:, is_excluded] = gains.min() - 1
    return gains
