"""Heuristic labellers and hashed features for the quality classifier.

Neither uses a word list, so they work for any language that separates words with spaces.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh32_intdigest

from barriolens.llm import arrays
from barriolens.llm.label_model import ABSTAIN, BAD, GOOD

# Bit flags for byte classes. Non-ASCII bytes are treated as uncased letters.
LOWER, UPPER, UNCASED, DIGIT, PUNCTUATION, SYMBOL = (1 << bit for bit in range(6))
LETTER = LOWER | UPPER | UNCASED
KIND_BITS = 6


def _classify_byte(byte: bytes) -> int:
    checks = {
        LOWER: byte.islower(),
        UPPER: byte.isupper(),
        UNCASED: not byte.isascii(),
        DIGIT: byte.isdigit(),
        PUNCTUATION: byte in b".,;:!?'\"()-",
    }
    return next((kind for kind, matches in checks.items() if matches), SYMBOL)


_BYTE_KINDS = bytes(_classify_byte(bytes([code])) for code in range(256))

# Minimum numbers of letters and full stops needed to compute the letter and sentence metrics.
MIN_LETTERS = 100
MIN_STOPS = 3

# An odd constant with well-mixed bits, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Tokens:
    """A batch of tokenized texts. Every plain attribute except ``offsets`` and ``counts`` has one value per word."""

    def __init__(self, texts: pa.Array):
        words = arrays.split_words(texts, arrays.NON_WHITESPACE)
        encoded = words.values.dictionary_encode()
        kinds, byte_offsets = arrays.flatten_bytes(encoded.dictionary, _BYTE_KINDS)
        self._texts = texts
        self._dictionary = encoded.dictionary
        self.offsets = words.offsets
        self.counts = words.counts
        self.numbers = word_ids = encoded.indices.to_numpy().astype(np.int64)
        self.places = arrays.concat_ranges(0, self.counts)
        self.lengths = np.diff(byte_offsets)[word_ids]
        self.kinds = arrays.reduce_runs(kinds, byte_offsets, np.uint8, np.bitwise_or)[
            word_ids
        ]
        self.first = kinds[byte_offsets[:-1]][word_ids]
        self.last = kinds[byte_offsets[1:] - 1][word_ids]
        self.last_but_one = np.where(
            self.lengths > 1, kinds[byte_offsets[1:] - 2][word_ids], 0
        )
        self.gaps = self._gaps()

    def _gaps(self) -> np.ndarray:
        """Return each word's distance in words from its previous occurrence in the text, or 0 if there is none."""
        num_words = len(self.numbers)
        word_ids, order = np.divmod(
            np.sort(self.numbers * num_words + np.arange(num_words)), max(num_words, 1)
        )
        gaps = np.zeros(num_words, np.int64)
        gaps[order[1:]] = np.diff(order) * (np.diff(word_ids) == 0)
        return gaps * (gaps <= self.places)

    def previous(self, values: np.ndarray) -> np.ndarray:
        """Return the previous word's value, or 0 for the first word of a text."""
        return np.roll(values, 1) * (self.places > 0)

    def mean(self, values: np.ndarray) -> np.ndarray:
        """Return the mean over each text's words, or 0 for a text with no words."""
        return arrays.reduce_runs(values, self.offsets, np.float64) / np.maximum(
            self.counts, 1
        )

    @cached_property
    def letters_in_play(self) -> np.ndarray:
        """The inverse index of coincidence of each text's letters A-Z: 26 if random, about 15 in prose."""
        data, offsets = arrays.flatten_bytes(self._texts, arrays.LETTERS.lower())
        byte_counts = np.bincount(
            arrays.run_indices(np.diff(offsets)) << 8 | data,
            minlength=len(self.counts) << 8,
        )
        letter_counts = byte_counts.reshape(-1, 256)[:, ord("a") : ord("z") + 1]
        total = letter_counts.sum(axis=1)
        matching_pairs = (letter_counts * (letter_counts - 1)).sum(axis=1)
        return np.where(
            total >= MIN_LETTERS,
            total * (total - 1) / np.maximum(matching_pairs, 1),
            np.nan,
        )

    @cached_property
    def misplaced_capitals(self) -> np.ndarray:
        """The fraction of full stops followed by lowercase, in texts with at least one capitalised word per two."""
        follows_stop = self.previous(
            pc.ends_with(self._dictionary, ".").to_numpy(False)[self.numbers]
        )
        stops, lower, capitals = (
            arrays.reduce_runs(mask, self.offsets, np.int64)
            for mask in (
                follows_stop,
                follows_stop & (self.first == LOWER),
                self.first == UPPER,
            )
        )
        return np.where(
            (stops >= MIN_STOPS) & (2 * capitals >= stops),
            lower / np.maximum(stops, 1),
            np.nan,
        )

    def features(self, bits: int) -> list[np.ndarray]:
        """Hash each word's features into ``2 ** bits`` buckets, returning one array per feature family."""
        hashes = np.fromiter(
            map(xxh32_intdigest, self._dictionary.to_pylist()), np.int64
        )
        shapes = self.kinds.astype(np.int64) << KIND_BITS | self.last
        recency = np.frexp(self.gaps)[1].astype(np.int64)
        families = [
            hashes[self.numbers],
            self.kinds,
            (shapes << KIND_BITS | self.last_but_one) << KIND_BITS | self.first,
            self.previous(shapes) << 2 * KIND_BITS | shapes,
            np.frexp(self.lengths)[1],
            recency,
            (self.gaps > 0) & (self.gaps == self.previous(self.gaps)),
            np.repeat(is_gibberish(self), self.counts),
        ]
        return [
            (
                (values.astype(np.uint64) << 8 | family_index + 1) * _HASH_MULTIPLIER
                >> 64 - bits
            ).view(np.int64)
            for family_index, values in enumerate(families)
        ]


@dataclass(frozen=True)
class Labeller:
    """A labelling function that votes bad if ``measure >= bad_from`` and good if ``measure <= good_up_to``.

    It abstains between the thresholds, when the measure is NaN, and on texts of fewer than ``min_words`` words.
    """

    measure: Callable[[Tokens], np.ndarray]
    good_up_to: float
    bad_from: float
    min_words: int = 1

    @classmethod
    def of_share(
        cls,
        predicate: Callable[[Tokens], np.ndarray],
        *thresholds: float,
        min_words: int = 1,
    ) -> Labeller:
        """Create a labeller that measures the fraction of a text's words matching ``predicate``."""
        return cls(
            lambda tokens: tokens.mean(predicate(tokens)), *thresholds, min_words
        )

    def votes(self, tokens: Tokens) -> np.ndarray:
        measure = self.measure(tokens)
        conditions = [
            tokens.counts < self.min_words,
            measure >= self.bad_from,
            measure <= self.good_up_to,
        ]
        return np.select(conditions, [ABSTAIN, BAD, GOOD], ABSTAIN)


# These two labellers detect gibberish that word-level features miss.
RANDOM_LETTERS = Labeller(lambda tokens: tokens.letters_in_play, 18, 21.5)
RANDOM_ORDER = Labeller(lambda tokens: tokens.misplaced_capitals, 0.2, 0.5)


def is_gibberish(tokens: Tokens) -> np.ndarray:
    return (RANDOM_LETTERS.votes(tokens) == BAD) | (RANDOM_ORDER.votes(tokens) == BAD)


def _ends_in_repeated_punctuation(tokens: Tokens) -> np.ndarray:
    return (tokens.last >= PUNCTUATION) & (tokens.last_but_one >= PUNCTUATION)


def _is_all_caps(tokens: Tokens) -> np.ndarray:
    return (tokens.kinds & (LOWER | UPPER) == UPPER) & (tokens.lengths > 3)


LABELLERS: Mapping[str, Labeller] = {
    "symbols": Labeller.of_share(lambda tokens: tokens.kinds & SYMBOL > 0, 0.05, 0.3),
    "no_letters": Labeller.of_share(
        lambda tokens: tokens.kinds & LETTER == 0, 0.05, 0.3
    ),
    "digits": Labeller.of_share(
        lambda tokens: tokens.kinds & DIGIT > 0, 0.05, 0.5, min_words=10
    ),
    "shouting": Labeller.of_share(_is_all_caps, 0.1, 0.5),
    "runs_of_marks": Labeller.of_share(_ends_in_repeated_punctuation, 0.05, 0.3),
    "stuttering": Labeller.of_share(
        lambda tokens: tokens.gaps == 1, 0.05, 0.3, min_words=4
    ),
    "short_loops": Labeller.of_share(
        lambda tokens: (tokens.gaps > 0) & (tokens.gaps <= 4), 0.15, 0.35, min_words=8
    ),
    "repeated_phrases": Labeller.of_share(
        lambda tokens: (tokens.gaps > 0)
        & (tokens.gaps == tokens.previous(tokens.gaps)),
        0.2,
        0.5,
        min_words=10,
    ),
    "no_short_words": Labeller.of_share(
        lambda tokens: (tokens.lengths > 3) | (tokens.kinds & LETTER == 0),
        0.8,
        0.9,
        min_words=20,
    ),
    "overlong_words": Labeller.of_share(lambda tokens: tokens.lengths > 40, 0.01, 0.3),
    "random_letters": RANDOM_LETTERS,
    "random_order": RANDOM_ORDER,
}
