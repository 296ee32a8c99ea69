"""Tests that batch tokenization matches tokenizing each text individually."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from barriolens.llm import arrays

TEXTS = st.lists(st.none() | st.text("aZ9 \t\n\x00\x1c.-ñ🌞", max_size=12), max_size=8)


@given(TEXTS, st.integers(0, 3))
@settings(deadline=None, database=None)
def test_split_words_matches_regex_on_sliced_batch(texts, offset):
    for alphabet, pattern in (
        (arrays.NON_WHITESPACE, r"[^ \t-\r]+"),
        (arrays.LETTERS_AND_DIGITS, r"[a-z0-9ñ🌞]+"),
    ):
        words = arrays.split_words(
            pa.array(texts, pa.string())[offset:], alphabet.lower()
        )
        actual = arrays.list_array(
            words.values.cast(pa.string()), words.offsets
        ).to_pylist()
        assert actual == [
            re.findall(pattern, (text or "").lower()) for text in texts[offset:]
        ]


@given(st.lists(st.integers(0, 30)), st.integers(1, 20))
@settings(deadline=None, database=None)
def test_slices_cover_input_and_respect_weight_limit(weights, limit):
    slices = arrays.slices_by_weight(np.array(weights, int), limit)
    assert [weight for part in slices for weight in weights[part]] == weights
    assert all(sum(weights[part][1:]) < limit for part in slices)
