"""Detect license statements in text using an ordered list of regex rules.

Rules are prefiltered by keyword before their regexes run, so most texts need only one pass over their tokens.
Rules overlap by design: 'general public license' also matches within 'GNU General Public License, version 3'.
A detection is suppressed if one of higher priority overlaps it, or one of the same priority contains it.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from barriolens.llm.arrays import LETTERS_AND_DIGITS, SPACE
from barriolens.llm.frames import map_texts, expand_struct
from barriolens.llm.license_rules import CONFIDENCE, RULES, Rule

_ALPHABET = LETTERS_AND_DIGITS.lower()

# A match is negated if it follows a token in NEGATIONS with only LINKING_WORDS in between.
# 't' is the last token of contractions such as "isn't".
NEGATIONS = frozenset(b"not never neither nor no t".split())
LINKING_WORDS = frozenset(
    b"a an available be been by covered distributed licensed longer of published released terms the under".split()
)

# Confidence multiplier for negated matches. Their labels are still reported.
NEGATION_FACTOR = 0.2

_DETECTION_TYPE = pa.struct(
    [
        ("label", pa.string()),
        ("rule_no", pa.int32()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("words", pa.string()),
        ("suppressed", pa.bool_()),
    ]
)
_SCAN_RESULT_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("licenses", pa.list_(pa.string())),
        ("license_score", pa.float64()),
        ("detections", pa.list_(_DETECTION_TYPE)),
    ]
)


class Match(NamedTuple):
    """A rule match over the token span from ``start`` (inclusive) to ``end`` (exclusive)."""

    rule_no: int
    priority: int
    start: int
    end: int


def scan_licenses(
    docs: DataFrame, rules: Sequence[Rule] = RULES, *, text_column: str = "text"
) -> DataFrame:
    """Annotate each row with the license statements detected in its text, without a shuffle.

    Tokens are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. ``detections`` lists
    every match in text order, with its label, rule, tokens (zero-based ``start``, exclusive ``end``) and whether
    it is suppressed. ``licenses`` holds the sorted labels of unsuppressed matches, ``license_score`` their highest
    confidence (0 if there are none), and ``n_words`` the token count. Negated statements, such as
    'not licensed under', get a much lower confidence.

    Texts are not truncated, and null is treated as empty. Ties go to the earlier rule. Columns with the names above
    are replaced; all other columns and all rows, including duplicates, are preserved. Empty input returns no rows.
    """
    scanner = Scanner(rules)

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                scanner.scan(text or b"")
                for text in texts.cast(pa.large_binary()).to_pylist()
            ],
            _SCAN_RESULT_TYPE,
        )

    return expand_struct(
        docs,
        map_texts(
            scan_batch,
            F.col(text_column),
            from_arrow_type(_SCAN_RESULT_TYPE).simpleString(),
        ),
    )


class Scanner:
    def __init__(self, rules: Sequence[Rule]):
        self._rules = list(rules)
        self._patterns = [
            re.compile(f" (?:{rule.pattern})(?= )".encode()) for rule in rules
        ]
        self._gated = defaultdict(list)
        for rule_no, rule in enumerate(rules):
            for keyword in rule.keywords.encode().split():
                self._gated[keyword].append(rule_no)
        self._keywords = frozenset(self._gated)

    def scan(self, text: bytes) -> tuple[int, list[str], float, list[tuple]]:
        tokens = text.translate(_ALPHABET).split()
        rule_nos = {
            rule_no
            for keyword in self._keywords.intersection(tokens)
            for rule_no in self._gated[keyword]
        }
        matches = list(self._matches(tokens, rule_nos)) if rule_nos else []
        unsuppressed = set(resolve_overlaps(matches))
        detections = [
            (
                self._rules[match.rule_no].label,
                match.rule_no,
                match.start,
                match.end,
                b" ".join(tokens[match.start : match.end]).decode(errors="replace"),
                match not in unsuppressed,
            )
            for match in sorted(matches, key=lambda match: (match.start, match.rule_no))
        ]
        labels = sorted({self._rules[match.rule_no].label for match in unsuppressed})
        return (
            len(tokens),
            labels,
            max((_confidence(tokens, match) for match in unsuppressed), default=0.0),
            detections,
        )

    def _matches(self, tokens: list[bytes], rule_nos: set[int]) -> Iterator[Match]:
        normalized_text = b" %b " % b" ".join(tokens)
        space_offsets = np.flatnonzero(
            np.frombuffer(normalized_text, np.uint8) == SPACE
        )
        for rule_no in rule_nos:
            for match in self._patterns[rule_no].finditer(normalized_text):
                yield Match(
                    rule_no,
                    self._rules[rule_no].priority,
                    *space_offsets.searchsorted(match.span()).tolist(),
                )


def _confidence(tokens: Sequence[bytes], match: Match) -> float:
    preceding_tokens = (
        tokens[pos]
        for pos in reversed(range(match.start))
        if tokens[pos] not in LINKING_WORDS
    )
    return CONFIDENCE[match.priority] * (
        NEGATION_FACTOR if next(preceding_tokens, None) in NEGATIONS else 1
    )


def resolve_overlaps(matches: Sequence[Match]) -> Iterator[Match]:
    """Yield each match unless a retained match of higher priority overlaps it or one of equal priority contains it."""
    priority_by_pos, max_end_by_priority = {}, {}
    for match in sorted(
        matches,
        key=lambda match: (-match.priority, match.start, -match.end, match.rule_no),
    ):
        span = range(match.start, match.end)
        is_contained = match.end <= max_end_by_priority.get(match.priority, 0)
        if not is_contained and all(
            priority_by_pos.get(pos, match.priority) == match.priority for pos in span
        ):
            max_end_by_priority[match.priority] = match.end
            priority_by_pos.update(dict.fromkeys(span, match.priority))
            yield match
