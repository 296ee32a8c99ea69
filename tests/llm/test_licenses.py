"""Test license rule matching, the keyword prefilter and resolution of overlapping detections."""

import random
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from barriolens.llm.license_rules import CONFIDENCE, RULES
from barriolens.llm.licenses import Match, Scanner, resolve_overlaps, scan_licenses
from barriolens.llm.queries import license_statements
from tests.llm.corpus import (
    make_doc,
    documents,
    make_edge_case_docs,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows, read_stored_rows

PHRASES = {
    "mit": ["mit", "license"],
    "apache": ["apache", "license"],
    "gpl": ["general", "public", "license"],
}
SCANNER = Scanner(RULES)


def reference_mentions(row: dict) -> dict:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        (row["text"] or "").encode().lower().decode(),
    )
    mentions = [
        (start, label)
        for label, phrase in PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    ]
    return {
        "doc_id": row["doc_id"],
        "n_words": len(words),
        "n_base": len(mentions),
        "first_word": min(mentions, default=[None])[0],
        "last_word": max(mentions, default=[None])[0],
        "base_labels": ",".join(sorted({label for _, label in mentions})),
    }


def test_counts_base_mentions_even_when_suppressed(spark, sample_dir, tmp_path):
    texts = [
        "MIT-License; mit\nlicense, submit license, mit licenses, émit license",
        f"{generate_text(1, 30_000)} GNU Lesser General Public License v2.1 or the Apache_License",
    ]
    docs = [
        *read_stored_rows(sample_dir, "documents"),
        *make_edge_case_docs(),
        *(make_doc(-n, text) for n, text in enumerate(texts, 1)),
    ]
    documents(spark, docs).write.parquet(str(tmp_path / "documents.parquet"))
    rows = collect_rows(license_statements(spark, str(tmp_path)))
    expected = [reference_mentions(row) for row in docs]
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in rows], expected
    )
    assert all(bool(row["labels"]) == (0 < row["score"] <= 1) for row in rows)
    labels = {row["labels"] for row in rows}
    assert {
        "apache,gpl,lgpl-2.1",
        "apache,apache-2.0",
        "gpl,gpl-3.0",
        "cc-by-nc-4.0",
    } <= labels


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("Released under the MIT License.", ["mit"]),
        ("Er kam mit dem Zug. The general was in public.", []),
        ("SPDX-License-Identifier: MIT-0", ["mit-0"]),
        (
            "GPL-2.0-or-later WITH Linux-syscall-note",
            ["gpl-2.0-or-later", "linux-syscall-note"],
        ),
        ("GNU Affero General Public License, version 3", ["agpl-3.0"]),
        ("the GNU Library General Public License", ["lgpl"]),
        (
            "GNU General Public License as published by the Free Software Foundation; either version 2\n"
            " * of the License, or (at your option) any later version.",
            ["gpl-2.0-or-later"],
        ),
        (
            "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International",
            ["cc-by-nc-sa-4.0"],
        ),
        ("CC BY-NC-ND", ["cc-by-nc-nd"]),
        ("Either the 3-Clause BSD License or MPL 2.0.", ["bsd-3-clause", "mpl-2.0"]),
        ("Tous droits réservés.", ["all-rights-reserved"]),
    ],
)
def test_most_specific_rule_takes_precedence(text, labels):
    assert SCANNER.scan(text.encode())[1] == labels


def brute_force_scan(words: list[str]) -> tuple[list[str], float]:
    line = f" {' '.join(words)} "
    matches = []
    accepted = []
    for rule_index, rule in enumerate(RULES):
        for match in re.finditer(f" (?:{rule.pattern})(?= )", line):
            start, end = (line[:offset].count(" ") for offset in match.span())
            matches.append((-rule.priority, start, -end, rule_index))
    for _, start, end, rule_index in sorted(matches):
        rule, span = RULES[rule_index], set(range(start, -end))
        if not any(
            span & covered if other.priority > rule.priority else span <= covered
            for other, covered in accepted
        ):
            accepted.append((rule, span))
    scores = [CONFIDENCE[rule.priority] for rule, _ in accepted]
    return sorted({rule.label for rule, _ in accepted}), max(scores, default=0)


def test_labels_and_scores_match_brute_force():
    phrases = "gnu,lesser,general public license,mit,apache,license,version 2 0,v3,or later,cc by,nc,sa 4 0,bsd"
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices([*phrases.split(","), "licensed under the"], k=9))
        for _ in range(300)
    ]
    assert [SCANNER.scan(text.encode())[1:3] for text in texts] == [
        brute_force_scan(text.split()) for text in texts
    ]


def test_priority_overrides_length_and_only_accepted_matches_suppress():
    high_priority = Match(0, 3, 2, 4)
    suppressed = Match(1, 2, 0, 9)
    low_priority = Match(2, 1, 6, 8)
    outer = Match(3, 2, 10, 14)
    inner = Match(4, 2, 11, 14)
    same_span = Match(5, 2, 10, 14)
    overlapping = Match(6, 2, 13, 15)
    assert set(
        resolve_overlaps(
            [
                same_span,
                inner,
                low_priority,
                overlapping,
                suppressed,
                outer,
                high_priority,
            ]
        )
    ) == {high_priority, low_priority, outer, overlapping}


@given(st.tuples(*(st.from_regex(rule.pattern, fullmatch=True) for rule in RULES)))
@settings(
    max_examples=15,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
def test_keyword_prefilter_has_no_false_negatives(matches):
    assert [
        rule
        for rule, match in zip(RULES, matches)
        if set(rule.keywords.split()).isdisjoint(match.split())
    ] == []


def test_reports_matched_words_and_preserves_input_columns(spark):
    docs = with_conflicting_columns(
        documents(spark, [make_doc(1, "See: Apache License, Version 2.0")] * 2)
    )
    first, second = collect_rows(scan_licenses(docs))
    assert first == second and first["words"] == "extra"
    assert [
        (hit["start"], hit["end"], hit["words"], hit["suppressed"])
        for hit in first["detections"]
    ] == [
        (1, 3, "apache license", True),
        (1, 6, "apache license version 2 0", False),
    ]
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_negated_statement_keeps_label_with_low_score(spark):
    texts = [
        f"{prefix} licensed under the MIT license"
        for prefix in ("Not for sale. It is", "NOT", "It isn't")
    ]
    scanned = (
        scan_licenses(documents(spark, [make_doc(*pair) for pair in enumerate(texts)]))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.licenses, row.license_score > 0.5) for row in scanned] == [
        (["mit"], True),
        *[(["mit"], False)] * 2,
    ]
