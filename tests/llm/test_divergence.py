"""Tests that the divergence audit matches a brute-force reference for any partitioning of terms and sources."""

import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from barriolens.llm import count_columns
from barriolens.llm.divergence import AuditConfig, audit_sources
from barriolens.llm.queries import source_divergence
from tests.llm.corpus import (
    make_doc,
    documents,
    make_edge_case_docs,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    expected_rows,
    read_stored_rows,
    collect_sorted_values,
)


def reference_divergence(
    docs: list[dict], min_documents: int = 3, top_terms: int = 200
) -> list[dict]:
    stats_by_lang = defaultdict(lambda: (Counter(), defaultdict(Counter)))
    rows = []
    for row in docs:
        terms = re.findall(rb"[a-z\x80-\xff]+", (row["text"] or "").encode().lower())
        doc_freqs, counts_by_source = stats_by_lang[row["lang"] or ""]
        doc_freqs.update(set(terms))
        counts_by_source[row["source"] or ""].update(terms)

    def compute_distribution(
        counts: Counter, vocabulary: list[bytes]
    ) -> dict[bytes, int]:
        smoothed_total = sum(counts[term] + 1 for term in vocabulary)
        return {
            term: 1 + 10**9 * (counts[term] + 1) // smoothed_total
            for term in vocabulary
        }

    for lang, (doc_freqs, counts_by_source) in stats_by_lang.items():
        vocabulary = [
            term for term, count in doc_freqs.items() if count >= min_documents
        ]
        lang_dist, source_dists = compute_distribution(
            sum(counts_by_source.values(), Counter()), vocabulary
        ), {
            key: compute_distribution(counts_by_source[key], vocabulary)
            for key in counts_by_source
        }
        for source, p in source_dists.items():
            other_dists = {
                other.encode(): q
                for other, q in source_dists.items()
                if other != source
            }
            pairs = [
                (-sum((p[term] - q[term]) ** 2 // q[term] for term in vocabulary), item)
                for item, q in other_dists.items()
            ]
            overrepresented = [
                term
                for term in vocabulary
                if counts_by_source[source][term] and p[term] > lang_dist[term]
            ]
            terms = [
                (-((p[term] - lang_dist[term]) ** 2 // lang_dist[term]), term)
                for term in overrepresented
            ]
            rows += [
                {
                    "lang": lang,
                    "source": source,
                    "part": part,
                    "item": item.decode(),
                    "value": -value,
                    "rank": rank,
                }
                for part, ranked in (
                    ("pair", sorted(pairs)),
                    ("term", sorted(terms)[:top_terms]),
                )
                for rank, (value, item) in enumerate(ranked, start=1)
            ]
    return rows


def test_matches_reference_on_sample_documents(spark, sample_dir):
    expected = reference_divergence(read_stored_rows(sample_dir, "documents"))
    assert_same_rows(source_divergence(spark, sample_dir), expected)
    assert_same_rows(expected_rows(source_divergence, sample_dir), expected)


@pytest.mark.parametrize(
    "audit",
    [AuditConfig(), AuditConfig(2, top_terms=4, block_counts=150, panel_groups=3)],
)
def test_matches_reference_on_edge_cases_regardless_of_partitioning(
    spark, many_tasks, audit
):
    sources = ["a", "B", "", None, "é", "\uffff", "🌞", "a", "a"]
    docs = [
        make_doc(
            n,
            generate_text(n % 40, 60, ("en", "es")[n % 2]),
            sources[n % 9],
            ("en", "es")[n % 2],
        )
        for n in range(70)
    ]
    docs += [
        make_doc(1, "12 34", "no terms"),
        *(make_doc(1, "Ñu_ÑU1ñu a-B", source, "") for source in sources),
        *make_edge_case_docs(),
    ]
    result_df = audit_sources(with_conflicting_columns(documents(spark, docs)), audit)
    assert_same_rows(
        result_df, reference_divergence(docs, audit.min_documents, audit.top_terms)
    )


def test_language_with_empty_vocabulary_has_zero_divergence(spark):
    docs = [
        make_doc(1, None, "x", "de"),
        make_doc(2, "", "y", "de"),
        make_doc(3, "once", "x"),
        make_doc(4, "once", "y"),
        make_doc(5, "", "z"),
    ]
    result_df = audit_sources(documents(spark, docs)).filter("source = 'x'")
    expected = [
        ("de", "pair", "y", 0, 1),
        ("en", "pair", "y", 0, 1),
        ("en", "pair", "z", 0, 2),
    ]
    assert (
        collect_sorted_values(result_df, "lang", "part", "item", "value", "rank")
        == expected
    )
    assert audit_sources(documents(spark, [])).isEmpty()


def make_count_block(counts: list[tuple[int, bytes, int]]) -> pa.Table:
    common_fields = {"first_group": 1, "last_group": 2, "block": 0, "docs": 3}
    return pa.Table.from_pylist(
        [
            common_fields | dict(zip(("group_no", "term", "count"), entry))
            for entry in counts
        ]
    )


def test_terms_with_equal_counts_are_run_length_encoded():
    counts = [(1 + i % 2, b"%d" % i, 1 + i % 3) for i in range(6000)]
    columns = count_columns.encode_block(make_count_block(counts), 3)
    assert [len(run_ends) for run_ends in columns["ends"].to_pylist()][:2] == [4, 4]


def test_divergence_is_exact_for_counts_in_the_trillions():
    counts = {1: (7 * 10**12, 1), 2: (3, 9 * 10**12 + 1)}
    block = make_count_block(
        [
            (group, term, count)
            for group in counts
            for term, count in zip((b"a", b"b"), counts[group])
        ]
    )
    columns = count_columns.encode_block(block, 3).to_pylist()[:2]
    tile = pa.Table.from_pylist(
        [
            row | {"mass": row["block_mass"], "panel": 0, "low": 0, "high": 0}
            for row in columns
        ]
    )
    p, q = (
        [1 + 10**9 * (count + 1) // (sum(column) + 2) for count in column]
        for column in counts.values()
    )
    expected = [
        sum((a - b) ** 2 // b for a, b in zip(*pair)) for pair in ((p, q), (q, p))
    ]
    assert count_columns.compare_tile(tile)["value"].to_pylist() == expected
