"""Test that the Jaccard join matches a brute-force comparison for any token classes and block sizes."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barriolens.llm.circles import Verifier
from barriolens.llm.deviations import index_deviations
from barriolens.llm.jaccard import JaccardJoin, similar_groups, similar_pairs
from barriolens.llm.queries import JACCARD, similar_documents
from barriolens.llm.signatures import prefix_postings
from tests.llm.corpus import (
    whitespace_tokenize,
    make_doc,
    documents,
    make_edge_case_docs,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, read_stored_rows, collect_sorted_values


def extract_shingles(row: dict, width: int) -> frozenset:
    words = whitespace_tokenize(row["text"])
    return frozenset(zip(*(words[start:] for start in range(min(width, len(words))))))


def min_non_null_id(ids) -> int | None:
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)


def brute_force_jaccard(
    docs: list[dict], join: JaccardJoin
) -> tuple[list[dict], list[dict]]:
    sets = [extract_shingles(row, join.shingle_words) for row in docs]
    rep_ids = {
        shingles: min_non_null_id(
            row["doc_id"] for row, other in zip(docs, sets) if other == shingles
        )
        for shingles in set(sets)
        if shingles
    }
    components, pairs = {shingles: {shingles} for shingles in rep_ids}, []
    for left, right in combinations(rep_ids, 2):
        if (
            similarity := Fraction(
                overlap := len(left & right), len(left) + len(right) - overlap
            )
        ) >= join.threshold:
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
            ids = dict(zip(("id_a", "id_b"), sorted((rep_ids[left], rep_ids[right]))))
            pairs.append(ids | {"overlap": overlap, "similarity": float(similarity)})
    doc_counts = Counter(sets)
    rows = [
        {
            "doc_id": row["doc_id"],
            "n_shingles": len(shingles),
            "component_id": (
                min_non_null_id(map(rep_ids.get, components[shingles]))
                if shingles
                else row["doc_id"]
            ),
            "component_size": (
                sum(map(doc_counts.get, components[shingles])) if shingles else 1
            ),
            "representative_id": rep_ids.get(shingles, row["doc_id"]),
        }
        for row, shingles in zip(docs, sets)
    ]
    return rows, pairs


def apply_random_edits(text: str, rng: random.Random, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 2)] = [f"new{rng.randrange(9)}"] * rng.randint(
            0, 1
        )
    return " ".join(words)


def make_near_duplicate_docs() -> list[dict]:
    """Build near-duplicate clusters by repeatedly editing texts of varying length. Half the clusters share a passage."""
    rng, texts = random.Random(5), []
    for i, length in enumerate([1, 2, 3, 4, 6, 11, 20, 33, 47, 64, 90, 130, 300]):
        cluster = [
            f"{generate_text(i, length)} {generate_text('passage', 60 * (i % 2))}"
        ]
        for _ in range(22):
            cluster.append(
                apply_random_edits(
                    rng.choice(cluster[:6]), rng, rng.randint(0, 1 + length // 40)
                )
            )
        texts += cluster
    rng.shuffle(texts)
    return [
        make_doc(i, text.upper() if i % 5 == 0 else text)
        for i, text in enumerate(texts)
    ]


def test_matches_brute_force_on_sample_data(spark, sample_dir):
    expected, pairs = brute_force_jaccard(
        read_stored_rows(sample_dir, "documents"), JACCARD
    )
    assert pairs
    assert_same_rows(similar_documents(spark, sample_dir), expected)


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(3, 0.9, (2, 12), 5),
        JaccardJoin(),
        JaccardJoin(1, 0.5, (1, 3, 9), 16),
    ],
)
def test_matches_brute_force_on_near_duplicates_and_edge_cases(spark, many_tasks, join):
    rows = make_near_duplicate_docs() + make_edge_case_docs()
    groups, pairs = brute_force_jaccard(rows, join)
    docs = with_conflicting_columns(documents(spark, rows))
    assert_same_rows(similar_groups(docs, join), groups)
    assert_same_rows(similar_pairs(docs, join), pairs)


def test_similarity_threshold_is_inclusive(spark):
    lengths = {"a": (92, 102), "b": (91, 102)}
    texts = [
        " ".join(f"{prefix}{pos}" for pos in range(length))
        for prefix in lengths
        for length in lengths[prefix]
    ]
    groups = similar_groups(
        documents(spark, [make_doc(*pair) for pair in enumerate(texts)]), JACCARD
    )
    assert collect_sorted_values(groups, "doc_id", "component_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
    ]


def test_empty_input_returns_no_rows(spark):
    assert similar_groups(documents(spark, [])).isEmpty()


def test_large_cluster_is_verified_with_linear_work_and_bounded_tiles(
    spark, monkeypatch
):
    original_verified = Verifier._verified
    tile_sizes = []

    def record_tile_sizes(verifier, assignments, forest_only):
        tile_sizes.extend(
            collect_sorted_values(
                assignments.groupBy("leader", "tile").count(), "count"
            )
        )
        return original_verified(verifier, assignments, forest_only)

    monkeypatch.setattr(Verifier, "_verified", record_tile_sizes)
    words = generate_text("crowd", 200).split()
    docs = [
        make_doc(n, " ".join([*words[: n % 200], f"own{n}", *words[n % 200 + 1 :]]))
        for n in range(6000)
    ]
    groups = similar_groups(documents(spark, docs), JaccardJoin(3, 0.9, block_sets=50))
    assert set(collect_sorted_values(groups, "component_id")) == {0}
    assert sum(tile_sizes) < 8 * len(docs) and max(tile_sizes) < 150


def test_prunes_candidates_near_threshold_without_losing_matches(spark, monkeypatch):
    original_narrowed = Verifier._narrowed
    assignment_counts = []

    def record_assignment_counts(verifier, members, edges):
        result = original_narrowed(verifier, members, edges)
        assignment_counts.append(
            [verifier._tiles(df).count() for df in (members, result[0])]
        )
        return result

    monkeypatch.setattr(Verifier, "_narrowed", record_assignment_counts)
    rng, docs = random.Random(1), []
    for doc_id in range(700):
        words = [f"w{pos}" for pos in range(110)]
        for edit in range(rng.randint(1, 3)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 1)] = [f"own{doc_id}.{edit}"] * (
                rng.random() < 0.8
            )
        docs.append(make_doc(doc_id, " ".join(words)))
    join = JaccardJoin(3, 0.9, block_sets=8)
    assert_same_rows(
        similar_groups(documents(spark, docs), join), brute_force_jaccard(docs, join)[0]
    )
    before, after = assignment_counts[-1]
    assert after < before / 2


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5)])
def test_similar_pairs_are_covered_by_excess_edges_or_a_shared_deviation(
    spark, threshold
):
    rng = random.Random(3)
    # The second candidate group has no majority tokens, and the third has almost no deviations.
    token_probs = (0.75, 0.25, 0.97)
    sets = [
        {token for token in range(14) if rng.random() < token_probs[i % 3]} | {-i - 1}
        for i in range(150)
    ]
    rows = [
        (i % 3, i, len(tokens), [token for token in tokens if token >= 0])
        for i, tokens in enumerate(sets)
    ]
    members = spark.createDataFrame(
        rows, "circle long, set_no long, size long, tokens array<long>"
    )
    edges, postings = (df.collect() for df in index_deviations(members, threshold))
    by_set = [
        {row.deviation: row for row in postings if row.set_no == i}
        for i in range(len(sets))
    ]

    def is_similar(a: int, b: int) -> bool:
        return Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b])) >= threshold

    assert edges and all(is_similar(*edge) for edge in edges)
    for a, b in combinations(range(len(sets)), 2):
        if a % 3 == b % 3 and is_similar(a, b) and not {a, b} <= dict(edges).keys():
            shared = [
                (by_set[a][deviation], by_set[b][deviation])
                for deviation in by_set[a].keys() & by_set[b].keys()
            ]
            assert any(
                left.excess <= right.max_excess and right.excess <= left.max_excess
                for left, right in shared
            )


@settings(deadline=None, max_examples=300)
@given(
    st.randoms(use_true_random=True),
    st.integers(1, 120),
    st.sampled_from([50, 75, 90, 100]),
)
def test_similar_sets_share_a_signature_within_size_bounds(rng, size, percent):
    threshold = Fraction(percent, 100)
    doc_freqs = {
        rng.getrandbits(63): rng.choice([2, 3, 5, 5, 9, 9, 9]) for _ in range(size)
    }
    exclusive_to = dict(
        zip(doc_freqs, rng.choices((0, 1), k=int(size * (1 - threshold))))
    )
    sets = [
        [token for token in doc_freqs if exclusive_to.get(token, set_no) == set_no]
        for set_no in (0, 1)
    ]
    rows = [
        {
            "set_no": set_no,
            "size": len(tokens),
            "tokens": tokens,
            "holders": list(map(doc_freqs.get, tokens)),
        }
        for set_no, tokens in enumerate(sets)
    ]
    postings = prefix_postings(
        pa.RecordBatch.from_pylist(rows), threshold, (3, 5)
    ).to_pylist()
    counts = Counter(
        row["signature"]
        for row in postings
        if row["max_partner"] >= len(sets[1 - row["set_no"]])
    )
    assert max(counts.values()) == 2


def test_signature_count_is_linear_in_set_size_for_frequent_tokens():
    tokens = random.Random(1).sample(range(1 << 62), 50_000)
    row = {
        "set_no": 0,
        "size": len(tokens),
        "tokens": tokens,
        "holders": [9] * len(tokens),
    }
    assert (
        5000
        < len(
            prefix_postings(pa.RecordBatch.from_pylist([row]), Fraction(9, 10), (3, 5))
        )
        < 50_000
    )
