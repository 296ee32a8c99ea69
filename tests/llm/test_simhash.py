"""Test SimHash fingerprints and near-duplicate groups against a brute-force pairwise reference."""

import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from barriolens.llm.queries import near_duplicates
from barriolens.llm.simhash import (
    SimHash,
    drop_near_duplicates,
    near_duplicate_groups,
    find_near_duplicate_edges,
)
from tests.llm.corpus import (
    whitespace_tokenize,
    make_doc,
    documents,
    make_edge_case_docs,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, read_stored_rows, collect_sorted_values

UINT64_MASK = (1 << 64) - 1


def reference_fingerprint(text: str | None) -> int:
    words = whitespace_tokenize(text)
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    bit_columns = zip(*(f"{xxh64_intdigest(shingle, 42):064b}" for shingle in shingles))
    return int(
        "0"
        + "".join(
            str(int(2 * bits.count("1") > len(shingles))) for bits in bit_columns
        ),
        2,
    )


def reference_connected_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_near_duplicate_groups(
    fingerprints, max_distance: int
) -> dict[int, frozenset]:
    edges = (
        pair
        for pair in combinations(set(fingerprints), 2)
        if ((pair[0] ^ pair[1]) & UINT64_MASK).bit_count() <= max_distance
    )
    return reference_connected_components(fingerprints, edges)


def expected_rows(docs: list[dict]) -> list[dict]:
    fingerprints = [reference_fingerprint(row["text"]) for row in docs]
    groups = reference_near_duplicate_groups(fingerprints, 4)
    ids_by_group = {}
    for row, fingerprint in zip(docs, fingerprints):
        ids_by_group.setdefault(groups[fingerprint], set()).add(row["doc_id"])
    return [
        {
            "doc_id": row["doc_id"],
            "fingerprint": f"{fingerprint:016x}",
            "component_id": min(
                ids_by_group[groups[fingerprint]] - {None}, default=None
            ),
        }
        for row, fingerprint in zip(docs, fingerprints)
    ]


def test_near_duplicates_match_reference_on_sample_data(spark, sample_dir):
    actual_df = near_duplicates(spark, sample_dir).select(
        "doc_id", "fingerprint", "component_id"
    )
    assert_same_rows(
        actual_df, expected_rows(read_stored_rows(sample_dir, "documents"))
    )


def test_edge_cases_and_short_texts_match_reference(spark, many_tasks):
    docs = [
        make_doc(1, "One  TWO\nthree"),
        make_doc(2, "one two three"),
        make_doc(3, "a b c d e"),
        make_doc(None, "a b c d e"),
    ]
    docs += make_edge_case_docs()
    groups_df = near_duplicate_groups(with_conflicting_columns(documents(spark, docs)))
    actual_df = groups_df.selectExpr(
        "doc_id", "format_string('%016x', fingerprint) AS fingerprint", "component_id"
    )
    assert_same_rows(actual_df, expected_rows(docs))


@pytest.mark.parametrize(
    ("distance", "list_length"), [(4, 2048), (4, 12), (7, 40), (1, 2048)]
)
def test_splitting_oversized_posting_lists_preserves_connectivity(
    spark, distance, list_length
):
    rng = random.Random(distance)

    def flip_bits(value: int, num_bits: int, positions: range) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(positions, num_bits))

    centre = rng.getrandbits(64)
    fingerprints = {
        flip_bits(centre, rng.randrange(12), positions)
        for positions in (range(64), range(40, 64))
        for _ in range(120)
    }
    for _ in range(60):
        # Each flip hits a different byte, so the pair shares only the guaranteed minimum number of bytes.
        base = rng.getrandbits(64)
        fingerprints |= {
            base,
            flip_bits(base, distance, range(7, 64, 8)),
            flip_bits(base, distance + 1, range(0, 64, 8)),
        }
    signed_fingerprints = [value - (value >> 63 << 64) for value in fingerprints]
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed_fingerprints], "fingerprint long"
    ).coalesce(2)
    edges = find_near_duplicate_edges(
        fingerprints_df, SimHash(max_distance=distance, list_length=list_length)
    ).collect()
    assert reference_connected_components(
        signed_fingerprints, edges
    ) == reference_near_duplicate_groups(signed_fingerprints, distance)


def test_deduplication_keeps_one_full_row_per_group(spark):
    text = generate_text(1, 3000)
    docs = [
        make_doc(7, text),
        make_doc(5, f"{text} more"),
        make_doc(None, text.upper()),
        *[make_doc(6, generate_text(2, 50))] * 3,
        make_doc(8, None),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, [*docs, make_doc(9, "")]))
    )
    assert collect_sorted_values(deduplicated_df, "doc_id", "_key") == [
        (5, "extra"),
        (6, "extra"),
        (8, "extra"),
    ]


def test_empty_corpus(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
