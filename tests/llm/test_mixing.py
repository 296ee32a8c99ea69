"""Test per-source targets, exponentially tilted sampling rates and rounding to copy counts."""

import math
import random
from collections import Counter, defaultdict

import pytest

from barriolens.llm.mixing import (
    Mixture,
    fixed_weights,
    mix,
    mixing_plan,
    cyclic_weights,
)
from barriolens.llm.queries import source_mix
from tests.llm.corpus import (
    whitespace_tokenize,
    make_doc,
    documents,
    make_edge_case_docs,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    collect_rows,
    read_stored_rows,
    collect_sorted_values,
)


def reference_targets(sizes: dict, weights: dict, max_copies: int) -> dict:
    """Compute per-source targets by redistributing the excess from capped sources until none exceeds its cap."""
    capped = set()
    while True:
        budget = sum(sizes.values()) - sum(
            max_copies * sizes[source] for source in capped
        )
        total_weight = sum(
            weight for source, weight in weights.items() if source not in capped
        )
        targets = {
            name: (
                max_copies * sizes[name]
                if name in capped
                else budget * weights[name] / total_weight
            )
            for name in sizes
        }
        if not (
            over_cap := {
                name for name in sizes if targets[name] > max_copies * sizes[name]
            }
        ):
            return targets
        capped |= over_cap


def assert_valid_mixing_plan(plan: list[dict], docs: list[dict]) -> None:
    assert Counter(
        (row["doc_id"], row["source"], row["size"]) for row in plan
    ) == Counter(
        (row["doc_id"], row["source"], len(whitespace_tokenize(row["text"])))
        for row in docs
    )
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row["source"]].append(row)
    sizes = {
        name: sum(row["size"] for row in rows) for name, rows in rows_by_source.items()
    }
    sorted_sources = sorted(sizes, key=lambda name: (name is None, name or ""))
    targets = reference_targets(
        sizes, {name: i % 3 + 1 for i, name in enumerate(sorted_sources)}, 3
    )
    for name, rows in rows_by_source.items():
        assert all(
            (row["source_size"], row["target"])
            == (sizes[name], pytest.approx(targets[name]))
            for row in rows
        )
        assert sum(row["rate"] * row["size"] for row in rows) == pytest.approx(
            targets[name], rel=2e-6
        )
        tilts = [
            math.log(row["rate"]) / row["size"]
            for row in rows
            if 1e-200 < row["rate"] < 3
        ]
        assert all(tilt == pytest.approx(tilts[0]) for tilt in tilts)
        assert all(
            math.floor(row["rate"]) <= row["copies"] <= math.ceil(row["rate"]) <= 3
            for row in rows
        )
        rounding_error = (
            sum(row["copies"] * row["size"] for row in rows) - targets[name]
        )
        assert abs(rounding_error) <= max(row["size"] for row in rows) / 2 + 1


def test_mix_meets_targets_on_sample_data(spark, sample_dir):
    plan = collect_rows(source_mix(spark, sample_dir))
    assert_valid_mixing_plan(plan, read_stored_rows(sample_dir, "documents"))
    assert all(row["taken"] == row["copies"] * row["size"] for row in plan)


def test_handles_skew_capped_sources_and_edge_cases_regardless_of_partitioning(
    spark, many_tasks
):
    rng = random.Random(1)
    sources = ["hot"] * 300 + ["Z"] * 40 + ["é"] * 90 + ["", "tiny", "🌞"]
    docs = [
        make_doc(doc_id, "w " * int(rng.lognormvariate(4, 1.2)), name)
        for doc_id, name in enumerate(sources)
    ]
    docs += [*make_edge_case_docs(), make_doc(8000, "", "wordless")]
    mixture = Mixture(cyclic_weights([1, 2, 3]))
    plan = collect_rows(
        mixing_plan(with_conflicting_columns(documents(spark, docs)), mixture)
    )
    assert_valid_mixing_plan(plan, docs)
    assert_same_rows(mixing_plan(documents(spark, docs[::-1], 1), mixture), plan)


def test_short_documents_offset_rounding_error_from_long_documents(spark):
    sizes = [30_000, 9000, 9000, 9000, *(20 + i % 40 for i in range(1500))]
    docs = [
        make_doc(doc_id, "w " * size, name)
        for name in "abc"
        for doc_id, size in enumerate(sizes)
    ]
    plan = collect_rows(
        mixing_plan(documents(spark, docs), Mixture(cyclic_weights([1, 2, 3])))
    )
    assert_valid_mixing_plan(plan, docs)
    for name, multiplier in zip("abc", (0.5, 1, 1.5)):
        sampled_size = sum(
            row["copies"] * row["size"] for row in plan if row["source"] == name
        )
        assert abs(sampled_size - multiplier * sum(sizes)) <= 30


def test_mix_replicates_entire_rows(spark):
    docs = [
        make_doc(1, "a b"),
        make_doc(1, "a b"),
        make_doc(2, "c d e f", "b"),
        make_doc(3, "g h i j", None),
        make_doc(4, None),
    ]
    mixed = mix(
        with_conflicting_columns(documents(spark, docs)),
        Mixture(fixed_weights({"a": 2, None: 1})),
    )
    expected = [
        *((1, "a b", copy_no, "extra") for copy_no in range(1, 5)),
        (3, "g h i j", 1, "extra"),
    ]
    assert (
        collect_sorted_values(mixed, "doc_id", "text", "copy_no", "_copies") == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert mix(documents(spark, []), Mixture(cyclic_weights([1]))).isEmpty()


def test_rejects_negative_weight():
    with pytest.raises(ValueError, match="negative"):
        fixed_weights({"a": -1})
