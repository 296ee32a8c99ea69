"""Test that periodic run detection matches a brute-force search regardless of tiling."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barriolens.llm.periodic_runs import (
    RunSearchConfig,
    collapse_runs,
    find_runs,
    strongest_run,
)
from barriolens.llm.run_tiles import z_function
from tests.llm.corpus import (
    make_doc,
    documents,
    make_edge_case_docs,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_values


def split_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def brute_force_runs(
    words: list[str], min_length: int = 24, min_repeats: int = 3
) -> list[dict]:
    token_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(
                token_ids[period:] == token_ids[:-period], prepend=False, append=False
            )
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + period
        is_long = lengths >= max(min_length, min_repeats * period)
        for span in zip(starts[is_long].tolist(), lengths[is_long].tolist()):
            period_by_span.setdefault(span, period)
    runs = [
        {"start": start, "length": length, "period": period}
        for (start, length), period in period_by_span.items()
    ]
    return sorted(runs, key=lambda run: (run["start"], run["period"]))


def reference_remove_repeats(words: list[str], runs: list[dict]) -> str:
    dropped = {
        run["start"] + offset
        for run in runs
        for offset in range(run["period"], run["length"])
    }
    return " ".join(word for pos, word in enumerate(words) if pos not in dropped)


def looping_text(seed: int) -> str:
    """Generate text with nested, randomly truncated repeats over a small vocabulary."""
    rng = random.Random(seed)

    def make_segment(depth: int) -> list[str]:
        if not depth:
            return rng.choices("abcÑA"[: 2 + seed % 4], k=rng.randint(1, 9))
        unit = [
            word
            for _ in range(rng.randint(1, 2))
            for word in make_segment(rng.randrange(depth))
        ]
        return (unit * 7)[: rng.randint(len(unit), 7 * len(unit))]

    return rng.choice([" ", "\n", " \t"]).join(
        word for _ in range(5) for word in make_segment(rng.randrange(4))
    )


@given(st.lists(st.integers(0, 1), min_size=1, max_size=40))
def test_z_function_returns_common_prefix_lengths(values):
    def common_prefix_length(shift: int) -> int:
        return max(
            size
            for size in range(len(values) - shift + 1)
            if values[:size] == values[shift : shift + size]
        )

    assert z_function(np.array(values), len(values))[1:].tolist() == list(
        map(common_prefix_length, range(1, len(values)))
    )


@pytest.mark.parametrize(
    "search",
    [
        RunSearchConfig(),
        RunSearchConfig(tile_words=1, spread_bytes=500),
        RunSearchConfig(2, 2, 1),
        RunSearchConfig(100, 5, 1),
    ],
)
def test_runs_match_brute_force(spark, many_tasks, search):
    fibonacci = ["a", "a b"]
    while len(fibonacci) < 17:
        fibonacci.append(f"{fibonacci[-1]} {fibonacci[-2]}")
    docs = [
        make_doc(doc_id, text)
        for doc_id, text in enumerate([*fibonacci, *map(looping_text, range(150))])
    ]
    expected = []
    for row in docs:
        runs = brute_force_runs(
            words := split_words(row["text"]), search.min_length, search.min_repeats
        )
        expected.append(
            row | {"runs": runs, "collapsed": reference_remove_repeats(words, runs)}
        )
    assert sum(len(row["runs"]) for row in expected) > 50
    assert_same_rows(collapse_runs(documents(spark, docs), search), expected)


def test_min_length_and_min_repeats_are_inclusive(spark):
    def make_periodic_text(period: int, length: int) -> str:
        return " ".join(
            ["before", *(f"w{pos % period}" for pos in range(length)), "after"]
        )

    cases = [
        (period, max(24, 3 * period) - shortfall)
        for period in (1, 8, 9, 15, 16, 31, 32, 700)
        for shortfall in (0, 1)
    ]
    docs = documents(
        spark,
        [
            make_doc(doc_id, make_periodic_text(*case))
            for doc_id, case in enumerate(cases)
        ],
    )
    assert collect_sorted_values(find_runs(docs), "start", "period", "length") == [
        (1, *case) for case in cases[::2]
    ]


def test_merges_runs_across_tiles_and_tasks_for_long_text(spark, many_tasks):
    chapter = generate_text("chapter", 45_000)
    docs = documents(spark, [make_doc(1, f"{'la ' * 300_000}{f'{chapter} ' * 3}end")])
    expected = [(0, 300_000, 1), (300_000, 135_000, 45_000)]
    assert (
        collect_sorted_values(find_runs(docs), "start", "length", "period") == expected
    )


def test_preserves_input_columns_for_edge_cases(spark):
    periodic_docs = [
        make_doc(1, "ha " * 30),
        make_doc(1, "ha " * 30),
        make_doc(1, "x " + "ha " * 40),
        make_doc(None, "ho hum " * 12),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*periodic_docs, *make_edge_case_docs()])
    )
    collapsed = collapse_runs(docs.withColumn("runs", F.lit(0)))
    texts = [
        "ha",
        "ha",
        "x ha",
        "ho hum",
        *(" ".join(split_words(row["text"])) for row in make_edge_case_docs()),
    ]
    expected = [
        {
            "doc_id": row["doc_id"],
            "collapsed": text,
            "runs": int(row in periodic_docs),
            "row_key": "extra",
        }
        for row, text in zip([*periodic_docs, *make_edge_case_docs()], texts)
    ]
    assert_same_rows(
        collapsed.select(
            "doc_id", "collapsed", F.size("runs").alias("runs"), "row_key"
        ),
        expected,
    )
    assert collapse_runs(documents(spark, [])).isEmpty()


def test_strongest_run_breaks_ties_by_earliest_start(spark):
    docs = documents(
        spark,
        [
            make_doc(1, f"{'a b ' * 12}{'c d e ' * 13}{'f g ' * 13}"),
            make_doc(2, "no run"),
        ],
    )
    strongest = (
        collapse_runs(docs)
        .select(strongest_run(F.col("runs")).alias("run"))
        .select("run.*")
    )
    assert collect_sorted_values(strongest, "start", "length", "period") == [
        (None, None, None),
        (24, 39, 3),
    ]
