"""Operators that distribute a large group across tasks match their single-task equivalents."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barriolens.operators import ordering
from barriolens.operators.alerts import throttle
from barriolens.operators.graphs import connected_components, find_roots
from barriolens.operators.joins import join_skew_aware
from barriolens.operators.quantiles import (
    approx_quantiles,
    exact_quantiles,
    histogram_quantiles,
)
from tests.support import assert_same_rows, collect_rows, collect_sorted_values

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with two hot keys, one of them null, and many low-frequency keys."""
    rng = random.Random(5)
    rows = [
        (
            rng.choice(["hot", None, f"k{rng.randrange(40)}"]),
            row_id,
            rng.choice([None, *range(-3, 9)]),
        )
        for row_id in rng.sample(range(5000), 900)
    ]
    return spark.createDataFrame(rows, "key string, id long, value long")


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_number_rows_matches_window_row_number(skewed, keys):
    numbered_df = ordering.number_rows(
        skewed, [F.desc_nulls_first("value"), "id"], keys
    )
    window = f"{'PARTITION BY key' if keys else ''} ORDER BY value DESC NULLS FIRST, id"
    assert_same_rows(
        numbered_df,
        collect_rows(skewed.selectExpr("*", f"row_number() OVER ({window}) AS row_no")),
    )


@pytest.mark.parametrize("kept", ["true", "id % 97 < 3"])
def test_measures_match_window_functions_even_with_empty_slices(skewed, kept):
    actual_df = ordering.with_measures(
        ordering.slice_in_order(skewed, ["key"], ["id"]).filter(kept),
        ["key"],
        before=ordering.sum_before("value"),
        total=ordering.group_sum("value"),
        highest=ordering.max_before("value"),
        previous=ordering.previous_row("value"),
        following=ordering.next_row("value"),
    )
    window = "PARTITION BY key ORDER BY id"
    preceding_window = f"{window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    expected_df = skewed.filter(kept).selectExpr(
        "id",
        f"coalesce(sum(value) OVER ({preceding_window}), 0) AS before",
        "sum(value) OVER (PARTITION BY key) AS total",
        f"max(value) OVER ({preceding_window}) AS highest",
        f"lag(struct(value)) OVER ({window}) AS previous",
        f"lead(struct(value)) OVER ({window}) AS following",
    )
    assert_same_rows(actual_df.select(expected_df.columns), collect_rows(expected_df))


def test_hot_key_is_distributed_across_partitions(skewed):
    sliced_df = ordering.slice_in_order(skewed, ["key"], ["id"])
    partition_sizes = Counter(
        collect_sorted_values(
            sliced_df.withColumn("task", F.spark_partition_id()), "task"
        )
    )
    assert len(partition_sizes) == 8 and max(partition_sizes.values()) < 900 / 5


def test_range_sums_include_both_bounds_and_ties(skewed):
    df = skewed.dropna(subset="value")
    sums_df = ordering.with_range_sums(
        df, ["key"], "value", F.col("value") - 2, F.col("value") + 1, ids=F.col("id")
    )
    window = "PARTITION BY key ORDER BY value RANGE BETWEEN 2 PRECEDING AND 1 FOLLOWING"
    assert_same_rows(
        sums_df, collect_rows(df.selectExpr("*", f"sum(id) OVER ({window}) AS ids"))
    )


def test_hot_join_key_is_salted_when_broadcast_is_disabled(spark):
    df = spark.range(30_000).selectExpr("id", "IF(id % 3 > 0, NULL, id) AS key")
    joined_df = join_skew_aware(
        df, df.groupBy("key").count(), ["key"], salt="id"
    ).withColumn("task", F.spark_partition_id())
    actual = collect_sorted_values(joined_df, "id", "count", "task")
    assert [row[:2] for row in actual] == [
        (row_id, 20_000 if row_id % 3 else 1) for row_id in range(30_000)
    ]
    assert max(Counter(row[2] for row in actual).values()) < 30_000 / 4


NARROW_RANGE_INTEGERS = st.integers(3_000_000, 3_000_040)


@pytest.mark.parametrize("quantiles", [exact_quantiles, histogram_quantiles])
@settings(
    max_examples=4,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.tuples(
            st.none() | st.integers(0, 9),
            NARROW_RANGE_INTEGERS | st.integers(-(10**12), 10**12),
        ),
        min_size=60,
    )
)
def test_quantiles_match_numpy(spark, quantiles, rows):
    probabilities = {"lowest": 0, "q1": 0.25, "median": 0.5, "p90": 0.9, "highest": 1}
    groups = defaultdict(list)
    for key, value in rows:
        groups[key].append(value)
    expected = [
        {"key": key}
        | {name: float(np.quantile(values, q)) for name, q in probabilities.items()}
        for key, values in groups.items()
    ]
    values = spark.createDataFrame(
        [*rows, (0, None), (99, None)], "key long, value long"
    )
    assert_same_rows(quantiles(values, ["key"], "value", **probabilities), expected)


@pytest.mark.parametrize("broadcast_limit", ["-1", "24k", "10m"])
def test_find_roots_resolves_deep_chains_and_excludes_cycles(
    spark, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    chain = [(node, node - 1) for node in range(1, 300)]
    star = [(node, -5) for node in range(1000, 2000)]
    cycles = [(500, 501), (501, 502), (502, 500), (503, 502), (504, 503), (600, 600)]
    roots_df = find_roots(
        spark.createDataFrame(chain + star + cycles, "node long, parent long")
    )
    expected = [(node, 0, node) for node, _ in chain] + [
        (node, -5, 1) for node, _ in star
    ]
    assert collect_sorted_values(roots_df, "node", "root", "depth") == expected


def test_components_are_labeled_by_minimum_node_id(spark):
    rng = random.Random(2)
    path = rng.sample(range(-50, 70), 120)
    hub_edges = [(9999, leaf) for leaf in range(200, 400)]
    edges = [*zip(path, path[1:]), *hub_edges, (500, 500), (601, 600), (600, 601)]
    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    expected = (
        dict.fromkeys(range(-49, 70), -50)
        | dict.fromkeys([*range(201, 400), 9999], 200)
        | {601: 600}
    )
    assert collect_sorted_values(components_df, "node", "component") == sorted(
        expected.items()
    )


def test_throttle_matches_sequential_reference(spark):
    rng, day = random.Random(3), timedelta(days=1)
    events = [
        (
            rng.choice(["hot", f"k{rng.randrange(30)}"]),
            datetime(2025, 1, 1) + rng.randrange(400) * day / 4,
            event_id,
        )
        for event_id in range(700)
    ]
    expected, suppressed_until = [], {}
    for key, event_time, event_id in sorted(events):
        if event_time >= suppressed_until.get(key, event_time):
            expected.append(event_id)
            suppressed_until[key] = event_time + day
    events_df = spark.createDataFrame(
        events, "key string, moment timestamp_ntz, id long"
    )
    assert collect_sorted_values(
        throttle(events_df, ["key"], "moment", "id", day), "id"
    ) == sorted(expected)


def test_approx_quantiles_handle_more_partitions_than_merge_groups(spark):
    ids_df = spark.range(0, 90_000, 1, 300).filter("id < 9000 OR id % 10 = 0")
    df = ids_df.selectExpr("IF(id = 7, NULL, 'hot') AS key", "id AS value")
    estimates_df = approx_quantiles(df, ["key"], "value", 200, low=0.25, high=0.75)
    assert (
        "Coalesce" not in estimates_df._jdf.queryExecution().executedPlan().toString()
    )
    estimates_by_key = {row["key"]: row for row in estimates_df.collect()}
    values = sorted(row["value"] for row in df.filter("key = 'hot'").collect())
    assert tuple(estimates_by_key[None]) == (None, 1, 7, 7) and estimates_by_key["hot"][
        "count"
    ] == len(values)
    for name, probability in (("low", 0.25), ("high", 0.75)):
        assert (
            abs(values.index(estimates_by_key["hot"][name]) / len(values) - probability)
            <= 1 / 200
        )
