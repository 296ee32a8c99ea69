"""Test that top-k neighbours match a brute-force search regardless of tiling."""

import math
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from barriolens.catalog import equivalent_sql
from barriolens.llm import neighbours
from barriolens.llm.neighbours import MAX_LONG, quantize, top_neighbours
from barriolens.llm.queries import nearest_embeddings
from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_sorted_values

OUTPUT_COLUMNS = ("query_id", "rank", "vec_id", "score")


def make_vectors_df(spark, rows, element_type="long"):
    return spark.createDataFrame(
        rows, f"vec_id long, embedding array<{element_type}>"
    ).coalesce(2)


def expected_rows(queries, candidates, k):
    def find_top_k(query_id, query):
        return sorted(
            (-math.sumprod(query, vector), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )[:k]

    return [
        (query_id, rank, vec_id, -neg_score)
        for query_id, query in queries
        for rank, (neg_score, vec_id) in enumerate(find_top_k(query_id, query), 1)
    ]


def test_matches_duckdb_on_sample_data(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = sorted(connection.sql(equivalent_sql(nearest_embeddings)).fetchall())
    result = nearest_embeddings(spark, sample_dir)
    assert result.dtypes == list(
        zip(OUTPUT_COLUMNS, ("bigint", "int", "bigint", "bigint"))
    )
    assert collect_sorted_values(result, *OUTPUT_COLUMNS) == expected != []


@pytest.mark.parametrize(
    ("k", "tile_rows", "number"),
    [(5, 7, "long"), (3, 1000, "double"), (500, 40, "long")],
)
def test_ties_break_by_smallest_id_across_tiles_and_merges(spark, k, tile_rows, number):
    rng = random.Random(k)
    python_type = int if number == "long" else float
    rows = [
        (vec_id, [python_type(rng.randint(-2, 2)) for _ in range(3)])
        for vec_id in rng.sample(range(-99, 999), 120)
    ]
    rows += rows[:4]
    queries, candidates = (
        with_conflicting_columns(make_vectors_df(spark, side, number))
        for side in (rows[:15] * 2, rows)
    )
    result = top_neighbours(queries, candidates, k, tile_rows=tile_rows, fan_in=3)
    assert collect_sorted_values(result, *OUTPUT_COLUMNS) == sorted(
        expected_rows(rows[:15], rows, k)
    )


def test_skips_invalid_vectors_and_pads_short_vectors(spark):
    invalid_rows = [
        (4, None),
        (5, [1.0, None]),
        (6, [math.nan, 1.0]),
        (7, [-math.inf, 1.0]),
        (None, [9.0, 9.0]),
    ]
    vectors = make_vectors_df(
        spark,
        [(0, [1.0, -0.001]), (1, [0.5]), (2, []), (3, [0.0, 1.0, 7.0]), *invalid_rows],
        "double",
    )
    quantized = vectors.withColumn("embedding", quantize(F.col("embedding"), 256))
    result = top_neighbours(quantized.filter("vec_id NOT IN (1, 2, 3)"), quantized, 9)
    assert collect_sorted_values(result, *OUTPUT_COLUMNS) == [
        (0, 1, 1, 256 * 128),
        (0, 2, 2, 0),
        (0, 3, 3, -256),
    ]


def test_integer_scores_are_exact_beyond_double_precision(spark):
    vectors = make_vectors_df(
        spark,
        [(0, [1 << 30, 1]), (1, [1 << 30, 1]), (2, [1 << 30, 2]), (3, [-(1 << 62), 0])],
    )
    scores = collect_sorted_values(
        top_neighbours(vectors.filter("vec_id = 0"), vectors, 3),
        "rank",
        "vec_id",
        "score",
    )
    assert scores == [(1, 2, (1 << 60) + 2), (2, 1, (1 << 60) + 1), (3, 3, -MAX_LONG)]


def test_empty_input_or_only_self_match_returns_no_rows(spark):
    single = make_vectors_df(spark, [(1, [1])])
    empty = make_vectors_df(spark, [])
    assert all(
        top_neighbours(*sides, 2).isEmpty()
        for sides in ((single, empty), (empty, single), (single, single))
    )


def test_heavily_duplicated_row_is_distributed_across_shards(spark, monkeypatch):
    original_search_tile = neighbours._search_tile

    def search_tile_with_size_check(block, shard, *args):
        assert len(shard) < 200
        return original_search_tile(block, shard, *args)

    monkeypatch.setattr(neighbours, "_search_tile", search_tile_with_size_check)
    ids = spark.range(1500).selectExpr("IF(id % 3 = 0, 1499, id) AS vec_id")
    vectors = ids.selectExpr("vec_id", "array(vec_id, 1L) AS embedding")
    result = top_neighbours(vectors.filter("vec_id = 2"), vectors, 3, tile_rows=100)
    assert sorted(map(tuple, result.collect())) == [
        (2, rank, 1499, 2999) for rank in (1, 2, 3)
    ]
