"""Exact top-k search by inner product.

Queries are partitioned into blocks and candidates into shards. Each (block, shard) pair is a tile: one task
multiplies the two matrices and selects each query's top k candidates without a full sort. The per-tile top-k lists
are then merged by tree aggregation. Neither side is broadcast, so both may be of any size.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from barriolens.llm.arrays import (
    list_array,
    lengths_to_offsets,
    concat_ranges,
    run_indices,
    struct_array,
)
from barriolens.runtime import checkpoint_and_measure, scratch_table

# The number of scores that a task holds in memory at a time.
SCORES_PER_BATCH = 1 << 21

# Doubles represent every integer up to this value exactly.
MAX_EXACT_DOUBLE_INT = 1 << 53
MAX_LONG = (1 << 63) - 1


def is_finite_vector(vector: Column) -> Column:
    """Return whether a vector is non-null and has no null, infinite or NaN component."""
    return F.coalesce(
        F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf")), F.lit(False)
    )


def quantize(vector: Column, scale: int) -> Column:
    """Convert each component ``x`` to the integer ``floor(scale * x)``; return null if ``is_finite_vector`` fails."""
    return F.when(
        is_finite_vector(vector),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)),
    )


def top_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    skip_own_id: bool = True,
    tile_rows: int = 16384,
    fan_in: int = 4,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each query's ``k`` candidates with the highest inner product, or all of them if there are fewer.

    The output has ``query_id``, a 1-based ``rank``, the candidate id and ``score``. Ids are integers, and ties go to
    the smaller id. If both sides have integer vectors, scores are exact longs, clamped on overflow; otherwise they
    are doubles. A tile has about ``tile_rows`` rows from each side, and each merge combines up to ``fan_in`` lists.

    Rows that have a null id or fail ``is_finite_vector`` are dropped. Shorter vectors are zero-padded.
    Duplicate candidates are ranked separately, while queries are deduplicated by id, keeping the greatest
    vector. Other columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1 or tile_rows < 1 or fan_in < 2:
        raise ValueError("k and tile_rows must be at least 1, and fan_in at least 2.")
    element_types = [
        df.schema[vector_column].dataType.elementType for df in (queries, candidates)
    ]
    score_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )

    def select_valid_vectors(rows: DataFrame) -> DataFrame:
        typed_df = rows.select(
            F.col(id_column).cast("long"),
            F.col(vector_column).cast(f"array<{score_type}>"),
        )
        return typed_df.toDF("id", "vector").filter(
            F.col("id").isNotNull() & is_finite_vector(F.col("vector"))
        )

    query_df, num_blocks = _assign_partitions(
        select_valid_vectors(queries)
        .groupBy("id")
        .agg(F.max("vector").alias("vector")),
        "block",
        tile_rows,
        1,
    )
    min_shards = math.ceil(
        queries.sparkSession.sparkContext.defaultParallelism / num_blocks
    )
    candidate_df, num_shards = _assign_partitions(
        select_valid_vectors(candidates), "shard", tile_rows, min_shards
    )

    def search_cogroup(key: tuple, block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_tile(block, shard, k, skip_own_id).append_column(
            "shard", pa.repeat(key[1], len(block))
        )

    top_k_df = (
        _replicate_rows(query_df, "shard", num_shards)
        .groupBy("block", "shard")
        .cogroup(
            _replicate_rows(candidate_df, "block", num_blocks).groupBy("block", "shard")
        )
        .applyInArrow(
            search_cogroup,
            f"query_id long, best array<struct<loss: {score_type}, id: long>>, shard long",
        )
    )
    while num_shards > 1:
        top_k = F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k)
        top_k_df = top_k_df.groupBy(
            "query_id", F.expr(f"shard div {fan_in:d}").alias("shard")
        ).agg(top_k.alias("best"))
        num_shards = math.ceil(num_shards / fan_in)
    ranked_df = top_k_df.select("query_id", F.posexplode("best").alias("place", "hit"))
    return ranked_df.select(
        "query_id",
        F.expr("place + 1 AS rank"),
        F.col("hit.id").alias(id_column),
        F.expr("0 - hit.loss AS score"),
    )


def _assign_partitions(
    rows: DataFrame, name: str, target_rows: int, min_partitions: int
) -> tuple[DataFrame, int]:
    """Assign rows evenly to partitions, including duplicates. Hashes are checkpointed so retries are deterministic."""
    hashed_df = rows.withColumn(name, F.xxhash64(F.monotonically_increasing_id()))
    hashed_df, metrics = checkpoint_and_measure(
        hashed_df, scratch_table, rows=F.count("*")
    )
    num_partitions = max(min_partitions, math.ceil(metrics["rows"] / target_rows))
    return (
        hashed_df.withColumn(name, F.pmod(name, F.lit(num_partitions))),
        num_partitions,
    )


def _replicate_rows(rows: DataFrame, name: str, parts: int) -> DataFrame:
    return rows.withColumn(name, F.expr(f"explode(sequence(0L, {parts - 1}L))"))


def _search_tile(
    block: pa.Table, shard: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    """Return each query's top ``k`` hits in a shard. ``loss`` is the negated score, so that hits sort best first."""
    shard = shard.sort_by("id")
    query_ids = block["id"].to_numpy()
    candidate_ids = shard["id"].to_numpy()
    queries = _to_matrix(block["vector"])
    candidates = _to_matrix(shard["vector"])
    num_dims = min(queries.shape[1], candidates.shape[1])
    dtype = _select_exact_dtype(queries, candidates)
    left = queries[:, :num_dims].astype(dtype)
    right = candidates[:, :num_dims].astype(dtype).T
    top_k_batches = []
    for query_indices in np.array_split(
        np.arange(len(block)), len(block) * len(shard) // SCORES_PER_BATCH + 1
    ):
        scores = left[query_indices] @ right
        if dtype is object:
            scores = scores.clip(-MAX_LONG, MAX_LONG)
        losses = -np.nan_to_num(scores.astype(queries.dtype), copy=False)
        is_excluded = (query_ids[query_indices, None] == candidate_ids) & skip_own_id
        row_indices, col_indices = _smallest_k_indices(losses, is_excluded, k)
        hits = struct_array(
            loss=losses[row_indices, col_indices], id=candidate_ids[col_indices]
        )
        top_k_batches.append(
            list_array(
                hits,
                lengths_to_offsets(
                    np.bincount(row_indices, minlength=len(query_indices))
                ),
            )
        )
    return pa.table({"query_id": query_ids, "best": pa.concat_arrays(top_k_batches)})


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), values.dtype)
    matrix[run_indices(lengths), concat_ranges(0, lengths)] = values
    return matrix


def _select_exact_dtype(queries: np.ndarray, candidates: np.ndarray) -> type:
    """Return float64 for fast multiplication, or ``object`` if an integer inner product could lose precision."""
    if queries.dtype.kind == "f":
        return np.float64
    max_norms = [
        np.linalg.norm(matrix.astype(np.float64), axis=1).max(initial=0)
        for matrix in (queries, candidates)
    ]
    return np.float64 if 2 * math.prod(max_norms) < MAX_EXACT_DOUBLE_INT else object


def _smallest_k_indices(
    losses: np.ndarray, is_excluded: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return row and column indices of each row's ``k`` smallest non-excluded values, sorted by value, then column."""
    is_selected = ~is_excluded
    padded_k = k + is_excluded.sum(axis=1).max(initial=0)
    if padded_k < losses.shape[1]:
        is_selected &= (
            losses <= np.partition(losses, padded_k - 1, axis=1)[:, padded_k - 1, None]
        )
    row_indices, col_indices = np.nonzero(is_selected)
    order = np.lexsort((losses[row_indices, col_indices], row_indices))
    top_k = order[concat_ranges(0, is_selected.sum(axis=1)) < k]
    return row_indices[top_k], col_indices[top_k]
