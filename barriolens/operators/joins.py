"""Join helpers for skewed keys.

Broadcast decisions compare a join side's measured size with ``spark.sql.autoBroadcastJoinThreshold``,
because Spark's own estimate for a grouped or filtered table is often off by orders of magnitude.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from barriolens.runtime import (
    checkpoint_and_measure,
    merge_group_key,
    get_shuffle_partitions,
)
from barriolens.schemas import TEXT

# Broadcast limit for manually maintained tables, such as the registry. Their low key cardinality skews shuffles.
MAX_CONFIG_TABLE_BYTES = 64 << 20

# Any key ranked below this cutoff by frequency has under 0.2 percent of the rows; adaptive execution handles it.
MAX_HOT_KEYS = 500

# Hot keys get more salt buckets than needed, because several buckets may hash to the same task.
SALTS_PER_TASK = 8

_BYTE_UNITS = {"": 1, "k": 1 << 10, "m": 1 << 20, "g": 1 << 30, "t": 1 << 40}


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes, or a negative value if broadcasting is disabled."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    amount, unit = re.fullmatch(
        r"(-?\d+)([kmgt]?)b?", threshold.strip().lower()
    ).groups()
    return int(amount) * _BYTE_UNITS[unit]


def estimated_bytes(frame: DataFrame) -> Column:
    """Return an aggregate expression that estimates the DataFrame's broadcast size in bytes."""

    def build_size_sql(field: StructField) -> str:
        if isinstance(field.dataType, (ArrayType, StructType)):
            return f"coalesce(octet_length(to_json({field.name})), 0) + 8L"
        return (
            f"coalesce(octet_length({field.name}), 0) + 8L"
            if field.dataType == TEXT
            else "8L"
        )

    return F.expr(f"coalesce(sum({' + '.join(map(build_size_sql, frame.schema))}), 0)")


def checkpoint_and_size(frame: DataFrame) -> tuple[DataFrame, int]:
    checkpointed, metrics = checkpoint_and_measure(frame, size=estimated_bytes(frame))
    return checkpointed, metrics["size"]


def checkpoint_and_check_size(
    frame: DataFrame, max_bytes: int | None = None
) -> tuple[DataFrame, bool]:
    """Checkpoint a DataFrame and check whether it fits in ``max_bytes`` (default: the broadcast threshold)."""
    checkpointed, size_bytes = checkpoint_and_size(frame)
    return checkpointed, size_bytes <= (
        max_bytes or broadcast_limit(frame.sparkSession)
    )


def broadcast_if_small(frame: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """Measure a join side and add a broadcast hint if it is small. A large one is shuffled as usual."""
    checkpointed, is_small = checkpoint_and_check_size(frame, max_bytes)
    return F.broadcast(checkpointed) if is_small else checkpointed


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, so null keys match each other."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in right_aliases.items())
    )
    right = right.toDF(*(right_aliases.get(name, name) for name in right.columns))
    return left.join(right, join_condition, how).drop(*right_aliases.values())


def join_salted(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str, *, salt: str
) -> DataFrame:
    """Run ``join_null_safe`` as a shuffle join, salting each hot key of ``df`` across several tasks.

    A top-k sketch finds keys with more than one task's share of the rows. Those rows are bucketed by a hash of the
    ``salt`` column, which keeps task retries deterministic. The few matching ``lookup`` rows are replicated per bucket.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    key_hash_sql = f"xxhash64({', '.join(keys)})"
    sketch_sql = f"approx_top_k({key_hash_sql}, {MAX_HOT_KEYS}, {3 * MAX_HOT_KEYS})"
    total_rows, key_counts = 0, Counter()
    for _, group_rows, counts in (
        df.groupBy(merge_group_key()).agg(F.count("*"), F.expr(sketch_sql)).collect()
    ):
        total_rows += group_rows
        key_counts.update(dict(counts))
    hot_keys = [
        (key, count)
        for key, count in key_counts.most_common(MAX_HOT_KEYS)
        if count * num_partitions > total_rows
    ]
    buckets_per_key = {
        key: SALTS_PER_TASK * count * num_partitions // total_rows
        for key, count in hot_keys
    }
    if not buckets_per_key:
        return join_null_safe(df, lookup, keys, how)
    map_entries_sql = ", ".join(
        f"{key}L, {count}" for key, count in buckets_per_key.items()
    )
    num_buckets_sql = (
        f"coalesce(try_element_at(map({map_entries_sql}), {key_hash_sql}), 1)"
    )
    salted = df.selectExpr(
        "*", f"int(pmod(xxhash64({salt}), {num_buckets_sql})) AS _piece"
    )
    replicated = lookup.selectExpr(
        "*", f"explode(sequence(0, {num_buckets_sql} - 1)) AS _piece"
    )
    return join_null_safe(salted, replicated, [*keys, "_piece"], how).drop("_piece")


def join_skew_aware(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    salt: str,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a lookup table with few rows per key.

    If ``lookup`` fits the broadcast threshold, it is broadcast and ``df`` is not shuffled. Otherwise the
    join is salted by the ``salt`` column, which must vary among rows with the same key.
    """
    checkpointed, is_small = checkpoint_and_check_size(lookup)
    if is_small:
        return join_null_safe(df, F.broadcast(checkpointed), keys, how)
    return join_salted(df, checkpointed, keys, how, salt=salt)


def filter_new_rows(
    df: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose key is not in ``existing``. Existing keys are deduplicated before the shuffle."""
    return df.join(
        existing.select(*keys).distinct(), list(keys), "left_anti"
    ).selectExpr(*df.columns)


def filter_by_batch_keys(
    existing: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return existing rows whose key is in ``batch``. A small key set is broadcast to avoid shuffling ``existing``."""
    batch_keys = broadcast_if_small(batch.select(*keys).distinct())
    return existing.join(batch_keys, list(keys), "left_semi").selectExpr(
        *existing.columns
    )


def missing_keys(
    children: DataFrame, child_key: str, parents: DataFrame, parent_key: str
) -> DataFrame:
    """Return the distinct ``child_key`` values, including null, that match no ``parent_key`` in ``parents``."""
    return (
        children.select(child_key)
        .distinct()
        .join(parents.select(parent_key).toDF(child_key), child_key, "left_anti")
    )
