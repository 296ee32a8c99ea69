"""Grouped quantiles that avoid shuffling all of a group's rows to a single task.

The quantile ``q`` of ``n`` values is the value at 0-based rank ``q * (n - 1)`` in sorted order, with
linear interpolation. Nulls are ignored, and groups with no non-null values are omitted.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barriolens.functions.columns import any_of, column
from barriolens.operators.joins import checkpoint_and_check_size, join_null_safe
from barriolens.runtime import merge_group_key

# Each bucket has a relative width of 0.4 percent, so 19,000 buckets cover all monetary amounts.
BUCKETS_PER_LOG_UNIT = 256


def log_bucket(value: Column) -> Column:
    """Return the log-scale bucket index of a value. The mapping is monotonically non-decreasing."""
    double_value = value.cast("double")
    return F.floor(
        F.signum(double_value) * F.log1p(F.abs(double_value)) * BUCKETS_PER_LOG_UNIT
    )


def exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: Column | str,
    copies: str | None = None,
    **wanted: float,
) -> DataFrame:
    """Return one row per group with the ``wanted`` quantiles of ``value``, for example ``median_price=0.5``.

    Uses selection instead of a full sort. A log-scale histogram identifies the narrow buckets containing
    the target ranks, and only the distinct values in those buckets are sorted. For pre-aggregated input,
    ``copies`` names the column holding each row's frequency weight.
    """
    values_df = _values(rows, keys, value, copies).withColumn(
        "_bucket", log_bucket(F.col("_value"))
    )
    bucket_keys = [*keys, "_bucket"]

    histogram_df = _histogram(values_df, keys, "_bucket")
    target_buckets_df = histogram_df.filter(
        _covers_any_quantile(wanted.values())
    ).withColumnRenamed("_below", "_bucket_start")
    target_buckets_df, can_broadcast = checkpoint_and_check_size(
        target_buckets_df.drop("_count")
    )
    if can_broadcast:
        target_buckets_df = F.broadcast(target_buckets_df)
    else:
        # Pre-aggregate duplicate values to avoid hot keys in the shuffle.
        values_df = values_df.groupBy(*bucket_keys, "_value").agg(
            F.sum("_copies").alias("_copies")
        )
    counts_df = (
        join_null_safe(values_df, target_buckets_df, bucket_keys)
        .groupBy(*bucket_keys, "_bucket_start", "_total", "_value")
        .agg(F.sum("_copies").alias("_count"))
        .withColumn(
            "_below", F.col("_bucket_start") + _count_below(bucket_keys, "_value")
        )
    )
    return _interpolate(counts_df, keys, wanted)


def histogram_quantiles(
    rows: DataFrame, keys: Sequence[str], value: Column | str, **wanted: float
) -> DataFrame:
    """Compute exact quantiles in a single pass for a low-cardinality value, such as a number of days."""
    return _interpolate(
        _histogram(_values(rows, keys, value), keys, "_value"), keys, wanted
    )


def approx_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: Column | str,
    accuracy: int,
    **wanted: float,
) -> DataFrame:
    """Compute each group's exact ``count`` and approximate ``wanted`` quantiles in a single pass.

    Sketches are merged in two stages, so no single task receives one from every other task. Each merge group
    emits ``accuracy`` evenly spaced quantiles, weighted by its row count. The relative rank error is at most
    1/``accuracy``, split equally between the sketch and that spacing.
    """
    percentiles_sql = ", ".join(f"{(i + 0.5) / accuracy}D" for i in range(accuracy))
    summaries_df = (
        _values(rows, keys, value)
        .groupBy(*keys, merge_group_key())
        .agg(
            F.count("*").alias("_copies"),
            F.percentile_approx(
                "_value", F.expr(f"array({percentiles_sql})"), 2 * accuracy
            ).alias("_steps"),
        )
    )
    counts_df = _histogram(
        summaries_df.withColumn("_value", F.explode("_steps")), keys, "_value"
    )
    estimates = [
        F.max(F.when(_covers_rank(F.floor(_place(q))), F.col("_value"))).alias(name)
        for name, q in wanted.items()
    ]
    return counts_df.groupBy(*keys).agg(
        F.expr(f"max(_total) div {accuracy:d} AS count"), *estimates
    )


def _values(
    rows: DataFrame, keys: Sequence[str], value: Column | str, copies: str | None = None
) -> DataFrame:
    weight = (F.col(copies) if copies else F.lit(1)).alias("_copies")
    return rows.select(*keys, column(value).alias("_value"), weight).filter(
        "_value IS NOT NULL"
    )


def _histogram(values_df: DataFrame, keys: Sequence[str], bin_col: str) -> DataFrame:
    """Compute, per group and bin, the bin's count, the cumulative count below it, and the group total."""
    counts_df = values_df.groupBy(*keys, bin_col).agg(F.sum("_copies").alias("_count"))
    total = F.sum("_count").over(Window.partitionBy(*keys))
    return counts_df.withColumns(
        {"_below": _count_below(keys, bin_col), "_total": total}
    )


def _count_below(keys: Sequence[str], bin_col: str) -> Column:
    return F.sum("_count").over(Window.partitionBy(*keys).orderBy(bin_col)) - F.col(
        "_count"
    )


def _place(quantile: float) -> Column:
    return (F.col("_total") - 1) * float(quantile)


def _covers_rank(rank: Column) -> Column:
    return (F.col("_below") <= rank) & (rank < F.col("_below") + F.col("_count"))


def _covers_any_quantile(quantiles: Iterable[float]) -> Column:
    return any_of(
        _covers_rank(round_fn(_place(q)))
        for q in quantiles
        for round_fn in (F.floor, F.ceil)
    )


def _interpolate(
    counts_df: DataFrame, keys: Sequence[str], wanted: dict[str, float]
) -> DataFrame:
    def get_value_at(rank: Column) -> Column:
        return F.max(F.when(_covers_rank(rank), F.col("_value"))).cast("double")

    def interpolate_at(rank: Column) -> Column:
        weight = F.max(rank - F.floor(rank))
        return (
            get_value_at(F.floor(rank)) * (1 - weight)
            + get_value_at(F.ceil(rank)) * weight
        )

    return counts_df.groupBy(*keys).agg(
        *(interpolate_at(_place(q)).alias(name) for name, q in wanted.items())
    )
