"""Row numbers, running totals and lag/lead that scale to skewed groups.

A standard window processes a whole group in one task. Here the rows are range-partitioned by group and
sort keys into *slices* of similar size, so a large group spans many slices. Windows run within a slice,
and per-slice aggregates supply the contribution of the group's other slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barriolens.functions.columns import column, struct_of
from barriolens.operators.joins import (
    join_skew_aware,
    broadcast_if_small,
    join_null_safe,
)
from barriolens.runtime import checkpoint_and_measure, merge_group_key

SLICE = "_slice"
POSITION = "_position"
MAY_SPAN = "_may_span"

Order = Sequence[Column | str]


def _sorted_slices(
    rows: DataFrame, keys: Sequence[str], order: Order
) -> tuple[DataFrame, int]:
    """Range-partition and sort the rows, returning the sliced DataFrame and the number of slices.

    Range boundaries are sampled, so the result is checkpointed: all downstream reads and task
    retries must see the same boundaries.
    """
    sorted_df = rows.repartitionByRange(*keys, *order).sortWithinPartitions(
        *keys, *order
    )
    indexed_df = sorted_df.selectExpr(
        "*",
        f"spark_partition_id() AS {SLICE}",
        f"monotonically_increasing_id() AS {POSITION}",
    )
    # A group can span slices only if it is the first group in one of them. Positions start at slice ID * 2^33.
    group_hash = f"xxhash64({', '.join(['0', *keys])})"
    is_slice_start = f"{SLICE} > 0 AND {POSITION} = shiftleft(bigint({SLICE}), 33)"
    sliced_df, metrics = checkpoint_and_measure(
        indexed_df,
        slices=F.expr(f"coalesce(max({SLICE}), 0) + 1"),
        openers=F.expr(
            f"concat_ws(',', collect_set(IF({is_slice_start}, concat({group_hash}, 'L'), NULL)))"
        ),
    )
    may_span = (
        f"{group_hash} IN ({metrics['openers']})" if metrics["openers"] else "false"
    )
    return sliced_df.selectExpr("*", f"{may_span} AS {MAY_SPAN}"), metrics["slices"]


def slice_in_order(rows: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Partition rows for ``with_measures``, one slice per task. ``order`` must be unique within each group."""
    sliced_df, num_slices = _sorted_slices(rows, keys, order)
    return sliced_df.repartitionById(num_slices, SLICE)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def number_rows(
    rows: DataFrame, order: Order, keys: Sequence[str] = (), name: str = "row_no"
) -> DataFrame:
    """Add a 1-based row number within each group of ``keys``, or globally if there are no keys."""
    sliced_df, num_slices = _sorted_slices(rows, keys, order)
    if keys or num_slices > 1:
        stats_df = sliced_df.groupBy(SLICE, *keys).agg(
            F.count("*").alias("_rows"), F.min(POSITION).alias("_first")
        )
        preceding_count = F.sum("_rows").over(
            _preceding_frame(Window.partitionBy(*keys).orderBy(SLICE))
        )
        offset = F.coalesce(preceding_count, F.lit(0)) + 1 - F.col("_first")
        offsets_df = stats_df.select(SLICE, *keys, offset.alias("_shift"))
        # Without keys there is only one offset per slice, so broadcasting is always safe.
        with_offset_df = join_null_safe(
            sliced_df,
            broadcast_if_small(offsets_df) if keys else F.broadcast(offsets_df),
            [SLICE, *keys],
        )
    else:
        with_offset_df = sliced_df.withColumn("_shift", F.lit(1))
    return with_offset_df.selectExpr(
        f"{POSITION} + _shift AS {name}",
        f"* EXCEPT ({SLICE}, {POSITION}, {MAY_SPAN}, _shift)",
    )


def filter_top_candidates(rows: DataFrame, name: str, n: int) -> DataFrame:
    """Keep the rows that could rank in the top ``n`` by column ``name``, descending with nulls last.

    Only that column is read to find the threshold. The full-width scan then skips every row group below it.
    """
    values_df = rows.select(name).dropna().withColumn("_group", merge_group_key())
    limit = max(n, 1)
    top_df = (
        top_n_per_key(values_df, ["_group"], [F.desc(name)], limit)
        .orderBy(F.desc(name))
        .limit(limit)
    )
    top_count, threshold = top_df.selectExpr("count(*)", f"string(min({name}))").first()
    return (
        rows
        if top_count < n
        else rows.filter(
            F.col(name) >= F.lit(threshold).cast(rows.schema[name].dataType)
        )
    )


def top_rows(rows: DataFrame, order: Order, limit: int) -> DataFrame:
    """Return the first ``limit`` rows with their ``row_no``. Each task emits only its local top rows."""
    if limit < 1:
        raise ValueError("The limit must be at least 1.")
    row_no = F.row_number().over(Window.orderBy(*order))
    return rows.orderBy(*order).limit(limit).select(row_no.alias("row_no"), "*")


def get_page(rows: DataFrame, order: Order, limit: int, offset: int = 0) -> DataFrame:
    """Return one page of the sorted rows. For many pages or large offsets, call ``number_rows`` once instead."""
    if limit < 1 or offset < 0:
        raise ValueError(
            "A page needs a limit of at least 1 and an offset of at least 0."
        )
    return rows.orderBy(*order).offset(offset).limit(limit)


def page_number(page_size: int) -> Column:
    """Return the 1-based page number for ``row_no``."""
    if page_size < 1:
        raise ValueError("A page must hold at least one row.")
    return F.expr(f"(row_no - 1) div {page_size:d} + 1")


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep the first row per key in ascending ``order``, using partial aggregation before the shuffle."""
    value_cols = [name for name in rows.columns if name not in keys]
    return (
        rows.groupBy(*keys)
        .agg(F.min_by(struct_of(value_cols), struct_of(order)).alias("_row"))
        .select(*keys, "_row.*")
    )


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: Order, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key with their ``row_no``. Intended for small limits.

    Spark applies a small limit in each task before the shuffle, so no task receives all rows of a large group.
    """
    row_no = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("row_no", row_no).filter(F.col("row_no") <= limit)


@dataclass(frozen=True)
class Measure:
    """A window function that can be computed slice by slice.

    ``over`` is applied to the rows within each slice, and again across the per-slice ``summary`` aggregates.
    ``combine`` merges those two values into the final result.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def sum_before(value: Column | str) -> Measure:
    """Build a measure for the sum of the group's preceding rows (0 for the first row)."""
    return Measure(
        column(value),
        lambda col, window: F.sum(col).over(_preceding_frame(window)),
        F.sum,
        lambda local, carry: F.coalesce(local, F.lit(0)) + F.coalesce(carry, F.lit(0)),
    )


def group_sum(value: Column | str) -> Measure:
    """Build a measure for the sum of all rows in the group."""
    return Measure(
        column(value),
        lambda col, window: F.sum(col).over(_unbounded_frame(window)),
        F.sum,
        lambda local, carry: F.coalesce(carry, local),
    )


def max_before(value: Column | str) -> Measure:
    """Build a measure for the maximum of the group's preceding rows (null for the first row)."""
    return Measure(
        column(value),
        lambda col, window: F.max(col).over(_preceding_frame(window)),
        F.max,
        F.greatest,
    )


def previous_row(*cols: str) -> Measure:
    """Build a lag measure: a struct of ``cols`` from the group's previous row (null for the first row)."""
    return Measure(
        F.struct(*cols),
        lambda col, window: F.lag(col).over(window),
        lambda col: F.max_by(col, POSITION),
        F.coalesce,
    )


def next_row(*cols: str) -> Measure:
    """Build a lead measure: a struct of ``cols`` from the group's next row (null for the last row)."""
    return Measure(
        F.struct(*cols),
        lambda col, window: F.lead(col).over(window),
        lambda col: F.min_by(col, POSITION),
        F.coalesce,
    )


def with_measures(
    sliced_df: DataFrame, keys: Sequence[str], **measures: Measure
) -> DataFrame:
    """Add the named measures to the output of ``slice_in_order``, which may be filtered first."""
    cross_slice_window = Window.partitionBy(*keys).orderBy(SLICE)
    local_window = Window.partitionBy(SLICE, *keys).orderBy(POSITION)
    slice_aggs = [
        measure.summary(measure.value).alias(name) for name, measure in measures.items()
    ]
    carry_cols = {
        f"_carried_{name}": measure.over(F.col(name), cross_slice_window)
        for name, measure in measures.items()
    }
    carry_df = (
        sliced_df.filter(MAY_SPAN)
        .groupBy(SLICE, *keys)
        .agg(*slice_aggs)
        .withColumns(carry_cols)
        .select(SLICE, *keys, *carry_cols)
    )
    measure_cols = {
        name: measure.combine(
            measure.over(measure.value, local_window), F.col(f"_carried_{name}")
        )
        for name, measure in measures.items()
    }
    # Only a slice's first and last groups can span slices, so the broadcast has at most two rows per slice.
    return (
        join_null_safe(sliced_df, F.broadcast(carry_df), [SLICE, *keys], "left")
        .withColumns(measure_cols)
        .drop(*carry_cols)
    )


def with_range_sums(
    rows: DataFrame,
    keys: Sequence[str],
    range_col: str,
    low: Column,
    high: Column,
    **sum_cols: Column,
) -> DataFrame:
    """Add sums over the group's rows whose ``range_col`` is between ``low`` and ``high``, inclusive.

    The bounds are expressions of ``range_col``, and the rows need an ``id`` column. To avoid a range join, each
    sum is computed as the running total just after ``high`` minus the running total just before ``low``.
    """
    points_df = rows.groupBy(*keys, range_col).agg(
        *(F.sum(value).alias(name) for name, value in sum_cols.items())
    )
    sweep_events = [
        F.struct(position.alias("_place"), F.lit(side).cast("tinyint").alias("_side"))
        for position, side in ((low, -1), (F.col(range_col), 0), (high, 1))
    ]
    side = F.col("_side")
    sliced_df = slice_in_order(
        points_df.select("*", F.inline(F.array(*sweep_events))),
        keys,
        ["_place", "_side"],
    )
    running_totals = {
        f"_sum_{name}": sum_before(F.when(side == 0, F.col(name))) for name in sum_cols
    }
    sums_df = (
        with_measures(sliced_df, keys, **running_totals)
        .filter(side != 0)
        .groupBy(*keys, range_col)
        .agg(*(F.sum(side * F.col(f"_sum_{name}")).alias(name) for name in sum_cols))
    )
    return join_skew_aware(rows, sums_df, [*keys, range_col], salt="id")
