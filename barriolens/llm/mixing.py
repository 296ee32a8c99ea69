"""Resample sources to target mixture weights using entropy balancing.

Each document gets a sampling rate, its expected number of copies. The rates minimize relative entropy against a
uniform rate of 1, subject to each source meeting its target word count. The dual problem has one variable per
source, its *tilt*, and a document's rate is ``min(max_copies, exp(tilt * size))``. The dual is convex, and
since a document has one source its Hessian is diagonal, so a Newton step for all sources is one aggregation.

Each rate is then rounded up or down. Long documents are rounded first, and shorter ones offset the rounding error.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barriolens.functions.columns import lookup
from barriolens.llm.frames import ROW_KEY, row_key, unused_name
from barriolens.operators.joins import (
    join_skew_aware,
    checkpoint_and_check_size,
    join_null_safe,
)
from barriolens.operators.ordering import (
    number_rows,
    slice_in_order,
    sum_before,
    with_measures,
)
from barriolens.runtime import checkpoint_and_measure, scratch_table

WORD = r"[^\x20\x09-\x0D]+"

# A source has converged once its expected word count is within this relative tolerance of its target.
TOLERANCE = 1e-6

# After this many steps, every other step bisects the bracket, which reaches double precision within MAX_STEPS.
FREE_NEWTON_STEPS = 12
MAX_STEPS = 120

# Rates are summed in fixed point, in units of 1 / RATE_UNITS, so the result is independent of summation order.
RATE_UNITS = 1 << 24

# A document is long if size * LONG_DOCUMENTS > source_size, so each source has fewer than this many long documents.
LONG_DOCUMENTS = 1000

WeightFunction = Callable[[DataFrame], DataFrame]


def fixed_weights(weights: Mapping[str | None, float]) -> WeightFunction:
    """Assign weights by source name, with ``None`` as the key for the null source. Unlisted sources get weight 0."""
    if not all(0 <= weight < float("inf") for weight in weights.values()):
        raise ValueError("Weights must be finite and not negative.")
    named_weights = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }

    def add_weights(sources: DataFrame) -> DataFrame:
        weight = F.when(F.isnull("source"), float(weights.get(None, 0))).otherwise(
            lookup(named_weights, "source")
        )
        return sources.withColumn("weight", F.coalesce(weight, F.lit(0.0)))

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign ``weights`` round-robin to the sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight = F.get(
            F.lit([float(weight) for weight in weights]),
            ((F.col("row_no") - 1) % len(weights)).cast("int"),
        )
        return (
            number_rows(sources, [F.asc_nulls_last("source")])
            .withColumn("weight", weight)
            .drop("row_no")
        )

    return add_weights


@dataclass(frozen=True)
class Mixture:
    """Configuration for a data mixture.

    ``weigh`` adds a ``weight`` column to a DataFrame with one row per ``source``. The total target, ``budget`` times
    the corpus word count, is allocated by weight. A document is sampled at most ``max_copies`` times, so each target
    is capped at that multiple of its source's size; the excess is redistributed to the other sources by weight.
    ``seed`` determines which documents of equal length are rounded up.
    """

    weigh: WeightFunction
    budget: float = 1.0
    max_copies: int = 3
    seed: int = 0
    id_column: str = "doc_id"
    text_column: str = "text"
    source_column: str = "source"

    def __post_init__(self):
        if self.budget < 0 or self.max_copies < 1:
            raise ValueError(
                "A mix needs a budget of at least 0 and must allow at least one copy."
            )

    @property
    def key(self) -> Column:
        return row_key(self.id_column, self.text_column, self.source_column)


def mixing_plan(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute how many copies of each document to include in the mixture.

    Returns one row per input row: ``row_key``, the id, ``source``, ``size`` in words, ``source_size``, the
    source's ``target``, the document's ``rate``, and ``copies``, which is the rate rounded up or down. A source's
    sampled word count differs from its target by at most 0.05 percent of its size. If shorter documents cannot offset
    a document's rounding error, the bound is half that document's size. The plan does not depend on partitioning.

    Null or blank texts have size 0 and no copies; long texts are not truncated. A null source forms its own group.
    Duplicate rows and rows with a null id each count. Other columns are ignored, and empty input returns no rows.
    """
    size = F.coalesce(F.regexp_count(mixture.text_column, F.lit(WORD)), F.lit(0)).cast(
        "long"
    )
    sizes = scratch_table(
        docs.select(
            mixture.key,
            F.col(mixture.source_column).alias("source"),
            size.alias("size"),
        )
    )
    # Rates depend only on source and size, and a source of n words has fewer than sqrt(2n) + 1 distinct sizes.
    histogram = scratch_table(
        sizes.groupBy("source", "size").agg(F.sum("size").alias("words"))
    )
    source_stats = histogram.groupBy("source").agg(
        F.sum("words").alias("source_size"),
        F.min(F.nullif("size", F.lit(0))).alias("shortest"),
        F.max("size").alias("longest"),
        _exact_sum(F.col("words").cast("double") * F.col("size")).alias("curvature"),
    )
    targets = _with_targets(mixture.weigh(scratch_table(source_stats)), mixture)
    tilts = _solve_tilts(histogram, targets, mixture.max_copies)
    rounding_state = _round_long_documents(histogram, tilts, mixture.max_copies)
    doc_rates = join_skew_aware(
        sizes, rounding_state, ["source"], salt=ROW_KEY
    ).withColumn("rate", _sampling_rate(mixture.max_copies))
    doc_id = F.col(ROW_KEY)["id"].alias(mixture.id_column)
    return _with_copies(doc_rates, mixture.seed).select(
        ROW_KEY, doc_id, "source", "size", "source_size", "target", "rate", "copies"
    )


def mix(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Resample documents according to ``mixing_plan``, numbering each document's copies from 1 in ``copy_no``.

    All columns are preserved, except that an existing ``copy_no`` is replaced. Rows with the same id, text and source
    are deduplicated to one arbitrary row, which gets the sum of their copy counts.
    """
    key_column = unused_name(docs, "_key")
    copies_column = unused_name(docs, "_copies")
    plan = mixing_plan(docs, mixture).filter("copies > 0")
    copy_counts = plan.groupBy(F.col(ROW_KEY).alias(key_column)).agg(
        F.sum("copies").alias(copies_column)
    )
    sampled = (
        docs.withColumn(key_column, mixture.key)
        .dropDuplicates([key_column])
        .join(copy_counts, key_column)
    )
    return sampled.withColumn(
        "copy_no", F.explode(F.sequence(F.lit(1), copies_column))
    ).drop(key_column, copies_column)


def _exact_sum(value: Column) -> Column:
    """Sum doubles as decimals so the result does not depend on task completion order."""
    return F.sum(value.cast("decimal(38,9)")).cast("double")


def _sampling_rate(max_copies: int) -> Column:
    return F.expr(f"IF(size > 0, least({max_copies:d}D, exp(tilt * size)), 0D)")


def _with_targets(sources: DataFrame, mixture: Mixture) -> DataFrame:
    """Allocate target word counts by water-filling, redistributing excess from capped sources to uncapped ones."""
    max_words = F.col("source_size") * mixture.max_copies
    weight = F.col("weight")
    sources, metrics = checkpoint_and_measure(
        sources, scratch_table, words=F.sum("source_size")
    )
    budget = mixture.budget * (metrics["words"] or 0)
    scale = 0.0
    while True:
        is_capped = weight * scale > max_words
        capped_words, uncapped_weight = sources.select(
            F.sum(F.when(is_capped, max_words)), _exact_sum(F.when(~is_capped, weight))
        ).first()
        if (
            not uncapped_weight
            or (next_scale := (budget - (capped_words or 0)) / uncapped_weight) <= scale
        ):
            return sources.withColumn(
                "target", F.least(weight * scale, max_words.cast("double"))
            )
        scale = next_scale


def _solve_tilts(
    histogram: DataFrame, targets: DataFrame, max_copies: int
) -> DataFrame:
    """Solve for each source's tilt using a bracketed Newton's method.

    The gradient of the dual is the expected word count minus the target. Steps use the logarithm of the expected
    word count, which is nearly linear in the tilt. The first step, from a tilt of 0, needs no pass over the data.
    """
    log_ratio = "ln(target / source_size)"
    is_interior = f"target > 0 AND target < {max_copies:d} * source_size"
    initial_state = targets.selectExpr(
        "source",
        "source_size",
        "target",
        f"IF({is_interior}, {log_ratio} * source_size / curvature, double(IF(target > 0, 'inf', '-inf'))) AS tilt",
        f"IF({is_interior}, least({log_ratio} / shortest, {log_ratio} / longest), NULL) AS low",
        f"IF({is_interior}, greatest({log_ratio} / shortest, {log_ratio} / longest), NULL) AS high",
    )
    state, can_broadcast = checkpoint_and_check_size(initial_state)
    rate = _sampling_rate(max_copies)
    for step in range(MAX_STEPS):
        buckets = join_null_safe(
            histogram, F.broadcast(state) if can_broadcast else state, ["source"]
        )
        source_stats = buckets.groupBy(*initial_state.columns).agg(
            _exact_sum(rate * F.col("words")).alias("expected"),
            _exact_sum(
                F.when(rate < max_copies, rate * F.col("words") * F.col("size"))
            ).alias("curvature"),
        )
        next_state = _newton_step(
            source_stats, halve=step >= FREE_NEWTON_STEPS and step % 2 == 0
        )
        state, metrics = checkpoint_and_measure(
            next_state, scratch_table, open=F.count_if(~F.col("is_balanced"))
        )
        if not metrics["open"]:
            return state.select("source", "source_size", "target", "tilt")
    raise ArithmeticError(
        f"{metrics['open']} sources are not balanced after {MAX_STEPS} steps."
    )


def _newton_step(source_stats: DataFrame, halve: bool) -> DataFrame:
    bracketed = source_stats.withColumns(
        {
            "is_balanced": F.expr(
                f"low IS NULL OR abs(expected - target) <= {TOLERANCE} * greatest(target, 1)"
            ),
            "low": F.expr("IF(expected < target, tilt, low)"),
            "high": F.expr("IF(expected > target, tilt, high)"),
            "proposal": F.expr(
                "tilt - try_divide(expected * ln(try_divide(expected, target)), curvature)"
            ),
        }
    )
    tilt = (
        F.when(F.col("is_balanced"), F.col("tilt"))
        .when(
            F.lit(not halve) & F.expr("proposal > low AND proposal < high"),
            F.col("proposal"),
        )
        .otherwise(F.expr("sign(low) * sqrt(low * high)"))
    )
    return bracketed.select(
        "source",
        "source_size",
        "target",
        tilt.alias("tilt"),
        "low",
        "high",
        "is_balanced",
    )


def _round_long_documents(
    histogram: DataFrame, tilts: DataFrame, max_copies: int
) -> DataFrame:
    """Round the sampling rates of each source's long documents, longest first.

    Adds ``raised_shares``, a map from each long document size to the fraction rounded up, and three word counts for
    the remaining documents: the residual to cover by rounding up (``owed``), the expected contribution of their
    fractional rates (``expected``), and the maximum that rounding up can add (``room``).
    """
    buckets = join_skew_aware(histogram, tilts, ["source"], salt="size").withColumn(
        "fraction", _sampling_rate(max_copies) % 1
    )
    is_long = F.expr(f"fraction > 0 AND size * {LONG_DOCUMENTS} > source_size")
    source_stats = buckets.groupBy(*tilts.columns).agg(
        _exact_sum(F.col("fraction") * F.col("words")).alias("expected"),
        F.expr("sum(IF(fraction > 0, words, 0)) AS room"),
        F.sort_array(
            F.collect_list(F.when(is_long, F.struct("size", "words", "fraction"))),
            asc=False,
        ).alias("cells"),
    )
    initial_state = F.expr(
        "struct(expected AS owed, expected, room, CAST(array() AS array<double>) AS shares)"
    )
    return source_stats.withColumn(
        "account", F.aggregate("cells", initial_state, _round_size_bucket)
    ).select(
        *tilts.columns,
        F.map_from_arrays("cells.size", "account.shares").alias("raised_shares"),
        "account.owed",
        "account.expected",
        "account.room",
    )


def _round_size_bucket(account: Column, cell: Column) -> Column:
    """Round one size bucket, minimizing cumulative error while leaving a residual that shorter documents can cover."""
    residual = account["owed"]
    size = cell["size"]
    n_docs = cell["words"] / cell["size"]
    expected = account["expected"] - cell["fraction"] * cell["words"]
    capacity = account["room"] - cell["words"]
    n_min = F.ceil((residual - capacity) / size)
    n_max = F.floor(residual / size)
    n_ideal = F.round((residual - expected) / size)
    n_fallback = F.round((residual - capacity / 2) / size)
    n_rounded_up = _clamp(
        F.when(n_min <= n_max, _clamp(n_ideal, n_min, n_max)).otherwise(n_fallback),
        0,
        n_docs,
    )
    return F.struct(
        (residual - n_rounded_up * size).alias("owed"),
        expected.alias("expected"),
        capacity.alias("room"),
        F.array_append(account["shares"], n_rounded_up / n_docs).alias("shares"),
    )


def _clamp(value: Column, low: Column | int, high: Column | int) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def _round_up_fraction() -> Column:
    """Return the fraction of a size bucket to round up: precomputed for long documents, else scaled to the residual."""
    fraction = F.col("rate") % 1
    residual = F.col("owed")
    expected = F.col("expected")
    scaled_down = fraction * _clamp(F.try_divide(residual, expected), 0, 1)
    scaled_up = fraction + (1 - fraction) * _clamp(
        F.try_divide(residual - expected, F.col("room") - expected), 0, 1
    )
    adjusted_fraction = F.when(
        (fraction > 0) & (residual >= expected), scaled_up
    ).otherwise(scaled_down)
    return F.coalesce(F.try_element_at("raised_shares", "size"), adjusted_fraction)


def _with_copies(doc_rates: DataFrame, seed: int) -> DataFrame:
    """Add ``copies`` by systematic rounding: each document gets the increase in its source's rounded running total.

    Sorting by size makes the rounding errors of adjacent rows cancel in both word count and document count.
    """
    mean_copies = F.round((F.floor("rate") + _round_up_fraction()) * RATE_UNITS).cast(
        "long"
    )
    quantized = doc_rates.select(
        ROW_KEY,
        "source",
        "size",
        "source_size",
        "target",
        "rate",
        mean_copies.alias("units"),
    )
    ordered = slice_in_order(
        quantized,
        ["source"],
        [F.desc("size"), F.xxhash64(ROW_KEY, F.lit(seed)), ROW_KEY],
    )
    running_totals = with_measures(ordered, ["source"], before=sum_before("units"))
    half = RATE_UNITS // 2
    copies_expr = f"(before + units + {half}) div {RATE_UNITS} - (before + {half}) div {RATE_UNITS}"
    return running_totals.withColumn("copies", F.expr(copies_expr))
