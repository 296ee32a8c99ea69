"""Aggregation over multiple grouping sets in one scan and one shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_grouping_sets(
    df: DataFrame,
    label_col: str,
    groupings: Mapping[str, Sequence[str]],
    aggregates: Sequence[Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Aggregate by each named grouping set, including the ``within`` columns in every set.

    ``label_col`` holds the name of each row's grouping set. Key columns outside that set are null.
    """
    keys = list(
        dict.fromkeys(key for grouping in groupings.values() for key in grouping)
    )
    grouping_sets = [[*within, *grouping] for grouping in groupings.values()]

    def get_grouping_id(grouping: Sequence[str]) -> int:
        return sum(
            1 << bit for bit, key in enumerate(reversed(keys)) if key not in grouping
        )

    label_exprs = [
        F.when(F.col("_set") == get_grouping_id(grouping), name)
        for name, grouping in groupings.items()
    ]
    aggregated = df.groupingSets(grouping_sets, *within, *keys).agg(
        F.grouping_id().alias("_set"), *aggregates
    )
    other_cols = [name for name in aggregated.columns if name not in (*within, "_set")]
    return aggregated.select(
        *within, F.coalesce(*label_exprs).alias(label_col), *other_cols
    )
