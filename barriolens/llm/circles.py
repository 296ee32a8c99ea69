"""Verify similarity join candidates without materializing candidate pairs.

Each posting list has a leader, its most typical set. Lists with the same leader form a candidate group, or *circle*.
Any two sets that share a signature share a circle, while near-duplicates that share hundreds still share only a few.
One task computes a circle's exact overlaps. Large circles are partitioned into blocks, and each block pair is a *tile*.

Connected components need far fewer tiles. Each block is first verified with a few *guest* sets replicated to all
blocks, which connects a large cluster of near-duplicates in linear time. Only sets outside that cluster are then
compared with the other blocks. If there are many, ``deviations`` splits the circle into small groups of possible matches.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barriolens.llm import arrays
from barriolens.llm.deviations import index_deviations
from barriolens.operators.graphs import connected_components
from barriolens.operators.joins import join_skew_aware
from barriolens.runtime import checkpoint_and_measure, scratch_table

# Approximate number of sets, besides the leader, replicated to every block of a circle.
MAX_GUEST_MEMBERS = 3

# Indexing a member's deviations shuffles its tokens about as often as assigning it to this many tiles.
INDEXING_MEMBERSHIP_THRESHOLD = 8

# These limit memory usage per task and do not affect the result.
BLOCK_TOKENS = 1 << 20
PAIRS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class _LinkConstraint:
    """Two members can link only if neither one's ``measure`` exceeds the other's ``limit``."""

    measure: str
    limit: str

    def bounds(self, condition: Column, prefix: str) -> list[Column]:
        """Return aggregates for the bounds a member must satisfy to link to any member matching ``condition``."""
        return [
            F.min(F.when(condition, F.col(self.measure))).alias(f"{prefix}_measure"),
            F.max(F.when(condition, F.col(self.limit))).alias(f"{prefix}_limit"),
        ]

    def suits(self, prefix: str) -> Column:
        return F.expr(
            f"{prefix}_measure <= {self.limit} AND {self.measure} <= {prefix}_limit"
        )


_BY_SIZE = _LinkConstraint("size", "max_partner")
_BY_EXCESS = _LinkConstraint("excess", "max_excess")


@dataclass(frozen=True)
class Verifier:
    """Verifies candidates against ``sets``, which has ``set_no``, ``size`` and the ``tokens`` shared with other sets."""

    sets: DataFrame
    threshold: Fraction
    block_sets: int

    def all_links(self, postings: DataFrame) -> DataFrame:
        """Return every linked pair of sets ``a`` < ``b`` with its ``overlap``."""
        return self._verified(
            self._tiles(_build_circles(postings).withColumn("is_inside", F.lit(False))),
            False,
        ).distinct()

    def components(self, postings: DataFrame) -> DataFrame:
        """Map each non-root ``set_no`` to its ``root``, the smallest set number in its connected component."""
        members = _build_circles(postings)
        sizes = members.groupBy("leader").agg(
            F.count("*").alias("members"), self._blocks(F.lit(True)).alias("blocks")
        )
        members, metrics = checkpoint_and_measure(
            join_skew_aware(
                members, sizes.filter("blocks > 1"), ["leader"], "left", salt="set_no"
            ),
            scratch_table,
            crowded=F.count("blocks"),
        )
        blocks = f"""CASE WHEN blocks IS NULL THEN array(0L)
                          WHEN set_no = leader OR pmod(hash(set_no), members) < {MAX_GUEST_MEMBERS} THEN sequence(0, blocks - 1)
                          ELSE array(pmod(xxhash64(set_no), blocks)) END"""
        edges = self._verified(
            members.selectExpr("leader", "set_no", f"explode({blocks}) AS tile"), True
        )
        roots = connected_components(edges).toDF("set_no", "root")
        if not metrics["crowded"]:
            return roots
        roots = scratch_table(roots)
        unresolved, edges = self._narrowed(
            _unresolved_members(members.filter("blocks IS NOT NULL"), roots), roots
        )
        new_edges = self._verified(self._tiles(unresolved), True)
        return connected_components(new_edges.select("a", "b").union(edges)).toDF(
            "set_no", "root"
        )

    def _narrowed(
        self, members: DataFrame, edges: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Recursively split circles by deviation while that halves their tile assignments, adding any edges found."""
        members = members.selectExpr(
            "leader", "leader AS circle", "set_no", "size", "is_inside"
        )
        costly = (
            self._layouts(members, "circle")
            .filter(f"seats > {INDEXING_MEMBERSHIP_THRESHOLD} * members")
            .select("circle", "seats")
        )
        costly, metrics = checkpoint_and_measure(
            costly, scratch_table, circles=F.count("*")
        )
        if not metrics["circles"]:
            return members, edges
        members_to_index = join_skew_aware(
            members, costly.select("circle"), ["circle"], "left_semi", salt="set_no"
        )
        tokens = self.sets.select("set_no", "tokens").hint("merge")
        new_edges, postings = index_deviations(
            members_to_index.join(tokens, "set_no"), self.threshold
        )
        postings = postings.withColumn("leader", F.xxhash64("circle", "deviation"))
        # Filter twice: dropping outside members in the first pass lets the second prune more inside members.
        postings = _filter_compatible_members(
            _filter_compatible_members(postings, _BY_EXCESS), _BY_EXCESS
        )

        split_costs = (
            self._layouts(postings, "circle", "leader")
            .groupBy("circle")
            .agg(F.sum("seats").alias("narrow_seats"))
        )
        to_split = costly.join(split_costs, "circle", "left").filter(
            "2 * zeroifnull(narrow_seats) <= seats"
        )
        to_split = scratch_table(to_split.select("circle"))
        unsplit_members = join_skew_aware(
            members, to_split, ["circle"], "left_anti", salt="set_no"
        )
        split_members = join_skew_aware(
            postings.select(*members.columns),
            to_split,
            ["circle"],
            "left_semi",
            salt="set_no",
        )
        split_members, edges = self._narrowed(split_members, edges.union(new_edges))
        return unsplit_members.union(split_members), edges

    def _blocks(self, condition: Column) -> Column:
        """Return an aggregate for the number of blocks needed by a circle's members that match ``condition``."""
        n_members = F.count_if(condition)
        n_tokens = F.sum(F.when(condition, F.col("size")).otherwise(0))
        return F.ceil(
            F.greatest(
                n_members / self.block_sets,
                F.least(n_tokens / BLOCK_TOKENS, n_members / (MAX_GUEST_MEMBERS + 1)),
            )
        )

    def _layouts(self, members: DataFrame, *keys: str) -> DataFrame:
        """Count each circle's ``members`` and blocks (``outs``, ``ins``) and estimate its tile assignments (``seats``)."""
        is_inside = F.col("is_inside")
        count = F.count("*")
        outside_blocks = self._blocks(~is_inside)
        inside_blocks = self._blocks(is_inside)
        assignments = (
            count * outside_blocks + F.count_if(~is_inside) * inside_blocks
        ).alias("seats")
        return members.groupBy(*keys).agg(
            count.alias("members"),
            outside_blocks.alias("outs"),
            inside_blocks.alias("ins"),
            assignments,
        )

    def _tiles(self, members: DataFrame) -> DataFrame:
        """Assign members to tiles that cover every pair in a circle, except pairs where both have ``is_inside`` set."""
        return (
            join_skew_aware(
                members,
                self._layouts(members, "leader").filter("outs > 0"),
                ["leader"],
                salt="set_no",
            )
            .withColumn(
                "own",
                F.expr(
                    "pmod(xxhash64(set_no), IF(is_inside, ins, outs)) + IF(is_inside, outs, 0)"
                ),
            )
            .withColumn(
                "other",
                F.expr("explode(sequence(0, IF(is_inside, outs, outs + ins) - 1))"),
            )
            .filter("own <> other OR outs + ins = 1")
            .selectExpr(
                "leader",
                "set_no",
                "least(own, other) * (outs + ins) + greatest(own, other) AS tile",
            )
        )

    def _verified(
        self, assignments: DataFrame, spanning_forest_only: bool
    ) -> DataFrame:
        numerator, denominator = self.threshold.as_integer_ratio()

        def verify_tile(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("set_no")
            set_nos = tile["set_no"].to_numpy()
            sizes = tile["size"].to_numpy()
            overlaps = count_overlaps(*arrays.flatten_lists(tile["tokens"]))
            left, right = np.nonzero(
                np.triu(
                    overlaps * (numerator + denominator)
                    >= np.add.outer(sizes, sizes) * numerator,
                    1,
                )
            )
            if spanning_forest_only:
                roots = arrays.union_roots(np.arange(len(tile)), left, right)
                right = np.flatnonzero(roots != np.arange(len(tile)))
                left = roots[right]
            return pa.table(
                {
                    "a": set_nos[left],
                    "b": set_nos[right],
                    "overlap": overlaps[left, right],
                }
            )

        tile_sets = assignments.join(
            self.sets.select("set_no", "size", "tokens").hint("merge"), "set_no"
        )
        return tile_sets.groupBy("leader", "tile").applyInArrow(
            verify_tile, "a long, b long, overlap long"
        )


def count_overlaps(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a matrix of pairwise set intersection sizes. Only entries above the diagonal are valid.

    Sets are compared by their deviations from the majority, so tokens present in nearly every set are cheap.
    """
    lengths = np.diff(offsets)
    n_sets = len(lengths)
    set_ids = arrays.run_indices(lengths)
    _, columns, frequencies = np.unique(tokens, return_inverse=True, return_counts=True)
    is_majority = 2 * frequencies > n_sets
    is_extra = ~is_majority[columns]
    is_missing = np.ones((is_majority.sum(), n_sets), bool)
    is_missing[(np.cumsum(is_majority) - 1)[columns[~is_extra]], set_ids[~is_extra]] = (
        False
    )
    extras = np.sort((len(is_missing) + columns[is_extra]) * n_sets + set_ids[is_extra])
    columns, set_ids = np.divmod(
        np.concatenate([np.flatnonzero(is_missing), extras]), n_sets
    )

    pair_counts = arrays.remaining_in_run(arrays.equal_run_offsets(columns))
    shared_deviations = np.zeros(n_sets * n_sets, np.int64)
    for batch in arrays.slices_by_weight(pair_counts, PAIRS_PER_BATCH):
        right_ids = set_ids[
            arrays.concat_ranges(
                np.arange(batch.start, batch.stop) + 1, pair_counts[batch]
            )
        ]
        shared_deviations += np.bincount(
            np.repeat(set_ids[batch] * n_sets, pair_counts[batch]) + right_ids,
            minlength=n_sets * n_sets,
        )
    net_majority_counts = lengths - np.bincount(set_ids, minlength=n_sets)
    return np.add.outer(
        net_majority_counts, net_majority_counts
    ) // 2 + shared_deviations.reshape(n_sets, n_sets)


def _build_circles(postings: DataFrame) -> DataFrame:
    """Return the members of each ``leader``'s circle, with ``set_no``, ``size`` and ``max_partner``."""
    leader = F.max_by("set_no", F.struct("typicality", "set_no")).alias("leader")
    bounds = _BY_SIZE.bounds(F.lit(True), "all")
    list_stats = postings.groupBy("signature").agg(
        leader, F.count("*").alias("length"), *bounds
    )
    candidates = join_skew_aware(
        postings,
        list_stats.filter("length > 1").drop("length"),
        ["signature"],
        salt="set_no",
    )
    members = candidates.filter(_BY_SIZE.suits("all")).groupBy(
        "leader", "set_no", "size"
    )
    return scratch_table(members.agg(F.max("max_partner").alias("max_partner")))


def _unresolved_members(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return members that may link to another component in their circle. ``is_inside`` flags its largest component."""
    with_roots = members.join(roots, "set_no", "left").withColumn(
        "root", F.coalesce("root", "set_no")
    )
    component_sizes = with_roots.groupBy("leader", "root").count()
    largest = component_sizes.groupBy("leader").agg(
        F.max_by("root", F.struct("count", "root")).alias("largest")
    )
    flagged = join_skew_aware(
        with_roots, largest, ["leader"], salt="set_no"
    ).withColumn("is_inside", F.expr("root = largest"))
    return _filter_compatible_members(
        scratch_table(
            flagged.select("leader", "set_no", "size", "max_partner", "is_inside")
        ),
        _BY_SIZE,
    )


def _filter_compatible_members(
    members: DataFrame, constraint: _LinkConstraint
) -> DataFrame:
    """Per circle, keep inside members within the outside members' bounds, and outside members within the overall bounds."""
    bounds = members.groupBy("leader").agg(
        *constraint.bounds(F.lit(True), "all"),
        *constraint.bounds(~F.col("is_inside"), "outside"),
    )
    may_link = F.when(F.col("is_inside"), constraint.suits("outside")).otherwise(
        constraint.suits("all")
    )
    return scratch_table(
        join_skew_aware(members, bounds, ["leader"], salt="set_no")
        .filter(may_link)
        .select(*members.columns)
    )
