"""Index clusters of near-duplicates by their differences from the cluster consensus.

Near-duplicates share almost all their tokens, so a shared token is not selective. A set's *deviations* are more
selective: they are its symmetric difference from the consensus, the tokens present in most sets of its cluster
(``circle``). The symmetric difference of two sets equals the symmetric difference of their deviations.

The similarity threshold gives each set a difference budget proportional to its size. Its *excess* is its deviation
count minus that budget. Two sets match if and only if their excesses sum to at most twice the number of deviations
they share. A match therefore either follows from the excesses alone, or appears in the posting list of the rarest
shared deviation.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barriolens.operators.joins import join_skew_aware
from barriolens.runtime import ScratchTables, scratch_table


def index_deviations(
    members: DataFrame, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Build an inverted index of the deviations of cluster members.

    ``members`` has the columns ``circle``, ``set_no``, ``size`` and ``tokens`` (only those shared with other sets).

    Return edges ``(a, b)`` connecting all members that match on excess alone, and the postings. Each posting has the
    member's columns except ``tokens``, a ``deviation``, the member's ``excess``, and the ``max_excess`` allowed for
    a candidate if that deviation is the rarest one they share.
    """
    numerator, denominator = threshold.as_integer_ratio()
    # Scale the counts so that each set's difference budget is an integer.
    scale = denominator + numerator
    budget = F.col("size") * (denominator - numerator)
    scratch = ScratchTables(members.sparkSession)
    members = scratch.save(members)
    token_stats = scratch.save(_votes(members))

    consensus = (
        token_stats.filter("is_usual")
        .groupBy("circle")
        .agg(F.collect_list("token").alias("usual"))
    )
    symmetric_diff = F.concat(
        F.array_except("tokens", "usual"), F.array_except("usual", "tokens")
    )
    deviations = scratch.save(
        join_skew_aware(members, consensus, ["circle"], "left", salt="set_no")
        .withColumn("deviations", F.coalesce(symmetric_diff, "tokens"))
        .withColumn(
            "excess", F.expr("size - size(tokens) + size(deviations)") * scale - budget
        )
        .drop("tokens", "usual")
    )
    centres = deviations.groupBy("circle").agg(
        F.min(F.struct("excess", "set_no")).alias("centre")
    )
    centre_matches = join_skew_aware(
        deviations, centres, ["circle"], salt="set_no"
    ).filter("excess + centre.excess <= 0")
    edges = scratch_table(
        centre_matches.selectExpr("set_no AS a", "centre.set_no AS b")
    )

    shared_deviations = token_stats.filter("deviants > 1").selectExpr(
        "circle", "token AS deviation", "deviants"
    )
    exploded = deviations.withColumn("deviation", F.explode("deviations")).drop(
        "deviations"
    )
    freq_rank = F.row_number().over(
        Window.partitionBy("circle", "set_no").orderBy(F.desc("deviants"), "deviation")
    )
    postings = scratch_table(
        join_skew_aware(
            exploded, shared_deviations, ["circle", "deviation"], salt="set_no"
        )
        .withColumn("max_excess", freq_rank.cast("long") * 2 * scale - F.col("excess"))
        .drop("deviants")
    )
    scratch.drop(members, token_stats, deviations)
    return edges, postings


def _votes(members: DataFrame) -> DataFrame:
    """Flag each cluster's majority tokens (``is_usual``) and count the members deviating per token (``deviants``)."""
    token_counts = (
        members.select("circle", F.explode("tokens").alias("token"))
        .groupBy("circle", "token")
        .count()
    )
    cluster_sizes = members.groupBy("circle").agg(F.count("*").alias("voters"))
    return join_skew_aware(
        token_counts, cluster_sizes, ["circle"], salt="token"
    ).selectExpr(
        "circle",
        "token",
        "2 * count > voters AS is_usual",
        "least(count, voters - count) AS deviants",
    )
