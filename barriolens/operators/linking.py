"""Record linkage: grouping duplicate listings of the same home, and posts into reply threads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barriolens.functions.text import has_text, normalize_label
from barriolens.operators.graphs import connected_components, find_roots
from barriolens.operators.joins import join_skew_aware, join_salted
from barriolens.runtime import checkpoint
from barriolens.schemas import AREA_KEY

HOME_FIELDS = (*AREA_KEY, "address", "property_type")


def _home_key() -> Column:
    """Build a match key from the five fields that identify a home, normalizing case and whitespace."""
    parts = (
        F.regexp_replace(normalize_label(name), r"(?U)\s+", " ") for name in HOME_FIELDS
    )
    return F.when(has_text(*HOME_FIELDS), F.concat_ws("\n", *parts))


def duplicate_groups(listings: DataFrame) -> DataFrame:
    """Group listings that are transitively connected by a shared URL or home key.

    Listings that share a match key each get an edge to the lowest id among them, avoiding pairwise edges.
    """
    url = F.when(has_text("source_url"), F.col("source_url"))
    match_keys = listings.select(
        "id", F.posexplode(F.array(url, _home_key())).alias("kind", "mark")
    ).dropna()
    key_stats = match_keys.groupBy("kind", "mark").agg(
        F.min("id").alias("first"), F.count("*").alias("holders")
    )
    edges = join_skew_aware(
        match_keys, key_stats.filter("holders > 1"), ["kind", "mark"], salt="id"
    ).selectExpr("id AS a", "first AS b")
    members = listings.join(
        connected_components(edges), F.col("id") == F.col("node"), "left"
    ).select("id", F.coalesce("component", "id").alias("group_id"), "source_name")
    group_stats = members.groupBy("group_id").agg(
        F.count("*").alias("group_size"),
        F.count_distinct("source_name").alias("group_sources"),
    )
    return (
        join_skew_aware(
            members.drop("source_name"),
            group_stats.filter("group_size > 1"),
            ["group_id"],
            "left",
            salt="id",
        )
        .fillna(1, ["group_size", "group_sources"])
        .withColumn("is_duplicate", F.col("id") != F.col("group_id"))
    )


def reply_links(posts: DataFrame) -> DataFrame:
    """Return a ``(node, parent)`` edge for each reply.

    The parent is the lowest-id post in the same source whose URL is the reply's ``parent_url``, excluding itself.
    """
    join_keys = ["source_name", "url"]
    candidates = posts.filter(has_text("source_url")).selectExpr(
        "source_name", "source_url AS url", "id AS parent"
    )
    replies = posts.filter(has_text("parent_url")).selectExpr(
        "source_name", "parent_url AS url", "id AS node"
    )
    min_parent_ids = candidates.groupBy(join_keys).agg(F.min("parent").alias("parent"))
    initial_edges = checkpoint(
        join_salted(replies, min_parent_ids, join_keys, "inner", salt="node").select(
            "node",
            "parent",
            F.when(F.col("node") == F.col("parent"), F.struct(*join_keys)).alias(
                "own_link"
            ),
        )
    )
    # At most one post per URL matches itself; fall back to the next-lowest id with that URL.
    fallback_edges = (
        join_skew_aware(
            candidates,
            initial_edges.filter("node = parent").select("node", "own_link.*"),
            join_keys,
            salt="parent",
        )
        .filter("node <> parent")
        .groupBy("node")
        .agg(F.min("parent").alias("parent"))
    )
    return (
        initial_edges.filter("node <> parent")
        .drop("own_link")
        .unionByName(fallback_edges)
    )


def reply_threads(posts: DataFrame) -> DataFrame:
    """Return each post's parent, root post, depth and thread size. The last three are null in a reply cycle."""
    edges = checkpoint(reply_links(posts))
    roots = find_roots(edges)
    reply_counts = roots.groupBy(F.col("root").alias("root_id")).agg(
        F.count("*").alias("replies")
    )
    threaded_posts = (
        posts.select(F.col("id").alias("node"))
        .join(edges, "node", "left")
        .join(roots, "node", "left")
        .selectExpr(
            "node AS id",
            "parent AS parent_id",
            "IF(parent IS NULL, node, root) AS root_id",
            "int(IF(parent IS NULL, 0, depth)) AS depth",
        )
    )
    return join_skew_aware(
        threaded_posts, reply_counts, ["root_id"], "left", salt="id"
    ).selectExpr(
        *threaded_posts.columns,
        "IF(root_id IS NULL, NULL, coalesce(replies, 0) + 1) AS thread_size",
    )
