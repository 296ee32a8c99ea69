"""Root finding and connected components, with an iteration count logarithmic in the path length."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barriolens.operators.joins import broadcast_limit, join_salted
from barriolens.runtime import checkpoint_and_measure, scratch_table

# Hops over broadcast pointers need no shuffle. Three hops quadruple a pointer's reach per iteration.
BROADCAST_HOPS = 3

# Estimated size of a pointer row: three numbers and a boolean.
POINTER_BYTES = 32


def find_roots(edges: DataFrame) -> DataFrame:
    """Resolve ``(node, parent)`` edges to ``(node, root, depth)`` using pointer jumping.

    Each node has at most one parent, and a parent with no parent of its own is a root. Nodes that lead
    into a cycle are omitted. Each iteration advances a node's pointer along its ancestors' pointers and
    rewrites only the unresolved nodes.
    """
    initial_pointers = edges.select(
        "node",
        F.col("parent").alias("root"),
        F.lit(1).cast("long").alias("depth"),
        F.lit(False).alias("done"),
    )
    unresolved, metrics = checkpoint_and_measure(
        initial_pointers, scratch_table, rows=F.count("*")
    )
    total_count = unresolved_count = metrics["rows"]
    resolved = unresolved.limit(0)
    while unresolved_count:
        advanced = _advance_pointers(
            unresolved, resolved, total_count, unresolved_count
        )
        checkpointed, metrics = checkpoint_and_measure(
            advanced, scratch_table, done=F.count_if("done")
        )
        if not metrics["done"]:
            # The shallowest node of an acyclic path would have been resolved, so only cycles remain.
            break
        unresolved_count -= metrics["done"]
        resolved = resolved.union(checkpointed.filter("done"))
        unresolved = checkpointed.filter("NOT done")
    return resolved.drop("done")


def _advance_pointers(
    unresolved: DataFrame, resolved: DataFrame, total_count: int, unresolved_count: int
) -> DataFrame:
    """Advance pointers one hop with a salted join, or several hops if the required pointers fit in a broadcast."""
    max_broadcast_rows = broadcast_limit(unresolved.sparkSession) // POINTER_BYTES
    if total_count > max_broadcast_rows >= 2 * unresolved_count:
        resolved = resolved.join(
            F.broadcast(unresolved.selectExpr("root AS node")), "node", "left_semi"
        )
    pointers = resolved.union(unresolved).toDF("root", "next", "steps", "next_done")
    hop_exprs = (
        "node",
        "coalesce(next, root) AS root",
        "depth + coalesce(steps, 0) AS depth",
        "coalesce(next_done, true) AS done",
    )
    if min(total_count, 2 * unresolved_count) > max_broadcast_rows:
        return join_salted(
            unresolved, pointers, ["root"], "left", salt="node"
        ).selectExpr(*hop_exprs)
    for _ in range(BROADCAST_HOPS):
        unresolved = unresolved.join(F.broadcast(pointers), "root", "left").selectExpr(
            *hop_exprs
        )
    return unresolved


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for undirected ``(a, b)`` edges, labelling components by their minimum node.

    The minimum node itself is omitted from the result. Each iteration hooks every node to its smallest
    neighbour, then contracts the resulting trees into their roots.
    """
    labels = None
    while True:
        oriented_edges = (
            edges.filter("a <> b")
            .selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
            .distinct()
        )
        edges, metrics = checkpoint_and_measure(
            oriented_edges, scratch_table, rows=F.count("*")
        )
        if not metrics["rows"]:
            return (edges if labels is None else labels).toDF("node", "component")
        parent_edges = edges.groupBy(F.col("a").alias("node")).agg(
            F.min("b").alias("parent")
        )
        roots = find_roots(parent_edges).drop("depth")
        # The edge count is an upper bound on the number of hooked nodes.
        relabel = partial(
            _relabel,
            roots,
            metrics["rows"] * POINTER_BYTES <= broadcast_limit(edges.sparkSession),
        )
        labels = roots if labels is None else relabel(labels, "root").unionByName(roots)
        edges = relabel(relabel(edges, "b"), "a")


def _relabel(roots: DataFrame, are_few: bool, pairs: DataFrame, name: str) -> DataFrame:
    """Replace the nodes in column ``name`` of ``pairs`` with their roots, broadcasting ``roots`` if ``are_few``."""
    (other_col,) = set(pairs.columns) - {name}
    roots = roots.toDF(name, "_root")
    if are_few:
        joined = pairs.join(F.broadcast(roots), name, "left")
    else:
        joined = join_salted(pairs, roots, [name], "left", salt=other_col)
    return joined.withColumn(name, F.coalesce("_root", name)).select(*pairs.columns)
