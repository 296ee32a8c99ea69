"""Maintenance jobs for table compaction, referential integrity and completeness reporting."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barriolens.functions.dates import moment
from barriolens.operators import integrity
from barriolens.operators.integrity import IMPORTANT_FIELDS, LINKED_TABLES
from barriolens.operators.merging import LISTING_MERGE, POST_MERGE
from barriolens.plans.merges import get_merge_target
from barriolens.sources.keyed import KeyedTable
from barriolens.sources.tables import Workspace, read_table
from barriolens.sources.warehouse import Output


def _union_table_results(
    names: Sequence[str], compute_result: Callable[[str], DataFrame]
) -> DataFrame:
    results = (
        compute_result(name).select(F.lit(name).alias("table_name"), "*")
        for name in names
    )
    return reduce(DataFrame.union, results)


def table_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    tables: Sequence[str] = ("listings", "source_registry", "community_content"),
) -> DataFrame:
    """Return each table's row count as a post-load sanity check."""
    return _union_table_results(
        tables,
        lambda name: read_table(spark, data_dir, name).selectExpr(
            "count(*) AS row_count"
        ),
    )


def consolidate_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    tables: Sequence[str] = ("listings", "community_content"),
) -> DataFrame:
    """Compact each table's incremental batches into one, repartitioning by key according to table size.

    Rows are unchanged, and old folders are retained for existing readers. Returns row and partition counts per table.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    merge_targets = {
        rule.table: get_merge_target(workspace, rule)
        for rule in (LISTING_MERGE, POST_MERGE)
    }

    def build_compacted_output(name: str) -> Output:
        rows = (
            workspace.read(name) if name in workspace.names else workspace.table(name)
        )
        metadata = workspace.notes(name)
        target = (
            KeyedTable(workspace, name, metadata["keys"], metadata["identity"])
            if metadata
            else merge_targets.get(name)
        )
        return target.whole(rows) if target else Output(name, rows)

    def summarize_table(name: str) -> DataFrame:
        partitions = F.lit(workspace.notes(name).get("partitions", 1)).alias(
            "partitions"
        )
        return workspace.read(name).agg(F.count("*").alias("row_count"), partitions)

    workspace.publish(*map(build_compacted_output, tables))
    return _union_table_results(tables, summarize_table)


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find follow-ups, alerts and posts that reference a missing listing or source."""
    return integrity.find_orphans(
        {name: read_table(spark, data_dir, name) for name in LINKED_TABLES}
    )


def delete_with_references(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    unseen_since: date = date(2025, 1, 1),
    source_status: str = "restricted",
) -> DataFrame:
    """Delete expired listings and withdrawn sources, cascading to follow-ups and nulling alert and post foreign keys.

    The five tables are published together. Returns one row per deleted or detached row.
    """
    tables = Workspace(spark, data_dir, output_dir)
    conditions = {
        "listings": F.col("last_seen_at") < moment(unseen_since),
        "source_registry": F.col("status") == source_status,
    }
    existing = {name: tables.table(name) for name in LINKED_TABLES}
    remaining, affected_rows = integrity.delete_with_references(existing, conditions)
    tables.publish(*(Output(name, rows) for name, rows in remaining.items()))
    return affected_rows


def completeness_report(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Report completeness of important fields per source, and write incomplete records with their missing fields."""
    tables = Workspace(spark, data_dir, output_dir)
    inputs = {
        name: (tables.table(name), fields) for name, fields in IMPORTANT_FIELDS.items()
    }
    incomplete = _union_table_results(
        list(inputs), lambda name: integrity.incomplete_records(*inputs[name])
    )
    tables.publish(Output("incomplete_records", incomplete))
    return _union_table_results(
        list(inputs), lambda name: integrity.completeness(*inputs[name])
    )
