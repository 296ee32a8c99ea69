"""Jobs that read staged CSV files and merge them into the target tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barriolens.operators import staging
from barriolens.operators.coercion import accepted
from barriolens.operators.merging import (
    LISTING_MERGE,
    POST_MERGE,
    SOURCE_MERGE,
    MergeRule,
)
from barriolens.operators.staging import (
    LOAD_ORDER,
    STAGED_LISTINGS,
    STAGED_POSTS,
    STAGED_SOURCES,
    StagedFile,
)
from barriolens.plans.defaults import RUN_TIME
from barriolens.plans.merges import Merge
from barriolens.runtime import checkpoint, run_concurrently
from barriolens.schemas import LISTING_FIELDS, POST_FIELDS
from barriolens.sources.folders import read_staged_csv
from barriolens.sources.tables import Workspace, read_table
from barriolens.sources.warehouse import Output


def _checkpoint_staged_rows(rows: DataFrame) -> DataFrame:
    return checkpoint(staging.nullify_valid_raw_lines(rows))


def _build_quarantine_output(
    tables: Workspace, table_name: str, rows: DataFrame
) -> Output:
    return tables.quarantined(
        f"quarantined_{table_name}",
        staging.rejected_rows(rows),
        staging.LINEAGE_COLUMNS,
    )


@dataclass(frozen=True)
class _TableLoad:
    """Staged rows and their merge into one target table. The merge runs once, when ``outputs`` are published."""

    staged: DataFrame
    merge: Merge

    def outputs(self, tables: Workspace) -> list[Output]:
        return [
            self.merge.output,
            _build_quarantine_output(tables, self.merge.rule.table, self.staged),
        ]

    def with_stored_id(self) -> DataFrame:
        stored_id_expr = "IF(outcome = 'inserted', NULL, id) AS stored_id"
        return self.merge.outcomes().selectExpr("id", stored_id_expr, "* EXCEPT (id)")

    def tallies(self, tables: Workspace) -> DataFrame:
        """Return one row of load metrics. Before and after counts are read from the tables to expose any lost rows."""
        table_name = self.merge.rule.table
        merge_keys = list(self.merge.rule.keys)
        existing_keys_df = self.merge.concerned.selectExpr(
            *merge_keys, "'updated' AS tag"
        )
        tags_df = (
            self.merge.stored.selectExpr("'before' AS tag")
            .union(self.staged.selectExpr("IF(reason = '', 'applied', 'rejected')"))
            .union(
                self.merge.changes.join(
                    existing_keys_df, merge_keys, "left"
                ).selectExpr("coalesce(tag, 'inserted')")
            )
            .union(tables.read(table_name).selectExpr("'after'"))
        )
        return tags_df.selectExpr(
            f"'{table_name}' AS table_name",
            "count_if(tag = 'before') AS rows_before",
            "count_if(tag IN ('applied', 'rejected')) AS staged_rows",
            "count_if(tag = 'rejected') AS rejected_rows",
            "count_if(tag = 'inserted') AS inserted",
            "count_if(tag = 'updated') AS updated",
            "count_if(tag = 'after') AS rows_after",
        )


def _make_staged_reader(
    spark: SparkSession,
    data_dir: str,
    staged_dir: str | None = None,
    run_at: datetime = RUN_TIME,
) -> Callable[[StagedFile], DataFrame]:
    """Return a function that reads and coerces one staged file type, from ``staged_dir`` if set or ``staged_files``."""

    def read_from_dir(file_spec: StagedFile) -> DataFrame:
        raw_df = read_staged_csv(
            spark, staged_dir, file_spec.name, list(file_spec.contract.fields), run_at
        )
        return staging.coerce_staged_rows(raw_df, file_spec)

    return (
        read_from_dir
        if staged_dir
        else partial(staging.read_staged, read_table(spark, data_dir, "staged_files"))
    )


def _prepare_load(
    tables: Workspace, rule: MergeRule, stored: DataFrame, staged: DataFrame
) -> _TableLoad:
    default_timestamps = {
        name: F.col("staged_at")
        for name in ("created_at", "updated_at")
        if name not in staged.columns
    }
    return _TableLoad(
        staged,
        Merge(
            tables,
            rule,
            stored,
            accepted(staged).withColumns(default_timestamps),
            LOAD_ORDER,
        ),
    )


def _prepare_listing_load(
    tables: Workspace, stored: DataFrame, read: Callable[[StagedFile], DataFrame]
) -> _TableLoad:
    return _prepare_load(
        tables, LISTING_MERGE, stored, _checkpoint_staged_rows(read(STAGED_LISTINGS))
    )


def _prepare_source_and_post_loads(
    tables: Workspace,
    registry: DataFrame,
    stored: DataFrame,
    read: Callable[[StagedFile], DataFrame],
) -> list[_TableLoad]:
    sources_df, posts_df = run_concurrently(
        tables.spark,
        [
            lambda: _checkpoint_staged_rows(read(STAGED_SOURCES)),
            partial(read, STAGED_POSTS),
        ],
    )
    source_keys_df = (
        registry.select("source_key")
        .union(accepted(sources_df).select("source_key"))
        .distinct()
    )

    def prepare_post_load() -> _TableLoad:
        return _prepare_load(
            tables,
            POST_MERGE,
            stored,
            _checkpoint_staged_rows(
                staging.reject_unknown_sources(posts_df, source_keys_df)
            ),
        )

    return run_concurrently(
        tables.spark,
        [
            partial(_prepare_load, tables, SOURCE_MERGE, registry, sources_df),
            prepare_post_load,
        ],
    )


def load_staged_files(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    staged_dir: str | None = None,
    run_at: datetime = RUN_TIME,
    create_missing: bool = False,
) -> DataFrame:
    """Merge staged CSV files into the registry, listing and community tables, and return the row counts.

    If ``staged_dir`` is set, its three files are loaded as a single run staged at ``run_at``.
    The job fails if a target table cannot be read; ``create_missing`` treats a missing table as empty.
    """
    read = _make_staged_reader(spark, data_dir, staged_dir, run_at)
    tables = Workspace(spark, data_dir, output_dir)
    read_target = tables.table_or_empty if create_missing else tables.table
    (source_load, post_load), listing_load = run_concurrently(
        spark,
        [
            partial(
                _prepare_source_and_post_loads,
                tables,
                read_target("source_registry"),
                read_target("community_content"),
                read,
            ),
            partial(_prepare_listing_load, tables, read_target("listings"), read),
        ],
    )
    # Publish the registry first so readers never see a post that references an unknown source.
    tables.publish(*source_load.outputs(tables))
    tables.publish(*listing_load.outputs(tables), *post_load.outputs(tables))
    return reduce(
        DataFrame.union,
        (load.tallies(tables) for load in (source_load, listing_load, post_load)),
    )


def coerce_staged_listings(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    staged_dir: str | None = None,
) -> DataFrame:
    """Parse staged listing files into typed rows, apply defaults and quarantine invalid rows."""
    staged_df = _checkpoint_staged_rows(
        _make_staged_reader(spark, data_dir, staged_dir)(STAGED_LISTINGS)
    )
    tables = Workspace(spark, data_dir, output_dir)
    tables.publish(_build_quarantine_output(tables, "listings", staged_df))
    return accepted(staged_df).select("file_id", "row_no", *LISTING_FIELDS)


def coerce_staged_community(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    staged_dir: str | None = None,
) -> DataFrame:
    """Parse staged community files into typed rows and quarantine invalid rows."""
    staged_df = _checkpoint_staged_rows(
        _make_staged_reader(spark, data_dir, staged_dir)(STAGED_POSTS)
    )
    tables = Workspace(spark, data_dir, output_dir)
    tables.publish(_build_quarantine_output(tables, "community_content", staged_df))
    return accepted(staged_df).select("file_id", "row_no", *POST_FIELDS)


def upsert_registry(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert staged source configurations into the registry, updating only the operational fields of existing rows."""
    tables = Workspace(spark, data_dir, output_dir)
    staged_df = _checkpoint_staged_rows(
        _make_staged_reader(spark, data_dir)(STAGED_SOURCES)
    )
    tables.publish(
        *_prepare_load(
            tables, SOURCE_MERGE, tables.table("source_registry"), staged_df
        ).outputs(tables)
    )
    return tables.read("source_registry")


def upsert_listings(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert staged listings with last-write-wins semantics, preserving existing IDs and creation timestamps."""
    tables = Workspace(spark, data_dir, output_dir)
    listing_load = _prepare_listing_load(
        tables, tables.table("listings"), _make_staged_reader(spark, data_dir)
    )
    tables.publish(*listing_load.outputs(tables))
    return listing_load.with_stored_id()


def upsert_community(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert staged posts, updating only the text, URL, engagement, crawl time and legal status of existing rows.

    Staged sources are also upserted, since new posts may reference them.
    """
    tables = Workspace(spark, data_dir, output_dir)
    source_load, post_load = _prepare_source_and_post_loads(
        tables,
        tables.table("source_registry"),
        tables.table("community_content"),
        _make_staged_reader(spark, data_dir),
    )
    tables.publish(*source_load.outputs(tables), *post_load.outputs(tables))
    return post_load.with_stored_id()


def validate_staged_rows(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Validate staged listings and posts, write valid and invalid rows separately, and return all rule violations."""
    tables = Workspace(spark, data_dir, output_dir)
    files_df = tables.table("staged_files")
    validated_dfs = (
        staging.validate_listings(files_df),
        staging.validate_posts(files_df, tables.table("source_registry")),
    )
    listings_df, posts_df = run_concurrently(
        spark, [partial(_checkpoint_staged_rows, df) for df in validated_dfs]
    )
    invalid_df = staging.rejected_rows(listings_df).unionByName(
        staging.rejected_rows(posts_df)
    )
    tables.publish(
        Output("clean_listing_rows", accepted(listings_df)),
        Output("clean_post_rows", accepted(posts_df)),
        Output("violating_rows", invalid_df),
    )
    return staging.violations(tables.read("violating_rows"))
