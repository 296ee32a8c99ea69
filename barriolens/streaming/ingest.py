"""Incremental upserts of incoming deliveries into the listing and community tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barriolens.functions.columns import struct_of
from barriolens.operators.joins import broadcast_limit, checkpoint_and_size
from barriolens.operators.merging import (
    LISTING_MERGE,
    POST_MERGE,
    MergeRule,
    assign_new_ids,
)
from barriolens.operators.normalizing import (
    DELIVERY_ORDER,
    DEFAULT_INGEST_OPTIONS,
    IngestOptions,
    ingest,
)
from barriolens.operators.registry import parse_registry
from barriolens.plans.merges import get_merge_target
from barriolens.runtime import new_results_folder, run_concurrently
from barriolens.schemas import TABLE_SCHEMAS
from barriolens.sources.folders import (
    landed_batch_to_raw_files,
    stream_landed_deliveries,
)
from barriolens.sources.tables import Workspace, read_table
from barriolens.sources.warehouse import Output
from barriolens.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    run_stream,
    stream_table,
)

_NO_DELIVERY = "struct(CAST(NULL AS TIMESTAMP_NTZ) AS delivered_at, CAST(NULL AS BIGINT) AS delivery_id)"


def _with_delivery_lineage(df: DataFrame, rule: MergeRule) -> DataFrame:
    """Return stored rows with their delivery lineage columns, filling in defaults where missing.

    Lineage lets late deliveries merge in the correct order. Batch-loaded rows sort before all deliveries.
    """
    defaults = {
        "deliveries": "0L",
        "first_delivery": _NO_DELIVERY,
        "last_delivery": _NO_DELIVERY,
    }
    exprs = {
        name: f"coalesce({name}, {default})" if name in df.columns else default
        for name, default in defaults.items()
    }
    return df.selectExpr(
        *TABLE_SCHEMAS[rule.table].names,
        *(f"{expr} AS {name}" for name, expr in exprs.items()),
    )


def compute_upserts(
    existing: DataFrame, records: DataFrame, rule: MergeRule
) -> DataFrame:
    """Return the rows to upsert, given newly delivered ``records`` and the ``existing`` rows with the same keys.

    The values do not depend on the order in which deliveries are processed. Rows to insert have a null ID.
    """
    delivery = F.struct(*DELIVERY_ORDER)
    incoming = records.withColumns(
        {
            "id": F.lit(None),
            "deliveries": F.lit(1),
            "first_delivery": delivery,
            "last_delivery": delivery,
        }
    )
    # Break ties in favor of the incoming row, so a corrected redelivery overwrites the original.
    recency = F.struct("last_delivery", F.isnull("id"))
    return (
        incoming.selectExpr(*existing.columns)
        .union(existing)
        .groupBy(*rule.keys)
        .agg(
            F.collect_list("id").alias("ids"),
            F.min_by(struct_of([*rule.kept, "first_delivery"]), "first_delivery").alias(
                "first"
            ),
            F.max_by(struct_of([*rule.overwritten, "last_delivery"]), recency).alias(
                "last"
            ),
            F.sum("deliveries").alias("deliveries"),
        )
        .select(
            F.explode_outer("ids").alias("id"),
            *rule.keys,
            "first.*",
            "last.*",
            "deliveries",
        )
    )


def incremental_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    options: IngestOptions = DEFAULT_INGEST_OPTIONS,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest and upsert each new delivery exactly once, including across restarts.

    The tables start empty. Each batch reads only the partitions for its keys and writes only changed rows.
    With ``landing_dir``, a delivery is a subfolder of ``<source key>.json`` files with a ``_SUCCESS`` marker.
    Otherwise the source is ``raw_files``, and all files of a delivery must arrive in the same batch. Returns every
    listing and post with its delivery count and its first and last delivery timestamps.
    """
    output_dir = output_dir or new_results_folder(spark)
    tables = Workspace(spark, output_dir, output_dir)

    def build_upsert(records: DataFrame, rule: MergeRule) -> Output:
        target = get_merge_target(tables, rule)
        existing = _with_delivery_lineage(target.lookup(records), rule)
        changes, size_bytes = checkpoint_and_size(
            compute_upserts(existing, records, rule)
        )
        new_rows = changes.filter("id IS NULL").drop("id")
        fits_broadcast = size_bytes <= broadcast_limit(spark)
        inserts = assign_new_ids(
            new_rows, target.highest_id(), rule.keys, fits_broadcast
        )
        upserts = (
            changes.filter("id IS NOT NULL")
            .unionByName(inserts)
            .selectExpr(*existing.columns)
        )
        return get_merge_target(tables, rule, size_bytes).changed(upserts)

    def build_outputs(raw_files: DataFrame) -> list[Output]:
        ingestion = ingest(
            raw_files,
            parse_registry(read_table(spark, data_dir, "registry_files")),
            options,
        )
        posts = ingestion.posts().withColumn("created_at", F.col("delivered_at"))
        tasks = [
            partial(build_upsert, ingestion.listings(), LISTING_MERGE),
            partial(build_upsert, posts, POST_MERGE),
        ]
        return [
            *run_concurrently(spark, tasks),
            Output("quarantined_stream_records", ingestion.quarantine, append=True),
        ]

    if landing_dir:
        # Run twice: Spark stops after one batch on this source, and on restart that may only replay an unfinished one.
        for _ in range(1 if pace.every_seconds else 2):
            deliveries = stream_landed_deliveries(spark, landing_dir)
            run_stream(
                "landed_ingest",
                deliveries,
                tables,
                lambda batch_df: build_outputs(landed_batch_to_raw_files(batch_df)),
                pace,
            )
    else:
        run_stream(
            "ingest",
            stream_table(spark, data_dir, "raw_files", pace),
            tables,
            build_outputs,
            pace,
        )

    def summarize_deliveries(
        rule: MergeRule, kind: str, first_time_col: str, price_col: str
    ) -> DataFrame:
        df = (
            tables.read(rule.table)
            if rule.table in tables.names
            else tables.table_or_empty(rule.table)
        )
        return _with_delivery_lineage(df, rule).selectExpr(
            f"'{kind}' AS kind",
            "source_name",
            f"{rule.keys[-1]} AS record_id",
            "deliveries",
            "first_delivery.delivered_at AS first_delivered_at",
            "last_delivery.delivered_at AS last_delivered_at",
            f"{first_time_col} AS first_time",
            "title",
            "legal_status",
            f"{price_col} AS price",
        )

    listings = summarize_deliveries(LISTING_MERGE, "listing", "created_at", "price")
    return listings.union(
        summarize_deliveries(POST_MERGE, "community", "published_at", "asking_price")
    )
