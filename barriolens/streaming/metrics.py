"""Daily community metrics, updated incrementally as posts arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barriolens.functions import posts as post
from barriolens.functions.dates import day_of
from barriolens.functions.numbers import percent
from barriolens.runtime import checkpoint
from barriolens.sources.keyed import KeyedTable
from barriolens.sources.tables import Workspace
from barriolens.sources.warehouse import Output
from barriolens.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    run_stream,
    stream_table,
)

METRICS_TABLE = "daily_community_metrics"
METRICS_KEY = ("post_date", "source_name")


def compute_daily_counts(posts: DataFrame) -> DataFrame:
    """Count posts per day and source, in total and by sentiment. Undated posts are grouped under a null date."""
    return (
        posts.withColumns(
            {"post_date": day_of("published_at"), "polarity": post.polarity()}
        )
        .groupBy(*METRICS_KEY)
        .agg(F.count("*").alias("posts"), *post.sentiment_counts())
    )


def merge_daily_counts(metrics: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Add the output of ``compute_daily_counts`` to the existing metrics and recompute net sentiment."""
    return (
        new_counts.union(metrics.select(new_counts.columns))
        .groupBy(*METRICS_KEY)
        .agg(
            *(F.sum(name).alias(name) for name in new_counts.drop(*METRICS_KEY).columns)
        )
        .withColumn(
            "net_sentiment",
            percent(F.col("positive_posts") - F.col("negative_posts"), "posts"),
        )
    )


def stream_community_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update daily post and sentiment counts per source. Late-arriving posts are never dropped."""
    tables = Workspace(spark, data_dir, output_dir)
    metrics_table = KeyedTable(tables, METRICS_TABLE, METRICS_KEY, METRICS_KEY)

    def build_outputs(posts: DataFrame) -> list[Output]:
        new_counts = checkpoint(compute_daily_counts(posts))
        return [
            metrics_table.changed(
                merge_daily_counts(metrics_table.lookup(new_counts), new_counts)
            )
        ]

    run_stream(
        METRICS_TABLE,
        stream_table(spark, data_dir, "community_content", pace),
        tables,
        build_outputs,
        pace,
    )
    return tables.table_or_empty(METRICS_TABLE)
