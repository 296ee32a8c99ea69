"""Record linkage, similarity, topic clustering, classification and entity extraction jobs for listings and posts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barriolens.functions.dates import Period, moment
from barriolens.operators import (
    briefs,
    classifiers,
    entities,
    intake,
    linking,
    similarity,
    topics,
)
from barriolens.plans.defaults import RUN_TIME
from barriolens.sources.tables import Workspace, read_table
from barriolens.sources.warehouse import Output


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "community_content")


def duplicate_listing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate listings of a property, within and across sources, and select a canonical one per group."""
    return linking.duplicate_groups(read_table(spark, data_dir, "listings"))


def reply_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct threads from reply links, assigning each post its root post and depth."""
    return linking.reply_threads(read_table(spark, data_dir, "community_content"))


def similar_questions(
    spark: SparkSession, data_dir: str, *, limit: int = 5, min_percent: int = 60
) -> DataFrame:
    """Return the most similar questions for each distinct post title, based on word overlap."""
    return similarity.similar_questions(_posts(spark, data_dir), limit, min_percent)


def topic_clusters(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Cluster verified posts into five to seven topics, and write each topic's keywords and post count."""
    posts_df = _posts(spark, data_dir)
    clustered_df, summary_df = topics.cluster_posts(
        posts_df.filter(topics.is_verified())
    )
    skipped_df = posts_df.filter(~topics.is_verified()).selectExpr(
        "id", "legal_status", "'skipped: unverified' AS reason"
    )
    Workspace(spark, data_dir, output_dir).publish(
        Output("topic_clusters", summary_df), Output("topic_skipped_posts", skipped_df)
    )
    return clustered_df


def _classify(
    tables: Workspace, report_table: str, label_column: str, classes: Mapping[str, str]
) -> DataFrame:
    posts_df = tables.table("community_content")
    predictions_df = classifiers.classify(posts_df, label_column, classes)
    tables.publish(Output(report_table, classifiers.model_report(predictions_df)))
    return predictions_df


def intent_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    min_confidence: float = 0.6,
) -> DataFrame:
    """Train a model to classify posts as buy, sell, rent, finance or legal, flagging low-confidence ones for review."""
    tables = Workspace(spark, data_dir, output_dir)
    predictions_df = _classify(
        tables, "intent_model", "transaction_context", classifiers.INTENT_CLASSES
    )
    is_low_confidence = F.col("confidence") < min_confidence
    return predictions_df.withColumnRenamed("predicted", "intent").withColumn(
        "needs_review", is_low_confidence
    )


def sentiment_classifier(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Train a sentiment model on labelled posts and predict the missing labels, recording each label's origin."""
    tables = Workspace(spark, data_dir, output_dir)
    return _classify(
        tables, "sentiment_model", "sentiment", classifiers.SENTIMENT_CLASSES
    ).selectExpr(
        "*",
        "coalesce(label, predicted) AS final_sentiment",
        "IF(label IS NULL, 'model', 'source') AS origin",
    )


def entity_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the locations, housing programmes, lenders and companies mentioned in each post."""
    return entities.extract_entities(_posts(spark, data_dir))


def question_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse broker questions into zones, property types and exact price bounds, flagging ambiguous input."""
    questions_df, listings_df = (
        read_table(spark, data_dir, name) for name in ("broker_questions", "listings")
    )
    return intake.parse_questions(questions_df, listings_df)


def advisory_briefs(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    questions: Sequence[str] = (),
    run_at: datetime = RUN_TIME,
    days: int = 30,
) -> DataFrame:
    """Answer questions with cited briefs on prices, days on market, sentiment and housing programmes.

    Defaults to all of ``broker_questions`` if ``questions`` is empty. Each gets one brief per zone and type mentioned.
    """
    tables = Workspace(spark, data_dir, output_dir)
    posts_df = tables.table("community_content")
    if questions:
        exploded_df = spark.tvf.posexplode(F.lit(list(questions)))
        questions_df = exploded_df.selectExpr(
            "pos + 1L AS question_id",
            "col AS question",
            "string(NULL) AS asker_municipality",
        )
    else:
        questions_df = tables.table("broker_questions").drop("asked_at")
    briefs_df = briefs.advisory_briefs(
        questions_df,
        tables.table("listings"),
        posts_df,
        Period.days_before(run_at.date(), days),
    )
    tables.publish(
        Output("advisory_briefs", briefs_df.withColumn("generated_at", moment(run_at)))
    )
    return tables.read("advisory_briefs")
