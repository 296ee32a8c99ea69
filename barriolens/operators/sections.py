"""Builders for the sections of analytics exports, in the schemas that their consumers expect."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barriolens.functions.dates import Period
from barriolens.functions.listings import needs_legal_review
from barriolens.operators import community, trends
from barriolens.operators.community import DiscussionFilter
from barriolens.operators.ordering import number_rows
from barriolens.runtime import checkpoint, run_concurrently

TREND_DAYS = 90
SENTIMENT_DAYS = 30
INSIGHT_DAYS = 7

# Description template for each signal type, formatted with the signal's subject and metric.
INSIGHT_TEMPLATES = {
    "trend": "Mentions of %s grew by %.0f%%.",
    "sentiment_shift": "The share of positive posts in %s moved by %+.1f points.",
    "content_gap": "Unanswered questions about %s: %.0f.",
}

PREVIEW_ROWS = 30
PREVIEW_CHARACTERS = 240

# PII columns that must never be exported.
REDACTED_COLUMNS = ("broker_phone",)


@dataclass(frozen=True)
class Section:
    """An export section: its rows, their sort order, and the measure to sum."""

    rows: DataFrame
    order: Sequence[Column | str]
    amount: Column | str = "mentions"


def _blank_columns(*names: str) -> list[str]:
    """Return SQL expressions for empty placeholder columns that the analyst fills in."""
    return [f"'' AS {name}" for name in names]


@dataclass(frozen=True)
class _ExportContext:
    """Inputs to the section builders of one export."""

    posts: DataFrame
    chosen: DiscussionFilter
    today: date

    def last(self, days: int) -> Period:
        return Period.days_before(self.today, days)

    @cached_property
    def topic_trends(self) -> DataFrame:
        return checkpoint(trends.topic_trends(self.posts, self.last(TREND_DAYS)))


def _build_questions_section(scope: _ExportContext) -> Section:
    placeholders = _blank_columns(
        "source", "location", "intent", "sentiment", "first_seen", "last_seen"
    )
    return Section(
        community.top_questions(scope.posts).selectExpr("*", *placeholders), ["id"]
    )


def _build_sources_section(scope: _ExportContext) -> Section:
    return Section(
        community.source_share(scope.posts),
        [F.desc("questions"), "source"],
        "discussion_count",
    )


def _build_topics_section(scope: _ExportContext) -> Section:
    df = scope.topic_trends.selectExpr(
        "topic",
        "mentions",
        "growth_percent",
        *_blank_columns("sentiment"),
        "direction AS trend",
    )
    return Section(df, [F.desc("mentions"), "topic"])


def _build_sentiment_section(scope: _ExportContext) -> Section:
    series = trends.compute_sentiment_series(scope.posts, scope.last(SENTIMENT_DAYS))
    return Section(series.withColumnRenamed("post_date", "date"), ["date"], "posts")


def _build_concerns_section(scope: _ExportContext) -> Section:
    df = community.concern_shares(scope.posts).withColumnRenamed("mentions", "count")
    return Section(df, [F.desc("count"), "intent", "concern"], "count")


def _build_discussions_section(scope: _ExportContext) -> Section:
    df = community.display_rows(scope.posts.filter(scope.chosen.condition()))
    newest_first = [
        F.nullif("published_at", F.lit("Unknown")).desc_nulls_last(),
        "source",
        "id",
    ]
    return Section(df, newest_first, F.length("summary"))


def _build_trends_section(scope: _ExportContext) -> Section:
    df = scope.topic_trends.selectExpr(
        "* EXCEPT (direction)",
        "direction AS trend_direction",
        *_blank_columns("explanation", "opportunity"),
    )
    return Section(df, [F.desc_nulls_last("growth_percent"), "topic"])


def _build_neighborhoods_section(scope: _ExportContext) -> Section:
    activity = trends.compute_location_activity(scope.posts, scope.last(TREND_DAYS))
    df = activity.selectExpr(
        "* EXCEPT (previous_mentions)", "mentions AS discussion_count"
    )
    return Section(df, [F.desc("mentions"), "neighborhood"])


def _build_insights_section(scope: _ExportContext) -> Section:
    period = scope.last(INSIGHT_DAYS)
    kind = F.col("signal_type")
    descriptions = (
        F.when(kind == name, F.format_string(fmt, "subject", "metric"))
        for name, fmt in INSIGHT_TEMPLATES.items()
    )
    df = trends.compute_insight_signals(scope.posts, period).select(
        F.concat_ws(":", kind, "subject").alias("id"),
        kind.alias("type"),
        F.col("subject").alias("title"),
        F.coalesce(*descriptions).alias("description"),
        F.lit("").alias("opportunity"),
        "metric",
        F.lit("").alias("action"),
        F.lit(f"{period.days} days before {period.end}").alias("period"),
        F.lit("community_content").alias("source_reference"),
    )
    return Section(df, ["type", F.abs("metric").desc(), "id"], "metric")


_BUNDLED_SECTION_BUILDERS = {
    "Trending Questions": _build_questions_section,
    "Sources": _build_sources_section,
    "Topics": _build_topics_section,
    "Sentiment": _build_sentiment_section,
    "Concerns": _build_concerns_section,
    "Discussions": _build_discussions_section,
    "Trends": _build_trends_section,
    "Neighborhoods": _build_neighborhoods_section,
}
_SECTION_BUILDERS = _BUNDLED_SECTION_BUILDERS | {"Insights": _build_insights_section}


def analytics_section(
    name: str, posts: DataFrame, filters: DiscussionFilter, exported_at: datetime
) -> Section:
    """Build one of the eight bundled sections, or Insights. ``filters`` applies only to Discussions."""
    if name not in _SECTION_BUILDERS:
        raise ValueError(f"The section must be one of {', '.join(_SECTION_BUILDERS)}.")
    return _SECTION_BUILDERS[name](_ExportContext(posts, filters, exported_at.date()))


def analytics_sections(
    posts: DataFrame, filters: DiscussionFilter, exported_at: datetime
) -> dict[str, Section]:
    """Build the eight bundled sections, keyed by name, from the same underlying files of ``posts``."""
    return {
        name: analytics_section(name, posts, filters, exported_at)
        for name in _BUNDLED_SECTION_BUILDERS
    }


def view_widgets(
    posts: DataFrame, filters: DiscussionFilter, today: date
) -> dict[str, DataFrame]:
    """Build a DataFrame per analytics widget from the posts matching ``filters``, which is evaluated only once.

    Each DataFrame ends with an ``entry`` struct that summarizes the row as ``item``, ``mentions`` and ``percentage``.
    Its first column is ``row_no``: discussions are ordered newest first, sentiment by date, and the rest by mentions.
    """
    metadata_columns = (
        "id",
        "content_id",
        "source_name",
        "source_url",
        "state",
        "municipality",
        "published_at",
    )
    content_columns = (
        "title",
        "content",
        "sentiment",
        "transaction_context",
        "extracted_keywords",
    )
    filtered = checkpoint(
        posts.filter(filters.condition()).select(*metadata_columns, *content_columns)
    )

    def build_widget(
        df: DataFrame,
        item: str,
        mentions: str,
        percent: str = "NULL",
        *order: Column | str,
    ) -> DataFrame:
        entry = f"struct(string({item}) AS item, bigint({mentions}) AS mentions, double({percent}) AS percentage)"
        sort_order = order or (F.desc("entry.mentions"), "entry.item")
        return number_rows(df.selectExpr("*", f"{entry} AS entry"), sort_order).drop(
            "post_id", "posted_at"
        )

    with_sort_keys = filtered.selectExpr(
        "*", "id AS post_id", "published_at AS posted_at"
    )
    discussions = community.display_rows(with_sort_keys, "post_id", "posted_at")
    sentiment = trends.compute_sentiment_series(
        filtered, filters.period or Period.days_before(today, SENTIMENT_DAYS)
    )
    widget_specs = {
        "discussions": (
            discussions,
            "post_id",
            "1",
            "NULL",
            F.desc_nulls_last("posted_at"),
            "post_id",
        ),
        "questions": (community.top_questions(filtered), "question", "mentions"),
        "locations": (
            community.top_locations(filtered).drop("row_no"),
            "neighborhood",
            "mentions",
        ),
        "sources": (
            community.source_share(filtered),
            "source",
            "discussion_count",
            "percentage",
        ),
        "concerns": (
            community.concern_shares(filtered),
            "concat(intent, ':', concern)",
            "mentions",
            "percentage",
        ),
        "sentiment": (sentiment, "post_date", "posts", "positive", "post_date"),
    }
    widgets = run_concurrently(
        posts.sparkSession,
        [partial(build_widget, *spec) for spec in widget_specs.values()],
    )
    return dict(zip(widget_specs, widgets))


def executive_summary(
    posts: DataFrame, filters: DiscussionFilter, exported_at: datetime
) -> Section:
    """Build a seven-row text summary of an export. The metrics cover all posts, regardless of ``filters``."""
    sign = F.when(F.col("negative") > F.col("positive"), "-").otherwise("+")
    magnitude = F.abs("net_sentiment").cast("decimal(4,1)").cast("string")
    metrics = {
        "Export date": F.lit(exported_at.isoformat(timespec="seconds")),
        "Date range": F.lit(filters.labels().get("date_range", "Current view")),
        "Applied filters": F.lit(json.dumps(filters.labels(), ensure_ascii=False)),
        "Questions": F.col("questions"),
        "Sources": F.col("sources"),
        "Topics": F.col("topics"),
        "Sentiment": F.concat(sign, magnitude, F.lit("% "), "sentiment_label"),
    }
    metric_map = F.map_from_arrays(
        F.lit(list(metrics)),
        F.array(*(value.cast("string") for value in metrics.values())),
    )
    df = community.overview(posts, exported_at.date()).select(F.posexplode(metric_map))
    return Section(
        df.selectExpr("pos + 1 AS row_no", "key AS metric", "value AS metric_value"),
        ["row_no"],
    )


def preview(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Return the first rows with every value cast to a string and truncated, to fit on a printed page."""
    truncated_columns = [
        f"left(CAST({name} AS STRING), {PREVIEW_CHARACTERS}) AS {name}"
        for name in df.columns
    ]
    return df.orderBy(*order).limit(PREVIEW_ROWS).selectExpr(*truncated_columns)


def redact_records(records: DataFrame) -> DataFrame:
    """Drop contact details from listings or posts, and add a ``review_status`` column."""
    status = F.when(needs_legal_review(), "needs_review").otherwise("reviewed")
    return records.drop(*REDACTED_COLUMNS).withColumn("review_status", status)
