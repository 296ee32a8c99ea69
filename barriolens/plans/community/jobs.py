"""Community analytics jobs. A period is the ``days`` full days before ``as_of`` and excludes undated posts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barriolens.functions import posts as post
from barriolens.functions.dates import Period
from barriolens.operators import community, drilldown, trends
from barriolens.operators.community import DiscussionFilter
from barriolens.plans.community.search_index import SearchIndex
from barriolens.plans.defaults import REPORT_DATE
from barriolens.runtime import checkpoint
from barriolens.sources.naming import slugify
from barriolens.sources.tables import Workspace, read_table
from barriolens.sources.warehouse import Output

# Period lengths, in days, available on the analytics page.
PERIOD_CHOICES = (7, 30, 90)


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "community_content")


def community_overview(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute summary metrics across all posts: post count, sources, locations and sentiment."""
    return community.overview(_posts(spark, data_dir), as_of)


def recent_content(
    spark: SparkSession, data_dir: str, *, limit: int = 1000
) -> DataFrame:
    """Return the latest posts with the columns used by the analytics pages."""
    posts_df = _posts(spark, data_dir).select(
        "id",
        "content_id",
        "source_name",
        "municipality",
        "state",
        "title",
        "content",
        "source_url",
        "published_at",
        "sentiment",
        "extracted_keywords",
        "engagement_metrics",
    )
    return community.newest(posts_df, limit).drop("id")


def recent_discussions(
    spark: SparkSession, data_dir: str, *, limit: int = 20
) -> DataFrame:
    """Return the latest posts formatted for display, with placeholders for missing values."""
    return community.display_rows(
        community.newest(_posts(spark, data_dir), limit), "row_no"
    )


def top_questions(spark: SparkSession, data_dir: str, *, limit: int = 5) -> DataFrame:
    """Return the most frequent post titles."""
    return community.top_questions(_posts(spark, data_dir), limit)


def top_locations(spark: SparkSession, data_dir: str, *, limit: int = 10) -> DataFrame:
    """Return the municipalities with the most posts."""
    return community.top_locations(_posts(spark, data_dir), limit)


def source_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each source's post count and percentage of all posts."""
    return community.source_share(_posts(spark, data_dir))


def discussion_facets(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE, days: int = 90
) -> DataFrame:
    """List facet values: locations, sources and intents across all posts, and topics within the period."""
    return community.discussion_facets(
        _posts(spark, data_dir), Period.days_before(as_of, days)
    )


def discussion_search(
    spark: SparkSession,
    data_dir: str,
    *,
    search: str | None = " LO DE ",
    location: str | None = None,
    source: str | None = "Foro Ladrillar",
    intent: str | None = "BUYING_INTENT",
    sentiment: str | None = None,
    topic: str | None = None,
    days: int | None = None,
    as_of: date = REPORT_DATE,
    page_size: int = community.DISCUSSIONS_PER_PAGE,
) -> DataFrame:
    """Filter and search posts, then paginate the results in each sort order: recency, engagement and location.

    Blank search text and unset filters are ignored.
    """
    post_filter = DiscussionFilter.of_last(
        days, as_of, location, source, intent, sentiment, search, topic
    )
    return community.discussion_pages(
        _posts(spark, data_dir).filter(post_filter.condition()), page_size
    )


def indexed_discussion_search(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    search: str | None = "Precalificación",
    location: str | None = None,
    source: str | None = None,
    intent: str | None = None,
    sentiment: str | None = None,
    topic: str | None = None,
    days: int | None = None,
    as_of: date = REPORT_DATE,
    page_size: int = community.DISCUSSIONS_PER_PAGE,
) -> DataFrame:
    """Run the discussion search using a persisted trigram index, reading only candidate posts.

    The index is stored in the output directory. The first search builds it, and later ones update it incrementally.
    """
    post_filter = DiscussionFilter.of_last(
        days, as_of, location, source, intent, sentiment, search, topic
    )
    index = SearchIndex(Workspace(spark, data_dir, output_dir))
    index.catch_up()
    return community.discussion_pages(
        index.candidates(post_filter.search_text).filter(post_filter.condition()),
        page_size,
    )


def discussion_page(
    spark: SparkSession,
    data_dir: str,
    *,
    search: str | None = None,
    location: str | None = None,
    source: str | None = None,
    intent: str | None = None,
    sentiment: str | None = None,
    topic: str | None = None,
    days: int | None = None,
    as_of: date = REPORT_DATE,
    sort_by: str = "engagement",
    page_no: int = 1,
    page_size: int = community.DISCUSSIONS_PER_PAGE,
) -> DataFrame:
    """Return one page of the filtered posts in the given sort order, without numbering the remaining rows."""
    post_filter = DiscussionFilter.of_last(
        days, as_of, location, source, intent, sentiment, search, topic
    )
    return community.discussion_page(
        _posts(spark, data_dir).filter(post_filter.condition()),
        sort_by,
        page_no,
        page_size,
    )


def content_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct topics for each post."""
    return community.post_topics(_posts(spark, data_dir))


def intent_and_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each post as buying, selling, renting or general discussion, and sum its engagement metrics."""
    return _posts(spark, data_dir).select(
        "id", post.intent().alias("intent"), post.engagement().alias("engagement")
    )


def concern_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank topics for buyers, sellers and renters, with each topic's share within its intent."""
    return community.concern_ranking(_posts(spark, data_dir))


def sentiment_series(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE, days: int = 30
) -> DataFrame:
    """Compute the daily shares of positive, neutral and negative posts."""
    return trends.compute_sentiment_series(
        _posts(spark, data_dir), Period.days_before(as_of, days)
    )


def topic_evolution(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE, days: int = 90
) -> DataFrame:
    """Count posts per day and topic."""
    return trends.compute_topic_evolution(
        _posts(spark, data_dir), Period.days_before(as_of, days)
    )


def topic_pivot(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = REPORT_DATE,
    days: int = 90,
    topics: Sequence[str] = ("crédito", "precio", "seguridad", "teleférico"),
) -> DataFrame:
    """Pivot daily mention counts into one column per selected topic, for a line chart."""
    topic_columns = {topic: slugify(topic) for topic in topics}
    if not topic_columns or len(set(topic_columns.values())) < len(topic_columns):
        raise ValueError(
            "Choose at least one topic, and no two that differ only in accents or punctuation."
        )
    return trends.pivot_topics(
        topic_evolution(spark, data_dir, as_of=as_of, days=days), topic_columns
    )


def topic_trends(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE, days: int = 90
) -> DataFrame:
    """Compare each topic's mention count with the previous period and label the trend direction."""
    return trends.topic_trends(_posts(spark, data_dir), Period.days_before(as_of, days))


def topic_drilldown(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    topic: str | None = None,
    location: str | None = None,
    source: str | None = None,
    intent: str | None = None,
    sentiment: str | None = None,
    periods: Sequence[int] = PERIOD_CHOICES,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """List discussions per topic and period with mention and sentiment velocity, and write the topic timelines.

    All topics are included if ``topic`` is None. Other unset filters are ignored.
    """
    post_filter = DiscussionFilter(
        None, location, source, intent, sentiment, topic=topic
    )
    posts_df = _posts(spark, data_dir).filter(post_filter.condition())
    mentions_df = drilldown.topic_mentions(
        posts_df, [Period.days_before(as_of, days) for days in periods]
    )
    mentions_df = checkpoint(
        mentions_df if topic is None else mentions_df.filter(F.col("topic") == topic)
    )
    Workspace(spark, data_dir, output_dir).publish(
        Output("topic_timelines", drilldown.topic_timelines(mentions_df))
    )
    return drilldown.topic_discussions(mentions_df, F.lit(as_of))


def question_trends(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = REPORT_DATE,
    days: int = 7,
    limit: int = 5,
) -> DataFrame:
    """Return the period's most frequent questions, with their trend direction and first and last occurrence."""
    return trends.compute_question_trends(
        _posts(spark, data_dir), Period.days_before(as_of, days), limit
    )


def location_metrics(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE, days: int = 90
) -> DataFrame:
    """Rank municipalities by post volume and growth, with their dominant sentiment and map coordinates."""
    listings_df = read_table(spark, data_dir, "listings")
    return trends.compute_location_metrics(
        _posts(spark, data_dir), listings_df, Period.days_before(as_of, days)
    )


def quick_stat_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = REPORT_DATE,
    periods: Sequence[int] = PERIOD_CHOICES,
) -> DataFrame:
    """Compute the four summary metrics and their period-over-period changes for each period length."""
    return trends.compute_quick_stat_changes(_posts(spark, data_dir), as_of, periods)


def insight_signals(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE, days: int = 7
) -> DataFrame:
    """Compute the period's rising topics, sentiment shifts by location, and unanswered questions by topic."""
    return trends.compute_insight_signals(
        _posts(spark, data_dir), Period.days_before(as_of, days)
    )


def topic_sentiment_weekly(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE, weeks: int = 13
) -> DataFrame:
    """Count posts by sentiment per municipality, topic and week, flagging spikes in negative posts."""
    return trends.compute_weekly_topic_sentiment(
        _posts(spark, data_dir), Period.weeks_before(as_of, weeks)
    )


def pain_points(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE, days: int = 7
) -> DataFrame:
    """Count mentions of urgency, financing, interest, legal and agent problems per municipality."""
    return trends.count_pain_point_mentions(
        _posts(spark, data_dir), Period.days_before(as_of, days)
    )


def approx_community_reach(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = REPORT_DATE,
    periods: Sequence[int] = PERIOD_CHOICES,
) -> DataFrame:
    """Estimate distinct counts of authors, discussions and questions per source, for each period and all time."""
    return trends.estimate_reach(_posts(spark, data_dir), as_of, periods)
