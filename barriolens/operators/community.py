"""Summary metrics, rankings and discussion lists for community posts."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barriolens.functions import posts as post
from barriolens.functions.columns import all_of, lookup
from barriolens.functions.dates import Period, format_timestamp
from barriolens.functions.numbers import half_even_quotient, percent
from barriolens.functions.text import WHITE_SPACE, first_non_empty
from barriolens.operators.ordering import (
    filter_top_candidates,
    number_rows,
    page_number,
    get_page,
    top_rows,
)

SORTS = ("recent", "engagement", "location")
DISCUSSIONS_PER_PAGE = 5

# Intents included in the concern ranking, mapped to their display labels.
CONCERN_INTENTS = {
    "BUYING_INTENT": "buying",
    "SELLING_INTENT": "selling",
    "RENTING_INTENT": "renting",
}


@dataclass(frozen=True)
class DiscussionFilter:
    """Filter criteria matched exactly against a post's display values. Unset criteria match every post.

    ``search`` is a trimmed, case-insensitive literal substring of the question and summary.
    ``topic`` must be one of the post's topics.
    """

    period: Period | None = None
    location: str | None = None
    source: str | None = None
    intent: str | None = None
    sentiment: str | None = None
    search: str | None = None
    topic: str | None = None

    @classmethod
    def of_last(
        cls, days: int | None, as_of: date, *criteria: str | None
    ) -> DiscussionFilter:
        """Build a filter from ``criteria`` for the ``days`` full days before ``as_of``, or for all time if None."""
        return cls(None if days is None else Period.days_before(as_of, days), *criteria)

    @property
    def search_text(self) -> str:
        return (self.search or "").strip(WHITE_SPACE).lower()

    def condition(self) -> Column:
        equality_filters = (
            (self.source, post.shown_source),
            (self.location, post.shown_location),
            (self.sentiment, post.shown_sentiment),
        )
        predicates = [self.period.holds("published_at")] if self.period else []
        predicates += [
            get_column() == expected
            for expected, get_column in equality_filters
            if expected is not None
        ]
        if self.search_text:
            predicates.append(post.searchable_text().contains(self.search_text))
        if self.topic is not None:
            predicates.append(F.array_contains(post.topics(), self.topic))
        if self.intent is not None:
            predicates.append(post.intent() == self.intent)
        return all_of(predicates)

    def labels(self) -> dict[str, str]:
        """Return the active criteria as recorded in exports."""
        period_label = (
            {"date_range": f"Últimos {self.period.days} días"} if self.period else {}
        )
        return period_label | {
            name: value for name, value in vars(self).items() if isinstance(value, str)
        }


def _newest_first() -> list[Column]:
    return [F.desc_nulls_last("published_at"), F.asc("id")]


def newest(posts: DataFrame, limit: int) -> DataFrame:
    """Return the latest posts with their ``row_no``, sorting undated posts last."""
    return top_rows(
        filter_top_candidates(posts, "published_at", limit), _newest_first(), limit
    )


def display_rows(posts: DataFrame, *leading_columns: str) -> DataFrame:
    """Format posts for lists and exports, filling missing values with placeholders."""
    return posts.select(
        *leading_columns,
        F.col("content_id").alias("id"),
        post.shown_source().alias("source"),
        post.shown_location().alias("location"),
        first_non_empty(format_timestamp("published_at"), default="Unknown").alias(
            "published_at"
        ),
        F.lit(post.NO_INTENT).alias("intent"),
        post.display_question().alias("question"),
        post.display_summary().alias("summary"),
        F.lit("").alias("key_points"),
        post.shown_sentiment().alias("sentiment"),
        F.lit(0).alias("engagement"),
        first_non_empty("source_url", default="").alias("url"),
    )


def overview(posts: DataFrame, as_of: date) -> DataFrame:
    """Return one row of summary metrics, all 0 for empty input. ``topics`` counts distinct municipalities."""
    grouped_counts = (
        posts.withColumn("polarity", post.polarity())
        .groupBy("source_name", first_non_empty("municipality").alias("place"))
        .agg(F.count("*").alias("posts"), *post.sentiment_counts())
    )
    sentiments = ("positive", "neutral", "negative")
    totals = grouped_counts.agg(
        F.sum("posts").alias("questions"),
        F.count_distinct("source_name").alias("sources"),
        F.count_distinct("place").alias("topics"),
        *(F.sum(f"{sentiment}_posts").alias(sentiment) for sentiment in sentiments),
    )
    net_tenths = half_even_quotient(
        (F.col("positive") - F.col("negative")) * 1000, F.col("questions")
    )
    return totals.select(
        F.lit(as_of).alias("report_date"),
        "questions",
        "sources",
        "topics",
        *(percent(sentiment, "questions").alias(sentiment) for sentiment in sentiments),
        (net_tenths / 10).alias("net_sentiment"),
        F.when(net_tenths > 0, "positive")
        .otherwise("neutral")
        .alias("sentiment_label"),
    ).fillna(0)


def top_questions(posts: DataFrame, limit: int = 5) -> DataFrame:
    """Return the most frequent titles, with ids 'q-1', 'q-2' and so on."""
    counts = posts.groupBy(post.display_question().alias("question")).agg(
        F.count("*").alias("mentions")
    )
    ranked = top_rows(counts, [F.desc("mentions"), "question"], limit)
    return ranked.selectExpr(
        "concat('q-', row_no) AS id", "question", "mentions", "'stable' AS trend"
    )


def top_locations(posts: DataFrame, limit: int = 10) -> DataFrame:
    """Return the municipalities with the most posts, including blank names but excluding nulls."""
    places = posts.select(F.col("municipality").alias("neighborhood")).dropna()
    counts = places.groupBy("neighborhood").agg(F.count("*").alias("mentions"))
    return top_rows(counts, [F.desc("mentions"), "neighborhood"], limit)


def source_share(posts: DataFrame) -> DataFrame:
    """Return each source's post count and percentage of all posts."""
    counts = posts.groupBy(post.shown_source().alias("source")).agg(
        F.count("*").alias("discussion_count")
    )
    return counts.select(
        "*",
        F.col("discussion_count").alias("questions"),
        percent("discussion_count", posts.agg(F.count("*")).scalar()).alias(
            "percentage"
        ),
        F.lit("stable").alias("trend"),
    )


def post_topics(posts: DataFrame) -> DataFrame:
    """Return one row per post and topic, with the topic's first position in the keyword list. Does not shuffle."""
    labelled = posts.select("id", "published_at", post.keyword_labels().alias("labels"))
    return labelled.select(
        "*", F.explode(F.array_distinct(F.array_remove("labels", ""))).alias("topic")
    ).select(
        "id",
        "topic",
        F.expr("int(array_position(labels, topic)) AS first_item_no"),
        "published_at",
    )


def concern_shares(posts: DataFrame) -> DataFrame:
    """Compute each topic's share of mentions within the buying, selling and renting intents."""
    # Explode instead of filtering so Spark does not evaluate each post's intent twice.
    intents = F.array_compact(F.array(lookup(CONCERN_INTENTS, post.intent())))
    counts = (
        posts.filter(F.size("extracted_keywords") > 0)
        .select("extracted_keywords", F.explode(intents).alias("intent"))
        .select("intent", F.explode(post.topics()).alias("concern"))
        .groupBy("intent", "concern")
        .agg(F.count("*").alias("mentions"))
    )
    # Safe to broadcast: the totals have at most three rows.
    totals = F.broadcast(counts.groupBy("intent").agg(F.sum("mentions").alias("total")))
    return (
        counts.join(totals, "intent")
        .withColumn("percentage", percent("mentions", "total"))
        .drop("total")
    )


def concern_ranking(posts: DataFrame) -> DataFrame:
    """Rank ``concern_shares`` within each intent by descending mention count."""
    shares = concern_shares(posts)
    return number_rows(shares, [F.desc("mentions"), "concern"], ["intent"]).select(
        *shares.columns, "row_no"
    )


def discussion_facets(posts: DataFrame, topic_period: Period) -> DataFrame:
    """Return the distinct location, source, intent and topic facet values in a single scan."""
    facet_arrays = {
        "location": F.array(post.shown_location()),
        "source": F.array(post.shown_source()),
        "intent": F.array(post.intent()),
        "topic": F.when(topic_period.holds("published_at"), post.topics()),
    }
    facet_values = (
        posts.unpivot(
            [],
            [choices.alias(facet) for facet, choices in facet_arrays.items()],
            "facet",
            "choices",
        )
        .select("facet", F.explode("choices").alias("facet_value"))
        .distinct()
    )
    return number_rows(facet_values, ["facet_value"], ["facet"]).select(
        "facet", "facet_value", "row_no"
    )


def _hits(posts: DataFrame) -> DataFrame:
    return posts.select(
        "id",
        post.shown_location().alias("location"),
        post.display_question().alias("question"),
        "published_at",
        post.engagement().alias("engagement"),
    )


def _sort_order(sort_by: Column) -> list[Column]:
    engagement = F.when(sort_by == "engagement", F.col("engagement"))
    return [
        engagement.desc(),
        F.when(sort_by == "location", F.col("location")).asc(),
        *_newest_first(),
    ]


def discussion_pages(
    posts: DataFrame, page_size: int = DISCUSSIONS_PER_PAGE
) -> DataFrame:
    """Assign every post a row and page number for each of the three sort orders, breaking ties by recency."""
    results = _hits(posts)
    per_sort = results.withColumn("sort_by", F.explode(F.lit(list(SORTS))))
    ranked = number_rows(per_sort, _sort_order(F.col("sort_by")), ["sort_by"])
    return ranked.select(
        "sort_by", "row_no", page_number(page_size).alias("page_no"), *results.columns
    )


def discussion_page(
    posts: DataFrame, sort_by: str, page_no: int, page_size: int = DISCUSSIONS_PER_PAGE
) -> DataFrame:
    """Return page ``page_no`` (1-based) in the given sort order, avoiding a full sort."""
    if sort_by not in SORTS:
        raise ValueError(f"The sort must be one of {', '.join(SORTS)}.")
    return get_page(
        _hits(posts), _sort_order(F.lit(sort_by)), page_size, (page_no - 1) * page_size
    )
