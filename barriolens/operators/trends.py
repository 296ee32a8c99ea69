"""Community activity trends. Each period is compared with the preceding period of the same length."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barriolens.functions import posts as post
from barriolens.functions.columns import labels_where
from barriolens.functions.dates import Period, day_of, moment, week_of
from barriolens.functions.listings import has_valid_coordinates
from barriolens.functions.numbers import direction, growth_percent, mean, percent, whole
from barriolens.functions.text import first_non_empty, has_phrase, has_text
from barriolens.operators.grouping import aggregate_grouping_sets
from barriolens.operators.joins import filter_new_rows
from barriolens.operators.ordering import number_rows, top_rows
from barriolens.runtime import merge_group_key

# Phrases that indicate each pain point.
PAIN_POINT_PHRASES = {
    "urgency": ("urgente", "remate", "liquidación"),
    "financing": ("no tengo crédito",),
    "interest_rate": ("interés",),
    "legal": ("escrituración",),
    "agent": ("mal asesor",),
}
MIN_PAIN_POINT_MENTIONS = 3

# Alert when a week's negative post count reaches this percentage of the previous week's.
NEGATIVE_SPIKE_PERCENT = 140

# Each HyperLogLog sketch has 2^14 registers, which gives a standard error of 0.8 percent.
SKETCH_BITS = 14


def _filter_current_and_previous_periods(posts: DataFrame, period: Period) -> DataFrame:
    """Filter posts to the current and previous periods and add an ``is_current`` flag."""
    filtered = posts.filter(period.with_previous.holds("published_at"))
    return filtered.withColumn("is_current", period.holds("published_at"))


def _mention_counts() -> list[Column]:
    is_current = F.col("is_current")
    return [
        F.count_if(is_current).alias("mentions"),
        F.count_if(~is_current).alias("previous_mentions"),
    ]


def _mention_sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("mentions", "previous_mentions")]


def _mention_growth() -> Column:
    return growth_percent("mentions", "previous_mentions").alias("growth_percent")


def _explode_topics(posts: DataFrame) -> DataFrame:
    return posts.withColumn("topic", F.explode(post.topics()))


def compute_sentiment_series(posts: DataFrame, period: Period) -> DataFrame:
    """Compute daily percentages of positive, neutral and negative posts, omitting days without posts."""
    sentiments = ("positive", "neutral", "negative")
    return (
        posts.filter(period.holds("published_at"))
        .withColumn("polarity", post.polarity())
        .groupBy(day_of("published_at").alias("post_date"))
        .agg(F.count("*").alias("posts"), *post.sentiment_counts())
        .select(
            "post_date",
            "posts",
            *(percent(f"{label}_posts", "posts").alias(label) for label in sentiments),
        )
        .withColumn("total", F.expr("positive + neutral + negative"))
    )


def compute_topic_evolution(posts: DataFrame, period: Period) -> DataFrame:
    """Count posts per day and topic."""
    return (
        _explode_topics(posts.filter(period.holds("published_at")))
        .groupBy(day_of("published_at").alias("post_date"), "topic")
        .agg(F.count("*").alias("mentions"))
    )


def pivot_topics(evolution: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Pivot daily mentions by topic. ``columns`` maps each selected topic to its column; missing values are null."""
    aggs = [
        F.sum(F.when(F.col("topic") == topic, F.col("mentions"))).alias(name)
        for topic, name in columns.items()
    ]
    return (
        evolution.filter(F.col("topic").isin(*columns)).groupBy("post_date").agg(*aggs)
    )


def topic_trends(posts: DataFrame, period: Period) -> DataFrame:
    """Compute each topic's current and previous mention counts, growth and trend direction."""
    counts = (
        _explode_topics(_filter_current_and_previous_periods(posts, period))
        .groupBy("topic")
        .agg(*_mention_counts())
    )
    return counts.select(
        "*",
        _mention_growth(),
        direction("mentions", "previous_mentions").alias("direction"),
    )


def compute_question_trends(posts: DataFrame, period: Period, limit: int) -> DataFrame:
    """Return the period's most frequent titles, with their trend direction and first and last seen timestamps.

    Only the top titles are broadcast-joined to the full history, so other historical titles are never shuffled.
    """
    questions = posts.select(F.col("title").alias("question"), "published_at")
    counts = (
        _filter_current_and_previous_periods(questions, period)
        .filter(has_text("question"))
        .groupBy("question")
        .agg(*_mention_counts())
    )
    top_questions = top_rows(
        counts.filter("mentions > 0"), [F.desc("mentions"), "question"], limit
    )
    return (
        questions.filter(F.col("published_at") < moment(period.end))
        .join(F.broadcast(top_questions), "question")
        .groupBy(
            *top_questions.columns,
            direction("mentions", "previous_mentions").alias("trend"),
        )
        .agg(
            F.min("published_at").alias("first_seen"),
            F.max("published_at").alias("last_seen"),
        )
    )


def compute_location_activity(posts: DataFrame, period: Period) -> DataFrame:
    """Compute mentions, growth and the most frequent sentiment for each municipality with posts in the period."""
    sentiment = F.lower(first_non_empty("sentiment", default="neutral"))
    dominant_sentiment = F.min(F.struct(-F.col("mentions"), "sentiment"))["sentiment"]
    return (
        _filter_current_and_previous_periods(
            posts.filter(F.col("municipality") != ""), period
        )
        .groupBy(
            F.col("municipality").alias("neighborhood"), sentiment.alias("sentiment")
        )
        .agg(*_mention_counts())
        .groupBy("neighborhood")
        .agg(*_mention_sums(), dominant_sentiment.alias("sentiment"))
        .filter("mentions > 0")
        .select(
            "neighborhood",
            "mentions",
            "previous_mentions",
            _mention_growth(),
            "sentiment",
        )
    )


def compute_location_metrics(
    posts: DataFrame, listings: DataFrame, period: Period
) -> DataFrame:
    """Extend ``compute_location_activity`` with each location's listing centroid, volume rank and growth rank."""
    centroids = (
        listings.filter(has_valid_coordinates())
        .groupBy(F.col("municipality").alias("neighborhood"))
        .agg(mean("latitude").alias("latitude"), mean("longitude").alias("longitude"))
    )
    locations = compute_location_activity(posts, period).join(
        centroids, "neighborhood", "left"
    )
    ranked = number_rows(
        locations, [F.desc("mentions"), "neighborhood"], name="volume_rank"
    )
    ranked = number_rows(
        ranked,
        [F.desc_nulls_last("growth_percent"), "neighborhood"],
        name="growth_rank",
    )
    return ranked.select(*locations.columns, "volume_rank", "growth_rank")


def compute_quick_stat_changes(
    posts: DataFrame, as_of: date, period_lengths: Sequence[int]
) -> DataFrame:
    """Compute post, source and location counts and net sentiment, with their changes, for each period length.

    The change is percent growth for posts and percentage points for sentiment. For sources and
    locations it is the number first seen during the period.
    """
    periods = {days: Period.days_before(as_of, days) for days in period_lengths}
    published_at = F.col("published_at")
    polarity = F.col("polarity")
    history = posts.filter(published_at < moment(as_of)).select(
        "source_name",
        first_non_empty("municipality").alias("place"),
        published_at,
        post.polarity().alias("polarity"),
    )
    aggs = [F.min(published_at).alias("first_post")]
    for days, period in periods.items():
        for name, date_range in (
            (f"now_{days}", period),
            (f"before_{days}", period.previous),
        ):
            in_range = date_range.holds(published_at)
            aggs += [
                F.count_if(in_range).alias(name),
                F.sum(F.when(in_range, polarity)).alias(f"net_{name}"),
            ]
    grouped = aggregate_grouping_sets(
        history, "metric", {"sources": ["source_name"], "topics": ["place"]}, aggs
    )

    def sum_over_sources(name: str) -> Column:
        return F.coalesce(
            F.sum(F.when(F.col("metric") == "sources", F.col(name))), F.lit(0)
        )

    def build_metrics(days: int) -> dict[str, tuple[Column, Column]]:
        current_count = sum_over_sources(f"now_{days}")
        previous_count = sum_over_sources(f"before_{days}")
        net_sentiment = F.coalesce(
            percent(sum_over_sources(f"net_now_{days}"), current_count), F.lit(0.0)
        )
        is_active = F.col(f"now_{days}") > 0
        is_new = periods[days].holds("first_post")
        is_source = F.col("source_name").isNotNull()
        is_location = F.col("place").isNotNull()
        return {
            "questions": (current_count, growth_percent(current_count, previous_count)),
            "sources": (
                F.count_if(is_source & is_active),
                F.count_if(is_source & is_new),
            ),
            "topics": (
                F.count_if(is_location & is_active),
                F.count_if(is_location & is_new),
            ),
            "sentiment": (
                net_sentiment,
                net_sentiment
                - percent(sum_over_sources(f"net_before_{days}"), previous_count),
            ),
        }

    metric_structs = [
        F.struct(
            F.lit(days).alias("period_days"),
            F.lit(metric).alias("metric"),
            value.cast("double").alias("metric_value"),
            change.cast("double").alias("metric_change"),
        )
        for days in periods
        for metric, (value, change) in build_metrics(days).items()
    ]
    return grouped.agg(F.array(*metric_structs).alias("lines")).select(
        F.inline_outer("lines")
    )


def compute_insight_signals(posts: DataFrame, period: Period) -> DataFrame:
    """Detect rising topics, locations whose share of positive posts changed, and topics with unanswered questions."""

    def to_signals(
        signal_type: str, df: DataFrame, subject: str, metric: Column
    ) -> DataFrame:
        return df.select(F.lit(signal_type), subject, metric.cast("double")).toDF(
            "signal_type", "subject", "metric"
        )

    rising_topics = topic_trends(posts, period).filter("direction = 'up'")
    return (
        to_signals("trend", rising_topics, "topic", F.col("growth_percent"))
        .union(
            to_signals(
                "sentiment_shift",
                _detect_sentiment_shifts(posts, period),
                "municipality",
                F.col("shift"),
            )
        )
        .union(
            to_signals(
                "content_gap",
                _count_unanswered_by_topic(posts, period),
                "topic",
                F.col("questions"),
            )
        )
    )


def _detect_sentiment_shifts(posts: DataFrame, period: Period) -> DataFrame:
    is_positive = post.polarity() == 1
    is_current = F.col("is_current")
    counts = (
        _filter_current_and_previous_periods(
            posts.filter(F.col("municipality") != ""), period
        )
        .groupBy("municipality")
        .agg(
            *_mention_counts(),
            F.count_if(is_positive & is_current).alias("now"),
            F.count_if(is_positive & ~is_current).alias("before"),
        )
    )
    share_changed = whole("now") * F.col("previous_mentions") != whole(
        "before"
    ) * F.col("mentions")
    return counts.filter(share_changed).withColumn(
        "shift", percent("now", "mentions") - percent("before", "previous_mentions")
    )


def _count_unanswered_by_topic(posts: DataFrame, period: Period) -> DataFrame:
    thread_key = ["source_name", "discussion_id"]
    content_type = F.col("content_type")
    questions = posts.filter(
        period.holds("published_at") & content_type.isin(*post.QUESTION_TYPES)
    )
    answers = posts.filter(
        content_type.isin(*post.ANSWER_TYPES) & (F.col("discussion_id") != "")
    )
    # Pre-aggregate to avoid skew: even a very large thread enters the join with one row per topic.
    question_counts = _explode_topics(questions).groupBy(*thread_key, "topic").count()
    return (
        filter_new_rows(question_counts, answers, thread_key)
        .groupBy("topic")
        .agg(F.sum("count").alias("questions"))
    )


def compute_weekly_topic_sentiment(posts: DataFrame, period: Period) -> DataFrame:
    """Count posts by sentiment per municipality, topic and week, and flag spikes in negative posts."""
    period_with_lookback = Period(period.weeks[0].previous.start, period.end)
    recent_posts = posts.filter(
        period_with_lookback.holds("published_at") & has_text("municipality")
    )
    counts = (
        _explode_topics(recent_posts.withColumn("polarity", post.polarity()))
        .groupBy("municipality", "topic", week_of("published_at").alias("week_start"))
        .agg(*post.sentiment_counts())
    )
    # Each window partition has only one row per week.
    previous_week_window = (
        Window.partitionBy("municipality", "topic")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    previous_negative = F.col("previous_negative")
    is_spike = (previous_negative > 0) & (
        F.col("negative_posts") * 100 >= previous_negative * NEGATIVE_SPIKE_PERCENT
    )
    return (
        counts.withColumn(
            "previous_negative",
            F.coalesce(F.sum("negative_posts").over(previous_week_window), F.lit(0)),
        )
        .filter(F.col("week_start") >= period.start)
        .withColumn("sentiment_alert", is_spike)
    )


def count_pain_point_mentions(
    posts: DataFrame,
    period: Period,
    phrases: Mapping[str, Sequence[str]] = PAIN_POINT_PHRASES,
) -> DataFrame:
    """Count pain point mentions per municipality, grouping those with few current mentions under 'other'."""
    matched_labels = labels_where(
        {name: has_phrase("text", terms) for name, terms in phrases.items()}
    )
    label_or_other = F.when(
        F.col("mentions") >= MIN_PAIN_POINT_MENTIONS, F.col("pain_point")
    ).otherwise("other")
    return (
        _filter_current_and_previous_periods(
            posts.filter(has_text("municipality")), period
        )
        .withColumn("text", post.post_text())
        .withColumn("pain_point", F.explode(matched_labels))
        .groupBy("municipality", "pain_point")
        .agg(*_mention_counts())
        .groupBy("municipality", label_or_other.alias("pain_point"))
        .agg(*_mention_sums())
        .filter("mentions > 0")
        .select("*", _mention_growth())
    )


def estimate_reach(
    posts: DataFrame, as_of: date, period_lengths: Sequence[int]
) -> DataFrame:
    """Estimate distinct authors, discussions and titles per period and source. A null source means all sources.

    Posts are aggregated once into HLL sketches by source and age bucket, which are merged for periods and totals.
    """
    period_filters = {
        f"{days}d": Period.days_before(as_of, days).holds("published_at")
        for days in period_lengths
    }
    distinct_keys = {
        "authors": ("source_name", "author_display_name"),
        "discussions": ("source_name", "discussion_id"),
        "questions": ("title",),
    }
    sketches = [
        F.hll_sketch_agg(
            F.when(F.col(fields[-1]) != "", F.xxhash64(*fields)), SKETCH_BITS
        ).alias(name)
        for name, fields in distinct_keys.items()
    ]
    return (
        posts.groupBy(
            merge_group_key(),
            "source_name",
            labels_where(period_filters | {"all": F.lit(True)}).alias("periods"),
        )
        .agg(F.count("*").alias("posts"), *sketches)
        .withColumn("period", F.explode_outer("periods"))
        .withColumn("source_name", F.explode(F.array("source_name", F.lit(None))))
        .groupBy("period", "source_name")
        .agg(
            F.sum("posts").alias("posts"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in distinct_keys
            ),
        )
    )
