"""Topic drill-down: discussions, mention velocity and sentiment velocity per period and topic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barriolens.functions import posts as post
from barriolens.functions.dates import Period, day_of, week_of
from barriolens.functions.numbers import percent, ratio, whole
from barriolens.operators.joins import join_skew_aware
from barriolens.operators.ordering import number_rows

SELECTION = ("period_days", "topic")

# Timelines use a weekly rather than daily grain for periods of at least this many days.
WEEKLY_MIN_DAYS = 90

# Metrics with an absolute value below this threshold are reported as 0.
EPSILON = 1e-9


def topic_mentions(posts: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Return one narrow row per post, topic and period in which the post was published."""
    overall_period = Period(
        min(period.start for period in periods), max(period.end for period in periods)
    )
    period_lengths = F.array_compact(
        F.array(
            *(F.when(period.holds("published_at"), period.days) for period in periods)
        )
    )
    return (
        posts.filter(overall_period.holds("published_at"))
        .withColumn("polarity", post.polarity())
        .withColumn("topic", F.explode(post.topics()))
        .withColumn("period_days", F.explode(F.array_distinct(period_lengths)))
        .select(*SELECTION, "id", "published_at", "source_url", "polarity")
    )


def topic_velocities(mentions: DataFrame, as_of: Column) -> DataFrame:
    """Compute ``mentions``, ``net_sentiment`` and their weekly least-squares slopes per period and topic.

    Days without mentions need no zero-filling, because sums over the day index follow from the period length.
    All sums are exact integers, so results do not depend on partitioning.
    """
    period_days = F.col("period_days")
    day = F.col("day")
    score = F.col("polarity")
    with_day_index = mentions.withColumn(
        "day", (F.datediff(day_of("published_at"), as_of) + period_days).cast("long")
    )
    count = whole(F.count("*"))
    day_sum = whole(F.sum(day))
    score_sum = whole(F.sum(score))
    slope_denominator = count * F.sum(day * day) - day_sum * day_sum
    metrics = {
        "net_sentiment": percent(score_sum, count),
        "sentiment_velocity": 7
        * percent(count * F.sum(day * score) - day_sum * score_sum, slope_denominator),
        "mention_velocity": 7
        * ratio(
            12 * day_sum - 6 * count * (period_days - 1),
            period_days * (whole(period_days) * period_days - 1),
        ),
    }
    metric_columns = (
        F.when(F.abs(metric) < EPSILON, 0.0).otherwise(metric).alias(name)
        for name, metric in metrics.items()
    )
    return with_day_index.groupBy(*SELECTION).agg(
        F.count("*").alias("mentions"), *metric_columns
    )


def topic_discussions(mentions: DataFrame, as_of: Column) -> DataFrame:
    """Rank posts by recency within each period and topic, and join that group's metrics."""
    ranked = number_rows(
        mentions.drop("polarity"), [F.desc("published_at"), "id"], SELECTION
    )
    discussions = ranked.select(*SELECTION, "id", "row_no", "source_url")
    return join_skew_aware(
        discussions, topic_velocities(mentions, as_of), SELECTION, salt="id"
    )


def topic_timelines(mentions: DataFrame) -> DataFrame:
    """Count posts by sentiment for each period and topic: daily, or weekly (starting Monday) for long periods."""
    is_weekly = F.col("period_days") >= WEEKLY_MIN_DAYS
    grain = F.when(is_weekly, "week").otherwise("day").alias("grain")
    bucket_start = (
        F.when(is_weekly, week_of("published_at"))
        .otherwise(day_of("published_at"))
        .alias("starts_on")
    )
    return mentions.groupBy(*SELECTION, grain, bucket_start).agg(
        *post.sentiment_counts()
    )
