"""Column expressions for community posts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from barriolens.functions.parsing import allow_duplicate_keys, json_sql
from barriolens.functions.text import (
    first_non_empty,
    normalize_label,
    match_lexicon,
    or_empty,
)

# Keywords for each intent. Earlier intents take precedence.
INTENT_LEXICON = {
    "BUYING_INTENT": ("compra", "comprar", "compro"),
    "SELLING_INTENT": ("venta", "vender", "vendo"),
    "RENTING_INTENT": ("renta", "rentar", "alquiler"),
}
NO_INTENT = "DISCUSSION"

# Content types for questions and answers.
QUESTION_TYPES = ("questions_answers", "housing_program_questions")
ANSWER_TYPES = ("comments", "public_video_comments")


def polarity() -> Column:
    """Return 1 for positive sentiment, -1 for negative, and 0 for any other label or null."""
    label = F.lower("sentiment")
    return F.when(label == "positive", 1).when(label == "negative", -1).otherwise(0)


def sentiment_counts(polarity_column: str = "polarity") -> list[Column]:
    """Return aggregate expressions for ``positive_posts``, ``neutral_posts`` and ``negative_posts``."""
    polarity_by_alias = {"positive_posts": 1, "neutral_posts": 0, "negative_posts": -1}
    return [
        F.count_if(F.col(polarity_column) == value).alias(alias)
        for alias, value in polarity_by_alias.items()
    ]


def keyword_labels() -> Column:
    """Trim and lowercase each element of ``extracted_keywords``, preserving positions. Null elements become ''."""
    return F.transform(
        "extracted_keywords", lambda keyword: normalize_label(or_empty(keyword))
    )


def topics() -> Column:
    """Return the post's distinct, non-empty keyword labels."""
    return F.array_distinct(F.array_remove(keyword_labels(), ""))


def post_text() -> Column:
    """Return the lowercased title and content, joined by a newline so that no phrase matches across both."""
    return F.lower(F.concat(or_empty("title"), F.lit("\n"), or_empty("content")))


def intent(lexicon: Mapping[str, Sequence[str]] = INTENT_LEXICON) -> Column:
    """Return the first intent with a keyword in ``transaction_context``, falling back to the title and content."""
    texts = (F.lower("transaction_context"), post_text())
    return F.coalesce(
        *(F.get(match_lexicon(text, lexicon), 0) for text in texts), F.lit(NO_INTENT)
    )


def engagement() -> Column:
    """Sum the top-level numeric values in ``engagement_metrics``; 0 if it is not a JSON object."""
    allow_duplicate_keys(SparkSession.active())
    metrics = F.expr(
        f"map_values(try_cast({json_sql('engagement_metrics')} AS MAP<STRING, VARIANT>))"
    )

    def add_if_numeric(acc: Column, metric: Column) -> Column:
        is_number = F.substring_index(F.schema_of_variant(metric), "(", 1).isin(
            "BIGINT", "DECIMAL", "DOUBLE"
        )
        return acc + F.when(is_number, metric.cast("double")).otherwise(0.0)

    return F.coalesce(F.aggregate(metrics, F.lit(0.0), add_if_numeric), F.lit(0.0))


def shown_source() -> Column:
    return first_non_empty("source_name", default="Unknown")


def shown_location() -> Column:
    return first_non_empty("municipality", "state", default="Mexico")


def display_question() -> Column:
    return first_non_empty("title", default="Untitled discussion")


def display_summary() -> Column:
    return first_non_empty("content", default="No summary available.")


def searchable_text() -> Column:
    """Return the displayed question and summary, lowercased and joined by a space, for text search."""
    return F.lower(F.concat_ws(" ", display_question(), display_summary()))


def shown_sentiment() -> Column:
    return first_non_empty("sentiment", default="Neutral")
