"""Top-k Jaccard similarity search over questions, without an all-pairs comparison.

Questions are compared as sets of words. Two similar questions become identical once each drops a few words, so every
question is indexed by each subset that it can be reduced to. Among the questions whose intersection with a given
question is exactly that subset, the shortest are the most similar. A pair with a larger intersection is found under a
larger subset, so keeping only the shortest few per subset is lossless, however many near-duplicates there are.

Long questions have too many subsets to enumerate. Where that could hide a better match, locality-sensitive hashing
(LSH) supplies the remaining candidates. Each band permutes the vocabulary and sorts the questions lexicographically by
their permuted words. Questions with the same prefix form a bucket, and oversized buckets are split by the words that
follow. Each question is therefore compared with a bounded number of its most likely matches. Outside oversized buckets,
the false negative rate for a match exactly at the threshold is below 0.1%.
"""

from __future__ import annotations

from itertools import count
from math import comb, prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barriolens.functions.text import normalize_label, words
from barriolens.operators.joins import join_skew_aware, join_salted
from barriolens.operators.ordering import top_n_per_key, number_rows
from barriolens.runtime import (
    checkpoint,
    checkpoint_and_measure,
    get_shuffle_partitions,
)

# These limits split the work between the subset search and LSH, and have no effect on the result.
MAX_SUBSETS = 1024
MAX_WORDS_LEFT_OUT = 4

# The bucket key is the longest prefix that still gives a matching pair this collision probability per band.
BANDS = 256
MIN_BAND_COLLISION_PROBABILITY = 1 / 32

# Buckets larger than BUCKET_QUESTIONS are split by the next SPLITTING_WORDS words, then pseudo-randomly.
BUCKET_QUESTIONS = 16
SPLITTING_WORDS = 16


def similar_questions(
    posts: DataFrame, limit: int = 5, min_percent: int = 60
) -> DataFrame:
    """Return the top ``limit`` matches for each distinct title, with a similarity of at least ``min_percent``.

    Ties are broken by question text.
    """
    if limit < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "The limit must be at least 1, and the similarity from 1 to 100 percent."
        )
    questions = distinct_questions(posts)
    others = questions.selectExpr(
        "id AS other", "question AS similar_question", "words AS other_words"
    )
    matches = (
        join_salted(
            checkpoint(candidate_pairs(questions, limit, min_percent)),
            others,
            ["other"],
            "inner",
            salt="id",
        )
        .join(questions, "id")
        .select(
            "id",
            "other",
            "question",
            "similar_question",
            _jaccard_similarity().alias("similarity"),
        )
        .filter(F.col("similarity") >= min_percent / 100)
    )
    top_matches = top_n_per_key(matches, ["id"], [F.desc("similarity"), "other"], limit)
    return top_matches.select("question", "similar_question", "row_no", "similarity")


def distinct_questions(posts: DataFrame) -> DataFrame:
    """Return each distinct title containing a word, with its distinct ``words`` and an ``id`` ordered by text."""
    titles = (
        posts.filter(F.col("title") != "")
        .select(normalize_label("title").alias("question"))
        .distinct()
    )
    tokenized = titles.withColumn("words", F.array_distinct(words("question")))
    return number_rows(tokenized, ["question"], name="id").filter("size(words) > 0")


def candidate_pairs(
    questions: DataFrame, limit: int, min_percent: int = 60
) -> DataFrame:
    """Generate distinct ``(id, other)`` candidate pairs for the top ``limit`` matches of every question."""
    questions, metrics = checkpoint_and_measure(
        _matchable_questions(questions, min_percent), long=F.count_if(_is_long())
    )
    subset_matches = _top_matches_by_subset(questions, limit, min_percent)
    if not metrics["long"]:
        return subset_matches.select("id", "other")
    subset_matches = checkpoint(subset_matches)
    max_overlap = "(one.size + two.size - bit_count(one.bits ^ two.bits)) div 2"
    lsh_pairs = (
        bucket_pairs(questions, min_percent)
        .filter(
            f"{max_overlap} * {100 + min_percent:d} >= (one.size + two.size) * {min_percent:d}L"
        )
        .filter("one.id <> two.id AND (one.long OR two.long)")
        .selectExpr("one.id", "two.id AS other")
    )
    extra_pairs = lsh_pairs.distinct().join(
        _unresolved_questions(questions, subset_matches, limit), "id", "left_semi"
    )
    return subset_matches.select("id", "other").union(extra_pairs).distinct()


def bucket_pairs(questions: DataFrame, min_percent: int) -> DataFrame:
    """Return every ``(one, two)`` pair of questions that share an LSH bucket.

    Only the ``_matchable_questions`` that could match a long question are bucketed. Each word sets one bit of the
    ``bits`` signature, so the Hamming distance between signatures is a lower bound on the number of differing words.
    """
    min_long_size, prefix_length = _bucket_parameters(min_percent)
    bitmask = F.expr(
        "aggregate(hashes, 0L, (bits, hash) -> bits | shiftleft(1L, int(hash & 63))) AS bits"
    )
    band_signatures = (
        _repartition_for_explode(
            questions.filter(F.col("size") * 100 >= min_long_size * min_percent)
        )
        .select(
            F.struct("id", "size", _is_long().alias("long"), bitmask).alias("question"),
            "hashes",
        )
        .withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(BANDS))))
        .selectExpr(
            "question",
            "band",
            "sort_array(transform(hashes, word -> hash(band, word))) AS words",
        )
        .selectExpr(
            "question",
            f"xxhash64(band, slice(words, 1, {prefix_length})) AS start",
            f"slice(words, {prefix_length + 1}, {SPLITTING_WORDS}) AS following",
            "hash(band, question.id) AS draw",
        )
    )
    return (
        number_rows(
            checkpoint(band_signatures), ["start", "following", "draw", "question.id"]
        )
        .groupBy("start", F.expr(f"row_no div {BUCKET_QUESTIONS}"))
        .agg(F.collect_list("question").alias("bucket"))
        .select(F.explode("bucket").alias("one"), "bucket")
        .select("one", F.explode("bucket").alias("two"))
    )


def _matchable_questions(questions: DataFrame, min_percent: int) -> DataFrame:
    """Return the questions that could have a match, with their word count as ``size``.

    ``hashes`` holds the hashes of the words that also occur in another question, rarest first; no other word can be
    shared. ``spare`` is how many of those words a match may lack.
    """
    tokens = questions.selectExpr("id", "size(words) AS size", "explode(words) AS word")
    return (
        join_skew_aware(
            tokens,
            tokens.groupBy("word").count().filter("count > 1"),
            ["word"],
            salt="id",
        )
        .groupBy("id", "size")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(count, xxhash64(word) AS hash))).hash AS hashes"
            )
        )
        .selectExpr(
            "*",
            f"int(size * {100 - min_percent:d}L div 100) - size + size(hashes) AS spare",
        )
        .filter("spare >= 0")
    )


def _repartition_for_explode(questions: DataFrame) -> DataFrame:
    """Repartition before each row explodes into dozens or hundreds, a fan-out that AQE cannot anticipate."""
    return questions.repartition(get_shuffle_partitions(questions.sparkSession), "id")


def _max_droppable_words(size: Column) -> Column:
    """Return how many words a question of this size can drop without exceeding ``MAX_SUBSETS``."""

    def find_size_cutoff(num_dropped: int) -> int:
        return next(
            n
            for n in count()
            if sum(comb(n, k) for k in range(num_dropped + 1)) > MAX_SUBSETS
        )

    return sum(
        (size < find_size_cutoff(num_dropped)).cast("int")
        for num_dropped in range(1, MAX_WORDS_LEFT_OUT + 1)
    )


def _is_long() -> Column:
    """Return whether a match could lack more of the question's words than the subset search can drop."""
    return F.col("spare") > _max_droppable_words(F.size("hashes"))


def _explode_subsets(questions: DataFrame) -> DataFrame:
    """Explode each question into one row per word subset, keyed by the XOR of the subset's word hashes."""
    df = questions.withColumn(
        "steps", F.least("spare", _max_droppable_words(F.size("hashes")))
    ).selectExpr(
        "*",
        "aggregate(hashes, 0L, (subset, hash) -> subset ^ hash) AS subset",
        "size(hashes) AS shared",
        "size(hashes) AS stop",
        "-1 AS omitted",
    )
    # Each step drops a word after the last dropped one. The index past the end is a sentinel for dropping no more.
    for step in range(MAX_WORDS_LEFT_OUT):
        next_indices = F.expr(
            f"sequence(IF(steps > {step}, least(omitted + 1, stop), stop), stop)"
        )
        df = df.withColumn("omitted", F.explode(next_indices)).withColumns(
            {
                "subset": F.expr("subset ^ coalesce(get(hashes, omitted), 0)"),
                "shared": F.expr("shared - int(omitted < stop)"),
            }
        )
    return df.select("subset", "id", "size", "shared")


def _top_matches_by_subset(
    questions: DataFrame, limit: int, min_percent: int
) -> DataFrame:
    """Return each question's top matches from the subset search.

    A pair's maximum score is the one computed from its full word intersection.
    """
    subsets = _explode_subsets(_repartition_for_explode(questions))
    # Keep limit + 1 questions per subset, because one of them may be a self-match.
    shortest_per_subset = (
        top_n_per_key(subsets.drop("shared"), ["subset"], ["size", "id"], limit + 1)
        .groupBy("subset")
        .agg(F.expr("collect_list(struct(id AS other, size AS other_size)) AS others"))
        .filter("size(others) > 1")
    )
    matches = (
        join_skew_aware(subsets, shortest_per_subset, ["subset"], salt="id")
        .select("id", "size", "shared", F.inline_outer("others"))
        .selectExpr(
            "id", "other", "shared / (size + other_size - shared) AS similarity"
        )
        .filter(
            (F.col("id") != F.col("other")) & (F.col("similarity") >= min_percent / 100)
        )
        .groupBy("id", "other")
        .agg(F.max("similarity").alias("similarity"))
    )
    return top_n_per_key(matches, ["id"], [F.desc("similarity"), "other"], limit)


def _unresolved_questions(
    questions: DataFrame, subset_matches: DataFrame, limit: int
) -> DataFrame:
    """Return the questions whose k-th match is missing, or could be tied or beaten outside the subset search."""
    num_shareable = F.size("hashes")
    upper_bound = num_shareable / (
        F.col("size") + _max_droppable_words(num_shareable + MAX_WORDS_LEFT_OUT + 1) + 1
    )
    kth_matches = subset_matches.filter(F.col("row_no") == limit).select(
        "id", "similarity"
    )
    return questions.join(kth_matches, "id", "left").filter(
        F.coalesce("similarity", F.lit(0)) <= upper_bound
    )


def _bucket_parameters(min_percent: int) -> tuple[int, int]:
    """The least size of a long question, and the number of words that define a bucket."""

    def is_long(size: int) -> bool:
        max_dropped = size * (100 - min_percent) // 100
        return (
            max_dropped > MAX_WORDS_LEFT_OUT
            or sum(comb(size, k) for k in range(max_dropped + 1)) > MAX_SUBSETS
        )

    size = next(filter(is_long, count(1)))

    def collision_probability(length: int) -> float:
        return prod((size * min_percent / 100 - i) / (size - i) for i in range(length))

    return size, next(
        n
        for n in count(1)
        if collision_probability(n + 1) < MIN_BAND_COLLISION_PROBABILITY
    )


def _jaccard_similarity() -> Column:
    overlap = F.size(F.array_intersect("words", "other_words"))
    return overlap / (F.size("words") + F.size("other_words") - overlap)
