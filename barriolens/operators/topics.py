"""Topic discovery from post text, using k-means on weighted word vectors.

A post tends to repeat its topic words but not its boilerplate, so words are weighted by how much
more often they recur within a post than expected by chance (Church, "Empirical Estimates of
Adaptation", 2000).
"""

from __future__ import annotations

from functools import cache

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import ElementwiseProduct, HashingTF, StopWordsRemover
from pyspark.ml.linalg import SparseVector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barriolens.functions.posts import post_text
from barriolens.functions.text import has_text, words
from barriolens.operators.joins import join_skew_aware
from barriolens.operators.ordering import (
    top_n_per_key,
    slice_in_order,
    sum_before,
    with_measures,
)
from barriolens.runtime import checkpoint, checkpoint_and_measure

# Number of buckets for feature hashing.
NUM_FEATURES = 1 << 16
KEYWORDS_PER_CLUSTER = 5

MIN_CLUSTERS = 5
USUAL_CLUSTERS = 6
MAX_CLUSTERS = 7
MAX_CLUSTER_SHARE = 0.6

# BASE_WEIGHT is for informative words that never recur; LOW_WEIGHT is for stop words, numbers and very short words.
BASE_WEIGHT = 0.01
LOW_WEIGHT = 0.0001

# K-means initialization depends on partitioning, so the partition count is derived only from the training data size.
TEXTS_PER_PARTITION = 100_000
MIN_PARTITIONS = 8


def is_verified() -> Column:
    return has_text("legal_status") & (F.col("legal_status") != "manual_review")


def cluster_posts(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cluster posts with at least one word, and return their assignments and one summary row per cluster.

    Clusters are numbered by descending size. Texts are deduplicated for training. There are five to seven clusters,
    none with over 60 percent of the posts, unless there are too few distinct texts or one text exceeds that share.
    """
    keyed = posts.withColumn(
        "text_key", F.unhex(F.md5(F.to_json(F.struct("title", "content"))))
    )
    text_counts = keyed.groupBy("text_key", post_text().alias("text")).agg(
        F.count("*").alias("posts")
    )
    tokenized = text_counts.select("text_key", "posts", words("text").alias("words"))
    texts, metrics = checkpoint_and_measure(
        tokenized, texts=F.count_if(F.size("words") > 0)
    )
    texts = texts.filter("size(words) > 0")
    terms = texts.withColumn(
        "terms", F.expr("transform(words, word -> xxhash64(word))")
    )
    assigned = _assign_balanced_clusters(
        _fit_vectorizer(texts, metrics["texts"]).transform(terms), metrics["texts"]
    )

    summary = checkpoint(
        assigned.groupBy("prediction")
        .agg(F.sum("posts").alias("cluster_mentions"))
        .join(_keywords(assigned), "prediction")
        .withColumn(
            "cluster_no",
            F.row_number().over(
                Window.orderBy(F.desc("cluster_mentions"), "prediction")
            ),
        )
    )
    members = join_skew_aware(
        keyed.select("id", "text_key"),
        assigned.select("text_key", "prediction"),
        ["text_key"],
        salt="id",
    )
    output_columns = ("cluster_no", "cluster_keywords", "cluster_mentions")
    # The summary has at most seven rows, so it is safe to broadcast.
    return members.join(F.broadcast(summary), "prediction").select(
        "id", *output_columns
    ), summary.select(*output_columns)


@cache
def _stop_words_pattern() -> str:
    return "|".join(StopWordsRemover.loadDefaultStopWords("spanish"))


def _is_informative_word(word: Column) -> Column:
    return (F.length(word) > 2) & ~word.rlike(rf"^(?:\d+|{_stop_words_pattern()})$")


def _fit_vectorizer(distinct_texts: DataFrame, num_texts: int) -> PipelineModel:
    """Fit a model that maps ``terms`` (word hashes) to ``features``. Colliding words share their mean weight."""
    # Deduplicate each text's words. Sorting makes repeats adjacent, so the next element shows whether a word recurs.
    occurrences = (
        distinct_texts.selectExpr("sort_array(words) AS words")
        .selectExpr("words", "posexplode_outer(words) AS (place, word)")
        .filter("NOT (word <=> get(words, place - 1))")
    )
    is_repeated = F.expr("word = get(words, place + 1)")
    excess_recurrence = F.greatest(
        F.col("recurring") / F.col("using") - F.col("using") / num_texts, F.lit(0.0)
    )
    weight = F.when(
        _is_informative_word(F.col("word")), BASE_WEIGHT + excess_recurrence
    ).otherwise(LOW_WEIGHT)
    weighted_doc_freq = (
        weight * F.log1p(num_texts / F.col("using")) * F.col("using")
    ).cast("decimal(30,9)")
    weights = (
        occurrences.groupBy("word")
        .agg(F.count("*").alias("using"), F.count_if(is_repeated).alias("recurring"))
        .groupBy(F.pmod(F.hash(F.xxhash64("word")), F.lit(NUM_FEATURES)))
        .agg(F.sum(weighted_doc_freq).cast("double") / F.sum("using"))
    )
    hashing_tf = HashingTF(
        numFeatures=NUM_FEATURES, binary=True, inputCol="terms", outputCol="present"
    )
    scale = SparseVector(NUM_FEATURES, dict(weights.collect())).toArray()
    return PipelineModel(
        [
            hashing_tf,
            ElementwiseProduct(
                scalingVec=scale, inputCol="present", outputCol="features"
            ),
        ]
    )


def _fit_kmeans(vectors: DataFrame, num_texts: int, num_clusters: int) -> KMeansModel:
    repartitioned = vectors.repartition(
        max(MIN_PARTITIONS, num_texts // TEXTS_PER_PARTITION), "text_key"
    )
    training = checkpoint(
        repartitioned.sortWithinPartitions("text_key").select("features")
    )
    return KMeans(k=num_clusters, seed=0, maxIter=10, distanceMeasure="cosine").fit(
        training
    )


def _assign_balanced_clusters(vectors: DataFrame, num_texts: int) -> DataFrame:
    """Assign each text a cluster ID in ``prediction``.

    After k-means, the largest cluster is split repeatedly while it is too large or there are too few clusters.
    At ``MAX_CLUSTERS``, the two smallest are merged before the split.
    """
    vectors = vectors.select("text_key", "posts", "words", "features")
    cluster = F.col("prediction")
    if num_texts < 2:
        return vectors.withColumn("prediction", F.lit(0))
    assigned = _fit_kmeans(vectors, num_texts, USUAL_CLUSTERS).transform(vectors)
    while True:
        assigned = checkpoint(assigned)
        cluster_counts = assigned.groupBy(cluster).agg(
            F.sum("posts").alias("posts"), F.count("*").alias("texts")
        )
        sizes = sorted(
            cluster_counts.collect(), key=lambda row: (-row.posts, row.prediction)
        )
        max_posts = MAX_CLUSTER_SHARE * sum(row.posts for row in sizes)
        largest = next((row for row in sizes if row.texts > 1), None)
        if largest is None or (
            largest.posts <= max_posts and len(sizes) >= MIN_CLUSTERS
        ):
            return assigned
        members = assigned.filter(cluster == largest.prediction)
        others = assigned.filter(cluster != largest.prediction)
        if len(sizes) == MAX_CLUSTERS:
            others = others.replace(
                sizes[-1].prediction, sizes[-2].prediction, "prediction"
            )
        bisected = _bisect_cluster(
            members.drop("prediction"), largest.texts, largest.posts, max_posts
        )
        cluster_id = F.when(cluster == 0, largest.prediction).otherwise(
            max(row.prediction for row in sizes) + 1
        )
        assigned = others.unionByName(bisected.withColumn("prediction", cluster_id))


def _bisect_cluster(
    members: DataFrame, num_texts: int, num_posts: int, max_posts: float
) -> DataFrame:
    """Split one cluster in two, assigning each text a ``prediction`` of 0 or 1.

    Uses the 2-means split if neither subcluster is too large. Otherwise, sorts by subcluster, words and text hash
    and splits at half the cumulative post count, which can also separate texts with identical vectors.
    """
    predictions, metrics = checkpoint_and_measure(
        _fit_kmeans(members, num_texts, 2).transform(members),
        second=F.expr("sum(posts * prediction)"),
    )
    if max(metrics["second"], num_posts - metrics["second"]) <= min(
        max_posts, num_posts - 1
    ):
        return predictions
    ordered = slice_in_order(predictions, [], ["prediction", "words", "text_key"])
    cumulative = with_measures(ordered, [], before=sum_before("posts"))
    return cumulative.selectExpr(
        *members.columns, f"int(2 * before + posts > {num_posts:d}) AS prediction"
    )


def _keywords(assigned: DataFrame) -> DataFrame:
    """Return the words that are frequent in each cluster and rare elsewhere, ranking informative words first."""
    counts = assigned.select(
        "prediction", "posts", F.explode(F.array_distinct("words")).alias("word")
    )
    counts = counts.groupBy("prediction", "word").agg(F.sum("posts").alias("count"))
    # Window partitions stay small: each word has at most one row per cluster.
    score = (
        F.col("count")
        / F.sum("count").over(Window.partitionBy("word"))
        * F.col("count")
    )
    scored = counts.withColumns(
        {"marking": score, "telling": _is_informative_word(F.col("word"))}
    )
    top_words = top_n_per_key(
        scored,
        ["prediction"],
        [F.desc("telling"), F.desc("marking"), "word"],
        KEYWORDS_PER_CLUSTER,
    )
    return top_words.groupBy("prediction").agg(
        F.array_sort(F.collect_list(F.struct("row_no", "word")))["word"].alias(
            "cluster_keywords"
        )
    )
