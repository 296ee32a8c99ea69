"""Queries that run each operator on the full stored tables with its production settings.

``documents`` has doc_id, text, lang, source and n_chars; ``pages`` has page_id, url and html; ``benchmark`` has
item_id and text; and ``embeddings`` has vec_id and embedding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barriolens.llm import language, web
from barriolens.llm.boilerplate import remove_boilerplate
from barriolens.llm.class_model import score_texts
from barriolens.llm.decontamination import (
    split_questions_and_answers,
    flag_contaminated,
)
from barriolens.llm.divergence import audit_sources
from barriolens.llm.frames import ROW_KEY, read_corpus_table
from barriolens.llm.jaccard import JaccardJoin, similar_groups
from barriolens.llm.license_rules import BASE_RULES
from barriolens.llm.licenses import scan_licenses
from barriolens.llm.mixing import Mixture, mixing_plan, cyclic_weights
from barriolens.llm.neighbours import quantize, top_neighbours
from barriolens.llm.quality import fit_quality_model, score_quality
from barriolens.llm.simhash import SimHash, near_duplicate_groups

MIXTURE = Mixture(cyclic_weights([1, 2, 3]), budget=1.0, max_copies=3)
SIMHASH = SimHash(shingle_words=4, max_distance=4)
JACCARD = JaccardJoin(shingle_words=3, min_similarity=0.9)

# Documents have no markup or URL, so use the language tag as the declared language and the source as the host.
DOCUMENT_EVIDENCE = language.EvidenceColumns(declared="lang", address="source")


def benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_questions_and_answers(read_corpus_table(spark, data_dir, "benchmark"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources with cyclic weights 1, 2 and 3, and return the number of words ``taken`` from each document."""
    plan = mixing_plan(read_corpus_table(spark, data_dir, "documents"), MIXTURE)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "rate",
        "copies",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document is contaminated with benchmark items, and its overlap with each matched item."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return flag_contaminated(docs, benchmark_items(spark, data_dir)).drop("text")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on heuristic labels for the same documents."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_quality(docs, fit_quality_model(docs)).drop("text")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours of every 50th embedding by inner product, after quantizing to steps of 1/256."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(F.col("embedding"), 256).alias("embedding")
    )
    return top_neighbours(vectors.filter("vec_id % 50 = 0"), vectors, 5)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), SIMHASH
    )
    return groups.withColumn(
        "fingerprint", F.format_string("%016x", "fingerprint")
    ).drop(ROW_KEY)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a class-based model and a unigram baseline, holding out 1/7 of them from training."""
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 7).eqNullSafe(2)
    return score_texts(
        read_corpus_table(spark, data_dir, "documents"), ~is_held_out
    ).selectExpr(
        "doc_id",
        "NOT is_training AS held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "unigram_score AS base_score",
        "score",
        "perplexity",
    )


def license_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses it names, and count its plain mentions of MIT, Apache and GPL."""

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    scanned_df = scan_licenses(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return scanned_df.withColumn(
        "base", F.filter("detections", lambda hit: hit["rule_no"] < len(BASE_RULES))
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        format_labels(F.col("base.label")).alias("base_labels"),
        format_labels(F.concat("base.label", "licenses")).alias("labels"),
        F.col("license_score").alias("score"),
    )


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by five or more sources from each document, and report how many were removed."""
    cleaned_df = remove_boilerplate(read_corpus_table(spark, data_dir, "documents"))
    return cleaned_df.select("doc_id", "text", "n_lines", "n_removed")


def identified_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document and web page; each row has either a ``doc_id`` or a ``page_id``.

    The text model is trained on the documents' language tags.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    html = F.col("html")
    pages = read_corpus_table(spark, data_dir, "pages").select(
        "page_id",
        "url",
        web.visible_text(html).alias("text"),
        web.declared_language(html).alias("lang"),
    )
    model = language.fit_text_model(docs)
    doc_langs = language.identify_languages(docs, model, DOCUMENT_EVIDENCE)
    page_langs = language.identify_languages(
        pages, model, language.EvidenceColumns("text", "lang", "url", "page_id")
    )
    return doc_langs.unionByName(page_langs, allowMissingColumns=True).select(
        "doc_id",
        "page_id",
        "language",
        "confidence",
        language.is_accepted().alias("keep"),
        "text_language",
        "declared",
        "host",
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each language and source, rank the other sources by distance and list the top 200 overrepresented terms."""
    return audit_sources(read_corpus_table(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, linking pairs with at least 90% word-trigram Jaccard similarity."""
    return similar_groups(read_corpus_table(spark, data_dir, "documents"), JACCARD)
