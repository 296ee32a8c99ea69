"""From raw documents to a training mix, in five stages.

Each stage takes the Spark session, the previous stage's output and the directory of the input tables.
All stages except the last preserve the input columns. Every stage processes texts of any length without truncation,
passes extra columns through regardless of their names, and returns an empty table for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barriolens.llm import language
from barriolens.llm.boilerplate import BLANKS, remove_boilerplate
from barriolens.llm.decontamination import drop_contaminated
from barriolens.llm.frames import read_corpus_table
from barriolens.llm.mixing import mix
from barriolens.llm.queries import DOCUMENT_EVIDENCE, MIXTURE, SIMHASH, benchmark_items
from barriolens.llm.simhash import drop_near_duplicates
from barriolens.runtime import new_run_folder, scratch_scope
from barriolens.session import build_session


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters or an ambiguous language, and correct ``lang`` in the rest.

    The model is trained on the documents' own labels. Texts in a language absent from the labels are left unchanged.
    Null and blank texts are dropped. Null IDs have no effect, null labels and sources provide no evidence, and
    duplicate rows are kept or dropped together. A tie between two languages counts as ambiguous.
    """
    return language.keep_identified(
        docs, language.fit_text_model(docs), DOCUMENT_EVIDENCE, language.is_accepted()
    )


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines shared by many sources, keeping one intact copy of each all-boilerplate text.

    The copy with the lowest ID (nulls last) is kept and the others are dropped. Null and blank texts are unchanged.
    Null sources and duplicate rows do not add to a line's source count, and duplicate rows are treated identically.
    """
    other_cols = F.struct("*").dropFields("text").alias("rest")
    cleaned = remove_boilerplate(
        docs.select("doc_id", "text", "source", other_cols), spare_one_copy=True
    )
    is_changed = F.col("n_removed") > 0
    filtered = cleaned.filter(
        ~is_changed | (F.btrim("text", F.lit(BLANKS + "\n")) != "")
    )
    updated_cols = {
        "text": F.col("text"),
        "n_chars": F.when(is_changed, F.length("text")).otherwise(
            F.col("rest.n_chars")
        ),
    }
    return filtered.select(
        *(
            updated_cols.get(name, F.col("rest")[name]).alias(name)
            for name in docs.columns
        )
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of SimHash near-duplicates.

    Null IDs sort last, a hash breaks ties between texts with the same ID, and duplicate rows are kept once. Null and
    blank texts form a single cluster. Other columns may be null and do not affect deduplication.
    """
    return drop_near_duplicates(docs, SIMHASH)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated by an item from the stored benchmark.

    Each row is evaluated on its text alone, so null IDs, duplicate IDs and ties have no effect.
    Null and blank texts are kept. If the benchmark is empty, all documents are kept.
    """
    return drop_contaminated(docs, benchmark_items(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to match the target source weights; ``copy_no`` numbers the copies.

    A null source is treated as its own source and comes last in the weight order. Null and blank texts have zero
    weight. Rows with the same ID (including null), text and source share one allocation of copies, and a seeded hash
    breaks rounding ties. An existing ``copy_no`` column is overwritten.
    """
    return mix(docs, MIXTURE)


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", remove_shared_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the stored documents, materializing each stage's output to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    run_dir = new_run_folder(spark)
    for name, stage in STAGES:
        with scratch_scope(spark):
            stage_df = stage(spark, docs, sf_dir)
            stage_df.write.parquet(f"{run_dir}/{name}")
        docs = spark.read.schema(stage_df.schema).parquet(f"{run_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("result_dir", help="a new folder for the mix")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.result_dir)


if __name__ == "__main__":
    main()
