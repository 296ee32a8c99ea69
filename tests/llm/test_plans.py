"""Test that text is shuffled at most once and that a hot key with a third of the rows causes no partition skew."""

import re

import pytest
from pyspark.sql import functions as F

from barriolens.llm import queries
from barriolens.llm.boilerplate import remove_boilerplate
from barriolens.llm.frames import read_corpus_table
from barriolens.llm.mixing import mix, mixing_plan
from barriolens.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import make_doc, documents, generate_text
from tests.support import get_executed_plan


def count_text_shuffles(df) -> int:
    """Count the Exchange nodes between the document scan and the root of the executed plan."""
    lines = get_executed_plan(df).splitlines()
    scan_index = next(
        i
        for i, line in enumerate(lines)
        if re.search(r"FileScan parquet \[[^]]*\btext#", line)
    )
    return sum("Exchange" in line for line in lines[:scan_index])


@pytest.mark.parametrize(
    "query", [queries.benchmark_contamination, queries.license_statements]
)
def test_contamination_and_license_queries_do_not_shuffle(spark, small_dir, query):
    assert "Exchange" not in get_executed_plan(query(spark, small_dir))


@pytest.mark.parametrize(
    "revise",
    [remove_boilerplate, drop_near_duplicates, lambda docs: mix(docs, queries.MIXTURE)],
)
def test_joining_results_to_documents_shuffles_text_once(
    spark, small_dir, configure, revise
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert (
        count_text_shuffles(revise(read_corpus_table(spark, small_dir, "documents")))
        == 1
    )


@pytest.mark.parametrize(
    "report", [near_duplicate_groups, lambda docs: mixing_plan(docs, queries.MIXTURE)]
)
def test_large_duplicate_group_from_one_source_does_not_skew_partitions(
    spark, many_tasks, report
):
    docs = [
        (
            make_doc(n, generate_text(n, 12), f"site {n % 7}")
            if n % 3
            else make_doc(n, generate_text(0, 12), "hot")
        )
        for n in range(3000)
    ]
    rows = (
        report(documents(spark, docs))
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert (
        max(
            sum(row.task == partition_id for row in rows)
            for partition_id in {row.task for row in rows}
        )
        < 800
    )
