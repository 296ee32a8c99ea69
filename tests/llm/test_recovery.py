"""Test that operators that iterate, round or repartition rows are deterministic across retries."""

import pytest

from barriolens.llm import queries
from barriolens.llm.frames import read_corpus_table
from barriolens.llm.periodic_runs import RunSearchConfig, find_runs
from tests.outages import assert_recovers_from_stage_failure


@pytest.mark.parametrize(
    "job",
    [
        queries.source_mix,
        queries.near_duplicates,
        queries.nearest_embeddings,
        queries.documents_without_boilerplate,
        queries.source_divergence,
        queries.similar_documents,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, small_dir, job):
    assert_recovers_from_stage_failure(spark, small_dir, job)


def test_tiled_run_search_is_deterministic_on_retry(spark, small_dir):
    def find_runs_job(spark, data_dir):
        return find_runs(
            read_corpus_table(spark, data_dir, "documents"),
            RunSearchConfig(2, 2, 64, spread_bytes=1000),
        )

    assert_recovers_from_stage_failure(spark, small_dir, find_runs_job)
