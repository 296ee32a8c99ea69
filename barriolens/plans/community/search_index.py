"""Persisted trigram index that lets a search read only candidate posts instead of scanning the full table.

The index consists of a postings table, partitioned by trigram, and a table of posting counts per trigram. Each posting
holds a post's ID and key partition. Postings are append-only: a stale posting left by an edit only adds a false-positive
candidate, since the search filter is still applied to every candidate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barriolens.functions.posts import searchable_text
from barriolens.functions.text import character_ngrams
from barriolens.operators.joins import broadcast_if_small
from barriolens.operators.merging import POST_MERGE
from barriolens.plans.merges import get_merge_target
from barriolens.sources.key_partitions import read_current_rows, key_partition
from barriolens.sources.keyed import KeyedTable
from barriolens.sources.tables import Workspace

# Maximum number of posting lists to intersect per search. The shortest lists are used.
MAX_POSTING_LISTS = 4

# Appended to indexed text so that every character starts a trigram, letting shorter queries match by trigram prefix.
PADDING = "  "


class SearchIndex:
    """Trigram index over a workspace's posts. Call ``catch_up`` before ``candidates``."""

    def __init__(self, tables: Workspace):
        self._tables = tables
        self._posts = get_merge_target(tables, POST_MERGE)
        self._postings = KeyedTable(
            tables,
            "post_trigrams",
            ["trigram"],
            (),
            tables.table_bytes(self._posts.name),
        )
        self._lengths = KeyedTable(tables, "post_trigram_counts", ["trigram"])

    def catch_up(self) -> None:
        """Index the posts merged since the last update, or rebuild the index if the posts table was overwritten."""
        tables = self._tables
        table_name = self._posts.name
        if not self._posts.is_partitioned:
            tables.publish(self._posts.whole(tables.table(table_name)))
        indexed_batches = tables.batches_up_to(
            table_name, tables.notes(self._postings.name).get("as_of_batch", 0)
        )
        if indexed_batches == tables.batches(table_name):
            return
        posts_df = (
            self._posts.lookup(self._posts.keys_changed_after(indexed_batches[-1]))
            if indexed_batches
            else tables.table(table_name)
        )
        postings_df = posts_df.select(
            F.explode(
                character_ngrams(F.concat(searchable_text(), F.lit(PADDING)), 3)
            ).alias("trigram"),
            key_partition(
                self._posts.keys, tables.notes(table_name)["partitions"]
            ).alias("post_partition"),
            "id",
        )
        updates = (self._postings, postings_df), (
            self._lengths,
            postings_df.groupBy("trigram").count(),
        )
        build_output = KeyedTable.changed if indexed_batches else KeyedTable.whole
        tables.publish(
            *(
                build_output(table, df, as_of_batch=tables.next_number)
                for table, df in updates
            )
        )

    def candidates(self, query: str) -> DataFrame:
        """Return a superset of the posts containing the lowercase ``query``, reading only the candidates' partitions."""
        if not query:
            return self._tables.table(self._posts.name)
        candidates_df = broadcast_if_small(
            self._intersected(query) if len(query) >= 3 else self._united(query)
        )
        partitions = [
            partition_id
            for (partition_id,) in candidates_df.select("post_partition")
            .distinct()
            .collect()
        ]
        return read_current_rows(self._tables, self._posts.name, partitions).join(
            candidates_df, "id", "left_semi"
        )

    def _intersected(self, query: str) -> DataFrame:
        spark = self._tables.spark
        query_trigrams = {query[start : start + 3] for start in range(len(query) - 2)}
        trigrams_df = spark.tvf.explode(F.lit(sorted(query_trigrams))).toDF("trigram")
        counts_df = self._lengths.lookup(trigrams_df).union(
            trigrams_df.withColumn("count", F.lit(0))
        )
        rarest_df = (
            counts_df.groupBy("trigram")
            .sum("count")
            .orderBy("sum(count)", "trigram")
            .limit(MAX_POSTING_LISTS)
        )
        matches_df = (
            self._postings.lookup(rarest_df)
            .groupBy("post_partition", "id")
            .agg(F.collect_set("trigram").alias("lists"))
        )
        return matches_df.filter(
            F.size("lists") == min(len(query_trigrams), MAX_POSTING_LISTS)
        ).drop("lists")

    def _united(self, prefix: str) -> DataFrame:
        trigrams_df = self._tables.read(self._lengths.name).filter(
            F.col("trigram").startswith(prefix)
        )
        return self._postings.lookup(trigrams_df).drop("trigram").distinct()
