"""Audit vocabulary differences between each language's sources, using chi-square divergence in integer arithmetic.

A *group* is the documents of one language and source. Its *count column* holds its count for every term in the
language. Most terms are rare, so most counts are zero or one. The vocabulary is partitioned into blocks and sorted so
that equal counts are adjacent, then the columns are run-length encoded. Two columns are compared on the intersections
of their runs, each weighted by its length. The dense group-by-term matrix is never materialized.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barriolens.functions.text import or_empty
from barriolens.llm import arrays, count_columns
from barriolens.operators.joins import join_skew_aware
from barriolens.operators.ordering import top_n_per_key, number_rows
from barriolens.runtime import ScratchTables, scratch_table, shuffles_freed

# Each task buffers about this many rows of counts before pre-aggregating and emitting them.
MAX_BUFFERED_COUNTS = 1_500_000

_ALPHABET = arrays.LETTERS.lower()


@dataclass(frozen=True)
class AuditConfig:
    """Settings for the divergence audit.

    ``min_documents`` is a term's minimum document frequency within its language. Each group reports up to
    ``top_terms`` terms.

    The other two numbers bound the work per task and do not affect the result. A vocabulary block has about
    ``block_counts`` nonzero counts, and groups are compared in panels of ``panel_groups``.
    """

    min_documents: int = 3
    top_terms: int = 200
    block_counts: int = 1 << 18
    panel_groups: int = 32
    text_column: str = "text"
    language_column: str = "lang"
    source_column: str = "source"

    def __post_init__(self):
        if (
            min(
                self.min_documents, self.top_terms, self.block_counts, self.panel_groups
            )
            < 1
        ):
            raise ValueError("The numbers of an audit must be at least 1.")


def audit_sources(docs: DataFrame, config: AuditConfig = AuditConfig()) -> DataFrame:
    """Compute pairwise source divergences and overrepresented terms for each ``lang`` and ``source``.

    Terms are sequences of lowercased A-Z and non-ASCII characters. With V retained terms and N occurrences of them,
    a term's share in a group or language is ``1 + floor(10**9 * (count + 1) / (N + V))``. The chi-square
    contribution of share p relative to share q is ``floor((p - q)**2 / q)``.

    Where ``part`` is 'pair', ``item`` is another source in the language and ``value`` is the sum of contributions
    relative to it over all retained terms. Where ``part`` is 'term', ``item`` is a term that the group uses with a
    higher share than its language, and ``value`` is that term's contribution. ``rank`` starts at 1 within each group
    and part, ordered by ``value`` descending, then ``item`` ascending.

    Texts are never truncated. A null text, language or source is treated as ''. Groups without terms are included,
    and in a language with no retained terms all pairs have the value 0. Duplicate rows count as separate documents.
    Other columns, including ids, are ignored. Empty input produces no rows.
    """
    input_columns = {
        "text": config.text_column,
        "lang": config.language_column,
        "source": config.source_column,
    }
    df = docs.select(
        *(or_empty(column).alias(name) for name, column in input_columns.items())
    )
    with shuffles_freed(docs.sparkSession):
        groups = _number_groups(df)
        encoded = _encode_columns(df, groups, config)

    other_sources = groups.selectExpr("group_no AS other_no", "source AS item")
    pairs = join_skew_aware(
        _compute_pair_divergences(encoded, config),
        other_sources,
        ["other_no"],
        salt="group_no",
    ).drop("other_no")
    order = [F.desc("value"), "item"]
    pairs = pairs.withColumn(
        "row_no", F.row_number().over(Window.partitionBy("group_no").orderBy(*order))
    )
    terms = top_n_per_key(
        _compute_term_scores(encoded, config), ["group_no"], order, config.top_terms
    )
    combined = pairs.withColumn("part", F.lit("pair")).unionByName(
        terms.withColumn("part", F.lit("term"))
    )
    return combined.join(groups, "group_no").selectExpr(
        "lang", "source", "part", "item", "value", "row_no AS rank"
    )


def _number_groups(df: DataFrame) -> DataFrame:
    """Assign sequential group ids. Each language's ids range from its ``first_group`` to its ``last_group``."""
    groups = number_rows(
        df.select("lang", "source").distinct(), ["lang", "source"], name="group_no"
    )
    bounds = groups.groupBy("lang").agg(
        F.min("group_no").alias("first_group"), F.max("group_no").alias("last_group")
    )
    return scratch_table(join_skew_aware(groups, bounds, ["lang"], salt="group_no"))


def _encode_columns(df: DataFrame, groups: DataFrame, config: AuditConfig) -> DataFrame:
    """Build a ``count_columns.COLUMN_SCHEMA`` row per group and block, with the full column's ``mass`` (N + V)."""
    scratch = ScratchTables(df.sparkSession)
    salted = df.withColumn("salt", F.monotonically_increasing_id())
    texts = join_skew_aware(
        salted,
        groups.select("lang", "source", "group_no"),
        ["lang", "source"],
        salt="salt",
    )
    partial_counts = texts.select("text", "group_no").mapInArrow(
        _count_terms, "group_no long, term binary, count long, docs long"
    )
    counts = scratch.save(
        partial_counts.groupBy("group_no", "term")
        .sum("count", "docs")
        .toDF(*partial_counts.columns)
    )

    # Add a zero-count placeholder term so that a language with an empty vocabulary still gets a block.
    padded_counts = counts.union(
        groups.selectExpr("group_no", "binary('')", "0L", "0L")
    )
    sizes = (
        padded_counts.groupBy("group_no")
        .count()
        .join(groups, "group_no")
        .groupBy("first_group", "last_group")
    )
    layout = sizes.agg(F.ceil(F.sum("count") / config.block_counts).alias("blocks"))
    layout = layout.withColumn(
        "group_no", F.explode(F.sequence("first_group", "last_group"))
    )

    def encode(block: pa.Table) -> pa.Table:
        return count_columns.encode_block(block, config.min_documents)

    encoded = scratch_table(
        join_skew_aware(padded_counts, layout, ["group_no"], salt="term")
        .withColumn("block", F.expr("pmod(xxhash64(term), blocks)"))
        .drop("blocks")
        .groupBy(*count_columns.BLOCK_KEY)
        .applyInArrow(encode, count_columns.COLUMN_SCHEMA)
    )
    scratch.drop(counts)
    masses = encoded.groupBy("first_group", "group_no").agg(
        F.sum("block_mass").alias("mass")
    )
    return join_skew_aware(encoded, masses, ["first_group", "group_no"], salt="block")


def _assign_panels(encoded: DataFrame, config: AuditConfig) -> DataFrame:
    """Add each count column's ``panel`` (null for language totals) and the list of its language's ``panels``."""
    panel_expr = partial(
        "({} - first_group) div {size:d}".format, size=config.panel_groups
    )
    return encoded.selectExpr(
        "*",
        f"{panel_expr('group_no')} AS panel",
        f"sequence(0, {panel_expr('last_group')}) AS panels",
    )


def _compute_pair_divergences(encoded: DataFrame, config: AuditConfig) -> DataFrame:
    """Compute pairwise divergences by tile (two panels of a block) to bound the terms and sources per task."""
    tiled = (
        _assign_panels(encoded.filter("group_no IS NOT NULL").drop("terms"), config)
        .withColumn("other", F.explode("panels"))
        .selectExpr(
            "* EXCEPT (panels, other)",
            "least(panel, other) AS low",
            "greatest(panel, other) AS high",
        )
    )
    tiles = tiled.groupBy("first_group", "block", "low", "high")
    partial_sums = tiles.applyInArrow(
        count_columns.compare_tile, "group_no long, other_no long, value long"
    )
    return partial_sums.groupBy("group_no", "other_no").agg(
        F.sum("value").alias("value")
    )


def _compute_term_scores(encoded: DataFrame, config: AuditConfig) -> DataFrame:
    """Return each group's top-scoring terms per block, as candidates for its overall top terms."""

    def find_top_terms(panel: pa.Table) -> pa.Table:
        return count_columns.overrepresented_terms(panel, config.top_terms)

    exploded = _assign_panels(encoded, config).withColumn(
        "panel", F.expr("explode(IF(panel IS NULL, panels, array(panel)))")
    )
    panels = exploded.drop("panels").groupBy("first_group", "block", "panel")
    return panels.applyInArrow(find_top_terms, "group_no long, item string, value long")


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def aggregate_counts(partial_counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        grouped = pa.Table.from_batches(partial_counts).group_by(
            ["group_no", "term"], use_threads=False
        )
        summed = grouped.aggregate([("count", "sum"), ("docs", "sum")])
        return summed.rename_columns(partial_counts[0].column_names).to_batches()

    buffer = []
    for chunk in (
        batch[chunk_slice]
        for batch in batches
        for chunk_slice in arrays.chunk_slices(batch["text"])
    ):
        buffer.append(_count_chunk_terms(chunk))
        if sum(map(len, buffer)) >= MAX_BUFFERED_COUNTS:
            yield from aggregate_counts(buffer)
            buffer = []
    if buffer:
        yield from aggregate_counts(buffer)


def _count_chunk_terms(chunk: pa.RecordBatch) -> pa.RecordBatch:
    """Compute term frequency (``count``) and document frequency (``docs``) for each group and term."""
    chunk = chunk.sort_by("group_no")
    words = arrays.split_words(chunk["text"], _ALPHABET)
    encoded = words.values.dictionary_encode()
    occurrences = np.sort(
        encoded.indices.to_numpy().astype(np.int64) << 32
        | arrays.run_indices(words.counts)
    )
    text_offsets = arrays.equal_run_offsets(occurrences)
    term_ids = occurrences[text_offsets[:-1]] >> 32
    text_indices = occurrences[text_offsets[:-1]] & 0xFFFFFFFF
    group_ids, group_indices = np.unique(chunk["group_no"], return_inverse=True)
    group_offsets = arrays.equal_run_offsets(
        term_ids << 32 | group_indices[text_indices]
    )
    return pa.record_batch(
        {
            "group_no": group_ids[group_indices[text_indices[group_offsets[:-1]]]],
            "term": encoded.dictionary.take(term_ids[group_offsets[:-1]]),
            "count": np.diff(text_offsets[group_offsets]),
            "docs": np.diff(group_offsets),
        }
    )
