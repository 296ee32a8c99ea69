"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate documents with identical shingle sets.
2. Prefilter sets whose prefix contains only tokens unique to that set, since they cannot match another set. Counting
   a small range of token hashes across all documents is enough to rule out most sets.
3. Count all tokens of the remaining sets and index their prefixes with ``signatures``.
4. Verify the candidate sets that share a signature with ``circles``.

No step is approximate: false positives and false negatives can only come from 64-bit shingle hash collisions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from barriolens.llm import arrays
from barriolens.llm.circles import Verifier
from barriolens.llm.frames import ROW_KEY, map_texts, row_key
from barriolens.llm.signatures import POSTING_SCHEMA, prefix_postings
from barriolens.operators.joins import join_skew_aware, broadcast_if_small, join_salted
from barriolens.runtime import ScratchTables, scratch_table, shuffles_freed

# The hash range probed by the prefilter covers twice the prefix's fraction of the tokens, plus this margin.
PROBE_MARGIN = Fraction(1, 20)

# Number of tokens a task processes per batch when computing signatures.
TOKENS_PER_BATCH = 1 << 18

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class JaccardJoin:
    """Join settings. Documents match if their ``shingle_words``-word shingles have similarity >= ``min_similarity``.

    ``class_limits`` and ``block_sets`` only affect performance. Tokens that occur in more sets than the first class
    limit are indexed in pairs, those above the second in triples, and so on. A task verifies up to ``2 * block_sets``
    sets at a time.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    class_limits: tuple[int, ...] = (32, 1024)
    block_sets: int = 512
    id_column: str = "doc_id"
    text_column: str = "text"

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("min_similarity must lie above 0 and not above 1.")
        if min(self.shingle_words, self.block_sets) < 1 or list(
            self.class_limits
        ) != sorted(self.class_limits):
            raise ValueError(
                "A shingle needs a word and a block a set, and the class limits must ascend."
            )

    @property
    def threshold(self) -> Fraction:
        return Fraction(self.min_similarity).limit_denominator(10**6)

    @property
    def key(self) -> Column:
        return row_key(self.id_column, self.text_column)

    def may_link(self, overlap: Column) -> Column:
        """Return whether a set of this ``size`` can reach the threshold with at most ``overlap`` shared tokens."""
        return (
            overlap.cast("long") * self.threshold.denominator
            >= F.col("size") * self.threshold.numerator
        )


def similar_groups(docs: DataFrame, config: JaccardJoin = JaccardJoin()) -> DataFrame:
    """Group documents into connected components of the similarity graph.

    Returns one row per input row: the id, ``n_shingles``, ``component_id`` (the component's minimum id),
    ``component_size`` in rows, and ``representative_id`` (the minimum id among documents with identical shingle sets).

    Text is split on ASCII whitespace, with A-Z lowercased, and is never truncated. Text with fewer words than a shingle
    yields one shingle. Null or blank text yields none and forms its own component. The threshold is inclusive.
    Duplicate rows match like any other copies, and different texts with the same id are compared independently.
    ``component_id`` is null only if every id in the component is null. Other columns are ignored, and empty input
    returns no rows.
    """
    with shuffles_freed(docs.sparkSession):
        rows, verifier, postings = _build_index(docs, config)
        roots = verifier.components(postings)
        with_roots = join_skew_aware(rows, roots, ["set_no"], "left", salt="row_no")
        with_roots = scratch_table(
            with_roots.withColumn("root", F.coalesce("root", "set_no"))
        )
    groups = with_roots.groupBy("root").agg(
        F.min("id").alias("least_id"), F.count("*").alias("members")
    )
    return join_skew_aware(
        with_roots, groups.filter("members > 1"), ["root"], "left", salt="row_no"
    ).select(
        F.col("id").alias(config.id_column),
        F.col("size").alias("n_shingles"),
        F.coalesce("least_id", "id").alias("component_id"),
        F.coalesce("members", F.lit(1)).alias("component_size"),
        "representative_id",
    )


def similar_pairs(docs: DataFrame, config: JaccardJoin = JaccardJoin()) -> DataFrame:
    """Return all matching pairs of representatives. See ``similar_groups`` for their definition and for edge cases.

    The columns are ``id_a`` (the smaller id, or null), ``id_b``, ``overlap`` (the number of shared shingles) and
    ``similarity``. A group of n near-duplicates has up to n * (n - 1) / 2 pairs; ``similar_groups`` does not list them.
    """
    with shuffles_freed(docs.sparkSession):
        rows, verifier, postings = _build_index(docs, config)
        pairs = scratch_table(verifier.all_links(postings))
    for side, other_side in ("ab", "ba"):
        endpoints = rows.filter("row_no = set_no").selectExpr(
            f"set_no AS {side}", f"struct(id, size) AS set_{side}"
        )
        pairs = join_skew_aware(pairs, endpoints, [side], salt=other_side)
    return pairs.selectExpr(
        "least(set_a, set_b).id AS id_a",
        "greatest(set_a, set_b).id AS id_b",
        "overlap",
        "overlap / (set_a.size + set_b.size - overlap) AS similarity",
    )


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and the per-text offsets."""
    words = arrays.split_words(texts, arrays.NON_WHITESPACE.lower())
    encoded = words.values.dictionary_encode()
    hashes = np.fromiter(
        map(xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
    )
    padding = np.where(words.counts > 0, np.maximum(shingle_words - words.counts, 0), 0)
    padded = np.insert(
        hashes[encoded.indices.to_numpy()], np.repeat(words.offsets[1:], padding), 0
    )
    ngrams = padded.copy()
    for step in range(1, shingle_words):
        ngrams[:-step] = ngrams[:-step] * _HASH_MULTIPLIER + padded[step:]
    counts = np.maximum(words.counts + padding - shingle_words + 1, 0)
    tokens = ngrams[
        arrays.concat_ranges(
            arrays.lengths_to_offsets(words.counts + padding)[:-1], counts
        )
    ].view(np.int64)

    offsets = arrays.lengths_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        tokens[start:stop].sort()
    is_first = np.append(tokens != np.roll(tokens, 1), True)
    is_first[offsets] = True
    return tokens[is_first[:-1]], arrays.lengths_to_offsets(is_first)[offsets]


def _build_index(
    docs: DataFrame, config: JaccardJoin
) -> tuple[DataFrame, Verifier, DataFrame]:
    """Return per-document metadata with ``set_no``, a verifier for the candidate sets, and their postings."""
    texts = docs.select(config.key, F.col(config.text_column).alias("text"))
    rows, candidates = _prefilter_sets(texts, config)
    sets = _shared_tokens(texts.join(candidates, ROW_KEY), config)

    def build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in arrays.slices_by_weight(
                batch["size"].to_numpy(), TOKENS_PER_BATCH
            ):
                yield prefix_postings(
                    batch[chunk], config.threshold, config.class_limits
                )

    return (
        rows,
        Verifier(sets, config.threshold, config.block_sets),
        scratch_table(sets.mapInArrow(build_postings, POSTING_SCHEMA)),
    )


def _prefilter_sets(
    texts: DataFrame, config: JaccardJoin
) -> tuple[DataFrame, DataFrame]:
    """Return per-document metadata, and a ``row_key`` for each ``set_no`` not ruled out by the probed hash range."""
    max_probe_hash = (
        int(min(2 * (1 - config.threshold) + PROBE_MARGIN, 1) * (2**64 - 1)) - 2**63
    )

    def summarise_texts(batch: pa.Array) -> pa.Array:
        tokens, offsets = shingle_sets(batch, config.shingle_words)
        digests = [
            xxh3_128_digest(tokens[start:stop])
            for start, stop in pairwise(offsets.tolist())
        ]
        is_probe = tokens <= max_probe_hash
        probes = arrays.list_array(
            tokens[is_probe], arrays.lengths_to_offsets(is_probe)[offsets]
        )
        return arrays.struct_array(
            size=np.diff(offsets), digest=pa.array(digests, pa.binary()), probes=probes
        )

    scratch = ScratchTables(texts.sparkSession)
    summary = map_texts(
        summarise_texts,
        F.col("text"),
        "struct<size: long, digest: binary, probes: array<long>>",
    )
    summarised = texts.select(
        ROW_KEY,
        summary.alias("summary"),
        F.monotonically_increasing_id().alias("row_no"),
    )
    summarised = scratch.save(
        summarised.select(ROW_KEY, f"{ROW_KEY}.id", "row_no", "summary.*")
    )
    aggregates = (
        F.min("row_no").alias("first_row"),
        F.min("id").alias("least_id"),
        F.count("*").alias("copies"),
    )
    duplicates = (
        summarised.filter("size > 0")
        .groupBy("digest")
        .agg(*aggregates)
        .filter("copies > 1")
    )
    rows = scratch_table(
        join_skew_aware(
            summarised.drop("probes"), duplicates, ["digest"], "left", salt="row_no"
        ).selectExpr(
            ROW_KEY,
            "id",
            "size",
            "row_no",
            "coalesce(first_row, row_no) AS set_no",
            "coalesce(least_id, id) AS representative_id",
        )
    )

    distinct = summarised.join(
        broadcast_if_small(rows.filter("row_no <> set_no").select("row_no")),
        "row_no",
        "anti",
    )
    probes = distinct.select("row_no", F.explode("probes").alias("token"))
    token_counts = probes.groupBy("token").agg(
        F.count("*").alias("holders"), F.min("row_no").alias("row_no")
    )
    unshared_counts = (
        token_counts.filter("holders = 1")
        .groupBy("row_no")
        .agg(F.count("*").alias("lost"))
    )
    candidates = broadcast_if_small(
        rows.filter("row_no = set_no AND size > 0")
        .join(unshared_counts, "row_no", "left")
        .filter(config.may_link(F.expr("size - coalesce(lost, 0)")))
        .select(ROW_KEY, "set_no")
    )
    scratch.drop(summarised)
    return rows.drop(ROW_KEY), candidates


def _shared_tokens(texts: DataFrame, config: JaccardJoin) -> DataFrame:
    """Return the sets that have enough shared tokens to reach the threshold.

    Each row has the ``set_no``, its ``size``, the ``tokens`` that also occur in other sets, and the number of sets
    containing each of them (``holders``).
    """

    def tokenise(batch: pa.Array) -> pa.Array:
        return arrays.list_array(*shingle_sets(batch, config.shingle_words))

    scratch = ScratchTables(texts.sparkSession)
    tokenised = texts.select(
        "set_no", map_texts(tokenise, F.col("text"), "array<long>").alias("tokens")
    )
    full_sets = scratch.save(
        tokenised.dropDuplicates(["set_no"]).withColumn(
            "size", F.size("tokens").cast("long")
        )
    )
    occurrences = full_sets.select("set_no", "size", F.explode("tokens").alias("token"))
    shared = scratch.save(
        occurrences.groupBy("token")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    sets = scratch_table(
        join_salted(occurrences, shared, ["token"], "inner", salt="set_no")
        .groupBy("set_no", "size")
        .agg(F.collect_list(F.struct("token", "holders")).alias("shared"))
        .filter(config.may_link(F.size("shared")))
        .selectExpr(
            "set_no", "size", "shared.token AS tokens", "shared.holders AS holders"
        )
    )
    scratch.drop(full_sets, shared)
    return sets
