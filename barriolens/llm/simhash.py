"""Near-duplicate detection by SimHash, with an inverted index on the fingerprints' bytes and a count filter.

Fingerprints within Hamming distance ``d`` share at least ``8 - d`` of their eight bytes. The index maps each
(position, byte) to a posting list of distinct fingerprints. Pairs that co-occur in at least ``8 - d`` posting
lists become candidates, and their exact distance is then verified.

Counting is partitioned by the first posting list that a pair shares. A list that is too long for one task is
replaced by its intersections with the lists of later positions, which introduces no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from barriolens.llm.arrays import (
    remaining_in_run,
    lengths_to_offsets,
    equal_run_offsets,
    concat_ranges,
    run_indices,
    slices_by_weight,
    union_roots,
)
from barriolens.llm.frames import ROW_KEY, map_texts, row_key, unused_name
from barriolens.operators.graphs import connected_components
from barriolens.operators.joins import join_skew_aware
from barriolens.runtime import checkpoint_and_measure, scratch_table

POSITIONS = 8
HASH_SEED = 42

# These limits bound per-task memory and do not affect the result.
SHINGLES_PER_BATCH = 1 << 16
PAIRS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class SimHash:
    """Settings for SimHash near-duplicate detection.

    Shingles have ``shingle_words`` words, and fingerprints match within a Hamming distance of ``max_distance``.
    Posting lists longer than ``list_length`` are split before being sent to a task.
    """

    shingle_words: int = 4
    max_distance: int = 4
    list_length: int = 2048
    id_column: str = "doc_id"
    text_column: str = "text"

    def __post_init__(self):
        if not 0 <= self.max_distance < POSITIONS:
            raise ValueError(
                f"Fingerprints are sure to share a byte only at distances from 0 to {POSITIONS - 1}."
            )
        if self.shingle_words < 1 or self.list_length < 2:
            raise ValueError(
                "A shingle needs a word, and a posting list room for a pair."
            )

    @property
    def key(self) -> Column:
        return row_key(self.id_column, self.text_column)


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute a text's 64-bit SimHash as a long. A bit is set if over half of the shingle hashes have it set.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle is treated as a single
    shingle, and null or blank text has fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return pa.array(
            [_fingerprint(text.lower().split(), shingle_words) for text in encoded],
            pa.int64(),
        )

    return map_texts(fingerprint_batch, text, "long")


def _fingerprint(words: list[bytes], shingle_words: int) -> int:
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def near_duplicate_groups(docs: DataFrame, settings: SimHash = SimHash()) -> DataFrame:
    """Group documents into connected components of near-duplicate fingerprints.

    Returns one row per input row: ``row_key``, the ID, ``fingerprint``, ``component_id`` (the group's minimum ID),
    ``component_size`` in rows, and ``is_kept``, which flags the document with that ID.

    Texts are not truncated. Null and blank texts have fingerprint 0 and match like any other. A row with a null
    ID also matches, but is kept as the group's representative only if the group has no other ID. Ties between
    different texts with the minimum ID are broken by hash, and duplicate rows get the same result. Other columns
    are ignored, and empty input returns no rows.
    """
    fingerprint_col = fingerprint(
        F.col(settings.text_column), settings.shingle_words
    ).alias("fingerprint")
    fingerprints = scratch_table(docs.select(settings.key, fingerprint_col))
    edges = find_near_duplicate_edges(
        scratch_table(fingerprints.select("fingerprint").distinct()), settings
    )
    roots = connected_components(edges).toDF("fingerprint", "root")
    with_roots = join_skew_aware(
        fingerprints, roots, ["fingerprint"], "left", salt=ROW_KEY
    )
    with_roots = scratch_table(
        with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    groups = with_roots.groupBy("root").agg(
        F.min_by(ROW_KEY, F.struct(F.isnull(f"{ROW_KEY}.id"), ROW_KEY)).alias("first"),
        F.count("*").alias("members"),
    )
    representative_key = F.coalesce("first", ROW_KEY)
    return join_skew_aware(
        with_roots, groups.filter("members > 1"), ["root"], "left", salt=ROW_KEY
    ).select(
        ROW_KEY,
        F.col(ROW_KEY)["id"].alias(settings.id_column),
        "fingerprint",
        representative_key["id"].alias("component_id"),
        F.coalesce("members", F.lit(1)).alias("component_size"),
        (representative_key == F.col(ROW_KEY)).alias("is_kept"),
    )


def drop_near_duplicates(docs: DataFrame, settings: SimHash = SimHash()) -> DataFrame:
    """Keep exactly one row per near-duplicate group, with all its columns, even if it has exact duplicates."""
    key_col = unused_name(docs, "_key")
    kept_keys = (
        near_duplicate_groups(docs, settings)
        .filter("is_kept")
        .select(F.col(ROW_KEY).alias(key_col))
    )
    return (
        docs.withColumn(key_col, settings.key)
        .dropDuplicates([key_col])
        .join(kept_keys.distinct(), key_col, "left_semi")
        .drop(key_col)
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, settings: SimHash = SimHash()
) -> DataFrame:
    """Return edges ``(a, b)`` between distinct fingerprints, with the same components as all near-duplicate pairs.

    Each task emits only a spanning forest of the pairs it finds, so dense groups produce few edges.
    """
    grouped_postings = _build_posting_lists(fingerprints, settings).groupBy(
        "mask", "bytes", "position", "tile"
    )
    posting_lists = grouped_postings.agg(
        F.collect_list("fingerprint").alias("members")
    ).filter("size(members) > 1")
    candidate_lists = posting_lists.selectExpr(
        "members", "position", "bit_count(mask) div 8 AS shared"
    )
    return candidate_lists.mapInArrow(
        partial(_find_close_pairs, max_distance=settings.max_distance), "a long, b long"
    )


def _build_posting_lists(fingerprints: DataFrame, settings: SimHash) -> DataFrame:
    """Build posting lists of bounded length such that every near-duplicate pair co-occurs in at least one.

    A list holds the fingerprints that equal ``bytes`` under ``mask``, whose last byte is at ``position``.
    The n-th byte (zero-based) shared by a near-duplicate pair is at position ``max_distance + n`` or earlier.
    """
    columns = ("fingerprint", "mask", "bytes", "position")
    to_split = fingerprints.selectExpr("fingerprint", "0L AS mask", "-1 AS position")
    completed = []
    for max_position in range(settings.max_distance, POSITIONS):
        postings = (
            to_split.selectExpr(
                "fingerprint",
                "mask",
                f"explode(sequence(position + 1, {max_position})) AS position",
            )
            .withColumn("mask", F.expr("mask | shiftleft(255L, 8 * position)"))
            .withColumn("bytes", F.expr("fingerprint & mask"))
        )
        oversized_lists = (
            postings.groupBy("mask", "bytes")
            .count()
            .filter(F.col("count") > settings.list_length)
        )
        oversized_lists, metrics = checkpoint_and_measure(
            oversized_lists, scratch_table, lists=F.count("*")
        )
        if not metrics["lists"]:
            completed.append(postings.selectExpr(*columns, "0L AS tile"))
            break
        postings = scratch_table(
            join_skew_aware(
                postings, oversized_lists, ["mask", "bytes"], "left", salt="fingerprint"
            )
        )
        completed.append(
            postings.filter("count IS NULL").selectExpr(*columns, "0L AS tile")
        )
        to_split = postings.filter("count IS NOT NULL")
    else:
        completed.append(
            _split_into_tiles(to_split, settings.list_length).select(*columns, "tile")
        )
    return reduce(DataFrame.union, completed)


def _split_into_tiles(postings: DataFrame, max_list_length: int) -> DataFrame:
    """Split lists whose members already share enough bytes into hash blocks, with one tile per pair of blocks."""
    return (
        postings.withColumn("blocks", F.ceil(2 * F.col("count") / max_list_length))
        .selectExpr(
            "*",
            "pmod(xxhash64(fingerprint), blocks) AS own",
            "explode(sequence(0, blocks - 1)) AS other",
        )
        .filter("own <> other")
        .withColumn("tile", F.expr("least(own, other) * blocks + greatest(own, other)"))
    )


def _find_close_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        all_lengths = batch["members"].value_lengths().to_numpy().astype(np.int64)
        for chunk in slices_by_weight(all_lengths**2 // 2, PAIRS_PER_BATCH):
            posting_lists = batch[chunk]
            lengths = all_lengths[chunk]
            fingerprints = posting_lists["members"].flatten().to_numpy()
            position = np.repeat(posting_lists["position"].to_numpy(), lengths)
            bytes_needed = np.repeat(
                POSITIONS - max_distance - posting_lists["shared"].to_numpy(), lengths
            )
            roots = np.arange(len(fingerprints))
            for left, right in _filter_by_shared_bytes(
                fingerprints, lengths, position, bytes_needed
            ):
                is_match = (
                    np.bitwise_count(
                        (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
                    )
                    <= max_distance
                )
                roots = union_roots(roots, left[is_match], right[is_match])
            is_non_root = fingerprints != fingerprints[roots]
            yield pa.record_batch(
                {"a": fingerprints[is_non_root], "b": fingerprints[roots[is_non_root]]}
            )


def _filter_by_shared_bytes(
    fingerprints: np.ndarray,
    lengths: np.ndarray,
    last_position: np.ndarray,
    bytes_needed: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the index pairs within each list that share at least ``bytes_needed`` bytes after ``last_position``.

    If a list needs no further bytes, its own last byte is counted instead, which yields all of its pairs.
    """
    list_idx = run_indices(lengths)
    pair_offsets = lengths_to_offsets(remaining_in_run(lengths_to_offsets(lengths)))
    match_counts = np.zeros(pair_offsets[-1], np.uint8)
    required_matches = np.maximum(bytes_needed, 1)
    for position in range(POSITIONS):
        members = np.flatnonzero(
            np.where(
                bytes_needed > 0, position > last_position, position == last_position
            )
        )
        terms = list_idx[members] << 8 | fingerprints[members] >> 8 * position & 0xFF
        order = np.argsort(terms, kind="stable")
        postings = members[order]
        pair_counts = remaining_in_run(equal_run_offsets(terms[order]))
        left = np.repeat(postings, pair_counts)
        right = postings[concat_ranges(np.arange(len(postings)) + 1, pair_counts)]
        pair_idx = pair_offsets[left] + (right - left - 1)
        match_counts[pair_idx] += 1
        is_candidate = match_counts[pair_idx] == required_matches[left]
        yield left[is_candidate], right[is_candidate]
