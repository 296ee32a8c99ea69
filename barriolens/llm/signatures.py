"""Prefix-filter signatures for set similarity joins: single rare tokens, and combinations of frequent tokens.

Implements the partitioned k-wise scheme of Wang et al. (2016). Tokens are assigned to classes by document frequency,
and a class-k signature is k tokens from one hash bucket of that class. Under a global token order with rare classes
first, two similar sets have a first common signature. Every token before it, except for k - 1 per bucket, is excluded
from their overlap. A set's prefix therefore extends until too many tokens are excluded for any match to reach the
threshold, and a posting is emitted for each signature in that prefix.

The bucket count scales with set size, which keeps buckets small and the number of signatures linear in the set size.
Sizes are therefore grouped into tiers, and a set emits postings in every tier that could contain a larger match.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa

from barriolens.llm import arrays

# A posting's ``max_partner`` is the size of the largest set it can match if this is their first common signature.
POSTING_SCHEMA = (
    "signature long, set_no long, size long, max_partner long, typicality float"
)

# Minimum set size of each tier, with two tiers per doubling in size.
TIER_LOWER_BOUNDS = np.unique(np.ceil(np.sqrt(2.0 ** np.arange(64))).astype(np.int64))

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def prefix_postings(
    sets: pa.RecordBatch, threshold: Fraction, class_limits: Sequence[int]
) -> pa.RecordBatch:
    """Build the prefix signature postings for a batch of token sets.

    Each set has a ``set_no``, a ``size``, the ``tokens`` it shares with other sets, and their document frequencies
    (``holders``). Tokens unique to one set sort first. They never contribute to an overlap and emit no postings.
    """
    tokens, offsets = arrays.flatten_lists(sets["tokens"])
    doc_freqs = arrays.flatten_lists(sets["holders"])[0]
    sizes = sets["size"].to_numpy()
    shared_counts = np.diff(offsets)
    numerator, denominator = threshold.as_integer_ratio()

    # Expand each set into one run of tokens per tier.
    min_tier, max_tier = (
        np.searchsorted(TIER_LOWER_BOUNDS, size, "right") - 1
        for size in (sizes, sizes * denominator // numerator)
    )
    run_to_set = arrays.run_indices(max_tier - min_tier + 1)
    tiers = arrays.concat_ranges(min_tier, max_tier - min_tier + 1)
    token_idx = arrays.concat_ranges(offsets[run_to_set], shared_counts[run_to_set])
    run_idx = arrays.run_indices(shared_counts[run_to_set])
    tokens = tokens[token_idx].view(np.uint64)
    doc_freqs = doc_freqs[token_idx]
    set_idx = run_to_set[run_idx]

    # A class-k bucket can hold k - 1 common tokens without forming a signature. The total slack is less than the
    # minimum overlap, so by the pigeonhole principle two matching sets share a signature in some bucket.
    slack = max(1, sum(range(len(class_limits) + 1)))
    bucket_counts = (
        (-(-TIER_LOWER_BOUNDS[tiers] * numerator // denominator) - 1) // slack
    )[run_idx]
    widths = np.where(
        bucket_counts > 0, 1 + np.searchsorted(class_limits, doc_freqs), 1
    )
    bucket_ids = np.where(
        widths > 1, (tokens >> 8).astype(np.int64) % np.maximum(bucket_counts, 1), 0
    )
    bucket_ids = (run_idx * (len(class_limits) + 2) + widths) << 32 | bucket_ids
    order = np.lexsort((tokens, doc_freqs, bucket_ids))
    tokens, widths = tokens[order], widths[order]

    rank_in_bucket = arrays.concat_ranges(
        0, np.diff(arrays.equal_run_offsets(bucket_ids[order]))
    )
    ends_signature = rank_in_bucket >= widths - 1
    num_excluded = (
        (sizes - shared_counts)[set_idx]
        + arrays.segmented_cumsum(
            ends_signature, arrays.lengths_to_offsets(shared_counts[run_to_set])
        )
        - ends_signature
    )
    max_overlap = sizes[set_idx] - num_excluded
    last_idx = np.flatnonzero(
        ends_signature & (max_overlap * denominator >= sizes[set_idx] * numerator)
    )
    last_idx, signatures = _hash_combinations(
        tokens,
        rank_in_bucket,
        widths,
        last_idx,
        tiers[run_idx[last_idx]].astype(np.uint64),
    )

    typicality = (
        arrays.reduce_runs(
            arrays.flatten_lists(sets["holders"])[0], offsets, np.float64
        )
        / sizes
    ).astype("f")
    return pa.record_batch(
        {
            "signature": signatures.view(np.int64),
            "set_no": sets["set_no"].take(set_idx[last_idx]),
            "size": sizes[set_idx[last_idx]],
            "max_partner": max_overlap[last_idx]
            * (numerator + denominator)
            // numerator
            - sizes[set_idx[last_idx]],
            "typicality": typicality[set_idx[last_idx]],
        }
    )


def _hash_combinations(
    tokens: np.ndarray,
    rank_in_bucket: np.ndarray,
    widths: np.ndarray,
    last_idx: np.ndarray,
    seeds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Hash every combination of a token at ``last_idx`` with earlier tokens in its bucket.

    Returns the last token's index and the hash for each combination.
    """
    first_idx, hashes = last_idx, seeds * _HASH_MULTIPLIER + tokens[last_idx]
    for num_chosen in range(1, widths.max(initial=1)):
        is_incomplete = widths[last_idx] > num_chosen
        num_choices = np.where(is_incomplete, rank_in_bucket[first_idx], 1)
        last_idx, first_idx, hashes, is_incomplete = (
            np.repeat(values, num_choices)
            for values in (last_idx, first_idx, hashes, is_incomplete)
        )
        first_idx = first_idx - is_incomplete * (
            arrays.concat_ranges(0, num_choices) + 1
        )
        hashes = np.where(
            is_incomplete, hashes * _HASH_MULTIPLIER + tokens[first_idx], hashes
        )
    return last_idx, hashes
