"""A BM25 inverted index with block-max WAND search, vectorized across queries.

Posting lists are split into blocks at the same entry ids for every term, and each block stores its maximum
impact. A search sums these maxima to prune blocks in which no entry can reach the threshold, then runs
WAND pivoting within the remaining blocks. The threshold is fixed, so every entry that reaches it is returned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np

from barriolens.llm.arrays import (
    equal_run_offsets,
    concat_ranges,
    reduce_runs,
    run_indices,
    segmented_cumsum,
    slices_by_weight,
)

# Standard BM25 parameters for term frequency saturation and length normalization.
K1 = 1.2
B = 0.75

# Score of a query that matches every term of an entry. Impacts are quantized to integers to keep bounds exact.
FULL_SCORE = 1 << 24

BLOCK_ENTRIES = 4

# Block upper bounds assume that an entry's most frequent terms match, up to this fraction of the threshold.
# The longest posting lists are therefore read only within blocks that survive pruning on the other terms.
GRANTED_SHARE = 0.5

# Number of block maxima a search reads per batch.
BOUNDS_AT_ONCE = 1 << 15

Hits = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Bm25Index:
    """Inverted index whose ``postings`` hold ``term * stride + entry`` in ascending order, followed by a sentinel.

    ``impacts``, ``ceilings`` and ``leading`` are parallel to ``postings``. ``ceilings`` is the maximum impact in a
    posting's block, and ``leading`` is the sum of its impact and those of its entry's more frequent terms.
    """

    stride: int
    postings: np.ndarray
    impacts: np.ndarray
    ceilings: np.ndarray
    leading: np.ndarray
    terms: int
    _block_lists: dict[int, tuple[np.ndarray, ...]] = field(default_factory=dict)

    @classmethod
    def build(
        cls,
        terms: np.ndarray,
        lengths: np.ndarray,
        idf: np.ndarray,
        mean_length: float,
        boost: np.ndarray | int = 1,
    ) -> Bm25Index:
        """Build an index from the entries' concatenated ``terms`` and ``lengths``. Give frequent terms the lowest ids.

        Each entry's BM25 weights are normalized to sum to ``FULL_SCORE``, so one threshold works for any length.
        A ``boost`` below 1 scales an entry's score down, so more of its terms must match.
        """
        num_blocks = len(lengths) // BLOCK_ENTRIES + 1
        stride = num_blocks * BLOCK_ENTRIES
        postings, tf = np.unique(
            terms.astype(np.int64) * stride + run_indices(lengths), return_counts=True
        )
        term, entry = np.divmod(postings, stride)
        weights = (
            idf[term]
            * tf
            * (K1 + 1)
            / (tf + K1 * (1 - B + B * lengths[entry] / mean_length))
        )
        impacts = np.ceil(
            FULL_SCORE * weights / (np.bincount(entry, weights) / boost)[entry]
        ).astype(np.int64)

        block_offsets = equal_run_offsets(postings // BLOCK_ENTRIES)
        maxima = reduce_runs(impacts, block_offsets, np.int64, np.maximum)
        by_entry = np.argsort(entry, kind="stable")
        cumulative_impacts = np.zeros_like(impacts)
        cumulative_impacts[by_entry] = segmented_cumsum(
            impacts[by_entry], equal_run_offsets(entry[by_entry])
        )
        postings = np.append(postings, np.iinfo(np.int64).max)
        return cls(
            stride,
            postings,
            impacts,
            np.repeat(maxima, np.diff(block_offsets)),
            cumulative_impacts,
            len(idf),
        )

    def search(
        self, terms: np.ndarray, offsets: np.ndarray, min_score: float
    ) -> Iterator[Hits]:
        """Yield (query, entry, score) arrays for all pairs that score at least ``min_score``.

        Each run of ``terms`` is one query, with distinct terms in ascending order. Scores range from 0 to 1.
        """
        threshold = max(1, int(min_score * FULL_SCORE))
        for query, block in self._live_blocks(terms, offsets, threshold):
            lengths = offsets[query + 1] - offsets[query]
            cursor_terms = terms[concat_ranges(offsets[query], lengths)]
            for scan_ids, entry, score in self._wand(
                run_indices(lengths), cursor_terms, block, threshold
            ):
                yield query[scan_ids], entry, np.minimum(score / FULL_SCORE, 1)

    def _block_maxima(self, assumed_score: int) -> tuple[np.ndarray, ...]:
        """Return each term's blocks, their maxima and the term offsets, excluding postings assumed to match."""
        if assumed_score not in self._block_lists:
            is_essential = self.leading > assumed_score
            block_keys = self.postings[:-1][is_essential] // BLOCK_ENTRIES
            block_offsets = equal_run_offsets(block_keys)
            terms, blocks = np.divmod(
                block_keys[block_offsets[:-1]], self.stride // BLOCK_ENTRIES
            )
            maxima = reduce_runs(
                self.impacts[is_essential], block_offsets, np.float64, np.maximum
            )
            self._block_lists[assumed_score] = (
                blocks,
                maxima,
                np.searchsorted(terms, np.arange(self.terms + 1)),
            )
        return self._block_lists[assumed_score]

    def _live_blocks(
        self, terms: np.ndarray, offsets: np.ndarray, threshold: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the (query, block) pairs whose upper bound reaches the threshold. Unmatched blocks are never read."""
        assumed_score = int(GRANTED_SHARE * threshold)
        num_blocks = self.stride // BLOCK_ENTRIES
        blocks, maxima, term_offsets = self._block_maxima(assumed_score)
        base_keys = run_indices(np.diff(offsets)) * num_blocks
        starts = term_offsets[terms]
        lengths = term_offsets[terms + 1] - term_offsets[terms]
        for query_slice in slices_by_weight(
            reduce_runs(lengths, offsets, np.int64), BOUNDS_AT_ONCE
        ):
            term_slice = slice(offsets[query_slice.start], offsets[query_slice.stop])
            indices = concat_ranges(starts[term_slice], lengths[term_slice])
            keys = (
                np.repeat(base_keys[term_slice], lengths[term_slice]) + blocks[indices]
            )
            # Hash collisions can only overestimate a bound. The few keys that pass are then summed exactly.
            buckets = keys & 8 * BOUNDS_AT_ONCE - 1
            bounds = maxima[indices]
            is_candidate = (
                np.bincount(buckets, bounds)[buckets] >= threshold - assumed_score
            )
            keys, key_indices = np.unique(keys[is_candidate], return_inverse=True)
            yield np.divmod(
                keys[
                    np.bincount(key_indices, bounds[is_candidate])
                    >= threshold - assumed_score
                ],
                num_blocks,
            )

    def _wand(
        self,
        scan_ids: np.ndarray,
        terms: np.ndarray,
        blocks: np.ndarray,
        threshold: int,
    ) -> Iterator[Hits]:
        """Run a WAND scan over each of the ``blocks``, with one cursor per query term.

        With a scan's cursors sorted by entry, the pivot is the first entry at which the sum of their block
        maxima reaches the threshold. No earlier entry can qualify, so lagging cursors skip ahead to it.
        """
        base_keys = (
            terms.astype(np.int64) * self.stride + blocks[scan_ids] * BLOCK_ENTRIES
        )
        cursor = np.searchsorted(self.postings, base_keys)
        while len(scan_ids):
            entry = self.postings[cursor] - base_keys
            in_block = np.flatnonzero(entry < BLOCK_ENTRIES)
            order = in_block[
                np.argsort(
                    scan_ids[in_block] * BLOCK_ENTRIES + entry[in_block], kind="stable"
                )
            ]
            scan_ids = scan_ids[order]
            base_keys = base_keys[order]
            cursor = cursor[order]
            entry = entry[order]

            reaches_threshold = (
                segmented_cumsum(self.ceilings[cursor], equal_run_offsets(scan_ids))
                >= threshold
            )
            pivots = np.full(len(blocks), BLOCK_ENTRIES)
            np.minimum.at(pivots, scan_ids[reaches_threshold], entry[reaches_threshold])
            has_pivot = pivots[scan_ids] < BLOCK_ENTRIES
            scan_ids = scan_ids[has_pivot]
            base_keys = base_keys[has_pivot]
            cursor = cursor[has_pivot]

            pivot_keys = base_keys + pivots[scan_ids]
            is_behind = self.postings[cursor] < pivot_keys
            cursor[is_behind] = np.searchsorted(self.postings, pivot_keys[is_behind])
            on_pivot = self.postings[cursor] == pivot_keys
            scores = np.bincount(
                scan_ids[on_pivot], self.impacts[cursor[on_pivot]], len(blocks)
            )
            hits = np.flatnonzero(scores >= threshold)
            yield hits, blocks[hits] * BLOCK_ENTRIES + pivots[hits], scores[hits]
            cursor += on_pivot
