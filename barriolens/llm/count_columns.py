"""Run-length encoded term count vectors: the per-block computations of the divergence audit.

A count column holds one count per term. It is stored as run values (``counts``) and run end offsets (``ends``).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barriolens.llm import arrays

BLOCK_KEY = ("first_group", "last_group", "block")

# The row with a null group_no holds the language totals and lists the block's terms in encoded order.
COLUMN_SCHEMA = (
    "first_group long, last_group long, block long, group_no long, "
    "ends array<long>, counts array<long>, block_mass long, terms array<binary>"
)

# Shares (smoothed relative frequencies) are fixed-point integers, in parts per billion.
SHARE_SCALE = 10**9

# Terms are sorted by their counts in this many groups (those with the most terms), then by a hash of all their counts.
SORTED_GROUPS = 16

# Number of run intersections that a comparison holds in memory at a time.
RUNS_PER_BATCH = 1 << 16

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def encode_block(block: pa.Table, min_documents: int) -> pa.Table:
    """Encode ``(group_no, term, count, docs)`` rows as count columns, dropping terms below ``min_documents``."""
    key = {name: block[name][0].as_py() for name in BLOCK_KEY}
    group_ids = range(key["first_group"], key["last_group"] + 1)
    encoded = block["term"].combine_chunks().dictionary_encode()
    term_ids = encoded.indices.to_numpy()
    is_frequent = np.bincount(term_ids, block["docs"].to_numpy()) >= min_documents
    filtered = block.filter(is_frequent[term_ids])
    num_terms = int(is_frequent.sum())
    term_ids = (np.cumsum(is_frequent) - 1)[term_ids[is_frequent[term_ids]]]
    groups = filtered["group_no"].to_numpy() - group_ids.start
    counts = filtered["count"].to_numpy()

    order = _clustering_order(groups, term_ids, counts, num_terms)
    totals = np.zeros(num_terms, np.int64)
    np.add.at(totals, term_ids, counts)
    ends, counts, offsets = _run_length_encode(
        np.append(
            groups * num_terms + np.argsort(order)[term_ids],
            len(group_ids) * num_terms + np.arange(num_terms),
        ),
        np.append(counts, totals[order]),
        len(group_ids) + 1,
        num_terms,
    )
    lengths = np.diff(ends, prepend=0)
    terms = encoded.dictionary.filter(is_frequent).take(order)
    return pa.table(
        {
            **{name: np.full(len(group_ids) + 1, value) for name, value in key.items()},
            "group_no": [*group_ids, None],
            "ends": arrays.list_array(
                ends - arrays.run_indices(np.diff(offsets)) * num_terms, offsets
            ),
            "counts": arrays.list_array(counts, offsets),
            "block_mass": arrays.reduce_runs((counts + 1) * lengths, offsets, np.int64),
            "terms": arrays.list_array(
                terms, np.append(np.zeros(len(group_ids) + 1, int), num_terms)
            ),
        }
    )


def compare_tile(tile: pa.Table) -> pa.Table:
    """Compute the divergence, in both directions, between each column in panel ``low`` and later ones in ``high``."""
    tile = tile.sort_by("group_no")
    group_ids = tile["group_no"].to_numpy()
    panels = tile["panel"].to_numpy()
    ends, shares, offsets = _compute_shares(tile)
    high_start = np.searchsorted(panels, tile["high"][0].as_py())
    results = [np.zeros((3, 0), np.int64)]
    for left_idx in np.flatnonzero(panels[:-1] == tile["low"][0].as_py()):
        start = max(left_idx + 1, high_start)
        runs = slice(offsets[left_idx], offsets[left_idx + 1])
        for batch in arrays.slices_by_weight(
            np.diff(offsets[start:]) + len(ends[runs]), RUNS_PER_BATCH
        ):
            right_ids = group_ids[start:][batch]
            bounds = offsets[start + batch.start : start + batch.stop + 1]
            left_runs, right_runs, lengths, splits = _intersect_runs(
                ends[runs], ends, bounds
            )
            p = shares[runs][left_runs]
            q = shares[right_runs]
            left_ids = np.full(len(right_ids), group_ids[left_idx])
            results.append(
                [
                    left_ids,
                    right_ids,
                    arrays.reduce_runs(
                        _chi_square_contribution(p, q) * lengths, splits, np.int64
                    ),
                ]
            )
            results.append(
                [
                    right_ids,
                    left_ids,
                    arrays.reduce_runs(
                        _chi_square_contribution(q, p) * lengths, splits, np.int64
                    ),
                ]
            )
    return pa.table(dict(zip(("group_no", "other_no", "value"), np.hstack(results))))


def overrepresented_terms(panel: pa.Table, limit: int) -> pa.Table:
    """Return each group's ``limit`` most overrepresented terms relative to its language, among those it uses."""
    panel = panel.sort_by("group_no")
    terms = panel["terms"][-1].values.view(pa.string())
    lexical_ranks = pc.rank(terms).to_numpy()
    (ends, shares, offsets), counts = (
        _compute_shares(panel),
        arrays.flatten_lists(panel["counts"])[0],
    )
    results = []
    for group_idx, group_id in enumerate(panel["group_no"][:-1].to_pylist()):
        runs = slice(offsets[group_idx], offsets[group_idx + 1])
        group_runs, language_runs, lengths, _ = _intersect_runs(
            ends[runs], ends, offsets[-2:]
        )
        p = shares[runs][group_runs]
        q = shares[language_runs]
        is_above = (counts[runs][group_runs] > 0) & (p > q)
        positions = arrays.concat_ranges(
            arrays.lengths_to_offsets(lengths)[:-1][is_above], lengths[is_above]
        )
        scores = np.repeat(_chi_square_contribution(p, q)[is_above], lengths[is_above])
        top_indices = np.lexsort((lexical_ranks[positions], -scores))[:limit]
        results.append(
            [
                np.full(len(top_indices), group_id),
                terms.take(positions[top_indices]),
                scores[top_indices],
            ]
        )
    return pa.concat_tables(
        pa.table(columns, ["group_no", "item", "value"]) for columns in results
    )


def _chi_square_contribution(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _clustering_order(
    groups: np.ndarray, term_ids: np.ndarray, counts: np.ndarray, num_terms: int
) -> np.ndarray:
    """Return a sort order in which terms with the same counts in all groups are adjacent."""
    hashes = (counts << 24 ^ groups).astype(np.uint64) * _HASH_MULTIPLIER
    sort_keys = np.zeros((1 + SORTED_GROUPS, num_terms), np.uint64)
    np.add.at(sort_keys[0], term_ids, (hashes ^ hashes >> 32) * _HASH_MULTIPLIER)
    group_ranks = np.argsort(np.argsort(-np.bincount(groups), kind="stable"))[groups]
    is_top_group = group_ranks < SORTED_GROUPS
    sort_keys[SORTED_GROUPS - group_ranks[is_top_group], term_ids[is_top_group]] = (
        counts[is_top_group]
    )
    return np.lexsort(sort_keys)


def _run_length_encode(
    cells: np.ndarray, counts: np.ndarray, num_columns: int, num_terms: int
) -> tuple[np.ndarray, ...]:
    """Encode concatenated sparse columns that are zero outside ``cells`` as run ends, counts and column offsets."""
    order = np.argsort(cells)
    cells = np.append(cells[order], num_columns * num_terms)
    counts = np.append(counts[order], 0)
    column_starts = np.arange(num_columns + 1) * num_terms
    boundaries = np.sort(np.concatenate([column_starts, cells, cells[:-1] + 1]))
    starts = boundaries[arrays.equal_run_offsets(boundaries)[:-2]]
    next_cell = np.searchsorted(cells, starts)
    values = np.where(cells[next_cell] == starts, counts[next_cell], 0)
    is_run_start = (np.diff(values, prepend=0) != 0) | (starts % max(num_terms, 1) == 0)
    starts = starts[is_run_start]
    return (
        np.append(starts, num_columns * num_terms)[1:],
        values[is_run_start],
        np.searchsorted(starts, column_starts),
    )


def _compute_shares(columns: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return run ends, run shares and column offsets. Products use Python integers to avoid overflow."""
    (ends, offsets), (counts, _) = arrays.flatten_lists(
        columns["ends"]
    ), arrays.flatten_lists(columns["counts"])
    shares = np.zeros(len(counts), np.int64)
    for start, stop, mass in zip(offsets, offsets[1:], columns["mass"].to_pylist()):
        uniques, inverse = np.unique(counts[start:stop], return_inverse=True)
        shares[start:stop] = np.array(
            [1 + SHARE_SCALE * (count + 1) // mass for count in uniques.tolist()]
        )[inverse]
    return ends, shares, offsets


def _intersect_runs(
    left_ends: np.ndarray, ends: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Intersect the left column's runs with those of each right column, delimited by ``bounds`` in ``ends``.

    Return each segment's left run index, right run index and length, plus the segment offsets of the right columns.
    """
    bases = np.arange(len(bounds)) * left_ends[-1:].sum()
    shifted_left = (bases[:-1, None] + left_ends).ravel()
    shifted_right = ends[bounds[0] : bounds[-1]] + np.repeat(
        bases[:-1], np.diff(bounds)
    )
    # The lowest bit tags each run end with its side, so counting the ends before a segment gives its run indices.
    merged = np.sort(np.concatenate([shifted_left << 1, shifted_right << 1 | 1]))
    first_indices = arrays.equal_run_offsets(merged >> 1)[:-1]
    right_runs = arrays.lengths_to_offsets(merged & 1)[first_indices]
    segment_ends = merged[first_indices] >> 1
    left_runs = (first_indices - right_runs) % max(len(left_ends), 1)
    splits = np.searchsorted(segment_ends, bases, "right")
    return left_runs, bounds[0] + right_runs, np.diff(segment_ends, prepend=0), splits
