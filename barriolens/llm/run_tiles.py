"""Split texts into tiles for one octave of periods, and find the run fragments in each tile.

A word *matches* under a period if it recurs that many words later. A run is a sufficiently long span of matches.
Boundaries are spaced closely enough that every such span contains one. At each boundary, a forward and a backward
Z-function give the extent of the matches for all periods in the octave (Main and Lorentz, 1984). A tile handles the
boundaries in its *core*, and includes a margin on each side with the context needed to evaluate them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from barriolens.llm import arrays

# Octave 0 covers all periods below this, since their tiles would be nearly identical.
FIRST_OCTAVE_END = 16

# Z-functions are computed only at boundaries where this many words match under some period.
PROBE_WORDS = 4

# A core is at least this many margins long, which bounds the overlap between tiles.
MARGINS_PER_CORE = 8

_NO_WORD = -1


class Octave:
    """The range of periods ``[low, high)`` and its tile layout."""

    def __init__(self, number: int, min_length: int, min_repeats: int, tile_words: int):
        self.number = number
        self._min_length = min_length
        self._min_repeats = min_repeats
        self.high = FIRST_OCTAVE_END << number
        self.low = self.high // 2 if number else 1
        self.shortest_run = max(min_length, min_repeats * self.low)

        required_matches = self.matches_needed(np.arange(self.low, self.high))
        self.probe = min(PROBE_WORDS, int(required_matches.min()))
        self.spacing = int(required_matches.min()) - self.probe + 1
        self.margin = int(required_matches.max())
        self.core_words = (
            -(-max(tile_words, MARGINS_PER_CORE * self.margin) // self.spacing)
            * self.spacing
        )

    def matches_needed(self, periods: np.ndarray) -> np.ndarray:
        return np.maximum(self._min_length, self._min_repeats * periods) - periods

    def origins(self, core_starts: np.ndarray) -> np.ndarray:
        """Return each tile's start position in its text, given the start position of its core."""
        return np.maximum(core_starts - self.margin, 0)


def cut_tiles(
    symbols: np.ndarray, offsets: np.ndarray, octave: Octave
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split texts long enough to contain a run into tiles; return each tile's text index, core start and symbols."""
    word_counts = np.diff(offsets)
    tile_counts = np.where(
        word_counts >= octave.shortest_run, -(-word_counts // octave.core_words), 0
    )
    text_indices = arrays.run_indices(tile_counts)
    core_starts = arrays.concat_ranges(0, tile_counts) * octave.core_words
    starts = offsets[text_indices] + octave.origins(core_starts)
    stops = offsets[text_indices] + np.minimum(
        core_starts + octave.core_words + octave.high + octave.margin,
        word_counts[text_indices],
    )
    tile_symbols = np.concatenate(
        [symbols[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())]
    )
    return (
        text_indices,
        core_starts,
        arrays.pack_int_runs(tile_symbols, arrays.lengths_to_offsets(stops - starts)),
    )


def solve_tiles(tiles: pa.Array, core_starts: np.ndarray, octave: Octave) -> np.ndarray:
    """Return one (tile index, period, start, stop) row per run fragment, with positions relative to the text."""
    symbols, offsets = arrays.unpack_int_runs(tiles)
    origins = octave.origins(core_starts)
    fragments = []
    last_fragments = {}
    for tile_index, boundary in _candidate_boundaries(
        symbols, offsets, core_starts - origins, octave
    ):
        tile = symbols[offsets[tile_index] : offsets[tile_index + 1]]
        origin = origins[tile_index]
        for period, start, stop in _matches_at_boundary(tile, boundary, octave):
            prev_fragment = last_fragments.get((tile_index, period))
            if prev_fragment and prev_fragment[-1] >= origin + start:
                prev_fragment[-1] = origin + stop
            else:
                fragments.append([tile_index, period, origin + start, origin + stop])
                last_fragments[tile_index, period] = fragments[-1]
    return np.array(fragments, np.int64).reshape(-1, 4)


def z_function(symbols: np.ndarray, num_shifts: int) -> np.ndarray:
    """Return the longest common prefix length of ``symbols`` and ``symbols[shift:]`` for 1 <= shift < num_shifts."""
    values = symbols.tolist()
    lengths = [0] * num_shifts
    size, left, right = len(values), 0, 0
    for shift in (np.flatnonzero(symbols[1:num_shifts] == symbols[0]) + 1).tolist():
        length = min(lengths[shift - left], right - shift) if shift < right else 0
        while shift + length < size and values[length] == values[shift + length]:
            length += 1
        lengths[shift] = length
        if shift + length > right:
            left, right = shift, shift + length
    return np.array(lengths)


def _candidate_boundaries(
    symbols: np.ndarray, offsets: np.ndarray, core_offsets: np.ndarray, octave: Octave
) -> Iterator[tuple[int, int]]:
    """Return (tile index, position in tile) for each boundary whose probe words match under some period."""
    boundary_counts = -(
        -np.minimum(np.diff(offsets) - core_offsets, octave.core_words)
        // octave.spacing
    )
    tile_indices = arrays.run_indices(boundary_counts)
    positions = (
        core_offsets[tile_indices]
        + arrays.concat_ranges(0, boundary_counts) * octave.spacing
    )
    flat_positions = offsets[tile_indices] + positions
    padded = np.pad(symbols, (0, octave.high + octave.probe), constant_values=_NO_WORD)
    lookahead = sliding_window_view(padded, octave.high - octave.low)[
        flat_positions + octave.low
    ]
    boundary_indices, period_offsets = np.nonzero(
        lookahead == padded[flat_positions, None]
    )
    left = flat_positions[boundary_indices]
    right = flat_positions[boundary_indices] + octave.low + period_offsets
    is_match = right + octave.probe <= offsets[tile_indices[boundary_indices] + 1]
    for probe_offset in range(1, octave.probe):
        is_match &= padded[left + probe_offset] == padded[right + probe_offset]
    candidates = np.unique(boundary_indices[is_match])
    return zip(tile_indices[candidates].tolist(), positions[candidates].tolist())


def _matches_at_boundary(
    tile: np.ndarray, boundary: int, octave: Octave
) -> list[list[int]]:
    """Return the period, start and stop of each span of matches around a boundary that is long enough for a run."""
    forward_z = z_function(
        tile[boundary : boundary + octave.high + octave.margin], octave.high
    )
    periods = octave.low + np.flatnonzero(forward_z[octave.low :] >= octave.probe)
    # Drop non-minimal periods, whose repeating unit is itself a repetition of a shorter one.
    min_periods = np.searchsorted(
        np.maximum.accumulate(forward_z + np.arange(octave.high)), periods
    )
    periods = periods[(min_periods == periods) | (periods % min_periods != 0)]
    if not len(periods):
        return []
    left = max(boundary - octave.margin, 0)
    right = boundary + periods[-1]
    reversed_symbols = np.concatenate(
        [tile[left:boundary][::-1], [_NO_WORD], tile[left:right][::-1]]
    )
    shifts = right - left + 1 - periods
    starts = boundary - z_function(reversed_symbols, shifts[0] + 1)[shifts]
    stops = boundary + forward_z[periods]
    return np.column_stack([periods, starts, stops])[
        stops - starts >= octave.matches_needed(periods)
    ].tolist()
