"""Vectorized helpers for processing batches of texts as flat arrays inside Spark tasks.

Offsets divide a flat array into *runs*: run ``i`` is the half-open range ``[offsets[i], offsets[i + 1])``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")

# Bytes of text a task processes at a time. The intermediate arrays use tens of times as much memory.
CHUNK_BYTES = 1 << 20


def _build_translation_table(is_word_byte: Callable[[bytes], bool]) -> bytes:
    """Build a ``bytes.translate`` table that maps every ASCII word separator to a space."""
    return bytes(
        code if code > 0x7F or is_word_byte(bytes([code])) else SPACE
        for code in range(256)
    )


# Alphabets that define the word characters. Call ``.lower()`` on one to make it lowercase A-Z as well.
NON_WHITESPACE = _build_translation_table(lambda byte: not byte.isspace())
LETTERS_AND_DIGITS = _build_translation_table(bytes.isalnum)
LETTERS = _build_translation_table(bytes.isalpha)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def equal_run_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal keys."""
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_boundary)


def run_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def reduce_runs(
    values: np.ndarray, offsets: np.ndarray, dtype: type, operation: np.ufunc = np.add
) -> np.ndarray:
    """Reduce each run with ``operation`` (sum by default). Empty runs reduce to 0."""
    is_nonempty = offsets[:-1] < offsets[1:]
    results = np.zeros(len(is_nonempty), dtype)
    results[is_nonempty] = operation.reduceat(
        values, offsets[:-1][is_nonempty], dtype=dtype
    )
    return results


def segmented_cumsum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of integer values within each run."""
    totals = lengths_to_offsets(values)
    return totals[1:] - np.repeat(totals[offsets[:-1]], np.diff(offsets))


def remaining_in_run(offsets: np.ndarray) -> np.ndarray:
    """Return the number of elements that follow each element in its run."""
    return np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1]) - 1


def union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the pairs into the union-find forest ``roots`` and return the smallest index in each element's component."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots


def slices_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Split a sequence into slices whose total weight, excluding the first element, is below ``limit``."""
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(weights, dtype=np.int64) // limit)) + 1
    )
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *split_points.tolist(), len(weights)])
    ]


def chunk_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Split a batch into slices of whole texts to bound memory usage."""
    return slices_by_weight(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def flatten_bytes(
    texts: pa.Array, alphabet: bytes | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes, translated by ``alphabet``, and the text offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    text_bytes = bytearray(memoryview(data or b"")[offsets[0] : offsets[-1]])
    return (
        np.frombuffer(
            text_bytes.translate(alphabet) if alphabet else text_bytes, np.uint8
        ),
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one value per run of bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data, np.uint8)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def pack_int_runs(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack runs of 32-bit integers into binary values, which Spark copies in bulk rather than element by element."""
    return binary_array(values.astype("<i4", copy=False).view(np.uint8), 4 * offsets)


def unpack_int_runs(runs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the output of ``pack_int_runs`` into values and offsets."""
    data, offsets = flatten_bytes(runs)
    return data.view("<i4"), offsets // 4


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the list offsets. Null lists are treated as empty."""
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.record_batch(fields).to_struct_array()


def positions_in(values: pa.Array, known: pa.Array) -> np.ndarray:
    """Return the index of each value in ``known``, or -1 if it is missing."""
    return pc.index_in(values, known).fill_null(-1).to_numpy()


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts: words stored as binary values, with one run per text."""

    values: pa.Array
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


def split_words(texts: pa.Array, alphabet: bytes) -> Words:
    data, offsets = flatten_bytes(texts, alphabet)
    in_word = data != SPACE
    after_boundary = np.concatenate([[True], ~in_word])
    after_boundary[offsets] = True
    is_word_start = in_word & after_boundary[:-1]
    word_bytes = data[in_word]
    word_offsets = np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
    return Words(
        binary_array(word_bytes, word_offsets),
        np.searchsorted(np.flatnonzero(is_word_start), offsets),
    )
