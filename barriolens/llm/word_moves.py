"""Distributed exchange clustering over a corpus vocabulary of any size.

The texts are scanned once, producing one row per text chunk (``piece``) and bucket of non-core words. In each sweep,
every bucket reassigns its words based on their neighbours' classes. The assignments are shuffled back to the chunks,
which look up the neighbours' new classes and recount the bigrams. Only those counts are collected to the driver, where
they are used to reassign the core words.

A *mark* is an integer label for a neighbour: the class of a non-core word, or the index of a core word offset by the
number of classes. Marks therefore remain valid when core words are reassigned.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barriolens.llm import arrays
from barriolens.llm.exchange import (
    RARE,
    RESERVED_CLASSES,
    count_class_bigrams,
    log_likelihood,
    neighbour_gains,
    refine_classes,
)
from barriolens.llm.frames import map_chunks
from barriolens.llm.word_tallies import (
    COUNT_BATCH_BYTES,
    PACKED_SCHEMA,
    pack_word_counts,
)
from barriolens.runtime import ScratchTables, merge_group_key, scratch_table

LEXICON_SCHEMA = "word binary, count long, class_no long"

# Simultaneous reassignments never fully converge, so stop once a sweep improves the per-token log-likelihood by
# no more than this. The gain approximates the relative reduction in perplexity.
MIN_GAIN_PER_SWEEP = 0.01


def exchange_all_words(
    texts: DataFrame,
    encode_texts: Callable[[pa.Array], tuple[np.ndarray, pa.Array]],
    word_bigrams: np.ndarray,
    classes: np.ndarray,
    num_classes: int,
    max_sweeps: int,
    buckets: int,
) -> tuple[DataFrame, np.ndarray]:
    """Cluster all words, returning the non-core lexicon and the core words' classes. Words seen once stay ``RARE``.

    ``encode_texts`` converts values of the ``text`` column into a symbol stream and the words encoded as ``RARE``
    in it. ``word_bigrams`` and ``classes`` are the symbols' bigram counts and initial class assignments.
    """
    symbol_marks = np.append(
        np.arange(RESERVED_CLASSES),
        num_classes + np.arange(len(classes) - RESERVED_CLASSES),
    )

    def extract_occurrences(batch: pa.RecordBatch) -> pa.RecordBatch:
        return _bucket_occurrences(*encode_texts(batch["text"]), len(classes), buckets)

    def init_marks(batch: pa.RecordBatch) -> pa.RecordBatch:
        neighbours, offsets = arrays.unpack_int_runs(batch["neighbours"])
        marks = _pack_marks(
            np.append(symbol_marks, RARE).take(neighbours, mode="clip"), offsets
        )
        return batch.select(["bucket", "piece"]).append_column("marks", marks)

    scratch = ScratchTables(texts.sparkSession)
    occurrences = scratch.save(
        map_chunks(
            texts,
            extract_occurrences,
            f"{PACKED_SCHEMA}, piece string, neighbours binary",
            COUNT_BATCH_BYTES,
        )
    )
    indexed_words = scratch.save(_assign_word_ids(occurrences))
    neighbour_marks = map_chunks(
        occurrences.select("neighbours", "bucket", "piece"),
        init_marks,
        "bucket long, piece string, marks binary",
    )
    mark_classes = np.append(np.arange(num_classes), classes[RESERVED_CLASSES:])
    class_bigrams = count_class_bigrams(word_bigrams, classes, num_classes)
    best_assignments = None
    stale_tables = []
    for sweep in range(max(1, max_sweeps)):
        assignments = scratch.save(
            _reassign_classes(
                indexed_words,
                neighbour_marks,
                mark_classes,
                neighbour_gains(class_bigrams),
                best_assignments,
            )
        )
        scratch.drop(*stale_tables)
        recounted = scratch.save(
            _recount_neighbors(occurrences, assignments, symbol_marks, num_classes)
        )
        mark_bigrams = _count_mark_bigrams(
            recounted, word_bigrams, symbol_marks, num_classes
        )
        refined_classes = refine_classes(
            mark_bigrams, mark_classes, num_classes, num_classes, max_sweeps
        )
        previous_bigrams = class_bigrams
        class_bigrams = count_class_bigrams(mark_bigrams, refined_classes, num_classes)
        gain = log_likelihood(class_bigrams) - log_likelihood(previous_bigrams)
        if sweep and gain <= 0:
            stale_tables = [recounted, assignments]
            break
        stale_tables = [recounted, best_assignments] if sweep else [recounted]
        best_assignments = assignments
        mark_classes = refined_classes
        neighbour_marks = recounted.filter("piece IS NOT NULL").drop("pairs")
        if sweep and gain <= MIN_GAIN_PER_SWEEP * class_bigrams.sum():
            break
    bucket_vocabs = indexed_words.filter("piece IS NULL").join(
        best_assignments.filter("piece IS NULL"), "bucket"
    )
    lexicon = scratch_table(
        map_chunks(
            bucket_vocabs.select("words", "counts", "classes"),
            _unpack_lexicon_entries,
            LEXICON_SCHEMA,
        )
    )
    scratch.drop(occurrences, indexed_words, best_assignments, *stale_tables)
    return lexicon, mark_classes[num_classes:]


def _pack_marks(marks: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return arrays.binary_array(marks.astype("<u2").view(np.uint8), 2 * offsets)


def _bucket_occurrences(
    stream: np.ndarray, non_core_words: pa.Array, num_symbols: int, buckets: int
) -> pa.RecordBatch:
    """Group a chunk's words by bucket, with both neighbours of each occurrence. Word IDs start at ``num_symbols``."""
    rows, word_ids = pack_word_counts(non_core_words, buckets)
    positions = np.flatnonzero(stream == RARE)
    stream[positions] = num_symbols + word_ids
    positions = positions[np.argsort(word_ids)]
    offsets = arrays.lengths_to_offsets(rows["counts"].flatten().to_numpy())[
        rows["counts"].offsets.to_numpy()
    ]
    neighbours = arrays.pack_int_runs(
        np.column_stack([stream[positions - 1], stream[positions + 1]]).ravel(),
        2 * offsets,
    )
    return rows.append_column(
        "piece", pa.repeat(uuid.uuid4().hex, len(rows))
    ).append_column("neighbours", neighbours)


def _assign_word_ids(occurrences: DataFrame) -> DataFrame:
    """Map each occurrence to a bucket-local word ID. A row with a null ``piece`` holds the bucket's vocabulary."""

    def index_bucket(rows: pa.Table) -> pa.Table:
        words = arrays.split_words(
            rows["words"].combine_chunks(), arrays.NON_WHITESPACE
        )
        encoded = words.values.dictionary_encode()
        counts = rows["counts"].combine_chunks().flatten().to_numpy()
        word_ids = np.repeat(encoded.indices.to_numpy(), counts)
        vocab_offsets = np.array([0, len(encoded.dictionary)])
        vocab_row = {
            "bucket": rows["bucket"][:1],
            "words": pc.binary_join(
                arrays.list_array(encoded.dictionary, vocab_offsets), b" "
            ),
            "counts": arrays.list_array(np.bincount(word_ids), vocab_offsets),
        }
        packed_ids = arrays.pack_int_runs(
            word_ids, arrays.lengths_to_offsets(counts)[words.offsets]
        )
        by_chunk = rows.select(["bucket", "piece"]).append_column("owners", packed_ids)
        return pa.concat_tables(
            [by_chunk, pa.table(vocab_row)], promote_options="default"
        )

    schema = (
        "bucket long, piece string, owners binary, words binary, counts array<long>"
    )
    return (
        occurrences.drop("neighbours")
        .groupBy("bucket")
        .applyInArrow(index_bucket, schema)
    )


def _reassign_classes(
    indexed_words: DataFrame,
    neighbour_marks: DataFrame,
    mark_classes: np.ndarray,
    gains: np.ndarray,
    previous_assignments: DataFrame | None,
) -> DataFrame:
    """Assign each chunk's words to their best classes. A row with a null ``piece`` covers the whole bucket."""
    num_classes = gains.shape[1]

    def reassign_bucket(rows: pa.Table, marks: pa.Table) -> pa.Table:
        rows = rows.sort_by("piece")
        word_ids, offsets = arrays.unpack_int_runs(rows["owners"].combine_chunks())
        # The previous class assignments sort last, after the two marks of each occurrence.
        payload, _ = arrays.flatten_bytes(
            marks.sort_by("piece")["marks"].combine_chunks()
        )
        neighbour_classes = (
            mark_classes.astype(np.uint8)[payload[: 4 * len(word_ids)].view("<u2")]
            .reshape(-1, 2)
            .T
        )
        current_classes = payload[4 * len(word_ids) :]
        is_eligible = np.bincount(word_ids) > 1
        row_offsets = word_ids.astype(np.int64) * num_classes
        counts_by_side = [
            np.bincount(row_offsets + side, minlength=len(is_eligible) * num_classes)
            for side in neighbour_classes
        ]
        neighbour_counts = np.hstack(
            [counts.reshape(-1, num_classes)[is_eligible] for counts in counts_by_side]
        )
        best_classes = np.full(len(is_eligible), RARE, np.uint8)
        word_gains = neighbour_counts @ gains
        if len(current_classes):
            # As with core words, an already assigned word cannot move to a reserved class.
            word_gains[current_classes[is_eligible] != RARE, RARE] = -np.inf
        else:
            # Defer words with no core neighbour by one sweep: a guessed class would bias their neighbours' assignments.
            word_gains[
                np.bincount(word_ids, (neighbour_classes != RARE).any(axis=0))[
                    is_eligible
                ]
                == 0,
                RARE,
            ] = np.inf
        best_classes[is_eligible] = word_gains.argmax(axis=1)

        # Run-length encode the output: emit each word's class once per chunk, with its occurrence count there.
        is_boundary = np.ones(len(word_ids) + 1, bool)
        is_boundary[1:-1] = word_ids[1:] != word_ids[:-1]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        word_offsets = np.searchsorted(boundaries, offsets)
        by_chunk = {
            "bucket": rows["bucket"],
            "piece": rows["piece"],
            "classes": arrays.binary_array(
                best_classes[word_ids[boundaries[:-1]]], word_offsets
            ),
            "repeats": arrays.pack_int_runs(np.diff(boundaries), word_offsets),
        }
        vocab_row = {"bucket": rows["bucket"][:1], "classes": [best_classes.tobytes()]}
        return pa.concat_tables(
            [pa.table(by_chunk), pa.table(vocab_row)], promote_options="default"
        )

    if previous_assignments is not None:
        neighbour_marks = neighbour_marks.union(
            previous_assignments.filter("piece IS NULL").select(
                "bucket", "piece", "classes"
            )
        )
    by_bucket = (
        indexed_words.filter("piece IS NOT NULL")
        .select("bucket", "piece", "owners")
        .groupBy("bucket")
    )
    schema = "bucket long, piece string, classes binary, repeats binary"
    return by_bucket.cogroup(neighbour_marks.groupBy("bucket")).applyInArrow(
        reassign_bucket, schema
    )


def _recount_neighbors(
    occurrences: DataFrame,
    assignments: DataFrame,
    symbol_marks: np.ndarray,
    num_classes: int,
) -> DataFrame:
    """Recompute the ``marks`` of all neighbours from the new class assignments.

    Each chunk also emits a row with a null ``piece``, whose ``pairs`` counts bigrams of a mark and a reassigned word.
    """
    num_marks = num_classes + len(symbol_marks) - RESERVED_CLASSES

    def recount_chunk(rows: pa.Table, chunk_assignments: pa.Table) -> pa.Table:
        rows = rows.sort_by("bucket")
        chunk_assignments = chunk_assignments.sort_by("bucket")
        neighbours, offsets = arrays.unpack_int_runs(
            rows["neighbours"].combine_chunks()
        )
        word_classes, _ = arrays.flatten_bytes(
            chunk_assignments["classes"].combine_chunks()
        )
        marks = np.concatenate([symbol_marks, word_classes])[neighbours]
        occurrence_classes = np.repeat(
            word_classes,
            arrays.unpack_int_runs(chunk_assignments["repeats"].combine_chunks())[0],
        )
        bigram_idx = (
            marks.reshape(-1, 2) + [0, num_marks]
        ) * num_classes + occurrence_classes[:, None]
        bigram_counts = pa.table(
            {
                "pairs": [
                    np.bincount(
                        bigram_idx.ravel(), minlength=2 * num_marks * num_classes
                    ).tobytes()
                ]
            }
        )
        by_bucket = rows.select(["bucket", "piece"]).append_column(
            "marks", _pack_marks(marks, offsets)
        )
        return pa.concat_tables([by_bucket, bigram_counts], promote_options="default")

    by_chunk = occurrences.select("piece", "bucket", "neighbours").groupBy("piece")
    cogrouped = by_chunk.cogroup(
        assignments.filter("piece IS NOT NULL").groupBy("piece")
    )
    return cogrouped.applyInArrow(
        recount_chunk, "bucket long, piece string, marks binary, pairs binary"
    )


def _count_mark_bigrams(
    recounted: DataFrame,
    word_bigrams: np.ndarray,
    symbol_marks: np.ndarray,
    num_classes: int,
) -> np.ndarray:
    """Build the mark bigram count matrix. Chunk counts are summed per task, then per merge group, then globally."""

    def sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = (counts for batch in batches for counts in batch["pairs"])
        total = sum(
            np.frombuffer(counts.as_buffer(), np.int64) for counts in partial_counts
        )
        if np.ndim(total):
            yield pa.record_batch({"pairs": [total.tobytes()]})

    totals = recounted.select("pairs").dropna().mapInArrow(sum_counts, "pairs binary")
    for group_key in (merge_group_key(), F.lit(0)):
        totals = (
            totals.withColumn("group", group_key)
            .groupBy("group")
            .applyInArrow(sum_counts, "pairs binary")
        )

    num_marks = num_classes + len(symbol_marks) - RESERVED_CLASSES
    is_core = symbol_marks != RARE
    mark_bigrams = np.zeros((num_marks, num_marks))
    mark_bigrams[np.ix_(symbol_marks, symbol_marks)] = word_bigrams * np.outer(
        is_core, is_core
    )
    for (total,) in totals.collect():
        left_counts, right_counts = np.frombuffer(total, np.int64).reshape(
            2, num_marks, num_classes
        )
        mark_bigrams[:, :num_classes] += left_counts
        # A bigram of two non-core words is already counted through its second word.
        mark_bigrams[:num_classes, symbol_marks[is_core]] += right_counts[
            symbol_marks[is_core]
        ].T
    return mark_bigrams


def _unpack_lexicon_entries(buckets: pa.RecordBatch) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "word": arrays.split_words(buckets["words"], arrays.NON_WHITESPACE).values,
            "count": buckets["counts"].flatten(),
            "class_no": arrays.flatten_bytes(buckets["classes"])[0].astype(np.int64),
        }
    )
