"""Exact word counts for a corpus.

Shuffle cost depends far more on row count than on bytes, so each text chunk is pre-aggregated, and all its words
that hash to the same bucket are packed into a single row. A task aggregates one bucket at a time and keeps only its
totals in memory. The bucket count scales with the measured corpus size, and a chunk never emits more rows than it has
distinct words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from barriolens.llm import arrays
from barriolens.llm.frames import map_chunks

# Larger chunks contain more repeated words, which reduces shuffle volume.
COUNT_BATCH_BYTES = 2 << 20

# Bytes of input text per bucket. This also bounds the total size of a bucket's distinct words.
BUCKET_BYTES = 8 << 20

PACKED_SCHEMA = "bucket long, words binary, counts array<int>"


def count_words(texts: DataFrame, alphabet: bytes) -> DataFrame:
    """Return each distinct ``word`` in the ``text`` column with its ``count``."""
    num_buckets = (
        1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES
    )

    def count_chunk(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pack_word_counts(
            arrays.split_words(batch["text"], alphabet).values, num_buckets
        )[0]

    def sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = pa.array([], pa.binary())
        totals = np.zeros(0, np.int64)
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in arrays.chunk_slices(batch["words"], COUNT_BATCH_BYTES)
        ):
            chunk_words = arrays.split_words(
                rows["words"], arrays.NON_WHITESPACE
            ).values
            encoded = pa.concat_arrays([vocab, chunk_words]).dictionary_encode()
            word_ids = encoded.indices.to_numpy()[len(vocab) :]
            vocab, totals = encoded.dictionary, np.pad(
                totals, (0, len(encoded.dictionary) - len(vocab))
            )
            np.add.at(
                totals, word_ids, rows["counts"].flatten().to_numpy().astype(np.int64)
            )
        yield pa.record_batch({"word": vocab, "count": totals})

    partial_counts = map_chunks(texts, count_chunk, PACKED_SCHEMA, COUNT_BATCH_BYTES)
    return partial_counts.groupBy("bucket").applyInArrow(
        sum_counts, "word binary, count long"
    )


def pack_word_counts(
    occurrences: pa.Array, num_buckets: int
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Pack word counts into one row per hash bucket, holding its space-separated words and their counts.

    Returns the rows and each occurrence's index into the packed words.
    """
    encoded = occurrences.dictionary_encode()
    bucket_ids = (
        np.fromiter(map(xxh32_intdigest, encoded.dictionary.to_numpy(False)), np.int64)
        % num_buckets
    )
    order = np.argsort(bucket_ids)
    offsets = arrays.equal_run_offsets(bucket_ids[order])
    word_ids = np.argsort(order)[encoded.indices.to_numpy()]
    rows = pa.record_batch(
        {
            "bucket": bucket_ids[order[offsets[:-1]]],
            "words": pc.binary_join(
                arrays.list_array(encoded.dictionary.take(order), offsets), b" "
            ),
            "counts": arrays.list_array(
                np.bincount(word_ids).astype(np.int32), offsets
            ),
        }
    )
    return rows, word_ids
