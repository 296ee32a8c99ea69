"""Score texts with a class-based n-gram model (Brown et al., 1992).

A text's probability is the product of P(class | preceding classes) and P(word | class) over its words and its
end marker. The model is fitted on all training texts:

1. Initialize the classes by exchange clustering of the most frequent (*core*) words, using exact bigram counts.
2. Run sweeps that reassign all other words seen at least twice in parallel, and the core words again, until convergence.
3. Encode the texts as class sequences and estimate transition probabilities from their n-grams.

The lexicon grows with the corpus, so it stays a DataFrame. Its most frequent words are looked up map-side and the
rest through a join, which avoids hot keys in the shuffle without truncating the vocabulary.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barriolens.llm import arrays
from barriolens.llm.exchange import END, RARE, RESERVED_CLASSES, exchange_classes
from barriolens.llm.frames import count_cells, map_chunks, map_texts
from barriolens.llm.word_moves import LEXICON_SCHEMA, exchange_all_words
from barriolens.llm.word_tallies import COUNT_BATCH_BYTES, count_words
from barriolens.operators.joins import join_salted
from barriolens.runtime import checkpoint_and_measure, scratch_table, shuffles_freed

# Words are reassigned in buckets, sized so that each bucket's neighbour data uses little memory.
WORDS_PER_BUCKET = 1 << 14
TOKENS_PER_BUCKET = 1 << 22

# Longer words are never broadcast. They are handled in the same way as infrequent words.
MAX_BROADCAST_WORD_BYTES = 64

MAX_CLASSES = 256
MAX_TABLE_CELLS = 1 << 24

_ALPHABET = arrays.NON_WHITESPACE.lower()


@dataclass(frozen=True)
class ClassModel:
    """Configuration for an n-gram model of the given ``order`` over ``classes`` word classes.

    The ``core_words`` most frequent words initialize the classes, then all words are reassigned for up to
    ``max_sweeps`` sweeps. Up to ``shared_words`` lexicon words are broadcast, which only affects performance.
    """

    classes: int = 48
    order: int = 3
    core_words: int = 1024
    max_sweeps: int = 10
    shared_words: int = 1 << 18

    def __post_init__(self):
        if (
            not RESERVED_CLASSES < self.classes <= MAX_CLASSES
            or self.order < 1
            or self.core_words < 1
        ):
            raise ValueError(
                f"A model needs {RESERVED_CLASSES + 1} to {MAX_CLASSES} classes, an order and some core words."
            )
        if max(self.classes**self.order, self.core_words**2) > MAX_TABLE_CELLS:
            raise ValueError(
                f"The class n-grams and the pairs of core words may number {MAX_TABLE_CELLS} each."
            )


def score_texts(
    docs: DataFrame,
    is_training: Column,
    model: ClassModel = ClassModel(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Train the model on the rows where ``is_training`` is true, then score all rows.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end marker appended. Returns one row per input row:
    the id, ``is_training``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``score`` (the
    log10 probability), ``perplexity`` and ``unigram_score`` (a baseline score from add-one smoothed unigrams).

    Transitions are smoothed by Witten-Bell interpolation. Words seen once share a class with the unknown word,
    which counts as one additional singleton.

    Texts are scored in full, and a null or blank text has only the end marker. A null condition counts as false.
    Null ids and duplicate rows are scored and trained on like any other row. Frequency ties are broken by word, ascending.
    With no training rows, every token has probability 1/2. Other columns are ignored, and empty input returns no rows.
    """
    input_df = docs.select(
        F.col(text_column).alias("text"),
        F.col(id_column).alias("id"),
        F.coalesce(is_training, F.lit(False)).alias("is_training"),
    )
    with shuffles_freed(docs.sparkSession):
        lexicon = learn_lexicon(input_df.filter("is_training").select("text"), model)
        lexicon, metrics = checkpoint_and_measure(
            lexicon, scratch_table, distinct=F.count("*")
        )
        sequences = _class_sequences(input_df, lexicon, model)

    shape = (model.classes,) * model.order
    training = sequences.filter("is_training").select("classes")
    ngram_counts = count_cells(
        training, lambda batch: _ngram_indices(batch["classes"], shape)[0], shape
    )
    class_sizes = ngram_counts.reshape(-1, model.classes).sum(axis=0)
    end_count = int(class_sizes[END])
    token_count = int(class_sizes.sum())
    vocab_size = metrics["distinct"] + (end_count > 0)

    # The emission probability is word count / class size. Each row already has its log counts, so apply the sizes here.
    class_sizes[RARE] += 1
    class_sizes[END] = 1
    ngram_scores = np.log10(
        np.maximum(transition_probabilities(ngram_counts), np.finfo(float).tiny)
        / np.maximum(class_sizes, 1)
    )

    def score_sequences(class_sequences: pa.Array) -> pa.Array:
        indices, offsets = _ngram_indices(class_sequences, shape)
        return pa.array(
            arrays.reduce_runs(ngram_scores.take(indices), offsets, np.float64)
        )

    scored = sequences.withColumn(
        "score",
        map_texts(score_sequences, F.col("classes"), "double") + F.col("log_counts"),
    )
    unigram_log_counts = F.col("log_counts_plus_one") + float(np.log10(end_count + 1))
    return scored.select(
        F.col("id").alias(id_column),
        "is_training",
        "n_tokens",
        (F.col("known_words") + int(end_count > 0)).alias("n_known"),
        F.lit(token_count).cast("long").alias("train_tokens"),
        "score",
        F.pow(F.lit(10), -F.col("score") / F.col("n_tokens")).alias("perplexity"),
        (
            unigram_log_counts
            - F.col("n_tokens") * float(np.log10(token_count + vocab_size + 1))
        ).alias("unigram_score"),
    )


def transition_probabilities(ngram_counts: np.ndarray) -> np.ndarray:
    """Return P(class | preceding classes), interpolating each order with the next lower one using Witten-Bell weights."""
    if ngram_counts.ndim == 1:
        counts = ngram_counts + (np.arange(len(ngram_counts)) < RESERVED_CLASSES)
        return counts / counts.sum()
    continuations = np.maximum((ngram_counts > 0).sum(axis=-1, keepdims=True), 1)
    smoothed_counts = ngram_counts + continuations * transition_probabilities(
        ngram_counts.sum(axis=0)
    )
    return smoothed_counts / (ngram_counts.sum(axis=-1, keepdims=True) + continuations)


def learn_lexicon(texts: DataFrame, model: ClassModel = ClassModel()) -> DataFrame:
    """Return each ``word`` in the ``text`` column as UTF-8 bytes, with its ``count`` and assigned ``class_no``."""
    vocabulary, metrics = checkpoint_and_measure(
        count_words(texts, _ALPHABET),
        scratch_table,
        words=F.count("*"),
        tokens=F.coalesce(F.sum("count"), F.lit(0)),
    )
    short_words = vocabulary.filter(F.octet_length("word") <= MAX_BROADCAST_WORD_BYTES)
    core = (
        short_words.orderBy(F.desc("count"), "word").limit(model.core_words).toArrow()
    )
    core_words = core["word"].combine_chunks().cast(pa.binary())
    num_symbols = len(core) + RESERVED_CLASSES

    def get_bigram_indices(batch: pa.RecordBatch) -> np.ndarray:
        stream, _ = _symbol_stream(
            arrays.split_words(batch["text"], _ALPHABET), core_words
        )
        return stream[:-1] * num_symbols + stream[1:]

    bigram_counts = count_cells(texts, get_bigram_indices, (num_symbols, num_symbols))
    classes = exchange_classes(bigram_counts, model.classes, model.max_sweeps)

    def encode_symbols(text: pa.Array) -> tuple[np.ndarray, pa.Array]:
        words = arrays.split_words(text, _ALPHABET)
        stream, is_non_core = _symbol_stream(words, core_words)
        return stream, words.values.filter(is_non_core)

    num_buckets = 1 + max(
        metrics["words"] // WORDS_PER_BUCKET, metrics["tokens"] // TOKENS_PER_BUCKET
    )
    non_core_lexicon, core_classes = exchange_all_words(
        texts,
        encode_symbols,
        bigram_counts,
        classes,
        model.classes,
        model.max_sweeps,
        num_buckets,
    )
    core_lexicon = core.append_column("class_no", pa.array(core_classes))
    return non_core_lexicon.union(
        texts.sparkSession.createDataFrame(core_lexicon, LEXICON_SCHEMA)
    )


def _append_end_markers(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Append an end marker to each run of ``symbols``."""
    return np.insert(symbols, offsets[1:], END)


def _symbol_stream(
    words: arrays.Words, core_words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as an ``END``-delimited stream with a unique symbol per core word, and a mask of non-core words."""
    core_indices = arrays.positions_in(words.values, core_words)
    is_non_core = core_indices < 0
    return (
        np.insert(
            np.where(is_non_core, RARE, core_indices + RESERVED_CLASSES),
            words.offsets,
            END,
        ),
        is_non_core,
    )


def _select_broadcast_lexicon(lexicon: DataFrame, max_words: int) -> pa.Table:
    """Collect the most frequent short words, using the lowest count cutoff that keeps at most ``max_words``."""
    short_words = lexicon.filter(F.octet_length("word") <= MAX_BROADCAST_WORD_BYTES)
    histogram = (
        short_words.groupBy("count")
        .agg(F.count("*").alias("words"))
        .orderBy(F.desc("count"))
        .limit(max_words)
        .toArrow()
    )
    cutoffs = histogram["count"].to_numpy()[
        np.cumsum(histogram["words"].to_numpy()) <= max_words
    ]
    return short_words.filter(
        F.col("count") >= int(cutoffs[-1]) if len(cutoffs) else F.lit(False)
    ).toArrow()


def _class_sequences(df: DataFrame, lexicon: DataFrame, model: ClassModel) -> DataFrame:
    """Encode each text as one class byte per token, along with the per-text sums needed for scoring."""
    broadcast_lexicon = _select_broadcast_lexicon(lexicon, model.shared_words)
    counts = broadcast_lexicon["count"].to_numpy()
    encode = partial(
        _encode,
        known=broadcast_lexicon["word"].combine_chunks().cast(pa.binary()),
        logs=np.log10([np.append(counts, 1), np.append(counts + 1, 1)]),
        classes=np.append(broadcast_lexicon["class_no"].to_numpy(), RARE).astype(
            np.uint8
        ),
    )
    base_fields = f"id {df.schema['id'].dataType.simpleString()}, is_training boolean, n_tokens long"
    sum_fields = "known_words long, log_counts double, log_counts_plus_one double"
    encoded = map_chunks(
        df,
        encode,
        f"classes binary, {base_fields}, {sum_fields}, gaps array<struct<place: int, word: binary>>",
        COUNT_BATCH_BYTES,
    )
    encoded = scratch_table(
        encoded.withColumn("row_no", F.monotonically_increasing_id())
    )

    # Salt the join: a word that is frequent only in held-out texts is not broadcast and may be a hot key.
    matched_words = join_salted(
        encoded.select("row_no", F.inline("gaps")),
        lexicon,
        ["word"],
        "inner",
        salt="row_no",
    )
    patches = matched_words.groupBy("row_no").agg(
        F.collect_list(
            F.col("place").cast("long") * MAX_CLASSES + F.col("class_no")
        ).alias("patches"),
        F.count("*").alias("more_words"),
        F.sum(F.log10("count")).alias("more_logs"),
        F.sum(F.log10(F.col("count") + 1)).alias("more_logs_plus_one"),
    )
    with_patches = encoded.join(patches, "row_no", "left").selectExpr(
        "classes",
        "id",
        "is_training",
        "n_tokens",
        "known_words + coalesce(more_words, 0) AS known_words",
        "log_counts + coalesce(more_logs, 0) AS log_counts",
        "log_counts_plus_one + coalesce(more_logs_plus_one, 0) AS log_counts_plus_one",
        "coalesce(patches, array()) AS patches",
    )
    return scratch_table(
        map_chunks(
            with_patches, _apply_patches, f"classes binary, {base_fields}, {sum_fields}"
        )
    )


def _encode(
    batch: pa.RecordBatch, known: pa.Array, logs: np.ndarray, classes: np.ndarray
) -> pa.RecordBatch:
    """Encode words with the broadcast lexicon. Unmatched words go in ``gaps`` and count as unknown until patched.

    ``logs`` holds log10(count) and log10(count + 1) per word. Both it and ``classes`` end with the unknown word.
    """
    words = arrays.split_words(batch["text"], _ALPHABET)
    word_ids = arrays.positions_in(words.values, known)
    missing = np.flatnonzero(word_ids < 0)
    gap_offsets = np.searchsorted(missing, words.offsets)
    positions = missing - np.repeat(words.offsets[:-1], np.diff(gap_offsets))
    gaps = arrays.struct_array(
        place=positions.astype(np.int32), word=words.values.take(missing)
    )
    token_counts = words.counts + 1
    return pa.record_batch(
        {
            "classes": arrays.binary_array(
                _append_end_markers(classes[word_ids], words.offsets),
                arrays.lengths_to_offsets(token_counts),
            ),
            "id": batch["id"],
            "is_training": batch["is_training"],
            "n_tokens": token_counts,
            "known_words": words.counts - np.diff(gap_offsets),
            "log_counts": arrays.reduce_runs(
                logs[0][word_ids], words.offsets, np.float64
            ),
            "log_counts_plus_one": arrays.reduce_runs(
                logs[1][word_ids], words.offsets, np.float64
            ),
            "gaps": arrays.list_array(gaps, gap_offsets),
        }
    )


def _apply_patches(batch: pa.RecordBatch) -> pa.RecordBatch:
    classes, offsets = arrays.flatten_bytes(batch["classes"])
    positions, class_nos = np.divmod(batch["patches"].flatten().to_numpy(), MAX_CLASSES)
    classes[
        np.repeat(offsets[:-1], batch["patches"].value_lengths().to_numpy()) + positions
    ] = class_nos
    return batch.drop_columns("patches").set_column(
        0, "classes", arrays.binary_array(classes, offsets)
    )


def _ngram_indices(
    sequences: pa.Array, shape: tuple[int, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat index of the class n-gram ending at each token, and the text offsets.

    Each text is left-padded with end markers.
    """
    classes, offsets = arrays.flatten_bytes(sequences)
    indices = lagged_classes = classes.astype(np.int64)
    for lag in range(1, len(shape)):
        lagged_classes = np.roll(lagged_classes, 1)
        lagged_classes[offsets[:-1]] = END
        indices = indices + lagged_classes * shape[0] ** lag
    return indices, offsets
