"""Detect and remove training documents that leak benchmark items.

Items are indexed with BM25, and every passage of every document is run as a query. Each retrieved candidate is
then verified by measuring how much of its question and answer appears verbatim in the document. The search runs
map-side. A benchmark too large for one index is sharded, with one document scan per index.

Each item has two kinds of index entry. *Parts* match any sufficiently similar passage. The shorter *phrases* match
only passages containing all their words, and are sized so that every quotation that counts as a leak contains one.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barriolens.llm import arrays
from barriolens.llm.bm25 import Bm25Index, Hits
from barriolens.llm.frames import ROW_KEY, map_texts, revise, row_key, unused_name
from barriolens.runtime import checkpoint_and_measure, scratch_table

ANSWER_LABEL = r"(?i)\b(?:answer|solution)\s*:"

# Patterns that extract the question from a single-text item, in priority order. The question ends before an answer
# label, at the last question mark followed by words, or before the last sentence.
QUESTION_PATTERNS = (
    rf"(?s)^(.+){ANSWER_LABEL}",
    r"(?s)^(.+\?)[^\p{L}\p{N}?]*+[\p{L}\p{N}]",
    r"(?s)^(.+(?:[.!]\s|\n))[^\p{L}\p{N}.!\n]*+[\p{L}\p{N}]",
)

# Scripts written without spaces. Each character is tokenized as a separate word.
UNSPACED_SCRIPTS = r"\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}"

_WORD_BREAKS = rf"[^\x00-\x7F\pL\pN\pM]|([{UNSPACED_SCRIPTS}])"
_METRICS = ("score", "question_overlap", "answer_overlap")


@dataclass(frozen=True)
class LeakSearchConfig:
    """Thresholds and settings for leak detection.

    Items are indexed in parts of at most ``stride`` words. Passages are twice as long and start every ``stride``
    words, so each part of a quoted item fits within one passage. A passage retrieves an item if its BM25 score
    for a part is at least ``min_score`` times that part's maximum. An item word overlaps if it belongs to an
    n-gram of ``run_words`` words that also occurs in the document. An item has leaked if any of these holds:

    - At least ``min_overlap`` of its question or answer overlaps, with at least ``min_words`` overlapping words
      in total (every word, for a shorter item).
    - The document quotes ``quoted_words`` consecutive words of it, regardless of the overlap ratio.
    - The document quotes its entire question, and the question has at least ``run_words`` words.

    An item shorter than ``run_words`` must appear in full, with at most one word, such as a label, between the
    question and the answer.

    Each index holds about ``index_bytes`` of benchmark text, which bounds the data sent to the executors.
    """

    min_score: float = 0.5
    min_overlap: float = 0.5
    min_words: int = 10
    run_words: int = 4
    quoted_words: int = 13
    stride: int = 12
    index_bytes: int = 8 << 20
    text_column: str = "text"
    id_column: str = "doc_id"

    def __post_init__(self):
        if not (0 < self.min_score <= 1 and 0 < self.min_overlap <= 1):
            raise ValueError(
                "min_score and min_overlap must lie above 0 and not above 1."
            )
        if min(self.run_words, self.quoted_words, self.stride, self.index_bytes) < 1:
            raise ValueError(
                "run_words, quoted_words, stride and index_bytes must be at least 1."
            )


def split_questions_and_answers(
    items: DataFrame, text_column: str = "text"
) -> DataFrame:
    """Split single-text items into ``item_id``, ``question`` and ``answer`` columns.

    A single-sentence text is treated as a question with an empty answer.
    """
    text = F.col("text")
    candidates = [
        F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))
        for pattern in QUESTION_PATTERNS
    ]
    texts = items.select("item_id", F.col(text_column).alias("text"))
    with_question = texts.withColumn("question", F.coalesce(*candidates, text))
    answer = F.regexp_replace(
        F.substr(text, F.length("question") + 1), f"^{ANSWER_LABEL}", ""
    )
    return with_question.select("item_id", "question", answer.alias("answer"))


def with_leaks(
    docs: DataFrame,
    items: DataFrame,
    search: LeakSearchConfig = LeakSearchConfig(),
    output_column: str = "leaks",
) -> DataFrame:
    """Add an array column listing the items (``item_id``, ``question``, ``answer``) that each document leaks.

    Each element has the ``item_id`` and three metrics from 0 to 1: the best passage's ``score``, ``question_overlap``
    and ``answer_overlap``. Matching ignores case, punctuation, spacing and Unicode form. With one index, documents
    are not shuffled. Additional indexes materialize only their leaks, which are joined back in a single join.

    Texts and items are never truncated. Nulls are treated as empty, and an empty question or answer has overlap 0.
    An item without words matches nothing. Null ids are preserved, and documents and items are not deduplicated.
    An existing ``output_column`` is overwritten; other columns are unchanged. With no items, every array is empty.
    """
    items, stats = _tokenize_items(items, search)
    num_indexes = max(1, math.ceil((stats["bytes"] or 0) / search.index_bytes))
    items = items.withColumn(
        "index_no", F.pmod(F.xxhash64("item_no"), F.lit(num_indexes))
    )
    terms = scratch_table(
        items.select("index_no", F.explode(F.array_distinct("words")).alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("items"), F.collect_set("index_no").alias("index_nos"))
        .withColumn(
            "idf",
            F.log1p((stats["items"] - F.col("items") + 0.5) / (F.col("items") + 0.5)),
        )
    )
    mean_length = stats["words"] / stats["parts"] if stats["items"] else 1.0
    metric_fields = ", ".join(f"{metric}: double" for metric in _METRICS)
    return_type = f"array<struct<item_id: {items.schema['item_id'].dataType.simpleString()}, {metric_fields}>>"

    def find_leaks(index_id: int) -> Column:
        shard_items = items.filter(F.col("index_no") == index_id).select(
            "item_id", "words", "question_words"
        )
        shard_terms = terms.filter(F.array_contains("index_nos", index_id)).select(
            "term", "idf"
        )
        finder = _LeakFinder(
            shard_items.toArrow(), shard_terms.toArrow(), mean_length, search
        )
        return map_texts(finder.leaks_in, F.col(search.text_column), return_type)

    if num_indexes == 1:
        return docs.withColumn(output_column, find_leaks(0))
    join_key = row_key(search.id_column, search.text_column)
    shard_results = (
        docs.select(join_key, find_leaks(index_id).alias("leaks"))
        for index_id in range(1, num_indexes)
    )
    saved = [
        scratch_table(df.filter("size(leaks) > 0").dropDuplicates([ROW_KEY]))
        for df in shard_results
    ]
    extra_leaks = (
        reduce(DataFrame.union, saved)
        .groupBy(ROW_KEY)
        .agg(F.flatten(F.collect_list("leaks")).alias("leaks"))
    )

    def merge_leaks(df: DataFrame, result: Column) -> DataFrame:
        return df.withColumn(
            output_column,
            F.concat(
                find_leaks(0), F.coalesce(result["leaks"], F.array().cast(return_type))
            ),
        )

    return revise(docs, join_key, extra_leaks, merge_leaks)


def flag_contaminated(
    docs: DataFrame, items: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Add a summary of the ``with_leaks`` results to every row, overwriting columns with the same names.

    Adds ``contaminated``, ``leaked_items``, and the ``item_id`` and metrics of the leak with the highest combined
    overlap (null if there is none). Ties are broken by the largest id.
    """
    leaks_column = unused_name(docs, "_leaks")

    def build_sort_key(leak: Column) -> Column:
        return F.struct(
            (leak["question_overlap"] + leak["answer_overlap"]).alias("overlap"),
            leak.alias("leak"),
        )

    top_leak = F.array_max(F.transform(leaks_column, build_sort_key))["leak"]
    summary = {
        "contaminated": F.size(leaks_column) > 0,
        "leaked_items": F.size(leaks_column),
    }
    details = {field: top_leak[field] for field in ("item_id", *_METRICS)}
    return (
        with_leaks(docs, items, search, leaks_column)
        .withColumns(summary | details)
        .drop(leaks_column)
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return the input rows, unchanged, in which ``with_leaks`` finds no leaks."""
    leaks_column = unused_name(docs, "_leaks")
    return (
        with_leaks(docs, items, search, leaks_column)
        .filter(F.size(leaks_column) == 0)
        .drop(leaks_column)
    )


def _normalize_words(texts: pa.Array) -> arrays.Words:
    """Tokenize texts into alphanumeric words after NFKC normalization and case folding."""
    folded = [
        unicodedata.normalize("NFKC", text or "").casefold()
        for text in texts.to_pylist()
    ]
    spaced = pc.replace_substring_regex(
        pa.array(folded, pa.large_string()), _WORD_BREAKS, r" \1 "
    )
    return arrays.split_words(spaced, arrays.LETTERS_AND_DIGITS)


def _tokenize_items(
    items: DataFrame, search: LeakSearchConfig
) -> tuple[DataFrame, dict[str, int]]:
    """Return numbered items with their question and answer tokens concatenated, plus benchmark totals."""

    def tokenize(texts: pa.Array) -> pa.Array:
        words = _normalize_words(texts)
        return arrays.list_array(words.values.cast(pa.string()), words.offsets)

    token_columns = [
        map_texts(tokenize, F.col(name), "array<string>").alias(name)
        for name in ("question", "answer")
    ]
    tokenized = items.select("item_id", *token_columns).selectExpr(
        "monotonically_increasing_id() AS item_no",
        "item_id",
        "concat(question, answer) AS words",
        "size(question) AS question_words",
    )
    return checkpoint_and_measure(
        tokenized.filter(F.size("words") > 0),
        scratch_table,
        items=F.count("*"),
        words=F.sum(F.size("words")),
        parts=F.sum(F.ceil(F.size("words") / search.stride)),
        bytes=F.sum(F.octet_length(F.array_join("words", " "))),
    )


class _LeakFinder:
    """Finds leaks of the items in one index. Words are encoded as term ids, with -1 for out-of-vocabulary words."""

    def __init__(
        self,
        items: pa.Table,
        terms: pa.Table,
        mean_length: float,
        search: LeakSearchConfig,
    ):
        terms = terms.sort_by("idf")
        words = items["words"].combine_chunks()
        lengths = words.value_lengths().to_numpy()
        self._search = search
        self._vocabulary = terms["term"].combine_chunks().cast(pa.binary())
        self._item_ids = items["item_id"].combine_chunks()
        self._terms = arrays.positions_in(
            words.flatten().cast(pa.binary()), self._vocabulary
        )
        self._offsets = arrays.lengths_to_offsets(lengths)
        self._question_words = items["question_words"].to_numpy()

        part_to_item, self._part_lengths = _split_evenly(lengths, search.stride)
        self._part_offsets = np.searchsorted(part_to_item, np.arange(len(lengths) + 1))
        phrase_to_item, phrase_starts, phrase_lengths = self._phrases(lengths)
        self._item_of_entry = np.concatenate([part_to_item, phrase_to_item])
        self._idf = terms["idf"].to_numpy()
        self._mean_length = mean_length
        self._index = Bm25Index.build(
            np.concatenate(
                [
                    self._terms,
                    self._terms[arrays.concat_ranges(phrase_starts, phrase_lengths)],
                ]
            ),
            np.concatenate([self._part_lengths, phrase_lengths]),
            self._idf,
            mean_length,
            np.repeat([1, search.min_score], [len(part_to_item), len(phrase_to_item)]),
        )

    def _phrases(self, lengths: np.ndarray) -> np.ndarray:
        """Return each phrase's item index, start and length. A question too short to contain a phrase becomes one."""
        search = self._search
        max_length = min((search.quoted_words + 1) // 2, search.stride)
        items, phrase_lengths = _split_evenly(lengths, max_length)
        starts = arrays.lengths_to_offsets(phrase_lengths)[:-1]
        is_long = lengths >= search.quoted_words
        prefix_lengths = np.minimum(self._question_words, search.stride)
        needs_prefix = (self._question_words >= search.run_words) & (
            ~is_long | (prefix_lengths < max_length)
        )
        prefixes = np.array(
            [np.arange(len(lengths)), self._offsets[:-1], prefix_lengths]
        )
        return np.hstack(
            [
                np.array([items, starts, phrase_lengths])[:, is_long[items]],
                prefixes[:, needs_prefix],
            ]
        )

    def leaks_in(self, texts: pa.Array) -> pa.Array:
        words = _normalize_words(texts)
        terms = arrays.positions_in(words.values, self._vocabulary)
        verified = []
        for text_idx, scores in sorted(self._retrieve(terms, words.counts).items()):
            text_terms = terms[words.offsets[text_idx] : words.offsets[text_idx + 1]]
            for item_idx, *overlaps in self._verify(text_terms.tolist(), scores):
                verified.append(
                    (
                        text_idx,
                        item_idx,
                        scores[item_idx] or self._best_score(text_terms, item_idx),
                        *overlaps,
                    )
                )
        text_indices, item_indices, *metrics = np.reshape(
            verified, (-1, 2 + len(_METRICS))
        ).T
        leaks = arrays.struct_array(
            item_id=self._item_ids.take(item_indices.astype(int)),
            **dict(zip(_METRICS, metrics)),
        )
        return arrays.list_array(
            leaks, np.searchsorted(text_indices, np.arange(len(texts) + 1))
        )

    def _retrieve(
        self, terms: np.ndarray, word_counts: np.ndarray
    ) -> dict[int, dict[int, float]]:
        """Map each text with hits to its best score per candidate item, or 0 if only a phrase matched."""
        candidates = {}
        for texts, entries, scores in self._hits(
            self._index, terms, word_counts, self._search.min_score
        ):
            items = self._item_of_entry[entries]
            scores = scores * (entries < len(self._part_lengths))
            for text_idx, item_idx, score in zip(
                texts.tolist(), items.tolist(), scores.tolist()
            ):
                best_scores = candidates.setdefault(text_idx, {})
                best_scores[item_idx] = max(score, best_scores.get(item_idx, 0))
        return candidates

    def _best_score(self, text_terms: np.ndarray, item_idx: int) -> float:
        """Return a text's best passage score for one item, without applying the score threshold."""
        vocabulary, terms = np.unique(
            self._terms[self._offsets[item_idx] : self._offsets[item_idx + 1]],
            return_inverse=True,
        )
        part_lengths = self._part_lengths[
            self._part_offsets[item_idx] : self._part_offsets[item_idx + 1]
        ]
        index = Bm25Index.build(
            terms, part_lengths, self._idf[vocabulary], self._mean_length
        )
        remapped_terms = np.where(
            np.isin(text_terms, vocabulary), np.searchsorted(vocabulary, text_terms), -1
        )
        hits = self._hits(index, remapped_terms, np.array([len(text_terms)]), 0)
        return max((scores.max(initial=0) for _, _, scores in hits), default=0)

    def _hits(
        self,
        index: Bm25Index,
        terms: np.ndarray,
        word_counts: np.ndarray,
        min_score: float,
    ) -> Iterator[Hits]:
        """Yield arrays of text indices, entry indices and scores for passage matches of at least ``min_score``."""
        stride = self._search.stride
        vocab_size = max(1, len(self._vocabulary))
        passage_counts = -(-word_counts // stride)
        passage_to_text = arrays.run_indices(passage_counts)
        in_vocab = np.flatnonzero(terms >= 0)
        stride_indices = arrays.concat_ranges(0, word_counts)[in_vocab] // stride
        passage_ids = (
            np.repeat(arrays.lengths_to_offsets(passage_counts)[:-1], word_counts)[
                in_vocab
            ]
            + stride_indices
        )
        # Passages overlap: a word belongs to the passage starting at its stride and to the previous one.
        pairs = passage_ids * vocab_size + terms[in_vocab]
        pairs = np.sort(np.concatenate([pairs, pairs[stride_indices > 0] - vocab_size]))
        passage_ids, query_terms = np.divmod(
            pairs[arrays.equal_run_offsets(pairs)[:-1]], vocab_size
        )
        offsets = np.searchsorted(passage_ids, np.arange(len(passage_to_text) + 1))
        for passages, entries, scores in index.search(query_terms, offsets, min_score):
            yield passage_to_text[passages], entries, scores

    def _verify(
        self, text_terms: list[int], scores: dict[int, float]
    ) -> Iterator[tuple[int, float, float]]:
        search, ngram_cache = self._search, {}

        def count_overlap(
            tokens: np.ndarray, ngram_size: int = search.run_words
        ) -> int:
            n = min(ngram_size, len(tokens))
            if n not in ngram_cache:
                ngram_cache[n] = {
                    ngram
                    for ngram in _sliding_windows(text_terms, n)
                    if -1 not in ngram
                }
            starts = [
                start
                for start, ngram in enumerate(_sliding_windows(tokens.tolist(), n))
                if ngram in ngram_cache[n]
            ]
            return len({start + offset for start in starts for offset in range(n)})

        for item_idx, score in sorted(scores.items()):
            item_terms = self._terms[
                self._offsets[item_idx] : self._offsets[item_idx + 1]
            ]
            question = item_terms[: self._question_words[item_idx]]
            answer = item_terms[self._question_words[item_idx] :]
            question_matches = count_overlap(question)
            answer_matches = count_overlap(answer)
            overlaps = question_matches / max(1, len(question)), answer_matches / max(
                1, len(answer)
            )
            if len(item_terms) < search.run_words:
                has_leaked = _contains_exact_match(
                    text_terms, tuple(question.tolist()), tuple(answer.tolist())
                )
            else:
                # A quotation spanning question and answer may be too short on either side to form an n-gram there.
                may_quote = (
                    question_matches + answer_matches
                    >= search.quoted_words - 2 * (search.run_words - 1)
                )
                has_enough_words = question_matches + answer_matches >= min(
                    search.min_words, len(item_terms)
                )
                has_leaked = (
                    (
                        score > 0
                        and max(overlaps) >= search.min_overlap
                        and has_enough_words
                    )
                    or (question_matches == len(question) >= search.run_words)
                    or (
                        may_quote
                        and count_overlap(item_terms, search.quoted_words)
                        >= search.quoted_words
                    )
                )
            if has_leaked:
                yield item_idx, *overlaps


def _split_evenly(
    lengths: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split items into the fewest chunks of at most ``max_length`` words. Return each chunk's item index and length."""
    chunk_counts = -(-lengths // max_length)
    items = arrays.run_indices(chunk_counts)
    return (
        items,
        (lengths[items] + arrays.concat_ranges(0, chunk_counts)) // chunk_counts[items],
    )


def _contains_exact_match(
    text_terms: Sequence[int], question: tuple[int, ...], answer: tuple[int, ...]
) -> bool:
    return any(
        window[: len(question)] == question and window[len(question) + gap :] == answer
        for gap in (0, 1)
        for window in _sliding_windows(text_terms, len(question) + gap + len(answer))
    )


def _sliding_windows(
    terms: Sequence[int], window_size: int
) -> Iterator[tuple[int, ...]]:
    return zip(*(terms[start:] for start in range(window_size)))
