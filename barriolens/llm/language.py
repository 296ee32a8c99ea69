"""Language identification that combines a document's text with its source metadata.

    P(language | row)  ~  P(text | language) * P(declared | language) * P(language | host)

Text is scored with naive Bayes on byte trigrams. The other two factors are estimated from the input rows by summing
their normalised text likelihoods. Priors are smoothed hierarchically: host towards domain, domain towards domain
suffix, and suffix towards the corpus prior, with extra weight on the main language of the suffix's country.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barriolens.functions.columns import lookup
from barriolens.llm import arrays, web
from barriolens.llm.frames import ROW_KEY, count_cells, map_texts, revise, row_key
from barriolens.operators.grouping import aggregate_grouping_sets
from barriolens.operators.joins import join_skew_aware
from barriolens.runtime import scratch_table

UNDETERMINED = "und"

BUCKET_BITS = 16

# ISO 639-1 two-letter codes, followed by three-letter codes for widely written languages that lack one.
LANGUAGE_CODES = """
    aa ab ae af ak am an ar as av ay az ba be bg bi bm bn bo br bs ca ce ch co cr cs cu cv cy da de dv dz ee el en eo es
    et eu fa ff fi fj fo fr fy ga gd gl gn gu gv ha he hi ho hr ht hu hy hz ia id ie ig ii ik io is it iu ja jv ka kg ki
    kj kk kl km kn ko kr ks ku kv kw ky la lb lg li ln lo lt lu lv mg mh mi mk ml mn mr ms mt my na nb nd ne ng nl nn no
    nr nv ny oc oj om or os pa pi pl ps pt qu rm rn ro ru rw sa sc sd se sg si sk sl sm sn so sq sr ss st su sv sw ta te
    tg th ti tk tl tn to tr ts tt tw ty ug uk ur uz ve vi vo wa wo xh yi yo za zh zu
    ast bho ceb ckb fil gsw haw hmn ilo kab kok mai nds sco war yue
""".split()

# Fraction of a text assumed to be noise. This bounds the penalty a language gets for a single unseen trigram.
NOISE = 0.1

# Minimum score for a text to match a language, as a fraction of the mean log-odds of that language's training texts.
MIN_FIT = 0.6

# Each byte appears in three trigrams, so their log-likelihoods count the evidence three times.
TRIGRAM_OVERLAP = 3

# Smoothing strength: the weight, in rows, that each level of the hierarchy gives to its parent's prior.
PRIOR_ROWS = 5.0

# Prior assumptions, updated by the data: the probability that a declared language is correct, and the odds
# multiplier for a language under its country's suffix.
DECLARATION_TRUST = 0.9
COUNTRY_ODDS = 20.0

# Country suffixes with a single dominant language, keyed by that language.
COUNTRY_SUFFIXES = {
    "ar": "eg sa",
    "cs": "cz",
    "da": "dk",
    "de": "at de",
    "el": "gr",
    "en": "au edu gov ie nz uk us",
    "es": "ar bo cl ec es mx pe py uy ve",
    "fi": "fi",
    "fr": "fr",
    "hu": "hu",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ro": "ro",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "uk": "ua",
    "vi": "vn",
    "zh": "cn tw",
}

# An odd constant with well-mixed bits, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class TextModel:
    """Naive Bayes language model over hashed byte trigrams.

    ``log_odds[language, bucket]`` compares a trigram's probability in a language with the unknown-language baseline.
    ``own_fit`` is the mean leave-one-out log-odds over each language's training trigrams.
    """

    languages: tuple[str, ...]
    log_odds: np.ndarray
    own_fit: np.ndarray


@dataclass(frozen=True)
class EvidenceColumns:
    """Input column names. The ``declared`` column holds a language tag, and ``address`` holds a URL or hostname."""

    text: str = "text"
    declared: str | None = None
    address: str | None = None
    id: str = "doc_id"

    @property
    def key(self) -> Column:
        return row_key(self.id, *filter(None, (self.text, self.declared, self.address)))


def fit_text_model(
    docs: DataFrame,
    text_column: str = "text",
    label_column: str = "lang",
    codes: Collection[str] = LANGUAGE_CODES,
) -> TextModel:
    """Fit a trigram model on the full text of all labelled documents. Each language with text takes 256 kB.

    Rows whose label is null or is not a tag for one of ``codes`` are ignored, however many such labels there are.
    """
    labelled = docs.select(
        F.col(text_column).alias("text"),
        web.language_code(F.col(label_column)).alias("label"),
    )
    labelled = labelled.filter(F.col("label").isin(*codes))
    languages = sorted(
        row.label for row in labelled.select("label").distinct().collect()
    )
    labels = pa.array(languages, pa.string())

    def get_cell_indices(batch: pa.RecordBatch) -> np.ndarray:
        buckets, offsets = _trigrams(batch["text"])
        label_indices = arrays.positions_in(batch["label"].cast(pa.string()), labels)
        return np.repeat(label_indices << BUCKET_BITS, np.diff(offsets)) + buckets

    counts = count_cells(labelled, get_cell_indices, (len(languages), 1 << BUCKET_BITS))
    has_text = counts.any(axis=1)
    counts = counts[has_text]

    def to_log_odds(bucket_counts: np.ndarray) -> np.ndarray:
        return np.log(
            NOISE + (1 - NOISE) * bucket_counts / counts.mean(axis=1, keepdims=True)
        ).astype(np.float32)

    own_fit = (counts * to_log_odds(np.maximum(counts - 1, 0))).sum(
        axis=1
    ) / counts.sum(axis=1)
    return TextModel(
        tuple(labels.filter(has_text).to_pylist()),
        to_log_odds(counts),
        np.maximum(own_fit, 0),
    )


def identify_languages(
    docs: DataFrame, model: TextModel, columns: EvidenceColumns = EvidenceColumns()
) -> DataFrame:
    """Return ``row_key``, the id, ``language`` and its posterior probability (``confidence``) for each input row.

    Also returns ``text_language``, the text-only prediction, and the parsed ``declared`` language and ``host``.
    Text that fits no known language well is labelled 'und'. Ties resolve to 'und' first, then alphabetically by code.

    Text is never truncated. Null text or text without letters is 'und' with confidence 0. A null or unparseable
    declared language or address is ignored. A row is excluded from its own prior, but its duplicates are not; they all
    get the same result. Null ids are preserved, other columns are ignored, and empty input returns no rows.
    """
    labels = (UNDETERMINED, *model.languages)
    null_string = F.lit(None).cast("string")
    features = docs.select(
        columns.key,
        web.language_code(
            F.col(columns.declared) if columns.declared else null_string
        ).alias("declared"),
        web.host_of(F.col(columns.address) if columns.address else null_string).alias(
            "host"
        ),
        _text_likelihoods(F.col(columns.text), model).alias("likelihoods"),
    )
    label_ids = {label: index for index, label in enumerate(labels)}
    features = scratch_table(
        features.withColumns(
            {
                "claim": F.when(
                    F.col("declared") != UNDETERMINED,
                    F.coalesce(lookup(label_ids, "declared"), F.lit(0)),
                ),
                "domain": web.domain_of(F.col("host")),
                "suffix": web.suffix_of(F.col("host")),
            }
        )
    )
    votes = _votes(features, len(labels))
    corpus_prior, declared_likelihoods = _estimate_corpus_priors(votes, len(labels))

    scored = (
        _with_host_prior(features, votes, corpus_prior, label_ids)
        .join(F.broadcast(declared_likelihoods), "claim", "left")
        .withColumn(
            "joint",
            F.expr(
                "transform(prior, (p, i) -> p * likelihoods[i] * coalesce(reliability[i], 1D))"
            ),
        )
    )
    confidence = F.expr(
        "array_max(joint) / aggregate(joint, 0D, (total, p) -> total + p)"
    )
    has_letters = F.col("likelihoods").isNotNull()

    def predict_language(column: str) -> Column:
        best = F.get(
            F.lit(list(labels)),
            F.expr(f"int(array_position({column}, array_max({column}))) - 1"),
        )
        return F.when(has_letters, best).otherwise(UNDETERMINED)

    return scored.select(
        ROW_KEY,
        F.col(ROW_KEY)["id"].alias(columns.id),
        predict_language("joint").alias("language"),
        F.when(has_letters, confidence).otherwise(0.0).alias("confidence"),
        predict_language("likelihoods").alias("text_language"),
        "declared",
        "host",
    )


def is_accepted(
    languages: Sequence[str] | None = None, min_confidence: float = 0.65
) -> Column:
    """Return whether an ``identify_languages`` row is in one of ``languages`` with at least ``min_confidence``.

    By default, any language is accepted, including those unknown to the model. In that case, only texts without
    letters and low-confidence predictions of known languages are rejected.
    """
    is_confident = F.col("confidence") >= min_confidence
    if languages is None:
        return F.when(
            F.col("language") == UNDETERMINED, F.col("confidence") > 0
        ).otherwise(is_confident)
    return F.col("language").isin(list(languages)) & is_confident


def keep_identified(
    docs: DataFrame, model: TextModel, columns: EvidenceColumns, condition: Column
) -> DataFrame:
    """Keep rows whose prediction satisfies ``condition``, correcting any wrong or missing declared language.

    The declared language is left unchanged when the prediction is 'und'.
    """
    predictions = identify_languages(docs, model, columns).withColumn(
        "accepted", condition
    )
    can_update = (F.col("language") != UNDETERMINED) & F.lit(
        columns.declared is not None
    )
    needs_update = can_update & ~F.col("declared").eqNullSafe(F.col("language"))
    changes = (
        predictions.filter(~F.col("accepted") | needs_update)
        .select(ROW_KEY, "accepted", "language")
        .distinct()
    )

    def apply_changes(df: DataFrame, change: Column) -> DataFrame:
        accepted = df.filter(change.isNull() | change["accepted"])
        if columns.declared is None:
            return accepted
        return accepted.withColumn(
            columns.declared, F.coalesce(change["language"], F.col(columns.declared))
        )

    return revise(docs, columns.key, changes, apply_changes)


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each byte of each word, and the per-text offsets."""
    data, offsets = arrays.flatten_bytes(pc.utf8_lower(texts), arrays.LETTERS)
    padded = np.insert(data, offsets, arrays.SPACE).astype(np.uint32)
    trigrams = (padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:])[
        padded[1:-1] != arrays.SPACE
    ]
    counts = arrays.reduce_runs(data != arrays.SPACE, offsets, np.int64)
    return (trigrams * _HASH_MULTIPLIER >> 32 - BUCKET_BITS).astype(
        np.intp
    ), arrays.lengths_to_offsets(counts)


def _text_likelihoods(text: Column, model: TextModel) -> Column:
    """Return the likelihoods of 'und' and each language, normalised to sum to 1, or null for text without letters.

    'und' gets the score the best language would have at ``MIN_FIT``, so a related language is not misclassified as it.
    """
    log_odds = model.log_odds
    min_fit = MIN_FIT * np.append(0, model.own_fit)

    def score_texts(texts: pa.Array) -> pa.Array:
        buckets, offsets = _trigrams(texts)
        sums = [
            arrays.reduce_runs(weights[buckets], offsets, np.float64)
            for weights in log_odds
        ]
        scores = np.column_stack([np.zeros(len(texts)), *sums]) / TRIGRAM_OVERLAP
        scores[:, 0] = (
            min_fit[scores.argmax(axis=1)] * np.diff(offsets) / TRIGRAM_OVERLAP
        )
        odds = np.exp(scores - scores.max(axis=1, keepdims=True))
        normalised = (odds / odds.sum(axis=1, keepdims=True)).ravel()
        likelihoods = arrays.list_array(
            normalised, np.arange(len(texts) + 1) * scores.shape[1]
        )
        return pc.if_else(np.diff(offsets) > 0, likelihoods, None)

    return map_texts(score_texts, text, "array<double>")


def _votes(features: DataFrame, classes: int) -> DataFrame:
    """Sum the likelihoods by host, domain, suffix and declared language in a single aggregation."""
    total = F.array(
        *(F.sum(F.col("likelihoods")[index]) for index in range(classes))
    ).alias("votes")
    levels = {
        "host": ["suffix", "domain", "host"],
        "domain": ["domain"],
        "suffix": ["suffix"],
        "claim": ["claim"],
    }
    return scratch_table(
        aggregate_grouping_sets(
            features.filter("likelihoods IS NOT NULL"), "level", levels, [total]
        )
    )


def _estimate_corpus_priors(
    votes: DataFrame, classes: int
) -> tuple[np.ndarray, DataFrame]:
    """Return the corpus-level language prior, and P(declared | language) for each declared language (``claim``)."""
    totals = np.ones(classes)
    confusion = PRIOR_ROWS * (
        DECLARATION_TRUST * np.eye(classes) + (1 - DECLARATION_TRUST) / classes
    )
    for declared_id, sums in (
        votes.filter("level = 'claim'").select("claim", "votes").collect()
    ):
        totals += sums
        if declared_id is not None:
            confusion[declared_id] += sums
    likelihoods = pa.table(
        {
            "claim": np.arange(classes),
            "reliability": (confusion / confusion.sum(axis=0)).tolist(),
        }
    )
    return totals / totals.sum(), votes.sparkSession.createDataFrame(likelihoods)


def _with_host_prior(
    features: DataFrame,
    votes: DataFrame,
    corpus_prior: np.ndarray,
    label_ids: dict[str, int],
) -> DataFrame:
    """Add the smoothed ``prior`` column. Each level excludes the votes of the level below to avoid double counting."""

    def get_level_votes(level: str, *keys: str) -> DataFrame:
        level_votes = votes.filter((F.col("level") == level) & F.col(level).isNotNull())
        return level_votes.select(level, *keys, F.col("votes").alias(f"{level}_votes"))

    hosts = get_level_votes("host", "domain", "suffix")
    for level in ("domain", "suffix"):
        hosts = join_skew_aware(
            hosts, get_level_votes(level), [level], "left", salt="host"
        ).drop(level)
    df = join_skew_aware(features, hosts, ["host"], "left", salt=ROW_KEY)

    label_id_by_suffix = {
        tld: label_ids[code]
        for code in label_ids.keys() & COUNTRY_SUFFIXES
        for tld in COUNTRY_SUFFIXES[code].split()
    }
    df = df.withColumns(
        {
            "prior": F.lit(corpus_prior.tolist()),
            "national": lookup(label_id_by_suffix, "suffix"),
        }
    )
    updates = [f"IF(i = national, {COUNTRY_ODDS}D * p, p)"]
    for parent, child in pairwise(
        ("suffix_votes", "domain_votes", "host_votes", "likelihoods")
    ):
        updates.append(f"{PRIOR_ROWS}D * p + greatest({parent}[i] - {child}[i], 0D)")
    for update in updates:
        df = df.withColumn(
            "mass", F.expr(f"transform(prior, (p, i) -> {update})")
        ).withColumn(
            "prior",
            F.expr(
                "aggregate(mass, 0D, (total, m) -> total + m, total -> transform(mass, m -> m / total))"
            ),
        )
    return df
