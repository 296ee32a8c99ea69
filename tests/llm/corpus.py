"""Small test corpora: synthetic text and edge-case rows that every operator must handle."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        *((name, pa.string()) for name in ("text", "lang", "source")),
        ("n_chars", pa.int64()),
    ]
)

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ly wh sh".split(),
    "de": "sch ein ung keit ge ver ä ü tz lich ach zu".split(),
    "es": "ción ñ rr ll as os do ue ez ía bo ja".split(),
}

# Output and intermediate column names used by the operators, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    *"row_key _key _finding _fields _lines _copies id size count rate copies fingerprint site lines rest".split(),
    *"n_removed score item_id keep language host detections words label is_training classes Shard a.b".split(),
    *"leaks _leaks contaminated quality_score n_words".split(),
)


def generate_text(seed: object, n_words: int, language: str = "en") -> str:
    """Generate sentences of synthetic words. Texts from different seeds have no phrase in common."""
    rng = random.Random(f"{seed} {language}")
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    return " ".join(
        f"{' '.join(words[start : start + 9]).capitalize()}."
        for start in range(0, n_words, 9)
    )


def make_doc(
    doc_id: int | None,
    text: str | None,
    source: str | None = "a",
    lang: str | None = "en",
) -> dict:
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": text and len(text) or 0,
    }


def make_edge_case_docs() -> list[dict]:
    """Return rows covering nulls in each column, empty, blank and very long texts, and duplicate rows and IDs."""
    return [
        make_doc(9000, None),
        make_doc(9001, ""),
        make_doc(9002, " \t\r\n\x0b\x0c"),
        make_doc(9003, generate_text("long", 70_000)),
        make_doc(9004, generate_text("no source", 40), source=None),
        make_doc(9005, generate_text("no language", 40), lang=None) | {"n_chars": None},
        make_doc(None, generate_text("no id", 40)),
        dict.fromkeys(DOCUMENT_SCHEMA.names),
        *[make_doc(9006, generate_text("repeated", 40))] * 2,
        make_doc(9007, generate_text("one", 40)),
        make_doc(9007, generate_text("other", 40)),
        make_doc(-9008, "Ñandú İ ẞ 🌞\x00 \x1cEnd"),
        make_doc(9009, "x" * 100_000),
    ]


def documents(
    spark: SparkSession, rows: Iterable[dict], n_partitions: int = 3
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), DOCUMENT_SCHEMA)
    ).coalesce(n_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def whitespace_tokenize(text: str | None) -> list[bytes]:
    """Lowercase ASCII letters and split the text on ASCII whitespace."""
    return (text or "").encode().lower().split()
