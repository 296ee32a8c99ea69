"""Parse staged CSV files into typed rows and validate them before loading."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barriolens.functions.text import first_non_empty
from barriolens.operators.coercion import RowContract, coerce_texts
from barriolens.operators.joins import MAX_CONFIG_TABLE_BYTES, broadcast_if_small
from barriolens.operators.normalizing import LISTING_DEFAULTS
from barriolens.runtime import rebalance_by_keys
from barriolens.schemas import (
    LISTING_FIELDS,
    LISTING_KEY,
    MAX_LENGTHS,
    POST_FIELDS,
    POST_KEY,
    SOURCE_FIELDS,
)

# Valid values for a post's content_type.
ALLOWED_CONTENT_TYPES = (
    "forum_posts",
    "questions_answers",
    "discussions",
    "comments",
    "public_social_posts",
    "public_video_comments",
    "articles",
    "community_discussion",
    "community_discussions",
    "housing_program_questions",
    "real_estate_investment_discussions",
)

# Columns that uniquely identify a staged row, even across runs.
LINEAGE_COLUMNS = ("file_id", "file_name", "staged_at", "row_no")

# The order in which staged rows are applied.
LOAD_ORDER = ("staged_at", "file_id", "row_no")

# Matches one CSV row, whose quoted values may contain line breaks. Possessive quantifiers keep the scan linear.
_CSV_VALUE = r'(?:"(?:[^"]++|"")*+"?+)?+[^,\r\n]*+'
_CSV_ROW = rf"(?=[^\r\n]){_CSV_VALUE}(?:,{_CSV_VALUE})*+"


@dataclass(frozen=True)
class StagedFile:
    """The name and row contract of one of the three files in a staging run."""

    name: str
    contract: RowContract


STAGED_LISTINGS = StagedFile(
    "properties.csv",
    RowContract(
        LISTING_FIELDS,
        required=LISTING_KEY,
        defaults=LISTING_DEFAULTS
        | dict.fromkeys(("created_at", "updated_at", "last_seen_at"), "staged_at"),
        max_lengths=MAX_LENGTHS,
    ),
)
STAGED_POSTS = StagedFile(
    "community_content.csv",
    RowContract(
        POST_FIELDS,
        required=(*POST_KEY, "source_key"),
        defaults={"engagement_metrics": "'[]'", "legal_status": "'manual_review'"},
        max_lengths=MAX_LENGTHS,
        json_texts=("engagement_metrics",),
    ),
)
STAGED_SOURCES = StagedFile(
    "source_configs.csv",
    RowContract(
        SOURCE_FIELDS, required=("source_key", "source_name"), lists_must_be_arrays=True
    ),
)


def staged_rows(staged_files: DataFrame, kind: StagedFile) -> DataFrame:
    """Parse the files of the given kind into data rows with string fields. ``row_no`` starts at 1 in each file.

    ``original`` holds the raw line, and ``misfit`` is set if that line has the wrong number of fields.
    """
    lines = (
        staged_files.filter(F.col("file_name") == kind.name)
        .select(
            "file_id",
            "file_name",
            "staged_at",
            F.posexplode(F.regexp_extract_all("body", F.lit(_CSV_ROW), 0)).alias(
                "row_no", "original"
            ),
        )
        .filter(F.col("row_no") > 0)
    )
    return parse_csv_fields(
        rebalance_by_keys(lines, "file_id", "row_no"), kind.contract.fields
    )


def parse_csv_fields(lines: DataFrame, fields: Iterable[str]) -> DataFrame:
    """Parse the CSV row in ``original`` into string ``fields``, setting ``misfit`` on a field count mismatch."""
    schema = ", ".join(f"{name} STRING" for name in (*fields, "misfit"))
    parsed = F.from_csv(
        "original", schema, {"escape": '"', "columnNameOfCorruptRecord": "misfit"}
    )
    return lines.withColumn("_values", parsed).select(*lines.columns, "_values.*")


def coerce_staged_rows(df: DataFrame, kind: StagedFile) -> DataFrame:
    """Coerce staged rows to their types. A row with the wrong field count gets only the ':field_count' violation."""
    reason = F.when(F.col("misfit").isNull(), F.col("reason")).otherwise(":field_count")
    return coerce_texts(df, kind.contract).withColumn("reason", reason).drop("misfit")


def read_staged(staged_files: DataFrame, kind: StagedFile) -> DataFrame:
    return coerce_staged_rows(staged_rows(staged_files, kind), kind)


def nullify_valid_raw_lines(df: DataFrame) -> DataFrame:
    """Keep the raw line only for rows that will be quarantined, which halves the checkpoint size."""
    return df.withColumn("original", F.when(F.col("reason") != "", F.col("original")))


def rejected_rows(df: DataFrame) -> DataFrame:
    """Return the rows to quarantine, with their lineage, rejection reason and raw line."""
    return df.filter("reason <> ''").select(*LINEAGE_COLUMNS, "reason", "original")


def reject_unknown_sources(posts: DataFrame, registry: DataFrame) -> DataFrame:
    """Add an 'unknown_source' violation to posts whose source key is not in the registry."""
    known_sources = registry.selectExpr("source_key", "true AS _known")
    joined = posts.join(
        broadcast_if_small(known_sources, MAX_CONFIG_TABLE_BYTES), "source_key", "left"
    )
    return _flag_violation(
        joined, "source_key", "unknown_source", F.col("_known").isNull()
    ).drop("_known")


def validate_listings(staged_files: DataFrame) -> DataFrame:
    """Validate staged listings with the load-time checks plus a duplicate key check."""
    return _flag_duplicate_keys(
        read_staged(staged_files, STAGED_LISTINGS), "listing_id"
    )


def validate_posts(staged_files: DataFrame, registry: DataFrame) -> DataFrame:
    """Validate staged posts against the full field contract, which is stricter than the load-time checks."""
    required = (
        *STAGED_POSTS.contract.required,
        "source_type",
        "platform",
        "crawl_timestamp",
    )
    strict_kind = replace(
        STAGED_POSTS, contract=replace(STAGED_POSTS.contract, required=required)
    )
    posts = reject_unknown_sources(read_staged(staged_files, strict_kind), registry)
    posts = _flag_violation(
        posts,
        "content_type",
        "not_allowed",
        ~F.col("content_type").isin(*ALLOWED_CONTENT_TYPES),
    )
    return _flag_duplicate_keys(posts, "content_id")


def violations(rejected: DataFrame) -> DataFrame:
    """Explode rejected rows into one row per violation, with its ``column_name`` and ``rule``."""
    exploded = rejected.select(
        "file_id", "row_no", F.explode(F.split("reason", ",")).alias("problem")
    )
    return exploded.select(
        "file_id",
        "row_no",
        F.substring_index("problem", ":", 1).alias("column_name"),
        F.substring_index("problem", ":", -1).alias("rule"),
    )


def _has_expected_field_count() -> Column:
    return F.col("reason") != ":field_count"


def _flag_violation(
    df: DataFrame, column_name: str, rule: str, is_invalid: Column
) -> DataFrame:
    violation = F.when(
        _has_expected_field_count() & (F.col(column_name) != "") & is_invalid,
        f"{column_name}:{rule}",
    )
    return df.withColumn(
        "reason", F.concat_ws(",", first_non_empty("reason"), violation)
    )


def _flag_duplicate_keys(df: DataFrame, id_column: str) -> DataFrame:
    # A window partition never spans files, and each file has already fit in a single task.
    key_window = Window.partitionBy(
        "file_id", "source_name", id_column, _has_expected_field_count()
    )
    return _flag_violation(
        df,
        id_column,
        "repeated_key",
        F.row_number().over(key_window.orderBy("row_no")) > 1,
    )
