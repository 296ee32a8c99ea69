"""Normalise schemaless records into typed listings and posts, and deduplicate by id, keeping the first record."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barriolens.functions.fields import field, first_present, first_truthy, is_truthy
from barriolens.functions.text import first_non_empty
from barriolens.operators.coercion import RowContract, accepted, coerce_variants
from barriolens.operators.deliveries import parse_files, split_records
from barriolens.operators.joins import join_skew_aware
from barriolens.operators.ordering import first_per_key
from barriolens.runtime import checkpoint, rebalance_by_keys, run_concurrently
from barriolens.schemas import LISTING_FIELDS, MAX_LENGTHS, POST_FIELDS

LISTING_AMOUNTS = ("price", "square_meters", "lot_meters")
LISTING_COUNTS = ("bedrooms", "bathrooms", "parking_spaces")

# Defaults for empty listing fields, as SQL expressions.
LISTING_DEFAULTS = {
    **dict.fromkeys((*LISTING_AMOUNTS, *LISTING_COUNTS), "0"),
    "currency": "'MXN'",
    "listing_status": "'active'",
    "legal_status": "'manual_review'",
}

# Source field names for each post field, in order of precedence.
POST_ID_FIELDS = ("content_id", "comment_id", "discussion_id", "post_id")
POST_LINK_FIELDS = ("source_url", "thread_url", "parent_url")
POST_ALIASES = {
    "content": ("body", "description"),
    "author_display_name": ("author",),
    "published_at": ("created_at",),
    "parent_url": ("thread_url",),
    "discussion_id": ("thread_id",),
    "neighborhood": ("colonia",),
    "asking_price": ("price",),
}

# Fallback SQL expressions, used only when a post field is absent from the record.
POST_FALLBACKS = {
    "content_type": "'community_discussion'",
    "state": "source.state",
    "municipality": "source.municipality",
    "language": "source.language",
    "crawl_timestamp": "delivered_at",
}

FINGERPRINT_DIGITS = 24

# Deduplication order within a delivery: the first record is kept.
ARRIVAL_ORDER = ("source_place", "item_no", "file_id")

# Merge order across deliveries: the latest is applied last.
DELIVERY_ORDER = ("delivered_at", "delivery_id")

_LINEAGE_COLUMNS = (
    "file_id",
    "item_no",
    "delivery_id",
    "delivered_at",
    "file_name",
    "source.source_place",
    "record",
)
_QUARANTINE_COLUMNS = ("delivery_id", "file_id", "file_name", "item_no")

_LISTING_CONTRACT = RowContract(
    LISTING_FIELDS,
    defaults=LISTING_DEFAULTS
    | dict.fromkeys(("created_at", "updated_at", "last_seen_at"), "delivered_at"),
    max_lengths=MAX_LENGTHS,
)
_POST_CONTRACT = RowContract(
    POST_FIELDS,
    defaults={"engagement_metrics": "'{}'", "legal_status": "'manual_review'"},
    max_lengths=MAX_LENGTHS,
    json_texts=("engagement_metrics",),
)


@dataclass(frozen=True)
class IngestOptions:
    """Overrides for the default ingestion rules. Each trades one kind of data loss for another."""

    # Generate missing listing ids from a record hash instead of the collision-prone field count.
    hash_missing_ids: bool = False
    # Deduplicate within each source. Otherwise a shared id is kept only for the earliest source in the registry.
    dedupe_per_source: bool = False
    # Store missing prices as null instead of 0, which would bias means and medians downward.
    null_missing_prices: bool = False
    # Skip files from restricted sources that require a partnership.
    skip_refused_sources: bool = False


DEFAULT_INGEST_OPTIONS = IngestOptions()


def normalize_listings(
    records: DataFrame, options: IngestOptions = DEFAULT_INGEST_OPTIONS
) -> DataFrame:
    """Coerce records routed as 'listing' to the listing schema. ``made_up_id`` flags generated ids."""
    id_suffix = (
        _fingerprint_sql("to_json(record)")
        if options.hash_missing_ids
        else "field_count"
    )
    field_exprs = {name: field(name) for name in LISTING_FIELDS} | {
        "listing_id": first_truthy(
            "listing_id", default=f"concat(source.source_name, '-', {id_suffix})"
        ),
        "source_name": "CAST(source.source_name AS VARIANT)",
        "last_seen_at": "CAST(NULL AS VARIANT)",
        **{name: first_truthy(name) for name in LISTING_AMOUNTS},
        **{name: _integer_sql(name) for name in LISTING_COUNTS},
    }
    contract = _LISTING_CONTRACT
    if options.null_missing_prices:
        contract = replace(contract, defaults={**contract.defaults, "price": "NULL"})
    return _normalize(
        records.filter("route = 'listing'"), field_exprs, ["listing_id"], contract
    )


def content_identity(records: DataFrame) -> DataFrame:
    """Return the id, canonical URL and id source field for each record routed as 'community'."""
    origin_cases = " ".join(
        f"WHEN {is_truthy(name)} THEN '{name}'" for name in POST_ID_FIELDS
    )
    return records.filter("route = 'community'").selectExpr(
        "file_id",
        "item_no",
        "source.source_key",
        f"CAST({_content_id_sql()} AS STRING) AS content_id",
        f"CAST({_canonical_link_sql()} AS STRING) AS source_url",
        f"CASE {origin_cases} ELSE 'fingerprint' END AS id_origin",
    )


def normalize_posts(records: DataFrame) -> DataFrame:
    """Coerce records routed as 'community' to the post schema. ``made_up_id`` flags fingerprint-based ids."""
    field_exprs = {
        name: first_present(
            name, *POST_ALIASES.get(name, ()), default=POST_FALLBACKS.get(name, "NULL")
        )
        for name in POST_FIELDS
    }
    source_fields = ("source_key", "source_name", "source_type", "platform")
    field_exprs |= {name: f"CAST(source.{name} AS VARIANT)" for name in source_fields}
    field_exprs |= {
        "content_id": _content_id_sql(),
        "source_url": _canonical_link_sql(),
    }
    return _normalize(
        records.filter("route = 'community'"),
        field_exprs,
        POST_ID_FIELDS,
        _POST_CONTRACT,
    )


def _normalize(
    records: DataFrame,
    field_exprs: Mapping[str, str],
    id_fields: Sequence[str],
    contract: RowContract,
) -> DataFrame:
    missing_id_sql = f"NOT ({' OR '.join(map(is_truthy, id_fields))}) AS made_up_id"
    projected = records.selectExpr(
        *_LINEAGE_COLUMNS,
        missing_id_sql,
        *(f"{sql} AS {name}" for name, sql in field_exprs.items()),
    )
    raw_json_sql = "IF(reason = '', NULL, to_json(record)) AS original"
    return coerce_variants(projected, contract).selectExpr(
        "* EXCEPT (record)", raw_json_sql
    )


def _integer_sql(name: str) -> str:
    """Build SQL that truncates a JSON number to an integer. Strings are unchanged, so '2.5' fails coercion."""
    is_fractional = f"schema_of_variant({field(name)}) RLIKE '^(DECIMAL|DOUBLE)'"
    truncated = f"CAST(try_cast({field(name)} AS BIGINT) AS VARIANT)"
    return f"coalesce(IF({is_fractional}, {truncated}, NULL), {first_truthy(name)})"


def _canonical_link_sql() -> str:
    return first_truthy(*POST_LINK_FIELDS, default="''")


def _content_id_sql() -> str:
    """Build SQL for the supplied id, falling back to the source key plus a hash. Explicit nulls hash as 'None'."""
    parts = (
        _canonical_link_sql(),
        first_present("title", default="''"),
        first_present("content", "body", default="''"),
    )
    hash_inputs = ", ".join(
        f"coalesce(CAST({part} AS STRING), 'None')" for part in parts
    )
    fingerprint = _fingerprint_sql(f"concat_ws('|', source.source_key, {hash_inputs})")
    return first_truthy(
        *POST_ID_FIELDS, default=f"concat(source.source_key, '-', {fingerprint})"
    )


def _fingerprint_sql(expr: str) -> str:
    return f"left(sha2({expr}, 256), {FINGERPRINT_DIGITS})"


def rejected_records(normalized: DataFrame) -> DataFrame:
    """Return the rows to quarantine, with their lineage, rejection reason and original JSON."""
    return normalized.filter("reason <> ''").select(
        *_QUARANTINE_COLUMNS, "reason", "original"
    )


def deduplicate_records(
    records: DataFrame, partition_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first record per deduplication key within each ``partition_by`` group.

    The key is the record's id, falling back to its URL and then to its source, address and price.
    """
    id_cols = [
        name
        for name in ("listing_id", "content_id", "source_url")
        if name in records.columns
    ]
    fallback_cols = [
        name for name in ("source_name", "address", "price") if name in records.columns
    ]
    keyed = records.withColumn(
        "_identity", first_non_empty(*id_cols, F.concat_ws("-", *fallback_cols))
    )
    return first_per_key(keyed, [*partition_by, "_identity"], order_by).drop(
        "_identity"
    )


@dataclass(frozen=True)
class IngestionResult:
    """Accepted listings and posts from a batch of deliveries, before deduplication, plus the quarantined records."""

    listing_candidates: DataFrame
    post_candidates: DataFrame
    quarantine: DataFrame
    options: IngestOptions

    @property
    def _scope(self) -> list[str]:
        return (
            ["delivery_id", "source_name"]
            if self.options.dedupe_per_source
            else ["delivery_id"]
        )

    def listings(self) -> DataFrame:
        """Return the first listing per id in each delivery."""
        return deduplicate_records(self.listing_candidates, self._scope, ARRIVAL_ORDER)

    def posts(self) -> DataFrame:
        """Return the first post per id in each delivery."""
        return deduplicate_records(self.post_candidates, self._scope, ARRIVAL_ORDER)

    def losses(self) -> DataFrame:
        """Return each dropped duplicate with the record retained in its place and the ``cause``."""
        common_cols = ["delivery_id", "source_name", "made_up_id", *ARRIVAL_ORDER]
        listings = self.listing_candidates.selectExpr(
            *common_cols, "'listing' AS kind", "listing_id AS record_id"
        )
        posts = self.post_candidates.selectExpr(
            *common_cols, "'community' AS kind", "content_id AS record_id"
        )
        candidates = listings.unionByName(posts)
        keys = [*self._scope, "kind", "record_id"]
        retained = candidates.groupBy(*keys).agg(
            F.min(F.struct(*ARRIVAL_ORDER, "source_name")).alias("kept"),
            F.count("*").alias("rivals"),
        )
        cause = """CASE WHEN source_place <> kept.source_place THEN 'other_source'
                        WHEN made_up_id THEN 'fallback_id' ELSE 'repeat' END"""
        return (
            join_skew_aware(
                candidates, retained.filter("rivals > 1"), keys, salt="item_no"
            )
            .filter("file_id <> kept.file_id OR item_no <> kept.item_no")
            .selectExpr(
                "file_id",
                "item_no",
                "delivery_id",
                "kind",
                "record_id",
                "source_name",
                "kept.file_id AS kept_file_id",
                "kept.item_no AS kept_item_no",
                "kept.source_name AS kept_source_name",
                f"{cause} AS cause",
            )
        )


def ingest(
    raw_files: DataFrame,
    registry: DataFrame,
    options: IngestOptions = DEFAULT_INGEST_OPTIONS,
) -> IngestionResult:
    """Route and normalise records from delivered files. Invalid files or records do not fail the batch.

    Each file is parsed once. Its records are then rebalanced across partitions so large files are coerced in parallel.
    """
    files = parse_files(raw_files, registry)
    if options.skip_refused_sources:
        files = files.filter("source.refused IS NOT TRUE")
    records = checkpoint(rebalance_by_keys(split_records(files), "file_id", "item_no"))
    normalized = (normalize_listings(records, options), normalize_posts(records))
    listings, posts = run_concurrently(
        raw_files.sparkSession, [partial(checkpoint, df) for df in normalized]
    )
    unroutable = records.filter("route NOT IN ('listing', 'community')").selectExpr(
        *_QUARANTINE_COLUMNS,
        "route AS reason",
        "coalesce(unusable_body, CAST(record AS STRING)) AS original",
    )
    quarantine = unroutable.unionByName(rejected_records(listings)).unionByName(
        rejected_records(posts)
    )
    return IngestionResult(accepted(listings), accepted(posts), quarantine, options)
