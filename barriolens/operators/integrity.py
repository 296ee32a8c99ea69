"""Referential integrity and completeness checks for the stored tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barriolens.functions.columns import any_of, labels_where
from barriolens.functions.numbers import percent
from barriolens.functions.text import has_text
from barriolens.operators.joins import join_skew_aware, missing_keys
from barriolens.schemas import LIST, TEXT


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key with ON DELETE CASCADE semantics if ``cascades`` is true, otherwise ON DELETE SET NULL."""

    child: str
    column: str
    parent: str
    cascades: bool


FOREIGN_KEYS = (
    ForeignKey("property_followups", "property_id", "listings", cascades=True),
    ForeignKey("monitoring_alerts", "property_id", "listings", cascades=False),
    ForeignKey("community_content", "source_key", "source_registry", cascades=False),
)
PARENT_KEYS = {"listings": "id", "source_registry": "source_key"}
LINKED_TABLES = (*PARENT_KEYS, *(fk.child for fk in FOREIGN_KEYS))

# The fields that reports and alerts depend on.
IMPORTANT_FIELDS = {
    "listings": (
        "source_url",
        "title",
        "price",
        "property_type",
        "square_meters",
        "state",
        "municipality",
        "colonia",
        "latitude",
        "longitude",
        "broker_name",
        "legal_status",
    ),
    "community_content": (
        "source_url",
        "content",
        "author_display_name",
        "published_at",
        "platform",
        "municipality",
        "sentiment",
        "extracted_keywords",
    ),
}

# Ingestion stores 0 in these fields when the source value is missing.
ZERO_MEANS_MISSING = ("price", "square_meters")


def find_orphans(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per child record whose non-null foreign key has no matching parent."""

    def find_orphans_for_key(fk: ForeignKey) -> DataFrame:
        children = tables[fk.child].filter(F.col(fk.column).isNotNull())
        orphan_keys = missing_keys(
            children, fk.column, tables[fk.parent], PARENT_KEYS[fk.parent]
        )
        return join_skew_aware(children, orphan_keys, [fk.column], salt="id").select(
            F.lit(fk.child).alias("child_table"),
            F.col("id").alias("child_id"),
            F.col(fk.column).cast("string").alias("missing_key"),
        )

    return reduce(DataFrame.union, map(find_orphans_for_key, FOREIGN_KEYS))


def delete_with_references(
    tables: Mapping[str, DataFrame], conditions: Mapping[str, Column]
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Delete parent rows matching their table's condition, then apply each foreign key's ON DELETE action.

    Returns the updated tables and an audit DataFrame with one row per 'deleted' or 'detached' record.
    """
    updated_tables = dict(tables)
    audit_dfs = []
    deleted_keys = {}
    for name, condition in conditions.items():
        deleted = tables[name].filter(condition)
        updated_tables[name] = tables[name].filter(~condition.eqNullSafe(True))
        deleted_keys[name] = deleted.select(PARENT_KEYS[name], F.lit(True))
        audit_dfs.append(_audit_rows(deleted, name, PARENT_KEYS[name], "deleted"))

    for fk in (fk for fk in FOREIGN_KEYS if fk.parent in deleted_keys):
        flagged = join_skew_aware(
            tables[fk.child],
            deleted_keys[fk.parent].toDF(fk.column, "_gone"),
            [fk.column],
            "left",
            salt="id",
        )
        is_unaffected = F.col("_gone").isNull()
        audit_dfs.append(
            _audit_rows(
                flagged.filter(~is_unaffected),
                fk.child,
                "id",
                "deleted" if fk.cascades else "detached",
            )
        )
        if fk.cascades:
            updated_tables[fk.child] = flagged.filter(is_unaffected).drop("_gone")
        else:
            updated_tables[fk.child] = flagged.withColumn(
                fk.column, F.when(is_unaffected, F.col(fk.column))
            ).drop("_gone")
    return updated_tables, reduce(DataFrame.union, audit_dfs)


def _audit_rows(df: DataFrame, table: str, key_col: str, effect: str) -> DataFrame:
    row_key = F.col(key_col).cast("string")
    return df.select(
        F.lit(table).alias("table_name"),
        row_key.alias("row_key"),
        F.lit(effect).alias("effect"),
    )


def _missing_conditions(df: DataFrame, fields: Sequence[str]) -> dict[str, Column]:
    def is_missing(name: str) -> Column:
        value = F.col(name)
        data_type = df.schema[name].dataType
        if data_type == TEXT:
            return ~has_text(name)
        if data_type == LIST:
            return value.isNull() | (F.size(value) == 0)
        return (
            value.isNull() | (value == 0)
            if name in ZERO_MEANS_MISSING
            else value.isNull()
        )

    return {name: is_missing(name) for name in fields}


def completeness(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Count missing values per source and field. All fields are counted in one pass."""
    missing_counts = [
        F.count_if(condition).alias(name)
        for name, condition in _missing_conditions(df, fields).items()
    ]
    return (
        df.groupBy("source_name")
        .agg(F.count("*").alias("total_rows"), *missing_counts)
        .unpivot(
            ["source_name", "total_rows"], list(fields), "field_name", "missing_rows"
        )
        .select("source_name", "field_name", "total_rows", "missing_rows")
        .withColumn("missing_percent", percent("missing_rows", "total_rows"))
    )


def incomplete_records(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return ``id`` and ``missing_fields`` for records missing at least one of ``fields``."""
    conditions = _missing_conditions(df, fields)
    return df.filter(any_of(conditions.values())).select(
        "id", labels_where(conditions).alias("missing_fields")
    )
