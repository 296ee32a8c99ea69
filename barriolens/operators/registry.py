"""The source registry: available sources, their order, and the permitted uses of their files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from barriolens.functions.parsing import allow_duplicate_keys, json_sql
from barriolens.operators.coercion import RowContract, coerce_variants
from barriolens.operators.ordering import first_per_key, number_rows
from barriolens.schemas import SOURCE_FIELDS

_SOURCE_CONTRACT = RowContract(
    SOURCE_FIELDS, defaults={"source_key": "replace(lower(source_name), ' ', '_')"}
)


def in_registry_order(registry_df: DataFrame) -> DataFrame:
    """Return the 1-based source ordinal ``source_ord``, followed by the registry fields."""
    numbered_df = number_rows(registry_df, ["source_place"])
    return numbered_df.select(
        F.col("row_no").cast("int").alias("source_ord"), *SOURCE_FIELDS
    )
