"""Coerce text or JSON input to typed columns and report validation errors.

A coerced DataFrame has a ``reason`` column: '' for a valid row, otherwise a comma-separated list of
``column:rule`` errors. The rules are 'required', 'unreadable' and 'too_large'.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, NumericType

from barriolens.functions.parsing import (
    allow_duplicate_keys,
    is_number_sql,
    json_sql,
    number_sql,
    time_sql,
)
from barriolens.schemas import FLAG, LIST, TEXT, TIME


@dataclass(frozen=True)
class RowContract:
    """Schema and constraints for a table's incoming rows. ``defaults`` holds SQL expressions for empty values."""

    fields: Mapping[str, DataType]
    required: tuple[str, ...] = ()
    defaults: Mapping[str, str] = field(default_factory=dict)
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    json_texts: tuple[str, ...] = ()
    lists_must_be_arrays: bool = False


def coerce_texts(df: DataFrame, contract: RowContract) -> DataFrame:
    """Coerce string fields to the contract's types, parsing lists as JSON. Other columns pass through."""
    allow_duplicate_keys(df.sparkSession)
    list_columns = [
        name for name, data_type in contract.fields.items() if data_type == LIST
    ]
    json_exprs = [
        f"{json_sql(name)} AS _json_{name}"
        for name in (*list_columns, *contract.json_texts)
    ]
    malformed_conditions = {
        name: f"_json_{name} IS NULL" for name in (*list_columns, *contract.json_texts)
    }
    if contract.lists_must_be_arrays:
        malformed_conditions |= {
            name: f"_typed_{name} IS NULL" for name in list_columns
        }
    return _coerce(
        df.selectExpr("*", *json_exprs),
        contract,
        _other_columns(df, contract),
        malformed_conditions,
    )


def coerce_variants(df: DataFrame, contract: RowContract) -> DataFrame:
    """Coerce variant fields to the contract's types. Scalar fields accept only strings and numbers."""
    passthrough_columns = _other_columns(df, contract)
    scalar_columns = [
        name for name, data_type in contract.fields.items() if data_type != LIST
    ]
    string_exprs = [
        (
            f"to_json({name}) AS {name}"
            if name in contract.json_texts
            else f"CAST({name} AS STRING) AS {name}"
        )
        for name in scalar_columns
    ]
    # The first-character check short-circuits for nearly every value, so schema_of_variant rarely runs.
    malformed_conditions = {
        name: f"left({name}, 1) IN ('[', '{{', 't', 'f') AND schema_of_variant(_json_{name}) <> 'STRING'"
        for name in scalar_columns
        if name not in contract.json_texts
    }
    variant_exprs = [f"{name} AS _json_{name}" for name in contract.fields]
    return _coerce(
        df.selectExpr(*passthrough_columns, *string_exprs, *variant_exprs),
        contract,
        passthrough_columns,
        malformed_conditions,
    )


def accepted(coerced: DataFrame) -> DataFrame:
    """Return the valid rows. Checkpoint ``coerced`` first, or the filter repeats all the parsing."""
    return coerced.filter("reason = ''").drop("reason", "original")


def _other_columns(df: DataFrame, contract: RowContract) -> list[str]:
    return [name for name in df.columns if name not in contract.fields]


def _coerce(
    df: DataFrame,
    contract: RowContract,
    passthrough_columns: list[str],
    malformed_conditions: Mapping[str, str],
) -> DataFrame:
    cast_exprs = [
        f"{_typed_sql(name, data_type)} AS _typed_{name}"
        for name, data_type in contract.fields.items()
        if data_type != TEXT
    ]
    value_exprs = [
        f"{_value_sql(name, contract)} AS {name}" for name in contract.fields
    ]
    error_exprs = filter(
        None,
        (
            _validation_error_sql(name, contract, malformed_conditions.get(name))
            for name in contract.fields
        ),
    )
    reason_expr = f"concat_ws(',', {', '.join(error_exprs)}) AS reason"
    return df.selectExpr("*", *cast_exprs).selectExpr(
        *passthrough_columns, *value_exprs, reason_expr
    )


def _typed_sql(name: str, data_type: DataType) -> str:
    if data_type == LIST:
        return f"try_cast(_json_{name} AS ARRAY<STRING>)"
    if data_type == FLAG:
        return f"lower({name}) <=> 'true'"
    return f"IF({name} <> '', {time_sql(name) if data_type == TIME else number_sql(name, data_type)}, NULL)"


def _value_sql(name: str, contract: RowContract) -> str:
    data_type = contract.fields[name]
    if data_type == LIST:
        return f"coalesce(_typed_{name}, array())"
    if data_type == TEXT:
        return f"IF({name} <> '', {name}, {contract.defaults.get(name, repr(''))})"
    return f"coalesce(_typed_{name}, CAST({contract.defaults.get(name, 'NULL')} AS {data_type.simpleString()}))"


def _validation_error_sql(
    name: str, contract: RowContract, malformed_condition: str | None
) -> str | None:
    """Build SQL that reports the column's first failed validation rule, or return None if no rules apply."""
    data_type = contract.fields[name]
    rules = [(malformed_condition, "unreadable")] if malformed_condition else []
    if isinstance(data_type, NumericType):
        rules.append(
            (f"_typed_{name} IS NULL AND {is_number_sql(name, data_type)}", "too_large")
        )
    if isinstance(data_type, NumericType) or data_type == TIME:
        rules.append((f"_typed_{name} IS NULL", "unreadable"))
    if name in contract.max_lengths:
        rules.append((f"length({name}) > {contract.max_lengths[name]}", "too_large"))
    cases = [
        f"WHEN {name} <> '' AND {condition} THEN '{name}:{rule}'"
        for condition, rule in rules
    ]
    if name in contract.required:
        cases.append(f"WHEN coalesce({name}, '') = '' THEN '{name}:required'")
    return f"CASE {' '.join(cases)} END" if cases else None
