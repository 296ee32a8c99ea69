"""Checking JSON records against a schema that is given as data, with built-in column expressions only.

A schema is a JSON Schema, or a list of ``fields`` with a name, a type and perhaps ``required`` or ``allowed``.
Each keyword becomes a condition on a variant, so checking a table is a projection that shuffles nothing.
"""

from __future__ import annotations

import json
import operator
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barriolens.functions.columns import any_of
from barriolens.functions.parsing import TIME_PATTERN

Schema = Mapping[str, Any] | bool

VIOLATIONS_TYPE = "array<struct<path: string, rule: string>>"

# The keywords that describe a value, or hold other schemas, without restricting it.
ANNOTATIONS = frozenset(
    "$schema $id $comment $defs definitions title description default examples deprecated readOnly writeOnly".split()
)

# What each type of a field list is in JSON Schema.
FIELD_TYPES = {
    "float": {"type": "number"},
    "datetime": {"type": "string", "format": "date-time"},
}

FORMATS = {
    "date": r"^((?!0000)\d{4}-\d{2}-\d{2})\z",
    "date-time": TIME_PATTERN,
    "uri": r"^([A-Za-z][A-Za-z0-9+.-]*+:\S*+)\z",
    "email": r"^([^@\s]++@[^@\s]++)\z",
}

# For each keyword that sets a limit: the type that it applies to, and the test that a value's measure must pass.
LIMITS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", operator.ge),
    "maxLength": ("string", operator.le),
    "minItems": ("array", operator.ge),
    "maxItems": ("array", operator.le),
    "minProperties": ("object", operator.ge),
    "maxProperties": ("object", operator.le),
}

# The first characters that the JSON text of a value of each type can have.
_FIRST_CHARS_BY_TYPE = {
    "string": '"',
    "number": "-0123456789",
    "boolean": "tf",
    "null": "n",
    "array": "[",
    "object": "{",
}


def with_violations(
    rows: DataFrame, schema: Schema, record: str | None = None
) -> DataFrame:
    """Add the ``violations`` of the variant column ``record``, or of the row itself, whose null columns are absent."""
    value = F.col(record) if record else F.parse_json(F.to_json(F.struct("*")))
    # Behind a generator the value is worked out once, and not again for each rule.
    bound = rows.withColumn("_record", F.explode(F.array(value)))
    return bound.withColumn(
        "violations", find_violations(F.col("_record"), schema)
    ).drop("_record")


def find_violations(record: Column, schema: Schema) -> Column:
    """The array of the rules that a variant breaks: each one's ``path``, such as '/tags/0', and keyword as ``rule``.

    A keyword, type or format that is not supported raises ``ValueError``, so that no rule is skipped unnoticed.
    Patterns are Java's, and numbers are compared as doubles.
    """
    root = (
        schema_from_fields(schema["fields"])
        if isinstance(schema, Mapping) and "fields" in schema
        else schema
    )
    return _VariantNode(record, F.lit(""), root).violations(root)


def schema_from_fields(fields: Sequence[Mapping[str, Any]]) -> Schema:
    """The JSON Schema of a list of fields. One that is not required may also be null."""

    def described(field: Mapping[str, Any]) -> Schema:
        rules = dict(FIELD_TYPES.get(field["type"], {"type": field["type"]}))
        if not field.get("required"):
            rules["type"] = [rules["type"], "null"]
        return (
            rules | {"enum": [*field["allowed"], None]} if "allowed" in field else rules
        )

    required = [field["name"] for field in fields if field.get("required")]
    return {
        "type": "object",
        "required": required,
        "properties": {field["name"]: described(field) for field in fields},
    }


def _empty_violations() -> Column:
    return F.array().cast(VIOLATIONS_TYPE)


class _VariantNode:
    """A variant at some ``path`` of a record. It is SQL null if it is absent, and then breaks no rule."""

    def __init__(
        self,
        variant: Column,
        path: Column,
        root: Schema,
        references: tuple[str, ...] = (),
    ):
        self._variant = variant
        self._path = path
        self._root = root
        self._references = references
        self._text = variant.try_cast("string")
        self._items = variant.try_cast("array<variant>")
        self._fields = variant.try_cast("map<string, variant>")

    def violations(self, schema: Schema) -> Column:
        if isinstance(schema, bool):
            schema = {} if schema else {"not": {}}
        found = [
            part
            for keyword in schema
            if keyword not in ANNOTATIONS
            for part in self._check(keyword, schema)
        ]
        listed = F.flatten(F.array_compact(F.array(_empty_violations(), *found)))
        return F.when(self._variant.isNotNull(), listed).otherwise(_empty_violations())

    def _check(self, keyword: str, schema: Mapping[str, Any]) -> Iterator[Column]:
        """Arrays of the violations of one keyword, each of which may be null if there are none."""
        given = schema[keyword]
        match keyword:
            case "required":
                for field in map(self._field, given):
                    yield field._violation(
                        keyword, self._fields.isNotNull() & field._variant.isNull()
                    )
            case "properties":
                yield from (
                    self._field(name).violations(rules) for name, rules in given.items()
                )
            case "additionalProperties":
                declared = F.lit(list(schema.get("properties", ()))).cast(
                    "array<string>"
                )
                yield F.flatten(
                    F.transform(
                        F.array_except(F.map_keys(self._fields), declared),
                        self._extra(given),
                    )
                )
            case "items":
                yield F.flatten(
                    F.transform(
                        self._items,
                        lambda item, no: self._child(item, no).violations(given),
                    )
                )
            case "allOf":
                yield from map(self.violations, given)
            case "if":
                then, otherwise = (
                    self.violations(schema.get(branch, True))
                    for branch in ("then", "else")
                )
                yield F.when(self._meets(given), then).otherwise(otherwise)
            case "$ref":
                yield self._referred(given)
            case "then" | "else":
                pass
            case _:
                yield self._violation(keyword, ~self._passes(keyword, given))

    def _passes(self, keyword: str, given: Any) -> Column:
        """Whether the value itself passes a keyword; null if that is for another type."""
        match keyword:
            case "type":
                return any_of(
                    map(self._is_a, [given] if isinstance(given, str) else given)
                )
            case "enum" | "const":
                options = given if keyword == "enum" else [given]
                return F.to_json(self._variant).isin(
                    [F.to_json(F.parse_json(F.lit(json.dumps(x)))) for x in options]
                )
            case "pattern":
                return F.when(self._is_a("string"), self._text.rlike(given))
            case "format" if given in FORMATS:
                matched = F.regexp_extract(self._text, FORMATS[given], 1)
                is_real = (
                    matched.try_cast("timestamp_ntz").isNotNull()
                    if given.startswith("date")
                    else matched != ""
                )
                return F.when(self._is_a("string"), is_real)
            case "uniqueItems":
                distinct = F.array_distinct(
                    F.transform(self._items, lambda item: F.to_json(item))
                )
                return F.lit(not given) | (
                    F.array_size(distinct) == F.array_size(self._items)
                )
            case "anyOf" | "oneOf":
                met = reduce(
                    operator.add, (self._meets(rules).cast("int") for rules in given)
                )
                return met == 1 if keyword == "oneOf" else met > 0
            case "not":
                return ~self._meets(given)
            case _ if keyword in LIMITS:
                kind, holds = LIMITS[keyword]
                return F.when(
                    self._is_a(kind), holds(self._measure(kind), float(given))
                )
        raise ValueError(
            f"The schema's rule {keyword}: {json.dumps(given)} is not supported."
        )

    def _is_a(self, kind: str) -> Column:
        if kind == "integer":
            return self._is_a("number") & (self._measure("number") % 1 == 0)
        if kind not in _FIRST_CHARS_BY_TYPE:
            raise ValueError(f"The schema's type {kind} is not supported.")
        return F.left(F.to_json(self._variant), F.lit(1)).isin(
            *_FIRST_CHARS_BY_TYPE[kind]
        )

    def _measure(self, kind: str) -> Column:
        if kind == "number":
            return self._variant.try_cast("double")
        return (
            F.length(self._text)
            if kind == "string"
            else F.size(self._items if kind == "array" else self._fields)
        )

    def _meets(self, schema: Schema) -> Column:
        return F.size(self.violations(schema)) == 0

    def _violation(self, rule: str, is_broken: Column) -> Column:
        return F.when(
            is_broken,
            F.array(F.struct(self._path.alias("path"), F.lit(rule).alias("rule"))),
        )

    def _child(self, variant: Column, step: Column) -> _VariantNode:
        return _VariantNode(
            variant, F.concat_ws("/", self._path, step), self._root, self._references
        )

    def _field(self, name: str) -> _VariantNode:
        """A path finds one field without unpacking the others, but cannot spell every name."""
        if name.isidentifier() and name.isascii():
            return self._child(
                F.try_variant_get(self._variant, f"$.{name}", "variant"), F.lit(name)
            )
        return self._child(F.try_element_at(self._fields, F.lit(name)), F.lit(name))

    def _extra(self, schema: Schema) -> Callable[[Column], Column]:
        def violations(name: Column) -> Column:
            field = self._child(F.try_element_at(self._fields, name), name)
            if schema is False:
                return field._violation("additionalProperties", F.lit(True))
            return field.violations(schema)

        return violations

    def _referred(self, reference: str) -> Column:
        if not reference.startswith("#/") or reference in self._references:
            raise ValueError(
                f"The schema's reference {reference} must point into the schema, and not to itself."
            )
        schema = reduce(operator.getitem, reference.split("/")[1:], self._root)
        return _VariantNode(
            self._variant, self._path, self._root, (*self._references, reference)
        ).violations(schema)
