"""JSON Schema validation reports the same violations as manually checking each value."""

import json
import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from barriolens.operators.record_schemas import find_violations, with_violations
from barriolens.schemas import TIME
from tests import row_by_row as model
from tests.support import make_df, collect_sorted_values

# Each case pairs a schema with a mapping from JSON values to their expected violations ("<path> <rule>").
CASES = [
    (
        {"type": "integer"},
        {"1": [], "2.0": [], "2.5": [" type"], '"1"': [" type"], "true": [" type"]},
    ),
    (
        {"type": ["array", "object"]},
        {"[]": [], "{}": [], "null": [" type"], '"[]"': [" type"]},
    ),
    (
        {"minimum": 0, "exclusiveMaximum": 5},
        {"0": [], "-1e-9": [" minimum"], "5": [" exclusiveMaximum"], '"9"': []},
    ),
    (
        {"minLength": 2, "pattern": "^a"},
        {'"a🌞"': [], '"🌞"': [" minLength", " pattern"], "7": []},
    ),
    (
        {"enum": [1, "1", None, [2]]},
        {"1.0": [], '"1"': [], "null": [], "[2]": [], "true": [" enum"]},
    ),
    (
        {"const": {"b": 1, "a": "ñ"}},
        {'{"a": "\\u00f1", "b": 1}': [], '{"a": "ñ"}': [" const"]},
    ),
    (
        {"format": "date"},
        {
            '"2024-02-29"': [],
            '"2025-02-29"': [" format"],
            '"2025-02-01 10:00"': [" format"],
            "3": [],
        },
    ),
    (
        {"required": ["a", "b.c"]},
        {
            '{"a": null, "b.c": 0}': [],
            '{"b": {"c": 1}}': ["/a required", "/b.c required"],
        },
    ),
    (
        {"required": ["a"], "maxProperties": 0},
        {"[1]": [], "null": [], '{"a": 1}': [" maxProperties"]},
    ),
    (
        {"properties": {"a": False}, "additionalProperties": False},
        {'{"a": 1, "z": null}': ["/a not", "/z additionalProperties"]},
    ),
    (
        {"additionalProperties": {"type": "number"}},
        {'{"likes": 2, "views": "3k"}': ["/views type"], "[]": []},
    ),
    (
        {
            "items": {"properties": {"n": {"type": "null"}}},
            "uniqueItems": True,
            "minItems": 1,
        },
        {
            '[{"n": null}, {"n": 0}]': ["/1/n type"],
            "[1, 1]": [" uniqueItems"],
            "[]": [" minItems"],
            "{}": [],
        },
    ),
    (
        {"oneOf": [{"type": "integer"}, {"minimum": 2}]},
        {"1": [], "2.5": [], "3": [" oneOf"], "1.5": [" oneOf"]},
    ),
    (
        {"anyOf": [{"type": "null"}, {"maximum": 1}], "not": {"const": 0}},
        {"1": [], "2": [" anyOf"], "0": [" not"]},
    ),
    (
        {
            "if": {"type": "string"},
            "then": {"format": "email"},
            "else": {"allOf": [{"$ref": "#/$defs/flag"}]},
        },
        {'"a@b.example"': [], '"a b"': [" format"], "false": [], "0": [" type"]},
    ),
]


@pytest.mark.parametrize(("schema", "expected"), CASES)
def test_schema_keywords_report_expected_violations(spark, schema, expected):
    records_df = (
        spark.tvf.explode(F.lit(list(expected)))
        .toDF("text")
        .withColumn("record", F.parse_json("text"))
    )
    validated_df = with_violations(
        records_df, schema | {"$defs": {"flag": {"type": "boolean"}}}, "record"
    )
    assert {
        row.text: sorted(map(" ".join, row.violations))
        for row in validated_df.drop("record").collect()
    } == expected


@pytest.mark.parametrize(
    "schema",
    [
        {"multipleOf": 2},
        {"type": "text"},
        {"format": "ipv4"},
        {"items": {"$ref": "#/items"}},
    ],
)
def test_unsupported_schema_rules_are_rejected(spark, schema):
    with pytest.raises(ValueError, match="schema"):
        find_violations(F.col("record"), schema)


def test_typed_rows_are_validated_like_json_records(spark):
    df = make_df(
        spark,
        "listings",
        [
            {"title": "Casa", "price": 5},
            {"price": -1, "created_at": datetime(2025, 1, 1)},
        ],
    )
    schema = {
        "required": ["title"],
        "properties": {"price": {"minimum": 0}, "created_at": {"format": "date-time"}},
    }
    violations_df = with_violations(df, schema).selectExpr("id", "inline(violations)")
    assert collect_sorted_values(violations_df, "id", "path", "rule") == [
        (2, "/price", "minimum"),
        (2, "/title", "required"),
    ]


def has_format(text: str, format_name: str) -> bool:
    try:
        return bool(
            re.fullmatch(r"[A-Za-z][\w+.-]*:\S*", text)
            if format_name == "uri"
            else model.coerce_value(text, TIME)
        )
    except model.RuleViolationError:
        return False


def find_violated_rules(value, rules: dict) -> list[str]:
    is_number = type(value) in (int, float)
    is_string = isinstance(value, str)
    type_checks = {
        "string": is_string,
        "number": is_number,
        "integer": is_number and value % 1 == 0,
        "null": value is None,
    }
    validators = {
        "type": lambda constraint: any(
            matches
            for type_name, matches in type_checks.items()
            if type_name in constraint
        ),
        "enum": lambda constraint: value in constraint,
        "minLength": lambda constraint: not is_string or len(value) >= constraint,
        "maxLength": lambda constraint: not is_string or len(value) <= constraint,
        "minimum": lambda constraint: not is_number or value >= constraint,
        "maximum": lambda constraint: not is_number or value <= constraint,
        "exclusiveMinimum": lambda constraint: not is_number or value > constraint,
        "exclusiveMaximum": lambda constraint: not is_number or value < constraint,
        "format": lambda constraint: not is_string or has_format(value, constraint),
    }
    return [
        rule for rule, constraint in rules.items() if not validators[rule](constraint)
    ]
