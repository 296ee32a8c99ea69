"""Strict parsers for string values. Each returns null for invalid input.

These build SQL strings instead of ``Column`` objects: they are applied to dozens of columns at once,
and planning one parsed expression per column is much faster than making thousands of Column API calls.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import DataType, DecimalType

_LOCAL_TIME = r"\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?"
_ZONE = r"(?:Z|[+-]\d{2}(?::?\d{2})?)"

INTEGER_PATTERN = r"^[+-]?\d+\z"
DECIMAL_PATTERN = r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
TIME_PATTERN = rf"^((?!0000)\d{{4}}-\d{{2}}-\d{{2}}(?:[T ]{_LOCAL_TIME}|\z)){_ZONE}?\z"


def is_number_sql(text: str, data_type: DataType) -> str:
    """Build SQL that checks whether the text has the numeric format of ``data_type``, regardless of magnitude."""
    pattern = DECIMAL_PATTERN if isinstance(data_type, DecimalType) else INTEGER_PATTERN
    return f"{text} RLIKE r'{pattern}'"


def number_sql(text: str, data_type: DataType) -> str:
    """Build SQL that parses a number as ``data_type``, rounding half away from zero; null if invalid or on overflow."""
    # Short-circuit near-zero values to 0: rounding '1e-999999999' digit by digit would stall a task.
    numeric_text = f"IF(abs(try_cast({text} AS DOUBLE)) < 1e-40, '0', {text})"
    return f"IF({is_number_sql(text, data_type)}, try_cast({numeric_text} AS {data_type.simpleString()}), NULL)"


def time_sql(text: str) -> str:
    """Build SQL that parses an ISO date or timestamp. Any time zone offset is dropped, not converted."""
    return f"try_cast(regexp_extract({text}, r'{TIME_PATTERN}', 1) AS TIMESTAMP_NTZ)"


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate keys in JSON objects, keeping the last value. Spark only exposes this as a session config."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def json_sql(text: str) -> str:
    """Build SQL that parses exactly one JSON value into a variant. Call ``allow_duplicate_keys`` first.

    Spark's parser ignores trailing content, so the text is parsed as the first of two array elements.
    The second is a sentinel, the hash of the text, which input that closes the array early cannot forge.
    """
    items = f"try_cast(try_parse_json(concat('[', {text}, ',', xxhash64({text}), ']')) AS ARRAY<VARIANT>)"
    is_fully_parsed = (
        f"size(items) = 2 AND to_json(items[1]) = string(xxhash64({text}))"
    )
    return (
        f"transform(array({items}), items -> IF({is_fully_parsed}, items[0], NULL))[0]"
    )


def json_items_sql(text: str) -> str:
    """Build SQL that parses exactly one JSON array, or a single object, into an array of variants.

    Each element is a separate variant, so the input can far exceed the size limit of a single variant.
    Trailing content is detected as in ``json_sql``.
    """
    wrapped_json = f"concat(IF(opening = '{{', '[[', '['), {text}, IF(opening = '{{', '],[', ',['), xxhash64({text}), ']]')"
    strict_options = (
        "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
    )
    is_fully_parsed = f"""size(lists) = 2 AND to_json(get(lists[1], 0)) = string(xxhash64({text}))
                   AND (opening = '[' OR opening = '{{' AND size(lists[0]) = 1)"""
    parsed_arrays = (
        f"from_json({wrapped_json}, 'ARRAY<ARRAY<VARIANT>>', {strict_options})"
    )
    items = f"transform(array({parsed_arrays}), lists -> IF({is_fully_parsed}, lists[0], NULL))[0]"
    return rf"transform(array(regexp_extract({text}, r'^[ \t\r\n]*+([\[{{])', 1)), opening -> {items})[0]"
