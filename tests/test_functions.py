"""Edge case tests for column functions."""

from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
import regex
from pyspark.sql import functions as F

from barriolens.functions import listings, numbers, posts, text
from barriolens.functions.dates import Period, format_timestamp
from barriolens.functions.parsing import json_items_sql, json_sql, number_sql, time_sql
from barriolens.schemas import COUNT, MONEY
from tests.support import make_df


def evaluate(spark, expression, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def assert_maps(spark, expression, cases, data_type="string"):
    assert dict(zip(cases, evaluate(spark, expression, cases, data_type))) == cases


def test_whitespace_matches_unicode_property():
    assert sorted(text.WHITE_SPACE) == regex.findall(
        r"\p{White_Space}", "".join(map(chr, range(0x4000)))
    )


def test_trim_preserves_characters_sharing_bytes_with_whitespace(spark):
    assert_maps(
        spark, text.trimmed("value"), {"\xa0à\tÅ\x85": "à\tÅ", " \n": "", None: None}
    )
    assert_maps(
        spark,
        text.has_text("value"),
        {"à": True, "\xa0\t": False, "": False, None: False},
    )


def test_lexicon_matches_whole_words_in_lexicon_order(spark):
    matches_col = text.match_lexicon(
        "value", {"sale": ["venta"], "rent": ["renta", "rentar"]}
    )
    cases = {
        "rentar,venta venta": ["sale", "rent"],
        "ventana éventa venta² 𝐀venta": [],
        "🌞venta_": ["sale"],
    }
    assert_maps(spark, matches_col, cases | {None: None})


def test_quotients_round_exactly(spark):
    dividends = range(-30, 31)
    assert evaluate(
        spark, numbers.half_even_quotient(F.col("value"), F.lit(4)), dividends, "long"
    ) == [round(Fraction(dividend, 4)) for dividend in dividends]
    half_up_cases = {-6: -2, -5: -1, -2: -1, -1: 0, 0: 0, 1: 0, 2: 1, 10: 3}
    assert_maps(
        spark, numbers.rounded_quotient(F.col("value"), F.lit(4)), half_up_cases, "long"
    )
    assert_maps(
        spark, numbers.rounded_quotient(F.col("value"), F.lit(0)), {1: None}, "long"
    )


def test_rounded_mean_avoids_double_rounding(spark):
    mean_col = numbers.rounded_mean("value", F.lit(100_001), MONEY)
    cent = Decimal("0.01")
    cases = {Decimal(500): 0, 500 + cent: cent, -500 - cent: -cent}
    assert_maps(spark, mean_col, cases, "decimal(28,2)")


def test_direction_is_stable_within_five_percent(spark):
    cases = {94: "down", 95: "stable", 105: "stable", 106: "up"}
    assert_maps(spark, numbers.direction("value", F.lit(100)), cases, "long")


def test_period_boundaries():
    period = Period.weeks_before(date(2025, 7, 3), 13)
    assert (period.start, period.end, len(period.weeks)) == (
        date(2025, 3, 31),
        date(2025, 6, 30),
        13,
    )
    assert Period.days_before(date(2025, 6, 30), 7).previous == Period(
        date(2025, 6, 16), date(2025, 6, 23)
    )
    with pytest.raises(ValueError):
        Period.days_before(date(2025, 6, 30), 0)


def test_format_timestamp_omits_zero_fractional_seconds(spark):
    cases = {
        datetime(2025, 6, 1): "2025-06-01 00:00:00",
        datetime(2025, 6, 1, 8, 30, 0, 120_000): "2025-06-01 08:30:00.120000",
    }
    assert_maps(spark, format_timestamp("value"), cases, "timestamp_ntz")


def test_number_parsing_is_strict(spark):
    valid_cases = {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "1E3": 1000,
        "1e-999999999": 0,
    }
    invalid_cases = dict.fromkeys(
        ["1e16", " 1", "1,5", "1d", "NaN", "Infinity", "٣", "1\n", ""]
    )
    assert_maps(spark, F.expr(number_sql("value", MONEY)), valid_cases | invalid_cases)
    assert_maps(
        spark,
        F.expr(number_sql("value", COUNT)),
        {"+007": 7, "2.0": None, "2147483648": None},
    )


def test_timestamp_parsing_drops_timezone_offset_without_converting(spark):
    valid_cases = {
        "2026-09-01T10:00:00-06:00": datetime(2026, 9, 1, 10),
        "2024-02-29": datetime(2024, 2, 29),
    }
    assert_maps(
        spark,
        F.expr(time_sql("value")),
        valid_cases | dict.fromkeys(["2025-02-29", "2025", "now", "01/06/2025"]),
    )


def test_json_parsing_requires_single_complete_value(spark):
    malformed = dict.fromkeys(
        ["", "[1]]", "{} x", "1,2", "[1],0", "[1],5] junk", "{'a': 1}", "[1,]"]
    )
    assert_maps(
        spark,
        F.expr(f"to_json({json_sql('value')})"),
        {" [1] ": "[1]", "null": "null"} | malformed,
    )


def test_json_items_require_single_complete_array_or_object(spark):
    valid_cases = {
        ' \n{"a": 1} ': '[{"a":1}]',
        '[null, "{}", [1]]': '[null,"{}",[1]]',
        "[]": "[]",
    }
    malformed = [
        "",
        "7",
        "null",
        '{"a":7},{"a":8}]',
        '{"a":7},{"a":8}',
        "[1],[5]] junk",
        "[1],[2]",
        "[1",
        "['a']",
    ]
    malformed += ["[NaN]", "[1,]", "[01]", '{"a":1}]', None]
    assert_maps(
        spark,
        F.expr(f"to_json({json_items_sql('value')})"),
        valid_cases | dict.fromkeys(malformed),
    )


def test_price_band_boundaries(spark):
    cases = {
        -1: "<2M",
        1999999.99: "<2M",
        2e6: "2M-5M",
        19999999.99: "10M-20M",
        2e7: "20M+",
        None: "20M+",
    }
    listings_df = make_df(spark, "listings", [{"price": price} for price in cases])
    assert [
        row[0]
        for row in listings_df.orderBy("id").select(listings.price_band()).collect()
    ] == list(cases.values())


def test_intent_prefers_source_label_over_text(spark):
    rows = [
        {"transaction_context": "Renta", "title": "Compro"},
        {"transaction_context": "legal", "title": "alquiler", "content": "o vendo"},
        {"title": "com", "content": "pra ventana"},
    ]
    intents_df = (
        make_df(spark, "community_content", rows).orderBy("id").select(posts.intent())
    )
    assert [row[0] for row in intents_df.collect()] == [
        "RENTING_INTENT",
        "SELLING_INTENT",
        "DISCUSSION",
    ]
