"""Tests for broker question parsing and advisory briefs. All questions are synthetic."""

from datetime import datetime, timedelta
from decimal import Decimal

import regex

from barriolens.functions.amounts import UNIT_EXPONENTS
from barriolens.operators.intake import PROPERTY_WORDS
from barriolens.plans.discovery.jobs import advisory_briefs, question_intake
from tests.support import (
    assert_same_rows,
    collect_rows,
    read_stored_rows,
    collect_sorted_values,
    write_tables,
)

PLACE = {"state": "Sierra Añil", "municipality": "Villa Zúmara"}

# Maps question text to the expected (min_price, max_price, price_unclear).
PRICE_CASES = {
    "hasta 40 millones": (None, 40e6, False),
    "DESDE\t50 MILLONES de pesos": (50e6, None, False),
    "2.5 a 3.5 millones": (2.5e6, 3.5e6, False),
    "hasta $2,500,000, ¿hay?": (None, 2.5e6, False),
    "hasta 800 mil": (None, 8e5, False),
    "de $4-6M": (4e6, 6e6, False),
    "entre 900k y $ 1.2 mdp": (9e5, 1.2e6, False),
    "1,000 – 2 mil": (1000, 2000, False),
    "desde $8,000,000.00 pesos hasta 9 millones": (8e6, 9e6, False),
    "hasta 3 y 5 millones": (3e6, 5e6, False),
    "máximo 1 millón, mínimo $0.005, a partir de 7 mxn": (Decimal("0.01"), 1e6, False),
    "de 5.15 a 5 millones": (5.15e6, 5e6, True),
    "unos 3 millones, maximo $4M": (None, None, True),
    "entre 90 y 120 m2, hasta 6 meses, desde 2019, lote5m, 2 milpas": (
        None,
        None,
        False,
    ),
    "hasta 99999999999 millones o hasta 2m": (None, None, False),
}


def normalize_text(text: str | None) -> str | None:
    return " ".join((text or "").lower().split()) or None


def reference_price_bounds(text: str) -> dict:
    """Compute the expected price bounds from all amounts in the text and the words between them."""
    amount_pattern = rf"(\$ ?)?\b(\d+(?:,\d{{3}})*(?:\.\d+)?)(?: ?({'|'.join(UNIT_EXPONENTS)})\b)?(?: (?:de )?pesos\b)?"
    matches = list(regex.finditer(amount_pattern, text))
    lower_bounds = []
    upper_bounds = []
    is_unclear = False

    def to_pesos(match, unit=None):
        return Decimal(match[2].replace(",", "")).scaleb(
            UNIT_EXPONENTS.get(match[3] or unit, 0)
        )

    while matches:
        first = matches.pop(0)
        second = matches[0] if matches and (matches[0][1] or matches[0][3]) else None
        if second and text[first.end() : second.start()].strip() in (
            "a",
            "y",
            "hasta",
            "-",
            "–",
        ):
            lower_bounds.append(
                to_pesos(first, second[3] if to_pesos(first) < 1000 else None)
            )
            upper_bounds.append(to_pesos(matches.pop(0)))
        elif first[1] or first[3]:
            qualifier = regex.search(
                r"\b(?:(desde|a partir de|mínimo)|hasta|máximo) ?$",
                text[: first.start()],
            )
            if qualifier:
                (lower_bounds if qualifier[1] else upper_bounds).append(to_pesos(first))
            is_unclear |= not qualifier
    is_unclear |= bool(
        lower_bounds and upper_bounds and lower_bounds[0] > upper_bounds[0]
    )
    return {
        "min_price": next(iter(lower_bounds), None),
        "max_price": next(iter(upper_bounds), None),
        "price_unclear": is_unclear,
    }


def reference_zones(question: dict, places: set[tuple]) -> list[dict]:
    """Compute the expected zones by brute force, matching every place name at every offset in the question."""
    cased_text = " ".join(question["question"].split())
    text = normalize_text(question["question"])
    mid_word_offsets = {
        match.start()
        for match in regex.finditer(r"(?<=[\p{L}\p{N}])[\p{L}\p{N}]", text)
    }
    spans = [
        (start, start + len(name), level, name)
        for level, name in {
            pair
            for place in places
            for pair in enumerate(place)
            if pair[1] and pair[1] in text
        }
        for start in range(len(text))
        if text.startswith(name, start)
        and not mid_word_offsets & {start, start + len(name)}
    ]
    names_by_level = [set(), set()]
    for start, end, level, name in spans:
        is_covered = any(
            low <= start and end <= high and high - low > end - start
            for low, high, *_ in spans
        )
        if not is_covered and (
            level == 0 or not name.isalnum() or cased_text[start].isupper()
        ):
            names_by_level[level].add(name)
    return [
        {
            "municipality": municipality,
            "colonia": colonia,
            "place_found": bool(names_by_level[0] or colonia),
        }
        for municipality in names_by_level[0]
        or [normalize_text(question["asker_municipality"])]
        for colonia in [
            name
            for name in names_by_level[1]
            if municipality and (municipality, name) in places
        ]
        or [None]
    ]


def test_question_parsing_matches_reference_implementation(spark, any_dir):
    places = {
        (normalize_text(row["municipality"]), normalize_text(row["colonia"]))
        for row in read_stored_rows(any_dir, "listings")
    }
    expected = [
        {"question_id": question["question_id"], "property_type": property_type}
        | zone
        | reference_price_bounds(text)
        for question in read_stored_rows(any_dir, "broker_questions")
        if (text := normalize_text(question["question"]))
        for words in [set(regex.findall(r"[\p{L}\p{N}]+", text))]
        for property_type in [
            property_type
            for property_type, keywords in PROPERTY_WORDS.items()
            if words & set(keywords)
        ]
        or [None]
        for zone in reference_zones(question, places)
    ]
    assert_same_rows(question_intake(spark, any_dir), expected)


def test_price_bounds_are_exact_and_ambiguous_amounts_are_flagged(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        listings=[],
        broker_questions=[{"question": text} for text in PRICE_CASES],
    )
    actual = collect_sorted_values(
        question_intake(spark, data_dir),
        "question_id",
        "min_price",
        "max_price",
        "price_unclear",
    )
    assert (
        dict(zip(PRICE_CASES, (row[1:] for row in actual), strict=True)) == PRICE_CASES
    )


def test_briefs_parse_negated_bounds_or_flag_them_as_unclear(spark, tmp_path):
    expected = {
        "Casa de no menos de 3 millones": (3e6, None, False),
        "No arriba de 3 millones": (None, 3e6, False),
        "Menos de 3 millones, no más": (None, 3e6, False),
        "No sé, desde 2 mdp y no más de 3 mdp": (2e6, 3e6, False),
        "Terreno más de 3 millones": (3e6, None, False),
        "No quiero pagar más de 3 millones": (None, None, True),
        "Nunca menos de 3 millones": (None, None, True),
    }
    questions = [{"question": text} for text in expected]
    data_dir = write_tables(
        tmp_path, listings=[], community_content=[], broker_questions=questions
    )
    actual = collect_sorted_values(
        advisory_briefs(spark, data_dir),
        "question_id",
        "min_price",
        "max_price",
        "price_unclear",
    )
    assert [row[1:] for row in actual] == list(expected.values())


def test_zones_and_property_types_match_whole_names_only(spark, tmp_path):
    areas = {
        " VILLA  Zúmara": ["Centro", "Lomas de Navazco", "Sta. Fe (Sur)"],
        "Navazco": ["Centro", None],
    }
    areas[" "] = ["Sol"]
    questions = [
        ("¿CASAS, casa o depa en el Centro de villa\nzúmara o Navazco?", "Otra"),
        ("Lomas de Navazco y sta. fe (sur), cerca del centro", "villa zúmara "),
        ("Lomas de Navazco", "Navazco"),
        ("Navazcos, Villa Zumara, Sol; localidad", " "),
        ("Navazco", "Villa Zúmara"),
        (" ", "Navazco"),
        (None, None),
    ]
    data_dir = write_tables(
        tmp_path,
        listings=[
            {"municipality": municipality, "colonia": name}
            for municipality, names in areas.items()
            for name in names
        ],
        broker_questions=[
            {"question": text, "asker_municipality": asker_municipality}
            for text, asker_municipality in questions
        ],
    )
    columns = ("question_id", "municipality", "colonia", "property_type", "place_found")
    assert collect_sorted_values(question_intake(spark, data_dir), *columns) == [
        *(
            (1, municipality, "centro", property_type, True)
            for municipality in ("navazco", "villa zúmara")
            for property_type in ("apartment", "house")
        ),
        (2, "villa zúmara", "lomas de navazco", None, True),
        (2, "villa zúmara", "sta. fe (sur)", None, True),
        (3, "navazco", None, None, False),
        (4, None, None, None, False),
        (5, "navazco", None, None, True),
    ]


def test_briefs_cover_every_requested_zone_property_type_and_price_range(
    spark, tmp_path
):
    day = datetime(2025, 6, 20)

    def make_listing(millions, days_listed, property_type="house", **overrides):
        timestamps = {"created_at": day - timedelta(days_listed), "last_seen_at": day}
        return (
            PLACE
            | timestamps
            | {
                "price": millions * 1e6,
                "property_type": property_type,
                "source_url": f"l{millions}",
            }
            | overrides
        )

    programs = [f"Programa {letter}" for letter in "ABCDEFG"]
    post = PLACE | {
        "published_at": day,
        "sentiment": "Positive",
        "housing_program_references": programs,
    }
    data_dir = write_tables(
        tmp_path,
        listings=[
            make_listing(4, 10, colonia="Centro"),
            make_listing(6, 30, " HOUSE", municipality="VILLA ZUMARA"),
            make_listing(2, 5, "lot"),
            make_listing(90, 5),
            make_listing(0, 5),
            make_listing(3, 8, municipality="Navazco", colonia="Centro"),
        ],
        community_content=[
            post | {"source_url": "p1"},
            post | {"published_at": datetime(2024, 1, 1)},
        ],
    )
    questions = [
        "¿Qué pasa en villa zumara con casas de $4M-$6M?",
        "¿Algo en el Centro de Navazco?",
        "¿Casas o terrenos en Navazco o Villa Zúmara, hasta 40 millones?",
        "Sierra Añil desde 50 millones",
        "de 2.5 a 3.5 millones en el Centro",
        "¿Casas en Toluca por unos 3 millones?",
    ]
    briefs_df = advisory_briefs(spark, data_dir, questions=questions)
    assert collect_sorted_values(
        briefs_df,
        "question_id",
        "zone_name",
        "property_type",
        "listings",
        "median_price",
    ) == [
        (1, "Villa Zúmara", "house", 2, 5e6),
        (2, "Centro, Navazco", None, 1, 3e6),
        (3, "Navazco", "house", 1, 3e6),
        (3, "Navazco", "lot", 0, None),
        (3, "Villa Zúmara", "house", 2, 5e6),
        (3, "Villa Zúmara", "lot", 1, 2e6),
        (4, "Sierra Añil", None, 1, 9e7),
        (5, "Centro", None, 1, 3e6),
        (6, "the whole market", "house", 4, 5e6),
    ]
    house_row, centro_row, *_, unknown_zone_row = collect_rows(
        briefs_df.orderBy("question_id")
    )
    columns = ("mean_days", "median_days", "net_sentiment", "programs", "citations")
    assert [house_row[name] for name in columns] == [
        20,
        10,
        100,
        programs,
        ["l4", "l6", "p1"],
    ]
    assert house_row["brief"].startswith(
        "Villa Zúmara, house, from $4,000,000, up to $6,000,000: "
    )
    assert (
        "median $5,000,000" in house_row["brief"]
        and "No sentiment data for this zone" in centro_row["brief"]
    )
    assert (
        "names no place" in unknown_zone_row["brief"]
        and "not all understood" in unknown_zone_row["brief"]
    )


def test_briefs_cover_every_question_and_match_listing_metrics(spark, any_dir):
    listings = read_stored_rows(any_dir, "listings")
    posts = read_stored_rows(any_dir, "community_content")
    question_ids = {
        row["question_id"]
        for row in read_stored_rows(any_dir, "broker_questions")
        if (row["question"] or "").strip()
    }
    briefs = collect_rows(advisory_briefs(spark, any_dir))
    assert {brief["question_id"] for brief in briefs} == question_ids
    assert len(
        {
            (brief["question_id"], brief["zone_level"], brief["brief"])
            for brief in briefs
        }
    ) == len(briefs)
    source_urls = {row["source_url"] for row in posts + listings}
    assert all(
        brief["brief"] and set(brief["citations"]) <= source_urls for brief in briefs
    )
    for brief in (brief for brief in briefs if brief["zone_level"] == "market"):
        prices = [
            row["price"]
            for row in listings
            if brief["property_type"]
            in (None, (row["property_type"] or "").strip().lower())
            and max(brief["min_price"] or 0, Decimal("0.01"))
            <= (row["price"] or 0)
            <= (brief["max_price"] or 10**16)
        ]
        assert (brief["listings"], brief["highest_price"]) == (
            len(prices),
            max(prices, default=None),
        )
