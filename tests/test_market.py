"""Tests for market metrics against a hand-computed sample, listing filters and published reports."""

import math
from decimal import Decimal

import pytest

from barriolens.operators.market import ListingFilter
from barriolens.plans.market import jobs
from barriolens.sources.naming import market_report_name
from barriolens.sources.warehouse import Warehouse
from tests.support import (
    read_csv_lines,
    make_df,
    list_published_files,
    collect_rows,
    read_stored_rows,
    collect_sorted_values,
    write_tables,
)

# Source, state, municipality, type, price, and expected priority score given the sample's mean price of 6,810,000.
SAMPLE_LISTINGS = [
    ("Techoria", "Centro", "Cedral", "apartment", 6_500_000, 83),
    ("Nidario Norte", "Centro", "Cedral", "house", 9_800_000, 70),
    ("Moradiza.example", "Centro", "Bosque", "apartment", 4_200_000, 80),
    ("Lotes y Llavines", "Norte", "Tular", "lot", 2_550_000, 67),
    ("eUmbral.example", "Centro", "Mirador", "penthouse", 14_500_000, 63),
    ("Rastrecasa Global", "Centro", "Bosque", "loft", 3_850_000, 73),
    ("Tianguis Predial", "Centro", "Álamo", "house", 6_300_000, 87),
    ("Avisos Dintel", "Centro", "Cumbre", "apartment", 7_100_000, 79),
    ("Catastro Zumareno", "Centro", "Trigal", "apartment", 4_700_000, 84),
    ("Catastro Zumareno", "Norte", "Nogal", "house", 8_600_000, 86),
]
STATISTICS = ["total_listings", "avg_price", "min_price", "max_price"]


@pytest.fixture(scope="module")
def ten(tmp_path_factory):
    columns = ("source_name", "state", "municipality", "property_type", "price")
    rows = [
        dict(zip(columns, row), listing_status="active", legal_status="manual_review")
        for row in SAMPLE_LISTINGS
    ]
    for row in rows[-2:]:
        row["legal_status"] = "approved_public_record"
    return write_tables(tmp_path_factory.mktemp("ten"), listings=rows)


def report(spark, output_dir, name):
    (file,) = list_published_files(spark, output_dir, name)
    return read_csv_lines(file)


def test_priority_scores_and_ranking(spark, ten):
    assert collect_sorted_values(
        jobs.priority_scores(spark, ten), "id", "priority_score"
    ) == [
        (listing_id, row[-1]) for listing_id, row in enumerate(SAMPLE_LISTINGS, start=1)
    ]
    top_df = jobs.priority_listings(
        spark, ten, state=None, min_price=None, max_price=None
    )
    assert collect_sorted_values(top_df, "row_no", "id", "max_priority_score") == [
        (row_no, listing_id, 87)
        for row_no, listing_id in enumerate([7, 10, 9, 1, 3], start=1)
    ]


def test_scores_at_extremes_and_rounding_boundary(spark, tmp_path):
    best_statuses = {"listing_status": "active", "legal_status": "libre"}
    rows = [
        {"source_name": "Avisos Dintel", "listing_status": "sold", "state": " "},
        {"source_name": "Catastro Zumareno", "state": "X", "price": 5} | best_statuses,
        {"source_name": "Nidario Norte", "state": "X", "price": 0},
        {"source_name": "Nidario Norte", "state": "X", "price": 10},
    ]
    scores_df = jobs.priority_scores(spark, write_tables(tmp_path, listings=rows))
    assert collect_sorted_values(scores_df, "id", "priority_score") == [
        (1, 42),
        (2, 99),
        (3, 50),
        (4, 50),
    ]


def test_scores_round_half_up(spark, tmp_path):
    # The base score is 49.5. With a mean price of 35 * 99, each step of 142 towards the mean adds exactly 1.
    prices = [
        price for step in range(1, 13) for price in (142 * step, 6930 - 142 * step)
    ]
    rows = [
        {"source_name": "Nidario Norte", "state": "X", "price": price}
        for price in prices
    ]
    scores_df = jobs.priority_scores(spark, write_tables(tmp_path, listings=rows))
    assert collect_sorted_values(scores_df, "priority_score") == sorted(
        [*range(51, 63)] * 2
    )


def test_listing_overview_metrics(spark, ten):
    overview_df = jobs.listing_overview(
        spark, ten, state=None, property_type=None, source_name=None
    )
    metrics = {
        row[0]: row[1:]
        for row in collect_sorted_values(overview_df, *overview_df.columns)
    }
    assert (metrics["all"], metrics["20M+"]) == ((10, 8, 6_400_000, 1), (0, 0, None, 1))


def test_reports_are_sorted_and_have_expected_columns(spark, ten, out):
    jobs.market_report(spark, ten, output_dir=out)
    header, *cities = report(spark, out, "market_dashboard_by_city")
    assert header == ["state", "municipality", *STATISTICS]
    assert cities[0] == [
        "Centro",
        "Bosque",
        "2",
        "4025000.00",
        "3850000.00",
        "4200000.00",
    ]
    assert [
        line[1] for line in cities
    ] == "Bosque Cedral Cumbre Mirador Trigal Álamo Nogal Tular".split()
    types = report(spark, out, "market_dashboard_by_property_type")
    assert [line[:3] for line in types[1:3]] == [
        ["apartment", "4", "5625000.00"],
        ["house", "3", "8233333.33"],
    ]
    bands = report(spark, out, "market_dashboard_by_state_and_price_band")
    assert [line[1] for line in bands] == [
        "price_band",
        "10M-20M",
        "2M-5M",
        "5M-10M",
        "2M-5M",
        "5M-10M",
    ]


def test_rerun_overwrites_source_summary(spark, ten, sample_dir, out):
    jobs.source_summary_report(spark, sample_dir, output_dir=out)
    jobs.source_summary_report(spark, ten, output_dir=out)
    header, first, *_, last = lines = report(spark, out, "property_summary")
    assert (header, len(lines)) == (["source_name", *STATISTICS], 10)
    assert (first[:3], last[0]) == (
        ["Catastro Zumareno", "2", "6650000.00"],
        "eUmbral.example",
    )


def test_filter_without_matches_writes_headers_and_warns(spark, ten, out, caplog):
    assert jobs.market_report_filtered(spark, ten, output_dir=out).isEmpty()
    table_names = Warehouse(spark, out).names
    prefix = "market_dashboard_sierra_anil_3m_15m_by"
    assert table_names == [
        f"{prefix}_city",
        f"{prefix}_property_type",
        f"{prefix}_state_and_price_band",
    ]
    assert [len(report(spark, out, name)) for name in table_names] == [1, 1, 1]
    assert "No listing matches" in caplog.text


@pytest.mark.parametrize(
    ("chosen", "scope"),
    [
        ((None, 500_000, None), "all_states_500k_any"),
        (("¿?", 0, 1500.5), "all_0_0_1500_5"),
        (("A B", None, 2.5e6), "a_b_any_2500k"),
    ],
)
def test_report_names_include_filter_values(chosen, scope):
    assert market_report_name("city", *chosen) == f"market_dashboard_{scope}_by_city"


@pytest.mark.parametrize(
    "job", [jobs.market_report, jobs.listing_overview, jobs.priority_listings]
)
@pytest.mark.parametrize(
    "arguments",
    [
        {"state": " \t"},
        {"min_price": -1},
        {"max_price": math.inf},
        {"min_price": math.nan},
        {"min_price": 2, "max_price": 1},
    ],
)
def test_invalid_filters_are_rejected(spark, ten, job, arguments):
    with pytest.raises(ValueError):
        job(spark, ten, **arguments)


def test_max_price_is_exclusive_only_for_dashboard_ranges(spark):
    listing_df = make_df(spark, "listings", [{"price": 5_000_000}])
    filters = (
        ListingFilter(min_price=2e6, max_price=5e6),
        ListingFilter(min_price=2e6, max_price=5e6, include_max=True),
        ListingFilter(max_price=5e6),
    )
    assert [
        listing_df.filter(listing_filter.condition()).count()
        for listing_filter in filters
    ] == [0, 1, 1]


def test_single_page_matches_full_pagination(spark, sample_dir):
    page_df = (
        jobs.listing_pages(spark, sample_dir)
        .filter("page_no = 3")
        .orderBy("row_no")
        .drop("page_no", "row_no")
    )
    assert collect_rows(
        jobs.listing_page(spark, sample_dir, offset=100)
    ) == collect_rows(page_df)


@pytest.mark.parametrize(
    ("job", "arguments"),
    [
        (jobs.listing_page, {"limit": 0}),
        (jobs.listing_page, {"offset": -1}),
        (jobs.listing_facets, {"facets": ["price"]}),
    ],
)
def test_invalid_pagination_and_facets_are_rejected(spark, ten, job, arguments):
    with pytest.raises(ValueError):
        job(spark, ten, **arguments)


def test_approx_quartile_rank_error_is_within_one_percent(spark, any_dir):
    groups = {}
    for row in (
        row for row in read_stored_rows(any_dir, "listings") if row["price"] is not None
    ):
        for group in (
            ("all", None),
            ("state", row["state"]),
            ("source_name", row["source_name"]),
        ):
            groups.setdefault(group, []).append(row["price"])
    estimates = collect_rows(jobs.approx_price_quartiles(spark, any_dir))
    assert len(estimates) == len(groups)
    for row in estimates:
        prices = groups[row["dimension"], row["group_value"]]
        assert (
            row["listings"] == len(prices)
            and row["q1_price"] <= row["median_price"] <= row["q3_price"]
        )
        for name, q in (("q1_price", 0.25), ("median_price", 0.5), ("q3_price", 0.75)):
            estimate = Decimal(repr(row[name]))
            assert min(prices) <= estimate <= max(prices)
            assert (
                sum(price < estimate for price in prices)
                <= (q + 0.01) * len(prices) + 1
            )
            assert (
                sum(price <= estimate for price in prices)
                >= (q - 0.01) * len(prices) - 1
            )
