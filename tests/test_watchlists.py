"""Test that watchlist matching agrees with a brute-force keyword scan using far fewer comparisons."""

import random
import re

import pyarrow as pa
import pytest

from barriolens.operators.alerts import keyword_matches
from barriolens.operators.watchlists import candidates, match_watchlist
from barriolens.plans.alerts.jobs import keyword_alert_scan, watchlist_alert_scan
from barriolens.sources.tables import read_table
from tests.support import make_df, read_stored_rows, collect_sorted_values, write_tables


def test_watchlist_scales_to_100k_keywords(spark, sample_dir):
    rows = read_stored_rows(sample_dir, "listings")[:300]
    rng = random.Random(3)
    texts = {
        row["id"]: f"{row['title'] or ''} {row['description'] or ''}".lower()
        for row in rows
    }
    words = [word for text in texts.values() for word in re.findall(r"[^\W_]+", text)]
    vocabulary = sorted(set(words))
    keywords = {" ".join(rng.choices(vocabulary, k=3)) for _ in range(100_000)}
    keywords |= {" ".join(words[start : start + 4]) for start in range(len(words))}
    assert len(keywords) > 100_000
    listings_df = make_df(spark, "listings", rows)
    keywords_df = spark.createDataFrame(pa.table({"keyword": list(keywords)}))
    expected = sorted(
        (keyword, row_id)
        for row_id, text in texts.items()
        for keyword in keywords
        if keyword in text
    )
    assert (
        collect_sorted_values(
            match_watchlist(listings_df, keywords_df), "keyword", "id"
        )
        == expected
    )
    assert (
        expected
        and candidates(listings_df, keywords_df).count()
        < len(rows) * len(keywords) / 100
    )


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_wildcards_and_short_keywords_match_full_scan(
    spark, awkward_dir, configure, broadcast_bytes
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    keywords = [
        "%",
        "___",
        "a",
        "Ó",
        "a_b",
        "\\",
        "b\\%",
        "🌞_🌞",
        "VENTA urgente",
        "Venta urgente",
        "patio%cita",
    ]
    keywords += [
        "liquidaci_n",
        "%de%precio_",
        "reducción de precio",
        "a\nb",
        "x" * 40,
        "(",
        "[a-z]",
    ]
    titles = ["a\\b\\ 🌞\n🌞 a\nb (", None, "x" * 200_000]
    edge_case_rows = [
        {"id": row_id, "title": title}
        for row_id, title in enumerate(titles, start=9000)
    ]
    listings_df = read_table(spark, awkward_dir, "listings").union(
        make_df(spark, "listings", edge_case_rows)
    )
    keywords_df = make_df(
        spark,
        "watched_keywords",
        [{"keyword": text} for text in [*keywords, " a\t", "a", " ", "", None]],
    )
    expected = collect_sorted_values(
        keyword_matches(listings_df, keywords), "keyword", "id"
    )
    assert (
        collect_sorted_values(
            match_watchlist(listings_df, keywords_df), "keyword", "id"
        )
        == expected
    )


def test_watchlist_and_keyword_scans_share_alert_table(spark, tmp_path, out):
    listings = [{"title": "Remate con patio"}]
    keywords = [{"keyword": "patio"}, {"keyword": "remate"}]
    data_dir = write_tables(tmp_path, listings=listings, watched_keywords=keywords)
    keyword_alert_scan(spark, data_dir, output_dir=out, keywords="patio")
    assert collect_sorted_values(
        watchlist_alert_scan(spark, data_dir, output_dir=out), "keyword"
    ) == ["remate"]
    assert watchlist_alert_scan(spark, data_dir, output_dir=out).isEmpty()
    assert collect_sorted_values(
        read_table(spark, out, "monitoring_alerts"), "id", "keyword"
    ) == [(1, "patio"), (2, "remate")]
