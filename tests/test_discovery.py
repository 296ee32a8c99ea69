"""Tests for similar questions, topic clustering, classifiers, entity extraction and competitor signals."""

import random
from collections import Counter
from datetime import datetime
from importlib import resources

import pytest
import regex

from barriolens.operators import similarity
from barriolens.plans import discovery
from barriolens.plans.alerts.jobs import competitor_signals, subscriber_signals
from barriolens.plans.discovery import jobs
from tests.support import (
    assert_same_rows,
    make_df,
    read_published_rows,
    collect_rows,
    run_sql,
    read_stored_rows,
    collect_sorted_values,
    write_tables,
)

CLASSIFIERS = [
    pytest.param(
        jobs.intent_classifier,
        "transaction_context",
        "intent",
        "intent_model",
        id="intent",
    ),
    pytest.param(
        jobs.sentiment_classifier,
        "sentiment",
        "predicted",
        "sentiment_model",
        id="sentiment",
    ),
]


def extract_words(post) -> set[str]:
    return set(
        regex.findall(
            r"[\p{L}\p{N}]+", f"{post['title'] or ''} {post['content'] or ''}".lower()
        )
    )


def assert_similar_questions_match_brute_force(spark, data_dir):
    """Assert that matches are correctly scored and ranked, and equal the result of an all-pairs comparison."""
    actual = sorted(
        map(tuple, jobs.similar_questions(spark, data_dir).collect()),
        key=lambda row: (row[0], row[2]),
    )
    ranks = Counter()
    for question, other, row_no, score in actual:
        words, other_words = (
            extract_words({"title": title, "content": None})
            for title in (question, other)
        )
        ranks[question] += 1
        assert question != other and row_no == ranks[question] <= 5
        assert score == len(words & other_words) / len(words | other_words) >= 0.6
    assert actual == sorted(set(actual), key=lambda row: (row[0], -row[3], row[1]))
    expected = run_sql(
        (resources.files(discovery) / "most_similar_questions.sql").read_text(),
        data_dir,
    )
    assert set(actual) == {
        (row["question"], row["similar_question"], row["row_no"], row["similarity"])
        for row in expected
    }


def test_similar_questions_match_brute_force(spark, any_dir):
    assert_similar_questions_match_brute_force(spark, any_dir)


@pytest.mark.parametrize(("limit", "min_percent"), [(5, 60), (2, 25), (3, 85)])
def test_templated_titles_return_exact_top_matches(spark, limit, min_percent):
    rng, words_by_title = random.Random(4), {}
    for num_fixed, num_variable, vocabulary_size in (
        (0, 3, 12),
        (5, 3, 14),
        (9, 6, 20),
        (15, 6, 40),
        (0, 18, 26),
        (40, 12, 30),
    ):
        for _ in range(100):
            variable_ids = rng.sample(
                range(vocabulary_size), num_variable - rng.randrange(3)
            )
            title = [
                *(f"f{i}" for i in range(num_fixed)),
                *(f"v{i}" for i in variable_ids),
            ]
            words_by_title[" ".join(title)] = set(title)

    def get_top_matches(title):
        words = words_by_title[title]
        ranked = sorted(
            (-len(words & other_words) / len(words | other_words), other)
            for other, other_words in words_by_title.items()
        )
        matches = [
            (other, -neg_score)
            for neg_score, other in ranked
            if other != title and -neg_score >= min_percent / 100
        ]
        return [
            (title, other, row_no, score)
            for row_no, (other, score) in enumerate(matches[:limit], 1)
        ]

    posts_df = make_df(
        spark, "community_content", [{"title": title} for title in words_by_title]
    )
    actual = similarity.similar_questions(posts_df, limit, min_percent).collect()
    assert sorted(map(tuple, actual)) == sorted(
        match for title in words_by_title for match in get_top_matches(title)
    )


def test_candidate_pair_count_scales_linearly(spark):
    def count_candidate_pairs(count: int) -> int:
        rng = random.Random(count)
        vocabulary = [f"w{i}" for i in range(400)]
        titles = [rng.sample(vocabulary, 20) for _ in range(count)]
        titles += [[*vocabulary[:19], f"own{i}"] for i in range(count // 2)]
        posts_df = make_df(
            spark, "community_content", [{"title": " ".join(title)} for title in titles]
        )
        return similarity.candidate_pairs(
            similarity.distinct_questions(posts_df), 5
        ).count()

    assert count_candidate_pairs(2000) < 2.3 * count_candidate_pairs(1000)


def generate_long_titles(count: int) -> list[frozenset]:
    """Generate 20-word titles from a small vocabulary, half of which share a template."""
    rng = random.Random(count)
    vocabulary = [f"w{i}" for i in range(100)]
    titles = [rng.sample(vocabulary, 20) for _ in range(count // 2)]
    titles += [
        [*vocabulary[:13], *rng.sample(vocabulary[13:], 7)] for _ in range(count // 2)
    ]
    return list(set(map(frozenset, titles)))


def create_posts_df(spark, titles: list[frozenset]):
    return make_df(
        spark,
        "community_content",
        [{"title": " ".join(sorted(title))} for title in titles],
    )


def test_bucket_pair_count_scales_near_linearly_for_long_titles(spark):
    def count_bucket_pairs(count: int) -> int:
        questions_df = similarity._matchable_questions(
            similarity.distinct_questions(
                create_posts_df(spark, generate_long_titles(count))
            ),
            60,
        )
        return similarity.bucket_pairs(questions_df, 60).count()

    # Buckets are not yet saturated at these sizes. An all-pairs comparison would grow by 4x.
    assert count_bucket_pairs(2000) < min(
        2.5 * count_bucket_pairs(1000),
        2000 * similarity.BANDS * similarity.BUCKET_QUESTIONS,
    )


def test_similar_questions_have_high_recall_for_long_titles(spark):
    titles = generate_long_titles(2000)
    actual = similarity.similar_questions(create_posts_df(spark, titles)).collect()
    expected = Counter()
    for words in titles:
        top_scores = sorted(
            (
                len(words & other_words) / len(words | other_words)
                for other_words in titles
            ),
            reverse=True,
        )[1:6]
        expected.update((words, score) for score in top_scores if score >= 0.6)
    true_positives = (
        Counter((frozenset(row.question.split()), row.similarity) for row in actual)
        & expected
    )
    assert expected.total() > 4000 and true_positives.total() > 0.9 * expected.total()


def test_similar_questions_are_found_for_short_and_long_titles(spark, tmp_path):
    rng = random.Random(8)
    titles = ["¿?", "sola", "Sola!", "sola sola"]
    for size in (3, 6, 11, 14, 25, 60, 1100):
        vocabulary = [f"w{i}" for i in range(size + size // 3 + 2)]
        for _ in range(25 if size < 100 else 4):
            titles.append(" ".join(rng.sample(vocabulary, size - rng.randrange(2))))
            titles.append(" ".join([*vocabulary[: size - 1], f"own{len(titles)}"]))
            titles.append(
                " ".join(
                    [
                        *vocabulary[1:size],
                        *(f"own{len(titles)}x{n}" for n in range(rng.randrange(7))),
                    ]
                )
            )
    assert_similar_questions_match_brute_force(
        spark,
        write_tables(
            tmp_path, community_content=[{"title": title} for title in titles]
        ),
    )


def check_clusters(rows, posts):
    posts = {post["id"]: post for post in posts}
    verified_ids = {
        post_id
        for post_id, post in posts.items()
        if (post["legal_status"] or "").strip()
    }
    verified_ids -= {
        post_id
        for post_id, post in posts.items()
        if post["legal_status"] == "manual_review"
    }
    assert sorted(row["id"] for row in rows) == sorted(
        post_id for post_id in verified_ids if extract_words(posts[post_id])
    )

    cluster_sizes = Counter(row["cluster_no"] for row in rows)
    assert (
        sorted(cluster_sizes) == list(range(1, len(cluster_sizes) + 1))
        and len(cluster_sizes) <= 7
    )
    assignments = {
        (posts[row["id"]]["title"], posts[row["id"]]["content"], row["cluster_no"])
        for row in rows
    }
    assert len(assignments) == len({assignment[:2] for assignment in assignments})
    if len(assignments) >= 100:
        assert len(cluster_sizes) >= 5 and max(cluster_sizes.values()) <= 0.6 * len(
            rows
        )
    for cluster_no, size in cluster_sizes.items():
        members = [row for row in rows if row["cluster_no"] == cluster_no]
        vocabulary = set().union(*(extract_words(posts[row["id"]]) for row in members))
        ((keywords, mentions),) = {
            (tuple(row["cluster_keywords"]), row["cluster_mentions"]) for row in members
        }
        assert mentions == size and len(set(keywords) & vocabulary) == len(
            keywords
        ) == min(5, len(vocabulary))
    return posts.keys() - verified_ids


def test_topic_clusters_are_well_formed(spark, any_dir, out):
    rows = collect_rows(jobs.topic_clusters(spark, any_dir, output_dir=out))
    unverified_ids = check_clusters(
        rows, read_stored_rows(any_dir, "community_content")
    )
    skipped = read_published_rows(spark, out, "topic_skipped_posts")
    assert {row["id"]: row["reason"] for row in skipped} == dict.fromkeys(
        unverified_ids, "skipped: unverified"
    )
    assert len(read_published_rows(spark, out, "topic_clusters")) == len(
        {row["cluster_no"] for row in rows}
    )


def test_topic_clusters_align_with_tags_regardless_of_duplicates_and_row_order(
    spark, sample_dir, tmp_path
):
    posts = read_stored_rows(sample_dir, "community_content")
    source_post = next(
        post for post in posts if post["legal_status"] == "approved" and post["content"]
    )
    posts += [
        source_post | {"id": -i, "extracted_keywords": None} for i in range(1, 1400)
    ]
    rows = collect_rows(
        jobs.topic_clusters(
            spark, write_tables(tmp_path / "a", community_content=posts)
        )
    )
    check_clusters(rows, posts)
    assert_same_rows(
        jobs.topic_clusters(
            spark, write_tables(tmp_path / "b", community_content=posts[::-1])
        ),
        rows,
    )

    def count_equal_pairs(values):
        return sum(count * (count - 1) for count in Counter(values).values())

    tags = {
        post["id"]: post["extracted_keywords"][0]
        for post in posts
        if post["extracted_keywords"]
    }
    tag_clusters = [
        (tags[row["id"]], row["cluster_no"]) for row in rows if row["id"] in tags
    ]
    pairwise_recall = count_equal_pairs(tag_clusters) / count_equal_pairs(
        tag for tag, _ in tag_clusters
    )
    random_baseline = count_equal_pairs(
        row["cluster_no"] for row in rows
    ) / count_equal_pairs(0 for _ in rows)
    assert pairwise_recall >= 1.5 * random_baseline


@pytest.mark.parametrize(
    "advert", ["Vendo casa bonita, trato directo, folio {number}", "Vendo casa{marks}"]
)
def test_oversized_cluster_of_templated_adverts_is_split(
    spark, small_dir, tmp_path, advert
):
    texts = (advert.format(number=i, marks="!" * i) for i in range(818))
    base_post = {"title": None, "legal_status": "approved"}
    adverts = [
        base_post | {"id": -i, "content": text} for i, text in enumerate(texts, 1)
    ]
    posts = read_stored_rows(small_dir, "community_content") + adverts
    rows = collect_rows(
        jobs.topic_clusters(
            spark, write_tables(tmp_path / "a", community_content=posts)
        )
    )
    check_clusters(rows, posts)
    assert_same_rows(
        jobs.topic_clusters(
            spark, write_tables(tmp_path / "b", community_content=posts[::-1])
        ),
        rows,
    )


def test_intent_classifier_keeps_low_ranked_discriminative_terms(spark, tmp_path):
    def make_post(label: str, prefix: str, num_words: int) -> dict:
        return {
            "transaction_context": label,
            "content": " ".join(f"{prefix}{i}" for i in range(num_words)),
        }

    # The first two posts make the 'venta' and 'renta' terms rank below the 12,000 'compra' terms.
    posts = [
        make_post("compra", "v", 1),
        make_post("compra", "r", 1),
        *[make_post("compra", "c", 6000)] * 150,
    ]
    posts += [make_post("venta", "v", 1), make_post("renta", "r", 1)] * 20
    predictions_df = jobs.intent_classifier(
        spark, write_tables(tmp_path, community_content=posts)
    )
    assert collect_sorted_values(predictions_df.filter("intent <> label"), "id") == [
        1,
        2,
    ]


@pytest.mark.parametrize(("job", "label_column", "predicted", "report"), CLASSIFIERS)
def test_classifiers_beat_majority_baseline_without_label_leakage(
    spark, sample_dir, tmp_path, out, job, label_column, predicted, report
):
    predictions_df = job(spark, sample_dir, output_dir=out)
    held_out = collect_rows(predictions_df.filter("held_out"))
    accuracy = sum(row[predicted] == row["label"] for row in held_out) / len(held_out)
    majority_baseline = max(Counter(row["label"] for row in held_out).values()) / len(
        held_out
    )
    assert len(held_out) >= 200 and accuracy >= majority_baseline + 0.3
    assert sum(row["confidence"] for row in held_out) / len(held_out) == pytest.approx(
        accuracy, abs=0.1
    )
    assert [row["accuracy"] for row in read_published_rows(spark, out, report)] == [
        pytest.approx(accuracy)
    ]

    posts = read_stored_rows(sample_dir, "community_content")
    masked_posts = [
        post | {label_column: None} if post["id"] % 5 == 0 else post
        for post in reversed(posts)
    ]
    rerun_df = job(spark, write_tables(tmp_path, community_content=masked_posts))
    assert_same_rows(
        rerun_df.select("id", predicted, "confidence"),
        collect_rows(predictions_df.select("id", predicted, "confidence")),
    )


@pytest.mark.parametrize(
    "labels",
    [[], [None, "otro"], [" VENTA\t", None], ["legal", "renta", None, "", "compra"]],
)
def test_intent_is_predicted_for_every_post_with_little_or_no_training_data(
    spark, tmp_path, labels
):
    posts = [{"transaction_context": label, "content": label} for label in labels]
    rows = collect_rows(
        jobs.intent_classifier(spark, write_tables(tmp_path, community_content=posts))
    )
    assert len(rows) == len(labels)
    for row in rows:
        assert (
            row["intent"] in ("buy", "sell", "rent", "finance", "legal")
            and 0 <= row["confidence"] <= 1
        )
        assert row["needs_review"] == (row["confidence"] < 0.6)
        assert row["held_out"] == (row["id"] == 5)
        assert row["label"] in (None, row["intent"]) or row["held_out"]


def test_entity_extraction_ignores_case_and_prefers_longest_match(spark, tmp_path):
    tags = {
        "state": "all",
        "municipality": "Villa Zúmara",
        "neighborhood": "Zúmara",
        "housing_program_references": ["Techo Semilla", None, " "],
        "financing_references": ["Banco Quilmar", "contado"],
    }
    posts = [
        tags,
        {
            "title": "VILLA ZUMARA",
            "content": "De contado o con techo semilla en Villa Zúmara; all.",
        },
        {
            "content": "x " * 5000
            + "Grupo Tlamora y el banco quilmar llegan a Zúmara. Techos semillas."
        },
    ]
    entities_df = jobs.entity_extraction(
        spark, write_tables(tmp_path, community_content=posts)
    )
    assert collect_sorted_values(entities_df, *entities_df.columns) == [
        (2, "place", "Villa Zúmara", "municipality", 2, 1),
        (2, "program", "Techo Semilla", None, 1, 7),
        (3, "firm", "Grupo Tlamora", None, 1, 5001),
        (3, "lender", "Banco Quilmar", None, 1, 5005),
        (3, "place", "Zúmara", "neighborhood", 1, 5009),
    ]


def test_entity_extraction_keeps_full_names_and_rejects_false_matches(spark, tmp_path):
    program = "Programa Estatal de Apoyo a la Vivienda Rural y Urbana"
    posts = [
        {
            "municipality": "Villa Zúmara",
            "neighborhood": "Centro",
            "housing_program_references": [program],
        },
        {
            "title": "Vendo mi villa",
            "content": "Zúmara es mi apellido. Otra villa. Zúmara, sí.",
        },
        {
            "title": "Centro de salud",
            "content": "Hay un centro de salud; voy al centro.",
        },
        {
            "content": f"Constructora Valle Alto Del Norte Unido usa el {program.lower()} en la colonia centro."
        },
        {"content": "Llegó en Centro de noche."},
    ]
    entities_df = jobs.entity_extraction(
        spark, write_tables(tmp_path, community_content=posts)
    )
    names = ["Centro", "Constructora Valle Alto Del Norte Unido", program]
    assert collect_sorted_values(entities_df, "id", "entity") == [
        *((4, name) for name in names),
        (5, "Centro"),
    ]


def test_entity_extraction_finds_programs_in_posts_with_held_out_tags(
    spark, sample_dir, tmp_path
):
    posts = read_stored_rows(sample_dir, "community_content")
    held_out = posts[::2]
    expected_mentions = {
        (post["id"], program)
        for post in held_out
        for program in post["housing_program_references"] or []
        if program in (post["content"] or "")
    }
    for post in held_out:
        post["housing_program_references"] = None
    entities_df = jobs.entity_extraction(
        spark, write_tables(tmp_path, community_content=posts)
    )
    assert len(expected_mentions) > 100 and expected_mentions <= set(
        collect_sorted_values(
            entities_df.filter("entity_type = 'program'"), "id", "entity"
        )
    )


def test_competitor_signals(spark, tmp_path):
    def make_listing(broker, municipality, created_month, last_seen_month=6):
        timestamps = {
            "created_at": datetime(2025, created_month, 10),
            "last_seen_at": datetime(2025, last_seen_month, 20),
        }
        return {"broker_name": broker, "municipality": municipality} | timestamps

    def make_sold_sighting(listing_id, municipality, day):
        sighting = {
            "seen_at": datetime(2025, 6, day),
            "listing_status": "Vendido",
            "price": 10,
        }
        return {
            "source_name": "S",
            "listing_id": listing_id,
            "municipality": municipality,
        } | sighting

    listings = [make_listing("Red", "A", 1)] * 3 + [
        make_listing(" RED", "A", 6),
        make_listing("Red", "B", 6),
        make_listing("Nueva", "B", 6),
    ]
    listings += [make_listing("Ida", "B", 1, last_seen_month=5)] * 3
    sightings = [make_sold_sighting(listing_id, "A", 17) for listing_id in "abc"] + [
        make_sold_sighting("d", "B", day) for day in (16, 17, 18)
    ]
    data_dir = write_tables(tmp_path, listings=listings, listing_sightings=sightings)
    columns = ("rule_type", "severity", "municipality", "broker", "listings")
    assert collect_sorted_values(competitor_signals(spark, data_dir), *columns) == [
        ("BROKER_NETWORK_MOVE", "MEDIUM", "B", "ida", 3),
        ("BROKER_NETWORK_MOVE", "MEDIUM", "B", "red", 1),
        ("COMPETITIVE_LISTING", "LOW", "A", "red", 1),
        ("INSTITUTIONAL_BUYER", "HIGH", "A", None, 3),
    ]
    filtered_df = competitor_signals(spark, data_dir, zones=["a"], own_brokers=["Red"])
    assert collect_sorted_values(filtered_df, "rule_type") == ["INSTITUTIONAL_BUYER"]


def test_subscriber_signals_include_bulk_buyers_and_exclude_own_brokers(
    spark, tmp_path
):
    def make_sale(property_id, buyer, day=10, **overrides):
        return {
            "property_id": property_id,
            "buyer_name": buyer,
            "sold_at": datetime(2025, 6, day),
        } | overrides

    base_listing = {
        "broker_name": "Red",
        "municipality": "A",
        "last_seen_at": datetime(2025, 6, 20),
    }
    bulk_sales = [
        make_sale(1, "Fondo", sale_price=5),
        make_sale(1, "Fondo", 11, sale_price=7),
        make_sale(2, " FONDO"),
        make_sale(3, "fondo"),
    ]
    below_threshold_sales = [
        make_sale(1, "Otro"),
        make_sale(2, "Otro"),
        make_sale(3, "Otro", legal_status="rejected"),
        make_sale(4, "Otro", 30),
    ]
    subscriptions = [
        (1, " a", [None]),
        (1, "A", None),
        (2, "A", []),
        (2, "B", [" RED"]),
        (3, "B", None),
    ]
    data_dir = write_tables(
        tmp_path,
        listings=[
            base_listing | {"created_at": datetime(2025, month, 10)}
            for month in (1, 1, 1, 6)
        ],
        listing_sightings=[],
        property_sales=bulk_sales + below_threshold_sales,
        competitor_subscriptions=[
            dict(zip(("user_id", "municipality", "own_brokers"), row))
            for row in subscriptions
        ],
    )
    assert collect_sorted_values(
        subscriber_signals(spark, data_dir),
        "user_id",
        "broker",
        "buyer",
        "listings",
        "total_value",
    ) == [
        (1, None, "fondo", 3, 7),
        (1, "red", None, 1, None),
        (2, None, "fondo", 3, 7),
    ]
