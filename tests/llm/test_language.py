"""Test language identification from text alone, and from metadata when the text is ambiguous."""

import math
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from barriolens.llm import web
from barriolens.llm.language import (
    EvidenceColumns,
    fit_text_model,
    identify_languages,
    is_accepted,
    keep_identified,
)
from barriolens.llm.queries import DOCUMENT_EVIDENCE, identified_languages
from tests.llm.corpus import (
    SYLLABLES,
    make_doc,
    documents,
    make_edge_case_docs,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows, read_stored_rows, collect_sorted_values

# This word has about the same frequency in every language of the test model.
LANGUAGE_NEUTRAL_WORD = "wifi"


@pytest.fixture(scope="module")
def model(spark):
    docs = [
        make_doc(
            1,
            f"{generate_text(1, 3000, code)[:12_000]} {f'{LANGUAGE_NEUTRAL_WORD} ' * 50}",
            lang=code.upper(),
        )
        for code in SYLLABLES
    ]
    return fit_text_model(
        documents(
            spark,
            [*docs, make_doc(2, "unlabelled", lang=None), make_doc(3, None, lang="fr")],
        )
    )


def test_identifies_held_out_documents_from_text_alone(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    held_out = docs.filter("doc_id % 3 = 0")
    predictions = identify_languages(
        held_out, fit_text_model(docs.filter("doc_id % 3 <> 0"))
    )
    correct = set(collect_sorted_values(predictions, "doc_id", "language")) & set(
        collect_sorted_values(held_out, "doc_id", "lang")
    )
    assert len(correct) > 0.98 * held_out.count()


def test_corrects_wrong_and_missing_tags_on_held_out_documents(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    held_out = docs.filter("doc_id % 3 = 0")
    mistagged = held_out.withColumn(
        "lang",
        F.expr("CASE doc_id % 4 WHEN 0 THEN NULL WHEN 1 THEN 'fr' ELSE lang END"),
    )
    accepted = keep_identified(
        mistagged,
        fit_text_model(docs.filter("doc_id % 3 <> 0")),
        DOCUMENT_EVIDENCE,
        is_accepted(),
    )
    correct = set(collect_sorted_values(accepted, "doc_id", "lang")) & set(
        collect_sorted_values(held_out, "doc_id", "lang")
    )
    assert len(correct) > 0.98 * held_out.count()


def test_untagged_language_is_not_dropped_or_relabelled(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    untagged = docs.withColumn("lang", F.nullif("lang", F.lit("es")))
    accepted = keep_identified(
        untagged, fit_text_model(untagged), DOCUMENT_EVIDENCE, is_accepted()
    )
    assert collect_sorted_values(
        accepted.filter("lang IS NULL"), "doc_id"
    ) == collect_sorted_values(docs.filter("lang = 'es'"), "doc_id")


def test_training_ignores_high_cardinality_noisy_tags(spark):
    tags = [
        "".join(letters)
        for letters in product("jqxz", "abcdefghijklm", "abcdefghijklm")
    ]
    docs = documents(
        spark,
        [
            make_doc(1, generate_text(1, 500)),
            *(make_doc(2, generate_text(tag, 20), lang=tag) for tag in tags),
        ],
    )
    predictions = identify_languages(docs, fit_text_model(docs), DOCUMENT_EVIDENCE)
    assert len(tags) > 600 and set(collect_sorted_values(predictions, "language")) == {
        "en"
    }


def test_posteriors_match_trigram_reference_and_ties_break_by_language_code(spark):
    training = {"de": "ab ab ba", "en": "ab ab ba", "es": "ba ba ba ab b"}
    texts = ["ab", "ba b", "zz"]

    def extract_trigrams(text: str) -> list[str]:
        return [
            f" {word} "[start : start + 3]
            for word in text.split()
            for start in range(len(word))
        ]

    def log_odds(count: int, total: int) -> float:
        return math.log(0.1 + 0.9 * count * 65536 / total)

    def compute_likelihoods(text: str) -> list[float]:
        scores = []
        for counts in map(Counter, map(extract_trigrams, training.values())):
            baseline = (
                sum(
                    count * log_odds(count - 1, counts.total())
                    for count in counts.values()
                )
                / counts.total()
            )
            scores.append(
                (
                    sum(
                        log_odds(counts[gram], counts.total())
                        for gram in extract_trigrams(text)
                    ),
                    baseline,
                )
            )
        unknown_score = (
            0.6 * max(scores)[1] * len(extract_trigrams(text)) * (max(scores)[0] > 0)
        )
        odds = [
            math.exp(score / 3)
            for score in (unknown_score, *(score for score, _ in scores))
        ]
        return [value / sum(odds) for value in odds]

    prior = [
        1 + sum(soft_counts) for soft_counts in zip(*map(compute_likelihoods, texts))
    ]
    joints = [
        [weight * value for weight, value in zip(prior, compute_likelihoods(text))]
        for text in texts
    ]
    fitted = fit_text_model(
        documents(
            spark, [make_doc(1, text, lang=code) for code, text in training.items()]
        )
    )
    predictions = identify_languages(
        documents(spark, [make_doc(*pair) for pair in enumerate(texts)]), fitted
    )
    confidences = (pytest.approx(max(joint) / sum(joint), rel=1e-5) for joint in joints)
    assert collect_sorted_values(
        predictions, "doc_id", "language", "confidence"
    ) == list(zip(range(3), ("de", "es", "und"), confidences))


def test_returns_one_row_per_document_and_page(spark, small_dir):
    rows = collect_rows(identified_languages(spark, small_dir))
    expected = {
        (row["doc_id"], None): row["lang"]
        for row in read_stored_rows(small_dir, "documents")
    }
    expected |= {
        (None, row["page_id"]): row["url"].split("/")[3]
        for row in read_stored_rows(small_dir, "pages")
    }
    assert len(rows) == len(expected)
    assert (
        sum(
            row["keep"] and row["language"] == expected[row["doc_id"], row["page_id"]]
            for row in rows
        )
        > 245
    )


def test_each_evidence_type_disambiguates_neutral_text(spark, model, many_tasks):
    hosts = {"es": "blog.uno.example", "de": "zwei.example", "en": "three.example"}
    labelled = [
        (None, generate_text(n, 30, code), code, f"http://{host}/{n}")
        for code, host in hosts.items()
        for n in range(30)
    ]
    cases = {
        1: (LANGUAGE_NEUTRAL_WORD, "de-AT", None, "de"),
        2: (LANGUAGE_NEUTRAL_WORD, None, "https://unseen.com.mx/", "es"),
        3: (LANGUAGE_NEUTRAL_WORD, None, "http://ZWEI.example:80/x", "de"),
        4: (LANGUAGE_NEUTRAL_WORD, None, "http://shop.uno.example/", "es"),
        5: (generate_text(5, 60, "es"), "de", "http://zwei.example/", "es"),
        6: (
            "Это совсем другой язык, которого модель не видела",
            "en",
            "http://three.example/",
            "und",
        ),
    }
    df = spark.createDataFrame(
        [*labelled, *((case_id, *case[:3]) for case_id, case in cases.items())],
        "id long, body string, tag string, url string",
    )
    predictions = identify_languages(
        df.coalesce(2), model, EvidenceColumns("body", "tag", "url", "id")
    ).filter("confidence > 0.8")
    assert collect_sorted_values(predictions.filter("id > 0"), "id", "language") == [
        (case_id, case[3]) for case_id, case in cases.items()
    ]


def test_unreliable_declared_language_is_downweighted(spark, model):
    tagged_en = [
        make_doc(None, generate_text(n, 30, code), None, "en")
        for code in SYLLABLES
        for n in range(100)
    ]
    predictions = identify_languages(
        documents(spark, [*tagged_en, make_doc(1, LANGUAGE_NEUTRAL_WORD, None)]),
        model,
        DOCUMENT_EVIDENCE,
    )
    assert (
        collect_sorted_values(predictions.filter("doc_id = 1"), "confidence")[0] < 0.5
    )


def test_drops_rejected_rows_and_corrects_wrong_tags(spark, model):
    docs = [
        make_doc(1, generate_text(1, 40, "de")),
        make_doc(2, generate_text(2, 40, "es"), lang="es"),
        make_doc(3, "12 345"),
        *make_edge_case_docs(),
    ]
    accepted = keep_identified(
        with_conflicting_columns(documents(spark, docs)),
        model,
        DOCUMENT_EVIDENCE,
        is_accepted(["de", "en"]),
    )
    ids = (None, 1, 9003, 9004, 9005, 9006, 9006, 9007, 9007)
    expected = [(doc_id, "de" if doc_id == 1 else "en", "extra") for doc_id in ids]
    assert collect_sorted_values(accepted, "doc_id", "lang", "language") == expected


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert identify_languages(documents(spark, []), model).isEmpty()
    predictions = identify_languages(
        documents(spark, [make_doc(1, "words")]), fit_text_model(documents(spark, []))
    )
    assert collect_sorted_values(predictions, "language") == ["und"]


@pytest.mark.parametrize(
    ("part", "given", "expected"),
    [
        (
            web.visible_text,
            '<p>a<script>x="</p>"</script>1 < 2&nbsp;<!-- open',
            " a 1 < 2  ",
        ),
        (web.declared_language, "<HTML xml:lang='pt-BR'>", "pt-BR"),
        (
            web.declared_language,
            '<html><meta content="fr" http-equiv="Content-Language"><p lang="de">',
            "fr",
        ),
        (web.language_code, "english", None),
        (
            web.host_of,
            "https://someone@WWW.Example.co.uk.:8080/a@b",
            "www.example.co.uk",
        ),
        (web.host_of, "file:///notes", None),
        (web.domain_of, "a.www.example.co.uk", "example.co.uk"),
        (web.domain_of, "192.0.2.1", "192.0.2.1"),
        (web.suffix_of, "192.0.2.1", None),
    ],
)
def test_parses_html_and_url_components(spark, part, given, expected):
    assert spark.range(1).select(part(F.lit(given))).first()[0] == expected
