"""Tests for language identification. All pages and URLs are synthetic."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod

from millrace.llm.language import fit_text_model, identify_languages
from tests.llm.corpus import document, documents, with_conflicting_columns

# Two synthetic languages with symmetric character distributions and one shared word.
TEXTS = {"en": "aaa aba baa " * 20 + "taxi", "fr": "ooo opo poo " * 20 + "taxi"}


def make_page(text, declared=None):
    return f"<html{f' lang={declared}' if declared else ''}><body><p>{text}</p></body></html>"


def make_pages_df(spark, rows):
    schema = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(with_conflicting_columns(table))


BACKGROUND_SITES = {
    "https://big.example.com/": ("en", 300),
    "https://fr.example.com/": ("fr", 20),
    "https://www.shop.co.uk/": ("fr", 20),
    "https://news.co.uk/": ("en", 60),
    "https://site.fr/": ("fr", 30),
}
BOILERPLATE_HTML = f"<script>{TEXTS['en']}</script><NAV>{TEXTS['en']}</NAV><!-- {TEXTS['en']} --><a title='{TEXTS['en']}'>"
CASES = {
    "corpus": ("https://new.org/", make_page("taxi"), "en"),
    "suffix": ("https://new.fr/", make_page("taxi"), "fr"),
    "domain": ("https://m.shop.co.uk/", make_page("taxi"), "fr"),
    "other domain under that suffix": ("https://m.new.co.uk/", make_page("taxi"), "en"),
    "host": ("HTTP://user@FR.example.com.:8080/a?b#c", make_page("taxi"), "fr"),
    "host without text": ("https://fr.example.com", None, "fr"),
    "declaration": ("https://new.net/", make_page("taxi", '"FR-ca"'), "fr"),
    "declaration in a meta tag": (
        "//new.io",
        '<meta content="fr" http-equiv="Content-Language">taxi',
        "fr",
    ),
    "unknown declaration": ("https://new.de/", make_page("taxi", "zz"), "en"),
    "text against everything else": (
        "https://big.example.com/x",
        make_page(TEXTS["fr"], "en"),
        "fr",
    ),
    "visible text only": (
        "https://new.info/",
        BOILERPLATE_HTML + make_page("&#111;&#111;&#111; " * 9),
        "fr",
    ),
    "end of a long page": (
        "https://new.biz/",
        make_page("taxi " * 100_000 + TEXTS["fr"]) + "<script>aaa",
        "fr",
    ),
}


@pytest.fixture(scope="module")
def model(spark):
    examples = [document(1, text, lang=lang) for lang, text in TEXTS.items()]
    return fit_text_model(
        documents(spark, [*examples, document(2, None), document(3, "ooo", lang=None)])
    )


@pytest.fixture(scope="module")
def verdicts(spark, model):
    background_rows = [
        (-1, url, make_page(TEXTS[lang], lang))
        for url, (lang, count) in BACKGROUND_SITES.items()
        for _ in range(count)
    ]
    case_rows = [
        (page_id, url, html) for page_id, (url, html, _) in enumerate(CASES.values())
    ]
    result = (
        identify_languages(make_pages_df(spark, background_rows + case_rows), model)
        .orderBy("page_id")
        .collect()
    )
    assert len(result) == len(background_rows + case_rows)
    return dict(zip(CASES, result[len(background_rows) :]))


@pytest.mark.parametrize("case", CASES)
def test_predicts_language_from_strongest_signal(verdicts, case):
    assert (
        verdicts[case].language == CASES[case][2]
        and 0.5 < verdicts[case].confidence <= 1
    )


def test_parses_host_and_suffix_from_url(verdicts):
    assert (verdicts["host"].host, verdicts["host"].suffix) == ("fr.example.com", "com")
    assert verdicts["domain"].suffix == "co.uk"


def test_prior_uses_hierarchical_smoothing(spark, model):
    rows = [
        (0, "//a.x.com", None),
        (1, "//a.x.com", TEXTS["fr"]),
        (2, "//y.com", TEXTS["fr"]),
        (3, "//z", TEXTS["en"]),
    ]
    corpus_prior = 5 * 0.5 / 6
    suffix_prior = (1 + 5 * corpus_prior) / 6
    result = (
        identify_languages(make_pages_df(spark, rows), model)
        .filter("page_id = 0")
        .first()
    )
    assert (result.text_language, result.language) == (None, "fr")
    assert result.confidence == pytest.approx((1 + 5 * suffix_prior) / 6)


def test_pages_without_signals_default_to_first_language(spark, model):
    result = identify_languages(
        make_pages_df(
            spark, [(None, None, None), (1, "no address", ""), (2, "", "<p>12")]
        ),
        model,
    )
    assert [(row.host, row.language, row.confidence) for row in result.collect()] == [
        (None, "en", 0.5)
    ] * 3


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert identify_languages(make_pages_df(spark, []), model).collect() == []
    result = identify_languages(
        make_pages_df(spark, [(1, "//a.b", "text")]),
        fit_text_model(documents(spark, [])),
    )
    assert [(row.language, row.confidence) for row in result.collect()] == [
        (None, None)
    ]


def test_accuracy_on_held_out_documents(spark, sample_tables):
    docs_df = spark.read.parquet(f"{sample_tables}/documents.parquet")
    is_held_out = pmod(F.hash("text"), 4) == 0
    text_only_pages_df = docs_df.filter(is_held_out).selectExpr(
        "doc_id AS page_id", "'' AS url", "text AS html"
    )
    result = identify_languages(
        text_only_pages_df,
        fit_text_model(docs_df.filter(~is_held_out), examples_per_language=50),
    )
    joined_df = result.join(docs_df, col("page_id") == col("doc_id"))
    assert joined_df.selectExpr("avg(int(language = lang))").first()[0] > 0.97
