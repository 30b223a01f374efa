"""Tests for PII pseudonymization. All numbers, dates, addresses and secrets are synthetic."""

import re
from datetime import date
from itertools import islice

import pytest
from pyspark.sql.functions import lit

from millrace.llm.feistel import FeistelPermutation
from millrace.llm.pseudonyms import pseudonymize
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import documents, make_documents, edge_case_documents

SECRET = "made up"
PII_TYPE_BY_VALUE = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "+1 (212) 555-0142": "phone",
    "212.555.0142": "phone",
    "(112) 555-0142": "phone",
    "+12125550142": "phone",
    "+44 20 7946 0958": "phone",
    "219-09-9999": "social_security",
    "192.0.2.17": "ipv4",
    "2024-02-29": "date",
    "29.02.2024": "date",
    "02/29/2024": "date",
    "Jo.Doe+7@mail.example.com": "email",
    "jo.doe+7@MAIL.example.com": "email",
    "renée.josé@bücher.example": "email",
}
NON_PII_TEXT = (
    "4111111111111112; 1111111111111117; DE00370400440532013000; 112 555 0142; 666-09-9999; 192.0.2.256; "
    "192.0.02.1; 1.2.3.4.5; 2023-02-29; 1776-07-04; id4111111111111111; version 2.0; ...@example.com; a@b"
)


def pseudonymize_texts(spark, texts, secret=SECRET, **options):
    return (
        pseudonymize(documents(spark, make_documents(texts)), secret, **options)
        .orderBy("doc_id")
        .collect()
    )


def layout(text):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "0", text)))


@pytest.fixture(scope="module")
def pseudonyms(spark):
    rows = pseudonymize_texts(
        spark, [f"Café 😀 {value}." for value in PII_TYPE_BY_VALUE]
    )
    assert [row.pseudonyms for row in rows] == [
        [(pii_type, 7, 7 + len(value))] for value, pii_type in PII_TYPE_BY_VALUE.items()
    ]
    return {value: row.text[7:-1] for value, row in zip(PII_TYPE_BY_VALUE, rows)}


@pytest.mark.parametrize("size", [1, 2, 10, 26, 1000])
def test_feistel_permutation_is_invertible_and_successors_form_single_cycle(size):
    permutation = FeistelPermutation(b"made up", "tweak", size)
    assert [
        permutation.backward(permutation.forward(value)) for value in range(size)
    ] == list(range(size))
    assert sorted(islice(permutation.followers(0), size)) == list(range(size))


def test_pseudonyms_differ_from_input_and_preserve_format(pseudonyms):
    assert all(
        pseudonym != value and layout(pseudonym) == layout(value)
        for value, pseudonym in pseudonyms.items()
    )
    assert pseudonyms["+44 20 7946 0958"].startswith("+44")
    luhn_terms = [
        int(digit) * (2 - index % 2)
        for index, digit in enumerate(pseudonyms["4111111111111111"])
    ]
    assert sum(term // 10 + term % 10 for term in luhn_terms) % 10 == 0


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    digits = {
        value: re.sub(r"\D", "", pseudonym) for value, pseudonym in pseudonyms.items()
    }
    assert digits["4111111111111111"] == digits["4111 1111 1111 1111"]
    assert (
        digits["+1 (212) 555-0142"]
        == digits["+12125550142"]
        == "1" + digits["212.555.0142"]
    )
    parsed_date = date.fromisoformat(pseudonyms["2024-02-29"])
    assert (pseudonyms["29.02.2024"], pseudonyms["02/29/2024"]) == (
        f"{parsed_date:%d.%m.%Y}",
        f"{parsed_date:%m/%d/%Y}",
    )
    assert (
        len(
            {
                pseudonym.lower()
                for pseudonym in pseudonyms.values()
                if pseudonym.endswith(".com")
            }
        )
        == 1
    )


def test_reversing_pseudonyms_requires_correct_secret(spark, pseudonyms):
    pseudonymized_text = " and ".join(pseudonyms.values())
    assert pseudonymize_texts(spark, [pseudonymized_text], reverse=True)[
        0
    ].text == " and ".join(PII_TYPE_BY_VALUE)
    wrong_secret_text = pseudonymize_texts(
        spark, [pseudonymized_text], "another", reverse=True
    )[0].text
    assert not any(value in wrong_secret_text for value in PII_TYPE_BY_VALUE)


def test_detects_adjacent_pii_values_at_end_of_long_text(spark, pseudonyms):
    values = [
        "+1 (212) 555-0142",
        "4111111111111111",
        "192.0.2.17",
        "2024-02-29",
        "4111 1111 1111 1111",
    ]
    template = "word 12 " * 50_000 + "{} {} {} {} in 2020 {}"
    assert pseudonymize_texts(spark, [template.format(*values)])[
        0
    ].text == template.format(*map(pseudonyms.get, values))


def test_preserves_non_pii_text_and_edge_case_rows(spark):
    docs_df = documents(spark, edge_case_documents() + make_documents([NON_PII_TEXT]))
    result = pseudonymize(docs_df.withColumn("pseudonyms", lit("clash")), SECRET)
    assert_rows(result, [(*row, []) for row in collect_rows(docs_df)])
    assert pseudonymize(documents(spark, []), SECRET).collect() == []
