"""Tests that pseudonyms are valid, consistent and reversible. All keys and PII are synthetic."""

import re
from datetime import datetime

import pytest
from pyspark.sql.functions import lit

from ledgermill.llm.pseudonyms import (
    KEY_SETTING,
    Permutation,
    pseudonymise,
    pseudonymise_documents,
    rewrite_text,
)
from tests.llm.support import EDGE_CASE_ROWS, documents, prose, with_extra_columns
from tests.support import assert_rows, read_records, session_settings

KEY = b"a key made up for the tests"
FORWARD = Permutation(KEY)
BACK = Permutation(KEY, inverse=True)
VALUES = [
    ("card", "4111111111111111"),
    ("card", "4111-1111-1111-1111"),
    ("card", "3782 822463 10005"),
    ("iban", "GB82WEST12345698765432"),
    ("iban", "DE89 3704 0044 0532 0130 00"),
    ("ssn", "123-45-6789"),
    ("phone", "+1 (202) 555-0143"),
    ("phone", "202.555.0143"),
    ("phone", "+44 20 7946 0958"),
    ("ip_address", "192.0.2.41"),
    ("email", "Ann.Example07@mail.example.com"),
    ("date", "2024-02-29"),
    ("date", "02/29/2024"),
    ("date", "29.02.2024"),
]


def pseudonymize(text, permutation=FORWARD):
    return rewrite_text(text, permutation)[0]


def format_mask(text):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "9", text)))


@pytest.mark.parametrize("size", [1, 2, 3, 10, 97, 1_000])
def test_permutation_is_bijective_for_any_domain_size(size):
    permuted = [FORWARD.of_number(number, size) for number in range(size)]
    assert (
        sorted(permuted)
        == [BACK.of_number(value, size) for value in permuted]
        == list(range(size))
    )
    assert sum(value == number for number, value in enumerate(permuted)) < 6


@pytest.mark.parametrize(("kind", "value"), VALUES)
def test_pseudonym_preserves_format_and_is_reversible_for_any_key(kind, value):
    text, seen = f"é: {value}.", set()
    for key in [b"made-up key %4d" % number for number in range(50)]:
        rewritten, spans = rewrite_text(text, Permutation(key))
        assert format_mask(rewritten) == format_mask(text) and spans == [
            (kind, 3, 3 + len(value))
        ]
        assert rewrite_text(rewritten, Permutation(key, inverse=True)) == (text, spans)
        seen.add(rewritten)
    assert len(seen - {text}) == 50


@pytest.mark.parametrize(
    "text",
    [
        "4111111111111112",
        "9000000000000001",
        "GB83WEST12345698765432",
        "666-45-6789",
        "192.0.2.256",
        "1.2.3.4.5",
        "2023-02-29",
        "1850-01-01",
        "x4111111111111111",
        "version 2.0 of 2024, for +12 people @home",
    ],
)
def test_invalid_values_are_unchanged(text):
    assert rewrite_text(text, FORWARD) == (text, [])


@pytest.mark.parametrize("before", ["paid in 2024 ", "ref XX00 "])
def test_detects_valid_value_inside_invalid_candidate(before):
    card = "4111 1111 1111 1111"
    span = "card", len(before), len(before + card)
    assert rewrite_text(before + card, FORWARD) == (before + pseudonymize(card), [span])


def test_pseudonyms_are_consistent_across_formats():
    def pseudonym_digits(text):
        return re.sub(r"\D", "", pseudonymize(text))

    assert pseudonym_digits("4111111111111111") == pseudonym_digits(
        "4111 1111 1111 1111"
    )
    assert pseudonym_digits("+1 (202) 555-0143") == "1" + pseudonym_digits(
        "202-555-0143"
    )
    date_formats = {
        "1990-03-05": "%Y-%m-%d",
        "05.03.1990": "%d.%m.%Y",
        "March 5, 1990": "%B %d, %Y",
    }
    assert (
        len(
            {
                datetime.strptime(pseudonymize(date), fmt)
                for date, fmt in date_formats.items()
            }
        )
        == 1
    )


def test_span_offsets_account_for_text_length_changes():
    rewritten, spans = rewrite_text(
        "5 May 1990, 9 May 1991 or 1990-05-05T10:00", FORWARD
    )
    actual = [rewritten[start:end] for _, start, end in spans]
    assert actual == [
        pseudonymize(date) for date in ("5 May 1990", "9 May 1991", "1990-05-05")
    ]


def test_preserves_edge_case_rows_and_replaces_pii_at_end_of_long_text(spark):
    pii_rows = [
        (None, f"{prose(1, 50_000)} 123-45-6789", None),
        *[(1, "123-45-6789", "a")] * 2,
    ]
    docs = documents(spark, [*EDGE_CASE_ROWS, *pii_rows]).withColumn(
        "spans", lit("old")
    )
    expected = [
        (doc_id, text[:-11] + pseudonymize(text[-11:]), source)
        for doc_id, text, source in pii_rows
    ]
    assert_rows(
        pseudonymise(docs, KEY).drop("spans"),
        with_extra_columns([*EDGE_CASE_ROWS, *expected]),
    )
    assert pseudonymise(documents(spark, []), KEY).collect() == []


def test_rejects_short_key(spark):
    with pytest.raises(ValueError):
        pseudonymise(documents(spark, []), b"short")


def test_pii_in_sample_dataset_is_replaced_and_restored(spark, datasets):
    texts = {
        doc["doc_id"]: doc["text"]
        for doc in read_records(datasets["sf0.01"], "documents")
    }
    with session_settings(spark, {KEY_SETTING: KEY.decode()}):
        pseudonymised_df = pseudonymise_documents(spark, datasets["sf0.01"])
    pii_pattern = re.compile(r"[\w.]+@\w+|\(\d{3}\) \d{3}-\d{4}|(?:\d+\.){3}\d+")
    before = set(pii_pattern.findall(" ".join(texts.values())))
    after = set(
        pii_pattern.findall(" ".join(row.text for row in pseudonymised_df.collect()))
    )
    assert len(before) == len(after) > 20 and not before & after
    assert_rows(
        pseudonymise(pseudonymised_df, KEY, inverse=True).select("doc_id", "text"),
        texts.items(),
    )
