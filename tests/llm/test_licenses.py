"""Tests for license text normalization and matching. All copyright holders are fictional."""

import hashlib
import textwrap

from ledgermill.llm.license_texts import FULL_TEXTS
from ledgermill.llm.licenses import document_licenses, scan_licenses
from tests.llm.support import EDGE_CASE_ROWS, documents, make_document_rows, prose
from tests.support import assert_rows, make_dataframe, read_records

LICENSE_SCHEMA = "license_id string, terms string, text string"
SUPPLIED_NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}


def formatting_variants(text):
    yield text
    yield f"Copyright (c) 2031 Ann Doe. All rights reserved.\r\n© 2032 Bo\r\n\r\n{text.upper()}"
    yield text.replace("icense", "icence").replace(" and ", " & ").replace(
        "http:", "https:"
    )
    yield textwrap.indent(
        f"Copyright 2030 Example Ltd\n{text}".replace('"', "“"), " * "
    )
    yield text.replace("\n1. ", "\n(a) ").replace("\n2. ", "\n- ").replace(
        " copyr", "\ncopyr"
    )


def test_matches_reformatted_but_not_reworded_licenses(spark):
    cases = [
        (name, variant)
        for name, text in FULL_TEXTS.items()
        for variant in formatting_variants(text)
    ]
    mit = FULL_TEXTS["MIT"]
    cases += [
        (None, mit.replace("hereby", "not")),
        (None, f"{mit} No evil."),
        (None, mit[:-20]),
    ]
    scanned = scan_licenses(
        documents(spark, make_document_rows(text for _, text in cases))
    )
    assert_rows(
        scanned.select("doc_id", "text_license"), enumerate(name for name, _ in cases)
    )


def test_notices_match_whole_lines_and_strictest_terms_apply(spark):
    lines = [
        prose(1, 30_000),
        "// SPDX-License-Identifier: MIT",
        "",
        "licenced under CC BY-NC 4.0",
    ]
    text = "\n".join([*lines, "It is not released under the MIT License."])
    (row,) = scan_licenses(documents(spark, make_document_rows([text]))).collect()
    assert [tuple(notice) for notice in row.notices] == [
        (2, "MIT"),
        (4, "CC-BY-NC-4.0"),
    ]
    assert row.licenses == ["CC-BY-NC-4.0", "MIT"]
    assert (row.text_license, row.terms) == (None, "restricted")


def test_handles_edge_cases_in_documents_and_license_table(spark, tiny_tasks):
    licenses = [
        ("B", "copyleft", "ONE!"),
        *[("A", "permissive", "one")] * 2,
        ("C", "copyleft", None),
    ]
    rows = [*EDGE_CASE_ROWS, EDGE_CASE_ROWS[-1]]
    scanned = scan_licenses(
        documents(spark, rows), make_dataframe(spark, LICENSE_SCHEMA, licenses)
    )
    matches_by_text = {"one": ("A", ["A", "B"], "copyleft")}
    expected = [
        (doc_id, *matches_by_text.get(text, (None, [], None)))
        for doc_id, text, _ in rows
    ]
    assert_rows(scanned.select("doc_id", "text_license", "licenses", "terms"), expected)
    assert (
        scanned.filter("doc_id = 1").first().text_digest == hashlib.sha256().hexdigest()
    )


def test_duplicate_license_texts_do_not_fan_out_documents(spark):
    licenses = [
        ("A", "permissive", "one"),
        ("A", "copyleft", "One."),
        (None, "restricted", "one"),
    ]
    scanned = scan_licenses(
        documents(spark, make_document_rows(["one"])),
        make_dataframe(spark, LICENSE_SCHEMA, licenses),
    )
    assert_rows(scanned.select("doc_id", "licenses", "terms"), [(0, ["A"], "copyleft")])


def test_handles_empty_input_and_empty_license_table(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    unmatched = scan_licenses(
        documents(spark, EDGE_CASE_ROWS), make_dataframe(spark, LICENSE_SCHEMA, [])
    )
    assert_rows(
        unmatched.select("doc_id", "licenses"), [(row[0], []) for row in EDGE_CASE_ROWS]
    )


def test_detects_licenses_in_sample_dataset(spark, datasets):
    expected = [
        (
            doc["doc_id"],
            sorted({*map(SUPPLIED_NOTICES.get, doc["text"].split("\n"))} - {None}),
        )
        for doc in read_records(datasets["sf0.01"], "documents")
    ]
    assert any(licenses for _, licenses in expected)
    assert_rows(
        document_licenses(spark, datasets["sf0.01"]).select("doc_id", "licenses"),
        expected,
    )
