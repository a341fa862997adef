"""Test license scanning on variants of known license texts. Copyright holders are fictional."""

import textwrap

import pytest

from tallyvane.llm.known_licenses import TEXTS, load_long_texts
from tallyvane.llm.licenses import common_licenses, license_digests, scan_licenses
from tests.compare import rows
from tests.llm.corpora import uses_python_workers, texts, with_clashing_columns

MIT, BSD = TEXTS["MIT"], TEXTS["BSD-3-Clause"]


@pytest.fixture(scope="module")
def known(spark):
    return common_licenses(spark)


def run_license_scan(spark, known_licenses, values):
    result = scan_licenses(texts(spark, values), known_licenses)
    assert not uses_python_workers(result)
    return [row[2:] for row in rows(result)]


def test_equivalent_variants_match_license(spark, known):
    variants = [
        ("MIT", f"The MIT Licence\r\n\r\nCopyright (c) 2020 Ann Example\r\n\r\n{MIT}"),
        ("MIT", textwrap.indent(textwrap.fill(MIT.upper(), 40), " * ")),
        (
            "MIT",
            "# © Example\n"
            + MIT.replace("sublicense", "sub-licence").replace('"', "”"),
        ),
        ("MIT", MIT.replace(" and ", " & ")),
        (
            "BSD-3-Clause",
            f"Copyright 1999-2004, Example.\nAll rights reserved.\n\n{BSD}",
        ),
        (
            "BSD-3-Clause",
            BSD.replace("1.", " *").replace("2.", "(b)").replace("HOLDER", "OWNER"),
        ),
        (
            "Apache-2.0",
            "Copyright [yyyy] [name]\n" + TEXTS["Apache-2.0"].replace("http", "https"),
        ),
    ]
    ids, values = zip(*variants)
    assert run_license_scan(spark, known, values) == [
        (license_id, [license_id]) for license_id in ids
    ]


def test_identifies_long_licenses_from_full_text(spark, known):
    full_texts = load_long_texts()
    assert {"Apache-2.0", "CC0-1.0", "GPL-2.0-only", "GPL-3.0-only", "MPL-2.0"} < set(
        full_texts
    )
    apache = full_texts["Apache-2.0"]
    cases = [
        *full_texts.items(),
        (
            "Apache-2.0",
            apache.replace("[yyyy] [name of copyright owner]", "2020 Ann Example"),
        ),
        ("Apache-2.0", apache.partition("APPENDIX")[0]),
        (
            "GPL-3.0-only",
            full_texts["GPL-3.0-only"].replace("https", "http").replace("\n", "\r\n"),
        ),
        (None, apache.replace("royalty-free", "paid")),
    ]
    ids, values = zip(*cases)
    assert (
        tuple(license_id for license_id, _ in run_license_scan(spark, known, values))
        == ids
    )


def test_modified_terms_and_name_mentions_do_not_match(spark, known):
    values = [
        MIT + " The Software shall be used for good.",
        MIT.replace("free of charge", "for a fee"),
        MIT + "\ncopyright law does not apply",
        "Not released under the MIT License.",
        "Licensed under the Apache License, Version 1.1",
    ]
    assert run_license_scan(spark, known, values) == [(None, [])] * len(values)


def test_detects_notices_anywhere_in_long_text(spark, known):
    filler = "nothing to see\n" * 100_000
    text = f"{filler}\n{TEXTS['MPL-2.0']}\n \n{filler}Licenced under CC BY-NC 4.0."
    assert run_license_scan(spark, known, [text]) == [
        (None, ["CC-BY-NC-4.0", "MPL-2.0"])
    ]


def test_handles_edge_case_rows_and_custom_licenses(spark):
    license_texts = [("B", "Frei für alle"), ("A", "FREI FÜR ALLE!")]
    license_texts += [("C", "..."), ("D", None), (None, "x")]
    digests = license_digests(
        spark.createDataFrame(license_texts, "license_id string, text string")
    )
    data = [
        (None, "frei, für alle"),
        (1, None),
        (2, ""),
        (3, "x"),
        (3, "x"),
        (4, "frei fär alle"),
    ]
    docs = with_clashing_columns(
        spark.createDataFrame(data, ["doc_id", "text"]), "license_id"
    )
    assert rows(scan_licenses(docs, digests), "doc_id", "license_id", "licenses") == [
        (None, "A", ["A", "B"]),
        *[(doc_id, None, []) for doc_id in (1, 2, 3, 4)],
    ]
    assert rows(scan_licenses(docs.limit(0), digests)) == []
    assert (
        scan_licenses(docs, digests.limit(0)).filter("size(licenses) = 0").count() == 5
    )
