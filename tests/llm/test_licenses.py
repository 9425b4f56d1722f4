import hashlib
import textwrap

from hooplake.llm import licenses
from hooplake.llm.license_texts import STANDARD_TEXTS
from hooplake.llm.licenses import load_known_licenses, read_licenses, scan_licenses
from tests.llm.corpus import TextGenerator, documents, with_conflicting_columns
from tests.support import assert_rows, make_df, get_physical_plan


def collect_license_findings(spark, texts: list) -> list[tuple]:
    findings = (
        scan_licenses(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    return [(row.text_license, row.licenses, row.kind) for row in findings]


def make_license_variants(text: str) -> list[str]:
    """Return formatting and spelling variants of a license text. The copyright holders are fictitious."""
    respelled = (
        text.replace("icense", "icence")
        .replace(" and ", " & ")
        .replace("COPYRIGHT HOLDER", "COPYRIGHT OWNER")
    )
    return [
        f"Copyright (c) 2031 Ada Example\nAll rights reserved.\n{text}",
        f"© Owls Ltd\r\nCopyright Elks Inc. 1999-2004\r\n{text.upper().replace(chr(10), chr(13) + chr(10))}",
        respelled.replace("http:", "https:")
        .replace('"', "“")
        .replace("\n1. ", "\n * ")
        .replace("\n2. ", "\n(b) "),
        "\n".join(
            f" * {line}"
            for paragraph in text.split("\n\n")
            for line in textwrap.wrap(paragraph, 31)
        ),
    ]


def test_detects_full_license_text_regardless_of_formatting(spark):
    cases = [
        (name, variant)
        for name, text in STANDARD_TEXTS.items()
        for variant in make_license_variants(text)
    ]
    findings = collect_license_findings(spark, [text for _, text in cases])
    assert [
        (text_license, all_licenses) for text_license, all_licenses, _ in findings
    ] == [(name, [name]) for name, _ in cases]


def test_ignores_modified_licenses_and_incidental_mentions(spark):
    mit = STANDARD_TEXTS["MIT"]
    mention = "Not released under the MIT License."
    texts = [
        mit.replace("free of charge", "for a fee"),
        f"{mit} Not for resale.",
        mention,
    ]
    assert collect_license_findings(spark, texts) == [(None, [], None)] * 3


def test_detects_notices_anywhere_and_reports_most_restrictive_kind(spark):
    prose = TextGenerator(10).text(200_000)
    texts = [
        f"{prose}\nReleased under the MIT licence",
        "Licensed under CC BY-NC 4.0.\nwords\n# SPDX-License-Identifier: Apache-2.0",
        f"Some code\n{STANDARD_TEXTS['GPL-3.0']}\nmore code",
        "All rights reserved.",
    ]
    reserved = "LicenseRef-All-Rights-Reserved"
    assert collect_license_findings(spark, texts) == [
        (None, ["MIT"], "permissive"),
        (None, ["Apache-2.0", "CC-BY-NC-4.0"], "restricted"),
        (None, ["GPL-3.0"], "copyleft"),
        (reserved, [reserved], "restricted"),
    ]


def test_handles_edge_case_rows_when_licenses_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(licenses, "MAX_BROADCAST_WORDINGS", 0)
    license_rows = [
        ("B", "permissive", "Share it!"),
        ("A", None, "share it"),
        (None, None, "x"),
        ("C", "copyleft", None),
    ]
    known_licenses = make_df(
        spark, license_rows * 2, "license string, kind string, text string"
    )
    docs = documents(
        spark, [(1, "SHARE IT"), (1, "SHARE IT"), (None, None), (2, ""), (3, "?!\n")]
    )
    result = scan_licenses(with_conflicting_columns(docs), known_licenses)
    expected_match = (
        1,
        hashlib.sha256(b"shareit").hexdigest(),
        "A",
        ["A", "B"],
        "restricted",
    )
    assert_rows(
        result,
        [
            expected_match,
            expected_match,
            *((doc_id, None, None, [], None) for doc_id in (None, 2, 3)),
        ],
    )
    assert "Python" not in get_physical_plan(result)


def test_license_files_extend_built_in_licenses(spark, tmp_path):
    # This license is fictitious.
    (tmp_path / "Owl-1.0+.txt").write_text(
        "Copyright (c) <year> <owner>\n\nThis licence lets you hoot.\n\nAt night.\n"
    )
    (tmp_path / "Empty.txt").write_text("")
    known_licenses = load_known_licenses(spark).unionByName(
        read_licenses(spark, str(tmp_path), "copyleft")
    )
    docs = documents(
        spark,
        enumerate(["THIS LICENSE LETS YOU HOOT, at night", STANDARD_TEXTS["MIT"], ""]),
    )
    result = scan_licenses(docs, known_licenses).select(
        "doc_id", "text_license", "kind"
    )
    assert_rows(
        result, [(0, "Owl-1.0+", "copyleft"), (1, "MIT", "permissive"), (2, None, None)]
    )


def test_empty_input_returns_no_findings(spark):
    assert collect_license_findings(spark, []) == []
