"""Tests for license detection using digests of normalised text."""

import re
import textwrap
from importlib.resources import files

from orbitmart.llm.license_texts import ALL_RIGHTS_RESERVED, LICENSE_TEXTS
from orbitmart.llm.licenses import scan_licenses
from orbitmart.llm.queries import license_scan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import get_physical_plan

NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "All rights reserved.": ALL_RIGHTS_RESERVED,
}


def test_matches_license_variants_but_not_modified_terms(spark):
    rewrapped = textwrap.fill(LICENSE_TEXTS["MIT"], 50).replace(
        "sublicense", "sub-licence"
    )
    bsd = (
        LICENSE_TEXTS["BSD-3-Clause"]
        .replace("HOLDER OR", "OWNER OR")
        .replace(" and ", " & ")
    )
    bsd = re.sub("[123][.]", "*", bsd)
    apache = textwrap.indent(
        LICENSE_TEXTS["Apache-2.0"].replace("http:", "https:"), " * "
    )
    # The copyright holders are fictional.
    cases = [
        (
            f"The MIT License (MIT)\n\nCopyright (c) 2019 Ada Example\n\n{rewrapped}",
            ["MIT"],
        ),
        (rewrapped.upper().replace('"', "”").replace("\n", "\r\n"), ["MIT"]),
        (f"© 2001 Example Ltd. All rights reserved.\n{bsd}", ["BSD-3-Clause"]),
        (f"/*\n * Copyright 2020 Example Ltd.\n{apache}\n */", ["Apache-2.0"]),
        (
            f"{generate_text(1, 30)}\n\n{LICENSE_TEXTS['MPL-2.0']}\n\n{generate_text(2, 30)}",
            ["MPL-2.0"],
        ),
        (
            "// SPDX-License-Identifier: ISC\nreleased under the MIT licence",
            ["ISC", "MIT"],
        ),
        ("Copyright 2020 Example Ltd. All Rights Reserved", [ALL_RIGHTS_RESERVED]),
        (LICENSE_TEXTS["MIT"].replace("free of charge", "for a fee"), []),
        ("This is not released under the MIT License.", []),
    ]
    result = collect_by_id(
        scan_licenses(make_documents(spark, [text for text, _ in cases]))
    )
    assert [result[doc_id].licenses for doc_id in range(len(cases))] == [
        expected for _, expected in cases
    ]
    assert result[5].license == "MIT"
    assert [(match.scope, match.number) for match in result[4].matches] == [
        ("paragraph", 2)
    ]


def test_detects_embedded_multi_paragraph_license(spark):
    def embed_in_documents(text):
        source_code = (
            f"/*\n{textwrap.indent(text, ' * ')}\n */\nint main() {{ return 0; }}"
        )
        return [
            source_code,
            f"{generate_text(1, 30)}\n\n## Terms\n\n{text}\n\n{generate_text(2, 30)}",
        ]

    modified_bsd = LICENSE_TEXTS["BSD-3-Clause"].replace(
        "must retain", "need not retain"
    )
    cases = [
        (text, [name])
        for name in LICENSE_TEXTS
        for text in embed_in_documents(LICENSE_TEXTS[name])
    ]
    cases += [(text, []) for text in embed_in_documents(modified_bsd)]
    result = collect_by_id(
        scan_licenses(make_documents(spark, [text for text, _ in cases]))
    )
    assert [result[doc_id].licenses for doc_id in range(len(cases))] == [
        expected for _, expected in cases
    ]
    locations = [
        [(match.scope, match.number) for match in result[doc_id].matches]
        for doc_id in (0, 1)
    ]
    assert locations == [[("paragraph", 1)], [("paragraph", 3)]]


def test_detects_long_licenses_with_or_without_appendix_or_surrounding_text(spark):
    license_dir = files("orbitmart.llm") / "long_licenses"
    texts = {
        file.name.removesuffix(".txt"): file.read_text()
        for file in license_dir.iterdir()
    }
    apache_terms = texts["Apache-2.0"].partition("APPENDIX")[0]
    cases = [
        *texts.items(),
        ("Apache-2.0", apache_terms),
        ("GPL-2.0-only", texts["GPL-2.0-only"].partition("END OF TERMS")[0]),
        ("MPL-2.0", texts["MPL-2.0"].partition("Exhibit A - ")[0]),
        ("LGPL-3.0-only", texts["LGPL-3.0-only"].upper().replace("\n\n", "\r\n")),
        # This modified clause is fictional.
        (None, apache_terms.replace("irrevocable", "revocable")),
    ]
    cases += [
        (name, f"{generate_text(1, 30)}\n\n{text}\n\n{generate_text(2, 30)}")
        for name, text in cases
    ]
    result = collect_by_id(
        scan_licenses(make_documents(spark, [text for _, text in cases]))
    )
    assert [result[doc_id].license for doc_id in range(len(cases))] == [
        name for name, _ in cases
    ]


def test_detects_license_after_many_paragraphs(spark):
    text = "\n\n".join(
        [*(f"note {number}" for number in range(50_000)), LICENSE_TEXTS["ISC"]]
    )
    assert scan_licenses(make_documents(spark, [text])).first().licenses == ["ISC"]


def test_supports_custom_catalogue(spark, settings):
    rows = [("House", "Do as you like."), ("House", "DO AS YOU LIKE")]
    rows += [("Blank", "--"), (None, None)]
    catalogue_df = spark.createDataFrame(rows, "license string, text string")
    df = make_documents(spark, ["Do as\nyou like!", "", "All rights reserved."])
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = collect_by_id(scan_licenses(df, catalogue_df))
    assert [result[doc_id].licenses for doc_id in range(3)] == [["House"], [], []]


def test_scans_sample_corpus_without_python_udfs(spark, sample_folder, sample_texts):
    scan_df = license_scan(spark, sample_folder)
    expected = {
        doc_id: [NOTICES[line] for line in set(text.split("\n")) if line in NOTICES]
        for doc_id, text in sample_texts.items()
    }
    assert {row.doc_id: row.licenses for row in scan_df.collect()} == expected
    assert any(expected.values()) and not re.search(
        "Python|Arrow|RDD", get_physical_plan(scan_df)
    )


def test_handles_edge_case_rows(spark):
    rows = scan_licenses(make_edge_case_documents(spark)).collect()
    assert len(rows) == len(set(EDGE_CASE_ROWS))
    assert all(tuple(row[1:]) == (None, [], []) for row in rows)
    assert scan_licenses(make_edge_case_documents(spark, [])).count() == 0
