"""Tests for licence detection across spelling variants, line wrapping and comment styles."""

from collections import Counter

import pytest

from stallbook.llm import licenses, queries
from tests.llm.support import documents, edge_case_rows, prose, with_clashes
from tests.support import query_with_views, collect_in_order, get_physical_plan, rows

# The copyright holders are fictitious and the notices are abridged.
BSD = """
 * Copyright (c) 2020 Nobody. All rights reserved.
 *
 * Redistribution and use in source and binary
 * forms are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above copyright notice.
"""
ENDORSE = " * 3. No name may be used to endorse or promote products without written permission."
MIT_GRANT = "Permission is hereby granted, free of charge,\nto any person obtaining a copy of it. "
MIT_NOTICE = (
    "The copyright notice and this permission notice shall be included in all copies. "
)
GPL = """
# You can redistribute it and/or modify it under the terms of the GNU General Public License
# as published by the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version."""

CASES = {
    "Released under the MIT License.": (["MIT"], "permissive"),
    "LICENCED  UNDER THE APACHE\nLICENCE, V2.0": (["Apache-2.0"], "permissive"),
    "It is licensed under the GNU General Public License, version 3.": (
        ["GPL-3.0"],
        "copyleft",
    ),
    GPL: (["GPL-2.0-or-later"], "copyleft"),
    "// SPDX-License-Identifier: LGPL-2.1+": (["LGPL-2.1-or-later"], "copyleft"),
    "Licensed under CC BY-NC 4.0.": (["CC-BY-NC-4.0"], "restricted"),
    "Licensed under MIT or the Apache License 2.0.": (
        ["MIT", "Apache-2.0"],
        "permissive",
    ),
    "All rights reserved.": (["All-Rights-Reserved"], "proprietary"),
    BSD: (["BSD-2-Clause"], "permissive"),
    BSD + ENDORSE: (["BSD-3-Clause"], "permissive"),
    MIT_GRANT + MIT_NOTICE: (["MIT"], "permissive"),
    MIT_NOTICE + MIT_GRANT: (["Unknown"], "unknown"),
    "License: MIT. Licensed under GPLv3. Licensed under MIT.": (
        ["MIT", "GPL-3.0"],
        "copyleft",
    ),
    "Use is governed by the Stall Keepers License.": (["Unknown"], "unknown"),
    "This is not licensed under the MIT License.": ([], "none"),
    "They studied at MIT and reserved a table.": ([], "none"),
    f"{prose(1, 30_000)}\nReleased under the MIT License": (["MIT"], "permissive"),
}


@pytest.fixture(scope="module")
def scanned(spark):
    result_df = licenses.scan(with_clashes(documents(spark, edge_case_rows(*CASES))))
    assert "Exchange" not in get_physical_plan(result_df)
    return collect_in_order(
        result_df, "doc_id", "licenses", "license_category", "license_sentences"
    )


@pytest.mark.parametrize("number", range(len(CASES)))
def test_detects_license_names_and_category(scanned, number):
    expected_names, expected_category = list(CASES.values())[number]
    [(actual_names, actual_category)] = [
        row[1:3] for row in scanned if row[0] == number
    ]
    assert (sorted(actual_names), actual_category) == (
        sorted(expected_names),
        expected_category,
    )


def test_matched_license_sentences_are_listed_in_order(scanned):
    [sentences] = [row[3] for row in scanned if row[1] == ["BSD-2-Clause"]]
    assert sentences == [
        "copyright",
        "all-rights",
        "bsd-grant",
        "bsd-source",
        "bsd-binary",
    ]


def test_edge_case_rows_are_preserved_with_no_license(spark, scanned):
    assert Counter(row[0] for row in scanned) == Counter(
        row[0] for row in edge_case_rows(*CASES)
    )
    edge_case_results = [row[1:] for row in scanned if row[0] not in range(len(CASES))]
    assert all(row == ([], "none", []) for row in edge_case_results)
    assert rows(licenses.scan(documents(spark, []))) == []


def test_every_corpus_notice_matches_a_known_license(spark, medium_dir):
    notices_sql = "SELECT doc_id FROM documents WHERE regexp_matches(text, '(?i)license|all rights')"
    findings_df = queries.license_findings(spark, medium_dir)
    identified_df = findings_df.where("license_category NOT IN ('none', 'unknown')")
    assert rows(identified_df, "doc_id") == sorted(
        query_with_views(medium_dir, notices_sql)
    )
