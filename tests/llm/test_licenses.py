"""Test license detection. The copyright holders and products in these notices are fictional."""

from __future__ import annotations

import re

import pytest

from parcelstar.llm import queries
from parcelstar.llm.license_rules import (
    FALLBACK_RULES,
    RULES,
    SENTENCE_PATTERNS,
    USAGE_CATEGORIES,
)
from parcelstar.llm.licenses import filter_by_license_usage, scan_licenses
from tests.llm.corpora import (
    Doc,
    to_multiset,
    documents,
    odd_rows,
    generate_text,
    sample_rows,
    collect_retained_docs,
)

BSD_START = """/* Copyright (c) 2011, Example Widgets Inc. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE = (
    " * 1. Redistributions of source code must retain the above copyright\n * notice.\n"
)
BSD_BINARY = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_NAME = """ * 3. Neither the name of Example Widgets Inc. nor the names of its contributors
 *    may be used to endorse or promote products derived from this software.
"""
MIT_START = """# Permission is hereby granted, free of charge, to any person obtaining
# a copy of this software, to deal in the Software without restriction.
"""
MIT_NOTICE = """#
# The above copyright notice and this permission notice shall be
# included in all copies or substantial portions of the Software.
"""
GNU_NOTICE = """This program is free software; you can redistribute it and/or modify it under
the terms of the GNU {} Public License as published by the Free Software
Foundation; either version {} of the License, or (at your option) any later version."""

NOTICES = {
    BSD_START + BSD_SOURCE + BSD_BINARY: ("BSD-2-Clause", "permissive"),
    BSD_START + BSD_SOURCE + BSD_BINARY + BSD_NAME: ("BSD-3-Clause", "permissive"),
    BSD_START + BSD_BINARY + BSD_SOURCE: ("LicenseRef-Unknown", "unknown"),
    MIT_START + MIT_NOTICE: ("MIT", "permissive"),
    MIT_START + "# See the licence file.\n" + MIT_NOTICE: ("MIT", "permissive"),
    MIT_START
    + 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY.': ("MIT-0", "permissive"),
    GNU_NOTICE.format("General", "2"): ("GPL-2.0-or-later", "copyleft"),
    GNU_NOTICE.format("Lesser General", "2.1"): ("LGPL-2.1-or-later", "copyleft"),
    GNU_NOTICE.format("Affero General", "3"): ("AGPL-3.0-or-later", "copyleft"),
    "Distributed under GPLv2+.": ("GPL-2.0-or-later", "copyleft"),
    "Released under the GNU General Public Licence.": ("GPL", "copyleft"),
    "// SPDX-License-Identifier: Apache-2.0": ("Apache-2.0", "permissive"),
    "SPDX-License-Identifier: BSD-3-Clause": ("BSD-3-Clause", "permissive"),
    "It is subject to the terms of the Mozilla Public\nLicense, v. 2.0.": (
        "MPL-2.0",
        "copyleft",
    ),
    "LICENSED UNDER THE MIT LICENSE OR THE GPL v3!": ("MIT GPL-3.0-only", "copyleft"),
    "Released under the MIT License. Released under the MIT License.": (
        "MIT",
        "permissive",
    ),
    "Creative Commons Attribution-NonCommercial-ShareAlike 4.0": (
        "CC-BY-NC-SA-4.0",
        "restricted",
    ),
    "https://creativecommons.org/licenses/by/3.0/": ("CC-BY-3.0", "permissive"),
    "Photo: CC BY-SA. Text: CC0.": ("CC-BY-SA CC0-1.0", "copyleft"),
    "This work is dedicated to the public domain.": (
        "LicenseRef-Public-Domain",
        "public-domain",
    ),
    "© 2020 Example Press. All Rights Reserved.": (
        "LicenseRef-All-Rights-Reserved",
        "reserved",
    ),
    "Licensed under the Example Widgets Community License.": (
        "LicenseRef-Unknown",
        "unknown",
    ),
    "This is not licensed under the MIT License.": ("", "none"),
    "She studied at MIT under a professor with a driving license.": ("", "none"),
}

SAMPLE_LINES = {
    "GNU General Public License, version 3": "GPL-3.0-only",
    "All rights reserved": "LicenseRef-All-Rights-Reserved",
    "CC BY-NC 4.0": "CC-BY-NC-4.0",
    "MIT License": "MIT",
    "Apache License, Version 2.0": "Apache-2.0",
}


@pytest.fixture(scope="module")
def scanned(spark) -> dict[str, tuple[str, str]]:
    rows = [
        Doc(n, f"{generate_text(n, 40)}.\n{text}\n\n{generate_text(-n, 40)}")
        for n, text in enumerate(NOTICES)
    ]
    report = sorted(scan_licenses(documents(spark, rows)).collect())
    return {
        text: (" ".join(row.licenses), row.usage) for text, row in zip(NOTICES, report)
    }


@pytest.mark.parametrize("notice", NOTICES, ids=range(len(NOTICES)))
def test_classifies_notice_embedded_in_text(scanned, notice):
    assert scanned[notice] == NOTICES[notice]


def test_rules_reference_known_patterns_and_usage_categories():
    for rule in (*RULES, *FALLBACK_RULES):
        assert set(re.findall(r"[\w-]+", rule.sentences)) <= {
            *SENTENCE_PATTERNS,
            "other-grant",
        }
        assert rule.usage in USAGE_CATEGORIES


def test_detects_licenses_in_sample_corpus(spark, sample):
    actual = {
        row.doc_id: row.licenses
        for row in queries.license_scan(spark, sample).collect()
    }
    assert actual == {
        row.doc_id: [
            license_id for line, license_id in SAMPLE_LINES.items() if line in row.text
        ]
        for row in sample_rows(sample)
    }


def test_edge_case_rows_and_notice_at_end_of_long_sentence(spark, no_docs):
    licensed = Doc(None, "under " * 50_000 + "released under the MIT license")
    docs = documents(spark, [*odd_rows(), licensed, licensed])
    expected = [(row.doc_id, "none") for row in odd_rows()] + [(None, "permissive")] * 2
    assert to_multiset(scan_licenses(docs).select("doc_id", "usage")) == to_multiset(
        expected
    )
    assert (
        collect_retained_docs(filter_by_license_usage(docs, ["permissive"]), docs)
        == [licensed] * 2
    )
    assert scan_licenses(no_docs).collect() == []
