"""Test license detection by sentence pattern matching. The test documents are synthetic."""

import re

import pytest

from tests.helpers import get_physical_plan, collect_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    passthrough_columns_unchanged,
    with_passthrough_columns,
    create_docs_df,
)
from voicetally.llm import queries
from voicetally.llm.license_rules import RULES, SENTENCE_PATTERNS
from voicetally.llm.licenses import scan_licenses

BSD = """/* Copyright (c) 2001 Example Inc. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright
 *    notice, this list of conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright
 *    notice, this list of conditions and the following disclaimer.
"""
BSD_ADVERTISING_CLAUSE = """ * 3. All advertising materials mentioning features or use of this software
 *    must display the following acknowledgement.
"""
BSD_ENDORSEMENT_CLAUSE = """ * Neither the name of Example Inc. nor the names of its contributors may be used
 * to endorse or promote products derived from this software without prior written permission.
"""
MIT_GRANT = """# Permission is hereby granted, free of charge, to any person obtaining a
# copy of this software, to deal in the Software without restriction.
"""
MIT_NOTICE = """# The above copyright notice and this permission notice shall be included in
# all copies or substantial portions of the Software.
"""
WARRANTY_DISCLAIMER = (
    '# THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
)
ZLIB = """This software is provided 'as-is'. In no event will the authors be held liable.
Permission is granted to anyone to use this software for any purpose, including commercial ones."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""
GNU = """This library is free software; you can redistribute it and/or modify it under the terms of
the GNU Lesser General Public License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version."""

CASES = [
    ("Released under the MIT License.", ["MIT"], "permissive"),
    (
        "text\nLICENCED  under the\nApache Licence, Version 2.0\nmore",
        ["Apache-2.0"],
        "permissive",
    ),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"], "restricted"),
    ("Shared under CC-BY.", ["CC-BY"], "permissive"),
    (
        "Available under a Creative Commons Attribution-ShareAlike 3.0 License.",
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    ("Available under cc-by-nc-4.0", ["CC-BY-NC-4.0"], "restricted"),
    ("Some text. released under bsd-3-clause", ["BSD-3-Clause"], "permissive"),
    ("Subject to the terms and conditions of\nthe mpl 2.0.", ["MPL-2.0"], "copyleft"),
    ("Governed by our house rules or mit.", ["MIT"], "permissive"),
    ("Released under Zlib. Offered under BSL-1.0.", ["Zlib", "BSL-1.0"], "permissive"),
    (MIT_GRANT + "The software is provided as is.", ["MIT-0"], "permissive"),
    ("under " * 100_000, [], "none"),
    ("License: GPLv3+", ["GPL-3.0-or-later"], "copyleft"),
    (
        "Distributed under the GNU Affero General Public License v3.",
        ["AGPL-3.0"],
        "copyleft",
    ),
    ("// SPDX-License-Identifier: GPL-2.0-only OR MIT", ["GPL-2.0", "MIT"], "copyleft"),
    (
        "Subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    ("Published under CC0 1.0.", ["CC0-1.0"], "public_domain"),
    (
        "This text is in the public domain.",
        ["LicenseRef-Public-Domain"],
        "public_domain",
    ),
    (
        "© 2020 Someone. All rights reserved.",
        ["LicenseRef-All-Rights-Reserved"],
        "proprietary",
    ),
    (GNU, ["LGPL-2.1-or-later"], "copyleft"),
    (BSD, ["BSD-2-Clause"], "permissive"),
    (BSD + BSD_ENDORSEMENT_CLAUSE, ["BSD-3-Clause"], "permissive"),
    (
        BSD + BSD_ADVERTISING_CLAUSE + BSD_ENDORSEMENT_CLAUSE,
        ["BSD-4-Clause"],
        "permissive",
    ),
    (MIT_GRANT + MIT_NOTICE + WARRANTY_DISCLAIMER, ["MIT"], "permissive"),
    (MIT_GRANT + WARRANTY_DISCLAIMER, ["MIT-0"], "permissive"),
    (ZLIB, ["Zlib"], "permissive"),
    (ISC, ["ISC"], "permissive"),
    (MIT_NOTICE + MIT_GRANT, [], "unknown"),
    (
        "Licensed under ISC. Licensed under the GPL. Licensed under ISC.",
        ["ISC", "GPL"],
        "copyleft",
    ),
    ("This is not licensed under the MIT License.", [], "unknown"),
    ("Licensed under the Example Company License.", [], "unknown"),
    ("She studied at MIT and reserved a table. Wir gehen mit dem Hund.", [], "none"),
    ("filler. " * 100_000 + "Released under the MIT License.", ["MIT"], "permissive"),
    *((text, [], "none") for text in EDGE_CASE_TEXTS),
]


@pytest.fixture(scope="module")
def scanned(spark) -> list[dict]:
    docs_df = with_passthrough_columns(
        create_docs_df(spark, [case[0] for case in CASES]), "licenses"
    )
    return collect_rows(scan_licenses(docs_df.union(docs_df)))


@pytest.mark.parametrize("number", range(len(CASES)))
def test_detects_licenses_and_category(scanned, number):
    actual = [
        (r["licenses"], r["license_category"]) for r in scanned if r["doc_id"] == number
    ]
    assert actual == [CASES[number][1:]] * 2


def test_other_columns_pass_through(scanned):
    assert passthrough_columns_unchanged(scanned)


def test_rules_reference_exactly_the_defined_sentence_patterns():
    assert {
        name.rstrip("?") for rule in RULES for name in rule.sentences.split()
    } == set(SENTENCE_PATTERNS)


def test_detects_licenses_in_exactly_the_sample_documents_with_notices(
    spark, corpus, documents
):
    licenses_df = queries.document_licenses(spark, corpus)
    expected_ids = {
        d["doc_id"]
        for d in documents
        if re.search("(?i)license|rights reserved", d["text"])
    }
    assert (
        {row["doc_id"] for row in collect_rows(licenses_df) if row["licenses"]}
        == expected_ids
        != set()
    )
    assert not re.search("Python|Exchange", get_physical_plan(licenses_df))
