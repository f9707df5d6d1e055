"""Tests that licence notices are detected regardless of line wrapping, and that mentions do not count as grants."""

import pytest

from tallymark.llm import license_rules as known
from tallymark.llm.licenses import scan_licenses
from tests.llm.corpora import (
    assert_colliding_columns_unchanged,
    documents,
    generate_text,
    with_colliding_columns,
)
from tests.support import collect_tuples, get_physical_plan, table

# The copyright holders in these notices are fictitious.
BSD_2 = """/* Copyright (c) 2020 Example Inc. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright
 *    notice, this list of conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright notice.
"""
ENDORSEMENT = " * 3. No name may be used to endorse or promote products\n *    derived from this software.\n"
MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software. "
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in all copies. "
GNU = """# This library is free software; you can redistribute it under the terms of the GNU
# Lesser General Public License as published by the Free Software Foundation; either
# version 2.1 of the License, or (at your option) any later version."""

CASES = [
    (BSD_2, ["BSD-2-Clause"], "permissive"),
    (BSD_2 + ENDORSEMENT, ["BSD-3-Clause"], "permissive"),
    (ENDORSEMENT + BSD_2, ["BSD-2-Clause"], "permissive"),
    (MIT_GRANT + MIT_NOTICE, ["MIT"], "permissive"),
    (MIT_NOTICE + MIT_GRANT, [], "unknown"),
    (
        MIT_GRANT + 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.',
        ["MIT-0"],
        "permissive",
    ),
    (GNU, ["LGPL-2.1-or-later"], "copyleft"),
    (
        "This work is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0-only"],
        "copyleft",
    ),
    ("Released under GPLv2 or later", ["GPL-2.0-or-later"], "copyleft"),
    ("// SPDX-License-Identifier: BSD-3-Clause", ["BSD-3-Clause"], "permissive"),
    (
        "// SPDX-License-Identifier: MIT OR Apache-2.0",
        ["MIT", "Apache-2.0"],
        "permissive",
    ),
    (
        "It is subject to the terms of the Mozilla Public License, v. 2.0. Enjoy.",
        ["MPL-2.0"],
        "copyleft",
    ),
    (
        "Some text\nLicensed under CC BY-NC 4.0.\nMore text",
        ["CC-BY-NC-4.0"],
        "non_commercial",
    ),
    (
        "Available under a Creative Commons Attribution-ShareAlike 3.0 licence",
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    (
        "RELEASED UNDER THE MIT LICENCE. Released under the MIT License.",
        ["MIT"],
        "permissive",
    ),
    ("© 2024 Example. All rights reserved.", ["All-Rights-Reserved"], "proprietary"),
    (
        "Licensed under CC BY 4.0. Photos: all rights reserved.",
        ["CC-BY-4.0", "All-Rights-Reserved"],
        "proprietary",
    ),
    (
        f"{generate_text(80_000, 1)}\nLicensed under the Apache License, Version 2.0.",
        ["Apache-2.0"],
        "permissive",
    ),
    (
        "Copyright 2020 Acme. All rights\nreserved.",
        ["All-Rights-Reserved"],
        "proprietary",
    ),
    ("This code is placed in the public\ndomain.", ["Public-Domain"], "public_domain"),
    (
        "# Offered\r\n# under Creative\r\n# Commons  Attribution 4.0",
        ["CC-BY-4.0"],
        "permissive",
    ),
    ("Provided under Apache 2.0.", ["Apache-2.0"], "permissive"),
    ("Subject to the terms of MPL 2.0.", ["MPL-2.0"], "copyleft"),
    (
        "Use is governed by BSD. The rest is covered by ISC.",
        ["BSD", "ISC"],
        "permissive",
    ),
    ("This code is not covered by Apache 2.0.", [], "unknown"),
    ("The seats reserved under the roof are not covered by the ticket.", [], "none"),
    ("This code is not licensed under the MIT License.", [], "unknown"),
    ("She wrote an essay on the GNU General Public License.", [], "unknown"),
    ("Er kam mit dem Apache-Hubschrauber.", [], "none"),
    ("", [], "none"),
    (None, [], "none"),
]


@pytest.fixture(scope="module")
def scanned(spark):
    docs_df = documents(spark, [(doc_id, case[0]) for doc_id, case in enumerate(CASES)])
    return {row["doc_id"]: row for row in scan_licenses(docs_df).toArrow().to_pylist()}


@pytest.mark.parametrize("number", range(len(CASES)))
def test_detects_license_and_kind(scanned, number):
    assert (scanned[number]["licenses"], scanned[number]["license_kind"]) == CASES[
        number
    ][1:]


def test_sentences_are_listed_in_order(scanned):
    assert scanned[0]["license_sentences"] == [
        "copyright",
        "rights_reserved",
        "bsd_grant",
        "bsd_source",
        "bsd_binary",
    ]


def test_detects_every_clause_and_legal_term_across_line_breaks(spark):
    clause_texts = known.CLAUSES | {
        "copyright": "copyright 2020",
        "rights_reserved": "all rights reserved",
        "isc_grant": "permission to use copy modify and distribute this software for any purpose with or without",
        "gnu_details": "see the gnu general public license for more details",
        "public_domain": "is in the public domain",
        "as_is": "provided as is",
        "no_liability": "in no event shall",
    }
    cases = [
        *clause_texts.items(),
        ("as_is", "distributed as is"),
        *(("unknown", term) for term in known.LEGAL_TERMS),
    ]
    docs_df = documents(
        spark,
        [
            (doc_id, text.replace(" ", "\n * "))
            for doc_id, (_, text) in enumerate(cases)
        ],
    )
    actual = sorted(
        collect_tuples(scan_licenses(docs_df).select("doc_id", "license_sentences"))
    )
    assert actual == [(doc_id, [name]) for doc_id, (name, _) in enumerate(cases)]


def test_preserves_duplicate_rows_and_extra_columns_without_python_udf_or_shuffle(
    spark,
):
    docs_df = table(
        spark, [(None, "All rights reserved.")] * 2, "doc_id long, text string"
    )
    result_df = scan_licenses(
        with_colliding_columns(docs_df, "sentences", "lowered", "licenses")
    )
    assert (
        collect_tuples(result_df.select("doc_id", "licenses"))
        == [(None, ["All-Rights-Reserved"])] * 2
    )
    assert_colliding_columns_unchanged(result_df, "sentences", "lowered")
    assert not any(
        operator in get_physical_plan(result_df) for operator in ("Python", "Exchange")
    )


def test_handles_empty_table(spark):
    assert collect_tuples(scan_licenses(documents(spark, []))) == []
