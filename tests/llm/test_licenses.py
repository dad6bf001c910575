"""Tests for license detection. The copyright holders in these notices are fictional."""

import re

from roofmatch.llm import queries
from roofmatch.llm.license_rules import RULES, SENTENCE_PATTERNS, LicenseRule
from roofmatch.llm.licenses import scan_licenses
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_docs_df,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_same_rows, get_executed_plan

LICENSE_BY_LINE = {
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "all-rights-reserved",
}
BSD_CLAUSES = [
    "Copyright (c) 2020 Nobody.\n * All rights reserved.\n *",
    "Redistribution and use in source and binary forms, with or without\n * modification, are"
    " permitted provided that the following conditions are met:\n *",
    "1. Redistributions of source code must retain the above copyright notice.",
    "2. Redistributions in binary form must reproduce the above\n *    copyright notice.",
    "3. Neither the name of Nobody nor the names of its contributors may be used to endorse or"
    " promote products derived from this software without specific prior written permission.",
]
MIT = [
    "Permission is hereby granted, free of charge, to any person obtaining a copy of it.",
    "The above copyright notice and this permission notice shall be included in all copies.",
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.',
]
LICENSES_BY_NOTICE = {
    **{line: [name] for line, name in LICENSE_BY_LINE.items()},
    "\n * ".join(BSD_CLAUSES): ["BSD-3-Clause"],
    "\n * ".join(BSD_CLAUSES[:4]): ["BSD-2-Clause"],
    "\n * ".join(reversed(BSD_CLAUSES[1:])): [],
    " ".join(MIT): ["MIT"],
    " ".join(MIT[::2]): ["MIT-0"],
    f"{MIT[0]} It shall be used for good. {MIT[1]}": [],
    "# under the terms of the GNU General Public License as published by\n"
    "# the Free Software Foundation; either version 2 of the License": ["GPL-2.0"],
    "// SPDX-License-Identifier: LGPL-2.1-only": ["LGPL-2.1"],
    "LICENCED UNDER THE AGPLv3": ["AGPL-3.0"],
    "Subject to the terms of the Mozilla Public License, v. 2.0.": ["MPL-2.0"],
    "Under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 licence": [
        "CC-BY-NC-SA"
    ],
    "Released under the MIT license or the GPL version 2.": ["GPL-2.0", "MIT"],
    "This is not licensed under the GPL. It is released into the public domain.": [
        "public-domain"
    ],
    "She studied at MIT, and has a driving licence. All rights and wrongs are reserved.": [],
    f"{generate_text(0, 150_000)}\nReleased under the MIT License.": ["MIT"],
}


def test_query_detects_licenses_without_shuffle_or_python_udf(
    spark, sample_dir, capsys
):
    scanned = queries.license_scan(spark, sample_dir)
    expected = [
        (doc_id, sorted(name for line, name in LICENSE_BY_LINE.items() if line in text))
        for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text")
    ]
    assert any(names for _, names in expected)
    assert_same_rows(scanned.selectExpr("doc_id", "sort_array(licenses)"), expected)
    assert not re.search("Exchange|Python|Arrow", get_executed_plan(scanned, capsys))


def test_rules_match_sentences_in_order(spark):
    scanned = (
        scan_licenses(create_docs_df(spark, enumerate(LICENSES_BY_NOTICE)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.licenses for row in scanned] == list(LICENSES_BY_NOTICE.values())
    assert (scanned[0].license, scanned[0].category) == (
        "CC-BY-NC-4.0",
        "non-commercial",
    )


def test_custom_rule_can_allow_intervening_sentences(spark):
    docs = create_docs_df(
        spark, [(1, f"Hello. {MIT[0]} For good. Not evil. {MIT[1]} Bye.")]
    )
    scanned = scan_licenses(
        docs, [LicenseRule("JSON", "proprietary", "MIT_GRANT _ MIT_NOTICE")]
    )
    expected = [(["MIT_GRANT", "_", "MIT_NOTICE"], "JSON")]
    assert_same_rows(scanned.select("sentence_ids", "license"), expected)


def test_rules_reference_only_known_sentence_patterns():
    assert {
        name for rule in RULES for name in re.findall(r"\w+", rule.sequence)
    } < SENTENCE_PATTERNS.keys()


def test_detects_no_license_in_edge_cases_or_empty_input(spark):
    scanned = scan_licenses(
        create_docs_df(spark, EDGE_CASE_ROWS, "sequence", "found", "license", "rule")
    )
    results = scanned.select(
        "doc_id", "found", "sentence_ids", "licenses", "license", "category"
    )
    assert_same_rows(
        results, [(doc_id, "clash", [], [], None, None) for doc_id, _ in EDGE_CASE_ROWS]
    )
    assert scan_licenses(create_docs_df(spark, [])).collect() == []
