"""Tests for licence detection. Notices quote real licences with fictitious holders and years."""

from __future__ import annotations

import textwrap

from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_from_texts,
    generate_text,
    make_documents_from_rows,
)
from tests.support import read_rows
from viewcast.llm import licence_scan
from viewcast.llm.licence_rules import CATEGORIES, RULES, SENTENCE_PATTERNS
from viewcast.llm.licence_scan import scan_licences
from viewcast.llm.queries import licence_report

COPYRIGHT_NOTICE = "Copyright (c) 2019 Nobody Example. All rights reserved."
BSD = [
    "Redistribution and use in source and binary forms, with or without modification, are"
    " permitted provided that the following conditions are met:",
    "1. Redistributions of source code must retain the above copyright notice.",
    "2. Redistributions in binary form must reproduce the above copyright notice.",
    "3. Neither the name of Example Inc. nor the names of its contributors may be used to endorse"
    " or promote products derived from this software without specific prior written permission.",
]
MIT = [
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    ' and associated documentation files (the "Software"), to deal in the Software.',
    "The above copyright notice and this permission notice shall be included in all copies.",
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.',
]
GNU = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the"
    " GNU {}General Public License as published by the Free Software Foundation, either version {}"
    " of the License, or (at your option) any later version."
)
CASES = {
    " ".join([COPYRIGHT_NOTICE, *BSD]): (["BSD-3-Clause"], "permissive"),
    " ".join([COPYRIGHT_NOTICE, *BSD[:3]]): (["BSD-2-Clause"], "permissive"),
    " ".join([BSD[0], BSD[2], BSD[1]]): ([], "unknown"),
    " ".join([*BSD[:2], generate_text(10, 0), BSD[2]]): ([], "unknown"),
    " ".join(MIT): (["MIT"], "permissive"),
    " ".join(MIT[::2]): (["MIT-0"], "permissive"),
    GNU.format("", "3"): (["GPL-3.0-or-later"], "copyleft"),
    GNU.format("Lesser ", "2.1"): (["LGPL-2.1-or-later"], "weak_copyleft"),
    GNU.format("Affero ", "3"): (["AGPL-3.0-or-later"], "copyleft"),
    "Released under the GPLv2.": (["GPL-2.0"], "copyleft"),
    "Distributed under the GPL.": (["GPL"], "copyleft"),
    "SPDX-License-Identifier: MIT OR Apache-2.0.": (
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    "Released under the MIT License or under the GPLv2.": (
        ["GPL-2.0", "MIT"],
        "copyleft",
    ),
    "LICENCED UNDER THE APACHE LICENCE, VERSION 2.0!!": (["Apache-2.0"], "permissive"),
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": (
        ["MPL-2.0"],
        "weak_copyleft",
    ),
    "Licensed under CC BY 4.0.": (["CC-BY"], "permissive"),
    "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike licence.": (
        ["CC-BY-NC-SA"],
        "non_commercial",
    ),
    "Released under the MIT License. Licensed under CC BY-NC 4.0.": (
        ["CC-BY-NC", "MIT"],
        "non_commercial",
    ),
    "This is free and unencumbered software released into the public domain.": (
        ["Unlicense"],
        "public_domain",
    ),
    COPYRIGHT_NOTICE: (["All-Rights-Reserved"], "proprietary"),
    f"{COPYRIGHT_NOTICE} {generate_text(10, 0)} Released under the MIT License.": (
        ["All-Rights-Reserved", "MIT"],
        "proprietary",
    ),
    "This file is not licensed under the MIT License.": ([], "unknown"),
    "Licensed under the Example Community Terms.": ([], "unknown"),
    "They studied at MIT and lost a driving licence under the bridge.": ([], "none"),
}


def collect_licences(spark, texts: list[str | None]) -> list[tuple]:
    rows = collect_by_id(scan_licences(make_documents_from_texts(spark, texts)))
    return [(rows[n].licences, rows[n].licence_category) for n in range(len(texts))]


def test_rules_reference_only_known_sentences_and_categories():
    assert {name for rule in RULES[1:] for name in rule.sentences} <= {
        *SENTENCE_PATTERNS,
        "GRANTED",
    }
    assert {rule.category for rule in RULES if rule.licence} == set(CATEGORIES)


def test_detects_licences_from_sentence_sequences(spark):
    assert dict(zip(CASES, collect_licences(spark, list(CASES)))) == CASES


def test_ignores_line_wrapping_comment_markers_and_surrounding_text(spark):
    comments = [textwrap.indent(textwrap.fill(text, 38), " * ") for text in CASES]
    texts = [
        f"{generate_text(50, 1)}\n/*\n{comment}\n */\n{generate_text(50, 2)}"
        for comment in comments
    ]
    assert dict(zip(CASES, collect_licences(spark, texts))) == CASES


def test_keyword_prefilter_does_not_change_results(spark, monkeypatch):
    verbs = "licensed released distributed available published provided shared".split()
    grants = [f"{verb} under" for verb in [*verbs, "modify it"]]
    grants += [
        "governed by",
        "subject to the terms of",
        "license identifier",
        "license",
    ]
    texts = [
        *(f"{grant} the GPL v3." for grant in grants),
        "All advertising materials mentioning features or use of this software must say so.",
        "Altered source versions must be plainly marked as such.",
        "Released under the GPLv2. You may use, at your option, any later version.",
        f'{MIT[0]} The software is provided "as is".',
        f"{MIT[0]} Terms. {MIT[1]}",
        " ".join(BSD),
    ]
    with_prefilter = collect_by_id(
        scan_licences(make_documents_from_texts(spark, texts))
    )
    assert [with_prefilter[n].licences for n in range(len(grants))] == [
        ["GPL-3.0"]
    ] * len(grants)
    monkeypatch.setattr(licence_scan, "CUES", ("",))
    assert with_prefilter == collect_by_id(
        scan_licences(make_documents_from_texts(spark, texts))
    )


def test_sentence_identifiers_are_listed_in_order(spark):
    (row,) = scan_licences(
        make_documents_from_texts(spark, [" ".join([COPYRIGHT_NOTICE, *MIT])])
    ).collect()
    assert row.licence_sentences == [
        "COPYRIGHT",
        "ALL_RIGHTS",
        "MIT_GRANT",
        "MIT_NOTICE",
        "AS_IS",
    ]


def test_handles_edge_case_and_long_texts(spark):
    notice = "Released under the MIT License. "
    long_texts = [
        f"{generate_text(400_000, 0)} {notice}",
        notice * 20_000,
        "a" * 500_000 + ". under",
    ]
    no_licence = ([], "none")
    mit = (["MIT"], "permissive")
    assert collect_licences(spark, EDGE_CASE_TEXTS + long_texts) == [
        *[no_licence] * len(EDGE_CASE_TEXTS),
        mit,
        mit,
        no_licence,
    ]


def test_licence_name_matches_only_near_grant_regardless_of_grant_count(spark):
    grants = "licensed under the " * 100_000
    licence_name = "MIT License"
    texts = [grants + licence_name, grants + "rain " * 50 + licence_name]
    assert collect_licences(spark, texts) == [(["MIT"], "permissive"), ([], "unknown")]


def test_handles_duplicate_rows_null_ids_extra_columns_and_empty_input(spark):
    documents = make_documents_from_rows(
        spark, [(1, COPYRIGHT_NOTICE), (1, COPYRIGHT_NOTICE), (None, COPYRIGHT_NOTICE)]
    )
    result = scan_licences(support.with_conflicting_columns(documents))
    support.assert_columns_preserved(result, "licences")
    assert [row.licence_category for row in result.collect()] == ["proprietary"] * 3
    assert scan_licences(make_documents_from_texts(spark, [])).collect() == []


def test_query_is_native_and_detects_all_licence_notices(spark, medium_dir):
    notices = {
        "All-Rights-Reserved": "all rights reserved",
        "Apache-2.0": "licensed under the apache license, version 2.0",
        "CC-BY-NC": "licensed under cc by-nc",
        "GPL-3.0": "licensed under the gnu general public license, version 3",
        "MIT": "released under the mit license",
    }
    result = licence_report(spark, medium_dir)
    support.assert_native_plan(result)
    rows = collect_by_id(result)
    for document in read_rows(medium_dir, "documents"):
        expected = [
            name
            for name, notice in notices.items()
            if notice in document["text"].lower()
        ]
        assert rows[document["doc_id"]].licences == ",".join(expected)
