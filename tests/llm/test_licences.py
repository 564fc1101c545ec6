"""Test licence detection on hand-labelled notices. Copyright holders and years are fictitious."""

import re

import pytest

from skyledger.llm import queries
from skyledger.llm.licences import scan_licences
from tests.llm.corpus import (
    make_docs_df,
    write_data_dir,
    in_order,
    make_edge_case_rows,
    get_executed_plan,
    prose,
    read_rows,
)

MIT = """/* Copyright (c) 2020 Example, Inc. All rights reserved.
 *
 * Permission is hereby granted, free of charge, to any person
 * obtaining a copy of this software, to deal in it without restriction:
 *
 * The above copyright notice and this permission notice shall be
 * included in all copies. THE SOFTWARE IS PROVIDED "AS IS". */"""
BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted if:\n"
SOURCE_CLAUSE = (
    "1. Redistributions of source code must retain the above copyright notice.\n"
)
BINARY_CLAUSE = (
    "2. Redistributions in binary form must reproduce the above\n   copyright notice.\n"
)
NON_ENDORSEMENT_CLAUSE = "3. No name may be used to endorse or promote products derived from this software.\n"
GPL = """# You can redistribute it and/or modify it under the terms of the GNU General Public
# License as published by the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version."""

LICENCE_CASES = [
    (MIT, ["MIT"], "permissive"),
    (
        BSD + SOURCE_CLAUSE + BINARY_CLAUSE + NON_ENDORSEMENT_CLAUSE,
        ["BSD-3-Clause"],
        "permissive",
    ),
    (BSD + SOURCE_CLAUSE + BINARY_CLAUSE, ["BSD-2-Clause"], "permissive"),
    (BSD + BINARY_CLAUSE + SOURCE_CLAUSE, ["Unknown"], "unknown"),
    (
        BSD + SOURCE_CLAUSE + "You must also send us cake. " + BINARY_CLAUSE,
        ["Unknown"],
        "unknown",
    ),
    (GPL, ["GPL-2.0-or-later"], "copyleft"),
    (
        "This work is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0"],
        "copyleft",
    ),
    (
        "Distributed under the GNU Lesser General Public License v2.1",
        ["LGPL-2.1"],
        "weak-copyleft",
    ),
    ("Released under GPLv3", ["GPL-3.0"], "copyleft"),
    ("SPDX-License-Identifier: Apache-2.0", ["Apache-2.0"], "permissive"),
    (
        "It is subject to the terms of the Mozilla Public\nLicense, v. 2.0. See there.",
        ["MPL-2.0"],
        "weak-copyleft",
    ),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"], "restricted"),
    (
        "Licensed under a Creative Commons Attribution-ShareAlike 3.0 License",
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    ("LICENSED!! UNDER!! THE!! APACHE!! LICENSE!!", ["Apache"], "permissive"),
    ("Licensed under the Teapot Licence.", ["Unknown"], "unknown"),
    (
        "Released under the MIT License.\nAll rights reserved.",
        ["MIT", "All-Rights-Reserved"],
        "proprietary",
    ),
    (
        "Released under the MIT License. Released under the MIT License.",
        ["MIT"],
        "permissive",
    ),
    ("Tous droits réservés.", ["All-Rights-Reserved"], "proprietary"),
    (
        "This text is released into the public domain.",
        ["Public-Domain"],
        "public-domain",
    ),
    ("This is not licensed under the MIT License.", [], "none"),
    ("Copyright 1999 Example. A driving license is under review at MIT.", [], "none"),
    (
        "The book was published by MIT Press, and a helicopter was provided by Apache pilots.",
        [],
        "none",
    ),
    (f"{prose(1, 30_000)}\nReleased under the MIT License", ["MIT"], "permissive"),
]


@pytest.fixture(scope="module")
def scanned(spark):
    docs = make_docs_df(
        spark, [(doc_id, text) for doc_id, (text, *_) in enumerate(LICENCE_CASES)]
    )
    return {row.doc_id: row for row in scan_licences(docs).collect()}


@pytest.mark.parametrize("number", range(len(LICENCE_CASES)))
def test_detects_licences_and_category(scanned, number):
    assert (scanned[number].licences, scanned[number].category) == LICENCE_CASES[
        number
    ][1:]


def test_known_sentences_are_listed_in_order(scanned):
    assert scanned[0].sentences == [
        "copyright",
        "rights-reserved",
        "mit-permission",
        "mit-notice",
        "no-warranty",
    ]


def test_edge_case_rows_have_no_licence(spark):
    expected = [(doc_id, [], [], "none") for doc_id, _ in make_edge_case_rows()]
    assert in_order(
        scan_licences(make_docs_df(spark, make_edge_case_rows()))
    ) == in_order(expected)


def test_query_finds_all_notices_without_python_udfs_or_shuffles(spark, data_dir):
    notices = {
        "MIT": "released under the mit license",
        "Apache-2.0": "licensed under the apache license version 2 0",
        "GPL-3.0": "licensed under the gnu general public license version 3",
        "CC-BY-NC-4.0": "licensed under cc by nc 4 0",
        "All-Rights-Reserved": "all rights reserved",
    }
    scan_df = queries.licence_scan(spark, data_dir)
    assert not re.search("Python|Pandas|Arrow|Exchange", get_executed_plan(scan_df))
    actual = {
        (row.doc_id, name)
        for row in scan_df.collect()
        for name in row.licences.split(" AND ")
        if name in notices
    }
    normalised = [
        (doc_id, re.sub(r"\W+", " ", text.lower()))
        for doc_id, text in read_rows(data_dir)
    ]
    assert (
        actual
        == {
            (doc_id, name)
            for doc_id, text in normalised
            for name, notice in notices.items()
            if notice in text
        }
        != set()
    )


def test_empty_table_returns_no_rows(spark, tmp_path):
    assert queries.licence_scan(spark, write_data_dir(tmp_path, [])).collect() == []
