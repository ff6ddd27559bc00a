"""Test license detection on public license texts. The copyright holders and projects are fictional."""

import re

import pytest

from tests.llm.corpus import documents, make_edge_case_documents
from tests.support import assert_rows_equal, physical_plan, read_pandas, to_pandas
from tillwise.llm import jobs
from tillwise.llm.license_rules import ALL_RIGHTS_RESERVED, NAMED_LICENSES
from tillwise.llm.licenses import scan_licenses

BSD_GRANT = """/* Copyright (c) 2001 Example Holder. All rights reserved.
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE = " * 1. Redistributions of source code must retain the above copyright\n *    notice.\n"
BSD_BINARY = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_ADVERTISING = " * 3. All advertising materials mentioning features or use of this software must display it.\n"
BSD_ENDORSEMENT = """ * 4. Neither the name of the holder nor the names of its contributors may be used to endorse
 *    or promote products derived from this software without specific prior written permission.
"""
BSD = BSD_GRANT + BSD_SOURCE + BSD_BINARY
MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software to use it. "
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in all copies. "
GPL = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU Lesser General Public License as published by
# the Free Software Foundation, either version 2.1 of the License, or
# (at your option) any later version."""
GNU_HEADING = """GNU LESSER GENERAL PUBLIC LICENSE
Version {}

Copyright (C) 2007 Free Software Foundation, Inc.
Everyone is permitted to copy and distribute verbatim copies
of this license document, but changing it is not allowed.
"""
GNU_SAMPLE = "Copyright (C) <year>  <name of author>\n\n"
APACHE_LICENSE = """"License" shall mean the terms and conditions for use, reproduction,
and distribution as defined by Sections 1 through 9 of this document.
"""
APACHE_LICENSOR = '"Licensor" shall mean the copyright owner or entity authorized by\nthe copyright owner. '
PSF = """Copyright (c) 2001 Example Holder; All Rights Reserved.
1. This LICENSE AGREEMENT is between the Python Software Foundation ("PSF"), and the Individual.

2. Subject to the terms and conditions of this License Agreement, PSF hereby
grants Licensee a nonexclusive, royalty-free, world-wide license to reproduce it.
"""
ECLIPSE = """Eclipse Public License - v 2.0

THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC LICENSE ("AGREEMENT").
"""

CASES = [
    (BSD, ["BSD-2-Clause"], "permissive"),
    (BSD + BSD_ENDORSEMENT, ["BSD-3-Clause"], "permissive"),
    (BSD + BSD_ADVERTISING + BSD_ENDORSEMENT, ["BSD-4-Clause"], "permissive"),
    (BSD + BSD_ENDORSEMENT + BSD, ["BSD-2-Clause", "BSD-3-Clause"], "permissive"),
    (BSD_GRANT + BSD_BINARY + BSD_SOURCE, [ALL_RIGHTS_RESERVED], "proprietary"),
    (MIT_GRANT + MIT_NOTICE, ["MIT"], "permissive"),
    (MIT_GRANT + "One. Two. " + MIT_NOTICE, ["MIT"], "permissive"),
    (MIT_GRANT + "One. Two. Three. " + MIT_NOTICE, [], "none"),
    (MIT_NOTICE + MIT_GRANT, [], "none"),
    (GPL, ["LGPL-2.1-or-later"], "weak_copyleft"),
    (GNU_HEADING.format("3, 29 June 2007"), ["LGPL-3.0-only"], "weak_copyleft"),
    (
        GNU_HEADING.format("2.1, February 1999") + GNU_SAMPLE + GPL,
        ["LGPL-2.1-only"],
        "weak_copyleft",
    ),
    (
        "A talk on the GNU General Public License, version 3, June 2007. Copyright 2008 Example.",
        [],
        "none",
    ),
    (APACHE_LICENSE + APACHE_LICENSOR, ["Apache-2.0"], "permissive"),
    (APACHE_LICENSOR + APACHE_LICENSE, [], "none"),
    (PSF, ["PSF-2.0"], "permissive"),
    (ECLIPSE, ["EPL-2.0"], "weak_copyleft"),
    (
        "It is subject to the Mozilla Public License Version 1.1. All Rights Reserved.",
        ["MPL-1.1"],
        "weak_copyleft",
    ),
    (
        "This work is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0-only"],
        "copyleft",
    ),
    ("// Licence: GPLv2+", ["GPL-2.0-or-later"], "copyleft"),
    (
        "menu | home\nLICENSED UNDER THE APACHE LICENSE, VERSION 2.0\nmore",
        ["Apache-2.0"],
        "permissive",
    ),
    (
        "This file is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "weak_copyleft",
    ),
    (
        "SPDX-License-Identifier: (MIT OR Apache-2.0 OR Zlib)",
        ["Apache-2.0", "MIT", "Zlib"],
        "permissive",
    ),
    (
        "Licensed under a Creative Commons Attribution-ShareAlike 4.0 License.",
        ["CC-BY-SA-4.0"],
        "copyleft",
    ),
    (
        "Released under the MIT License.\nLicensed under CC BY-NC 4.0.",
        ["CC-BY-NC-4.0", "MIT"],
        "restricted",
    ),
    (
        "This text is dedicated to the public domain.",
        ["LicenseRef-Public-Domain"],
        "public_domain",
    ),
    (
        "Copyright 2020 Example\nAll rights reserved",
        [ALL_RIGHTS_RESERVED],
        "proprietary",
    ),
    ("This file is not licensed under the MIT License.", [], "none"),
    ("She lost her driving licence while at Example College or MIT.", [], "none"),
    (
        "Filler here. " * 20_000 + "Released under the MIT License.",
        ["MIT"],
        "permissive",
    ),
]


@pytest.fixture(scope="module")
def scanned(spark) -> dict:
    results = scan_licenses(
        documents(spark, enumerate(text for text, *_ in CASES))
    ).collect()
    return {row.doc_id: row for row in results}


@pytest.mark.parametrize("number", range(len(CASES)))
def test_license_rules_require_sentences_in_order(scanned, number):
    assert (scanned[number].licenses, scanned[number].category) == CASES[number][1:]


def test_matched_sentence_ids_are_in_document_order(scanned):
    assert scanned[0].sentence_ids == [
        "Copyright",
        "AllRightsReserved",
        "BsdGrant",
        "BsdSource",
        "BsdBinary",
    ]


def test_detects_every_named_license_by_spdx_identifier(spark):
    tags = [f"SPDX-License-Identifier: {name}" for name in NAMED_LICENSES]
    result_df = scan_licenses(documents(spark, enumerate(tags))).select(
        "doc_id", "licenses"
    )
    assert_rows_equal(
        result_df, [(doc_id, [name]) for doc_id, name in enumerate(NAMED_LICENSES)]
    )


def test_detects_short_license_names_after_every_notice_prefix(spark):
    verbs = [
        "Licensed",
        "Released",
        "Distributed",
        "Published",
        "Available",
        "Modify it",
        "Modify this document",
    ]
    prefixes = [f"{verb} under" for verb in verbs]
    prefixes += ["Subject to", "Governed by", "SPDX-License-Identifier:", "License:"]
    names = {
        "CC BY-SA 4.0 unless otherwise noted": ("CC-BY-SA-4.0", "copyleft"),
        "CC BY-NC 4.0": ("CC-BY-NC-4.0", "restricted"),
        "CC0": ("CC0-1.0", "public_domain"),
        "the GNU GPL v3": ("GPL-3.0-only", "copyleft"),
        "the MPL 2.0": ("MPL-2.0", "weak_copyleft"),
        "Apache 2.0": ("Apache-2.0", "permissive"),
        "the BSD 3-Clause": ("BSD-3-Clause", "permissive"),
    }
    cases = [
        (f"{prefix} {name}.", [spdx], category)
        for prefix in prefixes
        for name, (spdx, category) in names.items()
    ]
    cases += [
        (
            "Copyright 2020 Example. Use is governed by the MPL 2.0.",
            ["MPL-2.0"],
            "weak_copyleft",
        ),
        (
            "Released under the MIT License. Or under the GPL v3.",
            ["GPL-3.0-only", "MIT"],
            "copyleft",
        ),
        ("This text is not available under CC BY-SA 4.0.", [], "none"),
    ]
    result_df = scan_licenses(
        documents(spark, enumerate(text for text, *_ in cases))
    ).drop("sentence_ids")
    assert_rows_equal(
        result_df, [(doc_id, *case[1:]) for doc_id, case in enumerate(cases)]
    )


def test_handles_edge_case_rows_and_empty_table(spark):
    rows = [*make_edge_case_documents(), (None, "no id"), (None, "no id")]
    assert_rows_equal(
        scan_licenses(documents(spark, rows)),
        [(doc_id, [], [], "none") for doc_id, _ in rows],
    )
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_scans_generated_documents_without_python_udfs_or_shuffle(
    spark, generated_folder
):
    result_df = jobs.document_licenses(spark, generated_folder)
    assert not re.search("Python|Arrow|Pandas|Exchange", physical_plan(result_df))
    joined = to_pandas(result_df).merge(read_pandas(generated_folder, "documents"))
    assert list(joined.n_licenses > 0) == list(
        joined.text.str.contains("icensed under|Released under|rights reserved")
    )
