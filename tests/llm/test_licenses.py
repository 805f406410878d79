"""Tests for license detection, using notices with fictional authors and synthetic text."""

from skyledger.llm.licenses import scan_licenses
from skyledger.llm.queries import document_licenses
from tests.comparison import assert_same_rows
from tests.llm.texts import (
    assert_native,
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)

BSD_GRANT = """ * Copyright (c) 2020 Nobody. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE = (
    " * 1. Redistributions of source code must retain the above copyright notice.\n"
)
BSD_BINARY = " * 2. Redistributions in binary form must\n *    reproduce the above copyright notice.\n"
BSD_NO_ENDORSEMENT = " * 3. The name Nobody may not be used to endorse or promote products derived from this software.\n"
MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software:\n\n"
MIT_CONDITION = "The above copyright notice and this permission notice shall be included in all\ncopies of it. "
AS_IS = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
RESERVED = "// Copyright 2020 Nobody. All rights reserved.\n// "
APACHE = 'Licensed under the Apache License, Version 2.0 (the "License");\n// '
ZLIB = """This software is provided 'as-is', without any express or implied warranty.
Permission is granted to anyone to use this software for any purpose, including commercial applications:
1. The origin of this software must not be misrepresented.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original.
"""

CASES = {
    BSD_GRANT
    + BSD_SOURCE
    + BSD_BINARY
    + BSD_NO_ENDORSEMENT
    + AS_IS: (["BSD-3-Clause"], "permissive"),
    BSD_GRANT + BSD_SOURCE + BSD_BINARY + AS_IS: (["BSD-2-Clause"], "permissive"),
    BSD_GRANT
    + BSD_BINARY
    + BSD_SOURCE: (["All-Rights-Reserved", "Unknown"], "reserved"),
    MIT_GRANT + "Some other remark. " + MIT_CONDITION + AS_IS: (["MIT"], "permissive"),
    MIT_GRANT + AS_IS: (["MIT-0"], "permissive"),
    MIT_CONDITION + MIT_GRANT: (["Unknown"], "unknown"),
    "// SPDX-License-Identifier: LGPL-2.1-or-later": (["LGPL-2.1"], "copyleft"),
    "// SPDX-License-Identifier: MIT AND GPL-3.0-only": (
        ["MIT", "GPL-3.0"],
        "copyleft",
    ),
    "/* SPDX-License-Identifier: (GPL-2.0+ WITH Made-Up-1.0 OR MIT-0) AND Zlib */": (
        ["GPL-2.0", "MIT-0", "Zlib"],
        "copyleft",
    ),
    " or isc\n# SPDX-License-Identifier: Unlicense\nif ready and gpl: pass": (
        ["Unlicense"],
        "public_domain",
    ),
    "SPDX-License-Identifier: MIT OR LicenseRef-Made-Up": (
        ["MIT", "Unknown"],
        "unknown",
    ),
    f"{RESERVED}{APACHE}you may not use this file except in compliance with it.": (
        ["Apache-2.0"],
        "permissive",
    ),
    f"{RESERVED}Use of this source code is governed by a BSD-style\n// license.": (
        ["BSD"],
        "permissive",
    ),
    ZLIB: (["Zlib"], "permissive"),
    "Distributed under the Boost Software License, Version 1.0.": (
        ["BSL-1.0"],
        "permissive",
    ),
    "It is made available under the terms of the Eclipse Public License 2.0.": (
        ["EPL"],
        "copyleft",
    ),
    "Licensed under the EUPL. Its maps are available under the Open Database License.": (
        ["EUPL", "ODbL"],
        "copyleft",
    ),
    "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "You can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n"
    "# the Free Software Foundation; either version 2 of the License.": (
        ["GPL-2.0"],
        "copyleft",
    ),
    "RELEASED UNDER THE MIT LICENCE! Licensed under GPLv3. Licensed under MIT.": (
        ["MIT", "GPL-3.0"],
        "copyleft",
    ),
    "Text is available under the Creative Commons Attribution-ShareAlike License": (
        ["CC-BY-SA"],
        "copyleft",
    ),
    "Licensed under CC BY-NC-ND 4.0. Licensed under CC BY 4.0.": (
        ["CC-BY-NC-ND", "CC-BY"],
        "noncommercial",
    ),
    "Licensed under the Made-Up License.": (["Unknown"], "unknown"),
    f"{generate_text(1, 30_000)}\nLicensed under the Apache License, Version 2.0": (
        ["Apache-2.0"],
        "permissive",
    ),
    "This is not licensed under the GPL. We read about the MIT License. A book published by MIT.": (
        [],
        "none",
    ),
}


def test_identifies_licenses_from_ordered_sentences(spark):
    docs = with_clashing_columns(
        documents(spark, [*enumerate(CASES), *make_edge_case_rows()])
    )
    scanned = scan_licenses(docs)
    assert scanned.columns == [
        *docs.columns,
        "license_sentences",
        "licenses",
        "license_category",
    ]
    actual = [(row.licenses, row.license_category) for row in scanned.collect()]
    assert actual == [*CASES.values(), *[([], "none")] * len(make_edge_case_rows())]


def test_document_licenses_matches_substring_search(spark, recorded_dir):
    notices = {
        "licensed under cc by-nc 4.0": "CC-BY-NC",
        "licensed under the gnu general public license, version 3": "GPL-3.0",
        "licensed under the apache license, version 2.0": "Apache-2.0",
        "released under the mit license": "MIT",
        "all rights reserved": "All-Rights-Reserved",
    }
    rows = spark.read.parquet(f"{recorded_dir}/documents.parquet").collect()
    expected = [
        (
            row.doc_id,
            ",".join(
                notices[phrase] for phrase in notices if phrase in row.text.lower()
            ),
        )
        for row in rows
    ]
    result = document_licenses(spark, recorded_dir)
    assert_native(result)
    assert_same_rows(result.select("doc_id", "licenses"), expected)


def test_empty_input(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
