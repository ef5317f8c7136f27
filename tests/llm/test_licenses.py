"""Test license detection on hand-labeled notices. All copyright holders are fictional."""

import re

from tests.llm.corpus import documents_from_texts
from tests.support import physical_plan
from tillwatch.llm.license_rules import LICENSE_KEYWORDS, RULES, SENTENCES
from tillwatch.llm.licenses import scan_licenses

BSD_LICENSE_TEXT = """/* Copyright (c) 2020 Example Works. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must
 *    reproduce the above copyright notice.
"""
ENDORSEMENT_CLAUSE = """ * 3. Neither the name of the holder nor those of its contributors may be used to
 *    endorse or promote products derived from this software.
"""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy.
The above copyright notice and this permission notice shall be included in all copies.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND."""
GPL = """# You can redistribute it and/or modify it under the terms of the GNU General Public
# License as published by the Free Software Foundation; either version 2 of the License,
# or (at your option) any later version."""

CASES = {
    BSD_LICENSE_TEXT: ("BSD-2-Clause", "permissive"),
    BSD_LICENSE_TEXT + ENDORSEMENT_CLAUSE: ("BSD-3-Clause", "permissive"),
    ENDORSEMENT_CLAUSE + BSD_LICENSE_TEXT: ("BSD-2-Clause", "permissive"),
    BSD_LICENSE_TEXT
    + "Other talk. " * 9
    + ENDORSEMENT_CLAUSE: ("BSD-2-Clause", "permissive"),
    MIT: ("MIT", "permissive"),
    "\n".join(reversed(MIT.splitlines())): ("", "unknown"),
    GPL: ("GPL-2.0-or-later", "copyleft"),
    "Licensed under the GNU General Public License, version 3.": (
        "GPL-3.0",
        "copyleft",
    ),
    "Distributed under the GPLv3": ("GPL-3.0", "copyleft"),
    "Distributed under the GPL.": ("GPL", "copyleft"),
    "SPDX-License-Identifier: LGPL-2.1-or-later": (
        "LGPL-2.1-or-later",
        "weak-copyleft",
    ),
    "Subject to the terms of the Mozilla Public License, v. 2.0.": (
        "MPL-2.0",
        "weak-copyleft",
    ),
    "no stop\nLicensed under the Apache License, Version 2.0.\nmore": (
        "Apache-2.0",
        "permissive",
    ),
    "RELEASED UNDER THE MIT LICENCE": ("MIT", "permissive"),
    "Licensed under CC BY-NC 4.0.": ("CC-BY-NC-4.0", "non-commercial"),
    "Shared under a Creative Commons Attribution-ShareAlike license.": (
        "CC-BY-SA",
        "copyleft",
    ),
    "Released under the MIT License. Released under the MIT License.": (
        "MIT",
        "permissive",
    ),
    "Under the MIT License. All rights reserved.": (
        "All-Rights-Reserved,MIT",
        "proprietary",
    ),
    "It was released into the public domain.": ("Public-Domain", "public-domain"),
    "This is not licensed under the MIT License.": ("", "unknown"),
    "They studied under the MIT faculty and lost a driving license.": ("", "unknown"),
    "word. " * 50_000 + "All rights reserved.": ("All-Rights-Reserved", "proprietary"),
}


def test_detects_license_notices(spark):
    results = scan_licenses(documents_from_texts(spark, CASES)).collect()
    assert [(",".join(row.licenses), row.license_category) for row in results] == [
        *CASES.values()
    ]
    assert results[4].license_sentences == ["MitGrant", "MitNotice", "AsIs"]


def test_rules_use_known_sentences_and_every_pattern_contains_a_keyword():
    names = {sentence.name for sentence in SENTENCES}
    assert all(
        name.removesuffix("?") in names for rule in RULES for name in rule.sentences
    )
    assert all(
        re.search("|".join(LICENSE_KEYWORDS), sentence.pattern)
        for sentence in SENTENCES
    )


def test_handles_edge_cases_without_python_udfs_or_shuffles(odd, nothing):
    scanned_df = scan_licenses(odd)
    results = scanned_df.select(
        "licenses", "license_sentences", "license_category"
    ).collect()
    assert results == [([], [], "unknown")] * odd.count()
    assert not any(node in physical_plan(scanned_df) for node in ("Python", "Exchange"))
    assert scan_licenses(nothing).collect() == []
