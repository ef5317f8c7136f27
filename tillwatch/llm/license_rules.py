"""Sentence patterns and matching rules for the license scanner."""

from typing import NamedTuple


class SentencePattern(NamedTuple):
    """A license sentence's identifier, required keyword and regular expression.

    The keyword and regex match normalised text: lowercase ASCII words and numbers, single-spaced.
    """

    name: str
    keyword: str
    pattern: str


class LicenseRule(NamedTuple):
    """A license and the ordered sentence identifiers required to match it.

    Identifiers ending in ``?`` are optional.
    """

    license: str
    category: str
    sentences: tuple[str, ...]


# Ordered from least to most restrictive for reuse.
CATEGORIES = (
    "public-domain",
    "permissive",
    "weak-copyleft",
    "copyleft",
    "no-derivatives",
    "non-commercial",
    "proprietary",
)

# Spelling variants replaced during normalisation.
SPELLING_REPLACEMENTS = {
    "licenc": "licens",
    "non commercial": "noncommercial",
    "share alike": "sharealike",
}

_GRANT_PREFIX_PATTERN = r"(?:under|subject to|governed by|license(?: identifier)?) (?:the terms of )?(?:the |an? )?"
_VERSION_PATTERN = r"(?:version |v ?)?"
_PUBLISHED_BY_PATTERN = (
    r"(?:as published by the free software foundation )?(?:either )?"
)

# GNU licenses: (abbreviation, qualifier before "general public license", versions, category).
_GNU_LICENSES = (
    ("AGPL", "affero ", ("3.0",), "copyleft"),
    ("LGPL", "(?:lesser|library) ", ("3.0", "2.1", "2.0"), "weak-copyleft"),
    ("GPL", "", ("3.0", "2.0", "1.0"), "copyleft"),
)

# Creative Commons license categories, followed by the long-form pattern for each term.
_CREATIVE_COMMONS = {
    "BY-NC-ND": "non-commercial",
    "BY-NC-SA": "non-commercial",
    "BY-NC": "non-commercial",
    "BY-ND": "no-derivatives",
    "BY-SA": "copyleft",
    "BY": "permissive",
}
_CC_TERMS = {
    "BY": "attribution",
    "NC": "noncommercial",
    "ND": "no ?deriv(?:ative)?s",
    "SA": "sharealike",
}
_CC_VERSIONS = ("4.0", "3.0", "2.5", "2.0")

# Other licenses that can be granted by name: (SPDX identifier, category, keyword, name pattern).
_NAMED_LICENSES = (
    (
        "Apache-2.0",
        "permissive",
        "apache",
        rf"apache (?:software )?(?:license )?{_VERSION_PATTERN}2",
    ),
    ("MIT", "permissive", "mit", r"mit(?= license|$)"),
    (
        "BSD-3-Clause",
        "permissive",
        "bsd",
        r"(?:bsd 3 clause|(?:3 clause|new|modified) bsd)",
    ),
    (
        "BSD-2-Clause",
        "permissive",
        "bsd",
        r"(?:bsd 2 clause|(?:2 clause|simplified) bsd)",
    ),
    ("ISC", "permissive", "isc", r"isc(?= license|$)"),
    ("Zlib", "permissive", "zlib", r"zlib(?= license|$)"),
    (
        "BSL-1.0",
        "permissive",
        "1",
        rf"(?:bsl|boost software license) {_VERSION_PATTERN}1 0",
    ),
    (
        "MPL-2.0",
        "weak-copyleft",
        "2",
        rf"(?:mpl|mozilla public license) {_VERSION_PATTERN}2",
    ),
    (
        "EPL-2.0",
        "weak-copyleft",
        "2",
        rf"(?:epl|eclipse public license) {_VERSION_PATTERN}2",
    ),
    (
        "EPL-1.0",
        "weak-copyleft",
        "1",
        rf"(?:epl|eclipse public license) {_VERSION_PATTERN}1",
    ),
    ("CC0-1.0", "public-domain", "cc0", r"(?:creative commons )?cc0"),
    ("Unlicense", "public-domain", "unlicense", r"unlicense"),
)

# Patterns for sentences in the full license texts.
_CLAUSES = (
    SentencePattern("Copyright", "copyright", r"copyright (?:c )?(?:19|20)\d\d"),
    SentencePattern("AllRightsReserved", "reserved", r"all rights reserved"),
    SentencePattern(
        "MitGrant",
        "granted",
        r"permission is hereby granted free of charge to any person",
    ),
    SentencePattern(
        "MitNotice", "notice", r"this permission notice shall be included in all copies"
    ),
    SentencePattern(
        "IscGrant",
        "granted",
        r"permission to use copy modify and (?:or )?distribute this",
    ),
    SentencePattern(
        "BsdGrant", "binary", r"redistribution and use in source and binary forms"
    ),
    SentencePattern(
        "BsdSource", "retain", r"redistributions of source code must retain the above"
    ),
    SentencePattern(
        "BsdBinary",
        "binary",
        r"redistributions in binary form must reproduce the above",
    ),
    SentencePattern(
        "BsdAdvertising",
        "advertising",
        r"all advertising materials mentioning features",
    ),
    SentencePattern(
        "BsdEndorsement",
        "endorse",
        r"be used to endorse or promote products derived from",
    ),
    SentencePattern(
        "ZlibGrant",
        "granted",
        r"permission is granted to anyone to use this software for",
    ),
    SentencePattern(
        "ZlibOrigin",
        "origin",
        r"the origin of this software must not be misrepresented",
    ),
    SentencePattern(
        "Unencumbered", "unencumbered", r"this is free and unencumbered software"
    ),
    SentencePattern(
        "PublicDomain", "domain", r"(?:released|dedicated|placed) \w+ the public domain"
    ),
    SentencePattern(
        "AnyLaterVersion", "later", r"(?:at your option any later version|\d or later)"
    ),
    SentencePattern(
        "AsIs", "provided", r"software is provided (?:by (?:\w+ ){1,12})?as is"
    ),
)

# Prefilter: only texts containing a keyword are split into sentences. Every known sentence has one.
# Keywords contain no spaces, so line wrapping can't prevent a match.
LICENSE_KEYWORDS = """
    licen copyright reserved permission redistribution advertising endorse software domain under
    subject governed later
""".split()

_BSD_CLAUSES = ("BsdGrant", "BsdSource", "BsdBinary")

_FULL_TEXT_RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        (*_BSD_CLAUSES, "BsdAdvertising", "BsdEndorsement", "AsIs?"),
    ),
    LicenseRule(
        "BSD-3-Clause", "permissive", (*_BSD_CLAUSES, "BsdEndorsement", "AsIs?")
    ),
    LicenseRule("BSD-2-Clause", "permissive", (*_BSD_CLAUSES, "AsIs?")),
    LicenseRule("MIT", "permissive", ("MitGrant", "MitNotice", "AsIs?")),
    LicenseRule("ISC", "permissive", ("IscGrant", "AsIs")),
    LicenseRule("Zlib", "permissive", ("ZlibGrant", "ZlibOrigin")),
    LicenseRule("Unlicense", "public-domain", ("Unencumbered", "PublicDomain")),
)

_FALLBACK_RULES = (
    LicenseRule("Public-Domain", "public-domain", ("PublicDomain",)),
    LicenseRule("All-Rights-Reserved", "proprietary", ("AllRightsReserved",)),
)


def _build_license_grants() -> list[tuple[str, str, str, str]]:
    """Return ``_NAMED_LICENSES`` plus equivalent entries for GNU and Creative Commons licenses."""
    grants = list(_NAMED_LICENSES)
    for abbrev, qualifier, versions, category in _GNU_LICENSES:
        name_pattern = rf"(?:gnu )?(?:{qualifier}general public license(?: {abbrev})?|{abbrev})".lower()
        for version in versions:
            version_number = version.replace(".0", r"(?! [1-9]\b)").replace(".", " ")
            pattern = f"{name_pattern} ?{_PUBLISHED_BY_PATTERN}{_VERSION_PATTERN}{version_number}"
            grants.append((f"{abbrev}-{version}", category, version[0], pattern))
        grants.append(
            (
                abbrev,
                category,
                "g",
                rf"{name_pattern}(?! (?:\w+ )?{_PUBLISHED_BY_PATTERN}{_VERSION_PATTERN}\d)",
            )
        )
    term_patterns = {
        code: f"(?:{code.lower()}|{long_form})" for code, long_form in _CC_TERMS.items()
    }
    for codes, category in _CREATIVE_COMMONS.items():
        name_pattern = " ".join(
            [
                "(?:cc|creative commons)",
                *(term_patterns[code] for code in codes.split("-")),
            ]
        )
        for version in _CC_VERSIONS:
            version_number = version.replace(".", " ")
            pattern = f"{name_pattern} (?:license )?{_VERSION_PATTERN}{version_number}"
            grants.append((f"CC-{codes}-{version}", category, version_number, pattern))
        suffix_pattern = rf"(?:{'|'.join(term_patterns.values())})\b|(?:license )?{_VERSION_PATTERN}[2-4] \d"
        grants.append(
            (f"CC-{codes}", category, "c", f"{name_pattern}(?! (?:{suffix_pattern}))")
        )
    return grants


def _build_grant_rules(name: str, category: str) -> list[LicenseRule]:
    base_rule = LicenseRule(name, category, (f"Under{name}",))
    if "GPL-" not in name:
        return [base_rule]
    return [
        LicenseRule(
            f"{name}-or-later", category, (*base_rule.sentences, "AnyLaterVersion")
        ),
        base_rule,
    ]


SENTENCES = (
    *_CLAUSES,
    *(
        SentencePattern(f"Under{name}", keyword, _GRANT_PREFIX_PATTERN + pattern)
        for name, _, keyword, pattern in _build_license_grants()
    ),
)

# Order sets precedence: sentences matched by one rule are unavailable to later rules.
RULES = (
    *_FULL_TEXT_RULES,
    *(
        rule
        for name, category, _, _ in _build_license_grants()
        for rule in _build_grant_rules(name, category)
    ),
    *_FALLBACK_RULES,
)
