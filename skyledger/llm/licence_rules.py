"""Sentence patterns for licence notices, and the rules that identify a licence from a sequence of sentences."""

from __future__ import annotations

from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = [
    "public-domain",
    "permissive",
    "weak-copyleft",
    "copyleft",
    "unknown",
    "restricted",
    "proprietary",
]


class LicenceRule(NamedTuple):
    """A licence matching rule. ``pattern`` is a regular expression over semicolon-terminated sentence identifiers."""

    licence: str
    category: str
    pattern: str


_GRANTED = "(?:licen[cs]ed|released|distributed|published|provided|available|offered|modify it|to you)(?: to you)?"
_GOVERNED_BY = "(?:governed by|covered by|subject to)"
_TERMS = "(?:the terms (?:and conditions )?of )?(?:the |an? )?"
_GRANT_PREFIX = (
    f"(?:{_GRANTED} under|{_GOVERNED_BY}|licen[cs]e(?: identifier)?) {_TERMS}"
)
_NEGATION = "(?:not|never|no longer) (?:be )?"
_LICENCE = "(?: licen[cs]e)?"
_BY_FOUNDATION = "(?: as published by the free software foundation)?(?: either)?"

# Licence families keyed by SPDX prefix: (category, name pattern for normalised text, versions).
_NAMED_LICENCES = {
    "AGPL": ("copyleft", "(?:gnu )?(?:affero general public|agpl)", ["3.0"]),
    "Apache": ("permissive", "apache(?: software)?", ["1.1", "2.0"]),
    "BSD-2-Clause": ("permissive", "(?:bsd 2 clause|2 clause bsd|simplified bsd)", []),
    "BSD-3-Clause": (
        "permissive",
        "(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)",
        [],
    ),
    "BSD": ("permissive", "bsd(?: style)?", []),
    "BSL": ("permissive", "boost software", ["1.0"]),
    "CC0": ("public-domain", "(?:creative commons )?(?:cc0|cc zero)", ["1.0"]),
    "EPL": ("weak-copyleft", "(?:eclipse public|epl)", ["1.0", "2.0"]),
    "GFDL": ("copyleft", "(?:gnu free documentation|gfdl)", ["1.2", "1.3"]),
    "GPL": (
        "copyleft",
        "(?:gnu general public|general public(?= licen[cs]e)|(?:gnu )?gpl)",
        ["2.0", "3.0"],
    ),
    "ISC": ("permissive", "isc", []),
    "LGPL": (
        "weak-copyleft",
        "(?:gnu )?(?:(?:lesser|library) general public|lgpl)",
        ["2.1", "2.0", "3.0"],
    ),
    "MIT": ("permissive", "mit", []),
    "MPL": ("weak-copyleft", "(?:mozilla public|mpl)", ["1.1", "2.0"]),
    "Unlicense": ("public-domain", "unlicense", []),
    "Zlib": ("permissive", "zlib", []),
}

# Patterns for Creative Commons conditions in normalised text, and their valid combinations, longest first.
_CC_CONDITIONS = {
    "NC": "(?:nc|non ?commercial)",
    "ND": "(?:nd|no ?deriv(?:ative)?s)",
    "SA": "(?:sa|share ?alike)",
}
_CC_COMBINATIONS = [["NC", "ND"], ["NC", "SA"], ["NC"], ["ND"], ["SA"], []]
_NAMED_LICENCES |= {
    "-".join(["CC-BY", *conditions]): (
        (
            "restricted"
            if {"NC", "ND"} & {*conditions}
            else "copyleft" if conditions else "permissive"
        ),
        " ".join(
            [
                "(?:cc by|creative commons attribution)",
                *map(_CC_CONDITIONS.get, conditions),
            ]
        ),
        ["2.5", "2.0", "3.0", "4.0"],
    )
    for conditions in _CC_COMBINATIONS
}


def _version_pattern(version: str) -> str:
    major, minor = version.split(".")
    return f"{_LICENCE}{_BY_FOUNDATION} ?(?:version |v ?)?{major}" + (
        "(?: 0)?" if minor == "0" else f" {minor}"
    )


# The category and pattern of each licence granted by name. A grant without a version maps to the licence family.
_GRANTS = {
    f"{family}-{version}" if version else family: (
        category,
        pattern + (_version_pattern(version) if version else _LICENCE),
    )
    for family, (category, pattern, versions) in _NAMED_LICENCES.items()
    for version in [*versions, None]
}

# Key phrases that identify the other known sentences in normalised text.
_PHRASES = {
    "rights-reserved": "all rights reserved|tous droits réservés|alle rechte vorbehalten|todos los derechos reservados",
    "copyright": "copyright (?:c )?[0-9]{4}",
    "later-version": "or at your option any later version",
    "public-domain": "(?:released|placed|dedicated) (?:into|in|to) the public domain",
    "unencumbered": "this is free and unencumbered software released into the public domain",
    "mit-permission": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": "the above copyright notice and this permission notice shall be included",
    "isc-permission": "permission to use copy modify and (?:or )?distribute this software for any purpose",
    "bsd-permission": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": "redistributions of source code must retain the above copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd-advertising": "all advertising materials mentioning features or use of this software must display",
    "bsd-endorsement": "be used to endorse or promote products derived from this software",
    "no-warranty": "software is provided (?:by (?:[a-z]+ ){1,8})?as is",
    "no-copying": "unauthori[sz]ed (?:copying|reproduction|distribution) (?:[a-z]+ ){0,10}prohibited",
}

_OTHER_GRANT = "licen[cs]ed under"

# All known sentence patterns, keyed by identifier. The first pattern that matches a phrase takes precedence.
SENTENCES = {
    "denial": f"{_NEGATION}.*",
    **_PHRASES,
    **{
        f"grant:{licence}": _GRANT_PREFIX + pattern
        for licence, (_, pattern) in _GRANTS.items()
    },
    "grant:other": _OTHER_GRANT,
}

# Matches any phrase that ``SENTENCES`` can identify. The common grant prefix is factored out to keep matching fast.
_ANY_NAME = "|".join(pattern for _, pattern in _GRANTS.values())
ANY_SENTENCE = f"(?:{_NEGATION})?(?:{'|'.join(_PHRASES.values())}|{_GRANT_PREFIX}(?:{_ANY_NAME})|{_OTHER_GRANT})"

# Prefilter: every known sentence contains one of these keywords, so other sentences can skip normalisation.
KEYWORDS = "licen|copyright|serv|vorbehalten|version|domain|permi|software|prohibited|under|governed|covered|subject"

# In order of precedence. Each rule consumes the sentences it matches, so later rules cannot match them again.
RULES = [
    LicenceRule(
        "BSD-4-Clause",
        "permissive",
        "bsd-permission;bsd-source;bsd-binary;bsd-advertising;bsd-endorsement;",
    ),
    LicenceRule(
        "BSD-3-Clause",
        "permissive",
        "bsd-permission;bsd-source;bsd-binary;bsd-endorsement;",
    ),
    LicenceRule("BSD-2-Clause", "permissive", "bsd-permission;bsd-source;bsd-binary;"),
    LicenceRule("MIT", "permissive", "mit-permission;mit-notice;"),
    LicenceRule("MIT-0", "permissive", "mit-permission;no-warranty;"),
    LicenceRule("ISC", "permissive", "isc-permission;no-warranty;"),
    LicenceRule("Unlicense", "public-domain", "unencumbered;"),
    *(
        LicenceRule(
            f"{licence}-or-later", category, rf"\Qgrant:{licence}\E;later-version;"
        )
        for licence, (category, _) in _GRANTS.items()
        if "GPL-" in licence
    ),
    *(
        LicenceRule(licence, category, rf"\Qgrant:{licence}\E;")
        for licence, (category, _) in _GRANTS.items()
    ),
    LicenceRule("Public-Domain", "public-domain", "public-domain;"),
    LicenceRule(
        "Unknown",
        "unknown",
        "(?:grant:other|mit-permission|isc-permission|bsd-permission);",
    ),
    LicenceRule(
        "All-Rights-Reserved", "proprietary", "(?:rights-reserved|no-copying);"
    ),
]
