"""Sentence patterns for licence notices, and rules that map sentence sequences to licences.

Patterns match normalised sentences: lowercase words and numbers separated by single spaces,
with `NORMALIZATION_RULES` applied. Licences are named by their SPDX identifiers.
"""

from itertools import product
from typing import NamedTuple

# Only sentences with one of these keywords are scanned. A lowercase abbreviation may be an ordinary
# word, such as the German "mit", so it only matches after a word that can introduce a grant.
LEGAL_KEYWORD_PATTERN = (
    r"(?i)licen[cs]|copyright|©|reserved|permission|redistribut|warrant|domain|commons"
    r"|advertising|endorse|gpl|apache|(?-i:MIT|BSD|ISC|MPL|EPL|CC|[Aa][Ss][ -][Ii][Ss]['\"])"
    r"|unencumbered|as(?<![a-z]as)[^\p{L}\p{N}]++is(?![a-z])"
    r"|\A(?s:(?>.*?(?:under|subject|governed))"
    r".*?[^a-z](?:mit|bsd|isc|mpl|epl|cc|zlib|bsl)(?![a-z]))"
)

# (pattern, replacement) pairs that canonicalise equivalent phrases, applied in order.
NORMALIZATION_RULES = (
    (r"©|\(c\)", " copyright "),
    (r"licenc", "licens"),
    (r"(?<=\d)\+", " or later "),
    (r"[^\p{L}\p{N}.]+|(?<!\d)\.|\.(?!\d)", " "),
    (r"(?<=\b|gpl)v(?=\d)|(?<=gpl)(?=\d)|\b(?:the|a|an|version|ver|v|gnu)\b", " "),
    (r" +", " "),
    (
        r"\b(?:released|distributed|available|provided|published|shared|offered) under\b",
        "licensed under",
    ),
    (r"\b(under|to) terms (?:and conditions )?of\b", "$1"),
    (r"\b(?:lesser|library) general public license\b", "lgpl"),
    (r"\baffero general public license\b", "agpl"),
    (r"\bgeneral public license\b", "gpl"),
    (r"\bmozilla public license\b", "mpl"),
    (r"\beclipse public license\b", "epl"),
    (r" as published by free software foundation(?: either)?", ""),
    (r"\bcreative commons\b", "cc"),
    (r"\battribution\b", "by"),
    (r"\bnon ?commercial\b", "nc"),
    (r"\bshare ?alike\b", "sa"),
    (r"\bno ?deriv(?:s|atives|ative works)\b", "nd"),
)

# Ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted", "proprietary")


class LicenseRule(NamedTuple):
    """Maps consecutive `sentences` to a `license`. A sentence ID ending in ? is optional."""

    license: str
    category: str
    sentences: str


class _NamedLicense(NamedTuple):
    license: str
    category: str
    wording: str


def _expand_versions(
    family: str, category: str, name_pattern: str, *versions: str
) -> list[_NamedLicense]:
    """Return one entry per licence version, followed by an unversioned entry."""
    version_patterns = (
        version.replace(".0", "(?:.0)?").replace(".", r"\.") for version in versions
    )
    return [
        *(
            _NamedLicense(
                f"{family}-{version}",
                category,
                rf"{name_pattern} (?:license )?{version_pattern}(?!\.\d)",
            )
            for version, version_pattern in zip(versions, version_patterns, strict=True)
        ),
        _NamedLicense(family, category, rf"{name_pattern}(?! (?:license )?\d)"),
    ]


_GNU_LICENSES = [
    *_expand_versions("GPL", "copyleft", "gpl", "1.0", "2.0", "3.0"),
    *_expand_versions("LGPL", "copyleft", "lgpl", "2.0", "2.1", "3.0"),
    *_expand_versions("AGPL", "copyleft", "agpl", "1.0", "3.0"),
]

_CREATIVE_COMMONS_LICENSES = [
    named
    for commercial_term, derivative_term in product(("", "-NC"), ("", "-SA", "-ND"))
    for named in _expand_versions(
        f"CC-BY{commercial_term}{derivative_term}",
        (
            "restricted"
            if commercial_term or derivative_term == "-ND"
            else "copyleft" if derivative_term else "permissive"
        ),
        f"cc by{commercial_term}{derivative_term}".lower().replace("-", " ")
        + r"(?! (?:nc|sa|nd)\b)",
        *("1.0", "2.0", "2.5", "3.0", "4.0"),
    )
]

# Licences that a single-sentence notice can reference by name.
_NAMED_LICENSES = [
    _NamedLicense("MIT", "permissive", "mit"),
    _NamedLicense("ISC", "permissive", "isc"),
    _NamedLicense("Zlib", "permissive", "zlib"),
    _NamedLicense("BSL-1.0", "permissive", r"(?:boost software license|bsl 1\.0)"),
    _NamedLicense(
        "BSD-2-Clause", "permissive", "(?:bsd 2 clause|(?:2 clause|simplified) bsd)"
    ),
    _NamedLicense(
        "BSD-3-Clause",
        "permissive",
        "(?:bsd 3 clause|(?:3 clause|new|modified|revised) bsd)",
    ),
    _NamedLicense(
        "BSD-4-Clause", "permissive", "(?:bsd 4 clause|(?:4 clause|original) bsd)"
    ),
    _NamedLicense("BSD", "permissive", r"bsd(?! \d)"),
    _NamedLicense("CC0-1.0", "public_domain", "(?:(?:cc )?cc0|cc zero)"),
    _NamedLicense("Unlicense", "public_domain", "unlicense"),
    *_expand_versions("Apache", "permissive", "apache(?: software)?+", "1.1", "2.0"),
    *_expand_versions("MPL", "copyleft", "mpl", "1.1", "2.0"),
    *_expand_versions("EPL", "copyleft", "epl", "1.0", "2.0"),
    *_GNU_LICENSES,
    *_CREATIVE_COMMONS_LICENSES,
]

# Grant phrase that must precede a licence name. Also matches the second name of a dual licence.
_GRANT_PATTERN = (
    r"(?<!not |never |no longer )"
    r"(?:licensed under|modify it under|subject to|governed by|spdx license identifier|^license)"
    r"(?: (?:\S+ ){1,6}?(?:or|and)(?: under)?)??"
)

SENTENCE_PATTERNS = {
    "all-rights-reserved": r"(?<!not )all rights (?:are )?reserved",
    "public-domain": r"(?:is|are|placed|released|dedicated) (?:in|into|to) public domain",
    "or-later": r"or (?:at your option )?(?:any )?later",
    "unencumbered": r"this is free and unencumbered software",
    "mit-grant": r"permission is hereby granted free of charge to any person obtaining copy",
    "mit-notice": r"above copyright notice and this permission notice shall be included in all",
    "isc-grant": r"permission to use copy modify and (?:or )?distribute this software for any",
    "isc-notice": r"provided that above copyright notice and this permission notice appear in all",
    "zlib-grant": r"permission is granted to anyone to use this software for any purpose including",
    "bsd-grant": r"redistribution and use in source and binary forms with or without modification",
    "bsd-source": r"redistributions of source code must retain (?:above )?copyright notice",
    "bsd-binary": r"redistributions in binary form must reproduce (?:above )?copyright notice",
    "bsd-advertising": r"all advertising materials mentioning features or use of this software",
    "bsd-endorsement": r"be used to endorse or promote products derived from this software",
    "no-warranty": r"(?:provided|on) as is|without any warranty",
} | {
    f"under-{named.license}": f"{_GRANT_PATTERN} {named.wording}"
    for named in _NAMED_LICENSES
}

# In these notices, "all rights reserved" just ends the copyright line and adds no restriction.
_HEADER = "all-rights-reserved?"
_BSD = f"{_HEADER} bsd-grant bsd-source bsd-binary"

# A rule consumes the sentences it matches, so longer sequences must precede their prefixes.
RULES = (
    LicenseRule(
        "BSD-4-Clause", "permissive", f"{_BSD} bsd-advertising bsd-endorsement"
    ),
    LicenseRule("BSD-3-Clause", "permissive", f"{_BSD} bsd-endorsement"),
    LicenseRule("BSD-2-Clause", "permissive", _BSD),
    LicenseRule("MIT", "permissive", f"{_HEADER} mit-grant mit-notice"),
    LicenseRule("MIT-0", "permissive", f"{_HEADER} mit-grant no-warranty"),
    LicenseRule("ISC", "permissive", f"{_HEADER} isc-grant isc-notice"),
    LicenseRule("0BSD", "permissive", f"{_HEADER} isc-grant no-warranty"),
    LicenseRule("Zlib", "permissive", f"{_HEADER} no-warranty zlib-grant"),
    LicenseRule("Unlicense", "public_domain", "unencumbered public-domain"),
    *(
        LicenseRule(
            f"{n.license}-or-later", n.category, f"{_HEADER} under-{n.license} or-later"
        )
        for n in _GNU_LICENSES
    ),
    *(
        LicenseRule(n.license, n.category, f"{_HEADER} under-{n.license}")
        for n in _NAMED_LICENSES
    ),
    LicenseRule("LicenseRef-Public-Domain", "public_domain", "public-domain"),
    LicenseRule("LicenseRef-All-Rights-Reserved", "proprietary", "all-rights-reserved"),
)
