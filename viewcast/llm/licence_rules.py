"""Licence sentence patterns and the rules that map sentence sequences to licences.

Patterns match normalised sentences: lowercase, American spelling, and all punctuation replaced by
single spaces, except dots in version numbers. A colon is then inserted after each ``GRANT`` match.
"""

from __future__ import annotations

from typing import NamedTuple

# Ordered from most to least restrictive. ``unknown`` is legal wording that matches no rule.
CATEGORIES = (
    "non_commercial",
    "no_derivatives",
    "proprietary",
    "copyleft",
    "weak_copyleft",
    "permissive",
    "public_domain",
)
UNKNOWN = "UNKNOWN"

# Prefilter keywords. Every known sentence contains one, so other texts and sentences are skipped.
CUES = (
    "licen",
    "copyright",
    "©",
    "reserved",
    "permission",
    "redistribut",
    "warrant",
    "endorse",
    "acknowledg",
    "misrepresent",
    "notice",
    "domain",
    "under",
    "governed",
    "terms",
    "advertising",
    "altered",
    "later",
    "provided",
)
# Unrecognised sentences that match this pattern are reported as ``UNKNOWN``.
LEGAL_WORDING = (
    r"\b(licensed under|license identifier|permission is (hereby )?granted)\b"
)

# Matches the grant phrase that precedes a licence name.
GRANT = (
    r"(\b(licensed|released|distributed|available|published|provided|shared|modify it) (\w+ ){0,8}?"
    r"under|\bgoverned by|\bsubject to the terms|\blicense identifier|^license)\b"
)
# The search for a name stops at the next grant, so no part of a sentence is scanned twice.
_AFTER_GRANT_PATTERN = r":[^:]{0,200}?\b"
_CREATIVE_COMMONS = r"(cc by|creative commons attribution)"
_NO_DERIVATIVES = r"(nd|no ?deriv\w*)"
_SHARE_ALIKE = r"(sa|share ?alike)"
_NON_COMMERCIAL = r"(nc|non ?commercial)"
_GPL = r"((?<!lesser )(?<!library )(?<!affero )general public license|gpl)"
_LGPL = r"((lesser|library) general public license|lgpl)"


def _version_pattern(version: str) -> str:
    """Build a regex for the version after a licence name, allowing GNU boilerplate in between."""
    boilerplate = r"( l?gpl)?( as published by the free software foundation)?( either)?( version)?"
    return rf"{boilerplate} ?v? ?{version}\b"


# Licences that a sentence can grant by name, as (identifier, category, name pattern).
# If one name is a prefix of another, the longer comes first and the shorter pattern excludes it.
_LICENCE_PATTERNS = (
    ("AGPL-3.0", "copyleft", r"(affero general public license|agpl)"),
    ("GPL-3.0", "copyleft", _GPL + _version_pattern("3")),
    ("GPL-2.0", "copyleft", _GPL + _version_pattern("2")),
    ("GPL", "copyleft", rf"{_GPL}\b(?!{_version_pattern('[23]')})"),
    ("LGPL-3.0", "weak_copyleft", _LGPL + _version_pattern("3")),
    ("LGPL-2.1", "weak_copyleft", _LGPL + _version_pattern("2[.]1")),
    ("LGPL", "weak_copyleft", rf"{_LGPL}\b(?!{_version_pattern('(3|2[.]1)')})"),
    (
        "MPL-2.0",
        "weak_copyleft",
        r"(mozilla public license|mpl)" + _version_pattern("2"),
    ),
    ("EPL", "weak_copyleft", r"(eclipse public license|epl)\b"),
    (
        "Apache-2.0",
        "permissive",
        r"apache( software)?( license)?" + _version_pattern("2"),
    ),
    ("MIT", "permissive", r"mit( style)?( license| or\b| and\b|$)"),
    ("ISC", "permissive", r"isc\b"),
    (
        "BSD-3-Clause",
        "permissive",
        r"(bsd (3|three) clause|((3|three) clause|new|modified) bsd)",
    ),
    (
        "BSD-2-Clause",
        "permissive",
        r"(bsd (2|two) clause|((2|two) clause|simplified) bsd)",
    ),
    ("BSD", "permissive", r"(a|the) bsd( style)? license"),
    ("BSL-1.0", "permissive", r"(boost software license|bsl 1\.0)"),
    ("Zlib", "permissive", r"zlib( license|$)"),
    (
        "CC-BY-NC-ND",
        "non_commercial",
        rf"{_CREATIVE_COMMONS} {_NON_COMMERCIAL} {_NO_DERIVATIVES}\b",
    ),
    (
        "CC-BY-NC-SA",
        "non_commercial",
        rf"{_CREATIVE_COMMONS} {_NON_COMMERCIAL} {_SHARE_ALIKE}\b",
    ),
    (
        "CC-BY-NC",
        "non_commercial",
        rf"{_CREATIVE_COMMONS} {_NON_COMMERCIAL}\b(?! ({_NO_DERIVATIVES}|{_SHARE_ALIKE})\b)",
    ),
    ("CC-BY-ND", "no_derivatives", rf"{_CREATIVE_COMMONS} {_NO_DERIVATIVES}\b"),
    ("CC-BY-SA", "copyleft", rf"{_CREATIVE_COMMONS} {_SHARE_ALIKE}\b"),
    (
        "CC-BY",
        "permissive",
        rf"{_CREATIVE_COMMONS}\b(?! ({_NON_COMMERCIAL}|{_NO_DERIVATIVES}|{_SHARE_ALIKE})\b)",
    ),
    ("CC0-1.0", "public_domain", r"(cc0|creative commons zero)\b"),
    ("Unlicense", "public_domain", r"unlicense\b"),
)

# A sentence is labelled with every identifier whose pattern matches, in this order.
SENTENCE_PATTERNS = {
    "COPYRIGHT": r"\bcopyright (c |copyright )?\d{4}\b",
    "ALL_RIGHTS": r"\ball rights reserved\b",
    "DENIAL": r"\b(not|never|no longer) (licensed|released|distributed|available) under\b",
    **{
        f"UNDER_{name}": _AFTER_GRANT_PATTERN + pattern
        for name, _, pattern in _LICENCE_PATTERNS
    },
    "MIT_GRANT": r"permission is hereby granted free of charge to any person obtaining a copy",
    "MIT_NOTICE": r"copyright notice and this permission notice .{0,40}shall be included in all",
    "ISC_GRANT": r"permission to use copy modify and (or )?distribute this software for any",
    "BSD_GRANT": r"redistribution and use in source and binary forms with or without modification",
    "BSD_SOURCE": r"redistributions of source code must retain the above copyright notice",
    "BSD_BINARY": r"redistributions in binary form must reproduce the above copyright notice",
    "BSD_ADVERTISING": r"all advertising materials mentioning features or use of this software",
    "BSD_ENDORSEMENT": r"be used to endorse or promote products derived from this software",
    "ZLIB_GRANT": r"permission is granted to anyone to use this software for any purpose",
    "ZLIB_ORIGIN": r"the origin of this software must not be misrepresented",
    "ZLIB_ALTERED": r"altered source versions must be plainly marked as such",
    "APACHE_TITLE": r"apache license version 2\.0 january 2004",
    "APACHE_COMPLIANCE": r"you may not use this file except in compliance with the license",
    "AGPL3_TITLE": r"gnu affero general public license version 3 19 november 2007",
    "GPL3_TITLE": r"gnu general public license version 3 29 june 2007",
    "GPL2_TITLE": r"gnu general public license version 2 june 1991",
    "LATER_VERSIONS": r"\b(at your option any later version|gpl ?v?[\d.]+ or later)\b",
    "GNU_WARRANTY": r"distributed in the hope that it will be useful but without any warranty",
    "UNENCUMBERED": r"free and unencumbered software released into the public domain",
    "PUBLIC_DOMAIN": r"\b(released into|dedicated to|placed in|this \w+ is in) the public domain\b",
    "AS_IS": r"\bis provided (by .{0,80})?as is\b",
}


class LicenceRule(NamedTuple):
    """Maps consecutive sentences, given as identifier patterns, to a licence and category."""

    sentences: tuple[str, ...]
    licence: str | None = None
    category: str | None = None


# Rules apply in order and consume the sentences they match. A longer sequence therefore takes
# precedence over its prefix, and a rule without a licence excludes sentences from later rules.
RULES = (
    LicenceRule(("DENIAL", r"UNDER_\S+")),
    *(
        LicenceRule((f"UNDER_{name}", "LATER_VERSIONS"), f"{name}-or-later", category)
        for name, category, _ in _LICENCE_PATTERNS
        if "GPL-" in name
    ),
    LicenceRule(
        ("BSD_GRANT", "BSD_SOURCE", "BSD_BINARY", "BSD_ADVERTISING", "BSD_ENDORSEMENT"),
        "BSD-4-Clause",
        "permissive",
    ),
    LicenceRule(
        ("BSD_GRANT", "BSD_SOURCE", "BSD_BINARY", "BSD_ENDORSEMENT"),
        "BSD-3-Clause",
        "permissive",
    ),
    LicenceRule(
        ("BSD_GRANT", "BSD_SOURCE", "BSD_BINARY"), "BSD-2-Clause", "permissive"
    ),
    LicenceRule(("MIT_GRANT", "MIT_NOTICE"), "MIT", "permissive"),
    LicenceRule(("MIT_GRANT", "AS_IS"), "MIT-0", "permissive"),
    LicenceRule(("ISC_GRANT", "AS_IS"), "ISC", "permissive"),
    LicenceRule(("ZLIB_GRANT", "ZLIB_ORIGIN", "ZLIB_ALTERED"), "Zlib", "permissive"),
    LicenceRule(("APACHE_TITLE",), "Apache-2.0", "permissive"),
    LicenceRule(("AGPL3_TITLE",), "AGPL-3.0", "copyleft"),
    LicenceRule(("GPL3_TITLE",), "GPL-3.0", "copyleft"),
    LicenceRule(("GPL2_TITLE",), "GPL-2.0", "copyleft"),
    LicenceRule(("UNENCUMBERED", "PUBLIC_DOMAIN"), "Unlicense", "public_domain"),
    LicenceRule(("PUBLIC_DOMAIN",), "Public-Domain", "public_domain"),
    *(
        LicenceRule((f"UNDER_{name}",), name, category)
        for name, category, _ in _LICENCE_PATTERNS
    ),
    # "All rights reserved" often directly precedes a grant. GRANTED marks an earlier licence match.
    LicenceRule(("ALL_RIGHTS", "GRANTED")),
    LicenceRule(("ALL_RIGHTS",), "All-Rights-Reserved", "proprietary"),
)
