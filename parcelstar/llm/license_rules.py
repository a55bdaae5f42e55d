"""Sentence patterns for common licenses and notices, and rules that map their sequences to licenses."""

from __future__ import annotations

from typing import NamedTuple

# License usage categories, ordered from least to most restrictive.
USAGE_CATEGORIES = (
    "public-domain",
    "permissive",
    "copyleft",
    "unknown",
    "restricted",
    "reserved",
)

# Prefilter: only sentences containing one of these keywords (case-insensitive) are checked.
KEYWORDS = (
    "licen",
    "copyright",
    "©",
    "(c)",
    "reserved",
    "under",
    "permi",
    "warrant",
    "liable",
    "redistribut",
    "advertising",
    "endorse",
    "misrepresent",
    "altered",
    "domain",
    "commons",
    "cc",
    "gpl",
    "later",
)

# Patterns match normalized sentences: lowercase words and numbers separated by single spaces, with
# the word "version" removed. Each pattern has at most one capture group, for the license version.
GRANT_PATTERN = (
    r"(?:(?:licensed|released|distributed|published|available|provided|licenses this) .{0,30}?under"
    r"|under the terms of|subject to the terms of|governed by|spdx license identifier|^license)"
)
NEGATED_GRANT_PATTERN = r"\b(?:not|never|no longer|\w+n t) (?:be |been )?(?:licensed|released|available) under"
_GRANT_PREFIX = GRANT_PATTERN + r" (?:.{0,120} )?"
_VERSION_PATTERN = r"(?: (\d\.\d))?"
_GNU_VERSION_PATTERN = r"(?:(?: .{0,80}?)?? (\d\.\d))?"
_CREATIVE_COMMONS_PATTERN = (
    r"(?:cc by|creative commons (?:by|attribution)|creativecommons org licenses by)"
)
_NC = "(?:nc|non ?commercial)"
_SA = "(?:sa|share ?alike)"
_ND = "(?:nd|no ?deriv[a-z]*)"

SENTENCE_PATTERNS = {
    "copyright": r"copyright (?:19|20)\d\d",
    "all-rights-reserved": r"all rights reserved",
    "mit": _GRANT_PREFIX + r"mit(?= license|$| or | and )|spdx license identifier mit",
    "mit-permission": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": r"copyright notice and this permission notice shall be included in all copies",
    "isc": _GRANT_PREFIX + r"isc",
    "isc-permission": r"permission to use copy modify and (?:or )?distribute this software for any",
    "bsd-2": _GRANT_PREFIX + r"(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "bsd-3": _GRANT_PREFIX + r"(?:bsd 3 clause|3 clause bsd|new bsd)",
    "bsd-permission": r"redistribution and use in source and binary forms with or without modif\w+",
    "bsd-source": r"redistributions of source code must retain the above copyright notice",
    "bsd-binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd-advertising": r"all advertising materials mentioning features or use of this software",
    "bsd-endorsement": r"be used to endorse or promote products derived from this software",
    "zlib-permission": r"permission is granted to anyone to use this software for any purpose",
    "zlib-origin": r"the origin of this software must not be misrepresented",
    "zlib-altered": r"altered source versions must be plainly marked as such",
    "apache": _GRANT_PREFIX
    + r"apache(?: software)?(?: license)?(?! software| foundation)"
    + _VERSION_PATTERN,
    "apache-compliance": r"you may not use this file except in compliance with the license",
    "mpl": _GRANT_PREFIX + r"(?:mozilla public license|mpl)" + _VERSION_PATTERN,
    "epl": _GRANT_PREFIX + r"(?:eclipse public license|epl)" + _VERSION_PATTERN,
    "agpl": _GRANT_PREFIX
    + r"(?:affero general public license|agpl)"
    + _GNU_VERSION_PATTERN,
    "lgpl": _GRANT_PREFIX
    + r"(?:(?:lesser|library) general public license|lgpl)"
    + _GNU_VERSION_PATTERN,
    "gfdl": _GRANT_PREFIX
    + r"(?:gnu free documentation license|gfdl)"
    + _GNU_VERSION_PATTERN,
    "gpl": _GRANT_PREFIX + r"(?:gnu general public license|gpl)" + _GNU_VERSION_PATTERN,
    "or-later": r"any later version|\d\.\d or later",
    "cc-by-nc-sa": f"{_CREATIVE_COMMONS_PATTERN} {_NC} {_SA}{_VERSION_PATTERN}",
    "cc-by-nc-nd": f"{_CREATIVE_COMMONS_PATTERN} {_NC} {_ND}{_VERSION_PATTERN}",
    "cc-by-nc": rf"{_CREATIVE_COMMONS_PATTERN} {_NC}(?! (?:{_SA}|{_ND})\b){_VERSION_PATTERN}",
    "cc-by-sa": f"{_CREATIVE_COMMONS_PATTERN} {_SA}{_VERSION_PATTERN}",
    "cc-by-nd": f"{_CREATIVE_COMMONS_PATTERN} {_ND}{_VERSION_PATTERN}",
    "cc-by": rf"{_CREATIVE_COMMONS_PATTERN}(?! (?:{_NC}|{_SA}|{_ND})\b){_VERSION_PATTERN}",
    "cc0": r"cc0|creative commons zero",
    "unlicense": r"free and unencumbered software released into the public domain",
    "public-domain": r"(?:dedicated to|released into|placed in|work is in) the public domain",
    "no-warranty": r"provided .{0,60}as is|on an as is basis|without any warranty",
    "no-liability": r"in no event (?:shall|will) .{0,80}be (?:held )?liable",
}


class LicenseRule(NamedTuple):
    """An ordered sequence of sentence IDs that identifies a license. `{}` is a version placeholder."""

    sentences: str
    license: str
    usage: str


def _build_versioned_rules(
    sentence_id: str, license_id: str, usage: str
) -> list[LicenseRule]:
    return [
        LicenseRule(f"{sentence_id}:{{}}", f"{license_id}-{{}}", usage),
        LicenseRule(sentence_id, license_id, usage),
    ]


def _build_gnu_rules(sentence_id: str) -> list[LicenseRule]:
    return [
        LicenseRule(
            f"{sentence_id}:{{}} or-later",
            f"{sentence_id.upper()}-{{}}-or-later",
            "copyleft",
        ),
        LicenseRule(
            f"{sentence_id}:{{}}", f"{sentence_id.upper()}-{{}}-only", "copyleft"
        ),
        LicenseRule(sentence_id, sentence_id.upper(), "copyleft"),
    ]


_BSD = "bsd-permission bsd-source bsd-binary"

# Each rule consumes the sentences it matches, so longer sequences must come before their prefixes.
RULES = (
    LicenseRule(
        f"{_BSD} bsd-advertising bsd-endorsement", "BSD-4-Clause", "permissive"
    ),
    LicenseRule(f"{_BSD} bsd-endorsement", "BSD-3-Clause", "permissive"),
    LicenseRule(_BSD, "BSD-2-Clause", "permissive"),
    LicenseRule("bsd-3", "BSD-3-Clause", "permissive"),
    LicenseRule("bsd-2", "BSD-2-Clause", "permissive"),
    LicenseRule("mit-permission mit-notice", "MIT", "permissive"),
    LicenseRule("mit-permission no-warranty", "MIT-0", "permissive"),
    LicenseRule("mit", "MIT", "permissive"),
    LicenseRule("isc-permission no-warranty", "ISC", "permissive"),
    LicenseRule("isc", "ISC", "permissive"),
    LicenseRule("zlib-permission zlib-origin zlib-altered", "Zlib", "permissive"),
    *_build_versioned_rules("apache", "Apache", "permissive"),
    *_build_versioned_rules("mpl", "MPL", "copyleft"),
    *_build_versioned_rules("epl", "EPL", "copyleft"),
    *_build_gnu_rules("agpl"),
    *_build_gnu_rules("lgpl"),
    *_build_gnu_rules("gfdl"),
    *_build_gnu_rules("gpl"),
    *_build_versioned_rules("cc-by-nc-sa", "CC-BY-NC-SA", "restricted"),
    *_build_versioned_rules("cc-by-nc-nd", "CC-BY-NC-ND", "restricted"),
    *_build_versioned_rules("cc-by-nc", "CC-BY-NC", "restricted"),
    *_build_versioned_rules("cc-by-nd", "CC-BY-ND", "restricted"),
    *_build_versioned_rules("cc-by-sa", "CC-BY-SA", "copyleft"),
    *_build_versioned_rules("cc-by", "CC-BY", "permissive"),
    LicenseRule("cc0", "CC0-1.0", "public-domain"),
    LicenseRule("unlicense public-domain", "Unlicense", "public-domain"),
    LicenseRule("public-domain", "LicenseRef-Public-Domain", "public-domain"),
)

# Many licenses state "all rights reserved" before granting permissions, so fallbacks apply only
# when no other rule matches, and only the first matching fallback is used.
FALLBACK_RULES = (
    LicenseRule("other-grant", "LicenseRef-Unknown", "unknown"),
    LicenseRule("mit-permission", "LicenseRef-Unknown", "unknown"),
    LicenseRule("bsd-permission", "LicenseRef-Unknown", "unknown"),
    LicenseRule("all-rights-reserved", "LicenseRef-All-Rights-Reserved", "reserved"),
)
