"""Phrase replacements, sentence patterns and matching rules for the licence scanner.

Patterns are matched against normalised sentences: lowercase words and version numbers separated by
single spaces, with ``PHRASE_REPLACEMENTS`` applied in order.
"""

from __future__ import annotations

# Sentences containing none of these stems are considered unrelated to licensing and skipped.
LEGAL_STEMS = (
    "licen",
    "copyright",
    "©",
    "rights reserved",
    "public domain",
    "redistribut",
    "permission",
    "warrant",
    "liable",
    "advertising materials",
    "creativecommons.org",
    "creative commons",
    "released under",
    "distributed under",
    "published under",
    "available under",
)

# (pattern, replacement) pairs that rewrite equivalent phrases to a canonical form.
PHRASE_REPLACEMENTS = (
    (r"\blicenc", "licens"),
    (r"\b(?:version |ver |v ?)(?=\d)", ""),
    (r"\b([al]?gpl|apache|mpl|epl)v?(?=\d)", "$1 "),
    (r"(?<=\d)\.0\b", ""),
    (r"\b(?:gnu )?affero (?:general public license|gpl)\b", "agpl"),
    (r"\b(?:gnu )?(?:lesser|library) (?:general public license|gpl)\b", "lgpl"),
    (r"\b(?:gnu )?general public license\b", "gpl"),
    (r"\bgnu (?=[al]?gpl\b)", ""),
    (r"\bgnu free documentation license\b", "gfdl"),
    (r"\bmozilla public license\b", "mpl"),
    (r"\beclipse public license\b", "epl"),
    (r"\bapache (?:software )?license\b", "apache"),
    (
        r"\b(?:https? )?creativecommons org (?:licenses|publicdomain)\b",
        "licensed under cc",
    ),
    (r"\bcreative commons\b", "cc"),
    (r"\bcc (?:cc0|zero)\b", "cc0"),
    (r"\bcc attribution\b", "cc by"),
    (r"\bnon ?commercial\b", "nc"),
    (r"\bshare ?alike\b", "sa"),
    (r"\bno ?deriv(?:s|atives|ative works)\b", "nd"),
    (r" as published by the free software foundation(?: either)?\b", ""),
    (r"(?<=\d) of the license\b", ""),
    (r"\bor (?:at your option )?any later version\b", "or later"),
    (r"\bspdx license identifier\b|^license(?= )", "licensed under"),
    (
        r"\b(?:released|distributed|published|available|provided) under\b",
        "licensed under",
    ),
    (r"\b(?:under|subject to) the terms (?:and conditions )?of\b", "under"),
    (r"\bcontents of this file are subject to\b", "licensed under"),
    (r"\bunder (?:the|an?)\b", "under"),
)

# Short licence name patterns mapped to SPDX identifiers. Longer names come first.
_NAMES = {
    "mit(?: license)? or apache 2|apache 2 or mit": "MIT OR Apache-2.0",
    "mit": "MIT",
    "isc": "ISC",
    "zlib": "Zlib",
    "unlicense": "Unlicense",
    "bsd 3 clause|3 clause bsd|new bsd": "BSD-3-Clause",
    "bsd 2 clause|2 clause bsd|simplified bsd": "BSD-2-Clause",
    "boost software license|bsl 1": "BSL-1.0",
    "cc0": "CC0-1.0",
}

# Published versions of each licence family.
_GNU_VERSIONS = {
    "GPL": ("1.0", "2.0", "3.0"),
    "LGPL": ("2.0", "2.1", "3.0"),
    "AGPL": ("3.0",),
    "GFDL": ("1.1", "1.2", "1.3"),
}
_OTHER_VERSIONS = {
    "Apache": ("1.1", "2.0"),
    "MPL": ("1.1", "2.0"),
    "EPL": ("1.0", "2.0"),
    **dict.fromkeys(
        ("CC-BY-NC-ND", "CC-BY-NC-SA", "CC-BY-NC", "CC-BY-ND", "CC-BY-SA", "CC-BY"),
        ("2.0", "2.5", "3.0", "4.0"),
    ),
}


def _build_license_patterns() -> dict[str, str]:
    """Map name and version patterns to SPDX IDs, using the family name for unknown versions."""
    patterns = dict(_NAMES)
    for family, versions in (_GNU_VERSIONS | _OTHER_VERSIONS).items():
        family_pattern = family.lower().replace("-", " ")
        for version in versions:
            pattern = (
                f"{family_pattern} (?:license )?{version.removesuffix('.0')}".replace(
                    ".", r"\."
                )
            )
            if family in _GNU_VERSIONS:
                patterns[f"{pattern} or later"] = f"{family}-{version}-or-later"
            patterns[pattern] = f"{family}-{version}" + (
                "-only" if family in _GNU_VERSIONS else ""
            )
        patterns[family_pattern] = family
    return patterns


_LICENSE_PATTERNS = _build_license_patterns()
_GRANT_PATTERN = r"(?:licensed|modify (?:it|this document)|source code form is) under"

# (sentence ID, pattern) pairs. A sentence gets the ID of the first pattern that matches within it.
SENTENCE_PATTERNS = (
    ("denial", r"\b(?:not|never|no longer|isn t|cannot be) (?:\w+ )?licensed under\b"),
    *(
        (f"under-{spdx}", rf"{_GRANT_PATTERN} (?:{name})(?: |$)")
        for name, spdx in _LICENSE_PATTERNS.items()
    ),
    (
        "mit-grant",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "mit-notice",
        "above copyright notice and this permission notice .{0,40}shall be included",
    ),
    ("mit-warranty", "software is provided as is without warranty of any kind"),
    (
        "mit-liability",
        "in no event shall the authors (?:or copyright holders )?be liable",
    ),
    (
        "isc-grant",
        "permission to use copy modify and (?:or )?distribute .{0,50}or without fee",
    ),
    ("isc-warranty", "provided as is and .{1,60} disclaims all warranties"),
    ("bsd-grant", "redistribution and use in source and binary forms"),
    ("bsd-source", "redistributions of source code must retain"),
    ("bsd-binary", "redistributions in binary form must reproduce"),
    (
        "bsd-advertising",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "bsd-endorsement",
        "be used to endorse or promote products derived from this software",
    ),
    (
        "bsd-warranty",
        "provided by .{1,80} as is and any express(?:ed)? or implied warranties",
    ),
    ("liability", "in no event (?:shall|will) .{1,80} be (?:held )?liable"),
    (
        "zlib-grant",
        "permission is granted to anyone to use this software for any purpose",
    ),
    (
        "unlicense-grant",
        "free and unencumbered software released into the public domain",
    ),
    (
        "gnu-warranty",
        "distributed in the hope that it will be useful but without any warranty",
    ),
    ("gnu-copy", "should have received a copy of the [al]?gpl"),
    ("lgpl-title", "^lgpl 3 29 june 2007"),
    ("apache-title", "^apache 2 january 2004"),
    ("apache-copy", "may obtain a copy of the license at"),
    (
        "apache-warranty",
        "distributed on an as is basis without warranties or conditions",
    ),
    ("apache-terms", "see the license for the specific language governing"),
    (
        "public-domain",
        r"\b(?:(?:released|placed|put) (?:in|into)|dedicated to|^this \w+ is in) the public domain",
    ),
    ("rights-reserved", r"\ball rights reserved\b"),
    ("copyright", r"\bcopyright (?:c |copyright )?\d{4}\b"),
)

_BSD = ("bsd-grant", "bsd-source", "bsd-binary")
_MIT = ("mit-grant", "mit-notice")

# (licence, consecutive sentence IDs) pairs. Each rule consumes the sentences it matches, so a
# longer rule must precede any rule it contains. The customary "All rights reserved" at the start
# of a licence text is treated as part of that licence.
RULES = (
    ("BSD-4-Clause", ("rights-reserved", *_BSD, "bsd-advertising")),
    ("BSD-4-Clause", (*_BSD, "bsd-advertising")),
    ("BSD-3-Clause", ("rights-reserved", *_BSD, "bsd-endorsement")),
    ("BSD-3-Clause", (*_BSD, "bsd-endorsement")),
    ("BSD-2-Clause", ("rights-reserved", *_BSD)),
    ("BSD-2-Clause", _BSD),
    ("MIT", ("rights-reserved", *_MIT)),
    ("MIT", _MIT),
    ("MIT-0", ("mit-grant", "mit-warranty")),
    ("ISC", ("isc-grant", "isc-warranty")),
    ("Apache-2.0", ("apache-title",)),
    ("LGPL-3.0-only", ("lgpl-title", "copyright")),
    ("Zlib", ("zlib-grant",)),
    ("Unlicense", ("unlicense-grant",)),
    *((spdx, (f"under-{spdx}",)) for spdx in _LICENSE_PATTERNS.values()),
    ("Public-Domain", ("public-domain",)),
    ("All-Rights-Reserved", ("rights-reserved",)),
)
