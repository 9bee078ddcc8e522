"""Sentence patterns for license detection, and the rules that map sentence sequences to licenses.

Patterns match normalized sentences: lowercase, American spelling, and all punctuation except the dots
in version numbers replaced by single spaces. License names are SPDX identifiers where available.
"""

from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted", "proprietary")


class LicenseRule(NamedTuple):
    """A rule that matches a license when the space-separated sentence IDs in ``sentences`` occur in order."""

    license: str
    category: str
    sentences: str


# A sentence matching this pattern merits manual review, even if it is not a known license sentence.
LICENSE_WORD = "licen[cs]"
# Case-insensitive prefilter: no rule can match a text unless one of these patterns does.
TRIGGERS = (
    LICENSE_WORD,
    "permission",
    "redistribution",
    r"rights\P{Alnum}+reserved",
    r"public\P{Alnum}+domain",
    r"(?:under|subject)(?:\P{Alnum}+\p{Alnum}+){0,8}?\P{Alnum}+(?:mit|isc|bsd|apache|[al]?gpl|mpl|cc|creative)",
)

_LICENSED_UNDER = (
    "(?:(?<!not )(?:licensed|released|distributed|available|published|provided|modify it) (?:to you )?under"
    "|subject to|license identifier|^license) (?:the terms of )?(?:the |an? )?"
)
_VERSION = (
    "(?:as published by the free software foundation )?(?:either )?(?:version |v ?)?"
)
_CC_BY = "(?:cc|creative commons) (?:by|attribution)"
_CC_TERMS = {
    "NC": "(?:nc|non ?commercial)",
    "SA": "(?:sa|share ?alike)",
    "ND": r"(?:nd|no ?deriv\w*)",
}
_CC_CATEGORIES = {
    (): "permissive",
    ("SA",): "copyleft",
    ("ND",): "restricted",
    ("NC",): "restricted",
    ("NC", "SA"): "restricted",
    ("NC", "ND"): "restricted",
}
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")
_GNU_LICENSES = {
    "AGPL-3.0": ("affero general public license|agpl", r"3(?:\.0)?"),
    "LGPL-3.0": ("lesser general public license|lgpl", r"3(?:\.0)?"),
    "LGPL-2.1": ("lesser general public license|lgpl", r"2\.1"),
    "GPL-3.0": ("general public license|gpl", r"3(?:\.0)?"),
    "GPL-2.0": ("general public license|gpl", r"2(?:\.0)?"),
}


def _cc_license_name(terms: tuple[str, ...]) -> str:
    return "-".join(["CC-BY", *terms])


def _cc_license_pattern(terms: tuple[str, ...]) -> str:
    name_pattern = " ".join([_CC_BY, *map(_CC_TERMS.get, terms)])
    return rf"{_LICENSED_UNDER}{name_pattern}(?! (?:{'|'.join(_CC_TERMS.values())})\b)"


SENTENCES = {
    "bsd_grant": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": "redistributions of source code must retain the above copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": "all advertising materials mentioning features or use of this software must display",
    "bsd_endorsement": "be used to endorse or promote products derived from this software",
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": "the above copyright notice and this permission notice shall be included",
    "isc_grant": "permission to use copy modify and (?:or )?distribute this software for any purpose",
    "isc_notice": "provided that the above copyright notice and this permission notice appear in all copies",
    "zlib_grant": "permission is granted to anyone to use this software for any purpose",
    "zlib_origin": "the origin of this software must not be misrepresented",
    "as_is": "software is provided as is",
    "or_later": "or (?:at your option )?(?:any )?later",
    "unlicense": "free and unencumbered software released into the public domain",
    "public_domain": "(?<!not )(?:dedicated to|released into|placed in|is in) the public domain",
    "rights_reserved": "all rights reserved",
    "MIT": f"{_LICENSED_UNDER}mit(?! 0)",
    "ISC": f"{_LICENSED_UNDER}isc",
    "BSD-2-Clause": f"{_LICENSED_UNDER}(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "BSD-3-Clause": f"{_LICENSED_UNDER}(?:bsd 3 clause|3 clause bsd|new bsd)",
    "Apache-2.0": rf"{_LICENSED_UNDER}apache (?:software )?(?:license )?{_VERSION}2(?:\.0)?",
    "MPL-2.0": rf"{_LICENSED_UNDER}(?:mozilla public license|mpl) {_VERSION}2(?:\.0)?",
    "CC0-1.0": f"{_LICENSED_UNDER}(?:cc0|creative commons (?:cc0|zero))",
    **{
        name: f"{_LICENSED_UNDER}(?:gnu )?(?:{title}) ?{_VERSION}{version}"
        for name, (title, version) in _GNU_LICENSES.items()
    },
    **{_cc_license_name(terms): _cc_license_pattern(terms) for terms in _CC_CATEGORIES},
    **{
        f"v{version}": rf"(?<={_CC_BY}[a-z ]{{1,60}})\Q{version}\E"
        for version in _CC_VERSIONS
    },
}

# A rule consumes the sentences it matches, so a longer rule must precede any rule it contains.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        "bsd_grant bsd_source bsd_binary bsd_advertising bsd_endorsement",
    ),
    LicenseRule(
        "BSD-3-Clause", "permissive", "bsd_grant bsd_source bsd_binary bsd_endorsement"
    ),
    LicenseRule("BSD-2-Clause", "permissive", "bsd_grant bsd_source bsd_binary"),
    LicenseRule("MIT", "permissive", "mit_grant mit_notice"),
    LicenseRule("MIT-0", "permissive", "mit_grant as_is"),
    LicenseRule("ISC", "permissive", "isc_grant isc_notice"),
    LicenseRule("0BSD", "permissive", "isc_grant as_is"),
    LicenseRule("Zlib", "permissive", "zlib_grant zlib_origin"),
    LicenseRule("Unlicense", "public_domain", "unlicense public_domain"),
    *(
        LicenseRule(f"{name}-or-later", "copyleft", f"{name} or_later")
        for name in _GNU_LICENSES
    ),
    *(LicenseRule(name, "copyleft", name) for name in (*_GNU_LICENSES, "MPL-2.0")),
    *(
        LicenseRule(
            f"{_cc_license_name(terms)}-{version}",
            category,
            f"{_cc_license_name(terms)} v{version}",
        )
        for terms, category in _CC_CATEGORIES.items()
        for version in _CC_VERSIONS
    ),
    *(
        LicenseRule(_cc_license_name(terms), category, _cc_license_name(terms))
        for terms, category in _CC_CATEGORIES.items()
    ),
    *(
        LicenseRule(name, "permissive", name)
        for name in ("Apache-2.0", "MIT", "ISC", "BSD-3-Clause", "BSD-2-Clause")
    ),
    LicenseRule("CC0-1.0", "public_domain", "CC0-1.0"),
    LicenseRule("Public-Domain", "public_domain", "public_domain"),
    LicenseRule("All-Rights-Reserved", "proprietary", "rights_reserved"),
)
