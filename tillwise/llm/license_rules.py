"""Sentence patterns for public licences and their notices, and the sentence sequences that identify each licence.

Patterns are Java regular expressions over a normalised sentence: lower-case letters and digits, with every run of
other characters collapsed to one space. Licences are named by their SPDX identifiers.
"""

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "restricted",
    "proprietary",
)

# GNU licence family -> (name pattern, category, versions).
_GNU_FAMILIES = {
    "AGPL": ("affero general public license|agpl", "copyleft", ("3.0",)),
    "LGPL": (
        "(?:lesser|library) general public license|lgpl",
        "weak_copyleft",
        ("3.0", "2.1", "2.0"),
    ),
    "GFDL": ("free documentation license|gfdl", "copyleft", ("1.3", "1.2")),
    "GPL": ("general public license|gpl", "copyleft", ("3.0", "2.0", "1.0")),
}

# Patterns for the full names of Creative Commons conditions, and the category of each combination.
_CC_CONDITIONS = {
    "BY": "attribution",
    "NC": "non ?commercial",
    "ND": "no ?deriv(?:ative)?s",
    "SA": "share ?alike",
}
_CC_CATEGORIES = {
    "BY-NC-ND": "restricted",
    "BY-NC-SA": "restricted",
    "BY-NC": "restricted",
    "BY-ND": "restricted",
    "BY-SA": "copyleft",
    "BY": "permissive",
}


def _version_pattern(version: str) -> str:
    """Build a regex for a version number, e.g. `2.0` matches "version 2", "v2.0" and "2" after normalisation."""
    major, minor = version.split(".")
    return rf" ?(?:version |v ?)?{major}" + (
        r"(?: 0|(?! \d\b))" if minor == "0" else f" {minor}"
    )


def _gnu_licenses() -> dict[str, tuple[str, str]]:
    publisher = (
        "(?: [a-z]?gpl)?(?: as published by the free software foundation)?(?: either)?"
    )
    or_later = "(?: of the license)? or (?:at your option )?(?:any )?later(?: version)?"
    return {
        f"{family}-{version}{suffix}": (
            f"(?:gnu )?(?:{name_pattern}){publisher}{_version_pattern(version)}{suffix_pattern}",
            category,
        )
        for family, (name_pattern, category, versions) in _GNU_FAMILIES.items()
        for version in versions
        for suffix, suffix_pattern in (("-or-later", or_later), ("-only", "(?: only)?"))
    }


def _gnu_titles() -> dict[str, str]:
    """Build a pattern for the title of each GNU licence text, including its trailing date."""
    return {
        f"{family}-{version}": rf"gnu (?:{name_pattern}){_version_pattern(version)}(?: \d\d?)? [a-z]+ \d{{4}}"
        for family, (name_pattern, _, versions) in _GNU_FAMILIES.items()
        for version in versions
    }


def _gnu_text_rules() -> list[tuple[str, tuple[str, ...]]]:
    """Map full GNU licence texts to `-only` ids, since "any later version" in the notice template is not a grant."""
    return [
        (f"{name}-only", sentence_ids)
        for name in _gnu_titles()
        for sentence_ids in (
            (f"Title:{name}", "Copyright", "GnuVerbatim"),
            ("GnuSample", f"Notice:{name}-or-later"),
        )
    ]


def _creative_commons_licenses() -> dict[str, tuple[str, str]]:
    def build_name_pattern(code: str) -> str:
        conditions = " ".join(
            f"(?:{part.lower()}|{_CC_CONDITIONS[part]})" for part in code.split("-")
        )
        return f"(?:cc|creative commons) {conditions}(?: license)?"

    return {
        f"CC-{code}-{version}": (
            build_name_pattern(code) + _version_pattern(version),
            category,
        )
        for code, category in _CC_CATEGORIES.items()
        for version in ("4.0", "3.0", "2.0")
    }


# SPDX id -> (pattern for the licence name in a notice, category). The first matching pattern takes precedence.
NAMED_LICENSES = {
    **_gnu_licenses(),
    **_creative_commons_licenses(),
    "Apache-2.0": (
        "apache(?: software)?(?: license)?" + _version_pattern("2.0"),
        "permissive",
    ),
    "Artistic-1.0": (
        "artistic(?: license)?" + _version_pattern("1.0"),
        "weak_copyleft",
    ),
    "Artistic-2.0": (
        "artistic(?: license)?" + _version_pattern("2.0"),
        "weak_copyleft",
    ),
    "BSD-2-Clause": ("bsd 2 clause|2 clause bsd|simplified bsd", "permissive"),
    "BSD-3-Clause": (
        "bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd",
        "permissive",
    ),
    "BSD-4-Clause": ("bsd 4 clause|4 clause bsd|original bsd", "permissive"),
    "BSL-1.0": (
        "(?:boost software license|bsl)" + _version_pattern("1.0"),
        "permissive",
    ),
    "CC0-1.0": ("(?:creative commons )?cc0|creative commons zero", "public_domain"),
    "EPL-1.0": (
        "(?:eclipse public license|epl)" + _version_pattern("1.0"),
        "weak_copyleft",
    ),
    "EPL-2.0": (
        "(?:eclipse public license|epl)" + _version_pattern("2.0"),
        "weak_copyleft",
    ),
    "ISC": ("isc", "permissive"),
    "MIT": ("mit", "permissive"),
    "MPL-1.1": (
        "(?:mozilla public license|mpl)" + _version_pattern("1.1"),
        "weak_copyleft",
    ),
    "MPL-2.0": (
        "(?:mozilla public license|mpl)" + _version_pattern("2.0"),
        "weak_copyleft",
    ),
    "PSF-2.0": (
        "(?:python software foundation|psf)(?: license)?" + _version_pattern("2.0"),
        "permissive",
    ),
    "Unlicense": ("unlicense", "public_domain"),
    "Zlib": ("zlib", "permissive"),
}

# Text that precedes the licence name in a notice.
NOTICE_PREFIX_PATTERN = (
    "(?:(?:licensed|released|distributed|published|available|modify it|modify this document) under"
    "|subject to|governed by|spdx license identifier|^license)"
)
NOTICE_FILLER_PATTERN = (
    "(?: the terms(?: and conditions)? of)?(?: either(?: of)?)?(?: the| an?)?"
)

# Sentence id -> pattern for the phrase that distinguishes that licence sentence.
SENTENCE_PATTERNS = {
    "Negation": "(?:not|never|no longer) (?:be |been )?(?:licensed|released|distributed|published|available|subject"
    "|governed|placed|dedicated)",
    "AllRightsReserved": "all rights reserved",
    "MitGrant": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "MitNotice": "the above copyright notice and this permission notice shall be included in all copies",
    "IscGrant": "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee"
    " is hereby granted provided that the above copyright notice",
    "BsdGrant": "redistribution and use in source and binary forms with or without modification are permitted",
    "BsdSource": "redistributions of source code must retain the above copyright notice",
    "BsdBinary": "redistributions in binary form must reproduce the above copyright notice",
    "BsdAdvertising": "all advertising materials mentioning features or use of this software must display",
    "BsdEndorsement": "be used to endorse or promote products derived from this software without specific prior"
    " written permission",
    "ZlibGrant": "permission is granted to anyone to use this software for any purpose including commercial",
    "ZlibOrigin": "the origin of this software must not be misrepresented",
    "ZlibAltered": "altered source versions must be plainly marked as such and must not be misrepresented",
    "BoostGrant": "permission is hereby granted free of charge to any person or organization obtaining a copy",
    "UnlicenseRelease": "this is free and unencumbered software released into the public domain",
    "UnlicenseGrant": "anyone is free to copy modify publish use compile sell or distribute this software",
    "ApacheLicense": "license shall mean the terms and conditions for use reproduction and distribution as defined by"
    " sections 1 through 9",
    "ApacheLicensor": "licensor shall mean the copyright owner or entity authorized by the copyright owner",
    "PsfParties": "this license agreement is between the python software foundation",
    "PsfGrant": "psf hereby grants licensee a nonexclusive royalty free world wide license",
    "ArtisticIntent": "the copyright holder maintains some semblance of artistic control",
    "ArtisticPackage": "package refers to the collection of files distributed by the copyright holder",
    "Title:EPL-1.0": "^eclipse public license" + _version_pattern("1.0"),
    "Title:EPL-2.0": "^eclipse public license" + _version_pattern("2.0"),
    "EclipseTerms": "the accompanying program is provided under the terms of this eclipse public license",
    **{f"Title:{name}": title for name, title in _gnu_titles().items()},
    "GnuVerbatim": "everyone is permitted to copy and distribute verbatim copies of this license document",
    "GnuSample": "copyright c (?:year|yyyy|19yy) (?:name of author|your name)",
    "Dedication": "(?:released|placed|dedicated) (?:in|into|to) the public domain",
    "AsIs": "is provided (?:by [a-z0-9 ]{1,80}? )?as is (?:without|and any express|and the author)",
    "NoLiability": "in no event (?:shall|will) [a-z0-9 ]{1,120}? be (?:held )?liable",
    "Copyright": r"copyright (?:c )?\d{4}",
}

# Sentence sequences that identify a licence. Longer rules must precede the shorter rules they contain.
TEXT_RULES = (
    (
        "BSD-4-Clause",
        ("BsdGrant", "BsdSource", "BsdBinary", "BsdAdvertising", "BsdEndorsement"),
    ),
    ("BSD-3-Clause", ("BsdGrant", "BsdSource", "BsdBinary", "BsdEndorsement")),
    ("BSD-2-Clause", ("BsdGrant", "BsdSource", "BsdBinary")),
    ("MIT", ("MitGrant", "MitNotice")),
    ("ISC", ("IscGrant", "AsIs")),
    ("Zlib", ("ZlibGrant", "ZlibOrigin", "ZlibAltered")),
    ("BSL-1.0", ("BoostGrant", "AsIs")),
    ("Unlicense", ("UnlicenseRelease", "UnlicenseGrant")),
    ("Apache-2.0", ("ApacheLicense", "ApacheLicensor")),
    ("PSF-2.0", ("PsfParties", "PsfGrant")),
    ("Artistic-1.0", ("ArtisticIntent", "ArtisticPackage")),
    ("EPL-1.0", ("Title:EPL-1.0", "EclipseTerms")),
    ("EPL-2.0", ("Title:EPL-2.0", "EclipseTerms")),
    *_gnu_text_rules(),
    ("LicenseRef-Public-Domain", ("Dedication",)),
)

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
LICENSE_CATEGORIES = {
    **{name: category for name, (_, category) in NAMED_LICENSES.items()},
    "LicenseRef-Public-Domain": "public_domain",
    ALL_RIGHTS_RESERVED: "proprietary",
}
