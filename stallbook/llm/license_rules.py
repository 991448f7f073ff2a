"""Patterns for known licence sentences, and rules that map sentence sequences to licences."""

from __future__ import annotations

from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "unknown",
    "restricted",
    "proprietary",
)

# Prefilter: a sentence is checked only if its lowercased text contains one of these keywords.
LICENSE_KEYWORDS = (
    "licen",
    "rights",
    "copyright",
    "©",
    "reserved",
    "permission",
    "redistribut",
    "warrant",
    "domain",
    "commons",
    "advertising",
    "cc by",
    "cc-by",
    "cc0",
)

# Regex replacements, applied in order, that map equivalent phrases to a canonical form.
NORMALISATION_RULES = (
    (r"©|\(c\)(?= *\d{4})", " copyright "),
    (r"(?<=\d)\+", " or later"),
    (r"(?<!\d)\.|\.(?!\d)", " "),
    (r"[^a-z0-9.]+", " "),
    (r"licenc", "licens"),
    (r"(?:\b|(?<=gpl))(?:version |ver |v ?)?(?<![\d.])(\d)", " $1"),
    (r"(?<=\d)\.0\b", ""),
    (r"  +", " "),
    (
        r"\b(?:released|distributed|published|provided|available|offered) under\b",
        "licensed under",
    ),
    (r"\bunder the terms (?:and conditions )?of\b", "under"),
    (r"\bunder (?:the|an?)\b", "under"),
    (r"\b(?:gnu )?affero general public license\b", "agpl"),
    (r"\b(?:gnu )?(?:lesser|library) general public license\b", "lgpl"),
    (r"\b(?:gnu )?general public license\b", "gpl"),
    (r"\bgnu (?=[al]?gpl)", ""),
    (r" as published by the free software foundation(?: either)?", ""),
    (r"(?: of the license)? or (?:at your option )?any later version", " or later"),
    (r"\bmozilla public license\b", "mpl"),
    (r"\beclipse public license\b", "epl"),
    (r"\bapache (?:software )?license\b", "apache"),
    (r"\bcreative commons zero\b", "cc0"),
    (r"\bcreative commons attribution\b", "cc by"),
    (r"\bnon ?commercial\b", "nc"),
    (r"\bshare ?alike\b", "sa"),
    (r"\bno ?deriv(?:ative)?s\b", "nd"),
)

NEGATION_PATTERN = r"\b(?:not|never|no longer|isn t) (?:be |been )?licensed under\b"

# Matches the text before a granted licence's name. The optional suffix handles "under A or B".
GRANT_PATTERN = r"(?:licensed under|it under|license identifier|^license)(?: .{1,60}? (?:or|and)(?: the)?)?"

# Patterns for normalised sentences, keyed by id. `{}` in an id is filled from the capture group.
SENTENCE_PATTERNS = {
    "copyright": r"copyright \d{4}",
    "all-rights": r"all rights reserved",
    "as-is": r"(?:provided|distributed|licensed) .{0,60}?as is .{0,40}?warrant\w+",
    "public-domain": r"(?:released|placed|dedicated|is) (?:in|into|to) the public domain",
    "unlicense": rf"free and unencumbered software|{GRANT_PATTERN} unlicense",
    "cc0": rf"{GRANT_PATTERN} cc0|cc0 1 universal",
    "mit": rf"{GRANT_PATTERN} mit|^(?:the )?mit license",
    "mit-grant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": r"this permission notice .{0,40}?shall be included in all copies",
    "isc": rf"{GRANT_PATTERN} isc|^isc license",
    "isc-grant": r"distribute this software for any purpose with or without fee is hereby granted",
    "isc-notice": r"this permission notice appear in all copies",
    "bsd-{}": rf"{GRANT_PATTERN} (?=bsd|\d clause bsd)(?:bsd )?([234]) clause",
    "bsd-grant": r"redistribution and use in source and binary forms",
    "bsd-source": r"redistributions of source code must retain",
    "bsd-binary": r"redistributions in binary form must reproduce",
    "bsd-advertising": r"all advertising materials mentioning features",
    "bsd-endorse": r"be used to endorse or promote products",
    "apache-{}": rf"(?:{GRANT_PATTERN} |^)apache (1\.1|2)",
    "apache-comply": r"you may not use this file except in compliance with the license",
    "apache-copy": r"you may obtain a copy of the license at",
    "apache-see": r"see the license for the specific language governing permissions",
    "boost": rf"{GRANT_PATTERN} (?:boost software license|bsl 1)",
    "zlib": rf"{GRANT_PATTERN} zlib",
    "mpl-{}": rf"(?:{GRANT_PATTERN} |subject to the terms of the |^)mpl (1\.1|2)",
    "epl-{}": rf"{GRANT_PATTERN} epl ([12])",
    "gpl-{}": rf"(?:{GRANT_PATTERN} |^)gpl ([123](?: or later)?)",
    "lgpl-{}": rf"(?:{GRANT_PATTERN} |^)lgpl ((?:2\.1|[23])(?: or later)?)",
    "agpl-{}": rf"(?:{GRANT_PATTERN} |^)agpl (3(?: or later)?)",
    "unversioned-{}": rf"{GRANT_PATTERN} ([al]?gpl)(?! \d)",
    "gnu-warranty": r"distributed in the hope that it will be useful",
    "gnu-see": r"see the [al]?gpl for more details",
    "gnu-copy": r"you should have received a copy of the [al]?gpl|www gnu org licenses",
    "cc-{}": rf"(?:{GRANT_PATTERN} |^)cc (by(?: nc)?(?: sa| nd)?(?: \d(?:\.5)?)?)",
}


class LicenseRule(NamedTuple):
    """`sentences` is a regex over space-separated ids; `name` may reference its capture groups."""

    name: str
    category: str
    sentences: str


# "All rights reserved" before a grant is boilerplate, so match it as part of that licence.
_PREAMBLE = "(?:all-rights (?:copyright )?){0,8}"
_BSD = "(?:unknown )?(?:copyright )?(?:all-rights )?bsd-grant bsd-source bsd-binary"


def _build_grant_rule(name: str, category: str, pattern: str) -> LicenseRule:
    return LicenseRule(name, category, f"(?:copyright {_PREAMBLE})?(?:{pattern})")


# Order matters: longer sequences must come before their prefixes.
RULES = (
    _build_grant_rule(
        "BSD-4-Clause", "permissive", f"{_BSD} bsd-advertising bsd-endorse"
    ),
    _build_grant_rule("BSD-3-Clause", "permissive", f"{_BSD} bsd-endorse"),
    _build_grant_rule("BSD-2-Clause", "permissive", _BSD),
    _build_grant_rule("BSD-$1-Clause", "permissive", r"bsd-(\d)"),
    _build_grant_rule("MIT", "permissive", "mit-grant mit-notice|mit"),
    _build_grant_rule("MIT-0", "permissive", "mit-grant as-is"),
    _build_grant_rule("ISC", "permissive", "isc-grant isc-notice|isc"),
    _build_grant_rule("0BSD", "permissive", "isc-grant as-is"),
    _build_grant_rule(
        "Apache-2.0", "permissive", "apache-2(?: apache-comply)?(?: apache-copy)?"
    ),
    _build_grant_rule("Apache-1.1", "permissive", r"apache-1\.1"),
    _build_grant_rule("BSL-1.0", "permissive", "boost"),
    _build_grant_rule("Zlib", "permissive", "zlib"),
    _build_grant_rule("MPL-2.0", "copyleft", "mpl-2"),
    _build_grant_rule("MPL-1.1", "copyleft", r"mpl-1\.1"),
    _build_grant_rule("EPL-$1.0", "copyleft", r"epl-(\d)"),
    _build_grant_rule("LGPL-2.1$1", "copyleft", r"lgpl-2\.1(-or-later|)"),
    _build_grant_rule("LGPL-$1.0$2", "copyleft", r"lgpl-(\d)(-or-later|)"),
    _build_grant_rule("AGPL-$1.0$2", "copyleft", r"agpl-(\d)(-or-later|)"),
    _build_grant_rule("GPL-$1.0$2", "copyleft", r"gpl-(\d)(-or-later|)"),
    _build_grant_rule("LGPL", "copyleft", "unversioned-lgpl"),
    _build_grant_rule("AGPL", "copyleft", "unversioned-agpl"),
    _build_grant_rule("GPL", "copyleft", "unversioned-gpl"),
    _build_grant_rule("CC-$1.0", "restricted", r"cc-(by-n[a-z-]+\d)"),
    _build_grant_rule("CC-$1", "restricted", r"cc-(by-n\S+)"),
    _build_grant_rule("CC-$1.0", "copyleft", r"cc-(by-sa-\d)"),
    _build_grant_rule("CC-$1", "copyleft", r"cc-(by-sa\S*)"),
    _build_grant_rule("CC-$1.0", "permissive", r"cc-(by-\d)"),
    _build_grant_rule("CC-$1", "permissive", r"cc-(by\S*)"),
    _build_grant_rule("CC0-1.0", "public_domain", "cc0"),
    _build_grant_rule("Unlicense", "public_domain", "unlicense(?: public-domain)?"),
    _build_grant_rule("Public-Domain", "public_domain", "public-domain"),
    LicenseRule("All-Rights-Reserved", "proprietary", "all-rights"),
    LicenseRule(
        "Unknown", "unknown", r"(?:mit|isc|bsd)-grant|(?<=^ )[^<]*unknown[^<]*(?= $)"
    ),
)
