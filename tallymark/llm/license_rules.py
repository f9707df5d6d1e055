"""Sentence patterns and matching rules for the licence scanner, based on public licence texts and notices.

Patterns are Java regular expressions applied to normalised sentences: lowercased, with "licence" spelled "license",
and with all punctuation except the dot in a version number collapsed to single spaces.
"""

# A normalised sentence containing any of these terms counts as legal text, even if no pattern below matches it.
LEGAL_TERMS = (
    "licens",
    "copyright",
    "rights reserved",
    "permission",
    "redistribut",
    "warrant",
    "liab",
    "endorse",
    "advertising materials",
    "public domain",
    "creative commons",
    "cc by",
    "cc0",
    "gpl",
    "released under",
    "distributed under",
    "available under",
    "published under",
)

# Prefilter: only text containing a cue is normalised, so every match of LEGAL_TERMS, CLAUSES or GRANT_PATTERN must
# contain one. Each cue lies within a single word, so line breaks and punctuation cannot split it.
CUES = (
    "licens",
    "licenc",
    "copyright",
    "©",
    "reserved",
    "permission",
    "distribut",
    "warrant",
    "liab",
    "endorse",
    "advertising",
    "domain",
    "commons",
    "cc",
    "gpl",
    "gnu",
    "unencumbered",
    "provided",
    "shall",
    "under",
    "terms",
    "governed",
    "covered",
)

# A sentence matching this pattern grants no licence, even if it names one.
NEGATION_PATTERN = (
    r"\b(?:not|never|no longer|isn t|wasn t) (?:be |been )?"
    r"(?:licensed|released|distributed|available|covered) (?:under|by)\b"
)

# Fixed-wording clauses, keyed by identifier, in the order they appear in licences.
CLAUSES = {
    "copyright": r"\bcopyright (?:c |copyright )?\d{4}\b",
    "rights_reserved": r"\ball rights reserved\b",
    "mit_grant": r"permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit_notice": r"the above copyright notice and this permission notice shall be included",
    "isc_grant": r"permission to use copy modify and (?:or )?distribute this software for any purpose with or without",
    "isc_notice": r"provided that the above copyright notice and this permission notice appear in all copies",
    "bsd_grant": r"redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": r"redistributions of source code must retain the above copyright notice",
    "bsd_binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": r"all advertising materials mentioning features or use of this software must display",
    "bsd_endorsement": r"be used to endorse or promote products derived from this software",
    "apache_compliance": r"you may not use this file except in compliance with the license",
    "apache_copy": r"you may obtain a copy of the license at",
    "gnu_warranty": r"is distributed in the hope that it will be useful but without any warranty",
    "gnu_details": r"see the gnu (?:lesser |library |affero )?general public license for more details",
    "gnu_copy": r"you should have received a copy of the gnu",
    "unlicense_grant": r"this is free and unencumbered software",
    "public_domain": r"\b(?:is|are|released|placed|dedicated) (?:in|into|to) the public domain\b",
    "as_is": r"\b(?:provided|distributed) (?:on an |by .{1,80})?as is\b",
    "no_liability": r"\bin no event shall\b",
}

# A licence name only counts if its sentence also contains one of these grant phrases.
GRANT_PATTERN = (
    r"\b(?:licensed|released|distributed|published|available|provided|offered) (?:to you )?under\b|under the terms of"
    r"|subject to the terms of|(?:governed|covered) by|spdx license identifier|^license\b"
)

# Licence name patterns, keyed by identifier. A matching sentence's identifier is suffixed with the version, and with
# a plus sign for "or any later version", e.g. "gpl:2.0+".
_CC_BY = r"(?:\bcc by|creative commons (?:by|attribution))"
_NC = r" (?:nc\b|non ?commercial)"
_SA = r" (?:sa\b|share ?alike)"
_ND = r" (?:nd\b|no ?deriv\w*(?: works)?)"
NAME_PATTERNS = {
    "mit": r"\bmit(?= license| style| or\b| and\b|$)",
    "isc": r"\bisc\b",
    "bsd3": r"\bbsd 3 clause|\b(?:3 clause|new|modified|revised) bsd\b",
    "bsd2": r"\bbsd 2 clause|\b(?:2 clause|simplified) bsd\b",
    "bsd": r"\bbsd\b",
    "apache": r"\bapache\b(?! software foundation)",
    "mpl": r"mozilla public license|\bmpl(?=v?\d|\b)",
    "epl": r"eclipse public license|\bepl(?=v?\d|\b)",
    "agpl": r"affero general public license|\bagpl",
    "lgpl": r"(?:lesser|library) general public license|\blgpl",
    "gpl": r"(?<!affero |lesser |library )general public license|\bgpl",
    "gfdl": r"free documentation license|\bgfdl",
    "cc0": r"\bcc0\b|creative commons zero",
    "cc_by_nc_sa": f"{_CC_BY}{_NC}{_SA}",
    "cc_by_nc_nd": f"{_CC_BY}{_NC}{_ND}",
    "cc_by_nc": f"{_CC_BY}{_NC}(?!{_SA}|{_ND})",
    "cc_by_sa": f"{_CC_BY}{_SA}",
    "cc_by_nd": f"{_CC_BY}{_ND}",
    "cc_by": f"{_CC_BY}(?!{_NC}|{_SA}|{_ND})",
}

# Skips the filler words allowed after a licence name and captures the version number.
VERSION_PATTERN = (
    r"(?: (?:license|software|as|published|by|the|free|foundation|either|version|[al]?gpl)){0,12}"
    r" ?v? ?(\d(?:\.\d)?)(?![\d.])"
)
OR_LATER_PATTERN = r"any later version|\bor (?:later|newer)\b"

# Ordered from least to most restrictive.
KINDS = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "proprietary",
)

# Each rule is (licence name, kind, identifier sequence). "?" marks an optional identifier, and "#" is a version
# placeholder in both the sequence and the name. Rules are applied in order and consume the sentences they match, so a
# longer licence must precede any licence it contains.
RULES = (
    (
        "BSD-4-Clause",
        "permissive",
        "bsd_grant bsd_source bsd_binary bsd_advertising bsd_endorsement",
    ),
    ("BSD-3-Clause", "permissive", "bsd_grant bsd_source bsd_binary bsd_endorsement"),
    ("BSD-2-Clause", "permissive", "bsd_grant bsd_source bsd_binary"),
    ("BSD-3-Clause", "permissive", "bsd3 bsd? bsd:3.0?"),
    ("BSD-2-Clause", "permissive", "bsd2 bsd? bsd:2.0?"),
    ("BSD", "permissive", "bsd"),
    ("MIT", "permissive", "mit_grant mit_notice"),
    ("MIT-0", "permissive", "mit_grant as_is"),
    ("MIT", "permissive", "mit"),
    ("ISC", "permissive", "isc_grant isc_notice"),
    ("0BSD", "permissive", "isc_grant as_is"),
    ("ISC", "permissive", "isc"),
    ("Apache-#", "permissive", "apache:#"),
    ("Apache", "permissive", "apache"),
    ("MPL-#", "copyleft", "mpl:#"),
    ("MPL", "copyleft", "mpl"),
    ("EPL-#", "copyleft", "epl:#"),
    ("EPL", "copyleft", "epl"),
    *(
        (name.upper() + suffix, "copyleft", name + version)
        for name in ("agpl", "lgpl", "gpl", "gfdl")
        for suffix, version in (("-#-or-later", ":#+"), ("-#-only", ":#"), ("", ""))
    ),
    ("Unlicense", "public_domain", "unlicense_grant public_domain"),
    ("CC0-1.0", "public_domain", "cc0:1.0 public_domain?"),
    ("CC0-1.0", "public_domain", "cc0 public_domain?"),
    ("Public-Domain", "public_domain", "public_domain"),
    *(
        (name.upper().replace("_", "-") + suffix, kind, name + version)
        for name, kind in {
            "cc_by": "permissive",
            "cc_by_sa": "copyleft",
            "cc_by_nd": "no_derivatives",
            "cc_by_nc": "non_commercial",
            "cc_by_nc_sa": "non_commercial",
            "cc_by_nc_nd": "non_commercial",
        }.items()
        for suffix, version in (("-#", ":#"), ("", ""))
    ),
    ("All-Rights-Reserved", "proprietary", "rights_reserved"),
)

# Standard copyright header. When it precedes a licence, it is part of that licence and does not imply proprietary.
OPENING_CLAUSES = "copyright rights_reserved"
