"""Sentence patterns for licence detection, and the rules that map sequences of those sentences to licences."""

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A licence and its ordered sentence identifiers. A trailing ``?`` marks a sentence as optional."""

    license: str
    category: str
    sentences: str


# Ordered from most to least restrictive.
CATEGORIES = (
    "reserved",
    "noncommercial",
    "no_derivatives",
    "copyleft",
    "unknown",
    "permissive",
    "public_domain",
)

# Prefilter: every sentence below contains one of these keywords when lowercased, so text without any is skipped.
CUE_KEYWORDS = (
    "licen",
    "right",
    "permission",
    "distribut",
    "warrant",
    "endorse",
    "acknowledg",
    "released",
    "published",
    "available",
    "provided",
    "modify",
    "governed",
    "covered",
    "terms",
    "misrepresent",
)

_UNDER = (
    r"(?:licensed|released|distributed|published|available|provided|modify it|governed|covered)"
    r" (?:under|by) (?:the terms of )?(?:the |an? )?"
)
_NAMED = rf"(?:{_UNDER}|spdx license identifier )"
_VERSION = r"(?: as published by the free software foundation)?(?: either)?(?: version| v)? ?v?"
_GPL = r"(?:gnu general public license|(?:gnu )?gpl)"
_LGPL = r"(?:gnu (?:lesser|library) general public license|(?:gnu )?lgpl)"
_CC_BY = r"(?:cc by|creative commons attribution)"
_NC = r"(?:nc|non ?commercial)"
_ND = r"(?:nd|no ?deriv\w*)"
_SA = r"(?:sa|share ?alike)"

# Patterns for normalised phrases from public licence texts and standard notices. The first matching pattern wins.
SENTENCES = {
    "mit_grant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit_condition": r"the above copyright notice and this permission notice .{0,40}shall be included in all copies",
    "isc_grant": r"permission to use copy modify and (?:or )?distribute this software for any purpose with or without",
    "bsd_grant": r"redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": r"redistributions of source code must retain",
    "bsd_binary": r"redistributions in binary form must reproduce",
    "bsd_advertising": r"all advertising materials mentioning features .{0,80}acknowledge?ment",
    "bsd_endorsement": r"be used to endorse or promote products derived from this software",
    "zlib_grant": r"permission is granted to anyone to use this software for any purpose including commercial",
    "zlib_origin": r"the origin of this software must not be misrepresented",
    "zlib_marking": r"altered source versions must be plainly marked as such and must not be misrepresented",
    "boost_grant": r"permission is hereby granted free of charge to any person or organi[sz]ation obtaining a copy",
    "as_is": r"is provided .{0,60}as is .{0,60}warrant(?:y|ies)",
    "unlicense_grant": r"free and unencumbered software released into the public domain",
    "mpl_2_notice": rf"(?:{_NAMED}|subject to the terms of the )(?:mozilla public license|mpl){_VERSION}2",
    "apache_2_header": rf"{_UNDER}apache license version 2 .{{0,40}}you may not use this file except in compliance",
    "apache_2_notice": rf"{_NAMED}apache(?: software)?(?: license)?{_VERSION}2",
    "agpl_3_notice": rf"{_NAMED}(?:gnu affero general public license|(?:gnu )?agpl){_VERSION}3",
    "lgpl_3_notice": rf"{_NAMED}{_LGPL}{_VERSION}3",
    "lgpl_2_notice": rf"{_NAMED}{_LGPL}{_VERSION}2 1",
    "lgpl_notice": rf"{_NAMED}{_LGPL}",
    "gpl_3_notice": rf"{_NAMED}{_GPL}{_VERSION}3",
    "gpl_2_notice": rf"{_NAMED}{_GPL}{_VERSION}2",
    "gpl_notice": rf"{_NAMED}{_GPL}",
    "gfdl_notice": rf"(?:{_NAMED}|this document under the terms of the )(?:gnu free documentation license|gfdl)",
    "epl_notice": rf"{_NAMED}(?:eclipse public license|epl)",
    "eupl_notice": rf"{_NAMED}(?:european union public license|eupl)",
    "cddl_notice": rf"(?:{_NAMED}|subject to the terms of the )(?:common development and distribution license|cddl)",
    "odbl_notice": rf"{_NAMED}(?:open database license|odbl)",
    "boost_notice": rf"{_NAMED}(?:boost software license|bsl 1 0)",
    "zlib_notice": rf"{_UNDER}zlib license|spdx license identifier zlib",
    "unlicense_notice": rf"{_NAMED}unlicense",
    "mit_0_notice": r"spdx license identifier mit 0",
    "mit_notice": rf"{_UNDER}mit(?: style)? license|(?:licensed under|released under|license identifier) mit",
    "isc_notice": rf"{_NAMED}isc",
    "bsd_3_notice": rf"{_NAMED}(?:bsd 3 clause|3 clause bsd|new bsd)",
    "bsd_2_notice": rf"{_NAMED}(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "bsd_style_header": r"use of this source code is governed by a bsd style license",
    "cc_by_nc_nd_notice": rf"{_NAMED}{_CC_BY} {_NC} {_ND}",
    "cc_by_nc_sa_notice": rf"{_NAMED}{_CC_BY} {_NC} {_SA}",
    "cc_by_nc_notice": rf"{_NAMED}{_CC_BY} {_NC}",
    "cc_by_nd_notice": rf"{_NAMED}{_CC_BY} {_ND}",
    "cc_by_sa_notice": rf"{_NAMED}{_CC_BY} {_SA}",
    "cc_by_notice": rf"{_NAMED}{_CC_BY}",
    "cc0_notice": rf"{_NAMED}(?:cc0|creative commons zero)",
    "rights_reserved": r"all rights reserved",
    "other_notice": r"licensed under|spdx license identifier|(?:released|distributed) under .{1,60} license",
}

# Sentences that do not declare a licence: negations, and the back reference in the Apache notice.
IGNORED = rf"\b(?:not|never|no longer) (?:be |been )?{_UNDER}|\bdistributed under the license\b"

# Earlier rules consume the sentences they match, so a longer rule must precede any rule it contains. The customary
# "All rights reserved" at the top of a licence text adds no restrictions beyond that licence.
_BSD = "rights_reserved? bsd_grant bsd_source bsd_binary"
RULES = (
    LicenseRule(
        "BSD-4-Clause", "permissive", f"{_BSD} bsd_advertising bsd_endorsement as_is?"
    ),
    LicenseRule("BSD-3-Clause", "permissive", f"{_BSD} bsd_endorsement as_is?"),
    LicenseRule("BSD-2-Clause", "permissive", f"{_BSD} as_is?"),
    LicenseRule("MIT", "permissive", "rights_reserved? mit_grant mit_condition as_is?"),
    LicenseRule("MIT-0", "permissive", "rights_reserved? mit_grant as_is"),
    LicenseRule("ISC", "permissive", "rights_reserved? isc_grant as_is?"),
    LicenseRule(
        "Zlib",
        "permissive",
        "rights_reserved? as_is? zlib_grant zlib_origin zlib_marking",
    ),
    LicenseRule("BSL-1.0", "permissive", "rights_reserved? boost_grant as_is?"),
    LicenseRule("Apache-2.0", "permissive", "rights_reserved? apache_2_header"),
    LicenseRule("BSD", "permissive", "rights_reserved? bsd_style_header"),
    LicenseRule("Unlicense", "public_domain", "unlicense_grant as_is?"),
    LicenseRule("MPL-2.0", "copyleft", "mpl_2_notice"),
    LicenseRule("Apache-2.0", "permissive", "apache_2_notice"),
    LicenseRule("AGPL-3.0", "copyleft", "agpl_3_notice"),
    LicenseRule("LGPL-3.0", "copyleft", "lgpl_3_notice"),
    LicenseRule("LGPL-2.1", "copyleft", "lgpl_2_notice"),
    LicenseRule("LGPL", "copyleft", "lgpl_notice"),
    LicenseRule("GPL-3.0", "copyleft", "gpl_3_notice"),
    LicenseRule("GPL-2.0", "copyleft", "gpl_2_notice"),
    LicenseRule("GPL", "copyleft", "gpl_notice"),
    LicenseRule("GFDL", "copyleft", "gfdl_notice"),
    LicenseRule("EPL", "copyleft", "epl_notice"),
    LicenseRule("EUPL", "copyleft", "eupl_notice"),
    LicenseRule("CDDL", "copyleft", "cddl_notice"),
    LicenseRule("ODbL", "copyleft", "odbl_notice"),
    LicenseRule("BSL-1.0", "permissive", "boost_notice"),
    LicenseRule("Zlib", "permissive", "zlib_notice"),
    LicenseRule("Unlicense", "public_domain", "unlicense_notice"),
    LicenseRule("MIT-0", "permissive", "mit_0_notice"),
    LicenseRule("MIT", "permissive", "mit_notice"),
    LicenseRule("ISC", "permissive", "isc_notice"),
    LicenseRule("BSD-3-Clause", "permissive", "bsd_3_notice"),
    LicenseRule("BSD-2-Clause", "permissive", "bsd_2_notice"),
    LicenseRule("CC-BY-NC-ND", "noncommercial", "cc_by_nc_nd_notice"),
    LicenseRule("CC-BY-NC-SA", "noncommercial", "cc_by_nc_sa_notice"),
    LicenseRule("CC-BY-NC", "noncommercial", "cc_by_nc_notice"),
    LicenseRule("CC-BY-ND", "no_derivatives", "cc_by_nd_notice"),
    LicenseRule("CC-BY-SA", "copyleft", "cc_by_sa_notice"),
    LicenseRule("CC-BY", "permissive", "cc_by_notice"),
    LicenseRule("CC0", "public_domain", "cc0_notice"),
    LicenseRule("All-Rights-Reserved", "reserved", "rights_reserved"),
)
