"""Sentence patterns and matching rules for license detection.

Sentence patterns are regular expressions over a normalized sentence: lower-case letters and digits
with one space between words, ``licence`` spelled ``license``, and ``v3`` spelled ``version 3``.
"""

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A license and the sentence sequence that identifies it.

    ``sequence`` lists sentence IDs that must appear consecutively. ``A|B`` matches either ID, a
    trailing ``?`` makes a step optional, and ``_`` matches a run of unrecognized sentences.
    """

    license: str
    category: str
    sequence: str


# Prefilter: license sentences contain one of these, so texts with none can skip sentence splitting.
KEYWORDS = "licen right permission redistribution warrant domain under subject governed".split()

_LICENSE_PREFIX_PATTERN = "(?:under|subject to|governed by|identifier|license|or) (?:the terms of )?(?:the |an? )?"
_ANY_WORDS_PATTERN = "(?:[a-z]+ ){0,12}?"
_GPL_PATTERN = "general public license"
_CC_PATTERN = f"{_LICENSE_PREFIX_PATTERN}(?:cc|creative commons) (?:by|attribution)"
_NC = "(?:nc|non ?commercial)"
_SA = "(?:sa|share ?alike)"
_ND = "(?:nd|no ?deriv[a-z]*)"

# Phrases from public licenses and their standard notices, keyed by sentence ID.
SENTENCE_PATTERNS = {
    "COPYRIGHT": "copyright (?:c )?[0-9]{4}",
    "RIGHTS_RESERVED": "all rights reserved",
    "DENIAL": "(?:not|never|no longer) (?:licensed|released|distributed|available) under",
    "MIT_NAMED": f"{_LICENSE_PREFIX_PATTERN}mit license|(?:licensed under|license identifier|license) mit",
    "MIT_GRANT": "permission is hereby granted free of charge to any person obtaining a copy",
    "MIT_NOTICE": "the above copyright notice and this permission notice shall be included",
    "MIT_AS_IS": "the software is provided as is without warranty of any kind",
    "ISC_NAMED": f"{_LICENSE_PREFIX_PATTERN}isc license|license identifier isc",
    "ISC_GRANT": "permission to use copy modify and (?:or )?distribute this software for any",
    "ISC_AS_IS": "the software is provided as is and the authors? disclaims? all warranties",
    "BSD2_NAMED": f"{_LICENSE_PREFIX_PATTERN}(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "BSD3_NAMED": f"{_LICENSE_PREFIX_PATTERN}(?:bsd 3 clause|3 clause bsd|new bsd)",
    "BSD_GRANT": "redistribution and use in source and binary forms with or without modification",
    "BSD_SOURCE": "redistributions of source code must retain the above copyright notice",
    "BSD_BINARY": "redistributions in binary form must reproduce the above copyright notice",
    "BSD_ENDORSE": "derived from this software without specific prior written permission",
    "APACHE2_NAMED": f"{_LICENSE_PREFIX_PATTERN}apache (?:software )?(?:license )?(?:version )?2",
    "APACHE_COPY": "you may obtain a copy of the license at",
    "MPL2_NAMED": f"{_LICENSE_PREFIX_PATTERN}(?:mozilla public license|mpl) (?:version )?2",
    "EPL2_NAMED": f"{_LICENSE_PREFIX_PATTERN}(?:eclipse public license|epl) (?:version )?2",
    "GPL_NAMED": f"{_LICENSE_PREFIX_PATTERN}(?:gnu )?(?:{_GPL_PATTERN}|gpl)",
    "LGPL_NAMED": f"{_LICENSE_PREFIX_PATTERN}(?:gnu )?(?:(?:lesser|library) {_GPL_PATTERN}|lgpl)",
    "AGPL_NAMED": f"{_LICENSE_PREFIX_PATTERN}(?:gnu )?(?:affero {_GPL_PATTERN}|agpl)",
    "GNU_V2": f"(?:{_GPL_PATTERN}|[al]?gpl) (?:{_ANY_WORDS_PATTERN}version )?2(?! 1 )",
    "GNU_V21": f"(?:{_GPL_PATTERN}|[al]?gpl) (?:{_ANY_WORDS_PATTERN}version )?2 1",
    "GNU_V3": f"(?:{_GPL_PATTERN}|[al]?gpl) (?:{_ANY_WORDS_PATTERN}version )?3",
    "GNU_NO_WARRANTY": "in the hope that it will be useful but without any warranty",
    "CC_BY": f"{_CC_PATTERN}(?! (?:{_NC}|{_SA}|{_ND}) )",
    "CC_BY_SA": f"{_CC_PATTERN} {_SA}",
    "CC_BY_ND": f"{_CC_PATTERN} {_ND}",
    "CC_BY_NC": f"{_CC_PATTERN} {_NC}(?! (?:{_SA}|{_ND}) )",
    "CC_BY_NC_SA": f"{_CC_PATTERN} {_NC} {_SA}",
    "CC_BY_NC_ND": f"{_CC_PATTERN} {_NC} {_ND}",
    "CC_V4": "(?:cc|creative commons) (?:by|attribution) (?:[a-z]+ ){0,5}4 0",
    "CC0_NAMED": f"{_LICENSE_PREFIX_PATTERN}(?:cc0|creative commons zero)",
    "UNLICENSE": "free and unencumbered software released into the public domain",
    "PUBLIC_DOMAIN": "(?:released|dedicated|placed) (?:in|into|to) the public domain",
}

_CC_CATEGORIES = {
    "CC_BY_NC_ND": "non-commercial",
    "CC_BY_NC_SA": "non-commercial",
    "CC_BY_NC": "non-commercial",
    "CC_BY_ND": "no-derivatives",
    "CC_BY_SA": "copyleft",
    "CC_BY": "permissive",
}

# Licenses use SPDX names. A match consumes its sentences, so longer rules precede their sub-rules.
RULES = (
    LicenseRule("AGPL-3.0", "copyleft", "AGPL_NAMED GNU_V3"),
    LicenseRule("AGPL", "copyleft", "AGPL_NAMED"),
    LicenseRule("GPL-3.0", "copyleft", "GPL_NAMED GNU_V3 GNU_NO_WARRANTY?"),
    LicenseRule("GPL-2.0", "copyleft", "GPL_NAMED GNU_V2 GNU_NO_WARRANTY?"),
    LicenseRule("GPL", "copyleft", "GPL_NAMED"),
    LicenseRule("LGPL-3.0", "copyleft", "LGPL_NAMED GNU_V3"),
    LicenseRule("LGPL-2.1", "copyleft", "LGPL_NAMED GNU_V21"),
    LicenseRule("LGPL", "copyleft", "LGPL_NAMED"),
    LicenseRule("MPL-2.0", "copyleft", "MPL2_NAMED"),
    LicenseRule("EPL-2.0", "copyleft", "EPL2_NAMED"),
    *(
        LicenseRule(name.replace("_", "-") + suffix, category, name + version)
        for name, category in _CC_CATEGORIES.items()
        for suffix, version in (("-4.0", " CC_V4"), ("", ""))
    ),
    LicenseRule("Apache-2.0", "permissive", "APACHE2_NAMED APACHE_COPY?"),
    LicenseRule(
        "BSD-3-Clause", "permissive", "BSD_GRANT BSD_SOURCE BSD_BINARY BSD_ENDORSE"
    ),
    LicenseRule("BSD-3-Clause", "permissive", "BSD3_NAMED"),
    LicenseRule("BSD-2-Clause", "permissive", "BSD_GRANT BSD_SOURCE BSD_BINARY"),
    LicenseRule("BSD-2-Clause", "permissive", "BSD2_NAMED"),
    LicenseRule("MIT", "permissive", "MIT_GRANT MIT_NOTICE MIT_AS_IS?"),
    LicenseRule("MIT-0", "permissive", "MIT_GRANT MIT_AS_IS"),
    LicenseRule("MIT", "permissive", "MIT_NAMED"),
    LicenseRule("ISC", "permissive", "ISC_GRANT|ISC_NAMED ISC_AS_IS?"),
    LicenseRule("Unlicense", "public-domain", "UNLICENSE PUBLIC_DOMAIN"),
    LicenseRule("CC0-1.0", "public-domain", "PUBLIC_DOMAIN? CC0_NAMED"),
    LicenseRule("public-domain", "public-domain", "PUBLIC_DOMAIN"),
    LicenseRule("all-rights-reserved", "proprietary", "RIGHTS_RESERVED"),
)

# Ordered from most to least restrictive.
CATEGORIES = (
    "proprietary",
    "non-commercial",
    "no-derivatives",
    "copyleft",
    "permissive",
    "public-domain",
)
