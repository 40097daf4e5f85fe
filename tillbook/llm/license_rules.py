"""Detection rules for common licenses, used by `licenses.scan_licenses`.

A pattern is a Java regular expression over whole lowercase words separated by single spaces, so
"Apache-2.0" is matched as `apache 2 0`. Every match must contain all of its rule's keywords as
whole words, or the keyword prefilter would miss it. Labels use SPDX identifiers where available.
"""

from enum import IntEnum
from typing import NamedTuple


class Priority(IntEnum):
    """Rule specificity. When matches overlap, the higher priority takes precedence."""

    NAME = 1  # A license name without a version, or a general statement.
    VERSION = 2  # A license name and version.
    WORDING = 3  # A sentence from the license text or its standard notice.
    TAG = 4  # An SPDX tag or the license URL.
    DECOY = (
        5  # A known false positive. It has no label and only suppresses other matches.
    )


NAME, VERSION, WORDING, TAG, DECOY = Priority
CONFIDENCE = {NAME: 0.5, VERSION: 0.8, WORDING: 0.95, TAG: 1.0, DECOY: 0.0}


class LicenseRule(NamedTuple):
    label: str | None
    priority: Priority
    keywords: str
    pattern: str


# Phrases that are reported at every occurrence, mapped to their labels.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

_LICENSE = "licen[sc]e"
_VERSION_PREFIX = "(?:version |ver |v ?)?"
_SPDX = f"spdx {_LICENSE} identifier"
_OR_LATER = (
    f"(?: of the {_LICENSE})? or (?:at your option )?(?:any )?(?:later|newer|higher)"
)
_LICENSED_UNDER = "(?:licen[sc]ed|released|distributed|published|available) under"


def _build_gnu_rules(
    abbr: str, keywords: str, name: str, versions: dict[str, str]
) -> list[tuple]:
    """Build the rules for one GNU license. `versions` maps version labels to patterns."""
    fsf_notice = "as published by the free software foundation (?:either )?version"
    rules = []
    for label, version in versions.items():
        only = f"{abbr}-{label}"
        later = f"{abbr}-{label}-or-later"
        major = version[0]
        rules += [
            (later, TAG, f"spdx {abbr}", f"{_SPDX} {abbr} {version} or later"),
            (only, TAG, f"spdx {abbr}", f"{_SPDX} {abbr} {version}"),
            (
                only,
                TAG,
                f"gnu org {abbr}",
                f"gnu org licenses (?:old licenses )?{abbr} {version}",
            ),
            (
                later,
                WORDING,
                f"{keywords} foundation",
                f"{name} {fsf_notice} {version}{_OR_LATER}",
            ),
            (only, WORDING, f"{keywords} foundation", f"{name} {fsf_notice} {version}"),
            (
                later,
                VERSION,
                f"{keywords} or",
                f"{name} (?:{abbr} )?{_VERSION_PREFIX}{version}{_OR_LATER}",
            ),
            (only, VERSION, keywords, f"{name} (?:{abbr} )?{_VERSION_PREFIX}{version}"),
            (
                later,
                VERSION,
                f"{abbr} or",
                f"(?:gnu )?{abbr} {_VERSION_PREFIX}{version}{_OR_LATER}",
            ),
            (only, VERSION, abbr, f"(?:gnu )?{abbr} {_VERSION_PREFIX}{version}"),
            (only, VERSION, f"{abbr}v{major}", f"(?:gnu )?{abbr}v{version}"),
        ]
    return [
        *rules,
        (abbr, NAME, keywords, name),
        (abbr, NAME, abbr, f"(?:gnu )?{abbr}"),
    ]


def _build_cc_rules(terms: str, name_suffix: str) -> list[tuple]:
    """Build the rules for one Creative Commons license, such as `by nc`."""
    label = f"cc-{terms.replace(' ', '-')}"
    name = f"creative commons attribution{name_suffix}"
    return [
        (label, TAG, "creativecommons", f"creativecommons org licenses {terms}"),
        (label, TAG, f"spdx cc {terms}", f"{_SPDX} cc {terms}"),
        (
            label,
            VERSION,
            "commons attribution",
            f"{name} (?:{_LICENSE} )?{_VERSION_PREFIX}[1-4] [05]",
        ),
        (label, VERSION, f"cc {terms}", f"cc {terms} {_VERSION_PREFIX}[1-4] [05]"),
        (label, NAME, "commons attribution", name),
        (label, NAME, f"cc {terms}", f"cc {terms}"),
        (label, NAME, f"commons {terms}", f"creative commons {terms}"),
    ]


_NC = " non ?commercial"
_SA = " share ?alike"
_ND = " no ?deriv(?:s|atives|ative works)"

_FALSE_POSITIVES = [
    (
        None,
        DECOY,
        "not under",
        f"not {_LICENSED_UNDER}(?: the| a| any)?(?: gnu)? [^ ]+",
    ),
    (
        None,
        DECOY,
        "longer under",
        f"no longer {_LICENSED_UNDER}(?: the| a)?(?: gnu)? [^ ]+",
    ),
    (None, DECOY, "incompatible with", "incompatible with(?: the)?(?: gnu)? [^ ]+"),
    (None, DECOY, "gpl compatible", "gpl compatible"),
    (None, DECOY, "not public domain", "not (?:in the )?public domain"),
    (None, DECOY, "public domain", "public domain name(?:s| system)?"),
    (None, DECOY, "cc by", "cc by (?:(?:e ?)?mail|default|mistake|accident)"),
    (None, DECOY, "artistic", f"(?:take|takes|took|taking|some) artistic {_LICENSE}"),
]

_PERMISSIVE = [
    ("mit-0", TAG, "spdx mit", f"{_SPDX} mit 0"),
    ("mit-0", VERSION, "mit attribution", "mit no attribution"),
    ("mit", TAG, "spdx mit", f"{_SPDX} mit"),
    ("mit", TAG, "opensource mit", "opensource org licenses? mit"),
    ("mit", TAG, "mit license org", "mit license org"),
    (
        "mit",
        WORDING,
        "hereby charge",
        "permission is hereby granted free of charge to any person"
        " obtaining a copy of this software",
    ),
    (
        "mit",
        WORDING,
        "substantial portions",
        "included in all copies or substantial portions of",
    ),
    ("mit", NAME, "mit license", "mit (?:x11 |expat |style )?license"),
    ("mit", NAME, "mit licence", "mit licence|licence mit"),
    ("mit", NAME, "mit licensed", "mit licensed"),
    ("mit", NAME, "mit under", f"{_LICENSED_UNDER} (?:the )?mit"),
    ("mit", NAME, "mit licencia", "licencia mit"),
    ("mit", NAME, "mit lizenz", "unter der mit lizenz"),
    ("mit", NAME, "expat", f"expat {_LICENSE}"),
    ("x11", WORDING, "x consortium", "the name of the x consortium shall not be used"),
    ("apache-2.0", TAG, "spdx apache", f"{_SPDX} apache 2 0"),
    ("apache-2.0", TAG, "apache org", "apache org licenses license 2 0"),
    (
        "apache-2.0",
        WORDING,
        "apache under",
        f"licensed under the apache {_LICENSE} {_VERSION_PREFIX}2 0",
    ),
    (
        "apache-2.0",
        WORDING,
        "asf",
        "licensed to the apache software foundation asf under one",
    ),
    (
        "apache-2.0",
        VERSION,
        "apache",
        f"apache (?:software |public )?(?:{_LICENSE} )?{_VERSION_PREFIX}2 0",
    ),
    (
        "apache-2.0",
        VERSION,
        "apache",
        f"apache {_VERSION_PREFIX}2 {_LICENSE}|apache {_LICENSE} {_VERSION_PREFIX}2",
    ),
    ("apache-2.0", VERSION, "asl", f"asl {_VERSION_PREFIX}2 0"),
    (
        "apache-1.1",
        VERSION,
        "apache",
        f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}1 1",
    ),
    ("apache", NAME, "apache", f"apache (?:software )?{_LICENSE}d?"),
    ("bsd-4-clause", TAG, "spdx bsd", f"{_SPDX} bsd 4 clause"),
    (
        "bsd-4-clause",
        WORDING,
        "advertising",
        "all advertising materials mentioning features or",
    ),
    (
        "bsd-4-clause",
        VERSION,
        "bsd",
        "bsd (?:4|four) clause|(?:(?:4|four) clause|original) bsd",
    ),
    ("bsd-3-clause", TAG, "spdx bsd", f"{_SPDX} bsd 3 clause"),
    ("bsd-3-clause", TAG, "opensource bsd", "opensource org licenses? bsd 3 clause"),
    (
        "bsd-3-clause",
        WORDING,
        "endorse promote",
        "be used to endorse or promote products derived",
    ),
    (
        "bsd-3-clause",
        VERSION,
        "bsd clause",
        "bsd (?:3|three) clause|(?:3|three) clause bsd",
    ),
    ("bsd-3-clause", VERSION, "bsd", f"(?:new|modified|revised) bsd {_LICENSE}"),
    (
        "bsd-3-clause-clear",
        VERSION,
        "bsd clear",
        f"clear bsd {_LICENSE}|bsd 3 clause clear",
    ),
    ("bsd-2-clause", TAG, "spdx bsd", f"{_SPDX} bsd 2 clause"),
    ("bsd-2-clause", TAG, "opensource bsd", "opensource org licenses? bsd 2 clause"),
    (
        "bsd-2-clause",
        VERSION,
        "bsd clause",
        "bsd (?:2|two) clause|(?:2|two) clause bsd",
    ),
    ("bsd-2-clause", VERSION, "bsd simplified", f"simplified bsd {_LICENSE}"),
    ("bsd-2-clause", VERSION, "freebsd", f"freebsd {_LICENSE}"),
    ("0bsd", TAG, "spdx 0bsd", f"{_SPDX} 0bsd"),
    ("0bsd", VERSION, "bsd zero", "bsd zero clause|zero clause bsd"),
    (
        "bsd",
        WORDING,
        "redistribution binary",
        "redistribution and use in source and binary forms",
    ),
    ("bsd", NAME, "bsd", f"bsd (?:style |like )?{_LICENSE}d?"),
    ("isc", TAG, "spdx isc", f"{_SPDX} isc"),
    (
        "isc",
        WORDING,
        "fee hereby",
        "for any purpose with or without fee is hereby granted",
    ),
    ("isc", NAME, "isc", f"isc {_LICENSE}"),
    ("zlib", TAG, "spdx zlib", f"{_SPDX} zlib"),
    (
        "zlib",
        WORDING,
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    ("zlib", NAME, "zlib", f"zlib (?:libpng )?{_LICENSE}"),
    ("libpng", NAME, "png reference", f"png reference library {_LICENSE}"),
    ("bsl-1.0", TAG, "spdx bsl", f"{_SPDX} bsl 1 0"),
    ("bsl-1.0", TAG, "boost org", "boost org license 1 0"),
    (
        "bsl-1.0",
        VERSION,
        "boost software",
        f"boost software {_LICENSE}(?: {_VERSION_PREFIX}1 0)?",
    ),
    (
        "psf-2.0",
        VERSION,
        "python foundation",
        f"python software foundation {_LICENSE}(?: {_VERSION_PREFIX}2)?",
    ),
    ("psf-2.0", NAME, "psf", f"psf {_LICENSE}"),
    (
        "php-3.01",
        VERSION,
        "php",
        f"php {_LICENSE} {_VERSION_PREFIX}3 01?|version 3 01? of the php {_LICENSE}",
    ),
    ("ruby", NAME, "ruby", f"ruby (?:s )?{_LICENSE}"),
    ("postgresql", NAME, "postgresql", f"postgresql {_LICENSE}"),
    (
        "openssl",
        WORDING,
        "openssl developed",
        "software developed by the openssl project",
    ),
    ("openssl", NAME, "openssl", f"openssl {_LICENSE}"),
    ("oldap", NAME, "openldap", f"openldap public {_LICENSE}"),
    ("curl", NAME, "curl", f"curl {_LICENSE}"),
    ("ncsa", NAME, "ncsa", f"ncsa (?:open source )?{_LICENSE}"),
    (
        "w3c",
        NAME,
        "w3c",
        f"w3c (?:software|document)(?: and document)?(?: notice and)? {_LICENSE}",
    ),
    ("unicode", NAME, "unicode", f"unicode (?:inc )?{_LICENSE}"),
    ("icu", NAME, "icu", f"icu {_LICENSE}"),
    ("upl-1.0", VERSION, "universal permissive", f"universal permissive {_LICENSE}"),
    (
        "afl-3.0",
        VERSION,
        "academic free",
        f"academic free {_LICENSE} (?:afl )?{_VERSION_PREFIX}3 0",
    ),
    ("afl", NAME, "academic free", f"academic free {_LICENSE}"),
    (
        "ecl-2.0",
        VERSION,
        "educational community",
        f"educational community {_LICENSE} {_VERSION_PREFIX}2 0",
    ),
    ("zpl", NAME, "zope", f"zope public {_LICENSE}"),
    ("blueoak-1.0.0", VERSION, "blue oak", f"blue oak model {_LICENSE}"),
    (
        "mulanpsl-2.0",
        VERSION,
        "mulan",
        f"mulan (?:psl|permissive software {_LICENSE}) {_VERSION_PREFIX}2",
    ),
    (
        "hpnd",
        NAME,
        "historical disclaimer",
        "historical permission notice and disclaimer",
    ),
    ("ftl", NAME, "freetype", f"freetype (?:project )?{_LICENSE}"),
    ("ijg", WORDING, "jpeg independent", "on the work of the independent jpeg group"),
    ("imagemagick", NAME, "imagemagick", f"imagemagick {_LICENSE}"),
    ("ms-pl", NAME, "microsoft public", f"microsoft public {_LICENSE}"),
    ("ms-pl", TAG, "spdx ms pl", f"{_SPDX} ms pl"),
    ("artistic-2.0", TAG, "spdx artistic", f"{_SPDX} artistic 2 0"),
    ("artistic-2.0", VERSION, "artistic", f"artistic {_LICENSE} {_VERSION_PREFIX}2 0"),
    ("artistic-1.0-perl", WORDING, "perl itself", "same terms as perl (?:5 )?itself"),
    ("artistic", NAME, "artistic", f"the (?:perl )?artistic {_LICENSE}"),
    (
        "fsfap",
        WORDING,
        "medium royalty",
        "are permitted in any medium without royalty provided",
    ),
    ("json", WORDING, "good evil", "the software shall be used for good not evil"),
    ("beerware", WORDING, "beer return", "you can buy me a beer in return"),
    ("beerware", NAME, "beer ware", f"beer ware {_LICENSE}"),
    (
        "wtfpl",
        WORDING,
        "want public",
        f"do what the [^ ]+ you want to public {_LICENSE}",
    ),
    ("wtfpl", NAME, "wtfpl", "wtfpl"),
]

_COPYLEFT = [
    *_build_gnu_rules(
        "agpl",
        "affero",
        f"(?:gnu )?affero general public {_LICENSE}",
        {"3.0": "3(?: 0)?"},
    ),
    *_build_gnu_rules(
        "lgpl",
        "general public",
        f"(?:gnu )?(?:lesser|library) general public {_LICENSE}",
        {"2.1": "2 1", "2.0": "2(?: 0)?", "3.0": "3(?: 0)?"},
    ),
    *_build_gnu_rules(
        "gpl",
        "general public",
        f"(?:gnu )?general public {_LICENSE}",
        {"2.0": "2(?: 0)?", "3.0": "3(?: 0)?"},
    ),
    ("gpl", NAME, "gnu publique", "licence publique générale gnu"),
    ("gpl", NAME, "gnu licencia", "licencia pública general (?:de )?gnu"),
    ("agpl", NAME, "affero gpl", "(?:gnu )?affero gpl"),
    ("lgpl", NAME, "lesser gpl", "(?:gnu )?lesser gpl"),
    ("classpath-exception", NAME, "classpath exception", "classpath exception"),
    ("gcc-exception", NAME, "gcc exception", "gcc runtime library exception"),
    ("llvm-exception", NAME, "llvm", "with llvm exceptions?"),
    ("mpl-2.0", TAG, "spdx mpl", f"{_SPDX} mpl 2 0"),
    ("mpl-2.0", TAG, "mozilla org", "mozilla org mpl 2 0"),
    (
        "mpl-2.0",
        WORDING,
        "mpl distributed",
        "if a copy of the mpl was not distributed with this",
    ),
    (
        "mpl-2.0",
        VERSION,
        "mozilla",
        f"mozilla public {_LICENSE} (?:mpl )?{_VERSION_PREFIX}2(?: 0)?",
    ),
    ("mpl-2.0", VERSION, "mpl", f"mpl {_VERSION_PREFIX}2(?: 0)?"),
    (
        "mpl-1.1",
        VERSION,
        "mozilla",
        f"mozilla public {_LICENSE} (?:mpl )?{_VERSION_PREFIX}1 1",
    ),
    ("mpl-1.1", VERSION, "mpl", f"mpl {_VERSION_PREFIX}1 1"),
    ("mpl", NAME, "mozilla", f"mozilla public {_LICENSE}"),
    ("npl", NAME, "netscape", f"netscape public {_LICENSE}"),
    ("epl-2.0", TAG, "spdx epl", f"{_SPDX} epl 2 0"),
    ("epl-2.0", TAG, "eclipse epl", "eclipse org legal epl (?:2 0|v20)"),
    (
        "epl-2.0",
        VERSION,
        "eclipse",
        f"eclipse public {_LICENSE} (?:epl )?{_VERSION_PREFIX}2(?: 0)?",
    ),
    ("epl-1.0", TAG, "eclipse epl", "eclipse org legal epl v10"),
    (
        "epl-1.0",
        VERSION,
        "eclipse",
        f"eclipse public {_LICENSE} (?:epl )?{_VERSION_PREFIX}1(?: 0)?",
    ),
    ("epl", NAME, "eclipse", f"eclipse public {_LICENSE}"),
    ("cpl-1.0", NAME, "common public", f"common public {_LICENSE}"),
    ("cpal-1.0", NAME, "common attribution", f"common public attribution {_LICENSE}"),
    ("ipl-1.0", NAME, "ibm public", f"ibm public {_LICENSE}"),
    (
        "cddl",
        NAME,
        "development distribution",
        f"common development and distribution {_LICENSE}",
    ),
    ("cddl", VERSION, "cddl", f"cddl {_VERSION_PREFIX}1 [01]"),
    ("cddl", WORDING, "cddl header", "cddl header start"),
    ("eupl-1.2", VERSION, "eupl", f"eupl {_VERSION_PREFIX}1 2"),
    ("eupl-1.1", VERSION, "eupl", f"eupl {_VERSION_PREFIX}1 1"),
    ("eupl", NAME, "european union", f"european union public {_LICENSE}"),
    ("eupl", NAME, "eupl", "eupl"),
    ("cecill-b", VERSION, "cecill b", "cecill b"),
    ("cecill-c", VERSION, "cecill c", "cecill c"),
    ("cecill", NAME, "cecill", f"cecill (?:free software )?{_LICENSE}|licence cecill"),
    (
        "osl-3.0",
        VERSION,
        "open software",
        f"open software {_LICENSE} (?:osl )?{_VERSION_PREFIX}3 0",
    ),
    ("osl", NAME, "open software", f"open software {_LICENSE}"),
    ("ms-rl", NAME, "microsoft reciprocal", f"microsoft reciprocal {_LICENSE}"),
    ("rpl", NAME, "reciprocal public", f"reciprocal public {_LICENSE}"),
    ("apsl", NAME, "apple source", f"apple public source {_LICENSE}"),
    ("qpl-1.0", NAME, "q public", f"q public {_LICENSE}"),
    ("spl-1.0", NAME, "sun public", f"sun public {_LICENSE}"),
    ("erlpl-1.1", NAME, "erlang", f"erlang public {_LICENSE}"),
    ("lppl", NAME, "latex project", f"latex project public {_LICENSE}"),
    ("sleepycat", NAME, "sleepycat", f"sleepycat (?:public )?{_LICENSE}"),
    ("vim", NAME, "vim", f"vim {_LICENSE}"),
    ("nasa-1.3", NAME, "nasa agreement", "nasa open source agreement"),
    ("cern-ohl", NAME, "cern", f"cern (?:ohl|open hardware {_LICENSE})"),
]

_CONTENT = [
    *_build_cc_rules("by nc nd", _NC + _ND),
    *_build_cc_rules("by nc sa", _NC + _SA),
    *_build_cc_rules("by nc", _NC),
    *_build_cc_rules("by nd", _ND),
    *_build_cc_rules("by sa", _SA),
    *_build_cc_rules("by", ""),
    ("cc", NAME, "commons namensnennung", "creative commons namensnennung"),
    (
        "cc",
        NAME,
        "commons",
        "(?:licencia|licence|licenza|licença) creative commons(?! attr| by)",
    ),
    ("cc", NAME, "commons", f"creative commons (?:public )?{_LICENSE}"),
    (
        "gfdl-1.3",
        VERSION,
        "documentation",
        f"(?:gnu )?free documentation {_LICENSE} {_VERSION_PREFIX}1 3",
    ),
    (
        "gfdl-1.2",
        VERSION,
        "documentation",
        f"(?:gnu )?free documentation {_LICENSE} {_VERSION_PREFIX}1 2",
    ),
    ("gfdl", WORDING, "invariant", "with no invariant sections"),
    ("gfdl", NAME, "documentation", f"(?:gnu )?free documentation {_LICENSE}"),
    ("gfdl", NAME, "gfdl", "gfdl"),
    ("ofl-1.1", TAG, "sil ofl", "scripts sil org ofl"),
    ("ofl-1.1", VERSION, "font", f"(?:sil )?open font {_LICENSE} {_VERSION_PREFIX}1 1"),
    ("ofl", NAME, "font", f"(?:sil )?open font {_LICENSE}"),
    ("lal", NAME, "art", f"free art {_LICENSE}|licence art libre"),
    ("opubl-1.0", NAME, "open publication", f"open publication {_LICENSE}"),
    ("ogl-game", NAME, "open game", f"open game {_LICENSE}"),
    ("odbl-1.0", TAG, "opendatacommons", "opendatacommons org licenses odbl"),
    ("odbl-1.0", NAME, "open database", f"open database {_LICENSE}"),
    ("odbl-1.0", NAME, "odbl", "odbl"),
    ("odc-by-1.0", TAG, "opendatacommons", "opendatacommons org licenses by"),
    ("odc-by-1.0", NAME, "data commons", f"open data commons attribution {_LICENSE}"),
    ("odc-by-1.0", NAME, "odc", "odc by"),
    (
        "cdla-permissive",
        NAME,
        "permissive",
        f"(?:cdla|community data {_LICENSE} agreement) permissive",
    ),
    (
        "cdla-sharing",
        NAME,
        "sharing",
        f"(?:cdla|community data {_LICENSE} agreement) sharing",
    ),
    ("ogl-canada", VERSION, "government canada", f"open government {_LICENSE} canada"),
    (
        "ogl-uk",
        VERSION,
        "open government",
        f"open government {_LICENSE} {_VERSION_PREFIX}[1-3] 0",
    ),
    ("ogl", NAME, "open government", f"open government {_LICENSE}"),
    ("opl-uk", NAME, "open parliament", f"open parliament {_LICENSE}"),
    ("etalab", NAME, "ouverte", "licence ouverte"),
    ("dl-de", NAME, "datenlizenz", "datenlizenz deutschland"),
    ("nlod", NAME, "norwegian", f"norwegian {_LICENSE} for open government data"),
    ("gutenberg", NAME, "gutenberg", f"project gutenberg (?:tm )?{_LICENSE}"),
]

_PUBLIC_DOMAIN = [
    ("cc0-1.0", TAG, "publicdomain zero", "creativecommons org publicdomain zero"),
    ("cc0-1.0", TAG, "spdx cc0", f"{_SPDX} cc0"),
    (
        "cc0-1.0",
        WORDING,
        "waived",
        "has waived all copyright and related or neighbou?ring rights",
    ),
    ("cc0-1.0", VERSION, "cc0", "cc0 1 0"),
    ("cc0-1.0", NAME, "cc0", "cc0"),
    ("cc0-1.0", NAME, "commons zero", "creative commons zero"),
    ("cc-pdm", TAG, "publicdomain mark", "creativecommons org publicdomain mark"),
    ("cc-pdm", NAME, "domain mark", "public domain mark"),
    ("pddl-1.0", NAME, "domain dedication", f"public domain dedication and {_LICENSE}"),
    ("unlicense", TAG, "unlicense", f"unlicense org|{_SPDX} unlicense"),
    (
        "unlicense",
        WORDING,
        "unencumbered",
        "unencumbered software released into the public domain",
    ),
    ("unlicense", NAME, "unlicense", "the unlicense"),
    ("blessing", WORDING, "blessing", "in place of a legal notice here is a blessing"),
    (
        "us-government",
        NAME,
        "government work",
        "work of the (?:united states|u s) government",
    ),
    ("public-domain", NAME, "public domain", "(?:is|are|placed) in the public domain"),
    (
        "public-domain",
        NAME,
        "public domain",
        "(?:released|dedicated) (?:in)?to the public domain",
    ),
    ("public-domain", NAME, "known restrictions", "no known copyright restrictions"),
    ("public-domain", NAME, "gemeinfrei", "ist gemeinfrei"),
    ("public-domain", NAME, "domaine", "dans le domaine public"),
    ("public-domain", NAME, "dominio", "(?:de|en el) dominio público"),
]

_RESTRICTED = [
    ("sspl-1.0", NAME, "server side", f"server side public {_LICENSE}"),
    ("busl-1.1", TAG, "spdx busl", f"{_SPDX} busl 1 1"),
    ("busl-1.1", NAME, "business source", f"business source {_LICENSE}"),
    (
        "elastic-2.0",
        VERSION,
        "elastic",
        f"elastic {_LICENSE} {_VERSION_PREFIX}2(?: 0)?",
    ),
    ("fsl", NAME, "functional source", f"functional source {_LICENSE}"),
    ("commons-clause", NAME, "commons clause", "commons clause"),
    (
        "polyform",
        NAME,
        "polyform",
        "polyform (?:noncommercial|small business|strict|shield)",
    ),
    ("prosperity", NAME, "prosperity", f"prosperity public {_LICENSE}"),
    ("hippocratic", NAME, "hippocratic", f"hippocratic {_LICENSE}"),
    ("openrail", NAME, "openrail", "openrail(?: m)?"),
    ("openrail", NAME, "responsible ai", f"responsible ai {_LICENSE}"),
    ("eula", NAME, "end user agreement", f"end user {_LICENSE} agreement"),
    (
        "proprietary",
        WORDING,
        "strictly prohibited",
        "unauthori[sz]ed (?:copying|reproduction|use)"
        "(?: [^ ]+){0,8}? is strictly prohibited",
    ),
    ("proprietary", WORDING, "reproduced", "no part of this [^ ]+ may be reproduced"),
    (
        "proprietary",
        WORDING,
        "rewritten",
        "may not be published broadcast rewritten or",
    ),
    (
        "proprietary",
        NAME,
        "proprietary confidential",
        "proprietary (?:and )?confidential",
    ),
    (
        "proprietary",
        NAME,
        "proprietary confidential",
        "confidential (?:and )?proprietary",
    ),
    (
        "non-commercial",
        NAME,
        "commercial only",
        "for non commercial (?:use|purposes) only",
    ),
    ("non-commercial", NAME, "commercial not", "not for commercial (?:use|purposes)"),
    ("non-commercial", NAME, "personal only", "for personal use only"),
    (
        "research-only",
        NAME,
        "research only",
        "for (?:academic )?research (?:use|purposes) only",
    ),
    (
        "no-redistribution",
        NAME,
        "redistribute",
        "(?:do|may) not (?:copy or )?redistribute",
    ),
    ("no-mining", NAME, "mining", "(?:rights|those) for text and data mining"),
    (
        "no-mining",
        NAME,
        "train",
        "not be used to train (?:ai|artificial|machine learning)",
    ),
    ("reserved", NAME, "vorbehalten", "alle rechte vorbehalten"),
    ("reserved", NAME, "droits", "tous droits r[eé]serv[eé]s"),
    ("reserved", NAME, "derechos", "todos los derechos reservados"),
    ("reserved", NAME, "direitos", "todos os direitos reservados"),
    ("reserved", NAME, "diritti", "tutti i diritti riservati"),
    ("reserved", NAME, "voorbehouden", "alle rechten voorbehouden"),
    ("copyright", NAME, "copyright", "copyright (?:c |© ?)?(?:19|20)[0-9][0-9]"),
    ("copyright", NAME, "©", "© (?:19|20)[0-9][0-9]"),
]

RULES = tuple(
    LicenseRule(*rule)
    for family in (
        _FALSE_POSITIVES,
        _PERMISSIVE,
        _COPYLEFT,
        _CONTENT,
        _PUBLIC_DOMAIN,
        _RESTRICTED,
    )
    for rule in family
)
