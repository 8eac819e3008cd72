"""License detection rules that match license names, URLs, SPDX tags and license text.

Patterns run on normalized text: lowercase words separated by single spaces, with no ASCII punctuation, so "GPL-2.0"
becomes "gpl 2 0". They must match whole words. Labels follow the SPDX identifiers, lowercased without a trailing ".0".
"""

from collections.abc import Iterator
from dataclasses import dataclass

# Match priorities. A higher value means more confidence that the license applies.
MENTION = 40
NAME = 70
VERSIONED = 80
ADDRESS = 85
WORDING = 95
TAG = 100


@dataclass(frozen=True)
class Signature:
    """A detection rule. Texts are prefiltered by ``keywords``, so every match of ``pattern`` must contain one."""

    label: str
    keywords: tuple[str, ...]
    pattern: str
    priority: int


def _rules(priority: int, *rows: tuple[str, str, str]) -> list[Signature]:
    return [
        Signature(label, tuple(keywords.split()), pattern, priority)
        for label, keywords, pattern in rows
    ]


_LICENSE = "licen[sc]e"
_GPL = f"(?:general public {_LICENSE}|gpl)"
_V = "(?:version |v ?)?"

# Exact phrases for the three most common notices.
BASE_PHRASES = _rules(
    VERSIONED,
    ("mit", "mit", "under the mit license"),
    ("apache-2", "apache", "apache license version 2"),
    ("cc-by-nc", "nc", "cc by nc"),
)

# Excerpts from license texts and standard headers.
_LICENSE_TEXT_RULES = _rules(
    WORDING,
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
    ),
    (
        "mit",
        "substantial",
        "this permission notice shall be included in all copies or substantial portions",
    ),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    (
        "isc",
        "hereby",
        "permission to use copy modify and(?: or)? distribute this software for any purpose "
        "with or without fee is hereby granted provided that",
    ),
    (
        "0bsd",
        "hereby",
        "for any purpose with or without fee is hereby granted the software is provided as is",
    ),
    (
        "hpnd",
        "hereby",
        "distribute this software and its documentation for any purpose and without fee is hereby",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "neither the names? of (?:[^ ]+ ){1,20}?may be used to endorse or promote",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "apache-2",
        "apache",
        "apache license version 2 0 the license you may not use this file except in compliance",
    ),
    (
        "apache-2",
        "asf",
        "licensed to the apache software foundation asf under one or more contributor",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "bsl-1",
        "hereby",
        "permission is hereby granted free of charge to any person or organization obtaining",
    ),
    ("ncsa", "restriction", "to deal with the software without restriction"),
    (
        "postgresql",
        "fee",
        "for any purpose without fee and without a written agreement is hereby granted",
    ),
    (
        "unlicense",
        "unencumbered",
        "this is free and unencumbered software released into the public domain",
    ),
    ("cc0-1", "waived", "has waived all copyright and related or neighbou?ring rights"),
    (
        "mpl-2",
        "mozilla",
        "this source code form is subject to the terms of the mozilla public license v 2 0",
    ),
    (
        "epl-1",
        "eclipse",
        "are made available under the terms of the eclipse public license v1 0",
    ),
    (
        "openssl",
        "openssl",
        "this product includes software developed by the openssl project",
    ),
    ("json", "evil", "the software shall be used for good not evil"),
    ("beerware", "beer", "you think this stuff is worth it you can buy me a beer"),
    (
        "fsfap",
        "royalty",
        "are permitted in any medium without royalty provided the copyright notice",
    ),
    (
        "ofl-1.1",
        "font",
        "neither the font software nor any of its individual components",
    ),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    ("unicode", "unicode", "obtaining a copy of the unicode data files"),
    (
        "proprietary",
        "unauthorized unauthorised",
        "unauthori[sz]ed (?:copying|reproduction|use|distribution) "
        "(?:[^ ]+ ){0,12}?(?:is|are) (?:strictly )?prohibited",
    ),
    (
        "all-rights-reserved",
        "reproduced",
        "no part of this (?:book|work|publication|document) may be reproduced",
    ),
)

_URL_RULES = _rules(
    ADDRESS,
    ("mit", "mit", "opensource org licenses? mit|mit license org"),
    ("apache-2", "apache", "apache org licenses license 2 0"),
    ("bsd-2-clause", "bsd", "opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", "bsd", "opensource org licenses? bsd 3 clause"),
    ("isc", "isc", "opensource org licenses? isc"),
    ("bsl-1", "boost", "boost org license 1 0"),
    ("mpl-2", "mozilla", "mozilla org (?:en us )?mpl 2 0"),
    ("epl-1", "eclipse", "eclipse org legal epl v10"),
    ("epl-2", "eclipse", "eclipse org legal epl (?:v20|2 0)"),
    ("unlicense", "unlicense", "unlicense org"),
    ("wtfpl", "wtfpl", "wtfpl net"),
    ("ofl-1.1", "sil openfontlicense", "scripts sil org ofl|openfontlicense org"),
    ("cc0-1", "creativecommons", "creativecommons org publicdomain zero 1 0"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark 1 0"),
    ("odbl-1", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by-1", "opendatacommons", "opendatacommons org licenses by"),
    ("pddl-1", "opendatacommons", "opendatacommons org licenses pddl"),
    (
        "ogl-uk",
        "nationalarchives",
        "nationalarchives gov uk doc open government licence",
    ),
)

_NAME_RULES = _rules(
    NAME,
    (
        "mit",
        "mit expat",
        f"(?:mit|expat)(?: x11)?(?: style)? {_LICENSE}d?|(?:{_LICENSE}|licencia) mit",
    ),
    ("mit", "mit", "unter der mit lizenz"),
    ("mit-0", "mit", f"mit no attribution|mit 0 {_LICENSE}"),
    ("x11", "x11", f"x11 {_LICENSE}"),
    ("isc", "isc", f"isc {_LICENSE}d?|{_LICENSE} isc"),
    ("bsd", "bsd", f"bsd(?: style| like)? {_LICENSE}d?|{_LICENSE} bsd"),
    ("0bsd", "bsd 0bsd", f"(?:bsd zero clause|zero clause bsd|0bsd)(?: {_LICENSE})?"),
    ("zlib", "zlib", f"zlib(?: libpng)? {_LICENSE}"),
    ("bsl-1", "boost", f"boost software {_LICENSE}(?: {_V}1 0)?"),
    ("busl-1.1", "business", f"business source {_LICENSE}(?: {_V}1 1)?"),
    ("sspl-1", "server sspl", f"server side public {_LICENSE}|sspl {_V}1"),
    ("elastic-2", "elastic", f"elastic {_LICENSE} {_V}2(?: 0)?"),
    ("commons-clause", "commons", f"commons clause(?: {_LICENSE} condition)?"),
    ("polyform-noncommercial", "polyform", "polyform non ?commercial"),
    ("polyform-shield", "polyform", "polyform shield"),
    ("psf-2", "python psf", f"(?:python software foundation|psf) {_LICENSE}"),
    ("php", "php", f"php {_LICENSE}"),
    ("ruby", "ruby", f"ruby(?: s)? {_LICENSE}"),
    ("artistic", "perl", "under the same terms as perl itself"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("openssl", "openssl ssleay", f"(?:openssl|ssleay) {_LICENSE}"),
    ("curl", "curl", f"curl {_LICENSE}"),
    ("vim", "vim", f"vim {_LICENSE}"),
    ("ncsa", "ncsa", f"ncsa open source {_LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software|document)(?: notice)?(?: and(?: document)?)? {_LICENSE}",
    ),
    ("unicode", "unicode", f"unicode(?: inc)? {_LICENSE}"),
    ("ms-pl", "microsoft", f"microsoft public {_LICENSE}"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {_LICENSE}"),
    ("upl-1", "permissive", f"universal permissive {_LICENSE}"),
    ("blueoak-1", "oak", f"blue oak model {_LICENSE}"),
    ("mulanpsl-2", "mulan", f"mulan (?:psl|permissive software {_LICENSE})"),
    ("ipl-1", "ibm", f"ibm public {_LICENSE}"),
    ("qpl-1", "q qpl", f"q public {_LICENSE}|qpl {_V}1"),
    ("sleepycat", "sleepycat", f"sleepycat {_LICENSE}"),
    ("nasa-1.3", "nasa", "nasa open source agreement"),
    ("cecill", "cecill", f"(?:{_LICENSE} )?cecill(?: [bc])?(?: {_LICENSE})?"),
    ("unlicense", "unlicense", "the unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("beerware", "beerware beer", f"beer ?ware {_LICENSE}"),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE}"),
    ("openrail", "openrail rail", f"open ?rail m|(?:open)?rail {_LICENSE}"),
    ("ofl-1.1", "font ofl", f"(?:sil )?open font {_LICENSE}|sil ofl"),
    ("odbl-1", "database odbl", f"open database {_LICENSE}|odbl"),
    ("odc-by-1", "commons odc", f"open data commons attribution {_LICENSE}|odc by"),
    ("pddl-1", "dedication pddl", f"public domain dedication and {_LICENSE}|odc pddl"),
    (
        "cdla-permissive",
        "permissive",
        f"(?:community data {_LICENSE} agreement|cdla) permissive",
    ),
    (
        "cdla-sharing",
        "sharing",
        f"(?:community data {_LICENSE} agreement|cdla) sharing",
    ),
    ("ogl-uk", "government", f"open government {_LICENSE}"),
    ("ogl-canada", "canada", f"open government {_LICENSE} canada"),
    ("etalab-2", "ouverte etalab", f"licence ouverte|etalab open {_LICENSE}"),
    ("dl-de-by-2", "datenlizenz", "datenlizenz deutschland(?: –)? namensnennung"),
    ("lal", "art", f"licence art libre|free art {_LICENSE}"),
    ("cc0-1", "cc0 commons", "cc0(?: 1 0)?(?: universal)?|creative commons zero"),
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated|put|is) (?:in|into|to) the public domain",
    ),
    (
        "public-domain",
        "gemeinfrei domaine dominio",
        "gemeinfrei|dans le domaine public|(?:de|en el) dominio público",
    ),
    ("all-rights-reserved", "reserved", "all rights (?:are )?reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "droits", "tous (?:les )?droits r[ée]serv[ée]s"),
    (
        "all-rights-reserved",
        "reservados",
        "todos l?os (?:derechos|direitos) reservados",
    ),
    ("all-rights-reserved", "riservati", "tutti i diritti (?:sono )?riservati"),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("proprietary", "agreement", f"end user {_LICENSE} agreement"),
    (
        "non-commercial",
        "commercial noncommercial",
        "for (?:personal (?:and )?)?non ?commercial (?:use|purposes) only",
    ),
    ("research-only", "research", "for (?:academic )?research (?:use|purposes) only"),
)

_BSD_CLAUSE_RULES = _rules(
    VERSIONED,
    (
        "bsd-2-clause",
        "bsd",
        f"(?:bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd)(?: {_LICENSE})?",
    ),
    (
        "bsd-3-clause",
        "bsd",
        f"(?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: {_LICENSE})?",
    ),
    ("bsd-3-clause", "bsd", f"(?:new|modified|revised) bsd {_LICENSE}"),
    (
        "bsd-4-clause",
        "bsd",
        f"(?:bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd)(?: {_LICENSE})?",
    ),
)

_MENTION_RULES = _rules(
    MENTION,
    ("cc", "commons", f"creative commons(?: {_LICENSE})?"),
    ("cc", "reserved", "some rights reserved"),
    ("gpl", "gpl", "gpl"),
    ("lgpl", "lgpl", "lgpl"),
    ("agpl", "agpl", "agpl"),
    ("gfdl", "gfdl", "gfdl"),
    ("copyleft", "copyleft", "copyleft"),
    ("freeware", "freeware", "(?:is|as) freeware"),
    ("shareware", "shareware", "(?:is|as) shareware"),
)

# Versioned license families, as (short name, full-name keywords, full-name pattern, versions).
_FAMILIES = (
    ("gpl", "general gnu", f"(?:gnu )?general public {_LICENSE}|gnu gpl", "1 2 3"),
    (
        "lgpl",
        "lesser library gnu",
        f"(?:gnu )?(?:lesser|library) {_GPL}|gnu lgpl",
        "2 2.1 3",
    ),
    ("agpl", "affero gnu", f"(?:gnu )?affero {_GPL}|gnu agpl", "1 3"),
    ("gfdl", "gnu", f"gnu (?:free documentation {_LICENSE}|fdl)", "1.1 1.2 1.3"),
    ("apache", "apache", f"apache(?: software)? {_LICENSE}", "1 1.1 2"),
    ("mpl", "mozilla", f"mozilla public {_LICENSE}", "1 1.1 2"),
    ("epl", "eclipse", f"eclipse public {_LICENSE}", "1 2"),
    ("eupl", "european", f"european union public {_LICENSE}", "1 1.1 1.2"),
    (
        "cddl",
        "distribution",
        f"common development and distribution {_LICENSE}",
        "1 1.1",
    ),
    ("cpl", "common", f"common public {_LICENSE}", "1"),
    ("artistic", "artistic", f"artistic {_LICENSE}", "1 2"),
    ("afl", "academic", f"academic free {_LICENSE}", "2 2.1 3"),
    ("osl", "software", f"open software {_LICENSE}", "2 2.1 3"),
    ("ecl", "educational", f"educational community {_LICENSE}", "1 2"),
    ("apsl", "apple", f"apple public source {_LICENSE}", "2"),
    ("lppl", "latex", f"latex project public {_LICENSE}", "1.2 1.3 1.3c"),
    ("zpl", "zope", f"zope public {_LICENSE}", "2 2.1"),
)
_OR_LATER_FAMILIES = ("gpl", "lgpl", "agpl", "gfdl")


def _build_versioned_signatures() -> Iterator[Signature]:
    publisher = "(?: as published by the free software foundation)?(?: either)?"
    or_later = f"(?: of the {_LICENSE})? or (?:at your option )?(?:any )?(?:later|newer|higher)(?: version)?"
    for family, keywords, name, versions in _FAMILIES:
        yield from _rules(NAME, (family, keywords, name))
        for version in versions.split():
            label = f"{family}-{version}"
            major = version.partition(".")[0]
            number = (
                version.replace(".", " ") if "." in version else f"{version}(?: 0)?"
            )
            version_keywords = f"{keywords} {family} {family}{major} {family}v{major}"
            pattern = f"(?:(?:{name}){publisher} |{family} ?){_V}{number}"
            yield from _rules(
                VERSIONED,
                (
                    label,
                    version_keywords,
                    f"{pattern}|version {number} of the (?:{name})",
                ),
            )
            if family in _OR_LATER_FAMILIES:
                yield from _rules(
                    VERSIONED,
                    (f"{label}-or-later", version_keywords, pattern + or_later),
                )
                yield _build_spdx_signature(
                    f"{label}-or-later", f"{family} {number} or later"
                )
            yield _build_spdx_signature(label, f"{family} {number}(?: only)?")


# Creative Commons license conditions, spelled out in English, German, French and Spanish.
_CONDITIONS = {
    "by": "attribution|namensnennung|paternité|atribución|reconocimiento",
    "nc": "non ?commercial|nicht ?kommerziell|pas d utilisation commerciale|no ?comercial",
    "nd": "no ?deriv(?:s|atives|ative works)|keine ?bearbeitung(?:en)?|pas de modification|sin ?derivadas",
    "sa": "share ?alike|weitergabe unter gleichen bedingungen|partage dans les mêmes conditions|compartir ?igual",
}


def _build_creative_commons_signatures() -> Iterator[Signature]:
    for codes in ("by", "by sa", "by nd", "by nc", "by nc sa", "by nc nd"):
        label = f"cc {codes}".replace(" ", "-")
        conditions = "(?: –)? ".join(
            f"(?:{code}|{_CONDITIONS[code]})" for code in codes.split()
        )
        yield from _rules(VERSIONED, (label, "cc", f"cc {codes}(?: [1-4] [05])?"))
        yield from _rules(
            VERSIONED,
            (
                label,
                "commons",
                f"creative commons (?:{_LICENSE} |lizenz )?{conditions}",
            ),
        )
        yield from _rules(
            ADDRESS, (label, "creativecommons", f"creativecommons org licenses {codes}")
        )
        yield _build_spdx_signature(label, f"cc {codes} [1-4] [05]")


def _build_spdx_signature(label: str, identifier: str) -> Signature:
    return Signature(label, ("spdx",), f"spdx license identifier {identifier}", TAG)


def _build_simple_spdx_signatures() -> Iterator[Signature]:
    labels = (
        "mit mit-0 isc 0bsd bsd-2-clause bsd-3-clause bsd-4-clause zlib bsl-1 busl-1.1 sspl-1 elastic-2 psf-2 "
        "postgresql openssl curl ncsa w3c x11 ms-pl ms-rl upl-1 unlicense wtfpl ofl-1.1 odbl-1 pddl-1 cc0-1"
    )
    return (
        _build_spdx_signature(label, label.replace("-", " ").replace(".", " "))
        for label in labels.split()
    )


SIGNATURES = (
    *BASE_PHRASES,
    *_build_simple_spdx_signatures(),
    *_LICENSE_TEXT_RULES,
    *_URL_RULES,
    *_build_versioned_signatures(),
    *_build_creative_commons_signatures(),
    *_BSD_CLAUSE_RULES,
    *_NAME_RULES,
    *_MENTION_RULES,
)
