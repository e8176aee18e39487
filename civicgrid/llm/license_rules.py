"""Detection rules for licenses and terms of use, listed in tie-breaking order.

Patterns are matched against normalised text: lower-case words joined by single spaces, so
"Apache-2.0" becomes ``apache 2 0``. A match spans whole words and must contain one of the rule's
keywords. Labels use SPDX identifiers where available. A rule without a label only suppresses others.
"""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseRule:
    """A license detection rule. ``base`` marks generic phrases reported even when suppressed."""

    label: str | None
    keywords: tuple[str, ...]
    pattern: str
    priority: int
    confidence: float
    base: bool = False


def _build_rule_tier(
    priority: int, confidence: float, *entries: tuple, base: bool = False
) -> list[LicenseRule]:
    return [
        LicenseRule(label, tuple(keywords.split()), pattern, priority, confidence, base)
        for label, keywords, pattern in entries
    ]


LICENSE_WORD = "licen[sc]e"
VERSION_PREFIX = "(?:version |ver |v ?)?"
GPL = f"(?:gnu )?general public {LICENSE_WORD}"
LGPL = f"(?:gnu )?(?:lesser|library) general public {LICENSE_WORD}"
AGPL = f"(?:gnu )?affero general public {LICENSE_WORD}"
FDL = f"(?:gnu )?free documentation {LICENSE_WORD}"
BY_FSF = "(?:as published by the free software foundation )?(?:either )?"
OR_LATER = (
    f"(?:of the {LICENSE_WORD} )?or (?:at your option )?(?:any )?later(?: version)?"
)
CC = "creative commons attribution"
CC_URL = "creativecommons org licenses"
NC = "non ?commercial"
ND = "no ?deriv(?:s|atives|ative works)"
SA = "share ?alike"
SPDX = "spdx license identifier"
LICENSED_UNDER = (
    "(?:licen[sc]ed|released|distributed|available|published) under (?:the )?"
)

# Phrases that mention a license without granting it.
NEGATION_RULES = _build_rule_tier(
    5,
    0.0,
    (
        None,
        "gpl lgpl agpl mit bsd apache",
        f"(?:not|no longer|never) {LICENSED_UNDER}(?:[al]?gpl|mit|bsd|apache)",
    ),
    (None, "general", f"(?:not|no longer|never) {LICENSED_UNDER}{GPL}"),
    (
        None,
        "incompatible compatible",
        f"(?:in)?compatible with the (?:{GPL}|gpl|mit|apache)",
    ),
    (None, "incompatible compatible", "gpl (?:in)?compatible"),
    (None, "domain", "(?:not|no longer|never) (?:yet )?in the public domain"),
    (None, "plate plates", f"(?:mit|apache|bsd) {LICENSE_WORD} plates?"),
)

# Identifiers, URLs, grants and names that specify a version or variant.
EXACT_RULES = _build_rule_tier(
    4,
    0.98,
    ("mit", "spdx", f"{SPDX} mit(?! 0)"),
    ("isc", "spdx", f"{SPDX} isc"),
    ("zlib", "spdx", f"{SPDX} zlib"),
    ("x11", "spdx", f"{SPDX} x11"),
    ("ncsa", "spdx", f"{SPDX} ncsa"),
    ("curl", "spdx", f"{SPDX} curl"),
    ("ruby", "spdx", f"{SPDX} ruby"),
    ("vim", "spdx", f"{SPDX} vim"),
    ("json", "spdx", f"{SPDX} json"),
    ("postgresql", "spdx", f"{SPDX} postgresql"),
    ("openssl", "spdx", f"{SPDX} openssl"),
    ("python-2.0", "spdx", f"{SPDX} (?:python|psf) 2 0"),
    ("mit-0", "spdx", f"{SPDX} mit 0"),
    ("mit-0", "attribution", "mit no attribution"),
    ("mit", "opensource", "opensource org licenses? mit"),
    (
        "agpl-3.0-or-later",
        "affero",
        f"{AGPL} {BY_FSF}{VERSION_PREFIX}3(?: 0)? {OR_LATER}",
    ),
    ("agpl-3.0", "affero", f"{AGPL} {BY_FSF}{VERSION_PREFIX}3(?: 0)?"),
    ("agpl-1.0", "affero", f"{AGPL} {VERSION_PREFIX}1(?: 0)?"),
    (
        "agpl-3.0-or-later",
        "agpl agplv3",
        f"(?:agpl {VERSION_PREFIX}3|agplv3)(?: 0)? {OR_LATER}",
    ),
    ("agpl-3.0", "agpl agplv3", f"(?:agpl {VERSION_PREFIX}3|agplv3)(?: 0)?"),
    (
        "lgpl-3.0-or-later",
        "lesser library",
        f"{LGPL} {BY_FSF}{VERSION_PREFIX}3(?: 0)? {OR_LATER}",
    ),
    (
        "lgpl-2.1-or-later",
        "lesser library",
        f"{LGPL} {BY_FSF}{VERSION_PREFIX}2 1 {OR_LATER}",
    ),
    (
        "lgpl-2.0-or-later",
        "lesser library",
        f"{LGPL} {BY_FSF}{VERSION_PREFIX}2(?: 0)? {OR_LATER}",
    ),
    ("lgpl-3.0", "lesser library", f"{LGPL} {BY_FSF}{VERSION_PREFIX}3(?: 0)?"),
    ("lgpl-2.1", "lesser library", f"{LGPL} {BY_FSF}{VERSION_PREFIX}2 1"),
    ("lgpl-2.0", "lesser library", f"{LGPL} {BY_FSF}{VERSION_PREFIX}2(?: 0)?"),
    (
        "lgpl-3.0-or-later",
        "lgpl lgplv3",
        f"(?:lgpl {VERSION_PREFIX}3|lgplv3)(?: 0)? {OR_LATER}",
    ),
    (
        "lgpl-2.1-or-later",
        "lgpl lgplv2",
        f"(?:lgpl {VERSION_PREFIX}2|lgplv2) 1 {OR_LATER}",
    ),
    ("lgpl-3.0", "lgpl lgplv3", f"(?:lgpl {VERSION_PREFIX}3|lgplv3)(?: 0)?"),
    ("lgpl-2.1", "lgpl lgplv2", f"(?:lgpl {VERSION_PREFIX}2|lgplv2) 1"),
    ("lgpl-2.0", "lgpl lgplv2", f"(?:lgpl {VERSION_PREFIX}2|lgplv2)(?: 0)?"),
    (
        "gpl-3.0-or-later",
        "general",
        f"{GPL} {BY_FSF}{VERSION_PREFIX}3(?: 0)? {OR_LATER}",
    ),
    (
        "gpl-2.0-or-later",
        "general",
        f"{GPL} {BY_FSF}{VERSION_PREFIX}2(?: 0)? {OR_LATER}",
    ),
    (
        "gpl-1.0-or-later",
        "general",
        f"{GPL} {BY_FSF}{VERSION_PREFIX}1(?: 0)? {OR_LATER}",
    ),
    ("gpl-3.0", "general", f"{GPL} {BY_FSF}{VERSION_PREFIX}3(?: 0)?"),
    ("gpl-2.0", "general", f"{GPL} {BY_FSF}{VERSION_PREFIX}2(?: 0)?"),
    ("gpl-1.0", "general", f"{GPL} {BY_FSF}{VERSION_PREFIX}1(?: 0)?"),
    ("gpl-3.0", "general", f"version 3 of the {GPL}"),
    ("gpl-2.0", "general", f"version 2 of the {GPL}"),
    (
        "gpl-3.0-or-later",
        "gpl gplv3",
        f"(?:gpl {VERSION_PREFIX}3|gplv3)(?: 0)? {OR_LATER}",
    ),
    (
        "gpl-2.0-or-later",
        "gpl gplv2",
        f"(?:gpl {VERSION_PREFIX}2|gplv2)(?: 0)? {OR_LATER}",
    ),
    ("gpl-3.0", "gpl gplv3 gpl3", f"(?:gpl {VERSION_PREFIX}3|gplv?3)(?: 0)?"),
    ("gpl-2.0", "gpl gplv2 gpl2", f"(?:gpl {VERSION_PREFIX}2|gplv?2)(?: 0)?"),
    ("gfdl-1.3", "documentation gfdl", f"(?:{FDL}|gfdl) {VERSION_PREFIX}1 3"),
    ("gfdl-1.2", "documentation gfdl", f"(?:{FDL}|gfdl) {VERSION_PREFIX}1 2"),
    ("gfdl-1.1", "documentation gfdl", f"(?:{FDL}|gfdl) {VERSION_PREFIX}1 1"),
    (
        "apache-2.0",
        "apache",
        f"apache (?:software )?{LICENSE_WORD} {VERSION_PREFIX}2(?: 0)?",
    ),
    (
        "apache-1.1",
        "apache",
        f"apache (?:software )?{LICENSE_WORD} {VERSION_PREFIX}1 1",
    ),
    (
        "apache-1.0",
        "apache",
        f"apache (?:software )?{LICENSE_WORD} {VERSION_PREFIX}1 0",
    ),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    (
        "apache-2.0",
        "apache",
        f"(?:{SPDX} |{LICENSE_WORD} |{LICENSED_UNDER})apache {VERSION_PREFIX}2(?: 0)?",
    ),
    ("apache-2.0", "apache", f"apache {VERSION_PREFIX}2(?: 0)? {LICENSE_WORD}d?"),
    (
        "mpl-2.0",
        "mozilla mpl",
        f"(?:mozilla public {LICENSE_WORD}|mpl) {VERSION_PREFIX}2(?: 0)?",
    ),
    (
        "mpl-1.1",
        "mozilla mpl",
        f"(?:mozilla public {LICENSE_WORD}|mpl) {VERSION_PREFIX}1 1",
    ),
    (
        "mpl-1.0",
        "mozilla mpl",
        f"(?:mozilla public {LICENSE_WORD}|mpl) {VERSION_PREFIX}1 0",
    ),
    (
        "epl-2.0",
        "eclipse epl",
        f"(?:eclipse public {LICENSE_WORD}|epl) {VERSION_PREFIX}2 0",
    ),
    (
        "epl-1.0",
        "eclipse epl",
        f"(?:eclipse public {LICENSE_WORD}|epl) {VERSION_PREFIX}1 0",
    ),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    (
        "eupl-1.2",
        "european eupl",
        f"(?:european union public {LICENSE_WORD}|eupl) {VERSION_PREFIX}1 2",
    ),
    (
        "eupl-1.1",
        "european eupl",
        f"(?:european union public {LICENSE_WORD}|eupl) {VERSION_PREFIX}1 1",
    ),
    ("cddl-1.1", "cddl", f"cddl {VERSION_PREFIX}1 1"),
    ("cddl-1.0", "cddl", f"cddl {VERSION_PREFIX}1 0"),
    (
        "bsd-4-clause",
        "bsd",
        f"bsd 4 clause|(?:4|four) clause bsd|original bsd {LICENSE_WORD}",
    ),
    ("bsd-3-clause-clear", "bsd", f"bsd 3 clause clear|clear bsd {LICENSE_WORD}"),
    ("bsd-3-clause", "bsd", "bsd 3 clause|(?:3|three) clause bsd"),
    ("bsd-3-clause", "bsd", f"(?:new|modified|revised) bsd {LICENSE_WORD}"),
    ("bsd-2-clause-patent", "bsd", "bsd (?:2 clause )?(?:plus )?patent"),
    ("bsd-2-clause", "bsd", "bsd 2 clause|(?:2|two) clause bsd"),
    ("bsd-2-clause", "bsd freebsd", f"(?:simplified bsd|freebsd) {LICENSE_WORD}"),
    ("bsd-1-clause", "bsd", "bsd 1 clause"),
    ("0bsd", "0bsd bsd", "0bsd|bsd zero clause|zero clause bsd"),
    ("artistic-2.0", "artistic", f"artistic (?:{LICENSE_WORD} )?{VERSION_PREFIX}2 0"),
    ("artistic-1.0", "artistic", f"artistic (?:{LICENSE_WORD} )?{VERSION_PREFIX}1 0"),
    (
        "afl-3.0",
        "academic afl",
        f"(?:academic free {LICENSE_WORD}|afl) {VERSION_PREFIX}3 0",
    ),
    (
        "afl-2.1",
        "academic afl",
        f"(?:academic free {LICENSE_WORD}|afl) {VERSION_PREFIX}2 1",
    ),
    (
        "osl-3.0",
        "software osl",
        f"(?:open software {LICENSE_WORD}|osl) {VERSION_PREFIX}3 0",
    ),
    (
        "ofl-1.1",
        "font ofl",
        f"(?:(?:sil )?open font {LICENSE_WORD}|ofl) {VERSION_PREFIX}1 1",
    ),
    (
        "lppl-1.3c",
        "latex lppl",
        f"(?:latex project public {LICENSE_WORD}|lppl) {VERSION_PREFIX}1 3c?",
    ),
    ("zpl-2.1", "zope zpl", f"(?:zope public {LICENSE_WORD}|zpl) {VERSION_PREFIX}2 1"),
    (
        "php-3.01",
        "php",
        f"php {LICENSE_WORD} {VERSION_PREFIX}3 01|version 3 01 of the php {LICENSE_WORD}",
    ),
    (
        "bsl-1.0",
        "boost",
        f"boost software {LICENSE_WORD} {VERSION_PREFIX}1 0|boost org license 1 0",
    ),
    (
        "busl-1.1",
        "business busl",
        f"(?:business source {LICENSE_WORD}|busl) {VERSION_PREFIX}1 1",
    ),
    ("elastic-2.0", "elastic", f"elastic {LICENSE_WORD} {VERSION_PREFIX}2(?: 0)?"),
    (
        "ecl-2.0",
        "educational ecl",
        f"(?:educational community {LICENSE_WORD}|ecl) {VERSION_PREFIX}2 0",
    ),
    ("mulanpsl-2.0", "mulan mulanpsl", f"mulan ?psl {VERSION_PREFIX}2(?: 0)?"),
    ("cecill-2.1", "cecill", f"cecill {VERSION_PREFIX}2 1"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    ("cc-by-nc-nd", "cc creativecommons", f"(?:cc|{CC_URL}) by nc nd"),
    ("cc-by-nc-sa", "cc creativecommons", f"(?:cc|{CC_URL}) by nc sa"),
    ("cc-by-nc", "cc creativecommons", f"(?:cc|{CC_URL}) by nc"),
    ("cc-by-nd", "cc creativecommons", f"(?:cc|{CC_URL}) by nd"),
    ("cc-by-sa", "cc creativecommons", f"(?:cc|{CC_URL}) by sa"),
    ("cc-by", "cc creativecommons", f"cc by (?:[1-4] [05]|{LICENSE_WORD})|{CC_URL} by"),
    ("cc-by-nc-nd", "attribution", f"(?:creative commons )?attribution {NC} {ND}"),
    ("cc-by-nc-sa", "attribution", f"(?:creative commons )?attribution {NC} {SA}"),
    ("cc-by-nc", "attribution", f"(?:creative commons )?attribution {NC}"),
    ("cc-by-nd", "attribution", f"(?:creative commons )?attribution {ND}"),
    ("cc-by-sa", "attribution", f"(?:creative commons )?attribution {SA}"),
    ("cc-by", "attribution", CC),
    ("cc-by-nc", "namensnennung", "namensnennung nicht ?kommerziell"),
    (
        "cc-by-sa",
        "namensnennung",
        "namensnennung weitergabe unter gleichen bedingungen",
    ),
    ("cc-by-nc", "commerciale", "attribution pas d utilisation commerciale"),
    ("cc-by-sa", "partage", "attribution partage dans les mêmes conditions"),
    (
        "cc-by-nc",
        "atribución reconocimiento",
        "(?:atribución|reconocimiento) no ?comercial",
    ),
    (
        "cc-by-sa",
        "atribución reconocimiento",
        "(?:atribución|reconocimiento) compartir ?igual",
    ),
    ("cc0-1.0", "cc0", "cc0(?: 1 0)?(?: universal)?(?: public domain dedication)?"),
    ("cc0-1.0", "commons", "creative commons zero"),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero"),
    ("cc-pdm-1.0", "creativecommons", "creativecommons org publicdomain mark"),
    (
        "cdla-permissive",
        "cdla community",
        f"(?:cdla|community data {LICENSE_WORD} agreement) permissive",
    ),
    (
        "cdla-sharing",
        "cdla community",
        f"(?:cdla|community data {LICENSE_WORD} agreement) sharing",
    ),
    (
        "ogl-uk-3.0",
        "government",
        f"open government {LICENSE_WORD} {VERSION_PREFIX}3(?: 0)?",
    ),
    ("dl-de-by-2.0", "datenlizenz", "datenlizenz deutschland namensnennung"),
    ("dl-de-zero-2.0", "datenlizenz", "datenlizenz deutschland zero"),
    ("polyform-noncommercial", "polyform", f"polyform {NC}"),
    ("polyform-small-business", "polyform", "polyform small business"),
    ("polyform-shield", "polyform", "polyform shield"),
)

# Clauses quoted from the license texts.
CLAUSE_RULES = _build_rule_tier(
    3,
    0.9,
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "mit",
        "substantial",
        "shall be included in all copies or substantial portions of the software",
    ),
    (
        "isc",
        "hereby",
        "distribute this software for any purpose with or without fee is hereby granted",
    ),
    (
        "hpnd",
        "hereby",
        "its documentation for any purpose (?:and without fee )?is hereby granted",
    ),
    ("bsd", "redistribution", "redistribution and use in source and binary forms"),
    (
        "bsd-3-clause",
        "endorse",
        "may (?:not )?be used to endorse or promote products derived from this",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this",
    ),
    (
        "apache-2.0",
        "asf",
        "licensed to the apache software foundation asf under one or more",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    ("json", "evil", "the software shall be used for good not evil"),
    ("beerware", "beer", "you think this stuff is worth it you can buy me a beer"),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    (
        "fsfap",
        "royalty",
        "are permitted in any medium without royalty provided the copyright notice",
    ),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    ("artistic", "perl", "under the same terms as perl(?: 5)? itself"),
    ("ruby", "ruby", f"under the same (?:terms|{LICENSE_WORD}) as ruby"),
    (
        "bsl-1.0",
        "executable",
        "solely in the form of machine executable object code generated by",
    ),
    ("ofl", "font", "neither the font software nor any of its individual components"),
    ("commons-clause", "commons", f"commons clause {LICENSE_WORD} condition"),
    ("gutenberg", "gutenberg", f"project gutenberg(?: tm)? {LICENSE_WORD}"),
    ("classpath-exception", "classpath", "classpath exception"),
    ("llvm-exception", "llvm", "llvm exceptions?"),
    ("gcc-exception", "gcc", "gcc runtime library exception"),
    ("linux-syscall-note", "syscall", "linux syscall note"),
)

# License names without a version.
NAME_RULES = _build_rule_tier(
    3,
    0.85,
    ("agpl", "affero", f"{AGPL}|affero gpl"),
    ("agpl", "agpl", f"gnu agpl|agpl {LICENSE_WORD}d?|{LICENSED_UNDER}agpl"),
    ("lgpl", "lesser library", f"{LGPL}|lesser gpl"),
    ("lgpl", "lgpl", f"gnu lgpl|lgpl {LICENSE_WORD}d?|{LICENSED_UNDER}lgpl"),
    (
        "gpl",
        "gpl",
        f"gnu gpl|gpl {LICENSE_WORD}d?|{LICENSED_UNDER}gpl|gnu org (?:licenses|copyleft) gpl",
    ),
    ("gfdl", "documentation gfdl", f"{FDL}|gfdl"),
    ("ngpl", "nethack", f"nethack general public {LICENSE_WORD}"),
    ("mit", "under", f"{LICENSED_UNDER}(?:terms of the )?mit(?: {LICENSE_WORD})?"),
    ("mit", "licensed licenced licence", "mit (?:licen[sc]ed|licence)"),
    ("mit", "expat", f"expat {LICENSE_WORD}"),
    ("apache", "apache", f"apache (?:software {LICENSE_WORD}|licen[sc]ed|licence)"),
    ("bsd", "bsd", f"bsd (?:style |like )?{LICENSE_WORD}d?|{LICENSED_UNDER}bsd"),
    ("isc", "isc", f"isc {LICENSE_WORD}d?"),
    ("x11", "x11", f"x11 {LICENSE_WORD}"),
    ("mpl", "mozilla", f"mozilla public {LICENSE_WORD}"),
    ("npl", "netscape", f"netscape public {LICENSE_WORD}"),
    ("epl", "eclipse", f"eclipse public {LICENSE_WORD}"),
    ("edl", "eclipse", f"eclipse distribution {LICENSE_WORD}"),
    ("eupl", "european eupl", f"european union public {LICENSE_WORD}|eupl"),
    (
        "cddl",
        "distribution cddl",
        f"common development and distribution {LICENSE_WORD}|cddl",
    ),
    ("cpal", "attribution", f"common public attribution {LICENSE_WORD}"),
    ("cpl", "common", f"common public {LICENSE_WORD}"),
    ("ipl", "ibm", f"ibm public {LICENSE_WORD}"),
    ("apsl", "apple", f"apple public source {LICENSE_WORD}"),
    ("ms-pl", "microsoft", f"microsoft public {LICENSE_WORD}"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {LICENSE_WORD}"),
    ("rpl", "reciprocal", f"reciprocal public {LICENSE_WORD}"),
    ("spl", "sun", f"sun public {LICENSE_WORD}"),
    ("sissl", "sun", f"sun industry standards source {LICENSE_WORD}"),
    ("lpl", "lucent", f"lucent public {LICENSE_WORD}"),
    ("erlpl", "erlang", f"erlang public {LICENSE_WORD}"),
    ("oldap", "openldap", f"openldap public {LICENSE_WORD}"),
    ("qpl", "q", f"q public {LICENSE_WORD}"),
    ("zpl", "zope", f"zope public {LICENSE_WORD}"),
    ("lppl", "latex", f"latex project public {LICENSE_WORD}"),
    ("sspl", "server sspl", f"server side public {LICENSE_WORD}|sspl"),
    ("aladdin", "aladdin", f"aladdin free public {LICENSE_WORD}"),
    ("parity", "parity", f"parity public {LICENSE_WORD}"),
    ("prosperity", "prosperity", f"prosperity public {LICENSE_WORD}"),
    (
        "artistic",
        "artistic",
        f"(?:perl|clarified) artistic {LICENSE_WORD}|{LICENSED_UNDER}artistic {LICENSE_WORD}",
    ),
    ("afl", "academic", f"academic free {LICENSE_WORD}"),
    ("osl", "software", f"open software {LICENSE_WORD}"),
    ("ofl", "font", f"(?:sil )?open font {LICENSE_WORD}"),
    ("upl", "permissive", f"universal permissive {LICENSE_WORD}"),
    ("bsl-1.0", "boost", f"boost software {LICENSE_WORD}"),
    ("busl", "business", f"business source {LICENSE_WORD}"),
    ("fsl", "functional", f"functional source {LICENSE_WORD}"),
    ("elastic", "elastic", f"elastic {LICENSE_WORD}"),
    ("blueoak", "oak", f"blue oak model {LICENSE_WORD}"),
    ("hippocratic", "hippocratic", f"hippocratic {LICENSE_WORD}"),
    ("python-2.0", "python psf", f"(?:python software foundation|psf) {LICENSE_WORD}"),
    ("php", "php", f"php {LICENSE_WORD}"),
    ("ruby", "ruby", f"ruby {LICENSE_WORD}"),
    ("postgresql", "postgresql", f"postgresql {LICENSE_WORD}"),
    ("openssl", "openssl ssleay", f"(?:openssl|ssleay) {LICENSE_WORD}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{LICENSE_WORD}"),
    ("libpng", "libpng", f"libpng {LICENSE_WORD}"),
    ("ftl", "freetype", f"freetype (?:project )?{LICENSE_WORD}"),
    ("imagemagick", "imagemagick", f"imagemagick {LICENSE_WORD}"),
    ("sleepycat", "sleepycat", f"sleepycat {LICENSE_WORD}"),
    ("vim", "vim", f"vim {LICENSE_WORD}"),
    ("wxwindows", "wxwindows", f"wxwindows library {LICENSE_WORD}"),
    ("unicode", "unicode", f"unicode (?:inc )?{LICENSE_WORD}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software|document) (?:and document )?(?:notice and )?{LICENSE_WORD}",
    ),
    ("ncsa", "ncsa", f"ncsa open source {LICENSE_WORD}"),
    ("nasa", "nasa", "nasa open source agreement"),
    ("cern-ohl", "cern", f"cern (?:ohl|open hardware {LICENSE_WORD})"),
    ("cecill", "cecill", "cecill"),
    ("unlicense", "unlicense", "(?:the|identifier) unlicense|unlicense org"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("beerware", "beerware beer", f"beer ?ware {LICENSE_WORD}"),
    ("odbl", "database odbl", f"open database {LICENSE_WORD}|odbl"),
    ("odc-by", "commons odc", f"open data commons attribution {LICENSE_WORD}|odc by"),
    ("pddl", "dedication", f"public domain dedication (?:and )?{LICENSE_WORD}"),
    ("ogl", "government", f"open government {LICENSE_WORD}"),
    ("etalab", "ouverte", "licence ouverte"),
    ("opl", "publication", f"open publication {LICENSE_WORD}"),
    ("open-game", "game", f"open game {LICENSE_WORD}"),
    ("fal", "art", f"free art {LICENSE_WORD}|licence art libre"),
    ("openrail", "openrail rail", "openrail|open rail m"),
)

# Generic phrases for the three most common license families.
BASE_PHRASE_RULES = _build_rule_tier(
    2,
    0.8,
    ("mit", "license", "mit license"),
    ("apache", "license", "apache license"),
    ("gpl", "license", "general public license"),
    base=True,
)

# Rights notices that do not name a specific license.
NOTICE_RULES = _build_rule_tier(
    1,
    0.6,
    ("all-rights-reserved", "reserved", "all rights reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "droits", "tous droits r[ée]serv[ée]s"),
    ("all-rights-reserved", "derechos", "todos los derechos reservados"),
    ("all-rights-reserved", "direitos", "todos os direitos reservados"),
    ("all-rights-reserved", "diritti", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    (
        "proprietary",
        "prohibited",
        "unauthori[sz]ed (?:copying|reproduction)(?: [^ ]+){0,9} prohibited",
    ),
    ("proprietary", "reproduced", "no part of this [^ ]+ may be reproduced"),
    (
        "proprietary",
        "redistributed",
        "may not be published broadcast rewritten or redistributed",
    ),
    ("eula", "agreement", f"end user {LICENSE_WORD} agreement"),
    ("non-commercial", "commercial noncommercial", f"for {NC} (?:use|purposes) only"),
    (
        "non-commercial",
        "commercial",
        "not for commercial use|commercial use is prohibited",
    ),
    ("research-only", "research", "for (?:academic )?research (?:use|purposes) only"),
    (
        "no-mining",
        "mining",
        "text and data mining (?:is prohibited|rights (?:are )?reserved)",
    ),
    (
        "no-mining",
        "train",
        "may not be used to train (?:[^ ]+ ){0,3}(?:models?|systems?)",
    ),
    ("crown-copyright", "crown", "crown copyright"),
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated) (?:in|into|to) the public domain",
    ),
    ("public-domain", "domain", "this (?:[^ ]+ ){1,2}is in the public domain"),
    ("public-domain", "gemeinfrei", "ist gemeinfrei"),
    (
        "creative-commons",
        "commons",
        f"creative commons {LICENSE_WORD}|{LICENSED_UNDER}(?:a )?creative commons",
    ),
    ("creative-commons", "reserved", "some rights reserved"),
)

RULES = (
    *NEGATION_RULES,
    *EXACT_RULES,
    *CLAUSE_RULES,
    *NAME_RULES,
    *BASE_PHRASE_RULES,
    *NOTICE_RULES,
)
