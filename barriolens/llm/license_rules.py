"""Regex rules for license detection.

Patterns run on normalized text (lowercase tokens joined by single spaces), so 'Apache-2.0' becomes 'apache 2 0'.
A pattern must match whole tokens, and every match must contain one of the rule's keywords. Labels are lowercase
SPDX identifiers when the text identifies the version, and the license family name otherwise.
"""

from __future__ import annotations

from typing import NamedTuple

# Rule priorities, lowest to highest: a mention of a license family, a license name, a name with a version or
# variant, a notice that qualifies such a name, and an excerpt from the license text.
MENTION, NAME, VERSION, NOTICE, WORDING = range(1, 6)

# Confidence that a detected license applies, by rule priority.
CONFIDENCE = {MENTION: 0.5, NAME: 0.7, VERSION: 0.85, NOTICE: 0.95, WORDING: 1.0}


class Rule(NamedTuple):
    label: str
    priority: int
    keywords: str
    pattern: str


LICENSE = "licen[cs]e"
V = "(?:version |ver |v ?)?"
UNDER = "(?:licen[cs]ed|released|distributed|available|published|provided) under (?:the terms of )?(?:the |an? )?"
SPDX = "spdx license identifier "
LATER = "(?:of the license )?or (?:at your option )?(?:any )?(?:later|newer|higher)"
GPL = f"general public {LICENSE} (?:as published by the free software foundation )?(?:either )?{V}"
LGPL = f"(?:gnu )?(?:lesser|library) {GPL}"
AGPL = f"(?:gnu )?affero {GPL}"
CC = "creative commons attribution"
NC = "non ?commercial"
ND = "no ?deriv(?:s|atives|ative works)"
SA = "share ?alike"
CC_URL = "creativecommons org licenses"

# The three basic mention rules, which reports count separately.
BASE_RULES = (
    Rule("mit", MENTION, "mit", "mit license"),
    Rule("apache", MENTION, "apache", "apache license"),
    Rule("gpl", MENTION, "general", "general public license"),
)

_PERMISSIVE = (
    Rule("mit", MENTION, "mit", "mit (?:licence|licen[cs]ed|style licen[cs]e)"),
    Rule("mit", NAME, "expat", f"expat {LICENSE}"),
    Rule("mit", NOTICE, "under", f"{UNDER}mit(?! 0 | no attribution )(?: {LICENSE})?"),
    Rule("mit", NOTICE, "spdx", f"{SPDX}mit(?! 0 | cmu )"),
    Rule("mit", NOTICE, "opensource", "opensource org licenses? mit(?! 0 )"),
    Rule("mit", NAME, "licencia licence licenza", "(?:licencia|licence|licenza) mit"),
    Rule("mit", NAME, "lizenz", "unter der mit lizenz"),
    Rule(
        "mit",
        WORDING,
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    Rule(
        "mit",
        WORDING,
        "substantial",
        "shall be included in all copies or substantial portions of the software",
    ),
    Rule("mit-0", VERSION, "attribution", "mit no attribution"),
    Rule("mit-0", NOTICE, "spdx under", f"(?:{SPDX}|{UNDER})mit 0"),
    Rule("mit-cmu", VERSION, "cmu", "mit cmu"),
    Rule("x11", NAME, "x11", f"x11 {LICENSE}"),
    Rule(
        "x11",
        WORDING,
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    Rule(
        "apache",
        MENTION,
        "apache",
        f"apache (?:licence|licen[cs]ed|software {LICENSE})",
    ),
    Rule("apache-1.0", VERSION, "apache", f"apache (?:software )?{LICENSE} {V}1 0"),
    Rule("apache-1.1", VERSION, "apache", f"apache (?:software )?{LICENSE} {V}1 1"),
    Rule(
        "apache-2.0", VERSION, "apache", f"apache (?:software )?{LICENSE} {V}2(?: 0)?"
    ),
    Rule("apache-2.0", VERSION, "apache", f"apache {V}2(?: 0)? licen[cs]ed?"),
    Rule("apache-2.0", NOTICE, "apache", f"(?:{SPDX}|{UNDER})apache {V}2(?: 0)?"),
    Rule("apache-2.0", NOTICE, "apache", "apache org licenses license 2 0"),
    Rule(
        "apache-2.0",
        NOTICE,
        "asf",
        "licensed to the apache software foundation asf under one or more contributor",
    ),
    Rule(
        "apache-2.0",
        WORDING,
        "reproduction",
        "terms and conditions for use reproduction and distribution",
    ),
    Rule("ecl-2.0", VERSION, "educational", f"educational community {LICENSE} {V}2 0"),
    Rule("bsd", MENTION, "bsd", "bsd (?:style |like )?licen[cs]ed?"),
    Rule(
        "bsd",
        WORDING,
        "redistribution",
        "redistribution and use in source and binary forms with or without",
    ),
    Rule("0bsd", VERSION, "0bsd", "0bsd"),
    Rule("0bsd", VERSION, "bsd", "bsd zero clause|zero clause bsd"),
    Rule("bsd-1-clause", VERSION, "bsd", "bsd (?:1|one) clause|(?:1|one) clause bsd"),
    Rule("bsd-2-clause", VERSION, "bsd", "bsd (?:2|two) clause|(?:2|two) clause bsd"),
    Rule(
        "bsd-2-clause",
        NAME,
        "simplified freebsd",
        f"(?:simplified bsd|freebsd) {LICENSE}",
    ),
    Rule("bsd-2-clause-patent", VERSION, "patent", "bsd 2 clause (?:plus )?patent"),
    Rule(
        "bsd-3-clause", VERSION, "bsd", "bsd (?:3|three) clause|(?:3|three) clause bsd"
    ),
    Rule("bsd-3-clause", NAME, "bsd", f"(?:new|modified|revised) bsd {LICENSE}"),
    Rule(
        "bsd-3-clause",
        WORDING,
        "endorse",
        "nor the names of (?:its|their) contributors may be used to endorse",
    ),
    Rule(
        "bsd-3-clause-clear", VERSION, "bsd", f"bsd 3 clause clear|clear bsd {LICENSE}"
    ),
    Rule("bsd-4-clause", VERSION, "bsd", "bsd (?:4|four) clause|(?:4|four) clause bsd"),
    Rule("bsd-4-clause", NAME, "bsd", f"(?:original|old) bsd {LICENSE}"),
    Rule(
        "bsd-4-clause",
        WORDING,
        "advertising",
        "all advertising materials mentioning features or use of this",
    ),
    Rule("isc", NAME, "isc", "isc licen[cs]ed?"),
    Rule("isc", NOTICE, "isc", f"(?:{SPDX}|{UNDER})isc"),
    Rule(
        "isc",
        WORDING,
        "hereby",
        "for any purpose with or without fee is hereby granted provided that",
    ),
    Rule("zlib", NAME, "zlib", f"zlib (?:libpng )?{LICENSE}"),
    Rule("zlib", NOTICE, "zlib", f"{SPDX}zlib"),
    Rule(
        "zlib",
        WORDING,
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    Rule("libpng", NAME, "libpng png", f"(?:libpng|png reference library) {LICENSE}"),
    Rule("bsl-1.0", NAME, "boost", f"boost software {LICENSE}"),
    Rule("bsl-1.0", VERSION, "bsl", "bsl 1 0"),
    Rule("bsl-1.0", NOTICE, "boost", "boost org license 1 0 txt"),
    Rule(
        "bsl-1.0",
        WORDING,
        "hereby",
        "hereby granted free of charge to any person or organization obtaining a copy",
    ),
    Rule(
        "psf-2.0", NAME, "python psf", f"(?:python software foundation|psf) {LICENSE}"
    ),
    Rule("python-2.0", NOTICE, "spdx", f"{SPDX}python 2 0"),
    Rule("cnri-python", NAME, "cnri", f"cnri (?:python |open source )?{LICENSE}"),
    Rule("php", MENTION, "php", f"php {LICENSE}"),
    Rule("php-3.0", VERSION, "php", f"php {LICENSE} {V}3 0"),
    Rule(
        "php-3.01",
        VERSION,
        "php",
        f"php {LICENSE} {V}3 01|version 3 01 of the php {LICENSE}",
    ),
    Rule("zend-2.0", NAME, "zend", f"zend (?:engine )?{LICENSE}"),
    Rule("ruby", NAME, "ruby", f"ruby (?:s )?{LICENSE}|same terms as ruby"),
    Rule("postgresql", NAME, "postgresql", f"postgresql {LICENSE}"),
    Rule("openssl", NAME, "openssl ssleay", f"(?:openssl|ssleay) {LICENSE}"),
    Rule(
        "openssl",
        WORDING,
        "openssl",
        "includes software developed by the openssl project",
    ),
    Rule("oldap-2.8", NAME, "openldap", f"openldap public {LICENSE}"),
    Rule("curl", NAME, "curl", f"curl {LICENSE}"),
    Rule("icu", NAME, "icu", f"icu {LICENSE}"),
    Rule("unicode", NAME, "unicode", f"unicode (?:inc )?{LICENSE}"),
    Rule("unicode-3.0", VERSION, "unicode", f"unicode {LICENSE} {V}3"),
    Rule("ncsa", NAME, "ncsa", f"ncsa (?:open source )?{LICENSE}"),
    Rule(
        "w3c",
        NAME,
        "w3c",
        f"w3c (?:software )?(?:and document )?(?:notice and )?{LICENSE}",
    ),
    Rule(
        "hpnd",
        NAME,
        "disclaimer hpnd",
        f"historical permission notice and disclaimer|hpnd {LICENSE}",
    ),
    Rule("ntp", NAME, "ntp", f"ntp {LICENSE}"),
    Rule("ftl", NAME, "freetype", f"freetype (?:project )?{LICENSE}"),
    Rule("ijg", NAME, "jpeg ijg", f"(?:independent jpeg group|ijg) {LICENSE}"),
    Rule("imagemagick", NAME, "imagemagick", f"imagemagick {LICENSE}"),
    Rule("tcl", NAME, "tcl", f"tcl (?:tk )?{LICENSE}"),
    Rule("vim", NAME, "vim", f"vim {LICENSE}"),
    Rule("zpl", NAME, "zope", f"zope public {LICENSE}"),
    Rule("zpl-2.1", VERSION, "zope zpl", f"(?:zope public {LICENSE}|zpl) {V}2 1"),
    Rule("afl", NAME, "academic", f"academic free {LICENSE}"),
    Rule("afl-2.1", VERSION, "academic", f"academic free {LICENSE} {V}2 1"),
    Rule("afl-3.0", VERSION, "academic", f"academic free {LICENSE} {V}3 0"),
    Rule("artistic", NAME, "artistic", f"(?:perl|under the) artistic {LICENSE}"),
    Rule("artistic-1.0", VERSION, "artistic", f"artistic {LICENSE} {V}1 0"),
    Rule("artistic-2.0", VERSION, "artistic", f"artistic (?:{LICENSE} )?{V}2 0"),
    Rule("artistic-1.0-perl", NOTICE, "perl", "under the same terms as (?:the )?perl"),
    Rule("upl-1.0", NAME, "permissive upl", f"universal permissive {LICENSE}|upl 1 0"),
    Rule(
        "blueoak-1.0.0", NAME, "oak blueoak", f"blue oak model {LICENSE}|blueoak 1 0 0"
    ),
    Rule(
        "mulanpsl-2.0",
        NAME,
        "mulan mulanpsl",
        f"mulan (?:permissive software {LICENSE}|psl)|mulanpsl",
    ),
    Rule("ms-pl", NAME, "microsoft", f"microsoft (?:public|permissive) {LICENSE}"),
    Rule("ms-pl", NOTICE, "ms", f"(?:{SPDX}|{UNDER})ms pl"),
    Rule("efl-2.0", NAME, "eiffel", f"eiffel forum {LICENSE}"),
    Rule("edl-1.0", NAME, "eclipse", f"eclipse distribution {LICENSE}"),
    Rule("lppl", NAME, "latex", f"latex project public {LICENSE}"),
    Rule(
        "lppl-1.3c",
        VERSION,
        "latex lppl",
        f"(?:latex project public {LICENSE}|lppl) {V}1 3c",
    ),
    Rule("ofl", NAME, "font", f"(?:sil )?open font {LICENSE}"),
    Rule("ofl-1.1", VERSION, "font ofl", f"(?:open font {LICENSE}|ofl) {V}1 1"),
    Rule("ubuntu-font-1.0", NAME, "ubuntu", f"ubuntu font {LICENSE}"),
    Rule("ipa", NAME, "ipa", f"ipa font {LICENSE}"),
    Rule("json", WORDING, "evil", "the software shall be used for good not evil"),
    Rule("beerware", NAME, "beer beerware", f"beer ?ware {LICENSE}"),
    Rule(
        "beerware",
        WORDING,
        "beer",
        "this stuff is worth it you can buy (?:me|us) a beer in return",
    ),
)

_GNU = (
    Rule("gpl", MENTION, "licence", "general public licence"),
    Rule("gpl", MENTION, "gpl", "gnu gpl|gpl licen[cs]ed?|under the gpl"),
    Rule("gpl", MENTION, "gnu", f"gnu public {LICENSE}"),
    Rule("gpl", MENTION, "licencia", "licencia p(?:ú|u)blica general"),
    Rule("gpl", MENTION, "publique", "licence publique g(?:é|e)n(?:é|e)rale"),
    Rule("gpl-1.0", VERSION, "general", f"{GPL}1(?: 0)?"),
    Rule("gpl-1.0", VERSION, "gpl gplv1", f"gpl {V}1(?: 0)?|gplv1"),
    Rule(
        "gpl-1.0-or-later",
        NOTICE,
        "general gpl",
        f"(?:gnu {GPL}|gpl {V})1(?: 0)? {LATER}",
    ),
    Rule("gpl-2.0", VERSION, "general", f"{GPL}2(?: 0)?"),
    Rule("gpl-2.0", VERSION, "gpl gpl2 gplv2", f"gpl {V}2(?: 0)?|gplv?2"),
    Rule("gpl-2.0", VERSION, "gnu", f"version 2 of the gnu general public {LICENSE}"),
    Rule(
        "gpl-2.0",
        WORDING,
        "licenses",
        "the licenses for most software are designed to take away your freedom",
    ),
    Rule("gpl-2.0-or-later", NOTICE, "general", f"gnu {GPL}2(?: 0)? {LATER}"),
    Rule(
        "gpl-2.0-or-later",
        NOTICE,
        "gpl gpl2 gplv2",
        f"(?:gpl {V}2(?: 0)?|gplv?2) {LATER}",
    ),
    Rule("gpl-3.0", VERSION, "general", f"{GPL}3(?: 0)?"),
    Rule("gpl-3.0", VERSION, "gpl gpl3 gplv3", f"gpl {V}3(?: 0)?|gplv?3"),
    Rule("gpl-3.0", VERSION, "gnu", f"version 3 of the gnu general public {LICENSE}"),
    Rule(
        "gpl-3.0",
        WORDING,
        "copyleft",
        "gnu general public license is a free copyleft license for software",
    ),
    Rule("gpl-3.0-or-later", NOTICE, "general", f"gnu {GPL}3(?: 0)? {LATER}"),
    Rule(
        "gpl-3.0-or-later",
        NOTICE,
        "gpl gpl3 gplv3",
        f"(?:gpl {V}3(?: 0)?|gplv?3) {LATER}",
    ),
    Rule(
        "lgpl",
        NAME,
        "lesser library",
        f"(?:lesser|library) (?:gnu )?general public {LICENSE}",
    ),
    Rule("lgpl", NAME, "lgpl", "lgpl"),
    Rule("lgpl", NAME, "lesser", f"gnu lesser (?:gpl|public {LICENSE})"),
    Rule("lgpl-2.0", VERSION, "lesser library", f"{LGPL}2(?: 0)?"),
    Rule("lgpl-2.0", VERSION, "lgpl lgpl2 lgplv2", f"(?:lgpl {V}2|lgplv?2)(?: 0)?"),
    Rule(
        "lgpl-2.0-or-later",
        NOTICE,
        "lesser library lgpl",
        f"(?:{LGPL}|lgpl {V})2(?: 0)? {LATER}",
    ),
    Rule("lgpl-2.1", VERSION, "lesser library", f"{LGPL}2 1"),
    Rule("lgpl-2.1", VERSION, "lgpl lgpl2 lgplv2", f"(?:lgpl {V}2|lgplv?2) 1"),
    Rule(
        "lgpl-2.1-or-later",
        NOTICE,
        "lesser library lgpl",
        f"(?:{LGPL}|lgpl {V})2 1 {LATER}",
    ),
    Rule("lgpl-3.0", VERSION, "lesser library", f"{LGPL}3(?: 0)?"),
    Rule("lgpl-3.0", VERSION, "lgpl lgpl3 lgplv3", f"lgpl {V}3(?: 0)?|lgplv?3"),
    Rule(
        "lgpl-3.0-or-later",
        NOTICE,
        "lesser library lgpl",
        f"(?:{LGPL}|lgpl {V})3(?: 0)? {LATER}",
    ),
    Rule("agpl", NAME, "affero", f"affero (?:gnu )?(?:gpl|general public {LICENSE})"),
    Rule("agpl", NAME, "agpl", "agpl"),
    Rule("agpl-1.0", VERSION, "affero agpl", f"(?:{AGPL}|agpl {V})1(?: 0)?"),
    Rule("agpl-3.0", VERSION, "affero", f"{AGPL}3(?: 0)?"),
    Rule(
        "agpl-3.0",
        VERSION,
        "agpl agpl3 agplv3 affero",
        f"(?:agpl|affero gpl) {V}3(?: 0)?|agplv?3",
    ),
    Rule(
        "agpl-3.0",
        WORDING,
        "cooperation",
        "to ensure cooperation with the community in the case of network server",
    ),
    Rule(
        "agpl-3.0-or-later",
        NOTICE,
        "affero agpl",
        f"(?:{AGPL}|agpl {V})3(?: 0)? {LATER}",
    ),
    Rule(
        "gfdl",
        NAME,
        "documentation gfdl fdl",
        f"free documentation {LICENSE}|gfdl|gnu fdl",
    ),
    Rule(
        "gfdl-1.1",
        VERSION,
        "documentation gfdl",
        f"(?:free documentation {LICENSE}|gfdl) {V}1 1",
    ),
    Rule(
        "gfdl-1.2",
        VERSION,
        "documentation gfdl",
        f"(?:free documentation {LICENSE}|gfdl) {V}1 2",
    ),
    Rule(
        "gfdl-1.3",
        VERSION,
        "documentation gfdl",
        f"(?:free documentation {LICENSE}|gfdl) {V}1 3",
    ),
    Rule(
        "fsfap",
        WORDING,
        "royalty",
        "are permitted in any medium without royalty provided the copyright notice",
    ),
    Rule(
        "fsful",
        WORDING,
        "unlimited",
        "free software foundation gives unlimited permission to copy",
    ),
    Rule("classpath-exception-2.0", NAME, "classpath", "classpath exception"),
    Rule("gcc-exception-3.1", NAME, "gcc", "gcc runtime library exception"),
    Rule("llvm-exception", NAME, "llvm", "llvm exceptions?"),
    Rule("linux-syscall-note", NAME, "syscall", "linux syscall note"),
)

_OTHER_COPYLEFT = (
    Rule("mpl", NAME, "mozilla", f"mozilla public {LICENSE}"),
    Rule("mpl-1.0", VERSION, "mozilla mpl", f"(?:mozilla public {LICENSE}|mpl) {V}1 0"),
    Rule("mpl-1.1", VERSION, "mozilla mpl", f"(?:mozilla public {LICENSE}|mpl) {V}1 1"),
    Rule(
        "mpl-2.0",
        VERSION,
        "mozilla mpl",
        f"(?:mozilla public {LICENSE}|mpl) {V}2(?: 0)?",
    ),
    Rule(
        "mpl-2.0",
        WORDING,
        "mpl",
        "if a copy of the mpl was not distributed with this file",
    ),
    Rule("npl", NAME, "netscape", f"netscape public {LICENSE}"),
    Rule("epl", NAME, "eclipse", f"eclipse public {LICENSE}"),
    Rule("epl-1.0", VERSION, "eclipse epl", f"(?:eclipse public {LICENSE}|epl) {V}1 0"),
    Rule("epl-1.0", NOTICE, "eclipse", "eclipse org legal epl v10"),
    Rule("epl-2.0", VERSION, "eclipse epl", f"(?:eclipse public {LICENSE}|epl) {V}2 0"),
    Rule("epl-2.0", NOTICE, "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    Rule("cpl-1.0", NAME, "common", f"common public {LICENSE}"),
    Rule(
        "cpal-1.0",
        NAME,
        "attribution cpal",
        f"common public attribution {LICENSE}|cpal 1 0",
    ),
    Rule("ipl-1.0", NAME, "ibm", f"ibm public {LICENSE}"),
    Rule(
        "cddl",
        NAME,
        "development cddl",
        f"common development and distribution {LICENSE}|cddl",
    ),
    Rule(
        "cddl-1.0",
        VERSION,
        "development cddl",
        f"(?:development and distribution {LICENSE}|cddl) {V}1 0",
    ),
    Rule(
        "cddl-1.1",
        VERSION,
        "development cddl",
        f"(?:development and distribution {LICENSE}|cddl) {V}1 1",
    ),
    Rule("eupl", NAME, "european eupl", f"european union public {LICENSE}|eupl"),
    Rule(
        "eupl-1.1",
        VERSION,
        "european eupl",
        f"(?:european union public {LICENSE}|eupl) {V}1 1",
    ),
    Rule(
        "eupl-1.2",
        VERSION,
        "european eupl",
        f"(?:european union public {LICENSE}|eupl) {V}1 2",
    ),
    Rule("cecill", NAME, "cecill", "cecill"),
    Rule("cecill-2.1", VERSION, "cecill", f"cecill (?:{LICENSE} )?{V}2 1"),
    Rule("cecill-b", VERSION, "cecill", "cecill b"),
    Rule("cecill-c", VERSION, "cecill", "cecill c"),
    Rule("osl", NAME, "software", f"open software {LICENSE}"),
    Rule("osl-3.0", VERSION, "software osl", f"(?:open software {LICENSE}|osl) {V}3 0"),
    Rule("ms-rl", NAME, "microsoft", f"microsoft reciprocal {LICENSE}"),
    Rule("apsl", NAME, "apple", f"apple public source {LICENSE}"),
    Rule(
        "apsl-2.0",
        VERSION,
        "apple apsl",
        f"(?:apple public source {LICENSE}|apsl) {V}2 0",
    ),
    Rule("qpl-1.0", NAME, "q qpl", f"q public {LICENSE}|qpl 1 0"),
    Rule("rpl", NAME, "reciprocal", f"reciprocal public {LICENSE}"),
    Rule("spl-1.0", NAME, "sun", f"sun public {LICENSE}"),
    Rule(
        "sissl",
        NAME,
        "standards sissl",
        f"sun industry standards source {LICENSE}|sissl",
    ),
    Rule("lpl", NAME, "lucent", f"lucent public {LICENSE}"),
    Rule("erlpl-1.1", NAME, "erlang", f"erlang public {LICENSE}"),
    Rule("nasa-1.3", NAME, "nasa", "nasa open source agreement"),
    Rule("sleepycat", NAME, "sleepycat", f"sleepycat (?:public )?{LICENSE}"),
    Rule("cal-1.0", NAME, "autonomy", f"cryptographic autonomy {LICENSE}"),
    Rule("cern-ohl", NAME, "cern", f"cern (?:open hardware {LICENSE}|ohl)"),
)

_CONTENT = (
    Rule(
        "cc",
        MENTION,
        "commons",
        "creative commons licen[cs]e[sd]?|under (?:a |the )?creative commons",
    ),
    Rule(
        "cc",
        MENTION,
        "commons",
        "(?:licencia|licence|licenza) creative commons|creative commons lizenz",
    ),
    Rule("cc", MENTION, "reserved", "some rights reserved"),
    Rule("cc-by", NAME, "cc commons creativecommons", f"cc by|{CC}|{CC_URL} by"),
    Rule(
        "cc-by",
        NAME,
        "commons",
        "creative commons (?:namensnennung|reconocimiento|atribuci(?:ó|o)n|paternité)",
    ),
    Rule(
        "cc-by-2.0",
        VERSION,
        "cc commons creativecommons",
        f"(?:cc by|{CC}|{CC_URL} by) 2 0",
    ),
    Rule(
        "cc-by-2.5",
        VERSION,
        "cc commons creativecommons",
        f"(?:cc by|{CC}|{CC_URL} by) 2 5",
    ),
    Rule(
        "cc-by-3.0",
        VERSION,
        "cc commons creativecommons",
        f"(?:cc by|{CC}|{CC_URL} by) 3 0",
    ),
    Rule(
        "cc-by-4.0",
        VERSION,
        "cc commons creativecommons",
        f"(?:cc by|{CC}|{CC_URL} by) 4 0",
    ),
    Rule("cc-by-sa", NAME, "sa commons", f"(?:cc|{CC_URL}) by sa|{CC} {SA}"),
    Rule(
        "cc-by-sa-2.0",
        VERSION,
        "sa commons",
        f"(?:(?:cc|{CC_URL}) by sa|{CC} {SA}) 2 0",
    ),
    Rule(
        "cc-by-sa-2.5",
        VERSION,
        "sa commons",
        f"(?:(?:cc|{CC_URL}) by sa|{CC} {SA}) 2 5",
    ),
    Rule(
        "cc-by-sa-3.0",
        VERSION,
        "sa commons",
        f"(?:(?:cc|{CC_URL}) by sa|{CC} {SA}) 3 0",
    ),
    Rule(
        "cc-by-sa-4.0",
        VERSION,
        "sa commons",
        f"(?:(?:cc|{CC_URL}) by sa|{CC} {SA}) 4 0",
    ),
    Rule(
        "cc-by-nd",
        NAME,
        "cc commons creativecommons",
        f"(?:cc|{CC_URL}) by nd|{CC} {ND}",
    ),
    Rule(
        "cc-by-nd-3.0",
        VERSION,
        "cc commons creativecommons",
        f"(?:(?:cc|{CC_URL}) by nd|{CC} {ND}) 3 0",
    ),
    Rule(
        "cc-by-nd-4.0",
        VERSION,
        "cc commons creativecommons",
        f"(?:(?:cc|{CC_URL}) by nd|{CC} {ND}) 4 0",
    ),
    Rule("cc-by-nc", NAME, "nc commons", f"(?:cc|{CC_URL}) by nc|{CC} {NC}"),
    Rule(
        "cc-by-nc-2.0",
        VERSION,
        "nc commons",
        f"(?:(?:cc|{CC_URL}) by nc|{CC} {NC}) 2 0",
    ),
    Rule(
        "cc-by-nc-3.0",
        VERSION,
        "nc commons",
        f"(?:(?:cc|{CC_URL}) by nc|{CC} {NC}) 3 0",
    ),
    Rule(
        "cc-by-nc-4.0",
        VERSION,
        "nc commons",
        f"(?:(?:cc|{CC_URL}) by nc|{CC} {NC}) 4 0",
    ),
    Rule("cc-by-nc-sa", NAME, "nc commons", f"(?:cc|{CC_URL}) by nc sa|{CC} {NC} {SA}"),
    Rule(
        "cc-by-nc-sa-2.0",
        VERSION,
        "nc commons",
        f"(?:(?:cc|{CC_URL}) by nc sa|{CC} {NC} {SA}) 2 0",
    ),
    Rule(
        "cc-by-nc-sa-3.0",
        VERSION,
        "nc commons",
        f"(?:(?:cc|{CC_URL}) by nc sa|{CC} {NC} {SA}) 3 0",
    ),
    Rule(
        "cc-by-nc-sa-4.0",
        VERSION,
        "nc commons",
        f"(?:(?:cc|{CC_URL}) by nc sa|{CC} {NC} {SA}) 4 0",
    ),
    Rule("cc-by-nc-nd", NAME, "nc commons", f"(?:cc|{CC_URL}) by nc nd|{CC} {NC} {ND}"),
    Rule(
        "cc-by-nc-nd-2.0",
        VERSION,
        "nc commons",
        f"(?:(?:cc|{CC_URL}) by nc nd|{CC} {NC} {ND}) 2 0",
    ),
    Rule(
        "cc-by-nc-nd-3.0",
        VERSION,
        "nc commons",
        f"(?:(?:cc|{CC_URL}) by nc nd|{CC} {NC} {ND}) 3 0",
    ),
    Rule(
        "cc-by-nc-nd-4.0",
        VERSION,
        "nc commons",
        f"(?:(?:cc|{CC_URL}) by nc nd|{CC} {NC} {ND}) 4 0",
    ),
    Rule("odbl-1.0", NAME, "database odbl", f"open database {LICENSE}|odbl"),
    Rule(
        "odc-by-1.0",
        NAME,
        "commons odc",
        f"open data commons attribution {LICENSE}|odc by",
    ),
    Rule("dbcl-1.0", NAME, "database", f"database contents {LICENSE}"),
    Rule(
        "cdla-permissive",
        NAME,
        "permissive",
        f"(?:community data {LICENSE} agreement|cdla) permissive",
    ),
    Rule(
        "cdla-sharing",
        NAME,
        "sharing",
        f"(?:community data {LICENSE} agreement|cdla) sharing",
    ),
    Rule("c-uda-1.0", NAME, "computational", "computational use of data agreement"),
    Rule("o-uda-1.0", NAME, "agreement", "open use of data agreement"),
    Rule("ogl", NAME, "government", f"open government {LICENSE}"),
    Rule("ogl-uk-3.0", VERSION, "government", f"open government {LICENSE} {V}3 0"),
    Rule("ogl-canada-2.0", VERSION, "canada", f"open government {LICENSE} canada"),
    Rule("etalab-2.0", NAME, "ouverte etalab", "licence ouverte|etalab 2 0"),
    Rule("dl-de", NAME, "datenlizenz", "datenlizenz deutschland"),
    Rule(
        "nlod",
        NAME,
        "norwegian nlod",
        f"norwegian {LICENSE} for open government data|nlod",
    ),
    Rule("lal", NAME, "art", f"free art {LICENSE}|licence art libre"),
    Rule("opubl-1.0", NAME, "publication", f"open publication {LICENSE}"),
    Rule("open-game", NAME, "game", f"open game {LICENSE}"),
)

_PUBLIC_DOMAIN = (
    Rule("cc0-1.0", NAME, "cc0", "cc0"),
    Rule("cc0-1.0", NAME, "zero", "(?:creative commons|cc) zero"),
    Rule(
        "cc0-1.0", NOTICE, "publicdomain", "creativecommons org publicdomain zero 1 0"
    ),
    Rule(
        "cc0-1.0",
        WORDING,
        "waived",
        "waived all copyright and related or neighbou?ring rights",
    ),
    Rule("cc-pdm-1.0", NAME, "mark", "public domain mark|publicdomain mark 1 0"),
    Rule(
        "pddl-1.0", NAME, "dedication", f"public domain dedication (?:and )?{LICENSE}"
    ),
    Rule("unlicense", NAME, "unlicense", "unlicense"),
    Rule(
        "unlicense",
        WORDING,
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    Rule("wtfpl", NAME, "wtfpl", "wtfpl"),
    Rule(
        "blessing", WORDING, "blessing", "in place of a legal notice here is a blessing"
    ),
    Rule("public-domain", MENTION, "domain", "(?:is|are) in the public domain"),
    Rule(
        "public-domain",
        NOTICE,
        "domain",
        "(?:released|placed|dedicated|put) (?:in|into|to) the public domain",
    ),
    Rule("public-domain", NAME, "restrictions", "no known copyright restrictions"),
    Rule("public-domain", MENTION, "gemeinfrei", "gemeinfrei"),
    Rule(
        "public-domain",
        MENTION,
        "dominio domaine",
        "de dominio p(?:ú|u)blico|dans le domaine public",
    ),
    Rule(
        "us-government-work",
        NOTICE,
        "government",
        "work of the (?:u s|us|united states) (?:federal )?government",
    ),
)

_RESTRICTED = (
    Rule("busl-1.1", NAME, "business busl", f"business source {LICENSE}|busl 1 1"),
    Rule("sspl-1.0", NAME, "server sspl", f"server side public {LICENSE}|sspl"),
    Rule("elastic-2.0", NAME, "elastic", f"elastic {LICENSE}"),
    Rule("fsl-1.1", NAME, "functional", f"functional source {LICENSE}"),
    Rule("commons-clause", NAME, "clause", "commons clause"),
    Rule("polyform-noncommercial", NAME, "polyform", f"polyform {NC}"),
    Rule("polyform-small-business", NAME, "polyform", "polyform small business"),
    Rule("polyform-shield", NAME, "polyform", "polyform shield"),
    Rule("prosperity", NAME, "prosperity", f"prosperity public {LICENSE}"),
    Rule("parity", NAME, "parity", f"parity public {LICENSE}"),
    Rule("hippocratic", NAME, "hippocratic", f"hippocratic {LICENSE}"),
    Rule("aladdin", NAME, "aladdin", f"aladdin free public {LICENSE}"),
    Rule(
        "openrail",
        NAME,
        "openrail rail responsible",
        f"openrail|open rail m|responsible ai {LICENSE}",
    ),
    Rule("eula", NAME, "agreement eula", f"end user {LICENSE} agreement|this eula"),
    Rule("all-rights-reserved", NAME, "reserved", "all rights (?:are )?reserved"),
    Rule("all-rights-reserved", NAME, "vorbehalten", "alle rechte vorbehalten"),
    Rule("all-rights-reserved", NAME, "droits", "tous droits r(?:é|e)serv(?:é|e)s"),
    Rule(
        "all-rights-reserved",
        NAME,
        "derechos",
        "todos los derechos reservados|reservados todos los derechos",
    ),
    Rule("all-rights-reserved", NAME, "direitos", "todos os direitos reservados"),
    Rule("all-rights-reserved", NAME, "diritti", "tutti i diritti (?:sono )?riservati"),
    Rule("all-rights-reserved", NAME, "voorbehouden", "alle rechten voorbehouden"),
    Rule(
        "proprietary",
        NOTICE,
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    Rule(
        "proprietary",
        NOTICE,
        "prohibited",
        r"unauthori[sz]ed (?:copying|reproduction)(?: \S+){0,12}? prohibited",
    ),
    Rule("proprietary", NOTICE, "reproduced", r"no part of this \S+ may be reproduced"),
    Rule(
        "proprietary",
        NOTICE,
        "rewritten",
        "may not be published broadcast rewritten or redistributed",
    ),
    Rule(
        "proprietary",
        NOTICE,
        "written",
        r"may not be (?:copied|reproduced)(?: \S+){0,20}? written permission",
    ),
    Rule(
        "non-commercial",
        NAME,
        "commercial noncommercial",
        f"for (?:personal )?(?:and )?{NC} (?:use|purposes) only",
    ),
    Rule(
        "non-commercial",
        NAME,
        "commercial",
        "not for commercial use|commercial use is (?:strictly )?prohibited",
    ),
    Rule(
        "research-only",
        NAME,
        "research",
        "for (?:academic )?research (?:use|purposes) only",
    ),
    Rule(
        "no-text-mining",
        NOTICE,
        "mining",
        r"rights (?:\S+ ){0,6}?for text and data mining",
    ),
    Rule(
        "no-text-mining",
        NOTICE,
        "train training",
        "not be used (?:to train|for training) (?:ai|machine learning)",
    ),
)

RULES = (
    *BASE_RULES,
    *_PERMISSIVE,
    *_GNU,
    *_OTHER_COPYLEFT,
    *_CONTENT,
    *_PUBLIC_DOMAIN,
    *_RESTRICTED,
)
