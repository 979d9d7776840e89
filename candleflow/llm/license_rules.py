"""License detection rules, grouped in descending order of priority.

Each entry has a label, keywords and a regex pattern. Patterns match whole words in lowercased text
with ASCII punctuation and whitespace collapsed to single spaces, so ``Apache-2.0`` becomes
``apache 2 0``. In a pattern, `` ~ `` skips up to eight words, and character classes must not
contain spaces. A rule runs only on texts that contain all its keywords; ``a|b`` accepts either.
"""

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A license detection rule. Its ``priority`` (0 to 100) is also the match confidence."""

    label: str
    keywords: str
    pattern: str
    priority: int


_LICENSE = "licen[cs]e"
_LICENSED = "(licen[cs]ed|released|distributed|published|provided|available|offered)"
_UNDER = f"{_LICENSED} under( the terms of)?( the| an?)?"
_VERSION_PREFIX = "(version |ver |v ?)?"
_SHORT_VERSION_PREFIX = "( version | ver | v ?| |v)?"
_SPDX = "spdx license identifier"
_CC = "creativecommons org"
_NC = "non ?commercial"
_ND = "no ?deriv(s|atives|ative works)"
_SA = "share ?alike"
_ES_BY = "atribución|reconocimiento"
_LICENSE_KEYWORDS = "license|licence"

# SPDX identifiers and license URLs.
_IDENTIFIERS = (
    ("0bsd", "spdx", f"{_SPDX} 0bsd"),
    ("agpl-3.0", "spdx agpl", f"{_SPDX} agpl 3 0"),
    ("apache-2.0", "spdx apache", f"{_SPDX} apache 2 0"),
    ("artistic-2.0", "spdx artistic", f"{_SPDX} artistic 2 0"),
    ("bsd-2-clause", "spdx bsd", f"{_SPDX} bsd 2 clause"),
    ("bsd-3-clause", "spdx bsd", f"{_SPDX} bsd 3 clause"),
    ("bsd-4-clause", "spdx bsd", f"{_SPDX} bsd 4 clause"),
    ("bsl-1.0", "spdx bsl", f"{_SPDX} bsl 1 0"),
    ("busl-1.1", "spdx busl", f"{_SPDX} busl 1 1"),
    ("cc0", "spdx cc0", f"{_SPDX} cc0 1 0"),
    ("cddl", "spdx cddl", f"{_SPDX} cddl 1 [01]"),
    ("epl-1.0", "spdx epl", f"{_SPDX} epl 1 0"),
    ("epl-2.0", "spdx epl", f"{_SPDX} epl 2 0"),
    ("eupl", "spdx eupl", f"{_SPDX} eupl 1 [012]"),
    ("gfdl", "spdx gfdl", f"{_SPDX} gfdl 1 [123]"),
    ("gpl-2.0", "spdx gpl", f"{_SPDX} gpl 2 0"),
    ("gpl-3.0", "spdx gpl", f"{_SPDX} gpl 3 0"),
    ("isc", "spdx isc", f"{_SPDX} isc"),
    ("lgpl-2.0", "spdx lgpl", f"{_SPDX} lgpl 2 0"),
    ("lgpl-2.1", "spdx lgpl", f"{_SPDX} lgpl 2 1"),
    ("lgpl-3.0", "spdx lgpl", f"{_SPDX} lgpl 3 0"),
    ("mit", "spdx mit", f"{_SPDX} mit"),
    ("mit-0", "spdx mit", f"{_SPDX} mit 0"),
    ("mpl-2.0", "spdx mpl", f"{_SPDX} mpl 2 0"),
    ("ofl", "spdx ofl", f"{_SPDX} ofl 1 [01]"),
    ("unlicense", "spdx unlicense", f"{_SPDX} unlicense"),
    ("zlib", "spdx zlib", f"{_SPDX} zlib"),
    ("agpl-3.0", "gnu agpl", "gnu org licenses agpl( 3 0)?"),
    ("apache-1.1", "apache org", "apache org licenses license 1 1"),
    ("apache-2.0", "apache org", "apache org licenses license 2 0"),
    ("apache-2.0", "opensource apache", "opensource org licenses? apache 2 0"),
    ("bsd-2-clause", "opensource bsd", "opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", "opensource bsd", "opensource org licenses? bsd 3 clause"),
    ("bsl-1.0", "boost org", "boost org license 1 0"),
    ("cc-by", "creativecommons", f"{_CC} licenses by"),
    ("cc-by-nc", "creativecommons nc", f"{_CC} licenses by nc"),
    ("cc-by-nc-nd", "creativecommons nd", f"{_CC} licenses by (nc nd|nd nc)"),
    ("cc-by-nc-sa", "creativecommons sa", f"{_CC} licenses by nc sa"),
    ("cc-by-nd", "creativecommons nd", f"{_CC} licenses by nd"),
    ("cc-by-sa", "creativecommons sa", f"{_CC} licenses by sa"),
    ("cc0", "creativecommons zero", f"{_CC} publicdomain zero"),
    ("epl-1.0", "eclipse epl", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse epl", "eclipse org legal epl (2 0|v20)"),
    ("gfdl", "gnu fdl", "gnu org (licenses|copyleft) fdl"),
    ("gpl", "gnu gpl", "gnu org (licenses|copyleft) gpl"),
    ("gpl-2.0", "gnu gpl", "gnu org licenses( old licenses)? gpl 2 0"),
    ("gpl-3.0", "gnu gpl", "gnu org licenses gpl 3 0"),
    ("lgpl", "gnu org", "gnu org (licenses lgpl|copyleft lesser)"),
    ("lgpl-2.1", "gnu lgpl", "gnu org licenses( old licenses)? lgpl 2 1"),
    ("lgpl-3.0", "gnu lgpl", "gnu org licenses lgpl 3 0"),
    ("mit", "opensource mit", "opensource org licenses? mit( license)?"),
    ("mpl-1.1", "mozilla mpl", "mozilla org mpl( mpl)? 1 1"),
    ("mpl-2.0", "mozilla mpl", "mozilla org( en us)? mpl 2 0"),
    ("odbl", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by", "opendatacommons", "opendatacommons org licenses by"),
    ("ofl", "sil ofl", "scripts sil org ofl"),
    (
        "ogl-uk",
        "nationalarchives",
        "nationalarchives gov uk doc open government licence",
    ),
    ("pddl", "opendatacommons", "opendatacommons org licenses pddl"),
    ("public-domain", "creativecommons mark", f"{_CC} publicdomain mark"),
    ("unlicense", "unlicense org", "unlicense org"),
    ("wtfpl", "wtfpl net", "wtfpl net"),
)

# Distinctive phrases that indicate the license text itself is present.
_LICENSE_PHRASES = (
    (
        "agpl-3.0",
        "remote interaction",
        "remote network interaction use with the gnu ~ license",
    ),
    (
        "apache-1.1",
        "apache developed",
        "includes software developed by the apache software",
    ),
    (
        "apache-2.0",
        "asf",
        "licensed to the apache software foundation asf under one or more",
    ),
    (
        "apache-2.0",
        "compliance file",
        "you may not use this file except in compliance with",
    ),
    ("artistic", "semblance", "maintains some semblance of artistic control"),
    (
        "beerware",
        "beer stuff",
        "you think this stuff is worth it you can buy me a beer",
    ),
    (
        "bsd",
        "redistribution binary",
        "redistribution and use in source and binary forms",
    ),
    (
        "bsd-3-clause",
        "endorse promote",
        "may be used to endorse or promote products derived from",
    ),
    (
        "bsd-4-clause",
        "advertising mentioning",
        "all advertising materials mentioning features",
    ),
    (
        "bsl-1.0",
        "charge organization",
        "granted free of charge to any person or organization",
    ),
    (
        "cc0",
        "waived neighboring",
        "waived all copyright and related or neighboring rights",
    ),
    ("cddl", "cddl header", "include this cddl header in each file"),
    ("gfdl", "invariant cover", "with no invariant sections no front cover texts"),
    (
        "gpl-2.0",
        "designed licenses",
        "licenses for most software are designed to take away your",
    ),
    (
        "gpl-3.0",
        "gnu copyleft",
        "gnu general public license is a free copyleft license",
    ),
    (
        "hpnd",
        "supporting appear",
        "this permission notice appear in supporting documentation",
    ),
    (
        "isc",
        "hereby fee",
        "this software for any purpose with or without fee is hereby granted",
    ),
    ("json", "evil software", "the software shall be used for good not evil"),
    (
        "lgpl-3.0",
        "lesser incorporates",
        "lesser general public license incorporates the terms",
    ),
    (
        "mit",
        "hereby obtaining",
        "hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "mit",
        "substantial portions",
        "in all copies or substantial portions of the software",
    ),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    (
        "ms-pl",
        "governs accompanying",
        "this license governs use of the accompanying software",
    ),
    (
        "ofl",
        "font sold",
        "neither the font software nor any of its ~ may be sold by itself",
    ),
    (
        "openssl",
        "openssl toolkit",
        "by the openssl project for use in the openssl toolkit",
    ),
    (
        "postgresql",
        "hereby fee",
        "without fee and without a written agreement is hereby granted",
    ),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
)

# License names that specify a version or variant.
_EXACT_NAMES = (
    (
        "afl-3.0",
        "academic free",
        f"academic free {_LICENSE}( afl)? {_VERSION_PREFIX}3( 0)?",
    ),
    (
        "agpl-3.0",
        "affero",
        f"(gnu )?affero (general public {_LICENSE}|gpl) {_VERSION_PREFIX}3( 0)?",
    ),
    ("agpl-3.0", "agpl|agpl3|agplv3", f"agpl{_SHORT_VERSION_PREFIX}3( 0)?"),
    ("apache-1.0", "apache", f"apache( software)? {_LICENSE} {_VERSION_PREFIX}1 0"),
    ("apache-1.1", "apache", f"apache( software)? {_LICENSE} {_VERSION_PREFIX}1 1"),
    (
        "apache-2.0",
        "apache",
        f"apache( software| public)? {_LICENSE} {_VERSION_PREFIX}2( 0)?",
    ),
    (
        "apache-2.0",
        "apache",
        f"apache {_VERSION_PREFIX}2( 0)? {_LICENSE}d?|{_UNDER} apache {_VERSION_PREFIX}2( 0)?",
    ),
    (
        "apsl-2.0",
        "apple source",
        f"apple public source {_LICENSE} {_VERSION_PREFIX}2( 0)?",
    ),
    ("artistic-1.0", "artistic", f"artistic {_LICENSE} {_VERSION_PREFIX}1 0"),
    ("artistic-2.0", "artistic", f"artistic {_LICENSE} {_VERSION_PREFIX}2( 0)?"),
    ("0bsd", "bsd zero", f"(zero clause bsd|bsd zero clause)( {_LICENSE})?"),
    (
        "bsd-2-clause",
        "bsd clause",
        f"((2|two) clause bsd|bsd (2|two) clause)( {_LICENSE})?",
    ),
    ("bsd-2-clause", "simplified|freebsd", f"(simplified bsd|freebsd) {_LICENSE}"),
    (
        "bsd-3-clause",
        "bsd clause",
        f"((3|three) clause bsd|bsd (3|three) clause)( {_LICENSE})?",
    ),
    ("bsd-3-clause", "bsd", f"(new|modified|revised) bsd {_LICENSE}"),
    (
        "bsd-4-clause",
        "bsd clause",
        f"((4|four) clause bsd|bsd (4|four) clause)( {_LICENSE})?",
    ),
    ("bsd-4-clause", "bsd", f"(original|old) bsd {_LICENSE}"),
    ("bsl-1.0", "boost software", f"boost software {_LICENSE}( {_VERSION_PREFIX}1 0)?"),
    (
        "busl-1.1",
        f"business {_LICENSE_KEYWORDS}",
        f"business source {_LICENSE}( {_VERSION_PREFIX}1 1)?",
    ),
    ("cc-by-nc", "cc nc", "cc by nc"),
    ("cc-by-nc", "commons attribution", f"creative commons attribution {_NC}"),
    ("cc-by-nc-nd", "cc nd", "cc by (nc nd|nd nc)"),
    ("cc-by-nc-nd", "attribution", f"(creative commons )?attribution {_NC} {_ND}"),
    ("cc-by-nc-sa", "cc sa", "cc by nc sa"),
    ("cc-by-nc-sa", "attribution", f"(creative commons )?attribution {_NC} {_SA}"),
    ("cc-by-nd", "cc nd", "cc by nd"),
    ("cc-by-nd", "attribution", f"(creative commons )?attribution {_ND}"),
    ("cc-by-sa", "cc sa", "cc by sa"),
    ("cc-by-sa", "attribution", f"(creative commons )?attribution {_SA}"),
    (
        "cc-by-nc",
        "namensnennung",
        "namensnennung (nicht ?kommerziell|keine kommerzielle nutzung)",
    ),
    ("cc-by-nd", "namensnennung", "namensnennung keine bearbeitung(en)?"),
    (
        "cc-by-sa",
        "namensnennung",
        "namensnennung weitergabe unter gleichen bedingungen",
    ),
    (
        "cc-by-nc",
        "attribution commerciale",
        "attribution pas d( |’)utilisation commerciale",
    ),
    ("cc-by-nd", "attribution pas", "attribution pas de modification"),
    (
        "cc-by-sa",
        "attribution partage",
        "attribution partage dans les mêmes conditions",
    ),
    ("cc-by-nc", _ES_BY, f"({_ES_BY}) no ?comercial"),
    ("cc-by-nd", _ES_BY, f"({_ES_BY}) sin ?(obra ?)?derivadas?"),
    ("cc-by-sa", _ES_BY, f"({_ES_BY}) compartir ?igual"),
    ("cc0", "cc0", "cc0( 1 0)?( universal)?( public domain dedication)?"),
    ("cc0", "commons zero", "creative commons zero"),
    (
        "cdla-permissive",
        "permissive",
        f"(cdla|community data {_LICENSE} agreement) permissive",
    ),
    ("cdla-sharing", "sharing", f"(cdla|community data {_LICENSE} agreement) sharing"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    (
        "ecl-2.0",
        "educational community",
        f"educational community {_LICENSE} {_VERSION_PREFIX}2( 0)?",
    ),
    ("elastic-2.0", "elastic", f"elastic {_LICENSE} {_VERSION_PREFIX}2( 0)?"),
    ("epl-1.0", "eclipse|epl", f"(eclipse public {_LICENSE}|epl) {_VERSION_PREFIX}1 0"),
    ("epl-2.0", "eclipse|epl", f"(eclipse public {_LICENSE}|epl) {_VERSION_PREFIX}2 0"),
    (
        "eupl-1.1",
        "european|eupl",
        f"(european union public {_LICENSE}|eupl) {_VERSION_PREFIX}1 1",
    ),
    (
        "eupl-1.2",
        "european|eupl",
        f"(european union public {_LICENSE}|eupl) {_VERSION_PREFIX}1 2",
    ),
    (
        "gfdl-1.2",
        "documentation|gfdl",
        f"((gnu )?free documentation {_LICENSE}|gfdl) {_VERSION_PREFIX}1 2",
    ),
    (
        "gfdl-1.3",
        "documentation|gfdl",
        f"((gnu )?free documentation {_LICENSE}|gfdl) {_VERSION_PREFIX}1 3",
    ),
    (
        "gpl-1.0",
        "gnu general",
        f"gnu general public {_LICENSE}( gpl)? {_VERSION_PREFIX}1( 0)?",
    ),
    (
        "gpl-2.0",
        "gnu general",
        f"gnu general public {_LICENSE}( gpl)? {_VERSION_PREFIX}2( 0)?",
    ),
    (
        "gpl-2.0",
        "gnu published",
        f"gnu general public {_LICENSE} as published ~ version 2",
    ),
    ("gpl-2.0", "gnu version", f"version 2 of the gnu general public {_LICENSE}"),
    ("gpl-2.0", "gpl|gpl2|gplv2", f"gpl{_SHORT_VERSION_PREFIX}2( 0)?"),
    (
        "gpl-3.0",
        "gnu general",
        f"gnu general public {_LICENSE}( gpl)? {_VERSION_PREFIX}3( 0)?",
    ),
    (
        "gpl-3.0",
        "gnu published",
        f"gnu general public {_LICENSE} as published ~ version 3",
    ),
    ("gpl-3.0", "gnu version", f"version 3 of the gnu general public {_LICENSE}"),
    ("gpl-3.0", "gpl|gpl3|gplv3", f"gpl{_SHORT_VERSION_PREFIX}3( 0)?"),
    (
        "lgpl-2.0",
        "library general",
        f"(gnu )?library general public {_LICENSE}( {_VERSION_PREFIX}2( 0)?)?",
    ),
    (
        "lgpl-2.1",
        "lesser",
        f"(gnu )?lesser general public {_LICENSE}( lgpl)? {_VERSION_PREFIX}2 1",
    ),
    (
        "lgpl-2.1",
        "lesser version",
        f"lesser general public {_LICENSE} as published ~ version 2 1",
    ),
    ("lgpl-2.1", "lgpl|lgpl2|lgplv2", f"lgpl{_SHORT_VERSION_PREFIX}2 1"),
    (
        "lgpl-3.0",
        "lesser",
        f"(gnu )?lesser general public {_LICENSE}( lgpl)? {_VERSION_PREFIX}3( 0)?",
    ),
    (
        "lgpl-3.0",
        "lesser version",
        f"lesser general public {_LICENSE} as published ~ version 3",
    ),
    ("lgpl-3.0", "lgpl|lgpl3|lgplv3", f"lgpl{_SHORT_VERSION_PREFIX}3( 0)?"),
    (
        "lppl-1.3",
        "latex|lppl",
        f"(latex project public {_LICENSE}|lppl) {_VERSION_PREFIX}1 3[abc]?",
    ),
    ("mit-0", "mit attribution", f"mit no attribution( {_LICENSE})?"),
    ("mpl-1.0", "mozilla|mpl", f"(mozilla public {_LICENSE}|mpl) {_VERSION_PREFIX}1 0"),
    ("mpl-1.1", "mozilla|mpl", f"(mozilla public {_LICENSE}|mpl) {_VERSION_PREFIX}1 1"),
    (
        "mpl-2.0",
        "mozilla|mpl",
        f"(mozilla public {_LICENSE}|mpl) {_VERSION_PREFIX}2( 0)?",
    ),
    (
        "mulan-2.0",
        "mulan",
        f"mulan (psl|permissive software {_LICENSE}) {_VERSION_PREFIX}2",
    ),
    ("ofl-1.1", "font|ofl", f"((sil )?open font {_LICENSE}|ofl) {_VERSION_PREFIX}1 1"),
    ("ogl-canada", "government canada", "open government licence canada"),
    (
        "ogl-uk",
        "government licence",
        f"open government licence {_VERSION_PREFIX}[123] 0",
    ),
    (
        "osl-3.0",
        f"open software {_LICENSE_KEYWORDS}",
        f"open software {_LICENSE}( osl)? {_VERSION_PREFIX}3( 0)?",
    ),
    ("polyform-nc", "polyform", f"polyform {_NC}( {_LICENSE})?"),
    ("polyform-shield", "polyform", f"polyform shield( {_LICENSE})?"),
    ("zpl-2.1", "zope|zpl", f"(zope public {_LICENSE}|zpl) {_VERSION_PREFIX}2 1"),
)

# Generic license and license family names.
_NAMES = (
    ("afl", "academic free", f"academic free {_LICENSE}"),
    ("agpl", "affero", f"(gnu )?affero (general public {_LICENSE}|gpl)"),
    ("agpl", "agpl", f"gnu agpl|agpl {_LICENSE}d?|{_UNDER} agpl"),
    ("apache", "apache", f"apache( software| public)? {_LICENSE}d?"),
    ("apsl", "apple source", f"apple public source {_LICENSE}"),
    ("artistic", "artistic", f"(perl|clarified|{_UNDER}) artistic {_LICENSE}"),
    ("artistic", "perl itself", "under the same terms as perl itself"),
    ("beerware", "beer|beerware", f"beer ?ware {_LICENSE}"),
    ("blueoak", "oak model", f"blue oak model {_LICENSE}"),
    ("bsd", "bsd", f"bsd( style| like)? {_LICENSE}d?|{_UNDER} bsd"),
    ("cc-by", "cc", "cc by"),
    (
        "cc-by",
        "commons",
        "creative commons (attribution|namensnennung|atribución|reconocimiento)",
    ),
    (
        "cddl",
        "development distribution",
        f"common development and distribution {_LICENSE}",
    ),
    ("cecill", "cecill", f"cecill( free software)? {_LICENSE}|licence cecill"),
    ("commons-clause", "commons clause", f"commons clause( {_LICENSE} condition)?"),
    ("cpal", "common attribution", f"common public attribution {_LICENSE}"),
    ("cpl", f"common {_LICENSE_KEYWORDS}", f"common public {_LICENSE}"),
    ("cpol", f"project {_LICENSE_KEYWORDS}", f"code project open {_LICENSE}"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("edl", "eclipse", f"eclipse distribution {_LICENSE}"),
    ("epl", "eclipse", f"eclipse public {_LICENSE}"),
    ("etalab", "ouverte", "licence ouverte"),
    ("eupl", "european|eupl", f"european union public {_LICENSE}|{_UNDER} eupl"),
    ("free-art", f"art {_LICENSE_KEYWORDS}", f"free art {_LICENSE}|licence art libre"),
    ("fsl", "functional source", f"functional source {_LICENSE}"),
    ("ftl", "freetype", f"freetype( project)? {_LICENSE}"),
    (
        "gfdl",
        "documentation|gfdl",
        f"(gnu )?free documentation {_LICENSE}|{_UNDER} gfdl",
    ),
    ("gpl", "gnu", f"gnu (general )?public {_LICENSE}"),
    ("gpl", "gpl", f"gnu gpl|gpl {_LICENSE}d?|{_UNDER} gpl"),
    ("gpl", "gnu publique", "licence publique générale gnu"),
    ("gpl", "gnu licencia", "licencia pública general( de)? gnu"),
    ("ipl", "ibm", f"ibm public {_LICENSE}"),
    ("isc", "isc", f"isc {_LICENSE}d?"),
    ("lgpl", "lesser", f"(gnu lesser|lesser( gnu)?)( general)? public {_LICENSE}"),
    ("lgpl", "lgpl", f"gnu lgpl|lgpl {_LICENSE}d?|{_UNDER} lgpl"),
    ("libpng", "libpng", f"libpng {_LICENSE}"),
    ("lppl", "latex", f"latex project public {_LICENSE}"),
    (
        "mit",
        "mit license|licence|licensed|licenced",
        f"mit( style| x11| expat)? {_LICENSE}d?",
    ),
    ("mit", "mit under", f"{_UNDER} mit"),
    ("mit", "expat", f"expat {_LICENSE}"),
    ("mit", "mit lizenz|licence|licencia", "mit lizenz|(sous licence|licencia) mit"),
    ("mpl", "mozilla", f"mozilla public {_LICENSE}"),
    ("ms-pl", "microsoft", f"microsoft (public|permissive) {_LICENSE}"),
    ("ms-rl", "microsoft reciprocal", f"microsoft reciprocal {_LICENSE}"),
    ("nasa", "nasa agreement", "nasa open source agreement"),
    ("ncsa", "ncsa", f"(illinois )?ncsa( open source)? {_LICENSE}"),
    ("npl", "netscape", f"netscape public {_LICENSE}"),
    ("odbl", "database|odbl", f"open database {_LICENSE}|odbl"),
    ("odc-by", "commons attribution", f"open data commons attribution {_LICENSE}"),
    ("ofl", "font", f"(sil )?open font {_LICENSE}"),
    ("ogl", "government", f"open government {_LICENSE}"),
    ("openldap", "openldap", f"openldap public {_LICENSE}"),
    ("openrail", "openrail|rail", "(creativeml |bigscience )?(openrail|open rail m)"),
    ("openssl", "openssl", f"openssl {_LICENSE}"),
    ("opl", "publication open", f"open publication {_LICENSE}"),
    ("osl", f"open software {_LICENSE_KEYWORDS}", f"open software {_LICENSE}"),
    ("pddl", "dedication", f"public domain dedication and {_LICENSE}"),
    ("php", f"php {_LICENSE_KEYWORDS}", f"the php {_LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("psf", "python|psf", f"(python software foundation|psf) {_LICENSE}"),
    ("qpl", f"q {_LICENSE_KEYWORDS}", f"q public {_LICENSE}"),
    ("rpl", "reciprocal", f"reciprocal public {_LICENSE}"),
    ("ruby", "ruby", f"ruby( s)? {_LICENSE}|under the same terms as ruby"),
    ("sleepycat", "sleepycat", f"sleepycat( public)? {_LICENSE}"),
    ("spl", f"sun {_LICENSE_KEYWORDS}", f"sun public {_LICENSE}"),
    ("sspl", f"server {_LICENSE_KEYWORDS}", f"server side public {_LICENSE}"),
    ("unicode", "unicode", f"unicode( inc)? {_LICENSE}( agreement)?"),
    ("unlicense", "unlicense", "the unlicense"),
    ("upl", "universal permissive", f"universal permissive {_LICENSE}"),
    ("vim", "vim", f"vim {_LICENSE}"),
    ("w3c", "w3c", f"w3c (software|document)( notice and| and document)? {_LICENSE}"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("wxwindows", "wxwindows", f"wxwindows( library)? {_LICENSE}"),
    ("x11", "x11", f"x11 {_LICENSE}"),
    ("zlib", "zlib", f"zlib( libpng)? {_LICENSE}"),
    ("zpl", "zope", f"zope public {_LICENSE}"),
)

# Rights statements that do not name a specific license.
_STATEMENTS = (
    ("all-rights-reserved", "rights reserved", "all rights (are )?reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "droits", "tous droits r[ée]serv[ée]s"),
    ("all-rights-reserved", "derechos", "todos los derechos reservados"),
    ("all-rights-reserved", "diritti", "tutti i diritti (sono )?riservati"),
    ("all-rights-reserved", "direitos", "todos os direitos reservados"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    ("cc", "creative commons", f"creative commons( {_LICENSE})?"),
    ("cc", "rights reserved", "some rights reserved"),
    (
        "no-ai-training",
        "train|training",
        "(may|must) not be used ~ train(ing)? ~ (ai|models?)",
    ),
    ("no-ai-training", "mining reserved", "text and data mining ~ reserved"),
    ("no-redistribution", "reproduced", "no part of this ~ may be reproduced"),
    ("no-redistribution", "redistributed", "may not be ~ redistributed"),
    (
        "no-redistribution",
        "prohibited",
        "unauthori[sz]ed (copying|reproduction) ~ prohibited",
    ),
    ("non-commercial", "commercial|noncommercial", f"for ~ {_NC} (use|purposes) only"),
    ("non-commercial", "commercial", "not for commercial use"),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("proprietary", "user agreement", f"end user {_LICENSE} agreement"),
    ("public-domain", "domain", "(is|are|placed) in the public domain"),
    ("public-domain", "domain", "(released|dedicated) (in)?to the public domain"),
    (
        "research-only",
        "research|academic only",
        "for (academic|research) (use|purposes) only",
    ),
)

NAME_PRIORITY = 70

RULES = tuple(
    LicenseRule(*entry, priority)
    for priority, entries in (
        (100, _IDENTIFIERS),
        (90, _LICENSE_PHRASES),
        (85, _EXACT_NAMES),
        (NAME_PRIORITY, _NAMES),
        (40, _STATEMENTS),
    )
    for entry in entries
)
