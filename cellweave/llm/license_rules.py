r"""Signature rules for license detection, ordered by descending confidence.

Each rule is a label and a regular expression matched against normalized text: lowercase words joined by single
spaces. Punctuation is removed, so ``CC BY-NC 4.0`` becomes ``cc by nc 4 0``. Each rule has one keyword, marked
with ``@``. The keyword must be a whole, literal word present in every match, and a match may extend at most
``CONTEXT_WORDS`` words on either side of it. Patterns match whole words only.
"""

CONTEXT_WORDS = 24

_VERSION = r"(?:version |ver |v |v)?"
_LICENSE = r"licen[cs]e"
_FROM_FSF = r"(?:as published by the free software foundation )?(?:either )?"
_OR_LATER = r"(?:of the licen[cs]e )?or (?:at your option )?(?:any )?later(?: version)?"
_NON_COMMERCIAL = r"non ?commercial"
_SHARE_ALIKE = r"share ?alike"
_NO_DERIVATIVES = r"no ?deriv(?:s|atives?(?: works)?)"
_SPDX = r"@spdx license identifier"
_CC_URL = r"@creativecommons org licenses"

# Machine-readable SPDX license identifiers.
SPDX_TAG_RULES = (
    ("0bsd", rf"{_SPDX} 0bsd"),
    ("agpl-3", rf"{_SPDX} agpl 3 0(?: only)?"),
    ("agpl-3-or-later", rf"{_SPDX} agpl 3 0 or later"),
    ("apache-2", rf"{_SPDX} apache 2 0"),
    ("apache-2-llvm", rf"{_SPDX} apache 2 0 with llvm exception"),
    ("artistic-2", rf"{_SPDX} artistic 2 0"),
    ("boost-1", rf"{_SPDX} bsl 1 0"),
    ("bsd-2-clause", rf"{_SPDX} bsd 2 clause"),
    ("bsd-3-clause", rf"{_SPDX} bsd 3 clause"),
    ("bsd-4-clause", rf"{_SPDX} bsd 4 clause"),
    ("busl-1.1", rf"{_SPDX} busl 1 1"),
    ("cc0", rf"{_SPDX} cc0 1 0"),
    ("cddl", rf"{_SPDX} cddl 1 [01]"),
    ("epl-1", rf"{_SPDX} epl 1 0"),
    ("epl-2", rf"{_SPDX} epl 2 0"),
    ("eupl", rf"{_SPDX} eupl 1 [012]"),
    ("gpl-2", rf"{_SPDX} gpl 2 0(?: only)?"),
    ("gpl-2-or-later", rf"{_SPDX} gpl 2 0 or later"),
    ("gpl-3", rf"{_SPDX} gpl 3 0(?: only)?"),
    ("gpl-3-or-later", rf"{_SPDX} gpl 3 0 or later"),
    ("isc", rf"{_SPDX} isc"),
    ("lgpl-2.1", rf"{_SPDX} lgpl 2 1(?: only)?"),
    ("lgpl-2.1-or-later", rf"{_SPDX} lgpl 2 1 or later"),
    ("lgpl-3", rf"{_SPDX} lgpl 3 0(?: only)?"),
    ("lgpl-3-or-later", rf"{_SPDX} lgpl 3 0 or later"),
    ("mit", rf"{_SPDX} mit"),
    ("mit-0", rf"{_SPDX} mit 0"),
    ("mpl-2", rf"{_SPDX} mpl 2 0"),
    ("ofl", rf"{_SPDX} ofl 1 [01]"),
    ("unlicense", rf"{_SPDX} unlicense"),
    ("zlib", rf"{_SPDX} zlib"),
)

# Excerpts from license texts and their standard notices.
LICENSE_TEXT_RULES = (
    (
        "apache-2",
        r"licensed to the apache software foundation @asf under one or more contributor license agreements",
    ),
    (
        "apache-2",
        r"terms and conditions for use @reproduction and distribution 1 definitions",
    ),
    ("apache-1.1", r"this product includes software developed by the @apache group"),
    ("beerware", r"you think this stuff is worth it you can buy me a @beer in return"),
    (
        "boost-1",
        r"@hereby granted free of charge to any person or organization obtaining a copy of the software",
    ),
    (
        "bsd",
        r"@redistribution and use in source and binary forms with or without modification are permitted",
    ),
    (
        "bsd-3-clause",
        r"contributors may be used to @endorse or promote products derived from this software",
    ),
    (
        "bsd-4-clause",
        r"all advertising materials @mentioning features or use of this software must display",
    ),
    ("cc0", r"has @waived all copyright and related or neighbou?ring rights"),
    ("classpath-exception", r"subject to the @classpath exception"),
    (
        "fsf-all-permissive",
        r"with or without modification are permitted in any medium without @royalty",
    ),
    ("gfdl", r"with no @invariant sections (?:with )?no front cover texts"),
    (
        "hpnd",
        r"distribute this software and its documentation for any purpose and without fee is @hereby granted",
    ),
    (
        "isc",
        r"distribute this software for any purpose with or without fee is @hereby granted provided that",
    ),
    (
        "0bsd",
        r"distribute this software for any purpose with or without fee is @hereby granted the software is",
    ),
    ("json", r"the software shall be used for good not @evil"),
    (
        "mit",
        r"permission is @hereby granted free of charge to any person obtaining a copy",
    ),
    ("mpl-2", r"if a copy of the @mpl was not distributed with this file"),
    (
        "ncsa",
        r"to deal with the software without @restriction including without limitation",
    ),
    (
        "ofl",
        r"permission is @hereby granted free of charge to any person obtaining a copy of the font software",
    ),
    ("openssl", r"this product includes software developed by the @openssl project"),
    (
        "postgresql",
        r"for any purpose without fee and without a written agreement is @hereby granted",
    ),
    ("public-domain", r"the author @disclaims copyright to this source code"),
    (
        "unicode",
        r"@hereby granted free of charge to any person obtaining a copy of (?:the unicode )?data files",
    ),
    (
        "unlicense",
        r"this is free and @unencumbered software released into the public domain",
    ),
    ("x11", r"the name of the x @consortium shall not be used in advertising"),
    ("zlib", r"the origin of this software must not be @misrepresented"),
)

# URLs of published licenses.
URL_RULES = (
    ("cc-by", rf"{_CC_URL} by"),
    ("cc-by-sa", rf"{_CC_URL} by sa"),
    ("cc-by-nd", rf"{_CC_URL} by nd"),
    ("cc-by-nc", rf"{_CC_URL} by nc"),
    ("cc-by-nc-sa", rf"{_CC_URL} by nc sa"),
    ("cc-by-nc-nd", rf"{_CC_URL} by (?:nc nd|nd nc)"),
    ("cc0", r"@creativecommons org publicdomain zero"),
    (
        "public-domain",
        r"@creativecommons org (?:publicdomain mark|licenses publicdomain)",
    ),
    ("apache-2", r"@apache org licenses license 2 0"),
    ("agpl", r"@gnu org licenses agpl"),
    ("agpl-3", r"@gnu org licenses agpl 3 0"),
    ("gfdl", r"@gnu org (?:licenses|copyleft) fdl"),
    ("gpl", r"@gnu org (?:licenses|copyleft) gpl"),
    ("gpl-2", r"@gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3", r"@gnu org licenses gpl 3 0"),
    ("lgpl", r"@gnu org (?:licenses lgpl|copyleft lesser)"),
    ("lgpl-2.1", r"@gnu org licenses (?:old licenses )?lgpl 2 1"),
    ("lgpl-3", r"@gnu org licenses lgpl 3 0"),
    ("mit", r"@opensource org licenses? mit"),
    ("isc", r"@opensource org licenses? isc"),
    ("bsd-2-clause", r"@opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", r"@opensource org licenses? bsd 3 clause"),
    ("mpl-2", r"@mozilla org mpl 2 0"),
    ("epl-1", r"@eclipse org legal epl v10"),
    ("epl-2", r"@eclipse org legal epl (?:2 0|v20)"),
    ("boost-1", r"@boost org license 1 0 txt"),
    ("odbl", r"@opendatacommons org licenses odbl"),
    ("odc-by", r"@opendatacommons org licenses by"),
    ("pddl", r"@opendatacommons org licenses pddl"),
    ("ofl", r"scripts sil org @ofl"),
    ("unlicense", r"@unlicense org"),
)

# Full license names. A versioned name contains the unversioned name and therefore suppresses it.
FULL_NAME_RULES = (
    ("gpl", rf"(?:gnu )?@general public {_LICENSE}"),
    ("gpl-1", rf"(?:gnu )?@general public {_LICENSE} {_FROM_FSF}{_VERSION}1"),
    ("gpl-2", rf"(?:gnu )?@general public {_LICENSE} (?:gpl )?{_FROM_FSF}{_VERSION}2"),
    ("gpl-3", rf"(?:gnu )?@general public {_LICENSE} (?:gpl )?{_FROM_FSF}{_VERSION}3"),
    (
        "gpl-2-or-later",
        rf"(?:gnu )?@general public {_LICENSE} {_FROM_FSF}{_VERSION}2(?: 0)? {_OR_LATER}",
    ),
    (
        "gpl-3-or-later",
        rf"(?:gnu )?@general public {_LICENSE} {_FROM_FSF}{_VERSION}3(?: 0)? {_OR_LATER}",
    ),
    ("lgpl", rf"(?:lesser|library) @general public {_LICENSE}"),
    (
        "lgpl-2",
        rf"(?:lesser|library) @general public {_LICENSE} {_FROM_FSF}{_VERSION}2",
    ),
    ("lgpl-2.1", rf"lesser @general public {_LICENSE} {_FROM_FSF}{_VERSION}2 1"),
    ("lgpl-3", rf"lesser @general public {_LICENSE} {_FROM_FSF}{_VERSION}3"),
    (
        "lgpl-2-or-later",
        rf"(?:lesser|library) @general public {_LICENSE} {_FROM_FSF}{_VERSION}2(?: 0)? {_OR_LATER}",
    ),
    (
        "lgpl-2.1-or-later",
        rf"lesser @general public {_LICENSE} {_FROM_FSF}{_VERSION}2 1 {_OR_LATER}",
    ),
    (
        "lgpl-3-or-later",
        rf"lesser @general public {_LICENSE} {_FROM_FSF}{_VERSION}3(?: 0)? {_OR_LATER}",
    ),
    ("agpl", rf"@affero (?:general public {_LICENSE}|gpl)"),
    ("agpl-3", rf"@affero (?:general public {_LICENSE}|gpl) {_FROM_FSF}{_VERSION}3"),
    (
        "agpl-3-or-later",
        rf"@affero general public {_LICENSE} {_FROM_FSF}{_VERSION}3(?: 0)? {_OR_LATER}",
    ),
    ("gfdl", rf"@gnu free documentation {_LICENSE}"),
    ("apache", rf"@apache (?:software )?{_LICENSE}"),
    ("apache-1.1", rf"@apache (?:software )?{_LICENSE} {_VERSION}1 1"),
    ("apache-2", rf"@apache (?:software )?{_LICENSE} {_VERSION}2"),
    ("apache-2", rf"@apache {_VERSION}2(?: 0)? {_LICENSE}d?"),
    ("mit", rf"@mit (?:style |open source )?{_LICENSE}d?"),
    ("mit", rf"{_LICENSE}d under (?:the terms of )?(?:the )?@mit"),
    ("mit", r"(?:unter der @mit lizenz|sous licence @mit|bajo (?:la )?licencia @mit)"),
    ("mit", rf"@expat {_LICENSE}"),
    ("mit-0", r"@mit no attribution"),
    ("x11", rf"@x11 {_LICENSE}"),
    ("isc", rf"@isc {_LICENSE}d?"),
    ("bsd", rf"@bsd (?:style |like )?{_LICENSE}d?"),
    ("0bsd", rf"(?:zero clause @bsd|@bsd zero clause)(?: {_LICENSE})?"),
    (
        "bsd-2-clause",
        rf"(?:(?:2|two) clause @bsd|@bsd (?:2|two) clause)(?: {_LICENSE})?",
    ),
    ("bsd-2-clause", rf"simplified @bsd(?: {_LICENSE})?"),
    ("bsd-2-clause", rf"@freebsd {_LICENSE}"),
    (
        "bsd-3-clause",
        rf"(?:(?:3|three) clause @bsd|@bsd (?:3|three) clause)(?: {_LICENSE})?",
    ),
    ("bsd-3-clause", rf"(?:new|modified|revised) @bsd {_LICENSE}"),
    (
        "bsd-4-clause",
        rf"(?:(?:4|four) clause @bsd|@bsd (?:4|four) clause)(?: {_LICENSE})?",
    ),
    ("mpl", rf"@mozilla public {_LICENSE}"),
    ("mpl-1.1", rf"@mozilla public {_LICENSE} {_VERSION}1 1"),
    ("mpl-2", rf"@mozilla public {_LICENSE} {_VERSION}2"),
    ("epl", rf"@eclipse public {_LICENSE}"),
    ("epl-1", rf"@eclipse public {_LICENSE} {_VERSION}1"),
    ("epl-2", rf"@eclipse public {_LICENSE} {_VERSION}2"),
    ("edl", rf"@eclipse distribution {_LICENSE}"),
    ("artistic", rf"perl @artistic {_LICENSE}"),
    ("artistic-1", rf"(?:perl )?@artistic {_LICENSE} {_VERSION}1 0"),
    ("artistic-2", rf"(?:perl )?@artistic {_LICENSE} {_VERSION}2 0"),
    ("artistic", r"under the same terms as @perl itself"),
    ("cc-by", r"creative @commons attribution"),
    ("cc-by-sa", rf"creative @commons attribution {_SHARE_ALIKE}"),
    ("cc-by-nd", rf"creative @commons attribution {_NO_DERIVATIVES}"),
    ("cc-by-nc", rf"creative @commons attribution {_NON_COMMERCIAL}"),
    ("cc-by-nc-sa", rf"creative @commons attribution {_NON_COMMERCIAL} {_SHARE_ALIKE}"),
    (
        "cc-by-nc-nd",
        rf"creative @commons attribution {_NON_COMMERCIAL} {_NO_DERIVATIVES}",
    ),
    ("cc-by", r"creative @commons (?:lizenz )?namensnennung"),
    (
        "cc-by-sa",
        r"creative @commons (?:lizenz )?namensnennung weitergabe unter gleichen bedingungen",
    ),
    (
        "cc-by-nd",
        r"creative @commons (?:lizenz )?namensnennung keine bearbeitung(?:en)?",
    ),
    (
        "cc-by-nc",
        r"creative @commons (?:lizenz )?namensnennung (?:nicht ?kommerziell|keine kommerzielle nutzung)",
    ),
    ("cc-by-sa", r"creative @commons attribution partage dans les mêmes conditions"),
    ("cc-by-nd", r"creative @commons attribution pas de modification"),
    ("cc-by-nc", r"creative @commons attribution pas d[ ’]utilisation commerciale"),
    ("cc-by", r"creative @commons (?:atribución|reconocimiento)"),
    ("cc-by-sa", r"creative @commons (?:atribución|reconocimiento) compartir ?igual"),
    ("cc-by-nc", r"creative @commons (?:atribución|reconocimiento) no ?comercial"),
    ("cc0", r"creative @commons (?:zero|cc0|public domain dedication)"),
    ("odc-by", rf"open data @commons attribution {_LICENSE}"),
    ("commons-clause", r"@commons clause (?:license )?(?:condition|restriction)"),
    ("afl", r"academic free @license"),
    ("apsl", r"apple public source @license"),
    ("blueoak", r"blue oak model @license"),
    ("boost-1", rf"@boost software {_LICENSE}"),
    ("busl-1.1", r"business source @license"),
    ("cddl", r"common development and distribution @license"),
    ("cdla-permissive", r"community data @license agreement permissive"),
    ("cdla-sharing", r"community data @license agreement sharing"),
    ("cecill", rf"(?:@cecill(?: [bc])? {_LICENSE}|licence @cecill)"),
    ("cpal", r"common public attribution @license"),
    ("cpl", r"common public @license"),
    ("cpol", r"code ?project open @license"),
    ("dl-de", r"@datenlizenz deutschland"),
    ("ecl", r"educational community @license"),
    ("elastic", r"elastic @license"),
    ("etalab", r"@licence ouverte"),
    ("eupl", r"european union public @licence"),
    ("eupl", r"european union public @license"),
    ("fsl", r"functional source @license"),
    ("ftl", rf"@freetype (?:project )?{_LICENSE}"),
    ("hippocratic", r"hippocratic @license"),
    ("ipl", r"ibm public @license"),
    ("lal", r"@licence art libre"),
    ("lal", r"free art @license"),
    ("lppl", r"latex project public @license"),
    ("ms-pl", r"microsoft (?:public|permissive) @license"),
    ("ms-rl", r"microsoft reciprocal @license"),
    ("mulan", rf"@mulan (?:permissive software {_LICENSE}|psl)"),
    ("nasa", r"@nasa open source agreement"),
    ("ncsa", rf"@ncsa open source {_LICENSE}"),
    ("npl", r"netscape public @license"),
    ("odbl", r"open database @license"),
    ("ofl", r"open font @license"),
    ("ogl", r"open government @licence"),
    ("openldap", r"openldap public @license"),
    ("openssl", rf"@openssl {_LICENSE}"),
    ("opl", r"open publication @license"),
    ("osl", r"open software @license"),
    ("pddl", rf"public domain @dedication (?:and )?{_LICENSE}"),
    ("php", r"the php @license"),
    ("polyform-noncommercial", r"@polyform noncommercial"),
    ("polyform-shield", r"@polyform shield"),
    ("postgresql", r"postgresql @license"),
    ("psf", r"(?:python software foundation|psf) @license"),
    ("qpl", r"q public @license"),
    ("rail", r"responsible ai @license"),
    ("ruby", r"the ruby @license"),
    ("sleepycat", r"sleepycat (?:public )?@license"),
    ("spl", r"sun public @license"),
    ("sspl", r"server side public @license"),
    ("unicode", r"unicode (?:inc )?@license"),
    ("unlicense", r"the @unlicense"),
    ("upl", r"universal permissive @license"),
    ("vim", r"vim @license"),
    ("w3c", r"w3c (?:software|document) (?:notice and |and document )?@license"),
    ("zlib", r"zlib (?:libpng )?@license"),
    ("zpl", r"zope public @license"),
    (
        "public-domain",
        r"(?:released|placed|dedicated) (?:in|into|to) the public @domain",
    ),
    (
        "public-domain",
        r"this (?:work|file|code|image|software) is in the public @domain",
    ),
)

# License abbreviations, which may also appear as incidental mentions.
SHORT_NAME_RULES = (
    (
        "cc-by",
        r"(?:under (?:a |the )?@cc by(?! (?:nc|nd|sa) )|@cc by (?:[1-4] [05]|licen[cs]e))",
    ),
    ("cc-by-sa", r"@cc by sa"),
    ("cc-by-nd", r"@cc by nd"),
    ("cc-by-nc", r"@cc by nc"),
    ("cc-by-nc-sa", r"@cc by nc sa"),
    ("cc-by-nc-nd", r"@cc by nc nd"),
    ("cc0", r"@cc0"),
    ("gpl", r"(?:gnu|under the) @gpl"),
    ("gpl-2", rf"(?:gnu |under the )?@gpl {_VERSION}2"),
    ("gpl-3", rf"(?:gnu |under the )?@gpl {_VERSION}3"),
    ("gpl-2", r"@gplv2"),
    ("gpl-3", r"@gplv3"),
    ("gpl-2-or-later", rf"@gplv2 {_OR_LATER}"),
    ("gpl-3-or-later", rf"@gplv3 {_OR_LATER}"),
    ("lgpl", r"@lgpl"),
    ("lgpl-2.1", rf"@lgpl {_VERSION}2 1"),
    ("lgpl-3", rf"@lgpl {_VERSION}3"),
    ("lgpl-2.1", r"@lgplv2 1"),
    ("lgpl-3", r"@lgplv3"),
    ("agpl", r"@agpl"),
    ("agpl-3", rf"@agpl {_VERSION}3"),
    ("agpl-3", r"@agplv3"),
    ("apache-2", rf"(?:under|{_LICENSE}) (?:the )?@apache {_VERSION}2"),
    ("mpl-1.1", rf"@mpl {_VERSION}1 1"),
    ("mpl-2", rf"@mpl {_VERSION}2"),
    ("epl-1", rf"@epl {_VERSION}1 0"),
    ("epl-2", rf"@epl {_VERSION}2 0"),
    ("mit", rf"{_LICENSE} @mit"),
    ("cddl", r"@cddl"),
    ("eupl", r"@eupl"),
    ("gfdl", r"@gfdl"),
    ("odbl", r"@odbl"),
    ("ofl", r"sil @ofl"),
    ("rail", r"@openrail"),
    ("sspl", r"@sspl"),
    ("wtfpl", r"@wtfpl"),
)

# Statements that restrict use or imply a license without naming one.
NOTICE_RULES = (
    ("all-rights-reserved", r"all rights? @reserved"),
    ("all-rights-reserved", r"alle rechte @vorbehalten"),
    ("all-rights-reserved", r"tous (?:les )?@droits r[ée]serv[ée]s"),
    ("all-rights-reserved", r"todos (?:los derechos|os direitos) @reservados"),
    ("all-rights-reserved", r"tutti i diritti (?:sono )?@riservati"),
    ("all-rights-reserved", r"alle rechten @voorbehouden"),
    (
        "creative-commons",
        r"(?:creative @commons (?:licen[cs]e|lizenz)|(?:licence|licencia) creative @commons)",
    ),
    ("creative-commons", r"some rights @reserved"),
    ("eula", r"end user @license agreement"),
    ("eula", r"end user @licence agreement"),
    (
        "no-ai-training",
        r"may not be used (?:for|to) (?:train|training)(?: of)? (?:any )?@ai",
    ),
    (
        "no-ai-training",
        r"text and data @mining (?:rights )?(?:is |are )?(?:prohibited|reserved|not permitted)",
    ),
    ("no-redistribution", r"(?:may|must|shall) not be (?:\S+ ){0,5}@redistributed"),
    ("no-redistribution", r"no part of this \S+ may be @reproduced"),
    (
        "non-commercial",
        r"for (?:personal (?:and )?)?non @commercial (?:use|purposes) only",
    ),
    (
        "non-commercial",
        r"for (?:personal (?:and )?)?@noncommercial (?:use|purposes) only",
    ),
    (
        "non-commercial",
        r"@commercial use is (?:strictly )?(?:prohibited|forbidden|not permitted)",
    ),
    ("proprietary", r"(?:@proprietary and confidential|confidential and @proprietary)"),
    ("proprietary", r"unauthori[sz]ed @copying (?:\S+ ){0,8}is strictly prohibited"),
    ("research-only", r"for (?:academic|research|educational) @purposes only"),
)

# Rule tiers in descending priority, each paired with the confidence assigned to its matches.
CONFIDENCE_TIERS = (
    (1.0, SPDX_TAG_RULES),
    (0.95, LICENSE_TEXT_RULES),
    (0.9, URL_RULES),
    (0.85, FULL_NAME_RULES),
    (0.7, SHORT_NAME_RULES),
    (0.5, NOTICE_RULES),
)

# Every occurrence of these phrases is reported, regardless of overlapping matches.
BASE_PHRASES = (
    ("mit", "under the @mit license"),
    ("apache-2", "@apache license version 2"),
    ("cc-by-nc", "@cc by nc"),
)
