"""Licence detection rules used by ``licenses.detect_licenses``.

Patterns are regular expressions over a text's lower-cased words, joined by single spaces: "GPL-2.0" becomes "gpl 2 0".
They match whole words. Each line of a rule table has a label, a keyword that every match must contain as a word, and
the pattern. Labels follow the SPDX identifiers, in lower case; ``-`` marks a rule that identifies no licence.
"""

from dataclasses import dataclass

# Regex fragments shared by many patterns.
PATTERN_MACROS = {
    "{L}": "licen[cs]e",
    "{V}": "(?:version |ver |v |v)?",
    "{FSF}": "(?:as published by the free software foundation )?(?:either )?",
    "{LATER}": "(?: of the licen[cs]e)? or (?:at your option )?(?:any )?(?:later|newer)(?: version)?",
    "{CC}": "creative commons attribution",
    "{NC}": "non ?commercial",
    "{SA}": "share ?alike",
    "{ND}": "no ?deriv(?:ative works|atives|s)",
    "{SPDX}": "spdx license identifier",
    "{KNOWN}": "(?:the )?(?:gnu general public licen[cs]e|(?:gnu )?[al]?gpl|(?:mit|apache|bsd) licen[cs]e|cc by)",
}


@dataclass(frozen=True)
class LicenseRule:
    label: str | None
    keyword: str
    pattern: str
    priority: int
    confidence: float


def table(priority: int, confidence: float, rule_text: str) -> list[LicenseRule]:
    """Parse lines of label, keyword and pattern into rules with the given priority and confidence."""
    for macro, expansion in PATTERN_MACROS.items():
        rule_text = rule_text.replace(macro, expansion)
    rows = (line.split(maxsplit=2) for line in rule_text.strip().splitlines())
    return [
        LicenseRule(None if label == "-" else label, *fields, priority, confidence)
        for label, *fields in rows
    ]


_NEGATIONS = r"""
-  not  not (?:licen[cs]ed|released|distributed|available|published) under {KNOWN}
-  not  not (?:covered by|subject to|governed by) {KNOWN}
-  longer  no longer (?:licen[cs]ed |released |available )?under {KNOWN}
-  incompatible  incompatible with {KNOWN}
-  compatible  compatible with {KNOWN}
-  domain  not (?:yet )?(?:in the )?public domain
-  unlike  unlike {KNOWN}
-  plate  (?:mit|apache) {L} plate
"""

_SPDX_TAGS = r"""
0bsd  spdx  {SPDX} 0bsd
agpl-3.0  spdx  {SPDX} agpl 3 0(?: only)?
agpl-3.0-or-later  spdx  {SPDX} agpl 3 0 or later
apache-2.0  spdx  {SPDX} apache 2 0
artistic-2.0  spdx  {SPDX} artistic 2 0
bsd-2-clause  spdx  {SPDX} bsd 2 clause
bsd-3-clause  spdx  {SPDX} bsd 3 clause
bsl-1.0  spdx  {SPDX} bsl 1 0
cc0-1.0  spdx  {SPDX} cc0 1 0
curl  spdx  {SPDX} curl
epl-2.0  spdx  {SPDX} epl 2 0
gpl-2.0  spdx  {SPDX} gpl 2 0(?: only)?
gpl-2.0-or-later  spdx  {SPDX} gpl 2 0 or later
gpl-3.0  spdx  {SPDX} gpl 3 0(?: only)?
gpl-3.0-or-later  spdx  {SPDX} gpl 3 0 or later
isc  spdx  {SPDX} isc
lgpl-2.1  spdx  {SPDX} lgpl 2 1(?: only)?
lgpl-2.1-or-later  spdx  {SPDX} lgpl 2 1 or later
lgpl-3.0  spdx  {SPDX} lgpl 3 0(?: only)?
lgpl-3.0-or-later  spdx  {SPDX} lgpl 3 0 or later
mit  spdx  {SPDX} mit
mit-0  spdx  {SPDX} mit 0
mpl-2.0  spdx  {SPDX} mpl 2 0
ncsa  spdx  {SPDX} ncsa
postgresql  spdx  {SPDX} postgresql
unlicense  spdx  {SPDX} unlicense
x11  spdx  {SPDX} x11
zlib  spdx  {SPDX} zlib
"""

_LICENSE_TEXTS = r"""
mit  hereby  permission is hereby granted free of charge to any person obtaining a copy of this software
mit  substantial  this permission notice shall be included in all copies or substantial portions
isc  hereby  distribute this software for any purpose with or without fee is hereby granted provided that
0bsd  hereby  distribute this software for any purpose with or without fee is hereby granted
hpnd  hereby  distribute this software and its documentation for any purpose and without fee is hereby granted
postgresql  hereby  for any purpose without fee and without a written agreement is hereby granted
bsd  redistribution  redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause  endorse  be used to endorse or promote products derived from this software without specific prior
bsd-4-clause  advertising  all advertising materials mentioning features or use of this software must display
apache-2.0  perpetual  each contributor hereby grants to you a perpetual worldwide non exclusive no charge
zlib  misrepresented  the origin of this software must not be misrepresented
bsl-1.0  organization  free of charge to any person or organization obtaining a copy of the software
unlicense  unencumbered  this is free and unencumbered software released into the public domain
mpl-2.0  mozilla  this source code form is subject to the terms of the mozilla public {L} v 2 0
gpl-3.0  copyleft  gnu general public {L} is a free copyleft {L} for software and other kinds of works
agpl-3.0  cooperation  designed to ensure cooperation with the community in the case of network server software
cc0-1.0  waived  has waived all copyright and related or neighbou?ring rights to
beerware  beer  you think this stuff is worth it you can buy me a beer in return
json  evil  the software shall be used for good not evil
ofl  font  neither the font software nor any of its individual components
gfdl  invariant  with no invariant sections no front cover texts and no back cover texts
fsfap  royalty  are permitted in any medium without royalty provided the copyright notice and this notice
blessing  blessing  in place of a legal notice here is a blessing
proprietary  reproduced  no part of this (?:publication|book|document|work|website) may be reproduced
proprietary  prohibited  unauthori[sz]ed (?:copying|reproduction|distribution)(?: [^ ]+){0,8} prohibited
"""

_VERSIONED_NAMES = r"""
gpl-1.0  general  (?:gnu )?general public {L} {FSF}{V}1(?: 0)?
gpl-2.0  general  (?:gnu )?general public {L} (?:gpl )?{FSF}{V}2(?: 0)?
gpl-2.0-or-later  general  (?:gnu )?general public {L} {FSF}{V}2(?: 0)?{LATER}
gpl-3.0  general  (?:gnu )?general public {L} (?:gpl )?{FSF}{V}3(?: 0)?
gpl-3.0-or-later  general  (?:gnu )?general public {L} {FSF}{V}3(?: 0)?{LATER}
gpl-2.0  gnu  version 2 of the gnu general public {L}
gpl-3.0  gnu  version 3 of the gnu general public {L}
gpl-2.0  gpl  gpl {V}2(?: 0)?
gpl-3.0  gpl  gpl {V}3(?: 0)?
gpl-2.0-or-later  gpl  gpl {V}2(?: 0)?{LATER}
gpl-3.0-or-later  gpl  gpl {V}3(?: 0)?{LATER}
gpl-2.0  gplv2  gplv2
gpl-3.0  gplv3  gplv3
gpl-2.0-or-later  gplv2  gplv2{LATER}
gpl-3.0-or-later  gplv3  gplv3{LATER}
lgpl-2.0  library  (?:gnu )?library general public {L} {FSF}{V}2(?: 0)?(?:{LATER})?
lgpl-2.1  lesser  (?:gnu )?lesser general public {L} (?:lgpl )?{FSF}{V}2 1
lgpl-2.1-or-later  lesser  (?:gnu )?lesser general public {L} {FSF}{V}2(?: 1)?{LATER}
lgpl-3.0  lesser  (?:gnu )?lesser general public {L} (?:lgpl )?{FSF}{V}3(?: 0)?
lgpl-3.0-or-later  lesser  (?:gnu )?lesser general public {L} {FSF}{V}3(?: 0)?{LATER}
lgpl-2.1  lgpl  lgpl {V}2 1
lgpl-3.0  lgpl  lgpl {V}3(?: 0)?
lgpl-2.1  lgplv2  lgplv2 1
lgpl-3.0  lgplv3  lgplv3
agpl-1.0  affero  affero general public {L} {V}1(?: 0)?
agpl-3.0  affero  (?:gnu )?affero (?:general public {L}|gpl) (?:agpl )?{FSF}{V}3(?: 0)?
agpl-3.0-or-later  affero  (?:gnu )?affero general public {L} {FSF}{V}3(?: 0)?{LATER}
agpl-3.0  agpl  agpl {V}3(?: 0)?
agpl-3.0  agplv3  agplv3
gfdl-1.1  documentation  gnu free documentation {L} {V}1 1
gfdl-1.2  documentation  gnu free documentation {L} {V}1 2
gfdl-1.3  documentation  gnu free documentation {L} {V}1 3
apache-1.0  apache  apache (?:software )?{L} {V}1 0
apache-1.1  apache  apache (?:software )?{L} {V}1 1
apache-2.0  apache  apache (?:software )?{L} {V}2(?: 0)?
apache-2.0  apache  apache {V}2(?: 0)? {L}d?
apache-2.0  apache  (?:{L}|under(?: the)?) apache {V}2 0
apache-2.0  apache  apache org licenses license 2 0
mit  opensource  opensource org licenses? mit
mit-0  attribution  mit no attribution(?: {L})?
bsd-2-clause  bsd  bsd (?:2|two) clause|(?:2|two) clause bsd
bsd-2-clause  bsd  simplified bsd {L}
bsd-2-clause  freebsd  freebsd {L}
bsd-3-clause  bsd  bsd (?:3|three) clause|(?:3|three) clause bsd
bsd-3-clause  bsd  (?:new|modified|revised) bsd {L}
bsd-3-clause-clear  bsd  clear bsd {L}|bsd 3 clause clear
bsd-4-clause  bsd  bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd {L}
0bsd  bsd  bsd zero clause|zero clause bsd
mpl-1.0  mozilla  mozilla public {L} {V}1 0
mpl-1.1  mozilla  mozilla public {L} {V}1 1
mpl-2.0  mozilla  mozilla public {L} (?:mpl )?{V}2(?: 0)?
mpl-1.1  mpl  mpl {V}1 1
mpl-2.0  mpl  mpl {V}2 0
epl-1.0  eclipse  eclipse public {L} {V}1 0|eclipse org legal epl v10
epl-2.0  eclipse  eclipse public {L} {V}2 0
epl-1.0  epl  epl {V}1 0
epl-2.0  epl  epl {V}2 0
cddl-1.0  distribution  common development and distribution {L} (?:cddl )?{V}1 0
cddl-1.1  distribution  common development and distribution {L} (?:cddl )?{V}1 1
cpl-1.0  common  common public {L} {V}1 0
eupl-1.1  eupl  eupl {V}1 1
eupl-1.2  eupl  eupl {V}1 2
eupl-1.2  european  european union public {L} {V}1 2
artistic-1.0  artistic  artistic {L} {V}1 0
artistic-2.0  artistic  artistic {L} {V}2 0
afl-2.1  academic  academic free {L} {V}2 1
afl-3.0  academic  academic free {L} {V}3 0
osl-3.0  software  open software {L} {V}3 0
ecl-2.0  educational  educational community {L} {V}2 0
bsl-1.0  boost  boost software {L}(?: {V}1 0)?
busl-1.1  business  business source {L} {V}1 1
elastic-2.0  elastic  elastic {L} {V}2(?: 0)?
sspl-1.0  server  server side public {L}(?: sspl)?(?: {V}1)?
upl-1.0  permissive  universal permissive {L}(?: upl)?(?: {V}1 0)?
ofl-1.1  font  (?:sil )?open font {L} {V}1 1
lppl-1.3  latex  latex project public {L} (?:either )?{V}1 3[abc]?
php-3.01  php  php {L} {V}3 01|version 3 01 of the php {L}
psf-2.0  python  python software foundation {L}(?: {V}2)?
apsl-2.0  apple  apple public source {L} {V}2 0
cecill-2.1  cecill  cecill (?:{L} )?{V}2 1
cecill-b  cecill  cecill b
cecill-c  cecill  cecill c
zpl-2.1  zope  zope public {L} (?:zpl )?{V}2 1
mulanpsl-2.0  mulan  mulan (?:psl|permissive software {L}) {V}2
blueoak-1.0.0  oak  blue oak model {L}
odbl-1.0  database  open database {L}(?: odbl)?(?: {V}1 0)?
odc-by-1.0  commons  open data commons attribution {L}
pddl-1.0  dedication  public domain dedication and {L}
cdla-permissive  permissive  community data {L} agreement permissive|cdla permissive
cdla-sharing  sharing  community data {L} agreement sharing|cdla sharing
ogl-uk-3.0  government  open government {L} {V}3(?: 0)?
etalab-2.0  ouverte  licence ouverte (?:open licence )?{V}2 0
dl-de-by-2.0  datenlizenz  datenlizenz deutschland (?:[^ ]+ )?namensnennung
cc0-1.0  cc0  cc0(?: 1 0)?(?: universal)?(?: public domain dedication)?
cc0-1.0  zero  creative commons zero|creativecommons org publicdomain zero
cc-by-2.0  cc  cc by 2 0
cc-by-2.5  cc  cc by 2 5
cc-by-3.0  cc  cc by 3 0
cc-by-4.0  cc  cc by 4 0
cc-by-sa  cc  cc by sa
cc-by-sa-3.0  cc  cc by sa 3 0
cc-by-sa-4.0  cc  cc by sa 4 0
cc-by-nd  cc  cc by nd
cc-by-nd-4.0  cc  cc by nd 4 0
cc-by-nc  cc  cc by nc
cc-by-nc-3.0  cc  cc by nc 3 0
cc-by-nc-4.0  cc  cc by nc 4 0
cc-by-nc-sa  cc  cc by nc sa
cc-by-nc-sa-3.0  cc  cc by nc sa 3 0
cc-by-nc-sa-4.0  cc  cc by nc sa 4 0
cc-by-nc-nd  cc  cc by nc nd
cc-by-nc-nd-3.0  cc  cc by nc nd 3 0
cc-by-nc-nd-4.0  cc  cc by nc nd 4 0
cc-by-3.0  commons  {CC} (?:{L} )?3 0
cc-by-4.0  commons  {CC} (?:{L} )?4 0
cc-by-sa  commons  {CC} {SA}
cc-by-sa-3.0  commons  {CC} {SA} (?:{L} )?3 0
cc-by-sa-4.0  commons  {CC} {SA} (?:{L} )?4 0
cc-by-nd  commons  {CC} {ND}
cc-by-nc  commons  {CC} {NC}
cc-by-nc-4.0  commons  {CC} {NC} 4 0
cc-by-nc-sa  commons  {CC} {NC} {SA}
cc-by-nc-nd  commons  {CC} {NC} {ND}
cc-by  creativecommons  creativecommons org licenses by
cc-by-sa  creativecommons  creativecommons org licenses by sa
cc-by-nd  creativecommons  creativecommons org licenses by nd
cc-by-nc  creativecommons  creativecommons org licenses by nc
cc-by-nc-sa  creativecommons  creativecommons org licenses by nc sa
cc-by-nc-nd  creativecommons  creativecommons org licenses by nc nd
cc-by-sa  namensnennung  namensnennung weitergabe unter gleichen bedingungen
cc-by-nc  namensnennung  namensnennung nicht ?kommerziell
cc-by-sa  partage  attribution partage dans les mêmes conditions
cc-by-nc  commerciale  attribution pas d[ ’]utilisation commerciale
cc-by-sa  compartirigual  (?:atribución|reconocimiento) compartirigual
cc-by-nc  nocomercial  (?:atribución|reconocimiento) nocomercial
"""

_COMMON_NAMES = r"""
gpl  gnu  gnu general public license
apache  apache  apache license
cc-by  cc  cc by
mit  license  mit license
"""

_NAMES = r"""
gpl  general  general public {L}
gpl  gpl  gnu gpl|gpl {L}d?|under (?:the )?gpl
gpl  générale  licence publique générale gnu
gpl  licencia  licencia pública general (?:de )?gnu
lgpl  general  (?:gnu )?(?:lesser|library) general public {L}
lgpl  lgpl  lgpl
agpl  affero  (?:gnu )?affero (?:general public {L}|gpl)
agpl  agpl  agpl
gfdl  documentation  gnu free documentation {L}
gfdl  gfdl  gfdl
apache  apache  apache (?:software )?{L}d?
mit  licence  mit licence|licence mit
mit  license  license mit|mit (?:style|x11) license
mit  licensed  mit licensed|licensed under (?:the )?mit
mit  licencia  licencia mit
mit  lizenz  (?:der|die) mit lizenz
mit  expat  expat {L}
bsd  bsd  bsd (?:style )?{L}d?
isc  isc  isc {L}d?
x11  x11  x11 {L}
zlib  zlib  zlib (?:libpng )?{L}
mpl  mozilla  mozilla public {L}
npl  netscape  netscape public {L}
epl  eclipse  eclipse public {L}
cddl  distribution  common development and distribution {L}
cddl  cddl  cddl
eupl  european  european union public {L}
eupl  eupl  eupl
artistic  artistic  (?:perl|under the|terms of the) artistic {L}
artistic  perl  under the same terms as perl itself
afl  academic  academic free {L}
osl  software  open software {L}
ms-pl  microsoft  microsoft public {L}
ms-rl  microsoft  microsoft reciprocal {L}
ipl  ibm  ibm public {L}
ncsa  ncsa  ncsa open source {L}
nasa  nasa  nasa open source agreement
openssl  openssl  openssl {L}
postgresql  postgresql  postgresql {L}
ruby  ruby  ruby {L}
vim  vim  vim {L}
w3c  w3c  w3c software (?:and document )?(?:notice and )?{L}
unicode  unicode  unicode (?:inc )?{L}
sleepycat  sleepycat  sleepycat {L}
ofl  font  open font {L}
lppl  latex  latex project public {L}
cecill  cecill  cecill
lal  libre  licence art libre
wtfpl  wtfpl  wtfpl
unlicense  unlicense  the unlicense|unlicense org
odbl-1.0  odbl  odbl
ogl  government  open government {L}
polyform  polyform  polyform (?:noncommercial|shield|strict|perimeter|small business)
commons-clause  clause  commons clause
hippocratic  hippocratic  hippocratic {L}
openrail  openrail  openrail
cc-by  commons  {CC}
cc-pdm  domain  public domain mark
"""

_HINTS = r"""
cc  commons  creative commons
gpl  gpl  gpl
public-domain  domain  (?:in|into|to) the public domain
public-domain  gemeinfrei  gemeinfrei
public-domain  domaine  dans le domaine public
public-domain  dominio  (?:de|en el) dominio público
all-rights-reserved  reserved  all rights reserved
all-rights-reserved  vorbehalten  alle rechte vorbehalten
all-rights-reserved  droits  tous droits r[ée]serv[ée]s
all-rights-reserved  derechos  todos los derechos reservados
all-rights-reserved  direitos  todos os direitos reservados
all-rights-reserved  diritti  tutti i diritti riservati
all-rights-reserved  voorbehouden  alle rechten voorbehouden
non-commercial  only  for (?:personal (?:and )?)?{NC} (?:use|purposes) only
research-only  only  for (?:research|academic) (?:use|purposes) only
proprietary  confidential  proprietary and confidential|confidential and proprietary
proprietary  agreement  end user {L} agreement
"""

# Exact-phrase rules for the four most common licence names.
COMMON_NAMES = table(2, 0.7, _COMMON_NAMES)
RULES = (
    *table(6, 0.0, _NEGATIONS),
    *table(5, 1.0, _SPDX_TAGS),
    *table(4, 0.95, _LICENSE_TEXTS),
    *table(3, 0.9, _VERSIONED_NAMES),
    *COMMON_NAMES,
    *table(2, 0.7, _NAMES),
    *table(1, 0.4, _HINTS),
)
