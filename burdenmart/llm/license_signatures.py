"""Licence detection signatures, ordered from strongest to weakest evidence.

Each line holds a label, a keyword and a regex. The regex is matched against whole lowercase words
separated by single spaces, so "v2.0" is normalised to "v2 0". Every match must contain the keyword
as a whole word. The macro LICENSE matches both spellings, V an optional "v" or "version", and ~ up
to eight words. The label - marks a known false positive.
"""

from __future__ import annotations

from dataclasses import dataclass

_PATTERN_MACROS = {
    "LICENSE": "licen[sc]e",
    "V": "(?:version |ver |v |v)?",
    " ~": "(?: [^ ]+){0,8}?",
}


@dataclass(frozen=True)
class Signature:
    """A licence detection rule. `pattern` must not use numbered backreferences."""

    label: str | None
    keyword: str
    pattern: str
    priority: int
    confidence: float
    is_base: bool = False


def _parse_signatures(
    table: str, priority: int, confidence: float, is_base: bool = False
) -> list[Signature]:
    signatures = []
    for line in table.strip().splitlines():
        label, keyword, pattern = line.split(maxsplit=2)
        for macro, expansion in _PATTERN_MACROS.items():
            pattern = pattern.replace(macro, expansion)
        label = None if label == "-" else label
        signatures.append(
            Signature(label, keyword, pattern, priority, confidence, is_base)
        )
    return signatures


_BASE_PHRASES = """
mit           mit         under the mit license
apache-2      apache      apache license version 2
cc-by-nc      nc          cc by nc
"""

_FALSE_POSITIVES = """
-             domain      (?:not|never|no longer) (?:in |part of )?(?:the )?public domain
-             domain      public domain (?:name|names|registry|suffix)
-             gpl         (?:not|never) (?:licensed |released )?under (?:the )?(?:gnu )?gpl
-             gpl         gpl (?:V[23] )?(?:in)?compatible
-             gpl         (?:in)?compatible with (?:the )?(?:gnu )?gpl
-             commons     creative commons (?:corporation|is not a law firm|is not a party)
-             plate       (?:mit|isc|bsd|apache) LICENSE plate
"""

_IDENTIFIERS = """
mit           spdx        spdx LICENSE identifier mit
mit-0         spdx        spdx LICENSE identifier mit 0
apache-2      spdx        spdx LICENSE identifier apache 2 0
gpl-2         spdx        spdx LICENSE identifier gpl 2 0(?: only| or later)?
gpl-3         spdx        spdx LICENSE identifier gpl 3 0(?: only| or later)?
lgpl-2        spdx        spdx LICENSE identifier lgpl 2 0(?: only| or later)?
lgpl-2.1      spdx        spdx LICENSE identifier lgpl 2 1(?: only| or later)?
lgpl-3        spdx        spdx LICENSE identifier lgpl 3 0(?: only| or later)?
agpl-3        spdx        spdx LICENSE identifier agpl 3 0(?: only| or later)?
bsd-2-clause  spdx        spdx LICENSE identifier bsd 2 clause
bsd-3-clause  spdx        spdx LICENSE identifier bsd 3 clause
bsd-4-clause  spdx        spdx LICENSE identifier bsd 4 clause
0bsd          spdx        spdx LICENSE identifier 0bsd
isc           spdx        spdx LICENSE identifier isc
mpl-2         spdx        spdx LICENSE identifier mpl 2 0
epl-1         spdx        spdx LICENSE identifier epl 1 0
epl-2         spdx        spdx LICENSE identifier epl 2 0
bsl-1         spdx        spdx LICENSE identifier bsl 1 0
busl-1.1      spdx        spdx LICENSE identifier busl 1 1
zlib          spdx        spdx LICENSE identifier zlib
unlicense     spdx        spdx LICENSE identifier unlicense
proprietary   spdx        spdx LICENSE identifier unlicensed
cc0           spdx        spdx LICENSE identifier cc0 1 0
cc-by         creativecommons  creativecommons org licenses by [1-4] [05]
cc-by-sa      creativecommons  creativecommons org licenses by sa
cc-by-nd      creativecommons  creativecommons org licenses by nd
cc-by-nc      creativecommons  creativecommons org licenses by nc
cc-by-nc-sa   creativecommons  creativecommons org licenses by nc sa
cc-by-nc-nd   creativecommons  creativecommons org licenses by (?:nc nd|nd nc)
cc0           creativecommons  creativecommons org publicdomain zero
public-domain creativecommons  creativecommons org publicdomain mark
apache-1.1    apache      apache org licenses LICENSE 1 1
apache-2      apache      apache org licenses LICENSE 2 0
mit           opensource  opensource org licenses? mit
isc           opensource  opensource org licenses? isc
bsd-2-clause  opensource  opensource org licenses? bsd 2 clause
bsd-3-clause  opensource  opensource org licenses? bsd 3 clause
gpl-2         gnu         gnu org licenses (?:old licenses )?gpl 2 0
gpl-3         gnu         gnu org licenses gpl (?:3 0|html|txt)
lgpl-2.1      gnu         gnu org licenses (?:old licenses )?lgpl 2 1
lgpl-3        gnu         gnu org licenses lgpl (?:3 0|html|txt)
agpl-3        gnu         gnu org licenses agpl
gfdl          gnu         gnu org (?:licenses|copyleft) fdl
mpl-2         mozilla     mozilla org (?:en us )?mpl 2 0
epl-1         eclipse     eclipse org legal epl v10
epl-2         eclipse     eclipse org legal epl (?:2 0|v20)
bsl-1         boost       boost org LICENSE 1 0
unlicense     unlicense   unlicense org
odbl          opendatacommons  opendatacommons org licenses odbl
odc-by        opendatacommons  opendatacommons org licenses by
pddl          opendatacommons  opendatacommons org licenses pddl
ofl           sil         scripts sil org ofl
wtfpl         wtfpl       wtfpl net
"""

_LICENSE_TEXT_PHRASES = """
mit           hereby      permission is hereby granted free of charge to any person obtaining a copy
mit           substantial permission notice shall be included in all copies or substantial portions
isc           fee         and (?:or )?distribute this software for any purpose with or without fee
hpnd          fee         its documentation for any purpose and without fee is hereby granted
postgresql    fee         for any purpose without fee and without a written agreement
bsd           redistribution  redistribution and use in source and binary forms
bsd-3-clause  endorse     (?:may|shall) (?:not )?be used to endorse or promote products derived from
bsd-4-clause  advertising all advertising materials mentioning features or use of this software
bsd           bsd         this source code is governed by a bsd style LICENSE
apache-2      apache      licensed under the apache LICENSE V2 0
apache-2      asf         licensed to the apache software foundation asf under one or more
apache-1.1    apache      includes software developed by the apache software foundation
gpl-1         foundation  general public LICENSE as published by ~ foundation (?:either )?V1
gpl-2         foundation  general public LICENSE as published by ~ foundation (?:either )?V2
gpl-3         foundation  general public LICENSE as published by ~ foundation (?:either )?V3
lgpl-2        library     library general public LICENSE as published by ~ (?:either )?V2
lgpl-2        lesser      lesser general public LICENSE as published by ~ (?:either )?V2
lgpl-2.1      lesser      lesser general public LICENSE as published by ~ (?:either )?V2 1
lgpl-3        lesser      lesser general public LICENSE as published by ~ (?:either )?V3
agpl-3        affero      affero general public LICENSE as published by ~ (?:either )?V3
gfdl          invariant   with no invariant sections (?:with )?no front cover texts
gfdl          gnu         modify this document under the terms of the gnu free documentation
mpl-1.1       mozilla     contents of this file are subject to the mozilla public LICENSE V1 1
mpl-2         mozilla     source code form is subject to the terms of the mozilla public LICENSE
epl-1         eclipse     available under the terms of the eclipse public LICENSE V1 0
epl-2         eclipse     available under the terms of the eclipse public LICENSE V2 0
cddl          distribution  subject to the terms of the common development and distribution LICENSE
zlib          misrepresented  the origin of this software must not be misrepresented
zlib          plainly     altered source versions must be plainly marked as such
bsl-1         organization  free of charge to any person or organization obtaining a copy
unlicense     unencumbered  free and unencumbered software released into the public domain
cc0           waived      has waived all copyright and related or neighbou?ring rights
cc0           dedicated   dedicated all copyright and related and neighbou?ring rights
json          evil        the software shall be used for good not evil
beerware      beer        you can buy me a beer in return
blessing      blessing    in place of a legal notice here is a blessing
ofl           font        this font software is licensed under the sil open font LICENSE
perl          perl        under the same terms as (?:the )?perl ~ itself
fsfap         royalty     permitted in any medium without royalty provided the copyright notice
ncsa          deal        to deal with the software without restriction
lppl          lppl        this work has the lppl maintenance status
ogl           sector      contains public sector information licensed under the open government
proprietary   confidential  (?:proprietary and confidential|confidential and proprietary)
proprietary   prohibited  unauthori[sz]ed (?:copying|reproduction) ~ is (?:strictly )?prohibited
proprietary   reproduced  no part of this (?:publication|book|work|document) may be reproduced
proprietary   rewritten   may not be published broadcast rewritten or redistributed
"""

_LICENSE_NAMES = """
mit           mit         mit (?:expat |x11 |style )?LICENSEd?
mit           mit         LICENSEd? (?:under )?(?:the )?mit
mit           expat       expat LICENSE
mit           lizenz      unter der mit lizenz
mit           licencia    licencia mit
mit-0         attribution mit no attribution
x11           x11         x11 LICENSE
isc           isc         isc LICENSEd?
apache        apache      apache (?:software |public )?LICENSEd?
apache-1      apache      apache (?:software )?LICENSE V1 0
apache-1.1    apache      apache (?:software )?LICENSE V1 1
apache-2      apache      apache (?:software |public )?(?:LICENSE|lizenz) V2(?: 0)?
apache-2      apache      apache V2(?: 0)? LICENSEd?
apache-2      apache      (?:LICENSEd?|licencia) (?:under )?(?:the )?apache V2(?: 0)?
gpl           general     (?:gnu )?general public LICENSE
gpl-1         general     (?:gnu )?general public LICENSE (?:gpl )?V1
gpl-2         general     (?:gnu )?general public LICENSE (?:gpl )?V2
gpl-3         general     (?:gnu )?general public LICENSE (?:gpl )?V3
gpl-2         general     version 2 of the (?:gnu )?general public LICENSE
gpl-3         general     version 3 of the (?:gnu )?general public LICENSE
gpl           gpl         gnu gpl
gpl-2         gpl         (?:gnu )?gpl V2
gpl-3         gpl         (?:gnu )?gpl V3
gpl-2         gplv2       gplv2
gpl-3         gplv3       gplv3
gpl           générale    licence publique générale (?:de )?gnu
gpl           pública     licencia pública general (?:de )?gnu
lgpl          lesser      (?:gnu )?lesser (?:gnu )?general public LICENSE
lgpl-2        lesser      (?:gnu )?lesser general public LICENSE (?:lgpl )?V2
lgpl-2.1      lesser      (?:gnu )?lesser general public LICENSE (?:lgpl )?V2 1
lgpl-3        lesser      (?:gnu )?lesser general public LICENSE (?:lgpl )?V3
lgpl-2        library     (?:gnu )?library general public LICENSE(?: V2)?
lgpl-2        lgpl        lgpl V2
lgpl-2.1      lgpl        lgpl V2 1
lgpl-3        lgpl        lgpl V3
lgpl-2.1      lgplv2      lgplv2 1
lgpl-3        lgplv3      lgplv3
agpl          affero      (?:gnu )?affero (?:general public LICENSE|gpl)
agpl-3        affero      (?:gnu )?affero (?:general public LICENSE|gpl) (?:agpl )?V3
agpl-3        agpl        agpl V3
agpl-3        agplv3      agplv3
gfdl          gnu         gnu (?:free documentation LICENSE|fdl)
bsd           bsd         bsd (?:style |like )?(?:LICENSEd?|lizenz)
bsd-2-clause  bsd         (?:bsd (?:2|two) clause|(?:2|two) clause bsd)(?: LICENSE)?
bsd-3-clause  bsd         (?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: LICENSE)?
bsd-4-clause  bsd         (?:bsd (?:4|four) clause|(?:4|four) clause bsd)(?: LICENSE)?
bsd-2-clause  bsd         simplified bsd LICENSE
bsd-3-clause  bsd         (?:new|modified|revised) bsd LICENSE
bsd-4-clause  bsd         (?:old|original) bsd LICENSE
bsd-2-clause  freebsd     freebsd LICENSE
0bsd          bsd         (?:bsd zero clause|zero clause bsd)(?: LICENSE)?
mpl           mozilla     mozilla public LICENSE
mpl-1.1       mozilla     mozilla public LICENSE (?:mpl )?V1 1
mpl-2         mozilla     mozilla public LICENSE (?:mpl )?V2
mpl-1.1       mpl         mpl V1 1
mpl-2         mpl         mpl V2 0
npl           netscape    netscape public LICENSE
epl           eclipse     eclipse public LICENSE
epl-1         eclipse     eclipse public LICENSE (?:epl )?V1
epl-2         eclipse     eclipse public LICENSE (?:epl )?V2
bsd-3-clause  eclipse     eclipse distribution LICENSE
cpl           common      common public LICENSE
cpal          attribution common public attribution LICENSE
cddl          distribution  common development and distribution LICENSE
cddl          cddl        cddl V1 [01]
ipl           ibm         ibm public LICENSE
eupl          european    european union public LICENSE
eupl          eupl        eupl V1 [012]
cecill        cecill      (?:LICENSE cecill|cecill (?:V2 (?:1 )?)?LICENSE)
cecill-b      cecill      (?:LICENSE )?cecill b
cecill-c      cecill      (?:LICENSE )?cecill c
artistic-1    artistic    artistic LICENSE V1
artistic-2    artistic    artistic LICENSE V2
artistic-1    artistic    perl artistic LICENSE
bsl-1         boost       boost software LICENSE
zlib          zlib        zlib (?:libpng )?LICENSE
libpng        libpng      libpng LICENSE
psf           python      python software foundation LICENSE
php           php         php LICENSE
ruby          ruby        ruby (?:s )?LICENSE
postgresql    postgresql  postgresql LICENSE
openssl       openssl     openssl LICENSE
openldap      openldap    openldap public LICENSE
curl          curl        curl LICENSE
vim           vim         vim LICENSE
icu           icu         icu LICENSE
unicode       unicode     unicode (?:inc )?LICENSE
w3c           w3c         w3c (?:software|document) (?:and document )?(?:notice and )?LICENSE
ncsa          ncsa        ncsa open source LICENSE
sleepycat     sleepycat   sleepycat (?:public )?LICENSE
zpl           zope        zope public LICENSE
afl           academic    academic free LICENSE
osl           software    open software LICENSE
ecl           educational educational community LICENSE
upl           permissive  universal permissive LICENSE
ms-pl         microsoft   microsoft (?:public|permissive) LICENSE
ms-rl         reciprocal  microsoft reciprocal LICENSE
rpl           reciprocal  reciprocal public LICENSE
apsl          apple       apple public source LICENSE
qpl           q           q public LICENSE
spl           sun         sun public LICENSE
lpl           lucent      lucent public LICENSE
nasa          nasa        nasa open source agreement
lppl          latex       latex project public LICENSE
mulan         mulan       mulan (?:psl|permissive software LICENSE)
blue-oak      oak         blue oak model LICENSE
ofl           font        (?:sil )?open font LICENSE
ufl           ubuntu      ubuntu font LICENSE
ipa           ipa         ipa font LICENSE
cern-ohl      cern        cern (?:ohl|open hardware LICENSE)
solderpad     solderpad   solderpad hardware LICENSE
unlicense     unlicense   (?:the|under) unlicense
beerware      ware        beer ware LICENSE
sspl          server      server side public LICENSE
busl-1.1      business    business source LICENSE
elastic       elastic     elastic LICENSE
fsl           functional  functional source LICENSE
confluent     confluent   confluent community LICENSE
commons-clause  clause    commons clause (?:LICENSE|restriction)
polyform      polyform    polyform (?:noncommercial|shield|strict|perimeter|small business)
prosperity    prosperity  prosperity public LICENSE
hippocratic   hippocratic hippocratic LICENSE
openrail      openrail    (?:creativeml|bigscience|bigcode) openrail
openrail      responsible responsible ai LICENSE
odbl          database    open database LICENSE
odc-by        commons     open data commons attribution LICENSE
pddl          dedication  public domain dedication (?:and )?LICENSE
cdla          community   community data LICENSE agreement
ogl           government  open government LICENSE
etalab        ouverte     licence ouverte
dl-de         datenlizenz datenlizenz deutschland
cc-by         cc          cc by
cc-by-sa      cc          cc by sa
cc-by-nd      cc          cc by nd
cc-by-nc-sa   cc          cc by nc sa
cc-by-nc-nd   cc          cc by nc nd
cc0           cc0         cc0(?: 1 0)?(?: universal)?(?: public domain dedication)?
cc0           commons     creative commons zero
cc-by         commons     creative commons attribution
cc-by-sa      attribution (?:creative commons )?attribution share ?alike
cc-by-nd      attribution (?:creative commons )?attribution no ?deriv(?:s|atives|ative works)
cc-by-nc      attribution (?:creative commons )?attribution non ?commercial
cc-by-nc-sa   attribution (?:creative commons )?attribution non ?commercial share ?alike
cc-by-nc-nd   attribution (?:creative commons )?attribution non ?commercial no ?deriv[a-z]*
cc-by         namensnennung  creative commons namensnennung
cc-by-sa      namensnennung  (?:creative commons )?namensnennung weitergabe unter gleichen
cc-by-nd      namensnennung  (?:creative commons )?namensnennung keine bearbeitung(?:en)?
cc-by-nc      namensnennung  (?:creative commons )?namensnennung nicht ?kommerziell
cc-by-sa      partage     (?:creative commons )?attribution partage dans les mêmes conditions
cc-by-nc      commerciale (?:creative commons )?attribution pas d[ ’]utilisation commerciale
cc-by         atribución  creative commons atribución
cc-by-sa      atribución  (?:creative commons )?atribución compartir ?igual
cc-by-nc      atribución  (?:creative commons )?atribución no ?comercial
public-domain domain      (?:released|placed|dedicated) (?:in|into|to) the public domain
proprietary   agreement   end user LICENSE agreement
"""

_HINTS = """
gpl           gpl         gpl
lgpl          lgpl        lgpl
agpl          agpl        agpl
gfdl          gfdl        gfdl
cddl          cddl        cddl
eupl          eupl        eupl
odbl          odbl        odbl
sspl          sspl        sspl
wtfpl         wtfpl       wtfpl
beerware      beerware    beerware
cc            commons     creative commons
cc            reserved    some rights reserved
public-domain domain      public domain
public-domain gemeinfrei  gemeinfrei
public-domain domaine     domaine public
public-domain dominio     dominio público
non-commercial  only      for (?:personal )?non ?commercial (?:use|purposes) only
all-rights-reserved  reserved     all rights reserved
all-rights-reserved  vorbehalten  alle rechte vorbehalten
all-rights-reserved  réservés     tous droits réservés
all-rights-reserved  reservados   todos (?:los derechos|os direitos) reservados
all-rights-reserved  riservati    tutti i diritti (?:sono )?riservati
"""

SIGNATURES = (
    *_parse_signatures(_BASE_PHRASES, priority=2, confidence=0.9, is_base=True),
    *_parse_signatures(_FALSE_POSITIVES, priority=5, confidence=0.0),
    *_parse_signatures(_IDENTIFIERS, priority=4, confidence=1.0),
    *_parse_signatures(_LICENSE_TEXT_PHRASES, priority=3, confidence=0.95),
    *_parse_signatures(_LICENSE_NAMES, priority=2, confidence=0.8),
    *_parse_signatures(_HINTS, priority=1, confidence=0.4),
)
