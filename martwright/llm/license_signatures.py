"""License detection signatures, highest priority first.

Each pattern is a regular expression over normalized text (lowercase words joined by single spaces), so ``GPL-2.0+``
becomes ``gpl 2 0``. A pattern matches whole words and is evaluated only on texts containing one of its keywords. Table
rows have the format ``label | keywords | pattern``; uppercase words are placeholders expanded from ``_SHORTHANDS``.
"""

from typing import NamedTuple


class Signature(NamedTuple):
    label: str
    keywords: tuple[str, ...]
    pattern: str
    confidence: float


_SHORTHANDS = {
    "AFFERO_V": "(?:(?:affero general public LICENSE|agpl) VERSION|agplv?)",
    "LESSER_V": "(?:(?:(?:lesser|library) general public LICENSE|lgpl) VERSION|lgplv?)",
    "GENERAL_V": "(?:(?:general public LICENSE|gpl) VERSION|gplv?)",
    "LICENSE": "licen[cs]e",
    "VERSION": "(?:version |ver |v ?)?",
    "CC": "(?:cc|creative commons)",
    "BY": "(?:by|attribution)",
    "NC": "(?:nc|non ?commercial)",
    "ND": "(?:nd|no ?derivs|no ?derivatives|no derivative works)",
    "SA": "(?:sa|share ?alike)",
    "PUBLISHED": "as published by the free software foundation (?:either )?version",
    "LATER": "(?:of the licen[cs]e )?or (?:at your option )?(?:any )?later",
}

_SPDX_IDENTIFIERS = """
agpl-3.0-or-later | spdx | spdx license identifier agpl 3 0 or later
agpl-3.0 | spdx | spdx license identifier agpl 3 0
gpl-2.0-or-later | spdx | spdx license identifier gpl 2 0 or later
gpl-2.0 | spdx | spdx license identifier gpl 2 0
gpl-3.0-or-later | spdx | spdx license identifier gpl 3 0 or later
gpl-3.0 | spdx | spdx license identifier gpl 3 0
lgpl-2.1-or-later | spdx | spdx license identifier lgpl 2 1 or later
lgpl-2.1 | spdx | spdx license identifier lgpl 2 1
lgpl-3.0-or-later | spdx | spdx license identifier lgpl 3 0 or later
lgpl-3.0 | spdx | spdx license identifier lgpl 3 0
apache-2.0 | spdx | spdx license identifier apache 2 0
bsd-2-clause | spdx | spdx license identifier bsd 2 clause
bsd-3-clause | spdx | spdx license identifier bsd 3 clause
bsl-1.0 | spdx | spdx license identifier bsl 1 0
cc0-1.0 | spdx | spdx license identifier cc0 1 0
epl-2.0 | spdx | spdx license identifier epl 2 0
isc | spdx | spdx license identifier isc
mit-0 | spdx | spdx license identifier mit 0
mit | spdx | spdx license identifier mit
mpl-2.0 | spdx | spdx license identifier mpl 2 0
unlicense | spdx | spdx license identifier unlicense
zlib | spdx | spdx license identifier zlib
"""

_LICENSE_TEXTS = """
agpl-3.0-or-later | affero | affero general public LICENSE PUBLISHED 3 LATER
agpl-3.0 | affero | affero general public LICENSE PUBLISHED 3
agpl-3.0 | remotely | all users interacting with it remotely through a computer network
lgpl-3.0-or-later | lesser | lesser general public LICENSE PUBLISHED 3 LATER
lgpl-3.0 | lesser | lesser general public LICENSE PUBLISHED 3
lgpl-2.1-or-later | lesser | lesser general public LICENSE PUBLISHED 2 1 LATER
lgpl-2.1 | lesser | lesser general public LICENSE PUBLISHED 2 1
lgpl-2.0-or-later | foundation | (?:library|lesser) general public LICENSE PUBLISHED 2 LATER
gpl-3.0-or-later | foundation | general public LICENSE PUBLISHED 3 LATER
gpl-3.0 | foundation | general public LICENSE PUBLISHED 3
gpl-3.0 | copyleft | is a free copyleft LICENSE for software and other kinds of works
gpl-2.0-or-later | foundation | general public LICENSE PUBLISHED 2 LATER
gpl-2.0 | foundation | general public LICENSE PUBLISHED 2
gpl-1.0-or-later | foundation | general public LICENSE PUBLISHED 1 LATER
gfdl | invariant | with no invariant sections (?:with )?no front cover texts
apache-2.0 | apache | licensed under the apache LICENSE VERSION2(?: 0)?
apache-2.0 | asf | licensed to the apache software foundation asf under one or more
apache-2.0 | reproduction | terms and conditions for use reproduction and distribution
apache-1.1 | apache | this product includes software developed by the apache software foundation
mit | hereby | permission is hereby granted free of charge to any person obtaining a copy of this software
mit | substantial | shall be included in all copies or substantial portions of the software
bsl-1.0 | hereby | permission is hereby granted free of charge to any person or organization obtaining a copy
ofl-1.1 | font | permission is hereby granted free of charge to any person obtaining a copy of the font software
unicode | unicode | to any person obtaining a copy of the unicode data files
ncsa | restriction | to deal with the software without restriction
x11 | consortium | the name of the x consortium shall not be used in advertising
isc | hereby | for any purpose with or without fee is hereby granted provided that
0bsd | hereby | for any purpose with or without fee is hereby granted the software is provided
postgresql | hereby | for any purpose without fee and without a written agreement is hereby granted
hpnd | hereby | and its documentation for any purpose and without fee is hereby granted
bsd-4-clause | advertising | all advertising materials mentioning features or use of this software
bsd-3-clause | endorse | (?:may|may not) be used to endorse or promote products derived from this software
bsd-3-clause-clear | patent | no express or implied licenses to any party s patent rights are granted
bsd | redistribution | redistribution and use in source and binary forms with or without modification
zlib | misrepresented | the origin of this software must not be misrepresented
openssl | openssl | this product includes software developed by the openssl project
json | evil | the software shall be used for good not evil
unlicense | unencumbered | this is free and unencumbered software released into the public domain
cc0-1.0 | waived | has waived all copyright and related or neighbou?ring rights
blessing | blessing | in place of a legal notice here is a blessing
beerware | beer | you can buy (?:me|us) a beer in return
fsfap | royalty | of this file with or without modification are permitted in any medium without royalty
fsful | unlimited | gives unlimited permission to copy (?:and or )?distribute
mpl-2.0 | mozilla | this source code form is subject to the terms of the mozilla public LICENSE VERSION2 0
mpl-1.1 | mozilla | the contents of this file are subject to the mozilla public LICENSE VERSION1 1
cddl | cddl | cddl header start
artistic-1.0-perl | perl | under the same terms as (?:the )?perl(?: 5)?(?: programming language system)? itself
ruby | ruby | under the same terms as ruby
php-3.01 | php | this source file is subject to version 3 01 of the php LICENSE
ogl-uk | sector | contains public sector information licensed under the open government LICENSE
classpath-exception | independent | give you permission to link this library with independent modules
commons-clause | sell | does not grant to you the right to sell the software
proprietary | strictly | unauthori[sz]ed (?:copying|use|reproduction|distribution)(?: [^ ]+){0,8} is strictly prohibited
proprietary | reproduced | no part of this (?:book|document|publication|work|software) may be reproduced
"""

_LICENSE_URLS = """
cc-by-nc-nd | creativecommons | creativecommons org licenses by (?:nc nd|nd nc)
cc-by-nc-sa | creativecommons | creativecommons org licenses by nc sa
cc-by-nc | creativecommons | creativecommons org licenses by nc
cc-by-nd | creativecommons | creativecommons org licenses by nd
cc-by-sa | creativecommons | creativecommons org licenses by sa
cc-by | creativecommons | creativecommons org licenses by
cc0-1.0 | creativecommons | creativecommons org publicdomain zero
public-domain | creativecommons | creativecommons org publicdomain mark
apache-2.0 | apache | apache org licenses license 2 0
agpl | gnu | gnu org licenses agpl
lgpl | gnu | gnu org (?:licenses (?:old licenses )?lgpl|copyleft lesser)
gpl | gnu | gnu org (?:licenses (?:old licenses )?|copyleft )gpl
gfdl | gnu | gnu org (?:licenses|copyleft) fdl
mit | opensource | opensource org licenses? mit
isc | opensource | opensource org licenses? isc
bsd-2-clause | opensource | opensource org licenses? bsd 2 clause
bsd-3-clause | opensource | opensource org licenses? bsd 3 clause
mpl-2.0 | mozilla | mozilla org (?:en us )?mpl 2 0
epl-1.0 | eclipse | eclipse org legal epl v10
epl-2.0 | eclipse | eclipse org legal epl (?:2 0|v20)
bsl-1.0 | boost | boost org license 1 0
ofl | sil | scripts sil org ofl
odbl-1.0 | opendatacommons | opendatacommons org licenses odbl
odc-by-1.0 | opendatacommons | opendatacommons org licenses by
pddl-1.0 | opendatacommons | opendatacommons org licenses pddl
lppl | latex | latex project org lppl
unlicense | unlicense | unlicense org
"""

_VERSIONED_NAMES = """
agpl-3.0-or-later | affero agpl agpl3 agplv3 | AFFERO_V3(?: 0)? LATER
agpl-3.0 | affero agpl agpl3 agplv3 | AFFERO_V3(?: 0)?
lgpl-3.0-or-later | lesser library lgpl lgpl3 lgplv3 | LESSER_V3(?: 0)? LATER
lgpl-3.0 | lesser library lgpl lgpl3 lgplv3 | LESSER_V3(?: 0)?
lgpl-2.1-or-later | lesser library lgpl lgpl2 lgplv2 | LESSER_V2 1 LATER
lgpl-2.1 | lesser library lgpl lgpl2 lgplv2 | LESSER_V2 1
lgpl-2.0 | lesser library lgpl lgpl2 lgplv2 | LESSER_V2(?: 0)?
gpl-3.0-or-later | general gpl gplv3 gpl3 | GENERAL_V3(?: 0)? LATER
gpl-3.0 | general gpl gplv3 gpl3 | GENERAL_V3(?: 0)?
gpl-2.0-or-later | general gpl gplv2 gpl2 | GENERAL_V2(?: 0)? LATER
gpl-2.0 | general gpl gplv2 gpl2 | GENERAL_V2(?: 0)?
gpl-1.0 | general gpl gpl1 gplv1 | GENERAL_V1(?: 0)?
gfdl-1.3 | documentation gfdl | (?:free documentation LICENSE|gfdl) VERSION1 3
gfdl-1.2 | documentation gfdl | (?:free documentation LICENSE|gfdl) VERSION1 2
gfdl-1.1 | documentation gfdl | (?:free documentation LICENSE|gfdl) VERSION1 1
apache-2.0 | apache | apache (?:(?:software )?LICENSE VERSION2(?: 0)?|VERSION2(?: 0)? LICENSE)
apache-1.1 | apache | apache (?:software )?LICENSE VERSION1 1
mpl-2.0 | mozilla mpl | (?:mozilla public LICENSE|mpl) VERSION2(?: 0)?
mpl-1.1 | mozilla mpl | (?:mozilla public LICENSE|mpl) VERSION1 1
epl-2.0 | eclipse epl | (?:eclipse public LICENSE|epl) VERSION2 0
epl-1.0 | eclipse epl | (?:eclipse public LICENSE|epl) VERSION1 0
cddl-1.1 | distribution cddl | (?:common development and distribution LICENSE|cddl) VERSION1 1
cddl-1.0 | distribution cddl | (?:common development and distribution LICENSE|cddl) VERSION1 0
eupl-1.2 | european eupl | (?:european union public LICENSE|eupl) VERSION1 2
eupl-1.1 | european eupl | (?:european union public LICENSE|eupl) VERSION1 1
artistic-2.0 | artistic | artistic LICENSE VERSION2(?: 0)?
artistic-1.0 | artistic | artistic LICENSE VERSION1 0
afl-3.0 | academic | academic free LICENSE (?:afl )?VERSION3 0
osl-3.0 | software osl | (?:open software LICENSE|osl) VERSION3 0
ofl-1.1 | font ofl | (?:open font LICENSE|ofl) VERSION1 1
ecl-2.0 | educational | educational community LICENSE VERSION2 0
elastic-2.0 | elastic | elastic LICENSE VERSION2(?: 0)?
cecill-2.1 | cecill | cecill (?:LICENSE )?VERSION2 1
cdla-permissive | permissive | (?:community data LICENSE agreement|cdla) permissive
cdla-sharing | sharing | (?:community data LICENSE agreement|cdla) sharing
bsd-4-clause | bsd | bsd (?:4|four) clause|(?:(?:4|four) clause|original) bsd LICENSE
bsd-3-clause | bsd | bsd (?:3|three) clause|(?:(?:3|three) clause|new|modified|revised) bsd LICENSE
bsd-2-clause | bsd | bsd (?:2|two) clause|(?:(?:2|two) clause|simplified) bsd LICENSE
0bsd | bsd 0bsd | 0bsd|bsd zero clause|zero clause bsd
mit-0 | attribution | mit no attribution
cc-by-nc-nd-4.0 | cc commons | CC BY NC ND 4 0
cc-by-nc-nd-3.0 | cc commons | CC BY NC ND 3 0
cc-by-nc-sa-4.0 | cc commons | CC BY NC SA 4 0
cc-by-nc-sa-3.0 | cc commons | CC BY NC SA 3 0
cc-by-nc-4.0 | cc commons | CC BY NC 4 0
cc-by-nc-3.0 | cc commons | CC BY NC 3 0
cc-by-nd-4.0 | cc commons | CC BY ND 4 0
cc-by-nd-3.0 | cc commons | CC BY ND 3 0
cc-by-sa-4.0 | cc commons | CC BY SA 4 0
cc-by-sa-3.0 | cc commons | CC BY SA 3 0
cc-by-sa-2.5 | cc commons | CC BY SA 2 5
cc-by-sa-2.0 | cc commons | CC BY SA 2 0
cc-by-4.0 | cc commons | CC BY 4 0
cc-by-3.0 | cc commons | CC BY 3 0
cc-by-2.5 | cc commons | CC BY 2 5
cc-by-2.0 | cc commons | CC BY 2 0
cc0-1.0 | cc0 zero | cc0(?: 1 0)?|CC zero
"""

_NAMES = """
cc-by-nc-nd | cc commons | CC BY NC ND
cc-by-nc-sa | cc commons | CC BY NC SA
cc-by-nc | cc commons | CC BY NC
cc-by-nd | cc commons | CC BY ND
cc-by-sa | cc commons | CC BY SA
cc-by | cc commons | creative commons attribution|cc by LICENSE
agpl | affero agpl | affero (?:general public LICENSE|gpl)|agpl
lgpl | lesser library lgpl | (?:lesser|library) (?:gnu )?(?:general public LICENSE|gpl)|lgpl
gpl | gpl | gnu gpl|gpl LICENSE|under the gpl
gfdl | gnu gfdl | gnu (?:free documentation LICENSE|fdl)|gfdl
apache | apache | apache (?:licence|software LICENSE)
mit | licence licensed expat | mit (?:licence|licensed)|expat LICENSE|licensed under (?:the )?mit(?: LICENSE)?
bsd | bsd | bsd (?:style |like )?licen[cs]ed?
bsd-2-clause | freebsd | freebsd LICENSE
bsd-3-clause | eclipse | eclipse distribution LICENSE
isc | isc | isc LICENSE
x11 | x11 | x11 LICENSE
zlib | zlib | zlib (?:libpng )?LICENSE
libpng | libpng | libpng LICENSE
curl | curl | curl LICENSE
openssl | openssl | openssl LICENSE
openldap | openldap | openldap public LICENSE
postgresql | postgresql | postgresql LICENSE
python | python psf | (?:python software foundation|psf) LICENSE
php | php | php LICENSE
ruby | ruby | ruby LICENSE
tcl | tcl | tcl (?:tk )?LICENSE
vim | vim | vim LICENSE
w3c | w3c | w3c (?:software (?:and document )?|document )?(?:notice and )?LICENSE
unicode | unicode | unicode (?:inc )?LICENSE
icu | icu | icu LICENSE
ftl | freetype | freetype (?:project )?LICENSE
ijg | jpeg | independent jpeg group LICENSE
imagemagick | imagemagick | imagemagick LICENSE
ncsa | ncsa | ncsa open source LICENSE
nasa | nasa | nasa open source agreement
bsl-1.0 | boost | boost software LICENSE
blueoak-1.0.0 | oak | blue oak model LICENSE
upl-1.0 | permissive | universal permissive LICENSE
mulanpsl | mulan | mulan (?:permissive software LICENSE|psl)
afl | academic | academic free LICENSE
osl | software | open software LICENSE
mpl | mozilla | mozilla public LICENSE
npl | netscape | netscape public LICENSE
epl | eclipse | eclipse public LICENSE
cpl-1.0 | common | common public LICENSE
cpal-1.0 | attribution | common public attribution LICENSE
cddl | distribution cddl | common development and distribution LICENSE|cddl
ipl-1.0 | ibm | ibm public LICENSE
spl-1.0 | sun | sun public LICENSE
apsl | apple | apple public source LICENSE
ms-pl | microsoft | microsoft public LICENSE
ms-rl | microsoft | microsoft reciprocal LICENSE
rpl | reciprocal | reciprocal public LICENSE
zpl | zope | zope public LICENSE
erlpl-1.1 | erlang | erlang public LICENSE
lppl | latex lppl | latex project public LICENSE|lppl
sleepycat | sleepycat | sleepycat (?:public )?LICENSE
eupl | european eupl | european union public LICENSE|eupl
cecill-b | cecill | cecill b
cecill-c | cecill | cecill c
cecill | cecill | cecill (?:free software )?LICENSE
cpol-1.02 | project | code project open LICENSE
cern-ohl | cern | cern (?:open hardware LICENSE|ohl)
solderpad | solderpad | solderpad hardware LICENSE
ofl | font | open font LICENSE
ubuntu-font-1.0 | ubuntu | ubuntu font LICENSE
odbl-1.0 | database odbl | open database LICENSE|odbl
odc-by-1.0 | commons odc | open data commons attribution LICENSE|odc by
pddl-1.0 | dedication | public domain dedication (?:and )?LICENSE
ogl-canada | canada | open government LICENSE canada
ogl-uk | government | open government LICENSE
etalab | ouverte | licence ouverte
dl-de | datenlizenz | datenlizenz deutschland
nlod | norwegian | norwegian LICENSE for open government data
free-art | art | free art LICENSE|licence art libre
opl-1.0 | publication | open publication LICENSE
open-game | game gaming | open gam(?:e|ing) LICENSE
openrail | openrail rail | openrail|open rail (?:m )?LICENSE
hippocratic | hippocratic | hippocratic LICENSE
busl-1.1 | business busl | business source LICENSE|busl 1 1
sspl-1.0 | server sspl | server side public LICENSE|sspl
fsl | functional | functional source LICENSE
polyform-noncommercial | polyform | polyform non ?commercial
polyform-shield | polyform | polyform shield
polyform-small-business | polyform | polyform small business
commons-clause | clause | commons clause
llvm-exception | llvm | with llvm exceptions?
classpath-exception | classpath | classpath exception
gcc-exception | gcc | gcc runtime library exception
wtfpl | wtfpl | wtfpl
beerware | beerware ware | beer ?ware LICENSE
unlicense | unlicense | the unlicense
public-domain | domain | (?:released|placed|dedicated) (?:in|into|to) the public domain
public-domain | domain | this (?:work|file|code|software|text) is in the public domain
proprietary | agreement | end user LICENSE agreement
proprietary | proprietary | proprietary and confidential|confidential and proprietary
non-commercial | commercial noncommercial | for non ?commercial (?:use|purposes) only
all-rights-reserved | reserved | all rights reserved
all-rights-reserved | vorbehalten | alle rechte vorbehalten
all-rights-reserved | droits | tous droits r[eéÉ]serv[eéÉ]s
all-rights-reserved | reservados | todos (?:los derechos|os direitos) reservados
all-rights-reserved | riservati | tutti i diritti (?:sono )?riservati
"""

_BASE_PHRASES = """
mit | license | mit license
apache | apache | apache license
gpl | license | general public license
"""


def _parse_signatures(table: str, confidence: float) -> list[Signature]:
    for placeholder, pattern in _SHORTHANDS.items():
        table = table.replace(placeholder, pattern)
    rows = (line.split(" | ") for line in table.strip().splitlines())
    return [
        Signature(label, tuple(keywords.split()), pattern, confidence)
        for label, keywords, pattern in rows
    ]


# Generic fallbacks for the three most common license families. Any more specific signature overrides them.
BASE_SIGNATURES = tuple(_parse_signatures(_BASE_PHRASES, 0.6))
SIGNATURES = (
    *_parse_signatures(_SPDX_IDENTIFIERS, 1.0),
    *_parse_signatures(_LICENSE_TEXTS, 0.95),
    *_parse_signatures(_LICENSE_URLS, 0.9),
    *_parse_signatures(_VERSIONED_NAMES, 0.8),
    *_parse_signatures(_NAMES, 0.6),
    *BASE_SIGNATURES,
)
