"""Signatures of licences, as regular expressions over normalised words.

A text is matched as its lower-case words (letters, digits and non-ASCII characters) joined
by single spaces, so ``CC BY-NC 4.0`` reads ``cc by nc 4 0``. Priorities: 4 a full licence
or notice text, 3 a name with its version, 2 a name, 1 a mention that names no licence.
"""

from __future__ import annotations

import re
from typing import NamedTuple


class Signature(NamedTuple):
    label: str
    priority: int
    keyword: str  # a word part that every match holds; the pattern runs only where it occurs
    pattern: str


def fixed_parts(pattern: str) -> list[str]:
    """The stretches of plain characters that every match of ``pattern`` holds, longest first."""
    rest, before = re.sub(r"\[[^]]*\]", "()", pattern), ""
    while rest != before:  # from the innermost groups outwards; \0 stands for what may vary
        rest, before = re.sub(r"\([^()]*\)(?:[?+*]|\{[^}]*\})*", "\0", rest), rest
    rest = re.sub(r".(?:[?*]|\{[^}]*\})+|[.+]", "\0", rest)
    return [""] if "|" in rest or "\\" in rest else sorted(rest.split("\0"), key=len, reverse=True)


# label; priority; keyword; pattern
_HAND_WRITTEN = r"""
mit; 4; permission; permission is hereby granted free of charge to any person obtaining a copy of this software
mit; 4; sublicense; to use copy modify merge publish distribute sublicense and or sell copies
mit; 3; mit; spdx license identifier mit
mit; 3; mit; (?:released|licen[sc]ed|distributed|available|published) under (?:the )?(?:terms of the )?mit(?: licen[sc]e)?
mit; 2; mit; mit licen[sc]e
mit; 2; expat; expat licen[sc]e
mit-0; 3; mit; mit no attribution(?: licen[sc]e)?
mit-0; 3; mit; spdx license identifier mit 0
x11; 2; x11; x11 licen[sc]e
x11; 3; consortium; except as contained in this notice the name of the x consortium
isc; 4; purpose; permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
isc; 2; isc; isc licen[sc]e
isc; 3; isc; spdx license identifier isc
0bsd; 3; bsd; (?:0bsd|zero clause bsd|bsd zero clause)(?: licen[sc]e)?
bsd-2-clause; 3; bsd; (?:2 clause|two clause|simplified) bsd(?: licen[sc]e)?
bsd-2-clause; 3; bsd; bsd 2 clause(?: licen[sc]e)?
bsd-2-clause; 3; freebsd; freebsd licen[sc]e
bsd-3-clause; 3; bsd; (?:3 clause|three clause|new|revised|modified) bsd(?: licen[sc]e)?
bsd-3-clause; 3; bsd; bsd 3 clause(?: licen[sc]e)?
bsd-3-clause; 4; endorse; neither the name of .{1,120}? nor the names of its contributors may be used to endorse or promote products
bsd-4-clause; 3; bsd; (?:4 clause|four clause|original|old) bsd(?: licen[sc]e)?
bsd-4-clause; 4; advertising; all advertising materials mentioning features or use of this software must display the following acknowledg
bsd; 4; redistribution; redistribution and use in source and binary forms with or without modification are permitted
bsd; 2; bsd; bsd(?: style)? licen[sc]e
apache-2.0; 4; apache; licen[sc]ed under the apache license version 2 0(?: the license)?
apache-2.0; 3; apache; apache(?: software)? licen[sc]e (?:version |v )?2(?: 0)?
apache-2.0; 3; apache; apache 2(?: 0)?(?: licen[sc]e)?
apache-2.0; 3; apache; apache org licenses license 2 0
apache-2.0; 3; apache; spdx license identifier apache 2 0
apache-1.1; 3; apache; apache(?: software)? licen[sc]e (?:version |v )?1 1
apache-1.0; 3; apache; apache(?: software)? licen[sc]e (?:version |v )?1 0
apache; 2; apache; apache(?: software)? licen[sc]e
mpl-2.0; 4; mozilla; this source code form is subject to the terms of the mozilla public license v(?:ersion)? 2 0
mpl-2.0; 3; mozilla; mozilla public licen[sc]e (?:version |v )?2(?: 0)?
mpl-2.0; 3; mpl; mpl (?:v )?2(?: 0)?
mpl-1.1; 3; mozilla; mozilla public licen[sc]e (?:version |v )?1 1
mpl-1.1; 3; mpl; mpl (?:v )?1 1
mpl-1.0; 3; mozilla; mozilla public licen[sc]e (?:version |v )?1 0
mpl; 2; mozilla; mozilla public licen[sc]e
epl-2.0; 3; eclipse; eclipse public licen[sc]e (?:version |v )?2(?: 0)?
epl-1.0; 3; eclipse; eclipse public licen[sc]e (?:version |v )?1(?: 0)?
epl; 2; eclipse; eclipse public licen[sc]e
edl-1.0; 3; eclipse; eclipse distribution licen[sc]e(?: (?:version |v )?1(?: 0)?)?
cddl-1.1; 3; cddl; cddl (?:version |v )?1 1
cddl-1.0; 3; cddl; cddl (?:version |v )?1 0
cddl; 2; development; common development and distribution licen[sc]e
cpl-1.0; 3; common; common public licen[sc]e(?: (?:version |v )?1(?: 0)?)?
ipl-1.0; 3; ibm; ibm public licen[sc]e(?: (?:version |v )?1(?: 0)?)?
eupl-1.2; 3; european; european union public licen[sc]e (?:version |v )?1 2
eupl-1.1; 3; european; european union public licen[sc]e (?:version |v )?1 1
eupl; 2; european; european union public licen[sc]e
eupl; 2; eupl; eupl(?: (?:v )?1 [0-2])?
artistic-2.0; 3; artistic; artistic licen[sc]e (?:version |v )?2(?: 0)?
artistic-1.0; 3; artistic; artistic licen[sc]e (?:version |v )?1(?: 0)?
artistic; 2; artistic; artistic licen[sc]e
perl; 3; perl; (?:under )?the same terms as perl(?: itself)?
python-2.0; 3; python; python software foundation licen[sc]e(?: version 2)?
python-2.0; 2; psf; psf licen[sc]e(?: agreement)?
ruby; 2; ruby; ruby(?: s)? licen[sc]e
php-3.01; 3; php; php licen[sc]e (?:version |v )?3 01
php-3.0; 3; php; php licen[sc]e (?:version |v )?3 0
php; 2; php; php licen[sc]e
zlib; 4; altered; altered source versions must be plainly marked as such and must not be misrepresented
zlib; 2; zlib; zlib(?: libpng)? licen[sc]e
libpng; 2; libpng; libpng licen[sc]e
boost-1.0; 3; boost; boost software licen[sc]e(?: (?:version |v )?1(?: 0)?)?
boost-1.0; 3; bsl; spdx license identifier bsl 1 0
unlicense; 4; encumbered; this is free and unencumbered software released into the public domain
unlicense; 2; unlicense; (?:the )?unlicense
wtfpl; 4; fuck; you just do what the fuck you want to
wtfpl; 2; wtfpl; wtfpl
public-domain; 3; domain; (?:released|placed|dedicated) (?:in|into|to) the public domain
public-domain; 2; domain; (?:is|are) in the public domain
cc0-1.0; 3; cc0; cc0(?: 1 0)?(?: universal)?
cc0-1.0; 3; publicdomain; creativecommons org publicdomain zero 1 0
cc-pdm; 3; publicdomain; creativecommons org publicdomain mark 1 0
cc; 2; creative; creative commons(?: [a-z]+){0,3} licen[sc]e
odbl-1.0; 3; open; open data(?:base| commons open database) licen[sc]e(?: (?:v )?1 0)?
odbl-1.0; 3; odbl; odbl(?: (?:v )?1 0)?
odc-by-1.0; 3; open; open data commons attribution licen[sc]e(?: (?:v )?1 0)?
pddl-1.0; 3; pddl; pddl(?: (?:v )?1 0)?
pddl-1.0; 3; domain; open data commons public domain dedication
cdla-permissive; 3; community; community data licen[sc]e agreement permissive(?: (?:version )?[12] 0)?
cdla-sharing; 3; community; community data licen[sc]e agreement sharing(?: (?:version )?1 0)?
ogl-uk; 3; government; open government licen[sc]e(?: v(?:ersion)? ?[1-3](?: 0)?)?
gfdl; 3; documentation; gnu free documentation licen[sc]e(?: version 1 [1-3])?
gfdl; 2; gfdl; gfdl(?: 1 [1-3])?
ofl-1.1; 3; font; sil open font licen[sc]e(?: (?:version |v )?1 1)?
ofl; 2; font; open font licen[sc]e
bitstream-vera; 2; vera; bitstream vera(?: fonts?)? (?:copyright|licen[sc]e)
ms-pl; 3; microsoft; microsoft public licen[sc]e
ms-rl; 3; microsoft; microsoft reciprocal licen[sc]e
ms-pl; 2; ms; ms pl licen[sc]e
apsl-2.0; 3; apple; apple public source licen[sc]e(?: (?:version |v )?2 0)?
osl-3.0; 3; open; open software licen[sc]e (?:version |v )?3(?: 0)?
osl; 2; open; open software licen[sc]e
afl-3.0; 3; academic; academic free licen[sc]e (?:version |v )?3(?: 0)?
afl; 2; academic; academic free licen[sc]e
ecl-2.0; 3; educational; educational community licen[sc]e(?: (?:version |v )?2(?: 0)?)?
ncsa; 3; ncsa; (?:university of illinois )?ncsa(?: open source)? licen[sc]e
w3c; 3; w3c; w3c(?: software)?(?: notice and)? licen[sc]e
openssl; 3; openssl; openssl(?: ssleay)? licen[sc]e
openssl; 4; openssl; this product includes software developed by the openssl project
curl; 2; curl; curl licen[sc]e
postgresql; 2; postgresql; postgresql licen[sc]e
sleepycat; 2; sleepycat; sleepycat(?: software)? licen[sc]e
vim; 2; vim; vim licen[sc]e
icu; 2; icu; icu licen[sc]e
unicode; 3; unicode; unicode(?: inc)? licen[sc]e(?: agreement| v3)?
qpl-1.0; 3; public; q public licen[sc]e(?: (?:version |v )?1 0)?
zpl-2.1; 3; zope; zope public licen[sc]e(?: (?:version |v )?2 [01])?
lppl; 3; latex; latex project public licen[sc]e(?: (?:version |v )?1 [0-3]c?)?
lppl; 2; lppl; lppl(?: 1 [0-3]c?)?
cecill; 3; cecill; cecill(?: [bc])?(?: (?:v )?[12](?: [01])?)?(?: licen[sc]e)?
mulan-2.0; 3; mulan; mulan (?:psl|permissive software licen[sc]e)(?: v ?2)?
upl-1.0; 3; permissive; universal permissive licen[sc]e(?: (?:version |v )?1(?: 0)?)?
beerware; 3; beer; (?:the )?beer ?ware licen[sc]e
json; 4; evil; the software shall be used for good not evil
sspl-1.0; 3; server; server side public licen[sc]e(?: (?:version |v )?1)?
sspl-1.0; 2; sspl; sspl(?: 1 0)?
elastic-2.0; 3; elastic; elastic licen[sc]e(?: (?:version |v )?2(?: 0)?)?
busl-1.1; 3; business; business source licen[sc]e(?: (?:version |v )?1 1)?
commons-clause; 3; clause; commons clause(?: licen[sc]e)?(?: condition)?
polyform; 3; polyform; polyform (?:noncommercial|small business|shield|strict|perimeter)(?: licen[sc]e)?
openrail; 3; rail; (?:creativeml |bigscience |bigcode )?open ?rail(?: [ms+]+)?(?: licen[sc]e)?
llama; 3; llama; llama(?: [0-9]){0,2} community licen[sc]e
gpl-classpath; 4; classpath; gnu classpath exception
gpl-classpath; 3; classpath; with the classpath exception
mit; 4; merchantability; the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability
mit; 4; portions; the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software
mit; 3; opensource; opensource org licenses mit(?: license)?
bsd; 4; exemplary; in no event shall the (?:copyright (?:holders?|owners?)|regents) or contributors be liable for any direct indirect incidental special exemplary or consequential damages
bsd; 4; redistributions; redistributions of source code must retain the above copyright notice(?: this list of conditions and the following disclaimer)?
bsd; 4; redistributions; redistributions in binary form must reproduce the above copyright notice
bsd-3-clause-clear; 3; clear; (?:bsd 3 clause clear|clear bsd) licen[sc]e
bsd-2-clause-patent; 3; patent; bsd(?: 2 clause)? plus patent(?: licen[sc]e)?
bsd-3-clause; 3; opensource; opensource org licenses bsd 3 clause
bsd-2-clause; 3; opensource; opensource org licenses bsd 2 clause
apache-2.0; 4; compliance; you may not use this file except in compliance with the license
apache-2.0; 4; basis; distributed on an as is basis without warranties or conditions of any kind
apache-2.0; 3; asl; asl 2 0
apache-2.0-llvm; 4; llvm; apache(?: license)?(?: v ?| version )?2 0 with llvm exceptions?
gpl; 4; redistribute; this program is free software you can redistribute it and or modify it under the terms of the gnu general public license
gpl-2.0+; 4; foundation; gnu general public license as published by the free software foundation(?: inc)? either version 2 of the license or at your option any later version
gpl-3.0+; 4; foundation; gnu general public license as published by the free software foundation(?: inc)? either version 3 of the license or at your option any later version
lgpl-2.1+; 4; foundation; gnu lesser general public license as published by the free software foundation(?: inc)? either version 2 1 of the license or at your option any later version
lgpl-3.0+; 4; foundation; gnu lesser general public license as published by the free software foundation(?: inc)? either version 3 of the license or at your option any later version
agpl-3.0+; 4; foundation; gnu affero general public license as published by the free software foundation(?: inc)? either version 3 of the license or at your option any later version
gpl; 4; hope; this program is distributed in the hope that it will be useful but without any warranty
lgpl; 4; hope; this library is distributed in the hope that it will be useful but without any warranty
gpl-font; 4; font; as a special exception if you create a document which uses this font
gpl-gcc; 3; gcc; gcc runtime library exception
gpl-autoconf; 3; autoconf; autoconf(?: configure script)? exception
gpl-openssl; 3; openssl; openssl(?: linking)? exception
mpl-2.0; 4; mpl; if a copy of the mpl was not distributed with this file you can obtain one at
epl; 4; accompanying; this program and the accompanying materials are made available under the terms of the eclipse public license
boost-1.0; 3; boost; boost org license 1 0
unlicense; 3; unlicense; unlicense org
cc0-1.0; 4; waived; to the extent possible under law .{1,120}? (?:has|have) waived all copyright
cc; 3; creative; this work is licen[sc]ed under a creative commons
nasa-1.3; 3; nasa; nasa open source agreement(?: (?:version |v )?1 3)?
rpl-1.5; 3; reciprocal; reciprocal public licen[sc]e(?: (?:version |v )?1 [15])?
nposl-3.0; 3; profit; non profit open software licen[sc]e
sissl; 3; sun; sun industry standards source licen[sc]e
sun-pl; 3; sun; sun public licen[sc]e
sun-scsl; 3; sun; sun community source licen[sc]e
npl; 3; netscape; netscape public licen[sc]e(?: (?:version |v )?1 [01])?
nokia; 3; nokia; nokia open source licen[sc]e
watcom; 3; watcom; (?:sybase )?open watcom public licen[sc]e
rpsl; 3; realnetworks; realnetworks public source licen[sc]e
lucent; 3; lucent; lucent public licen[sc]e(?: (?:version |v )?1 0(?: 2)?)?
entessa; 3; entessa; entessa public licen[sc]e
frameworx; 3; frameworx; frameworx open licen[sc]e
naumen; 3; naumen; naumen public licen[sc]e
catosl; 3; trusted; computer associates trusted open source licen[sc]e
cpal-1.0; 3; attribution; common public attribution licen[sc]e(?: (?:version |v )?1 0)?
cnri-python; 3; cnri; cnri(?: python)?(?: open source)? licen[sc]e
bittorrent; 3; bittorrent; bittorrent open source licen[sc]e
simpl-2.0; 3; simple; simple public licen[sc]e(?: 2 0)?
ssleay; 3; ssleay; (?:original )?ssleay licen[sc]e
tcl; 3; tcl; tcl(?: tk)? licen[sc]e
ijg; 3; jpeg; independent jpeg group(?: s)?(?: jpeg)? (?:software|licen[sc]e)
freetype; 3; freetype; freetype(?: project)? licen[sc]e
imagemagick; 3; imagemagick; imagemagick licen[sc]e
blue-oak; 3; oak; blue oak model licen[sc]e(?: 1 0 0)?
hippocratic; 3; hippocratic; hippocratic licen[sc]e(?: [1-3] [0-9])?
anti-996; 3; 996; anti 996 licen[sc]e
parity; 3; parity; parity public licen[sc]e
prosperity; 3; prosperity; prosperity public licen[sc]e
functional-source; 3; functional; functional source licen[sc]e
opubl; 3; publication; open publication licen[sc]e
free-art; 3; art; free art licen[sc]e(?: 1 [0-3])?
design-science; 3; science; design science licen[sc]e
gust-font; 3; gust; gust font(?: source)? licen[sc]e
ubuntu-font; 3; ubuntu; ubuntu font licen[sc]e(?: 1 0)?
cern-ohl; 3; cern; cern open hardware licen[sc]e
tapr-ohl; 3; tapr; tapr open hardware licen[sc]e
solderpad; 3; solderpad; solderpad(?: hardware)? licen[sc]e
etalab; 3; ouverte; licence ouverte
dl-de; 3; datenlizenz; datenlizenz deutschland
gemma; 3; gemma; gemma terms of use
copyleft; 1; copyleft; copyleft
proprietary; 3; proprietary; (?:proprietary and confidential|proprietary licen[sc]e)
proprietary; 3; redistribution; redistribution (?:is )?(?:not permitted|prohibited|forbidden)
all-rights-reserved; 2; reserved; all rights reserved
unspecified; 1; licen; licen[sc]ed under
unspecified; 1; licen; under the terms of (?:the|this) licen[sc]e
unspecified; 1; licen; see (?:the )?licen[sc]e(?: file)? for (?:details|more information)
unspecified; 1; spdx; spdx license identifier
"""

# GNU licences: label, keyword of the long name, long name, short name, versions.
_GNU = (
    ("gpl", "general", "(?:gnu )?general public licen[sc]e", "gpl", ("1", "2", "3")),
    ("lgpl", "general", "(?:gnu )?(?:lesser|library) general public licen[sc]e", "lgpl", ("2", "2 1", "3")),
    ("agpl", "affero", "(?:gnu )?affero general public licen[sc]e", "agpl", ("1", "3")),
)

# Creative Commons terms: label, long name, and the versions published.
_CREATIVE_COMMONS = (
    ("by", "attribution"), ("by-sa", "attribution share ?alike"), ("by-nc", "attribution non ?commercial"),
    ("by-nd", "attribution no ?deriv(?:ative)?s?"), ("by-nc-sa", "attribution non ?commercial share ?alike"),
    ("by-nc-nd", "attribution non ?commercial no ?deriv(?:ative)?s?"),
)
_CC_VERSIONS = ("1 0", "2 0", "2 5", "3 0", "4 0")


def _gnu() -> list[Signature]:
    found = []
    for label, keyword, name, short, versions in _GNU:
        found.append(Signature(label, 2, keyword, name))
        found.append(Signature(label, 2, short, f"(?:gnu )?{short}"))
        for v in versions:
            exact = f"{label}-{v.replace(' ', '.')}"
            number = f"(?:version |v ?)?{v}(?: 0)?"
            later = "(?: of the license)? or (?:at your option )?any later(?: version)?"
            found += [
                Signature(exact, 3, keyword, f"{name},? {number}"),
                Signature(f"{exact}+", 4, keyword, f"{name},? {number}{later}"),
                Signature(exact, 3, short, f"(?:gnu )?{short} ?{number}(?: only)?"),
                Signature(f"{exact}+", 4, short, f"(?:gnu )?{short} ?{number}(?: or later|{later})"),
            ]
    return found


def _creative_commons() -> list[Signature]:
    found = []
    for label, name in _CREATIVE_COMMONS:
        terms = label.replace("-", " ")
        found += [Signature(f"cc-{label}", 2, "cc", f"cc {terms}"), Signature(f"cc-{label}", 2, "creative", f"creative commons {name}")]
        for v in _CC_VERSIONS:
            exact = f"cc-{label}-{v.replace(' ', '.')}"
            found += [
                Signature(exact, 3, "cc", f"cc {terms} {v}"),
                Signature(exact, 3, "creative", f"creative commons {name} {v}"),
                Signature(exact, 4, "creativecommons", f"creativecommons org licenses {terms} {v}"),
            ]
    return found


def signatures() -> list[Signature]:
    """All signatures, highest priority first."""
    written = [line.split("; ", 3) for line in _HAND_WRITTEN.strip().splitlines()]
    every = [Signature(a, int(b), c, d) for a, b, c, d in written] + _gnu() + _creative_commons()
    return sorted(every, key=lambda s: (-s.priority, s.label, s.pattern))
