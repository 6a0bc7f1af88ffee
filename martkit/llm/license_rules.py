r"""Detection rules for licences and rights statements, in descending order of priority.

Each line holds a label, a keyword and a regex. The regex is matched against whole lowercase words
with punctuation removed, so "GPL-2.0" becomes "gpl 2 0". A space matches the separator between two
words and `\S+` matches any word. Every match must contain the keyword as a word, because texts are
prefiltered by keyword before a rule is applied. Labels are lowercase SPDX identifiers where the
text identifies a specific licence, and licence family names otherwise.
"""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseRule:
    """A licence detection rule. `priority`, from 0 to 100, is also the confidence in its label.

    Matches of a `base` rule are always reported, even when suppressed by an overlapping match.
    """

    label: str
    keyword: str
    pattern: str
    priority: int
    base: bool = False


def parse_rules(lines: str, priority: int, base: bool = False) -> list[LicenseRule]:
    """Parse one rule per line from a whitespace-separated label, keyword and pattern."""
    return [
        LicenseRule(*line.split(maxsplit=2), priority, base)
        for line in lines.strip().splitlines()
    ]


# SPDX identifiers and licence URLs.
_IDENTIFIER_RULES = r"""
mit-0            spdx             spdx license identifier mit 0
mit              spdx             spdx license identifier mit
apache-2.0       spdx             spdx license identifier apache 2 0
gpl-2.0          spdx             spdx license identifier gpl 2 0( only| or later)?
gpl-3.0          spdx             spdx license identifier gpl 3 0( only| or later)?
lgpl-2.1         spdx             spdx license identifier lgpl 2 1( only| or later)?
lgpl-3.0         spdx             spdx license identifier lgpl 3 0( only| or later)?
agpl-3.0         spdx             spdx license identifier agpl 3 0( only| or later)?
bsd-2-clause     spdx             spdx license identifier bsd 2 clause
bsd-3-clause     spdx             spdx license identifier bsd 3 clause
mpl-2.0          spdx             spdx license identifier mpl 2 0
isc              spdx             spdx license identifier isc
zlib             spdx             spdx license identifier zlib
postgresql       spdx             spdx license identifier postgresql
ncsa             spdx             spdx license identifier ncsa
x11              spdx             spdx license identifier x11
curl             spdx             spdx license identifier curl
python-2.0       spdx             spdx license identifier python 2 0
custom           licenseref       spdx license identifier licenseref \S+
apache-2.0       apache           apache org licenses license 2 0
apache-1.1       apache           apache org licenses license 1 1
gpl-2.0          gnu              gnu org licenses (old licenses )?gpl 2 0
gpl-3.0          gnu              gnu org licenses gpl 3 0
gpl              gnu              gnu org (licenses|copyleft) gpl
lgpl-2.1         gnu              gnu org licenses (old licenses )?lgpl 2 1
lgpl-3.0         gnu              gnu org licenses lgpl 3 0
lgpl             gnu              gnu org (licenses lgpl|copyleft lesser)
agpl-3.0         gnu              gnu org licenses agpl( 3 0)?
gfdl             gnu              gnu org (licenses|copyleft) fdl
mit              opensource       opensource org licenses? mit( license)?
isc              opensource       opensource org licenses? isc
bsd-2-clause     opensource       opensource org licenses? bsd 2 clause
bsd-3-clause     opensource       opensource org licenses? bsd 3 clause
mpl-2.0          mozilla          mozilla org (en us )?mpl 2 0
epl-1.0          eclipse          eclipse org legal epl v10
epl-2.0          eclipse          eclipse org legal epl (2 0|v20)
bsl-1.0          boost            boost org license 1 0
ofl              sil              scripts sil org ofl
unlicense        unlicense        unlicense org
cc0-1.0          creativecommons  creativecommons org publicdomain zero
public-domain    creativecommons  creativecommons org (publicdomain mark|licenses publicdomain)
cc-by            creativecommons  creativecommons org licenses by
cc-by-sa         creativecommons  creativecommons org licenses by sa
cc-by-nd         creativecommons  creativecommons org licenses by nd
cc-by-nc         creativecommons  creativecommons org licenses by nc
cc-by-nc-sa      creativecommons  creativecommons org licenses by nc sa
cc-by-nc-nd      creativecommons  creativecommons org licenses by (nc nd|nd nc)
odbl-1.0         opendatacommons  opendatacommons org licenses odbl
odc-by-1.0       opendatacommons  opendatacommons org licenses by
pddl-1.0         opendatacommons  opendatacommons org licenses pddl
"""

# Phrases from the licence texts.
_LICENSE_TEXT_RULES = r"""
mit              hereby        permission is hereby granted free of charge to any person obtaining
mit              substantial   shall be included in all copies or substantial portions of the
bsl-1.0          hereby        hereby granted free of charge to any person or organization obtaining
ofl              font          (permission is (\S+ ){8})?obtaining a copy of the font software
ofl              font          neither the font software nor any of its individual components
ncsa             restriction   to deal with the software without restriction
json             evil          the software shall be used for good not evil
x11              consortium    the name of the x consortium shall not be used in advertising
isc              fee           distribute this software for any purpose with or without fee
postgresql       fee           for any purpose without fee and without a written agreement is hereby
hpnd             fee           and its documentation for any purpose and without fee is hereby
bsd              redistribution  redistribution and use in source and binary forms
bsd-3-clause     endorse       be used to endorse or promote products derived from this software
bsd-4-clause     advertising   all advertising materials mentioning features or use of this software
apache-2.0       asf           licensed to the apache software foundation asf under one or more
apache-2.0       reproduction  terms and conditions for use reproduction and distribution
gpl-3.0          copyleft      is a free copyleft license for software and other kinds of works
agpl-3.0         cooperation   (is a free copyleft (\S+ ){9})?designed to ensure cooperation with
lgpl-2.1         designated    applies to some specially designated software packages typically
gfdl             invariant     with no invariant sections( with)? no front cover texts
mpl-2.0          mpl           if a copy of the mpl was not distributed with this file
epl              eclipse       the accompanying program is provided under the terms of this eclipse
zlib             misrepresented  the origin of this software must not be misrepresented
unlicense        unencumbered  free and unencumbered software released into the public domain
cc0-1.0          waived        has waived all copyright and related or neighbou?ring rights
cc0-1.0          affirmer      affirmer hereby overtly fully permanently irrevocably
artistic         semblance     maintains some semblance of artistic control over the development
beerware         beer          you think this stuff is worth it you can buy me a beer
blessing         blessing      in place of a legal notice here is a blessing
fsfap            royalty       are permitted in any medium without royalty provided the copyright
fsful            unlimited     gives unlimited permission to copy (and or )?distribute
openssl          openssl       software developed by the openssl project for use in the
php              php           this product includes php( software)? freely available from
python-2.0       psf           psf hereby grants licensee a non ?exclusive royalty free
unicode          unicode       a copy of the unicode data files and any associated documentation
ms-pl            governs       this license governs use of the accompanying software
ms-rl            reciprocal    reciprocal grants for any file you distribute that contains code
busl-1.1         grant         the licensor may make an additional use grant
commons-clause   sell          does not grant to you the right to sell the software
elastic-2.0      hosted        not provide the software to third parties as a hosted or managed
ogl-uk           sector        contains public sector information licensed under
gutenberg        ebook         this ebook is for the use of anyone anywhere
"""

# Licence names with a version.
_VERSION_RULES = r"""
apache-1.0       apache        apache (software )?licen[cs]e (version |v ?)?1 0
apache-1.1       apache        apache (software )?licen[cs]e (version |v ?)?1 1
apache-2.0       apache        apache (software )?licen[cs]e (version |v ?)?2( 0)?
apache-2.0       apache        apache v?2( 0)? licen[cs]ed?|(under|licen[cs]e) apache v?2( 0)?
gpl-1.0          general       gnu general public licen[cs]e (version |v ?)1( 0)?
gpl-2.0          general       gnu general public licen[cs]e (gpl )?(version |v ?)2( 0)?
gpl-3.0          general       gnu general public licen[cs]e (gpl )?(version |v ?)3( 0)?
gpl-2.0          foundation    gnu general public license (\S+ ){6}foundation (either )?version 2
gpl-3.0          foundation    gnu general public license (\S+ ){6}foundation (either )?version 3
gpl-2.0          gpl           gpl (version |v ?)?2( 0)?
gpl-3.0          gpl           gpl (version |v ?)?3( 0)?
gpl-2.0          gplv2         gplv2
gpl-3.0          gplv3         gplv3
lgpl-2.0         library       library general public licen[cs]e (version |v ?)2( 0)?
lgpl-2.1         lesser        lesser general public licen[cs]e (\S+ ){0,8}(version |v ?)2 1
lgpl-3.0         lesser        lesser general public licen[cs]e (\S+ ){0,8}(version |v ?)3( 0)?
lgpl-2.1         lgpl          lgpl (version |v ?)?2 1
lgpl-3.0         lgpl          lgpl (version |v ?)?3( 0)?
lgpl-2.1         lgplv2        lgplv2 1
lgpl-3.0         lgplv3        lgplv3
agpl-3.0         affero        affero (general public license|gpl) (\S+ ){0,8}(version |v ?)3( 0)?
agpl-3.0         agpl          agpl (version |v ?)?3( 0)?
agpl-3.0         agplv3        agplv3
gfdl-1.2         documentation  free documentation licen[cs]e (version |v ?)?1 2
gfdl-1.3         documentation  free documentation licen[cs]e (version |v ?)?1 3
mpl-1.1          mozilla       mozilla public licen[cs]e (version |v ?)?1 1
mpl-2.0          mozilla       mozilla public licen[cs]e (version |v ?)?2( 0)?
mpl-1.1          mpl           mpl v?1 1
mpl-2.0          mpl           mpl v?2 0
epl-1.0          eclipse       eclipse public licen[cs]e (version |v ?)?1( 0)?
epl-2.0          eclipse       eclipse public licen[cs]e (version |v ?)?2( 0)?
epl-1.0          epl           (licen[cs]e|identifier|under( the)?) epl v?1 0
epl-2.0          epl           (licen[cs]e|identifier|under( the)?) epl v?2 0
cddl-1.0         cddl          cddl (version |v ?)?1 0
cddl-1.1         cddl          cddl (version |v ?)?1 1
eupl-1.1         eupl          eupl (version |v ?)?1 1
eupl-1.2         eupl          eupl (version |v ?)?1 2
0bsd             bsd           (zero|0) clause bsd|bsd (zero|0) clause
0bsd             0bsd          0bsd
bsd-2-clause     bsd           (two|2) clause bsd|bsd (two|2) clause|simplified bsd licen[cs]e
bsd-3-clause     bsd           (three|3) clause bsd|bsd (three|3) clause
bsd-3-clause     bsd           (new|revised|modified) bsd licen[cs]e
bsd-4-clause     bsd           (four|4) clause bsd|bsd (four|4) clause|original bsd licen[cs]e
mit-0            attribution   mit no attribution
artistic-1.0     artistic      artistic (licen[cs]e )?(version |v ?)?1 0
artistic-2.0     artistic      artistic (licen[cs]e )?(version |v ?)?2 0
afl-2.1          academic      academic free licen[cs]e (afl )?(version |v ?)?2 1
afl-3.0          academic      academic free licen[cs]e (afl )?(version |v ?)?3 0
osl-3.0          osl           osl (version |v ?)?3 0
ofl-1.1          font          open font licen[cs]e (version |v ?)?1 1
ofl-1.1          ofl           ofl v?1 1
lppl-1.3c        lppl          lppl (version |v ?)?1 3c
ecl-2.0          educational   educational community licen[cs]e (version |v ?)?2 0
apsl-2.0         apple         apple public source licen[cs]e (version |v ?)?2 0
zpl-2.1          zope          zope public licen[cs]e (zpl )?(version |v ?)?2 1
php-3.01         php           php licen[cs]e (version |v ?)?3 01|3 01 of the php license
cecill-2.1       cecill        cecill (version |v ?)?2 1
cecill-b         cecill        cecill b
cecill-c         cecill        cecill c
mulanpsl-2.0     mulan         mulan (psl|permissive software license) (version |v ?)2
busl-1.1         business      business source licen[cs]e (version |v ?)?1 1
elastic-2.0      elastic       elastic licen[cs]e (version |v ?)?2( 0)?
cdla-permissive  cdla          cdla permissive [12] 0
cdla-sharing     cdla          cdla sharing 1 0
cc0-1.0          cc0           cc0( 1 0)?
cc-by-2.0        cc            cc by 2 0
cc-by-2.5        cc            cc by 2 5
cc-by-3.0        cc            cc by 3 0
cc-by-4.0        cc            cc by 4 0
cc-by-sa-2.0     cc            cc by sa 2 0
cc-by-sa-2.5     cc            cc by sa 2 5
cc-by-sa-3.0     cc            cc by sa 3 0
cc-by-sa-4.0     cc            cc by sa 4 0
cc-by-nd-3.0     cc            cc by nd 3 0
cc-by-nd-4.0     cc            cc by nd 4 0
cc-by-nc-2.0     cc            cc by nc 2 0
cc-by-nc-3.0     cc            cc by nc 3 0
cc-by-nc-4.0     cc            cc by nc 4 0
cc-by-nc-sa-3.0  cc            cc by nc sa 3 0
cc-by-nc-sa-4.0  cc            cc by nc sa 4 0
cc-by-nc-nd-3.0  cc            cc by nc nd 3 0
cc-by-nc-nd-4.0  cc            cc by nc nd 4 0
cc-by-3.0        attribution   commons attribution 3 0|attribution 3 0 unported
cc-by-4.0        attribution   commons attribution 4 0|attribution 4 0 international
cc-by-sa-3.0     attribution   attribution share ?alike (licen[cs]e )?3 0
cc-by-sa-4.0     attribution   attribution share ?alike (licen[cs]e )?4 0
cc-by-nd-4.0     attribution   attribution no ?derivatives 4 0
cc-by-nc-4.0     attribution   attribution non ?commercial 4 0
cc-by-nc-sa-4.0  attribution   attribution non ?commercial share ?alike 4 0
cc-by-nc-nd-4.0  attribution   attribution non ?commercial no ?derivatives 4 0
"""

_BASE_NAME_RULES = r"""
gpl              gnu           gnu general public license
apache           apache        apache license
cc-by            cc            cc by
mit              license       mit license
"""

# Licence names without a version.
_NAME_RULES = r"""
gpl              gnu           gnu (gpl|public licen[cs]e|general public licence)
gpl              gpl           (under|terms of) the gpl|gpl licen[cs]ed?
gpl              publique      licence publique générale( gnu)?
gpl              pública       licencia pública general( de)? gnu
lgpl             general       (gnu )?(lesser|library) general public licen[cs]e
lgpl             lgpl          (gnu )?lgpl
agpl             affero        (gnu )?affero (general public licen[cs]e|gpl)
agpl             agpl          (gnu )?agpl
gfdl             documentation  gnu free documentation licen[cs]e
gfdl             gfdl          gfdl
apache           apache        apache (licence|lizenz|software licen[cs]e)|licenc(e|ia) apache
mit              licence       mit licence|licence mit
mit              licensed      mit licensed|licensed under (the )?mit
mit              licencia      licencia mit
mit              expat         expat licen[cs]e
x11              x11           x11 licen[cs]e
bsd              bsd           bsd (style )?(licen[cs]ed?|lizenz)|licenc(e|ia) bsd
isc              isc           isc licen[cs]ed?
zlib             zlib          zlib (libpng )?licen[cs]e
mpl              mozilla       mozilla public licen[cs]e
epl              eclipse       eclipse public licen[cs]e
bsd-3-clause     eclipse       eclipse distribution licen[cs]e
cddl             development   common development and distribution licen[cs]e
cpl-1.0          common        common public licen[cs]e
cpal-1.0         attribution   common public attribution licen[cs]e
ipl-1.0          ibm           ibm public licen[cs]e
eupl             european      european union public licen[cs]e
bsl-1.0          boost         boost software licen[cs]e
artistic         artistic      (perl|clarified|terms of the) artistic licen[cs]e
afl              academic      academic free licen[cs]e
osl              software      open software licen[cs]e
ofl              font          (sil )?open font licen[cs]e
lppl             latex         latex project public licen[cs]e
ms-pl            microsoft     microsoft (public|permissive) licen[cs]e
ms-rl            microsoft     microsoft reciprocal licen[cs]e
ncsa             ncsa          ncsa open source licen[cs]e
python-2.0       python        python software foundation licen[cs]e
postgresql       postgresql    postgresql licen[cs]e
openssl          openssl       openssl licen[cs]e
ruby             ruby          ruby (s )?licen[cs]e
vim              vim           vim licen[cs]e
w3c              w3c           w3c software (and document )?(notice and )?licen[cs]e
upl-1.0          permissive    universal permissive licen[cs]e
qpl-1.0          q             q public licen[cs]e
npl              netscape      netscape public licen[cs]e
sleepycat        sleepycat     sleepycat (public )?licen[cs]e
blueoak-1.0.0    oak           blue oak model licen[cs]e
cecill           cecill        cecill
wtfpl            wtfpl         wtfpl
unlicense        unlicense     (the|identifier) unlicense
beerware         ware          beer ware licen[cs]e
sspl-1.0         server        server side public licen[cs]e
commons-clause   commons       commons clause( license)? (condition|restriction)
polyform         polyform      polyform (noncommercial|shield|strict|perimeter|small business)
hippocratic      hippocratic   hippocratic licen[cs]e
openrail         rail          (creativeml|bigscience|bigcode) open rail
openrail         openrail      openrail
odbl-1.0         database      open database licen[cs]e
odbl-1.0         odbl          odbl
odc-by-1.0       commons       open data commons attribution licen[cs]e
pddl-1.0         dedication    public domain dedication and licen[cs]e
cdla             community     community data licen[cs]e agreement
ogl-uk           government    open government licence
ogl-canada       canada        open government licence canada
etalab           ouverte       licence ouverte
dl-de            datenlizenz   datenlizenz deutschland
fal              art           free art licen[cs]e|licence art libre
opl-1.0          publication   open publication licen[cs]e
cc0-1.0          zero          (creative commons|cc) zero
cc-by-sa         cc            cc by sa
cc-by-nd         cc            cc by nd
cc-by-nc         cc            cc by nc
cc-by-nc-sa      cc            cc by nc sa
cc-by-nc-nd      cc            cc by nc nd
cc-by            attribution   creative commons attribution
cc-by-sa         attribution   (creative commons )?attribution share ?alike
cc-by-nd         attribution   (creative commons )?attribution no ?deriv(s|atives?)
cc-by-nc         attribution   (creative commons )?attribution non ?commercial
cc-by-nc-sa      attribution   (creative commons )?attribution non ?commercial share ?alike
cc-by-nc-nd      attribution   (creative commons )?attribution non ?commercial no ?deriv(s|atives?)
cc-by            namensnennung  commons namensnennung
cc-by-sa         namensnennung  (commons )?namensnennung weitergabe unter gleichen bedingungen
cc-by-nc         namensnennung  (commons )?namensnennung (nicht ?kommerziell|keine kommerzielle)
cc-by-sa         partage       (creative commons )?attribution partage dans les mêmes conditions
cc-by-nc         commerciale   (creative commons )?attribution pas d utilisation commerciale
cc-by-sa         compartirigual  (atribución|reconocimiento) compartirigual
cc-by-nc         nocomercial   (atribución|reconocimiento) nocomercial
"""

# Rights statements that do not name a licence.
_STATEMENT_RULES = r"""
cc               creative      creative commons (licen[cs]ed?|lizenz)|licenc(e|ia) creative commons
mit              license       license mit
rights-reserved  reserved      all rights (are )?reserved
rights-reserved  vorbehalten   alle rechte vorbehalten
rights-reserved  droits        tous (les )?droits r[ée]serv[ée]s
rights-reserved  reservados    todos (los derechos|os direitos) reservados
rights-reserved  riservati     tutti i diritti (sono )?riservati
rights-reserved  voorbehouden  alle rechten voorbehouden
no-copying       reproduced    no part of this \S+ may be reproduced
no-copying       redistributed  may not be (\S+ ){0,4}redistributed
no-copying       prohibited    unauthori[sz]ed (copying|reproduction) (\S+ ){0,10}prohibited
no-copying       interdite     reproduction (\S+ ){0,4}interdite
no-copying       nachdruck     nachdruck (\S+ ){0,4}(verboten|nur mit genehmigung)
no-copying       prohibida     prohibida (la|su) reproducción
proprietary      proprietary   proprietary and confidential|confidential and proprietary
proprietary      agreement     end user licen[cs]e agreement
non-commercial   commercial    non commercial (use|purposes) only|not for commercial use
non-commercial   noncommercial  noncommercial (use|purposes) only
non-commercial   personal      for (your )?personal use only
research-only    research      for (academic |non commercial )?research (use|purposes) only
no-ai-training   train         not be used to train (\S+ ){0,2}(ai|artificial|machine|language)
no-ai-training   training      not be used for (ai|machine learning|model) training
no-ai-training   mining        rights (\S+ ){0,4}text and data mining (\S+ ){0,8}reserved
crown-copyright  crown         crown copyright
public-domain    domain        (released|placed|dedicated) (in|into|to) the public domain
public-domain    domain        (work|file|code|text|image|software) is in the public domain
public-domain    gemeinfrei    ist gemeinfrei
public-domain    government    a work of the (united states|u s|us)( federal)? government
"""

RULES = (
    *parse_rules(_IDENTIFIER_RULES, priority=100),
    *parse_rules(_LICENSE_TEXT_RULES, priority=95),
    *parse_rules(_VERSION_RULES, priority=90),
    *parse_rules(_BASE_NAME_RULES, priority=70, base=True),
    *parse_rules(_NAME_RULES, priority=70),
    *parse_rules(_STATEMENT_RULES, priority=50),
)
