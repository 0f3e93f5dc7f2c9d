"""Signatures for detecting licenses and rights statements, in priority order.

Each pattern is a regular expression over lowercase, single-spaced words with punctuation removed, so "GPL-2.0+" is
matched as ``gpl 2 0``. Uppercase words are prefilter keywords: a signature is only evaluated on texts that contain all
of them. ``_`` matches any single word, ``#`` matches an optional version prefix, and "license" also matches "licence".
"""

from __future__ import annotations

from typing import NamedTuple


class Signature(NamedTuple):
    label: str
    pattern: str
    confidence: float


# Excerpts from license texts and their required notices.
LICENSE_TEXT_PATTERNS = """
mit                 permission is HEREBY GRANTED free of charge to any person obtaining a copy of this software
bsl-1.0             permission is HEREBY GRANTED free of charge to any person or ORGANIZATION obtaining a copy
ofl                 permission is HEREBY GRANTED free of charge to any person obtaining a copy of the FONT software
unicode             permission is HEREBY GRANTED free of charge to any person obtaining a copy of the UNICODE data files
ncsa                to DEAL with the software without RESTRICTION
isc                 permission to use copy MODIFY and (or )?DISTRIBUTE this software for any purpose with or without FEE
hpnd                MODIFY and DISTRIBUTE this software and its documentation for any purpose and without FEE
postgresql          for any purpose without FEE and without a written AGREEMENT is HEREBY granted
bsd                 REDISTRIBUTION and use in source and BINARY forms with or without modification are permitted
bsd-3-clause        (neither the names? of|the names? of) (_ ){1,16}be used to ENDORSE or PROMOTE products derived
bsd-4-clause        all ADVERTISING materials MENTIONING features or use of this software must display
bsd-3-clause-clear  no express or IMPLIED licenses to any party s PATENT rights are granted by this license
zlib                the ORIGIN of this software must not be MISREPRESENTED
zlib                ALTERED source versions must be PLAINLY marked as such
apache-2.0          licensed to the APACHE software FOUNDATION asf under one or more contributor license agreements
apache-2.0          terms and conditions for use REPRODUCTION and DISTRIBUTION 1 DEFINITIONS
mpl-2.0             if a copy of the MPL was not DISTRIBUTED with this file
mpl-2.0             this source code form is INCOMPATIBLE with SECONDARY licenses
gpl-3.0             general public LICENSE is a free COPYLEFT license for software and other kinds of works
gpl-2.0             the licenses for most software are DESIGNED to take away your FREEDOM to share and change it
agpl-3.0            designed to ensure COOPERATION with the community in the case of NETWORK server software
gfdl                with no INVARIANT sections no front COVER texts
fsfap               COPYING and distribution of this file with or without modification are permitted in any MEDIUM
fsful               FOUNDATION gives UNLIMITED permission to copy (and or )?distribute
unlicense           this is free and UNENCUMBERED software released into the public domain
wtfpl               (you just )?do what the (_ ){1,2}you WANT to public LICENSE
beerware            you can BUY me a BEER in return
json                the software SHALL be used for good not EVIL
blessing            in place of a legal notice here is a BLESSING
artistic            MAINTAINS some SEMBLANCE of artistic control
cc0-1.0             has WAIVED all COPYRIGHT and related or neighbou?ring rights
ogl                 contains public SECTOR information LICENSED under the open government license
gutenberg           this EBOOK is for the use of anyone ANYWHERE
us-government       a work of the (united states|u s|us) (federal )?GOVERNMENT (_ ){0,6}not subject to COPYRIGHT
reserved            no part of this (_ ){1,3}may be REPRODUCED
reserved            may not be (_ ){0,4}REDISTRIBUTED without (_ ){0,4}(permission|consent)
reserved            may not be published BROADCAST REWRITTEN or redistributed
proprietary         unauthori[sz]ed COPYING of this (file|software) (via any medium )?is strictly PROHIBITED
proprietary         contains TRADE SECRETS (of|and)
"""

# URLs of license texts.
URL_PATTERNS = """
cc-by-nc-sa     CREATIVECOMMONS org licenses by nc sa
cc-by-nc-nd     CREATIVECOMMONS org licenses by (nc nd|nd nc)
cc-by-nc        CREATIVECOMMONS org licenses by nc
cc-by-sa        CREATIVECOMMONS org licenses by sa
cc-by-nd        CREATIVECOMMONS org licenses by nd
cc-by           CREATIVECOMMONS org licenses by
cc0-1.0         CREATIVECOMMONS org publicdomain zero
public-domain   CREATIVECOMMONS org (publicdomain mark|licenses publicdomain)
apache-2.0      APACHE org LICENSES license 2 0
agpl-3.0        GNU org LICENSES agpl( 3 0)?
lgpl-3.0        GNU org LICENSES lgpl( 3 0)?
lgpl-2.1        GNU org LICENSES (old licenses )?lgpl 2 1
gpl-3.0         GNU org LICENSES gpl( 3 0)?
gpl-2.0         GNU org LICENSES (old licenses )?gpl 2 0
gfdl            GNU org (licenses|copyleft) FDL
mit             OPENSOURCE org licenses? mit
bsd-2-clause    OPENSOURCE org licenses? bsd 2 clause
bsd-3-clause    OPENSOURCE org licenses? bsd 3 clause
isc             OPENSOURCE org licenses? isc
mpl-2.0         MOZILLA org (en us )?MPL 2 0
epl-1.0         ECLIPSE org legal EPL v10
epl-2.0         ECLIPSE org legal EPL (2 0|v20)
bsl-1.0         BOOST org LICENSE 1 0 txt
odbl-1.0        OPENDATACOMMONS org licenses odbl
odc-by-1.0      OPENDATACOMMONS org licenses by
pddl-1.0        OPENDATACOMMONS org licenses pddl
ofl             scripts SIL org OFL
unlicense       UNLICENSE org
ogl             NATIONALARCHIVES gov uk doc open government license
"""

# Names and short identifiers that specify an exact version or variant.
EXACT_NAME_PATTERNS = """
agpl-3.0            (gnu )?AFFERO (general public license|gpl) (_ ){0,9}?#3( 0)?
agpl-3.0            AGPL #3( 0)?
agpl-3.0            AGPLV3
lgpl-3.0            (gnu )?LESSER (general public license|gpl) (as published by (_ ){1,6})?#3( 0)?
lgpl-2.1            (gnu )?LESSER (general public license|gpl) (as published by (_ ){1,6})?#2 1
lgpl-2.0            (gnu )?LIBRARY general public LICENSE (as published by (_ ){1,6})?#2( 0)?
lgpl-3.0            LGPL #3( 0)?
lgpl-3.0            LGPLV3
lgpl-2.1            LGPL #2 1
lgpl-2.1            LGPLV2 1
lgpl-2.0            LGPL #2( 0)?
lgpl-2.0            LGPLV2
gpl-3.0             (gnu )?GENERAL PUBLIC LICENSE (gpl |as published by (_ ){1,6})?#3( 0)?
gpl-2.0             (gnu )?GENERAL PUBLIC LICENSE (gpl |as published by (_ ){1,6})?#2( 0)?
gpl-1.0             (gnu )?GENERAL PUBLIC LICENSE (gpl |as published by (_ ){1,6})?(version |v)1( 0)?
gpl-3.0             VERSION 3 of the GNU (general public license|gpl)
gpl-2.0             VERSION 2 of the GNU (general public license|gpl)
gpl-3.0             (gnu )?GPL #3( 0)?
gpl-3.0             (gnu )?GPLV3
gpl-2.0             (gnu )?GPL #2( 0)?
gpl-2.0             (gnu )?GPLV2
gfdl-1.3            (gnu )?free DOCUMENTATION LICENSE #1 3
gfdl-1.2            (gnu )?free DOCUMENTATION LICENSE #1 2
gfdl-1.3            GFDL #1 3
gfdl-1.2            GFDL #1 2
apache-2.0          APACHE (software |public )?LICENSE #2( 0)?
apache-2.0          APACHE #2( 0)? LICENSE
apache-2.0          (identifier|license|under( the)?) APACHE #2( 0)?
apache-1.1          APACHE (software )?LICENSE #1 1
mpl-2.0             MOZILLA public LICENSE #2( 0)?
mpl-1.1             MOZILLA public LICENSE #1 1
mpl-2.0             MPL #2 0
mpl-1.1             MPL #1 1
epl-2.0             ECLIPSE public LICENSE #2( 0)?
epl-1.0             ECLIPSE public LICENSE #1( 0)?
epl-2.0             (identifier|license|under( the)?) EPL #2 0
epl-1.0             (identifier|license|under( the)?) EPL #1 0
eupl-1.2            EUROPEAN union public LICENSE #1 2
eupl-1.2            EUPL #1 2
eupl-1.1            EUPL #1 1
cddl-1.1            CDDL #1 1
cddl-1.0            CDDL #1 0
artistic-2.0        ARTISTIC LICENSE #2( 0)?
artistic-2.0        IDENTIFIER ARTISTIC 2 0
artistic-1.0        ARTISTIC LICENSE #1 0
0bsd                0BSD
0bsd                BSD ZERO clause( license)?
0bsd                ZERO clause BSD( license)?
bsd-3-clause-clear  BSD 3 clause CLEAR( license)?
bsd-2-clause        BSD (2|two) clause( simplified)?( license)?
bsd-2-clause        ((2|two) clause|simplified) BSD( license)?
bsd-2-clause        FREEBSD LICENSE
bsd-3-clause        BSD (3|three) clause( new or revised)?( license)?
bsd-3-clause        ((3|three) clause|new|modified|revised) BSD( license)?
bsd-4-clause        BSD (4|four) clause( license)?
bsd-4-clause        ((4|four) clause|original) BSD LICENSE
mit-0               MIT no ATTRIBUTION( license)?
mit-0               LICENSE (identifier )?MIT 0
cc-by-nc-sa         CC by NC SA
cc-by-nc-nd         CC by NC ND
cc-by-nc            CC by NC
cc-by-sa            CC by SA
cc-by-nd            CC by ND
cc-by               CC BY [1-4]( [05])?
cc-by-nc-sa         (creative commons )?ATTRIBUTION non ?commercial share ?alike
cc-by-nc-nd         (creative commons )?ATTRIBUTION non ?commercial no ?deriv(s|atives|ative works)
cc-by-nc            (creative commons )?ATTRIBUTION non ?commercial
cc-by-sa            (creative commons )?ATTRIBUTION share ?alike
cc-by-nd            (creative commons )?ATTRIBUTION no ?deriv(s|atives|ative works)
cc-by-nc-sa         CREATIVE COMMONS by nc sa
cc-by-nc-nd         CREATIVE COMMONS by nc nd
cc-by-nc            CREATIVE COMMONS by nc
cc-by-sa            CREATIVE COMMONS by sa
cc-by-nd            CREATIVE COMMONS by nd
cc-by-nc-sa         (creative commons )?NAMENSNENNUNG nicht ?kommerziell weitergabe unter gleichen bedingungen
cc-by-nc-nd         (creative commons )?NAMENSNENNUNG nicht ?kommerziell keine ?bearbeitung(en)?
cc-by-nc            (creative commons )?NAMENSNENNUNG nicht ?kommerziell
cc-by-sa            (creative commons )?NAMENSNENNUNG weitergabe unter gleichen bedingungen
cc-by-nd            (creative commons )?NAMENSNENNUNG keine ?bearbeitung(en)?
cc-by-nc-sa         (creative commons )?ATTRIBUTION pas d( |’)utilisation commerciale partage dans les mêmes conditions
cc-by-nc-nd         (creative commons )?ATTRIBUTION pas d( |’)utilisation commerciale pas de modification
cc-by-nc            (creative commons )?ATTRIBUTION pas d( |’)utilisation commerciale
cc-by-sa            (creative commons )?ATTRIBUTION partage dans les mêmes conditions
cc-by-nd            (creative commons )?ATTRIBUTION pas de modification
cc-by-nc-sa         CREATIVE COMMONS (atribución|reconocimiento) no ?comercial compartir ?igual
cc-by-nc-nd         CREATIVE COMMONS (atribución|reconocimiento) no ?comercial sin ?(derivadas|obra ?derivada)
cc-by-nc            CREATIVE COMMONS (atribución|reconocimiento) no ?comercial
cc-by-sa            CREATIVE COMMONS (atribución|reconocimiento) compartir ?igual
cc-by-nd            CREATIVE COMMONS (atribución|reconocimiento) sin ?(derivadas|obra ?derivada)
cc-by               CREATIVE COMMONS (attribution|namensnennung|atribución|reconocimiento)
cc0-1.0             CC0( 1 0)?( universal)?( public domain dedication)?
cc0-1.0             CREATIVE COMMONS (zero|cc0)
cc0-1.0             CC ZERO
odbl-1.0            (odc |open data commons )?open DATABASE LICENSE
odbl-1.0            ODBL
odc-by-1.0          open data COMMONS ATTRIBUTION license
odc-by-1.0          ODC BY
pddl-1.0            public DOMAIN DEDICATION and license
cdla-permissive     (community )?data LICENSE AGREEMENT PERMISSIVE
cdla-permissive     CDLA permissive
cdla-sharing        (community )?data LICENSE AGREEMENT SHARING
cdla-sharing        CDLA sharing
ofl-1.1             (sil )?open FONT LICENSE #1 1
ofl-1.1             OFL #1 1
ogl-3.0             open GOVERNMENT LICENSE #3( 0)?
dl-de-by-2.0        DATENLIZENZ deutschland namensnennung
dl-de-zero-2.0      DATENLIZENZ deutschland zero
etalab              LICENSE OUVERTE( etalab)?
bsl-1.0             BOOST software LICENSE
bsl-1.0             IDENTIFIER BSL 1 0
busl-1.1            BUSINESS source LICENSE
busl-1.1            BUSL 1 1
sspl-1.0            SERVER side public LICENSE
sspl-1.0            SSPL #1( 0)?
elastic-2.0         ELASTIC LICENSE #2( 0)?
polyform-nc         POLYFORM non ?commercial
openrail            OPENRAIL( m)?
cecill-b            CECILL b
cecill-c            CECILL c
mulan-psl-2.0       MULAN (psl|permissive software license) #2
"""

# Unversioned names of licenses and license families.
NAME_PATTERNS = """
agpl            (gnu )?AFFERO (general public license|gpl)
agpl            (gnu )?AGPL
lgpl            (gnu )?(lesser|library) GENERAL PUBLIC LICENSE
lgpl            (gnu )?LESSER GPL
lgpl            (gnu )?LGPL
gpl             (gnu )?GENERAL PUBLIC LICENSE
gpl             GNU (public license|gpl)
gpl             (under|terms of) (the )?GPL
gpl             GPL licensed?
gpl             LICENSE PUBLIQUE générale( gnu)?
gpl             LICENSIA pública GENERAL( de)?( gnu)?
gfdl            (gnu )?free DOCUMENTATION LICENSE
gfdl            GFDL
apache          APACHE (software |public )?LICENSE
mit             MIT (style |x11 |expat )?LICENSE
mit             MIT LICENSED
mit             LICENSE (identifier )?MIT
mit             (licensed|released|distributed|available) UNDER (the )?MIT( license)?
mit             MIT LIZENZ (lizenziert|veröffentlicht)
mit             EXPAT LICENSE
x11             X11 LICENSE
bsd             BSD (style |like )?licensed?
isc             ISC LICENSE
isc             LICENSE (identifier )?ISC
zlib            ZLIB (libpng )?LICENSE
zlib            LICENSE (identifier )?ZLIB
mpl             MOZILLA public LICENSE
epl             ECLIPSE public LICENSE
edl             ECLIPSE distribution LICENSE
cpl             COMMON public LICENSE
cddl            COMMON DEVELOPMENT and distribution LICENSE
eupl            EUROPEAN union public LICENSE
cecill          CECILL( free software)? license
ms-pl           MICROSOFT public LICENSE
ms-rl           MICROSOFT RECIPROCAL license
psf             PYTHON software FOUNDATION LICENSE
php             PHP LICENSE
ruby            RUBY LICENSE
artistic        (perl|clarified) ARTISTIC LICENSE
artistic        same terms as PERL (5 )?ITSELF
postgresql      POSTGRESQL LICENSE
openssl         OPENSSL LICENSE
ncsa            NCSA (open source )?LICENSE
afl             ACADEMIC free LICENSE
osl             OPEN SOFTWARE LICENSE
ecl             EDUCATIONAL community LICENSE
upl             UNIVERSAL PERMISSIVE license
lppl            LATEX project public LICENSE
zpl             ZOPE public license
apsl            APPLE public source LICENSE
w3c             W3C (software|document) (and document |notice and )?LICENSE
unicode         UNICODE (data files and software )?LICENSE
ofl             (sil )?open FONT LICENSE
ogl             open GOVERNMENT LICENSE
cern-ohl        CERN (open hardware license|ohl)
free-art        free ART LICENSE
free-art        LICENSE art LIBRE
unlicense       (the|identifier) UNLICENSE
wtfpl           WTFPL
beerware        BEERWARE
commons-clause  COMMONS CLAUSE
"""

# Rights statements that do not name a specific license.
STATEMENT_PATTERNS = """
reserved          all RIGHTS RESERVED
reserved          alle RECHTE VORBEHALTEN
reserved          tous DROITS r[éÉe]serv[éÉe]s
reserved          todos los DERECHOS RESERVADOS
reserved          todos os DIREITOS RESERVADOS
reserved          tutti i DIRITTI (sono )?RISERVATI
reserved          alle RECHTEN VOORBEHOUDEN
reserved          wszelkie PRAWA zastrzeżone
some-reserved     some RIGHTS RESERVED
public-domain     no RIGHTS RESERVED
public-domain     (released|placed|dedicated|put) (in|into|to) the PUBLIC DOMAIN
public-domain     this (_ ){1,2}is in the PUBLIC DOMAIN
public-domain     PUBLIC DOMAIN (mark|dedication)
public-domain     no known COPYRIGHT RESTRICTIONS
public-domain     (ist|sind) GEMEINFREI
creative-commons  CREATIVE COMMONS (licensed?|lizenz)
creative-commons  (license|licensia) CREATIVE COMMONS
proprietary       PROPRIETARY (and )?CONFIDENTIAL
proprietary       CONFIDENTIAL (and )?PROPRIETARY
proprietary       end USER LICENSE AGREEMENT
non-commercial    for (personal |educational )?(and |or )?non COMMERCIAL (use|purposes) ONLY
non-commercial    for (personal |educational )?(and |or )?NONCOMMERCIAL (use|purposes) only
non-commercial    not for COMMERCIAL USE
no-mining         text and data MINING (_ ){0,8}(are |is )?(reserved|prohibited)
no-mining         (may|must|shall) not be USED (_ ){0,4}TRAINING (_ ){0,2}(machine learning|language models)
copyright         COPYRIGHT (c |© ?)?(19|20)[0-9]{2}
copyright         CROWN COPYRIGHT
"""

SIGNATURES = tuple(
    Signature(*line.split(maxsplit=1), confidence)
    for table, confidence in (
        (LICENSE_TEXT_PATTERNS, 1.0),
        (URL_PATTERNS, 0.95),
        (EXACT_NAME_PATTERNS, 0.9),
        (NAME_PATTERNS, 0.75),
        (STATEMENT_PATTERNS, 0.6),
    )
    for line in table.strip().splitlines()
)
