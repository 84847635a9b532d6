"""Signatures of software, content and data licenses.

A line is `label | gate | pattern`. Patterns are regular expressions over
normalised text: lower case, words of letters and digits with one space between
them ("version 2.0" reads "version 2 0"). They begin and end at word ends. The
gate is a string that every match contains; a pattern is only tried on texts that
have it. Of two signatures for the same place, the one in the earlier block wins,
then the longer match, then the earlier line.
"""

NOTICES = r"""
gpl-3.0-or-later | general public license | gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version
gpl-2.0-or-later | general public license | gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version
gpl-2.0-only | general public license | gnu general public license version 2 as published by the free software foundation
gpl-3.0-only | general public license | gnu general public license version 3 as published by the free software foundation
lgpl-2.1-or-later | lesser general public license | gnu lesser general public license as published by the free software foundation either version 2 1 of the license or at your option any later version
lgpl-3.0-or-later | lesser general public license | gnu lesser general public license as published by the free software foundation either version 3 of the license or at your option any later version
lgpl-2.0-or-later | library general public license | gnu library general public license as published by the free software foundation either version 2 of the license or at your option any later version
agpl-3.0-or-later | affero general public license | gnu affero general public license as published by the free software foundation either version 3 of the license or at your option any later version
gfdl-1.3-or-later | free documentation license | gnu free documentation license version 1 3 or any later version
gfdl-1.2-or-later | free documentation license | gnu free documentation license version 1 2 or any later version
apache-2.0 | apache license | licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license
apache-2.0 | org licenses license 2 0 | (?:https? )?(?:www )?apache org licenses license 2 0(?: txt| html)?
mit | permission is hereby granted | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
mit-0 | permission is hereby granted | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so the software is provided
isc | permission to use copy modify | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies
0bsd | permission to use copy modify | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software is provided
hpnd | permission to use copy modify | permission to use copy modify and distribute this software and its documentation for any purpose and without fee is hereby granted
bsd-2-clause | redistribution and use in source | redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met
bsd-3-clause | to endorse or promote products | neither the name of (?:\S+ ){1,12}nor the names of its contributors may be used to endorse or promote products derived from this software
bsd-4-clause | all advertising materials | all advertising materials mentioning features or use of this software must display the following acknowledge?ment
mpl-2.0 | mozilla public license | this source code form is subject to the terms of the mozilla public license v(?:ersion)? ?2 0
mpl-1.1 | mozilla public license | subject to the mozilla public license version 1 1 the license you may not use this file except in compliance
epl-2.0 | eclipse public license | made available under the terms of the eclipse public license (?:v ?)?2 0
epl-1.0 | eclipse public license | made available under the terms of the eclipse public license v ?1 0
zlib | this software is provided as is | this software is provided as is without any express or implied warranty in no event will the authors be held liable for any damages arising from the use of this software
bsl-1.0 | boost software license | distributed under the boost software license version 1 0
bsl-1.0 | permission is hereby granted | permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license
unlicense | released into the public domain | this is free and unencumbered software released into the public domain
unlicense | unlicense org | (?:https? )?(?:www )?unlicense org
wtfpl | do what the fuck you want | do what the fuck you want to public license
cc0-1.0 | waived all copyright | has waived all copyright and related or neighboring rights
cc0-1.0 | publicdomain zero 1 0 | (?:https? )?(?:www )?creativecommons org publicdomain zero 1 0
cc-pdm-1.0 | publicdomain mark 1 0 | (?:https? )?(?:www )?creativecommons org publicdomain mark 1 0
cc-by-4.0 | org licenses by 4 0 | (?:https? )?(?:www )?creativecommons org licenses by 4 0
cc-by-3.0 | org licenses by 3 0 | (?:https? )?(?:www )?creativecommons org licenses by 3 0
cc-by-2.5 | org licenses by 2 5 | (?:https? )?(?:www )?creativecommons org licenses by 2 5
cc-by-2.0 | org licenses by 2 0 | (?:https? )?(?:www )?creativecommons org licenses by 2 0
cc-by-sa-4.0 | org licenses by sa 4 0 | (?:https? )?(?:www )?creativecommons org licenses by sa 4 0
cc-by-sa-3.0 | org licenses by sa 3 0 | (?:https? )?(?:www )?creativecommons org licenses by sa 3 0
cc-by-sa-2.5 | org licenses by sa 2 5 | (?:https? )?(?:www )?creativecommons org licenses by sa 2 5
cc-by-nc-4.0 | org licenses by nc 4 0 | (?:https? )?(?:www )?creativecommons org licenses by nc 4 0
cc-by-nc-3.0 | org licenses by nc 3 0 | (?:https? )?(?:www )?creativecommons org licenses by nc 3 0
cc-by-nd-4.0 | org licenses by nd 4 0 | (?:https? )?(?:www )?creativecommons org licenses by nd 4 0
cc-by-nc-sa-4.0 | org licenses by nc sa 4 0 | (?:https? )?(?:www )?creativecommons org licenses by nc sa 4 0
cc-by-nc-sa-3.0 | org licenses by nc sa 3 0 | (?:https? )?(?:www )?creativecommons org licenses by nc sa 3 0
cc-by-nc-nd-4.0 | org licenses by nc nd 4 0 | (?:https? )?(?:www )?creativecommons org licenses by nc nd 4 0
cc-by-nc-nd-3.0 | org licenses by nc nd 3 0 | (?:https? )?(?:www )?creativecommons org licenses by nc nd 3 0
gpl-3.0 | org licenses gpl 3 0 | (?:https? )?(?:www )?gnu org licenses gpl 3 0(?: html| txt)?
gpl-2.0 | org licenses old licenses gpl 2 0 | (?:https? )?(?:www )?gnu org licenses old licenses gpl 2 0(?: html| txt)?
lgpl-3.0 | org licenses lgpl 3 0 | (?:https? )?(?:www )?gnu org licenses lgpl 3 0(?: html| txt)?
agpl-3.0 | org licenses agpl 3 0 | (?:https? )?(?:www )?gnu org licenses agpl 3 0(?: html| txt)?
mpl-2.0 | org mpl 2 0 | (?:https? )?(?:www )?mozilla org mpl 2 0
mit | org licenses mit | (?:https? )?(?:www )?opensource org licenses mit
bsd-3-clause | org licenses bsd 3 clause | (?:https? )?(?:www )?opensource org licenses bsd 3 clause
bsd-2-clause | org licenses bsd 2 clause | (?:https? )?(?:www )?opensource org licenses bsd 2 clause
isc | org licenses isc | (?:https? )?(?:www )?opensource org licenses isc
ofl-1.1 | open font license | this font software is licensed under the sil open font license version 1 1
artistic-2.0 | artistic license | under the terms of the artistic license (?:version )?2 0
odbl-1.0 | org licenses odbl 1 0 | (?:https? )?(?:www )?opendatacommons org licenses odbl 1 0
odc-by-1.0 | org licenses by 1 0 | (?:https? )?(?:www )?opendatacommons org licenses by 1 0
pddl-1.0 | org licenses pddl 1 0 | (?:https? )?(?:www )?opendatacommons org licenses pddl 1 0
ogl-uk-3.0 | open government licence | contains public sector information licensed under the open government licence v3 0
python-2.0 | python software foundation | this license agreement is between the python software foundation psf and the individual or organization
gpl-linking-exception | special exception | as a special exception (?:\S+ ){1,25}link(?:ing)? (?:\S+ ){1,25}executable
"""

VERSIONED_NAMES = r"""
agpl-3.0-or-later | gpl | a ?gpl ?v?3(?: 0)? or later|agpl ?v?3(?: 0)? ?plus
agpl-3.0 | affero | (?:gnu )?affero general public license v(?:ersion)? ?3(?: 0)?
agpl-3.0 | affero | (?:gnu )?affero gpl v(?:ersion)? ?3(?: 0)?
agpl-3.0 | agpl | (?:gnu )?agpl ?v?(?:ersion )?3(?: 0)?(?: only)?
agpl-1.0 | affero | affero general public license v(?:ersion)? ?1(?: 0)?
lgpl-3.0-or-later | lgpl | (?:gnu )?lgpl ?v?(?:ersion )?3(?: 0)? or later
lgpl-2.1-or-later | lgpl | (?:gnu )?lgpl ?v?(?:ersion )?2 1 or later
lgpl-3.0 | lesser general public | (?:gnu )?lesser general public licen[cs]e v(?:ersion)? ?3(?: 0)?
lgpl-2.1 | lesser general public | (?:gnu )?lesser general public licen[cs]e v(?:ersion)? ?2 1
lgpl-2.0 | library general public | (?:gnu )?library general public licen[cs]e v(?:ersion)? ?2(?: 0)?
lgpl-3.0 | lgpl | (?:gnu )?lgpl ?v?(?:ersion )?3(?: 0)?(?: only)?
lgpl-2.1 | lgpl | (?:gnu )?lgpl ?v?(?:ersion )?2 1(?: only)?
gpl-3.0-or-later | gpl | (?:gnu )?gpl ?v?(?:ersion )?3(?: 0)? or later
gpl-2.0-or-later | gpl | (?:gnu )?gpl ?v?(?:ersion )?2(?: 0)? or later
gpl-3.0-or-later | general public license | (?:gnu )?general public license v(?:ersion)? ?3(?: 0)? or(?: any)? later(?: version)?
gpl-2.0-or-later | general public license | (?:gnu )?general public license v(?:ersion)? ?2(?: 0)? or(?: any)? later(?: version)?
gpl-3.0 | general public licen | (?:gnu )?general public licen[cs]e v(?:ersion)? ?3(?: 0)?
gpl-2.0 | general public licen | (?:gnu )?general public licen[cs]e v(?:ersion)? ?2(?: 0)?
gpl-1.0 | general public licen | (?:gnu )?general public licen[cs]e v(?:ersion)? ?1(?: 0)?
gpl-3.0 | gpl | (?:gnu )?gpl ?v?(?:ersion )?3(?: 0)?(?: only)?
gpl-2.0 | gpl | (?:gnu )?gpl ?v?(?:ersion )?2(?: 0)?(?: only)?
gfdl-1.3 | free documentation | (?:gnu )?free documentation licen[cs]e v(?:ersion)? ?1 3
gfdl-1.2 | free documentation | (?:gnu )?free documentation licen[cs]e v(?:ersion)? ?1 2
gfdl-1.1 | free documentation | (?:gnu )?free documentation licen[cs]e v(?:ersion)? ?1 1
gfdl-1.3 | gfdl | (?:gnu )?gfdl ?v?(?:ersion )?1 3
apache-2.0 | apache | apache(?: software)? licen[cs]e(?: v| version)? ?2(?: 0)?
apache-2.0 | apache | apache v?2(?: 0)? licen[cs]ed?
apache-2.0 | apache 2 0 | licen[cs]e(?:d under| identifier)?(?: the)? apache 2 0
apache-1.1 | apache | apache(?: software)? licen[cs]e(?: v| version)? ?1 1
apache-1.0 | apache | apache(?: software)? licen[cs]e(?: v| version)? ?1 0
mpl-2.0 | mozilla public | mozilla public licen[cs]e(?: v| version)? ?2(?: 0)?
mpl-1.1 | mozilla public | mozilla public licen[cs]e(?: v| version)? ?1 1
mpl-1.0 | mozilla public | mozilla public licen[cs]e(?: v| version)? ?1 0
mpl-2.0 | mpl | mpl ?v?(?:ersion )?2 0
epl-2.0 | eclipse public | eclipse public licen[cs]e(?: v| version)? ?2(?: 0)?
epl-1.0 | eclipse public | eclipse public licen[cs]e(?: v| version)? ?1(?: 0)?
epl-2.0 | epl | epl ?v?2 0
edl-1.0 | eclipse distribution | eclipse distribution licen[cs]e(?: v| version)? ?1(?: 0)?
eupl-1.2 | european union public | european union public licen[cs]e(?: v| version)? ?1 2
eupl-1.1 | european union public | european union public licen[cs]e(?: v| version)? ?1 1
eupl-1.2 | eupl | eupl ?v?1 2
cddl-1.1 | common development and distribution | common development and distribution licen[cs]e(?: cddl)?(?: v| version)? ?1 1
cddl-1.0 | common development and distribution | common development and distribution licen[cs]e(?: cddl)?(?: v| version)? ?1 0
cddl-1.0 | cddl | cddl ?v?1 0
cpl-1.0 | common public licen | common public licen[cs]e(?: v| version)? ?1 0
ipl-1.0 | ibm public | ibm public licen[cs]e(?: v| version)? ?1 0
osl-3.0 | open software licen | open software licen[cs]e(?: v| version)? ?3 0
afl-3.0 | academic free | academic free licen[cs]e(?: v| version)? ?3 0
afl-2.1 | academic free | academic free licen[cs]e(?: v| version)? ?2 1
artistic-2.0 | artistic licen | artistic licen[cs]e(?: v| version)? ?2(?: 0)?
artistic-1.0 | artistic licen | artistic licen[cs]e(?: v| version)? ?1(?: 0)?
bsl-1.0 | boost software | boost software licen[cs]e(?: v| version)? ?1(?: 0)?
busl-1.1 | business source | business source licen[cs]e(?: v| version)? ?1 1
sspl-1.0 | server side public | server side public licen[cs]e(?: v| version)? ?1
elastic-2.0 | elastic licen | elastic licen[cs]e(?: v| version)? ?2(?: 0)?
ofl-1.1 | open font | (?:sil )?open font licen[cs]e(?: ofl)?(?: v| version)? ?1 1
ofl-1.0 | open font | (?:sil )?open font licen[cs]e(?: ofl)?(?: v| version)? ?1 0
ms-pl | microsoft public | microsoft public licen[cs]e(?: ms pl)?
ms-rl | microsoft reciprocal | microsoft reciprocal licen[cs]e(?: ms rl)?
zpl-2.1 | zope public | zope public licen[cs]e(?: zpl)?(?: v| version)? ?2 1
php-3.01 | php licen | php licen[cs]e(?: v| version)? ?3 01
python-2.0 | python software foundation | python software foundation licen[cs]e(?: v| version)? ?2(?: 0)?
python-2.0 | psf licen | psf licen[cs]e(?: v| version)? ?2(?: 0)?
w3c | w3c software | w3c software (?:and document )?(?:notice and )?licen[cs]e
lppl-1.3c | latex project public | latex project public licen[cs]e(?: v| version)? ?1 3c?
cecill-2.1 | cecill | cecill(?: free software licen[cs]e(?: agreement)?)?(?: v| version)? ?2 1
cecill-b | cecill b | cecill b(?: free software licen[cs]e)?
cecill-c | cecill c | cecill c(?: free software licen[cs]e)?
mulan-psl-2.0 | mulan | mulan (?:psl|permissive software licen[cs]e) ?v?(?:ersion )?2
bsd-2-clause | 2 clause | (?:simplified )?bsd 2 clause(?: licen[cs]e)?|2 clause bsd(?: licen[cs]e)?
bsd-3-clause | 3 clause | (?:new )?bsd 3 clause(?: licen[cs]e)?|3 clause bsd(?: licen[cs]e)?
bsd-4-clause | 4 clause | (?:original )?bsd 4 clause(?: licen[cs]e)?|4 clause bsd(?: licen[cs]e)?
bsd-2-clause | simplified bsd | simplified bsd licen[cs]e
bsd-3-clause | bsd licen | (?:new|modified|revised) bsd licen[cs]e
0bsd | bsd | 0bsd|zero clause bsd(?: licen[cs]e)?
mit-0 | no attribution | mit no attribution(?: licen[cs]e)?
cc-by-nc-nd-4.0 | cc by nc nd | cc by nc nd(?: licen[cs]e)?(?: v| version)? ?4 0
cc-by-nc-nd-3.0 | cc by nc nd | cc by nc nd(?: licen[cs]e)?(?: v| version)? ?3 0
cc-by-nc-sa-4.0 | cc by nc sa | cc by nc sa(?: licen[cs]e)?(?: v| version)? ?4 0
cc-by-nc-sa-3.0 | cc by nc sa | cc by nc sa(?: licen[cs]e)?(?: v| version)? ?3 0
cc-by-nc-4.0 | cc by nc | cc by nc(?: licen[cs]e)?(?: v| version)? ?4 0
cc-by-nc-3.0 | cc by nc | cc by nc(?: licen[cs]e)?(?: v| version)? ?3 0
cc-by-nd-4.0 | cc by nd | cc by nd(?: licen[cs]e)?(?: v| version)? ?4 0
cc-by-nd-3.0 | cc by nd | cc by nd(?: licen[cs]e)?(?: v| version)? ?3 0
cc-by-sa-4.0 | cc by sa | cc by sa(?: licen[cs]e)?(?: v| version)? ?4 0
cc-by-sa-3.0 | cc by sa | cc by sa(?: licen[cs]e)?(?: v| version)? ?3 0
cc-by-4.0 | cc by | cc by(?: licen[cs]e)?(?: v| version)? ?4 0
cc-by-3.0 | cc by | cc by(?: licen[cs]e)?(?: v| version)? ?3 0
cc-by-2.0 | cc by | cc by(?: licen[cs]e)?(?: v| version)? ?2 0
cc0-1.0 | cc0 | (?:creative commons )?cc0(?: v| version)? ?1 0(?: universal)?
cc-by-nc-nd-4.0 | deriv | (?:creative commons )?attribution non ?commercial no ?deriv(?:ative)?s 4 0(?: international)?
cc-by-nc-nd-3.0 | deriv | (?:creative commons )?attribution non ?commercial no ?deriv(?:ative)?s 3 0(?: unported)?
cc-by-nc-sa-4.0 | alike | (?:creative commons )?attribution non ?commercial share ?alike 4 0(?: international)?
cc-by-nc-sa-3.0 | alike | (?:creative commons )?attribution non ?commercial share ?alike 3 0(?: unported)?
cc-by-sa-4.0 | alike | (?:creative commons )?attribution share ?alike 4 0(?: international)?
cc-by-sa-3.0 | alike | (?:creative commons )?attribution share ?alike 3 0(?: unported)?
cc-by-nc-4.0 | attribution non | (?:creative commons )?attribution non ?commercial 4 0(?: international)?
cc-by-4.0 | creative commons attribution | creative commons attribution(?: licen[cs]e)? 4 0(?: international)?
cc-by-3.0 | creative commons attribution | creative commons attribution(?: licen[cs]e)? 3 0(?: unported)?
odbl-1.0 | open database licen | open database licen[cs]e(?: odbl)?(?: v| version)? ?1 0
ogl-uk-3.0 | open government | open government licen[cs]e(?: v| version)? ?3 0
ogl-uk-2.0 | open government | open government licen[cs]e(?: v| version)? ?2 0
cdla-permissive-2.0 | community data licen | community data licen[cs]e agreement permissive(?: v| version)? ?2 0
cdla-sharing-1.0 | community data licen | community data licen[cs]e agreement sharing(?: v| version)? ?1 0
openrail-m | rail | (?:creativeml|bigscience)? ?open ?rail m(?: licen[cs]e)?
llama-community | llama | llama [234](?: [123])? community licen[cs]e(?: agreement)?
"""

NAMES = r"""
agpl | affero | (?:gnu )?affero general public licen[cs]e
agpl | agpl | (?:gnu )?agpl
lgpl | lesser general public | (?:gnu )?lesser general public licen[cs]e
lgpl | library general public | (?:gnu )?library general public licen[cs]e
lgpl | lgpl | (?:gnu )?lgpl
gpl | general public licen | gnu general public licen[cs]e
gpl | gnu gpl | gnu gpl
gpl | gpl | gpl licen[cs]ed?|licen[cs]ed under(?: the)? gpl
gpl | gnu public licen | gnu public licen[cs]e
gfdl | free documentation | gnu free documentation licen[cs]e
apache | apache | apache(?: software)? licen[cs]e
mit | mit licen | mit licen[cs]ed?
mit | licen | licen[cs]ed? (?:under(?: the)?|as|identifier) mit
mit | expat | expat licen[cs]e
mit | x11 licen | x11 licen[cs]e
mpl | mozilla public | mozilla public licen[cs]e
epl | eclipse public | eclipse public licen[cs]e
eupl | european union public | european union public licen[cs]e
cddl | common development and distribution | common development and distribution licen[cs]e
artistic | artistic licen | perl artistic licen[cs]e|artistic licen[cs]e
bsd | bsd licen | bsd licen[cs]ed?
bsd | bsd style | bsd style licen[cs]e
bsd | licen | licen[cs]ed? (?:under(?: the| a)?|as|identifier) bsd
isc | isc licen | isc licen[cs]ed?
isc | licen | licen[cs]ed? (?:under(?: the)?|as|identifier) isc
zlib | zlib licen | zlib(?: libpng)? licen[cs]e
zlib | libpng licen | libpng licen[cs]e
unlicense | unlicense | (?:the )?unlicense
wtfpl | wtfpl | wtfpl
beerware | beer ware | (?:the )?beer ware licen[cs]e
beerware | beerware | beerware
bsl | boost software | boost software licen[cs]e
busl | business source | business source licen[cs]e
sspl | server side public | server side public licen[cs]e
elastic | elastic licen | elastic licen[cs]e
commons-clause | commons clause | commons clause(?: licen[cs]e)?(?: condition)?
ofl | open font | (?:sil )?open font licen[cs]e
python | python software foundation | python software foundation licen[cs]e
python | psf licen | psf licen[cs]e
ruby | ruby licen | ruby licen[cs]e
ruby | same terms as ruby | (?:under the )?same terms as ruby(?: itself)?
perl | same terms as perl | (?:under the )?same terms as perl(?: itself)?
php | php licen | php licen[cs]e
openssl | openssl licen | openssl licen[cs]e
postgresql | postgresql licen | postgresql licen[cs]e
ncsa | open source licen | (?:university of illinois )?ncsa open source licen[cs]e
vim | vim licen | vim licen[cs]e
tcl | tcl | tcl tk licen[cs]e
curl | curl licen | curl licen[cs]e
sqlite-blessing | may you do good | may you do good and not evil
json | good not evil | the software shall be used for good not evil
imagemagick | imagemagick licen | imagemagick licen[cs]e
freetype | freetype | freetype (?:project )?licen[cs]e
nist | nist | nist software (?:licen[cs]e|disclaimer)
cc0 | cc0 | (?:creative commons )?cc0(?: licen[cs]e)?
cc-by-nc-nd | cc by nc nd | cc by nc nd
cc-by-nc-sa | cc by nc sa | cc by nc sa
cc-by-nc | cc by nc | cc by nc
cc-by-nd | cc by nd | cc by nd
cc-by-sa | cc by sa | cc by sa
cc-by | cc by | cc by
cc-by-nc-sa | alike | (?:creative commons )?attribution non ?commercial share ?alike
cc-by-sa | alike | (?:creative commons )?attribution share ?alike
cc-by-nc | attribution non | creative commons attribution non ?commercial
cc-by | creative commons attribution | creative commons attribution
odbl | open database licen | open database licen[cs]e
ogl | open government licen | open government licen[cs]e
cdla | community data licen | community data licen[cs]e agreement
"""

MENTIONS = r"""
creative-commons | creative commons | creative commons(?: licen[cs]e)?
public-domain | public domain | (?:in|into|to) the public domain|public domain (?:work|dedication|software)
all-rights-reserved | all rights reserved | all rights reserved
proprietary | proprietary | proprietary and confidential|confidential and proprietary
proprietary | proprietary licen | proprietary licen[cs]e
proprietary | without permission | (?:reproduction|redistribution|distribution|copying)(?: \S+){0,6} without (?:prior )?(?:written )?permission(?: \S+){0,5} (?:prohibited|forbidden)
non-commercial | commercial use | (?:for )?non ?commercial use only
non-commercial | commercial use | (?:no|not for) commercial use
evaluation-only | evaluation | for evaluation purposes only
academic-only | academic | for academic (?:use|purposes) only
eula | end user licen | end user licen[cs]e agreement
shareware | shareware | shareware licen[cs]e
freeware | freeware | freeware licen[cs]e|licen[cs]ed as freeware
dual-license | dual licen | dual licen[cs]ed?
source-available | source available licen | source available licen[cs]e
copyleft | copyleft | copyleft licen[cs]e
royalty-free | royalty free licen | royalty free licen[cs]e
other-license | see the licen | see the licen[cs]e for the specific language governing permissions
other-license | subject to the terms | subject to the terms and conditions of (?:this|the) licen[cs]e
other-license | see licen | see licen[cs]e(?: file| txt| md)? for (?:details|more information|licen[cs]e details)
"""
