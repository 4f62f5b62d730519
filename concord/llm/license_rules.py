"""License signatures, most specific first.

Each license has a label (its SPDX identifier where it has one), a keyword
that any mention of it contains, a pattern of its name and one of its address (empty: none).
Patterns are matched without regard to ASCII case; a space in them stands for
anything between two words.
"""

LICENSES = [
    ("agpl-3.0", "affero", r"affero general public license,? (?:version|v) ?3", r"gnu\.org/licenses/agpl-3"),
    ("agpl", "affero", r"affero general public license", r"gnu\.org/licenses/agpl"),
    ("lgpl-2.1", "lesser", r"lesser general public license,? (?:version|v) ?2\.1", r"gnu\.org/licenses/(?:old-licenses/)?lgpl-2\.1"),
    ("lgpl-3.0", "lesser", r"lesser general public license,? (?:version|v) ?3", r"gnu\.org/licenses/lgpl-3"),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl", r"gnu\.org/licenses/lgpl"),
    ("lgpl", "general public", r"(?:lesser|library) general public license", r"gnu\.org/copyleft/lesser"),
    ("gpl-2.0", "general public", r"general public license,? (?:version|v) ?2", r"gnu\.org/licenses/(?:old-licenses/)?gpl-2"),
    ("gpl-3.0", "general public", r"general public license,? (?:version|v) ?3", r"gnu\.org/licenses/gpl-3"),
    ("gpl", "gpl", r"(?:gnu )?gpl(?: ?v?[123])?", r"gnu\.org/licenses/gpl"),
    ("gpl", "general public", r"general public license", r"gnu\.org/copyleft/gpl"),
    ("gfdl", "free documentation", r"gnu free documentation license", r"gnu\.org/licenses/fdl"),
    ("apache-2.0", "apache", r"apache(?: software)? license,? (?:version|v) ?2(?:\.0)?", r"apache\.org/licenses/license-2\.0"),
    ("apache-1.1", "apache", r"apache(?: software)? license,? (?:version|v) ?1\.1", r"apache\.org/licenses/license-1\.1"),
    ("apache", "apache", r"apache(?: software)? license", r"apache\.org/licenses"),
    ("mit-0", "mit", r"mit no attribution", r"opensource\.org/licenses/mit-0"),
    ("mit", "mit", r"mit license", r"opensource\.org/licenses/mit"),
    ("mit", "permission is hereby", r"permission is hereby granted free of charge to any person obtaining a copy", r"mit-license\.org"),
    ("bsd-2-clause", "bsd", r"(?:2|two) clause bsd(?: license)?", r"opensource\.org/licenses/bsd-2-clause"),
    ("bsd-3-clause", "bsd", r"(?:3|three) clause bsd(?: license)?", r"opensource\.org/licenses/bsd-3-clause"),
    ("bsd-4-clause", "bsd", r"(?:4|four) clause bsd(?: license)?", r"spdx\.org/licenses/bsd-4-clause"),
    ("bsd", "bsd", r"bsd(?: style)? license", r"opensource\.org/licenses/bsd"),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms", r"freebsd\.org/copyright"),
    ("0bsd", "zero clause", r"zero clause bsd", r"opensource\.org/licenses/0bsd"),
    ("isc", "isc", r"isc license", r"opensource\.org/licenses/isc"),
    ("mpl-2.0", "mozilla", r"mozilla public license,? (?:version|v) ?2(?:\.0)?", r"mozilla\.org/mpl/2\.0"),
    ("mpl-1.1", "mozilla", r"mozilla public license,? (?:version|v) ?1\.1", r"mozilla\.org/mpl/1\.1"),
    ("mpl", "mozilla", r"mozilla public license", r"mozilla\.org/mpl"),
    ("epl-2.0", "eclipse", r"eclipse public license,? (?:version|v)? ?2(?:\.0)?", r"eclipse\.org/legal/epl-2\.0"),
    ("epl-1.0", "eclipse", r"eclipse public license", r"eclipse\.org/legal/epl-v10"),
    ("edl-1.0", "eclipse", r"eclipse distribution license", r"eclipse\.org/org/documents/edl"),
    ("cddl-1.0", "cddl", r"cddl", r"opensource\.org/licenses/cddl"),
    ("cddl-1.0", "common development", r"common development and distribution license", r"sun\.com/cddl"),
    ("cpl-1.0", "common public", r"common public license", r"opensource\.org/licenses/cpl"),
    ("cpal-1.0", "common public", r"common public attribution license", r"opensource\.org/licenses/cpal"),
    ("eupl-1.2", "european union", r"european union public license", r"joinup\.ec\.europa\.eu"),
    ("osl-3.0", "open software", r"open software license", r"opensource\.org/licenses/osl"),
    ("afl-3.0", "academic free", r"academic free license", r"opensource\.org/licenses/afl"),
    ("artistic-2.0", "artistic", r"artistic license,? (?:version|v)? ?2(?:\.0)?", r"opensource\.org/licenses/artistic-2\.0"),
    ("artistic-1.0", "artistic", r"artistic license", r"opensource\.org/licenses/artistic"),
    ("bsl-1.0", "boost", r"boost software license", r"boost\.org/license_1_0"),
    ("busl-1.1", "business source", r"business source license", r"mariadb\.com/bsl11"),
    ("sspl-1.0", "server side", r"server side public license", r"mongodb\.com/licensing/server-side"),
    ("elastic-2.0", "elastic", r"elastic license", r"elastic\.co/licensing/elastic-license"),
    ("zlib", "zlib", r"zlib(?: libpng)? license", r"zlib\.net/zlib_license"),
    ("libpng-2.0", "png reference", r"png reference library license", r"libpng\.org/pub/png/src/libpng-license"),
    ("unlicense", "unlicense", r"the unlicense", r"unlicense\.org"),
    ("wtfpl", "what the", r"do what the fuck you want to public license", r"wtfpl\.net"),
    ("psf-2.0", "python software", r"python software foundation license", r"docs\.python\.org/[0-9.]*/?license"),
    ("php-3.01", "php", r"php license", r"php\.net/license"),
    ("ruby", "ruby", r"ruby license", r"ruby-lang\.org/[a-z/]*license"),
    ("postgresql", "postgresql", r"postgresql license", r"postgresql\.org/about/licence"),
    ("openssl", "openssl", r"openssl license", r"openssl\.org/source/license"),
    ("curl", "curl", r"curl license", r"curl\.(?:se|haxx\.se)/docs/copyright"),
    ("ncsa", "ncsa", r"(?:university of illinois )?ncsa open source license", r"opensource\.org/licenses/ncsa"),
    ("upl-1.0", "universal permissive", r"universal permissive license", r"oss\.oracle\.com/licenses/upl"),
    ("ms-pl", "microsoft", r"microsoft public license", r"opensource\.org/licenses/ms-pl"),
    ("ms-rl", "microsoft", r"microsoft reciprocal license", r"opensource\.org/licenses/ms-rl"),
    ("qpl-1.0", "public license", r"q public license", r"opensource\.org/licenses/qtpl"),
    ("ipl-1.0", "ibm", r"ibm public license", r"opensource\.org/licenses/ibmpl"),
    ("lppl-1.3c", "latex", r"latex project public license", r"latex-project\.org/lppl"),
    ("ofl-1.1", "open font", r"(?:sil )?open font license", r"scripts\.sil\.org/ofl"),
    ("odbl-1.0", "database license", r"open database license", r"opendatacommons\.org/licenses/odbl"),
    ("odc-by-1.0", "data commons", r"open data commons attribution license", r"opendatacommons\.org/licenses/by"),
    ("pddl-1.0", "public domain", r"public domain dedication and license", r"opendatacommons\.org/licenses/pddl"),
    ("cc0-1.0", "cc0", r"cc0(?: 1\.0)?", r"creativecommons\.org/publicdomain/zero"),
    ("cc-by-nc-nd", "cc", r"cc by nc nd", r"creativecommons\.org/licenses/by-nc-nd"),
    ("cc-by-nc-sa", "cc", r"cc by nc sa", r"creativecommons\.org/licenses/by-nc-sa"),
    ("cc-by-nc", "cc", r"cc by nc", r"creativecommons\.org/licenses/by-nc"),
    ("cc-by-nd", "cc", r"cc by nd", r"creativecommons\.org/licenses/by-nd"),
    ("cc-by-sa", "cc", r"cc by sa", r"creativecommons\.org/licenses/by-sa"),
    ("cc-by", "cc", r"cc by", r"creativecommons\.org/licenses/by"),
    ("cc-by-nc-nd", "commons", r"creative commons attribution non ?commercial no ?deriv(?:ative)?s", r"spdx\.org/licenses/cc-by-nc-nd"),
    ("cc-by-nc-sa", "commons", r"creative commons attribution non ?commercial share ?alike", r"spdx\.org/licenses/cc-by-nc-sa"),
    ("cc-by-nc", "commons", r"creative commons attribution non ?commercial", r"spdx\.org/licenses/cc-by-nc"),
    ("cc-by-sa", "commons", r"creative commons attribution share ?alike", r"spdx\.org/licenses/cc-by-sa"),
    ("cc-by-nd", "commons", r"creative commons attribution no ?deriv(?:ative)?s", r"spdx\.org/licenses/cc-by-nd"),
    ("cc-by", "commons", r"creative commons attribution", r"spdx\.org/licenses/cc-by"),
    ("cc", "commons", r"creative commons license", r"creativecommons\.org/licenses"),
    ("ogl-uk-3.0", "government", r"open government licen[cs]e", r"nationalarchives\.gov\.uk/doc/open-government-licence"),
    ("public-domain", "public domain", r"(?:in|into|to) the public domain", r"creativecommons\.org/publicdomain/mark"),
    ("reserved", "rights reserved", r"all rights reserved", ""),
    ("reserved", "reproduc", r"no part of this [a-z]+ may be reproduced", ""),
]
