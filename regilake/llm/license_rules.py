"""Signature rules for licences, written against lower-cased words joined by one space."""

from __future__ import annotations

import re
from typing import NamedTuple

#: Phrases that always count: label, phrase.
PHRASES = [
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
]

#: Label; a word that every match holds; pattern of the name; words of the SPDX identifier.
LICENSES = [
    ("0bsd", "bsd", r"(?:zero clause|0 clause) bsd(?: license)?", r"0bsd"),
    ("afl", "academic", r"academic free license(?: v(?:ersion)? ?\d(?: \d)?)?", r"afl \d \d"),
    ("agpl-3.0", "affero", r"(?:gnu )?affero general public license(?: v(?:ersion)? ?3)?", r"agpl 3 0"),
    ("apache-1.1", "apache", r"apache (?:software )?license (?:version )?1 1", r"apache 1 1"),
    ("apache-2.0", "apache", r"apache (?:software )?license(?: version)? (?:v ?)?2(?: 0)?", r"apache 2 0"),
    ("apache", "apache", r"apache (?:software )?license", r"apache"),
    ("apsl-2.0", "apple", r"apple public source license(?: version)?(?: 2 0)?", r"apsl 2 0"),
    ("artistic-1.0", "artistic", r"artistic license (?:version )?1 0", r"artistic 1 0"),
    ("artistic-2.0", "artistic", r"artistic license(?: version)? 2 0", r"artistic 2 0"),
    ("artistic", "artistic", r"(?:the )?artistic license", r"artistic"),
    ("beerware", "beerware", r"beerware license", r"beerware"),
    ("blueoak-1.0", "oak", r"blue oak model license(?: 1 0 0)?", r"blueoak 1 0 0"),
    ("bsd-2-clause", "bsd", r"(?:simplified|freebsd|2 clause) bsd license|bsd 2 clause(?: license)?", r"bsd 2 clause"),
    ("bsd-3-clause", "bsd", r"(?:new|modified|revised|3 clause) bsd license|bsd 3 clause(?: license)?", r"bsd 3 clause"),
    ("bsd-4-clause", "bsd", r"(?:original|old|4 clause) bsd license|bsd 4 clause(?: license)?", r"bsd 4 clause"),
    ("bsd", "bsd", r"bsd(?: style)? license", r"bsd"),
    ("bsl-1.0", "boost", r"boost software license(?: version)?(?: 1 0)?", r"bsl 1 0"),
    ("busl-1.1", "business", r"business source license(?: version)?(?: 1 1)?", r"busl 1 1"),
    ("bzip2", "bzip2", r"bzip2(?: and libbzip2)? license", r"bzip2 1 0 \d"),
    ("cc-by-2.0", "attribution", r"creative commons attribution 2 0(?: generic)?", r"cc by 2 0"),
    ("cc-by-3.0", "attribution", r"creative commons attribution 3 0(?: unported)?", r"cc by 3 0"),
    ("cc-by-4.0", "attribution", r"creative commons attribution 4 0(?: international)?", r"cc by 4 0"),
    ("cc-by-nc", "noncommercial", r"attribution noncommercial(?: \d \d)?", r"cc by nc \d \d"),
    ("cc-by-nc-nd", "noncommercial", r"attribution noncommercial noderiv(?:ative)?s(?: \d \d)?", r"cc by nc nd \d \d"),
    ("cc-by-nc-sa", "noncommercial", r"attribution noncommercial sharealike(?: \d \d)?", r"cc by nc sa \d \d"),
    ("cc-by-nd", "attribution", r"attribution noderiv(?:ative)?s(?: \d \d)?", r"cc by nd \d \d"),
    ("cc-by-sa", "sharealike", r"attribution sharealike(?: \d \d)?", r"cc by sa \d \d"),
    ("cc0-1.0", "cc0", r"cc0(?: 1 0)?(?: universal)?", r"cc0 1 0"),
    ("cc-pdm", "mark", r"public domain mark(?: 1 0)?", r"cc pdm 1 0"),
    ("creative-commons", "creative", r"creative commons(?: license| attribution)?", r"cc"),
    ("cddl-1.0", "cddl", r"cddl(?: version)?(?: 1 \d)?", r"cddl 1 \d"),
    ("cddl", "distribution", r"common development and distribution license(?: 1 \d)?", r"cddl"),
    ("cecill", "cecill", r"cecill(?: free software)? license(?: agreement)?", r"cecill \d \d"),
    ("cpl-1.0", "common", r"common public license(?: version)?(?: 1 0)?", r"cpl 1 0"),
    ("curl", "curl", r"curl license", r"curl"),
    ("ecl-2.0", "educational", r"educational community license(?: version)?(?: 2 0)?", r"ecl 2 0"),
    ("efl-2.0", "eiffel", r"eiffel forum license(?: version)?(?: 2)?", r"efl 2 0"),
    ("elastic-2.0", "elastic", r"elastic license(?: v?2(?: 0)?)?", r"elastic 2 0"),
    ("epl-1.0", "eclipse", r"eclipse public license(?: version)?(?: v)? ?1 0", r"epl 1 0"),
    ("epl-2.0", "eclipse", r"eclipse public license(?: version)?(?: v)? ?2 0", r"epl 2 0"),
    ("eupl", "european", r"european union public licen[cs]e(?: v? ?1 \d)?", r"eupl 1 \d"),
    ("fsl", "functional", r"functional source license", r"fsl 1 1"),
    ("ftl", "freetype", r"freetype (?:project )?license", r"ftl"),
    ("gfdl", "documentation", r"(?:gnu )?free documentation license(?: version)?(?: 1 \d)?", r"gfdl 1 \d"),
    ("gpl-1.0", "general", r"general public license(?: version)? v?1(?: 0)?", r"gpl 1 0"),
    ("gpl-2.0", "general", r"general public license(?: version)? v?2(?: 0)?", r"gpl 2 0"),
    ("gpl-3.0", "general", r"general public license(?: version)? v?3(?: 0)?", r"gpl 3 0"),
    ("hpnd", "historical", r"historical permission notice and disclaimer", r"hpnd"),
    ("icu", "icu", r"icu license", r"icu"),
    ("ijg", "jpeg", r"independent jpeg group s? ?(?:license|software)", r"ijg"),
    ("imagemagick", "imagemagick", r"imagemagick license", r"imagemagick"),
    ("ipl-1.0", "ibm", r"ibm public license(?: version)?(?: 1 0)?", r"ipl 1 0"),
    ("isc", "isc", r"isc license", r"isc"),
    ("json", "json", r"json license", r"json"),
    ("lgpl-2.1", "lesser", r"lesser general public license(?: version)? v?2(?: 1)?", r"lgpl 2 1"),
    ("lgpl-3.0", "lesser", r"lesser general public license(?: version)? v?3(?: 0)?", r"lgpl 3 0"),
    ("lgpl", "lesser", r"(?:gnu )?lesser general public license", r"lgpl"),
    ("lgpl-2.0", "library", r"(?:gnu )?library general public license", r"lgpl 2 0"),
    ("libpng", "libpng", r"libpng license", r"libpng(?: 2 0)?"),
    ("lppl", "latex", r"latex project public license(?: version)?(?: 1 \d\w?)?", r"lppl 1 \d\w?"),
    ("mit", "mit", r"mit license", r"mit"),
    ("mit-0", "mit", r"mit no attribution(?: license)?", r"mit 0"),
    ("mpl-1.1", "mozilla", r"mozilla public license(?: version)? (?:v ?)?1 [01]", r"mpl 1 [01]"),
    ("mpl-2.0", "mozilla", r"mozilla public license(?: version)? (?:v ?)?2(?: 0)?", r"mpl 2 0"),
    ("mpl", "mozilla", r"mozilla public license", r"mpl"),
    ("ms-pl", "microsoft", r"microsoft public license", r"ms pl"),
    ("ms-rl", "microsoft", r"microsoft reciprocal license", r"ms rl"),
    ("mulanpsl-2.0", "mulan", r"mulan (?:permissive software license|psl)(?: v?2)?", r"mulanpsl 2 0"),
    ("ncsa", "illinois", r"university of illinois (?:ncsa )?open source license", r"ncsa"),
    ("odbl", "database", r"open (?:data commons open )?database license", r"odbl 1 0"),
    ("odc-by", "commons", r"open data commons attribution license", r"odc by 1 0"),
    ("ofl-1.1", "font", r"(?:sil )?open font license(?: version)?(?: 1 1)?", r"ofl 1 1"),
    ("openssl", "openssl", r"openssl license", r"openssl"),
    ("osl-3.0", "open", r"open software license(?: version)?(?: v? ?3 0)?", r"osl 3 0"),
    ("php-3.01", "php", r"php license(?: version)?(?: 3 0\d?)?", r"php 3 0\d?"),
    ("postgresql", "postgresql", r"postgresql license", r"postgresql"),
    ("psf-2.0", "python", r"python software foundation license(?: version 2)?", r"python 2 0"),
    ("public-domain", "domain", r"(?:in|into|to) the public domain", r"public domain"),
    ("qpl-1.0", "qt", r"qt public license", r"qpl 1 0"),
    ("ruby", "ruby", r"ruby(?: s)? license", r"ruby"),
    ("sspl-1.0", "server", r"server side public license(?: v(?:ersion)? ?1)?", r"sspl 1 0"),
    ("unicode", "unicode", r"unicode (?:inc )?license(?: agreement)?", r"unicode (?:dfs 2016|3 0)"),
    ("unlicense", "unlicense", r"(?:the )?unlicense", r"unlicense"),
    ("upl-1.0", "universal", r"universal permissive license(?: version)?(?: 1 0)?", r"upl 1 0"),
    ("vim", "vim", r"vim license", r"vim"),
    ("w3c", "w3c", r"w3c software (?:notice and|and document) (?:license|notice)", r"w3c"),
    ("wtfpl", "wtfpl", r"wtfpl", r"wtfpl"),
    ("x11", "x11", r"x11 license", r"x11"),
    ("zlib", "zlib", r"zlib(?: libpng)? license", r"zlib"),
    ("zpl-2.1", "zope", r"zope public license(?: version)?(?: 2 1)?", r"zpl 2 1"),
]

#: Signature texts that name no licence: label, word, weight, pattern.
CLAUSES = [
    ("copyright", "copyright", 0.5, r"copyright (?:c )?(?:19|20)\d\d(?: (?:19|20)\d\d)?"),
    ("as-is", "warranties", 0.6, r"provided as is without warranties of any kind"),
    ("as-is", "warranty", 0.6, r"provided as is without warranty of any kind"),
    ("mit", "hereby", 0.9, r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "fee", 0.9, r"permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee"),
    ("bsd", "redistribution", 0.8, r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("gpl", "redistribute", 0.8, r"redistribute it and or modify it under the terms of the gnu (?:lesser |affero )?general public license"),
    ("no-commercial-use", "commercial", 0.7, r"(?:not? for|non) commercial (?:use|purposes)"),
    ("proprietary", "confidential", 0.7, r"(?:proprietary and confidential|confidential and proprietary)"),
    ("no-copying", "unauthorized", 0.7, r"unauthorized (?:copying|reproduction|use|distribution)"),
    ("no-copying", "unauthorised", 0.7, r"unauthorised (?:copying|reproduction|use|distribution)"),
    ("permission", "permission", 0.5, r"(?:used|reprinted|reproduced) (?:with|by) (?:the )?permission"),
    ("terms", "terms", 0.4, r"subject to (?:the )?(?:following )?terms and conditions"),
]


class Rule(NamedTuple):
    """A pattern that is tried only on texts that have its ``word``."""

    label: str
    word: bytes
    weight: float
    pattern: re.Pattern[bytes]
    #: Base rules are never suppressed.
    base: bool = False


def _rule(label: str, word: str, weight: float, pattern: str, base: bool = False) -> Rule:
    # The space before a word belongs to the match, the one after it does not.
    return Rule(label, word.encode(), weight, re.compile(f" (?:{pattern})(?= )".encode()), base)


def ordered_rules() -> list[Rule]:
    """All rules, those to be believed first at the front.

    Every licence gives three: its SPDX tag, a grant that names it, its bare name.
    """
    grant = r"(?:licensed|released|distributed|available|published) under (?:the )?(?:terms of (?:the )?)?(?:gnu )?"
    phrases = [_rule(label, max(p.split(), key=len), 0.9, p, base=True) for label, p in PHRASES]
    tags = [_rule(x[0], "spdx", 1.0, f"spdx license identifier {x[3]}(?: only| or later)?") for x in LICENSES]
    grants = [_rule(x[0], x[1], 0.95, f"{grant}(?:{x[2]})") for x in LICENSES]
    clauses = [_rule(*x) for x in CLAUSES]
    names = [_rule(x[0], x[1], 0.8, x[2]) for x in LICENSES]
    return phrases + tags + grants + clauses + names
