"""License scan: ordered signature rules over whole texts.

Rules are regular expressions over the lower-cased text. A rule runs only on texts that hold
its keyword, which a substring search finds far faster than the expression. Where detections
overlap, one that lies inside another of the same or a higher priority is dropped, so
"cc by-nc 4.0" is not also reported as "cc by 4.0"'s family. Phrases are found word by word
and are never dropped. A space in a rule stands for any run of white space and comment marks,
so notices that are wrapped, indented or commented out are found too.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fragledger.llm.runtime import bounded_batches, ship
from fragledger.llm.textbytes import ALNUM, LOWER, pieces, spans

ship(__name__)

# Licenses by label: the names that texts give them, as expressions, and the keywords of which
# every name holds one, parted by "|".
NAMES = {
    "apache-1.1": (r"apache (?:software )?license,? (?:version |v)?1\.1", "apache"),
    "apache-2.0": (r"apache (?:software )?license,? (?:version |v\.? ?)?2(?:\.0)?", "apache"),
    "apache": (r"apache (?:software )?license", "apache"),
    "mit": (r"(?:the )?(?:mit|expat|x11) licen[sc]e", "licen"),
    "isc": (r"isc licen[sc]e", "isc licen"),
    "0bsd": (r"(?:0bsd|zero[- ]clause bsd)(?: licen[sc]e)?", "bsd"),
    "bsd-2-clause": (r"(?:simplified|freebsd|2[- ]clause|two[- ]clause) (?:bsd )?licen[sc]e|bsd[- ]2[- ]clause(?: licen[sc]e)?", "clause"),
    "bsd-3-clause": (r"(?:new|revised|modified|3[- ]clause|three[- ]clause) bsd licen[sc]e|bsd[- ]3[- ]clause(?: licen[sc]e)?", "bsd"),
    "bsd-4-clause": (r"(?:original|4[- ]clause) bsd licen[sc]e|bsd[- ]4[- ]clause(?: licen[sc]e)?", "bsd"),
    "bsd": (r"bsd[- ](?:style )?licen[sc]e", "bsd"),
    "gpl-1.0": (r"(?:gnu )?general public licen[sc]e,? (?:version |v)1(?:\.0)?", "general public"),
    "gpl-2.0": (r"(?:gnu )?(?:general public licen[sc]e|gpl),? ?(?:version |v\.? ?|-)?2(?:\.0)?", "gpl|general public"),
    "gpl-3.0": (r"(?:gnu )?(?:general public licen[sc]e|gpl),? ?(?:version |v\.? ?|-)?3(?:\.0)?", "gpl|general public"),
    "lgpl-2.0": (r"(?:gnu )?library general public licen[sc]e(?:,? (?:version |v)2(?:\.0)?)?", "library general"),
    "lgpl-2.1": (r"(?:gnu )?(?:lesser general public licen[sc]e|lgpl),? ?(?:version |v\.? ?|-)?2\.1", "lgpl|lesser general"),
    "lgpl-3.0": (r"(?:gnu )?(?:lesser general public licen[sc]e|lgpl),? ?(?:version |v\.? ?|-)?3(?:\.0)?", "lgpl|lesser general"),
    "lgpl": (r"(?:gnu )?lesser general public licen[sc]e", "lesser general"),
    "agpl-3.0": (r"(?:gnu )?(?:affero general public licen[sc]e|agpl),? ?(?:version |v\.? ?|-)?3(?:\.0)?", "agpl|affero"),
    "agpl": (r"(?:gnu )?affero general public licen[sc]e", "affero"),
    "gfdl": (r"(?:gnu )?free documentation licen[sc]e", "free documentation"),
    "mpl-1.1": (r"mozilla public licen[sc]e,? (?:version |v\.? ?)?1\.1", "mozilla"),
    "mpl-2.0": (r"mozilla public licen[sc]e,? (?:version |v\.? ?)?2(?:\.0)?", "mozilla"),
    "mpl": (r"mozilla public licen[sc]e", "mozilla"),
    "epl-1.0": (r"eclipse public licen[sc]e,? (?:version |v\.? ?)?1(?:\.0)?", "eclipse"),
    "epl-2.0": (r"eclipse public licen[sc]e,? (?:version |v\.? ?)?2(?:\.0)?", "eclipse"),
    "edl-1.0": (r"eclipse distribution licen[sc]e", "eclipse"),
    "cpl-1.0": (r"common public licen[sc]e", "common public"),
    "ipl-1.0": (r"ibm public licen[sc]e", "ibm public"),
    "cddl-1.0": (r"common development and distribution licen[sc]e", "common development"),
    "eupl-1.2": (r"european union public licen[sc]e", "european union"),
    "artistic-1.0": (r"artistic licen[sc]e,? (?:version |v)?1(?:\.0)?", "artistic"),
    "artistic-2.0": (r"artistic licen[sc]e,? (?:version |v)?2(?:\.0)?", "artistic"),
    "artistic": (r"artistic licen[sc]e", "artistic"),
    "bsl-1.0": (r"boost software licen[sc]e", "boost"),
    "busl-1.1": (r"business source licen[sc]e", "business source"),
    "sspl-1.0": (r"server side public licen[sc]e", "server side"),
    "elastic-2.0": (r"elastic licen[sc]e", "elastic"),
    "zlib": (r"zlib(?:/libpng)? licen[sc]e", "zlib"),
    "libpng": (r"libpng licen[sc]e", "libpng"),
    "unlicense": (r"the unlicense|unlicense\.org", "unlicense"),
    "wtfpl": (r"do what the fuck you want to public licen[sc]e|wtfpl", "wtfpl|do what the fuck"),
    "psf-2.0": (r"(?:psf|python software foundation) licen[sc]e", "licen"),
    "php-3.01": (r"php licen[sc]e", "php"),
    "ruby": (r"ruby licen[sc]e", "ruby"),
    "openssl": (r"openssl licen[sc]e", "openssl"),
    "postgresql": (r"postgresql licen[sc]e", "postgresql"),
    "ncsa": (r"(?:university of illinois/)?ncsa (?:open source )?licen[sc]e", "ncsa"),
    "unicode": (r"unicode licen[sc]e", "unicode"),
    "vim": (r"vim licen[sc]e", "vim"),
    "ofl-1.1": (r"sil open font licen[sc]e", "open font"),
    "odbl-1.0": (r"open (?:data commons open )?database licen[sc]e", "database"),
    "odc-by-1.0": (r"open data commons attribution licen[sc]e", "open data"),
    "pddl-1.0": (r"public domain dedication and licen[sc]e", "public domain"),
    "mulan-psl-2.0": (r"mulan (?:permissive|psl)", "mulan"),
    "cecill-2.1": (r"cecill(?:[- ][bc])?(?: licen[sc]e)?", "cecill"),
    "ms-pl": (r"microsoft public licen[sc]e", "microsoft public"),
    "ms-rl": (r"microsoft reciprocal licen[sc]e", "microsoft reciprocal"),
    "afl-3.0": (r"academic free licen[sc]e", "academic free"),
    "osl-3.0": (r"open software licen[sc]e", "open software"),
    "openrail": (r"(?:bigscience )?(?:open)?rail[- ](?:m )?licen[sc]e", "rail"),
}
# Sentences of the licenses' own texts and of the headers that they ask for, by label. Each stands
# for its license without naming it, or names its version elsewhere than the name does.
NOTICES = (
    ("apache-2.0", r"you may not use this file except in compliance with the license\. you may obtain a copy", "except in compliance"),
    ("apache-2.0", r"unless required by applicable law or agreed to in writing, software distributed under the license", "required by applicable law"),
    ("apache-2.0", r"terms and conditions for use, reproduction,? and distribution", "terms and conditions for use"),
    ("apache-1.1", r"this product includes software developed by the apache software foundation", "apache software foundation"),
    ("mit", r"to deal in the software without restriction, including without limitation the rights to use", "to deal in the software"),
    ("mit", r"the above copyright notice and this permission notice shall be included in all copies or substantial portions", "this permission notice"),
    ("isc", r"permission to use, copy, modify, and(?:/or)? distribute this software for any purpose with or without fee is hereby granted, provided", "with or without fee"),
    ("0bsd", r"permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted\. the software", "with or without fee"),
    ("bsd", r"redistribution and use in source and binary forms,? with or without modification", "source and binary forms"),
    ("bsd", r"redistributions of source code must retain the above copyright notice", "redistributions of source"),
    ("bsd", r"redistributions in binary form must reproduce the above copyright notice", "redistributions in binary"),
    ("bsd-3-clause", r"neither the name of [^.;]{1,200} may be used to endorse or promote products derived from this software", "to endorse or promote"),
    ("bsd-4-clause", r"all advertising materials mentioning features or use of this software must display", "advertising materials"),
    ("gpl-2.0", r"general public license as published by the free software foundation[;,] (?:either )?version 2", "as published by"),
    ("gpl-3.0", r"general public license as published by the free software foundation[;,] (?:either )?version 3", "as published by"),
    ("lgpl-2.0", r"library general public license as published by the free software foundation[;,] (?:either )?version 2", "as published by"),
    ("lgpl-2.1", r"lesser general public license as published by the free software foundation[;,] (?:either )?version 2\.1", "as published by"),
    ("lgpl-3.0", r"lesser general public license as published by the free software foundation[;,] (?:either )?version 3", "as published by"),
    ("agpl-3.0", r"affero general public license as published by the free software foundation[;,] (?:either )?version 3", "as published by"),
    ("gpl-2.0", r"general public license version 2, june 1991", "june 1991"),
    ("gpl-3.0", r"general public license version 3, 29 june 2007", "29 june 2007"),
    ("agpl-3.0", r"affero general public license version 3, 19 november 2007", "19 november 2007"),
    ("lgpl-2.1", r"lesser general public license version 2\.1, february 1999", "february 1999"),
    ("gfdl", r"permission is granted to copy, distribute and/or modify this document under the terms", "modify this document"),
    ("mpl-2.0", r"this source code form is subject to the terms of the mozilla public license, v\. 2\.0", "source code form"),
    ("mpl-1.1", r"the contents of this file are subject to the mozilla public license version 1\.1", "contents of this file"),
    ("epl-1.0", r"this program and the accompanying materials are made available under the terms of the eclipse public license v1\.0", "accompanying materials"),
    ("epl-2.0", r"this program and the accompanying materials are made available under the terms of the eclipse public license (?:v\. ?)?2\.0", "accompanying materials"),
    ("cddl-1.0", r"the contents of this file are subject to the terms of the common development and distribution license", "contents of this file"),
    ("bsl-1.0", r"permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software", "person or organization"),
    ("zlib", r"in no event will the authors be held liable for any damages arising from the use of this software", "authors be held liable"),
    ("zlib", r"altered source versions must be plainly marked as such", "plainly marked"),
    ("unlicense", r"this is free and unencumbered software released into the public domain", "unencumbered"),
    ("wtfpl", r"you just do what the fuck you want to", "do what the fuck"),
    ("postgresql", r"permission to use, copy, modify, and distribute this software and its documentation for any purpose, without fee", "without fee"),
    ("openssl", r"this product includes software developed by the openssl project", "openssl project"),
    ("php-3.01", r"this product includes php software, freely available", "includes php"),
    ("ncsa", r"to deal with the software without restriction, including without limitation", "to deal with the software"),
    ("artistic-2.0", r"everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed\. preamble this license establishes", "license establishes"),
    ("ofl-1.1", r"this font software is licensed under the sil open font license", "font software"),
    ("ofl-1.1", r"the font software may be sold as part of a larger software package|reserved font name", "font software|reserved font"),
    ("ms-pl", r"if you use the software, you accept this license\. if you do not accept the license, do not use the software", "you accept this license"),
    ("busl-1.1", r"the licensor hereby grants you the right to copy, modify, create derivative works, redistribute, and make non-production use", "non-production use"),
    ("elastic-2.0", r"you may not provide the software to third parties as a hosted or managed service", "hosted or managed service"),
    ("sspl-1.0", r"if you make the functionality of the program or a modified version available to third parties as a service", "functionality of the program"),
    ("cc0-1.0", r"has waived all copyright and related or neighboring rights", "neighboring rights"),
)
# Addresses at which licenses are published.
ADDRESSES = (
    ("apache-1.1", r"apache\.org/licenses/license-1\.1", "apache.org/licenses"),
    ("apache-2.0", r"apache\.org/licenses/license-2\.0", "apache.org/licenses"),
    ("gpl-2.0", r"gnu\.org/licenses/(?:old-licenses/)?gpl-2\.0", "gnu.org/licenses"),
    ("gpl-3.0", r"gnu\.org/licenses/gpl-3\.0", "gnu.org/licenses"),
    ("lgpl-2.1", r"gnu\.org/licenses/(?:old-licenses/)?lgpl-2\.1", "gnu.org/licenses"),
    ("lgpl-3.0", r"gnu\.org/licenses/lgpl-3\.0", "gnu.org/licenses"),
    ("agpl-3.0", r"gnu\.org/licenses/agpl-3\.0", "gnu.org/licenses"),
    ("gfdl", r"gnu\.org/licenses/fdl", "gnu.org/licenses"),
    ("mpl-1.1", r"mozilla\.org/mpl/(?:mpl-)?1\.1", "mozilla.org/mpl"),
    ("mpl-2.0", r"mozilla\.org/(?:en-us/)?mpl/2\.0", "mozilla.org"),
    ("epl-1.0", r"eclipse\.org/legal/epl-v10", "eclipse.org/legal"),
    ("epl-2.0", r"eclipse\.org/legal/epl-(?:v20|2\.0)", "eclipse.org/legal"),
    ("edl-1.0", r"eclipse\.org/org/documents/edl-v10", "eclipse.org/org"),
    ("bsl-1.0", r"boost\.org/license_1_0", "boost.org/license"),
    ("ofl-1.1", r"scripts\.sil\.org/ofl|openfontlicense\.org", "sil.org/ofl|openfontlicense"),
    ("cc0-1.0", r"creativecommons\.org/publicdomain/zero/1\.0", "publicdomain/zero"),
    ("public-domain", r"creativecommons\.org/publicdomain/mark/1\.0", "publicdomain/mark"),
    ("odbl-1.0", r"opendatacommons\.org/licenses/odbl", "opendatacommons.org"),
    ("odc-by-1.0", r"opendatacommons\.org/licenses/by", "opendatacommons.org"),
    ("pddl-1.0", r"opendatacommons\.org/licenses/pddl", "opendatacommons.org"),
    ("php-3.01", r"php\.net/license/3_01", "php.net/license"),
    ("elastic-2.0", r"elastic\.co/licensing/elastic-license", "elastic.co/licensing"),
    ("busl-1.1", r"mariadb\.com/bsl11", "mariadb.com/bsl"),
    ("wtfpl", r"wtfpl\.net", "wtfpl.net"),
    ("mulan-psl-2.0", r"license\.coscl\.org\.cn/mulanpsl2", "coscl.org.cn"),
    ("mit", r"opensource\.org/licenses?/mit", "opensource.org/license"),
    ("isc", r"opensource\.org/licenses?/isc", "opensource.org/license"),
    ("bsd-2-clause", r"opensource\.org/licenses?/bsd-2-clause", "opensource.org/license"),
    ("bsd-3-clause", r"opensource\.org/licenses?/bsd-3-clause", "opensource.org/license"),
    ("artistic-2.0", r"opensource\.org/licenses?/artistic-2\.0", "opensource.org/license"),
)
# Creative Commons licenses by their parts; each comes in the versions below.
COMMONS = {
    "by": r"by|attribution", "by-sa": r"by[- ]sa|attribution[- ]share ?alike",
    "by-nd": r"by[- ]nd|attribution[- ]no ?deriv(?:ative)?s",
    "by-nc": r"by[- ]nc|attribution[- ]non-?commercial",
    "by-nc-sa": r"by[- ]nc[- ]sa|attribution[- ]non-?commercial[- ]share ?alike",
    "by-nc-nd": r"by[- ]nc[- ]nd|attribution[- ]non-?commercial[- ]no ?deriv(?:ative)?s",
}
COMMONS_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")
COMMONS_KEYWORDS = ("cc by", "cc-by", "creative commons", "creativecommons")
# Statements about rights that name no license.
STATEMENTS = {
    "public-domain": (r"(?:in|into|to) the public domain|public domain work", "public domain"),
    "cc0-1.0": (r"cc0(?: 1\.0)?|creative commons zero", "cc0|commons zero"),
    "copyright": (r"copyright (?:\(c\)|©|\d{4})|\(c\) \d{4}|© ?\d{4}", "copyright|(c) |©"),
    "no-redistribution": (r"(?:may|must) not be (?:reproduced|redistributed|copied)", "not be"),
    "proprietary": (r"proprietary and confidential|confidential and proprietary", "proprietary"),
    "commercial": (r"commercial licen[sc]e (?:required|agreement)", "commercial"),
    "permission-granted": (r"permission is hereby granted, free of charge", "hereby granted"),
    "as-is": (r"provided [\"'“]?as[- ]is[\"'”]?,? without warrant", "without warrant"),
}
# Phrases counted wherever their words stand one after another.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

WORD = rb"0-9a-z\x80-\xff"
# What a space in a rule stands for: white space and, on a new line, the marks of comments.
MARKS = rb"""-#*;%|>!/<.\""""
GAP = rb"(?:[^\S\n]*+\n[\s%s]*+|[^\S\n]++)" % re.escape(MARKS)
NO_MARKS = bytes.maketrans(MARKS, b" " * len(MARKS))


@dataclass(frozen=True)
class Rule:
    """A labelled expression; a smaller ``priority`` comes first, ``score`` is its certainty."""
    label: str
    keywords: tuple[bytes, ...]
    pattern: re.Pattern
    priority: int
    score: float


def spaced(expression: str) -> bytes:
    """The expression with ``GAP`` for every space. In a set of characters with a space, the other
    characters may have a gap after them, as hyphens at the end of a line do."""
    parts = re.split(rb"(\[[^\]]*\])", expression.encode())
    return b"".join(b"(?:%s%s?+|%s)" % (part.replace(b" ", b""), GAP, GAP)
                    if part[:1] == b"[" and b" " in part else part.replace(b" ", GAP)
                    for part in parts)


def squeezed(text: bytes) -> bytes:
    """The text with one space for each run of white space and comment marks."""
    return b" ".join(text.translate(NO_MARKS).split())


def rule(label: str, expression: str, keywords: tuple[str, ...], priority: int, score: float) -> Rule:
    whole = rb"(?<![%s])(?:%s)(?![%s])" % (WORD, spaced(expression), WORD)
    return Rule(label, tuple(squeezed(k.encode()) for k in keywords), re.compile(whole), priority, score)


def signature_rules() -> list[Rule]:
    """All rules by priority: identifier tags, then grants ("licensed under ..."), license texts and
    addresses, then bare names, then statements."""
    names = [(label, name, tuple(words.split("|"))) for label, (name, words) in NAMES.items()]
    for part, name in COMMONS.items():
        any_version = rf"(?:cc|creative commons)[- ](?:{name})"
        for version in COMMONS_VERSIONS:
            number = version.replace(".", r"\.")
            names.append((f"cc-{part}-{version}",
                          rf"{any_version}[- ,]*(?:version |v)?{number}"
                          rf"|creativecommons\.org/licenses/{part}/{number}", COMMONS_KEYWORDS))
        names.append((f"cc-{part}", any_version, COMMONS_KEYWORDS))
    grant = r"(?:licensed|released|distributed|available|published) under (?:the )?(?:terms of the )?"
    rules = []
    for label, name, words in names:
        tag = rf"spdx-license-identifier: ?{re.escape(label)}(?:-only|-or-later)?"
        rules += [rule(label, tag, ("spdx-license-identifier",), 0, 1.0),
                  rule(label, rf"{grant}(?:{name})", words, 1, 0.95),
                  rule(label, name, words, 2, 0.8)]
    rules += [rule(label, text, tuple(words.split("|")), 1, 0.95) for label, text, words in (*NOTICES, *ADDRESSES)]
    rules += [rule(label, name, tuple(words.split("|")), 3, 0.5)
              for label, (name, words) in STATEMENTS.items()]
    return sorted(rules, key=lambda r: r.priority)


def phrase_rules(phrases: dict[str, str]) -> list[tuple[str, bytes, re.Pattern]]:
    """(label, first word, expression) of each phrase; found places may overlap."""
    found = []
    for phrase, label in phrases.items():
        words = [re.escape(w.encode()) for w in phrase.split()]
        body = rb"[^%s]+" % WORD
        found.append((label, max(phrase.split(), key=len).encode(), re.compile(
            rb"(?<![%s])(?=%s(?![%s]))" % (WORD, body.join(words), WORD))))
    return found


def detect(text: bytes, rules: list[Rule], keywords: set[bytes]) -> list[tuple[int, int, Rule]]:
    """(start, end, rule) of the detections in a lower-cased text that no other one contains.
    ``keywords`` are those of all rules.

    Of two detections of the same place, the one of higher priority stays, then the one whose
    rule comes first.
    """
    plain = squeezed(text)
    present = {word for word in keywords if word in plain}
    if not present:
        return []
    found = [(m.start(), -m.end(), r.priority, order) for order, r in enumerate(rules)
             if not present.isdisjoint(r.keywords) for m in r.pattern.finditer(text)]
    kept: list[tuple[int, int, Rule]] = []
    reach: dict[int, int] = {}  # by priority, the furthest end of a detection that began before
    for start, end, priority, order in sorted(found):
        if all(-end > e for p, e in reach.items() if p <= priority):
            kept.append((start, -end, rules[order]))
        reach[priority] = max(reach.get(priority, 0), -end)
    return kept


RESULT = pa.struct([
    ("n_words", pa.int64()), ("n_phrases", pa.int64()), ("first_word", pa.int64()),
    ("last_word", pa.int64()), ("phrase_labels", pa.list_(pa.string())),
    ("labels", pa.list_(pa.string())), ("score", pa.float64()),
    ("spans", pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))),
])


def scan(column: pa.Array, rules: list[Rule], phrases: list) -> pa.Array:
    keywords = {word for r in rules for word in r.keywords}
    rows = []
    for data, offsets in pieces(column):
        data = LOWER[data]
        starts, _, first = spans(data, offsets, ALNUM)
        whole = data.tobytes()
        for i, (low, high) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
            text = whole[low:high]
            at = [(m.start(), label) for label, word, pattern in phrases if word in text
                  for m in pattern.finditer(text)]
            found = detect(text, rules, keywords)
            named = sorted({label for _, label in at})
            row = {"n_words": int(first[i + 1] - first[i]), "n_phrases": len(at),
                   "phrase_labels": named,
                   "labels": sorted({*named, *(r.label for _, _, r in found)}),
                   "score": max([0.9 if at else 0.0, *(r.score for _, _, r in found)]),
                   "spans": [{"label": r.label, "start": s, "end": e} for s, e, r in found]}
            if at:
                place = np.searchsorted(starts, [low + p for p, _ in at]) - first[i]
                row |= {"first_word": int(place.min()), "last_word": int(place.max())}
            rows.append(row)
    return pa.array(rows, RESULT)


def license_scan(documents: DataFrame, key: str = "doc_id", text: str = "text",
                 phrases: dict[str, str] = PHRASES) -> DataFrame:
    """(key, n_words, n_phrases, first_word, last_word, phrase_labels, labels, score, spans) per
    row of ``documents``.

    ``phrase_labels`` are those of the ``phrases`` found, at ``n_phrases`` places from word
    ``first_word`` to ``last_word``, counted from 0; ``labels`` adds those of the signature
    rules, whose places in the text's UTF-8 bytes ``spans`` lists. ``score`` is the certainty
    of the surest detection. A null or empty text has no words, labels or places and scores 0.
    Repeated rows are each scanned; other columns are ignored.
    """
    bounded_batches(documents.sparkSession)

    @F.arrow_udf("n_words long, n_phrases long, first_word long, last_word long, "
                 "phrase_labels array<string>, labels array<string>, score double, "
                 "spans array<struct<label:string,start:long,end:long>>")
    def scanned(column: pa.Array) -> pa.Array:
        return scan(column, signature_rules(), phrase_rules(phrases))

    return documents.select(F.col(key), scanned(F.col(text)).alias("s")).select(key, "s.*")
