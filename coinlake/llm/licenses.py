"""Licence notices in texts, by ordered signature rules.

Signatures of permission texts and file headers come first, then every licence by
name in every form of notice. A rule runs only on texts that hold one of its keywords.
Of two findings where one lies inside the other, the rule that comes first in order
wins. Words may stand apart by any white space, with comment marks at line starts.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlake.llm.wordbytes import ALNUM, blocks, group_counts, join, spans, utf8

# Sentences of permission texts and file headers: label, a word that each match holds, expression in lower case.
# Those that hold others come first.
SIGNATURES = (
    ("agpl-3", "affero", r"gnu affero general public license,? as published by the free software foundation[,;:]? (?:either )?version 3"),
    ("lgpl-2.1", "lesser", r"gnu lesser general public license,? as published by the free software foundation[,;:]? (?:either )?version 2\.1"),
    ("lgpl-3", "lesser", r"gnu lesser general public license,? as published by the free software foundation[,;:]? (?:either )?version 3"),
    ("lgpl-2", "library", r"gnu library general public license,? as published by the free software foundation[,;:]? (?:either )?version 2"),
    ("gpl-3", "general", r"gnu general public license,? as published by the free software foundation[,;:]? (?:either )?version 3"),
    ("gpl-2", "general", r"gnu general public license,? as published by the free software foundation[,;:]? (?:either )?version 2"),
    ("agpl-3", "affero", r"gnu affero general public license version 3, 19 november 2007"),
    ("lgpl-3", "lesser", r"gnu lesser general public license version 3, 29 june 2007"),
    ("lgpl-2.1", "lesser", r"gnu lesser general public license version 2\.1, february 1999"),
    ("gpl-3", "general", r"gnu general public license version 3, 29 june 2007"),
    ("gpl-2", "general", r"gnu general public license version 2, june 1991"),
    ("gfdl", "documentation", r"copy, distribute and/or modify this document under the terms of the gnu free documentation license"),
    ("boost-1", "organization", r"permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software"),
    ("mit", "hereby", r"permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("json", "evil", r"the software shall be used for good, not evil"),
    ("bsd-4", "redistribution", r"redistribution and use in source and binary forms, with or without modification, are permitted "
                                r"provided that.{1,2000}?all advertising materials mentioning features or use of this software"),
    ("bsd-3", "redistribution", r"redistribution and use in source and binary forms, with or without modification, are permitted "
                                r"provided that.{1,2000}?may be used to endorse or promote products derived from this software"),
    ("bsd-2", "redistribution", r"redistribution and use in source and binary forms, with or without modification, are permitted "
                                r"provided that.{1,1000}?materials provided with the distribution\. this software is provided"),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("isc", "fee", r"use, copy, modify,? and(?:/or)? distribute this software for any purpose with or without fee is hereby granted, "
                   r"provided that the above copyright notice"),
    ("0bsd", "fee", r"use, copy, modify,? and(?:/or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("postgresql", "agreement", r"distribute this software and its documentation for any purpose, without fee, and without a written agreement"),
    ("hpnd", "fee", r"distribute this software and its documentation for any purpose (?:and )?without fee is hereby granted"),
    ("zlib", "as-is", r"this software is provided ['\"]as-is['\"], without any express or implied warranty\. in no event will the authors"),
    ("apache-2", "apache", r"apache license version 2\.0, january 2004"),
    ("apache-2", "apache", r"apache\.org/licenses/license-2\.0"),
    ("apache-1.1", "apache", r"this product includes software developed by the apache software foundation"),
    ("openssl", "openssl", r"this product includes software developed by the openssl project"),
    ("mpl-2", "mozilla", r"this source code form is subject to the terms of the mozilla public license, v\. 2\.0"),
    ("mpl-1.1", "mozilla", r"the contents of this file are subject to the mozilla public license version 1\.1"),
    ("epl-2", "accompanying", r"the accompanying materials are made available under the terms of the eclipse public license (?:v(?:ersion )?)?2\.0"),
    ("epl-1", "accompanying", r"the accompanying materials are made available under the terms of the eclipse public license (?:v(?:ersion )?)?1\.0"),
    ("cddl-1", "development", r"subject to the terms of the common development and distribution license"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("wtfpl", "fuck", r"do what the fuck you want to public license"),
    ("beerware", "retain", r"as long as you retain this notice you can do whatever you want with this stuff"),
    ("ofl-1.1", "font", r"this font software is licensed under the sil open font license, version 1\.1"),
    ("python-2", "psf", r"psf is making python available to licensee"),
    ("ncsa", "ncsa", r"university of illinois/ncsa open source license"),
    ("ms-pl", "microsoft", r"microsoft public license"),
    ("sspl-1", "server", r"server side public license"),
    ("busl-1.1", "business", r"business source license 1\.1"),
    ("elastic-2", "elastic", r"elastic license 2\.0"),
    ("afl-3", "academic", r"academic free license,? v(?:ersion )?\.? ?3\.0"),
    ("osl-3", "open", r"open software license,? v(?:ersion )?\.? ?3\.0"),
    ("cc0-1", "waived", r"to the extent possible under law,.{1,200}?waived all copyright"),
    ("cc0-1", "creativecommons", r"creativecommons\.org/publicdomain/zero/1\.0"),
    ("cc-by-nc-nd", "creativecommons", r"creativecommons\.org/licenses/by-nc-nd/[1-4]\.[05]"),
    ("cc-by-nc-sa", "creativecommons", r"creativecommons\.org/licenses/by-nc-sa/[1-4]\.[05]"),
    ("cc-by-nc", "creativecommons", r"creativecommons\.org/licenses/by-nc/[1-4]\.[05]"),
    ("cc-by-nd", "creativecommons", r"creativecommons\.org/licenses/by-nd/[1-4]\.[05]"),
    ("cc-by-sa", "creativecommons", r"creativecommons\.org/licenses/by-sa/[1-4]\.[05]"),
    ("cc-by", "creativecommons", r"creativecommons\.org/licenses/by/[1-4]\.[05]"),
    ("public-domain", "domain", r"(?:is|has been|are) (?:hereby )?(?:placed|released|dedicated) (?:in|into|to) the public domain"),
    ("proprietary", "prohibited", r"unauthori[sz]ed copying of this file,? via any medium,? is strictly prohibited"),
    ("proprietary", "reproduced", r"no part of this (?:publication|book|document|work) may be reproduced"),
)

# Label, keywords, expression for the name in lower case. Every match holds one of the keywords. More exact names
# come first.
LICENSES = (
    ("agpl-3", "affero agpl", r"(?:gnu )?affero general public licen[sc]e,?(?: v(?:ersion )?3(?:\.0)?)?|agpl-?v?3(?:\.0)?"),
    ("lgpl-2.1", "2.1", r"(?:gnu )?(?:lesser|library) general public licen[sc]e,? v(?:ersion )?2\.1|lgpl-?v?2\.1"),
    ("lgpl-3", "3", r"(?:gnu )?lesser general public licen[sc]e,? v(?:ersion )?3(?:\.0)?|lgpl-?v?3(?:\.0)?"),
    ("gpl-3", "3", r"(?:gnu )?general public licen[sc]e,? v(?:ersion )?3(?:\.0)?|(?:gnu )?gpl ?-?v?3(?:\.0)?"),
    ("gpl-2", "2", r"(?:gnu )?general public licen[sc]e,? v(?:ersion )?2(?:\.0)?|(?:gnu )?gpl ?-?v?2(?:\.0)?"),
    ("gpl", "g", r"gnu general public licen[sc]e|gnu gpl"),
    ("apache-2", "apache", r"apache(?: software)? licen[sc]e,? v(?:ersion )?2(?:\.0)?|apache[- ]2(?:\.0)?"),
    ("apache-1.1", "apache", r"apache(?: software)? licen[sc]e,? v(?:ersion )?1\.1|apache-1\.1"),
    ("mit", "mit", r"(?:expat/)?mit(?: licen[sc]e)?"),
    ("bsd-2", "bsd", r"(?:simplified bsd|bsd[- ]2[- ]clause|2-clause bsd)(?: licen[sc]e)?"),
    ("bsd-3", "bsd", r"(?:new bsd|modified bsd|bsd[- ]3[- ]clause|3-clause bsd)(?: licen[sc]e)?"),
    ("bsd-4", "bsd", r"(?:original bsd|bsd[- ]4[- ]clause|4-clause bsd)(?: licen[sc]e)?"),
    ("bsd", "bsd", r"bsd licen[sc]e"),
    ("isc", "isc", r"isc(?: licen[sc]e)?"),
    ("mpl-2", "2", r"mozilla public licen[sc]e,? v(?:ersion )?2\.0|mpl[- ]?2(?:\.0)?"),
    ("mpl-1.1", "1.1", r"mozilla public licen[sc]e,? v(?:ersion )?1\.1|mpl[- ]?1\.1"),
    ("epl-2", "2", r"eclipse public licen[sc]e,? (?:- )?v(?:ersion )?2\.0|epl-2\.0"),
    ("epl-1", "1", r"eclipse public licen[sc]e,? (?:- )?v(?:ersion )?1\.0|epl-1\.0"),
    ("cddl-1", "development cddl", r"common development and distribution licen[sc]e(?:,? v(?:ersion )?1\.0)?|cddl-1\.0"),
    ("eupl-1.2", "1.2", r"european union public licen[sc]e,? v(?:ersion )?\.? ?1\.2|eupl-1\.2"),
    ("artistic-2", "artistic", r"artistic licen[sc]e,? (?:v(?:ersion )?)?2(?:\.0)?|artistic-2\.0"),
    ("artistic-1", "artistic", r"artistic licen[sc]e,? (?:v(?:ersion )?)?1(?:\.0)?|artistic-1\.0"),
    ("boost-1", "boost bsl", r"boost software licen[sc]e(?:,? v(?:ersion )?1\.0)?|bsl-1\.0"),
    ("zlib", "zlib", r"zlib(?:/libpng)?(?: licen[sc]e)?"),
    ("unlicense", "unlicense", r"(?:the )?unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("postgresql", "postgresql", r"postgresql(?: licen[sc]e)?"),
    ("python-2", "python psf", r"python software foundation licen[sc]e(?:,? v(?:ersion )?2)?|psf-2\.0|python-2\.0"),
    ("openssl", "openssl", r"openssl(?: licen[sc]e)?"),
    ("ofl-1.1", "font ofl", r"sil open font licen[sc]e(?:,? v(?:ersion )?1\.1)?|ofl-1\.1"),
    ("odbl-1", "database odbl", r"open (?:data commons open )?database licen[sc]e(?: v?1\.0)?|odbl(?:-1\.0)?"),
    ("cc0-1", "cc0 zero", r"cc0(?:[- ]1\.0)?(?: universal)?|creative commons zero(?: v?1\.0)?(?: universal)?"),
    ("cc-by-nc-nd", "n", r"cc[- ]by-nc-nd(?:[- ][1-4]\.0)?|creative commons attribution[- ]noncommercial[- ]noderiv(?:ative)?s"),
    ("cc-by-nc-sa", "n", r"cc[- ]by-nc-sa(?:[- ][1-4]\.0)?|creative commons attribution[- ]noncommercial[- ]share-?alike"),
    ("cc-by-nc", "n", r"cc[- ]by-nc(?:[- ][1-4]\.0)?|creative commons attribution[- ]noncommercial"),
    ("cc-by-nd", "n", r"cc[- ]by-nd(?:[- ][1-4]\.0)?|creative commons attribution[- ]noderiv(?:ative)?s"),
    ("cc-by-sa", "sa share", r"cc[- ]by-sa(?:[- ][1-4]\.0)?|creative commons attribution[- ]share-?alike"),
    ("cc-by", "c", r"cc[- ]by(?:[- ][1-4]\.0)?|creative commons attribution(?: [1-4]\.0)?"),
    ("proprietary", "propriet", r"(?:a |our )?proprietary(?: licen[sc]e)?"),
)

# Name of the form, keywords as above, expression around a licence name, confidence. Earlier forms win. The
# finding is the name alone, so that one identifier line can hold several.
FORMS = (
    ("identifier", "spdx", r"spdx-licen[sc]e-identifier:\s*(?:\(*[a-z0-9.+-]+\)*\s+(?:or|and|with)\s+)*?\(*{name}", 1.0),
    ("grant", "under", r"(?:licen[sc]ed|released|distributed|available|published|provided|covered) under "
                       r"(?:the |an? )?(?:terms of )?(?:the |an? )?{name}", 0.95),
    ("terms", "terms", r"(?:subject to|under) the terms (?:and conditions )?of the {name}", 0.9),
    ("field", "licen", r"licen[sc]es?\s*[:=]\s*[\"']?(?:the )?{name}", 0.85),
    ("see", "see", r"see (?:the )?{name} for (?:more )?details", 0.8),
    ("notice", "under covered", r"(?:this|the) (?:work|software|file|text|document|program|code|data) is "
                                r"(?:under|covered by) (?:the )?{name}", 0.8),
)

# Phrases whose words must follow each other, whatever stands between them, and their labels.
PHRASES = (
    ("under the mit license", "mit"),
    ("apache license version 2", "apache-2"),
    ("cc by nc", "cc-by-nc"),
)

_WORD = rb"[0-9a-z\x80-\xff]"
_GAP = rb"[^0-9a-z\x80-\xff]+"
_SPACE = r"(?:\s+(?:(?:[#*;%|>!/]+|--+)\s+)*)"  # white space, over line breaks with comment marks


def _compiled(expression: str) -> re.Pattern:
    """An expression for whole words, in which a space stands for any white space."""
    spaced = re.sub(r"\[[^]]*\]| ", lambda m: _SPACE if m[0] == " " else m[0].replace(" ", r"\s"), expression)
    return re.compile(rb"(?<!" + _WORD + rb")(?:" + spaced.encode() + rb")(?!" + _WORD + rb")", re.DOTALL)


@lru_cache(maxsize=1)
def _rules() -> tuple[list, list]:
    """Compiled signature rules in order of priority, and compiled phrases.

    A rule is (label, form, keywords of the form, keywords of the label, confidence, expression).
    """
    rules = [(label, "text", [keyword.encode()], [keyword.encode()], 1.0, _compiled(sentence))
             for label, keyword, sentence in SIGNATURES]
    rules += [(label, form, key.encode().split(), keywords.encode().split(), confidence, _compiled(around.replace("{name}", f"(?P<name>{name})")))
              for form, key, around, confidence in FORMS for label, keywords, name in LICENSES]
    phrases = [(label, phrase.split()[-1].encode(), re.compile(
        rb"(?<!" + _WORD + rb")" + _GAP.join(w.encode() for w in phrase.split()) + rb"(?!" + _WORD + rb")"))
        for phrase, label in PHRASES]
    return rules, phrases


def scan(text: bytes, filtered: bool = True) -> tuple[list[tuple[int, str]], list[dict]]:
    """Places of phrases (position, label), and findings of the rules, in lower-case UTF-8.

    Without ``filtered`` every rule runs, whatever keywords the text holds; the findings are the same.
    """
    rules, phrases = _rules()
    places = [(m.start(), label) for label, keyword, rule in phrases if keyword in text for m in rule.finditer(text)]
    held = {k: k in text for k in _keywords()} if filtered else {}
    kept: list[dict] = []
    for label, form, form_keys, keywords, confidence, rule in rules:
        if filtered and not (any(map(held.get, form_keys)) and any(map(held.get, keywords))):
            continue
        for m in rule.finditer(text):
            start, end = m.span("name" if "name" in rule.groupindex else 0)
            if not any(k["start"] <= start and end <= k["end"] or start <= k["start"] and k["end"] <= end for k in kept):
                kept.append({"label": label, "form": form, "start": start, "end": end, "confidence": confidence})
    return sorted(places), sorted(kept, key=lambda k: k["start"])


@lru_cache(maxsize=1)
def _keywords() -> frozenset[bytes]:
    return frozenset(k for rule in _rules()[0] for k in (*rule[2], *rule[3]))


_FOUND = ("struct<n_words:long, places:array<struct<word:long,label:string>>, "
          "notices:array<struct<label:string,form:string,start:long,end:long,confidence:double>>>")


def license_column(text: Column | str) -> Column:
    """Words of a text, phrase places by word number, and licence notices as byte spans.

    A null text is read as an empty one: no words, no places, no notices.
    """
    return F.arrow_udf(_scan_column, _FOUND)(text)


def _scan_column(column: pa.Array) -> pa.Array:
    rows = []
    for texts in blocks([t.lower() for t in utf8(column)]):
        data, firsts = join(texts)
        starts, _ = spans(data, ALNUM)
        ahead = np.cumsum(counts := group_counts(firsts, starts)) - counts
        for text, first, n, skip in zip(texts, firsts.tolist(), counts.tolist(), ahead.tolist()):
            places, notices = scan(text)
            rows.append({"n_words": n, "notices": notices,
                         "places": [{"word": int(np.searchsorted(starts, first + at)) - skip, "label": label}
                                    for at, label in places]})
    place = pa.struct([("word", pa.int64()), ("label", pa.string())])
    notice = pa.struct([("label", pa.string()), ("form", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                        ("confidence", pa.float64())])
    return pa.array(rows, pa.struct([("n_words", pa.int64()), ("places", pa.list_(place)),
                                     ("notices", pa.list_(notice))]))


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Licence labels of every document, with the places of the plain phrases. No documents give no rows."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    found = docs.select("doc_id", license_column("text").alias("f")).select("doc_id", "f.*")
    base, more = F.col("places.label"), F.col("notices.label")
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    sure = F.greatest(F.coalesce(F.array_max("notices.confidence"), F.lit(0.0)),
                      F.when(F.size("places") > 0, 0.9).otherwise(0.0))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places.word").alias("first_word"), F.array_max("places.word").alias("last_word"),
        joined(base).alias("base_labels"), joined(F.concat(base, more)).alias("labels"), sure.alias("score"))
