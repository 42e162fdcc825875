"""Recognising software and content licences by their sentences.

Sentences are normalised (lower case, no punctuation, comment marks or articles, no
copyright holder, one wording for "is released under") and looked up among known licence
sentences, also joined with the parts that follow, as marks and line breaks inside a
sentence split it.  Licence names count as headings, in notices and as SPDX tags.  The identifiers found, in order,
are matched against rules: sequences of identifiers that make up a licence text or a
notice.  Longer rules go first, so that parts of a longer licence are not reported too.

Everything is built from Spark's own column functions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words without which no known sentence can occur.
HINT = r"(?i)licen[sc]e|copyright|warrant|permission|redistribut|rights\W+reserved|creative\W+commons|public\W+domain|cc\W+by|cc0|liable|(?:released|distributed|available|published|provided)\W+under\W"

#: Known sentences of public licences and notices, by identifier.
SENTENCES = {
    "copyright": ["Copyright"],
    "rights": ["All rights reserved."],
    "apache2-notice": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License");'
        " you may not use this file except in compliance with the License.",
    ],
    "apache2-copy": ["You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"],
    "apache2-warranty": [
        "Unless required by applicable law or agreed to in writing, software distributed under the License is"
        ' distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.'
    ],
    "apache2-limits": [
        "See the License for the specific language governing permissions and limitations under the License."
    ],
    "mit-notice": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "This project is licensed under the MIT License.",
    ],
    "mit-grant": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction, including without'
        " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of"
        " the Software, and to permit persons to whom the Software is furnished to do so, subject to the following"
        " conditions:"
    ],
    "mit-condition": [
        "The above copyright notice and this permission notice shall be included in all copies or substantial"
        " portions of the Software."
    ],
    "mit-warranty": [
        'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED'
        " TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."
    ],
    "mit-liability": [
        "IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY,"
        " WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE"
        " OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
    ],
    "isc-grant": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ],
    "isc-warranty": [
        'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE'
        " INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS."
    ],
    "bsd-grant": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met:"
    ],
    "bsd-source": [
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the"
        " following disclaimer."
    ],
    "bsd-binary": [
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the"
        " following disclaimer in the documentation and/or other materials provided with the distribution."
    ],
    "bsd-names": [
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote"
        " products derived from this software without specific prior written permission."
    ],
    "gpl3-notice": [
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU General Public License, version 3.",
    ],
    "gpl3-grant": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation, either version 3 of the License, or (at your"
        " option) any later version."
    ],
    "gpl2-grant": [
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation; either version 2 of the License, or (at your"
        " option) any later version."
    ],
    "gpl-warranty": [
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the"
        " implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
        "This library is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the"
        " implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    ],
    "gpl-details": ["See the GNU General Public License for more details."],
    "lgpl3-notice": [
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "Licensed under the GNU Lesser General Public License, version 3.",
    ],
    "lgpl3-grant": [
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General"
        " Public License as published by the Free Software Foundation, either version 3 of the License, or (at your"
        " option) any later version.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General"
        " Public License as published by the Free Software Foundation, either version 3 of the License, or (at your"
        " option) any later version.",
    ],
    "lgpl21-notice": [
        "This work is licensed under the GNU Lesser General Public License, version 2.1.",
        "Licensed under the GNU Lesser General Public License, version 2.1.",
    ],
    "lgpl21-grant": [
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General"
        " Public License as published by the Free Software Foundation, either version 2.1 of the License, or (at your"
        " option) any later version.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General"
        " Public License as published by the Free Software Foundation, either version 2.1 of the License, or (at your"
        " option) any later version.",
    ],
    "lgpl2-grant": [
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Library General"
        " Public License as published by the Free Software Foundation, either version 2 of the License, or (at your"
        " option) any later version.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Library General"
        " Public License as published by the Free Software Foundation, either version 2 of the License, or (at your"
        " option) any later version.",
    ],
    "agpl3-notice": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "Licensed under the GNU Affero General Public License, version 3.",
    ],
    "agpl3-grant": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General"
        " Public License as published by the Free Software Foundation, either version 3 of the License, or (at your"
        " option) any later version.",
    ],
    "lgpl-details": [
        "See the GNU Lesser General Public License for more details.",
        "See the GNU Library General Public License for more details.",
    ],
    "agpl-details": ["See the GNU Affero General Public License for more details."],
    "boost1-notice": ["Distributed under the Boost Software License, Version 1.0."],
    "epl2-notice": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"
        " which is available at https://www.eclipse.org/legal/epl-2.0/"
    ],
    "zlib-warranty": ["This software is provided 'as-is', without any express or implied warranty."],
    "zlib-liability": [
        "In no event will the authors be held liable for any damages arising from the use of this software."
    ],
    "mpl2-notice": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0.",
    ],
    "cc-by-nc4": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "cc-by4": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "cc-by-sa4": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "cc0": ["To the extent possible under law, the author has waived all copyright and related rights to this work."],
    "unlicense": ["This is free and unencumbered software released into the public domain."],
}

#: Licences and the identifier sequences that state them.
RULES = (
    ("Apache-2.0", "apache2-notice apache2-copy apache2-warranty apache2-limits"),
    ("Apache-2.0", "apache2-notice apache2-copy"),
    ("Apache-2.0", "apache2-notice"),
    ("MIT", "mit-notice mit-grant mit-condition mit-warranty mit-liability"),
    ("MIT", "mit-grant mit-condition mit-warranty mit-liability"),
    ("MIT", "mit-grant mit-condition mit-warranty"),
    ("MIT", "mit-notice"),
    ("ISC", "isc-grant isc-warranty"),
    ("BSD-3-Clause", "bsd-grant bsd-source bsd-binary bsd-names"),
    ("BSD-2-Clause", "bsd-grant bsd-source bsd-binary"),
    ("GPL-3.0", "gpl3-grant gpl-warranty gpl-details"),
    ("GPL-3.0", "gpl3-grant gpl-warranty"),
    ("GPL-3.0", "gpl3-grant"),
    ("GPL-3.0", "gpl3-notice"),
    ("GPL-2.0", "gpl2-grant gpl-warranty gpl-details"),
    ("GPL-2.0", "gpl2-grant gpl-warranty"),
    ("GPL-2.0", "gpl2-grant"),
    ("LGPL-3.0", "lgpl3-grant gpl-warranty lgpl-details"),
    ("LGPL-3.0", "lgpl3-grant gpl-warranty"),
    ("LGPL-3.0", "lgpl3-grant"),
    ("LGPL-3.0", "lgpl3-notice"),
    ("LGPL-2.1", "lgpl21-grant gpl-warranty lgpl-details"),
    ("LGPL-2.1", "lgpl21-grant gpl-warranty"),
    ("LGPL-2.1", "lgpl21-grant"),
    ("LGPL-2.1", "lgpl21-notice"),
    ("LGPL-2.0", "lgpl2-grant gpl-warranty lgpl-details"),
    ("LGPL-2.0", "lgpl2-grant gpl-warranty"),
    ("LGPL-2.0", "lgpl2-grant"),
    ("AGPL-3.0", "agpl3-grant gpl-warranty agpl-details"),
    ("AGPL-3.0", "agpl3-grant gpl-warranty"),
    ("AGPL-3.0", "agpl3-grant"),
    ("AGPL-3.0", "agpl3-notice"),
    ("MPL-2.0", "mpl2-notice"),
    ("EPL-2.0", "epl2-notice"),
    ("BSL-1.0", "boost1-notice"),
    ("Zlib", "zlib-warranty zlib-liability"),
    ("CC-BY-NC-4.0", "cc-by-nc4"),
    ("CC-BY-SA-4.0", "cc-by-sa4"),
    ("CC-BY-4.0", "cc-by4"),
    ("CC0-1.0", "cc0"),
    ("Unlicense", "unlicense"),
    ("all-rights-reserved", "copyright rights"),
    ("all-rights-reserved", "rights"),
)

#: Licences with their version and names.  A name without "license" counts only after "under" or "license".
NAMES = (
    ("0BSD", "", ["BSD Zero Clause License"]),
    ("AGPL-3.0", "3", ["GNU Affero General Public License", "GNU AGPL", "AGPL"]),
    ("Apache-2.0", "2.0", ["Apache License", "Apache Software License", "Apache"]),
    ("Artistic-2.0", "2.0", ["Artistic License"]),
    ("BSD-2-Clause", "", ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"]),
    ("BSD-3-Clause", "", ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"]),
    ("BSL-1.0", "1.0", ["Boost Software License"]),
    ("CC-BY-4.0", "4.0", ["CC BY", "Creative Commons Attribution"]),
    ("CC-BY-NC-4.0", "4.0", ["CC BY-NC", "Creative Commons Attribution-NonCommercial"]),
    ("CC-BY-NC-ND-4.0", "4.0", ["CC BY-NC-ND", "Creative Commons Attribution-NonCommercial-NoDerivatives"]),
    ("CC-BY-NC-SA-4.0", "4.0", ["CC BY-NC-SA", "Creative Commons Attribution-NonCommercial-ShareAlike"]),
    ("CC-BY-ND-4.0", "4.0", ["CC BY-ND", "Creative Commons Attribution-NoDerivatives"]),
    ("CC-BY-SA-4.0", "4.0", ["CC BY-SA", "Creative Commons Attribution-ShareAlike"]),
    ("CC0-1.0", "1.0", ["CC0", "Creative Commons Zero"]),
    ("EPL-2.0", "2.0", ["Eclipse Public License"]),
    ("EUPL-1.2", "1.2", ["European Union Public Licence"]),
    ("GPL-2.0", "2", ["GNU General Public License", "GNU GPL", "GPL"]),
    ("GPL-3.0", "3", ["GNU General Public License", "GNU GPL", "GPL"]),
    ("ISC", "", ["ISC License", "ISC"]),
    ("LGPL-2.1", "2.1", ["GNU Lesser General Public License", "GNU LGPL", "LGPL"]),
    ("LGPL-3.0", "3", ["GNU Lesser General Public License", "GNU LGPL", "LGPL"]),
    ("MIT", "", ["MIT License", "MIT License (MIT)", "MIT"]),
    ("MPL-2.0", "2.0", ["Mozilla Public License", "MPL"]),
    ("OFL-1.1", "1.1", ["SIL Open Font License"]),
    ("Unlicense", "", ["Unlicense"]),
    ("Zlib", "", ["zlib License"]),
)

#: Headings of full licence texts that say more than name and version.
HEADINGS = {
    "AGPL-3.0": ["GNU Affero General Public License Version 3, 19 November 2007"],
    "Apache-2.0": [
        "Apache License Version 2.0, January 2004",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
        "Apache License Version 2.0, January 2004 https://www.apache.org/licenses/",
    ],
    "BSL-1.0": ["Boost Software License - Version 1.0 - August 17th, 2003"],
    "CC0-1.0": ["CC0 1.0 Universal", "Creative Commons Legal Code CC0 1.0 Universal"],
    "GPL-2.0": ["GNU General Public License Version 2, June 1991"],
    "GPL-3.0": ["GNU General Public License Version 3, 29 June 2007"],
    "LGPL-2.1": ["GNU Lesser General Public License Version 2.1, February 1999"],
    "LGPL-3.0": ["GNU Lesser General Public License Version 3, 29 June 2007"],
    "OFL-1.1": ["SIL Open Font License Version 1.1 - 26 February 2007"],
}

#: A licence tag of a source file with its expression.
TAG = r"(?i:SPDX-License-Identifier):[ \t]*(\(*[\w.+-]+\)*(?:[ \t]+(?:OR|AND|WITH)[ \t]+\(*[\w.+-]+\)*)*)"

#: Wordings that mean the same, and what they become, in this order.
SAME_WORDS = (
    (r"\b(?:the|an?) |(?:^| )(?:the|an?)$", ""),
    (r"\blicence", "license"),
    (
        r"^(?:(?:[a-z0-9]+ ){1,6}(?:is|are) )?(?:dual |made )?"
        r"(?:licensed|released|distributed|published|provided|available) under (?:terms (?:and conditions )?of )?",
        "under ",
    ),
    (r"^(under .*?) (?:or (?:at your option )?(?:any )?later(?: versions?)?|see .*|as (?:found|described|stated) .*)$", "$1"),
)

#: A text is split at a mark before white space, at a line without words, and before a line that opens a notice.
SENTENCE_END = (
    r"(?<=[.!?:])\s+|\n[^\p{L}\p{N}\n]*\n|\n(?=\W*(?i:licensed|released|permission is|permission to|copyright|redistribution|"
    r"the above|the software is|in no event|neither the|this (?:work|program|project|source code|is free)|"
    r"all rights|unless required|you may obtain|see the|to the extent))"
)


def _normalised(sentence: Column) -> Column:
    """Lower-case words of a sentence in one wording; of a copyright line only that word."""
    words = F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))
    plain = F.regexp_replace(words, "^([0-9]|[a-z]) (?=redistributions|neither)", "")
    for pattern, same in SAME_WORDS:
        plain = F.regexp_replace(plain, pattern, same)
    return F.when(words.rlike("^(c )?copyright( c)?( [0-9]{4}.*)?$"), "copyright").otherwise(plain)


def _normalised_text(sentence: str) -> str:
    """What ``_normalised`` gives for a known sentence."""
    words = re.sub(r"[\W_]+", " ", sentence.lower()).strip()
    for pattern, same in SAME_WORDS:
        words = re.sub(pattern, same.replace("$1", r"\1"), words)
    return words


def _spellings(version: str, name: str) -> list[str]:
    """A licence name with its version, as people write it."""
    if not version:
        return [name]
    numbers = [version] if "." in version else [version, version + ".0"]
    short = [f"{name} {n} license" for n in numbers if "license" not in name.lower()]
    long = [f"{name} {mark}{n}" for n in numbers for mark in ("", "v", "v ", "version ")]
    glued = [f"{name}v{n}" for n in numbers if name.endswith("GPL")]
    public = [f"{name} {n} {x}" for n in numbers for x in ("International License", "International", "International Public License")]
    return short + long + glued + (public if name.startswith(("CC BY", "Creative")) else [])


def known_sentences() -> dict[str, str]:
    """Identifier by normalised sentence: full sentences, names, headings and tags."""
    known = {_normalised_text(x): name for name, variants in SENTENCES.items() for x in variants}
    for licence, version, names in NAMES:
        identifier = f"name-{licence}"
        for spelling in (x for name in names for x in _spellings(version, name)):
            titled = re.search("licen[sc]e", spelling.lower())
            for sentence in [spelling] if titled else [f"license {spelling}"]:
                known.setdefault(_normalised_text(sentence), identifier)
            known.setdefault(_normalised_text(f"licensed under {spelling}"), identifier)
        for heading in HEADINGS.get(licence, []):
            known.setdefault(_normalised_text(heading), identifier)
        for ending in ("", " only", " or later"):
            known.setdefault(_normalised_text(f"spdx {licence}{ending}"), identifier)
    return known


def recognise_licenses(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Per document: ``doc_id``, ``licenses``, ``sentences`` and ``unmatched``.

    ``licenses`` are the distinct licences in order of appearance, ``sentences`` the
    identifiers of known sentences in order, and ``unmatched`` how many of these belong to
    no complete rule.  Null and empty texts, like all others without a known sentence,
    have empty arrays.  Repeated rows are read one by one.
    """
    none = F.expr("cast(array() as array<string>)")
    marked = F.regexp_replace(text, TAG, "\n\nspdx $1\n\n")
    parts = F.when(F.col(text).rlike(HINT), F.split(marked, SENTENCE_END)).otherwise(none)
    sentences = known_sentences()
    known = F.str_to_map(F.lit("\n".join(f"{x}={name}" for x, name in sentences.items())), F.lit("\n"), F.lit("="))
    words = [x.split(" ") for x in sentences]
    beginnings = sorted({" ".join(x[:n]) for x in words for n in range(1, len(x) + 1)})
    # Every part holds a word, so a known sentence has no more parts than words.
    lengths = F.sequence(F.lit(max(map(len, words))), F.lit(1), F.lit(-1))
    joined = lambda i: F.transform(
        F.filter(lengths, lambda n: i + n <= F.size("parts")),
        lambda n: F.try_element_at(known, F.array_join(F.slice("parts", i + 1, n), " ")),
    )
    names = F.transform(
        "parts",
        lambda part, i: F.when(part.isin(beginnings), F.try_element_at(F.filter(joined(i), lambda x: x.isNotNull()), F.lit(1))),
    )
    # The licences of one tag are parts of their own.
    tagged = lambda part: F.when(
        part.startswith("spdx "),
        F.transform(F.split(F.substr(part, F.lit(6)), " (?:or(?! later)|and|with) "), lambda x: F.concat(F.lit("spdx "), x)),
    ).otherwise(F.array(part))
    rules = RULES + tuple((licence, f"name-{licence}") for licence, _, _ in NAMES)
    ordered = sorted(rules, key=lambda rule: -len(rule[1].split()))
    pattern = "(?<= )(?:" + "|".join(re.escape(rule) for _, rule in ordered) + ")(?= )"
    licence = F.create_map(*(F.lit(x) for name, rule in rules for x in (rule, name)))
    return (
        docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(parts, none).alias("parts"))
        .withColumn("parts", F.filter(F.transform("parts", _normalised), lambda part: part != ""))
        .withColumn("parts", F.flatten(F.transform("parts", tagged)))
        .select("doc_id", F.filter(names, lambda name: name.isNotNull()).alias("sentences"))
        .withColumn(
            "rules", F.regexp_extract_all(F.concat(F.lit(" "), F.array_join("sentences", " "), F.lit(" ")), F.lit(pattern), F.lit(0))
        )
        .select(
            "doc_id",
            F.array_distinct(F.transform("rules", lambda rule: F.try_element_at(licence, rule))).alias("licenses"),
            "sentences",
            (
                F.size("sentences") - F.aggregate("rules", F.lit(0), lambda n, rule: n + F.size(F.split(rule, " ")))
            ).alias("unmatched"),
        )
    )
