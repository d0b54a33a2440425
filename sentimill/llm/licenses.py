"""Recognising licences by their sentences.

Texts are normalised to plain words, so that line breaks and comment marks do
not matter. Known wordings are replaced by their identifiers wherever they
stand between whole words, and the order in which identifiers follow one another
decides which licence was stated. A rule may name sentences that must come in
that order, with other text between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentimill.llm.storage import texts

# Identifier and wording of licence sentences, in lower case without punctuation.
SENTENCES = (
    ("apache-notice", "licensed under the apache license version 2 0"),
    ("apache-compliance", "you may not use this file except in compliance with the license"),
    ("apache-copy", "you may obtain a copy of the license at http www apache org licenses license 2 0"),
    ("apache-as-is", "unless required by applicable law or agreed to in writing software distributed under the license "
                     "is distributed on an as is basis without warranties or conditions of any kind either express or implied"),
    ("mit-notice", "released under the mit license"),
    ("mit-notice", "licensed under the mit license"),
    ("mit-grant", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
                  "documentation files the software to deal in the software without restriction including without limitation "
                  "the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to "
                  "permit persons to whom the software is furnished to do so subject to the following conditions"),
    ("mit-condition", "the above copyright notice and this permission notice shall be included in all copies or substantial "
                      "portions of the software"),
    ("bsd-grant", "redistribution and use in source and binary forms with or without modification are permitted provided that "
                  "the following conditions are met"),
    ("bsd-source", "redistributions of source code must retain the above copyright notice this list of conditions and the "
                   "following disclaimer"),
    ("bsd-binary", "redistributions in binary form must reproduce the above copyright notice this list of conditions and the "
                   "following disclaimer in the documentation and or other materials provided with the distribution"),
    ("bsd-names", "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
                  "products derived from this software without specific prior written permission"),
    ("isc-grant", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
                  "granted provided that the above copyright notice and this permission notice appear in all copies"),
    ("gpl-3-notice", "this work is licensed under the gnu general public license version 3"),
    ("gpl-grant", "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
                  "public license as published by the free software foundation either version 3 of the license or at your "
                  "option any later version"),
    ("gpl-warranty", "this program is distributed in the hope that it will be useful but without any warranty without even the "
                     "implied warranty of merchantability or fitness for a particular purpose"),
    ("cc-by-nc-notice", "licensed under cc by nc 4 0"),
    ("cc-by-notice", "licensed under cc by 4 0"),
    ("cc-by-sa-notice", "licensed under cc by sa 4 0"),
    ("mpl-2-notice", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("cc0-notice", "has waived all copyright and related or neighboring rights to"),
    ("unlicense-grant", "this is free and unencumbered software released into the public domain"),
)

# What leads up to the name of a licence in a notice.
_UNDER = (r"(?:(?:licen[sc]ed|released|distributed|available|published|provided|offered|shared|covered|modify it)(?: \w+)? (?:under|by) "
          r"(?:the )?(?:terms (?:and conditions )?of )?(?:the |an? )?|spdx license identifier )")
_LICENCE = "(?: public)?(?: licen[sc]e)?"
_GNU = (("lgpl", "(?:lesser|library) general public licen[sc]e|lgpl", ("2.1", "3.0")), ("agpl", "affero general public licen[sc]e|agpl", ("3.0",)),
        ("gpl", "general public licen[sc]e|gpl", ("2.0", "3.0")))


def _gnu_forms() -> list[tuple[str, str]]:
    """Notices of the GNU licences: by version, those that allow later versions first."""
    forms = []
    for key, name, versions in _GNU:
        for version in versions:
            number = version.removesuffix(".0").replace(".", " ") + ("(?: 0)?" if version.endswith(".0") else "")
            full = (rf"{_UNDER}(?:(?:gnu )?(?:{name})(?: \w?gpl)?(?: as published by the free software foundation)?(?: either)?(?: version)? ?v? ?{number}"
                    rf"|version {number} of the (?:gnu )?(?:{name}))")
            later = r"(?: of the licen[sc]e)?(?: as published by the free software foundation)? (?:or )?(?:at your option )?(?:any )?later(?: version)?"
            short = f"{key}-{version.removesuffix('.0').replace('.', '-')}"
            forms += [(f"{short}-later-notice", full + later), (f"{short}-notice", full + "(?: only)?")]
    return forms


# The heads of full licence texts, with the dates that only these bear.
TITLES = (
    ("LGPL-3.0-only", "gnu lesser general public license version 3 29 june 2007"),
    ("LGPL-2.1-only", "gnu lesser general public license version 2 1 february 1999"),
    ("AGPL-3.0-only", "gnu affero general public license version 3 19 november 2007"),
    ("GPL-3.0-only", "gnu general public license version 3 29 june 2007"),
    ("GPL-2.0-only", "gnu general public license version 2 june 1991"),
    ("Apache-2.0", "apache license version 2 0 january 2004"),
    ("MIT", "(?:the )?mit license(?: mit)? copyright"),
)

# Identifier and pattern of wordings that vary, tried in this order.
FORMS = (
    *((f"{name.lower().replace('.', '-')}-title", wording) for name, wording in TITLES),
    *_gnu_forms(),
    ("bsd-names", "neither the names? of .{1,120}? n?or the names of (?:its|his|her|their) contributors may be used to endorse or promote "
                  "products derived from this software without specific prior written permission"),
    ("isc-grant", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted "
                  "provided that the above copyright notice and this permission notice appear in all copies"),
    ("apache-notice", rf"{_UNDER}apache(?: software)?{_LICENCE}(?: version)? v?2(?: 0)?"),
    ("mit-notice", rf"{_UNDER}(?:mit|expat){_LICENCE}"),
    ("bsd-3-notice", rf"{_UNDER}(?:(?:3|three|new|modified)(?: clause)? bsd|bsd (?:3|three|new|modified)(?: clause)?|(?:3|three) clause){_LICENCE}"),
    ("bsd-2-notice", rf"{_UNDER}(?:(?:2|two|simplified)(?: clause)? bsd|bsd (?:2|two|simplified)(?: clause)?|(?:2|two) clause){_LICENCE}"),
    ("isc-notice", rf"{_UNDER}isc{_LICENCE}"),
    ("mpl-2-notice", rf"{_UNDER}(?:mozilla public licen[sc]e|mpl)(?: version)? ?v? ?2(?: 0)?"),
    ("epl-2-notice", rf"{_UNDER}(?:eclipse public licen[sc]e|epl)(?: version)? ?v? ?2(?: 0)?"),
    ("epl-1-notice", rf"{_UNDER}(?:eclipse public licen[sc]e|epl)(?: version)? ?v? ?1(?: 0)?"),
    ("cc0-notice", rf"{_UNDER}(?:creative commons )?(?:cc0|cc zero|zero)(?: v?1 0)?(?: universal)?"),
    ("unlicense-notice", rf"{_UNDER}unlicen[sc]e"),
    *((f"cc-by{part}-notice", rf"{_UNDER}(?:cc by{part.replace('-', ' ')}|creative commons attribution{words})(?: international)?{_LICENCE}(?: version)? 4 0")
      for part, words in (("-nc", " non ?commercial"), ("-sa", " share ?alike"), ("", ""))),
)

# Licence and the sentences that state it, in their order. Earlier rules take their sentences first.
RULES = (
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("MIT", ("mit-grant", "mit-condition")),
    ("MIT", ("mit-notice",)),
    ("Apache-2.0", ("apache-notice", "apache-compliance", "apache-copy", "apache-as-is")),
    ("Apache-2.0", ("apache-notice",)),
    ("ISC", ("isc-grant",)),
    ("GPL-3.0-or-later", ("gpl-grant", "gpl-warranty")),
    ("GPL-3.0-or-later", ("gpl-grant",)),
    ("GPL-3.0-only", ("gpl-3-notice",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-notice",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-notice",)),
    ("CC-BY-4.0", ("cc-by-notice",)),
    ("MPL-2.0", ("mpl-2-notice",)),
    ("CC0-1.0", ("cc0-notice",)),
    ("Unlicense", ("unlicense-grant",)),
)
# Further licences that a notice alone states.
NOTICES = (
    *((name, (f"{name.lower().replace('.', '-')}-title",)) for name, _ in TITLES),
    *((f"{key.upper()}-{version}-{kind}", (f"{key}-{version.removesuffix('.0').replace('.', '-')}{part}-notice",))
      for key, _, versions in _GNU for version in versions for part, kind in (("-later", "or-later"), ("", "only"))),
    ("BSD-3-Clause", ("bsd-3-notice",)), ("BSD-2-Clause", ("bsd-2-notice",)), ("ISC", ("isc-notice",)),
    ("EPL-2.0", ("epl-2-notice",)), ("EPL-1.0", ("epl-1-notice",)), ("Unlicense", ("unlicense-notice",)),
)


def plain_words(text: Column) -> Column:
    """Lower-case words of letters and digits between single spaces; a plus behind a version reads "or later"."""
    uncommented = F.regexp_replace(text, r"(?im)^[ \t]*(?:rem|dnl)[ \t]", " ")
    words = F.regexp_replace(F.lower(F.regexp_replace(uncommented, r"(?<=[0-9])\+", " or later ")), r"[^\p{L}\p{N}]+", " ")
    return F.concat(F.lit(" "), F.trim(words), F.lit(" "))


def sentence_ids(text: Column) -> Column:
    """Identifiers of the known wordings in a text, in their order."""
    notices = [pair for pair in SENTENCES if pair[0].endswith("-notice")]
    marked = plain_words(text)
    for name, wording in (*(pair for pair in SENTENCES if pair not in notices), *FORMS, *notices):
        marked = F.regexp_replace(marked, f"(?<= )(?<! not )(?:{wording})(?= )", f"<{name}>")
    return F.regexp_extract_all(marked, F.lit("<([a-z0-9-]+)>"), F.lit(1))


def _licences(sequence: Column) -> Column:
    """Apply the rules in order to identifiers written as ``<a><b>...``; each match uses its sentences up."""
    rules = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(".*?".join(f"<{part}>" for part in parts)).alias("pattern"))
                      for name, parts in (*RULES, *NOTICES)])
    start = F.struct(sequence.alias("left"), F.array().cast("array<string>").alias("names"))

    def step(state: Column, rule: Column) -> Column:
        found = F.regexp_like(state["left"], rule["pattern"])
        return F.struct(F.when(found, F.regexp_replace(state["left"], rule["pattern"], "")).otherwise(state["left"]).alias("left"),
                        F.when(found, F.concat(state["names"], F.array(rule["name"]))).otherwise(state["names"]).alias("names"))

    return F.array_sort(F.array_distinct(F.aggregate(rules, start, step)["names"]))


def scan_licences(documents: DataFrame) -> DataFrame:
    """Licences stated in each document.

    Returns doc_id, n_sentences (licence sentences found), sentence_ids in their
    order and licences (sorted names; empty if none) for every row with an id.
    Null texts state none. Known sentences that no rule covers are listed in
    sentence_ids alone.
    """
    # Every known wording has one of these in it; other texts need no closer look.
    hint = F.lower("text").rlike("licen|permi|redistribut|without any warranty|unencumbered|neighboring|gpl|"
                                 r"under\s+(the\s+)?(terms|version|mit|expat|apache|bsd|isc|mpl|epl|cc|creative|[23])")
    ids = F.when(hint, sentence_ids(F.col("text")))
    found = texts(documents).select("doc_id", F.coalesce(ids, F.array().cast("array<string>")).alias("sentence_ids"))
    sequence = F.concat_ws("", F.transform("sentence_ids", lambda s: F.concat(F.lit("<"), s, F.lit(">"))))
    return found.select("doc_id", F.size("sentence_ids").cast("long").alias("n_sentences"), "sentence_ids",
                        F.when(F.size("sentence_ids") > 0, _licences(sequence)).otherwise(F.array().cast("array<string>")).alias("licences"))
