"""Recognise licence texts and notices by the digest of their canonical form.

Case, punctuation, white space, copyright lines and spelling variants don't
matter: two texts that differ only there have one digest.  Whole texts, their
paragraphs and their lines are looked up among the digests of known notices by
an equality join.  Longer licence texts may stand anywhere in a document: where
their first words occur, the digest of as much text as they have is compared.
Everything is built from column functions.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.llm.secrets import find_spans
from pluvio.llm.storage import stage

#: Spellings that mean the same in a licence, and the one that stands for them.
SAME_WORDS = {
    "licence": "license",
    "licenced": "licensed",
    "sub license": "sublicense",
    "non commercial": "noncommercial",
    "copyright holder": "copyright owner",
    "copyright holders": "copyright owners",
    "https": "http",
    "favour": "favor",
    "v2": "version 2",
    "v3": "version 3",
}

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:
Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
BSD_NAMES = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""
BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE {0} AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE {1} OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF
USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT,
STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF
ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
#: Who disclaims warranties, and liability, in the usual BSD texts.
BSD_HOLDERS = [("COPYRIGHT HOLDERS", "COPYRIGHT HOLDER"), ("COPYRIGHT HOLDERS", "COPYRIGHT HOLDERS"), ("REGENTS", "REGENTS"), ("AUTHOR", "AUTHOR")]

GNU_NOTICE = """This {0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1}General
Public License as published by the Free Software Foundation; either version {2} of the License, or (at your option) any
later version."""


def _text(name: str) -> str:
    """The terms of a licence, without title, preamble and appendix."""
    return files("pluvio.llm").joinpath("license_texts", f"{name}.txt").read_text("utf-8")


#: Licence identifiers with the texts and notices that state them.
KNOWN = {
    "MIT": [
        MIT,
        "MIT License\n" + MIT,
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "This project is licensed under the MIT License.",
    ],
    "ISC": [ISC, ISC.replace("and/or distribute", "and distribute")],
    "BSD-2-Clause": [BSD_CONDITIONS + BSD_DISCLAIMER.format(*holders) for holders in BSD_HOLDERS],
    "BSD-3-Clause": [BSD_CONDITIONS + BSD_NAMES + BSD_DISCLAIMER.format(*holders) for holders in BSD_HOLDERS],
    "MPL-2.0": [
        _text("MPL-2.0"),
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ],
    "LGPL-2.1": [_text("LGPL-2.1"), GNU_NOTICE.format("library", "Lesser ", "2.1"), GNU_NOTICE.format("program", "Lesser ", "2.1")],
    "LGPL-3.0": [_text("LGPL-3.0"), GNU_NOTICE.format("library", "Lesser ", "3"), GNU_NOTICE.format("program", "Lesser ", "3")],
    "Apache-2.0": [
        _text("Apache-2.0"),
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with '
        "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Licensed under the Apache License, Version 2.0.",
        "Released under the Apache License, Version 2.0.",
        "This project is licensed under the Apache License, Version 2.0.",
    ],
    "GPL-2.0": [
        _text("GPL-2.0"),
        GNU_NOTICE.format("program", "", "2"),
        "This work is licensed under the GNU General Public License, version 2.",
        "Licensed under the GNU General Public License, version 2.",
        "Released under the GNU General Public License, version 2.",
    ],
    "GPL-3.0": [
        _text("GPL-3.0"),
        GNU_NOTICE.format("program", "", "3"),
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU General Public License, version 3.",
        "Released under the GNU General Public License, version 3.",
    ],
    "CC-BY-4.0": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "all-rights-reserved": ["All rights reserved."],
}
#: Texts of so many words may stand anywhere; shorter ones state a licence only as a line, paragraph or text of their own.
PASSAGE_WORDS = 25
#: Words by which the beginning of a longer text is found.
OPENING_WORDS = 5
#: List numbers, and the name that may not be used for promotion, which differ between copies of one licence.
LIST_NUMBER = r"\b[0-9a-z] (?=redistributions (?:of source|in binary)|neither the name)"
OWN_NAME = r"\bneither the name .{1,200}? nor the names of (?:its|their|the) contributors"


def known_licenses(spark: SparkSession) -> DataFrame:
    """(license_id, text) of :data:`KNOWN`."""
    rows = [(name, text) for name, texts in KNOWN.items() for text in texts]
    return spark.createDataFrame(rows, "license_id string, text string")


def canonical(text: Column) -> Column:
    """Canonical form of a text, which keeps only the ends of its lines.

    Lines that begin with the word or sign for copyright and hold a year are
    emptied.  Everything but letters and digits separates words.
    """
    plain = F.regexp_replace(F.lower(text), r"(?m)^[ \t#*/;-]*(?:copyright\b|©|\(c\))[^\n]*[0-9©][^\n]*", "")
    plain = F.regexp_replace(plain, r"[^\p{L}\p{N}\n]+", " ")
    pattern = "|".join(sorted(SAME_WORDS, key=len, reverse=True))
    spelled = plain
    for word, chosen in SAME_WORDS.items():
        spelled = F.regexp_replace(spelled, rf"\b{word}\b", chosen)
    spelled = F.when(F.rlike(plain, F.lit(rf"\b(?:{pattern})\b")), spelled).otherwise(plain)
    return F.regexp_replace(spelled, r"(?m)^ | $", "")


def _line(unit: Column) -> Column:
    """A unit as one line."""
    return F.trim(F.regexp_replace(unit, r"\n+", " "))


def _passage(text: Column) -> Column:
    """A canonical text as one line, without list numbers and own names."""
    named = F.regexp_replace(_line(text), LIST_NUMBER, "")
    return F.regexp_replace(named, OWN_NAME, "neither the name nor the names of its contributors")


def find_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """(doc_id, license_id) for every licence of ``known`` that a row of ``docs`` states.

    ``docs`` has (doc_id, text), ``known`` (license_id, text).  A licence is
    stated if the whole text, a paragraph or a line has its digest, or if a text
    of PASSAGE_WORDS or more stands anywhere, however it is broken into lines
    and paragraphs.  Null and empty texts state none; a licence is listed once
    per document.  The known digests are written first, so Spark broadcasts them
    only if they are small.
    """
    forms = known.where("text is not null").select("license_id", canonical(F.col("text")).alias("text"))
    forms = forms.select("license_id", _line(F.col("text")).alias("line"), _passage(F.col("text")).alias("passage")).where("line <> ''")
    long = F.size(F.split("line", " ")) >= PASSAGE_WORDS
    digests = stage(forms.where(~long).select("license_id", F.sha2("line", 256).alias("digest")).distinct(), "licenses")
    passages = forms.where(long).select(
        "license_id",
        F.substring_index("passage", " ", OPENING_WORDS).alias("opening"),
        F.length("passage").alias("size"),
        F.sha2("passage", 256).alias("digest"),
    )
    text = docs.where("text is not null").select("doc_id", canonical(F.col("text")).alias("text"))
    units = F.array_distinct(F.concat(F.split("text", "\n"), F.split("text", "\n\n+"), F.array("text")))
    found = text.select("doc_id", F.explode(units).alias("unit")).where("unit <> ''")
    stated = found.select("doc_id", F.sha2(_line(F.col("unit")), 256).alias("digest")).join(digests, "digest").select("doc_id", "license_id")
    return stated.unionByName(_find_passages(text, stage(passages.distinct(), "passages"))).distinct()


def _find_passages(text: DataFrame, passages: DataFrame) -> DataFrame:
    """(doc_id, license_id) for the ``passages`` (license_id, opening, size, digest) in canonical texts."""
    openings = [r["opening"] for r in passages.select("opening").distinct().orderBy("opening").collect()]
    longest = passages.agg(F.max("size")).first()[0] or 0
    pattern = rf"\b(?:{'|'.join(openings)})\b" if openings else "(?!)"
    lines = text.select("doc_id", _passage(F.col("text")).alias("line")).where(F.rlike("line", F.lit(pattern)))
    starts = F.transform(
        find_spans(F.col("line"), pattern, "opening", 0),
        lambda s: F.struct(s["value"].alias("opening"), F.substr("line", s["start"] + 1, F.lit(longest + 1)).alias("rest")),
    )
    # One more character shows whether the last word ends there.
    same = F.sha2(F.rtrim(F.substr("rest", F.lit(1), F.col("size") + 1)), 256) == F.col("digest")
    return lines.select("doc_id", F.inline(starts)).join(passages, "opening").where(same).select("doc_id", "license_id")
