"""Licence notices found by canonical digests.

A text is brought into one canonical form - lower case, no punctuation, no copyright
lines, one spelling - and its digest is looked up among those of known licences.
Short notices are compared with whole lines and paragraphs, as prose may mention a
licence in passing. Long texts count wherever they stand and however their lines are
broken: a passage is cut out where one begins, as long as that text, and compared.
"""

from hashlib import sha256
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.llm.tables import documents as read_documents

#: Notices of known licences, by SPDX identifier; one identifier may have several. Entire licences are in the folder licence_texts.
KNOWN_TEXTS = [
    ("0BSD", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License."""),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC0-1.0", "Released under CC0 1.0."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0-only", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation."),
    ("GPL-2.0-or-later", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-2.1-or-later", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("LGPL-3.0-or-later", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 3 of the License, or (at your option) any later version."),
    ("LGPL-3.0-or-later", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 3 of the License, or (at your option) any later version."),
    ("LGPL-3.0-only", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LicenseRef-all-rights-reserved", "All rights reserved."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
]

#: Spellings that mean the same in a licence: pattern and the form that stands for it.
SPELLINGS = [(r"licenc", "licens"), (r"non-commercial", "noncommercial"), (r"sub-licens", "sublicens"),
             (r"https://", "http://"), (r"\bv(?:ersion|er)?\.? ?(?=\d)", "version "), (r"&", " and ")]

#: A line that starts with "(c)" may be an item of a list, so it needs a year or no more than a name.
#: Its words are possessive (*+): a long one is not tried in all its parts.
COPYRIGHT_LINE = (r"(?m)^[^\p{L}\n©]*(?:copyright\s*(?:©|\(c\)|[0-9\[{<])|©|\(c\)\s(?=[^\n]*\b(?:19|20)\d\d\b|(?:[^\s][^\s\x{85}\x{2028}\x{2029}]*+[ \t]*+){1,4}$))"
                  r"[^\n]{0,200}$(?:\n\s*all rights reserved\W*$)?")

#: The name of a licence as the first line, in canonical form. The words before it are
#: possessive (*+), as a text may repeat them more often than the stack is deep.
TITLE = (r"^\s*(?:(?:the|new|simplified|modified|revised) )*+(?:mit|expat|isc|bsd|zero clause bsd|apache|gnu|mozilla|boost)"
         r"(?: [\p{L}\p{N}]+){0,4}? license(?: mit| isc| expat)?(?: version \d \d)?(?: august 17th 2003)? *\n")

#: Parts of a disclaimer and its conditions that each holder fills in or numbers anew; canonical forms.
HOLDERS = [(r"\b\d (?=redistributions |neither )", ""), (r"neither the names? of .{1,200}? may be used", "neither holder nor contributors may be used"),
           (r"provided by .{1,200}? as is", "provided by holder as is"), (r"as is and .{1,200}? disclaims? all", "as is and holder disclaims all"),
           (r"in no event shall .{1,200}? be liable", "in no event shall holder be liable")]

#: Characters from which a text counts anywhere, and those by which its beginning is found.
LONG, START = 150, 40
#: Before the sample notice in the appendix of a licence, which does not license anything.
SAMPLE = "brief idea of what it does |year name of author "


def licence_texts() -> list[tuple[str, str]]:
    """(SPDX identifier, text) of entire licences: with all that the standard file holds, without its appendix, and the terms alone."""
    found = []
    for file in sorted(files("ratebook.llm").joinpath("licence_texts").iterdir(), key=lambda x: x.name):
        parts = file.read_text(encoding="utf-8").split("\n%%\n")
        found += [(file.name.removesuffix(".txt"), "\n".join(x)) for x in ((parts, parts[:2], parts[1:2]) if len(parts) > 1 else (parts,))]
    return found


def canonical_lines(text: Column) -> Column:
    """Canonical form with the line breaks kept."""
    form = F.regexp_replace(F.lower(text), COPYRIGHT_LINE, "")
    for pattern, same in SPELLINGS:
        form = F.regexp_replace(form, pattern, same)
    return F.regexp_replace(form, r"[^\p{L}\p{N}\n]+", " ")


def _flat(form: Column) -> Column:
    return F.trim(F.regexp_replace(form, r"\s+", " "))


def _with_canonical_forms(texts: DataFrame) -> DataFrame:
    """With the columns form, which keeps the lines, and flat, the entire text without a title."""
    texts = texts.withColumn("form", canonical_lines(F.col("text"))).withColumn("flat", _flat(F.regexp_replace("form", TITLE, "")))
    named = F.col("flat")
    for pattern, same in HOLDERS:
        named = F.regexp_replace(named, pattern, same)
    return texts.withColumn("flat", F.when(F.contains("flat", F.lit("be liable")), named).otherwise(F.col("flat")))


def _passages(known: list[tuple[str, str]]) -> Column:
    """The parts of the column flat that begin like a long known text and are as long."""
    long = {(name, form) for name, form in known if len(form) >= LONG}
    # A text that holds another one of the same licence need not be looked for.
    forms = sorted({form for name, form in long if not any(name == n and form != f and f in form for n, f in long)})
    places = F.array(*(F.struct(F.lit(x[:START]).alias("start"), F.lit(rf"(?<!\S)(?<!{SAMPLE})(?=({x[:START]}.{{{len(x) - START}}})(?!\S))").alias("pattern"))
                       for x in forms)).cast("array<struct<start: string, pattern: string>>")
    here = F.filter(places, lambda x: F.contains(F.col("flat"), x["start"]))
    return F.flatten(F.transform(here, lambda x: F.regexp_extract_all("flat", x["pattern"], F.lit(1))))


def scan_licences(documents: DataFrame, texts: list[tuple[str, str]] | None = None) -> DataFrame:
    """Rows (doc_id, licences, whole_text): the known licences that a document states.

    licences is a sorted array, empty if there are none, also for null and empty texts;
    whole_text says that the entire document is a licence. Rows that repeat a doc_id
    are taken together, with one row of the result for each of them. ``texts``: pairs of
    an SPDX identifier and a text, by default all known ones.
    """
    spark = documents.sparkSession
    rows = spark.createDataFrame(texts or KNOWN_TEXTS + licence_texts(), "licence string, text string")
    known = sorted({(r.licence, r.flat) for r in _with_canonical_forms(rows).select("licence", "flat").collect()})
    digests = spark.createDataFrame([(sha256(form.encode()).hexdigest(), name) for name, form in known], "digest string, licence string")
    # Only parts as long as a known text can equal it; the others need no digest.
    short, every = ([*{len(form) for _, form in known if len(form) < least}] for least in (LONG, float("inf")))
    lines = F.filter(F.transform(F.concat(F.split("form", "\n"), F.split("form", r"\n\s*\n")), _flat), lambda x: F.length(x).isin(short))
    parts = F.array_distinct(F.concat(lines, _passages(known)))
    whole = F.filter(F.array("flat"), lambda x: F.length(x).isin(every))
    part = lambda is_whole: lambda x: F.struct(F.sha2(x, 256).alias("digest"), F.lit(is_whole).alias("whole"))
    found = (
        _with_canonical_forms(documents.select("doc_id", "text"))
        .select("doc_id", F.explode(F.concat(F.transform(whole, part(True)), F.transform(parts, part(False)))).alias("part"))
        .select("doc_id", "part.digest", "part.whole")
        .join(F.broadcast(digests), "digest")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set("licence")).alias("licences"), F.bool_or("whole").alias("whole_text"))
    )
    return documents.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("licences", F.array().cast("array<string>")).alias("licences"),
        F.coalesce("whole_text", F.lit(False)).alias("whole_text"))


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document of the table states."""
    return scan_licences(read_documents(spark, folder))
