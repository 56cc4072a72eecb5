"""Recognising licences by their sentences.

Normalised sentences are looked up in a list of known licence sentences, and the
sequence of identifiers that a text gives is compared with ordered rules.  Wording
around the licence, comment marks and line breaks do not matter.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestar.llm.tables import read_table

#: Known sentences by identifier.  ``this work`` stands for any of SUBJECTS.
SENTENCES = {
    "apache2-short": "Licensed under the Apache License, Version 2.0",
    "apache2-named": "This work is licensed under the Apache License, Version 2.0",
    "apache2-use": "you may not use this file except in compliance with the License",
    "apache2-full": 'Licensed under the Apache License, Version 2.0 (the "License")',
    "apache2-asis": "Unless required by applicable law or agreed to in writing, software distributed under the License is "
                    'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied',
    "mit-short": "Released under the MIT License",
    "mit-named": "This work is licensed under the MIT License",
    "mit-bare": "Licensed under the MIT License",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                 'documentation files (the "Software"), to deal in the Software without restriction, including without '
                 "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
                 "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions "
                  "of the Software",
    "mit-asis": 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO '
                "THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT",
    "gpl3-short": "This work is licensed under the GNU General Public License, version 3",
    "gpl3-bare": "Licensed under the GNU General Public License, version 3",
    "gpl2-short": "This work is licensed under the GNU General Public License, version 2",
    "gpl2-bare": "Licensed under the GNU General Public License, version 2",
    "gpl-free": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
                "the Free Software Foundation",
    "lgpl-free": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published "
                 "by the Free Software Foundation",
    "agpl-free": "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published "
                 "by the Free Software Foundation",
    "gpl-later2": "either version 2 of the License, or (at your option) any later version",
    "gpl-later21": "either version 2.1 of the License, or (at your option) any later version",
    "gpl-later3": "either version 3 of the License, or (at your option) any later version",
    "gpl-useful": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY",
    "lgpl3-short": "This work is licensed under the GNU Lesser General Public License, version 3",
    "agpl3-short": "This work is licensed under the GNU Affero General Public License, version 3",
    "mpl2-terms": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "mpl2-copy": "If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/",
    "bsd-short": "Released under the BSD License",
    "bsd-use": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
               "following conditions are met:",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
                  "following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-asis": 'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, '
                "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
                "DISCLAIMED",
    "bsd-endorse": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
                   "products derived from this software without specific prior written permission",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
                 "granted, provided that the above copyright notice and this permission notice appear in all copies",
    "ccbync-short": "Licensed under CC BY-NC 4.0",
    "ccbync-named": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    "ccby-short": "Licensed under CC BY 4.0",
    "ccby-named": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "ccbysa-short": "Licensed under CC BY-SA 4.0",
    "ccbysa-named": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "public-domain": "This is free and unencumbered software released into the public domain",
}
#: Licence rules: identifiers that must follow one another in this order, others may lie between them, but not between
#: two in one string.
RULES = [
    ("Apache-2.0", ["apache2-short"]), ("Apache-2.0", ["apache2-named"]), ("Apache-2.0", ["apache2-full"]),
    ("Apache-2.0", ["apache2-use", "apache2-asis"]),
    ("MIT", ["mit-short"]), ("MIT", ["mit-named"]), ("MIT", ["mit-bare"]), ("MIT", ["mit-grant", "mit-notice", "mit-asis"]),
    ("GPL-3.0", ["gpl3-short"]), ("GPL-3.0", ["gpl3-bare"]), ("GPL-3.0-or-later", ["gpl-free gpl-later3", "gpl-useful"]),
    ("GPL-2.0", ["gpl2-short"]), ("GPL-2.0", ["gpl2-bare"]), ("GPL-2.0-or-later", ["gpl-free gpl-later2", "gpl-useful"]),
    ("LGPL-3.0", ["lgpl3-short"]), ("LGPL-3.0-or-later", ["lgpl-free gpl-later3", "gpl-useful"]),
    ("LGPL-2.1-or-later", ["lgpl-free gpl-later21", "gpl-useful"]),
    ("AGPL-3.0", ["agpl3-short"]), ("AGPL-3.0-or-later", ["agpl-free gpl-later3", "gpl-useful"]),
    ("MPL-2.0", ["mpl2-terms"]), ("MPL-2.0", ["mpl2-terms", "mpl2-copy"]), ("BSD", ["bsd-short"]),
    ("BSD-2-Clause", ["bsd-use", "bsd-binary bsd-asis"]), ("BSD-3-Clause", ["bsd-use", "bsd-endorse"]),
    ("ISC", ["isc-grant"]), ("CC-BY-NC-4.0", ["ccbync-short"]), ("CC-BY-NC-4.0", ["ccbync-named"]),
    ("CC-BY-4.0", ["ccby-short"]), ("CC-BY-4.0", ["ccby-named"]),
    ("CC-BY-SA-4.0", ["ccbysa-short"]), ("CC-BY-SA-4.0", ["ccbysa-named"]), ("Unlicense", ["public-domain"]),
]
#: What a licence may call the thing it covers.
SUBJECTS = "(program|software|project|file|library|package|document|code|work|repository|module)"
#: One of these words stands in every known sentence, so other texts need no closer look.
MARKS = ("licen", "permi", "warrant", "unencumbered", "redistribut", "mozilla", "later")

#: Where sentences end: after a stop (not in "v. 2.0", nor after a comment mark ";"), at an empty line, before the version
#: of a licence, and between "conditions:" and their list.
_END = (r"(?<=[.!?]|[^\s;];)(?!(?<=\b[vV]\.)[^\p{L}\p{N}]+[0-9])\s+|\n[\s*#/>;%-]*\n|,[^\p{L}\p{N}]+(?=either[^\p{L}\p{N}]+version)"
        r"|(?<=:)[^\p{L}\p{N}]+(?=[0-9]+[.)]\s|Redistributions)")
#: Names and numbers that differ from text to text, in normalised sentences.
_VARIED = [
    ("licence", "license"), (rf"^this {SUBJECTS} is licensed", "this work is licensed"),
    (r"^.* is (free software )?(?=you can redistribute it|distributed in the hope)", ""),
    (r"^either version ([0-9 ]+)or ", "either version $1of the license or "), (r"^[0-9]+ (?=redistributions)", ""),
    (r"^.* may (not )?be used to endorse", "may be used to endorse"),
    (r"^this software is provided by .* as is and", "this software is provided as is and"),
]
_SPDX_NAME = r"[A-Za-z0-9](?:[A-Za-z0-9.+-]*[A-Za-z0-9+])?"
_SPDX = rf"(?i:SPDX-License-Identifier):\s*(\(*{_SPDX_NAME}\)*(?:\s+(?:AND|OR|WITH)\s+\(*{_SPDX_NAME}\)*)*)"


def _normal(sentence: Column) -> Column:
    plain = F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))
    return reduce(lambda s, rule: F.regexp_replace(s, *rule), _VARIED, plain)


def _sentences(text: Column) -> Column:
    """Sentences of the text, and its lines too: a licence line may stand between lines without full stops."""
    return F.concat(
        F.transform(F.split(text, _END), lambda s, i: F.struct((i * 0).alias("by_line"), i.alias("at"), s.alias("s"))),
        F.transform(F.split(text, "\n"), lambda s, i: F.struct((i * 0 + 1).alias("by_line"), i.alias("at"), s.alias("s"))))


def _stated(text: Column) -> Column:
    """Names in the SPDX lines of the text, without exceptions."""
    lines = F.regexp_extract_all(text, F.lit(_SPDX), F.lit(1))
    names = F.transform(lines, lambda s: F.regexp_extract_all(
        F.regexp_replace(s, r"\s+WITH\s+[^\s)]+", ""), F.lit(_SPDX_NAME), F.lit(0)))
    return F.array_except(F.flatten(names), F.array(F.lit("AND"), F.lit("OR")))


def licenses_in(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document and licence found: key, ``license``, ``sentences`` (identifiers that met the rule, or ``spdx``).

    Null and empty texts hold none.  Rows that share a key are read as one document.
    """
    spark = docs.sparkSession
    known = (spark.createDataFrame(list(SENTENCES.items()), "sentence_id string, s string")
             .select("sentence_id", F.xxhash64(_normal(F.col("s"))).alias("sentence")))
    marked = lambda part: reduce(lambda a, b: a | b, [F.contains(F.lower(part), F.lit(m)) for m in MARKS])
    found = (docs.where(marked(F.col(text))).select(F.col(key).alias("key"), F.explode(_sentences(F.col(text))).alias("at"))
             .where(marked(F.col("at.s")))
             .select("key", "at.by_line", "at.at", F.xxhash64(_normal(F.col("at.s"))).alias("sentence"))
             .join(F.broadcast(known), "sentence"))  # SENTENCES bounds its size
    sequences = (found.groupBy("key", "by_line").agg(F.array_sort(F.collect_list(F.struct("at", "sentence_id"))).alias("q"))
                 .withColumn("q", F.concat(F.lit(" "), F.array_join("q.sentence_id", " "), F.lit(" "))))
    rules = F.array(*[F.struct(F.lit(name).alias("license"), F.lit(" ".join(ids)).alias("sentences"),
                               F.lit(" " + " (.* )?".join(ids) + " ").alias("pattern")) for name, ids in RULES])
    stated = docs.where(marked(F.col(text))).select(
        F.col(key).alias("key"), F.explode(_stated(F.col(text))).alias("license"), F.lit("spdx").alias("sentences"))
    return (sequences.select("key", F.explode(F.filter(rules, lambda r: F.rlike(F.col("q"), r["pattern"]))).alias("rule"))
            .select("key", "rule.license", "rule.sentences").union(stated)
            .groupBy("key", "license").agg(F.max("sentences").alias("sentences"))
            .withColumnRenamed("key", key))


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence stated in the documents."""
    return licenses_in(read_table(spark, folder, "documents"))
