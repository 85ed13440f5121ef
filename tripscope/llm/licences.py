"""Licence notices and texts in documents, matched by the Dice coefficient of word bigrams.

Texts are normalised to lower-case words. Whole lines are compared with short
notices, and windows of words with short notices, file headers and whole
licence texts, wherever their lines break. Only templates of a fitting size can reach
the wanted coefficient. A window that reaches it holds one of the template's anchors,
a few of its rarer bigrams, so windows are only looked at where an anchor stands.
"""

from __future__ import annotations

import json
from collections import Counter
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tripscope.llm.frames import unused_name, without

LEAST_DICE = 0.8
FOUND = "struct<line:int,licence:string,dice:double>"
MATCH = "struct<common:int,window:int,dice:double,start:int,end:int,line:int,licence:string>"
TEMPLATE = "array<struct<licence:string,words:int,bigrams:array<string>,anchors:array<string>,places:array<int>>>"

#: Licence identifiers and the short notices by which documents declare them.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", "Licensed under the MIT license."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This file is subject to the terms of the Mozilla Public License, version 2.0."),
    ("BSD-3-Clause", "Released under the 3-Clause BSD License."),
    ("BSD-2-Clause", "Released under the 2-Clause BSD License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
    ("MIT", "The MIT License (MIT)"),
]

_GNU_HEADER = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by "
               "the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
#: The notices that licences ask for at the head of a file.
HEADERS = [
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
                   "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in "
                   'writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either '
                   "express or implied. See the License for the specific language governing permissions and limitations under the License."),
    ("GPL-3.0", _GNU_HEADER.format("General Public License", 3)),
    ("GPL-2.0", _GNU_HEADER.format("General Public License", 2)),
    ("LGPL-3.0", _GNU_HEADER.format("Lesser General Public License", 3)),
    ("LGPL-2.1", _GNU_HEADER.format("Lesser General Public License", 2.1)),
    ("AGPL-3.0", _GNU_HEADER.format("Affero General Public License", 3)),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this "
                "file, You can obtain one at https://mozilla.org/MPL/2.0/."),
]


def licence_texts() -> list[tuple[str, str]]:
    """The whole texts of common licences, by identifier."""
    return [(p.stem, p.read_text(encoding="utf-8")) for p in sorted((Path(__file__).parent / "licence_texts").glob("*.txt"))]


def _words(text: Column) -> Column:
    """Lower-case runs of letters and digits; a full stop inside a version number is kept."""
    plain = F.regexp_replace(F.lower(text), r"\.(?![0-9])|[^\p{L}\p{N}.]+", " ")
    return F.filter(F.split(plain, " "), lambda w: w != "")


def _pairs(words: Column) -> Column:
    n = F.size(words)
    return F.zip_with(F.slice(words, F.lit(1), F.greatest(n - 1, F.lit(0))), F.slice(words, F.lit(2), F.greatest(n - 1, F.lit(0))),
                      lambda a, b: F.concat(a, F.lit(" "), b))


def _template(licence: str, words: list[str], reach: float) -> dict:
    """A template with as many anchors as no window that reaches the coefficient can lack."""
    pairs = [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]
    counts = Counter(pairs)
    anchors = sorted(counts, key=lambda p: (counts[p] > 1, -len(p)))[:int(len(counts) * (1 - reach) + 1e-9) + 1]
    return {"licence": licence, "words": len(words), "bigrams": list(counts), "anchors": anchors, "places": [pairs.index(a) for a in anchors]}


def scan_licences(docs: DataFrame, notices: list[tuple[str, str]] | None = None, text_col: str = "text", least_dice: float = LEAST_DICE,
                  passages: list[tuple[str, str]] | None = None) -> DataFrame:
    """Add ``licences``: for each licence notice or text, the line it begins on, from 1, the licence and the Dice coefficient.

    ``notices`` are compared with whole lines and, like the longer ``passages``, with windows of as many words as they have,
    laid so that an anchor stands where the template has it. Of matches that overlap, that with most bigrams in common counts, on a tie a whole
    line, then the more alike, then the first in the list. Matches less like every template than ``least_dice``, and
    templates of a single word, do not count. A null text has no notices. A column ``licences`` is replaced.
    """
    docs = without(docs, "licences")
    notices = NOTICES if notices is None else notices
    passages = HEADERS + licence_texts() if passages is None else passages
    known = docs.sparkSession.createDataFrame([(i, *n) for i, n in enumerate([*notices, *passages])], "place int, licence string, notice string")
    known = [r for r in known.select("place", "licence", _words(F.col("notice")).alias("words")).orderBy("place").collect() if len(r["words"]) > 1]
    if not known:
        return docs.withColumn("licences", F.array().cast(f"array<{FOUND}>"))
    # Sets of a and b elements have a coefficient of 2 min(a, b) / (a + b) at most.
    reach = least_dice / (2 - least_dice)
    made = [_template(r["licence"], r["words"], reach) for r in known]
    short = [t for t, r in zip(made, known, strict=True) if r["place"] < len(notices)]
    templates, line_templates = (F.from_json(F.lit(json.dumps(t)), TEMPLATE) for t in (made, short))
    anchors = sorted({a for t in made for a in t["anchors"]})
    sizes = [len(t["bigrams"]) for t in short] or [0]
    lines, words, pairs, hits = (unused_name(docs, f"licence_{x}") for x in ("lines", "words", "pairs", "hits"))

    def match(template: Column, own: Column, window: int, start: Column, end: Column, line: Column) -> Column:
        common = F.size(F.array_intersect(template["bigrams"], own))
        return F.struct(common.alias("common"), F.lit(window).alias("window"), (2.0 * common / (F.size(template["bigrams"]) + F.size(own))).alias("dice"),
                        start.alias("start"), end.alias("end"), line.alias("line"), template["licence"].alias("licence"))

    def most_like(line: Column) -> Column:
        n = F.size(line["bigrams"])
        fitting = F.filter(line_templates, lambda t: (F.size(t["bigrams"]) >= n * reach) & (n >= F.size(t["bigrams"]) * reach))
        return F.aggregate(F.transform(fitting, lambda t: match(t, line["bigrams"], 0, F.lit(0), line["size"], line["line"])), F.lit(None).cast(MATCH),
                           lambda best, x: F.when(best.isNull() | (x["dice"] > best["dice"]), x).otherwise(best))

    def windows(template: Column) -> Column:
        """The windows that have an anchor where the template has it, compared with the template."""
        at = lambda i: F.get(template["places"], (F.array_position(template["anchors"], F.get(pairs, i)) - 1).cast("int"))
        starts = F.array_distinct(F.filter(F.transform(hits, lambda i: i - at(i)), lambda s: s.isNotNull()))
        spans = F.transform(starts, lambda s: F.struct(F.greatest(s, F.lit(0)).alias("start"), F.least(s + template["words"], F.size(words)).alias("end")))
        cut = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.array_distinct(
            F.slice(pairs, s["start"] + 1, s["end"] - s["start"] - 1)).alias("bigrams")))
        return F.filter(F.transform(cut, lambda w: match(template, w["bigrams"], 1, w["start"], w["end"], F.lit(0))), lambda m: m["dice"] >= least_dice)

    # Each step is a pass over its own array, so that no line is split or paired twice.
    split = F.transform(F.split(F.coalesce(text_col, F.lit("")), r"\r\n|\r|\n"), lambda x, i: F.struct((i + 1).alias("line"), _words(x).alias("words")))
    fitting = F.filter(lines, lambda x: F.size(x["words"]) > min(sizes) * reach)
    fitting = F.transform(fitting, lambda x: F.struct(x["line"].alias("line"), F.size(x["words"]).alias("size"), F.array_distinct(_pairs(x["words"])).alias("bigrams")))
    fitting = F.filter(fitting, lambda x: F.size(x["bigrams"]).between(min(sizes) * reach, max(sizes) / reach))
    whole = F.filter(F.transform(fitting, most_like), lambda m: m["dice"] >= least_dice)
    inside = F.flatten(F.transform(F.filter(templates, lambda t: (F.size(hits) > 0) & (F.size(pairs) >= F.size(t["bigrams"]) * reach)), windows))
    found, owner, placed = (unused_name(docs, f"licence_{x}") for x in ("found", "owner", "placed"))
    owners = F.flatten(F.transform(lines, lambda x: F.array_repeat(x["line"], F.size(x["words"]))))

    def place(m: Column) -> Column:
        """Whole lines get the position of their first word, windows the line of theirs."""
        first = (F.array_position(owner, m["line"]) - 1).cast("int")
        start = F.when(m["window"] == 0, first).otherwise(m["start"])
        return F.struct((-m["common"]).alias("common"), m["window"].alias("window"), (-m["dice"]).alias("dice"), start.alias("start"),
                        F.when(m["window"] == 0, first + m["end"]).otherwise(m["end"]).alias("end"), F.get(owner, start).alias("line"), m["licence"].alias("licence"))

    def keep(kept: Column, m: Column) -> Column:
        return F.when(F.exists(kept, lambda k: (k["start"] < m["end"]) & (m["start"] < k["end"])), kept).otherwise(F.concat(kept, F.array(m)))

    best = F.aggregate(F.array_sort(placed), F.array().cast(f"array<{MATCH}>"), keep)
    in_order = F.array_sort(F.transform(best, lambda m: F.struct(m["line"].alias("line"), m["start"].alias("start"), m["licence"].alias("licence"), (-m["dice"]).alias("dice"))))
    return (docs.withColumn(lines, split).withColumn(words, F.flatten(F.col(lines)["words"])).withColumn(pairs, _pairs(F.col(words)))
            .withColumn(hits, F.filter(F.transform(pairs, lambda x, i: F.when(x.isin(anchors), i)), lambda i: i.isNotNull()))
            .withColumn(found, F.concat(whole, inside))
            .withColumn(owner, F.when(F.size(found) > 0, owners)).withColumn(placed, F.transform(found, place))
            .withColumn("licences", F.transform(in_order, lambda m: F.struct(m["line"].alias("line"), m["licence"].alias("licence"), m["dice"].alias("dice"))))
            .drop(lines, words, pairs, hits, found, owner, placed))


def run_scan_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices and texts in every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return scan_licences(docs).select("doc_id", "licences", F.size("licences").alias("n_notices"))
