"""Licences of files: notices compared with templates, and licence files that hold for all that lies below them.

Each line and each sentence of a file is compared with licence notices by the cosine
of their TF-IDF vectors, so a notice may run over several lines or stand in a
paragraph.  Licence files are compared as a whole, too, with the texts of short
licences.  How many files hold a word is counted over all files.  An SPDX line names
its licence, so that is taken as it stands.

Only few lines can match at all.  A notice's words are split into anchors and a
rest too light to reach `LEAST_COSINE` alone, so a line without any anchor is
passed over without loss, and only the others are taken apart into words.

A file without a notice of its own takes the licence of the nearest directory at or
above it that holds a licence file.

Nulls: a null text has no notice; a file with a null path neither gives nor takes a
licence by place.  Of equally similar templates the first by name counts.
Repeated rows are scored together.  An empty table gives none.
"""

from __future__ import annotations

import re
from collections import Counter
from math import log, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxoffice.llm.common import small
from boxoffice.session import cut_lineage

LEAST_COSINE = 0.6
_GNU = {
    "AGPL-3.0": ("Affero General Public License", "3"),
    "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
}
#: Notices by SPDX licence identifier.
TEMPLATES = {
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.", "Apache License Version 2.0, January 2004"),
    "BSD-2-Clause": ("Use of this source code is governed by a BSD 2-Clause license.",),
    "BSD-3-Clause": ("Use of this source code is governed by a BSD 3-Clause license.",),
    "CC-BY-4.0": ("This work is licensed under a Creative Commons Attribution 4.0 International License (CC BY 4.0).",),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.",),
    "ISC": ("Released under the ISC License.",),
    "MIT": ("Released under the MIT License.",),
    "MPL-2.0": ("This file is subject to the terms of the Mozilla Public License, version 2.0.",),
} | {
    name: (
        f"This work is licensed under the GNU {title}, version {version}.",
        f"you can redistribute it and/or modify it under the terms of the GNU {title} as published by the "
        f"Free Software Foundation, either version {version} of the License, or (at your option) any later version.",
    )
    for name, (title, version) in _GNU.items()
}
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT
LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF
THE POSSIBILITY OF SUCH DAMAGE."""
_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to
use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom
the Software is furnished to do so, subject to the following conditions:"""
_MIT_REST = """The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""
#: Texts of licence files, in full and their first part alone.
FILE_TEXTS = {
    "BSD-2-Clause": (f"{_BSD} {_BSD_DISCLAIMER}", _BSD),
    "BSD-3-Clause": (f"{_BSD} {_BSD_NAMES} {_BSD_DISCLAIMER}", f"{_BSD} {_BSD_NAMES}"),
    "ISC": (_ISC_GRANT,),
    "MIT": (f"{_MIT_GRANT} {_MIT_REST}", _MIT_GRANT),
}
_SPDX = r"SPDX-License-Identifier:[ \t]*([A-Za-z0-9.+-]+)"
_LINE_START = r"\s*\n[\s#*/;!-]*"
_SENTENCE_END = r"(?<=[.:;!?])\s+"
_BETWEEN_TERMS = "[^a-z0-9]+"
LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying)(\.[a-z]+)?$"


def terms(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), _BETWEEN_TERMS), "")


def template_terms(template: str) -> Counter[str]:
    return Counter(t for t in re.split(_BETWEEN_TERMS, template.lower()) if t)


def anchors(weights: dict[str, float], least: float) -> set[str]:
    """The heaviest terms, so many that the rest has less than `least` of the template's length."""
    rest, chosen = sum(w * w for w in weights.values()), set()
    limit = least * least * rest * (1 - 1e-9)
    for term in sorted(weights, key=lambda t: (-weights[t], t)):
        if rest < limit:
            break
        chosen.add(term)
        rest -= weights[term] ** 2
    return chosen


def own_licenses(files: DataFrame, templates: dict[str, tuple[str, ...]], least: float = LEAST_COSINE) -> DataFrame:
    """`_file`, `license` and `score` for the distinct texts of `files` (`text`, `whole`) that hold a notice.

    Where `whole` is true, the text as a whole is compared with `FILE_TEXTS`.
    """
    spark = files.sparkSession
    passages = [(name, False, text) for name, texts in templates.items() for text in texts]
    passages += [(name, True, text) for name, texts in FILE_TEXTS.items() for text in texts]
    counted = [template_terms(text) for _, _, text in passages]
    vocabulary = sorted(set().union(*counted))
    held = F.concat(F.array_distinct(terms(F.col("text"))), F.array(F.lit("")))
    frequencies = cut_lineage(files.select(F.explode(held).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("files")))
    files_with = dict(frequencies.where(F.col("term").isin(["", *vocabulary])).collect())  # a row for each word of the templates
    n = files_with.get("", 0)
    idf = {t: log((1 + n) / (1 + files_with.get(t, 0))) + 1 for t in vocabulary}
    weights, anchored = [], set()
    for number, ((name, whole, _), counts) in enumerate(zip(passages, counted, strict=True)):
        vector = {t: k * idf[t] for t, k in counts.items()}
        length = sqrt(sum(w * w for w in vector.values()))
        weights += [(t, number, name, whole, w / length) for t, w in vector.items()]
        if not whole:
            anchored |= anchors(vector, least)
    anchor = r"(?i)(?<![a-z0-9])(" + "|".join(sorted(anchored)) + ")(?![a-z0-9])"
    sentences = F.split(F.regexp_replace("text", _LINE_START, " "), _SENTENCE_END)
    notices = F.filter(F.array_distinct(F.concat(F.split("text", "\n"), sentences)), lambda x: x.rlike(anchor))
    candidates = F.transform(F.when(F.col("text").rlike(anchor), notices).otherwise(F.array()), lambda x: F.struct(x.alias("text"), F.lit(False).alias("whole")))
    all_of_it = F.when(F.col("whole"), F.array(F.struct("text", F.lit(True).alias("whole")))).otherwise(F.array())
    units = (
        files.where(F.col("text").isNotNull())
        .select(F.xxhash64("text").alias("_file"), F.explode(F.concat(candidates, all_of_it)).alias("unit"))
        .select("_file", "unit.whole", F.xxhash64("unit.text").alias("unit"), terms(F.col("unit.text")).alias("terms"))
        .dropDuplicates(["_file", "unit", "whole"])
    )
    key = ["_file", "unit", "whole"]
    words = cut_lineage(units.select(*key, F.explode("terms").alias("term")).groupBy(*key, "term").count())
    known = cut_lineage(frequencies.join(words.select("term").distinct(), "term", "left_semi"))
    weight = F.col("count") * (F.log((1 + F.lit(n)) / (1 + F.col("files"))) + 1)
    weighted = words.join(small(known), "term").select(*key, "term", weight.alias("weight"))
    by_template = F.broadcast(spark.createDataFrame(weights, "term string, number int, license string, whole boolean, template double"))
    lengths = weighted.groupBy(*key).agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))
    shared = weighted.join(by_template, ["term", "whole"]).groupBy(*key, "number", "license")
    scored = shared.agg(F.sum(F.col("weight") * F.col("template")).alias("dot")).join(lengths, key)
    scored = scored.select("_file", "license", (F.col("dot") / F.col("length")).alias("score")).where(F.col("score") >= least)
    declared = F.regexp_replace(F.regexp_extract("text", _SPDX, 1), "-(only|or-later)$", "").alias("license")
    declared = files.where(F.col("text").contains("SPDX-License-Identifier:")).select(F.xxhash64("text").alias("_file"), declared, F.lit(2.0).alias("score"))
    best = F.min(F.struct((-F.col("score")).alias("cosine"), "license")).alias("best")
    found = scored.unionByName(declared.where("license != ''")).groupBy("_file").agg(best)
    return found.select("_file", "best.license", F.least(F.lit(1.0), -F.col("best.cosine")).alias("score"))


def folder(path: Column) -> Column:
    """The directory of a path, `` for the topmost."""
    return F.regexp_replace(F.regexp_extract(path, "^(.*)/[^/]*$", 1), "/+$", "")


def nearest_licenses(folders: DataFrame, licensed: DataFrame) -> DataFrame:
    """`folder`, `inherited` and `inherited_from` for each of `folders` in or below a `folder` of `licensed`."""
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    paths = folders.select("folder", F.explode(F.array_distinct(above)).alias("above"))
    joined = paths.join(licensed.select(F.col("folder").alias("above"), "license"), "above")
    nearest = joined.groupBy("folder").agg(F.max(F.struct(F.length("above").alias("n"), "above", "license")).alias("x"))
    return nearest.select("folder", F.col("x.license").alias("inherited"), F.col("x.above").alias("inherited_from"))


def scan_licenses(files: DataFrame, templates: dict[str, tuple[str, ...]] | None = None, least: float = LEAST_COSINE) -> DataFrame:
    """The columns of `files` without `text`, with `license`, `score` (null if inherited) and `inherited_from`."""
    is_license = F.coalesce(F.col("path").rlike(LICENSE_FILE), F.lit(False))
    own = cut_lineage(own_licenses(files.select("text", is_license.alias("whole")), templates or TEMPLATES, least))
    others = [c for c in files.columns if c not in ("text", "license", "score", "inherited_from")]
    # Whole rows travel in one column, so that none of theirs is mistaken for a result.
    scored = files.select(F.struct(*others).alias("row"), F.xxhash64("text").alias("_file"), folder(F.col("path")).alias("folder"))
    scored = cut_lineage(scored.join(small(own), "_file", "left").drop("_file"))
    licensed = scored.where(F.col("license").isNotNull() & F.col("row.path").rlike(LICENSE_FILE))
    licensed = licensed.groupBy("folder").agg(F.min("license").alias("license"))
    folders = scored.where("license is null and folder is not null").select("folder").distinct()
    inherited = cut_lineage(nearest_licenses(folders, licensed))
    result = scored.join(small(inherited), "folder", "left")
    source = F.when(F.col("license").isNull(), F.col("inherited_from")).alias("inherited_from")
    return result.select("row.*", F.coalesce("license", "inherited").alias("license"), "score", source)
