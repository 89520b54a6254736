"""Licences of files by similarity to templates and by place in the directory tree.

Licence passages, header blocks and whole texts are compared with known notices, headers
and licence texts as sparse TF-IDF vectors; files without one take the licence of the
nearest directory above that has a licence file. Everything is DataFrame functions: the
vectors are rows of (passage, term, weight).
"""

from __future__ import annotations

import math
import re
from collections import Counter
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.storage import written

_FREE = "This {0} is free software{1} you can redistribute it and/or modify it under the terms of the GNU {2}General Public License "
_LATER = _FREE + "as published by the Free Software Foundation, either version {3} of the License, or (at your option) any later version. "
_ONLY = _FREE + "version {3} as published by the Free Software Foundation."
_REST = ("This {0} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
         "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {2}General Public License for more details. You should have "
         "received a copy of the GNU {2}General Public License along with this {0}. If not, see <https://www.gnu.org/licenses/>.")


def _gnu_headers(*names: str) -> list[str]:
    """The standard headers: the paragraph that names the version, alone and with the rest, and its form for one version only."""
    return [form.format(*names) for form in (_LATER, _LATER + _REST, _ONLY)]


def _creative_commons(name: str, short: str) -> list[str]:
    return [f"Licensed under CC {short} 4.0.", f"Licensed under a Creative Commons {name} 4.0 International License.",
            f"This work is licensed under the Creative Commons {name} 4.0 International License. To view a copy of this license, "
            f"visit http://creativecommons.org/licenses/{short.lower()}/4.0/ or send a letter to Creative Commons, PO Box 1866, "
            "Mountain View, CA 94042, USA.",
            f"Creative Commons {name} 4.0 International Public License"]


# Notices, headers and titles by which common licences are stated, under their SPDX identifiers.
NOTICES = {
    "MIT": ["Released under the MIT License.", "Permission is hereby granted, free of charge, to any person obtaining a copy "
            "of this software", "SPDX-License-Identifier: MIT"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "SPDX-License-Identifier: Apache-2.0",
                   'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
                   "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                "SPDX-License-Identifier: GPL-3.0-only", "SPDX-License-Identifier: GPL-3.0-or-later",
                "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007", *_gnu_headers("program", ":", "", "3")],
    "GPL-2.0": ["This program is licensed under the GNU General Public License, version 2.",
                "SPDX-License-Identifier: GPL-2.0-only",
                "GNU GENERAL PUBLIC LICENSE Version 2, June 1991", *_gnu_headers("program", ";", "", "2")],
    "LGPL-3.0": ["Licensed under the GNU Lesser General Public License, version 3.", "SPDX-License-Identifier: LGPL-3.0-only",
                 "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007", *_gnu_headers("library", ";", "Lesser ", "3")],
    "LGPL-2.1": ["Licensed under the GNU Lesser General Public License, version 2.1.", "SPDX-License-Identifier: LGPL-2.1-only",
                 "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999", *_gnu_headers("library", ";", "Lesser ", "2.1")],
    "AGPL-3.0": ["Licensed under the GNU Affero General Public License, version 3.", "SPDX-License-Identifier: AGPL-3.0-only",
                 "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007", *_gnu_headers("program", ":", "Affero ", "3")],
    "BSD-3-Clause": ["Redistribution and use in source and binary forms, with or without modification, are permitted",
                     "Licensed under the BSD 3-Clause License.", "SPDX-License-Identifier: BSD-3-Clause"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
                "SPDX-License-Identifier: MPL-2.0", "Mozilla Public License Version 2.0",
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
                "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."],
    "CC-BY-4.0": _creative_commons("Attribution", "BY"),
    "CC-BY-SA-4.0": _creative_commons("Attribution-ShareAlike", "BY-SA"),
    "CC-BY-NC-4.0": _creative_commons("Attribution-NonCommercial", "BY-NC"),
}
_TEXTS = {p.stem: p.read_text("utf-8") for p in sorted((Path(__file__).parent / "licence_texts").glob("*.txt"))}
TEMPLATES = {name: [*NOTICES.get(name, []), *([_TEXTS[name]] if name in _TEXTS else [])] for name in NOTICES | _TEXTS}
# Words may be parted by line ends and comment marks.
_PASSAGE = ("(?i)licen[sc]e|permission is hereby granted|redistribution and use|creative commons").replace(" ", "[^a-z0-9]+")
_LICENCE_FILE = r"(?i)^(licen[sc]e|copying|unlicense)([.-].*)?$"
# Whose work it is differs from file to file and says nothing about the licence.
_OWNER = r"(?im)^[^a-z0-9\n]*(copyright[^a-z0-9\n]*(\(c\)|©|[0-9]{4})[^\n]*|all rights reserved[^a-z0-9\n]*)$"
_COMMENT_END = r"(?m)^([ \t]*(?:#|//|--|;)[^\n]*\n)(?=[ \t]*[^ \t\n#/;-])"
_BLANK_LINES = r"(?i)\n(?:[^a-z0-9\n]*\n)+"
_HEADER_WORDS = 200  # longer templates are whole licence texts


def _template_weights(templates: dict[str, list[str]]) -> list[tuple[int, str, str, float]]:
    """(template, licence, term, weight) with unit length per template.

    Counts enter by their logarithm, or common words would make all long texts alike.
    """
    texts = [(name, Counter(re.findall(r"[a-z0-9]+", t.lower()))) for name, held in templates.items() for t in held]
    spread = Counter(term for _, terms in texts for term in terms)
    rows = []
    for number, (name, terms) in enumerate(texts):
        weights = {t: (1 + math.log(n)) * (1 + math.log(len(texts) / spread[t])) for t, n in terms.items()}
        length = math.sqrt(sum(w * w for w in weights.values()))
        rows += [(number, name, t, w / length) for t, w in weights.items()]
    return rows


def _words(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(text), "[^a-z0-9]+", " "))


def _passages(text: Column, templates: dict[str, list[str]]) -> Column:
    """What to compare of a text, as structs of its words and whether they are the whole text.

    These are lines and blocks between blank lines that speak of a licence, the whole
    text, and wherever a text goes on like the first three words of a notice, as many
    words as the notice has. The last finds notices wrapped over lines amid other text.
    """
    openings = set()
    for words in (re.findall("[a-z0-9]+", t.lower()) for held in templates.values() for t in held):
        if 3 < len(words) <= _HEADER_WORDS:
            openings.add(rf"\b(?=({' '.join(words[:3])}\b(?: [a-z0-9]+){{0,{len(words) - 3}}}))")
    bare = F.regexp_replace(text, _OWNER, "")
    blocks = F.split(F.regexp_replace(bare, _COMMENT_END, "$1\n"), _BLANK_LINES)
    speaking = F.filter(F.concat(F.split(text, "\n"), blocks), lambda part: part.rlike(_PASSAGE))
    whole = _words(bare)
    parts = F.concat(F.transform(speaking, _words), *[F.regexp_extract_all(whole, F.lit(o), 1) for o in sorted(openings)])
    return F.array_append(F.transform(F.array_except(parts, F.array(whole)), lambda p: F.struct(p.alias("words"), F.lit(False).alias("whole"))),
                          F.struct(whole.alias("words"), F.lit(True).alias("whole")))


def stated_licenses(files: DataFrame, templates: dict[str, list[str]] = TEMPLATES, least_cosine: float = 0.75) -> DataFrame:
    """(path, license, cosine, whole) of files with a passage close to a template; the closest wins.

    Passages are lines, header blocks and wrapped notices, wherever in the text they
    stand, and the text as a whole; ``whole`` tells whether that is close to a template.
    Terms that no template has count towards the length of its vector with the highest
    weight, so long prose that mentions a licence is not taken for a notice.
    """
    rows = _template_weights(templates)
    held = files.sparkSession.createDataFrame(rows, "template int, license string, term string, weight double")
    count = len({r[0] for r in rows})
    rarity = held.groupBy("term").agg((1 + F.log(F.lit(count) / F.count_distinct("template"))).alias("idf"))
    passages = written(files.where(F.col("text").rlike(_PASSAGE)).select("path", F.explode(_passages(F.col("text"), templates)).alias("p"))
                       .select("path", "p.*", F.md5("p.words").alias("passage")), "licence-passages")
    # Equal passages are compared once, however many files have them.
    terms = (passages.select("words").distinct()
             .select(F.md5("words").alias("passage"), F.explode(F.split("words", " ")).alias("term"))
             .groupBy("passage", "term").count())
    weighed = terms.join(F.broadcast(rarity), "term", "left").withColumn(  # as many rows as the templates have terms
        "w", (1 + F.log("count")) * F.coalesce("idf", F.lit(1 + math.log(count))))
    length = weighed.groupBy("passage").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("length"))
    products = (weighed.join(F.broadcast(held), "term").groupBy("passage", "template", "license")
                .agg(F.sum(F.col("w") * F.col("weight")).alias("dot")))
    close = products.join(length, "passage").withColumn("cosine", F.col("dot") / F.col("length")).where(F.col("cosine") >= least_cosine)
    best = close.groupBy("passage").agg(F.max(F.struct("cosine", "license")).alias("best"))
    return (passages.select("path", "whole", "passage").join(best, "passage").groupBy("path")
            .agg(F.max("best").alias("best"), F.max("whole").alias("whole"))
            .select("path", "best.license", "best.cosine", "whole"))


def licensed_files(files: DataFrame, templates: dict[str, list[str]] = TEMPLATES, least_cosine: float = 0.75,
                   any_name: bool = False) -> DataFrame:
    """The licence of every file, its own or the nearest one above it.

    ``files`` has path (directories separated by ``/``) and text; other columns are
    kept out. Returns one row per file row: path, license, cosine and inherited_from
    (the directory whose licence file applies). Without any, or with a null path, the
    last three are null; null text states nothing. If a directory has several licence
    files, the closest to a template counts; rows repeated under one path share it.
    With ``any_name`` a text that is a licence as a whole is a licence file under any name.
    """
    own = written(stated_licenses(files.select("path", "text"), templates, least_cosine), "stated-licences")
    name, directory = F.element_at(F.split("path", "/"), -1), F.regexp_replace("path", "/?[^/]*$", "")
    given = (own.where(name.rlike(_LICENCE_FILE) | (F.col("whole") & F.lit(any_name))).withColumn("directory", directory)
             .groupBy("directory").agg(F.max(F.struct("cosine", "license")).alias("given")))
    # Directories, not files, look for their nearest licence, so a large directory asks once.
    places = files.where("path is not null").select(directory.alias("place")).distinct()
    parts = F.split("place", "/")
    above = F.concat(F.array(F.lit("")), F.transform(F.sequence(F.lit(1), F.size(parts)), lambda k: F.array_join(F.slice(parts, 1, k), "/")))
    nearest = (places.select("place", F.explode(F.array_distinct(above)).alias("directory")).join(given, "directory")
               .groupBy("place").agg(F.max(F.struct(F.length("directory").alias("depth"), "directory", "given")).alias("near")))
    return (files.select("path").withColumn("place", directory).join(own, "path", "left").join(nearest, "place", "left")
            .select("path", F.coalesce("license", "near.given.license").alias("license"), F.coalesce("cosine", "near.given.cosine").alias("cosine"),
                    F.when(F.col("license").isNull(), F.col("near.directory")).alias("inherited_from")))
