"""License scan: TF-IDF cosine to templates, then inheritance by directory.

An SPDX identifier in a file names its license.  Otherwise whole licence files,
comments, paragraphs and lines that speak of a license are compared with full
licence texts, standard headers and short notices as sparse TF-IDF vectors, and
the largest of these parts that is close to one decides.  A file without a statement of its own takes
the license of the nearest directory above it that has a licence file.
Everything is a DataFrame or SQL expression.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesframe.llm.common import written

# License identifiers and short notices that grant them.
NOTICES = {
    "MIT": ["Released under the MIT License.", "Permission is hereby granted, free of charge, to any person obtaining a copy of "
            "this software and associated documentation files, to deal in the Software without restriction."],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "you may not use this file except in compliance with the License."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3."],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2."],
    "BSD-3-Clause": ["Use of this source code is governed by a BSD-style license.", "Redistribution and use in source and binary "
                     "forms, with or without modification, are permitted provided that the following conditions are met."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "Licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright; dedicated to the public domain under CC0 1.0."],
    "Proprietary": ["All rights reserved."],
}
GNU_GRANT = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by "
             "the Free Software Foundation, either version {version} of the License, or (at your option) any later version.")
GNU_REST = ("This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
            "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details. You should have received a copy "
            "of the GNU {name} along with this program. If not, see <https://www.gnu.org/licenses/>.")
GNU = {"GPL-2.0": ("General Public License", "2"), "GPL-3.0": ("General Public License", "3"),
       "LGPL-2.1": ("Lesser General Public License", "2.1"), "LGPL-3.0": ("Lesser General Public License", "3")}
# Standard file headers by paragraph.
HEADERS = {license: [part.format(name=name, version=version) for part in (GNU_GRANT, GNU_REST)] for license, (name, version) in GNU.items()} | {
    "Apache-2.0": ['Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the '
                   "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
                   'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" '
                   "BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language "
                   "governing permissions and limitations under the License."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed "
                "with this file, You can obtain one at https://mozilla.org/MPL/2.0/."],
}
# What a part must mention to be looked at as a license statement.
MENTION = r"(?i)\blicen[sc]|\bcopyright|\brights reserved|\bpublic domain|\bpermission is hereby|\bredistribution and use|\bSPDX"
# Sources such as license_utils.py are no licence files.
LICENCE_FILE = r"(?i)^(?!.*\.(?:py|js|jsx|ts|tsx|java|kt|scala|go|rs|c|h|cc|cpp|hpp|cs|rb|php|pl|sh|css|sql|json|ya?ml|xml)$)(?:(?:un)?licen[sc]e|copying|copyright)"
SPDX = r"(?i)SPDX-License-Identifier:[\s(]*([\w.-]*[\w+](?:\s+(?:OR|AND|WITH)\s+[\w.-]*[\w+])*)"
# Line ends that no comment line follows, lines without words, and comments between marks.
COMMENT_END, PARAGRAPH_END, COMMENT = r"\n(?![ \t]*(?:#|//|\*|--|;|%))", r"\n[^\p{L}\p{N}\n]*(?=\n)", r"(?s)(/\*.*?\*/|<!--.*?-->)"
TERM = r"[\p{L}\p{N}]+(?:[.-][\p{L}\p{N}]+)*"
SIMILARITY = 0.6


def templates() -> list[tuple[str, str]]:
    """(license, text) of all notices, standard headers and full licence texts."""
    found = [(name, text) for name, texts in NOTICES.items() for text in texts]
    # The second paragraph of a GNU header names no version, so it is no template by itself.
    found += [(name, text) for name, parts in HEADERS.items() for text in {parts[0], " ".join(parts)}]
    return found + [(path.stem, path.read_text("utf-8")) for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))]


def matched_statements(statements: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(id, license, score) for the distinct texts of ``statements`` that match a template.

    ``statements`` has id, statement and copies; terms are weighted by how rare they
    are over all copies, and repeated ones count by the logarithm, so that long texts are
    not alike for their common words.  Of equally close templates the first name wins.
    """
    spark = statements.sparkSession
    known = spark.createDataFrame([(i, *one) for i, one in enumerate(templates())], "template int, license string, statement string")

    def terms(df: DataFrame, *columns: str) -> DataFrame:
        found = F.regexp_extract_all(F.lower("statement"), F.lit(TERM), F.lit(0))
        return df.select(*columns, F.explode(found).alias("term")).groupBy(*columns, "term").agg((F.log(F.count("*")) + 1).alias("times"))

    counted = written(terms(statements, "id", "copies"), "statement-terms")
    total = statements.agg(F.sum("copies")).first()[0] or 0
    seen = counted.groupBy("term").agg(F.sum("copies").alias("copies"))
    model = terms(known, "license", "template")
    idf = F.log(F.lit(1 + total) / (F.lit(1) + F.coalesce("copies", F.lit(0)))) + 1
    weights = counted.join(seen.select("term", idf.alias("idf")), "term") \
        .select("id", "term", (F.col("times") * F.col("idf")).alias("weight"))
    model = model.join(seen, "term", "left") \
        .select("license", "template", "term", (F.col("times") * idf).alias("model_weight"))
    norm = F.sqrt(F.sum(F.col("model_weight") * F.col("model_weight")).over(Window.partitionBy("license", "template")))
    model = written(model.withColumn("model_weight", F.col("model_weight") / norm), "license-templates")
    length = weights.groupBy("id").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length"))
    closest = weights.join(model, "term").groupBy("id", "license", "template") \
        .agg(F.sum(F.col("weight") * F.col("model_weight")).alias("product")) \
        .join(length, "id").select("id", "license", (F.col("product") / F.col("length")).alias("score")) \
        .where(F.col("score") >= similarity)
    return closest.groupBy("id").agg(F.min(F.struct((-F.round("score", 9)).alias("far"), "license")).alias("best")) \
        .select("id", "best.license", (-F.col("best.far")).alias("score"))


def scan_licenses(files: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Per file (path, text): license, score and the directory it comes from.

    A file's own license is that of its SPDX identifier (score 1; without "-only"
    and "-or-later") or of its largest, then closest statement; ``inherited_from``
    is null then.  Otherwise both come from the nearest directory at or above the
    file's own that holds a licence file, and score is null; where that matches no
    template the license is unknown: null, with the directory.  Files with neither
    have null in all three.  Null and empty texts have no statement; a null path
    lies in no directory.  Repeated paths keep their rows, and rows with equal
    path and text are judged alike; other columns are ignored.
    """
    name, folder = F.regexp_extract("path", r"([^/]*)$", 1), F.regexp_replace("path", r"/?[^/]*$", "")
    is_licence = F.coalesce(name.rlike(LICENCE_FILE), F.lit(False))
    # Most files mention no license and are not cut up; a column of its own, so that this is found out once.
    files = files.select("path", "text", F.when(F.col("text").rlike(MENTION), F.col("text")).alias("mentioning"))
    text = F.col("mentioning")
    comments = F.concat(F.split(text, COMMENT_END), F.regexp_extract_all(text, F.lit(COMMENT), F.lit(1)))

    def parts(size: int, texts: Column) -> Column:
        wanted = F.filter(texts, lambda part: part.rlike(MENTION)) if size else texts
        return F.coalesce(F.transform(wanted, lambda part: F.struct(F.lit(size).alias("rank"), F.trim(part).alias("statement"))),
                          F.array().cast("array<struct<rank: int, statement: string>>"))

    statements = F.concat(parts(0, F.when(is_licence & F.col("text").isNotNull(), F.array("text"))),
                          parts(1, F.filter(comments, lambda part: part.contains("\n"))),
                          parts(2, F.split(text, PARAGRAPH_END)), parts(3, F.split(text, "\n")))
    spdx = F.regexp_replace(F.regexp_extract(text, SPDX, 1), r"(?i)-only\b|-or-later\b|\+", "")
    files = files.select("path", F.xxhash64("path", "text").alias("file"), folder.alias("folder"),
                         is_licence.alias("is_licence"), F.nullif(spdx, F.lit("")).alias("spdx"),
                         F.array_distinct(statements).alias("statements"))
    files = written(files, "license-statements")
    stated = files.where("spdx is null").select("file", "folder", "is_licence", F.explode("statements").alias("one")).select("file", "folder", "is_licence", "one.*") \
        .withColumn("id", F.xxhash64("statement"))
    known = written(matched_statements(stated.groupBy("id").agg(F.min("statement").alias("statement"), F.count("*").alias("copies")), similarity), "matched-statements")
    named = files.where("spdx is not null").select("file", "folder", "is_licence", F.lit(0).alias("rank"), F.lit(1.0).alias("score"), F.col("spdx").alias("license"))
    best = F.min(F.struct("rank", (-F.col("score")).alias("far"), "license"))
    own = written(stated.join(known, "id").select(named.columns).unionByName(named)
                  .groupBy("file", "folder", "is_licence").agg(best.alias("own")), "own-licenses")
    licensed = files.where("is_licence").select("file", "folder").join(own.select("file", "own"), "file", "left") \
        .groupBy("folder").agg(F.min("own").alias("own")) \
        .select(F.col("folder").alias("above"), F.col("own.license").alias("folder_license"))
    # Every directory with its own path and those of all directories above it.
    steps = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    nearest = files.select("folder").where("folder is not null").distinct() \
        .select("folder", F.explode(F.array_distinct(above)).alias("above")).join(licensed, "above") \
        .groupBy("folder").agg(F.max(F.struct(F.length("above").alias("depth"), "above", "folder_license")).alias("near"))
    return files.select("path", "file", "folder").join(own.select("file", "own").distinct(), "file", "left") \
        .join(written(nearest, "folder-licenses"), "folder", "left") \
        .select("path", F.coalesce("own.license", "near.folder_license").alias("license"),
                (-F.col("own.far")).alias("score"), F.when(F.col("own").isNull(), F.col("near.above")).alias("inherited_from"))
