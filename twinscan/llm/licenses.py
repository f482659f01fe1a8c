"""Licences of the files of a corpus, from their own notices or their folder's.

A file's notice is made of its lines that speak of licensing. It is compared
with licence templates by the cosine of sparse TF-IDF vectors. Files without a
notice of their own inherit the licence of the nearest folder above them that
holds a licence file. Equal notices are compared once, and folders are joined
once each, so neither depends on how many files share them. Everything is
built from Spark's own functions.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from twinscan.session import materialize

#: Typical wordings of notices and file headers, by SPDX identifier.
HEADERS = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                   "except in compliance with the License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License, the Simplified BSD License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License, the New or Revised BSD License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0, the Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "Licensed under the Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0, the Creative Commons Attribution-ShareAlike 4.0 License."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0 Universal."),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation; either version 2 of the "
                "License, or (at your option) any later version."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the "
                "License, or (at your option) any later version."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU "
                 "Lesser General Public License as published by the Free Software Foundation, either version 3 of the "
                 "License, or (at your option) any later version."),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                 "Affero General Public License as published by the Free Software Foundation, either version 3 of the "
                 "License, or (at your option) any later version."),
    ("GPL-1.0", "Licensed under the GNU General Public License, version 1."),
    ("LGPL-2.0", "Licensed under the GNU Library General Public License, version 2."),
    ("LGPL-2.1", "Licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
                 "Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the "
                 "License, or (at your option) any later version."),
    ("GFDL-1.2", "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
                 "Documentation License, Version 1.2 or any later version published by the Free Software Foundation."),
    ("GFDL-1.3", "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
                 "Documentation License, Version 1.3 or any later version published by the Free Software Foundation."),
    ("Artistic-1.0", "Licensed under the Artistic License 1.0."),
    ("ISC", "Licensed under the ISC License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "MIT License. Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files, to deal in the Software without restriction."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain. The Unlicense."),
)
NOTICE = (r"(?i)licen[cs]e|copyright|spdx|public domain|redistribut|hereby granted|neither the name|endorse or promote"
          r"|permission to use|without fee|permission notice|provided .?.as is|noncommercial|sharealike|affero|\bgnu\b")
#: Lines that only name who holds the copyright, which tell no licence.
HOLDER = r"(?i)^\W*copyright\s+(\(c\)|©|\d|\[)(?!.*licen[cs]e)"
LICENSE_FILE = r"(?i)^(un)?(licen[cs]e|copying)([._-].*)?$"
TERM = r"([a-z]+|[0-9]+(?:\.[0-9]+)*)"
#: How far a notice may be from its licence, as a share of its distance to the next
#: one; the distance is 1 less the cosine. Versions of one licence reach 0.95.
MAX_DISTANCE = 0.96
#: Licence texts, each in a file named by its SPDX identifier.
TEXTS = Path(__file__).with_name("license_texts")


@cache
def standard_templates() -> tuple[tuple[str, str], ...]:
    """(license, text) of the headers and of the licence texts. Each text is
    there whole, as files without line breaks in their paragraphs show it, and
    as the lines that are a file's notice otherwise."""
    texts = [(path.stem, path.read_text(encoding="utf-8")) for path in sorted(TEXTS.glob("*.txt"))]
    notices = [(name, "\n".join(line for line in text.split("\n")
                                if re.search(NOTICE, line) and not re.search(HOLDER, line))) for name, text in texts]
    return (*HEADERS, *notices, *texts)


def _terms(df: DataFrame, key: str, text: str) -> DataFrame:
    """(key, term, tf) of the words and version numbers of a text column."""
    return (df.select(key, F.explode(F.regexp_extract_all(F.lower(text), F.lit(TERM))).alias("term"))
            .groupBy(key, "term").agg(F.count("*").alias("tf")))


def template_table(spark: SparkSession, templates: tuple[tuple[str, str], ...] | None = None) -> DataFrame:
    """(template, license, template_text), a row for each template, by default of the standard ones."""
    rows = F.array(*[F.struct(F.lit(i).alias("template"), F.lit(name).alias("license"), F.lit(text).alias("template_text"))
                     for i, (name, text) in enumerate(templates or standard_templates())])
    return spark.range(1).select(F.explode(rows).alias("t")).select("t.*")


def match_notices(notices: DataFrame, templates: DataFrame, min_similarity: float = 0.5, max_distance: float = MAX_DISTANCE) -> DataFrame:
    """(notice_id, license, similarity) of notices (notice_id, notice) whose
    best template has at least the given cosine and is clearly closer than any
    other licence, by ``max_distance``. A notice that is about as close to two licences
    is a third one's or names both, so it tells none.

    Terms are weighted by how few templates hold them; a term of no template
    weighs most.
    """
    tf = _terms(templates, "template", "template_text")
    n = templates.agg(F.count("*").alias("n"))   # one row
    idf = (tf.groupBy("term").agg(F.count("*").alias("df")).join(F.broadcast(n))
           .select("term", (F.log((1 + F.col("n")) / (1 + F.col("df"))) + 1).alias("idf"),
                   (F.log(1.0 + F.col("n")) + 1).alias("rarest")))
    weights = tf.join(idf, "term").select("template", "term", (F.col("tf") * F.col("idf")).alias("weight"))
    norm = weights.groupBy("template").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    unit = weights.join(norm, "template").select("template", "term", (F.col("weight") / F.col("norm")).alias("unit"))
    by_term = F.broadcast(   # as many rows as the templates have words
        idf.join(unit, "term").groupBy("term", "idf").agg(F.collect_list(F.struct("template", "unit")).alias("uses")))
    rarest = F.broadcast(n.select((F.log(1.0 + F.col("n")) + 1).alias("rarest")))
    own = (_terms(notices, "notice_id", "notice").join(by_term, "term", "left").join(rarest)
           .withColumn("weight", F.col("tf") * F.coalesce("idf", "rarest")))
    lengths = own.groupBy("notice_id").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))
    dots = (own.select("notice_id", "weight", F.explode("uses").alias("use"))
            .groupBy("notice_id", "use.template").agg(F.sum(F.col("weight") * F.col("use.unit")).alias("dot")))
    names = F.broadcast(templates.select("template", "license"))
    by_license = (dots.join(lengths, "notice_id").join(names, "template")
                  .groupBy("notice_id", "license").agg(F.round(F.max(F.col("dot") / F.col("length")), 9).alias("similarity")))
    # at most a row for each licence that has a template
    ranked = by_license.groupBy("notice_id").agg(
        F.sort_array(F.collect_list(F.struct("similarity", "license")), asc=False).alias("ranked"))
    best, second = F.get("ranked", F.lit(0)), F.coalesce(F.get("ranked", F.lit(1))["similarity"], F.lit(0.0))
    closer = (best["similarity"] > second) & (1 - best["similarity"] <= max_distance * (1 - second))
    return (ranked.where((best["similarity"] >= min_similarity) & closer)
            .select("notice_id", best["license"].alias("license"), best["similarity"].alias("similarity")))


def scan_licenses(files: DataFrame, templates: tuple[tuple[str, str], ...] | None = None,
                  min_similarity: float = 0.5, path_col: str = "path", text_col: str = "text",
                  max_distance: float = MAX_DISTANCE) -> DataFrame:
    """The columns of ``files`` but its text, with license, similarity, found
    ('own', 'inherited' or 'none') and license_path (the licence file
    inherited from).

    Licence files are those named like LICENSE or COPYING. Of several in one
    folder the most similar to a template counts, then the first by path. A
    null path has no folder and inherits nothing; null and empty texts have no
    notice. Repeated rows stay. Columns of ``files`` that are named like the
    new ones are replaced.
    """
    new = ("license", "similarity", "found", "license_path")
    kept = [c for c in files.columns if c != text_col and c.lower() not in new]
    path = F.col(path_col)
    lines = F.filter(F.split(F.col(text_col), "\n"), lambda line: line.rlike(NOTICE) & ~line.rlike(HOLDER))
    notice = F.when(F.col(text_col).rlike(NOTICE), F.array_join(lines, "\n"))
    rows = materialize(files.select(
        F.struct(*kept).alias("row"), path.alias("path"), F.regexp_replace(path, r"/?[^/]*$", "").alias("folder"),
        F.regexp_extract(path, r"[^/]*$", 0).rlike(LICENSE_FILE).alias("is_license"), notice.alias("notice")), "notices")
    rows = rows.withColumn("notice_id", F.sha2("notice", 256))
    notices = rows.where(F.col("notice").isNotNull()).groupBy("notice_id").agg(F.first("notice").alias("notice"))
    matched = materialize(match_notices(notices, template_table(files.sparkSession, templates), min_similarity,
                                        max_distance), "licenses")
    known = rows.drop("notice").join(matched, "notice_id", "left")

    holders = (known.where(F.col("is_license") & F.col("license").isNotNull())
               .groupBy("folder").agg(F.min(F.struct((-F.col("similarity")).alias("order"), "path", "license")).alias("held"))
               .select(F.col("folder").alias("above"), "held"))
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda i: F.struct(
        i.alias("depth"), F.array_join(F.slice(parts, 1, i), "/").alias("above")))
    inherited = (known.where(F.col("license").isNull() & F.col("folder").isNotNull()).select("folder").distinct()
                 .select("folder", F.explode(above).alias("a")).select("folder", "a.*")
                 .join(holders, "above").groupBy("folder")
                 .agg(F.max_by("held", "depth").alias("held")))
    own = F.col("license").isNotNull()
    return (known.join(inherited, "folder", "left")
            .select(*[F.col("row")[c].alias(c) for c in kept],
                    F.coalesce("license", "held.license").alias("license"),
                    F.when(own, F.col("similarity")).otherwise(-F.col("held.order")).alias("similarity"),
                    F.when(own, "own").when(F.col("held").isNotNull(), "inherited").otherwise("none").alias("found"),
                    F.when(~own, F.col("held.path")).alias("license_path")))
