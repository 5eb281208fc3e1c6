"""Find the licence of every file from its text, or else from the nearest licence file above it.

Lines that mention licensing are compared with the short grants authors put
into their files, and licence files as a whole also with the standard full
texts, by the cosine of their TF-IDF vectors. Files that state none take over the licence of the closest
directory above them that has a licence file.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeloom.llm.tables import stage

# Texts that grant each licence, as authors usually put them.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or any later version."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]
STATEMENT = r"(?im)^[^\n]*(?:licen[sc]e|permission|redistribut|public domain)[^\n]*"
LICENCE_FILE = r"(?i)(?:^|/)(?:licen[sc]e|copying|unlicense)[^/]*$"
TERM = r"[\p{L}\p{N}]+(?:[.\-][\p{L}\p{N}]+)*"
MIN_COSINE = 0.7


def full_texts() -> list[tuple[str, str]]:
    """Standard texts of whole licence files: (license, text).

    The Affero licence is the GPL's text under its own name, so its template is made from that.
    """
    files = resources.files("changeloom.llm").joinpath("licence_texts").iterdir()
    texts = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in files if f.name.endswith(".txt")}
    affero = texts["GPL-3.0"].replace("GNU General Public", "GNU Affero General Public").replace("GNU GENERAL PUBLIC", "GNU AFFERO GENERAL PUBLIC")
    return sorted((texts | {"AGPL-3.0": affero}).items())


def _terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0))


def score_statements(statements: DataFrame, templates: DataFrame) -> DataFrame:
    """Best licence of each distinct statement: (id, license, score, is_full).

    `statements` has (statement, is_full) and `templates` (license, template,
    is_full); full templates are compared with full statements only. Both are
    taken as TF-IDF vectors; a term's rarity is counted over all statements
    and templates. Statements that share no term with a template have no row.
    Each statement has a best full template and a best short one, if any.
    """
    texts = statements.select(F.xxhash64("statement").alias("id"), "statement", F.lit(None).cast("string").alias("license"), "is_full").union(
        templates.select(F.xxhash64("license", "template"), "template", "license", "is_full")
    )
    counted = stage(
        texts.select("id", "license", "is_full", F.explode(_terms(F.col("statement"))).alias("term")).groupBy("id", "license", "is_full", "term").agg(F.count("*").alias("uses")), "licence-terms"
    )
    total = counted.select("id").distinct().count()
    rarity = counted.groupBy("term").agg((F.log((1 + F.lit(total)) / (1 + F.count("*"))) + 1).alias("rarity"))
    weighed = counted.join(rarity, "term").select("id", "license", "is_full", "term", (F.col("uses") * F.col("rarity")).alias("weight"))
    norms = weighed.groupBy("id").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"))
    known = weighed.where("license IS NOT NULL").join(norms, "id").select(F.col("id").alias("template"), F.col("license").alias("found"), F.col("is_full").alias("by_full"), "term", (F.col("weight") / F.col("norm")).alias("part"))
    products = weighed.where("license IS NULL").join(known, "term").where("is_full OR NOT by_full").groupBy("id", "template", "found", "by_full").agg(F.sum(F.col("weight") * F.col("part")).alias("product"))
    scored = products.join(norms, "id").withColumn("score", F.least(F.col("product") / F.col("norm"), F.lit(1.0)))
    best = scored.groupBy("id", "by_full").agg(F.max(F.struct("score", "found")).alias("best"))
    return best.select("id", F.col("best.found").alias("license"), F.col("best.score").alias("score"), F.col("by_full").alias("is_full"))


def ancestors(directory: Column) -> Column:
    """A directory and all above it, up to the root ''."""
    parts = F.split(directory, "/")
    return F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))


def scan_licenses(files: DataFrame, row_id: str, path: str = "path", text: str = "text", min_cosine: float = MIN_COSINE) -> DataFrame:
    """Licence of every file: (`row_id`, path, license, score, inherited_from).

    inherited_from is the directory whose licence file applies, or null if the
    file states its licence itself. A file without either has null in all
    three. A licence file whose terms match no template still applies to its
    directory, so what lies there has a null licence and takes none from above. A licence file's likeness to a full text counts before its single
    lines, which several licences may share. A null text states nothing; a null path inherits nothing. Files may
    repeat; each has its own row.
    """
    spark = files.sparkSession
    is_licence = F.coalesce(F.col(path).rlike(LICENCE_FILE), F.lit(False))
    lines = F.coalesce(F.regexp_extract_all(F.col(text), F.lit(STATEMENT), F.lit(0)), F.array().cast("array<string>"))
    found = stage(
        files.select(
            F.col(row_id).alias("row"), F.col(path).alias("path"), is_licence.alias("is_licence"), F.regexp_replace(path, "/?[^/]*$", "").alias("directory"),
            F.array_distinct(lines).alias("lines"), F.when(is_licence, F.col(text)).alias("whole"),
        ),
        "licence-statements",
    )
    marked = F.concat(F.transform("lines", lambda line: F.struct(line.alias("statement"), F.lit(False).alias("is_whole"))), F.array(F.struct(F.col("whole").alias("statement"), F.lit(True).alias("is_whole"))))
    stated = found.select("row", "path", "is_licence", "directory", F.explode(marked).alias("stated")).select("row", "path", "is_licence", "directory", "stated.*").where("statement IS NOT NULL")
    distinct = stated.groupBy("statement").agg(F.max("is_whole").alias("is_full"))
    templates = spark.createDataFrame([(*t, False) for t in TEMPLATES] + [(*t, True) for t in full_texts()], "license string, template string, is_full boolean")
    scores = score_statements(distinct, templates).where(F.col("score") >= min_cosine)
    own = stage(
        stated.withColumn("id", F.xxhash64("statement")).join(scores, "id").where("is_whole OR NOT is_full")
        .groupBy("row", "path", "is_licence", "directory").agg(F.max(F.struct("is_full", "score", "license")).alias("own")), "licences-stated"
    )
    named = own.where("is_licence").groupBy(F.col("directory").alias("above")).agg(F.max("own").alias("given"))
    by_directory = found.where("is_licence").select(F.col("directory").alias("above")).distinct().join(named, "above", "left")
    above = found.select("directory").distinct().select("directory", F.explode(ancestors(F.col("directory"))).alias("above")).join(by_directory, "above")
    nearest = above.groupBy("directory").agg(F.max(F.struct(F.length("above").alias("depth"), "above", "given")).alias("nearest"))
    stating = own.select(F.col("row").alias("r"), F.col("path").alias("p"), "own")
    joined = found.select("row", "path", "directory").join(stating, F.col("row").eqNullSafe(F.col("r")) & F.col("path").eqNullSafe(F.col("p")), "left").join(nearest, "directory", "left")
    return joined.select(
        F.col("row").alias(row_id), "path", F.coalesce("own.license", "nearest.given.license").alias("license"), F.coalesce("own.score", "nearest.given.score").alias("score"),
        F.when(F.col("own").isNull(), F.col("nearest.above")).alias("inherited_from"),
    )
