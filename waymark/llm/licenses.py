"""Find the licence of every file of a tree of sources.

Only built-in DataFrame functions are used. A file's notice, the lines that speak of
licences and rights, is compared with the usual notices of known licences by the cosine of
their TF-IDF vectors. A licence file is first compared as a whole, with full licence texts
too, and by its notice where that matches none. A file without a notice of its own has the licence of the nearest folder above it that holds a licence file.
"""

from __future__ import annotations

from functools import reduce
from operator import or_
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.llm.storage import stored

#: Notices as their licences ask for them, by SPDX id.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction. The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD-2-Clause", "Use of this source code is governed by a BSD 2-Clause license."),
    ("ISC", "Released under the ISC License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("LGPL-2.1-or-later", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("LGPL-3.0-or-later", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("AGPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0-or-later", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]

#: Full texts, one file for each SPDX id.
TEXTS = Path(__file__).with_name("licence_texts")

MIN_COSINE = 0.6

_RIGHTS = ("license", "licence", "copyright", "permission", "permitted", "redistribut", "public domain", "spdx")
#: A line that names its licence, or several joined by words, by SPDX id.
_SPDX = r"(?i:SPDX-License-Identifier):[ \t]*(\(*[A-Za-z0-9][A-Za-z0-9.+-]*\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[A-Za-z0-9][A-Za-z0-9.+-]*\)*)*)"
_LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicense)[^/]*$"


def _speaks_of_rights(text: Column) -> Column:
    # Plain searches in one lower-case copy: a pattern would take many times as long on whole texts.
    return F.exists(F.array(F.lower(text)), lambda low: reduce(or_, [low.contains(word) for word in _RIGHTS]))


def _terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}0-9]+"), lambda t: t != "")


def _counted(notices: DataFrame, *keys: str) -> DataFrame:
    """How often each term stands in each notice."""
    return notices.select(*keys, F.explode(_terms(F.col("notice"))).alias("term")).groupBy(*keys, "term").agg(
        F.count("*").alias("n")
    )


def _matched(notices: DataFrame, min_cosine: float) -> DataFrame:
    """The known notice that each different notice is closest to, if close enough."""
    spark = notices.sparkSession
    full = [(file.stem, file.read_text("utf-8"), True) for file in sorted(TEXTS.glob("*.txt"))]
    every = [(k, *x) for k, x in enumerate([(*x, False) for x in NOTICES] + full)]
    known = spark.createDataFrame(every, "known int, licence string, notice string, full boolean")
    # How rare a term is among the notices of all files, each file counted, and the known ones.
    all_files = notices.agg(F.coalesce(F.sum("files"), F.lit(0))).first()[0]
    spread = (
        notices.select("files", F.explode(F.array_distinct(_terms(F.col("notice")))).alias("term"))
        .unionByName(known.select(F.lit(1).cast("bigint").alias("files"), F.explode(F.array_distinct(_terms(F.col("notice")))).alias("term")))
        .groupBy("term")
        .agg(F.sum("files").alias("with_term"))
        .select("term", (1 + F.log(F.lit(float(all_files + len(every) + 1)) / (F.col("with_term") + 1))).alias("rarity"))
    )
    own = _counted(notices, "hash", "whole").join(spread, "term").select("hash", "whole", "term", (F.col("n") * F.col("rarity")).alias("weight"))
    theirs = _counted(known, "known", "licence", "full").join(spread, "term").select(
        "known", "licence", "full", "term", (F.col("n") * F.col("rarity")).alias("known_weight")
    )
    length = own.groupBy("hash").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length"))
    known_length = theirs.groupBy("known").agg(F.sqrt(F.sum(F.col("known_weight") * F.col("known_weight"))).alias("known_length"))
    return (
        own.join(theirs, "term")
        .where("whole or not full")
        .groupBy("hash", "known", "licence")
        .agg(F.sum(F.col("weight") * F.col("known_weight")).alias("product"))
        .join(length, "hash")
        .join(known_length, "known")
        .withColumn("cosine", F.least(F.lit(1.0), F.col("product") / F.col("length") / F.col("known_length")))
        .where(F.col("cosine") >= min_cosine)
        .groupBy("hash")
        .agg(F.max_by(F.struct("licence", "cosine"), F.struct(F.round("cosine", 9), -F.col("known"))).alias("found"))
    )


def file_licences(files: DataFrame, path: str = "path", text: str = "text", min_cosine: float = MIN_COSINE) -> DataFrame:
    """The licence of each file: ``path``, ``licence``, ``cosine`` and ``inherited_from``.

    ``licence`` is an SPDX id, or the expression of ids that an SPDX line gives, which goes
    before all else with a cosine of 1. It is null where neither the file nor a folder above it tells.
    ``inherited_from`` is the folder (empty for the top) whose licence file decides for a
    file without a notice of its own; of several licence files in a folder the first by
    name does. A notice unlike all known ones decides nothing. Null texts have no notice, and a
    file without a path inherits nothing. Repeated rows get repeated results.
    """
    is_licence_file = F.coalesce(F.col(f"`{path}`").rlike(_LICENCE_FILE), F.lit(False))
    speaking = F.array_join(F.filter(F.split(f"`{text}`", "\n"), _speaks_of_rights), "\n")
    notice = F.when(_speaks_of_rights(F.col(f"`{text}`")), speaking)
    whole = F.when(is_licence_file, F.col(f"`{text}`"))
    read = files.select(
        F.col(f"`{path}`").alias("path"), is_licence_file.alias("is_licence_file"), notice.alias("notice"), whole.alias("whole")
    ).withColumn("declared", F.nullif(F.regexp_extract("notice", _SPDX, 1), F.lit("")))
    # The hash of a whole file differs from that of a notice with the same text.
    read = stored(
        read.withColumn("hash", F.when(F.col("notice").isNotNull(), F.xxhash64("notice"))).withColumn(
            "whole_hash", F.when(F.col("whole").isNotNull(), F.xxhash64("whole", F.lit("whole")))
        )
    )
    # Most files share their notice with others, so each different one is compared once.
    both = read.select("hash", "notice", F.lit(False).alias("whole")).unionByName(
        read.select(F.col("whole_hash").alias("hash"), F.col("whole").alias("notice"), F.lit(True).alias("whole"))
    )
    notices = both.where("hash is not null").groupBy("hash", "whole").agg(F.count("*").alias("files"), F.first("notice").alias("notice"))
    matched = stored(_matched(notices, min_cosine))
    of_whole = matched.select(F.col("hash").alias("whole_hash"), F.col("found").alias("found_whole"))
    own = (
        read.drop("notice", "whole")
        .join(matched, "hash", "left")
        .join(of_whole, "whole_hash", "left")
        .withColumn("declared", F.when(F.col("declared").isNotNull(), F.struct(F.col("declared").alias("licence"), F.lit(1.0).alias("cosine"))))
        .withColumn("found", F.coalesce("declared", "found_whole", "found"))
    )

    folder = F.regexp_replace("path", r"/?[^/]*$", "")
    by_folder = (
        own.where("is_licence_file and found is not null")
        .groupBy(folder.alias("folder"))
        .agg(F.min_by("found", "path").alias("inherited"))
    )
    parts = F.split(folder, "/")
    above = F.when(folder == "", F.array(F.lit(""))).otherwise(
        F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    )
    # Folders without a decided file are looked up once each, not once for each file in them.
    nearest = (
        own.where("found is null and path is not null")
        .select(folder.alias("of"), above.alias("above"))
        .distinct()
        .select("of", F.explode("above").alias("folder"))
        .join(by_folder, "folder")
        .groupBy("of")
        .agg(F.max_by(F.struct("folder", "inherited"), F.length("folder")).alias("nearest"))
    )
    return own.join(nearest, (folder == F.col("of")) & F.col("found").isNull(), "left").select(
        "path",
        F.coalesce("found.licence", "nearest.inherited.licence").alias("licence"),
        F.coalesce("found.cosine", "nearest.inherited.cosine").alias("cosine"),
        F.col("nearest.folder").alias("inherited_from"),
    )
