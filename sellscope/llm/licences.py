"""Licences of files, from their notices or the nearest licence file above them."""

from __future__ import annotations

import re
from importlib import resources

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellscope.llm.common import Scratch

LEAST_COSINE = 0.5
# Whole licences share their legal wording: others reach 0.8, most copies of the same one 0.86 and more.
LEAST_COSINE_WHOLE = 0.85
# Templates of more terms are whole licences, not notices.
NOTICE_TERMS = 80

# Usual wording of licence notices, by SPDX identifier.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("GPL-2.0", "This program is free software; you can redistribute it under the terms of the GNU General Public License, version 2."),
    ("GPL-3.0", "This program is free software: you can redistribute it under the terms of the GNU General Public License, version 3."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("MIT", "Released under the MIT License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
]

NOTICE_WORD = r"(?i)\b(?:licen[sc]ed?|copyright|spdx|redistribut\w+|hereby granted)\b"
LICENCE_FILE = r"(?i)^(licen[sc]e|copying|notice)(\..*)?$"
TERM = r"[a-z0-9]+(?:\.[0-9]+)*"
IDENTIFIER = r"SPDX-License-Identifier:[ \t]*\(?([A-Za-z0-9.-]*[A-Za-z0-9])"
# Lines that don't start like a comment (#, //, /*, *, --, ; or %).
NO_COMMENT = r"(?m)^(?![ \t]*(?:[#*;%]|//|/\*|--)).*$"


def whole_licences() -> list[tuple[str, str]]:
    """Complete licence texts, by SPDX identifier."""
    folder = resources.files("sellscope.llm") / "licence_texts"
    texts = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in folder.iterdir() if f.name.endswith(".txt")}
    # The Affero licence is the GPL under its own name, with one more section.
    texts["AGPL-3.0"] = re.sub(r"(?i)\bGNU(\s+)General(?=\s+Public\s+License)", r"GNU\1Affero General", texts["GPL-3.0"])
    return sorted(texts.items())


def notice(text: Column) -> Column:
    """Lines of a text that speak of a licence."""
    return F.array_join(F.filter(F.split(text, "\n"), lambda line: line.rlike(NOTICE_WORD)), "\n")


def comment_notices(text: Column) -> Column:
    """Whole blocks of comment lines that speak of a licence: wrapped notices, and licences quoted in full."""
    blocks = F.split(F.regexp_replace(text, NO_COMMENT, "\x01"), "\x01")
    return F.array_join(F.filter(blocks, lambda block: block.rlike(NOTICE_WORD)), "\n")


def identifier(text: Column) -> Column:
    """The licence that a text's first SPDX line names, '' without one. Versions 'only' and 'or later' count as the same licence."""
    return F.regexp_replace(F.regexp_extract(text, IDENTIFIER, 1), r"-(?:only|or-later)$", "")


def _terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0))


def scan(files: DataFrame, templates: DataFrame | None = None, text: str = "text", path: str = "path", key: str = "doc_id", least: float = LEAST_COSINE) -> DataFrame:
    """Find every file's licence.

    Lines of a text that speak of a licence are its notice, and so are the comment blocks
    around them; a licence file (LICENSE, COPYING, NOTICE) is one as a whole. An SPDX line
    names the licence outright, with score 1. Notices and ``templates`` (licence, text; usual
    notices and whole licences if not given) are sparse TF-IDF vectors; a file has the
    licence of the template with the largest cosine, if that is ``least`` or more, and
    ``LEAST_COSINE_WHOLE`` or more for a template that is a whole licence. Other files inherit from the nearest directory
    at or above theirs whose licence file has one.

    Returns ``key``, ``path``, ``licence``, ``score`` (the cosine) and ``found_in``: the file's
    own path, the directory inherited from, or null with a null licence. Ties go to the
    licence last by name. A null text has no notice; a null path is a file at the root.
    Repeated rows each get the same answer.
    """
    scratch = Scratch(files.sparkSession)
    templates = templates or files.sparkSession.createDataFrame(TEMPLATES + whole_licences(), "licence string, text string")
    place = F.coalesce(F.col(path), F.lit(""))
    is_licence = F.element_at(F.split(place, "/"), -1).rlike(LICENCE_FILE)
    notices = files.select(
        F.col(key).alias("key"),
        F.col(path).alias("path"),
        F.regexp_replace(place, "/?[^/]*$", "").alias("folder"),
        is_licence.alias("is_licence"),
        F.array(
            _terms(F.when(is_licence, F.col(text)).otherwise(notice(F.col(text)))),
            _terms(F.when(is_licence, "").otherwise(comment_notices(F.col(text)))),
        ).alias("notices"),
        identifier(F.col(text)).alias("identifier"),
    )
    notices = scratch.keep(notices, "notices").withColumn("row", F.struct("key", "path"))

    wording = templates.select("licence", F.monotonically_increasing_id().alias("template"), _terms(F.col("text")).alias("terms"))
    wording = wording.withColumn("least", F.when(F.size("terms") > NOTICE_TERMS, F.greatest(F.lit(least), F.lit(LEAST_COSINE_WHOLE))).otherwise(F.lit(least)))
    wording = scratch.keep(wording, "templates")
    total = wording.count()
    rarity = wording.select(F.explode(F.array_distinct("terms")).alias("known")).groupBy("known").agg((F.log((total + 1) / (F.count(F.lit(1)) + 1)) + 1).alias("rarity"))
    unseen = F.log(F.lit(total + 1.0)) + 1

    def weighed(df: DataFrame, *by: str) -> DataFrame:
        """Terms of each text with their share of its TF-IDF length."""
        counts = df.select(*by, F.explode("terms").alias("term")).groupBy(*by, "term").agg(F.count(F.lit(1)).alias("times"))
        weights = counts.join(rarity, counts.term == rarity.known, "left").withColumn("weight", F.col("times") * F.coalesce("rarity", unseen))
        length = F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(Window.partitionBy(*by)))
        return weights.select(*by, "term", (F.col("weight") / length).alias("weight"))

    model = scratch.keep(weighed(wording, "licence", "template", "least").withColumnsRenamed({"term": "t", "weight": "w"}), "template terms")
    parts = notices.select("row", F.posexplode("notices").alias("part", "terms"))
    near = weighed(parts, "row", "part").join(model, F.col("term") == F.col("t")).groupBy("row", "part", "licence", "template", "least").agg(F.round(F.sum(F.col("weight") * F.col("w")), 9).alias("score"))
    named = notices.where("identifier <> ''").select("row", F.lit(1.0).alias("score"), F.col("identifier").alias("licence"))
    own = near.where(F.col("score") >= F.col("least")).select("row", "score", "licence").union(named).groupBy(F.col("row").alias("r")).agg(F.max(F.struct("score", "licence")).alias("own"))
    own = scratch.keep(own, "own licences")

    named = notices.where("is_licence").join(own, notices.row == own.r).groupBy(F.col("folder").alias("above")).agg(F.max("own").alias("given"))
    folders = notices.select("folder").distinct()
    parts = F.split("folder", "/")
    chain = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    chain = folders.select("folder", F.explode(F.array_distinct(chain)).alias("up"))
    nearest = chain.join(named, chain.up == named.above).groupBy(F.col("folder").alias("f")).agg(F.max_by(F.struct("given", "above"), F.length("above")).alias("inherited"))
    nearest = scratch.keep(nearest, "inherited licences")

    found = notices.join(own, notices.row == own.r, "left").join(nearest, notices.folder == nearest.f, "left")
    answer = F.coalesce("own", "inherited.given")
    source = F.when(F.col("own").isNotNull(), F.coalesce("path", F.lit(""))).otherwise(F.col("inherited.above"))
    return found.select("key", "path", answer["licence"].alias("licence"), answer["score"].alias("score"), source.alias("found_in"))
