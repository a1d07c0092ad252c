"""Licence notices in texts, found by comparing word bigrams with templates."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketbook.operators.numbering import broadcast_if_small

#: Notices as projects and publishers write them, by SPDX identifier.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("LGPL-2.0", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Library General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
)


#: A notice may be spread over so many neighbouring segments: lines, or sentences within a line.
SEGMENTS = 16
#: Words that most texts have, so that a text is not taken to hold a notice for having one of them.
EVERYDAY_WORDS = frozenset("a all an and any as at be by can do file for following from have if in including is it may no not of on or other such that the their there this to under use was with work you".split())
#: Stands between sentences of a line.
SENTENCE = "\u0001"


def normalised(text: Column) -> Column:
    """Lower-case words of letters and digits with a space between them; line breaks and sentence marks stay."""
    return F.regexp_replace(F.lower(text), rf"[^\p{{L}}\p{{N}}\n{SENTENCE}]+", " ")


def words_of(passage: Column) -> Column:
    return F.split(F.trim(F.translate(passage, f"\n{SENTENCE}", "  ")), " +")


def bigrams(words: Column) -> Column:
    """Hashes of the distinct pairs of neighbouring words."""
    return F.array_distinct(F.zip_with(F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words)), lambda a, b: F.xxhash64(a, b)))


def telling_words(texts: list[list[str]], threshold: float) -> list[str]:
    """Words of which every passage that reaches the threshold for one of ``texts`` (as words) has at least one.

    Such a passage lacks at most a certain number of the template's bigrams, so it has a word from any set that touches more.
    """
    chosen: set[str] = set()
    for words in texts:
        pairs = set(zip(words, words[1:]))
        missing = len(pairs) - math.ceil(threshold * len(pairs) / (2 - threshold) - 1e-9)
        for word in sorted(set(words), key=lambda w: (w not in chosen, w in EVERYDAY_WORDS, -len(w), w)):
            if sum(not chosen.isdisjoint(pair) for pair in pairs) > missing:
                break
            chosen.add(word)
    return sorted(chosen)


def license_scan(documents: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, threshold: float = 0.8, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per notice found: id, ``license``, ``similarity``, ``line`` and ``last_line`` (from 0).

    A notice may be a sentence, a line or several neighbouring ones.  Each such passage is compared with the templates
    by the Dice coefficient of their sets of word bigrams; case, punctuation and comment marks don't
    count.  The most similar template of at least ``threshold`` names the licence, the first by name
    among equals.  Of passages that overlap, the most similar one counts, the shorter and then the earlier among equals.  A null or
    empty text has none; repeated notices, and those of repeated documents, have a row each.

    Two sets this similar differ in size by a bounded factor, so a template meets only passages
    of about its length, and only those with one of the words that every notice has.  Templates are
    this function's argument, a few hundred short texts at most.
    """
    spark = documents.sparkSession
    known = (
        spark.createDataFrame([(k, name, text) for k, (name, text) in enumerate(templates)], "template int, license string, template_text string")
        .withColumn("words", words_of(normalised(F.col("template_text"))))
        .withColumn("pairs", bigrams(F.col("words")))
        .withColumn("template_size", F.size("pairs"))
    )
    factor = (2 - threshold) / threshold
    listed = known.select("words", "template_size").collect()  # the templates, in their normal form
    shortest, longest = min(row.template_size for row in listed), max(row.template_size for row in listed)
    telling = F.lit(telling_words([row.words for row in listed], threshold))

    source = documents.select(documents[id_column].alias("id"), documents[text_column].alias("text"))
    source = source.where(F.arrays_overlap(F.split(normalised(F.col("text")), "[ \n]"), telling)).withColumn("row", F.monotonically_increasing_id())
    marked = F.regexp_replace("text", r"[.!?:;]+[ \t]+", f" {SENTENCE} ")
    lines = source.select("row", "id", F.posexplode(F.split(normalised(marked), "\n")).alias("line", "text"))
    segments = lines.select("row", "id", "line", F.posexplode(F.split("text", SENTENCE)).alias("part", "segment")).where(F.trim("segment") != "")

    # Only segments near one with a telling word can be part of a notice.
    order = Window.partitionBy("row").orderBy("line", "part")
    told = segments.withColumn("tells", F.arrays_overlap(words_of(F.col("segment")), telling)).withColumn("number", F.row_number().over(order))
    segments = told.withColumn("near", F.max("tells").over(order.rowsBetween(1 - SEGMENTS, SEGMENTS - 1))).where("near")

    # Every passage that starts with a segment, by the segments after it.
    ahead = F.collect_list(F.struct("line", "segment", "tells", "number")).over(order.rowsBetween(0, SEGMENTS - 1))
    started = segments.select("row", "id", "line", F.col("number").alias("first"), ahead.alias("ahead"))
    # Segments left out above leave a gap in the numbers, which no passage spans.
    started = started.withColumn("ahead", F.filter("ahead", lambda x, k: x["number"] == F.col("first") + k))
    sizes = F.explode(F.sequence(F.lit(1), F.size("ahead"))).alias("length")
    passages = started.select("row", "id", "line", "first", "ahead", sizes).where(F.exists(F.slice("ahead", F.lit(1), F.col("length")), lambda x: x["tells"])).select(
        "row", "id", "line", "first", "length", F.element_at("ahead", F.col("length"))["line"].alias("last_line"),
        F.array_join(F.transform(F.slice("ahead", F.lit(1), F.col("length")), lambda x: F.trim(x["segment"])), " ").alias("passage"))
    # Each step passes through a one-row generator, so that Spark computes it once and not in every expression that uses it.
    keys = ["row", "id", "line", "last_line", "first", "length"]
    split = passages.select(*keys, F.explode_outer(F.array(words_of(F.col("passage")))).alias("words")).where(
        F.size("words").between(shortest / factor + 1, 2 * longest * factor) & F.arrays_overlap("words", telling))
    paired = split.select(*keys, F.explode_outer(F.array(bigrams(F.col("words")))).alias("pairs"))
    sized = paired.withColumn("size", F.size("pairs")).where(F.col("size").between(shortest / factor, longest * factor))
    shared = (
        sized.select(*keys, "size", F.explode("pairs").alias("pair"))
        .join(broadcast_if_small(known.select("template", "license", "template_size", F.explode("pairs").alias("pair"))), "pair")
        .where(F.col("size").between(F.col("template_size") / factor, F.col("template_size") * factor))
    )
    similarity = 2 * F.count("*") / (F.col("size") + F.col("template_size"))
    scored = shared.groupBy(*keys, "size", "template", "license", "template_size").agg(similarity.alias("similarity")).where(F.col("similarity") >= threshold)
    best = scored.groupBy(*keys).agg(F.min(F.struct((-F.col("similarity")).alias("distance"), "license")).alias("best"))

    # A passage counts if it is the best one at each of its segments.
    rank = F.struct("best.distance", "length", "first")
    at_segments = best.withColumn("rank", rank).withColumn("segment", F.explode(F.sequence("first", F.col("first") + F.col("length") - 1)))
    leading = at_segments.withColumn("leads", F.col("rank") == F.min("rank").over(Window.partitionBy("row", "segment")))
    kept = leading.groupBy(*keys, "best").agg(F.min("leads").alias("leads")).where("leads")
    return kept.select(F.col("id").alias(id_column), "best.license", (-F.col("best.distance")).alias("similarity"), "line", "last_line")
