"""Licence notices in texts: named licences, and passages that contain a known notice.

A notice is found where a run of words, at most ``STRETCH`` times as long as the
notice, has at least the share ``threshold`` of its words.  Line breaks, comment
signs and other punctuation don't count, so a wrapped notice is found as well.
Everything here is built from Spark's own functions.
"""

from __future__ import annotations

import math
import re
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ciflow.llm.common import read_table, settle

# Licences by the phrase that names them.
PHRASES = [
    ("gnu general public license", "gpl"), ("apache license", "apache"), ("cc by", "cc-by"), ("mit license", "mit"),
]
# Usual notices, headers and opening passages of licences, with a label each.  The GPL and CC BY
# notices are also found in those of their variants, which contain them.
NOTICES = [
    ("gpl-notice", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl-notice", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("gpl-notice", "You should have received a copy of the GNU General Public License along with this program."),
    ("gpl-notice", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007. Copyright (C) 2007 Free Software Foundation, Inc. Everyone is "
                   "permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed."),
    ("gpl-notice", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991. Copyright (C) 1989, 1991 Free Software Foundation, Inc. Everyone is "
                   "permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed."),
    ("lgpl-notice", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License"),
    ("lgpl-notice", "GNU LESSER GENERAL PUBLIC LICENSE. Copyright (C) Free Software Foundation, Inc. Everyone is "
                    "permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed."),
    ("agpl-notice", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License"),
    ("agpl-notice", "GNU AFFERO GENERAL PUBLIC LICENSE. Copyright (C) Free Software Foundation, Inc. Everyone is "
                    "permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed."),
    ("gfdl-notice", "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation License"),
    ("apache-notice", "Licensed under the Apache License, Version 2.0"),
    ("apache-notice", "Apache License Version 2.0, January 2004. Terms and conditions for use, reproduction, and distribution"),
    ("apache-notice", "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
                      "\"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."),
    ("mpl-notice", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("mpl-notice", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("epl-notice", "This program and the accompanying materials are made available under the terms of the Eclipse Public License"),
    ("cc-by-nc-notice", "Licensed under CC BY-NC 4.0."),
    ("cc-by-nc-notice", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("cc-by-sa-notice", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("cc-by-nd-notice", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
    ("cc-by-notice", "Licensed under CC BY 4.0."),
    ("cc-by-notice", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("cc0-notice", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("cc0-notice", "CC0 1.0 Universal. Statement of Purpose. The laws of most jurisdictions throughout the world automatically confer "
                   "exclusive Copyright and Related Rights upon the creator"),
    ("mit-notice", "Released under the MIT License."),
    ("mit-notice", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("mit-notice", "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."),
    ("bsd-notice", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("isc-notice", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("zlib-notice", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable "
                    "for any damages arising from the use of this software."),
    ("boost-notice", "Distributed under the Boost Software License, Version 1.0."),
    ("artistic-notice", "The intent of this document is to state the conditions under which a Package may be copied, such that the "
                        "Copyright Holder maintains some semblance of artistic control over the development of the package"),
    ("unlicense-notice", "This is free and unencumbered software released into the public domain."),
    ("rights-reserved", "All rights reserved."),
]
STRETCH = 2
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def plain_words(text: Column) -> Column:
    """The words of a text in a row, each with a blank before it, A-Z as a-z; no words give no text."""
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    words = F.trim(F.regexp_replace(lowered, BETWEEN_WORDS, " "))
    return F.when(words != "", F.concat(F.lit(" "), words)).otherwise("")


def blanks(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def phrase_places(words: Column) -> list[tuple[str, Column]]:
    """For each phrase its label and a struct of ``n``, ``first`` and ``last`` word number, null if it is absent."""
    found = []
    for phrase, label in PHRASES:
        pieces = F.split(words, f" {phrase}(?![^ ])", -1)  # the next word begins with a blank
        n, length = F.size(pieces) - 1, len(phrase.split())
        places = F.when(n > 0, F.struct(
            n.cast("long").alias("n"), blanks(pieces[0]).cast("long").alias("first"),
            (blanks(words) - blanks(F.element_at(pieces, -1)) - length).cast("long").alias("last"),
        ))
        found.append((label, F.when(F.contains(words, F.lit(f" {phrase}")), places)))
    return found


def template_rows(notices: list[tuple[str, str]], threshold: float) -> list[tuple]:
    """Each notice with its number, label, family, distinct words, how many of them it needs, and the span it may take.

    Notices that share the threshold of their words are one family: where one of
    them stands, the others are nearly found too.
    """
    words = [re.sub(BETWEEN_WORDS, " ", notice.lower()).split() for _, notice in notices]
    own = [set(w) for w in words]
    family = list(range(len(notices)))
    for i, a in enumerate(own):
        for j, b in enumerate(own[:i]):
            if len(a & b) >= threshold * min(len(a), len(b)):
                old, new = max(family[i], family[j]), min(family[i], family[j])
                family = [new if f == old else f for f in family]
    return [
        (i, label, family[i], sorted(own[i]), math.ceil(threshold * len(own[i])), STRETCH * len(words[i]))
        for i, (label, _) in enumerate(notices)
    ]


def notice_places(docs: DataFrame, key: str, text: str, notices: list[tuple[str, str]], threshold: float) -> DataFrame:
    """``id``, ``label``, ``family`` and ``containment`` of every block of text that contains a notice up to the threshold.

    This is a set-similarity join of notices with blocks of words.  All words are
    ranked by how many texts have them, rarest first.  A block can only hold
    enough of a notice's words if it has one of the notice's rarest (the prefix:
    all but as many as it needs, and one).  What the prefix finds is then left
    out if the block has too few of the known words at all (length), or too few
    before and after the place of the shared word in the order (position).  Only
    the rest is compared word by word.
    """
    spark, rows = docs.sparkSession, template_rows(notices, threshold)
    vocabulary = sorted({word for row in rows for word in row[3]})
    known = F.array(*map(F.lit, vocabulary)).cast("array<string>")
    # An expression inside a one-row generator is worked out once, however often its result is used.
    once = lambda column: F.explode(F.array(column))
    split = docs.select(F.col(key).alias("id"), once(F.split(plain_words(F.col(text)), " ")).alias("words"))

    seen = split.select(F.explode(F.array_intersect("words", known)).alias("word")).groupBy("word").count()
    texts_with = {r["word"]: r["count"] for r in seen.collect()}  # at most the words of the notices
    order = sorted(vocabulary, key=lambda word: (texts_with.get(word, 0), word))
    rank = {word: i for i, word in enumerate(order)}
    ranks = F.create_map(*[F.lit(x) for word in vocabulary for x in (word, rank[word])])

    prefixes: dict[str, list[tuple[int, int]]] = {}
    templates = []
    for number, label, family, own, need, span in rows:
        ordered = sorted(rank[word] for word in own)
        templates.append((number, label, family, ordered, need, span))
        for r in ordered[: len(own) - need + 1]:
            prefixes.setdefault(order[r], []).append((number, span))
    # Blocks of two spans that overlap by one hold every run of words up to a span whole.
    starts = F.create_map(*[
        x for word, found in prefixes.items()
        for x in (F.lit(word), F.array(*[F.struct(F.lit(n).alias("notice"), F.lit(span).alias("span")) for n, span in found]))
    ])
    rare = F.array(*map(F.lit, prefixes))

    def blocks_at(word: Column, place: Column) -> Column:
        return F.flatten(F.transform(F.element_at(starts, word), lambda t: F.transform(
            F.array(F.lit(0), F.lit(1)), lambda back: F.struct(
                t["notice"].alias("notice"), ((F.floor(place / t["span"]) - back) * t["span"]).cast("int").alias("start"),
                t["span"].alias("span"), F.element_at(ranks, word).alias("rank")))))

    with_rare = split.filter(F.arrays_overlap("words", rare))
    places = F.transform("words", lambda word, place: F.when(F.array_contains(rare, word), F.struct(word.alias("word"), place.alias("place"))))
    blocks = F.flatten(F.transform(F.array_compact(places), lambda hit: blocks_at(hit["word"], hit["place"])))
    block = lambda b: F.struct(
        b["notice"].alias("notice"), b["rank"].alias("rank"),
        F.transform(F.slice("words", F.greatest(b["start"], F.lit(0)) + 1, 2 * b["span"] + F.least(b["start"], F.lit(0))),
                    lambda word: F.element_at(ranks, word)).alias("ranks"),
    )
    candidates = with_rare.select("id", F.explode(F.transform(F.array_distinct(blocks), block)).alias("block")).select("id", "block.*")
    known_notices = spark.createDataFrame(templates, "notice int, label string, family int, own array<int>, need int, span int")
    joined = candidates.join(F.broadcast(known_notices), "notice")
    joined = joined.select("*", once(F.array_distinct(F.array_compact("ranks"))).alias("held"))

    before = F.size(F.filter("held", lambda r: r < F.col("rank")))  # known words rarer than the shared one, here and in the notice
    own_before = F.array_position("own", F.col("rank")).cast("int") - 1
    most = F.least(before, own_before) + F.least(F.size("held") - before, F.size("own") - own_before)
    fitting = joined.filter((F.size("held") >= F.col("need")) & (most >= F.col("need")))
    fitting = fitting.filter(F.size(F.array_intersect("held", "own")) >= F.col("need"))

    def shared(place: Column) -> Column:
        """How many of the notice's words the span from ``place`` on has."""
        return F.size(F.array_intersect(F.slice("ranks", place, F.col("span")), "own"))

    best = fitting.select("id", "label", "family", "need", "own", once(
        F.array_max(F.transform(F.sequence(F.lit(1), F.greatest(F.size("ranks") - F.col("span") + 1, F.lit(1))), shared))).alias("shared"))
    return best.filter(F.col("shared") >= F.col("need")).select(
        "id", "label", "family", (F.col("shared") / F.size("own")).alias("containment")
    )


def notice_labels(places: DataFrame) -> DataFrame:
    """Per text the ``notice_labels`` and the best ``containment``; of a family, the notices that fit best, and whole ones."""
    best = places.groupBy("id", "family", "label").agg(F.max("containment").alias("containment"))
    of_family = best.groupBy("id", "family").agg(
        F.max("containment").alias("most"), F.collect_list(F.struct("label", "containment")).alias("found")
    )
    fitting = F.filter("found", lambda x: x["containment"] >= F.col("most"))
    labels = of_family.select("id", "most", F.explode(fitting.getField("label")).alias("label"))
    return labels.groupBy("id").agg(F.collect_set("label").alias("notice_labels"), F.max("most").alias("containment"))


def find_licenses(
    docs: DataFrame, key: str = "doc_id", text: str = "text", notices: list[tuple[str, str]] = NOTICES, threshold: float = 0.8
) -> DataFrame:
    """Per row of ``docs``: ``key``, ``n_words``, ``n_base``, ``first_word``, ``last_word``, ``base_labels``, ``labels``, ``score``.

    Words are counted from 0.  ``labels`` adds those of the notices; ``score`` is
    1 for a named licence, else the best containment.  Null and empty texts have
    no words and no labels.
    """
    by_notice = notice_labels(notice_places(docs, key, text, notices, threshold))
    words = docs.select(F.col(key).alias("key"), F.explode(F.array(plain_words(F.col(text)))).alias("words"))
    found = words.select("key", blanks(F.col("words")).cast("long").alias("n_words"),
                         *(places.alias(label) for label, places in phrase_places(F.col("words"))))
    labels = [label for _, label in PHRASES]
    count = reduce(add, [F.coalesce(F.col(f"`{x}`.n"), F.lit(0)) for x in labels])
    base = F.array_compact(F.array(*(F.when(F.col(f"`{x}`").isNotNull(), F.lit(x)) for x in sorted(labels))))
    summed = found.select(
        "key", "n_words", count.cast("long").alias("n_base"),
        F.least(*(F.col(f"`{x}`.first") for x in labels)).alias("first_word"),
        F.greatest(*(F.col(f"`{x}`.last") for x in labels)).alias("last_word"), base.alias("base"),
    )
    joined = summed.join(settle(by_notice, "notices"), F.col("key").eqNullSafe(F.col("id")), "left")
    every = F.array_sort(F.array_union("base", F.coalesce("notice_labels", F.array().cast("array<string>"))))
    return joined.select(
        F.col("key").alias(key), "n_words", "n_base", "first_word", "last_word", F.array_join("base", ",").alias("base_labels"),
        F.array_join(every, ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that every document names or whose notices it contains."""
    return find_licenses(read_table(spark, data_dir, "documents"))
