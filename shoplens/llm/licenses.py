"""License notices in documents, found by votes on diagonals, with DataFrame functions only.

Every run of three words of a document is hashed and joined to the places where the license
templates hold the same three words. A hit votes for the diagonal "place in the document minus
place in the template"; a copy of a template puts all its votes on one diagonal, and a copy with
words added or left out on neighbouring ones, which are merged. A span counts if its words are
verified: the hits are compared word by word, and enough of the template's runs must be there.

A phrase must stand there word by word. Of a longer notice ``SHARE`` of its runs suffice, on
diagonals that are at most a tenth of its length apart. The templates are a fixed list, so their
table is small enough to be sent to every task, whatever the corpus.

Letters A to Z are lower-cased; words are runs of letters and digits, and every character beyond
ASCII counts as a letter.

Defined results: a null text counts as empty; a text of fewer than three words has no places.
Rows that are equal in key and text give equal results, one each. An empty table gives an empty
result. A text is split into words in one piece: it takes about 100 bytes of memory for each word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Words of a run.
RUN = 3
#: Share of a notice's runs that must be found.
SHARE = 0.8

#: Phrases that name a license: label and words.
PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]
#: More phrases and notices of common licenses: label and words.
NOTICES = [
    ("gpl-3", "gnu general public license version 3"),
    ("gpl-2", "gnu general public license version 2"),
    ("lgpl-3", "gnu lesser general public license version 3"),
    ("lgpl-2.1", "gnu lesser general public license version 2 1"),
    ("agpl-3", "gnu affero general public license version 3"),
    ("mpl-2", "mozilla public license v 2 0"),
    ("mpl-2", "mozilla public license version 2 0"),
    ("epl-2", "eclipse public license v 2 0"),
    ("bsd-2", "bsd 2 clause"),
    ("bsd-3", "bsd 3 clause"),
    ("cc-by-sa", "cc by sa"),
    ("cc-by-nd", "cc by nd"),
    ("cc-by-sa", "creative commons attribution sharealike"),
    ("cc-by-nc", "creative commons attribution noncommercial"),
    ("cc0", "creative commons zero"),
    (
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
        " documentation files the software to deal in the software without restriction including without limitation the"
        " rights to use copy modify merge publish distribute sublicense and or sell copies of the software",
    ),
    (
        "apache-2",
        "you may not use this file except in compliance with the license you may obtain a copy of the license at"
        " http www apache org licenses license 2 0",
    ),
    (
        "gpl-3",
        "you can redistribute it and or modify it under the terms of the gnu general public license as published by the"
        " free software foundation either version 3 of the license or at your option any later version",
    ),
    (
        "gpl-2",
        "you can redistribute it and or modify it under the terms of the gnu general public license as published by the"
        " free software foundation either version 2 of the license or at your option any later version",
    ),
    (
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted provided that the"
        " following conditions are met",
    ),
    (
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"
        " provided that the above copyright notice and this permission notice appear in all copies",
    ),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
]
#: Templates of at least so many words are notices, of which a part suffices.
LONG = 12

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_words(text: str | Column) -> Column:
    lowered = F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def word_runs(words: str) -> Column:
    """The ``RUN`` words that begin at each word, with spaces between; the last words begin none."""
    starts = F.sequence(F.lit(0), F.size(words) - RUN)
    runs = F.transform(starts, lambda i: F.concat_ws(" ", *[F.get(words, i + n) for n in range(RUN)]))
    return F.when(F.size(words) >= RUN, runs).otherwise(F.array().cast("array<string>"))


def template_runs(df: DataFrame, templates: list[tuple[str, str]]) -> DataFrame:
    """One row for each run of the templates: its hash and words, template, place, and the number of runs it has."""
    texts = F.array(*[F.struct(F.lit(i).alias("template"), F.lit(t).alias("text")) for i, (_, t) in enumerate(templates)])
    rows = df.sparkSession.range(1).select(F.inline(texts)).select("template", split_words("text").alias("words"))
    runs = rows.select("template", (F.size("words") - RUN + 1).alias("runs"), F.posexplode(word_runs("words")).alias("place", "known"))
    return runs.withColumn("hash", F.xxhash64("known"))


def find_licenses(df: DataFrame, key: str, text: str, templates: list[tuple[str, str]] = PHRASES + NOTICES) -> DataFrame:
    """``key``, ``n_words`` and ``places``: every part of a template found, by template and first word.

    A place has the ``template`` (its place in the list), its ``label``, the ``start`` (in words, from 0) and
    the ``share`` of its runs found; it names the license if ``found``.
    """
    words = df.select(F.col(key).alias("key"), F.xxhash64(text).alias("digest"), split_words(text).alias("words"))
    words = words.withColumn("n_words", F.size("words"))  # here, so that no row of a run carries all words along
    # an empty run at place 0 stands for the document itself, so that those without hits stay
    runs = F.posexplode(F.concat(F.array(F.lit("")), word_runs("words"))).alias("at", "run")
    spread = words.select("key", "digest", "n_words", runs).withColumn("hash", F.xxhash64("run"))
    itself = df.sparkSession.range(1).select(F.lit("").alias("known"), F.xxhash64(F.lit("")).alias("hash"))
    known = F.broadcast(template_runs(df, templates).unionByName(itself, allowMissingColumns=True))
    both = spread.join(known, "hash").filter(F.col("run") == F.col("known"))
    document = ["key", "digest", "n_words"]
    # equal rows vote once; ``copies`` brings them back at the end
    votes = both.groupBy(*document, "template", "runs", "place", "at").agg(F.count("*").alias("copies"))
    diagonal = (F.col("at") - 1 - F.col("place")).alias("diagonal")
    lines = votes.groupBy(*document, "template", "runs", diagonal).agg(F.collect_set("place").alias("hit"), F.max("copies").alias("copies"))

    length = F.col("runs") + RUN - 1
    slack = F.when(length >= LONG, F.floor(length / 10)).otherwise(0)
    widest = max([len(t.split()) for _, t in templates]) // 10
    near = Window.partitionBy(*document, "template").orderBy("diagonal").rangeBetween(0, widest)
    merged = lines.withColumn("near", F.collect_list(F.struct("diagonal", "hit")).over(near)).withColumn("slack", slack)
    joined = F.filter("near", lambda x: x["diagonal"] <= F.col("diagonal") + F.col("slack"))
    hits = F.size(F.array_distinct(F.flatten(F.transform(joined, lambda x: x["hit"]))))
    share = (hits / F.col("runs")).alias("share")
    enough = F.when(F.col("slack") > 0, F.col("share") >= SHARE).otherwise(F.col("share") == 1)
    label = F.element_at(F.lit([name for name, _ in templates]), F.col("template") + 1)
    spans = merged.select(*document, "copies", "template", "slack", F.col("diagonal").cast("int").alias("start"), share)
    place = F.struct("template", label.alias("label"), "start", "share", enough.alias("found"))
    places = F.array_sort(F.collect_list(F.when(F.col("template").isNotNull(), place)))
    documents = spans.groupBy(*document).agg(places.alias("places"), F.max(F.when(F.col("template").isNull(), F.col("copies"))).alias("copies"))
    copies = F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy")
    return documents.select(F.col("key").alias(key), F.col("n_words").cast("long").alias("n_words"), "places", copies).drop("copy")
