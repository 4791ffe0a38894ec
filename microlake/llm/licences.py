"""Find licence statements in texts by diagonal voting.

Every run of three words of a text is joined to the places where the licence templates have it.
A match votes for a diagonal: its place in the text less its place in the template. A template
that stands in the text unchanged fills one diagonal; with words put in or left out it fills
several that lie close together, which are merged. A changed word costs as many votes as runs hold
it, so a span needs only the votes that the allowed changes leave. Spans with enough votes are then
verified against the words of the text.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from microlake.llm.texts import shingles, small_or_shuffled, stored, text_key, words
from microlake.sources.tables import read_table

GRAM = 3
DRIFT = 3
COVERED = 0.8

# Short phrases count only where their words stand consecutively.
PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]
# Statements of public licences. A few words of them may be changed, but not those that tell the licence
# from its relatives, which come third.
STATEMENTS = [
    ("gpl-2", "this work is licensed under the gnu general public license version 2",
     "gnu general public license version 2"),
    ("gpl-3", "this work is licensed under the gnu general public license version 3",
     "gnu general public license version 3"),
    ("lgpl-2", "this work is licensed under the gnu lesser general public license version 2",
     "gnu lesser general public license version 2"),
    ("lgpl-3", "this work is licensed under the gnu lesser general public license version 3",
     "gnu lesser general public license version 3"),
    ("agpl-3", "this work is licensed under the gnu affero general public license version 3",
     "gnu affero general public license version 3"),
    ("gpl-2", "it under the terms of the gnu general public license as published by the free software "
              "foundation either version 2 of the license or at your option any later version",
     "either version 2 of the license"),
    ("gpl-3", "it under the terms of the gnu general public license as published by the free software "
              "foundation either version 3 of the license or at your option any later version",
     "either version 3 of the license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this "
            "software and associated documentation files to deal in the software without "
            "restriction", ""),
    # The whole text of the licence.
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software "
            "and associated documentation files the software to deal in the software without restriction "
            "including without limitation the rights to use copy modify merge publish distribute "
            "sublicense and or sell copies of the software and to permit persons to whom the software is "
            "furnished to do so subject to the following conditions the above copyright notice and this "
            "permission notice shall be included in all copies or substantial portions of the software the "
            "software is provided as is without warranty of any kind express or implied including but not "
            "limited to the warranties of merchantability fitness for a particular purpose and "
            "noninfringement in no event shall the authors or copyright holders be liable for any claim "
            "damages or other liability whether in an action of contract tort or otherwise arising from "
            "out of or in connection with the software or the use or other dealings in the software", ""),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without "
            "fee is hereby granted provided that the above copyright notice and this permission notice "
            "appear in all copies", ""),
    ("apache-2", "you may not use this file except in compliance with the license", ""),
    ("bsd", "redistribution and use in source and binary forms with or without modification are "
            "permitted provided that the following conditions are met", ""),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0",
     "mozilla public license v 2"),
    ("cc-by-4", "this work is licensed under a creative commons attribution 4 0 international license",
     "creative commons attribution 4"),
    ("cc-by-sa-4", "this work is licensed under a creative commons attribution sharealike 4 0 "
                   "international license", "creative commons attribution sharealike 4"),
    ("unlicense", "this is free and unencumbered software released into the public domain", ""),
]


def _templates(spark: SparkSession, phrases: Sequence[tuple[str, str]],
               statements: Sequence[tuple[str, str, str]]) -> DataFrame:
    def cut(text: str) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())

    listed = [(i, label, cut(text), " ".join(["", *cut(fixed), ""]), exact)
              for i, (label, text, fixed, exact) in enumerate(
                  [(*p, "", True) for p in phrases] + [(*s, False) for s in statements])]
    if any(len(t[2]) < GRAM for t in listed):
        raise ValueError(f"a licence template needs at least {GRAM} words")
    return spark.createDataFrame(
        listed, "template int, label string, template_words array<string>, fixed string, exact boolean")


def find_licences(documents: DataFrame, text: str = "text",
                  phrases: Sequence[tuple[str, str]] = PHRASES,
                  statements: Sequence[tuple[str, str, str]] = STATEMENTS) -> DataFrame:
    """``documents`` with ``n_words`` and ``licences``, which replace columns of those names.

    ``licences`` holds a struct for each place found: ``first_word`` (from 0), ``label``,
    ``exact`` (a phrase, word for word) and ``covered``, the share of the template's word runs
    that stand there in order. ``phrases`` are labels and texts that must stand there word for word.
    ``statements`` may have a fifth of their words changed, but not their third part. NULL and empty texts have no words and no licences.
    """
    templates = _templates(documents.sparkSession, phrases, statements)
    grams = templates.select(
        "template", "exact", (F.size("template_words") - (GRAM - 1)).alias("grams"),
        F.posexplode(shingles(F.col("template_words"), GRAM)).alias("template_at", "gram"))
    rolled = documents.select(
        text_key(F.col(text)).alias("text_key"),
        F.posexplode(shingles(words(F.col(text)), GRAM)).alias("at", "gram"))
    votes = rolled.join(F.broadcast(grams), "gram").select(
        "text_key", "template", "exact", "grams", "at", "template_at",
        (F.col("at") - F.col("template_at")).alias("diagonal"))
    diagonals = votes.groupBy("text_key", "template", "exact", "grams", "diagonal").agg(
        F.min("at").alias("first"), F.collect_set("template_at").alias("seen"))

    near = Window.partitionBy("text_key", "template").orderBy("diagonal")
    apart = F.col("exact") | (
        F.col("diagonal") - F.coalesce(F.lag("diagonal").over(near), F.lit(-DRIFT - 1)) > DRIFT)
    merged = diagonals.withColumn("span", F.sum(apart.cast("int")).over(near)).groupBy(
        "text_key", "template", "exact", "grams", "span").agg(
        F.min("first").alias("first"), F.min("diagonal").alias("low"), F.max("diagonal").alias("high"),
        F.size(F.array_distinct(F.flatten(F.collect_list("seen")))).alias("votes"))
    changed = F.floor((F.col("grams") + GRAM - 1) * (1 - COVERED) + 1e-9)
    enough = F.when(F.col("exact"), F.col("grams")).otherwise(F.col("grams") - GRAM * changed)
    spans = merged.filter(F.col("votes") >= enough).join(
        F.broadcast(templates.select("template", "label", "template_words", "fixed")), "template")
    found = stored(spans.groupBy("text_key").agg(F.collect_list(F.struct(
        F.col("first").cast("long").alias("first_word"), "label", "exact",
        (F.col("votes") / F.col("grams")).alias("covered"), "template_words", "fixed", "low", "high",
    )).alias("__spans")).withColumnRenamed("text_key", "__key"))
    found = small_or_shuffled(found, 16 * F.size("__spans"))

    kept = [c for c in documents.columns if c.lower() not in ("n_words", "licences")]
    joined = documents.select(*[F.col(f"`{c}`") for c in kept],
                              words(F.col(text)).alias("__words"),
                              text_key(F.col(text)).alias("__key")).join(found, "__key", "left")
    return joined.select(
        *[F.col(f"`{c}`") for c in kept], F.size("__words").cast("long").alias("n_words"),
        F.coalesce(_verified(F.col("__spans"), F.col("__words")), F.array()).alias("licences"))


def _verified(spans: Column, text_words: Column) -> Column:
    """Spans whose words really stand there: all of a phrase in place, or enough of a statement."""

    def stands(span: Column) -> Column:
        expected = span["template_words"]
        here = F.slice(text_words, span["first_word"].cast("int") + 1, F.size(expected))
        start = F.greatest(span["low"] - DRIFT, F.lit(0))
        near = F.slice(text_words, start + 1, span["high"] + F.size(expected) + DRIFT - start)
        common = F.size(F.array_intersect(expected, near))
        named = F.concat(F.lit(" "), F.array_join(near, " "), F.lit(" ")).contains(span["fixed"])
        return F.when(span["exact"], here == expected).otherwise(
            named & (common >= COVERED * F.size(F.array_distinct(expected))))

    return F.transform(F.filter(spans, stands), lambda s: s.dropFields(
        "template_words", "fixed", "low", "high"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences of every document: places and labels of the known phrases, and all labels."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_licences(documents)
    phrases = F.filter("licences", lambda s: s["exact"])
    places = F.transform(phrases, lambda s: s["first_word"])

    def labels(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(
            F.transform(spans, lambda s: s["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        labels(phrases).alias("base_labels"), labels(F.col("licences")).alias("labels"),
        F.coalesce(F.array_max(F.transform("licences", lambda s: s["covered"])), F.lit(0.0))
        .alias("score"))
