"""License phrases and notices in texts, found by diagonal voting.

Rolling word k-grams of every text are joined by their hashes to the positions where license templates
have them. All k-grams of one copy of a template lie on one diagonal (place in the text less place in the
template) and vote for it; a word added or left out moves the rest to a neighbouring diagonal, so those
are merged. A span counts if its words are verified and enough of its template is there: all of a phrase,
most of a notice. Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postings.llm.common import lower_ascii
from postings.session import saved

# runs of ASCII digits and letters and of all characters beyond ASCII; in lower-cased text
WORDS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that name a license by themselves, with their label.
PHRASES = (
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
)

# The usual notices of public licenses, in their own words, with their label.
NOTICES = (
    ("apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
               "compliance with the License. You may obtain a copy of the License at"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("cc-by", "licensed under CC BY 4.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "licensed under CC BY-NC 4.0"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-sa", "licensed under CC BY-SA 4.0"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
            "option) any later version"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
            "was not distributed with this file, You can obtain one at"),
)

SHORT, LONG = 2, 5  # k of phrases and of notices


def _words(text: Column) -> Column:
    return F.regexp_extract_all(lower_ascii(F.coalesce(text, F.lit(""))), F.lit(WORDS), F.lit(0))


def _hash(words: Column, at: Column, k: int) -> Column:
    return F.xxhash64(*[F.get(words, at + i) for i in range(k)])


def template_grams(spark: SparkSession, phrases: tuple, notices: tuple) -> DataFrame:
    """One row for every k-gram of every template: its hash, words and position, and the template's label."""
    rows = [F.struct(F.lit(i).alias("template"), F.lit(label).alias("label"), F.lit(text).alias("text"), F.lit(k).alias("k"))
            for i, (label, text, k) in enumerate([(*p, SHORT) for p in phrases] + [(*n, LONG) for n in notices])]
    split = spark.range(1).select(F.inline(F.array(*rows))).withColumn("words", _words(F.col("text")))
    grams = split.withColumn("grams", F.size("words") - F.col("k") + 1).withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.col("grams") - 1)))
    words, place = F.col("words"), F.col("place")
    return grams.select("template", "label", "k", "grams", "place", F.slice("words", place + 1, F.col("k")).alias("gram"),
                        F.when(F.col("k") == SHORT, _hash(words, place, SHORT)).otherwise(_hash(words, place, LONG)).alias("hash"))


def license_marks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", phrases: tuple = PHRASES,
                  notices: tuple = NOTICES, least_share: float = 0.6) -> DataFrame:
    """Per row of ``docs``: ``doc_id``; ``n_words``; ``n_base``, places of a phrase, with the first word of
    the first and last of them (null without any); ``base_labels`` of the phrases and ``labels`` of phrases
    and notices, comma-joined; and ``score``, the largest share of a template that the text has.

    Words are lower-cased in ASCII only. A notice counts if a span has ``least_share`` of its 5-grams. Null
    and empty texts have no words and no labels; rows that repeat are judged each by itself. Phrases need
    2 words or more, notices 5.
    """
    grams = template_grams(docs.sparkSession, phrases, notices)
    # as many as the templates have words
    wanted = {k: [r.hash for r in grams.filter(F.col("k") == k).select("hash").distinct().collect()] for k in (SHORT, LONG)}
    words = F.col("words")
    texts = docs.select(F.col(id_col).alias("doc_id"), _words(F.col(text_col)).alias("words"))
    # hashes that no template has would find nothing in the join, so no rows are made of them
    hits = F.filter(F.sequence(F.lit(0), F.greatest(F.size(words) - SHORT, F.lit(0))), lambda i: (
        _hash(words, i, SHORT).isin(wanted[SHORT]) | _hash(words, i, LONG).isin(wanted[LONG])))
    rows = saved(texts.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.size(words).cast("long").alias("n_words"),
        F.transform(hits, lambda i: F.struct(i.alias("at"), F.slice(words, i + 1, LONG).alias("next"))).alias("hits")),
        "license-hits")

    at = rows.select("row", F.inline("hits")).withColumn("gram", F.explode(F.array(F.slice("next", 1, SHORT), F.col("next"))))
    gram = F.col("gram")
    at = at.withColumn("hash", F.when(F.size(gram) == SHORT, _hash(gram, F.lit(0), SHORT)).otherwise(_hash(gram, F.lit(0), LONG)))
    # the templates are a fixed list, far below any limit for broadcasts
    votes = at.join(F.broadcast(grams.withColumnRenamed("gram", "asked")), "hash").filter("gram = asked").select(
        "row", "template", "label", "k", "grams", "at", (F.col("at") - F.col("place")).alias("diagonal"))
    of_template = ["row", "template", "label", "k", "grams"]
    diagonals = votes.groupBy(*of_template, "diagonal").agg(F.count_distinct("at").alias("votes"), F.min("at").alias("first"))
    # diagonals a few words apart are one copy with words added or left out; phrases must be exact
    in_order = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(in_order) > F.when(F.col("k") == SHORT, 0).otherwise(F.ceil(F.col("grams") / 10))
    spans = (diagonals.withColumn("starts", F.coalesce(apart, F.lit(True)).cast("int"))
             .withColumn("span", F.sum("starts").over(in_order)).groupBy(*of_template, "span")
             .agg(F.least(F.sum("votes") / F.col("grams"), F.lit(1.0)).alias("share"), F.min("first").cast("long").alias("first")))
    phrase = F.col("k") == SHORT
    found = spans.withColumn("counts", F.col("share") >= F.when(phrase, 1.0).otherwise(least_share)).groupBy("row").agg(
        F.count_if(phrase & F.col("counts")).alias("n_base"),
        F.min(F.when(phrase & F.col("counts"), F.col("first"))).alias("first_word"),
        F.max(F.when(phrase & F.col("counts"), F.col("first"))).alias("last_word"),
        F.array_join(F.sort_array(F.collect_set(F.when(phrase & F.col("counts"), F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.collect_set(F.when(F.col("counts"), F.col("label")))), ",").alias("labels"),
        F.max("share").alias("score"))
    return rows.select("row", "doc_id", "n_words").join(found, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
