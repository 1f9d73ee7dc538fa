"""License notices in documents, found by diagonal voting.

Every run of three words of a document is looked up among the runs of the known notices. A
match at word ``p`` of the document and word ``t`` of a notice votes for the diagonal ``p - t``:
the place where the notice would begin. A whole phrase gives a full diagonal. In longer
notices that were edited, inserted or missing words shift the votes to neighbouring diagonals,
which are merged before their span is verified. There a run whose last word was changed still
votes if the word after it matches. All of it is built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Phrases whose every occurrence is counted, with their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Customary notices, which may be found with some words changed.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "you may not use this file except in compliance with the license": "apache-2",
    "licensed under the gnu general public license version 3": "gpl-3",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
    "licensed under a creative commons attribution 4 0 international license": "cc-by-4",
    "all rights reserved": "all-rights-reserved",
    # The notices that these licenses ask to be put at the head of a file.
    "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the "
    "license you may obtain a copy of the license at": "apache-2",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
    "license as published by the free software foundation either version 3 of the license or at your option any later "
    "version": "gpl-3",
    "this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl was not "
    "distributed with this file you can obtain one at": "mpl",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted "
    "provided that the above copyright notice and this permission notice appear in all copies": "isc",
}
RUN = 3
# Diagonals this close belong to one occurrence of an edited notice.
SHIFT = 3
# Share of a notice's runs that an occurrence must match, and how far it may stretch.
COVERED, STRETCH = 0.6, 1.5
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def _runs(words: str) -> Column:
    """Each word with the three after it; at the end of the text those are null."""
    size = F.size(words)
    return F.arrays_zip(F.col(words).alias("a"), F.slice(words, 2, size).alias("b"), F.slice(words, 3, size).alias("c"),
                        F.slice(words, 4, size).alias("d"))


def _notice_runs(spark: SparkSession) -> DataFrame:
    """One row per run of each phrase and notice: a small table whatever the size of the data."""
    known = [F.struct(F.lit(text).alias("notice"), F.lit(label).alias("label"), F.lit(exact).alias("exact"))
             for exact, texts in ((True, PHRASES), (False, NOTICES)) for text, label in texts.items()]
    table = spark.range(1).select(F.inline(F.array(*known))).withColumn("words", _words(F.col("notice")))
    table = table.select("notice", "label", "exact", (F.size("words") - RUN + 1).alias("runs"),
                         F.posexplode(_runs("words")).alias("at", "run")).filter("run.c is not null")
    return table.select("notice", "label", "exact", "runs", "at", "run", F.xxhash64("run.a", "run.b").alias("code"))


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """License phrases and notices of every document.

    Letters A-Z count as lower case; a word is a run of ASCII letters and digits and of any
    characters beyond ASCII. Returns ``doc_id``, ``n_words``, ``n_base`` (places of the counted
    phrases), ``first_word`` and ``last_word`` (the first words of the earliest and latest such
    place, else null), ``base_labels`` and ``labels`` (with the edited notices; both sorted and
    joined by commas, empty if none) and ``score`` (share of the best notice found, 0 if none).
    A null text has no words. Every row has its own result, repeated and null keys included;
    other columns are ignored, and an empty table gives no rows.
    """
    words = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("doc_id"),
                        _words(F.col(text)).alias("words"))
    runs = words.select("row", "doc_id", F.posexplode_outer(_runs("words")).alias("pos", "w"))
    runs = runs.select("row", "doc_id", "pos", "w", F.xxhash64("w.a", "w.b").alias("code"))
    known = F.broadcast(_notice_runs(docs.sparkSession).withColumnRenamed("code", "known"))
    third = (F.col("w.c") == F.col("run.c")) | (~F.col("exact") & (F.col("w.d") == F.col("run.d")))
    same = (F.col("code") == F.col("known")) & (F.col("w.a") == F.col("run.a")) & (F.col("w.b") == F.col("run.b")) & third
    # The last word of a text matches no run; its row stays and tells the number of words.
    votes = runs.join(known, same, "left").filter("notice is not null or w.b is null").withColumn(
        "diagonal", F.col("pos") - F.col("at"))
    diagonals = votes.groupBy("row", "doc_id", "notice", "label", "exact", "runs", "diagonal").agg(
        F.count("*").alias("votes"), F.min("pos").alias("start"), F.max("pos").alias("stop"))
    by_notice = Window.partitionBy("row", "doc_id", "notice").orderBy("diagonal")
    # Diagonals a whole notice apart are two notices, also where a short one is repeated at once.
    reach = F.least(F.lit(SHIFT), F.col("runs") + RUN - 2)
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(by_notice) > reach)
    occurrences = (diagonals.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
                   .withColumn("occurrence", F.sum("apart").over(by_notice))
                   .groupBy("row", "doc_id", "notice", "label", "exact", "runs", "occurrence")
                   .agg(F.sum("votes").alias("votes"), F.min("diagonal").alias("diagonal"),
                        F.min("start").alias("start"), F.max("stop").alias("stop")))
    covered = F.least(F.col("votes") / F.col("runs"), F.lit(1.0))
    fits = F.col("stop") - F.col("start") < STRETCH * F.col("runs") + RUN
    phrase = F.coalesce(F.col("exact") & (F.col("votes") == F.col("runs")), F.lit(False))
    found = phrase | F.coalesce(~F.col("exact") & (covered >= COVERED) & fits, F.lit(False))
    joined = lambda condition: F.array_join(F.sort_array(F.collect_set(F.when(condition, F.col("label")))), ",")
    return occurrences.groupBy("row", "doc_id").agg(
        F.coalesce(F.max(F.when(F.col("notice").isNull(), F.col("stop") + 1)), F.lit(0)).cast("long").alias("n_words"),
        F.count(F.when(phrase, 1)).alias("n_base"),
        F.min(F.when(phrase, F.col("diagonal"))).cast("long").alias("first_word"),
        F.max(F.when(phrase, F.col("diagonal"))).cast("long").alias("last_word"),
        joined(phrase).alias("base_labels"), joined(found).alias("labels"),
        F.coalesce(F.max(F.when(found, covered)), F.lit(0.0)).alias("score")).drop("row")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices of every document."""
    return scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
