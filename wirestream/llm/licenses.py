"""License notices in documents, found by diagonal voting.

All word k-grams of all documents are joined to the positions they have in
known notices. Matches of one notice that lie in a row share a diagonal
(document position minus notice position), so each match votes for its
diagonal; neighbouring diagonals, which a few inserted or missing words cause,
are merged, and a span counts if enough of the notice's k-grams voted for it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GRAM = 3
SLACK = 4  # words that may be inserted or missing within one span
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Notice:
    """``words`` in lower case. An ``exact`` notice must stand word for word."""

    label: str
    words: str
    exact: bool = False


PHRASES = [
    Notice("mit", "under the mit license", exact=True),
    Notice("apache-2", "apache license version 2", exact=True),
    Notice("cc-by-nc", "cc by nc", exact=True),
]

# Standard wordings of licenses' own notices.
NOTICES = [
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    Notice("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    Notice("gpl-3", "licensed under the gnu general public license version 3"),
    Notice("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    Notice("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    Notice("cc-by-sa", "this work is licensed under a creative commons attribution sharealike 4 0 international license"),
    Notice("all-rights-reserved", "all rights reserved"),
]


def text_words(text: Column) -> Column:
    """Words of a text with A-Z in lower case."""
    # lower() turns one other character, the Kelvin sign, into an ASCII letter.
    plain = F.replace(F.coalesce(text, F.lit("")), F.lit("K"), F.lit("Å"))
    return F.regexp_extract_all(F.lower(plain), F.lit(f"({WORD})"), 1)


def _gram_hashes(words: str) -> Column:
    """Hashes of all k-grams of an array column; the last element, -1, only marks the end."""
    gram = lambda i: F.xxhash64(*[F.get(F.col(words), i + k) for k in range(GRAM)])
    grams = F.when(F.size(words) >= GRAM, F.transform(F.sequence(F.lit(0), F.size(words) - GRAM), gram))
    return F.concat(F.coalesce(grams, F.array().cast("array<bigint>")), F.array(F.lit(-1).cast("bigint")))


def scan_licenses(
    docs: DataFrame,
    notices: list[Notice],
    id_col: str = "doc_id",
    text_col: str = "text",
    least_overlap: float = 0.8,
) -> DataFrame:
    """One row per id: ``<id_col>``, ``n_words`` and ``spans``.

    ``spans`` lists ``label, exact, first_word, last_word, overlap`` of every
    notice found, ``overlap`` being the share of its k-grams present. Notices
    need at least three words. Null texts count as empty; rows that share an id
    (or have none) count as one document, with their words added up and the
    spans of all; other columns are ignored and no rows give no rows.
    """
    spark = docs.sparkSession
    rows = [(i, n.label, n.exact, n.words.split()) for i, n in enumerate(notices)]
    known = spark.createDataFrame(rows, "notice int, label string, exact boolean, words array<string>")
    places = known.select("notice", F.posexplode(_gram_hashes("words")).alias("at", "gram")).where("gram <> -1")
    end = spark.createDataFrame([(None, 0, -1)], "notice int, at int, gram bigint")

    words = docs.select(F.col(id_col).alias("id"), text_words(F.col(text_col)).alias("words"))
    grams = words.select("id", F.size("words").alias("size"), F.posexplode(_gram_hashes("words")).alias("pos", "gram"))
    # One row per k-gram of the given notices, and each document's end mark.
    votes = grams.join(F.broadcast(places.union(end)), "gram")

    spots = votes.groupBy("id", "notice", (F.col("pos") - F.col("at")).alias("diagonal")).agg(
        F.sum("size").alias("size"), F.min("pos").alias("first"), F.max("pos").alias("last"), F.collect_set("at").alias("at")
    )
    label = F.broadcast(known.select("notice", "label", "exact", (F.size("words") - GRAM + 1).alias("grams")))
    spots = spots.join(label, "notice", "left")
    order = Window.partitionBy("id", "notice").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > F.when(F.col("exact"), 0).otherwise(SLACK), F.lit(True))
    spots = spots.withColumn("group", F.sum(apart.cast("int")).over(order))
    spans = spots.groupBy("id", "notice", "label", "exact", "grams", "group").agg(
        F.sum("size").alias("size"),
        F.min("first").alias("first_word"),
        (F.max("last") + GRAM - 1).alias("last_word"),
        (F.size(F.array_distinct(F.flatten(F.collect_list("at")))) / F.col("grams")).alias("overlap"),
    )
    whole = F.col("overlap") >= F.when(F.col("exact"), 1.0).otherwise(least_overlap)
    span = F.when(whole, F.struct("label", "exact", "first_word", "last_word", "overlap"))
    return spans.groupBy("id").agg(
        F.sum(F.when(F.col("notice").isNull(), F.col("size")).otherwise(0)).alias("n_words"),
        F.array_sort(F.collect_list(span)).alias("spans"),
    ).withColumnRenamed("id", id_col)
