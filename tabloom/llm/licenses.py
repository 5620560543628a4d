"""License scans: which license phrases and notices a document holds, and where.

All pairs of neighbouring words are joined to the places where templates hold the same pair.
A copy of a template gives matches that all lie on one diagonal (word position minus template
position), so matches vote for diagonals; diagonals a few words apart are one copy with words
added or left out. A copy counts if enough of the template is there, in its order, and within
about the template's length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tabloom.llm import tables

#: Phrases that must stand word for word, with their labels.
PHRASES = [("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl")]
#: Usual notices, which may be edited, with their labels.
NOTICES = [
    ("permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "mit"),
    ("you may not use this file except in compliance with the license you may obtain a copy of the license at", "apache"),
    ("this program is free software you can redistribute it and or modify it under the terms of the gnu", "gpl"),
    ("redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "bsd"),
    ("this source code form is subject to the terms of the mozilla public license", "mpl"),
    ("permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "isc"),
    ("licensed under cc by", "cc"),
    ("this work is licensed under a creative commons attribution", "cc"),
]
#: Least share of a notice's word pairs, the most words by which neighbouring diagonals of one copy differ, and the most
#: times its length that a copy may span.
SHARE, DRIFT, STRETCH = 0.8, 4, 2


def license_words(text: Column) -> Column:
    """Runs of digits, letters and characters beyond ASCII, with A-Z in lower case."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    # lower() is quicker, but it also makes ASCII letters from these two signs
    rare = text.contains("İ") | text.contains("K")
    lower = F.when(rare, F.translate(text, capitals, capitals.lower())).otherwise(F.lower(text))
    return F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def template_pairs(spark: SparkSession) -> DataFrame:
    """(template, label, exact, pairs, place, first, second): every pair of neighbouring words in the templates."""
    rows = []
    for i, (text, label) in enumerate(PHRASES + NOTICES):
        ws = text.split()
        rows += [(i, label, i < len(PHRASES), len(ws) - 1, p, a, b) for p, (a, b) in enumerate(zip(ws, ws[1:]))]
    return spark.createDataFrame(rows, "template int, label string, exact boolean, pairs int, place int, first string, second string")


def copies(counted: DataFrame) -> DataFrame:
    """(doc_id, template, label, exact, start, share) of each copy of a template in (doc_id, ws)."""
    # the templates are a fixed list of a few hundred pairs
    known = F.broadcast(template_pairs(counted.sparkSession))
    pairs = counted.where("size(ws) > 1").select("doc_id", "ws", F.explode(F.sequence(F.lit(0), F.size("ws") - 2)).alias("at"))
    hits = pairs.select("doc_id", "at", F.get("ws", F.col("at")).alias("first"), F.get("ws", F.col("at") + 1).alias("second")).join(
        known, ["first", "second"]
    )
    diagonals = hits.groupBy("doc_id", "template", "label", "exact", "pairs", (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.collect_list(F.struct("at", "place")).alias("matches")
    )
    # an exact phrase never shares votes with another diagonal
    order = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal", 1, -(10**9)).over(order) > DRIFT)
    merged = (
        diagonals.withColumn("copy", F.sum(apart.cast("int")).over(order))
        .groupBy("doc_id", "template", "label", "exact", "pairs", "copy")
        .agg(F.array_sort(F.flatten(F.collect_list("matches"))).alias("matches"))
        .withColumn("start", F.col("matches")[0]["at"])
    )
    # words of the notice in another order are no copy of it
    rises = lambda match, i: (i == 0) | (match["place"] > F.get("matches", i - 1)["place"])
    found = F.least(F.size(F.array_distinct("matches.place")), F.size(F.filter("matches", rises)))
    merged = merged.withColumn("share", found / F.col("pairs"))
    span = F.element_at("matches", -1)["at"] - F.col("start") + 1
    return merged.where(F.when(F.col("exact"), F.col("share") == 1).otherwise((F.col("share") >= SHARE) & (span <= STRETCH * F.col("pairs"))))


def scan(docs: DataFrame) -> DataFrame:
    """Licenses of every document, those without any included.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of the exact phrases:
    how many, the first and last start in words from 0 (null if none), and their labels.
    ``labels`` adds those of notices; ``score`` is the largest share found of a template, 0
    if none. A null text has no words; rows without a doc_id are left out; of repeated rows
    each is returned, with the same findings.
    """
    counted = tables.texts(docs).select("doc_id", license_words(F.col("text")).alias("ws"))
    joined = lambda labels: F.array_join(F.array_sort(labels), ",")
    exact = lambda c: F.when(F.col("exact"), F.col(c))
    found = copies(counted).groupBy("doc_id").agg(
        F.count(exact("start")).alias("n_base"),
        F.min(exact("start")).cast("long").alias("first_word"),
        F.max(exact("start")).cast("long").alias("last_word"),
        joined(F.collect_set(exact("label"))).alias("base_labels"),
        joined(F.collect_set("label")).alias("labels"),
        F.max("share").alias("score"),
    )
    sizes = counted.select("doc_id", F.size("ws").cast("long").alias("n_words"))
    return sizes.join(found, "doc_id", "left").fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices of the whole documents table."""
    return scan(tables.read(spark, folder, "documents"))
