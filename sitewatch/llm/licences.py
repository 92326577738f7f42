"""Licence scan by diagonal voting, in DataFrame operations only.

Every run of three words in every text is hashed and joined with the places of the
same run in licence templates. A text that quotes a template matches it along one
diagonal: place in the text minus place in the template. Runs on a diagonal are its
votes; neighbouring diagonals, parted by a few added or missing words, are merged, and
the merged span counts when enough different places of the template are there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Word break for texts whose capitals A-Z have become small ones.
BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Phrases that name a licence outright: each place where all their words stand counts.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
#: Openings of licence texts, found even when a few words differ.
TEMPLATES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license": "apache-2",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "this source code form is subject to the terms of the mozilla public license": "mpl-2",
    "this work is licensed under a creative commons attribution": "cc-by",
}
GRAM = 3
#: Words that may be added or missing between two parts of one quotation.
DRIFT = 4
#: Share of a template's word runs that a quotation must hold.
COVER = 0.7


def _lower(text: Column) -> Column:
    """Small letters for A-Z alone; ``lower`` does just that to texts without other letters."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, capitals, capitals.lower()))


def _words(text: Column) -> Column:
    return F.array_remove(F.split(_lower(F.coalesce(text, F.lit(""))), BREAK), "")


def _grams(words: Column) -> Column:
    """Hash of every run of three words; empty for shorter texts."""
    n = F.size(words)
    starts = F.when(n >= GRAM, F.sequence(F.lit(1), n - GRAM + 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(*[F.element_at(words, i + k) for k in range(GRAM)]))


def template_places(spark: SparkSession) -> DataFrame:
    """Each word run of the phrases and templates: gram, template, label, exact, place, runs."""
    rows = [(t, x, label, exact) for exact, group in ((True, PHRASES), (False, TEMPLATES)) for t, (x, label) in enumerate(group.items(), 100 * (not exact))]
    return (
        spark.createDataFrame(rows, "template int, phrase string, label string, exact boolean")
        .withColumn("grams", _grams(_words(F.col("phrase"))))
        .select("template", "label", "exact", F.size("grams").alias("runs"), F.posexplode("grams").alias("place", "gram"))
    )


def scan_licences(docs: DataFrame) -> DataFrame:
    """Licences named or quoted in each text.

    Returns one row for each row of ``docs``: doc_id, n_words, n_base (places of phrases),
    first_word and last_word (smallest and greatest start of those, from 0; null without
    any), base_labels, labels (templates included; sorted, parted by commas) and score, the
    largest share of a phrase or template found. Null and empty texts have no words.
    """
    spark = docs.sparkSession
    whole = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", _words(F.col("text")).alias("words"))
    # The first entry stands for the document itself, so that each one reaches the result in the same pass.
    runs = whole.select("row", "doc_id", F.size("words").cast("long").alias("n_words"), F.posexplode(F.concat(F.array(F.lit(None).cast("long")), _grams(F.col("words")))).alias("at", "gram"))
    places = template_places(spark)
    hits = runs.join(F.broadcast(places), "gram", "left").where("at = 0 or template is not null")
    keys = ["row", "doc_id", "n_words", "template", "label", "exact", "runs"]
    votes = hits.groupBy(*keys, (F.col("at") - 1 - F.col("place")).alias("diagonal")).agg(F.collect_set("place").alias("places"))
    order = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(order) > DRIFT)
    spans = (
        votes.withColumn("span", F.sum(F.coalesce(apart, F.lit(True)).cast("int")).over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*keys, "span")
        .agg(F.size(F.array_distinct(F.flatten(F.collect_set("places")))).alias("votes"), F.min("diagonal").cast("long").alias("start"))
        .withColumn("share", F.col("votes") / F.col("runs"))
    )
    named = F.col("exact") & (F.col("votes") == F.col("runs"))
    joined = lambda when: F.array_join(F.array_sort(F.collect_set(F.when(when, F.col("label")))), ",")
    return (
        spans.groupBy("row", "doc_id", "n_words")
        .agg(
            F.count_if(named).alias("n_base"),
            F.min(F.when(named, F.col("start"))).alias("first_word"),
            F.max(F.when(named, F.col("start"))).alias("last_word"),
            joined(named).alias("base_labels"),
            joined(named | (~F.col("exact") & (F.col("share") >= COVER))).alias("labels"),
            F.coalesce(F.max(F.when(named | ~F.col("exact"), F.col("share"))), F.lit(0.0)).alias("score"),
        )
        .drop("row")
    )
