"""License notices in text corpora, found by exact set-similarity search."""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Phrases that name a license wherever their words stand consecutively.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Public notices by which licenses are usually declared, with the words that tell each
# from the notices of other licenses.
NOTICES = [
    ("mit", "released under the MIT License", "mit"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "permission granted copy"),
    ("apache-2", "licensed under the Apache License Version 2.0", "apache 2"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution binary"),
    ("gpl-3", "this work is licensed under the GNU General Public License version 3", "general 3"),
    ("gpl-2", "this work is licensed under the GNU General Public License version 2", "general 2"),
    ("gpl-3", "this program is free software you can redistribute it and or modify it under the terms of the GNU General Public "
              "License as published by the Free Software Foundation either version 3 of the License or any later version", "general 3"),
    ("gpl-2", "this program is free software you can redistribute it and or modify it under the terms of the GNU General Public "
              "License as published by the Free Software Foundation either version 2 of the License or any later version", "general 2"),
    ("lgpl-3", "this work is licensed under the GNU Lesser General Public License version 3", "lesser 3"),
    ("lgpl-2.1", "this work is licensed under the GNU Lesser General Public License version 2.1", "lesser 2"),
    ("agpl-3", "this work is licensed under the GNU Affero General Public License version 3", "affero"),
    ("mpl-2", "this source code form is subject to the terms of the Mozilla Public License v 2.0", "mozilla"),
    ("cc-by-nc-sa", "licensed under CC BY NC SA 4.0", "cc by nc sa"),
    ("cc-by-nc-nd", "licensed under CC BY NC ND 4.0", "cc by nc nd"),
    ("cc-by-nc", "licensed under CC BY NC 4.0", "cc by nc"),
    ("cc-by-nd", "licensed under CC BY ND 4.0", "cc by nd"),
    ("cc-by-sa", "licensed under CC BY SA 4.0", "cc by sa"),
    ("cc-by", "licensed under CC BY 4.0", "cc by"),
]
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
NOT_WORD = r"[^0-9A-Za-z\x{80}-\x{10FFFF}]+"
# A text block ends with its sentence or at a line without words; notices are often
# wrapped over several lines.
BLOCK_END = r"\n[^\n0-9A-Za-z\x{80}-\x{10FFFF}]*\n|[.!?;]\s"


def spaced_words(text: Column | str) -> Column:
    """A text's words, A-Z in lower case, each with one space before it.

    Words are runs of ASCII letters, digits and all characters beyond ASCII.
    """
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.rtrim(F.regexp_replace(F.concat(F.lit(" "), lower), NOT_WORD, " "))


def _distinct_words(text: Column | str) -> Column:
    return F.array_distinct(F.split(F.ltrim(spaced_words(text)), " "))


def _spaces(text: Column) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(" ")))).cast("long")


def _holds(text: Column, words: list[str]) -> Column:
    """True if a lower-cased text has all words somewhere, also within longer words.

    A cheap test that spares most texts the exact comparison.
    """
    held = F.lit(True)
    for word in words:
        held = held & F.contains(text, F.lit(word))
    return held


def phrase_places(text: Column, n_words: Column, phrase: str) -> Column:
    """(places, first, last): how often a phrase's words stand consecutively in a text
    and the number of words before the first and last place; null if they never do."""
    # Cut before every place; the mark in front keeps a place at the very start.
    parts = F.split(F.concat(F.lit("|"), spaced_words(text), F.lit(" ")), f"(?= {phrase} )")
    places = F.transform(F.array(parts), lambda p: F.struct(
        (F.size(p) - 1).cast("long").alias("places"),
        _spaces(F.element_at(p, 1)).alias("first"),
        (n_words - _spaces(F.element_at(p, -1)) + 1).alias("last")))
    found = F.when(_holds(F.lower(text), phrase.split(" ")), F.element_at(places, 1))
    return F.when(found["places"] > 0, found)


def notice_prefixes(docs: DataFrame, notices: list[tuple[str, str, str]],
                    threshold: float) -> DataFrame:
    """Prefix tokens of every notice: (token, place, label, words, telling, least).

    A notice's distinct words are put in order of how many documents of the whole
    corpus have them, rarest first.  A block that holds ``least`` of them, the
    threshold's share, must hold one of the first size - least + 1.
    """
    spark = docs.sparkSession
    held = [(label, row, telling.split()) for (label, _, telling), (row,) in zip(notices, spark.createDataFrame(
        notices, "label string, text string, telling string").select(_distinct_words("text")).collect())]
    vocabulary = sorted({word for _, words, _ in held for word in words})
    counts = docs.agg(*(F.count_if(F.contains(F.lower("text"), F.lit(w))) for w in vocabulary)).first()
    frequency = dict(zip(vocabulary, counts))
    rows = []
    for label, words, telling in held:
        ranked = sorted(words, key=lambda w: (frequency[w], w))
        least = math.ceil(threshold * len(ranked))
        rows += [(token, place, label, ranked, telling, least)
                 for place, token in enumerate(ranked[:len(ranked) - least + 1])]
    return spark.createDataFrame(
        rows, "token string, place int, label string, words array<string>, telling array<string>, least int")


def _telling(matches: Column) -> Column:
    """Those of a block's matches that hold a word which no better match explains.

    The better match has the larger share of its notice's words, then more of them,
    then the last label by name.
    """
    none = F.array().cast("array<string>")
    start = F.struct(none.alias("explained"), F.filter(matches, lambda m: F.lit(False)).alias("kept"))

    def add(found: Column, match: Column) -> Column:
        new = F.size(F.array_except(match["common"], found["explained"])) > 0
        return F.struct(F.array_union(found["explained"], match["common"]).alias("explained"),
                        F.when(new, F.concat(found["kept"], F.array(match)))
                        .otherwise(found["kept"]).alias("kept"))

    return F.aggregate(F.sort_array(matches, asc=False), start, add, lambda found: found["kept"])


def notice_matches(docs: DataFrame, notices: list[tuple[str, str, str]],
                   threshold: float = 0.8) -> DataFrame:
    """Text blocks that hold at least ``threshold`` of a notice's distinct words, and all
    words that tell it from other notices.

    Returns (doc_id, block, label, containment) with every such notice, except where
    others explain the same words, as CC BY-SA does those of CC BY.  Only blocks
    with a prefix token of some notice are looked at, and only the first such
    token pairs the two.  Blocks too short to qualify, or met too late in the
    notice's order, are dropped before the words are compared.
    """
    prefixes = notice_prefixes(docs, notices, threshold)
    tokens = [token for (token,) in prefixes.select("token").distinct().collect()]
    may_hold = reduce(or_, (F.contains(F.lower("block"), F.lit(t)) for t in tokens))
    blocks = (docs.select("doc_id", F.explode(F.split("text", BLOCK_END)).alias("block"))
              .filter(may_hold)
              .select("doc_id", "block", _distinct_words("block").alias("held"))
              .select("doc_id", "block", "held", F.explode(
                  F.array_intersect("held", F.array(*map(F.lit, tokens)))).alias("token")))
    words, held, least = F.col("words"), F.col("held"), F.col("least")
    common = F.array_intersect(words, held)
    return (blocks.join(prefixes, "token")
            .filter((F.size(held) >= least) & (F.size(words) - F.col("place") >= least)
                    & ~F.arrays_overlap(F.slice(words, F.lit(1), F.col("place")), held)
                    & (F.size(common) >= least) & (F.size(F.array_except("telling", held)) == 0))
            .groupBy("doc_id", "block")
            .agg(F.collect_list(F.struct(
                (F.size(common) / F.size(words)).alias("containment"), F.size(common).alias("size"),
                "label", common.alias("common"))).alias("matches"))
            .select("doc_id", "block", F.explode(_telling(F.col("matches"))).alias("match"))
            .select("doc_id", "block", "match.label", "match.containment"))


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES,
                  notices: list[tuple[str, str, str]] = NOTICES, threshold: float = 0.8) -> DataFrame:
    """Licenses that each document names by a phrase or by a notice.

    Returns doc_id, n_words, n_base (places of all phrases), first_word and
    last_word (the smallest and largest place, in words from 0; null without
    one), base_labels (of the phrases), labels (with those of the notices) and
    score: 1 where a phrase stands, else the best notice's containment, else 0.
    A null text is empty.  Reads doc_id and text only.  Documents with the same
    doc_id share the labels of their notices.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = notice_matches(docs, notices, threshold).groupBy(F.col("doc_id").alias("found_id")).agg(
        F.collect_set("label").alias("found_labels"), F.max("containment").alias("containment"))
    rows = docs.withColumn("n_words", F.regexp_count("text", F.lit(WORD)).cast("long"))
    places = F.filter(F.array(*(
        F.struct(phrase_places(F.col("text"), F.col("n_words"), phrase).alias("at"),
                 F.lit(label).alias("label")) for phrase, label in phrases.items())),
        lambda p: p["at"].isNotNull())
    none = F.array().cast("array<string>")
    labels = F.array_union("places.label", F.coalesce("found_labels", none))
    return (rows.select("doc_id", "n_words", places.alias("places"))
            .join(found, F.col("doc_id") == F.col("found_id"), "left")
            .select("doc_id", "n_words",
                    F.aggregate("places.at.places", F.lit(0).cast("long"), lambda a, b: a + b).alias("n_base"),
                    F.array_min("places.at.first").alias("first_word"),
                    F.array_max("places.at.last").alias("last_word"),
                    F.array_join(F.array_sort(F.array_distinct("places.label")), ",").alias("base_labels"),
                    F.array_join(F.array_sort(labels), ",").alias("labels"),
                    F.when(F.size("places") > 0, 1.0)
                    .otherwise(F.coalesce("containment", F.lit(0.0))).alias("score")))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licenses named in each of the ``documents``, to keep or leave out by terms of use."""
    return scan_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"))
