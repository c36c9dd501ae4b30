"""License scan: find license notices by phrase and by exact set-similarity join with a library of notices.

A notice matches a block of text that contains at least nine tenths of the notice's different words.  Comparing every
block with every notice would be slow, so words are ordered by how rare they are in the corpus: a matching block must
hold one of a notice's few rarest words (prefix filter), have enough words of notices at all (length filter), and
leave room for the rest after the first shared word (positional filter).  What remains is counted exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridwatch.llm.texts import UPPER, read_corpus

#: A phrase that names a license wherever its words stand in a row, and the license's label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Opening or telling sentences of public license notices, each at most ``BLOCK_WORDS`` / 2 words, with their labels.
NOTICES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mit", "this project is released under the terms of the mit license see the license file"),
    ("apache-2", "you may not use this file except in compliance with the license apache license version 2 0"),
    ("gpl-2", "this work is licensed under the gnu general public license version 2"),
    ("gpl-3", "this work is licensed under the gnu general public license version 3"),
    ("gpl-3", "gnu general public license as published by the free software foundation either version 3"),
    ("lgpl-3", "this work is licensed under the gnu lesser general public license version 3"),
    ("agpl-3", "this work is licensed under the gnu affero general public license version 3"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-sa", "this work is licensed under a creative commons attribution sharealike 4 0 international license"),
    ("cc-by-nc", "this work is licensed under a creative commons attribution noncommercial 4 0 international license"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
)
#: Part of a notice's different words that a block must contain.
CONTAINMENT = 0.9
#: Blocks overlap by half, so every passage of up to half a block lies inside one.
BLOCK_WORDS = 36
#: What stands between the words of a lower-cased text: ASCII signs other than digits and letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def spaced_words(text: Column) -> Column:
    """The words of a text, runs of letters and digits, with A to Z in lower case and a space behind each; null has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())
    return F.ltrim(F.regexp_replace(F.concat(lowered, F.lit(" ")), BETWEEN_WORDS, " "))


def _count_spaces(text: Column) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))).cast("bigint")


def _needed(words: int) -> int:
    return math.ceil(round(CONTAINMENT * words, 6))


def _rarest_first(docs: DataFrame, notices) -> dict[str, int]:
    """The place of every word of the notices when ordered by how often the corpus has it; only these are counted."""
    vocabulary = sorted({word for _, notice in notices for word in notice.split()})
    used = docs.select(F.explode(F.filter(F.split("_spaced", " "), lambda word: word.isin(vocabulary))).alias("word"))
    counts = {row.word: row["count"] for row in used.groupBy("word").count().collect()}  # one row per notice word
    return {word: at for at, word in enumerate(sorted(vocabulary, key=lambda word: (counts.get(word, 0), word)))}


def match_notices(docs: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES) -> DataFrame:
    """The notices that documents (key, text) contain: key, block, label, containment (``CONTAINMENT`` to 1).

    One row per block and license.  Versions of one license differ in a word or two, so the notice of one also matches
    the others.  A match is left out if the same or a neighbouring block matches another license better and that notice
    has all the words found for this one; any other match stands.  Null and empty texts match none.
    """
    spark = docs.sparkSession
    spaced = docs.select("key", spaced_words(F.col("text")).alias("_spaced"))
    place = _rarest_first(spaced, notices)
    library = [(label, sorted({place[word] for word in notice.split()})) for label, notice in notices]
    prefixes = [
        (label, tokens, token, at, _needed(len(tokens)))
        for label, tokens in library
        for at, token in enumerate(tokens[: len(tokens) - _needed(len(tokens)) + 1])
    ]
    by_place = sorted(place, key=place.get)
    rare = [by_place[token] for token in sorted({token for _, _, token, _, _ in prefixes})]
    least = min(_needed(len(tokens)) for _, tokens in library)
    half = BLOCK_WORDS // 2

    places = F.create_map(*(F.lit(x) for pair in place.items() for x in pair))
    # Half blocks are cut from the text itself, and only their words of notices are kept before blocks become rows, so the
    # work grows in proportion to the text.
    halves = F.split(F.regexp_replace("_spaced", f"((?:[^ ]+ ){{{half}}})", "$1\n"), "\n")
    own = F.transform(halves, lambda part: F.filter(F.split(part, " "), lambda word: word.isin(by_place)))
    pairs_of_halves = F.arrays_zip("one", F.slice("one", 2, F.greatest(F.size("one"), F.lit(1))).alias("next"))
    both = F.concat("_.one", F.coalesce("_.next", F.array().cast("array<string>")))
    blocks = (
        spaced.select("key", own.alias("one"))
        .select("key", F.posexplode(pairs_of_halves).alias("block", "_"))
        .select("key", "block", F.array_distinct(both).alias("_own"))
        .where(F.exists("_own", lambda word: word.isin(rare)) & (F.size("_own") >= least))
        .select("key", "block", F.array_sort(F.transform("_own", lambda word: places[word])).alias("tokens"))
    )
    known = spark.range(1).select(
        F.explode(
            F.array(
                *(
                    F.struct(
                        F.lit(label).alias("label"),
                        F.array(*map(F.lit, tokens)).alias("notice"),
                        F.lit(token).alias("token"),
                        F.lit(at).alias("notice_at"),
                        F.lit(needed).alias("needed"),
                    )
                    for label, tokens, token, at, needed in prefixes
                )
            )
        ).alias("_")
    ).select("_.*")
    room = F.least(F.size("notice") - F.col("notice_at"), F.size("tokens") - F.col("block_at"))
    shared = F.size(F.array_intersect("notice", "tokens"))
    pairs = (
        blocks.select("key", "block", "tokens", F.posexplode("tokens").alias("block_at", "token"))
        .join(F.broadcast(known), "token")  # a few rows per notice
        .where((F.size("tokens") >= F.col("needed")) & (room >= F.col("needed")))
        .where(shared >= F.col("needed"))
    )
    around = Window.partitionBy("key").orderBy("block").rangeBetween(-1, 1)
    found = pairs.select(
        "key", "block", "label", "notice", (shared / F.size("notice")).alias("containment"),
        F.array_intersect("notice", "tokens").alias("_found"),
    ).withColumn("_around", F.collect_set(F.struct("label", "containment", "notice")).over(around))

    def explains(other: Column) -> Column:
        better = (other["label"] != F.col("label")) & (other["containment"] > F.col("containment"))
        return better & (F.size(F.array_except("_found", other["notice"])) == 0)

    matches = found.where(~F.exists("_around", explains))
    return matches.groupBy("key", "block", "label").agg(F.max("containment").alias("containment"))


def find_phrases(docs: DataFrame, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """Replace the column ``text`` by n_words, n_base (places of phrases), first_word and last_word (their first and last
    start, words counted from 0, or null) and base_labels (distinct and sorted)."""
    kept = [name for name in docs.columns if name != "text"]
    words = spaced_words(F.col("text"))
    spaced = docs.select(*kept, _count_spaces(words).alias("n_words"), F.concat(F.lit(" "), words).alias("_spaced"))
    has = [F.contains("_spaced", F.lit(f" {phrase} ")) for phrase in phrases]
    labels = F.array(*(F.when(found, F.lit(label)) for found, label in zip(has, phrases.values(), strict=True)))
    # The text is cut before every phrase; a part has as many words as spaces.
    parts = F.split("_spaced", f" (?=(?:{'|'.join(phrases)}) )")
    found = spaced.withColumn("base_labels", F.array_sort(F.array_distinct(F.array_compact(labels))))
    found = found.withColumn("_parts", F.when(F.size("base_labels") > 0, parts)).drop("_spaced")
    return found.select(
        *kept,
        "n_words",
        F.coalesce(F.size("_parts") - 1, F.lit(0)).cast("bigint").alias("n_base"),
        _count_spaces(F.element_at("_parts", 1)).alias("first_word"),
        (F.col("n_words") - _count_spaces(F.element_at("_parts", -1))).alias("last_word"),
        "base_labels",
    )


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License labels of every document, from phrases and from matching notices.

    ``score`` is 1 for a phrase, else the highest containment of a notice, else 0.  Null and empty texts have no words and no
    labels.  Every row is judged by its own text, also when its id is null or repeated.
    """
    key = F.concat_ws(":", "doc_id", F.xxhash64("text"))
    docs = read_corpus(spark, folder).select("doc_id", key.alias("key"), "text")
    matches = match_notices(docs).groupBy("key").agg(
        F.collect_set("label").alias("_more"), F.max("containment").alias("_containment")
    )
    both = F.array_sort(F.array_union("base_labels", F.coalesce("_more", F.array().cast("array<string>"))))
    return find_phrases(docs).join(matches, "key", "left").select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join(both, ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("_containment", F.lit(0.0))).alias("score"),
    )
