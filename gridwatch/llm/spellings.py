"""Spelling variants: words one letter apart, found through sorted rotations, and the usual form of each.

A word is marked with a terminator and written in all its rotations: ``word#``, ``ord#w``, ``rd#wo`` and so on.  Two words
that differ in one letter have rotations that end in that letter and are equal before it, and a word that lacks the letter
has exactly that beginning as a rotation of its own.  So in a sorted list of rotations, the words near each other at one
place stand together under one prefix.  Such a group holds at most one word per letter of the alphabet, however large the
corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridwatch.llm.texts import UPPER
from gridwatch.session import materialize

#: Stands behind the last letter of a word; a word that holds it itself has no near words.
TERMINATOR = "\x00"
#: Letters a word needs, and how often it must occur.
LEAST_CHARS = 6
LEAST_TIMES = 5
#: A word is a variant of a near one that occurs at least this many times as often.
MORE_USUAL = 5


def latin_runs(text: Column | str) -> Column:
    """The runs of Latin letters in a text as an array, A to Z in lower case; null has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())
    return F.array_remove(F.split(lowered, "[^a-zÀ-ÿ]+"), "")


def near_words(words: DataFrame) -> DataFrame:
    """Per word (word, n; words are different) with any near one: word, n_near and the most frequent near word.

    Near words differ by exactly one inserted, deleted or replaced code point.  ``best`` is a struct (less, word): minus
    the near word's n, and the word, so the least of several is the most frequent, then the first in code-point order.
    """
    at = F.explode(F.sequence(F.lit(0), F.char_length("word"))).alias("at")
    rotated = words.where(~F.contains("word", F.lit(TERMINATOR))).select("word", "n", at)
    before, after = F.expr("substring(word, 1, at)"), F.expr("substring(word, at + 1)")
    # The rotation's last letter is the one that may be edited.  Of equal letters in a row only the first counts as
    # inserted, or a word would meet a longer one once for each of them.
    last, one_earlier = F.expr("substring(word, at, 1)"), F.expr("substring(word, at - 1, 1)")
    as_edited = F.struct(
        F.concat(after, F.lit(TERMINATOR), F.expr("substring(word, 1, at - 1)")).alias("prefix"),
        F.lit(True).alias("edited"),
        ((F.col("at") == 1) | (last != one_earlier)).alias("inserts"),
    )
    as_it_is = F.struct(
        F.concat(after, F.lit(TERMINATOR), before).alias("prefix"), F.lit(False).alias("edited"), F.lit(True).alias("inserts")
    )
    both = F.when(F.col("at") > 0, F.array(as_edited, as_it_is)).otherwise(F.array(as_it_is))
    entries = rotated.select("word", "n", F.explode(both).alias("_")).select("_.*", "word", "n")
    member = F.struct((-F.col("n")).alias("less"), "word", "edited", "inserts")
    groups = entries.groupBy("prefix").agg(F.collect_list(member).alias("group")).where(F.size("group") > 1)

    def near(other: Column) -> Column:
        replaced = F.col("own.edited") & other["edited"] & (F.col("own.word") != other["word"])
        return replaced | ((F.col("own.edited") != other["edited"]) & F.col("own.inserts") & other["inserts"])

    found = groups.select("group", F.explode("group").alias("own")).select("own.word", F.filter("group", near).alias("near"))
    best = F.array_min(F.transform("near", lambda other: F.struct(other["less"].alias("less"), other["word"].alias("word"))))
    counted = found.where(F.size("near") > 0).select("word", F.size("near").alias("n_near"), best.alias("best"))
    return counted.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow forms (word, form) to the last one: word, root.  Forms must not run in circles.

    Every step doubles the distance covered, and is written to the shared checkpoint folder.
    """
    reached = materialize(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        stepped = materialize(reached.join(onward, "root", "left").select("word", "root", "_next"), "forms")
        reached = stepped.select("word", F.coalesce("_next", "root").alias("root"))
        if stepped.where("_next is not null").isEmpty():
            return reached


def group_spellings(words: DataFrame) -> DataFrame:
    """Group the spelling variants among words (word; a row for every occurrence).

    Returns one row per different word of at least ``LEAST_CHARS`` code points and ``LEAST_TIMES`` occurrences:

    * n, its occurrences, and n_near, how many of the other words are near it;
    * form, the most frequent near word (the first in code-point order of several), if it occurs at least ``MORE_USUAL``
      times as often, else null, and form_n, the form's occurrences;
    * root, the word reached by going from form to form; a word without a form is its own root.

    Null words are passed over; an empty table gives an empty one.
    """
    long_enough = words.where(F.char_length("word") >= LEAST_CHARS)
    counted = long_enough.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_TIMES)
    counted = materialize(counted, "words")
    usual = -F.col("best.less") >= MORE_USUAL * F.col("n")
    joined = counted.join(near_words(counted), "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(usual, F.col("best.word")).alias("form"),
        F.when(usual, -F.col("best.less")).alias("form_n"),
    )
    joined = materialize(joined, "words")
    roots = last_forms(joined.where("form is not null"))
    return joined.join(roots, "word", "left").select(
        "word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root")
    )
