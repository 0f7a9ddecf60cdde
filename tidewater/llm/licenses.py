"""License notices in texts: fixed phrases, and passages that hold most of a known notice's words.

Passages are lines, and, as notices are often wrapped, stretches as long as a notice across line breaks.  Lines are compared with notices as sets of words.  Words are ranked by how many documents use them, the
rarest first; a line can only hold enough of a notice if it has one of the notice's first words, if it is
long enough, and if enough words are left after the first one in common.  Stretches are looked at where the whole text has enough
of a notice's words; each starts at one of these.
"""

from __future__ import annotations

import re
from functools import reduce
from math import ceil
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Phrases that tell a license, with its label.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
#: Notices as they are commonly written.
NOTICES = {
    "apache-notice": "Licensed under the Apache License, Version 2.0",
    "bsd-notice": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "cc-notice": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "gpl-notice": "This work is licensed under the GNU General Public License, version 3",
    "mit-notice": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    "mit-release": "Released under the MIT License",
    "mpl-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_INSIDE = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text: Column) -> Column:
    """Runs of ASCII letters and digits and of characters beyond ASCII, A-Z in lower case."""
    return F.array_remove(F.split(F.translate(text, _UPPER, _LOWER), f"{_BETWEEN}+"), "")


def _literal(words: list[str]) -> Column:
    return F.array(*map(F.lit, words))


def _phrase_pattern(phrases: list[str]) -> str:
    ways = "|".join(f"{_BETWEEN}+".join(p.split()) for p in phrases)
    return f"(?i)(?<!{_INSIDE})(?:{ways})(?!{_INSIDE})"


def _places(words: Column, phrase: str, label: str) -> Column:
    """The label with each word number at which the phrase starts, from 0."""
    parts = phrase.split()
    heads = F.transform(words, lambda w, i: F.when(w == parts[0], i))
    starts = F.filter(F.array_compact(heads), lambda i: F.slice(words, i + 1, len(parts)) == _literal(parts))
    return F.transform(starts, lambda i: F.struct(F.lit(label).alias("label"), i.alias("at")))


def _notice_matches(texts: DataFrame, notices: dict[str, str], threshold: float) -> DataFrame:
    """Lines and stretches that hold at least the threshold of a notice's words: doc_id, label and share."""
    known = {label: set(re.findall(f"{_INSIDE}+", notice.lower())) for label, notice in notices.items()}
    of_notices = sorted(set().union(*known.values()))
    # How many documents use each of these words; all other words play no part.
    own = F.split(F.lower("text"), f"{_BETWEEN}+")
    used = texts.select(F.explode(F.array_intersect(_literal(of_notices), own)).alias("word")).groupBy("word").count()
    frequency = {r.word: r["count"] for r in used.collect()}
    ranked = sorted(of_notices, key=lambda w: (frequency.get(w, 0), w))

    index, first_words = [], set()
    for label, words in known.items():
        ordered = [w for w in ranked if w in words]
        needed = ceil(threshold * len(ordered))
        for place, word in enumerate(ordered[: len(ordered) - needed + 1]):
            index.append(F.struct(F.lit(word).alias("word"), F.lit(label).alias("label"), F.lit(place).alias("place"),
                                  F.lit(needed).alias("needed"), _literal(ordered).alias("notice_words")))
            first_words.add(word)
    prefixes = texts.sparkSession.range(1).select(F.inline(F.array(*index)))

    likely = texts.where(F.arrays_overlap(own, _literal(sorted(first_words))))
    lines = likely.select("doc_id", F.explode(F.split("text", "\n")).alias("line"))
    # array_intersect keeps the order of its first argument: the line's words by rank.
    sets = lines.select("doc_id", F.array_intersect(_literal(ranked), _words(F.col("line"))).alias("words"))
    met = sets.select("doc_id", "words", F.posexplode("words").alias("at", "word")).join(F.broadcast(prefixes), "word") \
        .where((F.size("words") >= F.col("needed"))
               & (F.least(F.size("words") - F.col("at"), F.size("notice_words") - F.col("place")) >= F.col("needed")))
    share = F.size(F.array_intersect("words", "notice_words")) / F.size("notice_words")
    return met.select("doc_id", "label", share.alias("share"), "needed", F.size("notice_words").alias("size")) \
        .where(F.round(F.col("share") * F.col("size")) >= F.col("needed")).select("doc_id", "label", "share") \
        .unionByName(_wrapped_matches(likely.where(F.col("text").contains("\n")), notices, threshold))


def _wrapped_matches(texts: DataFrame, notices: dict[str, str], threshold: float) -> DataFrame:
    """Stretches of as many words as a notice that hold at least the threshold of its words, wherever lines end."""
    rows = []
    for label, notice in notices.items():
        words = re.findall(f"{_INSIDE}+", notice.lower())
        own = sorted(set(words))
        rows.append(F.struct(F.lit(label).alias("label"), _literal(own).alias("notice_words"),
                             F.lit(ceil(threshold * len(own))).alias("needed"), F.lit(len(words)).alias("length")))
    known = texts.sparkSession.range(1).select(F.inline(F.array(*rows)))
    any_notice = sorted({w for notice in notices.values() for w in re.findall(f"{_INSIDE}+", notice.lower())})
    places = F.filter(F.transform(_words(F.col("text")), lambda w, i: F.struct(i.alias("at"), w.alias("word"))),
                      lambda x: x["word"].isin(any_notice))
    met = texts.select("doc_id", places.alias("places")).join(
        F.broadcast(known), F.size(F.array_intersect("notice_words", "places.word")) >= F.col("needed"))

    def most(own: Column) -> Column:
        """The largest number of different words in a stretch that starts at one of these places."""
        return F.array_max(F.transform(own, lambda x, i: F.size(F.array_distinct(F.transform(F.filter(
            F.slice(own, i + 1, F.col("length")), lambda y: y["at"] < x["at"] + F.col("length")), lambda y: y["word"])))))

    # An array of one, so that the places are picked once and not for each stretch.
    of_notice = F.array(F.filter("places", lambda x: F.array_contains("notice_words", x["word"])))
    return met.select("doc_id", "label", "needed", F.size("notice_words").alias("size"), F.transform(of_notice, most)[0].alias("n")) \
        .where("n >= needed").select("doc_id", "label", (F.col("n") / F.col("size")).alias("share"))


def find_licenses(docs: DataFrame, notices: dict[str, str] | None = None, threshold: float = 0.8) -> DataFrame:
    """Phrases and notices of licenses in each document.

    Returns doc_id, n_words, n_base (places of phrases), first_word and last_word (smallest and largest
    start of one, in words from 0; null without any), base_labels and labels (those of phrases, and with
    those of notices; distinct, sorted, joined by commas) and score: the largest share of a notice's
    words on one line or in as many words as the notice has, from the threshold on, 1 where a phrase stands, else 0.  Null texts count as empty.
    Rows with one doc_id share the labels of their notices; other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    matches = _notice_matches(texts, NOTICES if notices is None else notices, threshold).groupBy("doc_id") \
        .agg(F.collect_set("label").alias("more"), F.max("share").alias("share"))
    none = F.array().cast("array<struct<label:string,at:int>>")
    words = _words(F.col("text"))
    found = F.concat(*(_places(words, phrase, label) for phrase, label in PHRASES.items()))
    # A plain search for one word of each phrase spares most texts the slower pattern.
    likely = reduce(or_, (F.lower("text").contains(max(phrase.split(), key=len)) for phrase in PHRASES))
    base = texts.select(
        "doc_id", F.size(F.array_remove(F.split("text", f"{_BETWEEN}+"), "")).cast("long").alias("n_words"),
        F.when(likely & F.col("text").rlike(_phrase_pattern(list(PHRASES))), found).otherwise(none).alias("found"))
    labels = F.array_distinct("found.label")
    return base.join(matches, "doc_id", "left").select(
        "doc_id", "n_words", F.size("found").cast("long").alias("n_base"),
        F.array_min("found.at").cast("long").alias("first_word"), F.array_max("found.at").cast("long").alias("last_word"),
        F.array_join(F.array_sort(labels), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(labels, F.coalesce("more", F.array().cast("array<string>")))), ",").alias("labels"),
        F.when(F.size("found") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))
