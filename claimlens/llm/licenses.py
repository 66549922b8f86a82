"""Licence notices in documents: fixed phrases, and an exact set-similarity join with notice templates.

A text matches a template when a stretch of consecutive words, SPARE longer than the template, contains at least
THRESHOLD of the template's distinct words and all licence names in it. Line ends do not matter. Texts are cut into
overlapping blocks, so that each such stretch lies whole in one. Words are ordered by how many texts of the
corpus hold them, rarest first. A block that reaches the threshold must hold one of a template's first few
words in that order (prefix filter), must have words enough (length filter), and must have words enough left
from the first shared one on (positional filter). Stretches of blocks that pass are compared with the template in
full, so none is missed.

Null and empty texts have no words, no labels and score 0. Repeated rows all appear. Everything but the
template words (a few hundred) stays distributed. Only built-in functions are used.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What separates words, in any case; only A-Z are lower-cased for comparing.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
THRESHOLD = 0.8
#: Words that may stand between those of a notice.
SPARE = 3
#: Words that tell licences apart.
NAMES = frozenset("apache bsd cc gnu mit mozilla".split())
#: Notices as their licences word them, by label.
TEMPLATES = [
    ("apache", "licensed under the apache license version 2.0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd", "released under the bsd license"),
    ("creative-commons", "licensed under cc by nc 4.0"),
    ("gpl", "this work is licensed under the gnu general public license version 3"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license"),
]


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, GAP), "")


def _places(words: Column, phrase: str) -> Column:
    """Where the phrase's words stand one after the other, counted in words from 0."""
    first, *rest = phrase.split()

    def place(word, at):
        here = word == first
        for k, other in enumerate(rest, 1):
            here = here & F.coalesce(F.get(words, at + k) == other, F.lit(False))
        return F.when(here, at).otherwise(-1)

    return F.filter(F.transform(words, place), lambda at: at >= 0)


def _blocks(docs: DataFrame, rare: list[str], stretch: int) -> DataFrame:
    """Blocks of two stretches, one beginning at each stretch, that hold a rare word: the document's key and the words."""
    texts = docs.select("key", _words(_lower(F.col("text"))).alias("all"))
    known = F.array(*map(F.lit, rare))
    texts = texts.filter(F.arrays_overlap("all", known))
    starts = F.sequence(F.lit(1), F.size("all"), F.lit(stretch))
    blocks = texts.select("key", F.explode(F.transform(starts, lambda at: F.slice("all", at, 2 * stretch))).alias("block"))
    return blocks.filter(F.arrays_overlap("block", known))


def _most_shared(block: Column, width: Column, words: Column, names: Column) -> Column:
    """The most template words in any stretch of a block that holds all the names."""
    def shared(at):
        part = F.slice(block, at, width)
        return F.when(F.size(F.array_except(names, part)) == 0, F.size(F.array_intersect(part, words))).otherwise(0)

    return F.array_max(F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(block) - width + 1)), shared))


def matching_notices(docs: DataFrame, templates: list[tuple[str, str]], threshold: float = THRESHOLD) -> DataFrame:
    """For documents (key, text) with a matching stretch: key, found (labels) and the best containment."""
    notices = [(label, re.findall("[0-9a-z]+", text)) for label, text in templates]
    vocabulary = sorted(set().union(*(words for _, words in notices)))
    held = F.array_intersect(_words(_lower(F.col("text"))), F.array(*map(F.lit, vocabulary)))
    counts = {r["word"]: r["count"] for r in docs.select(F.explode(held).alias("word")).groupBy("word").count().collect()}
    order = {w: k for k, w in enumerate(sorted(vocabulary, key=lambda w: (counts.get(w, 0), w)))}
    index = []
    for label, words in notices:
        ranked = sorted(set(words), key=order.get)
        need, names = math.ceil(threshold * len(ranked) - 1e-9), sorted(NAMES & set(words))
        index += [(word, label, ranked, names, len(words) + SPARE, need, at)
                  for at, word in enumerate(ranked[:len(ranked) - need + 1])]
    prefixes = docs.sparkSession.createDataFrame(
        index, "word string, label string, words array<string>, names array<string>, width int, need int, at int")
    known = F.array(*map(F.lit, sorted(vocabulary, key=order.get)))
    blocks = (_blocks(docs, sorted({row[0] for row in index}), max(row[4] for row in index))
              .withColumn("held", F.array_intersect(known, F.col("block")))  # rarest first
              .filter(F.size("held") >= min(row[5] for row in index)))
    pairs = (blocks.select("key", "block", "held", F.posexplode("held").alias("place", "word"))
             .join(F.broadcast(prefixes), "word")  # one row per leading word of a template
             .filter(F.least(F.size("words") - F.col("at"), F.size("held") - F.col("place")) >= F.col("need"))
             .filter(F.size(F.array_intersect("held", "words")) >= F.col("need")))
    most = _most_shared(F.col("block"), F.col("width"), F.col("words"), F.col("names"))
    return (pairs.select("key", "label", "need", F.size("words").alias("n"), most.alias("shared"))
            .filter(F.col("shared") >= F.col("need")).groupBy("key")
            .agg(F.collect_set("label").alias("found"), F.max(F.col("shared") / F.col("n")).alias("containment")))


def license_scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """One row per document: id, n_words, n_base, first_word, last_word, base_labels, labels and score.

    The score is 1 with any fixed phrase, else the best containment of a matching template, else 0.
    """
    text = F.coalesce(docs[text_col], F.lit(""))
    texts = docs.select(docs[id_col].alias("id"), text.alias("text"),
                        F.struct(docs[id_col].alias("id"), F.xxhash64(text).alias("hash")).alias("key"))
    notices = matching_notices(texts, templates or TEMPLATES)
    suspect = F.col("text").rlike("(?i)" + "|".join(GAP.join(phrase.split()) for phrase in PHRASES))
    words = _words(_lower(F.col("text")))
    places = F.when(suspect, F.array(*[_places(words, phrase) for phrase in PHRASES]))
    base = texts.select("id", "key", F.size(_words(F.col("text"))).cast("long").alias("n_words"),
                        places.alias("places"))
    every = F.flatten("places")
    known = F.array(*[F.when(F.size(F.get("places", k)) > 0, label) for k, label in enumerate(PHRASES.values())])
    joined = base.join(notices, base["key"].eqNullSafe(notices["key"]), "left").withColumn("base", F.array_compact(known))
    return joined.select(
        "id", "n_words", F.when(every.isNull(), 0).otherwise(F.size(every)).cast("long").alias("n_base"),
        F.array_min(every).cast("long").alias("first_word"), F.array_max(every).cast("long").alias("last_word"),
        F.array_join(F.array_sort("base"), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", F.coalesce("found", F.array().cast("array<string>")))),
                     ",").alias("labels"),
        F.when(F.size("base") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"))
