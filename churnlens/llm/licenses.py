"""Finds licence notices in documents: exact phrases, and blocks that hold most of a notice's words.

The second part is an exact set-similarity join between blocks and notice templates. Notices are often
wrapped, so a block is a line and the words after it, up to the length of the notice: wherever a notice
begins and however it is wrapped, some block holds all of it. A block matches a template if it holds at
least ``CONTAINMENT`` of the template's distinct words. With words ordered from rare to frequent in the
whole corpus, such a block must hold one of the first few words of the template (its prefix), have enough
words, and have enough words left after the first common one. Only blocks that pass these filters are
compared in full, so no match is missed and few blocks are compared.

Short notices of different licences share most of their words. So a block must also hold the words that tell
the template's licence from others, and none that make it another licence.

Everything runs in Spark expressions; words are runs of letters, digits and characters beyond ASCII,
in lower case.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.llm.storage import stored

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"     # in text that is already in lower case
CONTAINMENT = 0.8

# Phrases that name a licence for certain.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}



@dataclass(frozen=True)
class Template:
    """A notice, the words that tell its licence from others, and words that make it another licence."""

    label: str
    notice: str
    needs: tuple[str, ...]
    without: tuple[str, ...] = ()


# Notices as they commonly stand in texts.
TEMPLATES = [
    Template("mit", "Released under the MIT License", ("mit",)),
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
                    "software and associated documentation files", ("permission", "granted", "charge")),
    Template("apache-2", "Licensed under the Apache License, Version 2.0", ("apache", "2")),
    Template("bsd", "Released under the BSD License", ("bsd",)),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are "
                    "permitted", ("redistribution", "binary")),
    Template("gpl", "This work is licensed under the GNU General Public License", ("gnu", "general"),
             ("lesser", "affero")),
    Template("gpl", "This program is free software: you can redistribute it and/or modify it under the terms "
                    "of the GNU General Public License", ("gnu", "general"), ("lesser", "affero")),
    Template("lgpl", "This work is licensed under the GNU Lesser General Public License", ("gnu", "lesser")),
    Template("agpl", "This work is licensed under the GNU Affero General Public License", ("gnu", "affero")),
    Template("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
             ("mozilla", "2")),
    Template("mpl-2", "Licensed under the Mozilla Public License, Version 2.0", ("mozilla", "2")),
    Template("cc-by-nc", "Licensed under CC BY-NC 4.0", ("cc", "by", "nc")),
    Template("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial License",
             ("creative", "noncommercial")),
    Template("cc-by", "Licensed under CC BY 4.0", ("cc", "by"), ("nc", "noncommercial")),
    Template("cc-by", "This work is licensed under a Creative Commons Attribution License",
             ("creative", "attribution"), ("nc", "noncommercial")),
    Template("all-rights-reserved", "All rights reserved", ("all", "rights", "reserved")),
]


def distinct_words(text: str) -> list[str]:
    return list(dict.fromkeys(w for w in re.split(SEPARATORS, text.lower()) if w))


def notice_length(text: str) -> int:
    return sum(1 for w in re.split(SEPARATORS, text.lower()) if w)


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, SEPARATORS), "")


def phrase_starts(words: Column, phrase: str) -> Column:
    """Positions in ``words``, from 0, at which the phrase's words stand one after the other."""
    parts = phrase.split()
    spaced = F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))

    def stands(i: Column) -> Column:
        found = F.lit(True)
        for k, part in enumerate(parts):
            found &= F.get(words, i + k) == part
        return found

    places = F.filter(F.sequence(F.lit(0), F.size(words) - len(parts)), stands)
    return F.when(F.contains(spaced, F.lit(f" {phrase} ")), places).otherwise(
        F.array().cast("array<int>"))


def labelled(starts: Column, label: str) -> Column:
    return F.transform(starts, lambda start: F.struct(F.lit(label).alias("label"), start.alias("start")))


def word_frequencies(texts: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """In how many texts each word of a small vocabulary stands."""
    rows = (texts.select(F.explode(F.array_intersect(words_of(F.col("text")),
                                                     F.array(*map(F.lit, vocabulary)))).alias("word"))
            .groupBy("word").count().collect())
    return {r["word"]: r["count"] for r in rows}


def find_licenses(documents: DataFrame, templates: list[Template] = TEMPLATES,
                  containment: float = CONTAINMENT, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """One row per document with the licences it names.

    Columns: the id, ``n_words``, ``phrases`` (label and start of every phrase found, in words from 0),
    ``notices`` (label and containment of the templates found, the best block of each). Both are empty
    for NULL and empty texts. Repeated rows and NULL ids stay; other columns are not used. ``templates``
    is a short list that travels with the query.
    """
    texts = documents.select(F.col(id_column).alias("id"),
                             F.lower(F.coalesce(text_column, F.lit(""))).alias("text"))
    words_by_template = [distinct_words(t.notice) for t in templates]
    vocabulary = sorted({w for words in [*words_by_template, *[t.needs + t.without for t in templates]] for w in words})
    frequency = word_frequencies(texts, vocabulary)
    rank = {w: n for n, w in enumerate(sorted(vocabulary, key=lambda w: (frequency.get(w, 0), w)))}

    lengths = [notice_length(t.notice) for t in templates]
    further = max(lengths, default=1) - 1      # words after its first line that a notice may have
    postings = []          # a row for each prefix word: word, place, template, words needed
    for number, words in enumerate(words_by_template):
        ordered = sorted(rank[w] for w in words)
        needed = math.ceil(containment * len(ordered) - 1e-9)
        template = templates[number]
        marks = [[rank[w] for w in template.needs], [rank[w] for w in template.without]]
        postings += [(word, place, number, template.label, needed, ordered, lengths[number] - 1, *marks)
                     for place, word in enumerate(ordered[:len(ordered) - needed + 1])]
    by_rank = sorted(vocabulary, key=rank.get)
    prefixes = F.array(*[F.lit(by_rank[w]) for w in sorted({p[0] for p in postings})])

    found = texts.select("id", "text", words_of(F.col("text")).alias("words"))
    starts = [labelled(phrase_starts(F.col("words"), phrase), label) for phrase, label in PHRASES.items()]
    lines = F.filter(F.transform(F.split("text", "\n"), words_of), lambda line: F.size(line) > 0)
    known = F.array(*map(F.lit, vocabulary))

    def block(line: Column, number: Column) -> Column:
        after = F.flatten(F.slice("lines", number + 2, further))
        return F.struct(F.array_intersect(line, known).alias("line"), F.slice(after, 1, further).alias("after"))

    found = stored(found.select(
        F.monotonically_increasing_id().alias("row"), "id", F.size("words").alias("n_words"),
        F.concat(*starts).alias("phrases"),
        F.when(F.arrays_overlap("words", prefixes), lines).alias("lines")).select(
        "row", "id", "n_words", "phrases", F.filter(F.transform("lines", block), lambda b: (
            F.size(b["line"]) > 0) & (F.arrays_overlap(b["line"], prefixes) | F.arrays_overlap(
                b["after"], prefixes))).alias("blocks")), "licence-blocks")

    ranks = F.create_map(*[x for w, n in rank.items() for x in (F.lit(w), F.lit(n))])

    def ranked(words: Column) -> Column:
        return F.transform(words, lambda w: ranks[w])

    table = documents.sparkSession.createDataFrame(
        postings, "word int, place int, template int, label string, needed int, words array<int>, "
                  "further int, needs array<int>, without array<int>")
    # Words that no template has get no rank; they keep their places after the line.
    candidates = (found.select("row", F.explode("blocks").alias("block"))
                  .select("row", ranked(F.col("block.line")).alias("line"), ranked(F.col("block.after")).alias("after"))
                  .select("row", "line", "after", F.array_sort(F.array_compact(F.array_union("line", "after"))).alias("held"))
                  .select("row", "line", "after", "held", F.posexplode("held").alias("block_place", "word"))
                  .join(F.broadcast(table), "word")
                  .where((F.size("held") >= F.col("needed"))
                         & (F.least(F.size("words") - F.col("place"), F.size("held") - F.col("block_place"))
                            + F.least("place", "block_place") >= F.col("needed"))))
    within = F.array_union("line", F.slice("after", F.lit(1), F.col("further")))
    notices = (candidates.withColumn("common", F.size(F.array_intersect("words", within)))
               .where((F.col("common") >= F.col("needed")) & (F.size(F.array_intersect("without", within)) == 0)
                      & (F.size(F.array_except("needs", within)) == 0))
               .withColumn("score", F.col("common") / F.size("words"))
               .groupBy("row", "label").agg(F.max("score").alias("score"))
               .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("label", "score"))).alias("notices")))
    return found.join(notices, "row", "left").select(
        F.col("id").alias(id_column), "n_words", "phrases",
        F.coalesce("notices", F.array().cast("array<struct<label:string,score:double>>")).alias("notices"))
