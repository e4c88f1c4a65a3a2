"""Licence notices in documents, by phrases and by an exact set-similarity join with known notices.

A notice is found in a text block that holds at least nine tenths of its
distinct words, in whatever order and however the lines are broken. The join
compares few blocks: words are put in order of how many documents hold them,
rarest first, and a block and a notice can only match if they share a word
among the first few of each (prefix filter), if the block holds enough words of
notices (length filter) and if enough words remain after the shared one
(positional filter). Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremor.llm.frames import free_name

#: Phrases that name a licence, with its label.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Wording of licence notices, with the label of each.
NOTICES = [
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    ("gpl-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
            "the Free Software Foundation"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
]
#: Share of a notice's words that a block must hold.
CONTAINMENT = 0.9

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def spaced_words(text: str) -> Column:
    """The words of a text column, A to Z in lower case, each with a space on either side; none give two spaces."""
    lower = F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower())
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(lower, _SEPARATORS, " ")), F.lit(" "))


def count_words(spaced: Column) -> Column:
    spaces = F.octet_length(spaced) - F.octet_length(F.replace(spaced, F.lit(" "), F.lit("")))
    return F.when(spaced == "  ", 0).otherwise(spaces - 1).cast("long")


def with_phrases(docs: DataFrame, words: str, phrases: dict[str, str]) -> DataFrame:
    """Add the places of the phrases in ``words``: their number, the first and last word they start at, and their labels."""
    starts = {p: f"(?<= )(?={re.escape(p)} )" for p in phrases}
    pieces = F.split(words, "(?<= )(?=(?:" + "|".join(map(re.escape, phrases)) + ") )")
    named = F.array_compact(F.array(*[F.when(F.contains(F.col(words), F.lit(f" {p} ")), F.lit(label)) for p, label in phrases.items()]))
    some = F.size("phrase_labels") > 0
    places = sum((F.size(F.split(words, start)) - 1 for start in starts.values()), F.lit(0))
    return docs.withColumn("phrase_labels", F.array_sort(F.array_distinct(named))).withColumns({
        "n_base": F.when(some, places).otherwise(0).cast("long"),
        "first_word": F.when(some, count_words(pieces[0])),
        "last_word": F.when(some, F.col("n_words") - count_words(F.concat(F.lit(" "), F.element_at(pieces, -1))))})


def rarest_first(docs: DataFrame, words: str, vocabulary: list[str]) -> list[str]:
    """The vocabulary (bounded: words of notices) by the number of documents that hold each word."""
    held = docs.select(F.explode(F.array_intersect(F.split(words, " "), F.lit(vocabulary))).alias("word"))
    count = {row["word"]: row["count"] for row in held.groupBy("word").count().collect()}
    return sorted(vocabulary, key=lambda word: (count.get(word, 0), word))


def notice_matches(docs: DataFrame, words: str, notices: list[tuple[str, str]], threshold: float) -> DataFrame:
    """The columns of ``docs`` but ``words``, once for each block and notice that match, with ``label`` and ``share``.

    Blocks are twice as long as the longest notice and overlap by half, so
    that any passage as long as a notice lies whole in one of them.
    """
    texts = [(label, re.sub(_SEPARATORS, " ", text.lower()).split()) for label, text in notices]
    order = rarest_first(docs, words, sorted({word for _, text in texts for word in text}))
    rows = []
    for label, text in texts:
        known = sorted(set(text), key=order.index)
        needed = math.ceil(threshold * len(known) - 1e-9)
        rows += [(word, i, label, known, needed) for i, word in enumerate(known[:len(known) - needed + 1])]
    prefixes = docs.sparkSession.createDataFrame(rows, "word string, place int, label string, notice array<string>, needed int")
    least, half = min(row[4] for row in rows), max(len(text) for _, text in texts)

    array, kept = F.split(F.trim(words), " "), [c for c in docs.columns if c != words]
    able = docs.withColumn(words, array).filter(F.arrays_overlap(words, F.lit(sorted({row[0] for row in rows}))))
    starts = F.sequence(F.lit(0), F.greatest((F.size(words) - 1 - half) / half, F.lit(0)).cast("int"))
    blocks = able.select(*kept, words, F.explode(starts).alias("block")).select(
        *kept, F.array_intersect(F.lit(order), F.slice(words, F.col("block") * half + 1, F.lit(2 * half))).alias("held"))
    probes = blocks.filter(F.size("held") >= least).select(
        *kept, "held", F.posexplode(F.slice("held", F.lit(1), F.size("held") - least + 1)).alias("at", "word"))
    shared = F.size(F.array_intersect("held", "notice"))
    left = F.least(F.size("held") - F.col("at"), F.size("notice") - F.col("place"))
    return (probes.join(F.broadcast(prefixes), "word")
            .filter((F.size("held") >= F.col("needed")) & (F.least("at", "place") + left >= F.col("needed")))
            .filter(shared >= F.col("needed")).select(*kept, "label", (shared / F.size("notice")).alias("share")))


def find_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: list[tuple[str, str]] = NOTICES,
                  threshold: float = CONTAINMENT) -> DataFrame:
    """One row for each row of ``docs`` (columns ``doc_id``, ``text``) with the licences its text names or quotes.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places where the words of a
    phrase follow each other), ``first_word`` and ``last_word`` (the first and
    last word, from 0, that such a place starts at; null without one),
    ``base_labels`` (of the phrases), ``labels`` (of notices too; both distinct,
    in order, joined by commas) and ``score``: 1 where a phrase stands, else the
    largest share of a notice found, 0 if none. Words are runs of letters and
    digits, A to Z in lower case. Null and empty texts have none.
    """
    words, key = free_name(docs, "words"), F.struct(F.coalesce("doc_id", F.lit(0)).alias("doc"), F.xxhash64("text").alias("text"))
    spaced = docs.select("doc_id", key.alias("key"), spaced_words("text").alias(words))
    matches = notice_matches(spaced.select("key", words), words, notices, threshold).groupBy("key").agg(
        F.collect_set("label").alias("more"), F.max("share").alias("share"))
    named = with_phrases(spaced.withColumn("n_words", count_words(F.col(words))), words, phrases).drop(words)
    labels = F.array_sort(F.array_distinct(F.concat("phrase_labels", F.coalesce("more", F.array().cast("array<string>")))))
    return named.join(matches, "key", "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))
