"""Licence notices found through a positional index of rare words.

The index covers whole notice templates.  For each template it lists the rarest
words, rare meaning a high inverse document frequency over the whole corpus,
with their positions.  A file looks up the indexed words that it contains.  Where
two of them stand as far apart as in a template, the template may start at a
certain place, and there its key phrases must stand word by word: first the
licence's name, then whatever tells its version.  The words of the template
around the name give the score.  All expressions run inside Spark's JVM.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Notice(NamedTuple):
    """A licence label, the name that must stand in its notice, and the usual notice, in lower-case words.

    ``version`` lists phrases of which one must stand in the notice too; empty if the name says it all.
    """

    label: str
    phrase: str
    notice: str
    version: tuple[str, ...] = ()


#: The plain names of licences; every place where one stands counts as a mention.
NAMES = (
    Notice("mit", "mit license", "released under the mit license"),
    Notice("apache", "apache license", "licensed under the apache license"),
    Notice("gpl", "general public license", "licensed under the gnu general public license"),
)


def _gnu(label: str, name: str, number: str) -> tuple[Notice, Notice]:
    """The short and the standard notice of a version of a GNU licence; ``number`` in words, such as ``2 1``."""
    version = (f"version {number}", f"v{number}", f"v {number}")
    return (Notice(label, name, f"licensed under the {name} version {number}", version),
            Notice(label, name, "this program is free software you can redistribute it and or modify it under the terms of the "
                   f"{name} as published by the free software foundation either version {number} of the license "
                   "or at your option any later version", version))


#: Notices of particular licences and versions.
NOTICES = (
    Notice("apache-2.0", "apache license", "licensed under the apache license version 2 0 the license you may not use this "
           "file except in compliance with the license", ("version 2 0", "v2 0", "license 2 0")),
    *_gnu("gpl-2.0", "gnu general public license", "2"),
    *_gnu("gpl-3.0", "gnu general public license", "3"),
    *_gnu("agpl-3.0", "gnu affero general public license", "3"),
    *_gnu("lgpl-2.1", "gnu lesser general public license", "2 1"),
    *_gnu("lgpl-3.0", "gnu lesser general public license", "3"),
    Notice("lgpl", "lesser general public license", "licensed under the gnu lesser general public license"),
    Notice("mpl-1.1", "mozilla public license", "subject to the mozilla public license version 1 1", ("version 1 1", "v 1 1", "license 1 1")),
    Notice("mpl-2.0", "mozilla public license", "subject to the terms of the mozilla public license v 2 0",
           ("version 2 0", "v 2 0", "v2 0", "license 2 0")),
    Notice("mit-text", "permission is hereby granted free of charge", "permission is hereby granted free of charge to any person "
           "obtaining a copy of this software and associated documentation files"),
    Notice("bsd", "redistribution and use in source and binary forms", "redistribution and use in source and binary forms with or "
           "without modification are permitted provided that the following conditions are met"),
    Notice("isc", "permission to use copy modify and or distribute this software", "permission to use copy modify and or distribute "
           "this software for any purpose with or without fee is hereby granted"),
    Notice("cc-by", "creative commons attribution", "licensed under a creative commons attribution 4 0 international license",
           ("attribution 4 0", "attribution 3 0", "attribution international", "attribution license")),
    Notice("cc-by-sa", "creative commons attribution sharealike", "licensed under a creative commons attribution sharealike 4 0 "
           "international license"),
    Notice("cc-by-nc", "creative commons attribution noncommercial", "licensed under a creative commons attribution noncommercial 4 0 "
           "international license"),
    Notice("unlicense", "free and unencumbered software released into the public domain", "this is free and unencumbered software "
           "released into the public domain"),
)

#: Words that may be put in or left out between two indexed words that agree and the name.
SLACK = 2

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Words of ASCII letters, digits and any non-ASCII characters, in their original case."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _BETWEEN_WORDS), "")


def _lower(word: Column) -> Column:
    return F.translate(word, _UPPER, _LOWER)


def document_frequencies(docs: DataFrame, vocabulary: Sequence[str]) -> dict[str, int]:
    """In how many documents each word of the (small, fixed) vocabulary occurs."""
    found = F.array_distinct(F.transform(
        F.filter(words(F.col("text")), lambda w: F.lower(w).isin(*vocabulary)), _lower))
    counts = docs.select(F.explode(found).alias("word")).groupBy("word").count().collect()
    return {r["word"]: r["count"] for r in counts}


def _name_start(notice: Notice) -> int:
    around, phrase = notice.notice.split(), notice.phrase.split()
    return next(i for i in range(len(around)) if around[i:i + len(phrase)] == phrase)


def postings(notices: Sequence[Notice], frequency: dict[str, int], rare_words: int = 2) -> dict[str, list[tuple[int, int]]]:
    """The index: for each word, the notices that it is rare in, by number, and its positions there.

    The rarest words of the whole notice and those of its name are taken, so a
    name that stands word by word is always found, whatever is around it.
    """
    index: dict[str, list[tuple[int, int]]] = {}
    for number, n in enumerate(notices):
        places = [(frequency.get(w, 0), i, w) for i, w in enumerate(n.notice.split())]
        start = _name_start(n)
        named = places[start:start + len(n.phrase.split())]
        for _, i, w in sorted({*sorted(places)[:rare_words], *sorted(named)[:rare_words]}):
            index.setdefault(w, []).append((number, i))
    return index


def find_notices(docs: DataFrame, notices: Sequence[Notice] = NAMES + NOTICES, rare_words: int = 2) -> DataFrame:
    """Return (doc_id, n_words, matches) for each row of ``docs(doc_id, text)``.

    ``matches`` is an array of (label, place, coverage), one for every place
    (word number from 0) where a notice's name stands with its version; coverage
    is the share of the notice's words found at their places around it.  Null and
    empty texts have no words and no matches; repeated rows and null ids are
    kept; extra columns are ignored.
    """
    vocabulary = sorted({w for n in notices for w in n.notice.split()})
    index = postings(notices, document_frequencies(docs, vocabulary), max(rare_words, 2))
    listed = F.create_map(*[x for w, found in index.items() for x in (
        F.lit(w), F.array(*[F.struct(F.lit(n).alias("notice"), F.lit(i).alias("at")) for n, i in found]))])

    split = docs.select("doc_id", words(F.col("text")).alias("words"))
    hits = F.filter(F.transform("words", lambda w, i: F.when(F.lower(w).isin(*index), i)), lambda i: i.isNotNull())
    starts = F.flatten(F.transform(hits, lambda i: F.transform(
        F.coalesce(F.try_element_at(listed, _lower(F.get("words", i))), F.array().cast("array<struct<notice:int,at:int>>")),
        lambda p: F.struct(p["notice"].alias("notice"), (i - p["at"]).alias("start")))))
    split = split.withColumn("starts", F.sort_array(starts))
    # a start counts once, at the second of the indexed words that agree on it
    agreed = F.filter("starts", lambda s, i: (s == F.get("starts", i - 1)) & ~s.eqNullSafe(F.get("starts", i - 2)))
    split = split.withColumn("agreed", agreed)

    def at(place: Column) -> Column:
        return _lower(F.get("words", place))

    def stands(phrase: str, place: Column) -> Column:
        same = F.lit(True)
        for i, word in enumerate(phrase.split()):
            same = same & F.coalesce(at(place + i) == word, F.lit(False))
        return same

    found = []
    for number, notice in enumerate(notices):
        around, before = notice.notice.split(), _name_start(notice)
        near = F.flatten(F.transform(F.filter("agreed", lambda s: s["notice"] == number), lambda s: F.sequence(
            s["start"] + before - SLACK, s["start"] + before + SLACK)))
        places = F.filter(F.array_distinct(near), lambda p: stands(notice.phrase, p))
        if notice.version:
            def text_of_notice(p: Column) -> Column:
                reach = F.sequence(p - before - SLACK, p - before + len(around) + SLACK)
                return F.concat(F.lit(" "), F.array_join(F.transform(reach, at), " "), F.lit(" "))

            versions = "|".join(notice.version)
            places = F.filter(places, lambda p: text_of_notice(p).rlike(f" ({versions}) "))

        def match(p: Column) -> Column:
            same = sum((F.when(at(p + i - before) == w, 1).otherwise(0) for i, w in enumerate(around)), F.lit(0))
            return F.struct(F.lit(notice.label).alias("label"), p.cast("long").alias("place"),
                            (same / len(around)).alias("coverage"))

        found.append(F.transform(places, match))
    # of several notices of one licence at a place, the one that covers most
    split = split.withColumn("matches", F.sort_array(F.concat(*found)))

    def is_best(m: Column, i: Column) -> Column:
        following = F.get("matches", i + 1)
        return ~((m["label"] == following["label"]) & (m["place"] == following["place"])).eqNullSafe(F.lit(True))

    return split.select("doc_id", F.size("words").cast("long").alias("n_words"), F.filter("matches", is_best).alias("matches"))
