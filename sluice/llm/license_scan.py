"""License notices in texts.

Two ways find them. Fixed phrases are counted where their words stand in a row.
Whole notices and license texts are found by an exact set-similarity join, which
forgives changed words and line breaks: a block of text holds a notice if it has
``THRESHOLD`` of the notice's different words, and all of those that tell it from
other licenses.

The join compares few blocks with few notices. Words are ordered by how many
texts have them, rarest first, and a block can only reach the threshold if it has
one of the notice's first words in that order (prefix filter), enough different
words (length filter), and enough words of notices left from there on (positional
filter). Blocks are three times as long as the notices that they are compared
with, rounded up to a power of two, and overlap by half; so a copy with half as
many words added lies whole in one of them. Everything is DataFrame functions;
the notices are a parameter and are small next to any text.
"""

from __future__ import annotations

import math
import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.license_texts import BSD_2_CLAUSE, ISC, MIT
from sluice.sources.tables import read_table

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


class Notice(NamedTuple):
    """A license's wording; a text that lacks one of the ``telling`` words has another license."""

    label: str
    text: str
    telling: str = ""

    def words(self) -> list[str]:
        return re.findall(WORD, self.text.translate(str.maketrans(UPPER, LOWER)))


NOTICES = [
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Notice("mit", MIT),
    Notice("isc", ISC),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    Notice("bsd", BSD_2_CLAUSE),
    Notice("apache", "licensed under the apache license version 2 0", "apache"),
    Notice("gpl", "this work is licensed under the gnu general public license", "gnu general"),
    Notice("gpl", "licensed under the gnu general public license version 2 0", "gnu general"),
    Notice("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license", "gnu general"),
    Notice("mpl", "subject to the terms of the mozilla public license version 2 0", "mozilla"),
    Notice("cc-by", "licensed under cc by 4 0", "cc by"),
    Notice("cc-by", "licensed under a creative commons attribution 4 0 international license", "commons attribution"),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", "cc nc"),
    Notice("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license",
           "commons noncommercial"),
]
THRESHOLD = 0.8


def words_of(text: Column) -> Column:
    """The words of a text, A-Z lower-cased; none for null."""
    return F.coalesce(F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(WORD), F.lit(0)),
                      F.array().cast("array<string>"))


def _texts(words) -> Column:
    return F.array(*(F.lit(w) for w in words))


def phrase_places(words: Column, phrase: str) -> Column:
    """Where the words of ``phrase`` stand in a row, counted from 0."""
    first, *rest = phrase.split()
    last = F.size(words) - len(rest) - 1

    def stands(k: Column) -> Column:
        found = F.get(words, k) == first
        for n, word in enumerate(rest, 1):
            found = found & (F.get(words, k + n) == word)
        return found

    none = F.array().cast("array<int>")
    return F.when(F.array_contains(words, phrase.split()[-1]) & (last >= 0),
                  F.filter(F.sequence(F.lit(0), last), stands)).otherwise(none)


def block_words(notice: Notice) -> int:
    """How many words a block has to which ``notice`` is compared."""
    return 3 << (len(notice.words()) - 1).bit_length()


def find_notices(texts: DataFrame, notices: list[Notice] = NOTICES, threshold: float = THRESHOLD) -> DataFrame:
    """``id``, ``label`` and ``containment`` of each license whose notice a block holds.

    ``texts`` has ``id`` and ``words``. Where all that a block has of one license's
    notice also belongs to another's, only the notice that it has more of counts.
    Of several blocks the best one does.
    """
    vocabulary = sorted({w for n in notices for w in n.words()})
    seen = (texts.select(F.explode(F.array_intersect("words", _texts(vocabulary))).alias("word"))
            .groupBy("word").count().collect())  # a row for each word of the notices at most
    texts_with = dict.fromkeys(vocabulary, 0) | {r["word"]: r["count"] for r in seen}
    rank = {w: k for k, w in enumerate(sorted(vocabulary, key=lambda w: (texts_with[w], w)))}
    index, first_words = [], {}
    for number, notice in enumerate(notices):
        ordered, length = sorted(set(notice.words()), key=rank.get), block_words(notice)
        least = math.ceil(threshold * len(ordered) - 1e-9)
        prefix = ordered[: len(ordered) - least + 1]
        first_words.setdefault(length, set()).update(prefix)
        index += [(w, length, number, notice.label, ordered, notice.telling.split(), least, place) for place, w in enumerate(prefix)]
    prefixes = texts.sparkSession.createDataFrame(
        index, "word string, length int, notice int, label string, notice_words array<string>, telling array<string>, least int, place int")
    by_rank = _texts(sorted(vocabulary, key=rank.get))

    def blocks_of(length: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words")), F.lit(length // 2))
        blocks = F.transform(starts, lambda k: F.struct(F.lit(length).alias("length"), k.alias("start"),
                                                        F.slice("words", k, length).alias("block")))
        return F.when(F.arrays_overlap("words", _texts(sorted(first_words[length]))), blocks)

    all_blocks = F.flatten(F.array_compact(F.array(*map(blocks_of, sorted(first_words)))))
    blocks = (texts.where(F.arrays_overlap("words", _texts(sorted(set().union(*first_words.values())))))
              .select("id", F.inline(all_blocks))
              .select("id", "length", "start", F.size(F.array_distinct("block")).alias("size"),
                      F.array_intersect(by_rank, "block").alias("known")))  # in the order of by_rank
    pairs = (blocks.select("id", "length", "start", "size", "known", F.posexplode("known").alias("at", "word"))
             .join(F.broadcast(prefixes), ["word", "length"])
             .where("size >= least and size(notice_words) - place >= least and size(known) - at >= least"))
    # A pair of block and notice may meet in several words; what they share is the same for each.
    shared = F.array_intersect("known", "notice_words").alias("shared")
    found = (pairs.select("id", "length", "start", "label", "notice_words", "telling", "least", shared)
             .where((F.size("shared") >= F.col("least")) & (F.size(F.array_except("telling", "shared")) == 0))
             .groupBy("id", "length", "start")
             .agg(F.collect_set(F.struct("label", "shared", (F.size("shared") / F.size("notice_words")).alias("containment"))).alias("found")))

    def outdone(one: Column) -> Column:
        return F.exists("found", lambda other: (other["label"] != one["label"])
                        & (F.size(F.array_except(one["shared"], other["shared"])) == 0)
                        & ((F.size(other["shared"]) > F.size(one["shared"])) | (other["containment"] > one["containment"])))

    best = found.select("id", F.inline(F.filter("found", lambda one: ~outdone(one))))
    return best.groupBy("id", "label").agg(F.max("containment").alias("containment"))


def scan_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", phrases: dict[str, str] = PHRASES,
                  notices: list[Notice] = NOTICES) -> DataFrame:
    """Licenses of each row: ``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score``.

    ``n_base`` counts the places of the phrases, ``first_word`` and ``last_word``
    are the outermost ones (null without any), ``labels`` adds what the notices
    find, and ``score`` is the best containment, or 1 for a phrase. Null and empty
    texts have no words. Rows with one id share the notices found in any of them;
    an empty table gives an empty result.
    """
    texts = docs.select(F.col(f"`{doc_id}`").alias("id"), words_of(F.col(f"`{text}`")).alias("words"))
    found = (find_notices(texts, notices).groupBy("id")
             .agg(F.collect_list("label").alias("more"), F.max("containment").alias("containment")))
    places = {phrase: phrase_places(F.col("words"), phrase) for phrase in phrases}
    base = texts.select(
        "id", F.size("words").cast("long").alias("n_words"), F.flatten(F.array(*places.values())).alias("places"),
        F.array_compact(F.array(*(F.when(F.size(at) > 0, phrases[p]) for p, at in places.items()))).alias("base"))
    rows = base.withColumnRenamed("id", "doc_id").join(found, F.col("doc_id").eqNullSafe(F.col("id")), "left")
    both = F.array_union("base", F.coalesce("more", F.array().cast("array<string>")))
    return rows.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"), F.array_max("places").cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("base")), ",").alias("base_labels"),
        F.array_join(F.array_sort(both), ",").alias("labels"),
        F.when(F.size("base") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses of every document."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))
