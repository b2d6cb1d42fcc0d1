"""Find licence phrases and notices by diagonal voting.

Templates and documents are cut into rolling word k-grams. Spark joins their
hashes; a match of document word ``d`` with template word ``t`` votes for the
diagonal ``d - t``. A phrase stands exactly where all its k-grams vote for one
diagonal. A notice may have words added or missing, which moves the diagonal a
little: neighbouring diagonals are merged, and the merged span counts if it
holds enough of the notice. The words that tell a notice from those of other
licences, such as its version, must stand there word for word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.llm import words as W
from flowlens.llm.workers import map_batches

#: Phrases that must stand word for word, with their labels.
PHRASES = [
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
]
#: Openings of standard licence notices, with their labels and the words that must not differ.
NOTICES = [
    ("licensed under the apache license version 2 0", "apache-2.0", "apache license version 2 0"),
    ("this work is licensed under the gnu general public license version 3", "gpl-3.0",
     "gnu general public license version 3"),
    ("this program is free software you can redistribute it and or modify it under the terms of "
     "the gnu general public license as published by the free software foundation", "gpl",
     "gnu general public license"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software "
     "and associated documentation files", "mit", ""),
    ("redistribution and use in source and binary forms with or without modification are "
     "permitted provided that the following conditions are met", "bsd", ""),
    ("this source code form is subject to the terms of the mozilla public license", "mpl",
     "mozilla public license"),
    ("licensed under cc by nc 4 0", "cc-by-nc-4.0", "cc by nc 4 0"),
    ("this work is licensed under a creative commons attribution 4 0 international license",
     "cc-by-4.0", "creative commons attribution 4 0"),
]
PHRASE_GRAM = 2
NOTICE_GRAM = 3
#: Diagonals up to this far apart belong to one occurrence of a notice.
DIAGONAL_GAP = 3
#: The share of a notice's k-grams that an occurrence must hold.
NOTICE_SHARE = 0.7


@dataclass(frozen=True)
class Template:
    text: str
    label: str
    gram: int
    exact: bool
    #: Part of the text, of ``gram`` words or more, that must stand word for word.
    deciding: str = ""


TEMPLATES = tuple([Template(text, label, PHRASE_GRAM, True) for text, label in PHRASES]
                  + [Template(text, label, NOTICE_GRAM, False, deciding)
                     for text, label, deciding in NOTICES])


def _word_table(texts: list[str]) -> Iterator[W.Words]:
    return W.slices(pa.array(texts, pa.large_string()), W.PUNCTUATION, fold_case=True)


def _gram_hashes(text: str, gram: int) -> list[int]:
    return [int(g) for words in _word_table([text]) for g in words.grams(gram)[1]]


def deciding_places(template: Template) -> list[int]:
    """The template words at which the k-grams of its deciding words start."""
    if not template.deciding:
        return []
    every, part = (_gram_hashes(t, template.gram) for t in (template.text, template.deciding))
    for i in range(len(every) - len(part) + 1):
        if part and every[i:i + len(part)] == part:
            return list(range(i, i + len(part)))
    raise ValueError(f"{template.deciding!r} is no part of {template.gram} words or more of "
                     f"{template.text!r}")


def template_table(like: DataFrame, templates: tuple[Template, ...]) -> DataFrame:
    """One row per template k-gram: its hash, template number and word position."""
    rows = []
    for number, template in enumerate(templates):
        for words in _word_table([template.text]):
            at, grams = words.grams(template.gram)
            rows += [(int(g), number, int(i), len(at), template.exact)
                     for i, g in zip(at, W.signed(grams))]
    return like.sparkSession.createDataFrame(
        rows, "t_gram bigint, template int, t_word int, t_grams int, exact boolean")


def document_grams(docs: DataFrame, sizes: list[int]) -> DataFrame:
    """The rolling k-gram hashes of all keyed documents, one row per document and k."""
    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in W.slices(W.text_column(batch), W.PUNCTUATION, fold_case=True):
                low, n = int(words.rows[0]), len(words.rows)
                for k in sizes:
                    at, found = words.grams(k)
                    offsets = np.searchsorted(at, words.first).astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(low, n), batch.column(1).slice(low, n),
                         pa.ListArray.from_arrays(offsets, pa.array(W.signed(found)))],
                        names=["id", "text_key", "grams"])

    return map_batches(docs, grams, "id bigint, text_key bigint, grams array<bigint>")


def document_words(docs: DataFrame) -> DataFrame:
    """The number of words of all keyed documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in W.slices(W.text_column(batch), W.PUNCTUATION, fold_case=True):
                low, n = int(words.rows[0]), len(words.rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, n), batch.column(1).slice(low, n),
                     pa.array(words.counts)], names=["id", "text_key", "n_words"])

    return map_batches(docs, count, "id bigint, text_key bigint, n_words bigint")


def license_places(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """Where templates stand in the keyed documents.

    One row per place: id, text_key, ``template`` (number), ``exact``,
    ``first_word`` and ``share`` (of the template's k-grams found there).
    """
    table = template_table(docs, templates)  # a row per template word, so it can be broadcast
    grams = document_grams(docs, sorted({t.gram for t in templates}))
    votes = grams.select("id", "text_key", F.posexplode("grams").alias("word", "gram")).join(
        F.broadcast(table), F.col("gram") == F.col("t_gram"))
    # Equal rows vote alike, so the set of template words is right for repeated rows too.
    diagonals = votes.groupBy(
        "id", "text_key", "template", "exact", "t_grams",
        (F.col("word") - F.col("t_word")).alias("diagonal")).agg(
        F.collect_set("t_word").alias("held"), F.min("word").alias("first_word"))
    exact = diagonals.where("exact AND size(held) = t_grams").select(
        "id", "text_key", "template", "exact", "first_word", F.lit(1.0).alias("share"))
    deciding = F.element_at(F.array(*[
        F.array(*map(F.lit, deciding_places(t))).cast("array<int>") for t in templates]),
        F.col("template") + 1)
    line = Window.partitionBy("id", "text_key", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(line) > DIAGONAL_GAP
    merged = diagonals.where("NOT exact").withColumn(
        "decided", F.size(F.array_except(deciding, "held")) == 0).withColumn(
        "new", F.when(apart, 1).otherwise(0)).withColumn("span", F.sum("new").over(line)).groupBy(
        "id", "text_key", "template", "exact", "t_grams", "span").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("held")))).alias("found"),
        F.max("decided").alias("decided"), F.min("first_word").alias("first_word"))
    share = F.col("found") / F.col("t_grams")
    return exact.unionByName(merged.where("decided").where(share >= NOTICE_SHARE).select(
        "id", "text_key", "template", "exact", "first_word", share.alias("share")))


def scan_licenses(docs: DataFrame, id_column: str = "doc_id",
                  templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """Licence labels of every document.

    Returns the id, ``n_words``, ``n_base`` (places of exact phrases),
    ``first_word`` and ``last_word`` (their smallest and largest start, null
    without any), ``base_labels`` (of phrases), ``labels`` (of notices too;
    both sorted and joined by commas) and ``score`` (the best share of a
    template found, 0 to 1). Null and empty texts have no words and labels.
    """
    rows = docs.select(F.col(id_column).cast("bigint").alias("id"),
                       F.xxhash64("text").alias("text_key"), "text")
    label = F.element_at(F.array(*[F.lit(t.label) for t in templates]), F.col("template") + 1)
    phrase = F.col("exact")
    found = license_places(rows, templates).withColumn("label", label).groupBy(
        F.col("id").alias("f_id"), F.col("text_key").alias("f_key")).agg(
        F.count_if(phrase).alias("n_base"),
        F.min(F.when(phrase, F.col("first_word"))).cast("bigint").alias("first_word"),
        F.max(F.when(phrase, F.col("first_word"))).cast("bigint").alias("last_word"),
        F.collect_set(F.when(phrase, F.col("label"))).alias("base"),
        F.collect_set("label").alias("all"), F.max("share").alias("score"))

    def listed(column: str) -> Column:
        return F.coalesce(F.array_join(F.sort_array(column), ","), F.lit(""))

    return document_words(rows).join(
        found, F.col("id").eqNullSafe(F.col("f_id")) & (F.col("text_key") == F.col("f_key")),
        "left").select(
        F.col("id").alias(id_column), "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"),
        "first_word", "last_word", listed("base").alias("base_labels"),
        listed("all").alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"))
