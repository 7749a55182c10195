"""Licence notices in documents: fixed phrases, and templates found by diagonal voting."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .words import hashed, hashes, runs, shingles, slices, split

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Wordings of common notices, by label. The words in brackets decide the licence: a text must have them as they stand.
TEMPLATES = [
    ("mit", "Released [under the MIT License]"),
    ("mit", "[Permission is hereby granted, free of charge, to any person obtaining a copy] of this software and "
            "associated documentation files (the Software), [to deal in the Software without restriction]"),
    ("apache-2", "Licensed under the [Apache License, Version 2.0]"),
    ("apache-2", "you may not use this file except in compliance with the License. "
                 "You may obtain a copy of the License at http://www.[apache.org/licenses/LICENSE-2.0]"),
    ("bsd", "[Redistribution and use in source and binary forms], with or without modification, [are permitted "
            "provided that the following conditions are met]"),
    ("gpl-3", "licensed under the [GNU General Public License, version 3]"),
    ("gpl-3", "it under the terms of the [GNU General Public License] as published by the Free Software Foundation, "
              "[either version 3 of the License], or (at your option) any later version"),
    ("mpl-2", "This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]"),
    ("cc-by", "licensed under a [Creative Commons Attribution 4.0] International License"),
    ("cc-by-nc", "Licensed under [CC BY-NC 4.0]"),
    ("cc-by-nc", "licensed under a [Creative Commons Attribution-NonCommercial 4.0] International License"),
    ("all-rights-reserved", "[All rights reserved]"),
    ("gpl-2", "licensed under the [GNU General Public License, version 2]"),
    ("gpl-2", "it under the terms of the [GNU General Public License] as published by the Free Software Foundation, "
              "[either version 2 of the License], or (at your option) any later version"),
    ("lgpl-2.1", "licensed under the [GNU Lesser General Public License, version 2.1]"),
    ("lgpl-2.1", "it under the terms of the [GNU Lesser General Public License] as published by the Free Software "
                 "Foundation, [either version 2.1 of the License], or (at your option) any later version"),
    ("lgpl-3", "licensed under the [GNU Lesser General Public License, version 3]"),
    ("lgpl-3", "it under the terms of the [GNU Lesser General Public License] as published by the Free Software "
               "Foundation, [either version 3 of the License], or (at your option) any later version"),
    ("agpl-3", "licensed under the [GNU Affero General Public License, version 3]"),
    ("agpl-3", "it under the terms of the [GNU Affero General Public License] as published by the Free Software "
               "Foundation, [either version 3 of the License], or (at your option) any later version"),
    ("isc", "Permission to use, copy, modify, and/or [distribute this software for any purpose with or without fee is "
            "hereby granted], provided that the above copyright notice and this permission notice appear in all copies"),
    ("cc0", "dedicated to the public domain under [CC0 1.0 Universal]"),
    ("cc0", "To the extent possible under law, the author has [waived all copyright and related or neighboring rights to]"),
    ("cc-by", "Licensed under [CC BY 4.0]"),
    ("cc-by-sa", "Licensed under [CC BY-SA 4.0]"),
    ("cc-by-sa", "licensed under a [Creative Commons Attribution-ShareAlike 4.0] International License"),
    ("cc-by-nd", "Licensed under [CC BY-ND 4.0]"),
    ("cc-by-nd", "licensed under a [Creative Commons Attribution-NoDerivatives 4.0] International License"),
    ("cc-by-nc-sa", "licensed under a [Creative Commons Attribution-NonCommercial-ShareAlike 4.0] International License"),
    ("cc-by-nc-nd", "licensed under a [Creative Commons Attribution-NonCommercial-NoDerivatives 4.0] International License"),
]

#: Words per gram, inserted or lost words that a match survives at one place, and the share of grams that a match needs.
GRAM, SHIFT, SHARE = 3, 3, 0.7


def deciding_places(text: str) -> list[list[int]]:
    """Places of the grams inside each bracket of a template; a bracket has ``GRAM`` words at least."""
    out, place = [], 0
    for n, part in enumerate(re.split(r"[\[\]]", text)):
        words = len(hashed(part))
        if n % 2:
            out.append(list(range(place, place + words - GRAM + 1)))
        place += words
    return out


def template_grams(spark: SparkSession, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """``gram, template, place, label, grams, deciding``: each template's rolling word-gram hashes."""
    rows = []
    for n, (label, text) in enumerate(templates):
        grams, deciding = runs(hashed(text), GRAM).view(np.int64).tolist(), deciding_places(text)
        rows += [(gram, n, place, label, len(grams), deciding) for place, gram in enumerate(grams)]
    return spark.createDataFrame(rows, "gram long, template int, place int, label string, grams int, deciding array<array<int>>")


def phrase_places(docs: DataFrame, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """Per row of ``docs`` (``doc_id, key, text``): words, and places where a phrase's words stand in a row."""
    wanted = [(len(h := hashed(p)), runs(h, len(h))[0], label) for p, label in phrases.items()]

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split(batch.column("text"))
            known, first, rows = hashes(words), words.first, batch.num_rows
            n, low, high = np.zeros(rows, np.int64), np.full(rows, 2**62), np.full(rows, -1)
            labels: list[set] = [set() for _ in range(rows)]
            for length, target, label in wanted:
                grams, at = shingles(words, length, known)
                at = at[grams == target]
                row = np.searchsorted(first, at, "right") - 1
                np.add.at(n, row, 1)
                np.minimum.at(low, row, at - first[row])
                np.maximum.at(high, row, at - first[row])
                for r in row:
                    labels[r].add(label)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("key"), pa.array(words.per_row), pa.array(n),
                 pa.array(low, mask=n == 0), pa.array(high, mask=n == 0), pa.array(map(sorted, labels), pa.list_(pa.string()))],
                ["doc_id", "key", "n_words", "n_base", "first_word", "last_word", "base"])

    return docs.mapInArrow(scan, "doc_id long, key long, n_words long, n_base long, first_word long, last_word long, "
                                 "base array<string>")


def rolling_grams(docs: DataFrame) -> DataFrame:
    """Every word gram of every text: ``doc_id, key, word`` (place of its first word) and ``gram``."""
    def roll(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=1 << 20):
            words = split(batch.column("text"))
            grams, at = shingles(words, GRAM)
            row = np.repeat(np.arange(batch.num_rows), np.maximum(words.per_row - GRAM + 1, 0))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), batch.column("key").take(pa.array(row)),
                 pa.array(at - words.first[row]), pa.array(grams.view(np.int64))], ["doc_id", "key", "word", "gram"])

    return docs.mapInArrow(roll, "doc_id long, key long, word long, gram long")


def template_spans(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Verified template matches: ``doc_id, key, label, first, last`` (word places) and ``share`` of the template.

    All rolling grams meet the template's by a join; a match votes for the
    diagonal (place in the text less place in the template). Diagonals up to
    ``SHIFT`` apart make one span (less for very short templates, whose next
    copy may begin there), which holds if it covers ``SHARE`` of the
    template's grams, is no longer than the template with some words more, and
    has the deciding words one by one: all grams of a bracket lie on one
    diagonal, so no word there is missing, changed or added.
    """
    templates = F.broadcast(template_grams(spark))  # a few hundred rows, from a constant
    votes = rolling_grams(docs).join(templates, "gram").withColumn("diagonal", F.col("word") - F.col("place"))
    lines = votes.groupBy("doc_id", "key", "template", "label", "grams", "diagonal").agg(
        F.min("word").alias("first"), F.max("word").alias("last"), F.collect_set("place").alias("places"),
        F.first("deciding").alias("deciding"))
    lines = lines.withColumn("decided", F.filter("deciding", lambda part: F.size(F.array_except(part, "places")) == 0))
    text = Window.partitionBy("doc_id", "key", "template").orderBy("diagonal")
    begins = (F.col("diagonal") - F.lag("diagonal", 1, -2**40).over(text) > F.least(F.lit(SHIFT), "grams")).cast("int")
    spans = (lines.withColumn("begins", begins).withColumn("span", F.sum("begins").over(text))
             .groupBy("doc_id", "key", "template", "label", "grams", "span")
             .agg(F.min("first").alias("first"), (F.max("last") + GRAM - 1).alias("last"),
                  F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("n"),
                  F.size(F.array_distinct(F.flatten(F.collect_list("decided")))).alias("decided"),
                  F.size(F.first("deciding")).alias("deciding")))
    return (spans.withColumn("share", F.col("n") / F.col("grams"))
            .filter((F.col("share") >= SHARE) & (F.col("decided") == F.col("deciding")))
            .filter((F.col("last") - F.col("first")) < F.col("grams") * 1.5 + GRAM + SHIFT)
            .select("doc_id", "key", "label", "first", "last", "share"))


def find_licenses(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Licence labels of every text, case ignored.

    Returns per row ``doc_id, n_words, n_base`` (places of the fixed phrases),
    ``first_word, last_word`` (of these places, null without any),
    ``base_labels`` (by phrases), ``labels`` (by phrases or templates) and
    ``score``: 1 for a phrase, else the best share of a template, else 0. A
    null text counts as empty and has no labels; repeated rows get equal results.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("key", F.xxhash64("text"))
    found = (template_spans(spark, docs).groupBy(F.col("doc_id").alias("id"), F.col("key").alias("text_key"))
             .agg(F.collect_set("label").alias("more"), F.max("share").alias("share")))
    rows = phrase_places(docs).join(found, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("key") == F.col("text_key")), "left")
    labels = F.array_sort(F.array_union("base", F.coalesce("more", F.array().cast("array<string>"))))
    return rows.select("doc_id", "n_words", "n_base", "first_word", "last_word",
                       F.array_join("base", ",").alias("base_labels"), F.array_join(labels, ",").alias("labels"),
                       F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))
