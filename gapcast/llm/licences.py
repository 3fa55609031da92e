"""Detection of licence statements with a trained paragraph classifier.

Paragraphs are scored by a sparse logistic regression over the words and word
pairs of the templates.  It knows the common licence families and one class for
all other text, which it learns from every paragraph of the corpus; so is the
score that a licence needs.  A predicted family is confirmed by comparing the
paragraph with that family's template sentences.  A statement that reads like a licence but does not
name a known one is reported as unknown.  All steps run on Spark's own functions.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gapcast.llm.text import staged

# Sentences by which texts state each licence.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        "This project is released under the Apache 2.0 license.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "This software is licensed under the MIT license.",
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction.',
    ],
    "BSD": [
        "Licensed under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
        "Distributed under the terms of the GNU GPL v2.",
    ],
    "LGPL": [
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License.",
    ],
    "AGPL": [
        "Licensed under the GNU Affero General Public License, version 3.",
        "You can redistribute it and/or modify it under the terms of the GNU Affero General Public License.",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0.",
    ],
    "EPL-2.0": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0.",
        "Licensed under the Eclipse Public License, version 2.0.",
    ],
    "ISC": [
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
    ],
    "CC-BY-NC": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC-BY-SA": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
    ],
    "CC-BY": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "To the extent possible under law, the author has waived all copyright and related rights under CC0 1.0 Universal.",
    ],
    "proprietary": [
        "All rights reserved. No part of this publication may be reproduced without the prior written permission of the publisher.",
        "Copyright by the author. All rights reserved.",
        "All rights reserved.",
    ],
}

# What follows "SPDX-License-Identifier:" in source files, without version numbers.
SHORT_NAMES = {
    "Apache-2.0": "Apache", "MIT": "MIT", "BSD": "BSD", "GPL": "GPL", "LGPL": "LGPL", "AGPL": "AGPL", "MPL-2.0": "MPL",
    "EPL-2.0": "EPL", "ISC": "ISC", "CC-BY-NC": "CC-BY-NC", "CC-BY-SA": "CC-BY-SA", "CC-BY": "CC-BY", "public-domain": "CC0",
}

OTHER = "other"
UNKNOWN = "unknown"
# What all other text together weighs in training, where a part of a template weighs 1.
OTHER_WEIGHT = 2_000.0
FALSE_ALARMS = 0.001
LEAST_SIMILARITY = 0.5
# A statement drowns in a paragraph of many more words.  Half a window holds any template.
WINDOW_WORDS = 128
# A paragraph ends at a blank line or at a line end that also ends a sentence.
PARAGRAPH_END = r"\n\s*\n|(?<=[.!?。！？][\"')]?)[ \t\r]*\n"


def words_of(text: Column) -> Column:
    """Lower-case words and numbers of a paragraph."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def pairs_of(words: Column) -> Column:
    """Neighbouring words, joined by a space."""
    return F.zip_with(
        F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))),
        F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))),
        lambda a, b: F.concat_ws(" ", a, b),
    )


def with_terms(paragraphs: DataFrame) -> DataFrame:
    """Add ``words`` and ``pairs``, the inputs of the classifier, for column ``text``."""
    return paragraphs.withColumn("words", words_of(F.col("text"))).withColumn("pairs", pairs_of(F.col("words")))


def templates(spark: SparkSession) -> DataFrame:
    """``family, text``: one row per template sentence and short tag."""
    sentences = [(family, sentence) for family, known in TEMPLATES.items() for sentence in known]
    tags = [(family, f"SPDX-License-Identifier: {name}") for family, name in SHORT_NAMES.items()]
    return spark.createDataFrame(sentences + tags, "family string, text string")


def paragraphs_of(text: Column) -> Column:
    """The paragraphs of a text, in which lines wrapped within a sentence stay together."""
    return F.split(F.coalesce(text, F.lit("")), PARAGRAPH_END)


def windows_of(text: Column, size: int = WINDOW_WORDS) -> Column:
    """Parts of ``size`` words that cover a text, each half over the one before; a short text is one part."""
    words = F.regexp_extract_all(text, F.lit(r"[^\p{L}\p{N}]*[\p{L}\p{N}]+[^\p{L}\p{N}]*"), F.lit(0))
    step = size // 2

    def parts(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - step, F.lit(1)), F.lit(step))
        return F.transform(starts, lambda start: F.array_join(F.slice(words, start, size), ""))

    # As the element of an array, the words are found once and not for each part.
    long = F.flatten(F.transform(F.array(words), parts))
    return F.when(F.length(text) < 2 * size, F.array(text)).otherwise(long)


@dataclass
class LicenceModel:
    """A fitted classifier, its class names and the probability a licence needs."""

    pipeline: PipelineModel
    families: list[str]
    threshold: float

    def predict(self, terms: DataFrame) -> DataFrame:
        """Add the likeliest ``family`` and ``probability``, the chance of any licence, for ``known_words`` and ``known_pairs``."""
        chances = F.slice(vector_to_array("probability"), 2, len(self.families) - 1)
        likeliest = F.array_position("chances", F.array_max("chances")).cast("int")
        any_licence = 1 - vector_to_array("probability")[0]
        names = F.array(*[F.lit(f) for f in self.families[1:]])
        return (
            self.pipeline.transform(terms)
            .withColumn("chances", chances)
            .withColumns({"family": F.element_at(names, likeliest), "probability": any_licence})
            .drop("rawPrediction", "prediction", "chances", "word_counts", "pair_counts", "features")
        )


def learn_licences(docs: DataFrame, windows: DataFrame | None = None) -> LicenceModel:
    """Fit the classifier on the templates and on all ordinary text of ``docs``.

    Every part of every paragraph counts as other text, unless it shares most of its
    word pairs with templates.  Half of the documents are fitted; the other half sets
    the probability that at most one in a thousand of their parts reaches.  Parts with
    the same template words and pairs are one training row with their number as weight.

    ``windows`` are the ``template_windows`` of ``docs``, if they exist already.
    """
    spark = docs.sparkSession
    windows = template_windows(docs) if windows is None else windows
    families = [OTHER, *TEMPLATES]
    number = F.create_map(*[F.lit(x) for i, f in enumerate(families) for x in (f, float(i))])
    known = with_terms(templates(spark))
    shares = [1.0, 0.6, 0.35]
    parts = [
        known.select("family", F.slice("words", start, F.greatest(F.ceil(F.size("words") * share), F.lit(3)).cast("int")).alias("words"))
        for share in shares
        for start in (1, F.greatest(F.size("words") - F.ceil(F.size("words") * share) + 1, F.lit(1)).cast("int"))
    ]
    positive = parts[0]
    for part in parts[1:]:
        positive = positive.union(part)
    licences = positive.select(
        number[F.col("family")].alias("label"), F.lit(1.0).alias("weight"),
        F.array_distinct("words").alias("known_words"), F.array_distinct(pairs_of(F.col("words"))).alias("known_pairs"),
    )

    ordinary = staged(ordinary_text(windows), "ordinary_text")
    fitted = ordinary.agg(F.sum("fitted")).first()[0] or 1
    stages = [
        CountVectorizerModel.from_vocabulary(terms_in(known, "words"), inputCol="known_words", outputCol="word_counts"),
        CountVectorizerModel.from_vocabulary(terms_in(known, "pairs"), inputCol="known_pairs", outputCol="pair_counts"),
        VectorAssembler(inputCols=["word_counts", "pair_counts"], outputCol="features"),
        LogisticRegression(family="multinomial", weightCol="weight", regParam=1e-4, elasticNetParam=1.0, maxIter=60, standardization=False),
    ]
    nothing = spark.createDataFrame([(0.0, 1.0, [], [])], licences.schema)
    other = ordinary.where("fitted > 0").select(
        F.lit(0.0).alias("label"), (F.col("fitted") * (OTHER_WEIGHT / fitted)).alias("weight"), "known_words", "known_pairs"
    )
    pipeline = Pipeline(stages=stages).fit(licences.union(nothing).coalesce(1).union(other))
    # Rounded, so that the percentile has few values to count.
    chance = F.round(1 - vector_to_array("probability")[0], 4)
    reached = (
        pipeline.transform(ordinary.where("held_out > 0"))
        .agg(F.percentile(chance, 1 - FALSE_ALARMS, F.col("held_out")))
        .first()[0]
    )
    return LicenceModel(pipeline, families, max(0.3, min(reached or 0.0, 0.9)))


def ordinary_text(windows: DataFrame) -> DataFrame:
    """How many ordinary parts have the same template words and pairs: in the ``fitted`` half of the documents and ``held_out``."""
    is_fitted = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0
    return windows.where("is_ordinary").groupBy("known_words", "known_pairs").agg(
        F.count_if(is_fitted).alias("fitted"), F.count_if(~is_fitted).alias("held_out")
    )


def terms_in(known: DataFrame, column: str) -> list[str]:
    """The distinct words or pairs of the templates."""
    return sorted({r[0] for r in known.select(F.explode(column)).collect()})


def template_pairs(spark: SparkSession) -> tuple[DataFrame, list[list[str]]]:
    """The word pairs of all templates: as a list, and for each family with its own ones marked.

    ``weights`` gives each pair its say in naming a family: one over the number of
    families that use it, so ``under the`` counts for little and ``the mozilla`` in full.
    """
    known, users = [], defaultdict(set)
    for row in with_terms(templates(spark)).select("family", F.array_distinct("pairs").alias("pairs")).collect():
        known.append((row["family"], row["pairs"]))
        for pair in row["pairs"]:
            users[pair].add(row["family"])
    weights = {pair: 1 / len(families) for pair, families in users.items()}
    table = spark.createDataFrame(
        [(family, [(pairs, owner == family) for owner, pairs in known], weights) for family in TEMPLATES],
        "family string, templates array<struct<pairs: array<string>, is_own: boolean>>, weights map<string, double>",
    )
    return table, [pairs for _, pairs in known]


def template_windows(docs: DataFrame, least_similarity: float = LEAST_SIMILARITY) -> DataFrame:
    """What every part of every text has in common with the templates, stored for learning and finding.

    One row per window of a paragraph: ``doc_id, row, paragraph, known_words, known_pairs,
    is_ordinary, candidate``.  ``is_ordinary`` marks parts that share at most half of their
    word pairs with templates.  ``candidate`` holds the paragraph and the window's words
    where these may be as similar to a template as ``least_similarity``, else null.
    """
    # Template pairs by the length of their templates.
    by_length = defaultdict(set)
    for pairs in template_pairs(docs.sparkSession)[1]:
        by_length[len(pairs)].update(pairs)
    known_words = terms_in(with_terms(templates(docs.sparkSession)), "words")

    def known_among(terms: Column, known: Iterable[str]) -> Column:
        return F.filter(terms, lambda term: term.isin(sorted(known)))

    def terms_of(words: Column) -> Column:
        return F.struct(words.alias("words"), pairs_of(words).alias("pairs"))

    def with_known(terms: Column) -> Column:
        found = {"known_words": known_among(terms["words"], known_words), "known_pairs": known_among(terms["pairs"], set().union(*by_length.values()))}
        return F.struct(terms["words"].alias("words"), terms["pairs"].alias("pairs"),
                        *[F.sort_array(F.array_distinct(c)).alias(name) for name, c in found.items()])

    terms = F.transform(F.transform(F.transform(windows_of(F.col("whole")), words_of), terms_of), with_known)
    windows = (
        docs.select("doc_id", F.monotonically_increasing_id().alias("row"), "text")
        .select("doc_id", "row", F.posexplode(paragraphs_of(F.col("text"))).alias("paragraph", "whole"))
        .where(r"whole rlike '\\S'")
        .select("doc_id", "row", "paragraph", "whole", F.inline(terms))
    )
    # A text that shares too few pairs with the templates of every length is like none of
    # them, so the classifier is spared.
    possible = F.lit(False)
    for length, pairs in sorted(by_length.items()):
        shared = F.size(known_among(F.col("known_pairs"), pairs))
        possible = possible | (shared >= least_similarity * F.least(F.size(F.array_distinct("pairs")), F.lit(length)))
    return staged(
        windows.select(
            "doc_id", "row", "paragraph", "known_words", "known_pairs",
            (F.size("known_pairs") * 2 <= F.size("pairs")).alias("is_ordinary"),
            F.when((F.size("known_pairs") > 0) & possible, F.struct("whole", "words")).alias("candidate"),
        ),
        "template_windows",
    )


def find_licences(docs: DataFrame, model: LicenceModel, least_similarity: float = LEAST_SIMILARITY,
                  windows: DataFrame | None = None) -> DataFrame:
    """Licence statements in the texts of ``docs``.

    Returns ``doc_id, paragraph, family, probability, similarity, text``, one row per
    notice: neighbouring paragraphs that state the same licence are one, numbered like
    the first of them.  Paragraphs end at blank lines and at lines that end a sentence,
    and count from 0.

    ``similarity`` is the share of word pairs in common with the closest template of the
    family, counted on the shorter of the two.  The family is ``unknown`` where a text is
    like a template of any family, but only by pairs that many licences use.  Long paragraphs are judged in
    overlapping windows, and the numbers are those of the most similar one.

    Null and empty texts have no statements.  Repeated rows are scanned one by one.
    Other columns are not read.

    ``windows`` are the ``template_windows`` of ``docs`` for ``least_similarity``, if they
    exist already.
    """
    known, _ = template_pairs(docs.sparkSession)
    windows = template_windows(docs, least_similarity) if windows is None else windows
    possible = (
        windows.where("candidate is not null")
        .select("doc_id", "row", "paragraph", "known_words", "known_pairs", "candidate.*")
        .withColumn("pairs", pairs_of(F.col("words")))
    )

    def weight(pairs: Column) -> Column:
        return F.aggregate(pairs, F.lit(0.0), lambda total, pair: total + F.coalesce(F.try_element_at("weights", pair), F.lit(1.0)))

    def compared(template: Column) -> Column:
        common = F.array_intersect("pairs", template["pairs"])
        similarity = F.size(common) / F.least(F.size("pairs"), F.size(template["pairs"]))
        is_named = weight(common) >= least_similarity * F.least(weight(F.col("pairs")), weight(template["pairs"]))
        is_named = template["is_own"] & is_named & (similarity >= least_similarity)
        return F.struct(is_named.alias("is_named"), similarity.alias("similarity"))

    statements = (
        model.predict(possible).where(F.col("probability") >= model.threshold)
        .withColumn("pairs", F.array_distinct("pairs"))
        .join(F.broadcast(known), "family")
        .withColumn("closest", F.array_max(F.transform("templates", compared)))
        .where(F.col("closest.similarity") >= least_similarity)
        .withColumn("family", F.when(F.col("closest.is_named"), F.col("family")).otherwise(UNKNOWN))
        .groupBy("row", "paragraph", "family")
        .agg(F.max(F.struct("closest.similarity", "probability", "doc_id", "whole")).alias("best"))
    )
    # A window may cut the name off a statement that another window shows in full.
    has_name = F.max(F.col("family") != UNKNOWN).over(Window.partitionBy("row", "paragraph"))
    before = Window.partitionBy("row", "family").orderBy("paragraph")
    is_new = F.coalesce(F.col("paragraph") - F.lag("paragraph").over(before) > 1, F.lit(True))
    return (
        statements.withColumn("has_name", has_name)
        .where((F.col("family") != UNKNOWN) | ~F.col("has_name"))
        .withColumn("is_new", is_new)
        .withColumn("notice", F.sum(F.col("is_new").cast("int")).over(before))
        .groupBy("row", "family", "notice")
        .agg(
            F.min("paragraph").alias("paragraph"),
            F.max(F.struct("best.similarity", "best.probability", "best.doc_id")).alias("best"),
            F.sort_array(F.collect_list(F.struct("paragraph", "best.whole"))).alias("parts"),
        )
        .select("best.doc_id", "paragraph", "family", "best.probability", "best.similarity",
                F.array_join("parts.whole", "\n").alias("text"))
    )
