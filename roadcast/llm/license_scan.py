"""Licence scan: a trained paragraph classifier, confirmed by comparison with the licences' notices.

Paragraphs are lines, and blocks of lines, over which notices are often wrapped.
A logistic regression over hashed word n-grams names the licence family or an
unknown class; its threshold is set on the lines of the whole corpus. What it finds counts only if most of a notice's words, in order of
pairs, stand in the paragraph.
"""

from __future__ import annotations

import math
import re

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from roadcast.llm.text import bind, fold_case, read_table, words
from roadcast.sources.workspace import written

# Notices by which authors put a work under a licence, in the licences' own wording.
NOTICES = {
    "mit": ["Released under the MIT License.", "Licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files"],
    "apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License."],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation"],
    "lgpl": ["Licensed under the GNU Lesser General Public License, version 3."],
    "agpl": ["Licensed under the GNU Affero General Public License, version 3."],
    "bsd": ["Licensed under the BSD 3-Clause License.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"],
    "mpl-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "isc": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted"],
    "cc-by": ["This work is licensed under a Creative Commons Attribution 4.0 International License.",
              "Licensed under CC BY 4.0."],
    "cc-by-sa": ["This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
                 "Licensed under CC BY-SA 4.0."],
    "cc-by-nc": ["This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
                 "Licensed under CC BY-NC 4.0."],
    "public-domain": ["This work has been dedicated to the public domain under CC0 1.0 Universal.",
                      "This is free and unencumbered software released into the public domain."],
    "proprietary": ["Copyright. All rights reserved.", "All rights reserved. Unauthorized copying is prohibited."],
}
# Lines that use the same words without putting anything under a licence.
OTHER = ["The driver showed his license and was released.", "Under the license of the poet, all is permitted.",
         "The general public was free to use the source of the river.", "A version of this work was in the public library.",
         "All rights and duties are reserved for members of the club.", "Permission to enter the university was granted.",
         "The Apache people and the creative commons of the village", "Software version 3 was released under pressure."]
UNKNOWN = "unknown"
FEATURES = 1 << 13
SAMPLE_DOCUMENTS = 400  # documents whose lines stand for the unknown class in training
LEAST_PROBABILITY = 0.5
FALSE_SHARE = 0.001
LEAST_OVERLAP = 0.6
LICENSING = "licen[sc]e|copyright|public domain|rights reserved|permi"


def _terms(text: Column) -> Column:
    """Lower-case words without punctuation at their ends, and their pairs."""
    plain = F.transform(words(fold_case(text)), lambda w: F.regexp_replace(w, r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", ""))
    return bind(plain, lambda w: F.concat(w, _pairs(w)))


def _pairs(w: Column) -> Column:
    return F.zip_with(F.slice(w, 1, F.greatest(F.size(w) - 1, F.lit(0))), F.slice(w, 2, F.greatest(F.size(w), F.lit(1))),
                      lambda a, b: F.concat(a, F.lit(" "), b))


def paragraphs(docs: DataFrame) -> DataFrame:
    """doc_id, the line's number from 0 and its text, for lines with a word."""
    return docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "paragraph")).where(
        F.col("paragraph").rlike(r"[^ \x09-\x0D]"))


def _telling_words() -> str:
    """A pattern of words; a text without any of them lacks too much of every notice."""
    chosen = set()
    for text in (text for texts in NOTICES.values() for text in texts):
        plain = [re.sub(r"^[\W_]+|[\W_]+$", "", word) for word in text.lower().split()]
        terms = {(word,) for word in plain} | set(zip(plain, plain[1:]))
        left = terms
        for word in sorted(set(plain), key=lambda w: (-len(w), w)):
            if len(left) < LEAST_OVERLAP * len(terms):
                break
            chosen.add(word)
            left = {term for term in left if word not in term}
    return "(?i)" + "|".join(map(re.escape, sorted(chosen)))


def blocks(docs: DataFrame) -> DataFrame:
    """doc_id, the first line's number and the text of blocks of several lines that may hold a notice.

    A line without letters and digits ends a block. Signs at the start of a
    line, such as comment marks, are left out.
    """
    # Each line gets its number in front, so that a block still knows where it began.
    numbered = F.array_join(F.transform(F.split("text", "\n"), lambda line, i: F.when(
        line.rlike(r"[\p{L}\p{N}]"), F.concat(i.cast("string"), F.lit(":"), line)).otherwise("")), "\n")
    telling = _telling_words()
    return (docs.where(F.col("text").rlike(telling))
            .select("doc_id", F.explode(F.split(numbered, r"\n{2,}")).alias("block"))
            .withColumn("block", F.btrim("block", F.lit("\n")))
            .where(F.contains("block", F.lit("\n")) & F.col("block").rlike(telling))
            .select("doc_id", F.regexp_extract("block", r"^(\d+):", 1).cast("int").alias("line"),
                    F.regexp_replace("block", r"(?m)^\d+:[^\p{L}\p{N}\n]*", "").alias("paragraph")))


def _notices(spark) -> DataFrame:
    rows = [(family, text) for family, texts in NOTICES.items() for text in texts]
    return spark.createDataFrame(rows, "family string, notice string")


def train(docs: DataFrame) -> tuple[PipelineModel, list[str], DataFrame]:
    """The classifier, its class names and the lines of the documents that it learned from.

    Learns the notices, also cut short or among other words, against lines of a
    bounded sample of the documents.
    """
    spark = docs.sparkSession
    families = [UNKNOWN, *NOTICES]
    lines = written(paragraphs(docs.select("doc_id", "text").limit(SAMPLE_DOCUMENTS)), "licence-sample")
    plain = lines.where(~F.lower("paragraph").rlike(LICENSING))
    notices = [(families.index(family), text) for family, texts in NOTICES.items() for text in texts]
    cut = [(k, " ".join(text.split()[a:b])) for k, text in notices for a, b in ((0, None), (0, 12), (2, None), (0, -2))]
    around = [(k, f"{before} {text} {after}") for k, text in notices for before, after in
              (("Copyright 2021 the authors.", ""), ("Notice:", "See the file for details."))]
    known = spark.createDataFrame([(float(k), t) for k, t in [*cut, *around, *((0, t) for t in OTHER)] if len(t.split()) > 2],
                                  "label double, paragraph string")
    learned = plain.where(F.pmod(F.xxhash64("paragraph"), F.lit(2)) == 0)
    train_rows = known.unionByName(learned.select(F.lit(0.0).alias("label"), "paragraph"))
    features = HashingTF(inputCol="terms", outputCol="features", numFeatures=FEATURES, binary=True)
    rows = features.transform(train_rows.withColumn("terms", _terms(F.col("paragraph")))).coalesce(2).persist()
    model = PipelineModel([features, LogisticRegression(
        family="multinomial", regParam=1e-4, maxIter=40, probabilityCol="probabilities").fit(rows)])
    rows.unpersist()
    return model, families, learned.select("paragraph").distinct()


def _classified(rows: DataFrame, model: PipelineModel, notice_terms: Column) -> DataFrame:
    """Rows with terms and probabilities. Of a block only the notices' terms count, or a long one would hide its notice."""
    terms = _terms(F.col("paragraph"))
    scored = model.transform(rows.withColumn("terms", F.when(F.col("block"), F.array_intersect(terms, notice_terms))
                                             .otherwise(terms)))
    return scored.withColumn("probabilities", vector_to_array("probabilities"))


def _candidates(docs: DataFrame) -> DataFrame:
    """Lines and blocks that the classifier takes for a licence: the threshold lets one in a thousand other lines pass.

    The threshold is set on the lines of all documents but those learned from.
    """
    model, families, learned = train(docs)
    names = F.array(*[F.lit(name) for name in families])
    known = F.slice("probabilities", 2, len(families))
    learned = learned.select(F.xxhash64("paragraph").alias("hash"), F.lit(True).alias("learned")).distinct()
    lines = (paragraphs(docs).withColumn("hash", F.xxhash64("paragraph")).join(F.broadcast(learned), "hash", "left")
             .select("doc_id", "line", "paragraph", (F.col("learned").isNull() & ~F.lower("paragraph").rlike(LICENSING))
                     .alias("other")))
    counted = Observation()
    rows = lines.observe(counted, F.count_if("other").alias("n")).withColumn("block", F.lit(False)).unionByName(
        blocks(docs).select("*", F.lit(False).alias("other"), F.lit(True).alias("block")))
    notices = _notices(docs.sparkSession).select(F.explode(_terms(F.col("notice"))).alias("term")).distinct()
    known_terms = F.array(*[F.lit(row.term) for row in notices.sort("term").collect()])
    likely = written(_classified(rows, model, known_terms).withColumn("probability", 1 - F.col("probabilities")[0])
                     .where(F.col("probability") >= LEAST_PROBABILITY)
                     .select("doc_id", "line", "paragraph", "block", "other", "terms", "probability",
                             names[F.array_position(known, F.array_max(known)).cast("int")].alias("family")),
                     "licence-candidates")
    passing = likely.where("other").count()
    below = passing - math.floor(FALSE_SHARE * (counted.get["n"] or 0))  # so many of them must stay under the threshold
    if below <= 0:
        return likely
    least = likely.where("other").agg(F.percentile_approx("probability", below / passing, 10000)).first()[0]
    return likely.where(F.col("probability") >= least)


def license_paragraphs(docs: DataFrame) -> DataFrame:
    """A row per paragraph that licenses something: doc_id, line, family, probability, overlap and the paragraph.

    ``overlap`` is the share of a notice's word pairs that the paragraph has,
    for the best notice of the family. A notice wrapped over several lines is
    reported once, at the first line of its block. Texts that are null, empty or without
    licence have no row; repeated rows are reported as often as they occur.
    """
    notices = _notices(docs.sparkSession).select(F.col("family").alias("of"), F.array_distinct(_terms(F.col("notice")))
                                                 .alias("wanted"))
    families = notices.groupBy("of").agg(F.collect_list("wanted").alias("notices")).agg(
        F.collect_list(F.struct("of", "notices")).alias("families"))
    overlap = lambda notices, terms: F.array_max(F.transform(notices, lambda n: F.size(F.array_intersect(n, terms)) / F.size(n)))
    # A block may hold more than its notice, so its family is the one whose notice it has most of.
    possible = F.filter("families", lambda f: F.col("block") | (f["of"] == F.col("family")))
    best = F.array_max(F.transform(possible, lambda f: F.struct(
        overlap(f["notices"], F.col("terms")).alias("overlap"), f["of"].alias("of"), f["notices"].alias("notices"))))
    in_one_line = F.exists(F.split("paragraph", "\n"), lambda line: overlap(F.col("best.notices"), _terms(line)) >= LEAST_OVERLAP)
    return (_candidates(docs).crossJoin(F.broadcast(families)).withColumn("best", best)
            .where((F.col("best.overlap") >= LEAST_OVERLAP) & ~(F.col("block") & in_one_line))
            .select("doc_id", "line", F.col("best.of").alias("family"), "probability", "best.overlap", "paragraph"))


def document_licenses(spark, data_dir: str) -> DataFrame:
    """Licence paragraphs of all documents."""
    return license_paragraphs(read_table(spark, data_dir, "documents"))
