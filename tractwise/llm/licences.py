"""Find licence notices in texts and name their family.

Paragraphs are classified by a logistic regression over hashed word n-grams, trained on notice
templates and on ordinary paragraphs as the unknown class.  The least probability that counts is
calibrated on paragraphs kept out of the fit.  A prediction stands only if the paragraph also
holds most words of a template of that family.

Notices are looked for in single lines and, as headers of files are often wrapped, in sentences
joined from several lines without their comment signs.  Of a joined sentence, the run of words that
is most like a template is classified.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Short notices by licence family.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."],
    "MIT": ["Released under the MIT License.", "This project is licensed under the terms of the MIT license.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"],
    "LGPL": ["This library is licensed under the GNU Lesser General Public License.",
             "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"],
    "BSD": ["Distributed under the BSD license.", "Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC-BY": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA": ["Licensed under CC BY-SA 4.0.", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC": ["Licensed under CC BY-NC 4.0.", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
}
UNKNOWN = "unknown"
#: Paragraphs of the corpus that teach the unknown class (those with the smallest hashes).
UNKNOWN_ROWS = 400
#: Share of a template's words that a paragraph must hold.
TEMPLATE_SHARE = 0.8
#: Every notice has one of these words; other paragraphs cannot resemble a template.
_CUE = r"(?i)licen[sc]|permission|redistribut|public license|\bCC[ -]BY"
_PARAGRAPH = r"\n|(?<=[.!?]) +(?=\p{Lu})"
#: Sentences may go over lines, but not over blank ones.
_SENTENCE = r"\n\s*\n|(?<=[.!?])\s+(?=\p{Lu})"
#: Comment signs at the start and end of lines.
_COMMENT = r"(?m)^[ \t]*+(?:(?://|/\*|\*/|<!--|-->|--|[*#;%>!])++[ \t]*+)*+|[ \t]*+(?:\*++/?|#++|-->)?[ \t\r]*+$"


def _words(text) -> F.Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _features() -> list:
    ngrams = NGram(n=2, inputCol="words", outputCol="pairs")
    return [ngrams, HashingTF(numFeatures=4096, binary=True, inputCol="words", outputCol="f1"),
            HashingTF(numFeatures=4096, binary=True, inputCol="pairs", outputCol="f2"),
            VectorAssembler(inputCols=["f1", "f2"], outputCol="features")]


def fit(paragraphs: DataFrame):
    """The fitted pipeline, its families in label order and the least probability that counts.

    ``paragraphs`` (column ``paragraph``) gives the unknown class."""
    spark = paragraphs.sparkSession
    own = [(family, text) for family, texts in TEMPLATES.items() for text in texts]
    notices = spark.createDataFrame(own, "family string, paragraph string")
    # each notice also within other words, as it may stand in running text
    plain = (paragraphs.filter(~F.col("paragraph").rlike(_CUE)).orderBy(F.xxhash64("paragraph"), "paragraph").limit(UNKNOWN_ROWS)
             .select(F.lit(UNKNOWN).alias("family"), "paragraph"))
    talk = spark.createDataFrame([(UNKNOWN, t) for t in (
        "You need a driving license to rent a car.", "The license fee is due every month.", "Ask for permission before you enter.",
        "A fishing licence is valid for one year.", "Public licensing of taxis was reformed.", "Permission to land was granted.")],
        "family string, paragraph string")
    rows = notices.union(notices.withColumn("paragraph", F.concat(F.lit("Copyright 2020 the authors. "), "paragraph"))).union(talk).union(plain)
    rows = rows.withColumn("words", _words(F.col("paragraph"))).withColumn(
        "kept_out", (F.col("family") == UNKNOWN) & (F.pmod(F.xxhash64("paragraph"), F.lit(4)) == 0))
    model = Pipeline(stages=[*_features(), StringIndexer(inputCol="family", outputCol="label", stringOrderType="alphabetAsc"),
                             LogisticRegression(regParam=0.002, maxIter=40)]).fit(rows.filter("not kept_out"))
    families = model.stages[-2].labels
    chance = vector_to_array("probability")
    other = F.array_max(F.filter(F.transform(chance, lambda p, i: F.when(i != families.index(UNKNOWN), p)), lambda p: p.isNotNull()))
    scored = _scored(model, rows.filter("kept_out")).agg(F.max(other)).first()[0]
    return model, families, max(0.5, min(0.9, scored or 0.5))


def _scored(model, rows: DataFrame) -> DataFrame:
    for stage in (*model.stages[:-2], model.stages[-1]):
        rows = stage.transform(rows)
    return rows


def _template_runs(words) -> F.Column:
    """Where ``words`` are most like a template: ``start`` and ``length`` of each run of words that
    holds enough of one, unless it overlaps with a run that is more like another."""
    def best(text: str) -> F.Column:
        template = _words(F.lit(text))
        wanted, length = F.array_distinct(template), F.size(template)

        def run(i):
            held = F.size(F.array_intersect(wanted, F.slice(words, i, length)))
            return F.struct((held / F.size(wanted)).alias("share"), held.alias("held"), i.alias("start"), length.alias("length"))

        # a run cannot hold more of the template than all words do
        enough = F.size(F.array_intersect(wanted, words)) >= TEMPLATE_SHARE * F.size(wanted)
        starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(words) - length + 1))
        return F.when(enough, F.array_max(F.transform(starts, run)))

    return F.filter(F.array(*[best(t) for texts in TEMPLATES.values() for t in texts]), lambda r: r["share"] >= TEMPLATE_SHARE)


def _best_runs(runs) -> F.Column:
    def better(a, b):
        return ((a["start"] < b["start"] + b["length"]) & (b["start"] < a["start"] + a["length"])
                & (F.struct(b["share"], b["held"]) > F.struct(a["share"], a["held"])))

    return F.filter(runs, lambda a: ~F.exists(runs, lambda b: better(a, b)))


def _candidates(documents: DataFrame) -> DataFrame:
    """Lines with a cue, and the template-like runs of sentences over several lines: ``doc_id``,
    ``sentence`` (a number), ``paragraph``, ``words`` and whether it is ``joined``."""
    text = F.col("text").cast("string")
    rows = (documents.select("doc_id", text.alias("text")).filter(F.col("text").rlike(_CUE))
            .select("doc_id", F.explode(F.split(F.regexp_replace("text", _COMMENT, ""), _SENTENCE)).alias("text"))
            .withColumn("whole", F.trim(F.regexp_replace("text", r"\s+", " "))).filter(F.col("whole").rlike(_CUE))
            .withColumn("sentence", F.monotonically_increasing_id()).withColumn("all", _words(F.col("whole"))))
    rows = rows.withColumn("runs", F.when(F.col("text").contains("\n"), _template_runs(F.col("all"))))
    lines = F.transform(F.filter(F.split("text", "\n"), lambda line: line.rlike(_CUE)), lambda line: F.struct(
        line.alias("paragraph"), _words(line).alias("words"), F.lit(False).alias("joined")))
    joined = F.transform(_best_runs(F.col("runs")), lambda r: F.struct(
        F.col("whole").alias("paragraph"), F.slice("all", r["start"], r["length"]).alias("words"), F.lit(True).alias("joined")))
    return rows.select("doc_id", "sentence", F.inline(F.concat(lines, F.coalesce(joined, F.slice(lines, 1, 0)))))


def find_licences(documents: DataFrame) -> DataFrame:
    """One row per licence notice: ``doc_id``, ``paragraph`` (text), ``family``, ``probability`` and
    ``template_share``.  The paragraph is a line, or a sentence joined from several lines.

    A notice that resembles no known template has the family ``unknown`` and is left out.  A null
    or empty text has no notices; repeated rows give repeated notices; an empty table gives none.
    Only ``doc_id`` and ``text`` are read."""
    parts = documents.select("doc_id", F.explode(F.split(F.col("text").cast("string"), _PARAGRAPH)).alias("paragraph"))
    model, families, least = fit(parts.select("paragraph"))
    rows = _candidates(documents)
    chance = vector_to_array("probability")
    best = F.array_max(F.transform(chance, lambda p, i: F.struct(p.alias("p"), i.alias("i"))))
    named = _scored(model, rows).withColumn("best", best).select(
        "doc_id", "sentence", "joined", "paragraph", "words", F.element_at(F.array(*map(F.lit, families)), F.col("best.i") + 1).alias("family"),
        F.col("best.p").alias("probability"))
    held = F.lit(0.0)
    for family, texts in TEMPLATES.items():
        shares = []
        for text in texts:
            words = F.array_distinct(_words(F.lit(text)))
            shares.append(F.size(F.array_intersect(words, "words")) / F.size(words))
        held = F.when(F.col("family") == family, F.greatest(*shares, F.lit(0.0))).otherwise(held)
    # a joined sentence counts where none of its lines holds the notice
    first = F.row_number().over(Window.partitionBy("sentence", "family").orderBy("joined", F.desc("template_share"), F.desc("probability")))
    return (named.withColumn("template_share", held)
            .filter((F.col("family") != UNKNOWN) & (F.col("probability") >= least) & (F.col("template_share") >= TEMPLATE_SHARE))
            .drop("words").withColumn("place", first).filter(~F.col("joined") | (F.col("place") == 1))
            .drop("sentence", "joined", "place"))
