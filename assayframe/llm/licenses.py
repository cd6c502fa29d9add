"""Finding licence phrases and notices by diagonal voting.

All pairs of neighbouring words in a document are joined by hash with the pairs
in the templates.  A copy of a template puts its matches on one diagonal: the
match's place in the document minus its place in the template is constant.
Votes are counted per diagonal.  A diagonal with more votes than those near it is
a copy, and takes in the places that its neighbours add, which an inserted or
missing word has shifted.  It counts if enough of the template's pairs are there.
A phrase has to match whole, and so has the name of a licence in a notice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from assayframe.llm.common import documents, word_array

#: Phrases that name a licence, with the licence's label.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

#: Characteristic sentences of public licence notices.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "licensed under the apache license version 2 0": "apache",
    "you may not use this file except in compliance with the license": "apache",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "this work is licensed under the gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd",
    "licensed under cc by 4 0": "cc-by",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under cc by nd 4 0": "cc-by-nd",
    "licensed under cc by nc sa 4 0": "cc-by-nc-sa",
    "licensed under cc by nc nd 4 0": "cc-by-nc-nd",
    "licensed under the mozilla public license version 2 0": "mpl",
}

#: From these words on a notice has to match whole: one more word there names another licence.
NAME_FROM = ("cc", "gnu")
#: Share of a notice's word pairs that a span must have.
MIN_COVERAGE = 0.8
#: Words that may be missing or added inside one copy.
DRIFT = 2


def template_pairs(spark: SparkSession) -> DataFrame:
    """Every pair of neighbouring words of every template; a constant table of a few hundred rows."""
    rows = []
    for k, (text, label) in enumerate([*PHRASES.items(), *NOTICES.items()]):
        words = text.split()
        name = next((i for i, word in enumerate(words) if word in NAME_FROM), len(words))
        whole = sum(1 << i for i in range(name, len(words) - 1))
        rows += [(k, text in PHRASES, label, len(words), whole, 1 << i, i, *pair) for i, pair in enumerate(zip(words, words[1:]))]
    kind = "template int, phrase boolean, label string, length int, name bigint, bit bigint, place int, first string, second string"
    return spark.createDataFrame(rows, kind).withColumn("pair", F.xxhash64("first", "second"))


def license_spans(docs: DataFrame) -> DataFrame:
    """Verified places of templates: ``doc_id``, ``template``, ``phrase``, ``label``, ``start``, ``stop``, ``coverage``.

    ``start`` and ``stop`` are word positions from 0; a phrase's coverage is 1.
    """
    template = F.broadcast(template_pairs(docs.sparkSession))
    words = docs.select("doc_id", word_array("text").alias("words"))
    placed = words.select("doc_id", "words", F.posexplode("words").alias("pos", "word"))
    second = F.get("words", F.col("pos") + 1)
    pairs = placed.select("doc_id", "pos", "word", second.alias("next"), F.xxhash64("word", second).alias("pair"))
    votes = (
        pairs.join(template, "pair")
        .filter((F.col("word") == F.col("first")) & (F.col("next") == F.col("second")))
        .groupBy("doc_id", "template", "phrase", "label", "length", "name", (F.col("pos") - F.col("place")).alias("diagonal"))
        .agg(F.count_distinct("place").alias("votes"), F.min("pos").alias("start"), (F.max("pos") + 2).alias("stop"), F.bit_or("bit").alias("bits"))
    )
    exact = votes.filter("phrase and votes = length - 1").withColumn("coverage", F.lit(1.0))

    near = Window.partitionBy("doc_id", "template").orderBy("diagonal").rangeBetween(-DRIFT, DRIFT)
    strength = F.struct("votes", -F.col("diagonal"))
    merged = (
        votes.filter(~F.col("phrase"))
        .select(
            *("doc_id", "template", "phrase", "label"),
            (strength == F.max(strength).over(near)).alias("strongest"),
            F.max(F.col("bits").bitwiseAND(F.col("name")) == F.col("name")).over(near).alias("named"),
            F.min("start").over(near).alias("start"),
            F.max("stop").over(near).alias("stop"),
            (F.bit_count(F.bit_or("bits").over(near)) / (F.col("length") - 1)).alias("coverage"),
        )
        .filter(F.col("strongest") & F.col("named") & (F.col("coverage") >= MIN_COVERAGE))
    )
    columns = ["doc_id", "template", "phrase", "label", "start", "stop", "coverage"]
    return exact.select(columns).union(merged.select(columns))


def license_labels(docs: DataFrame) -> DataFrame:
    """The licences that each document names or quotes.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of a phrase), ``first_word``
    and ``last_word`` (smallest and largest start of a phrase, null without one),
    ``base_labels`` (of phrases), ``labels`` (of phrases and notices; both distinct,
    sorted, joined by commas) and ``score`` (the best coverage of a template, 0
    without a span).  Null and empty texts have no words.  Rows with one doc_id get
    the spans of all of them.
    """
    base = F.when(F.col("phrase"), F.col("start"))
    labels = lambda column: F.array_join(F.sort_array(F.collect_set(column)), ",")
    found = (
        license_spans(docs)
        .groupBy(F.col("doc_id").alias("found_id"))
        .agg(
            F.count(base).alias("n_base"),
            F.min(base).alias("first_word"),
            F.max(base).alias("last_word"),
            labels(F.when(F.col("phrase"), F.col("label"))).alias("base_labels"),
            labels("label").alias("labels"),
            F.max("coverage").alias("score"),
        )
    )
    sizes = docs.select("doc_id", F.size(word_array("text")).cast("long").alias("n_words"))
    return sizes.join(found, F.col("doc_id").eqNullSafe(F.col("found_id")), "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_base", F.lit(0)).alias("n_base"),
        F.col("first_word").cast("long"),
        F.col("last_word").cast("long"),
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def document_licenses(spark, sf_dir: str) -> DataFrame:
    """Licences named or quoted by every document."""
    return license_labels(documents(spark, sf_dir))
