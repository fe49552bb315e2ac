"""Licence statements in texts, found by diagonal voting.

Every pair of neighbouring words is joined to the places where licence
templates hold it. A copy of a template puts its pairs on one diagonal, where
text position minus template position is constant; a word put in or left out
moves the rest to a neighbouring diagonal. The pairs on neighbouring diagonals
together must cover most of the template.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklens.llm.text import ascii_lower

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MIN_COVERAGE = 0.85
# Words that may be put in or left out between two matching parts.
DRIFT = 2

# Phrases that count wherever their words stand together.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
# Usual statements, which may differ in a few words; at most 64 words each.
STATEMENTS = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files": "mit",
    "licensed under the apache license version 2 0": "apache",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
    "license as published by the free software foundation": "gpl",
    "licensed under the gnu general public license version 3": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met": "bsd",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl",
    "licensed under cc by 4 0": "cc-by",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "licensed under cc by nc 4 0": "cc-by-nc",
}


def license_words(text: Column) -> Column:
    """Lower-cased runs of digits, letters and characters beyond ASCII; none for null."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def word_pairs(tokens: Column) -> Column:
    """Every word with the next one, in text order."""
    n = F.greatest(F.size(tokens) - 1, F.lit(0))
    return F.arrays_zip(F.slice(tokens, F.lit(1), n).alias("one"), F.slice(tokens, F.lit(2), n).alias("two"))


def template_pairs(spark: SparkSession, phrases: dict[str, str], statements: dict[str, str]) -> DataFrame:
    """One row per word pair of every template: the pair, its hash, its place and the template's data."""
    rows = [(i, label, exact, text.split(" "))
            for i, (text, label, exact) in enumerate([(t, n, True) for t, n in phrases.items()]
                                                     + [(t, n, False) for t, n in statements.items()])]
    if any(not 2 <= len(r[3]) <= 64 for r in rows):
        raise ValueError("a template needs 2 to 64 words")
    templates = spark.createDataFrame(rows, "template int, label string, exact boolean, tokens array<string>")
    return templates.select("template", "label", "exact", (F.size("tokens") - 1).alias("n_pairs"),
                            F.posexplode(word_pairs(F.col("tokens"))).alias("at", "template_pair")).withColumn(
        "hash", F.xxhash64("template_pair.one", "template_pair.two"))


def find_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES,
                  statements: dict[str, str] = STATEMENTS) -> DataFrame:
    """``doc_id``, ``template``, ``label``, ``exact``, ``start`` (word, from 0) and ``coverage`` of every place.

    Phrases must match in full. A statement must be covered by at least
    ``MIN_COVERAGE``. Null and empty texts have no places; rows that share an
    id count as one document.
    """
    places = template_pairs(docs.sparkSession, phrases, statements)
    tokens = docs.select("doc_id", license_words(F.col("text")).alias("tokens"))
    found = (tokens.select("doc_id", F.posexplode(word_pairs(F.col("tokens"))).alias("position", "pair"))
             .withColumn("hash", F.xxhash64("pair.one", "pair.two"))
             .join(F.broadcast(places), "hash").filter(F.col("pair") == F.col("template_pair")))
    template = ["doc_id", "template", "label", "exact", "n_pairs"]
    diagonals = found.groupBy(*template, (F.col("position") - F.col("at")).alias("diagonal")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("at"))).alias("covered"))
    full = F.bit_count("covered") == F.col("n_pairs")
    order = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(order) > DRIFT
    merged = (diagonals.filter(~F.col("exact")).withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int"))
              .withColumn("run", F.sum("apart").over(order)).groupBy(*template, "run")
              .agg(F.min("diagonal").alias("diagonal"), F.bit_or("covered").alias("covered")).drop("run"))
    spans = diagonals.filter(F.col("exact") & full).unionByName(merged)
    return (spans.withColumn("coverage", F.bit_count("covered") / F.col("n_pairs"))
            .filter(F.col("coverage") >= MIN_COVERAGE)
            .select("doc_id", "template", "label", "exact", F.greatest("diagonal", F.lit(0)).alias("start"), "coverage"))


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Licence phrases and labels of every document."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    phrase = F.when(F.col("exact"), F.col("start"))

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(labels)), ",")

    places = find_licenses(docs).groupBy(F.col("doc_id").alias("id")).agg(
        F.count(phrase).alias("n_base"), F.min(phrase).cast("long").alias("first_word"),
        F.max(phrase).cast("long").alias("last_word"), joined(F.when(F.col("exact"), F.col("label"))).alias("base_labels"),
        joined(F.col("label")).alias("labels"), F.max("coverage").alias("score"))
    sized = docs.select("doc_id", F.size(license_words(F.col("text"))).cast("long").alias("n_words"))
    return sized.join(places, F.col("doc_id").eqNullSafe(F.col("id")), "left").drop("id").fillna(
        {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})
