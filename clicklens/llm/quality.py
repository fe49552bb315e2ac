"""Quality rules: plain text counts plus a likelihood ratio between trusted and raw text.

Words and word pairs are hashed into a fixed number of buckets. Two
multinomials over the buckets are counted, one over trusted documents and one
over the whole corpus. A document's score is the mean, over its words and
pairs, of log(trusted share / corpus share): near 0 for text like the trusted
documents, clearly negative for text made of things they do not contain.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm.text import SPACE, WORD, let, lines, shingles, words

SYMBOLS = r"[#*$%&|<>]"
REPEAT_WINDOW = 8


@dataclass(frozen=True)
class QualityRules:
    """Limits of the rules; the query and the pipeline use the defaults."""

    min_words: int = 20
    max_repeat_percent: int = 30
    min_log_ratio: float = -0.15
    buckets: int = 65_536
    # Expected trusted occurrences a bucket needs before its ratio counts half.
    prior: float = 5.0
    # Trusted documents the target multinomial is fitted on, on average at most.
    max_trusted: int = 20_000


def feature_buckets(tokens: Column, buckets: int) -> Column:
    """Bucket numbers of all words and of all pairs of neighbouring words."""
    return F.transform(F.concat(shingles(tokens, 1), shingles(tokens, 2)),
                       lambda h: F.pmod(h, F.lit(buckets)).cast("int"))


def trusted_sample(labels: DataFrame, rules: QualityRules) -> DataFrame:
    """Ids of trusted documents, thinned by id hash to about ``max_trusted``."""
    ids = labels.filter("quality = 1 AND doc_id IS NOT NULL").select("doc_id").distinct()
    grain = 1 << 30
    share = F.lit(float(rules.max_trusted) * grain) / F.greatest(ids.agg(F.count("*")).scalar(), F.lit(1))
    return ids.filter(F.pmod(F.xxhash64("doc_id"), F.lit(grain)) < share)


def log_ratios(docs: DataFrame, trusted: DataFrame, rules: QualityRules) -> Column:
    """The log ratio of every bucket as one array, from counts over all documents.

    Exactly ``buckets`` numbers reach the driver, whatever the corpus size. An
    empty corpus or no trusted document gives zeros, which rejects nothing.
    """
    flagged = docs.select("doc_id", "text").join(
        F.broadcast(trusted.select("doc_id", F.lit(1).alias("trusted"))), "doc_id", "left")
    counts = (flagged.select("trusted", F.explode(feature_buckets(words(F.col("text")), rules.buckets)).alias("bucket"))
              .groupBy("bucket").agg(F.count("*").alias("n"), F.count("trusted").alias("n_trusted")).collect())
    n, n_trusted = sum(r.n for r in counts), sum(r.n_trusted for r in counts)
    logs = [0.0] * rules.buckets
    for r in counts if n_trusted else []:
        logs[r.bucket] = math.log((r.n_trusted + rules.prior) / (r.n * n_trusted / n + rules.prior))
    return F.split(F.lit(",".join(f"{v:.4g}" for v in logs)), ",").cast("array<double>")


def repeated_words(tokens: Column, size: int = REPEAT_WINDOW) -> Column:
    """Number of words inside windows of ``size`` words that occur at least twice."""
    def covered(hashes: Column) -> Column:
        # Neighbours in hash order that are equal mark repeated windows.
        order = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = let(order, lambda o: F.array_sort(F.array_distinct(F.flatten(F.zip_with(
            F.slice(o, F.lit(1), F.size(o) - 1), F.slice(o, F.lit(2), F.size(o) - 1),
            lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>")))))))
        # Each start adds the words up to the next start, at most one window.
        return F.aggregate(starts, F.struct(F.lit(0).cast("long").alias("n"), F.lit(-size).alias("last")),
                           lambda s, i: F.struct((s["n"] + F.least(F.lit(size), i - s["last"])).alias("n"),
                                                 i.alias("last")),
                           lambda s: s["n"])

    return let(shingles(tokens, size), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long"))
               .otherwise(covered(h)))


def apply_quality_rules(docs: DataFrame, labels: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """All rows and columns of ``docs`` with a struct column ``quality``.

    Fields: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``log_ratio`` and ``kept``. A null or
    empty text has no words and fails the length rule. Rows are judged one by
    one, so repeated rows and null ids get the same verdict as any other row.
    """
    ratios = log_ratios(docs, trusted_sample(labels, rules), rules)
    text = F.coalesce(F.col("text"), F.lit(""))
    filled = F.filter(lines(text), lambda line: line.rlike(WORD))

    def measure(tokens: Column) -> Column:
        features = feature_buckets(tokens, rules.buckets)
        total = let(ratios, lambda r: F.aggregate(features, F.lit(0.0), lambda s, b: s + F.get(r, b)))
        return F.struct(
            F.size(tokens).cast("long").alias("n_words"),
            F.length(F.array_join(tokens, "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            let(filled, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_words(tokens).alias("n_repeat_words"),
            F.round(total / F.greatest(2 * F.size(tokens) - 1, F.lit(1)), 6).alias("log_ratio"))

    def judge(m: Column) -> Column:
        failed = ((m["n_words"] < rules.min_words)
                  | (100 * m["n_repeat_words"] > rules.max_repeat_percent * m["n_words"]))
        return F.struct(*[m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines",
                                                  "n_repeat_words")],
                        failed.alias("base_failed"), m["log_ratio"].alias("log_ratio"),
                        (~failed & (m["log_ratio"] >= rules.min_log_ratio)).alias("kept"))

    return docs.withColumn("quality", let(let(words(text), measure), judge))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and verdict of every document, with labelled good documents as the trusted text."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    return apply_quality_rules(docs, labels).select("doc_id", "quality.*")
