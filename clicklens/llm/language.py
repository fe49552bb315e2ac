"""Language identification that weighs the text together with what surrounds it.

Four pieces of evidence are added up as log probabilities: the words of the
text, the language that the page's markup declares, the address suffix, and
what is known of the host. Host knowledge is smoothed in two steps: a host
falls back on its domain, a domain on the whole collection, so a host with few
pages says little and one with many says much.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm.stored import stored
from clicklens.llm.text import let

# Frequent short words of each language.
COMMON_WORDS = {
    "en": "the of and to in is was that for it with as on be at by this are from or an have not were which",
    "de": "der die und das den von zu mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er",
    "fr": "le la les et des du une est que dans qui par pour au sur pas plus ce il sont avec se ou son mais",
    "es": "el los las del y en que un una por con para es al lo como más su sus o pero ha este sí porque",
}
LANGUAGES = sorted(COMMON_WORDS)
# Address suffixes that speak for a language.
SUFFIXES = {"de": "de", "at": "de", "fr": "fr", "es": "es", "mx": "es", "ar": "es", "uk": "en", "us": "en", "au": "en"}
# Share of words that are common words of the text's own language, and of another one.
OWN_SHARE, OTHER_SHARE = 0.25, 0.02
# How often a declared language and a suffix are right.
DECLARED_RIGHT, SUFFIX_RIGHT = 0.9, 0.7
# Neighbouring words repeat each other's evidence, so text counts as this many words at most.
MAX_TEXT_WORDS = 200.0
# Pages of the parent level that a host and a domain start from.
HOST_STRENGTH, DOMAIN_STRENGTH = 5.0, 20.0


def text_evidence(text: Column) -> Column:
    """Log likelihood of the text under each language, in the order of ``LANGUAGES``."""
    tokens = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}]+"), "")

    def hits(t: Column, language: str) -> Column:
        return F.size(F.filter(t, lambda w: w.isin(COMMON_WORDS[language].split())))

    def weigh(t: Column) -> Column:
        weight = F.least(F.lit(1.0), MAX_TEXT_WORDS / F.greatest(F.size(t), F.lit(1)))
        return F.array(*[weight * (h * math.log(OWN_SHARE / OTHER_SHARE)
                                   + (F.size(t) - h) * math.log((1 - OWN_SHARE) / (1 - OTHER_SHARE))) for h in (hits(t, x) for x in LANGUAGES)])

    return let(tokens, weigh)


def stated_evidence(language: Column, right: float) -> Column:
    """Log likelihood of a stated language that is right with probability ``right``; zeros if none is known."""
    wrong = (1 - right) / (len(LANGUAGES) - 1)
    return F.array(*[F.when(language.isin(LANGUAGES), F.when(language == lang, math.log(right)).otherwise(math.log(wrong)))
                     .otherwise(F.lit(0.0)) for lang in LANGUAGES])


def added(*evidence: Column) -> Column:
    """Sum of log probabilities by language."""
    total = evidence[0]
    for other in evidence[1:]:
        total = F.zip_with(total, other, lambda a, b: a + b)
    return total


def posterior(evidence: Column) -> Column:
    """Probabilities from log probabilities."""
    def normalise(e: Column) -> Column:
        parts = F.transform(e, lambda v: F.exp(v - F.array_max(e)))
        return let(parts, lambda p: F.transform(p, lambda v: v / F.aggregate(p, F.lit(0.0), lambda s, x: s + x)))

    return let(evidence, normalise)


def smoothed(counts: Column, n: Column, parent: Column, strength: float) -> Column:
    """Language shares from expected counts, pulled towards the parent level's shares."""
    return F.zip_with(counts, parent, lambda c, p: (c + strength * p) / (n + strength))


def host_priors(pages: DataFrame) -> DataFrame:
    """``host`` and ``prior``: the language shares expected on every host.

    ``pages`` has ``host``, ``domain`` and ``shares``, the probabilities from
    page evidence alone. Counts are summed by host, then by domain, then over
    all, each level from the one below.
    """
    def sums(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy(*keys).agg(F.sum("n").alias("n"), F.array(
            *[F.sum(F.col("shares")[i]) for i in range(len(LANGUAGES))]).alias("shares"))

    hosts = sums(pages.select("host", "domain", "shares", F.lit(1).alias("n")), "host", "domain")
    domains = sums(hosts, "domain")
    overall = sums(domains).select(smoothed(F.col("shares"), F.col("n"), F.array(
        *[F.lit(1.0 / len(LANGUAGES))] * len(LANGUAGES)), 1.0).alias("overall"))
    shares = domains.crossJoin(F.broadcast(overall)).select(
        "domain", smoothed(F.col("shares"), F.col("n"), F.col("overall"), DOMAIN_STRENGTH).alias("parent"))
    return hosts.join(shares, "domain").select(
        "host", smoothed(F.col("shares"), F.col("n"), F.col("parent"), HOST_STRENGTH).alias("prior"))


def identify_languages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``host``, ``declared``, ``language``, ``confidence`` and ``from_text`` for every row.

    ``pages`` has ``page_id``, ``url`` and ``html``. ``from_text`` is the
    language that the words alone speak for, null for a page without common
    words. A page without text, declaration and address gets the language most
    frequent in the collection. Ties go to the first language by code.
    """
    html, url = F.coalesce("html", F.lit("")), F.coalesce("url", F.lit(""))
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    declared = F.lower(F.regexp_extract(html, r"(?i)<html[^>]*?\slang\s*=\s*[\"']?([a-z]{2})", 1))
    text = F.regexp_replace(F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->", " "), r"<[^>]*>", " ")
    read = pages.select("page_id", host.alias("host"), declared.alias("declared"), text_evidence(text).alias("words"))
    known = stored(
        read.withColumn("domain", F.regexp_extract("host", r"([^.]+\.)?[^.]+$", 0))
        .withColumn("suffix", F.create_map(*[F.lit(x) for kv in SUFFIXES.items() for x in kv])[
            F.substring_index("host", ".", -1)])
        .withColumn("own", added(F.col("words"), stated_evidence(F.col("declared"), DECLARED_RIGHT),
                                 stated_evidence(F.col("suffix"), SUFFIX_RIGHT)))
        .withColumn("shares", posterior(F.col("own"))))
    priors = host_priors(known)
    fused = known.join(priors, "host").withColumn(
        "chances", posterior(added(F.col("own"), F.transform("prior", lambda p: F.log(p)))))

    def likeliest(values: Column) -> Column:
        return F.array(*[F.lit(x) for x in LANGUAGES])[F.array_position(values, F.array_max(values)).cast("int") - 1]

    return fused.select("page_id", "host", F.nullif("declared", F.lit("")).alias("declared"),
                        likeliest(F.col("chances")).alias("language"),
                        F.round(F.array_max("chances"), 6).alias("confidence"),
                        F.when(F.array_max("words") > F.array_min("words"), likeliest(F.col("words"))).alias("from_text"))


def page_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every web page."""
    return identify_languages(spark.read.parquet(f"{tables}/pages.parquet"))
