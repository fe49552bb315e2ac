"""Page visits, page-to-page conversion and page dwell time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.operators import sessions

DEFAULT_PATH = (1, 2, 3, 4, 5, 6, 7)


def path_hops(path: Sequence[int]) -> list[tuple[int, int]]:
    """The distinct adjacent pairs of a page path, in first-seen order."""
    hops: list[tuple[int, int]] = []
    for a, b in zip(path, path[1:]):
        if (a, b) not in hops:
            hops.append((a, b))
    return hops


def _hop_filter(hops: Sequence[tuple[int, int]]) -> Column:
    cond = F.lit(False)
    for a, b in hops:
        cond = cond | ((F.col("from_page") == a) & (F.col("to_page") == b))
    return cond


def page_visit_counts(actions: DataFrame, pages: Sequence[int] = DEFAULT_PATH) -> DataFrame:
    """Rows on each of ``pages``, of any action kind."""
    return (actions.where(F.col("page_id").isin(list(dict.fromkeys(pages))))
            .groupBy("page_id").agg(F.count(F.lit(1)).alias("visits")))


def all_page_visit_counts(actions: DataFrame) -> DataFrame:
    return actions.groupBy("page_id").agg(F.count(F.lit(1)).alias("visits"))


def page_transition_counts(actions: DataFrame, path: Sequence[int] | None = DEFAULT_PATH,
                           bucket_seconds: int = sessions.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Direct page-to-page steps within sessions, kept when they are a hop of ``path``.

    Pairs are formed over all rows before any page filter, so 1, 9, 2 gives
    1-9 and 9-2 but not 1-2. ``path=None`` keeps every pair.
    """
    pairs = sessions.transitions(actions, bucket_seconds=bucket_seconds)
    if path is not None:
        pairs = pairs.where(_hop_filter(path_hops(list(path))))
    return pairs.groupBy("from_page", "to_page").agg(F.count(F.lit(1)).alias("transitions"))


def _conversion(trans: DataFrame, visits: DataFrame) -> DataFrame:
    v = visits.select(F.col("page_id").alias("from_page"), "visits")
    rate = F.col("transitions") / F.col("visits")
    return (trans.join(v, "from_page", "inner")
            .select("from_page", "to_page", "transitions", "visits", rate.alias("rate")))


def page_conversion(actions: DataFrame, path: Sequence[int] = DEFAULT_PATH,
                    bucket_seconds: int = sessions.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Single-hop conversion of each hop of ``path``: transitions(a-b) / visits(a).

    Hops are independent, not a cumulative funnel. The visit counts are at
    most one row per path page, so they are broadcast.
    """
    hops = path_hops(list(path))
    trans = page_transition_counts(actions, path, bucket_seconds)
    visits = page_visit_counts(actions, [a for a, _ in hops])
    out = _conversion(trans, F.broadcast(visits))
    return out.withColumn("rate_pct", F.col("rate") * F.lit(100.0))


def all_page_conversion(actions: DataFrame,
                        bucket_seconds: int = sessions.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Single-hop conversion of every observed page-to-page transition."""
    trans = page_transition_counts(actions, None, bucket_seconds)
    return _conversion(trans, all_page_visit_counts(actions))


def page_dwell(actions: DataFrame, bucket_seconds: int = sessions.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Milliseconds from each action to the next one of its session; last actions give none."""
    return sessions.dwell_times(actions, bucket_seconds=bucket_seconds)


def avg_page_dwell(actions: DataFrame, bucket_seconds: int = sessions.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Mean dwell per page, truncated toward zero to whole milliseconds."""
    dwell = page_dwell(actions, bucket_seconds)
    sums = dwell.groupBy("page_id").agg(F.sum("dwell_ms").alias("s"), F.count(F.lit(1)).alias("n"))
    return sums.select("page_id", F.expr("s div n").alias("avg_dwell_ms"))


def page_dwell_percentiles(actions: DataFrame, accuracy: int = 10000,
                           bucket_seconds: int = sessions.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Median and 90th percentile of dwell per page from mergeable quantile sketches.

    ``percentile_approx`` returns a value of the data whose rank is within
    ``n / accuracy`` of the exact rank.
    """
    dwell = page_dwell(actions, bucket_seconds)
    q = F.percentile_approx("dwell_ms", [0.5, 0.9], accuracy)
    return (dwell.groupBy("page_id").agg(F.count(F.lit(1)).alias("dwells"), q.alias("q"))
            .select("page_id", "dwells", F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p90_ms")))
