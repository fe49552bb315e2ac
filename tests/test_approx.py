"""Estimates stay inside their stated error bounds, checked against exact brute-force answers."""

import collections

import pytest
from pyspark.sql import functions as F

from clicklens.operators import ads, pages
from clicklens.plans import adclicks, offline
from clicklens.sources.tables import read_actions, read_ads_log
from tests.conftest import sf_dir


@pytest.fixture(scope="module")
def base():
    return sf_dir("0.01")


def test_unique_clickers_within_five_percent(spark, base):
    est = {(r.date, r.area): r.users_est for r in adclicks.approx_daily_unique_clickers(spark, base).collect()}
    recs = ads.with_event_day(ads.ad_records(read_ads_log(spark, base)))
    exact = {(r.date, r.area): r.n for r in recs.groupBy("date", "area").agg(F.countDistinct("user_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n, (k, est[k], n)


def test_category_session_reach_within_five_percent(spark, base):
    got = {r.category_id: r for r in offline.approx_category_session_reach(spark, base).collect()}
    a = read_actions(spark, base).where(F.col("click_category_id").isNotNull() & (F.col("click_category_id") != -1))
    exact = {r.c: (r.clicks, r.sessions) for r in
             a.groupBy(F.col("click_category_id").alias("c"))
              .agg(F.count(F.lit(1)).alias("clicks"), F.countDistinct("session_id").alias("sessions")).collect()}
    assert got.keys() == exact.keys()
    for c, (clicks, sessions) in exact.items():
        assert got[c].clicks == clicks
        assert abs(got[c].sessions_est - sessions) <= 0.05 * sessions


def test_dwell_percentiles_rank_error(spark, base):
    dwell = pages.page_dwell(read_actions(spark, base)).select("page_id", "dwell_ms").collect()
    values = collections.defaultdict(list)
    for r in dwell:
        values[r.page_id].append(r.dwell_ms)
    got = {r.page_id: r for r in offline.page_dwell_percentiles(spark, base).collect()}
    assert got.keys() == values.keys()
    for page, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[page].dwells == n
        for q, v in ((0.5, got[page].p50_ms), (0.9, got[page].p90_ms)):
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1, (page, q, v)


def test_heavy_hitters_bounds(spark, base):
    got = {(r.date, r.area, r.ad_id): r for r in adclicks.approx_heavy_hitter_ads(spark, base).collect()}
    counts = ads.ad_area_daily_clicks(ads.ad_records(read_ads_log(spark, base))).collect()
    totals = collections.Counter()
    for r in counts:
        totals[(r.date, r.area)] += r.clicks
    for r in counts:
        n = totals[(r.date, r.area)]
        key = (r.date, r.area, r.ad_id)
        if r.clicks >= 0.05 * n:
            assert key in got
        if r.clicks < 0.04 * n:
            assert key not in got
        if key in got:
            assert got[key].total == n
            assert abs(got[key].clicks_est - r.clicks) <= 0.01 * n
