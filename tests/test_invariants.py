"""Invariants over the sf0.01 tables: order and partitioning do not matter, counts add up."""

import pytest
from pyspark.sql import functions as F

from clicklens.operators import ads, blacklist, categories, pages, sessions
from clicklens.sources.tables import read_actions, read_ads_log, read_table
from tests.compare import rows_of_spark
from tests.conftest import sf_dir


@pytest.fixture(scope="module")
def actions(spark):
    return read_actions(spark, sf_dir("0.01"))


def _same(a, b):
    return sorted(rows_of_spark(a), key=str) == sorted(rows_of_spark(b), key=str)


def test_results_ignore_row_order_and_partitioning(spark, actions):
    shuffled = actions.orderBy(F.rand(3)).repartition(7)
    for op in (pages.page_dwell, sessions.page_entry_exit_counts,
               lambda a: categories.top_sessions_per_category(a, 10, 10),
               lambda a: pages.page_transition_counts(a, None)):
        assert _same(op(actions), op(shuffled))


def test_dwell_rows_are_actions_minus_sessions(actions):
    n_sessions = actions.select("session_id").distinct().count()
    assert pages.page_dwell(actions).count() == actions.count() - n_sessions
    total = pages.page_transition_counts(actions, None).agg(F.sum("transitions")).first()[0]
    assert total == actions.count() - n_sessions


def test_rates_are_fractions(actions):
    rates = [r.rate for r in pages.all_page_conversion(actions).collect()]
    assert rates and all(0 < r <= 1 for r in rates)
    per_page = pages.all_page_conversion(actions).groupBy("from_page").agg(F.sum("rate").alias("s"))
    assert all(r.s <= 1 + 1e-9 for r in per_page.collect())


def test_entries_and_exits_sum_to_sessions(actions):
    n_sessions = actions.select("session_id").distinct().count()
    sums = sessions.page_entry_exit_counts(actions).agg(F.sum("entries"), F.sum("exits")).first()
    assert tuple(sums) == (n_sessions, n_sessions)


def test_area_counts_sum_geo_counts(spark):
    recs = ads.ad_records(read_ads_log(spark, sf_dir("0.01")))
    geo = ads.ad_geo_daily_clicks(recs).groupBy("date", "area", "ad_id").agg(F.sum("clicks").alias("clicks"))
    assert _same(geo, ads.ad_area_daily_clicks(recs))


def test_admitted_counts_never_exceed_all_counts(spark):
    base = sf_dir("0.01")
    recs = ads.ad_records(read_ads_log(spark, base))
    admitted = ads.ad_geo_daily_clicks(blacklist.enforce_blacklist(recs, read_table(spark, base, "ad_blacklist")))
    every = ads.ad_geo_daily_clicks(recs)
    joined = admitted.join(every.withColumnRenamed("clicks", "all"), ["date", "area", "city", "ad_id"], "left")
    assert joined.where(F.col("all").isNull() | (F.col("clicks") > F.col("all"))).count() == 0
    strict = {r.user_id for r in ads.detect_blacklist(recs, 100, inclusive=False).collect()}
    loose = {r.user_id for r in ads.detect_blacklist(recs, 100).collect()}
    assert strict <= loose
