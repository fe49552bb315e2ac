"""Hand-computed results on tiny made-up inputs."""

import datetime as dt

from pyspark.sql import functions as F

from clicklens.operators import actions as act
from clicklens.operators import ads, blacklist, categories, pages, sessions
from tests.fixtures import AD_LINES, BLACKLIST_SCHEMA, T0, actions_df, ads_df


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_top_categories_order_and_kinds(spark):
    top = categories.top_categories(actions_df(spark), 10).orderBy("rank")
    got = [(r.category_id, r.click_count, r.order_count, r.pay_count, r.rank) for r in top.collect()]
    assert got == [("2", 2, 2, 1, 1), ("1", 2, 1, 0, 2), ("4", 0, 1, 1, 3)]


def test_top_sessions_keep_whole_ids(spark):
    got = rows(categories.top_sessions_per_category(actions_df(spark)), "category_id", "session_id", "click_count")
    assert got == [("1", "a-1", 2), ("2", "a-2", 2)]


def test_page_visits_and_conversion(spark):
    a = actions_df(spark)
    assert rows(pages.page_visit_counts(a, [1, 2, 3, 4]), "page_id", "visits") == [(1, 4), (2, 3), (3, 1)]
    conv = rows(pages.page_conversion(a, [1, 2, 3, 4]), "from_page", "to_page", "transitions", "visits")
    assert conv == [(1, 2, 2, 4), (2, 3, 1, 3)]


def test_conversion_after_date_filter_cuts_session(spark):
    a = act.filter_dates(actions_df(spark), None, "2019-01-01")
    conv = rows(pages.page_conversion(a, [1, 2, 3, 4]), "from_page", "to_page", "transitions", "visits")
    assert conv == [(1, 2, 1, 4), (2, 3, 1, 2)]


def test_detour_is_not_a_hop(spark):
    pairs = rows(pages.page_transition_counts(actions_df(spark), None), "from_page", "to_page", "transitions")
    assert (1, 9, 1) in pairs and (9, 2, 1) in pairs
    assert sum(p[2] for p in pairs) == 9 - 3


def test_avg_dwell_truncates(spark):
    got = rows(pages.avg_page_dwell(actions_df(spark)), "page_id", "avg_dwell_ms")
    assert got == [(1, 5666), (2, 0), (3, 31000), (9, 7000)]


def test_small_buckets_give_same_successors(spark):
    a = actions_df(spark)
    coarse = rows(sessions.next_actions(a, bucket_seconds=86400), "session_id", "action_ms", "page_id", "next_page")
    fine = rows(sessions.next_actions(a, bucket_seconds=1), "session_id", "action_ms", "page_id", "next_page")
    assert coarse == fine


def test_entry_exit_and_summary(spark):
    a = actions_df(spark)
    assert rows(sessions.page_entry_exit_counts(a), "page_id", "entries", "exits") == [(1, 3, 1), (2, 0, 2)]
    s = {r.session_id: r for r in sessions.session_summary(a).collect()}
    assert s["a-1"].duration_s == 41 and s["a-1"].actions == 4 and s["a-1"].pages == 3
    assert s["b-1"].duration_s == 2
    seq = {r.session_id: r.pages for r in sessions.session_page_sequences(a, bucket_seconds=1).collect()}
    assert seq == {"a-1": [1, 2, 3, 1], "a-2": [1, 9, 2], "b-1": [1, 2]}


def test_listed_ids_keep_positions(spark):
    got = rows(act.explode_listed_ids(actions_df(spark)), "session_id", "list", "pos", "category_id")
    assert ("a-1", "order", 3, "2") in got and ("a-1", "pay", 1, "2") in got
    assert len([g for g in got if g[0] == "a-1"]) == 4


def _records(spark):
    return ads.ad_records(ads_df(spark))


def test_detect_blacklist_threshold_and_strictness(spark):
    r = _records(spark)
    assert rows(ads.detect_blacklist(r, 3), "user_id") == [("1",)]
    assert rows(ads.detect_blacklist(r, 4), "user_id") == [("1",)]
    assert rows(ads.detect_blacklist(r, 4, inclusive=False), "user_id") == []


def test_enforce_blacklist_drops_only_later_batches(spark):
    r = _records(spark)
    none = spark.createDataFrame([], BLACKLIST_SCHEMA)
    admitted = blacklist.enforce_blacklist(r, none, 3)
    assert admitted.count() == 8
    assert admitted.where((F.col("user_id") == "1") & (F.col("batch_id") == T0 // 5000 + 2)).count() == 0
    ev = blacklist.ban_events(r, none, 3).collect()
    assert [(e.user_id, e.banned_batch - T0 // 5000, e.ad_id, e.count_at_ban) for e in ev] == [("1", 1, "1", 4)]


def test_geo_counts_and_top_ads_json(spark):
    r = _records(spark)
    geo = rows(ads.ad_geo_daily_clicks(r), "area", "city", "ad_id", "clicks")
    assert geo == [("north", "c1", "1", 4), ("north", "c2", "1", 1), ("north", "c2", "2", 1),
                   ("north", "c2", "3", 1), ("north", "c2", "4", 1), ("south", "c3", "2", 1)]
    js = dict(rows(ads.top_ads_json(r, 3, "object"), "area", "ads_json"))
    assert js == {"north": '{"1":5,"2":1,"3":1}', "south": '{"2":1}'}
    arr = dict(rows(ads.top_ads_json(r, 3, "array"), "area", "ads_json"))
    assert arr["north"] == '[{"1":5},{"2":1},{"3":1}]'


def test_click_buckets_and_trend(spark):
    r = _records(spark)
    b = rows(ads.click_buckets(r, 10), "bucket", "clicks")
    assert b == [(dt.datetime(2019, 1, 1, 0, 0, 0), 4), (dt.datetime(2019, 1, 1, 0, 0, 10), 5)]
    trend = ads.click_trend(r, 60, 10, 10)
    assert trend.count() == 12
    assert trend.select("window_start").distinct().count() == 7
    per_bucket = rows(trend.groupBy("bucket").count(), "bucket", "count")
    assert [c for _, c in per_bucket] == [6, 6]
    one_second = ads.click_buckets(r, 1)
    assert one_second.agg(F.sum("clicks")).first()[0] == 9


def test_parse_lines_edge_cases(spark):
    lines = AD_LINES + [(3, f"{T0 + 15000} north"), (3, "x north c1 1 1"),
                        (3, f"{T0 + 15000} 华北 北京 1 1 extra"), (3, ""), (3, f"{T0 + 16000}  north c1 1 1")]
    raw = ads_df(spark, lines)
    recs = ads.ad_records(raw)
    assert recs.count() == 9 + 2
    shifted = recs.where(F.col("area") == "").first()
    assert (shifted.city, shifted.user_id, shifted.ad_id) == ("north", "c1", "1")
    bad = rows(ads.ad_line_quarantine(raw), "line", "reason")
    assert bad == [("", "too_few_fields"), (f"{T0 + 15000} north", "too_few_fields"), ("x north c1 1 1", "bad_time")]


def test_redelivered_rows_count_once(spark):
    raw = ads_df(spark)
    doubled = raw.unionByName(raw)
    assert ads.ad_records(doubled).count() == 9


def test_fail_mode_rejects_bad_lines(spark):
    import pytest
    from pyspark.errors import PySparkException
    from py4j.protocol import Py4JJavaError

    good = ads.ad_records(ads_df(spark), on_error="fail")
    assert good.count() == 9
    bad = ads.ad_records(ads_df(spark, AD_LINES + [(3, "x north c1 1 1")]), on_error="fail")
    with pytest.raises((PySparkException, Py4JJavaError)):
        bad.collect()


def test_task_id_tag_is_one_value_per_run(spark):
    from clicklens.sources.catalog import with_task_id
    tagged = with_task_id(actions_df(spark))
    assert tagged.select("task_id").distinct().count() == 1
    assert with_task_id(actions_df(spark), "t1").first().task_id == "t1"


def test_trend_by_arrival_window_counts_each_record_six_times(spark):
    r = _records(spark)
    by_arrival = ads.click_trend(r, 60, 10, 10, window_col="arrival_time")
    assert by_arrival.agg(F.sum("clicks")).first()[0] == 6 * 9
    general = ads.click_trend(r, 60, 15, 10)
    assert general.agg(F.sum("clicks")).first()[0] == 4 * 9
