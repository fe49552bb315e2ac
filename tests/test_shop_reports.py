"""Customer, search and purchase reports on hand-made rows. All rows are made up for the tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from clicklens import schemas
from clicklens.functions.ad_lines import epoch_ms_field, line_fields
from clicklens.operators import actions, attribution, blacklist, customers, sessions, shopping
from clicklens.plans import shop, tasks
from clicklens.plans.conditions import parse_task_conditions

FIELDS = [f.name for f in schemas.USER_VISIT_ACTION.fields]


def row(time, session="s", user=1, page=1, click=-1, **values):
    """An action at ``time`` (``HH:mm:ss``, or with a day) with the given list and keyword columns."""
    time = time if " " in time else f"2025-06-10 {time}"
    known = {"date": time[:10], "user_id": user, "session_id": session, "page_id": page, "action_time": time,
             "click_category_id": click, "click_product_id": click, "city_id": 1} | values
    return tuple(known.get(f) for f in FIELDS)


def log(spark, *rows):
    return spark.createDataFrame(list(rows), schemas.USER_VISIT_ACTION)


def rows_of(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def clicks(spark, events):
    return spark.createDataFrame([(u, dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc), ad) for u, ms, ad in events],
                                 "user_id string, event_time timestamp, ad_id string")


def test_payments_go_to_the_ad_clicked_last(spark):
    noon = int(dt.datetime(2025, 6, 10, 12, tzinfo=dt.timezone.utc).timestamp() * 1000)
    day = 86_400_000
    records = clicks(spark, [("1", noon - day, "old"), ("1", noon - 5000, "b"), ("1", noon - 5000, "a"), ("1", noon + 1, "late"),
                             ("2", noon - day, "edge"), ("3", noon - day - 1, "gone"), ("1", noon - 5000, "b"), ("4", noon, "now")])
    paid = [row("12:00:00", user=u, pay_category_ids="7") for u in (1, 2, 3, 4, 4, 5)]
    other = [row("12:00:00", user=1, click=3, pay_category_ids="7"), row("12:00:00", user=1, order_category_ids="", pay_category_ids="7")]
    found = attribution.ad_payment_attribution(records, log(spark, *paid, *other))
    assert rows_of(found, "ad_id", "clicks", "payments", "payers") == [
        ("a", 1, 1, 1), ("b", 2, 0, 0), ("edge", 1, 1, 1), ("gone", 1, 0, 0), ("late", 1, 0, 0), ("now", 1, 2, 1), ("old", 1, 0, 0)]


def test_latest_clicks_equal_a_plain_search_for_any_bucket(spark):
    rng = random.Random(2)
    events = [(rng.choice("12"), rng.randrange(0, 3000), rng.choice(["x", "y", "z", None])) for _ in range(400)]
    table = spark.createDataFrame(events, "user_id string, ms long, ad_id string")

    def latest(user, ms, _):
        before = [(-m, ad) for u, m, ad in events if u == user and m <= ms and ad]
        return (-min(before)[0], min(before)[1]) if before else (None, None)

    for bucket in (100, 10_000):
        found = attribution.with_latest_click(table, bucket).where("ad_id IS NULL")
        assert rows_of(found, "user_id", "ms", "ad_id", "last_ms", "last_ad") == sorted(
            ((*e, *latest(*e)) for e in events if e[2] is None), key=str)


def funnel(spark, path, pages, **kwargs):
    """Sessions per step of ``path``; ``pages`` lists the pages of each session, one per minute."""
    conditions = spark.createDataFrame([("t", f'{{"targetPageFlow":"{path}"}}')], "task_id string, params_json string")
    table = log(spark, *[row(f"10:{i:02d}:00", session=str(s), page=p) for s, visited in enumerate(pages) for i, p in enumerate(visited)])
    found = tasks.page_funnel(table, parse_task_conditions(conditions), **kwargs)
    return [(r.page_id, r.sessions, r.share) for r in found.orderBy("step").collect()]


@pytest.mark.parametrize("bucket_seconds", [60, 600])
def test_page_funnels(spark, bucket_seconds):
    pages = [[1, 9, 2], [2, 1], [1, 2, 9, 9, 3], [3, 2]]
    assert funnel(spark, "1,2,3", pages, bucket_seconds=bucket_seconds) == [(1, 3, 1.0), (2, 2, 2 / 3), (3, 1, 1 / 3)]
    # A repeated page needs as many visits.
    assert funnel(spark, "1,1,2,1", [[1, 2, 1], [1, 1, 2], [1, 2, 1, 2, 1], [1]], bucket_seconds=bucket_seconds) == [
        (1, 4, 1.0), (1, 3, 0.75), (2, 2, 0.5), (1, 1, 0.25)]
    assert funnel(spark, "8,1", pages, bucket_seconds=bucket_seconds) == [(8, 0, None), (1, 0, None)]


def test_pages_of_the_same_second_are_taken_in_page_order(spark):
    conditions = spark.createDataFrame([("t", '{"targetPageFlow":"1,2"}'), ("u", '{"targetPageFlow":"2,1"}')],
                                       "task_id string, params_json string")
    found = tasks.page_funnel(log(spark, row("10:00:00", page=2), row("10:00:00", page=1)), parse_task_conditions(conditions))
    assert rows_of(found, "task_id", "step", "sessions") == [("t", 1, 1), ("t", 2, 1), ("u", 1, 1), ("u", 2, 0)]


def test_products_ordered_together(spark):
    orders = ["1,2,3", "1,2,2,", "1", "2,1", "", "5"]
    table = log(spark, *[row("10:00:00", order_product_ids=o) for o in orders])
    names = spark.createDataFrame([(2, "two", None), (3, None, None)], schemas.TABLES["product_info"])
    found = shopping.ordered_together(table, names)
    assert rows_of(found, "product_id", "rank", "other_id", "other_name", "together", "share") == [
        ("1", 1, "2", "two", 3, 0.75), ("1", 2, "3", None, 1, 0.25), ("2", 1, "1", None, 3, 1.0), ("2", 2, "3", None, 1, 1 / 3),
        ("3", 1, "1", None, 1, 1.0), ("3", 2, "2", "two", 1, 1.0)]


def test_a_very_long_order_is_paired(spark):
    table = log(spark, row("10:00:00", order_product_ids=",".join(map(str, range(2000)))))
    found = shopping.ordered_together(table, spark.createDataFrame([], schemas.TABLES["product_info"]))
    assert found.count() == 10_000 and found.where("together = 1 AND share = 1").count() == 10_000


@pytest.mark.parametrize("bucket_seconds", [1, 600])
def test_searches_that_lead_to_a_click(spark, bucket_seconds):
    table = log(spark, row("10:00:00", search_keyword=" Ärmel "), row("10:00:05", search_keyword="hut"),
                row("10:00:07", click=3), row("10:00:07", search_keyword="ärmel"), row("10:00:09", search_keyword="   "),
                # The click lies in the same second as the second search, so the first has none.
                row("10:00:00", session="t", search_keyword="hut"), row("10:00:04", session="t", search_keyword="hut", click=4),
                row("10:30:00", session="u", search_keyword="hut"), row("11:50:00", session="u", click=4),
                row("10:30:00", session="v", click=4), row("10:30:01", session="v", search_keyword="hut"))
    found = shopping.search_keyword_report(table, bucket_seconds)
    assert rows_of(found, "keyword", "searches", "sessions", "with_click", "click_rate") == [
        ("hut", 5, 4, 2, 0.4), ("ärmel", 2, 1, 1, 0.5)]


def test_category_purchases_follow_a_click(spark):
    table = log(spark, row("10:00:00", session="a", order_category_ids="1"), row("10:00:05", session="a", click=1),
                row("10:00:09", session="a", pay_category_ids="1"),
                row("10:00:00", session="b", click=1), row("10:00:00", session="b", order_category_ids="1,2"),
                row("10:00:00", session="b", pay_category_ids="1"), row("10:00:00", session="b", click=1),
                row("10:00:00", session="c", click=1), row("10:00:01", session="c", pay_category_ids="1"),
                row("10:00:02", session="c", order_category_ids="1"))
    assert rows_of(shopping.category_purchase_funnel(table), "category_id", "clicked", "ordered", "paid") == [("1", 3, 2, 1)]


def test_returning_users(spark):
    days = [(1, 1), (1, 1), (1, 3), (2, 1), (3, 3), (3, 4)]
    table = log(spark, *[row(f"2025-06-{d:02d} 10:00:00", user=u, date="2025-06-30") for u, d in days])
    first, third = dt.date(2025, 6, 1), dt.date(2025, 6, 3)
    assert rows_of(customers.user_retention(table), "first_day", "days_after", "cohort", "active", "rate") == [
        (first, 0, 2, 2, 1.0), (first, 2, 2, 1, 0.5), (third, 0, 1, 1, 1.0), (third, 1, 1, 1, 1.0)]


def test_customer_groups_need_one_known_value(spark):
    users = [(1, " F ", 30), (1, "female", 39), (1, None, 0), (2, "m", 9), (2, "F", 12), (3, "x", None), (5, "M", 100)]
    table = spark.createDataFrame([(u, "u", "n", age, None, g) for u, g, age in users], schemas.TABLES["user_info"])
    found = customers.customer_group_report(table, log(spark, *[row("10:00:00", user=u, click=c) for u, c in
                                                                [(1, 5), (1, -1), (2, 5), (3, 5), (4, -1)]],
                                                       row("10:00:00", user=3, pay_category_ids="1", order_category_ids="")))
    assert rows_of(found, "gender", "age_band", "users", "actions", "clicks", "orders", "payments") == [
        ("female", "30-39", 1, 2, 1, 0, 0), ("unknown", "unknown", 3, 4, 2, 1, 0)]


def test_a_rank_before_is_that_of_the_calendar_day_before(spark):
    days = {"2025-06-01": [1, 1, 2], "2025-06-02": [2, 2, 1], "2025-06-04": [2]}
    table = actions.normalize_actions(log(spark, *[row(f"{d} 10:00:00", click=c) for d, cs in days.items() for c in cs]))
    found = shop.daily_category_ranking(table)
    assert [tuple(r) for r in found.orderBy("date", "rank").select("category_id", "rank", "previous_rank").collect()] == [
        ("1", 1, None), ("2", 2, None), ("2", 1, 2), ("1", 2, 1), ("2", 1, None)]


def test_malformed_dates_times_and_ad_lines(spark):
    bad = [("2025-06", "2025-06-10 10:00:00"), ("2025-6-1", "2025-06-10 10:00:00"), ("2025-06-10 junk", "2025-06-10 10:00:00"),
           ("2025-02-30", "2025-06-10 10:00:00"), ("2025-06-10", "2025-06-10"), ("2025-06-10", "2025-06-10 1:2"),
           ("2025-06-10", "2025-06-10 10:00:00\n")]
    table = log(spark, row("10:00:00"), *[row("10:00:00", date=d, action_time=t) for d, t in bad])
    typed = actions.normalize_actions(table)
    assert typed.where("date IS NULL").count() == 4 and typed.where("action_time IS NULL").count() == 3
    assert rows_of(actions.action_rejects(table), "date", "action_time") == sorted(bad, key=str)
    lines = spark.createDataFrame([("12\n a b c d",), ("12 a b c d",)], "line string")
    assert {r[0] for r in lines.select(epoch_ms_field(line_fields())).collect()} == {None, 12}


@pytest.mark.parametrize("bucket_seconds", [60, 3600])
def test_crawlers_are_sessions_with_many_actions_in_a_minute(spark, bucket_seconds):
    start = dt.datetime(2025, 6, 10, 23, 59, 30)

    def at(session, user, *seconds):
        return [row(str(start + dt.timedelta(seconds=s)), session=session, user=user) for s in seconds]

    # Thirty actions across midnight, thirty of which the last is a full minute after the first, and a repeated row.
    table = log(spark, *at("a", 3, *range(0, 60, 2)), *at("a", 2, 5000), *at("b", 1, *range(0, 58, 2), 60), *at("c", 1, *[7] * 31))
    found = sessions.crawler_sessions(table, bucket_seconds=bucket_seconds)
    assert rows_of(found, "session_id", "user_id", "actions", "peak_actions") == [("a", 2, 31, 30), ("c", 1, 31, 31)]


def test_quick_repeats_and_banned_clicks_are_not_billed(spark):
    midnight = 1_749_600_000_000
    times = [("1", -30_000), ("1", 20_000), ("1", 80_000), ("1", 140_001), ("1", 140_001), ("2", 0), ("3", 0)]
    records = (clicks(spark, [(u, midnight + ms, "a") for u, ms in times]).withColumn("batch_id", F.lit(0).cast("long"))
               .select("*", *[F.lit("x").alias(c) for c in ("area", "city")], F.lit(0).alias("kafka_partition"),
                       F.lit(0).alias("kafka_offset")))
    found = blacklist.ad_billing(records, spark.createDataFrame([("3",)], "user_id string"))
    assert rows_of(found, "date", "clicks", "banned", "repeated", "billable") == [
        (dt.date(2025, 6, 10), 1, 0, 0, 1), (dt.date(2025, 6, 11), 6, 1, 3, 2)]


def test_a_payment_settles_the_orders_up_to_its_second(spark):
    table = log(spark, row("10:00:00", order_product_ids="1,2,,2"), row("10:00:00", order_product_ids="1"), row("10:00:05", pay_product_ids="1"),
                row("10:00:05", session="t", order_product_ids="1"), row("10:00:06", order_product_ids="2"),
                row("10:00:09", user=2, order_product_ids="1", pay_product_ids="3"))
    names = spark.createDataFrame([(2, "two", None)], schemas.TABLES["product_info"])
    assert rows_of(shopping.unpaid_orders(table, names).withColumn("first", F.date_format("first_ordered", "HH:mm:ss")),
                   "user_id", "product_id", "product_name", "open_orders", "first") == [
        (1, "2", "two", 2, "10:00:00"), (2, "1", None, 1, "10:00:09")]


def test_recommendations_leave_out_what_a_user_has(spark):
    table = log(spark, row("10:00:00", order_product_ids="1,2,3"), row("10:00:00", order_product_ids="1,2"),
                row("10:00:00", user=2, order_product_ids="1"), row("10:00:00", user=3, order_product_ids="3", pay_product_ids="1"))
    found = shopping.user_recommendations(table, spark.createDataFrame([], schemas.TABLES["product_info"]))
    assert rows_of(found, "user_id", "rank", "product_id", "score") == [(2, 1, "2", 2), (2, 2, "3", 1), (3, 1, "2", 1)]


def test_sellers_need_well_formed_details(spark):
    details = ['{"owner":"self","shop":"s1"}', '{"owner":"partner","shop":"s1"}', '{"owner":"partner","shop":""}',
               '{"owner":"partner","shop":5}', '{"owner":"self"', None, '["self"]']
    products = spark.createDataFrame([(i, "n", d) for i, d in enumerate(details)], schemas.TABLES["product_info"])
    table = log(spark, row("10:00:00", click=0, order_product_ids="1"), row("10:00:00", order_product_ids="1,1,,9"),
                row("10:00:00", pay_product_ids="1"), row("10:00:00", pay_product_ids="1,x"))
    assert rows_of(shopping.seller_report(table, products), "owner", "shop", "products", "clicks", "orders", "payments", "buyers") == [
        ("partner", "s1", 1, 0, 2, 2, 1), ("self", None, 1, 1, 0, 0, 0), ("unknown", None, 5, 0, 1, 1, 1)]
