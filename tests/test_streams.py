"""Stream jobs stopped and restarted over growing topic files end where the batch jobs are."""

import json

import pytest
from pyspark.sql import functions as F

from clicklens import schemas
from clicklens.operators import ads
from clicklens.streaming import jobs
from clicklens.streaming.source import read_ad_stream
from tests.compare import rows_of_spark
from tests.test_blacklist_loop import random_lines, topic_rows, write_topic_files

GROUPS = [range(0, 4), range(4, 8), range(8, 12)]


def _lines():
    lines = random_lines(seed=5)
    # A redelivered copy and two malformed lines, made up for the test.
    return lines + [lines[3], (11, "x north c1 1 1"), (11, "")]


def _drain_twice(spark, tmp_path, start):
    topic = tmp_path / "topic"
    topic.mkdir()
    lines = _lines()
    for upto in (1, len(GROUPS)):
        write_topic_files(lines, str(topic), GROUPS[:upto])
        started = start(read_ad_stream(spark, str(topic), max_files_per_trigger=1))
        for q in started if isinstance(started, list) else [started]:
            q.awaitTermination()
            assert q.exception() is None
    return ads.ad_records(spark.createDataFrame(topic_rows(lines), schemas.ADS_LOG))


def same(a, b):
    return sorted(rows_of_spark(a), key=str) == sorted(rows_of_spark(b), key=str)


def test_daily_user_counts(spark, tmp_path):
    out, ck = str(tmp_path / "totals"), str(tmp_path / "ck")
    recs = _drain_twice(spark, tmp_path, lambda r: jobs.run_ad_user_daily_clicks(r, out, ck, {"availableNow": True}))
    got = jobs.user_click_store(out).read(spark).drop("epoch")
    assert same(got, ads.ad_user_daily_clicks(recs))


def test_top_ads_snapshot(spark, tmp_path):
    tot, out, ck = str(tmp_path / "t"), str(tmp_path / "r"), str(tmp_path / "ck")
    recs = _drain_twice(spark, tmp_path,
                        lambda r: jobs.run_top_ads_per_area(r, tot, out, ck, 3, None, {"availableNow": True}))
    got = jobs.ranking_store(out).read(spark).drop("epoch")
    assert same(got, ads.top_ads_per_area(recs, 3))


def test_click_buckets(spark, tmp_path):
    out, ck = str(tmp_path / "b"), str(tmp_path / "ck")
    recs = _drain_twice(spark, tmp_path, lambda r: jobs.run_click_buckets(r, out, ck, 10, {"availableNow": True}))
    assert same(jobs.bucket_store(out).read(spark).drop("epoch"), ads.click_buckets(recs, 10))



def test_late_click_report(spark, tmp_path):
    out, ck = str(tmp_path / "late"), str(tmp_path / "ck")
    recs = _drain_twice(spark, tmp_path, lambda r: jobs.run_late_click_report(r, out, ck, {"availableNow": True}))
    got = jobs.late_click_store(out).read(spark).drop("epoch")
    assert same(got, ads.late_click_report(recs))


def test_state_partitions_are_fixed_in_the_checkpoint(spark, tmp_path):
    out, ck = str(tmp_path / "b"), str(tmp_path / "ck")
    before = spark.conf.get(jobs.SHUFFLE_PARTITIONS)
    assert before != "3"
    starts = []

    def start(raw):
        # Only the first run sets the count; the restart runs with the session's own setting.
        def run():
            return jobs.run_click_buckets(raw, out, ck, 10, {"availableNow": True})

        starts.append(raw)
        if len(starts) > 1:
            return run()
        with jobs.state_partitions(spark, 3):
            return run()

    recs = _drain_twice(spark, tmp_path, start)
    assert spark.conf.get(jobs.SHUFFLE_PARTITIONS) == before
    offsets = sorted((tmp_path / "ck" / "offsets").glob("[0-9]*"), key=lambda f: int(f.name))
    assert offsets
    for f in offsets:
        meta = json.loads(f.read_text().splitlines()[1])
        assert meta["conf"][jobs.SHUFFLE_PARTITIONS] == "3"
    assert same(jobs.bucket_store(out).read(spark).drop("epoch"), ads.click_buckets(recs, 10))

def test_arrival_trend_counts_each_record_in_six_windows(spark, tmp_path):
    out, ck = str(tmp_path / "w"), str(tmp_path / "ck")
    recs = _drain_twice(spark, tmp_path, lambda r: jobs.run_arrival_click_trend(r, out, ck,
                                                                              trigger={"availableNow": True}))
    total = jobs.trend_store(out).read(spark).agg(F.sum("clicks")).first()[0]
    assert total == 6 * recs.count()
    for file in (tmp_path / "w").rglob("*.parquet"):
        rows = [tuple(r) for r in spark.read.parquet(str(file)).select("window_start", "bucket").collect()]
        assert rows == sorted(rows)


def test_watermarked_trend_leaves_out_late_clicks(spark, tmp_path):
    arrivals = [1_546_300_800_000 + m * 60_000 for m in (0, 5, 20, 90)]
    # Delays of 0, 10 and 11 minutes, then a click that moves the watermark on.
    clicks = list(zip(arrivals, (0, 10, 11, 0)))
    rows = [(arrival, 0, i, f"{arrival - late * 60_000} north c1 u{i} 1") for i, (arrival, late) in enumerate(clicks)]
    topic, out = str(tmp_path / "topic"), str(tmp_path / "out")
    (spark.createDataFrame(rows, "ms long, kafka_partition int, kafka_offset long, line string")
     .select(F.timestamp_millis("ms").alias("arrival_time"), *[F.col(f.name).cast(f.dataType) for f in schemas.ADS_LOG
                                                               if f.name != "arrival_time"])
     .coalesce(1).write.parquet(topic))
    query = jobs.run_watermarked_click_trend(read_ad_stream(spark, topic), out, str(tmp_path / "ck"),
                                             trigger={"availableNow": True})
    query.awaitTermination()
    buckets = {r.bucket for r in spark.read.parquet(out).select(F.unix_millis("bucket").alias("bucket")).collect()}
    assert buckets == {arrivals[0], arrivals[1] - 600_000}


def test_geo_counters_on_top_of_prior(spark, tmp_path):
    prior = spark.createDataFrame([("2019-01-01_north_c1_1", "10"), ("2018-12-31_north_c1_1", "7")],
                                  schemas.AREA_CITY_AD_COUNTER)
    out, ck = str(tmp_path / "c"), str(tmp_path / "ck")
    recs = _drain_twice(spark, tmp_path,
                        lambda r: jobs.run_area_city_ad_counters(r, prior, out, ck, {"availableNow": True}))
    got = {r.counter_field: r.counter_value for r in jobs.geo_counter_store(out).read(spark).collect()}
    want = {r.counter_field: r.counter_value for r in ads.geo_counter_fields(ads.ad_geo_daily_clicks(recs)).collect()}
    want["2019-01-01_north_c1_1"] = want.get("2019-01-01_north_c1_1", 0) + 10
    want["2018-12-31_north_c1_1"] = want.get("2018-12-31_north_c1_1", 0) + 7
    assert got == want


def test_ingest_splits_records_and_quarantine(spark, tmp_path):
    rec, bad, ck = str(tmp_path / "rec"), str(tmp_path / "bad"), str(tmp_path / "ck")
    recs = _drain_twice(spark, tmp_path, lambda r: jobs.run_ad_log_ingest(r, rec, bad, ck, {"availableNow": True}))
    got = spark.read.parquet(rec).select(*ads.RECORD_COLUMNS)
    assert same(got, recs.select(*ads.RECORD_COLUMNS))
    assert sorted(r.reason for r in spark.read.parquet(bad).collect()) == ["bad_time", "too_few_fields"]


@pytest.mark.parametrize("inclusive", [True, False])
def test_stream_detect_blacklist(spark, tmp_path, inclusive):
    out, ck = str(tmp_path / "bl"), str(tmp_path / "ck")
    recs = _drain_twice(spark, tmp_path,
                        lambda r: jobs.run_detect_blacklist(r, out, ck, 5, inclusive, {"availableNow": True}))
    got = spark.read.parquet(out)
    assert got.count() == got.distinct().count()
    assert same(got.select("user_id"), ads.detect_blacklist(recs, 5, inclusive))


def test_ingested_records_feed_the_batch_operators(spark, tmp_path):
    from clicklens.sources.tables import read_ad_records
    rec, bad, ck = str(tmp_path / "rec"), str(tmp_path / "bad"), str(tmp_path / "ck")
    recs = _drain_twice(spark, tmp_path, lambda r: jobs.run_ad_log_ingest(r, rec, bad, ck, {"availableNow": True}))
    assert same(ads.ad_user_daily_clicks(read_ad_records(spark, rec)), ads.ad_user_daily_clicks(recs))
