"""Streaming jobs run over a folder of tables until the topic is drained.

Each function reads ``ads_log`` as a stream, runs the job with an
``availableNow`` trigger in a fresh working folder under the session's
checkpoint folder, waits for it to finish and returns the job's stored result.
Run again on the same folder, a job resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.plans.adclicks import (ADMITTED_GEO_DAILY_CLICKS_SQL, AD_LOG_INGEST_SQL as INGESTED_RECORDS_SQL, AD_USER_DAILY_CLICKS_SQL,
                                      CLICK_BUCKETS_SQL, DETECT_BLACKLIST_SQL, ENFORCE_BLACKLIST_SQL, ENFORCE_CTE,
                                      LATE_CLICK_REPORT_SQL, RECORDS_CTE, TOP_ADS_CTE, TOP_ADS_PER_AREA_SQL)
from clicklens.session import new_work_dir
from clicklens.sources.tables import table_path
from clicklens.streaming import blacklist as loop
from clicklens.streaming import jobs
from clicklens.streaming.source import read_ad_stream
from clicklens.streaming.store import Store, read_blacklist

DRAIN = {"availableNow": True}

AD_LOG_INGEST_SQL = INGESTED_RECORDS_SQL
STREAM_AD_USER_DAILY_CLICKS_SQL = AD_USER_DAILY_CLICKS_SQL
STREAM_DETECT_BLACKLIST_SQL = DETECT_BLACKLIST_SQL
STREAM_TOP_ADS_PER_AREA_SQL = TOP_ADS_PER_AREA_SQL
STREAM_CLICK_BUCKETS_SQL = CLICK_BUCKETS_SQL
STREAM_ENFORCE_BLACKLIST_SQL = ENFORCE_BLACKLIST_SQL
STREAM_LATE_CLICK_REPORT_SQL = LATE_CLICK_REPORT_SQL
ADMITTED_CLICKS_STREAM_JOB_SQL = ADMITTED_GEO_DAILY_CLICKS_SQL

BLACKLIST_STREAM_JOB_SQL = f"""
WITH {ENFORCE_CTE}
SELECT user_id, CAST(NULL AS BIGINT) AS banned_batch FROM ad_blacklist
UNION ALL SELECT user_id, banned_batch FROM ban
"""

AREA_CITY_AD_STREAM_JOB_SQL = f"""
WITH {RECORDS_CTE},
g AS (SELECT strftime(date, '%Y-%m-%d') || '_' || area || '_' || city || '_' || ad_id AS counter_field,
             count(*) AS n FROM rec GROUP BY ALL),
p AS (SELECT counter_field, CAST(counter_value AS BIGINT) AS v FROM area_city_ad_counter)
SELECT counter_field, CAST(coalesce(p.v, 0) + coalesce(g.n, 0) AS BIGINT) AS counter_value
FROM g FULL OUTER JOIN p USING (counter_field)
"""

AREA_TOP3_ADS_STREAM_JOB_SQL = f"""
WITH {TOP_ADS_CTE}
SELECT strftime(date, '%Y-%m-%d') AS date, area,
       '{{' || string_agg(CAST(to_json(ad_id) AS VARCHAR) || ':' || clicks, ',' ORDER BY rank) || '}}' AS ads_json
FROM top GROUP BY date, area
"""

AD_CLICK_TREND_STREAM_JOB_SQL = f"""
WITH {RECORDS_CTE},
w AS (SELECT CAST(floor(epoch_ms(arrival_time) / 10000) AS BIGINT) * 10000 - k * 10000 AS s,
             CAST(floor(ms / 10000) AS BIGINT) * 10000 AS b
      FROM rec, (SELECT unnest(range(0, 6)) AS k))
SELECT epoch_ms(s) AS window_start, epoch_ms(s + 60000) AS window_end, epoch_ms(b) AS bucket, count(*) AS clicks
FROM w GROUP BY s, b
"""


def _stream(spark: SparkSession, base: str) -> DataFrame:
    return read_ad_stream(spark, table_path(base, "ads_log"))


def _stored(spark: SparkSession, kept: Store) -> DataFrame:
    return kept.read(spark).drop("epoch")


def _drain(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def ad_log_ingest(spark: SparkSession, base: str) -> DataFrame:
    work = new_work_dir(spark, "ad_log_ingest")
    _drain(jobs.run_ad_log_ingest(_stream(spark, base), f"{work}/records", f"{work}/quarantine",
                                  f"{work}/checkpoint", DRAIN))
    return spark.read.parquet(f"{work}/records").select(
        "kafka_partition", "kafka_offset", "arrival_time", "batch_id", "event_time",
        "area", "city", "user_id", "ad_id")


def stream_ad_user_daily_clicks(spark: SparkSession, base: str) -> DataFrame:
    work = new_work_dir(spark, "ad_user_daily_clicks")
    _drain(jobs.run_ad_user_daily_clicks(_stream(spark, base), f"{work}/totals", f"{work}/checkpoint", DRAIN))
    return _stored(spark, jobs.user_click_store(f"{work}/totals"))


def stream_detect_blacklist(spark: SparkSession, base: str) -> DataFrame:
    work = new_work_dir(spark, "detect_blacklist")
    _drain(jobs.run_detect_blacklist(_stream(spark, base), f"{work}/blacklist", f"{work}/checkpoint",
                                     100, True, DRAIN))
    return read_blacklist(spark, f"{work}/blacklist")


def area_city_ad_stream_job(spark: SparkSession, base: str) -> DataFrame:
    work = new_work_dir(spark, "area_city_ad_counter")
    prior = spark.read.parquet(table_path(base, "area_city_ad_counter"))
    _drain(jobs.run_area_city_ad_counters(_stream(spark, base), prior, f"{work}/counters",
                                          f"{work}/checkpoint", DRAIN))
    return _stored(spark, jobs.geo_counter_store(f"{work}/counters"))


def stream_top_ads_per_area(spark: SparkSession, base: str) -> DataFrame:
    work = new_work_dir(spark, "top_ads_per_area")
    _drain(jobs.run_top_ads_per_area(_stream(spark, base), f"{work}/totals", f"{work}/ranking",
                                     f"{work}/checkpoint", 3, None, DRAIN))
    return _stored(spark, jobs.ranking_store(f"{work}/ranking"))


def area_top3_ads_stream_job(spark: SparkSession, base: str) -> DataFrame:
    work = new_work_dir(spark, "area_top3_ads")
    _drain(jobs.run_top_ads_per_area(_stream(spark, base), f"{work}/totals", f"{work}/snapshot",
                                     f"{work}/checkpoint", 3, "object", DRAIN))
    return _stored(spark, jobs.ranking_json_store(f"{work}/snapshot")).select(
        F.date_format("date", "yyyy-MM-dd").alias("date"), "area", "ads_json")


def stream_click_buckets(spark: SparkSession, base: str) -> DataFrame:
    work = new_work_dir(spark, "click_buckets")
    _drain(jobs.run_click_buckets(_stream(spark, base), f"{work}/totals", f"{work}/checkpoint", 10, DRAIN))
    return _stored(spark, jobs.bucket_store(f"{work}/totals"))


def stream_late_click_report(spark: SparkSession, base: str) -> DataFrame:
    work = new_work_dir(spark, "late_click_report")
    _drain(jobs.run_late_click_report(_stream(spark, base), f"{work}/report", f"{work}/checkpoint", DRAIN))
    return _stored(spark, jobs.late_click_store(f"{work}/report"))


def ad_click_trend_stream_job(spark: SparkSession, base: str) -> DataFrame:
    work = new_work_dir(spark, "arrival_click_trend")
    _drain(jobs.run_arrival_click_trend(_stream(spark, base), f"{work}/trend", f"{work}/checkpoint",
                                        trigger=DRAIN))
    return _stored(spark, jobs.trend_store(f"{work}/trend")).orderBy("window_start", "bucket")


def click_trend_watermarked(spark: SparkSession, base: str) -> DataFrame:
    work = new_work_dir(spark, "watermarked_click_trend")
    _drain(jobs.run_watermarked_click_trend(_stream(spark, base), f"{work}/trend", f"{work}/checkpoint",
                                            trigger=DRAIN))
    return spark.read.parquet(f"{work}/trend").select("window_start", "window_end", "bucket", "clicks")


def _run_loop(spark: SparkSession, base: str, totals: bool = False) -> str:
    work = new_work_dir(spark, "blacklist_loop")
    _drain(loop.run_blacklist_loop(_stream(spark, base), f"{work}/state", f"{work}/checkpoint",
                                   table_path(base, "ad_blacklist"), 100, True, DRAIN, totals=totals))
    return work


def blacklist_stream_job(spark: SparkSession, base: str) -> DataFrame:
    work = _run_loop(spark, base)
    return loop.blacklist(spark, f"{work}/state", table_path(base, "ad_blacklist"))


def stream_enforce_blacklist(spark: SparkSession, base: str) -> DataFrame:
    work = _run_loop(spark, base)
    return loop.admitted_records(spark, f"{work}/state")


def admitted_clicks_stream_job(spark: SparkSession, base: str) -> DataFrame:
    """Daily clicks per area, city and ad without those of banned users, kept by the loop that bans them."""
    work = _run_loop(spark, base, totals=True)
    return loop.admitted_totals(spark, f"{work}/state")


def blacklist_manual_unban(spark: SparkSession, base: str) -> DataFrame:
    """Run the loop, then lift the ban of the first user it banned (smallest id as text).

    Returns the blacklist after the unban; the user stays off it until a later
    over-limit click bans them again.
    """
    work = _run_loop(spark, base)
    state = f"{work}/state"
    banned = loop.blacklist(spark, state, table_path(base, "ad_blacklist"))
    first = banned.where(F.col("banned_batch").isNotNull()).agg(F.min("user_id").alias("user_id"))
    loop.unban_users(spark, state, first.where(F.col("user_id").isNotNull()))
    return loop.blacklist(spark, state, table_path(base, "ad_blacklist"))
