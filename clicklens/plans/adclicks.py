"""Batch analyses of the ad-click topic, as jobs over a folder of tables.

Each ``*_SQL`` constant states the same result in DuckDB SQL over views named
after the input tables; the tests compare the job with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicklens.operators import ads
from clicklens.operators import blacklist as bl
from clicklens.sources.tables import read_ads_log, read_table

# Parsed click records: one per (kafka_partition, kafka_offset); the line splits
# at single spaces into at least 5 fields, the first a signed integer of epoch ms.
RECORDS_CTE = """
src AS (SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM ads_log),
sp AS (SELECT *, string_split(line, ' ') AS f FROM src),
pr AS (SELECT *, CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS ms FROM sp),
rec AS (
  SELECT kafka_partition, kafka_offset, arrival_time,
         CAST(floor(epoch_ms(arrival_time) / 5000) AS BIGINT) AS batch_id,
         epoch_ms(ms) AS event_time, ms, f[2] AS area, f[3] AS city, f[4] AS user_id, f[5] AS ad_id,
         CAST(epoch_ms(ms) AS DATE) AS date
  FROM pr WHERE len(f) >= 5 AND ms IS NOT NULL)"""

# The replayed blacklist loop: running counts per (user, day, ad) over arrival
# batches of users not banned initially; a user's ban batch is the first batch
# where one reaches 100, and records are admitted through that batch.
ENFORCE_CTE = RECORDS_CTE + """,
el AS (SELECT * FROM rec WHERE user_id NOT IN (SELECT user_id FROM ad_blacklist)),
pb AS (SELECT user_id, date, ad_id, batch_id, count(*) AS n FROM el GROUP BY ALL),
cum AS (SELECT *, sum(n) OVER (PARTITION BY user_id, date, ad_id ORDER BY batch_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total FROM pb),
ban AS (SELECT user_id, min(batch_id) AS banned_batch FROM cum WHERE total >= 100 GROUP BY user_id),
adm AS (SELECT el.* FROM el LEFT JOIN ban USING (user_id)
        WHERE ban.banned_batch IS NULL OR el.batch_id <= ban.banned_batch)"""

RECORD_COLS = "kafka_partition, kafka_offset, arrival_time, batch_id, event_time, area, city, user_id, ad_id"

AD_LOG_INGEST_SQL = f"WITH {RECORDS_CTE} SELECT {RECORD_COLS} FROM rec"

AD_LINE_QUARANTINE_SQL = f"""
WITH {RECORDS_CTE}
SELECT kafka_partition, kafka_offset, arrival_time, line,
       CASE WHEN len(f) < 5 THEN 'too_few_fields' ELSE 'bad_time' END AS reason
FROM pr WHERE len(f) < 5 OR ms IS NULL
"""

AD_USER_DAILY_CLICKS_SQL = f"""
WITH {RECORDS_CTE} SELECT date, ad_id, user_id, count(*) AS clicks FROM rec GROUP BY ALL
"""

DETECT_BLACKLIST_SQL = f"""
WITH {RECORDS_CTE},
c AS (SELECT date, ad_id, user_id, count(*) AS clicks FROM rec GROUP BY ALL)
SELECT DISTINCT user_id FROM c WHERE clicks >= 100
"""

DETECT_BLACKLIST_STRICT_SQL = DETECT_BLACKLIST_SQL.replace("clicks >= 100", "clicks > 100")

ENFORCE_BLACKLIST_SQL = f"""
WITH {ENFORCE_CTE}
SELECT kafka_partition, kafka_offset, batch_id, event_time, area, city, user_id, ad_id FROM adm
"""

BAN_EVENTS_SQL = f"""
WITH {ENFORCE_CTE},
hit AS (SELECT c.* FROM cum c JOIN ban b ON b.user_id = c.user_id AND c.batch_id = b.banned_batch
        WHERE c.total >= 100)
SELECT user_id, batch_id AS banned_batch, date, ad_id, total AS count_at_ban FROM hit
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY total DESC, date, ad_id) = 1
"""

ADMITTED_GEO_DAILY_CLICKS_SQL = f"""
WITH {ENFORCE_CTE}
SELECT date, area, city, ad_id, count(*) AS clicks FROM adm GROUP BY ALL
"""

AD_GEO_DAILY_CLICKS_SQL = f"""
WITH {RECORDS_CTE} SELECT date, area, city, ad_id, count(*) AS clicks FROM rec GROUP BY ALL
"""

AD_AREA_DAILY_CLICKS_SQL = f"""
WITH {RECORDS_CTE} SELECT date, area, ad_id, count(*) AS clicks FROM rec GROUP BY ALL
"""

TOP_ADS_CTE = RECORDS_CTE + """,
ac AS (SELECT date, area, ad_id, count(*) AS clicks FROM rec GROUP BY ALL),
top AS (SELECT *, CAST(row_number() OVER (PARTITION BY date, area ORDER BY clicks DESC, ad_id) AS INTEGER) AS rank
        FROM ac QUALIFY rank <= 3)"""

TOP_ADS_PER_AREA_SQL = f"WITH {TOP_ADS_CTE} SELECT date, area, ad_id, clicks, rank FROM top"

TOP_ADS_JSON_SQL = f"""
WITH {TOP_ADS_CTE}
SELECT date, area, '{{' || string_agg(CAST(to_json(ad_id) AS VARCHAR) || ':' || clicks, ',' ORDER BY rank) || '}}'
       AS ads_json
FROM top GROUP BY date, area
"""

TOP_ADS_JSON_ARRAY_SQL = f"""
WITH {TOP_ADS_CTE}
SELECT date, area,
       '[' || string_agg('{{' || CAST(to_json(ad_id) AS VARCHAR) || ':' || clicks || '}}', ',' ORDER BY rank) || ']'
       AS ads_json
FROM top GROUP BY date, area
"""

EXCLUDE_BLACKLISTED_CLICKS_SQL = f"""
WITH {RECORDS_CTE}
SELECT {RECORD_COLS} FROM rec WHERE user_id NOT IN (SELECT user_id FROM ad_blacklist)
"""

DAILY_AD_REACH_SQL = f"""
WITH {RECORDS_CTE}
SELECT date, area, ad_id, count(*) AS clicks, count(DISTINCT user_id) AS users FROM rec GROUP BY ALL
"""

HEAVY_HITTER_ADS_SQL = f"""
WITH {RECORDS_CTE},
ac AS (SELECT date, area, ad_id, count(*) AS clicks FROM rec GROUP BY ALL),
t AS (SELECT *, CAST(sum(clicks) OVER (PARTITION BY date, area) AS BIGINT) AS total FROM ac)
SELECT date, area, ad_id, clicks AS clicks_est, total FROM t WHERE clicks >= total * 0.05
"""

GEO_COUNTER_EXPORT_SQL = f"""
WITH {RECORDS_CTE},
g AS (SELECT date, area, city, ad_id, count(*) AS clicks FROM rec GROUP BY ALL)
SELECT strftime(date, '%Y-%m-%d') || '_' || area || '_' || city || '_' || ad_id AS counter_field,
       clicks AS counter_value FROM g
"""

AD_USER_COUNTER_EXPORT_SQL = f"""
WITH {RECORDS_CTE},
g AS (SELECT date, ad_id, user_id, count(*) AS clicks FROM rec GROUP BY ALL)
SELECT strftime(date, '%Y-%m-%d') || '_' || ad_id || '_' || user_id AS counter_field,
       clicks AS counter_value FROM g
"""

BLACKLIST_MERGE_SQL = f"""
WITH {RECORDS_CTE},
c AS (SELECT date, ad_id, user_id, count(*) AS clicks FROM rec GROUP BY ALL),
d AS (SELECT DISTINCT user_id FROM c WHERE clicks >= 100)
SELECT DISTINCT user_id, 'initial' AS source FROM ad_blacklist
UNION ALL
SELECT user_id, 'detected' FROM d WHERE user_id NOT IN (SELECT user_id FROM ad_blacklist)
"""

READ_GEO_COUNTER_SQL = """
SELECT TRY_CAST(string_split(counter_field, '_')[1] AS DATE) AS date,
       string_split(counter_field, '_')[2] AS area,
       string_split(counter_field, '_')[3] AS city,
       string_split(counter_field, '_')[4] AS ad_id,
       TRY_CAST(counter_value AS BIGINT) AS clicks
FROM area_city_ad_counter
"""

CLICK_BUCKETS_SQL = f"""
WITH {RECORDS_CTE}
SELECT epoch_ms(CAST(floor(ms / 10000) AS BIGINT) * 10000) AS bucket, count(*) AS clicks FROM rec GROUP BY 1
"""

CLICK_BUCKETS_1S_SQL = f"""
WITH {RECORDS_CTE}
SELECT epoch_ms(CAST(floor(ms / 1000) AS BIGINT) * 1000) AS bucket, count(*) AS clicks FROM rec GROUP BY 1
"""

CLICK_TREND_SQL = f"""
WITH {RECORDS_CTE},
b AS (SELECT CAST(floor(ms / 10000) AS BIGINT) * 10000 AS b, count(*) AS clicks FROM rec GROUP BY 1),
w AS (SELECT b, clicks, b - k * 10000 AS s FROM b, (SELECT unnest(range(0, 6)) AS k))
SELECT epoch_ms(s) AS window_start, epoch_ms(s + 60000) AS window_end, epoch_ms(b) AS bucket, clicks FROM w
"""

# A click is repeated if the same user's admitted click before it on the same ad is at most a minute older.
AD_BILLING_SQL = f"""
WITH {ENFORCE_CTE},
g AS (SELECT date, ad_id, ms - lag(ms) OVER (PARTITION BY user_id, ad_id ORDER BY ms) <= 60000 AS repeated FROM adm),
a AS (SELECT date, ad_id, count(*) AS admitted, count(*) FILTER (repeated) AS repeated FROM g GROUP BY ALL),
c AS (SELECT date, ad_id, count(*) AS clicks FROM rec GROUP BY ALL)
SELECT date, ad_id, clicks, clicks - coalesce(admitted, 0) AS banned, coalesce(repeated, 0) AS repeated,
       coalesce(admitted, 0) - coalesce(repeated, 0) AS billable
FROM c LEFT JOIN a USING (date, ad_id)
"""

LATE_CLICK_REPORT_SQL = f"""
WITH {RECORDS_CTE}
SELECT date, count(*) AS clicks,
       count(*) FILTER (WHERE floor(epoch_ms(arrival_time) / 86400000) > floor(ms / 86400000)) AS late_clicks,
       max(epoch_ms(arrival_time) - ms) AS max_delay_ms
FROM rec GROUP BY date
"""


# Record columns the daily counters need.
USER_AD = ("event_time", "ad_id", "user_id")
GEO = ("event_time", "area", "city", "ad_id")
AREA_AD = ("event_time", "area", "ad_id")
# Those that the blacklist loop needs; all but the arrival time for its admitted records.
BATCH_USER_AD = ("batch_id", *USER_AD)
ADMITTED = ("batch_id", "event_time", "area", "city", "user_id", "ad_id")


def records(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    """Parsed records; with ``columns``, only those (plus partition and offset) are kept."""
    return ads.ad_records(read_ads_log(spark, base), columns=list(columns) if columns else None)


def _blacklist(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "ad_blacklist")


def ad_line_quarantine(spark: SparkSession, base: str) -> DataFrame:
    return ads.ad_line_quarantine(read_ads_log(spark, base))


def ad_records(spark: SparkSession, base: str) -> DataFrame:
    return records(spark, base).select(*ads.RECORD_COLUMNS)


def ad_user_daily_clicks(spark: SparkSession, base: str) -> DataFrame:
    return ads.ad_user_daily_clicks(records(spark, base, *USER_AD))


def detect_blacklist(spark: SparkSession, base: str) -> DataFrame:
    return ads.detect_blacklist(records(spark, base, *USER_AD), 100, inclusive=True)


def detect_blacklist_strict(spark: SparkSession, base: str) -> DataFrame:
    return ads.detect_blacklist(records(spark, base, *USER_AD), 100, inclusive=False)


def enforce_blacklist(spark: SparkSession, base: str) -> DataFrame:
    return bl.enforce_blacklist(records(spark, base, *ADMITTED), _blacklist(spark, base), 100)


def ban_events(spark: SparkSession, base: str) -> DataFrame:
    return bl.ban_events(records(spark, base, *BATCH_USER_AD), _blacklist(spark, base), 100)


def admitted_geo_daily_clicks(spark: SparkSession, base: str) -> DataFrame:
    admitted = bl.enforce_blacklist(records(spark, base, *ADMITTED), _blacklist(spark, base), 100)
    return ads.ad_geo_daily_clicks(admitted)


def ad_geo_daily_clicks(spark: SparkSession, base: str) -> DataFrame:
    return ads.ad_geo_daily_clicks(records(spark, base, *GEO))


def ad_area_daily_clicks(spark: SparkSession, base: str) -> DataFrame:
    return ads.ad_area_daily_clicks(records(spark, base, *AREA_AD))


def top_ads_per_area(spark: SparkSession, base: str) -> DataFrame:
    return ads.top_ads_per_area(records(spark, base, *AREA_AD), 3)


def top_ads_json(spark: SparkSession, base: str) -> DataFrame:
    return ads.top_ads_json(records(spark, base, *AREA_AD), 3, "object")


def top_ads_json_array(spark: SparkSession, base: str) -> DataFrame:
    return ads.top_ads_json(records(spark, base, *AREA_AD), 3, "array")


def exclude_blacklisted_clicks(spark: SparkSession, base: str) -> DataFrame:
    return ads.exclude_users(records(spark, base), _blacklist(spark, base)).select(*ads.RECORD_COLUMNS)


def daily_ad_reach(spark: SparkSession, base: str) -> DataFrame:
    return ads.daily_ad_reach(records(spark, base, "event_time", "area", "ad_id", "user_id"))


def approx_daily_unique_clickers(spark: SparkSession, base: str) -> DataFrame:
    return ads.approx_daily_unique_clickers(records(spark, base, "event_time", "area", "user_id"))


def approx_heavy_hitter_ads(spark: SparkSession, base: str) -> DataFrame:
    return ads.heavy_hitter_ads(records(spark, base, *AREA_AD), 0.05)


def geo_counter_export(spark: SparkSession, base: str) -> DataFrame:
    return ads.geo_counter_fields(ads.ad_geo_daily_clicks(records(spark, base, *GEO)))


def ad_user_counter_export(spark: SparkSession, base: str) -> DataFrame:
    return ads.ad_user_counter_fields(ads.ad_user_daily_clicks(records(spark, base, *USER_AD)))


def blacklist_merge(spark: SparkSession, base: str) -> DataFrame:
    return bl.blacklist_merge(records(spark, base, *USER_AD), _blacklist(spark, base), 100)


def read_geo_counter(spark: SparkSession, base: str) -> DataFrame:
    return ads.read_geo_counter(read_table(spark, base, "area_city_ad_counter"))


def click_buckets(spark: SparkSession, base: str) -> DataFrame:
    return ads.click_buckets(records(spark, base, "event_time"), 10)


def click_buckets_1s(spark: SparkSession, base: str) -> DataFrame:
    return ads.click_buckets(records(spark, base, "event_time"), 1)


def click_trend(spark: SparkSession, base: str) -> DataFrame:
    return ads.click_trend(records(spark, base, "event_time"), 60, 10, 10)


def late_click_report(spark: SparkSession, base: str) -> DataFrame:
    return ads.late_click_report(records(spark, base, "arrival_time", "event_time"))


def ad_billing_job(spark: SparkSession, base: str) -> DataFrame:
    """Per day and ad, the clicks that its advertiser pays for, and those of banned users and quick repeats."""
    return bl.ad_billing(records(spark, base, *ADMITTED), _blacklist(spark, base))
