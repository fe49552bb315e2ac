"""Batch analyses of the action log, as jobs over a folder of tables.

Each ``*_SQL`` constant states the same result in DuckDB SQL over views named
after the input tables; the tests compare the job with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicklens.operators import actions as act
from clicklens.operators import categories as cat
from clicklens.operators import pages, sessions
from clicklens.operators.validation import action_validation_report as _validation
from clicklens.sources.tables import read_actions, read_table

# Category events: a click row gives its click id; else each non-empty token of
# a non-null order list; else each token of a non-null pay list.
EVENTS_CTE = """
ev AS (
  SELECT date, session_id, action_time, city_id, 'click' AS kind,
         CAST(click_category_id AS VARCHAR) AS category_id
  FROM user_visit_action
  WHERE click_category_id IS NOT NULL AND click_category_id <> -1
  UNION ALL
  SELECT date, session_id, action_time, city_id, 'order' AS kind, t AS category_id
  FROM (SELECT *, unnest(string_split(order_category_ids, ',')) AS t FROM user_visit_action
        WHERE (click_category_id IS NULL OR click_category_id = -1) AND order_category_ids IS NOT NULL)
  WHERE t <> ''
  UNION ALL
  SELECT date, session_id, action_time, city_id, 'pay' AS kind, t AS category_id
  FROM (SELECT *, unnest(string_split(pay_category_ids, ',')) AS t FROM user_visit_action
        WHERE (click_category_id IS NULL OR click_category_id = -1) AND order_category_ids IS NULL
          AND pay_category_ids IS NOT NULL)
  WHERE t <> ''
)"""

KIND_COUNTS = """count(*) FILTER (WHERE kind = 'click') AS click_count,
       count(*) FILTER (WHERE kind = 'order') AS order_count,
       count(*) FILTER (WHERE kind = 'pay') AS pay_count"""

# Each action with the next action of its session (action time, then page id).
NEXT_CTE = """
nx AS (
  SELECT session_id, page_id, strptime(action_time, '%Y-%m-%d %H:%M:%S') AS ts,
         lead(page_id) OVER w AS next_page,
         lead(strptime(action_time, '%Y-%m-%d %H:%M:%S')) OVER w AS next_ts
  FROM user_visit_action
  WINDOW w AS (PARTITION BY session_id ORDER BY action_time, page_id)
)"""

CATEGORY_ACTION_COUNTS_SQL = f"""
WITH {EVENTS_CTE}
SELECT category_id, {KIND_COUNTS} FROM ev GROUP BY category_id
"""

TOP_CATEGORIES_SQL = f"""
WITH {EVENTS_CTE},
c AS (SELECT category_id, {KIND_COUNTS} FROM ev GROUP BY category_id)
SELECT category_id, click_count, order_count, pay_count,
       CAST(row_number() OVER (ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id) AS INTEGER) AS rank
FROM c QUALIFY rank <= 10
"""

TOP_SESSIONS_PER_CATEGORY_SQL = f"""
WITH {EVENTS_CTE},
c AS (SELECT category_id, {KIND_COUNTS} FROM ev GROUP BY category_id),
top AS (SELECT category_id FROM c
        QUALIFY row_number() OVER (ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id) <= 10),
s AS (SELECT CAST(click_category_id AS VARCHAR) AS category_id, session_id, count(*) AS click_count
      FROM user_visit_action WHERE click_category_id IS NOT NULL AND click_category_id <> -1
      GROUP BY 1, 2)
SELECT category_id, session_id, click_count,
       CAST(row_number() OVER (PARTITION BY category_id ORDER BY click_count DESC, session_id) AS INTEGER) AS rank
FROM s WHERE category_id IN (SELECT category_id FROM top) QUALIFY rank <= 10
"""

DAILY_CATEGORY_COUNTS_SQL = f"""
WITH {EVENTS_CTE}
SELECT CAST(date AS DATE) AS date, category_id, {KIND_COUNTS} FROM ev GROUP BY 1, 2
"""

PAGE_VISIT_COUNTS_SQL = """
SELECT page_id, count(*) AS visits FROM user_visit_action WHERE page_id IN (1, 2, 3, 4, 5, 6, 7) GROUP BY page_id
"""

PATH_HOPS = "(from_page, to_page) IN ((1, 2), (2, 3), (3, 4), (4, 5), (5, 6), (6, 7))"

PAGE_TRANSITION_COUNTS_SQL = f"""
WITH {NEXT_CTE}
SELECT page_id AS from_page, next_page AS to_page, count(*) AS transitions
FROM nx WHERE next_page IS NOT NULL AND (page_id, next_page) IN ((1, 2), (2, 3), (3, 4), (4, 5), (5, 6), (6, 7))
GROUP BY 1, 2
"""

ALL_PAGE_TRANSITION_COUNTS_SQL = f"""
WITH {NEXT_CTE}
SELECT page_id AS from_page, next_page AS to_page, count(*) AS transitions
FROM nx WHERE next_page IS NOT NULL GROUP BY 1, 2
"""

PAGE_CONVERSION_SQL = f"""
WITH {NEXT_CTE},
t AS (SELECT page_id AS from_page, next_page AS to_page, count(*) AS transitions
      FROM nx WHERE next_page IS NOT NULL AND (page_id, next_page) IN ((1, 2), (2, 3), (3, 4), (4, 5), (5, 6), (6, 7))
      GROUP BY 1, 2),
v AS (SELECT page_id, count(*) AS visits FROM user_visit_action GROUP BY page_id)
SELECT from_page, to_page, transitions, visits, transitions / visits AS rate,
       transitions / visits * 100.0 AS rate_pct
FROM t JOIN v ON v.page_id = t.from_page
"""

ALL_PAGE_CONVERSION_SQL = f"""
WITH {NEXT_CTE},
t AS (SELECT page_id AS from_page, next_page AS to_page, count(*) AS transitions
      FROM nx WHERE next_page IS NOT NULL GROUP BY 1, 2),
v AS (SELECT page_id, count(*) AS visits FROM user_visit_action GROUP BY page_id)
SELECT from_page, to_page, transitions, visits, transitions / visits AS rate
FROM t JOIN v ON v.page_id = t.from_page
"""

PAGE_DWELL_SQL = f"""
WITH {NEXT_CTE}
SELECT session_id, page_id, ts AS action_time, epoch_ms(next_ts) - epoch_ms(ts) AS dwell_ms
FROM nx WHERE next_ts IS NOT NULL
"""

AVG_PAGE_DWELL_SQL = f"""
WITH {NEXT_CTE}
SELECT page_id, CAST(sum(epoch_ms(next_ts) - epoch_ms(ts)) AS BIGINT) // count(*) AS avg_dwell_ms
FROM nx WHERE next_ts IS NOT NULL GROUP BY page_id
"""

SESSION_SUMMARY_SQL = """
SELECT session_id, min(user_id) AS user_id,
       min(strptime(action_time, '%Y-%m-%d %H:%M:%S')) AS first_time,
       max(strptime(action_time, '%Y-%m-%d %H:%M:%S')) AS last_time,
       CAST((epoch_ms(max(strptime(action_time, '%Y-%m-%d %H:%M:%S')))
             - epoch_ms(min(strptime(action_time, '%Y-%m-%d %H:%M:%S')))) // 1000 AS BIGINT) AS duration_s,
       count(*) AS actions, count(DISTINCT page_id) AS pages
FROM user_visit_action GROUP BY session_id
"""

PAGE_ENTRY_EXIT_COUNTS_SQL = """
WITH o AS (
  SELECT session_id, page_id,
         row_number() OVER (PARTITION BY session_id ORDER BY action_time, page_id) AS f,
         row_number() OVER (PARTITION BY session_id ORDER BY action_time DESC, page_id DESC) AS l
  FROM user_visit_action)
SELECT page_id, count(*) FILTER (WHERE f = 1) AS entries, count(*) FILTER (WHERE l = 1) AS exits
FROM o WHERE f = 1 OR l = 1 GROUP BY page_id
"""

SESSION_PAGE_SEQUENCES_SQL = """
SELECT session_id, list(page_id ORDER BY action_time, page_id) AS pages
FROM user_visit_action GROUP BY session_id
"""

TOP_CATEGORIES_PER_AREA_SQL = f"""
WITH {EVENTS_CTE},
a AS (SELECT ci.area, ev.category_id, ev.kind FROM ev JOIN city_info ci ON ci.city_id = ev.city_id
      WHERE ci.area IS NOT NULL),
c AS (SELECT area, category_id, {KIND_COUNTS} FROM a GROUP BY 1, 2)
SELECT area, category_id, click_count, order_count, pay_count,
       CAST(row_number() OVER (PARTITION BY area ORDER BY click_count DESC, order_count DESC, pay_count DESC,
                               category_id) AS INTEGER) AS rank
FROM c QUALIFY rank <= 10
"""

AREA_TOP_PRODUCTS_SQL = """
WITH c AS (
  SELECT ci.area, u.click_product_id AS product_id, count(*) AS clicks
  FROM user_visit_action u JOIN city_info ci ON ci.city_id = u.city_id
  WHERE u.click_category_id IS NOT NULL AND u.click_category_id <> -1 AND ci.area IS NOT NULL
  GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY area ORDER BY clicks DESC, product_id) AS INTEGER) AS rank
      FROM c QUALIFY rank <= 3)
SELECT r.area, r.product_id, p.product_name, r.clicks, r.rank
FROM r LEFT JOIN product_info p ON p.product_id = r.product_id
"""

ACTION_VALIDATION_REPORT_SQL = """
WITH u AS (SELECT * FROM user_visit_action),
m AS (
  SELECT count(*) AS rows,
         count(*) FILTER (WHERE date <> substr(action_time, 1, 10)) AS date_mismatch,
         count(*) FILTER (WHERE click_category_id IS NULL) AS null_click_id,
         count(*) FILTER (WHERE (CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN 1 ELSE 0 END)
                               + (CASE WHEN order_category_ids IS NOT NULL THEN 1 ELSE 0 END)
                               + (CASE WHEN pay_category_ids IS NOT NULL THEN 1 ELSE 0 END) >= 2) AS multi_kind,
         count(*) FILTER (WHERE list_contains(string_split(order_category_ids, ','), '')
                             OR list_contains(string_split(order_product_ids, ','), '')
                             OR list_contains(string_split(pay_category_ids, ','), '')
                             OR list_contains(string_split(pay_product_ids, ','), '')) AS empty_list_token,
         count(*) FILTER (WHERE city_id NOT IN (SELECT city_id FROM city_info)) AS unknown_city
  FROM u),
d AS (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM u))
SELECT 'rows' AS "check", rows FROM m
UNION ALL SELECT 'repeated_rows', (SELECT rows FROM m) - (SELECT n FROM d)
UNION ALL SELECT 'date_mismatch', date_mismatch FROM m
UNION ALL SELECT 'null_click_id', null_click_id FROM m
UNION ALL SELECT 'multi_kind', multi_kind FROM m
UNION ALL SELECT 'empty_list_token', empty_list_token FROM m
UNION ALL SELECT 'unknown_city', unknown_city FROM m
"""

FILTER_DATES_SQL = """
SELECT * FROM user_visit_action WHERE date >= '2025-06-10' AND date <= '2025-06-16'
"""

CATEGORY_EVENTS_SQL = f"""
WITH {EVENTS_CTE}
SELECT session_id, action_time, category_id, kind FROM ev
"""

EXPLODE_LISTED_IDS_SQL = """
WITH l AS (
  SELECT session_id, action_time, 'order' AS list,
         list_filter(string_split(order_category_ids, ','), lambda x: x <> '') AS ids
  FROM user_visit_action WHERE order_category_ids IS NOT NULL
  UNION ALL
  SELECT session_id, action_time, 'pay' AS list,
         list_filter(string_split(pay_category_ids, ','), lambda x: x <> '') AS ids
  FROM user_visit_action WHERE pay_category_ids IS NOT NULL)
SELECT session_id, action_time, list, CAST(unnest(range(1, len(ids) + 1)) AS INTEGER) AS pos,
       unnest(ids) AS category_id
FROM l WHERE len(ids) > 0
"""

SESSION_LENGTH_DISTRIBUTION_SQL = """
WITH s AS (
  SELECT session_id, count(*) AS actions,
         (epoch_ms(max(strptime(action_time, '%Y-%m-%d %H:%M:%S')))
          - epoch_ms(min(strptime(action_time, '%Y-%m-%d %H:%M:%S')))) // 1000 AS d
  FROM user_visit_action GROUP BY session_id),
m AS (
  SELECT 'duration' AS measure,
         CASE WHEN d >= 1800 THEN '30m+' WHEN d >= 300 THEN '5-29m' WHEN d >= 60 THEN '1-4m'
              WHEN d >= 10 THEN '10-59s' WHEN d >= 1 THEN '1-9s' ELSE '0s' END AS bucket FROM s
  UNION ALL
  SELECT 'actions',
         CASE WHEN actions >= 30 THEN '30+' WHEN actions >= 10 THEN '10-29' WHEN actions >= 4 THEN '4-9'
              WHEN actions >= 2 THEN '2-3' ELSE '1' END FROM s),
c AS (SELECT measure, bucket, count(*) AS sessions FROM m GROUP BY 1, 2)
SELECT measure, bucket, sessions, sessions / sum(sessions) OVER (PARTITION BY measure) AS share FROM c
"""

CATEGORY_PRODUCT_TOP_SQL = f"""
WITH {EVENTS_CTE},
c AS (SELECT category_id, {KIND_COUNTS} FROM ev GROUP BY category_id),
top AS (SELECT category_id FROM c
        QUALIFY row_number() OVER (ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id) <= 10),
p AS (SELECT CAST(click_category_id AS VARCHAR) AS category_id, click_product_id AS product_id, count(*) AS clicks
      FROM user_visit_action WHERE click_category_id IS NOT NULL AND click_category_id <> -1 GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY category_id ORDER BY clicks DESC, product_id) AS INTEGER) AS rank
      FROM p WHERE category_id IN (SELECT category_id FROM top) QUALIFY rank <= 3)
SELECT r.category_id, r.product_id, pi.product_name, r.clicks, r.rank
FROM r LEFT JOIN product_info pi ON pi.product_id = r.product_id
"""


def _actions(spark: SparkSession, base: str) -> DataFrame:
    return read_actions(spark, base)


def category_action_counts(spark: SparkSession, base: str) -> DataFrame:
    return cat.category_action_counts(_actions(spark, base))


def top_categories(spark: SparkSession, base: str) -> DataFrame:
    return cat.top_categories(_actions(spark, base), 10)


def top_sessions_per_category(spark: SparkSession, base: str) -> DataFrame:
    return cat.top_sessions_per_category(_actions(spark, base), 10, 10)


def daily_category_counts(spark: SparkSession, base: str) -> DataFrame:
    return cat.daily_category_counts(_actions(spark, base))


def top_categories_per_area(spark: SparkSession, base: str) -> DataFrame:
    return cat.top_categories_per_area(_actions(spark, base), read_table(spark, base, "city_info"), 10)


def area_top_products(spark: SparkSession, base: str) -> DataFrame:
    return cat.area_top_products(_actions(spark, base), read_table(spark, base, "city_info"),
                                 read_table(spark, base, "product_info"), 3)


def approx_category_session_reach(spark: SparkSession, base: str) -> DataFrame:
    return cat.approx_category_session_reach(_actions(spark, base))


def page_visit_counts(spark: SparkSession, base: str) -> DataFrame:
    return pages.page_visit_counts(_actions(spark, base), pages.DEFAULT_PATH)


def page_transition_counts(spark: SparkSession, base: str) -> DataFrame:
    return pages.page_transition_counts(_actions(spark, base), pages.DEFAULT_PATH)


def all_page_transition_counts(spark: SparkSession, base: str) -> DataFrame:
    return pages.page_transition_counts(_actions(spark, base), None)


def page_conversion(spark: SparkSession, base: str) -> DataFrame:
    return pages.page_conversion(_actions(spark, base), pages.DEFAULT_PATH)


def all_page_conversion(spark: SparkSession, base: str) -> DataFrame:
    return pages.all_page_conversion(_actions(spark, base))


def page_dwell(spark: SparkSession, base: str) -> DataFrame:
    return pages.page_dwell(_actions(spark, base))


def avg_page_dwell(spark: SparkSession, base: str) -> DataFrame:
    return pages.avg_page_dwell(_actions(spark, base))


def page_dwell_percentiles(spark: SparkSession, base: str) -> DataFrame:
    return pages.page_dwell_percentiles(_actions(spark, base))


def session_summary(spark: SparkSession, base: str) -> DataFrame:
    return sessions.session_summary(_actions(spark, base))


def page_entry_exit_counts(spark: SparkSession, base: str) -> DataFrame:
    return sessions.page_entry_exit_counts(_actions(spark, base))


def session_page_sequences(spark: SparkSession, base: str) -> DataFrame:
    return sessions.session_page_sequences(_actions(spark, base))


def action_validation_report(spark: SparkSession, base: str) -> DataFrame:
    return _validation(_actions(spark, base), read_table(spark, base, "city_info"))


def filter_dates(spark: SparkSession, base: str) -> DataFrame:
    return act.filter_dates(_actions(spark, base), "2025-06-10", "2025-06-16")


def category_events(spark: SparkSession, base: str) -> DataFrame:
    return act.category_events(_actions(spark, base))


def explode_listed_ids(spark: SparkSession, base: str) -> DataFrame:
    return act.explode_listed_ids(_actions(spark, base))


def session_length_distribution(spark: SparkSession, base: str) -> DataFrame:
    return sessions.session_length_distribution(_actions(spark, base))


def category_product_top(spark: SparkSession, base: str) -> DataFrame:
    return cat.category_product_top(_actions(spark, base), read_table(spark, base, "product_info"), 10, 3)
