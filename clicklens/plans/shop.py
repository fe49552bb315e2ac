"""Reports on customers, their searches and purchases and the ads that led to them, as jobs over a folder of tables.

Each ``*_SQL`` constant states the same result in DuckDB SQL over views named
after the input tables; the tests compare the job with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklens.operators import ads, attribution, categories, customers, sessions, shopping
from clicklens.operators.ranking import top_n_per_group
from clicklens.plans.adclicks import RECORDS_CTE
from clicklens.plans.loads import load_user_visit_action
from clicklens.plans.offline import DAILY_CATEGORY_COUNTS_SQL
from clicklens.session import new_work_dir
from clicklens.sources.catalog import append_rows, save_table
from clicklens.sources.tables import read_actions, read_ads_log, read_table

AD_PAYMENT_ATTRIBUTION_SQL = f"""
WITH {RECORDS_CTE},
pay AS (SELECT row_number() OVER () AS n, user_id, strptime(action_time, '%Y-%m-%d %H:%M:%S') AS t FROM user_visit_action
        WHERE (click_category_id IS NULL OR click_category_id = -1) AND order_category_ids IS NULL
          AND pay_category_ids IS NOT NULL),
credit AS (SELECT n, pay.user_id, ad_id FROM pay JOIN rec ON rec.user_id = CAST(pay.user_id AS VARCHAR)
             AND event_time <= t AND event_time >= t - INTERVAL 24 HOUR
           QUALIFY row_number() OVER (PARTITION BY n ORDER BY event_time DESC, ad_id) = 1),
p AS (SELECT ad_id, count(*) AS payments, count(DISTINCT user_id) AS payers FROM credit GROUP BY ad_id),
c AS (SELECT ad_id, count(*) AS clicks FROM rec GROUP BY ad_id)
SELECT ad_id, clicks, coalesce(payments, 0) AS payments, coalesce(payers, 0) AS payers FROM c LEFT JOIN p USING (ad_id)
"""

ORDERED_TOGETHER_SQL = """
WITH o AS (SELECT row_number() OVER () AS n, order_product_ids AS ids FROM user_visit_action WHERE order_product_ids IS NOT NULL),
i AS (SELECT DISTINCT n, id FROM (SELECT n, unnest(string_split(ids, ',')) AS id FROM o) WHERE id <> ''),
own AS (SELECT id, count(*) AS orders FROM i GROUP BY id),
pairs AS (SELECT a.id AS product_id, b.id AS other_id, count(*) AS together
          FROM i a JOIN i b ON a.n = b.n AND a.id <> b.id GROUP BY 1, 2),
top AS (SELECT *, CAST(row_number() OVER (PARTITION BY product_id ORDER BY together DESC, other_id) AS INTEGER) AS rank
        FROM pairs QUALIFY rank <= 5)
SELECT top.product_id, rank, other_id, product_name AS other_name, together, together / orders AS share
FROM top JOIN own ON own.id = top.product_id LEFT JOIN product_info p ON CAST(p.product_id AS VARCHAR) = other_id
"""

SEARCH_KEYWORD_REPORT_SQL = """
WITH s AS (SELECT session_id, action_time AS t, lower(trim(search_keyword, ' ')) AS keyword FROM user_visit_action
           WHERE trim(search_keyword, ' ') <> ''),
c AS (SELECT DISTINCT session_id, action_time AS t FROM user_visit_action
      WHERE click_category_id IS NOT NULL AND click_category_id <> -1),
w AS (SELECT session_id, t, lead(t) OVER (PARTITION BY session_id ORDER BY t) AS until
      FROM (SELECT DISTINCT session_id, t FROM s)),
hit AS (SELECT DISTINCT w.session_id, w.t, true AS clicked
        FROM w JOIN c ON c.session_id = w.session_id AND c.t >= w.t AND (until IS NULL OR c.t < until))
SELECT keyword, count(*) AS searches, count(DISTINCT session_id) AS sessions, count(clicked) AS with_click,
       count(clicked) / count(*) AS click_rate
FROM s LEFT JOIN hit USING (session_id, t) GROUP BY keyword
"""

CATEGORY_PURCHASE_FUNNEL_SQL = """
WITH r AS (SELECT session_id, action_time AS t,
                  CASE WHEN click_category_id <> -1 THEN 'click' WHEN order_category_ids IS NOT NULL THEN 'order' ELSE 'pay' END AS kind,
                  CASE WHEN click_category_id <> -1 THEN CAST(click_category_id AS VARCHAR)
                       ELSE coalesce(order_category_ids, pay_category_ids) END AS ids
           FROM user_visit_action),
e AS (SELECT session_id, t, kind, unnest(string_split(ids, ',')) AS category_id FROM r),
c AS (SELECT session_id, category_id, min(t) AS clicked FROM e WHERE kind = 'click' GROUP BY 1, 2),
o AS (SELECT session_id, category_id, min(t) AS ordered FROM e JOIN c USING (session_id, category_id)
      WHERE kind = 'order' AND t >= clicked GROUP BY 1, 2),
p AS (SELECT DISTINCT session_id, category_id, true AS paid FROM e JOIN o USING (session_id, category_id)
      WHERE kind = 'pay' AND t >= ordered)
SELECT category_id, count(*) AS clicked, count(ordered) AS ordered, count(paid) AS paid
FROM c LEFT JOIN o USING (session_id, category_id) LEFT JOIN p USING (session_id, category_id) GROUP BY category_id
"""

USER_RETENTION_SQL = """
WITH d AS (SELECT DISTINCT user_id, CAST(action_time[:10] AS DATE) AS day FROM user_visit_action),
f AS (SELECT user_id, min(day) AS first_day FROM d GROUP BY user_id),
n AS (SELECT first_day, count(*) AS cohort FROM f GROUP BY first_day)
SELECT first_day, CAST(day - first_day AS INTEGER) AS days_after, cohort, count(*) AS active, count(*) / cohort AS rate
FROM d JOIN f USING (user_id) JOIN n USING (first_day) GROUP BY first_day, days_after, cohort
"""

CUSTOMER_GROUP_REPORT_SQL = """
WITH k AS (SELECT user_id, CASE WHEN lower(trim(gender, ' ')) IN ('f', 'female') THEN 'female'
                                WHEN lower(trim(gender, ' ')) IN ('m', 'male') THEN 'male' END AS gender,
                  CASE WHEN age > 0 THEN (age // 10 * 10) || '-' || (age // 10 * 10 + 9) END AS age_band FROM user_info),
g AS (SELECT user_id, CASE WHEN count(DISTINCT gender) = 1 THEN min(gender) END AS gender,
             CASE WHEN count(DISTINCT age_band) = 1 THEN min(age_band) END AS age_band FROM k GROUP BY user_id),
a AS (SELECT user_id, CASE WHEN click_category_id <> -1 THEN 'click' WHEN order_category_ids IS NOT NULL THEN 'order'
                           WHEN pay_category_ids IS NOT NULL THEN 'pay' END AS kind FROM user_visit_action)
SELECT coalesce(gender, 'unknown') AS gender, coalesce(age_band, 'unknown') AS age_band, count(DISTINCT user_id) AS users,
       count(*) AS actions, count(*) FILTER (kind = 'click') AS clicks, count(*) FILTER (kind = 'order') AS orders,
       count(*) FILTER (kind = 'pay') AS payments
FROM a LEFT JOIN g USING (user_id) GROUP BY 1, 2
"""

DAILY_CATEGORY_RANKING_SQL = f"""
WITH r AS (SELECT CAST(date AS DATE) AS date, category_id, click_count, order_count, pay_count,
                  CAST(row_number() OVER (PARTITION BY date ORDER BY click_count DESC, order_count DESC, pay_count DESC,
                                          category_id) AS INTEGER) AS rank
           FROM ({DAILY_CATEGORY_COUNTS_SQL}) QUALIFY rank <= 10)
SELECT r.*, b.rank AS previous_rank FROM r LEFT JOIN r b ON b.category_id = r.category_id AND b.date = r.date - 1
"""

CRAWLER_FILTER_SQL = """
WITH w AS (SELECT session_id, user_id, count(*) OVER (
             PARTITION BY session_id ORDER BY strptime(action_time, '%Y-%m-%d %H:%M:%S')
             RANGE BETWEEN INTERVAL 59 SECOND PRECEDING AND CURRENT ROW) AS n FROM user_visit_action)
SELECT session_id, min(user_id) AS user_id, count(*) AS actions, max(n) AS peak_actions
FROM w GROUP BY session_id HAVING max(n) >= 30
"""

UNPAID_ORDERS_SQL = """
WITH o AS (SELECT DISTINCT user_id, action_time AS t, unnest(string_split(order_product_ids, ',')) AS product_id FROM user_visit_action),
p AS (SELECT user_id, product_id, max(t) AS paid
      FROM (SELECT user_id, action_time AS t, unnest(string_split(pay_product_ids, ',')) AS product_id FROM user_visit_action)
      GROUP BY 1, 2)
SELECT user_id, o.product_id, any_value(product_name) AS product_name, count(*) AS open_orders,
       strptime(min(t), '%Y-%m-%d %H:%M:%S') AS first_ordered, strptime(max(t), '%Y-%m-%d %H:%M:%S') AS last_ordered
FROM o LEFT JOIN p USING (user_id, product_id) LEFT JOIN product_info i ON CAST(i.product_id AS VARCHAR) = o.product_id
WHERE o.product_id <> '' AND (paid IS NULL OR t > paid) GROUP BY 1, 2
"""

USER_RECOMMENDATIONS_SQL = f"""
WITH tog AS ({ORDERED_TOGETHER_SQL}),
o AS (SELECT DISTINCT user_id, unnest(string_split(order_product_ids, ',')) AS product_id FROM user_visit_action),
p AS (SELECT DISTINCT user_id, unnest(string_split(pay_product_ids, ',')) AS product_id FROM user_visit_action),
s AS (SELECT user_id, other_id AS product_id, CAST(sum(together) AS BIGINT) AS score FROM o JOIN tog USING (product_id) GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id) AS INTEGER) AS rank
      FROM s ANTI JOIN (FROM o UNION ALL FROM p) USING (user_id, product_id) QUALIFY rank <= 10)
SELECT user_id, rank, r.product_id, product_name, score
FROM r LEFT JOIN product_info i ON CAST(i.product_id AS VARCHAR) = r.product_id
"""

SELLER_REPORT_SQL = """
WITH j AS (SELECT CAST(product_id AS VARCHAR) AS id, TRY_CAST(extend_info AS JSON) AS j FROM product_info),
t AS (SELECT id, CASE WHEN json_type(j, '$.owner') = 'VARCHAR' THEN j->>'$.owner' END AS owner,
             CASE WHEN json_type(j, '$.shop') = 'VARCHAR' THEN j->>'$.shop' END AS shop FROM j),
s AS (SELECT id, CASE WHEN owner = 'self' THEN 'self' WHEN owner = 'partner' AND shop <> '' THEN 'partner' ELSE 'unknown' END AS owner,
             CASE WHEN owner = 'partner' AND shop <> '' THEN shop END AS shop FROM t),
r AS (SELECT user_id, CASE WHEN click_product_id <> -1 THEN 'click' WHEN order_product_ids IS NOT NULL THEN 'order' ELSE 'pay' END AS kind,
             CASE WHEN click_product_id <> -1 THEN CAST(click_product_id AS VARCHAR)
                  ELSE coalesce(order_product_ids, pay_product_ids) END AS ids FROM user_visit_action),
e AS (SELECT user_id, kind, unnest(string_split(ids, ',')) AS id FROM r),
x AS (SELECT coalesce(owner, 'unknown') AS owner, shop, user_id, kind FROM e LEFT JOIN s USING (id) WHERE id <> ''
      UNION ALL SELECT owner, shop, NULL, 'product' FROM s)
SELECT owner, shop, count(*) FILTER (kind = 'product') AS products, count(*) FILTER (kind = 'click') AS clicks,
       count(*) FILTER (kind = 'order') AS orders, count(*) FILTER (kind = 'pay') AS payments,
       count(DISTINCT user_id) FILTER (kind = 'pay') AS buyers
FROM x GROUP BY owner, shop
"""


def ad_payment_attribution_job(spark: SparkSession, base: str) -> DataFrame:
    """Clicks per ad, and the payments whose user clicked it last in the 24 hours before."""
    records = ads.ad_records(read_ads_log(spark, base), columns=["event_time", "user_id", "ad_id"])
    return attribution.ad_payment_attribution(records, read_actions(spark, base))


def ordered_together(spark: SparkSession, base: str) -> DataFrame:
    """For every ordered product the five products most often ordered with it."""
    return shopping.ordered_together(read_actions(spark, base), read_table(spark, base, "product_info"))


def search_keyword_report(spark: SparkSession, base: str) -> DataFrame:
    """Searches per keyword and how many of them led to a click."""
    return shopping.search_keyword_report(read_actions(spark, base))


def category_purchase_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Sessions per category that clicked it, then ordered it, then paid for it."""
    return shopping.category_purchase_funnel(read_actions(spark, base))


def user_retention(spark: SparkSession, base: str) -> DataFrame:
    """Users per first day and how many of them come back after each number of days."""
    return customers.user_retention(read_actions(spark, base))


def customer_group_report_job(spark: SparkSession, base: str) -> DataFrame:
    """Users and their actions per gender and age band."""
    return customers.customer_group_report(read_table(spark, base, "user_info"), read_actions(spark, base))


def daily_category_ranking(actions: DataFrame, n: int = 10) -> DataFrame:
    """Per filing day its ``n`` leading categories, with their rank on the calendar day before."""
    counts = categories.daily_category_counts(actions.where(F.col("date").isNotNull()))
    ranked = top_n_per_group(counts, ["date"], categories.category_order(), n)
    # A category has at most one row per day here.
    days = Window.partitionBy("category_id").orderBy("date")
    before = F.lag(F.struct("date", "rank")).over(days)
    return ranked.withColumn("before", before).select(
        *counts.columns, "rank", F.when(F.date_add("before.date", 1) == F.col("date"), F.col("before.rank")).alias("previous_rank"))


def daily_category_ranking_job(spark: SparkSession, base: str, actions_table: str = "user_visit_action",
                               table: str = "daily_category_ranking") -> DataFrame:
    """Load the action log into ``actions_table``, rank each day's categories from there and store the ranking in ``table``."""
    load_user_visit_action(spark, base, actions_table)
    ranking = daily_category_ranking(read_actions(spark, base, table=actions_table))
    return save_table(ranking, table, path=f"{new_work_dir(spark, 'catalog')}/{table}")


def crawler_filter_job(spark: SparkSession, base: str, table: str = "human_visit_action") -> DataFrame:
    """The sessions that crawlers run; the actions of all others are stored in ``table``."""
    log = read_actions(spark, base)
    root = new_work_dir(spark, "catalog")
    # Stored as well, so that the report and the filter share one search.
    found = append_rows(sessions.crawler_sessions(log), f"{root}/crawler_sessions")
    save_table(log.join(found.select("session_id"), "session_id", "left_anti").select(*log.columns), table, ["date"],
               f"{root}/{table}")
    return found


def unpaid_orders_job(spark: SparkSession, base: str) -> DataFrame:
    """Products that a user ordered and has not paid for since."""
    return shopping.unpaid_orders(read_actions(spark, base), read_table(spark, base, "product_info"))


def user_recommendations_job(spark: SparkSession, base: str) -> DataFrame:
    """For every customer ten products that are often ordered with their own."""
    return shopping.user_recommendations(read_actions(spark, base), read_table(spark, base, "product_info"))


def seller_report_job(spark: SparkSession, base: str) -> DataFrame:
    """Clicks, orders, payments and buyers per seller."""
    return shopping.seller_report(read_actions(spark, base), read_table(spark, base, "product_info"))
