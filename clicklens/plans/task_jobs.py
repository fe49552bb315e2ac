"""Per-condition jobs over the action log, run for one task or all of them.

Each job parses the conditions table, computes every selected task in one
plan and, when given a sink, appends the rows tagged with their task id: to the
result table ``table``, to a Parquet folder ``path``, or to a table of a SQL
database, for which ``database`` holds the arguments of ``write_jdbc``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicklens.plans import tasks
from clicklens.plans.conditions import parse_task_conditions
from clicklens.sources.catalog import append_rows, append_run
from clicklens.sources.jdbc import write_jdbc
from clicklens.sources.tables import read_actions, read_table

# Job conditions with open bounds as NULL; bounds compare as yyyy-MM-dd text.
CONDITIONS_CTE = """
tc AS (SELECT task_id,
              NULLIF(json_extract_string(params_json, '$.startDate'), '') AS s,
              NULLIF(json_extract_string(params_json, '$.endDate'), '') AS e,
              json_extract_string(params_json, '$.targetPageFlow') AS flow
       FROM task_conditions),
kept AS (SELECT tc.task_id, u.* FROM user_visit_action u
         JOIN tc ON (tc.s IS NULL OR u.date >= tc.s) AND (tc.e IS NULL OR u.date <= tc.e))"""

TASK_EVENTS_CTE = CONDITIONS_CTE + """,
kev AS (
  SELECT task_id, session_id, 'click' AS kind, CAST(click_category_id AS VARCHAR) AS category_id
  FROM kept WHERE click_category_id IS NOT NULL AND click_category_id <> -1
  UNION ALL
  SELECT task_id, session_id, 'order', t FROM
    (SELECT *, unnest(string_split(order_category_ids, ',')) AS t FROM kept
     WHERE (click_category_id IS NULL OR click_category_id = -1) AND order_category_ids IS NOT NULL) WHERE t <> ''
  UNION ALL
  SELECT task_id, session_id, 'pay', t FROM
    (SELECT *, unnest(string_split(pay_category_ids, ',')) AS t FROM kept
     WHERE (click_category_id IS NULL OR click_category_id = -1) AND order_category_ids IS NULL
       AND pay_category_ids IS NOT NULL) WHERE t <> ''
),
kc AS (SELECT task_id, category_id,
              count(*) FILTER (WHERE kind = 'click') AS click_count,
              count(*) FILTER (WHERE kind = 'order') AS order_count,
              count(*) FILTER (WHERE kind = 'pay') AS pay_count
       FROM kev GROUP BY 1, 2),
ktop AS (SELECT *, CAST(row_number() OVER (PARTITION BY task_id ORDER BY click_count DESC, order_count DESC,
                                           pay_count DESC, category_id) AS INTEGER) AS rank
         FROM kc QUALIFY rank <= 10)"""

TASK_NEXT_CTE = CONDITIONS_CTE + """,
knx AS (SELECT task_id, session_id, page_id, strptime(action_time, '%Y-%m-%d %H:%M:%S') AS ts,
               lead(page_id) OVER w AS next_page,
               lead(strptime(action_time, '%Y-%m-%d %H:%M:%S')) OVER w AS next_ts
        FROM kept WINDOW w AS (PARTITION BY task_id, session_id ORDER BY action_time, page_id))"""

PARSE_TASK_CONDITIONS_SQL = """
SELECT task_id,
       TRY_CAST(NULLIF(json_extract_string(params_json, '$.startDate'), '') AS DATE) AS start_date,
       TRY_CAST(NULLIF(json_extract_string(params_json, '$.endDate'), '') AS DATE) AS end_date,
       list_transform(string_split(json_extract_string(params_json, '$.targetPageFlow'), ','),
                      lambda x: TRY_CAST(x AS BIGINT)) AS path
FROM task_conditions
"""

FILTERED_ACTION_COUNTS_SQL = f"""
WITH {CONDITIONS_CTE},
n AS (SELECT task_id, count(*) AS actions FROM kept GROUP BY task_id)
SELECT tc.task_id, CAST(coalesce(n.actions, 0) AS BIGINT) AS actions FROM tc LEFT JOIN n USING (task_id)
"""

CATEGORY_TOP10_JOB_SQL = f"""
WITH {TASK_EVENTS_CTE}
SELECT task_id, category_id, click_count, order_count, pay_count, rank FROM ktop
"""

CATEGORY_SESSION_TOP10_JOB_SQL = f"""
WITH {TASK_EVENTS_CTE},
ks AS (SELECT task_id, CAST(click_category_id AS VARCHAR) AS category_id, session_id, count(*) AS click_count
       FROM kept WHERE click_category_id IS NOT NULL AND click_category_id <> -1 GROUP BY 1, 2, 3),
kr AS (SELECT ks.*, CAST(row_number() OVER (PARTITION BY ks.task_id, ks.category_id
                                            ORDER BY ks.click_count DESC, ks.session_id) AS INTEGER) AS session_rank
       FROM ks JOIN ktop ON ktop.task_id = ks.task_id AND ktop.category_id = ks.category_id)
SELECT task_id, category_id, session_id, click_count, session_rank AS rank FROM kr WHERE session_rank <= 10
"""

PAGE_FLOW_JOB_SQL = f"""
WITH {TASK_NEXT_CTE},
hops AS (SELECT DISTINCT task_id, TRY_CAST(p[i] AS BIGINT) AS from_page, TRY_CAST(p[i + 1] AS BIGINT) AS to_page
         FROM (SELECT task_id, p, unnest(range(1, len(p))) AS i
               FROM (SELECT task_id, string_split(flow, ',') AS p FROM tc))),
t AS (SELECT task_id, page_id AS from_page, next_page AS to_page, count(*) AS transitions
      FROM knx WHERE next_page IS NOT NULL GROUP BY 1, 2, 3),
v AS (SELECT task_id, page_id, count(*) AS visits FROM kept GROUP BY 1, 2),
r AS (SELECT h.task_id, h.from_page, h.to_page, t.transitions, v.visits,
             t.transitions / v.visits AS rate, t.transitions / v.visits * 100.0 AS rate_pct
      FROM hops h JOIN t USING (task_id, from_page, to_page)
      JOIN v ON v.task_id = h.task_id AND v.page_id = h.from_page)
SELECT *, CAST(from_page AS VARCHAR) || '-' || CAST(to_page AS VARCHAR) || '=' || CAST(rate_pct AS VARCHAR) || '%'
          AS line
FROM r
"""

PAGE_DWELL_JOB_SQL = f"""
WITH {TASK_NEXT_CTE},
a AS (SELECT task_id, page_id, CAST(sum(epoch_ms(next_ts) - epoch_ms(ts)) AS BIGINT) // count(*) AS avg_dwell_ms
      FROM knx WHERE next_ts IS NOT NULL GROUP BY 1, 2)
SELECT task_id, page_id, avg_dwell_ms, CAST(page_id AS VARCHAR) || '=' || CAST(avg_dwell_ms AS VARCHAR) AS line FROM a
"""

# Each step takes the earliest row of the session behind the one that served the step before.
PAGE_FUNNEL_JOB_SQL = f"""
WITH RECURSIVE {CONDITIONS_CTE},
steps AS (SELECT task_id, i AS step, TRY_CAST(p[i] AS BIGINT) AS page_id
          FROM (SELECT task_id, string_split(flow, ',') AS p FROM tc), (SELECT unnest(range(1, 100)) AS i) WHERE i <= len(p)),
rows AS (SELECT task_id, session_id, page_id,
                row_number() OVER (PARTITION BY task_id, session_id ORDER BY action_time, page_id) AS rn FROM kept),
walk AS (SELECT r.task_id, r.session_id, s.step, min(rn) AS rn
         FROM rows r JOIN steps s ON s.task_id = r.task_id AND s.page_id = r.page_id AND s.step = 1 GROUP BY 1, 2, 3
         UNION ALL
         SELECT w.task_id, w.session_id, s.step, min(r.rn) FROM walk w
         JOIN steps s ON s.task_id = w.task_id AND s.step = w.step + 1
         JOIN rows r ON r.task_id = w.task_id AND r.session_id = w.session_id AND r.page_id = s.page_id AND r.rn > w.rn
         GROUP BY 1, 2, 3),
n AS (SELECT task_id, step, count(*) AS sessions FROM walk GROUP BY 1, 2)
SELECT s.task_id, CAST(s.step AS INTEGER) AS step, s.page_id, coalesce(n.sessions, 0) AS sessions,
       coalesce(n.sessions, 0) / f.sessions AS share
FROM steps s LEFT JOIN n ON n.task_id = s.task_id AND n.step = s.step
LEFT JOIN n f ON f.task_id = s.task_id AND f.step = 1
"""


def _inputs(spark: SparkSession, base: str, task_id: str | None):
    conds = read_table(spark, base, "task_conditions")
    if task_id is not None:
        conds = conds.where(conds.task_id == task_id)
    return read_actions(spark, base), parse_task_conditions(conds)


def _store(df: DataFrame, table: str | None, path: str | None, database: dict[str, str] | None) -> DataFrame:
    """The rows of ``df``, read back from the first place they were appended to."""
    if path:
        df = append_rows(df, path)
    if table:
        df = append_run(df, table)
    if database:
        write_jdbc(df, **database)
    return df


def parse_conditions(spark: SparkSession, base: str) -> DataFrame:
    return parse_task_conditions(read_table(spark, base, "task_conditions"))


def filtered_action_counts(spark: SparkSession, base: str) -> DataFrame:
    actions, parsed = _inputs(spark, base, None)
    return tasks.filtered_action_counts(actions, parsed)


def category_top10_job(spark: SparkSession, base: str, task_id: str | None = None,
                       table: str | None = None, path: str | None = None,
                       database: dict[str, str] | None = None) -> DataFrame:
    """Top 10 categories per task, appended to ``table`` (catalog) or ``path`` (Parquet)."""
    actions, parsed = _inputs(spark, base, task_id)
    return _store(tasks.category_top10(actions, parsed, 10), table, path, database)


def category_session_top10_job(spark: SparkSession, base: str, task_id: str | None = None,
                               table: str | None = None, path: str | None = None,
                               database: dict[str, str] | None = None) -> DataFrame:
    """Top 10 sessions of each top-10 category per task, appended like ``category_top10_job``."""
    actions, parsed = _inputs(spark, base, task_id)
    return _store(tasks.category_session_top10(actions, parsed, 10, 10), table, path, database)


def page_flow_job(spark: SparkSession, base: str, task_id: str | None = None,
                  table: str | None = None, path: str | None = None,
                  database: dict[str, str] | None = None) -> DataFrame:
    """Single-hop conversion per task and hop, with a printable ``a-b=pct%`` line."""
    actions, parsed = _inputs(spark, base, task_id)
    return _store(tasks.page_flow(actions, parsed), table, path, database)


def page_dwell_job(spark: SparkSession, base: str, task_id: str | None = None,
                   table: str | None = None, path: str | None = None,
                   database: dict[str, str] | None = None) -> DataFrame:
    """Mean page dwell per task and page, with a printable ``page=ms`` line."""
    actions, parsed = _inputs(spark, base, task_id)
    return _store(tasks.page_dwell_by_task(actions, parsed), table, path, database)


def page_funnel_job(spark: SparkSession, base: str, task_id: str | None = None,
                    table: str | None = None, path: str | None = None,
                    database: dict[str, str] | None = None) -> DataFrame:
    """Per task and step of its page path, the sessions that get there in order."""
    actions, parsed = _inputs(spark, base, task_id)
    return _store(tasks.page_funnel(actions, parsed), table, path, database)


def run_category_top10_job(spark: SparkSession, base: str) -> DataFrame:
    """All conditions, appended to the result table ``category_top10``."""
    return category_top10_job(spark, base, table="category_top10")


def run_category_session_top10_job(spark: SparkSession, base: str) -> DataFrame:
    """All conditions, appended to the result table ``category_top10_session_count``."""
    return category_session_top10_job(spark, base, table="category_top10_session_count")


def run_page_flow_job(spark: SparkSession, base: str) -> DataFrame:
    """All conditions, appended to the result table ``page_flow``."""
    return page_flow_job(spark, base, table="page_flow")


def run_page_dwell_job(spark: SparkSession, base: str) -> DataFrame:
    """All conditions, appended to the result table ``page_dwell``."""
    return page_dwell_job(spark, base, table="page_dwell")


def run_page_funnel_job(spark: SparkSession, base: str) -> DataFrame:
    """All conditions, appended to the result table ``page_funnel``."""
    return page_funnel_job(spark, base, table="page_funnel")
