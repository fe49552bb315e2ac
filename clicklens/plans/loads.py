"""Loading raw tables into typed catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens import schemas
from clicklens.operators.actions import action_rejects, normalize_actions
from clicklens.session import new_work_dir
from clicklens.sources.catalog import save_table
from clicklens.sources.tables import read_table

LOAD_USER_VISIT_ACTION_SQL = """
SELECT TRY_CAST(date AS DATE) AS date, user_id, session_id, page_id,
       try_strptime(action_time, '%Y-%m-%d %H:%M:%S') AS action_time, search_keyword,
       CASE WHEN click_category_id <> -1 THEN click_category_id END AS click_category_id,
       CASE WHEN click_product_id <> -1 THEN click_product_id END AS click_product_id,
       list_filter(string_split(order_category_ids, ','), lambda x: x <> '') AS order_category_ids,
       list_filter(string_split(order_product_ids, ','), lambda x: x <> '') AS order_product_ids,
       list_filter(string_split(pay_category_ids, ','), lambda x: x <> '') AS pay_category_ids,
       list_filter(string_split(pay_product_ids, ','), lambda x: x <> '') AS pay_product_ids,
       city_id
FROM user_visit_action
"""

LOAD_DIMENSION_TABLES_SQL = """
SELECT 'user_info' AS table_name, count(*) AS rows_written FROM user_info
UNION ALL SELECT 'product_info', count(*) FROM product_info
UNION ALL SELECT 'city_info', count(*) FROM city_info
"""

DIMENSIONS = ("user_info", "product_info", "city_info")


def load_user_visit_action(spark: SparkSession, base: str, table: str = "user_visit_action",
                           rejects_table: str | None = "user_visit_action_rejects",
                           path: str | None = None) -> DataFrame:
    """Replace the typed action table, partitioned by ``date``; return the stored rows.

    Rows are cast to the declared typed schema. Rows whose date or time does
    not parse are also written to ``rejects_table`` with the reason; they stay
    in the main table with nulls there, so the load keeps one row per raw row.
    """
    raw = read_table(spark, base, "user_visit_action")
    typed = normalize_actions(raw)
    typed = typed.select([F.col(f.name).cast(f.dataType).alias(f.name)
                          for f in schemas.TYPED_USER_VISIT_ACTION.fields])
    root = path or new_work_dir(spark, "catalog")
    if rejects_table:
        save_table(action_rejects(raw), rejects_table, path=f"{root}/{rejects_table}")
    stored = save_table(typed, table, partition_by=["date"], path=f"{root}/{table}")
    return stored.select(*[f.name for f in schemas.TYPED_USER_VISIT_ACTION.fields])


def load_dimension_tables(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Replace the user, product and city catalog tables; one row per table with its row count."""
    root = path or new_work_dir(spark, "catalog")
    counts = None
    for name in DIMENSIONS:
        stored = save_table(read_table(spark, base, name), name, path=f"{root}/{name}")
        one = stored.agg(F.count(F.lit(1)).alias("rows_written")).select(
            F.lit(name).alias("table_name"), "rows_written")
        counts = one if counts is None else counts.unionByName(one)
    return counts
