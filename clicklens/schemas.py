"""Declared schemas of the raw input tables and of the typed action table.

Reading with a declared schema (instead of inferring one) fixes the column
types, lets streaming sources start without listing files and makes a job fail
early when a table drifts.
"""

from pyspark.sql import types as T

USER_VISIT_ACTION = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("action_time", T.StringType()),
    T.StructField("search_keyword", T.StringType()),
    T.StructField("click_category_id", T.LongType()),
    T.StructField("click_product_id", T.LongType()),
    T.StructField("order_category_ids", T.StringType()),
    T.StructField("order_product_ids", T.StringType()),
    T.StructField("pay_category_ids", T.StringType()),
    T.StructField("pay_product_ids", T.StringType()),
    T.StructField("city_id", T.LongType()),
])

# The action log after typing: dates and times parsed, -1 click ids as null,
# id lists as arrays of their non-empty tokens.
TYPED_USER_VISIT_ACTION = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("action_time", T.TimestampType()),
    T.StructField("search_keyword", T.StringType()),
    T.StructField("click_category_id", T.LongType()),
    T.StructField("click_product_id", T.LongType()),
    T.StructField("order_category_ids", T.ArrayType(T.StringType())),
    T.StructField("order_product_ids", T.ArrayType(T.StringType())),
    T.StructField("pay_category_ids", T.ArrayType(T.StringType())),
    T.StructField("pay_product_ids", T.ArrayType(T.StringType())),
    T.StructField("city_id", T.LongType()),
])

ADS_LOG = T.StructType([
    T.StructField("arrival_time", T.TimestampType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("line", T.StringType()),
])

# One parsed ad click.
AD_RECORD = T.StructType([
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("arrival_time", T.TimestampType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("area", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("ad_id", T.StringType()),
])

USER_INFO = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("professional", T.StringType()),
    T.StructField("gender", T.StringType()),
])

PRODUCT_INFO = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("extend_info", T.StringType()),
])

CITY_INFO = T.StructType([
    T.StructField("city_id", T.LongType()),
    T.StructField("city_name", T.StringType()),
    T.StructField("area", T.StringType()),
])

TASK_CONDITIONS = T.StructType([
    T.StructField("task_id", T.StringType()),
    T.StructField("params_json", T.StringType()),
])

AD_BLACKLIST = T.StructType([
    T.StructField("user_id", T.StringType()),
])

AREA_CITY_AD_COUNTER = T.StructType([
    T.StructField("counter_field", T.StringType()),
    T.StructField("counter_value", T.StringType()),
])

# The JSON members of a job condition.
CONDITION_PARAMS = T.StructType([
    T.StructField("startDate", T.StringType()),
    T.StructField("endDate", T.StringType()),
    T.StructField("targetPageFlow", T.StringType()),
])

TABLES = {
    "user_visit_action": USER_VISIT_ACTION,
    "ads_log": ADS_LOG,
    "user_info": USER_INFO,
    "product_info": PRODUCT_INFO,
    "city_info": CITY_INFO,
    "task_conditions": TASK_CONDITIONS,
    "ad_blacklist": AD_BLACKLIST,
    "area_city_ad_counter": AREA_CITY_AD_COUNTER,
}
